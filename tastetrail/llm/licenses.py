"""Detect licences and rights statements in text using prioritized regex rules.

A single Aho-Corasick pass prefilters the rules, so only those with a keyword in the text are evaluated. A detection
is suppressed if it is contained in a longer one, or has the same span as one from a higher-priority rule. This keeps
"Lesser General Public License, version 3" from also being reported as the GPL, version 3.
"""

import re
import string
from collections import defaultdict
from collections.abc import Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from tastetrail.llm import texts as tx
from tastetrail.llm.license_rules import RULES, Rule

# Words are runs of ASCII letters, digits and non-ASCII characters; only A to Z are lower-cased.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_DETECTION_TYPE = pa.struct(
    {
        "label": pa.string(),
        "confidence": pa.float64(),
        "protected": pa.bool_(),
        "rule": pa.int32(),
        "first_word": pa.int64(),
        "last_word": pa.int64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "detections": pa.list_(_DETECTION_TYPE)}
)


class LicenseScanner:
    """Scan batches of text using compiled rules and a keyword prefilter."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self._rules = rules
        self._patterns = [re.compile(f" (?:{rule.pattern})(?= )") for rule in rules]
        rule_ids_by_keyword = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                rule_ids_by_keyword[f" {keyword} "].append(rule_id)
        self._keywords = ahocorasick.Automaton()
        for keyword, rule_ids in rule_ids_by_keyword.items():
            self._keywords.add_word(keyword, tuple(rule_ids))
        self._keywords.make_automaton()

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        results = []
        for text in texts.cast(pa.large_binary()).to_pylist():
            words = text.translate(_NORMALIZATION_TABLE).split()
            results.append(
                (len(words), self.detections(b" ".join([b"", *words, b""]).decode()))
            )
        return pa.array(results, _SCAN_RESULT_TYPE)

    def detections(self, text: str) -> list[tuple]:
        """Return the unsuppressed detections in normalized text, where each word has one space on both sides."""
        candidate_ids = {
            rule_id
            for rule_ids in {hit for _, hit in self._keywords.iter(text)}
            for rule_id in rule_ids
        }
        matches = [
            (*match.span(), rule_id)
            for rule_id in candidate_ids
            for match in self._patterns[rule_id].finditer(text)
        ]
        # Sort so that each match follows any match that contains it or has the same span and a higher priority.
        matches.sort(key=lambda match: (match[0], -match[1], match[2]))
        detections = []
        max_end = 0
        prev_start = 0
        first_word = 0
        for start, end, rule_id in matches:
            rule = self._rules[rule_id]
            prev_start, first_word = start, first_word + text.count(
                " ", prev_start, start
            )
            if end > max_end or rule.protected:
                last_word = first_word + text.count(" ", start, end) - 1
                detections.append(
                    (
                        rule.label,
                        rule.confidence,
                        rule.protected,
                        rule_id,
                        first_word,
                        last_word,
                    )
                )
            max_end = max(max_end, end)
        return detections


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan each full ``text`` and return ``doc_id``, ``n_words`` and ``detections`` in text order, without a shuffle.

    Each detection has its rule's ``label``, ``confidence`` and ``protected`` flag, the ``rule`` index, and zero-based
    ``first_word`` and ``last_word`` offsets. Partially overlapping detections are both kept. Null or empty text has
    no words and no detections. Each input row yields one output row regardless of its id; other columns are ignored.
    """
    scan_col = tx.map_texts(
        "text",
        lambda: LicenseScanner(rules),
        from_arrow_type(_SCAN_RESULT_TYPE).simpleString(),
    )
    return docs.select("doc_id", scan_col.alias("scan")).select("doc_id", "scan.*")
