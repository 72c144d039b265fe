"""Tests for license detection: known notices, match suppression, keyword prefiltering and base phrase matching."""

import re

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tastetrail.llm import queries
from tastetrail.llm.license_rules import BASE_PHRASES, RULES, Rule
from tastetrail.llm.licenses import LicenseScanner, scan_licenses
from tests.compare import assert_rows_equal
from tests.llm.corpus import make_dataframe, make_prose, write_tables

SCANNER = LicenseScanner(RULES)


def detections(text, scanner=SCANNER):
    return [
        (d["label"], d["first_word"], d["last_word"])
        for d in scanner(pa.array([text]))[0]["detections"].as_py()
    ]


# These notices are synthetic test data.
@pytest.mark.parametrize(
    "text, labels",
    [
        ("Licensed under the Apache License, Version 2.0.", {"apache-2.0"}),
        ("SPDX-License-Identifier: GPL-2.0-or-later", {"gpl-2.0-or-later"}),
        ("Under the GNU Lesser General Public License, version 3", {"lgpl-3.0", "gpl"}),
        ("AGPLv3 or the MIT license", {"agpl-3.0", "mit"}),
        ("See https://creativecommons.org/licenses/by-nc-sa/4.0/", {"cc-by-nc-sa-4.0"}),
        ("Licensed under CC BY-NC 4.0.", {"cc-by-nc-4.0", "cc-by"}),
        ("A 3-Clause BSD License applies.", {"bsd-3-clause"}),
        ("Tous droits réservés. Alle Rechte vorbehalten.", {"reserved"}),
        ("Er kam mit dem Apache 2.0.61 zum MIT, with some artistic license.", set()),
    ],
)
def test_detects_known_notices(text, labels):
    assert {label for label, _, _ in detections(text)} == labels


def test_suppresses_contained_and_lower_priority_matches_but_not_partial_overlaps():
    patterns = {
        "inner": "b c",
        "first": "a b c",
        "second": "a b c",
        "overlapping": "c d",
    }
    rules = [Rule(label, ("c",), pattern, 1.0) for label, pattern in patterns.items()]
    rules.append(Rule("base", ("b",), "b", 1, True))
    expected = [
        ("first", 1, 3),
        ("base", 2, 2),
        ("overlapping", 3, 4),
        ("inner", 5, 6),
        ("base", 5, 5),
    ]
    assert detections("x a b c d b c", LicenseScanner(rules)) == expected


def test_keyword_prefilter_has_no_false_negatives():
    assert len(RULES) > 250
    for rule in RULES:

        @settings(
            max_examples=25,
            deadline=None,
            derandomize=True,
            suppress_health_check=list(HealthCheck),
        )
        @given(st.from_regex(rule.pattern, fullmatch=True))
        def assert_contains_keyword(match):
            assert any(
                f" {keyword} " in f" {match} " for keyword in rule.keywords
            ), rule

        assert_contains_keyword()


def test_base_phrases_match_brute_force_search(spark, tmp_path):
    texts = [
        None,
        "",
        "?!",
        "CC_BY cc\n\nby-cc by",
        "occ by, cc by, cc bye, K ALL RIGHTS RESERVEDé",
        "Lesser General Public License v3. all rights, reserved",
        f"{make_prose(0, 200_000)} All rights reserved." + " cc by" * 20_000,
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[5])]
    expected = []
    for doc_id, text in rows:
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        matches = {
            position: label
            for phrase, label in BASE_PHRASES.items()
            for position in range(len(words))
            if words[position : position + phrase.count(" ") + 1] == phrase.split()
        }
        match_bounds = min(matches, default=None), max(matches, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                *match_bounds,
                ",".join(sorted(set(matches.values()))),
            )
        )
    result = queries.license_labels(
        spark, write_tables(tmp_path, documents=rows)
    ).collect()
    assert_rows_equal([row[:6] for row in result], expected)
    assert {row[6:] for row in result if row.doc_id in (0, 5)} == {
        ("", 0.0),
        ("gpl,lgpl-3.0,reserved", 0.95),
    }


@pytest.mark.parametrize("rows", [[], [(1, "text")]])
def test_handles_column_name_collisions_and_empty_input(spark, rows):
    assert scan_licenses(make_dataframe(spark, "documents", rows)).collect() == [
        (1, 1, [])
    ] * len(rows)
