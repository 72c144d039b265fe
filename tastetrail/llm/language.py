"""Span-level language identification for mixed-language text.

Each word's script determines its candidate languages. Character n-grams score the word against each candidate, and
Viterbi decoding finds the best label sequence given a penalty for every language switch.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastetrail.functions import ragged
from tastetrail.llm import texts as tx

UNDETERMINED = "und"
# Unicode blocks by script. Japanese mixes kana and Han within a word, so they count as one script.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x036F),
        (0x1D00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0x2DE0, 0x2DFF), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF), (0xFB1D, 0xFB4F)],
    "Arabic": [
        (0x0600, 0x06FF),
        (0x0750, 0x077F),
        (0x08A0, 0x08FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF), (0x2D00, 0x2D2F)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Han and kana": [
        (0x3005, 0x30FF),
        (0x3400, 0x9FFF),
        (0xF900, 0xFAFF),
        (0xFF66, 0xFF9F),
        (0x20000, 0x323AF),
    ],
}
# Script ID 0 is reserved for non-word characters, and the last ID for letters outside all ranges.
N_SCRIPTS = len(SCRIPT_RANGES) + 2
# A language is a candidate for a script if at least this fraction of its letters use that script.
MIN_SCRIPT_SHARE = 0.05
LONGEST_GRAM, GRAM_BITS = 4, 17
N_GRAMS = 1 << GRAM_BITS
# Interpolation weight of the pooled n-gram frequencies in each language's distribution.
SMOOTHING = 0.01
# Caps the model size at 128 MB, since it is collected to the driver and broadcast.
MAX_LANGUAGES = 256
# In log-likelihood units. Per-word evidence is clipped so that one word in a shared script cannot force a switch.
SWITCH_PENALTY, MAX_WORD_EVIDENCE = 14.0, 8.0
EXCLUDED_SCORE = -1e6
MIN_SCORE = 0.3
# Parallel Viterbi decoding: the maximum number of chunks per text and the minimum chunk size in words.
MAX_ENTRIES, STRETCH_WORDS = 64, 200

_LABELS_SCHEMA = "struct<lang string, score double, spans array<struct<start long, end long, lang string, confidence double>>>"


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram log-frequencies and a script mask per language, ordered by descending training letter count."""

    languages: list[str]
    gram_scores: np.ndarray
    writes: np.ndarray


class _Alphabet:
    """Lookup tables by code point: a letter mask and the script ID of each letter and combining mark."""

    def __init__(self) -> None:
        char_classes = tx.build_character_class_table(r"\p{L}", r"\p{M}")
        self.is_letter = char_classes == 1
        self.script = np.full(len(char_classes), N_SCRIPTS - 1, np.uint8)
        for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 1):
            for first, last in ranges:
                self.script[first : last + 1] = script_id
        self.script[char_classes == 0] = 0


class _Words:
    """A batch of texts tokenized into words: single-script runs of letters and marks with at least one letter.

    ``codes``, ``begins`` and ``ends`` have one entry per word; ``script`` and ``n_letters`` have one per distinct word.
    """

    def __init__(self, texts: pa.Array, alphabet: _Alphabet) -> None:
        code_points, text_lengths = tx.to_code_points(pc.utf8_lower(texts))
        scripts = alphabet.script.take(code_points)
        run_offsets = np.concatenate(
            [[0], np.flatnonzero(scripts[1:] != scripts[:-1]) + 1, [len(code_points)]]
        )
        word_runs = np.flatnonzero(scripts[run_offsets[:-1]])
        encoded = (
            tx.split_at_offsets(code_points, run_offsets)
            .take(word_runs)
            .dictionary_encode()
        )
        vocab_bytes, word_offsets = tx.to_byte_buffer(encoded.dictionary)
        self._spelling = vocab_bytes.view(np.uint32)
        word_offsets = word_offsets // code_points.itemsize
        self._lengths = np.diff(word_offsets)
        self.script = alphabet.script[self._spelling[word_offsets[:-1]]]
        self.n_letters = np.diff(
            tx.sizes_to_offsets(alphabet.is_letter[self._spelling])[word_offsets]
        )

        codes = encoded.indices.to_numpy()
        has_letter = self.n_letters[codes] > 0
        self.codes = codes[has_letter]
        word_runs = word_runs[has_letter]
        self.begins = run_offsets[word_runs]
        self.ends = run_offsets[word_runs + 1]
        self.text_borders = tx.sizes_to_offsets(text_lengths)
        self.per_text = np.diff(self.begins.searchsorted(self.text_borders))

    def grams(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashed character n-grams of the distinct words, and the number of columns per word.

        There is one row per n-gram length and one column per end position: each character, plus a trailing space.
        """
        n_grams = self._lengths + 1
        starts = ragged.start_offsets(self._lengths + LONGEST_GRAM) + LONGEST_GRAM - 1
        padded = np.full((self._lengths + LONGEST_GRAM).sum(), ord(" "), np.uint64)
        padded[ragged.concat_ranges(starts, self._lengths)] = self._spelling
        gram_ends = ragged.concat_ranges(starts, n_grams)
        hashes = np.zeros(len(gram_ends), np.uint64)
        grams = np.empty((LONGEST_GRAM, len(gram_ends)), np.intp)
        for lag in range(LONGEST_GRAM):
            hashes = (hashes + padded[gram_ends - lag]) * tx.GOLDEN_GAMMA
            grams[lag] = hashes >> np.uint64(64 - GRAM_BITS)
        return grams, n_grams


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model from the n-gram and script counts of each full ``text``, grouped by ``lang``.

    Tasks pre-aggregate, so only counts are shuffled. Rows with a null ``lang`` or no letters are skipped, duplicate
    rows are counted each time, and other columns are ignored. Without training data, the model has no languages.
    More than ``MAX_LANGUAGES`` languages raise an error.
    """
    tx.configure_arrow_batch_size(docs.sparkSession)
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), tx.sanitize_text("text")
    )
    partial_counts = labelled.toDF("lang", "text").mapInArrow(
        _count_features, "lang string, feature long, n long"
    )
    counts = partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    # The feature space has a fixed size, so the collected lists are bounded.
    by_lang = counts.groupBy("lang").agg(
        F.collect_list("feature").alias("features"), F.collect_list("n").alias("n")
    )
    table = by_lang.orderBy("lang").limit(MAX_LANGUAGES + 1).toArrow()
    if len(table) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    matrix = np.zeros((len(table), N_GRAMS + N_SCRIPTS), np.float32)
    matrix[
        tx.segment_ids(ragged.list_lengths(table["n"])),
        ragged.values(table["features"]),
    ] = ragged.values(table["n"])
    order = np.argsort(-matrix[:, N_GRAMS:].sum(axis=1), kind="stable")
    gram_freqs, script_freqs = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(matrix[order], [N_GRAMS])
    )
    # An n-gram unseen in training gets the same score in every language.
    pooled_freqs = gram_freqs.sum(axis=0) / max(len(table), 1) + 1e-12
    gram_scores = (
        np.log((1 - SMOOTHING) * gram_freqs + SMOOTHING * pooled_freqs) / LONGEST_GRAM
    )
    return LanguageModel(
        table["lang"].take(order).to_pylist(),
        gram_scores,
        script_freqs >= MIN_SCRIPT_SHARE,
    )


def language_labels(
    model: LanguageModel,
    text: Column | str = "text",
    switch_penalty: float = SWITCH_PENALTY,
) -> Column:
    """Return a struct of ``lang``, ``score`` and ``spans`` for each text, without truncating long texts.

    Each span has zero-based ``start`` and ``end`` code point offsets, a ``lang`` and its posterior as ``confidence``.
    The text's ``lang`` has the highest confidence-weighted letter count, and ``score`` is that count divided by the
    total number of letters. Ties go to the language with more training letters. Letters in a script unknown to the
    model count towards no language. Null text, text without letters, or a model without languages gives ``und``, a
    score of 0 and no spans.
    """

    def make_kernel() -> tx.Kernel:
        alphabet = _Alphabet()
        return lambda texts: _label(_Words(texts, alphabet), model, switch_penalty)

    # The Viterbi lattice has one row per language, so use smaller slices when there are many languages.
    return tx.map_texts(
        text,
        make_kernel,
        _LABELS_SCHEMA,
        8 * tx.SLICE_BYTES // max(len(model.languages), 8),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Return ``doc_id`` and the :func:`language_labels` fields for every row, regardless of ID, without a shuffle."""
    labels = language_labels(model, "text", switch_penalty)
    return docs.select("doc_id", labels.alias("labels")).select("doc_id", "labels.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows whose text is in one of the model's languages with a score of at least ``min_score``.

    A model without languages cannot score texts, so it keeps every row whose text contains a letter.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    labels = language_labels(model)
    return docs.filter(
        (labels["lang"] != UNDETERMINED) & (labels["score"] >= min_score)
    )


def decode_language_spans(
    scores: np.ndarray,
    n_words: np.ndarray,
    penalty: float,
    min_chunk_words: int = STRETCH_WORDS,
) -> tuple[np.ndarray, np.ndarray]:
    """Viterbi-decode ``scores[language, word]`` for a batch of texts, returning each span's first word and language.

    Texts are split into chunks that are decoded in parallel, one word per step. Each chunk continues into the next
    and corrects it until the scores converge (Maleki, Musuvathi and Mytkowicz 2014), so the result matches a
    sequential pass. Ties prefer the current language, then the lowest language index.
    """
    n_words = n_words[n_words > 0]
    first_words = ragged.start_offsets(n_words)
    chunk_sizes = np.maximum(-(-n_words // MAX_ENTRIES), min_chunk_words)
    n_chunks = -(-n_words // chunk_sizes)
    last_words = first_words + n_words - 1
    text_idx = tx.segment_ids(n_chunks)
    cursors = (
        first_words[text_idx]
        + ragged.concat_ranges(np.zeros_like(n_words), n_chunks) * chunk_sizes[text_idx]
    )
    has_next = np.ones(scores.shape[1], bool)
    has_next[last_words] = False
    # Score of the best path ending in each language, relative to the best path overall.
    path_scores = np.full_like(scores, -np.inf)
    while len(cursors):
        new_scores = scores.take(cursors, axis=1) + np.maximum(
            path_scores.take(cursors - 1, axis=1), -penalty
        )
        new_scores -= new_scores.max(axis=0)
        is_changed = (new_scores != path_scores.take(cursors, axis=1)).any(axis=0)
        path_scores[:, cursors] = new_scores
        cursors = cursors[is_changed & has_next[cursors]] + 1

    # Backtrack: a path last switched into a language just after that language trailed by more than the penalty.
    is_switch = np.roll(path_scores < -penalty, 1, axis=1)
    is_switch[:, first_words] = True
    last_switch = np.maximum.accumulate(
        is_switch * np.arange(len(has_next), dtype=np.int32), axis=1
    )
    language_at = np.full(len(has_next), -1, np.int16)
    while len(last_words):
        language = path_scores[:, last_words].argmax(axis=0)
        span_starts = last_switch[language, last_words]
        language_at[span_starts] = language
        last_words = span_starts[span_starts > first_words] - 1
        first_words = first_words[span_starts > first_words]
    span_starts = np.flatnonzero(language_at >= 0)
    return span_starts, language_at[span_starts]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    alphabet = _Alphabet()
    counts_by_lang = defaultdict(lambda: np.zeros(N_GRAMS + N_SCRIPTS))
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            counts = counts_by_lang[lang]
            if len(counts_by_lang) > MAX_LANGUAGES:
                raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
            for texts in tx.iter_slices(
                batch["text"].filter(pc.equal(batch["lang"], lang)), 2 * tx.SLICE_BYTES
            ):
                words = _Words(texts, alphabet)
                freqs = np.bincount(words.codes, minlength=len(words.script)).astype(
                    float
                )
                grams, n_grams = words.grams()
                counts[:N_GRAMS] += np.bincount(
                    grams.ravel(),
                    np.tile(np.repeat(freqs, n_grams), len(grams)),
                    N_GRAMS,
                )
                counts[N_GRAMS:] += np.bincount(
                    words.script, freqs * words.n_letters, N_SCRIPTS
                )
    for lang, counts in counts_by_lang.items():
        seen = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(seen)),
                "feature": seen,
                "n": counts[seen].astype(np.int64),
            }
        )


def _score_words(words: _Words, model: LanguageModel) -> np.ndarray:
    """Return ``[language, distinct word]`` log-likelihoods relative to the best candidate, or 0 if there is none."""
    grams, n_grams = words.grams()
    word_starts = ragged.start_offsets(n_grams)
    scores = np.stack(
        [
            np.add.reduceat(row.take(grams).sum(axis=0), word_starts)
            for row in model.gram_scores
        ]
    )
    is_candidate = model.writes[:, words.script]
    best_scores = scores.max(axis=0, where=is_candidate, initial=-np.inf)
    scores = np.where(
        is_candidate,
        np.maximum(scores - best_scores, -MAX_WORD_EVIDENCE),
        EXCLUDED_SCORE,
    )
    return np.where(is_candidate.any(axis=0), scores, 0)


def _label(words: _Words, model: LanguageModel, penalty: float) -> pa.StructArray:
    n_texts = len(words.per_text)
    names = pa.array([*model.languages, UNDETERMINED])
    first_words = last_words = span_langs = text_idx = np.empty(0, np.int64)
    text_langs = np.full(n_texts, len(model.languages))
    score = np.zeros(n_texts)
    confidence = np.empty(0)
    if model.languages and len(words.codes):
        word_scores = _score_words(words, model).take(words.codes, axis=1)
        first_words, span_langs = decode_language_spans(
            word_scores, words.per_text, penalty
        )
        last_words = np.append(first_words[1:], len(words.codes)) - 1
        text_idx = np.cumsum(words.per_text).searchsorted(first_words, side="right")
        span_scores = np.add.reduceat(word_scores, first_words, axis=1, dtype=float)
        likelihoods = np.exp(span_scores - span_scores.max(axis=0))
        confidence = likelihoods[
            span_langs, np.arange(len(first_words))
        ] / likelihoods.sum(axis=0)

        known_letters = words.n_letters * model.writes.any(axis=0)[words.script]
        votes = np.zeros((n_texts, len(model.languages)))
        np.add.at(
            votes,
            (text_idx, span_langs),
            confidence * np.add.reduceat(known_letters[words.codes], first_words),
        )
        n_letters = np.bincount(
            text_idx,
            np.add.reduceat(words.n_letters[words.codes], first_words),
            n_texts,
        )
        text_langs = np.where(n_letters > 0, votes.argmax(axis=1), text_langs)
        score = votes.max(axis=1) / np.maximum(n_letters, 1)
    offsets = words.text_borders[text_idx]
    spans = pa.StructArray.from_arrays(
        [
            words.begins[first_words] - offsets,
            words.ends[last_words] - offsets,
            names.take(span_langs),
            confidence,
        ],
        ["start", "end", "lang", "confidence"],
    )
    span_lists = tx.to_list_array(spans, np.bincount(text_idx, minlength=n_texts))
    return pa.StructArray.from_arrays(
        [names.take(text_langs), score, span_lists], ["lang", "score", "spans"]
    )
