"""Language-agnostic document-level features that distinguish prose from spam, menus and machine-generated text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tastetrail.functions import ragged
from tastetrail.llm import texts as tx

# Order matters: each character is assigned to the first class that matches it.
CHARACTER_CLASSES = {
    "capitals": r"\p{Lu}",
    "letters": r"[\p{L}\p{M}]",
    "digits": r"\p{N}",
    "line_ends": r"\n",
    "spaces": r"\s",
    "exclamations": r"[!?¡¿！？]",
    "stops": r"\p{Terminal_Punctuation}",
    "quotes_and_brackets": r"""["'\p{Pd}\p{Ps}\p{Pe}\p{Pi}\p{Pf}]""",
    "symbols": r"[\p{P}\p{S}]",
}
FEATURES = (
    "unprintable",
    *CHARACTER_CLASSES,
    "length",
    "word_length",
    "short_words",
    "long_words",
    "letterless_words",
    "commonest_word",
    "repeated_words",
    "repeated_pairs",
    "repeated_phrases",
    "repeated_lines",
    "unfinished_lines",
    "line_length",
)
SHORT_WORD, LONG_WORD, PHRASE_WORDS = 3, 20, 5
# Long texts naturally repeat unigrams and bigrams, so their repetition is counted within segments of this many words.
SEGMENT_WORDS = 200


def quality_features(text: Column | str) -> Column:
    """Return an array with one value, roughly in [0, 1], per entry of ``FEATURES``. Null text is treated as empty."""

    def make_kernel() -> tx.Kernel:
        class_table = tx.build_character_class_table(*CHARACTER_CLASSES.values())
        return lambda texts: ragged.from_matrix(measure(texts, class_table))

    return tx.map_texts(text, make_kernel, "array<float>")


def measure(texts: pa.Array, class_table: np.ndarray) -> np.ndarray:
    """Compute the feature matrix, with one row per text, using the given character class lookup table."""
    code_points, n_code_points = tx.to_code_points(texts)
    n_classes = len(CHARACTER_CLASSES) + 1
    flat_indices = np.repeat(
        np.arange(len(texts)) * n_classes, n_code_points
    ) + class_table.take(code_points)
    class_counts = np.bincount(flat_indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )
    # Take square roots so that frequent classes do not dominate rare ones.
    char_features = np.sqrt(class_counts / n_code_points[:, None])
    return np.column_stack(
        [char_features, *_word_features(texts), *_line_features(texts)]
    ).astype(np.float32)


def _word_features(texts: pa.Array) -> list[np.ndarray]:
    words, codes, n_words = tx.dictionary_encode_parts(pc.utf8_split_whitespace(texts))
    word_lengths = pc.utf8_length(words).to_numpy()
    has_letter = pc.match_substring_regex(words, r"\pL").to_numpy(False)
    hashes = tx.hash_strings(words)[codes]
    n_segments = -(-n_words // SEGMENT_WORDS)
    remaining_words = (
        np.repeat(n_words, n_segments)
        - ragged.concat_ranges(np.zeros_like(n_words), n_segments) * SEGMENT_WORDS
    )
    unigrams, bigrams = (
        tx.shingle_multisets(hashes, np.minimum(remaining_words, SEGMENT_WORDS), width)
        for width in (1, 2)
    )
    top_word_counts = np.maximum.reduceat(
        unigrams.counts, ragged.start_offsets(unigrams.sizes)
    )
    return [
        _squash_counts(n_words),
        _mean(np.minimum(word_lengths, LONG_WORD)[codes], n_words) / LONG_WORD,
        _mean((has_letter & (word_lengths <= SHORT_WORD))[codes], n_words),
        _mean((word_lengths > LONG_WORD)[codes], n_words),
        _mean(~has_letter[codes], n_words),
        _segment_sums(top_word_counts - 1, n_segments) / np.maximum(n_words, 1),
        *(
            _repetition_ratio(
                ngrams._replace(sizes=_segment_sums(ngrams.sizes, n_segments))
            )
            for ngrams in (unigrams, bigrams)
        ),
        _repetition_ratio(tx.shingle_multisets(hashes, n_words, PHRASE_WORDS)),
    ]


def _line_features(texts: pa.Array) -> list[np.ndarray]:
    lines, codes, n_lines = tx.dictionary_encode_parts(pc.split_pattern(texts, "\n"))
    has_terminal_punct = pc.match_substring_regex(
        lines, r"""[.!?"'”»。！？।؟]\s*$"""
    ).to_numpy(False)
    return [
        _repetition_ratio(
            tx.shingle_multisets(tx.hash_strings(lines)[codes], n_lines, 1)
        ),
        _mean(~has_terminal_punct[codes], n_lines),
        _squash_counts(_mean(pc.utf8_length(lines).to_numpy()[codes], n_lines)),
    ]


def _segment_sums(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.diff(tx.sizes_to_offsets(counts)[tx.sizes_to_offsets(sizes)])


def _mean(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return _segment_sums(counts, sizes) / np.maximum(sizes, 1)


def _repetition_ratio(multisets: tx.Multisets) -> np.ndarray:
    return 1 - 1 / np.maximum(_mean(multisets.counts, multisets.sizes), 1)


def _squash_counts(counts: np.ndarray) -> np.ndarray:
    """Log-scale counts into [0, 1), so that length alone cannot give a very long text an extreme score."""
    return np.tanh(np.log1p(counts) / 8)
