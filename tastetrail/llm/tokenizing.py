"""Tokenize full texts into token ids with a pretrained ``tokenizers`` vocabulary."""

import os
import string
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from tastetrail.llm.texts import (
    sizes_to_offsets,
    split_at_offsets,
    to_byte_buffer,
    iter_slices,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")
# Bytes of text encoded per batch, and the size limit of each worker's word-to-ids cache.
ENCODING_BYTES = 4 << 20
REMEMBERED_BYTES = 32 << 20
# UTF-8 lead bytes of non-ASCII whitespace characters.
WIDE_SPACE_LEADS = [0xC2, 0xE1, 0xE2, 0xE3]
_SPACE, _LINE_FEED, _STOP, _COMMA = b" \n.,"
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# Number of uncached words concatenated into one tokenizer input; per-call overhead is as costly as encoding a word.
_FUSED_WORDS = 256


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition. It is serialized with the tasks, so executors do not need a copy of the file.

    With ``specials_as_text``, special tokens that appear literally in a text are encoded as ordinary text, so the
    input cannot inject an end-of-document token.
    """

    definition: str = field(repr=False)
    specials_as_text: bool = True

    @classmethod
    def load(
        cls, path: str | None = None, specials_as_text: bool = True
    ) -> "Vocabulary":
        """Load a tokenizer file, defaulting to the byte-level vocabulary in ``TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        return cls(file.read_text(encoding="utf-8"), specials_as_text)


class Encoder:
    """Encodes batches of texts on a single worker, without adding special tokens.

    A byte-level tokenizer never merges across the space or line feed before a word, or the period or comma after
    one. For these tokenizers, texts are split at those boundaries and each distinct word is encoded once, which
    produces the same ids many times faster. Other tokenizers encode whole texts.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(vocabulary.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = vocabulary.specials_as_text
        self._by_word = _is_byte_level_bpe(tokenizer)
        added_tokens = {
            token_id: token.content.encode()
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        # Byte-level tokens use one character per byte.
        id_to_token = {
            token_id: token for token, token_id in tokenizer.get_vocab().items()
        } | added_tokens
        self._token_bytes = np.array(
            [
                len(id_to_token.get(token_id, ""))
                for token_id in range(max(id_to_token) + 1)
            ]
        )
        ambiguous_bytes = [
            *range(_SPACE + 1),
            *WIDE_SPACE_LEADS,
            *(content[0] for content in added_tokens.values()),
        ]
        self._opens_word = ~np.isin(np.arange(256), ambiguous_bytes)
        self._words = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids, with ``end_id`` after each text, and the per-text counts including ``end_id``."""
        data, text_offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._by_word:
            starts = (
                np.flatnonzero((data[:-1] == _SPACE) | (data[:-1] == _LINE_FEED)) + 1
            )
            starts = starts[self._opens_word[data[starts]] & ~is_boundary[starts]]
            punctuation = np.flatnonzero((data[1:] == _STOP) | (data[1:] == _COMMA)) + 1
            for split_points in (
                starts - 1,
                starts[data[starts - 1] == _LINE_FEED],
                punctuation[_IS_LETTER[data[punctuation - 1]]],
            ):
                is_boundary[split_points] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = split_at_offsets(data, word_offsets).dictionary_encode()
        ids, id_offsets = to_byte_buffer(
            self._ids_of(words.dictionary).take(words.indices)
        )
        ends = id_offsets[word_offsets.searchsorted(text_offsets)] // ID_TYPE.itemsize
        return np.insert(ids.view(ID_TYPE), ends[1:], end_id), np.diff(ends) + 1

    def _ids_of(self, words: pa.Array) -> pa.Array:
        # Look up the cache in the batch, so the hash table is built on the batch's words rather than the whole cache.
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays(
            [self._ids, *map(self._tokenize, iter_slices(uncached_words))]
        )
        ids = self._ids.take(cache_indices)
        while self._words.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            # Frequent words are cached early, so evict the newer half.
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        return ids

    def _tokenize(self, words: pa.Array) -> pa.Array:
        """Return each word's ids. Space-prefixed words are concatenated for encoding, then split by byte offset."""
        if not self._by_word:
            return split_at_offsets(*self._encode_each(words))
        data, offsets = to_byte_buffer(words)
        space_prefixed = np.flatnonzero(np.diff(offsets) > 1)
        space_prefixed = space_prefixed[
            (data[offsets[space_prefixed]] == _SPACE)
            & self._opens_word[data[offsets[space_prefixed] + 1]]
        ]
        ids, _ = self._encode_each(
            split_at_offsets(
                data,
                np.delete(offsets, space_prefixed[space_prefixed % _FUSED_WORDS > 0]),
            )
        )
        return split_at_offsets(
            ids, sizes_to_offsets(self._token_bytes[ids]).searchsorted(offsets)
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.cast(pa.large_string()).to_numpy(False).tolist()
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        id_lists = pa.array(
            [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
        )
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()


def _is_byte_level_bpe(tokenizer: Tokenizer) -> bool:
    """Return whether this is plain byte-level BPE, with the standard split regex and tokens that preserve every byte."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and None not in map(model.token_to_id, pre_tokenizer.alphabet())
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any(
            delimiter in token.content
            for token in added_tokens
            for delimiter in " \n.,"
        )
    )
