"""Batch encoding of texts to token ids.

Most words in a batch are duplicates. A byte-level tokenizer never merges across the space before a word, so each
distinct word is encoded once and the texts are assembled from those ids, several times faster than encoding each text.
"""

import json
import os
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from furrowlake.llm.arrays import as_bytes, as_lists, bounds

_WORDS_PER_CALL = 256

# An encoder caches token ids for the first distinct words it sees, up to this limit, which covers all frequent words.
_WORD_CACHE_SIZE = 500_000

# Bytes that can start a UTF-8 whitespace character. A space before one of them may be part of a longer token.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def _splits_before_spaces(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("add_prefix_space"),
            pre_tokenizer.get("use_regex", True),
        )
        == ("ByteLevel", False, True)
        and not any(
            definition["model"].get(key)
            for key in ("continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(
            token["content"].isascii()
            and " " not in token["content"]
            and not (token["lstrip"] or token["rstrip"])
            for token in definition["added_tokens"]
        )
    )


def _split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each space that starts a word. Return the words and each text's offset into them."""
    joined = b"".join([*as_bytes(texts), b"  "])
    text_offsets = bounds(pc.binary_length(texts).to_numpy())
    codes = np.frombuffer(joined, np.uint8)
    is_boundary = codes[:-1] == ord(" ")
    is_boundary[is_boundary] = ~_MAY_START_SPACE[codes[1:][is_boundary]]
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(joined)],
    )
    return words.dictionary_encode(), np.searchsorted(offsets, text_offsets)


class Encoder:
    """A tokenizer loaded from the contents of a ``tokenizers`` JSON file. Never adds special tokens or truncates."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _splits_before_spaces(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known_words = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self._by_words:
            encoded = [self._ids(text) for text in as_bytes(texts)]
            return np.fromiter(chain.from_iterable(encoded), np.int32), np.array(
                list(map(len, encoded))
            )
        words, word_offsets = _split_words(texts)
        ids = self._look_up(words.dictionary).take(words.indices)
        return ids.flatten().to_numpy(), np.diff(
            ids.offsets.to_numpy()[word_offsets]
        ).astype(np.int64)

    def _ids(self, text: bytes) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )[0].ids

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, encoding only the cache misses."""
        indices = (
            pc.index_in(distinct_words, self._known_words).fill_null(-1).to_numpy()
        )
        uncached_words = distinct_words.filter(indices < 0)
        ids = pa.concat_arrays([self._known_ids, self._encode_words(uncached_words)])
        indices = np.where(
            indices < 0, len(self._known_words) + np.cumsum(indices < 0) - 1, indices
        )
        self._known_words = pa.concat_arrays([self._known_words, uncached_words])[
            :_WORD_CACHE_SIZE
        ]
        self._known_ids = ids[:_WORD_CACHE_SIZE]
        return ids.take(indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in concatenated chunks, then split the ids back into words using token byte lengths."""
        offsets = bounds(pc.binary_length(words).to_numpy())
        joined = b"".join(as_bytes(words))
        codes = np.frombuffer(joined + b"  ", np.uint8)
        is_chunk_start = (
            (codes[offsets] != ord(" "))
            | _MAY_START_SPACE[codes[offsets + 1]]
            | (np.diff(offsets, append=0) < 2)
        )
        is_chunk_start[::_WORDS_PER_CALL] = True
        encoded_chunks = (
            self._ids(joined[start:stop])
            for start, stop in pairwise(offsets[is_chunk_start].tolist())
        )
        ids = np.fromiter(chain.from_iterable(encoded_chunks), np.int32)
        return as_lists(
            ids, np.diff(np.searchsorted(bounds(self._token_bytes[ids]), offsets))
        )
