"""Word-level tokenization cache. Encoding each distinct word once saves about 90% of the tokenizer's work."""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mastline.llm.arrays import from_binary, reduce_lists, to_binary

# Per-worker size limit for cached words and token ids.
_MAX_CACHE_BYTES = 48 << 20


def _byte_mask(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_LETTERS = _byte_mask(string.ascii_letters.encode())
_WORD_ENDS = _byte_mask(b".,!?;:\n")
# The UTF-8 lead bytes of all whitespace and control characters.
_MAYBE_WHITESPACE = _byte_mask(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3")


def find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets where byte-level tokenizers always split: before a word's leading space and after its last letter.

    A boundary depends only on the byte before it and the two after it.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces] = ~_MAYBE_WHITESPACE[data[spaces + 1]]
    before_delimiters = np.flatnonzero(_WORD_ENDS[data[1:]])
    is_boundary[before_delimiters + 1] = _LETTERS[data[before_delimiters]]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class WordCache:
    """Encodes texts by caching ``encode_fn``, which maps distinct words to a list of token ids for each."""

    def __init__(self, encode_fn: Callable[[pa.Array], pa.Array]) -> None:
        self._ask = encode_fn
        self._words = pa.array([], pa.large_string())
        self._ids = encode_fn(self._words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts, and the token count per text."""
        data, text_offsets = from_binary(texts)
        word_offsets = find_word_boundaries(data, text_offsets)
        encoded = (
            to_binary(data, word_offsets).view(pa.large_string()).dictionary_encode()
        )
        ids = self._recall(encoded.dictionary).take(encoded.indices)
        counts = reduce_lists(
            np.add,
            ids.value_lengths().to_numpy(),
            np.searchsorted(word_offsets, text_offsets),
        )
        return ids.flatten().to_numpy(), counts

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words, encoding cache misses. No eviction, as frequent words appear early."""
        positions = pc.index_in(self._words, words)
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        new_words = words.take(misses)
        new_ids = self._ask(new_words)
        ids = pa.concat_arrays([self._ids.filter(positions.is_valid()), new_ids])
        if self._words.nbytes + self._ids.nbytes < _MAX_CACHE_BYTES:
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        return ids.take(np.argsort(np.concatenate([hits, misses])))
