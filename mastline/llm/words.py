"""Vectorized word tokenization that represents a batch of texts as indices into the batch's vocabulary."""

from __future__ import annotations

import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mastline.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    mix64,
    concat_ranges,
    reduce_lists,
    to_binary,
)

_SPACE = ord(" ")


def _make_translation_table(separators: str) -> bytes:
    """Build a byte translation table that maps separators to spaces and lowercases ASCII letters."""
    return bytes(
        _SPACE if chr(byte) in separators else byte for byte in range(256)
    ).lower()


def _ascii_except(excluded: str) -> str:
    return "".join(
        character for character in map(chr, range(128)) if character not in excluded
    )


# Translation tables that define the word characters. Non-ASCII characters always count as word characters.
NON_WHITESPACE = _make_translation_table(string.whitespace)
ALPHANUMERIC = _make_translation_table(
    _ascii_except(string.ascii_letters + string.digits)
)
ALPHABETIC = _make_translation_table(_ascii_except(string.ascii_letters))


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. The words of text ``i`` are ``vocabulary[numbers[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    numbers: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def lowered(self) -> TokenizedTexts:
        """Return a copy with all words lowercased, including non-ASCII characters."""
        return replace(self, vocabulary=pc.utf8_lower(self.vocabulary))

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_bytes`` bytes, stable across processes."""
        data, offsets = from_binary(self.vocabulary)
        positions = concat_ranges(0, np.diff(offsets))
        terms = mix64((positions + 1 << 8) + data)
        if prefix_bytes is not None:
            terms[positions >= prefix_bytes] = 0
        return mix64(reduce_lists(np.add, terms, offsets))[self.numbers]

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of every shingle of ``size`` words, and the offsets of each text's shingles.

        A non-empty text with fewer than ``size`` words produces a single shingle.
        """
        counts = self.counts
        n_shingles = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
        padded_offsets = lengths_to_offsets(np.maximum(counts, size))
        padded = np.zeros(padded_offsets[-1] + size, np.uint64)
        padded[concat_ranges(padded_offsets[:-1], counts)] = self.hashes()
        factors = mix64(np.arange(1, size + 1)) | np.uint64(1)
        combined = sum(
            padded[i : i - size] * factor for i, factor in enumerate(factors)
        )
        return mix64(
            combined[concat_ranges(padded_offsets[:-1], n_shingles)]
        ), lengths_to_offsets(n_shingles)


def split_words(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    """Split texts into words, lowercasing ASCII letters. A null text has no words."""
    data, text_offsets = from_binary(texts)
    normalized = data.tobytes().translate(translation_table)
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = np.frombuffer(normalized, np.uint8) != _SPACE
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary & next_in_word)
    ends = np.flatnonzero(is_boundary & prev_in_word)
    word_bytes = np.frombuffer(normalized.translate(None, b" "), np.uint8)
    encoded = (
        to_binary(word_bytes, lengths_to_offsets(ends - starts))
        .view(pa.large_string())
        .dictionary_encode()
    )
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
    )
