"""Static range asymmetric numeral system (rANS) coding (Duda, 2013) with interleaved lanes (Giesen, 2014).

Symbol ``i`` belongs to lane ``i % n_lanes``. Each step is vectorized across all lanes, which
share one stream of 32-bit words. A lane's state stays in ``[2**31, 2**63)``.
"""

from __future__ import annotations

import numpy as np

from mastline.llm.arrays import lengths_to_offsets, lengths_to_parent_indices

_STATE_LOWER_BOUND = 1 << 31
_WORD_BITS = 32
_MAX_LANES = 4096
# Each lane stores an 8-byte state, so amortize that overhead over this many symbols.
_SYMBOLS_PER_LANE = 512


def scale_counts(counts: np.ndarray) -> np.ndarray:
    """Scale counts to frequencies that sum to a power of two. Nonzero counts get nonzero frequencies."""
    total = 1 << max(20, len(counts).bit_length() + 3)
    present = counts > 0
    frequencies = present + (
        counts / max(counts.sum(), 1) * (total - present.sum())
    ).astype(np.int64)
    frequencies[counts.argmax()] += total - frequencies.sum()
    return frequencies


class RansCoder:
    """Encodes and decodes independent blocks of symbols using a shared frequency table."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self.frequencies = np.asarray(frequencies, np.int64)
        self.starts = lengths_to_offsets(self.frequencies)
        self.bits = int(self.starts[-1]).bit_length() - 1
        self.symbol_at = lengths_to_parent_indices(self.frequencies).astype(
            np.min_scalar_type(len(frequencies))
        )

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the final lane states, which initialize the decoder, and the encoded words in decoding order."""
        n_lanes = min(max(len(symbols) // _SYMBOLS_PER_LANE, 1), _MAX_LANES)
        states = np.full(n_lanes, _STATE_LOWER_BOUND, np.int64)
        words = [np.zeros(0, "<u4")]
        for offset in reversed(range(0, len(symbols), n_lanes)):
            batch = symbols[offset : offset + n_lanes].astype(np.intp)
            state = states[: len(batch)]
            frequency = self.frequencies[batch]
            if not frequency.all():
                raise ValueError("a symbol has no frequency in the table")
            renorm_lanes = np.flatnonzero(state >> (63 - self.bits) >= frequency)
            words.append(state[renorm_lanes].astype("<u4"))
            state[renorm_lanes] >>= _WORD_BITS
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (quotient << self.bits) + remainder + self.starts[batch]
        return states, np.concatenate(words[::-1])

    def decode(
        self, states: np.ndarray, words: np.ndarray, n_symbols: int
    ) -> np.ndarray:
        """Decode ``n_symbols`` symbols from the output of :meth:`encode`."""
        states = states.astype(np.int64)
        symbols = np.empty(n_symbols, "<u4")
        words_read = 0
        for offset in range(0, n_symbols, len(states)):
            state = states[: n_symbols - offset]
            slot = state & ((1 << self.bits) - 1)
            symbols[offset : offset + len(state)] = batch = self.symbol_at[slot].astype(
                np.intp
            )
            state[:] = (
                self.frequencies[batch] * (state >> self.bits)
                + slot
                - self.starts[batch]
            )
            renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            state[renorm_lanes] = (
                state[renorm_lanes] << _WORD_BITS
                | words[words_read : words_read + len(renorm_lanes)]
            )
            words_read += len(renorm_lanes)
        return symbols
