"""Compute the last BPE token of every prefix by dynamic programming (van Antwerpen and Neubeck, 2024).

A token sequence is a valid byte-pair encoding if and only if every adjacent pair is the encoding of its own
bytes. Of the tokens that end at a given byte, exactly one is therefore compatible with the last token of the
preceding prefix. A *prefix table* stores that token for every byte, so the encoding of any prefix can be
recovered by backtracking. Tokens never cross piece boundaries, and all pieces are concatenated in one table.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import cache, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mastline.llm.arrays import from_binary, mix64, concat_ranges, to_binary

# A table entry is either UNKNOWN or a token ID, with this flag set at the first byte of a piece.
_TOKEN_START_FLAG = 1 << 30
_TOKEN_MASK = _TOKEN_START_FLAG - 1
UNKNOWN = -1

# Minimum number of active pieces for vectorized processing. Below this, pieces are processed one at a time.
_MIN_VECTORIZED_LANES = 48
# Log2 of the size of each worker's token pair compatibility cache.
_CACHE_BITS = 21


class Vocabulary:
    """A BPE vocabulary whose token ranks are also token IDs. The adjacent pair with the lowest rank merges first."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._ranks = ranks
        self._spellings = [
            tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)
        ]
        self.tokens = pa.array(self._spellings, pa.large_binary())
        data, offsets = from_binary(self.tokens)
        self._lengths = np.diff(offsets)
        # Sentinel ID that precedes the first token of a piece.
        self._start = len(self.tokens)

        # Trie of reversed tokens. Each level holds its edges and the token, if any, that each edge completes.
        self._trie: list[tuple[pa.Array, np.ndarray]] = []
        # For each token, its longest proper suffix that is also a token.
        self._shorter = np.full(len(self.tokens), UNKNOWN)
        ids = np.flatnonzero(self._lengths)
        nodes = np.zeros_like(ids)
        for depth in range(1, self._lengths.max() + 1):
            edges, nodes = np.unique(
                nodes << 8 | data[offsets[ids + 1] - depth], return_inverse=True
            )
            terminal_ids = np.full(len(edges), UNKNOWN)
            is_terminal = self._lengths[ids] == depth
            terminal_ids[nodes[is_terminal]] = ids[is_terminal]
            self._trie.append((pa.array(edges), terminal_ids))
            ids = ids[~is_terminal]
            nodes = nodes[~is_terminal]
            self._shorter[ids] = np.where(
                terminal_ids[nodes] == UNKNOWN, self._shorter[ids], terminal_ids[nodes]
            )

        self._verdicts = np.full(1 << _CACHE_BITS, UNKNOWN)
        self._merges = cache(self._merges)
        self._may_follow = lru_cache(1 << 14)(self._may_follow)

    def table_of(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Build the prefix table for the pieces delimited by ``offsets``."""
        table = np.full(len(data), UNKNOWN, np.int32)
        depths = concat_ranges(1, np.diff(offsets))
        longest = self._longest_tokens(data, depths)
        positions, stops = offsets[:-1], offsets[1:]
        while (active := positions < stops).sum() >= _MIN_VECTORIZED_LANES:
            positions = positions[active]
            stops = stops[active]
            self._settle(table, positions, longest[positions], depths[positions[0]])
            positions = positions + 1
        for position, stop in zip(positions[active].tolist(), stops[active].tolist()):
            piece = slice(position + 1 - depths[position], stop)
            self._walk(table[piece], longest[piece])
        return table

    def repair(
        self, table: np.ndarray, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Update a table in place after an edit, and return the number of entries recomputed per piece.

        Entries for new bytes, and for the first byte after each edit, must be :data:`UNKNOWN`.
        """
        longest = self._longest_tokens(data, concat_ranges(1, np.diff(offsets)))
        return np.array(
            [
                self._walk(table[start:stop], longest[start:stop])
                for start, stop in pairwise(offsets)
            ],
            int,
        )

    def read_off(
        self, table: np.ndarray, data: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backtrack through the table and return the token IDs of all pieces and the position of each token's last byte.

        A piece that is in the vocabulary encodes as that single token, even if no merge sequence produces it.
        """
        offsets = np.r_[np.flatnonzero(table & _TOKEN_START_FLAG), len(table)]
        starts = offsets[:-1]
        positions = offsets[1:] - 1
        tokens = table & _TOKEN_MASK
        piece_token_ids = (
            pc.index_in(to_binary(data, offsets), self.tokens)
            .fill_null(UNKNOWN)
            .to_numpy()
        )
        tokens[positions] = np.where(
            piece_token_ids == UNKNOWN, tokens[positions], piece_token_ids
        )
        is_token_end = np.zeros(len(table), bool)
        while len(positions):
            is_token_end[positions] = True
            positions = positions - self._lengths[tokens[positions]]
            starts, positions = (
                starts[positions >= starts],
                positions[positions >= starts],
            )
        return tokens[is_token_end], np.flatnonzero(is_token_end)

    def _longest_tokens(self, data: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Return the longest token ending at each byte. ``depths`` holds each byte's 1-based position in its piece."""
        longest = np.empty(len(data), np.int32)
        positions = np.arange(len(data))
        nodes = np.zeros_like(positions)
        for depth, (edges, terminal_ids) in enumerate(self._trie):
            in_piece = depths[positions] > depth
            if not len(positions := positions[in_piece]):
                break
            nodes = (
                pc.index_in(nodes[in_piece] << 8 | data[positions - depth], edges)
                .fill_null(UNKNOWN)
                .to_numpy()
            )
            positions = positions[nodes != UNKNOWN]
            nodes = nodes[nodes != UNKNOWN].astype(np.int64)
            longest[positions] = np.where(
                terminal_ids[nodes] == UNKNOWN, longest[positions], terminal_ids[nodes]
            )
        return longest

    def _settle(
        self, table: np.ndarray, positions: np.ndarray, tokens: np.ndarray, depth: int
    ) -> None:
        """Fill the entry at ``depth`` in many pieces at once, trying candidate tokens from longest to shortest."""
        flag = _TOKEN_START_FLAG if depth == 1 else 0
        while len(positions):
            lengths = self._lengths[tokens]
            prev_tokens = np.where(
                lengths == depth, self._start, table[positions - lengths] & _TOKEN_MASK
            )
            is_compatible = self._judge(prev_tokens.astype(np.int64) << 30 | tokens)
            table[positions[is_compatible]] = tokens[is_compatible] | flag
            positions = positions[~is_compatible]
            tokens = self._shorter[tokens[~is_compatible]]

    def _walk(self, piece: np.ndarray, longest: np.ndarray) -> int:
        """Fill the entries of one piece sequentially, and return how many had to be computed.

        An entry looks back at most the maximum token length. Once that many consecutive entries are
        unchanged, or all entries since the start of the piece are, the following ones are still valid.
        """
        entries, n_computed = piece.tolist(), 0
        n_unchanged = max_token_length = len(self._trie)
        for position, token in enumerate(longest.tolist()):
            old_entry = entries[position]
            flag = 0 if position else _TOKEN_START_FLAG
            if (
                n_unchanged >= max_token_length
                and old_entry != UNKNOWN
                and old_entry & _TOKEN_START_FLAG == flag
            ):
                continue
            while True:
                prev_end = position - len(self._spellings[token])
                if self._may_follow(
                    self._start if prev_end < 0 else entries[prev_end] & _TOKEN_MASK,
                    token,
                ):
                    break
                token = int(self._shorter[token])
            entries[position], n_computed = token | flag, n_computed + 1
            n_unchanged = n_unchanged + 1 if entries[position] == old_entry else 0
        piece[:] = entries
        return n_computed

    def _judge(self, pairs: np.ndarray) -> np.ndarray:
        """Evaluate :meth:`_may_follow` for a batch of packed token pairs, most of which are cache hits."""
        slots = mix64(pairs) >> np.uint64(64 - _CACHE_BITS)
        cache_entries = self._verdicts[slots]
        if (is_miss := cache_entries >> 1 != pairs).any():
            new_pairs, inverse = np.unique(pairs[is_miss], return_inverse=True)
            is_compatible = [
                self._may_follow(pair >> 30, pair & _TOKEN_MASK)
                for pair in new_pairs.tolist()
            ]
            self._verdicts[slots[is_miss]] = cache_entries[is_miss] = (
                new_pairs << 1 | is_compatible
            )[inverse]
        return (cache_entries & 1).astype(bool)

    def _may_follow(self, left: int, right: int) -> bool:
        """Return whether two tokens' bytes encode back to the same pair, with no merge across their boundary."""
        right_merges = self._merges(right)
        if left == self._start or not right_merges:
            return bool(right_merges)
        left_merges = self._merges(left)
        left_step = 0
        right_step = 0
        while True:
            (left_rank, _, left_part), (right_rank, right_part, _) = (
                left_merges[left_step],
                right_merges[right_step],
            )
            boundary_rank = self._ranks.get(left_part + right_part, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                right_step += 1
            elif left_rank < math.inf:
                left_step += 1
            else:
                return True

    def _merges(self, token: int) -> list[tuple[float, bytes, bytes]]:
        """Return a token's merge steps as (next merge rank, first part, last part), or [] if merges cannot produce it."""
        parts = [bytes([byte]) for byte in self._spellings[token]]
        steps = []
        while len(parts) > 1:
            rank, index = min(
                (self._ranks.get(b"".join(pair), math.inf), index)
                for index, pair in enumerate(pairwise(parts))
            )
            if rank == math.inf:
                return []
            steps.append((rank, parts[0], parts[-1]))
            parts[index : index + 2] = [self._spellings[rank]]
        return [*steps, (math.inf, parts[0], parts[0])]
