"""Shuffle-free byte-level byte-pair encoding (BPE) and decoding based on a rank file.

A regex pre-tokenizes each text into pieces, and each piece is encoded using its
:mod:`prefix table <mastline.llm.prefix_tables>`. The tables can also be stored alongside the texts for
incremental updates: an append computes only the entries for the new bytes, and an edit only the entries
near it. The resulting ids are identical to those from re-encoding the new text from scratch.

Token ids are stored as little-endian unsigned 32-bit integers. There are no special tokens.
"""

from __future__ import annotations

import base64
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mastline.errors import InputError
from mastline.llm.arrays import lengths_to_offsets, from_binary, reduce_lists, to_binary
from mastline.llm.prefix_tables import UNKNOWN, Vocabulary
from mastline.llm.tasks import Columns, select_id_and_text, map_chunks, to_valid_utf8
from mastline.llm.word_memory import WordCache, find_word_boundaries

# Standard byte-level pre-tokenization pattern: contractions, words, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ID, _ENTRY = np.dtype("<u4"), np.dtype("<i4")
_ENCODED_SCHEMA = "doc_id long, n_tokens long, token_ids binary"
_PREFIX_TABLE_SCHEMA = "doc_id long, text string, prefix_table binary"


@dataclass(frozen=True)
class BpeEncoding:
    """The contents of a rank file (one base64 token and its rank per line) and the pre-tokenization pattern."""

    rank_lines: bytes = field(repr=False)
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> BpeEncoding:
        encoding = cls(Path(path).read_bytes(), pattern)
        if sum(len(token) == 1 for token in encoding.ranks()) < 256:
            raise InputError(
                f"{path} is not byte-level: some single bytes have no rank"
            )
        return encoding

    def ranks(self) -> dict[bytes, int]:
        fields = self.rank_lines.split()
        return dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
        )


def encode_documents(docs: DataFrame, code: BpeEncoding) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``token_ids`` for every row, including duplicates and null ids.

    A null or empty text has no tokens. Texts are never truncated, and encoding takes linear time even if a
    text is a single piece. Ties between equal-rank merges go to the leftmost. Other columns are ignored
    regardless of their names, and empty input produces empty output.
    """
    return _map_with_codec(
        select_id_and_text(docs), code, _BpeCodec.encode, _ENCODED_SCHEMA
    )


def decode_documents(encoded_df: DataFrame, code: BpeEncoding) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``token_ids`` and the ``decoded`` bytes for every row.

    The bytes are not cast to string, because ids sliced from a longer sequence may start or end mid-character.
    ``decoded`` is null if an id is out of vocabulary, or if ``token_ids`` is null or ends with a partial id.
    """
    aligned_ids = F.when(
        F.octet_length("token_ids") % _ID.itemsize == 0, F.col("token_ids")
    ).alias("token_ids")
    return _map_with_codec(
        encoded_df.select("doc_id", aligned_ids),
        code,
        _BpeCodec.decode,
        f"{_ENCODED_SCHEMA}, decoded binary",
    )


def build_prefix_tables(docs: DataFrame, code: BpeEncoding) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``prefix_table`` (four bytes per text byte). A null text becomes empty."""
    return _map_with_codec(
        select_id_and_text(docs).fillna({"text": ""}),
        code,
        _BpeCodec.tabulate,
        _PREFIX_TABLE_SCHEMA,
    )


def replace_spans(tables_df: DataFrame, code: BpeEncoding, spans: Column) -> DataFrame:
    """Apply any number of edits, such as redactions, to each text and update its prefix table around each edit.

    ``spans`` is an array of (``start``, ``end``, ``replacement``) structs in any order. Positions are 0-based
    code point offsets into the original text, clamped to its bounds. A null start appends, a null end inserts,
    and a null replacement deletes. Spans are applied in order of start, with ties in array order; a span that
    overlaps an earlier one starts where that one ends. A null span or array is a no-op.

    ``computed_entries`` reports how many table entries were recomputed.
    """

    def normalize_span(span: Column) -> Column:
        positions = (span[name].cast("long").alias(name) for name in ("start", "end"))
        return F.struct(
            *positions,
            F.coalesce(to_valid_utf8(span["replacement"]), F.lit("")).alias(
                "replacement"
            ),
        )

    edits_df = tables_df.select(
        "doc_id",
        "text",
        "prefix_table",
        F.transform(F.array_compact(spans), normalize_span).alias("spans"),
    )
    return _map_with_codec(
        edits_df, code, _BpeCodec.edit, f"{_PREFIX_TABLE_SCHEMA}, computed_entries long"
    )


def edit_texts(
    tables_df: DataFrame,
    code: BpeEncoding,
    start: Column,
    end: Column,
    replacement: Column,
) -> DataFrame:
    """Replace a single span in each text. See :func:`replace_spans`."""
    span = F.struct(
        start.alias("start"), end.alias("end"), replacement.alias("replacement")
    )
    return replace_spans(tables_df, code, F.array(span))


def append_texts(tables_df: DataFrame, code: BpeEncoding, suffix: Column) -> DataFrame:
    """Append ``suffix`` to each text. See :func:`edit_texts`."""
    return edit_texts(tables_df, code, F.lit(None), F.lit(None), suffix)


def read_token_ids(tables_df: DataFrame, code: BpeEncoding) -> DataFrame:
    """Extract token ids from the prefix tables. The result matches :func:`encode_documents` on the same texts."""
    return _map_with_codec(
        tables_df.select("doc_id", "text", "prefix_table"),
        code,
        _BpeCodec.read_off,
        _ENCODED_SCHEMA,
    )


def _map_with_codec(
    df: DataFrame,
    code: BpeEncoding,
    transform: Callable[[_BpeCodec, pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    broadcast_encoding = df.sparkSession.sparkContext.broadcast(code)
    return map_chunks(
        df,
        lambda chunk: {
            "doc_id": chunk["doc_id"],
            **transform(_get_codec(broadcast_encoding.value), chunk),
        },
        schema,
    )


@lru_cache(maxsize=1)
def _get_codec(code: BpeEncoding) -> _BpeCodec:
    """Return one codec per worker process, so that its caches are reused across tasks."""
    return _BpeCodec(code)


class _BpeCodec:
    """Per-chunk implementations of this module's DataFrame operations."""

    def __init__(self, code: BpeEncoding) -> None:
        self._vocabulary = Vocabulary(code.ranks())
        self._pattern = regex.compile(code.pattern)
        # Only the default pattern is guaranteed not to match across words, which the word cache requires.
        self._memory = (
            WordCache(self._id_lists) if code.pattern == SPLIT_PATTERN else None
        )

    def encode(self, chunk: pa.RecordBatch) -> Columns:
        if self._memory:
            ids, counts = self._memory.encode(chunk["text"])
            return _to_encoded_columns(ids, lengths_to_offsets(counts))
        id_lists = self._id_lists(chunk["text"].fill_null(""))
        return _to_encoded_columns(
            id_lists.values.to_numpy(), id_lists.offsets.to_numpy()
        )

    def decode(self, chunk: pa.RecordBatch) -> Columns:
        (ids, offsets), vocab_tokens = (
            from_binary(chunk["token_ids"], _ID),
            self._vocabulary.tokens,
        )
        tokens = vocab_tokens.take(pa.array(ids, mask=ids >= len(vocab_tokens)))
        data, token_offsets = from_binary(tokens)
        has_unknown_id = reduce_lists(
            np.logical_or, tokens.is_null().to_numpy(zero_copy_only=False), offsets
        )
        is_invalid = has_unknown_id | chunk["token_ids"].is_null().to_numpy(
            zero_copy_only=False
        )
        decoded = to_binary(data, token_offsets[offsets]).take(
            pa.array(np.arange(len(chunk)), mask=is_invalid)
        )
        return {
            "n_tokens": np.diff(offsets),
            "token_ids": chunk["token_ids"],
            "decoded": decoded,
        }

    def tabulate(self, chunk: pa.RecordBatch) -> Columns:
        data, text_offsets = from_binary(chunk["text"])
        table = self._vocabulary.table_of(data, self._piece_bounds(chunk["text"]))
        return {
            "text": chunk["text"],
            "prefix_table": to_binary(table.astype(_ENTRY), text_offsets),
        }

    def read_off(self, chunk: pa.RecordBatch) -> Columns:
        data, text_offsets = from_binary(chunk["text"])
        ids, positions = self._vocabulary.read_off(
            from_binary(chunk["prefix_table"], _ENTRY)[0], data
        )
        return _to_encoded_columns(ids, np.searchsorted(positions, text_offsets))

    def edit(self, chunk: pa.RecordBatch) -> Columns:
        texts, tables, changed_ranges = zip(*map(_splice_edits, chunk.to_pylist()))
        dirty_spans = [
            (row, span)
            for row, text in enumerate(texts)
            for span in self._words_near(text, changed_ranges[row])
        ]
        computed_entries = np.zeros(len(chunk), np.int64)
        if dirty_spans:
            words = pa.array(
                [texts[row][span] for row, span in dirty_spans], pa.large_binary()
            ).view(pa.large_string())
            (data, offsets), piece_offsets = from_binary(words), self._piece_bounds(
                words
            )
            entries = np.concatenate([tables[row][span] for row, span in dirty_spans])
            piece_counts = self._vocabulary.repair(entries, data, piece_offsets)
            span_counts = reduce_lists(
                np.add, piece_counts, np.searchsorted(piece_offsets, offsets)
            )
            for (row, span), repaired, count in zip(
                dirty_spans, np.split(entries, offsets[1:-1]), span_counts
            ):
                tables[row][span] = repaired
                computed_entries[row] += count
        return {
            "text": texts,
            "prefix_table": [table.tobytes() for table in tables],
            "computed_entries": computed_entries,
        }

    def _words_near(self, text: bytes, changed_ranges: np.ndarray) -> list[slice]:
        """Return the disjoint, word-aligned slices whose pieces may be affected by the changed byte ranges."""
        if not len(changed_ranges):
            return []
        if not self._memory:
            return [slice(None)]
        boundaries = find_word_boundaries(
            np.frombuffer(text, np.uint8), np.array([0, len(text)])
        )
        starts = boundaries[
            np.searchsorted(
                boundaries, np.maximum(changed_ranges[:, 0] - 2, 0), "right"
            )
            - 1
        ]
        stops = boundaries[np.searchsorted(boundaries, changed_ranges[:, 1])]
        has_gap = starts[1:] > stops[:-1]
        return list(
            map(slice, starts[np.r_[True, has_gap]], stops[np.r_[has_gap, True]])
        )

    def _id_lists(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = from_binary(texts)
        ids, positions = self._vocabulary.read_off(
            self._vocabulary.table_of(data, self._piece_bounds(texts)), data
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(positions, text_offsets), ids.astype(_ID)
        )

    def _piece_bounds(self, texts: pa.Array) -> np.ndarray:
        pieces = chain.from_iterable(map(self._pattern.findall, texts.to_pylist()))
        _, offsets = from_binary(pa.array(pieces, pa.large_string()))
        if offsets[-1] != from_binary(texts)[1][-1]:
            raise ValueError("the split pattern must match every character")
        return offsets[np.diff(offsets, prepend=-1) > 0]


def _splice_edits(row: dict) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return the edited text, its table with existing entries shifted, and the invalidated range for each edit."""
    text = row["text"]
    old_entries = np.frombuffer(row["prefix_table"], _ENTRY)

    def clamp_start(span: dict) -> int:
        return (
            len(text)
            if span["start"] is None
            else min(max(span["start"], 0), len(text))
        )

    edited = bytearray()
    entries = []
    changed_ranges = []
    cursor = 0
    for span in sorted(row["spans"] or (), key=clamp_start):
        start = max(clamp_start(span), cursor)
        end = max(span["end"] or 0, start)
        unchanged = text[cursor:start].encode()
        replacement = span["replacement"].encode()
        edited += unchanged + replacement
        entries += [old_entries[: len(unchanged)], np.empty(len(replacement), _ENTRY)]
        changed_ranges.append((len(edited) - len(replacement), len(edited) + 1))
        old_entries = old_entries[len(unchanged) + len(text[start:end].encode()) :]
        cursor = end
    edited += text[cursor:].encode()
    table = np.concatenate([*entries, old_entries])
    for start, stop in changed_ranges:
        table[start:stop] = UNKNOWN
    return bytes(edited), table, np.minimum(changed_ranges, len(edited))


def _to_encoded_columns(ids: np.ndarray, offsets: np.ndarray) -> Columns:
    return {
        "n_tokens": np.diff(offsets),
        "token_ids": to_binary(ids.astype(_ID, copy=False), offsets),
    }
