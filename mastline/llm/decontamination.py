"""Detect benchmark passages in training text using a positional inverted index.

The index is a Parquet table, partitioned by document as in a search engine: each segment covers a few
megabytes of text and has one posting list row per term. A posting list is therefore bounded by the
segment size however frequent the term is, and segments are searched independently. The index does not
depend on the benchmark, so it can be built once and reused across benchmarks.

Tasks split the benchmark into blocks of windows (word n-grams) and write them to the shared scratch
directory. The postings are scanned and shuffled once, and the task that holds a segment then loads the
blocks one at a time.

Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mastline.checkpoints import new_scratch_path
from mastline.llm import shards
from mastline.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    lengths_to_parent_indices,
    concat_ranges,
    slice_by_weight,
    to_binary,
)
from mastline.llm.tables import select_keyed_texts, stored, exclude_documents
from mastline.llm.tasks import (
    Columns,
    select_id_and_text,
    map_chunks,
    map_groups,
    map_partitions,
    to_valid_utf8,
)
from mastline.llm.words import ALPHANUMERIC, split_words
from mastline.operators.lookup import LookupTable
from mastline.tuning import BROADCAST_BYTES

_INDEX = (
    "segment long, term string, gaps binary, doc_ids array<long>, doc_words array<long>"
)
_MATCHES = "segment long, doc_no int, doc_id long, item_id string, start long, end long"
# Sentinel term for the row that lists a segment's documents. Words are never empty, so it cannot collide.
_DIRECTORY = ""
# Number of candidate positions that a task checks per batch.
_CANDIDATES = 1 << 19
# Maximum number of segments that share a single read of each benchmark block.
_SEGMENTS_TOGETHER = 8


@dataclass(frozen=True)
class MatchSettings:
    """Parameters for matching benchmark items against documents."""

    # Number of consecutive item words per window. A shorter, non-empty item forms a single window.
    window_words: int = 10
    # Maximum total number of extra words allowed between a window's words. 0 requires an exact phrase match.
    slop: int = 0
    # Bytes of benchmark text whose windows a task holds in memory at a time. Does not affect results.
    block_bytes: int = 4 << 20


def build_index(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write a positional index of every word to a new table at ``path``, by default in the shared scratch directory."""

    def index_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for segment_id, chunk in enumerate(
            chunks, TaskContext.get().partitionId() << 32
        ):
            words = split_words(chunk["text"], ALPHANUMERIC)
            positions = np.sort(
                _encode_position_keys(words.numbers, np.arange(len(words.numbers)))
            ).astype("<u4")
            offsets = lengths_to_offsets(np.bincount(words.numbers))
            gaps = np.diff(positions, prepend=np.uint32(0))
            gaps[offsets[:-1]] = positions[offsets[:-1]]
            nulls = pa.nulls(len(words.vocabulary))
            yield {
                "segment": [segment_id],
                "term": [_DIRECTORY],
                "gaps": [b""],
                "doc_ids": [chunk["doc_id"].to_pylist()],
                "doc_words": [words.counts],
            }
            yield {
                "segment": np.full(len(nulls), segment_id),
                "term": words.vocabulary,
                "gaps": to_binary(gaps, offsets),
                "doc_ids": nulls,
                "doc_words": nulls,
            }

    return stored(
        map_partitions(select_id_and_text(docs), index_partition, _INDEX), path
    )


def find_matches(
    index: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return the document spans matched by windows of a benchmark (``item_id``, ``text``).

    Each row has ``doc_id``, ``item_id`` as a string, and the 0-based word range from ``start`` to ``end``
    (exclusive). ``segment`` and ``doc_no`` distinguish documents with duplicate or null ids.
    """
    items_df = benchmark.select(
        to_valid_utf8("item_id").alias("item_id"), to_valid_utf8("text").alias("text")
    )
    scratch_dir = shards.resolve_output_dir(
        index.sparkSession, new_scratch_path(index.sparkSession, "benchmark")
    )

    def write_blocks(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        payloads = (
            (pickle.dumps(block), {})
            for chunk in chunks
            for block in _build_benchmark_blocks(chunk, settings)
        )
        return shards.write_shards(
            payloads, scratch_dir, ".windows", settings.block_bytes
        )

    block_locations = sorted(
        map(
            tuple,
            map_partitions(items_df, write_blocks, shards.LOCATION_SCHEMA).collect(),
        )
    )

    def search_segments(rows: pa.Table) -> Iterator[Columns]:
        segments = [
            _IndexSegment(rows.filter(pc.equal(rows["segment"], segment_id)))
            for segment_id in rows["segment"].unique()
        ]
        for location in block_locations:
            for segment in segments:
                yield from segment.search(
                    _load_benchmark_block(scratch_dir, *location), settings.slop
                )

    task_key = F.call_function(
        "div", "segment", F.lit(min(max(len(block_locations), 1), _SEGMENTS_TOGETHER))
    )
    return stored(
        map_groups(
            _filter_postings(index, items_df).withColumn("task", task_key),
            "task",
            search_segments,
            _MATCHES,
        )
    )


def measure_contamination(
    index: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return ``n_words``, ``n_hit`` (words inside any match) and the sorted ``item_ids`` for each indexed document.

    A null document or item text has no words. Duplicate documents and documents with a null id each get
    their own row. Duplicate items count once, and an item with a null id contributes to ``n_hit`` but is
    not listed. Texts are never truncated. Other columns are ignored regardless of their names. An empty
    benchmark matches nothing, and an empty index produces empty output.
    """
    doc_key = ["segment", "doc_no"]
    preceding_matches = (
        Window.partitionBy(*doc_key)
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_words = F.greatest(
        F.col("end") - F.greatest("start", F.max("end").over(preceding_matches)),
        F.lit(0),
    )
    hits_df = (
        find_matches(index, benchmark, settings)
        .withColumn("new_words", new_words)
        .groupBy(*doc_key)
        .agg(
            F.sum("new_words").alias("n_hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    entries = F.posexplode(F.arrays_zip("doc_ids", "doc_words")).alias(
        "doc_no", "entry"
    )
    indexed_docs_df = index.where(F.col("term") == _DIRECTORY).select(
        "segment", entries
    )
    return indexed_docs_df.join(hits_df, doc_key, "left").select(
        F.col("entry.doc_ids").alias("doc_id"),
        F.col("entry.doc_words").alias("n_words"),
        F.zeroifnull("n_hit").alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return the documents that have no benchmark match, preserving all columns.

    Rows that share an id are kept or dropped together. A row with a null id is evaluated on its own text.
    """
    matches_df = find_matches(
        build_index(select_keyed_texts(docs)), benchmark, settings
    )
    return exclude_documents(docs, matches_df.select("doc_id").distinct())


@dataclass(frozen=True)
class _WindowSet:
    """Distinct windows of the same length, as rows of term ids, and the items that contain each window."""

    terms: np.ndarray
    items: np.ndarray
    item_bounds: np.ndarray


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A batch of benchmark items with their vocabulary and their windows grouped by length."""

    item_ids: pa.Array
    vocabulary: pa.Array
    windows: list[_WindowSet]


def _build_benchmark_blocks(
    items: pa.RecordBatch, settings: MatchSettings
) -> Iterator[_BenchmarkBlock]:
    """Split benchmark items into blocks. An item larger than ``block_bytes`` gets its own block."""
    for block_slice in slice_by_weight(
        np.diff(from_binary(items["text"])[1]) + 1, settings.block_bytes
    ):
        words = split_words(items["text"][block_slice], ALPHANUMERIC)
        lengths = np.minimum(words.counts, settings.window_words)
        window_sets = []
        for length in np.unique(lengths[lengths > 0]):
            counts = np.where(lengths == length, words.counts - length + 1, 0)
            terms = np.lib.stride_tricks.sliding_window_view(words.numbers, length)[
                concat_ranges(words.bounds[:-1], counts)
            ]
            pairs = np.unique(
                np.column_stack(
                    [terms, lengths_to_parent_indices(counts).astype(np.int32)]
                ),
                axis=0,
            )
            group_starts = np.flatnonzero(
                np.r_[True, (pairs[1:, :-1] != pairs[:-1, :-1]).any(axis=1)]
            )
            window_sets.append(
                _WindowSet(
                    pairs[group_starts, :-1],
                    pairs[:, -1].copy(),
                    np.r_[group_starts, len(pairs)],
                )
            )
        yield _BenchmarkBlock(
            items["item_id"][block_slice], words.vocabulary, window_sets
        )


@lru_cache(maxsize=1)
def _load_benchmark_block(
    folder: str, file: str, byte_offset: int, byte_count: int
) -> _BenchmarkBlock:
    return pickle.loads(
        shards.read_shard_range(
            folder, {"file": file, "byte_offset": byte_offset, "byte_count": byte_count}
        )
    )


def _filter_postings(index: DataFrame, items_df: DataFrame) -> DataFrame:
    """Filter the index to the benchmark's terms, unless that vocabulary is too large to broadcast."""

    def extract_terms(chunk: pa.RecordBatch) -> Columns:
        return {
            "term": [
                *split_words(chunk["text"], ALPHANUMERIC).vocabulary.to_pylist(),
                _DIRECTORY,
            ]
        }

    benchmark_terms = LookupTable.build(
        map_chunks(items_df, extract_terms, "term string").distinct(), ["term"]
    )
    return (
        benchmark_terms.attach(index)
        if benchmark_terms.size_bytes <= BROADCAST_BYTES.of(index)
        else index
    )


def _encode_position_keys(ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Pack ids and positions into keys that sort by id, then position, with a wide gap between different ids."""
    return (ids.astype(np.int64) << 33) + positions


class _IndexSegment:
    """The postings of one index segment. A term's id is its row index."""

    def __init__(self, rows: pa.Table) -> None:
        self.terms = rows["term"].combine_chunks()
        # The directory row has no postings, so its id doubles as the id of any term missing from the segment.
        self.absent = self.terms.index(_DIRECTORY).as_py()
        self.directory = rows.slice(self.absent, 1).to_pylist()[0]
        self.doc_bounds = lengths_to_offsets(np.array(self.directory["doc_words"]))
        gaps, self.term_bounds = from_binary(rows["gaps"], "<u4")
        prefix_sums = lengths_to_offsets(gaps.astype(np.int64))
        self.frequency = np.diff(self.term_bounds).astype(np.int32)
        self.positions = prefix_sums[1:] - np.repeat(
            prefix_sums[self.term_bounds[:-1]], self.frequency
        )
        self.keys = np.r_[
            -1 << 40,
            _encode_position_keys(
                lengths_to_parent_indices(self.frequency), self.positions
            ),
            1 << 62,
        ]

    def search(self, block: _BenchmarkBlock, slop: int) -> Iterator[Columns]:
        doc_ids = pa.array(self.directory["doc_ids"], pa.int64())
        term_ids = (
            pc.index_in(block.vocabulary, self.terms).fill_null(self.absent).to_numpy()
        )
        for window_set in block.windows:
            min_frequency = self.frequency[term_ids][window_set.terms].min(axis=1)
            n_items = np.diff(window_set.item_bounds)
            candidates = np.flatnonzero(min_frequency)
            for batch_slice in slice_by_weight(
                min_frequency[candidates] * n_items[candidates], _CANDIDATES
            ):
                window_indices, docs, starts, ends = self._occurrences(
                    term_ids[window_set.terms[candidates[batch_slice]]], slop
                )
                window_indices = candidates[batch_slice][window_indices]
                items = window_set.items[
                    concat_ranges(
                        window_set.item_bounds[window_indices], n_items[window_indices]
                    )
                ]
                match_indices = lengths_to_parent_indices(n_items[window_indices])
                if len(match_indices):
                    items, docs, starts, ends = _merged(
                        items,
                        docs[match_indices],
                        starts[match_indices],
                        ends[match_indices],
                    )
                    yield {
                        "segment": np.full(len(docs), self.directory["segment"]),
                        "doc_no": docs,
                        "doc_id": doc_ids.take(docs),
                        "item_id": block.item_ids.take(items),
                        "start": starts - self.doc_bounds[docs],
                        "end": ends - self.doc_bounds[docs],
                    }

    def _occurrences(self, windows: np.ndarray, slop: int) -> tuple[np.ndarray, ...]:
        """Return the window index, document index, start and end of each occurrence.

        Candidates come from the postings of each window's rarest term. They are then filtered by the other
        terms, from rarest to most frequent: each term must occur within ``slop`` of its expected offset.
        """
        length = windows.shape[1]
        by_rarity = np.argsort(self.frequency[windows], axis=1, kind="stable")
        anchor_terms = windows[np.arange(len(windows)), by_rarity[:, 0]]
        window_indices = lengths_to_parent_indices(self.frequency[anchor_terms])
        starts = self.positions[
            concat_ranges(self.term_bounds[anchor_terms], self.frequency[anchor_terms])
        ]
        starts = starts - by_rarity[window_indices, 0]
        for rank in range(1, length):
            offsets = by_rarity[window_indices, rank]
            expected_keys = _encode_position_keys(
                windows[window_indices, offsets], starts + offsets
            )
            within_slop = self._next_key(expected_keys - slop) <= expected_keys + slop
            window_indices = window_indices[within_slop]
            starts = starts[within_slop]

        ends = starts + length
        if slop:
            window_indices, starts, ends = self._in_order(
                windows, window_indices, starts, slop
            )
        docs = np.searchsorted(self.doc_bounds, starts, "right") - 1
        within_doc = ends <= self.doc_bounds[docs + 1]
        return (
            window_indices[within_doc],
            docs[within_doc],
            starts[within_doc],
            ends[within_doc],
        )

    def _in_order(
        self,
        windows: np.ndarray,
        window_indices: np.ndarray,
        max_starts: np.ndarray,
        slop: int,
    ) -> tuple[np.ndarray, ...]:
        """From each possible start of a candidate, greedily match the terms in order at their earliest positions."""
        matches = []
        for shift in range(slop + 1):
            first_keys = _encode_position_keys(
                windows[window_indices, 0], max_starts - shift
            )
            has_first_term = self._next_key(first_keys) == first_keys
            rows = window_indices[has_first_term]
            starts = max_starts[has_first_term] - shift
            ends = starts + 1
            for offset in range(1, windows.shape[1]):
                search_keys = _encode_position_keys(windows[rows, offset], ends)
                ends = ends + self._next_key(search_keys) - search_keys + 1
                within_slop = ends - starts <= offset + 1 + slop
                rows = rows[within_slop]
                starts = starts[within_slop]
                ends = ends[within_slop]
            matches.append((rows, starts, ends))
        return tuple(map(np.concatenate, zip(*matches)))

    def _next_key(self, keys: np.ndarray) -> np.ndarray:
        return self.keys[np.searchsorted(self.keys, keys)]


def _merged(
    items: np.ndarray, docs: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge the overlapping spans of each item."""
    order = np.lexsort((starts, items))
    items = items[order]
    docs = docs[order]
    starts = starts[order]
    ends = ends[order]
    running_max_end = np.maximum.accumulate(_encode_position_keys(items, ends))
    group_starts = np.flatnonzero(
        np.r_[True, _encode_position_keys(items, starts)[1:] >= running_max_end[:-1]]
    )
    return (
        items[group_starts],
        docs[group_starts],
        starts[group_starts],
        np.maximum.reduceat(ends, group_starts),
    )
