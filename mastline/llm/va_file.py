"""Vector-approximation file (VA-file; Weber, Schek and Blott, 1998).

Each dimension is quantized into a few cells, and a vector's *approximation* is its cell indices. The
approximations are stored in a Parquet table that tasks scan. The full vectors are stored alongside in flat
files, where a task can fetch them individually by offset. Lookup tables turn an approximation into lower and
upper bounds on its distance to each centroid, so a full vector is read only when the nearest intervals overlap.

Components are integers, so all distances and sums are exact regardless of evaluation order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mastline import files
from mastline.checkpoints import new_scratch_path
from mastline.errors import InputError
from mastline.llm import shards
from mastline.llm.tables import stored
from mastline.llm.tasks import Columns, map_partitions
from mastline.sources.text_files import resolve_filesystem

_BLOCKS_SCHEMA = f"vec_ids array<long>, cells binary, {shards.LOCATION_SCHEMA}"
# Written last, so that it doubles as the folder's success marker.
_GRID_FILE = "grid.json"
_BLOCK_COMPONENTS = 1 << 16
_FILE_BYTES = 32 << 20
# Reads of vectors at most this many bytes apart are coalesced into one request.
_GAP_BYTES = 16 << 10
# Cells evenly span this many standard deviations on each side of the mean. The outer cells extend to the min and max.
_GRID_STDDEVS = 3.5
# Lookup table entries per tile of centroids, and the number of tiles whose tables a task caches.
_TILE_ENTRIES = 1 << 20
_MAX_CACHED_TILES = 4


def quantize_embeddings(
    embeddings: DataFrame, dimensions: int, scale: float
) -> DataFrame:
    """Return ``vec_id`` and ``vector``, mapping each component ``x`` of ``embedding`` to ``floor(scale * x)``.

    Rows are dropped unless the embedding has exactly ``dimensions`` components, all of them finite.
    """
    components = F.col("embedding").cast("array<double>")
    is_valid = (F.size(components) == dimensions) & F.forall(
        components, lambda x: F.abs(x) < math.inf
    )
    vector = F.transform(components, lambda x: F.floor(x * float(scale)))
    return embeddings.where(is_valid).select(
        F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")
    )


@dataclass(frozen=True)
class Grid:
    """Quantization grid in which cell ``c`` of dimension ``d`` covers ``[marks[d, c], marks[d, c + 1])``."""

    marks: np.ndarray
    bits: int

    @property
    def stored_type(self) -> np.dtype:
        """The narrowest dtype that holds a component's offset from the minimum of its dimension."""
        return np.min_scalar_type(
            int((self.marks[:, -1] - 1 - self.marks[:, 0]).max())
        ).newbyteorder("<")

    def approximate(self, vectors: np.ndarray) -> bytes:
        """Return the bit-packed cell indices of the vectors."""
        cells = np.array(
            [
                np.searchsorted(edges[1:-1], values, "right")
                for edges, values in zip(self.marks, vectors.T)
            ]
        )
        return np.packbits(
            np.unpackbits(cells.astype(np.uint8)[..., None], -1, self.bits, "little")
        ).tobytes()

    def cells_of(self, packed: bytes, n_vectors: int) -> np.ndarray:
        """Unpack cell indices into an array with one row per dimension and one column per vector."""
        bits = np.unpackbits(
            np.frombuffer(packed, np.uint8),
            count=len(self.marks) * n_vectors * self.bits,
        )
        return np.packbits(bits.reshape(-1, self.bits), -1, "little").reshape(
            -1, n_vectors
        )


class LookupTables:
    """Lower and upper bounds on what each dimension and cell contributes to the squared distance to each centroid.

    Centroids are processed in tiles, and only the tables of the first few tiles are cached across blocks. This
    caps a task's tables at about 100 MB, regardless of the number of centroids.
    """

    def __init__(self, grid: Grid, centroids: np.ndarray) -> None:
        dimensions = len(grid.marks)
        tile_size = max(
            _TILE_ENTRIES
            // max(dimensions << grid.bits, _BLOCK_COMPONENTS // dimensions),
            1,
        )
        self.centroids = centroids
        self.tiles = [
            slice(start, start + tile_size)
            for start in range(0, len(centroids), tile_size)
        ]
        self._firsts = grid.marks[:, :-1, None]
        self._lasts = grid.marks[:, 1:, None] - 1
        self._kept: dict[tuple[slice, bool], np.ndarray] = {}

    def of(self, tile: slice, most: bool) -> np.ndarray:
        """Return a tile's upper-bound table if ``most`` is true, otherwise its lower-bound table."""
        if (table := self._kept.get((tile, most))) is None:
            components = np.ascontiguousarray(self.centroids[tile].T)[:, None]
            below = self._firsts - components
            above = components - self._lasts
            table = (
                np.minimum(below, above) if most else np.maximum(below, above).clip(0)
            ) ** 2
            if tile in self.tiles[:_MAX_CACHED_TILES]:
                self._kept[tile, most] = table
        return table


class Block:
    """A task-local block of vector approximations, with a cache of the full vectors ``fetched`` so far."""

    def __init__(self, row: dict[str, Any], folder: str, grid: Grid) -> None:
        self.vec_ids: pa.Array = row["vec_ids"]
        self.fetched = np.zeros(len(self.vec_ids), bool)
        self._cells = grid.cells_of(row["cells"], len(self.vec_ids))
        self._vectors = np.empty((len(self.vec_ids), len(grid.marks)), grid.stored_type)
        self._row = row
        self._folder = folder
        self._least = grid.marks[:, 0]

    def nearest(self, tables: LookupTables) -> np.ndarray:
        """Return the index of each vector's nearest centroid, breaking ties by lowest index."""
        upper_bound = reduce(
            np.minimum,
            (
                self._bounds(tables.of(tile, most=True)).min(axis=1)
                for tile in tables.tiles
            ),
        )
        nearest = np.full(len(upper_bound), -1)
        centroids = tables.centroids
        for tile in tables.tiles:
            is_candidate = (
                self._bounds(tables.of(tile, most=False)) <= upper_bound[:, None]
            )
            # Prefetch all vectors with multiple candidate centroids once per tile to reduce read requests.
            self.vectors(np.flatnonzero(is_candidate.sum(axis=1) + (nearest >= 0) > 1))
            for column in np.flatnonzero(is_candidate.any(axis=0)):
                rows = np.flatnonzero(is_candidate[:, column])
                centroid_index = tile.start + column
                unassigned = rows[nearest[rows] < 0]
                assigned = rows[nearest[rows] >= 0]
                vectors = self.vectors(assigned)
                current_best = centroids[nearest[assigned]]
                is_nearer = squared_norms(
                    vectors - centroids[centroid_index]
                ) < squared_norms(vectors - current_best)
                nearest[unassigned] = nearest[assigned[is_nearer]] = centroid_index
        return nearest

    def _bounds(self, table: np.ndarray) -> np.ndarray:
        return sum(entries[cells] for entries, cells in zip(table, self._cells))

    def vectors(self, rows: np.ndarray) -> np.ndarray:
        """Return the full vectors at the given row indices of the block, which must be in ascending order."""
        if len(missing := rows[~self.fetched[rows]]):
            (fs, path), row_bytes = (
                resolve_filesystem(self._folder),
                self._vectors[0].nbytes,
            )
            with fs.open_input_file(f"{path}/{self._row['file']}") as stream:
                for group in np.split(
                    missing,
                    np.flatnonzero(np.diff(missing) * row_bytes > _GAP_BYTES) + 1,
                ):
                    count = group[-1] - group[0] + 1
                    data = stream.read_at(
                        count * row_bytes,
                        self._row["byte_offset"] + group[0] * row_bytes,
                    )
                    self._vectors[group] = np.frombuffer(
                        data, self._vectors.dtype
                    ).reshape(count, -1)[group - group[0]]
            self.fetched[missing] = True
        return self._vectors[rows] + self._least


@dataclass(frozen=True)
class VAFile:
    """The approximations table, the folder of full vectors that it references, and the quantization grid."""

    blocks: DataFrame
    folder: str
    grid: Grid

    def scan(
        self, func: Callable[[Iterator[Block]], Iterable[Columns]], schema: str
    ) -> DataFrame:
        """Apply ``func``, which yields columns keyed by name, to the blocks of each partition."""
        folder, grid = self.folder, self.grid

        def open_blocks(chunks: Iterator[pa.RecordBatch]) -> Iterator[Block]:
            for chunk in chunks:
                for row, ids in zip(
                    chunk.drop_columns("vec_ids").to_pylist(), chunk["vec_ids"]
                ):
                    yield Block(row | {"vec_ids": ids.values}, folder, grid)

        return map_partitions(
            self.blocks, lambda chunks: func(open_blocks(chunks)), schema
        )

    def vec_ids(self) -> DataFrame:
        """Return the ``vec_id`` of every vector without reading cells or full vectors."""
        return self.blocks.select(F.explode("vec_ids").alias("vec_id"))

    def fetch(self, vec_ids: Sequence[int | None]) -> DataFrame:
        """Return ``vec_id`` and ``vector`` for all rows matching a small list of ids. None matches null ids."""
        requested_ids = pa.array(vec_ids, pa.int64())

        def read_vectors(blocks: Iterator[Block]) -> Iterator[Columns]:
            for block in blocks:
                rows = np.flatnonzero(pc.is_in(block.vec_ids, requested_ids))
                yield {
                    "vec_id": block.vec_ids.take(rows),
                    "vector": block.vectors(rows).tolist(),
                }

        has_match = F.exists(
            "vec_ids",
            lambda x: F.when(x.isNull(), None in vec_ids).otherwise(x.isin(*vec_ids)),
        )
        return replace(self, blocks=self.blocks.where(has_match)).scan(
            read_vectors, "vec_id long, vector array<long>"
        )


def build_va_file(
    vectors: DataFrame, bits: int = 6, folder: str | None = None
) -> VAFile:
    """Write :func:`quantize_embeddings` output to a new folder (default: shared scratch space) without a shuffle."""
    if not 1 <= bits <= 8:
        raise ValueError("a cell's number takes from 1 to 8 bits")
    spark = vectors.sparkSession
    grid = _fit_grid(vectors, bits)
    folder = shards.resolve_output_dir(
        spark, folder or new_scratch_path(spark, "vectors")
    )

    def write_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoded_blocks = (
            (
                (matrix - grid.marks[:, 0]).astype(grid.stored_type).tobytes(),
                {
                    "vec_ids": rows["vec_id"].to_pylist(),
                    "cells": grid.approximate(matrix),
                },
            )
            for rows, matrix in _iter_blocks(chunks)
        )
        return shards.write_shards(encoded_blocks, folder, ".vectors", _FILE_BYTES)

    blocks = stored(
        map_partitions(vectors, write_partition, _BLOCKS_SCHEMA),
        f"{folder}/{shards.INDEX_DIR}",
    )
    files.write_json(
        spark, f"{folder}/{_GRID_FILE}", {"marks": grid.marks.tolist(), "bits": bits}
    )
    return VAFile(blocks, folder, grid)


def open_va_file(spark: SparkSession, folder: str) -> VAFile:
    """Open a VA-file written by :func:`build_va_file`, even from another session or after the folder was moved."""
    folder = files.qualify_path(spark, folder)
    if (grid := files.read_json(spark, f"{folder}/{_GRID_FILE}")) is None:
        raise InputError(f"{folder} holds no complete vector-approximation file")
    blocks = spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{folder}/{shards.INDEX_DIR}")
    return VAFile(blocks, folder, Grid(np.array(grid["marks"], np.int64), grid["bits"]))


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _iter_blocks(
    chunks: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for chunk in chunks:
        matrix = chunk["vector"].flatten().to_numpy().reshape(len(chunk), -1)
        size = max(_BLOCK_COMPONENTS // matrix.shape[1], 1)
        yield from (
            (chunk[start : start + size], matrix[start : start + size])
            for start in range(0, len(chunk), size)
        )


def _fit_grid(vectors: DataFrame, bits: int) -> Grid:
    """Fit cell edges to each dimension's min, max and moments. The edges only affect how many vectors are fetched."""

    def compute_partial_stats(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, matrix in _iter_blocks(chunks):
            sums = {
                f"power_{power}": (matrix.astype(float) ** power).sum(axis=0)
                for power in range(3)
            }
            yield {
                "dimension": np.arange(matrix.shape[1]),
                "least": matrix.min(0),
                "most": matrix.max(0),
                **sums,
            }

    schema = "dimension int, least long, most long, power_0 double, power_1 double, power_2 double"
    moments = (F.sum(f"power_{power}") / F.sum("power_0") for power in (1, 2))
    by_dimension = map_partitions(
        vectors.select("vector"), compute_partial_stats, schema
    ).groupBy("dimension")
    stats = (
        by_dimension.agg(F.min("least"), F.max("most"), *moments)
        .toArrow()
        .sort_by("dimension")
    )
    _, mins, maxs, mean, mean_square = (
        column.to_numpy()[:, None] for column in stats.columns
    )
    if (
        (np.abs(mins.astype(float)) + np.abs(maxs.astype(float)) + 1) ** 2
    ).sum() >= 2.0**62:
        raise InputError(
            "the scaled vectors are too long for exact 64-bit distances; choose a smaller scale"
        )
    stddev = np.sqrt(np.maximum(mean_square - mean**2, 0))
    inner_edges = (
        mean
        + stddev * np.linspace(-_GRID_STDDEVS, _GRID_STDDEVS, (1 << bits) + 1)[1:-1]
    )
    return Grid(
        np.hstack(
            [mins, np.ceil(inner_edges).astype(np.int64).clip(mins, maxs + 1), maxs + 1]
        ),
        bits,
    )
