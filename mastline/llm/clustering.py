"""Exact k-means (Lloyd, 1982) on a :mod:`vector-approximation file <mastline.llm.va_file>`.

Vectors are never shuffled, so skewed cluster sizes are not a problem. Each iteration scans the
approximations against both the old and the new centroids, and each task emits the deltas to the cluster
sums caused by reassignments. After the first iteration, a full vector is therefore fetched only if its
distance bounds overlap or it is reassigned. Iterations persist no state, so a failed task is simply retried.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastline.llm.tables import stored
from mastline.llm.tasks import Columns
from mastline.llm.va_file import (
    Block,
    Grid,
    LookupTables,
    VAFile,
    build_va_file,
    squared_norms,
    quantize_embeddings,
)
from mastline.sources.tables import from_records

_MEMBERS_SCHEMA = "vec_id long, cluster int, overlapped boolean, distance long"
_CLUSTERS_SCHEMA = (
    "cluster int, centroid array<long>, size long, cluster_inertia long, inertia long"
)


@dataclass(frozen=True)
class KMeansSettings:
    """Parameters for vector quantization and k-means clustering."""

    clusters: int = 16
    rounds: int = 3
    dimensions: int = 64
    # Each component x is quantized to floor(scale * x).
    scale: float = 64
    seed: int = 1
    # Approximation bits per dimension. Does not affect results; well-separated clusters need fewer bits.
    bits: int = 6

    def __post_init__(self) -> None:
        if min(self.clusters, self.dimensions, self.rounds + 1) < 1:
            raise ValueError(
                "clustering needs a cluster and a dimension, and rounds cannot be negative"
            )


@dataclass(frozen=True)
class ClusteringResult:
    """The assignments from :func:`assign_vectors` (``members``) and one summary row per cluster (``clusters``).

    Each summary row has the ``centroid``, the ``size``, the sum of the members' squared distances
    (``cluster_inertia``), and the total over all clusters (``inertia``). A sum that overflows 64 bits is null.
    """

    members: DataFrame
    clusters: DataFrame


def cluster_embeddings(
    embeddings: DataFrame, settings: KMeansSettings = KMeansSettings()
) -> ClusteringResult:
    """Run k-means on a DataFrame with ``vec_id`` and ``embedding`` columns.

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``. Each iteration
    updates every centroid to the mean of its vectors, rounded down; an empty cluster keeps its centroid.
    Ties between equidistant centroids go to the lowest index.

    Embeddings that are null, have the wrong length or contain anything but finite numbers are dropped.
    Duplicate rows are counted separately. Rows with a null id are included, but are chosen last as initial
    centroids. With fewer vectors than clusters there is one cluster per vector, and empty input produces
    empty output. Other columns are ignored.
    """
    vectors = quantize_embeddings(embeddings, settings.dimensions, settings.scale)
    return cluster_va_file(build_va_file(vectors, settings.bits), settings)


def cluster_va_file(
    va_file: VAFile, settings: KMeansSettings = KMeansSettings()
) -> ClusteringResult:
    """Run :func:`cluster_embeddings` on an existing VA-file, to try other ``clusters``, ``rounds`` or ``seed`` values.

    The other settings were fixed when the file was built. Initial centroids are sampled using only the ids.
    """
    spark = va_file.blocks.sparkSession
    hash_order = F.sha2(
        F.concat(F.lit(f"{settings.seed}:"), F.col("vec_id").cast("string")), 256
    ).asc_nulls_last()
    sampled_ids = [
        row.vec_id
        for row in va_file.vec_ids().orderBy(hash_order).take(settings.clusters)
    ]
    if not sampled_ids:
        return ClusteringResult(
            from_records(spark, [], _MEMBERS_SCHEMA),
            from_records(spark, [], _CLUSTERS_SCHEMA),
        )
    initial_centroids = [
        row.vector
        for row in va_file.fetch(sampled_ids)
        .orderBy(hash_order, "vector")
        .take(settings.clusters)
    ]
    centroids = refine_centroids(va_file, np.array(initial_centroids), settings.rounds)
    members_df = stored(assign_vectors(va_file, centroids))

    sizes = [0] * len(centroids)
    inertias = [0] * len(centroids)
    stats_df = members_df.groupBy("cluster").agg(
        F.count("*"), F.sum(F.col("distance").cast("decimal(28, 0)"))
    )
    for cluster, size, inertia in stats_df.collect():
        sizes[cluster], inertias[cluster] = size, int(inertia)
    *cluster_inertias, total_inertia = (
        inertia if inertia < 1 << 63 else None for inertia in (*inertias, sum(inertias))
    )
    cluster_records = [
        {
            "cluster": cluster,
            "centroid": centroid,
            "size": size,
            "cluster_inertia": inertia,
            "inertia": total_inertia,
        }
        for cluster, (centroid, size, inertia) in enumerate(
            zip(centroids.tolist(), sizes, cluster_inertias)
        )
    ]
    return ClusteringResult(
        members_df, from_records(spark, cluster_records, _CLUSTERS_SCHEMA)
    )


def refine_centroids(
    va_file: VAFile, centroids: np.ndarray, max_iterations: int
) -> np.ndarray:
    """Return the centroids after up to ``max_iterations``. Only per-cluster counts and sums reach the driver."""
    totals = np.zeros((len(centroids), 1 + centroids.shape[1]), object)
    prev_centroids = None
    for _ in range(max_iterations):
        compute_deltas = partial(
            _compute_cluster_deltas,
            grid=va_file.grid,
            before=prev_centroids,
            after=centroids,
        )
        grouped_deltas = va_file.scan(
            compute_deltas, "place long, change long"
        ).groupBy("place")
        for flat_index, delta in grouped_deltas.agg(
            F.sum(F.col("change").cast("decimal(28, 0)"))
        ).collect():
            totals.flat[flat_index] += int(delta)
        counts, sums = totals[:, :1], totals[:, 1:]
        prev_centroids = centroids
        centroids = np.where(
            counts > 0, sums // np.maximum(counts, 1), centroids
        ).astype(np.int64)
        if np.array_equal(prev_centroids, centroids):
            break
    return centroids


def assign_vectors(
    va_file: VAFile, centroids: np.ndarray, distances: bool = True
) -> DataFrame:
    """Assign each ``vec_id`` to its nearest ``cluster`` and report the squared ``distance``.

    ``overlapped`` flags vectors whose distance bounds overlapped. If ``distances`` is false, only those
    vectors are read in full and ``distance`` is null.
    """
    grid = va_file.grid

    def assign(blocks: Iterator[Block]) -> Iterator[Columns]:
        tables = LookupTables(grid, centroids)
        for block in blocks:
            nearest = block.nearest(tables)
            overlapped = block.fetched.copy()
            distance = pa.nulls(len(nearest))
            if distances:
                distance = squared_norms(
                    block.vectors(np.arange(len(nearest))) - centroids[nearest]
                )
            yield {
                "vec_id": block.vec_ids,
                "cluster": nearest,
                "overlapped": overlapped,
                "distance": distance,
            }

    return va_file.scan(assign, _MEMBERS_SCHEMA)


def _compute_cluster_deltas(
    blocks: Iterator[Block], grid: Grid, before: np.ndarray | None, after: np.ndarray
) -> Iterator[Columns]:
    """Yield the deltas to each cluster's count and sums from reassigning a task's vectors to the new centroids."""
    deltas = np.zeros((len(after), 1 + after.shape[1]), np.int64)
    old_tables = None if before is None else LookupTables(grid, before)
    new_tables = LookupTables(grid, after)
    for block in blocks:
        new_labels = block.nearest(new_tables)
        old_labels = (
            np.full_like(new_labels, -1)
            if before is None
            else block.nearest(old_tables)
        )
        reassigned = np.flatnonzero(new_labels != old_labels)
        contributions = np.insert(block.vectors(reassigned), 0, 1, axis=1)
        np.add.at(deltas, new_labels[reassigned], contributions)
        if before is not None:
            np.subtract.at(deltas, old_labels[reassigned], contributions)
    yield {"place": np.flatnonzero(deltas), "change": deltas[deltas != 0]}
