"""Test VA-file k-means against brute-force k-means. All vectors are synthetic."""

import math
import tracemalloc
from random import Random

import numpy as np
import pytest

from mastline.errors import InputError
from mastline.llm.clustering import (
    KMeansSettings,
    assign_vectors,
    cluster_embeddings,
    cluster_va_file,
)
from mastline.llm.va_file import (
    Block,
    LookupTables,
    build_va_file,
    open_va_file,
    quantize_embeddings,
)
from tests.builders import dying_before, tuned
from tests.llm import brute_force
from tests.llm.corpus import make_df, with_clashing_columns


def assert_matches_brute_force(spark, rows, settings):
    members, centroids = brute_force.k_means(rows, settings)
    result = cluster_embeddings(
        with_clashing_columns(make_df(spark, "embeddings", rows)), settings
    )
    assert sorted(
        map(tuple, result.members.drop("overlapped").collect()), key=str
    ) == sorted(members, key=str)
    distances = [
        [
            distance
            for _, assigned_cluster, distance in members
            if assigned_cluster == cluster
        ]
        for cluster in range(len(centroids))
    ]
    assert sorted(result.clusters.collect()) == [
        (
            cluster,
            centroids[cluster],
            len(cluster_distances),
            sum(cluster_distances),
            sum(map(sum, distances)),
        )
        for cluster, cluster_distances in enumerate(distances)
    ]


@pytest.mark.parametrize("bits", [1, 3, 4, 8])
def test_result_is_exact_at_any_bit_width_with_ties_and_outliers(spark, bits):
    rng = Random(bits)
    rows = [
        (vec_id, [rng.randint(-6, 6) / 4 for _ in range(4)] + [2.5])
        for vec_id in range(400)
    ]
    rows += [(400, [9000.0, 0, 0, 0, 2.5]), (401, [0, -70000.0, 0, 0, 2.5])]
    with tuned(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 37}):
        assert_matches_brute_force(
            spark,
            rows,
            KMeansSettings(clusters=7, rounds=4, dimensions=5, scale=2, bits=bits),
        )


def test_drops_invalid_rows_and_keeps_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        *[(20, [1.0, -1.0])] * 3,
        (20, [0.5, 0.0]),
        (None, [3.0, 3.0]),
        (None, [-3.0, 2.0]),
    ]
    assert_matches_brute_force(spark, rows, KMeansSettings(clusters=5, dimensions=2))


@pytest.mark.parametrize("count", [1, 40])
def test_identical_vectors_are_assigned_to_first_cluster(spark, count):
    assert_matches_brute_force(
        spark, [(vec_id, [-0.25] * 64) for vec_id in range(count)], KMeansSettings()
    )


def test_fetches_only_vectors_with_overlapping_distance_bounds(spark, tmp_path):
    rng = Random(1)
    centroids = np.array([[-50, 0, 0], [50, 0, 0]])
    rows = [
        (n, [float(x + rng.randint(-3, 3)) for x in centroids[n % 2]])
        for n in range(500)
    ]
    vectors_df = quantize_embeddings(
        make_df(spark, "embeddings", [(-1, [0.0, 0.0, 0.0]), *rows]).coalesce(1),
        3,
        scale=1,
    )
    va_file = build_va_file(vectors_df, folder=str(tmp_path))
    # Truncate the full-vector file to its first vector, the only one that lies between the centroids.
    (vectors_path,) = tmp_path.glob("*.vectors")
    vectors_path.write_bytes(vectors_path.read_bytes()[:3])
    assignments_df = assign_vectors(va_file, centroids, distances=False).drop(
        "distance"
    )
    assert sorted(assignments_df.collect()) == [
        (-1, 0, True),
        *((n, n % 2, False) for n in range(500)),
    ]


def test_search_over_thousands_of_centroids_is_exact_in_bounded_memory(spark):
    rng = np.random.default_rng(0)
    # Every centroid has a duplicate in a later tile, which must lose the tie-break.
    vectors = rng.integers(-40, 40, (100, 64))
    centroids = np.tile(rng.integers(-40, 40, (3000, 64)), (2, 1))
    rows = list(enumerate(vectors.astype(float).tolist()))
    va_file = build_va_file(
        quantize_embeddings(make_df(spark, "embeddings", rows).coalesce(1), 64, scale=1)
    )
    block = Block(va_file.blocks.first().asDict(), va_file.folder, va_file.grid)
    tracemalloc.start()
    try:
        nearest, (_, peak_bytes) = (
            block.nearest(LookupTables(va_file.grid, centroids)),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert nearest.tolist() == [
        ((centroids - vectors[vec_id]) ** 2).sum(axis=1).argmin()
        for vec_id in block.vec_ids
    ]
    assert len(nearest) == 100 and peak_bytes < 128 << 20


def test_persisted_va_file_can_be_reclustered_with_different_settings(spark, tmp_path):
    rng = Random(3)
    rows = [
        (index % 250 or None, [rng.randint(-99, 99) / 8 for _ in range(3)])
        for index in range(300)
    ]
    build_va_file(
        quantize_embeddings(make_df(spark, "embeddings", rows), 3, scale=64),
        folder=str(tmp_path),
    )
    va_file = open_va_file(spark, str(tmp_path))
    for settings in (
        KMeansSettings(clusters=3, dimensions=3),
        KMeansSettings(clusters=9, rounds=1, dimensions=3, seed=7),
    ):
        actual = cluster_va_file(va_file, settings).members.drop("overlapped").collect()
        assert sorted(map(tuple, actual), key=str) == sorted(
            brute_force.k_means(rows, settings)[0], key=str
        )

    expected = [
        (vec_id, [int(64 * x) for x in vector])
        for vec_id, vector in rows
        if vec_id in (7, 99, None)
    ]
    assert sorted(
        map(tuple, va_file.fetch([7, 99, None, 1000]).collect()), key=str
    ) == sorted(expected, key=str)


def test_rejects_partially_written_va_file(spark, tmp_path):
    with dying_before("grid.json"):
        build_va_file(
            quantize_embeddings(
                make_df(spark, "embeddings", [(1, [0.5])]), 1, scale=64
            ),
            folder=str(tmp_path),
        )
    with pytest.raises(InputError, match="no complete"):
        open_va_file(spark, str(tmp_path))


def test_returns_no_clusters_without_valid_vectors(spark):
    result = cluster_embeddings(make_df(spark, "embeddings", [(1, None), (2, [1.0])]))
    assert result.members.collect() == result.clusters.collect() == []


def test_rejects_vector_magnitudes_too_large_for_exact_distances(spark):
    with pytest.raises(InputError, match="smaller scale"):
        cluster_embeddings(
            make_df(spark, "embeddings", [(1, [0.0]), (2, [1e30])]),
            KMeansSettings(dimensions=1),
        )
