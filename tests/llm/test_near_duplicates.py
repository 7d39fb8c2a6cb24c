"""Test min-max hashing and connected components against an all-pairs reference. All documents are synthetic."""

from itertools import pairwise
from random import Random

import numpy as np
import pytest

from mastline.llm import near_duplicates
from mastline.llm.arrays import mix64
from mastline.llm.components import connected_components
from mastline.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicates,
    compute_min_max_signatures,
)
from mastline.sources.tables import from_records
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    with_clashing_columns,
    random_words,
)


def groups(spark, docs, similarity):
    rows_by_id = collect_by_id(
        find_near_duplicates(make_documents(spark, docs), similarity)
    )
    return {
        doc_id: (row["n_shingles"], row["component_id"])
        for doc_id, row in rows_by_id.items()
    }


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    # Each pair of 30-element sets has an intersection of 20 and a union of 40.
    elements = np.concatenate([100 * pair + np.r_[0:30, 10:40] for pair in range(4000)])
    signatures = compute_min_max_signatures(
        mix64(elements), np.arange(8001) * 30, permutations=16
    )
    hash_matches = signatures[::2] == signatures[1::2]
    assert hash_matches.mean() == pytest.approx(0.5, abs=0.01)
    assert (
        hash_matches.mean(axis=1).var() < 0.55 * hash_matches[:, ::2].mean(axis=1).var()
    )


def test_skewed_buckets_chains_and_near_misses_match_brute_force(spark):
    rng = Random(2)
    base_words = random_words("base", 150)

    def make_variant(n_edits):
        edit_positions = set(rng.sample(range(len(base_words)), n_edits))
        return " ".join(
            f"new{rng.random()}" if position in edit_positions else word
            for position, word in enumerate(base_words)
        )

    chain_words = random_words("chain", 400)
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
        *(make_variant(rng.randint(1, 4)) for _ in range(60)),
    ]
    texts += [
        " ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)
    ] + [random_text("copy", 30)] * 20
    docs = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    small_tile_settings = SimilaritySettings(
        shingle_words=3, min_jaccard_pct=85, tile_shingles=20_000
    )
    assert groups(
        spark, docs, small_tile_settings
    ) == brute_force.near_duplicate_groups(docs, 3, 85)


def template_pages(count, unique_word_count_fn):
    return [
        (
            doc_id,
            f"{random_text('template', 180)} {random_text(doc_id, unique_word_count_fn(doc_id))}",
        )
        for doc_id in range(count)
    ]


def test_shuffled_shingle_sets_scale_linearly_with_template_pages(spark, monkeypatch):
    shuffled_counts = []
    original_with_sets = near_duplicates._with_sets

    def counting_with_sets(comparisons_df, sets_df):
        shuffled_counts[-1] += comparisons_df.count()
        return original_with_sets(comparisons_df, sets_df)

    monkeypatch.setattr(near_duplicates, "_with_sets", counting_with_sets)
    for count in (4000, 8000):
        shuffled_counts.append(0)
        actual = groups(
            spark, template_pages(count, lambda _: 20), SimilaritySettings(3, 85)
        )
        assert all(root == doc_id for doc_id, (_, root) in actual.items())
    assert shuffled_counts[1] <= 2.2 * shuffled_counts[0] <= 2.2 * 25 * 4000


def test_pruning_template_candidates_loses_no_matches(spark, monkeypatch):
    """Short pages match on the template alone, while some long pages match only because of a few extra shared words."""
    docs = template_pages(200, lambda doc_id: 30 - doc_id % 21)
    docs += [
        (1000 + doc_id, f"{text.rsplit(maxsplit=14)[0]} {random_text(-doc_id, 14)}")
        for doc_id, text in docs[1:60:3]
    ]
    monkeypatch.setattr(near_duplicates, "_COPIES_PER_TASK", 20)
    expected = brute_force.near_duplicate_groups(docs, 3, 85)
    assert 20 < len({root for _, root in expected.values()}) < 150
    assert (
        groups(spark, docs, SimilaritySettings(3, 85, tile_shingles=20_000)) == expected
    )


def test_jaccard_threshold_is_inclusive_with_broadcast_disabled(spark, salted):
    def make_numbered_text(prefix, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 4))

    docs = enumerate(
        [
            make_numbered_text("a", 100),
            make_numbered_text("a", 80),
            make_numbered_text("b", 100),
            make_numbered_text("b", 79),
        ]
    )
    assert groups(spark, docs, SimilaritySettings()) == {
        0: (100, 0),
        1: (80, 0),
        2: (100, 2),
        3: (79, 3),
    }


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    text = random_text(1, 80)
    other_text = random_text(2, 80)
    null_id_text = random_text(3, 80)
    rows = [
        (5, text),
        (4, f"{text} more"),
        (None, text),
        (6, other_text),
        (6, other_text),
        (6, None),
        (7, ""),
        (8, ""),
    ]
    docs_df = with_clashing_columns(
        make_documents(spark, [*rows, (None, null_id_text), (None, null_id_text)])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (4, f"{text} more"),
        (6, other_text),
        (7, ""),
        (8, ""),
        (None, null_id_text),
    ]
    assert (
        sorted(deduplicated_df.select("doc_id", "text").collect(), key=str) == expected
    )


def test_connected_components_of_long_chains_stars_and_self_loops(spark):
    rng = Random(4)
    edges = [
        *pairwise(rng.sample(range(300), 300)),
        *((999, leaf) for leaf in range(400, 900)),
        (1000, 1000),
    ]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)
    ]
    roots = brute_force.smallest_reachable(
        {node for edge in edges for node in edge}, edges
    )
    edges_df = from_records(
        spark,
        [{"node": src, "root": dst} for src, dst in edges],
        "node long, root long",
    )
    assert sorted(connected_components(edges_df).collect()) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )
