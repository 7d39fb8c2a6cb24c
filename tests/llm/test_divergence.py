"""Test the source divergence audit against brute-force per-term sums. All documents are synthetic."""

from random import Random

import numpy as np
import pytest

from mastline.llm.count_trees import CountForest
from mastline.llm.divergence import AuditSettings, audit_sources
from tests.builders import tuned
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_clashing_columns,
)


def assert_matches_brute_force(spark, docs, audit):
    actual_df = audit_sources(
        with_clashing_columns(make_documents(spark, [(None, *doc) for doc in docs])),
        audit,
    )
    assert sorted(map(tuple, actual_df.collect())) == sorted(
        brute_force.source_audit(docs, audit)
    )


@pytest.fixture(scope="module")
def docs():
    """Return documents that cover the audit's edge cases.

    These include a skewed source, identical sources, nulls, a group with no terms, and languages
    with a single source or no terms left after filtering.
    """
    rng = Random(1)
    sources = ["hot"] * 5 + ["a", "B", "é", "ｚ", "𝔷", "1:2", "", None]
    mixed_docs = [
        (random_text(n % 70, 60, lang), lang, rng.choice(sources))
        for n in range(90)
        for lang in ("west", "east")
    ]
    duplicate_docs = [
        (random_text(n, 60), "west", source)
        for n in range(3)
        for source in ("twin 1", "twin 2")
    ]
    edge_case_docs = [
        (text, None, source) for text in EDGE_CASE_TEXTS for source in (None, "a", "a")
    ]
    rare_docs = [
        ("one", "rare", "a"),
        ("two", "rare", "b"),
        *[("same words", "alone", "a")] * 4,
    ]
    return [
        *mixed_docs,
        *duplicate_docs,
        *edge_case_docs,
        *rare_docs,
        (None, "west", "silent"),
        ("12 34", "west", "digits"),
    ]


def test_matches_brute_force_with_one_tree_per_group(spark, docs):
    assert_matches_brute_force(spark, docs, AuditSettings(min_documents=3))


def test_matches_brute_force_with_many_segments_and_bands_without_broadcast(
    spark, docs, salted
):
    assert_matches_brute_force(
        spark,
        docs,
        AuditSettings(min_documents=2, top_terms=4, tree_height=7, band_sources=4),
    )


def test_each_pair_has_one_sum_regardless_of_source_order_within_segments(spark):
    docs = [(random_text(n, 60), "west", source) for n, source in enumerate("abcdef")]
    with tuned(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_matches_brute_force(
            spark, docs, AuditSettings(min_documents=1, tree_height=4)
        )


def test_probabilities_stay_exact_when_products_exceed_64_bits(spark):
    docs = [("a a a b", "west", "x"), ("b c", "west", "y")]
    assert_matches_brute_force(
        spark, docs, AuditSettings(min_documents=1, smoothing=10**11)
    )


def build_count_forest(counts):
    groups, ids = np.nonzero(counts)
    return CountForest.build(
        groups, ids, counts[groups, ids], len(counts), counts.shape[1].bit_length() - 1
    )


def test_pairwise_tree_sums_match_sums_over_leaves():
    counts = (
        np.random.default_rng(0).poisson(20 / np.arange(1, 257), (6, 256))
        * np.c_[[1, 0, 1, 1, 1, 1]]
    )
    actual = build_count_forest(counts).summed(
        2,
        np.array([5, 1, 2]),
        lambda pair_idx, left, right: (left - 2 * right) ** 2 + pair_idx,
    )
    assert actual.tolist() == [
        ((counts[2] - 2 * counts[group]) ** 2 + pair_idx).sum()
        for pair_idx, group in enumerate([5, 1, 2])
    ]


def test_identical_subtrees_are_stored_and_evaluated_once():
    forest = build_count_forest(np.tile([[3, 0, 1, 1], [1, 1, 3, 0]], 1024))
    evaluated_pairs = []

    def record_and_multiply(pair_idx, left, right):
        evaluated_pairs.extend(zip(left, right))
        return left * right

    assert forest.summed(0, np.array([1]), record_and_multiply) == 6 * 1024
    assert sorted(evaluated_pairs) == [(0, 1), (1, 0), (1, 3), (3, 1)]
    assert max(map(len, forest.children)) == 3
