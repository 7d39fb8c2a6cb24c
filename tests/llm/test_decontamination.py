"""Test the positional index against a brute-force reference. All documents and benchmark items are synthetic."""

from random import Random

import pytest

from mastline.llm import decontamination
from mastline.llm.decontamination import (
    MatchSettings,
    build_index,
    drop_contaminated,
    find_matches,
    measure_contamination,
)
from mastline.tuning import BROADCAST_BYTES
from tests.builders import tuned
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_df,
    random_text,
    with_clashing_columns,
)


def test_overlapping_windows_with_small_vocabulary_match_brute_force(spark):
    rng = Random(5)

    def generate_text(max_words):
        return "".join(
            rng.choice("abcB") + rng.choice([" ", ", ", "\n"])
            for _ in range(rng.randint(0, max_words))
        )

    texts = [*EDGE_CASE_TEXTS, *(generate_text(40) for _ in range(60))]
    items = [
        *((item_id, generate_text(9) + " c a b") for item_id in range(12)),
        (12, "É é"),
        (None, "two"),
        (13, None),
    ]
    items += [items[0], (14, "fro to and fro to and")]
    with tuned(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 9}):
        index = build_index(make_documents(spark, enumerate(texts)))
    settings = MatchSettings(window_words=5, block_bytes=150)
    actual = collect_by_id(
        measure_contamination(index, make_df(spark, "benchmark", items), settings)
    )
    assert [
        (actual[n]["n_words"], actual[n]["n_hit"], actual[n]["item_ids"])
        for n in range(len(texts))
    ] == list(brute_force.contamination(texts, items, size=5))


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES.default, -1])
def test_postings_are_scanned_and_shuffled_once_for_multiple_blocks(
    spark, monkeypatch, capsys, broadcast_bytes
):
    items = [(item_id, random_text(item_id, 12)) for item_id in range(10)]
    index = build_index(make_documents(spark, items))
    monkeypatch.setattr(decontamination, "stored", lambda df: df.explain() or df)
    with tuned(spark, {BROADCAST_BYTES.key: broadcast_bytes}):
        matches_df = find_matches(
            index, make_df(spark, "benchmark", items), MatchSettings(block_bytes=1)
        )
    plan = capsys.readouterr().out
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (1, 1)
    assert sorted(matches_df.select("doc_id", "item_id").collect()) == [
        (item_id, str(item_id)) for item_id in range(10)
    ]


def test_phrase_does_not_match_across_document_boundaries(spark):
    index = build_index(
        make_documents(
            spark, [(1, "x one two"), (2, "three y"), (3, "One, two; THREE")]
        ).coalesce(1)
    )
    matches_df = find_matches(
        index, make_df(spark, "benchmark", [(7, "one two three")])
    )
    assert matches_df.select("doc_id", "item_id", "start", "end").collect() == [
        (3, "7", 0, 3)
    ]


def test_proximity_match_allows_gaps_up_to_slop_but_not_reordering(spark):
    texts = ["a b c", "x a x b c", "a x b x c x", "a x x b x c", "b a c", "a a b b c c"]
    index = build_index(make_documents(spark, enumerate(texts)))
    matches_df = find_matches(
        index, make_df(spark, "benchmark", [(1, "a b c")]), MatchSettings(slop=2)
    )
    assert sorted(matches_df.select("doc_id", "start", "end").collect()) == [
        (0, 0, 3),
        (1, 1, 5),
        (2, 0, 5),
        (5, 0, 5),
    ]


def test_drops_only_documents_matching_a_full_window(spark):
    item_words = random_text("item", 30).split()
    contaminated_text = " ".join(item_words[5:15]).upper()
    near_miss = " ".join(item_words[5:14])
    rows = [
        (1, contaminated_text),
        (2, near_miss),
        (3, None),
        (None, contaminated_text),
        (None, "clean"),
    ]
    docs_df = with_clashing_columns(make_documents(spark, rows))
    clean_df = drop_contaminated(
        docs_df, make_df(spark, "benchmark", [(1, " ".join(item_words))])
    )
    assert clean_df.columns == docs_df.columns
    assert set(clean_df.select("doc_id", "text").collect()) == {
        (2, near_miss),
        (3, None),
        (None, "clean"),
    }
