"""Test compression-based toxicity scoring on synthetic text, with nonsense words as placeholder insults."""

import math
from itertools import batched
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mastline.llm.toxicity import (
    ToxicityTrainingConfig,
    _get_compressor,
    _drop_near_duplicates,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.brute_force import word_codes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    random_text,
    random_words,
)

INSULTS = "blorg snarfle grumbix vexnard plonkuz".split()


def make_toxic_text(seed, word_count=120):
    rng = Random(seed)
    return " ".join(
        rng.choice(INSULTS) if i % 25 == 3 else word
        for i, word in enumerate(random_words(seed, word_count))
    )


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on a corpus with many duplicates of one toxic page containing the word "zeppelin"."""
    rows = [
        (
            doc_id,
            make_toxic_text(doc_id) if doc_id % 5 == 0 else random_text(doc_id, 120),
        )
        for doc_id in range(300)
    ]
    rows += [
        (5 * i, f"{make_toxic_text('copied')} zeppelin zeppelin")
        for i in range(100, 130)
    ]
    labels_df = make_df(
        spark, "labels", [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows]
    )
    return fit_toxicity_model(
        make_documents(spark, rows), labels_df, ToxicityTrainingConfig(max_rows=310)
    )


def predict_probabilities(model, *texts):
    return model.probability(pa.array(texts, pa.string()))


def test_classifies_unseen_texts(model):
    assert (
        predict_probabilities(
            model, *(make_toxic_text(f"new {i}") for i in range(50))
        ).min()
        > 0.5
    )
    assert (
        predict_probabilities(
            model, *(random_text(f"new {i}", 10 * i) for i in range(50))
        ).max()
        < 0.5
    )


def test_detects_toxic_passage_at_end_of_long_text(model):
    clean_text = random_text("long", 20_000)
    clean_score, toxic_score = predict_probabilities(
        model, clean_text, f"{clean_text} {make_toxic_text('end')}"
    )
    assert clean_score < 0.5 < toxic_score


def test_scores_match_per_window_compression_reference(model):
    toxic_compressor, ordinary_compressor = map(
        _get_compressor, (model.dictionaries.toxic, model.dictionaries.ordinary)
    )
    texts = [
        "",
        "Blorg!",
        make_toxic_text("short", 33),
        f"{random_text(1, 700)} {make_toxic_text(2, 60).upper()} {random_text(3, 300)}",
    ]
    for text, actual in zip(texts, predict_probabilities(model, *texts)):
        codes = word_codes(text)
        windows = [b"".join(batch).ljust(800, b"\0") for batch in batched(codes, 32)]
        bytes_saved = [
            len(ordinary_compressor.compress(window))
            - len(toxic_compressor.compress(window))
            for window in windows
        ]
        max_bytes_saved = max(
            (sum(bytes_saved[start : start + 16]) for start in range(len(bytes_saved))),
            default=0,
        )
        log_odds = model.calibration.weights[0] * math.asinh(
            100 * max_bytes_saved / min(max(len(codes), 100), 512)
        )
        assert actual == pytest.approx(
            1 / (1 + math.exp(-log_odds - model.calibration.bias))
        )


def test_drops_near_duplicates_but_keeps_distinct_texts_with_shared_footer(spark):
    texts = [
        f"{random_text(seed, 40)} {random_text('footer', 40)}" for seed in range(1000)
    ]
    sample_df = make_documents(
        spark, enumerate([*texts, f"{texts[0]} again"])
    ).withColumn("toxic", F.lit(True))
    assert sorted(
        row.text for row in _drop_near_duplicates(sample_df).collect()
    ) == sorted(texts)


def test_dictionary_size_limit_applies_per_class_and_reports_overflow(spark, caplog):
    """Document 0 has both labels. It must count as the third toxic example, or the insult would be too rare."""
    rows = [
        (doc_id, f"{random_text(doc_id, 40, 'east')} {random_text('footer', 40)}")
        for doc_id in range(3, 200)
    ]
    rows += [(doc_id, f"blorg {doc_id}") for doc_id in range(3)]
    labels_df = make_df(
        spark, "labels", [(0, 0), *((doc_id, int(doc_id < 3)) for doc_id, _ in rows)]
    )
    config = ToxicityTrainingConfig(dictionary_bytes=80, min_contrast=5)
    dictionaries = fit_toxicity_model(
        make_documents(spark, rows), labels_df, config
    ).dictionaries
    assert sorted(batched(dictionaries.toxic, 8)) == sorted(
        batched(*word_codes("blorg"), 8)
    )
    assert (
        len(dictionaries.ordinary) == 80
        and dictionaries.left_out[0] == 0 < dictionaries.left_out[1]
    )
    assert "left out" in caplog.text


def test_words_from_heavily_duplicated_page_are_not_learned_as_toxic(model):
    assert (
        predict_probabilities(model, f"zeppelin {random_text('sky', 40)} zeppelin")[0]
        < 0.5
    )


def test_edge_case_texts_are_not_toxic(model):
    probabilities = predict_probabilities(model, *EDGE_CASE_TEXTS)
    assert ((0 <= probabilities) & (probabilities < 0.5)).all()


def test_model_without_toxic_examples_flags_nothing(spark):
    docs_df = make_documents(spark, [(1, make_toxic_text(1)), (2, None)])
    model = fit_toxicity_model(docs_df, make_df(spark, "labels", [(1, 0), (2, None)]))
    assert [row.toxic for row in score_toxicity(docs_df, model).collect()] == [
        False,
        False,
    ]
