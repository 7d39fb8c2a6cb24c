"""Test language identification with error-correcting output codes on synthetic languages."""

import math
from collections import Counter
from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from mastline.llm.language_id import (
    build_codewords,
    fit_language_model,
    identify_languages,
    filter_identified_documents,
)
from tests.llm.brute_force import ngram_buckets
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_id,
    make_documents,
    random_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def rows():
    """Return training rows with one language so rare that a uniform calibration sample would miss it."""
    languages = ["north"] * 3 + ["south", "east", "west"] * 300
    return [
        (doc_id, random_text(doc_id, 30, lang), lang)
        for doc_id, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark, rows):
    return fit_language_model(make_documents(spark, rows), calibration_rows=100)


def verdicts(model, *texts):
    return model.identify(pa.array(texts, pa.string()), min_lead=0.2).to_pylist()


@pytest.mark.parametrize(
    ("n_languages", "least_distance"), [(2, 1), (4, 4), (6, 16), (7, 10), (100, 18)]
)
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bit(
    n_languages, least_distance
):
    codewords = build_codewords(n_languages)
    distances = (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(n_languages, 1)
    ]
    assert distances.min() >= least_distance
    assert (codewords.min(axis=0) < codewords.max(axis=0)).all()


def test_identifies_unseen_texts_including_rare_language(model):
    predictions = verdicts(
        model, *(random_text("new", 12, language).upper() for language in SYLLABLES)
    )
    assert [(row["lang_pred"], row["ambiguous"]) for row in predictions] == [
        (language, False) for language in SYLLABLES
    ]


def test_scores_match_brute_force_counting_and_decoding(model, rows):
    counts = {language: Counter() for language in model.languages}
    for _, text, language in rows:
        counts[language].update(ngram_buckets(text))
    totals = {
        language: bucket_counts.total() for language, bucket_counts in counts.items()
    }

    def log_probability(bucket, bit, sign):
        frequencies = [
            counts[lang][bucket] / totals[lang]
            for lang, codeword in zip(counts, model.code)
            if codeword[bit] == sign
        ]
        return math.log(sum(frequencies) / len(frequencies) + 1e-6)

    for text in [
        f"{random_text(1, 3, lang_a)}, {random_text(2, 2, lang_b).upper()}"
        for lang_a in SYLLABLES
        for lang_b in SYLLABLES
    ]:
        buckets, likelihoods = ngram_buckets(text), dict.fromkeys(counts, 1.0)
        for bit, calibration in enumerate(model.calibrations):
            log_ratio = sum(
                log_probability(bucket, bit, 1) - log_probability(bucket, bit, -1)
                for bucket in buckets
            ) / (len(buckets) + 20)
            margin = calibration.weights[0] * log_ratio + calibration.bias
            for language, codeword, bit_weights in zip(counts, model.code, model.trust):
                likelihoods[language] /= (
                    1 + math.exp(-margin * codeword[bit])
                ) ** bit_weights[bit]
        (prediction,), expected_lang = verdicts(model, text), max(
            likelihoods, key=likelihoods.get
        )
        assert prediction["lang_pred"] == expected_lang
        assert prediction["score"] == pytest.approx(
            likelihoods[expected_lang] / sum(likelihoods.values()), abs=1e-5
        )


def test_unknown_scripts_and_gibberish_are_flagged_and_rejected(spark, model):
    texts = [
        "Η γρήγορη καφέ αλεπού πηδά",
        "今天天气很好，我们去公园散步",
        "xqzj kkwv bzzp qqxv",
    ]
    predictions = verdicts(model, *texts)
    assert all(
        row["ambiguous"] and row["score"] < 0.5 and row["lang_pred"] in SYLLABLES
        for row in predictions
    )
    assert (
        filter_identified_documents(
            make_documents(spark, enumerate(texts)), model
        ).count()
        == 0
    )


def test_ties_are_broken_by_language_sort_order(model):
    (prediction,) = verdicts(replace(model, trust=0 * model.trust), random_text(1, 20))
    assert (prediction["lang_pred"], prediction["score"], prediction["ambiguous"]) == (
        "east",
        0.25,
        True,
    )


def test_corrects_any_single_classifier_error(model):
    texts = [random_text("new", 50, language) for language in SYLLABLES]
    for bit in range(len(model.weights)):
        weights = model.weights.copy()
        weights[bit] *= -1
        assert [
            row["lang_pred"]
            for row in verdicts(replace(model, weights=weights), *texts)
        ] == list(SYLLABLES)


def test_mixed_language_text_is_ambiguous_between_its_two_languages(model):
    predictions = verdicts(
        model,
        *(
            f"{random_text(1, n_south, 'south')} {random_text(2, 200 - n_south, 'west')}"
            for n_south in range(201)
        ),
    )
    assert not predictions[0]["ambiguous"] and not predictions[-1]["ambiguous"]
    assert {
        frozenset((row["lang_pred"], row["runner_up"]))
        for row in predictions
        if row["ambiguous"]
    } == {frozenset(("south", "west"))}


def test_texts_without_letters_are_undetermined_and_rejected(spark, model):
    docs_df = with_clashing_columns(
        make_documents(
            spark, enumerate([None, "", "12 + 3 = 15 😀", random_text(0, 40)])
        )
    )
    predictions = collect_by_id(identify_languages(docs_df, model))
    assert [
        (predictions[n]["lang_pred"], predictions[n]["score"]) for n in range(3)
    ] == [("und", 0)] * 3
    assert (
        filter_identified_documents(docs_df, model).collect()
        == docs_df.where("doc_id = 3").collect()
    )


@pytest.mark.parametrize(("lang", "predicted"), [(None, "und"), ("west", "west")])
def test_handles_fewer_than_two_languages(spark, lang, predicted):
    docs_df = make_documents(spark, [(1, "some words", lang)])
    model = fit_language_model(docs_df)
    assert identify_languages(docs_df, model).first().lang_pred == predicted
    assert filter_identified_documents(docs_df, model).count() == 1


def test_learns_forty_languages_sharing_an_alphabet_from_rows_with_null_ids(spark):
    def generate_text(language, seed):
        language_rng = Random(language)
        syllables = [
            "".join(language_rng.choices("abcdefghijklmnop", k=2)) for _ in range(15)
        ]
        text_rng = Random(f"{language} {seed}")
        return " ".join("".join(text_rng.choices(syllables, k=3)) for _ in range(40))

    docs_df = make_documents(
        spark,
        [
            (None, generate_text(lang_id, seed), str(lang_id))
            for seed in range(6)
            for lang_id in range(40)
        ],
    )
    predictions = verdicts(
        fit_language_model(docs_df.coalesce(1)),
        *(generate_text(lang_id, "unseen") for lang_id in range(40)),
    )
    assert [row["lang_pred"] for row in predictions] == [
        str(lang_id) for lang_id in range(40)
    ]
