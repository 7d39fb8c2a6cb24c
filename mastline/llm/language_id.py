"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and one binary n-gram classifier predicts each bit. Loss-weighted
decoding (Escalera, Pujol and Radeva, 2010) selects the nearest codeword, weighting each classifier by
its accuracy on that language. The prediction is therefore robust to a few misclassified bits.

The bits only discriminate between known languages, and every text has a nearest codeword. Out-of-distribution
text is detected separately by a *familiarity* score: how common its longer n-grams are in any known language.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mastline.checkpoints import checkpoint
from mastline.llm.arrays import from_binary, concat_ranges, reduce_lists, to_binary
from mastline.llm.calibration import Calibration
from mastline.llm.tasks import (
    Columns,
    select_id_and_text,
    map_chunks,
    map_partitions,
    map_texts,
    to_valid_utf8,
)
from mastline.llm.words import ALPHABETIC, TokenizedTexts, split_words

UNDETERMINED = "und"

# N-grams are sequences of one to five UTF-8 bytes from a space-padded word, hashed into buckets.
_MAX_NGRAM_LENGTH = 5
_BUCKET_BITS = 18
_NUM_BUCKETS = 1 << _BUCKET_BITS
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
# Floor on an n-gram's relative frequency, so that a single foreign word cannot dominate a sentence's score.
_MIN_NGRAM_SHARE = 1e-6
# Pseudocount of neutral n-grams added when averaging a text's scores, which lowers confidence on short texts.
_SMOOTHING_NGRAMS = 20
# Minimum n-gram length for familiarity, since unigrams and bigrams are common in any text in the same script.
_FAMILIARITY_NGRAM_LENGTH = 3
# Familiarity is 0 for random bytes and 1 for typical text. Below this threshold, a text is noise or in an unknown language.
_MIN_FAMILIARITY = 1 / 3
_MAX_EXHAUSTIVE_LANGUAGES = 6
# Maximum number of languages whose counts a task buffers at once, at 2 MB each.
_MAX_BUFFERED_LANGUAGES = 32

_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, runner_up: string, familiarity: double, ambiguous: boolean>"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model.

    ``code`` (the codewords) and ``trust`` (the decoding weights) have a row per language and a column per bit;
    ``weights`` has a row per bit. ``commonness`` has a value per bucket, and ``usual_commonness`` holds its
    mean over a typical text in each language.
    """

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    calibrations: tuple[Calibration, ...]
    trust: np.ndarray
    commonness: np.ndarray
    usual_commonness: np.ndarray

    def identify(self, texts: pa.Array, min_lead: float) -> pa.Array:
        """Return a prediction struct for each text."""
        is_classifiable = (
            pc.match_substring_regex(texts, r"\p{L}")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        is_classifiable = is_classifiable & bool(self.languages)
        # The two padding columns represent "no language" as the prediction or the runner-up.
        probabilities = np.zeros((len(texts), len(self.languages) + 2))
        familiarity = np.zeros(len(texts))
        if self.languages:
            raw_scores = _compute_raw_scores(texts, self.weights, self.commonness)
            probabilities[:, :-2] = self._decode(
                _compute_margins(raw_scores[:, :-1], self.calibrations)
            )
            random_baseline = self.commonness.mean()
            expected_excess = np.maximum(
                self.usual_commonness[probabilities.argmax(axis=1)] - random_baseline,
                _MIN_NGRAM_SHARE,
            )
            familiarity = (
                np.maximum(raw_scores[:, -1] - random_baseline, 0) / expected_excess
            )
        ranking = np.argsort(-probabilities, axis=1, kind="stable")[:, :2]
        top_prob, runner_up_prob = np.take_along_axis(probabilities, ranking, axis=1).T
        ranking[~is_classifiable] = len(self.languages)
        labels = pa.array([*self.languages, None, None], pa.string())
        predictions = {
            "lang_pred": labels.take(ranking[:, 0]).fill_null(UNDETERMINED),
            "score": top_prob
            * is_classifiable
            * np.minimum(familiarity / _MIN_FAMILIARITY, 1),
            "runner_up": labels.take(ranking[:, 1]),
            "familiarity": familiarity * is_classifiable,
            "ambiguous": is_classifiable
            & (
                (top_prob - runner_up_prob < min_lead)
                | (familiarity < _MIN_FAMILIARITY)
            ),
        }
        return pa.record_batch(predictions).to_struct_array()

    def _decode(self, margins: np.ndarray) -> np.ndarray:
        """Compute each language's probability from the weighted logistic loss of its codeword."""
        losses = [
            (np.logaddexp(0, -margins * codeword) * bit_weights).sum(axis=1)
            for codeword, bit_weights in zip(self.code, self.trust)
        ]
        likelihoods = np.exp(np.min(losses, axis=0) - losses)
        return (likelihoods / likelihoods.sum(axis=0)).T


def fit_language_model(
    docs: DataFrame, calibration_rows: int = 20_000
) -> LanguageModel:
    """Train a model on all rows with non-null ``text`` and ``lang``.

    Each bit uses a naive Bayes classifier trained on the n-gram counts of all those rows, with languages
    weighted equally. Its calibration and decoding weights are fitted on at most ``calibration_rows`` rows,
    sampled evenly across languages. If there are no training rows, the model has no languages.
    """
    labelled = select_id_and_text(docs, to_valid_utf8("lang").alias("lang")).dropna(
        subset="lang"
    )
    partition_counts = map_partitions(
        labelled.select("lang", "text"),
        _count_ngrams,
        "lang string, bucket int, total long",
    )
    counts = checkpoint(
        partition_counts.groupBy("lang", "bucket").agg(F.sum("total").alias("total"))
    )
    totals = dict(sorted(counts.groupBy("lang").agg(F.sum("total")).collect()))
    languages = tuple(totals)
    codewords = build_codewords(len(totals))
    if not languages:
        return LanguageModel(
            (), codewords, np.zeros((0, 0)), (), codewords, np.zeros(0), np.zeros(0)
        )
    weights, commonness = _compute_bucket_weights(counts, totals, codewords)
    broadcast_weights = docs.sparkSession.sparkContext.broadcast((weights, commonness))

    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        raw_scores = _compute_raw_scores(chunk["text"], *broadcast_weights.value)
        offsets = np.arange(len(chunk) + 1) * raw_scores.shape[1]
        return {
            "lot": chunk["lot"],
            "lang": chunk["lang"],
            "evidence": to_binary(raw_scores.ravel(), offsets),
        }

    sample = _stratified_sample(
        labelled.where(F.col("lang").isin(*languages)),
        calibration_rows / len(languages),
    )
    scored_sample = map_chunks(
        sample, score_chunk, "lot double, lang string, evidence binary"
    )
    scored_sample = (
        scored_sample.orderBy("lot", "lang").limit(calibration_rows).toArrow()
    )
    raw_scores = from_binary(scored_sample["evidence"], "f8")[0].reshape(
        -1, codewords.shape[1] + 1
    )
    labels = pc.index_in(scored_sample["lang"], pa.array(languages)).to_numpy()
    has_words = raw_scores.any(axis=1)
    raw_scores, labels = raw_scores[has_words], labels[has_words]
    mean_commonness = np.bincount(
        labels, raw_scores[:, -1], len(codewords)
    ) / np.bincount(labels, minlength=len(codewords)).clip(1)
    return LanguageModel(
        languages,
        codewords,
        weights,
        *_fit_calibrations(raw_scores[:, :-1], labels, codewords),
        commonness,
        mean_commonness,
    )


def predict_language(
    text: Column, model: LanguageModel, min_lead: float = 0.2
) -> Column:
    """Return a struct of ``lang_pred``, its probability ``score``, ``runner_up``, ``familiarity`` and ``ambiguous``.

    A text is ambiguous if its top language leads the runner-up by less than ``min_lead``, or if it is unlike
    any known language, in which case its score is scaled down by its familiarity. A text that is null or has
    no letters gets ``und`` with score 0, as does every text if the model has no languages. Ties go to the
    language that sorts first.
    """
    broadcast_model = SparkSession.active().sparkContext.broadcast(model)
    return map_texts(
        text,
        lambda texts: broadcast_model.value.identify(texts, min_lead),
        _PREDICTION_SCHEMA,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_lead: float = 0.2
) -> DataFrame:
    """Return ``doc_id`` and the fields of :func:`predict_language` for every row, including duplicates and null ids.

    Texts are never truncated. Other columns are ignored, regardless of name, and empty input returns an empty result.
    """
    return docs.select(
        "doc_id", predict_language(F.col("text"), model, min_lead).alias("found")
    ).select("doc_id", "found.*")


def filter_identified_documents(
    docs: DataFrame, model: LanguageModel, min_lead: float = 0.2
) -> DataFrame:
    """Keep rows with an unambiguous language, preserving all columns. A model with no languages keeps every row."""
    if not model.languages:
        return docs
    prediction = predict_language(F.col("text"), model, min_lead)
    return docs.where((prediction["score"] > 0) & ~prediction["ambiguous"])


def build_codewords(n_languages: int) -> np.ndarray:
    """Build a +1/-1 code matrix: an exhaustive code for few languages, otherwise the best of several random codes."""
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 1 << max(n_languages - 1, 0))
        return 2 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(n_languages)
    balanced_splits = np.tile(
        2 * (np.arange(n_languages)[:, None] % 2) - 1,
        math.ceil(10 * math.log2(n_languages)),
    )
    candidates = (rng.permuted(balanced_splits, axis=0) for _ in range(100))
    return min(
        candidates,
        key=lambda codewords: (codewords @ codewords.T)[
            np.triu_indices(n_languages, 1)
        ].max(),
    )


def _stratified_sample(labelled: DataFrame, rows_per_language: float) -> DataFrame:
    """Sample about ``rows_per_language`` rows per language, or all rows of a rare one.

    Each sampled row gets a deterministic sampling key below 1 in the ``lot`` column.
    """
    language_counts = labelled.groupBy("lang").count().collect()
    stratum_size = F.create_map(
        *(F.lit(value) for row in language_counts for value in row)
    )[F.col("lang")]
    uniform = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) / (1 << 53)
    return labelled.withColumn("lot", uniform * stratum_size / rows_per_language).where(
        "lot < 1"
    )


def _hash_ngrams(words: TokenizedTexts) -> tuple[list[np.ndarray], np.ndarray]:
    """Return, per n-gram length, the hash bucket at each byte of the vocabulary, along with the word offsets.

    An n-gram that would cross a word boundary is assigned to the sentinel bucket ``_NUM_BUCKETS``.
    """
    space = pa.scalar(" ", pa.large_string())
    separator = pa.scalar("", pa.large_string())
    data, offsets = from_binary(
        pc.binary_join_element_wise(space, words.vocabulary, space, separator)
    )
    remaining_bytes = -concat_ranges(-np.diff(offsets), np.diff(offsets))
    ngrams = np.zeros(len(data), np.uint64)
    buckets = []
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        ngrams = ngrams << np.uint64(8) | np.roll(data, 1 - length)
        hashes = (ngrams * _GOLDEN_RATIO >> np.uint64(64 - _BUCKET_BITS)).astype(
            np.int32
        )
        buckets.append(np.where(remaining_bytes >= length, hashes, _NUM_BUCKETS))
    return buckets, offsets


def _count_ngrams(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Count n-grams by language and hash bucket within a partition."""
    totals: dict[str, np.ndarray] = {}

    def flush(language: str) -> Columns:
        counts = totals.pop(language)
        nonzero_buckets = np.flatnonzero(counts)
        return {
            "lang": pa.repeat(language, len(nonzero_buckets)),
            "bucket": nonzero_buckets,
            "total": counts[nonzero_buckets].astype(np.int64),
        }

    for chunk in chunks:
        for language in chunk["lang"].unique().to_pylist():
            words = split_words(
                chunk["text"].filter(pc.equal(chunk["lang"], language)), ALPHABETIC
            ).lowered()
            buckets, offsets = _hash_ngrams(words)
            frequencies = np.repeat(
                np.bincount(words.numbers).astype(float), np.diff(offsets)
            )
            counts = (
                np.bincount(bucket_ids, frequencies, _NUM_BUCKETS + 1)[:_NUM_BUCKETS]
                for bucket_ids in buckets
            )
            totals[language] = sum(counts, totals.pop(language, 0))
            if len(totals) > _MAX_BUFFERED_LANGUAGES:
                yield flush(next(iter(totals)))
    yield from map(flush, list(totals))


def _compute_bucket_weights(
    counts: DataFrame, totals: dict[str, int], codewords: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute, per bit and bucket, the log ratio of mean relative frequency between the +1 and -1 languages.

    Also return each bucket's commonness: the log ratio of its highest relative frequency in any language
    to ``_MIN_NGRAM_SHARE``.
    """
    language_rows = [
        (language, total, codeword.tolist())
        for (language, total), codeword in zip(totals.items(), codewords)
    ]
    languages = counts.sparkSession.createDataFrame(
        pa.table(list(zip(*language_rows)), ["lang", "size", "word"])
    )
    share = F.col("total") / F.col("size")
    class_means = [
        F.sum(F.when(F.col("word")[bit] == sign, share).otherwise(0.0))
        / int((codewords[:, bit] == sign).sum())
        for bit in range(codewords.shape[1])
        for sign in (1, -1)
    ]
    log_ratios = (
        F.log((positive + _MIN_NGRAM_SHARE) / (negative + _MIN_NGRAM_SHARE))
        for positive, negative in zip(class_means[::2], class_means[1::2])
    )
    commonness = F.log1p(F.max(share) / _MIN_NGRAM_SHARE)
    agg_exprs = (
        ratio.cast("float").alias(f"row_{row}")
        for row, ratio in enumerate([*log_ratios, commonness])
    )
    buckets, *weight_columns = (
        counts.join(F.broadcast(languages), "lang")
        .groupBy("bucket")
        .agg(*agg_exprs)
        .toArrow()
        .columns
    )
    weights = np.zeros((len(weight_columns), _NUM_BUCKETS + 1), np.float32)
    weights[:, buckets.to_numpy()] = [column.to_numpy() for column in weight_columns]
    return weights[:-1], weights[-1]


def _compute_raw_scores(
    texts: pa.Array, weights: np.ndarray, commonness: np.ndarray
) -> np.ndarray:
    """Return each text's mean n-gram weight per bit, with its mean commonness in the last column.

    Each distinct word is scored only once.
    """
    words = split_words(texts, ALPHABETIC).lowered()
    buckets, offsets = _hash_ngrams(words)

    def sum_per_text(byte_values: np.ndarray) -> np.ndarray:
        word_sums = reduce_lists(np.add, byte_values.astype(float), offsets)
        return reduce_lists(np.add, word_sums.take(words.numbers), words.bounds)

    n_ngrams = sum_per_text(sum(bucket_ids < _NUM_BUCKETS for bucket_ids in buckets))
    raw_scores = np.zeros((len(texts), len(weights) + 1))
    for bit, bucket_weights in enumerate(weights):
        raw_scores[:, bit] = sum_per_text(sum(map(bucket_weights.take, buckets))) / (
            n_ngrams + _SMOOTHING_NGRAMS
        )
    long_ngram_buckets = buckets[_FAMILIARITY_NGRAM_LENGTH - 1 :]
    n_long_ngrams = sum_per_text(
        sum(bucket_ids < _NUM_BUCKETS for bucket_ids in long_ngram_buckets)
    )
    raw_scores[:, -1] = sum_per_text(
        sum(map(commonness.take, long_ngram_buckets))
    ) / n_long_ngrams.clip(1)
    return raw_scores


def _compute_margins(
    raw_scores: np.ndarray, calibrations: tuple[Calibration, ...]
) -> np.ndarray:
    margins = np.zeros_like(raw_scores)
    for bit, calibration in enumerate(calibrations):
        margins[:, bit] = calibration.log_odds(raw_scores[:, [bit]])
    return margins


def _fit_calibrations(
    raw_scores: np.ndarray, labels: np.ndarray, codewords: np.ndarray
) -> tuple[tuple[Calibration, ...], np.ndarray]:
    """Fit each bit's calibration and compute its per-language accuracy relative to the other bits."""
    target_bits = codewords[labels] > 0
    calibrations = tuple(
        Calibration.fit(raw_scores[:, [bit]], target_bits[:, bit])
        for bit in range(codewords.shape[1])
    )
    correct_counts = np.ones(codewords.shape)
    np.add.at(
        correct_counts,
        labels,
        (_compute_margins(raw_scores, calibrations) > 0) == target_bits,
    )
    return calibrations, correct_counts * codewords.shape[1] / correct_counts.sum(
        axis=1, keepdims=True
    )
