"""Compression-based toxicity classifier that compares a text's compressed size under two Zstandard dictionaries.

Toxic text differs from non-toxic text in only a few words per hundred. Two techniques keep that signal
from being lost in the noise of the compressor's spurious matches:

* Each word is first encoded as 8-byte codes (a short stem, a long stem and the full word), so that
  only stems and full words can match.
* The dictionaries are trained contrastively. Each holds the codes that are far more common in its
  own class than in the other, rather than those that are merely frequent.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mastline.llm.arrays import (
    lengths_to_offsets,
    mix64,
    lengths_to_parent_indices,
    concat_ranges,
    reduce_lists,
)
from mastline.llm.calibration import Calibration
from mastline.llm.near_duplicates import find_near_duplicates
from mastline.llm.tables import stored
from mastline.llm.tasks import Columns, select_id_and_text, map_partitions, map_texts
from mastline.llm.words import ALPHANUMERIC, split_words

log = logging.getLogger(__name__)

_STEM_BYTES = (4, 6)
_CODES_PER_WORD = len(_STEM_BYTES) + 1
_WINDOW_WORDS = 32
_WINDOW_CODES = _WINDOW_WORDS * _CODES_PER_WORD
# Zero-pad every window so that it always compresses. Otherwise Zstandard would store it raw and hide small gains.
_PADDED_CODES = _WINDOW_CODES + 4
# Windows per passage. A text is scored by its most toxic passage, so that its length does not dilute the score.
_PASSAGE_WINDOWS = 16
_NUM_FOLDS = 4
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "window_log": 20,
    "hash_log": 18,
    "chain_log": 18,
    "search_log": 3,
    "min_match": 6,
}


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Hyperparameters for dictionary training."""

    # Maximum number of labelled rows to sample for training.
    max_rows: int = 50_000
    # Size limit per dictionary. Codes (8 bytes each) are kept by document frequency; the overflow is only counted.
    dictionary_bytes: int = 256 << 10
    # To qualify, a code needs this in-class document count, and this ratio of in-class to other-class document rate.
    min_documents: int = 3
    min_contrast: float = 20.0


@dataclass(frozen=True)
class DictionaryPair:
    """The toxic and non-toxic dictionary contents, and the number of qualifying codes that did not fit in each."""

    toxic: bytes
    ordinary: bytes
    left_out: tuple[int, int] = (0, 0)

    def advantages(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the bytes saved per window by the toxic dictionary, and each text's window offsets and word count."""
        codes, code_counts = _encode_words(texts)
        offsets = lengths_to_offsets(-(-code_counts // _WINDOW_CODES))
        windows = np.zeros((offsets[-1], _PADDED_CODES), np.uint64)
        windows[
            np.divmod(
                concat_ranges(offsets[:-1] * _WINDOW_CODES, code_counts), _WINDOW_CODES
            )
        ] = codes
        savings = _compressed_sizes(windows, self.ordinary) - _compressed_sizes(
            windows, self.toxic
        )
        return savings, offsets, code_counts // _CODES_PER_WORD

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Score each text as the arcsinh of the bytes saved per 100 words in its most toxic passage."""
        savings, offsets, n_words = self.advantages(texts)
        prefix_sums = lengths_to_offsets(savings)
        passage_ends = np.minimum(
            np.arange(len(savings)) + _PASSAGE_WINDOWS,
            np.repeat(offsets[1:], np.diff(offsets)),
        )
        max_savings = reduce_lists(
            np.maximum, prefix_sums[passage_ends] - prefix_sums[:-1], offsets
        )
        return np.arcsinh(
            100 * max_savings / n_words.clip(100, _PASSAGE_WINDOWS * _WINDOW_WORDS)
        )


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: DictionaryPair
    calibration: Calibration

    def probability(self, texts: pa.Array) -> np.ndarray:
        return self.calibration.probability(self.dictionaries.scores(texts)[:, None])


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train on a sample of the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    The corpus is scanned once. Repeated rows, exact duplicates and verified near-duplicates count once, so
    that their rare words are not mistaken for toxic ones. The threshold is calibrated on out-of-fold
    scores. Null labels are ignored, and a document with both labels counts in both classes.
    If there are no toxic examples, every text scores close to zero.
    """
    valid_labels = labels.select(
        "doc_id", F.col("toxic").cast("boolean").alias("toxic")
    ).dropna()
    sample = (
        valid_labels.orderBy(F.xxhash64("doc_id"), "toxic")
        .limit(config.max_rows)
        .distinct()
    )
    examples = stored(
        _drop_near_duplicates(
            stored(select_id_and_text(docs).join(F.broadcast(sample), "doc_id"))
        )
    )
    fold_sizes = np.zeros((2, _NUM_FOLDS + 1), np.int64)
    for toxic, fold, count in examples.groupBy("toxic", "fold").count().collect():
        fold_sizes[int(toxic), fold] = count
    if not fold_sizes[1].any():
        return ToxicityModel(DictionaryPair(b"", b""), Calibration(np.zeros(1), -20.0))

    *fold_pairs, final_pair = _train_dictionaries(examples, fold_sizes, config)
    if any(final_pair.left_out):
        log.warning(
            "the dictionaries are full: %d toxic and %d ordinary codes were left out",
            *final_pair.left_out,
        )

    def score_out_of_fold(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunks:
            for fold, dictionaries in enumerate(fold_pairs):
                rows = chunk.filter(chunk["fold"].to_numpy() == fold)
                yield {
                    "toxic": rows["toxic"],
                    "score": dictionaries.scores(rows["text"]),
                }

    scored = sorted(
        map_partitions(
            examples, score_out_of_fold, "toxic boolean, score double"
        ).collect()
    )
    toxic, scores = map(np.array, zip(*scored))
    return ToxicityModel(final_pair, Calibration.fit(scores[:, None], toxic))


def toxicity_probability(text: Column, model: ToxicityModel) -> Column:
    """Return the probability that a text is toxic, using all its windows. Null or empty text has no toxic signal."""
    broadcast_model = SparkSession.active().sparkContext.broadcast(model)
    return map_texts(
        text, lambda texts: broadcast_model.value.probability(texts), "double"
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``toxic`` (score >= 0.5) for every row, including duplicates and null ids.

    Texts are never truncated, and each is scored by its most toxic passage. Other columns are ignored
    regardless of their names, and empty input gives an empty result.
    """
    scored = docs.select(
        "doc_id", toxicity_probability(F.col("text"), model).alias("score")
    )
    return scored.withColumn("toxic", F.col("score") >= 0.5)


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened word codes of all texts, and the number of codes per text."""
    words = split_words(texts, ALPHANUMERIC).lowered()
    stems = (mix64(words.hashes(length) + np.uint64(length)) for length in _STEM_BYTES)
    return (
        np.column_stack([*stems, words.hashes()]).ravel(),
        _CODES_PER_WORD * words.counts,
    )


@lru_cache(maxsize=2 * _NUM_FOLDS)
def _get_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
    # Pad the dictionary, because its last bytes are never matched.
    dictionary = zstandard.ZstdCompressionDict(
        content + b"\xff" * 16, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compressed_sizes(windows: np.ndarray, dictionary: bytes) -> np.ndarray:
    return np.fromiter(
        map(len, map(_get_compressor(dictionary).compress, windows)),
        np.int64,
        len(windows),
    )


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Keep the lowest ``doc_id`` per near-duplicate cluster and label, and return its text, label and fold."""
    clusters = (
        find_near_duplicates(sample)
        .select("doc_id", F.col("component_id").alias("family"))
        .distinct()
    )
    grouped = sample.join(F.broadcast(clusters), "doc_id").groupBy("family", "toxic")
    texts = grouped.agg(F.min(F.struct("doc_id", "text"))["text"].alias("text"))
    return texts.select(
        "text", "toxic", F.pmod(F.xxhash64("family"), F.lit(_NUM_FOLDS)).alias("fold")
    )


def _count_codes(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """For each chunk, yield the document frequency of every code by class and fold."""
    for chunk in chunks:
        codes, code_counts = _encode_words(chunk["text"])
        encoded = pa.array(codes.view(np.int64)).dictionary_encode()
        pairs = np.sort(
            encoded.indices.to_numpy().astype(np.int64) * len(chunk)
            + lengths_to_parent_indices(code_counts)
        )
        code_indices, doc_indices = np.divmod(
            pairs[np.diff(pairs, prepend=-1) > 0], len(chunk)
        )
        cells = (
            chunk["toxic"].to_numpy(zero_copy_only=False) * _NUM_FOLDS
            + chunk["fold"].to_numpy()
        )[doc_indices]
        totals = (
            np.bincount(code_indices[cells == cell], minlength=len(encoded.dictionary))
            for cell in range(2 * _NUM_FOLDS)
        )
        yield {
            "code": encoded.dictionary,
            **{f"cell_{cell}": total for cell, total in enumerate(totals)},
        }


def _train_dictionaries(
    examples: DataFrame, fold_sizes: np.ndarray, config: ToxicityTrainingConfig
) -> list[DictionaryPair]:
    """Return one dictionary pair per held-out fold, followed by the pair trained on all folds."""
    count_cols = [f"cell_{cell}" for cell in range(2 * _NUM_FOLDS)]
    partial_counts = map_partitions(
        examples,
        _count_codes,
        ", ".join(f"{name} long" for name in ("code", *count_cols)),
    )
    counts = partial_counts.groupBy("code").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )

    def doc_frequency(toxic: int, held_out: int) -> Column:
        return sum(
            F.col(count_cols[toxic * _NUM_FOLDS + fold])
            for fold in range(_NUM_FOLDS)
            if fold != held_out
        )

    def qualifying_frequency(toxic: int, held_out: int) -> Column:
        class_freq = doc_frequency(toxic, held_out)
        other_freq = doc_frequency(1 - toxic, held_out)
        n_class, n_other = (
            int(fold_sizes[label].sum() - fold_sizes[label, held_out])
            for label in (toxic, 1 - toxic)
        )
        qualifies = (class_freq >= config.min_documents) & (
            class_freq * n_other >= config.min_contrast * (other_freq + 0.5) * n_class
        )
        return F.when(qualifies, class_freq)

    frequencies = F.array(
        *(
            qualifying_frequency(toxic, held_out)
            for held_out in range(_NUM_FOLDS + 1)
            for toxic in (1, 0)
        )
    )
    candidates = counts.select(
        "code", F.posexplode(frequencies).alias("dictionary", "documents")
    ).dropna()
    n_dictionaries = 2 * (_NUM_FOLDS + 1)
    max_codes = config.dictionary_bytes // 8
    # Window partitions are bounded: they hold only the qualifying codes of the size-limited sample.
    window = Window.partitionBy("dictionary")
    rank_cols = {
        "rank": F.row_number().over(window.orderBy(F.desc("documents"), "code")),
        "wanted": F.count("*").over(window),
    }
    # Zstandard encodes matches near the end of a dictionary most cheaply, so the most common codes go last.
    top_codes = (
        candidates.withColumns(rank_cols)
        .where(F.col("rank") <= max_codes)
        .toArrow()
        .sort_by([("rank", "descending")])
    )
    codes, dictionary_ids, n_candidates = (
        top_codes[name].to_numpy() for name in ("code", "dictionary", "wanted")
    )
    contents = [codes[dictionary_ids == i].tobytes() for i in range(n_dictionaries)]
    n_dropped = [
        int(n_candidates[dictionary_ids == i].max(initial=max_codes)) - max_codes
        for i in range(n_dictionaries)
    ]
    return [
        DictionaryPair(*pair, dropped)
        for pair, dropped in zip(batched(contents, 2), batched(n_dropped, 2))
    ]
