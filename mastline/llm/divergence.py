"""Pairwise vocabulary divergence between the sources of a language, and each source's most overused terms.

A *group* is the documents of one language and source. Its smoothed relative frequency for a term, in parts per
billion, is ``p = 1 + floor(10**9 * (count + smoothing) / (N + smoothing * V))``, where the language retains ``V``
terms and they occur ``N`` times in the group. Each term contributes ``floor((p - q)**2 / (p + q))``, and the sum
over all terms is the triangular discrimination between two groups. All arithmetic is exact.

Sums are computed on :mod:`hash-consed trees <mastline.llm.count_trees>`. Term ids are ordered by frequency, so
the long tail of zeros and ones produces few distinct subtrees. Term ids are partitioned into segments and sources
into bands. Each task processes one *tile* (one segment of two bands), which bounds its memory use regardless of
vocabulary or source size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mastline.checkpoints import checkpoint_to_parquet
from mastline.llm.arrays import lengths_to_parent_indices
from mastline.llm.count_trees import CountForest
from mastline.llm.tables import materialize_with_stats
from mastline.llm.tasks import Columns, map_chunks, map_groups, to_valid_utf8
from mastline.llm.words import ALPHABETIC, split_words
from mastline.operators.lookup import LookupTable
from mastline.operators.ranking import with_global_rank

_GROUP_COLUMNS = ("lang", "source")
_BILLION = 10**9


@dataclass(frozen=True)
class AuditSettings:
    """Settings for term filtering, smoothing, reporting and partitioning."""

    # Minimum document frequency for a term to be retained in its language.
    min_documents: int = 10
    smoothing: int = 2
    top_terms: int = 10
    # A tree spans 2 ** tree_height term ids, and a band holds band_sources sources. Neither affects the results.
    tree_height: int = 14
    band_sources: int = 32

    def __post_init__(self) -> None:
        if (
            min(self.smoothing, self.band_sources) < 1
            or not 1 <= self.tree_height <= 20
        ):
            raise ValueError(
                "smoothing and band_sources must be positive, and tree_height from 1 to 20"
            )


def audit_sources(docs: DataFrame, audit: AuditSettings = AuditSettings()) -> DataFrame:
    """Return rows of ``part``, ``item``, ``value`` and 1-based ``rank`` for each ``lang`` and ``source``.

    In part ``pair``, the items are all other sources of the language, with their divergence from this source.
    In part ``term``, they are the terms most overrepresented in this source relative to the whole language.
    Ties are broken by the UTF-8 bytes of the item.

    Terms are runs of letters and non-ASCII characters, with A to Z lowercased. Texts are never truncated.
    A null text, language or source is treated as an empty string. Duplicate rows are counted separately.
    A group without terms still gets its pair rows, whose values are 0 if the language retains no terms.
    Other columns are ignored, and empty input returns an empty result.
    """
    texts = docs.select(
        *(
            F.coalesce(to_valid_utf8(name), F.lit("")).alias(name)
            for name in (*_GROUP_COLUMNS, "text")
        )
    )
    counts, language_stats = _count_retained_terms(texts, audit)
    group_lookup = _build_group_lookup(texts, counts, language_stats, audit)
    lookup_columns = [
        name for name in group_lookup.table.columns if name not in _GROUP_COLUMNS
    ]
    counts = group_lookup.attach(counts, *lookup_columns, spread=F.col("term_no"))
    pairs = _ranks(
        _compute_pairwise_divergences(counts, group_lookup.table, audit), "pair"
    )
    return pairs.union(
        _ranks(_score_overused_terms(counts, audit), "term").where(
            F.col("rank") <= audit.top_terms
        )
    )


def _count_terms(chunk: pa.RecordBatch) -> Columns:
    """Return the occurrence count and document frequency for each group and term in a chunk."""
    words = split_words(chunk["text"], ALPHABETIC)
    lang, source = (
        chunk[name].dictionary_encode().indices.to_numpy().astype(np.int64)
        for name in _GROUP_COLUMNS
    )
    group_order = np.lexsort((source, lang))
    group_ids = (lang * len(chunk) + source)[group_order]
    occurrences = np.sort(
        words.numbers.astype(np.int64) << 32
        | np.repeat(np.argsort(group_order), words.counts)
    )
    term_ids = occurrences >> 32
    rows = occurrences & (1 << 32) - 1
    run_starts = np.flatnonzero(
        np.diff(term_ids, prepend=-1) | np.diff(group_ids[rows], prepend=-1)
    )
    return {
        **{
            name: chunk[name].take(group_order[rows[run_starts]])
            for name in _GROUP_COLUMNS
        },
        "term": words.vocabulary.take(term_ids[run_starts]),
        "count": np.diff(run_starts, append=len(occurrences)),
        "documents": np.add.reduceat(
            np.diff(occurrences, prepend=-1) > 0, run_starts, dtype=np.int64
        ),
    }


def _count_retained_terms(
    texts: DataFrame, audit: AuditSettings
) -> tuple[DataFrame, DataFrame]:
    """Return each group's nonzero ``count`` per retained term, and statistics for each language that retains any.

    ``term_no`` is a global rank, ordered by language and then by descending term frequency.
    """
    chunk_counts = map_chunks(
        texts,
        _count_terms,
        "lang string, source string, term string, count long, documents long",
    )
    sums = (F.sum(name).alias(name) for name in ("count", "documents"))
    counts = checkpoint_to_parquet(
        chunk_counts.groupBy(*_GROUP_COLUMNS, "term").agg(*sums)
    )
    terms = counts.groupBy("lang", "term").agg(
        F.sum("count").alias("lang_count"), F.sum("documents").alias("holders")
    )
    retained_terms = terms.where(F.col("holders") >= audit.min_documents).drop(
        "holders"
    )
    ranked_terms = with_global_rank(
        retained_terms, "lang", F.desc("lang_count"), "term"
    ).withColumnRenamed("rank_no", "term_no")
    language_stats = ranked_terms.groupBy("lang").agg(
        F.min("term_no").alias("first_term_no"),
        F.count("*").alias("n_terms"),
        F.sum("lang_count").alias("lang_total"),
    )
    return (
        checkpoint_to_parquet(
            counts.drop("documents").join(ranked_terms.hint("merge"), ["lang", "term"])
        ),
        language_stats,
    )


def _build_group_lookup(
    texts: DataFrame, counts: DataFrame, language_stats: DataFrame, audit: AuditSettings
) -> LookupTable:
    """Build a lookup table of every input group with its ``total``, source ``band`` and language statistics."""
    group_counts = texts.select(*_GROUP_COLUMNS, F.lit(0).alias("count")).union(
        counts.select(*_GROUP_COLUMNS, "count")
    )
    totals = group_counts.groupBy(*_GROUP_COLUMNS).agg(F.sum("count").alias("total"))
    # Each window partition has only one row per source, whereas the output has one per pair of sources.
    lang_window = Window.partitionBy("lang")
    tiling_columns = {
        "band": _integer_divide(
            F.row_number().over(lang_window.orderBy("source")) - 1, audit.band_sources
        ),
        "last_band": _integer_divide(
            F.count("*").over(lang_window) - 1, audit.band_sources
        ),
        "n_segments": _integer_divide(F.col("n_terms") - 1, 1 << audit.tree_height) + 1,
    }
    return LookupTable.build(
        totals.join(materialize_with_stats(language_stats), "lang", "left")
        .fillna(0)
        .withColumns(tiling_columns),
        _GROUP_COLUMNS,
    )


def _score_overused_terms(counts: DataFrame, audit: AuditSettings) -> DataFrame:
    def smoothed_share(count_column: str, total_column: str) -> Column:
        scaled = (F.col(count_column) + audit.smoothing).cast(
            "decimal(20, 0)"
        ) * _BILLION
        return 1 + _integer_divide(
            scaled, F.col(total_column) + audit.smoothing * F.col("n_terms")
        )

    p, q = F.col("p"), F.col("q")
    shares = counts.withColumns(
        {
            "p": smoothed_share("count", "total"),
            "q": smoothed_share("lang_count", "lang_total"),
        }
    )
    return shares.where(p > q).select(
        *_GROUP_COLUMNS, "term", _integer_divide((p - q) * (p - q), p + q)
    )


def _compute_pairwise_divergences(
    counts: DataFrame, groups: DataFrame, audit: AuditSettings
) -> DataFrame:
    """Replicate each group's segments to the tiles of its band, then sum the partial divergences per source pair."""
    # Round-robin assignment gives every segment the same mix of frequent and rare terms.
    term_id = F.col("term_no") - F.col("first_term_no")
    n_segments = F.col("n_segments")
    metadata_columns = (
        *_GROUP_COLUMNS,
        "total",
        "n_terms",
        "n_segments",
        "band",
        "last_band",
    )
    leaf = F.struct(
        _integer_divide(term_id, n_segments).cast("int").alias("id"), "count"
    )
    leaf_rows = counts.select(
        *metadata_columns, (term_id % n_segments).alias("segment"), leaf.alias("leaf")
    )
    placeholder_rows = groups.select(
        *metadata_columns, F.explode(F.sequence(F.lit(0), n_segments - 1)), F.lit(None)
    )
    segments = (
        leaf_rows.union(placeholder_rows)
        .groupBy(*metadata_columns, "segment")
        .agg(F.collect_list("leaf").alias("leaves"))
    )

    replicated = segments.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), "last_band"))
    )
    tile_key = F.concat_ws(
        ":",
        "segment",
        F.least("band", "partner"),
        F.greatest("band", "partner"),
        "lang",
    )
    schema = "lang string, source string, other string, value long"
    partial_sums = map_groups(
        replicated.withColumn("tile", tile_key),
        "tile",
        partial(_compute_tile_divergence, audit=audit),
        schema,
    )
    # Canonicalize each pair: a tile emits its sources in row arrival order, which varies between segments.
    pair_keys = F.least("source", "other").alias("source"), F.greatest(
        "source", "other"
    ).alias("other")
    pairs = partial_sums.groupBy("lang", *pair_keys).agg(F.sum("value").alias("value"))
    both_directions = F.array(
        F.struct("source", "other"), F.expr("struct(other AS source, source AS other)")
    )
    return pairs.select("lang", F.inline(both_directions), "value")


def _compute_tile_divergence(rows: pa.Table, audit: AuditSettings) -> Iterator[Columns]:
    """Yield one segment's partial divergence for each source pair across two bands, or within a single band."""
    leaves = rows["leaves"].combine_chunks()
    first_row = rows.drop_columns("leaves").slice(0, 1).to_pylist()[0]
    parent_indices, (ids, counts) = lengths_to_parent_indices(
        leaves.value_lengths().to_numpy()
    ), map(np.asarray, leaves.flatten().flatten())
    order = np.lexsort((ids, parent_indices))
    forest = CountForest.build(
        parent_indices[order], ids[order], counts[order], len(rows), audit.tree_height
    )

    denominators = np.maximum(
        rows["total"].to_numpy() + audit.smoothing * first_row["n_terms"], 1
    )
    # Leaves past the segment's last term are padding, so their contribution is subtracted below.
    n_padding_leaves = (1 << audit.tree_height) - len(
        range(first_row["segment"], first_row["n_terms"], first_row["n_segments"])
    )
    bands = (
        np.arange(len(rows))
        if first_row["band"] == first_row["partner"]
        else rows["band"].to_numpy()
    )

    def term_divergence(
        group: int,
        partners: np.ndarray,
        partner_indices: np.ndarray,
        group_counts: np.ndarray,
        partner_counts: np.ndarray,
    ) -> np.ndarray:
        p = _fixed_point_share(group_counts + audit.smoothing, denominators[group])
        q = _fixed_point_share(
            partner_counts + audit.smoothing, denominators[partners[partner_indices]]
        )
        return (p - q) ** 2 // (p + q)

    for group, band in enumerate(bands):
        if len(partners := np.flatnonzero(bands > band)):
            divergence_fn = partial(term_divergence, group, partners)
            yield {
                **{
                    name: pa.repeat(rows[name][group], len(partners))
                    for name in _GROUP_COLUMNS
                },
                "other": rows["source"].take(partners).combine_chunks(),
                "value": forest.summed(group, partners, divergence_fn)
                - n_padding_leaves * divergence_fn(np.arange(len(partners)), 0, 0),
            }


def _fixed_point_share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Compute ``1 + floor(10**9 * numerator / denominator)`` by long division to avoid 64-bit overflow."""
    quotient = 0
    for _ in range(3):
        digits, numerator = np.divmod(1000 * numerator, denominator)
        quotient = 1000 * quotient + digits
    return 1 + quotient


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def _ranks(scores: DataFrame, part: str) -> DataFrame:
    rank = (
        F.row_number()
        .over(Window.partitionBy(*_GROUP_COLUMNS).orderBy(F.desc("value"), "item"))
        .alias("rank")
    )
    return scores.toDF(*_GROUP_COLUMNS, "item", "value").select(
        *_GROUP_COLUMNS, F.lit(part).alias("part"), "item", "value", rank
    )
