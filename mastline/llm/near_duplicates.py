"""Near-duplicate detection with min-max hashing (Ji, Li, Yan, Tian and Zhang, 2013).

Under a permutation, the minimum and the maximum of two sets each match with probability equal to their
Jaccard similarity, so a signature needs half the permutations of plain MinHash. Documents that match
on a whole band of the signature share an LSH bucket, and every link is then verified on the full shingle sets.

Buckets are never expanded into pairs or capped in size:

1. Documents with identical shingle sets are deduplicated.
2. Bucket members are compared in small blocks with the bucket's hub, the document with the smallest id.
   This resolves a near-duplicate cluster of any size in linear work.
3. Crowded buckets that still contain many components, such as pages generated from one template, are pruned
   with an exact :mod:`prefix filter <mastline.llm.prefix_filter>`.
4. If a bucket still spans several components, the members outside its largest component are compared
   with all members, in tiles of bounded size.

Block and tile comparisons return only the edges that merge components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mastline.checkpoints import checkpoint
from mastline.functions.columns import quoted
from mastline.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    mix64,
    lengths_to_parent_indices,
    reduce_lists,
)
from mastline.llm.components import connected_components
from mastline.llm.prefix_filter import select_prefix_shingles
from mastline.llm.tables import (
    document_key,
    select_keyed_texts,
    materialize_with_stats,
    stored,
    exclude_documents,
)
from mastline.llm.tasks import Columns, select_id_and_text, map_chunks, map_partitions
from mastline.llm.words import NON_WHITESPACE, split_words
from mastline.operators.lookup import LookupTable

_SIGNATURES = "doc_id long, n_shingles long, fingerprint binary, buckets array<long>"
# A document's weight is its shingle count with this lower bound, which also limits the documents per block.
_LEAST_WEIGHT = 2048
# Tiles replicate whole blocks, whereas a hub is cheap to replicate, so hub comparisons can use smaller blocks.
_BLOCKS_PER_TILE_SIDE = 8
# A bucket is crowded if the members outside its largest component fill more than this many tile sides.
_CROWDED_BLOCKS = 2
# A task replicates a shingle set at most this many times, or the square root of the total number of copies.
_COPIES_PER_TASK = 256
_ENTRY = ("node", "identity", "n_shingles", "bucket")


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and LSH parameters for near-duplicate detection."""

    shingle_words: int = 5
    min_jaccard_pct: int = 80
    # Permutations per band. Each contributes a minimum and a maximum.
    band_permutations: int = 3
    # Probability that two documents exactly at the threshold share no bucket. Determines the number of bands.
    miss_probability: float = 1e-6
    # Shingles per side of a tile. Does not affect the results.
    tile_shingles: int = 1 << 19

    def __post_init__(self) -> None:
        if not (0 < self.min_jaccard_pct <= 100 and self.shingle_words > 0):
            raise ValueError(
                "shingles need a word, and the similarity must be above 0 and at most 100 percent"
            )

    @property
    def bands(self) -> int:
        band_match_prob = (self.min_jaccard_pct / 100) ** (2 * self.band_permutations)
        return (
            1
            if band_match_prob == 1
            else math.ceil(
                math.log(self.miss_probability) / math.log1p(-band_match_prob)
            )
        )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (the smallest id in the component) and ``kept`` for each document.

    Text is split on ASCII whitespace with A to Z lowercased, and shingles are compared by 64-bit
    hash. A text shorter than a shingle yields one shingle. A null or blank text yields none and matches
    nothing. Duplicate rows are all returned with the same result. Rows with a null id are excluded from
    matching: they have no component and are not kept. Texts are never truncated, and the threshold is
    inclusive. Other columns are ignored regardless of their names, and empty input gives empty output.
    """
    texts = select_id_and_text(docs)
    signatures = stored(
        map_chunks(
            texts, partial(_compute_signatures, similarity=similarity), _SIGNATURES
        )
    )
    distinct_sets = stored(
        signatures.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
        .groupBy("fingerprint", "n_shingles")
        .agg(
            F.min("doc_id").alias("node"),
            F.count("*").alias("copies"),
            F.first("buckets").alias("buckets"),
        )
    )
    roots = _link_similar_sets(texts, distinct_sets, similarity)

    duplicates = distinct_sets.join(roots, "node", "left").where(
        (F.col("copies") > 1) | F.col("root").isNotNull()
    )
    lookup = LookupTable.build(
        duplicates.select("fingerprint", F.coalesce("root", "node").alias("root")),
        ["fingerprint"],
    )
    with_roots = lookup.attach(
        signatures.drop("buckets"), "root", how="left", spread=F.col("doc_id")
    )
    component_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
    is_kept = F.coalesce(F.col("doc_id") == component_id, F.lit(False))
    return with_roots.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, with all its columns.

    Rows that share an id are deduplicated to the one whose text sorts first. Rows with a null id are
    included in matching and rank after those with an id.
    """
    docs = _deduplicate_by_key(docs)
    return exclude_documents(
        docs,
        find_near_duplicates(select_keyed_texts(docs), similarity).where(
            ~F.col("kept")
        ),
    )


def compute_min_max_signatures(
    shingles: np.ndarray, offsets: np.ndarray, permutations: int
) -> np.ndarray:
    """Return each set's minimum and maximum, interleaved, under each permutation of the 32-bit integers."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    factors, shifts = (
        mix64(np.arange(1, 2 * permutations + 1)).astype(np.uint32).reshape(-1, 2).T
    )
    signatures = np.empty((2 * permutations, len(offsets) - 1), np.uint32)
    permuted = np.empty_like(values)
    for i, (factor, shift) in enumerate(zip(factors | 1, shifts)):
        np.add(np.multiply(values, factor, out=permuted), shift, out=permuted)
        signatures[2 * i] = reduce_lists(np.minimum, permuted, offsets)
        signatures[2 * i + 1] = reduce_lists(np.maximum, permuted, offsets)
    return signatures.T


def _find_duplicate_values(rows: DataFrame, column: str) -> DataFrame:
    """Return each ``value`` of a column, including null, that occurs in more than one row."""
    return (
        rows.groupBy(F.col(column).alias("value"))
        .count()
        .where("count > 1")
        .select("value")
    )


def _deduplicate_by_key(docs: DataFrame) -> DataFrame:
    """Keep one row per document key. Only rows with duplicate ids are shuffled, and usually there are none."""
    duplicate_ids = materialize_with_stats(_find_duplicate_values(docs, "doc_id"))
    if duplicate_ids.isEmpty():
        return docs
    is_duplicate = docs["doc_id"].eqNullSafe(duplicate_ids["value"])
    first_row = F.min_by(
        F.struct(*map(quoted, docs.columns)), F.struct(F.isnull("text"), "text")
    ).alias("row")
    deduplicated = (
        docs.join(duplicate_ids, is_duplicate, "left_semi")
        .groupBy(document_key(docs))
        .agg(first_row)
        .select("row.*")
    )
    return docs.join(duplicate_ids, is_duplicate, "left_anti").union(deduplicated)


def _build_shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingles of each text."""
    shingles, offsets = split_words(texts, NON_WHITESPACE).shingles(size)
    spans = list(pairwise(offsets.tolist()))
    for start, stop in spans:
        shingles[start:stop].sort()
    is_first = np.r_[True, shingles[1:] != shingles[:-1], True]
    is_first[offsets] = True
    return [shingles[start:stop][is_first[start:stop]] for start, stop in spans]


def _compute_signatures(
    chunk: pa.RecordBatch, similarity: SimilaritySettings
) -> Columns:
    sets = _build_shingle_sets(chunk["text"], similarity.shingle_words)
    sizes = np.array([len(shingles) for shingles in sets])
    bands = similarity.bands
    signatures = compute_min_max_signatures(
        np.concatenate(sets),
        lengths_to_offsets(sizes),
        bands * similarity.band_permutations,
    )
    positional_hashes = mix64(
        (np.arange(1, signatures.shape[1] + 1) << 32) + signatures
    )
    buckets = (
        positional_hashes.reshape(len(sets) * bands, -1).sum(axis=1).view(np.int64)
    )
    return {
        "doc_id": chunk["doc_id"],
        "n_shingles": sizes,
        "fingerprint": list(map(xxhash.xxh3_128_digest, sets)),
        "buckets": pa.ListArray.from_arrays(np.arange(len(sets) + 1) * bands, buckets),
    }


def _link_similar_sets(
    texts: DataFrame, distinct_sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the component ``root`` of every distinct set (``node``) that is connected to one with a smaller id."""
    entries = distinct_sets.select(
        "node", F.xxhash64("fingerprint"), "n_shingles", F.explode("buckets")
    ).toDF(*_ENTRY)
    members = _get_bucket_members(entries, hub=F.min("node"))
    candidates = materialize_with_stats(
        members.select(F.col("node").alias("doc_id")).distinct()
    )

    def serialize_sets(chunk: pa.RecordBatch) -> Columns:
        sets = _build_shingle_sets(chunk["text"], similarity.shingle_words)
        return {
            "node": chunk["doc_id"],
            "shingles": [shingles.tobytes() for shingles in sets],
        }

    sets = stored(
        map_chunks(
            texts.join(candidates, "doc_id", "left_semi"),
            serialize_sets,
            "node long, shingles binary",
        )
    )
    if not _find_duplicate_values(sets, "node").isEmpty():
        sets = stored(sets.distinct())
    roots = connected_components(
        _verify_candidates(
            _build_hub_comparisons(members, similarity), sets, similarity
        )
    )
    layouts = _compute_bucket_layouts(members, roots, similarity.tile_shingles)
    if layouts.measures["crowded"]:
        members, roots = _prune_buckets(members, layouts, roots, sets, similarity)
        layouts = _compute_bucket_layouts(members, roots, similarity.tile_shingles)
    return (
        _update_roots(
            roots, _build_tile_comparisons(members, roots, layouts), sets, similarity
        )
        if layouts.size_bytes
        else roots
    )


def _update_roots(
    roots: DataFrame,
    comparisons: DataFrame,
    sets: DataFrame,
    similarity: SimilaritySettings,
) -> DataFrame:
    """Run additional comparisons and return the updated component roots."""
    new_edges = checkpoint(_verify_candidates(comparisons, sets, similarity))
    return (
        roots
        if new_edges.isEmpty()
        else connected_components(roots.unionByName(new_edges))
    )


def _weight() -> Column:
    return F.greatest("n_shingles", F.lit(_LEAST_WEIGHT))


def _attach_roots(members: DataFrame, roots: DataFrame) -> DataFrame:
    return members.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _get_bucket_members(entries: DataFrame, hub: Column) -> DataFrame:
    """Return the members of non-singleton buckets, deduplicating buckets with identical membership."""
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(
            F.count("*").alias("n_members"),
            hub.alias("hub"),
            F.sum(_weight()).alias("bucket_weight"),
            F.bit_xor("identity").alias("membership"),
        )
        .where("n_members > 1")
        .groupBy("membership", "hub", "bucket_weight")
        .agg(F.min("bucket").alias("bucket"))
    )
    lookup = LookupTable.build(shared_buckets.drop("membership"), ["bucket"])
    return checkpoint(
        lookup.attach(entries, "hub", "bucket_weight", spread=F.col("node"))
    )


def _assign_block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), blocks)


def _build_hub_comparisons(
    members: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Build comparisons between each bucket's hub and each block of its other members.

    The number of blocks is a power of two, so that similar buckets with the same hub share their blocks.
    """
    block_weight = max(similarity.tile_shingles // _BLOCKS_PER_TILE_SIDE, 1)
    n_blocks = F.pow(
        2, F.ceil(F.log2(F.ceil(F.col("bucket_weight") / block_weight)))
    ).cast("long")
    comparison_id = F.xxhash64("hub", n_blocks, _assign_block(n_blocks)).alias(
        "comparison"
    )
    non_hub_members = members.where(F.col("node") != F.col("hub")).select(
        comparison_id, "node", "hub"
    )
    comparison_nodes = non_hub_members.select(
        "comparison", F.explode(F.array("node", "hub")).alias("node")
    )
    return comparison_nodes.distinct().withColumn("root", F.col("node"))


def _prune_buckets(
    members: DataFrame,
    layouts: LookupTable,
    roots: DataFrame,
    sets: DataFrame,
    similarity: SimilaritySettings,
) -> tuple[DataFrame, DataFrame]:
    """Shrink crowded buckets without losing unresolved similar pairs, and return the new members and roots.

    Members that pass the prefix filter are first compared with the shortest such member, which has the least
    unique content and so is the likeliest match. Each rare prefix shingle that spans several components then
    becomes its own bucket. Only members with a common such shingle remain in the crowded buckets.
    """
    with_layout = layouts.attach(members, "outer_blocks", spread=F.col("node"))
    is_crowded = F.col("outer_blocks") > _CROWDED_BLOCKS
    crowded, uncrowded = (
        with_layout.where(condition).select(*_ENTRY)
        for condition in (is_crowded, ~is_crowded)
    )
    crowded_sets = sets.join(
        materialize_with_stats(crowded.select("node").distinct()), "node", "left_semi"
    )
    prefix_entries = select_prefix_shingles(
        crowded_sets, similarity.min_jaccard_pct
    ).toDF(*_ENTRY)

    shortest_node = F.min(F.struct("n_shingles", "node"))["node"]
    candidates = _get_bucket_members(
        crowded.join(prefix_entries, "node", "left_semi"), hub=shortest_node
    )
    roots = _update_roots(
        roots, _build_hub_comparisons(candidates, similarity), sets, similarity
    )

    by_shingle = _attach_roots(prefix_entries, roots).groupBy("bucket")
    flag_aggs = (F.min("root") < F.max("root")).alias("open"), (
        F.sum(_weight()) > similarity.tile_shingles
    ).alias("common")
    unresolved_shingles = LookupTable.build(
        by_shingle.agg(*flag_aggs).where("open"), ["bucket"]
    )
    flagged = unresolved_shingles.attach(prefix_entries, "common", spread=F.col("node"))
    retained_nodes = checkpoint(flagged.where("common").select("node").distinct())
    required_buckets = flagged.join(retained_nodes, "node", "left_anti").select(
        "bucket"
    )
    rare_entries = (
        flagged.where("NOT common")
        .join(required_buckets, "bucket", "left_semi")
        .select(*_ENTRY)
    )
    return (
        _get_bucket_members(
            uncrowded.union(rare_entries).union(
                crowded.join(retained_nodes, "node", "left_semi")
            ),
            F.min("node"),
        ),
        roots,
    )


def _compute_bucket_layouts(
    members: DataFrame, roots: DataFrame, block_weight: int
) -> LookupTable:
    """Return each multi-component bucket's ``largest`` component and the block counts outside and inside it."""
    layouts = (
        _attach_roots(members, roots)
        .groupBy("bucket", "root")
        .agg(F.sum(_weight()).alias("weight"))
        .groupBy("bucket")
        .agg(
            F.max_by("root", F.struct("weight", "root")).alias("largest"),
            F.ceil((F.sum("weight") - F.max("weight")) / block_weight).alias(
                "outer_blocks"
            ),
            F.ceil(F.max("weight") / block_weight).alias("inner_blocks"),
        )
    )
    n_crowded = F.count_if(F.col("outer_blocks") > _CROWDED_BLOCKS)
    return LookupTable.build(
        layouts.where("outer_blocks > 0"), ["bucket"], crowded=n_crowded
    )


def _build_tile_comparisons(
    members: DataFrame, roots: DataFrame, layouts: LookupTable
) -> DataFrame:
    """Build comparisons that cover every pair of a bucket's members that are in different components.

    Members outside the largest component fill the bucket's first (outer) blocks, and the largest
    component fills the remaining (inner) blocks. A tile pairs an outer block with a later block.
    """
    with_layout = layouts.attach(
        _attach_roots(members, roots),
        "largest",
        "outer_blocks",
        "inner_blocks",
        spread=F.col("node"),
    )
    n_outer = F.col("outer_blocks")
    n_inner = F.col("inner_blocks")
    in_largest = F.col("root") == F.col("largest")
    block = F.when(in_largest, n_outer + _assign_block(n_inner)).otherwise(
        _assign_block(n_outer)
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1
    )
    paired = (
        with_layout.withColumn("block", block)
        .withColumn("partner", F.explode(partner_blocks))
        .where("block != partner")
    )
    comparison_id = F.xxhash64(
        "bucket", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return paired.select(comparison_id.alias("comparison"), "node", "root")


def _with_sets(comparisons: DataFrame, sets: DataFrame) -> DataFrame:
    """Join the shingle sets on ``node``, salting hot keys so that several tasks share the replication of a set."""
    comparisons = checkpoint(comparisons)
    hot_key_counts = (
        comparisons.groupBy("node").count().where(F.col("count") > _COPIES_PER_TASK)
    )
    hot_keys = LookupTable.build(
        hot_key_counts.select("node", F.ceil(F.sqrt("count")).alias("relays")), ["node"]
    )
    if not hot_keys.size_bytes:
        return comparisons.join(sets, "node")
    salted = hot_keys.attach(
        comparisons, "relays", how="left", spread=F.col("comparison")
    )
    salted = salted.withColumn("relay", F.pmod("comparison", "relays"))
    skewed = salted.where("relay IS NOT NULL")
    replicated_sets = skewed.select("node", "relay").distinct().join(sets, "node")
    skewed_with_sets = skewed.join(replicated_sets.hint("merge"), ["node", "relay"])
    return (
        salted.where("relay IS NULL").join(sets, "node").unionByName(skewed_with_sets)
    )


def _verify_candidates(
    comparisons: DataFrame, sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Evaluate each comparison on the full shingle sets and return the edges found between component roots."""

    def iter_rows(
        chunks: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        for chunk in chunks:
            shingles, offsets = from_binary(chunk["shingles"], "u8")
            yield from zip(
                chunk["comparison"].to_pylist(),
                chunk["root"].to_pylist(),
                np.split(shingles, offsets[1:-1]),
            )

    def iter_edges(chunks: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        for _, group in groupby(iter_rows(chunks), itemgetter(0)):
            _, old_roots, shingles = zip(*group)
            new_roots = _union_similar_sets(
                np.array(old_roots), shingles, similarity.min_jaccard_pct
            )
            yield from {
                (old, new)
                for old, new in zip(old_roots, new_roots.tolist())
                if old != new
            }

    def verify_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            dict(zip(("node", "root"), zip(*batch)))
            for batch in batched(iter_edges(chunks), 10_000)
        )

    with_shingles = _with_sets(comparisons, sets).select(
        "comparison", "root", "shingles"
    )
    partitioned = with_shingles.repartition("comparison").sortWithinPartitions(
        "comparison"
    )
    return map_partitions(partitioned, verify_partition, "node long, root long")


def _union_similar_sets(
    roots: np.ndarray, sets: tuple[np.ndarray, ...], min_jaccard_pct: int
) -> np.ndarray:
    """Merge the components of sets whose exact Jaccard similarity meets the threshold, and return the new roots.

    Each set is encoded as its difference from the majority shingles, which is small for near duplicates. The
    intersection of two sets is the majority shingles missing from neither, plus the minority shingles in both.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    set_indices = lengths_to_parent_indices(sizes)
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_majority = 2 * doc_freqs > len(sets)
    majority_mask = is_majority[shingle_ids]
    minority_mask = (~is_majority & (doc_freqs > 1))[shingle_ids]
    is_missing = np.ones((len(sets), is_majority.sum()), bool)
    is_missing[
        set_indices[majority_mask],
        (np.cumsum(is_majority) - 1)[shingle_ids[majority_mask]],
    ] = False
    missing_rows, missing_cols = np.nonzero(is_missing)
    diff_set_indices = np.concatenate([missing_rows, set_indices[minority_mask]])
    diff_shingle_ids = np.concatenate(
        [np.flatnonzero(is_majority)[missing_cols], shingle_ids[minority_mask]]
    )
    n_missing = is_missing.sum(axis=1)

    pending = np.ones(len(sets), bool)
    while pending.any():
        # Sets in the same component need no comparison, so process the largest component last.
        pending_roots, counts = np.unique(roots[pending], return_counts=True)
        if len(pending_roots) == 1:
            break
        current = np.flatnonzero(pending & (roots == pending_roots[counts.argmin()]))[0]
        pending[current] = False
        in_current_diff = np.zeros(len(doc_freqs), bool)
        in_current_diff[diff_shingle_ids[diff_set_indices == current]] = True
        n_shared_diffs = np.bincount(
            diff_set_indices[in_current_diff[diff_shingle_ids]], minlength=len(sets)
        )
        intersection_sizes = (
            is_missing.shape[1] - n_missing[current] - n_missing + n_shared_diffs
        )
        intersection_sizes[current] = sizes[current]
        matched_roots = roots[
            100 * intersection_sizes
            >= min_jaccard_pct * (sizes[current] + sizes - intersection_sizes)
        ]
        roots = np.where(np.isin(roots, matched_roots), matched_roots.min(), roots)
    return roots
