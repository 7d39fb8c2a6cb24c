"""Exact prefix filtering for sets that overlap heavily but may not be similar enough (Xiao, Wang, Lin and Yu, 2008).

Shingles are ordered by ascending frequency. The overlap of two sets is bounded by the length of each set's
suffix from their first shared shingle. Each shingle position therefore gives an upper bound on the size of a
matching set (the ``room`` column), and no match is possible beyond a short prefix. For pages built from one
template, unique content sorts first and boilerplate last, so they are pruned without pairwise comparison.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mastline.checkpoints import checkpoint_to_parquet
from mastline.llm.arrays import from_binary, lengths_to_parent_indices
from mastline.llm.tasks import Columns, map_chunks
from mastline.operators.lookup import LookupTable


def select_prefix_shingles(sets_df: DataFrame, min_jaccard_pct: int) -> DataFrame:
    """For each ``node``, select every ``shingle`` in ``shingles`` that could be the first shared with a similar set.

    Any two similar sets have at least one output shingle in common. Rows also include the set's ``identity``
    and ``n_shingles``.
    """
    node, size = F.col("node"), F.col("n_shingles")
    schema = "node long, identity long, n_shingles long, shingle long"
    exploded_df = map_chunks(
        sets_df.withColumn("identity", F.xxhash64("shingles")),
        _explode_shingles,
        schema,
    )
    frequency_lookup = LookupTable.build(
        exploded_df.groupBy("shingle").count().where("count > 1"), ["shingle"]
    )

    # Each window partition holds the shingles of a single document.
    suffix_length = (
        F.row_number()
        .over(Window.partitionBy("identity").orderBy(F.desc("count"), "shingle"))
        .cast("long")
    )
    max_match_size = (
        F.call_function(
            "div", suffix_length * (100 + min_jaccard_pct), F.lit(min_jaccard_pct)
        )
        - size
    )
    ranked_df = (
        frequency_lookup.attach(exploded_df, "count", spread=node)
        .withColumn("room", max_match_size)
        .drop("count")
    )
    prefixes_df = checkpoint_to_parquet(
        ranked_df.where(100 * F.col("room") >= min_jaccard_pct * size)
    )

    bounds_df = prefixes_df.groupBy("shingle").agg(
        F.min(size).alias("least_size"), F.max("room").alias("most_room")
    )
    bounds_lookup = LookupTable.build(
        bounds_df.where("least_size <= most_room"), ["shingle"]
    )
    joined_df = bounds_lookup.attach(
        prefixes_df, "least_size", "most_room", spread=node
    )
    return checkpoint_to_parquet(
        joined_df.where("least_size <= room AND n_shingles <= most_room").select(
            exploded_df.columns
        )
    )


def _explode_shingles(chunk: pa.RecordBatch) -> Columns:
    shingles, offsets = from_binary(chunk["shingles"], "i8")
    sizes = np.diff(offsets)
    parent_indices = lengths_to_parent_indices(sizes)
    parent_columns = {
        name: chunk[name].take(parent_indices) for name in ("node", "identity")
    }
    return {**parent_columns, "n_shingles": sizes[parent_indices], "shingle": shingles}
