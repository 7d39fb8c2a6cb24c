"""Helpers for scratch tables, size-aware joins, document keys and fold assignment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mastline.checkpoints import new_scratch_path
from mastline.operators.lookup import LookupTable

# A single row can be several megabytes, so Parquet must check page and row group sizes frequently.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.statistics.truncate.length": "64",
}


def stored(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet table and read it back. Defaults to a scratch path in the shared directory."""
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "corpus")
    df.write.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_stats(df: DataFrame) -> DataFrame:
    """Materialize ``df`` so joins broadcast it if it is within the size limit and use sort-merge otherwise."""
    return LookupTable.build(df, []).hinted("merge")


def document_key(docs: DataFrame) -> Column:
    """Return ``doc_id``, or if it is null, a surrogate key of at least 2**62 hashed from the text."""
    surrogate_key = F.shiftrightunsigned(F.xxhash64(docs["text"].cast("string")), 2) + (
        1 << 62
    )
    return F.coalesce(docs["doc_id"].cast("long"), surrogate_key)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select :func:`document_key` as ``doc_id``, along with ``text``."""
    return docs.select(document_key(docs).alias("doc_id"), "text")


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Drop rows whose :func:`document_key` matches a ``doc_id`` in ``excluded_docs``, preserving all columns."""
    keys = materialize_with_stats(excluded_docs.select(F.col("doc_id").alias("key")))
    return docs.join(keys, document_key(docs) == keys["key"], "left_anti")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``n_folds`` equals ``fold``. False for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)
