"""Bucketed, sorted sample tables that let reports run ordered operations without another shuffle.

Tables are bucketed by machine, and also by part if a skewed machine was split. The layout, including split
boundaries, is stored in a sidecar file rather than a catalog, so the folder is self-contained. Other
programs can read it as plain Parquet with one extra column.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from mastline import files
from mastline.operators.parts import (
    BY_TIME,
    PART,
    repartition_by_part,
    has_split_machines,
    sort_task_count,
    with_skew_partitions,
)
from mastline.sources.outputs import resolve_output_path

LAYOUT_FILE = "_layout.json"


def save_bucketed(samples: DataFrame, folder: str, name: str) -> DataFrame:
    """Write the samples to ``<folder>/<name>`` in time-sorted buckets and return the table read back from there."""
    spark = samples.sparkSession
    path = resolve_output_path(samples, folder, name)
    partitioned_df = with_skew_partitions(samples)
    bucket_cols = (
        ["machine", PART] if has_split_machines(partitioned_df) else ["machine"]
    )
    num_buckets = sort_task_count(partitioned_df)
    writer = (
        repartition_by_part(partitioned_df)
        .write.bucketBy(num_buckets, *bucket_cols)
        .sortBy(*bucket_cols, *BY_TIME)
    )
    with _temp_table_name(spark) as table:
        writer.saveAsTable(
            table, "parquet", "overwrite", path=files.qualify_path(spark, path)
        )
    layout = {
        "keys": bucket_cols,
        "buckets": num_buckets,
        "cuts": partitioned_df.schema[PART].metadata,
    }
    files.write_json(
        spark,
        f"{path}/{LAYOUT_FILE}",
        layout | {"columns": partitioned_df.schema.toNullable().toDDL()},
    )
    return read_bucketed(spark, path)


def is_bucketed(spark: SparkSession, path: str) -> bool:
    return files.exists(spark, f"{path}/{LAYOUT_FILE}")


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read bucketed samples with their part column, so operators can skip skew detection and shuffling."""
    layout = files.read_json(spark, f"{path}/{LAYOUT_FILE}")
    location = files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table:
        spark.sql(
            f"CREATE TABLE {table} ({layout['columns']}) USING parquet "
            f"CLUSTERED BY ({', '.join(layout['keys'])}) INTO {layout['buckets']} BUCKETS LOCATION '{location}'"
        )
        df = spark.table(table)
    return df.withMetadata(PART, layout["cuts"])


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only through its catalog. The table is external, so dropping it deletes no files.
    """
    name = f"mastline_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
