"""Sample folders: time-ordered CSV with headers, partitioned as ``vehicle_type=<class>/machine=<name>/``.

A machine normally has one file. A high-volume machine is split into several, consecutive in name order, for
parallel reads and writes. The eight logger fields come first; ``Seq`` breaks ties between equal timestamps.
A name that may be too long for a directory is shortened in the path and stored in full in ``LongName``.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mastline import files
from mastline.checkpoints import checkpoint
from mastline.errors import NoForkliftError
from mastline.functions.columns import quoted
from mastline.operators.parts import (
    PART,
    repartition_in_order,
    has_split_machines,
    with_skew_partitions,
)
from mastline.sources.journal import Journal
from mastline.sources.schema import (
    TO_TEXT_EXPRS,
    FIELDS,
    LABELLED_FIELDS,
    READING_COLUMNS,
)

# CSV header for each known column. Other columns are written under their own names.
_HEADERS = {
    **LABELLED_FIELDS,
    "vehicle_type": "VehicleType",
    "logs_duty": "LogsDuty",
    "commit_no": "CommitNo",
    "seq": "Seq",
}
_COLUMN_TYPES = {
    **dict.fromkeys(READING_COLUMNS, "double"),
    "ts": "decimal(19, 3)",
    "carrying": "boolean",
    "logs_duty": "boolean",
    "commit_no": "bigint",
    "seq": "bigint",
}
_LONG_NAME_COLUMN = "LongName"
# File systems limit names to 255 bytes, and escaping can triple the length of a machine name.
_MAX_NAME_BYTES = 82
_PARTITION_COLUMNS = ("vehicle_type", "machine")
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_machine_csv(
    samples: DataFrame,
    folder: str,
    fleet: DataFrame | None = None,
    ordered: bool = False,
    read_back: bool = True,
) -> DataFrame:
    """Overwrite each machine's partition with its samples, and return them as read back from the files.

    Samples without a ``vehicle_type`` default to forklift. Other machines' partitions are not touched. The new
    files are swapped in only after all are written, so the samples may come from the same folder. If a
    machine has changed vehicle type, or is in ``fleet`` but no longer has samples, its stale partition is
    overwritten with one blank tombstone record, which is skipped on read.

    Samples that are already ``ordered`` are reshuffled only if a machine was split across partitions. Without
    ``read_back``, the input samples are returned, which avoids listing every machine's directory.
    """
    spark = samples.sparkSession
    partitioned_df = with_skew_partitions(samples)
    ordered_df = (
        partitioned_df
        if ordered and not has_split_machines(partitioned_df)
        else repartition_in_order(partitioned_df)
    ).drop(PART)
    previous_files = (
        _list_partition_files(spark, folder)
        if is_sample_folder(spark, folder)
        else None
    )
    records = _to_csv_records(ordered_df)
    output_glob = "*"
    _write_partitioned_csv(
        records,
        (
            folder
            if "vehicle_type" in records.columns
            else f"{folder}/vehicle_type=forklift"
        ),
    )
    if previous_files is not None:
        current_files = _list_partition_files(spark, folder)
        new_files = current_files.join(previous_files, "path", "left_anti")
        machines = (
            new_files.select("machine")
            if fleet is None
            else fleet.select(_partition_folder_name().alias("machine")).distinct()
        )
        stale_partitions = (
            current_files.join(previous_files, "path", "left_semi")
            .join(machines, "machine", "left_semi")
            .select(*_PARTITION_COLUMNS)
        )
        _write_partitioned_csv(
            records.limit(0).unionByName(
                stale_partitions.distinct(), allowMissingColumns=True
            ),
            folder,
        )
        # All files from the same write have its job ID in their names.
        job_id_row = new_files.select(
            F.regexp_extract("path", r"/part-\d+-([^/.]+)[^/]*$", 1)
        ).first()
        output_glob = job_id_row and f"*{job_id_row[0]}*"
    if not read_back:
        return samples.drop(PART)
    if not (output_glob and is_sample_folder(spark, folder)):
        return ordered_df.limit(0)
    return _read_partitioned_csv(
        spark, folder, "*", records.drop(*_PARTITION_COLUMNS).columns, output_glob
    )


def is_sample_folder(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder has CSV files in ``vehicle_type=<class>`` partitions."""
    return _find_example_file(spark, folder, "*") is not None


def read_machine_csv(
    spark: SparkSession, folder: str, vehicle_type: str = "*"
) -> DataFrame:
    """Losslessly read :func:`write_machine_csv` output, optionally for one vehicle type. Unknown columns are strings."""
    Journal(spark, folder).require_whole()
    example_file = _find_example_file(spark, folder, vehicle_type)
    if example_file is None:
        raise NoForkliftError(
            f"{folder} holds no samples of the class that is asked for"
        )
    return _read_partitioned_csv(
        spark,
        folder,
        vehicle_type,
        next(csv.reader([files.read_first_line(spark, example_file)])),
        "*.csv",
    )


def _find_example_file(
    spark: SparkSession, folder: str, vehicle_type: str
) -> str | None:
    vehicle_types = ("forklift", "truck") if vehicle_type == "*" else (vehicle_type,)
    candidates = (
        files.find_first_file(spark, f"{folder}/vehicle_type={name}", (".csv",))
        for name in vehicle_types
    )
    return next(filter(None, candidates), None)


def _partition_folder_name() -> Column:
    """Return the machine's partition value. Shortened names still exceed the limit, so never collide with full ones."""
    shortened = F.concat(
        F.substring("machine", 1, 40), F.lit("~"), F.sha2("machine", 256)
    )
    return F.when(F.octet_length("machine") > _MAX_NAME_BYTES, shortened).otherwise(
        F.col("machine")
    )


def _to_csv_records(df: DataFrame) -> DataFrame:
    """Format rows as CSV cells named by their headers, sorted by partition columns and then by time.

    Spark sorts efficiently only when the leading key varies, so no ``vehicle_type`` is added if it is absent.
    """
    json_exprs = {
        name: f"to_json({quoted(name)})"
        for name, dtype in df.dtypes
        if dtype.endswith(">")
    }
    extra_columns = [
        name for name in df.columns if name not in (*FIELDS, "machine", "seq")
    ]
    cells = (
        F.expr((TO_TEXT_EXPRS | json_exprs).get(name, quoted(name))).alias(
            _HEADERS.get(name, name)
        )
        for name in (*FIELDS, *extra_columns, "seq")
    )
    partition_exprs = {"machine": _partition_folder_name()}
    if "vehicle_type" in df.columns:
        # Prevent constant folding: Spark drops constant sort keys and then re-sorts by the partition columns alone.
        partition_exprs = {
            "vehicle_type": F.concat("vehicle_type", F.repeat("machine", 0)),
            **partition_exprs,
        }
    sort_keys = {f"_{name}_folder": value for name, value in partition_exprs.items()}
    sorted_df = df.withColumns(sort_keys).sortWithinPartitions(
        *sort_keys, F.asc_nulls_last("ts"), "seq"
    )
    partition_columns = (
        F.col(key).alias(name) for key, name in zip(sort_keys, partition_exprs)
    )
    return sorted_df.select(
        *partition_columns,
        *cells,
        F.nullif("machine", "_machine_folder").alias(_LONG_NAME_COLUMN),
    )


def _write_partitioned_csv(records: DataFrame, folder: str) -> None:
    writer = records.write.options(
        partitionOverwriteMode="dynamic", **files.NO_LOCAL_CHECKSUMS, **_CSV_OPTIONS
    )
    folder_exists = files.exists(records.sparkSession, folder)
    partition_columns = [name for name in _PARTITION_COLUMNS if name in records.columns]
    writer.partitionBy(partition_columns).csv(
        folder, mode="overwrite" if folder_exists else "error"
    )


def _list_partition_files(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot the ``path`` and partition values of the existing files."""
    schema = "path string, modificationTime timestamp, length long, content binary, vehicle_type string, machine string"
    files_df = spark.read.load(
        f"{folder}/vehicle_type=*", "binaryFile", schema, basePath=folder
    )
    return checkpoint(
        files_df.select("path", *_PARTITION_COLUMNS).fillna({"machine": ""})
    )


def _read_partitioned_csv(
    spark: SparkSession,
    folder: str,
    vehicle_type: str,
    headers: Sequence[str],
    file_glob: str,
) -> DataFrame:
    known_columns = {header: name for name, header in _HEADERS.items()}
    column_names = {header: known_columns.get(header, header) for header in headers}
    schema = ", ".join(
        f"{quoted(header)} {_COLUMN_TYPES.get(name, 'string')}"
        for header, name in column_names.items()
    )
    reader = spark.read.schema(f"{schema}, vehicle_type string, machine string").option(
        "inputBufferSize", 1 << 16
    )
    reader = reader.options(
        basePath=folder,
        pathGlobFilter=file_glob,
        multiLine=True,
        enforceSchema=False,
        **_CSV_OPTIONS,
    )
    # With a null sentinel that never occurs in the data, empty cells stay null but quoted empty strings are preserved.
    raw_df = reader.csv(
        f"{folder}/vehicle_type={vehicle_type}", mode="FAILFAST", nullValue="\0null"
    )
    restored_columns = {
        "machine": F.coalesce(_LONG_NAME_COLUMN, "machine", F.lit("")),
        "ts": F.expr("timestamp_micros(bigint(ts * 1000))"),
    }
    typed_df = (
        raw_df.drop("vehicle_type")
        .toDF(*column_names.values(), "machine")
        .where("seq IS NOT NULL")
        .withColumns(restored_columns)
    )
    return typed_df.select(
        "machine",
        "seq",
        *(
            quoted(name)
            for name in column_names.values()
            if name not in ("seq", _LONG_NAME_COLUMN)
        ),
    )
