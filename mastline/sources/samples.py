"""Read forklift samples from any supported source and validate them against job requirements."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mastline import files
from mastline.checkpoints import checkpoint_to_parquet
from mastline.errors import InputError, NoForkliftError
from mastline.operators.height import IS_CLEANABLE
from mastline.operators.safety import HAS_SAFETY_READINGS
from mastline.operators.standardize import IS_FORKLIFT
from mastline.operators.timeline import HAS_TIMESTAMP
from mastline.sources.buckets import is_bucketed, read_bucketed
from mastline.sources.headered import HeaderedFiles, is_headered_folder, missing_headers
from mastline.sources.journal import Journal
from mastline.sources.machine_csv import is_sample_folder, read_machine_csv
from mastline.sources.schema import READING_COLUMNS, nullify_non_finite

SampleSource = str | DataFrame


@dataclass(frozen=True)
class JobRequirements:
    """A job's required columns, and the SQL predicate that selects the samples it can use."""

    columns: tuple[str, ...]
    usable: str


JOB_REQUIREMENTS = {
    "height_cleaning": JobRequirements(("ts", "height"), IS_CLEANABLE),
    "load_health": JobRequirements(("ts", "load_value"), HAS_TIMESTAMP),
    "carrying": JobRequirements(("ts", "load_value"), "true"),
    "carrying_report": JobRequirements(("ts", "carrying"), HAS_TIMESTAMP),
    "carrying_diagnostics": JobRequirements(
        ("ts", "load_value", "carrying"), HAS_TIMESTAMP
    ),
    "safety": JobRequirements(("ts", "height", "speed"), HAS_SAFETY_READINGS),
}


def normalize_samples(df: DataFrame, required: Sequence[str] = ("ts",)) -> DataFrame:
    """Conform samples to the schema that operators expect. Non-finite readings and missing fields become null."""
    actual_types = dict(df.dtypes)
    if missing := [
        name for name in ("machine", "seq", *required) if name not in actual_types
    ]:
        raise InputError(f"the input lacks the columns {', '.join(missing)}")
    expected_types = {"fffid": "string", **dict.fromkeys(READING_COLUMNS, "double")}
    column_updates = {
        name: (F.col(name) if name in actual_types else F.lit(None)).try_cast(dtype)
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    }
    if "on_duty" not in actual_types:
        column_updates["logs_duty"] = F.lit(False)
    return nullify_non_finite(df.withColumns(column_updates) if column_updates else df)


def read_forklifts(
    spark: SparkSession, source: SampleSource, required: Sequence[str] = ("ts",)
) -> DataFrame:
    """Read forklift samples from a DataFrame, a Parquet table, a sample folder or a folder of headered files."""
    df = _read_path(spark, source, required) if isinstance(source, str) else source
    return normalize_samples(
        df.where(IS_FORKLIFT) if "vehicle_type" in df.columns else df, required
    )


def read_samples(spark: SparkSession, source: SampleSource, job: str) -> DataFrame:
    """Call :func:`read_forklifts` for a job in ``JOB_REQUIREMENTS``. Raises on empty input or missing required columns."""
    return require_forklifts(
        read_forklifts(spark, source, JOB_REQUIREMENTS[job].columns)
    )


def require_forklifts(df: DataFrame) -> DataFrame:
    """Return the forklift rows unchanged, or raise ``NoForkliftError`` if there are none."""
    if df.isEmpty():
        raise NoForkliftError("the input has no forklift samples")
    return df


def validate_files(headered: HeaderedFiles) -> DataFrame:
    """Report the missing columns and usable row count for each headered file and job."""
    usable_counts = (
        F.count_if(F.expr(requirements.usable)).alias(job)
        for job, requirements in JOB_REQUIREMENTS.items()
    )
    counts = (
        headered.samples()
        .groupBy("file_name")
        .agg(F.count("*").alias("total_rows"), *usable_counts)
    )

    def build_job_result(job: str) -> Column:
        missing = missing_headers(JOB_REQUIREMENTS[job].columns)
        return F.struct(
            F.lit(job).alias("job_name"),
            missing.alias("missing_columns"),
            F.zeroifnull("total_rows").alias("total_rows"),
            F.zeroifnull(F.when(F.size(missing) == 0, F.col(job))).alias("usable_rows"),
        )

    per_file = headered.layouts.table.join(counts, "file_name", "left")
    return per_file.select(
        "file_name", F.inline(F.array(*map(build_job_result, JOB_REQUIREMENTS)))
    )


def _read_path(spark: SparkSession, path: str, required: Sequence[str]) -> DataFrame:
    path = path.rstrip("/")
    if not files.exists(spark, path):
        raise InputError(f"{path} does not exist")
    Journal(spark, path).require_whole()
    if is_bucketed(spark, path):
        return read_bucketed(spark, path)
    # Jobs scan their input several times, so checkpoint text sources to parse them only once.
    if is_sample_folder(spark, path):
        return checkpoint_to_parquet(read_machine_csv(spark, path, "forklift"))
    if is_headered_folder(spark, path):
        headered = HeaderedFiles.open(spark, path).require(required)
        samples = headered.samples().drop("file_name")
        return checkpoint_to_parquet(
            samples if headered.any_labelled else samples.drop("carrying")
        )
    if not (
        files.is_file(spark, path) or files.find_first_file(spark, path, (".parquet",))
    ):
        raise NoForkliftError(
            f"{path} holds neither forklift files nor a Parquet table"
        )
    return spark.read.parquet(path)
