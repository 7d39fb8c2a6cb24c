"""Test data builders and helpers. All machines and readings built here are synthetic."""

from __future__ import annotations

import csv
import os
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic import dataframe as classic

import mastline.files
from mastline.sources.samples import normalize_samples
from mastline.sources.tables import SCHEMAS, from_records

START = datetime(2024, 1, 1)
START_MS = 1_704_067_200_000
HEADER = "FFFID,Height,Load,OnDuty,Timestamp,Latitude,Longitude,Speed"

_DEFAULTS = {
    "height": 1.0,
    "load_value": 0.0,
    "on_duty": 1.0,
    "speed": 0.0,
    "commit_no": 1,
}
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds: float | None) -> datetime | None:
    """Return the UTC timestamp ``seconds`` after ``START``."""
    return None if seconds is None else START + timedelta(seconds=seconds)


def machine(
    name: str, seconds: Sequence[float | None], first_seq: int = 1, **readings: object
) -> list[dict]:
    """Build one machine's samples at the given offsets. Each reading is a constant or a list of per-sample values."""
    return [
        {"machine": name, "seq": first_seq + index, "ts": at(second)}
        | {
            key: value[index] if isinstance(value, list) else value
            for key, value in (_DEFAULTS | readings).items()
        }
        for index, second in enumerate(seconds)
    ]


def make_fleet(spark: SparkSession, *machines: list[dict]) -> DataFrame:
    """Combine the machines' rows into a normalized samples DataFrame with ``commit_no`` and a ``carrying`` label."""
    rows = [row for samples in machines for row in samples]
    return normalize_samples(
        from_records(spark, rows, f"{SCHEMAS['telemetry']}, carrying boolean")
    )


def raw_line(
    second: float,
    height: object = 1.0,
    load: object = 0,
    duty: object = 1,
    speed: object = 0.0,
) -> str:
    return (
        f"007;{height};{load};{duty};{START_MS + int(second * 1000)};50.0;8.0;{speed}"
    )


def working_day_lines(count: int = 60, start: int = 0) -> list[str]:
    """Build raw lines for a forklift that alternates between a minute driving empty and a minute carrying a load."""
    carrying = [index // 6 % 2 for index in range(count)]
    return [
        raw_line(start + 10 * i, 2.0 * loaded + i % 3 / 10, loaded, 1, i % 7)
        for i, loaded in enumerate(carrying)
    ]


def write_files(folder: Path, files: Mapping[str, Sequence[str]]) -> str:
    for name, lines in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


def write_bytes(folder: Path, files: Mapping[str, bytes]) -> str:
    for name, data in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(data)
    return str(folder)


def read_file_bytes(folder: Path | str) -> dict[str, bytes]:
    """Return the contents of a folder's top-level files, keyed by file name."""
    return {
        path.name: path.read_bytes()
        for path in Path(folder).iterdir()
        if path.is_file()
    }


def write_parquet(path: Path, table: str, rows: Sequence[Mapping]) -> None:
    """Write rows to a Parquet file using the named table's schema."""
    columns = (column.split() for column in SCHEMAS[table].split(","))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
        ),
        path,
    )


class Inbox:
    """A landing directory for one table that receives Parquet files with increasing modification times."""

    def __init__(self, folder: Path, table: str) -> None:
        self.path = str(folder / f"{table}.parquet")
        self._table = table
        self._count = 0

    def deliver(self, rows):
        self._count += 1
        staging_path = Path(self.path) / "_draft"
        write_parquet(staging_path, self._table, rows)
        os.utime(staging_path, (self._count, self._count))
        staging_path.rename(staging_path.with_name(f"{self._count}.parquet"))


def read_csv_folder(folder: Path | str) -> list[dict[str, str]]:
    """Read the records of a folder's CSV files, in file-name order."""
    records = []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def snapshot_folder(folder: Path | str) -> dict[str, tuple[int, bytes]]:
    """Return the modification time and contents of every file under a folder, for asserting that nothing changed."""
    paths = (path for path in Path(folder).rglob("*") if path.is_file())
    return {
        str(path.relative_to(folder)): (path.stat().st_mtime_ns, path.read_bytes())
        for path in paths
    }


@contextmanager
def tuned(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session settings."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def noting_scans(*actions: str) -> Iterator[list[str]]:
    """Capture the physical plans that scan Parquet when one of the given actions, such as ``count``, is called."""
    plans, dataframe_cls = [], classic.DataFrame

    def with_plan_capture(action):
        def wrapper(df, *args):
            if "FileScan parquet" in (
                plan := df._jdf.queryExecution().sparkPlan().toString()
            ):
                plans.append(plan)
            return action(df, *args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in actions:
            patch.setattr(
                dataframe_cls, name, with_plan_capture(getattr(dataframe_cls, name))
            )
        yield plans


@contextmanager
def dying_before(marker: str, error: type[Exception] = OSError) -> Iterator[None]:
    """Inject a failure just before writing a marker file whose path contains ``marker``, and expect ``error``."""
    write_json = mastline.files.write_json

    def write_json_or_fail(spark: SparkSession, path: str, value: object) -> None:
        if marker in "/".join(path.split("/")[-3:]):
            raise OSError("made-up failure")
        write_json(spark, path, value)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        error, match="made-up failure"
    ):
        patch.setattr(mastline.files, "write_json", write_json_or_fail)
        yield
