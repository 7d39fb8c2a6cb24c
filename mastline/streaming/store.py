"""Streaming state persisted between micro-batches, as Parquet with one directory per batch.

A batch writes only to its own directories, so reprocessing it is idempotent.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mastline import files
from mastline.functions.columns import ColumnOrName
from mastline.functions.numbers import null_as_false
from mastline.operators.lookup import LookupTable
from mastline.sources.tables import from_records
from mastline.tuning import HISTORY_BYTES

# Sentinel positions before and after any timestamp in microseconds, with headroom to avoid overflow.
EVER, NEVER = -(1 << 62), 1 << 62

_MAX_VALUES_IN_FILTER = 200
_COMPACTION_FACTOR = 8
_COMMIT_MARKER = "_committed.json"


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, salt: Column | None = None
) -> DataFrame:
    """Return the rows that match a row of ``keys`` on all of its columns.

    Each key column's values, or their range if there are many, are also pushed down as a filter so that the
    scan can skip directories and row groups. ``salt`` is passed to :meth:`LookupTable.attach` as ``spread``.
    """
    key_lookup = LookupTable.build(keys.distinct(), keys.columns)
    for column in keys.columns:
        values = [
            value
            for (value,) in key_lookup.table.select(column)
            .distinct()
            .take(_MAX_VALUES_IN_FILTER + 1)
        ]
        if len(values) <= _MAX_VALUES_IN_FILTER:
            rows = rows.where(F.col(column).isin(values))
        else:
            rows = rows.where(
                F.col(column).between(
                    *key_lookup.table.agg(F.min(column), F.max(column)).first()
                )
            )
    return key_lookup.attach(rows, spread=salt)


@dataclass(frozen=True)
class History:
    """An append-only log of a stream's input. ``along`` is an optional integer expression for each row's position."""

    spark: SparkSession
    path: str
    along: str = "0"

    def add(
        self, batch: DataFrame, batch_id: int, sort_columns: Sequence[ColumnOrName] = ()
    ) -> tuple[DataFrame, HistorySnapshot]:
        """Write a batch and return its stored rows along with a snapshot of all earlier batches."""
        snapshot = HistorySnapshot(self, batch_id, batch.schema, sort_columns)
        batch_range = range(batch_id, batch_id + 1)
        snapshot.store(batch, batch_range)
        return snapshot.rows_in([batch_range]), snapshot


@dataclass(frozen=True)
class HistorySnapshot:
    """The first ``count`` batches of a history, stored as a lazily traversed tree of directories.

    Compaction is tiered: eight batches are merged into one directory, eight of those into another, and so on,
    leaving at most seven roots per base-8 digit of the count. A large directory is referenced as a child of
    the compacted one instead of being copied, so no batch has to rewrite a backfill. Each commit marker records
    the maximum position in its directory and subtree. Directories that end before the requested position are
    pruned without being listed.
    """

    history: History
    count: int
    schema: StructType
    order: Sequence[ColumnOrName]

    def rows(self, min_position: int = EVER) -> DataFrame:
        """Read every directory that has a row at or after ``min_position``. Null positions count as :data:`EVER`."""
        return self.rows_in(
            [
                batch_range
                for root in _compacted_ranges(self.count)
                for batch_range in self._reaching(root, min_position)
            ]
        )

    def rows_in(self, batch_ranges: Sequence[range]) -> DataFrame:
        if not batch_ranges:
            return from_records(self.history.spark, [], self.schema.toDDL())
        return (
            self.history.spark.read.schema(self.schema)
            .parquet(*map(self._path, batch_ranges))
            .select(self.schema.names)
        )

    def store(self, rows: DataFrame, batch_range: range) -> None:
        _write_parquet(
            rows.sortWithinPartitions(*self.order) if self.order else rows,
            self._path(batch_range),
        )

    def _reaching(self, batch_range: range, min_position: int) -> Iterator[range]:
        marker = self._marker(batch_range)
        if marker["last_below"] < min_position:
            return
        if marker["own_last"] is not None and marker["own_last"] >= min_position:
            yield batch_range
        for start, stop in marker["children"]:
            yield from self._reaching(range(start, stop), min_position)

    def _marker(self, batch_range: range) -> dict[str, Any]:
        """Return a range's commit marker. The first access creates it, compacting the range if it spans several batches."""
        spark = self.history.spark
        path = self._path(batch_range)
        if marker := files.read_json(spark, f"{path}/{_COMMIT_MARKER}"):
            return marker
        step = len(batch_range) // _COMPACTION_FACTOR
        max_bytes = HISTORY_BYTES.of(self.rows_in([]))
        subranges = (
            [range(start, start + step) for start in batch_range[::step]]
            if step
            else []
        )
        children = {
            subrange: marker
            for subrange in subranges
            if (marker := self._marker(subrange))["bytes"] > max_bytes
        }
        if small_ranges := [
            subrange for subrange in subranges if subrange not in children
        ]:
            # Union separate scans, since a single scan would mix old and new batches in the same row groups.
            self.store(
                reduce(
                    DataFrame.union,
                    (self.rows_in([subrange]) for subrange in small_ranges),
                ),
                batch_range,
            )
        own_max_position, own_bytes = None, 0
        if small_ranges or not subranges:
            (own_max_position,) = (
                self.rows_in([batch_range])
                .selectExpr(f"coalesce(max({self.history.along}), {EVER})")
                .first()
            )
            own_bytes = files.get_total_size(spark, path)
        marker = {
            "own_last": own_max_position,
            "last_below": max(
                [
                    EVER if own_max_position is None else own_max_position,
                    *(c["last_below"] for c in children.values()),
                ]
            ),
            "bytes": own_bytes + sum(child["bytes"] for child in children.values()),
            "children": [(subrange.start, subrange.stop) for subrange in children],
        }
        files.write_json(spark, f"{path}/{_COMMIT_MARKER}", marker)
        return marker

    def _path(self, batch_range: range) -> str:
        name = (
            f"batches-{batch_range[0]}-{batch_range[-1]}"
            if len(batch_range) > 1
            else f"batch={batch_range[0]}"
        )
        return f"{self.history.path}/{name}"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read Parquet table in which each batch replaces the rows of selected keys.

    A batch writes its keys and their rows, then a commit marker that makes both visible atomically. Reads
    drop rows whose key was replaced by a later batch. If ``along`` gives each row an integer position, a
    batch can replace a key only from its ``since`` position on, preserving earlier rows. Columns prefixed
    with an underscore exist only for that expression and are hidden from readers.

    When a read would span more than ``compact_after`` directories, the newest are compacted with older ones
    of comparable size. The whole table is therefore rewritten only once the accumulated changes are about
    as large as the table itself. The single writer lists the directories once at startup; other readers
    should use :func:`read_stored` to see its latest commit.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    compact_after: int = 16
    along: str = "0"

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return files.exists(
            self.spark, f"{self.path}/{_batch_name(batch_id)}/{_COMMIT_MARKER}"
        )

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._merged(list(self._live)).drop(
            *(name for name in self._columns() if name.startswith("_"))
        )

    def superseded_folders(self) -> list[str]:
        """List the directories that are no longer read and can be deleted by a storage retention policy."""
        live = {name.partition("/")[0] for name in self._live}
        return [
            f"{self.path}/{name}"
            for name in self._batches()
            if name not in live and name < max(live, default="")
        ]

    def replace(
        self, batch_id: int, rows: DataFrame, keys: DataFrame | None = None
    ) -> None:
        """Replace the rows of the given keys, by default those in ``rows``. A key with no new rows has its old ones deleted."""
        if self.has(batch_id):
            return
        name = _batch_name(batch_id)
        live = dict(self._live)
        live[name] = self._store(name, rows, keys, is_first=not live)
        if len(live) > self.compact_after:
            to_compact = dict([live.popitem(), live.popitem()])
            while live and next(reversed(live.values())) <= 2 * sum(
                to_compact.values()
            ):
                to_compact.update([live.popitem()])
            names = list(reversed(to_compact))
            merged_name = f"{name}/merged"
            live[merged_name] = self._store(
                merged_name,
                self._merged(names),
                self._claims(names) if live else None,
                not live,
            )
        marker = {
            "live": live,
            "schema": self.schema,
            "keys": self.keys,
            "along": self.along,
        }
        files.write_json(self.spark, f"{self.path}/{name}/{_COMMIT_MARKER}", marker)
        self._live.clear()
        self._live.update(live)

    def _store(
        self, name: str, rows: DataFrame, keys: DataFrame | None, is_first: bool
    ) -> int:
        """Write a directory's rows and, unless it is the first, the keys it replaces. Return the rows' size in bytes."""
        _write_parquet(
            rows.select(*self._columns()), f"{self.path}/{name}/rows", self.partition_by
        )
        if not is_first:
            changed_keys = self._rows_in(name) if keys is None else keys
            since = F.min(
                "since" if "since" in changed_keys.columns else F.lit(EVER)
            ).alias("since")
            _write_parquet(
                changed_keys.groupBy(*self.keys).agg(since), f"{self.path}/{name}/keys"
            )
        return files.get_total_size(self.spark, f"{self.path}/{name}/rows")

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _batches(self) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, self.path)
            if name.startswith("batch-")
        ]

    @cached_property
    def _live(self) -> dict[str, int]:
        """The directories holding the current rows, oldest first, mapped to their sizes in bytes."""
        markers = (
            files.read_json(self.spark, f"{self.path}/{name}/{_COMMIT_MARKER}")
            for name in reversed(self._batches())
        )
        return next((marker["live"] for marker in markers if marker), {})

    def _claims(self, names: Sequence[str]) -> DataFrame:
        """Read the keys that each directory replaces, with its 1-based index in ``names`` as ``_version``."""
        key_fields = [
            field
            for field in StructType.fromDDL(self.schema)
            if field.name in self.keys
        ]
        reader = self.spark.read.schema(StructType(key_fields).add("since", "long"))
        return _union_versions(
            [reader.parquet(f"{self.path}/{name}/keys") for name in names], start=1
        )

    def _merged(self, names: Sequence[str]) -> DataFrame:
        if len(names) < 2:
            return (
                self._rows_in(*names)
                if names
                else from_records(self.spark, [], self.schema)
            )
        # For each version, the position from which a later version supersedes its rows.
        cutoffs = F.array(
            *(
                F.min(F.when(F.col("_version") > version, F.col("since")))
                for version in range(len(names) - 1)
            )
        )
        cutoff_lookup = LookupTable.build(
            self._claims(names[1:]).groupBy(*self.keys).agg(cutoffs.alias("_ends")),
            self.keys,
        )
        versioned_rows = _union_versions(
            [self._rows_in(name) for name in names], start=0
        )
        rows = cutoff_lookup.attach(
            versioned_rows,
            "_ends",
            how="left",
            spread=F.shiftright(F.expr(self.along).cast("long"), 32),
        )
        return rows.where(
            ~null_as_false(F.expr(self.along) >= F.get("_ends", F.col("_version")))
        ).select(*self._columns())

    def _rows_in(self, name: str) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .parquet(f"{self.path}/{name}/rows")
            .select(*self._columns())
        )


def read_stored(spark: SparkSession, store: str, name: str) -> DataFrame:
    """Read the current rows of a table maintained by a stream. Safe to call while the stream is running."""
    path = f"{store}/{name}"
    if files.exists(spark, f"{path}/_spark_metadata") or files.find_first_file(
        spark, path, (".parquet",)
    ):
        return spark.read.parquet(path)
    for directory in reversed(files.list_names(spark, path)):
        if marker := files.read_json(spark, f"{path}/{directory}/{_COMMIT_MARKER}"):
            return KeyedTable(
                spark,
                path,
                marker["schema"],
                tuple(marker["keys"]),
                along=marker["along"],
            ).read()
    raise FileNotFoundError(f"{store} holds no table {name} yet")


def _batch_name(batch_id: int) -> str:
    return f"batch-{batch_id:012d}"


def _compacted_ranges(batch_count: int) -> Iterator[range]:
    """Split the first ``batch_count`` batches into the fewest ranges whose lengths are powers of eight."""
    start = 0
    length = _COMPACTION_FACTOR ** batch_count.bit_length()
    while start < batch_count:
        while start + length > batch_count:
            length //= _COMPACTION_FACTOR
        yield range(start, start := start + length)


def _write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    rows.write.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)


def _union_versions(dfs: Sequence[DataFrame], start: int) -> DataFrame:
    versioned_dfs = (
        df.withColumn("_version", F.lit(version))
        for version, df in enumerate(dfs, start)
    )
    return reduce(DataFrame.union, versioned_dfs)
