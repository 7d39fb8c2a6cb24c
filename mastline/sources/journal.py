"""Atomic, crash-safe changes to multiple files in a folder.

A change is first *staged* in its own directory under ``_journal``, which holds the complete new files and
the moves that publish them. A small marker file then *commits* it. No file in the folder is modified before
that marker is written. After that, only idempotent moves remain, so a job that finds its own change
unfinished resumes it instead of reprocessing its own output. Readers reject a folder whose moves are
incomplete.

Every replaced file is backed up in the change's directory, so the latest change can be undone.
"""

from __future__ import annotations

import os
import shutil
import sys
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from functools import partial
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from mastline import files
from mastline.checkpoints import checkpoint
from mastline.errors import InputError, IncompleteCommitError
from mastline.sources.listing import list_files, list_children
from mastline.sources.text_files import resolve_filesystem
from mastline.tuning import task_count

cloudpickle.register_pickle_by_value(sys.modules[__name__])

JOURNAL_DIR = "_journal"

# A move publishes a staged file or archives an old one. `size` and `modified` describe the file being replaced.
_MOVES_SCHEMA = (
    "file_path string, is_new boolean, size bigint, modified bigint, new_size bigint"
)
_MOVE_RESULT_SCHEMA = pa.schema({"refused": pa.string(), "modified": pa.int64()})


@dataclass(frozen=True)
class StagedOutput:
    """The result that a job returns after staging its new files."""

    # A table stored with the change, such as the job's report.
    notes: DataFrame
    # Listing of the job's input files. A file modified since it was listed is not replaced.
    read_files: DataFrame | None = None
    # In subfolders that receive new files, existing files matching this glob are moved into the journal.
    displaces: str | None = None


@dataclass(frozen=True)
class Change:
    """A committed change: its 1-based ``number``, the ``job`` that made it, and its journal directory."""

    spark: SparkSession
    number: int
    job: Any
    path: str
    notes_schema: StructType
    displaces: str | None

    def notes(self) -> DataFrame:
        return self.spark.read.schema(self.notes_schema).parquet(f"{self.path}/notes")

    def moves(self) -> DataFrame:
        return self.spark.read.schema(_MOVES_SCHEMA).parquet(f"{self.path}/moves")


@dataclass(frozen=True)
class Journal:
    """The commit log of a folder. A job is identified by any value that survives a JSON round trip."""

    spark: SparkSession
    folder: str

    def last(self) -> Change | None:
        """Return the latest committed change, using binary search so that long histories stay cheap."""
        upper_bound = 1
        while self._has(upper_bound, "committed"):
            upper_bound *= 2
        number = (
            bisect_left(
                range(upper_bound),
                True,
                upper_bound // 2 + 1,
                key=lambda n: not self._has(n, "committed"),
            )
            - 1
        )
        if not number:
            return None
        record = files.read_json(self.spark, self._marker(number, "committed"))
        path = files.qualify_path(
            self.spark, f"{self.folder}/{JOURNAL_DIR}/{record['folder']}"
        )
        notes_schema = StructType.fromJson(record["notes"])
        return Change(
            self.spark,
            number,
            record["job"],
            path,
            notes_schema,
            record.get("displaces"),
        )

    def require_whole(self) -> None:
        """Raise if the latest change is committed but not fully published."""
        if (change := self.last()) and not self._has(change.number, "published"):
            raise self._unfinished(change)

    def recover(self) -> Change | None:
        """Complete the latest change if it is unfinished, and return it."""
        if (change := self.last()) and not self._has(change.number, "finished"):
            self._finish(change, self._publish(change))
        return change

    @contextmanager
    def change(
        self, job: Any, stage: Callable[[str], StagedOutput], after: int | None = None
    ) -> Iterator[Change]:
        """Call ``stage`` with a staging directory, then publish the files it writes under the same relative paths.

        If the same job left a change unfinished, that change is resumed and ``stage`` is not called. The
        change is marked finished when the ``with`` body completes. If two jobs stage concurrently, or both
        build on change number ``after``, the second to commit fails and changes nothing.
        """
        change = self.last()
        if not change or self._has(change.number, "finished"):
            change = self._commit(
                (after if after is not None else change.number if change else 0) + 1,
                job,
                stage,
            )
        elif change.job != job:
            raise self._unfinished(change)
        outcome = self._publish(change)
        yield change
        self._finish(change, outcome)

    def undo(self) -> Change:
        """Restore the files replaced by the latest change. The undo is itself a change, whose notes list them."""
        last_change = self.last()
        if not last_change:
            raise InputError(f"{self.folder} has never been changed in place")

        def stage(staging_dir: str) -> StagedOutput:
            if not files.exists(self.spark, f"{last_change.path}/replaced"):
                raise InputError(f"the newest change of {self.folder} replaced no file")
            current_files = self._as_left_by(last_change)
            backups = list_files(
                self.spark, f"{last_change.path}/replaced", subfolders=True
            )
            paths = backups.files.select("file_path")
            paths.repartition(task_count(paths), "file_path").foreach(
                partial(_restage, backups.folder, staging_dir)
            )
            return StagedOutput(paths, current_files, last_change.displaces)

        with self.change("undoing", stage, after=last_change.number) as change:
            return change

    def _as_left_by(self, change: Change) -> DataFrame:
        """List the files that a change published. Raises if any has since been modified or deleted."""
        published_files = change.moves().where("is_new").select("file_path", "new_size")
        sibling_files = _list_sibling_files(
            files.qualify_path(self.spark, self.folder), published_files, "*"
        )
        current_files = checkpoint(
            published_files.join(sibling_files, "file_path", "left")
        )
        latest_mtime = files.read_json(
            self.spark, self._marker(change.number, "published")
        )["latest"]
        if edited := current_files.where(
            ~F.col("size").eqNullSafe(F.col("new_size"))
            | (F.col("modified") > latest_mtime)
        ).first():
            raise InputError(
                f"{edited.file_path} is not as the newest change left it, so nothing was undone"
            )
        return current_files.drop("new_size")

    def _commit(
        self, number: int, job: Any, stage: Callable[[str], StagedOutput]
    ) -> Change:
        root = files.qualify_path(self.spark, self.folder)
        with files.folder_kept_on_success(self.spark, f"{root}/{JOURNAL_DIR}") as path:
            staged = stage(f"{path}/new")
            staged.notes.write.parquet(f"{path}/notes")
            _plan_moves(self.spark, root, f"{path}/new", staged).write.parquet(
                f"{path}/moves"
            )
        record = {
            "job": job,
            "folder": path.rpartition("/")[2],
            "notes": staged.notes.schema.jsonValue(),
        }
        files.write_json(
            self.spark,
            self._marker(number, "committed"),
            record | {"displaces": staged.displaces},
        )
        return Change(
            self.spark, number, job, path, staged.notes.schema, staged.displaces
        )

    def _publish(self, change: Change) -> dict[str, Any]:
        """Apply any pending moves.

        Returns the number of conflicting ``files``, the ``first`` of them, and the ``latest`` mtime of the new files.
        """
        marker = self._marker(change.number, "published")
        if (outcome := files.read_json(self.spark, marker)) is None:
            moves = change.moves()
            apply_moves = partial(
                _apply_moves, files.qualify_path(self.spark, self.folder), change.path
            )
            results = moves.repartition(task_count(moves), "file_path").mapInArrow(
                apply_moves, from_arrow_schema(_MOVE_RESULT_SCHEMA)
            )
            totals = results.selectExpr(
                "count(refused) AS files",
                "min(refused) AS first",
                "max(modified) AS latest",
            )
            files.write_json(self.spark, marker, outcome := totals.first().asDict())
        return outcome

    def _finish(self, change: Change, outcome: dict[str, Any]) -> None:
        files.write_json(self.spark, self._marker(change.number, "finished"), {})
        if outcome["files"]:
            raise InputError(
                f"{outcome['files']} files, such as {outcome['first']}, changed after they were read and were "
                f"left as they are; all others are done, and what would have replaced these is in {change.path}/new"
            )

    def _unfinished(self, change: Change) -> IncompleteCommitError:
        return IncompleteCommitError(
            f"{self.folder} has an unfinished change by {change.job}; rerun that or recover"
        )

    def _has(self, number: int, state: str) -> bool:
        return files.exists(self.spark, self._marker(number, state))

    def _marker(self, number: int, state: str) -> str:
        return f"{self.folder}/{JOURNAL_DIR}/{number:09d}-{state}.json"


def recover_folder(spark: SparkSession, source: str) -> dict[str, Any]:
    """Complete any unfinished change in a folder, and return the number and job of the latest change."""
    change = Journal(spark, source).recover()
    return {"change": change.number, "job": change.job} if change else {}


def undo_change(spark: SparkSession, source: str) -> DataFrame:
    """Restore, byte for byte, the files replaced by a folder's latest in-place change, and return their paths.

    Nothing is undone if any file from that change has since been modified. The undone files are backed up
    too, so undoing twice reapplies the change.
    """
    return Journal(spark, source).undo().notes()


def _plan_moves(
    spark: SparkSession, folder: str, staging_dir: str, staged: StagedOutput
) -> DataFrame:
    staged_files = list_files(spark, staging_dir, subfolders=True).files.where(
        F.substring_index("file_path", "/", -1) != "_SUCCESS"
    )
    new_files = staged_files.selectExpr(
        "file_path", "true AS is_new", "size AS new_size"
    )
    if staged.read_files is None:
        moves = new_files.selectExpr(
            "*", "bigint(NULL) AS size", "bigint(NULL) AS modified"
        )
    else:
        moves = new_files.join(staged.read_files, "file_path", "left")
    if staged.displaces is None:
        return moves
    obsolete_files = _list_sibling_files(
        folder, new_files, staged.displaces
    ).withColumn("is_new", F.lit(False))
    return moves.unionByName(obsolete_files, allowMissingColumns=True)


def _list_sibling_files(folder: str, paths: DataFrame, pattern: str) -> DataFrame:
    """List the files matching ``pattern`` in the parent directories of ``paths``."""
    subfolders = paths.select(
        F.regexp_replace("file_path", "[^/]+$", "").alias("file_path")
    )
    entries = list_children(
        folder,
        subfolders.repartition(task_count(paths), "file_path").distinct(),
        pattern,
    )
    return entries.where("is_file").drop("is_file")


def _apply_moves(
    folder: str, own_folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    (filesystem, root), (_, change_root) = resolve_filesystem(
        folder
    ), resolve_filesystem(own_folder)
    for batch in batches:
        outcomes = [
            _apply_move(filesystem, root, change_root, move)
            for move in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(outcomes, _MOVE_RESULT_SCHEMA)


def _apply_move(
    filesystem: fs.FileSystem, root: str, change_root: str, move: dict[str, Any]
) -> dict[str, Any]:
    """Apply a move idempotently. It is reported as ``refused`` if another writer has modified the file."""
    live_path, staged_path, backup_path = (
        f"{base}/{move['file_path']}"
        for base in (root, f"{change_root}/new", f"{change_root}/replaced")
    )
    # Stat the target first: if the source still exists afterwards, the target was the old file.
    target, source = map(
        filesystem.get_file_info,
        (live_path, staged_path) if move["is_new"] else (backup_path, live_path),
    )
    if source.is_file:
        is_overwrite = move["is_new"] and move["size"] is not None
        if is_overwrite and (target.size, target.mtime_ns or 0) != (
            move["size"],
            move["modified"],
        ):
            return {"refused": move["file_path"]}
        filesystem.create_dir(target.path.rpartition("/")[0])
        try:
            if is_overwrite:
                _link_or_copy(filesystem, live_path, backup_path, change_root)
                if isinstance(filesystem, fs.LocalFileSystem):
                    shutil.copymode(live_path, staged_path)
            filesystem.move(source.path, target.path)
        except FileNotFoundError:
            # A concurrent attempt of this task may have already moved the file.
            if filesystem.get_file_info(source.path).is_file:
                raise
    return (
        {"modified": filesystem.get_file_info(live_path).mtime_ns or 0}
        if move["is_new"]
        else {}
    )


def _restage(kept_folder: str, new_folder: str, file: Row) -> None:
    (filesystem, backup_dir), (_, staging_dir) = resolve_filesystem(
        kept_folder
    ), resolve_filesystem(new_folder)
    _link_or_copy(
        filesystem,
        f"{backup_dir}/{file.file_path}",
        f"{staging_dir}/{file.file_path}",
        staging_dir.rpartition("/")[0],
    )


def _link_or_copy(
    filesystem: fs.FileSystem, source: str, target: str, temp_dir: str
) -> None:
    """Hard-link ``source`` to ``target``, falling back to a copy. An existing target is left unchanged."""
    filesystem.create_dir(target.rpartition("/")[0])
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    if is_local:
        with suppress(OSError):
            os.link(os.path.realpath(source), target)
    if not filesystem.get_file_info(target).is_file:
        (shutil.copy2 if is_local else filesystem.copy_file)(
            source, temp_path := f"{temp_dir}/_draft-{uuid.uuid4().hex}"
        )
        # Check again: if another attempt won the race, this copy may no longer be of the old file.
        if not filesystem.get_file_info(target).is_file:
            filesystem.move(temp_path, target)
