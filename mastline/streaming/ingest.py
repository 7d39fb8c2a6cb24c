"""Streaming jobs that parse new raw data, record its commits in a ledger and retrain the model on it."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from mastline import files
from mastline.errors import InputError
from mastline.operators.audit import commit_coverage
from mastline.plans.training import report_table, train_from_raw
from mastline.settings import CarryingRule, HeightCleaning, Polling, Training
from mastline.sources.raw import (
    RAW_PREFIX,
    filter_input_lines,
    filter_lines_by_prefix,
    parse_lines,
)
from mastline.sources.tables import SCHEMAS, data_version
from mastline.streaming.runner import (
    StreamSource,
    append_to_table,
    for_each_batch,
    read_stream,
)
from mastline.streaming.store import History, KeyedTable

log = logging.getLogger(__name__)

_LEDGER_SCHEMA = (
    "commit_no bigint, run_key string, run_message string, new_lines bigint, touched_files bigint, "
    "total_lines bigint, total_files bigint"
)


def ingest_raw(
    spark: SparkSession,
    source: StreamSource,
    store: str,
    prefix: str = RAW_PREFIX,
    polling: Polling = Polling(),
) -> DataFrame:
    """Parse incoming raw lines and append them exactly once to a table of typed samples."""
    lines = filter_input_lines(
        filter_lines_by_prefix(read_stream(spark, source, "raw_lines", polling), prefix)
    )
    return append_to_table(parse_lines(lines, "commit_no"), store, "samples", polling)


def record_commit_runs(
    spark: SparkSession,
    lines: str,
    commits: str,
    store: str,
    prefix: str = RAW_PREFIX,
    polling: Polling = Polling(),
    start_run: Callable[[Row], None] | None = None,
) -> DataFrame:
    """Stream a store's commit log and record each commit once in a ledger, with its raw line and file counts.

    ``start_run`` is called for each new entry, oldest first. If the job fails mid-batch, that batch's
    entries are replayed; use ``run_key`` as the run ID so those runs resume instead of starting over.
    """
    ledger = KeyedTable(spark, f"{store}/ledger", _LEDGER_SCHEMA, ("commit_no",))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_commits = batch_df.join(ledger.read(), "commit_no", "left_anti")
        if new_commits.isEmpty():
            return
        input_lines = filter_input_lines(
            filter_lines_by_prefix(
                _read_current_table(spark, lines, "raw_lines"), prefix
            )
        )
        entries = commit_coverage(new_commits, input_lines).orderBy("commit_no")
        if start_run:
            for entry in entries.toLocalIterator():
                start_run(entry)
        ledger.replace(batch_id, entries)

    for_each_batch(
        read_stream(spark, commits, "data_commits", polling),
        process_batch,
        store,
        polling,
    )
    return ledger.read()


def train_per_commit(
    spark: SparkSession,
    lines: str,
    commits: str,
    store: str,
    prefix: str = RAW_PREFIX,
    cleaning: HeightCleaning = HeightCleaning(),
    rule: CarryingRule = CarryingRule(),
    training: Training = Training(),
    polling: Polling = Polling(),
) -> DataFrame:
    """Run the full training pipeline once per new commit, on the lines as of that commit. Returns the ledger.

    Each run saves its stages, model and report under ``runs``, using the commit ID as the run ID.
    """

    def start_run(entry: Row) -> None:
        snapshot_df = _read_current_table(spark, lines, "raw_lines").where(
            F.col("commit_no") <= entry.commit_no
        )
        _try_training(
            snapshot_df,
            f"{store}/runs",
            entry.run_key,
            entry.run_key,
            prefix,
            cleaning,
            rule,
            training,
        )

    return record_commit_runs(spark, lines, commits, store, prefix, polling, start_run)


def retrain_on_arrival(
    spark: SparkSession,
    lines: str,
    commits: str,
    store: str,
    prefix: str = RAW_PREFIX,
    cleaning: HeightCleaning = HeightCleaning(),
    rule: CarryingRule = CarryingRule(),
    training: Training = Training(),
    polling: Polling = Polling(),
) -> DataFrame:
    """Rerun the full training pipeline whenever new raw lines arrive in a store. Returns the latest report.

    Commits in the same micro-batch share a run. Each run saves its own stages, model and report under
    ``runs``. The run ID is derived from the batch ID, so a restart resumes the run.
    """
    history = History(spark, f"{store}/history")
    runs_dir = f"{store}/runs"

    def resolve_data_version(received_lines: DataFrame) -> str:
        """Return the ID of the latest commit before the first one whose lines are still pending."""
        commit_no = F.col("commit_no")
        (last_received,) = received_lines.agg(F.max(commit_no)).first()
        (first_pending,) = (
            _read_current_table(spark, lines, "raw_lines")
            .where(commit_no > last_received)
            .agg(F.min(commit_no))
            .first()
        )
        commits_df = _read_current_table(spark, commits, "data_commits")
        return data_version(
            commits_df
            if first_pending is None
            else commits_df.where(commit_no < first_pending)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_lines, prior_history = history.add(batch_df, batch_id)
        if not new_lines.isEmpty():
            received_lines = new_lines.union(prior_history.rows())
            run_id = f"run-{batch_id:012d}"
            _try_training(
                received_lines,
                runs_dir,
                run_id,
                resolve_data_version(received_lines),
                prefix,
                cleaning,
                rule,
                training,
            )

    for_each_batch(
        read_stream(spark, lines, "raw_lines", polling), process_batch, store, polling
    )
    report_names = [
        name
        for name in files.list_names(spark, f"{runs_dir}/metrics")
        if name.startswith("run-")
    ]
    return report_table(
        spark,
        *(
            files.read_json(spark, f"{runs_dir}/metrics/{name}")
            for name in report_names[-1:]
        ),
    )


def _try_training(
    lines: DataFrame,
    output_dir: str,
    run_id: str,
    version: str,
    prefix: str,
    cleaning: HeightCleaning,
    rule: CarryingRule,
    training: Training,
) -> None:
    """Run training. If the data cannot be trained on yet, log a warning instead of failing the stream."""
    try:
        train_from_raw(
            lines.sparkSession,
            lines,
            output_dir,
            run_id,
            prefix,
            cleaning,
            rule,
            training,
            version,
        )
    except InputError as error:
        log.warning("%s saved no model: %s", run_id, error)


def _read_current_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a table with a fresh file listing. A DataFrame reused across batches would miss newly added files."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)
