"""Command-line interface: ``python -m mastline <job> ...``.

Arguments are derived from each job's function signature. Required parameters become positional
arguments; optional parameters and settings dataclass fields become options.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import fields, is_dataclass
from typing import Any, get_args, get_type_hints

from pyspark.sql import DataFrame

from mastline.plans import preparation, reports, runs, screening, training
from mastline.queries.catalog import run_query
from mastline.session import get_session
from mastline.sources.journal import recover_folder, undo_change
from mastline.streaming import alerts, following, ingest, monitoring, refresh, store

Job = Callable[..., Any]

JOBS: dict[str, Job] = {
    "standardize": preparation.standardize_files,
    "clean-height": preparation.clean_height_files,
    "annotate": preparation.annotate_files,
    "annotate-usable": preparation.annotate_usable_files,
    "rewrite": preparation.rewrite_folder,
    "recover": recover_folder,
    "undo": undo_change,
    "screen": screening.screen_exports,
    "snapshot": runs.snapshot_raw,
    "prepare": runs.prepare_dataset,
    "manifest": runs.prepare_with_manifest,
    "raw-quality": reports.report_raw_quality,
    "validate": reports.report_file_fitness,
    "off-duty": reports.report_off_duty,
    "height-timeline": reports.report_height_timeline,
    "load-sensors": reports.report_load_sensors,
    "load-anomalies": reports.report_load_anomalies,
    "load-anomalies-from-raw": reports.report_load_anomalies_from_raw,
    "safety": reports.report_safety,
    "safety-from-raw": reports.report_safety_from_raw,
    "utilisation": reports.report_utilisation,
    "utilisation-from-raw": reports.report_utilisation_from_raw,
    "carrying-share": reports.report_carrying_share,
    "carrying-diagnostics": reports.report_carrying_diagnostics,
    "mast-wear": reports.report_mast_wear,
    "haul-flows": reports.report_haul_flows,
    "feature-drift": reports.report_feature_drift,
    "training-table": training.build_training_table,
    "train": training.train_model,
    "train-from-raw": training.train_from_raw,
    "fit": training.fit_model,
    "fit-per-machine": training.fit_machine_models,
    "score": training.score_samples,
    "score-per-machine": training.score_by_machine,
    "follow": following.follow_raw_files,
    "deliver": following.deliver_new_lines,
    "stream-ingest": ingest.ingest_raw,
    "stream-ledger": ingest.record_commit_runs,
    "stream-train-per-commit": ingest.train_per_commit,
    "stream-retrain": ingest.retrain_on_arrival,
    "stream-standardize": refresh.refresh_standardized,
    "stream-carrying": refresh.refresh_carrying,
    "stream-load-anomalies": refresh.refresh_load_anomalies,
    "stream-utilisation": refresh.refresh_daily_utilisation,
    "stream-episodes": refresh.refresh_safety_episodes,
    "stream-hourly-safety": monitoring.count_hourly_safety,
    "stream-status": monitoring.track_machine_status,
    "stream-score": monitoring.score_arrivals,
    "stream-alerts": alerts.raise_safety_alerts,
    "stream-read": store.read_stored,
    "query": run_query,
}

# Help text by job parameter. Only these parameters and settings fields are exposed on the command line.
_HELP = {
    "source": "input folder",
    "output": "output folder",
    "quarantine": "folder for the files that are refused",
    "store": "folder for the stream's checkpoint and tables",
    "lines": "Parquet table of the data store's raw lines",
    "commits": "Parquet table of the data store's commit log",
    "commit_no": "position of this delivery in the commit log",
    "poll_no": "number of this poll in the ledger; unset counts on",
    "poll_seconds": "keep running and poll this often; unset polls once",
    "seam_bytes": "bytes before a file's position that must be unchanged for it to count as the same file",
    "models": "folder of saved models",
    "data_dir": "folder of the Parquet tables",
    "query": "name of a ready-made query",
    "run_id": "name of the run; giving it again resumes the run",
    "version": "model version",
    "data_version": "version of the input to record with the results",
    "prefix": "folder of the data store that the loggers upload to",
    "name": "name of the table",
    "max_rows": "cap on the table; unset or 0 means none",
    "overwrite": "allow the output to replace the input",
    "named_files": "write one <machine>_<class>.csv per vehicle instead of a sample folder",
    "strict": "fail if a machine has to be left out",
    "frequency": "bucket width such as 15min, 8h or 3d, or week, month, quarter, year",
    "labelled": "the labelled samples that the classifier is trained on",
    "band_m": "width of a band of lift sizes",
    "cells_per_degree": "map cells per degree of latitude and longitude",
    "bins": "number of histogram bins",
    "min_height": "lowest believable fork height",
    "max_height": "highest believable fork height",
    "min_hours": "shortest period that a running rate is taken over",
}
_SHOWN_ROWS = 20


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("mastline").setLevel(logging.INFO)
    job = JOBS[options["job"]]
    try:
        job_kwargs = dict(_build_job_arguments(job, options))
        result = job(get_session(f"mastline {options['job']}"), **job_kwargs)
    except (ValueError, FileExistsError, FileNotFoundError) as error:
        print(f"mastline: {error}", file=sys.stderr)
        return 1
    # Showing a result that was already written may recompute it, so that requires an explicit --show.
    if rows := options["show"] or (0 if options.get("output") else _SHOWN_ROWS):
        _show_result(result, rows)
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="mastline", description="Forklift telemetry jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for command, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            command,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.add_argument(
            "--show", type=int, metavar="ROWS", help="rows of each result to print"
        )
        for name, parameter in inspect.signature(job).parameters.items():
            default = parameter.default
            if is_dataclass(default):
                _add_settings_options(subparser, default)
            elif name in _HELP and default is parameter.empty:
                subparser.add_argument(
                    name,
                    type=_get_argument_type(get_type_hints(job)[name]),
                    help=_HELP[name],
                )
            elif name in _HELP:
                _add_option(
                    subparser, name, get_type_hints(job)[name], default, _HELP[name]
                )
    return parser


def _add_settings_options(parser: argparse.ArgumentParser, defaults: Any) -> None:
    group = parser.add_argument_group(inspect.getdoc(defaults).rstrip("."))
    type_hints = get_type_hints(type(defaults))
    for field in fields(defaults):
        _add_option(
            group,
            field.name,
            type_hints[field.name],
            getattr(defaults, field.name),
            field.metadata["help"],
        )


def _add_option(
    parser: Any, name: str, kind: Any, default: Any, description: str
) -> None:
    type_kwargs = (
        {"action": "store_true"} if kind is bool else {"type": _get_argument_type(kind)}
    )
    parser.add_argument(
        f"--{name.replace('_', '-')}", default=default, help=description, **type_kwargs
    )


def _get_argument_type(kind: Any) -> Callable[[str], Any]:
    """Return the argparse type for an annotation, using the first member of a union such as ``float | None``."""
    return next(iter(get_args(kind)), kind)


def _build_job_arguments(
    job: Job, options: dict[str, Any]
) -> Iterator[tuple[str, Any]]:
    for name, parameter in inspect.signature(job).parameters.items():
        if is_dataclass(parameter.default):
            settings_cls = type(parameter.default)
            yield name, settings_cls(
                **{field.name: options[field.name] for field in fields(settings_cls)}
            )
        elif name in _HELP:
            yield name, options[name]


def _show_result(result: Any, rows: int) -> None:
    if isinstance(result, DataFrame):
        result.show(rows, truncate=False)
    elif isinstance(result, tuple):
        for name, value in result._asdict().items():
            print(f"{name}:")
            _show_result(value, rows)
    else:
        print(json.dumps(result, indent=2) if isinstance(result, dict) else result)
