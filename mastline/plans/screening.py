"""Validate exported CSV files and quarantine malformed ones before they reach downstream jobs."""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mastline import files
from mastline.checkpoints import checkpoint
from mastline.errors import InputError
from mastline.functions.text import concat_text
from mastline.plans.preparation import REPORTS
from mastline.sources.headered import HeaderedFiles
from mastline.sources.journal import Journal
from mastline.sources.lines import CsvFiles
from mastline.sources.outputs import write_report
from mastline.sources.schema import FIELDS
from mastline.sources.text_files import copy_files


class ScreeningResult(NamedTuple):
    """The ``records`` from valid files, and the ``quarantined`` files with their rejection reasons."""

    records: DataFrame
    quarantined: DataFrame


def screen_exports(
    spark: SparkSession, source: str, output: str, quarantine: str
) -> ScreeningResult:
    """Copy each headered CSV file in ``source`` to ``output``, or to ``quarantine`` if it cannot be parsed reliably.

    A whole file is rejected if it is not valid UTF-8 or if its quoting makes record boundaries ambiguous.
    Files are copied byte for byte and the input is not modified. Records are read back from the output,
    each with a 1-based ``record_no``, its ``start_line``, the logger fields, and the text of all
    ``other_cells`` keyed by header, with line breaks preserved.
    """
    if any(
        files.is_same_location(spark, *pair)
        for pair in combinations((source, output, quarantine), 2)
    ):
        raise ValueError(
            "the input, the output and the quarantine each need a folder of their own"
        )
    for folder in (source, output):
        Journal(spark, folder).require_whole()
    exports = CsvFiles.open(spark, source)
    if not exports.listing.file_count:
        raise InputError(f"{source} holds no file")

    reason = F.coalesce(
        concat_text("byte ", F.col("bad_byte"), " is not valid UTF-8"), "fault"
    ).alias("reason")
    file_checks_df = exports.listing.files.join(exports.forms(), "file_path", "left")
    validation_df = checkpoint(
        file_checks_df.select(F.col("file_path").alias("file_name"), reason)
    )
    valid_df = validation_df.where("reason IS NULL").select("file_name")
    quarantined_df = validation_df.where("reason IS NOT NULL")
    copy_files(quarantined_df.select("file_name"), source, quarantine)
    write_report(quarantined_df, f"{quarantine}/{REPORTS}", "quarantined_files")
    copy_files(valid_df, source, output)

    records_df = (
        HeaderedFiles.open(spark, output, "*").among(valid_df).samples("record_no")
    )
    position_columns = "file_name", "record_no", F.col("seq").alias("start_line")
    return ScreeningResult(
        records_df.select(*position_columns, *FIELDS, "carrying", "other_cells"),
        quarantined_df,
    )
