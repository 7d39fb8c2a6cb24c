"""Folders of ``<machine>_forklift.csv`` files, whose headers may differ from file to file.

Spark's CSV reader binds every file to one layout. Here each file's header is turned into column
positions, which are joined back to its lines, so one scan reads any mix of layouts. In a folder, a *line*
is a whole CSV record, with any line breaks that its quoted cells hold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mastline import files
from mastline.errors import InputError, NoForkliftError
from mastline.functions.columns import collect_matching_values
from mastline.functions.numbers import null_as_false
from mastline.functions.text import (
    quote_csv_cell,
    split_csv_line,
    split_csv_line_raw,
    csv_text,
    parse_boolean,
    is_not_blank,
)
from mastline.operators.lookup import LookupTable
from mastline.operators.parts import BY_TIME
from mastline.sources.blocks import FALLBACK_ENCODING
from mastline.sources.journal import Journal
from mastline.sources.lines import CsvFiles
from mastline.sources.listing import list_files
from mastline.sources.schema import TO_TEXT_EXPRS, FIELDS, LABELLED_FIELDS, parse_fields
from mastline.sources.text_files import write_lines

FORKLIFT_SUFFIX = "_forklift.csv"
FORKLIFT_GLOB = f"*{FORKLIFT_SUFFIX}"
# Also matches files such as ``<machine>_forklift_v2.csv``.
FORKLIFT_REVISIONS_GLOB = "*_forklift*.csv"

_MAX_FILES_IN_ERROR = 10
# File format assumed when the source is a DataFrame of lines.
_DEFAULT_FORMAT_EXPRS = (
    "'UTF-8' AS encoding",
    r"'\n' AS line_end",
    "X'' AS byte_order_mark",
    "string(NULL) AS fault",
)

HeaderedSource = str | DataFrame


@dataclass(frozen=True)
class HeaderedFiles:
    """Lines of headered CSV files, with each file's ``headers`` and format, and a ``listing`` for folder sources."""

    lines: DataFrame
    layouts: LookupTable
    listing: DataFrame | None = None

    @classmethod
    def open(
        cls, spark: SparkSession, source: HeaderedSource, pattern: str = FORKLIFT_GLOB
    ) -> HeaderedFiles:
        """Read the headers from a folder, or from a DataFrame of ``file_name``, ``seq`` and ``line_text``.

        Only files that match ``pattern``, a glob that starts with ``*``, are opened. A file's header is
        its first non-blank line. Column names must match exactly, and the first of any duplicates is used.
        """
        if isinstance(source, str):
            Journal(spark, source).require_whole()
            csv_files = CsvFiles.open(spark, source, pattern)
            lines = csv_files.records().withColumnRenamed("file_path", "file_name")
            listing = csv_files.listing.files
            header_lines = listing.join(
                csv_files.forms().join(csv_files.first_records(), "file_path"),
                "file_path",
                "left",
            )
            header_lines = header_lines.withColumnRenamed("file_path", "file_name")
        else:
            infix, _, suffix = pattern[1:].rpartition("*")
            lines = source.where(
                F.col("file_name").contains(infix) & F.col("file_name").endswith(suffix)
            )
            header_lines = _first_non_blank_lines(lines).selectExpr(
                "*", *_DEFAULT_FORMAT_EXPRS
            )
            listing = None
        headers = F.transform(split_csv_line("line_text"), csv_text).alias("headers")
        format_cols = "encoding", "line_end", "byte_order_mark", "fault"
        layouts_df = header_lines.select(
            "file_name", F.col("seq").alias("header_seq"), headers, *format_cols
        )
        layouts = LookupTable.build(
            layouts_df,
            ["file_name"],
            files=F.count("*"),
            labelled=F.count_if(_has("carrying")),
        )
        return cls(lines, layouts, listing)

    def require_any(self) -> HeaderedFiles:
        """Return ``self``, or raise ``NoForkliftError`` if there are no files."""
        if not self.layouts.measures["files"]:
            raise NoForkliftError(f"the input has no <machine>{FORKLIFT_SUFFIX} file")
        return self

    @property
    def any_labelled(self) -> bool:
        return self.layouts.measures["labelled"] > 0

    def among(self, file_names: DataFrame) -> HeaderedFiles:
        """Filter to the files whose ``file_name`` appears in ``file_names``."""
        return replace(
            self,
            layouts=self.layouts.having(
                self.layouts.table.join(file_names, "file_name", "semi")
            ),
        )

    def having(self, required_cols: Sequence[str]) -> HeaderedFiles:
        """Filter to the files that have all required columns."""
        return replace(
            self,
            layouts=self.layouts.where(F.size(missing_headers(required_cols)) == 0),
        )

    def editable(self, required_cols: Sequence[str]) -> HeaderedFiles:
        """Filter to the files that have all required columns and no quoting error (``fault``)."""
        return replace(
            self, layouts=self.having(required_cols).layouts.where("fault IS NULL")
        )

    def not_editable(self, required_cols: Sequence[str]) -> DataFrame:
        """Return the files that :meth:`editable` excludes, with their ``missing_columns`` and ``fault``."""
        checks_df = self.layouts.table.select(
            "file_name",
            missing_headers(required_cols).alias("missing_columns"),
            "fault",
        )
        return checks_df.where("size(missing_columns) > 0 OR fault IS NOT NULL")

    def require(self, required_cols: Sequence[str]) -> HeaderedFiles:
        """Return ``self``, or raise if there are no files or any file is missing a required column."""
        invalid_df = (
            self.require_any()
            .not_editable(required_cols)
            .where("size(missing_columns) > 0")
        )
        if reported_rows := invalid_df.orderBy("file_name").take(_MAX_FILES_IN_ERROR):
            messages = [
                f"{row.file_name} lacks {', '.join(row.missing_columns)}"
                for row in reported_rows
            ]
            remaining_counts = (
                invalid_df.where(F.col("file_name") > reported_rows[-1].file_name)
                .groupBy("missing_columns")
                .count()
            )
            messages += [
                f"{count} more lack {', '.join(missing)}"
                for missing, count in sorted(remaining_counts.collect())
            ]
            raise InputError("; ".join(messages))
        return self

    def samples(self, *passthrough_cols: str) -> DataFrame:
        """Return one sample per non-blank line after the header, with ``file_name``, ``carrying`` and ``logs_duty``.

        Unrecognised columns go into ``other_cells``, a map from header to text that is null if there are none.
        """
        return (
            self.parsed_lines(*passthrough_cols)
            .where("NOT is_header")
            .drop("is_header", "line_text")
        )

    def parsed_lines(self, *passthrough_cols: str) -> DataFrame:
        """Return :meth:`samples` with their ``line_text``, plus each file's header row, flagged by ``is_header``."""

        def header_index(header: Column) -> Column:
            return (F.array_position("headers", header) - 1).cast("int")

        known_headers = F.lit(list(LABELLED_FIELDS.values()))
        extra_headers = F.array_except("headers", known_headers)
        layout_exprs = {
            "_at": F.transform(known_headers, header_index),
            "_others_at": F.when(
                F.size(extra_headers) > 0,
                F.map_from_arrays(
                    extra_headers, F.transform(extra_headers, header_index)
                ),
            ),
            "_header_seq": F.col("header_seq"),
            "logs_duty": _has("on_duty"),
        }
        non_blank_df = self.lines.where(is_not_blank("line_text"))
        split_df = self.attach(non_blank_df, **layout_exprs).withColumn(
            "_cells", split_csv_line("line_text")
        )

        cells = {
            name: F.get("_cells", F.get("_at", index))
            for index, name in enumerate(LABELLED_FIELDS)
        }
        derived_exprs = {
            "machine": machine_from_file_name(),
            "carrying": parse_boolean(cells["carrying"]),
            "other_cells": F.transform_values(
                "_others_at", lambda _, index: csv_text(F.get("_cells", index))
            ),
            "is_header": F.col("seq") == F.col("_header_seq"),
        }
        fields = {name: cells[name] for name in FIELDS} | {
            "fffid": csv_text(cells["fffid"])
        }
        retained_cols = [
            "seq",
            "file_name",
            "logs_duty",
            "line_text",
            *passthrough_cols,
            *derived_exprs,
        ]
        parsed_df = parse_fields(
            split_df.withColumns(derived_exprs), retained_cols, fields
        )
        return parsed_df.select(
            "machine",
            "seq",
            *FIELDS,
            *parsed_df.drop("machine", "seq", *FIELDS).columns,
        )

    def attach(self, rows: DataFrame, **layout_exprs: Column) -> DataFrame:
        """Join columns derived from each file's layout, such as its ``headers``, onto that file's rows."""
        return self.layouts.having(self.layouts.table.withColumns(layout_exprs)).attach(
            rows, *layout_exprs
        )

    def with_cell(self, lines: DataFrame, column: str, condition: Column) -> DataFrame:
        """Write a column's value into the ``line_text`` of the :meth:`parsed_lines` rows that match ``condition``.

        All other cells are preserved verbatim. If a file lacks the column, it is appended as the last column.
        """
        header = LABELLED_FIELDS[column]
        position = F.nullif(F.array_position("headers", header), F.lit(0)).cast("int")
        num_columns = F.size("headers")
        positioned_df = self.attach(
            lines,
            _before=F.coalesce(position - 1, num_columns),
            _through=F.coalesce(position, num_columns),
        )
        value = F.when(F.col("is_header"), header).otherwise(_as_text(column))
        num_cells = F.size("_cells")
        padding = F.array_repeat(F.lit(""), F.col("_before") - F.size("_cells"))
        before = F.slice("_cells", 1, F.col("_before"))
        after = F.slice("_cells", F.col("_through") + 1, num_cells)
        updated_line = F.when(
            condition, F.concat_ws(",", before, padding, value, after)
        ).otherwise(F.col("line_text"))
        split_df = positioned_df.withColumn("_cells", split_csv_line_raw("line_text"))
        return split_df.withColumn("line_text", updated_line).drop(
            "_before", "_through", "_cells"
        )

    def as_written(self, lines: DataFrame) -> DataFrame:
        """Encode the ``line_text`` of :meth:`parsed_lines` rows using each file's encoding, line terminator and BOM."""
        format_exprs = {
            f"_{name}": F.col(name)
            for name in ("encoding", "line_end", "byte_order_mark")
        }
        bom = F.when(F.col("is_header"), F.col("_byte_order_mark")).otherwise(
            F.lit(b"")
        )
        text = F.concat("line_text", "_line_end")
        encoded = F.when(
            F.col("_encoding") == FALLBACK_ENCODING, F.encode(text, FALLBACK_ENCODING)
        ).otherwise(text.cast("binary"))
        return (
            self.attach(lines, **format_exprs)
            .withColumn("line_text", F.concat(bom, encoded))
            .drop(*format_exprs)
        )


def is_headered_folder(spark: SparkSession, source: HeaderedSource) -> bool:
    return (
        isinstance(source, str)
        and files.count_matching(spark, source, FORKLIFT_GLOB) > 0
    )


def write_headered_files(
    samples: DataFrame, folder: str, fleet: DataFrame
) -> DataFrame:
    """Write the logger fields in time order to ``<machine>_<vehicle_type>.csv`` and return the samples.

    Any other such file for a machine in ``fleet`` is stale and is truncated to a header row.
    """
    spark = samples.sparkSession
    header = ",".join(FIELDS.values())
    existing_listing = (
        list_files(spark, folder, "*_*.csv") if files.exists(spark, folder) else None
    )
    line_exprs = {
        "file_name": F.concat("machine", F.lit("_"), "vehicle_type", F.lit(".csv")),
        "line_text": F.concat_ws(
            ",", *(quote_csv_cell(_as_text(name)) for name in FIELDS)
        ),
    }
    written_df = write_lines(samples.withColumns(line_exprs), folder, BY_TIME, header)
    if existing_listing and existing_listing.file_count:
        machine = F.regexp_extract("file_path", r"(?s)(.*)_", 1).alias("machine")
        vehicle_files = existing_listing.files.where(
            F.col("file_path").rlike(r"_(forklift|truck)\.csv\z")
        )
        placeholder_rows = vehicle_files.select(
            machine, F.col("file_path").alias("file_name"), F.lit(0).alias("seq")
        )
        written_files = written_df.select("file_name").distinct()
        stale_files = placeholder_rows.join(
            fleet.select("machine").distinct(), "machine"
        ).join(written_files, "file_name", "left_anti")
        write_lines(
            stale_files.withColumn("line_text", F.lit(None).cast("string")),
            folder,
            header=header,
        )
    return written_df.drop("file_name")


def machine_from_file_name() -> Column:
    return F.left("file_name", F.length("file_name") - len(FORKLIFT_SUFFIX))


def missing_headers(required_cols: Sequence[str]) -> Column:
    """Return the header names of the required columns that are missing from a file's ``headers``."""
    return collect_matching_values(
        (~_has(name), LABELLED_FIELDS[name]) for name in required_cols
    )


def _first_non_blank_lines(lines: DataFrame) -> DataFrame:
    """Return each file's first non-blank line, or nulls if it has none."""
    first_line = F.min(
        F.when(is_not_blank("line_text"), F.struct("seq", "line_text"))
    ).alias("first")
    return lines.groupBy("file_name").agg(first_line).select("file_name", "first.*")


def _has(column: str) -> Column:
    return null_as_false(F.array_contains("headers", LABELLED_FIELDS[column]))


def _as_text(column: str) -> Column:
    return F.expr(TO_TEXT_EXPRS.get(column, f"string({column})"))
