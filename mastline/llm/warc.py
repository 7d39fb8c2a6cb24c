"""Read and write deduplicated WARC archives, storing each payload once and its duplicates as revisit records.

Only headers are shuffled by payload digest, and they are pre-aggregated. The originals are joined back
with a broadcast or salted join, so even a payload shared by a third of the crawl causes no skew.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mastline import files
from mastline.errors import InputError
from mastline.llm import shards
from mastline.llm.tables import stored
from mastline.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    records_to_columns,
    map_partitions,
    to_valid_utf8,
)
from mastline.llm.warc_records import build_warcinfo_record, page_record, parse_records
from mastline.operators.lookup import LookupTable
from mastline.sources.listing import list_files
from mastline.sources.text_files import resolve_filesystem

_INDEX_SCHEMA = f"{shards.LOCATION_SCHEMA}, n_records long"
_HEADERS_SCHEMA = (
    "page_id long, url string, date string, record_type string, record_id string, refers_to_record string, "
    "payload_digest string, payload_bytes long"
)
_WARC_SUFFIX_PATTERN = r"\.warc(\.gz)?\z"
_HEADER_BYTES = 500
_FILE_BYTES = 1 << 30


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = _FILE_BYTES,
) -> DataFrame:
    """Write one record per page to ``*.warc.gz`` files in a new folder, and return their index.

    ``html`` may be a string (written as UTF-8) or binary. Among pages with identical payloads of at least
    ``min_revisit_bytes``, the one with the largest ``page_id`` becomes the response and the rest become revisits.

    Null html is written as an empty payload, and a null URL as ``about:blank``. Null ids rank lowest.
    Rows that tie for the largest id are all responses. Payloads are never truncated. Other columns are
    ignored regardless of their names, and empty input produces a folder that reads back empty.
    """
    captures = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        to_valid_utf8("url").alias("url"),
        F.lit(_format_warc_date(captured_at or datetime.now())).alias("date"),
        F.lit(b"").alias("http_head"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    )
    return _write_captures(captures, folder, min_revisit_bytes, file_bytes)


def deduplicate_archives(
    records: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    file_bytes: int = _FILE_BYTES,
) -> DataFrame:
    """Deduplicate records from :func:`read_archives` and write them to a new folder with regenerated WARC headers.

    Each capture keeps its URL, date and HTTP headers. A null ``page_id`` is replaced with a hash based on the
    record id. A revisit whose original is missing from ``records`` fails the job before anything is written.
    """
    resolved = resolve_revisits(records)
    if orphan := resolved.where("payload_bytes IS NULL").select("url").first():
        raise InputError(
            f"no response holds the payload of the revisit of {orphan.url}"
        )
    captures = resolved.select(
        "page_id", "url", "date", "http_head", "payload", "record_id"
    )
    with_ids = captures.withColumn(
        "page_id", F.coalesce("page_id", F.xxhash64("record_id", "url", "date"))
    )
    return _write_captures(
        with_ids.drop("record_id"), folder, min_revisit_bytes, file_bytes
    )


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the headers of a folder's responses and revisits, plus ``http_head`` and ``payload`` if ``payloads`` is set.

    An indexed folder is read in splits of a few megabytes. Otherwise, ``*.warc`` and ``*.warc.gz`` files are
    listed recursively and each is streamed by a single task. A corrupt record fails the read.
    """
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/{shards.INDEX_DIR}"):
        splits = spark.read.schema(_INDEX_SCHEMA).parquet(
            f"{folder}/{shards.INDEX_DIR}"
        )
    else:
        warc_files = list_files(spark, folder, "*.warc*", subfolders=True).files.where(
            F.col("file_path").rlike(_WARC_SUFFIX_PATTERN)
        )
        splits = warc_files.selectExpr(
            "file_path AS file",
            "bigint(NULL) AS byte_offset",
            "bigint(NULL) AS byte_count",
        )
        if splits.isEmpty():
            raise FileNotFoundError(f"there is no web archive in {folder}")

    def read_split(split: dict[str, Any]) -> Iterator[dict[str, Any]]:
        if split["byte_count"] is None:
            fs, path = resolve_filesystem(folder)
            stream = io.BufferedReader(fs.open_input_stream(f"{path}/{split['file']}"))
        else:
            stream = gzip.open(io.BytesIO(shards.read_shard_range(folder, split)))
        with stream:
            yield from parse_records(stream, split["file"])

    def read_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return _chunk_records(
            record
            for chunk in chunks
            for split in chunk.to_pylist()
            for record in read_split(split)
        )

    return map_partitions(
        shards.repartition_index(splits),
        read_partition,
        _HEADERS_SCHEMA + ", http_head binary, payload binary" * payloads,
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Populate each revisit with its original's size, digest and, if that column is present, payload.

    The original is the response that the revisit references by record id. If that reference is null or unmatched,
    it is the response with the same digest and the largest ``page_id``. ``refers_to`` holds the original's page id.
    A revisit with no original keeps a null size.
    """
    records = stored(records)
    payload_cols = [
        name
        for name in ("payload_digest", "payload_bytes", "payload")
        if name in records.columns
    ]
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'")

    def join_original(
        df: DataFrame, response_key: str, revisit_key: str, output_col: str
    ) -> DataFrame:
        referenced_keys = LookupTable.build(
            revisits.select(F.col(revisit_key).alias("key")).distinct(), ["key"]
        )
        candidate = F.struct("page_id", *payload_cols).alias(output_col)
        candidates = responses.select(
            F.col(response_key).alias("key"), "record_id", candidate
        )
        originals = (
            referenced_keys.attach(candidates, spread=F.col("record_id"))
            .groupBy("key")
            .agg(F.max(output_col).alias(output_col))
        )
        lookup = LookupTable.build(
            originals.toDF(revisit_key, output_col), [revisit_key]
        )
        return lookup.attach(df, output_col, how="left", spread=F.col("record_id"))

    joined = join_original(revisits, "record_id", "refers_to_record", "named")
    joined = join_original(joined, "payload_digest", "payload_digest", "alike")
    original = F.coalesce("named", "alike")
    resolved = joined.withColumns(
        {
            "refers_to": original["page_id"],
            **{name: original[name] for name in payload_cols[1:]},
        }
    )
    resolved = resolved.withColumn(
        "payload_digest", F.coalesce(original["payload_digest"], "payload_digest")
    )
    return responses.unionByName(
        resolved.drop("named", "alike"), allowMissingColumns=True
    )


def _write_captures(
    captures: DataFrame, folder: str, min_revisit_bytes: int, file_bytes: int
) -> DataFrame:
    """Write captures (``page_id``, ``url``, ``date``, ``http_head``, ``payload``) as responses and revisits."""
    folder, warcinfo_date = shards.resolve_output_dir(
        captures.sparkSession, folder
    ), _format_warc_date(datetime.now())
    # Files with colliding SHA-1 digests exist on the web. The second hash keeps them from being treated as duplicates.
    digests = {"sha1": F.unhex(F.sha1("payload")), "second_hash": F.xxhash64("payload")}
    hashed = captures.withColumns(digests)
    originals = (
        hashed.where(F.length("payload") >= min_revisit_bytes)
        .groupBy(*digests)
        .agg(
            F.count("*").alias("captures"),
            F.max(F.struct("page_id", "url", "date")).alias("original"),
        )
        .where("captures > 1")
    )
    joined = LookupTable.build(originals, list(digests)).attach(
        hashed, "original", how="left", spread=F.col("page_id")
    )
    is_revisit = F.isnotnull(F.nullif("original.page_id", "page_id"))
    records = joined.drop("second_hash").withColumn(
        "original", F.when(is_revisit, F.col("original"))
    )

    def write_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        serialized = (
            (b"".join(map(page_record, chunk.to_pylist())), {"n_records": len(chunk)})
            for chunk in chunks
        )
        return shards.write_shards(
            serialized,
            folder,
            ".warc.gz",
            file_bytes,
            lambda: build_warcinfo_record(warcinfo_date),
        )

    return stored(
        map_partitions(records, write_partition, _INDEX_SCHEMA),
        f"{folder}/{shards.INDEX_DIR}",
    )


def _format_warc_date(timestamp: datetime) -> str:
    return timestamp.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")


def _chunk_records(records: Iterable[dict[str, Any]]) -> Iterator[Columns]:
    chunk, size = [], 0
    for record in records:
        chunk.append(record)
        size += _HEADER_BYTES + (record["payload_bytes"] or 0)
        if size >= CHUNK_BYTES:
            yield records_to_columns(chunk)
            chunk, size = [], 0
    if chunk:
        yield records_to_columns(chunk)
