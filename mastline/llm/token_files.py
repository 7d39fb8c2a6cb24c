"""Read and write token ids as entropy-coded files that can be decoded in parallel.

A directory contains ``table.json`` (the frequency table shared by all blocks), ``part-*.rans`` files
of frames, and ``index``, a Parquet table with each frame's location, token range and document range.
A frame is an independently decodable block of whole documents, with this little-endian layout::

    "RANS", first token u64, tokens u64, documents u32, lanes u32, words u32, CRC-32 of the ids u32
    doc ids i64[documents], token counts i64[documents], coder states i64[lanes], words u32[words]
    doc id null mask u8[documents], CRC-32 of all preceding bytes u32
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mastline import files
from mastline.errors import InputError
from mastline.llm import shards
from mastline.llm.arrays import lengths_to_offsets, from_binary, to_binary
from mastline.llm.rans import RansCoder, scale_counts
from mastline.llm.tables import stored
from mastline.llm.tasks import Columns, map_partitions
from mastline.llm.tokenizing import TokenStream, tokenize

_MAGIC = b"RANS"
_HEADER = struct.Struct("<4sQQIIII")
_CHECKSUM = struct.Struct("<I")
_FREQUENCY_TABLE_FILE = "table.json"
_INDEX_SCHEMA = f"{shards.LOCATION_SCHEMA}, first_token long, n_tokens long, first_doc_id long, last_doc_id long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, token_ids binary"


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    end_id: int,
    file_bytes: int = 512 << 20,
) -> DataFrame:
    """Write the documents' token ids to a new directory in ascending ``doc_id`` order and return the index.

    Frequencies are computed over all tokens. Null or empty text is encoded as just ``end_id``. Null
    ``doc_id`` values sort first, ties are broken by text, and duplicate rows are preserved. Text is
    never truncated. Other columns are ignored regardless of name. Empty input produces a directory
    that reads back as an empty DataFrame.
    """
    spark = docs.sparkSession
    output_dir = shards.resolve_output_dir(spark, output_dir)
    stream = tokenize(docs, tokenizer_file, end_id, by_doc_id=True)
    frequencies = scale_counts(_count_token_ids(stream))
    id_type = stream.id_type
    metadata = {
        "end_id": end_id,
        "n_tokens": stream.n_tokens,
        "frequencies": frequencies.tolist(),
    }
    files.write_json(spark, f"{output_dir}/{_FREQUENCY_TABLE_FILE}", metadata)

    def write_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        coder = RansCoder(frequencies)
        frames = (
            _encode_frame(block, id_type, coder)
            for chunk in chunks
            for block in chunk.to_pylist()
        )
        return shards.write_shards(frames, output_dir, ".rans", file_bytes)

    return stored(
        map_partitions(stream.blocks, write_partition, _INDEX_SCHEMA),
        f"{output_dir}/{shards.INDEX_DIR}",
    )


def read_token_files(
    spark: SparkSession, input_dir: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (offset in the stream), ``n_tokens`` and ``token_ids``.

    Token ids are little-endian unsigned 32-bit integers. ``between`` filters to an inclusive ``doc_id``
    range and skips frames outside it. A corrupt frame fails the read.
    """
    input_dir = files.qualify_path(spark, input_dir)
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{input_dir}/{shards.INDEX_DIR}")
    frequencies = np.array(
        files.read_json(spark, f"{input_dir}/{_FREQUENCY_TABLE_FILE}")["frequencies"]
    )

    def read_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunks:
            coder = RansCoder(frequencies)
            for index_entry in chunk.to_pylist():
                yield _decode_frame(
                    shards.read_shard_range(input_dir, index_entry), coder, index_entry
                )

    if between is None:
        return map_partitions(
            shards.repartition_index(index), read_partition, _DOCUMENTS_SCHEMA
        )
    pruned_index = index.where(
        (F.col("last_doc_id") >= between[0]) & (F.col("first_doc_id") <= between[1])
    )
    return map_partitions(
        shards.repartition_index(pruned_index), read_partition, _DOCUMENTS_SCHEMA
    ).where(F.col("doc_id").between(*between))


def _count_token_ids(stream: TokenStream) -> np.ndarray:
    """Count occurrences of each token id. Each task pre-aggregates to at most one row per vocabulary id."""
    vocab_size, id_type = stream.n_ids, stream.id_type

    def count_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros(vocab_size, np.int64)
        for chunk in chunks:
            totals += np.bincount(
                from_binary(chunk["token_ids"], id_type)[0], minlength=vocab_size
            )
        yield {"id": np.flatnonzero(totals), "total": totals[totals > 0]}

    partial_counts = map_partitions(
        stream.blocks.select("token_ids"), count_partition, "id long, total long"
    )
    merged_counts = (
        partial_counts.groupBy("id").agg(F.sum("total").alias("total")).toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[merged_counts["id"].to_numpy()] = merged_counts["total"].to_numpy()
    return counts


def _encode_frame(
    block: dict[str, Any], id_type: str, coder: RansCoder
) -> tuple[bytes, dict[str, Any]]:
    """Encode a block and return the frame bytes and their index metadata."""
    token_ids = np.frombuffer(block["token_ids"], id_type).astype("<u4")
    states, words = coder.encode(token_ids)
    doc_ids = block["doc_ids"]
    sizes = (len(token_ids), len(doc_ids), len(states), len(words))
    sections = (
        np.array([doc_id or 0 for doc_id in doc_ids], "<i8"),
        np.array(block["doc_tokens"], "<i8"),
        states.astype("<i8"),
        words,
        np.array([doc_id is None for doc_id in doc_ids]),
    )
    frame = b"".join(
        [
            _HEADER.pack(_MAGIC, block["first_token"], *sizes, zlib.crc32(token_ids)),
            *sections,
        ]
    )
    metadata = {
        "first_token": block["first_token"],
        "n_tokens": len(token_ids),
        "first_doc_id": next(
            (doc_id for doc_id in doc_ids if doc_id is not None), None
        ),
        "last_doc_id": doc_ids[-1],
    }
    return frame + _CHECKSUM.pack(zlib.crc32(frame)), metadata


def _decode_frame(
    frame: bytes, coder: RansCoder, index_entry: dict[str, Any]
) -> Columns:
    frame_label = (
        f"the frame at byte {index_entry['byte_offset']} of {index_entry['file']}"
    )
    body = frame[: -_CHECKSUM.size]
    checksum = frame[-_CHECKSUM.size :]
    if not body.startswith(_MAGIC) or _CHECKSUM.pack(zlib.crc32(body)) != checksum:
        raise InputError(f"{frame_label} is damaged")
    _, first_token, n_tokens, n_docs, n_lanes, n_words, ids_checksum = (
        _HEADER.unpack_from(body)
    )
    sections, offset = [], _HEADER.size
    for dtype, count in (
        ("<i8", n_docs),
        ("<i8", n_docs),
        ("<i8", n_lanes),
        ("<u4", n_words),
        ("?", n_docs),
    ):
        sections.append(np.frombuffer(body, dtype, count, offset).copy())
        offset += sections[-1].nbytes
    doc_ids, doc_tokens, states, words, null_mask = sections
    token_ids = coder.decode(states, words, n_tokens)
    if zlib.crc32(token_ids) != ids_checksum:
        raise InputError(
            f"{frame_label} was not written with the frequencies in {_FREQUENCY_TABLE_FILE}"
        )
    doc_offsets = lengths_to_offsets(doc_tokens)
    return {
        "doc_id": pa.array(doc_ids, mask=null_mask),
        "start": first_token + doc_offsets[:-1],
        "n_tokens": doc_tokens,
        "token_ids": to_binary(token_ids, doc_offsets),
    }
