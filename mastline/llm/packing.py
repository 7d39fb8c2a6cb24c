"""Pack training sequences by concatenating all documents and splitting the token stream into fixed windows.

Each token block carries its offset in the stream, so it can be split independently. Only windows
that cross a block boundary are shuffled, and only the final window is padded.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastline.llm.arrays import lengths_to_offsets, to_binary
from mastline.llm.tasks import Columns, map_partitions
from mastline.llm.tokenizing import tokenize

_ID_BYTES = 4
_SEQUENCES_SCHEMA = (
    "sequence_id long, n_tokens long, "
    "boundaries array<struct<offset: long, length: long, doc_id: long, start: long, doc_tokens: long>>, "
    "token_ids binary"
)


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    length: int = 1024,
    end_id: int = 0,
    pad_id: int = 0,
    by_doc_id: bool = False,
) -> DataFrame:
    """Tokenize documents and pack them into fixed-length sequences, one per row.

    The columns are ``sequence_id`` (from 0), ``n_tokens`` (before padding), ``boundaries`` and ``token_ids``.
    ``token_ids`` holds ``length`` little-endian unsigned 32-bit ids. Each boundary record gives a
    document segment's position in the sequence (``offset``, ``length``) and its source
    (``doc_id``, ``start``, ``doc_tokens``), for attention masks and lineage.

    Documents are packed in input order, or in id order with ``by_doc_id``, which costs a shuffle.
    A null or empty text yields only ``end_id``, and a long text spans multiple sequences. Duplicate
    rows and rows with a null id are packed like any other. Other columns are ignored regardless of their
    names, and empty input gives empty output.
    """
    if length < 1:
        raise ValueError("a sequence must hold at least one token")
    stream = tokenize(docs, tokenizer_file, end_id, by_doc_id)
    split_blocks = partial(_split_blocks, id_type=stream.id_type, length=length)
    complete_sequences = map_partitions(
        stream.blocks, partial(split_blocks, edges=False), _SEQUENCES_SCHEMA
    )
    fragments = map_partitions(
        stream.blocks, partial(split_blocks, edges=True), _SEQUENCES_SCHEMA
    )

    # The first field of a fragment's first boundary record is its offset, so this sorts fragments by position.
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("boundaries", "token_ids"))
    ).alias("fragments")
    token_ids = F.aggregate(
        "fragments.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    merged_sequences = (
        fragments.groupBy("sequence_id")
        .agg(F.sum("n_tokens").alias("n_tokens"), sorted_fragments)
        .select(
            "sequence_id",
            "n_tokens",
            F.flatten("fragments.boundaries").alias("boundaries"),
            F.rpad(
                token_ids,
                length * _ID_BYTES,
                F.lit(pad_id.to_bytes(_ID_BYTES, "little")),
            ).alias("token_ids"),
        )
    )
    return complete_sequences.unionByName(merged_sequences)


def unpack_sequences(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per boundary record, with its ``sequence_id`` and slice of ``token_ids``."""
    token_ids = F.substring(
        "token_ids", F.col("offset") * _ID_BYTES + 1, F.col("length") * _ID_BYTES
    )
    return sequences.select(
        "sequence_id", F.inline("boundaries"), "token_ids"
    ).withColumn("token_ids", token_ids)


def _split_blocks(
    chunks: Iterator[pa.RecordBatch], id_type: str, length: int, edges: bool
) -> Iterator[Columns]:
    """Yield the complete windows in each block or, if ``edges`` is set, the leading and trailing fragments."""
    for chunk in chunks:
        for block in chunk.to_pylist():
            block_start = block["first_token"]
            block_stop = block["first_token"] + block["n_tokens"]
            aligned_start = min(block_start + -block_start % length, block_stop)
            aligned_stop = max(block_stop - block_stop % length, aligned_start)
            for start, stop in (
                [(block_start, aligned_start), (aligned_stop, block_stop)]
                if edges
                else [(aligned_start, aligned_stop)]
            ):
                if start < stop:
                    yield _split_token_range(block, start, stop, id_type, length)


def _split_token_range(
    block: dict[str, Any], start: int, stop: int, id_type: str, length: int
) -> Columns:
    """Split the block's tokens between two stream offsets into one row per window that they overlap."""
    block_start = block["first_token"]
    doc_tokens = np.array(block["doc_tokens"])
    doc_bounds = block_start + lengths_to_offsets(doc_tokens)
    window_bounds = np.union1d(
        [start, stop], np.arange(start + -start % length, stop, length)
    )
    segment_bounds = np.union1d(window_bounds, doc_bounds.clip(start, stop))
    segment_starts = segment_bounds[:-1]
    doc_indices = np.searchsorted(doc_bounds, segment_starts, "right") - 1
    records = {
        "offset": segment_starts % length,
        "length": np.diff(segment_bounds),
        "doc_id": pa.array(block["doc_ids"], pa.int64()).take(doc_indices),
        "start": segment_starts - doc_bounds[doc_indices],
        "doc_tokens": doc_tokens[doc_indices],
    }
    record_bounds = np.searchsorted(segment_bounds, window_bounds)
    token_ids = np.frombuffer(block["token_ids"], id_type)[
        start - block_start : stop - block_start
    ]
    return {
        "sequence_id": window_bounds[:-1] // length,
        "n_tokens": np.diff(window_bounds),
        "boundaries": pa.ListArray.from_arrays(
            record_bounds, pa.record_batch(records).to_struct_array()
        ),
        "token_ids": to_binary(token_ids.astype("<u4"), window_bounds - start),
    }
