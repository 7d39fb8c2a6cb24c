"""Tokenize documents into a single stream of token ids, stored as blocks with global offsets."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mastline.llm.arrays import lengths_to_offsets, slice_by_weight
from mastline.llm.tables import stored
from mastline.llm.tasks import Columns, select_id_and_text, map_partitions
from mastline.llm.word_memory import WordCache

_BLOCKS_SCHEMA = "part int, part_offset long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, token_ids binary"

# Bytes of text passed to the tokenizer per call.
_ENCODE_BATCH_BYTES = 16 << 10

# Length of the text prefix used as a secondary partition key, to avoid skew from duplicate or null ids.
_SPREADING_CHARS = 32

# Normalizers, and a whitespace-dropping split pattern, that are known not to cross word boundaries.
_WORD_LEVEL_NORMALIZERS = [
    *({"type": kind} for kind in ("NFC", "NFD", "Lowercase")),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


@dataclass(frozen=True)
class TokenStream:
    """Blocks of whole documents: ``first_token``, ``n_tokens``, ``doc_ids``, ``doc_tokens`` and ``token_ids``."""

    blocks: DataFrame
    id_type: str
    n_ids: int
    n_tokens: int


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def tokenize(
    docs: DataFrame, tokenizer_file: str, end_id: int, by_doc_id: bool = False
) -> TokenStream:
    """Encode each text without special tokens and append ``end_id``.

    The first pass stores the token ids with partition-local offsets. A prefix sum over the partition
    totals (one row per partition) then gives each block its global offset.

    The stream follows input partition order. With ``by_doc_id``, it is sorted by ascending ``doc_id``,
    nulls first, with ties broken by text. Null text is treated as empty, and duplicate rows are preserved.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    vocab_size = max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
    id_type = "<u2" if vocab_size <= 1 << 16 else "<u4"
    broadcast_definition = spark.sparkContext.broadcast(definition)

    def encode_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        offset = 0
        for chunk in chunks:
            ids, counts = _get_encoder(broadcast_definition.value, id_type).encode(
                chunk["text"]
            )
            ids = np.insert(ids, np.cumsum(counts), end_id)
            yield {
                "part": [TaskContext.get().partitionId()],
                "part_offset": [offset],
                "n_tokens": [len(ids)],
                "doc_ids": [chunk["doc_id"].to_pylist()],
                "doc_tokens": [counts + 1],
                "token_ids": [ids.tobytes()],
            }
            offset += len(ids)

    texts = select_id_and_text(docs)
    if by_doc_id:
        range_partitioned = texts.repartitionByRange(
            "doc_id", F.substring("text", 1, _SPREADING_CHARS)
        )
        texts = range_partitioned.sortWithinPartitions("doc_id", "text")
    blocks = stored(map_partitions(texts, encode_partition, _BLOCKS_SCHEMA))

    partition_totals = (
        blocks.groupBy("part")
        .agg(F.sum("n_tokens").alias("total"))
        .toArrow()
        .sort_by("part")
    )
    partition_starts = lengths_to_offsets(partition_totals["total"].to_numpy())
    offsets_df = spark.createDataFrame(
        pa.table(
            {"part": partition_totals["part"], "part_start": partition_starts[:-1]}
        )
    )
    first_token = (F.col("part_start") + F.col("part_offset")).alias("first_token")
    blocks_with_offsets = blocks.join(F.broadcast(offsets_df), "part")
    blocks_with_offsets = blocks_with_offsets.select(
        first_token, "n_tokens", "doc_ids", "doc_tokens", "token_ids"
    )
    return TokenStream(
        blocks_with_offsets, id_type, vocab_size, int(partition_starts[-1])
    )


class _Encoder:
    """Tokenizer wrapper that caches token ids per word if the definition allows, and otherwise encodes whole texts."""

    def __init__(self, definition: str, id_type: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.id_type = id_type
        self.memory = (
            WordCache(self._ask)
            if supports_word_cache(json.loads(self.tokenizer.to_str()))
            else None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text."""
        if self.memory:
            return self.memory.encode(texts)
        ids = self._ask(texts.fill_null(""))
        return ids.flatten().to_numpy(), ids.value_lengths().to_numpy()

    def _ask(self, texts: pa.Array) -> pa.Array:
        """Run the underlying tokenizer and return each text's token ids as an Arrow list array."""
        ids, counts = [np.zeros(0, self.id_type)], []
        for row_slice in slice_by_weight(
            pc.binary_length(texts).to_numpy(), _ENCODE_BATCH_BYTES
        ):
            encodings = self.tokenizer.encode_batch_fast(
                texts[row_slice].to_pylist(), add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            counts += map(len, id_lists)
            ids.append(np.fromiter(chain.from_iterable(id_lists), self.id_type))
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(np.array(counts, np.int64)), np.concatenate(ids)
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str, id_type: str) -> _Encoder:
    """Return the worker process's shared encoder, so its word cache is reused across tasks."""
    return _Encoder(definition, id_type)


def supports_word_cache(definition: dict[str, Any]) -> bool:
    """Check whether every tokenizer step is known to respect the boundaries where :class:`WordCache` splits text."""

    def get_steps(component: str, sequence_key: str) -> list[dict[str, Any]]:
        return (
            definition[component].get(sequence_key, [definition[component]])
            if definition[component]
            else []
        )

    def is_word_local(token: dict[str, Any]) -> bool:
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        return not (is_context_sensitive or re.search(r"[\s.,!?;:]", token["content"]))

    def is_word_split(split: dict[str, Any]) -> bool:
        pattern = split.get("pattern", {}).get("Regex", "")
        for token in definition["added_tokens"]:
            pattern = pattern.removeprefix(f"{re.escape(token['content'])}|")
        return (
            pattern == _WORD_SPLIT_PATTERN
            and split["invert"]
            and split["behavior"] == "Removed"
        )

    *splits, last_step = get_steps("pre_tokenizer", "pretokenizers") or [{}]
    return (
        last_step.items() >= {"type": "ByteLevel", "add_prefix_space": False}.items()
        and all(map(is_word_split, splits))
        and all(
            step in _WORD_LEVEL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        # Whitespace normalization changes tokens on both sides of a boundary, unless a split drops the whitespace.
        and (bool(splits) or (last_step["use_regex"] and not definition["normalizer"]))
        and all(map(is_word_local, definition["added_tokens"]))
        and not definition["model"].get("dropout")
    )
