"""Skew-resistant lookup joins, using a broadcast or salted join depending on table size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mastline.checkpoints import checkpoint_and_aggregate
from mastline.functions.columns import quoted
from mastline.tuning import BROADCAST_BYTES

_NUM_SALTS = 4096
_BYTES_PER_FIELD = 16
_VARIABLE_WIDTH_TYPES = ("string", "binary", "array", "map", "struct")


@dataclass(frozen=True)
class LookupTable:
    """A checkpointed table with one row per key, along with its estimated size and table-level aggregates."""

    table: DataFrame
    keys: tuple[str, ...]
    size_bytes: int
    measures: Mapping[str, Any]

    @classmethod
    def build(
        cls, table: DataFrame, keys: Sequence[str], **measures: Column
    ) -> LookupTable:
        """Eagerly checkpoint the table and compute its size and the given aggregates."""
        variable_width_columns = [
            name
            for name, dtype in table.dtypes
            if dtype.startswith(_VARIABLE_WIDTH_TYPES)
        ]
        byte_lengths = (
            F.zeroifnull(F.octet_length(F.col(name).cast("string")))
            for name in variable_width_columns
        )
        row_bytes = sum(byte_lengths, F.lit(_BYTES_PER_FIELD * len(table.columns)))
        checkpointed_df, stats = checkpoint_and_aggregate(
            table, size_bytes=F.zeroifnull(F.sum(row_bytes)), **measures
        )
        return cls(checkpointed_df, tuple(keys), stats["size_bytes"], stats)

    def where(self, condition: Column | str) -> LookupTable:
        return replace(self, table=self.table.where(condition))

    def having(self, table: DataFrame) -> LookupTable:
        """Return a copy backed by a derived table, which must have the same keys and be no larger."""
        return replace(self, table=table)

    def hinted(self, fallback_hint: str) -> DataFrame:
        """Return the table hinted for an unskewed join: broadcast within the size limit, else ``fallback_hint``."""
        return self.table.hint(
            "broadcast"
            if self.size_bytes <= BROADCAST_BYTES.of(self.table)
            else fallback_hint
        )

    def attach(
        self,
        rows: DataFrame,
        *value_columns: str,
        how: str = "inner",
        spread: Column | None = None,
    ) -> DataFrame:
        """Join ``value_columns`` onto ``rows``. An inner join keeps only rows whose key is in the table.

        A table within the size limit is broadcast. A larger one uses a salted join, replicating each
        lookup row only for the salts that occur with its key. The salt is a hash of ``spread``, which
        defaults to contiguous ranges of ``seq``, so most machines get a single salt.
        """
        keys = list(self.keys)
        rows = rows.drop(*value_columns)
        lookup_df = self.table.select(*keys, *value_columns)
        if self.size_bytes <= BROADCAST_BYTES.of(rows):
            joined_df = rows.join(F.broadcast(lookup_df), keys, how)
        else:
            salt = F.pmod(
                F.xxhash64(F.shiftright("seq", 16) if spread is None else spread),
                _NUM_SALTS,
            )
            salted_df = rows.withColumn("_salt", salt)
            replicated_df = (
                salted_df.select(*keys, "_salt")
                .distinct()
                .join(lookup_df.hint("merge"), keys)
            )
            joined_df = salted_df.join(
                replicated_df.hint("merge"), [*keys, "_salt"], how
            )
        return joined_df.selectExpr(*map(quoted, [*rows.columns, *value_columns]))
