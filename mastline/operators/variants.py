"""Apply a table of named configs to the samples in a single pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mastline.operators.lookup import LookupTable
from mastline.operators.ranking import with_global_rank

VARIANT_KEYS = ("machine", "variant")


class ConfigVariants:
    """Proxy for a settings object whose attributes are columns holding the value for each row's ``variant``.

    The table's first column is the config name. The table can be any size, as its size is checked before the join.
    """

    needs_own_range = True

    def __init__(self, table: DataFrame) -> None:
        self._name = table.columns[0]
        self._columns = [f"setting_{name}" for name in table.columns]
        variants_df = with_global_rank(table, self._name).toDF(
            *self._columns, "variant"
        )
        self._lookup = LookupTable.build(
            variants_df, ["variant"], variants=F.count("*")
        )

    def __len__(self) -> int:
        return self._lookup.measures["variants"]

    def __getattr__(self, name: str) -> Column:
        return F.col(f"setting_{name}")

    def expand(self, samples: DataFrame) -> DataFrame:
        """Explode each sample into one row per ``variant`` and join that variant's settings."""
        exploded_df = samples.withColumn(
            "variant", F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(len(self))))
        )
        return self._lookup.attach(exploded_df, *self._columns, spread=F.col("seq"))

    def describe(self, summary: DataFrame) -> DataFrame:
        """Join the settings onto rows keyed by machine and ``variant``, and restore the original config name column."""
        joined_df = self._lookup.attach(
            summary, *self._columns, spread=F.col("machine")
        )
        return joined_df.withColumn(self._name, F.col(self._columns[0]))
