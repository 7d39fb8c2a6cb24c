"""Travel distances and proximity detection for forklifts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mastline.checkpoints import checkpoint_to_parquet
from mastline.functions.clock import (
    SECOND_US,
    floor_timestamp,
    micros_between,
    to_utc_date,
)
from mastline.functions.geo import HAS_GPS_FIX, haversine_distance_m, to_ecef
from mastline.functions.numbers import null_as_false, safe_divide, sum_where
from mastline.operators.carrying import CarryingLabeller, debounce
from mastline.operators.lookup import LookupTable
from mastline.operators.sequences import NextValue
from mastline.operators.timeline import HAS_TIMESTAMP
from mastline.settings import CarryingRule, ProximityThresholds
from mastline.tuning import CELL_ROWS, task_count

_IS_TIMESTAMPED_FIX = f"{HAS_TIMESTAMP} AND {HAS_GPS_FIX}"
# Width of a spatiotemporal grid cell as a multiple of the contact radius. Each sample probes two cells on average.
_CELL_WIDTH = 10


def daily_travel(samples: DataFrame, rule: CarryingRule = CarryingRule()) -> DataFrame:
    """Compute the metres driven carrying and empty per machine and day.

    A leg connects consecutive GPS fixes, regardless of the time gap. Its date and carrying flag come from its start.
    """
    fix_columns = {
        f"fix_{name}": F.when(F.expr(_IS_TIMESTAMPED_FIX), F.col(name))
        for name in ("latitude", "longitude")
    }
    labelled_df = debounce(
        samples.withColumns(fix_columns),
        CarryingLabeller(rule),
        *map(NextValue, fix_columns),
    )
    empty_m = sum_where(~F.col("carrying"), "metres")
    return (
        labelled_df.where("fix_latitude IS NOT NULL AND next_fix_latitude IS NOT NULL")
        .withColumn(
            "metres",
            haversine_distance_m(
                *fix_columns, *(f"next_{name}" for name in fix_columns)
            ),
        )
        .groupBy("machine", to_utc_date().alias("sample_day"))
        .agg(
            F.count("*").alias("leg_count"),
            sum_where("carrying", "metres").alias("carrying_m"),
            empty_m.alias("empty_m"),
            safe_divide(empty_m, F.sum("metres")).alias("empty_share"),
        )
    )


def close_encounters(
    samples: DataFrame, proximity: ProximityThresholds = ProximityThresholds()
) -> DataFrame:
    """Sessionize each machine pair's contacts into encounters, with time range, minimum distance and maximum speed."""
    pair_keys = ("machine_a", "machine_b")
    max_gap_us = round(proximity.max_pause * SECOND_US)
    agg_functions = {
        "start_ts": F.min,
        "end_ts": F.max,
        "contact_count": F.sum,
        "min_distance_m": F.min,
        "max_speed": F.max,
    }
    agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in agg_functions.items()]
    # Contacts in the same max_pause bucket always share an encounter, so pre-aggregate to limit window skew from hot pairs.
    buckets_df = (
        _find_contacts(samples, proximity)
        .groupBy(*pair_keys, floor_timestamp("start_ts", max_gap_us))
        .agg(*agg_exprs)
    )
    pair_window = Window.partitionBy(*pair_keys).orderBy("start_ts")
    return (
        buckets_df.withColumn(
            "opens",
            micros_between(F.lag("end_ts").over(pair_window), "start_ts") > max_gap_us,
        )
        .withColumn("encounter", F.count_if("opens").over(pair_window))
        .groupBy(*pair_keys, "encounter")
        .agg(*agg_exprs)
        .drop("encounter")
    )


def _find_contacts(samples: DataFrame, proximity: ProximityThresholds) -> DataFrame:
    """Return each pair of nearby samples once, in the encounter schema, using a grid-based self-join.

    Each moving sample probes the cells within range for other machines first, and only then joins to
    their samples. This avoids pairing a machine with itself, however dense the cell. Identical samples
    are deduplicated before comparison. In cells that are still skewed, both sides are salted, and each
    pair of salts forms a separate join key.
    """
    max_offset_us = round(proximity.max_seconds * SECOND_US)
    # Pad the radius by 1 mm to allow for rounding error.
    axes = [
        *((axis, proximity.max_metres + 0.001) for axis in to_ecef()),
        (F.unix_micros("ts"), max_offset_us),
    ]
    fix_columns = "machine", "ts", "latitude", "longitude", "speed"
    cell_id = F.xxhash64(
        *(F.floor(coord / (_CELL_WIDTH * radius)) for coord, radius in axes)
    )
    fixes_df = checkpoint_to_parquet(
        samples.where(_IS_TIMESTAMPED_FIX)
        .groupBy(*fix_columns)
        .count()
        .withColumn("cell", cell_id)
    )
    salt_counts_df = fixes_df.groupBy("cell").agg(
        F.ceil(F.count("*") / CELL_ROWS.of(samples)).alias("shares")
    )
    skewed_cells = LookupTable.build(salt_counts_df.where("shares > 1"), ["cell"])
    row_hash = F.xxhash64(*fix_columns)
    num_salts = F.coalesce("shares", F.lit(1))
    others_df = skewed_cells.attach(
        fixes_df, "shares", how="left", spread=row_hash
    ).select(
        "cell",
        F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("share"),
        F.pmod(row_hash, num_salts).alias("other_share"),
        *(F.col(name).alias(f"other_{name}") for name in (*fix_columns, "count")),
    )

    moving_df = fixes_df.where(F.col("speed") > proximity.moving_speed)
    index_columns = ("x", "y", "z", "t")
    for index_col, (coord, radius) in zip(index_columns, axes):
        min_index, max_index = (
            F.floor((coord + offset) / (_CELL_WIDTH * radius))
            for offset in (-radius, radius)
        )
        moving_df = moving_df.withColumn(
            index_col, F.explode(F.sequence(min_index, max_index))
        )
    probes_df = skewed_cells.attach(
        moving_df.withColumn("cell", F.xxhash64(*index_columns)),
        "shares",
        how="left",
        spread=row_hash,
    )
    others_df = others_df.withColumn(
        "tile", F.struct("cell", "share", "other_share", "other_machine")
    )
    join_keys_df = others_df.select("cell", "share", "tile").distinct()
    salted_probes_df = probes_df.select(
        *fix_columns, "count", "cell", F.pmod(row_hash, num_salts).alias("share")
    )
    candidates_df = salted_probes_df.join(join_keys_df, ["cell", "share"]).where(
        "machine != tile.other_machine"
    )
    pairs_df = candidates_df.repartition(task_count(samples), "tile").join(
        others_df.hint("merge"), "tile"
    )

    is_duplicate = null_as_false(F.col("other_speed") > proximity.moving_speed) & (
        F.col("machine") > F.col("other_machine")
    )
    distance_m = haversine_distance_m(
        "latitude", "longitude", "other_latitude", "other_longitude"
    )
    is_close = (F.abs(micros_between("ts", "other_ts")) <= max_offset_us) & (
        distance_m <= proximity.max_metres
    )
    return pairs_df.where(~is_duplicate & is_close).select(
        F.least("machine", "other_machine").alias("machine_a"),
        F.greatest("machine", "other_machine").alias("machine_b"),
        *(F.least("ts", "other_ts").alias(name) for name in ("start_ts", "end_ts")),
        (F.col("count") * F.col("other_count")).alias("contact_count"),
        distance_m.alias("min_distance_m"),
        F.greatest("speed", "other_speed").alias("max_speed"),
    )
