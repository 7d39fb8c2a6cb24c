"""Estimate mast wear with rainflow counting, which pairs each fork lift with its matching descent.

Two adjacent turning points of the height signal that lie within the range of the two surrounding points form
a full cycle and are removed. The remaining points are the *residue*, whose ranges count as half cycles. The
result does not depend on removal order, so each part of a skewed machine is counted independently. Only the
residues, each a sequence of diverging and then converging ranges, are merged in a single task.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from mastline.checkpoints import checkpoint
from mastline.operators.height import IS_CLEANABLE
from mastline.operators.parts import (
    BY_TIME,
    PART,
    repartition_by_part,
    has_split_machines,
    with_skew_partitions,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MEASURE_TYPES = {
    "full_cycles": pa.int64(),
    "half_cycles": pa.int64(),
    "travel_m": pa.float64(),
}
# Each row holds either partial cycle counts for one band or the residue of one part.
_CYCLE_COUNTS_SCHEMA = pa.schema(
    {
        "machine": pa.string(),
        PART: pa.int32(),
        "band_no": pa.int32(),
        **_MEASURE_TYPES,
        "residue": pa.list_(pa.float64()),
    }
)


def lift_cycles(samples: DataFrame, band_m: float = 0.5) -> DataFrame:
    """Return full and half lift cycle counts and fork travel per machine and range band of ``band_m`` metres."""
    if not band_m > 0:
        raise ValueError("band_m must be positive")
    partitioned_df = (
        with_skew_partitions(samples)
        .where(IS_CLEANABLE)
        .select("machine", PART, *BY_TIME, "height")
    )
    counts_df = _count_cycles(
        repartition_by_part(partitioned_df).sortWithinPartitions(
            "machine", PART, *BY_TIME
        ),
        band_m,
    )
    if has_split_machines(partitioned_df):
        counts_df = checkpoint(counts_df)
        residue_df = counts_df.select(
            "machine", PART, F.posexplode("residue").alias("position", "height")
        )
        sorted_residue_df = residue_df.repartition("machine").sortWithinPartitions(
            "machine", PART, "position"
        )
        counts_df = counts_df.union(
            _count_cycles(sorted_residue_df.withColumn(PART, F.lit(0)), band_m)
        )
    cycles_df = counts_df.where("band_no IS NOT NULL")
    return cycles_df.groupBy("machine", "band_no").agg(
        *(F.sum(name).alias(name) for name in _MEASURE_TYPES)
    )


def _count_cycles(sorted_df: DataFrame, band_m: float) -> DataFrame:
    return sorted_df.select("machine", PART, "height").mapInArrow(
        partial(_count, band_m), from_arrow_schema(_CYCLE_COUNTS_SCHEMA)
    )


def _count(
    band_m: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count cycles per part, carrying the residue across batches. An unsplit machine's residue counts as half cycles."""
    for (machine, part), chunks in groupby(
        _split_batches_by_part(batches),
        lambda chunk: (chunk["machine"][0].as_py(), chunk[PART][0].as_py()),
    ):
        residue, rows = [], []
        for chunk in chunks:
            rows += _bin_cycles(
                _extract_full_cycles(residue, chunk["height"].to_numpy()),
                band_m,
                full=True,
            )
        rows += (
            [{"residue": residue}]
            if part
            else _bin_cycles(np.abs(np.diff(residue)), band_m, full=False)
        )
        yield pa.RecordBatch.from_pylist(
            [{"machine": machine, PART: part, **row} for row in rows],
            _CYCLE_COUNTS_SCHEMA,
        )


def _split_batches_by_part(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        end_offsets = np.union1d(
            *(pc.run_end_encode(batch[name]).run_ends for name in ("machine", PART))
        )
        yield from (batch[start:stop] for start, stop in pairwise([0, *end_offsets]))


def _extract_full_cycles(residue: list[float], heights: np.ndarray) -> np.ndarray:
    """Update ``residue`` in place with new heights and return the ranges of the full cycles they close."""
    # The last residue point is not a turning point if the height continues in the same direction.
    points = np.r_[residue[-2:], heights]
    points = points[np.r_[True, points[1:] != points[:-1]]]
    is_rising = points[1:] > points[:-1]
    is_turning_point = np.r_[True, is_rising[1:] != is_rising[:-1], True][: len(points)]
    del residue[-2:]
    ranges = []
    for point in points[is_turning_point].tolist():
        while len(residue) >= 3:
            outer, first, second = residue[-3:]
            if not (
                outer <= second < first <= point or outer >= second > first >= point
            ):
                break
            ranges.append(abs(first - second))
            del residue[-2:]
        residue.append(point)
    return np.array(ranges)


def _bin_cycles(ranges: np.ndarray, band_m: float, full: bool) -> list[dict[str, Any]]:
    bands, band_indices, counts = np.unique(
        np.floor(ranges / band_m).astype(int), return_inverse=True, return_counts=True
    )
    return [
        {
            "band_no": band,
            "full_cycles": count * full,
            "half_cycles": count * (not full),
            "travel_m": travel_m,
        }
        for band, count, travel_m in zip(
            bands, counts, np.bincount(band_indices, ranges) * (1 + full)
        )
    ]
