"""Passthrough of user-defined columns, isolated from the columns that operators use."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastline.functions.columns import quoted
from mastline.operators.parts import PART
from mastline.sources.schema import SAMPLE_COLUMNS

_KNOWN_COLUMNS = {
    *SAMPLE_COLUMNS,
    "carrying",
    "commit_no",
    "logs_duty",
    "vehicle_type",
    PART,
}
_PACKED_COLUMN = "_others"


def sparing_other_columns(
    operator: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate an operator that returns sample rows so that unknown columns pass through it in a single struct.

    This preserves the columns and prevents name collisions from affecting the operator's result.
    """

    @wraps(operator)
    def wrapper(samples: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        passthrough_columns = [
            name for name in samples.columns if name.lower() not in _KNOWN_COLUMNS
        ]
        if not passthrough_columns:
            return operator(samples, *args, **kwargs)
        known_columns = (
            quoted(name) for name in samples.columns if name not in passthrough_columns
        )
        result_df = operator(
            samples.select(
                *known_columns,
                F.struct(*map(quoted, passthrough_columns)).alias(_PACKED_COLUMN),
            ),
            *args,
            **kwargs,
        )
        output_columns = {
            name: F.col(quoted(name))
            for name in result_df.columns
            if name != _PACKED_COLUMN
        }
        output_columns |= {
            name: F.col(_PACKED_COLUMN).getField(name).alias(name)
            for name in passthrough_columns
        }
        original_columns = [
            output_columns.pop(name)
            for name in samples.columns
            if name in output_columns
        ]
        return result_df.select(*original_columns, *output_columns.values())

    return wrapper
