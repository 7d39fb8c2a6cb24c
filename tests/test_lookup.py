"""Test lookup table size estimation, which determines whether a table can be broadcast."""

import pytest

from mastline.operators.lookup import LookupTable


@pytest.mark.parametrize(
    "fact",
    ["filler", "CAST(filler AS binary)", "array(filler)", "struct(binary(filler))"],
)
def test_size_estimate_includes_variable_length_values(spark, fact):
    df = (
        spark.range(3)
        .selectExpr("id", "repeat('x', 1000) AS filler")
        .selectExpr("id", f"{fact} AS fact")
    )
    assert LookupTable.build(df, ["id"]).size_bytes >= 3000
