"""Test how much history a lookback scans as a stream grows. The history is synthetic and written without running a stream."""

import pyarrow as pa
import pyarrow.parquet as pq

from mastline.operators.lookup import LookupTable
from mastline.operators.sequences import MACHINE_KEYS
from mastline.streaming.store import History
from mastline.streaming.tails import POSITION_COLUMN, StoredBatch, LookbackSpec
from mastline.tuning import HISTORY_BYTES
from tests.builders import tuned
from tests.compare import column

BATCH_ROWS = 5000


def count_scanned_rows(plan):
    """Count the rows output by the file scans of an executed plan, before any downstream filter."""
    node_type = plan.getClass().getSimpleName()
    if node_type == "FileSourceScanExec":
        return plan.metrics().apply("numOutputRows").value()
    if node_type == "AdaptiveSparkPlanExec":
        return count_scanned_rows(plan.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return count_scanned_rows(plan.plan())
    children = plan.children()
    return sum(
        count_scanned_rows(children.apply(index)) for index in range(children.size())
    )


def test_lookback_scan_size_does_not_grow_with_history(spark, tmp_path):
    for batch_id in range(40):
        positions = range(batch_id * BATCH_ROWS, (batch_id + 1) * BATCH_ROWS)
        (tmp_path / f"batch={batch_id}").mkdir()
        samples = pa.table(
            {
                "machine": ["m"] * BATCH_ROWS,
                "seq": positions,
                POSITION_COLUMN: positions,
            }
        )
        pq.write_table(samples, tmp_path / f"batch={batch_id}" / "part-0.parquet")

    def measure_lookback(batch_id):
        first_position = batch_id * BATCH_ROWS
        batch_df = spark.range(
            first_position, first_position + BATCH_ROWS, 1, 1
        ).selectExpr("'m' machine", "id seq", f"id {POSITION_COLUMN}")
        new_df, history = History(spark, str(tmp_path), POSITION_COLUMN).add(
            batch_df, batch_id, [POSITION_COLUMN]
        )
        lookback_plan = LookupTable.build(
            spark.sql(
                f"SELECT 'm' machine, {first_position - 3}L start, array(0L) landmarks"
            ),
            MACHINE_KEYS,
        )
        lookback_df = StoredBatch(
            batch_id, new_df, LookbackSpec({}), history, lookback_plan.table
        )._recalled(lookback_plan)
        return len(lookback_df.collect()), count_scanned_rows(
            lookback_df._jdf.queryExecution().executedPlan()
        )

    # Batches 8 and 40 read the previous batch from a compacted folder.
    assert [measure_lookback(batch_id) for batch_id in (1, 8, 39, 40)] == [
        (3, BATCH_ROWS)
    ] * 4


def make_history_snapshot(spark, folder, batches):
    """Write the batches, each given as a sequence of positions, and return the resulting history snapshot."""
    for batch_id, positions in enumerate(batches):
        (folder / f"batch={batch_id}").mkdir()
        pq.write_table(
            pa.table({POSITION_COLUMN: pa.array(positions, pa.int64())}),
            folder / f"batch={batch_id}" / "part-0.parquet",
        )
    return History(spark, str(folder), POSITION_COLUMN).add(
        spark.range(0).toDF(POSITION_COLUMN), len(batches)
    )[1]


def input_folders(df):
    return sorted({path.split("/")[-2] for path in df.inputFiles()})


def test_backfill_is_excluded_from_compaction_and_pruned_for_later_positions(
    spark, tmp_path
):
    history = make_history_snapshot(
        spark, tmp_path, [range(50_000), *([50_000 + offset] for offset in range(8))]
    )
    with tuned(spark, {HISTORY_BYTES.key: 20_000}):
        assert column(history.rows(), POSITION_COLUMN, POSITION_COLUMN) == list(
            range(50_008)
        )
    assert pq.read_table(tmp_path / "batches-0-7").num_rows == 7
    assert [
        input_folders(history.rows(position))
        for position in (49_999, 50_000, 50_007, 50_008)
    ] == [
        ["batch=0", "batch=8", "batches-0-7"],
        ["batch=8", "batches-0-7"],
        ["batch=8"],
        [],
    ]


def test_large_batch_lookup_handles_unordered_empty_and_null_position_batches(
    spark, tmp_path
):
    history = make_history_snapshot(
        spark, tmp_path, [[9], [], [None], [1, 7], [-3], [0], [2], [8]]
    )
    with tuned(spark, {HISTORY_BYTES.key: 0}):
        assert column(history.rows(), POSITION_COLUMN, POSITION_COLUMN) == [
            -3,
            0,
            1,
            2,
            7,
            8,
            9,
            None,
        ]
    assert input_folders(history.rows(7)) == ["batch=0", "batch=3", "batch=7"]
