"""Test the structure of the physical plans, which determines their cost on a large fleet."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mastline.operators import parts
from mastline.operators.carrying import label_carrying
from mastline.operators.height import clean_heights
from mastline.operators.load_health import load_anomalies, load_runs
from mastline.operators.lookup import LookupTable
from mastline.operators.parts import with_skew_partitions
from mastline.operators.ranking import with_global_rank, with_running_totals
from mastline.operators.safety import safety_summary
from mastline.operators.standardize import filter_forklifts, standardize
from mastline.queries.catalog import QUERIES
from mastline.queries.inputs import raw_folder, read_telemetry
from mastline.sources.buckets import save_bucketed
from mastline.sources.machine_csv import write_machine_csv
from mastline.sources.raw import filter_input_lines, parse_lines
from mastline.sources.samples import read_forklifts
from mastline.tuning import BROADCAST_BYTES, BUSY_ROWS, SMALL_INPUT_BYTES, SORT_ROWS
from tests.builders import make_fleet, machine, tuned, write_parquet
from tests.compare import assert_same_rows, column, records


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count(node, plan):
    return len(re.findall(rf"^\(\d+\) {node}\b", plan, re.MULTILINE))


@pytest.mark.parametrize("last_step", [label_carrying, load_anomalies, safety_summary])
def test_raw_pipeline_uses_one_shuffle_one_sort_and_no_python_udfs(
    spark, data_dir, plan_of, last_step
):
    samples = with_skew_partitions(
        parse_lines(filter_input_lines(raw_folder(spark, data_dir)))
    )
    plan = plan_of(last_step(clean_heights(filter_forklifts(standardize(samples)))))
    assert (count("Scan", plan), count("Exchange", plan), count("Sort", plan)) == (
        1,
        1,
        1,
    )
    assert "Python" not in plan


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, data_dir, plan_of):
    plan = plan_of(load_runs(read_telemetry(spark, data_dir)))
    assert (
        "ReadSchema: struct<machine:string,seq:bigint,load_value:double,ts:timestamp>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(ts)]" in plan


@pytest.fixture
def passes_of(spark, plan_of, monkeypatch):
    """Return a function that runs a job and captures the plan of each DataFrame it checkpoints, writes or returns."""

    def capture_plans(job):
        plans, dataframe_cls = [], type(spark.range(0))

        def with_plan_capture(action):
            return lambda df: plans.append(plan_of(df)) or action(df)

        with monkeypatch.context() as patch:
            patch.setattr(
                dataframe_cls, "checkpoint", with_plan_capture(dataframe_cls.checkpoint)
            )
            patch.setattr(
                dataframe_cls,
                "write",
                property(with_plan_capture(dataframe_cls.write.fget)),
            )
            result_df = job()
        return [*plans, plan_of(result_df)]

    return capture_plans


def test_partition_boundary_pass_rescans_only_the_skewed_machine(
    spark, tmp_path, passes_of, salted
):
    write_parquet(
        tmp_path / "telemetry.parquet",
        "telemetry",
        machine("hub", range(5000)) + machine("spare", range(9)),
    )
    with tuned(spark, {BUSY_ROWS.key: 1000}):
        boundary_plan, result_plan = passes_of(
            lambda: load_runs(read_telemetry(spark, str(tmp_path)))
        )
    skewed_scan, full_scan = re.findall(
        r"PushedFilters: .*", boundary_plan + result_plan
    )
    assert "machine," in skewed_scan and "machine," not in full_scan
    assert (
        count("ShuffledHashJoin", result_plan),
        count("BroadcastHashJoin", result_plan),
    ) == (1, 0)


@pytest.mark.parametrize(
    ("query", "totals"),
    [
        ("load_carrying_agreement", 1),
        ("carrying_label_changes", 3),
        ("safety_by_cleaning_mode", 1),
        ("carrying_config_sweep", 2),
    ],
)
def test_split_fleet_is_shuffled_once_and_skewed_machine_twice(
    spark, data_dir, passes_of, query, totals
):
    with tuned(spark, {BUSY_ROWS.key: 3000, "spark.sql.maxMetadataStringLength": 1000}):
        plans = [
            plan
            for plan in passes_of(lambda: QUERIES[query](spark, data_dir))
            if "telemetry.parquet" in plan
        ]
    *aggregate_plans, _, result_plan = plans
    assert [count("Scan parquet", plan) for plan in plans] == [1] * (totals + 2)
    assert [
        (count("Window", plan), count("Exchange", plan)) for plan in aggregate_plans
    ] == [(0, 1)] * totals
    (sample_shuffle,) = re.findall(
        r"Arguments: hashpartitioning\(.*_part.*", result_plan
    )
    assert "variant" not in sample_shuffle and count("Sort", result_plan) == 1


@pytest.fixture
def label_changes_of_a_cut_fleet(spark, data_dir):
    with tuned(spark, {BUSY_ROWS.key: 3000, "spark.sql.adaptive.enabled": False}):
        yield QUERIES["carrying_label_changes"](spark, data_dir)


def test_label_changes_codegen_stays_below_jit_method_size_limit(
    label_changes_of_a_cut_fleet, capsys
):
    label_changes_of_a_cut_fleet.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_label_changes_shuffles_exclude_height_and_pulse_timestamp(
    label_changes_of_a_cut_fleet, plan_of
):
    shuffles = re.findall(
        r"\) Exchange\nInput .*", plan_of(label_changes_of_a_cut_fleet)
    )
    assert shuffles and not any(
        "height" in columns or "pulse_ts" in columns for columns in shuffles
    )


@pytest.mark.parametrize(
    "query", ["standardize_raw_files", "annotate_carrying", "annotate_headered_files"]
)
def test_job_shuffles_samples_once_across_write_and_result(
    spark, awkward_dir, passes_of, query
):
    (window_plan,) = (
        plan
        for plan in passes_of(lambda: QUERIES[query](spark, awkward_dir))
        if count("Window", plan)
    )
    assert count("Exchange", window_plan) == 1


@pytest.fixture
def twenty_shares(spark):
    """Yield an evenly distributed fleet of 1,000 samples, with a target of about 50 rows per sort task."""
    with tuned(spark, {SMALL_INPUT_BYTES.key: 0, SORT_ROWS.key: 50}):
        yield make_fleet(
            spark, *(machine(f"m{index}", range(20)) for index in range(50))
        )


@pytest.mark.parametrize("ordered", [False, True])
def test_csv_write_task_count_scales_with_input_size(twenty_shares, tmp_path, ordered):
    samples = (
        parts.repartition_by_part(with_skew_partitions(twenty_shares))
        if ordered
        else twenty_shares
    )
    written_df = write_machine_csv(samples, str(tmp_path / "out"), ordered=ordered)
    rows_per_task = Counter()
    for file in tmp_path.rglob("part-*.csv"):
        rows_per_task[file.name.split("-")[1]] += len(file.read_text().splitlines()) - 1
    assert rows_per_task.total() == 1000 and max(rows_per_task.values()) < 200
    assert records(written_df, "machine", "seq") == records(
        twenty_shares, "machine", "seq"
    )


def test_bucket_count_scales_with_table_size_with_one_file_per_bucket(
    twenty_shares, tmp_path
):
    bucketed_df = save_bucketed(twenty_shares, str(tmp_path), "stage")
    buckets = [
        file.name.rpartition("_")[2] for file in tmp_path.rglob("part-*.parquet")
    ]
    assert len(buckets) == len(set(buckets)) > 10
    assert_same_rows(bucketed_df.drop(parts.PART), twenty_shares)


def test_skewed_machine_is_distributed_despite_few_shuffle_partitions(spark):
    machine_expr = "if(id % 6 = 0, 'hub', string(id % 500))"
    df = spark.range(12_000_000).selectExpr(
        f"{machine_expr} machine", "id seq", "timestamp(id) ts"
    )
    partition_sizes = (
        parts.repartition_in_order(with_skew_partitions(df))
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert max(size for _, size in partition_sizes) < 2_000_000


@pytest.mark.parametrize(
    ("limit", "join"), [(1 << 20, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
@pytest.mark.parametrize(("how", "rows_kept"), [("inner", 500), ("left", 1000)])
def test_lookup_table_is_broadcast_only_within_size_limit(
    spark, plan_of, limit, join, how, rows_kept
):
    df = spark.range(1000).selectExpr("string(id % 10) machine", "id * 100000 seq")
    lookup = LookupTable.build(
        spark.range(5).selectExpr("string(id) machine", "id * 2 fact"), ["machine"]
    )
    with tuned(spark, {BROADCAST_BYTES.key: limit}):
        joined_df = lookup.attach(df, "fact", how=how)
    plan = plan_of(joined_df)
    joined_rows = records(joined_df)
    assert count(join, plan) and ("_salt" in plan) == (join == "SortMergeJoin")
    assert len(joined_rows) == rows_kept
    assert all(
        row["fact"] == (2 * int(row["machine"]) if row["machine"] < "5" else None)
        for row in joined_rows
    )


def test_ranks_and_running_totals_continue_across_partitions(spark, plan_of):
    df = spark.range(1000).selectExpr("id * 7919 % 1000 AS value")
    with tuned(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        ranked_df = with_global_rank(df, F.desc("value"))
        totals_df = with_running_totals(df, "value", total="value")
    assert ranked_df.rdd.getNumPartitions() > 1
    assert "SinglePartition" not in plan_of(ranked_df) + plan_of(totals_df)
    assert column(ranked_df, "rank_no", "value") == list(range(1000, 0, -1))
    assert column(totals_df, "total", "value") == [
        value * (value + 1) // 2 for value in range(1000)
    ]


@pytest.mark.parametrize("busy_rows", [0, 3000], ids=["whole", "cut"])
def test_bucketed_table_skips_shuffle_and_skew_detection(
    spark, data_dir, tmp_path, plan_of, monkeypatch, busy_rows
):
    samples = read_telemetry(spark, data_dir)
    expected_df = label_carrying(samples)
    with tuned(spark, {BUSY_ROWS.key: busy_rows}):
        save_bucketed(samples, str(tmp_path / "it's 100%"), "stage")
    monkeypatch.setattr(parts, "_draw_cuts", None)
    bucketed_df = read_forklifts(spark, str(tmp_path / "it's 100%/stage"))
    assert parts.has_split_machines(bucketed_df) == bool(busy_rows)
    assert count("Exchange", plan_of(labelled_df := label_carrying(bucketed_df))) == 0
    assert_same_rows(labelled_df.drop(parts.PART), expected_df)
