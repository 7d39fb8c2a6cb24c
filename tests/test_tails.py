"""Test that incremental refreshes reread and rewrite few rows and still match batch results. All data is synthetic."""

from collections import Counter
from itertools import pairwise
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from mastline.operators.carrying import label_carrying
from mastline.operators.height import clean_heights
from mastline.queries import (
    carrying_sql,
    fleet_sql,
    ingestion_sql,
    load_sql,
    safety_sql,
)
from mastline.settings import CarryingRule, HeightCleaning, Polling
from mastline.sources.tables import from_records
from mastline.streaming import refresh
from mastline.streaming.store import KeyedTable, read_stored
from mastline.streaming.tails import StoredBatch
from mastline.tuning import SMALL_INPUT_BYTES
from tests.builders import (
    START,
    START_MS,
    Inbox,
    dying_before,
    make_fleet,
    machine,
    noting_scans,
    raw_line,
    tuned,
)
from tests.compare import assert_same_rows, column, records, run_sql

ONE_FILE_PER_BATCH = Polling(max_files=1)
JOBS = {
    "standardized": (refresh.refresh_standardized, ingestion_sql.STANDARDIZE_RAW_FILES),
    "carrying": (refresh.refresh_carrying, carrying_sql.SCALED_HEIGHTS_AND_LABELS),
    "load_anomalies": (refresh.refresh_load_anomalies, load_sql.LOAD_ANOMALY_STATUS),
    "daily_utilisation": (
        refresh.refresh_daily_utilisation,
        fleet_sql.LOAD_UTILISATION_DAILY,
    ),
    "safety_episodes": (refresh.refresh_safety_episodes, safety_sql.SAFETY_EPISODES),
}


def as_line(sample):
    offset_s = (sample["ts"] - START).total_seconds()
    reading_cols = ("height", "load_value", "on_duty", "speed")
    text = raw_line(offset_s, *map(sample.get, reading_cols))
    return sample | {
        "file_path": f"real_data/{sample['machine']}.csv",
        "line_text": text,
    }


def assert_matches_batch(spark, tmp_path, table, batches):
    (job, sql), inbox = JOBS[table], Inbox(
        tmp_path, "raw_lines" if table == "standardized" else "telemetry"
    )
    for samples in batches:
        inbox.deliver(list(map(as_line, samples)))
    assert_same_rows(
        job(spark, inbox.path, str(tmp_path / "store"), polling=ONE_FILE_PER_BATCH),
        run_sql(sql, tmp_path),
    )


@pytest.mark.parametrize("table", JOBS)
def test_in_order_batches_reread_and_rewrite_few_history_rows(
    spark, tmp_path, monkeypatch, table
):
    raised_flags = [i // 6 % 2 for i in range(20_036)]
    samples = machine(
        "m",
        range(0, 200_360, 10),
        height=[2.0 * flag for flag in raised_flags],
        load_value=raised_flags,
        speed=0,
    )
    samples = [
        sample | {"speed": 9.0 * (sample["seq"] % 24 == 0)} for sample in samples
    ]
    lookback_dfs = []
    read_lookback = StoredBatch._recalled
    monkeypatch.setattr(
        StoredBatch,
        "_recalled",
        lambda *args: lookback_dfs.append(read_lookback(*args)) or lookback_dfs[-1],
    )

    batches = [
        samples[:20_000],
        samples[20_000:20_012],
        samples[20_012:20_024],
        samples[20_024:],
    ]
    assert_matches_batch(spark, tmp_path, table, batches)
    write_counts = [
        pq.read_table(folder).num_rows
        for folder in sorted(tmp_path.glob(f"store/{table}/*/rows"))[1:]
    ]
    assert len(write_counts) == 3 and max(write_counts) <= 12 + 5
    assert len(lookback_dfs) == 3 and max(df.count() for df in lookback_dfs) <= 15


@pytest.mark.parametrize("table", JOBS)
def test_handles_mid_run_batch_boundaries_and_slightly_late_samples(
    spark, tmp_path, table
):
    rng = Random(table)
    batches = [[] for _ in range(6)]

    def generate_runs(values, resample_probability):
        value = rng.choice(values)
        return [
            value := (
                rng.choice(values) if rng.random() < resample_probability else value
            )
            for _ in range(60)
        ]

    for name in map(str, range(300)):
        offset_s, gaps = 86_000, rng.sample(
            [0, 0.5, 1, 1, 5, 9, 10, 22.5, 44, 45, 60, 90_000], 3
        )
        samples = machine(
            name,
            [offset_s := offset_s + rng.choice(gaps) for _ in range(60)],
            height=generate_runs(rng.choice([[0, 0.1, 4], [0] * 9 + [4]]), 0.6),
            load_value=generate_runs([0, 1, 1], 0.4),
            on_duty=generate_runs([0, 1, 1, 1], 0.3),
            speed=generate_runs([0, 0, 2, 9], 0.3),
        )
        for i, sample in enumerate(samples):
            batches[min(i // 10 + (rng.random() < 0.04) * rng.randint(1, 2), 5)].append(
                sample
            )
    assert_matches_batch(spark, tmp_path, table, batches)


def test_backfill_is_scanned_three_times_before_labelling(spark, tmp_path):
    samples = machine("m", range(0, 600, 10), height=[0.0, 2.0] * 30, load_value=1)
    with tuned(spark, {SMALL_INPUT_BYTES.key: 0}), noting_scans(
        "count", "toArrow", "checkpoint"
    ) as plans:
        assert_matches_batch(spark, tmp_path, "carrying", [samples])
    # One scan each for the height range, the landmarks and gaps, and the sensor reliability check.
    # The last plan belongs to the result.
    assert [plan.count("FileScan parquet") for plan in plans[:-1]] == [1, 1, 1]


def test_landmarks_and_gaps_skip_off_duty_samples_and_count_duplicates(
    spark, tmp_path, either_way
):
    seconds = [i // 2 * 10 for i in range(120)]
    duty_flags = [1, 1, 1, 0, None, 1, 1, 1] * 15
    samples = machine("m", seconds, height=[0.0, 2.0] * 60, on_duty=duty_flags)
    edge_cases = machine("m", [None, 5], 200, height=[9.0, None]) + machine(
        "off duty", [0, 1], height=[0, 1], on_duty=0
    )
    inbox = Inbox(tmp_path, "telemetry")
    store = str(tmp_path / "store")
    inbox.deliver(samples[:111] + edge_cases)
    inbox.deliver(samples[111:] + samples[-1:])
    actual = refresh.refresh_carrying(
        spark, inbox.path, store, polling=ONE_FILE_PER_BATCH
    )
    expected = label_carrying(
        clean_heights(make_fleet(spark, samples, edge_cases, samples[-1:]))
    )
    assert_same_rows(actual, expected.select(actual.columns))
    assert actual.count() == 123

    state, off_duty_state = records(
        read_stored(spark, store, "machine_state"), "machine"
    )
    on_duty_seconds = [
        second for second, on_duty in zip(seconds, duty_flags) if on_duty
    ] + seconds[-1:]
    assert dict(state["gaps"]) == Counter(
        (later - earlier) * 10**6 for earlier, later in pairwise(on_duty_seconds)
    )
    landmark_seconds = {
        (ts_us // 1000 - START_MS) // 1000 for ts_us in state["landmarks"]
    }
    assert {0, 590} <= landmark_seconds and {
        second % 40 for second in landmark_seconds
    } == {0, 30}
    assert not off_duty_state["landmarks"] and not off_duty_state["gaps"]


def raw_sample(name, seq, has_timestamp, height, duty):
    text = (
        raw_line(seq, height, duty=duty)
        if has_timestamp
        else f"007;{height};0;{duty};n/a;50.0;8.0;0"
    )
    return {
        "file_path": f"real_data/{name}.csv",
        "seq": seq,
        "line_text": text,
        "commit_no": 1,
    }


def assert_standardized_matches_batch(spark, tmp_path, batches):
    inbox = Inbox(tmp_path, "raw_lines")
    for lines in batches:
        inbox.deliver(lines)
    actual = refresh.refresh_standardized(
        spark, inbox.path, str(tmp_path / "store"), polling=ONE_FILE_PER_BATCH
    )
    assert_same_rows(actual, run_sql(ingestion_sql.STANDARDIZE_RAW_FILES, tmp_path))
    assert (
        read_stored(spark, str(tmp_path / "store"), "standardized").columns
        == actual.columns
    )


def test_null_timestamp_samples_are_not_reread_or_rewritten(
    spark, tmp_path, monkeypatch
):
    lookback_dfs = []
    read_lookback = StoredBatch._recalled
    monkeypatch.setattr(
        StoredBatch,
        "_recalled",
        lambda *args: lookback_dfs.append(read_lookback(*args)) or lookback_dfs[-1],
    )

    def make_lines(seqs):
        half_timestamped = [
            raw_sample("half", seq, seq % 2, 2, seq // 6 % 2) for seq in seqs
        ]
        return half_timestamped + [
            raw_sample("no clock", seq, False, 0, seq // 6 % 2) for seq in seqs
        ]

    assert_standardized_matches_batch(
        spark,
        tmp_path,
        map(make_lines, [range(6000), range(6000, 6004), range(6004, 6008)]),
    )
    assert [df.count() for df in lookback_dfs] == [1, 1]
    write_counts = [
        pq.read_table(folder).num_rows
        for folder in sorted(tmp_path.glob("store/standardized/*/rows"))[1:]
    ]
    assert max(write_counts) <= 8 + 2


def test_vehicle_classification_handles_null_timestamps_in_any_arrival_order(
    spark, tmp_path
):
    rng, batches = Random(4), [[] for _ in range(4)]
    for name in range(600):
        timestamp_rate = rng.choice([0, 0.3, 0.8])
        out_of_order_rate = rng.choice([0, 0, 0.2])
        for seq in range(12):
            sample = raw_sample(
                name,
                seq,
                rng.random() < timestamp_rate,
                int(rng.random() < 0.15),
                rng.choice([0, 0, 1]),
            )
            batches[
                rng.randrange(4) if rng.random() < out_of_order_rate else seq // 3
            ].append(sample)
    assert_standardized_matches_batch(spark, tmp_path, batches)


def test_store_rejects_mismatched_settings_and_jobs(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    folders = str(tmp_path / "inbox"), str(tmp_path / "store")
    refresh.refresh_carrying(spark, *folders, rule=CarryingRule(min_duration=30))
    refresh.refresh_carrying(spark, *folders, rule=CarryingRule(min_duration=30.0))
    with pytest.raises(ValueError, match="filled with CarryingRule.min_duration = 30;"):
        refresh.refresh_carrying(spark, *folders)
    with pytest.raises(ValueError, match="new store"):
        refresh.refresh_daily_utilisation(spark, *folders)


@pytest.mark.parametrize(
    "cleaning",
    [HeightCleaning("drop"), HeightCleaning(source_min=0.5)],
    ids=["drop", "floor"],
)
def test_recovers_from_failure_between_table_and_state_writes_with_custom_settings(
    spark, tmp_path, cleaning
):
    rng = Random(1)
    rule = CarryingRule(min_duration=6, fill_gap=3, allow_off_duty=True)
    machines = [
        machine(
            str(name),
            range(0, 80, 2),
            height=rng.choices([0, 1, 9], k=40),
            load_value=rng.choices([0, 1], k=40),
        )
        for name in range(40)
    ]
    inbox = Inbox(tmp_path, "telemetry")
    store = str(tmp_path / "store")
    for start in (0, 14, 28):
        inbox.deliver(
            [sample for samples in machines for sample in samples[start : start + 14]]
        )
    with dying_before("machine_state/batch-000000000001", StreamingQueryException):
        refresh.refresh_carrying(
            spark, inbox.path, store, cleaning, rule, ONE_FILE_PER_BATCH
        )
    actual = refresh.refresh_carrying(
        spark, inbox.path, store, cleaning, rule, ONE_FILE_PER_BATCH
    )
    expected = label_carrying(
        clean_heights(make_fleet(spark, *machines), cleaning), rule
    )
    assert_same_rows(actual, expected.select(actual.columns))


def test_small_updates_are_compacted_without_rewriting_large_table(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        "key string, id bigint, batch int",
        ("key",),
        compact_after=2,
        along="id",
    )
    table.replace(0, spark.range(50_000).selectExpr("'m' key", "id", "0 batch"))
    for batch_id, since in enumerate([49_998, 50_000, 49_999, 50_001], 1):
        updates_df = spark.range(since, since + 3, numPartitions=1).selectExpr(
            "'m' key", "id", f"{batch_id} batch"
        )
        table.replace(
            batch_id,
            updates_df,
            from_records(
                spark, [{"key": "m", "since": since}], "key string, since bigint"
            ),
        )
    assert column(table.read().where("id >= 49997"), "batch", "id") == [
        0,
        1,
        3,
        3,
        4,
        4,
        4,
    ]
    assert [folder[-1] for folder in table.superseded_folders()] == ["1", "2", "3"]
