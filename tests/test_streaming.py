"""Test streaming jobs across micro-batches, with late data, restarts and failures. All data is synthetic."""

import json
import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from mastline import files
from mastline.ml.classifier import Classifier, ModelRegistry
from mastline.ml.features import Scaling
from mastline.queries import (
    carrying_sql,
    fleet_sql,
    ingestion_sql,
    live_sql,
    load_sql,
    safety_sql,
)
from mastline.settings import HeightCleaning, Polling, SafetyPolicy
from mastline.sources.tables import from_records
from mastline.streaming import alerts, ingest, monitoring, refresh
from mastline.streaming.store import History, KeyedTable, read_stored
from tests.builders import Inbox, snapshot_folder, machine, raw_line, working_day_lines
from tests.compare import assert_same_rows, column, records, run_sql

HOUR = 3600


def drop_last_commit(store):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(store) / "checkpoint" / "commits"
    last_commit = max(
        (path for path in commits_dir.iterdir() if path.name.isdigit()),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def raw_rows(name, lines, commit_no, first_seq=1):
    path = f"real_data/{name}.csv"
    return [
        {"file_path": path, "seq": seq, "line_text": text, "commit_no": commit_no}
        for seq, text in enumerate(lines, first_seq)
    ]


def commit_row(commit_no):
    return {"commit_no": commit_no, "commit_id": f"c{commit_no}"}


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (ingest.ingest_raw, "raw_lines", ingestion_sql.RAW_SAMPLES_WITH_COMMITS),
        (
            refresh.refresh_standardized,
            "raw_lines",
            ingestion_sql.STANDARDIZE_RAW_FILES,
        ),
        (refresh.refresh_carrying, "telemetry", carrying_sql.SCALED_HEIGHTS_AND_LABELS),
        (refresh.refresh_load_anomalies, "telemetry", load_sql.LOAD_ANOMALY_STATUS),
        (
            refresh.refresh_daily_utilisation,
            "telemetry",
            fleet_sql.LOAD_UTILISATION_DAILY,
        ),
        (refresh.refresh_safety_episodes, "telemetry", safety_sql.SAFETY_EPISODES),
        (monitoring.count_hourly_safety, "telemetry", live_sql.HOURLY_SAFETY_COUNTS),
        (monitoring.track_machine_status, "telemetry", live_sql.MACHINE_STATUS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stream_matches_batch_with_late_rows_and_replay(
    spark, awkward_dir, tmp_path, job, table, sql
):
    key = "machine" if table == "telemetry" else "file_path"
    rows = pq.read_table(f"{awkward_dir}/{table}.parquet").sort_by(key).to_pylist()
    # The first machines arrive complete in batch 0. Other rows go to random batches, so most of them arrive late.
    rng = random.Random(6)
    batch_ids = [
        0 if index < len(rows) // 4 else rng.randrange(3) for index in range(len(rows))
    ]
    first, second, third = (
        [row for row, batch_id in zip(rows, batch_ids) if batch_id == i]
        for i in range(3)
    )
    inbox = Inbox(tmp_path, table)
    store = str(tmp_path / "store")

    inbox.deliver(first)
    inbox.deliver(second)
    assert_same_rows(
        job(spark, inbox.path, store, polling=Polling(max_files=1)),
        run_sql(sql, tmp_path),
    )
    drop_last_commit(store)
    inbox.deliver(third)
    assert_same_rows(job(spark, inbox.path, store), run_sql(sql, awkward_dir))

    snapshot = snapshot_folder(store)
    job(spark, inbox.path, store)
    assert snapshot_folder(store) == snapshot


def test_stream_matches_batch_with_skewed_machines(spark, awkward_dir, tmp_path, split):
    result = refresh.refresh_load_anomalies(
        spark, f"{awkward_dir}/telemetry.parquet", str(tmp_path)
    )
    assert_same_rows(result, run_sql(load_sql.LOAD_ANOMALY_STATUS, awkward_dir))


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (refresh.refresh_safety_episodes, safety_sql.SAFETY_EPISODES),
        (monitoring.count_hourly_safety, live_sql.HOURLY_SAFETY_COUNTS),
    ],
    ids=["episodes", "hourly counts"],
)
def test_stream_matches_batch_with_too_many_keys_to_broadcast(
    spark, awkward_dir, tmp_path, salted, job, sql
):
    rows = pq.read_table(f"{awkward_dir}/telemetry.parquet").to_pylist()
    inbox = Inbox(tmp_path, "telemetry")
    inbox.deliver(rows[300:])
    inbox.deliver(rows[:300])
    result = job(
        spark, inbox.path, str(tmp_path / "store"), polling=Polling(max_files=1)
    )
    assert_same_rows(result, run_sql(sql, awkward_dir))


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (
            refresh.refresh_daily_utilisation,
            "daily_utilisation",
            fleet_sql.LOAD_UTILISATION_DAILY,
        ),
        (
            monitoring.count_hourly_safety,
            "hourly_safety",
            live_sql.HOURLY_SAFETY_COUNTS,
        ),
        (monitoring.track_machine_status, "machine_status", live_sql.MACHINE_STATUS),
    ],
    ids=["utilisation", "hourly counts", "status"],
)
def test_uncommitted_batch_is_invisible_and_written_once_on_retry(
    spark, tmp_path, monkeypatch, job, table, sql
):
    inbox = Inbox(tmp_path, "telemetry")
    store = str(tmp_path / "store")
    write_json = files.write_json

    def fail_before_commit_marker(spark, path, value):
        if f"/{table}/" in path:
            raise OSError("made-up failure")
        write_json(spark, path, value)

    inbox.deliver(machine("m", [0, 20, 40], load_value=1))
    committed_rows = records(job(spark, inbox.path, store))
    inbox.deliver(machine("m", [10], first_seq=4))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "write_json", fail_before_commit_marker)
        job(spark, inbox.path, store)
    assert records(read_stored(spark, store, table)) == committed_rows
    assert_same_rows(job(spark, inbox.path, store), run_sql(sql, tmp_path))


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (
            refresh.refresh_daily_utilisation,
            "daily_utilisation",
            fleet_sql.LOAD_UTILISATION_DAILY,
        ),
        (
            refresh.refresh_safety_episodes,
            "safety_episodes",
            safety_sql.SAFETY_EPISODES,
        ),
    ],
    ids=["days", "episodes"],
)
def test_in_order_sample_rewrites_only_its_day_and_episode(
    spark, tmp_path, job, table, sql
):
    inbox = Inbox(tmp_path, "telemetry")
    store = tmp_path / "store"
    machines = [
        machine(name, range(0, 122 * HOUR, HOUR), speed=[0, 9, 9] * 40 + [9, 9])
        for name in "ab"
    ]
    inbox.deliver([sample for samples in machines for sample in samples[:-1]])
    inbox.deliver([samples[-1] for samples in machines])
    assert_same_rows(
        job(spark, inbox.path, str(store), polling=Polling(max_files=1)),
        run_sql(sql, tmp_path),
    )
    (rows_dir,) = store.glob(f"{table}/batch-*1/rows")
    assert sorted(pq.read_table(rows_dir)["machine"].to_pylist()) == ["a", "b"]


def test_history_compaction_limits_folders_read(spark, tmp_path):
    history = History(spark, str(tmp_path))
    folder_counts = []
    for batch_id in [*range(17), *range(16, 41)]:
        previous_df = history.add(
            spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id
        )[1].rows()
        folder_counts.append(
            len({path.rpartition("/")[0] for path in previous_df.inputFiles()})
        )
    assert (max(folder_counts), folder_counts[-1]) == (11, 5)
    assert column(previous_df, "id", "id") == list(range(40))


def test_late_line_reclassifies_only_the_affected_vehicle(spark, tmp_path):
    inbox = Inbox(tmp_path, "raw_lines")
    store = tmp_path / "store"
    inbox.deliver(
        raw_rows("m", [raw_line(9, height=2, duty=0)], 1)
        + raw_rows("other", [raw_line(0)], 1)
    )
    assert set(
        column(
            refresh.refresh_standardized(spark, inbox.path, str(store)), "vehicle_type"
        )
    ) == {"forklift"}

    inbox.deliver(raw_rows("m", [raw_line(0, height=0, duty=0)], 2, first_seq=2))
    result = refresh.refresh_standardized(spark, inbox.path, str(store)).select(
        "machine", "seq", "vehicle_type"
    )
    assert sorted(result.collect()) == [("m", 2, "truck"), ("other", 1, "forklift")]
    assert_same_rows(
        read_stored(spark, str(store), "standardized").select(result.columns), result
    )
    assert [path.name for path in store.glob("standardized/batch-*1/rows/*=*")] == [
        "vehicle_type=truck"
    ]
    assert "line_text" not in pq.read_table(store / "history").schema.names


def test_polling_stream_output_is_readable_while_running(spark, tmp_path):
    inbox = Inbox(tmp_path, "telemetry")
    store = str(tmp_path / "store")
    inbox.deliver(machine("m", [0]))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            monitoring.track_machine_status,
            spark,
            inbox.path,
            store,
            polling=Polling(poll_seconds=1),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            inbox.deliver(machine("m", [1], first_seq=2))
            # The first call may return after a trigger that started before the new file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert column(
                read_stored(spark, store, "machine_status"), "sample_count"
            ) == [2]
        finally:
            query.stop()


def test_keyed_table_replaces_deletes_and_compacts(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key string, value bigint", ("key",), compact_after=2
    )

    def replace_and_read(batch_id, rows, keys):
        df = from_records(
            spark, [{"key": key, "value": value} for key, value in rows], table.schema
        )
        table.replace(
            batch_id,
            df,
            from_records(spark, [{"key": key} for key in keys], "key string"),
        )
        return sorted(table.read().collect())

    assert table.read().count() == 0
    assert replace_and_read(0, [("a", 1), ("a", 2), ("b", 1), ("c", 1)], "abc") == [
        ("a", 1),
        ("a", 2),
        ("b", 1),
        ("c", 1),
    ]
    assert replace_and_read(1, [("a", 3)], "ab") == [("a", 3), ("c", 1)]
    assert replace_and_read(1, [("a", 9)], "a") == [("a", 3), ("c", 1)]
    assert table.superseded_folders() == []
    assert replace_and_read(2, [("b", 4)], "b") == [("a", 3), ("b", 4), ("c", 1)]
    assert len(table.superseded_folders()) == 2
    assert replace_and_read(3, [], "c") == [("a", 3), ("b", 4)]


def test_each_commit_starts_one_run_in_order_despite_failure(spark, tmp_path):
    lines = Inbox(tmp_path, "raw_lines")
    commits = Inbox(tmp_path, "data_commits")
    store = str(tmp_path / "store")
    started_runs = []

    def poll(start_run=lambda entry: started_runs.append(entry.run_key)):
        return ingest.record_commit_runs(
            spark, lines.path, commits.path, store, start_run=start_run
        )

    lines.deliver(raw_rows("a", ["x", ""], 1) + raw_rows("b", ["x"], 2))
    commits.deliver([commit_row(2), commit_row(1), commit_row(2)])
    poll()
    lines.deliver(raw_rows("a", ["x"], 3, first_seq=3) + raw_rows("c", ["x"], 4))
    commits.deliver([commit_row(5), commit_row(2), commit_row(4)])
    with pytest.raises(StreamingQueryException):
        poll(start_run=lambda entry: 1 / 0)
    poll()
    drop_last_commit(store)
    assert_same_rows(poll(), run_sql(ingestion_sql.COMMIT_LEDGER, tmp_path))
    assert started_runs == ["c1", "c2", "c4", "c5"]


def test_training_uses_data_as_of_each_commit(spark, tmp_path):
    lines = Inbox(tmp_path, "raw_lines")
    commits = Inbox(tmp_path, "data_commits")
    lines.deliver(
        raw_rows("a", working_day_lines(), 2) + raw_rows("b", working_day_lines(), 3)
    )
    commits.deliver([commit_row(1), commit_row(2)])
    assert (
        ingest.train_per_commit(
            spark, lines.path, commits.path, str(tmp_path / "store")
        ).count()
        == 2
    )
    (report,) = (
        json.loads(path.read_text())
        for path in tmp_path.glob("store/runs/metrics/c*.json")
    )
    assert (report["version"], report["data_version"], report["row_count"]) == (
        "c2",
        "c2",
        60,
    )


def test_retraining_keeps_all_versions_and_skips_single_class_data(spark, tmp_path):
    lines = Inbox(tmp_path, "raw_lines")
    commits = Inbox(tmp_path, "data_commits")
    store = tmp_path / "store"
    commits.deliver([commit_row(commit_no) for commit_no in (1, 2, 3, 4)])
    lines.deliver(raw_rows("a", working_day_lines()[:6], 1))
    lines.deliver(raw_rows("a", working_day_lines()[6:], 2, first_seq=7))
    lines.deliver(raw_rows("b", working_day_lines(), 3))

    def retrain():
        one_file_per_batch = Polling(max_files=1)
        return records(
            ingest.retrain_on_arrival(
                spark, lines.path, commits.path, str(store), polling=one_file_per_batch
            )
        )

    (latest_run,) = retrain()
    assert (
        latest_run["data_version"],
        latest_run["row_count"],
        latest_run["test_size"],
    ) == ("c4", 120, 24)
    reports = [
        json.loads(path.read_text())
        for path in sorted(store.glob("runs/metrics/run-*.json"))
    ]
    assert [(report["data_version"], report["row_count"]) for report in reports] == [
        ("c2", 60),
        ("c4", 120),
    ]
    assert len(list(store.glob("runs/models/*/model.json"))) == 2

    snapshot = snapshot_folder(store / "runs")
    drop_last_commit(store)
    assert retrain() == [latest_run]
    assert snapshot_folder(store / "runs") == snapshot


def test_replay_does_not_duplicate_predictions(spark, tmp_path):
    models_dir = str(tmp_path / "models")
    inbox = Inbox(tmp_path, "telemetry")
    store = str(tmp_path / "store")
    ModelRegistry(spark, models_dir).save(
        Classifier(Scaling((0.0,) * 4, (1.0,) * 4), (0.0, 2.0, 0.0, 0.0), -1.0), "v1"
    )
    inbox.deliver(machine("m", [5, None], load_value=[1, None]))
    monitoring.score_arrivals(spark, inbox.path, store, models_dir, "v1")
    drop_last_commit(store)
    inbox.deliver(machine("m", [0], first_seq=3, load_value=1))
    assert column(
        monitoring.score_arrivals(spark, inbox.path, store, models_dir, "v1"),
        "prediction",
        "seq",
    ) == [1, 0, 1]
    assert read_stored(spark, store, "predictions").count() == 3


def test_alert_is_raised_once_per_limit_crossing_across_restarts(spark, tmp_path):
    inbox = Inbox(tmp_path, "telemetry")
    store = str(tmp_path / "store")
    notified = []

    def poll():
        def notify(new_alerts_df):
            notified.extend(new_alerts_df.select("machine", "seq").collect())

        policy = SafetyPolicy(overspeed_limit_rate=2)
        return alerts.raise_safety_alerts(
            spark, inbox.path, store, policy, notify=notify
        )

    inbox.deliver(
        machine("m", range(4), speed=[9, 0, 9, 0])
        + machine("late", [0, 10, 30], speed=[9, 0, 0])
    )
    assert column(poll(), "alert_text") == ["Overspeed w/raised forks 2.0/hr ≥ 2.0/hr"]

    # One machine stays over the limit, drops below it after two hours without events, then crosses it again.
    # The other machine's episode arrives late.
    drop_last_commit(store)
    next_samples = machine(
        "m", [5, 6, 2 * HOUR - 1, 2 * HOUR], first_seq=5, speed=[9, 0, 0, 9]
    )
    inbox.deliver(next_samples + machine("late", [20], first_seq=4, speed=9))
    logged = poll().select("machine", "seq").collect()
    assert sorted(logged) == sorted(notified) == [("late", 3), ("m", 3), ("m", 8)]


def test_sensors_in_counts_and_metres_raise_same_alerts_as_range_is_learned(
    spark, tmp_path, caplog
):
    inbox = Inbox(tmp_path, "telemetry")
    store = str(tmp_path / "store")
    policy = SafetyPolicy(tall_move_limit_rate=2)

    def poll(start, heights_m):
        for name, heights in {
            "metres": heights_m,
            "counts": [900 + 400 * height for height in heights_m],
        }.items():
            inbox.deliver(
                machine(
                    name,
                    range(start, start + len(heights_m)),
                    start,
                    height=heights,
                    speed=2,
                )
            )
        alerts_df = alerts.raise_safety_alerts(
            spark, inbox.path, store, policy, cleaning=HeightCleaning("scale")
        )
        return sorted(alerts_df.select("machine", "seq").collect())

    # The 1 m lift is scaled to a tall lift only until a 6 m lift is seen, so the second 6 m lift is the second event.
    with caplog.at_level("INFO", "mastline"):
        assert poll(1, [0, 1, 0]) == []
        drop_last_commit(store)
        assert poll(4, [6, 0, 6, 0, 6]) == [("counts", 6), ("metres", 6)]
    assert sorted(
        record.message for record in caplog.records if record.name == alerts.__name__
    ) == [
        f"{name} at 2024-01-01 00:00:06+00:00: Tall lift while moving 2.0/hr ≥ 2.0/hr"
        for name in ("counts", "metres")
    ]


def reference_limit_crossings(samples, policy):
    """Yield the limit crossings in one machine's time-ordered samples, computing rates over at least an hour."""
    limits = (
        policy.overspeed_limit_rate,
        policy.tall_move_limit_rate,
        policy.toggle_limit,
    )
    counts = [0, 0, 0]
    over_limit = [False] * 3
    previous = None
    for sample in samples:
        raised = sample["height"] > 0.5
        current = (
            raised and sample["speed"] > 8,
            sample["height"] > 3.5 and sample["speed"] > 1,
            raised,
        )
        previous = previous or (False, False, raised)
        events = (
            current[0] and not previous[0],
            current[1] and not previous[1],
            current[2] != previous[2],
        )
        seconds = max((sample["ts"] - samples[0]["ts"]).total_seconds(), HOUR)
        for index, kind in enumerate(("overspeed", "tall_moving", "height_toggles")):
            counts[index] += events[index]
            was_over_limit, over_limit[index] = (
                over_limit[index],
                counts[index] * HOUR / seconds >= limits[index],
            )
            if over_limit[index] and not was_over_limit:
                yield sample["machine"], kind, sample["seq"]
        previous = current


def test_alerts_for_in_order_samples_do_not_depend_on_batching(spark, tmp_path):
    rng = random.Random(8)
    policy = SafetyPolicy(
        overspeed_limit_rate=2.5, tall_move_limit_rate=2, toggle_limit=7
    )
    seconds = range(0, 36_000, 240)
    machines = [
        machine(
            name,
            seconds,
            height=rng.choices([0, 0, 1, 4], k=150),
            speed=rng.choices([0, 9], k=150),
        )
        for name in "abcdef"
    ]
    inbox = Inbox(tmp_path, "telemetry")
    for start in (0, 50, 100):
        inbox.deliver(
            [sample for samples in machines for sample in samples[start : start + 50]]
        )
    alerts_df = alerts.raise_safety_alerts(
        spark, inbox.path, str(tmp_path / "store"), policy, polling=Polling(max_files=1)
    )
    expected = [
        crossing
        for samples in machines
        for crossing in reference_limit_crossings(samples, policy)
    ]
    assert len(expected) > 3 * len(machines)
    assert sorted(alerts_df.select("machine", "alert_kind", "seq").collect()) == sorted(
        expected
    )
