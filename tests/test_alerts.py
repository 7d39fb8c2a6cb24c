"""Test streaming alerts against a full recomputation after every micro-batch. All input data is synthetic."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from mastline.settings import HeightCleaning, Polling, SafetyPolicy
from mastline.streaming.alerts import announce, raise_safety_alerts
from tests.builders import Inbox, dying_before, machine

POLICY = SafetyPolicy(
    overspeed_limit_rate=2.51, tall_move_limit_rate=1.51, toggle_limit=5.51
)
LIMITS = {"overspeed": 2.51, "tall_moving": 1.51, "height_toggles": 5.51}


def clean_valid_samples(samples, mode):
    """Return one machine's valid samples with cleaned heights, sorted by timestamp and sequence number."""
    valid = [
        sample for sample in samples if None not in (sample["ts"], sample["height"])
    ]
    heights = [sample["height"] for sample in valid]
    if mode == "scale":
        low = min(heights, default=0)
        high = max(heights, default=0)
        valid = [
            sample | {"height": (sample["height"] - low) / (high - low) * 6.7}
            for sample in valid
            if high > low
        ]
    cleaned = [
        sample
        for sample in valid
        if sample["speed"] is not None and (mode != "drop" or sample["height"] <= 6.7)
    ]
    return sorted(cleaned, key=lambda sample: (sample["ts"], sample["seq"]))


def running_rates(samples):
    counts = dict.fromkeys(LIMITS, 0)
    prev_state = None
    for sample in samples:
        is_raised = sample["height"] > 0.5
        state = (
            is_raised and sample["speed"] > 8,
            sample["height"] > 3.5 and sample["speed"] > 1,
            is_raised,
        )
        prev_state = prev_state or (False, False, is_raised)
        for kind, is_event in zip(
            LIMITS,
            (
                state[0] > prev_state[0],
                state[1] > prev_state[1],
                state[2] != prev_state[2],
            ),
        ):
            counts[kind] += is_event
        hours, prev_state = (
            max((sample["ts"] - samples[0]["ts"]).total_seconds() / 3600, 1),
            state,
        )
        yield (sample["ts"], sample["seq"]), {
            kind: count / hours for kind, count in counts.items()
        }


def expected_alerts(batches, mode):
    samples_by_machine = defaultdict(list)
    high_water_marks = {}
    over_limit = defaultdict(bool)
    for batch_id, batch in enumerate(batches):
        for sample in batch:
            samples_by_machine[sample["machine"]].append(sample)
        for name, samples in samples_by_machine.items():
            for sort_key, rates in running_rates(clean_valid_samples(samples, mode)):
                if sort_key >= high_water_marks.get(name, sort_key):
                    high_water_marks[name] = sort_key
                    for kind, rate in rates.items():
                        was_over_limit, over_limit[name, kind] = (
                            over_limit[name, kind],
                            rate >= LIMITS[kind],
                        )
                        if over_limit[name, kind] and not was_over_limit:
                            yield (name, kind, batch_id, sort_key[1]), rate


def make_edge_case_deliveries(seed):
    """Build four batches with late samples, duplicate timestamps, nulls and height ranges that widen over time."""
    rng = Random(seed)
    batches = [[] for _ in range(4)]
    for name in map(str, range(120)):
        elapsed = 0
        seconds = [
            (
                None
                if rng.random() < 0.03
                else (elapsed := elapsed + rng.choice([0, 60, 400, 900]))
            )
            for _ in range(48)
        ]
        constant_count = rng.choice([0, 0, 20, 48])
        heights = [1] * constant_count + rng.choices(
            [None, 0, 1, 4, 9], [2, 20, 10, 10, 1], k=48 - constant_count
        )
        speeds = rng.choices(
            [None, 0, 9], rng.choice([[1, 9, 9], [1, 9, 9], [9, 1, 1]]), k=48
        )
        late_probability = rng.choice([0, 0.05, 0.4])
        for i, sample in enumerate(
            machine(name, seconds, height=heights, speed=speeds)
        ):
            batches[
                min(i // 12 + (rng.random() < late_probability) * rng.randint(1, 3), 3)
            ].append(sample)
    return batches


def assert_alerts_match_reference(spark, tmp_path, mode, fatal_marker=None):
    inbox = Inbox(tmp_path, "telemetry")
    batches = make_edge_case_deliveries(mode)
    for batch in batches:
        inbox.deliver(batch)

    def poll():
        settings = {"polling": Polling(max_files=1), "cleaning": HeightCleaning(mode)}
        return raise_safety_alerts(
            spark, inbox.path, str(tmp_path / "store"), POLICY, **settings
        ).collect()

    if fatal_marker:
        with dying_before(fatal_marker, StreamingQueryException):
            poll()
    actual = poll()
    expected = dict(expected_alerts(batches, mode))
    assert len(actual) == len(expected) > 50
    assert {
        (row.machine, row.alert_kind, row.batch_id, row.seq): row.rate_per_hr
        for row in actual
    } == pytest.approx(expected)


@pytest.mark.parametrize("mode", ["drop", "scale"])
def test_incremental_alerts_match_full_recompute_after_failure(spark, tmp_path, mode):
    assert_alerts_match_reference(
        spark, tmp_path, mode, fatal_marker="machine_state/batch-000000000002"
    )


def test_alerts_match_reference_when_machines_are_split(spark, tmp_path, split):
    assert_alerts_match_reference(spark, tmp_path, "clip")


def test_alerts_beyond_line_limit_are_summarized_in_log(spark, caplog):
    columns = (
        "'m' machine",
        "'overspeed' alert_kind",
        "id seq",
        "timestamp_seconds(id) ts",
        "'Too fast' alert_text",
    )
    with caplog.at_level("INFO", "mastline"):
        announce(spark.range(5000).selectExpr(*columns), lines=1)
    assert caplog.messages == [
        "m at 1970-01-01 00:00:00+00:00: Too fast",
        "4999 more in the alerts table",
    ]
