"""Test each rule at, just below and just above its threshold. Each synthetic machine is named after its test case."""

from collections import defaultdict
from functools import partial
from itertools import accumulate

import pytest
from pytest import approx

from mastline.operators import (
    carrying,
    height,
    load_health,
    safety,
    standardize,
    timeline,
)
from mastline.queries.inputs import read_telemetry
from mastline.settings import (
    CarryingRule,
    HeightCleaning,
    LoadLimits,
    SafetyPolicy,
    Training,
)
from tests.builders import at, make_fleet, machine
from tests.compare import assert_same_rows, column, records

DAY = 86_400


def values_by_machine(df, column_name, *order_by):
    values = defaultdict(list)
    for row in records(df, "machine", *order_by):
        values[row["machine"]].append(row[column_name])
    return dict(values)


def pulses(name, *durations):
    """Build one sample per run, alternating loaded and unloaded for the given durations in seconds, and end unloaded."""
    loads = [1 - index % 2 for index in range(len(durations))]
    return machine(name, list(accumulate(durations, initial=0)), load_value=[*loads, 0])


def test_off_duty_compaction_and_vehicle_classification(spark):
    samples = make_fleet(
        spark,
        machine(
            "null ends a stretch", range(5), on_duty=[0, 0, None, 0, 0], height=0.0
        ),
        machine(
            "lift on a dropped row", range(3), on_duty=[1, 0, 0], height=[0.0, 0.0, 2.0]
        ),
        machine("negative height", range(3), height=[0.0, None, -0.1]),
        machine("untimed comes last", [None, 5, 1], on_duty=[0, 0, 1]),
    )
    standardized_df = standardize.standardize(samples)
    assert values_by_machine(standardized_df, "seq", "seq") == {
        "null ends a stretch": [1, 3, 4],
        "lift on a dropped row": [1, 2],
        "negative height": [1, 2, 3],
        "untimed comes last": [2, 3],
    }
    assert set(column(standardize.filter_forklifts(standardized_df), "machine")) == {
        "negative height",
        "untimed comes last",
    }


def test_lift_at_partition_start_counts_only_if_sample_survives_compaction(
    spark, split
):
    machines = [
        machine(
            f"{vehicle_type} {lift_index}",
            range(60),
            on_duty=on_duty,
            height=[float(i == lift_index) for i in range(60)],
        )
        for vehicle_type, on_duty in (("truck", [0] * 60), ("forklift", [1, 0] * 30))
        for lift_index in range(20, 30)
    ]
    types_by_machine = values_by_machine(
        standardize.standardize(make_fleet(spark, *machines)), "vehicle_type"
    )
    assert len(types_by_machine) == 20
    assert all(
        set(vehicle_types) == {name.split()[0]}
        for name, vehicle_types in types_by_machine.items()
    )


@pytest.mark.parametrize(
    "step",
    [
        standardize.standardize,
        partial(height.clean_heights, cleaning=HeightCleaning("clip")),
        partial(height.clean_heights, cleaning=HeightCleaning("drop")),
        carrying.label_carrying,
    ],
    ids=["standardize", "clip", "drop", "label"],
)
def test_step_is_idempotent(spark, awkward_dir, step):
    result_df = step(read_telemetry(spark, awkward_dir))
    assert_same_rows(step(result_df), result_df)


def test_source_bounds_default_to_per_machine_min_and_max(spark):
    samples = make_fleet(
        spark,
        machine("varied", range(2), height=[1.0, 2.0]),
        machine("flat", range(2), height=2.0),
    )

    def get_cleaned_heights(**bounds):
        return values_by_machine(
            height.clean_heights(samples, HeightCleaning(**bounds)), "height", "seq"
        )

    assert get_cleaned_heights() == {"varied": [0, 6.7]}
    assert get_cleaned_heights(source_min=0) == {
        "varied": [3.35, 6.7],
        "flat": [6.7, 6.7],
    }
    assert get_cleaned_heights(
        source_min=1.5, source_max=2.5, min_height=1, max_height=3
    ) == {"varied": [1, 2], "flat": [2, 2]}


def test_sample_durations_without_usable_median(spark):
    samples = make_fleet(
        spark,
        machine("alone", [0]),
        machine("tied", [0, 0, 0, 10]),
        machine("untimed", [None]),
    )
    assert values_by_machine(
        timeline.sample_durations(samples), "duration_s", "seq"
    ) == {"alone": [1], "tied": [0, 0, 10, 1]}


def test_height_sensor_trust(spark):
    cases = {(9, 9): False, (10, 10): True, (200, 10): True, (201, 10): False}
    machines = [
        machine(
            f"{loaded} {lifted}",
            range(loaded),
            load_value=1,
            height=[0.36] * lifted + [0.35] * (loaded - lifted),
        )
        for loaded, lifted in cases
    ]
    trusted_by_machine = values_by_machine(
        carrying.height_sensor_trust(make_fleet(spark, *machines)), "trusted"
    )
    assert trusted_by_machine == {
        f"{loaded} {lifted}": [trusted] for (loaded, lifted), trusted in cases.items()
    }


@pytest.mark.parametrize(
    ("max_speed", "expected"),
    [(7.2, [True, False, True, False]), (None, [True, True, True, False])],
)
def test_mark_candidates_applies_load_and_speed_thresholds(spark, max_speed, expected):
    samples = make_fleet(
        spark,
        machine("m", range(4), load_value=[1, 1, 1, 0.5], speed=[7.2, 7.3, None, 0]),
    )
    assert (
        column(
            carrying.mark_candidates(samples, CarryingRule(max_speed=max_speed)),
            "candidate",
            "seq",
        )
        == expected
    )


def test_debounce_rejects_short_pulses_before_filling_gaps(spark):
    samples = make_fleet(
        spark,
        pulses("at both limits", 45, 1, 45),
        pulses("gap too long", 45, 1.001, 45),
        pulses("pulse too short", 44.999, 1, 45),
        pulses("two halves", 30, 1, 30),
        pulses("no cascade", 50, 1, 5, 1, 50),
    )
    assert values_by_machine(
        carrying.debounce_verdicts(samples), "verdict", "run_no"
    ) == {
        "at both limits": ["kept", "bridged", "kept", "idle"],
        "gap too long": ["kept", "idle", "kept", "idle"],
        "pulse too short": ["rejected", "idle", "kept", "idle"],
        "two halves": ["rejected", "idle", "rejected", "idle"],
        "no cascade": ["kept", "idle", "rejected", "idle", "kept", "idle"],
    }


@pytest.mark.parametrize(("fill_gap", "bridged"), [(1, True), (0, False)])
def test_zero_fill_gap_does_not_fill_zero_length_gaps(spark, fill_gap, bridged):
    labelled_df = carrying.label_carrying(
        make_fleet(spark, pulses("m", 50, 0, 50)), CarryingRule(fill_gap=fill_gap)
    )
    assert column(labelled_df, "carrying", "seq") == [True, bridged, True, False]


def test_debounce_uses_full_duration_of_runs_spanning_partitions(spark, either_way):
    def make_dense_machine(name, first_pulse_samples):
        loads = [1] * first_pulse_samples + [0] * 10 + [1] * 450
        return machine(
            name, [index / 10 for index in range(len(loads))], load_value=loads
        )

    labelled_df = carrying.label_carrying(
        make_fleet(
            spark, make_dense_machine("45 s", 450), make_dense_machine("44.9 s", 449)
        )
    )
    assert values_by_machine(labelled_df, "carrying", "seq") == {
        "45 s": [True] * 910,
        "44.9 s": [False] * 459 + [True] * 450,
    }


@pytest.mark.parametrize("allow_off_duty", [False, True])
def test_labelling_preserves_off_duty_and_null_timestamp_rows(spark, allow_off_duty):
    samples = make_fleet(spark, machine("m", [0, 50, None], load_value=1, on_duty=0))
    labelled_df = carrying.label_carrying(
        samples, CarryingRule(allow_off_duty=allow_off_duty)
    )
    assert labelled_df.columns == samples.columns
    assert column(labelled_df, "carrying", "seq") == [
        allow_off_duty,
        allow_off_duty,
        False,
    ]


def test_load_metrics_count_short_runs_and_default_to_zero(spark):
    samples = make_fleet(
        spark,
        pulses("edge", 10, 5, 9.999),
        machine("never loaded", [0, 9]),
        machine("untimed", [None]),
    )
    edge, never_loaded, untimed = records(load_health.load_metrics(samples), "machine")
    assert (edge["load_segments"], edge["short_load_segments"]) == (2, 1)
    assert (
        never_loaded["duty_cycle"]
        == never_loaded["short_load_ratio"]
        == never_loaded["median_load_duration_s"]
        == 0
    )
    assert set(untimed.values()) == {"untimed", 0}


def test_limits_are_inclusive_and_appear_in_messages(spark):
    samples = make_fleet(
        spark,
        machine(
            "m",
            [0, 1200, 2400],
            load_value=[0, 1, 0],
            height=[0.0, 1.0, 0.0],
            speed=[0, 9, 0],
        ),
    )
    limits = LoadLimits(
        short_threshold=1201, short_ratio_limit=1, toggle_limit=2, fast_flip_limit=2.01
    )
    assert column(load_health.load_anomalies(samples, limits), "anomaly_reasons") == [
        ["short load ratio 100% >= 100%", "toggles/hour 2.00 >= 2.00"]
    ]
    policy = SafetyPolicy(overspeed_limit_rate=1, toggle_limit=2.01)
    assert column(
        safety.with_alerts(safety.safety_summary(samples, policy), policy), "alerts"
    ) == [["Overspeed w/raised forks 1.0/hr ≥ 1.0/hr"]]


def test_safety_thresholds_are_exclusive(spark):
    samples = make_fleet(
        spark,
        machine(
            "m",
            range(6),
            height=[0.5, 1, 0.51, 3.5, 4, 3.51],
            speed=[9, 8, 8.1, 2, 1, 1.1],
        ),
    )
    flags = records(safety.flag_conditions(samples), "seq")
    assert [row["seq"] for row in flags if row["overspeed"]] == [3]
    assert [row["seq"] for row in flags if row["tall_moving"]] == [6]


@pytest.mark.parametrize(
    ("settings", "values"),
    [
        (HeightCleaning, {"mode": "smooth"}),
        (HeightCleaning, {"min_height": 7}),
        (HeightCleaning, {"source_min": 2, "source_max": 2}),
        (Training, {"test_size": 1}),
        (Training, {"c": 0}),
        (Training, {"max_iter": 0}),
    ],
)
def test_invalid_settings_raise_value_error(settings, values):
    with pytest.raises(ValueError):
        settings(**values)
