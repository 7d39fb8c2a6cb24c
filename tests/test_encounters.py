"""Test close encounters against an all-pairs reference, using synthetic fleets where a spatial grid could miss pairs."""

import math
from collections import defaultdict
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F
from pytest import approx

from mastline.operators.movement import _find_contacts, close_encounters
from mastline.settings import ProximityThresholds
from mastline.tuning import CELL_ROWS
from tests.builders import make_fleet, machine, tuned
from tests.compare import records

DEGREES_PER_METRE = 180 / math.pi / 6_371_000


def random_machine_samples(rng, name, position_fn):
    latitudes, longitudes = map(list, zip(*(position_fn() for _ in range(120))))
    seconds = rng.choices(range(900), k=120)
    speeds = rng.choices([None, 0.0, 1.0, 2.0, 3.0], k=120)
    return machine(
        name, seconds, latitude=latitudes, longitude=longitudes, speed=speeds
    )


def distance_metres(left, right):
    angles = (
        (math.radians(row["latitude"]), math.radians(row["longitude"]))
        for row in (left, right)
    )
    points = [
        (math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat))
        for lat, lon in angles
    ]
    return 2 * 6_371_000 * math.asin(math.dist(*points) / 2)


def brute_force_encounters(samples):
    contacts = defaultdict(list)
    for left, right in combinations(sorted(samples, key=lambda row: row["machine"]), 2):
        speed = max(left["speed"] or 0, right["speed"] or 0)
        gap_seconds = abs((left["ts"] - right["ts"]).total_seconds())
        if (
            left["machine"] != right["machine"]
            and speed > 1
            and gap_seconds <= 5
            and distance_metres(left, right) <= 5
        ):
            contacts[left["machine"], right["machine"]].append(
                (min(left["ts"], right["ts"]), distance_metres(left, right), speed)
            )
    for pair, pair_contacts in sorted(contacts.items()):
        encounters = []
        for contact in sorted(pair_contacts):
            if (
                not encounters
                or (contact[0] - encounters[-1][-1][0]).total_seconds() > 60
            ):
                encounters.append([])
            encounters[-1].append(contact)
        for times, distances, speeds in (zip(*encounter) for encounter in encounters):
            yield *pair, times[0], times[-1], len(times), approx(
                min(distances), abs=1e-6
            ), max(speeds)


@pytest.mark.parametrize("cell_rows", [2, CELL_ROWS.default])
def test_encounters_match_brute_force(spark, cell_rows):
    rng = Random(3)
    position_fns = {
        "yard": lambda: (
            50 + rng.uniform(0, 60) * DEGREES_PER_METRE,
            8 + rng.uniform(0, 6) * DEGREES_PER_METRE,
        ),
        "date line": lambda: (
            rng.uniform(-8, 8) * DEGREES_PER_METRE,
            rng.choice([1, -1]) * (180 - rng.uniform(0, 8) * DEGREES_PER_METRE),
        ),
        "pole": lambda: (
            90 - rng.uniform(0, 9) * DEGREES_PER_METRE,
            rng.uniform(-180, 180),
        ),
    }
    samples = [
        row
        for site in position_fns
        for name in "aBc"
        for row in random_machine_samples(rng, f"{site} {name}", position_fns[site])
    ]
    samples += samples[::7]
    expected = list(brute_force_encounters(samples))
    with tuned(spark, {CELL_ROWS.key: cell_rows}):
        actual = records(
            close_encounters(make_fleet(spark, samples)),
            "machine_a",
            "machine_b",
            "start_ts",
        )
    assert len(expected) > 20
    assert [tuple(row.values()) for row in actual] == expected


def test_skewed_cell_with_identical_timestamps_is_split_across_tasks(spark):
    latitudes = [50 + step * DEGREES_PER_METRE / 1000 for step in range(300)]
    samples_df = make_fleet(
        spark,
        *(
            machine(name, [0] * 300, latitude=latitudes, longitude=8.0, speed=2)
            for name in "ab"
        ),
    )
    with tuned(spark, {CELL_ROWS.key: 50}):
        contacts_df = _find_contacts(samples_df, ProximityThresholds())
    partition_sizes = [
        count
        for _, count in contacts_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 300 * 300
        and max(partition_sizes) < sum(partition_sizes) / 2
    )
