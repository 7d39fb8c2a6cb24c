"""Generate a synthetic dataset dense in edge cases. Its invalid values and malformed lines are invented for the tests.

Readings fall on and around every threshold, gaps add up to exactly the duration limits, and there are
tied, constant, null and pre-1970 timestamps.
"""

from __future__ import annotations

import math
import random
from dataclasses import asdict
from pathlib import Path

from mastline.settings import CarryingRule, HeightCleaning, SafetyPolicy
from tests.builders import HEADER, START, START_MS, at, machine, write_parquet

_MISSING_READINGS = [None, math.nan, math.inf, -math.inf]
_READINGS = {
    "height": [
        0.0,
        0.2,
        0.35,
        0.36,
        0.5,
        0.51,
        1.0,
        2.0,
        2.5,
        3.5,
        3.6,
        4.0,
        6.7,
        6.8,
        -0.1,
    ],
    "load_value": [0.0, 0.0, 0.0, 1.0, 1.0, 1.0, 1.0, 0.5, 0.7, -1.0],
    "on_duty": [1.0, 1.0, 1.0, 1.0, 1.0, 2.0, 0.0, 0.0, -1.0],
    "speed": [0.0, 0.0, 0.0, 0.2, 0.3, 1.0, 1.1, 3.0, 7.2, 7.3, 8.0, 9.0],
}
_GAPS = [0, 0, 0.5, 0.5, 1, 1, 1.001, 5, 9, 10, 15, 22.5, 44, 45, 60]
_MACHINE_NAMES = [
    "a",
    "A",
    "a b.c",
    "stapler-ü",
    "x_forklift_y",
    "50% =:+",
    "007",
    "𝔷",
    "ｚ",
]
_MALFORMED_CELLS = [
    "",
    " ",
    "n/a",
    "nan",
    "-inf",
    "1d",
    "2f",
    "1e999",
    "0x1p3",
    "1_0",
    "１",
    "-",
    "1.2.3",
    " +.5e1\t",
    "3.",
]
_MALFORMED_LINES = [
    "",
    " \t",
    ";;;",
    " ",
    "x" * 5000,
    "FFFID;Height;Load",
    "1;2;1;0;1704067200000000;1;1;1;9;9",
]


def write_edge_case_fleet(folder: Path) -> None:
    rng = random.Random(11)
    tables = {
        "telemetry": make_edge_case_samples(rng),
        "labelled_samples": make_edge_case_samples(rng),
        "raw_lines": _raw_lines(rng),
        "headered_lines": _headered_lines(rng),
        "data_commits": _commits(),
        "run_configs": _run_configs(),
        "safety_policies": _policies(),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_parquet(folder / f"{name}.parquet", name, rows)


def make_edge_case_samples(rng: random.Random) -> list[dict]:
    machines = [
        _random_machine_samples(
            rng, name, _random_times(rng, 140, rng.choice([0, 86_000, 2_600_000]))
        )
        for name in _MACHINE_NAMES
    ]
    machines += [
        _random_machine_samples(
            rng, "before 1970", _random_times(rng, 80, -START_MS / 1000 - 90_000)
        ),
        _random_machine_samples(rng, "one busy hour", list(range(0, 3600, 20))),
        _random_machine_samples(rng, "stuck clock", [5.0] * 70 + [50.0]),
        _random_machine_samples(rng, "no clock", [None] * 60),
        _random_machine_samples(rng, "one sample", [3.0]),
        _random_machine_samples(rng, "two samples", [0.0, 0.001], load_value=1.0),
        _random_machine_samples(
            rng, "flat mast", _random_times(rng, 60, 0), height=2.0
        ),
        _random_machine_samples(rng, "no mast", _random_times(rng, 60, 0), height=None),
        _random_machine_samples(
            rng, "always loaded", _random_times(rng, 60, 0), load_value=1.0, speed=None
        ),
        _random_machine_samples(
            rng,
            "never on duty",
            _random_times(rng, 60, 0),
            on_duty=0.0,
            height=[0.0] * 59 + [3.0],
        ),
    ]
    return [sample for samples in machines for sample in samples]


def _random_times(
    rng: random.Random, count: int, offset_seconds: float
) -> list[float | None]:
    times = []
    for _ in range(count):
        offset_seconds += (
            rng.choice([30_000, 200_000, 900_000])
            if rng.random() < 0.02
            else rng.choice(_GAPS)
        )
        times.append(
            None
            if rng.random() < 0.03
            else round(offset_seconds - rng.choice([0] * 30 + [100]), 3)
        )
    return times


def _random_machine_samples(
    rng: random.Random, name: str, times: list[float | None], **overrides: object
) -> list[dict]:
    def generate_readings(values: list) -> list:
        current_value, readings = rng.choice(values), []
        for _ in times:
            current_value = rng.choice(values) if rng.random() < 0.35 else current_value
            readings.append(
                rng.choice(_MISSING_READINGS) if rng.random() < 0.04 else current_value
            )
        return readings

    readings = {key: generate_readings(values) for key, values in _READINGS.items()}
    readings |= {
        "latitude": generate_readings([50.0, 0.0]),
        "longitude": generate_readings([8.0, 0.0]),
    }
    readings["fffid"] = rng.choices(["007", " 7 ", 'a,"b"', "", None], k=len(times))
    readings["commit_no"] = [
        1 + index * 4 // len(times) + 3 * (rng.random() < 0.1)
        for index in range(len(times))
    ]
    readings["carrying"] = [
        rng.choice([load == 1.0] * 8 + [True, False, None])
        for load in readings["load_value"]
    ]
    return [
        sample | {"seq": 3 * sample["seq"]}
        for sample in machine(name, times, **(readings | overrides))
    ]


def _cells(rng: random.Random, sample: dict) -> dict[str, str]:
    millis = sample["ts"] and START_MS + round(
        (sample["ts"] - START).total_seconds() * 1000
    )
    get_value = (
        sample | {"ts": millis and f"{millis}{rng.choice(['', '', '', '.9'])}"}
    ).get
    column_order = (
        "fffid",
        "height",
        "load_value",
        "on_duty",
        "ts",
        "latitude",
        "longitude",
        "speed",
    )
    texts = (
        "" if get_value(key) is None else str(get_value(key)) for key in column_order
    )
    return dict(
        zip(
            HEADER.split(","),
            (
                rng.choice(_MALFORMED_CELLS) if rng.random() < 0.02 else text
                for text in texts
            ),
        )
    )


def _raw_lines(rng: random.Random) -> list[dict]:
    lines = []
    for sample in make_edge_case_samples(rng):
        text = (
            rng.choice(_MALFORMED_LINES)
            if rng.random() < 0.04
            else ";".join(_cells(rng, sample).values())
        )
        lines.append(
            sample
            | {"file_path": f"real_data/{sample['machine']}.csv", "line_text": text}
        )
    for path in (
        "real_data/old/a.csv",
        "real_data/a.CSV",
        "real_data/a.csv.bak",
        "real_data_old/a.csv",
    ):
        lines += [line | {"file_path": path} for line in lines[:5]]
    return [
        *lines,
        {
            "file_path": "real_data/blank.csv",
            "seq": 1,
            "line_text": " ",
            "commit_no": 2,
        },
    ]


def _headered_lines(rng: random.Random) -> list[dict]:
    default_layout = [*HEADER.split(","), "Carrying"]
    layouts = [
        default_layout,
        default_layout[::-1],
        [*default_layout, "Note"],
        ["Load", *default_layout],
        [*default_layout[:-2], "speed"],
    ]
    layouts += [
        [name for name in default_layout if name != missing_column]
        for missing_column in ("Timestamp", "Load", "OnDuty", "Height")
    ]
    suffixes = ["_forklift.csv"] * 12 + ["_truck.csv", "_forklift_v2.csv"]

    def quote(cell: str) -> str:
        return (
            '"' + cell.replace('"', '""') + '"'
            if "," in cell or '"' in cell or rng.random() < 0.02
            else cell
        )

    lines, file_indices = [], {}
    for sample in make_edge_case_samples(rng):
        file_index = file_indices.setdefault(sample["machine"], len(file_indices))
        name, layout = (
            sample["machine"] + suffixes[file_index % len(suffixes)],
            layouts[file_index % len(layouts)],
        )
        if sample["seq"] == 3:
            lines.append({"file_name": name, "seq": 0, "line_text": " "})
            lines.append({"file_name": name, "seq": 1, "line_text": ",".join(layout)})
        label = rng.choice(
            ["True", "False", " TRUE", "false", "1", "0", "", "yes", "1.0"]
        )
        cells = _cells(rng, sample) | {"Carrying": label, "Note": 'dock "3", north'}
        text = ",".join(
            quote(cells.get(header, "1"))
            for header in layout[: rng.choice([99] * 30 + [3])]
        )
        lines.append({"file_name": name, "seq": sample["seq"], "line_text": text})
    lines.append(
        {"file_name": "header only_forklift.csv", "seq": 1, "line_text": HEADER}
    )
    return [*lines, {"file_name": "blank_forklift.csv", "seq": 1, "line_text": ""}]


def _commits() -> list[dict]:
    return [
        {
            "commit_no": commit_no,
            "commit_id": f"c{commit_no}",
            "commit_message": message,
            "created_at": at(second),
        }
        for commit_no, message, second in [
            (1, "first", 900),
            (2, None, 50),
            (2, None, 50),
            (4, "", None),
            (9, "a\nb", 0),
        ]
    ]


def _run_configs() -> list[dict]:
    overrides_by_name = {
        "default": {},
        "drop": {"height_mode": "drop", "min_height": 0.2, "fill_gap": 0.0},
        "clip": {"height_mode": "clip", "max_speed": None, "allow_off_duty": True},
        "known range": {
            "source_min": 0.0,
            "source_max": 10.0,
            "min_duration": 10.0,
            "fill_gap": 5.0,
        },
        "known floor": {
            "source_min": 2.0,
            "source_max": math.nan,
            "load_threshold": 0.3,
            "height_threshold": 0.1,
        },
        "empty range": {"source_min": 3.0, "source_max": 3.0},
        "unknown mode": {"height_mode": "smooth"},
        "upside down": {"min_height": 7.0},
        "no duration": {"min_duration": math.inf},
    }
    defaults = (
        asdict(HeightCleaning()) | asdict(CarryingRule()) | {"height_mode": "scale"}
    )
    return [
        defaults | overrides | {"config_name": name}
        for name, overrides in overrides_by_name.items()
    ]


def _policies() -> list[dict]:
    overrides_by_name = {
        "default": {},
        "strict": {
            "raised_threshold": 0.2,
            "overspeed_limit": 1.0,
            "overspeed_limit_rate": 0.01,
            "toggle_limit": 0.0,
        },
        "unset": {"tall_threshold": math.nan},
    }
    return [
        asdict(SafetyPolicy()) | overrides | {"policy_name": name}
        for name, overrides in overrides_by_name.items()
    ]
