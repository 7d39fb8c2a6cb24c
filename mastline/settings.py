"""Job settings and thresholds, with fleet-wide defaults.

Heights are in metres, speeds in km/h, durations in seconds and rates per hour.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from typing import Any

HEIGHT_MODES = ("drop", "clip", "scale")


def _setting(default: Any, description: str) -> Any:
    return field(default=default, metadata={"help": description})


@dataclass(frozen=True)
class HeightCleaning:
    """Settings for dropping, clipping or scaling fork heights to the valid range."""

    mode: str = _setting(
        "scale", "drop outliers, clip them, or scale the sensor's range to the bounds"
    )
    min_height: float = _setting(0.0, "lowest believable fork height")
    max_height: float = _setting(6.7, "highest believable fork height")
    source_min: float | None = _setting(
        None, "lowest sensor reading; unset means each machine's own"
    )
    source_max: float | None = _setting(
        None, "highest sensor reading; unset means each machine's own"
    )

    def __post_init__(self) -> None:
        if self.mode not in HEIGHT_MODES:
            raise ValueError(
                f"mode must be one of {', '.join(HEIGHT_MODES)}, not {self.mode!r}"
            )
        if not self.min_height <= self.max_height:
            raise ValueError("min_height must not exceed max_height")
        if (
            self.mode == "scale"
            and not self.needs_own_range
            and not self.source_min < self.source_max
        ):
            raise ValueError("source_min must be below source_max")

    @property
    def needs_own_range(self) -> bool:
        """Whether cleaning requires the per-machine minimum or maximum height."""
        return self.mode == "scale" and None in (self.source_min, self.source_max)


@dataclass(frozen=True)
class CarryingRule:
    """Settings for debouncing the noisy load signal into a stable carrying flag."""

    min_duration: float = _setting(45.0, "shortest pulse that counts as carrying")
    fill_gap: float = _setting(
        1.0, "longest dropout bridged between two kept pulses; 0 bridges none"
    )
    height_threshold: float = _setting(
        0.35, "height above which the forks count as lifted"
    )
    load_threshold: float = _setting(
        0.5, "load reading above which there is weight on the forks"
    )
    max_speed: float | None = _setting(
        7.2, "top speed while carrying; unset or nan means no limit"
    )
    allow_off_duty: bool = _setting(False, "also label samples taken off duty")

    @property
    def speed_cap(self) -> float:
        """``max_speed``, or infinity if there is no limit."""
        return (
            math.inf
            if self.max_speed is None or math.isnan(self.max_speed)
            else self.max_speed
        )


@dataclass(frozen=True)
class LoadLimits:
    """Thresholds for load-sensor anomaly detection."""

    short_threshold: float = _setting(
        10.0, "loaded runs shorter than this are suspicious"
    )
    speed_threshold: float = _setting(
        0.2, "speed above which a load change is a fast flip"
    )
    short_ratio_limit: float = _setting(
        0.35, "share of short loaded runs that flags a machine"
    )
    toggle_limit: float = _setting(12.0, "load changes per hour that flag a machine")
    fast_flip_limit: float = _setting(2.0, "fast flips per hour that flag a machine")


@dataclass(frozen=True)
class SafetyPolicy:
    """A site's thresholds for unsafe driving and the hourly rates that trigger alerts."""

    raised_threshold: float = _setting(0.5, "height above which the forks are raised")
    tall_threshold: float = _setting(3.5, "height above which a lift is tall")
    overspeed_limit: float = _setting(8.0, "top speed with raised forks")
    tall_move_speed: float = _setting(1.0, "top speed during a tall lift")
    overspeed_limit_rate: float = _setting(
        4.0, "overspeed episodes per hour that raise an alert"
    )
    tall_move_limit_rate: float = _setting(
        2.0, "moving tall lifts per hour that raise an alert"
    )
    toggle_limit: float = _setting(
        30.0, "raises and lowerings per hour that raise an alert"
    )


@dataclass(frozen=True)
class ProximityThresholds:
    """Thresholds for detecting close encounters between two forklifts."""

    max_metres: float = _setting(
        5.0, "greatest distance between two samples that are a contact"
    )
    max_seconds: float = _setting(
        5.0, "greatest time between two samples that are a contact"
    )
    moving_speed: float = _setting(
        1.0, "speed that at least one of the two must exceed"
    )
    max_pause: float = _setting(
        60.0, "longest time between two contacts of one encounter"
    )

    def __post_init__(self) -> None:
        if not min(self.max_metres, self.max_seconds, self.max_pause) > 0:
            raise ValueError("max_metres, max_seconds and max_pause must be positive")


@dataclass(frozen=True)
class Training:
    """Training settings for the carrying classifier."""

    test_size: float = _setting(0.2, "share of the rows held out for testing")
    seed: int = _setting(7, "seed of the train/test split")
    c: float = _setting(
        1.0, "weight of the log-loss against the L2 penalty; lower shrinks more"
    )
    max_iter: int = _setting(500, "iteration limit of the solver")
    max_rows: int | None = _setting(
        None, "cap on the training table; unset or 0 means none"
    )

    def __post_init__(self) -> None:
        if not 0 < self.test_size < 1:
            raise ValueError("test_size must lie between 0 and 1")
        if not self.c > 0:
            raise ValueError("c must be positive")
        if self.max_iter < 1:
            raise ValueError("max_iter must be at least 1")


@dataclass(frozen=True)
class Polling:
    """Polling interval and micro-batch size for streaming file ingestion."""

    poll_seconds: int | None = _setting(
        None, "keep running and look for new files this often; unset stops when done"
    )
    max_files: int | None = _setting(
        None, "most delivered files per batch; unset takes all that are waiting"
    )
