"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from mastline.functions.columns import ColumnOrName, as_column

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US

_UNIT_US = {"s": SECOND_US, "min": MINUTE_US, "h": HOUR_US, "d": DAY_US}
_WEEK_NAMES = ("week", "w")
_MONTHS_PER_PERIOD = {"month": 1, "me": 1, "quarter": 3, "qe": 3, "year": 12, "ye": 12}


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Perform exact integer floor division, so that pre-1970 timestamps fall in the correct bucket."""
    return F.call_function("div", value - F.pmod(value, divisor), F.lit(divisor))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def floor_timestamp(ts: ColumnOrName, width_us: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned bucket of the given width."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, width_us))


def to_epoch_day(ts: ColumnOrName = "ts") -> Column:
    """Convert a timestamp to the number of days since 1970-01-01."""
    return floor_div(F.unix_micros(ts), DAY_US)


def epoch_day_to_date(epoch_day: ColumnOrName) -> Column:
    """Convert the result of :func:`to_epoch_day` to a date."""
    return F.date_from_unix_date(as_column(epoch_day).cast("int"))


def to_utc_date(ts: ColumnOrName = "ts") -> Column:
    return epoch_day_to_date(to_epoch_day(ts))


@dataclass(frozen=True)
class FixedBuckets:
    """Fixed-width buckets, aligned to midnight on the day of ``first_ts`` and labelled by their start time."""

    width_us: int

    def index(self, ts: str, first_ts: str) -> Column:
        return floor_div(F.unix_micros(ts) - self._origin(first_ts), self.width_us)

    def label(self, index: Column, first_ts: str) -> Column:
        return F.timestamp_micros(index * self.width_us + self._origin(first_ts))

    def _origin(self, first_ts: str) -> Column | int:
        # If the width evenly divides a day, any midnight gives the same buckets, so use the epoch.
        return (
            F.unix_micros(floor_timestamp(first_ts, DAY_US))
            if DAY_US % self.width_us
            else 0
        )


@dataclass(frozen=True)
class WeekBuckets:
    """Monday-to-Sunday buckets, labelled by the Sunday. Offset by 3 days because epoch day 0 was a Thursday."""

    def index(self, ts: str, first_ts: str) -> Column:
        return floor_div(to_epoch_day(ts) + 3, 7)

    def label(self, index: Column, first_ts: str) -> Column:
        return F.timestamp_micros((index * 7 + 3) * DAY_US)


@dataclass(frozen=True)
class MonthBuckets:
    """Calendar month, quarter or year buckets, labelled by their last day."""

    months: int

    def index(self, ts: str, first_ts: str) -> Column:
        utc_date = to_utc_date(ts)
        return floor_div(
            (F.year(utc_date) - 1970) * 12 + F.month(utc_date) - 1, self.months
        )

    def label(self, index: Column, first_ts: str) -> Column:
        next_start = F.add_months(
            F.lit(date(1970, 1, 1)), ((index + 1) * self.months).cast("int")
        )
        return F.timestamp_micros((F.unix_date(next_start) - 1) * DAY_US)


Buckets = FixedBuckets | WeekBuckets | MonthBuckets


def parse_frequency(frequency: str) -> Buckets:
    """Parse a width such as ``30s``, ``15min``, ``8h`` or ``3d``, or ``week``, ``month``, ``quarter``, ``year``."""
    name = frequency.lower()
    if name in _WEEK_NAMES:
        return WeekBuckets()
    if name in _MONTHS_PER_PERIOD:
        return MonthBuckets(_MONTHS_PER_PERIOD[name])
    if match := re.fullmatch(r"([1-9][0-9]*)?(s|min|h|d)", name):
        return FixedBuckets(int(match[1] or 1) * _UNIT_US[match[2]])
    raise ValueError(
        f"unknown frequency {frequency!r}; use a width such as 8h or 1d, or week, month, quarter, year"
    )
