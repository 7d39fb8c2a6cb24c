"""Deterministic random sampling with an exact sample size.

Each row gets a seeded hash of its identity columns, and the rows with the lowest hashes are selected.
The cutoff is found by counting hashes per prefix bucket and refining the bucket that contains it, so the
rows are never sorted or shuffled, and the sample does not depend on their order or partitioning.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IDENTITY = ("machine", "seq")
CAP_SEED = 42

# Each counting pass splits a hash range into 2**12 buckets, until the cutoff bucket is small enough to collect.
_BITS_PER_PASS = 12
_FETCH_LIMIT = 20_000

QuotaFunction = Callable[[dict[int, int]], dict[int, int]]


def capped_sample(
    rows: DataFrame,
    max_rows: int | None,
    seed: int = CAP_SEED,
    identity: Sequence[str] = IDENTITY,
) -> DataFrame:
    """Return a uniform sample of exactly ``max_rows`` rows, or all rows if there are fewer. None or 0 means no cap."""
    if not max_rows:
        return rows
    if max_rows < 0:
        raise ValueError("max_rows must not be negative")
    return rows.where(
        _build_sample_predicate(
            rows, F.lit(0), lambda sizes: dict.fromkeys(sizes, max_rows), seed, identity
        )
    )


def stratified_split(
    rows: DataFrame,
    test_size: float = 0.2,
    seed: int = 7,
    identity: Sequence[str] = IDENTITY,
) -> DataFrame:
    """Add ``is_test``, which marks a ``test_size`` fraction of the rows (rounded up), stratified by ``target``."""

    def allocate_by_largest_remainder(sizes: dict[int, int]) -> dict[int, int]:
        total = sum(sizes.values())
        test_count = math.ceil(Fraction(str(test_size)) * total)
        shares = {
            target: divmod(test_count * size, total)
            for target, size in sorted(sizes.items())
        }
        unallocated = test_count - sum(base_quota for base_quota, _ in shares.values())
        rounded_up = sorted(shares, key=lambda target: -shares[target][1])[:unallocated]
        return {
            target: base_quota + (target in rounded_up)
            for target, (base_quota, _) in shares.items()
        }

    return rows.withColumn(
        "is_test",
        _build_sample_predicate(
            rows, F.col("target"), allocate_by_largest_remainder, seed, identity
        ),
    )


@dataclass(frozen=True)
class _PrefixBucket:
    """A bucket of hashes that share a prefix. ``last_winner`` is the 1-based rank of the cutoff row within it."""

    prefix: int
    size: int
    last_winner: int


def _build_sample_predicate(
    rows: DataFrame,
    stratum: Column,
    quota_fn: QuotaFunction,
    seed: int,
    identity: Sequence[str],
) -> Column:
    """Build a predicate that selects exactly each stratum's quota of rows."""
    row_hash, tie_break = (
        F.xxhash64(F.lit(seed).cast("bigint"), F.lit(salt), *identity)
        for salt in (0, 1)
    )
    hashes = rows.select(
        stratum.alias("stratum"), row_hash.alias("number"), tie_break.alias("tie_break")
    )

    shift = 64 - _BITS_PER_PASS
    counts = _count_by_prefix(hashes, shift)
    sizes = {key: sum(prefix_counts.values()) for key, prefix_counts in counts.items()}
    quotas = quota_fn(sizes)
    predicates = {
        key: F.lit(True) for key, size in sizes.items() if quotas[key] >= size
    }
    buckets = {
        key: _find_cutoff_bucket(counts[key], quotas[key])
        for key, size in sizes.items()
        if 0 < quotas[key] < size
    }

    while any(bucket.size > _FETCH_LIMIT for bucket in buckets.values()):
        if shift < _BITS_PER_PASS:
            raise ValueError(f"{', '.join(identity)} do not identify the rows")
        counts = _count_by_prefix(
            _filter_to_buckets(hashes, buckets, shift), shift - _BITS_PER_PASS
        )
        buckets = {
            key: _find_cutoff_bucket(counts[key], bucket.last_winner)
            for key, bucket in buckets.items()
        }
        shift -= _BITS_PER_PASS

    cutoff_candidates = (
        sorted(_filter_to_buckets(hashes, buckets, shift).collect()) if buckets else []
    )
    for key, bucket in buckets.items():
        cutoff = [row for row in cutoff_candidates if row.stratum == key][
            bucket.last_winner - 1
        ]
        predicates[key] = F.when(
            row_hash == cutoff.number, tie_break <= cutoff.tie_break
        ).otherwise(row_hash < cutoff.number)
    return _stratum_predicate(stratum, predicates)


def _count_by_prefix(hashes: DataFrame, shift: int) -> dict[int, dict[int, int]]:
    counts: dict[int, dict[int, int]] = defaultdict(dict)
    for stratum, prefix, size in (
        hashes.groupBy("stratum", F.shiftright("number", shift)).count().collect()
    ):
        counts[stratum][prefix] = size
    return counts


def _find_cutoff_bucket(counts: dict[int, int], rank: int) -> _PrefixBucket:
    for prefix, size in sorted(counts.items()):
        if rank <= size:
            return _PrefixBucket(prefix, size, rank)
        rank -= size
    raise RuntimeError("the rows changed while they were being drawn from")


def _filter_to_buckets(
    hashes: DataFrame, buckets: Mapping[int, _PrefixBucket], shift: int
) -> DataFrame:
    predicates = {
        key: F.shiftright("number", shift) == bucket.prefix
        for key, bucket in buckets.items()
    }
    return hashes.where(_stratum_predicate(F.col("stratum"), predicates))


def _stratum_predicate(stratum: Column, predicates: Mapping[int, Column]) -> Column:
    """Combine per-stratum predicates into one expression, which is false for strata without a predicate."""
    return reduce(
        lambda acc, key: F.when(stratum == key, predicates[key]).otherwise(acc),
        predicates,
        F.lit(False),
    )
