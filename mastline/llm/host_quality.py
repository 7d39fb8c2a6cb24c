"""Document-level and host-level quality rules, implemented with built-in DataFrame functions only.

If most of a host's documents fail, its remaining documents are rejected too. Host failure rates are
shrunk towards a corpus-wide prior, so that a small host is not rejected because of a few bad pages.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mastline.checkpoints import checkpoint, checkpoint_to_parquet
from mastline.functions.columns import ColumnOrName, as_column, alias_columns
from mastline.llm.tasks import select_id_and_text
from mastline.operators.lookup import LookupTable

_WHITESPACE = " \t\n\x0b\x0c\r"
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 3
# Country-code second-level domains, as in example.co.uk.
_COUNTRY_SUFFIX_PATTERN = r"^(?:ac|co|com|edu|gov|ne|net|or|org)\.[a-z]{2}$"
_IP_ADDRESS_PATTERN = r"^[0-9.]+$|^\["

RULES = ("too_short", "repetitive", "symbol_heavy", "duplicate_lines")
_RATE_NAMES = (*RULES, "failed")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting documents and hosts."""

    min_words: int = 50
    max_repeated_words_pct: int = 50
    max_symbols_per_100_words: int = 10
    max_duplicate_lines_pct: int = 50
    # A host is rejected if the fraction of its documents that fail any rule exceeds this after shrinkage.
    max_host_failure_rate: float = 0.5
    # Lower and upper bounds on the prior's weight, as an equivalent number of documents.
    prior_weight_bounds: tuple[float, float] = (2.0, 1000.0)


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: ColumnOrName = "source"
) -> DataFrame:
    """Return one row per document with its metrics, rule failure flags, host result and ``kept`` flag.

    A document is kept if it passes every rule and its host is not rejected. A null or empty text has no
    words and fails as too short. A document without a host is evaluated on the document rules only.
    Duplicate rows are counted and returned separately, and empty input returns an empty result.
    ``host`` holds URLs or host names; wrap it in :func:`extract_registered_domain` to evaluate all
    subdomains of a site together. Texts are never truncated. Other columns are ignored, regardless of name.
    """
    checked_docs = checkpoint_to_parquet(check_documents(docs, rules, host))
    host_results = evaluate_hosts(checked_docs, rules).select(
        "host", F.col("failed_rate").alias("host_failure_rate"), "rejected"
    )
    joined = LookupTable.build(host_results, ["host"]).attach(
        checked_docs,
        "host_failure_rate",
        "rejected",
        how="left",
        spread=F.col("doc_id"),
    )
    is_host_rejected = F.coalesce("rejected", F.lit(False))
    is_kept = ~(F.col("failed") | is_host_rejected)
    return joined.select(
        *checked_docs.columns,
        "host_failure_rate",
        is_host_rejected.alias("host_rejected"),
        is_kept.alias("kept"),
    )


def check_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: ColumnOrName = "source"
) -> DataFrame:
    """Return each document's ``host``, metrics, a flag for each of :data:`RULES`, and whether any ``failed``."""
    tokenized = select_id_and_text(
        docs, extract_host(as_column(host)).alias("host")
    ).fillna({"text": ""})
    tokenized = tokenized.withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0),
            "lines": F.filter(
                F.split("text", "\n"),
                lambda line: F.btrim(line, F.lit(_WHITESPACE)) != "",
            ),
        }
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(_SYMBOL_PATTERN)),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
    }
    failure_flags = {
        "too_short": F.col("n_words") < rules.min_words,
        "repetitive": 100 * F.col("n_repeat_words")
        > rules.max_repeated_words_pct * F.col("n_words"),
        "symbol_heavy": 100 * F.col("n_symbols")
        > rules.max_symbols_per_100_words * F.col("n_words"),
        "duplicate_lines": 100 * F.col("n_dup_lines")
        > rules.max_duplicate_lines_pct * F.col("n_lines"),
    }
    doc_metrics = tokenized.select(
        "doc_id",
        "host",
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )
    return doc_metrics.withColumns(failure_flags).withColumn(
        "failed", F.greatest(*RULES)
    )


def evaluate_hosts(
    checked_docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate checked documents by host into ``n_docs``, per-rule failure counts and shrunk rates, and ``rejected``."""
    failure_counts = (F.count_if(name).alias(name) for name in _RATE_NAMES)
    host_stats = checkpoint(
        checked_docs.dropna(subset="host")
        .groupBy("host")
        .agg(F.count("*").alias("n_docs"), *failure_counts)
    )
    rates = {
        f"{name}_rate": (F.col(name) + mean * weight) / (F.col("n_docs") + weight)
        for name, (mean, weight) in _estimate_beta_priors(
            host_stats, *rules.prior_weight_bounds
        ).items()
    }
    return host_stats.withColumns(rates).withColumn(
        "rejected", F.col("failed_rate") > rules.max_host_failure_rate
    )


def extract_host(address: Column) -> Column:
    """Extract the lowercased host from a URL or host name, without ``www.`` or a port. Return null if there is none."""
    pattern = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)"
    return F.nullif(
        F.regexp_extract(F.lower(F.trim(address.cast("string"))), pattern, 1), F.lit("")
    )


def extract_registered_domain(
    address: ColumnOrName, shared: Collection[str] = ()
) -> Column:
    """Extract the registered domain of a URL or host, so that per-page subdomains cannot evade host-level rules.

    Uses a heuristic rather than the Public Suffix List. ``shared`` lists domains whose subdomains have
    different owners, such as blog platforms. IP addresses are returned whole, and a missing host returns null.
    """
    host = F.regexp_replace(extract_host(as_column(address)), r"\.$", "")
    last_two, last_three, last_four = (
        F.substring_index(host, ".", -n_labels) for n_labels in (2, 3, 4)
    )
    has_country_suffix = last_two.rlike(_COUNTRY_SUFFIX_PATTERN)
    return (
        F.when(host.rlike(_IP_ADDRESS_PATTERN), host)
        .when(has_country_suffix & last_three.isin(*shared), last_four)
        .when(has_country_suffix | last_two.isin(*shared), last_three)
        .otherwise(last_two)
    )


def _estimate_beta_priors(
    host_stats: DataFrame, min_weight: float, max_weight: float
) -> dict[str, tuple[float, float]]:
    """Estimate the mean and weight (alpha + beta) of a beta prior for each rate by the method of moments.

    Hosts are weighted equally so that the largest does not dominate the prior. The expected sampling
    variance is subtracted from the observed variance.
    """
    moment_exprs = {"sampling": F.avg(1 / F.col("n_docs"))}
    for name in _RATE_NAMES:
        rate = F.col(name) / F.col("n_docs")
        moment_exprs |= {
            f"{name}_mean": F.avg(rate),
            f"{name}_variance": F.var_samp(rate),
        }
    moments = host_stats.agg(*alias_columns(moment_exprs)).fillna(0.0).first()

    def fit_prior(
        mean: float, variance: float, sampling_factor: float
    ) -> tuple[float, float]:
        max_variance = mean * (1 - mean)
        excess_variance = variance - max_variance * sampling_factor
        weight = (
            (max_variance - variance) / excess_variance
            if excess_variance > 0
            else max_weight
        )
        return mean, min(max(weight, min_weight), max_weight)

    return {
        name: fit_prior(
            moments[f"{name}_mean"], moments[f"{name}_variance"], moments["sampling"]
        )
        for name in _RATE_NAMES
    }


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting makes equal trigrams adjacent. Sorting integers is much cheaper than sorting strings, so
    trigrams are first sorted by hash, and only those with matching hashes are then compared as text.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def pack_hash_and_start(_: Column, start: Column) -> Column:
        return F.shiftleft(F.hash(*ngram_at(start)).cast("long"), 32) + start

    def to_ngram_struct(entry: Column) -> Column:
        start = entry.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *ngram_at(start)).alias("text"), start.alias("start")
        )

    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - (_WINDOW_WORDS - 1), F.lit(0))
    )
    candidates = _filter_duplicate_entries(
        F.transform(start_words, pack_hash_and_start),
        lambda entry: F.shiftright(entry, 32),
    )
    duplicates = _filter_duplicate_entries(
        F.transform(candidates, to_ngram_struct), lambda entry: entry["text"]
    )
    covered_positions = F.transform(
        duplicates,
        lambda entry: F.array(
            *(entry["start"] + offset for offset in range(_WINDOW_WORDS))
        ),
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key occurs more than once. The entries' natural ordering must sort by that key first."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return (key(entry) == key(F.get(sorted_entries, index - 1))) | (
                key(entry) == key(F.get(sorted_entries, index + 1))
            )

        return F.filter(sorted_entries, is_duplicate)

    # Bind the sorted array as a lambda argument so it is sorted once; in the lambda body it would be re-sorted per entry.
    return F.transform(F.array(F.sort_array(entries)), keep_duplicates)[0]
