"""Test document quality rules and host-level filtering. All hosts and texts are synthetic."""

import re

from pyspark.sql import functions as F
from pytest import approx

from mastline.llm.host_quality import (
    apply_quality_rules,
    check_documents,
    extract_registered_domain,
    extract_host,
    evaluate_hosts,
)
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, make_documents, random_text


def make_host_documents(spark, **counts_by_host):
    pages = [
        (
            random_text(i, 60) if i < n_good else "too short",
            f"https://www.{host}.example/{i}",
        )
        for host, (n_good, n_bad) in counts_by_host.items()
        for i in range(n_good + n_bad)
    ]
    return make_documents(
        spark, [(doc_id, text, None, url) for doc_id, (text, url) in enumerate(pages)]
    )


def test_edge_case_quality_counts_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c x a b c",
        "a b a b a",
        "A b c a b c",
        "a b\nc\ta  b c",
    ]
    actual = collect_by_id(check_documents(make_documents(spark, enumerate(texts))))
    columns = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    for doc_id, text in enumerate(texts):
        assert tuple(
            actual[doc_id][column] for column in columns
        ) == brute_force.quality_counts(text)


def test_quality_rules_at_threshold_boundaries(spark):
    def make_distinct_words(count, prefix="w"):
        return "".join(f"{prefix}{i} " for i in range(count))

    expected_failed = {
        make_distinct_words(50): False,
        make_distinct_words(49): True,
        make_distinct_words(15, "r")
        + make_distinct_words(30)
        + make_distinct_words(15, "r"): False,
        make_distinct_words(15, "r")
        + make_distinct_words(29)
        + make_distinct_words(15, "r"): True,
        make_distinct_words(45) + make_distinct_words(5, "#"): False,
        make_distinct_words(44) + make_distinct_words(6, "#"): True,
    }
    actual = collect_by_id(
        check_documents(make_documents(spark, enumerate(expected_failed)))
    )
    assert [actual[doc_id]["failed"] for doc_id in range(len(expected_failed))] == list(
        expected_failed.values()
    )


def test_failure_rates_shrink_towards_empirical_prior(spark):
    # Rates 0.2, 0.4 and 0.6 have mean 0.4 and variance 0.04. Sampling variance is 0.024, so the prior weight is 12.5.
    host_stats = collect_by_id(
        evaluate_hosts(
            check_documents(make_host_documents(spark, a=(8, 2), b=(6, 4), c=(4, 6)))
        ),
        "host",
    )
    assert [host_stats[f"{host}.example"]["failed_rate"] for host in "abc"] == approx(
        [7 / 22.5, 9 / 22.5, 11 / 22.5]
    )
    assert not any(row["rejected"] for row in host_stats.values())


def test_drops_all_pages_of_low_quality_host_unless_sample_is_small(spark, salted):
    typical_hosts = {f"site{i}": (19, 1) for i in range(12)}
    docs_df = make_host_documents(
        spark, farm=(10, 90), small=(1, 2), **typical_hosts
    ).union(make_documents(spark, [(-1, random_text(0, 60))]))
    kept_counts = dict(
        apply_quality_rules(docs_df).groupBy("host").agg(F.count_if("kept")).collect()
    )
    assert kept_counts == {"farm.example": 0, "small.example": 1, None: 1} | {
        f"{name}.example": 19 for name in typical_hosts
    }


def test_extracts_host_from_urls_and_bare_hostnames(spark):
    cases = {
        "HTTP://me@WWW.A.example:80/x?y": "a.example",
        "b.example/x": "b.example",
        "[::1]:8": "[::1]",
        " ": None,
    }
    actual = spark.range(1).select(*(extract_host(F.lit(url)) for url in cases)).first()
    assert list(actual) == list(cases.values())


def test_subdomains_are_aggregated_by_registered_domain(spark):
    farm_hosts = {f"page{i}.farm": (1, 0) if i < 4 else (0, 1) for i in range(40)}
    docs_df = make_host_documents(
        spark, **farm_hosts, **{f"site{i}": (19, 1) for i in range(12)}
    )
    kept_counts = dict(
        apply_quality_rules(docs_df, host=extract_registered_domain("source"))
        .groupBy("host")
        .agg(F.count_if("kept"))
        .collect()
    )
    assert kept_counts == {"farm.example": 0} | {
        f"site{i}.example": 19 for i in range(12)
    }


def test_registered_domain_handles_country_suffixes_shared_platforms_and_ip_addresses(
    spark,
):
    cases = {
        "https://a.b.site.example./x": "site.example",
        "shop.example.co.uk": "example.co.uk",
        "m.jo.blogs.example": "jo.blogs.example",
        "m.jo.example.com.br": "jo.example.com.br",
        "http://192.0.2.1:80": "192.0.2.1",
        "intranet": "intranet",
        None: None,
    }
    domain_cols = (
        extract_registered_domain(
            F.lit(url), shared=["blogs.example", "example.com.br"]
        )
        for url in cases
    )
    assert list(spark.range(1).select(*domain_cols).first()) == list(cases.values())


def test_check_documents_plan_has_no_python_udf_or_shuffle(spark, data_dir, capsys):
    check_documents(spark.read.parquet(f"{data_dir}/documents.parquet")).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
