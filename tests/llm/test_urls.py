"""Test URL parsing, rule precedence, and reputation scores against hand-computed values."""

import random

import pytest
from pyspark.sql import functions as F

from pixelframe.llm.urls import ALLOW, BLOCK, UrlRule, host_hierarchy, filter_urls
from pixelframe.sources.tables import literal_table
from tests.llm import made_up
from tests.support.compare import assert_rows_equal, get_query_plan

# All URLs in this module are synthetic test data.
RULES = [
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(ALLOW, "a.example.org", "/e"),
    UrlRule(ALLOW, "example.org", "/es/open"),
]


def run_url_filter(spark, urls, labels=(), rules=()):
    pages_df = literal_table(spark, enumerate(urls), "page_id bigint, url string")
    labels_df = literal_table(spark, labels, "url string, bad boolean")
    return filter_urls(
        *map(made_up.with_clashing_columns, (pages_df, labels_df)), rules
    )


def make_host_pages(host, n_bad, n_good):
    return [(f"http://{host}/{n}", n < n_bad) for n in range(n_bad + n_good)]


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = {
        "https://W.Example.ORG/es/1?a=/b#c": (
            "w.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/es/open/2": (
            "example.org",
            "/es/open/2",
            "example.org/es/open",
            ALLOW,
        ),
        "http://a.example.org/es/": ("a.example.org", "/es/", "example.org/es/", BLOCK),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://example.org?x=/es/": ("example.org", "", None, ALLOW),
        "x/y://É.test/a://b\nc": ("É.test", "/a://b\nc", None, ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
        "://": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
        "a://b/" + "c" * 200_000: ("b", "/" + "c" * 200_000, None, ALLOW),
    }
    result_df = run_url_filter(spark, cases, rules=RULES)
    assert_rows_equal(
        result_df.drop("lower_bound"),
        [(n, *row, 0.5) for n, row in enumerate(cases.values())],
    )
    assert "Python" not in get_query_plan(result_df)


def test_extracts_site_domain_and_suffix(spark):
    cases = {
        "me@a.b.example.co.uk.:8080": ("a.b.example.co.uk", "example.co.uk", "co.uk"),
        "www.example.com": ("www.example.com", "example.com", "com"),
        "192.0.2.7:80": ("192.0.2.7", "192.0.2.7", ""),
        "[2001:db8::1]": ("[2001:db8::1]", "[2001:db8::1]", ""),
    }
    levels = host_hierarchy(F.col("host"))
    hosts_df = literal_table(spark, [(host,) for host in cases], "host string")
    assert_rows_equal(
        hosts_df.select(levels["site"], levels["domain"], levels["suffix"]),
        cases.values(),
    )


def test_matches_hand_computed_posterior(spark):
    labels = make_host_pages("a.one.test", 9, 1)
    labels += [("http://a.one.test/", None), (None, True), ("x", True)]
    result_df = run_url_filter(
        spark, ["http://A.one.test:80/", "http://b.one.test/"], labels
    )
    observed, sibling = result_df.sort("page_id").collect()
    # No hierarchy level has two members, so each prior has a pseudo-count of 2, starting from mean 0.5.
    posterior_mean = (1 + 9) / (2 + 10)
    assert observed.bad_rate == pytest.approx(posterior_mean) == sibling.bad_rate
    # Evaluate the Beta(10, 2) CDF at the lower bound.
    assert observed.lower_bound**10 * (
        11 - 10 * observed.lower_bound
    ) == pytest.approx(0.05, abs=1e-3)
    assert (observed.verdict, sibling.verdict) == (BLOCK, ALLOW)


@pytest.mark.parametrize("n_bad, verdict", [(3, ALLOW), (4, BLOCK)])
def test_blocks_host_only_when_confidence_threshold_is_met(spark, n_bad, verdict):
    # With a uniform prior, P(bad rate > 0.5) is 15/16 for three bad pages and 31/32 for four.
    (row,) = run_url_filter(
        spark, ["http://a.test/"], make_host_pages("a.test", n_bad, 0)
    ).collect()
    assert row.verdict == verdict


def test_host_reputation_uses_domain_prior(spark, without_broadcasts):
    labels = make_host_pages("unlucky.good0.test", 2, 0) + make_host_pages(
        "big.good0.test", 100, 900
    )
    for n in range(24):
        labels += make_host_pages(f"h{n}.good{n % 6}.test", 1 + n % 3, 18)
        labels += make_host_pages(f"h{n}.farm{n % 2}.test", 18, 1 + n % 3)
    hosts = [
        "new.farm0.test",
        "h1.farm1.test",
        "unlucky.good0.test",
        "new.good1.test",
        "x.invalid",
    ]
    urls = [f"http://{host}/" for host in hosts] + ["http://h0.farm0.test/fine"] * 20
    result_df = run_url_filter(
        spark, urls, labels, [UrlRule(ALLOW, "farm0.test", "/fine")]
    ).sort("page_id")
    assert [row.verdict for row in result_df.collect()] == [BLOCK] * 2 + [ALLOW] * 23


def test_shrinkage_estimates_have_lower_error_than_raw_rates(spark):
    rng = random.Random(1)
    rates = [rng.betavariate(2, 8) for _ in range(400)]
    n_bad = [sum(rng.random() < rate for _ in range(8)) for rate in rates]
    labels = [
        page
        for n, k in enumerate(n_bad)
        for page in make_host_pages(f"h{n}.one.test", k, 8 - k)
    ]
    rows = run_url_filter(
        spark, [f"http://h{n}.one.test/" for n in range(400)], labels
    ).collect()
    error = sum((row.bad_rate - rates[row.page_id]) ** 2 for row in rows)
    true_prior_error = sum(((k + 2) / 18 - rate) ** 2 for k, rate in zip(n_bad, rates))
    raw_error = sum((k / 8 - rate) ** 2 for k, rate in zip(n_bad, rates))
    assert error < 1.05 * true_prior_error < 0.6 * raw_error


def test_handles_empty_input(spark):
    assert run_url_filter(spark, [], make_host_pages("a.test", 1, 1)).collect() == []
