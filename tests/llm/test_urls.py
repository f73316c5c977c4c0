"""Test URL rules on hand-written cases, and host reputation smoothing by domain and suffix."""

from __future__ import annotations

import random
from urllib.parse import urlsplit

import numpy as np
import pytest

from musterline.llm.queries import URL_RULES, url_verdicts
from musterline.llm.urls import ALLOW, Rule, classify_urls
from tests.llm.support import read_input_rows, table, with_extra_columns
from tests.support import rows

pytestmark = pytest.mark.usefixtures("scalable_plans", "side_by_side")

OUTCOMES_SCHEMA = "url string, bad boolean"
# Synthetic URLs with their expected host, path, rule and verdict.
CASES = [
    (
        "http://Example.COM/en/A?x=/#y",
        "example.com",
        "/en/A",
        "example.com/en/",
        "block",
    ),
    (
        "https://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    (
        "https://awww.example.com/en/",
        "awww.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
    ("http://example.com/en", "example.com", "/en", "com/", "allow"),
    ("http://example.com?/en/", "example.com", "", None, "allow"),
    ("x://net/fr/\nhttp://b.com/", "net", "/fr/\nhttp://b.com/", "net/fr/", "block"),
    ("http://É.net:80/es/", "É.net:80", "/es/", None, "allow"),
    ("example.net/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (f"://{'a.' * 20_000}net/es/", f"{'a.' * 20_000}net", "/es/", "net/es/", "block"),
]


def make_labelled_urls(
    host: str, bad_count: int, good_count: int
) -> list[tuple[str, bool]]:
    return [(f"http://{host}/", i < bad_count) for i in range(bad_count + good_count)]


def test_longest_matching_rule_takes_precedence(spark):
    pages_df = table(
        spark, "page_id long, url string", enumerate(case[0] for case in CASES)
    )
    input_df = with_extra_columns(pages_df, "host", "verdict", "_reputation", "bad")
    result = classify_urls(
        input_df, table(spark, OUTCOMES_SCHEMA, []), URL_RULES
    ).toArrow()
    verdicts = rows(result, "page_id", "url", "host", "path", "rule", "verdict")
    assert [row[1:] for row in verdicts] == CASES
    assert set(rows(result, "_reputation", "bad")) == {("extra", "extra")}
    assert classify_urls(pages_df.limit(0), table(spark, OUTCOMES_SCHEMA, [])).isEmpty()


@pytest.mark.parametrize("route", ["broadcast", "shuffle"])
def test_host_reputation_uses_domain_and_suffix_priors(sessions, route):
    session = sessions[route]
    outcomes = [(None, True), ("http://unlucky.site0.co.uk/", None)]
    for i in range(12):
        for subdomain in "abc":
            outcomes += make_labelled_urls(f"{subdomain}.site{i}.co.uk", 1, 19)
        outcomes += make_labelled_urls(f"h{i}.farm.co.uk", 9, 1) + make_labelled_urls(
            f"site{i}.spam", 9, 1
        )
        outcomes += make_labelled_urls(f"user{i}.pages.test", i % 2, 9)
    outcomes += make_labelled_urls("unlucky.site0.co.uk", 2, 0) + make_labelled_urls(
        "hacked.site1.co.uk", 150, 0
    )
    outcomes += make_labelled_urls("rogue.pages.test", 300, 0) + make_labelled_urls(
        "unlucky.farm.co.uk", 2, 0
    )
    expected = {
        "unlucky.farm.co.uk": "block",
        "new.farm.co.uk": "allow",
        "me@h1.farm.co.uk.:8080": "block",
        "pardoned.farm.co.uk": "allow",
        "new.co.uk": "allow",
        "site3.spam": "block",
        "unlucky.site0.co.uk": "allow",
        "hacked.site1.co.uk": "block",
        "a.site1.co.uk": "allow",
        "www.user1.pages.test": "allow",
        "192.0.2.1": "allow",
    }
    pages_df = table(
        session, "url string", [(f"http://{host}/",) for host in expected] * 15
    )
    rules = [Rule(ALLOW, "pardoned.farm.co.uk")]
    result = classify_urls(
        pages_df,
        table(session, OUTCOMES_SCHEMA, outcomes),
        rules,
        suffixes=["pages.test"],
    )
    assert rows(result, "host", "verdict") == sorted([*expected.items()] * 15)
    # An unseen host inherits its domain's rate, but within-domain variance is too high to block it.
    rates = dict(rows(result, "host", "bad_rate"))
    assert rates["new.farm.co.uk"] > 0.8 > 0.2 > rates["www.user1.pages.test"]


def test_shrinkage_reduces_error_and_lower_bound_is_calibrated(spark):
    rng = random.Random(3)
    true_rates = {}
    raw_rates = {}
    outcomes = []
    for domain in range(80):
        mean = rng.betavariate(1.5, 3)
        for subdomain in range(6):
            host = f"h{subdomain}.d{domain}.test"
            true_rates[host] = rng.betavariate(20 * mean, 20 * (1 - mean))
            bad_count = rng.binomialvariate(5, true_rates[host])
            raw_rates[host] = bad_count / 5
            outcomes += make_labelled_urls(host, bad_count, 5 - bad_count)
    labels_df = table(spark, OUTCOMES_SCHEMA, outcomes)
    result = rows(
        classify_urls(labels_df, labels_df), "host", "bad_rate", "bad_rate_bound"
    )
    mse = np.mean([(rate - true_rates[host]) ** 2 for host, rate, _ in result])
    assert mse < 0.5 * np.mean(
        [(raw_rates[host] - true_rates[host]) ** 2 for host in true_rates]
    )
    assert (
        0.88 < np.mean([bound <= true_rates[host] for host, _, bound in result]) < 0.99
    )


def test_url_verdicts_match_reference_on_recorded_pages(spark, data_dir):
    expected = []
    for page_id, url in sorted(read_input_rows(data_dir, "pages", "page_id", "url")):
        _, host, path, *_ = urlsplit(url)
        host_rules = [
            rule for rule in URL_RULES if f".{host}".endswith(f".{rule.host}")
        ]
        matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
        longest_match = max(
            matching_rules, key=lambda rule: len(rule.name), default=None
        )
        expected.append((page_id, host, path, longest_match))
    result = rows(url_verdicts(spark, data_dir))
    for (*page_fields, rule), (*actual, rate, bound) in zip(
        expected, result, strict=True
    ):
        reputation_fallback = [None, "block" if bound > 0.4 else "allow"]
        assert actual == page_fields + (
            [rule.name, rule.verdict] if rule else reputation_fallback
        )
        assert 0 <= bound < rate < 0.5
