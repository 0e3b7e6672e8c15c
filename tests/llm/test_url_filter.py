"""Tests for URL rules on hand-written cases, and for the n-gram models against a reference implementation.

All URLs are synthetic.
"""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from sensorlake.llm import queries
from sensorlake.llm.url_filter import filter_urls, build_rule_table
from tests.builders import sorted_values
from tests.llm.corpora import add_conflicting_columns

SCHEMA = "page_id long, url string"


def extract_char_transitions(url):
    padded = "\x02" * 4 + url + "\x03"
    return [(padded[i - 4 : i], padded[i]) for i in range(4, len(padded))]


def compute_mean_log_likelihood(url, training_urls):
    counts_by_context = defaultdict(Counter)
    log_likelihood = 0.0
    for context, character in (
        transition
        for training_url in training_urls
        for transition in extract_char_transitions(training_url)
    ):
        for start in range(5):
            counts_by_context[context[start:]][character] += 1
    for context, character in extract_char_transitions(url):
        probability = 1 / 256
        for counts in (
            counts_by_context[context[start:]] for start in reversed(range(5))
        ):
            if counts.total() >= 2:
                probability = (counts[character] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
        log_likelihood += math.log(probability)
    return log_likelihood / len(extract_char_transitions(url))


def test_longest_matching_rule_takes_precedence(spark, make):
    cases = {
        "https://WWW.Example.com/en/x?u=http://a.net/": (
            "www.example.com",
            "/en/x",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://example.com/en/#/x": (
            "example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "x://É.net/fr/\n😀": ("É.net", "/fr/\n😀", "net/fr/", "block"),
        "http://a.net/es/"
        + "é" * 200_000: ("a.net", "/es/" + "é" * 200_000, "net/es/", "block"),
        "http://a.com?/": ("a.com", "", None),
        "http://a.com:80/": ("a.com:80", "/", None),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    rows = list(enumerate(cases))
    pages = add_conflicting_columns(
        make.frame(SCHEMA, [*rows, rows[0], (None, "http://a.com/")])
    )
    actual = sorted_values(
        filter_urls(
            pages, build_rule_table(spark, queries.ALLOWED_URLS, queries.BLOCKED_URLS)
        )
    )
    assert [
        row[1 : len(case) + 1] for row, case in zip(actual, cases.values(), strict=True)
    ] == list(cases.values())
    assert {row[4] for row in actual} == {"allow", "block"}


def test_scores_match_reference_and_generalize_to_unmatched_hosts(spark, make, crowded):
    rng = random.Random(1)
    fragments = {
        "com": ["news", "wiki", "docs"],
        "biz": ["casino-", "pills4u", "xx-win"],
    }
    domains = [
        (tld, "".join(rng.choices(fragments[tld], k=2)))
        for tld in rng.choices(list(fragments), k=200)
    ]
    urls = [
        f"http://{name}.{'org' if n < 40 else tld}/{rng.randrange(99)}"
        for n, (tld, name) in enumerate(domains)
    ]
    classified_df = filter_urls(
        make.frame(SCHEMA, enumerate(urls)),
        build_rule_table(spark, ["com/", "biz/"], ["biz/"]),
    )
    actual = sorted(
        classified_df.withColumn(
            "trains", pmod(xxhash64("host", "path"), lit(5)) > 0
        ).collect()
    )
    assert [row.verdict for row in actual] == [
        "allow" if tld == "com" else "block" for tld, _ in domains
    ]
    allowed, blocked = (
        [row.host + row.path for row in actual if row.trains and row.rule == rule]
        for rule in ("com/", "biz/")
    )
    for row in actual[35:45]:
        url = row.host + row.path
        assert row.score == pytest.approx(
            compute_mean_log_likelihood(url, blocked)
            - compute_mean_log_likelihood(url, allowed)
        )


def test_models_abstain_without_training_examples_of_both_classes(spark, make):
    pages = make.frame(SCHEMA, enumerate(["http://a.org/", "http://a.net/"]))
    actual = filter_urls(pages, build_rule_table(spark, block=["net"]))
    assert sorted_values(actual, "page_id", "verdict", "probability") == [
        (0, "allow", None),
        (1, "block", None),
    ]
    assert not filter_urls(make.frame(SCHEMA, []), build_rule_table(spark)).collect()
