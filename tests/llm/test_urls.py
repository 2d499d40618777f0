"""Tests for URL filtering by site rules and vocabulary terms. All URLs are synthetic."""

from collections import Counter
from random import Random

import regex

from shelfline.llm.jobs import SITE_RULES, url_verdicts
from shelfline.llm.urls import UrlVocabulary, classify_urls
from tests.llm.corpus import table_rows, with_clashing_columns


def collect_url_verdicts(spark, urls, *classify_args) -> list:
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return sorted(
        classify_urls(
            with_clashing_columns(pages, "host", "hits"), *classify_args
        ).collect()
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "http://A.Example.NET/en/X?q=/de/#f": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "x://net/": ("net", "/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "http://É.example.com/de/a://b\nc": (
            "É.example.com",
            "/de/a://b\nc",
            "example.com/de/",
            "block",
        ),
        "https://example.org/fr/xxx": ("example.org", "/fr/xxx", "org/fr/", "allow"),
        "https://example.org/es/xxx": ("example.org", "/es/xxx", None, "block"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert [row[1:5] for row in collect_url_verdicts(spark, cases, SITE_RULES)] == list(
        cases.values()
    )


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    cases = {
        "http://a.example/WAREZ2": "block",
        "http://a.example/?q=%77arez": "block",
        "http://a.example/softwarezone": "allow",
        "http://essex.example/sussex/adulthood": "allow",
        "http://poker.example/poker/poker": "allow",
        "http://poker.example/free": "allow",
        "http://poker.example/jackpot": "block",
        "http://a.example/free-casino": "block",
        "http://a.example/" + "a/" * 200_000 + "xxx": "block",
    }
    assert [row.verdict for row in collect_url_verdicts(spark, cases)] == list(
        cases.values()
    )


def test_blocks_spam_ad_and_gambling_hosts_but_allows_similar_benign_hosts(spark):
    unwanted = [
        "win-casino",
        "track.ads",
        "bets-for-free",
        "spam.farm",
        "buy-pills",
        "sportsbook-bonus",
    ]
    benign = [
        "dairy-farm",
        "track-and-field",
        "adult-education",
        "spam-filter",
        "cheap-hot-tubs",
        "roads-to-win",
    ]
    verdicts = [
        row.verdict
        for row in collect_url_verdicts(
            spark, [f"http://{name}.example/" for name in unwanted + benign]
        )
    ]
    assert verdicts == ["block"] * len(unwanted) + ["allow"] * len(benign)


def test_single_soft_term_does_not_block_regardless_of_weight(spark):
    rows = collect_url_verdicts(
        spark,
        ["heavy/heavy", "heavy/light"],
        (),
        UrlVocabulary([], {"heavy": 9, "light": 0.1}),
    )
    assert [row.verdict for row in rows] == ["allow", "block"]


def test_overlapping_terms_match_per_term_regex_search(spark):
    rng = Random(1)
    vocabulary = UrlVocabulary(
        ["abab", "b-a-b"], {"a": 0.5, "ab": 1, "bab": 1.5, "a-b": 1}
    )
    urls = ["".join(rng.choices("aabb-/é1", k=12)) for _ in range(400)]
    for url, row in zip(
        urls, collect_url_verdicts(spark, urls, (), vocabulary), strict=True
    ):
        strict_hits, soft_hits = (
            [term for term in terms if regex.search(rf"(?<!\pL){term}(?!\pL)", url)]
            for terms in (vocabulary.strict, vocabulary.soft)
        )
        weight = sum(vocabulary.soft[term] for term in soft_hits)
        assert row[4:] == (
            "block" if strict_hits or weight >= 2 else "allow",
            len(strict_hits),
            len(soft_hits),
            weight,
        )


def test_handles_empty_input_empty_vocabulary_and_duplicate_rows(spark):
    assert collect_url_verdicts(spark, []) == []
    assert (
        collect_url_verdicts(spark, ["http://xxx.example"], (), UrlVocabulary([], {}))[
            0
        ].verdict
        == "allow"
    )
    assert (
        classify_urls(
            spark.createDataFrame([(None, "xxx")] * 2, "page_id long, url string")
        ).count()
        == 2
    )


def test_classifies_every_page_in_extract(spark, extract):
    result = url_verdicts(spark, extract).collect()
    assert Counter(row[:1] for row in result) == Counter(
        table_rows(extract, "pages", "page_id")
    )
    rule_verdicts = {(str(rule), rule.verdict) for rule in SITE_RULES}
    assert {row[3:5] for row in result} == {
        (None, "allow"),
        (None, "block"),
        *rule_verdicts,
    }
