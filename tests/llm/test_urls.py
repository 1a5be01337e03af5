"""Tests for URL filtering by rules and weighted vocabulary, using synthetic URLs."""

import pyarrow as pa
import pytest

from kerbstone.llm.queries import URL_RULES
from kerbstone.llm.urls import UrlVocabulary, classify_urls
from tests.compare import get_physical_plan
from tests.llm.texts import table

PAGES_SCHEMA = "page_id bigint, url string"


@pytest.mark.parametrize(
    ("url", "terms", "rejected"),
    [
        ("https://best-CASINO.test/", ["casino"], True),
        ("https://a.test/%63asinos24", ["casino"], True),
        ("https://a.test/specialist/alphabet/essex/winter", [], False),
        ("https://freebets.test/", ["bet", "free"], True),
        ("https://a.test/bet/bet/bets", ["bet"], False),
        ("https://a.test/free-win", ["free", "win"], False),
        ("https://a.test/free-win?bonus=1", ["bonus", "free", "win"], True),
        ("https://a.test/pokeré-freebetting2", ["betting", "free"], True),
    ],
)
def test_terms_match_only_at_word_boundaries(url, terms, rejected):
    (result,) = UrlVocabulary().assess(pa.array([url]))
    assert (result["strict_terms"] + result["soft_terms"], result["rejected"]) == (
        terms,
        rejected,
    )


def test_empty_vocabulary_rejects_nothing():
    assert not UrlVocabulary((), {}).assess(pa.array(["https://casino.test"]))[0][
        "rejected"
    ]


def test_uses_longest_matching_rule_with_vocabulary_fallback(spark):
    long_path = "/" + "x" * 1_000_000 + "/xxx"
    cases = [
        (
            "http://WWW.Example.NET/en/casino?x#y",
            "www.example.net",
            "/en/casino",
            "example.net/en/",
            "allow",
        ),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://example.com/DE/", "example.com", "/DE/", None, "allow"),
        ("x://É.org/fr/a://b\nc", "É.org", "/fr/a://b\nc", "org/fr/", "allow"),
        ("http://a.net:80/", "a.net:80", "/", None, "allow"),
        *[("http://cheap-pills.test?/de/", "cheap-pills.test", "", None, "block")] * 2,
        (f"http://a.test{long_path}", "a.test", long_path, None, "block"),
        ("example.net/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    classified_df = classify_urls(
        table(spark, [(None, url) for url, *_ in cases], PAGES_SCHEMA), URL_RULES
    )
    assert "Exchange" not in get_physical_plan(classified_df)
    assert [row[1:5] for row in classified_df.collect()] == [case[1:] for case in cases]


def test_empty_input_without_rules_returns_no_rows(spark):
    assert classify_urls(table(spark, [], PAGES_SCHEMA)).collect() == []
