"""The token index agrees with a full rule scan and returns few candidates. All URLs are synthetic."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugelake.llm.queries import SITE_RULES
from gaugelake.llm.url_filter import (
    RuleIndex,
    UrlRule,
    classify_urls,
    default_blocklist_rules,
)
from tests.llm.corpora import collect_row_counts, with_conflicting_columns

LONG_PATH = "/a." * 50_000
# url: host, path, rule, pattern, verdict
CASES = {
    None: ("", "", None, None, "allow"),
    "": ("", "", None, None, "allow"),
    "example.org/es/": ("", "", None, None, "allow"),
    "http://example.org": ("example.org", "", None, None, "allow"),
    "http://example.org?/es/": ("example.org", "", None, None, "allow"),
    "http://org/": ("org", "/", "org/", None, "allow"),
    "HTTP://É.Example.ORG/es/x#y": (
        "É.example.org",
        "/es/x",
        "example.org/es/",
        None,
        "block",
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", None, "allow"),
    "http://myexample.org/es/": ("myexample.org", "/es/", "org/", None, "allow"),
    "x://a\n.example.org/en/12?b": (
        "a\n.example.org",
        "/en/12",
        "example.org/en/1",
        None,
        "block",
    ),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, None, "allow"),
    "x://a.net/b://c.com/de/": ("a.net", "/b://c.com/de/", None, None, "allow"),
    "http://free-bets.com/fr/": ("free-bets.com", "/fr/", "com/fr/", None, "allow"),
    "http://free-bets.com/en/": ("free-bets.com", "/en/", None, "^bets^", "block"),
    "http://alphabets.net/casino": ("alphabets.net", "/casino", None, None, "allow"),
    f"http://a.com{LONG_PATH}": ("a.com", LONG_PATH, None, None, "allow"),
}


def test_classifies_edge_case_urls_and_preserves_duplicates(spark):
    pages_df = spark.createDataFrame(
        [(None, url) for url in CASES] * 2, "page_id long, url string"
    )
    classified_df = classify_urls(
        with_conflicting_columns(pages_df), [*SITE_RULES, *default_blocklist_rules()]
    )
    expected = Counter({(url, *outcome): 2 for url, outcome in CASES.items()})
    assert (
        collect_row_counts(
            classified_df, "url", "host", "path", "rule", "pattern", "verdict"
        )
        == expected
    )


def test_uses_default_verdict_without_rules(spark):
    pages_df = spark.createDataFrame([("http://a.org/",)], "url string")
    assert classify_urls(pages_df, [], default="block").first().verdict == "block"


@pytest.mark.parametrize(
    ("pattern", "address", "fits"),
    [
        ("/ads/*.gif^", "a.net/ADS/big/x.gif?y", True),
        ("/ads/*.gif^", "a.net/ads/x.gifs", False),
        ("/ads/*.gif^", "a.net/ads/x.gifs/y.gif", True),
        ("^track^", "track.net/", True),
        ("^track^", "soundtrack.net/", False),
        ("track", "soundtracks.net/", True),
        ("a*a*a*a*a*a*b", "a" * 20_000, False),
    ],
    ids=range(7),
)
def test_wildcards_and_separators(pattern, address, fits):
    assert UrlRule.pattern("block", pattern).fits(address) == fits


@settings(deadline=None, max_examples=300)
@given(
    patterns=st.lists(st.text("abB./*^", min_size=1, max_size=6), max_size=12),
    sites=st.lists(
        st.tuples(st.text("ab.", max_size=3), st.sampled_from(["", "/", "/a", "/B/"]))
    ),
    addresses=st.lists(st.text("abB./?", max_size=10), max_size=20),
)
def test_index_candidates_include_all_matching_rules(patterns, sites, addresses):
    rules = {UrlRule.pattern("block", pattern) for pattern in patterns}
    rules |= {UrlRule.site("allow", host, path) for host, path in sites}
    index = RuleIndex(rules, {"a": 5, "b": 2})
    for address in addresses:
        assert {rule for rule in rules if rule.fits(address)} <= set(
            index.candidates(address)
        )


def test_rule_is_indexed_by_rarest_token():
    rules = [UrlRule.site("block", f"www.site{i}.com") for i in range(10_000)]
    index = RuleIndex(rules, {"www": 900, "com": 800, "site7": 3})
    assert index.candidates("www.site7.com/") == [rules[7]]
    assert index.candidates("www.other.com/") == []


def test_block_rule_takes_precedence_on_tie():
    rules = [UrlRule.site(verdict, "a.org") for verdict in ("allow", "block")]
    assert RuleIndex(rules, {}).deciding_rule("a.org/").verdict == "block"
