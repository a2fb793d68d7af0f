"""Test URL classification and check that the rule index does not change verdicts. All URLs are synthetic."""

import random
import re
from dataclasses import astuple

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    ascii_lower,
    create_dataframe,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)
from thermowatch.llm import url_rules
from thermowatch.llm.queries import url_verdicts
from thermowatch.llm.url_rules import (
    ALLOW,
    BLOCK,
    classify_urls,
    pattern_rule,
    site_rule,
)

SITE_RULES = {
    ("net", "/"): BLOCK,
    ("example.net", "/en/"): ALLOW,
    ("example.com", "/de/"): BLOCK,
    ("org", "/fr/"): ALLOW,
}
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/",
    "://",
    "http://net/",
    "http://example.net",
    "http://example.net?/en/",
    "HTTP://WWW.EXAMPLE.NET/en/x#y",
    "http://example.net/EN/",
    "http://myexample.net/en/",
    "http://example.net:8080/en/",
    "http://planet/",
    "http://a.com/example.com/de/",
    "http://a.com/?next=http://b.net/",
    "http://É\n.\u212a.org/fr/\n",
    "http://" + "a." * 50_000 + "net/" + "b/" * 50_000,
]


def match_site_rules(url: str | None) -> tuple:
    without_scheme = (url or "").partition("://")[2]
    host = re.split("[/?#]", without_scheme)[0]
    path, host = re.split("[?#]", without_scheme[len(host) :])[0], ascii_lower(host)
    matches = [
        site
        for site in SITE_RULES
        if f".{host}".endswith(f".{site[0]}") and path.startswith(site[1])
    ]
    longest_match = max(matches, key=lambda site: len("".join(site)), default=None)
    return (
        host,
        path,
        longest_match and "".join(longest_match),
        SITE_RULES.get(longest_match),
    )


def test_url_verdicts_match_reference(spark, sample, tmp_path):
    pages = [*read_rows(sample, "pages"), *((None, url) for url in EDGE_CASE_URLS * 2)]
    expected = []
    for page_id, url in pages:
        host, path, rule, verdict = match_site_rules(url)
        is_low_value = re.search(
            r"\b(casino|ads|adult-x|spam-farm|cheap-pills|free-bets)\b", host
        )
        expected.append(
            (page_id, host, path, rule, verdict or (BLOCK if is_low_value else ALLOW))
        )
    assert_same_rows(
        url_verdicts(spark, write_corpus(tmp_path, pages=pages))
        .drop("pattern")
        .toArrow(),
        expected,
    )


@pytest.mark.parametrize(
    ("pattern", "tokens", "fits", "does_not_fit"),
    [
        ("||ads^", ("ads",), "m.ads-track.test/", "roads.test/x.ads/"),
        ("^ads^", ("ads",), "a.test/ADS", "a.test/adsl"),
        ("ads", (), "roads.test", "a.test/ad"),
        ("/img/*.gif|", ("img", "gif"), "a.test/img/a.gif/b.gif", "a.test/img/a.gif?x"),
        ("/ban*er/x", (), "a.test/banner/xl", "a.test/banner/"),
        ("?a=(1)", ("a", "1"), "a.test/?a=(1)", "a.test/a=1"),
        ("a*a*a*a*a*b", (), "a" * 9 + "b", "a" * 50_000),
    ],
)
def test_pattern_rule_extracts_tokens_and_matches_urls(
    pattern, tokens, fits, does_not_fit
):
    rule = pattern_rule(BLOCK, pattern)
    assert rule.tokens == tokens
    assert re.match(rule.expression, fits) and not re.match(
        rule.expression, does_not_fit
    )


def test_rule_index_matches_linear_scan(spark):
    rng = random.Random(1)
    parts = ["ad", "ads", "x", "7", ".", "/", "-"]
    patterns = {"".join(rng.choices([*parts, "^", "*"], k=5)) for _ in range(300)}
    rules = [
        pattern_rule(BLOCK, rng.choice(["", "||"]) + pattern + rng.choice(["", "|"]))
        for pattern in sorted(patterns)
    ]
    urls = ["".join(rng.choices(parts, k=8)) for _ in range(1000)]
    rules_by_priority = sorted(rules, key=lambda rule: (-len(rule.text), rule.text))
    expected = [
        (
            page_id,
            next(
                (
                    rule.text
                    for rule in rules_by_priority
                    if re.match(rule.expression, url)
                ),
                None,
            ),
        )
        for page_id, url in enumerate(urls)
    ]
    pages_df = create_dataframe(
        spark, [(page_id, f"http://{url}") for page_id, url in enumerate(urls)], "pages"
    )
    assert len({pattern for _, pattern in expected}) > 30
    assert_same_rows(
        classify_urls(pages_df, rules).select("page_id", "pattern").toArrow(), expected
    )


def test_rules_are_indexed_by_least_frequent_url_token(spark):
    rules = [site_rule(BLOCK, f"www.site{i}.test/") for i in range(500)] + [
        site_rule(BLOCK, "news.rare/")
    ]
    pages_df = create_dataframe(
        spark, [(1, "www.site7.test/news"), (2, "www.other.test/news")], "pages"
    )
    tokens = url_rules._rarest_tokens(pages_df, F.col("url"), rules)
    assert tokens == [*(f"site{i}" for i in range(500)), "rare"]
    assert url_rules._RuleIndex(list(map(astuple, rules)), tokens).candidates(
        "www.site7.test/news"
    ) == [7]


def test_site_rule_matches_path_prefix_ending_mid_token(spark):
    urls = [
        "x://a.test/ads/x",
        "x://a.test/ad",
        "x://a.test/v1/page23",
        "x://a.test/bad",
        "x://a.test/v1/page",
    ]
    rules = [site_rule(BLOCK, "a.test/ad"), site_rule(BLOCK, "a.test/v1/page2")]
    classified_df = classify_urls(
        create_dataframe(spark, list(enumerate(urls)), "pages"), rules
    )
    assert [row.verdict for row in sorted(classified_df.collect())] == [
        BLOCK,
        BLOCK,
        BLOCK,
        ALLOW,
        ALLOW,
    ]


def test_site_rules_override_patterns_and_ties_resolve_to_block(spark):
    rules = [
        site_rule(ALLOW, "a.test"),
        pattern_rule(BLOCK, "/a/long/pattern"),
        pattern_rule(ALLOW, "*"),
    ]
    rules += [site_rule(verdict, "b.test/") for verdict in (ALLOW, BLOCK)]
    urls = [
        "x://a.test/a/long/pattern",
        "x://a.tested/a/long/pattern",
        "x://b.test/",
        "x://c.test",
        None,
    ]
    classified_df = classify_urls(
        with_conflicting_columns(
            create_dataframe(spark, list(enumerate(urls)), "pages")
        ),
        rules,
        default=BLOCK,
    )
    assert [row.verdict for row in sorted(classified_df.collect())] == [
        ALLOW,
        BLOCK,
        BLOCK,
        ALLOW,
        BLOCK,
    ]
    assert_conflicting_columns_preserved(classified_df, "host", "path", "verdict")


def test_handles_empty_pages_and_rules_and_rejects_invalid_verdict(spark, empty_corpus):
    assert url_verdicts(spark, empty_corpus).collect() == []
    assert (
        classify_urls(create_dataframe(spark, [(1, "x://a.test")], "pages"), [])
        .first()
        .verdict
        == ALLOW
    )
    with pytest.raises(ValueError):
        site_rule("deny", "a.test")
