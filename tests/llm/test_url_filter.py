"""Tests for URL filtering. All URLs are synthetic."""

import random
import re

import duckdb

from leadhouse.definitions import load_sql_definition
from leadhouse.llm import url_filter
from leadhouse.llm.queries import SITE_RULES, url_verdicts
from leadhouse.llm.url_filter import BLOCK, GlobAutomaton, SiteRule, evaluate_urls
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_corpus

GLOB_TO_REGEX = {
    "**": ".*",
    "*": "[^/]*",
    "?": "[^/]",
    r"\*": r"\*",
    "a": "a",
    "é": "é",
    "/": "/",
}
URL_VARIANT_CASES = {
    "http://spam-farm.example.org": "block",
    "http://user@FREE-BETS.example.org.:8080/x": "block",
    "http://%63asino.example.org/": "block",
    "http://a%2F.casino.example.org/": "block",
    "http://example.org//./%77p-admin/x": "block",
    "http://example.org/%77p-admin/100%": "block",
    "http://example.org/a/b/../../../wp-admin/x": "block",
    "http://example.org/a/%2e%2E/wp-admin/x/..": "block",
    "http://example.org/" + "a/" * 3000 + "../" * 3000 + "login": "block",
    "http://example.org/a/b/setup.EXE?x=1": "block",
    "http://example.org/wp-admin/../news": "allow",
    "http://example.org/a/.../wp-admin/x": "allow",
    "http://alphabets.example.org/100%": "allow",
    "http://example.org/%ff%00": "allow",
    "http://example.org/casino.html": "allow",
}


def run_url_filter(spark, urls, *rules, **options):
    pages = make_corpus(spark, [(None, url) for url in urls], "page_id", "url")
    return evaluate_urls(pages, *rules, **options).select(
        "url", "host", "path", "rule", "verdict"
    )


def test_glob_automaton_matches_regex_reference(monkeypatch):
    monkeypatch.setattr(url_filter, "STATE_WORDS_AT_ONCE", 500)
    rng = random.Random(0)
    token_groups = [["*", "**", "?", "a"], ["a", "é", "/", r"\*", "?"]]
    for _ in range(40):
        globs = [
            [rng.choice(tokens) for tokens in token_groups * rng.randint(2, 6)]
            for _ in range(rng.randint(0, 60))
        ]
        regexes = [
            re.compile("".join(map(GLOB_TO_REGEX.get, glob)), re.DOTALL)
            for glob in globs
        ]
        texts = [
            "".join(rng.choices("aaé/*\n😀", k=rng.randint(0, 14))) for _ in range(300)
        ]
        expected = [
            next((n for n, regex in enumerate(regexes) if regex.fullmatch(text)), None)
            for text in texts
        ]
        assert (
            GlobAutomaton(["".join(glob) for glob in globs]).first_matches(texts)
            == expected
        )


def test_pattern_can_span_multiple_state_words():
    automaton = GlobAutomaton(["x" * 100 + "*" + "y" * 100])
    assert automaton.first_matches(["x" * 150 + "y" * 100, "x" * 99 + "y" * 101]) == [
        0,
        None,
    ]


def test_longest_matching_site_rule_takes_precedence(spark):
    expected = [
        (
            "http://A.Example.com/en/1?x#y",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        ("http://example.com/en/", "example.com", "/en/", "example.com/en/", "block"),
        (
            "http://m.www.example.com/en/1",
            "m.www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://example.org/x.net/es/", "example.org", "/x.net/es/", None, "allow"),
        (
            "x://É.example.net/fr/a://b",
            "É.example.net",
            "/fr/a://b",
            "net/fr/",
            "block",
        ),
        (
            "http://example.net/es/" + "a" * 20_000,
            "example.net",
            "/es/" + "a" * 20_000,
            "net/es/",
            "block",
        ),
        ("example.net/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    assert_same_rows(
        run_url_filter(spark, [row[0] for row in expected], SITE_RULES), expected
    )


def test_blocklist_matches_normalised_urls(spark):
    assert_same_rows(
        run_url_filter(spark, URL_VARIANT_CASES).select("url", "verdict"),
        URL_VARIANT_CASES.items(),
    )


def test_sql_definition_matches_normalised_urls():
    conn = duckdb.connect()
    conn.execute("CREATE TABLE pages (page_id bigint, url varchar)")
    conn.executemany(
        "INSERT INTO pages VALUES (?, ?)", list(enumerate(URL_VARIANT_CASES))
    )
    result = conn.sql(load_sql_definition(url_verdicts)).select("page_id, verdict")
    assert_same_rows(result.fetchall(), enumerate(URL_VARIANT_CASES.values()))


def test_site_rule_treats_wildcards_as_literals(spark):
    df = run_url_filter(
        spark,
        ["x://a.example/*", "x://a.example/b"],
        [SiteRule(BLOCK, "example", "/*")],
        globs=(),
    )
    assert_same_rows(df.select("path", "verdict"), [("/*", "block"), ("/b", "allow")])


def test_empty_input_returns_no_rows(spark):
    assert run_url_filter(spark, []).collect() == []
