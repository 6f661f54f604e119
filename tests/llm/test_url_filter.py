import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelstat.frames import create_local_df
from reelstat.llm import queries
from reelstat.llm.url_filter import (
    ALLOW,
    BLOCK,
    GlobAutomaton,
    UrlRule,
    classify_urls,
    site_rule,
)
from reelstat.llm.urls import written_parts
from tests.compare import assert_matches_sql, assert_same_rows, get_final_plan
from tests.llm.samples import with_conflicting_columns

WILDCARD_PATTERNS = {"?": "[^/]", "*": "[^/]*"}


def matches_glob(glob, text):
    parts = re.findall(r"\\.|\*+|.", glob, re.DOTALL)
    pattern = "".join(
        (
            ".*"
            if part.startswith("**")
            else WILDCARD_PATTERNS.get(part, re.escape(part[-1]))
        )
        for part in parts
    )
    return re.fullmatch(pattern, text, re.DOTALL) is not None


def apply_url_rules(spark, urls, rules, **options):
    pages_df = create_local_df(spark, [(url,) for url in urls], "url string").coalesce(
        2
    )
    return classify_urls(pages_df, rules, **options)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("ab/é*?\\", max_size=9), max_size=40),
    st.lists(st.text("abc/é*🙂", max_size=8), max_size=20),
)
def test_automaton_first_match_agrees_with_regex(globs, texts):
    expected = [
        next(
            (i for i, glob in enumerate(globs) if matches_glob(glob, text)), len(globs)
        )
        for text in texts
    ]
    assert GlobAutomaton(globs).first_match(texts).tolist() == expected


def test_glob_can_span_multiple_bitmask_words():
    automaton = GlobAutomaton(["x" * 61, "a" * 100 + "*" + "b" * 100, "**"])
    texts = ["a" * 100 + "--" + "b" * 100, "a" * 100 + "/" + "b" * 100, "x" * 61]
    assert automaton.first_match(texts).tolist() == [1, 2, 0]


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://Example.COM/en/a?b#c",
            "example.com",
            "/en/a",
            "example.com/en/",
            BLOCK,
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        (
            "http://awww.example.com/en/",
            "awww.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", ALLOW),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("http://example.com?x=/en/", "example.com", "", None, ALLOW),
        ("http://example.org/a.net/es/", "example.org", "/a.net/es/", None, ALLOW),
        ("http://example.net:80/es/", "example.net:80", "/es/", None, ALLOW),
        ("://net/fr/\nx://y", "net", "/fr/\nx://y", "net/fr/", BLOCK),
        ("ftp://É.net/es/", "É.net", "/es/", "net/es/", BLOCK),
        (
            "x://net/es/" + "a" * 500_000,
            "net",
            "/es/" + "a" * 500_000,
            "net/es/",
            BLOCK,
        ),
        ("example.com/en/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    urls = [case[0] for case in cases]
    assert_same_rows(
        apply_url_rules(spark, urls, queries.SITE_RULES, parts=written_parts), cases
    )


def test_obfuscated_urls_do_not_bypass_rules(spark):
    # The username and password are dummy test values.
    urls = [
        "http://example.com:8080/en/",
        "http://www.example.com:p@ss@EXAMPLE.com./en/",
        "http://%45xample.com/%65%6e/",
        "http://example.com/de/../en/.",
        "http://example.com/../%2E%2e//en//a/..?b",
        " http:\\\\exam\tple.com\\en\\\n ",
    ]
    expected = [(url, "example.com", "/en/", "example.com/en/", BLOCK) for url in urls]
    assert_same_rows(apply_url_rules(spark, urls, queries.SITE_RULES), expected)


def test_canonicalization_preserves_significant_url_differences(spark):
    cases = [
        ("x://h/a%2fb%c3%a9%2541%zz%4", "h", "/a%2Fb%C3%A9%2541%zz%4"),
        ("x://h/A/.b/.../c..", "h", "/A/.b/.../c.."),
        ("x://[2001:DB8::1]:80", "[2001:db8::1]", "/"),
        ("x://h/a@b:1#../c", "h", "/a@b:1"),
        ("x://h/" + "%61" * 100_000, "h", "/" + "a" * 100_000),
        ("h/a", "", ""),
        ("", "", ""),
        (None, "", ""),
    ]
    assert_same_rows(
        apply_url_rules(spark, [case[0] for case in cases], [])["url", "host", "path"],
        cases,
    )


def test_block_wins_ties_and_unmatched_urls_use_default(spark):
    rules = [
        site_rule(ALLOW, "a.test"),
        site_rule(BLOCK, "A.test"),
        site_rule(ALLOW, "b.test", "/*"),
        UrlRule("papers", ALLOW, ("**/20??/*.pdf",)),
    ]
    urls = [
        "x://a.test",
        "x://a.tests",
        "x://b.test/*1",
        "x://b.test/1",
        "x://c/d/2024/e.pdf",
    ]
    rows = (
        apply_url_rules(spark, urls, rules, default=BLOCK)
        .select("rule", "verdict")
        .collect()
    )
    assert rows == [
        ("a.test", BLOCK),
        (None, BLOCK),
        ("b.test/*", ALLOW),
        (None, BLOCK),
        ("papers", ALLOW),
    ]


def test_handles_empty_rules_empty_input_and_conflicting_columns(spark):
    assert apply_url_rules(spark, [], queries.SITE_RULES).count() == 0
    pages_df = with_conflicting_columns(
        spark.sql("SELECT 'x://h/p' AS url"), "host", "rule", "a.b"
    )
    assert classify_urls(pages_df, []).collect() == [
        ("x://h/p", "h", None, "mine", "/p", ALLOW)
    ]


def test_rejects_invalid_rules():
    with pytest.raises(ValueError):
        site_rule("maybe", "com")
    with pytest.raises(ValueError):
        site_rule(BLOCK, "com", "en/")


def test_url_verdicts_match_sql_without_shuffle(spark, small_data):
    verdicts_df = queries.url_verdicts(spark, small_data)
    assert_matches_sql(verdicts_df, queries.URL_VERDICTS_SQL, small_data)
    plan = get_final_plan(verdicts_df)
    assert (
        "Exchange" not in plan and "html" not in plan and plan.count("in_slices") == 1
    )
