"""All URLs and rules in these tests are synthetic."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from terraloom.llm.queries import SITE_RULES, url_verdicts
from terraloom.llm.url_filter import (
    MAX_STATES,
    GlobAutomaton,
    classify_urls,
    build_site_rules,
)
from tests.building import make_df
from tests.comparing import assert_matches_sql
from tests.llm.corpora import by_id, with_conflicting_columns

GLOB_TO_REGEX = {
    "a": "a",
    "b": "b",
    "é": "é",
    "/": "/",
    "?": "[^/]",
    "*": "[^/]*",
    "**": ".*",
    r"\*": r"\*",
}
GLOBS = st.lists(
    st.lists(st.sampled_from(list(GLOB_TO_REGEX)), max_size=7).map("".join), max_size=40
)


@settings(deadline=None, database=None, max_examples=300)
@given(GLOBS, st.lists(st.text("ab/é*漢", max_size=6), max_size=20))
def test_glob_automaton_matches_equivalent_regexes(globs, texts):
    patterns = [
        re.sub(r"\\\*|\*\*|.", lambda match: GLOB_TO_REGEX[match[0]], glob)
        for glob in globs
    ] + [".*"]
    expected = [
        next(i for i, pattern in enumerate(patterns) if re.fullmatch(pattern, text))
        for text in texts
    ]
    assert (
        GlobAutomaton(globs).first_match(pa.array(texts, pa.string())).tolist()
        == expected
    )


def test_glob_states_can_span_multiple_bitset_words():
    globs = [f"{'x' * n}*{'y' * 70}" for n in range(150, 0, -1)]
    texts = pa.array([f"{'x' * n}-{'y' * 70}" for n in range(150, -1, -1)])
    assert GlobAutomaton(globs).first_match(texts).tolist() == list(range(151))


def test_rejects_rules_exceeding_max_states():
    with pytest.raises(ValueError, match="states"):
        GlobAutomaton(["x" * MAX_STATES])


def test_longest_site_rule_takes_precedence(spark):
    cases = [
        (
            "https://A.Example.COM/en/x?y#z",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        ("https://example.com/en/", "example.com", "/en/", "example.com/en/", "block"),
        (
            "https://m.www.example.com/en/x",
            "m.www.example.com",
            "/en/x",
            "www.example.com/en/",
            "allow",
        ),
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("https://example.com?to=/en/", "example.com", "", None, "allow"),
        ("https://example.org/a.net/es/", "example.org", "/a.net/es/", None, "allow"),
        ("https://example.net:80/es/", "example.net:80", "/es/", None, "allow"),
        ("a/b://É.net/fr/\nx://y", "É.net", "/fr/\nx://y", "net/fr/", "block"),
        (
            f"http://{'x' * 20_000}.net/es/",
            f"{'x' * 20_000}.net",
            "/es/",
            "net/es/",
            "block",
        ),
        *((url, "", "", None, "allow") for url in ("example.net/es/", "", None, None)),
    ]
    pages = make_df(
        spark,
        [(i, case[0]) for i, case in enumerate(cases)],
        "page_id long, url string",
    )
    actual = by_id(
        classify_urls(with_conflicting_columns(pages), SITE_RULES), "page_id"
    )
    assert [
        tuple(row[name] for name in ("url", "host", "path", "rule", "verdict"))
        for row in actual
    ] == cases
    assert {row["a.b"] for row in actual} == {"mine"}


def test_ties_resolve_to_block_and_site_rules_match_literally(spark):
    rules = build_site_rules(
        [
            ("allow", "a.org", "/"),
            ("block", "org", "/bc"),
            ("block", "a.org", "/*/long"),
        ]
    )
    pages = make_df(
        spark,
        [(0, "x://a.org/bc"), (1, "x://a.org/z/long"), (2, "x://a.org/*/long")],
        "id long, url string",
    )
    assert [row["verdict"] for row in by_id(classify_urls(pages, rules), "id")] == [
        "block",
        "allow",
        "block",
    ]
    assert {
        row.verdict for row in classify_urls(pages, [], default="block").collect()
    } == {"block"}
    assert classify_urls(pages.limit(0), rules).count() == 0


def test_sample_data_matches_sql(spark, data_root):
    assert_matches_sql(
        url_verdicts(spark, str(data_root / "sf0.1")),
        "url_verdicts",
        str(data_root / "sf0.1"),
    )
