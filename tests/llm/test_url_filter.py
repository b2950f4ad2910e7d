"""URL filter tests. All URLs are synthetic."""

import re

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from flatsift.llm import queries
from flatsift.llm.url_filter import GlobAutomaton, Rule, apply_url_rules
from flatsift.sources.inline import create_inline_table
from tests.llm.corpora import (
    assert_matches_named_sql,
    collect_sorted_by_id,
    write_corpus,
)

URL_CASES = {
    "https://WWW.Example.com/en/a?b=/c#d": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://awww.example.com/en/\n": (
        "awww.example.com",
        "/en/\n",
        "example.com/en/",
        "block",
    ),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "x://net/fr/é": ("net", "/fr/é", "net/fr/", "block"),
    "http://É.org/a.net/es/": ("É.org", "/a.net/es/", None, "allow"),
    "http://a.com?to=http://b.net/es/": ("a.com", "", None, "allow"),
    "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
    "a.net/es/": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def matches_glob(glob, text):
    wildcard_regexes = {"*": "[^/]*", "?": "[^/]"}
    pattern = "".join(
        ".*" if len(s) > 1 else wildcard_regexes.get(s, re.escape(s))
        for s in re.findall(r"\*+|.", glob)
    )
    return re.fullmatch(pattern, text) is not None


@given(
    st.lists(st.text("aé/.*?", max_size=7), max_size=60),
    st.lists(st.text("aé/.z", max_size=8), min_size=1),
)
def test_glob_automaton_matches_regex_reference(globs, texts):
    expected = [
        next(
            (i for i, glob in enumerate(globs) if matches_glob(glob, text)), len(globs)
        )
        for text in texts
    ]
    assert GlobAutomaton(globs).first_match(pa.array(texts)).tolist() == expected


def test_globs_match_across_state_bitset_word_boundaries():
    automaton = GlobAutomaton(
        [f"*.site{i}.org/{'x' * (i % 90)}?/**" for i in range(300)]
    )
    urls = [f"m.site{i}.org/{'x' * (i % 90)}y/z/" for i in range(301)]
    assert automaton.n_words > 200
    assert automaton.first_match(pa.array(urls)).tolist() == list(range(301))


def test_longest_matching_rule_takes_precedence(spark, tmp_path, sample):
    input_dir = write_corpus(tmp_path, pages=list(enumerate(URL_CASES)))
    assert [
        row[1:] for row in collect_sorted_by_id(queries.url_verdicts(spark, input_dir))
    ] == list(URL_CASES.values())
    for corpus_dir in (input_dir, sample("sf0.01")):
        assert_matches_named_sql(
            queries.url_verdicts(spark, corpus_dir), corpus_dir, "url_verdicts"
        )


def test_ties_resolve_to_first_rule_and_long_urls_are_not_truncated(spark):
    urls_df = create_inline_table(
        spark,
        enumerate(["x://h/" + "a" * 50_000 + ".exe", "x://h/a.txt"]),
        "id long, url string",
    )
    rules = [Rule.for_glob("block", "**a*a*.exe"), Rule.for_glob("allow", "h/**aa.ex?")]
    assert [
        row.verdict
        for row in collect_sorted_by_id(apply_url_rules(urls_df, rules, default="ask"))
    ] == ["block", "ask"]
    assert [
        row.verdict for row in collect_sorted_by_id(apply_url_rules(urls_df, []))
    ] == ["allow", "allow"]
