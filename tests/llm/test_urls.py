import random
import re
import string

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st

from tabsift.llm import jobs, jobs_sql
from tabsift.llm.globs import GlobAutomaton, escape
from tabsift.llm.urls import ALLOW, BLOCK, Rule, sort_by_specificity, with_url_verdicts
from tabsift.runtime import create_small_dataframe
from tests.checks import assert_same_rows, get_executed_plan
from tests.llm.corpus import with_extra_columns

# Synthetic test cases: (URL, expected site rule, expected verdict).
CASES = [
    ("https://A.Example.NET/en/1?x=/de/#top", "example.net/en/", ALLOW),
    ("https://example.net/EN/1", "net/", BLOCK),
    ("https://notexample.net/en/", "net/", BLOCK),
    ("http://net/", "net/", BLOCK),
    ("http://internet/", None, ALLOW),
    ("http://a.net?path=/", None, ALLOW),
    ("http://a.net:80/", None, ALLOW),
    ("http://a.org/b.net/", None, ALLOW),
    ("http://casino.org/fr/a://b", "org/fr/", ALLOW),
    ("http://www.casino-win.org/es/", None, BLOCK),
    ("http://roads.org/login-help", None, ALLOW),
    ("http://É.org/" + "x/" * 10_000 + "setup.exe", None, BLOCK),
    ("example.net/de/", None, ALLOW),
    ("", None, ALLOW),
    (None, None, ALLOW),
]


def make_pages_df(spark, urls):
    return create_small_dataframe(spark, enumerate(urls), "page_id bigint, url string")


def glob_to_regex(pattern):
    return "".join(
        {"**": ".*", "*": "[^/]*", "?": "[^/]"}.get(token, token)
        for token in re.findall(r"\*\*|.", pattern)
    )


@settings(max_examples=200)
@given(
    st.lists(st.text("ab/*?", max_size=7), max_size=8),
    st.lists(st.text("ab/😀", max_size=8)),
    st.integers(0, 130),
)
def test_automaton_matches_regex_across_word_boundaries(patterns, texts, padding):
    patterns = ["c" * (padding + 1), *patterns]
    matches = [
        [
            n
            for n, pattern in enumerate(patterns)
            if re.fullmatch(glob_to_regex(pattern), text)
        ]
        for text in texts
    ]
    assert GlobAutomaton(patterns).first_matches(texts).tolist() == [
        min(indices, default=-1) for indices in matches
    ]


def test_automaton_preserves_state_for_long_texts_in_mixed_length_batch():
    rng = random.Random(0)
    patterns = ["c" * 60, "a**b/", "b*/**a?", "/**/*b", "?a**", "**ab"]
    texts = [
        "".join(rng.choices("ab/", k=length))
        for length in [*range(40)] * 5 + [*range(500, 1500, 50)]
    ]
    matches = [
        [
            n
            for n, pattern in enumerate(patterns)
            if re.fullmatch(glob_to_regex(pattern), text)
        ]
        for text in texts
    ]
    assert GlobAutomaton(patterns).first_matches(texts).tolist() == [
        min(indices, default=-1) for indices in matches
    ]


def reference_verdict(url, site_rules):
    """Return (host, path, rule, verdict) by parsing the URL and checking every site rule."""
    host, slash, rest = (
        (url or "").partition("://")[2].split("?")[0].split("#")[0].partition("/")
    )
    host, path = (
        host.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)),
        slash + rest,
    )
    matches = [
        (site + prefix, verdict)
        for verdict, site, prefix in site_rules
        if (host == site or host.endswith(f".{site}")) and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(
            matches,
            key=lambda rule: (len(rule[0]), rule[1] == BLOCK),
            default=(None, ALLOW),
        ),
    )


def test_site_rules_match_brute_force_reference_on_random_urls(spark):
    rng = random.Random(0)
    hosts = ["net", "a.net", "ab.a.net", "org", "a*.org"]
    prefixes = ["/", "/en", "/en/", "/en/a*"]
    site_rules = [
        (rng.choice([ALLOW, BLOCK]), host, prefix)
        for host in hosts
        for prefix in rng.sample(prefixes, 3)
    ]
    # Components of synthetic URLs; many combinations are malformed.
    url_parts = [
        ["http://", "https://", "x://", "://", ":/", ""],
        ["", "a.", "A.", "ab.a.", "ba.", "a*.", "É.", ".", "u@"],
        ["net", "NET", "org", "net:80", "netx", ""],
        ["", "/", "/en", "/en/", "/EN/", "/en/a*", "/en/ab", "/a.net/", "/x://org/"],
        ["", "", "?/en/", "#a?b", "\n", "/😀"],
    ]
    urls = [
        None,
        "http://a.net/en/" + "x/" * 100_000,
        *("".join(map(rng.choice, url_parts)) for _ in range(3000)),
    ]
    rules = sort_by_specificity([Rule.site(*site_rule) for site_rule in site_rules])
    rows = sorted(
        with_url_verdicts(make_pages_df(spark, urls), rules, bare_host=False).collect()
    )
    assert [(row.host, row.path, row.rule, row.verdict) for row in rows] == [
        reference_verdict(u, site_rules) for u in urls
    ]
    assert len({row.rule for row in rows}) > 10


def test_automaton_handles_thousands_of_patterns_and_escaped_wildcards():
    automaton = GlobAutomaton(
        [escape("a*?\\"), *(f"*.site{n}.org/**" for n in range(1, 3000))]
    )
    texts = ["a*?\\", "abc\\", *(f"www.site{n}.org/x" for n in range(2800, 3001))]
    assert automaton.first_matches(texts).tolist() == [0, -1, *range(2800, 3000), -1]


def test_job_applies_longest_matching_rule_and_matches_reference_sql(
    spark, small, tmp_path
):
    fixture_urls = [
        row.url for row in spark.read.parquet(f"{small.folder}/pages.parquet").collect()
    ]
    make_pages_df(spark, [*(url for url, *_ in CASES), *fixture_urls]).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    rows = sorted(jobs.url_verdicts(spark, str(tmp_path)).collect())
    assert [(row.rule, row.verdict) for row in rows[: len(CASES)]] == [
        case[1:] for case in CASES
    ]
    assert rows[0][1:3] == ("a.example.net", "/en/1") and rows[len(CASES) - 1][1:3] == (
        "",
        "",
    )
    connection = duckdb.connect().execute(
        f"CREATE VIEW pages AS FROM '{tmp_path}/pages.parquet/*.parquet'"
    )
    assert_same_rows(rows, connection.execute(jobs_sql.URL_VERDICTS).fetchall())


def test_credentials_ports_and_duplicates_do_not_bypass_rules(spark):
    rules = sort_by_specificity(
        [Rule.site(ALLOW, "bad.org"), Rule.site(BLOCK, "bad.org")]
    )
    urls = [
        "http://user@BAD.org.:8080",
        "ftp://x.bad.org#a",
        "ftp://x.bad.org#a",
        "http://bad.org@good.org/",
        None,
    ]
    verdicts_df = with_url_verdicts(
        with_extra_columns(make_pages_df(spark, urls), "winner", "Host", "verdict"),
        rules,
    )
    assert [(row.verdict, row.winner) for row in verdicts_df.collect()] == [
        (BLOCK, "extra")
    ] * 3 + [(ALLOW, "extra")] * 2
    assert "Exchange" not in get_executed_plan(verdicts_df)


def test_handles_empty_input_and_empty_rules(spark):
    assert with_url_verdicts(make_pages_df(spark, [])).collect() == []
    assert (
        with_url_verdicts(make_pages_df(spark, ["http://a/"]), [], default=BLOCK)
        .first()
        .verdict
        == BLOCK
    )
