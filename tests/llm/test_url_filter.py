"""Tests for URL rules and their propagation across aliases. All URLs and pages are synthetic."""

import random
import re

import pytest

from tagloom.llm import queries
from tagloom.llm.contraction import connected_components_by_contraction
from tagloom.llm.url_filter import (
    declared_aliases,
    implied_aliases,
    apply_url_rules,
    create_rule_table,
)
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import assert_same_rows, run_sql, tuples

RULES = [
    *queries.URL_RULES,
    ("block", "Tie.test", "/a"),
    ("allow", "tie.test", "/a"),
    ("block", "bad.test", None),
]


def run_url_filter(
    spark, urls: list[str | None], aliases: list[tuple] = (), rules: list[tuple] = RULES
):
    pages_df = with_conflicting_columns(
        table(
            spark,
            "page_id bigint, url string, host string, rule string",
            enumerate(urls),
        )
    )
    return apply_url_rules(
        pages_df,
        create_rule_table(spark, rules),
        table(spark, "url string, target string", aliases),
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://www.EXAMPLE.org/es/1?x=/en/1": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/19#top": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "x ://É.com/de/\n/http://b.org/": (
            "É.com",
            "/de/\n/http://b.org/",
            "com/de/",
            "block",
        ),
        "http://"
        + "a." * 5000
        + "com/fr/": ("a." * 5000 + "com", "/fr/", "com/fr/", "allow"),
        "http://tie.test/a": ("tie.test", "/a", "tie.test/a", "allow"),
        "http://bad.test": ("bad.test", "", "bad.test", "block"),
        "file:///de/": ("", "/de/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls = [*cases, *cases]
    verdicts_df = run_url_filter(
        spark, urls, rules=[*RULES, *RULES, (None, "com", "/"), ("block", None, "")]
    )
    assert sorted(verdicts_df.drop("blocked_alias").collect()) == [
        (page_id, *cases[url]) for page_id, url in enumerate(urls)
    ]


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    chain = [f"http://short.test/{n}" for n in range(12)]
    aliases = [
        *zip(chain, chain[1:]),
        (chain[-1], "http://bad.test/uncrawled"),
        ("http://good.org/page", chain[3]),
        ("http://mirror.test/", "http://good.org/page"),
        ("http://a.com/de/1", "http://moved.test/new"),
        ("http://clean.test/a", "http://clean.test/b"),
        ("http://clean.test/b", "http://clean.test/a"),
        (None, "http://bad.test/"),
        ("http://clean.test/a", "no address"),
    ]
    expected = {
        "https://SHORT.test/0#part": ("block", "bad.test/uncrawled"),
        "http://short.test/0?other=page": ("allow", None),
        "http://good.org/page": ("allow", None),
        "http://mirror.test": ("block", "bad.test/uncrawled"),
        "http://a.com/de/1": ("block", None),
        "http://moved.test/new": ("block", "a.com/de/1"),
        "http://clean.test/a": ("allow", None),
        None: ("allow", None),
    }
    verdicts_df = (
        run_url_filter(spark, list(expected), aliases)
        .orderBy("page_id")
        .select("verdict", "blocked_alias")
    )
    assert verdicts_df.collect() == list(expected.values())


def test_handles_empty_pages_and_empty_rules(spark):
    assert run_url_filter(spark, []).isEmpty()
    assert tuples(run_url_filter(spark, ["http://bad.test/"], rules=[]), "verdict") == [
        ("allow",)
    ]


def test_extracts_aliases_from_html_head(spark):
    targets = {
        '<link rel="canonical" href="http://b.test/x?a=1&amp;b=2">': "http://b.test/x?a=1&b=2",
        "<LINK HREF='/top' REL='alternate Canonical' />": "https://a.test/top",
        "<link rel=canonical href=../up/./x>": "https://a.test/one/up/x",
        '<link rel="canonical" href="../../../..">': "https://a.test/",
        '<link rel="canonical" href="?page=1">': "https://a.test/one/two/page?page=1",
        '<meta content="0; URL=\'//c.test/y\'" http-equiv="Refresh">': "https://c.test/y",
        '<meta http-equiv="refresh" content="30">': None,
        '<link rel="stylesheet" href="canonical.css">': None,
        '<!-- <link rel="canonical" href="/old"> -->': None,
        "<script>x = '<link rel=canonical href=/js>'</script>": None,
        '<body><link rel="canonical" href="/comment">' + "<p>x" * 300_000: None,
        "": None,
        None: None,
    }
    rows = (
        (f"https://a.test/one/two/page?n={n}", html) for n, html in enumerate(targets)
    )
    actual = dict(
        declared_aliases(table(spark, "url string, html string", rows)).collect()
    )
    assert [
        actual.get(f"https://a.test/one/two/page?n={n}") for n in range(len(targets))
    ] == list(targets.values())


def test_common_url_variants_are_aliases_of_normalized_url(spark):
    normalized_urls = {
        "http://www.a.test/x/": "https://a.test/x",
        "http://m.a.test/x/index.html?utm_source=feed&page=2#top": "https://a.test/x?page=2",
        "http://a.test/x?gclid=1": "https://a.test/x",
    }
    unaliased_urls = [
        "http://a.test/x#top",
        "http://m.test/",
        "http://blog.a.test/x?my_utm_source=1",
        "a.test/",
        None,
    ]
    aliases = implied_aliases(
        table(spark, "url string", zip([*normalized_urls, *unaliased_urls]))
    ).collect()
    assert dict(aliases) == normalized_urls
    verdicts_df = run_url_filter(
        spark,
        [*normalized_urls, *unaliased_urls[:3]],
        aliases,
        [("block", "www.a.test", "/x")],
    ).orderBy("page_id")
    assert [row.verdict for row in verdicts_df.collect()] == [
        "block",
        "allow",
        "block",
        "block",
        "allow",
        "allow",
    ]


@pytest.mark.parametrize("salted", [False, True])
def test_contraction_finds_chains_stars_and_small_components(spark, request, salted):
    if salted:
        request.getfixturevalue("as_on_a_cluster")
    node_ids = random.Random(0).sample(range(10_000), 1000)
    components = [
        node_ids[: 12 if salted else 200],
        node_ids[200:600],
        *(node_ids[n : n + 2] for n in range(600, 1000, 2)),
    ]
    edges = [
        *zip(components[0], components[0][1:]),
        *((leaf, component[0]) for component in components[1:] for leaf in component),
        (1, None),
    ]
    actual = connected_components_by_contraction(
        table(spark, "a bigint, b bigint", edges * 2)
    ).toPandas()
    assert sorted(map(sorted, actual.groupby("component")["node"].agg(list))) == sorted(
        map(sorted, components)
    )


def test_sample_data_matches_reference_sql_without_python_udfs(
    spark, sample_data, capsys
):
    verdicts_df = queries.url_verdicts(spark, sample_data / "sf0.01")
    assert_same_rows(
        verdicts_df.drop("blocked_alias"),
        run_sql(queries.URL_VERDICTS_SQL, sample_data / "sf0.01"),
    )
    verdicts_df.explain()
    assert not re.search("Python|Arrow|Pandas|RDD", capsys.readouterr().out)
