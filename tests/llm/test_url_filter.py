"""Tests for URL rules, link resolution between synthetic pages, and connected components."""

from random import Random
from urllib.parse import urljoin

from pyspark.sql import functions as F

from moodmill.llm.alias_groups import alias_groups
from moodmill.llm.frames import salted_join
from moodmill.llm.jobs import URL_RULES
from moodmill.llm.url_filter import filter_urls, rule_table
from moodmill.llm.urls import resolve_link, remove_dot_segments
from moodmill.operators import joins
from tests.llm.corpus import with_conflicting_columns
from tests.support import to_multiset, create_df, get_physical_plan

PAGE_SCHEMA = "page_id long, url string, html string"


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://WWW.Example.com/en/a?x#y",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://xwww.example.com/en/",
            "xwww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com/", "example.com", "/", "com/", "allow"),
        ("http://example.com", "example.com", "", None, "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        (
            "x?u=://É.NET/es/\n://b/" + "p" * 99_999,
            "É.net",
            "/es/\n://b/" + "p" * 99_999,
            "net/es/",
            "block",
        ),
        ("http://net:80/fr/", "net:80", "/fr/", None, "allow"),
        ("file:///es/", "", "/es/", None, "allow"),
        *[(url, "", "", None, "allow") for url in ("example.com/en/", "", None)],
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, PAGE_SCHEMA, [(None, case[0], None) for case in cases * 2]),
        "rule",
        "host",
        "address",
    )
    verdicts_df = filter_urls(pages_df, rule_table(spark, URL_RULES))
    assert to_multiset(
        verdicts_df.select("host", "path", "rule", "verdict")
    ) == to_multiset(case[1:] for case in cases * 2)
    assert not any(
        keyword in get_physical_plan(verdicts_df)
        for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )


def test_block_propagates_to_aliases_not_explicitly_allowed(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    rules = [
        ("block", "bad.test/"),
        ("allow", "good.test/"),
        ("block", "good.test/"),
        ("block", None),
        (None, "test/"),
    ]
    pages = {
        "http://a.test/1": (
            "<p>" * 99_999 + "<LINK HREF='//BAD.test/x?a=1&amp;b' rel=canonical>",
            "block",
        ),
        "https://a.test/d/2#top": (
            '<meta http-equiv="Refresh" content="0; URL=../1">',
            "block",
        ),
        "http://good.test/": ('<link rel="canonical" href="http://a.test/1">', "allow"),
        "http://short.test/": ("", "block"),
        "http://b.test/": (
            "<!-- <link rel=canonical href=//bad.test> --><link rel=icon href=//bad.test>",
            "allow",
        ),
        "http://c.test/": ('<link rel=canonical href="http://b.test">', "allow"),
    }
    redirects = [
        ("http://short.test", "http://hop.test/"),
        ("http://hop.test/", "//a.test/d/2"),
        (None, "//bad.test/"),
    ]
    verdicts_df = filter_urls(
        create_df(
            spark,
            PAGE_SCHEMA,
            [(n, url, html) for n, (url, (html, _)) in enumerate(pages.items())],
        ),
        create_df(spark, "verdict string, rule string", rules),
        create_df(spark, "url string, location string", redirects),
    )
    expected = [
        (verdict, "bad.test/x?a=1&b" if verdict == "block" else None)
        for _, verdict in pages.values()
    ]
    assert [
        (row.verdict, row.blocked_alias) for row in sorted(verdicts_df.collect())
    ] == expected


def test_link_resolution_matches_urljoin(spark):
    base_url = "http://a.test/b/c/d?q"
    links = (
        "g ./g g/ /g //g.test/ ?y g?y/../x#s #s . .. ../g ../../../g g/../h ..g".split()
    )
    resolved_col = remove_dot_segments(resolve_link(F.lit(base_url), F.col("link")))
    resolved_df = create_df(
        spark, "link string", [(link,) for link in [*links, "mailto:x@a.test"]]
    ).select(resolved_col)
    expected = [
        urljoin(base_url, link).removeprefix("http://").partition("#")[0]
        for link in links
    ]
    assert [row[0] for row in resolved_df.collect()] == [*expected, None]


def test_connected_components_of_chain_cycle_and_star_graphs(spark):
    rng = Random(5)
    chain = rng.sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((9_999, leaf) for leaf in range(1_000, 3_000))]
    edges += [(200, 201), (201, 202), (202, 200)]
    components_df = alias_groups(
        create_df(
            spark, "one int, other int", [*edges, *edges[:9], (300, 300), (301, None)]
        )
    )
    assert to_multiset(components_df) == to_multiset(
        (node, max(n for n in (0, 200, 1_000) if n <= node))
        for node in set(sum(edges, ()))
    )


def test_salted_join_spreads_skewed_key_and_matches_regular_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed_df = session.range(30_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    lookup_df = session.range(20_000).selectExpr("id AS key", "id * 2 AS value")
    joined_df = salted_join(skewed_df, lookup_df, "key", "id", "left")
    assert to_multiset(joined_df) == to_multiset(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 30_000 / 4
    )
