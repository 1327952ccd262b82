"""All URLs in these tests are fictional."""

from tarnhouse.llm import expected_sql, jobs
from tarnhouse.llm.url_filter import (
    extract_alias_edges,
    classify_urls,
    build_rule_table,
)
from tarnhouse.sources.literals import create_literal_df
from tests.comparing import assert_matches_sql, values
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
)

LINK_SCHEMA = "source string, target string"


def test_url_verdicts_match_reference_sql_on_sample(spark, small_tables):
    assert_matches_sql(
        jobs.url_verdicts(spark, small_tables),
        expected_sql.URL_RULE_VERDICTS,
        small_tables,
    )


def test_longest_matching_rule_applies_and_malformed_urls_are_allowed(spark):
    expected = {
        "https://WWW.Example.ORG/en/15?x=/a#b": (
            "www.example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "http://notexample.org/en/1": ("notexample.org", "/en/1", "org/", "allow"),
        "http://example.org?to=http://a.b/en/1": ("example.org", "", None, "allow"),
        "http://example.org:80/en/1": ("example.org:80", "/en/1", None, "allow"),
        "x://É.test/a": ("É.test", "/a", "test/a", "allow"),
        "x://any.test": ("any.test", "", "test", "block"),
        "x://"
        + "a." * 50_000
        + "test/b": ("a." * 50_000 + "test", "/b", "test", "block"),
        "example.org/en/1": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = [("allow", "org/"), ("block", "example.org/en/1")]
    rules += [("block", "test/a"), ("allow", "test/a"), ("block", "TEST")]
    pages_df = create_literal_df(
        spark, [(url, "old") for url in expected] * 2, "url string, verdict string"
    )
    classified_df = classify_urls(
        add_conflicting_columns(pages_df),
        build_rule_table(spark, rules * 2),
        create_literal_df(spark, [], LINK_SCHEMA),
    )
    rows = classified_df.collect()
    assert len(rows) == 2 * len(expected)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected
    assert_conflicting_columns_preserved(rows)


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark, like_a_cluster):
    chain_edges = [
        (f"http://hop.example/{step}", f"https://HOP.example/{step + 1}#top")
        for step in range(40)
    ]
    hub_edges = [
        (f"http://short.example/{i}", "http://hop.example/0") for i in range(300)
    ]
    other_edges = [
        ("http://hop.example/40", "http://bad.test/never-crawled"),
        ("http://good.test/", "http://hop.example/7"),
        ("http://beyond.example/", "http://good.test"),
        ("http://clean.example/a", "http://clean.example/b"),
        (None, "http://bad.test/"),
        ("junk", "http://bad.test/"),
    ]
    blocked_alias = "bad.test/never-crawled"
    expected = {
        "http://beyond.example/": ("block", blocked_alias),
        "http://clean.example/a": ("allow", None),
        "http://good.test/": ("allow", None),
        "http://short.example/1?other": ("allow", None),
        "https://short.example/299": ("block", blocked_alias),
        "junk": ("allow", None),
    }
    pages_df = create_literal_df(spark, [(url,) for url in expected], "url string")
    rules_df = build_rule_table(spark, [("block", "bad.test"), ("allow", "good.test")])
    classified_df = classify_urls(
        pages_df,
        rules_df,
        create_literal_df(
            spark, chain_edges + hub_edges + other_edges * 2, LINK_SCHEMA
        ),
    )
    assert values(classified_df, "url", "verdict", "blocked_alias") == [
        (url, *result) for url, result in expected.items()
    ]


def test_extracts_aliases_from_canonical_links_and_meta_refresh(spark):
    pages = [
        "<LINK href='../b?x=1&amp;y=2' REL='alternate Canonical'>",
        '<meta content="0; URL=\'//c.test/\'" http-equiv="Refresh">',
        "<base href=http://d.test/e/><link rel=canonical href=f>",
        "<!-- <link rel=canonical href=no> --><script>'<link rel=canonical href=no>'</script>",
        "<meta http-equiv=refresh content=30><link rel=stylesheet href=canonical.css>",
        '<link rel=canonical href="http://[">',
        None,
    ]
    pages_df = create_literal_df(
        spark,
        [("http://a.test/x/y/z", page) for page in pages],
        "url string, html string",
    )
    assert values(extract_alias_edges(pages_df), "target") == [
        "http://a.test/x/b?x=1&y=2",
        "http://c.test/",
        "http://d.test/e/f",
    ]


def test_empty_input_returns_no_rows(spark):
    pages_df = create_literal_df(spark, [], "url string, html string")
    assert (
        classify_urls(
            pages_df, build_rule_table(spark, []), extract_alias_edges(pages_df)
        ).collect()
        == []
    )
