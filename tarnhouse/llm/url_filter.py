"""Allow or block pages based on their URL and its aliases.

Rules are matched against URLs. Redirects and canonical links form a graph whose connected components are groups of
aliases. A block on any URL propagates to every other URL in its component that is not explicitly allowed by a rule.
"""

import re
from collections.abc import Iterable
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    least,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from tarnhouse.llm.batches import sanitize_utf8
from tarnhouse.llm.html_outline import parse_attributes
from tarnhouse.llm.keys import unpack_rows
from tarnhouse.operators.combining import skew_aware_join
from tarnhouse.operators.graphs import connected_components
from tarnhouse.sources.literals import create_literal_df
from tarnhouse.sources.scratch import materialise
from tarnhouse.sources.shipping import ship_library

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Comments and scripts are matched but not captured, so that tags inside them are skipped.
_HEAD_TAGS_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|(<(?:link|meta|base)\s[^<>]*+>)"
_REFRESH_TARGET_PATTERN = re.compile(
    r"""[\d.\s]*[;,]\s*(?:url\s*=\s*)?["']?([^"']+)""", re.IGNORECASE
)


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Build a rules DataFrame (`verdict`, `host`, `path`) from pairs such as ("block", "example.org/es/")."""
    rows = [
        (verdict, *re.fullmatch(r"([^/]*)(.*)", pattern).groups())
        for verdict, pattern in rules
    ]
    return create_literal_df(spark, rows, "verdict string, host string, path string")


def extract_alias_edges(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Extract edges (`source`, `target`) from canonical links and meta refreshes, skipping null or malformed input."""

    def find_targets(urls: pa.Array, tags: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_extract_alias_targets, urls.to_pylist(), tags.to_pylist())),
            pa.list_(pa.string()),
        )

    tags = regexp_extract_all(sanitize_utf8(html_column), lit(_HEAD_TAGS_PATTERN), 1)
    tags = F.filter(tags, lambda tag: tag.rlike("(?i)canonical|refresh|^<base"))
    ship_library(pages.sparkSession)
    targets = arrow_udf(find_targets, "array<string>")(sanitize_utf8(url_column), tags)
    return pages.select(
        col(url_column).alias("source"), explode(targets).alias("target")
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, edges: DataFrame, url_column: str = "url"
) -> DataFrame:
    """Add `host`, `path`, the matching `rule`, `verdict` and `blocked_alias` to every row.

    A rule (`verdict`, `host`, `path`) matches URLs on its host or any subdomain whose path starts with the rule's path.
    The longest rule wins, and ties go to allow rules. A page with no matching rule is blocked if `edges` (`source`,
    `target`) connect it to a blocked URL, crawled or not; `blocked_alias` is then the first such URL in sort order. A
    redirect log can be unioned with the output of `extract_alias_edges`. URLs that differ only in scheme or fragment
    are treated as the same alias.

    A URL that is null or lacks "://" has an empty host and path, has no aliases, and is allowed. Rules without a host
    or with an unknown verdict are ignored, and a rule without a path matches every path.
    """
    edges = edges.filter(col("source").contains("://") & col("target").contains("://"))
    edges = materialise(
        edges.select(
            _parse_url("source").alias("source"), _parse_url("target").alias("target")
        ).distinct()
    )
    edge_urls = edges.select(
        explode(array("source", "target")).alias("address")
    ).select("address.*")
    parsed_pages = pages.select(
        struct("*").alias("row"), _parse_url(url_column).alias("address")
    ).select("row", "address.*")

    host_paths = (
        parsed_pages.select("host", "path")
        .union(edge_urls.select("host", "path"))
        .distinct()
    )
    rule_matches = materialise(_match_best_rules(host_paths, rules))

    roots = connected_components(
        edges.selectExpr("source.node AS source", "target.node AS target")
    )
    components = (
        edge_urls.distinct()
        .join(roots, "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    blocked_urls = components.join(
        rule_matches.filter("verdict = 'block'"), ["host", "path"], "semi"
    )
    blocked_roots = blocked_urls.groupBy("root").agg(
        F.min("node").alias("blocked_alias")
    )
    alias_blocks = (
        skew_aware_join(components, blocked_roots, "root", "inner")
        .select("node", "blocked_alias")
        .distinct()
    )

    classified = parsed_pages.join(rule_matches, ["host", "path"], "left").join(
        materialise(alias_blocks), "node", "left"
    )
    return unpack_rows(
        classified,
        host=col("host"),
        path=col("path"),
        rule=col("rule"),
        verdict=coalesce(
            "verdict", when(col("blocked_alias").isNull(), "allow").otherwise("block")
        ),
        blocked_alias=when(col("rule").isNull(), col("blocked_alias")),
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _parse_url(url: str) -> Column:
    """Parse a URL column into a struct of `host`, `path` and `node`, its key in the alias graph."""
    host, path, query = (
        regexp_extract(sanitize_utf8(url), _URL_PATTERN, group) for group in (1, 2, 3)
    )
    host = _lower_ascii(host)
    node = concat(host, when(path == "", "/").otherwise(path), query)
    return struct(host.alias("host"), path.alias("path"), node.alias("node"))


def _match_best_rules(host_paths: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-priority `rule` and its `verdict` for each (`host`, `path`) that matches a rule.

    Each row is joined on its domain suffixes, then on its path truncated to each prefix length in that domain's rules.
    Both are equi-joins, so the cost for a host with a million pages and a million rules is additive, not quadratic.
    """
    domain = _lower_ascii(col("host")).alias("domain")
    prefix = coalesce("path", lit("")).alias("prefix")
    rules = (
        rules.filter("host <> '' AND verdict IN ('allow', 'block')")
        .select(domain, prefix, "verdict")
        .distinct()
    )
    max_depth = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1

    depths = sequence(lit(1), least(size(split("host", r"\.")), lit(max_depth)))
    domains = transform(
        depths,
        lambda depth: call_function("substring_index", col("host"), lit("."), -depth),
    )
    prefix_lengths = rules.select("domain", length("prefix").alias("length")).distinct()
    candidates = host_paths.withColumn("domain", explode(domains)).join(
        prefix_lengths, "domain"
    )
    matches = candidates.withColumn("prefix", left("path", "length")).join(
        rules, ["domain", "prefix"]
    )

    rule = concat("domain", "prefix")
    best = F.max(
        struct(length(rule), col("verdict") == "allow", rule.alias("rule"), "verdict")
    ).alias("best")
    return (
        matches.groupBy("host", "path")
        .agg(best)
        .select("host", "path", "best.rule", "best.verdict")
    )


def _extract_alias_targets(url: str, tags: list[str]) -> list[str]:
    base, references = "", []
    for tag in tags:
        attributes = parse_attributes(tag[1:-1])
        if "base" in attributes:
            base = base or attributes.get("href", "")
        elif "canonical" in attributes.get("rel", "").lower().split():
            references.append(attributes.get("href", ""))
        elif attributes.get("http-equiv", "").lower() == "refresh":
            refresh = _REFRESH_TARGET_PATTERN.match(attributes.get("content", ""))
            references.append(refresh[1] if refresh else "")
    targets = (
        _resolve_url(url, base, reference.strip())
        for reference in references
        if reference.strip()
    )
    return [target for target in targets if target]


def _resolve_url(url: str, base: str, reference: str) -> str | None:
    try:
        return urljoin(urljoin(url, base), reference)
    except ValueError:
        return None
