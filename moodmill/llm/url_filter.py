"""URL allowlist and blocklist filtering, including aliases of blocked URLs. Runs entirely in the JVM.

Redirects and canonical links mark two URLs as the same page. Connected components over those links propagate a block
to every alias, even through URLs that were never crawled. A URL that a rule explicitly allows stays allowed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.llm.alias_groups import alias_groups
from moodmill.llm.frames import broadcast_or_salted_join, salted_join
from moodmill.llm.urls import (
    url_address,
    url_host,
    resolve_link,
    url_path,
    remove_dot_segments,
)
from moodmill.storage import store

ALLOW, BLOCK = "allow", "block"

# Comments and scripts are matched only to skip the tags inside them.
_LINK_TAGS = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+))"
)
_REFRESH_TARGET = r"""(?is)^\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']+)"""
# Maximum number of labels in a DNS name.
_MAX_LABELS = 127


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """A short list of rules such as `(BLOCK, "example.com/en/")` as the table that `filter_urls` takes."""
    if invalid_verdicts := {verdict for verdict, _ in rules} - {ALLOW, BLOCK}:
        raise ValueError(
            f"a verdict is {ALLOW} or {BLOCK}, not {sorted(invalid_verdicts)}"
        )
    rows = F.array(*(F.struct(F.lit(verdict), F.lit(rule)) for verdict, rule in rules))
    return spark.range(0, 1, 1, 1).select(
        F.inline(rows.cast("array<struct<verdict: string, rule: string>>"))
    )


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Apply `rules` to each page's `url`, returning `page_id`, `host`, `path`, `rule`, `verdict` and `blocked_alias`.

    `rules` can be any size. Each row has a `verdict` and a `rule` (host plus path prefix), which matches URLs with that
    prefix on the host or its subdomains. The longest match takes precedence, and allow wins ties. An unmatched URL is
    allowed unless it has a `blocked_alias`, the lexicographically smallest blocked address in its alias group. Links
    come from the optional `html` column of `pages` and from `redirects`, which has `url` and `location` columns.

    A null URL, or one without `://`, has an empty host and path, no rule and no aliases, and is allowed. Rules and
    redirects containing nulls are skipped. Pages are scanned in full regardless of length. Duplicate rows and null ids
    are preserved, other columns are ignored, and empty input produces empty output.
    """
    links = page_links(pages)
    if redirects is not None:
        links = links.union(redirects.select("url", "location"))
    edges = links.select(
        url_address("url"),
        resolve_link(F.col("url"), F.col("location")).alias("target"),
    )
    aliases = alias_groups(
        edges.withColumn("target", remove_dot_segments(F.col("target")))
    ).toDF("address", "group")

    blocked = aliases.join(
        _match_rules(aliases.select("address"), rules).filter(
            F.col("verdict") == BLOCK
        ),
        "address",
    )
    blocked_groups = blocked.groupBy("group").agg(
        F.min("address").alias("blocked_alias")
    )
    propagated_blocks = store(
        salted_join(aliases, blocked_groups, "group", "address").drop("group"),
        "tainted",
    )

    # Rules match on the raw path, whereas the alias join key normalises an empty path to "/".
    addresses = pages.select(
        "page_id", "url", F.concat(url_host("url"), url_path("url")).alias("address")
    )
    with_rules = store(
        salted_join(
            addresses,
            _match_rules(addresses.select("address"), rules),
            "address",
            "page_id",
            "left",
        ),
        "ruled",
    )
    with_aliases = salted_join(
        with_rules.withColumn("address", url_address("url")),
        propagated_blocks,
        "address",
        "page_id",
        "left",
    )
    return with_aliases.select(
        "page_id",
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        "rule",
        F.coalesce(
            "verdict", F.when(F.isnull("blocked_alias"), ALLOW).otherwise(BLOCK)
        ).alias("verdict"),
        F.when(F.isnull("rule"), F.col("blocked_alias")).alias("blocked_alias"),
    )


def page_links(pages: DataFrame) -> DataFrame:
    """Extract a (`url`, `location`) row for each canonical link and meta refresh in a page's `html`."""
    html = F.col("html") if "html" in pages.columns else F.lit("")
    tag_matches = F.array_remove(F.regexp_extract_all(html, F.lit(_LINK_TAGS)), "")
    tags = pages.select("url", F.explode(tag_matches).alias("tag"))
    location = F.when(
        _attribute("rel").rlike(r"(?i)(^|\s)canonical(\s|$)"), _attribute("href")
    ).when(
        F.lower(_attribute("http-equiv")) == "refresh",
        F.regexp_extract(_attribute("content"), _REFRESH_TARGET, 1),
    )
    decoded = F.replace(F.btrim(location, F.lit(" \t\r\n")), F.lit("&amp;"), F.lit("&"))
    return tags.select("url", decoded.alias("location")).filter("location != ''")


def _attribute(name: str) -> Column:
    pattern = rf"""(?i)\s{name}\s*=\s*["']?((?<=")[^"]*|(?<=')[^']*|\S*)"""
    return F.regexp_extract("tag", pattern, 1)


def _match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence `rule` and its `verdict` for each distinct `address` that matches a rule."""
    rule_url = F.concat(F.lit("://"), "rule")
    valid_rules = rules.filter(
        F.col("verdict").isin(ALLOW, BLOCK) & F.col("rule").isNotNull()
    )
    valid_rules = valid_rules.select(
        "verdict",
        "rule",
        url_host(rule_url).alias("domain"),
        url_path(rule_url).alias("prefix"),
    )

    host = F.substring_index("address", "/", 1)
    label_counts = F.sequence(
        F.lit(1), F.least(F.regexp_count(host, F.lit(r"\.")) + 1, F.lit(_MAX_LABELS))
    )
    exploded = addresses.select("address", F.explode(label_counts).alias("labels"))
    domains = exploded.withColumn(
        "domain", F.call_function("substring_index", host, F.lit("."), -F.col("labels"))
    )
    domain_matches = broadcast_or_salted_join(
        domains, valid_rules, valid_rules.count(), "domain", "address"
    )
    matches = domain_matches.filter(
        url_path(F.concat(F.lit("://"), "address")).startswith(F.col("prefix"))
    )
    best_match = F.min(F.struct(-F.length("rule"), "verdict", "rule"))
    return (
        matches.groupBy("address")
        .agg(best_match.alias("best"))
        .select("address", "best.rule", "best.verdict")
    )
