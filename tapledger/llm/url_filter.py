"""URL allowlist and blocklist filtering that propagates blocks to a page's aliases.

Redirects and canonical links form a graph over the URLs of a page, and its connected components are
computed with joins. A URL that matches no rule is blocked if a rule blocks any other URL in its
component, whether or not that URL was crawled. An explicit rule always takes precedence: a URL
allowed by a rule stays allowed regardless of its aliases.
"""

import re
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapledger.llm.batches import as_bytes
from tapledger.llm.corpus import text_or_empty
from tapledger.llm.html_tree import parse_attributes
from tapledger.llm.urls import (
    ascii_lower,
    extract_host,
    normalize_url,
    extract_path,
    infer_redirect_target,
)
from tapledger.operators.combine import null_safe_join, union_all
from tapledger.operators.components import with_connected_components
from tapledger.operators.salting import salted_join
from tapledger.workspace import materialize

ALLOW, BLOCK = "allow", "block"

# Comments and scripts are matched but not captured, so that tags inside them are skipped.
_HEAD_TAGS = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*))"
)
_META_REFRESH = re.compile(
    r"""\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']+)""", re.IGNORECASE
)


def _resolve_alias_target(url: bytes, tag: bytes) -> str | None:
    """Return the absolute target URL of a canonical link or meta refresh tag, or None."""
    attributes = parse_attributes(tag.decode(errors="replace"))
    refresh_match = _META_REFRESH.match(attributes.get("content", ""))
    if "canonical" in attributes.get("rel", "").lower().split():
        target = attributes.get("href", "")
    elif refresh_match and attributes.get("http-equiv", "").lower() == "refresh":
        target = refresh_match[1]
    else:
        return None
    try:
        return urljoin(url.decode(errors="replace"), target.strip())
    except ValueError:
        return None


def _resolve_alias_targets(urls: pa.Array, tags: pa.Array) -> pa.Array:
    return pa.array(
        map(_resolve_alias_target, urls.to_pylist(), tags.to_pylist()), pa.string()
    )


def _extract_alias_tags() -> Column:
    tags = F.regexp_extract_all(text_or_empty("html"), F.lit(_HEAD_TAGS), 1)
    return F.array_distinct(
        F.filter(tags, lambda tag: tag.rlike("(?i)canonical|refresh"))
    )


def with_matching_rule(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best matching ``rule`` and its verdict (``ruling``) for each ``host`` and ``path``.

    A rule matches its host and all subdomains when its path is a prefix of the row's path. The
    longest match wins, and ties resolve to allow. Host suffixes are used as the join key, so the
    rule list can be arbitrarily large.
    """
    valid_rules_df = rules.filter(
        F.col("host").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK)
    ).select(
        ascii_lower(F.col("host")).alias("domain"),
        text_or_empty("path").alias("prefix"),
        "verdict",
    )
    max_depth = (
        valid_rules_df.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    )
    host_suffixes = F.array(
        *[F.substring_index("host", ".", -depth) for depth in range(1, max_depth + 1)]
    )
    candidates_df = df.select(
        "host", "path", F.explode(F.array_distinct(host_suffixes)).alias("domain")
    )
    matched_df = candidates_df.join(valid_rules_df, "domain").filter(
        F.col("path").startswith(F.col("prefix"))
    )
    rule = F.concat("domain", "prefix")
    ranked_rule = F.struct(
        F.length(rule),
        F.col("verdict") == ALLOW,
        rule.alias("rule"),
        F.col("verdict").alias("ruling"),
    )
    best_match_df = matched_df.groupBy("host", "path").agg(
        F.max(ranked_rule).alias("best")
    )
    verdicts_df = best_match_df.select("host", "path", "best.rule", "best.ruling")
    return null_safe_join(df, verdicts_df, ["host", "path"])


def _with_url_parts(df: DataFrame) -> DataFrame:
    url = F.col("url")
    return df.withColumns(
        {
            "host": extract_host(url),
            "path": extract_path(url),
            "node": normalize_url(url),
        }
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    infer_redirects: bool = True,
) -> DataFrame:
    """Classify each page as allowed or blocked according to ``rules`` (host, path, verdict).

    Aliases come from the pages' canonical links and meta refreshes, from the crawler's
    ``redirects`` (url, target) and, if ``infer_redirects`` is set, from common server redirect
    conventions.

    Returns one row per input row with ``page_id``, ``url``, ``host``, ``path``, ``rule`` (the best
    match, or null), ``verdict``, ``alias_group`` (the smallest URL in the group) and ``blocked_by``
    (the alias a block was inherited from, if any). A URL that is null or lacks ``://`` has an empty
    host and path, has no aliases, and is allowed. Null HTML contributes no links, and duplicate
    rows produce identical results.
    """
    crawled_df = materialize(
        pages.select(
            "page_id", F.col("url").cast("string"), _extract_alias_tags().alias("tags")
        )
    )
    target = F.arrow_udf(_resolve_alias_targets, "string")(
        as_bytes(F.col("url")), as_bytes(F.col("tag"))
    )
    tags_df = crawled_df.select("url", F.explode("tags").alias("tag"))
    links_df = tags_df.select("url", target.alias("target"))
    if redirects is not None:
        links_df = links_df.unionByName(redirects.select("url", "target"))
    links_df = materialize(links_df).dropna()

    # Deduplicate URLs so each is evaluated once, however many pages share it or link to it.
    linked_urls_df = links_df.select(F.explode(F.array("url", "target")).alias("url"))
    all_urls_df = union_all(
        [crawled_df.select("url", F.lit(True).alias("is_page")), linked_urls_df]
    )
    url_counts_df = all_urls_df.groupBy("url").agg(F.count("is_page").alias("key_rows"))
    urls_df = materialize(_with_url_parts(url_counts_df))

    edges_df = links_df.select(
        normalize_url(F.col("url")), normalize_url(F.col("target"))
    ).toDF("a", "b")
    if infer_redirects:
        edges_df = edges_df.union(
            urls_df.select("node", infer_redirect_target(F.col("node")))
        )
    clustered_df = materialize(
        with_connected_components(
            with_matching_rule(urls_df, rules), materialize(edges_df)
        )
    )

    is_blocked = (F.col("ruling") == BLOCK) & F.col("component").isNotNull()
    agg_exprs = F.min(F.when(is_blocked, F.col("url"))).alias("cause"), F.count(
        "*"
    ).alias("key_rows")
    components_df = materialize(clustered_df.groupBy("component").agg(*agg_exprs))
    blocked_components_df = components_df.filter("cause IS NOT NULL")
    url_verdicts_df = salted_join(
        clustered_df, blocked_components_df, ["component"], "url", counts=components_df
    )
    page_verdicts_df = salted_join(
        crawled_df.drop("tags"), url_verdicts_df, ["url"], "page_id", "inner", urls_df
    )
    inherited_verdict = F.when(F.col("cause").isNotNull(), BLOCK).otherwise(ALLOW)
    return page_verdicts_df.select(
        "page_id",
        "url",
        "host",
        "path",
        "rule",
        F.coalesce("ruling", inherited_verdict).alias("verdict"),
        F.col("component").alias("alias_group"),
        F.when(F.col("ruling").isNull(), F.col("cause")).alias("blocked_by"),
    )
