"""URL allow and block rules, with blocks propagated to aliases.

Redirects and canonical links connect URLs into alias groups that serve the same content. A block
rule matching one URL also applies to the URLs in its group that match no rule, unless the group
contains an explicitly allowed URL.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.llm.components import connected_components
from tidecast.session import as_table, broadcast_if_small

RULES_SCHEMA = "host string, path string, verdict string"
ALLOW, BLOCK = "allow", "block"

_URL_PARTS = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_ORIGIN = r"^.*?://[^/?#]*"
_HOST_AFFIXES = r"^(?:.*@)?(?:www\.)?|\.?(?::80|:443)?$"
_TRACKING_PARAMETER = r"^(?:utm_\w+|gclid|fbclid)=|^$"
_COMMENTS_AND_SCRIPTS = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_CANONICAL_LINK = r"""(?i)<link(?=[^<>]*\srel\s*=\s*["']?canonical\b)[^<>]*?\shref\s*=\s*["']?([^"'\s>]+)"""
_META_REFRESH = r"""(?i)<meta(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)[^<>]*?\burl\s*=\s*["']?([^"'\s>]+)"""


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text from the first ``://`` to ``/``, ``?`` or ``#``, or ''."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Return the text between the host and ``?`` or ``#``, or '' if there is none."""
    return _extract_url_part(url, 2)


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, ``www.``, default port, dot segments, redundant slashes, tracking
    parameters and fragment, and sorts the remaining query parameters.
    """
    query = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: ~param.rlike(_TRACKING_PARAMETER),
    )
    return F.concat(
        F.nullif(F.regexp_replace(extract_host(url), _HOST_AFFIXES, ""), F.lit("")),
        F.regexp_replace(_normalize_path(url), "/$", ""),
        F.lit("?"),
        F.array_join(F.sort_array(query), "&"),
    )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    id_col: str = "page_id",
) -> DataFrame:
    """Return each page's id, ``host``, ``path``, ``rule``, ``verdict`` and ``alias_rule``.

    A rule (``RULES_SCHEMA``) matches a ``url`` by host, including subdomains, and by path prefix.
    The longest matching rule applies, and allow wins ties. A page with no matching rule is allowed,
    unless it inherits the block ``alias_rule`` from its alias group. Groups are built from the
    canonical links and refresh tags in ``html``, and from ``redirects`` (``source``, ``target``).

    A url that is null or lacks ``://`` has an empty host and path, no aliases, and is allowed. Null
    html contributes no links; rules and redirects containing a null are ignored. Each input row
    produces one output row, regardless of its id; other columns are not read.
    """
    parsed_pages = as_table(
        pages.select(
            F.col(id_col),
            F.col("url").cast("string"),
            _extract_alias_targets(F.col("html")),
        ).toDF("id", "url", "references")
    )
    links = (
        parsed_pages.select("url", F.explode("references").alias("reference"))
        .withColumn("target", _resolve_url(F.col("url"), F.col("reference")))
        .select(
            F.col("url").alias("source"),
            _to_request_url(F.col("target")).alias("target"),
        )
    )
    if redirects is not None:
        links = links.unionByName(redirects.select("source", "target"))
    alias_groups = connected_components(
        links.select(
            canonicalize_url(F.col("source")), canonicalize_url(F.col("target"))
        )
    ).toDF("address", "group")

    def add_alias_group(df: DataFrame) -> DataFrame:
        canonicalized = df.withColumn("address", canonicalize_url(F.col("url")))
        return canonicalized.join(alias_groups, "address", "left").withColumn(
            "group", F.coalesce("group", "address")
        )

    urls = parsed_pages.select("url").union(
        links.select(F.explode(F.array("source", "target")))
    )
    rule_matches = as_table(_match_rules(urls, rules))
    blocked_groups = as_table(
        add_alias_group(rule_matches)
        .groupBy("group")
        .agg(F.bool_or("allowed").alias("shielded"), F.min("rule").alias("alias_rule"))
        .filter(~F.col("shielded"))
    )
    is_allowed = F.coalesce("allowed", F.col("alias_rule").isNull())
    return (
        add_alias_group(
            parsed_pages.select("id", "url").join(rule_matches, "url", "left")
        )
        .join(blocked_groups, "group", "left")
        .select(
            F.col("id").alias(id_col),
            extract_host(F.col("url")).alias("host"),
            extract_path(F.col("url")).alias("path"),
            "rule",
            F.when(is_allowed, ALLOW).otherwise(BLOCK).alias("verdict"),
            F.when(F.col("rule").isNull(), F.col("alias_rule")).alias("alias_rule"),
        )
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS, group_index)


def _normalize_path(url: Column) -> Column:
    """Return the path with dot segments resolved and repeated slashes collapsed."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        appended = F.when(segment.isin("", "."), acc).otherwise(
            F.array_append(acc, segment)
        )
        return F.when(segment == "..", parent).otherwise(appended)

    segments = F.aggregate(
        F.split(extract_path(url), "/"), F.array(F.lit("")), apply_segment
    )
    return F.concat(
        F.array_join(segments, "/"), F.regexp_extract(extract_path(url), "/$", 0)
    )


def _extract_alias_targets(html: Column) -> Column:
    """Extract the unresolved targets of the first canonical link and first meta refresh tag."""
    markup = F.regexp_replace(html, _COMMENTS_AND_SCRIPTS, "")
    targets = F.array(
        *(
            F.regexp_extract(markup, pattern, 1)
            for pattern in (_CANONICAL_LINK, _META_REFRESH)
        )
    )
    return F.when(html.rlike("(?i)canonical|refresh"), F.array_remove(targets, ""))


def _resolve_url(base_url: Column, reference: Column) -> Column:
    """Resolve a reference against ``base_url`` to an absolute URL."""
    reference = F.replace(reference, F.lit("&amp;"), F.lit("&"))
    origin = F.regexp_extract(base_url, _ORIGIN, 0)
    directory = F.concat(
        F.regexp_replace(extract_path(base_url), "/[^/]*$", ""), F.lit("/")
    )
    prefix = (
        F.when(reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), "")
        .when(reference.startswith("//"), F.regexp_extract(base_url, "^[^:]*:", 0))
        .when(reference.startswith("/"), origin)
        .when(reference.startswith("?"), F.concat(origin, extract_path(base_url)))
        .when(reference.startswith("#"), base_url)
        .otherwise(F.concat(origin, directory))
    )
    return F.concat(prefix, reference)


def _to_request_url(url: Column) -> Column:
    """Return the URL a browser would request, which is the form that rules are matched against."""
    origin = F.nullif(F.regexp_extract(url, _ORIGIN, 0), F.lit(""))
    return F.concat(origin, _normalize_path(url), F.lit("?"), _extract_url_part(url, 3))


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``url``, ``rule`` and ``allowed`` for each distinct url that matches a rule."""
    rules = rules.filter(
        F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")
    ).select(
        F.translate("host", string.ascii_uppercase, string.ascii_lowercase).alias(
            "domain"
        ),
        F.col("path").alias("prefix"),
        (F.col("verdict") == ALLOW).alias("allowed"),
    )
    rules = as_table(rules)
    max_labels = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    host_suffixes = [
        F.substring_index("host", ".", -n) for n in range(1, max_labels + 1)
    ]
    rule = F.concat("domain", "prefix")
    return (
        urls.select(
            "url",
            extract_host(F.col("url")).alias("host"),
            extract_path(F.col("url")).alias("path"),
        )
        .withColumn("domain", F.explode(F.array_distinct(F.array(*host_suffixes))))
        .join(broadcast_if_small(rules), "domain")
        .filter(F.col("path").startswith(F.col("prefix")))
        .groupBy("url")
        .agg(
            F.max(F.struct(F.length(rule), "allowed", rule.alias("rule"))).alias("best")
        )
        .select("url", "best.rule", "best.allowed")
    )
