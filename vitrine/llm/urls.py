"""Judge pages by URL rules, and by the rules of their aliases.

A page is often reachable under several addresses. Redirects and canonical
links tie these together; the connected components over such edges are the
aliases of one page. A page without a rule of its own is blocked if an
alias is, unless some alias is explicitly allowed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import connected_components
from vitrine.session import cut_lineage

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks a host with all its subdomains, for paths that begin with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _without_dots(path: Column) -> Column:
    """The path without ``.`` and with every ``..`` taking away the folder before it."""
    no_parts = F.array().cast("array<string>")
    parts = F.aggregate(F.split(path, "/"), no_parts, lambda kept, part: (
        F.when(part == ".", kept)
        .when(part == "..", F.slice(kept, F.lit(1), F.greatest(F.size(kept) - 1, F.lit(1))))
        .otherwise(F.concat(kept, F.array(part)))))
    return F.when(path.contains("/."), F.array_join(parts, "/")).otherwise(path)


def url_address(url: Column) -> Column:
    """One form for the addresses that sites redirect to each other.

    Without scheme, ``www.``, dots between slashes, trailing slash, fragment and campaign parameters. Null if there is no host.
    """
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.filter(F.split(query, "&"), lambda p: ~p.rlike(r"^$|^(utm_\w+|ref|gclid|fbclid)(=|$)")), "&")
    host = F.regexp_replace(url_host(url), r"^www\.", "")
    address = F.concat(host, F.regexp_replace(_without_dots(url_path(url)), "/$", ""), F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise(""))
    return F.when(host != "", address)


def _link(html: Column, url: Column, tag: str, target: str) -> Column:
    """Address that a tag of the page names, made absolute as a browser does it."""
    found = F.regexp_replace(F.regexp_extract(F.regexp_extract(html, tag, 0), target, 1), "(?i)&amp;|&#38;", "&")
    root = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0)
    folder = F.regexp_extract(url_path(url), r"(?s)^.*/", 0)
    return url_address(
        F.when(found.startswith("//"), F.concat(F.lit("http:"), found))
        .when(found.rlike(r"^([A-Za-z][A-Za-z0-9+.-]*:|$)"), found)
        .when(found.startswith("/"), F.concat(root, found))
        .when(found.rlike(r"^[?#]"), F.concat(root, url_path(url), found))
        .otherwise(F.concat(root, F.when(folder == "", "/").otherwise(folder), found)))


def canonical_link(html: Column, url: Column) -> Column:
    """Address named by ``<link rel="canonical">``, or null."""
    return _link(html, url, r"(?i)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>", r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)")


def redirect_target(html: Column, url: Column) -> Column:
    """Address that ``<meta http-equiv="refresh">`` sends the reader to, or null."""
    return _link(html, url, r"(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>", r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)")


def _longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The fitting rule with the longest text; of equally long ones an allowing one."""
    fits = [
        F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
               F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
        for r in sorted(rules, key=lambda r: (-len(r.host + r.path), r.verdict != "allow", r.host + r.path))
    ]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], url: str = "url", html: str = "html") -> DataFrame:
    """Add host, path, rule and verdict (``allow`` or ``block``) to the pages; ``rules`` is a short policy list.

    A page's own rule decides: the longest one that fits. Without one, the page
    is blocked if an alias is blocked by its rule and none is allowed by its own. Null URLs and those without
    ``://`` have empty host and path, no rule and no aliases, and are allowed.
    Repeated rows stay. Columns of the four new names are replaced.
    """
    found = _longest_rule(F.col("host"), F.col("path"), rules)
    judged = (
        pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url)), "_address": url_address(F.col(url))})
        .withColumn("_found", found)
        .withColumns({"rule": F.col("_found.rule"), "verdict": F.col("_found.verdict")}).drop("_found")
    )
    sources = pages.select(url_address(F.col(url)).alias("address"), F.explode(F.array(
        canonical_link(F.col(html), F.col(url)), redirect_target(F.col(html), F.col(url)))).alias("target"))
    aliases = connected_components(sources, "address", "target").withColumnRenamed("node", "address")
    ruled = judged.where("verdict is not null and _address is not null").groupBy(F.col("_address").alias("address")).agg(
        F.max(F.col("verdict") == "allow").alias("allowed"), F.max(F.col("verdict") == "block").alias("blocked"))
    decided = (
        ruled.join(aliases, "address", "left")
        .groupBy(F.coalesce("component", "address").alias("component"))
        .agg(F.max("allowed").alias("allowed"), F.max("blocked").alias("blocked"))
        .where("blocked and not allowed")
    )
    # Every address of a blocked group: its other members, and the one that names the group.
    blocked = cut_lineage(
        decided.join(aliases, "component", "left")
        .select(F.coalesce("address", "component").alias("_blocked")).distinct())
    return judged.join(blocked, F.col("_address") == F.col("_blocked"), "left").withColumn(
        "verdict", F.coalesce("verdict", F.when(F.col("_blocked").isNotNull(), "block"), F.lit("allow"))
    ).drop("_address", "_blocked")
