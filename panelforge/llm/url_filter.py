"""URL rules whose decisions follow redirects and canonical links, DataFrame operations only."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.llm.components import connected_components

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""
BASE = r"""(?is)<base\b[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""


class UrlRule(NamedTuple):
    """Allow or block a host with its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """Lower-cased host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Path after the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """(rule, verdict) of the longest rule that fits; null if none does."""
    fits = []
    for rule in sorted(rules, key=lambda r: len(r.host + r.path), reverse=True):
        on_host = (host == rule.host) | host.endswith("." + rule.host)
        found = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        fits.append(F.when(on_host & path.startswith(rule.path), found))
    return F.coalesce(*fits)


def canonical_address(url: Column) -> Column:
    """The address that equivalent spellings of one URL share.

    Scheme and host are lower-cased, the scheme's own port and the fragment
    go, and an empty path is ``/``. The query stays, as it can name another
    page. Null where there is no host.
    """
    scheme = F.lower(F.regexp_extract(url, r"(?s)^(.*?)://", 1))
    site = F.regexp_replace(F.concat(scheme, F.lit("://"), url_host(url)), r"^(http://.*):80$|^(https://.*):443$", "$1$2")
    path = F.when(url_path(url) == "", "/").otherwise(url_path(url))
    return F.when(url_host(url) != "", F.concat(site, path, F.regexp_extract(url, r"(?s)^[^#?]*(\?[^#]*)", 1)))


def resolved_url(page: Column, link: Column) -> Column:
    """Where a link on ``page`` leads; null for empty links and for those without a host, such as mail addresses."""
    origin = F.nullif(F.regexp_extract(page, r"(?s)^(.*?://[^/?#]*)", 1), F.lit(""))
    folder = F.concat(F.lit("/"), F.regexp_extract(url_path(page), r"(?s)^/(.*/)", 1))
    return (
        F.when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(link.startswith("/"), F.concat(origin, link))
        .when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.when(link.contains("://"), link))
        .when(link.rlike("^[?#]"), F.concat(origin, url_path(page), link))
        .when(link != "", F.concat(origin, folder, link))
    )


def without_dots(url: Column) -> Column:
    """The URL with the ``.`` and ``..`` steps of its path taken."""
    parts = F.split(F.regexp_replace(url_path(url), r"/(\.\.?)$", "/$1/"), "/")
    steps = F.aggregate(
        parts,
        F.array().cast("array<string>"),
        lambda kept, part: F.when(part == "..", F.slice(kept, F.lit(1), F.greatest(F.size(kept) - 1, F.lit(1))))
        .when(part == ".", kept)
        .otherwise(F.concat(kept, F.array(part))),
    )
    ends = [F.regexp_extract(url, p, 1) for p in (r"(?s)^(.*?://[^/?#]*)", r"(?s)^.*?://[^?#]*(.*)")]
    return F.when(url_path(url).contains("/."), F.concat(ends[0], F.array_join(steps, "/"), ends[1])).otherwise(url)


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(source, target) URL pairs of the pages' canonical links and refresh redirects.

    Relative targets are resolved against the page's ``base`` address if it
    names one, else against its own.
    """
    links = F.array(*(F.regexp_extract(F.col(html), pattern, 1) for pattern in (CANONICAL, REFRESH)))
    found = pages.select(F.col(url).alias("source"), F.col(html).alias("html"), F.explode(F.filter(links, lambda x: x != "")).alias("link"))
    base = resolved_url(F.col("source"), F.regexp_extract("html", BASE, 1))
    based = found.select("source", "link", F.coalesce(base, F.col("source")).alias("base"))
    targets = based.select("source", resolved_url(F.col("base"), F.col("link")).alias("target")).where("target is not null")
    return targets.select("source", without_dots(F.col("target")).alias("target"))


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    redirects: DataFrame | None = None,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Judge every page: (key, host, path, rule, verdict, alias_group).

    A page's longest fitting rule decides. A page without one takes the
    decision of its aliases, the URLs connected to it over redirects
    (``redirects`` holds further source and target URLs) and canonical links;
    equivalent spellings of a URL are one. An explicit allow among the aliases wins over
    a block, and without either the page is allowed. Null and malformed URLs
    have no aliases and are allowed; repeated rows are judged alike.
    """
    links = page_links(pages, url, html)
    if redirects is not None:
        links = links.unionByName(redirects.select("source", "target"))
    urls = (
        pages.select(F.col(url).alias("url"))
        .unionByName(links.select(F.explode(F.array("source", "target")).alias("url")))
        .where(canonical_address(F.col("url")).isNotNull())
        .distinct()
    )
    edges = urls.select(F.col("url").alias("source"), canonical_address(F.col("url")).alias("target")).unionByName(links)
    groups = connected_components(edges, "source", "target").select(
        F.col("node").alias("url"), F.col("component").alias("alias_group")
    )
    hit = matching_rule(url_host(F.col("url")), url_path(F.col("url")), rules)
    aliases = urls.join(groups, "url").select("url", "alias_group", hit["verdict"].alias("explicit"))
    shared = aliases.groupBy("alias_group").agg(F.min("explicit").alias("shared"))
    judged = pages.select(F.col(key).alias("key"), F.col(url).alias("url")).withColumn("hit", hit)
    return (
        judged.join(groups, "url", "left")
        .join(shared, "alias_group", "left")
        .select(
            F.col("key").alias(key),
            url_host(F.col("url")).alias("host"),
            url_path(F.col("url")).alias("path"),
            F.col("hit")["rule"].alias("rule"),
            F.coalesce(F.col("hit")["verdict"], F.col("shared"), F.lit("allow")).alias("verdict"),
            "alias_group",
        )
    )
