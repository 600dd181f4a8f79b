"""URL filtering by rules, with blocks carried over to other addresses of the same page."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailcycle.llm.components import connected_components


class Rule(NamedTuple):
    """A verdict, ``allow`` or ``block``, on a host with all its subdomains and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_part(url: Column | str, part: int) -> Column:
    """Host (1) or path (2) of a URL; empty where the URL is null or lacks ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", part)


def with_rule(urls: DataFrame, rules: list[Rule]) -> DataFrame:
    """``urls`` with ``host``, ``path``, and the ``rule`` and ``rule_verdict`` of the longest rule that fits, or null.

    Of rules equally long, one that allows wins.
    """
    split = urls.withColumns({
        "host": F.translate(url_part("url", 1), ascii_uppercase, ascii_lowercase), "path": url_part("url", 2)
    })
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r.verdict == "allow")):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")) & F.col("path").startswith(rule.path)
        named = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, named).otherwise(found)
    return split.withColumn("_found", found).withColumns(
        {"rule": F.col("_found.rule"), "rule_verdict": F.col("_found.verdict")}
    ).drop("_found")


def attribute(tag: Column, name: str) -> Column:
    """Value of an attribute of a tag, with or without quotes; empty where there is none."""
    value = rf"""(?i)\s{name}\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))"""
    return F.concat(*(F.regexp_extract(tag, value, form) for form in (1, 2, 3)))


def resolved(target: Column, url: Column) -> Column:
    """``target`` as a full address, as seen from the page ``url``."""
    scheme, site = F.regexp_extract(url, r"^([^:/?#]+:)//", 1), F.regexp_extract(url, r"^([^:/?#]+://[^/?#]*)", 1)
    folder = F.regexp_extract(url, r"^([^:/?#]+://[^/?#]*(?:/[^?#]*/|/)?)", 1)
    return (
        F.when(target.rlike(r"^[^:/?#]+://"), target)
        .when(target.startswith("//"), F.concat(scheme, target))
        .when(target.startswith("/"), F.concat(site, target))
        .otherwise(F.concat(F.rtrim(folder, F.lit("/")), F.lit("/"), target))
    )


def page_links(pages: DataFrame) -> DataFrame:
    """Addresses ``source`` and ``target`` of one page, from canonical links and refresh redirects in ``html``.

    Attributes may stand in any order, and addresses may be relative to the page.
    """
    tags = pages.select("url", F.explode(F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(r"(?i)<(?:link|meta)\s[^>]*>"), F.lit(0))).alias("tag"))
    tag = F.col("tag")
    canonical = F.when(attribute(tag, "rel").rlike(r"(?i)(^|\s)canonical(\s|$)"), attribute(tag, "href"))
    refresh = F.when(
        F.lower(F.btrim(attribute(tag, "http-equiv"))) == "refresh", F.regexp_extract(tag, r"""(?i)url\s*=\s*["']?([^"'>\s]+)""", 1)
    )
    target = F.btrim(F.coalesce(canonical, refresh))
    return tags.select(F.col("url").alias("source"), target.alias("target")).filter("target != '' and source is not null").select(
        "source", resolved(F.col("target"), F.col("source")).alias("target")
    )


def judge_urls(pages: DataFrame, rules: list[Rule], links: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row of ``pages`` (``page_id``, ``url``).

    ``links`` holds ``source`` and ``target`` addresses joined by a redirect or a canonical
    link; all addresses that links connect stand for one page.  A rule on the address itself
    decides first.  An address without one is blocked if a rule blocks another address of
    its page and none allows one; everything else is allowed.  ``rules`` is a short list,
    checked in place.  Null addresses, and links with one, connect nothing.
    """
    key = lambda url: F.xxhash64(url)
    links = links.select("source", "target").dropna()
    groups = connected_components(links.select(key("source").alias("a"), key("target").alias("b")))
    ends = links.select(F.explode(F.array("source", "target")).alias("url")).distinct()
    ruled = with_rule(ends, rules).filter("rule is not null").select(key("url").alias("node"), "rule_verdict")
    blocked = (
        groups.join(ruled, "node").groupBy("component").agg(F.min("rule_verdict").alias("verdict")).filter("verdict = 'block'")
    )
    aliases = groups.join(blocked, "component").select(F.col("node").alias("_node"), F.col("verdict").alias("_verdict"))
    judged = with_rule(pages.select("page_id", "url"), rules).withColumn("_node", F.when(F.col("url").isNotNull(), key("url")))
    verdict = F.coalesce("rule_verdict", "_verdict", F.lit("allow"))
    return judged.join(aliases, "_node", "left").select("page_id", "host", "path", "rule", verdict.alias("verdict"))
