"""Blocking pages by address rules, with decisions carried over redirects and canonical links."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.llm.components import connected_components
from carestar.llm.text import fold_ascii
from carestar.session import materialize, new_run_dir


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; empty without one."""
    return F.coalesce(fold_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(source, target) addresses that pages name as themselves: canonical links and immediate redirects."""
    html, tag = F.col(html_col), F.col("tag")
    tags = F.regexp_extract_all(html, F.lit(r"(?is)(<(?:link|meta)\b[^>]*>)"), 1)
    named = pages.where(html.rlike(r"(?i)canonical|http-equiv")).select(
        F.col(url_col).cast("string").alias("source"), F.explode(tags).alias("tag")
    )
    target = F.when(
        tag.rlike(r"(?is)^<link\b.*\srel\s*=\s*[\"']?canonical\b"),
        F.regexp_extract("tag", r"(?is)\shref\s*=\s*[\"']?([^\"'\s>]+)", 1),
    ).when(
        tag.rlike(r"(?is)^<meta\b.*\shttp-equiv\s*=\s*[\"']?refresh\b"),
        F.regexp_extract("tag", r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1),
    )
    return named.select("source", F.replace(target, F.lit("&amp;"), F.lit("&")).alias("target")).where("target != ''")


def _resolved(source: Column, target: Column) -> Column:
    """``target`` as an address of its own: relative ones start at ``source``'s host or folder."""
    base = (
        F.when(target.contains("://"), "")
        .when(target.startswith("//"), "http:")
        .when(target.startswith("/"), F.regexp_extract(source, r"(?s)^(.*?://[^/?#]*)", 1))
        .otherwise(F.regexp_extract(source, r"(?s)^(.*?://[^?#]*/|.*?://[^/?#]*)", 1))
    )
    return F.concat(base, target)


def judge_urls(
    pages: DataFrame,
    rules: Iterable[tuple[str, str, str]],
    links: DataFrame | None = None,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """``pages`` plus ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    ``rules`` are (host, path, verdict). A rule fits its host and all
    subdomains if the page's path starts with the rule's; the longest wins,
    and its verdict is final. The other pages follow their aliases: addresses
    connected by canonical links, immediate redirects and ``links`` (source,
    target; a crawler's redirects) form a class. If a rule allows any of the
    class they are allowed, else blocked if a rule blocks any of it, else
    allowed. Scheme, query and fragment don't tell addresses apart.

    Pages whose url is null or has no ``://`` have an empty host and path, fit
    no rule and have no aliases. Columns of ``pages`` with the new names are
    replaced.
    """
    spark = pages.sparkSession
    rule_rows = [(h, p, h + p, v) for h, p, v in rules]
    table = spark.createDataFrame(rule_rows, "rule_host string, rule_path string, rule string, rule_verdict string").distinct()
    # Written first: later steps use these few rows several times, and must not read every page again.
    named = materialize(page_links(pages, url_col, html_col), f"{new_run_dir(spark, 'page-links')}/links")
    if links is not None:
        source, target = links.columns[:2]
        named = named.union(links.select(F.col(source).cast("string"), F.col(target).cast("string")))
    address = lambda url: F.struct(host_of(url).alias("host"), path_of(url).alias("path"))
    edges = (
        named.select(address(F.col("source")).alias("a"), address(_resolved(F.col("source"), F.col("target"))).alias("b"))
        .where("a.host != '' and b.host != '' and a != b")
        .distinct()
    )
    aliases = connected_components(edges)

    at = address(F.col(url_col))
    addresses = pages.select(at.alias("at")).union(aliases.select("node")).distinct()
    labels = F.split("at.host", r"\.", -1)
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    ruled = (
        addresses.where("at.host != ''")
        .select("at", F.explode(suffixes).alias("rule_host"))
        .join(table, "rule_host")
        .where(F.col("at.path").startswith(F.col("rule_path")))
        .groupBy("at")
        .agg(F.max(F.struct(F.length("rule").alias("n"), "rule", "rule_verdict")).alias("best"))
        .select("at", "best.rule", "best.rule_verdict")
    )
    # allow < block: the least verdict of a class is its allow, if it has one.
    classes = (
        aliases.join(ruled.withColumnRenamed("at", "node"), "node")
        .groupBy("component")
        .agg(F.min("rule_verdict").alias("class_verdict"))
    )
    inherited = aliases.join(classes, "component").select(F.col("node").alias("at"), "class_verdict")
    verdicts = (
        ruled.join(inherited, "at", "full")
        .select("at", "rule", F.coalesce("rule_verdict", "class_verdict").alias("verdict"))
        .withColumnRenamed("at", "_at")
        .withColumnsRenamed({"rule": "_rule", "verdict": "_verdict"})
    )
    return (
        pages.join(verdicts, at == F.col("_at"), "left")
        .withColumns(
            {
                "host": host_of(F.col(url_col)),
                "path": path_of(F.col(url_col)),
                "rule": F.col("_rule"),
                "verdict": F.coalesce("_verdict", F.lit("allow")),
            }
        )
        .drop("_at", "_rule", "_verdict")
    )
