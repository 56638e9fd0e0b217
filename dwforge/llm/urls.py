"""URL filters: block and allow rules by host and path, carried over redirects and canonical links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwforge.llm.common import connected_components, written

#: Rules by verdict, each a host and the start of a path.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\bcontent\s*=\s*["']?[^"'>]*?url\s*=\s*["']?([^"'\s>]+)"""


def host(url: Column) -> Column:
    return F.coalesce(F.translate(F.regexp_extract(url, PARTS, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def resource(url: Column) -> Column:
    """What a server is asked for: the URL without its fragment."""
    return F.regexp_replace(url, r"(?s)#.*", "")


def resolved(base: Column, link: Column) -> Column:
    """The absolute form of a link on the page ``base``."""
    link = F.replace(link, F.lit("&amp;"), F.lit("&"))
    origin = F.regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0)
    return (F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
            .when(link.startswith("//"), F.concat(F.regexp_extract(base, r"^[^/]*:", 0), link))
            .when(link.startswith("/"), F.concat(origin, link))
            .otherwise(F.concat(origin, F.regexp_replace(F.concat(path(base), F.lit("/")), r"(?s)^(.*/)?[^/]*/$", "$1"), link)))


def page_links(pages: DataFrame) -> DataFrame:
    """``a``, ``b``: each page's URL and the one its canonical link or its refresh names."""
    found = pages.where("url is not null and html is not null").select(
        "url", F.explode(F.array(F.regexp_extract("html", CANONICAL, 1), F.regexp_extract("html", REFRESH, 1))).alias("link"))
    return found.where("link <> ''").select(
        resource(F.col("url")).alias("a"), resource(resolved(F.col("url"), F.col("link"))).alias("b")).distinct()


def longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``url``, ``rule`` and ``decision`` for every distinct URL that a rule fits: host or parent
    domain equal, path starting alike; of several, the longest."""
    labels = F.split(host(F.col("url")), r"\.")
    domains = urls.select("url", labels.alias("labels")).select("url", F.explode(F.expr(
        "transform(sequence(1, size(labels)), i -> array_join(slice(labels, i, size(labels)), '.'))")).alias("domain"))
    rules = rules.select(
        "rule", "decision", F.substring_index("rule", "/", 1).alias("domain"),
        F.expr("substring(rule, instr(rule, '/'))").alias("start"))
    fitting = domains.join(rules, "domain").where(path(F.col("url")).startswith(F.col("start")))
    best = F.max(F.struct(F.length("rule").alias("size"), "rule", "decision")).alias("best")
    return fitting.groupBy("url").agg(best).select("url", "best.rule", "best.decision")


def url_verdicts(pages: DataFrame, rules: DataFrame | None = None, redirects: DataFrame | None = None) -> DataFrame:
    """One row per row of ``pages`` (``page_id``, ``url``, ``html``): host, path, the rule that fits
    and the verdict, ``allow`` or ``block``.

    A page's own rule decides. Without one, it follows its aliases: all URLs connected by canonical
    links, refreshes and ``redirects`` (``a``, ``b``, if a crawl recorded any) form a class, fragments
    aside. A blocked URL in the class blocks it, unless another one there is explicitly allowed; that
    takes precedence. Everything else is allowed, as are null and malformed URLs. ``rules`` (``rule``,
    ``decision``) are RULES by default. Repeated rows get a row each and a null id is carried along."""
    spark = pages.sparkSession
    rules = rules or spark.createDataFrame(list(RULES.items()), "rule string, decision string")
    links = page_links(pages)
    if redirects is not None:
        links = links.union(redirects.select(resource(F.col("a")), resource(F.col("b"))))
    classes = connected_components(links)
    urls = pages.where("url is not null").select("url").union(classes.select("node")).distinct()
    own = written(longest_rules(urls, rules), "rules")
    decided = classes.join(own.select(resource(F.col("url")).alias("node"), "decision").distinct(), "node")
    blocked = decided.groupBy("component").agg(F.bool_or(F.col("decision") == "allow").alias("allowed")).where("not allowed")
    aliases = classes.join(blocked, "component", "left_semi").select(F.col("node").alias("_node"), F.lit("block").alias("_inherited"))
    own = own.select(F.col("url").alias("_url"), "rule", "decision")
    judged = pages.select("page_id", "url").join(own, F.col("url") == F.col("_url"), "left").join(
        aliases, resource(F.col("url")) == F.col("_node"), "left")
    return judged.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), "rule",
                         F.coalesce("decision", "_inherited", F.lit("allow")).alias("verdict"))
