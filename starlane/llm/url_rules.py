"""Allow and block web pages by host and path rules, and by the pages they stand for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlane.llm.components import connected_components
from starlane.llm.tables import stored, without
from starlane.operators.keys import broadcast_if_small

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^(.*?)://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, PARTS, 2), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, PARTS, 3), F.lit(""))


def _page_address(url: Column) -> Column:
    """``url`` without its fragment, which names a place inside a page."""
    return F.regexp_replace(url, r"(?s)^(.*?://[^#]*)#.*$", "$1")


def _same_page(url: Column) -> Column:
    """One way to write an address without fragment: A-Z in scheme and host lower-cased, an empty path as ``/``."""
    scheme, path = F.translate(F.regexp_extract(url, PARTS, 1), UPPER, LOWER), url_path(url)
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*(\?[^#]*)", 1)
    whole = F.concat(scheme, F.lit("://"), url_host(url), F.when(path == "", "/").otherwise(path), query)
    return F.when(url.contains("://"), whole).otherwise(url)


def declared_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(src, dst)`` for pages that name a canonical address or send the reader on by a refresh tag."""
    html, url = F.col(html_col), F.col(url_col)
    tags = {
        "canonical": (r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)""", 1),
        "refresh": (r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)""", 1),
    }
    found = F.array(*[F.regexp_extract(html, *tag) for tag in tags.values()])
    site = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    link = F.replace(F.col("link"), F.lit("&amp;"), F.lit("&"))
    target = (
        F.when(link.startswith("//"), F.concat(F.regexp_extract(url, r"(?s)^(.*?:)//", 1), link))
        .when(link.startswith("/"), F.concat(site, link))
        .when(link.contains("://"), link)
        .otherwise(F.concat(site, F.regexp_extract(url_path(url), r"(?s)^(.*/)", 1), link))
    )
    mentioned = pages.where(html.rlike("(?i)canonical|http-equiv") & url.contains("://"))
    return (
        mentioned.select(url, F.explode(found).alias("link"))
        .where("link <> ''")
        .select(_page_address(url).alias("src"), _page_address(target).alias("dst"))
    )


def matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``(url, rule, verdict)`` for every distinct address that a rule fits.

    A rule fits its host and all subdomains if the address's path starts with
    the rule's.  The longest rule wins; of equally long ones an ``allow``, then
    the first by name.  Rules are found by an equality join on host endings,
    so their number is not limited.
    """
    labels = F.split(F.col("host"), r"\.")
    endings = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    known = rules.select(
        F.concat("host", "path").alias("rule"), F.col("host").alias("ending"), F.col("path").alias("_start"), "verdict"
    )
    fitting = (
        urls.select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
        .select("url", "path", F.explode(endings).alias("ending"))
        .join(broadcast_if_small(known), "ending")
        .where(F.col("path").startswith(F.col("_start")))
    )
    best = F.min(F.struct(-F.length("rule"), F.col("verdict") != "allow", "rule", "verdict"))
    return fitting.groupBy("url").agg(best.alias("_best")).select("url", "_best.rule", "_best.verdict")


def judge_pages(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``, which replace columns of these names.

    ``rules(host, path, verdict)`` allow or block.  A page that no rule fits is
    blocked if it leads, over any chain of redirects and canonical links, to or
    from an address that a rule blocks; otherwise it is allowed.  A page that a
    rule allows stays allowed, whatever its aliases.  Links meet a page however
    the case of its scheme and host and an empty path are written.  ``redirects(src, dst)`` may
    add links from a crawl to those that pages declare themselves.

    A null address, or one without ``://``, has an empty host and path, no rule
    and no links, and is allowed.  Repeated rows each get the same result.
    """
    links = declared_links(pages, url_col, html_col)
    if redirects is not None:
        links = links.unionByName(redirects.select(_page_address(F.col("src")).alias("src"), _page_address(F.col("dst")).alias("dst")))
    links = stored(links.distinct(), "page-links")
    own = pages.select(_page_address(F.col(url_col)).alias("url"))
    ends = links.select(F.explode(F.array("src", "dst")).alias("url"))
    ruled = stored(matching_rules(own.unionByName(ends).where("url is not null").distinct(), rules), "ruled-addresses")
    groups = connected_components(links.select(_same_page(F.col("src")).alias("src"), _same_page(F.col("dst")).alias("dst")).distinct())
    blocked = groups.join(ruled.where("verdict = 'block'"), F.col("node") == _same_page(F.col("url"))).select("component").distinct()
    aliases = groups.join(blocked, "component", "left_semi").select("node")
    reached = own.join(aliases, _same_page(F.col("url")) == F.col("node"), "left_semi").distinct()
    decided = reached.join(ruled, "url", "left_anti").select("url", F.lit(None).cast("string").alias("rule"), F.lit("block").alias("verdict"))
    verdicts = ruled.unionByName(decided).withColumnRenamed("url", "_url")
    kept = without(pages, "host", "path", "rule", "verdict").withColumns(
        {"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col)), "_address": _page_address(F.col(url_col))}
    )
    return (
        kept.join(verdicts, F.col("_address") == F.col("_url"), "left")
        .withColumn("verdict", F.coalesce("verdict", F.lit("allow")))
        .drop("_address", "_url")
    )
