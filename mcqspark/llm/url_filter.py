"""Allowing and blocking pages by URL rules that also reach a page's other addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mcqspark.llm.components import connected_components

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The tag that names a page's preferred address, and the one that sends the reader on.
_CANONICAL = r"""(?i)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
_REFRESH = r"""(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""


def _after_scheme(url: str) -> Column:
    start = F.locate("://", F.col(url))
    return F.when(start > 0, F.substr(F.col(url), start + 3)).otherwise("")


def url_host(url: str) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), _UPPER, _LOWER)


def url_path(url: str) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def plain_address(url: str) -> Column:
    """The address without what never changes the page: scheme, fragment, ``utm_`` parameters and
    a closing slash. URLs of one plain address are one page."""
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^#]*?\?([^#]*)", 1)
    kept = F.array_join(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.startswith("utm_")), "&")
    return F.concat(url_host(url), F.regexp_replace(url_path(url), r"/+$", ""),
                    F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise(""))


def absolute_url(link: str, page: str) -> Column:
    """The address that the relative or absolute ``link`` means on ``page``; null if that is no web address.

    ``//host/path`` takes the page's scheme, ``/path`` its host, ``?query`` its path, and ``name`` its folder;
    ``.`` and ``..`` are followed.
    """
    scheme = F.concat(F.regexp_extract(page, r"^(.*?)://", 1), F.lit("://"))
    site = F.concat(scheme, F.regexp_extract(_after_scheme(page), r"^[^/?#]*", 0))
    path, folder = url_path(page), F.regexp_extract(url_path(page), r"^.*/", 0)
    to = F.col(link)
    joined = (F.when(to.startswith("/"), to)
               .when(to.startswith("?"), F.concat(F.when(path == "", "/").otherwise(path), to))
               .otherwise(F.concat(F.when(folder == "", "/").otherwise(folder), to)))
    asked = F.regexp_extract(joined, r"[?#].*$", 0)
    steps = F.slice(F.split(F.regexp_extract(joined, r"^[^?#]*", 0), "/"), 2, 1 << 30)
    walked = F.aggregate(steps, F.array().cast("array<string>"), lambda done, step: (
        F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
         .when(step == ".", done).otherwise(F.concat(done, F.array(step)))))
    return (F.when(to.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), to)
             .when((F.locate("://", F.col(page)) == 0) | to.rlike("^([A-Za-z][A-Za-z0-9+.-]*:|#|$)"), None)
             .when(to.startswith("//"), F.concat(F.regexp_replace(scheme, "//$", ""), to))
             .otherwise(F.concat(site, F.lit("/"), F.array_join(walked, "/"), asked)))


def html_links(pages: DataFrame) -> DataFrame:
    """``source``, ``target``: the canonical addresses and the redirects that each page's ``html`` names."""
    tags = F.concat(F.transform(F.regexp_extract_all("html", F.lit(_CANONICAL), 0), lambda tag: _attribute(tag, "href")),
                    F.transform(F.regexp_extract_all("html", F.lit(_REFRESH), 0), _refresh_target))
    return (pages.select(F.col("url").alias("source"), F.explode(tags).alias("link"))
                 .select("source", absolute_url("link", "source").alias("target")).where("target is not null"))


def _attribute(tag: Column, name: str) -> Column:
    """An attribute's value, in quotes or not, without the entities that addresses hold."""
    value = F.regexp_extract(tag, rf"""(?is)[\s"']{name}\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", 1)
    value = F.trim(F.regexp_replace(value, "^[\"']|[\"']$", ""))
    for entity, char in (("#0*47|#x0*2f|sol", "/"), ("#0*58|#x0*3a|colon", ":"), ("#0*61|#x0*3d|equals", "="),
                         ("#0*63|#x0*3f|quest", "?"), ("#0*39|#x0*27|apos", "'"), ("#0*34|#x0*22|quot", '"'),
                         ("#0*38|#x0*26|amp", "&")):
        value = F.regexp_replace(value, f"(?i)&({entity});", char)
    return value


def _refresh_target(tag: Column) -> Column:
    """The address in ``content="0; url=..."``."""
    return F.regexp_extract(_attribute(tag, "content"), r"""(?i)[;,\s]\s*url\s*=\s*["']?([^"']*)""", 1)


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Give every page the verdict ``allow`` or ``block``.

    ``pages`` has ``page_id`` and ``url``; ``rules`` has ``host``, ``path`` and ``verdict``;
    ``links`` has ``source`` and ``target``, URLs of which one redirects to or names the other as
    canonical. Every rule fits its host with all subdomains where the URL's path starts with the
    rule's. Of several rules that fit, the longest decides, and of equally long ones an allowing one.

    A page without a fitting rule takes the decision of its other addresses: URLs that are the same
    plain address, or connected through any number of links. An explicit allow among them goes
    before a block; without either, the page is allowed.

    Returns per row of ``pages``: ``page_id``, ``host``, ``path``, ``rule`` (null if none fits),
    ``verdict`` and ``via_alias`` (whether another address decided). A null URL, or one without
    ``://``, has an empty host and path and is allowed.
    """
    placed = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"),
                          plain_address("url").alias("address"))
    judged = (placed.join(_rules_by_host(placed, rules), "host", "left")
                    .withColumn("own", F.array_max(F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"]))))
                    .drop("rules"))
    edges = links.select(plain_address("source").alias("a"), plain_address("target").alias("b"))
    groups = connected_components(edges, "a", "b")
    named = (judged.join(groups, F.col("address") == F.col("node"), "left")
                   .withColumn("group", F.coalesce("root", "address")).drop("node", "root"))
    decided = (named.where("own is not null and host <> ''").groupBy(F.col("group").alias("_group"))
                    .agg(F.max("own.allows").alias("alias_allows")))
    allows = F.coalesce("own.allows", "alias_allows", F.lit(True))
    return (named.join(decided, F.col("group") == F.col("_group"), "left")
                 .select("page_id", "host", "path", F.col("own.rule").alias("rule"),
                         F.when(allows, "allow").otherwise("block").alias("verdict"),
                         (F.col("own").isNull() & F.col("alias_allows").isNotNull()).alias("via_alias")))


def _rules_by_host(placed: DataFrame, rules: DataFrame) -> DataFrame:
    """Per host that occurs, all rules of the host and of the domains above it."""
    parts = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(parts)),
                          lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    named = rules.select(F.col("host").alias("domain"), F.struct(
        F.length(F.concat("host", "path")).alias("length"), (F.col("verdict") == "allow").alias("allows"),
        F.concat("host", "path").alias("rule"), F.col("path").alias("path")).alias("r"))
    return (placed.select("host").distinct().withColumn("domain", F.explode(domains))
                  .join(named, "domain").groupBy("host").agg(F.collect_list("r").alias("rules")))
