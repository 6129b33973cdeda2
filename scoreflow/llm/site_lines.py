"""Removing boilerplate lines by how common they are within a site.

A menu or a footer is on most pages of its site and nowhere else, so lines are counted per host: a line that is
on more than a given share of the host's pages is dropped from all of them. Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreflow.llm.rows import BROADCAST_IDS
from scoreflow.session import stage

#: The host of a URL: what follows :// and any user information, up to a port, path, query or fragment. Only white space
#: ends it besides, so characters that a strict parser rejects, there or further on, do no harm.
HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^/?#:\s]*)"
#: What is not text in a page: scripts, styles, comments and tags. Those that are never closed go on to the end of the page, and a
#: tag holds no other, so that no character is read again and again.
MARKUP = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>"


def host(url: Column) -> Column:
    """Host of a URL in lower case; null if there is none."""
    return F.nullif(F.lower(F.regexp_extract(url, HOST, 1)), F.lit(""))


def visible_text(html: Column) -> Column:
    """Text of a page with every piece of markup turned into a line break."""
    return F.regexp_replace(html, MARKUP, "\n")


def without_boilerplate(pages: DataFrame, share: float = 0.1, least: int = 2) -> DataFrame:
    """``(id, host, text, lines, dropped)``, one row for every row of ``pages`` with its ``id``, ``host`` and ``text``.

    Lines are compared without spaces at their ends, and blank ones do not count. A line is dropped from the
    pages of a host if more than ``share`` of that host's pages have it, and at least ``least`` pages do. With two,
    the share decides on sites of every size, and a site's only page is not emptied. ``text`` is what remains, in
    order; ``lines`` and ``dropped`` count the lines before and the dropped ones. A null text is empty; pages without
    a host keep all lines. Repeated ids are pages of their own.
    """
    lines = F.filter(F.transform(F.split(F.coalesce("text", F.lit("")), "[\r\n]+"), lambda line: F.trim(line)), lambda line: line != "")
    rows = stage(pages.select("id", "host", lines.alias("lines")), "lines")

    hashes = F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line)))
    counts = rows.where("host IS NOT NULL").select("host", F.explode(hashes).alias("line")).groupBy("host", "line").count()
    totals = rows.where("host IS NOT NULL").groupBy("host").agg(F.count("*").alias("pages"))
    common = stage(counts.where(F.col("count") >= least).join(totals, "host").where(F.col("count") > share * F.col("pages")).select("host", "line"), "common-lines")
    # A host has at most 1 / share times as many such lines as its average page has lines.
    by_host = common.groupBy("host").agg(F.collect_set("line").alias("common"))
    if common.count() <= BROADCAST_IDS:
        by_host = F.broadcast(by_host)

    kept = F.when(F.col("common").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda line: ~F.array_contains("common", F.xxhash64(line))))
    return rows.join(by_host, "host", "left").withColumn("kept", kept).select(
        "id", "host", F.array_join("kept", "\n").alias("text"), F.size("lines").alias("lines"), (F.size("lines") - F.size("kept")).alias("dropped"))
