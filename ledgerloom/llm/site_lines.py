"""Removal of lines that a site repeats on many of its pages.

For every host, the pages that contain a line are divided by the host's pages;
lines above a ratio are its boilerplate, if they stand on a few pages at least: on a
host with one or two pages any line would be above it. Only DataFrame functions are used.

A page's distinct lines add at most 1/pages each to the ratios of its host, so a
host has at most (mean distinct lines per page) / ratio boilerplate lines. They fit one
array per host, which is dealt out over salts so that a host with a large share
of all pages is still cleaned by many tasks.

Defined cases: pages without a readable host keep all lines; null or empty pages
have none; equal pages count once each; ``page_id`` is only carried along, whether
null or repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 32
HIDDEN = r"(?is)<(script|style|head)\b.*?</\1\s*>|<!--.*?-->"
BLANKS = " \t\x0b\x0c\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
BLOCK_TAG = (r"(?i)</?(?:p|br|hr|li|ul|ol|dl|dt|dd|div|h[1-6]|table|tr|td|th|nav|article|section|header|footer|aside"
             r"|main|form|pre|blockquote|figure|body|html)\b[^>]*>")


def visible_lines(html: Column) -> Column:
    """The lines that a reader of the page sees: text between block tags, trimmed, without empty ones."""
    text = F.regexp_replace(F.coalesce(html, F.lit("")), HIDDEN, " ")
    text = F.regexp_replace(F.regexp_replace(text, BLOCK_TAG, "\n"), r"<[^>]*>", "")
    return F.filter(F.transform(F.split(text, r"[\r\n]+"), lambda line: F.btrim(line, F.lit(BLANKS))), lambda line: line != "")


def drop_site_boilerplate(pages: DataFrame, max_ratio: float = 0.3, min_line_pages: int = 3) -> DataFrame:
    """Clean ``pages`` (``page_id``, ``url``, ``html``) of lines on ``min_line_pages`` pages of a host or more.

    Returns per page ``page_id``, ``host``, ``host_pages``, ``n_lines``,
    ``n_dropped`` and ``text``, the kept lines.
    """
    read = pages.select("page_id", F.lower(F.try_parse_url("url", F.lit("HOST"))).alias("host"),
                        visible_lines(F.col("html")).alias("lines"))
    keys = F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line)))
    known = read.filter("host is not null")
    # Counting pages needs their addresses only, so their text is not cleaned for it.
    hosts = known.groupBy("host").agg(F.count("*").alias("host_pages"))
    frequent = (known.select("host", F.explode(keys).alias("line")).groupBy("host", "line").agg(F.count("*").alias("n"))
                .join(hosts, "host")
                .filter((F.col("n") >= min_line_pages) & (F.col("n") > max_ratio * F.col("host_pages")))
                .groupBy("host").agg(F.collect_list("line").alias("frequent")))
    salted = (hosts.join(frequent, "host", "left")
              .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    spread = read.withColumn("salt", F.pmod(F.xxhash64("page_id", "lines"), F.lit(SALTS)).cast("int"))
    kept = F.filter("lines", lambda line: ~F.array_contains("frequent", F.xxhash64(line)))
    return (spread.join(salted, ["host", "salt"], "left")
            .withColumn("kept", F.when(F.col("frequent").isNull(), F.col("lines")).otherwise(kept))
            .select("page_id", "host", "host_pages", F.size("lines").alias("n_lines"),
                    (F.size("lines") - F.size("kept")).alias("n_dropped"), F.array_join("kept", "\n").alias("text")))
