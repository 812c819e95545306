"""Drops boilerplate lines: those that more of a site's pages repeat than chance explains.

For each site, the pages that hold a line are divided by the site's pages. A line
above the ratio is dropped from every page of that site. Pages with equal text
count once, so a page that was copied many times doesn't turn into boilerplate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinespark.llm.rows import named
from cinespark.plans.inputs import reliable_checkpoint

#: Pages written independently seldom share a whole line. Even a heading that one page in a
#: thousand has reaches this ratio and ``MIN_PAGES`` pages by chance in fewer than one site
#: of a thousand, whatever its size; what does reach both comes from the site's template.
MAX_RATIO = 0.01
MIN_PAGES = 5


def _line_key(line: F.Column) -> F.Column:
    return F.xxhash64(F.btrim(line, F.lit(" \t\r")))


def boilerplate_lines(spark: SparkSession, docs: DataFrame, site: str = "source", text: str = "text",
                      max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """(site, lines): for each site that has any, the hashes of its boilerplate lines.

    A line counts without blanks, tabs and carriage returns around it. Lines without letters, such
    as blank ones and closing brackets, never count. It needs ``min_pages``
    pages at least, so that the few pages of a small site keep their lines. A page's lines
    share its site's ratio, so a site has at most (lines of a page / ratio) of them.
    """
    lines = F.array_distinct(F.transform(
        F.filter(F.split(named(text), "\n"), lambda x: x.rlike(r"\p{L}")), _line_key))
    pages = docs.where(named(text).isNotNull()).select(named(site).alias("site"), F.xxhash64(named(text)).alias("page"),
                                                       lines.alias("lines"))
    totals = reliable_checkpoint(spark, pages.select("site", "page").distinct().groupBy("site")
                                 .agg(F.count(F.lit(1)).alias("total")).withColumnRenamed("site", "of"))
    held = (pages.select("site", "page", F.explode("lines").alias("line")).distinct()
            .groupBy("site", "line").agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= min_pages))
    held = reliable_checkpoint(spark, held)
    return (held.join(totals, F.col("site").eqNullSafe(F.col("of"))).where(F.col("pages") > max_ratio * F.col("total"))
            .groupBy("site").agg(F.collect_set("line").alias("lines")))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, site: str = "source", text: str = "text",
                     max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES, count: str | None = "lines_dropped") -> DataFrame:
    """``docs`` with boilerplate lines cut out of the text, and how many in the column named by ``count``.

    Every row stays, also one that loses all its lines (its text is then empty). A null text
    stays null; rows without a site form one site. The other lines keep their order and blanks.
    """
    found = reliable_checkpoint(spark, boilerplate_lines(spark, docs, site, text, max_ratio, min_pages))
    columns = [c for c in docs.columns if c != count]
    marked = docs.select(*map(named, columns)).join(found.select(F.col("site").alias("__site"), F.col("lines").alias("__lines")),
                                        named(site).eqNullSafe(F.col("__site")), "left")
    lines = F.split(named(text), "\n")
    kept = F.filter(lines, lambda x: ~F.array_contains("__lines", _line_key(x)))
    marked = marked.withColumn("__kept", F.when(F.col("__lines").isNotNull(), kept))
    new = F.when(F.col("__kept").isNull(), named(text)).otherwise(F.array_join("__kept", "\n")).alias(text)
    dropped = F.coalesce(F.size(lines) - F.when(F.col("__kept").isNotNull(), F.size("__kept")), F.lit(0)).cast("long")
    return marked.select(*[new if c == text else named(c) for c in columns], *([dropped.alias(count)] if count else []))
