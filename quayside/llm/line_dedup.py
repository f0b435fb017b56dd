"""Boilerplate lines: those that a large share of one site's pages repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.common import text_of
from quayside.sources.tables import read_table

RATIO = 0.05
MIN_PAGES = 5
#: What may stand around a line; the carriage return is the end of one in many texts.
BLANKS = " \t\r\x0b\f"


def trimmed(line: Column) -> Column:
    return F.trim(line, F.lit(BLANKS))


def drop_site_lines(
    pages: DataFrame, host_col: str = "source", text_col: str = "text",
    ratio: float = RATIO, min_pages: int = MIN_PAGES,
) -> DataFrame:
    """``pages`` with the lines removed that more than ``ratio`` of their host's pages hold.

    A line counts once per page, without the blanks around it; blank lines always stay.
    It must also stand on ``min_pages`` pages, so that a small site keeps its texts.

    All columns of ``pages`` return, with the text cleaned, and ``n_lines`` and
    ``n_dropped``.  Null hosts are one host.  A null text stays null, with no lines.

    A host has at most (lines per page / ``ratio``) such lines, so they travel to its pages
    as one short list and no page is cut into rows that must be put together again.
    """
    line_keys = F.transform(
        F.filter(F.transform(F.split(text_of(text_col), "\n"), trimmed), lambda x: x != ""), lambda x: F.xxhash64(x)
    )
    keyed = pages.select(F.col(host_col).alias("host"), F.array_distinct(line_keys).alias("lines"))
    totals = keyed.groupBy("host").agg(F.count(F.lit(1)).alias("pages")).withColumnRenamed("host", "total_host")
    counts = keyed.select("host", F.explode("lines").alias("line")).groupBy("host", "line").count()
    common = (
        counts.where(F.col("count") >= min_pages)
        .join(totals, F.col("host").eqNullSafe(F.col("total_host")))
        .where(F.col("count") > ratio * F.col("pages"))
        .groupBy("host").agg(F.collect_list("line").alias("common"))
    )

    own = pages.columns
    work = pages.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("row"))
    host, text = F.col("row").getField(host_col), F.col("row").getField(text_col).cast("string")
    joined = work.join(common, host.eqNullSafe(F.col("host")), "left")
    lines = F.split(text, "\n")
    stays = F.when(F.col("common").isNull(), lines).otherwise(
        F.filter(lines, lambda x: ~F.array_contains(F.col("common"), F.xxhash64(trimmed(x))) | (trimmed(x) == ""))
    )
    cleaned = joined.select("row", lines.alias("lines"), stays.alias("stays"))
    return cleaned.select(
        *[
            F.array_join("stays", "\n").alias(c) if c == text_col else F.col("row").getField(c).alias(c)
            for c in own if c not in ("n_lines", "n_dropped")
        ],
        F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines")).alias("n_lines"),
        F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines") - F.size("stays")).alias("n_dropped"),
    )


def document_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its site's boilerplate lines."""
    return drop_site_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "source", "n_lines", "n_dropped", "text"
    )
