"""Exact duplicates by progressive refinement: length, then a hash of the head, then of all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.common import saved, text_of
from quayside.sources.tables import read_table

HEAD_CHARS = 256


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group equal texts; one row per input row.

    Rows are grouped by byte length, those that share one by a hash of their first
    characters, and only the texts of rows that share both are compared, by SHA-256.  The
    first two steps move a few numbers per row.  In the last, the texts move by their own
    id, so a text with very many copies is spread like any other.

    Returns ``id``, ``keep_id`` (the largest id of the equal texts), ``group_size``,
    ``kept`` and ``digest`` (lower-case hex SHA-256 of the text).  A null text equals an
    empty one.  Null ids are smaller than any other.  Rows that repeat an id are all
    counted, and all kept if that id is.  An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    sized = saved(rows.select(
        "id", F.octet_length("text").alias("size"), F.xxhash64(F.substring("text", 1, HEAD_CHARS)).alias("head")
    ))
    sizes = sized.groupBy("size").count().where("count > 1").select("size")
    heads = (
        sized.join(sizes, "size", "left_semi").groupBy("size", "head").count().where("count > 1").select("size", "head")
    )
    alike = saved(sized.join(heads, ["size", "head"], "left_semi").select(F.col("id").alias("alike_id")))
    same_id = F.col("id").eqNullSafe(F.col("alike_id"))

    read = saved(
        rows.join(alike, same_id, "left_semi")
        .select("id", F.octet_length("text").alias("size"), F.sha2("text", 256).alias("digest"))
    )
    groups = read.groupBy("size", "digest").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    copies = read.join(groups, ["size", "digest"])
    alone = (
        rows.select("id", F.sha2("text", 256).alias("digest")).join(alike, same_id, "left_anti")
        .withColumn("keep_id", F.col("id")).withColumn("group_size", F.lit(1).cast("long"))
    )
    return (
        copies.select("id", "keep_id", "group_size", "digest")
        .unionByName(alone.select("id", "keep_id", "group_size", "digest"))
        .select("id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays for it and the size of its group."""
    found = exact_duplicates(read_table(spark, folder, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )
