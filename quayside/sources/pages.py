"""Vessel attributes from stored detail pages, read with Spark's own string and array functions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ATTRIBUTES = ("Length", "Beam", "GT", "Year")
#: Attributes whose number stands in the cell after one with this text, wherever it is.
NAMED_CELLS = {"GT": "Gross Tonnage", "Year": "Year of Build"}
ENTITIES = {"&nbsp;": " ", "&#160;": " ", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&amp;": "&"}


def elements(html: Column, tag: str) -> Column:
    """What stands inside each ``tag`` element, in page order."""
    return F.regexp_extract_all(html, F.lit(rf"(?is)<{tag}\b[^>]*>(.*?)</{tag}>"), F.lit(1))


def plain(cell: Column) -> Column:
    text = reduce(lambda t, e: F.replace(t, F.lit(e[0]), F.lit(e[1])), ENTITIES.items(), F.regexp_replace(cell, "<[^>]+>", ""))
    return F.trim(F.regexp_replace(text, r"[\s ]+", " "))


def cell_rows(html: Column) -> Column:
    """The texts of the cells of every table row."""
    return F.transform(elements(html, "tr"), lambda row: F.transform(elements(row, "td"), plain))


def pair(label: Column, value: Column) -> Column:
    return F.struct(label.alias("label"), value.alias("value"))


def wanted(label: Column) -> Column:
    return reduce(lambda a, b: a | b, [F.contains(label, F.lit(a)) for a in ATTRIBUTES])


def split_pair(p: Column) -> Column:
    """``Length / Beam`` with ``200 / 32 m`` as two pairs; any other pair as it is."""
    labels, values = F.split(p["label"], "/"), F.split(p["value"], "/")
    both = F.least(F.size(labels), F.size(values))
    parts = F.zip_with(F.slice(labels, F.lit(1), both), F.slice(values, F.lit(1), both), lambda a, b: pair(F.trim(a), F.trim(b)))
    return F.when(F.contains(p["label"], F.lit("/")) & F.contains(p["value"], F.lit("/")), parts).otherwise(F.array(p))


def cell_after(rows: Column, text: str) -> Column:
    """The cell that follows the first one with ``text`` in its row."""
    holds = lambda cell: F.contains(cell, F.lit(text))
    row = F.get(F.filter(rows, lambda cells: F.exists(cells, holds)), F.lit(0))
    return F.get(row, F.array_position(F.transform(row, holds), F.lit(True)).cast("int"))


def vessel_attributes(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, imo and the four attributes, null where absent.

    Labels and values come from the rows of two filled cells in the first two tables.  A
    repeated label takes its last value, in the place of its first.
    """
    named = [pair(F.lit(name), cell_after(F.col("rows"), text)) for name, text in NAMED_CELLS.items()]
    filled = F.filter("table_rows", lambda row: (F.size(row) == 2) & (F.get(row, F.lit(0)) != "") & (F.get(row, F.lit(1)) != ""))
    stated = F.transform(filled, lambda row: pair(row[0], row[1]))
    found = (
        pages.withColumn("tables", elements(F.col("html"), "table")).withColumn("rows", cell_rows(F.col("html")))
        .withColumn("table_rows", F.flatten(F.transform(F.slice("tables", 1, 2), cell_rows)))
        .withColumn("pairs", F.concat(stated, F.filter(F.array(*named), lambda p: p["value"].isNotNull())))
        .withColumn("labels", F.array_distinct(F.transform("pairs", lambda p: p["label"])))
    )
    last = F.transform(F.filter("labels", wanted), lambda label: pair(
        label, F.element_at(F.filter("pairs", lambda p: p["label"] == label), -1)["value"]))
    number = lambda text: F.regexp_extract(text, r"[+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)", 0).try_cast("double")
    numbers = F.filter(
        F.transform(F.flatten(F.transform(last, split_pair)), lambda p: pair(p["label"], number(p["value"]))),
        lambda p: p["value"].isNotNull(),
    )
    read = found.withColumn("numbers", numbers)
    value = lambda name: F.get(F.reverse(F.filter("numbers", lambda p: p["label"] == name)), F.lit(0))["value"]
    return read.select("page_id", "imo", *[F.when(F.size("tables") > 0, value(a)).alias(a) for a in ATTRIBUTES])
