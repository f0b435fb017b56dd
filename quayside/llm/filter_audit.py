"""How filters of a corpus interact: every order of them, counted from one pass over its files.

The files are read as a stream of micro-batches.  A filter's verdict depends on the text
alone, but for the last one, which removes copies: which copy is the first can change with
every batch.  The state of a text holds its smallest id so far; when a smaller one arrives,
what was counted for the earlier one is taken back from its part and counted anew.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import combinations, permutations
from math import factorial

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quayside.llm.common import SPACE, text_of
from quayside.session import run_folder
from quayside.sources.tables import read_table, table_path

#: Micro-batches of a run.  Labels are joined in each, so their number does not grow with the files.
BATCHES = 4
#: Texts whose state is kept and read together.
BUCKET = 2000
COPY = "E"
COUNTS = "part string, mask int, good boolean, toxic boolean, n long"
SEEN = f"text_key binary, {COUNTS}, id long, ties long"


def text_filters(text: Column) -> dict[str, Column]:
    """For each filter on a text alone, whether the text fails it."""
    words = F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != "")
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }


FILTERS = "ABCD" + COPY
COPY_BIT = 1 << FILTERS.index(COPY)


def seen_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per text, part and labels of a batch: its rows, its smallest id and how many rows have it.

    Copies meet here only after they are summed where they were read, so that the state
    gets a few rows of a text however many copies a batch holds.
    """
    text = text_of("text")
    mask = sum((F.when(fails, 1 << FILTERS.index(name)).otherwise(0) for name, fails in text_filters(text).items()), F.lit(0))
    docs = docs.select(
        F.col("doc_id").cast("long").alias("id"), text_of("source").alias("part"), mask.alias("mask"),
        F.when(F.col("doc_id").isNotNull(), F.unhex(F.sha2(text, 256))).alias("text_key"),
    )
    known = labels.groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        F.max(F.coalesce("quality", F.lit(0)) == 1).alias("good"), F.max(F.coalesce("toxic", F.lit(0)) == 1).alias("toxic"))
    kind = ["text_key", "part", "mask", "good", "toxic"]
    rows = docs.join(known, "id", "left").fillna(False, ["good", "toxic"])
    return (
        rows.groupBy(*kind, "id").agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*kind).agg(F.sum("n").alias("n"), F.min(F.struct("id", "n")).alias("first"))
        .select(*kind, "n", F.col("first.id").alias("id"), F.col("first.n").alias("ties"))
    )


def counted(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes of the part counters by new rows of a bucket of texts.

    The state keeps the rows that have the smallest id of their text.  Every new row is
    counted as a copy; one that turns out first is taken back and counted without that
    mark, and one that no longer is first the other way round.
    """
    new = pd.concat(frames).drop(columns="bucket")
    texts = new[new["text_key"].notna()]  # rows without an id are no copies
    kind = ["part", "mask", "good", "toxic"]
    old = pa.ipc.open_stream(state.get[0]).read_pandas() if state.exists else texts[:0]
    both = pd.concat([old.assign(was=True), texts.assign(was=False)])
    least = both["id"] == both.groupby("text_key")["id"].transform("min")
    turned = both[least != both["was"]]
    sign = turned["was"].map({True: -1, False: 1}).astype("int64")
    changes = pd.concat([
        new[[*kind, "n"]].assign(mask=new["mask"] | new["text_key"].notna() * COPY_BIT),
        turned[kind].assign(n=sign * turned["ties"]),
        turned[kind].assign(n=-sign * turned["ties"], mask=turned["mask"] | COPY_BIT),
    ])
    first = pa.Table.from_pandas(both.loc[least, new.columns], preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, first.schema) as writer:
        writer.write_table(first)
    state.update((sink.getvalue().to_pybytes(),))
    yield changes.groupby(kind, as_index=False)["n"].sum().query("n != 0")


def part_counts(spark: SparkSession, source: str, labels: DataFrame, work: str) -> DataFrame:
    """How many documents of each part fail each set of filters, by label, after all files."""
    def each_batch(rows: DataFrame, name: str, schema: str, shape) -> str:
        spark.createDataFrame([], schema).write.parquet(f"{work}/{name}/none")

        def write(batch: DataFrame, number: int) -> None:  # a repeated batch replaces what it wrote
            shape(batch).write.mode("overwrite").parquet(f"{work}/{name}/{number}")

        rows.writeStream.outputMode("update").foreachBatch(write).option(
            "checkpointLocation", f"{work}/{name}-checkpoint").trigger(availableNow=True).start().awaitTermination()
        return f"{work}/{name}/*"

    def files(path: str, schema) -> DataFrame:
        given = spark.read.schema(schema).parquet(path)
        several = -(-len(given.inputFiles()) // BATCHES)
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", max(1, several)).parquet(path)

    # a pattern may stand for a file or a folder
    documents = files(f"{source[:-1]}[{source[-1]}]", spark.read.parquet(source).schema)
    seen = each_batch(documents, "seen", SEEN, lambda batch: seen_texts(batch, labels))
    buckets = spark.read.schema(SEEN).parquet(seen).count() // BUCKET + 1
    changes = (
        files(seen, SEEN).withColumn("bucket", F.pmod(F.xxhash64("text_key"), F.lit(buckets))).groupBy("bucket")
        .applyInPandasWithState(counted, COUNTS, "first binary", "update", GroupStateTimeout.NoTimeout)
    )
    kind = ["part", "mask", "good", "toxic"]
    summed = lambda rows: rows.groupBy(*kind).agg(F.sum("n").alias("n"))
    return summed(spark.read.schema(COUNTS).parquet(each_batch(changes, "changes", COUNTS, summed)))


def every_order(counts: DataFrame) -> DataFrame:
    """What each filter does at each place of each order of all filters, for each part.

    What a filter finds depends only on which filters ran before it, not on their order, so
    the sums are made once for each such set and then given to its orders.
    """
    sets = []
    for name in FILTERS:
        others = FILTERS.replace(name, "")
        for k in range(len(FILTERS)):
            for before in combinations(others, k):
                after = [x for x in others if x not in before]
                sets.append({
                    "bit": 1 << FILTERS.index(name), "before": sum(1 << FILTERS.index(x) for x in before), "step": k + 1,
                    "orders": ["".join((*a, name, *b)) for a in permutations(before) for b in permutations(after)],
                })
    sets = F.from_json(F.lit(json.dumps(sets)), "array<struct<bit: int, before: int, step: int, orders: array<string>>>")
    fails = F.col("mask").bitwiseAND(F.col("set.bit")) != 0
    gone = F.col("mask").bitwiseAND(F.col("set.before")) != 0
    total = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0)).cast("long")
    # of all orders, a document falls to this filter in one of as many as it fails filters
    share = F.lit(factorial(len(FILTERS))).cast("long") * F.col("n") / F.bit_count("mask")
    return (
        counts.select("*", F.explode(sets).alias("set")).groupBy("part", "set").agg(
            total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
            total(F.col("mask") == F.col("set.bit")).alias("unique_fails"), total(fails & ~gone & F.col("good")).alias("good_lost"),
            total(fails & ~gone & F.col("toxic")).alias("toxic_lost"),
            F.coalesce(F.sum(F.when(fails, share.cast("long"))), F.lit(0)).cast("long").alias("shapley"),
        )
        .select("part", F.explode("set.orders").alias("filter_order"), F.col("set.step").alias("step"), "kept", "removed",
                "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    )


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The interaction of five filters on all documents, per source.

    A: under 50 words; B: under 65 % distinct words; C: over 5 % capital letters; D: markup
    or currency signs; E: a copy of a document with a smaller id.  Null texts and sources
    are empty.  Rows that repeat id and text are all counted; if their id is the smallest,
    none of them is a copy.  Rows without an id neither are copies nor make any.  Documents
    without labels count as neither good nor toxic.
    """
    return every_order(part_counts(spark, table_path(folder, "documents"), read_table(spark, folder, "labels"), run_folder(spark, "filter-audit")))
