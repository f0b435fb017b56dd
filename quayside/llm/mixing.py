"""Mix sources to target weights by drawing fixed-length blocks of their words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.common import SPACE, WORD, saved, text_of, word_count
from quayside.sources.tables import read_table

BLOCK_WORDS = 256
SHARD_SLOTS = 1024
MAX_REPEATS = 3
SEED = 17
ROUNDS = 12
#: Parts into which each source is cut to add up its words; no part holds a hot source.
PARTS = 1024
#: Slots that one row lists before they are spread over tasks.
RUN = 10_000
#: A word with the white space before it, and the last one also with that after it.
PIECE = rf"[{SPACE}]*{WORD}(?:[{SPACE}]+\z)?"


def shuffled_index(index: Column, size: Column, *key: Column, inverse: bool = False) -> Column:
    """Position of ``index`` in a keyed pseudorandom permutation of 0 .. ``size`` - 1.

    A swap-or-not shuffle (Hoang, Morris and Rogaway, 2012): each round pairs every index
    with its mirror around a keyed point and swaps the pair or not by one hashed bit.  A
    round undoes itself, so the inverse runs the rounds backwards.
    """
    rounds = F.sequence(F.lit(ROUNDS), F.lit(1)) if inverse else F.sequence(F.lit(1), F.lit(ROUNDS))

    def swap(x: Column, i: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(F.lit(SEED), *key, i), size) - x, size)
        bit = F.xxhash64(F.lit(SEED + 1), *key, i, F.greatest(x, mirror)).bitwiseAND(F.lit(1))
        return F.when(bit == 1, mirror).otherwise(x)

    return F.aggregate(rounds, index.cast("long"), swap)


def source_quotas(sizes: DataFrame, block_words: int = BLOCK_WORDS, repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source the words it should give and the slots of the mix that it fills.

    ``sizes`` has ``source`` and ``size``.  Sources in code-point order, null last, weigh
    1, 2, 3 and so on again, and share all words by weight; a source stops at ``repeats``
    times its words and the others share what it leaves.  Sorted by how soon they stop,
    the level at which the rest share follows from running sums.  The windows over all
    rows hold one row per source.
    """
    alphabetical = Window.orderBy(F.col("source").asc_nulls_last())
    soonest = Window.orderBy(F.expr("cap / weight"), "weight_rank")
    before, rest = soonest.rowsBetween(Window.unboundedPreceding, -1), soonest.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))) / F.sum("weight").over(rest)
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight_rank", F.row_number().over(alphabetical))
        .withColumn("weight", (F.col("weight_rank") - 1) % 3 + 1)
        .withColumn("cap", F.col("source_size") * repeats)
        .withColumn("level", level)
        .withColumn("full", F.col("cap") <= F.col("level") * F.col("weight"))
        .withColumn("share", F.max(F.when(~F.col("full"), F.col("level"))).over(everything))
        .withColumn("target", F.when(F.col("full"), F.col("cap").cast("double")).otherwise(F.col("share") * F.col("weight")))
        .withColumn("blocks", F.ceil(F.col("source_size") / block_words))
        .withColumn("slots", F.when(F.col("source_size") == 0, 0).otherwise(F.least(
            F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("long"), F.col("blocks") * repeats)))
        .withColumn("first_slot", F.sum("slots").over(alphabetical) - F.col("slots"))
        .withColumn("all_slots", F.sum("slots").over(everything))
        .select("source", "source_size", "target", "blocks", "slots", "first_slot", "all_slots")
    )


def slot_blocks(quotas: DataFrame, shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """The block that fills each slot of each output shard: source, block, shard, slot.

    A pseudorandom permutation deals the slots of all sources over the shards, so that the
    source counts of a shard are a multinomial draw given the totals.  The slots of one
    source then take its blocks in the order of the source's own permutation, again and
    again, so that no block repeats before all have been used as often.
    """
    runs = quotas.where("slots > 0").withColumn("run", F.explode(F.sequence(F.lit(0), F.expr(f"(slots - 1) div {RUN}"))))
    number = F.explode(F.sequence(F.col("run") * RUN, F.least(F.col("slots"), (F.col("run") + 1) * RUN) - 1))
    key = F.coalesce(F.xxhash64("source"), F.lit(0))
    return (
        runs.repartition("source", "run").withColumn("number", number)
        .withColumn("place", shuffled_index(F.col("first_slot") + F.col("number"), F.col("all_slots"), inverse=True))
        .select(
            key.alias("source_key"),
            shuffled_index(F.col("number") % F.col("blocks"), F.col("blocks"), key).alias("block"),
            F.expr(f"place div {shard_slots}").alias("shard"), (F.col("place") % shard_slots).alias("slot"),
        )
    )


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS, repeats: int = MAX_REPEATS, keep: tuple[str, ...] = (),
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Draw a mix as large as ``docs`` in which every source has its target share.

    The documents of a source, laid end to end, are cut into blocks of ``block_words``
    words.  Every slot of the mix takes one block.  Returns three tables:

    * the mix: ``id``, ``text_key``, ``source``, the columns of ``keep``, ``shard``, ``slot``,
      ``start`` (word of the document) and ``text``, one row per piece of a document in a slot;
    * ``sizes``: ``id``, ``source``, ``size`` in words of every document;
    * the quotas of ``source_quotas``.

    The pieces of a document joined in order give its text back.  No document is taken
    more than ``repeats`` times.  Documents without words and null texts are never taken.
    Rows equal in id and text are one document.  The same input gives the same mix.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), text_of(text_col).alias("text"), *keep)
    rows = rows.withColumn("text_key", F.xxhash64("text"))
    sizes = saved(rows.select("id", "source", "text_key", word_count(F.col("text")).alias("size")))
    once = saved(sizes.dropDuplicates(["id", "text_key"]))
    # a source whose rows all repeat those of others still has its place, without words
    places = sizes.select("source", F.lit(0).cast("long").alias("size")).distinct()
    quotas = saved(source_quotas(once.select("source", "size").unionByName(places), block_words, repeats))

    part = F.pmod(F.xxhash64("id"), F.lit(PARTS))
    light = (
        once.where("size > 0")
        .withColumn("source_key", F.coalesce(F.xxhash64("source"), F.lit(0))).withColumn("part", part)
    )
    earlier = Window.partitionBy("source_key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        light.groupBy("source_key", "part").agg(F.sum("size").alias("words"))
        .select("source_key", "part", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("base"))
    )
    within = Window.partitionBy("source_key", "part").orderBy("id", "text_key").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        light.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(parts, ["source_key", "part"]).withColumn("at", F.col("base") + F.col("inside"))
    )
    pieces = placed.withColumn(
        "block", F.explode(F.expr(f"sequence(at div {block_words}, (at + size - 1) div {block_words})"))
    )
    start = F.greatest(F.col("block") * block_words - F.col("at"), F.lit(0))
    end = F.least((F.col("block") + 1) * block_words - F.col("at"), F.col("size"))
    # the few quotas make many slots, which Spark would take for a table small enough to broadcast
    slots = slot_blocks(quotas, shard_slots).hint("merge")
    taken = (
        pieces.join(slots, ["source_key", "block"])
        .groupBy("id", "text_key")
        .agg(F.collect_list(F.struct("shard", "slot", start.alias("start"), (end - start).alias("words"))).alias("taken"))
        .withColumnRenamed("id", "taken_id").withColumnRenamed("text_key", "taken_key")
    )
    mix = (
        rows.join(taken, F.col("id").eqNullSafe(F.col("taken_id")) & (F.col("text_key") == F.col("taken_key")))
        .dropDuplicates(["id", "text_key"])
        .withColumn("words", F.regexp_extract_all("text", F.lit(PIECE), F.lit(0)))
        .select("id", "text_key", "source", *keep, "words", F.explode("taken").alias("one"))
        .select(
            "id", "text_key", "source", *keep, "one.shard", "one.slot", "one.start",
            F.array_join(F.slice("words", F.col("one.start").cast("int") + 1, F.col("one.words").cast("int")), "").alias("text"),
        )
    )
    return mix, sizes, quotas


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    mix, sizes, quotas = mix_sources(read_table(spark, folder, "documents"))
    taken = mix.groupBy("id", "text_key").agg(F.sum(word_count(F.col("text"))).alias("taken"))
    same = lambda a, b: F.col(a).eqNullSafe(F.col(b))
    return (
        sizes.join(taken.select(F.col("id").alias("taken_id"), F.col("text_key").alias("taken_key"), "taken"),
                   same("id", "taken_id") & same("text_key", "taken_key"), "left")
        .join(F.broadcast(quotas.select(F.col("source").alias("of"), "source_size", "target")), same("source", "of"), "left")
        .select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source")
    )
