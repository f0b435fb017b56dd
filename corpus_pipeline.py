"""From raw documents to packed training sequences, stage by stage.

Each stage takes the table of its predecessor and returns the columns of ``documents``; the
last returns where every piece of text lies in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.common import text_of
from quayside.llm.language_id import identify_languages
from quayside.llm.line_dedup import drop_site_lines
from quayside.llm.mixing import mix_sources
from quayside.llm.near_dedup import near_duplicates
from quayside.llm.packing import pack_documents
from quayside.session import run_folder, text_batches
from quayside.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
#: Long blocks leave most documents in one piece.
BLOCK_WORDS = 2048


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is certain, with that language as ``lang``."""
    keyed = docs.select(*COLUMNS).withColumn("key", F.struct("doc_id", F.xxhash64("text").alias("text")))
    found = identify_languages(keyed, id_col="key").where("accepted").dropDuplicates(["id"])
    known = found.select(F.col("id.doc_id").alias("known_id"), F.col("id.text").alias("known_text"), "language")
    same = F.col("doc_id").eqNullSafe(F.col("known_id")) & (F.xxhash64("text") == F.col("known_text"))
    return docs.select(*COLUMNS).join(known, same).withColumn("lang", F.col("language")).select(*COLUMNS)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that many documents of their source repeat."""
    cleaned = drop_site_lines(docs.select(*COLUMNS))
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id and text hash of each class of near duplicates."""
    first = near_duplicates(docs).where(F.col("id").eqNullSafe(F.col("class_id")) & (F.col("text_key") == F.col("class_key")))
    first = first.select(F.col("id").alias("first_id"), "text_key").distinct()
    keyed = docs.select(*COLUMNS, F.xxhash64(text_of("text")).alias("key"))
    same = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("key") == F.col("text_key"))
    return keyed.join(first, same, "left_semi").dropDuplicates(["doc_id", "key"]).select(*COLUMNS)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix's pieces of documents, each as often as it is taken."""
    mix, _, _ = mix_sources(docs, block_words=BLOCK_WORDS, keep=("lang",))
    return mix.select(F.col("id").alias("doc_id"), "text", "lang", "source", F.char_length("text").cast("long").alias("n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of text lies in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("boilerplate", drop_boilerplate),
    ("near duplicates", keep_one_of_each_class),
    ("mix", mix_to_target_weights),
    ("sequences", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result below the shared work folder."""
    docs, out = read_table(spark, folder, "documents"), run_folder(spark, "corpus")
    with text_batches(spark):
        for number, (_, stage) in enumerate(STAGES):
            path = f"{out}/stage-{number}"
            stage(spark, docs, folder).write.parquet(path)
            docs = spark.read.parquet(path)
    return docs
