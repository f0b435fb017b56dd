"""Language identification that fuses the text with what its page and site declare."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.common import saved, text_of
from quayside.session import ship_package
from quayside.sources.tables import read_table

#: The text model learns from at most so many texts of each language.
SAMPLE_TEXTS = 1000
#: A language that fewer texts declare cannot be learned; stray tags are among these.
MIN_TEXTS = 5
MIN_PROBABILITY = 0.5
#: Pages' worth of belief that a host's prior takes from its domain, and a domain's from all.
SMOOTHING = 20.0
BUCKETS = 1 << 15
#: Neighbouring trigrams share letters, so each counts as so much independent evidence.
TRIGRAM_WEIGHT = 1 / 3

SPACE = 32
#: Letters as they are, in lower case; bytes of other alphabets; anything else as a space.
LETTERS = np.full(256, SPACE, dtype=np.uint32)
LETTERS[97:123] = LETTERS[65:91] = np.arange(97, 123)
LETTERS[128:] = np.arange(128, 256)


def letter_trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed trigrams of all texts, which of them count, and where each text begins."""
    padded = [b"  " + t + b"  " for t in texts]
    x = LETTERS[np.frombuffer(b"".join(padded), dtype=np.uint8)]
    a, b, c = x, np.append(x[1:], SPACE).astype(np.uint32), np.append(x[2:], [SPACE, SPACE]).astype(np.uint32)
    code = ((a << 16) | (b << 8) | c) * np.uint32(2654435761) >> np.uint32(17)
    counts = (b != SPACE) | ((a != SPACE) & (c != SPACE))
    starts = np.concatenate([[0], np.cumsum([len(t) for t in padded])[:-1]]).astype(np.int64)
    return code, counts, starts


def _trigram_counts(sample: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch["declared"].to_pylist())
            texts = batch["text"].to_pylist()
            for name in np.unique(names):
                code, counts, _ = letter_trigrams([t for t, n in zip(texts, names) if n == name])
                seen = np.bincount(code[counts], minlength=BUCKETS)
                bucket = np.flatnonzero(seen)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([str(name)] * len(bucket)), pa.array(bucket), pa.array(seen[bucket])],
                    names=["language", "bucket", "n"],
                )

    return sample.mapInArrow(count, "language string, bucket long, n long").groupBy("language", "bucket").agg(F.sum("n").alias("n"))


def declared_language(tag: Column) -> Column:
    """``en`` for ``en``, ``EN-gb`` or ``en_US``; null where nothing is declared."""
    return F.nullif(F.lower(F.regexp_extract(tag, r"^\s*([A-Za-z]+)", 1)), F.lit(""))


def identify_languages(
    rows: DataFrame, id_col: str = "doc_id", text_col: str = "text", declared_col: str = "lang",
    host_col: str = "source", suffix_col: str | None = None, sample_texts: int = SAMPLE_TEXTS,
    min_probability: float = MIN_PROBABILITY, min_texts: int = MIN_TEXTS,
) -> DataFrame:
    """The most probable language of each row from four kinds of evidence.

    * Text: letter trigrams, learned from a bounded sample of the texts that declare a
      language (``sample_texts`` each).
    * Declared language and address suffix: how often each goes with each language.
    * Host: the languages of its other pages.  A host with few pages leans on its domain
      (its last two labels), and a domain on the whole table.

    The last two are sums over all rows of what the texts say.  Returns ``id``,
    ``language``, ``probability``, ``declared`` and ``accepted``.  A row is not accepted if
    its text holds no letters or no language reaches ``min_probability``.  Missing evidence
    says nothing.  Every language that ``min_texts`` rows declare can be the answer; rows that
    declare a rarer one keep its name, with probability 0, and are not accepted.  Without any
    declared language, all languages are null and no row is accepted.  Repeated rows stay.
    """
    ship_package(rows.sparkSession)
    suffix = F.col(suffix_col) if suffix_col else F.lit(None).cast("string")
    given = rows.select(
        F.col(id_col).alias("id"), text_of(text_col).cast("binary").alias("text"),
        declared_language(F.col(declared_col)).alias("declared"), suffix.alias("suffix"), F.col(host_col).alias("host"),
    )
    texts = {
        language: n for language, n in given.where("declared is not null").groupBy("declared").count()
        .where(F.col("count") >= min_texts).collect()
    }
    languages = sorted(texts)
    if not languages:
        return given.select(
            "id", F.col("declared").alias("language"), F.lit(0.0).alias("probability"), "declared",
            F.lit(False).alias("accepted"),
        )
    # the sample is the texts of lowest hash; about four times as many are looked at, however large the table
    highest = {k: min((1 << 63) - 1, (4 * sample_texts << 64) // n - (1 << 63)) for k, n in texts.items()}
    highest = F.create_map(*[F.lit(x) for pair in highest.items() for x in pair])
    order = Window.partitionBy("declared").orderBy("hash")
    sample = (
        given.withColumn("hash", F.xxhash64("id", "text")).where(F.col("hash") <= highest[F.col("declared")])
        .withColumn("n", F.row_number().over(order)).where(F.col("n") <= sample_texts)
    )
    counts = np.full((len(languages), BUCKETS), 0.1)
    for language, bucket, n in _trigram_counts(sample.select("declared", "text")).collect():
        counts[languages.index(language), bucket] += n
    table = (np.log(counts / counts.sum(axis=1, keepdims=True)) * TRIGRAM_WEIGHT).astype(np.float32)

    def likelihoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                code, counts, starts = letter_trigrams(part["text"].to_pylist())
                said = np.stack([np.add.reduceat(np.where(counts, t[code], 0), starts, dtype=np.float64) for t in table], axis=1)
                letters = np.add.reduceat(counts.astype(np.int64), starts)
                said -= said.max(axis=1, keepdims=True)
                belief = np.exp(said)
                known = np.array([x is None or x in texts for x in part["declared"].to_pylist()])
                belief *= (known & (letters > 0))[:, None] / belief.sum(axis=1, keepdims=True)
                ends = np.arange(0, said.size + 1, len(table), dtype=np.int32)
                arrays = [pa.ListArray.from_arrays(ends, x.ravel()) for x in (said, belief)]
                kept = ["id", "declared", "suffix", "host"]
                yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), *arrays], names=[*kept, "text_log", "belief"])

    types = ", ".join(f"{c} {t}" for c, t in given.drop("text").dtypes)
    read = saved(given.mapInArrow(likelihoods, f"{types}, text_log array<double>, belief array<double>"))
    rare = F.col("declared").isNotNull() & ~F.col("declared").isin(languages)
    return fused_evidence(read, languages, min_probability).withColumns({
        "language": F.when(rare, F.col("declared")).otherwise(F.col("language")),
        "probability": F.when(rare, 0.0).otherwise(F.col("probability")),
    })


def fused_evidence(read: DataFrame, languages: list[str], min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """Combine ``text_log``, ``declared``, ``suffix`` and ``host`` of rows whose text has been read.

    ``belief`` holds the probability of each language by the text alone, or zeros where
    the text says nothing.  Its sums by host, domain, declared language and suffix are the
    other evidence.
    """
    every = range(len(languages))
    sums = F.array(*[F.sum(F.col("belief")[i]) for i in every])
    read = read.withColumn("domain", F.regexp_extract("host", r"([^.]*\.)?[^.]*$", 0))

    found = read.agg(sums.alias("sums")).first()["sums"] or [0.0] * len(languages)
    overall = np.array([x or 0.0 for x in found]) + 1.0
    overall_prior = F.array(*[F.lit(float(x)) for x in overall / overall.sum()])

    def smoothed(own: Column, wider: Column) -> Column:
        size = F.aggregate(own, F.lit(0.0), lambda a, x: a + x)
        return F.zip_with(own, wider, lambda n, p: (n + SMOOTHING * p) / (size + SMOOTHING))

    with_host = read.where("host is not null")
    domains = with_host.groupBy("domain").agg(sums.alias("sums")).select("domain", smoothed(F.col("sums"), overall_prior).alias("wider"))
    hosts = (
        with_host.groupBy("domain", "host").agg(sums.alias("sums")).join(domains, "domain")
        .select("host", smoothed(F.col("sums"), F.col("wider")).alias("prior"))
    )

    def given_language(column: str) -> DataFrame:
        """Log-probability of each value of ``column`` given each language."""
        shares = F.array(*[F.log((F.col("sums")[i] + 0.5) / float(overall[i])) for i in every])
        return read.where(F.col(column).isNotNull()).groupBy(column).agg(sums.alias("sums")).select(column, shares.alias(f"{column}_log"))

    joined = (
        read.join(hosts, "host", "left").join(given_language("declared"), "declared", "left")
        .join(given_language("suffix"), "suffix", "left")
    )
    none = F.lit(0.0)
    scores = F.array(*[
        F.col("text_log")[i] + F.log(F.coalesce(F.col("prior"), overall_prior)[i])
        + F.coalesce(F.col("declared_log")[i], none) + F.coalesce(F.col("suffix_log")[i], none)
        for i in every
    ])
    readable = F.exists("belief", lambda x: x > 0)
    return (
        joined.withColumn("scores", scores).withColumn("top", F.array_max("scores"))
        .withColumn("probability", 1 / F.aggregate("scores", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("top"))))
        .select(
            "id", F.array(*[F.lit(x) for x in languages])[F.array_position("scores", F.col("top")).cast("int") - 1].alias("language"),
            "probability", "declared", (readable & (F.col("probability") >= min_probability)).alias("accepted"),
        )
    )


def visible_text(html: Column) -> Column:
    """The text of a page without scripts, styles, comments and tags."""
    return F.regexp_replace(html, r"(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->|<[^>]*>", " ")


def text_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every stored document and web page.

    A page declares its language in its markup and its host in its address.  A document's
    record names its language and source, which stands for the host.
    """
    docs = read_table(spark, folder, "documents").select(
        F.struct(F.col("doc_id"), F.lit(None).cast("long").alias("page_id")).alias("id"), "text", "lang",
        F.col("source").alias("host"), F.lit(None).cast("string").alias("suffix"),
    )
    host = F.nullif(F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    pages = read_table(spark, folder, "pages").select(
        F.struct(F.lit(None).cast("long").alias("doc_id"), F.col("page_id")).alias("id"), visible_text(F.col("html")).alias("text"),
        F.regexp_extract("html", r"""(?i)<html\b[^>]*\blang\s*=\s*["']?([A-Za-z-]+)""", 1).alias("lang"),
        host.alias("host"), F.regexp_extract(host, r"\.([^.]+)$", 1).alias("suffix"),
    )
    found = identify_languages(docs.unionByName(pages), id_col="id", host_col="host", suffix_col="suffix")
    return found.select("id.doc_id", "id.page_id", "language", "probability", "declared", "accepted")
