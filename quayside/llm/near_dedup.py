"""Near duplicates: DartMinHash signatures of word shingles, banded joining, exact checks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.common import PART, parts, text_of
from quayside.session import ship_package, written
from quayside.sources.tables import read_table

WORDS, SIMILARITY = 5, 0.8
#: 20 bands of 5 coordinates meet with probability 0.9996 at a similarity of 0.8.
BANDS, ROWS = 20, 5
#: Coordinates of which texts compare one bit each before their shingles are compared.
SKETCH = 1024
#: Members of a bucket that one task compares with all others.
DEAL = 1000

SPACES = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingle_cells(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word shingles of each text, and how many each has.

    A shingle that occurs n times weighs n: its occurrences are n cells of weight one.  A
    text with fewer than ``WORDS`` words is one shingle, one without words has none.
    """
    joined = np.frombuffer(b" " + b" ".join(texts) + b" ", dtype=np.uint8)
    letter = ~SPACES[joined]
    begin, end = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1, np.flatnonzero(letter[:-1] & ~letter[1:]) + 1
    power = np.full(len(joined), BASE)
    power[0] = 1
    back = np.full(len(joined), INVERSE)
    back[0] = 1
    power, back = np.cumprod(power), np.cumprod(back)
    sums = np.concatenate([[np.uint64(0)], np.cumsum((joined.astype(np.uint64) + np.uint64(1)) * power)])
    word = mixed((sums[end] - sums[begin]) * back[begin])

    text_ends = np.cumsum([len(t) + 1 for t in texts]) if texts else np.empty(0, dtype=np.int64)
    of = np.searchsorted(text_ends, begin - 1, side="right")
    shingle, whole = np.zeros(len(word), dtype=np.uint64), np.ones(len(word), dtype=bool)
    for j in range(WORDS):
        rest = max(len(word) - j, 0)
        same = np.zeros(len(word), dtype=bool)
        same[:rest] = of[j:] == of[:rest]
        shingle[same] += np.roll(word, -j)[same] * np.uint64(2 * j + 1) + np.uint64(j)
        whole &= same
    first = np.ones(len(word), dtype=bool)
    first[1:] = of[1:] != of[:-1]
    kept = whole | first
    of, shingle = of[kept], mixed(shingle[kept])

    order = np.argsort(mixed(shingle ^ mixed(of.astype(np.uint64))), kind="stable")
    a, b = shingle[order], of[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    place = np.arange(len(order))
    repeat = place - np.maximum.accumulate(np.where(new, place, 0))
    shingle[order] = mixed(a + repeat.astype(np.uint64) * BASE)
    return shingle, np.bincount(of, minlength=len(texts)).astype(np.int64)


def dart_signatures(cells: np.ndarray, lengths: np.ndarray, k: int = BANDS * ROWS) -> np.ndarray:
    """DartMinHash (Christiani, 2020): ``k`` coordinates per set of unit cells.

    Hashed darts fall on every cell at a constant rate in time, each for one coordinate; a
    coordinate keeps its earliest dart.  Two sets agree on a coordinate with the
    probability of their weighted Jaccard similarity.  Darts are thrown until about
    k ln k + 2 k have hit a set, whatever its size, and twice as long for the few sets that
    still miss a coordinate.  Sets without cells get zeros.
    """
    out = np.zeros((len(lengths), k), dtype=np.uint64)
    starts = np.cumsum(lengths) - lengths
    waiting, until = np.flatnonzero(lengths), k * np.log(k) + 2 * k
    while len(waiting):
        sizes = lengths[waiting]
        of = np.repeat(np.arange(len(waiting)), sizes)
        cell = cells[np.arange(sizes.sum()) + np.repeat(starts[waiting] - (np.cumsum(sizes) - sizes), sizes)]
        limit, time, state = (until / sizes)[of], np.zeros(len(of)), cell
        thrown = []
        while len(of):
            state = mixed(state + BASE)
            time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53))
            hit = time <= limit
            of, limit, time, state = of[hit], limit[hit], time[hit], state[hit]
            dart = mixed(state ^ INVERSE)
            thrown.append((of * k + (dart % np.uint64(k)).astype(np.int64), time, dart))
        slot, time, dart = (np.concatenate(x) for x in zip(*thrown))
        earliest = np.full(len(waiting) * k, np.inf)
        np.minimum.at(earliest, slot, time)
        won = time == earliest[slot]
        values = np.zeros(len(waiting) * k, dtype=np.uint64)
        values[slot[won]] = dart[won]
        done = np.isfinite(earliest).reshape(-1, k).all(axis=1)
        out[waiting[done]] = values.reshape(-1, k)[done]
        waiting, until = waiting[~done], 2 * until
    return out


def band_keys(signatures: np.ndarray) -> np.ndarray:
    bands = signatures.reshape(len(signatures), BANDS, ROWS)
    key = np.arange(BANDS, dtype=np.uint64)[None, :] * BASE
    for j in range(ROWS):
        key = mixed(key + bands[:, :, j])
    return key.view(np.int64)


def similarities(left: list[bytes], right: list[bytes]) -> np.ndarray:
    """Weighted Jaccard similarity of the shingles of each pair of texts."""
    (a, n), (b, m) = shingle_cells(left), shingle_cells(right)
    pair = lambda cells, lengths: mixed(cells ^ mixed(np.repeat(np.arange(len(lengths)), lengths).astype(np.uint64)))
    common = np.isin(pair(a, n), pair(b, m))
    total = np.concatenate([[0], np.cumsum(common)])
    both = total[np.cumsum(n)] - total[np.cumsum(n) - n]
    return both / np.maximum(n + m - both, 1)


def signed(rows: DataFrame) -> DataFrame:
    """``id``, ``size``, ``hash`` and band ``keys`` of ``id``, ``text``; no words, no keys."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text"):
                cells, lengths = shingle_cells(part["text"].to_pylist())
                keys = band_keys(dart_signatures(cells, lengths))[lengths > 0]
                ends = np.concatenate([[0], np.cumsum((lengths > 0) * BANDS)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["size"], part["hash"], pa.ListArray.from_arrays(ends, keys.ravel())],
                    names=["id", "size", "hash", "keys"],
                )

    given = rows.select("id", F.octet_length("text").alias("size"), F.xxhash64("text").alias("hash"), F.col("text").cast("binary").alias("text"))
    return given.mapInArrow(sign, "id long, size int, hash long, keys array<long>")


def linked(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a``, ``b`` whose texts are at least so similar."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "left", "right"):
                near = similarities(part["left"].to_pylist(), part["right"].to_pylist()) >= similarity
                yield part.select(["a", "b"]).filter(pa.array(near))

    both = (
        pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("left")), "a")
        .join(texts.select(F.col("node").alias("b"), F.col("text").alias("right")), "b")
    )
    return both.select("a", "b", "left", "right").mapInArrow(check, "a long, b long")


def sketches(texts: DataFrame) -> DataFrame:
    """``node`` and one bit of each of ``SKETCH`` coordinates of ``node``, ``text``."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text", most=50):
                signs = dart_signatures(*shingle_cells(part["text"].to_pylist()), k=SKETCH)
                bits = np.packbits((signs >> np.uint64(63)).astype(np.uint8), axis=1).view(np.int64)
                ends = np.arange(0, bits.size + 1, SKETCH // 64, dtype=np.int32)
                yield pa.RecordBatch.from_arrays([part["node"], pa.ListArray.from_arrays(ends, bits.ravel())], names=["node", "bits"])

    return texts.select("node", "text").mapInArrow(sketch, "node long, bits array<long>")


def close_pairs(members: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a``, ``b`` of different roots in one bucket whose sketches allow ``similarity``.

    ``members`` has ``key``, ``node`` and ``root``.  Bits differ with half the probability
    that coordinates do.  The limit lies 4.5 standard deviations above what pairs of just
    that similarity have, so about one in 100,000 of these is lost and none well above it.
    A pair comes from the first bucket that it shares.  One of two different roots is not
    the most frequent root of the bucket, so only members outside that largest class are
    compared with all others; where there are many, they are dealt over tasks.
    """
    sizes = members.groupBy("key", "root").agg(F.count(F.lit(1)).alias("n"))
    largest = F.max(F.struct("n", "root")).alias("largest")
    mixed_up = sizes.groupBy("key").agg(F.sum("n").alias("n"), largest).where("n > largest.n").select(
        "key", F.col("largest.root").alias("most"), F.expr(f"(n - largest.n - 1) div {DEAL} + 1").alias("deals"))
    left = written(members.join(mixed_up, "key"))
    buckets = left.groupBy("node").agg(F.collect_list("key").alias("keys"))
    known = left.join(written(sketches(texts.join(buckets, "node", "left_semi")).join(buckets, "node")), "node")
    own = lambda c: [F.col(x).alias(f"{c}_{x}") for x in ("root", "bits", "keys")]
    one = known.where("root != most").select("key", F.pmod(F.xxhash64("node"), "deals").alias("deal"), F.col("node").alias("a"), "most", *own("a"))
    other = known.select("key", F.explode(F.sequence(F.lit(0).cast("long"), F.col("deals") - 1)).alias("deal"), F.col("node").alias("b"), *own("b"))
    differ = sum((F.bit_count(F.col("a_bits")[i].bitwiseXOR(F.col("b_bits")[i])) for i in range(SKETCH // 64)), F.lit(0))
    rate = (1 - similarity) / 2
    limit = int(SKETCH * rate + 4.5 * np.sqrt(SKETCH * rate * (1 - rate)))
    one, other = one.alias("one"), other.alias("other")
    same = (F.col("one.key") == F.col("other.key")) & (F.col("one.deal") == F.col("other.deal"))
    once = (F.col("a_root") != F.col("b_root")) & ((F.col("b_root") == F.col("most")) | (F.col("a") < F.col("b")))
    first = F.array_min(F.array_intersect("a_keys", "b_keys")) == F.col("one.key")
    return one.join(other, same & once & (differ <= limit) & first).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that links lead to, for the nodes of ``links``.

    Every node takes the smallest root among its neighbours, then the root of its root, so
    that a chain shortens by more than half each time.
    """
    edges = written(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    roots = written(edges.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("root")))
    while True:
        near = (
            edges.join(roots.select(F.col("node").alias("b"), "root"), "b").groupBy("a").agg(F.min("root").alias("near"))
            .join(roots.withColumnRenamed("node", "a"), "a").select(F.col("a").alias("node"), "root", F.least("root", "near").alias("next"))
        )
        of_root = roots.select(F.col("node").alias("next"), F.col("root").alias("further"))
        moved = written(near.join(of_root, "next").select("node", "root", F.least("next", "further").alias("next")))
        changed = moved.where("next < root").limit(1).count()
        roots = moved.select("node", F.col("next").alias("root"))
        if not changed:
            return roots


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY,
) -> DataFrame:
    """``id``, ``class_id``, ``class_size``, ``text_key`` and ``class_key`` of every row.

    Two texts are linked if the weighted Jaccard similarity of their shingles of five
    words reaches ``similarity``; a class holds all that links connect, and bears the
    smallest id and text hash of its rows.  Only both together name it, since unlike texts
    may share an id or have none.  Equal texts are reduced to one before anything else.
    Texts that agree in a band share a bucket.  Rather than every pair of a bucket, each
    text is checked against one leader per round: at first the text that shares most
    buckets, then others by turns, never the same twice.  Buckets that hold a single class
    drop out.  The rounds end when one found no new link.  All pairs of different classes
    that are then left in a bucket, however large, compare their sketches, and those that
    may be similar enough are checked as well.

    A null text is empty.  Texts without words are in a class only with equal ones.  Null
    ids count as the smallest.  Rows that repeat an id are all counted.
    """
    ship_package(docs.sparkSession)
    none = -(1 << 63)
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(none)).alias("id"), text_of(text_col).alias("text"))
    signs = written(signed(rows))
    same = ["size", "hash"]
    texts = written(
        signs.groupBy(*same).agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n"), F.first("keys").alias("keys"))
        .withColumn("node", F.monotonically_increasing_id())
    )

    keyed = texts.select("node", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = written(keyed.join(shared, "key"))
    members = written(met.join(met.groupBy("node").agg(F.sum("n").alias("weight")), "node").select("key", "node", "weight"))
    wanted = members.select("node").distinct().join(texts.select("node", "id", *same), "node")
    candidates = written(
        rows.withColumn("size", F.octet_length("text")).withColumn("hash", F.xxhash64("text"))
        .join(wanted, ["id", *same]).select("node", F.col("text").cast("binary").alias("text")).dropDuplicates(["node"])
    )

    links, roots, tried, number = None, None, None, 0
    place = lambda rows, roots: rows.withColumn("root", F.col("node")) if roots is None else (
        rows.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    while True:
        placed = place(members, roots)
        rank = F.xxhash64("node", F.lit(number)) if number else F.col("weight")
        leader = F.max(F.struct(rank.alias("rank"), "node", "root")).alias("leader")
        leaders = placed.groupBy("key").agg(leader, F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
        led = written(placed.join(leaders.select("key", "leader"), "key"))
        if led.isEmpty():
            break
        members = led.select("key", "node", "weight")
        pairs = led.where("root != leader.root").groupBy("node").agg(F.max("leader").alias("leader"))
        pairs = pairs.select("node", F.col("leader.node").alias("with"))
        if tried is not None:
            pairs = pairs.join(tried, ["node", "with"], "left_anti")
        pairs = written(pairs)
        tried = pairs if tried is None else tried.unionByName(pairs)
        ordered = pairs.select(F.least("node", "with").alias("a"), F.greatest("node", "with").alias("b")).distinct()
        found = written(linked(ordered, candidates, similarity))
        if found.isEmpty():
            break
        number += 1
        links = found if links is None else links.unionByName(found)
        roots = components(links)

    rest = place(members.select("key", "node"), roots)
    found = written(linked(close_pairs(rest, candidates, similarity), candidates, similarity))
    if not found.isEmpty():
        links = found if links is None else links.unionByName(found)
        roots = components(links)

    classes = texts.select(*same, "id", "n", "node")
    classes = classes.withColumn("root", F.col("node")) if roots is None else (
        classes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    named = classes.groupBy("root").agg(F.min(F.struct("id", "hash")).alias("first"), F.sum("n").alias("class_size"))
    real = lambda c: F.nullif(F.col(c), F.lit(none))
    return signs.select("id", *same).join(classes.select(*same, "root").join(named, "root"), same).select(
        real("id").alias("id"), real("first.id").alias("class_id"), "class_size",
        F.col("hash").alias("text_key"), F.col("first.hash").alias("class_key"),
    )


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")
