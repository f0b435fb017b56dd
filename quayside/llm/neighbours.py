"""Approximate nearest neighbours by cosine: inverted lists with an adaptive dimension scan."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.common import saved
from quayside.session import ship_package
from quayside.sources.tables import read_table

K = 5
#: The lists are fitted on at most so many vectors, about ``SAMPLE_PER_LIST`` for each list.
SAMPLE, SAMPLE_PER_LIST, MAX_LISTS = 20_000, 64, 256
#: A query searches as many lists as hold this share of neighbours within the sample.
SAMPLE_RECALL, MIN_PROBES = 0.97, 8
#: Vectors in one part of a list, and queries that one task compares with a part at a time.
PART, QUERIES = 5_000, 2_000
#: Dimensions between two tests, and how sure a test must be: the false-drop rate of a test
#: falls as exp(-c * CONFIDENCE ** 2).
BLOCK, CONFIDENCE = 16, 3.0
SEED = 29


def rotation(dimensions: int) -> np.ndarray:
    """A random orthogonal matrix; after it every block of dimensions says equally much."""
    q, r = np.linalg.qr(np.random.default_rng(SEED).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def fit_lists(sample: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Centres of the inverted lists by spherical k-means on unit vectors."""
    lists = int(np.clip(len(sample) // SAMPLE_PER_LIST, 1, MAX_LISTS))
    centres = sample[np.random.default_rng(SEED).choice(len(sample), lists, replace=False)]
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.maximum(size, 1e-300), centres)
    return centres


def lists_to_probe(sample: np.ndarray, centres: np.ndarray, k: int, recall: float, queries: int = 500) -> int:
    """How many nearest lists hold ``recall`` of the ``k`` nearest neighbours in the sample."""
    some = sample[:queries]
    score = some @ sample.T
    np.fill_diagonal(score, -np.inf)
    k = min(k, len(sample) - 1)
    if k < 1:
        return len(centres)
    near = np.argpartition(-score, k - 1, axis=1)[:, :k]
    place = np.argsort(np.argsort(-(some @ centres.T), axis=1), axis=1)
    needed = np.take_along_axis(place, (sample @ centres.T).argmax(axis=1)[near], axis=1)
    return int(np.quantile(needed, recall, method="higher")) + 1


def scan_list(columns: np.ndarray, query: np.ndarray, k: int, limit: float, skip: np.ndarray) -> np.ndarray:
    """Candidates that may be among the ``k`` nearest of ``query``.

    ``columns`` holds one rotated unit vector per column.  The squared distance over the
    first d of D dimensions, times D / d, estimates the whole.  After each block of
    dimensions a candidate goes if the hypothesis that it is nearer than ``limit`` is
    rejected.  ``limit`` is the squared distance of the k-th nearest found so far; without
    one, a first group of candidates is measured in full to get it.
    """
    total, alive = len(columns), np.flatnonzero(~skip)
    if not np.isfinite(limit) and len(alive) > 4 * k:
        some = alive[:: max(1, len(alive) // (4 * k))]
        limit = np.partition(((columns[:, some] - query[:, None]) ** 2).sum(axis=0), k - 1)[k - 1]
    partial = np.zeros(len(alive))
    for d in range(0, total, BLOCK):
        block = slice(d, d + BLOCK)
        partial += ((columns[block, alive] - query[block, None]) ** 2).sum(axis=0)
        seen = min(d + BLOCK, total)
        slack = 1 + (CONFIDENCE / np.sqrt(seen) if seen < total else 1e-9)
        stays = partial * (total / seen) <= limit * slack**2 + 1e-12
        alive, partial = alive[stays], partial[stays]
    return alive


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = K,
    sample_recall: float = SAMPLE_RECALL,
) -> DataFrame:
    """The ``k`` nearest found for each row of ``queries``, by largest cosine.

    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``, the cosine in double
    precision.  Ties go to the smaller id.  A query is not its own neighbour.  Vectors
    that are null or zero, or hold null or non-finite components, take no part, nor do
    those of another length than most.  If there are no more than ``k`` candidates, all
    are found.  Rows that repeat an id are candidates of their own.

    Every vector goes to the list of its nearest centre, and a long list is cut into parts
    of equal size.  A query is sent to the parts of the lists nearest to it.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    result = "query_id long, id long, score double"
    good = usable(vectors, id_col, vector_col)
    common = good.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, id long, score double")
    good = good.where(F.size("x") == common["n"])
    asked = usable(queries, id_col, vector_col).where(F.size("x") == common["n"])
    turn = rotation(common["n"])
    sample = np.stack(good.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toPandas()["x"])
    centres = fit_lists(unit(sample))
    probes = max(MIN_PROBES, lists_to_probe(unit(sample), centres, k, sample_recall))

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield frame.assign(list=(unit(np.stack(frame["x"])) @ centres.T).argmax(axis=1))

    listed = saved(good.mapInPandas(assign, "id long, x array<double>, list int"))
    sizes = np.zeros(len(centres), dtype=np.int64)
    for number, n in listed.groupBy("list").count().collect():
        sizes[number] = n

    def route(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                order = np.argsort(-(unit(np.stack(frame["x"])) @ centres.T), axis=1)
                reached = np.cumsum(sizes[order], axis=1) - sizes[order]
                near = (np.arange(len(centres)) < probes) | (reached < 4 * (k + 1))
                yield frame.assign(list=[o[n] for o, n in zip(order, near)]).explode("list")

    routed = saved(asked.mapInPandas(route, "id long, x array<double>, list int"))
    asking = np.zeros(len(centres), dtype=np.int64)
    for number, n in routed.groupBy("list").count().collect():
        asking[number] = n

    def per_list(counts: np.ndarray, most: int):
        return F.array(*[F.lit(int(max(1, -(-n // most)))) for n in counts])[F.col("list")]

    def spread(df: DataFrame, own: str, own_parts, other: str, other_parts) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("id"), own_parts).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), other_parts - 1)))

    parts, blocks = per_list(sizes, PART), per_list(asking, QUERIES)
    left = spread(listed, "part", parts, "block", blocks)
    right = spread(routed, "block", blocks, "part", parts)

    def search(candidates: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(candidates) and len(wanted):
            ids, x = candidates["id"].to_numpy(), np.stack(candidates["x"])
            size = np.sqrt((x * x).sum(axis=1))
            columns = np.ascontiguousarray((x / size[:, None] @ turn).T)
            for query_id, q in zip(wanted["id"], wanted["x"]):
                length = np.sqrt((q * q).sum())
                found = scan_list(columns, q / length @ turn, k, np.inf, ids == query_id)
                score = (x[found] * q).sum(axis=1) / (size[found] * length)
                best = np.lexsort((ids[found], -score))[:k]
                out.append(pd.DataFrame({"query_id": query_id, "id": ids[found][best], "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []})

    key = ["list", "part", "block"]
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(search, result)
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
        .select("query_id", "rank", "id", "score")
    )


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def usable(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``x`` of the vectors that have a direction."""
    odd = F.exists("x", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return (
        df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("x"))
        .where("id is not null and x is not null").where(~odd).where(F.exists("x", lambda v: v != 0))
    )


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0")).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score"
    )
