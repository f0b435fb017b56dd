"""Pack tokenized documents into few sequences by best-two-fit on their lengths."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.common import parts, saved, text_of
from quayside.session import ship_package
from quayside.sources.tables import read_table

CAPACITY = 2048
SEPARATOR = 0
VOCABULARY = "word_bpe_49k.json"
#: Words whose ids a Python worker remembers.
REMEMBERED = 400_000
#: Parts into which the pieces of one length are cut to number them.
PARTS = 1024

_ids_of_word: dict[bytes, bytes] = {}
_tokenizers: dict[str, object] = {}


def token_ids(texts: list[bytes], vocabulary: str) -> list[bytes]:
    """Ids of each text, as little-endian unsigned 32-bit numbers.

    The vocabulary must split at white space and drop it, so that a text's ids are those
    of its words one after another.  Frequent words are then looked up, not encoded again.
    """
    from tokenizers import Tokenizer

    if vocabulary not in _tokenizers:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _ids_of_word.clear()
        _tokenizers.clear()
        _tokenizers[vocabulary] = Tokenizer.from_file(vocabulary)
    encode, known = _tokenizers[vocabulary].encode_batch_fast, _ids_of_word
    words = [text.split() for text in texts]
    fresh = list({w for ws in words for w in ws if w not in known})
    found: dict[bytes, bytes] = {}
    for i in range(0, len(fresh), 10_000):
        some = fresh[i : i + 10_000]
        for w, e in zip(some, encode([w.decode("utf-8", "replace") for w in some], add_special_tokens=False)):
            found[w] = np.array(e.ids, dtype="<u4").tobytes()
    if len(known) + len(found) <= REMEMBERED:
        known.update(found)
        return [b"".join([known[w] for w in ws]) for ws in words]
    return [b"".join([known[w] if w in known else found[w] for w in ws]) for ws in words]


def token_pieces(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None,
    capacity: int = CAPACITY,
) -> DataFrame:
    """The token ids of every document in pieces of at most ``capacity``.

    A document is its text's ids and a separator; only longer ones are cut.  Returns
    ``id``, ``piece`` (from 0), ``start``, ``length`` and ``ids`` (bytes of little-endian
    unsigned 32-bit numbers).  A null or empty text is a separator alone.
    ``vocabulary`` is a file that the ``tokenizers`` package reads, by default
    ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names on the worker.
    """
    ship_package(docs.sparkSession)
    end, step = np.array([SEPARATOR], dtype="<u4").tobytes(), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
        for batch in batches:
            for part in parts(batch, "text", most=2000):
                ids = [x + end for x in token_ids(part["text"].to_pylist(), path)]
                rows = [(i, k, x[b : b + step]) for i, x in enumerate(ids) for k, b in enumerate(range(0, len(x), step))]
                of, piece, held = zip(*rows)
                piece = np.array(piece, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part["id"].take(pa.array(of)), pa.array(piece), pa.array(piece.astype(np.int64) * capacity),
                     pa.array([len(x) // 4 for x in held], pa.int64()), pa.array(held, pa.binary())],
                    names=["id", "piece", "start", "length", "ids"],
                )

    texts = docs.select(F.col(id_col).cast("long").alias("id"), text_of(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(cut, "id long, piece int, start long, length long, ids binary")


def best_two_fit(counts: np.ndarray) -> list[tuple[int, list[int]]]:
    """Pack items into bins of capacity ``len(counts) - 1``; ``counts[n]`` items have length n.

    A bin is filled greedily with the longest item that fits.  Then its shortest item is
    replaced by the two unpacked items that fill the widened gap best, as long as that
    fills more.  Bins with equal contents are made at once, so that the work depends on
    the number of different lengths and not on that of items.  Returns (number of bins,
    lengths in each).
    """
    left, capacity = counts.astype(np.int64).copy(), len(counts) - 1
    left[0] = 0
    plans = []
    while left.any():
        inside: list[int] = []
        gap, free = capacity, left.copy()
        while gap and (fits := np.flatnonzero(free[: gap + 1])).size:
            n = int(fits[-1])
            some = min(gap // n, int(free[n]))
            inside += [n] * some
            free[n] -= some
            gap -= n * some
        while gap and inside:
            shortest = inside[-1]
            room, lengths = gap + shortest, np.flatnonzero(free[: gap + shortest])
            if not lengths.size:
                break
            other = lengths[np.maximum(np.searchsorted(lengths, room - lengths, side="right") - 1, 0)]
            alone = (other == lengths) & (free[lengths] < 2)
            below = np.searchsorted(lengths, other) - 1
            other = np.where(alone, np.where(below >= 0, lengths[below], room), other)
            both = lengths + other
            both[both > room] = 0
            best = int(both.argmax())
            if both[best] <= shortest:
                break
            pair = [int(lengths[best]), int(other[best])]
            inside = sorted(inside[:-1] + pair, reverse=True)
            free[shortest] += 1
            for n in pair:
                free[n] -= 1
            gap = room - int(both[best])
        lengths, used = np.unique(inside, return_counts=True)
        times = int((left[lengths] // used).min())
        left[lengths] -= used * times
        plans.append((times, inside))
    return plans


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: a place for every piece, gapless from 0.

    ``pieces`` has ``id``, ``piece`` and ``length``, at most ``capacity``.  Only the number
    of pieces of each length reaches the driver, where best-two-fit makes the plan for the
    whole table.  Pieces are numbered within their length, and the n-th of a length
    takes the plan's n-th place for it.  Pieces of length 0 take no place.
    """
    ship_package(pieces.sparkSession)
    cut = pieces.withColumn("part", F.pmod(F.xxhash64("id", "piece"), F.lit(PARTS)))
    parts = cut.groupBy("length", "part").count()
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in parts.groupBy("length").agg(F.sum("count")).where(F.col("length") <= capacity).collect():
        counts[length] = n

    places, first, sequence = [], np.zeros(capacity + 1, dtype=np.int64), 0
    for times, inside in best_two_fit(counts):
        offset = 0
        for n in inside:
            places.append((n, first[n], sequence, offset))
            first[n] += times
            offset += n
        sequence += times
    table = np.array(sorted(places), dtype=np.int64).reshape(-1, 4).T
    begin = np.searchsorted(table[0], np.arange(capacity + 2))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch["length"].to_numpy(zero_copy_only=False), batch["number"].to_numpy(zero_copy_only=False)
            at = np.zeros(len(length), dtype=np.int64)
            for n in np.unique(length):
                own = length == n
                at[own] = begin[n] + np.searchsorted(table[1, begin[n] : begin[n + 1]], number[own], side="right") - 1
            kept = [c for c in batch.schema.names if c != "number"]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), pa.array(table[2, at] + number - table[1, at]), pa.array(table[3, at])],
                names=[*kept, "sequence_id", "offset"],
            )

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy("length", "part").orderBy(*pieces.columns)
    numbered = (
        cut.where("length > 0").withColumn("inside", F.row_number().over(within) - 1).join(bases, ["length", "part"])
        .select(*pieces.columns, (F.col("base") + F.col("inside")).cast("long").alias("number"))
    )
    types = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes)
    return numbered.mapInArrow(place, f"{types}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its token ids."""
    pieces = token_pieces(docs, vocabulary=vocabulary)
    digests = saved(pieces.select("id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return packed(digests).select(
        F.col("id").alias("doc_id"), "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(read_table(spark, folder, "documents"))
