"""Remove passages that an earlier document already has: FM-indexes searched backwards.

Any two equal windows of words hold the same smallest shingle, their anchor.  Anchors of
only one document are dropped early; the text around the others is dealt to index shards
by anchor, so equal windows always meet in one shard, and no document is compared with all
shards.  A shard streams its passages through its own FM-index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.common import text_of
from quayside.session import ship_package
from quayside.sources.tables import read_table

#: Words of a passage that counts as repeated.
WINDOW = 13
#: Words of a shingle that can be an anchor.
SHINGLE = 4
#: Windows of one passage that travel together; one bit each in the answer.
TOGETHER = 32
#: Words of one index shard.
SHARD = 2_000_000
#: Occurrences from which an anchor's windows are dealt to shards one by one.
FREQUENT = 50_000
#: Texts that are read at once.
TEXTS = 1000

ODD = np.uint64(0x9E3779B97F4A7C15)
NO_ID = -(1 << 63)


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 32-bit code of every word, and the number of the text that it stands in."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    letter = (data != 32) & ((data < 9) | (data > 13))
    cut = np.zeros(len(data) + 1, dtype=bool)  # a text may follow the last word of another directly
    cut[offsets] = True
    begin, end = letter.copy(), letter.copy()
    begin[1:] &= ~letter[:-1] | cut[1:-1]
    end[:-1] &= ~letter[1:] | cut[1:-1]
    begin, end = np.flatnonzero(begin), np.flatnonzero(end) + 1
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    eights = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded.data, strides=(1,))
    code, rest, at = np.zeros(len(begin), dtype=np.uint64), end - begin, np.arange(len(begin))
    while len(at):  # eight bytes of every word that has so many left
        part = eights[end[at] - rest]
        short = rest < 8
        part[short] &= (np.uint64(1) << (np.uint64(8) * rest[short].astype(np.uint64))) - np.uint64(1)
        code[at] = mixed(code[at] + part + ODD)
        at, rest = at[rest > 8], rest[rest > 8] - 8
    of = np.searchsorted(offsets[1:], begin, side="right")
    return (code >> np.uint64(32)).astype(np.uint32), of


def passages(codes: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows of the texts in runs of one anchor: first window, number of windows, anchor."""
    n, grams = len(codes) - WINDOW + 1, WINDOW - SHINGLE + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    wide = codes.astype(np.uint64)
    factors = mixed(np.arange(1, SHINGLE + 1, dtype=np.uint64) * ODD) | np.uint64(1)
    least = sum(wide[j:len(wide) - SHINGLE + 1 + j] * factors[j] for j in range(SHINGLE))
    least, width = mixed(mixed(least)) >> np.uint64(16), 1  # 48 bits tell anchors apart, and shuffle as six bytes
    while width < grams:
        step = min(width, grams - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    inside = np.flatnonzero(of[:n] == of[WINDOW - 1:])
    if not len(inside):
        return inside, inside, least[:0]
    new = np.ones(len(inside), dtype=bool)
    new[1:] = (np.diff(inside) > 1) | (least[inside[1:]] != least[inside[:-1]]) | (of[inside[1:]] != of[inside[:-1]])
    place = np.arange(len(inside))
    since = place - np.maximum.accumulate(np.where(new, place, 0))
    start = np.flatnonzero(since % TOGETHER == 0)
    return inside[start], np.diff(np.append(start, len(inside))), least[inside[start]]


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each of ``lengths``, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class FMIndex:
    """The Burrows-Wheeler transform of ``text`` in a wavelet tree of packed bits.

    Suffixes are sorted by their first ``depth`` symbols, which is all that searches of up
    to so many symbols need.  The tree keeps one row of bits per bit of a symbol, ones
    behind zeros, with a running count every 64 bits.
    """

    def __init__(self, text: np.ndarray, depth: int) -> None:
        self.symbols, text = np.unique(text, return_inverse=True)
        rank, known = text.astype(np.int64), 1
        while known < depth:
            step = min(known, depth - known)
            after = np.zeros(len(rank), dtype=np.int64)
            after[:-step] = rank[step:] + 1
            rank = np.unique(rank * (int(rank.max()) + 2) + after, return_inverse=True)[1]
            known += step
        self.order = np.argsort(rank, kind="stable")
        last = text[self.order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(self.symbols)))])
        self.levels = []
        for bit in reversed(range(max(1, int(len(self.symbols) - 1).bit_length()))):
            ones = (last >> bit) & 1
            packed = np.packbits(np.pad(ones.astype(np.uint8), (0, 64 - len(ones) % 64)), bitorder="little").view(np.uint64)
            counts = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((bit, packed, counts, len(ones) - int(ones.sum())))
            last = np.concatenate([last[ones == 0], last[ones == 1]])
        self.origin = self._descend(np.arange(len(self.symbols)), np.zeros(len(self.symbols), dtype=np.int64))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, packed, counts, zeros in self.levels:
            block = at >> 6
            below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = counts[block] + np.bitwise_count(packed[block] & below)
            at = np.where((symbol >> bit) & 1, zeros + ones, at - ones)
        return at

    def extended(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that begin with ``symbol`` and go on as those from ``low`` to ``high`` begin."""
        both = self._descend(np.concatenate([symbol, symbol]), np.concatenate([low, high]))
        base = self.before[symbol] - self.origin[symbol]
        return both[:len(symbol)] + base, both[len(symbol):] + base

    def matches(self, text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which windows of ``text`` occur more than once in the index, and their suffixes.

        All windows are searched from their last symbol backwards at the same time.  One
        whose match has shrunk to a single place, its own, is dropped at once.
        """
        code = np.searchsorted(self.symbols, text)
        alive = np.arange(len(starts))
        last = code[starts + length - 1]
        low, high = self.before[last], self.before[last + 1]
        for j in reversed(range(length - 1)):
            more = high - low > 1
            alive, low, high = alive[more], low[more], high[more]
            low, high = self.extended(code[starts[alive] + j], low, high)
        more = high - low > 1
        return alive[more], low[more], high[more]


def anchored(texts: DataFrame) -> DataFrame:
    """``id`` and ``anchor`` of every passage of ``id``, ``text``."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                codes, of = word_codes(part["text"])
                start, _, anchor = passages(codes, of)
                yield pa.RecordBatch.from_arrays([part["id"].take(pa.array(of[start])), pa.array(anchor.view(np.int64))], names=["id", "anchor"])

    return texts.where(F.col("id") != NO_ID).select("id", "text").mapInArrow(find, "id long, anchor long")


def dealt(texts: DataFrame) -> DataFrame:
    """The passages of ``id``, ``mark``, ``text`` around their ``anchors``, for index shards.

    Equal passages of the texts read at once are one row, with all places where they occur.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                codes, of = word_codes(part["text"])
                start, count, anchor = passages(codes, of)
                lists = part["anchors"]
                owner = np.repeat(np.arange(part.num_rows, dtype=np.uint64), pa.compute.list_value_length(lists).to_numpy())
                wanted = lists.flatten()
                shared = wanted.field("anchor").to_numpy().view(np.uint64)
                frequent = wanted.field("frequent").to_numpy(zero_copy_only=False)
                shared = mixed(shared ^ mixed(owner + ODD))
                own = mixed(anchor ^ mixed(of[start].astype(np.uint64) + ODD))
                single = np.isin(own, shared[frequent])
                whole = np.isin(own, shared) & ~single
                alone = spread(start[single], count[single])
                start, key = np.concatenate([start[whole], alone]), np.concatenate([anchor[whole], np.zeros(len(alone), dtype=np.uint64)])
                count = np.concatenate([count[whole], np.ones(len(alone), dtype=np.int64)])
                if not len(start):
                    continue
                words = count + WINDOW - 1
                place = np.arange(words.max(), dtype=np.uint64)
                flat, inner = spread(start, words), spread(np.zeros(len(start), dtype=np.int64), words)
                begins = np.cumsum(words) - words
                digest = mixed(np.add.reduceat(mixed(codes[flat].astype(np.uint64) + mixed(place + ODD)[inner]), begins))
                key[len(key) - len(alone):] = digest[len(key) - len(alone):]
                _, first, same = np.unique(digest, return_index=True, return_inverse=True)
                order = np.argsort(same, kind="stable")
                ends = np.concatenate([[0], np.cumsum(np.bincount(same))]).astype(np.int32)
                sizes = np.concatenate([[0], np.cumsum(4 * words[first])]).astype(np.int32)
                text = pa.py_buffer(codes[spread(start[first], words[first])])
                doc = of[start][order]
                head = np.searchsorted(of, doc)
                values = (part["id"].take(pa.array(doc)), part["mark"].take(pa.array(doc)), pa.array((start[order] - head).astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key[first].view(np.int64)), pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(sizes), text]),
                     *(pa.ListArray.from_arrays(ends, v) for v in values)],
                    names=["key", "words", "ids", "marks", "places"],
                )

    return texts.select("id", "mark", "text", "anchors").mapInArrow(
        deal, "key long, words binary, ids array<long>, marks array<int>, places array<int>")


def searched(shard: pa.Table) -> pa.RecordBatch:
    """The windows of a shard's passages that a document with a smaller id has as well."""
    words = shard["words"].combine_chunks()
    sizes = pa.compute.binary_length(words).to_numpy().astype(np.int64) // 4
    text = np.frombuffer(b"".join(words.to_pylist()), dtype=np.uint32)
    # a symbol of its own ends each passage, so that no match runs into the next
    ends = np.cumsum(sizes + 1)
    begins = ends - sizes - 1
    joined = np.zeros(ends[-1], dtype=np.int64)
    joined[spread(begins, sizes)] = text.astype(np.int64) + 1
    index = FMIndex(joined, WINDOW)
    ids = shard["ids"].combine_chunks()
    times = pa.compute.list_value_length(ids).to_numpy().astype(np.int64)
    flat = ids.flatten().to_numpy()
    first = np.minimum.reduceat(flat, np.cumsum(times) - times)

    counts = sizes - WINDOW + 1
    found, low, high = index.matches(joined, spread(begins, counts), WINDOW)
    earliest = np.full(counts.sum(), np.iinfo(np.int64).max)
    passage = np.repeat(np.arange(len(sizes)), counts)
    earliest[:] = first[passage]
    if len(found):
        low, at, same = np.unique(low, return_index=True, return_inverse=True)
        owner = np.append(first[np.searchsorted(ends, index.order, side="right")], np.iinfo(np.int64).max)
        earliest[found] = np.minimum.reduceat(owner, np.stack([low, high[at]], axis=1).ravel())[::2][same]

    row = np.repeat(np.arange(len(sizes)), times)
    window = spread((np.cumsum(counts) - counts)[row], counts[row])
    hit = earliest[window] < np.repeat(flat, counts[row])
    bit = np.int64(1) << spread(np.zeros(len(row), dtype=np.int64), counts[row])
    masks = np.add.reduceat(np.where(hit, bit, 0), np.cumsum(counts[row]) - counts[row])
    keep = pa.array(masks != 0)
    return pa.RecordBatch.from_arrays(
        [ids.flatten(), shard["marks"].combine_chunks().flatten(), shard["places"].combine_chunks().flatten(), pa.array(masks)],
        names=["id", "mark", "place", "windows"],
    ).filter(keep)


def in_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index shards from rows in order of ``key``; a key is never cut."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch["words"].nbytes // 4
        if size >= SHARD:
            rows = pa.Table.from_batches(waiting)
            keys = rows["key"].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield searched(rows.slice(0, cut))
                waiting = rows.slice(cut).to_batches()
                size = sum(b["words"].nbytes for b in waiting) // 4
    if any(b.num_rows for b in waiting):
        yield searched(pa.Table.from_batches(waiting))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``kept`` (the words that stay, one space between), ``n_words`` and ``n_removed``.

    A word goes if a window of ``WINDOW`` words around it also stands in a document with a
    smaller id.  Windows are judged on the texts as given, not on what is left of them.

    A null text has no words.  Rows that share an id count as one document, so they take
    nothing from each other.  A row without an id keeps its words and takes none from others.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), text_of(text_col).alias("text"))
    found = anchored(texts)
    shared = (
        found.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count(F.lit(1)).alias("n"))
        .where("low < high").select("anchor", (F.col("n") > FREQUENT).alias("frequent"))
    )
    wanted = found.join(shared, "anchor").groupBy("id").agg(F.collect_set(F.struct("anchor", "frequent")).alias("anchors"))
    near = texts.join(wanted, "id").withColumn("mark", F.hash("text"))
    repeats = dealt(near).repartition("key").sortWithinPartitions("key").mapInArrow(
        in_shards, "id long, mark int, place int, windows long")
    repeats = repeats.groupBy("id").agg(F.collect_list(F.struct("mark", "place", "windows")).alias("repeats"))

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, total, removed = [], [], []
            for text, mark, found in zip(batch["text"], batch["mark"].to_pylist(), batch["repeats"]):
                words = text.as_py().encode().split()
                total.append(len(words))
                if found.is_valid:
                    marks, place, windows = (found.values.field(k).to_numpy() for k in range(3))
                    bits = (windows[marks == mark, None] >> np.arange(TOGETHER)) & 1
                    edge = np.zeros(len(words) + 1, dtype=np.int64)
                    begin = (place[marks == mark, None] + np.arange(TOGETHER))[bits == 1]
                    np.add.at(edge, begin, 1)
                    np.add.at(edge, begin + WINDOW, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
                kept.append(b" ".join(words).decode())
                removed.append(total[-1] - len(words))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
                names=["id", "kept", "n_words", "n_removed"],
            )

    return (
        texts.join(repeats, "id", "left").select("id", "text", F.hash("text").alias("mark"), "repeats")
        .mapInArrow(strip, "id long, kept string, n_words long, n_removed long")
        .withColumn("id", F.nullif("id", F.lit(NO_ID)))
    )


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones, as a digest."""
    left = without_repeats(read_table(spark, folder, "documents"))
    return left.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
