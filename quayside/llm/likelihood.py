"""Probability of texts under a subword lattice: every segmentation of every word counts."""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.common import parts, saved, text_of
from quayside.session import ship_package
from quayside.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
#: Rounds of expectation-maximisation for the scores of the pieces.
ROUNDS = 3
#: The most frequent words, whose scores every worker holds.
HEAD_WORDS = 160_000
#: The most frequent classes of texts have their own scores; the others share one set.
CLASSES = 7
#: Words' worth of weight that a text's expected words have against those it has used.
CONCENTRATION = 1600.0
#: Uses of a word in one text whose weights are multiplied one by one.
FEW = 6
#: Words that a worker counts or segments at a time.
CHUNK = 5_000
END = b"\n"


@dataclass
class Pieces:
    """A piece vocabulary as a trie: ``after[node, byte]`` and the piece that ends at a node."""

    after: np.ndarray
    piece: np.ndarray
    count: int


_pieces: dict[str, Pieces] = {}


def piece_trie(path: str | None = None) -> Pieces:
    """Read the pieces of a byte-level vocabulary with word ends; a line feed marks the end.

    In such a file printable bytes stand for themselves and the others for the characters
    from code 256 on.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    if path not in _pieces:
        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        byte_of = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in own)}
        suffix = model.get("end_of_word_suffix") or ""
        children: list[dict[int, int]] = [{}]
        ends, count = {}, 0
        for name in model["vocab"]:
            last = bool(suffix) and name.endswith(suffix)
            body = name[: -len(suffix)] if last else name
            if not body or any(c not in byte_of for c in body) or name.startswith("<|"):
                continue
            node = 0
            for b in bytes(byte_of[c] for c in body) + (END if last else b""):
                if b not in children[node]:
                    children.append({})
                    children[node][b] = len(children) - 1
                node = children[node][b]
            ends[node], count = count, count + 1
        after, piece = np.zeros((len(children), 256), dtype=np.int32), np.full(len(children), -1, dtype=np.int32)
        for node, more in enumerate(children):
            after[node, list(more)] = list(more.values())
        piece[list(ends)] = list(ends.values())
        _pieces[path] = Pieces(after, piece, count)
    return _pieces[path]


def lattice(
    words: list[bytes], scores: np.ndarray, trie: Pieces, kinds: np.ndarray | None = None, expected: np.ndarray | None = None,
) -> np.ndarray:
    """Log-probability of each word, summed over all ways to cut it into pieces.

    ``scores[kind, piece]`` are log-probabilities.  The result has a row per word and a
    column per kind, or one column for the word's own kind if ``kinds`` names it.  The forward recursion runs over the
    places of all words together, in log space, so that a word of any length works.  With
    ``expected``, the expected number of each piece is added to it.
    """
    lengths = np.array([len(w) + 1 for w in words], dtype=np.int64)
    text = np.frombuffer(END.join(words) + END, dtype=np.uint8)
    of, first = np.repeat(np.arange(len(words)), lengths), np.cumsum(lengths) - lengths
    begin, end, which = [], [], []
    at, node, step = np.arange(len(text)), np.zeros(len(text), dtype=np.int32), 0
    while len(at):
        node = trie.after[node, text[at + step]]
        at, node, step = at[node > 0], node[node > 0], step + 1
        whole = trie.piece[node] >= 0
        begin.append(at[whole])
        end.append(at[whole] + step)
        which.append(trie.piece[node[whole]])
        inside = at + step < len(text)
        at, node = at[inside], node[inside]
    begin, end, which = map(np.concatenate, (begin, end, which))
    owner = of[begin]
    value = scores[:, which].T if kinds is None else scores[kinds[owner], which][:, None]
    begin, end = begin + owner, end + owner  # a word has one place more than characters

    def sweep(start: np.ndarray, source: np.ndarray, target: np.ndarray, turn: np.ndarray) -> np.ndarray:
        log = np.full((len(text) + len(words), value.shape[1]), -np.inf)
        log[start] = 0.0
        order = np.lexsort((target, turn))
        s, t, v = source[order], target[order], value[order]
        group = np.flatnonzero(np.r_[True, t[1:] != t[:-1]])
        turns = turn[order][group]
        borders = np.r_[np.flatnonzero(np.r_[True, turns[1:] != turns[:-1]]), len(group)]
        for a, b in zip(borders[:-1], borders[1:]):
            lo, hi = group[a], group[b] if b < len(group) else len(t)
            log[t[group[a:b]]] = np.logaddexp.reduceat(log[s[lo:hi]] + v[lo:hi], group[a:b] - lo, axis=0)
        return log

    base = first + np.arange(len(words))
    forward = sweep(base, begin, end, end - base[owner])
    total = forward[base + lengths]
    if expected is not None:
        backward = sweep(base + lengths, end, begin, -(begin - base[owner]))
        share = np.exp(forward[begin] + value + backward[end] - total[owner])[:, 0]
        np.add.at(expected, (kinds[owner], which), np.nan_to_num(share))
    return total


def log_gamma(x: np.ndarray) -> np.ndarray:
    z, shift = x + 7.0, np.log(x)
    for i in range(1, 7):
        shift = shift + np.log(x + i)
    return (z - 0.5) * np.log(z) - z + 0.5 * np.log(2 * np.pi) + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5) - shift


def used_again(expected: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Log-weight of each row's word, used ``times`` times, each use making the next more likely."""
    product, often = expected.copy(), np.flatnonzero(times > FEW)
    for i in range(1, FEW):
        more = np.flatnonzero(times > i)
        product[more] *= expected[more] + i
    out = np.log(product)
    x = expected[often]
    out[often] = log_gamma(x + times[often, None]) - log_gamma(x)
    return out


@dataclass
class Model:
    """What the corpus says: sizes, and per class of texts discounts and piece scores."""

    tokens: int
    types: int
    texts: int
    share: np.ndarray
    words: np.ndarray
    discount: np.ndarray
    fresh: np.ndarray
    scores: np.ndarray

    def base(self, count: np.ndarray) -> np.ndarray:
        return np.log10((count + 1) / (self.tokens + self.types + 1))

    def expected(self, words: list[bytes], counts: np.ndarray, trie: Pieces) -> np.ndarray:
        """Probability of each word in each class: the word itself as seen, less a discount,
        and by the discounts' weight its pieces.  ``counts`` has a row per word."""
        out = np.maximum(counts - self.discount, 0.0) / self.words
        for i in range(0, len(words), CHUNK):
            out[i : i + CHUNK] += self.fresh * np.exp(lattice(words[i : i + CHUNK], self.scores, trie))
        return np.maximum(out, 1e-300)


def word_counts(docs: DataFrame, classes: int) -> DataFrame:
    """``word`` and ``counts`` per class of rows with ``text`` and ``kind``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, Counter] = {k: Counter() for k in range(classes)}

        def found() -> Iterator[pa.RecordBatch]:
            for k, counter in seen.items():
                words = list(counter)
                for i in range(0, len(words), CHUNK):
                    some = words[i : i + CHUNK]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(some, pa.binary()), pa.array([k] * len(some), pa.int32()), pa.array([counter[w] for w in some], pa.int64())],
                        names=["word", "kind", "n"])
                counter.clear()

        for batch in batches:
            for text, k in zip(batch["text"], batch["kind"].to_pylist()):
                seen[k].update(text.as_py().lower().split())
            if sum(map(len, seen.values())) > 60 * CHUNK:
                yield from found()
        yield from found()

    each = docs.select("text", "kind").mapInArrow(count, "word binary, kind int, n long")
    per_class = [F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("n"))), F.lit(0)) for k in range(classes)]
    return each.groupBy("word").agg(F.array(*per_class).alias("counts"))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """An array column as rows; nulls and empty arrays as zeros."""
    out = np.zeros((len(column), width))
    out[pc.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False) > 0] = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    return out


def fit_pieces(counts: DataFrame, classes: int, vocabulary: str | None) -> np.ndarray:
    """Scores of the pieces in each class by expectation-maximisation over all its different
    words.  Only the sums for each piece reach the driver."""
    size = piece_trie(vocabulary).count
    scores = np.full((classes, size), -np.log(size))
    for _ in range(ROUNDS):
        def expect(batches: Iterator[pa.RecordBatch], scores: np.ndarray = scores) -> Iterator[pa.RecordBatch]:
            trie, sums = piece_trie(vocabulary), np.zeros_like(scores)
            for batch in batches:
                row, kind = np.nonzero(matrix(batch["counts"], classes))
                words = batch["word"].to_pylist()
                for i in range(0, len(row), CHUNK):
                    lattice([words[r] for r in row[i : i + CHUNK]], scores, trie, kind[i : i + CHUNK], sums)
            kind, piece = np.nonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(kind), pa.array(piece), pa.array(sums[kind, piece])], names=["kind", "piece", "n"])

        found = counts.mapInArrow(expect, "kind long, piece long, n double").groupBy("kind", "piece").agg(F.sum("n").alias("n")).toPandas()
        sums = np.full((classes, size), 1e-3)
        sums[found["kind"], found["piece"]] += found["n"]
        scores = np.log(sums / sums.sum(axis=1, keepdims=True))
    return scores


def text_likelihoods(
    docs: DataFrame, training: str, id_col: str = "doc_id", text_col: str = "text", class_col: str = "lang",
    vocabulary: str | None = None,
) -> DataFrame:
    """Log10-probability of every text under a model of those where ``training`` is true.

    Tokens are words with A-Z in lower case, then one end.  A word's probability is that
    of all its segmentations: the whole word, as often as the corpus has it, and all ways
    to build it from the pieces of an existing vocabulary.  ``class_col`` divides the
    training texts, so that each language has its own scores.  A text's own class is not
    read: its probability is the sum over all classes.  Within a text, used words are more
    likely to come again.

    Returns ``id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (add-one
    word frequencies) and ``score``.  A null text is empty, with its end alone.  Rows equal
    in id and text give one row.  Without training texts all words are new.

    Frequent words are scored where the texts are; a word beyond them is at most one token
    in ``HEAD_WORDS``, so that none is a hot key when the rest meet the corpus counts.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), text_of(text_col).cast("binary").alias("text"),
        F.coalesce(F.col(training), F.lit(False)).alias("training"), F.col(class_col).cast("string").alias("class"),
    ).withColumn("text_key", F.xxhash64("text"))
    learned = rows.where("training")
    sizes = learned.groupBy("class").count().orderBy(F.desc("count"), "class").collect()
    names = [r["class"] for r in sizes if r["class"] is not None][:CLASSES]
    kinds = max(1, len(names) + any(r["class"] not in names for r in sizes))
    kind = F.lit(len(names))
    for i, name in enumerate(names):
        kind = F.when(F.col("class") == name, i).otherwise(kind)
    counts = saved(word_counts(learned.withColumn("kind", kind), kinds))

    def sums(of) -> list:
        return [F.coalesce(F.sum(of(F.col("counts")[k])), F.lit(0)).cast("double") for k in range(kinds)]

    some = counts.agg(
        F.array(*sums(lambda n: n)).alias("words"), F.array(*sums(lambda n: (n > 0).cast("int"))).alias("types"),
        F.array(*sums(lambda n: (n == 1).cast("int"))).alias("once"), F.array(*sums(lambda n: (n == 2).cast("int"))).alias("twice"),
        F.count(F.lit(1)).alias("all"),
    ).first()
    words, types, once, twice = (np.array(some[c]) for c in ("words", "types", "once", "twice"))
    texts = sum(r["count"] for r in sizes)
    per_kind = np.zeros(kinds)
    for r in sizes:
        per_kind[names.index(r["class"]) if r["class"] in names else kinds - 1] += r["count"]
    discount = np.clip((once + 0.5) / (once + 2 * twice + 1), 0.1, 0.9)
    model = Model(
        int(words.sum()) + texts, some["all"] + (texts > 0), texts, (per_kind + 1e-3) / (per_kind + 1e-3).sum(), np.maximum(words, 1),
        discount, np.where(words > 0, discount * types / np.maximum(words, 1), 1.0), fit_pieces(counts, kinds, vocabulary),
    )

    total = sum((F.col("counts")[k] for k in range(kinds)), F.lit(0))
    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counted = matrix(batch["counts"], kinds)
            p = model.expected(batch["word"].to_pylist(), counted, piece_trie(vocabulary))
            ends = np.arange(0, p.size + 1, kinds, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["word"], pa.array(counted.sum(axis=1)), pa.ListArray.from_arrays(ends, p.ravel())], names=["word", "n", "p"])

    head = (
        counts.withColumn("n", total).orderBy(F.desc("n"), "word").limit(HEAD_WORDS).repartition(docs.sparkSession.sparkContext.defaultParallelism)
        .mapInArrow(expect, "word binary, n double, p array<double>").toArrow()
    )
    head_words = head["word"].to_pylist()
    head_n = head["n"].to_numpy()
    head_p = matrix(head["p"].combine_chunks(), kinds) if len(head) else np.zeros((0, kinds))
    return scored(rows, counts, model, (head_words, head_n, head_p), vocabulary)


def scored(
    rows: DataFrame, counts: DataFrame, model: Model, head: tuple[list[bytes], np.ndarray, np.ndarray], vocabulary: str | None,
) -> DataFrame:
    """Score ``rows``: words of ``head`` (words, counts, probabilities) at once, the others
    after a join with ``counts``."""
    kinds = len(model.share)
    added = ["copies", "tokens", "known", "base", *(f"log_{k}" for k in range(kinds))]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, seen, p = head
        place, expected, base = {w: i for i, w in enumerate(words)}, CONCENTRATION * p, model.base(seen)
        for batch in batches:
            for part in parts(batch, "text", most=500):
                texts = [t.lower().split() for t in part["text"].to_pylist()]
                size = np.array([len(t) for t in texts])
                every, of = list(chain.from_iterable(texts)), np.repeat(np.arange(len(texts)), size)
                at = np.fromiter(map(place.get, every, repeat(-1)), dtype=np.int64, count=len(every))
                other = np.flatnonzero(at < 0)
                rest = Counter(zip(of[other].tolist(), [every[i] for i in other.tolist()]))
                both, n = np.unique((of * len(words) + at)[at >= 0], return_counts=True)
                doc, at = np.divmod(both, max(len(words), 1))
                weight = used_again(expected[at], n)
                sums = np.empty((len(texts), len(added)))
                sums[:, 0], sums[:, 1] = 1, size + 1
                sums[:, 2] = np.bincount(doc, weights=n, minlength=len(texts)) + (model.texts > 0)
                sums[:, 3] = np.bincount(doc, weights=n * base[at], minlength=len(texts)) + model.base(np.array(model.texts))
                for k in range(kinds):
                    sums[:, 4 + k] = np.bincount(doc, weights=weight[:, k], minlength=len(texts))
                sums[:, 4:] += (log_gamma(np.array([CONCENTRATION])) - log_gamma(CONCENTRATION + size))[:, None]
                # no word begins with a space, so these rows meet no counts and spread evenly
                alone = [b" %d %d" % pair for pair in zip(part["id"].fill_null(-1).to_pylist(), part["text_key"].to_pylist())]
                names, ends = ["id", "text_key", "word", "n", "sums"], np.arange(0, sums.size + 1, len(added), dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["text_key"], pa.array(alone, pa.binary()), pa.array(np.zeros(len(texts), dtype=np.int64)),
                     pa.ListArray.from_arrays(ends, sums.ravel())], names=names)
                if rest:
                    doc, word = zip(*rest)
                    doc = pa.array(doc)
                    none = pa.ListArray.from_arrays(np.zeros(len(rest) + 1, dtype=np.int32), pa.array([], pa.float64()))
                    yield pa.RecordBatch.from_arrays(
                        [part["id"].take(doc), part["text_key"].take(doc), pa.array(word, pa.binary()), pa.array(list(rest.values())), none],
                        names=names)

    def complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, sums = batch["n"].to_numpy(), matrix(batch["sums"], len(added))
            new = np.flatnonzero(n)
            if len(new):
                counted = matrix(batch["counts"], kinds)[new]
                number: dict[bytes, int] = {}
                of = np.array([number.setdefault(w, len(number)) for w in batch["word"].take(pa.array(new)).to_pylist()])
                _, first = np.unique(of, return_index=True)
                p = model.expected(list(number), counted[first], piece_trie(vocabulary))
                seen = counted.sum(axis=1)
                sums[new, 2], sums[new, 3] = n[new] * (seen > 0), n[new] * model.base(seen)
                sums[new, 4:] = used_again(CONCENTRATION * p[of], n[new])
            yield pa.RecordBatch.from_arrays([batch["id"], batch["text_key"], *map(pa.array, sums.T.copy())], names=["id", "text_key", *added])

    schema = "id long, text_key long"
    found = rows.select("id", "text_key", "text").mapInArrow(read, f"{schema}, word binary, n long, sums array<double>").join(counts, "word", "left")
    # Spark hands a run of null arrays to Python in quadratic time, empty ones in linear time
    met = F.coalesce("counts", F.array().cast("array<long>")).alias("counts")
    completed = found.select("id", "text_key", "n", "sums", "word", met).mapInArrow(complete, ", ".join([schema, *(f"{c} double" for c in added)]))
    whole = completed.groupBy("id", "text_key").agg(*[F.sum(c).alias(c) for c in added])
    end = (model.texts + 1) / (model.tokens + 2)
    by_class = [F.col(f"log_{k}") / F.col("copies") + float(np.log(model.share[k])) for k in range(kinds)]
    top = F.greatest(*by_class) if kinds > 1 else by_class[0]
    likely = F.log(sum((F.exp(x - top) for x in by_class), F.lit(0.0))) + top
    tokens = (F.col("tokens") / F.col("copies")).cast("long")
    return whole.select(
        "id", tokens.alias("n_tokens"), (F.col("known") / F.col("copies")).cast("long").alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"), (F.col("base") / F.col("copies")).alias("base_score"),
        ((likely + float(np.log(end)) + (tokens - 1) * float(np.log1p(-end))) / float(np.log(10))).alias("score"),
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under a model of six sevenths of them."""
    left_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    docs = read_table(spark, folder, "documents").withColumn("training", ~left_out)
    return text_likelihoods(docs, "training").select(
        F.col("id").alias("doc_id"), (F.crc32(F.col("id").cast("string").cast("binary")) % 7 == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
