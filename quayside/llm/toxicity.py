"""Toxic spans by a linear-chain conditional random field, and document scores from them."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.common import text_of
from quayside.session import ship_package
from quayside.sources.tables import read_table

THRESHOLD = 0.7
#: Labelled texts that the model learns from, at most, and the longest of them in characters.
TOXIC_SAMPLE, CLEAN_SAMPLE, SAMPLE_CHARS = 1000, 3000, 20_000
#: A token is labelled toxic if a feature of it is seen so often, and among toxic texts only.
MIN_SEEN, MAX_CLEAN_SHARE = 3, 0.02
WINDOW, STEPS = 50, 150
#: Words whose weight a Python worker remembers.
REMEMBERED = 400_000

TOKEN = re.compile(r"[^\W\d_]+")


def features(word: str) -> list[str]:
    """The word itself and its beginnings, which cover its other endings."""
    return [word + "$"] + [word[:n] for n in (4, 5, 6) if len(word) >= n]


@dataclass(frozen=True)
class SpanModel:
    """Log-weights of the toxic state against the clean one, and the document scale."""

    weights: dict[str, float]
    unseen: float
    moves: np.ndarray
    document: np.ndarray

    def weight(self, word: str) -> float:
        return self.unseen + sum(self.weights.get(f, 0.0) for f in features(word.lower()))


def marginals(emission: np.ndarray, lengths: np.ndarray, moves: np.ndarray, expected: bool = False):
    """Probability of the toxic state at every token of many sequences laid end to end.

    The forward and backward recursions take one step for all sequences together; each
    step is scaled, so that no length underflows.  With ``expected``, also the expected
    number of each move between states.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    longest = int(lengths.max()) if len(lengths) else 0
    active = np.searchsorted(-lengths[order], -np.arange(longest), side="left")
    ratio, change = np.exp(np.clip(emission, -30, 30)), np.exp(moves)
    forward, backward = np.empty(len(emission)), np.empty(len(emission))
    p = np.full(len(order), np.nan)
    for t in range(longest):
        n = active[t]
        at, before = starts[:n] + t, p[:n]
        one = ratio[at] * (0.5 if t == 0 else (1 - before) * change[0, 1] + before * change[1, 1])
        zero = 0.5 if t == 0 else (1 - before) * change[0, 0] + before * change[1, 0]
        p = forward[at] = one / (one + zero)
    counts, later = np.zeros((2, 2)), np.full(len(order), 0.5)
    for t in range(longest - 1, -1, -1):
        n = active[t]
        at = starts[:n] + t
        backward[at] = later[:n]
        one = ratio[at] * later[:n]
        zero = 1 - later[:n]
        to_zero, to_one = change[0, 0] * zero + change[0, 1] * one, change[1, 0] * zero + change[1, 1] * one
        if expected and t:
            f = forward[at - 1]
            every = np.stack([(1 - f) * change[0, 0] * zero, (1 - f) * change[0, 1] * one, f * change[1, 0] * zero, f * change[1, 1] * one])
            counts += (every / every.sum(axis=0)).sum(axis=1).reshape(2, 2)
        later[:n] = to_one / (to_zero + to_one)
    toxic, clean = forward * backward, (1 - forward) * (1 - backward)
    p = toxic / (toxic + clean)
    return (p, counts) if expected else p


def document_evidence(p: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Log of one plus the noisy-or of the token probabilities, as a count, per document."""
    total = np.concatenate([[0.0], np.cumsum(-np.log1p(-np.minimum(p, 1 - 1e-9)))])
    ends = np.cumsum(lengths)
    return np.log1p(np.maximum(total[ends] - total[ends - lengths], 0.0))


def token_labels(texts: list[list[str]], toxic: np.ndarray) -> set[str]:
    """Features that mark a token as toxic.

    Counts go by the word before, so that a passage which many copies repeat counts once.
    A feature must be seen so often that less than one of all would be found in toxic
    texts alone by chance.
    """
    pairs: tuple[set, set] = (set(), set())
    for words, label in zip(texts, toxic):
        pairs[int(label)].update(zip(["", *words], words))
    seen: dict[str, list[int]] = defaultdict(lambda: [0, 0])
    for label in (0, 1):
        for word, n in Counter(w for _, w in pairs[label]).items():
            for f in features(word):
                seen[f][label] += n
    share = len(pairs[1]) / max(len(pairs[0]) + len(pairs[1]), 1)
    least = max(MIN_SEEN, np.log(max(len(seen), 2)) / -np.log(min(max(share, 1e-6), 0.9)))
    return {f for f, (clean, bad) in seen.items() if bad >= least and clean <= MAX_CLEAN_SHARE * bad}


def fit_spans(texts: list[str], toxic: np.ndarray) -> SpanModel:
    """Fit the field to tokens labelled by ``token_labels``, then the document scale.

    The field learns from all windows of text with a toxic token and as many without.

    Without texts of both kinds every text scores the share of toxic ones, or 0.5.
    """
    if len(set(toxic.tolist())) < 2:
        share = (toxic.sum() + 1) / (len(toxic) + 2)
        return SpanModel({}, -10.0, np.zeros((2, 2)), np.array([np.log(share / (1 - share)), 0.0]))
    words = [[w.lower() for w in TOKEN.findall(t)] for t in texts]
    marks = token_labels(words, toxic)
    marked = {w for w in {w for ws in words for w in ws} if any(f in marks for f in features(w))}
    every = [w[i : i + WINDOW] for w in words for i in range(0, len(w), WINDOW)]
    windows = [w for w in every if not marked.isdisjoint(w)]
    clean = [w for w in every if marked.isdisjoint(w)]
    windows += clean[:: max(1, len(clean) // max(len(windows), 1000))]
    kinds: dict[str, int] = {}
    flat = np.array([kinds.setdefault(w, len(kinds)) for ws in windows for w in ws], dtype=np.int64)
    lengths = np.array([len(w) for w in windows], dtype=np.int64)
    bad = np.array([w in marked for w in kinds], dtype=bool)
    names = sorted({f for w, b in zip(kinds, bad) if b for f in features(w)})
    index = {f: i for i, f in enumerate(names)}
    of, has = map(np.array, zip(*[(i, index[f]) for i, w in enumerate(kinds) for f in features(w) if f in index] or [(0, 0)]))

    starts = np.zeros(len(flat), dtype=bool)
    starts[(np.cumsum(lengths) - lengths)[lengths > 0]] = True
    y = bad[flat]
    pairs = np.flatnonzero(~starts)
    moved = np.bincount(2 * y[pairs - 1] + y[pairs], minlength=4).reshape(2, 2)
    w, unseen, moves = np.zeros(len(names)), -3.0, np.zeros((2, 2))
    theta, m, v = np.concatenate([w, [unseen], moves.ravel()]), 0.0, 0.0
    for step in range(1, STEPS + 1):
        w, unseen, moves = theta[: len(names)], theta[len(names)], theta[-4:].reshape(2, 2)
        kind_weight = unseen + np.bincount(of, weights=w[has] if len(names) else None, minlength=len(kinds))
        p, counts = marginals(kind_weight[flat], lengths, moves, expected=True)
        off = np.bincount(flat, weights=y - p, minlength=len(kinds))
        slope = np.concatenate([np.bincount(has, weights=off[of], minlength=len(names))[: len(names)], [off.sum()], (moved - counts).ravel()]) - 0.01 * theta
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        theta = theta + 0.2 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    model = SpanModel(dict(zip(names, theta.tolist())), float(theta[len(names)]), theta[-4:].reshape(2, 2), np.zeros(2))
    sizes = np.array([len(x) for x in words], dtype=np.int64)
    known = {x: model.weight(x) for x in {w for ws in words for w in ws}}
    x = document_evidence(marginals(np.array([known[a] for ws in words for a in ws]), sizes, model.moves), sizes)
    return SpanModel(model.weights, model.unseen, model.moves, logistic(x, toxic))


def logistic(x: np.ndarray, y: np.ndarray, steps: int = 50) -> np.ndarray:
    """Intercept and slope by Newton's method with a small ridge; both classes weigh the same."""
    a, b = np.stack([np.ones_like(x), x]), np.zeros(2)
    weight = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1)) * len(y)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-(b @ a)))
        b = b + np.linalg.solve((a * weight * p * (1 - p)) @ a.T + 0.1 * np.eye(2), a @ (weight * (y - p)) - 0.1 * b)
    return b


def toxic_spans(docs: DataFrame, model: SpanModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``score`` (0 to 1) and ``spans`` of every text.

    ``spans`` are the character offsets (``start``, ``end``) of tokens that are more likely
    toxic than not.  Null and empty texts score like a text without toxic tokens.
    """
    ship_package(docs.sparkSession)
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            texts, parts = batch["text"], []
            for text in texts:
                words = TOKEN.findall(text.as_py())
                for w in words:
                    if w not in known:
                        known[w] = model.weight(w)
                parts.append(np.array([known[w] for w in words], dtype=np.float32))
                if len(known) > REMEMBERED:
                    known.clear()
            lengths = np.array([len(x) for x in parts], dtype=np.int64)
            p = marginals(np.concatenate(parts).astype(np.float64) if parts else np.empty(0), lengths, model.moves)
            logit = model.document[0] + model.document[1] * document_evidence(p, lengths)
            ends, spans = np.cumsum(lengths), [[] for _ in parts]
            for i in np.unique(np.searchsorted(ends, np.flatnonzero(p > 0.5), side="right")):
                likely = p[ends[i] - lengths[i] : ends[i]] > 0.5
                spans[i] = [{"start": x.start(), "end": x.end()} for x, bad in zip(TOKEN.finditer(texts[int(i)].as_py()), likely) if bad]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(1 / (1 + np.exp(-logit))), pa.array(spans, span)], names=["id", "score", "spans"]
            )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_of(text_col).alias("text"))
    return rows.mapInArrow(score, "id long, score double, spans array<struct<start: int, end: int>>")


def fit_from_labels(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    toxic_sample: int = TOXIC_SAMPLE, clean_sample: int = CLEAN_SAMPLE, sample_chars: int = SAMPLE_CHARS,
) -> SpanModel:
    """Fit the model on a bounded sample of labelled texts: of each label those whose ids
    hash lowest, and of these the texts of at most ``sample_chars`` characters."""
    chosen = None
    for label, n in ((1, toxic_sample), (0, clean_sample)):
        some = (
            labels.where(F.col(label_col) == label).select(F.col(id_col).alias("chosen_id"), F.lit(label).alias("chosen_label"))
            .orderBy(F.xxhash64("chosen_id"), "chosen_id").limit(n)
        )
        chosen = some if chosen is None else chosen.unionByName(some)
    sample = (
        docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text")).where(F.char_length("text") <= sample_chars)
        .join(F.broadcast(chosen), F.col("id") == F.col("chosen_id")).select("id", "text", "chosen_label")
        .toPandas().sort_values(["id", "text"])
    )
    return fit_spans(sample["text"].tolist(), sample["chosen_label"].to_numpy(dtype=np.int64))


def held_out(id_col: str, parts: int = 3, part: int = 1) -> Column:
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == part


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a model that has not seen the held-out third's labels."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = fit_from_labels(docs, labels.where(~held_out("doc_id")))
    return toxic_spans(docs, model).select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "spans",
    )
