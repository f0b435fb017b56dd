"""Repeated passages against a brute-force search over all windows."""

import random

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm import substring_dedup
from quayside.llm.substring_dedup import WINDOW, FMIndex, without_repeats, word_codes


def brute_force(rows):
    first = {}
    split = [(i, (t or "").encode().split()) for i, t in rows]
    for i, words in split:
        for k in range(len(words) - WINDOW + 1):
            if i is not None:
                w = tuple(words[k:k + WINDOW])
                first[w] = min(first.get(w, i), i)
    out = []
    for i, words in split:
        gone = set()
        for k in range(len(words) - WINDOW + 1):
            if i is not None and first[tuple(words[k:k + WINDOW])] < i:
                gone |= set(range(k, k + WINDOW))
        out.append((i, b" ".join(w for k, w in enumerate(words) if k not in gone).decode(), len(words), len(gone)))
    return sorted(out, key=str)


def made_up_rows(seed, n=120):
    """Texts invented for the test: shared passages, periodic runs, odd blanks, copies."""
    r = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(30)] + ["émigré", "a-very-long-word-of-many-bytes", "x y", " "]
    shared = [[r.choice(vocabulary) for _ in range(r.choice([12, 13, 14, 40]))] for _ in range(6)]
    rows = []
    for i in range(n):
        words = []
        for _ in range(r.randrange(6)):
            words += r.choice(shared) if r.random() < 0.6 else [r.choice(vocabulary) for _ in range(r.randrange(30))]
        rows.append((i * 7 % 101, "".join(w + r.choice([" ", "\n", "\t ", "\r\n"]) for w in words)))
    return rows + [(5, None), (500, ""), (501, "tick " * 300), (502, "tick " * 100), (None, rows[3][1]), (503, rows[3][1]), (503, rows[3][1])]


@pytest.mark.parametrize("frequent", [50_000, 3])
def test_repeats_match_brute_force(spark, monkeypatch, frequent):
    monkeypatch.setattr(substring_dedup, "FREQUENT", frequent)
    rows = made_up_rows(frequent)
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, anchor int").repartition(5)
    got = sorted((tuple(r[c] for c in ("id", "kept", "n_words", "n_removed")) for r in without_repeats(df).collect()), key=str)
    assert got == brute_force(rows)


def test_shards_cut_between_keys(monkeypatch):
    monkeypatch.setattr(substring_dedup, "SHARD", 40)
    words = np.arange(WINDOW, dtype=np.uint32).tobytes()
    rows = [(k, words, [i], [0], [0]) for i, k in enumerate([1, 1, 1, 2, 2, 3, 3, 3, 3, 4])]
    columns = [pa.array(c, t) for c, t in zip(zip(*rows), (
        pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32())))]
    table = pa.Table.from_arrays(columns, names=["key", "words", "ids", "marks", "places"])
    found = [i for part in substring_dedup.in_shards(iter(table.to_batches(max_chunksize=2))) for i in part["id"].to_pylist()]
    assert {1, 2, 4, 6, 7, 8} <= set(found) and 0 not in found


def test_index_counts_all_patterns():
    text = np.random.default_rng(3).integers(0, 4, 300)
    index = FMIndex(np.append(text, 9), 5)
    starts = np.arange(295)
    alive, low, high = index.matches(text, starts, 5)
    windows = [tuple(text[s:s + 5]) for s in range(296)]
    for s in starts:
        n = windows.count(windows[s])
        assert (s in alive) == (n > 1)
    for s, a, b in zip(alive, low, high):
        assert b - a == windows.count(windows[s])


def test_words_of_adjacent_texts_stay_apart():
    codes, of = word_codes(pa.array(["ab", "ab cd", "", " ", "abcdefgh abcdefghi"]))
    assert of.tolist() == [0, 1, 1, 4, 4]
    assert codes[0] == codes[1] and len(set(codes.tolist())) == 4


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
