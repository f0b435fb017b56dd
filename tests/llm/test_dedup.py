"""Duplicate detection against plain computations, on texts made up for the tests."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quayside.llm import exact_dedup, line_dedup, near_dedup

DOCS = "doc_id long, text string, source string, size string, id string"


def table(spark, rows):
    """Documents with two extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, s, "x", "y") for i, t, s in rows], DOCS)


def test_exact_groups(spark):
    texts = ["a", "b", "a", None, "", "a ", "x" * 300 + "1", "x" * 300 + "2", "x" * 300 + "1", "ß" * 200_000, "ß" * 200_000]
    got = exact_dedup.exact_duplicates(table(spark, [(i, t, "s") for i, t in enumerate(texts)])).toPandas().set_index("id")
    for i, t in enumerate(texts):
        same = [j for j, u in enumerate(texts) if (u or "") == (t or "")]
        row = got.loc[i]
        assert (row.keep_id, row.group_size, row.kept) == (max(same), len(same), i == max(same))
        assert row.digest == hashlib.sha256((t or "").encode()).hexdigest()


def test_repeated_and_null_ids_and_no_rows(spark):
    rows = table(spark, [(1, "a", "s"), (1, "a", "s"), (None, "a", "s"), (None, "b", "s")])
    assert Counter(tuple(r) for r in exact_dedup.exact_duplicates(rows).drop("digest").collect()) == {
        (1, 1, 3, True): 2, (None, 1, 3, False): 1, (None, None, 1, True): 1}
    for find in (exact_dedup.exact_duplicates, near_dedup.near_duplicates, line_dedup.drop_site_lines):
        assert find(rows.limit(0)).collect() == []


def test_unlike_texts_with_null_and_repeated_ids_stay_apart(spark):
    long = " ".join(f"w{i}" for i in range(100))
    rows = [(None, "one text", "s"), (None, "another text", "s"), (7, "a third", "s"), (7, "a fourth", "s"), (8, "one text", "s"),
            (None, long, "s"), (9, long + " end", "s"), (7, long + " stop", "s")]
    docs = table(spark, rows).withColumn("lang", F.lit("en")).withColumn("n_chars", F.char_length("text").cast("long"))
    got = near_dedup.near_duplicates(docs).collect()
    assert Counter((r.class_id, r.class_size) for r in got) == {(None, 2): 2, (None, 1): 1, (7, 1): 2, (None, 3): 3}
    assert len({(r.class_id, r.class_key) for r in got}) == 5
    kept = corpus_pipeline.keep_one_of_each_class(spark, docs, "")
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted(
        [(0, "one text"), (0, "another text"), (7, "a third"), (7, "a fourth"), (0, long)])


def test_boilerplate_lines(spark):
    pages = [(i, f"Menu\n own {i}\n\nMenu " + ("\nrare" if i < 4 else ""), "big") for i in range(50)]
    pages += [(100, "Menu\nown", "small"), (101, None, None), (102, "", None)]
    got = {r.doc_id: r for r in line_dedup.drop_site_lines(table(spark, pages)).collect()}
    assert got[0].text == " own 0\n\nrare" and (got[0].n_lines, got[0].n_dropped) == (5, 2)
    assert got[100].text == "Menu\nown" and got[101].text is None and got[102].text == ""
    assert len(got) == 53 and got[9].size == "x"


def test_blank_lines_stay_whatever_ends_a_line(spark):
    pages = [(i, f"own {i}\r\n\r\n" + ("Menu\r\n" if i % 2 else "\tMenu\n") + f"more {i}", "site") for i in range(10)]
    got = {r.doc_id: r.text for r in line_dedup.drop_site_lines(table(spark, pages)).collect()}
    assert got == {i: f"own {i}\r\n\r\nmore {i}" for i in range(10)}


def test_a_line_on_seven_of_a_hundred_pages_is_boilerplate(spark):
    pages = [(i, f"own {i}" + ("\nMenu" if i < 7 else "") + ("\nrare" if i >= 95 else ""), "site") for i in range(100)]
    got = {r.doc_id: r.text for r in line_dedup.drop_site_lines(table(spark, pages)).collect()}
    assert got == {i: f"own {i}" + ("\nrare" if i >= 95 else "") for i in range(100)}


def shingles(text):
    words = text.split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def test_similarity_and_signatures():
    rng = random.Random(1)
    base = [f"w{rng.randrange(300)}" for _ in range(500)]
    for edits in (0, 5, 25, 60):
        other = list(base)
        for _ in range(edits):
            other[rng.randrange(500)] = f"new{rng.random()}"
        a, b = shingles(" ".join(base)), shingles(" ".join(other))
        want = (a & b).total() / (a | b).total()
        pair = [" ".join(base).encode(), " ".join(other).encode()]
        assert near_dedup.similarities(pair[:1], pair[1:])[0] == pytest.approx(want)
        signs = near_dedup.dart_signatures(*near_dedup.shingle_cells(pair), k=2000)
        assert np.mean(signs[0] == signs[1]) == pytest.approx(want, abs=0.05)


def test_near_classes_equal_brute_force(spark):
    rng, texts = random.Random(2), ["", None, " ", "one", "one", "one two three"]
    for _ in range(12):
        words = [f"w{rng.randrange(2000)}" for _ in range(rng.choice([6, 80, 300]))]
        for _ in range(rng.randrange(1, 9)):
            texts.append(" ".join(words))
            words = [w if rng.random() > 0.015 else f"n{rng.random()}" for w in words]
    root = list(range(len(texts)))
    sets = [shingles(t or "") for t in texts]
    for i in range(len(texts)):
        for j in range(i):
            both = (sets[i] | sets[j]).total()
            if (texts[i] or "") == (texts[j] or "") or both and (sets[i] & sets[j]).total() / both >= 0.8:
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    got = {r.id: r.class_id for r in near_dedup.near_duplicates(table(spark, [(i, t, "s") for i, t in enumerate(texts)])).collect()}
    assert got == dict(enumerate(root))


def test_link_between_texts_that_never_lead_a_bucket(spark):
    """Many texts just below the threshold lead all buckets that the one similar pair shares."""
    rng, base = random.Random(3), [f"w{i}" for i in range(1000)]

    def edited(words, slots):
        return [f"n{rng.random()}" if i % 5 == 2 and i // 5 in slots else w for i, w in enumerate(words)]

    texts = [edited(base, set(rng.sample(range(200), 15))) for _ in range(120)]
    texts.append(edited(texts[0], set(rng.sample(range(200), 20))))
    texts = [" ".join(t) for t in texts]
    sets = [shingles(t) for t in texts]
    near = [(i, j) for j in range(121) for i in range(j) if (sets[i] & sets[j]).total() >= 0.8 * (sets[i] | sets[j]).total()]
    assert near == [(0, 120)]
    got = {r.id: r.class_id for r in near_dedup.near_duplicates(table(spark, [(i, t, "s") for i, t in enumerate(texts)])).collect()}
    assert got == {i: i % 120 for i in range(121)}


def test_large_bucket_loses_no_pair(spark):
    # 1,500 made-up texts share one bucket: 1,200 of one class, the others alone
    rng = random.Random(3)
    texts = [[f"w{rng.randrange(10_000)}" for _ in range(60)] for _ in range(1500)]
    texts[1300], texts[1400] = texts[7] + ["end"], texts[1450] + ["end"]
    texts[9] = texts[8] + ["end"]
    nodes = spark.createDataFrame([(i, " ".join(t).encode()) for i, t in enumerate(texts)], "node long, text binary")
    members = nodes.selectExpr("1L key", "node", "if(node < 1200, 0L, node) root")
    got = near_dedup.close_pairs(members, nodes, 0.8).collect()
    assert sorted((r.a, r.b) for r in got) == [(7, 1300), (1400, 1450)]


def test_long_texts_are_taken_in_hand_one_by_one():
    texts = [b"a" * n for n in (10, near_dedup.PART, 3 * near_dedup.PART, 5, 5, 5)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], names=["text"])
    got = [part["text"].to_pylist() for part in near_dedup.parts(batch, "text", most=2)]
    assert sum(got, []) == texts and len(got) > 3
    assert all(len(part) <= 2 and sum(map(len, part[1:])) <= near_dedup.PART for part in got)
    assert list(near_dedup.parts(batch.slice(0, 0), "text")) == []
