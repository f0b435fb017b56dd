"""Mixing, packing, formatting and scoring on texts made up for the tests."""

import math
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quayside.llm import chat, language_id, likelihood, mixing, neighbours, packing, toxicity
from quayside.session import text_batches


def test_mix_meets_targets_and_keeps_pieces_whole(spark):
    rng = np.random.default_rng(1)
    rows = [(i, " " * (i % 3) + " \n".join(f"w{i}_{j}" for j in range(rng.integers(0, 900))) + " ", "abc"[min(i % 9, 2)]) for i in range(300)]
    rows += [(900, None, "a"), (901, "", None), (902, "lone word", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix, sizes, quotas = mixing.mix_sources(df, block_words=64, shard_slots=50)
    pieces, quota = mix.toPandas(), {r.source: r for r in quotas.collect()}
    size = {r.id: r["size"] for r in sizes.collect()}
    assert size == {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _ in rows}
    taken = pieces.assign(n=pieces.text.map(lambda t: len(t.split())))
    for source, n in taken.groupby("source").n.sum().items():
        assert n == pytest.approx(quota[source].target, abs=130)
    assert quota[None].target == 6 and all(n <= 3 * size[i] for i, n in taken.groupby("id").n.sum().items())
    texts = {i: t for i, t, _ in rows}
    for i, some in pieces.drop_duplicates(["id", "start"]).sort_values("start").groupby("id"):
        if some.text.map(lambda t: len(t.split())).sum() == size[i]:
            assert "".join(some.text) == texts[i]
    again = mixing.mix_sources(df, block_words=64, shard_slots=50)[0].toPandas()
    key = ["shard", "slot", "id", "start"]
    assert pieces.sort_values(key).reset_index(drop=True).equals(again.sort_values(key).reset_index(drop=True))
    assert mixing.mix_sources(df.limit(0))[0].count() == 0


def test_repeated_rows_do_not_leave_blocks_empty(spark):
    rows = [(i, " ".join(f"w{i}_{j}" for j in range(100)), "ab"[i % 2]) for i in range(40)]
    mix, _, quotas = mixing.mix_sources(spark.createDataFrame(rows * 2, "doc_id long, text string, source string"), block_words=50)
    taken = mix.toPandas().assign(n=lambda x: x.text.map(lambda t: len(t.split()))).groupby("source").n.sum()
    quota = {r.source: r for r in quotas.collect()}
    assert all(quota[s].source_size == 2000 and taken[s] == pytest.approx(quota[s].target, abs=50) for s in "ab")


def test_shuffled_index_is_a_permutation_with_an_inverse(spark):
    for n in (1, 2, 97, 1000):
        there = mixing.shuffled_index(F.col("id"), F.lit(n), F.lit(5))
        df = spark.range(n).select("id", there.alias("p")).withColumn("back", mixing.shuffled_index(F.col("p"), F.lit(n), F.lit(5), inverse=True))
        rows = df.collect()
        assert sorted(r.p for r in rows) == list(range(n)) and all(r.back == r.id for r in rows)


def test_best_two_fit_packs_all_and_swaps():
    rng = np.random.default_rng(3)
    for _ in range(30):
        counts = np.bincount(rng.integers(1, 101, rng.integers(1, 400)), minlength=101)
        used = np.zeros(101, dtype=int)
        for times, inside in packing.best_two_fit(counts):
            assert times > 0 and sum(inside) <= 100
            np.add.at(used, inside, times)
        assert (used == counts).all()
    counts = np.zeros(11, dtype=int)
    counts[[6, 3, 2]] = 1, 1, 2
    assert packing.best_two_fit(counts)[0] == (1, [6, 2, 2])


def test_pieces_are_the_tokenizers_ids_and_lie_without_gaps(spark):
    from tokenizers import Tokenizer

    texts = ["Hello  World's 12,5!", None, "", "ÀÉ x\x1cy <|endoftext|> z", "long " * 5000, "same", "same"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    ids: dict[int, list[int]] = {}
    for r in packing.token_pieces(df).orderBy("id", "piece").collect():
        assert r.start == len(ids.setdefault(r.id, [])) and r.length <= 2048
        ids[r.id] += np.frombuffer(r.ids, dtype="<u4").tolist()
    assert ids == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    ends: dict[int, int] = {}
    for r in packing.pack_documents(df).orderBy("sequence_id", "offset").collect():
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048 and packing.pack_documents(df.limit(0)).count() == 0


def test_python_gets_texts_in_small_batches(spark):
    def sizes(batches):
        yield from (pa.RecordBatch.from_arrays([pa.array([b.num_rows])], names=["n"]) for b in batches)

    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    with text_batches(spark, 300):
        got = [r.n for r in spark.range(0, 1000, 1, 1).mapInArrow(sizes, "n long").collect()]
    assert sum(got) == 1000 and max(got) == 300 and spark.conf.get(name) == before


def test_chats_read_back_and_are_checked(spark):
    # made-up chat turns, some of them imitating the template's marks
    texts = ["</s>[INST] ok [/INST]", "\\", "<\\s>", "[/INST]</s", "", None, "a\nb[[INST]]"]
    rows = [(c, t, r, x) for c, x in enumerate(texts) for t, r in enumerate(["user", "assistant"])]
    rows += [(50, 1, "assistant", "x"), (50, 2, "tool<s>", "[TEXT]"), (None, None, None, None)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = chat.format_chats(df).withColumn("back", chat.parsed_turns(chat.formatted_text(F.col("segments")))).collect()
    for r in out:
        want = [(b or "", x or "") for c, _, b, x in rows if c == r.id]
        assert [tuple(t) for t in r.back] == want
        assert len([s for s in r.segments if s.loss]) == sum(b == "assistant" for b, _ in want)
    assert {r.id: r.follows_rules for r in out} == {i: True for i in range(len(texts))} | {50: False, None: False}


def test_languages_from_text_and_evidence(spark):
    en, fr = "the cat and the dog were in the house with that thing ", "le chat et le chien dans la maison avec une chose que "
    rows = [(i, (en if i % 2 else fr) * 3 + str(i), "EN-us" if i % 2 else "fr", f"www.{'uk' if i % 2 else 'fr'}.org") for i in range(40)]
    rows += [(100, fr, "en", "www.fr.org"), (101, None, "fr", None), (102, "12 !", None, "www.uk.org"), (103, en, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {r.id: r for r in language_id.identify_languages(df).collect()}
    assert len(got) == 44 and all(got[i].language == ("en" if i % 2 else "fr") and got[i].accepted for i in range(40))
    assert got[100].language == "fr" and got[103].language == "en"
    assert not got[101].accepted and not got[102].accepted and got[102].language == "en"
    assert language_id.identify_languages(df.withColumn("lang", F.lit(None).cast("string"))).where("accepted").count() == 0


def test_many_languages_and_a_rare_one(spark):
    """Each made-up language has words of its own."""
    rng, names = np.random.default_rng(5), [a + b for a in "abcdefg" for b in "abcdefghi"]
    words = {n: ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 6)) for _ in range(8)] for n in names}
    rows = [(i, " ".join(rng.permutation(words[n])), n, None) for i, n in enumerate(names * 5)]
    rows.append((1000, "quite other words", "zz", None))
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {r.id: (r.language, r.accepted) for r in language_id.identify_languages(df).collect()}
    assert got == {i: (n, i < 1000) for i, _, n, _ in rows}


def test_field_marginals_equal_enumeration():
    rng = np.random.default_rng(6)
    lengths, moves = np.array([4, 0, 1, 6]), rng.normal(size=(2, 2))
    emission = rng.normal(size=11)
    got, at = toxicity.marginals(emission, lengths, moves), 0
    for n in lengths:
        total, on = 0.0, np.zeros(n)
        for state in np.ndindex(*[2] * n):
            w = math.exp(sum(e * y for e, y in zip(emission[at : at + n], state)) + sum(moves[a, b] for a, b in zip(state, state[1:])))
            total, on = total + w, on + w * np.array(state)
        assert np.allclose(got[at : at + n], on / total)
        at += n


def test_toxicity_of_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "toxic")
    got = toxicity.document_toxicity(spark, sf001).join(labels, "doc_id").where("held_out").toPandas()
    assert (got.predicted == got.toxic).mean() > 0.93 and got.toxic[got.predicted == 1].mean() > 0.9


def test_lattice_sums_all_segmentations():
    trie, rng = likelihood.piece_trie(), np.random.default_rng(7)
    scores = np.log(rng.dirichlet(np.ones(trie.count), 2))
    words = [b"hello", b"a", "Ünï***".encode(), b"x" * 40]
    got = likelihood.lattice(words, scores, trie)
    for word, row in zip(words, got):
        for kind in (0, 1):
            text, ways = word + likelihood.END, [1.0] + [0.0] * (len(word) + 1)
            for i in range(len(text)):
                node = 0
                for j in range(i, len(text)):
                    node = trie.after[node, text[j]]
                    if not node:
                        break
                    if trie.piece[node] >= 0:
                        ways[j + 1] += ways[i] * math.exp(scores[kind, trie.piece[node]])
            assert row[kind] == pytest.approx(math.log(ways[-1]))


def test_likelihoods_of_odd_texts(spark):
    rows = [(i, f"some words here again and again {i % 5}", "en", True) for i in range(30)]
    rows += [(100, None, None, False), (101, "Some WORDS", "en", None), (102, "zyx " * 3000, "en", False), (None, "x" * 3000, "en", False)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, training boolean")
    got = {r.id: r for r in likelihood.text_likelihoods(df, "training").collect()}
    assert len(got) == 34 and all(np.isfinite(r.score) and r.score < 0 for r in got.values())
    assert got[100].n_tokens == 1 and got[101].n_known == 3 and got[0].train_tokens == 30 * 8
    assert got[101].base_score == pytest.approx(3 * math.log10(31 / (240 + 11 + 1)), rel=1e-9)


def test_rare_words_count_alike_wherever_they_are_scored(spark, monkeypatch):
    rows = [(i, f"some words w{i} v{i % 7} v{i % 7}", "en", i % 3 > 0) for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, training boolean")
    want = {r.id: r for r in likelihood.text_likelihoods(df, "training").collect()}
    given, map_in_arrow = [], type(df).mapInArrow
    monkeypatch.setattr(likelihood, "HEAD_WORDS", 2)
    monkeypatch.setattr(type(df), "mapInArrow", lambda df, *rest: given.append(df) or map_in_arrow(df, *rest))
    got = likelihood.text_likelihoods(df, "training").collect()
    assert len(got) == 60
    for r in got:
        assert r.n_known == want[r.id].n_known and r.score == pytest.approx(want[r.id].score, rel=1e-9)
    # Spark takes quadratic time to hand a run of null arrays to Python
    words = given[-1]
    lists = [c for c, t in words.dtypes if t.startswith("array")]
    assert words.where("n > 0").count() > 60 and words.where(" or ".join(f"{c} is null" for c in lists)).isEmpty()


def test_uses_of_a_word_weigh_as_their_product():
    x, times = np.array([[0.3, 1600.0], [1e-300, 2.0], [5.0, 0.01]]), np.array([1, 3, 40])
    want = [[sum(math.log(v + i) for i in range(n)) for v in row] for row, n in zip(x, times)]
    assert np.allclose(likelihood.used_again(x, times), want, rtol=1e-8)


def test_neighbours_reach_brute_force(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(2000, 16))
    x[5] = x[6]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5004, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(df, df.where("vec_id % 20 = 0 or vec_id in (5, 5001)")).toPandas()
    unit, found = neighbours.unit(x), 0
    for q, some in got.groupby("query_id"):
        score = unit @ unit[q]
        score[q] = -2
        found += len(set(np.argsort(-score)[:5]) & set(some.id))
        assert list(some.sort_values("rank").score) == pytest.approx(sorted(score[some.id], reverse=True))
    assert len(got) == 101 * 5 and found / len(got) >= 0.9
    few = df.where("vec_id < 3")
    assert neighbours.nearest_neighbours(few, few).count() == 6 and neighbours.nearest_neighbours(df.limit(0), df).count() == 0
