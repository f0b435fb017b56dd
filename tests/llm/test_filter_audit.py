"""The audit of filter orders against a direct simulation of every order."""

from itertools import permutations

from quayside.llm.filter_audit import document_filter_audit

# texts made up for the test, each failing another set of filters
LONG = " ".join(f"word{i}" for i in range(60))
TEXTS = [LONG, LONG + " #", "short", "SHORT TEXT", "same " * 80, "same & " * 80, "LOUD " * 60, "", None, "é" * 30]


def simulated(rows, labels):
    def fails(i, text):
        words = text.encode().split()
        found = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text), "D": any(c in "#$%&*|" for c in text),
                 "E": i is not None and any(j is not None and j < i and (t or "") == text for j, t, _ in rows)}
        return {k for k, v in found.items() if v}

    docs = [(i, source or "", fails(i, text or "")) for i, text, source in rows]
    out, shapley = {}, {}
    for order in map("".join, permutations("ABCDE")):
        for part in {p for _, p, _ in docs}:
            left = [d for d in docs if d[1] == part]
            every = left
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[2]]
                left = [d for d in left if name not in d[2]]
                failing = [d for d in every if name in d[2]]
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
                out[part, order, step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(d[2] == {name} for d in every),
                    sum(labels.get(d[0], (0, 0))[0] == 1 for d in gone), sum(labels.get(d[0], (0, 0))[1] == 1 for d in gone)]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_all_orders(spark, tmp_path):
    rows = [((i * 37) % 101, TEXTS[i * i % len(TEXTS)], ["x", "y", None][i % 3]) for i in range(90)]
    rows += [(None, LONG, "x"), (None, "short", "y"), (1000, LONG, "y"), (1000, LONG, "y"), (-5, "short", "x"), (-5, "short", "x"), (-5, "short", "y")]
    labels = {i: (i % 2, i % 3 % 2) for i in range(0, 101, 2)}
    for at in range(0, len(rows), 14):  # smaller ids arrive in later files too
        spark.createDataFrame(rows[at:at + 14], "doc_id long, text string, source string").coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = {(r[0], r[1], r[2]): tuple(r)[3:] for r in document_filter_audit(spark, str(tmp_path)).collect()}
    assert got == simulated(rows, labels)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert document_filter_audit(spark, str(tmp_path)).count() == 0
