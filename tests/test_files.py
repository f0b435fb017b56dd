"""File sources on files written by the tests (contents made up)."""

import os
import tempfile
import zipfile
from quayside.sources.files import read_csv_table, read_daily_files, union_snapshots


def test_csv_and_daily_files(spark):
    folder = tempfile.mkdtemp(prefix="daily-src-")
    for day in ("2025-01-01", "2025-02-03"):
        with open(os.path.join(folder, f"{day}.csv"), "w") as fh:
            fh.write(' agent_name ,x\n"A, B LTD",1\n')
    df = read_csv_table(spark, os.path.join(folder, "2025-01-01.csv"), upper_headers=True)
    assert df.columns == ["AGENT_NAME", "X"] and df.first()["AGENT_NAME"] == "A, B LTD"
    days = read_daily_files(spark, folder, months=["2025-02"]).collect()
    assert [str(r["day"]) for r in days] == ["2025-02-03"]


def test_files_of_other_months_stay_closed(spark):
    folder = tempfile.mkdtemp(prefix="daily-src-")
    for day in ("2025-01-01", "2025-02-03"):
        with open(os.path.join(folder, f"{day}.csv"), "w") as fh:
            fh.write("x\n1\n")
    days = read_daily_files(spark, folder, months=["2025-02"])
    os.remove(os.path.join(folder, "2025-01-01.csv"))  # opening it would fail from here on
    assert [str(r["day"]) for r in days.collect()] == ["2025-02-03"]


def test_union_snapshots_aligns_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "k int, a string")
    b = spark.createDataFrame([("y", 2)], "b string, k int")
    rows = sorted(union_snapshots(a, b).collect(), key=lambda r: r["k"])
    assert [tuple(r) for r in rows] == [(1, "x", None), (2, None, "y")]
