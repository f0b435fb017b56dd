"""Small hand-checked cases for scalar rules, summaries, windows and page extraction."""

import datetime as dt
import math
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.functions.geo import with_vincenty_metres
from quayside.functions.scalars import normalize_model_label, parse_wallclock, round_half_even
from quayside.operators import  summaries
from quayside.sources.pages import vessel_attributes

VALUES = [-2.0, 0.0, 1.0, 3.0, 8.0]


def test_round_half_even_column_rule(spark):
    rows = spark.createDataFrame([(2.675,), (0.125,), (1.005,)], "x double")
    got = [r[0] for r in rows.select(round_half_even(F.col("x"))).collect()]
    assert got == [2.68, 0.12, 1.0]


def test_time_parsing_rejects_junk(spark):
    df = spark.createDataFrame([("02/01/2021 16:16",), ("31/02/2024 25:61",), ("junk",), (None,), ("2/1/2021 16:16",)], "s string")
    got = [r[0] for r in df.select(parse_wallclock(F.col("s"), "dd/MM/yyyy HH:mm")).collect()]
    assert got == [dt.datetime(2021, 1, 2, 16, 16), None, None, None, None]


def test_model_labels(spark):
    df = spark.createDataFrame([("RS(PTA)-1.05-36",), ("DM(ETA)-7",), ("DM(PTA)",), ("RS-1.02",)], "m string")
    got = [r[0] for r in df.select(normalize_model_label(F.col("m"))).collect()]
    assert got == ["RS-1.05", "DM(ETA)", "DM(PTA)", "RS-1.02"]


def test_residual_metrics_and_profile_example(spark):
    df = spark.createDataFrame([("P", v) for v in VALUES], "p string, e double")
    m = summaries.residual_metrics(df, ["p"], "e").first()
    assert (m["bias"], m["medae"], m["p90ae"], m["early_rate"]) == (2.0, 2.0, 6.0, 0.2)
    assert m["rmse"] == pytest.approx(3.9497, abs=1e-4)
    assert m["mad_scaled"] == pytest.approx(2.9652, abs=1e-4)
    p = summaries.residual_profile(df, ["p"], "e").first()
    assert p["std"] == pytest.approx(3.8079, abs=1e-4)
    assert p["skew"] == pytest.approx(1.0867, abs=1e-4)
    assert p["kurtosis"] == pytest.approx(1.3341, abs=1e-4)


def test_wait_summary_and_tail_risk_example(spark):
    df = spark.createDataFrame([("M", "d", w) for w in (0.0, 0.0, 11.0, 7.0)], "Model string, instance string, wait double")
    s = summaries.wait_summary(df, ["Model", "instance"], "wait").first()
    assert (s["mean_wait"], s["max_wait"], s["p75_wait"], s["std_wait"], s["share_wait"], s["share_wait_1h"]) == \
        (4.5, 11.0, 8.0, 4.72, 0.5, 0.5)
    t = summaries.wait_tail_risk(df, ["Model", "instance"], "wait").first()
    assert [t[c] for c in ("var_25", "cvar_25", "var_50", "cvar_50", "var_75", "cvar_75", "var_95", "cvar_95")] == \
        [8.0, 2.33, 3.5, 0.0, 0.0, 0.0, 0.0, 0.0]


def test_vincenty_reference_distance(spark):
    # Flinders Peak to Buninyong, the classic test pair of Vincenty's paper: 54 972.271 m
    def dms(d, m, s):
        return math.copysign(abs(d) + m / 60 + s / 3600, d)
    df = spark.createDataFrame([(dms(-37, 57, 3.72030), dms(144, 25, 29.52440), dms(-37, 39, 10.15610), dms(143, 55, 35.38390))],
                               "a double, b double, c double, d double")
    out = with_vincenty_metres(df, F.col("a"), F.col("b"), F.col("c"), F.col("d"), "m").first()["m"]
    assert out == pytest.approx(54972.271, abs=1e-3)


def test_page_attributes_rules(spark):
    # made-up vessel pages
    tables = ("<table><tr><td>Length / Beam</td><td>200 / 32 m</td></tr><tr><td>Flag</td><td>X1</td></tr>"
              "<tr><td>Status</td><td>Active</td><td>extra</td></tr><tr><td></td><td>-</td></tr></table>"
              "<table><tr><td>Gross Tonnage</td><td>12,345</td></tr><tr><td>Year of Build</td><td>n/a</td></tr></table>")
    third = tables + "<table><tr><td>Length</td><td>999</td></tr></table>"
    repeated = "<table><tr><td>Length</td><td>100 m</td></tr><tr><td>Length</td><td>-90.5 m</td></tr></table>"
    pages = [tables, third, repeated, "<p>Gross Tonnage</p>", "", None]
    df = spark.createDataFrame([(i, str(i), h) for i, h in enumerate(pages)], "page_id long, imo string, html string")
    got = {r.page_id: (r.Length, r.Beam, r.GT, r.Year) for r in vessel_attributes(df).collect()}
    nothing = (None, None, None, None)
    assert got == {0: (200.0, 32.0, 12.0, None), 1: (200.0, 32.0, 12.0, None), 2: (-90.5, None, None, None),
                   3: nothing, 4: nothing, 5: nothing}
