"""Uncertainty sets against NumPy, on values made up for the tests."""

import numpy as np
import pandas as pd
import pytest

from quayside.operators import uncertainty

VALUES, GIVEN = ["a", "b", "c"], ["u", "v"]


def made_up(groups: int = 3, rows: int = 60) -> pd.DataFrame:
    rng = np.random.default_rng(4)
    x = rng.normal(size=(groups * rows, 2)) * [3, 0.1] + [10, -2]
    z = x @ rng.normal(size=(2, 3)) + rng.normal(size=(len(x), 3)) @ rng.normal(size=(3, 3)) * [1, 20, 0.01]
    return pd.DataFrame(np.c_[z, x], columns=VALUES + GIVEN).assign(g=np.repeat([f"g{i}" for i in range(groups)], rows))


@pytest.mark.parametrize("given", [GIVEN, []])
def test_ellipsoid_agrees_with_numpy(spark, given):
    data = made_up()
    df = spark.createDataFrame(data)
    sets = uncertainty.ellipsoid(df, ["g"], VALUES, given)
    scores = uncertainty.ellipsoid_scores(df, sets, ["g"], VALUES, given).toPandas()
    for row in sets.collect():
        part = data[data["g"] == row["g"]]
        design = np.c_[np.ones(len(part)), part[given]]
        fit = np.linalg.lstsq(design, part[VALUES].to_numpy(), rcond=None)[0]
        rest = part[VALUES].to_numpy() - design @ fit
        inverse = np.linalg.inv(rest.T @ rest / len(part))
        root = np.array(row["root"])
        assert np.allclose(root, root.T) and np.allclose(root @ root, inverse, rtol=1e-6)
        assert np.allclose(row["intercept"], fit[0]) and (not given or np.allclose(np.array(row["slopes"]).T, fit[1:]))
        got = np.sort(scores[scores["g"] == row["g"]]["score"])
        assert np.allclose(got, np.sort(np.einsum("ij,jk,ik->i", rest, inverse, rest) / 3), rtol=1e-6)
        assert got.mean() == pytest.approx(1)


def test_dependent_columns_give_null(spark):
    data = made_up()
    data.loc[data["g"] == "g0", "c"] = data["a"] + data["b"]
    data.loc[data["g"] == "g1", "v"] = 7.0
    few = pd.concat([data[data["g"] != "g2"], data[data["g"] == "g2"].head(5)])
    df = spark.createDataFrame(few)
    sets = uncertainty.ellipsoid(df, ["g"], VALUES, GIVEN)
    assert {r["g"]: (r["n"], r["root"]) for r in sets.collect()} == {"g0": (60, None), "g1": (60, None), "g2": (5, None)}
    assert uncertainty.ellipsoid_scores(df, sets, ["g"], VALUES, GIVEN).where("score is null and inside is null").count() == len(few)


@pytest.mark.parametrize("power", [1, 1.5, 3])
def test_interval_of_any_power(spark, power):
    rng = np.random.default_rng(2)
    groups = {"skew": np.round(rng.exponential(5, 101), 1), "one": np.array([4.0]), "same": np.full(7, -2.5), None: rng.normal(size=31)}
    rows = [(g, float(v)) for g, vs in groups.items() for v in vs] + [("skew", None)]
    got = uncertainty.power_interval(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", power).collect()
    assert len(got) == len(groups)
    for row in got:
        values = groups[row["g"]]
        grid = np.linspace(values.min(), values.max(), 20001)
        costs = sum(np.abs(v - grid) ** power for v in values) / len(values)
        assert row["centre"] == pytest.approx(np.median(values) if power == 1 else grid[costs.argmin()], abs=2e-3)
        assert row["radius"] == pytest.approx(costs.min() ** (1 / power), abs=1e-3) and row["n"] == len(values)
