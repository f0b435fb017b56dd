import numpy as np
import pytest

from quayside.operators.quantiles import group_quantiles


@pytest.mark.parametrize("accuracy", [10000, 20])
def test_group_quantiles_match_numpy(spark, accuracy):
    rng = np.random.default_rng(7)
    rows = []
    # one hot group holding most rows, a few small ones, a null-key group and null values
    for i in range(3000):
        rows.append(("hot", float(rng.integers(-50, 50)) / 4))
    for g in ("a", "b"):
        for i in range(7):
            rows.append((g, float(rng.normal())))
    rows += [(None, 1.0), (None, 3.0), ("c", 5.0), ("a", None), ("d", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.1, 0.5, 0.9, 0.75]
    got = {r["g"]: r for r in group_quantiles(df, ["g"], "v", probs, accuracy=accuracy).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        assert got[g]["n"] == len(vals)
        for p in probs:
            assert got[g][f"q{int(round(p * 100))}"] == pytest.approx(np.quantile(vals, p), abs=1e-12)
