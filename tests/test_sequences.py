"""Long-sequence operators against direct computations on rows made up for the tests."""

import numpy as np
import pytest

from quayside.operators import distributions


def test_kernel_density_matches_direct_sum(spark):
    rng = np.random.default_rng(9)
    w = np.round(rng.exponential(4, 300), 2)
    df = spark.createDataFrame([("m", float(v)) for v in w], "m string, wait double")
    got = distributions.kernel_density(df, ["m"], "wait").orderBy("point").toPandas()
    h = w.std(ddof=1) * len(w) ** (-0.2)
    grid = np.linspace(w.min() - 3 * h, w.max() + 3 * h, 200)
    dens = np.exp(-0.5 * ((grid[:, None] - w[None, :]) / h) ** 2).mean(axis=1) / (h * np.sqrt(2 * np.pi))
    assert np.allclose(got["x"], grid) and np.allclose(got["density"], dens, rtol=1e-9)
    assert (got["density"].sum() * (grid[1] - grid[0])) == pytest.approx(1.0, abs=1e-2)
