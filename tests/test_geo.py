"""Vincenty distances: the unrolled first steps and the array loop give the same value
for every row, including nearly antipodal pairs that need many steps or never settle."""

import pytest
from pyspark.sql import functions as F

from quayside.functions.geo import with_vincenty_metres


def test_unrolled_steps_match_the_loop(spark):
    pairs = [(22.3, 114.17, 22.3, 114.17), (22.3, 114.17, 1.26, 103.8), (0.0, 0.0, 0.5, 179.7),
             (0.0, 0.0, 0.0, 179.5), (-33.9, 18.4, 33.9, -161.6), (10.0, 20.0, -10.0, -160.0),
             (89.9, 0.0, -89.9, 180.0), (None, 1.0, 2.0, 3.0)]
    df = spark.createDataFrame(pairs, "a double, b double, c double, d double")
    cols = [F.col(c) for c in "abcd"]
    fast = [r["m"] for r in with_vincenty_metres(df, *cols, "m", unrolled=12).collect()]
    loop = [r["m"] for r in with_vincenty_metres(df, *cols, "m", unrolled=0).collect()]
    assert [x is None for x in fast] == [x is None for x in loop]
    for x, y in zip(fast, loop):
        if x is not None:
            assert x == pytest.approx(y, rel=0, abs=0)
    assert fast[0] == 0.0 and fast[-1] is None
