"""Check-loss fits: the kernel against brute-force vertex enumeration, the active-set
solver against its optimality conditions, and the Spark rounds against the in-memory
rounds on groups with odd shapes."""

import itertools
import tracemalloc

import numpy as np
import pytest
from quayside.session import written


def test_written_tables_keep_the_size_estimate(spark):
    """Joining a table to itself again and again doubles a checkpoint's estimate, not a file's."""
    df = written(spark.range(100).selectExpr("id", "id % 7 as v"))
    sizes = []
    for _ in range(30):
        df = written(df.join(df.withColumnRenamed("v", "w"), "id").selectExpr("id", "v + w as v"))
        sizes.append(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().bit_length())
    assert max(sizes) - min(sizes) <= 1
