"""What the text operators share: the definition of a word, saved intermediate tables and
batches cut by the size of their texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.session import shared_work_dir

#: A word is a run of characters other than space, tab, line feed, vertical tab, form feed
#: and carriage return.
SPACE = r"\x20\x09-\x0D"
WORD = rf"[^{SPACE}]+"
#: Bytes of text that a task takes in hand at once; its arrays take about fifty times as much.
PART = 1 << 18


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that later reads neither
    repeat the work nor depend on the executor that did it."""
    shared_work_dir(df.sparkSession)
    return df.checkpoint()


def text_of(column: str) -> Column:
    """The column as text, null read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def parts(batch: pa.RecordBatch, *columns: str, most: int = 200) -> Iterator[pa.RecordBatch]:
    """Slices of up to ``most`` rows whose texts in ``columns`` have about ``PART`` bytes, or
    of one longer text."""
    ends = np.cumsum(sum(pc.binary_length(batch[c]).to_numpy(zero_copy_only=False).astype(np.int64) for c in columns))
    cuts = (np.flatnonzero(np.diff(ends // PART)) + 1).tolist()
    for begin, end in zip([0, *cuts], [*cuts, batch.num_rows]):
        for at in range(begin, end, most):
            yield batch.slice(at, min(most, end - at))
