"""Scalar column expressions: time parsing, hour arithmetic, rounding, labels and keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.columns import FEED_PREFIXES

# Wall-clock patterns the feeds use, as strict regular expressions, with the place and
# length of year, month, day, hour and minute.
_PATTERNS = {
    "dd/MM/yyyy HH:mm": (r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$", ((7, 4), (4, 2), (1, 2), (12, 2), (15, 2))),
    "yyyy/MM/dd HH:mm": (r"^\d{4}/\d{2}/\d{2} \d{2}:\d{2}$", ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2))),
}


def parse_wallclock(text: Column, fmt: str) -> Column:
    """Read a local time without zone; junk and impossible dates give null, never an error."""
    regex, places = _PATTERNS[fmt]
    parts = [F.substring(text, at, length).try_cast("int") for at, length in places]
    ok = text.rlike(regex)
    ts = F.try_make_timestamp_ntz(*parts, F.lit(0))
    return F.when(ok, ts)


def hours_between(start: Column, end: Column) -> Column:
    """Signed fractional hours from ``start`` to ``end`` (wall-clock, no zone)."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(3.6e9)


def add_hours(ts: Column, hours: Column) -> Column:
    """A timestamp moved by a fractional number of hours (microsecond precision); null if
    that is over ten thousand years away."""
    near = F.when(F.abs(hours) < 10_000 * 366 * 24, hours)
    micros = F.round(near * F.lit(3.6e9)).cast("long")
    return F.timestamp_add("MICROSECOND", micros, ts)


def round_half_even(x: Column, digits: int = 2) -> Column:
    """Round to ``digits`` decimals the way column rounding does: rint(x * 10^d) / 10^d."""
    scale = float(10 ** digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def feed_of(source: Column) -> Column:
    """The movement feed named by the first three characters of an archive or file name."""
    prefix = F.substring(source, 1, 3)
    expr = None
    for code, feed in FEED_PREFIXES.items():
        expr = F.when(prefix == code, F.lit(feed)) if expr is None else expr.when(prefix == code, F.lit(feed))
    return expr


def normalize_model_label(label: Column) -> Column:
    """Drop a trailing '-<digits>' run suffix, then turn a leading 'RS(PTA)' into 'RS'."""
    stripped = F.regexp_replace(label, r"-[0-9]+$", "")
    return F.regexp_replace(stripped, r"^RS\(PTA\)", "RS")


def text_or_nan(c: Column) -> Column:
    """A string part of a composite key; a missing part prints as 'nan'."""
    return F.coalesce(c, F.lit("nan"))


def composite_key(*cols: Column) -> Column:
    """Ship type and agent joined with '_', a missing part written as 'nan'."""
    return F.concat_ws("_", *[text_or_nan(c) for c in cols])


def imo_text(imo: Column) -> Column:
    """A float-stored IMO number written as a whole number without decimals."""
    return F.when(imo.isNotNull() & (imo == F.floor(imo)), F.floor(imo).cast("long").cast("string"))


def risk_variants(delta: Column) -> dict[str, Column]:
    """Absolute value, positive part and squared positive part of a delta."""
    pos = F.greatest(delta, F.lit(0.0))
    return {"abs": F.abs(delta), "positive": pos, "positive_sq": pos * pos}
