"""Built-in column expressions for the study.

Everything here is a plain ``pyspark.sql.functions`` expression, so it stays
inside whole-stage code generation and never round-trips through Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order times are exported as 'yyyy-MM-dd HH:mm:ss' local time without a zone.
ORDER_TIME_PATTERN = r"^\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"

# Report days are unpadded month/day/year text, e.g. '2/7/2020'.
REPORT_DATE_FORMAT = "M/d/yyyy"


def parse_order_time(text: Column | str) -> Column:
    """Parse an order time to ``timestamp_ntz``; null when it is not a real time.

    The text must match the export form exactly and name a real calendar
    instant ('0000-00-00 00:00:00' or '2019-02-30 ...' give null). A cast to
    ``timestamp_ntz`` keeps the wall-clock time whatever the session time
    zone.
    """
    c = F.col(text) if isinstance(text, str) else text
    # The regex pins the exact export form; the cast then rejects
    # impossible calendar values (month 00, February 30th, ...).
    return F.when(c.rlike(ORDER_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def whole_number(text: Column | str) -> Column:
    """A whole number written as ``5`` or ``5.0``; other text stops the job, null stays null."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(c, r"\.0+\z", "").cast("bigint")


def parse_report_date(text: Column | str) -> Column:
    """Parse an unpadded month/day/year report day; null when it does not parse."""
    c = F.col(text) if isinstance(text, str) else text
    return F.try_to_date(c, REPORT_DATE_FORMAT)


def outlet_code(text: Column | str) -> Column:
    """The outlet code of a raw outlet field: upper case, trimmed, note removed.

    Exports write the same outlet in lower case, padded with spaces, or with
    a free-text note after a '|'; all of them give one code. An empty code
    is null.
    """
    c = F.col(text) if isinstance(text, str) else text
    code = F.trim(F.split_part(F.upper(c), F.lit("|"), F.lit(1)))
    return F.when(code != "", code)


def week_index(day: Column | str, min_year: Column) -> Column:
    """The study's week index: ``(year - min_year) * 52 + ISO week``.

    Calendar year is mixed with the ISO week on purpose, so 2019-12-30 (ISO
    week 1) gets index 1 of 2019; this reproduces the study's cadence rule.
    """
    d = F.col(day) if isinstance(day, str) else day
    return ((F.year(d) - min_year) * 52 + F.weekofyear(d)).cast("int")


def band(x: Column | str, edges: Sequence[float] = (15, 30, 60, 90), negative_band: int = 4) -> Column:
    """Waiting-time band: 5 for the soonest wait down to 1 above the last edge.

    Edges are inclusive upper bounds (15 is band 5, 90 is band 2). A negative
    value gets ``negative_band``; null stays null.
    """
    c = F.col(x) if isinstance(x, str) else x
    n = len(edges)
    expr = F.when(c < 0, F.lit(negative_band))
    for i, edge in enumerate(edges):
        expr = expr.when(c <= edge, F.lit(n + 1 - i))
    return expr.when(c > edges[-1], F.lit(1)).cast("int")
