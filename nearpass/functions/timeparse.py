"""Report-time parsing.

Position feeds deliver the report time as text in several layouts. A report is
placed in time by the first layout that matches the whole text; anything else
(junk, impossible dates, 12-hour clocks) becomes NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted report-time layouts, in the order they are tried.
REPORT_TIME_LAYOUTS = (
    "yyyy-MM-dd HH:mm:ss",
    "dd/MM/yyyy HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss.SSS",
)


def _shape(c: Column, fmt: str) -> Column:
    """Cheap necessary condition for `fmt` to match: same length and same separators.

    A failed parse is costly (the parser raises internally), so each layout is
    only tried on text that already has its shape.
    """
    pattern = fmt.replace("'", "")
    cond = F.length(c) == len(pattern)
    for i, ch in enumerate(pattern):
        if not ch.isalpha() or ch == "T":
            cond = cond & (F.substring(c, i + 1, 1) == ch)
    return cond


def parse_report_time(text, layouts=REPORT_TIME_LAYOUTS) -> Column:
    """Timestamp (session time zone, UTC in every job here) of the first matching layout, else NULL."""
    c = F.col(text) if isinstance(text, str) else text
    return F.coalesce(*[F.when(_shape(c, fmt), F.try_to_timestamp(c, F.lit(fmt))) for fmt in layouts])


def epoch_seconds(ts) -> Column:
    """Whole Unix seconds of a timestamp, rounded down."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_seconds(c)
