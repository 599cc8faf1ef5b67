"""Text cleaning and name rules for vessel names and static fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_padding(text) -> Column:
    """Remove leading blanks and any trailing run of blanks and '@' padding; empty becomes NULL."""
    cleaned = F.regexp_replace(F.regexp_replace(_col(text), r"^\s+", ""), r"[\s@]+$", "")
    return F.when(cleaned == "", F.lit(None)).otherwise(cleaned)


def normalise_name(text) -> Column:
    """Padding removed, inner blank runs collapsed to one, upper-cased; empty becomes NULL."""
    cleaned = F.upper(F.regexp_replace(strip_padding(text), r"\s+", " "))
    return F.when(cleaned == "", F.lit(None)).otherwise(cleaned)


def contains_any(text, fragments) -> Column:
    """True when the lower-cased text contains any fragment; NULL text gives NULL."""
    low = F.lower(_col(text))
    out = None
    for frag in fragments:
        cond = low.contains(frag.lower())
        out = cond if out is None else (out | cond)
    return out if out is not None else F.lit(False)


def service_name(text, fragments, words) -> Column:
    """True for harbour service craft: a name fragment anywhere, or a whole word (e.g. 'tug', not 'tugela')."""
    low = F.lower(_col(text))
    cond = contains_any(text, fragments)
    if words:
        pattern = r"\b(" + "|".join(words) + r")\b"
        cond = cond | low.rlike(pattern)
    return cond
