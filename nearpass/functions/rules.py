"""Validity rules for vessel ids and positions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder ids that transponders send when no real id is configured.
PLACEHOLDER_MMSI = (111111111, 123456789, 999999999)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_mmsi(mmsi) -> Column:
    """A nine-digit ship id that is not a known placeholder."""
    m = _col(mmsi)
    return m.between(100000000, 999999999) & ~m.isin(*PLACEHOLDER_MMSI)


def present(c) -> Column:
    """Not NULL and, for doubles, not NaN."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x)


def valid_position(lat, lon) -> Column:
    """Latitude within ±90 and longitude within ±180, both present."""
    la, lo = _col(lat), _col(lon)
    return present(la) & present(lo) & la.between(-90.0, 90.0) & lo.between(-180.0, 180.0)
