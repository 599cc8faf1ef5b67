"""Each query against its reference SQL (DuckDB) on the small and the dirty tables."""

from __future__ import annotations

import pytest

from nearpass.plans import queries as q
from nearpass.plans import reference_sql as sql
from tests.compare import duck


def test_polylines_hold_every_clean_report(spark, sf0001):
    lines = q.track_polylines(spark, sf0001).toPandas()
    voyages = duck(sf0001, sql.VOYAGE_SEGMENTS).set_index(["mmsi", "voyage_no"])
    clean = duck(sf0001, sql.CLEAN_PINGS).sort_values(["mmsi", "ts"])
    assert len(lines) == len(voyages) > 0
    found = []
    for line in lines.sort_values(["mmsi", "voyage_no"]).itertuples():
        assert line.n_points == len(line.points) == voyages.loc[(line.mmsi, line.voyage_no)].n_pings
        found += [(line.mmsi, p["latitude"], p["longitude"]) for p in line.points]
    assert found == list(clean[["mmsi", "latitude", "longitude"]].itertuples(index=False, name=None))
