"""Running the detector for all watch areas in one scoped job equals running it per area."""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import replace

import pytest
from nearpass.operators import areas
from nearpass.plans import detector
from nearpass.plans import queries as q


def test_a_report_between_two_cells_of_an_area_counts_once(spark):
    """A made-up track across a cell edge, with a repeated report."""
    at = dt.datetime(2025, 11, 10)
    track = [(0, 10.3), (60, 10.45), (120, 10.55), (120, 10.55), (180, 10.9), (240, 12.9)]
    rows = [(1, s, at + dt.timedelta(seconds=s), 55.2, lon, "Class A", "MADE UP") for s, lon in track]
    positions = spark.createDataFrame(rows, "mmsi long, epoch_s long, ts timestamp, latitude double, longitude double, type_of_mobile string, name string")
    circles = [(7, 55.2, 10.5, 15.0, at, None), (8, 55.2, 179.9, 15.0, at, None)]
    circles = spark.createDataFrame(circles, "area_id long, center_lat double, center_lon double, radius_km double, valid_from timestamp, valid_to timestamp")
    found = areas.area_transitions(positions, circles)
    got = sorted((r.area_id, r.epoch_s, r.inside, r.prev_inside, r.gap_s) for r in found.collect())
    assert got == [(7, 0, True, False, None), (7, 60, True, True, 60), (7, 120, True, True, 60), (7, 180, False, True, 60), (7, 240, False, False, 60)]


@pytest.mark.parametrize("query", [q.area_entry_exit, q.area_dwell_time])
def test_candidates_are_not_sorted_with_their_texts(spark, sf0001, query):
    """Reports near an area are many and each has one row for it, so none is looked for among all others."""
    plan = query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"area_id#\d+L?, mmsi#\d+L?, epoch_s#\d+L?, \d+\)", plan)
