"""Results that must not depend on how long a chain, how short a voyage or how mixed a delivery is."""

from __future__ import annotations

import pytest

from nearpass.operators.encounter_analytics import encounter_graph_components
from nearpass.operators.filters import dedupe_pings, valid_positions
from nearpass.operators.learning import lane_clusters


def test_a_long_chain_is_one_component(spark):
    summary = spark.createDataFrame([(i, i + 1, 0.1) for i in range(1, 150)], "mmsi_a long, mmsi_b long, min_dist double")
    got = encounter_graph_components(summary).collect()
    assert len(got) == 150
    assert {(r.component_id, r.component_size, r.n_edges) for r in got} == {(1, 150, 149)}


def test_every_voyage_gets_a_lane(spark):
    rows = [(i, 1, 55.0 + i % 2, 14.0, 55.5, 14.5, 2 if i % 3 else 50, 0.1 if i % 3 else 30.0) for i in range(30)]
    kind = "mmsi long, voyage_no int, start_lat double, start_lon double, end_lat double, end_lon double, n_pings long, track_km double"
    got = lane_clusters(spark.createDataFrame(rows, kind), k=2).collect()
    assert sorted(r.mmsi for r in got) == list(range(30))


def test_reports_are_not_grouped_before_they_are_dealt(spark):
    """Hardly any report repeats, so grouping each task's whole input would hold all of it in memory."""
    nan = float("nan")
    rows = [("t", 1, 55.0, nan, None, 3), ("t", 1, 55.0, nan, None, 2), ("t", 1, 0.0, nan, "A", 4), ("t", 1, -0.0, nan, "A", 5), (None, None, None, None, None, 6)]
    got = dedupe_pings(spark.createDataFrame(rows, "timestamp string, mmsi long, latitude double, sog double, name string, file_id long"))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")
    assert sorted((r.file_id, r.copies) for r in got.collect()) == [(2, 2), (4, 2), (6, 1)]


def test_reports_are_not_sorted_before_they_are_dealt(spark):
    """Few reports share a second, so sorting each input file before the exchange would only hold it in memory."""
    rows = [("2025-11-10 00:00:00", 219000001, lat, 14.2, 5.0, None, "Class A", None, " A ") for lat in (55.2, 55.1)]  # made up
    kind = "timestamp string, mmsi long, latitude double, longitude double, sog double, cog double, type_of_mobile string, navigational_status string, name string"
    got = valid_positions(spark.createDataFrame(rows, kind))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.rindex("Sort") < plan.index("Exchange")
    assert [(r.latitude, r.name) for r in got.collect()] == [(55.1, "A")]
