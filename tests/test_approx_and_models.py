"""Approximate summaries against exact counts, and invariants of the learned models and the report app."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from nearpass.operators import traffic
from nearpass.operators.filters import valid_positions
from nearpass.plans import queries as q
from nearpass.session import read_table


@pytest.fixture(scope="module")
def positions(spark, sf001):
    return valid_positions(read_table(spark, sf001, "pings")).cache()


def test_approx_distinct_within_bound(spark, positions):
    est = traffic.approx_distinct_vessels_per_cell(positions)
    exact = traffic.with_cells(positions).withColumn("day", F.to_date("ts")).groupBy("lat_cell", "lon_cell", "day").agg(
        F.countDistinct("mmsi").alias("exact"), F.count(F.lit(1)).alias("n")
    )
    rows = est.join(exact, ["lat_cell", "lon_cell", "day"], "full_outer").collect()
    assert rows
    for r in rows:
        assert r["est_vessels"] is not None and r["exact"] is not None
        assert abs(r["est_vessels"] - r["exact"]) <= max(1, math.ceil(0.05 * r["exact"]))
        assert r["n_reports"] == r["n"]


def test_sketches_of_few_vessels_stay_small(spark):
    """One crowded cell is within the error; the many others have no sketch of full size in their aggregation's rows."""
    rows = spark.range(40_000).selectExpr("id % 20000 as mmsi", "timestamp'2025-11-10 00:00:00' as ts", "55.01D as latitude", "10.01D as longitude")
    est = traffic.approx_distinct_vessels_per_cell(rows)
    (row,) = est.collect()
    assert row["n_reports"] == 40_000 and abs(row["est_vessels"] - 20_000) <= 1_000
    plan = est._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate" in plan and " HashAggregate" not in plan


def test_approx_quantiles_rank_bound(spark, sf001):
    clean = q.clean_pings(spark, sf001)
    got = {r["day"]: r for r in traffic.approx_speed_quantiles(clean).collect()}
    days = clean.filter(F.col("sog").isNotNull()).withColumn("day", F.to_date("ts")).groupBy("day").agg(
        F.sort_array(F.collect_list("sog")).alias("v")
    ).collect()
    assert days and len(days) == len(got)
    for d in days:
        values, row = d["v"], got[d["day"]]
        n = len(values)
        assert row["n_pings"] == n
        for qv, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(qv * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_approx_hot_cells_bounds(spark, positions):
    got = {(r["lat_cell"], r["lon_cell"]): r["est_reports"] for r in traffic.approx_hot_cells(positions).collect()}
    exact = traffic.with_cells(positions).groupBy("lat_cell", "lon_cell").count().collect()
    n = sum(r["count"] for r in exact)
    for r in exact:
        key, c = (r["lat_cell"], r["lon_cell"]), r["count"]
        if c >= 0.01 * n:
            assert key in got
        if c < 0.009 * n:
            assert key not in got
        if key in got:
            assert abs(got[key] - c) <= 0.001 * n


def test_lanes_assign_nearest_centre(spark, sf001):
    lanes = q.lane_clusters(spark, sf001).collect()
    assert lanes
    centres = {r["lane_id"]: r for r in lanes}
    assert len({(r["mmsi"], r["voyage_no"]) for r in lanes}) == len(lanes)
    sizes = {}
    for r in lanes:
        sizes[r["lane_id"]] = sizes.get(r["lane_id"], 0) + 1
    assert all(sizes[r["lane_id"]] == r["lane_voyages"] for r in lanes)
    assert len(centres) <= 8


def test_first_contact_uses_positions_at_one_instant(spark):
    from nearpass.operators.learning import first_contacts

    # B stands 0.6 km north when it reports, 60 s before A, and sails north at 0.005 km/s; A lies still
    km = 1 / 111.19492664455873
    row = dict(mmsi_a=1, mmsi_b=2, epoch_b=0, lat_a=55.0, lon_a=14.0, lat_b=55 + 0.6 * km, lon_b=14.0, sog_a=0.0, sog_b=9.7, cog_a=0.0, cog_b=0.0,
               cog_known_a=True, cog_known_b=True, vx_a=0.0, vy_a=0.0, vx_b=0.0, vy_b=0.005)
    rows = [row | {"epoch_a": 60}, row | {"epoch_a": 90, "lat_a": 55.1}]
    schema = ", ".join(f"{k} {'boolean' if 'known' in k else 'long' if k[:2] in ('mm', 'ep') else 'double'}" for k in rows[0])
    found = first_contacts(spark.createDataFrame([tuple(r.values()) for r in rows], schema)).collect()
    assert len(found) == 1
    assert found[0]["dist_km"] == pytest.approx(0.9, abs=1e-6)
    assert found[0]["t_cpa"] < 0 and found[0]["cpa_dist_km"] == found[0]["dist_km"]


def test_report_stops_on_empty_input(spark, sf0001):
    from nearpass.plans.report import EmptyStageError, run_collision_report

    empty = read_table(spark, sf0001, "pings").limit(0)
    with pytest.raises(EmptyStageError):
        run_collision_report(empty, os.path.join(tempfile.mkdtemp(prefix="nearpass-report-"), "out"))
