"""Properties of the scale-oriented operators, checked against plain direct computations."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from nearpass.config import DEFAULT_PARAMS
from nearpass.operators.proximity import proximity_pairs
from nearpass.operators.sequence import global_rank, run_numbers, with_neighbours

INDEXED_SCHEMA = (
    "mmsi long, ts timestamp, epoch_s long, latitude double, longitude double, sog double, cog double, "
    "cog_known boolean, vx double, vy double, name string, lat_cell long, lon_cell long, time_bucket long"
)


def _hav(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(h, 1.0)))


def _indexed(spark, points):
    import datetime as dt

    rows = []
    for mmsi, epoch, lat, lon in points:
        rows.append((
            mmsi, dt.datetime(1970, 1, 1) + dt.timedelta(seconds=epoch), epoch, lat, lon, 5.0, 90.0, True,
            0.0, 0.0, "V", math.floor(lat / 0.02), math.floor(lon / 0.02), epoch // 30,
        ))
    return spark.createDataFrame(rows, INDEXED_SCHEMA)


def _brute(points, radius, same_cell=False):
    out = set()
    for m1, e1, la1, lo1 in points:
        for m2, e2, la2, lo2 in points:
            if m1 < m2 and abs(e1 // 30 - e2 // 30) <= 1 and _hav(la1, lo1, la2, lo2) <= radius:
                if same_cell and (math.floor(la1 / 0.02), math.floor(lo1 / 0.02)) != (math.floor(la2 / 0.02), math.floor(lo2 / 0.02)):
                    continue
                out.add((m1, m2, e1, e2))
    return out


def _points():
    # Made-up positions for the test: clustered around cell edges, near the antimeridian and near a pole.
    rnd = random.Random(11)
    pts = []
    centres = [(55.02, 14.04), (55.0199, 14.0199), (0.0, 179.999), (0.0, -179.999), (89.9, 10.0), (-33.5, 151.2)]
    for i in range(260):
        la, lo = centres[i % len(centres)]
        la += rnd.uniform(-0.004, 0.004)
        lo = ((lo + rnd.uniform(-0.006, 0.006) + 180) % 360) - 180
        pts.append((200000000 + rnd.randrange(40), rnd.randrange(0, 150), round(la, 6), round(lo, 6)))
    # Exact repeats of one position by two vessels: distance 0.
    pts.append((300000001, 40, 10.0, 10.0))
    pts.append((300000002, 41, 10.0, 10.0))
    return pts


@pytest.mark.parametrize("mode", ["exact", "same_cell"])
def test_proximity_join_equals_all_pairs(spark, mode):
    pts = _points()
    got = proximity_pairs(_indexed(spark, pts), DEFAULT_PARAMS, neighborhood=mode).select(
        "mmsi_a", "mmsi_b", "epoch_a", "epoch_b"
    ).collect()
    got_set = {tuple(r) for r in got}
    assert len(got_set) == len(got), "a pair was found twice"
    assert got_set == _brute(pts, 0.20, same_cell=(mode == "same_cell"))


def test_same_cell_is_subset(spark):
    ind = _indexed(spark, _points())
    exact = {tuple(r) for r in proximity_pairs(ind, neighborhood="exact").select("mmsi_a", "mmsi_b", "epoch_a", "epoch_b").collect()}
    same = {tuple(r) for r in proximity_pairs(ind, neighborhood="same_cell").select("mmsi_a", "mmsi_b", "epoch_a", "epoch_b").collect()}
    assert same <= exact and len(same) < len(exact)


def _track(spark):
    # Made-up track: three vessels, one dominating, with time ties broken by a second column.
    rnd = random.Random(3)
    rows = [(k, rnd.randrange(0, 5000), rnd.random()) for k in (1, 1, 1, 2, 3) for _ in range(200)]
    df = spark.createDataFrame(rows, "k long, t long, x double")
    return df.withColumn("c", F.floor(F.col("t") / 97).cast("long"))


def test_neighbours_match_plain_window(spark):
    df = _track(spark)
    got = with_neighbours(df, ["k"], "c", ["t", "x"], ["t", "x"], prev=True, nxt=True)
    w = Window.partitionBy("k").orderBy("t", "x")
    want = df.select(
        "*", F.lag("t").over(w).alias("prev_t"), F.lag("x").over(w).alias("prev_x"),
        F.lead("t").over(w).alias("next_t"), F.lead("x").over(w).alias("next_x"),
    )
    cols = ["k", "t", "x", "prev_t", "prev_x", "next_t", "next_x"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))


def test_run_numbers_match_running_sum(spark):
    df = _track(spark).withColumn("s", (F.col("x") < 0.1))
    got = run_numbers(df, ["k"], "c", ["t", "x"], "s", "run")
    w = Window.partitionBy("k").orderBy("t", "x").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("run", F.sum(F.col("s").cast("int")).over(w).cast("int"))
    cols = ["k", "t", "x", "run"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))


def test_global_rank_is_a_row_number(spark):
    df = _track(spark)
    got = global_rank(df, [F.col("t").desc(), F.col("x").asc(), F.col("k").asc()])
    rows = sorted(got.select("t", "x", "k", "rank").collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r["t"], r["x"], r["k"]) for r in rows]
    assert keys == sorted(keys)
