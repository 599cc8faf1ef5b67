"""Meetings, aligned scores, manoeuvres, shared ids and the vessel table against plain computations."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from nearpass.operators import encounter_analytics as ea
from nearpass.operators.track_analytics import _NearestTracks, shared_id_tracks
from nearpass.operators.tracks import remove_gps_jumps_sequential
from nearpass.operators.filters import dedupe_pings
from nearpass.plans import detector
from nearpass.session import read_table
from nearpass.streaming.vessel_table import VesselTable

START = 1_764_633_600  # 2025-12-02 00:00:00 UTC


def _km(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(h, 1.0)))


def _at(second: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(START + second)


@pytest.fixture(scope="module")
def stages(spark, sf001):
    return detector.collision_stages(read_table(spark, sf001, "pings"))


def test_reports_at_equal_instants_have_equal_scores(spark, stages):
    """B's reports moved to A's times: nothing is left to align."""
    signals = stages.signals
    moved = signals.select(F.col("mmsi_b").alias("mmsi"), F.col("ts_a").alias("ts"), F.col("lat_b").alias("latitude"), F.col("lon_b").alias("longitude"))
    got = ea.aligned_collision_score(signals, moved).collect()
    assert got
    for r in got:
        assert (r.aligned_score, r.aligned_min_dist) == pytest.approx((r.reported_score, r.reported_min_dist))
        assert r.aligned_qualified == r.reported_qualified
    without = ea.aligned_collision_score(signals, moved.limit(0)).collect()
    assert {(r.n_aligned, r.aligned_score, r.aligned_qualified) for r in without} == {(0, None, False)}


def test_manoeuvres_before_an_incident(spark):
    incidents = spark.createDataFrame([(1, 11, 22, "A", "B", _at(1000))], "rank int, mmsi1 long, mmsi2 long, name1 string, name2 string, collision_time timestamp")
    track = [(399, 0.0, 1.0), (400, 350.0, 9.0), (500, 10.0, 10.0), (600, 511.0, 11.0), (700, 190.0, 12.0), (1000, 185.5, 12.5), (1001, 0.0, 30.0)]
    clean = spark.createDataFrame([(11, START + s, _at(s), sog, cog) for s, cog, sog in track], "mmsi long, epoch_s long, ts timestamp, sog double, cog double")
    a, b = ea.incident_manoeuvres(incidents, clean).orderBy("mmsi").collect()
    assert (a.n_pings, a.net_turn_deg, a.largest_turn_deg, a.turned_at, a.speed_change_kn, a.turned_more) == (5, 195.5, 180.0, _at(700), 3.5, True)
    assert (b.name, b.n_pings, b.net_turn_deg, b.turned_at, b.speed_change_kn, b.turned_more) == ("B", 0, None, None, None, False)


def _tracks(rows):
    """Track of every (second, latitude, longitude) of one id, looking at all tracks each time."""
    last, out = [], []
    for s, la, lo in rows:
        near = [(_km(la, lo, y, x), i) for i, (t, y, x) in enumerate(last) if s - t <= 1800 and _km(la, lo, y, x) <= 0.020578 * (s - t)]
        i = min(near)[1] if near else len(last)
        last[i:i + 1] = [(s, la, lo)]
        out.append(i + 1)
    return out


def test_vessels_that_share_an_id_are_told_apart(spark):
    rng = random.Random(3)
    rows, want = [], {}
    for mmsi, ships in ((1, 2), (2, 1), (3, 3)):
        seconds = sorted(rng.sample(range(0, 40000), 300)) + sorted(rng.sample(range(45000, 60000), 100))
        mine = []
        for s in seconds:
            ship = rng.randrange(ships)
            stray = 3.0 if rng.random() < 0.02 else 0.0
            mine.append((s, 55.0 + ship + stray, 14.0 + s * 1e-6))
        numbers = _tracks(mine)
        sizes = Counter(numbers)
        spans = defaultdict(list)
        for (s, _, _), n in zip(mine, numbers, strict=True):
            spans[n].append(s)
        big = [v for v in spans.values() if len(v) >= 20]
        shared = any(a is not b and a[0] <= b[-1] and b[0] <= a[-1] for a in big for b in big)
        for (s, la, lo), n in zip(mine, numbers, strict=True):
            rows.append((mmsi, START + s, _at(s), la, lo))
            want[mmsi, START + s] = (n, sizes[n], shared)
    got = shared_id_tracks(spark.createDataFrame(rows, "mmsi long, epoch_s long, ts timestamp, latitude double, longitude double")).collect()
    assert {(r.mmsi, r.epoch_s): (r.track_no, r.track_size, r.shared) for r in got} == want


def test_sequential_jump_rule_equals_a_plain_loop(spark):
    rng = random.Random(5)
    rows = [(m, s, 55.0 + s * 1e-5 + (2.0 if rng.random() < 0.1 else 0.0), 14.0) for m in (1, 2) for s in sorted(rng.sample(range(90000), 400))]
    want, last = set(), {}
    for m, s, la, lo in rows:
        if m not in last or _km(la, lo, *last[m][1:]) / (s - last[m][0]) <= 0.020578:
            want.add((m, START + s))
            last[m] = (s, la, lo)
    kind = "mmsi long, ts timestamp, latitude double, longitude double, sog double, cog double, name string"
    area = spark.createDataFrame([(m, _at(s), la, lo, 5.0, 5.0, "A") for m, s, la, lo in rows], kind)
    got = [(r.mmsi, r.epoch_s) for r in remove_gps_jumps_sequential(area).collect()]
    assert len(got) == len(want) and set(got) == want


def test_vessel_table_is_the_same_in_any_order_of_delivery(spark, odd, tmp_path):
    pings = read_table(spark, odd, "pings")
    whole = VesselTable(spark, str(tmp_path / "whole"))
    whole.merge(pings, 0)
    want = sorted(map(str, whole.vessels().collect()))
    parts = VesselTable(spark, str(tmp_path / "parts"))
    for batch_id, rest in enumerate((2, 0, 1)):
        parts.merge(pings.filter(F.pmod("file_id", F.lit(3)) == rest), batch_id)
    parts.merge(pings.filter(F.pmod("file_id", F.lit(3)) == 1), 2)
    assert sorted(map(str, parts.vessels().collect())) == want


def test_tracks_of_an_id_continue_over_batches():
    """Two made-up vessels take turns under one id; their reports come in two batches."""
    rows = pd.DataFrame({"epoch_s": range(0, 600, 60), "latitude": [55.0, 56.0] * 5, "longitude": 10.0})
    tracks = _NearestTracks(1800, 0.02)
    assert tracks.numbers(rows[:3]) + tracks.numbers(rows[3:]) == [1, 2] * 5
