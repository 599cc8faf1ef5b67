"""Right of way, aftermath and recall on encounters worked out by hand; all vessels are made up."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from nearpass.operators import recall
from nearpass.operators.incident_review import incident_aftermath, incident_right_of_way
from nearpass.operators.proximity import indexed_pings, proximity_pairs
from nearpass.operators.recall import detector_recall

C = 1_762_000_020
UTC = dt.timezone.utc


def _incidents(spark, n):
    rows = [(i, 2 * i, 2 * i + 1, f"A{i}", f"B{i}", dt.datetime.fromtimestamp(C + 0.7, UTC)) for i in range(1, n + 1)]
    return spark.createDataFrame(rows, "rank int, mmsi1 long, mmsi2 long, name1 string, name2 string, collision_time timestamp")


#: Place of vessel 2 from vessel 1 (north, east), both courses, and who gives way in what kind of encounter.
MEETINGS = [
    ((0.01, 0.0), 0.0, 180.0, "head_on", None),
    ((0.01, 0.02), 0.0, 270.0, "crossing", 1),
    ((0.01, -0.02), 0.0, 90.0, "crossing", 2),
    ((0.01, 0.0), 0.0, 0.0, "overtaking", 1),
    ((-0.01, 0.0), 0.0, 5.0, "overtaking", 2),
    ((-0.01, 0.0), 0.0, 180.0, "unclear", None),
]


def test_right_of_way(spark):
    rows = []
    for i, ((north, east), cog1, cog2, *_) in enumerate(MEETINGS, start=1):
        for epoch, known, shift in ((C - 601, True, 1.0), (C - 300, False, 1.0), (C - 240, True, 0.0), (C, True, 1.0)):
            ts = dt.datetime.fromtimestamp(epoch, UTC)
            rows += [(2 * i, epoch, ts, 55.0, 14.0, cog1, known, epoch // 30), (2 * i + 1, epoch, ts, 55.0 + north + shift, 14.0 + east, cog2, True, epoch // 30)]
    kind = "mmsi long, epoch_s long, ts timestamp, latitude double, longitude double, cog double, cog_known boolean, time_bucket long"
    got = incident_right_of_way(_incidents(spark, len(MEETINGS) + 1), spark.createDataFrame(rows, kind)).orderBy("rank").collect()
    for r, (_, _, _, encounter, gives_way) in zip(got, MEETINGS):
        assert (r.encounter_type, r.give_way_mmsi) == (encounter, gives_way and 2 * r.rank + gives_way - 1)
        assert r.seen_at.timestamp() == C - 240 or r.seen_at.replace(tzinfo=UTC).timestamp() == C - 240
    assert got[1].bearing1_deg == pytest.approx(math.degrees(math.atan2(0.02 * math.cos(math.radians(55.005)), 0.01)))
    assert got[-1].encounter_type == "unclear" and got[-1].seen_at is None and got[-1].bearing1_deg is None


def test_aftermath(spark):
    """The first vessel slows, stops and is heard again much later; the second is never heard after the incident."""
    first = [(C - 601, 50.0), (C - 600, 12.0), (C, 10.0), (C + 1, 102.3), (C + 60, 4.0), (C + 120, 0.2), (C + 600, 0.0), (C + 9000, 0.0)]
    rows = [(2, e, dt.datetime.fromtimestamp(e, UTC), s) for e, s in first] + [(3, C - 5, dt.datetime.fromtimestamp(C - 5, UTC), None)]
    positions = spark.createDataFrame(rows, "mmsi long, epoch_s long, ts timestamp, sog double")
    got = incident_aftermath(_incidents(spark, 1), positions).withColumns({c: F.unix_seconds(c) for c in ("stopped_at", "last_heard")})
    a, b = got.orderBy("mmsi").collect()
    assert tuple(a) == (1, 2, "A1", 4, 11.0, pytest.approx(4.2 / 3), C + 120, C + 600, 8400)
    assert tuple(b) == (1, 3, "B1", 0, None, None, None, C - 5, None)


def test_recall_falls_with_distance(spark):
    """Two straight voyages, of which one is too short to plant a vessel beside."""
    rows = []
    for mmsi, n in ((219000001, 80), (219000002, 30)):
        for i in range(n):
            epoch = C + 30 * i
            rows.append((mmsi, epoch, dt.datetime.fromtimestamp(epoch, UTC), 55.0 + i * 30 * 10 * 1.852 / 3600 / 111.195, 14.0 + (mmsi % 10), 10.0, 0.0, "A"))
    clean = spark.createDataFrame(rows, "mmsi long, epoch_s long, ts timestamp, latitude double, longitude double, sog double, cog double, name string")
    got = {(r.angle_deg, r.miss_m): r for r in detector_recall(indexed_pings(clean), (0, 90), (0, 100, 5000)).collect()}
    assert len(got) == 6 and all(r.n_planted == 1 for r in got.values())
    assert (got[90, 0].n_seen, got[90, 0].n_qualified, got[90, 0].recall) == (1, 1, 1.0)
    # the same course all the way is company, not a collision
    assert (got[0, 100].n_seen, got[0, 100].n_qualified) == (1, 0)
    assert (got[90, 5000].n_seen, got[90, 5000].recall) == (0, 0.0)
    assert detector_recall(indexed_pings(clean.limit(0))).count() == 0


def test_planted_vessels_are_dealt_out_only_as_the_second_of_a_pair(spark, monkeypatch):
    """A made-up voyage; its planted vessels are many more rows than it, so they are neither copied nor broadcast."""
    rows = [(219000001, C + 30 * i, dt.datetime.fromtimestamp(C + 30 * i, UTC), 55.0 + i / 1000, 14.0, 10.0, 0.0, "A") for i in range(80)]
    clean = spark.createDataFrame(rows, "mmsi long, epoch_s long, ts timestamp, latitude double, longitude double, sog double, cog double, name string")
    sides = []

    def pairs(indexed, *rest, others):
        found = proximity_pairs(indexed, *rest, others=others)
        sides.append((indexed, others, found._jdf.queryExecution().executedPlan().toString()))
        return found

    monkeypatch.setattr(recall, "proximity_pairs", pairs)
    detector_recall(indexed_pings(clean), (90,), (0,))
    [(voyages, planted, plan)] = sides
    assert {r.mmsi for r in voyages.collect()} == {219000001} and {r.mmsi for r in planted.collect()} == {recall.PLANTED_ID}
    assert "SortMergeJoin [vessel" in plan
