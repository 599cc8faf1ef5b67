"""Encounter analytics without reference SQL, checked against plain Python computations."""

from __future__ import annotations

import math

from nearpass.operators import encounter_analytics as ea
from nearpass.plans import detector
from nearpass.session import read_table


def _hav(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(h, 1.0)))


def test_graph_components_equal_union_find(spark, sf001):
    st = detector.collision_stages(read_table(spark, sf001, "pings"))
    edges = [(r["mmsi_a"], r["mmsi_b"]) for r in st.summary.filter("min_dist <= 0.15").collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for v in list(parent):
        members.setdefault(find(v), []).append(v)
    got = {r["mmsi"]: r for r in ea.encounter_graph_components(st.summary).collect()}
    assert set(got) == set(parent)
    for root, vs in members.items():
        n_edges = sum(1 for a, b in edges if find(a) == root)
        for v in vs:
            assert got[v]["component_id"] == min(vs)
            assert got[v]["component_size"] == len(vs)
            assert got[v]["n_edges"] == n_edges


def test_aligned_distance_equals_direct_lookup(spark, sf001):
    st = detector.collision_stages(read_table(spark, sf001, "pings"))
    tracks = {}
    for r in st.indexed.select("mmsi", "ts", "latitude", "longitude").collect():
        tracks.setdefault(r["mmsi"], []).append((r["ts"], r["latitude"], r["longitude"]))
    got = {(r["mmsi_a"], r["mmsi_b"], r["epoch_a"]): r["aligned_dist_km"]
           for r in ea.aligned_pair_distance(st.signals, st.indexed).collect()}
    rows = st.signals.select("mmsi_a", "mmsi_b", "epoch_a", "ts_a", "lat_a", "lon_a").collect()
    assert rows and len(got) == len(rows)
    for r in rows:
        pts = tracks[r["mmsi_b"]]
        before = max((p for p in pts if p[0] <= r["ts_a"]), default=None, key=lambda p: p[0])
        after = min((p for p in pts if p[0] >= r["ts_a"]), default=None, key=lambda p: p[0])
        if before and before[0] == r["ts_a"]:
            pos = before[1:]
        elif after and after[0] == r["ts_a"]:
            pos = after[1:]
        elif before and after and (after[0] - before[0]).total_seconds() <= 120:
            f = (r["ts_a"] - before[0]) / (after[0] - before[0])
            pos = (before[1] + (after[1] - before[1]) * f, before[2] + (after[2] - before[2]) * f)
        else:
            pos = None
        want = None if pos is None else _hav(r["lat_a"], r["lon_a"], pos[0], pos[1])
        value = got[(r["mmsi_a"], r["mmsi_b"], r["epoch_a"])]
        assert (value is None) == (want is None)
        if want is not None:
            assert math.isclose(value, want, rel_tol=1e-9, abs_tol=1e-9)
