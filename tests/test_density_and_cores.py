"""Adaptive density cells and encounter cores against plain recursive computations."""

from __future__ import annotations

import random

import pytest

from nearpass.operators.encounter_analytics import encounter_cores
from nearpass.operators.traffic import adaptive_density_cells


def _split(points, limit, deepest, level=0, south=-90.0, west=-180.0):
    """(level, south, west) -> number of points, by quartering a cell while it holds too many."""
    if not points:
        return {}
    if len(points) <= limit or level == deepest:
        return {(level, south, west): len(points)}
    height, width, out = 90 / 2**level, 180 / 2**level, {}
    for up in (0, 1):
        for right in (0, 1):
            a, b = south + up * height, west + right * width
            inside = [p for p in points if (p[0] >= south + height) == bool(up) and (p[1] >= west + width) == bool(right)]
            out |= _split(inside, limit, deepest, level + 1, a, b)
    return out


@pytest.mark.parametrize("limit", [3, 40, 10_000])
def test_cells_equal_recursive_quartering(spark, limit):
    rng = random.Random(limit)
    points = [(55 + rng.gauss(0, 0.2), 14 + rng.gauss(0, 0.3), rng.choice([None, 4.0])) for _ in range(600)]
    points += [(55.5, 14.5, 8.0)] * 60 + [(90.0, 180.0, 1.0), (-90.0, -180.0, 1.0), (0.0, 0.0, None)]
    rows = spark.createDataFrame(points, "latitude double, longitude double, sog double")
    got = adaptive_density_cells(rows, limit, max_level=16).collect()
    assert {(r.level, r.south, r.west): r.n_reports for r in got} == _split(points, limit, 16)
    assert all(r.reports_per_km2 > 0 and r.north > r.south and r.east > r.west for r in got)
    assert adaptive_density_cells(rows.limit(0), limit).count() == 0


def _peel(edges):
    """Core numbers by taking away the vessel with the fewest partners, one at a time."""
    around = {}
    for a, b in edges:
        around.setdefault(a, set()).add(b)
        around.setdefault(b, set()).add(a)
    out, k = {}, 0
    while around:
        v = min(around, key=lambda n: len(around[n]))
        k = max(k, len(around[v]))
        out[v] = k
        for n in around.pop(v):
            around[n].discard(v)
    return out


def test_cores_equal_peeling(spark):
    rng = random.Random(3)
    edges = {tuple(sorted(rng.sample(range(60), 2))) for _ in range(150)}
    edges |= {(a, b) for a in range(100, 107) for b in range(a + 1, 107)} | {(100, n) for n in range(200, 240)} | {(n, n + 1) for n in range(300, 330)}
    rows = [(a, b, 0.1) for a, b in edges] + [(0, 999, 0.5), (1, 998, None)]
    got = encounter_cores(spark.createDataFrame(rows, "mmsi_a long, mmsi_b long, min_dist double")).collect()
    assert {r.mmsi: r.core_number for r in got} == _peel(edges)
    assert {r.mmsi: r.n_partners for r in got} == {v: sum(v in e for e in edges) for v in {v for e in edges for v in e}}
