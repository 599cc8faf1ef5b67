"""Smoothed and simplified voyages against plain computations over whole voyages."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from nearpass.operators.simplification import simplified_tracks
from nearpass.operators.smoothing import smoothed_tracks
from nearpass.operators.track_analytics import voyage_rows

R = 6371000.0


def _reports(spark, seed=4):
    """Made-up clean reports of a weaving vessel, one that reports twice, one that reports once, and one that lies still."""
    rng = np.random.default_rng(seed)
    start, rows = 1_762_000_000, []
    time = start + np.cumsum(rng.choice([1, 30, 31, 45, 600, 1800], 700, p=[0.05, 0.5, 0.2, 0.2, 0.04, 0.01]))
    course = np.cumsum(rng.normal(0, 0.15, 700))
    lat = 55 + np.cumsum(np.cos(course)) * 0.001 + rng.normal(0, 1e-4, 700)
    lon = 14 + np.cumsum(np.sin(course)) * 0.0017 + rng.normal(0, 1e-4, 700)
    rows += [(1, int(t), float(a), float(b)) for t, a, b in zip(time, lat, lon, strict=True)]
    rows += [(2, start, 55.0, 14.0), (2, start + 60, 55.01, 14.0), (3, start, 55.0, 14.0)]
    rows += [(4, start + 30 * i, 55.0, 14.0) for i in range(20)]
    full = [(m, t, dt.datetime.fromtimestamp(t, dt.timezone.utc), a, b) for m, t, a, b in rows]
    return spark.createDataFrame(full, "mmsi long, epoch_s long, ts timestamp, latitude double, longitude double")


def _plane(rows):
    lat, lon = np.array([r.latitude for r in rows]), np.array([r.longitude for r in rows])
    return np.column_stack([R * np.radians(lon) * np.cos(np.radians(lat[0])), R * np.radians(lat)])


@pytest.fixture(scope="module")
def voyages(spark):
    found = {}
    for r in voyage_rows(_reports(spark)).select("mmsi", "voyage_no", "ts", "epoch_s", "latitude", "longitude").orderBy("ts").collect():
        found.setdefault((r.mmsi, r.voyage_no), []).append(r)
    return found


@pytest.mark.parametrize("chunk_s", [600, 21600, 10**9])
def test_smoothing_equals_the_spline_of_the_whole_voyage(spark, voyages, chunk_s):
    got = {}
    for r in smoothed_tracks(voyage_rows(_reports(spark), chunk_s=chunk_s)).orderBy("ts").collect():
        got.setdefault((r.mmsi, r.voyage_no), []).append(r)
    assert {k: len(v) for k, v in got.items()} == {k: len(v) for k, v in voyages.items()}
    for key, rows in voyages.items():
        z = _plane(rows)
        want = z
        if len(rows) > 2:
            # natural cubic smoothing spline: second derivatives g solve (A + p Q'Q) g = Q'z
            h = np.diff([r.epoch_s for r in rows]).astype(float)
            n = len(rows)
            q, a = np.zeros((n, n - 2)), np.zeros((n - 2, n - 2))
            for j in range(n - 2):
                q[j : j + 3, j] = 1 / h[j], -1 / h[j] - 1 / h[j + 1], 1 / h[j + 1]
                a[j, j] = (h[j] + h[j + 1]) / 3
                if j:
                    a[j, j - 1] = a[j - 1, j] = h[j] / 6
            p = 100.0 * 10.0**2
            want = z - p * q @ np.linalg.solve(a + p * q.T @ q, q.T @ (z - z[0]))
        lat0 = np.radians(rows[0].latitude)
        smooth = np.array([[R * np.radians(r.smooth_lon) * np.cos(lat0), R * np.radians(r.smooth_lat)] for r in got[key]])
        assert np.abs(smooth - want).max() < 1e-3, key


def _off(p, a, b):
    d = b - a
    t = np.clip(((p - a) @ d) / (d @ d), 0, 1) if d @ d else np.zeros(len(p))
    return np.hypot(*(p - a - np.outer(t, d)).T)


@pytest.mark.parametrize("chunk_s", [600, 10**9])
def test_lines_stay_near_and_have_no_needless_point(spark, voyages, chunk_s):
    got = {(r.mmsi, r.voyage_no): r for r in simplified_tracks(voyage_rows(_reports(spark), chunk_s=chunk_s)).collect()}
    assert got.keys() == voyages.keys()
    for key, rows in voyages.items():
        line, z = got[key], _plane(rows)
        place = {(r.ts, r.latitude, r.longitude): i for i, r in enumerate(rows)}
        at = [place[tuple(p)] for p in line.points]
        assert line.n_pings == len(rows) and line.n_points == len(at) and at == sorted(set(at))
        assert at[0] == 0 and at[-1] == len(rows) - 1
        assert all(_off(z[a : b + 1], z[a], z[b]).max() <= 25.000001 for a, b in zip(at, at[1:]))
        assert all(_off(z[a + 1 : b], z[a], z[b]).max() > 24.999999 for a, b in zip(at, at[2:]))
    assert 5 < got[(1, 1)].n_points < 0.6 * got[(1, 1)].n_pings
