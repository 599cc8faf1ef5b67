"""Anchorages against a plain density clustering that compares all pairs of stops."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from nearpass.operators.anchorages import anchorages, convex_outline
from nearpass.operators.components import component_labels

START = dt.datetime(2025, 11, 1, tzinfo=dt.timezone.utc)
KIND = "mmsi long, start_ts timestamp, duration_s long, mean_lat double, mean_lon double"


def _stops(seed: int) -> list[tuple]:
    """Made-up stops: crowded quays about a radius apart, loose ones, some on the date line, at the pole and at one place."""
    rng = np.random.default_rng(seed)
    km = 1 / 111.19
    places = [(55.0 + i * 1.02 * km, 14.0, 0.02, 30) for i in range(4)] + [(55.2, 14 + i * 1.2 * km, 0.3, 6) for i in range(8)]
    places += [(55.5, 14.5, 3.0, 80), (10.0, 179.9999, 0.4, 12), (10.0, -179.9995, 0.4, 12), (89.999, 0.0, 0.2, 6), (-0.001, 20.0, 0.6, 12)]
    rows = []
    for lat, lon, spread, n in places:
        at_lat = np.clip(lat + rng.normal(0, spread * km, n), -90, 90)
        at_lon = lon + rng.normal(0, spread * km, n) / np.cos(np.radians(min(lat, 80)))
        rows += [(float(a), float((b + 180) % 360 - 180)) for a, b in zip(at_lat, at_lon, strict=True)]
    rows += [(56.0, 15.0)] * 5 + [(56.1, 15.0 + i / 1000) for i in range(5)] + [(57.0, 16.0)] * 3
    return [(i % 17, START + dt.timedelta(minutes=i // 3), 1800 + i, a, b) for i, (a, b) in enumerate(rows)]


def _plain(stops: list[tuple], radius_km: float = 1.0, min_stops: int = 4) -> dict:
    lat, lon = np.radians([s[3] for s in stops]), np.radians([s[4] for s in stops])
    h = np.sin((lat[:, None] - lat) / 2) ** 2 + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    km = 2 * 6371 * np.arcsin(np.sqrt(np.minimum(h, 1)))
    core = (km <= radius_km).sum(axis=1) >= min_stops
    group = [-1] * len(stops)
    for i in np.flatnonzero(core):
        if group[i] < 0:
            group[i], todo = int(i), [i]
            while todo:
                for j in np.flatnonzero(core & (km[todo.pop()] <= radius_km)):
                    if group[j] < 0:
                        group[j] = int(i)
                        todo.append(j)
    for i in np.flatnonzero(~core):
        if near := [(km[i, j], stops[j][1], stops[j][0], j) for j in np.flatnonzero(core & (km[i] <= radius_km))]:
            group[i] = group[min(near)[3]]
    out = {}
    for number in set(group) - {-1}:
        rows = [s for s, g in zip(stops, group, strict=True) if g == number]
        first = min((s[1], s[0]) for s in rows)
        out[first[1], first[0]] = (len(rows), len({s[0] for s in rows}), sum(s[2] for s in rows), np.mean([s[3] for s in rows]), np.mean([s[4] for s in rows]), rows)
    return out


@pytest.mark.parametrize("partitions", [1, 7])
def test_equals_plain_clustering(spark, partitions):
    stops = _stops(partitions)
    want = _plain(stops)
    got = anchorages(spark.createDataFrame(stops, KIND).repartition(partitions)).collect()
    assert len(got) == len(want) > 8
    for r in got:
        *numbers, lat, lon, rows = want[r.first_mmsi, r.first_start.replace(tzinfo=dt.timezone.utc)]
        assert [r.n_stops, r.n_vessels, r.stopped_s] == numbers
        assert (r.center_lat, r.center_lon) == pytest.approx((lat, lon), abs=1e-9)
        corners = [(p.latitude, p.longitude) for p in r.outline]
        assert corners[0] == min(corners) and len(set(corners)) == len(corners)
        assert set(corners) <= {s[3:] for s in rows}
        for (a, b), (c, d) in zip(corners, corners[1:] + corners[:1], strict=True):
            assert all((d - b) * (s[3] - a) - (c - a) * (s[4] - b) >= -1e-12 for s in rows)


def test_no_stops(spark):
    assert anchorages(spark.createDataFrame([], KIND)).count() == 0


def test_outline_of_points_on_one_line_has_two_ends():
    import pandas as pd

    assert convex_outline(pd.Series([1.0, 1.0, 1.0]), pd.Series([3.0, 2.0, 4.0])) == [(1.0, 2.0), (1.0, 4.0)]
    assert convex_outline(pd.Series([1.0, 1.0]), pd.Series([3.0, 3.0])) == [(1.0, 3.0)]
    assert convex_outline(pd.Series([0.0, 0.0, 2.0, 2.0, 1.0, 0.0]), pd.Series([0.0, 2.0, 0.0, 2.0, 1.0, 1.0])) == [(0.0, 0.0), (0.0, 2.0), (2.0, 2.0), (2.0, 0.0)]


def test_component_labels(spark):
    chain = [(i, i + 1) for i in range(40, 0, -1)] + [(100, 100), (203, 201), (203, 202), (5, None)]
    got = {r.node: r.label for r in component_labels(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 42)}, 100: 100, 201: 201, 202: 201, 203: 201}


def test_anchorages_of_reported_stops(spark, sf001):
    from nearpass.plans import queries

    stops = [(r.mmsi, r.start_ts.replace(tzinfo=dt.timezone.utc), r.duration_s, r.mean_lat, r.mean_lon) for r in queries.vessel_stops(spark, sf001).collect()]
    want = _plain(stops)
    got = queries.anchorages(spark, sf001).collect()
    assert {(r.first_mmsi, r.first_start.replace(tzinfo=dt.timezone.utc)): (r.n_stops, r.n_vessels, r.stopped_s) for r in got} == {k: v[:3] for k, v in want.items()}
    assert got
