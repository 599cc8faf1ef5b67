"""Boundary cases of the column expressions and header handling."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from nearpass.functions.geo import course_difference, haversine_km, known_course, velocity_xy, web_mercator_xy
from nearpass.functions.rules import valid_mmsi
from nearpass.functions.text import contains_any, normalise_name, service_name, strip_padding
from nearpass.functions.timeparse import parse_report_time


def one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_haversine(spark):
    got = one(
        spark,
        haversine_km("a", "b", "c", "d"),
        "a double, b double, c double, d double",
        [(55.0, 14.0, 55.0, 14.0), (0.0, 0.0, 1.0, 0.0), (0.0, 0.0, 0.0, 180.0), (None, 0.0, 1.0, 1.0)],
    )
    assert got[0] == 0.0
    assert got[1] == pytest.approx(111.194927, abs=1e-6)
    assert got[2] == pytest.approx(20015.086796, abs=1e-6)
    assert got[3] is None


def test_course_rules(spark):
    got = one(spark, known_course("c"), "c double", [(359.9,), (359.95,), (360.0,), (511.0,), (None,), (0.0,)])
    assert got == [True, False, False, False, False, True]
    diffs = one(spark, course_difference("a", "b"), "a double, b double", [(350.0, 10.0), (0.0, 10.0), (90.0, 270.0)])
    assert diffs == pytest.approx([20.0, 10.0, 180.0])


def test_velocity_and_mercator(spark):
    vx, vy = velocity_xy(F.col("s"), F.col("c"))
    row = spark.createDataFrame([(10.0, 90.0)], "s double, c double").select(vx, vy).first()
    assert row[0] == pytest.approx(0.005144, abs=1e-6)
    assert row[1] == pytest.approx(0.0, abs=1e-12)
    x, y = web_mercator_xy(F.col("lon"), F.col("lat"))
    row = spark.createDataFrame([(180.0, 0.0)], "lon double, lat double").select(x, y).first()
    assert row[0] == pytest.approx(20037508.34, abs=0.01)
    assert row[1] == pytest.approx(0.0, abs=1e-6)


def test_report_time_layouts(spark):
    texts = [
        ("01/12/2021 00:00:00",), ("2025-11-10 09:53:14",), ("2025-11-23T07:40:45",), ("2025-11-23T07:40:45.235",),
        ("junk",), ("",), (None,), ("31/02/2025 10:00:00",), ("11/05/2025 08:00:00 PM",), ("2025-11-10 09:53:14.5",),
    ]
    got = one(spark, parse_report_time("t"), "t string", texts)
    assert got[0] == dt.datetime(2021, 12, 1)
    assert got[1] == dt.datetime(2025, 11, 10, 9, 53, 14)
    assert got[2] == dt.datetime(2025, 11, 23, 7, 40, 45)
    assert got[3] == dt.datetime(2025, 11, 23, 7, 40, 45, 235000)
    assert got[4:] == [None] * 6


def test_mmsi_rule(spark):
    ids = [(99999999,), (100000000,), (999999998,), (999999999,), (111111111,), (123456789,), (219000000,)]
    assert one(spark, valid_mmsi("m"), "m long", ids) == [False, True, True, False, False, False, True]


def test_name_rules(spark):
    names = [("TUG 7",), ("TUGELA",), ("Svitzer A",), ("PILOT 12",), ("CAESAR",), ("SARAH 4",), ("AURORA",)]
    service = one(spark, service_name("n", ("pilot", "danpilot", "svitzer", "loods", "lootsman"), ("tug",)), "n string", names)
    assert service == [True, False, True, True, False, False, False]
    rescue = one(spark, contains_any("n", ("rescue", "sar")), "n string", names)
    assert rescue == [False, False, False, False, True, True, False]


def test_name_cleaning(spark):
    rows = [("  ÆRØ  STAR@@ @",), ("@@@",), (None,), ("vessel   one",)]
    assert one(spark, strip_padding("n"), "n string", rows) == ["ÆRØ  STAR", None, None, "vessel   one"]
    assert one(spark, normalise_name("n"), "n string", rows) == ["ÆRØ STAR", None, None, "VESSEL ONE"]
