"""CSV files as they are delivered: patterns, folders and streams, each file by its own header."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest
from nearpass.plans.detector import collision_stages, stage_counts
from nearpass.streaming.ingest import ingest_deliveries, read_ingested

# Made-up reports: one file with names, one with its columns in another order and without names.
NAMED = "# Timestamp,MMSI,Latitude,Longitude,Name,SOG,COG,Type of mobile,Navigational status\n"
NAMED += "02/12/2025 10:00:00,219000001,55.1,14.2,BORA,10,90,Class A,Under way using engine\n"
NAMED += "02/12/2025 10:01:00,219000001,55.1,14.2001,,10,90,Class A,Under way using engine\n"
NAMELESS = "Longitude, MMSI ,Latitude,timestamp,cog,sog,navigational status,type of mobile\n"
NAMELESS += "14.3,219000002,55.2,2025-12-02 10:00:00,80,12,Under way using engine,Class A\nlost line\n"
ROWS = [(219000001, 55.1, 14.2, "BORA"), (219000001, 55.1, 14.2001, None), (219000002, 55.2, 14.3, "UNKNOWN")]


def _rows(reports):
    return [(r.mmsi, r.latitude, r.longitude, r.name) for r in reports.orderBy("mmsi", "longitude").collect() if r.mmsi]


def test_a_streamed_parquet_file_without_names_gets_the_default(spark, tmp_path):
    kind = "timestamp string, mmsi long, latitude double, longitude double"
    rows = [("2025-12-02 10:00:00", 219000001, 55.1, 14.2)]
    spark.createDataFrame(rows, kind).write.parquet(f"{tmp_path}/landing")
    spark.createDataFrame([(*rows[0], None)], kind + ", name string").write.mode("append").parquet(f"{tmp_path}/landing")
    ingest_deliveries(spark, f"{tmp_path}/landing", f"{tmp_path}/table", f"{tmp_path}/checkpoint", 10)
    assert sorted(str(r.name) for r in read_ingested(spark, f"{tmp_path}/table").collect()) == ["None", "UNKNOWN"]
