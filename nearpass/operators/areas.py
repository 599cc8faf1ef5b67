"""Geofencing against many watch areas at once.

Areas are circles with a validity period. Each area is indexed by the coarse
grid cells its circle touches; reports join on their own coarse cell, so a
report is only tested against the few areas near it. How the index is joined
is left to the optimizer, which broadcasts it only while it is small.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearpass.config import DEFAULT_PARAMS, DEFAULT_RULES, EARTH_RADIUS_KM, CleaningRules, DetectorParams
from nearpass.functions.geo import grid_cell, haversine_km
from nearpass.operators import encounters as enc
from nearpass.operators.filters import moving_reports
from nearpass.operators.sequence import with_neighbours

COARSE_DEG = 0.5


def _lon_margin(lat: Column, radius_km: Column) -> Column:
    """Longitude half-width, degrees, of a circle of `radius_km` centred at `lat` (180 near a pole)."""
    dlat = radius_km / F.lit(EARTH_RADIUS_KM)
    phi = F.radians(F.abs(lat))
    cos_prod = F.cos(phi) * F.cos(phi + dlat)
    s = F.sin(dlat / 2) / F.sqrt(F.greatest(cos_prod, F.lit(1e-300)))
    polar = (phi + dlat >= F.lit(math.pi / 2)) | (s >= 1)
    return F.when(polar, F.lit(180.0)).otherwise(F.degrees(2 * F.asin(F.least(s, F.lit(1.0)))) * (1 + 1e-9) + 1e-9)


def _cell_range(areas: DataFrame, coarse_deg: float) -> DataFrame:
    """Add the first and last coarse cell, north and east, that each area's circle can touch."""
    dlat = F.degrees(F.col("radius_km") / F.lit(EARTH_RADIUS_KM)) * (1 + 1e-9) + 1e-9
    dlon = _lon_margin(F.col("center_lat"), F.col("radius_km"))
    lon_lo = grid_cell(F.col("center_lon") - dlon, coarse_deg)
    return areas.withColumns({
        "_lat_lo": grid_cell(F.col("center_lat") - dlat, coarse_deg), "_lat_hi": grid_cell(F.col("center_lat") + dlat, coarse_deg),
        "_lon_lo": lon_lo, "_lon_hi": F.least(grid_cell(F.col("center_lon") + dlon, coarse_deg), lon_lo + F.lit(_around(coarse_deg) - 1)),
    })


def _around(coarse_deg: float) -> int:
    """Coarse cells around the globe."""
    return int(round(360 / coarse_deg))


def area_cells(areas: DataFrame, coarse_deg: float = COARSE_DEG) -> DataFrame:
    """One row per (area, coarse cell) the area's circle can touch."""
    n = _around(coarse_deg)
    return (
        _cell_range(areas, coarse_deg).withColumn("_clat", F.explode(F.sequence("_lat_lo", "_lat_hi")))
        .withColumn("_clon", F.explode(F.transform(F.sequence("_lon_lo", "_lon_hi"),
                                                   lambda c: F.pmod(c + F.lit(n // 2), F.lit(n)) - F.lit(n // 2))))
    )


def _touches(cell: Column, coarse_deg: float = COARSE_DEG) -> Column:
    """Whether a row of `area_cells` belongs to an area that also has this cell."""
    east = F.pmod(cell["_clon"] - F.col("_lon_lo"), F.lit(_around(coarse_deg)))
    return F.coalesce(cell["_clat"].between(F.col("_lat_lo"), F.col("_lat_hi")) & (east <= F.col("_lon_hi") - F.col("_lon_lo")), F.lit(False))


def _coarse(lat: Column, lon: Column, coarse_deg: float = COARSE_DEG) -> Column:
    n = _around(coarse_deg)
    return F.struct(
        grid_cell(lat, coarse_deg).alias("_clat"),
        (F.pmod(grid_cell(lon, coarse_deg) + F.lit(n // 2), F.lit(n)) - F.lit(n // 2)).alias("_clon"),
    )


def in_period(ts: Column) -> Column:
    return (ts >= F.col("valid_from")) & (F.col("valid_to").isNull() | (ts < F.col("valid_to")))


def with_areas(df: DataFrame, areas: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Rows joined to every area whose coarse cells hold the row's position (candidates only)."""
    index = area_cells(areas)
    keyed = df.withColumn("_cell", _coarse(F.col(lat), F.col(lon))).select("*", "_cell._clat", "_cell._clon").drop("_cell")
    return keyed.join(index, on=["_clat", "_clon"], how="inner").drop("_clat", "_clon")


def multi_area_pings(positions: DataFrame, areas: DataFrame) -> DataFrame:
    """Every position inside each area during the area's period; one row per area it lies in."""
    joined = with_areas(positions, areas)
    dist = haversine_km(F.col("center_lat"), F.col("center_lon"), F.col("latitude"), F.col("longitude"))
    joined = joined.withColumn("dist_to_center_km", dist).filter(
        (F.col("dist_to_center_km") <= F.col("radius_km")) & in_period(F.col("ts"))
    )
    return joined.select("area_id", "mmsi", "epoch_s", "ts", "latitude", "longitude", "dist_to_center_km")


def area_transitions(positions: DataFrame, areas: DataFrame, chunk_s: int = DEFAULT_PARAMS.chunk_s) -> DataFrame:
    """Each report near an area, with whether it and the vessel's previous report are inside.

    The previous report comes from the vessel's whole track (skew-safe
    neighbours); a report is a candidate for an area when it or its previous
    report lies in one of the area's cells. A report that reaches an area through
    both cells counts once, through its own, so candidates need no comparison with each other.
    Of reports of one vessel and second, and of rows of one area, only one counts.
    """
    df = positions.select("mmsi", "epoch_s", "ts", "latitude", "longitude")
    df = df.withColumn("_chunk", F.floor(F.col("epoch_s") / F.lit(chunk_s)).cast("bigint"))
    df = with_neighbours(df, ["mmsi"], "_chunk", ["epoch_s"], ["epoch_s", "ts", "latitude", "longitude"])
    df = df.filter(F.col("prev_epoch_s").isNull() | (F.col("prev_epoch_s") < F.col("epoch_s")))
    here = _coarse(F.col("latitude"), F.col("longitude"))
    before = F.when(F.col("prev_latitude").isNotNull(), _coarse(F.col("prev_latitude"), F.col("prev_longitude")))
    df = df.withColumn("_here", here)
    df = df.withColumn("_cell", F.explode(F.array_distinct(F.filter(F.array("_here", before), lambda c: c.isNotNull()))))
    df = df.select("*", "_cell._clat", "_cell._clon")
    index = area_cells(areas.dropDuplicates(["area_id"]))
    joined = df.join(index, on=["_clat", "_clon"], how="inner").filter((F.col("_cell") == F.col("_here")) | ~_touches(F.col("_here")))
    inside = haversine_km(F.col("center_lat"), F.col("center_lon"), F.col("latitude"), F.col("longitude")) <= F.col("radius_km")
    prev_inside = haversine_km(
        F.col("center_lat"), F.col("center_lon"), F.col("prev_latitude"), F.col("prev_longitude")
    ) <= F.col("radius_km")
    prev_in_period = F.col("prev_ts").isNotNull() & (F.col("prev_ts") >= F.col("valid_from"))
    return joined.filter(in_period(F.col("ts"))).select(
        "area_id", "mmsi", "epoch_s", "ts",
        F.coalesce(inside, F.lit(False)).alias("inside"),
        (prev_in_period & F.coalesce(prev_inside, F.lit(False))).alias("prev_inside"),
        prev_in_period.alias("has_prev"),
        (F.col("epoch_s") - F.col("prev_epoch_s")).alias("gap_s"),
    )


def area_entry_exit(transitions: DataFrame) -> DataFrame:
    """'enter' at an inside report after an outside one (or the first in the period); 'exit' the reverse."""
    event = F.when(F.col("inside"), F.lit("enter")).otherwise(F.lit("exit"))
    return transitions.filter(F.col("inside") != F.col("prev_inside")).select("area_id", "mmsi", "epoch_s", "ts", event.alias("event"))


def area_dwell_time(transitions: DataFrame, max_gap_s: int = 1800) -> DataFrame:
    """Visits and time inside per (area, vessel), counting gaps up to max_gap_s between inside reports."""
    inside = transitions.filter(F.col("inside"))
    counted = F.when(F.col("prev_inside") & (F.col("gap_s") <= max_gap_s), F.col("gap_s")).otherwise(F.lit(0))
    return inside.groupBy("area_id", "mmsi").agg(
        F.count_if(~F.col("prev_inside")).alias("n_visits"),
        F.sum(counted).cast("bigint").alias("dwell_s"),
        F.min("ts").alias("first_inside"),
        F.max("ts").alias("last_inside"),
    )


def area_reports(pings: DataFrame, areas: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """The detector's first stage once per area: its own circle and period instead of the study circle."""
    moving = moving_reports(pings, rules)
    joined = with_areas(moving, areas)
    dist = haversine_km(F.col("center_lat"), F.col("center_lon"), F.col("latitude"), F.col("longitude"))
    kept = joined.filter((dist <= F.col("radius_km")) & in_period(F.col("ts")))
    return kept.select("area_id", *moving.columns)


def area_collisions(
    pings: DataFrame,
    areas: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    params: DetectorParams = DEFAULT_PARAMS,
) -> DataFrame:
    """The collision detector run independently for every area, all areas in one job."""
    from nearpass.plans.detector import stages_from_area

    st = stages_from_area(pings, area_reports(pings, areas, rules), rules, params, scope=["area_id"])
    top = enc.top_incidents_per(st.qualified, ["area_id"], 1)
    return top.select(
        "area_id", "mmsi1", "mmsi2", "name1", "name2", "collision_time", "lat", "lon", "distance_km",
        "confidence_hits", "time_span_s", "collision_score",
    )
