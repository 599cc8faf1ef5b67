"""Tracks of the vessels around each incident, and what a map of them needs.

A caller that wants only the best incidents says how many: that list is cut to so many rows and
broadcast. All incidents together have no bound, so the optimizer chooses how to join them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearpass.functions.geo import web_mercator_xy

TRAJECTORY_COLUMNS = ["rank", "mmsi", "ts", "latitude", "longitude", "sog", "cog", "name"]


def best_incidents(incidents: DataFrame, top: int | None) -> DataFrame:
    """The `top` first incidents, at most so many rows and thus fit to broadcast; None takes all, without a hint."""
    return incidents if top is None else F.broadcast(incidents.filter(F.col("rank") <= top).limit(top))


def incident_trajectories(clean: DataFrame, incidents: DataFrame, half_window_s: int = 600, top: int | None = None) -> DataFrame:
    """Clean reports of both vessels within ±half_window_s of each incident (inclusive), or of the `top` first ones."""
    sides = best_incidents(incidents, top).select(
        "rank",
        F.explode(F.array("mmsi1", "mmsi2")).alias("mmsi"),
        F.unix_seconds("collision_time").alias("_c"),
    )
    joined = clean.join(sides, on="mmsi", how="inner").filter(
        F.col("epoch_s").between(F.col("_c") - half_window_s, F.col("_c") + half_window_s)
    )
    return joined.select(*TRAJECTORY_COLUMNS).orderBy("rank", "mmsi", "ts")


def trajectory_phases(trajectories: DataFrame, incidents: DataFrame, top: int | None = None) -> DataFrame:
    """Label each point `approach` (at or before the incident time) or `departure`."""
    times = best_incidents(incidents, top).select("rank", "collision_time")
    joined = trajectories.join(times, on="rank", how="inner")
    phase = F.when(F.col("ts") <= F.col("collision_time"), F.lit("approach")).otherwise(F.lit("departure"))
    return joined.select(*TRAJECTORY_COLUMNS, phase.alias("phase")).orderBy("rank", "mmsi", "ts")


def trajectory_endpoints(phases: DataFrame) -> DataFrame:
    """First point of each vessel's approach and last point of its departure."""
    agg = phases.groupBy("rank", "mmsi", "phase").agg(
        F.min(F.struct("ts", "latitude", "longitude")).alias("first"),
        F.max(F.struct("ts", "latitude", "longitude")).alias("last"),
    )
    pick = F.when(F.col("phase") == "approach", F.col("first")).otherwise(F.col("last"))
    return agg.select(
        "rank", "mmsi", "phase",
        pick["ts"].alias("ts"), pick["latitude"].alias("latitude"), pick["longitude"].alias("longitude"),
    )


def trajectory_extent(trajectories: DataFrame, incidents: DataFrame) -> DataFrame:
    """Bounding box of both tracks and the incident point, one row per incident."""
    points = trajectories.select("rank", "latitude", "longitude").unionByName(
        incidents.select("rank", F.col("lat").alias("latitude"), F.col("lon").alias("longitude"))
    )
    return points.groupBy("rank").agg(
        F.min("latitude").alias("min_lat"),
        F.max("latitude").alias("max_lat"),
        F.min("longitude").alias("min_lon"),
        F.max("longitude").alias("max_lon"),
    )


def web_mercator_tracks(trajectories: DataFrame) -> DataFrame:
    """Trajectory points in spherical Web Mercator metres (EPSG:3857)."""
    x, y = web_mercator_xy("longitude", "latitude")
    return trajectories.select("rank", "mmsi", "ts", x.alias("x_m"), y.alias("y_m"))
