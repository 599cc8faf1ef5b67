"""Per-vessel analyses of tracks: daily summaries, voyages, polylines, turns,
reception gaps, reporting intervals and stops.

All of them need each report's predecessor along the vessel's track; they
use the chunked `with_neighbours`, and numbered runs (voyages, stops) use
`run_numbers`, so no vessel's whole history has to fit in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearpass.config import DEFAULT_PARAMS, DEFAULT_RULES, EARTH_RADIUS_KM
from nearpass.functions.geo import course_difference, haversine_km, known_course
from nearpass.operators.sequence import run_numbers, with_neighbours
from nearpass.session import materialize

CHUNK = "_chunk"


def _chunked(df: DataFrame, chunk_s: int) -> DataFrame:
    return df.withColumn(CHUNK, F.floor(F.col("epoch_s") / F.lit(chunk_s)).cast("bigint"))


def vessel_daily_summary(clean: DataFrame, chunk_s: int = DEFAULT_PARAMS.chunk_s) -> DataFrame:
    """Per vessel and UTC day: reports, time range, distance sailed (within the day) and speeds."""
    df = _chunked(clean.withColumn("day", F.to_date("ts")), chunk_s)
    df = with_neighbours(df, ["mmsi", "day"], CHUNK, ["ts"], ["latitude", "longitude"])
    step = haversine_km("prev_latitude", "prev_longitude", "latitude", "longitude")
    return df.groupBy("mmsi", "day").agg(
        F.count(F.lit(1)).alias("n_pings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.coalesce(F.sum(step), F.lit(0.0)).alias("track_km"),
        F.max("sog").alias("max_sog"),
        F.avg("sog").alias("mean_sog"),
    )


def voyage_rows(clean: DataFrame, max_gap_s: int = 1800, chunk_s: int = DEFAULT_PARAMS.chunk_s) -> DataFrame:
    """Clean reports numbered by voyage: a new voyage after a gap longer than max_gap_s."""
    df = _chunked(clean, chunk_s)
    df = with_neighbours(df, ["mmsi"], CHUNK, ["ts"], ["epoch_s", "latitude", "longitude"])
    start = F.col("prev_epoch_s").isNull() | ((F.col("epoch_s") - F.col("prev_epoch_s")) > max_gap_s)
    df = df.withColumn("_start", start).withColumn(
        "_step_km",
        F.when(~F.col("_start"), haversine_km("prev_latitude", "prev_longitude", "latitude", "longitude")).otherwise(0.0),
    )
    return run_numbers(df, ["mmsi"], CHUNK, ["ts"], "_start", "voyage_no")


def voyage_segments(voyages: DataFrame) -> DataFrame:
    """One row per voyage: time range, reports, distance, first and last position."""
    agg = voyages.groupBy("mmsi", "voyage_no").agg(
        F.min(F.struct("ts", "latitude", "longitude")).alias("_first"),
        F.max(F.struct("ts", "latitude", "longitude")).alias("_last"),
        F.count(F.lit(1)).alias("n_pings"),
        F.sum("_step_km").alias("track_km"),
    )
    return agg.select(
        "mmsi", "voyage_no",
        F.col("_first.ts").alias("start_ts"), F.col("_last.ts").alias("end_ts"),
        "n_pings", "track_km",
        F.col("_first.latitude").alias("start_lat"), F.col("_first.longitude").alias("start_lon"),
        F.col("_last.latitude").alias("end_lat"), F.col("_last.longitude").alias("end_lon"),
    )


def track_polylines(voyages: DataFrame) -> DataFrame:
    """Each voyage as one ordered list of (ts, latitude, longitude).

    Points are gathered and sorted per (voyage, time chunk) in parallel; the
    final step only concatenates the already-sorted pieces of a voyage.
    """
    point = F.struct("ts", "latitude", "longitude")
    pieces = voyages.groupBy("mmsi", "voyage_no", CHUNK).agg(F.array_sort(F.collect_list(point)).alias("_pts"))
    whole = pieces.groupBy("mmsi", "voyage_no").agg(
        F.array_sort(F.collect_list(F.struct(F.col(CHUNK).alias("c"), F.col("_pts").alias("p")))).alias("_parts")
    )
    points = F.flatten(F.transform("_parts", lambda x: x["p"]))
    return whole.select("mmsi", "voyage_no", F.size(points).cast("int").alias("n_points"), points.alias("points"))


def course_change_events(
    clean: DataFrame, min_turn_deg: float = 45.0, max_gap_s: int = 120, chunk_s: int = DEFAULT_PARAMS.chunk_s
) -> DataFrame:
    """Consecutive reports whose known courses differ by more than min_turn_deg within max_gap_s."""
    df = with_neighbours(_chunked(clean, chunk_s), ["mmsi"], CHUNK, ["ts"], ["epoch_s", "cog"])
    turn = course_difference("prev_cog", "cog")
    cond = (
        known_course("prev_cog") & known_course("cog")
        & ((F.col("epoch_s") - F.col("prev_epoch_s")) <= max_gap_s)
        & (turn > min_turn_deg)
    )
    return df.filter(F.coalesce(cond, F.lit(False))).select(
        "mmsi", "ts", "prev_cog", "cog", turn.alias("turn_deg")
    )


def reception_gaps(positions: DataFrame, min_gap_s: int = 600, chunk_s: int = DEFAULT_PARAMS.chunk_s) -> DataFrame:
    """Periods longer than min_gap_s between consecutive reports of a transponder."""
    df = with_neighbours(_chunked(positions, chunk_s), ["mmsi"], CHUNK, ["epoch_s"], ["epoch_s", "ts", "latitude", "longitude"])
    gap = F.col("epoch_s") - F.col("prev_epoch_s")
    return df.filter(gap > min_gap_s).select(
        "mmsi",
        F.col("prev_ts").alias("gap_start"),
        F.col("ts").alias("gap_end"),
        gap.alias("gap_s"),
        haversine_km("prev_latitude", "prev_longitude", "latitude", "longitude").alias("gap_km"),
    )


def ping_interval_stats(positions: DataFrame, chunk_s: int = DEFAULT_PARAMS.chunk_s) -> DataFrame:
    """Per vessel: reports, intervals, median and 90th-percentile interval (by rank), longest interval.

    Intervals are counted per (vessel, value) first, so the rank search runs
    over distinct interval values, not over every report of a busy vessel.
    """
    df = with_neighbours(_chunked(positions, chunk_s), ["mmsi"], CHUNK, ["epoch_s"], ["epoch_s"])
    iv = df.filter(F.col("prev_epoch_s").isNotNull()).select(
        "mmsi", (F.col("epoch_s") - F.col("prev_epoch_s")).alias("iv")
    )
    counts = iv.groupBy("mmsi", "iv").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("mmsi").orderBy("iv").rowsBetween(Window.unboundedPreceding, 0)
    wall = Window.partitionBy("mmsi")
    cum = counts.withColumn("_cum", F.sum("_n").over(w)).withColumn("_tot", F.sum("_n").over(wall))
    # Ranks ceil(n/2) and ceil(9n/10), in exact integer arithmetic.
    k50 = F.floor((F.col("_tot") + 1) / 2)
    k90 = F.floor((F.col("_tot") * 9 + 9) / 10)
    stats = cum.groupBy("mmsi").agg(
        F.first("_tot").alias("n_intervals"),
        F.min(F.when(F.col("_cum") >= k50, F.col("iv"))).alias("median_s"),
        F.min(F.when(F.col("_cum") >= k90, F.col("iv"))).alias("p90_s"),
        F.max("iv").alias("max_s"),
    )
    return stats.select(
        "mmsi",
        (F.col("n_intervals") + 1).cast("bigint").alias("n_reports"),
        F.col("n_intervals").cast("bigint").alias("n_intervals"),
        F.col("median_s").cast("bigint"),
        F.col("p90_s").cast("bigint"),
        F.col("max_s").cast("bigint"),
    )


def vessel_stops(
    positions: DataFrame,
    max_sog: float = 0.5,
    max_gap_s: int = 1800,
    min_duration_s: int = 1800,
    chunk_s: int = DEFAULT_PARAMS.chunk_s,
) -> DataFrame:
    """Stationary periods of Class A vessels: runs of reports slower than max_sog, lasting min_duration_s."""
    df = _chunked(positions.filter(F.col("type_of_mobile") == "Class A"), chunk_s)
    df = df.withColumn("_still", F.coalesce(F.col("sog") < max_sog, F.lit(False)))
    df = with_neighbours(df, ["mmsi"], CHUNK, ["epoch_s"], ["epoch_s", "_still"])
    start = F.col("_still") & (
        F.col("prev_epoch_s").isNull()
        | ~F.col("prev__still")
        | ((F.col("epoch_s") - F.col("prev_epoch_s")) > max_gap_s)
    )
    still = df.withColumn("_start", start).filter(F.col("_still"))
    runs = run_numbers(still, ["mmsi"], CHUNK, ["epoch_s"], "_start", "_stop")
    agg = runs.groupBy("mmsi", "_stop").agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        (F.max("epoch_s") - F.min("epoch_s")).alias("duration_s"),
        F.count(F.lit(1)).alias("n_reports"),
        F.avg("latitude").alias("mean_lat"),
        F.avg("longitude").alias("mean_lon"),
    )
    return agg.filter(F.col("duration_s") >= min_duration_s).select(
        "mmsi", "start_ts", "end_ts", F.col("duration_s").cast("bigint"), "n_reports", "mean_lat", "mean_lon"
    )


def shared_id_tracks(
    positions: DataFrame, max_gap_s: int = 1800, max_speed_km_s: float = DEFAULT_RULES.max_jump_speed_km_s, min_pings: int = 20
) -> DataFrame:
    """Split each vessel id's reports into the tracks of the vessels that use it at once.

    A report continues the nearest track that it can reach in time, else it opens a
    new one. `shared` marks ids with two tracks of at least `min_pings` reports that
    overlap in time, so that a few stray positions do not count as a vessel.
    `positions` has one row per id and second.

    The rule is sequential, but no track outlives a silence of `max_gap_s`, so an id's
    reports between two silences are handled by themselves. They come in order and
    in batches, so that a long stretch is never in memory as a whole.
    """
    df = _chunked(positions, DEFAULT_PARAMS.chunk_s).select("mmsi", CHUNK, "epoch_s", "ts", "latitude", "longitude")
    df = with_neighbours(df, ["mmsi"], CHUNK, ["epoch_s"], ["epoch_s"])
    df = df.withColumn("_start", F.col("prev_epoch_s").isNull() | (F.col("epoch_s") - F.col("prev_epoch_s") > max_gap_s))
    df = run_numbers(df, ["mmsi"], CHUNK, ["epoch_s"], "_start", "_stretch").drop("_start", "prev_epoch_s", CHUNK)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tracks = _NearestTracks(max_gap_s, max_speed_km_s)
        for rows in batches:
            yield rows.assign(track_no=tracks.numbers(rows))

    kind = "mmsi long, epoch_s long, ts timestamp, latitude double, longitude double, _stretch int, track_no int"
    # Stored: the tracks are needed for their sizes and for the rows.
    stretch = ["mmsi", "_stretch"]
    in_order = df.repartition(*stretch).sortWithinPartitions(*stretch, "epoch_s")
    rows = materialize(in_order.groupBy(*stretch).applyInPandas(assign, kind))
    tracks = rows.groupBy("mmsi", "_stretch", "track_no").agg(
        F.count(F.lit(1)).alias("track_size"), F.min("epoch_s").alias("_first"), F.max("epoch_s").alias("_last")
    )
    stretches = tracks.groupBy("mmsi", "_stretch").agg(F.max("track_no").alias("_n"))
    earlier = Window.partitionBy("mmsi").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.select("mmsi", "_stretch", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    # Tracks of different stretches never overlap, so it is enough to look back within one.
    back = Window.partitionBy("mmsi", "_stretch").orderBy("_first", "track_no").rowsBetween(Window.unboundedPreceding, -1)
    overlap = tracks.filter(F.col("track_size") >= min_pings).withColumn("_overlaps", F.col("_first") <= F.max("_last").over(back))
    shared = overlap.filter("_overlaps").select("mmsi", F.lit(True).alias("shared")).distinct()
    df = rows.join(tracks.drop("_first", "_last"), ["mmsi", "_stretch", "track_no"]).join(stretches, ["mmsi", "_stretch"]).join(shared, "mmsi", "left")
    return df.select(
        "mmsi", "epoch_s", "ts", "latitude", "longitude", (F.col("_before") + F.col("track_no")).cast("int").alias("track_no"),
        "track_size", F.coalesce("shared", F.lit(False)).alias("shared"),
    )


class _NearestTracks:
    """Numbers the reports of one stretch, which come batch by batch in time order, by track.

    Tracks are numbered from 1 as they open.
    """

    def __init__(self, max_gap_s: int, max_speed_km_s: float):
        self.max_gap_s, self.max_speed_km_s = max_gap_s, max_speed_km_s
        self.live: dict[int, tuple[int, float, float]] = {}
        self.opened = 0

    def numbers(self, rows: pd.DataFrame) -> list[int]:
        """Track number of each row."""
        numbers = []
        for now, lat, lon in zip(rows["epoch_s"], np.radians(rows["latitude"]), np.radians(rows["longitude"]), strict=True):
            self.live = {k: last for k, last in self.live.items() if now - last[0] <= self.max_gap_s}
            reachable = []
            for number, (then, lat0, lon0) in self.live.items():
                h = math.sin((lat - lat0) / 2) ** 2 + math.cos(lat0) * math.cos(lat) * math.sin((lon - lon0) / 2) ** 2
                km = 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))
                if km <= self.max_speed_km_s * (now - then):
                    reachable.append((km, number))
            if not reachable:
                self.opened += 1
            number = min(reachable)[1] if reachable else self.opened
            self.live[number] = (now, lat, lon)
            numbers.append(number)
        return numbers
