"""Traffic density over the general position table: per cell and hour, the
busiest cells, and approximate versions (distinct counts, quantiles, heavy
hitters) whose memory does not grow with the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearpass.config import EARTH_RADIUS_KM
from nearpass.functions.geo import grid_cell
from nearpass.session import materialize


def with_cells(positions: DataFrame, cell_deg: float = 0.02) -> DataFrame:
    return positions.withColumn("lat_cell", grid_cell("latitude", cell_deg)).withColumn(
        "lon_cell", grid_cell("longitude", cell_deg)
    )


def cell_hourly_traffic(positions: DataFrame, cell_deg: float = 0.02) -> DataFrame:
    """Reports, distinct vessels and moving reports per grid cell and UTC hour.

    Distinct vessels are counted by first grouping (cell, hour, vessel), which
    aggregates map-side; a harbour cell full of reports then ships one row
    per vessel rather than every report.
    """
    df = with_cells(positions, cell_deg).withColumn("hour", F.date_trunc("hour", "ts"))
    per_vessel = df.groupBy("lat_cell", "lon_cell", "hour", "mmsi").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("sog") >= 1).alias("_m")
    )
    return per_vessel.groupBy("lat_cell", "lon_cell", "hour").agg(
        F.sum("_n").cast("bigint").alias("n_reports"),
        F.count(F.lit(1)).alias("n_vessels"),
        F.sum("_m").cast("bigint").alias("n_moving"),
    )


def hot_cells_top_k(positions: DataFrame, k: int = 20, cell_deg: float = 0.02) -> DataFrame:
    """The k cells with the most distinct vessels over the whole table."""
    from nearpass.operators.encounters import top_by

    per_vessel = with_cells(positions, cell_deg).groupBy("lat_cell", "lon_cell", "mmsi").agg(
        F.count(F.lit(1)).alias("_n")
    )
    cells = per_vessel.groupBy("lat_cell", "lon_cell").agg(
        F.count(F.lit(1)).alias("n_vessels"), F.sum("_n").cast("bigint").alias("n_reports")
    )
    order = [F.col("n_vessels").desc(), F.col("n_reports").desc(), F.col("lat_cell").asc(), F.col("lon_cell").asc()]
    return top_by(cells, order, k).select("rank", "lat_cell", "lon_cell", "n_vessels", "n_reports").orderBy("rank")


def approx_distinct_vessels_per_cell(positions: DataFrame, cell_deg: float = 0.02, rsd: float = 0.01) -> DataFrame:
    """Per cell and day: HyperLogLog estimate of distinct vessels, with relative error `rsd`, and exact report count.

    The sketch starts as a short list and has an upper size. Most cells see few vessels a
    day, so all their sketches together stay small.
    """
    registers = max(4, math.ceil(2 * math.log2(1.04 / rsd)))  # as a power of two; the error is 1.04 / sqrt(registers)
    df = with_cells(positions, cell_deg).withColumn("day", F.to_date("ts"))
    return df.groupBy("lat_cell", "lon_cell", "day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("mmsi", registers)).cast("bigint").alias("est_vessels"),
        F.count(F.lit(1)).alias("n_reports"),
    )


def approx_speed_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per UTC day: approximate median, 90th and 99th percentile of speed (bounded-size summaries)."""
    df = clean.filter(F.col("sog").isNotNull()).withColumn("day", F.to_date("ts"))
    agg = df.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_pings"),
        F.percentile_approx("sog", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "day", "n_pings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_hot_cells(
    positions: DataFrame, share: float = 0.01, error: float = 0.001, cell_deg: float = 0.02
) -> DataFrame:
    """Cells holding at least `share` of all reports, from one pass of a frequent-items sketch.

    With 8/error tracked cells an estimate is off by less than error/2 of all
    reports. Reporting estimates of at least share - error/2 keeps every hot
    cell and none below share - error.
    """
    offset = 1 << 20
    keyed = with_cells(positions, cell_deg).select(
        ((F.col("lat_cell") + offset) * F.lit(1 << 21) + (F.col("lon_cell") + offset)).alias("key")
    )
    most = int(1 / (share - error)) + 1
    top = keyed.agg(F.expr(f"approx_top_k(key, {most}, {int(8 / error)})").alias("top"), F.count(F.lit(1)).alias("total"))
    cells = top.select("total", F.explode("top").alias("c")).filter(F.col("c.count") >= F.col("total") * F.lit(share - error / 2))
    return cells.select(
        (F.floor(F.col("c.item") / F.lit(1 << 21)) - offset).cast("bigint").alias("lat_cell"),
        (F.pmod(F.col("c.item"), F.lit(1 << 21)) - offset).cast("bigint").alias("lon_cell"),
        F.col("c.count").cast("bigint").alias("est_reports"),
    )


def adaptive_density_cells(positions: DataFrame, max_reports: int = 500, max_level: int = 20) -> DataFrame:
    """Traffic density in cells that are small where traffic is dense: none holds more than `max_reports`.

    The globe is quartered again and again, up to `max_level` times, wherever a
    cell holds more. Every report lies in exactly one of the returned cells, each with its
    level, bounds, number of reports, mean speed and reports per square kilometre. Only a cell
    of the last level, at most 40 m wide by default, may hold more than the limit.

    Reports are counted once, in the smallest cells; all larger ones are sums of these.
    """
    last = (1 << max_level) - 1

    def place(degrees: str, span: float) -> Column:
        return F.least(F.floor((F.col(degrees) + span / 2) * ((last + 1) / span)), F.lit(last)).cast("bigint")

    smallest = positions.groupBy(place("longitude", 360.0).alias("x"), place("latitude", 180.0).alias("y")).agg(
        F.count("*").alias("n"), F.count("sog").alias("timed"), F.sum("sog").alias("speed")
    )
    every = smallest.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(max_level))))
    at_level = [F.expr(f"shiftright({c}, {max_level} - level)").alias(c) for c in "xy"]
    cells = every.groupBy("level", *at_level).agg(*[F.sum(c).alias(c) for c in ("n", "timed", "speed")])
    cells = materialize(cells)
    full = cells.where(F.col("n") > max_reports).select((F.col("level") + 1).alias("level"), F.col("x").alias("up_x"), F.col("y").alias("up_y"))
    inner = cells.withColumns({"up_x": F.shiftright("x", 1), "up_y": F.shiftright("y", 1)}).join(full, ["level", "up_x", "up_y"], "left_semi")
    found = inner.drop("up_x", "up_y").unionByName(cells.where("level = 0")).where((F.col("n") <= max_reports) | (F.col("level") == max_level))

    size = F.pow(F.lit(2.0), F.col("level"))
    south, west = F.col("y") * 180.0 / size - 90.0, F.col("x") * 360.0 / size - 180.0
    north, east = (F.col("y") + 1) * 180.0 / size - 90.0, (F.col("x") + 1) * 360.0 / size - 180.0
    km2 = F.lit(EARTH_RADIUS_KM**2) * F.radians(east - west) * (F.sin(F.radians(north)) - F.sin(F.radians(south)))
    return found.select(
        "level", south.alias("south"), west.alias("west"), north.alias("north"), east.alias("east"), F.col("n").alias("n_reports"),
        (F.col("speed") / F.col("timed")).alias("mean_sog"), (F.col("n") / km2).alias("reports_per_km2"),
    )
