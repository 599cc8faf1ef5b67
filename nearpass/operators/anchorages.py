"""Harbours and anchorages found from where vessels stop, by density.

The plain form of density clustering compares every stop with every other one
nearby, which in a busy harbour means all pairs of its stops. Here stops are
put into cells so small that two stops in one cell are always within the
radius. A cell with enough stops then needs no counting at all, and a cell's
cores always belong together, so clusters are components of a graph of cells.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearpass.config import EARTH_RADIUS_KM
from nearpass.functions.geo import haversine_km, lat_margin_deg, lon_margin_deg
from nearpass.operators.components import component_labels
from nearpass.session import materialize

#: Each round of the distance search between two cells cuts both sides of their parts into this many.
SPLIT = 4
#: After so many rounds parts are smaller than a tenth of a millimetre.
MAX_ROUNDS = 12
BOX = ("lat", "lat_half", "lon", "lon_half")


class Cells:
    """Rows of equal height around the globe, each cut into cells whose diagonal is below the radius."""

    def __init__(self, radius_km: float):
        self.radius_km = radius_km
        self.height = lat_margin_deg(0.7 * radius_km)

    def row(self, lat: Column) -> Column:
        return F.floor(lat / self.height).cast("bigint")

    def width(self, row: Column) -> Column:
        """Degrees of longitude of the cells in a row, from its edge nearest to the equator."""
        edge = F.radians(F.least(F.abs(row), F.abs(row + 1)) * F.lit(self.height))
        around = F.cos(edge) * F.lit(2 * math.pi * EARTH_RADIUS_KM / (0.7 * self.radius_km))
        return F.lit(360.0) / F.greatest(F.ceil(around), F.lit(1))

    @staticmethod
    def number(row: Column, column: Column) -> Column:
        return row * F.lit(1 << 32) + column

    def of(self, lat: Column, lon: Column) -> Column:
        """The number of the cell that holds a position."""
        row = self.row(lat)
        return self.number(row, self.column(lon, row))

    def column(self, lon: Column, row: Column) -> Column:
        width = self.width(row)
        return F.pmod(F.floor((lon + 180.0) / width), F.round(F.lit(360.0) / width).cast("bigint"))

    def within_reach(self, lat: Column, lat_half: Column, lon: Column, lon_half: Column) -> Column:
        """Numbers of all cells that may hold a position within the radius of a box."""
        margin = lat_margin_deg(self.radius_km) * (1 + 1e-9)
        reach = lon_half + lon_margin_deg(F.abs(lat) + lat_half, self.radius_km)

        def in_row(row: Column) -> Column:
            width = self.width(row)
            n = F.round(F.lit(360.0) / width).cast("bigint")
            first = F.floor((lon - reach + 180.0) / width)
            last = F.least(F.floor((lon + reach + 180.0) / width), first + n - 1)
            return F.transform(F.sequence(first, last), lambda column: self.number(row, F.pmod(column, n)))

        return F.flatten(F.transform(F.sequence(self.row(lat - lat_half - margin), self.row(lat + lat_half + margin)), in_row))


def anchorages(stops: DataFrame, radius_km: float = 1.0, min_stops: int = 4) -> DataFrame:
    """One row per anchorage: its first stop, numbers of stops and vessels, time stopped, centre and outline.

    A stop is a core if at least `min_stops` stops, itself included, lie within
    `radius_km` of it. Cores that near to each other share an anchorage; any other
    stop joins that of the nearest core within the radius, or none. The outline
    holds the corners of the smallest convex polygon around the stops, anticlockwise
    from the southernmost. `stops` has one row per vessel and start.
    """
    members = anchorage_members(stops, radius_km, min_stops)
    # by vessel first, so that a busy harbour is summed up in many tasks
    vessels = members.groupBy("anchorage", "mmsi").agg(
        F.min("start_ts").alias("start_ts"), F.count("*").alias("n"), F.sum("duration_s").alias("stopped"),
        F.sum("mean_lat").alias("lat"), F.sum("mean_lon").alias("lon"),
    )
    totals = vessels.groupBy("anchorage").agg(
        F.min(F.struct("start_ts", "mmsi")).alias("first"), F.sum("n").alias("n_stops"), F.count("*").alias("n_vessels"),
        F.sum("stopped").cast("bigint").alias("stopped_s"), F.sum("lat").alias("lat"), F.sum("lon").alias("lon"),
    )
    return totals.join(_outlines(members), "anchorage").select(
        F.col("first.mmsi").alias("first_mmsi"), F.col("first.start_ts").alias("first_start"), "n_stops", "n_vessels", "stopped_s",
        (F.col("lat") / F.col("n_stops")).alias("center_lat"), (F.col("lon") / F.col("n_stops")).alias("center_lon"), "outline",
    )


def anchorage_members(stops: DataFrame, radius_km: float = 1.0, min_stops: int = 4) -> DataFrame:
    """The stops that belong to an anchorage, with its number `anchorage`."""
    cells = Cells(radius_km)
    stops = stops.select("mmsi", "start_ts", "duration_s", "mean_lat", "mean_lon", cells.of(F.col("mean_lat"), F.col("mean_lon")).alias("cell"))
    stops = materialize(stops)
    crowded = stops.groupBy("cell").agg((F.count("*") >= min_stops).alias("crowded"))
    stops = materialize(stops.join(crowded, "cell"))
    # only stops in thin cells, fewer than min_stops each, are compared with those around them
    thin = stops.where("not crowded")
    near = _near(thin, stops, cells).groupBy("mmsi", "start_ts").agg((F.count("*") >= min_stops).alias("core"))
    thin = materialize(thin.join(near, ["mmsi", "start_ts"]))
    cores = materialize(stops.where("crowded").unionByName(thin.where("core").drop("core")))

    linked = _linked_cells(cores, cells)
    own = cores.select(F.col("cell").alias("a"), F.col("cell").alias("b")).distinct()
    labels = materialize(component_labels(linked.union(own)).toDF("cell", "anchorage"))
    nearest = _near(thin.where("not core"), cores, cells).groupBy("mmsi", "start_ts").agg(
        F.min(F.struct("km", "other_start", "other_mmsi", "other_cell")).alias("nearest")
    )
    joined = thin.join(nearest, ["mmsi", "start_ts"]).withColumn("cell", F.col("nearest.other_cell"))
    columns = ["cell", "mmsi", "start_ts", "duration_s", "mean_lat", "mean_lon"]
    return materialize(cores.select(*columns).unionByName(joined.select(*columns)).join(labels, "cell").drop("cell"))


def _near(some: DataFrame, others: DataFrame, cells: Cells) -> DataFrame:
    """Pairs of a stop and another (or itself) within the radius, with their distance `km`."""
    point = (F.col("mean_lat"), F.lit(0.0), F.col("mean_lon"), F.lit(0.0))
    some = some.select("mmsi", "start_ts", "mean_lat", "mean_lon", F.explode(cells.within_reach(*point)).alias("other_cell"))
    names = {"mmsi": "other_mmsi", "start_ts": "other_start", "mean_lat": "other_lat", "mean_lon": "other_lon", "cell": "other_cell"}
    pairs = some.join(others.select(*names).withColumnsRenamed(names), "other_cell")
    return pairs.withColumn("km", haversine_km("mean_lat", "mean_lon", "other_lat", "other_lon")).where(F.col("km") <= cells.radius_km)


def _linked_cells(cores: DataFrame, cells: Cells) -> DataFrame:
    """Pairs of cells (a, b) that hold cores within the radius of each other.

    Two crowded cells are never compared stop by stop. The boxes around their cores
    bound the distance from below and above; where that leaves the answer open, both
    boxes are cut into parts, and only pairs of parts that are still open go on.
    A part with a single position has an exact distance. What is open when parts
    are a fraction of a millimetre wide counts as linked.
    """
    row = F.shiftright("cell", 32)
    width = cells.width(row)
    inside = cores.select(
        "cell", "mean_lat", "mean_lon", (F.col("mean_lat") / cells.height - row).alias("up"),
        F.pmod((F.col("mean_lon") + 180.0) / width, F.lit(1.0)).alias("right"),
    )
    boxes = _boxes(inside, 0)
    near = boxes.select(F.col("cell").alias("a"), *[F.col(c).alias(f"{c}_a") for c in ("part", *BOX)], F.explode(cells.within_reach(*map(F.col, BOX))).alias("b"))
    pairs = near.join(_side(boxes, "b"), "b").where("a < b")
    found = []
    for depth in range(1, MAX_ROUNDS + 1):
        least, most = _distance_bounds()
        pairs = materialize(pairs.select("a", "b", "part_a", "part_b", (most <= cells.radius_km).alias("linked"), least.alias("least")).where(F.col("least") <= cells.radius_km))
        found.append(pairs.where("linked").select("a", "b").distinct())
        pairs = pairs.where("not linked").join(found[-1], ["a", "b"], "left_anti").select("a", "b", "part_a", "part_b")
        if pairs.isEmpty():
            break
        open_cells = pairs.select(F.col("a").alias("cell")).union(pairs.select("b")).distinct()
        boxes = materialize(_boxes(inside.join(open_cells, "cell", "left_semi"), depth))
        for side in ("a", "b"):
            parts = _side(boxes, side).withColumnRenamed(f"part_{side}", "inner")
            whole = F.struct(*[F.floor(F.col(f"inner.{c}") / SPLIT).alias(c) for c in ("up", "right")])
            parts = parts.withColumn(f"part_{side}", whole)
            pairs = pairs.join(parts, [side, f"part_{side}"]).drop(f"part_{side}").withColumnRenamed("inner", f"part_{side}")
    else:
        found.append(pairs.select("a", "b").distinct())
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return links


def _side(boxes: DataFrame, side: str) -> DataFrame:
    return boxes.select(F.col("cell").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in ("part", *BOX)])


def _boxes(inside: DataFrame, depth: int) -> DataFrame:
    """The box around the cores in each part of a cell: its middle and half its height and width."""
    part = F.struct(*[F.floor(F.col(c) * float(SPLIT**depth)).alias(c) for c in ("up", "right")])
    lat, lon = (F.min("mean_lat"), F.max("mean_lat")), (F.min("mean_lon"), F.max("mean_lon"))
    return inside.groupBy("cell", part.alias("part")).agg(
        ((lat[0] + lat[1]) / 2).alias("lat"), ((lat[1] - lat[0]) / 2).alias("lat_half"),
        ((lon[0] + lon[1]) / 2).alias("lon"), ((lon[1] - lon[0]) / 2).alias("lon_half"),
    )


def _distance_bounds() -> tuple[Column, Column]:
    """Least and greatest distance that positions in the two boxes of a pair can have; equal for two single positions."""
    lat = F.abs(F.col("lat_a") - F.col("lat_b"))
    lon = F.abs(F.col("lon_a") - F.col("lon_b"))
    lon = F.least(lon, F.lit(360.0) - lon)
    lat_slack, lon_slack = F.col("lat_half_a") + F.col("lat_half_b"), F.col("lon_half_a") + F.col("lon_half_b")

    def km(up: Column, right: Column, pick: Column) -> Column:
        cosines = [pick(*[F.cos(F.radians(F.col(f"lat_{s}") + sign * F.col(f"lat_half_{s}"))) for sign in (-1, 1)]) for s in "ab"]
        h = F.pow(F.sin(F.radians(up) / 2), 2) + cosines[0] * cosines[1] * F.pow(F.sin(F.radians(right) / 2), 2)
        return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))

    zero = F.lit(0.0)
    return (
        km(F.greatest(lat - lat_slack, zero), F.greatest(lon - lon_slack, zero), F.least),
        km(lat + lat_slack, F.least(lon + lon_slack, F.lit(180.0)), F.greatest),
    )


def _outlines(members: DataFrame) -> DataFrame:
    """(anchorage, outline). Each task first reduces its own stops to corners, so few points meet in one group."""
    kind = "anchorage long, latitude double, longitude double"

    def corners(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(number, *p) for number, group in batch.groupby("anchorage") for p in convex_outline(group["latitude"], group["longitude"])]
            yield pd.DataFrame(rows, columns=["anchorage", "latitude", "longitude"])

    def outline(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        points = [{"latitude": a, "longitude": b} for a, b in convex_outline(rows["latitude"], rows["longitude"])]
        return pd.DataFrame({"anchorage": [key[0]], "outline": [points]})

    points = members.select("anchorage", F.col("mean_lat").alias("latitude"), F.col("mean_lon").alias("longitude"))
    outer = points.mapInPandas(corners, kind)
    return outer.groupBy("anchorage").applyInPandas(outline, "anchorage long, outline array<struct<latitude:double,longitude:double>>")


def convex_outline(lat: pd.Series, lon: pd.Series) -> list[tuple[float, float]]:
    """Corners (latitude, longitude) of the convex hull, anticlockwise from the southernmost, then westernmost."""
    points = sorted(set(zip(lat.tolist(), lon.tolist(), strict=True)))
    if len(points) < 3:
        return points

    def chain(points: list[tuple[float, float]]) -> list[tuple[float, float]]:
        kept: list[tuple[float, float]] = []
        for p in points:
            while len(kept) > 1 and _turn(kept[-2], kept[-1], p) <= 0:
                kept.pop()
            kept.append(p)
        return kept[:-1]

    return chain(points) + chain(points[::-1])


def _turn(a: tuple[float, float], b: tuple[float, float], c: tuple[float, float]) -> float:
    """Above zero if the way from a by b to c, with longitude to the right, turns left."""
    return (b[1] - a[1]) * (c[0] - a[0]) - (b[0] - a[0]) * (c[1] - a[1])
