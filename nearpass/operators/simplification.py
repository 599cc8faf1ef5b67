"""Voyages as lines with few points, within a fixed distance of every report.

Time chunks of a voyage are thinned in parallel, then their joints. Between two points
of a line only the outermost of the left-out reports are remembered: as the distance
to a segment is greatest at a corner of their convex hull, they stand for all others.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearpass.operators.smoothing import CHUNK, on_plane

Place = tuple[float, float]
#: Left-out reports that are kept before they are reduced to their hull.
PENDING = 24


@dataclass
class Point:
    """A point of the line, with the outermost reports left out since the point before it."""

    place: Place
    row: dict
    out: list[Place] = field(default_factory=list)


def hull(places: list[Place]) -> list[Place]:
    """Corners of the smallest convex polygon around the places, anticlockwise from the leftmost."""
    places = sorted(set(places))
    if len(places) < 3:
        return places

    def half(places: list[Place]) -> list[Place]:
        side: list[Place] = []
        for p in places:
            while len(side) > 1 and (side[-1][0] - side[-2][0]) * (p[1] - side[-2][1]) <= (side[-1][1] - side[-2][1]) * (p[0] - side[-2][0]):
                side.pop()
            side.append(p)
        return side[:-1]

    return half(places) + half(places[::-1])


def off_segment(p: Place, a: Place, b: Place) -> float:
    """Distance from a place to the straight segment between two others."""
    dx, dy = b[0] - a[0], b[1] - a[1]
    length = dx * dx + dy * dy
    t = min(1.0, max(0.0, ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / length)) if length else 0.0
    return math.hypot(p[0] - a[0] - t * dx, p[1] - a[1] - t * dy)


def thin(points: list[Point], limit_m: float) -> list[Point]:
    """Take points off the line until none can go: each stays only if its own absence would leave something too far off."""
    while True:
        line = points[:1]
        for point in points[1:]:
            # the last point may go now that its successor is known, and then the one before it
            while len(line) > 1:
                gone = [*line[-1].out, line[-1].place, *point.out]
                if any(off_segment(p, line[-2].place, point.place) > limit_m for p in gone):
                    break
                point = Point(point.place, point.row, hull(gone) if len(gone) > PENDING else gone)
                line.pop()
            line.append(point)
        if len(line) == len(points):
            return line
        points = line


def simplified_tracks(voyages: DataFrame, limit_m: float = 25.0) -> DataFrame:
    """One row per voyage: its reports that make up the line, the first and the last among them.

    Every left-out report lies at most `limit_m` from the segment between its neighbours on the line, and no single
    inner point could be left out as well.
    """
    rows = on_plane(voyages).select("mmsi", "voyage_no", CHUNK, "ts", "latitude", "longitude", "n_pings", "x", "y")
    place = pa.struct([("x", pa.float64()), ("y", pa.float64())])

    def thin_chunk(part: pa.Table) -> pa.Table:
        reports = part.sort_by("ts").select(["ts", "latitude", "longitude", "x", "y"]).to_pylist()
        line = thin([Point((r["x"], r["y"]), r) for r in reports], limit_m)
        first = part.slice(0, 1).select(["mmsi", "voyage_no", CHUNK, "n_pings"])
        kind = pa.struct([("ts", part.schema.field("ts").type), ("latitude", pa.float64()), ("longitude", pa.float64()), ("x", pa.float64()), ("y", pa.float64()), ("out", pa.list_(place))])
        points = [p.row | {"out": [{"x": x, "y": y} for x, y in hull(p.out)]} for p in line]
        return first.append_column("line", pa.array([points], pa.list_(kind)))

    def join_chunks(parts: pa.Table) -> pa.Table:
        points = [p for line in parts.sort_by(CHUNK).column("line").to_pylist() for p in line]
        line = thin([Point((p["x"], p["y"]), p, [(q["x"], q["y"]) for q in p["out"]]) for p in points], limit_m)
        ts = parts.schema.field("line").type.value_type.field("ts").type
        kind = pa.struct([("ts", ts), ("latitude", pa.float64()), ("longitude", pa.float64())])
        kept = [{c: p.row[c] for c in ("ts", "latitude", "longitude")} for p in line]
        out = parts.slice(0, 1).select(["mmsi", "voyage_no", "n_pings"])
        return out.append_column("n_points", pa.array([len(kept)], pa.int32())).append_column("points", pa.array([kept], pa.list_(kind)))

    line = "array<struct<ts:timestamp,latitude:double,longitude:double,x:double,y:double,out:array<struct<x:double,y:double>>>>"
    chunks = rows.groupBy("mmsi", "voyage_no", CHUNK).applyInArrow(thin_chunk, f"mmsi long, voyage_no int, {CHUNK} long, n_pings long, line {line}")
    kind = "mmsi long, voyage_no int, n_pings long, n_points int, points array<struct<ts:timestamp,latitude:double,longitude:double>>"
    return chunks.groupBy("mmsi", "voyage_no").applyInArrow(join_chunks, kind)
