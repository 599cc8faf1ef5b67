"""Detector input and the space-time proximity self-join.

A distance predicate alone would plan as a nested loop. Here it becomes an
equi-join on (grid cell, time bucket): side B keeps its own cell and bucket,
side A is copied to the buckets b-1..b+1 and to every cell that a circle of
the candidate radius around it touches (usually one, near an edge two or
four). Each qualifying pair meets under exactly one key, so no de-duplication
is needed, and the exact distance runs only on co-located candidates.

Rows per key are bounded by how many vessels share one cell in one 30 s
bucket (one clean report per vessel per bucket), not by the data volume, so
the join does not grow hot keys as the input grows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearpass.config import DEFAULT_PARAMS, DetectorParams
from nearpass.functions.geo import (
    grid_cell,
    haversine_km,
    known_course,
    lat_margin_deg,
    lon_margin_deg,
    velocity_xy,
)
from nearpass.functions.text import service_name

INDEXED_COLUMNS = [
    "mmsi", "ts", "epoch_s", "latitude", "longitude", "sog", "cog", "cog_known", "vx", "vy",
    "name", "lat_cell", "lon_cell", "time_bucket",
]
# Columns of each side that the pair signals need.
SIDE_COLUMNS = [
    "mmsi", "ts", "epoch_s", "latitude", "longitude", "sog", "cog", "cog_known", "vx", "vy", "name",
    "time_bucket",
]
SIDE_NAMES = {"epoch_s": "epoch", "latitude": "lat", "longitude": "lon"}


def indexed_pings(clean: DataFrame, params: DetectorParams = DEFAULT_PARAMS, scope: Sequence[str] = ()) -> DataFrame:
    """Clean reports minus service craft, with sanitised course, grid cell, bucket and velocity."""
    df = clean.filter(
        ~F.coalesce(service_name("name", params.service_fragments, params.service_words), F.lit(False))
        & (F.col("sog") >= params.min_sog)
    )
    ok = known_course("cog", params.max_known_cog)
    df = df.withColumn("cog_known", ok).withColumn(
        "cog", F.when(ok, F.col("cog")).otherwise(F.lit(0.0))
    )
    vx, vy = velocity_xy("sog", "cog")
    df = df.select(
        *scope,
        *[c for c in df.columns if c in INDEXED_COLUMNS and c not in ("lat_cell", "lon_cell", "time_bucket")],
        vx.alias("vx"),
        vy.alias("vy"),
        grid_cell("latitude", params.cell_deg).alias("lat_cell"),
        grid_cell("longitude", params.cell_deg).alias("lon_cell"),
        F.floor(F.col("epoch_s") / F.lit(params.bucket_s)).cast("bigint").alias("time_bucket"),
    )
    return df.select(*scope, *INDEXED_COLUMNS)


def _side(df: DataFrame, suffix: str, scope: Sequence[str]) -> DataFrame:
    return df.select(
        *scope,
        *[F.col(c).alias(f"{SIDE_NAMES.get(c, c)}_{suffix}") for c in SIDE_COLUMNS],
    )


def _wrap_lon_cell(c, cell_deg: float):
    n = 360.0 / cell_deg
    if abs(n - round(n)) > 1e-9:
        return c
    n = int(round(n))
    return F.pmod(c + F.lit(n // 2), F.lit(n)) - F.lit(n // 2)


def proximity_pairs(
    indexed: DataFrame,
    params: DetectorParams = DEFAULT_PARAMS,
    scope: Sequence[str] = (),
    neighborhood: str | None = None,
    others: DataFrame | None = None,
) -> DataFrame:
    """Report pairs of two vessels (mmsi_a < mmsi_b) in adjacent buckets and within the candidate radius.

    Both are vessels of `indexed`, or with `others` A is one of `indexed` and B one of `others`.

    `neighborhood="exact"` finds every such pair, across cell edges;
    `"same_cell"` keeps only pairs whose reports share a grid cell.
    Output: both sides' columns with `_a`/`_b` suffixes and `dist_km`.
    """
    mode = neighborhood or params.neighborhood
    cell = params.cell_deg
    a = _side(indexed, "a", scope)
    b = _side(indexed if others is None else others, "b", scope)
    b = b.withColumn("_k_lat", grid_cell("lat_b", cell)).withColumn(
        "_k_lon", _wrap_lon_cell(grid_cell("lon_b", cell), cell)
    ).withColumn("_k_t", F.col("time_bucket_b"))
    dlat = lat_margin_deg(params.candidate_radius_km) * (1 + 1e-9) + 1e-12
    if mode == "same_cell":
        a = a.withColumn("_k_lat", grid_cell("lat_a", cell)).withColumn(
            "_k_lon", _wrap_lon_cell(grid_cell("lon_a", cell), cell)
        )
    elif mode == "exact":
        a = a.withColumn("_dlon", lon_margin_deg("lat_a", params.candidate_radius_km))
        lat_lo = grid_cell(F.greatest(F.col("lat_a") - dlat, F.lit(-90.0)), cell)
        lat_hi = grid_cell(F.least(F.col("lat_a") + dlat, F.lit(90.0)), cell)
        lon_lo = grid_cell(F.col("lon_a") - F.col("_dlon"), cell)
        lon_hi = grid_cell(F.col("lon_a") + F.col("_dlon"), cell)
        n_cells = 360.0 / cell
        if math.isclose(n_cells, round(n_cells)):
            # Near a pole the ring can reach all the way round; list each wrapped cell once.
            lon_hi = F.least(lon_hi, lon_lo + F.lit(int(round(n_cells)) - 1))
        lon_cells = F.transform(F.sequence(lon_lo, lon_hi), lambda c: _wrap_lon_cell(c, cell))
        a = (
            a.withColumn("_k_lat", F.explode(F.sequence(lat_lo, lat_hi)))
            .withColumn("_k_lon", F.explode(lon_cells))
            .drop("_dlon")
        )
    else:
        raise ValueError(f"unknown neighborhood {mode!r}")
    # last, so that the cells are worked out once per report and not once per bucket
    a = a.withColumn("_k_t", F.explode(F.sequence(F.col("time_bucket_a") - 1, F.col("time_bucket_a") + 1)))
    keys = [*scope, "_k_lat", "_k_lon", "_k_t"]
    joined = a.join(b, on=keys, how="inner").filter(F.col("mmsi_a") < F.col("mmsi_b"))
    # most candidates are too far north or south, which is cheaper to see than their distance
    joined = joined.filter(F.abs(F.col("lat_b") - F.col("lat_a")) <= dlat)
    joined = joined.withColumn("dist_km", haversine_km("lat_a", "lon_a", "lat_b", "lon_b"))
    joined = joined.filter(F.col("dist_km") <= F.lit(params.candidate_radius_km))
    return joined.drop(*keys[len(scope):])


PAIR_COLUMNS = [
    "mmsi_a", "mmsi_b", "ts_a", "epoch_a", "ts_b", "epoch_b", "lat_a", "lon_a", "lat_b", "lon_b", "dist_km",
]
