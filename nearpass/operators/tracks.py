"""Per-vessel track operators: step lengths, GPS-jump removal, downsampling.

Tracks are ordered by report time with a full tie-break (position, speed,
course, name), so every run picks the same rows. Windows run per
(vessel, time chunk) through `with_neighbours`, so one vessel that reports
far more often than the rest does not end up in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearpass.config import DEFAULT_PARAMS, DEFAULT_RULES, KNOT_KM_S, CleaningRules
from nearpass.functions.geo import haversine_km
from nearpass.functions.timeparse import epoch_seconds
from nearpass.operators.sequence import with_neighbours

TRACK_ORDER = ["ts", "latitude", "longitude", "sog", "cog", "name"]
CHUNK = "_chunk"


def with_epoch(df: DataFrame, chunk_s: int = DEFAULT_PARAMS.chunk_s) -> DataFrame:
    """Add `epoch_s` (whole seconds) and the time chunk used to split long tracks."""
    if "epoch_s" not in df.columns:
        df = df.withColumn("epoch_s", epoch_seconds("ts"))
    if CHUNK in df.columns:
        return df
    return df.withColumn(CHUNK, F.floor(F.col("epoch_s") / F.lit(chunk_s)).cast("bigint"))


def keyed_by_track(df: DataFrame, scope: Sequence[str] = (), chunk_s: int = DEFAULT_PARAMS.chunk_s) -> DataFrame:
    """Reports hash-partitioned by (scope, vessel, time chunk), the layout every track window needs."""
    return with_epoch(df, chunk_s).repartition(*scope, "mmsi", CHUNK)


def track_steps(
    area: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    scope: Sequence[str] = (),
    chunk_s: int = DEFAULT_PARAMS.chunk_s,
) -> DataFrame:
    """Seconds and km since the vessel's previous report, and whether the jump rule keeps it.

    The previous report is the one just before in track order, kept or not,
    so a spike also rejects the good report after it, and a repeat in the
    same second is rejected. `scope` adds keys (e.g. an area id) that split
    tracks into independent sets.
    """
    df = with_epoch(area, chunk_s)
    keys = [*scope, "mmsi"]
    df = with_neighbours(df, keys, CHUNK, TRACK_ORDER, ["epoch_s", "latitude", "longitude"], prev=True)
    dt = F.col("epoch_s") - F.col("prev_epoch_s")
    dist = haversine_km("prev_latitude", "prev_longitude", "latitude", "longitude")
    df = df.withColumn("time_diff_sec", dt).withColumn("dist_to_prev_km", dist)
    kept = F.col("prev_epoch_s").isNull() | (
        (F.col("time_diff_sec") > 0)
        & (F.try_divide(F.col("dist_to_prev_km"), F.col("time_diff_sec")) <= F.lit(rules.max_jump_speed_km_s))
    )
    df = df.withColumn("kept", F.coalesce(kept, F.lit(False)))
    return df.drop("prev_epoch_s", "prev_latitude", "prev_longitude")


def clean_pings(
    steps: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    scope: Sequence[str] = (),
) -> DataFrame:
    """One report per vessel per time bucket among the reports the jump rule keeps.

    The earliest report represents its bucket (ties by position, speed,
    course, name). Chosen with a min over a struct: partial aggregation
    before any exchange, and the (vessel, chunk) partitioning of the steps is
    reused because the bucket lies inside one chunk.
    """
    df = steps.filter(F.col("kept")).withColumn(
        "time_bucket", F.floor(F.col("epoch_s") / F.lit(rules.bucket_s)).cast("bigint")
    )
    best = F.min(
        F.struct(
            *[F.col(c) for c in TRACK_ORDER],
            F.col("epoch_s"),
            F.col("navigational_status"),
        )
    ).alias("b")
    keys = [*scope, "mmsi", CHUNK, "time_bucket"] if CHUNK in df.columns else [*scope, "mmsi", "time_bucket"]
    picked = df.groupBy(*keys).agg(best)
    return picked.select(
        *scope,
        "mmsi",
        "time_bucket",
        F.col("b.ts").alias("ts"),
        F.col("b.epoch_s").alias("epoch_s"),
        F.col("b.latitude").alias("latitude"),
        F.col("b.longitude").alias("longitude"),
        F.col("b.sog").alias("sog"),
        F.col("b.cog").alias("cog"),
        F.col("b.navigational_status").alias("navigational_status"),
        F.col("b.name").alias("name"),
    )


def gps_jump_rejects(steps: DataFrame) -> DataFrame:
    """Reports the jump rule removes, with the reason and the implied speed in knots."""
    rej = steps.filter(~F.col("kept"))
    reason = F.when(F.col("time_diff_sec") <= 0, F.lit("same_second")).otherwise(F.lit("too_fast"))
    speed = F.when(
        F.col("time_diff_sec") > 0,
        F.col("dist_to_prev_km") / F.col("time_diff_sec") / F.lit(KNOT_KM_S),
    )
    return rej.select(
        "mmsi", "ts", "latitude", "longitude", "time_diff_sec", "dist_to_prev_km",
        reason.alias("reason"), speed.alias("implied_speed_kn"),
    )


_STATE_SCHEMA = "mmsi long, _chunk long, s_epoch long, s_lat double, s_lon double"
_SEQ_COLUMNS = ["mmsi", "ts", "epoch_s", "latitude", "longitude", "sog", "cog"]


def _sequential_pass(max_speed: float, emit_rows: bool):
    """Per (vessel, chunk): apply the last-accepted jump rule from the given starting state."""
    import math

    import pandas as pd

    def haversine(lat1, lon1, lat2, lon2):
        p1, p2 = math.radians(lat1), math.radians(lat2)
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
        return 2 * 6371.0 * math.asin(math.sqrt(min(h, 1.0)))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["ts", "latitude", "longitude", "sog", "cog", "name"], kind="mergesort")
        first = pdf.iloc[0]
        state = None if pd.isna(first["s_epoch"]) else (int(first["s_epoch"]), first["s_lat"], first["s_lon"])
        keep = []
        for e, la, lo in zip(pdf["epoch_s"].to_numpy(), pdf["latitude"].to_numpy(), pdf["longitude"].to_numpy()):
            if state is None:
                ok = True
            else:
                g = int(e) - state[0]
                ok = g > 0 and haversine(state[1], state[2], la, lo) / g <= max_speed
            keep.append(ok)
            if ok:
                state = (int(e), la, lo)
        if emit_rows:
            return pdf.loc[keep, _SEQ_COLUMNS]
        out = {"mmsi": [int(first["mmsi"])], "_chunk": [int(first["_chunk"])]}
        out.update(
            {"s_epoch": [state[0] if state else None], "s_lat": [state[1] if state else None],
             "s_lon": [state[2] if state else None]}
        )
        return pd.DataFrame(out)

    return run


def remove_gps_jumps_sequential(
    area: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    chunk_s: int = DEFAULT_PARAMS.chunk_s,
) -> DataFrame:
    """Jump removal against the last *accepted* report, so a spike no longer rejects the report after it.

    The rule is sequential, but only one value crosses a chunk edge: the last
    accepted report. Each round runs every (vessel, chunk) in parallel from a
    guessed starting state (first the previous chunk's last raw report, then
    the previous chunk's computed last accepted one) until no starting state
    changes. Chunk k is exact after k rounds at worst; in practice a track
    re-synchronises within a few reports, so two rounds suffice.
    """
    from pyspark.sql import Window

    from nearpass.session import materialize

    keyed = materialize(with_epoch(area, chunk_s).select(*_SEQ_COLUMNS, "name", CHUNK))
    last_raw = keyed.groupBy("mmsi", CHUNK).agg(F.max(F.struct(*TRACK_ORDER, "epoch_s")).alias("_l"))
    wc = Window.partitionBy("mmsi").orderBy(CHUNK)
    prev = F.lag("_l").over(wc)
    states = materialize(
        last_raw.select("mmsi", CHUNK, prev["epoch_s"].alias("s_epoch"), prev["latitude"].alias("s_lat"),
                        prev["longitude"].alias("s_lon"))
    )
    speed = rules.max_jump_speed_km_s
    rows_schema = "mmsi long, ts timestamp, epoch_s long, latitude double, longitude double, sog double, cog double"
    while True:
        with_state = keyed.join(states, on=["mmsi", CHUNK], how="inner")
        finals = with_state.groupBy("mmsi", CHUNK).applyInPandas(_sequential_pass(speed, False), _STATE_SCHEMA)
        p = F.lag(F.struct("s_epoch", "s_lat", "s_lon")).over(wc)
        proposed = finals.select(
            "mmsi", CHUNK, p["s_epoch"].alias("s_epoch"), p["s_lat"].alias("s_lat"), p["s_lon"].alias("s_lon")
        )
        proposed = materialize(proposed)
        diff = proposed.alias("n").join(states.alias("o"), on=["mmsi", CHUNK]).filter(
            ~F.col("n.s_epoch").eqNullSafe(F.col("o.s_epoch"))
            | ~F.col("n.s_lat").eqNullSafe(F.col("o.s_lat"))
            | ~F.col("n.s_lon").eqNullSafe(F.col("o.s_lon"))
        )
        changed = diff.limit(1).count()
        states = proposed
        if changed == 0:
            break
    with_state = keyed.join(states, on=["mmsi", CHUNK], how="inner")
    return with_state.groupBy("mmsi", CHUNK).applyInPandas(_sequential_pass(speed, True), rows_schema)
