"""How many collisions the detector would find, measured with vessels planted beside real voyages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearpass.config import DEFAULT_PARAMS, EARTH_RADIUS_KM, DetectorParams
from nearpass.functions.geo import velocity_xy
from nearpass.operators import encounters as enc
from nearpass.operators.proximity import SIDE_COLUMNS, proximity_pairs
from nearpass.operators.sequence import run_numbers
from nearpass.operators.track_analytics import CHUNK, voyage_rows
from nearpass.session import materialize

#: Above every vessel id, so that the planted vessel is always the second of its pair.
PLANTED_ID = 10**12
#: The planted vessel reports every half minute, first so many seconds from the meeting.
EVERY_S, OFFSETS = 30, range(-585, 586, 30)


def voyage_middles(voyages: DataFrame, min_duration_s: int = 1200) -> DataFrame:
    """The middle report of every voyage that lasts long enough."""
    keys = ["mmsi", "voyage_no"]
    placed = run_numbers(voyages.withColumn("_one", F.lit(True)), keys, CHUNK, ["ts"], "_one", "_place")
    size = placed.groupBy(*keys).agg(F.count("*").alias("_n"), (F.max("epoch_s") - F.min("epoch_s")).alias("_s"))
    middle = F.col("_place") == F.floor((F.col("_n") + 1) / 2)
    return placed.join(size.filter(F.col("_s") >= min_duration_s), keys).filter(middle).select(
        *keys, F.col("epoch_s").alias("t"), F.col("latitude").alias("lat0"), F.col("longitude").alias("lon0"), F.col("sog").alias("sog0"), F.col("cog").alias("cog0")
    )


def planted_reports(meetings: DataFrame) -> DataFrame:
    """The reports of a vessel that crosses each voyage's path at its middle, at a known angle and distance."""
    course = F.pmod(F.col("cog0") + F.col("angle_deg"), F.lit(360.0))
    rows = meetings.withColumns({"sog": F.col("sog0"), "cog": course, "_after": F.explode(F.array(*map(F.lit, OFFSETS)))})
    vx, vy = velocity_xy("sog", "cog")
    aside, away = F.radians(F.col("cog0") + F.col("angle_deg") / 2), F.col("miss_m") / 1000
    rows = rows.withColumns({"vx": vx, "vy": vy, "epoch_s": F.col("t") + F.col("_after")})
    north, east = away * F.cos(aside) + F.col("vy") * F.col("_after"), away * F.sin(aside) + F.col("vx") * F.col("_after")
    return rows.withColumns(
        {
            "latitude": F.col("lat0") + F.degrees(north / EARTH_RADIUS_KM),
            "longitude": F.col("lon0") + F.degrees(east / EARTH_RADIUS_KM / F.cos(F.radians("lat0"))),
            "ts": F.timestamp_seconds("epoch_s"), "cog_known": F.lit(True), "name": F.lit(None).cast("string"),
            "time_bucket": F.floor(F.col("epoch_s") / EVERY_S), "mmsi": F.lit(PLANTED_ID),
        }
    )


def detector_recall(
    indexed: DataFrame, angles_deg: Sequence[int] = (30, 90, 180), misses_m: Sequence[int] = (0, 50, 100, 150), params: DetectorParams = DEFAULT_PARAMS
) -> DataFrame:
    """Per angle and distance: the planted meetings, those with any score, those that qualify, and the share of these.

    Each planted vessel meets only its own voyage's vessel, and runs through the detector's pair stages unchanged.
    """
    voyages = materialize(voyage_rows(indexed))
    grid = F.explode(F.array(*[F.struct(F.lit(a).alias("angle_deg"), F.lit(m).alias("miss_m")) for a in angles_deg for m in misses_m]))
    middles = materialize(voyage_middles(voyages))
    meetings = middles.withColumn("_g", grid).select("*", "_g.*").drop("_g").withColumn("vessel", F.col("mmsi"))
    scope = ["vessel", "voyage_no", "angle_deg", "miss_m"]
    # no report further from the meeting can be paired with a planted one
    near = F.abs(F.col("epoch_s") - F.col("t")) <= max(OFFSETS) + 2 * params.bucket_s
    own = voyages.join(meetings.select("mmsi", "t", *scope), ["mmsi", "voyage_no"]).filter(near).select(*scope, *SIDE_COLUMNS)
    planted_ones = planted_reports(meetings).select(*scope, *SIDE_COLUMNS)
    # The voyage's vessel is always A and the planted one B, so neither is dealt out as the other side too. Spark takes
    # the planted reports for as few as the voyages; without the hint it might broadcast them.
    pairs = materialize(proximity_pairs(own, params, scope, others=planted_ones.hint("merge")))
    scores = enc.pair_scores(enc.pair_summary(enc.ping_pair_signals(pairs, params, scope), scope))
    case = ["angle_deg", "miss_m"]
    found = scores.groupBy(*case).agg(F.count("*").alias("n_seen"), F.count_if(enc.qualifies(params)).alias("n_qualified"))
    planted = meetings.groupBy(*case).agg(F.count("*").alias("n_planted"))
    n_seen, n_qualified = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("n_seen", "n_qualified"))
    return planted.join(found, case, "left").select(
        *case, "n_planted", n_seen.alias("n_seen"), n_qualified.alias("n_qualified"), (n_qualified / F.col("n_planted")).alias("recall")
    )
