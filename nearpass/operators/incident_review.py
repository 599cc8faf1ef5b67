"""What a reviewer wants to know about each incident: who had to give way, and what the vessels did afterwards.

Incidents meet the reports by vessel and stretch of time, so a busy vessel's reports are spread over many keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearpass.config import DEFAULT_PARAMS
from nearpass.functions.geo import course_difference
from nearpass.operators.sequence import with_neighbours


def around(incidents: DataFrame, reports: DataFrame, before_s: int, after_s: int) -> DataFrame:
    """(rank, side, c, ...) with the reports of both vessels from `before_s` before to `after_s` after each incident.

    `c` is the incident's time in whole seconds; `side` is 1 or 2.
    """
    stretch = max(before_s, after_s, 1)
    sides = F.array(*[F.struct(F.lit(i).alias("side"), F.col(f"mmsi{i}").alias("mmsi")) for i in (1, 2)])
    vessels = incidents.select("rank", F.unix_seconds("collision_time").alias("c"), F.explode(sides).alias("v")).select("rank", "c", "v.*")
    first, last = F.floor((F.col("c") - before_s) / stretch), F.floor((F.col("c") + after_s) / stretch)
    wanted = vessels.withColumn("_stretch", F.explode(F.sequence(first, last)))
    found = wanted.join(reports.withColumn("_stretch", F.floor(F.col("epoch_s") / stretch)), ["mmsi", "_stretch"])
    return found.filter(F.col("epoch_s").between(F.col("c") - before_s, F.col("c") + after_s)).drop("_stretch")


def incident_aftermath(incidents: DataFrame, positions: DataFrame, window_s: int = 600, chunk_s: int = DEFAULT_PARAMS.chunk_s) -> DataFrame:
    """Two rows per incident: how fast each vessel was before and after, whether it stopped, and how long it then was silent.

    `positions` hold reports of any class and speed, one per vessel and second. Speeds that
    are not available are passed over.
    """
    reports = positions.select("mmsi", "epoch_s", "ts", "sog", F.floor(F.col("epoch_s") / chunk_s).alias("_chunk"))
    reports = with_neighbours(reports, ["mmsi"], "_chunk", ["epoch_s"], ["epoch_s"], prev=False, nxt=True)
    after = F.col("epoch_s") > F.col("c")
    speed = F.when(F.col("sog").between(0.0, 102.2), F.col("sog"))
    seen = around(incidents, reports, window_s, window_s).groupBy("rank", "side").agg(
        F.count_if(after).alias("n_after"),
        F.avg(F.when(~after, speed)).alias("sog_before"),
        F.avg(F.when(after, speed)).alias("sog_after"),
        F.min(F.when(after & (speed < 0.5), F.struct("epoch_s", "ts"))).alias("stopped"),
        F.max(F.struct("epoch_s", "ts", "next_epoch_s")).alias("last"),
    )
    sides = F.array(*[F.struct(F.lit(i).alias("side"), F.col(f"mmsi{i}").alias("mmsi"), F.col(f"name{i}").alias("name")) for i in (1, 2)])
    vessels = incidents.select("rank", F.explode(sides).alias("v")).select("rank", "v.*")
    return vessels.join(seen, ["rank", "side"], "left").select(
        "rank", "mmsi", "name", F.coalesce("n_after", F.lit(0)).cast("bigint").alias("n_after"), "sog_before", "sog_after",
        F.col("stopped.ts").alias("stopped_at"), F.col("last.ts").alias("last_heard"),
        (F.col("last.next_epoch_s") - F.col("last.epoch_s")).alias("silent_s"),
    )


def relative_bearing(east: Column, north: Column, cog: Column) -> Column:
    """Direction of an offset as seen from a vessel's bow, clockwise in [0, 360); no offset counts as north."""
    turned = F.pmod(F.degrees(F.atan2(east, north)) - cog, F.lit(360.0))
    return F.when(turned < 360.0, turned).otherwise(F.when(turned.isNotNull(), 0.0))


def incident_right_of_way(incidents: DataFrame, indexed: DataFrame, before_s: int = 600) -> DataFrame:
    """How the vessels of each incident met when both were first in view, and which of them had to give way.

    A vessel that comes up from more than 22.5 degrees behind the other's beam overtakes and gives way. Vessels
    on nearly opposite courses meet head-on. Otherwise the one that has the other on its starboard side gives way.
    """
    rows = around(incidents, indexed.filter("cog_known").select("mmsi", "epoch_s", "ts", "latitude", "longitude", "cog", "time_bucket"), before_s, 0)
    state = F.struct("ts", "latitude", "longitude", "cog")
    both = rows.groupBy("rank", "time_bucket").agg(*[F.min(F.when(F.col("side") == i, state)).alias(f"v{i}") for i in (1, 2)])
    both = both.filter("v1 is not null and v2 is not null")
    seen = both.groupBy("rank").agg(F.min(F.struct("time_bucket", "v1", "v2")).alias("s")).select("rank", "s.v1", "s.v2")
    # east by north, each in the same unit, so that the earth's size does not matter
    north = F.radians(F.col("v2.latitude") - F.col("v1.latitude"))
    east = F.radians(F.col("v2.longitude") - F.col("v1.longitude")) * F.cos(F.radians((F.col("v1.latitude") + F.col("v2.latitude")) / 2))
    apart = (north != 0) | (east != 0)
    back = [F.when(apart, -x).otherwise(0.0) for x in (east, north)]
    seen = seen.select(
        "rank", F.col("v1.ts").alias("seen_at"), course_difference("v1.cog", "v2.cog").alias("_between"),
        relative_bearing(east, north, F.col("v1.cog")).alias("bearing1_deg"), relative_bearing(*back, F.col("v2.cog")).alias("bearing2_deg"),
    )
    b1, b2 = F.col("bearing1_deg"), F.col("bearing2_deg")
    astern1, astern2 = ((b > 112.5) & (b < 247.5) for b in (b2, b1))
    kind = (
        F.when(b1.isNull() | (astern1 & astern2), "unclear").when(astern1 | astern2, "overtaking")
        .when(F.col("_between") >= 170, "head_on").when((b1 < 180) != (b2 < 180), "crossing").otherwise("unclear")
    )
    gives_way = F.when(F.col("encounter_type") == "overtaking", F.when(astern1, F.col("mmsi1")).otherwise(F.col("mmsi2")))
    gives_way = gives_way.when(F.col("encounter_type") == "crossing", F.when(b1 < 180, F.col("mmsi1")).otherwise(F.col("mmsi2")))
    found = incidents.select("rank", "mmsi1", "mmsi2").join(seen, "rank", "left").withColumn("encounter_type", kind)
    return found.select("rank", "mmsi1", "mmsi2", "seen_at", "bearing1_deg", "bearing2_deg", "encounter_type", gives_way.alias("give_way_mmsi"))
