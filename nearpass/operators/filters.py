"""Row filters over raw position reports: the study-area stage, quality counts,
the general position table and exact-repeat removal.

Every predicate is a built-in expression; the simple comparisons (class,
status, speed, course, id range and the bounding box of the circle) reach the
Parquet scan as pushed filters, so row groups outside the area or the speed
band are skipped before any trigonometry runs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nearpass.config import DEFAULT_RULES, EARTH_RADIUS_KM, Circle, CleaningRules
from nearpass.functions.geo import haversine_km
from nearpass.functions.rules import present, valid_mmsi, valid_position
from nearpass.functions.text import contains_any, strip_padding
from nearpass.functions.timeparse import epoch_seconds, parse_report_time

#: Columns that the cleaning rules look at.
CLEANING_COLUMNS = [
    "ts", "mmsi", "latitude", "longitude", "sog", "cog", "type_of_mobile", "navigational_status", "name", "file_id",
]
AREA_PING_COLUMNS = [
    "mmsi", "ts", "latitude", "longitude", "sog", "cog", "navigational_status", "name", "file_id",
]

#: What `valid_positions` keeps of a report besides its vessel and second.
POSITION_COLUMNS = ["ts", "latitude", "longitude", "sog", "cog", "type_of_mobile", "navigational_status", "name"]


def circle_box(circle: Circle) -> tuple[float, float, float, float] | None:
    """Latitude/longitude box holding the whole circle, or None if it spans a pole or the antimeridian."""
    dlat = math.degrees(circle.radius_km / EARTH_RADIUS_KM)
    phi = math.radians(abs(circle.center_lat)) + math.radians(dlat)
    if phi >= math.pi / 2:
        return None
    s = math.sin(circle.radius_km / EARTH_RADIUS_KM / 2) / math.sqrt(
        math.cos(math.radians(abs(circle.center_lat))) * math.cos(phi)
    )
    if s >= 1:
        return None
    dlon = math.degrees(2 * math.asin(s)) * (1 + 1e-9) + 1e-9
    lo, hi = circle.center_lon - dlon, circle.center_lon + dlon
    if lo < -180 or hi > 180:
        return None
    return circle.center_lat - dlat * (1 + 1e-9) - 1e-9, circle.center_lat + dlat * (1 + 1e-9) + 1e-9, lo, hi


def in_circle(lat: Column, lon: Column, circle: Circle) -> Column:
    """Point lies within the circle; a bounding box goes first so it can be pushed to the scan."""
    cond = haversine_km(lat, lon, F.lit(circle.center_lat), F.lit(circle.center_lon)) <= circle.radius_km
    box = circle_box(circle)
    if box is not None:
        cond = lat.between(box[0], box[1]) & lon.between(box[2], box[3]) & cond
    return cond


def with_report_time(pings: DataFrame) -> DataFrame:
    """Add `ts`, the parsed report time (NULL when unreadable); ingested reports have it already."""
    if "timestamp" not in pings.columns:
        return pings
    return pings.withColumn("ts", parse_report_time("timestamp"))


def area_pings(
    pings: DataFrame, rules: CleaningRules = DEFAULT_RULES, circle: Circle | None = None, scope: Sequence[str] = ()
) -> DataFrame:
    """Moving, named Class A reports with a valid id inside the study circle.

    One row per kept raw row; repeats stay repeated. `circle` overrides the
    study area of `rules`. With `rules.period_start`/`period_end` set, only
    reports in that half-open period are kept; of an ingested table, only the
    period's days are read. `scope` names further columns to keep.
    """
    circle = circle or rules.area
    return moving_reports(pings, rules, circle, scope)


def moving_reports(
    pings: DataFrame, rules: CleaningRules = DEFAULT_RULES, circle: Circle | None = None, scope: Sequence[str] = ()
) -> DataFrame:
    """Every area rule but the circle (applied only when `circle` is given)."""
    df = with_report_time(pings)
    lat, lon = F.col("latitude"), F.col("longitude")
    cond = (
        F.col("type_of_mobile").isin(*rules.classes)
        & F.col("navigational_status").isin(*rules.under_way)
        & F.col("sog").between(rules.min_sog, rules.max_sog)
        & F.col("cog").between(0.0, rules.max_cog)
        & (F.col("cog") != 511.0)
        & valid_mmsi("mmsi")
        & present(lat)
        & present(lon)
        & F.col("name").isNotNull()
        & ~contains_any("name", rules.rescue_fragments)
        & F.col("ts").isNotNull()
    )
    if circle is not None:
        cond = cond & in_circle(lat, lon, circle)
    if rules.period_start is not None:
        cond = cond & (F.col("ts") >= F.to_timestamp(F.lit(rules.period_start)))
    if rules.period_end is not None:
        cond = cond & (F.col("ts") < F.to_timestamp(F.lit(rules.period_end)))
    return on_period_days(df, rules).filter(cond).select(*scope, *AREA_PING_COLUMNS)


def on_period_days(reports: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """The reports of days that the rules' period touches; of a table stored by `event_day`, no other day is read."""
    if "event_day" not in reports.columns:
        return reports
    if rules.period_start is not None:
        reports = reports.filter(F.col("event_day") >= F.to_date(F.to_timestamp(F.lit(rules.period_start))))
    if rules.period_end is not None:
        last_instant = F.to_timestamp(F.lit(rules.period_end)) - F.expr("interval 1 microsecond")
        reports = reports.filter(F.col("event_day") <= F.to_date(last_instant))
    return reports


VALIDATION_RULES = [
    "ts_unparsed", "position_missing", "mmsi_missing", "not_class_a", "course_out_of_range",
    "not_under_way", "excluded_name", "invalid_mmsi", "speed_out_of_band", "outside_area",
]


def validation_report(pings: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """How many raw rows fail each cleaning rule, tested independently, in one scan."""
    df = with_report_time(pings)
    lat, lon, cog, sog, mmsi = (F.col(c) for c in ("latitude", "longitude", "cog", "sog", "mmsi"))
    has_pos = present(lat) & present(lon)
    area = rules.area
    fails = {
        "ts_unparsed": F.col("ts").isNull(),
        "position_missing": ~has_pos,
        "mmsi_missing": mmsi.isNull(),
        "not_class_a": ~F.coalesce(F.col("type_of_mobile").isin(*rules.classes), F.lit(False)),
        "course_out_of_range": ~F.coalesce(cog.between(0.0, rules.max_cog) & (cog != 511.0), F.lit(False)),
        "not_under_way": ~F.coalesce(F.col("navigational_status").isin(*rules.under_way), F.lit(False)),
        "excluded_name": F.col("name").isNull() | F.coalesce(contains_any("name", rules.rescue_fragments), F.lit(False)),
        "invalid_mmsi": mmsi.isNotNull() & ~valid_mmsi(mmsi),
        "speed_out_of_band": ~F.coalesce(sog.between(rules.min_sog, rules.max_sog), F.lit(False)),
        "outside_area": has_pos
        & F.coalesce(haversine_km(lat, lon, F.lit(area.center_lat), F.lit(area.center_lon)) > area.radius_km, F.lit(False)),
    }
    counts = df.agg(
        F.count(F.lit(1)).alias("n_all"),
        *[F.count_if(fails[r]).alias(r) for r in VALIDATION_RULES],
    )
    stacked = ", ".join(f"'{r}', `{r}`" for r in VALIDATION_RULES)
    long = counts.selectExpr("n_all", f"stack({len(VALIDATION_RULES)}, {stacked}) as (rule, n_failed)")
    return long.select(
        "rule",
        F.col("n_failed").cast("bigint").alias("n_failed"),
        F.when(F.col("n_all") == 0, F.lit(0.0))
        .otherwise(F.col("n_failed") / F.col("n_all"))
        .cast("double")
        .alias("share_failed"),
    )


def valid_positions(pings: DataFrame) -> DataFrame:
    """All transponders: parseable time, valid ship id and a position; one row per (mmsi, second).

    Per (mmsi, epoch_s) the earliest report is kept (ties by position, speed,
    course, NULLs last); the choice is a min over a struct, for which Spark sorts
    the rows. Few reports share a second, so sorting them before the exchange too
    would take memory for whole input files and save nothing: they are first dealt
    by (mmsi, epoch_s), which the group-by reuses.
    """
    df = with_report_time(pings)
    df = df.filter(F.col("ts").isNotNull() & valid_mmsi("mmsi") & valid_position("latitude", "longitude"))
    df = df.withColumn("epoch_s", epoch_seconds("ts"))

    def nulls_last(c):
        return F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v"))

    best = F.min(
        F.struct(
            F.col("ts").alias("ts"),
            nulls_last("latitude").alias("k_lat"),
            nulls_last("longitude").alias("k_lon"),
            nulls_last("sog").alias("k_sog"),
            nulls_last("cog").alias("k_cog"),
            # Beyond the rule's keys, the remaining fields make the choice deterministic.
            nulls_last("type_of_mobile").alias("k_cls"),
            nulls_last("navigational_status").alias("k_nav"),
            nulls_last("name").alias("k_name"),
            F.col("latitude"), F.col("longitude"), F.col("sog"), F.col("cog"),
            F.col("type_of_mobile"), F.col("navigational_status"), F.col("name"),
        )
    ).alias("b")
    picked = df.select("mmsi", "epoch_s", *POSITION_COLUMNS).repartition("mmsi", "epoch_s").groupBy("mmsi", "epoch_s").agg(best)
    return picked.select(
        "mmsi",
        "epoch_s",
        F.col("b.ts").alias("ts"),
        F.col("b.latitude").alias("latitude"),
        F.col("b.longitude").alias("longitude"),
        F.col("b.sog").alias("sog"),
        F.col("b.cog").alias("cog"),
        _trimmed_or_null(F.col("b.type_of_mobile")).alias("type_of_mobile"),
        _trimmed_or_null(F.col("b.navigational_status")).alias("navigational_status"),
        strip_padding(F.col("b.name")).alias("name"),
    )


def _trimmed_or_null(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t == "", F.lit(None)).otherwise(t)


def dedupe_pings(pings: DataFrame) -> DataFrame:
    """One row per group of exact repeats (every column but file_id equal, NULL = NULL, NaN = NaN).

    Spark's grouping already treats NULLs as equal and normalises NaN, so a
    plain group-by over all other columns is exact. Few reports are repeated, so
    grouping them before the exchange would only fill memory and spill: they are
    first dealt by their columns without fractions, which the group-by reuses.
    """
    keys = [c for c in pings.columns if c != "file_id"]
    whole = [f.name for f in pings.schema if f.name in keys and not isinstance(f.dataType, T.FractionalType)]
    grouped = pings.repartition(*whole).groupBy(*keys).agg(
        F.min("file_id").alias("file_id"), F.count(F.lit(1)).alias("copies")
    )
    return grouped.select(*pings.columns, "copies")
