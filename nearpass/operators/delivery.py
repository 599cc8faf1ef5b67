"""Delivery monitoring: what each delivered file held and how late reports arrive.

Reports are aggregated per file (map-side) before they meet the file
manifest, so the join sees one row per file, not one per report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearpass.operators.filters import with_report_time
from nearpass.operators.sequence import global_rank


def file_delivery_audit(pings: DataFrame, files: DataFrame) -> DataFrame:
    """Per delivered file: rows, unreadable rows, rows of earlier/later days, time range, delay, arrival order."""
    df = with_report_time(pings)
    per_file = df.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("ts").isNull()).alias("n_unparsed"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    per_day = df.filter(F.col("ts").isNotNull()).groupBy("file_id", F.to_date("ts").alias("_d")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    days = per_day.join(files.select("file_id", "file_day"), on="file_id", how="inner").groupBy("file_id").agg(
        F.sum(F.when(F.col("_d") < F.col("file_day"), F.col("_n")).otherwise(0)).alias("n_late"),
        F.sum(F.when(F.col("_d") > F.col("file_day"), F.col("_n")).otherwise(0)).alias("n_early"),
    )
    ranked = global_rank(files, [F.col("delivered_at").asc(), F.col("file_id").asc()], "arrival_rank")
    out = ranked.join(per_file, on="file_id", how="left").join(days, on="file_id", how="left")
    day_end = F.unix_micros(F.to_timestamp(F.date_add("file_day", 1)))
    delay = (F.unix_micros("delivered_at") - day_end) / F.lit(3_600_000_000.0)
    return out.select(
        "file_id", "file_name", "file_day", "delivered_at",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_unparsed", F.lit(0)).cast("bigint").alias("n_unparsed"),
        F.coalesce("n_late", F.lit(0)).cast("bigint").alias("n_late"),
        F.coalesce("n_early", F.lit(0)).cast("bigint").alias("n_early"),
        "first_ts", "last_ts",
        delay.alias("delay_hours"),
        "arrival_rank",
    )


def late_arrival_report(pings: DataFrame, files: DataFrame) -> DataFrame:
    """Rows per (report day, days between the report's day and its file's day), with the day's share."""
    df = with_report_time(pings).filter(F.col("ts").isNotNull())
    per_file_day = df.groupBy("file_id", F.to_date("ts").alias("report_day")).agg(F.count(F.lit(1)).alias("_n"))
    joined = per_file_day.join(files.select("file_id", "file_day"), on="file_id", how="inner")
    counts = joined.groupBy("report_day", F.datediff("file_day", "report_day").alias("lateness_days")).agg(
        F.sum("_n").cast("bigint").alias("n_rows")
    )
    w = Window.partitionBy("report_day")
    return counts.select(
        "report_day",
        F.col("lateness_days").cast("int"),
        "n_rows",
        (F.col("n_rows") / F.sum("n_rows").over(w)).alias("share"),
    )
