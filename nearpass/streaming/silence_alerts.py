"""Alerts for moving vessels in the study area that have stopped sending, kept right as late reports arrive.

Under a root folder are kept

- `reports`  what can place a vessel in time, by report day and batch (only added to);
- `silences` alerts whose silence ended on the day it began, by day;
- `ends`     each vessel's first and last report of a day, by day.

A delivery recomputes only the days it has reports of. What a vessel's silence
over midnight means follows from `ends` when the alerts are read, so a report may be any number of days late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearpass.config import DEFAULT_PARAMS, DEFAULT_RULES, CleaningRules
from nearpass.operators.filters import CLEANING_COLUMNS, in_circle, valid_positions, with_report_time
from nearpass.operators.sequence import with_neighbours
from nearpass.session import materialize
from nearpass.streaming.deliveries import run_deliveries
from nearpass.streaming.stored_tables import StoredTables

ALERT = ["mmsi", "silent_since", "latitude", "longitude", "sog", "heard_again"]


class SilenceAlerts(StoredTables):
    """The stored tables, the handler that maintains them, and the alerts that follow from them."""

    def __init__(self, spark: SparkSession, root: str, silence_s: int = 1800, rules: CleaningRules = DEFAULT_RULES):
        super().__init__(spark, root)
        self.silence_s, self.rules = silence_s, rules

    def _moving_in_area(self) -> Column:
        moving = F.col("sog").between(self.rules.min_sog, self.rules.max_sog)
        return F.coalesce(moving & in_circle(F.col("latitude"), F.col("longitude"), self.rules.area), F.lit(False))

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Add a delivery's reports and recompute their days."""
        reports = with_report_time(batch).select(*CLEANING_COLUMNS).filter("ts is not null and mmsi is not null")
        reports = materialize(reports.withColumns({"day": F.to_date("ts"), "batch_id": F.lit(batch_id)}))
        days = sorted(r["day"] for r in reports.select("day").distinct().collect())
        if not days:
            return
        self._write(reports, "reports", ["day", "batch_id"])
        positions = valid_positions(self._on("reports", days).drop("day", "batch_id")).select("mmsi", "epoch_s", "ts", "latitude", "longitude", "sog")
        # stored first: a report's neighbours are looked up in the same rows, which would be worked out twice
        positions = materialize(positions).withColumns({"day": F.to_date("ts"), "_chunk": F.floor(F.col("epoch_s") / DEFAULT_PARAMS.chunk_s)})
        # stored once for both tables
        positions = materialize(with_neighbours(positions, ["mmsi", "day"], "_chunk", ["epoch_s"], ["epoch_s", "ts"], prev=False, nxt=True))
        silent = self._moving_in_area() & (F.col("next_epoch_s") - F.col("epoch_s") > self.silence_s)
        silences = positions.filter(silent).select("mmsi", F.col("ts").alias("silent_since"), "latitude", "longitude", "sog", F.col("next_ts").alias("heard_again"), "day")
        self._write(silences, "silences", "day", days)
        last = F.max(F.struct("epoch_s", "ts", "latitude", "longitude", "sog")).alias("last")
        ends = positions.groupBy("mmsi", "day").agg(F.min(F.struct("epoch_s", "ts")).alias("first"), last)
        self._write(ends, "ends", "day", days)

    def alerts(self) -> DataFrame:
        """One row per standing alert; `heard_again` is null while the vessel is silent."""
        ends = self._read("ends")
        heard = ends.agg(F.max("last.epoch_s").alias("latest"))
        after = F.lead("first").over(Window.partitionBy("mmsi").orderBy("day"))
        over_midnight = ends.withColumn("after", after).select("mmsi", "last.*", "after").crossJoin(F.broadcast(heard))  # one row
        until = F.coalesce("after.epoch_s", "latest")
        over_midnight = over_midnight.filter(self._moving_in_area() & (until - F.col("epoch_s") > self.silence_s))
        over_midnight = over_midnight.select("mmsi", F.col("ts").alias("silent_since"), "latitude", "longitude", "sog", F.col("after.ts").alias("heard_again"))
        return self._read("silences").select(*ALERT).unionByName(over_midnight)


def watch_silences(spark: SparkSession, landing: str, root: str, checkpoint: str, files_per_batch: int = 1) -> SilenceAlerts:
    """Run (or resume) the alerts over every delivered file in `landing`."""
    alerts = SilenceAlerts(spark, root)
    run_deliveries(spark, landing, checkpoint, alerts.handle, files_per_batch)
    return alerts
