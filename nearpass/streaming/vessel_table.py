"""The stored vessel table, kept current by merging deliveries in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearpass.operators.vessels import latest_vessel_static, merge_vessel_static, vessel_static_state
from nearpass.streaming.deliveries import run_deliveries
from nearpass.streaming.versions import VersionedTable


class VesselTable:
    """Latest static data per vessel under `root`, one complete version per merged batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(spark, root)

    def merge(self, reports: DataFrame, batch_id: int) -> None:
        """Fold a delivery in: per field the value with the latest report time stays."""
        state = vessel_static_state(reports)
        earlier = self.table.read(before=batch_id)
        self.table.write(state if earlier is None else merge_vessel_static(earlier, state), batch_id)

    def vessels(self) -> DataFrame:
        """One row per vessel with each field's latest known value."""
        return latest_vessel_static(self.table.read())


def maintain_vessels(spark: SparkSession, landing: str, root: str, checkpoint: str, files_per_batch: int = 1) -> VesselTable:
    """Merge every delivered file in `landing` that was not merged yet."""
    table = VesselTable(spark, root)
    run_deliveries(spark, landing, checkpoint, table.merge, files_per_batch)
    return table
