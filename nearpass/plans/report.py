"""The collision report application: detection over delivered reports, with its outputs written.

Writes under `output_dir`: stage row counts, the two diagnostics tables
(closest pairs, top candidates), the formatted report of the winner (a text
file, one "label: value" line per field) and the trajectories around it.
Stops with `EmptyStageError` when no report survives filtering or cleaning;
when nothing qualifies it finishes with an empty report and no trajectories.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearpass.config import DEFAULT_PARAMS, DEFAULT_RULES, CleaningRules, DetectorParams
from nearpass.operators import encounters as enc
from nearpass.operators.trajectories import incident_trajectories
from nearpass.plans.detector import CollisionStages, collision_stages, stage_counts
from nearpass.session import materialize

REPORT_LABELS = [
    "Vessel A", "MMSI A", "Vessel B", "MMSI B", "Timestamp", "Latitude", "Longitude", "Distance", "CPA hits", "Time span",
]


class EmptyStageError(RuntimeError):
    """No report survived a stage that must not be empty."""


def incident_report(incidents: DataFrame) -> DataFrame:
    """The winner (rank 1) as ten labelled text lines: names, ids, UTC time, position, distance, hits, span."""
    one = incidents.filter(F.col("rank") == 1)
    values = [
        F.col("name1"),
        F.col("mmsi1").cast("string"),
        F.col("name2"),
        F.col("mmsi2").cast("string"),
        F.concat(F.date_format("collision_time", "yyyy-MM-dd HH:mm:ss"), F.lit(" UTC")),
        F.format_string("%.6f", F.col("lat")),
        F.format_string("%.6f", F.col("lon")),
        F.concat(F.format_string("%.1f", F.round(F.col("distance_km") * 1000, 1)), F.lit(" m")),
        F.concat(F.col("confidence_hits").cast("string"), F.lit(" ping-pairs")),
        F.concat(F.col("time_span_s").cast("string"), F.lit(" s")),
    ]
    lines = F.array(
        *[
            F.struct(F.lit(i + 1).alias("line_no"), F.lit(label).alias("label"), v.alias("value"))
            for i, (label, v) in enumerate(zip(REPORT_LABELS, values))
        ]
    )
    return one.select(F.explode(lines).alias("l")).select(
        F.col("l.line_no").cast("int").alias("line_no"), "l.label", "l.value"
    )


@dataclass(frozen=True)
class ReportRun:
    report: DataFrame
    stage_counts: DataFrame
    output_dir: str
    stages: CollisionStages


def run_collision_report(
    pings: DataFrame,
    output_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
    params: DetectorParams = DEFAULT_PARAMS,
) -> ReportRun:
    """Detect the most likely collision in `pings` and write every output of the application."""
    stages = collision_stages(pings, rules, params)
    counts = materialize(stage_counts(stages))
    counts.write.mode("overwrite").parquet(f"{output_dir}/stage_counts")
    n = {r["stage"]: r["n_rows"] for r in counts.collect()}
    for stage in ("area_filtered", "clean"):
        if n.get(stage, 0) == 0:
            raise EmptyStageError(f"no reports left after stage {stage}")
    enc.closest_pairs(stages.summary, params).write.mode("overwrite").parquet(f"{output_dir}/closest_pairs")
    enc.top_candidates(stages.qualified, params).write.mode("overwrite").parquet(f"{output_dir}/top_candidates")
    winner = materialize(enc.top_incidents(stages.qualified, 1))
    report = incident_report(winner)
    lines = report.orderBy("line_no").select(F.concat_ws(": ", "label", "value").alias("value"))
    # Ten lines at most: one small file.
    lines.coalesce(1).write.mode("overwrite").text(f"{output_dir}/report")
    incident_trajectories(stages.clean, winner, params.trajectory_half_window_s, top=1).write.mode(
        "overwrite"
    ).parquet(f"{output_dir}/trajectories")
    return ReportRun(report, counts, output_dir, stages)
