"""Entry points of the published tables: each takes (spark, data_dir) and returns a DataFrame.

`data_dir` is a folder holding the Parquet tables `pings`, `ping_files` and
`watch_areas`. Stages that several later ones read, and tables that a job maintains, are written under
the session's shared checkpoint folder while the result is put together.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearpass.config import DEFAULT_PARAMS, DEFAULT_RULES
from nearpass.operators import areas, delivery, filters, incident_review, recall, simplification, smoothing, traffic, trajectories
from nearpass.operators import encounter_analytics as ea
from nearpass.operators import track_analytics as ta
from nearpass.operators.anchorages import anchorages as find_anchorages
from nearpass.operators.proximity import INDEXED_COLUMNS, PAIR_COLUMNS, proximity_pairs
from nearpass.operators import tracks
from nearpass.plans import detector
from nearpass.session import materialize, new_run_dir, read_table, use_utc
from nearpass.streaming.vessel_table import VesselTable


CSV_FEED_COLUMNS = [
    "ts", "event_day", "mmsi", "latitude", "longitude", "sog", "cog", "type_of_mobile", "navigational_status", "name",
    "file_id",
]


def _pings(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "pings")


def _stages(spark: SparkSession, data_dir: str, **kw) -> detector.CollisionStages:
    return detector.collision_stages(_pings(spark, data_dir), **kw)


# --- cleaning -------------------------------------------------------------------------------


def area_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.area_pings(_pings(spark, data_dir))


def track_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stages(spark, data_dir).steps.select(
        "mmsi", "ts", "epoch_s", "latitude", "longitude", "time_diff_sec", "dist_to_prev_km", "kept"
    )


def clean_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stages(spark, data_dir).clean


def gps_jump_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.gps_jump_rejects(_stages(spark, data_dir).steps)


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.validation_report(_pings(spark, data_dir))


def valid_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.valid_positions(_pings(spark, data_dir))


def dedupe_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.dedupe_pings(_pings(spark, data_dir))


def period_clean_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = replace(DEFAULT_RULES, period_start="2025-11-10 00:00:00", period_end="2025-11-17 00:00:00")
    return _stages(spark, data_dir, rules=rules).clean.select(
        "mmsi", "time_bucket", "ts", "latitude", "longitude", "sog", "cog", "name"
    )


# --- detector -------------------------------------------------------------------------------


def indexed_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stages(spark, data_dir).indexed.select(*INDEXED_COLUMNS)


def proximity_pairs_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stages(spark, data_dir).pairs.select(*PAIR_COLUMNS)


def proximity_pairs_same_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _stages(spark, data_dir)
    return proximity_pairs(st.indexed, DEFAULT_PARAMS, neighborhood="same_cell").select(*PAIR_COLUMNS)


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return detector.stage_counts(_stages(spark, data_dir))


# --- incidents on the map -------------------------------------------------------------------


# --- encounter analytics --------------------------------------------------------------------


def daily_top_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ea.daily_top_incidents(_stages(spark, data_dir).pairs)


def encounter_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ea.encounter_sessions(_stages(spark, data_dir).signals)


def aligned_collision_score(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _stages(spark, data_dir)
    return ea.aligned_collision_score(st.signals, st.indexed)


def detector_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of planted collisions that the detector finds."""
    return recall.detector_recall(_stages(spark, data_dir).indexed)


def aligned_pair_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _stages(spark, data_dir)
    return ea.aligned_pair_distance(st.signals, st.indexed)


def encounter_cell_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return ea.encounter_cell_heatmap(_stages(spark, data_dir).signals)


def vessel_encounter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ea.vessel_encounter_counts(_stages(spark, data_dir).scores)


def convoy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ea.convoy_pairs(_stages(spark, data_dir).summary)


def encounter_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return ea.encounter_graph_components(_stages(spark, data_dir).summary)


def encounter_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    return ea.encounter_cores(_stages(spark, data_dir).summary)


def collision_score_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return ea.collision_score_sensitivity(_stages(spark, data_dir).indexed)


# --- tracks ---------------------------------------------------------------------------------


def vessel_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ta.vessel_daily_summary(_stages(spark, data_dir).clean)


def voyage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return ta.voyage_segments(ta.voyage_rows(_stages(spark, data_dir).clean))


def track_polylines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ta.track_polylines(ta.voyage_rows(_stages(spark, data_dir).clean))


def smoothed_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return smoothing.smoothed_tracks(ta.voyage_rows(_stages(spark, data_dir).clean))


def simplified_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return simplification.simplified_tracks(ta.voyage_rows(_stages(spark, data_dir).clean))


def course_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ta.course_change_events(_stages(spark, data_dir).clean)


def _positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(filters.valid_positions(_pings(spark, data_dir)))


def shared_id_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    positions = filters.valid_positions(_pings(spark, data_dir))
    return ta.shared_id_tracks(positions.filter(F.col("type_of_mobile") == "Class A"))


def reception_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return ta.reception_gaps(_positions(spark, data_dir))


def ping_interval_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ta.ping_interval_stats(_positions(spark, data_dir))


def vessel_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return ta.vessel_stops(_positions(spark, data_dir))


def anchorages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The harbours and anchorages that vessels use, with their outlines."""
    return find_anchorages(vessel_stops(spark, data_dir))


# --- traffic --------------------------------------------------------------------------------


def cell_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.cell_hourly_traffic(filters.valid_positions(_pings(spark, data_dir)))


def hot_cells_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.hot_cells_top_k(filters.valid_positions(_pings(spark, data_dir)))


def approx_distinct_vessels_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.approx_distinct_vessels_per_cell(filters.valid_positions(_pings(spark, data_dir)))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.approx_speed_quantiles(_stages(spark, data_dir).clean)


def approx_hot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.approx_hot_cells(filters.valid_positions(_pings(spark, data_dir)))


def adaptive_density_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.adaptive_density_cells(filters.valid_positions(_pings(spark, data_dir)))


# --- watch areas ----------------------------------------------------------------------------


def _areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watch_areas")


def multi_area_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return areas.multi_area_pings(_positions(spark, data_dir), _areas(spark, data_dir))


def area_entry_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    return areas.area_entry_exit(areas.area_transitions(_positions(spark, data_dir), _areas(spark, data_dir)))


def area_dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return areas.area_dwell_time(areas.area_transitions(_positions(spark, data_dir), _areas(spark, data_dir)))


def area_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return areas.area_collisions(_pings(spark, data_dir), _areas(spark, data_dir))


# --- vessels and deliveries -----------------------------------------------------------------


def latest_vessel_static(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new stored vessel table with all reports merged into it."""
    table = VesselTable(spark, new_run_dir(spark, "vessels"))
    table.merge(_pings(spark, data_dir), 0)
    return table.vessels()


def file_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.file_delivery_audit(_pings(spark, data_dir), read_table(spark, data_dir, "ping_files"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.late_arrival_report(_pings(spark, data_dir), read_table(spark, data_dir, "ping_files"))


# --- ingest ---------------------------------------------------------------------------------


def collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report application over all delivered reports; returns the report lines it wrote."""
    from nearpass.plans.report import run_collision_report

    return run_collision_report(_pings(spark, data_dir), new_run_dir(spark, "collision-report")).report


def remove_gps_jumps_sequential(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.remove_gps_jumps_sequential(filters.area_pings(_pings(spark, data_dir)))


def lane_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    from nearpass.operators.learning import lane_clusters as lanes

    return lanes(materialize(ta.voyage_segments(ta.voyage_rows(_stages(spark, data_dir).clean))))
