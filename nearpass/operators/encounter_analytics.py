"""Analyses built on the matched report pairs and the per-pair summaries:
meetings, time-aligned distance, where encounters happen, who meets whom,
convoys, encounter groups and the sensitivity of the winner to the radii.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearpass.config import DEFAULT_PARAMS, DetectorParams
from nearpass.functions.geo import grid_cell, haversine_km
from nearpass.operators import encounters as enc
from nearpass.operators.components import component_labels
from nearpass.operators.sequence import run_numbers, with_neighbours
from nearpass.session import materialize


def daily_top_incidents(pairs: DataFrame, params: DetectorParams = DEFAULT_PARAMS, k: int = 3) -> DataFrame:
    """The k most likely collisions of each UTC day, every pair statistic taken within the day."""
    by_day = pairs.withColumn("day", F.to_date("ts_a"))
    signals = enc.ping_pair_signals(by_day, params, scope=["day"])
    scores = enc.pair_scores(enc.pair_summary(signals, scope=["day"]))
    top = enc.top_incidents_per(enc.qualified_pairs(scores, params), ["day"], k)
    return top.select(
        "day", "rank", "mmsi1", "mmsi2", "collision_time", "lat", "lon", "distance_km", "confidence_hits",
        "collision_score",
    )


def number_meetings(signals: DataFrame, gap_s: int = 600) -> DataFrame:
    """Add `session_no`: a pair's matched report pairs form a new meeting after a gap longer than `gap_s`."""
    keys = ["mmsi_a", "mmsi_b"]
    df = with_neighbours(signals, keys, enc.PCHUNK, ["epoch_a"], ["epoch_a"], prev=True, prefix_prev="_s_prev_")
    df = df.withColumn(
        "_start",
        F.col("_s_prev_epoch_a").isNull() | ((F.col("epoch_a") - F.col("_s_prev_epoch_a")) > gap_s),
    )
    return run_numbers(df, keys, enc.PCHUNK, ["epoch_a"], "_start", "session_no").drop("_start", "_s_prev_epoch_a")


def encounter_sessions(signals: DataFrame, gap_s: int = 600) -> DataFrame:
    """One row per meeting of each pair: when, how many report pairs, how close."""
    return number_meetings(signals, gap_s).groupBy("mmsi_a", "mmsi_b", "session_no").agg(
        F.min("ts_a").alias("start_ts"),
        F.max("ts_a").alias("end_ts"),
        F.count(F.lit(1)).alias("n_points"),
        F.min("dist_km").alias("min_dist"),
        F.count_if(F.col("cpa_valid")).alias("n_cpa_valid"),
    )


def pair_meeting_scores(signals: DataFrame, params: DetectorParams = DEFAULT_PARAMS, gap_s: int = 600) -> DataFrame:
    """Score and gate every meeting by itself, so pairs that meet again much later can still qualify.

    Approach, departure and closing speed look only at neighbours within the meeting.
    """
    scope = ["session_no"]
    meetings = materialize(number_meetings(signals, gap_s))
    scores = enc.pair_scores(enc.pair_summary(enc.add_motion_signals(meetings, scope), scope))
    return scores.select(
        "mmsi_a", "mmsi_b", "session_no", "name1", "name2", "start_ts", "end_ts", "n_points", "time_span_s", "min_dist",
        F.col("closest.ts_a").alias("closest_time"), F.col("closest.lat_a").alias("lat"), F.col("closest.lon_a").alias("lon"),
        "collision_score", enc.qualifies(params).alias("qualified"),
    )


def with_aligned_position(signals: DataFrame, indexed: DataFrame, max_gap_s: int = 120) -> DataFrame:
    """Add B's position at A's report time (`aligned_lat_b`, `aligned_lon_b`) and the distance to it.

    An as-of lookup as a bucketed equi-join: B's reports are keyed by
    (mmsi, bucket of max_gap_s seconds); each A row looks at the buckets its
    ±max_gap_s window covers. Only reports that close can interpolate, so the
    lookup never needs anything farther away. All three columns are NULL where
    B has no reports near enough on both sides.
    """
    micros = max_gap_s * 1_000_000
    key = ["mmsi_a", "mmsi_b", "epoch_a"]
    a = signals.select(*key, F.unix_micros("ts_a").alias("_ta"))
    a = a.withColumn(
        "_bk",
        F.explode(F.sequence(F.floor((F.col("_ta") - micros) / micros), F.floor((F.col("_ta") + micros) / micros))),
    )
    b = indexed.select(
        F.col("mmsi").alias("mmsi_b"),
        F.unix_micros("ts").alias("_tb"),
        F.col("latitude").alias("_lat"),
        F.col("longitude").alias("_lon"),
    ).withColumn("_bk", F.floor(F.col("_tb") / micros))
    near = a.join(b, on=["mmsi_b", "_bk"], how="inner").filter(F.abs(F.col("_tb") - F.col("_ta")) <= micros)
    before = F.max(F.when(F.col("_tb") <= F.col("_ta"), F.struct("_tb", "_lat", "_lon")))
    after = F.min(F.when(F.col("_tb") >= F.col("_ta"), F.struct("_tb", "_lat", "_lon")))
    df = signals.join(near.groupBy(*key).agg(before.alias("_p"), after.alias("_n")), on=key, how="left")
    p, n, at = F.col("_p"), F.col("_n"), F.unix_micros("ts_a")
    frac = (at - p["_tb"]) / (n["_tb"] - p["_tb"])
    both = p.isNotNull() & n.isNotNull() & ((n["_tb"] - p["_tb"]) <= micros)

    def place(field: str) -> Column:
        return (
            F.when(p["_tb"] == at, p[field]).when(n["_tb"] == at, n[field])
            .when(both, p[field] + (n[field] - p[field]) * frac)
        )

    df = df.withColumn("aligned_lat_b", place("_lat")).withColumn("aligned_lon_b", place("_lon")).drop("_p", "_n")
    return df.withColumn("aligned_dist_km", haversine_km("lat_a", "lon_a", "aligned_lat_b", "aligned_lon_b"))


def aligned_pair_distance(signals: DataFrame, indexed: DataFrame, max_gap_s: int = 120) -> DataFrame:
    """Distance from A to B's position at A's report time (B interpolated linearly in time)."""
    aligned = with_aligned_position(signals, indexed, max_gap_s)
    return aligned.select("mmsi_a", "mmsi_b", "epoch_a", "dist_km", "aligned_dist_km")


def aligned_collision_score(signals: DataFrame, indexed: DataFrame, params: DetectorParams = DEFAULT_PARAMS) -> DataFrame:
    """Each pair's score from reports up to 59 s apart beside the one from positions at the same instant.

    Report pairs whose B position cannot be placed at A's time are left out of the
    aligned score; a pair without any other has no aligned values and does not qualify.
    """
    def scored(rows: DataFrame, prefix: str, count: str) -> DataFrame:
        scores = enc.pair_scores(enc.pair_summary(rows))
        return scores.select(
            "mmsi_a", "mmsi_b", F.col("n_points").alias(count), F.col("min_dist").alias(f"{prefix}_min_dist"),
            F.col("collision_score").alias(f"{prefix}_score"), enc.qualifies(params).alias(f"{prefix}_qualified"),
        )

    aligned = with_aligned_position(signals, indexed).filter(F.col("aligned_dist_km").isNotNull())
    aligned = aligned.withColumns({"lat_b": F.col("aligned_lat_b"), "lon_b": F.col("aligned_lon_b"), "dist_km": F.col("aligned_dist_km")})
    # Stored: the pair windows read their input twice.
    again = enc.add_motion_signals(materialize(enc.add_cpa(aligned, params)))
    both = scored(signals, "reported", "n_reported").join(scored(again, "aligned", "n_aligned"), ["mmsi_a", "mmsi_b"], "left")
    return both.select(
        "mmsi_a", "mmsi_b", F.coalesce("n_aligned", F.lit(0)).cast("bigint").alias("n_aligned"),
        "reported_min_dist", "aligned_min_dist", "reported_score", "aligned_score",
        "reported_qualified", F.coalesce("aligned_qualified", F.lit(False)).alias("aligned_qualified"),
    )


def incident_manoeuvres(incidents: DataFrame, clean: DataFrame, before_s: int = 600) -> DataFrame:
    """Turns and speed change of both vessels in the `before_s` seconds up to each incident.

    Incidents meet the clean reports by vessel and time bucket. A vessel has one
    clean report per 30 s, so a window of one incident holds few rows.
    """
    at = F.unix_seconds("collision_time")
    sides = F.array(*[F.struct(F.lit(i).alias("side"), F.col(f"mmsi{i}").alias("mmsi"), F.col(f"name{i}").alias("name")) for i in (1, 2)])
    vessels = incidents.select("rank", at.alias("_c"), F.explode(sides).alias("v")).select("rank", "_c", "v.*")
    bucket = F.floor(F.col("_c") / before_s)
    wanted = vessels.select("rank", "mmsi", "_c", F.explode(F.array(bucket - 1, bucket)).alias("_bk"))
    reports = clean.select("mmsi", "epoch_s", "ts", "sog", "cog", F.floor(F.col("epoch_s") / before_s).alias("_bk"))
    rows = wanted.join(reports, ["mmsi", "_bk"]).filter(F.col("epoch_s").between(F.col("_c") - before_s, F.col("_c")))

    known = F.col("cog").between(0.0, 359.9)
    track = Window.partitionBy("rank", "mmsi", known).orderBy("epoch_s")
    # Rounded before wrapping: a turn by exactly half a circle counts as positive.
    change = F.round(F.col("cog") - F.lag("cog").over(track), 6)
    turn = F.when(known, F.round(180 - F.pmod(180 - change, F.lit(360.0)), 1))
    rows = rows.withColumn("turn", turn)
    largest = F.max(F.when(F.col("turn").isNotNull(), F.struct(F.abs("turn").alias("size"), (-F.col("epoch_s")).alias("early"), "turn", "ts")))
    moves = rows.groupBy("rank", "mmsi").agg(
        F.count(F.lit(1)).alias("n_pings"),
        F.round(F.sum("turn"), 1).alias("net_turn_deg"),
        largest.alias("_l"),
        (F.max_by("sog", "epoch_s") - F.min_by("sog", "epoch_s")).alias("speed_change_kn"),
    )
    df = vessels.join(moves, ["rank", "mmsi"], "left").withColumn("_size", F.coalesce(F.abs("net_turn_deg"), F.lit(0.0)))
    both = Window.partitionBy("rank")
    return df.select(
        "rank", "mmsi", "name", F.coalesce("n_pings", F.lit(0)).cast("bigint").alias("n_pings"), "net_turn_deg",
        F.col("_l.turn").alias("largest_turn_deg"), F.col("_l.ts").alias("turned_at"), "speed_change_kn",
        (F.col("_size") > F.min("_size").over(both)).alias("turned_more"),
    )


def encounter_cell_heatmap(signals: DataFrame, cell_deg: float = 0.02) -> DataFrame:
    """Close-range report pairs and vessel pairs per grid cell of vessel A's position."""
    df = signals.withColumn("lat_cell", grid_cell("lat_a", cell_deg)).withColumn(
        "lon_cell", grid_cell("lon_a", cell_deg)
    )
    # Distinct pairs per cell: de-duplicate (cell, pair) first, which aggregates map-side.
    pairs = df.groupBy("lat_cell", "lon_cell", "mmsi_a", "mmsi_b").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("cpa_valid")).alias("_v"),
        F.min("dist_km").alias("_d"),
    )
    return pairs.groupBy("lat_cell", "lon_cell").agg(
        F.sum("_n").cast("bigint").alias("n_ping_pairs"),
        F.count(F.lit(1)).alias("n_vessel_pairs"),
        F.sum("_v").cast("bigint").alias("n_cpa_valid"),
        F.min("_d").alias("min_dist"),
    )


def vessel_encounter_counts(scores: DataFrame, params: DetectorParams = DEFAULT_PARAMS) -> DataFrame:
    """Per vessel: partners within the candidate radius, qualified partners, closest approach."""
    q = enc.qualifies(params).cast("int")
    base = scores.select("mmsi_a", "mmsi_b", "min_dist", q.alias("_q"))
    sides = base.select(F.col("mmsi_a").alias("mmsi"), "min_dist", "_q").unionByName(
        base.select(F.col("mmsi_b").alias("mmsi"), "min_dist", "_q")
    )
    return sides.groupBy("mmsi").agg(
        F.count(F.lit(1)).alias("n_partners"),
        F.sum("_q").cast("bigint").alias("n_qualified"),
        F.min("min_dist").alias("closest_km"),
    )


def convoy_pairs(summary: DataFrame, min_points: int = 10, min_span_s: int = 600, max_cog_frac: float = 0.2) -> DataFrame:
    """Pairs in long close company with mostly the same course."""
    kept = summary.filter(
        (F.col("n_points") >= min_points) & (F.col("time_span_s") >= min_span_s) & (F.col("cog_diff_frac") < max_cog_frac)
    )
    return kept.select("mmsi_a", "mmsi_b", "n_points", "time_span_s", "min_dist", "mean_dist", "cog_diff_frac")


def encounter_graph_components(summary: DataFrame, max_dist_km: float = 0.15) -> DataFrame:
    """Groups of vessels linked by pairs that came within `max_dist_km`, named for their lowest vessel id."""
    edges = materialize(summary.filter(F.col("min_dist") <= max_dist_km).select(F.col("mmsi_a").alias("a"), F.col("mmsi_b").alias("b")))
    labels = materialize(component_labels(edges))
    sizes = labels.groupBy("label").agg(F.count("*").alias("component_size"))
    n_edges = edges.join(labels, F.col("a") == F.col("node")).groupBy("label").agg(F.count("*").alias("n_edges"))
    out = labels.join(sizes.join(n_edges, "label", "left"), "label")
    return out.select(
        F.col("node").alias("mmsi"), F.col("label").alias("component_id"), "component_size", F.coalesce("n_edges", F.lit(0)).alias("n_edges")
    )


def encounter_cores(summary: DataFrame, max_dist_km: float = 0.2) -> DataFrame:
    """How deep each vessel lies in the web of close encounters: n_partners and its core number.

    A vessel's core number is the largest k for which it belongs to a group of vessels that each came
    within `max_dist_km` of at least k others of the group. A ferry that meets many passing
    ships has many partners but a low number; boats that keep working close together have a high one.

    Each vessel starts from its number of partners and lowers it to the largest h for which h of its partners
    still have at least h, until no number changes. Partners are counted by their number, never listed.
    """
    pairs = summary.where((F.col("min_dist") <= max_dist_km) & (F.col("mmsi_a") != F.col("mmsi_b")))
    pairs = pairs.select(F.col("mmsi_a").alias("mmsi"), F.col("mmsi_b").alias("partner"))
    pairs = materialize(pairs.union(pairs.select("partner", "mmsi")).distinct())
    partners = materialize(pairs.groupBy("mmsi").agg(F.count("*").alias("n_partners")))
    cores, changed = partners.withColumnRenamed("n_partners", "core"), True
    downwards = Window.partitionBy("mmsi").orderBy(F.desc("theirs"))
    while changed:
        theirs = pairs.join(cores.toDF("partner", "theirs"), "partner").groupBy("mmsi", "theirs").agg(F.count("*").alias("n"))
        at_least = theirs.withColumn("n", F.sum("n").over(downwards))
        lower = at_least.groupBy("mmsi").agg(F.max(F.least("theirs", "n")).alias("lower"))
        now = materialize(cores.join(lower, "mmsi").select("mmsi", F.least("core", "lower").alias("core"), (F.col("lower") < F.col("core")).alias("changed")))
        changed = not now.where("changed").isEmpty()
        cores = now.select("mmsi", "core")
    return partners.join(cores, "mmsi").select("mmsi", "n_partners", F.col("core").alias("core_number"))


def collision_score_sensitivity(
    indexed: DataFrame,
    radii: Sequence[float] = (0.10, 0.20, 0.30),
    gates: Sequence[float] = (0.10, 0.15, 0.20),
    params: DetectorParams = DEFAULT_PARAMS,
) -> DataFrame:
    """The winner for every (candidate radius, collision gate) on a small grid, in one job.

    Pairs are found once at the widest radius; each grid point is a scope key,
    so matching, signals, summaries, gates and ranking run for all nine
    settings side by side.
    """
    from nearpass.operators.proximity import proximity_pairs

    widest = params.with_(candidate_radius_km=max(radii))
    pairs = proximity_pairs(indexed, widest)
    grid = F.array(
        *[F.struct(F.lit(float(r)).alias("radius_km"), F.lit(float(g)).alias("gate_km")) for r in radii for g in gates]
    )
    scoped = (
        pairs.withColumn("_grid", F.explode(grid))
        .select("*", "_grid.radius_km", "_grid.gate_km")
        .drop("_grid")
        .filter(F.col("dist_km") <= F.col("radius_km"))
    )
    scope = ["radius_km", "gate_km"]
    signals = enc.ping_pair_signals(scoped, params, scope, gate=F.col("gate_km"))
    scores = enc.pair_scores(enc.pair_summary(signals, scope))
    qualified = enc.qualified_pairs(scores, params, gate=F.col("gate_km"))
    top = enc.top_incidents_per(qualified, scope, 1)
    return top.select("radius_km", "gate_km", "mmsi1", "mmsi2", "collision_time", "distance_km", "collision_score")
