"""Reference SQL (DuckDB dialect) that states what the detector's tables contain.

Each constant is a complete query over views named `pings`, `ping_files` and
`watch_areas`. They are written as plainly as possible (an all-pairs time-band
join instead of a grid, window functions over whole tracks) so that the tests
can check the Spark plans, which are built for scale, against an independent
statement of the same rules.
"""

# Shared building blocks: each is a list of CTEs ending in the named relation.
_HAV = (
    "2 * 6371.0 * asin(sqrt(least(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * "
    "cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2), 1.0)))"
)


def _hav(lat1, lon1, lat2, lon2):
    return _HAV.format(lat1=lat1, lon1=lon1, lat2=lat2, lon2=lon2)


_PARSED = """
parsed AS (
  SELECT *, coalesce(
      try_strptime("timestamp", '%Y-%m-%d %H:%M:%S'),
      try_strptime("timestamp", '%d/%m/%Y %H:%M:%S'),
      try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S'),
      try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S.%g')) AS ts
  FROM pings
)"""

_AREA = _PARSED + f""",
area AS (
  SELECT mmsi, ts, latitude, longitude, sog, cog, navigational_status, name, file_id
  FROM parsed
  WHERE ts IS NOT NULL AND mmsi IS NOT NULL
    AND latitude IS NOT NULL AND lower(CAST(latitude AS VARCHAR)) NOT LIKE '%nan%'
    AND longitude IS NOT NULL AND lower(CAST(longitude AS VARCHAR)) NOT LIKE '%nan%'
    AND type_of_mobile = 'Class A'
    AND navigational_status IN ('Under way using engine', 'Under way sailing')
    AND cog BETWEEN 0 AND 360 AND cog <> 511
    AND sog BETWEEN 1 AND 40
    AND mmsi BETWEEN 100000000 AND 999999999 AND mmsi NOT IN (111111111, 123456789, 999999999)
    AND name IS NOT NULL AND lower(name) NOT LIKE '%rescue%' AND lower(name) NOT LIKE '%sar%'
    AND {_hav('latitude', 'longitude', '55.225', '14.245')} <= 92.6
)"""

_STEPS = _AREA + f""",
ordered AS (
  SELECT *, CAST(floor(epoch_ms(ts) / 1000) AS BIGINT) AS epoch_s,
    lag(CAST(floor(epoch_ms(ts) / 1000) AS BIGINT)) OVER w AS p_epoch,
    lag(latitude) OVER w AS p_lat, lag(longitude) OVER w AS p_lon
  FROM area
  WINDOW w AS (PARTITION BY mmsi ORDER BY ts, latitude, longitude, sog, cog, name)
),
steps AS (
  SELECT *, epoch_s - p_epoch AS time_diff_sec,
    CASE WHEN p_lat IS NULL THEN NULL ELSE {_hav('p_lat', 'p_lon', 'latitude', 'longitude')} END AS dist_to_prev_km,
    (p_epoch IS NULL OR (epoch_s - p_epoch > 0
       AND {_hav('p_lat', 'p_lon', 'latitude', 'longitude')} / (epoch_s - p_epoch) <= 0.020578)) AS kept
  FROM ordered
)"""

_CLEAN = _STEPS + """,
clean AS (
  SELECT mmsi, time_bucket, ts, epoch_s, latitude, longitude, sog, cog, navigational_status, name FROM (
    SELECT *, CAST(floor(epoch_s / 30) AS BIGINT) AS time_bucket,
      row_number() OVER (PARTITION BY mmsi, CAST(floor(epoch_s / 30) AS BIGINT)
                         ORDER BY ts, latitude, longitude, sog, cog, name) AS rn
    FROM steps WHERE kept)
  WHERE rn = 1
)"""

_INDEXED = _CLEAN + """,
indexed AS (
  SELECT mmsi, ts, epoch_s, latitude, longitude, sog,
    CASE WHEN known THEN cog ELSE 0.0 END AS cog, known AS cog_known,
    sog * 1.852 / 3600 * sin(radians(CASE WHEN known THEN cog ELSE 0.0 END)) AS vx,
    sog * 1.852 / 3600 * cos(radians(CASE WHEN known THEN cog ELSE 0.0 END)) AS vy,
    name, CAST(floor(latitude / 0.02) AS BIGINT) AS lat_cell, CAST(floor(longitude / 0.02) AS BIGINT) AS lon_cell,
    time_bucket
  FROM (SELECT *, coalesce(cog BETWEEN 0 AND 359.9, false) AS known FROM clean)
  WHERE NOT (lower(name) LIKE '%pilot%' OR lower(name) LIKE '%danpilot%' OR lower(name) LIKE '%svitzer%'
             OR lower(name) LIKE '%loods%' OR lower(name) LIKE '%lootsman%'
             OR regexp_matches(lower(name), '\\btug\\b'))
    AND sog >= 0.5
)"""


def _pairs(extra_condition: str) -> str:
    return _INDEXED + f""",
pairs AS (
  SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.ts AS ts_a, a.epoch_s AS epoch_a, b.ts AS ts_b, b.epoch_s AS epoch_b,
    a.latitude AS lat_a, a.longitude AS lon_a, b.latitude AS lat_b, b.longitude AS lon_b,
    {_hav('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} AS dist_km,
    a.sog AS sog_a, b.sog AS sog_b, a.cog AS cog_a, b.cog AS cog_b, a.cog_known AS known_a, b.cog_known AS known_b,
    a.vx AS vx_a, a.vy AS vy_a, b.vx AS vx_b, b.vy AS vy_b, a.name AS name_a, b.name AS name_b
  FROM indexed a JOIN indexed b
    ON a.mmsi < b.mmsi AND b.time_bucket BETWEEN a.time_bucket - 1 AND a.time_bucket + 1 {extra_condition}
  WHERE {_hav('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} <= 0.20
)"""


def _signals(extra_condition: str, group: str = "", group_expr: str = "") -> str:
    """Signals over the pairs; `group` adds a leading grouping column (e.g. the day)."""
    g = f"{group}, " if group else ""
    gsel = f"{group_expr} AS {group}, " if group else ""
    return _pairs(extra_condition) + f""",
matched AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT {gsel}*, row_number() OVER (PARTITION BY mmsi_a, mmsi_b, epoch_a
                                ORDER BY abs(epoch_b - epoch_a), epoch_b) AS rn
    FROM pairs)
  WHERE rn = 1
),
cpa AS (
  SELECT *, CASE WHEN w2 > 1e-10 THEN -(px * wx + py * wy) / w2 END AS t_cpa
  FROM (
    SELECT *,
      6371.0 * radians(lon_b - lon_a) * cos(radians((lat_a + lat_b) / 2)) AS px,
      6371.0 * radians(lat_b - lat_a) AS py, vx_b - vx_a AS wx, vy_b - vy_a AS wy,
      (vx_b - vx_a) * (vx_b - vx_a) + (vy_b - vy_a) * (vy_b - vy_a) AS w2,
      least(abs(cog_a - cog_b) % 360, 360 - abs(cog_a - cog_b) % 360) AS cog_diff
    FROM matched)
),
cpa2 AS (
  SELECT *, known_a AND known_b AND cog_diff > 10 AS cog_differs,
    CASE WHEN coalesce(t_cpa BETWEEN 0 AND 600, false)
         THEN sqrt(pow(px + wx * t_cpa, 2) + pow(py + wy * t_cpa, 2)) ELSE dist_km END AS cpa_dist_km,
    coalesce(t_cpa BETWEEN 0 AND 600, false) AS in_h
  FROM cpa
),
signals AS (
  SELECT *, is_approach AND is_departure AS is_local_min FROM (
    SELECT *, in_h AND cpa_dist_km <= 0.15 AS cpa_valid,
      CASE WHEN lag(dist_km) OVER w IS NULL OR epoch_a - lag(epoch_a) OVER w <= 0 THEN 0.0
           ELSE (lag(dist_km) OVER w - dist_km) / (epoch_a - lag(epoch_a) OVER w) END AS closing_speed,
      coalesce(dist_km < lag(dist_km) OVER w, false) AS is_approach,
      coalesce(dist_km < lead(dist_km) OVER w, false) AS is_departure
    FROM cpa2
    WINDOW w AS (PARTITION BY {g}mmsi_a, mmsi_b ORDER BY epoch_a))
),
summary0 AS (
  SELECT {g}mmsi_a, mmsi_b,
    CAST(count(*) AS BIGINT) AS n_points,
    CAST(count(*) FILTER (WHERE is_local_min) AS BIGINT) AS num_minima,
    CAST(max(CAST(is_approach AS INTEGER)) AS INTEGER) AS has_approach,
    CAST(max(CAST(is_departure AS INTEGER)) AS INTEGER) AS has_departure,
    CAST(max(epoch_a) - min(epoch_a) AS BIGINT) AS time_span_s,
    min(dist_km) AS min_dist, max(dist_km) AS max_dist, stddev_samp(dist_km) AS dist_stddev,
    max(closing_speed) AS max_closing_spd,
    CAST(count(*) FILTER (WHERE cpa_valid) AS BIGINT) AS n_cpa_valid,
    CAST(count(*) FILTER (WHERE cog_differs) AS BIGINT) AS n_cog_differs,
    min(cpa_dist_km) FILTER (WHERE cpa_valid) AS best_cpa_km,
    arg_min(name_a, epoch_a) AS name1, arg_min(name_b, epoch_a) AS name2,
    arg_min(ts_a, (dist_km, epoch_a)) AS c_ts, arg_min(lat_a, (dist_km, epoch_a)) AS c_lat,
    arg_min(lon_a, (dist_km, epoch_a)) AS c_lon, min(dist_km) AS c_dist,
    arg_min(epoch_b - epoch_a, (dist_km, epoch_a)) AS c_offset,
    arg_min(name_a, (dist_km, epoch_a)) AS c_name_a, arg_min(name_b, (dist_km, epoch_a)) AS c_name_b
  FROM signals GROUP BY {g}mmsi_a, mmsi_b
),
summary AS (
  SELECT *, max_dist - min_dist AS v_depth_km,
    ln(1 + n_cpa_valid) / ln(1 + n_points) AS cpa_valid_frac,
    n_cog_differs / n_points AS cog_diff_frac,
    n_points / (time_span_s + 1) AS burst_compactness,
    CASE WHEN min_dist < 0.05 THEN 1.0 / (dist_stddev + 1e-6) ELSE 0.0 END AS collision_spike
  FROM summary0
),
scores AS (
  SELECT *, s4 + CASE WHEN time_span_s <= 120 AND cog_diff_frac >= 0.8 AND cpa_valid_frac >= 0.8 THEN 30.0 ELSE 0.0 END
      AS collision_score
  FROM (
    SELECT *, CASE WHEN min_dist < 0.05 AND v_depth_km > 0.05 AND cpa_valid_frac > 0.5 THEN s3 * 2 ELSE s3 END AS s4
    FROM (
      SELECT *, s2 + CASE WHEN min_dist <= 0.03 AND best_cpa_km <= 0.02 THEN 20.0 ELSE 0.0 END AS s3
      FROM (
        SELECT *, 5.0 / (min_dist + 1e-6) + 10.0 * pow(cpa_valid_frac, 3) + 2.0 * v_depth_km + 1.5e0 * cog_diff_frac
          - CASE WHEN time_span_s > 600 THEN 20.0 ELSE 0.0 END
          + 100.0 * ln(1 + burst_compactness) + 10.0 * ln(1 + collision_spike) AS s2
        FROM summary)))
),
qualified AS (
  SELECT * FROM scores
  WHERE (has_approach = 1 OR num_minima >= 1 OR has_departure = 1) AND n_points >= 2 AND time_span_s <= 1800
    AND min_dist <= 0.15 AND v_depth_km >= 0.001 AND max_closing_spd >= 0 AND cog_diff_frac >= 0.20
    AND dist_stddev >= 0.001 AND cpa_valid_frac >= 0.10
)"""


_SAME_CELL = "AND a.lat_cell = b.lat_cell AND a.lon_cell = b.lon_cell"
_SUMMARY_COLS = (
    "mmsi_a, mmsi_b, name1, name2, n_points, num_minima, has_approach, has_departure, time_span_s, min_dist, "
    "max_dist, dist_stddev, max_closing_spd, n_cpa_valid, n_cog_differs, best_cpa_km, v_depth_km, "
    "cpa_valid_frac, cog_diff_frac, burst_compactness, collision_spike"
)
_INCIDENT_SELECT = """
SELECT CAST(row_number() OVER (ORDER BY round(collision_score, 3) DESC, mmsi_a, mmsi_b) AS INTEGER) AS rank,
  mmsi_a AS mmsi1, mmsi_b AS mmsi2, c_name_a AS name1, c_name_b AS name2, c_ts AS collision_time,
  c_lat AS lat, c_lon AS lon, c_dist AS distance_km, n_points AS confidence_hits, num_minima, time_span_s,
  collision_score
FROM qualified"""

AREA_PINGS = "WITH" + _AREA + "\nSELECT * FROM area"

TRACK_STEPS = (
    "WITH" + _STEPS
    + "\nSELECT mmsi, ts, epoch_s, latitude, longitude, time_diff_sec, dist_to_prev_km, kept FROM steps"
)

CLEAN_PINGS = "WITH" + _CLEAN + "\nSELECT * FROM clean"

GPS_JUMP_REJECTS = (
    "WITH" + _STEPS
    + """
SELECT mmsi, ts, latitude, longitude, time_diff_sec, dist_to_prev_km,
  CASE WHEN time_diff_sec <= 0 THEN 'same_second' ELSE 'too_fast' END AS reason,
  CASE WHEN time_diff_sec > 0 THEN dist_to_prev_km / time_diff_sec * 3600 / 1.852 END AS implied_speed_kn
FROM steps WHERE NOT kept"""
)

INDEXED_PINGS = "WITH" + _INDEXED + "\nSELECT * FROM indexed"

PROXIMITY_PAIRS_EXACT = (
    "WITH" + _pairs("")
    + "\nSELECT mmsi_a, mmsi_b, ts_a, epoch_a, ts_b, epoch_b, lat_a, lon_a, lat_b, lon_b, dist_km FROM pairs"
)

PROXIMITY_PAIRS_SAME_CELL = (
    "WITH" + _pairs(_SAME_CELL)
    + "\nSELECT mmsi_a, mmsi_b, ts_a, epoch_a, ts_b, epoch_b, lat_a, lon_a, lat_b, lon_b, dist_km FROM pairs"
)

PING_PAIR_SIGNALS = (
    "WITH" + _signals("")
    + """
SELECT mmsi_a, mmsi_b, epoch_a, epoch_b, ts_a, lat_a, lon_a, name_a, name_b, dist_km, cog_diff, cog_differs,
  t_cpa, cpa_dist_km, cpa_valid, closing_speed, is_approach, is_departure, is_local_min
FROM signals"""
)

PAIR_SUMMARY = "WITH" + _signals("") + f"\nSELECT {_SUMMARY_COLS} FROM summary"

PAIR_SCORES = "WITH" + _signals("") + f"\nSELECT {_SUMMARY_COLS}, collision_score FROM scores"

QUALIFIED_PAIRS = "WITH" + _signals("") + f"\nSELECT {_SUMMARY_COLS}, collision_score FROM qualified"

SCORE_BREAKDOWN = (
    "WITH" + _signals("")
    + """
SELECT mmsi_a, mmsi_b,
  coalesce(time_span_s > 600, false) AS long_span_penalty,
  coalesce(min_dist < 0.05, false) AS spike,
  coalesce(min_dist <= 0.03 AND best_cpa_km <= 0.02, false) AS close_cpa_bonus,
  coalesce(min_dist < 0.05 AND v_depth_km > 0.05 AND cpa_valid_frac > 0.5, false) AS doubled,
  coalesce(time_span_s <= 120 AND cog_diff_frac >= 0.8 AND cpa_valid_frac >= 0.8, false) AS burst_bonus,
  5.0 / (min_dist + 1e-6) AS proximity_term, collision_score,
  (mmsi_a, mmsi_b) IN (SELECT (mmsi_a, mmsi_b) FROM qualified) AS qualified
FROM scores"""
)

CLOSEST_APPROACH = (
    "WITH" + _signals("")
    + """
SELECT mmsi_a, mmsi_b, c_ts AS closest_time, c_lat AS lat, c_lon AS lon, c_dist AS distance_km,
  CAST(c_offset AS BIGINT) AS time_offset_s, c_name_a AS name1, c_name_b AS name2
FROM summary"""
)

CLOSEST_PAIRS = (
    "WITH" + _signals("")
    + """
SELECT CAST(row_number() OVER (ORDER BY min_dist, mmsi_a, mmsi_b) AS INTEGER) AS rank, mmsi_a, mmsi_b, name1, name2,
  n_points, num_minima, has_approach, has_departure, time_span_s, min_dist, v_depth_km,
  round(dist_stddev, 6) AS dist_stddev, round(cog_diff_frac, 3) AS cog_diff_frac,
  round(cpa_valid_frac, 3) AS cpa_valid_frac, round(max_closing_spd, 6) AS max_closing_spd, best_cpa_km
FROM summary ORDER BY min_dist, mmsi_a, mmsi_b LIMIT 50"""
)

CLOSEST_QUALIFIED = (
    "WITH" + _signals("")
    + """
SELECT CAST(row_number() OVER (ORDER BY min_dist, mmsi_a, mmsi_b) AS INTEGER) AS rank, mmsi_a, mmsi_b, name1, name2,
  min_dist, best_cpa_km, v_depth_km, dist_stddev, cog_diff_frac, cpa_valid_frac, max_closing_spd, n_points,
  time_span_s
FROM qualified ORDER BY min_dist, mmsi_a, mmsi_b LIMIT 50"""
)

TOP_CANDIDATES = (
    "WITH" + _signals("")
    + """
SELECT CAST(row_number() OVER (ORDER BY round(collision_score, 3) DESC, mmsi_a, mmsi_b) AS INTEGER) AS rank,
  mmsi_a, mmsi_b, collision_score, min_dist, best_cpa_km, v_depth_km, cog_diff_frac, cpa_valid_frac
FROM qualified ORDER BY round(collision_score, 3) DESC, mmsi_a, mmsi_b LIMIT 20"""
)

INCIDENT_RECORDS = "WITH" + _signals("") + _INCIDENT_SELECT

DETECT_COLLISIONS = "SELECT * FROM (WITH" + _signals("") + _INCIDENT_SELECT + ") WHERE rank = 1"

DETECT_COLLISIONS_SAME_CELL = "SELECT * FROM (WITH" + _signals(_SAME_CELL) + _INCIDENT_SELECT + ") WHERE rank = 1"

DAILY_TOP_INCIDENTS = (
    "WITH" + _signals("", "day", "CAST(ts_a AS DATE)")
    + """
SELECT day, rank, mmsi1, mmsi2, collision_time, lat, lon, distance_km, confidence_hits, collision_score FROM (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY round(collision_score, 3) DESC, mmsi_a, mmsi_b)
    AS INTEGER) AS rank, mmsi_a AS mmsi1, mmsi_b AS mmsi2, c_ts AS collision_time, c_lat AS lat, c_lon AS lon,
    c_dist AS distance_km, n_points AS confidence_hits, collision_score
  FROM qualified)
WHERE rank <= 3"""
)

STAGE_COUNTS = (
    "WITH" + _signals("")
    + """
SELECT * FROM (VALUES
  (1, 'raw', (SELECT count(*) FROM pings)),
  (2, 'area_filtered', (SELECT count(*) FROM area)),
  (3, 'jump_filtered', (SELECT count(*) FROM steps WHERE kept)),
  (4, 'clean', (SELECT count(*) FROM clean)),
  (5, 'detector_input', (SELECT count(*) FROM indexed)),
  (6, 'ping_pairs', (SELECT count(*) FROM signals)),
  (7, 'vessel_pairs', (SELECT count(*) FROM summary)),
  (8, 'qualified', (SELECT count(*) FROM qualified))
) AS t(stage_order, stage, n_rows)"""
)

VALIDATION_REPORT = (
    "WITH" + _PARSED
    + f""",
flags AS (
  SELECT
    ts IS NULL AS ts_unparsed,
    (latitude IS NULL OR lower(CAST(latitude AS VARCHAR)) LIKE '%nan%'
      OR longitude IS NULL OR lower(CAST(longitude AS VARCHAR)) LIKE '%nan%') AS position_missing,
    mmsi IS NULL AS mmsi_missing,
    coalesce(type_of_mobile <> 'Class A', true) AS not_class_a,
    coalesce(NOT (cog BETWEEN 0 AND 360 AND cog <> 511), true) AS course_out_of_range,
    coalesce(navigational_status NOT IN ('Under way using engine', 'Under way sailing'), true) AS not_under_way,
    (name IS NULL OR lower(name) LIKE '%rescue%' OR lower(name) LIKE '%sar%') AS excluded_name,
    coalesce(NOT (mmsi BETWEEN 100000000 AND 999999999 AND mmsi NOT IN (111111111, 123456789, 999999999)), false)
      AS invalid_mmsi,
    coalesce(NOT (sog BETWEEN 1 AND 40), true) AS speed_out_of_band,
    coalesce(NOT (latitude IS NULL OR lower(CAST(latitude AS VARCHAR)) LIKE '%nan%'
      OR longitude IS NULL OR lower(CAST(longitude AS VARCHAR)) LIKE '%nan%')
      AND {_hav('latitude', 'longitude', '55.225', '14.245')} > 92.6, false) AS outside_area
  FROM parsed
)
SELECT rule, CAST(n AS BIGINT) AS n_failed,
  CASE WHEN total = 0 THEN 0.0 ELSE n / total END AS share_failed
FROM (
  UNPIVOT (SELECT count(*) AS total,
      count(*) FILTER (WHERE ts_unparsed) AS ts_unparsed,
      count(*) FILTER (WHERE position_missing) AS position_missing,
      count(*) FILTER (WHERE mmsi_missing) AS mmsi_missing,
      count(*) FILTER (WHERE not_class_a) AS not_class_a,
      count(*) FILTER (WHERE course_out_of_range) AS course_out_of_range,
      count(*) FILTER (WHERE not_under_way) AS not_under_way,
      count(*) FILTER (WHERE excluded_name) AS excluded_name,
      count(*) FILTER (WHERE invalid_mmsi) AS invalid_mmsi,
      count(*) FILTER (WHERE speed_out_of_band) AS speed_out_of_band,
      count(*) FILTER (WHERE outside_area) AS outside_area
    FROM flags)
  ON COLUMNS(* EXCLUDE (total)) INTO NAME rule VALUE n)"""
)


# --- general position table and analytics over it -------------------------------------------

_PRESENT = "{c} IS NOT NULL AND lower(CAST({c} AS VARCHAR)) NOT LIKE '%nan%'"

_VALID = _PARSED + f""",
valid AS (
  SELECT mmsi, epoch_s, ts, latitude, longitude, sog, cog,
    nullif(trim(type_of_mobile), '') AS type_of_mobile,
    nullif(trim(navigational_status), '') AS navigational_status,
    nullif(regexp_replace(regexp_replace(name, '^\\s+', ''), '[\\s@]+$', ''), '') AS name
  FROM (
    SELECT *, CAST(floor(epoch_ms(ts) / 1000) AS BIGINT) AS epoch_s,
      row_number() OVER (PARTITION BY mmsi, CAST(floor(epoch_ms(ts) / 1000) AS BIGINT)
                         ORDER BY ts, latitude, longitude, sog NULLS LAST, cog NULLS LAST,
                           type_of_mobile NULLS LAST, navigational_status NULLS LAST, name NULLS LAST) AS rn
    FROM parsed
    WHERE ts IS NOT NULL AND mmsi BETWEEN 100000000 AND 999999999 AND mmsi NOT IN (111111111, 123456789, 999999999)
      AND {_PRESENT.format(c='latitude')} AND {_PRESENT.format(c='longitude')}
      AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
  WHERE rn = 1
)"""

VALID_POSITIONS = "WITH" + _VALID + "\nSELECT * FROM valid"

CELL_HOURLY_TRAFFIC = (
    "WITH" + _VALID
    + """
SELECT CAST(floor(latitude / 0.02) AS BIGINT) AS lat_cell, CAST(floor(longitude / 0.02) AS BIGINT) AS lon_cell,
  date_trunc('hour', ts) AS hour, CAST(count(*) AS BIGINT) AS n_reports, CAST(count(DISTINCT mmsi) AS BIGINT) AS n_vessels,
  CAST(count(*) FILTER (WHERE sog >= 1) AS BIGINT) AS n_moving
FROM valid GROUP BY ALL"""
)

HOT_CELLS_TOP_K = (
    "WITH" + _VALID
    + """,
cells AS (
  SELECT CAST(floor(latitude / 0.02) AS BIGINT) AS lat_cell, CAST(floor(longitude / 0.02) AS BIGINT) AS lon_cell,
    CAST(count(DISTINCT mmsi) AS BIGINT) AS n_vessels, CAST(count(*) AS BIGINT) AS n_reports
  FROM valid GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY n_vessels DESC, n_reports DESC, lat_cell, lon_cell) AS INTEGER) AS rank,
  lat_cell, lon_cell, n_vessels, n_reports
FROM cells ORDER BY rank LIMIT 20"""
)

RECEPTION_GAPS = (
    "WITH" + _VALID
    + f""",
g AS (
  SELECT mmsi, lag(ts) OVER w AS gap_start, ts AS gap_end, epoch_s - lag(epoch_s) OVER w AS gap_s,
    {_hav('lag(latitude) OVER w', 'lag(longitude) OVER w', 'latitude', 'longitude')} AS gap_km
  FROM valid WINDOW w AS (PARTITION BY mmsi ORDER BY epoch_s)
)
SELECT * FROM g WHERE gap_s > 600"""
)

PING_INTERVAL_STATS = (
    "WITH" + _VALID
    + """,
iv AS (
  SELECT mmsi, epoch_s - lag(epoch_s) OVER (PARTITION BY mmsi ORDER BY epoch_s) AS iv FROM valid
),
ranked AS (
  SELECT mmsi, iv, row_number() OVER (PARTITION BY mmsi ORDER BY iv) AS r, count(*) OVER (PARTITION BY mmsi) AS n
  FROM iv WHERE iv IS NOT NULL
)
SELECT mmsi, CAST(max(n) + 1 AS BIGINT) AS n_reports, CAST(max(n) AS BIGINT) AS n_intervals,
  CAST(max(iv) FILTER (WHERE r = (n + 1) // 2) AS BIGINT) AS median_s,
  CAST(max(iv) FILTER (WHERE r = (9 * n + 9) // 10) AS BIGINT) AS p90_s,
  CAST(max(iv) AS BIGINT) AS max_s
FROM ranked GROUP BY mmsi"""
)

VESSEL_STOPS = (
    "WITH" + _VALID
    + """,
s AS (
  SELECT *, coalesce(sog < 0.5, false) AS still FROM valid WHERE type_of_mobile = 'Class A'
),
f AS (
  SELECT *, still AND (lag(epoch_s) OVER w IS NULL OR NOT lag(still) OVER w OR epoch_s - lag(epoch_s) OVER w > 1800)
    AS start
  FROM s WINDOW w AS (PARTITION BY mmsi ORDER BY epoch_s)
),
r AS (
  SELECT *, sum(CAST(start AS INTEGER)) OVER (PARTITION BY mmsi ORDER BY epoch_s ROWS UNBOUNDED PRECEDING) AS run
  FROM f WHERE still
)
SELECT mmsi, min(ts) AS start_ts, max(ts) AS end_ts, CAST(max(epoch_s) - min(epoch_s) AS BIGINT) AS duration_s,
  CAST(count(*) AS BIGINT) AS n_reports, avg(latitude) AS mean_lat, avg(longitude) AS mean_lon
FROM r GROUP BY mmsi, run HAVING max(epoch_s) - min(epoch_s) >= 1800"""
)

_AREA_ROWS = _VALID + f""",
inperiod AS (
  SELECT a.area_id, v.mmsi, v.epoch_s, v.ts, v.latitude, v.longitude,
    {_hav('a.center_lat', 'a.center_lon', 'v.latitude', 'v.longitude')} AS dist_to_center_km,
    {_hav('a.center_lat', 'a.center_lon', 'v.latitude', 'v.longitude')} <= a.radius_km AS inside
  FROM valid v JOIN watch_areas a
    ON v.ts >= CAST(a.valid_from AS TIMESTAMP) AND (a.valid_to IS NULL OR v.ts < CAST(a.valid_to AS TIMESTAMP))
),
flagged AS (
  SELECT *, coalesce(lag(inside) OVER w, false) AS prev_inside, epoch_s - lag(epoch_s) OVER w AS gap_s
  FROM inperiod WINDOW w AS (PARTITION BY area_id, mmsi ORDER BY epoch_s)
)"""

MULTI_AREA_PINGS = (
    "WITH" + _AREA_ROWS
    + "\nSELECT area_id, mmsi, epoch_s, ts, latitude, longitude, dist_to_center_km FROM inperiod WHERE inside"
)

AREA_ENTRY_EXIT = (
    "WITH" + _AREA_ROWS
    + """
SELECT area_id, mmsi, epoch_s, ts, CASE WHEN inside THEN 'enter' ELSE 'exit' END AS event
FROM flagged WHERE inside <> prev_inside"""
)

AREA_DWELL_TIME = (
    "WITH" + _AREA_ROWS
    + """
SELECT area_id, mmsi, CAST(count(*) FILTER (WHERE NOT prev_inside) AS BIGINT) AS n_visits,
  CAST(coalesce(sum(gap_s) FILTER (WHERE prev_inside AND gap_s <= 1800), 0) AS BIGINT) AS dwell_s,
  min(ts) AS first_inside, max(ts) AS last_inside
FROM flagged WHERE inside GROUP BY area_id, mmsi"""
)

VESSEL_DAILY_SUMMARY = (
    "WITH" + _CLEAN
    + f""",
d AS (
  SELECT *, CAST(ts AS DATE) AS day,
    CASE WHEN lag(latitude) OVER w IS NOT NULL
      THEN {_hav('lag(latitude) OVER w', 'lag(longitude) OVER w', 'latitude', 'longitude')} END AS step
  FROM clean WINDOW w AS (PARTITION BY mmsi, CAST(ts AS DATE) ORDER BY ts)
)
SELECT mmsi, day, CAST(count(*) AS BIGINT) AS n_pings, min(ts) AS first_ts, max(ts) AS last_ts,
  coalesce(sum(step), 0.0) AS track_km, max(sog) AS max_sog, avg(sog) AS mean_sog
FROM d GROUP BY mmsi, day"""
)

VOYAGE_SEGMENTS = (
    "WITH" + _CLEAN
    + f""",
s AS (
  SELECT *, lag(epoch_s) OVER w IS NULL OR epoch_s - lag(epoch_s) OVER w > 1800 AS start,
    {_hav('lag(latitude) OVER w', 'lag(longitude) OVER w', 'latitude', 'longitude')} AS step
  FROM clean WINDOW w AS (PARTITION BY mmsi ORDER BY ts)
),
v AS (
  SELECT *, sum(CAST(start AS INTEGER)) OVER (PARTITION BY mmsi ORDER BY ts ROWS UNBOUNDED PRECEDING) AS voyage_no FROM s
)
SELECT mmsi, CAST(voyage_no AS INTEGER) AS voyage_no, min(ts) AS start_ts, max(ts) AS end_ts,
  CAST(count(*) AS BIGINT) AS n_pings, coalesce(sum(step) FILTER (WHERE NOT start), 0.0) AS track_km,
  arg_min(latitude, ts) AS start_lat, arg_min(longitude, ts) AS start_lon,
  arg_max(latitude, ts) AS end_lat, arg_max(longitude, ts) AS end_lon
FROM v GROUP BY mmsi, voyage_no"""
)

COURSE_CHANGE_EVENTS = (
    "WITH" + _CLEAN
    + """,
c AS (
  SELECT mmsi, ts, lag(cog) OVER w AS prev_cog, cog, epoch_s - lag(epoch_s) OVER w AS gap
  FROM clean WINDOW w AS (PARTITION BY mmsi ORDER BY ts)
)
SELECT mmsi, ts, prev_cog, cog,
  least(abs(prev_cog - cog) % 360, 360 - abs(prev_cog - cog) % 360) AS turn_deg
FROM c
WHERE prev_cog BETWEEN 0 AND 359.9 AND cog BETWEEN 0 AND 359.9 AND gap <= 120
  AND least(abs(prev_cog - cog) % 360, 360 - abs(prev_cog - cog) % 360) > 45"""
)

ENCOUNTER_SESSIONS = (
    "WITH" + _signals("")
    + """,
st AS (
  SELECT *, CASE WHEN lag(epoch_a) OVER w IS NULL OR epoch_a - lag(epoch_a) OVER w > 600 THEN 1 ELSE 0 END AS st
  FROM signals WINDOW w AS (PARTITION BY mmsi_a, mmsi_b ORDER BY epoch_a)
),
ss AS (
  SELECT *, sum(st) OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY epoch_a ROWS UNBOUNDED PRECEDING) AS session_no
  FROM st
)
SELECT mmsi_a, mmsi_b, CAST(session_no AS INTEGER) AS session_no, min(ts_a) AS start_ts, max(ts_a) AS end_ts,
  CAST(count(*) AS BIGINT) AS n_points, min(dist_km) AS min_dist, CAST(count(*) FILTER (WHERE cpa_valid) AS BIGINT)
  AS n_cpa_valid
FROM ss GROUP BY mmsi_a, mmsi_b, session_no"""
)

INCIDENT_TRAJECTORIES = (
    "WITH" + _signals("")
    + """,
winner AS (""" + _INCIDENT_SELECT + """)
SELECT w.rank, c.mmsi, c.ts, c.latitude, c.longitude, c.sog, c.cog, c.name
FROM clean c JOIN winner w ON c.mmsi IN (w.mmsi1, w.mmsi2)
  AND c.epoch_s BETWEEN CAST(floor(epoch_ms(w.collision_time) / 1000) AS BIGINT) - 600
                    AND CAST(floor(epoch_ms(w.collision_time) / 1000) AS BIGINT) + 600
WHERE w.rank = 1"""
)

FILE_DELIVERY_AUDIT = (
    "WITH" + _PARSED
    + """,
per_file AS (
  SELECT f.file_id, count(p.file_id) AS n_rows, count(p.file_id) FILTER (WHERE p.ts IS NULL) AS n_unparsed,
    count(*) FILTER (WHERE CAST(p.ts AS DATE) < f.file_day) AS n_late,
    count(*) FILTER (WHERE CAST(p.ts AS DATE) > f.file_day) AS n_early, min(p.ts) AS first_ts, max(p.ts) AS last_ts
  FROM ping_files f LEFT JOIN parsed p ON p.file_id = f.file_id GROUP BY f.file_id
)
SELECT f.file_id, f.file_name, f.file_day, f.delivered_at, CAST(n_rows AS BIGINT) AS n_rows,
  CAST(n_unparsed AS BIGINT) AS n_unparsed, CAST(n_late AS BIGINT) AS n_late, CAST(n_early AS BIGINT) AS n_early,
  first_ts, last_ts,
  (epoch_us(f.delivered_at) - epoch_us(CAST(f.file_day + INTERVAL 1 DAY AS TIMESTAMP))) / 3600000000.0 AS delay_hours,
  CAST(row_number() OVER (ORDER BY f.delivered_at, f.file_id) AS INTEGER) AS arrival_rank
FROM ping_files f JOIN per_file USING (file_id)"""
)

LATE_ARRIVAL_REPORT = (
    "WITH" + _PARSED
    + """,
c AS (
  SELECT CAST(p.ts AS DATE) AS report_day, CAST(f.file_day - CAST(p.ts AS DATE) AS INTEGER) AS lateness_days,
    CAST(count(*) AS BIGINT) AS n_rows
  FROM parsed p JOIN ping_files f USING (file_id) WHERE p.ts IS NOT NULL GROUP BY ALL
)
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY report_day) AS share FROM c"""
)

VESSEL_NAME_HISTORY = (
    "WITH" + _PARSED
    + """,
n AS (
  SELECT mmsi, ts, nullif(upper(regexp_replace(regexp_replace(regexp_replace(name, '^\\s+', ''), '[\\s@]+$', ''),
    '\\s+', ' ', 'g')), '') AS name_clean
  FROM parsed
  WHERE ts IS NOT NULL AND mmsi BETWEEN 100000000 AND 999999999 AND mmsi NOT IN (111111111, 123456789, 999999999)
)
SELECT mmsi, name_clean, min(ts) AS first_seen, max(ts) AS last_seen, CAST(count(*) AS BIGINT) AS n_rows
FROM n WHERE name_clean IS NOT NULL GROUP BY mmsi, name_clean"""
)

INGEST_QUARANTINE = (
    "WITH" + _PARSED
    + """
SELECT CASE WHEN ts IS NULL THEN 'unparsed_timestamp' ELSE 'missing_mmsi' END AS reason,
  "timestamp" AS raw_timestamp, mmsi, latitude, longitude, file_id
FROM parsed WHERE ts IS NULL OR mmsi IS NULL"""
)

ENCOUNTER_CELL_HEATMAP = f"""
SELECT CAST(floor(lat_a / 0.02) AS BIGINT) AS lat_cell, CAST(floor(lon_a / 0.02) AS BIGINT) AS lon_cell,
       count(*) AS n_ping_pairs, count(DISTINCT (mmsi_a, mmsi_b)) AS n_vessel_pairs,
       count(*) FILTER (WHERE cpa_valid) AS n_cpa_valid, min(dist_km) AS min_dist
FROM ({PING_PAIR_SIGNALS})
GROUP BY 1, 2
"""

VESSEL_ENCOUNTER_COUNTS = f"""
WITH scores AS ({PAIR_SCORES}),
qualified AS ({QUALIFIED_PAIRS}),
sides AS (
    SELECT mmsi_a AS mmsi, mmsi_a, mmsi_b, min_dist FROM scores
    UNION ALL
    SELECT mmsi_b, mmsi_a, mmsi_b, min_dist FROM scores
)
SELECT s.mmsi, count(*) AS n_partners, count(q.mmsi_a) AS n_qualified, min(s.min_dist) AS closest_km
FROM sides s LEFT JOIN qualified q ON s.mmsi_a = q.mmsi_a AND s.mmsi_b = q.mmsi_b
GROUP BY s.mmsi
"""

CONVOY_PAIRS = f"""
WITH distances AS (
    SELECT mmsi_a, mmsi_b, avg(dist_km) AS mean_dist FROM ({PING_PAIR_SIGNALS}) GROUP BY mmsi_a, mmsi_b
)
SELECT mmsi_a, mmsi_b, n_points, time_span_s, min_dist, mean_dist, cog_diff_frac
FROM ({PAIR_SUMMARY}) JOIN distances USING (mmsi_a, mmsi_b)
WHERE n_points >= 10 AND time_span_s >= 600 AND cog_diff_frac < 0.2
"""
