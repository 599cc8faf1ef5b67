"""Learned models on the detector's tables, trained with Spark ML (distributed fitting).

- Shipping lanes: k-means over voyage endpoints, each voyage assigned to its lane.
- Encounter risk: logistic regression from what is known when two vessels first
  come within range to whether they then pass dangerously close.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearpass.config import DEFAULT_PARAMS, DEFAULT_RULES, EARTH_RADIUS_KM, DetectorParams
from nearpass.functions.geo import haversine_km
from nearpass.operators.encounters import add_cpa


def lane_clusters(
    segments: DataFrame,
    k: int = 8,
    min_pings: int = 5,
    min_track_km: float = 1.0,
    seed: int = 7,
    ref_lat: float = DEFAULT_RULES.area.center_lat,
) -> DataFrame:
    """Cluster voyages by (start, end) position into k lanes and assign each voyage to its lane.

    Longitudes are scaled by the cosine of `ref_lat` (the study area's
    latitude) so distances in the feature space are roughly isotropic. Lanes are
    learned from voyages of at least `min_pings` reports and `min_track_km`, or from
    all if none is that long. Returns one row per voyage, short ones included,
    with the lane's centroid endpoints, the voyage's distance to them and the
    lane size.
    """
    cos_lat = math.cos(math.radians(ref_lat))
    long_enough = (F.col("n_pings") >= min_pings) & (F.col("track_km") >= min_track_km)
    feats = segments.select(
        long_enough.alias("_long"), "mmsi", "voyage_no", "start_lat", "start_lon", "end_lat", "end_lon",
        F.col("start_lat").alias("f1"), (F.col("start_lon") * cos_lat).alias("f2"),
        F.col("end_lat").alias("f3"), (F.col("end_lon") * cos_lat).alias("f4"),
    )
    assembled = VectorAssembler(inputCols=["f1", "f2", "f3", "f4"], outputCol="features").transform(feats)
    n, n_long = assembled.agg(F.count(F.lit(1)), F.count_if("_long")).first()
    if n == 0:
        return assembled.select(
            "mmsi", "voyage_no", F.lit(0).alias("lane_id"), *[F.lit(0.0).alias(c) for c in
            ("lane_start_lat", "lane_start_lon", "lane_end_lat", "lane_end_lon", "dist_to_lane_km")],
            F.lit(0).cast("bigint").alias("lane_voyages"),
        )
    training = assembled.filter("_long") if n_long else assembled
    model = KMeans(k=min(k, n_long or n), seed=seed, featuresCol="features", predictionCol="lane_id").fit(training)
    centres = [list(c) for c in model.clusterCenters()]
    centre_col = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    out = model.transform(assembled).withColumn("_c", centre_col[F.col("lane_id")])
    out = out.select(
        "mmsi", "voyage_no", F.col("lane_id").cast("int"),
        F.col("_c")[0].alias("lane_start_lat"), (F.col("_c")[1] / cos_lat).alias("lane_start_lon"),
        F.col("_c")[2].alias("lane_end_lat"), (F.col("_c")[3] / cos_lat).alias("lane_end_lon"),
        "start_lat", "start_lon", "end_lat", "end_lon",
    )
    dist = (
        haversine_km("start_lat", "start_lon", "lane_start_lat", "lane_start_lon")
        + haversine_km("end_lat", "end_lon", "lane_end_lat", "lane_end_lon")
    ) / 2
    sizes = out.groupBy("lane_id").agg(F.count(F.lit(1)).alias("lane_voyages"))
    return out.withColumn("dist_to_lane_km", dist).join(sizes, "lane_id").select(
        "mmsi", "voyage_no", "lane_id", "lane_start_lat", "lane_start_lon", "lane_end_lat", "lane_end_lon",
        "dist_to_lane_km", "lane_voyages",
    )


RISK_FEATURES = ["log_dist", "log_cpa", "closing", "cpa_time", "cog_diff", "speed", "close_course"]
RISK_COLUMNS = ["mmsi_a", "mmsi_b", "held_out", "label", "collision_score", "first_dist_km", "forecast_km", "min_aligned_km"]


def first_contacts(signals: DataFrame, params: DetectorParams = DEFAULT_PARAMS) -> DataFrame:
    """The earliest report pair of each vessel pair, with B moved along its course to A's report time.

    Only the two reports are used, so the distance and closest point of approach
    are those a watch officer could have known at that moment.
    """
    fields = [
        "epoch_a", "epoch_b", "lat_a", "lon_a", "lat_b", "lon_b", "sog_a", "sog_b", "cog_a", "cog_b",
        "cog_known_a", "cog_known_b", "vx_a", "vy_a", "vx_b", "vy_b",
    ]
    first = signals.groupBy("mmsi_a", "mmsi_b").agg(F.min(F.struct(*fields)).alias("f")).select("mmsi_a", "mmsi_b", "f.*")
    gap = F.col("epoch_a") - F.col("epoch_b")
    radius = F.lit(EARTH_RADIUS_KM)
    moved = first.withColumns(
        {
            "lat_b": F.col("lat_b") + F.degrees(F.col("vy_b") * gap / radius),
            "lon_b": F.col("lon_b") + F.degrees(F.col("vx_b") * gap / (radius * F.cos(F.radians("lat_b")))),
        }
    )
    return add_cpa(moved.withColumn("dist_km", haversine_km("lat_a", "lon_a", "lat_b", "lon_b")), params)


def encounter_risk_features(
    signals: DataFrame, aligned: DataFrame, scores: DataFrame, close_km: float = 0.05, horizon_s: int = 1800
) -> DataFrame:
    """Features of each vessel pair at first contact, and what followed.

    The label says whether the two came within `close_km` in the next
    `horizon_s` seconds, by positions aligned in time; the first report pair itself
    does not count. The hand-set collision score, which knows the whole
    encounter, is carried along for comparison only.
    """
    first = first_contacts(signals)
    start = first.select("mmsi_a", "mmsi_b", F.col("epoch_a").alias("_start"))
    later = aligned.join(start, ["mmsi_a", "mmsi_b"]).filter((F.col("epoch_a") - F.col("_start")).between(1, horizon_s))
    outcome = later.groupBy("mmsi_a", "mmsi_b").agg(F.min("aligned_dist_km").alias("min_aligned_km"))
    df = first.join(outcome, ["mmsi_a", "mmsi_b"], "left").join(scores.select("mmsi_a", "mmsi_b", "collision_score"), ["mmsi_a", "mmsi_b"])
    ahead = F.coalesce(F.col("t_cpa") > 0, F.lit(False))
    return df.select(
        "mmsi_a", "mmsi_b", "collision_score", F.col("dist_km").alias("first_dist_km"), F.col("cpa_dist_km").alias("forecast_km"), "min_aligned_km",
        F.coalesce(F.col("min_aligned_km") <= close_km, F.lit(False)).cast("double").alias("label"),
        F.log(F.col("dist_km") + 1e-2).alias("log_dist"),
        F.log(F.col("cpa_dist_km") + 1e-2).alias("log_cpa"),
        ahead.cast("double").alias("closing"),
        F.when(ahead, F.least(F.col("t_cpa") / horizon_s, F.lit(1.0))).otherwise(1.0).alias("cpa_time"),
        (F.coalesce("cog_diff", F.lit(0.0)) / 180).alias("cog_diff"),
        F.log1p(F.coalesce("sog_a", F.lit(0.0)) + F.coalesce("sog_b", F.lit(0.0))).alias("speed"),
        (F.col("cpa_dist_km") <= 2 * close_km).cast("double").alias("close_course"),
        # Deterministic split by pair: 80% train, 20% held out.
        (F.pmod(F.xxhash64("mmsi_a", "mmsi_b"), F.lit(5)) == 0).alias("held_out"),
    )


def learned_encounter_risk(features: DataFrame, reg: float = 0.01) -> DataFrame:
    """Fit a logistic model on the training pairs; score every pair with its risk probability.

    With a single label class in training the model degenerates to the base
    rate, which is returned as the probability for every pair.
    """
    train = features.filter(~F.col("held_out"))
    n, pos = train.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if pos in (0, n):
        return features.select(*RISK_COLUMNS, F.lit(pos / n if n else 0.0).alias("risk"))
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=RISK_FEATURES, outputCol="raw", handleInvalid="keep"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=100),
        ]
    )
    scored = pipe.fit(train).transform(features)
    return scored.select(*RISK_COLUMNS, vector_to_array("probability")[1].alias("risk"))
