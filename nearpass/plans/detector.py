"""The collision detector, from raw reports to ranked incidents.

raw reports → study-area filter → track steps / jump rule → one report per
30 s → detector input → proximity self-join → matched pairs with CPA and
signals → per-pair summary → score → gates → rank → incident records.

Every stage is a DataFrame the caller can inspect, write or extend; those that several
later stages read are stored when first needed. `scope` runs the whole chain independently per
group (per watch area, say) in the same job.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearpass.config import DEFAULT_PARAMS, DEFAULT_RULES, Circle, CleaningRules, DetectorParams
from nearpass.operators import encounters as enc
from nearpass.operators.filters import area_pings, on_period_days
from nearpass.operators.proximity import indexed_pings, proximity_pairs
from nearpass.operators.tracks import clean_pings, track_steps, with_epoch
from nearpass.session import materialize


class CollisionStages:
    """Every intermediate table of the detector, each built on first use.

    With `materialized`, the area reports, the clean table and the report pairs
    are stored once in the shared checkpoint folder when first needed; later
    stages read them instead of re-running the raw scan or the proximity join in
    every branch of the plan. A stored table has no known partitioning, so rows
    are shuffled by vessel or pair only after they are read back.
    """

    def __init__(
        self,
        raw: DataFrame,
        area: DataFrame,
        rules: CleaningRules = DEFAULT_RULES,
        params: DetectorParams = DEFAULT_PARAMS,
        scope: Sequence[str] = (),
        materialized: bool = True,
    ):
        self.raw, self.area, self.rules, self.params = raw, area, rules, params
        self.scope, self.materialized = tuple(scope), materialized

    def _store(self, df: DataFrame) -> DataFrame:
        return materialize(df) if self.materialized else df

    @cached_property
    def steps(self) -> DataFrame:
        keyed = self._store(with_epoch(self.area, self.params.chunk_s))
        return track_steps(keyed, self.rules, self.scope, self.params.chunk_s)

    @cached_property
    def clean(self) -> DataFrame:
        return self._store(clean_pings(self.steps, self.rules, self.scope))

    @cached_property
    def indexed(self) -> DataFrame:
        return indexed_pings(self.clean, self.params, self.scope)

    @cached_property
    def pairs(self) -> DataFrame:
        return self._store(proximity_pairs(self.indexed, self.params, self.scope))

    @cached_property
    def signals(self) -> DataFrame:
        return enc.ping_pair_signals(self.pairs, self.params, self.scope)

    @cached_property
    def summary(self) -> DataFrame:
        return enc.pair_summary(self.signals, self.scope)

    @cached_property
    def scores(self) -> DataFrame:
        return enc.pair_scores(self.summary)

    @cached_property
    def qualified(self) -> DataFrame:
        return enc.qualified_pairs(self.scores, self.params)


def stages_from_area(
    raw: DataFrame,
    area: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    params: DetectorParams = DEFAULT_PARAMS,
    scope: Sequence[str] = (),
    materialized: bool = True,
) -> CollisionStages:
    """All stages from the area-filtered reports on."""
    return CollisionStages(raw, area, rules, params, scope, materialized)


def collision_stages(
    pings: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    params: DetectorParams = DEFAULT_PARAMS,
    circle: Circle | None = None,
    materialized: bool = True,
) -> CollisionStages:
    """Every intermediate table of the detector over one set of raw reports.

    Of reports stored by day, days outside the rules' period are neither searched nor counted.
    """
    pings = on_period_days(pings, rules)
    return stages_from_area(pings, area_pings(pings, rules, circle), rules, params, materialized=materialized)


def detect_collisions(
    pings: DataFrame,
    k: int = 1,
    rules: CleaningRules = DEFAULT_RULES,
    params: DetectorParams = DEFAULT_PARAMS,
) -> DataFrame:
    """The k most likely collisions: pair, time and place of closest approach, distance, score."""
    return enc.top_incidents(collision_stages(pings, rules, params).qualified, k)


STAGES = [
    "raw", "area_filtered", "jump_filtered", "clean", "detector_input", "ping_pairs", "vessel_pairs", "qualified",
]


def stage_counts(stages: CollisionStages) -> DataFrame:
    """Rows after each stage, all eight present even when zero, as one query.

    The stages share their lineage, so Spark reuses the common exchanges
    instead of recomputing the cleaning for every count.
    """
    tables = [
        stages.raw,
        stages.area,
        stages.steps.filter(F.col("kept")),
        stages.clean,
        stages.indexed,
        stages.signals,
        stages.summary,
        stages.qualified,
    ]
    parts = [
        t.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(i + 1).cast("int").alias("stage_order"), F.lit(name).alias("stage"), F.col("n_rows").cast("bigint")
        )
        for i, (name, t) in enumerate(zip(STAGES, tables))
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
