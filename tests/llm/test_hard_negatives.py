import math
import random

import pytest
from pyspark.sql import functions as F

from nearpass.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain(rows):
    """Every anchor against every row, with Python's whole numbers."""
    usable = [(i, [math.floor(256 * x) for x in v], g) for i, v, g in rows
              if i is not None and v is not None and g is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, x, g in usable:
        if a % 10:
            continue
        scored = sorted((-sum(p * q for p, q in zip(x, y, strict=True)), b, h) for b, y, h in usable if b != a and len(x) == len(y))
        for ps, p, _ in [s for s in scored if s[2] == g][:5]:
            window = [(-ns, n) for ns, n, h in scored if h != g and -80 * ps <= -100 * ns <= -100 * ps]
            out += [(a, p, rank + 1, n, -ps, ns) for rank, (ns, n) in enumerate(window[:5])]
    return sorted(out)


def vectors(n, dims=12):
    """Clustered vectors with ties and opposite signs, in single precision as the table stores them."""
    rng = random.Random(5)
    centres = [[rng.uniform(-1, 1) for _ in range(dims)] for _ in range(4)]
    rows = []
    for i in range(n):
        v = [round((c + rng.gauss(0, 0.3)) * 16) / 16 for c in rng.choice(centres)]
        rows.append((i, v if i % 9 else rows[-1][1] if rows else v, rng.randrange(3)))
    return rows


@pytest.mark.parametrize("per_scan", [4_000_000, 100])
def test_matches_a_full_comparison(spark, monkeypatch, per_scan):
    monkeypatch.setattr(hn, "ANCHOR_COMPONENTS", per_scan)
    monkeypatch.setattr(hn, "BLOCK_ROWS", 60)
    rows = vectors(400)
    rows += [(410, None, 1), (420, rows[0][1], None), (430, [float("nan")] * 12, 1), (440, [None] * 12, 1), (450, [float("inf")] * 12, 1)]
    rows += [(460, [], 1), (461, [], 2), (470, [0.5, 0.5], 1), (471, [0.5, 0.25], 1), (472, [0.5, 0.25], 2), (480, [0.0] * 12, 2), (None, rows[0][1], 1)]
    got = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0)
    want = plain(rows)
    assert sorted(tuple(r) for r in got.collect()) == want and len(want) > 300


def test_empty_table_and_clashing_columns(spark):
    rows = spark.createDataFrame(vectors(60), SCHEMA).withColumns({"anchor": F.lit(1), "group": F.lit("x"), "score": F.lit(0)})
    anchors = F.col("vec_id") % 10 == 0
    assert hn.hard_negatives(rows, anchors).count() == len(plain(vectors(60)))
    assert hn.hard_negatives(rows.limit(0), anchors).count() == 0
