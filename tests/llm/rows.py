"""Small invented documents for the operator tests, odd ones included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [f"{a}{b}{c}" for a in ("ka", "to", "mi", "re") for b in ("la", "no", "su", "é") for c in ("", "n", "st")]


def prose(seed: int, n: int) -> str:
    """Invented words, a few with marks and capitals."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS).capitalize() + "." if rng.random() < 0.1 else rng.choice(WORDS) for _ in range(n))


def documents(spark: SparkSession, texts: list[str | None], sources: list[str | None] | None = None, first_id: int = 0) -> DataFrame:
    """One row per text with rising ids, spread over several partitions."""
    sources = sources or ["a"] * len(texts)
    rows = [(first_id + i, t, "en", s, len(t or "")) for i, (t, s) in enumerate(zip(texts, sources, strict=True))]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


#: Null, empty, blank, marks only, one word, control characters, letters beyond ASCII, a long text.
ODD = [None, "", "  \n\t ", "!!! ...", "one", "a\x00b\x1cc d", "Ünï Çödé ÀB  İ ß 漢字 x́y", "long " * 30_000]
