"""Mix the sources of a corpus so that each contributes a target share of the words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearpass.llm.common import join_null_safe

#: White space between words: blank, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"
#: Ranges of the random key per source. Each is one window group, so a source's largest group
#: holds 1/4096 of its documents.
KEY_RANGES = 4096


def word_count(text: Column) -> Column:
    """Number of words; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[int], max_epochs: int) -> DataFrame:
    """Target per source from (source, source_size): all sizes together, shared out by weight.

    Sources take the weights in turn, in code-point order with null last. No
    target exceeds `max_epochs` times its source; what a capped source leaves is
    shared by weight among the others, again and again until none is above its
    cap. The end state gives every uncapped source the same words per weight, so
    it is found in one pass over the sources, ordered by words per weight at
    which each would be capped.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), F.col("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    cap = (F.col("source_size") * max_epochs).cast("double")
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), F.col("source"))
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    after = by_cap.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    return (
        sizes.withColumn("weight", weight)
        .withColumn("cap", cap)
        .withColumn("per_weight", left / F.sum("weight").over(after))
        # the first source that its share leaves uncapped has the most words per weight among the uncapped
        .withColumn("level", F.max(F.when(F.col("per_weight") * F.col("weight") <= F.col("cap"), F.col("per_weight"))).over(everything))
        .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))
        .select("source", "source_size", "target")
    )


def mix_sources(docs: DataFrame, weights: list[int], max_epochs: int = 3, seed: int = 42) -> DataFrame:
    """How many words the mix takes from each document.

    `docs` has doc_id, source and text; other columns are kept, but for those
    named like the results, which are replaced. Adds size (words), source_size,
    target and taken. Whole epochs of a source are taken while its target allows;
    the rest comes from its documents in random order, up to the exact word: the
    document at the cut is taken in part. The order follows from a hash of
    doc_id (of the text where there is none) and the seed, so reruns agree. Null and empty texts take 0 words, null
    is a source like any other, and an empty table gives an empty result.
    Rows that repeat a doc_id are separate documents next to each other.
    """
    docs = docs.drop("size", "source_size", "target", "taken")
    keyed = (
        docs.withColumn("size", word_count(F.col("text")))
        .withColumn("__key", F.xxhash64(F.lit(seed), F.coalesce(F.col("doc_id").cast("string"), F.col("text"))))
        .withColumn("__range", F.shiftrightunsigned(F.col("__key"), 52).cast("int"))
        .withColumn("__key", F.col("__key").bitwiseAND(F.lit((1 << 52) - 1)))
    )
    ranges = keyed.select("source", "__range", "size").groupBy("source", "__range").agg(F.sum("size").alias("range_size"))
    before_range = F.sum("range_size").over(Window.partitionBy("source").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, max_epochs)
    offsets = join_null_safe(ranges.withColumn("__offset", F.coalesce(before_range, F.lit(0))).drop("range_size"), targets, ["source"], "inner")
    in_range = Window.partitionBy("source", "__range").orderBy("__key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = join_null_safe(keyed.withColumn("__before", F.coalesce(F.sum("size").over(in_range), F.lit(0))), offsets, ["source", "__range"], "inner")
    words = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0)
    rest = words - epochs * F.col("source_size") - F.col("__offset") - F.col("__before")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return placed.withColumn("taken", taken.cast("long")).drop("__key", "__range", "__before", "__offset")


def mixed_documents(docs: DataFrame, weights: list[int], max_epochs: int = 3, seed: int = 42) -> DataFrame:
    """The mixed corpus itself: one row per copy taken, with the columns of `docs`.

    A document taken in part keeps its first words, as the exact budget asks, and gets a new `n_chars` if there is one.
    Documents without words take no part of a budget and stay once.
    """
    # other columns get names that no result has
    others = {c: f"__other_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "source", "text")}
    mixed = mix_sources(docs.withColumnsRenamed(others), weights, max_epochs, seed)
    copies = F.greatest(F.ceil(F.col("taken") / F.greatest("size", F.lit(1))), F.when(F.col("size") == 0, 1).otherwise(0))
    rows = mixed.withColumn("__copy", F.explode(F.sequence(F.lit(0), copies.cast("int")))).where(F.col("__copy") < copies)
    words = F.col("taken") - F.col("__copy") * F.col("size")
    pieces = F.split("text", r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])", -1)
    leading = F.when(F.col("text").rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    cut = F.array_join(F.slice(pieces, F.lit(1), (words + leading).cast("int")), "")
    partly = (F.col("size") > 0) & (words < F.col("size"))
    rows = rows.withColumns({"text": F.when(partly, cut).otherwise(F.col("text")), "__partly": partly})
    if "n_chars" in others:
        kept = F.col(others["n_chars"])
        rows = rows.withColumn(others["n_chars"], F.when(F.col("__partly"), F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(kept))
    return rows.select(*[F.col(others.get(c, c)).alias(c) for c in docs.columns])
