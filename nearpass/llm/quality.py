"""A document quality score learned from labels: random Fourier features, ridge regression, isotonic calibration."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from nearpass.llm.common import stored, text_bytes, thousands

STATISTICS = (
    "log_bytes", "upper", "digits", "sentence_marks", "other_marks", "blanks", "line_breaks", "non_ascii",
    "word_length", "longest_word", "distinct_words", "distinct_lines", "entropy", "marks_per_word",
)
#: Random features; the model is this many weights, whatever the corpus size.
N_FEATURES = 256
RIDGE = 1e-3


def _classes() -> np.ndarray:
    """Membership of each byte value in: upper, digit, sentence mark, other mark, blank, line break, non-ASCII."""
    rows = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?!'\"-()", b"#$%&*+/<=>@[\\]^_`{|}~", b" \t\v\f\r", b"\n", bytes(range(128, 256))]
    table = np.zeros((256, len(rows)))
    for i, values in enumerate(rows):
        table[list(values), i] = 1
    return table


CLASSES = _classes()


def statistics(text: bytes) -> list[float]:
    """The STATISTICS of a whole text; an empty text has zeros."""
    if not text:
        return [0.0] * len(STATISTICS)
    counts = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    share = counts / len(text)
    seen = share[counts > 0]
    classes = share @ CLASSES
    words, lines = text.split(), text.split(b"\n")
    n = max(1, len(words))
    return [
        float(np.log1p(len(text))),
        *classes.tolist(),
        (len(text) - len(words)) / n,
        float(np.log1p(max(map(len, words), default=0))),
        len(set(words)) / n,
        len(set(lines)) / len(lines),
        float(-(seen * np.log2(seen)).sum()),
        float(classes[2] + classes[3]) * len(text) / n,
    ]


def document_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, stats) of every document; nothing but the text is looked at."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = [statistics(t) for t in text_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(stats, pa.list_(pa.float64()))], names=["doc_id", "stats"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, stats array<double>")


@dataclass
class QualityModel:
    """Standardisation, random projection, ridge weights and calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    projection: np.ndarray
    phase: np.ndarray
    weights: np.ndarray | None = None
    raw: np.ndarray | None = None
    calibrated: np.ndarray | None = None

    def features(self, stats: np.ndarray) -> np.ndarray:
        """cos(projection x + phase): inner products approximate a Gaussian kernel. The last feature is constant."""
        x = np.clip((stats - self.mean) / self.scale, -6, 6)
        return np.hstack([np.cos(x @ self.projection + self.phase) * np.sqrt(2 / len(self.phase)), np.ones((len(x), 1))])

    def ridge_score(self, stats: np.ndarray) -> np.ndarray:
        return np.round(self.features(stats) @ self.weights, 3)

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.ridge_score(stats), self.raw, self.calibrated)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _map_stats(rows: DataFrame, score) -> DataFrame:
    """Add `score`, computed from `stats` in Arrow batches."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("score", pa.array(score(_matrix(batch.column("stats"))), pa.float64()))

    return rows.mapInArrow(scan, StructType([*rows.schema.fields, StructField("score", DoubleType())]))


def _normal_equations(rows: DataFrame, model: QualityModel) -> np.ndarray:
    """X'X with X'y as its last column, summed within each partition first, then row by row of the matrix."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                x = model.features(_matrix(batch.column("stats")))
                y = batch.column("label").to_numpy(zero_copy_only=False)
                total = total + x.T @ np.column_stack([x, y])
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], names=["i", "values"])

    def add(table: pa.Table) -> pa.Table:
        total = _matrix(table.column("values").combine_chunks()).sum(axis=0)
        return pa.table({"i": table.column("i")[:1], "values": pa.array([total], pa.list_(pa.float64()))})

    kind = "i int, values array<double>"
    sums = rows.select("stats", "label").mapInArrow(partial, kind).groupBy("i").applyInArrow(add, kind)
    return np.array([r["values"] for r in sums.orderBy("i").collect()])


def fit(rows: DataFrame, bandwidth: float = 4.0, seed: int = 7) -> QualityModel | None:
    """Fit on (stats, label, calibrate) rows; None without labelled rows.

    The ridge weights come from the rows not marked `calibrate`, the curve that
    turns raw scores into probabilities from the marked ones; a mark that leaves
    either side empty is ignored.
    """
    per_stat = [f(F.col("stats")[i]) for i in range(len(STATISTICS)) for f in (F.avg, F.stddev_pop)]
    n, marked, *moments = rows.agg(F.count("*"), F.count_if("calibrate"), *per_stat).first()
    if not n:
        return None
    moments = np.array(moments).reshape(-1, 2)
    rng = np.random.default_rng(seed)
    model = QualityModel(
        mean=moments[:, 0],
        scale=np.maximum(moments[:, 1], 1e-6),
        projection=rng.normal(size=(len(STATISTICS), N_FEATURES)) / bandwidth,
        phase=rng.uniform(0, 2 * np.pi, N_FEATURES),
    )
    whole = marked in (0, n)
    sums = _normal_equations(rows if whole else rows.where("not calibrate"), model)
    gram, target = sums[:, :-1], sums[:, -1]
    model.weights = np.linalg.solve(gram + RIDGE * np.trace(gram) / len(gram) * np.eye(len(gram)), target)
    scored = _map_stats((rows if whole else rows.where("calibrate")).select("stats", "label"), model.ridge_score)
    # one row per distinct score: scores have three decimals, so the curve stays small
    levels = scored.groupBy("score").agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))
    curve = IsotonicRegression(featuresCol="score", labelCol="label", weightCol="weight").fit(levels)
    model.raw, model.calibrated = curve.boundaries.toArray(), curve.predictions.toArray()
    return model


def held_out(doc_id: F.Column) -> F.Column:
    """Whether a document's label is kept from training: a fixed quarter, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def learn(stats: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Fit on the (doc_id, stats) rows that have a label and are not held out; None if there are none."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    known = labels.where("quality is not null and doc_id is not null").select(F.col("doc_id").cast("long"), F.col("quality").cast("double").alias("label"))
    training = stats.join(known.where(~held_out(F.col("doc_id"))), "doc_id").select("stats", "label", (fold == 3).alias("calibrate"))
    return fit(stored(training, "quality-training"))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document.

    `labels` has doc_id and quality (1 good, 0 bad). The score is the calibrated
    chance of label 1 and depends on the text alone, so equal texts score alike;
    empty and null texts are scored as texts of length zero. predicted is 1 from
    `threshold` on. Null labels are ignored; without any label nothing speaks
    against a document and every score is 1.
    """
    stats = stored(document_statistics(docs), "quality-statistics")
    model = learn(stats, labels)
    scored = _map_stats(stats, model.score) if model else stats.withColumn("score", F.lit(1.0))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents not rejected; each row is judged by its own text, whatever its doc_id."""
    model = learn(document_statistics(docs), labels)
    if model is None:
        return docs
    text = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in thousands(batches):
            stats = np.array([statistics(t) for t in text_bytes(batch.column(text))])
            yield batch.filter(pa.array(model.score(stats) >= threshold))

    return docs.mapInArrow(keep, docs.schema)
