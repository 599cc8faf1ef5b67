"""Find credentials in documents: a broad pattern proposes, a random forest removes the false positives."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearpass.llm.common import stored

#: Runs of at least 16 characters of keys, hashes and encodings.
RUN = re.compile(r"[A-Za-z0-9_+/=\-]{16,}")
#: A name and the sign that assigns to it or, as in a header, names what follows.
ASSIGNMENT = re.compile(r"""(?<![\w-])([\w-]++)["'\]]*+[ \t]*+(?:=>|:=|[:=])\s*+(?:(?i:bearer|basic)[ \t]++)?+""")
CREDENTIAL = re.compile(r"pass|pwd|secret|token|key|credential|auth(?!ors?$)", re.IGNORECASE)
#: A value in quotes, or one without up to a blank or a mark that closes or separates values.
QUOTED = re.compile(r"""(["'`])((?:(?!\1)[^\\\n]|\\.)++)\1""")
BARE = re.compile(r"""[^\s"'`,;&<>(){}\[\]]+""")
#: The rest of a line that begins with the assignment, as in settings files: any character may belong to the value.
LINE_START = re.compile(r"[ \t]*(?:(?:export|set|-)[ \t]+)?[\"']?")
LINE_REST = re.compile(r"[^\r\n]*[^\s,;]")
WORDS = re.compile(r"[^\W\d_]+")
#: Characters looked at on either side for neighbouring words.
NEAR = 48
#: Most frequent words of the corpus that form the dictionary.
DICTIONARY_SIZE = 20_000
#: About how many labelled findings the forest is trained on at most, chosen by a hash of their content.
MAX_LABELLED = 200_000
BEFORE, AFTER, PATH = 32, 8, 8

FINDING = "doc_id long, start long, candidate string, path string, before string, after string"


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """Places of all long runs and of all values assigned to the name of a credential, of any length and characters.

    They may overlap where it is open how far a value goes. Of several assignments within one value
    without quotes, each has its own value, up to the mark before the next one's name.
    """
    spans = {m.span() for m in RUN.finditer(text)}
    outer_end, inner, seen, line, opened = 0, None, 0, 0, -1
    for m in ASSIGNMENT.finditer(text):
        if not CREDENTIAL.search(m[1]):
            continue
        at = m.end()
        line, seen = max(line, text.rfind("\n", seen, m.start()) + 1), m.start()
        if quoted := QUOTED.match(text, at):
            spans.add(quoted.span(2))
            continue
        if at < outer_end:
            if inner is not None and inner < m.start() - 1:
                spans.add((inner, m.start() - 1))
            inner = at
        elif bare := BARE.match(text, at + (text[at : at + 1] in ("'", '"', "`"))):
            if inner is not None:
                spans.add((inner, outer_end))
            spans.add(bare.span())
            outer_end, inner = bare.end(), None
        if line != opened and "\n" not in m[0] and LINE_START.fullmatch(text, line, m.start()) and (rest := LINE_REST.match(text, at)):
            spans.add(rest.span())
        opened = line
    if inner is not None:
        spans.add((inner, outer_end))
    return sorted(spans)


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Every candidate in the whole texts, with its place in characters, its path and the text around it."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, where, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
                text = text.as_py() or ""
                for a, b in candidate_spans(text):
                    rows.append((doc_id, a, text[a:b], where, text[max(0, a - NEAR) : a], text[b : b + NEAR]))
            kinds = (pa.int64(), pa.int64(), *[pa.string()] * 4)
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in FINDING.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), F.col(path).cast("string"), "text").mapInArrow(scan, FINDING)


def common_words(docs: DataFrame, size: int = DICTIONARY_SIZE) -> list[str]:
    """The words of at least three ASCII letters that occur most often in all documents."""
    words = docs.select(F.explode(F.split(F.lower("text"), "[^a-z]+")).alias("word")).where(F.length("word").between(3, 24))
    top = words.groupBy("word").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "word").limit(size)
    return [r.word for r in top.collect()]


class Features:
    """Numbers that describe a finding."""

    def __init__(self, dictionary: list[str]):
        self.words = set(dictionary)
        self.longest = max(map(len, dictionary), default=0)
        pairs = np.ones((26, 26))
        for word in dictionary:
            codes = np.frombuffer(word.encode(), np.uint8) - ord("a")
            np.add.at(pairs, (codes[:-1], codes[1:]), 1)
        self.transitions = np.log(pairs / pairs.sum(axis=1, keepdims=True))

    def coverage(self, text: str) -> float:
        """Share of the characters inside dictionary words, taken longest first from the left."""
        at = covered = 0
        while at < len(text):
            size = next((n for n in range(min(self.longest, len(text) - at), 2, -1) if text[at : at + n] in self.words), 0)
            covered += size
            at += size or 1
        return covered / max(1, len(text))

    def __call__(self, candidate: str, path: str | None, before: str | None, after: str | None) -> list[float]:
        low = candidate.lower()
        codes = np.frombuffer(low.encode("ascii", "replace"), np.uint8).astype(np.int64) - ord("a")
        letter = (codes >= 0) & (codes < 26)
        both = letter[1:] & letter[:-1]
        likely = self.transitions[codes[:-1][both], codes[1:][both]].mean() if both.any() else np.log(1 / 26)
        upper = sum(c.isupper() for c in candidate)
        digits = sum(c.isdigit() for c in candidate)
        n = max(1, len(candidate))
        words_before = WORDS.findall((before or "").lower())
        changes = float((letter[1:] != letter[:-1]).sum()) / n
        return [
            float(len(candidate)), float(likely), changes, self.coverage(low), upper / n, digits / n,
            # apart, so that any word before the one next to the candidate cannot pass for it
            *_hashed(words_before[-1:], BEFORE), *_hashed(words_before[-2:-1], BEFORE),
            *_hashed(WORDS.findall((after or "").lower())[:1], AFTER),
            *_hashed(re.split(r"[/.\\]+", (path or "").lower()), PATH),
        ]


def _hashed(words: list[str], size: int) -> list[float]:
    """Which of `size` hash buckets the words fall into."""
    out = [0.0] * size
    for word in words:
        out[zlib.crc32(word.encode()) % size] = 1.0
    return out


def with_features(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    """Add the vector column `features`."""
    shared = findings.sparkSession.sparkContext.broadcast(dictionary)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        describe = Features(shared.value)
        for batch in batches:
            values = [describe(*row) for row in zip(*(batch.column(c).to_pylist() for c in ("candidate", "path", "before", "after")), strict=True)]
            yield batch.append_column("numbers", pa.array(values, pa.list_(pa.float64())))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in findings.schema)
    described = findings.mapInArrow(scan, f"{schema}, numbers array<double>")
    return described.withColumn("features", array_to_vector("numbers")).drop("numbers")


def scan_secrets(docs: DataFrame, labelled: DataFrame, path: str = "source", threshold: float = 0.5) -> DataFrame:
    """Every candidate of every document, with the forest's `score` and `is_secret`.

    `labelled` has past findings (candidate, path, before, after) with a label, 1 for a real
    secret and 0 for a false positive. Null labels are ignored. If the labels do not hold both kinds, no
    candidate can be ruled out and all score 1. Null and empty texts have no candidates.
    """
    dictionary = common_words(docs)
    known = labelled.where("label is not null and candidate is not null").select("candidate", "path", "before", "after", F.col("label").cast("double"))
    known = stored(known, "labelled-findings")
    if (n := known.count()) > MAX_LABELLED:
        known = known.where(F.pmod(F.xxhash64("candidate", "before", "after"), F.lit(n)) < MAX_LABELLED)
    # sorted, so that the forest draws the same rows each time
    known = known.orderBy("candidate", "before", "after", "path", "label")
    training = stored(with_features(known, dictionary), "described-findings")
    found = with_features(find_candidates(docs, path), dictionary)
    if training.select("label").distinct().count() < 2:
        scored = found.withColumn("score", F.lit(1.0))
    else:
        forest = RandomForestClassifier(numTrees=40, maxDepth=10, seed=5).fit(training)
        scored = forest.transform(found).withColumn("score", vector_to_array("probability")[1])
    return scored.select("doc_id", "start", "candidate", "path", "score", (F.col("score") >= threshold).alias("is_secret"))
