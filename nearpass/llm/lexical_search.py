"""Rank documents for text queries by their words, with automata that read the texts directly."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearpass.llm.common import stored, text_bytes, thousands

#: Items of one scan, and terms after which no further item joins it: what a broadcast automaton holds.
ITEMS_PER_SCAN = 2_000
TERMS_PER_SCAN = 200_000
#: Document-item scores held at once while a task scans.
SCORES_AT_ONCE = 1_000_000


def _guarded() -> bytes:
    """Byte table that lower-cases A-Z and turns all that separates terms into blanks."""
    inside = {*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)}
    lower = [b + 32 if ord("A") <= b <= ord("Z") else b for b in range(256)]
    return bytes(b if b in inside else 32 for b in lower)


TABLE = _guarded()


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a text: runs of letters, digits and characters beyond ASCII."""
    return text.translate(TABLE).split(b" ") if text else []


@dataclass
class Queries:
    """A bounded group of items: their ids, the distinct terms, and the items of each term."""

    item_ids: list
    terms: list[str]
    first: np.ndarray
    items: np.ndarray

    def automaton(self) -> ahocorasick.Automaton:
        """Finds each term where blanks stand on both sides; one blank may end a term and begin the next."""
        found = ahocorasick.Automaton()
        for i, term in enumerate(self.terms):
            found.add_word(f" {term} ", i)
        found.make_automaton()
        return found


def query_groups(items: DataFrame) -> Iterator[Queries]:
    """The items in groups small enough to broadcast, read one after the other."""
    ids, by_term = [], {}
    for item_id, text in items.select("item_id", "text").toLocalIterator():
        for term in {t.decode() for t in terms_of((text or "").encode()) if t}:
            by_term.setdefault(term, []).append(len(ids))
        ids.append(item_id)
        if len(ids) == ITEMS_PER_SCAN or len(by_term) >= TERMS_PER_SCAN:
            yield _queries(ids, by_term)
            ids, by_term = [], {}
    if by_term:
        yield _queries(ids, by_term)


def _queries(ids: list, by_term: dict[str, list[int]]) -> Queries:
    counts = np.array([len(x) for x in by_term.values()], np.int64)
    return Queries(ids, list(by_term), np.concatenate(([0], np.cumsum(counts))), np.concatenate([*by_term.values(), []]).astype(np.int64))


def frequencies(texts: list[bytes], automaton: ahocorasick.Automaton | None) -> Iterator[tuple[int, Counter]]:
    """Number of terms in each text, and how often each of the automaton's terms occurs in it."""
    for text in texts:
        guarded = b" " + text.translate(TABLE) + b" "
        found = Counter(i for _, i in automaton.iter(guarded.decode(errors="replace"))) if automaton else Counter()
        yield sum(1 for _ in guarded.split()), found


def corpus_counts(docs: DataFrame, automaton: Broadcast, n_terms: int) -> tuple[int, int, np.ndarray]:
    """Documents with at least one term, all their terms, and the documents that hold each of the automaton's terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # the last two places hold the documents and their terms
        totals = np.zeros(n_terms + 2, np.int64)
        for batch in thousands(batches):
            for n, found in frequencies(text_bytes(batch.column(0)), automaton.value):
                totals[list(found)] += 1
                totals[-2:] += (n > 0, n)
        at = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals[at])], names=["at", "n"])

    totals = np.zeros(n_terms + 2, np.int64)
    for at, n in docs.select("text").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n")).toLocalIterator():
        totals[at] = n
    return int(totals[-2]), int(totals[-1]), totals[:-2]


def term_weights(n_docs: int, holders: np.ndarray) -> np.ndarray:
    """Weight of each term by its rarity, in thousandths."""
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holders.tolist()], np.int64)


def batch_scores(found: list[Counter], lengths: list[int], queries: Queries, weights: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """Score of each document for each item."""
    owner = np.repeat(np.arange(len(found)), [len(x) for x in found])
    term = np.fromiter((t for x in found for t in x), np.int64, len(owner))
    often = np.fromiter((n for x in found for n in x.values()), np.int64, len(owner))
    # in whole numbers of any size, as a long document in a large corpus exceeds 64 bits on the way
    damping = np.array([10 + 90 * n * n_docs // n_terms if n else 10 for n in lengths], np.int64)
    parts = weights[term] * (1_000_000_000 * often // (1000 * often + 8 * damping[owner]))
    spread = queries.first[term + 1] - queries.first[term]
    place = np.arange(spread.sum()) - np.repeat(np.cumsum(spread) - spread, spread) + np.repeat(queries.first[term], spread)
    cell = np.repeat(owner, spread) * len(queries.item_ids) + queries.items[place]
    scores = np.zeros(len(found) * len(queries.item_ids), np.int64)
    np.add.at(scores, cell, np.repeat(parts, spread))
    return scores.reshape(len(found), len(queries.item_ids))


def best_per_task(docs: DataFrame, automaton: Broadcast, known: Broadcast, k: int) -> DataFrame:
    """(item, doc_id, score): for each item at least the k best documents of every task."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights, n_docs, n_terms = known.value
        n_items = len(queries.item_ids)
        # of each item, the k best scores so far, the least of them first
        best = np.zeros((n_items, k), np.int64)
        for batch in batches:
            step = max(1, min(1000, SCORES_AT_ONCE // n_items))
            for first in range(0, batch.num_rows, step):
                part = batch.slice(first, step)
                lengths, found = zip(*frequencies(text_bytes(part.column("text")), automaton.value), strict=True)
                scores = batch_scores(found, lengths, queries, weights, n_docs, n_terms)
                # a score equal to the least of the best may still win by its smaller id
                doc, item = np.nonzero((scores > 0) & (scores >= best[:, 0]))
                best = np.sort(np.concatenate((best, scores.T), axis=1), axis=1)[:, -k:]
                good = scores[doc, item] >= best[item, 0]
                doc, item = doc[good], item[good]
                columns = [pa.array(item.astype(np.int32)), part.column("doc_id").take(pa.array(doc)), pa.array(scores[doc, item])]
                yield pa.RecordBatch.from_arrays(columns, names=["item", "doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scan, "item int, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k best documents for each item: item_id, rank (from 1), doc_id and score.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z in lower case. A
    document scores by the item's terms it holds, each counted once for the item: rare
    terms weigh more, repeats in a document add less and less, and long documents are damped (BM25
    with k1 = 0.8 and b = 0.9, in whole numbers). Equal scores are ordered by doc_id,
    a missing one last. Documents that share no term with an item are not listed for it.

    A broadcast automaton of the items' terms reads the texts, once to count in how many
    documents each term occurs and once to score, so the documents need no index. Items beyond
    what one automaton holds get further scans. Null and empty texts have no terms. Rows
    that share a doc_id or an item_id are ranked separately.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    context, kind = docs.sparkSession.sparkContext, items.schema["item_id"].dataType
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    parts = []
    for queries in query_groups(items):
        automaton = context.broadcast(queries.automaton())
        n_docs, n_terms, holders = corpus_counts(docs, automaton, len(queries.terms))
        known = context.broadcast((queries, term_weights(n_docs, holders), n_docs, n_terms))
        best = best_per_task(docs, automaton, known, k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = docs.sparkSession.createDataFrame(list(enumerate(queries.item_ids)), f"item int, item_id {kind.simpleString()}")
        parts.append(stored(best.join(names, "item").select("item_id", "rank", "doc_id", "score"), "ranked-documents"))
    if not parts:
        return docs.sparkSession.createDataFrame([], f"item_id {kind.simpleString()}, rank int, doc_id long, score long")
    return reduce(DataFrame.union, parts)
