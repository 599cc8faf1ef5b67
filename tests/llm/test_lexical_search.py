import math
import re
from collections import Counter

import pytest

from nearpass.llm import lexical_search
from nearpass.llm.lexical_search import rank_documents
from tests.llm.rows import ODD, documents, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain(texts, items, k):
    """(item place, rank, doc_id, score) from every document's own counts."""
    counts = [Counter(terms(t)) for t in texts]
    n_docs, total = sum(1 for c in counts if c), sum(sum(c.values()) for c in counts)
    out = []
    for i, item in enumerate(items):
        scores = []
        for doc, c in enumerate(counts):
            score = 0
            for term in set(terms(item)) & set(c):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in x for x in counts) + 1)))
                m = 100 - 90 + (90 * sum(c.values()) * n_docs) // total
                score += weight * ((1_000_000_000 * c[term]) // (1000 * c[term] + 8 * m))
            if score > 0:
                scores.append((-score, doc))
        out += [(i, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k])]
    return out


@pytest.mark.parametrize("per_scan", [2_000, 3])
def test_matches_a_plain_ranking(spark, monkeypatch, per_scan):
    """Odd texts, equal documents, terms side by side, inside longer ones or at the ends, and several scans."""
    monkeypatch.setattr(lexical_search, "ITEMS_PER_SCAN", per_scan)
    texts = [*ODD, *(prose(i, 5 + 7 * i % 90) for i in range(40)), *[prose(3, 30)] * 15, "cat", "Cat CAT concat", "the　cat \x85cat"]
    items = [prose(3, 12), "cat", "nowhere", None, "", "é漢字 漢字 ß", prose(8, 60), "one cat cat", "!?"]
    queries = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = rank_documents(documents(spark, texts), queries, 10).collect()
    assert sorted(tuple(r) for r in got) == plain(texts, items, 10)


def test_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "cat", 1), (4, "cat", 1), (4, "cat", 1), (5, "dog", 1)], "doc_id long, text string, rank int")
    items = spark.createDataFrame([(None, "cat"), ("a", "cat"), ("a", "cat")], "item_id string, text string")
    got = sorted((r.item_id or "", r.rank, r.doc_id) for r in rank_documents(docs, items).collect())
    one = [(1, 4), (2, 4), (3, None)]
    assert [g[1:] for g in got[:3]] == one and [g[1:] for g in got[3:]] == sorted(one * 2, key=lambda x: x[0])
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
