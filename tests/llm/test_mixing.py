import re

import pytest

from nearpass.llm.mixing import mix_sources, mixed_documents
from tests.llm.rows import ODD, documents, prose


def plain_targets(sizes, weights=(1, 2, 3), cap=3):
    """Share by weight; cap; share the excess again until none is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    capped, total = set(), sum(sizes.values())
    while True:
        left = total - sum(cap * sizes[s] for s in capped)
        free = [s for s in order if s not in capped]
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > cap * sizes[s] + 1e-9}
        if not over:
            return {s: share.get(s, cap * sizes[s]) for s in order}
        capped |= over


@pytest.fixture(scope="module")
def docs(spark):
    texts = [*ODD[:7], *[prose(i, 3 + 7 * (i % 9)) for i in range(120)], prose(900, 3000)]
    sources = [("big", "é", "A", "tiny", None, "b")[0 if i % 3 else i % 6] for i in range(len(texts))]
    return documents(spark, texts, sources)


def test_targets_and_budgets(spark, docs):
    got = mix_sources(docs.withColumn("size", docs.doc_id), [1, 2, 3]).collect()
    size = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in got}
    assert len(got) == docs.count() and all(r.size == size[r.doc_id] for r in got)
    by_source = {}
    for r in got:
        by_source.setdefault(r.source, []).append(r)
    targets = plain_targets({s: sum(r.size for r in rows) for s, rows in by_source.items()})
    for source, rows in by_source.items():
        assert rows[0].target == pytest.approx(targets[source])
        assert sum(r.taken for r in rows) == round(rows[0].target)
        assert all(0 <= r.taken <= 3 * r.size and r.source_size == sum(x.size for x in rows) for r in rows)
    assert sorted(map(str, mix_sources(docs.repartition(5), [1, 2, 3]).collect())) == sorted(map(str, mix_sources(docs, [1, 2, 3]).collect()))


def test_mixed_documents_hold_the_words_taken(spark, docs):
    taken = {r.doc_id: (r.taken, r.size, r.text) for r in mix_sources(docs, [1, 2, 3]).collect()}
    mixed = mixed_documents(docs, [1, 2, 3])
    assert mixed.columns == docs.columns
    words = dict.fromkeys(taken, 0)
    for r in mixed.collect():
        words[r.doc_id] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        assert (taken[r.doc_id][2] or "").startswith(r.text or "")
    assert words == {d: t[0] for d, t in taken.items()}


def test_empty_table(spark, docs):
    assert mix_sources(docs.limit(0), [1, 2, 3]).count() == 0
    assert mixed_documents(docs.limit(0), [1, 2, 3]).count() == 0
    assert {r.taken for r in mix_sources(docs.where("text is null"), [1]).collect()} == {0}
