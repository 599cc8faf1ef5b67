import hashlib
import re

import pytest

from nearpass.llm.decontamination import decontaminated, find_contamination
from tests.llm.rows import ODD, documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(texts, items, span=10):
    out = []
    for text in texts:
        doc, hit, met = words(text), set(), set()
        for item, content in items:
            w = words(content)
            n = min(span, len(w))
            runs = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if w else set()
            for i in range(len(doc) - n + 1):
                if tuple(doc[i : i + n]) in runs:
                    hit.update(range(i, i + n))
                    if item is not None:
                        met.add(str(item))
        out.append((len(doc), len(hit), len(met), hashlib.sha256(",".join(sorted(met)).encode()).hexdigest()))
    return out


@pytest.fixture(scope="module")
def case():
    items = [(i, prose(i, 14 + i)) for i in range(12)]
    items += [(10, "Short item, here"), (101, items[3][1]), (None, prose(77, 12)), (102, ""), (103, None), (104, "one")]

    def cut(i, a, b):
        return " ".join(items[i][1].split()[a:b])

    texts = [
        *ODD,
        f"{prose(50, 30)} {cut(0, 2, 12)} {prose(51, 20)}",
        f"{prose(52, 30)} {cut(1, 2, 11)} zz {prose(53, 20)}",
        f"{items[3][1].upper()} {items[4][1].replace(' ', ' -- ')}",
        "x short ITEM here short item; here short item",
        items[14][1],
        *[f"{items[5][1]} {prose(60 + i, 5)}" for i in range(20)],
    ]
    return texts, items


def test_matches_brute_force(spark, case):
    texts, items = case
    got = find_contamination(documents(spark, texts), spark.createDataFrame(items, "item_id int, text string")).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r.n_items, r.items_sha256) for r in got] == brute_force(texts, items)
    assert all(r.contaminated == (r.n_hit > 0) for r in got)


def test_filter_keeps_clean_documents_and_columns(spark, case):
    texts, items = case
    docs, benchmark = documents(spark, texts), spark.createDataFrame(items, "item_id int, text string")
    kept = decontaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in enumerate(brute_force(texts, items)) if not r[1]}
    assert find_contamination(docs.limit(0), benchmark).count() == 0
    assert decontaminated(docs, benchmark.limit(0)).count() == len(texts)


@pytest.mark.parametrize("doc_id", [None, 4])
def test_filter_judges_rows_of_one_id_separately(spark, doc_id):
    passage, clean = prose(1, 14), prose(2, 30)
    docs = spark.createDataFrame([(doc_id, f"{passage} {clean}"), (doc_id, clean)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, passage)], "item_id int, text string")
    assert [tuple(r) for r in decontaminated(docs, benchmark).collect()] == [(doc_id, clean)]
