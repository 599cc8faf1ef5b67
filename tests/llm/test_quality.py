import zlib

import numpy as np

from nearpass.llm.quality import good_documents, score_quality
from tests.llm.rows import ODD, documents, prose


def test_held_out_accuracy_and_range(spark):
    texts = [prose(i, 20 + i % 60) if i % 3 else prose(i, 20 + i % 60).replace(" ", " | ") for i in range(600)] + ODD
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(601, None), (None, 1)], "doc_id long, quality int")
    got = score_quality(docs, labels).collect()
    assert len(got) == len(texts) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in got)
    assert np.mean([r.predicted == (r.doc_id % 3 > 0) for r in got if r.held_out and r.doc_id < 600]) > 0.97
    kept = good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in got if r.predicted}


def test_rows_of_one_id_are_judged_separately(spark):
    texts = [prose(i, 40) if i % 2 else prose(i, 40).replace(" ", " | ") for i in range(300)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, quality int")
    good, bad = prose(901, 40), prose(902, 40).replace(" ", " | ")
    more = spark.createDataFrame([(i, t) for i in (None, 1000) for t in (good, bad)], "doc_id long, text string")
    kept = good_documents(documents(spark, texts).select("doc_id", "text").union(more), labels)
    assert {(r.doc_id, r.text) for r in kept.where("doc_id is null or doc_id = 1000").collect()} == {(None, good), (1000, good)}


def test_without_labels_or_documents(spark):
    docs = documents(spark, ["a b", None])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in score_quality(docs, labels).collect()} == {1.0}
    assert score_quality(docs.limit(0), labels).count() == 0
