"""The corpus stages one after the other, and what they leave of columns that they do not know."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from nearpass.llm.decontamination import decontaminated
from nearpass.llm.mixing import mixed_documents
from nearpass.llm.simhash import without_near_duplicates
from tests.llm.rows import ODD, documents, prose

EXTRA = ["row", "size", "source_size", "target", "taken", "component", "doc"]


@pytest.mark.parametrize("stage", ["near", "benchmark", "mix"])
def test_other_columns_stay_as_they_are(spark, stage):
    docs = documents(spark, [*ODD[:7], *(prose(i, 30) for i in range(20))])
    docs = docs.withColumns({c: F.concat(F.lit(c), F.col("doc_id")) for c in EXTRA})
    if stage == "near":
        out = without_near_duplicates(docs)
    elif stage == "benchmark":
        out = decontaminated(docs, spark.createDataFrame([(1, prose(3, 30))], "item_id long, text string"))
    else:
        out = mixed_documents(docs, [1, 2, 3])
    rows = out.collect()
    assert out.columns == docs.columns and len(rows) >= 15
    assert all(r[c] == f"{c}{r.doc_id}" for r in rows for c in EXTRA)
    if stage == "mix":
        assert all(r.n_chars == len(r.text or "") for r in rows)


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_all_stages(spark, tmp_path):
    """Bad texts, a near copy and a benchmark passage go; the files hold the rest."""
    good = [prose(i, 120) for i in range(60)]
    bad = [f"{i} $$ %% buy >>> " * 30 for i in range(40)]
    leak = f"{prose(400, 40)} {prose(500, 25)} {prose(401, 40)}"
    docs = documents(spark, [*good, *bad, good[7], leak])
    labels = spark.createDataFrame([(i, int(i < 60), 0) for i in range(100)], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([(1, prose(500, 25))], "item_id long, text string")
    for name, table in (("documents", docs), ("labels", labels), ("benchmark", benchmark)):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert kept == set(range(60))
