"""Turn a raw document table into token files for training: filter, deduplicate, decontaminate, mix, tokenize.

Each stage takes (spark, docs, data_dir) and returns a table that is written and
read again as the next stage's docs. All but the last keep the columns of
`documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearpass.llm import queries
from nearpass.llm.common import read_table, stored
from nearpass.llm.decontamination import decontaminated
from nearpass.llm.mixing import mixed_documents
from nearpass.llm.quality import good_documents
from nearpass.llm.simhash import without_near_duplicates


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return good_documents(docs, read_table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that share a passage with a benchmark item."""
    return decontaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or cut each source to its target share of the words."""
    return mixed_documents(docs, queries.MIX_WEIGHTS)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token files and return their index."""
    return queries.tokenized(spark, docs)


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("mixing sources to target weights", mix),
    ("token-ID / binary output", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.split()[0].lower())
    return docs
