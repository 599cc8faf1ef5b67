"""The corpus operators applied to the tables of a data folder, one function per result table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearpass.llm import common_lines, decontamination, embedding_dedup, lexical_search, mixing, quality, repeated_text, sharding, simhash, token_files, web_archive
from nearpass.llm.common import read_table
from nearpass.session import new_run_dir

SHARDS = [f"shard-{i:03d}" for i in range(256)]
MIX_WEIGHTS = [1, 2, 3]
#: Id that closes each document in the token files.
END_ID = 2
#: The pages table has no capture times; its archives date all pages by their crawl.
CRAWL_TIME = "2025-11-01T00:00:00Z"


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, for writing and reading a corpus in 256 parts."""
    docs = read_table(spark, data_dir, "documents")
    return sharding.assign_shards(docs, SHARDS, ["doc_id"]).select("doc_id", "slot", "shard")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document also stands in benchmark items."""
    return decontamination.find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and return what they hold for every document."""
    return tokenized(spark, read_table(spark, data_dir, "documents"))


def tokenized(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Token files of `docs` in a new folder of the shared one, and their index."""
    path = f"{new_run_dir(spark, 'token-files')}/ids"
    token_files.write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), END_ID)
    return token_files.token_index(spark, path)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of the sources by weight takes from every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs, MIX_WEIGHTS).select("doc_id", "size", "source_size", "target", "taken")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return quality.score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return embedding_dedup.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def page_archive_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC archives and return the capture index read back from them."""
    path = f"{new_run_dir(spark, 'web-archive')}/warc"
    web_archive.write_archives(read_table(spark, data_dir, "pages"), path, CRAWL_TIME)
    return web_archive.capture_index(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def text_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that occurred before."""
    cleaned = repeated_text.remove_repeated_text(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def text_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without lines that at least five documents share."""
    cleaned = common_lines.without_common_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
