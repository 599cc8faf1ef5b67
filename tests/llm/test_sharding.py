from collections import Counter

import pytest

from nearpass.llm.sharding import assign_shards, lookup_table, write_shards
from tests.llm.rows import ODD, documents

SHARDS = [f"s{i}" for i in range(7)]


def test_shares_are_even_and_adding_a_shard_moves_few_slots(spark):
    before = lookup_table(spark, SHARDS, 1009)
    after = lookup_table(spark, [*SHARDS, "s7"], 1009)
    counts = Counter(before.tolist())
    assert max(counts.values()) - min(counts.values()) <= 1 and len(counts) == 7
    moved = sum(a != b and b != 7 for a, b in zip(before, after, strict=True))
    assert moved < 0.1 * 1009


def test_equal_keys_meet_and_null_keys_spread(spark):
    rows = spark.createDataFrame([(i % 5, i, "x") for i in range(50)] + [(None, i, "x") for i in range(200)], "k int, v int, shard string")
    got = assign_shards(rows, SHARDS, ["k"], 1009).collect()
    assert len(got) == 250
    assert all(len({r.shard for r in got if r.k == k}) == 1 for k in range(5))
    assert len({r.shard for r in got if r.k is None}) == 7


def test_rejects_tables_that_cannot_be_filled(spark):
    with pytest.raises(ValueError):
        lookup_table(spark, SHARDS, 1000)
    with pytest.raises(ValueError):
        lookup_table(spark, ["a", "a"], 1009)


def test_written_shards_hold_every_row(spark, tmp_path):
    docs = documents(spark, ODD)
    write_shards(docs, str(tmp_path / "out"), SHARDS, ["doc_id"])
    back = spark.read.parquet(str(tmp_path / "out"))
    assert sorted(r.doc_id for r in back.collect()) == list(range(len(ODD)))
    assert assign_shards(docs.limit(0), SHARDS, ["doc_id"]).count() == 0


def test_a_replaced_column_may_be_the_key(spark):
    rows = spark.createDataFrame([(i % 3, i) for i in range(30)], "slot int, v int")
    got = assign_shards(rows, SHARDS, ["slot"], 1009).collect()
    plain = {r.v: r.shard for r in assign_shards(rows.withColumnRenamed("slot", "k"), SHARDS, ["k"], 1009).collect()}
    assert {r.v: r.shard for r in got} == plain
