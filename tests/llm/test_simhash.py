import re

import pytest
import xxhash
from pyspark.sql import functions as F

from nearpass.llm.components import connected_components
from nearpass.llm.simhash import close_pairs, near_duplicates, neighbour_chains, shared_blocks, without_near_duplicates
from tests.llm.rows import ODD, documents, prose


def plain_fingerprint(text, n=4):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not w:
        return 0
    shingles = [" ".join(w[i : i + n]) for i in range(max(1, len(w) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    """Smallest reachable node of each, by plain search."""
    label = {}
    for start in sorted(nodes):
        stack = [start] if start not in label else []
        while stack:
            x = stack.pop()
            if x not in label:
                label[x] = start
                stack += [y for y in nodes if y not in label and linked(x, y)]
    return label


def test_matches_brute_force(spark):
    base = prose(1, 400).split()
    near = [" ".join([*base[:i], "edit", *base[i + 1 :]]) for i in range(0, 400, 25)]
    texts = [*ODD, *[prose(i, 40) for i in range(20)], " ".join(base), *near, prose(3, 40), prose(3, 40)]
    docs = documents(spark, texts)
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    expected = components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    got = near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{p:016x}", expected[i]) for i, p in prints.items()}
    assert len(set(expected.values())) < len(texts) - 5
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(expected.values())
    assert near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("crowded", [False, True])
def test_links_connect_all_close_fingerprints(spark, crowded):
    """Fingerprints at distances around the limit, through pairs and through common neighbours."""
    import random

    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(3)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), k)) for c in centres for k in (0, 1, 2, 3, 4, 5, 6) for _ in range(4)}
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    table = spark.createDataFrame(list(enumerate(signed)), "node long, bits long")
    links = neighbour_chains(table, 4) if crowded else close_pairs(table, 4)
    got = {r.node: r.component for r in connected_components(links).collect()}
    expected = components(range(len(signed)), lambda a, b: ((signed[a] ^ signed[b]) & (1 << 64) - 1).bit_count() <= 4)
    assert {i: got.get(i, i) for i in range(len(signed))} == expected


def test_block_keys_are_not_broadcast(spark, tmp_path):
    """The stored fingerprints are small enough for a broadcast, their keys need not be."""
    spark.range(1000).select("id", F.xxhash64("id").alias("bits")).toDF("node", "bits").write.parquet(f"{tmp_path}/prints")
    keys = shared_blocks(spark.read.parquet(f"{tmp_path}/prints"), 4)
    keys.collect()
    assert "Broadcast" not in keys._jdf.queryExecution().executedPlan().toString()


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(300)] + [(500, 400), (400, 500), (7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 301)}, 500: 400}


def test_rows_that_share_an_id_or_lack_one(spark):
    rows = [(1, "a b c d e"), (1, "v w x y z"), (2, "v w x y z"), (None, "a b c d e"), (None, "q r s t u")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in got) == [(-1, -1), (-1, 1), (1, 1), (1, 1), (2, 1)]


def signed(bits):
    return bits - (1 << 64) if bits >> 63 else bits


def test_rows_without_an_id_link_others(spark, monkeypatch):
    """Two documents 8 bits apart are connected only by a row without doc_id in between."""
    prints = spark.createDataFrame([(1, 0), (None, 0b1111), (2, 0b11111111), (None, signed(0xFFFF << 48))], "doc_id long, bits long")
    monkeypatch.setattr("nearpass.llm.simhash.fingerprints", lambda docs, shingle_words: docs)
    got = near_duplicates(prints).collect()
    assert {(r.doc_id, r.fingerprint[-2:], r.component_id) for r in got} == {(1, "00", 1), (None, "0f", 1), (2, "ff", 1), (None, "00", None)}


def test_one_row_of_each_group_stays(spark):
    """Repeated rows and copies without doc_id go; another text under the same id stays."""
    rows = [(1, "a b c d e"), (1, "a b c d e"), (1, "v w x y z"), (None, "a b c d e"), (None, "q r s t u"), (None, "q r s t u")]
    kept = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or -1, r.text) for r in kept) == [(-1, "q r s t u"), (1, "a b c d e"), (1, "v w x y z")]
