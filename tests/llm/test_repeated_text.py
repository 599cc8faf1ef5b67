import random

import pytest

from nearpass.llm.repeated_text import remove_repeated_text
from tests.llm.rows import ODD, documents, prose


def brute_force(texts, span=100):
    """Remaining bytes and number of removed runs, from the set of strings seen so far."""
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - span + 1):
            window = data[i : i + span]
            if window in seen:
                gone[i : i + span] = b"\1" * span
            seen.add(window)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((bytes(b for b, g in zip(data, gone, strict=True) if not g), runs))
    return out


def test_matches_brute_force(spark):
    """Copies, edited copies, passages in new surroundings, periodic text, and letters of several bytes."""
    rng = random.Random(3)
    passage = prose(1, 60)
    texts = [*ODD[:7], "long " * 200, prose(2, 200), passage]
    texts += [f"{prose(10 + i, rng.randrange(30))} {passage[rng.randrange(80) :]} {prose(40 + i, rng.randrange(30))}" for i in range(25)]
    texts += [texts[8], texts[8].replace("ka", "xx", 2), "é" * 300, "aé" * 150, f"{passage} {passage}", prose(5, 9)]
    got = remove_repeated_text(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(bytes(r.kept), r.n_spans) for r in got] == brute_force(texts)
    assert all(r.n_bytes == len((t or "").encode()) and r.n_removed == r.n_bytes - len(r.kept) for r, t in zip(got, texts, strict=True))


def test_missing_and_shared_ids_and_an_empty_table(spark):
    text = prose(9, 40)
    docs = spark.createDataFrame([(None, text), (4, text), (4, text), (5, text)], "doc_id long, text string")
    got = sorted((r.doc_id or -1, r.n_removed) for r in remove_repeated_text(docs).collect())
    n = len(text.encode())
    assert got == [(-1, 0), (4, n), (4, n), (5, n)]
    assert remove_repeated_text(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="at least"):
        remove_repeated_text(docs, 10)


@pytest.mark.parametrize("doc_id", [None, 4])
def test_rows_of_one_id_only_lose_what_they_repeat_themselves(spark, doc_id):
    """A passage stands at different places of two texts: one keeps it, and neither loses anything else."""
    passage = prose(1, 60)
    texts = [f"{passage} {prose(2, 300)}", f"{prose(3, 150)} {passage}"]
    docs = spark.createDataFrame([(doc_id, t) for t in texts], "doc_id long, text string")
    got = sorted((r.n_bytes, r.n_removed, bytes(r.kept)) for r in remove_repeated_text(docs).collect())
    orders = [list(zip(order, brute_force(order), strict=True)) for order in (texts, texts[::-1])]
    expected = [sorted((len(t.encode()), len(t.encode()) - len(kept), kept) for t, (kept, _) in order) for order in orders]
    assert got in expected
