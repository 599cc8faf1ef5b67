from collections import defaultdict

from nearpass.llm.common_lines import without_common_lines
from tests.llm.rows import ODD, documents, prose

NOTICE = "All rights reserved, 2024. Do not copy this page."


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def plain(texts, min_documents=5, min_length=40):
    """Remaining text and number of dropped lines of each text, ids being places in the list."""
    lines = [(t or "").split("\n") for t in texts]
    keys = [[lower(line.strip(" \t\n\x0b\x0c\r")) for line in each] for each in lines]
    holders = defaultdict(set)
    for i, each in enumerate(keys):
        for key in each:
            holders[key].add(i)
    out = []
    for i, (each, own) in enumerate(zip(lines, keys, strict=True)):
        gone = [len(k) >= min_length and len(holders[k]) >= min_documents and max(holders[k]) != i for k in own]
        out.append(("\n".join(x for x, g in zip(each, gone, strict=True) if not g), len(each), sum(gone)))
    return out


def test_matches_a_plain_count(spark):
    """Shared lines with other blanks and capitals, repeated within a text, just too short, too rare, or beyond ASCII."""
    wide = "é" * 39
    texts = [*ODD, "\n", "\n\n", NOTICE]
    texts += [f"{prose(i, 12)}\n  {NOTICE.upper() if i % 2 else NOTICE}\t\r\n{wide}\n{wide}é\n{prose(i, 5)}" for i in range(6)]
    texts += [f"{NOTICE}\n{NOTICE}\nrare {NOTICE}\n {NOTICE}"] * 4
    texts += ["\n".join([NOTICE, prose(3, 4)] * 5000)]
    got = without_common_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.kept, r.n_lines, r.n_dropped) for r in got] == plain(texts)
    assert sum(r.n_dropped for r in got) > 10


def test_missing_and_shared_ids_and_an_empty_table(spark):
    """Of rows without an id or with the same one, exactly one keeps the shared line."""
    docs = spark.createDataFrame([(i, NOTICE, "x") for i in (None, None, 3, 3, 3)], "doc_id long, text string, row string")
    got = sorted((r.doc_id or -1, r.kept) for r in without_common_lines(docs).collect())
    assert got == [(-1, ""), (-1, ""), (3, ""), (3, ""), (3, NOTICE)]
    assert without_common_lines(docs.limit(0)).count() == 0
