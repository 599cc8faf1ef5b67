import hashlib

import pytest

from nearpass.llm.secret_scan import candidate_spans, find_candidates, scan_secrets
from tests.llm.rows import ODD, documents, prose


def test_forest_tells_secrets_from_other_strings(spark):
    """All credentials here are made up for the test."""

    def key(i):
        return hashlib.sha1(str(i).encode()).hexdigest()

    texts = [f'{prose(i, 20)} token = "{key(i)}" {prose(i + 1, 5)}' if i % 2 else f"{prose(i, 20)} order {10**16 + i} {prose(i + 1, 5)}" for i in range(120)]
    docs = documents(spark, texts + ODD, ["src/app.py"] * len(texts) + [None] * len(ODD))
    labelled = find_candidates(docs.where("doc_id < 60")).selectExpr("*", "cast(doc_id % 2 as int) as label")
    got = scan_secrets(docs, labelled).where("doc_id >= 60").collect()
    assert len(got) == 60 and all(r.is_secret == (r.doc_id % 2 == 1) for r in got)
    assert all(texts[r.doc_id][r.start :].startswith(r.candidate) for r in got)


def test_labels_of_one_kind_rule_nothing_out(spark):
    docs = documents(spark, ["x 0123456789abcdef0 y", None])
    labelled = find_candidates(docs).selectExpr("*", "1 as label")
    assert [r.is_secret for r in scan_secrets(docs, labelled).collect()] == [True]
    assert scan_secrets(docs.limit(0), labelled).count() == 0


@pytest.mark.parametrize(
    ("text", "secret"),
    [
        ("see ABCDEFGHIJKLMNOPQRST here", "ABCDEFGHIJKLMNOPQRST"),
        ('password = "hunter"', "hunter"),
        ("{'db_password': 'a.b!c$d@e f'}", "a.b!c$d@e f"),
        ("x\nexport API_KEY=ab.1$(c,d\ny", "ab.1$(c,d"),
        ("passphrase: four plain little words\n", "four plain little words"),
        ("call(user=me, pwd=s3.t!, n=1)", "s3.t!"),
        ("at key=https://a.b/?token=s3.t! now", "s3.t!"),
        ("Authorization: Bearer ab.cd.ef", "ab.cd.ef"),
        ("auth=token:AA.AA|password:BB.BB|key:CC.CC", "AA.AA"),
        ("auth=token:AA.AA|password:BB.BB|key:CC.CC", "BB.BB"),
        ("auth=token:AA.AA|password:BB.BB|key:CC.CC", "CC.CC"),
        ('secret = "say \\"hi\\" twice"', 'say \\"hi\\" twice'),
    ],
)
def test_credentials_of_any_form_are_candidates(text, secret):
    """All credentials here are made up for the test."""
    assert secret in [text[a:b] for a, b in candidate_spans(text)]
