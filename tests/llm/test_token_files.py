import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from nearpass.llm.token_files import BLOCK_IDS, Segment, WordEncoder, read_token_files, token_index, write_segment, write_token_files
from tests.llm.rows import ODD, documents, prose

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(FILE), reason="TOKENIZER_DIR is not set")


@given(st.integers(1, 32), st.lists(st.integers(0, 3 * BLOCK_IDS), min_size=1, max_size=4), st.integers(0, 99))
@settings(max_examples=40, deadline=None)
def test_segments_round_trip_at_any_width(bits, lengths, seed):
    ids = np.random.default_rng(seed).integers(0, 1 << bits, sum(lengths)).astype("<u4")
    segment = Segment(b"x" + write_segment([None, *range(1, len(lengths))], lengths, ids, bits), 1)
    ends = np.cumsum(lengths)
    for i, n in enumerate(lengths):
        assert np.array_equal(segment.document(i), ids[ends[i] - n : ends[i]])
    assert np.array_equal(segment.ids(0, len(ids)), ids)


@given(st.text(alphabet=st.one_of(st.characters(codec="utf-8"), st.sampled_from(" 'sStTlLdD<|>endoftx.,\n1é́")), max_size=60))
@settings(max_examples=600, deadline=None)
def test_word_by_word_ids_equal_the_whole_texts(text):
    tokenizer = Tokenizer.from_file(FILE)
    ids = np.frombuffer(WordEncoder(tokenizer).encode(text), "<u4").tolist()
    assert ids == tokenizer.encode(text, add_special_tokens=False).ids


def test_files_hold_every_document_in_order(spark, tmp_path):
    texts = [*ODD, "<|endoftext|>a <|ENDOFTEXT|> it's 'sabc", *[prose(i, 50) for i in range(40)]]
    docs = documents(spark, texts, first_id=-3)
    write_token_files(docs, str(tmp_path / "ids"), FILE, 2)
    tokenizer = Tokenizer.from_file(FILE)
    start = 0
    got = token_index(spark, str(tmp_path / "ids")).orderBy("doc_id").collect()
    assert len(got) == len(texts)
    for i, (row, text) in enumerate(zip(got, texts, strict=True)):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (i - 3, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_null_ids_and_an_empty_table(spark, tmp_path):
    rows = spark.createDataFrame([(None, "a"), (5, "b"), (5, "a")], "doc_id long, text string")
    write_token_files(rows, str(tmp_path / "a"), FILE, 2)
    assert sorted(str(r.doc_id) for r in read_token_files(spark, str(tmp_path / "a")).collect()) == ["5", "5", "None"]
    write_token_files(rows.limit(0), str(tmp_path / "b"), FILE, 2)
    assert token_index(spark, str(tmp_path / "b")).count() == 0
