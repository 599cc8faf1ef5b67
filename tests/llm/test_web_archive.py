import gzip
import hashlib
import random

from nearpass.llm.web_archive import capture_index, merge_runs, url_key, write_archives

WHEN = "2025-01-01T00:00:00Z"


def test_archives_round_trip(spark, tmp_path):
    """Invented pages: shared long payloads, shared short ones, null, line breaks and separators inside."""
    long_page, short = "<p>é\r\n\r\n\x1f</p>" * 200, "<p>x</p>"
    html = {1: long_page, 2: long_page, 3: short, 4: short, 5: None, 6: "", -7: long_page, 8: "WARC/1.1\r\n\r\n" * 300, None: "y" * 2000}
    urls = ["http://www.B.example/a?b=2&a=1#x", "https://b.example/a?a=1&b=2", None, "no url", "http://[bad", "http://a.example:8080/\r\nX: y", "", "http://a.example", "ftp://é.example/ü"]
    rows = [(i, u, h) for (i, h), u in zip(html.items(), urls, strict=True)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    write_archives(pages, str(tmp_path / "w"), WHEN)
    got = capture_index(spark, str(tmp_path / "w")).collect()
    payload = {i: (h or "").encode() for i, h in html.items()}
    expected = {i: (len(p), hashlib.sha1(p).hexdigest(), "revisit" if i in (1, -7) else "response", 2 if i in (1, -7) else None) for i, p in payload.items()}
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got} == expected
    assert [r.url_key for r in got] == sorted(r.url_key for r in got)
    record = next(r for r in got if r.page_id == 8)
    data = open(record.file.removeprefix("file:"), "rb").read()[record.offset :]
    assert gzip.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: response")
    write_archives(pages.limit(0), str(tmp_path / "e"), WHEN)
    assert capture_index(spark, str(tmp_path / "e")).count() == 0


def test_own_capture_times_order_a_history(spark, tmp_path):
    rows = [(i, "http://a.example/", "x", f"2025-01-0{1 + i * 4 % 7}T00:00:00Z") for i in range(7)]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, captured_at string").repartition(4), str(tmp_path / "w"), WHEN)
    times = [r.captured_at for r in capture_index(spark, str(tmp_path / "w")).collect()]
    assert times == sorted(times) and len(set(times)) == 7


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(1)
    for k in range(12):
        runs = [sorted((rng.choice("abc"), str(rng.randrange(9)), rng.randrange(99)) for _ in range(rng.randrange(20))) for _ in range(k)]
        assert list(merge_runs(runs)) == sorted(x for run in runs for x in run)


def test_url_keys():
    assert url_key("HTTP://www.B.example:80/a?b=2&a=1#x") == url_key("https://b.example/a?a=1&b=2") == "example,b)/a?a=1&b=2"
    assert url_key(None) == "" and url_key("http://[bad") == "http://[bad"
