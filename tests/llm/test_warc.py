import gzip
import hashlib
import random

from laneflow.llm import warc

PAGES = "page_id long, url string, html string, captured timestamp_ntz"


def test_pages_survive_the_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 20_000)
    monkeypatch.setattr(warc, "CAPTURES_PER_RANGE", 30)
    rng = random.Random(4)
    # Made-up pages, some with text that looks like records or headers.
    pool = [None, "", "é" * 600, "x" * 999, "y" * 1000, "\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n" * 30, "<p>a</p>"]
    pages = [(i, rng.choice([None, "", "http://www.b.org/x y", "https://a.org/1?q#f", "http://b.org/\r\nEvil: 1"]),
              rng.choice(pool)) for i in range(200)]
    df = spark.createDataFrame([(*p, None) for p in pages], PAGES).withColumn(
        "captured", warc.F.timestamp_seconds(warc.F.col("page_id") % 7)).selectExpr("*", "1 as bytes", "2 as digest")
    warc.write_archives(df, str(tmp_path / "archives"))
    captures = warc.read_archives(spark, str(tmp_path / "archives"))
    merged = warc.capture_histories(captures).collect()
    assert len(merged) == len(pages)
    keys = [(r.url_key, r.captured, r.page_id) for r in merged]
    assert keys == sorted(keys)
    largest = {}
    for page_id, _, html in pages:
        largest[html or ""] = page_id
    html_of = {p[0]: (p[2] or "") for p in pages}
    for row in merged:
        payload = html_of[row.page_id].encode()
        assert row.intact
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == hashlib.sha1(payload).hexdigest()
        revisit = len(payload) >= 1000 and largest[payload.decode()] != row.page_id
        assert row.record_type == ("revisit" if revisit else "response")
        assert row.refers_to == (largest[payload.decode()] if revisit else None)


def test_full_payloads_are_in_the_archives(spark, tmp_path):
    df = spark.createDataFrame([(1, "http://a", "<b>ñ</b>", None), (None, None, None, None)], PAGES)
    warc.write_archives(df, str(tmp_path / "a"))
    files = [p.read_bytes() for p in (tmp_path / "a").glob("*.gz")]
    blocks = [block for f in files for _, block in warc.records(f)]
    assert sorted(b.partition(b"\r\n\r\n")[2] for b in blocks) == [b"", "<b>ñ</b>".encode()]
    by_record = b"".join(gzip.compress(gzip.decompress(f)) for f in files)
    assert len(list(warc.records(by_record))) == 2


def test_empty_table(spark):
    assert warc.archived(spark.createDataFrame([], PAGES)).collect() == []


def test_loser_tree_merges_runs():
    rng = random.Random(0)
    for _ in range(300):
        runs = [sorted(rng.choices(range(20), k=rng.randrange(6))) for _ in range(rng.randrange(9))]
        tagged = [[(value, run) for value in values] for run, values in enumerate(runs)]
        assert list(warc.merge_runs(tagged, lambda x: x[0])) == sorted(x for run in tagged for x in run)
