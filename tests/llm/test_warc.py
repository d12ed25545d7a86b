"""Pages come back from archives exactly as they went in. All pages are made up."""

import gzip
import hashlib
from base64 import b32encode

import pytest
from pyspark.sql import functions as F

from blendline.llm.warc import archived_pages, join_segments, parse_archive, read_archives, \
    write_archives

PAGES = [(1, "http://a.example/", b"<p>one</p>"), (2, "http://b.example/", b"<p>one</p>"),
         (3, None, None), (4, "http://c.example/ x", b""), (5, "u", b"WARC/1.1\r\n\r\n\r\n0\r\n" * 9),
         (6, "u", bytes(range(256)) * 3000), (7, "u", b"\r\n\r\n"), (8, "u", b"<p>one</p>"),
         (9, "u", bytes(range(256)) * 3000), (9, "u", bytes(range(256)) * 3000), (None, "u", b"x")]


@pytest.mark.parametrize("segment", [64, 1 << 18])
def test_round_trip(spark, tmp_path, segment):
    path = str(tmp_path / "archives")
    df = spark.createDataFrame(PAGES, "page_id long, url string, payload binary")
    write_archives(df.where("page_id is null or page_id < 9" if segment == 64 else "true"), path,
                   segment_bytes=segment)
    rows = {r.page_id: r for r in read_archives(spark, path).collect()}
    pages = {i: p or b"" for i, _, p in PAGES if i is not None and (segment > 64 or i < 9)}
    assert set(rows) == set(pages)
    for i, payload in pages.items():
        last = max(j for j, other in pages.items() if other == payload)
        assert rows[i].record_type == ("response" if i == last else "revisit")
        assert rows[i].payload == (payload if i == last else None)
        assert rows[i].refers_to == (None if i == last else f"<urn:x-page:{last}>")
        assert rows[i].payload_digest == b32encode(hashlib.sha1(payload).digest()).decode()
    files = list((tmp_path / "archives").glob("*.gz"))
    assert sum(1 for f in files for _ in parse_archive(gzip.decompress(f.read_bytes()))) >= len(pages)


def test_pages_table(spark, tmp_path):
    rows = [(1, "u", "é"), (2, "u", "é"), (3, "u", None), (4, "u", "")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(
        str(tmp_path / "pages.parquet"))
    got = sorted(tuple(r)[:2] + tuple(r)[3:] for r in archived_pages(spark, str(tmp_path)).collect())
    assert got == [(1, 2, "revisit", 2), (2, 2, "response", None), (3, 0, "revisit", 4),
                   (4, 0, "response", None)]


def test_missing_segments_are_an_error(spark):
    import pyarrow as pa
    table = pa.table({"origin": ["a", "a"], "segment": [1, 3], "total_length": [None, 9],
                      "block": [b"abc", b"ghi"]})
    with pytest.raises(ValueError, match="missing"):
        join_segments(table)


def test_empty_tables(spark, tmp_path):
    df = spark.createDataFrame([], "page_id long, url string, payload binary")
    write_archives(df.withColumn("digest", F.lit(1)), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).count() == 0
