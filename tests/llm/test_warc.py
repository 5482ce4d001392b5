"""Round trips of odd pages, and damaged archives."""

import gzip
import hashlib
import io

import pytest

from ledgerstack.llm.storage import new_folder
from ledgerstack.llm.warc import read_archives, read_records, record_bytes, write_archives

LONG = "é<p>" * 60


def test_pages_come_back(spark):
    pages = [(5, "http://a/b c\r\nX: 1", LONG, 1), (3, None, LONG, 2), (9, "u", LONG, 3), (4, "u", "short", 4),
             (6, "u", "short", 5), (7, "u", None, 6), (8, "", "", 7), (10, "u", "\r\n\r\n" * 200_000, 8),
             (None, "u", LONG, 9), (3, None, LONG, 10)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, size int")
    folder = new_folder(spark, "archive-test")
    rows = read_archives(write_archives(df, folder), folder).collect()
    want = []
    for page, _, html, _ in pages:
        data = (html or "").encode()
        later = html == LONG and page not in (3, None)
        want.append((page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if later else "response",
                     3 if later else None, None if later else html or ""))
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.html) for r in rows]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert read_archives(write_archives(df.limit(0), folder), folder).count() == 0


def test_damage_is_noticed():
    digest = hashlib.sha256(b"abc").hexdigest()
    good = record_bytes(1, "u", b"abc", digest, None, "2024-01-01T00:00:00Z")
    assert [r.payload for r in read_records(io.BytesIO(good + good))] == [b"abc", b"abc"]
    text = gzip.decompress(good)
    for bad in (text.replace(b"abc", b"abd"), text.replace(b"abc", b"abcd"), text[:-3], text + b"x"):
        with pytest.raises(ValueError):
            list(read_records(io.BytesIO(gzip.compress(bad))))
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(good[:-9])))
