"""Page archives: round trips, revisits and damage."""

import gzip
import hashlib
import io

import pytest

from cardlens.llm import warc
from cardlens.llm.store import save_table, shared_folder

SCHEMA = "page_id long, url string, html string, digest string, refers_to string"


def archived(spark, rows):
    pages, folder = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA), shared_folder(spark, "test-archives")
    return warc.read_archives(save_table(warc.write_archives(warc.with_revisits(pages), folder), "test-archive-list"), folder).collect()


def test_pages_come_back_and_copies_refer_to_the_largest_id(spark):
    long, other = "<p>é</p>\r\n\r\n" * 200, "z" * 300_000
    rows = [(1, "http://a/b c\r\nX: y", long), (5, None, long), (3, "u", long), (2, "u", "short"), (4, "u", "short"), (6, "u", None), (7, "u", other), (None, "u", long), (None, "u", "q" * 1000), (None, "u", "q" * 1000)]
    got = archived(spark, rows)
    want = []
    for page_id, _, html in rows:
        data = (html or "").encode()
        refers = 5 if html == long and page_id != 5 else None
        want.append((page_id, len(data), hashlib.sha1(data).hexdigest(), "revisit" if refers else "response", refers, None if refers else html or ""))
    assert sorted(map(str, [(*tuple(x)[:5], x.html) for x in got])) == sorted(map(str, want))
    assert archived(spark, []) == []


def test_members_are_independent_and_damage_is_found():
    first, second = warc.record(1, "u", b"a" * 100_000), warc.record(2, "u", b"b")
    assert gzip.decompress(second).startswith(b"WARC/1.1\r\n")
    assert [x["payload_bytes"] for x in warc.read_records(io.BytesIO(first + second))] == [100_000, 1]
    with pytest.raises(warc.DamagedRecordError):
        list(warc.read_records(io.BytesIO(first + second[:-20])))
    changed = gzip.compress(gzip.decompress(second).replace(b"\r\n\r\nb", b"\r\n\r\nc"))
    with pytest.raises(warc.DamagedRecordError):
        list(warc.read_records(io.BytesIO(first + changed)))
