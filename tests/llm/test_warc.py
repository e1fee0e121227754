"""The web archive as an exact round trip."""

from __future__ import annotations

import base64
import hashlib

from eventlens.llm.storage import keep
from eventlens.llm.warc import read_archive, write_archive

PAGES = "page_id long, url string, html string, sha1 string"


def test_round_trip_with_revisits(spark, tmp_path):
    rows = [(9, "u/9", "same"), (4, "u/4", "same"), (7, None, "same"), (1, "u 1\r\nX: y", "own é"), (2, "u/2", None), (3, "u/3", ""), (5, "u/5", "\r\n\r\nWARC/1.1\r\n" * 3)]
    rows += [(4, "u/4", "same"), (None, "u", "same"), (None, None, "alone"), (6, "u/6", "long " * 200_000)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], PAGES).repartition(3)
    manifest = keep(write_archive(pages, str(tmp_path)), "test-archive")
    got = read_archive(manifest).collect()
    first = {}
    for i, _, html in rows:
        if i is not None:
            first[html or ""] = min(i, first.get(html or "", i))
    want = []
    for i, _, html in rows:
        payload, original = (html or "").encode(), first.get(html or "")
        revisit = original is not None and original != i
        want.append((i, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "revisit" if revisit else "response", original if revisit else None, None if revisit else payload))
    have = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload)) for r in got]
    assert sorted(have, key=str) == sorted(want, key=str)


def test_small_payloads_and_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab", ""), (2, "u", "ab", ""), (3, "u", "abcd", ""), (4, "u", "abcd", "")], PAGES)
    got = read_archive(keep(write_archive(pages, str(tmp_path), min_bytes=3), "test-archive"), payloads=False).collect()
    assert {r.page_id: r.refers_to for r in got} == {1: None, 2: None, 3: None, 4: 3}
    assert read_archive(keep(write_archive(pages.limit(0), str(tmp_path)), "test-archive")).collect() == []
