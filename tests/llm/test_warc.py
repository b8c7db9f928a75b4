"""WARC archives: an exact round trip, and damaged archives are refused."""

import base64
import gzip
import hashlib

import pytest

from mixline.llm.warc import members, parse_record, read_warc, record_bytes, write_warc


def test_round_trip(spark, tmp_path):
    htmls = ["<p>a</p>", None, "", "é\r\n\r\nWARC/1.1", "<p>a</p>", "x" * 300_000, "\0\0", "<p>a</p>"]
    pages = spark.createDataFrame([(i, f"http://a.test/{i}\n", h, "x") for i, h in enumerate(htmls)], "page_id long, url string, html string, sha string")
    write_warc(pages.repartition(3), str(tmp_path / "w"))
    found = {r.page_id: r for r in read_warc(spark, str(tmp_path / "w")).collect()}
    last = {h or "": i for i, h in enumerate(htmls)}
    assert len(found) == len(htmls)
    for i, html in enumerate(htmls):
        payload, r = (html or "").encode(), found[i]
        response = last[html or ""] == i
        assert r.record_type == ("response" if response else "revisit") and r.refers_to == (None if response else last[html or ""])
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (bytes(r.payload) == payload and r.digest_ok) if response else r.payload is None
    for file in (tmp_path / "w").glob("part-*"):  # plain gzip reads them too
        assert gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1")


def test_small_payloads_are_all_responses_and_empty_tables(spark, tmp_path):
    schema = "page_id long, url string, html string"
    write_warc(spark.createDataFrame([(1, None, "a"), (2, "u", "a")], schema), str(tmp_path / "a"), least_bytes=2)
    assert {r.record_type for r in read_warc(spark, str(tmp_path / "a")).collect()} == {"response"}
    write_warc(spark.createDataFrame([], schema), str(tmp_path / "b"))
    assert read_warc(spark, str(tmp_path / "b")).count() == 0


def test_members_from_single_bytes_and_damage():
    one = record_bytes("response", 1, "u", "D", b"abc", None)
    data = one + b"\0" + one
    assert [parse_record(r)[1] for r in members(bytes([b]) for b in data)] == [b"abc", b"abc"]
    with pytest.raises(ValueError):
        list(members([one[:-9]]))
    with pytest.raises(ValueError):
        parse_record(gzip.decompress(one).replace(b"Content-Length: 3", b"Content-Length: 2"))
