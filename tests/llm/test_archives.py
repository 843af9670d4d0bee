import struct

import pytest
import zstandard

from paperlake.llm.warc import build_record, parse_record, payload_digest, read_archives, read_frames, write_archives
from paperlake.session import run_dir

SCHEMA = "page_id long, url string, html string, digest string, original int"


def test_pages_come_back_and_copies_revisit(spark):
    rows = [(1, "http://a.example/ü?q=1 2", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "http://c.example", None), (4, "", ""),
            (5, "http://e.example", "line\r\n\r\nline\n" * 50_000), (6, "http://f.example", "ключ 漢字"), (None, "http://g.example", "<p>same</p>")]
    path = f"{run_dir(spark, 'test')}/warc"
    write_archives(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA), path)
    read = {r.record_id: r for r in read_archives(spark, path).collect()}
    assert len(read) == len(rows) and not any(r.error for r in read.values())
    originals = {"<p>same</p>": 2, "": 4}
    for name, _, html in rows:
        row, payload = read[f"<urn:page:{'' if name is None else name}>"], (html or "").encode()
        original = originals.get(html or "", name)
        assert row.payload_digest == payload_digest(payload) and row.payload_bytes == len(payload)
        assert (row.record_type, row.refers_to) == (("response", None) if original == name else ("revisit", f"<urn:page:{original}>"))
        assert row.payload == (payload if original == name else None)


def test_small_payloads_are_all_responses(spark):
    path = f"{run_dir(spark, 'test')}/warc"
    write_archives(spark.createDataFrame([(i, None, "ab", None, None) for i in range(3)], SCHEMA), path, least_bytes=3)
    assert [r.record_type for r in read_archives(spark, path).collect()] == ["response"] * 3


def test_no_pages(spark):
    path = f"{run_dir(spark, 'test')}/warc"
    write_archives(spark.createDataFrame([], SCHEMA), path)
    assert read_archives(spark, path).count() == 0


def test_archives_of_other_writers():
    records = [build_record(i, None, b"payload %d" % i * 50) for i in range(20)]
    book = zstandard.train_dictionary(2000, records * 20)
    for stored in (book.as_bytes(), zstandard.ZstdCompressor().compress(book.as_bytes())):
        writer = zstandard.ZstdCompressor(dict_data=book)
        archive = struct.pack("<II", 0x184D2A5D, len(stored)) + stored + b"".join(map(writer.compress, records))
        assert [r for _, r in read_frames(archive)] == records
    with pytest.raises(ValueError):
        list(read_frames(archive[:-5]))


def test_damaged_records_say_what_is_wrong():
    record = build_record(1, "http://a.example", b"payload")  # each damage below is made up for the test
    assert parse_record(record)["error"] is None
    assert parse_record(b"nothing")["error"] == "no WARC header"
    assert parse_record(record[:-3])["error"] == "wrong content length"
    assert parse_record(record.replace(b"payload\r", b"Payload\r"))["error"] == "wrong payload digest"
    assert parse_record(record.replace(b"WARC-Date", b"Date"))["error"] == "missing warc-date"
