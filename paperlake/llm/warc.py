"""Web archives as WARC records in Zstandard frames, written and read by Spark.

An archive begins with a skippable frame that holds the dictionary; each record is a frame of
its own. Files are written and read through Spark, so they can lie in any store it knows.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.llm.graph import bounded_sample
from paperlake.session import materialize, run_dir

#: An empty skippable frame, which parts the frames in files that Spark writes.
_PARTING = "P*M\x18\0\0\0\0"
_SKIPPABLE = range(0x184D2A50, 0x184D2A60)
_DICTIONARY, _FRAME = 0x184D2A5D, 0xFD2FB528
#: Pages the dictionary is trained on, and its bytes.
SAMPLE_PAGES, DICTIONARY_BYTES = 400, 64_000


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 of the SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_record(page_id: int | None, url: str | None, payload: bytes, original: int | None = None,
                 date: str = "1970-01-01T00:00:00Z") -> bytes:
    """A response record, or with ``original`` a revisit of that page's response without payload."""
    name = "" if page_id is None else page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if original is None else http
    fields = [
        ("WARC-Type", "response" if original is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{name}>"), ("WARC-Date", date),
        ("WARC-Target-URI", quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else f"urn:page:{name}"),
        ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
        ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    if original is not None:
        fields[4:4] = [("WARC-Refers-To", f"<urn:page:{original}>"),
                       ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head = "".join(f"{k}: {v}\r\n" for k, v in fields)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def train_dictionary(samples: list[bytes]) -> bytes:
    """A Zstandard dictionary; where the samples are too few or small to train one, a record's head."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return build_record(0, None, b"")


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, id_col: str = "page_id",
                   url_col: str = "url", payload_col: str = "html") -> None:
    """A record per page. Of pages with equal payloads of at least ``least_bytes`` bytes the one
    of largest id is the response and the others revisit it; all others are responses.

    A null payload is empty and a null URL becomes the record's own name. Pages without an id
    revisit the response with one, if there is any; rows that repeat its id are responses too.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.when(F.octet_length("payload") >= least_bytes, F.sha1("payload")))
    repeated = (rows.where("digest is not null").groupBy("digest").agg(F.max("id").alias("original"), F.count("*").alias("n"))
                .where("n > 1 and original is not null").drop("n"))
    repeated = materialize(repeated, f"{run_dir(spark, 'archives')}/repeated")
    sample = bounded_sample(rows.select("id", "url", "payload"), SAMPLE_PAGES, "id").collect()
    shared = spark.sparkContext.broadcast(train_dictionary([build_record(r.id, r.url, bytes(r.payload)) for r in sample]))

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = zstandard.ZstdCompressionDict(shared.value)
        writer = zstandard.ZstdCompressor(level=3, dict_data=book, write_checksum=True)
        first = [struct.pack("<II", _DICTIONARY, len(shared.value)) + shared.value]
        for batch in batches:
            ids, urls, payloads, originals = (c for c in batch.columns)
            for i in range(0, batch.num_rows, 500):
                out = [writer.compress(build_record(a.as_py(), b.as_py(), c.as_py(), d.as_py()))
                       for a, b, c, d in zip(*(x.slice(i, 500) for x in (ids, urls, payloads, originals)))]
                yield pa.record_batch({"frame": pa.array(first + out, pa.binary())})
                first = []

    linked = rows.join(repeated, "digest", "left").select(
        "id", "url", "payload", F.when(~F.col("id").eqNullSafe(F.col("original")), F.col("original")).alias("original"))
    (linked.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string").alias("value"))
     .write.option("lineSep", _PARTING).text(path))  # the text writer copies bytes as they are


def read_frames(archive: bytes) -> Iterator[tuple[int, bytes]]:
    """Where each record's frame begins and what it holds, decoded one by one with the dictionary."""
    data, at, reader = memoryview(archive), 0, zstandard.ZstdDecompressor()
    while at < len(data):
        if len(data) - at < 8:
            raise ValueError(f"no frame at byte {at}")
        magic, size = struct.unpack_from("<II", data, at)
        if magic in _SKIPPABLE:
            if at + 8 + size > len(data):
                raise ValueError(f"cut off at byte {at}")
            if at == 0 and magic == _DICTIONARY:
                book = bytes(data[8:8 + size])
                if book[:4] == struct.pack("<I", _FRAME):
                    book = zstandard.ZstdDecompressor().decompressobj().decompress(book)
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(book))
            at += 8 + size
            continue
        begin, frame, parts = at, reader.decompressobj(), []
        while not frame.eof:
            if at >= len(data):
                raise ValueError(f"cut off at byte {begin}")
            piece = data[at:at + 16384]
            parts.append(frame.decompress(piece))
            at += len(piece) - len(frame.unused_data)
        yield begin, b"".join(parts)


def parse_record(record: bytes) -> dict:
    """The record's fields and payload; ``error`` says what is wrong with a damaged one."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    out = {"record_type": fields.get("warc-type"), "record_id": fields.get("warc-record-id"), "url": fields.get("warc-target-uri"),
           "refers_to": fields.get("warc-refers-to"), "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
           "payload_bytes": None, "payload": None, "error": None}
    size = fields.get("content-length", "")
    if not version.startswith("WARC/") or not gap:
        return out | {"error": "no WARC header"}
    missing = [k for k in ("warc-type", "warc-record-id", "warc-date", "content-length") if not fields.get(k)]
    if missing:
        return out | {"error": f"missing {', '.join(missing)}"}
    if not size.isdecimal() or len(rest) != int(size) + 4 or not rest.endswith(b"\r\n\r\n"):
        return out | {"error": "wrong content length"}
    payload, declared = rest[:-4], None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        declared = next((v.strip() for k, _, v in (x.partition(b":") for x in http.split(b"\r\n")) if k.lower() == b"content-length"), None)
    if out["record_type"] == "revisit":
        return out | {"payload_bytes": int(declared) if declared and declared.isdigit() else None}
    out |= {"payload": payload, "payload_bytes": len(payload)}
    if declared is not None and declared != str(len(payload)).encode():
        return out | {"error": "wrong payload length"}
    digest = payload_digest(payload)
    if out["payload_digest"] not in (None, digest):
        return out | {"error": "wrong payload digest"}
    return out | {"payload_digest": digest}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """A row per record of the archives in ``path`` (a file, folder or pattern).

    Columns: ``file, position, record_type, record_id, url, refers_to, payload_digest,
    payload_bytes, payload, error``. A damaged record keeps its row and says so in ``error``;
    after a frame that can't be decoded the rest of its file is one such row. An archive is held
    whole by the task that reads it; the writer makes one per input partition.
    """
    names = ["record_type", "record_id", "url", "refers_to", "payload_digest", "payload_bytes", "payload", "error"]
    kinds = [pa.string()] * 5 + [pa.int64(), pa.binary(), pa.string()]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(file: str, rows: list[tuple[int, dict]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([file] * len(rows), pa.string()), pa.array([p for p, _ in rows], pa.int64()),
                 *(pa.array([r[k] for _, r in rows], kind) for k, kind in zip(names, kinds))], ["file", "position", *names])

        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows, held, frames = [], 0, read_frames(content.as_py())
                position = 0
                while True:
                    try:
                        position, record = next(frames)
                    except StopIteration:
                        break
                    except (ValueError, zstandard.ZstdError) as e:
                        rows.append((position, dict.fromkeys(names) | {"error": str(e)}))
                        break
                    row = parse_record(record)
                    rows.append((position, row if payloads else row | {"payload": None}))
                    held += len(record) * payloads + 200
                    if held > 8_000_000:
                        yield table(file, rows)
                        rows, held = [], 0
                yield table(file, rows)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(
        records, "file string, position long, record_type string, record_id string, url string, refers_to string, "
                 "payload_digest string, payload_bytes long, payload binary, error string")
