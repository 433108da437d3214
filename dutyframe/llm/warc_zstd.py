"""WARC archives compressed with Zstandard, written and read by Spark.

An archive starts with a skippable frame that holds the dictionary; every record is a
frame of its own.  Spark's text writer puts them on any file system it knows: what it
writes between two rows is an empty skippable frame, which readers pass over.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_MAGIC = 0x184D2A5D
FRAME_MAGIC = 0xFD2FB528
#: An empty skippable frame, in characters: magic number 0x184D2A50 and length 0.
GAP = "P*M\x18\x00\x00\x00\x00"
_FIELDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def record(page: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record around an HTTP response; a revisit has the response's headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    uri = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "about:blank")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(raw: bytes) -> dict:
    """Fields of one record; ValueError if its headers, lengths or digest are wrong."""
    head, found, rest = raw.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if version != "WARC/1.1" or not found or any(": " not in x for x in lines):
        raise ValueError("not a WARC record header")
    fields = dict(x.split(": ", 1) for x in lines)
    missing = {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length", "WARC-Payload-Digest"} - set(fields)
    if missing:
        raise ValueError(f"record without {sorted(missing)}")
    if len(rest) != int(fields["Content-Length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError(f"record {fields['WARC-Record-ID']} has {len(rest) - 4} bytes, its header says {fields['Content-Length']}")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    size = int(dict(x.split(": ", 1) for x in http.decode().split("\r\n")[1:])["Content-Length"])
    digest, number = fields["WARC-Payload-Digest"].removeprefix("sha256:"), lambda x: int(x.removeprefix("<urn:page:").removesuffix(">"))
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"record {fields['WARC-Record-ID']}: payload does not match its length or digest")
    return {"page_id": number(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": number(fields["WARC-Refers-To"]) if revisit else None, "payload_bytes": size, "payload_digest": digest, "payload": None if revisit else payload}


def frames(data: memoryview) -> Iterator[tuple[int, memoryview]]:
    """Magic number and bytes of each frame, found by walking the block headers; ValueError if the data end early."""
    at = 0
    while at < len(data):
        magic, length = struct.unpack_from("<II", bytes(data[at : at + 8]).ljust(8, b"\0"))
        end = at + 8 + length
        if magic == FRAME_MAGIC:
            end = at + zstandard.frame_header_size(data[at : at + 18])
            last = False
            while not last:
                if end + 3 > len(data):
                    raise ValueError("the archive ends inside a frame")
                block = int.from_bytes(data[end : end + 3], "little")
                last, kind = bool(block & 1), block >> 1 & 3
                end += 3 + (1 if kind == 1 else block >> 3)
            end += 4 * zstandard.get_frame_parameters(data[at : at + 18]).has_checksum
        elif magic >> 4 != 0x184D2A5:
            raise ValueError(f"no frame at byte {at}")
        if end > len(data):
            raise ValueError("the archive ends inside a frame")
        yield magic, data[at:end]
        at = end


def read_archive(data: bytes) -> Iterator[dict]:
    """Records of one archive, decoded frame by frame with the dictionary from its first frame."""
    own = None
    for magic, frame in frames(memoryview(data)):
        if magic == DICTIONARY_MAGIC and own is None:
            own = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(frame[8:])))
        elif magic == FRAME_MAGIC:
            if own is None:
                raise ValueError("the archive has no leading dictionary frame")
            yield parse_record(own.decompress(frame))


def train_dictionary(samples: list[bytes], size: int = 65_536) -> bytes:
    """A dictionary for records like ``samples``; a plain header where they are too few to learn from."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return record(0, "https://", b"", "0" * 64, None, "")


def mark_revisits(pages: DataFrame, least: int = 100) -> DataFrame:
    """Distinct (page_id, digest, refers_to): of equal payloads of ``least`` bytes or more, all but the smallest id refer to it."""
    sums = pages.select("page_id", F.sha2("payload", 256).alias("digest"), (F.octet_length("payload") >= least).alias("long"))
    first = sums.where("long").groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    return sums.where("long").join(first, "digest").where("page_id > first").select("page_id", "digest", F.col("first").alias("refers_to")).dropDuplicates()


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", samples: int = 200, archive_bytes: int = 64 << 20) -> None:
    """Write (page_id, url, payload) as archives into the new folder ``path``, one record per row.

    A null payload is empty.  Rows without an integer id are left out; rows that repeat one
    have a record each.  The dictionary is trained on ``samples`` pages, chosen by a hash of their id; an
    archive holds about ``archive_bytes`` of payloads.
    """
    pages = pages.select("page_id", "url", F.coalesce("payload", F.lit(b"")).alias("payload")).where("page_id IS NOT NULL")
    ids = [r[0] for r in pages.select("page_id").orderBy(F.xxhash64("page_id")).limit(samples).collect()]
    chosen = pages.where(F.col("page_id").isin(ids)).select("page_id", F.substring("payload", 1, 32_768)).limit(samples).collect()
    dictionary = train_dictionary([record(r[0], "https://", bytes(r[1]), "0" * 64, None, date) for r in chosen])
    total = pages.agg(F.sum(F.octet_length("payload").cast("long"))).first()[0] or 0
    rows = pages.withColumn("digest", F.sha2("payload", 256)).repartition(max(1, -(-total // archive_bytes)), "page_id")
    rows = rows.join(mark_revisits(pages), ["page_id", "digest"], "left")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary), write_content_size=True, write_checksum=True)
        out = [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary]
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                for r in batch.slice(at, 200).to_pylist():
                    payload = r["payload"]
                    out.append(own.compress(record(r["page_id"], r["url"], payload, r["digest"], r["refers_to"], date)))
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["frame"])
                out = []

    rows.mapInArrow(compress, "frame binary").select(F.col("frame").cast("string")).write.option("lineSep", GAP).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in ``path``: ids, types, digests and payloads; fails on a record that is not valid."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            for data in batch["content"]:
                rows, held = [], 0
                for r in read_archive(data.as_py()):
                    rows.append(r)
                    held += r["payload_bytes"]
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, _FIELDS)
