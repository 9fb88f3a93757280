"""WARC archives of web pages, with a two-level index of their captures.

The index sorts captures by URL with the host reversed, packs them into
compressed blocks, and keeps a sparse directory of each block's first key. A
lookup searches the directory, then one block, and reads only the bytes of the
record it finds.
"""

from __future__ import annotations

import bisect
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import join_sized, materialized

LEAST_SHARED_BYTES = 1000
RECORDS_PER_FILE = 2000
BLOCK_ENTRIES = 1000
RECORD_END = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PAGE_URN = "urn:page:"


def url_key(url: Column) -> Column:
    """Sort key of a URL: host labels from the last to the first, then the rest; '' for null."""
    host = F.lower(F.regexp_extract(url, r"^[^:/?#]+://([^/?#]*)", 1))
    rest = F.regexp_replace(url, r"^[^:/?#]+://[^/?#]*", "")
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest), F.lit(""))


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one WARC record for each row (page_id, url, html) below ``folder``.

    Of pages with equal payloads of at least 1000 bytes, the one with the largest
    id is a response and the others revisit it; rows that repeat that id are
    responses too. Null html is an empty payload. Line breaks in URLs are escaped.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(F.encode(html, "UTF-8")).alias("digest"),
                         F.octet_length(html).alias("size"))
    shared = pages.where(F.col("size") >= LEAST_SHARED_BYTES).groupBy("digest").agg(
        F.max("page_id").alias("kept_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    rows = join_sized(pages, materialized(shared), ["digest"], "left", 96)
    revisit = F.coalesce(F.col("kept_id") != F.col("page_id"), F.lit(False))
    block = F.when(revisit, F.lit(HTTP_HEAD)).otherwise(F.concat(F.lit(HTTP_HEAD), "html"))
    url = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"\r\nWARC-Record-ID: <{PAGE_URN}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), url, F.lit("\r\nWARC-Payload-Digest: sha1:"), "digest",
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Refers-To: <{PAGE_URN}"), F.col("kept_id").cast("string"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n"))
    (rows.select(F.concat(head, block).alias("value")).write.option("lineSep", RECORD_END)
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(f"{folder}/archives"))


def parse_head(head: bytes) -> dict[str, str]:
    """Named fields of a record's head."""
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def records(data: bytes) -> Iterator[tuple[int, int, dict[str, str]]]:
    """Offset, length and head of each record of an archive."""
    at = 0
    while at < len(data):
        body = data.index(b"\r\n\r\n", at)
        head = parse_head(data[at:body])
        end = body + 4 + int(head["Content-Length"]) + len(RECORD_END)
        yield at, end - at, head
        at = end


def write_index(spark: SparkSession, folder: str) -> None:
    """Index the archives below ``folder``: sorted captures in compressed blocks, each with its first and last key."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, data in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = [(h["WARC-Target-URI"], path, at, n) for at, n, h in records(data.as_py())]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], ["url", "path", "at", "size"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[str] = []

        def packed(lines: list[str]) -> pa.RecordBatch:
            keys = [line.split("\t", 1)[0] for line in (lines[0], lines[-1])]
            return pa.RecordBatch.from_arrays([pa.array([keys[0]]), pa.array([keys[1]]), pa.array([zlib.compress("\n".join(lines).encode())])],
                                              ["first_key", "last_key", "entries"])
        for batch in batches:
            rest += batch.column(0).to_pylist()
            while len(rest) >= BLOCK_ENTRIES:
                yield packed(rest[:BLOCK_ENTRIES])
                del rest[:BLOCK_ENTRIES]
        if rest:
            yield packed(rest)

    files = spark.read.format("binaryFile").load(f"{folder}/archives").select("path", "content")
    captures = files.mapInArrow(scan, "url string, path string, at long, size long")
    key = F.replace(url_key(F.col("url")), F.lit("\t"), F.lit("%09"))
    lines = captures.select(F.concat_ws("\t", key, "at", "size", "path").alias("line"))
    (lines.repartitionByRange("line").sortWithinPartitions("line").mapInArrow(pack, "first_key string, last_key string, entries binary")
     .write.parquet(f"{folder}/index"))


def entries_of(block: bytes) -> list[tuple[str, int, int, str]]:
    """Key, offset, length and path of each capture in a block."""
    found = []
    for line in zlib.decompress(block).decode().split("\n"):
        key, at, size, path = line.split("\t", 3)
        found.append((key, int(at), int(size), path))
    return found


def read_captures(spark: SparkSession, folder: str, url: str | None = None) -> DataFrame:
    """Read records through the index: those of one URL, or all.

    Returns page_id, record_type, payload_bytes, payload_digest and refers_to. A
    revisit's payload size is that of the response it refers to. Digests of
    responses are computed from the payload read, and must equal the head's.
    """
    blocks = spark.read.parquet(f"{folder}/index")
    wanted = None
    if url is not None:
        wanted = spark.range(1).select(url_key(F.lit(url)).alias("key")).first()["key"]
        blocks = blocks.where((F.col("first_key") <= wanted) & (F.col("last_key") >= wanted))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column(0).to_pylist():
                found = entries_of(block)
                if wanted is not None:
                    keys = [f[0] for f in found]
                    found = found[bisect.bisect_left(keys, wanted):bisect.bisect_right(keys, wanted)]
                if found:
                    _, at, size, path = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(path), pa.array(at), pa.array(size)], ["path", "at", "size"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, places in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                data, found = memoryview(data.as_buffer()), []
                for place in places:
                    record = bytes(data[place["at"]:place["at"] + place["size"]])
                    head, _, block = record[:-len(RECORD_END)].partition(b"\r\n\r\n")
                    fields, payload = parse_head(head), block[len(HTTP_HEAD):]
                    digest, refers = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields.get("WARC-Refers-To")
                    if refers is None and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"payload of {fields['WARC-Record-ID']} doesn't match its digest")
                    found.append((*(int(n[1]) if (n := re.search(r"(-?\d+)>$", x or "")) else None for x in (fields["WARC-Record-ID"], refers)),
                                  fields["WARC-Type"], None if refers else len(payload), digest))
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)],
                                                 ["page_id", "refers_to", "record_type", "size", "payload_digest"])

    places = blocks.select("entries").mapInArrow(unpack, "path string, at long, size long")
    places = materialized(places.groupBy("path").agg(F.collect_list(F.struct("at", "size")).alias("places")))
    files = spark.read.format("binaryFile").load(f"{folder}/archives").select("path", "content")
    found = materialized(join_sized(files, places, ["path"], "inner", 32 * RECORDS_PER_FILE).select("content", "places").mapInArrow(
        read, "page_id long, refers_to long, record_type string, size long, payload_digest string"))
    sizes = found.where("refers_to is null and size >= 1000").groupBy("payload_digest").agg(F.max("size").alias("full"))
    if url is not None:
        return found.select("page_id", "record_type", F.col("size").alias("payload_bytes"), "payload_digest", "refers_to")
    return found.join(sizes, "payload_digest", "left").select(
        "page_id", F.coalesce("size", "full").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
