"""Write web pages as WARC archives, index every capture, and read captures back by URL.

Archives hold one gzip member per record. Equal payloads are stored once, as a response;
the other captures are revisit records that refer to it. The capture index has two levels:
lines sorted by reversed-host URL key, packed into compressed blocks, and a sparse
directory of each block's first and last key. A lookup searches the directory, then the blocks that
can hold its URLs, and reads only the bytes of the captures it found. The captures of one URL are
sorted by page, so that a URL with very many of them spans several parts of the index.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.frames import join_small, stored, utf8

BLOCK_LINES = 1000
READ_GAP = 1 << 16
"""Captures of one lookup batch that lie closer than this in an archive are read together."""
CAPTURE = "key string, page_id long, row long, file string, offset long, length long"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def url_key(url: Column) -> Column:
    """The URL without its scheme, its host lower-cased and reversed: ``org,example,www)/path?query``.

    Text without a host keeps its place after an empty host; a null URL has the key ``)``.
    """
    url = F.coalesce(url, F.lit(""))
    start = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#]*)"
    host = F.concat_ws(",", F.reverse(F.split(F.lower(F.regexp_extract(url, start, 1)), r"\.")))
    return F.concat(host, F.lit(")"), F.regexp_replace(url, start, ""))


def header_text(value: str) -> str:
    """A value made safe for a header line: control characters are percent-encoded."""
    return re.sub(r"[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", value)


def record_bytes(page: int | None, row: int, url: str | None, html: bytes, size: int, digest: str, date: str, first: tuple[int | None, int] | None) -> bytes:
    """One gzip member with a response record, or with a revisit record if ``first`` names another capture."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if first else http + html
    lines = [
        "WARC/1.1", f"WARC-Type: {'revisit' if first else 'response'}", f"WARC-Record-ID: <urn:capture:{page}:{row}>", f"WARC-Date: {date}",
        *([f"WARC-Target-URI: {header_text(url)}"] if url is not None else []), f"WARC-Payload-Digest: sha1:{digest}",
        *(["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:capture:{first[0]}:{first[1]}>"] if first else []),
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    pack = zlib.compressobj(1, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(lines).encode() + b"\r\n\r\n") + pack.compress(block) + pack.compress(b"\r\n\r\n") + pack.flush()


def parse_record(member: bytes) -> tuple[dict[str, str], bytes, bytes]:
    """(record headers, HTTP headers, payload) of one gzip member."""
    data = zlib.decompress(member, 31)
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = {k.lower(): v for k, _, v in (x.partition(": ") for x in head.decode().split("\r\n")[1:])}
    http, _, payload = rest[: int(headers["content-length"])].partition(b"\r\n\r\n")
    return headers, http, payload


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    date: str = "1970-01-01T00:00:00Z", least_revisit_bytes: int = 0,
) -> DataFrame:
    """Write one record for every row and return the captures, which are stored in ``folder`` too.

    Of rows with equal payloads of at least ``least_revisit_bytes``, the one with the largest
    id becomes the response; a null id counts as smaller than any. Null HTML is an empty payload.
    A task that runs twice leaves an archive that no capture names, and which nothing reads.
    """
    folder = folder.rstrip("/")
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"), F.xxhash64(F.col(url_col).isNull(), F.col(url_col)).alias("row"), F.col(url_col).alias("url"),
        url_key(F.col(url_col)).alias("key"), utf8(F.col(html_col)).alias("html"),
    ).withColumns({"size": F.length("html").cast("long"), "digest": F.sha1("html")})
    own = F.struct(F.coalesce("page_id", F.lit(-(2**63))).alias("order"), "row", "page_id")
    groups = rows.where(F.col("size") >= least_revisit_bytes).groupBy("digest", own.alias("own")).agg(F.count("*").alias("same"))
    first = groups.groupBy("digest").agg(F.max(F.struct("own", "same")).alias("first"), F.sum("same").alias("n"))
    # Payloads that occur once need no shuffle of their pages; the others are usually few.
    repeated = first.where("n > 1").select("digest", F.col("first.own.page_id").alias("first_id"), F.col("first.own.row").alias("first_row"), F.col("first.same").alias("same"))
    linked = join_small(rows, stored(repeated), ["digest"], "left")
    leads = F.col("same").isNull() | F.col("page_id").eqNullSafe(F.col("first_id")) & (F.col("row") == F.col("first_row"))
    columns = ["page_id", "row", "url", "key", "html", "size", "digest", "is_revisit", "first_id", "first_row"]
    # Rows that repeat the leading capture itself are made again from one of them: a response, then revisits.
    again = leads & (F.coalesce("same", F.lit(1)) > 1)
    twins = linked.where(again).dropDuplicates(["digest"]).withColumn("is_revisit", F.explode(F.transform(F.sequence(F.lit(1), "same"), lambda i: i > 1)))
    linked = linked.where(~again).withColumn("is_revisit", ~leads).select(columns).unionByName(twins.select(columns))
    linked = linked.withColumn("html", F.when(~F.col("is_revisit"), F.col("html")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = path = None
        for batch in batches:
            if out is None and batch.num_rows:
                path = f"{folder}/archives/{uuid.uuid4().hex}.warc.gz"
                store, place = fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")
                store.create_dir(place.rpartition("/")[0], recursive=True)
                out = store.open_output_stream(place, compression=None)
            found = []
            for page, row, url, key, html, size, digest, revisit, first_id, first_row in zip(*(c for c in map(_values, batch.columns))):
                data = record_bytes(page, row, url, html or b"", size, base64.b32encode(bytes.fromhex(digest)).decode(), date, (first_id, first_row) if revisit else None)
                found.append((key, page, row, path, out.tell(), len(data)))
                out.write(data)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), CAPTURE_TYPES)], CAPTURE_NAMES)
        if out is not None:
            out.close()

    linked.mapInArrow(write, CAPTURE).write.parquet(f"{folder}/captures")
    return pages.sparkSession.read.parquet(f"{folder}/captures")


def _values(column: pa.Array) -> list:
    return column.to_pylist()


CAPTURE_NAMES = [c.split()[0] for c in CAPTURE.split(", ")]
CAPTURE_TYPES = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()]


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Store the captures as sorted, compressed blocks: (part, block, first_key, last_key, data)."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, lines = TaskContext.get().partitionId(), 0, []

        def block(own: list[tuple]) -> pa.RecordBatch:
            data = zlib.compress("\n".join(map(json.dumps, own)).encode(), 6)
            return pa.RecordBatch.from_pydict({"part": [part], "block": [number], "first_key": [own[0][0]], "last_key": [own[-1][0]], "data": [data]})

        for batch in batches:
            lines += zip(*map(_values, batch.columns))
            while len(lines) >= BLOCK_LINES:
                yield block(lines[:BLOCK_LINES])
                lines, number = lines[BLOCK_LINES:], number + 1
        if lines:
            yield block(lines)

    ordered = captures.select(*CAPTURE_NAMES).repartitionByRange("key", "page_id", "row").sortWithinPartitions("key", "page_id", "row")
    ordered.mapInArrow(pack, "part long, block long, first_key string, last_key string, data binary").write.parquet(f"{folder.rstrip('/')}/index")
    return captures.sparkSession.read.parquet(f"{folder.rstrip('/')}/index")


def read_ranges(captures: list[list]) -> Iterator[tuple[list, bytes]]:
    """Each capture with its bytes; neighbours in an archive are read in one request."""
    captures, low = sorted(captures, key=lambda c: (c[3], c[4])), 0
    store = source = name = None
    while low < len(captures):
        high, end = low + 1, captures[low][4] + captures[low][5]
        while high < len(captures) and captures[high][3] == captures[low][3] and captures[high][4] - end < READ_GAP and end - captures[low][4] < 1 << 23:
            end, high = captures[high][4] + captures[high][5], high + 1
        if name != captures[low][3]:
            name = captures[low][3]
            store, place = fs.FileSystem.from_uri(name if "://" in name or name.startswith("file:") else f"file://{name}")
            source = store.open_input_file(place)
        data, start = source.read_at(end - captures[low][4], captures[low][4]), captures[low][4]
        for own in captures[low:high]:
            yield own, data[own[4] - start : own[4] - start + own[5]]
        low = high


def read_record(capture: list, member: bytes, with_payload: bool) -> tuple:
    headers, http, payload = parse_record(member)
    if headers["warc-type"] == "revisit":
        size = int(re.search(rb"(?i)content-length: (\d+)", http)[1])
        first = headers["warc-refers-to"].split(":")[2]
        return capture[1], size, headers["warc-payload-digest"][5:], "revisit", None if first == "None" else int(first), None
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return capture[1], len(payload), digest, "response", None, payload if with_payload else None


def possible_blocks(index: DataFrame, routed: DataFrame) -> DataFrame:
    """The index blocks between the least and the greatest key that is looked up in their part.

    ``routed`` (part, first_key) names the keys of each part. There is one pair of bounds for each part.
    """
    bounds = routed.groupBy("part").agg(F.min("first_key").alias("low"), F.max("first_key").alias("high"))
    return index.join(F.broadcast(bounds), "part").where("last_key >= low AND first_key <= high").drop("low", "high")


def look_up(index: DataFrame, urls: DataFrame, url_col: str = "url", with_payload: bool = True) -> DataFrame:
    """Every capture of the given URLs, once, read back from the archives.

    Returns (page_id, payload_bytes, payload_digest, record_type, refers_to, payload); a
    revisit has no payload of its own. URLs without a capture give no row.
    """
    # One directory entry per part of the index, as many as it was written in tasks.
    parts = sorted(map(tuple, index.groupBy("part").agg(F.min("first_key"), F.max("last_key")).select("min(first_key)", "max(last_key)", "part").collect()))
    firsts, lasts = [p[0] for p in parts], [p[1] for p in parts]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(parts[i][2], key) for key in batch.column(0).to_pylist() for i in range(bisect_left(lasts, key), bisect_right(firsts, key))]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["part", "first_key"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, directory, blocks, opened, lines, keys, found = None, [], [], None, [], [], []

        def records() -> Iterator[pa.RecordBatch]:
            for low in range(0, len(found), 500):
                rows = [read_record(c, m, with_payload) for c, m in read_ranges(found[low : low + 500])]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), RECORD_TYPES)], RECORD_NAMES)
            found.clear()

        for batch in batches:
            for own, first_key, data in zip(*map(_values, batch.columns)):
                if own != part:
                    part, directory, blocks, opened = own, [], [], None
                if data is not None:
                    directory.append(first_key)
                    blocks.append(data)
                    continue
                at = max(0, bisect_left(directory, first_key) - 1)
                while at < len(blocks) and directory[at] <= first_key:
                    if opened != at:
                        opened, lines = at, [json.loads(x) for x in zlib.decompress(blocks[at]).split(b"\n")]
                        keys = [x[0] for x in lines]
                    found += lines[bisect_left(keys, first_key) : bisect_right(keys, first_key)]
                    at += 1
                    if len(found) >= 5000:
                        yield from records()
        yield from records()

    keys = urls.select(url_key(F.col(url_col)).alias("key")).distinct().mapInArrow(route, "part long, first_key string")
    both = possible_blocks(index, keys).select("part", "first_key", "data", "block").unionByName(keys.withColumns({"data": F.lit(None).cast("binary"), "block": F.lit(2**62)}))
    dealt = both.repartition("part").sortWithinPartitions("part", F.col("data").isNull(), "block", "first_key").select("part", "first_key", "data")
    return dealt.mapInArrow(read, RECORD)


RECORD_NAMES = [c.split()[0] for c in RECORD.split(", ")]
RECORD_TYPES = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]


def archive_round_trip(spark: SparkSession, pages: DataFrame, folder: str) -> DataFrame:
    """Archive and index ``pages`` in ``folder``, then read every capture back by its URL, without payloads."""
    index = write_index(write_archives(pages, folder), folder)
    return look_up(index, pages, with_payload=False).drop("payload")
