"""Web pages in WARC archives, with an index for reading single records.

Every task writes archives of a bounded size, each record compressed on its
own, and returns an index row with the record's archive, offset, length, URL
and digest.  Reading starts from index rows: they are sorted by place, ranges
that lie close together are read at once, and each record is parsed from them.

Pages with equal payloads are stored once: the one with the smallest id holds
the payload, the others refer to it.

A task that runs again writes new archives; only those of the attempt that
Spark accepted are in the index.  Null payloads count as empty, null ids come
after all others, and one of several rows with the same id and payload is the
response.  An empty table gives an empty index.
"""

from __future__ import annotations

import base64
import hashlib
import re
import urllib.parse
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.session import broadcast_if_small, materialize, scratch_path

ARCHIVE_BYTES = 64 << 20
# Ranges less than GAP_BYTES apart are read together, up to BLOCK_BYTES.
GAP_BYTES = 64 << 10
BLOCK_BYTES = 8 << 20
MIN_REVISIT_BYTES = 0
# Pages carry no time of capture.
CAPTURED = "1970-01-01T00:00:00Z"

_INDEX = "archive string, offset long, length long, url string, payload_digest string"
_RECORD = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long, payload binary")


def _store(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    return pa.fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, original: int | None, revisit: bool) -> bytes:
    """One WARC record; a revisit has the headers of the page, but not its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": CAPTURED,
        "WARC-Target-URI": urllib.parse.quote(url or "", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        fields["WARC-Refers-To"] = f"<urn:page:{'' if original is None else original}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse(whole: bytes) -> tuple:
    """Page id, URL, payload size, digest, type, the page referred to, and the payload (null for a revisit)."""
    head, _, rest = whole.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")

    def page(name: str) -> int | None:
        number = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    revisit = fields["WARC-Type"] == "revisit"
    stated = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    if not revisit and (len(payload), _digest(payload)) != (size, stated):
        raise ValueError(f"the record of page {page('WARC-Record-ID')} does not match its digest")
    return (page("WARC-Record-ID"), fields["WARC-Target-URI"], size, stated, fields["WARC-Type"],
            page("WARC-Refers-To"), None if revisit else payload)


def with_originals(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``page_id``, ``url``, ``payload``, the ``original`` page with that payload and whether this is a ``revisit``."""
    rows = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("_digest", F.sha1("payload"))
    same = rows.where(F.octet_length("payload") >= min_bytes).groupBy("_digest", "page_id").count()
    same = same.groupBy("_digest").agg(
        F.sum("count").alias("_rows"),
        F.min(F.struct(F.col("page_id").isNull(), "page_id", F.col("count").alias("n"))).alias("_first"))
    shared = materialize(same.where(F.col("_rows") > 1).select(
        "_digest", F.col("_first.page_id").alias("original"), F.col("_first.n").alias("_twins")))
    found = rows.join(broadcast_if_small(shared), "_digest", "left")
    first = F.col("page_id").eqNullSafe(F.col("original"))
    columns = ["page_id", "url", "payload", "original"]
    several = first & (F.coalesce("_twins", F.lit(0)) > 1)
    single = found.where(~several).select(*columns, (F.col("_twins").isNotNull() & ~first).alias("revisit"))
    if shared.where(F.col("_twins") > 1).isEmpty():
        return single
    # Several rows of one page: any of them may hold the payload.
    rank = F.row_number().over(Window.partitionBy("_digest").orderBy("url"))
    return single.unionByName(found.where(several).select(*columns, (rank > 1).alias("revisit")))


def write_archives(pages: DataFrame, folder: str, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write a record for every row of ``pages(page_id, url, html)``; returns the index, kept in ``folder`` too."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        out, archive, offset = None, "", 0
        try:
            for batch in batches:
                entries = []
                for page in batch.to_pylist():
                    if out is None or offset >= ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                        archive, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{root}/{archive}", compression=None)
                    packer = zlib.compressobj(1, wbits=31)
                    member = packer.compress(record(**page)) + packer.flush()
                    out.write(member)
                    entries.append((archive, offset, len(member), page["url"], _digest(page["payload"])))
                    offset += len(member)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*entries), (pa.string(), pa.int64(), pa.int64(), pa.string(),
                                                                    pa.string()))] if entries else
                    [pa.array([], t) for t in (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string())],
                    ["archive", "offset", "length", "url", "payload_digest"])
        finally:
            if out is not None:
                out.close()

    store, root = _store(folder)
    store.create_dir(root)
    with_originals(pages, min_bytes).mapInArrow(write, _INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that rows of an index point to, in as few reads as their places allow."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        for batch in batches:
            places = list(zip(*(batch.column(k).to_pylist() for k in range(3))))
            at = 0
            while at < len(places):
                archive, begin, length = places[at]
                to, end = at + 1, begin + length
                while (to < len(places) and places[to][0] == archive and places[to][1] <= end + GAP_BYTES
                       and places[to][1] + places[to][2] - begin <= BLOCK_BYTES):
                    end = places[to][1] + places[to][2]
                    to += 1
                with store.open_input_file(f"{root}/{archive}") as file:
                    block = file.read_at(end - begin, begin)
                found = [parse(zlib.decompress(block[o - begin:o - begin + n], wbits=31)) for _, o, n in places[at:to]]
                kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*found), kinds)],
                    ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])
                at = to

    # Index rows are small, but what they point to is not: tasks are dealt by the bytes to read.
    total = index.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, total // ARCHIVE_BYTES)
    places = index.select("archive", "offset", "length").repartitionByRange(tasks, "archive", "offset")
    return places.sortWithinPartitions("archive", "offset").mapInArrow(read, _RECORD)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to archives in the shared scratch folder, as they are read back."""
    folder = scratch_path(spark, "warc")
    index = write_archives(spark.read.parquet(f"{root}/pages.parquet"), folder)
    return read_records(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
