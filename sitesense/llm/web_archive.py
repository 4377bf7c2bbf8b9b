"""Web pages as WARC archives with an index of byte ranges.

Every page is one compressed record. A page whose content equals that of another
one is stored as a revisit, which names the record that holds the content. The
index is written with the archives: file, offset, length, URL and digest of each
record. Readers select records in the index first, then read the selected byte
ranges in order, neighbouring ones in one request."""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitesense.session import new_work_dir

from .common import SLICE_ROWS, read_table, shared_files, stored

REVISIT_BYTES = 1000
INDEX = "page_id long, url string, digest string, record_type string, file string, offset long, length long"
RECORDS = ("page_id long, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long, url string, payload binary")
# Selected records this close to each other are read in one request of bounded size.
GAP_BYTES = 1 << 16
REQUEST_BYTES = 1 << 23
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record, compressed on its own so that it can be read alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        # Characters that would end the header line are escaped; the index has the URL as it is.
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return gzip.compress("\r\n".join(head).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n", 5, mtime=0)


def parse_record(data: bytes) -> dict:
    """The fields of a compressed record. Raises ValueError where a stored payload
    doesn't have its digest."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    number = lambda name: int(n[1]) if (n := re.search(r"page:(-?\d+)", fields.get(name, ""))) else None
    kind = fields["WARC-Type"]
    if kind == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged record of page {number('WARC-Record-ID')}")
    return {"page_id": number("WARC-Record-ID"), "payload_bytes": size, "payload_digest": digest,
            "record_type": kind, "refers_to": number("WARC-Refers-To"),
            "payload": payload if kind == "response" else None}


def with_revisits(pages: DataFrame, least: int = REVISIT_BYTES) -> DataFrame:
    """Add the payload's digest and ``refers_to``: the largest page id among pages
    of equal content of at least ``least`` bytes, NULL for that page itself. Only
    ids and digests are shuffled to find equal pages. Rows that share an id but not
    the content are judged by their own content."""
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html"),
                         F.sha1(html.cast("binary")).alias("digest"))
    keys = pages.where(F.octet_length("html") >= least).select("page_id", "digest")
    holders = (keys.groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
               .where("n > 1").drop("n"))
    revisits = (keys.join(holders, "digest").where("page_id < holder")
                .select("page_id", "digest", F.col("holder").alias("refers_to")).distinct())
    return pages.join(revisits, ["page_id", "digest"], "left")


def write_archives(pages: DataFrame, folder: str, least: int = REVISIT_BYTES) -> DataFrame:
    """Write one archive per task below ``folder``, which all executors must share,
    and return the index. NULL content is an empty payload. Archives of failed
    attempts aren't in the index."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = shared_files(folder)
        name = f"pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        files.create_dir(path, recursive=True)
        with files.open_output_stream(f"{path}/{name}", compression=None) as archive:
            offset = 0
            for batch in batches:
                for at in range(0, batch.num_rows, SLICE_ROWS):
                    rows = batch.slice(at, SLICE_ROWS).to_pylist()
                    data = [record(r["page_id"], r["url"], r["html"].encode("utf-8", "replace"),
                                   r["digest"], r["refers_to"]) for r in rows]
                    offsets = [offset + sum(map(len, data[:i])) for i in range(len(data))]
                    archive.write(b"".join(data))
                    offset += sum(map(len, data))
                    yield pa.RecordBatch.from_pydict({
                        "page_id": pa.array([r["page_id"] for r in rows], pa.int64()),
                        "url": pa.array([r["url"] for r in rows], pa.string()),
                        "digest": [r["digest"] for r in rows],
                        "record_type": ["response" if r["refers_to"] is None else "revisit" for r in rows],
                        "file": [name] * len(rows), "offset": offsets, "length": list(map(len, data))})

    return stored(with_revisits(pages, least).mapInArrow(write, INDEX), "archive-index")


def read_records(selected: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Read the records of the selected index rows. Rows are spread by file and
    range and sorted, so that each task reads forward through few files."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = shared_files(folder)
        schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()),
                            ("payload", pa.binary())])
        for batch in batches:
            for group in coalesced(batch.to_pylist()):
                first, last = group[0], group[-1]
                with files.open_input_file(f"{path}/{first['file']}") as archive:
                    data = archive.read_at(last["offset"] + last["length"] - first["offset"], first["offset"])
                found = []
                for row in group:
                    at = row["offset"] - first["offset"]
                    found.append(parse_record(data[at:at + row["length"]]) | {"url": row["url"]})
                    if not payloads:
                        found[-1]["payload"] = None
                yield pa.RecordBatch.from_pylist(found, schema)

    ordered = selected.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(read, RECORDS)


def coalesced(rows: list[dict], gap: int = GAP_BYTES, most: int = REQUEST_BYTES) -> Iterator[list[dict]]:
    """Group sorted byte ranges that one request can read: of one file, with gaps of
    at most ``gap`` bytes, and at most ``most`` bytes unless one record is longer."""
    group: list[dict] = []
    for row in rows:
        if group and (row["file"] != group[0]["file"]
                      or row["offset"] - group[-1]["offset"] - group[-1]["length"] > gap
                      or row["offset"] + row["length"] - group[0]["offset"] > most):
            yield group
            group = []
        group.append(row)
    if group:
        yield group


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, and list the records as read back from the archives."""
    folder = new_work_dir(spark, "archives")
    index = write_archives(read_table(spark, tables_dir, "pages"), folder)
    return read_records(index, folder, payloads=False).drop("payload")
