"""WARC archives: writing with an index, and reading chosen records by byte range.

Records are compressed one by one, so each can be read alone.  The index (a Parquet
table beside the archives) has a row per record; readers choose records there first
and then fetch neighbouring ones with a single read.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MIN_REVISIT_BYTES = 100
MERGE_GAP = 64 * 1024
MAX_READ = 8 * 1024 * 1024
READ_BLOCK = 32 * 1024 * 1024
INDEX_SCHEMA = ("page_id long, url string, digest string, record_type string, refers_to long, "
                "file string, offset long, length long")
RECORD_SCHEMA = "page_id long, url string, digest string, record_type string, refers_to long, payload binary"


def filesystem(root: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or a URL (file, hdfs, s3, gs)."""
    return fs.FileSystem.from_uri(root if "://" in root or root.startswith("file:") else f"file://{root}")


def record_bytes(page_id: int | None, url: str | None, digest: str, refers_to: int | None, payload: bytes, date: str) -> bytes:
    """One compressed record; a revisit names the page it repeats and has no body.

    ``date`` is when it is written, in UTC.  A page without an id gets a random record id.
    """
    revisit = refers_to is not None
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <urn:{f'uuid:{uuid.uuid4()}' if page_id is None else f'page:{page_id}'}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}"]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    body = b"" if revisit else payload
    head += ["Content-Type: text/html; charset=utf-8", f"Content-Length: {len(body)}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", compresslevel=4, mtime=0)


def parse_record(data: bytes) -> dict:
    """Fields of one compressed record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])

    def page(name: str) -> int | None:
        value = fields.get(name, "")
        return int(value.removeprefix("<urn:page:").rstrip(">")) if value.startswith("<urn:page:") else None

    return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"),
            "digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"), "record_type": fields["WARC-Type"],
            "refers_to": page("WARC-Refers-To"), "payload": rest[:int(fields["Content-Length"])]}


def write_archives(pages: DataFrame, root: str) -> DataFrame:
    """Write a record per row of ``page_id, url, html`` below ``root`` and return the stored index.

    Among equal payloads of at least 100 bytes the smallest ``page_id`` is the response and the
    others revisit it; rows that repeat that id are responses again.  A null html is an empty
    payload, a null url is left out, a row with a null page_id is a response.  Each task writes a file
    under a fresh name and reports its records; files of tasks that were lost are in no index.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    slim = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce("html", F.lit("")).alias("html"))
    slim = slim.withColumn("digest", F.sha2("html", 256))
    first = slim.where(F.octet_length("html") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"))
    marked = slim.join(first, "digest", "left").select(
        "page_id", "url", "html", "digest",
        F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to"))

    types = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = filesystem(root)
        name, out, offset = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            rows = []
            # Whole numbers beside nulls would turn into floats, which cannot hold every id.
            for page_id, url, html, digest, refers_to in zip(*(batch.column(i).to_pylist() for i in range(5))):
                data = record_bytes(page_id, url, digest, refers_to, html.encode(), date)
                if out is None:
                    files.create_dir(folder, recursive=True)
                    out = files.open_output_stream(f"{folder}/{name}", compression=None)
                out.write(data)
                rows.append((page_id, url, digest, "response" if refers_to is None else "revisit", refers_to,
                             name, offset, len(data)))
                offset += len(data)
            yield pa.RecordBatch.from_pylist([dict(zip(types.names, row)) for row in rows], schema=types)
        if out is not None:
            out.close()

    marked.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{root}/index")
    return pages.sparkSession.read.parquet(f"{root}/index")


def byte_ranges(spans: list[tuple[int, int]]) -> Iterator[tuple[int, int, int, int]]:
    """Joins sorted ``(offset, length)`` spans that lie close together: first and last span, start, end."""
    at = 0
    while at < len(spans):
        last, start, end = at, spans[at][0], sum(spans[at])
        while last + 1 < len(spans) and spans[last + 1][0] - end <= MERGE_GAP and sum(spans[last + 1]) - start <= MAX_READ:
            last += 1
            end = max(end, sum(spans[last]))
        yield at, last, start, end
        at = last + 1


def read_records(index: DataFrame, root: str) -> DataFrame:
    """Records of the chosen index rows, as ``page_id, url, digest, record_type, refers_to, payload``.

    Rows are dealt by file and 32 MB block and sorted by offset, so a task reads forward and fetches
    records up to 64 kB apart in one go.  Any subset of the index may be passed, also an empty one.
    """
    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, folder = filesystem(root)
        for batch in batches:
            for name, part in batch.groupby("file", sort=False):
                spans = list(zip(part.offset.tolist(), part.length.tolist()))
                with files.open_input_file(f"{folder}/{name}") as source:
                    for first, last, start, end in byte_ranges(spans):
                        data = source.read_at(end - start, start)
                        rows = [parse_record(data[o - start:o - start + n]) for o, n in spans[first:last + 1]]
                        yield pd.DataFrame(rows, dtype=object).astype({"page_id": "Int64", "refers_to": "Int64"})

    block = F.floor(F.col("offset") / READ_BLOCK)
    # A stated number of partitions: Spark would join them by the size of the index, not of the records.
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chosen = index.select("file", "offset", "length").repartition(tasks, "file", block).sortWithinPartitions("file", "offset")
    return chosen.mapInPandas(read, RECORD_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Size and digest of every record's full payload; a revisit takes them from the response it names.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``.
    """
    seen = records.select("page_id", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("bytes"),
                          F.when(F.col("record_type") == "response", F.sha2("payload", 256)).alias("sha"))
    full = seen.where("record_type = 'response'").select(
        F.col("page_id").alias("target"), F.col("bytes").alias("full_bytes"), F.col("sha").alias("full_sha")).dropDuplicates(["target"])
    revisits = seen.where("record_type = 'revisit'").join(full, F.col("refers_to") == F.col("target"), "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return seen.where("record_type = 'response'").select(
        "page_id", F.col("bytes").alias("payload_bytes"), F.col("sha").alias("payload_digest"), "record_type", "refers_to").union(
        revisits.select("page_id", "full_bytes", "full_sha", "record_type", "refers_to")).toDF(*columns)
