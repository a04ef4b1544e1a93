"""WARC archives with an index, and reads that follow the index.

Writing puts one record per page into compressed archives and keeps an index of
every record: archive, offset, length, URL and payload digest. Reading starts
from index rows: they are sorted by position, neighbouring byte ranges are
joined into one read, and only the selected records are decompressed. A page
whose payload another page has too is written as a revisit record without the
payload.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangeloom.llm.tables import stored

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
GZIP = 31  # zlib's window setting for the gzip format
INDEX = "archive string, offset long, length long, url string, digest string, record_type string"


def _record(page_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One record; a page id of None is written as an empty field."""
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest}')}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {uri}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"Page-ID: {page_id}",
    ]
    if refers_to is None:
        block = HTTP_HEAD + payload
    else:
        block = HTTP_HEAD
        head += [f"WARC-Profile: {PROFILE}", f"Refers-To-Page-ID: {refers_to}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """The named fields and the payload of one uncompressed record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    return fields, block.partition(b"\r\n\r\n")[2]


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 1 << 30,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write a record per row of ``pages`` below ``folder`` and return the index.

    Of the pages that share a payload of at least ``min_revisit_bytes``, the one
    with the largest id keeps it (so do exact repetitions of that row); the
    others become revisits of it. A null payload is empty; a null id counts as
    smaller than any other. The index is stored before it is returned, and only
    archives of finished tasks occur in it, so leftovers of lost executors are
    never read. ``folder`` must be visible to all executors.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"),
        F.col(url_col).alias("url"),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
    )
    copies = (
        rows.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("kept_id"), F.count("*").alias("n"))
        .where("n > 1")
    )
    planned = rows.join(copies, "digest", "left").select(
        "page_id",
        "url",
        F.expr("CASE WHEN n IS NULL OR page_id <=> kept_id THEN payload END").alias("payload"),
        "digest",
        F.expr("CASE WHEN NOT page_id <=> kept_id THEN kept_id END").alias("refers_to"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        out, name, at = None, "", 0
        for batch in batches:
            index = []
            for page_id, url, body, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None or at >= archive_bytes:
                    if out is not None:
                        out.close()
                    store.create_dir(base, recursive=True)
                    name, at = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                own_id, kept_id = ("" if x is None else str(x) for x in (page_id, refers_to))
                packer = zlib.compressobj(6, zlib.DEFLATED, GZIP)
                record = _record(own_id, url, body or b"", digest, kept_id if body is None else None, date)
                member = packer.compress(record) + packer.flush()
                out.write(member)
                index.append((name, at, len(member), url, digest, "response" if body is not None else "revisit"))
                at += len(member)
            if index:
                yield pa.record_batch([pa.array(c) for c in zip(*index)], [c.split()[0] for c in INDEX.split(", ")]).cast(
                    pa.schema([(c.split()[0], {"string": pa.string(), "long": pa.int64()}[c.split()[1]]) for c in INDEX.split(", ")])
                )
        if out is not None:
            out.close()

    return stored(planned.mapInArrow(write, INDEX), "archive-index")


def read_records(
    index: DataFrame, folder: str, payloads: bool = True, max_gap: int = 1 << 16, max_read: int = 8 << 20
) -> DataFrame:
    """Read the records that the rows of ``index`` name.

    Byte ranges at most ``max_gap`` bytes apart are fetched in one read of up to
    ``max_read`` bytes. Returns ``page_id``, ``record_type``, ``refers_to``,
    ``payload_bytes``, ``payload_digest`` (both computed from the payload read;
    for a revisit, null and as recorded) and, if asked for, ``payload``.
    """
    schema = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string"
    schema += ", payload binary" * payloads
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in schema.split(", ")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        number = lambda text: int(text) if text else None

        def fetch(archive: str, ranges: list[tuple[int, int]]) -> pa.RecordBatch:
            start = ranges[0][0]
            with store.open_input_file(f"{base}/{archive}") as source:
                block = source.read_at(ranges[-1][0] + ranges[-1][1] - start, start)
            rows = []
            for offset, length in ranges:
                head, payload = parse_record(zlib.decompress(block[offset - start : offset - start + length], GZIP))
                page_id, kind = number(head["Page-ID"]), head["WARC-Type"]
                if kind == "revisit":
                    row = (page_id, kind, number(head["Refers-To-Page-ID"]), None, head["WARC-Payload-Digest"][5:], None)
                else:
                    row = (page_id, kind, None, len(payload), hashlib.sha1(payload).hexdigest(), payload)
                rows.append(row[: len(fields)])
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), fields)], schema=fields)

        archive, ranges = "", []
        for batch in batches:
            for name, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if ranges:
                    end = ranges[-1][0] + ranges[-1][1]
                    if name != archive or offset - end > max_gap or offset + length - ranges[0][0] > max_read:
                        yield fetch(archive, ranges)
                        ranges = []
                archive = name
                ranges.append((offset, length))
        if ranges:
            yield fetch(archive, ranges)

    block = F.floor(F.col("offset") / (4 * max_read))
    wanted = index.select("archive", "offset", "length").repartition("archive", block)
    return wanted.sortWithinPartitions("archive", "offset").mapInArrow(read, schema)


def archive_and_read(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``pages`` in ``folder``, read everything back and describe each record.

    Revisits take their payload's size from the response that holds it.
    """
    records = stored(read_records(write_archives(pages, folder), folder, payloads=False), "archive-records")
    sizes = (
        records.where("record_type = 'response'")
        .groupBy("payload_digest")
        .agg(F.max("payload_bytes").alias("response_bytes"))
    )
    revisits = records.where("record_type = 'revisit'").join(sizes, "payload_digest", "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return records.where("record_type = 'response'").select(columns).union(
        revisits.withColumn("payload_bytes", F.col("response_bytes")).select(columns)
    )
