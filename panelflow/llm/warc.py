"""Deterministic WARC archives of web pages.

Pages are sorted by page_id and cut into shards whose bounds follow from the
data alone, so the same pages give the same files, byte for byte, on any
cluster.  Within a shard a new file starts once the current one reaches a
compressed size.  Every record is a gzip member of its own, with headers and
digests made from the page.  A page whose payload a later page repeats is
written as a revisit record, which holds headers but no payload.

Tasks write under temporary names and report their files in a draft manifest.
Once Spark has committed it, each listed file gets its final name and the
manifest is published.  Files of lost or repeated tasks keep their temporary
names and are never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.sources.tables import Workspace, open_store

# Shorter payloads are written in full however often they occur.
LEAST_REVISITED_BYTES = 1000
SHARD_BYTES = 32 << 20
FILE_BYTES = 1 << 30
RANGES = 4096

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "shard int, number int, draft string, name string, n_records bigint, n_bytes bigint"
RECORDS = ("page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
           "payload_digest string, payload binary")

FILE = pa.schema([("shard", pa.int32()), ("number", pa.int32()), ("draft", pa.string()), ("name", pa.string()),
                  ("n_records", pa.int64()), ("n_bytes", pa.int64())])
ROW = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                 ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def base32(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()


def record(page: dict, date: str) -> bytes:
    """One gzip member: the WARC record of a page (page_id, url, payload, n_bytes, digest, refers_to)."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['n_bytes']}\r\n\r\n".encode()
    revisit = page["refers_to"] is not None
    block = http if revisit else http + page["payload"]
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], safe="%/:=&?~#+!$,;'@()*[]") if page["url"] else None,
        "WARC-Payload-Digest": base32(bytes.fromhex(page["digest"])),
        "WARC-Block-Digest": base32(hashlib.sha1(block).digest()),
        "WARC-Profile": PROFILE if revisit else None,
        "WARC-Refers-To": f"<urn:page:{page['refers_to']}>" if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=6, mtime=0)


def shard_of(pages: DataFrame, shard_bytes: int) -> F.Column:
    """The shard of a page_id: shards are runs of page_id ranges that together hold about ``shard_bytes``.

    The driver sees one sum for each of at most ``RANGES`` ranges.
    """
    low, high = pages.agg(F.min("page_id"), F.max("page_id")).first()
    if low is None:
        return F.lit(0)
    width = (high - low) // RANGES + 1
    place = F.expr(f"CAST((page_id - {low}L) DIV {width}L AS INT)")
    sizes = pages.groupBy(place.alias("place")).agg(F.sum("n_bytes").alias("n")).orderBy("place").collect()
    firsts, held = [0], 0
    for size in sizes:
        if held and held + size.n > shard_bytes:
            firsts.append(size.place)
            held = 0
        held += size.n
    starts = F.array(*[F.lit(first) for first in firsts])
    return F.size(F.filter(starts, lambda first: first <= place)) - 1


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z",
                   shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write all pages (page_id, url, html) as WARC files in ``folder``; returns the published manifest.

    The payload is the html in UTF-8; NULL is an empty payload.  Of pages with
    equal payloads of at least ``LEAST_REVISITED_BYTES``, the one with the
    largest page_id holds the payload and the others refer to it.  Every record
    carries the given ``date``.  An empty table gives an empty manifest.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    full = pages.select(F.col("page_id").cast("bigint"), "url", payload.alias("payload")).withColumns(
        {"n_bytes": F.octet_length("payload").cast("bigint"), "digest": F.sha1("payload")})

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        stream, file = None, None

        def close() -> pa.RecordBatch:
            stream.close()
            return pa.RecordBatch.from_pylist([file], schema=FILE)

        for batch in batches:
            for k in range(batch.num_rows):
                page = batch.slice(k, 1).to_pylist()[0]
                if file and (page["shard"] != file["shard"] or file["n_bytes"] >= file_bytes):
                    yield close()
                    number = file["number"] + 1 if page["shard"] == file["shard"] else 0
                    file = None
                elif not file:
                    number = 0
                if not file:
                    name = f"pages-{page['shard']:05d}-{number:05d}.warc.gz"
                    file = {"shard": page["shard"], "number": number, "draft": f"draft-{uuid.uuid4().hex}-{name}",
                            "name": name, "n_records": 0, "n_bytes": 0}
                    store.create_dir(root, recursive=True)
                    stream = store.open_output_stream(f"{root}/{file['draft']}", compression=None)
                member = record(page, date)
                stream.write(member)
                file["n_records"] += 1
                file["n_bytes"] += len(member)
        if file:
            yield close()

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        for batch in batches:
            for file in batch.to_pylist():
                draft = f"{root}/{file['draft']}"
                # A repeated task finds that its first run has renamed the file.
                if store.get_file_info(draft).is_file:
                    store.move(draft, f"{root}/{file['name']}")
            yield batch

    with Workspace(spark, "warc") as work:
        repeated = work.write(full.where(F.col("n_bytes") >= LEAST_REVISITED_BYTES).groupBy("digest")
                              .agg(F.max("page_id").alias("holder"), F.min("page_id").alias("first")).where("first < holder").drop("first"))
        marked = full.join(repeated, "digest", "left").withColumn("refers_to", F.expr("IF(page_id < holder, holder, NULL)"))
        placed = marked.withColumns({"shard": shard_of(full, shard_bytes), "payload": F.expr("IF(refers_to IS NULL, payload, NULL)")})
        order = ["shard", "page_id", "url", "digest"]
        drafts = work.write(placed.repartitionByRange("shard").sortWithinPartitions(*order)
                            .select("shard", "page_id", "url", "payload", "n_bytes", "digest", "refers_to").mapInArrow(write, MANIFEST))
        drafts.mapInArrow(publish, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_records(stream) -> Iterator[dict]:
    """The records of one archive, checked against their digests."""
    with gzip.GzipFile(fileobj=stream) as archive:
        while archive.readline():
            fields = {}
            while (line := archive.readline().rstrip(b"\r\n")):
                name, _, value = line.decode().partition(": ")
                fields[name] = value
            block = archive.read(int(fields["Content-Length"]))
            archive.read(4)
            http, _, payload = block.partition(b"\r\n\r\n")
            if base32(hashlib.sha1(block).digest()) != fields["WARC-Block-Digest"]:
                raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
            revisit = fields["WARC-Type"] == "revisit"
            page = lambda name: int(fields[name].removeprefix("<urn:page:").removesuffix(">"))
            yield {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
                   "refers_to": page("WARC-Refers-To") if revisit else None,
                   "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
                   "payload_digest": base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex(),
                   "payload": None if revisit else payload}


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All records of the archives that the manifest in ``folder`` lists; without ``payloads`` that column is NULL."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        for batch in batches:
            for file in batch.to_pylist():
                rows, held = [], 0
                with store.open_input_file(f"{root}/{file['name']}") as stream:
                    for row in read_records(stream):
                        rows.append(row if payloads else row | {"payload": None})
                        held += len(rows[-1]["payload"] or b"") + 200
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema=ROW)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=ROW)

    files = spark.read.parquet(f"{folder}/manifest").select("shard", "number", "name")
    return files.repartitionByRange(max(1, files.count()), "shard", "number").mapInArrow(read, RECORDS)
