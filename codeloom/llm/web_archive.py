"""Write pages as sharded WARC archives and read them back.

Records are dealt to shards by ranges of their id and sorted inside them, so
the same pages and settings always give the same files. Each task streams its
shard into gzip-compressed files of limited size under temporary names and
moves finished ones into place. The manifest, written last, names the files
that belong to the archive; readers open nothing else, so what an interrupted
or repeated task leaves behind is never read.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeloom.session import checkpoint_root
from codeloom.sources.tables import read_table

# The upper half of a record's UUID says whether the page has an id; the lower half is that id.
WITH_ID, WITHOUT_ID = 0x636F64656C6F4F6D, 0x636F64656C6F4E75
BOUND_SAMPLES = 16  # ids looked at per shard to place its bounds
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "manifest.parquet"


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", shard_bytes: int = 1 << 30,
                  file_bytes: int = 1 << 28, smallest_revisit: int = 1000) -> DataFrame:
    """Write ``pages(page_id, url, html)`` to the new folder ``folder``; returns the manifest.

    Of pages with equal payloads of ``smallest_revisit`` bytes or more, the
    one with the largest id is stored as a response and the others refer to
    it. Null html is an empty payload, a null url an empty one, and line
    breaks in urls are percent-encoded. Pages without an id are always
    responses. ``date`` is the capture date of all records. There is a shard
    per ``shard_bytes`` of payload, and at least one per shuffle partition;
    a file ends after the record that takes it past ``file_bytes``.
    """
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    sizes = pages.select("page_id", F.octet_length("payload").alias("bytes"))
    rows, total = sizes.agg(F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    shards = max(-(-total // shard_bytes), int(spark.conf.get("spark.sql.shuffle.partitions")))
    every = max(1, rows // (shards * BOUND_SAMPLES))
    # Bounds come from ids picked by their hash: a fixed number per shard, the same in every run.
    picked = sorted(r[0] for r in sizes.where(F.col("page_id").isNotNull() & (F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0))
                    .select("page_id").collect())
    bounds = np.array(picked, np.int64)[np.linspace(0, len(picked), shards + 1)[1:-1].astype(int)] if len(picked) else np.zeros(0, np.int64)

    @F.pandas_udf("int")
    def shard(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy(), "right").astype(np.int32))

    digests = (pages.where((F.octet_length("payload") >= smallest_revisit) & F.col("page_id").isNotNull())
               .select("page_id", F.sha1("payload").alias("digest")))
    kept = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(kept, "digest").where("page_id <> refers_to").select("page_id", "refers_to")
    # In its shard, a page comes right after the row that says what it refers to.
    stream = (revisits.select("page_id", "refers_to", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload"))
              .unionByName(pages.withColumn("refers_to", F.lit(None).cast("long")))
              .withColumn("shard", shard(F.coalesce("page_id", F.lit(-2**63)))))
    written = (stream.repartitionById(shards, F.col("shard"))
               .sortWithinPartitions("page_id", F.col("payload").isNotNull(), F.xxhash64("url", "payload"))
               .mapInArrow(lambda it: _write_shard(it, folder, date, file_bytes),
                           "file string, records long, bytes long, sha256 string"))
    written.write.parquet(f"{folder}/{MANIFEST}")
    return spark.read.parquet(f"{folder}/{MANIFEST}")


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Records of an archive: page_id, url, record_type, refers_to, payload_bytes, payload_digest and payload.

    ``payload_digest`` is the SHA-1 of the full payload in hex. It is
    computed anew from responses, and a difference from the stored one
    raises an error. ``payload`` is null for revisits, and for all records
    if ``payloads`` is false.
    """
    files = spark.read.parquet(f"{folder}/{MANIFEST}").select("file")
    return files.repartition(max(1, files.count())).mapInArrow(  # a task per file
        lambda it: _read_files(it, folder, payloads),
        "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to a new archive in the shared folder and list what it holds."""
    folder = f"{checkpoint_root(spark)}/archive-{uuid.uuid4().hex}"
    write_archive(read_table(spark, tables_dir, "pages"), folder)
    return read_archive(spark, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def _open(folder: str):
    from pyarrow import fs
    if folder.startswith("file:"):
        folder = "/" + folder[5:].lstrip("/")
    return fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)


def _record_id(page_id: int | None, url: str) -> str:
    if page_id is None:
        low = int.from_bytes(hashlib.sha1(url.encode()).digest()[:8], "big")
        return f"<urn:uuid:{uuid.UUID(int=WITHOUT_ID << 64 | low)}>"
    return f"<urn:uuid:{uuid.UUID(int=WITH_ID << 64 | page_id % 2**64)}>"


def _page_id(record_id: str) -> int | None:
    value = uuid.UUID(record_id[10:-1]).int
    low = value % 2**64
    return None if value >> 64 == WITHOUT_ID else low - 2**64 if low >> 63 else low


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record with fresh headers and digests."""
    url = (url or "").replace("\r", "%0D").replace("\n", "%0A")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    sha1 = lambda data: "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {_record_id(page_id, url)}", f"WARC-Date: {date}", f"WARC-Target-URI: {url}",
            f"WARC-Payload-Digest: {sha1(payload)}", f"WARC-Block-Digest: {sha1(block)}"]
    if refers_to is not None:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: {_record_id(refers_to, '')}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _write_shard(batches: Iterator[pa.RecordBatch], folder: str, date: str, file_bytes: int) -> Iterator[pa.RecordBatch]:
    """Stream one sorted shard into files that roll by compressed size."""
    filesystem, base = _open(folder)
    filesystem.create_dir(base, recursive=True)
    out, number, done = None, 0, []

    def close() -> None:
        out.close()
        filesystem.move(temporary, f"{base}/{name}")
        done.append((name, records, size, digest.hexdigest()))

    refers = None
    for batch in batches:
        for i in range(batch.num_rows):
            page_id, refers_to, url, payload, shard = (batch.column(c)[i].as_py() for c in ("page_id", "refers_to", "url", "payload", "shard"))
            if payload is None:
                refers = (page_id, refers_to)
                continue
            if out is None:
                name, records, size, digest = f"pages-{shard:06d}-{number:05d}.warc.gz", 0, 0, hashlib.sha256()
                temporary = f"{base}/.{name}.{uuid.uuid4().hex}"
                out, number = filesystem.open_output_stream(temporary, compression=None), number + 1
            packer = zlib.compressobj(6, zlib.DEFLATED, 31)
            record = record_bytes(page_id, url, payload, refers[1] if refers and refers[0] == page_id else None, date)
            packed = packer.compress(record) + packer.flush()
            out.write(packed)
            digest.update(packed)
            records, size = records + 1, size + len(packed)
            if size >= file_bytes:
                close()
                out = None
    if out is not None:
        close()
    yield pa.RecordBatch.from_pylist(
        [dict(zip(("file", "records", "bytes", "sha256"), row)) for row in done],
        pa.schema([("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64()), ("sha256", pa.string())]))


def _records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of a file with one gzip member per record."""
    unpack, record = zlib.decompressobj(31), []
    while chunk := stream.read(1 << 20):
        while chunk:
            record.append(unpack.decompress(chunk))
            chunk = unpack.unused_data
            if unpack.eof:
                head, _, block = b"".join(record).partition(b"\r\n\r\n")
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                yield fields, block[:int(fields["Content-Length"])]
                unpack, record = zlib.decompressobj(31), []


def _read_files(batches: Iterator[pa.RecordBatch], folder: str, payloads: bool) -> Iterator[pa.RecordBatch]:
    filesystem, base = _open(folder)
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
    for batch in batches:
        for name in batch.column("file").to_pylist():
            rows, held = [], 0
            with filesystem.open_input_stream(f"{base}/{name}", compression=None) as stream:
                for fields, block in _records(stream):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    kind = fields["WARC-Type"]
                    digest = base64.b32decode(fields["WARC-Payload-Digest"][5:])
                    if kind == "response" and hashlib.sha1(payload).digest() != digest:
                        raise ValueError(f"{name}: the payload of {fields['WARC-Record-ID']} does not fit its digest")
                    length = int(http.rpartition(b"Content-Length: ")[2])
                    refers = fields.get("WARC-Refers-To")
                    rows.append((_page_id(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], kind, refers and _page_id(refers),
                                 length, digest.hex(), payload if payloads and kind == "response" else None))
                    held += len(payload) if payloads else 100
                    if held > 1 << 22:
                        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)
