"""Writing WARC archives from Spark, and reading any gzipped WARC file in splits.

Every record is a gzip member of its own.  A reading task gets a byte range: it searches for the
gzip magic number, accepts a place only if a WARC header decodes there, and from then on
follows member after member.  It owns the records that start inside its range and reads past
the range's end to complete the last one, so no index is needed and none is read twice.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.session import run_dir, share_package_with_workers

MAGIC = b"\x1f\x8b\x08"
SPLIT_BYTES = 16 << 20
CHUNK_BYTES = 1 << 20
#: Payloads shorter than this are always stored, as a reference would hardly be smaller.
LEAST_REVISIT_BYTES = 100
NO_DATE = "1970-01-01T00:00:00Z"


def record(headers: dict[str, str], block: bytes) -> bytes:
    """One WARC record as a gzip member."""
    lines = [f"{name}: {value}" for name, value in {**headers, "Content-Length": len(block)}.items()]
    compressor = zlib.compressobj(wbits=31)
    return compressor.compress("\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n") + compressor.flush()


def page_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A page's response, or its revisit of another page's: the HTTP header without the payload."""
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Date": NO_DATE,
        "WARC-Target-URI": "".join((url or "about:blank").split()), "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    return record(headers, http + (payload if refers_to is None else b""))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (page_id, url, html) as WARC files in a shared folder; returns (file, bytes).

    Null html is an empty payload.  Of equal payloads of at least 100 bytes, the page with
    the smallest id is stored and the others refer to it.  A task that runs again writes
    another file; only finished tasks' files are returned.
    """
    share_package_with_workers(pages.sparkSession)
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    stored = rows.where(F.octet_length("html") >= LEAST_REVISIT_BYTES).groupBy("digest").agg(F.count("*").alias("n"), F.min("page_id").alias("first"))
    rows = rows.join(stored.where("n > 1").select("digest", "first"), "digest", "left")
    rows = rows.select("page_id", "url", "html", "digest", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = pa.fs.FileSystem.from_uri(folder)
        files.create_dir(base)
        name = f"pages-{uuid.uuid4().hex}.warc.gz"
        with files.open_output_stream(f"{base}/{name}", compression=None) as out:
            out.write(record({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": NO_DATE, "Content-Type": "application/warc-fields"}, b"format: WARC/1.1\r\n"))
            for batch in batches:
                for row in range(batch.num_rows):
                    page_id, url, html, digest, refers_to = (c[row].as_py() for c in batch.columns)
                    out.write(page_record(page_id, url, html.encode(), digest, refers_to))
            size = out.tell()
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([size], pa.int64())], ["file", "bytes"])

    manifest = f"{folder}/manifest"
    rows.mapInArrow(write, "file string, bytes long").write.parquet(manifest)
    return pages.sparkSession.read.parquet(manifest)


class MemberReader:
    """Reads the gzip members of a file from any position on."""

    def __init__(self, source: pa.NativeFile, size: int):
        self.source, self.size = source, size

    def member(self, start: int, header_only: bool = False) -> tuple[bytes, int] | None:
        """The decompressed member at `start` and the position after it; None if there is none."""
        inflater, out, at = zlib.decompressobj(31), [], start
        try:
            while not inflater.eof and at < self.size:
                data = self.source.read_at(512 if header_only else CHUNK_BYTES, at)
                at += len(data)
                out.append(inflater.decompress(data))
                if header_only:
                    return b"".join(out), at
        except zlib.error:
            return None
        return (b"".join(out), at - len(inflater.unused_data)) if inflater.eof else None

    def first_record(self, start: int, stop: int) -> int:
        """Where the first WARC record at or after `start` begins, or `stop`."""
        while start < stop:
            window = self.source.read_at(CHUNK_BYTES + len(MAGIC) - 1, start)
            found = window.find(MAGIC)
            while 0 <= found < min(CHUNK_BYTES, stop - start):
                head = self.member(start + found, header_only=True)
                if head and head[0].startswith(b"WARC/"):
                    return start + found
                found = window.find(MAGIC, found + 1)
            start += CHUNK_BYTES
        return stop

    def records(self, start: int, stop: int) -> Iterator[bytes]:
        """The records that begin in the range.  Damaged members are skipped."""
        at = self.first_record(start, stop)
        while at < stop:
            found = self.member(at)
            if found and found[0].startswith(b"WARC/"):
                yield found[0]
                at = found[1]
            else:
                at = self.first_record(at + 1, stop)


def parse_headers(block: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields by lower-case name, and what follows them."""
    head, _, rest = block.partition(b"\r\n\r\n")
    fields = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}, rest


def read_archives(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The response and revisit records of gzipped WARC files (file, bytes).

    Returns record_id, record_type, url, refers_to, payload_digest and payload_bytes as
    the headers state them, with the payload's own SHA-256 and length for responses.
    """
    share_package_with_workers(files.sparkSession)
    splits = files.where("bytes > 0").select(
        "file", "bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(split_bytes).cast("long"))).alias("start")
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, size, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                system, path = pa.fs.FileSystem.from_uri(name)
                out: list[tuple] = []
                with system.open_input_file(path) as source:
                    for content in MemberReader(source, size).records(start, min(size, start + split_bytes)):
                        headers, rest = parse_headers(content)
                        kind = headers.get("warc-type")
                        if kind not in ("response", "revisit"):
                            continue
                        http, payload = parse_headers(rest[: int(headers["content-length"])])
                        digest, length = headers.get("warc-payload-digest", "").removeprefix("sha256:"), http.get("content-length")
                        if kind == "response":
                            digest, length = hashlib.sha256(payload).hexdigest(), len(payload)
                        out.append((headers.get("warc-record-id"), kind, headers.get("warc-target-uri"), headers.get("warc-refers-to"), digest, int(length or 0)))
                columns = zip(*out, strict=True) if out else [[]] * 6
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    schema = pa.schema([(n, pa.string()) for n in ("record_id", "record_type", "url", "refers_to", "payload_digest")] + [("payload_bytes", pa.int64())])
    # A stated number of partitions keeps these small rows from being gathered into one task.
    partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return splits.repartition(partitions, "file", "start").mapInArrow(
        read, "record_id string, record_type string, url string, refers_to string, payload_digest string, payload_bytes long"
    )


def archived_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read the archives back."""
    files = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), run_dir(spark, "warc"))
    page_id, refers_to = (F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).cast("long") for c in ("record_id", "refers_to"))
    return read_archives(files).select(
        page_id.alias("page_id"), "payload_bytes", "payload_digest", "record_type", refers_to.alias("refers_to")
    )
