"""Web archives whose records can be read one by one.

Many tools write an archive as a single gzip stream, which can only be read
from its start. The normaliser here inflates such a stream once, writes each
record as a gzip member of its own, and keeps a sidecar index of where each
member lies. Readers then go straight to the records they need.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.llm.tables import read, stored, text_bytes
from shopmetrics.plans.workspace import fresh_dir

CHUNK = 1 << 20
GZIP = 16 + zlib.MAX_WBITS
LEVEL = 6
#: Payloads below this many bytes are stored again rather than referred to.
REVISIT_BYTES = 1000
#: Pages carry no fetch time, so all records name this one.
DATE = "1970-01-01T00:00:00Z"


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and local name of a path in the cluster's shared storage."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


class Inflated:
    """Reads a gzip stream of any number of members piece by piece."""

    def __init__(self, source):
        self.source, self.engine, self.ready = source, zlib.decompressobj(GZIP), bytearray()

    def more(self) -> bool:
        packed = self.engine.unconsumed_tail or self.engine.unused_data or self.source.read(CHUNK)
        if not packed:
            return False
        if self.engine.eof:
            self.engine = zlib.decompressobj(GZIP)
        self.ready += self.engine.decompress(packed, CHUNK)
        return True

    def head(self) -> bytes:
        """The next record's header with the blank line that ends it; empty at the end."""
        while (end := self.ready.find(b"\r\n\r\n")) < 0:
            if not self.more():
                if self.ready.strip():
                    raise ValueError("the archive ends within a record's header")
                return b""
        out = bytes(self.ready[: end + 4])
        del self.ready[: end + 4]
        return out

    def body(self, length: int) -> Iterator[bytes]:
        while length:
            if not self.ready and not self.more():
                raise ValueError("the archive ends within a record")
            part = bytes(self.ready[:length])
            del self.ready[: len(part)]
            length -= len(part)
            yield part


def fields(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines if line)}


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response record, or a revisit when it refers to another page's payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    name = f"<urn:page:{'' if page_id is None else page_id}>"
    target = re.sub(r"\s", "%20", url) if url else name[1:-1]
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {name}",
        f"WARC-Date: {DATE}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one single-stream archive for each partition; returns their paths.

    Expects page_id, url, payload, digest and refers_to. A repeated task writes
    a file of its own, and only the path of the one that counts is returned.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, engine = f"{folder}/{uuid.uuid4().hex}.warc.gz", None, zlib.compressobj(LEVEL, wbits=GZIP)
        for batch in batches:
            for row in range(batch.num_rows):
                if out is None:
                    system, name = opened(path)
                    system.create_dir(name.rpartition("/")[0], recursive=True)
                    out = system.open_output_stream(name, compression=None)
                out.write(engine.compress(record(*(batch.column(c)[row].as_py() for c in ("page_id", "url", "payload", "digest", "refers_to")))))
        if out is not None:
            out.write(engine.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return pages.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(run, "path string")


def normalise(source: str, target: str) -> int:
    """Rewrite an archive with a gzip member for each record; returns their number.

    The index lies beside the new archive, with a line of JSON for each record:
    offset and length of its member, its type, id and target.
    """
    system, name = opened(source)
    to, to_name = opened(target)
    offset = count = 0
    with (
        system.open_input_stream(name, compression=None) as packed,
        to.open_output_stream(to_name, compression=None) as out,
        to.open_output_stream(to_name + ".index", compression=None) as index,
    ):
        stream = Inflated(packed)
        while head := stream.head():
            known, engine = fields(head), zlib.compressobj(LEVEL, wbits=GZIP)
            length = out.write(engine.compress(head.lstrip(b"\r\n")))
            for part in stream.body(int(known["content-length"]) + 4):
                length += out.write(engine.compress(part))
            length += out.write(engine.flush())
            line = {"offset": offset, "length": length, "type": known["warc-type"], "id": known["warc-record-id"], "target": known.get("warc-target-uri")}
            index.write(json.dumps(line).encode() + b"\n")
            offset, count = offset + length, count + 1
    return count


def normalise_archives(paths: DataFrame) -> DataFrame:
    """Normalise the archives in ``paths`` (path); returns path and records of the new ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                target = path.removesuffix(".warc.gz") + f"-{uuid.uuid4().hex[:8]}.records.warc.gz"
                yield pa.RecordBatch.from_pydict({"path": [target], "records": [normalise(path, target)]})

    return paths.mapInArrow(run, "path string, records long")


def read_records(paths: DataFrame) -> DataFrame:
    """Every record of normalised archives, fetched by their indexes.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to.
    A response's size and digest are those of the payload as read; a revisit's
    are the ones it states of the payload it refers to.
    """

    def page(name: str | None) -> int | None:
        number = (name or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, name = opened(path)
                with system.open_input_stream(name + ".index", compression=None) as index:
                    lines = [json.loads(line) for line in index.read().splitlines()]
                out = []
                with system.open_input_file(name) as archive:
                    for line in lines:
                        archive.seek(line["offset"])
                        head, _, rest = zlib.decompress(archive.read(line["length"]), GZIP).partition(b"\r\n\r\n")
                        known = fields(head)
                        http, _, payload = rest[: int(known["content-length"])].partition(b"\r\n\r\n")
                        if known["warc-type"] == "response":
                            size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                        else:
                            size = int(fields(http)["content-length"])
                            digest = base64.b32decode(known["warc-payload-digest"].removeprefix("sha1:")).hex()
                        out.append((page(known["warc-record-id"]), size, digest, known["warc-type"], page(known.get("warc-refers-to"))))
                for at in range(0, len(out), 10_000):
                    columns = zip(*out[at : at + 10_000])
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return paths.select("path").mapInArrow(run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) in ``folder``; returns the archives' paths.

    Of pages with equal payloads of 1000 bytes or more, the one with the largest
    page_id holds the payload and the others refer to it. Null html is an empty
    payload, and a null url is replaced by the page's own name. Rows that repeat
    an id get a record each, and so do rows without one. Other columns are
    ignored; an empty table gives no archives.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), text_bytes("html").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    digests = stored(rows.where(F.length("payload") >= REVISIT_BYTES).select("page_id", "digest"), "warc-digests")
    shared = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    again = stored(digests.join(shared, "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct(), "warc-revisits")
    single = stored(write_archives(rows.join(again, ["page_id", "digest"], "left"), folder), "warc-streams")
    spread = single.repartition(max(1, single.count()), "path")
    return stored(normalise_archives(spread), "warc-archives")


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """What the archives of all pages hold, read back record by record."""
    archives = archive(read(spark, location, "pages"), fresh_dir(spark, "warc"))
    return read_records(archives.repartition(max(1, archives.count()), "path"))
