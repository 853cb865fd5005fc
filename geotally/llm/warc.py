"""Web archives: write pages as WARC files, normalise their compression, read records by offset.

Some tools compress a whole archive as one gzip stream, which can only be read
from its start. The normaliser inflates such a stream once, writes every record
as a gzip member of its own, and lists each member's offset in a sidecar index,
after which any record can be read alone. Files go through Arrow's file systems,
under a temporary name until they are whole, so a repeated task does no harm.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.session import job_folder
from geotally.sources.tables import read_table

CHUNK = 1 << 20
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "path string, offset long, length long, record_id string, record_type string"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def _clean(value: str) -> str:
    """A header value without white space or control characters, which would end or split it."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", value)


def record(headers: dict[str, str], block: bytes) -> bytes:
    lines = [f"{k}: {v}" for k, v in headers.items()]
    return ("\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]) + "\r\n\r\n").encode() + block + b"\r\n\r\n"


class _Whole:
    """A file that gets its name when it is closed without an error."""

    def __init__(self, path: str):
        self.system, self.path = _open(path)
        folder, _, name = self.path.rpartition("/")
        self.hidden = f"{folder}/.{name}.{uuid.uuid4().hex}"

    def __enter__(self):
        self.system.create_dir(self.path.rpartition("/")[0], recursive=True)
        self.stream = self.system.open_output_stream(self.hidden, compression=None)
        return self.stream

    def __exit__(self, kind, *_):
        self.stream.close()
        if kind is None:
            self.system.move(self.hidden, self.path)
        else:
            self.system.delete_file(self.hidden)


def inflated(stream) -> Iterator[bytes]:
    """Contents of a gzip stream of one or many members, piece by piece."""
    member, data = zlib.decompressobj(31), stream.read(CHUNK)
    while data:
        out = member.decompress(data, CHUNK)
        if out:
            yield out
        if member.eof:
            data = member.unused_data or stream.read(CHUNK)
            if data:
                member = zlib.decompressobj(31)
        else:
            data = member.unconsumed_tail or stream.read(CHUNK)
    if not member.eof:
        raise ValueError("the gzip stream ends too early")


def records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Headers (names in lower case), block and all bytes of each record in a stream of archive text."""
    held = bytearray()

    def fill(size: int) -> bool:
        while len(held) < size:
            piece = next(pieces, None)
            if piece is None:
                return False
            held.extend(piece)
        return True

    while fill(1):
        end = -1
        while (end := held.find(b"\r\n\r\n", max(0, end))) < 0:
            end = max(0, len(held) - 3)
            if not fill(len(held) + 1):
                raise ValueError("an archive record has no end of headers")
        head = bytes(held[:end]).decode("utf-8", "replace").split("\r\n")
        if not head[0].startswith("WARC/"):
            raise ValueError(f"not an archive record: {head[0][:40]!r}")
        headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head[1:])}
        start, size = end + 4, int(headers["content-length"])
        if not fill(start + size + 4):
            raise ValueError("an archive record is cut off")
        yield headers, bytes(held[start: start + size]), bytes(held[: start + size + 4])
        del held[: start + size + 4]


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 100) -> DataFrame:
    """Write one archive per partition, each a single gzip stream; returns ``path, records``.

    Of pages with equal content of at least ``least_bytes`` bytes, that with the
    smallest id is stored, and the others are written as revisits of it. Null
    content is empty. Repeated rows of the stored page are each stored. Pages
    without an id are archived under an empty one.
    """
    content = F.coalesce(pages[html], F.lit(""))
    own = pages.select(pages[page_id].cast("long").alias("page_id"), pages[url].cast("string").alias("url"), content.alias("html"),
                       F.sha2(content.cast("binary"), 256).alias("digest"))
    firsts = (own.where(F.octet_length("html") >= least_bytes).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"))
    rows = own.join(firsts, "digest", "left").select("page_id", "url", "html", "digest", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("first"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, n = f"{folder}/part-{TaskContext.get().partitionId():05d}.warc.gz", 0
        batches = (b for b in batches if b.num_rows)
        first = next(batches, None)
        if first is None:
            return
        with _Whole(path) as out:
            gzip = zlib.compressobj(6, zlib.DEFLATED, 31)
            for batch in (b for part in ([first], batches) for b in part):
                for page, address, text, digest, stored in zip(*batch.columns):
                    payload, stored = text.as_py().encode(), stored.as_py()
                    headers = {"WARC-Type": "response" if stored is None else "revisit", "WARC-Record-ID": f"<urn:page:{page.as_py() if page.is_valid else ''}>", "WARC-Date": date,
                               "WARC-Payload-Digest": f"sha256:{digest.as_py()}", "X-Payload-Length": str(len(payload)),
                               "Content-Type": "application/http; msgtype=response"}
                    if address.is_valid:
                        headers["WARC-Target-URI"] = _clean(address.as_py())
                    if stored is not None:
                        headers |= {"WARC-Refers-To": f"<urn:page:{stored}>", "WARC-Profile": REVISIT_PROFILE}
                    out.write(gzip.compress(record(headers, HTTP_HEAD + (payload if stored is None else b""))))
                    n += 1
            out.write(gzip.flush())
        yield pa.RecordBatch.from_pydict({"path": [path], "records": [n]})

    rows.mapInArrow(write, "path string, records long").write.parquet(f"{folder}/written")
    return pages.sparkSession.read.parquet(f"{folder}/written")


def normalise_archives(files: DataFrame, folder: str, path: str = "path") -> DataFrame:
    """Rewrite archives with one gzip member per record; returns the offset index of all records.

    Beside every new file lies ``<name>.idx`` with one JSON line per record. A
    file that is damaged or cut off fails the job and names the fault. Files
    must differ in their last path part; rows without a path are ignored.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.column(0).to_pylist():
                system, inside = _open(source)
                target, rows = f"{folder}/{inside.rpartition('/')[2]}", []
                with system.open_input_stream(inside, compression=None) as stream, _Whole(target) as out, _Whole(f"{target}.idx") as index:
                    offset = 0
                    for headers, _, whole in records(inflated(stream)):
                        gzip = zlib.compressobj(6, zlib.DEFLATED, 31)
                        member = gzip.compress(whole) + gzip.flush()
                        out.write(member)
                        row = {"path": target, "offset": offset, "length": len(member), "record_id": headers["warc-record-id"], "record_type": headers["warc-type"]}
                        index.write(json.dumps({k: v for k, v in row.items() if k != "path"}).encode() + b"\n")
                        offset += len(member)
                        rows.append(row)
                        if len(rows) == 10_000:
                            yield pa.RecordBatch.from_pylist(rows)
                            rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows)

    named = files.select(files[path].alias("path")).where("path is not null").distinct()
    named.repartition(max(1, named.count())).mapInArrow(rewrite, INDEX).write.parquet(f"{folder}/index")
    return files.sparkSession.read.parquet(f"{folder}/index")


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that rows of an offset index name, each by its own member.

    Returns ``record_id, record_type, url, refers_to, payload_bytes,
    payload_digest, payload``. Length and digest of a stored payload are taken
    from its bytes; a revisit has no payload and carries those of the full one.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = []
                for at in batch.slice(start, 500).to_pylist():
                    if at["path"] != name:
                        name = at["path"]
                        system, inside = _open(name)
                        source = system.open_input_file(inside)
                    headers, block, _ = next(records(iter([zlib.decompress(source.read_at(at["length"], at["offset"]), 31)])))
                    own = block.partition(b"\r\n\r\n")[2] if headers["warc-type"] == "response" else None
                    rows.append({"record_id": headers["warc-record-id"], "record_type": headers["warc-type"], "url": headers.get("warc-target-uri"),
                                 "refers_to": headers.get("warc-refers-to"),
                                 "payload_bytes": int(headers["x-payload-length"]) if own is None else len(own),
                                 "payload_digest": headers["warc-payload-digest"].partition(":")[2] if own is None else hashlib.sha256(own).hexdigest(), "payload": own})
                yield pa.RecordBatch.from_pylist(rows, schema=SCHEMA)

    SCHEMA = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("refers_to", pa.string()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
    return index.select("path", "offset", "length").mapInArrow(
        read, "record_id string, record_type string, url string, refers_to string, payload_bytes long, payload_digest string, payload binary")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the ``pages`` table, normalise the archives and read every record back."""
    folder = job_folder(spark, "archives")
    index = normalise_archives(write_archives(read_table(spark, tables_dir, "pages"), f"{folder}/whole"), f"{folder}/records")
    page = r"<urn:page:(-?\d+)>"
    return read_records(index).select(
        F.regexp_extract("record_id", page, 1).try_cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("refers_to").isNotNull(), F.regexp_extract("refers_to", page, 1).try_cast("long")).alias("refers_to"))
