"""Web archives with a two-level capture index.

Pages are written as WARC records, each a gzip member of its own.  The index lists
every capture by its URL with the host reversed, so that captures of a site lie
together.  Its sorted lines are cut into compressed blocks, and a sparse directory
keeps the first key of each.  To find a capture, the directory is searched by
halves, one block is read, searched likewise, and the record's bytes are read from
its archive.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import new_file_dir, new_file_name, open_store, stored

LINES_PER_BLOCK = 1000
ARCHIVE_BYTES = 256 << 20
RECORD_ID = "urn:page:"
# Stands for a missing page id in the index: below every long, as nulls sort first.
NO_ID = -2**63 - 1
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ESCAPES = {ord("\t"): "%09", ord("\n"): "%0A", ord("\r"): "%0D"}

Key = tuple[str, int]


def url_key(url: str | None) -> str:
    """``com,example,www)/path?query`` for a URL; the text itself, without tabs and line breaks, if it has no host."""
    text = (url or "").strip().translate(ESCAPES)
    try:
        parts = urlsplit(text)
        host, port = (parts.hostname or "").rstrip("."), parts.port
    except ValueError:
        return text
    if not host:
        return text
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}{f':{port}' if port else ''}){parts.path or '/'}{query}"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record, compressed.  A revisit holds the HTTP header alone; a page without an id gets a random one."""
    name = f"urn:uuid:{uuid.uuid4()}" if page_id is None else f"{RECORD_ID}{page_id}"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <{name}>", f"WARC-Date: {date}"]
    if url:
        lines.append(f"WARC-Target-URI: {''.join(url.split())}")
    lines.append(f"WARC-Payload-Digest: sha1:{digest}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{RECORD_ID}{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n") + packer.flush()


def parse(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC header, HTTP header and payload of one compressed record."""
    raw = zlib.decompress(data, 31)
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    return fields, _fields(http), payload


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}


def with_references(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Pages as (page_id, url, payload, digest, refers_to).

    Of equal payloads of at least ``least_bytes``, the page with the largest id
    keeps its content and the others refer to it; pages without an id keep theirs.  Equal payloads are counted by
    digest alone, so however many pages share one, they meet in a partial maximum.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    own = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    kept = own.where(F.length("payload") >= least_bytes).groupBy("digest").agg(
        F.max("page_id").alias("kept_id"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    refers = F.when(F.col("page_id") != F.col("kept_id"), F.col("kept_id"))
    return own.join(kept, "digest", "left").select("page_id", "url", "payload", "digest", refers.alias("refers_to"))


def write_archives(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Write every page as a record; returns where each lies: key, page_id, archive, offset, length.

    Null pages have an empty payload.  Archives are closed at 256 MiB.  Only files
    in the returned table count: a task that ran twice leaves one that nothing
    refers to.
    """
    folder = new_file_dir(pages.sparkSession, "warc")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(folder)
        sink, name, offset = None, "", 0
        for batch in batches:
            rows = []
            for i in range(batch.num_rows):
                page_id, url, payload, digest, refers_to = (c[i].as_py() for c in batch.columns)
                if sink is None or offset >= ARCHIVE_BYTES:
                    if sink:
                        sink.close()
                    name, offset = new_file_name(".warc.gz"), 0
                    sink = store.open_output_stream(f"{base}/{name}", compression=None)
                data = record(page_id, url, payload, digest, refers_to, date)
                sink.write(data)
                rows.append({"key": url_key(url), "page_id": page_id, "archive": f"{folder}/{name}", "offset": offset, "length": len(data)})
                offset += len(data)
            yield pa.RecordBatch.from_pylist(rows, LOCATION)
        if sink:
            sink.close()

    return stored(with_references(pages, least_bytes).mapInArrow(write, LOCATION_SQL), "captures")


LOCATION = pa.schema([("key", pa.string()), ("page_id", pa.int64()), ("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
LOCATION_SQL = "key string, page_id long, archive string, offset long, length long"


@dataclass(frozen=True)
class Shard:
    """A file of index blocks for a range of keys; its directory starts at ``directory``."""

    first: Key
    path: str
    directory: int
    size: int


def write_index(captures: DataFrame) -> list[Shard]:
    """Sort the captures by key and write them as compressed blocks, a file for each range of keys.

    A file ends with its directory, the first key and place of each block.  What
    is returned has one entry per file, as many as the sort had partitions.
    """
    folder = new_file_dir(captures.sparkSession, "capture_index")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(folder)
        path = f"{base}/{new_file_name('.index')}"
        waiting: list[tuple] = []
        directory: list[tuple] = []
        with store.open_output_stream(path, compression=None) as sink:
            def flush(rows: list[tuple]) -> None:
                data = zlib.compress(_lines(rows))
                directory.append((*rows[0][:2], sink.tell(), len(data)))
                sink.write(data)

            for batch in batches:
                waiting += zip(batch["key"].to_pylist(), _ids(batch["page_id"]), *(c.to_pylist() for c in batch.columns[2:]))
                while len(waiting) >= LINES_PER_BLOCK:
                    flush(waiting[:LINES_PER_BLOCK])
                    del waiting[:LINES_PER_BLOCK]
            if waiting:
                flush(waiting)
            start = sink.tell()
            sink.write(zlib.compress(_lines(directory)))
            size = sink.tell() - start
        if directory:
            yield pa.RecordBatch.from_pylist([{
                "key": directory[0][0], "page_id": _id(directory[0][1]), "path": f"{folder}/{path.rpartition('/')[2]}",
                "directory": start, "size": size}])

    # With the place in the order, captures of equal keys are dealt to several files.
    order = ["key", "page_id", "archive", "offset"]
    shards = stored(captures.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        write, "key string, page_id long, path string, directory long, size long"), "capture_index_files")
    return sorted((Shard((r.key, NO_ID if r.page_id is None else r.page_id), r.path, r.directory, r.size) for r in shards.collect()), key=lambda s: s.first)


def _ids(column: pa.Array) -> list[int]:
    return [NO_ID if i is None else i for i in column.to_pylist()]


def _id(number: int) -> int | None:
    return None if number == NO_ID else number


def _lines(rows: list[tuple]) -> bytes:
    return "\n".join("\t".join(map(str, r)) for r in rows).encode("utf-8", "replace")


def _rows(data: bytes) -> list[tuple]:
    fields = (line.split("\t") for line in zlib.decompress(data).decode().split("\n"))
    return [(f[0], int(f[1]), *f[2:]) for f in fields]


class IndexReader:
    """Searches for keys, best asked in their order: the last directory and block stay open."""

    def __init__(self, shards: list[Shard]):
        self._shards = shards
        self._firsts = [s.first for s in shards]
        self._open: int | None = None
        self._shard: Shard | None = None

    def find(self, key: str, page_id: int) -> Iterator[tuple]:
        """(key, page_id, archive, offset, length) of every capture with this key and id."""
        wanted = (key, page_id)
        # Equal keys may begin in the file or block before the first that starts with them, and go on in later ones.
        for at in range(max(bisect_left(self._firsts, wanted) - 1, 0), len(self._shards)):
            if self._firsts[at] > wanted:
                return
            self._open_shard(self._shards[at])
            for block in range(max(bisect_left(self._starts, wanted) - 1, 0), len(self._starts)):
                if self._starts[block] > wanted:
                    return
                self._open_block(block)
                row = bisect_left(self._keys, wanted)
                while row < len(self._keys) and self._keys[row] == wanted:
                    yield self._rows[row]
                    row += 1

    def _open_shard(self, shard: Shard) -> None:
        if shard is not self._shard:
            self._shard = shard
            store, path = open_store(shard.path)
            self._file = store.open_input_file(path)
            self._directory = _rows(self._file.read_at(shard.size, shard.directory))
            self._starts = [r[:2] for r in self._directory]
            self._open = None

    def _open_block(self, block: int) -> None:
        if self._open != block:
            _, _, offset, length = self._directory[block]
            self._rows = _rows(self._file.read_at(int(length), int(offset)))
            self._keys = [r[:2] for r in self._rows]
            self._open = block


def find_captures(requests: DataFrame, shards: list[Shard]) -> DataFrame:
    """Locations of all captures of the requested (page_id, url), each once; a null id asks for pages without one.

    Requests that are not in the index are left out.
    """
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array([url_key(u) for u in batch["url"].to_pylist()], pa.string()), batch["page_id"]], ["key", "page_id"])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = IndexReader(shards)
        for batch in batches:
            rows = []
            for key, page_id in zip(batch["key"].to_pylist(), _ids(batch["page_id"])):
                for f in reader.find(key, page_id):
                    rows.append({"key": f[0], "page_id": _id(f[1]), "archive": f[2], "offset": int(f[3]), "length": int(f[4])})
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_pylist(rows, LOCATION)
                        rows = []
            yield pa.RecordBatch.from_pylist(rows, LOCATION)

    keys = requests.select(F.col("page_id").cast("long"), "url").mapInArrow(
        keyed, "key string, page_id long").distinct()
    return keys.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id").mapInArrow(look_up, LOCATION_SQL)


def read_records(locations: DataFrame, tasks: int) -> DataFrame:
    """Read the located records' bytes and return what they hold.

    Rows (page_id, payload_bytes, payload_digest, record_type, refers_to, url,
    payload).  A revisit's payload is null; its size and digest are those its
    header gives.  Neighbouring records of an archive are read in turn.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        for batch in batches:
            rows, size = [], 0
            for archive, offset, length in zip(*(batch[c].to_pylist() for c in ("archive", "offset", "length"))):
                if archive != name:
                    store, path = open_store(archive)
                    name, source = archive, store.open_input_file(path)
                fields, http, payload = parse(source.read_at(length, offset))
                response = fields["warc-type"] == "response"
                refers_to, name_of = fields.get("warc-refers-to", ""), fields["warc-record-id"][1:-1]
                rows.append({
                    "page_id": int(name_of[len(RECORD_ID):]) if name_of.startswith(RECORD_ID) else None,
                    "payload_bytes": len(payload) if response else int(http["content-length"]),
                    "payload_digest": hashlib.sha1(payload).hexdigest() if response else fields["warc-payload-digest"][5:],
                    "record_type": fields["warc-type"],
                    "refers_to": int(refers_to[len(RECORD_ID) + 1:-1]) if refers_to else None,
                    "url": fields.get("warc-target-uri"), "payload": payload if response else None})
                size += len(payload)
                if size > 16 << 20:
                    yield pa.RecordBatch.from_pylist(rows, RECORD)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, RECORD)

    ordered = stored(locations, "located").repartitionByRange(tasks, "archive", "offset").sortWithinPartitions("archive", "offset")
    return ordered.mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary")


RECORD = pa.schema([
    ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
    ("refers_to", pa.int64()), ("url", pa.string()), ("payload", pa.binary())])
