"""Write pages as dictionary-compressed WARC files and read them back.

Each file begins with a skippable frame that holds a Zstandard dictionary
built from records of that file; every record after it is a frame of its own,
so single records can be fetched.  Of pages with the same payload, the one
with the smallest id is stored as a ``response``; the others become
``revisit`` records that name it and hold no payload.

A task that is run again writes new files; the table of files that
:func:`write_archives` returns lists only those of finished tasks.

A null payload is stored as an empty one.  Rows that repeat the smallest id
are all stored as responses.  Null ids sort last, so they revisit a page with
an id where one has the same payload.  Files with too few records to build a
dictionary from have none.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapkeep.llm.checkpoints import stage_table

DICTIONARY_MAGIC = 0x184D2A5D  # skippable frame that WARC readers take a dictionary from
DICTIONARY_BYTES = 64 * 1024
SAMPLE_BYTES = 2 * 1024 * 1024  # records kept back to build a file's dictionary from
FILE_BYTES = 256 * 1024 * 1024  # a file ends after this many compressed bytes
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILES = "path string, records long, bytes long"
READ_BYTES = 64 * 1024
RECORDS = "record_type string, id string, url string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def open_folder(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def record(page: dict, date: str) -> bytes:
    """One WARC record with an HTTP response as its block."""
    payload, revisit = page["payload"], page["revisit"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{quote(page['id'] or '')}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(page["digest"])).decode(),
    }
    if page["url"]:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: quote(c[0]), page["url"])
    if revisit:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<urn:page:{quote(page['refers_to'])}>"}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary from sample records, or None where they are too few."""
    size = min(DICTIONARY_BYTES, sum(map(len, records)) // 10)
    try:
        return zstandard.train_dictionary(size, records, k=256, d=8) if size >= 1024 else None
    except zstandard.ZstdError:
        return None


def write_file(records: Iterator[bytes], files: FileSystem, path: str) -> tuple[int, int, bool]:
    """Write records until the file is full; gives their number, its bytes and whether records may be left."""
    held: list[bytes] = []
    size = 0
    for one in records:
        held.append(one)
        size += len(one)
        if size >= SAMPLE_BYTES:
            break
    if not held:
        return 0, 0, False
    dictionary = build_dictionary(held)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary)
    count = 0
    with files.open_output_stream(path, compression=None) as out:
        if dictionary:
            content = dictionary.as_bytes()
            out.write(struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content)
        for one in chain(held, records):
            out.write(compressor.compress(one))
            count += 1
            if out.tell() >= FILE_BYTES:
                return count, out.tell(), True
        return count, out.tell(), False


def with_first_page(pages: DataFrame) -> DataFrame:
    """(id, url, payload, digest, revisit, refers_to) for (id, url, payload) rows.

    Only ids and digests are grouped by payload; the payloads themselves are
    dealt by page, so many copies of one page do not meet in one task.
    """
    pages = pages.withColumn("payload", F.coalesce("payload", F.lit(b""))).withColumn("digest", F.sha1("payload"))
    keys = pages.select("id", "digest")
    first = keys.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("pages"))
    revisits = (
        keys.join(first.filter("pages > 1"), "digest")
        .filter(F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first")))
        .select(F.col("id").alias("copy_id"), F.col("digest").alias("copy_digest"), F.col("first").alias("refers_to"))
        .distinct()
    )
    same = F.col("id").eqNullSafe(F.col("copy_id")) & (F.col("digest") == F.col("copy_digest"))
    return pages.join(revisits, same, "left").select(
        "id", "url", "payload", "digest", F.col("refers_to").isNotNull().alias("revisit"), "refers_to"
    )


def write_archives(
    pages: DataFrame, folder: str, date: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html"
) -> DataFrame:
    """Write every row of ``pages`` as a WARC record below ``folder``; returns (path, records, bytes) per file.

    ``folder`` is a URI that all executors can write to; ``date`` goes into
    each record.
    """
    picked = pages.select(
        pages[id_col].alias("id"), pages[url_col].alias("url"), pages[payload_col].cast("binary").alias("payload")
    )
    rows = with_first_page(picked).withColumns({c: F.col(c).cast("string") for c in ("id", "refers_to")})
    run = f"{folder.rstrip('/')}/warc-{uuid.uuid4().hex}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(run)
        files.create_dir(root)
        records = (
            record({name: batch.column(name)[row].as_py() for name in batch.schema.names}, date)
            for batch in batches
            for row in range(batch.num_rows)
        )
        more = True
        while more:
            name = f"{uuid.uuid4().hex}.warc.zst"
            count, size, more = write_file(records, files, f"{root}/{name}")
            if count:
                columns = [pa.array([f"{run}/{name}"]), pa.array([count]), pa.array([size])]
                yield pa.RecordBatch.from_arrays(columns, ["path", "records", "bytes"])

    return stage_table(rows.mapInArrow(write, FILES), "warc_files")


def frames(source: pa.NativeFile, decompressor: zstandard.ZstdDecompressor) -> Iterator[bytes]:
    """The decompressed frames of a file, read in small steps."""
    chunk = source.read(READ_BYTES)
    while chunk:
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not chunk:
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(chunk))
            chunk = frame.unused_data if frame.eof else source.read(READ_BYTES)
        yield b"".join(parts)
        chunk = chunk or source.read(READ_BYTES)


def read_file(path: str) -> Iterator[dict]:
    """Records of one archive, in order."""
    files, name = open_folder(path)
    with files.open_input_file(name) as source:
        magic, size = struct.unpack("<II", source.read(8))
        dictionary = zstandard.ZstdCompressionDict(source.read(size)) if magic == DICTIONARY_MAGIC else None
        if not dictionary:
            source.seek(0)
        for one in frames(source, zstandard.ZstdDecompressor(dict_data=dictionary)):
            head, _, rest = one.partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
            yield {
                "record_type": fields["WARC-Type"],
                "id": page_name(fields["WARC-Record-ID"]),
                "url": fields.get("WARC-Target-URI"),
                "refers_to": page_name(fields.get("WARC-Refers-To", "")),
                "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
                "payload": payload if fields["WARC-Type"] == "response" else None,
            }


def page_name(urn: str) -> str | None:
    return unquote(urn.removeprefix("<urn:page:").removesuffix(">")) or None


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Records of the files in ``archives.path``, with ids as text; payloads are checked against their digests."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [(n, pa.string()) for n in ("record_type", "id", "url", "refers_to", "payload_digest")]
            + [("payload_bytes", pa.int64()), ("payload", pa.binary())]
        )
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, size = [], 0
                for one in read_file(path):
                    if one["payload"] is not None:
                        digest = base64.b32encode(hashlib.sha1(one["payload"]).digest()).decode()
                        if digest != one["payload_digest"]:
                            raise ValueError(f"payload of page {one['id']} in {path} does not match its digest")
                        size += len(one["payload"])
                    rows.append(one if with_payload else one | {"payload": None})
                    if size > 1 << 23 or len(rows) >= 5000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.select("path").repartition(tasks, "path").mapInArrow(read, RECORDS)
