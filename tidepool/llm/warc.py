"""Web archives (WARC): writing, normalising and reading them.

Archives are often packed as one gzip stream, which can only be read from its
start. ``normalised`` inflates such a file once and writes every record as a
gzip member of its own, with a sidecar file that lists where each begins, so
that any record can be read alone.
"""

from __future__ import annotations

import base64
import hashlib
import json
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.storage import one_task_each, open_beside, open_input, open_output, save
from tidepool.session import new_run_dir

#: Payloads below this many bytes are stored again rather than referred to.
SMALLEST_REVISIT = 1000
_SAME = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LEVEL = 4


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, size: int,
           refers_to: int | None, date: str) -> bytes:
    """One archive record: a response, or a revisit of the page ``refers_to``,
    which keeps the HTTP header with the payload's size but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "about:blank")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
             f"WARC-Date: {date}", f"WARC-Target-URI: {target}",
             f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}", "Content-Type: application/http;msgtype=response"]
    if refers_to is not None:
        lines += [f"WARC-Profile: {_SAME}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head = "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""])
    return head.encode() + block + b"\r\n\r\n"


def headers(data: bytes) -> dict[str, str]:
    """Header fields of a record or an HTTP message, names in lower case."""
    fields = (line.partition(":") for line in data.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields if name}


def records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Cut a stream of uncompressed archive data into records."""
    held = bytearray()
    for chunk in chunks:
        held += chunk
        at = 0
        while (end := held.find(b"\r\n\r\n", at)) >= 0:
            size = end + 8 + int(headers(bytes(held[at:end]))["content-length"])
            if size > len(held):
                break
            yield bytes(held[at:size])
            at = size
        del held[:at]
    if held:
        raise ValueError("the archive ends within a record")


def inflated(stream) -> Iterator[bytes]:
    """The content of a gzip file, of one member or many, in chunks."""
    member = zlib.decompressobj(31)
    while data := stream.read(1 << 20):
        while data:
            yield member.decompress(data)
            data = member.unused_data
            if member.eof:
                member = zlib.decompressobj(31)


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html); returns the files.

    Of pages with equal content of at least 1000 bytes the one with the largest
    id holds it and the others refer to it. A null html counts as empty. Rows
    that repeat the largest id each hold the content. An empty table gives no
    files. Each file is one gzip stream."""
    page = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    page = page.withColumn("digest", F.sha1("html")).withColumn("size", F.octet_length("html"))
    held = (page.where(F.col("size") >= SMALLEST_REVISIT).groupBy("digest")
            .agg(F.max("page_id").alias("held_by"), F.count("*").alias("n")).where("n > 1").drop("n"))
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("held_by")), F.col("held_by"))
    rows = page.join(held, "digest", "left").select(
        "page_id", "url", F.when(refers.isNull(), F.col("html")).alias("html"), "digest", "size", refers.alias("refers_to"))

    def run(batches):
        path = None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if path is None:
                    path, stream = open_output(folder, ".warc.gz")
                    packer = zlib.compressobj(_LEVEL, wbits=31)
                page_id, url, html, digest, size, refers_to = row
                stream.write(packer.compress(record(page_id, url, (html or "").encode(), digest, size, refers_to, date)))
        if path is not None:
            stream.write(packer.flush())
            stream.close()
            yield pa.RecordBatch.from_arrays([pa.array([path])], ["file"])

    return save(rows.mapInArrow(run, "file string"), "archives")


def normalised(files: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives with a gzip member per record and a sidecar index.

    Returns the index of all files: ``file``, ``offset``, ``length`` and
    ``record_id``. The sidecar, named like the file plus ``.idx``, holds the
    same as a JSON object per line. Every file is inflated once, as a stream."""
    def run(batches):
        for batch in batches:
            for source in batch.column(0).to_pylist():
                path, out = open_output(folder, ".warc.gz")
                found, offset = [], 0
                with open_input(source) as stream:
                    for data in records(inflated(stream)):
                        packer = zlib.compressobj(_LEVEL, wbits=31)
                        member = packer.compress(data) + packer.flush()
                        out.write(member)
                        found.append((offset, len(member), headers(data[:data.find(b"\r\n\r\n")])["warc-record-id"]))
                        offset += len(member)
                out.close()
                with open_beside(path, ".idx") as sidecar:
                    sidecar.write("".join(json.dumps({"offset": o, "length": n, "record_id": i}) + "\n" for o, n, i in found).encode())
                offsets, lengths, ids = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * len(found)), pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids)],
                    ["file", "offset", "length", "record_id"])

    index = one_task_each(files.select("file")).mapInArrow(run, "file string, offset long, length long, record_id string")
    return save(index, "archive-index")


def read_records(index: DataFrame) -> DataFrame:
    """Read the records of ``index`` one by one, each from its own place.

    Returns page_id, payload_bytes, payload_digest (SHA-1 in hex), record_type
    and refers_to. A response's digest is computed anew and must match."""
    def parsed(data: bytes):
        head, _, block = data.partition(b"\r\n\r\n")
        fields = headers(head)
        http, _, payload = block[:-4].partition(b"\r\n\r\n")
        page = lambda name: int(n) if (n := fields.get(name, "").removeprefix("<urn:page:").rstrip(">")) else None
        digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
        if fields["warc-type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"record {fields['warc-record-id']} is damaged")
        return page("warc-record-id"), int(headers(http)["content-length"]), digest, fields["warc-type"], page("warc-refers-to")

    def run(batches):
        path, stream = None, None
        for batch in batches:
            rows = []
            for file, offset, length in zip(*(batch.column(c).to_pylist() for c in range(3))):
                if file != path:
                    path, stream = file, open_input(file)
                rows.append(parsed(zlib.decompress(stream.read_at(length, offset), 31)))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()))],
                ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    files = max(1, index.select("file").distinct().count())
    return (index.select("file", "offset", "length").repartition(files, "file").sortWithinPartitions("file", "offset")
            .mapInArrow(run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"))


def archived(pages: DataFrame) -> DataFrame:
    """Archive ``pages``, normalise the archives and read every record back."""
    folder = new_run_dir(pages.sparkSession, "archives")
    return read_records(normalised(write_archives(pages, folder), folder))
