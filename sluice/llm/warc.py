"""Web archives in seekable Zstandard bundles.

Pages become WARC 1.1 records.  A page whose payload equals that of another page
is a short revisit record that names the page holding the payload.  Records are
grouped into independent frames with a seek table at the end of each bundle; its
index maps every record to its frame and its offset there, so one record can be
read without decompressing the rest.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.seekable import Reader, Writer
from sluice.llm.storage import create_file, new_folder, open_file, stored
from sluice.llm.words import slices
from sluice.sources.tables import read_table

MIN_SHARED_BYTES = 1000
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 30  # of records, before compression

RECORD_ID = "<urn:page:{}>"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

BUNDLES = "path string, records long"
ROWS = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
        "url string, path string, frame int, offset long")


def with_originals(pages: DataFrame) -> DataFrame:
    """Adds ``payload``, ``payload_digest`` and ``refers_to``.

    Of pages with the same payload of at least 1000 bytes, the one with the
    largest page_id keeps it.  A null html is an empty payload.  The pages that
    share a payload are counted before the shuffle, and only payloads found
    twice are joined, so one page copied everywhere costs little."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    own = pages.select("page_id", "url", payload.alias("payload")).withColumn("payload_digest", F.sha1("payload"))
    shared = (own.where(F.octet_length("payload") >= MIN_SHARED_BYTES).groupBy("payload_digest")
              .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    refers = F.when(F.col("original") != F.col("page_id"), F.col("original"))
    return own.join(shared, "payload_digest", "left").select(
        "page_id", "url", F.octet_length("payload").cast("long").alias("payload_bytes"), "payload_digest",
        refers.alias("refers_to"), F.when(refers.isNull(), F.col("payload")).alias("payload"))


def record(page_id: int | None, url: str | None, digest: str, size: int, refers_to: int | None,
           payload: bytes | None) -> bytes:
    """One WARC record.  Control characters, blanks and characters beyond ASCII
    in the url are percent-encoded; a null url leaves its header out."""
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", RECORD_ID.format("" if page_id is None else page_id)),
              ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()),
              ("WARC-Date", "1970-01-01T00:00:00Z"), ("Content-Type", "application/http; msgtype=response")]
    if url is not None:
        escaped = re.sub(rb"[^!-~]", lambda c: b"%%%02X" % c[0][0], url.encode()).decode()
        fields.append(("WARC-Target-URI", escaped))
    if refers_to is not None:
        fields += [("WARC-Refers-To", RECORD_ID.format(refers_to)), ("WARC-Profile", PROFILE)]
    block = HTTP_HEAD % size + (payload or b"")
    fields.append(("Content-Length", len(block)))
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n").encode() + block + b"\r\n\r\n"


def parse(content: bytes, at: int = 0) -> tuple[dict[str, str], dict[str, str], memoryview, int]:
    """The record at an offset: its headers, its HTTP headers, its payload and where the next begins."""
    def heads(start: int) -> tuple[dict[str, str], int]:
        end = content.index(b"\r\n\r\n", start)
        lines = content[start:end].decode().split("\r\n")[1:]
        return dict(line.split(": ", 1) for line in lines), end + 4

    head, body = heads(at)
    http, payload = heads(body)
    end = body + int(head["Content-Length"])
    return head, http, memoryview(content)[payload:end], end + 4


def page_of(record_id: str) -> int | None:
    number = record_id.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


class Bundle:
    """Random access to the records of one bundle."""

    def __init__(self, file):
        self.reader = Reader(file)
        index = self.reader.index()
        n = len(index) // 20
        self.page_ids = np.frombuffer(index, "<i8", n)
        self.frames = np.frombuffer(index, "<i4", n, 8 * n)
        self.offsets = np.frombuffer(index, "<i8", n, 12 * n)

    def page(self, page_id: int):
        """The record of one page, or None.  Only its frame is decompressed."""
        found = np.flatnonzero(self.page_ids == page_id)
        return parse(self.reader.frame(int(self.frames[found[0]])), int(self.offsets[found[0]])) if len(found) else None

    def records(self) -> Iterator[tuple[int, int, dict[str, str], dict[str, str], memoryview]]:
        """(frame, offset, headers, HTTP headers, payload) of every record."""
        for number in range(len(self.reader)):
            content, at = self.reader.frame(number), 0
            while at < len(content):
                head, http, payload, end = parse(content, at)
                yield number, at, head, http, payload
                at = end


def write_bundles(pages: DataFrame, folder: str) -> DataFrame:
    """Writes ``pages`` (page_id, url, html) to bundles below ``folder`` and
    returns one row for each bundle."""
    def write(batches):
        writer, path, index, frame, held, total = None, "", [], [], 0, 0

        def finish():
            if frame:
                writer.add(b"".join(frame))
            columns = [np.array(c, kind).tobytes() for c, kind in zip(zip(*index), ("<i8", "<i4", "<i8"))]
            writer.close(b"".join(columns))
            return pa.RecordBatch.from_pylist([{"path": path, "records": len(index)}])

        for part in slices(batches, "payload"):
            for row in part.to_pylist():
                if writer is None:
                    path, stream = create_file(f"{folder}/bundles", ".warc.zst")
                    writer, index, frame, held, total = Writer(stream), [], [], 0, 0
                one = record(row["page_id"], row["url"], row["payload_digest"], row["payload_bytes"],
                             row["refers_to"], row["payload"])
                if held and held + len(one) > FRAME_BYTES:
                    writer.add(b"".join(frame))
                    frame, held = [], 0
                index.append((-1 if row["page_id"] is None else row["page_id"], len(writer.entries), held))
                frame.append(one)
                held += len(one)
                total += len(one)
                if total >= BUNDLE_BYTES:
                    yield finish()
                    writer = None
        if writer is not None:
            yield finish()

    return stored(with_originals(pages).mapInArrow(write, BUNDLES), folder, "list")


def read_bundles(bundles: DataFrame) -> DataFrame:
    """Every record of the listed bundles.  Digests of payloads that are there
    are computed anew; a revisit has those of the payload it refers to."""
    def read(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows = []
                with open_file(path) as file:
                    for frame, offset, head, http, payload in Bundle(file).records():
                        revisit = head["WARC-Type"] == "revisit"
                        told = base64.b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                        rows.append((
                            page_of(head["WARC-Record-ID"]), int(http["Content-Length"]) if revisit else len(payload),
                            told if revisit else hashlib.sha1(payload).hexdigest(), head["WARC-Type"],
                            page_of(head["WARC-Refers-To"]) if revisit else None, head.get("WARC-Target-URI"),
                            path, frame, offset))
                types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(),
                         pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 [c.split()[0] for c in ROWS.split(", ")])

    count = bundles.count()
    return bundles.select("path").repartition(max(1, count)).mapInArrow(read, ROWS)


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from the archives it was written to."""
    pages = read_table(spark, data_dir, "pages", ("page_id", "url", "html"))
    return read_bundles(write_bundles(pages, new_folder(spark, "archive")))
