"""Token files: documents as token ids in independently compressed frames.

Documents are sorted by id and written in order, each part of the range into a
file of its own.  A frame holds whole documents; the file's index names every
document, its frame and its length.  A reader that wants one document
decompresses one frame.

All ids are 32-bit little-endian.  Every document ends with an end token.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sluice.llm.seekable import Reader, Writer
from sluice.llm.storage import create_file, new_folder, open_file, stored
from sluice.llm.tokens import vocabulary_path, word_tokenizer
from sluice.llm.words import slices
from sluice.sources.tables import read_table

END_TOKEN = 1
FRAME_IDS = 64 * 1024
NO_ID = -(1 << 63)  # stands for a null document id in a file's index

FILES = "path string, first_id long, documents long, ids long"
ROWS = "doc_id long, start long, n_tokens long, ids_crc32 long, path string, frame int"


class TokenFile:
    """Random access to the documents of one token file."""

    def __init__(self, file):
        self.reader = Reader(file)
        index = self.reader.index()
        n, = struct.unpack_from("<Q", index)
        self.doc_ids = np.frombuffer(index, "<i8", n, 8)
        self.lengths = np.frombuffer(index, "<i8", n, 8 + 8 * n)
        self.frames = np.frombuffer(index, "<i4", n, 8 + 16 * n)

    def documents(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """(doc_id, frame, ids) of every document in order, one frame at a time."""
        done, frame, content = 0, -1, b""
        for doc_id, length, number in zip(self.doc_ids.tolist(), self.lengths.tolist(), self.frames.tolist()):
            if number != frame:
                done, frame, content = 0, number, self.reader.frame(number)
            yield doc_id, frame, np.frombuffer(content, "<u4", length, 4 * done)
            done += length

    def document(self, doc_id: int) -> np.ndarray | None:
        """One document's ids, or None.  Only its frame is decompressed."""
        at = int(np.searchsorted(self.doc_ids, doc_id))
        if at == len(self.doc_ids) or self.doc_ids[at] != doc_id:
            return None
        frame = self.frames[at]
        before = self.lengths[np.searchsorted(self.frames, frame):at].sum()
        return np.frombuffer(self.reader.frame(int(frame)), "<u4", int(self.lengths[at]), 4 * int(before))


def write_documents(folder: str, documents: Iterable[tuple[int, np.ndarray]]) -> dict | None:
    """Writes documents, already in order, to a new file; None if there are none."""
    writer, path, total, index, waiting, size = None, "", 0, [], [], 0
    for doc_id, ids in documents:
        if writer is None:
            path, stream = create_file(folder, ".tokens.zst")
            writer = Writer(stream)
        if size and size + len(ids) > FRAME_IDS:
            writer.add(np.concatenate(waiting).astype("<u4").tobytes())
            waiting, size = [], 0
        index.append((doc_id, len(ids), len(writer.entries)))
        waiting.append(ids)
        size += len(ids)
        total += len(ids)
    if writer is None:
        return None
    writer.add(np.concatenate(waiting).astype("<u4").tobytes())
    columns = [np.array(c, kind).tobytes() for c, kind in zip(zip(*index), ("<i8", "<i8", "<i4"))]
    writer.close(struct.pack("<Q", len(index)) + b"".join(columns))
    return {"path": path, "first_id": index[0][0], "documents": len(index), "ids": total}


def write_tokens(documents: DataFrame, folder: str, vocabulary: str, end_token: int = END_TOKEN) -> DataFrame:
    """Writes ``documents`` (doc_id, text) to token files below ``folder``.

    Returns one row for each file: path, first_id, documents, ids.  A null text
    is an empty document; rows with equal ids stay side by side; a null id comes
    first.  Compute the result once and keep it: it names the files."""
    def write(batches):
        encoder = word_tokenizer(vocabulary)
        end = np.array([end_token], np.uint32)

        def encoded():
            for part in slices(batches):
                doc_ids = part.column("doc_id").fill_null(NO_ID).to_pylist()
                for doc_id, ids in zip(doc_ids, encoder.encode(part.column("text"))):
                    yield doc_id, np.concatenate([ids, end])
        row = write_documents(f"{folder}/files", encoded())
        if row:
            yield pa.RecordBatch.from_pylist([row])

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, FILES), folder, "list")


def read_tokens(files: DataFrame) -> DataFrame:
    """Reads all files back: each document's ids as their place among all ids,
    number and checksum.  The driver sees one row for each file."""
    spark = files.sparkSession
    rows, start = [], 0
    for r in sorted(files.collect(), key=lambda r: r["first_id"]):
        rows.append((r["path"], start))
        start += r["ids"]

    def read(batches):
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                out = []
                with open_file(path) as file:
                    for doc_id, frame, ids in TokenFile(file).documents():
                        out.append((None if doc_id == NO_ID else doc_id, start, len(ids), zlib.crc32(ids), path, frame))
                        start += len(ids)
                names = ("doc_id", "start", "n_tokens", "ids_crc32", "path", "frame")
                types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    listed = spark.createDataFrame(rows, "path string, start long").repartition(max(1, len(rows)))
    return listed.mapInArrow(read, ROWS)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens as read back from its token file."""
    documents = read_table(spark, data_dir, "documents", ("doc_id", "text"))
    return read_tokens(write_tokens(documents, new_folder(spark, "tokens"), vocabulary_path()))
