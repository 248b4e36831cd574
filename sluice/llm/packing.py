"""Packing documents into training sequences of fixed capacity.

How documents combine is decided on the histogram of their lengths, which has
one row for each length up to the capacity, however many documents there are:

1. Patterns of one to three lengths that fill a sequence exactly are listed.
2. Non-negative least squares finds how often each pattern should be used so
   that together they reproduce the histogram; the counts are rounded down.
3. What is left is packed by best fit, longest first, again by length: a
   combination is repeated as often as its lengths allow.

Spark then numbers the pieces of each length, and a piece's number decides its
sequence and its place there.  Only documents longer than a sequence are cut.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.storage import new_folder, stored
from sluice.llm.tokens import vocabulary_path, word_tokenizer
from sluice.llm.words import slices
from sluice.operators.sequence import number_within_key
from sluice.sources.tables import read_table

CAPACITY = 2048
END_TOKEN = 0

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACES = f"{PIECES}, sequence_id long, offset long"

Pattern = tuple[tuple[int, int], ...]  # (length, how many) in order of place


def token_pieces(documents: DataFrame, vocabulary: str, capacity: int = CAPACITY,
                 end_token: int = END_TOKEN) -> DataFrame:
    """Each document's ids with an end token, cut only where they exceed
    ``capacity``: one row for each piece.  A null text is an empty document."""
    def cut(batches):
        encoder = word_tokenizer(vocabulary)
        end = np.array([end_token], np.uint32)
        for part in slices(batches):
            rows = []
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(part.column("text"))):
                ids = np.concatenate([ids, end])
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    own = ids[start:start + capacity]
                    rows.append((doc_id, piece, start, len(own), zlib.crc32(own.astype("<u4"))))
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])
    return documents.select("doc_id", "text").mapInArrow(cut, PIECES)


def exact_patterns(lengths: set[int], capacity: int) -> np.ndarray:
    """Patterns of one, two or three present lengths that add up to the capacity,
    zero-padded to three.  What the longest leaves is filled by one length, or
    split in two: evenly and at each further quarter, eighth and sixteenth."""
    found = set()
    for a in lengths:
        rest = capacity - a
        splits = {0, *(rest * part // 16 for part in range(1, 9))}
        found.update(tuple(sorted((a, rest - b, b))) for b in splits
                     if (rest - b == 0 or rest - b in lengths) and (b == 0 or b in lengths))
    return np.array(sorted(found), np.int64).reshape(-1, 3)


def non_negative_fit(patterns: np.ndarray, histogram: np.ndarray, rounds: int = 3000) -> np.ndarray:
    """How often to use each pattern: x >= 0 that minimizes the squared distance
    between the lengths used and the histogram, by multiplicative updates."""
    size = len(histogram)
    weight = (patterns > 0).astype(float)

    def used(x):
        return np.bincount(patterns.ravel(), (weight * x[:, None]).ravel(), size)

    def seen(y):
        return (weight * y[patterns]).sum(1)

    wanted = seen(histogram)
    x = np.ones(len(patterns))
    for _ in range(rounds):
        x *= wanted / np.maximum(seen(used(x)), 1e-12)
    return x


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[Pattern, int]]:
    """Packs all remaining lengths: each sequence takes the longest, then again
    and again the longest that still fits, and is repeated while it can be."""
    plan = []
    present = np.flatnonzero(counts)
    while len(present):
        pattern, room, fitting = [], capacity, present
        while len(fitting):
            length = int(fitting[-1])
            many = min(int(counts[length]), room // length)
            pattern.append((length, many))
            room -= many * length
            fitting = fitting[:-1]
            fitting = fitting[:np.searchsorted(fitting, room, "right")]
        repeats = min(int(counts[length]) // many for length, many in pattern)
        for length, many in pattern:
            counts[length] -= repeats * many
        plan.append((tuple(pattern), repeats))
        present = present[counts[present] > 0]
    return plan


def packing_plan(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[Pattern, int]]:
    """Patterns and how many sequences follow each, using every piece once."""
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        counts[length] = n
    plan = []
    patterns = exact_patterns(set(histogram), capacity)
    if len(patterns):
        repeats = non_negative_fit(patterns, counts.astype(float))
        for k in np.argsort(-repeats, kind="stable"):
            needed: dict[int, int] = defaultdict(int)
            for length in patterns[k][::-1]:
                needed[int(length)] += length > 0
            pattern = tuple((length, int(many)) for length, many in needed.items() if many)
            times = min(int(repeats[k]), *(int(counts[length]) // many for length, many in pattern))
            if times:
                plan.append((pattern, times))
                for length, many in pattern:
                    counts[length] -= times * many
    return plan + best_fit(counts, capacity)


def plan_table(plan: list[tuple[Pattern, int]]) -> np.ndarray:
    """One row for each length of each pattern, ordered by length and number:
    (length, first number, first sequence, how many in a sequence, offset)."""
    rows, taken, sequence = [], defaultdict(int), 0
    for pattern, repeats in plan:
        offset = 0
        for length, many in pattern:
            rows.append((length, taken[length], sequence, many, offset))
            taken[length] += many * repeats
            offset += many * length
        sequence += repeats
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds each piece's sequence and its offset there.

    ``pieces`` is read several times and should be a stored table.  Any order
    and any repeated rows are allowed; no rows give no sequences."""
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    table = plan_table(packing_plan(histogram, capacity))
    keys = [(int(length) << 44) + int(first) for length, first in table[:, :2]]

    def place(batches):
        starts = np.array(keys, np.int64)
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy() - 1
            row = table[np.searchsorted(starts, (length << 44) + number, "right") - 1]
            step = number - row[:, 1]
            kept = batch.drop_columns(["number"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(row[:, 2] + step // row[:, 3]), pa.array(row[:, 4] + step % row[:, 3] * length)],
                [*kept.schema.names, "sequence_id", "offset"])

    numbered = number_within_key(pieces, "length", ["doc_id", "piece"], "number")
    return numbered.select(*pieces.columns, "number").mapInArrow(place, PLACES)


def packed_documents(documents: DataFrame, vocabulary: str) -> DataFrame:
    """The sequence and offset of every piece of ``documents`` (doc_id, text)."""
    folder = new_folder(documents.sparkSession, "packing")
    return packed(stored(token_pieces(documents, vocabulary), folder, "pieces"))


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document of the stored table lies in the training sequences."""
    return packed_documents(read_table(spark, data_dir, "documents", ("doc_id", "text")), vocabulary_path())
