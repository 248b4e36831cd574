"""Drawing the documents that look most like a target collection.

Words are hashed into a fixed number of buckets.  How much more frequent a bucket
is in the target than in the corpus gives the bucket's gain, a log ratio with one
pseudo-count for each bucket.  A document's weight is the mean gain of its words.
Adding Gumbel noise to the weights and taking the highest sums draws documents
without replacement, each with odds that follow its weight.  The noise is a hash
of seed and document id, so a draw can be repeated.

A bucket is a word's CRC-32.  Checksums are taken of each distinct word of a batch:
words of equal length form a matrix of bytes, all checksums take one column of it
at a time, and the buckets are scattered back to where the words stand.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.storage import new_folder, stored
from sluice.llm.words import slices, split_words
from sluice.operators.sequence import number_within_key
from sluice.sources.tables import read_table

BUCKETS = 10_000
SEED = 2024
MIN_WORDS = 20
PERCENT = 10
# Words beyond this many bytes are too rare to share a matrix.
MATRIX_BYTES = 256


def crc_table() -> np.ndarray:
    """The CRC-32 of each byte value, without the final inversion."""
    values = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        values = np.where(values & 1, (values >> 1) ^ np.uint32(0xEDB88320), values >> 1).astype(np.uint32)
    return values


TABLE = crc_table()


def checksums(words: pa.Array) -> np.ndarray:
    """The CRC-32 of every word's UTF-8 bytes."""
    lengths = pa.compute.binary_length(words).to_numpy()
    data = np.frombuffer(words.buffers()[2], np.uint8) if lengths.sum() else np.empty(0, np.uint8)
    wide = np.int64 if pa.types.is_large_string(words.type) else np.int32
    starts = np.frombuffer(words.buffers()[1], wide)[words.offset:words.offset + len(words)].astype(np.int64)
    found = np.zeros(len(words), np.uint32)
    order = np.argsort(lengths, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        length = int(lengths[own[0]]) if len(own) else 0
        if length > MATRIX_BYTES:
            found[own] = [zlib.crc32(data[i:i + length]) for i in starts[own].tolist()]
            continue
        matrix = data[starts[own] + np.arange(length)[:, None]]
        crc = np.full(len(own), 0xFFFFFFFF, np.uint32)
        for column in matrix:
            crc = TABLE[(crc ^ column) & 255] ^ (crc >> 8)
        found[own] = ~crc
    return found


def plain_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Runs of digits, letters and characters beyond ASCII, A-Z as a-z, and where
    each text's words start (one more entry than texts)."""
    texts = pa.compute.fill_null(texts, "")
    byte = np.arange(256)
    kept = (byte >= 128) | (byte >= 48) & (byte < 58) | (byte >= 65) & (byte < 91) | (byte >= 97) & (byte < 123)
    blanked = np.where(kept, byte, 32).astype(np.uint8)
    data = texts.buffers()[2]
    if data is None:
        return split_words(texts)
    # ASCII characters are one byte each, so all texts keep their places.
    changed = pa.py_buffer(blanked[np.frombuffer(data, np.uint8)])
    return split_words(pa.Array.from_buffers(texts.type, len(texts), [None, texts.buffers()[1], changed],
                                             offset=texts.offset), lower=True)


def word_buckets(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word, and where each text's words start."""
    words, bounds = plain_words(texts)
    coded = words.dictionary_encode()
    return (checksums(coded.dictionary) % np.uint32(buckets)).astype(np.int64)[coded.indices.to_numpy()], bounds


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many words of a column ``text`` fall into each bucket.  Every task sends
    one number for each bucket at most; the driver gets their sums."""
    def count(batches):
        total = np.zeros(buckets, np.int64)
        for part in slices(batches):
            total += np.bincount(word_buckets(part.column("text"), buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    sums = (texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
            .toPandas())
    counts = np.zeros(buckets, np.int64)
    counts[sums["bucket"]] = sums["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's shares, rounded down."""
    n, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (all_corpus + n) / ((s + 1.0) * (all_target + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weighed(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """(doc_id, n_features, weight): each document's words and their mean gain, rounded down."""
    sent = documents.sparkSession.sparkContext.broadcast(gains)  # one number a bucket

    def weigh(batches):
        for part in slices(batches):
            buckets, bounds = word_buckets(part.column("text"), len(sent.value))
            sums = np.concatenate([[0], np.cumsum(sent.value[buckets])])
            n = np.diff(bounds)
            weight = np.diff(sums[bounds]) // np.maximum(n, 1)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n), pa.array(weight)],
                                             ["doc_id", "n_features", "weight"])
    return documents.select("doc_id", "text").mapInArrow(weigh, "doc_id long, n_features long, weight long")


def noise(seed: int) -> Column:
    """A thousandfold Gumbel draw, rounded down, from a hash of seed and document id."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    even = (F.conv(F.substring(drawn, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(even)))


def resampled(documents: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
              seed: int = SEED, buckets: int = BUCKETS) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every document.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred are
    drawn: those with the highest scores, ranked from 1, ties to the smaller id.  All
    others have no rank.  A text that is null or has no words weighs 0.  Null ids come
    first among ties and draw alike; repeated ids draw alike, too."""
    gains = bucket_gains(bucket_counts(documents, buckets), bucket_counts(target, buckets))
    scored = stored(weighed(documents, gains).withColumn("score", F.col("weight") + noise(seed)),
                    new_folder(documents.sparkSession, "resampling"), "scores")
    able = F.col("n_features") >= min_words
    drawn = scored.where(able).count() * percent // 100
    # Documents that are too short follow in an order of their own, so all rows are sorted once.
    numbered = number_within_key(scored.select("*", (~able).cast("int").alias("short"), (-F.col("score")).alias("lowest")),
                                 "short", ["lowest", "doc_id"], "place")
    return numbered.select("doc_id", "n_features", "weight", "score",
                           F.when(able & (F.col("place") <= drawn), F.col("place")).alias("rank"))


def document_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tenth of the stored documents that look most like the benchmark texts."""
    return resampled(read_table(spark, data_dir, "documents", ("doc_id", "text")),
                     read_table(spark, data_dir, "benchmark", ("text",)))
