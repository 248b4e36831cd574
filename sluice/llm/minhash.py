"""Near copies found by b-bit MinHash signatures, confirmed on full sets.

A document's set holds its distinct word n-grams.  Of each of 192 hash functions
over that set only the smallest value matters: two sets agree on it as often as
they are similar.  Six minima at a time make a band, and sets that agree on a
whole band are candidates.  What is kept of each minimum are its two lowest bits,
all sets' bits packed into six 64-bit numbers.  Bit counts over two signatures
give the share of equal bit pairs; a quarter of unequal minima agree by chance,
and with that taken off the share estimates the similarity.  Candidates whose
estimate comes near the threshold are compared on their full sets.

Only groups are asked for, so sets that are connected already need no further
comparison.  Every band's sets are first compared with their centre, the set that
shares most bands with most others; after that, only with sets of other groups.
Where a band is crowded, say by a thousand texts that all differ a little too much
from one original, two of them must also share one of their rare n-grams.
Documents with equal sets count as one, so copies cost nothing.

At 85 % similarity, two sets share no band once in 3.7 million cases.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.linking import (Comparison, centre_pairs, crossing_pairs, distinct_sets, first_shared, group_ids,
                                grouped, linking, lists, set_source, sets_again, with_components)
from sluice.llm.storage import new_folder, stored
from sluice.llm.words import mix, slices
from sluice.sources.tables import read_table

BANDS = 32
ROWS = 6
MINIMA = BANDS * ROWS
# Two bits of each minimum, as two planes of 64-bit numbers.
PLANE = MINIMA // 64
SLICE_BYTES = 4_000_000
# An estimate may lie so many standard deviations below the threshold.
DEVIATIONS = 5
# A band with more sets than this is a crowd.
CROWD = 32

SIGNED = "doc_id long, text_key long, set_id long, n long, signature array<long>, bands array<long>"


def hash_functions() -> tuple[np.ndarray, np.ndarray]:
    """An offset and an odd factor for each hash function."""
    seeds = mix(np.arange(1, 2 * MINIMA + 1, dtype=np.uint64))
    return seeds[:MINIMA], seeds[MINIMA:] | np.uint64(1)


def minima(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function (rows) over each set (columns)."""
    found = np.empty((MINIMA, len(starts)), np.uint64)
    work = np.empty_like(hashes)
    for row, offset, factor in zip(found, *hash_functions()):
        np.bitwise_xor(hashes, offset, out=work)
        np.multiply(work, factor, out=work)
        np.minimum.reduceat(work, starts, out=row)
    return found >> np.uint64(32)


def band_keys(found: np.ndarray) -> np.ndarray:
    """One 64-bit key for each set (rows) and band (columns)."""
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64)[:, None], (BANDS, found.shape[1]))
    for row in range(ROWS):
        keys = mix(keys ^ found[row::ROWS]) + np.uint64(row)
    return keys.T


def signatures(found: np.ndarray) -> np.ndarray:
    """The two lowest bits of all minima of each set (rows), packed."""
    planes = [np.packbits((found >> np.uint64(bit) & np.uint64(1)).astype(bool), axis=0, bitorder="little")
              for bit in (0, 1)]
    return np.ascontiguousarray(np.concatenate(planes).T).view(np.int64)


def signed_sets(documents: DataFrame, words: int) -> DataFrame:
    """Every document's set: identity, size, signature and band keys; null signatures
    where there are no words."""
    def sign(batches):
        for part in slices(batches, max_bytes=SLICE_BYTES):
            hashes, _, n, identity = distinct_sets(part.column("text"), words)
            full = n > 0
            found = minima(hashes, (np.cumsum(n) - n)[full]) if full.any() else np.empty((MINIMA, 0), np.uint64)
            packed, keys = signatures(found), band_keys(found)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_key"), pa.array(identity), pa.array(n.astype(np.int64)),
                 lists(packed.ravel(), full * 2 * PLANE), lists(keys.ravel().view(np.int64), full * BANDS)],
                ["doc_id", "text_key", "set_id", "n", "signature", "bands"])
    return documents.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(sign, SIGNED)


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity of two sets by their signatures, corrected for chance agreement."""
    unequal = [F.bit_count(a[i].bitwiseXOR(b[i]).bitwiseOR(a[PLANE + i].bitwiseXOR(b[PLANE + i]))) for i in range(PLANE)]
    return 1 - reduce(Column.__add__, unequal) / (0.75 * MINIMA)


def least_estimate(percent: int) -> float:
    """The smallest estimate at which two sets may still be ``percent`` similar."""
    equal = 0.25 + 0.75 * percent / 100
    return percent / 100 - DEVIATIONS * math.sqrt(equal * (1 - equal) / MINIMA) / 0.75


def rare_first(grams: DataFrame, percent: int) -> DataFrame:
    """(gram, set_id, n, at) for the first n-grams of each set that others have, too.

    ``at`` is an n-gram's place in its set, in order of how many sets have it.  Linked
    sets share one of the n-grams listed here."""
    listed = grams.select("set_id", F.size("grams").alias("n"), F.explode("grams").alias("gram"))
    common = listed.groupBy("gram").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    own = Window.partitionBy("set_id")
    place = F.col("n") - F.count(F.lit(1)).over(own) + F.row_number().over(own.orderBy("sets", "gram")) - 1
    return (listed.join(common, "gram").withColumn("at", place).drop("sets")
            .where(100 * (F.col("n") - F.col("at")) >= percent * F.col("n")))


def linked_sets(sets: DataFrame, documents: DataFrame, words: int, percent: int, folder: str) -> DataFrame:
    """(set_id, component) for every set with a link."""
    bands = sets.select("set_id", F.explode("bands").alias("band"))
    common = bands.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = stored(bands.join(common, "band"), folder, "shared")
    reach = shared.groupBy("set_id").agg(F.sum("size").alias("reach"))
    described = reach.join(sets.select("set_id", "n", "signature"), "set_id")
    members = stored(shared.join(described, "set_id"), folder, "members")

    def near(x: str, y: str) -> Column:
        return (linking(F.least(f"{x}.n", f"{y}.n"), F.col(f"{x}.n"), F.col(f"{y}.n"), percent)
                & (estimated_similarity(F.col(f"{x}.signature"), F.col(f"{y}.signature")) >= least_estimate(percent)))

    compared = Comparison(sets, documents, words, percent, folder)

    links = compared(centre_pairs(members, "band", F.struct("reach", "set_id", "n", "signature"), near), "centre")
    own = with_components(members, links)
    few = F.col("size") <= CROWD
    links = stored(links.unionByName(compared(
        crossing_pairs(own.where(few), "band", near, folder, "few"), "others")), folder, "links")

    # In a crowd, two sets must also share one of their rare n-grams.
    crowd = with_components(members.where(~few), links)
    groups = crowd.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    left = stored(crowd.join(groups.where("low != high"), "band").select("set_id").distinct(), folder, "left")
    grams = rare_first(sets_again(left, sets, documents, words, folder, "crowd"), percent)
    rare = with_components(grams.join(sets.select("set_id", "signature"), "set_id"), links)
    more = compared(crossing_pairs(rare, "gram", lambda x, y: first_shared(x, y, percent) & near(x, y), folder, "rare"), "crowded")
    return grouped(links.unionByName(more))


def near_copies(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document.

    Documents are linked when their sets of ``words``-word n-grams are at least
    ``percent`` similar; a text with fewer words has one n-gram, its whole sequence.
    ``component_id`` is the smallest id reachable over links, the document's own
    included, and ``kept`` marks the documents that carry it.  Null texts and texts
    without words have no n-grams and no links.  Repeated ids are separate documents;
    a null id never names a group unless all of its ids are null."""
    folder = new_folder(documents.sparkSession, "near-copies")
    signed = stored(signed_sets(documents, words), folder, "documents")
    # Equal sets have equal signatures, so only one is kept.
    sets = stored(signed.where("n > 0").groupBy("set_id").agg(
        set_source(), F.first("n").alias("n"), F.first("signature").alias("signature"), F.first("bands").alias("bands")),
        folder, "sets")
    found = group_ids(signed, sets, linked_sets(sets, documents, words, percent, folder))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of stored documents with at least 85 % common 5-word n-grams."""
    return near_copies(read_table(spark, data_dir, "documents", ("doc_id", "text")), 5, 85)
