"""Exact similarity join of documents on word n-grams, and the groups it links.

Two documents are linked when the Jaccard similarity of their sets of word
n-grams reaches a threshold.  Sets are put into one global order, rare n-grams
first.  Linked sets then share an n-gram within a short prefix, so only prefixes
are joined.  Candidates must pass filters on their sizes, on where the first shared
n-gram lies in both sets, and on whether each of many hash ranges holds an odd number
of n-grams in both sets.  What remains is compared in full, once for each pair.

How rare an n-gram is need only be estimated, as long as all sets agree.  The
frequencies of its words say how often it should occur by chance, whatever the
size of the corpus; a sketch of n-gram counts tells those that occur far more often,
such as the n-grams of a common notice.

Unrelated texts share some n-grams by chance, the more the larger the corpus.  The
n-grams of a fixed part of all hashes are therefore counted exactly, and those that a
set shares with no other come first in the order.  They fill the whole prefix of a set
without near copies, which then is compared with nothing.

A set that still shares an n-gram of its prefix may do so by chance, or be one of
many versions of one text.  A further part of all hashes shows most of the former.  The
full sets of what is left are taken again, their n-grams counted exactly, and their
prefixes made anew in the order of these counts.  All that a set shares with no other
of them then comes first, which tells most versions apart before any pair is made.

Every n-gram's sets are first compared with their centre, the one with the fewest
rarer n-grams, and then only with sets of other groups.  A thousand near copies
thus cost about a thousand comparisons, not half a million.  Documents with equal
sets count as one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.linking import (SLICE_BYTES, Comparison, centre_pairs, chosen_sets, crossing_pairs, distinct_sets,
                                first_shared, group_ids, grouped, linking, lists, ngram_sets, set_source, sets_again,
                                with_components)
from sluice.llm.storage import new_folder, stored
from sluice.llm.words import slices
from sluice.sources.tables import read_table

# The frequency sketch: 2**22 counters in so many parts, half for words and half for n-grams.
BITS = 22
PARTS = 16
HALF = 1 << BITS - 1
# Of 100 hashes, how many more are counted for the sets that share n-grams of their prefixes.
MORE_PERCENT = 25
# Bits of a set's parity map, 64 in a number.
PARITY_BITS = 1024

SETS = "doc_id long, text_key long, set_id long, n long, parity array<long>, prefix array<long>"


def counters(hashes: np.ndarray, half: int) -> np.ndarray:
    """The counter of each word (half 0) or n-gram (half 1)."""
    return (hashes >> np.uint64(65 - BITS)).astype(np.int32) + half * HALF


class Rarity:
    """Estimates how often an n-gram occurs, in eighths of a power of two."""

    def __init__(self, counts: np.ndarray):
        words, grams = counts[:HALF].astype(np.float32), counts[HALF:]
        self.share = np.log2((words + 0.5) / (words.sum() + 1)).astype(np.float16)
        self.total = float(np.log2(words.sum() + 1))
        # What a counter holds beyond twice its fair part is one frequent n-gram's.
        beyond = np.maximum(grams - 2 * grams.mean(), 0)
        self.frequent = np.minimum(8 * np.log2(beyond + 1), 255).astype(np.uint8)

    def __call__(self, grams: np.ndarray, words: np.ndarray, first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        shares = np.concatenate([[0], np.cumsum(np.round(16 * self.share[counters(words, 0)].astype(np.float64)))])
        # Sums of whole numbers: the same for an n-gram wherever it stands.
        chance = (shares[first + lengths] - shares[first]) / 2 + np.round(8 * self.total)
        return np.maximum(np.clip(np.floor(chance), 0, 255).astype(np.uint8), self.frequent[counters(grams, 0)])


def frequency_sketch(documents: DataFrame, words: int) -> np.ndarray:
    """How often words and n-grams of each hash range occur in all documents, as eight
    times the binary logarithm.

    A fixed number of counters, so it is small whatever the corpus.  It only decides
    the order of n-grams: with a worse order, some more candidates are compared."""
    width = (1 << BITS) // PARTS

    def count(batches):
        total = np.zeros(1 << BITS, np.uint32)
        for part in slices(batches, max_bytes=SLICE_BYTES):
            grams, _, hashes, *_ = ngram_sets(part.column("text"), words)
            for half, found in enumerate((hashes, grams)):
                own, n = np.unique(counters(found, half), return_counts=True)
                total[own] += n.astype(np.uint32)
        levels = np.minimum(8 * np.log2(total + 1.0), 255).astype(np.uint8)
        for part in range(PARTS):
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()),
                                              "levels": pa.array([levels[part * width:(part + 1) * width].tobytes()])})

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, levels in zip(batch.column("part").to_pylist(), batch.column("levels").to_pylist()):
                sums[part] = sums.get(part, 0) + np.exp2(np.frombuffer(levels, np.uint8) / 8) - 1
        for part, own in sums.items():
            level = np.minimum(8 * np.log2(own + 1), 255).astype(np.uint8)
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "levels": pa.array([level.tobytes()])})

    schema = "part int, levels binary"
    rows = (documents.select("text").mapInArrow(count, schema).repartition(PARTS, "part").mapInArrow(add, schema)
            .collect())
    sketch = np.zeros(1 << BITS, np.uint8)
    for r in rows:
        sketch[r["part"] * width:(r["part"] + 1) * width] = np.frombuffer(r["levels"], np.uint8)
    return sketch


def counted_percent(percent: int) -> int:
    """How many of 100 hashes are counted exactly: somewhat more than a prefix holds."""
    return min(110 - percent, 100)


def prefix_sets(documents: DataFrame, words: int, percent: int, sketch) -> DataFrame:
    """One row for each document: the identity and size of its set, which hash
    ranges hold an odd number of its n-grams, and its n-grams that may be in its prefix:
    all counted ones, then others as far as the prefix reaches, rare ones first."""
    def describe(batches):
        rarity = Rarity(np.exp2(sketch.value.astype(np.float32) / 8) - 1)
        for part in slices(batches, max_bytes=SLICE_BYTES):
            hashes, owner, n, identity = distinct_sets(part.column("text"), words, rarity)
            bit = hashes & np.uint64(PARITY_BITS - 1)
            parity = np.zeros(part.num_rows * PARITY_BITS // 64, np.uint64)
            np.bitwise_xor.at(parity, owner * (PARITY_BITS // 64) + (bit >> np.uint64(6)).astype(np.int64),
                              np.uint64(1) << (bit & np.uint64(63)))
            lengths = np.where(n > 0, n - (n * percent + 99) // 100 + 1, 0)
            counted = hashes.view(np.int64) % 100 < counted_percent(percent)
            order = np.argsort(owner * 2 + ~counted, kind="stable")  # owners stay in order
            hashes, counted = hashes[order], counted[order]
            at = np.arange(len(hashes)) - (np.cumsum(n) - n)[owner]
            kept = counted | (at < lengths[owner])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_key"), pa.array(identity), pa.array(n.astype(np.int64)),
                 lists(parity.view(np.int64), np.full(part.num_rows, PARITY_BITS // 64)),
                 lists(hashes[kept].view(np.int64), np.bincount(owner[kept], minlength=part.num_rows))],
                ["doc_id", "text_key", "set_id", "n", "parity", "prefix"])
    return documents.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(describe, SETS)


def prefix_length(percent: int) -> Column:
    """How many n-grams of a set of ``n`` hold one of every set linked with it."""
    return F.col("n") - F.floor((F.col("n") * percent + 99) / 100) + 1


def prefix_members(described: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(set_id, n, alone, at, gram) for every n-gram in a set's prefix that other sets may share.

    ``at`` is its place in the set's order: first the ``alone`` counted n-grams of no
    other set, then the other counted ones, then the rest."""
    counted = F.pmod("gram", F.lit(100)) < counted_percent(percent)
    prefix = prefix_length(percent)
    # Both uses of the counts have the same plan below them, so they are made once.
    found = (described.where("n > 0").select("set_id", F.explode("prefix").alias("gram")).where("gram is not null")
             .groupBy("gram").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")))
    alone = found.where("low = high").groupBy(F.col("low").alias("set_id")).agg(F.count_if(counted).alias("alone"))
    open_sets = sets.select("set_id", "n").join(alone, "set_id", "left").withColumn(
        "alone", F.coalesce("alone", F.lit(0))).where(F.col("alone") < prefix).drop("n")
    rows = (described.where("n > 0").select("set_id", "n", "prefix").join(open_sets, "set_id").dropDuplicates(["set_id"])
            .select("set_id", "n", "alone", F.posexplode("prefix").alias("place", "gram")))
    shared = rows.join(found.where("low != high").select("gram"), "gram")
    earlier = F.row_number().over(Window.partitionBy("set_id").orderBy("place")) - 1
    at = F.when(counted, F.col("alone") + earlier).otherwise(F.col("place"))
    return shared.withColumn("at", at).where(F.col("at") < prefix).select("set_id", "n", "alone", "at", "gram")


def still_open(sharing: DataFrame, grams: DataFrame, percent: int) -> DataFrame:
    """The set_id of the ``sharing`` sets (set_id, n, alone) that may be linked, as far as
    another part of the hashes tells: n-grams that no other of them has add to ``alone``."""
    first = counted_percent(percent)
    found = (grams.select("set_id", F.explode("grams").alias("gram"))
             .where(F.pmod("gram", F.lit(100)).between(first, first + MORE_PERCENT - 1))
             .groupBy("gram").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")))
    more = found.where("low = high").groupBy(F.col("low").alias("set_id")).agg(F.count(F.lit(1)).alias("more"))
    return sharing.join(more, "set_id", "left").where(
        F.col("alone") + F.coalesce("more", F.lit(0)) < prefix_length(percent)).select("set_id")


def exact_members(grams: DataFrame, percent: int) -> DataFrame:
    """(set_id, n, at, gram) for the n-grams in the prefixes of full sets, as
    :func:`prefix_members` gives them, in the order of how many of these sets have each."""
    rows = grams.select("set_id", F.size("grams").alias("n"), F.explode("grams").alias("gram"))
    counts = rows.groupBy("gram").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    own = Window.partitionBy("set_id")
    alone = F.col("n") - F.count(F.lit(1)).over(own)
    at = alone + F.row_number().over(own.orderBy("sets", "gram")) - 1
    return rows.join(counts, "gram").withColumn("at", at).where(F.col("at") < prefix_length(percent)).select(
        "set_id", "n", "at", "gram")


def linked_sets(described: DataFrame, sets: DataFrame, documents: DataFrame, words: int, percent: int,
                folder: str) -> DataFrame:
    """(set_id, component) for every set with a link."""
    sharing = stored(prefix_members(described, sets, percent).select("set_id", "n", "alone").distinct(), folder, "sharing")
    some = chosen_sets(sharing, sets, documents, words, folder, "sharing")
    grams = sets_again(still_open(sharing, some, percent), sets, documents, words, folder, "open")
    members = stored(exact_members(grams, percent), folder, "shared")

    def possible(x: str, y: str) -> Column:
        return first_shared(x, y, percent)

    def close(pairs: DataFrame) -> DataFrame:
        """Every hash range with an odd number of n-grams in one set only has one that
        is not common."""
        a, b = (sets.select(F.col("set_id").alias(s), F.col("n").alias(f"n_{s}"), F.col("parity").alias(f"p_{s}")) for s in "ab")
        apart = F.aggregate(F.zip_with("p_a", "p_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
        most = (F.col("n_a") + F.col("n_b") - apart) / 2
        return pairs.join(a, "a").join(b, "b").where(linking(most, F.col("n_a"), F.col("n_b"), percent)).select("a", "b")

    compared = Comparison(sets, documents, words, percent, folder, grams)
    links = compared(close(centre_pairs(members, "gram", F.struct((-F.col("at")).alias("early"), "set_id", "n", "at"), possible)),
                     "centre")
    own = with_components(members, links)
    more = compared(close(crossing_pairs(own, "gram", possible, folder, "apart")), "others")
    return grouped(links.unionByName(more))


def similar_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    ``component_id`` is the smallest id that can be reached over links of at
    least ``percent`` similarity, the document's own id included.  Null and empty
    texts, and texts of white space, have no n-grams and no links.  A null id never
    names a group unless all of its ids are null."""
    spark = documents.sparkSession
    folder = new_folder(spark, "similar")
    sketch = spark.sparkContext.broadcast(frequency_sketch(documents, words))  # 2**BITS bytes
    described = stored(prefix_sets(documents, words, percent, sketch), folder, "documents")
    sets = stored(described.where("n > 0").groupBy("set_id").agg(
        set_source(), F.first("n").alias("n"), F.first("parity").alias("parity")), folder, "sets")
    return group_ids(described, sets, linked_sets(described, sets, documents, words, percent, folder))


def document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of stored documents linked by at least 90 % common 3-word n-grams."""
    return similar_groups(read_table(spark, data_dir, "documents", ("doc_id", "text")), 3, 90)
