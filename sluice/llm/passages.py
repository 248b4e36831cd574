"""Removing long passages that occur more than once, found in a de Bruijn graph.

Every run of 35 words is an edge between two nodes, its first and its last 34 words.
A passage that repeats is a path of edges that all occur twice or more.  Graphs of this
kind have long stretches without a branch, which are compacted so that one row stands
for a whole stretch:

1. A node with other words around it at different places is a junction.  Between
   junctions the edges follow one another in the same way wherever they occur, so
   each task cuts its texts into chains there, named after their first edge.
2. Chains that occur once go.  What remains may no longer branch at a junction: where
   one chain leads in and one leads out, joins make one path of both.
3. Source coordinates (text, first word, number of edges) tell which words of which
   text a path covers.

Most text is unique, and most of its edges never leave the task that finds them.
An edge is told by its anchor, the 10-word run inside it with the smallest hash:
equal edges have equal anchors.  Anchors are some twelve times fewer than edges.
Where an anchor occurs once, its edges do, too.  The anchors found twice or more, and
the junctions, are kept as bitmaps of fixed size.  A bitmap can only name too many, never
too few: more edges to look at, or chains cut at a node that step 2 joins again.
Runs of words are compared by 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from sluice.llm.storage import new_folder, stored
from sluice.llm.words import hash_words, mix, run_hashes, run_starts, slices, spans, split_words
from sluice.sources.tables import read_table

WINDOW = 35
ANCHOR = 10

# Texts handled at once while the graph is built, in bytes.
SLICE_BYTES = 4_000_000

# A bitmap has 2**27 bits (16 MB) in parts of 2**17 bits.
BITS = 27
PART_BITS = 17


def sliding(values: np.ndarray, width: int, best) -> np.ndarray:
    """``best`` (np.minimum or np.maximum) of each ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values = best(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return best(values[:-rest], values[rest:]) if rest else values


class Edges:
    """All runs of ``window`` words in a column of texts, with their anchors."""

    def __init__(self, texts: pa.Array, window: int):
        words, self.bounds = split_words(texts)
        self.hashes, self.window = hash_words(words), window
        self.starts = run_starts(self.bounds, window)  # in words of the whole column
        self.anchor = min(ANCHOR, window)
        if len(self.starts):
            self.runs = run_hashes(self.hashes, self.anchor)
            self.smallest = sliding(self.runs, window - self.anchor + 1, np.minimum)

    def anchors(self) -> np.ndarray:
        """The hash of each place that is the anchor of an edge around it."""
        if not len(self.starts):
            return np.empty(0, np.uint64)
        width = self.window - self.anchor + 1
        own = np.zeros(len(self.runs) + width - 1, np.uint64)
        own[self.starts + width - 1] = self.smallest[self.starts]
        return self.runs[self.runs == sliding(own, width, np.maximum)]

    def of_anchors(self, bitmap: np.ndarray) -> np.ndarray:
        """First words of the edges whose anchors are in the bitmap."""
        return self.starts[marked(bitmap, self.smallest[self.starts])] if len(self.starts) else self.starts

    def text_of(self, words: np.ndarray) -> np.ndarray:
        """The text in which each of the words lies."""
        return np.searchsorted(self.bounds, words, "right") - 1

    def surroundings(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nodes of the edges at ``starts``: each node's hash, and a hash of the
        words just before and after it.  The end of a text counts as a word."""
        if not len(starts):
            return np.empty(0, np.uint64), np.empty(0, np.uint64)
        last = np.append(np.diff(starts) > 1, True)
        nodes = np.concatenate([starts, starts[last] + 1])
        text, ends = self.text_of(nodes), nodes + self.window - 1
        before = np.where(nodes > self.bounds[text], self.hashes[nodes - 1], np.uint64(0))
        after = np.where(ends < self.bounds[text + 1], self.hashes[np.minimum(ends, len(self.hashes) - 1)], np.uint64(0))
        return run_hashes(self.hashes, self.window - 1)[nodes], mix(mix(before) + after)

    def chains(self, starts: np.ndarray, junctions: np.ndarray) -> tuple[np.ndarray, ...]:
        """The edges at ``starts`` cut into chains at the junctions: each chain's first
        word, number of edges, first edge, first node and last node."""
        if not len(starts):
            return starts, starts, *[np.empty(0, np.uint64)] * 3
        nodes = run_hashes(self.hashes, self.window - 1)
        first = np.ones(len(starts), bool)
        first[1:] = (np.diff(starts) > 1) | marked(junctions, nodes[starts[1:]])
        at = np.flatnonzero(first)
        edges, begin = np.diff(np.append(at, len(starts))), starts[at]
        return begin, edges, run_hashes(self.hashes, self.window)[begin], nodes[begin], nodes[begin + edges]


def marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes >> np.uint64(64 - BITS)
    return (bitmap[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def bitmap_of(hashes: DataFrame) -> np.ndarray:
    """The bitmap of a column ``hash``.  The driver gets its 16 MB, however many rows there are."""
    def fill(batches):
        parts: dict[int, np.ndarray] = {}
        for batch in batches:
            bit = batch.column("bit").to_numpy()
            for part in np.unique(bit >> PART_BITS).tolist():
                own = parts.setdefault(part, np.zeros(1 << PART_BITS, bool))
                own[bit[bit >> PART_BITS == part] & ((1 << PART_BITS) - 1)] = True
        if parts:
            packed = [np.packbits(p, bitorder="little").tobytes() for p in parts.values()]
            yield pa.RecordBatch.from_pydict({"part": pa.array(parts, pa.int32()), "bits": pa.array(packed)})

    bit = F.shiftrightunsigned("hash", 64 - BITS)
    rows = (hashes.select(bit.alias("bit")).repartition(F.shiftright("bit", PART_BITS))
            .mapInArrow(fill, "part int, bits binary").collect())
    bitmap = np.zeros(1 << BITS - 3, np.uint8)
    size = 1 << PART_BITS - 3
    for r in rows:
        bitmap[r["part"] * size:(r["part"] + 1) * size] |= np.frombuffer(r["bits"], np.uint8)
    return bitmap


def repeated_chains(documents: DataFrame, window: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """The chains of edges that occur twice or more: (text_key, start, edges, chain) for
    every place, and (chain, head, tail) with the outer nodes of each."""
    context = documents.sparkSession.sparkContext

    def count_anchors(batches):
        for part in slices(batches, max_bytes=SLICE_BYTES):
            hashes, n = np.unique(Edges(part.column("text"), window).anchors(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n)], ["hash", "n"])

    repeated = (documents.select("text").mapInArrow(count_anchors, "hash long, n long")
                .groupBy("hash").agg(F.sum("n").alias("n")).where("n > 1"))
    anchors = context.broadcast(bitmap_of(repeated))

    def list_nodes(batches):
        for part in slices(batches, max_bytes=SLICE_BYTES):
            edges = Edges(part.column("text"), window)
            found = edges.surroundings(edges.of_anchors(anchors.value))
            yield pa.RecordBatch.from_arrays([pa.array(f.view(np.int64)) for f in found], ["hash", "around"])

    branching = (documents.select("text").mapInArrow(list_nodes, "hash long, around long")
                 .groupBy("hash").agg(F.min("around").alias("least"), F.max("around").alias("most")).where("least != most"))
    junctions = context.broadcast(bitmap_of(branching))

    def list_chains(batches):
        for part in slices(batches, max_bytes=SLICE_BYTES):
            edges = Edges(part.column("text"), window)
            begin, n, *hashes = edges.chains(edges.of_anchors(anchors.value), junctions.value)
            text = edges.text_of(begin)
            yield pa.RecordBatch.from_arrays(
                [part.column("text_key").take(pa.array(text)), pa.array((begin - edges.bounds[text]).astype(np.int32)),
                 pa.array(n.astype(np.int32)), *[pa.array(h.view(np.int64)) for h in hashes]],
                ["text_key", "start", "edges", "chain", "head", "tail"])

    places = stored(documents.select("text_key", "text").mapInArrow(
        list_chains, "text_key long, start int, edges int, chain long, head long, tail long"), folder, "places")
    chains = stored(places.groupBy("chain").agg(F.count(F.lit(1)).alias("n"), F.min("head").alias("head"),
                                                F.min("tail").alias("tail")).where("n > 1").drop("n"), folder, "chains")
    return places.select("text_key", "start", "edges", "chain"), chains


def compacted(chains: DataFrame, folder: str) -> DataFrame:
    """(chain, path): chains that follow one another without a branch are one path.

    Each chain looks ahead to the next one, then to the one that this has reached, so
    the distance doubles with every join.  A path is named after its last chain, or after
    the smallest one if it runs in a circle."""
    def only(end: str) -> list:
        return [F.count(end).alias(f"n_{end}"), F.max(end).alias(end)]

    nowhere = F.lit(None).cast("long")
    ends = chains.select(F.explode(F.array(
        F.struct(F.col("tail").alias("node"), F.col("chain").alias("into"), nowhere.alias("out")),
        F.struct(F.col("head").alias("node"), nowhere.alias("into"), F.col("chain").alias("out")))).alias("end")).select("end.*")
    joints = ends.groupBy("node").agg(*only("into"), *only("out")).where("n_into = 1 and n_out = 1 and into != out")
    reached = stored(joints.select(F.col("into").alias("chain"), F.col("out").alias("to"), F.col("into").alias("smallest"),
                                   F.lit(True).alias("moved"), F.lit(True).alias("lower")), folder, "ahead-0")
    steps, before, moving, lower = 0, -1, reached.count(), True
    # The chains that still move get fewer each time, unless all of them run in circles.
    # A circle is done once none of its chains finds a smaller one.
    while moving and (moving != before or lower):
        steps, before = steps + 1, moving
        ahead = reached.select(F.col("chain").alias("to"), F.col("to").alias("far"), F.col("smallest").alias("other"))
        reached = stored(reached.join(ahead, "to", "left").select(
            "chain", F.coalesce("far", "to").alias("to"), F.least("smallest", "other").alias("smallest"),
            F.col("far").isNotNull().alias("moved"), F.coalesce(F.col("other") < F.col("smallest"), F.lit(False)).alias("lower")),
            folder, f"ahead-{steps}")
        moving, lower = reached.where("moved").agg(F.count(F.lit(1)), F.max("lower")).first()
    paths = reached.select("chain", F.when(F.col("moved"), F.col("smallest")).otherwise(F.col("to")).alias("path"))
    return chains.select("chain").join(paths, "chain", "left").select("chain", F.coalesce("path", "chain").alias("path"))


def cut_rows(documents: DataFrame, columns: list[str], window: int = WINDOW, tidy: bool = False) -> DataFrame:
    """(row, n_words, n_removed, n_passages, kept) for every document; ``row`` has its ``columns``.

    A word is removed if it lies in a run of ``window`` words that also starts
    anywhere else, in the same document or another; all of them go, the first one
    included.  ``n_passages`` counts the different paths of such runs in the text.
    ``kept`` has the other words joined by one blank.  Texts that lose
    nothing, such as null texts and those shorter than a run, stay as they are, or have
    their words joined, too, if ``tidy`` is set.  Equal texts lose the same words, so cuts
    are joined to texts by their hash, and ids may be null or repeated."""
    texts = documents.select(F.struct(*columns).alias("row"), F.col("text").alias("text"), F.xxhash64("text").alias("text_key"))
    folder = new_folder(documents.sparkSession, "passages")
    places, chains = repeated_chains(texts, window, folder)
    found = places.join(compacted(chains, folder), "chain")
    by_text = found.groupBy("text_key").agg(F.collect_set(F.struct("start", "edges", "path")).alias("places"))

    def cut(batches):
        for part in slices(batches):
            words, bounds = split_words(part.column("text"))
            removed, passages, kept = [], [], []
            for text, places, a, b in zip(part.column("text"), part.column("places"), bounds[:-1], bounds[1:]):
                own, gone, paths = words.slice(a, b - a), 0, 0
                if places.is_valid:
                    start, edges, path = (places.values.field(i).to_numpy() for i in range(3))
                    covered = np.zeros(b - a, bool)
                    covered[spans(start.astype(np.int64), edges.astype(np.int64) + window - 1)] = True
                    own, gone, paths = own.filter(pa.array(~covered)), int(covered.sum()), len(np.unique(path))
                removed.append(gone)
                passages.append(paths)
                kept.append(" ".join(own.to_pylist()) if gone or tidy else text.as_py())
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), pa.array(np.diff(bounds)), pa.array(removed, pa.int64()), pa.array(passages, pa.int64()),
                 pa.array(kept, pa.string())], ["row", "n_words", "n_removed", "n_passages", "kept"])

    joined = texts.join(by_text, "text_key", "left").select("row", "text", "places")
    schema = StructType([joined.schema["row"], *[StructField(c, LongType()) for c in ("n_words", "n_removed", "n_passages")],
                         StructField("kept", StringType())])
    return joined.mapInArrow(cut, schema)


def without_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_removed, n_passages, kept) for every document: what ``cut_rows`` leaves."""
    return cut_rows(documents, ["doc_id"], window, tidy=True).select("row.doc_id", "n_words", "n_removed", "n_passages", "kept")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every stored document without its repeated passages."""
    documents = read_table(spark, data_dir, "documents", ("doc_id", "text"))
    return without_repeats(documents).select(
        "doc_id", "n_words", "n_removed", "n_passages", F.sha2("kept", 256).alias("kept_sha256"))
