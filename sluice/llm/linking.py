"""Linking documents by the n-grams of their words, without comparing all pairs.

A document's set holds its distinct word n-grams.  Operators that look for similar
sets differ in how they find candidates; what follows is the same.  Candidates are
compared on their full sets, and linked sets are joined into groups.  Since only
groups are asked for, a pair within one group need not be compared: first every
set meets the centre of those it shares something with, and then only sets of
other groups.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.storage import stored
from sluice.llm.words import hash_words, mix, run_hashes, run_starts, slices, split_words
from sluice.operators.graph import connected_components
from sluice.operators.membership import possible_matches, rows_with

# Texts handled at once, in bytes.
SLICE_BYTES = 6_000_000


def ngram_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, ...]:
    """The hash of every n-gram of every text and the text it belongs to, with
    repeats; then all word hashes, and each n-gram's first word and length.  A text
    with fewer words has one n-gram, its whole sequence."""
    split, bounds = split_words(texts, lower=True)
    hashes = hash_words(split)
    found, owner, first, sizes = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)], []
    for length in range(1, words + 1):
        starts = run_starts(bounds, length)
        text = np.searchsorted(bounds, starts, "right") - 1
        if length < words:
            whole = np.diff(bounds)[text] == length
            starts, text = starts[whole], text[whole]
        sizes += [(length, len(starts))]
        if len(starts):
            found.append(run_hashes(hashes, length)[starts])
            owner.append(text)
            first.append(starts)
    lengths = np.repeat(*np.array(sizes).T)
    return np.concatenate(found), np.concatenate(owner), hashes, np.concatenate(first), lengths


def distinct_sets(texts: pa.Array, words: int, levels=None) -> tuple[np.ndarray, ...]:
    """Every text's set: its n-grams, the text each belongs to, the set sizes and
    identities.  ``levels`` gives the first n-grams of each set: a byte for every n-gram
    that it finds in (hashes, word hashes, first words, lengths), small ones first."""
    hashes, owner, *found = ngram_sets(texts, words)
    keys = hashes
    if levels is not None:
        keys = (levels(hashes, *found).astype(np.uint64) << np.uint64(56)) | (hashes >> np.uint64(8))
    order = np.argsort(keys)
    # Small integers are put in order without comparing them.
    order = order[np.argsort(owner[order].astype(np.min_scalar_type(len(texts))), kind="stable")]
    hashes, owner = hashes[order], owner[order]
    first = np.ones(len(hashes), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[first], owner[first]
    n = np.bincount(owner, minlength=len(texts))
    ends = np.cumsum(n)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes ^ np.uint64(0x5E75)), dtype=np.uint64)])
    return hashes, owner, n, mix(sums[ends] - sums[ends - n] + n.astype(np.uint64)).view(np.int64)


def lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """``values`` as one list for each length."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), pa.array(values))


def full_sets(documents: DataFrame, words: int) -> DataFrame:
    """(set_id, grams): the whole set of each document."""
    def collect(batches):
        for part in slices(batches, max_bytes=SLICE_BYTES):
            hashes, _, n, identity = distinct_sets(part.column("text"), words)
            yield pa.RecordBatch.from_arrays([pa.array(identity), lists(hashes.view(np.int64), n)], ["set_id", "grams"])
    return documents.select("text").mapInArrow(collect, "set_id long, grams array<long>")


def linking(common: Column, a: Column, b: Column, percent: int) -> Column:
    """Whether ``common`` n-grams make sets of ``a`` and ``b`` n-grams similar enough."""
    return 100 * common >= percent * (a + b - common)


def first_shared(x: str, y: str, percent: int) -> Column:
    """Whether two sets can be linked if the n-gram at their places ``at`` is the first
    that they share: no more than what follows it can then be common."""
    most = F.least(F.col(f"{x}.n") - F.col(f"{x}.at"), F.col(f"{y}.n") - F.col(f"{y}.at"))
    return linking(most, F.col(f"{x}.n"), F.col(f"{y}.n"), percent)


def set_source() -> Column:
    """Which row has a set's text: the one with the smallest id, null ids last."""
    return F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key")).alias("source")


def chosen_sets(wanted: DataFrame, sets: DataFrame, documents: DataFrame, words: int, folder: str, name: str) -> DataFrame:
    """(set_id, grams) of the ``wanted`` sets, from one text of each; rows may repeat."""
    asked = stored(wanted.join(sets.select("set_id", "source"), "set_id").select("source.*"), folder, f"{name}-asked")
    own = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    return full_sets(rows_with(own, asked, ["doc_id", "text_key"]), words)


def sets_again(wanted: DataFrame, sets: DataFrame, documents: DataFrame, words: int, folder: str, name: str) -> DataFrame:
    """The ``wanted`` sets, once each and stored."""
    chosen = chosen_sets(wanted, sets, documents, words, folder, name)
    return stored(chosen.dropDuplicates(["set_id"]), folder, f"{name}-grams")


class Comparison:
    """Compares candidate pairs on their full sets, each pair once.

    ``grams`` may pass the full sets; otherwise they are made for the pairs asked for."""

    def __init__(self, sets: DataFrame, documents: DataFrame, words: int, percent: int, folder: str,
                 grams: DataFrame | None = None):
        self.sets, self.documents, self.words, self.percent, self.folder = sets, documents, words, percent, folder
        self.grams = grams
        self.done: list[DataFrame] = []

    def __call__(self, pairs: DataFrame, name: str) -> DataFrame:
        """Those of the distinct pairs (a, b) that are linked and were not asked for before."""
        for before in self.done:
            pairs = pairs.join(before, ["a", "b"], "left_anti")
        pairs = stored(pairs, self.folder, name)
        self.done.append(pairs)
        asked = pairs.select(F.explode(F.array("a", "b")).alias("set_id"))
        if self.grams is None:
            grams = sets_again(asked.distinct(), self.sets, self.documents, self.words, self.folder, name)
        else:
            grams = possible_matches(self.grams, asked, ["set_id"])
        a, b = (grams.select(F.col("set_id").alias(s), F.col("grams").alias(f"g_{s}")) for s in "ab")
        common = F.size(F.array_intersect("g_a", "g_b"))
        linked = pairs.join(a, "a").join(b, "b").where(linking(common, F.size("g_a"), F.size("g_b"), self.percent))
        return stored(linked.select("a", "b"), self.folder, f"{name}-links")


def grouped(links: DataFrame) -> DataFrame:
    """(set_id, component) for every linked set."""
    edges = links.select(F.col("a").alias("node"), F.col("b").alias("token")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("token")))
    return connected_components(edges.select("node"), edges).withColumnRenamed("node", "set_id")


def with_components(members: DataFrame, links: DataFrame) -> DataFrame:
    """The members with the group each belongs to so far."""
    return members.join(grouped(links), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))


def distinct_pairs(pairs: DataFrame) -> DataFrame:
    """(a, b) once for each pair of rows ``x`` and ``y``."""
    return pairs.select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct()


def centre_pairs(members: DataFrame, key: str, centre: Column, possible: Callable[[str, str], Column]) -> DataFrame:
    """Each member with the centre of those that share its ``key``: the one for which
    the struct ``centre``, which holds all columns that ``possible`` reads, is greatest."""
    centres = members.groupBy(key).agg(F.max(centre).alias("y"))
    return distinct_pairs(members.alias("x").join(centres, key).where(
        (F.col("x.set_id") != F.col("y.set_id")) & possible("x", "y")))


def crossing_pairs(members: DataFrame, key: str, possible: Callable[[str, str], Column], folder: str, name: str) -> DataFrame:
    """The pairs of sets of different groups that share a ``key`` and are ``possible``.

    Members of a key's largest group are met by the others, never by one another."""
    sizes = members.groupBy(key, "component").agg(F.count(F.lit(1)).alias("size"))
    main = (sizes.groupBy(key).agg(F.max(F.struct("size", "component"))["component"].alias("main"),
                                   F.count(F.lit(1)).alias("groups")).where("groups > 1").drop("groups"))
    apart = stored(members.join(main, key), folder, name)
    x, y = apart.where("component != main").alias("x"), apart.alias("y")
    once = (F.col("y.component") == F.col("y.main")) | (F.col("x.set_id") < F.col("y.set_id"))
    return distinct_pairs(x.join(y, (F.col(f"x.{key}") == F.col(f"y.{key}"))
                                 & (F.col("x.component") != F.col("y.component")) & once & possible("x", "y")))


def group_ids(described: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``described``; documents
    without n-grams name themselves."""
    named = sets.select("set_id", F.col("source.doc_id").alias("first_id")).join(groups, "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("smallest"))
    by_set = named.join(smallest, "component").select("set_id", "smallest")
    component = F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("doc_id"))
    return described.select("doc_id", "set_id", "n").join(by_set, "set_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))
