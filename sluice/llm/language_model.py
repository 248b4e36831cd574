"""A language model of up to three words in a compact memory-mapped trie.

The first level is the vocabulary: every training word, by hash, with its count
and the number of different words that follow it.  The second level has the
successors of each word: a rising sequence of pointers says where a word's
successors lie, and they are stored relative to their context, so that the whole
level is one rising sequence in few bits.  The third level has the successors of
each pair, stored by the pair's place in the second.  Beside each pair and triple
lies its discounted relative frequency in one byte.

p(word | context) = discounted(context, word) + left(context) * p(word | shorter
context), where left(context) is what the discount took from the successors seen.
The context is two words, then one, then none; a text's first word has only the
end of a text before it.  Of the single words, those seen once in training stand
for the words never seen.

All levels are cut into files of bounded size by hash, pairs by both of their
words, so that no frequent word fills a file; triples lie with their first two
words.  Each file is built by one task from counts that were added up before the
shuffle.  Scoring maps all files into memory and looks up whole columns of texts
at once.
"""

from __future__ import annotations

import json
import shutil
import tempfile
from collections import defaultdict
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.elias_fano import EliasFano
from sluice.llm.storage import create_file, file_system, new_folder, open_file, stored
from sluice.llm.words import coded_words, mix, slices, split_words
from sluice.sources.tables import read_table

WORDS_IN_FILE = 1_000_000
PAIRS_IN_FILE = 4_000_000
DISCOUNT = 0.75
STEPS = 28  # of a discounted frequency's logarithm, for each power of ten
END = np.uint64(1)  # stands for the hash of the end of a text
SCORES = ("doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def write_arrays(folder: str, arrays: dict[str, np.ndarray]) -> str:
    """A file of arrays that can be mapped: their names, types and lengths, then their bytes."""
    path, stream = create_file(folder, ".trie")
    head = json.dumps([(name, a.dtype.str, len(a)) for name, a in arrays.items()]).encode()
    head += b" " * (-len(head) % 8)
    stream.write(np.uint64(len(head)).tobytes() + head)
    for a in arrays.values():
        stream.write(a.tobytes() + bytes(-a.nbytes % 8))
    stream.close()
    return path


@cache
def mapped(path: str) -> dict[str, np.ndarray]:
    """The arrays of a file, mapped into memory.  From storage that cannot be
    mapped, the file is copied to a nameless one that ends with the process."""
    system, plain = file_system(path)
    if isinstance(system, fs.LocalFileSystem):
        data = np.memmap(plain, np.uint8, "r")
    else:
        with open_file(path) as source, tempfile.TemporaryFile() as copy:
            shutil.copyfileobj(source, copy)
            copy.flush()
            data = np.memmap(copy, np.uint8, "r")
    size = int(data[:8].view("<u8")[0])
    at, arrays = 8 + size, {}
    for name, kind, length in json.loads(bytes(data[8:at])):
        end = at + length * np.dtype(kind).itemsize
        arrays[name] = data[at:end].view(kind)
        at = end + -(end - at) % 8
    return arrays


def pair_file(first: np.ndarray, second: np.ndarray, files: int) -> np.ndarray:
    return (mix(first.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + second.astype(np.uint64))
            % np.uint64(files)).astype(np.int64)


@dataclass(frozen=True)
class Vocabulary:
    """Word hash to id and count.  A file holds the words with the same leading bits."""

    paths: tuple[str | None, ...]
    firsts: tuple[int, ...]  # the id of each file's first word
    bits: int

    def lookup(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The id (-1: unknown) and count of each word."""
        ids, counts = np.full(len(hashes), -1, np.int64), np.zeros(len(hashes), np.int64)
        part = (hashes >> np.uint64(64 - self.bits)).astype(np.int64) if self.bits else np.zeros(len(hashes), np.int64)
        for number in np.unique(part).tolist():
            if path := self.paths[number]:
                own, asked = mapped(path), np.flatnonzero(part == number)
                at = np.minimum(np.searchsorted(own["hashes"], hashes[asked]), len(own["hashes"]) - 1)
                known = own["hashes"][at] == hashes[asked]
                ids[asked[known]] = self.firsts[number] + at[known]
                counts[asked[known]] = own["counts"][at[known]]
        return ids, counts


@dataclass(frozen=True)
class Model:
    """Everything that scoring needs: numbers and the names of files."""

    vocabulary: Vocabulary
    followers: tuple[str | None, ...]  # how many different words follow, by vocabulary file
    pairs: tuple[str | None, ...]
    triples: tuple[str | None, ...]  # by the file of their first two words
    tokens: int
    words: int
    once: int

    @cached_property
    def unseen(self) -> float:
        return (self.once + 1) / (self.tokens + 2)

    def single(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, (1 - self.unseen) * counts / max(self.tokens, 1), self.unseen)

    def base(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 0.1) / (self.tokens + 0.1 * (self.words + 1))

    def left(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The share of a context's probability that its seen successors leave."""
        follow = np.zeros(len(ids))
        part = np.searchsorted(self.vocabulary.firsts, ids, "right") - 1
        for number in np.unique(part[ids >= 0]).tolist():
            asked = np.flatnonzero((part == number) & (ids >= 0))
            follow[asked] = mapped(self.followers[number])["follow"][ids[asked] - self.vocabulary.firsts[number]]
        return np.where(follow > 0, DISCOUNT * follow / np.maximum(counts, 1), 1.0)

    def probabilities(self, ids: np.ndarray, counts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Each token's probability after the two before it."""
        before = previous(tokens)
        pairs = Pairs.find(self.pairs, ids[before], ids[tokens])
        p = pairs.shares[pairs.which] + self.left(ids, counts)[before] * self.single(counts)[tokens]
        inner = np.flatnonzero(before)  # all but the first of each text
        rank, word = pairs.which[inner - 1], ids[tokens[inner]]
        order = np.argsort(rank, kind="stable")
        cuts = np.searchsorted(rank[order], pairs.bounds)
        for path, start, end in zip(self.triples, cuts, cuts[1:]):
            if path and end > start:
                asked = order[start:end]
                share, left = Extensions.of(path).shares(pairs.at[rank[asked]], word[asked])
                p[inner[asked]] = share + left * p[inner[asked]]
        return p


@dataclass(frozen=True)
class Pairs:
    """The distinct pairs of a column of texts, in the order of the second level."""

    bounds: np.ndarray  # where the pairs of each file start
    at: np.ndarray  # each pair's place in its file; -1 if it was never seen
    shares: np.ndarray  # discounted relative frequency; 0 if it was never seen
    which: np.ndarray  # for each token, which pair it ends

    @staticmethod
    def find(paths: tuple[str | None, ...], before: np.ndarray, ids: np.ndarray) -> Pairs:
        keys, which = np.unique(np.where((before >= 0) & (ids >= 0), before << 32 | ids, -1), return_inverse=True)
        file = np.where(keys >= 0, pair_file(keys >> 32, keys & 0xFFFFFFFF, len(paths)), len(paths))
        order = np.argsort(file, kind="stable")
        keys, rank = keys[order], np.empty_like(order)
        rank[order] = np.arange(len(order))
        bounds = np.searchsorted(file[order], np.arange(len(paths) + 1))
        at, shares = np.full(len(keys), -1), np.zeros(len(keys))
        for path, start, end in zip(paths, bounds, bounds[1:]):
            if path and end > start:
                own = keys[start:end]
                at[start:end], shares[start:end] = Successors.of(path).find(own >> 32, own & 0xFFFFFFFF)
        return Pairs(bounds, at, shares, rank[which])


def coded(shares: np.ndarray) -> np.ndarray:
    """Shares in one byte each, never above the true share."""
    return np.minimum(np.ceil(-np.log10(shares) * STEPS), 255).astype(np.uint8)


def decoded(codes: np.ndarray) -> np.ndarray:
    return 10.0 ** (-codes.astype(float) / STEPS)


def packed_sequence(values: np.ndarray) -> dict[str, np.ndarray]:
    own = EliasFano.build(values)
    return {"bits": np.array([own.bits], "<i8")} | dict(zip(("low", "high", "zeros"), own.arrays))


def sequence(arrays: dict[str, np.ndarray], name: str) -> EliasFano:
    return EliasFano(int(arrays[f"{name}_bits"][0]), *(arrays[f"{name}_{k}"] for k in ("low", "high", "zeros")))


class Successors:
    """One file of the second level."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.contexts, self.followers = sequence(arrays, "context"), sequence(arrays, "follower")
        self.shifts, self.codes = arrays["shifts"], arrays["codes"]

    @staticmethod
    @cache
    def of(path: str) -> Successors:
        return Successors(mapped(path))

    @staticmethod
    def build(before: np.ndarray, ids: np.ndarray, shares: np.ndarray) -> dict[str, np.ndarray]:
        """``before`` and ``ids`` rise together.  A context's followers are stored
        from where those of the context before it end."""
        starts = np.flatnonzero(np.concatenate([[True], before[1:] != before[:-1]]))
        last = ids[np.concatenate([starts[1:], [len(ids)]]) - 1]
        shifts = np.concatenate([[0], np.cumsum(last + 1)[:-1]])
        counts = np.diff(np.concatenate([starts, [len(ids)]]))
        arrays = {}
        for name, values in (("context", before[starts]), ("follower", ids + np.repeat(shifts, counts))):
            arrays |= {f"{name}_{k}": a for k, a in packed_sequence(values).items()}
        return arrays | {"shifts": np.concatenate([shifts, [shifts[-1] + last[-1] + 1]]).astype("<i8"),
                         "codes": coded(shares)}

    def find(self, before: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place and discounted relative frequency of pairs, sorted by their first word."""
        first = np.flatnonzero(np.concatenate([[True], before[1:] != before[:-1]]))
        context = np.repeat(self.contexts.find(before[first]), np.diff(np.concatenate([first, [len(before)]])))
        value = self.shifts[context] + ids
        inside = (context >= 0) & (value < self.shifts[context + 1])
        at = self.followers.find(np.where(inside, value, -1))
        return at, np.where(at >= 0, decoded(self.codes[at]), 0.0)


class Extensions:
    """One file of the third level: the words after the pairs of one file of the second."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.words, self.followers = int(arrays["words"][0]), sequence(arrays, "follower")
        self.contexts, self.lefts, self.codes = sequence(arrays, "context"), arrays["lefts"], arrays["codes"]

    @staticmethod
    @cache
    def of(path: str) -> Extensions:
        return Extensions(mapped(path))

    @staticmethod
    def build(keys: np.ndarray, counts: np.ndarray, words: int) -> dict[str, np.ndarray]:
        """``keys`` rise: the pair's place times the number of ``words``, plus the word's id."""
        pair = keys // words
        starts = np.flatnonzero(np.concatenate([[True], pair[1:] != pair[:-1]]))
        follow, total = np.diff(np.append(starts, len(keys))), np.add.reduceat(counts, starts)
        arrays = {"words": np.array([words], "<i8"), "lefts": coded(DISCOUNT * follow / total),
                  "codes": coded((counts - DISCOUNT) / np.repeat(total, follow))}
        for name, values in (("context", pair[starts]), ("follower", keys)):
            arrays |= {f"{name}_{k}": a for k, a in packed_sequence(values).items()}
        return arrays

    def shares(self, pairs: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Discounted relative frequency of each word after its pair, and what the
        pair's seen successors leave.  ``pairs`` rise, apart from those never seen."""
        first = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
        context = np.repeat(self.contexts.find(pairs[first]), np.diff(np.append(first, len(pairs))))
        at = self.followers.find(np.where((context >= 0) & (ids >= 0), pairs * self.words + ids, -1))
        return (np.where(at >= 0, decoded(self.codes[at]), 0.0),
                np.where(context >= 0, decoded(self.lefts[context]), 1.0))


def in_planes(values: np.ndarray) -> bytes:
    """The first bytes of all values, then all second bytes, and so on: small
    numbers then shrink to almost nothing when the shuffle is compressed."""
    return values.view("u1").reshape(len(values), values.itemsize).T.tobytes()


def from_planes(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(data, "u1").reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


COUNTS = "file int, keys binary, counts binary"


def counted(keys: np.ndarray, counts: np.ndarray, cuts: np.ndarray) -> pa.RecordBatch:
    """One row for each file: its keys, which rise, and their counts."""
    return pa.RecordBatch.from_arrays(
        [pa.array(range(len(cuts) + 1), pa.int32()),
         pa.array([in_planes(np.diff(k, prepend=0)) for k in np.split(keys, cuts)], pa.binary()),
         pa.array([in_planes(n.astype("<u4")) for n in np.split(counts, cuts)], pa.binary())], ["file", "keys", "counts"])


def added_up(batches):
    """For each file of a task, all keys in order and their summed counts."""
    held = defaultdict(list)
    for batch in batches:
        for file, keys, counts in zip(*(c.to_pylist() for c in batch.columns)):
            if keys:
                held[file].append((keys, counts))
    while held:
        file, pieces = held.popitem()
        keys = np.concatenate([np.cumsum(from_planes(k, "<i8")) for k, _ in pieces])
        counts = np.concatenate([from_planes(n, "<u4") for _, n in pieces])
        del pieces
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order].astype(np.int64)
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        yield file, keys[starts], np.add.reduceat(counts, starts)


def token_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct tokens' hashes, which of them each token is, and where each
    text ends.  Every text has an end after its words; the end is token 0."""
    words, bounds = split_words(texts, lower=True)
    hashes, codes = coded_words(words)
    ends = bounds[1:] + np.arange(len(texts))
    tokens = np.zeros(len(words) + len(texts), np.int64)
    is_word = np.ones(len(tokens), bool)
    is_word[ends] = False
    tokens[is_word] = codes + 1
    return np.concatenate([[END], hashes]), tokens, ends


def learn_vocabulary(documents: DataFrame, folder: str) -> tuple[Vocabulary, int, int, int]:
    """The vocabulary and the numbers of tokens, words and words seen once."""
    def count(batches):
        for part in slices(batches):
            hashes, tokens, _ = token_codes(part.column("text"))
            n = np.bincount(tokens, minlength=len(hashes))
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n)], ["hash", "n"])

    words = stored(documents.select("text").mapInArrow(count, "hash long, n long").groupBy("hash")
                   .agg(F.sum("n").alias("n")), folder, "words")
    tokens, size, once = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n"), F.count_if(F.col("n") == 1)).first()
    bits = max(0, (size // WORDS_IN_FILE).bit_length())

    def write(batches):
        held = defaultdict(list)
        for batch in batches:
            part, hashes, n = (c.to_numpy() for c in batch.columns)
            for number in np.unique(part).tolist():
                held[number].append((hashes[part == number].view(np.uint64), n[part == number]))
        for number, pieces in held.items():
            hashes, n = (np.concatenate(c) for c in zip(*pieces))
            order = np.argsort(hashes)
            path = write_arrays(f"{folder}/vocabulary", {"hashes": hashes[order], "counts": n[order].astype("<i8")})
            yield pa.RecordBatch.from_pylist([{"part": number, "path": path, "size": len(n)}])

    part = F.shiftrightunsigned("hash", 64 - bits) if bits else F.lit(0).cast("long")
    files = stored(words.select(part.alias("part"), "hash", "n").repartition(1 << bits, "part")
                   .mapInArrow(write, "part long, path string, size long"), folder, "vocabulary-files").collect()
    by_part = {r["part"]: r for r in files}
    sizes = [by_part[i]["size"] if i in by_part else 0 for i in range(1 << bits)]
    paths = tuple(by_part[i]["path"] if i in by_part else None for i in range(1 << bits))
    return Vocabulary(paths, tuple(int(x) for x in np.cumsum([0, *sizes[:-1]])), bits), tokens, size, once


def fit(documents: DataFrame) -> Model:
    """Learns from all texts of ``documents``; a null text is empty.

    The driver sees one row for each file.  Without rows every word is unseen."""
    folder = new_folder(documents.sparkSession, "language-model")
    vocabulary, tokens, size, once = learn_vocabulary(documents, folder)
    files = -(-tokens // PAIRS_IN_FILE) or 1

    def count(batches):
        for part in slices(batches):
            hashes, tokens, _ = token_codes(part.column("text"))
            ids = vocabulary.lookup(hashes)[0]
            key, n = np.unique(ids[previous(tokens)] << 32 | ids[tokens], return_counts=True)
            file = pair_file(key >> 32, key & 0xFFFFFFFF, files)
            order = np.argsort(file, kind="stable")
            yield counted(key[order], n[order], np.cumsum(np.bincount(file, minlength=files))[:-1])

    def write(batches):
        for file, keys, counts in added_up(batches):
            before, ids = keys >> 32, keys & 0xFFFFFFFF
            contexts, place, follow = np.unique(before, return_inverse=True, return_counts=True)
            path = write_arrays(f"{folder}/pairs", Successors.build(
                before, ids, (counts - DISCOUNT) / context_counts(vocabulary, contexts)[place]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([file] * len(contexts), pa.int32()), pa.array([path] * len(contexts)),
                 pa.array(contexts), pa.array(follow)], ["file", "path", "id", "follow"])

    built = stored(documents.select("text").mapInArrow(count, COUNTS)
                   .repartitionById(files, "file").mapInArrow(write, "file int, path string, id long, follow long"),
                   folder, "pair-files")
    paths = {r["file"]: r["path"] for r in built.select("file", "path").distinct().collect()}
    pairs = tuple(paths.get(i) for i in range(files))
    return Model(vocabulary, follower_files(built, vocabulary, folder), pairs,
                 triple_files(documents, vocabulary, pairs, size, folder), tokens, size, once)


def triple_files(documents: DataFrame, vocabulary: Vocabulary, pairs: tuple[str | None, ...], words: int,
                 folder: str) -> tuple[str | None, ...]:
    """The third level: for each file of pairs, one with the words that follow them."""
    def count(batches):
        for part in slices(batches):
            hashes, tokens, _ = token_codes(part.column("text"))
            ids, before = vocabulary.lookup(hashes)[0], previous(tokens)
            found = Pairs.find(pairs, ids[before], ids[tokens])
            inner = np.flatnonzero(before)  # all but the first of each text
            key, n = np.unique(found.which[inner - 1] << 32 | ids[tokens[inner]], return_counts=True)
            cuts = np.searchsorted(key >> 32, found.bounds[1:-1])
            yield counted(found.at[key >> 32] * words + (key & 0xFFFFFFFF), n, cuts)

    def write(batches):
        for file, keys, counts in added_up(batches):
            path = write_arrays(f"{folder}/triples", Extensions.build(keys, counts, words))
            yield pa.RecordBatch.from_pylist([{"file": file, "path": path}], pa.schema({"file": pa.int32(), "path": pa.string()}))

    files = stored(documents.select("text").mapInArrow(count, COUNTS).repartitionById(len(pairs), "file")
                   .mapInArrow(write, "file int, path string"), folder, "triple-files").collect()
    paths = {r["file"]: r["path"] for r in files}
    return tuple(paths.get(i) for i in range(len(pairs)))


def previous(tokens: np.ndarray) -> np.ndarray:
    """The token before each one; a text begins after an end."""
    before = np.zeros_like(tokens)
    before[1:] = tokens[:-1]
    return before


def context_counts(vocabulary: Vocabulary, ids: np.ndarray) -> np.ndarray:
    """The counts of known ids, which rise."""
    cuts = np.searchsorted(ids, vocabulary.firsts[1:])
    return np.concatenate([mapped(path)["counts"][own - first] if path else own
                           for path, first, own in zip(vocabulary.paths, vocabulary.firsts, np.split(ids, cuts))])


def follower_files(built: DataFrame, vocabulary: Vocabulary, folder: str) -> tuple[str | None, ...]:
    """For each vocabulary file, how many different words follow each of its words."""
    firsts = np.array(vocabulary.firsts)

    def write(batches):
        held = {}
        for batch in batches:
            ids, follow = (c.to_numpy() for c in batch.columns[1:])
            part = np.searchsorted(firsts, ids, "right") - 1
            for number in np.unique(part).tolist():
                own = part == number
                if number not in held:
                    held[number] = np.zeros(len(mapped(vocabulary.paths[number])["counts"]), "<u4")
                np.add.at(held[number], ids[own] - firsts[number], follow[own].astype(np.uint32))
        for number, follow in held.items():
            yield pa.RecordBatch.from_pylist(
                [{"part": number, "path": write_arrays(f"{folder}/followers", {"follow": follow})}])

    part = F.lit(0)
    for number, first in enumerate(vocabulary.firsts):
        part = F.when(F.col("id") >= first, number).otherwise(part)
    summed = built.groupBy("id").agg(F.sum("follow").alias("follow"))
    files = stored(summed.select(part.alias("part"), "id", "follow").repartition(len(firsts), "part")
                   .mapInArrow(write, "part long, path string"), folder, "follower-files").collect()
    paths = {r["part"]: r["path"] for r in files}
    return tuple(paths.get(i) for i in range(len(firsts)))


def scored(documents: DataFrame, model: Model) -> DataFrame:
    """Each text's log10 probability under the model and under single-word counts."""
    def score(batches):
        for part in slices(batches):
            hashes, tokens, ends = token_codes(part.column("text"))
            ids, counts = model.vocabulary.lookup(hashes)
            p = model.probabilities(ids, counts, tokens)
            known, base = counts > 0, np.log10(model.base(counts))
            starts = np.concatenate([[0], ends[:-1] + 1])
            sums = [np.add.reduceat(x, starts) for x in (known[tokens].astype(np.int64), base[tokens], np.log10(p))]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(ends - starts + 1), pa.array(sums[0]),
                 pa.array(np.full(len(ends), model.tokens)), pa.array(sums[1]), pa.array(sums[2])],
                [c.split()[0] for c in SCORES.split(", ")])
    return documents.select("doc_id", "text").mapInArrow(score, SCORES)


def held_out(doc_id: Column) -> Column:
    """A tenth of all documents, by a checksum of their id.  A null id is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 10 == 0, F.lit(False))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document with a model of nine tenths of them."""
    documents = read_table(spark, data_dir, "documents", ("doc_id", "text"))
    model = fit(documents.where(~held_out(F.col("doc_id"))))
    return scored(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
