"""Sampled subword segmentation: merges are skipped by keyed hashes.

A text's characters are merged pair by pair, the best-scored merge first.  For
regularization each candidate merge is skipped with a small probability.  Whether
it is depends only on a hash of the seed, the document, the word's place in it and
the candidate itself, so a run can be repeated exactly, on any cluster, and another
seed gives other segmentations.  Each occurrence of a word is sampled on its own.

Any segmentation decodes to the text it came from.  Characters that the
vocabulary lacks become byte tokens, as does the vocabulary's own sign for a
blank where a text contains it.

Words do not merge across blanks.  Occurrences of a word that skip the same of its
candidates have the same segmentation, so one of them is segmented for all: short
words side by side, long ones with an agenda each.
"""

from __future__ import annotations

import heapq
import re
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from sluice.llm.tokens import vocabulary_path
from sluice.llm.words import mix, slices, spans
from sluice.sources.tables import read_table

VOCABULARY = "piece_bpe_32k.model"
BLANK = "▁"
UNIT = re.compile(r" *[^ ]+| +")
SKIPPED = 0.1
SHORT = 48  # characters of a word that is segmented side by side with others
OTHER = 1 << 24  # a symbol from here on stands for a character without a piece
NO_MERGE = 1 << 30  # a rank after those of all merges
TOGETHER = 100_000  # words segmented at once, which bounds a task's memory

ROWS = "doc_id long, n_tokens long, ids_crc32 long, text_crc32 long, lossless boolean, ids array<int>"


class Segmenter:
    """Encodes and decodes with the pieces of a SentencePiece merge vocabulary."""

    def __init__(self, path: str, seed: int = 0, skipped: float = SKIPPED):
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        self.seed, self.least = seed, np.uint64(int(skipped * (1 << 64)))
        pieces = [model.id_to_piece(i) for i in range(len(model))]
        plain = [i for i in range(len(model)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        ids = {pieces[i]: i for i in plain}
        self.bytes_of = [p.replace(BLANK, " ").encode() for p in pieces]
        self.byte_ids = np.zeros(256, np.int64)
        for i in filter(model.is_byte, range(len(model))):
            self.byte_ids[int(pieces[i][3:5], 16)] = i
            self.bytes_of[i] = bytes([int(pieces[i][3:5], 16)])
        self.symbols = np.arange(0x110000) + OTHER
        for piece, i in ids.items():
            if len(piece) == 1:
                self.symbols[ord(" " if piece == BLANK else piece)] = i
        self.size = len(model)
        self.order = np.argsort(np.argsort([-model.get_score(i) for i in range(len(model))], kind="stable"))
        self.by_order = np.argsort(self.order)
        merges = {ids[p[:cut]] * self.size + ids[p[cut:]]: i for p, i in ids.items() for cut in range(1, len(p))
                  if p[:cut] in ids and p[cut:] in ids}
        self.merges = merges
        self.pairs = np.array(sorted(merges), np.int64)
        self.merged = np.array([merges[k] for k in self.pairs.tolist()], np.int64)
        # All pieces as a tree of characters: (node, character) to node, and each node's piece.
        steps, ends = {}, {}
        for piece, i in ids.items():
            node = 0
            for c in piece.replace(BLANK, " "):
                node = steps.setdefault(node << 21 | ord(c), len(steps) + 1)
            ends[node] = i
        self.steps = np.array(sorted(steps), np.int64)
        self.nodes = np.array([steps[k] for k in self.steps.tolist()], np.int64)
        self.ends = np.array([ends.get(node, -1) for node in range(len(steps) + 1)], np.int64)

    def _kept(self, key: np.ndarray, start: np.ndarray, merged: np.ndarray) -> np.ndarray:
        """Whether the merge into ``merged`` at character ``start`` is not skipped."""
        return mix(key ^ mix((start.astype(np.uint64) << np.uint64(32)) + merged.astype(np.uint64))) >= self.least

    def _agenda(self, symbols: np.ndarray, key: np.uint64) -> list[int]:
        """Segments one word: candidates leave the agenda best score first, then leftmost."""
        own, n = symbols.tolist(), len(symbols)
        after, before, agenda = list(range(1, n + 1)), list(range(-1, n - 1)), []

        def offer(i: int) -> None:
            j = after[i] if i >= 0 else n
            if j < n and own[i] < OTHER and own[j] < OTHER:
                merged = self.merges.get(own[i] * self.size + own[j])
                if merged is not None and self._kept(*(np.array([x], np.uint64) for x in (key, i, merged)))[0]:
                    heapq.heappush(agenda, (int(self.order[merged]), i, own[i], own[j], merged))

        for i in range(n - 1):
            offer(i)
        while agenda:
            _, i, left, right, merged = heapq.heappop(agenda)
            j = after[i]
            if own[i] != left or j >= n or own[j] != right:
                continue
            own[i], own[j], after[i] = merged, -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return [s for s in own if s >= 0]

    def _offers(self, symbols: np.ndarray, after: np.ndarray, key: np.ndarray, start: np.ndarray) -> np.ndarray:
        """The rank of each symbol's merge with the one after it; NO_MERGE without one."""
        pair = np.where((symbols < OTHER) & (after < OTHER), symbols * self.size + after, -1)
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        found = np.flatnonzero(self.pairs[at] == pair)
        merged = self.merged[at[found]]
        kept = self._kept(key[found], start[found], merged)
        ranks = np.full(len(symbols), NO_MERGE)
        ranks[found[kept]] = self.order[merged[kept]]
        return ranks

    def _together(self, symbols: np.ndarray, owner: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Segments many words, one merge of each at a time.  ``owner`` rises.

        Only the merges beside a new symbol are looked up again."""
        start = np.arange(len(owner)) - np.searchsorted(owner, owner)
        last = np.append(owner[1:] != owner[:-1], True)[:len(owner)]
        ranks = self._offers(symbols, np.where(last, OTHER, np.roll(symbols, -1)), keys[owner], start)
        done = []
        while len(symbols):
            # The best candidate of each word; the leftmost of equals.
            first = np.flatnonzero(start == 0)
            best = np.minimum.reduceat((ranks << 32) + np.arange(len(ranks)), first)
            busy = best < NO_MERGE << 32
            on = np.repeat(busy, np.diff(np.append(first, len(symbols))))
            done.append((owner[~on], symbols[~on]))
            found = best[busy] & 0xFFFFFFFF
            symbols[found] = self.by_order[best[busy] >> 32]
            last[found] = last[found + 1]
            on[found + 1] = False
            place = np.cumsum(on) - 1
            symbols, owner, start, last, ranks = (c[on] for c in (symbols, owner, start, last, ranks))
            found = place[found]
            changed = np.concatenate([found, found[start[found] > 0] - 1])
            after = np.where(last[changed], OTHER, symbols[np.minimum(changed + 1, len(symbols) - 1)])
            ranks[changed] = self._offers(symbols[changed], after, keys[owner[changed]], start[changed])
        owner, symbols = (np.concatenate(c) for c in zip(*done)) if done else (owner, symbols)
        order = np.argsort(owner, kind="stable")
        return owner[order], symbols[order]

    def _candidates(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every merge that a word can be offered: its first character and its piece,
        word by word, and how many each word has."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        chars = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
        owner, stop = np.repeat(np.arange(len(words)), lengths), np.repeat(np.cumsum(lengths), lengths)
        at, node, length, found = np.arange(len(chars)), np.zeros(len(chars), np.int64), 0, []
        while len(at):
            key = node << 21 | chars[at + length]
            place = np.minimum(np.searchsorted(self.steps, key), len(self.steps) - 1)
            on = self.steps[place] == key
            at, node, length = at[on], self.nodes[place[on]], length + 1
            if length > 1:
                whole = self.ends[node] >= 0
                found.append((at[whole], self.ends[node[whole]]))
            on = at + length < stop[at]
            at, node = at[on], node[on]
        at, merged = (np.concatenate(c) for c in zip(*found)) if found else (at, node)
        order = np.argsort(at, kind="stable")
        at, merged = at[order], merged[order]
        return at - (stop - lengths[owner])[at], merged, np.bincount(owner[at], minlength=len(words))

    def _alike(self, words: list[str], word: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One occurrence for each distinct word and choice of skipped candidates, and
        which of these each occurrence is like.  A word with more than 64 candidates
        is like no other."""
        start, merged, counts = self._candidates(words)
        first = np.cumsum(counts) - counts
        skipped, left = np.zeros(len(word), np.uint64), np.flatnonzero(counts[word] <= 64)
        for k in range(64):
            left = left[counts[word[left]] > k]
            if not len(left):
                break
            at = first[word[left]] + k
            skipped[left] |= (~self._kept(keys[left], start[at], merged[at])).astype(np.uint64) << np.uint64(k)
        alone = np.flatnonzero(counts[word] > 64)
        skipped[alone] = alone
        order = np.lexsort((skipped, word))
        new = np.ones(len(word), bool)
        new[1:] = (np.diff(word[order]) != 0) | (np.diff(skipped[order]) != 0)
        like = np.empty(len(word), np.int64)
        like[order] = np.cumsum(new) - 1
        return order[new], like

    def segment(self, words: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after the other, and how many each has."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.symbols[np.frombuffer("".join(words).encode("utf-32-le"), "<u4")]
        owner = np.repeat(np.arange(len(words)), lengths)
        short = lengths[owner] <= SHORT
        parts = [self._together(symbols[short], owner[short], keys)]
        ends = np.cumsum(lengths)
        for i in np.flatnonzero(lengths > SHORT).tolist():
            own = np.array(self._agenda(symbols[ends[i] - lengths[i]:ends[i]], keys[i]))
            parts.append((np.full(len(own), i), own))
        owner, symbols = (np.concatenate(c) for c in zip(*parts))
        order = np.argsort(owner, kind="stable")
        owner, symbols = owner[order], symbols[order]
        # Characters without a piece become their UTF-8 bytes.
        other = np.flatnonzero(symbols >= OTHER)
        if len(other):
            raw = [chr(c).encode() for c in (symbols[other] - OTHER).tolist()]
            width = np.ones(len(symbols), np.int64)
            width[other] = [len(r) for r in raw]
            owner, symbols = np.repeat(owner, width), np.repeat(symbols, width)
            symbols[symbols >= OTHER] = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        return symbols, np.bincount(owner, minlength=len(words))

    def encode(self, texts: list[str], doc_ids: np.ndarray) -> list[np.ndarray]:
        """The sampled ids of each text; an empty text has none.

        The text is part of its document's key: documents without an id differ, too."""
        units = [UNIT.findall(f" {text}") if text else [] for text in texts]
        counts = np.fromiter(map(len, units), np.int64, len(units))
        coded = pa.array([u for own in units for u in own], pa.string()).dictionary_encode()
        word, ends = coded.indices.to_numpy().astype(np.int64), np.cumsum(counts)
        own = np.fromiter((xxhash.xxh3_64_intdigest(t, self.seed) for t in texts), np.uint64, len(texts))
        place = spans(np.zeros(len(texts), np.int64), counts).astype(np.uint64)
        keys = mix(np.repeat(mix(own ^ mix(doc_ids.astype(np.uint64))), counts) + place)
        chosen, like = self._alike(coded.dictionary.to_pylist(), word, keys)
        parts = [self.segment(coded.dictionary.take(pa.array(word[some])).to_pylist(), keys[some])
                 for some in np.split(chosen, range(TOGETHER, len(chosen), TOGETHER))]
        ids, lengths = (np.concatenate(c) for c in zip(*parts))
        starts = np.cumsum(lengths) - lengths
        return [ids[spans(starts[own], lengths[own])] for own in np.split(like, ends[:-1])] if len(texts) else []

    def decode(self, ids: np.ndarray) -> str:
        """The text behind any segmentation."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode()[1:]


@cache
def segmenter(path: str, seed: int, skipped: float) -> Segmenter:
    return Segmenter(path, seed, skipped)


def sampled_tokens(documents: DataFrame, vocabulary: str, seed: int = 0, skipped: float = SKIPPED) -> DataFrame:
    """Each document's sampled ids, checked by decoding them.

    A null text is empty."""
    def encode(batches):
        own = segmenter(vocabulary, seed, skipped)
        for part in slices(batches, max_bytes=8_000_000):
            texts = part.column("text").fill_null("").to_pylist()
            doc_ids = part.column("doc_id").fill_null(0).to_numpy().astype(np.uint64)
            ids = own.encode(texts, doc_ids)
            decoded = [own.decode(i) for i in ids]
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.concatenate(ids).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(lengths), pa.array([zlib.crc32(i.astype("<u4")) for i in ids], pa.int64()),
                 pa.array([zlib.crc32(d.encode()) for d in decoded], pa.int64()),
                 pa.array([a == b for a, b in zip(texts, decoded)]),
                 pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), pa.array(flat))],
                [c.split()[0] for c in ROWS.split(", ")])
    return documents.select("doc_id", "text").mapInArrow(encode, ROWS)


def document_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sampled segmentation of every stored document."""
    return sampled_tokens(read_table(spark, data_dir, "documents", ("doc_id", "text")), vocabulary_path(VOCABULARY))
