"""Repeated stretches of words within a text, found through suffix trees.

A run is a stretch of words that repeats with some period and that no
neighbouring word extends.  Every run holds a Lyndon root: a period that is the
longest word-wise Lyndon word at its place, under one of two opposite orders of
the vocabulary.  So each place of a text names two candidate periods, and a
candidate is extended to both sides as far as the text goes on repeating.

How far two places agree is answered in constant time.  The suffix tree of the
text, built by Ukkonen's algorithm, is walked once; the shallowest node between
two leaves of that tour is their lowest common ancestor, and its depth is the
length of what both suffixes share.  The tree of the reversed text answers for
the other direction.

Only long runs are asked for: at least four periods and six words.  In such a
run, all words but those of the first period were seen at most one period ago.
Stretches where that cannot be so are passed over before any tree is built, which
leaves little of ordinary prose.  A tree takes some 300 bytes a word while it is
built, for one stretch at a time.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sluice.llm.words import slices, split_words

# A run has at least so many periods and so many words.
PERIODS = 4
LEAST = 6

RUN = "struct<start:long,length:long,period:long>"


def suffix_tree(text: list[int], width: int) -> tuple[dict[int, int], list[int]]:
    """Ukkonen's suffix tree of numbers below ``width``; the last one occurs nowhere else.

    Nodes 0 to len(text) - 1 are the leaves of the suffixes that start there, the
    next is the root, and the others are inner nodes.  Returns the edges, node * width
    + first number to child, and every node's depth (leaves: above all others)."""
    n = len(text)
    root = n
    depth = [n + 1] * n + [0]
    place = list(range(n + 1))  # where a node's path can be read
    link = {root: root}
    edges: dict[int, int] = {}
    start, node = 0, root
    for end, symbol in enumerate(text):
        last = None
        while start <= end:
            length = end - start
            while depth[node] < length:
                child = edges[node * width + text[start + depth[node]]]
                if depth[child] > length:
                    break
                node = child
            if depth[node] == length:
                if last is not None:
                    link[last], last = node, None
                key = node * width + symbol
                if key in edges:
                    break
                edges[key] = start
            else:
                following = text[place[child] + length]
                if following == symbol:
                    break
                inner = len(depth)
                depth.append(length)
                place.append(start)
                edges[node * width + text[start + depth[node]]] = inner
                edges[inner * width + following] = child
                edges[inner * width + symbol] = start
                if last is not None:
                    link[last] = inner
                last = inner
            start += 1
            node = link[node]
    return edges, depth


class CommonPrefixes:
    """How many numbers two suffixes of a text have in common, in constant time."""

    def __init__(self, text: np.ndarray):
        """``text`` holds numbers from 1."""
        n, width = len(text) + 1, int(text.max(initial=0)) + 1
        edges, depth = suffix_tree([*text.tolist(), 0], width)
        keys = np.fromiter(edges.keys(), np.int64, len(edges))
        children = np.fromiter(edges.values(), np.int64, len(edges))
        del edges
        order = np.argsort(keys)
        parents, children = keys[order] // width, children[order]
        parent = np.zeros(len(depth), np.int64)
        parent[children] = parents
        tour = np.array(self.tour(n, children, np.searchsorted(parents, np.arange(n, len(depth) + 1))))
        leaves = np.flatnonzero(tour < n)
        self.rank = np.empty(n, np.int64)
        self.rank[tour[leaves]] = np.arange(n)
        # The node after a leaf hangs from the lowest common ancestor of that leaf and the next.
        least = np.array(depth)[parent[tour[leaves[:-1] + 1]]].astype(np.int32)
        self.least = [least]
        while 2 * (1 << len(self.least) - 1) <= len(least):
            half = 1 << len(self.least) - 1
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    @staticmethod
    def tour(root: int, children: np.ndarray, first: np.ndarray) -> list[int]:
        """All nodes, each before its children, and these in order of their first numbers."""
        kids, first = children[::-1].tolist(), (len(children) - first).tolist()
        found, waiting = [], [root]
        while waiting:
            node = waiting.pop()
            found.append(node)
            if node >= root:
                waiting += kids[first[node - root + 1]:first[node - root]]
        return found

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The common length of the suffixes at ``a`` and at other places ``b``."""
        low, high = np.minimum(self.rank[a], self.rank[b]), np.maximum(self.rank[a], self.rank[b])
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(low), np.int64)
        for k in np.unique(level).tolist():
            own = level == k
            found[own] = np.minimum(self.least[k][low[own]], self.least[k][high[own] - (1 << k)])
        return found


def next_lower(values: list[int]) -> list[int]:
    """For each value the place of the next lower one; the length where there is none."""
    found, waiting = [len(values)] * len(values), []
    for i, value in enumerate(values):
        while waiting and values[waiting[-1]] > value:
            found[waiting.pop()] = i
        waiting.append(i)
    return found


def runs(text: np.ndarray) -> np.ndarray:
    """(start, length, period) of all long runs in a sequence of numbers from 1."""
    n = len(text)
    ahead, back = CommonPrefixes(text), CommonPrefixes(text[::-1])
    place = np.arange(n)
    found = [np.empty((0, 3), np.int64)]
    for order in (ahead.rank[:n], -ahead.rank[:n]):
        period = np.array(next_lower(order.tolist())) - place
        i = place[(PERIODS * period <= n) & (place + period < n)]
        p = period[i]
        right = i + p + ahead(i, i + p)
        left = i.copy()
        inner = i > 0
        left[inner] -= back(n - i[inner], n - i[inner] - p[inner])
        length = right - left
        long = length >= np.maximum(LEAST, PERIODS * p)
        found.append(np.stack([left[long], length[long], p[long]], 1))
    return np.unique(np.concatenate(found), axis=0)


def repeating_stretches(codes: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int]]:
    """The stretches (first word, end) in which most words were seen shortly before.

    ``codes`` are the words of several texts, which start at ``bounds``.  No long run
    reaches beyond such a stretch and the third of its length before it."""
    n = len(codes)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((codes, text))
    again = (codes[order[1:]] == codes[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    since = np.full(n, n + 1)
    since[order[1:][again]] = (order[1:] - order[:-1])[again]
    inside = since <= n
    while True:
        edges = np.flatnonzero(np.diff(np.concatenate([[0], inside.view(np.int8), [0]])))
        starts, ends = edges[::2], edges[1::2]
        length = np.zeros(n, np.int64)
        length[inside] = np.repeat(ends - starts, ends - starts)
        still = inside & ((PERIODS - 1) * since <= length) & (length >= LEAST - 1)
        if still.sum() == inside.sum():
            return list(zip(starts.tolist(), ends.tolist()))
        inside = still


def text_runs(codes: np.ndarray, bounds: np.ndarray) -> dict[int, np.ndarray]:
    """The long runs of every text that has any, by start and period."""
    found: dict[int, list[np.ndarray]] = {}
    for start, end in repeating_stretches(codes, bounds):
        text = int(np.searchsorted(bounds, start, "right")) - 1
        first, last = bounds[text], bounds[text + 1]
        low, high = max(first, start - (end - start) // (PERIODS - 1) - 1), min(last, end + 1)
        own = runs(np.unique(codes[low:high], return_inverse=True)[1] + 1)
        own[:, 0] += low
        # One that ends where the stretch was cut may go on beyond it.
        whole = ((own[:, 0] > low) | (low == first)) & ((own[:, 0] + own[:, 1] < high) | (high == last))
        if whole.any():
            found.setdefault(text, []).append(own[whole] - [first, 0, 0])
    ordered = {}
    for text, parts in found.items():
        own = np.unique(np.concatenate(parts), axis=0)
        ordered[text] = own[np.lexsort((own[:, 2], own[:, 0]))]
    return ordered


def periodic_runs(documents: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for every document.

    ``runs`` lists the long runs by start and period: first word (from 0), number of
    words and smallest period.  ``collapsed`` has the words joined by one blank,
    without those that only repeat an earlier period of a run.  Null texts have no
    words; they and texts without long runs have an empty list.  Ids may be null or
    repeated; every row is answered on its own."""
    def find(batches):
        for part in slices(batches):
            words, bounds = split_words(part.column("text"))
            codes = words.dictionary_encode().indices.to_numpy()
            found = text_runs(codes, bounds)
            kept = np.ones(len(words), bool)
            for text, own in found.items():
                for start, length, period in own.tolist():
                    kept[bounds[text] + start + period:bounds[text] + start + length] = False
            left = np.concatenate([[0], np.cumsum(kept)])[bounds]
            # Texts may be long in all, so offsets have 64 bits.
            lists = pa.LargeListArray.from_arrays(pa.array(left), words.filter(pa.array(kept)).cast(pa.large_string()))
            joined = pa.compute.binary_join(lists, pa.scalar(" ", pa.large_string()))
            flat = np.array(list(chain.from_iterable(found[t].tolist() for t in sorted(found))), np.int64).reshape(-1, 3)
            ends = np.cumsum([0] + [len(found.get(t, ())) for t in range(part.num_rows)]).astype(np.int32)
            rows = pa.StructArray.from_arrays([pa.array(c) for c in flat.T], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(bounds)), pa.ListArray.from_arrays(pa.array(ends), rows),
                 joined.cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])
    return documents.select("doc_id", "text").mapInArrow(
        find, f"doc_id long, n_words long, runs array<{RUN}>, collapsed string")
