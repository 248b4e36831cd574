"""Words and word hashes of whole texts, one Arrow batch at a time.

A word is a run of characters other than the ASCII white space characters
(blank, tab, line feed, vertical tab, form feed, carriage return).  Splitting
and hashing work on whole columns, so Python code runs once for each distinct
word of a batch, not once for each word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Texts handled at once, in bytes; a longer text is a slice of its own.
SLICE_BYTES = 12_000_000


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that ``column`` has at most ``max_bytes`` in each
    slice (or one row), which bounds a task's memory."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array, lower: bool = False) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in order, and where each text's words start
    (one more entry than texts).  ``lower`` changes A-Z to a-z.  A null text
    has no words."""
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    bounds = lists.offsets.to_numpy().astype(np.int64)
    words = lists.values.slice(bounds[0], bounds[-1] - bounds[0]) if len(texts) else lists.values
    bounds = bounds - bounds[0]
    full = pc.greater(pc.binary_length(words), 0)
    if not pc.all(full, min_count=0).as_py():  # leading and trailing white space leaves empty strings
        before = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False), dtype=np.int64)])
        words, bounds = words.filter(full), before[bounds]
    return words, bounds


def coded_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every distinct word, and for each word which one it is."""
    coded = words.dictionary_encode()
    distinct = coded.dictionary.cast(pa.binary() if pa.types.is_string(words.type) else pa.large_binary())
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct.to_pylist()), np.uint64, len(distinct))
    return hashes, coded.indices.to_numpy()


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of every word."""
    hashes, codes = coded_words(words)
    return hashes[codes]


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values one to one (the finalizer of the splitmix64 generator)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` words starting at each position.

    Runs may span two texts; callers leave those out.  A polynomial over the
    word hashes, built from runs of powers of two, so the cost grows with the
    logarithm of ``length``."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    base = 0x9E3779B97F4A7C15
    power, size, have = mix(hashes), 1, None
    taken = 0
    while True:
        if length & size:
            part = power[taken:taken + n]
            have = part.copy() if have is None else have * np.uint64(pow(base, size, 1 << 64)) + part
            taken += size
        if size * 2 > length:
            return mix(have)
        power = power[:-size] * np.uint64(pow(base, size, 1 << 64)) + power[size:]
        size *= 2


def run_starts(bounds: np.ndarray, length: int) -> np.ndarray:
    """The positions from which ``length`` words lie within one text."""
    counts = np.maximum(np.diff(bounds) - length + 1, 0)
    return spans(bounds[:-1], counts)


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """starts[0], starts[0]+1, ... for ``lengths[0]`` numbers, then the same for the next."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)
