"""Token ids of whole texts, with every distinct word tokenized once.

The vocabulary splits texts at white space before anything else, so a text's
ids are the ids of its words in order.  Words repeat often; a process keeps the
ids of the words it has met and hands only new ones to the tokenizer.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sluice.llm.words import spans, split_words

WORD_VOCABULARY = "word_bpe_49k.json"
# Words whose ids a process keeps, about 30 bytes each, and ids it puts together at once.
KEPT_WORDS = 1_000_000
IDS_AT_ONCE = 500_000


def vocabulary_path(name: str = WORD_VOCABULARY, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordTokenizer:
    """Encodes texts with a tokenizer that never joins words."""

    def __init__(self, path: str, kept: int = KEPT_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.kept = kept
        self.words = pa.array([], pa.string())
        self.ids = np.empty(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _with(self, new: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all known and the ``new`` words, and where each word's ids end."""
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(new.to_pylist(), add_special_tokens=False)]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        flat = np.fromiter((i for ids in encoded for i in ids), np.uint32, int(lengths.sum()))
        ids, ends = np.concatenate([self.ids, flat]), np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
        if len(self.words) + len(new) <= self.kept:
            self.words, self.ids, self.ends = pa.concat_arrays([self.words, new]), ids, ends
        return ids, ends

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; a null text has none."""
        words, bounds = split_words(texts)
        coded = words.cast(pa.string()).dictionary_encode()
        distinct = coded.dictionary
        known = pc.index_in(distinct, value_set=self.words)
        new = known.is_null()
        place = pc.fill_null(known, 0).to_numpy().astype(np.int64)
        mask = new.to_numpy(zero_copy_only=False)
        place[mask] = len(self.words) + np.arange(int(mask.sum()))
        ids, ends = self._with(distinct.filter(new))
        codes = coded.indices.to_numpy()
        lengths = np.diff(ends)[place]
        word_ends = np.concatenate([[0], np.cumsum(lengths[codes])])
        text_ends = word_ends[bounds]
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(text_ends, text_ends[first] + IDS_AT_ONCE, "right")) - 1)
            part = codes[bounds[first]:bounds[last]]
            flat = ids[spans(ends[place[part]], lengths[part])]
            cuts = text_ends[first:last + 1] - text_ends[first]
            for a, b in zip(cuts[:-1], cuts[1:]):
                yield flat[a:b]
            first = last


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each Python process, which may serve many tasks."""
    return WordTokenizer(path)
