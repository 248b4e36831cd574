"""Drawing documents by their likeness to a target, against plain Python."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from sluice.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def buckets(text):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return [zlib.crc32(w.encode()) % 10_000 for w in WORD.findall(lower)]


def test_checksums_equal_those_of_the_standard_library():
    words = ["", "a", "é", "ab", "x" * 255, "x" * 256, "y" * 257, "z" * 5000, "数据", "ab"]
    for kind in (pa.string(), pa.large_string()):
        for array in (pa.array(words, kind), pa.array(["skipped", *words], kind)[1:]):
            assert resampling.checksums(array).tolist() == [zlib.crc32(w.encode()) for w in words]


def test_draw_equals_plain_python(spark):
    draw = np.random.default_rng(6)
    texts = [" ".join(f"W{i}-é{i % 7}," for i in draw.zipf(1.5, draw.integers(0, 60)) % 500) for _ in range(300)]
    texts += [None, "", "?! \x00 ~", "É ÀB" * 9, "one\xa0two " * 20, "k" * 300]
    target = [" ".join(f"w{i}" for i in range(40))] * 3 + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as rank")
    got = {r.doc_id: tuple(r) for r in resampling.resampled(
        docs.repartition(3), spark.createDataFrame([(t,) for t in target], "text string")).collect()}
    s, t = (Counter(b for x in side for b in buckets(x)) for side in (texts, target))
    all_s, all_t = s.total(), t.total()
    expected = {}
    for i, x in enumerate(texts):
        own = [math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000)))) for b in buckets(x)]
        weight = sum(own) // len(own) if own else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = (i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    able = sorted((r for r in expected.values() if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: place for place, r in enumerate(able[:len(able) // 10], 1)}
    assert got == {i: (*r, ranks.get(i)) for i, r in expected.items()}


def test_null_and_repeated_ids_and_no_documents(spark):
    rows = [(None, "a b " * 20), (None, None), (4, "a b " * 20), (4, "a b " * 20)]
    docs, target = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([], "text string")
    got = resampling.resampled(docs, target, percent=100).collect()
    assert len(got) == 4 and sorted(r["rank"] for r in got if r.n_features) == [1, 2, 3]
    assert resampling.resampled(docs.limit(0), target).count() == 0
