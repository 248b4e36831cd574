"""Repeated stretches of words against a search through all periods."""

import numpy as np

from sluice.llm import runs


def all_runs(words):
    """Every run of at least six words and four periods, by start and period."""
    found, n = set(), len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            own = words[start:start + length]
            smaller = any(own[p:] == own[:-p] for p in range(1, period))
            if end > start and length >= max(6, 4 * period) and not smaller:
                found.add((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def random_words(draw) -> list[str]:
    n, kinds = draw.integers(0, 70), draw.integers(1, 5)
    words = [f"w{i}" for i in draw.integers(0, kinds, n)]
    if n and draw.random() < 0.6:
        first, period = draw.integers(0, n), draw.integers(1, 9)
        words[first:] = (words[first:first + period] * n)[:n - first]
    if n and draw.random() < 0.4:
        words[draw.integers(0, n)] = "other"
    return words


def test_runs_equal_those_of_a_full_search(spark):
    draw = np.random.default_rng(8)
    texts = [random_words(draw) for _ in range(600)] + [["a"] * 5, ["a"] * 6, ["a", "b"] * 4, ["a", "b"] * 400]
    rows = [(i, " \n".join(t)) for i, t in enumerate(texts)] + [(None, "x " * 9), (None, None), (3, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as runs").repartition(3)
    for r in runs.periodic_runs(table).collect():
        if r.doc_id is None or not r.n_words:
            assert [tuple(x) for x in r.runs] == ([(0, 9, 1)] if r.n_words else [])
            continue
        words = texts[r.doc_id]
        expected = all_runs(words)
        gone = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert [tuple(x) for x in r.runs] == expected
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_common_prefixes():
    draw = np.random.default_rng(2)
    for kinds in (1, 2, 50):
        text = draw.integers(1, kinds + 1, 200)
        a, b = (x[draw.permutation(200)] for x in (np.arange(200), np.arange(200)))
        a, b = a[a != b], b[a != b]
        expected = [next((k for k in range(200) if max(i, j) + k >= 200 or text[i + k] != text[j + k]), 200)
                    for i, j in zip(a.tolist(), b.tolist())]
        assert runs.CommonPrefixes(text)(a, b).tolist() == expected


def test_a_long_text_with_a_long_period(spark):
    words = [f"w{i}" for i in np.random.default_rng(3).integers(0, 900, 10_000)] * 5
    table = spark.createDataFrame([(1, "first " + " ".join(words))], "doc_id long, text string")
    assert [tuple(x) for x in runs.periodic_runs(table).first().runs] == [(1, 50_000, 10_000)]


def test_no_documents(spark):
    assert runs.periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
