"""Near copies by MinHash against all pairs compared in full."""

import re

import numpy as np

from sluice.llm import minhash, similarity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def text(seed: int, n: int) -> list[str]:
    return [f"w{i}" for i in np.random.default_rng(seed).integers(0, 3000, n)]


def altered(words: list[str], seed: int, changes: int) -> str:
    words, draw = list(words), np.random.default_rng(seed)
    for i in draw.integers(0, len(words), changes):
        words[i] = f"x{draw.integers(0, 10**6)}"
    return " ".join(words)


def grams(t):
    w = WORD.findall((t or "").lower())
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()}


def smallest_ids(rows, percent):
    """The smallest id reachable from each row over links."""
    sets, own = [grams(t) for _, t in rows], [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if own[a] > own[b] and x and 100 * len(x & y) >= percent * len(x | y):
                    own[a], changed = own[b], True
    return own


def test_groups_equal_those_of_all_pairs(spark):
    base = text(1, 400)
    texts = [None, "", " \n", "one", "One", "two words", "a b c d", " ".join(base), " ".join(base).upper()]
    # Copies of copies, each further from the first text, some of them out of reach.
    texts += [altered(base, i, i % 12) for i in range(40)] + [" ".join(text(i, 100)) for i in range(2, 30)]
    texts += [" ".join(base[:k]) for k in range(300, 400, 9)] + ["a b c " * 50, "A B C " * 60]
    rows = list(enumerate(texts))
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as n", "2 as set_id").repartition(3)
    for percent in (80, 85):
        got = {r.doc_id: r for r in minhash.near_copies(table, 5, percent).collect()}
        assert [got[i].component_id for i in range(len(texts))] == smallest_ids(rows, percent)
        assert all(got[i].n_shingles == len(grams(t)) and got[i].kept == (got[i].component_id == i) for i, t in rows)


def test_joined_groups_equal_those_of_all_pairs(spark):
    base = text(1, 400)
    texts = [None, "", "one", "One", "two words", "a b c d", "a b c d e f", "a b c d e f g", " ".join(base)]
    texts += [altered(base, i, i % 12) for i in range(30)] + [" ".join(text(i, 100)) for i in range(2, 20)]
    texts += [" ".join(base[:k]) for k in range(300, 400, 9)] + [altered(text(50, 12), i, i % 2) for i in range(8)]
    rows = list(enumerate(texts))
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.component_id for r in similarity.similar_groups(table, 5, 80).collect()}
    assert [got[i] for i in range(len(texts))] == smallest_ids(rows, 80)


def test_texts_that_share_passages_by_chance_are_not_candidates(spark):
    # Every text shares a short passage with each of two others.
    parts = [" ".join(text(i, 30)) for i in range(40)]
    rows = [(i, " ".join([*text(100 + i, 1000), parts[i], parts[(i + 1) % 40]])) for i in range(40)]
    rows += [(100, rows[0][1] + " end")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    sketch = spark.sparkContext.broadcast(similarity.frequency_sketch(table, 5))
    described = similarity.prefix_sets(table, 5, 80, sketch).cache()
    members = similarity.prefix_members(described, described.select("set_id", "n"), 80)
    near = {r.set_id for r in described.where("doc_id in (0, 100)").collect()}
    assert {r.set_id for r in members.select("set_id").distinct().collect()} == near


def test_versions_too_far_apart_are_told_apart_before_they_are_paired(spark, monkeypatch):
    base, met = text(1, 300), []
    # Each version shares most of the text with every other, but none is similar enough to another.
    rows = [(i, altered(base, i, 9)) for i in range(60)] + [(100, " ".join(base)), (101, altered(base, 500, 1))]

    def crossing_pairs(*args):
        pairs = crossing(*args)
        met.append(pairs.count())
        return pairs

    crossing = similarity.crossing_pairs
    monkeypatch.setattr(similarity, "crossing_pairs", crossing_pairs)
    got = {r.doc_id: r.component_id for r in similarity.similar_groups(
        spark.createDataFrame(rows, "doc_id long, text string"), 5, 80).collect()}
    assert [got[i] for i, _ in rows] == smallest_ids(rows, 80)
    assert sum(met) < len(rows)


def test_repeated_and_null_ids(spark):
    words = text(1, 200)
    a, b = " ".join(words), altered(words, 1, 1)
    rows = [(7, a), (7, a), (None, b), (3, b), (None, "alone"), (7, " ".join(text(2, 90)))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in minhash.near_copies(table).collect())
    n = len(grams(b))
    assert got == sorted([("7", 196, "3"), ("7", 196, "3"), ("None", n, "3"), ("3", n, "3"), ("None", 1, "None"), ("7", 86, "7")])


def test_signatures_estimate_similarity(spark):
    draw = np.random.default_rng(4)
    core, rest = draw.integers(0, 2**63, 8000).astype(np.uint64), draw.integers(0, 2**63, 2000).astype(np.uint64)
    found = minhash.minima(np.concatenate([core, core, rest]), np.array([0, 8000]))
    a, b = minhash.signatures(found).tolist()
    frame = spark.createDataFrame([(a, b)], "a array<long>, b array<long>")
    estimate = frame.select(minhash.estimated_similarity(frame.a, frame.b)).first()[0]
    assert abs(estimate - 0.8) < 0.15


def test_no_documents(spark):
    assert minhash.near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
