"""Operators for training data against plain Python versions, on small tables
with nulls, empty texts, repeated rows, ties and clashing column names."""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sluice.llm import packing, quality, sharding, similarity, topk, warc
from sluice.llm.elias_fano import EliasFano
from sluice.llm.language_model import fit, scored
from sluice.llm.merge_dropout import VOCABULARY, Segmenter
from sluice.llm.passages import without_repeats
from sluice.llm.storage import new_folder, open_file
from sluice.llm.token_files import TokenFile, read_tokens, write_tokens
from sluice.llm.tokens import vocabulary_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def text(seed: int, n: int) -> str:
    draw = np.random.default_rng(seed)
    return " ".join(f"w{i}" for i in draw.integers(0, 5000, n))


COMMON = text(99, 60)
TEXTS = [None, "", " \n\t ", "one", "one", "two words", text(1, 200), text(1, 200), text(1, 199) + " end",
         text(2, 80) + " " + COMMON, COMMON + " " + text(3, 90), text(4, 3000), "a b c " * 40, "Ünï 😀 ▁ x\x0by"]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("n", F.lit(1)).repartition(3)


def test_similar_groups(documents):
    sets = {}
    for i, t in enumerate(TEXTS):
        w = WORD.findall((t or "").lower())
        sets[i] = {tuple(w[k:k + 3]) for k in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} - {()}
    expected = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                expected[b] = min(expected[b], expected[a])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.similar_groups(documents, 3, 90).collect()}
    assert got == {i: (len(sets[i]), expected[i]) for i in sets}


def test_repeated_passages(documents):
    words = [WORD.findall(t or "") for t in TEXTS]
    seen = [tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34)]
    for r in without_repeats(documents).collect():
        own = words[r.doc_id]
        gone = {j for i in range(len(own) - 34) if seen.count(tuple(own[i:i + 35])) > 1 for j in range(i, i + 35)}
        assert (r.n_words, r.n_removed) == (len(own), len(gone))
        assert r.kept == " ".join(w for i, w in enumerate(own) if i not in gone)


def test_repeated_runs_form_paths_that_end_where_the_text_branches(spark):
    """Against a graph built edge by edge, on texts of few words that branch and loop."""
    window, draw = 4, np.random.default_rng(5)
    texts = [" ".join("abc"[i] for i in draw.integers(0, 3, n)) for n in draw.integers(0, 30, 25)]
    texts += ["p q r s t u v w x y", "1 p q r s t u v w x y 2", "r s t u v w 3", "k l " * 9, None, "p q r"]
    words = [(t or "").split() for t in texts]
    runs = [[tuple(w[i:i + window]) for i in range(len(w) - window + 1)] for w in words]
    counts = Counter(r for own in runs for r in own)
    edges = {r for r, n in counts.items() if n > 1}
    into, out = Counter(r[1:] for r in edges), Counter(r[:-1] for r in edges)
    path = {r: r for r in edges}
    for a in edges:
        for b in edges:
            if a[1:] == b[:-1] and into[a[1:]] == out[a[1:]] == 1:
                old, new = path[b], path[a]
                path = {r: new if p == old else p for r, p in path.items()}
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_removed, r.n_passages) for r in without_repeats(table, window).collect()}
    assert got == {i: (len({j for k, r in enumerate(own) if r in edges for j in range(k, k + window)}),
                       len({path[r] for r in own if r in edges})) for i, own in enumerate(runs)}


def test_one_row_of_repeated_documents_keeps_its_text(spark):
    rows = [(7, text(1, 200)), (7, text(1, 200)), (8, text(1, 200)), (None, text(1, 200)), (7, text(5, 90)),
            (None, text(6, 90)), (None, text(6, 90)), (9, ""), (9, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = corpus_pipeline.drop_near_copies(spark, table, "")
    expected = [rows[0], *rows[4:6], *rows[7:]]
    assert sorted(map(repr, map(tuple, left.collect()))) == sorted(map(repr, expected))
    whole = corpus_pipeline.cut_passages(spark, left, "")
    assert sorted(map(repr, map(tuple, whole.collect()))) == sorted(map(repr, expected))


def test_passages_are_cut_whatever_the_ids(spark):
    shared = text(40, 50)
    rows = [(7, shared + " " + text(41, 60), 1), (7, text(42, 70), 2), (None, text(43, 45) + " " + shared, 3), (None, None, 4),
            (8, "  two\n words ", 5)]
    table = spark.createDataFrame(rows, "doc_id long, text string, _kept int").repartition(3)
    got = {r["_kept"]: tuple(r) for r in corpus_pipeline.cut_passages(spark, table, "").collect()}
    assert got == {1: (7, text(41, 60), 1), 2: rows[1], 3: (None, text(43, 45), 3), 4: rows[3], 5: rows[4]}


def test_short_sound_texts_survive_and_junk_goes(spark):
    sound = "The river was low that summer, and the men of the village went down to mend the old bridge by hand."
    rows = [(1, sound), (2, "$$$ WIN !!! <<>> $$$ CLICK !!! ### " * 5), (3, None), (4, " ")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r.doc_id for r in quality.sound_documents(table).collect()] == [1]


def test_quality_counts(documents):
    for r in quality.voted(quality.measured(documents)).collect():
        t, words = TEXTS[r.doc_id] or "", WORD.findall(TEXTS[r.doc_id] or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert r.n_symbols == sum(t.count(c) for c in quality.SYMBOLS)


def test_token_files_and_single_document(spark, documents):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(vocabulary_path())
    files = write_tokens(documents, new_folder(spark, "test"), vocabulary_path())
    start = 0
    for r in sorted(read_tokens(files).collect()):
        ids = library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids + [1]
        assert (r.start, r.n_tokens) == (start, len(ids))
        assert TokenFile(open_file(r.path)).document(r.doc_id).tolist() == ids
        start += len(ids)


def test_packing_uses_every_piece_once(documents):
    rows = packing.packed_documents(documents, vocabulary_path()).collect()
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= packing.CAPACITY
    assert {r.doc_id for r in rows} == set(range(len(TEXTS)))
    assert len(ends) == -(-sum(r.length for r in rows) // packing.CAPACITY)


def test_archive_round_trip(spark):
    page = "<p>" + "é" * 800
    rows = [(1, "http://a b/\n", page), (2, None, page), (3, "x", "short"), (4, "x", "short"), (5, "x", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in warc.read_bundles(warc.write_bundles(pages, new_folder(spark, "test"))).collect()}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert {i: r.refers_to for i, r in got.items()} == {1: 2, 2: None, 3: None, 4: None, 5: None}
    assert bytes(warc.Bundle(open_file(got[2].path)).page(2)[2]) == page.encode()


def test_top_k_with_ties_and_odd_vectors(spark):
    draw = np.random.default_rng(5)
    rows = [(i, [float(x) for x in draw.integers(-3, 4, 4)]) for i in range(300)]
    odd = [(1000, None), (1001, []), (1002, [1.0, None, 0.0, 0.0]), (1003, [float("nan")] * 4), (1004, [float("inf")] * 4)]
    df = spark.createDataFrame(rows + odd, "vec_id long, e array<double>").select("vec_id", topk.whole(F.col("e"), 1).alias("v"))
    got = {}
    for r in topk.top_k(df, df.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in (0, 100, 200):
        scores = [(-int(np.dot(v, rows[q][1])), i) for i, v in rows if i != q]
        assert got[q] == [(i, -s) for s, i in sorted(scores)[:10]]
    assert set(got) == {0, 100, 200}


def test_every_document_has_a_place_in_a_shard(spark, documents, tmp_path):
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    rows = sharding.document_shards(spark, str(tmp_path)).collect()
    data = {i: (t or "").encode() for i, t in enumerate(TEXTS)}
    assert {r.doc_id: (r["size"], r.text_crc32, r.law) for r in rows} == {
        i: (len(b) + 16, zlib.crc32(b), "bytes") for i, b in data.items()} and len(rows) == len(TEXTS)
    places = {}
    for r in rows:
        places.setdefault(r.shard, []).append(r.slot)
    assert set(places) <= set(range(40)) and all(sorted(p) == list(range(len(p))) for p in places.values())


def test_shard_maps_are_kept_by_version(spark, tmp_path):
    first = {0: 1, 1: 0, 2: 1}
    sharding.save_map(spark, str(tmp_path), 1, first)
    sharding.save_map(spark, str(tmp_path), 2, first | {2: 0})
    for version, expected in ((1, first), (2, first | {2: 0})):
        read = sharding.read_map(spark, str(tmp_path), version).collect()
        assert {r.virtual_slot: r.shard for r in read} == expected and {r.map_version for r in read} == {version}


def test_shards_balance_and_move_little():
    sizes = {i: 10 + i % 7 for i in range(1000)}
    before = sharding.first_map(sizes, 10, 1000)
    after = sharding.rebalanced(before, sizes, 11)
    loads = [sum(sizes[s] for s, x in after.items() if x == shard) for shard in range(11)]
    assert max(loads) - min(loads) <= 0.03 * sum(loads) / 11
    assert sum(before[s] != after[s] for s in before) <= 120


def test_elias_fano_finds_exactly_its_values():
    values = np.unique(np.random.default_rng(1).integers(0, 10**9, 5000))
    coded, asked = EliasFano.build(values), np.concatenate([values, values + 1, [0, 10**12]])
    place = {v: i for i, v in enumerate(values.tolist())}
    assert coded.find(asked).tolist() == [place.get(v, -1) for v in asked.tolist()]


def test_language_model_prefers_what_it_read(spark, documents):
    model = fit(documents)
    got = {r.doc_id: r for r in scored(documents, model).collect()}
    assert all(r.score < 0 and r.n_known == r.n_tokens for r in got.values())
    assert got[11].score > got[11].base_score


def test_sampled_tokens_decode_and_match_the_library():
    from sentencepiece import SentencePieceProcessor
    path = vocabulary_path(VOCABULARY)
    texts = [t or "" for t in TEXTS]
    library, plain = SentencePieceProcessor(model_file=path), Segmenter(path, skipped=0.0)
    none = np.zeros(len(texts), np.int64)
    assert [i.tolist() for i in plain.encode(texts, none)[:-1]] == [library.encode(t) for t in texts[:-1]]
    first, second = (Segmenter(path, seed) for seed in (1, 2))
    a, b = first.encode(texts, none), second.encode(texts, none)
    assert [first.decode(i) for i in a] == texts == [second.decode(i) for i in b]
    assert a[6].tolist() != b[6].tolist()


def test_language_model_uses_two_words_of_context(spark):
    lines = ["a x b", "c x d"] * 20 + ["a x b e", "", None, "b a"]
    asked = ["a x b", "a x d", "c x d", "c x b", "zz x b", "a", ""]
    model = fit(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string").repartition(3))
    got = {r.doc_id: r.score for r in scored(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), model).collect()}
    texts = [["</s>", *(t or "").split(), "</s>"] for t in lines]
    pairs = Counter(p for t in texts for p in zip(t, t[1:]))
    triples = Counter(p for t in texts for p in zip(t, t[1:], t[2:]))
    single = Counter(w for t in texts for w in t[1:])
    unseen = (sum(n == 1 for n in single.values()) + 1) / (single.total() + 2)

    def p(context, word):
        if not context:
            return (1 - unseen) * single[word] / single.total() if word in single else unseen
        seen = {g[-1]: n for g, n in (pairs, triples)[len(context) - 1].items() if g[:-1] == context}
        if not seen:
            return p(context[1:], word)
        # A word's successors are counted against all of its occurrences.
        total = single[context[0]] if len(context) == 1 else sum(seen.values())
        return max(seen.get(word, 0) - 0.75, 0) / total + 0.75 * len(seen) / total * p(context[1:], word)

    for i, t in enumerate(asked):
        words = ["</s>", *t.split(), "</s>"]
        expected = sum(np.log10(p(tuple(words[max(0, k - 2):k]), words[k])) for k in range(1, len(words)))
        assert expected - 0.04 * len(words) <= got[i] <= expected + 1e-9  # frequencies are rounded down
    assert got[0] > got[1] + 0.5 and got[2] > got[3] + 0.5


def test_each_occurrence_of_a_word_is_sampled_on_its_own():
    own, word = Segmenter(vocabulary_path(VOCABULARY), 1), "internationalization"
    units = [f" {word}"] * 400 + [" the"] * 400
    texts = [" ".join([word] * 400 + ["the"] * 400)] * 2
    first, second = own.encode(texts, np.array([1, 2]))
    assert first.tolist() != second.tolist()
    pieces = [own.bytes_of[i].decode() for i in first.tolist()]
    assert len({tuple(w.split("|")) for w in "|".join(pieces).split("| ")}) > 20
    # Occurrences that share a segmentation have the one they would get alone.
    draw = np.random.default_rng(3).integers(0, 2**63, len(units)).astype(np.uint64)
    chosen, like = own._alike([f" {word}", " the"], np.repeat([0, 1], 400), draw)
    assert len(chosen) < len(units)

    def segments(which):
        ids, lengths = own.segment([units[i] for i in which], draw[which])
        return [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])]
    shared = segments(chosen)
    assert [shared[i] for i in like] == segments(np.arange(len(units)))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert similarity.similar_groups(none).count() == 0
    assert without_repeats(none).count() == 0
    assert quality.sound_documents(none).count() == 0
    assert packing.packed_documents(none, vocabulary_path()).count() == 0
    assert scored(none, fit(none)).count() == 0
    assert read_tokens(write_tokens(none, new_folder(spark, "test"), vocabulary_path())).count() == 0
