"""Learned operators: held-out accuracy on made-up texts, exact counts, odd and empty rows."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from marquee.llm import language, mixing, near_duplicates, neighbours, packing, quality, secrets, suffix_tree_lm, toxicity

DOCS = "doc_id long, text string, lang string, source string, spans string"
PARTS = {"xx": ["ka", "to", "mi", "ru"], "yy": ["sch", "ein", "ber", "ung"]}


def sentence(rng, lang, words=12):
    return " ".join("".join(rng.choices(PARTS[lang], k=rng.randint(1, 4))) for _ in range(words)).capitalize() + "."


def test_languages_of_plain_and_switching_texts(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, "xx" if i % 2 else "yy", 30), "xx" if i % 2 else "yy", "s", "") for i in range(200)]
    field = language.learn_field(spark.createDataFrame(rows, DOCS))
    mixed = sentence(rng, "xx", 20) + " " + sentence(rng, "yy", 60)
    tests = [(1, sentence(rng, "xx"), None, None, ""), (2, mixed, None, None, ""), (3, None, None, None, ""), (4, "12 ... 3", None, None, ""), (4, "“\U0001f600", None, None, "")]
    found = language.label_languages(spark.createDataFrame(tests, DOCS), field).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["xx", "yy", "und", "und", "und"]
    assert [(r.lang, r.words) for r in found[1].runs] == [("xx", 20), ("yy", 60)]
    again = [(3, tests[0][1], None, None, ""), (None, mixed, None, None, ""), (None, "12", None, None, "")]
    kept = language.keep_identified(spark.createDataFrame(tests + again, DOCS), field)
    assert kept.columns == [c.split()[0] for c in DOCS.split(", ")] and sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3]


def test_offending_sentences_are_located(spark):
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(400):
        parts = [sentence(rng, "xx") for _ in range(5)]
        if i % 4 == 0:
            parts[i % 5] = parts[i % 5].replace(" ", " gnarfle ", 1)  # an insult made up for this test
        start = "İ" * 10 + ". " if i >= 300 else ""  # lower-casing this letter makes it longer
        rows.append((i, start + " ".join(parts), "xx", "s", ""))
        labels.append((i, int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, DOCS)
    model = toxicity.learn_toxicity(docs, spark.createDataFrame(labels[:300], "doc_id long, toxic int"))
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).where("doc_id >= 300").collect()}
    texts = {r[0]: r[1] for r in rows}
    for i, row in found.items():
        assert (row.score >= 0.3) == (i % 4 == 0)
        assert ["gnarfle" in texts[i][s.start : s.end] and texts[i][s.start].isupper() for s in row.sentences] == [True] * (i % 4 == 0)


def test_secrets_of_known_and_similar_form(spark):
    rng = random.Random(4)
    code = lambda n: "".join(rng.choices("0123456789abcdef", k=n))  # credentials made up for this test
    rows = [(i, f"é some words then token = \"{code(40)}\" and more", "", "", "") for i in range(50)]
    rows += [(100, None, "", "", ""), (101, "secret=token: abcdefgh", "", "", ""), (102, f"see {code(20)} here 4111111111111111", "", "", "")]
    docs = spark.createDataFrame(rows, DOCS)
    found = {r.doc_id: r.spans for r in secrets.find_credentials(docs, secrets.learn_credentials(docs)).collect()}
    text = rows[0][1]
    assert [(s.kind, s.text) for s in found[0]] == [("assign", text[18:67]), ("hex", text[27:67])]
    assert found[100] == [] and found[101] == []
    assert [(s.kind, s.start, s.end) for s in found[102]] == [("format", 4, 24)]


def test_common_paths_are_no_credentials(spark):
    rng = random.Random(10)
    code = lambda: "".join(rng.choices("0123456789abcdef", k=40))  # credentials made up for this test
    path = lambda i: f"20{10 + i % 15}/{1 + i % 12}/{10 + i % 18}/article"
    rows = [(i, f"some plain words of {path(i)} and {path(i + 7)} then token = {code()}", "", "", "") for i in range(60)]
    docs = spark.createDataFrame(rows, DOCS)
    found = secrets.find_credentials(docs, secrets.learn_credentials(docs)).collect()
    assert all([s.kind for s in r.spans] == ["assign", "hex"] for r in found)


def test_unigram_scores_are_exact_and_the_tree_is_a_distribution(spark):
    rng = random.Random(5)
    texts = [None, "", "A a b \x0b a", *(sentence(rng, "yy", 40) for _ in range(60))]
    docs = spark.createDataFrame([(i % 50, t, "", "", "") for i, t in enumerate(texts)], DOCS)
    train = docs.where("doc_id >= 10")
    split = lambda t: [*(t or "").encode().lower().split(), "end"]
    counts = Counter(w for r in train.collect() for w in split(r.text))
    size = counts.total()
    base = lambda t: sum(math.log10((counts[w] + 0.1) / (size + 0.1 * (len(counts) + 1))) for w in split(t))
    found = suffix_tree_lm.score_texts(docs, train).collect()
    want = sorted((i % 50, len(split(t)), sum(counts[w] > 0 for w in split(t)), round(base(t), 6)) for i, t in enumerate(texts))
    assert sorted((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found) == want
    assert all(r.train_tokens == size and r.score < 0 for r in found)
    tree = suffix_tree_lm.grow_tree(suffix_tree_lm.corpus_counts(train))
    for context in (b"", b"s", b"sch", b"\nein b"[:5], b"zzzzz"):
        code = int.from_bytes(context, "big") << 8
        codes = np.array([code | byte for byte in range(256)], np.uint64)
        assert np.exp(tree.log_chance(codes)).sum() == pytest.approx(1)
        assert tree.score(codes) == pytest.approx(tree.log_chance(codes), abs=1e-4)


def test_joined_contexts_score_as_those_that_travel(spark, monkeypatch):
    rng = random.Random(8)
    texts = [None, "", "zq zq", *(sentence(rng, "yy", 40) for _ in range(60))]
    docs = spark.createDataFrame([(i, t, "", "", "") for i, t in enumerate(texts)], DOCS)
    train = docs.where("doc_id >= 10")
    scores = []
    for share in (0, 0.01, 2):
        monkeypatch.setattr(suffix_tree_lm, "COMMON_CONTEXT", share)
        scores.append([r.score for r in suffix_tree_lm.score_texts(docs, train).orderBy("doc_id").collect()])
    assert scores[1] == pytest.approx(scores[0], rel=1e-5) and scores[2] == pytest.approx(scores[0], rel=1e-5)


def test_more_text_drops_no_context(spark):
    docs = spark.createDataFrame([("qjxxx " * 60,), ("qjwww " * 60,)], "text string")
    code = lambda text: int.from_bytes(text, "big")
    asked = spark.createDataFrame([(code(b" qjxxx"),)], "key long")
    scores = []
    for filler in (100, 10**10):
        more = spark.createDataFrame([(False, code(b"aaaaaa"), filler)], "is_word boolean, key long, n long")
        scores.append(suffix_tree_lm.rare_scores(suffix_tree_lm.corpus_counts(docs).union(more), asked).first().score)
    assert scores == pytest.approx([0, 0], abs=0.1)


def test_noise_is_told_from_prose_without_labels(spark):
    rng = random.Random(6)
    noisy = [lambda t: t.replace(" ", "### "), lambda t: t.upper().replace(" ", "!! "), lambda t: " ".join(t.split()[0] for _ in range(60)), lambda t: t.replace(" ", " | ")]
    rows = [(i, noisy[i // 8 % 4](t) if i % 8 == 0 else t, "", "", "") for i in range(800) for t in [" ".join(sentence(rng, "yy") for _ in range(6))]]
    docs = spark.createDataFrame(rows, DOCS)
    found = quality.score_quality(docs, quality.learn_quality(docs)).collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 8 != 0) for r in found) >= 790


def test_neighbours_against_all_products(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(600, 16)) * rng.uniform(0.5, 2, (600, 1))
    vectors[300:340] = vectors[0]
    vectors = vectors.astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (1060, [1.0, None] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=10).collect()
    exact = vectors.astype(float) @ vectors.T.astype(float)
    hits = 0
    for query in range(0, 600, 20):
        got = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r for r, _, _ in got] == list(range(1, 11))
        assert [s for _, _, s in got] == pytest.approx([exact[query, v] for _, v, _ in got])
        best = [v for v in sorted(range(600), key=lambda v: (-exact[query, v], v)) if v != query][:10]
        hits += len({v for _, v, _ in got} & set(best))
    assert {r.query_id for r in found} == set(range(0, 600, 20)) and hits >= 0.9 * 300


@pytest.mark.parametrize("count, block_rows", [(15, 4096), (15, 4), (400, 4096), (400, 100)])
def test_few_rows_and_one_long_vector_leave_no_query_short(spark, monkeypatch, count, block_rows):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", block_rows)
    vectors = np.random.default_rng(9).normal(size=(count, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[3] *= 10
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 5 = 0")).collect()
    assert Counter(r.query_id for r in found) == {i: min(20, count - 1) for i in range(0, count, 5)}
    products = vectors @ vectors[3]
    near = {i for i in range(0, count, 5) if products[i] > 4}
    assert near <= {r.query_id for r in found if r.vec_id == 3}


def test_repeated_vectors_hide_no_neighbour(spark):
    rows = [(1, [1.0, 0.0])] * 30 + [(i, [1.0, 0.0]) for i in range(2, 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id = 7"), k=5).collect()
    assert sorted((r.rank, r.vec_id, r.score) for r in found) == [(i, i, 1.0) for i in range(1, 6)]


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], DOCS)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    results = [
        near_duplicates.near_duplicate_groups(docs),
        language.label_languages(docs, language.learn_field(docs)),
        toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))),
        secrets.find_credentials(docs, secrets.learn_credentials(docs)),
        suffix_tree_lm.score_texts(docs, docs),
        quality.score_quality(docs, quality.learn_quality(docs)),
        mixing.mix_sources(docs),
        packing.pack_tokens(docs, packing.read_ranks()),
        neighbours.nearest_neighbours(vectors, vectors),
    ]
    assert [df.count() for df in results] == [0] * len(results)


def test_hashing_finds_most_neighbours_among_ever_fewer_candidates(spark):
    rng = np.random.default_rng(11)
    shares = []  # of all vectors that a query is compared with
    for count in (400, 4000):
        vectors = rng.normal(size=(count, 32)) + rng.normal(size=(count // 20, 32)).repeat(20, axis=0)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        table = spark.createDataFrame([(i, 0, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, span int, embedding array<float>")
        found = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=10)
        products = vectors[::20] @ vectors.T
        products[np.arange(count // 20), np.arange(0, count, 20)] = -1
        best = {(20 * q, int(v)) for q, row in enumerate(np.argsort(-products, axis=1)[:, :10]) for v in row}
        assert len(best & {(r.query_id, r.vec_id) for r in found.collect()}) >= 0.9 * len(best)
        buckets = defaultdict(set)
        for r in neighbours._hashed(table, 0, neighbours.TABLES).collect():
            buckets[r.bucket, r.seconds[0]].add(r.vec_id)
        met = defaultdict(set)
        for r in neighbours._hashed(table.where("vec_id % 200 = 0"), neighbours.bucket_share(count), neighbours.TABLES).collect():
            met[r.vec_id].update(*(buckets[r.bucket, second] for second in r.seconds))
        shares.append(sum(map(len, met.values())) / len(met) / count)
    assert shares[1] < 0.8 * shares[0]
