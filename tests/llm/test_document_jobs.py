"""The jobs over the tables ``documents`` and ``embeddings``, against plain evaluations of every fixed column."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest
import xxhash

from marquee.llm import decontamination, language, near_duplicates, neighbours, secrets, suffix_tree_lm, toxicity
from tests.conftest import data_dir
from tests.llm.test_duplicates_and_passages import brute_hits

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def texts(spark):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir('odd')}/documents.parquet").collect()}


def by_id(found, columns):
    assert found.columns[: len(columns)] == columns
    rows = found.collect()
    assert len(rows) == len({r[0] for r in rows})
    return {r[0]: r for r in rows}


def remainder(doc_id, modulus):
    return zlib.crc32(str(doc_id).encode()) % modulus


def fingerprint(text):
    words = (text or "").translate(LOWER).encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, texts):
    prints = {doc: fingerprint(text) for doc, text in texts.items()}
    values = np.array(list(prints.values()), np.uint64)
    ids, root = np.array(list(prints)), dict(zip(prints, prints))
    near = [ids[np.bitwise_count(values ^ v) <= 3].tolist() for v in values]
    changed = True
    while changed:
        changed = False
        for group in near:
            low = min(root[d] for d in group)
            changed |= any(root[d] != low for d in group)
            root.update(dict.fromkeys(group, low))
    rows = by_id(near_duplicates.document_groups(spark, data_dir("odd")), ["doc_id", "fingerprint", "component_id"])
    assert {d: (r.fingerprint, r.component_id) for d, r in rows.items()} == {d: (f"{prints[d]:016x}", root[d]) for d in texts}


def test_known_credentials(spark, texts):
    kinds = [
        ("assign", r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
        ("access", r"(AKIA)([A-Z0-9]+)", 16),
        ("hex", r"()([0-9a-f]+)", 24),
    ]
    columns = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    for doc, row in by_id(secrets.document_credentials(spark, data_dir("odd")), columns).items():
        found = [(m.start(), k, m.end()) for k, (_, pattern, least) in enumerate(kinds) for m in re.finditer(pattern, texts[doc] or "") if len(m[2]) >= least]
        base = [f"{kinds[k][0]}:{start}:{end}" for start, k, end in sorted(found)]
        assert row[1:5] == (*(sum(k == kind for _, k, _ in found) for kind in range(3)), hashlib.sha256(",".join(base).encode()).hexdigest())
        assert [s for s in row.spans.split(",") if s and not s.startswith("format")] == base


def test_credentials_are_found_without_their_names(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet").select("doc_id", "text")
    model = secrets.learn_credentials(docs)
    # Without its name, and too short for the pattern of long hexadecimal strings, only its form gives a credential away.
    named = re.compile(r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([0-9a-f]{20})[0-9a-f]+""")
    texts = [r.text for r in docs.collect() if named.search(r.text or "")]
    values = {m[1] for text in texts for m in named.finditer(text)}
    hidden = spark.createDataFrame([(i, named.sub(r"the value \1", text)) for i, text in enumerate(texts)], "doc_id long, text string")
    found = {span.text for r in secrets.find_credentials(hidden, model).collect() for span in r.spans if span.kind == "format"}
    assert len(values) > 20 and len(values & found) >= 0.9 * len(values)
    for ordinary in ("2023-10-12T10-11-12", "MAX_BUFFER_SIZE_LIMIT", "123e4567-e89b-12d3-a456-426614174000", "2023/10/12/article", "getElementsByClassName", "4041894974608795"):
        assert not model.looks_secret(ordinary)


def test_toxicity_and_languages(spark, texts):
    toxic = by_id(toxicity.document_toxicity(spark, data_dir("odd")), ["doc_id", "held_out", "score", "predicted"])
    spoken = by_id(language.document_languages(spark, data_dir("odd")), ["doc_id", "held_out", "lang_pred", "score"])
    assert toxic.keys() == spoken.keys() == texts.keys()
    for doc, text in texts.items():
        assert toxic[doc].held_out == (remainder(doc, 4) == 2) and spoken[doc].held_out == (remainder(doc, 5) == 0)
        assert 0 <= toxic[doc].score <= 1 and toxic[doc].predicted == (toxic[doc].score >= 0.3) and 0 <= spoken[doc].score <= 1
        assert (spoken[doc].lang_pred == "und") == (not any(c.isalpha() for c in text or ""))


def test_scores_of_single_words(spark, texts):
    split = {doc: [*(text or "").translate(LOWER).encode().split(), None] for doc, text in texts.items()}
    counts = Counter(w for doc, words in split.items() if remainder(doc, 10) for w in words)
    total, distinct = counts.total(), len(counts)
    rows = by_id(suffix_tree_lm.document_scores(spark, data_dir("odd")), ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    assert rows.keys() == texts.keys()
    for doc, words in split.items():
        base = sum(log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        assert rows[doc][1:5] == (remainder(doc, 10) == 0, len(words), sum(counts[w] > 0 for w in words), total)
        assert rows[doc].base_score == pytest.approx(base, rel=1e-9) and rows[doc].score < 0


def test_contamination(spark, texts):
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{data_dir('odd')}/benchmark.parquet").collect()]
    short = {doc: text for doc, text in texts.items() if len(text or "") < 1500}
    columns = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    rows = by_id(decontamination.document_contamination(spark, data_dir("odd")), columns)
    assert rows.keys() == texts.keys()
    for doc, n_words, n_hit, found in brute_hits(list(short.items()), items):
        assert tuple(rows[doc]) == (doc, n_words, n_hit, len(found), hashlib.sha256(",".join(found).encode()).hexdigest(), n_hit > 0)


@pytest.mark.parametrize("tables", ["odd", "sf0.1"])
def test_neighbours(spark, tables):
    rows = spark.read.parquet(f"{data_dir(tables)}/embeddings.parquet").collect()
    usable = {r.vec_id: np.array(r.embedding, float) for r in rows if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)}
    ids, matrix = np.array(list(usable)), np.array(list(usable.values()))
    found, hits = defaultdict(list), 0
    for r in neighbours.embedding_neighbours(spark, data_dir(tables)).collect():
        assert r.score == pytest.approx(usable[r.query_id] @ usable[r.vec_id], abs=1e-12)
        found[r.query_id].append((r.rank, -r.score, r.vec_id))
    assert found.keys() == {i for i in usable if i % 20 == 0}
    for query, near in found.items():
        assert [rank for rank, _, _ in sorted(near)] == list(range(1, 21)) and [n[1:] for n in sorted(near)] == sorted(n[1:] for n in near)
        products = np.where(ids == query, -np.inf, matrix @ usable[query])
        hits += len({v for _, _, v in near} & set(ids[np.argsort(-products)[:20]].tolist()))
    assert hits >= 0.9 * 20 * len(found)
