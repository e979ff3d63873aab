"""Lexical search, source audit and language model against plain Python on small made-up rows, odd ones included."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tessera.llm import language_model as lm
from tessera.llm import lexical_search, source_audit

SCHEMA = "doc_id long, text string, lang string, source string, score double, term string, shard string, rank int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_texts() -> list[str | None]:
    draw = random.Random(5)
    words = ["the", "The", "of", "É", "é", "ÉTÉ", "x2", "2", "a.b", "it's", "naïve", "日本語", "𝒳y"] + [f"w{i}q" for i in range(60)]
    texts = [" ".join(draw.choices(words, weights=[30, 5, 20] + [2] * (len(words) - 3), k=draw.randrange(1, 60)))
             for _ in range(700)]
    return texts + ["the same line"] * 40 + [None, "", " \n\t", "...", "the " * 5000 + "w1q", "x" * 40_000]


TEXTS = made_up_texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, (None, "en", "d e", "")[i % 4], None if i % 7 == 0 else f"s{i % 5}", None, "t", None, i)
            for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_search(texts, queries, k):
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    counts = [Counter(cut(t)) for t in texts]
    lengths = [sum(c.values()) for c in counts]
    n, words, df = sum(x > 0 for x in lengths), sum(lengths), Counter(t for c in counts for t in c)
    out = []
    for item, text in queries:
        scores = []
        for i, c in enumerate(counts):
            m = 25 + 75 * lengths[i] * n // words
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                                * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in cut(text) if c[t]), i))
        out += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1) if s < 0]
    return out


def test_search_equals_scoring_every_document(spark, docs, empty, monkeypatch):
    queries = [(1, "The w1q, w2q w2q W3Q"), (2, "été É 日本語"), (3, None), (4, ""), (5, "nowhere"), (6, "the"), (None, "the"),
               (7, TEXTS[3]), (8, "w1q the of x2 2 𝒳y")]
    asked = spark.createDataFrame(queries * 2, "item_id long, text string")
    want = sorted(plain_search(TEXTS, [q for q in queries if q[0]], 10))
    index = lexical_search.index_documents(docs)
    assert sorted(map(tuple, lexical_search.search(index, asked).collect())) == want
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK", 2)  # several blocks of queries
    assert sorted(map(tuple, lexical_search.search(index, asked).collect())) == want
    assert lexical_search.search(lexical_search.index_documents(empty), asked).collect() == []
    assert lexical_search.search(index, empty.select("doc_id", "text").toDF("item_id", "text")).collect() == []


def test_search_leaves_hopeless_blocks_unread():
    lengths, block = np.full(1024, 10), lexical_search.BLOCK_DOCS
    norm = lambda n: n * 0 + 100

    def postings(docs, weight):
        parts = np.unique(np.array(docs) // block, return_counts=True)
        blocks = np.array([(p, n, 1, 10) for p, n in zip(*parts)], dtype=lexical_search.BLOCK)
        row = type("Row", (), {"blocks": blocks.tobytes(), "docs": (np.array(docs) % block).astype("u1").tobytes(),
                               "counts": np.ones(len(docs), "u1").tobytes()})
        return lexical_search.Postings(row, weight, norm(lengths), norm, 4)

    rare, common = postings([3, 5], 1000), postings(list(range(1024)), 1)
    ids, scores = lexical_search.best_documents([(common, 1), (rare, 1)], np.arange(1024), 2)
    assert ids.tolist() == [3, 5] and len(set(scores.tolist())) == 1
    assert set(common.decoded) == {0} and set(rare.decoded) == {0}  # three of four ranges were never decoded


def plain_audit(rows, least, top):
    cut = lambda t: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", t.translate(LOWER))
    df, counts = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for row in rows:
        text, lang, source = (x or "" for x in row)
        df[lang].update(set(cut(text)))
        counts[lang][source].update(cut(text))
    out = []
    for lang, groups in counts.items():
        kept = [t for t, n in df[lang].items() if n >= least]

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p, q = {s: shares(c) for s, c in groups.items()}, shares(sum(groups.values(), Counter()))
        for s in groups:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in groups if o != s]
            terms = [(q[t] - p[s][t], t.encode()) for t in kept if groups[s][t] and p[s][t] > q[t]]
            out += [(lang, s, part, item.decode(), -v, r) for part, found, most in (("pair", pairs, 999), ("term", terms, top))
                    for r, (v, item) in enumerate(sorted(found)[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("least", [30, 10_000])
def test_audit_equals_comparing_all_terms(docs, empty, least):
    rows = [tuple(r) for r in docs.select("text", "lang", "source").collect()]
    found = source_audit.audit_sources(docs, min_docs=least, top_terms=5).collect()
    assert sorted(map(tuple, found)) == plain_audit(rows, least, 5)
    assert source_audit.audit_sources(empty).collect() == []


def test_language_model_counts_and_scores(docs, empty):
    held = lambda i: i % 3 == 0
    rows = {r["doc_id"]: r for r in lm.score_texts(docs, docs["doc_id"] % 3 != 0).collect()}
    tokens = {i: [w.decode().translate(LOWER) for w in (t or "").encode().split()] + ["\n"] for i, t in enumerate(TEXTS)}
    known = Counter(w for i, ws in tokens.items() if not held(i) for w in ws)
    total = sum(known.values())
    assert len(rows) == len(TEXTS)
    for i, ws in tokens.items():
        r = rows[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(ws), sum(w in known for w in ws), total)
        assert math.isclose(r["base_score"], sum(math.log10((known[w] + 1) / (total + len(known) + 1)) for w in ws))
        assert r["score"] < 0
    assert lm.score_texts(empty, empty["doc_id"] > 0).collect() == []
    untaught = lm.score_texts(docs, docs["doc_id"] < 0).collect()
    assert {(r["n_known"], r["train_tokens"], r["base_score"], r["score"]) for r in untaught} == {(0, 0, 0.0, 0.0)}


def test_language_model_learns_what_follows(spark):
    follows = {f"{a}{b}": [f"{b}{c}" for c in "xyz"] for a in "xyz" for b in "xyz"}  # one word in three can come next
    draw, texts = random.Random(8), []
    for _ in range(300):
        words = ["xy"]
        for _ in range(30):
            words.append(draw.choice(follows[words[-1]]))
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held = lm.score_texts(docs, docs["doc_id"] % 3 != 0).where("not train").selectExpr("sum(score)", "sum(base_score)").first()
    assert held[0] / 100 > -30 * math.log10(3) * 1.15 - 1.7 > held[1] / 100


def all_cells(counts: np.ndarray) -> np.ndarray:
    """Cells of every word (row) in every context (column); contexts 0 and 1 share a parent, 256 has its own."""
    words, contexts = np.indices(counts.shape)
    cells = np.empty(counts.size, dtype=lm.CELL)
    cells["word"], cells["context"] = words.ravel(), np.array([0, 1, 256])[contexts.ravel()]
    return cells


def totals_of(seating: lm.Seating, words: int) -> lm.Totals:
    sums = lambda of: tuple(np.bincount(room, weights=x, minlength=size) for room, x, size in
                            zip(seating.rooms, of, (lm.CONTEXTS, lm.PARENTS, 1)))
    return lm.Totals(sums(seating.customers), sums(seating.tables), words)


def test_probabilities_of_all_words_add_up_to_one():
    counts = np.array([[50, 3, 0], [1, 0, 7], [0, 2, 900], [5, 5, 5], [0, 0, 0]])  # the last is the symbol for unknown words
    seating = lm.Seating(all_cells(counts), counts.ravel().astype(np.int64), seed=1)
    for _ in range(3):
        seating.sweep(totals_of(seating, 4))
    chances = seating.chances(totals_of(seating, 4)).reshape(counts.shape)
    assert np.allclose(chances.sum(axis=0), 1) and (chances > 0).all()
    assert chances[2, 2] > 0.9 > chances[2, 0] > chances[4, 0]


@pytest.mark.parametrize("customers,start,more", [(2, 0.5, 0.1), (40, 3.0, 0.2), (3000, 8.0, 0.01)])
def test_seating_in_steps_agrees_with_one_by_one(customers, start, more):
    draw, discount, runs = random.Random(3), 0.6, 400
    plain = []
    for _ in range(runs):
        tables = 1
        for seated in range(1, customers):
            new = start + more * tables
            tables += draw.random() < new / (new + seated - discount * tables)
        plain.append(tables)
    fill = lambda x: np.full(4000, x)
    quick = lm.seat(fill(customers), fill(start), fill(more), discount, np.random.default_rng(3))
    assert abs(np.mean(quick) - np.mean(plain)) < 4 * np.std(plain) / runs**0.5 + 0.02 * np.mean(plain)
    assert lm.seat(np.array([0, 1]), np.ones(2), np.ones(2), discount, np.random.default_rng(3)).tolist() == [0, 1]
