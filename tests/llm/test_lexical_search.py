"""Ranked search against scoring every document for every query, on texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from profitlens.llm import lexical_search
from profitlens.llm.lexical_search import search_documents
from tests.llm.texts import SCHEMA, odd_texts, prose, table

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def every_score(texts: list[str | None], queries: list[str | None], top: int) -> list[tuple]:
    """``query, rank, document, score`` from all pairs."""
    docs = [Counter(split(t)) for t in texts]
    holders = Counter(term for d in docs for term in d)
    n_docs, n_terms = sum(map(bool, docs)), sum(sum(d.values()) for d in docs)
    rows = []
    for number, query in enumerate(queries):
        scores = []
        for i, d in enumerate(docs):
            m = 50 + 50 * sum(d.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                        * (1_000_000_000 * d[t] // (1000 * d[t] + 20 * m)) for t in set(split(query)) if d[t])
            scores += [(-score, i)] if score > 0 else []
        rows += [(number, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)]
    return rows


def texts_and_queries() -> tuple[list, list]:
    rng = random.Random(11)
    texts = [*odd_texts(rng), *(prose(rng, rng.choice([2, 20, 200])) for _ in range(300))]
    texts += [texts[40]] * 30 + ["Straße 42, 你好! ICE-cream", "ice_cream 42"]
    queries = [prose(rng, rng.choice([1, 5, 30])) for _ in range(20)]
    return texts, [*queries, texts[40], None, "", "?!", "nowhere_found", "ICE cream; 42 Straße", queries[0]]


def found(spark, texts, queries, top) -> list[tuple]:
    asked = spark.createDataFrame(list(enumerate(queries)), "item_id long, text string")
    result = search_documents(table(spark, texts).repartition(4), asked, top)
    assert result.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(map(tuple, result.collect()))


def test_ranks_equal_scoring_all_pairs(spark):
    texts, queries = texts_and_queries()
    for top in (1, 10):
        assert found(spark, texts, queries, top) == every_score(texts, queries, top)


def test_small_buckets_and_several_passes(spark, monkeypatch):
    texts, queries = texts_and_queries()
    monkeypatch.setattr(lexical_search, "QUERIES_PER_PASS", 9)
    assert found(spark, texts, queries, 50) == every_score(texts, queries, 50)


def test_bounds_never_drop_a_best_document():
    import numpy as np
    import pyarrow as pa

    rng = np.random.default_rng(5)
    vectors = rng.integers(0, 1_000_000, (40, 3000)) * (rng.random((40, 3000)) < 0.2)
    norms = np.sqrt((vectors.astype(float) ** 2).sum(axis=0))
    order = np.argsort(-norms)
    at, weights = np.arange(5, 25), rng.integers(0, 9000, 20)
    query = lexical_search.Query(0, at, weights, 1)
    for part in np.array_split(order, 30):
        query.search(vectors[:, part], norms[part], pa.array(part), 10)
    scores = weights @ vectors[at]
    want = sorted(zip(-scores, range(3000)))[:10]
    assert [(-s, k) for s, k in zip(query.best["score"].to_pylist(), query.best["key"].to_pylist())] == want


def test_empty_tables(spark):
    asked = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search_documents(spark.createDataFrame([], SCHEMA), asked).collect() == []
    assert search_documents(table(spark, ["a b"]), asked.where("item_id > 1")).collect() == []
