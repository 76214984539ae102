"""Near-duplicates and repeated passages against comparisons of all pairs and windows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from profitlens.llm import embedding_dedup
from profitlens.llm.components import connected_components
from profitlens.llm.embedding_dedup import near_duplicate_vectors
from profitlens.llm.simhash_dedup import join_subtries, near_duplicates
from profitlens.llm.substring_dedup import remove_repeats, repeated_spans
from tests.llm.texts import SCHEMA, odd_texts, prose, table, words


def groups_of(keys: list[int], linked) -> dict[int, int]:
    """The smallest key reachable from each, comparing all pairs."""
    group = {k: k for k in keys}
    changed = True
    while changed:
        changed = False
        for a in keys:
            for b in keys:
                if linked(a, b) and group[a] < group[b]:
                    group[b], changed = group[a], True
    return group


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(200, 200)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {
        **{i: 0 for i in range(1, 21)}, **{i: 100 for i in range(101, 130)}}
    assert not connected_components(spark.createDataFrame([], "a long, b long")).collect()


def fingerprint(text: str | None, size: int) -> int:
    found = words("".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(found[i:i + size]) for i in range(max(1, len(found) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles] if found else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_equals_comparing_all_pairs(spark):
    rng = random.Random(1)
    base = prose(rng, 120).split()
    near = [" ".join(w if rng.random() > 0.02 else "new" for w in base) for _ in range(25)]
    texts = [*near, *odd_texts(rng), *(prose(rng, 40) for _ in range(20)), near[3].upper()]
    prints = [fingerprint(t, 4) for t in texts]
    for distance in (0, 1, 4):
        want = groups_of(list(range(len(texts))),
                         lambda a, b: (prints[a] ^ prints[b]).bit_count() <= distance)
        found = near_duplicates(table(spark, texts), shingle=4, distance=distance).collect()
        assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in found} == {
            i: (p, want[i]) for i, p in enumerate(prints)}
    assert not near_duplicates(spark.createDataFrame([], SCHEMA)).collect()


def test_trie_join_finds_dense_and_distant_groups():
    rng = np.random.default_rng(2)
    centre = rng.integers(0, 2**63, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (600, 3), dtype=np.uint64)
    values = np.unique(np.concatenate([centre ^ flips[:, 0] ^ flips[:, 1] ^ flips[:, 2],
                                       rng.integers(0, 2**63, 500, dtype=np.uint64)]))
    found = join_subtries(values, (0, len(values), 0, len(values), 0), 0, 4, 4)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 4
    want = np.arange(len(values))
    while True:
        least = np.where(near, want[None, :], len(values)).min(axis=1)
        if (least == want).all():
            break
        want = least
    assert (found == want).all()


def expected_cut(texts: list[str | None], window: int) -> list[list[str]]:
    first: dict[tuple, int] = {}
    split = [words(t) for t in texts]
    for i, found in enumerate(split):
        for k in range(len(found) - window + 1):
            first.setdefault(tuple(found[k:k + window]), i)
    kept = []
    for i, found in enumerate(split):
        gone = set()
        for k in range(len(found) - window + 1):
            if first[tuple(found[k:k + window])] < i:
                gone.update(range(k, k + window))
        kept.append([w for k, w in enumerate(found) if k not in gone])
    return kept


def test_substring_dedup_equals_comparing_all_windows(spark):
    rng = random.Random(3)
    passage = prose(rng, 70)
    texts = [f"{prose(rng, rng.randint(0, 60))} {passage} {prose(rng, 9)}" for _ in range(12)]
    texts += ["tick tock " * 60, "tock tick " * 40, passage, prose(rng, 49), *odd_texts(rng)]
    rng.shuffle(texts)
    for window in (8, 50):
        want = expected_cut(texts, window)
        docs = table(spark, texts)
        found = remove_repeats(docs, window=window, counts=("n", "gone")).collect()
        assert len(found) == len(texts)
        for r in found:
            assert words(r.text) == want[r.doc_id]
            assert (r.n, r.gone) == (len(words(texts[r.doc_id])), r.n - len(want[r.doc_id]))
            assert (r.text is None) == (texts[r.doc_id] is None) and r.key == "k"
    assert not repeated_spans(spark.createDataFrame([], SCHEMA)).collect()


def test_vectors_equal_comparing_all_pairs(spark):
    rng = np.random.default_rng(4)
    rows = []
    for label in (1, 2):
        for size in (1, 2, 2, 5, 60):
            centre = rng.standard_normal(24)
            rows += [((centre + 0.12 * rng.standard_normal(24)).tolist(), label) for _ in range(size)]
        rows += [(rng.standard_normal(24).tolist(), label) for _ in range(80)]
    rows += [(rows[0][0], 1), (rows[0][0], 2), ([2 * v for v in rows[0][0]], 1), (rows[0][0], None),
             (None, 1), ([0.0] * 24, 1), ([math.nan] * 24, 1), ([None] * 24, 1), ([math.inf] * 24, 1),
             ([], 1), ([1.0, 0.0], 1), ([1.0, 0.01], 1)]
    schema = "vec_id long, embedding array<double>, label int, key long, n_links string"
    vectors = spark.createDataFrame([(i, v, g, i, "x") for i, (v, g) in enumerate(rows)], schema)

    def unit(v):
        usable = v and None not in v and np.isfinite(v).all() and any(v)
        return np.array(v) / np.linalg.norm(v) if usable else None

    units = [unit(v) for v, _ in rows]

    def linked(a, b):
        x, y = units[a], units[b]
        return a != b and x is not None and y is not None and len(x) == len(y) and \
            rows[a][1] is not None and rows[a][1] == rows[b][1] and x @ y >= 0.93

    keys = list(range(len(rows)))
    want = groups_of(keys, linked)
    found = {r.vec_id: r for r in near_duplicate_vectors(vectors, 0.93).collect()}
    assert sorted(found) == keys
    for k in keys:
        assert (found[k].n_links, found[k].component_id) == (sum(linked(k, j) for j in keys), want[k])
    assert not near_duplicate_vectors(spark.createDataFrame([], schema), 0.93).collect()


def isolated_pairs(spark, n: int, pairs: int):
    """``n`` random vectors, of which the first ``pairs`` have a near copy at the end, and their links."""
    rng = np.random.default_rng(5)
    x = rng.standard_normal((n, 32))
    x /= np.linalg.norm(x, axis=1)[:, None]
    other = rng.standard_normal((pairs, 32))
    other -= (other * x[:pairs]).sum(axis=1)[:, None] * x[:pairs]
    x[n - pairs:] = 0.94 * x[:pairs] + math.sqrt(1 - 0.94**2) * other / np.linalg.norm(other, axis=1)[:, None]
    vectors = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)],
                                    "vec_id long, embedding array<double>, label int")
    return vectors, {(i, n - pairs + i) for i in range(pairs)}


def found_pairs(vectors) -> set[tuple[int, int]]:
    return {(r.component_id, r.vec_id) for r in near_duplicate_vectors(vectors, 0.93).collect()
            if r.component_id != r.vec_id}


def test_links_are_found_where_they_are_rare(spark):
    vectors, links = isolated_pairs(spark, 8000, 200)
    found = found_pairs(vectors)
    assert len(found & links) >= 0.95 * len(links) and len(found - links) <= 2


def test_search_goes_on_while_the_audit_sees_too_few_links(spark, monkeypatch):
    vectors, links = isolated_pairs(spark, 600, 60)
    # A search that finds few pairs at a time.
    for name, value in {"_orders": lambda n, threshold, recall: 3, "BESIDE": 1, "ROUNDS": 0}.items():
        monkeypatch.setattr(embedding_dedup, name, value)
    audit, shares = embedding_dedup._audited_recall, []

    def watched(*args):
        shares.append(audit(*args))
        return shares[-1]

    monkeypatch.setattr(embedding_dedup, "_audited_recall", watched)
    found = found_pairs(vectors)
    assert len(shares) > 1 and 0 < shares[0] < 0.95
    assert len(found & links) >= 0.85 * len(links)


def test_repeated_rows_of_a_vector_count_once(spark):
    rows = [(1, [1.0, 0.0], 1)] * 3 + [(2, [1.0, 0.01], 1)] * 2 + [(3, [0.0, 1.0], 1), (None, [1.0, 0.0], 1)]
    found = near_duplicate_vectors(spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"), 0.93).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1), (2, 1, 1), (3, 0, 3)]


def test_few_links_join_two_dense_groups(spark):
    rng = np.random.default_rng(6)
    centres = np.linalg.qr(rng.standard_normal((64, 2)))[0].T
    centres[1] = 0.905 * centres[0] + math.sqrt(1 - 0.905**2) * centres[1]
    x = np.repeat(centres, 700, axis=0) + 0.0165 * rng.standard_normal((1400, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = x @ x.T >= 0.93
    assert near[:700, :700].all() and near[700:, 700:].all() and 0 < near[:700, 700:].sum() < 100
    vectors = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)],
                                    "vec_id long, embedding array<double>, label int")
    found = near_duplicate_vectors(vectors, 0.93).collect()
    assert {r.component_id for r in found} == {0}
    assert {r.vec_id: r.n_links for r in found} == dict(enumerate((near.sum(axis=1) - 1).tolist()))
