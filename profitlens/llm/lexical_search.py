"""Ranked lexical search: the best documents for each of a set of queries, by their common terms.

A document is a vector with one impact for every term of the queries: how often it holds the term,
damped by the document's length. A query is a vector of its terms' weights, larger for rarer terms.
The score is their inner product, and all documents compete for every query, as in a join for the
largest inner products:

* Vectors are stored from the longest to the shortest, and searched in buckets of neighbours. By
  the Cauchy-Schwarz inequality no score exceeds the product of both lengths, so a query skips the
  buckets whose vectors are too short for its best documents so far.
* Within a bucket, the coordinates of the query's heaviest terms are multiplied out; what the others
  can add is bounded by the lengths that remain. Only documents that may still get among the best
  are scored in full.

Bounds are floating-point numbers with a margin; scores are exact integers. The longest vectors are
searched first, to learn for each query which score a document must reach.

A null text has no terms. Repeated rows are ranked one by one.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profitlens.llm.scratch import scratch_tables
from profitlens.llm.text import Texts, Words, map_texts

#: Queries searched in one pass over the documents; more of them take more passes.
QUERIES_PER_PASS = 10_000
#: Share of the documents, those with the longest vectors, that is searched first.
FIRST_SHARE = 1 / 16
#: Coordinates of a query that are multiplied out before the others are bounded.
FOCUS = 6
#: Numbers held at once for the vectors of a bucket.
BUCKET_CELLS = 4_000_000
#: Share by which floating-point bounds are raised.
MARGIN = 1e-9

#: Bytes of a term, with capital ASCII letters made small; all others separate terms.
TERM_BYTES = np.full(256, 0x20, np.uint8)
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    TERM_BYTES[_first: _last + 1] = np.arange(_first, _last + 1)
TERM_BYTES[0x41: 0x5B] += 0x20


def terms(texts: Texts) -> Words:
    """Every term of every text: runs of ASCII letters, digits and characters beyond ASCII."""
    texts.data = TERM_BYTES[texts.data]
    return texts.words()


def query_terms(texts: list[str | None]) -> list[np.ndarray]:
    """The hashes of each text's terms, once each."""
    found = terms(Texts(pa.array(texts, pa.string())))
    return [np.unique(found.hashes[a:b]) for a, b in zip(found.bounds, found.bounds[1:])]


def count_terms(docs: DataFrame, key: str, text: str, vocabulary: np.ndarray) -> DataFrame:
    """Per document: ``n`` terms in all, and which terms of the ``vocabulary`` it has how often."""
    numbers = T.ArrayType(T.IntegerType())
    fields = [T.StructField("n", T.LongType()), T.StructField("terms", numbers), T.StructField("counts", numbers)]

    def make() -> Callable[[Texts], list]:
        def count(texts: Texts) -> list:
            words = terms(texts)
            place = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
            known = np.flatnonzero(vocabulary[place] == words.hashes)
            pairs, counts = np.unique(words.texts()[known] * len(vocabulary) + place[known], return_counts=True)
            bounds = pa.array(np.searchsorted(pairs, np.arange(len(texts) + 1) * len(vocabulary)), pa.int32())
            lists = [pa.ListArray.from_arrays(bounds, pa.array(values, pa.int32()))
                     for values in (pairs % len(vocabulary), counts)]
            return [words.counts(), *lists]
        return count

    return map_texts(docs, key, text, fields, make)


def impact_vectors(counted: DataFrame, n_docs: int, n_terms: int) -> DataFrame:
    """Documents with a term of the vocabulary, with their ``impacts`` and the vector's ``norm``."""
    m = F.expr(f"50 + cast(50 * n as decimal(20, 0)) * {n_docs} div {n_terms}")
    return counted.where("size(terms) > 0").withColumn("m", m).withColumn("impacts", F.expr(
        "transform(counts, c -> (1000000000L * c) div (1000L * c + 20L * m))")).withColumn("norm", F.expr(
            "sqrt(aggregate(impacts, 0D, (sum, x) -> sum + cast(x as double) * x))")).drop("n", "m", "counts")


class Query:
    """A query's terms, the heaviest first, and the best documents found for it."""

    def __init__(self, number: int, at: np.ndarray, weights: np.ndarray, least: int):
        order = np.argsort(-weights, kind="stable")
        self.number, self.at, self.weights, self.least = number, at[order], weights[order], least
        self.norm = math.sqrt(float((self.weights.astype(float) ** 2).sum()))
        self.rest = math.sqrt(float((self.weights[FOCUS:].astype(float) ** 2).sum()))
        self.best: pa.Table | None = None

    def search(self, vectors: np.ndarray, norms: np.ndarray, keys: pa.Array, top: int) -> None:
        """Take the documents of a bucket that belong to the ``top`` ones so far."""
        if self.norm * norms.max() * (1 + MARGIN) < self.least:
            return
        focus = vectors[self.at[:FOCUS]].astype(float)
        left = np.sqrt(np.maximum(norms ** 2 * (1 + MARGIN) - (focus ** 2).sum(axis=0), 0))
        bound = (self.weights[:FOCUS] @ focus + self.rest * left) * (1 + MARGIN)
        near = np.flatnonzero(bound >= self.least)
        scores = self.weights @ vectors[np.ix_(self.at, near)]
        good = scores >= self.least
        if good.any():
            new = pa.table({"key": keys.take(pa.array(near[good])), "score": scores[good]})
            every = pa.concat_tables([self.best, new]) if self.best else new
            self.best = every.sort_by([("score", "descending"), ("key", "ascending")])[:top]
            if len(self.best) == top:
                self.least = max(self.least, self.best["score"][-1].as_py())


def best_documents(vectors: DataFrame, key: str, queries: list[tuple], size: int, top: int) -> DataFrame:
    """``query, key, score`` of the ``top`` documents of each partition for every query.

    ``queries`` holds number, places in the vocabulary of ``size`` terms, weights and least score.
    """
    schema = T.StructType([T.StructField("query", T.IntegerType()), vectors.schema[key], T.StructField("score", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searched = [Query(*q) for q in queries]
        step = max(1, BUCKET_CELLS // size)
        for batch in batches:
            for bucket in (batch.slice(at, step) for at in range(0, batch.num_rows, step)):
                keys, norms, places, impacts = bucket.columns
                owner = np.repeat(np.arange(len(bucket)), places.value_lengths().to_numpy())
                dense = np.zeros((size, len(bucket)), np.int64)
                dense[places.flatten().to_numpy(), owner] = impacts.flatten().to_numpy()
                for query in searched:
                    query.search(dense, norms.to_numpy(), keys, top)
        for query in searched:
            if query.best:
                found = query.best.combine_chunks()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), query.number, np.int32)),
                     *(found[c].combine_chunks() for c in ("key", "score"))], schema.names)

    return vectors.select(key, "norm", "terms", "impacts").mapInArrow(run, schema)


def _ranked(found: DataFrame, key: str, top: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last(key))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _search(docs: DataFrame, key: str, text: str, texts: list[str | None], top: int, store: Callable) -> DataFrame:
    """``query, rank, key, score``; ``query`` is the place in ``texts``."""
    wanted = query_terms(texts)
    vocabulary = np.unique(np.concatenate([*wanted, np.zeros(1, np.uint64)]))
    counted = store(count_terms(docs, key, text, vocabulary))
    n_docs, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(vocabulary), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in holders])

    # Equal vectors, such as those of copies, are told apart by their keys: no range gets too large.
    longest_first = [F.desc("norm"), F.asc(key)]
    vectors = store(impact_vectors(counted, n_docs, max(n_terms, 1)).repartitionByRange(*longest_first)
                    .sortWithinPartitions(*longest_first))
    cut = (vectors.approxQuantile("norm", [1 - FIRST_SHARE], 0.01) or [0.0])[0]
    places = [np.searchsorted(vocabulary, hashes) for hashes in wanted]

    def search(part: DataFrame, least: dict[int, int]) -> DataFrame:
        queries = [(i, at, weights[at], least.get(i, 1)) for i, at in enumerate(places) if len(at)]
        return store(best_documents(part, key, queries, len(vocabulary), top))

    first = search(vectors.where(F.col("norm") >= cut), {})
    reached = {r["query"]: r["score"] for r in _ranked(first, key, top).where(F.col("rank") == top).collect()}
    rest = search(vectors.where(F.col("norm") < cut), reached)
    return _ranked(first.union(rest), key, top)


def search_documents(docs: DataFrame, queries: DataFrame, top: int = 50, key: str = "doc_id", text: str = "text",
                     query_key: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``top`` documents with a score above zero for every query: ``query_key, rank, key, score``.

    Ranks count from 1; equal scores are ranked by ascending key. Every row of ``queries`` is a query,
    and one without terms finds nothing. A term that a query repeats counts once.

    With N documents that have terms, L terms in all of them and n in one of them, a term that df
    documents hold weighs ``floor(1000 * ln((2N + 2) / (2df + 1)))``, and tf occurrences have the impact
    ``1000000000 tf div (1000 tf + 20 m)`` with ``m = 50 + 50 n N div L``.
    """
    spark = docs.sparkSession
    names = [query_key, "rank", key, "score"]
    asked = queries.select(F.col(query_key).alias("id"), F.col(query_text).alias("text"))
    passes = max(1, -(-asked.count() // QUERIES_PER_PASS))
    result = None
    with scratch_tables(spark, "lexical_search") as store:
        for number in range(passes):
            rows = asked.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == number).collect()
            found = _search(docs, key, text, [r["text"] for r in rows], top, store)
            ids = spark.createDataFrame([(i, r["id"]) for i, r in enumerate(rows)], T.StructType(
                [T.StructField("query", T.IntegerType()), T.StructField("id", queries.schema[query_key].dataType)]))
            part = found.join(F.broadcast(ids), "query").select("id", "rank", key, "score").toDF(*names)
            result = part if result is None else result.union(part)
        return result.checkpoint()
