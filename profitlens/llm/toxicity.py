"""Toxicity scores from abusive terms, their misspellings and the words around them.

The lexicon is learnt from labelled texts: words, and beginnings of words, that are many times as
frequent in toxic texts as in others, beside a few terms of abuse that are always in it. An
automaton finds the terms in whole texts, also with one letter wrong. Each match weighs as much as
the labels say about its term; near quotation marks or words of reporting it counts for less, near
words of address for more. The score is the logistic of the text's total weight, fitted to the labels.

Null and empty texts, and texts without a match, get the lowest score. When nothing was learnt the
score rests on the given terms alone. Texts are read whole, repeated rows are scored one by one,
and columns that aren't named are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profitlens.llm.fuzzy_lexicon import FuzzyLexicon, Term
from profitlens.llm.language_id import letter_table
from profitlens.llm.quality_classifier import fit_line
from profitlens.llm.text import Texts, filter_texts, map_texts, slices

#: Words near a term that report it, and words that aim it at somebody.
REPORTING = ("said", "says", "wrote", "writes", "called", "quote", "quoted", "quotes", "word",
             "term", "slur", "insult")
ADDRESS = ("you", "your", "youre", "u", "ur")
QUOTES = "\"“”„«»‹›‘"
CONTEXT_WORDS = 5
QUOTED, AIMED = 0.25, 1.5
SHORTEST_STEM, LONGEST_TERM = 4, 16
#: Digits and signs that stand in for a letter inside a word.
STAND_INS = "0123456789@$*!+"


@dataclass
class Matches:
    """Terms found in a block of texts: their text, outcome, and factor from the context."""

    text: np.ndarray
    outcome: np.ndarray
    factor: np.ndarray


@dataclass
class ToxicityModel:
    lexicon: FuzzyLexicon
    weights: np.ndarray
    slope: float = 1.0
    offset: float = -3.0
    context: FuzzyLexicon = field(default_factory=lambda: FuzzyLexicon(
        [Term(w) for w in (*REPORTING, *ADDRESS)], fuzzy_length=99))

    def matches(self, texts: Texts) -> Matches:
        strings = texts.strings()
        bounds = np.concatenate([[0], np.cumsum([len(s) + 1 for s in strings])]).astype(np.int64)
        points = np.frombuffer("\0".join([*strings, ""]).encode("utf-32-le", "surrogatepass"),
                               np.uint32)
        codes = letter_table()[points]
        letter = codes > 0
        inner = np.isin(points, [ord(c) for c in STAND_INS])
        inner[1:] &= letter[:-1]
        inner[:-1] &= letter[1:]
        if len(inner):
            inner[-1] = False
        solid = letter | inner
        edges = np.diff(np.concatenate([[False], solid, [False]]).astype(np.int8))
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        outcome = self.lexicon.match(self.lexicon.classes(codes), starts, ends)
        at = np.flatnonzero(outcome >= 0)
        owner = np.searchsorted(bounds, starts[at], "right") - 1
        return Matches(owner, outcome[at], self._factors(points, codes, starts, ends, at, bounds, owner))

    def _factors(self, points, codes, starts, ends, at, bounds, owner) -> np.ndarray:
        """How much the words around each match raise or lower its weight."""
        factors = np.ones(len(at))
        for k, (i, text) in enumerate(zip(at, owner)):
            low, high = max(0, i - CONTEXT_WORDS), min(len(starts), i + CONTEXT_WORDS + 1)
            near = np.arange(low, high)
            near = near[(starts[near] >= bounds[text]) & (starts[near] < bounds[text + 1])]
            first, last = starts[near[0]], ends[near[-1]]
            before = points[max(bounds[text], first - 1): starts[i]]
            after = points[ends[i]: last + 1]
            quote = [ord(c) for c in QUOTES]
            found = self.context.match(self.context.classes(codes[first:last]),
                                       starts[near] - first, ends[near] - first) // 2
            if ((found >= 0) & (found < len(REPORTING))).any() or (
                    np.isin(before, quote).any() and np.isin(after, quote).any()):
                factors[k] = QUOTED
            elif (found >= len(REPORTING)).any():
                factors[k] = AIMED
        return factors

    def evidence(self, texts: Texts) -> np.ndarray:
        """The logarithm of one plus the total weight of each text's matches."""
        found = self.matches(texts)
        return np.log1p(np.bincount(found.text, self.weights[found.outcome] * found.factor,
                                    len(texts)))

    def score(self, texts: Texts) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.evidence(texts) + self.offset, -50, 50)))


def _terms_of(text: str) -> set[str]:
    """Words of a text marked by a final ``$``, and their beginnings."""
    table, found = letter_table(), set()
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    lowered = table[points].astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
    for word in set(lowered.split("\0")):
        if len(word) >= SHORTEST_STEM:
            found.update(word[:k] for k in range(SHORTEST_STEM, min(len(word), LONGEST_TERM) + 1))
            if len(word) <= LONGEST_TERM:
                found.add(word + "$")
    return found


def learn_terms(sample: DataFrame, text: str = "text", base: tuple[str, ...] = (),
                lift: float = 8.0, least_texts: int = 5, least_share: float = 0.004,
                most_terms: int = 300, most_candidates: int = 5000) -> list[Term]:
    """Terms that explain why texts of ``sample`` are toxic, beside those in ``base``.

    ``sample`` has a text and a 0/1 ``label``. Candidates are ``lift`` times as frequent in toxic
    texts as in others. A beginning is lengthened while nine tenths of its toxic texts share the
    next letter, so a term is a whole word where only that word counts. Of the candidates, the one
    found in most toxic texts without a term yet is taken, again and again, until none adds
    ``least_texts`` texts and ``least_share`` of all. Words that merely come along, as in copies of
    one toxic text, thus stay out.
    """

    def count(batches):
        counts = {0: Counter(), 1: Counter()}
        for batch in batches:
            for value, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts[label].update(_terms_of(value or ""))
        terms = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.string()), *(pa.array([counts[k][t] for t in terms], pa.int64())
                                             for k in (0, 1))], ["term", "clean", "toxic"])

    sample = sample.select(text, F.col("label").cast("int").alias("label"))
    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    clean, toxic = max(1, totals.get(0, 0)), totals.get(1, 0)
    least = max(least_texts, least_share * toxic)
    rows = (sample.mapInArrow(count, "term string, clean long, toxic long").groupBy("term")
            .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
            .where((F.col("toxic") >= least)
                   & (F.col("toxic") * clean >= lift * toxic * (F.col("clean") + 0.5)))
            .orderBy(F.desc("toxic"), "term").limit(10 * most_candidates).collect())
    frequency = {r["term"]: r["toxic"] for r in rows}
    longer: dict[str, list[str]] = {}
    for term in frequency:
        longer.setdefault(term[:-1], []).append(term)
    candidates: set[str] = set()
    for term in frequency:
        while not term.endswith("$") and (
                following := [t for t in longer.get(term, ())
                              if frequency[t] >= 0.9 * frequency[term]]):
            term = max(following, key=lambda t: (frequency[t], t))
        candidates.add(term)
    given = {f"{word}$" for word in base}
    order = [*given, *sorted(candidates - given, key=lambda t: (-frequency[t], t))[:most_candidates]]
    numbers = {term: i for i, term in enumerate(order)}

    def find(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(
                [[numbers[t] for t in _terms_of(v or "") if t in numbers]
                 for v in batch.column(0).to_pylist()], pa.list_(pa.int32()))], ["found"])

    texts = sample.where("label = 1").select(text).mapInArrow(find, "found array<int>").collect()
    left = [set(r["found"]) for r in texts if not any(i < len(given) for i in r["found"])]
    chosen: list[str] = []
    while left and len(chosen) < most_terms:
        best, n = min(Counter(i for found in left for i in found).items(),
                      key=lambda x: (-x[1], x[0]), default=(0, 0))
        if n < least:
            break
        chosen.append(order[best])
        left = [found for found in left if best not in found]
    # Terms that mostly stand beside others add no texts, but are as telling if nearly as frequent.
    often = 0.3 * max((frequency[t] for t in chosen), default=math.inf)
    chosen += [t for t in order[len(given):] if t not in chosen and frequency[t] >= often][
        : most_terms - len(chosen)]
    return [Term(t.rstrip("$"), not t.endswith("$")) for t in chosen]


def learn_toxicity(sample: DataFrame, text: str = "text", base: tuple[str, ...] = (),
                   **options) -> ToxicityModel:
    """Learn terms, their weights and the score's line from ``sample``, a bounded set of labelled
    texts (``text`` and a 0/1 ``label``)."""
    learnt = learn_terms(sample, text, base, **options)
    lexicon = FuzzyLexicon([*(Term(w) for w in base), *learnt])
    model = ToxicityModel(lexicon, np.ones(2 * len(lexicon.terms)))

    def found(batches):
        for batch in batches:
            for part in slices(batch, text):
                matches = model.matches(Texts(part.column(0)))
                rows = [[] for _ in range(part.num_rows)]
                for owner, outcome, factor in zip(matches.text, matches.outcome, matches.factor):
                    rows[owner].append((int(outcome), float(factor)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(1), pa.array([[o for o, _ in r] for r in rows], pa.list_(pa.int32())),
                     pa.array([[f for _, f in r] for r in rows], pa.list_(pa.float64()))],
                    ["label", "outcomes", "factors"])

    schema = "label int, outcomes array<int>, factors array<double>"
    rows = (sample.select(text, F.col("label").cast("int")).mapInArrow(found, schema)
            .groupBy("label", "outcomes", "factors").count().collect())
    total = [sum(r["count"] for r in rows if r["label"] == k) for k in (0, 1)]
    if not all(total):
        return model
    seen = np.zeros((2, len(model.weights)))
    for r in rows:
        seen[r["label"], list(set(r["outcomes"]))] += r["count"]
    odds = np.log((seen[1] + 0.5) / (total[1] + 1)) - np.log((seen[0] + 0.5) / (total[0] + 1))
    # A form that the labels hardly show weighs as much as terms do by default, or as the term
    # that it misspells.
    rare = seen.sum(axis=0) < 3
    odds[::2] = np.where(rare[::2], math.log(20), odds[::2])
    odds[1::2] = np.where(rare[1::2] & (seen[0, 1::2] == 0), 0.7 * odds[::2], odds[1::2])
    model.weights = np.clip(odds, 0, 8)
    evidence = np.array([math.log1p(sum(model.weights[o] * f for o, f in
                                        zip(r["outcomes"], r["factors"]))) for r in rows])
    repeats = np.array([r["count"] for r in rows])
    model.slope, model.offset = fit_line(np.repeat(evidence, repeats),
                                         np.repeat([float(r["label"]) for r in rows], repeats))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1) of every document."""
    return map_texts(docs, key, text, [T.StructField("score", T.DoubleType())],
                     lambda: lambda texts: [model.score(texts)])


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3,
                  text: str = "text") -> DataFrame:
    """The documents, with all their columns, that score under ``threshold``."""
    return filter_texts(docs, text, lambda: lambda texts: model.score(texts) < threshold)
