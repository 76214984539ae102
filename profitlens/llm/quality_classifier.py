"""Text quality as the difference of two regularised Gaussian log-densities.

Each document becomes a short vector of transformed statistics. For labelled documents of either
class, Spark sums the vectors and their products; the class means and covariances follow from
these sums, however many documents there are. Each covariance is shrunk towards the pooled one
and its diagonal, which keeps it invertible for classes with few or equal rows. A document's score
is the logistic of a linear function of the difference of its log-densities, each of which is a
Mahalanobis distance taken with the class's cached Cholesky factor.

Null and empty texts have the statistics of zero words and are scored like any other text.
Without labels of both classes every score is the share of label 1, or one half without labels.
Repeated rows are scored one by one, and columns that aren't named are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profitlens.llm.quality_rules import (
    LOWER,
    SYMBOLS,
    UPPER,
    repeated_lines,
    repeated_words,
    word_chars,
)
from profitlens.llm.sampling import STEPS
from profitlens.llm.text import Texts, map_texts, totals

DIGITS = np.isin(np.arange(256), list(b"0123456789"))
MARKS = np.isin(np.arange(256), list(b".,;:!?\"'()-"))

STATISTICS = ("words", "word length", "symbols", "capitals", "digits", "marks", "repeated lines",
              "repeated windows", "repeated neighbours")


def statistics(texts: Texts) -> np.ndarray:
    """One row of transformed statistics per text, in the order of ``STATISTICS``.

    Shares are counted against characters, words or lines, and enter as logarithms, since what
    tells junk from prose is how many times larger a share is.
    """
    words = texts.words()
    n, characters = words.counts(), word_chars(texts)
    same = np.zeros(len(words), bool)
    same[1:] = words.hashes[1:] == words.hashes[:-1]
    same[words.bounds[:-1][n > 0]] = False
    flagged = lambda table: texts.total(table[texts.data])
    letters = flagged(UPPER) + flagged(LOWER)
    share = lambda part, whole: np.log((part + 0.5) / (whole + 50.0))
    return np.column_stack([
        np.log1p(n),
        np.log((characters + 5.0) / (n + 1.0)),
        share(flagged(SYMBOLS), characters),
        share(flagged(UPPER), letters),
        share(flagged(DIGITS), characters),
        share(flagged(MARKS), characters),
        share(repeated_lines(texts), texts.total(texts.data == 0x0A)),
        share(repeated_words(words), n),
        share(totals(same, words.bounds), n),
    ])


def text_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``features``, the statistics of each whole text."""
    kind = T.ArrayType(T.DoubleType(), False)

    def run(texts: Texts) -> list:
        rows = statistics(texts)
        bounds = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
        return [pa.ListArray.from_arrays(pa.array(bounds), pa.array(rows.ravel()))]

    return map_texts(docs, key, text, [T.StructField("features", kind)], lambda: run)


@dataclass
class QuadraticDiscriminant:
    """Class densities (``means`` and inverse Cholesky ``factors``), and the score's line."""

    means: np.ndarray
    factors: np.ndarray
    log_scales: np.ndarray
    slope: float
    offset: float

    def difference(self, x: np.ndarray) -> np.ndarray:
        """Log-density of class 1 less that of class 0."""
        logs = []
        for mean, factor, scale in zip(self.means, self.factors, self.log_scales):
            logs.append(scale - 0.5 * np.square((x - mean) @ factor.T).sum(axis=1))
        return logs[1] - logs[0]

    def score(self, x: np.ndarray) -> np.ndarray:
        line = np.clip(self.slope * self.difference(x) + self.offset, -50, 50)
        return 1 / (1 + np.exp(-line))


def fit(labelled: DataFrame, shrinkage: float = 0.1, ridge: float = 0.01,
        sample_rows: int = 20_000) -> QuadraticDiscriminant:
    """Fit the densities to all rows of ``labelled`` (``features`` and a 0/1 ``label``).

    The score's slope and offset are fitted on at most ``sample_rows`` rows, picked by a hash of the
    whole row. Rows above its threshold stay in their tasks, however many partitions there are.
    """
    d = len(STATISTICS)
    x = [F.col("features")[i] for i in range(d)]
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    sums = {r["label"]: r for r in labelled.groupBy("label").agg(
        F.count("*").alias("n"),
        F.array(*[F.sum(v) for v in x]).alias("first"),
        F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("second"),
    ).collect()}
    count = np.array([sums[k]["n"] if k in sums else 0 for k in (0, 1)], float)
    if not count.all():
        share = (count[1] + 0.5) / (count.sum() + 1) if count.sum() else 0.5
        return QuadraticDiscriminant(np.zeros((2, d)), np.zeros((2, d, d)), np.zeros(2), 0.0,
                                     float(np.log(share / (1 - share))))
    means, covariances = [], []
    for k in (0, 1):
        mean = np.array(sums[k]["first"]) / count[k]
        second = np.zeros((d, d))
        for (i, j), v in zip(pairs, sums[k]["second"]):
            second[i, j] = second[j, i] = v / count[k]
        means.append(mean)
        covariances.append(second - np.outer(mean, mean))
    pooled = (count[0] * covariances[0] + count[1] * covariances[1]) / count.sum()
    factors, scales = [], []
    for own in covariances:
        shrunk = (1 - shrinkage) * own + shrinkage * pooled
        shrunk += ridge * (np.diag(np.diag(pooled)) + np.eye(d))
        lower = np.linalg.cholesky(shrunk)
        factors.append(np.linalg.inv(lower))
        scales.append(-np.log(np.diag(lower)).sum())
    model = QuadraticDiscriminant(np.array(means), np.array(factors), np.array(scales), 1.0, 0.0)
    draw = F.pmod(F.xxhash64(*labelled.columns), F.lit(STEPS))
    sample = labelled.where(draw < float(STEPS * sample_rows / count.sum())).orderBy(draw).limit(sample_rows).collect()
    model.slope, model.offset = fit_line(
        model.difference(np.array([r["features"] for r in sample])),
        np.array([r["label"] for r in sample], float))
    return model


def fit_line(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic regression of 0/1 ``y`` on ``x``, by Newton's method."""
    scale = np.abs(x).mean() + 1e-9
    design = np.column_stack([np.clip(x / scale, -5, 5), np.ones(len(x))])
    weights = np.zeros(2)
    penalty = np.array([1e-2, 1e-4])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-design @ weights))
        slope = design.T @ (y - p) - penalty * weights
        bend = (design * (p * (1 - p))[:, None]).T @ design + np.diag(penalty)
        weights += np.clip(np.linalg.solve(bend, slope), -2, 2)
    return float(weights[0] / scale), float(weights[1])


def score_quality(features: DataFrame, model: QuadraticDiscriminant,
                  key: str = "doc_id") -> DataFrame:
    """``key`` and ``score``: how likely each document of ``features`` has label 1."""
    schema = T.StructType([features.schema[key], T.StructField("score", T.DoubleType())])
    d = len(STATISTICS)

    def run(batches):
        for batch in batches:
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, d)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(x))],
                                             schema.names)

    return features.select(key, "features").mapInArrow(run, schema)
