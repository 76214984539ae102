"""Periodic runs against all stretches of all periods, on documents made up for the tests."""

from __future__ import annotations

import random

import pytest

from profitlens.llm.periodic_runs import periodic_runs
from tests.llm.texts import SCHEMA, odd_texts, prose, table, words


def plain_runs(split: list[str], exponent: int, min_words: int) -> list[tuple[int, int, int]]:
    """Every stretch of every period from the smallest on, kept once."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(split) // exponent + 1):
        start = None
        for i in range(len(split) - period + 1):
            if i + period < len(split) and split[i] == split[i + period]:
                start = i if start is None else start
            elif start is not None:
                length = i + period - start
                if length >= max(min_words, exponent * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(split: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(split) if i not in gone)


def stuttering_texts(rng: random.Random) -> list[str]:
    """Texts of few different words, nested and touching runs, and runs far apart."""
    texts = [" ".join(rng.choices("ab", k=rng.randint(1, 60))) for _ in range(120)]
    texts += [" ".join(rng.choices("abc", k=rng.randint(1, 9)) * rng.randint(1, 9)) for _ in range(120)]
    for _ in range(60):
        parts = [prose(rng, rng.randint(1, 5)) for _ in range(4)]
        texts.append(" ".join(" ".join([rng.choice(parts)] * rng.randint(1, 8)) for _ in range(9)))
    zeros = " ".join(["0 0 0 0 0 0 0 1"] * 30 + ["0"] * 40)
    return [*texts, zeros, "\n".join([zeros] * 5), "a b a b a b a", "x " * 6, "x " * 5]


@pytest.mark.parametrize("exponent, min_words", [(4, 6), (2, 1), (3, 10)])
def test_runs_equal_all_stretches_of_all_periods(spark, exponent, min_words):
    rng = random.Random(13)
    odd = [t for t in odd_texts(rng) if len(t or "") < 10_000]
    texts = [*odd, *stuttering_texts(rng)]
    rows = periodic_runs(table(spark, texts), exponent=exponent, min_words=min_words).collect()
    assert len(rows) == len(texts)
    for row in rows:
        split = words(texts[row.doc_id])
        want = plain_runs(split, exponent, min_words)
        assert (row.n_words, [tuple(r) for r in row.runs]) == (len(split), want), texts[row.doc_id]
        assert row.collapsed == collapsed(split, want)


def test_long_runs_and_empty_tables(spark):
    rng = random.Random(14)
    phrase = prose(rng, 5000)
    texts = ["go " * 200_000, f"{prose(rng, 3000)} {' '.join([phrase] * 5)}", prose(rng, 50_000, "a b c d")]
    first, second, third = sorted(periodic_runs(table(spark, texts)).collect())
    assert [tuple(r) for r in first.runs] == [(0, 200_000, 1)] and first.collapsed == "go"
    assert [r.period for r in second.runs if r.period > 100] == [5000]
    assert [tuple(r) for r in third.runs if r.period < 3] == [
        r for r in plain_runs_up_to(words(texts[2]), 2)]
    assert periodic_runs(spark.createDataFrame([], SCHEMA)).collect() == []
    repeated = table(spark, ["a " * 9]).union(table(spark, ["a " * 9]))
    assert [r.collapsed for r in periodic_runs(repeated).collect()] == ["a", "a"]


def plain_runs_up_to(split: list[str], longest: int) -> list[tuple[int, int, int]]:
    """Runs of the shortest periods, for texts too long to try all."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, longest + 1):
        start = 0
        for i in range(len(split) - period + 1):
            if i + period == len(split) or split[i] != split[i + period]:
                if i + period - start >= max(6, 4 * period) and i > start:
                    found.setdefault((start, i + period - start), period)
                start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())
