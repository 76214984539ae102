"""Rule-based quality filter: a cascade that runs the most rejecting rule per second first.

Every rule reads whole texts and rejects some of them. Rules differ in cost and in how much they
reject, so their order decides how much work the cascade does: a document rejected by one rule is
not shown to the next. ``rule_order`` times all rules on a bounded sample and orders them by the
documents each rejects, among those the earlier ones leave, per second. A document is kept if no
rule rejects it, so the order changes the work and never the result.

Null and empty texts have no words: their measures are zero and they fail the base checks. Rows
that repeat are judged one by one. Columns other than the key and the text are ignored.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profitlens.llm.text import IS_SPACE, Texts, Words, covered, map_texts, totals

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
UPPER = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
LOWER = np.isin(np.arange(256), np.arange(ord("a"), ord("z") + 1))
#: First bytes of UTF-8 characters.
CHARACTER = (np.arange(256) & 0xC0) != 0x80
SPACES = " \t\n\v\f\r"
REPEAT_WINDOW = 8
SAMPLE_ROWS = 500

MEASURES = [T.StructField(name, T.LongType()) for name in
            ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]


def word_chars(texts: Texts) -> np.ndarray:
    """Characters of each text that are part of a word."""
    return texts.total((CHARACTER & ~IS_SPACE)[texts.data])


def repeated_lines(texts: Texts) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line of the text."""
    counts = np.zeros(len(texts), np.int64)
    several = texts.total(texts.data == 0x0A) > 0
    for i in np.flatnonzero(several):
        seen = set()
        for line in texts.column[i].as_py().split(b"\n"):
            if line not in seen:
                seen.add(line)
            elif line.strip():
                counts[i] += 1
    return counts


def repeated_words(words: Words, size: int = REPEAT_WINDOW) -> np.ndarray:
    """Words of each text that lie in a window of ``size`` words found twice or more in it."""
    hashes, whole = words.windows(size)
    at = np.flatnonzero(whole)
    if not len(at):
        return np.zeros(len(words.bounds) - 1, np.int64)
    texts, hashes = words.texts()[at], hashes[at]
    order = np.lexsort((hashes, texts))
    same = (hashes[order][1:] == hashes[order][:-1]) & (texts[order][1:] == texts[order][:-1])
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return totals(covered(at[twice], at[twice] + size, len(words)), words.bounds)


def measures(texts: Texts) -> list[np.ndarray]:
    """The columns of ``MEASURES``."""
    words = texts.words()
    return [words.counts(), word_chars(texts), texts.total(SYMBOLS[texts.data]),
            repeated_lines(texts), repeated_words(words)]


@dataclass(frozen=True)
class Rule:
    """A named check; ``rejects`` flags the texts that fail it."""

    name: str
    rejects: Callable[[Texts], np.ndarray]


def _many_symbols(texts: Texts) -> np.ndarray:
    return 10 * texts.total(SYMBOLS[texts.data]) > word_chars(texts)


def _shouting(texts: Texts) -> np.ndarray:
    return texts.total(UPPER[texts.data]) > texts.total(LOWER[texts.data])


def _repeated_lines(texts: Texts) -> np.ndarray:
    return 10 * repeated_lines(texts) > 3 * (texts.total(texts.data == 0x0A) + 1)


def _stuttering(texts: Texts) -> np.ndarray:
    words = texts.words()
    same = np.zeros(len(words), bool)
    same[1:] = words.hashes[1:] == words.hashes[:-1]
    same[words.bounds[:-1][words.counts() > 0]] = False
    return 5 * totals(same, words.bounds) > words.counts()


def _word_length(texts: Texts) -> np.ndarray:
    characters, words = word_chars(texts), texts.words(hashes=False).counts()
    return (characters < 2 * words) | (characters > 25 * words)


RULES = (
    Rule("more than a tenth of the characters are symbols", _many_symbols),
    Rule("more capital than small letters", _shouting),
    Rule("more than three tenths of the lines are repeats", _repeated_lines),
    Rule("more than a fifth of the words repeat the word before", _stuttering),
    Rule("words are shorter than 2 or longer than 25 characters on average", _word_length),
)


def rule_order(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES,
               sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` ordered by rejections per second, each counted on what the earlier ones leave.

    Costs and rejections are measured in a task on at most ``sample_rows`` documents; at most one
    row per combination of failed rules and block of texts comes back.
    """
    fields = [T.StructField("failed", T.ArrayType(T.BooleanType())),
              T.StructField("seconds", T.ArrayType(T.DoubleType()))]

    def timed() -> Callable[[Texts], list]:
        def run(texts: Texts) -> list:
            failed, seconds = [], []
            for rule in rules:
                start = time.perf_counter()
                failed.append(rule.rejects(texts))
                seconds.append((time.perf_counter() - start) / len(texts))
            return [np.array(failed).T.tolist(), [seconds] * len(texts)]
        return run

    sample = docs.select(F.lit(0).alias("key"), text).limit(sample_rows)
    rows = map_texts(sample, "key", text, fields, timed).select("failed", "seconds").collect()
    if not rows:
        return list(rules)
    failed = np.array([r.failed for r in rows])
    seconds = np.array([r.seconds for r in rows]).mean(axis=0) + 1e-9
    left, order, rest = np.ones(len(rows), bool), [], list(range(len(rules)))
    while rest:
        best = max(rest, key=lambda k: ((failed[left, k].sum() + 0.5) / seconds[k], -k))
        rest.remove(best)
        order.append(rules[best])
        left &= ~failed[:, best]
    return order


def passes(texts: Texts, rules: list[Rule], candidates: np.ndarray) -> np.ndarray:
    """The ``candidates`` that no rule rejects; a rule sees only what the earlier ones left."""
    kept = candidates.copy()
    for rule in rules:
        at = np.flatnonzero(kept)
        if not len(at):
            break
        part = texts if len(at) == len(texts) else Texts(texts.column.take(at))
        kept[at] = ~rule.rejects(part)
    return kept


def apply_quality_rules(docs: DataFrame, key: str = "doc_id", text: str = "text",
                        rules: tuple[Rule, ...] = RULES, min_words: int = 20,
                        max_repeat_percent: int = 30, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """One row per document: its measures, whether the base checks failed, and the verdict.

    The base checks reject texts under ``min_words`` words and those with more than
    ``max_repeat_percent`` percent of their words in repeated windows; the rest go through the
    cascade.
    """
    order = rule_order(docs, text, rules, sample_rows)
    fields = [*MEASURES, T.StructField("base_failed", T.BooleanType()),
              T.StructField("kept", T.BooleanType())]

    def judge(texts: Texts) -> list:
        found = measures(texts)
        failed = (found[0] < min_words) | (100 * found[4] > max_repeat_percent * found[0])
        return [*found, failed, passes(texts, order, ~failed)]

    return map_texts(docs, key, text, fields, lambda: judge)
