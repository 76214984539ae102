"""Language identification by n-gram filters that answer for all languages at once.

Every learnt language has a Bloom filter of its frequent letter n-grams. The filters are stored
sliced: one position holds a bit for each language, so combining an n-gram's positions with AND
gives the set of all languages that contain it. A text's score for a language is the number of
its n-grams in that language's filter, less the expected false positives, relative to the share
that texts of the language reach.

Texts that are null or have no letter are ``und`` with score 0, as is every text when nothing was
learnt. Ties go to the language that sorts first. Texts of any length are read whole, repeated rows
are judged one by one, and columns that aren't named are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profitlens.llm.sampling import per_class
from profitlens.llm.text import Texts, filter_texts, map_texts, mix, slices, totals

UNKNOWN = "und"
SIZES = (3, 4)
HASHES = 2
#: An n-gram counts as frequent if it makes up this share of its language's n-grams, so a language
#: has at most one over this many of each size.
FREQUENT = 2e-5
#: Characters are read in blocks of this many, with an overlap, to bound the memory of long texts.
BLOCK = 1 << 20


@cache
def letter_table() -> np.ndarray:
    """For each code point, the code of its small letter, or 0 if it isn't a letter."""
    codes = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        if (character := chr(code)).isalpha():
            codes[code] = ord(character.lower()[0])
    return codes


def letters(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes of all texts, each followed by a 0, and where each text begins and ends."""
    strings = texts.strings()
    joined = "\0".join([*strings, ""])
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.array([len(s) + 1 for s in strings], np.int64)
    return letter_table()[points], np.concatenate([[0], np.cumsum(lengths)])


def grams(codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where n-grams of ``size`` begin, and their hashes; a word's edge counts as a letter.

    Only the first and the last character may be something else than a letter.
    """
    n = len(codes) - size + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    inner = codes[1: n + 1] > 0
    for j in range(2, size - 1):
        inner &= codes[j: n + j] > 0
    at = np.flatnonzero(inner)
    total = np.full(len(at), size, np.uint64)
    for j in range(size):
        total = total * np.uint64(0x100000001B3) + codes[at + j]
    return at, mix(total)


@dataclass
class LanguageFilters:
    """``planes``: bit-sliced filters of 64 languages each; ``reach``: share of a language's own
    n-grams that its filter holds; ``false``: how often a foreign n-gram seems to be held."""

    languages: list[str]
    planes: np.ndarray
    reach: np.ndarray
    false: np.ndarray

    def counts(self, codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per text and language the n-grams held, and per text all n-grams."""
        held = np.zeros((len(bounds) - 1, len(self.languages)))
        total = np.zeros(len(bounds) - 1)
        mask = np.uint64(self.planes.shape[1] - 1)
        for size in SIZES:
            for low in range(0, len(codes), BLOCK):
                at, hashed = grams(codes[low: low + BLOCK + size - 1], size)
                edges = np.searchsorted(at + low, bounds)
                total += np.diff(edges)
                for p, plane in enumerate(self.planes):
                    found = plane[(hashed & mask).astype(np.int64)]
                    for k in range(1, HASHES):
                        found = found & plane[((hashed >> np.uint64(22 * k)) & mask).astype(np.int64)]
                    for bit in range(min(64, len(self.languages) - 64 * p)):
                        flags = (found >> plane.dtype.type(bit)) & plane.dtype.type(1)
                        held[:, 64 * p + bit] += totals(flags, edges)
        return held, total

    def decide(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The index of each text's language, -1 if unknown, its share of the evidence, and the share of
        the text's n-grams that the language holds, measured by what its own texts have."""
        codes, bounds = letters(texts)
        written = totals(codes > 0, bounds) > 0
        if not self.languages:
            return np.full(len(texts), -1), np.zeros(len(texts)), np.zeros(len(texts))
        held, total = self.counts(codes, bounds)
        true = np.clip(held - total[:, None] * self.false, 0, None) / (1 - self.false)
        share = true / self.reach + 1e-6
        best = share.argmax(axis=1)
        rows = np.arange(len(best))
        score = share[rows, best] / share.sum(axis=1)
        fit = share[rows, best] / np.maximum(total, 1)
        return np.where(written, best, -1), np.where(written, score, 0.0), np.where(written, fit, 0.0)


def learn_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                    docs_per_language: int = 4000, log_positions: int = 20) -> LanguageFilters:
    """Build the filters from about ``docs_per_language`` whole texts of each language."""
    sample = per_class(docs.where(F.col(text).isNotNull()).select(key, text, lang), key, lang,
                       docs_per_language)
    schema = "lang string, size int, gram long, n long"

    def count(batches):
        for batch in batches:
            for part in slices(batch, text):
                codes, bounds = letters(Texts(part.column(1)))
                names = part.column(2).cast(pa.string()).dictionary_encode()
                owners = names.indices.to_numpy(zero_copy_only=False)
                for size in SIZES:
                    at, hashed = grams(codes, size)
                    owner = owners[np.searchsorted(bounds, at, "right") - 1]
                    for k, name in enumerate(names.dictionary.to_pylist()):
                        found, n = np.unique(hashed[owner == k], return_counts=True)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([name] * len(found), pa.string()),
                             pa.array(np.full(len(found), size, np.int32)),
                             pa.array(found.view(np.int64)), pa.array(n)],
                            ["lang", "size", "gram", "n"])

    counted = sample.mapInArrow(count, schema).groupBy("lang", "size", "gram").agg(
        F.sum("n").alias("n")).checkpoint()
    sums = {(r["lang"], r["size"]): r["total"] for r in
            counted.groupBy("lang", "size").agg(F.sum("n").alias("total")).collect()}
    frequent = F.lit(False)
    for (name, size), total in sums.items():
        frequent |= ((F.col("lang") == name) & (F.col("size") == size)
                     & (F.col("n") >= max(2, FREQUENT * total)))
    kept = counted.where(frequent).select("lang", "gram", "n").toPandas()
    languages = sorted(set(kept["lang"]))
    planes = np.zeros(((len(languages) + 63) // 64, 1 << log_positions),
                      np.uint8 if len(languages) <= 8 else np.uint64)
    mask = np.uint64(planes.shape[1] - 1)
    reach = np.zeros(len(languages))
    for i, name in enumerate(languages):
        own = kept[kept["lang"] == name]
        hashed = own["gram"].to_numpy().view(np.uint64)
        for k in range(HASHES):
            planes[i // 64, ((hashed >> np.uint64(22 * k)) & mask).astype(np.int64)] |= \
                planes.dtype.type(1 << i % 64)
        reach[i] = own["n"].sum() / sum(v for (owner, _), v in sums.items() if owner == name)
    bits = [(planes[i // 64] >> planes.dtype.type(i % 64)) & planes.dtype.type(1)
            for i in range(len(languages))]
    return LanguageFilters(languages, planes, reach,
                           np.array([b.mean() ** HASHES for b in bits]))


def identify_language(docs: DataFrame, filters: LanguageFilters, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` (0 to 1) of every document."""
    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    names = pa.array([*filters.languages, UNKNOWN])

    def run(texts: Texts) -> list:
        best, score, _ = filters.decide(texts)
        return [names.take(pa.array(np.where(best < 0, len(names) - 1, best))), score]

    return map_texts(docs, key, text, fields, lambda: run)


def with_language(docs: DataFrame, filters: LanguageFilters, text: str = "text",
                  languages: list[str] | None = None, least_fit: float = 0.2) -> DataFrame:
    """The documents, with all their columns, that are written in one of ``languages``, or by default in
    any that was learnt.

    A language fits a text if it holds ``least_fit`` of the n-grams that its own texts would have; those
    of other languages and strings of random letters have fewer. Null texts and those without letters go.
    If no language was learnt, all others stay. Repeated rows are judged one by one.
    """
    wanted = [i for i, name in enumerate(filters.languages) if languages is None or name in languages]

    def written(texts: Texts) -> np.ndarray:
        if filters.languages:
            best, _, fit = filters.decide(texts)
            return np.isin(best, wanted) & (fit >= least_fit)
        codes, bounds = letters(texts)
        return totals(codes > 0, bounds) > 0

    return filter_texts(docs, text, lambda: written)
