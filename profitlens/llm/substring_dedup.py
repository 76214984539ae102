"""Removing passages that an earlier document already holds, by relative Lempel-Ziv parsing.

A passage counts as repeated if at least ``window`` of its consecutive words also stand in a
document with a smaller key. Every document is cut into reference blocks: successive windows that
share their anchor, the smallest hash among the short word sequences within a window. Where two
documents hold the same passage, they choose the same anchors and so the same blocks.

All blocks are indexed by anchor and content. A document is parsed against the index: successive
blocks whose whole content occurs in an earlier document form one long factor. At a factor's ends,
a block shares its anchor with others of different content; there, and only there, the windows are
compared one by one. What factors and matching windows cover is removed. The result is the same as
comparing all windows, for about a twentieth of the rows.

Documents are judged on the input, not on what is left of it. Null and empty texts have no words;
a null text stays null. Texts under ``window`` words are kept whole. Rows that repeat a key count as
one document and get the same spans. Keys must be integers.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profitlens.llm.scratch import scratch_tables
from profitlens.llm.text import Texts, Words, _Powers, covered, map_texts, mix, slices, totals

ANCHOR_WORDS = 8


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of the window starting at each word, and which windows lie in one text."""
    short, whole = words.windows(min(ANCHOR_WORDS, window), seed=1)
    least = np.where(whole, short, np.uint64(2**64 - 1))
    reach, wanted = 1, window - min(ANCHOR_WORDS, window) + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        least[:-step] = np.minimum(least[:-step], least[step:])
        reach += step
    ends = np.repeat(words.bounds[1:], words.counts())
    return least, np.arange(len(words)) + window <= ends


def _contents(words: Words, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the words from each start to before each end."""
    up, down = _Powers.of(len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words.hashes * up[: len(words)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def reference_blocks(docs: DataFrame, key: str, text: str, window: int) -> DataFrame:
    """The blocks of each document, in order: ``anchors``, ``contents`` and ``starts``, where the
    last start is the end of the last block's windows."""
    fields = [T.StructField("anchors", T.ArrayType(T.LongType())),
              T.StructField("contents", T.ArrayType(T.LongType())),
              T.StructField("starts", T.ArrayType(T.IntegerType()))]

    def cut(texts: Texts) -> list:
        words = texts.words()
        anchors, inside = _anchors(words, window)
        first = inside.copy()
        first[1:] &= (anchors[1:] != anchors[:-1]) | ~inside[:-1]
        first[words.bounds[:-1][words.counts() >= window]] = True
        last = np.zeros(len(words) + 1, bool)
        last[1:] = inside
        last[:-1] &= first | ~inside
        starts, stops = np.flatnonzero(first), np.flatnonzero(last)
        contents = _contents(words, starts, stops + window - 1)
        edges = np.searchsorted(starts, words.bounds)
        offsets = pa.array(edges.astype(np.int32))
        owner = np.repeat(np.arange(len(texts)), np.diff(edges))
        own_starts = starts - words.bounds[owner]
        ends = stops - words.bounds[owner]
        # One more start per text that has blocks: where its last block's windows end.
        has = np.diff(edges) > 0
        closing = edges[1:][has]
        all_starts = np.insert(own_starts, closing, ends[closing - 1]).astype(np.int32)
        shifted = edges + np.concatenate([[0], np.cumsum(has)])
        return [pa.ListArray.from_arrays(offsets, pa.array(anchors[starts].view(np.int64))),
                pa.ListArray.from_arrays(offsets, pa.array(contents.view(np.int64))),
                pa.ListArray.from_arrays(pa.array(shifted.astype(np.int32)), pa.array(all_starts))]

    return map_texts(docs, key, text, fields, lambda: cut)


def _windows_of(window: int) -> Callable:
    """A function from documents with lists of blocks to the hashes of the blocks' windows."""

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                words = Texts(part.column(1)).words()
                owner = np.repeat(np.arange(part.num_rows), part.column(2).value_lengths())
                starts, stops = (part.column(i).flatten().to_numpy() for i in (2, 3))
                lengths = stops - starts
                step = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                own = np.repeat(starts, lengths) + step
                texts = np.repeat(owner, lengths)
                at = own + words.bounds[texts]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(texts)), pa.array(own.astype(np.int32)),
                     pa.array(_contents(words, at, at + window).view(np.int64))],
                    ["key", "start", "hash"])

    return run


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   window: int = 50) -> DataFrame:
    """``key`` with ``starts`` and ``stops``: word ranges of a document that repeat earlier ones.

    Ranges may overlap. Documents without any have no row.
    """
    with scratch_tables(docs.sparkSession, "repeated_spans") as store:
        return _find_spans(docs, key, text, window, store).checkpoint()


def _find_spans(docs: DataFrame, key: str, text: str, window: int,
                store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    blocks = store(reference_blocks(docs, key, text, window).withColumnRenamed(key, "key"))
    each = blocks.select("key", "starts", F.posexplode(F.arrays_zip("anchors", "contents"))).select(
        "key", F.col("col.anchors").alias("anchor"), F.col("col.contents").alias("content"),
        F.col("starts")[F.col("pos")].alias("start"), F.col("starts")[F.col("pos") + 1].alias("stop"))
    index = each.groupBy("anchor", "content").agg(F.min("key").alias("first"),
                                                  F.max("key").alias("last"))
    ends = index.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select(
        "anchor", F.lit(True).alias("at_end"))
    index = index.join(ends, "anchor", "left").where("first < last or at_end")
    shared = store(each.join(index, ["anchor", "content"]).where("key > first or at_end").select(
        "key", "start", "stop", (F.col("key") > F.col("first")).alias("inside")))
    factors = shared.where("inside").select("key", "start", (F.col("stop") + window - 1).alias("stop"))

    # The windows of the first document with each content stand for all of its copies.
    asked = shared.where("not inside").groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("b")).select(
        "key", F.col("b.start").alias("starts"), F.col("b.stop").alias("stops"))
    schema = T.StructType([T.StructField("key", docs.schema[key].dataType),
                           T.StructField("start", T.IntegerType()),
                           T.StructField("hash", T.LongType())])
    compared = store(docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
                     .join(asked, "key").select("key", "text", "starts", "stops")
                     .mapInArrow(_windows_of(window), schema))
    # Of the documents that hold a window, all but the first repeat it. Leaving out the first, by window and
    # document, spreads a window that very many documents hold over all tasks.
    firsts = compared.groupBy("hash").agg(F.min("key").alias("key"))
    matched = compared.join(firsts, ["hash", "key"], "left_anti").select(
        "key", "start", (F.col("start") + window).alias("stop"))
    return factors.union(matched).groupBy("key").agg(
        F.collect_list(F.struct("start", "stop")).alias("b")).select(
        F.col("key").alias(key), F.col("b.start").alias("starts"), F.col("b.stop").alias("stops"))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 50,
                   counts: tuple[str, str] | None = None) -> DataFrame:
    """``docs`` with repeated passages cut out of their texts; everything else stays as it is.

    A removed word goes together with the white space up to the next word. ``counts`` names two
    columns to add: the words of the whole text, and how many of them were removed.
    """
    names = [F.col(f"d.`{c}`") for c in docs.columns]
    spans = repeated_spans(docs, key, text, window).select(
        F.col(key).alias("span_key"), F.col("starts").alias("span_starts"),
        F.col("stops").alias("span_stops"))
    joined = docs.alias("d").join(spans, F.col(f"d.`{key}`") == F.col("span_key"), "left").select(
        *names, "span_starts", "span_stops")
    added = [T.StructField(name, T.LongType()) for name in counts or ()]
    schema = T.StructType([*docs.schema.fields, *added])
    position = docs.columns.index(text)

    def cut(batches):
        for batch in batches:
            for part in slices(batch, batch.schema.names[position]):
                texts = Texts(part.column(position))
                words = texts.words(hashes=False)
                lists = part.column(part.num_columns - 2)
                owner = np.repeat(np.arange(part.num_rows), np.nan_to_num(
                    lists.value_lengths().fill_null(0).to_numpy()))
                starts, stops = (part.column(part.num_columns - k).flatten().to_numpy().astype(np.int64)
                                 + words.bounds[owner] for k in (2, 1))
                gone = covered(starts, stops, len(words))
                n_gone = totals(gone, words.bounds)
                kept = part.column(position)
                if n_gone.any():
                    values = kept.to_pylist()
                    for i in np.flatnonzero(n_gone):
                        values[i] = _without(texts, words, gone, i)
                    kept = pa.array(values, kept.type)
                columns = [*part.columns[:-2], *([pa.array(words.counts()), pa.array(n_gone)]
                                                 if counts else [])]
                columns[position] = kept
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return joined.mapInArrow(cut, schema)


def _without(texts: Texts, words: Words, gone: np.ndarray, i: int) -> str:
    """Text ``i`` without the words that are ``gone``."""
    first, last = words.bounds[i], words.bounds[i + 1]
    flags = gone[first:last]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    stops = np.append(words.starts[first:last], texts.bounds[i + 1])
    parts, at = [], texts.bounds[i]
    for low, high in edges.reshape(-1, 2):
        parts.append(texts.data[at: stops[low]])
        at = stops[high]
    parts.append(texts.data[at: texts.bounds[i + 1]])
    return np.concatenate(parts).tobytes().decode("utf-8", "replace")
