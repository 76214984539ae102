"""Packing tokenised documents into training sequences, best fit first.

Documents longer than a sequence are cut into full sequences and a shorter first piece. Pieces are
range-sorted by length, which gives each its rank among those of the same length. Matching goes in
rounds, from the longest pieces to the shortest: all pieces of a length look for the smallest gap
that holds them, where several want the same gap their ranks decide, the gaps shrink, and what
found no place tries again. New sequences are opened only for pieces that no gap can take.

Pieces of equal length and gaps of equal size are interchangeable, so a round handles them as runs.
There are at most as many lengths as tokens in a sequence, whatever the number of documents; only
their counts leave the executors. The placements of the runs are then looked up by rank.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profitlens.llm.text import Texts, map_texts
from profitlens.llm.tokens import TextEncoder

_ROW_BITS = 33


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """The pieces of every document: ``key``, ``piece`` (from 0), ``start``, ``length`` and ``ids``.

    A document is its text's token ids, by the tokenizer in the file ``tokenizer``, and ``end_id``;
    null and empty texts are just ``end_id``. ``ids`` holds little-endian unsigned 32-bit numbers.
    Other columns are ignored.
    """
    fields = [T.StructField("piece", T.ArrayType(T.IntegerType())),
              T.StructField("start", T.ArrayType(T.LongType())),
              T.StructField("ids", T.ArrayType(T.BinaryType()))]

    def make():
        encoder = TextEncoder(tokenizer, keeps_spaces=True)

        def cut(texts: Texts) -> list:
            ids, bounds = encoder.encode(texts)
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            lengths = np.diff(bounds) + 1
            first = (lengths - 1) % capacity + 1
            counts = (lengths - first) // capacity + 1
            ends = np.cumsum(counts)
            piece = np.arange(ends[-1]) - np.repeat(ends - counts, counts)
            start = np.where(piece > 0, np.repeat(first, counts) + (piece - 1) * capacity, 0)
            begin = start + np.repeat(np.cumsum(lengths) - lengths, counts)
            offsets = np.append(begin, len(ids)) * 4
            lists = pa.array(np.concatenate([[0], ends]).astype(np.int32))
            values = pa.Array.from_buffers(pa.large_binary(), len(begin), [
                None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(ids)]).cast(pa.binary())
            return [pa.ListArray.from_arrays(lists, pa.array(piece.astype(np.int32))),
                    pa.ListArray.from_arrays(lists, pa.array(start)),
                    pa.ListArray.from_arrays(lists, values)]
        return cut

    cut = map_texts(docs, key, text, fields, make)
    return cut.select(key, F.inline(F.arrays_zip("piece", "start", "ids"))).select(
        key, "piece", "start", F.expr("cast(octet_length(ids) div 4 as bigint)").alias("length"), "ids")


def best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Place ``counts[length]`` pieces of every length in as few sequences as best fit needs.

    Each row says where a run goes: length, rank of its first piece, first sequence, offset. The
    run's further pieces take the sequences that follow.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
    placed, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            fitting = sorted(g for g in gaps if g >= length)
            if not fitting:
                new = -(-left // (capacity // length))
                gaps[capacity].append((opened, new))
                opened += new
                continue
            shrunk = []
            for gap in fitting:
                while left and gaps[gap]:
                    first, size = gaps[gap].pop()
                    taken = min(size, left)
                    placed.append((length, rank, first, capacity - gap))
                    shrunk.append((gap - length, first, taken))
                    if taken < size:
                        gaps[gap].append((first + taken, size - taken))
                    rank, left = rank + taken, left - taken
                if not gaps[gap]:
                    del gaps[gap]
                if not left:
                    break
            for gap, first, size in shrunk:
                if gap:
                    gaps[gap].append((first, size))
    return np.array(placed, np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int = 2048, length: str = "length",
         order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, where each lies in its sequence.

    Lengths must be from 1 to ``capacity``. ``order`` names columns that tell pieces of one length
    apart; rows equal in them, as in tables with repeated rows, are placed one by one.
    """
    columns = pieces.columns
    # Finding the ranges reads the pieces once more than sorting them does.
    ranged = (pieces.checkpoint().repartitionByRange(length, *order)
              .sortWithinPartitions(length, *order)
              .withColumn("row_number_", F.monotonically_increasing_id()).checkpoint())
    parts = ranged.groupBy(F.shiftright("row_number_", _ROW_BITS).alias("part"), F.col(length).alias("n")).agg(
        F.count("*").alias("count"), F.min("row_number_").alias("first")).orderBy("n", "part").collect()
    counts: dict[int, int] = defaultdict(int)
    shifts = []
    for row in parts:
        # The rank of a piece is its row number in the partition plus this.
        shifts.append((row["n"] * (1 << 31) + row["part"], counts[row["n"]] - row["first"]))
        counts[row["n"]] += row["count"]
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"piece lengths must be from 1 to {capacity}")
    shifts = np.array(sorted(shifts), np.int64).reshape(-1, 2)
    plan = best_fit(counts, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    plan_keys = (plan[:, 0] << 48) + plan[:, 1]
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    position = columns.index(length)

    def place(batches):
        for batch in batches:
            n = batch.column(position).to_numpy().astype(np.int64)
            row = batch.column(len(columns)).to_numpy()
            rank = row + shifts[np.searchsorted(shifts[:, 0], n * (1 << 31) + (row >> _ROW_BITS)), 1]
            run = np.searchsorted(plan_keys, (n << 48) + rank, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(plan[run, 2] + rank - plan[run, 1]),
                 pa.array(plan[run, 3])], schema.names)

    return ranged.mapInArrow(place, schema)
