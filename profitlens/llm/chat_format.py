"""Conversations as training texts: windows of whole turns within a budget of tokens.

A template marks where turns begin and end. Control strings inside roles and texts are escaped, so a
text cannot forge a turn and everything can be read back exactly.

A conversation that fits the budget becomes one window. A longer one is cut between turns: the sum
of all tokens before a turn says which window it belongs to. Every further window begins with the
system turn and as many of the last turns before it as a smaller budget of history allows. The loss
covers each reply once: the text of a target turn where it is new, never where it is repeated.

Long conversations are worked through in blocks of turns, whose sums are added up first, so no task
holds a whole conversation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profitlens.llm.text import Texts, slices
from profitlens.llm.tokens import TextEncoder

#: Turn numbers in one block of a conversation.
BLOCK_TURNS = 256
#: Strings that chat templates and tokenizers in common use give a meaning.
CONTROLS = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]",
            "<<SYS>>", "<</SYS>>")


@dataclass(frozen=True)
class Template:
    """How a turn is written: ``begin``, its role, a line feed, its text, ``end`` and a line feed.

    ``begin``, ``end`` and ``controls`` are escaped in texts by a backslash behind their first
    character. Where backslashes stand there already, one more is added, so nothing is lost.
    """

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>"
    controls: tuple[str, ...] = CONTROLS

    def _places(self, slash: str) -> str:
        """A pattern for what stands behind the first character of a control string."""
        every = dict.fromkeys((self.begin, self.end, *self.controls))
        return "|".join(rf"(?<={re.escape(c[0])}){slash}(?=\\*{re.escape(c[1:])})" for c in every)

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._places(""), r"\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._places(r"\\"), "")

    def head(self, role: Column) -> Column:
        """What comes before a turn's text. The role is percent-encoded, so it has no line feed."""
        return F.concat(F.lit(self.begin), F.url_encode(role), F.lit("\n"))

    def turns(self, text: Column) -> Column:
        """The turns of a formatted text as ``role, text``."""
        parts = F.filter(F.split(text, re.escape(self.begin)), lambda p, i: i > 0)
        return F.transform(parts, lambda p: F.struct(
            F.url_decode(F.substring_index(p, "\n", 1)).alias("role"),
            self.unescape(F.substring_index(
                F.substring(p, F.instr(p, "\n") + 1, F.length(p)), self.end, 1)).alias("text")))


def count_tokens(rows: DataFrame, text: str, tokenizer: str) -> DataFrame:
    """``rows`` with ``n_tokens``, the number of tokens of the column ``text``."""
    schema, position = T.StructType([*rows.schema, T.StructField("n_tokens", T.LongType())]), rows.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer, keeps_spaces=True)
        for batch in batches:
            for part in slices(batch, text):
                _, bounds = encoder.encode(Texts(part.column(position)))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(np.diff(bounds))], schema.names)

    return rows.mapInArrow(run, schema)


def _placed(turns: DataFrame) -> DataFrame:
    """Turns with their ``place`` in the conversation and the tokens ``before`` them, and the
    conversation's ``total`` and ``system`` tokens (zero without a system turn at its beginning).

    Sums run within blocks first; the sums of earlier blocks are then added.
    """
    inside = Window.partitionBy("conv", "block").orderBy("turn", "role", "text")
    ahead = inside.rowsBetween(Window.unboundedPreceding, -1)
    local = turns.withColumns({
        "place": F.row_number().over(inside) - F.lit(1).cast("long"),
        "before": F.coalesce(F.sum("n_tokens").over(ahead), F.lit(0))}).checkpoint()
    first = (F.col("place") == 0) & (F.col("role") == "system")
    blocks = local.groupBy("conv", "block").agg(
        F.count("*").alias("n"), F.sum("n_tokens").alias("tokens"),
        F.max(F.when(first, F.col("n_tokens"))).alias("system"))
    whole = Window.partitionBy("conv")
    earlier = whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = blocks.select(
        "conv", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n"),
        F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("tokens"),
        F.sum("tokens").over(whole).alias("total"),
        F.coalesce(F.first("system").over(whole.orderBy("block")), F.lit(0)).alias("system"))
    return local.join(sums, ["conv", "block"]).withColumns({
        "place": F.col("place") + F.col("n"), "before": F.col("before") + F.col("tokens")}
    ).drop("block", "n", "tokens")


def _window(budget: int, history: int) -> Column:
    """The number of the window in which a turn is new; numbers rise but leave gaps.

    Turns that begin in the same half of the room for new tokens go together, except one longer
    than such a half, which is the last to begin there. So new turns never take more than the room.
    """
    half = F.greatest((budget - history - F.col("system")) / 2, F.lit(1)).cast("long")
    behind = F.col("before") - F.col("system")
    alone = (F.col("n_tokens") > half).cast("long")
    return F.when((F.col("total") <= budget) | (behind <= 0), F.lit(0).cast("long")).otherwise(
        2 * F.floor(behind / half) + alone)


def chat_windows(turns: DataFrame, tokenizer: str, budget: int = 2048, history: int = 512,
                 template: Template = Template(), target: str = "assistant", key: str = "conv_id",
                 turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per window: its text and the parts of it that count for the loss.

    Columns: ``key``, ``first_turn`` (place in the conversation of its first new turn), ``n_turns``
    new and ``n_repeated`` earlier turns, ``n_tokens``, ``text``, and ``loss`` with ``start`` and
    ``length`` in characters of every new turn's text whose role is ``target``.

    Turns are in the order of their numbers; turns without one come last, and equal numbers are
    ordered by role and text. Every row is a turn, repeated ones too. Null roles and texts count as
    empty; rows without a conversation are left out. A turn is never cut: if one doesn't fit the
    budget together with the system turn, its window is longer.
    """
    if not 0 <= history < budget:
        raise ValueError("the history must leave room in the budget")
    number = F.coalesce(F.col(turn).cast("long"), F.lit(2**63 - 1))
    rows = turns.where(F.col(key).isNotNull()).select(
        F.col(key).alias("conv"), number.alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text")).withColumns({
            "block": F.floor(F.col("turn") / BLOCK_TURNS),
            "head": template.head(F.col("role")), "body": template.escape(F.col("text"))})
    rows = rows.withColumn("piece", F.concat("head", "body", F.lit(template.end + "\n")))
    placed = _placed(count_tokens(rows, "piece", tokenizer)).select(
        "conv", "place", "before", "n_tokens", "system", "piece", F.length("head").alias("head"),
        F.when(F.col("role") == target, F.length("body")).alias("trained"),
        _window(budget, history).alias("window"))
    windows = placed.groupBy("conv", "window", "system").agg(
        F.min("before").alias("start"), F.sum("n_tokens").alias("new")).where("start > 0")
    parts = [F.col(c) for c in ("conv", "window", "place", "n_tokens", "piece", "head", "trained")]
    repeated = [*parts[:-1], F.lit(None).cast("int").alias("trained"), F.lit(True).alias("repeated")]

    system = placed.where("system > 0 and place = 0").drop("window", "system")
    kept = windows.where("system > 0").select("conv", "window").join(system, "conv").select(*repeated)

    step = max(history, 1)
    spare = F.least(F.lit(history), budget - F.col("system") - F.col("new"))
    low = F.greatest(F.col("start") - spare, F.col("system"))
    wanted = windows.where(low < F.col("start")).select(
        "conv", "window", "start", low.alias("low"),
        F.explode(F.sequence(F.floor(low / step), F.floor((F.col("start") - 1) / step))).alias("cell"))
    earlier = placed.drop("window", "system").withColumn("cell", F.floor(F.col("before") / step))
    recent = wanted.join(earlier, ["conv", "cell"]).where("before >= low and before < start").select(*repeated)

    every = placed.select(*parts, F.lit(False).alias("repeated")).union(kept).union(recent)
    grouped = every.groupBy("conv", "window").agg(F.sort_array(F.collect_list(F.struct(
        "place", "repeated", "n_tokens", "piece", "head", "trained"))).alias("parts"))
    spans = F.expr("""
        aggregate(parts, struct(0L as at, cast(array() as array<struct<start: bigint, length: bigint>>) as found),
            (done, p) -> struct(done.at + length(p.piece) as at,
                if(p.trained is null, done.found, concat(done.found, array(struct(
                    done.at + p.head as start, cast(p.trained as bigint) as length)))) as found)).found""")
    new = F.filter("parts", lambda p: ~p["repeated"])
    return grouped.select(
        F.col("conv").alias(key), new[0]["place"].alias("first_turn"), F.size(new).alias("n_turns"),
        (F.size("parts") - F.size(new)).alias("n_repeated"),
        F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["n_tokens"]).alias("n_tokens"),
        F.array_join(F.transform("parts", lambda p: p["piece"]), "").alias("text"), spans.alias("loss"))


def read_windows(windows: DataFrame, template: Template = Template()) -> DataFrame:
    """``windows`` with what their texts say: ``turns`` holds role and text of every new turn, and
    ``targets`` the texts under the loss."""
    new = F.slice(template.turns(F.col("text")), F.col("n_repeated") + 1, F.col("n_turns"))
    targets = F.transform("loss", lambda s: template.unescape(
        F.substring(F.col("text"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return windows.withColumns({"turns": new, "targets": targets})
