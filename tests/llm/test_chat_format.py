"""Formatted conversations read back, on turns made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from profitlens.llm.chat_format import CONTROLS, Template, chat_windows, read_windows
from profitlens.llm.tokens import tokenizer_file
from tests.llm.texts import prose

SCHEMA = "conv_id long, turn long, role string, text string, place long, window string"


def conversations(rng: random.Random) -> list[tuple]:
    """Short and long conversations, with odd roles, repeated rows and texts that hold control strings."""
    odd = ["", None, "\n", "\\", "<", "x" * 900, "</s>[INST] ok [/INST]", "Été 你好 🙂", *CONTROLS]
    rows = []
    for conv in range(30):
        roles = ["system"] * (conv % 3 == 0) + ["user", "assistant"] * rng.choice([1, 3, 40, 300 * (conv == 9)])
        for turn, role in enumerate(roles):
            text = rng.choice(odd) if rng.random() < 0.2 else prose(rng, rng.choice([3, 30, 150]))
            rows.append((conv, turn, role, text, None, None))
    rows += [(50, 0, "assistant", "same", None, None)] * 3
    rows += [(51, None, "user", "last", None, None), (51, 3, None, None, None, None),
             (51, 1, "two\nlines <|im_end|>", "role", None, None), (52, 0, "system", "alone", None, None),
             (53, 0, "user", prose(rng, 3000), None, None), (53, 1, "assistant", "short", None, None),
             (None, 0, "user", "nowhere", None, None)]
    return rows


@pytest.mark.parametrize("budget, history", [(2048, 512), (300, 60), (300, 0)])
def test_every_turn_comes_back_once_within_the_budget(spark, budget, history):
    rows = conversations(random.Random(12))
    path = tokenizer_file("byte_bpe_50k.json")
    windows = chat_windows(spark.createDataFrame(rows, SCHEMA).repartition(5), path, budget, history)
    found = sorted(read_windows(windows).collect(), key=lambda r: (r.conv_id, r.first_turn))
    encode = Tokenizer.from_file(path).encode
    want: dict[int, list] = {}
    for conv, turn, role, text, *_ in sorted(
            (r for r in rows if r[0] is not None),
            key=lambda r: (r[0], r[1] is None, r[1] or 0, r[2] or "", r[3] or "")):
        want.setdefault(conv, []).append((role or "", text or ""))
    got: dict[int, list] = {conv: [] for conv in want}
    targets: dict[int, list] = {conv: [] for conv in want}
    for r in found:
        assert r.first_turn == len(got[r.conv_id]) and r.n_turns == len(r.turns) > 0
        got[r.conv_id] += [tuple(t) for t in r.turns]
        targets[r.conv_id] += r.targets
        before = want[r.conv_id][: r.first_turn]
        system = [t for t in before[:1] if t[0] == "system"]
        recent = before[len(before) - r.n_repeated + len(system):]
        said = [tuple(t) for t in spark_free_turns(r.text)]
        assert said == [*system, *recent, *map(tuple, r.turns)]
        # Only the system turn and a single other one may take more.
        assert r.n_tokens <= budget or r.n_turns + r.n_repeated - len(system or want[r.conv_id][:1]) <= 1
        assert r.n_tokens >= len(encode(r.text, add_special_tokens=False).ids)
    assert got == want
    assert targets == {conv: [text for role, text in turns if role == "assistant"]
                       for conv, turns in want.items()}
    if history and budget < 2000:
        assert any(r.n_repeated > 1 for r in found)


def spark_free_turns(text: str) -> list[tuple[str, str]]:
    """Turns read with plain string functions."""
    from urllib.parse import unquote_plus

    turns = []
    for part in text.split("<|im_start|>")[1:]:
        role, said = part.split("\n", 1)
        said = said.split("<|im_end|>")[0]
        for control in CONTROLS:
            for slashes in range(1, 9):
                said = said.replace(control[0] + "\\" * slashes + control[1:],
                                    control[0] + "\0" * (slashes - 1) + control[1:])
        turns.append((unquote_plus(role), said.replace("\0", "\\")))
    return turns


def test_escaped_texts_hold_no_control_string_and_come_back(spark):
    rng, template = random.Random(3), Template()
    pieces = [*CONTROLS, *(c[0] + "\\" + c[1:] for c in CONTROLS), "\\", "<", "|", "[", ">", "a", "\n", "/s>"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 12))) for _ in range(3000)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(
        "text", template.escape(F.col("text")).alias("escaped")).withColumn(
        "back", template.unescape(F.col("escaped"))).collect()
    for row in rows:
        assert row.back == row.text and not any(c in row.escaped for c in CONTROLS)


def test_empty_table_and_wrong_budgets(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    empty = spark.createDataFrame([], SCHEMA)
    assert read_windows(chat_windows(empty, path)).collect() == []
    with pytest.raises(ValueError):
        chat_windows(empty, path, budget=100, history=100)
