"""Small document tables made up for the tests, with the odd rows that real ones hold."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, key string, node long, hash long, label int"


def prose(rng: random.Random, n: int, syllables: str = "ba be bi do du ka ko la li mo na no") -> str:
    parts = syllables.split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n))


def odd_texts(rng: random.Random) -> list[str | None]:
    """Null, empty, blank, short, repeated, accented and very long texts."""
    long = prose(rng, 30_000)
    return [None, "", " \n\t ", "word", "word", "Été chaud à  l'île\r\nnaïve", "x" * 9000,
            "same same " * 400, long, long, "﻿你好 世界 🙂", "a\x0bb\x0cc\x1cd"]


def table(spark, texts: list[str | None], first: int = 0):
    """Documents with further columns, whose names operators may use themselves."""
    rows = [(first + i, t, None, "k", 7, None, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")
