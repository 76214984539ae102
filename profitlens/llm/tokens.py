"""Token ids of whole texts by a tokenizer file, with repeated words encoded once.

A text is split where the tokenizer never joins anything, and what stands between two splits is
looked up in a table that each task fills as it goes. The ids equal those of encoding whole texts.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from profitlens.llm.text import Texts

#: Pieces that a task remembers before it starts afresh.
REMEMBERED = 500_000
#: A byte-level tokenizer keeps a space with the word behind it, and never joins across its front.
BEFORE_SPACE = re.compile(r"(?= \S)")


def tokenizer_file(name: str, path: str | None = None) -> str:
    """``path``, or the file ``name`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer in a file, set to encode whole texts one at a time."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


#: How a byte-level pre-tokenizer splits text.
BYTE_LEVEL_SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                    r"|\s+(?!\S)|\s+")


def byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: itself if it is visible,
    else the next free one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def merge_ranks(path: str) -> tiktoken.Encoding | None:
    """The same vocabulary for a library that is several times as fast on new words.

    None unless the tokenizer is plain byte-level BPE whose ids follow the order of its merges.
    """
    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    model, split = settings["model"], settings["pre_tokenizer"] or {}
    merges = [m.split(" ") if isinstance(m, str) else m for m in model.get("merges", ())]
    vocabulary, values = model["vocab"], byte_values()
    if (settings["normalizer"] or model.get("end_of_word_suffix") or model.get("ignore_merges")
            or split.get("type") != "ByteLevel" or not split.get("use_regex")
            or split.get("add_prefix_space")
            or any(vocabulary[a + b] != 256 + i for i, (a, b) in enumerate(merges))):
        return None
    plain = {*values, *("".join(m) for m in merges)}
    ranks = {bytes(values[c] for c in token): vocabulary[token] for token in plain}
    return tiktoken.Encoding("text", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})


class _Numbers(dict):
    """Numbers pieces of text in the order in which they are first asked for."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        self.new.append(piece)
        return number


class TextEncoder:
    """Encodes blocks of texts. ``keeps_spaces`` says whether spaces become part of tokens."""

    def __init__(self, path: str, keeps_spaces: bool):
        self.tokenizer, self.ranks = load_tokenizer(path), merge_ranks(path)
        self.split = BEFORE_SPACE.split if keeps_spaces else lambda text: text.split(" ")
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self._forget()

    def _forget(self) -> None:
        self.numbers, self.ids, self.starts = _Numbers(), np.empty(0, np.int32), np.zeros(1, np.int64)

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        if self.ranks and not any(map(self.special.search, pieces)):
            return [self.ranks.encode_ordinary(p) for p in pieces]
        return [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and where each text's ids begin and end."""
        if len(self.numbers) > REMEMBERED:
            self._forget()
        parts, number = [], self.numbers.__getitem__
        for text in texts.strings():
            # A special token in the text changes how the white space beside it is split.
            pieces = [text] if self.special.search(text) else self.split(text)
            parts.append(np.fromiter(map(number, pieces), np.int64, len(pieces)))
        if self.numbers.new:
            new = self.encode_pieces(self.numbers.new)
            counts = np.fromiter(map(len, new), np.int64, len(new))
            flat = np.fromiter((i for ids in new for i in ids), np.int32, counts.sum())
            self.ids = np.concatenate([self.ids, flat])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])
            self.numbers.new = []
        used = np.concatenate(parts) if parts else np.empty(0, np.int64)
        lengths = self.starts[used + 1] - self.starts[used]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        at = np.repeat(self.starts[used] - ends[:-1], lengths) + np.arange(ends[-1])
        return self.ids[at], ends[np.cumsum([0, *map(len, parts)])]
