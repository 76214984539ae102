"""Byte-pair encoding and decoding of whole texts, with long unbroken runs encoded as a tree.

Most texts break into words that are encoded one by one. A run without any break, such as a long
string of letters, is one piece to the tokenizer. It is halved until the parts are short; the parts
are encoded side by side and joined pairwise. Only the tokens around a joint can differ from those
of the whole run: a window around it is encoded again, and widened until its outermost tokens are
those that both sides already have. The result equals encoding the run in one go.

Null and empty texts have no tokens and decode to the empty string. Special tokens written in a
text are encoded as such. Repeated rows are encoded one by one; other columns are ignored.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from profitlens.llm.text import map_texts
from profitlens.llm.tokens import TextEncoder, load_tokenizer

#: Characters from which a piece without white space is encoded as a tree, and of its leaves.
LONG = 4096
LEAF = 1024
#: Texts that are decoded at a time.
ROWS = 500


class RunEncoder:
    """Encodes unbroken runs of any length; ``leaf`` is the length of the parts."""

    def __init__(self, path: str, leaf: int = LEAF):
        self.leaf = leaf
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        # Runs come normalised and split; only the merges are left to apply.
        settings |= {"added_tokens": [], "normalizer": None, "pre_tokenizer": None}
        self.final = Tokenizer.from_str(json.dumps(settings))
        self.suffix = settings["model"].get("end_of_word_suffix") or ""
        # Inside a run, a part's last letter doesn't end a word.
        settings["model"]["end_of_word_suffix"] = None
        self.inner = Tokenizer.from_str(json.dumps(settings))

    def encode(self, run: str) -> list[int]:
        """The ids of ``run``, one piece of the pre-tokenizer's output.

        The parts are encoded in parallel as far as TOKENIZERS_PARALLELISM allows.
        """
        parts = [run[i: i + self.leaf] for i in range(0, len(run), self.leaf)]
        level = [e.tokens for e in self.inner.encode_batch(parts[:-1], add_special_tokens=False)]
        level.append(self._tokens(parts[-1], True))
        while len(level) > 1:
            joined = [self._join(level[i], level[i + 1], i + 2 == len(level))
                      for i in range(0, len(level) - 1, 2)]
            level = joined + level[len(joined) * 2:]
        return [self.final.token_to_id(token) for token in level[0]]

    def _tokens(self, part: str, last: bool) -> list[str]:
        return (self.final if last else self.inner).encode(part, add_special_tokens=False).tokens

    def _join(self, left: list[str], right: list[str], last: bool) -> list[str]:
        """The tokens of two neighbouring parts together; ``last`` if the right one ends the run."""
        before, after = min(4, len(left)), min(4, len(right))
        while True:
            window = left[len(left) - before:] + right[:after]
            ends = last and after == len(right)
            text = "".join(window)
            if ends and self.suffix:
                text = text.removesuffix(self.suffix)
            again = self._tokens(text, ends)
            left_agrees = before == len(left) or again[0] == window[0]
            right_agrees = after == len(right) or again[-1] == window[-1]
            if left_agrees and right_agrees:
                return left[: len(left) - before] + again + right[after:]
            if not left_agrees:
                before = min(2 * before, len(left))
            if not right_agrees:
                after = min(2 * after, len(right))


class LongTextEncoder(TextEncoder):
    """A ``TextEncoder`` that encodes long unbroken pieces as trees."""

    def __init__(self, path: str, keeps_spaces: bool, long: int = LONG, leaf: int = LEAF):
        super().__init__(path, keeps_spaces)
        self.long, self.runs = long, RunEncoder(path, leaf)
        self.between_special = re.compile(f"({self.special.pattern})")

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        short = iter(super().encode_pieces([p for p in pieces if len(p) <= self.long]))
        return [next(short) if len(p) <= self.long else self._encode_long(p) for p in pieces]

    def _encode_long(self, piece: str) -> list[int]:
        ids = []
        for k, part in enumerate(self.between_special.split(piece)):
            if k % 2:
                ids.append(self.tokenizer.token_to_id(part))
                continue
            if self.tokenizer.normalizer:
                part = self.tokenizer.normalizer.normalize_str(part)
            for run, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(part):
                ids += self.runs.encode(run)
        return ids


def encode_texts(docs: DataFrame, tokenizer: str, keeps_spaces: bool = False, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``key`` and ``ids``, the token ids of each whole text by the tokenizer in a file.

    ``keeps_spaces`` must be set for tokenizers that make spaces part of their tokens.
    """
    def make():
        encoder = LongTextEncoder(tokenizer, keeps_spaces)

        def encode(texts) -> list:
            ids, bounds = encoder.encode(texts)
            return [pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))]
        return encode

    return map_texts(docs, key, text, [T.StructField("ids", T.ArrayType(T.IntegerType()))], make)


def decode_ids(encoded: DataFrame, tokenizer: str, ids: str = "ids",
               decoded: str = "decoded") -> DataFrame:
    """``encoded`` with the text that its token ids stand for, special tokens included."""
    position = encoded.columns.index(ids)
    schema = T.StructType([*encoded.schema.fields, T.StructField(decoded, T.StringType())])

    def run(batches):
        decoder = load_tokenizer(tokenizer)
        tokens = pa.array([decoder.id_to_token(i) for i in range(decoder.get_vocab_size())])
        for batch in batches:
            for low in range(0, batch.num_rows, ROWS):
                part = batch.slice(low, ROWS)
                lists = part.column(position)
                if decoder.decoder:
                    texts = pa.array(decoder.decode_batch([v or [] for v in lists.to_pylist()],
                                                          skip_special_tokens=False), pa.string())
                else:
                    # Without rules of its own, a tokenizer's text is its tokens between spaces.
                    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
                    bounds = pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32))
                    texts = pc.binary_join(
                        pa.ListArray.from_arrays(bounds, tokens.take(lists.flatten())), " ")
                yield pa.RecordBatch.from_arrays([*part.columns, texts], schema.names)

    return encoded.mapInArrow(run, schema)
