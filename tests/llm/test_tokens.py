"""Encoding, decoding and packing against the tokenizers library and plain arithmetic."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from profitlens.llm.bpe import LongTextEncoder, decode_ids, encode_texts
from profitlens.llm.packing import best_fit, pack, token_pieces
from profitlens.llm.text import Texts
from profitlens.llm.tokens import load_tokenizer, tokenizer_file
from tests.llm.texts import SCHEMA, odd_texts, prose, table

FILES = [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)]
pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")


@pytest.mark.parametrize("name, keeps_spaces", FILES)
def test_long_runs_encode_like_whole_texts(name, keeps_spaces):
    rng = random.Random(5)
    texts = ["a" * 501, "ab" * 333 + "!" * 77, "É" * 99 + "1" * 50, "x" * 80 + "<|endoftext|>" + "y" * 90]
    texts += ["".join(rng.choices("etaoinshr", k=rng.randint(30, 700))) for _ in range(80)]
    texts += ["".join(rng.choices("ab É\n\t'.!s1２你 ", k=rng.randint(1, 200))) for _ in range(80)]
    path = tokenizer_file(name)
    ids, bounds = LongTextEncoder(path, keeps_spaces, long=40, leaf=7).encode(Texts(pa.array(texts)))
    whole = load_tokenizer(path)
    for i, text in enumerate(texts):
        want = whole.encode(text, add_special_tokens=False).ids
        assert ids[bounds[i]:bounds[i + 1]].tolist() == want, text


@pytest.mark.parametrize("name, keeps_spaces", FILES)
def test_encoding_and_decoding_of_tables(spark, name, keeps_spaces):
    texts = [*odd_texts(random.Random(6)), "a  <|endoftext|>  b <|startoftext|>"]
    path = tokenizer_file(name)
    found = decode_ids(encode_texts(table(spark, texts), path, keeps_spaces), path).collect()
    whole = load_tokenizer(path)
    for r in found:
        ids = whole.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids and r.decoded == whole.decode(ids, skip_special_tokens=False)
    assert not encode_texts(spark.createDataFrame([], SCHEMA), path).collect()


def test_packing_places_every_token_once(spark):
    rng = random.Random(7)
    texts = [*odd_texts(rng), *(prose(rng, rng.choice([1, 5, 5, 5, 40, 90])) for _ in range(300))]
    path, capacity = tokenizer_file("byte_bpe_50k.json"), 256
    pieces = token_pieces(table(spark, texts), path, capacity, end_id=0).checkpoint()
    found = pack(pieces, capacity).collect()
    whole = load_tokenizer(path)
    by_doc, used = {}, {}
    for r in sorted(found, key=lambda r: (r.doc_id, r.piece)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and r.start == len(by_doc.setdefault(r.doc_id, []))
        assert r.length == capacity or r.piece == 0
        by_doc[r.doc_id] += ids
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        assert by_doc[i] == whole.encode(text or "", add_special_tokens=False).ids + [0]
    for spans in used.values():
        ends = [0, *(o + n for o, n in sorted(spans))]
        assert [o for o, _ in sorted(spans)] == ends[:-1] and ends[-1] <= capacity
    total = sum(r.length for r in found)
    assert len(used) <= 1.02 * total / capacity + 1
    assert not pack(token_pieces(spark.createDataFrame([], SCHEMA), path)).collect()


def test_best_fit_opens_no_needless_sequences():
    assert len(set(best_fit({6: 4, 4: 4}, 10)[:, 2])) == 1
    runs = best_fit({10: 3, 7: 2, 3: 2, 1: 5}, 10)
    assert runs[:, 2].max() == 5
    assert best_fit({}, 10).shape == (0, 4)
