"""The jobs over a folder of tables: their digests, and that held-out labels are never learnt from."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest

from profitlens.llm import jobs
from profitlens.llm.tokens import load_tokenizer, tokenizer_file
from tests.llm.texts import odd_texts, prose, words


def is_held_out(i: int, remainder: int, divisor: int) -> bool:
    return zlib.crc32(str(i).encode()) % divisor == remainder


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def store(spark, folder, texts, langs=None, labels=()) -> str:
    """A folder with the documents ``texts`` and ``labels`` (doc_id, quality, toxic)."""
    langs = langs or [None] * len(texts)
    spark.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate(zip(texts, langs))],
                          "doc_id long, text string, lang string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(21)
    passage = prose(rng, 60)
    return [*odd_texts(rng), passage, f"{prose(rng, 5)}\t{passage}\n {prose(rng, 5)}", prose(rng, 3000)]


def test_kept_words_have_the_digest_of_plain_cutting(spark, tmp_path, texts):
    found = {r.doc_id: r for r in jobs.substring_dedup(spark, store(spark, tmp_path / "t", texts)).collect()}
    seen: dict[tuple, int] = {}
    for i, text in enumerate(texts):
        own = words(text)
        windows = [tuple(own[k:k + 50]) for k in range(len(own) - 49)]
        gone = {k + j for k, w in enumerate(windows) if seen.get(w, i) < i for j in range(50)}
        for w in windows:
            seen.setdefault(w, i)
        kept = " ".join(w for k, w in enumerate(own) if k not in gone)
        assert (found[i].n_words, found[i].n_removed, found[i].kept_sha256) == (len(own), len(gone), sha(kept))
    assert len(found) == len(texts) and any(r.n_removed for r in found.values())


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_token_digests(spark, tmp_path, texts):
    folder = store(spark, tmp_path / "t", texts)
    whole = load_tokenizer(tokenizer_file("word_bpe_49k.json"))
    found = {r.doc_id: r for r in jobs.bpe_round_trip(spark, folder).collect()}
    for i, text in enumerate(texts):
        ids = whole.encode(text or "", add_special_tokens=False).ids
        assert found[i].n_tokens == len(ids) and found[i].ids_sha256 == sha(" ".join(map(str, ids)))
        assert found[i].decoded_sha256 == sha(whole.decode(ids, skip_special_tokens=False))
    whole = load_tokenizer(tokenizer_file("byte_bpe_50k.json"))
    ids = [np.array(whole.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for t in texts]
    packed = jobs.pack_documents(spark, folder).collect()
    for r in packed:
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
    assert sum(r.length for r in packed) == sum(map(len, ids))


@pytest.mark.parametrize("job, column, threshold", [(jobs.quality_classifier, 1, 0.7), (jobs.toxicity, 2, 0.3)])
def test_scores_ignore_held_out_labels(spark, tmp_path, job, column, threshold):
    # Made up for the test: "zorkel" marks every second text as abuse of low quality.
    rng = random.Random(22)
    texts = [prose(rng, 25) + (" zorkel!! ### " if i % 2 else " ") + prose(rng, 25) for i in range(160)]
    labels = [(i, 1 - i % 2, i % 2) for i in range(160)]
    turned = [(i, 1 - q, 1 - t) if is_held_out(i, 2, 4) else (i, q, t) for i, q, t in labels]
    found = [{r.doc_id: r for r in job(spark, store(spark, tmp_path / name, texts, labels=rows)).collect()}
             for name, rows in (("true", labels), ("turned", turned))]
    for i, r in found[0].items():
        assert r.held_out == is_held_out(i, 2, 4) and r.predicted == int(r.score >= threshold)
        assert r.score == pytest.approx(found[1][i].score, abs=1e-9)
    held = [r for r in found[0].values() if r.held_out]
    assert len(found[0]) == 160 and sum(r.predicted == labels[r.doc_id][column] for r in held) >= 0.9 * len(held)


def test_languages_ignore_held_out_documents(spark, tmp_path):
    rng = random.Random(23)
    texts = [prose(rng, 40) for _ in range(90)] + [None, "", "123 !"]
    known = [None if is_held_out(i, 1, 3) else "aa" for i in range(len(texts))]
    wrong = ["zz" if is_held_out(i, 1, 3) else "aa" for i in range(len(texts))]
    found = [{r.doc_id: tuple(r) for r in jobs.language_id(spark, store(spark, tmp_path / name, texts, langs)).collect()}
             for name, langs in (("known", known), ("wrong", wrong))]
    assert found[0] == found[1] and len(found[0]) == len(texts)
    for i, (_, held_out, lang, score) in found[0].items():
        assert held_out == is_held_out(i, 1, 3) and 0 <= score <= 1
        assert lang == ("aa" if i < 90 else "und")
