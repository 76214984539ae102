"""Rules, classifiers, language, toxicity and licences, on documents made up for the tests."""

from __future__ import annotations

import random
import re
import textwrap
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from profitlens.llm import quality_classifier as qda
from profitlens.llm.fuzzy_lexicon import FuzzyLexicon, Term
from profitlens.llm.language_id import identify_language, learn_languages, with_language
from profitlens.llm.license_scan import known_licenses, scan_licenses
from profitlens.llm.license_texts import (
    ANY_PURPOSE_DISCLAIMER,
    ENDORSEMENT,
    HOLDERS_DISCLAIMER,
    PERMISSION,
    REDISTRIBUTION,
)
from profitlens.llm.quality_rules import RULES, apply_quality_rules
from profitlens.llm.toxicity import learn_toxicity, score_toxicity, without_toxic
from tests.llm.texts import SCHEMA, odd_texts, prose, table, words

OTHER = "sch pf tz ung heit ver ach"


def test_rule_measures_equal_plain_counts(spark):
    rng = random.Random(8)
    junk = ["### $$$ %%% " * 30, prose(rng, 90).upper(), "one line\n" * 30 + prose(rng, 80)]
    texts = [*odd_texts(rng), *junk, *(prose(rng, 60) for _ in range(5))]
    found = {r.doc_id: r for r in apply_quality_rules(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        split, lines = words(text), (text or "").split("\n")
        places: dict[tuple, list[int]] = {}
        for k in range(len(split) - 7):
            places.setdefault(tuple(split[k:k + 8]), []).append(k)
        repeated = {j for at in places.values() if len(at) > 1 for k in at for j in range(k, k + 8)}
        copies = sum(bool(words(line)) and line in lines[:k] for k, line in enumerate(lines))
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(split), sum(map(len, split)), copies, len(repeated))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text or "")
        assert r.base_failed == (len(split) < 20 or 100 * len(repeated) > 30 * len(split))
        assert not (r.kept and r.base_failed)
    assert [found[i].kept for i in range(len(texts) - 5, len(texts))] == [True] * 5
    assert not any(found[len(texts) - 6 - k].kept for k in range(3))
    assert not apply_quality_rules(spark.createDataFrame([], SCHEMA)).collect()


def test_rule_order_does_not_change_verdicts(spark):
    rng = random.Random(9)
    docs = table(spark, [prose(rng, 50) + " $" * rng.randint(0, 40) for _ in range(40)])
    verdicts = [sorted((r.doc_id, r.kept) for r in apply_quality_rules(docs, rules=rules).collect())
                for rules in (RULES, RULES[::-1])]
    assert verdicts[0] == verdicts[1]


def test_only_chosen_and_known_languages_stay(spark):
    rng = random.Random(15)
    texts = [prose(rng, 30) if i % 2 else prose(rng, 30, OTHER) for i in range(80)]
    docs = table(spark, texts).withColumn("lang", F.when(F.col("doc_id") % 2 == 1, "aa").otherwise("bb"))
    filters = learn_languages(docs)
    tried = [texts[0], texts[1], "xkjq zzwq wqrx vvyn qqkz xjyj", "Это другой язык", None, "?!", texts[1]]

    def kept(**options):
        return sorted(r.doc_id for r in with_language(table(spark, tried), filters, **options).collect())

    assert kept() == [0, 1, 6]
    assert kept(languages=["aa"]) == [1, 6] and kept(languages=["bb"]) == [0] and kept(languages=["cc"]) == []


def test_quality_classifier_on_held_out_documents(spark):
    rng = random.Random(10)
    good = [prose(rng, rng.randint(10, 200)) + "." for _ in range(80)]
    bad = [" ".join(w + "***" for w in prose(rng, rng.randint(10, 200)).split()) for _ in range(40)]
    features = qda.text_statistics(table(spark, [*good, *bad, *odd_texts(rng)])).checkpoint()
    labelled = features.withColumn("label", (F.col("doc_id") < 80).cast("int"))
    model = qda.fit(labelled.where("doc_id < 120 and doc_id % 3 > 0"))
    scores = {r.doc_id: r.score for r in qda.score_quality(features, model).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == features.count()
    assert sum((scores[i] >= 0.5) == (i < 80) for i in range(0, 120, 3)) >= 38
    empty = labelled.limit(0)
    assert qda.score_quality(features.limit(1), qda.fit(empty)).first().score == 0.5
    assert not qda.score_quality(features.limit(0), model).collect()


def test_language_on_held_out_documents(spark):
    rng = random.Random(11)
    texts = [prose(rng, 30) if i % 2 else prose(rng, 30, OTHER) for i in range(120)]
    docs = table(spark, texts).withColumn("lang", F.when(F.col("doc_id") % 2 == 1, "aa").otherwise("bb"))
    filters = learn_languages(docs.where("doc_id < 80"))
    found = {r.doc_id: r for r in identify_language(docs, filters).collect()}
    assert all(found[i].lang_pred == ("aa" if i % 2 else "bb") for i in range(120))
    odd = table(spark, [None, "", "123 !?", "bado"])
    assert [r.lang_pred == "und" for r in identify_language(odd, filters).orderBy("doc_id").collect()] == [
        True, True, True, False]
    assert [r.text for r in with_language(odd, filters).collect()] == ["bado"]
    nothing = learn_languages(docs.limit(0))
    assert {(r.lang_pred, r.score) for r in identify_language(docs, nothing).collect()} == {("und", 0.0)}


def near(a: str, b: str) -> bool:
    """Whether one edit or none turns one word into the other."""
    if a == b or abs(len(a) - len(b)) > 1:
        return a == b
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + 1:] == b[k + 1:] or a[k:] == b[k + 1:] or a[k + 1:] == b[k:]


def test_lexicon_equals_edit_distances():
    import numpy as np
    rng = random.Random(12)
    terms = ["abcab", "babab", "aacca", "cab", "abcabc"]
    lexicon = FuzzyLexicon([*map(Term, terms), Term("ccb", stem=True)])
    tried = ["".join(rng.choices("abcd", k=rng.randint(1, 8))) for _ in range(4000)] + terms
    classes = lexicon.classes(np.array([ord(c) for c in "".join(tried)]))
    ends = np.cumsum([len(w) for w in tried])
    found = lexicon.match(classes, ends - [len(w) for w in tried], ends)
    for word, outcome in zip(tried, found):
        if word in terms:
            assert outcome == 2 * terms.index(word)
        elif word.startswith("ccb"):
            assert outcome == 10
        else:
            close = [2 * i + 1 for i, t in enumerate(terms) if len(t) >= 5 and near(t, word)]
            assert outcome == max(close, default=-1), word


def test_toxicity_learns_terms_and_spares_quotations(spark):
    # Invented abuse: "zorkel" stands for a term that only the labels reveal.
    rng = random.Random(13)
    rows = [(i, prose(rng, 20) + (" zorkel " if i % 4 == 0 else " ") + prose(rng, 20), int(i % 4 == 0))
            for i in range(200)]
    model = learn_toxicity(spark.createDataFrame(rows, "doc_id long, text string, label int"), base=("idiot",))
    texts = [*odd_texts(rng), "do na zorkel la ka", "do na idiit la ka", "you idiot", 'he said "idiot" and left']
    found = [r.score for r in score_toxicity(table(spark, texts), model).orderBy("doc_id").collect()]
    assert all(s < 0.3 for s in found[:-4]) and all(s >= 0.3 for s in found[-4:-1])
    assert found[-1] < found[-2]
    kept = without_toxic(table(spark, texts), model, 0.3)
    assert kept.count() == sum(s < 0.3 for s in found) and kept.columns == table(spark, []).columns
    given = learn_toxicity(spark.createDataFrame([], "text string, label int"), base=("idiot",))
    assert score_toxicity(table(spark, ["you idiot"]), given).first().score > \
        score_toxicity(table(spark, ["you there"]), given).first().score


@pytest.mark.parametrize("text, want", [
    ("MIT Licence\n\nCopyright (c) 2001 Somebody\n\n" + PERMISSION.upper(), [("MIT", 0)]),
    ("first line\nReleased under the MIT Licence", [("MIT", 2)]),
    ("This work is licensed under the GNU General Public License, version 3.", [("GPL-3.0", 0)]),
    (PERMISSION.replace("free of charge", "for money"), []),
    ("a license of my own", []), (None, []), ("", []),
])
def test_licenses(spark, text, want):
    found = scan_licenses(table(spark, [text]), known_licenses(spark)).collect()
    assert [(r.license, r.line) for r in found] == want


HOLDERS = "Copyright (c) 2011-2014, Some Holder <holder@example.org>\nAll rights reserved.\n\n"
ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

""" + ANY_PURPOSE_DISCLAIMER
BSD_2, BSD_3 = REDISTRIBUTION + "\n\n", REDISTRIBUTION + "\n\n" + ENDORSEMENT + "\n\n"


@pytest.mark.parametrize("name, titles, body", [
    ("ISC", ["", "ISC License\n\n", "The ISC License\n\n"], ISC_TEXT),
    ("ISC", ["", "ISC License\n\n"], ISC_TEXT.replace("and/or", "and").replace("THE AUTHOR", "ISC")),
    ("BSD-2-Clause", ["", "BSD 2-Clause License\n\n"], BSD_2 + HOLDERS_DISCLAIMER),
    ("BSD-3-Clause", ["", "BSD 3-Clause License\n\n", "The BSD 3-Clause License\n\n"], BSD_3 + HOLDERS_DISCLAIMER),
    ("BSD-3-Clause", ["", "BSD 3-Clause License\n\n"], re.sub(r"(?m)^\d\.", "   *", BSD_3)
     + HOLDERS_DISCLAIMER.replace("COPYRIGHT\nHOLDER ", "COPYRIGHT\nOWNER ")),
    ("BSD-3-Clause", [""], BSD_3.replace("the copyright holder", "Some Holder, Inc.").replace("3.", "(c)")
     + HOLDERS_DISCLAIMER.replace("THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "SOME HOLDER")),
])
def test_license_files_with_and_without_titles(spark, name, titles, body):
    texts = [title + holders + text for title in titles for holders in ("", HOLDERS)
             for text in (body, " ".join(body.split()), textwrap.fill(body, 60))]
    found = scan_licenses(table(spark, texts), known_licenses(spark)).where("line = 0")
    assert sorted((r.doc_id, r.license) for r in found.collect()) == [(i, name) for i in range(len(texts))]


@pytest.mark.parametrize("file, name", [("GPL-3", "GPL-3.0"), ("LGPL-2.1", "LGPL-2.1"), ("MPL-2.0", "MPL-2.0"),
                                        ("Apache-2.0", "Apache-2.0"), ("CC0-1.0", "CC0-1.0")])
def test_whole_long_licenses(spark, file, name):
    path = Path("/usr/share/common-licenses") / file
    if not path.exists():
        pytest.skip("no licence texts on this machine")
    text = path.read_text()
    found = scan_licenses(table(spark, [text.upper(), text[:-40]]), known_licenses(spark))
    assert [(r.doc_id, r.license) for r in found.where("line = 0").collect()] == [(0, name)]


def test_identifiers_with_later_versions(spark):
    tags = ["GPL-3.0-only", "GPL-2.0-or-later", "AGPL-3.0-or-later", "LGPL-2.1-only"]
    docs = table(spark, [f"# SPDX-License-Identifier: {tag}\nimport os" for tag in tags])
    found = scan_licenses(docs, known_licenses(spark)).orderBy("doc_id").collect()
    assert [(r.license, r.line) for r in found] == [(tag, 1) for tag in tags]


def test_written_texts_stay_if_no_language_was_learnt(spark):
    docs = table(spark, ["some clean text", None, "", "12 + 3", "b"])
    filters = learn_languages(docs.withColumn("lang", F.lit(None).cast("string")))
    assert not filters.languages
    assert [r.text for r in with_language(docs, filters).collect()] == ["some clean text", "b"]
