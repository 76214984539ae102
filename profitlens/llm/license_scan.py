"""Finding licence texts and notices by the digest of their canonical form.

Licence texts are copied with other capitals, punctuation, line breaks, copyright holders and
spellings. All of these are brought to one form, and the digest of the whole is looked up among
those of known licences. Two units are looked up: a document's whole text and each of its lines,
since a notice such as "Released under the MIT License." has a line of its own.

Null and empty texts match nothing. Repeated rows, and repeated lines, give a match each. Only the
key and the text are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlens.llm.license_texts import DIGESTS, GNU, NAMES, TEXTS, TITLES

#: Patterns in lower-case text of letters, digits and single spaces, and what replaces them.
EQUIVALENT = (
    (r"\blicen[cs](e[sd]?|ing|able)\b", "licens$1"),
    (r"\bsub licens", "sublicens"),
    (r"\bfavour", "favor"),
    (r"\b(organ|author|real|recogn|util)is(e|ed|ing|ation)\b", "$1iz$2"),
    (r"\bnon (commercial|infringement)\b", "non$1"),
    (r"\bshare alike\b", "sharealike"),
    (r"\bcopyright owner", "copyright holder"),
    (r"\bhttps\b", "http"),
    (r"\band or\b", "or"),
    (r"\bmodify and distribute\b", "modify or distribute"),
    # Clauses may be numbered, lettered or neither.
    (r"\b(?:\d|[a-d]) (redistributions (?:of source|in binary)|neither the name of)\b", "$1"),
    # Licences that name their holder in the text are the same for every holder.
    (r"\bneither the name of .{1,120}? nor the names of (?:its|their) contributors\b",
     "neither the name of the holder nor the names of its contributors"),
    (r"\bsoftware is provided by .{1,120}? as is\b", "software is provided by the holder as is"),
    (r"\bas is and .{1,120}? disclaims all\b", "as is and the holder disclaims all"),
    (r"\bin no event shall .{1,120}? be liable\b", "in no event shall the holder be liable"),
    (r"^(?:(?:this|the) \w+ is )?(?:licensed|released|distributed|published|available) under (?:the )?",
     "licensed under "),
)
#: One of these is in every known text, in any spelling; other texts needn't be brought to form.
MARKS = r"(?i)licen[cs]|permission|redistribution"
#: A line that says who holds the copyright. Lines of a licence may begin with "copyright notice" or with
#: "(c)" for a third clause, too.
COPYRIGHT_LINE = (r"(?im)^[\s#*/;-]*(?:copyright\s*(?:\(c\)|©)|(?:\(c\)|©)\s*(?:copyright|[\d<\[{])|all rights reserved"
                  r"|copyright(?!\s+(?:notice|holder|owner|law|licen[cs]|permission|statement|interest|treat|and|or|in|is"
                  r"|on|of|as|to))).*$")


def canonical(text: Column) -> Column:
    """The text without copyright lines, in small letters, digits and single spaces, with one
    spelling for what has several."""
    text = F.lower(F.regexp_replace(text, COPYRIGHT_LINE, ""))
    text = F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))
    for pattern, replacement in EQUIVALENT:
        text = F.regexp_replace(text, pattern, replacement)
    return text


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license`` and ``digest`` of every known text and notice, under two hundred rows."""
    notices = [(i, f"Licensed under the {name}") for i, names in NAMES for name in names]
    identifiers = {i for i, _ in (*NAMES, *DIGESTS)} | {i + end for i in GNU for end in ("", "-only", "-or-later")}
    tags = [(i, f"SPDX-License-Identifier: {i}") for i in sorted(identifiers)]
    titled = [(i, f"{title}\n{text}") for i, text in TEXTS for title in TITLES.get(i, ())]
    rows = spark.createDataFrame([*TEXTS, *titled, *notices, *tags], "license string, text string")
    digests = rows.select("license", F.sha2(canonical(F.col("text")), 256).alias("digest"))
    return digests.union(spark.createDataFrame(DIGESTS, "license string, digest string")).distinct()


def scan_licenses(docs: DataFrame, licenses: DataFrame, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """``key``, ``license`` and ``line`` for every match: the line's number from 1, or 0 if the
    document's whole text is the licence.

    ``licenses`` is a table like ``known_licenses``, small enough to send to every task.
    """
    marked = docs.where(F.col(text).rlike(MARKS)).select(F.col(key).alias("k"), F.col(text).alias("t"))
    # A text of one line is a whole text, not a line as well.
    lines = F.split("t", "\n")
    lines = F.when(F.size(lines) > 1, lines).otherwise(F.array().cast("array<string>"))
    units = marked.select("k", F.posexplode(F.concat(F.array("t"), lines)).alias("line", "unit"))
    digests = units.where(F.col("unit").rlike(MARKS)).select(
        "k", "line", F.sha2(canonical(F.col("unit")), 256).alias("digest"))
    return digests.join(F.broadcast(licenses), "digest").select(F.col("k").alias(key), "license", "line")
