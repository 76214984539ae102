"""From raw documents to packed training sequences: the stages in order, and a way to run them.

Each stage takes the documents that its predecessor kept and returns those it keeps itself, with
the same columns; the last one returns where every piece of text lies in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlens.config import new_output_dir
from profitlens.llm import jobs
from profitlens.llm.language_id import learn_languages, with_language
from profitlens.llm.packing import pack, token_pieces
from profitlens.llm.simhash_dedup import near_duplicates
from profitlens.llm.substring_dedup import remove_repeats
from profitlens.llm.tokens import tokenizer_file
from profitlens.llm.toxicity import without_toxic
from profitlens.sources.tables import read_table, write_and_read_back


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't score as toxic by a model learnt from the labels in ``sf_dir``."""
    return without_toxic(docs, jobs.toxicity_model(spark, sf_dir), threshold=0.3)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written in a language that the documents themselves are labelled with.

    Texts in other languages, random letters, texts without letters and null texts go.
    """
    return with_language(docs, learn_languages(docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates.

    Null and empty texts are duplicates of each other. Of rows with the same id, one stays.
    """
    found = near_duplicates(docs, shingle=4, distance=4)
    kept = docs.join(found.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    repeated = docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id").checkpoint()
    if repeated.isEmpty():
        return kept
    # Only the rows of these ids have to be brought together.
    once = kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).union(once)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages of 50 words that an earlier one holds."""
    return remove_repeats(docs, window=50).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), capacity=2048, end_id=0)
    return pack(pieces.drop("ids"), capacity=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("language identification", drop_unknown_language),
    ("SimHash near-duplicates", keep_one_of_near_duplicates),
    ("substring deduplication", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir`` and return the last one's rows.

    Every stage's result is a table in a fresh folder of the cluster's shared storage.
    """
    docs, folder = read_table(spark, sf_dir, "documents"), new_output_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = write_and_read_back(spark, stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
