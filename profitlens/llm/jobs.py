"""Jobs of this package over the tables of a folder: each takes a session and the folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlens.llm.bpe import decode_ids, encode_texts
from profitlens.llm.embedding_dedup import near_duplicate_vectors
from profitlens.llm.language_id import identify_language, learn_languages
from profitlens.llm.lexical_search import search_documents
from profitlens.llm.license_scan import known_licenses, scan_licenses
from profitlens.llm.packing import pack, token_pieces
from profitlens.llm.quality_classifier import fit as quadratic_discriminant
from profitlens.llm.quality_classifier import score_quality, text_statistics
from profitlens.llm.quality_rules import apply_quality_rules
from profitlens.llm.sampling import per_class
from profitlens.llm.simhash_dedup import near_duplicates
from profitlens.llm.substring_dedup import remove_repeats
from profitlens.llm.tokens import tokenizer_file
from profitlens.llm.toxicity import ToxicityModel, learn_toxicity, score_toxicity
from profitlens.sources.tables import read_table


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the rule cascade for every document."""
    return apply_quality_rules(read_table(spark, folder, "documents"))


def _held_out(remainder: int, divisor: int) -> Column:
    """Whether a document is kept back from learning, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor == remainder, F.lit(False))


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labels of three quarters of them."""
    features = text_statistics(read_table(spark, folder, "documents")).checkpoint()
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    labelled = features.join(labels.where(~_held_out(2, 4) & F.col("label").isin(0, 1)), "doc_id")
    scored = score_quality(features, quadratic_discriminant(labelled))
    return scored.select("doc_id", _held_out(2, 4).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learnt from two thirds of them."""
    docs = read_table(spark, folder, "documents")
    filters = learn_languages(docs.where(~_held_out(1, 3)))
    return identify_language(docs, filters).withColumn("held_out", _held_out(1, 3)).select(
        "doc_id", "held_out", "lang_pred", "score")


def toxicity_model(spark: SparkSession, folder: str, texts_per_label: int = 4000) -> ToxicityModel:
    """Terms and weights learnt from about ``texts_per_label`` labelled texts of either label."""
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    chosen = per_class(labels.where(~_held_out(2, 4) & F.col("label").isin(0, 1)), "doc_id",
                       "label", texts_per_label)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return learn_toxicity(docs.join(F.broadcast(chosen), "doc_id").checkpoint())


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels of three quarters of them."""
    scored = score_toxicity(read_table(spark, folder, "documents"), toxicity_model(spark, folder))
    return scored.select("doc_id", _held_out(2, 4).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates it belongs to."""
    found = near_duplicates(read_table(spark, folder, "documents"), shingle=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one holds."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    cut = remove_repeats(docs, window=50, counts=("n_words", "n_removed"))
    spaces = " \t\n\u000b\f\r"
    words = F.regexp_replace(F.btrim(F.coalesce("text", F.lit("")), F.lit(spaces)),
                             r"[\x20\x09-\x0D]+", " ")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def pack_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    pieces = token_pieces(read_table(spark, folder, "documents"),
                          tokenizer_file("byte_bpe_50k.json", tokenizer), capacity=2048, end_id=0)
    return pack(pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32"),
                capacity=2048)


def bpe_round_trip(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = tokenizer_file("word_bpe_49k.json", tokenizer)
    encoded = encode_texts(read_table(spark, folder, "documents"), path)
    ids = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return decode_ids(encoded, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence texts and notices in all documents."""
    return scan_licenses(read_table(spark, folder, "documents"), known_licenses(spark))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings, and which vector of each group is kept."""
    found = near_duplicate_vectors(read_table(spark, folder, "embeddings"), threshold=0.93)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that have most in common with each benchmark item."""
    return search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), top=50)
