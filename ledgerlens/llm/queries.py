"""The operators applied to whole tables: each job takes a session and the folder with the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .exact_duplicates import exact_duplicates
from .language_id import language, language_model
from .language_scores import language_scores
from .line_dedup import without_boilerplate
from .near_duplicates import near_duplicates
from .packing import packed_sequences
from .quality_classifier import LEAST_QUALITY, with_quality
from .quality_rules import rated
from .sentence_pieces import decoded, encoded
from .simhash import similar_documents


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Classes of near-duplicate documents, with the one document of each that stays."""
    return near_duplicates(_table(spark, root, "documents"))


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with equal texts: the later half, by doc_id, arrives after a snapshot of the first."""
    docs = _table(spark, root, "documents")
    middle = docs.agg(F.percentile_approx("doc_id", 0.5)).first()[0] or 0
    in_snapshot = F.coalesce(F.col("doc_id") <= middle, F.lit(False))
    return exact_duplicates(docs.where(~in_snapshot), docs.where(in_snapshot))


def similar_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of each document, and the group of those that differ from each other in a few bits."""
    return similar_documents(_table(spark, root, "documents"))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its token ids."""
    return packed_sequences(_table(spark, root, "documents")).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")


def rate_by_rules(spark: SparkSession, root: str) -> DataFrame:
    """What the quality rules count in each document, and whether it is kept."""
    return rated(_table(spark, root, "documents"))


def classify_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of each document by its text and its source, and whether it is kept."""
    return with_quality(_table(spark, root, "documents"), _table(spark, root, "labels")).select(
        "doc_id", "text_quality", "site_quality", "quality", (F.col("quality") >= LEAST_QUALITY).alias("kept"))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document, learnt from three quarters of those with a known one."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = _table(spark, root, "documents").select("doc_id", held_out.alias("held_out"), "text", "lang")
    model = language_model(docs.where("not held_out"))
    return docs.select("doc_id", "held_out", language(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def cut_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Each document's text without the lines that many sources share."""
    return without_boilerplate(_table(spark, root, "documents")).select("doc_id", "source", "text", "lines_cut")


def encode_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Sentence pieces of each document, and whether they give back its text."""
    coded = _table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "pieces", encoded(F.col("text")))
    return coded.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"),
                        (decoded(F.col("pieces")) == F.col("text")).alias("restored"), "pieces")


def score_texts(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of each document under a model learnt from six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return language_scores(_table(spark, root, "documents").select("doc_id", held_out.alias("held_out"), "text"))
