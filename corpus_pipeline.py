"""From raw documents to training sequences, in stages that each write a table.

Every stage takes all documents that the one before has kept, and returns
documents with the same columns; the last returns the packed sequences.  A
failed run can go on from the last table written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.language_id import language, language_model
from ledgerlens.llm.line_dedup import without_boilerplate
from ledgerlens.llm.near_duplicates import near_duplicates
from ledgerlens.llm.packing import packed_sequences
from ledgerlens.llm.quality_classifier import LEAST_QUALITY, with_quality
from ledgerlens.sources.tables import stored


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Set ``lang`` to the language of the text; texts without letters go.

    Where no document has a language to learn from, ``lang`` stays as it is.
    """
    written, model = docs.where(F.col("text").rlike(r"\p{L}")), language_model(docs)
    if not model.family.names:
        return written
    return written.withColumn("lang", language(F.col("text"), model)["lang"]).select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of low quality, by their text and their source."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return with_quality(docs, labels).where(F.col("quality") >= LEAST_QUALITY).select(docs.columns)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut lines that many sources share; documents that held nothing else go."""
    cut = without_boilerplate(docs).where("lines_cut = 0 or trim(text) <> ''")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each class of near duplicates: the one with the smallest doc_id.

    Rows are told apart by a number besides their doc_id, since a doc_id may be missing
    or stand for several texts.  A text without words is in no class and stays.
    """
    own = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.monotonically_increasing_id().alias("row"))
    rows = stored(docs.select(own.alias("doc_id"), F.struct(*docs.columns).alias("doc")), "rows")
    kept = near_duplicates(rows.select("doc_id", "doc.text")).where("kept").select("doc_id.row")
    return rows.select(F.col("doc_id.row").alias("row"), "doc").join(kept, "row", "left_semi").select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token sequences of at most 4096, as pieces of documents."""
    return packed_sequences(docs)


STAGES = [
    ("language identification", identify_language),
    ("quality classifier", keep_good),
    ("line dedup", cut_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table in ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
