"""Customers over time and next to each other: every version that was loaded, and people entered twice."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..model import CUSTOMERS
from ..sources.tables import stored
from .warehouse import dim_customer

_VERSION_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CUSTOMERS.schema.fields) + ", valid_from date"


def _versions(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(_VERSION_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _VERSION_SCHEMA)


def take_in_customers(load: DataFrame, path: str, loaded_on: str) -> None:
    """Add what a load (one row per customer_id) changes to the stored history under ``path``.

    Only new customers and new versions are written, as the part of the history that belongs to ``loaded_on``; the
    versions they replace end with them and are not touched.  Taking in the latest load again writes the same part.
    """
    day = F.lit(loaded_on).cast("date")
    rest = [c for c in CUSTOMERS.columns if c != "customer_id"]
    known = _versions(load.sparkSession, path).where(F.col("valid_from") < day).groupBy(F.col("customer_id").alias("__id")).agg(
        F.max_by(F.struct(*rest), "valid_from").alias("__known"))
    changed = load.select(*CUSTOMERS.columns).join(known, F.col("customer_id") == F.col("__id"), "left").where(
        F.col("__id").isNull() | ~F.col("__known").eqNullSafe(F.struct(*rest)))
    stored(changed.select(*CUSTOMERS.columns), "changed").write.mode("overwrite").parquet(f"{path.rstrip('/')}/valid_from={loaded_on}")


def customer_history(spark: SparkSession, path: str) -> DataFrame:
    """Every version of every customer with the day it came and the day it was replaced, NULL while it is current."""
    following = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from"))
    return _versions(spark, path).withColumn("valid_to", following)


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs (name, other_name) of distinct ``names`` (name) that one inserted, removed or replaced character makes equal.

    Names meet where they agree without one character: at the same place for a replaced one, or one name without it
    being the other.  Of equal characters in a row only the first is left out for that, so each pair comes once.
    Both sides are sorted and merged: a name becomes as many rows as it has characters, which Spark's guess from the
    size of the stored names leaves out, so it would send them all to every task.
    """
    name = F.col("name")
    cut = names.where("name <> ''").select("name", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.char_length(name)), lambda i: F.struct(
            F.concat(F.substr(name, F.lit(1), i - 1), F.substr(name, i + 1)).alias("rest"),
            ((i > 1) & (F.substr(name, i, F.lit(1)) == F.substr(name, i - 1, F.lit(1)))).alias("again")))).alias("at", "cut"))
    cut = cut.select("name", "at", "cut.rest", "cut.again")
    other = cut.select("at", "rest", F.col("name").alias("other_name"))
    replaced = cut.join(other.hint("merge"), ["at", "rest"]).where("name < other_name").select("name", "other_name")
    removed = cut.where("not again").select(F.col("name").alias("other_name"), F.col("rest").alias("name")).join(names.hint("merge"), "name")
    return replaced.union(removed.select("name", "other_name"))


def similar_customers(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of customers whose names are equal or one typing error apart, to find people entered twice.

    Outer spaces, repeated inner ones and the case of A to Z don't count.  Names are compared once each, however
    many customers have them.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.translate(F.regexp_replace(F.trim("customer_name"), " +", " "), upper, upper.lower())
    people = stored(dim_customer(spark, root).select("customer_id", "customer_name", plain.alias("name")).where("name <> ''"), "people")
    names = stored(people.select("name").distinct(), "names")
    near = similar_names(names).withColumn("edits", F.lit(1)).union(
        people.groupBy("name").count().where("count > 1").select("name", "name", F.lit(0)))
    one, other = (people.toDF(f"id_{x}", f"name_{x}", key).hint("merge") for x, key in (("a", "name"), ("b", "other_name")))
    pairs = near.toDF("name", "other_name", "edits").join(one, "name").join(other, "other_name").where("edits = 1 or id_a < id_b")
    first = F.col("id_a") < F.col("id_b")
    pick = lambda c, yes, no: F.when(first, F.col(f"{c}_{yes}")).otherwise(F.col(f"{c}_{no}"))
    return pairs.select(pick("id", "a", "b").alias("customer_id"), pick("id", "b", "a").alias("other_customer_id"),
                        pick("name", "a", "b").alias("customer_name"), pick("name", "b", "a").alias("other_customer_name"), "edits")
