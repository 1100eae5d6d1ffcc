"""A copy of the five tables to develop and test with: no real ids and names, every link as it was."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model import TABLE_NAMES, TABLE_SPECS
from ..sources.tables import read_declared

IDS = ("branch_id", "customer_id", "account_id", "loan_id", "transaction_id")
MASK_LENGTH = 20


def masked(value: Column, secret: str) -> Column:
    """A keyed hash of 120 bits as text: equal for equal values, and not to be guessed without the secret; NULL stays."""
    inner = F.sha2(F.concat(F.lit(f"{len(secret)}:{secret}"), value), 256)
    digest = F.sha2(F.concat(F.lit(f"{secret}:{len(secret)}"), inner), 256)
    return F.left(F.translate(F.base64(F.unhex(digest)), "+/", "-_"), F.lit(MASK_LENGTH))


def mask_tables(spark: SparkSession, root: str, target: str, secret: str) -> None:
    """Write the five tables under ``target`` as every job reads them, with ids and customer names replaced.

    The same secret gives the same ids again.  Ids compare exactly, so broken links and repeated ids stay what they are.
    """
    for name in TABLE_NAMES:
        table = read_declared(spark, root, name)
        hidden = {c: masked(F.col(c), secret) for c in table.columns if c in IDS}
        if "customer_name" in table.columns:
            hidden["customer_name"] = F.concat(F.lit("Name "), masked(F.col("customer_name"), secret))
        table.withColumns(hidden).write.mode("overwrite").parquet(f"{target.rstrip('/')}/{TABLE_SPECS[name].file}.parquet")


def masked_rows(spark: SparkSession, target: str) -> DataFrame:
    """All rows of the masked tables under each other, with the name of their table; columns of others are NULL."""
    tables = [read_declared(spark, target, name).withColumn("table_name", F.lit(name)) for name in TABLE_NAMES]
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    return union.select("table_name", *[c for c in union.columns if c != "table_name"])
