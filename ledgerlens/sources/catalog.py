"""The source namespace in the session catalog.

Tables are created from the declared specs (ids and text as string,
counts as int, dates as date, money as decimal) and loaded by replacing
their rows.  Keys are not enforced by Parquet tables, so every input row,
repeats and rule breaks included, is stored; the checks live in the quality
jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model import TABLE_SPECS, TABLE_NAMES
from ..operators.profiling import union_all


def create_source_tables(spark: SparkSession, namespace: str = "source", location: str | None = None) -> None:
    """Create the namespace and the five typed tables, skipping any that exist."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`{where}")
    for spec in TABLE_SPECS.values():
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{namespace}`.`{spec.name}` ({columns}) USING parquet")


def load_source_tables(spark: SparkSession, tables: dict[str, DataFrame], namespace: str = "source") -> DataFrame:
    """Replace each table's rows with the input rows, cast to the declared types.

    Columns bind by name to the declared order, so a rerun leaves identical
    contents.  Returns (table_name, row_count) as read back from the tables.
    """
    for name in TABLE_NAMES:
        spec = TABLE_SPECS[name]
        df = tables[name]
        typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])
        typed.write.insertInto(f"`{namespace}`.`{name}`", overwrite=True)
    return stored_row_counts(spark, namespace, list(TABLE_NAMES))


def stored_row_counts(spark: SparkSession, namespace: str, names: list[str]) -> DataFrame:
    return union_all([
        spark.table(f"`{namespace}`.`{n}`").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(n).alias("table_name"), "row_count") for n in names])


def permanent_tables(spark: SparkSession, namespace: str) -> list[str]:
    """Names of the permanent tables of a namespace, sorted; temporary views are left out."""
    return sorted(t.name for t in spark.catalog.listTables(namespace) if not t.isTemporary)


def table_inventory_of(spark: SparkSession, namespace: str = "source") -> DataFrame:
    """(namespace, table_name, row_count) for every permanent table of the namespace, sorted by name."""
    names = permanent_tables(spark, namespace)
    if not names:
        return spark.createDataFrame([], "namespace string, table_name string, row_count bigint")
    counts = stored_row_counts(spark, namespace, names)
    return counts.select(F.lit(namespace).alias("namespace"), "table_name", "row_count").orderBy("table_name")
