"""Loading a folder of CSV extracts into typed tables that every other job can read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model import TABLE_SPECS
from ..operators.profiling import union_all
from ..sources.tables import read_csv_extract, read_table, table_path


def column_ranges(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: its type, the table's rows, NULLs, and the smallest and largest value as text."""
    found = df.agg(F.count("*").alias("rows"), *[
        F.struct(F.count_if(F.col(f.name).isNull()).alias("null_count"), F.min(f.name).cast("string").alias("min_value"),
                 F.max(f.name).cast("string").alias("max_value")).alias(f"c{i}") for i, f in enumerate(df.schema.fields)])
    return found.select("rows", F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"c{i}").alias("of")) for i, f in enumerate(df.schema.fields)])).alias("x")).select(
        F.lit(table_name).alias("table_name"), "x.column_name", "x.data_type", F.col("rows").alias("row_count"),
        "x.of.null_count", "x.of.min_value", "x.of.max_value")


def load_extracts(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Load branches.csv, customers.csv, accounts.csv, loans.csv and transactions.csv of ``folder``.

    Each becomes a typed Parquet table in ``target``, which then serves every
    job as its root folder.  Returns the column ranges of the loaded tables.
    """
    for name, spec in TABLE_SPECS.items():
        read_csv_extract(spark, table_path(folder, name, "csv"), spec.schema).write.parquet(table_path(target, spec.file))
    return union_all([column_ranges(read_table(spark, target, name), name) for name in TABLE_SPECS])


def _loaded_sql() -> str:
    parts = []
    for name, spec in TABLE_SPECS.items():
        for f in spec.schema.fields:
            value = f"nullif({f.name}, '')" if f.dataType.simpleString() == "string" else f.name
            parts.append(f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
                         f"count(*) AS row_count, count(*) - count({value}) AS null_count, "
                         f"CAST(min({value}) AS VARCHAR) AS min_value, CAST(max({value}) AS VARCHAR) AS max_value "
                         f"FROM {spec.file}")
    return " UNION ALL ".join(parts)


LOADED_COLUMN_RANGES_SQL = _loaded_sql()
