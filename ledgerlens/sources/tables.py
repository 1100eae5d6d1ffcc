"""Readers for the raw extracts.

Raw tables live in one root folder as ``<file>.parquet`` or, where there is
none, as ``<name>.csv`` (transactions.csv for bank_transactions).  Parquet reads are lazy: Catalyst prunes unused columns and
pushes filters into the scan, so a job that needs two columns reads two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from ..model import TABLE_SPECS, TABLE_NAMES
from ..session import work_dir


def table_path(root: str, file: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{file}.{fmt}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table by its model name ('transactions' reads bank_transactions), from Parquet or else CSV."""
    file = TABLE_SPECS[name].file if name in TABLE_SPECS else name
    try:
        return spark.read.parquet(table_path(root, file))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND" or name not in TABLE_SPECS:
            raise
    return read_csv_extract(spark, table_path(root, name, "csv"), TABLE_SPECS[name].schema)


def read_csv_extract(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files and bind their columns to ``schema`` by header name, in any order.

    Extra columns are left out; an empty field, or one that its type cannot hold, is NULL.
    Files are cut at line ends and read in parallel, unless a line has an odd number of
    quotes: then some value holds a line break, and each file is read as a whole.
    """
    quotes = F.regexp_count("value", F.lit('"'))
    whole = not spark.read.text(path).where(quotes % 2 == 1).isEmpty()
    text = spark.read.options(header=True, escape='"', multiLine=whole).csv(path)
    return text.select(*[F.nullif(F.col(f"`{f.name}`"), F.lit("")).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back.

    Later steps neither repeat the work behind it nor depend on any executor,
    and joins see its true size.
    """
    path = f"{work_dir(df.sparkSession, name)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def load_tables(spark: SparkSession, root: str, names=TABLE_NAMES) -> dict[str, DataFrame]:
    """Load the named tables of one root folder, keyed by model name."""
    return {name: read_table(spark, root, name) for name in names}


def read_declared(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a raw table and bind it to its declared columns and types.

    Columns are selected by name and cast to the declared type, so an extract
    with extra or reordered columns still yields the declared shape.
    """
    spec = TABLE_SPECS[name]
    df = read_table(spark, root, name)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV files with a header row.

    Without a schema the column types are inferred (one extra pass over the
    data); with a schema, header names must match it (``enforceSchema=False``)
    so reordered columns fail instead of silently swapping.  Empty fields are NULL.
    """
    reader = spark.read.option("header", True).option("mode", "PERMISSIVE")
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).option("enforceSchema", False).csv(path)
