"""Profiling jobs over the raw extracts.

Every job takes ``(spark, root)``, where ``root`` is the folder of raw tables,
and returns a DataFrame.  Reference SQL for DuckDB, over views named like the
raw tables, sits next to the jobs whose result it states exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import first_day_of_month, is_missing
from ..model import CITY_STATE, TABLE_SPECS, LINKS, TABLE_NAMES
from ..operators.profiling import (approx_distinct, approx_distinct_count, frequencies, metrics_row, multi_frequencies,
                                   ranked_preview, row_counts, schema_profile,
                                   union_all)
from ..operators.quality import orphans
from ..operators.summary import approx_percentiles, numeric_summary
from ..sources.tables import load_tables, read_table
from .rules import RULES, rule_frame

# --------------------------------------------------------------------------- frequencies


def branches_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Branches per state, sorted by state (NULL first)."""
    return frequencies(read_table(spark, root, "branches"), "state", ordered=True)


def branches_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Branches per city, sorted by city (NULL first)."""
    return frequencies(read_table(spark, root, "branches"), "city", ordered=True)


def customers_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """Customers per gender value; NULL is its own group, values compare exactly."""
    return frequencies(read_table(spark, root, "customers"), "gender")


def customers_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Customers per exact age, sorted by age; out-of-range ages are ordinary groups."""
    return frequencies(read_table(spark, root, "customers"), "age", ordered=True)


def accounts_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Accounts per account type; NULL is its own group, values compare exactly."""
    return frequencies(read_table(spark, root, "accounts"), "account_type")


def accounts_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Accounts per status; NULL is its own group, values compare exactly."""
    return frequencies(read_table(spark, root, "accounts"), "status")


def loans_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Loans per loan type; NULL is its own group, values compare exactly."""
    return frequencies(read_table(spark, root, "loans"), "loan_type")


def loans_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Loans per status; NULL is its own group, values compare exactly."""
    return frequencies(read_table(spark, root, "loans"), "status")


def transactions_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Transactions per transaction type; NULL is its own group, values compare exactly."""
    return frequencies(read_table(spark, root, "transactions"), "transaction_type")


def transactions_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Transactions per channel; NULL is its own group, values compare exactly."""
    return frequencies(read_table(spark, root, "transactions"), "channel")


def transactions_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Transactions per status; NULL is its own group, values compare exactly."""
    return frequencies(read_table(spark, root, "transactions"), "status")


def _frequency_sql(table: str, column: str, ordered: bool = False) -> str:
    order = f" ORDER BY {column} ASC NULLS FIRST" if ordered else ""
    return f"SELECT {column}, count(*) AS row_count FROM {table} GROUP BY {column}{order}"


BRANCHES_PER_STATE_SQL = _frequency_sql("branches", "state", True)
BRANCHES_PER_CITY_SQL = _frequency_sql("branches", "city", True)
CUSTOMERS_PER_GENDER_SQL = _frequency_sql("customers", "gender")
CUSTOMERS_PER_AGE_SQL = _frequency_sql("customers", "age", True)
ACCOUNTS_PER_TYPE_SQL = _frequency_sql("accounts", "account_type")
ACCOUNTS_PER_STATUS_SQL = _frequency_sql("accounts", "status")
LOANS_PER_TYPE_SQL = _frequency_sql("loans", "loan_type")
LOANS_PER_STATUS_SQL = _frequency_sql("loans", "status")
TRANSACTIONS_PER_TYPE_SQL = _frequency_sql("bank_transactions", "transaction_type")
TRANSACTIONS_PER_CHANNEL_SQL = _frequency_sql("bank_transactions", "channel")
TRANSACTIONS_PER_STATUS_SQL = _frequency_sql("bank_transactions", "status")

# Category columns profiled together by column_frequencies.
CATEGORY_COLUMNS = {
    "branches": ["city", "state"],
    "customers": ["gender", "age"],
    "accounts": ["account_type", "status"],
    "loans": ["loan_type", "status"],
    "transactions": ["transaction_type", "channel", "status"],
}


def column_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Value frequencies of every category column of the five tables, one scan per table."""
    tables = load_tables(spark, root)
    return union_all([multi_frequencies(tables[t], t, cols) for t, cols in CATEGORY_COLUMNS.items()])


COLUMN_VALUE_FREQUENCIES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS row_count "
    f"FROM {TABLE_SPECS[t].file} GROUP BY {c}"
    for t, cols in CATEGORY_COLUMNS.items() for c in cols)


def approx_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct values of every column (HyperLogLog sketch, about 0.8% standard error)."""
    tables = load_tables(spark, root)
    return union_all([approx_distinct(df, name, lg_k=14) for name, df in tables.items()])


# --------------------------------------------------------------------------- overview


def dataset_overview(spark: SparkSession, root: str, show_samples: bool = True) -> DataFrame:
    """Row count and column schema of the five source tables, one row per column.

    As the inspection script does, five sample rows of each table are printed
    for the user (a limit on the first split, not a full scan).
    """
    tables = load_tables(spark, root)
    if show_samples:
        for name, df in tables.items():
            print(f"-- {name}: sample rows")
            df.limit(5).show(truncate=False)
    schemas = union_all([schema_profile(df, name) for name, df in tables.items()])
    counts = row_counts(tables)
    return schemas.join(F.broadcast(counts), "table_name").select(
        "table_name", "row_count", "column_position", "column_name", "data_type")


def sample_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` transactions ordered by all seven columns (NULLs first), ranked 1..n."""
    return ranked_preview(read_table(spark, root, "transactions"), n)


SAMPLE_TRANSACTIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY transaction_id NULLS FIRST, account_id NULLS FIRST,
         transaction_date NULLS FIRST, transaction_type NULLS FIRST, amount NULLS FIRST,
         channel NULLS FIRST, status NULLS FIRST) AS INTEGER) AS row_rank, *
FROM bank_transactions
ORDER BY row_rank LIMIT 5
"""


def project_columns(spark: SparkSession, root: str,
                    columns=("loan_id", "principal_amount", "interest_rate", "tenure_months")) -> DataFrame:
    """The named columns of loans, every row; the Parquet scan reads only these columns."""
    return read_table(spark, root, "loans").select(*columns)


LOAN_MEASURE_COLUMNS_SQL = "SELECT loan_id, principal_amount, interest_rate, tenure_months FROM loans"


def transaction_date_range(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest non-NULL transaction date, and the number of dated rows."""
    return read_table(spark, root, "transactions").agg(
        F.min("transaction_date").alias("min_date"), F.max("transaction_date").alias("max_date"),
        F.count("transaction_date").alias("dated_rows"))


TRANSACTION_DATE_RANGE_SQL = """
SELECT min(transaction_date) AS min_date, max(transaction_date) AS max_date,
       count(transaction_date) AS dated_rows FROM bank_transactions
"""

# --------------------------------------------------------------------------- summaries


def balance_summary(spark: SparkSession, root: str) -> DataFrame:
    """Eight statistics of account opening balance, with exact quartiles."""
    return numeric_summary(read_table(spark, root, "accounts"), ["opening_balance"])


def loan_summary(spark: SparkSession, root: str) -> DataFrame:
    """Eight statistics of loan principal, interest rate and tenure, one row each."""
    return numeric_summary(read_table(spark, root, "loans"),
                           ["principal_amount", "interest_rate", "tenure_months"])


def amount_summary(spark: SparkSession, root: str) -> DataFrame:
    """Eight statistics of transaction amount, with exact quartiles."""
    return numeric_summary(read_table(spark, root, "transactions"), ["amount"])


def _summary_sql(table: str, column: str) -> str:
    return f"""
SELECT '{column}' AS column_name, count({column}) AS value_count,
       avg(CAST({column} AS DOUBLE)) AS mean,
       CASE WHEN count({column}) >= 2 THEN stddev_samp(CAST({column} AS DOUBLE)) END AS stddev,
       CAST(min({column}) AS DOUBLE) AS min_value,
       CAST(quantile_disc({column}, 0.25) AS DOUBLE) AS q1,
       CAST(quantile_disc({column}, 0.5) AS DOUBLE) AS median,
       CAST(quantile_disc({column}, 0.75) AS DOUBLE) AS q3,
       CAST(max({column}) AS DOUBLE) AS max_value
FROM {table}"""


OPENING_BALANCE_SUMMARY_SQL = _summary_sql("accounts", "opening_balance")
LOAN_MEASURES_SUMMARY_SQL = " UNION ALL ".join(
    _summary_sql("loans", c) for c in ("principal_amount", "interest_rate", "tenure_months"))
TRANSACTION_AMOUNT_SUMMARY_SQL = _summary_sql("bank_transactions", "amount")


def approx_amount_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch quartiles and 99th percentile of amount per channel (rank error well under 1%)."""
    tx = read_table(spark, root, "transactions")
    return approx_percentiles(tx, "channel", "amount", [0.25, 0.5, 0.75, 0.99],
                              ["p25", "p50", "p75", "p99"], accuracy=10000)


# --------------------------------------------------------------------------- activity


def monthly_active_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct accounts and transaction count per calendar month."""
    tx = read_table(spark, root, "transactions").where(F.col("transaction_date").isNotNull())
    return tx.groupBy(first_day_of_month(F.col("transaction_date")).alias("month")).agg(
        F.count_distinct("account_id").alias("active_accounts"),
        F.count(F.lit(1)).alias("transaction_count"))


MONTHLY_ACTIVE_ACCOUNTS_SQL = """
SELECT date_trunc('month', transaction_date)::DATE AS month,
       count(DISTINCT account_id) AS active_accounts, count(*) AS transaction_count
FROM bank_transactions WHERE transaction_date IS NOT NULL GROUP BY 1
"""


def approx_monthly_active_accounts(spark: SparkSession, root: str, lg_k: int = 16) -> DataFrame:
    """Like monthly_active_accounts, with a HyperLogLog sketch per month instead of a distinct shuffle.

    Sketches merge map-side, so only one sketch per month and task is
    shuffled; at lg_k 16 the standard error is about 0.4%.
    """
    tx = read_table(spark, root, "transactions").where(F.col("transaction_date").isNotNull())
    return tx.groupBy(first_day_of_month(F.col("transaction_date")).alias("month")).agg(
        approx_distinct_count(F.col("account_id"), lg_k).cast("bigint").alias("active_accounts"),
        F.count(F.lit(1)).alias("transaction_count"))


def daily_channel_totals(spark: SparkSession, root: str) -> DataFrame:
    """Transactions and total amount per (date, channel), all statuses and repeats included."""
    tx = read_table(spark, root, "transactions").where(F.col("transaction_date").isNotNull())
    return tx.groupBy("transaction_date", "channel").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").cast("decimal(25,2)").alias("total_amount"))


DAILY_CHANNEL_TOTALS_SQL = """
SELECT transaction_date, channel, count(*) AS transaction_count,
       CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount
FROM bank_transactions WHERE transaction_date IS NOT NULL GROUP BY 1, 2
"""


def top_accounts_by_volume(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` accounts with most transactions (ties by id), with their total amount.

    Counting is a map-side combined aggregate; the ranking is a top-n, so only
    ``n`` rows per partition reach the final task.
    """
    tx = read_table(spark, root, "transactions").where(F.col("account_id").isNotNull())
    per = tx.groupBy("account_id").agg(F.count(F.lit(1)).alias("transaction_count"),
                                       F.sum("amount").cast("decimal(25,2)").alias("total_amount"))
    order = [F.col("transaction_count").desc(), F.col("account_id").asc()]
    top = per.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("account_rank"),
                      "account_id", "transaction_count", "total_amount")


TOP_ACCOUNTS_BY_VOLUME_SQL = """
SELECT CAST(row_number() OVER (ORDER BY transaction_count DESC, account_id) AS INTEGER) AS account_rank,
       account_id, transaction_count, total_amount
FROM (SELECT account_id, count(*) AS transaction_count, CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount
      FROM bank_transactions WHERE account_id IS NOT NULL GROUP BY account_id)
ORDER BY account_rank LIMIT 20
"""

# --------------------------------------------------------------------------- the profiling job


def raw_data_profile(spark: SparkSession, root: str) -> DataFrame:
    """All profile measures of the five tables as one (table_name, metric, column_name, value) table.

    Per table, one fused aggregate computes the row count, every column's
    missing count and the rule counts (a hash aggregate merged into one
    row).  Surplus keys come from a separate two-level count over the key
    column alone: a distinct count fused into the wide aggregate would
    shuffle every key with all the other counters.  Broken links are anti
    joins over the key columns alone.
    """
    tables = load_tables(spark, root)
    frames = []
    for name in TABLE_NAMES:
        df = tables[name]
        key = df.columns[0]
        source = rule_frame(df, name)
        metrics = [("row_count", "", F.count(F.lit(1)))]
        metrics += [("missing", c, F.count_if(is_missing(df, c))) for c in df.columns]
        metrics += [("rule", r.column, F.count_if(r.condition())) for r in RULES if r.table == name]
        frames.append(metrics_row(source, name, metrics))
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
        frames.append(per_key.agg((F.coalesce(F.sum("__n"), F.lit(0)) - F.count(F.lit(1))).cast("bigint")
                                  .alias("value"))
                      .select(F.lit(name).alias("table_name"), F.lit("surplus_keys").alias("metric"),
                              F.lit(key).alias("column_name"), "value"))
    for child, column, parent, parent_column in LINKS:
        # Anti join of the key columns alone: both sides arrive through fresh
        # shuffles, so adaptive execution can split a hot child key.
        broken = orphans(tables[child].select(column), tables[parent], column, parent_column)
        frames.append(broken.agg(F.count(F.lit(1)).cast("bigint").alias("value")).select(
            F.lit(child).alias("table_name"), F.lit("orphans").alias("metric"),
            F.lit(column).alias("column_name"), "value"))
    return union_all(frames)


def _raw_profile_sql() -> str:
    parts = []
    for name in TABLE_NAMES:
        c = TABLE_SPECS[name]
        t = c.file
        parts.append(f"SELECT '{name}' AS table_name, 'row_count' AS metric, '' AS column_name, count(*) AS value FROM {t}")
        parts += [f"SELECT '{name}', 'missing', '{col}', count(*) FILTER (WHERE {col} IS NULL) FROM {t}"
                  for col in c.columns]
        parts.append(f"SELECT '{name}', 'surplus_keys', '{c.key}', count(*) - count(DISTINCT coalesce({c.key}, "
                     f"chr(0))) FROM {t}")
        for r in RULES:
            if r.table == name:
                source = t if name != "branches" else (
                    "(SELECT b.*, l.state AS expected_state FROM branches b LEFT JOIN (VALUES "
                    + ", ".join(f"('{k}', '{v}')" for k, v in CITY_STATE.items())
                    + ") AS l(city, state) ON b.city = l.city)")
                parts.append(f"SELECT '{name}', 'rule', '{r.column}', count(*) FILTER (WHERE {r.predicate}) "
                             f"FROM {source} x")
        for child, column, parent, parent_column in LINKS:
            if child == name:
                parts.append(f"SELECT '{name}', 'orphans', '{column}', count(*) FROM {t} ch WHERE NOT EXISTS "
                             f"(SELECT 1 FROM {TABLE_SPECS[parent].file} p WHERE p.{parent_column} = ch.{column})")
    return " UNION ALL ".join(parts)


RAW_PROFILE_METRICS_SQL = _raw_profile_sql()
