"""Data-quality jobs: validity rules, broken links and declared constraints.

Reference SQL for DuckDB sits next to each job.  Link checks use NOT EXISTS,
which, like Spark's anti join, reports a NULL child key as broken.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model import CITY_STATE, LINKS, TABLE_SPECS
from ..operators.profiling import union_all
from ..operators.quality import (key_violations, length_violations as length_check, mapping_violations,
                                 orphans, required_violations, violation_report as report, violations,
                                 with_lookup)
from ..sources.tables import load_tables, read_declared, read_table
from .rules import RULES, RULES_BY_NAME, rule_frame

# --------------------------------------------------------------------------- rules


def _rule_job(spark: SparkSession, root: str, name: str) -> DataFrame:
    rule = RULES_BY_NAME[name]
    return violations(read_table(spark, root, rule.table), rule)


def invalid_customer_age(spark: SparkSession, root: str) -> DataFrame:
    """Customers aged under 18 or over 100; NULL ages are unknown and pass."""
    return _rule_job(spark, root, "invalid_customer_age")


def negative_opening_balance(spark: SparkSession, root: str) -> DataFrame:
    """Accounts opened with a negative balance; zero is valid, NULL passes."""
    return _rule_job(spark, root, "negative_opening_balance")


def invalid_loan_principal(spark: SparkSession, root: str) -> DataFrame:
    """Loans whose principal is zero or negative; NULL passes."""
    return _rule_job(spark, root, "invalid_loan_principal")


def invalid_interest_rate(spark: SparkSession, root: str) -> DataFrame:
    """Rates outside (0, 100]: 0 and 100.01 are invalid, 100 is valid."""
    return _rule_job(spark, root, "invalid_interest_rate")


def invalid_loan_tenure(spark: SparkSession, root: str) -> DataFrame:
    """Loans whose tenure in months is zero or negative; NULL passes."""
    return _rule_job(spark, root, "invalid_loan_tenure")


def invalid_transaction_amount(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose amount is zero or negative; NULL passes."""
    return _rule_job(spark, root, "invalid_transaction_amount")


def missing_transaction_date(spark: SparkSession, root: str) -> DataFrame:
    """Transactions with a NULL date; there is no range test."""
    return _rule_job(spark, root, "missing_transaction_date")


INVALID_CUSTOMER_AGE_SQL = "SELECT * FROM customers WHERE age < 18 OR age > 100"
NEGATIVE_OPENING_BALANCE_SQL = "SELECT * FROM accounts WHERE opening_balance < 0"
INVALID_LOAN_PRINCIPAL_SQL = "SELECT * FROM loans WHERE principal_amount <= 0"
INVALID_INTEREST_RATE_SQL = "SELECT * FROM loans WHERE interest_rate <= 0 OR interest_rate > 100"
INVALID_LOAN_TENURE_SQL = "SELECT * FROM loans WHERE tenure_months <= 0"
INVALID_TRANSACTION_AMOUNT_SQL = "SELECT * FROM bank_transactions WHERE amount <= 0"
MISSING_TRANSACTION_DATE_SQL = "SELECT * FROM bank_transactions WHERE transaction_date IS NULL"


def expected_state_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every branch plus the state of its city in the fixed lookup (exact city match)."""
    return with_lookup(read_table(spark, root, "branches"), "city", CITY_STATE, "expected_state")


def city_state_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Branches whose state differs from their city's state; unlisted cities and NULL states pass."""
    branches = read_table(spark, root, "branches")
    return mapping_violations(branches, "city", "state", CITY_STATE, "expected_state") \
        .select("branch_id", "branch_name", "city", "state", "expected_state")


# The fixed city-to-state lookup as a SQL values list.
CITY_STATE_VALUES_SQL = ", ".join(f"('{c}', '{s}')" for c, s in CITY_STATE.items())
BRANCH_EXPECTED_STATE_SQL = f"""
SELECT b.*, l.state AS expected_state
FROM branches b LEFT JOIN (VALUES {CITY_STATE_VALUES_SQL}) AS l(city, state) ON b.city = l.city
"""
BRANCH_STATE_MISMATCH_SQL = f"""
SELECT b.branch_id, b.branch_name, b.city, b.state, l.state AS expected_state
FROM branches b JOIN (VALUES {CITY_STATE_VALUES_SQL}) AS l(city, state) ON b.city = l.city
WHERE b.state <> l.state
"""


def branches_in_state(spark: SparkSession, root: str, state: str = "Maharashtra") -> DataFrame:
    """Branches whose state equals ``state`` exactly, read with the declared branch columns."""
    branches = read_declared(spark, root, "branches")
    return branches.where(F.col("state") == F.lit(state))


BRANCHES_IN_MAHARASHTRA_SQL = "SELECT * FROM branches WHERE state = 'Maharashtra'"

# --------------------------------------------------------------------------- links


def transactions_without_account(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose account id is NULL or matches no account exactly."""
    t = load_tables(spark, root, ["transactions", "accounts"])
    return orphans(t["transactions"], t["accounts"], "account_id")


def accounts_without_customer(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose customer id is NULL or matches no customer exactly."""
    t = load_tables(spark, root, ["accounts", "customers"])
    return orphans(t["accounts"], t["customers"], "customer_id")


def accounts_without_branch(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose branch id is NULL or matches no branch exactly."""
    t = load_tables(spark, root, ["accounts", "branches"])
    return orphans(t["accounts"], t["branches"], "branch_id")


def customers_without_branch(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose branch id is NULL or matches no branch exactly."""
    t = load_tables(spark, root, ["customers", "branches"])
    return orphans(t["customers"], t["branches"], "branch_id")


def loans_without_customer(spark: SparkSession, root: str) -> DataFrame:
    """Loans whose customer id is NULL or matches no customer exactly."""
    t = load_tables(spark, root, ["loans", "customers"])
    return orphans(t["loans"], t["customers"], "customer_id")


def _orphan_sql(child: str, parent: str, key: str) -> str:
    return f"SELECT * FROM {child} c WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} = c.{key})"


TRANSACTIONS_WITHOUT_ACCOUNT_SQL = _orphan_sql("bank_transactions", "accounts", "account_id")
ACCOUNTS_WITHOUT_CUSTOMER_SQL = _orphan_sql("accounts", "customers", "customer_id")
ACCOUNTS_WITHOUT_BRANCH_SQL = _orphan_sql("accounts", "branches", "branch_id")
CUSTOMERS_WITHOUT_BRANCH_SQL = _orphan_sql("customers", "branches", "branch_id")
LOANS_WITHOUT_CUSTOMER_SQL = _orphan_sql("loans", "customers", "customer_id")


def foreign_key_report(spark: SparkSession, root: str) -> DataFrame:
    """The three declared foreign keys, each with its count of broken child rows, sorted by table."""
    tables = load_tables(spark, root, ["customers", "accounts", "loans", "transactions"])
    rows = []
    for name in ("accounts", "loans", "transactions"):
        for fk in TABLE_SPECS[name].foreign_keys:
            child = tables[name].select(fk.column)
            broken = orphans(child, tables[fk.parent], fk.column, fk.parent_column)
            rows.append(broken.agg(F.count(F.lit(1)).alias("orphan_count")).select(
                F.lit(name).alias("table_name"), F.lit(fk.column).alias("column_name"),
                F.lit(fk.parent).alias("referenced_table"), F.lit(fk.parent_column).alias("referenced_column"),
                "orphan_count"))
    return union_all(rows).orderBy("table_name")


DECLARED_FOREIGN_KEY_ORPHANS_SQL = """
SELECT 'accounts' AS table_name, 'customer_id' AS column_name, 'customers' AS referenced_table,
       'customer_id' AS referenced_column,
       (SELECT count(*) FROM accounts c WHERE NOT EXISTS
          (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id)) AS orphan_count
UNION ALL
SELECT 'loans', 'customer_id', 'customers', 'customer_id',
       (SELECT count(*) FROM loans c WHERE NOT EXISTS
          (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id))
UNION ALL
SELECT 'transactions', 'account_id', 'accounts', 'account_id',
       (SELECT count(*) FROM bank_transactions c WHERE NOT EXISTS
          (SELECT 1 FROM accounts p WHERE p.account_id = c.account_id))
ORDER BY table_name
"""

# --------------------------------------------------------------------------- declared constraints


def primary_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Primary-key values that are NULL or repeated, with row counts, for the five tables."""
    tables = load_tables(spark, root)
    frames = []
    for name, df in tables.items():
        key = TABLE_SPECS[name].key
        frames.append(key_violations(df.select(key), [key]).select(
            F.lit(name).alias("table_name"), F.col(key).cast("string").alias("key_value"), "row_count"))
    return union_all(frames)


PRIMARY_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, {c.key} AS key_value, count(*) AS row_count FROM {c.file} "
    f"GROUP BY {c.key} HAVING {c.key} IS NULL OR count(*) > 1"
    for name, c in TABLE_SPECS.items())


def not_null_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose declared NOT NULL parent id is NULL: (table_name, record_id, column_name)."""
    tables = load_tables(spark, root, ["accounts", "loans", "transactions"])
    frames = []
    for name, df in tables.items():
        spec = TABLE_SPECS[name]
        first = df.columns[0]
        for column in spec.required:
            frames.append(required_violations(df.select(first, column), [column]).select(
                F.lit(name).alias("table_name"), F.col(first).cast("string").alias("record_id"),
                F.lit(column).alias("column_name")))
    return union_all(frames)


NOT_NULL_VIOLATIONS_SQL = """
SELECT 'accounts' AS table_name, account_id AS record_id, 'customer_id' AS column_name
FROM accounts WHERE customer_id IS NULL
UNION ALL SELECT 'loans', loan_id, 'customer_id' FROM loans WHERE customer_id IS NULL
UNION ALL SELECT 'transactions', transaction_id, 'account_id' FROM bank_transactions WHERE account_id IS NULL
"""


def length_violations(spark: SparkSession, root: str) -> DataFrame:
    """Text longer than its declared VARCHAR limit, counted in characters."""
    tables = load_tables(spark, root)
    return union_all([
        length_check(df, name, df.columns[0], TABLE_SPECS[name].lengths) for name, df in tables.items()])


LENGTH_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST({c.columns[0]} AS VARCHAR) AS record_id, '{col}' AS column_name, "
    f"CAST(length({col}) AS INTEGER) AS value_length, {n} AS max_length FROM {c.file} WHERE length({col}) > {n}"
    for name, c in TABLE_SPECS.items() for col, n in c.lengths.items())


def violation_report(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Per rule: its violation count and the first ``n`` offending rows for review."""
    tables = load_tables(spark, root)
    framed = {name: rule_frame(df, name) for name, df in tables.items()}
    return report(framed, RULES, n)


def _violation_report_sql(n: int = 20) -> str:
    parts = []
    for r in RULES:
        c = TABLE_SPECS[r.table]
        source = c.file
        if r.table == "branches":
            source = (f"(SELECT b.*, l.state AS expected_state FROM branches b LEFT JOIN "
                      f"(VALUES {CITY_STATE_VALUES_SQL}) AS l(city, state) ON b.city = l.city)")
        order = ", ".join(f"{col} NULLS FIRST" for col in c.columns)
        parts.append(f"""
SELECT '{r.name}' AS rule, k.violation_count, s.row_rank, s.record_id, s.checked_value
FROM (SELECT count(*) AS violation_count FROM {source} t WHERE {r.predicate}) k
LEFT JOIN (SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS row_rank,
           CAST({c.columns[0]} AS VARCHAR) AS record_id, CAST({r.column} AS VARCHAR) AS checked_value
    FROM {source} t WHERE {r.predicate}) WHERE row_rank <= {n}) s ON true""")
    return " UNION ALL ".join(parts)


VIOLATION_REPORT_SQL = _violation_report_sql()


def conflicting_versions(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Key values held by more than one distinct row version, with row and version counts.

    Exact copies count as rows but not as versions.  Rows are first reduced
    to distinct versions with their multiplicity (map-side), then grouped
    per key, so a key repeated many times costs one row per version per task.
    """
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    per_key = versions.groupBy(key).agg(F.sum("__copies").alias("row_count"),
                                        F.count(F.lit(1)).alias("version_count"))
    return per_key.where(F.col("version_count") > 1).select(
        F.lit(table_name).alias("table_name"), F.col(key).cast("string").alias("key_value"),
        "row_count", "version_count")


def conflicting_key_versions(spark: SparkSession, root: str) -> DataFrame:
    """Primary-key values whose rows disagree (a later version of a record), for the five tables."""
    tables = load_tables(spark, root)
    return union_all([conflicting_versions(df, name, TABLE_SPECS[name].key) for name, df in tables.items()])


CONFLICTING_KEY_VERSIONS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST({c.key} AS VARCHAR) AS key_value, count(*) AS row_count, "
    f"count(DISTINCT ({', '.join(c.columns)})) AS version_count FROM {c.file} GROUP BY {c.key} "
    f"HAVING count(DISTINCT ({', '.join(c.columns)})) > 1"
    for name, c in TABLE_SPECS.items())


def duplicate_key_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per table: rows, distinct primary-key values (NULL counting as one) and surplus rows.

    Distinct keys are counted by a two-level aggregate (keys first, map-side),
    so a key repeated many times is one row per task before the shuffle.
    """
    tables = load_tables(spark, root)
    frames = []
    for name, df in tables.items():
        key = TABLE_SPECS[name].key
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
        frames.append(per_key.agg(F.sum("__n").alias("row_count"), F.count(F.lit(1)).alias("distinct_keys"))
                      .select(F.lit(name).alias("table_name"), F.lit(key).alias("key_column"),
                              F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
                              F.col("distinct_keys").cast("bigint").alias("distinct_keys"),
                              (F.coalesce(F.col("row_count"), F.lit(0)) - F.col("distinct_keys"))
                              .cast("bigint").alias("surplus_keys")))
    return union_all(frames)


DUPLICATE_KEY_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, '{c.key}' AS key_column, count(*) AS row_count, "
    f"count(DISTINCT coalesce({c.key}, chr(0))) AS distinct_keys, "
    f"count(*) - count(DISTINCT coalesce({c.key}, chr(0))) AS surplus_keys FROM {c.file}"
    for name, c in TABLE_SPECS.items())


def _bare(value: Column) -> Column:
    """An id without spaces at its ends, with A-Z in lower case."""
    return F.translate(F.btrim(value, F.lit(" ")), ascii_uppercase, ascii_lowercase)


def link_repairs(child: DataFrame, parent: DataFrame, column: str, parent_column: str) -> DataFrame:
    """(broken_value, proposed_id, row_count) for each value of ``column`` that equals no parent id.

    The proposal is the one parent id that differs only in case or outer spaces; NULL if there is none or several.
    """
    values = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("broken_value")).agg(
        F.count("*").alias("row_count"))
    ids = parent.select(F.col(parent_column).alias("id")).where(F.col("id").isNotNull()).distinct()
    broken = values.join(ids, F.col("broken_value") == F.col("id"), "left_anti")
    near = ids.groupBy(_bare(F.col("id")).alias("bare")).agg(F.min("id").alias("first"), F.max("id").alias("last")).where(
        F.col("first") == F.col("last"))
    return broken.join(near, _bare(F.col("broken_value")) == F.col("bare"), "left").select(
        "broken_value", F.col("first").alias("proposed_id"), "row_count")


def broken_link_repairs(spark: SparkSession, root: str) -> DataFrame:
    """Broken parent ids of all links, with the real id where only case or outer spaces differ."""
    tables = load_tables(spark, root)
    return union_all([
        link_repairs(tables[child], tables[parent], column, parent_column).select(
            F.lit(child).alias("table_name"), F.lit(column).alias("column_name"), "broken_value", "proposed_id", "row_count")
        for child, column, parent, parent_column in LINKS])


def _bare_sql(value: str) -> str:
    return f"translate(trim({value}, ' '), '{ascii_uppercase}', '{ascii_lowercase}')"


BROKEN_LINK_REPAIRS_SQL = " UNION ALL ".join(
    f"SELECT '{child}' AS table_name, '{column}' AS column_name, {column} AS broken_value, "
    f"(SELECT CASE WHEN count(DISTINCT p.{key}) = 1 THEN min(p.{key}) END FROM {TABLE_SPECS[parent].file} p "
    f"WHERE {_bare_sql(f'p.{key}')} = {_bare_sql(f'c.{column}')}) AS proposed_id, count(*) AS row_count "
    f"FROM {TABLE_SPECS[child].file} c WHERE {column} IS NOT NULL AND {column} NOT IN "
    f"(SELECT {key} FROM {TABLE_SPECS[parent].file} WHERE {key} IS NOT NULL) GROUP BY {column}"
    for child, column, parent, key in LINKS)
