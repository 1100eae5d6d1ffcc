"""Dimensions, facts and the reporting marts built on them.

Dimensions hold one current row per natural key.  Facts carry the keys of
their dimensions.  Joins are planned so that only one join touches the
transaction-sized table: dimensions are joined to each other first (account
sized), then to the transactions once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import date_key, first_day_of_month, signed_amount
from ..model import TRANSACTION_COLUMNS
from ..operators.dedup import keep_first
from ..operators.running import BALANCE, daily_totals, running_total
from ..session import work_dir
from ..sources.sql import run_sql
from ..sources.tables import read_table, stored
from ..operators.skew import hot_keys, hot_share, salted_join
from .layers import accepted_transactions, hot_accounts, valid_transactions

# --------------------------------------------------------------------------- dimensions


def build_dim_branch(branches: DataFrame) -> DataFrame:
    """One branch per id, the smallest by (name, city, state), NULLs first."""
    return keep_first(branches, ["branch_id"], ["branch_name", "city", "state"])


def build_dim_customer(customers: DataFrame) -> DataFrame:
    """One customer per id, the smallest by the other columns, NULLs first."""
    return keep_first(customers, ["customer_id"],
                      ["customer_name", "gender", "age", "city", "branch_id", "customer_since"])


def build_dim_account(accounts: DataFrame) -> DataFrame:
    """One account per id, the smallest by the other columns, NULLs first."""
    return keep_first(accounts, ["account_id"],
                      ["customer_id", "account_type", "branch_id", "opening_date", "status", "opening_balance"])


def build_dim_date(transactions: DataFrame) -> DataFrame:
    """Every calendar day between the first and last transaction date.

    The calendar is generated from one (min, max) row, so its size is the
    date span, not the table size.
    """
    span = transactions.agg(F.min("transaction_date").alias("lo"), F.max("transaction_date").alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("full_date"))
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("date_key"), d,
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        F.dayofmonth(d).alias("day_of_month"), (F.weekday(d) + 1).alias("iso_weekday"),
        first_day_of_month(d).alias("month_start"))


def dim_branch(spark: SparkSession, root: str) -> DataFrame:
    """Current-state branch dimension."""
    return build_dim_branch(read_table(spark, root, "branches"))


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Current-state customer dimension."""
    return build_dim_customer(read_table(spark, root, "customers"))


def dim_account(spark: SparkSession, root: str) -> DataFrame:
    """Current-state account dimension."""
    return build_dim_account(read_table(spark, root, "accounts"))


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Calendar dimension covering every day between the first and last transaction date."""
    return build_dim_date(read_table(spark, root, "transactions"))


def _first_row_sql(table: str, key: str, order: list[str]) -> str:
    by = ", ".join(f"{c} NULLS FIRST" for c in order)
    return (f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {by}) AS rn "
            f"FROM {table}) WHERE rn = 1")


CURRENT_BRANCHES_SQL = _first_row_sql("branches", "branch_id", ["branch_name", "city", "state"])
CURRENT_CUSTOMERS_SQL = _first_row_sql(
    "customers", "customer_id", ["customer_name", "gender", "age", "city", "branch_id", "customer_since"])
CURRENT_ACCOUNTS_SQL = _first_row_sql(
    "accounts", "account_id", ["customer_id", "account_type", "branch_id", "opening_date", "status",
                               "opening_balance"])
CALENDAR_SQL = """
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS full_date,
       CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day_of_month,
       CAST(isodow(d) AS INTEGER) AS iso_weekday, date_trunc('month', d)::DATE AS month_start
FROM (SELECT unnest(generate_series(min(transaction_date), max(transaction_date), INTERVAL 1 DAY))::DATE AS d
      FROM bank_transactions)
"""

# --------------------------------------------------------------------------- facts


def current_loans(loans: DataFrame) -> DataFrame:
    """One row per non-NULL loan id, the smallest by the other columns, NULLs first."""
    return keep_first(loans.where(F.col("loan_id").isNotNull()), ["loan_id"],
                      ["customer_id", "loan_type", "principal_amount", "interest_rate", "tenure_months", "status"])


def build_fact_loans(loans: DataFrame, customers_dim: DataFrame, hot: dict | None = None) -> DataFrame:
    """One row per non-NULL loan id with the customer's branch from the customer dimension.

    ``hot`` customer ids (a customer holding a large share of loans) are split across tasks.
    """
    kept = current_loans(loans)
    cust = customers_dim.select(F.col("customer_id").alias("__cid"), F.col("branch_id").alias("customer_branch_id"))
    return salted_join(kept, cust, "customer_id", "__cid", "left", hot).drop("__cid")


def build_fact_transactions(valid: DataFrame, accounts_dim: DataFrame, hot: dict | None = None) -> DataFrame:
    """Valid transactions of known accounts with date key and the account's customer and branch (``hot`` accounts split)."""
    acc = accounts_dim.select(F.col("account_id").alias("__aid"), F.col("customer_id"), F.col("branch_id"))
    joined = salted_join(valid, acc, "account_id", "__aid", "inner", hot)
    return joined.select("transaction_id", date_key(F.col("transaction_date")).alias("date_key"), "account_id",
                         "customer_id", "branch_id", "transaction_type", "channel", "status", "amount")


def fact_loans(spark: SparkSession, root: str) -> DataFrame:
    """Loan fact: one row per loan id with the customer's branch."""
    loans = read_table(spark, root, "loans")
    hot = hot_keys(loans.select("customer_id"), "customer_id", hot_share(spark))
    return build_fact_loans(loans, dim_customer(spark, root), hot)


def fact_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transaction fact: one row per accepted silver transaction with its dimension keys."""
    return build_fact_transactions(valid_transactions(spark, root), dim_account(spark, root), hot_accounts(spark, root))


# --------------------------------------------------------------------------- enrichment and gold


def account_profile(accounts_dim: DataFrame, customers_dim: DataFrame, branches_dim: DataFrame,
                    hot_customers: dict | None = None) -> DataFrame:
    """Account-sized table: each account with its customer and its own branch.

    ``hot_customers`` (customers holding a large share of accounts) are split across tasks.
    """
    acc = accounts_dim.select("account_id", "customer_id", "account_type",
                              F.col("status").alias("account_status"), F.col("branch_id").alias("account_branch_id"))
    cust = customers_dim.select(F.col("customer_id").alias("__cid"), F.col("customer_name"),
                                F.col("city").alias("customer_city"))
    br = branches_dim.select(F.col("branch_id").alias("__bid"), F.col("city").alias("branch_city"),
                             F.col("state").alias("branch_state"))
    return (salted_join(acc, cust, "customer_id", "__cid", "left", hot_customers).drop("__cid")
            .join(br, F.col("account_branch_id") == br["__bid"], "left").drop("__bid"))


def enrich(valid: DataFrame, profile: DataFrame, hot: dict | None = None) -> DataFrame:
    """Valid transactions of known accounts plus account, customer and account-branch attributes (one join).

    ``hot`` account ids are split across tasks (see ``operators.skew``).
    """
    prof = profile.withColumnRenamed("account_id", "__aid")
    return salted_join(valid, prof, "account_id", "__aid", "inner", hot).select(
        *TRANSACTION_COLUMNS, "customer_id", "account_type", "account_status", "account_branch_id",
        "customer_name", "customer_city", "branch_city", "branch_state")


def enriched_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Accepted silver transactions with account, customer and account-branch attributes."""
    accounts = dim_account(spark, root)
    hot_customers = hot_keys(read_table(spark, root, "accounts").select("customer_id"), "customer_id",
                             hot_share(spark))
    profile = account_profile(accounts, dim_customer(spark, root), dim_branch(spark, root), hot_customers)
    return enrich(valid_transactions(spark, root), profile, hot_accounts(spark, root))


def branch_monthly(enriched: DataFrame) -> DataFrame:
    """Per (branch, month): transactions, total amount and distinct accounts."""
    return enriched.groupBy(F.col("account_branch_id").alias("branch_id"),
                            first_day_of_month(F.col("transaction_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").cast(BALANCE).alias("total_amount"),
        F.count_distinct("account_id").alias("distinct_accounts"))


def gold_branch_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Build the branch-month gold table, write it partitioned by month and read it back."""
    gold = branch_monthly(enriched_transactions(spark, root))
    path = f"{work_dir(spark, 'gold_branch_monthly')}/branch_monthly"
    # Gold holds one row per branch and month, so one writer per month avoids many small files.
    gold.repartition("month").write.mode("overwrite").partitionBy("month").parquet(path)
    return spark.read.schema(gold.schema).parquet(path).select("branch_id", "month", "transaction_count", "total_amount",
                                           "distinct_accounts")


def monthly_growth(gold: DataFrame) -> DataFrame:
    """Each branch-month with the previous calendar month's total and the relative change."""
    w = Window.partitionBy("branch_id").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_amount = F.lag("total_amount").over(w)
    out = gold.select("branch_id", "month", "total_amount",
                      F.when(prev_month == F.add_months("month", -1), prev_amount).alias("prev_total"))
    growth = F.when(F.col("prev_total") != 0,
                    (F.col("total_amount") - F.col("prev_total")).cast("double") / F.col("prev_total").cast("double"))
    return out.withColumn("prev_total", F.col("prev_total").cast(BALANCE)).withColumn("growth", growth)


def branch_monthly_growth(spark: SparkSession, root: str) -> DataFrame:
    """Each branch-month total with the previous calendar month's total and the change."""
    return monthly_growth(branch_monthly(enriched_transactions(spark, root)))


# --------------------------------------------------------------------------- balances


def running_balance_of(accepted: DataFrame, accounts_dim: DataFrame, sign=signed_amount) -> DataFrame:
    """Opening balance plus the cumulative signed amounts, per account in (date, id) order."""
    signed = accepted.select("account_id", "transaction_id", "transaction_date",
                             sign(F.col("transaction_type"), F.col("amount")).alias("signed_amount"))
    opening = accounts_dim.select("account_id", F.col("opening_balance").alias("opening"))
    return running_total(stored(signed, "signed-transactions"), "account_id", "transaction_date", "transaction_id", "signed_amount",
                         out="balance", opening=opening) \
        .select("account_id", "transaction_id", "transaction_date", "signed_amount", "balance")


def running_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per accepted transaction: its signed amount and the account's balance after it."""
    return running_balance_of(accepted_transactions(spark, root, hot_accounts(spark, root)), dim_account(spark, root))


def daily_balance_of(accepted: DataFrame, accounts_dim: DataFrame, sign=signed_amount) -> DataFrame:
    """End-of-day balance per account and day, from per-day totals only (no per-row window)."""
    signed = accepted.select("account_id", "transaction_date",
                             sign(F.col("transaction_type"), F.col("amount")).alias("signed_amount"))
    opening = accounts_dim.select("account_id", F.col("opening_balance").alias("opening"))
    days = daily_totals(signed, "account_id", "transaction_date", "signed_amount", opening)
    return days.select("account_id", "transaction_date", F.col("day_rows").alias("day_transactions"),
                       F.col("day_end").alias("closing_balance"))


def account_daily_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per account and day with transactions: the day's row count and closing balance."""
    return daily_balance_of(accepted_transactions(spark, root, hot_accounts(spark, root)), dim_account(spark, root))


# --------------------------------------------------------------------------- rankings and portfolios


def top_customers_of(enriched: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` customers per branch by total amount (NULL amounts count 0), ties by customer id.

    Totals are pre-aggregated per (branch, customer); the rank filter lets
    Spark keep only ``n`` rows per branch in each task before the shuffle.
    """
    totals = (enriched.where(F.col("account_branch_id").isNotNull() & F.col("customer_id").isNotNull())
              .groupBy(F.col("account_branch_id").alias("branch_id"), "customer_id")
              .agg(F.sum(F.coalesce(F.col("amount"), F.lit(0))).cast(BALANCE).alias("total_amount")))
    w = Window.partitionBy("branch_id").orderBy(F.col("total_amount").desc(), F.col("customer_id").asc())
    return (totals.withColumn("customer_rank", F.row_number().over(w).cast("int"))
            .where(F.col("customer_rank") <= n)
            .select("branch_id", "customer_rank", "customer_id", "total_amount"))


def top_customers(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Top ``n`` customers of each branch by total transaction amount."""
    return top_customers_of(enriched_transactions(spark, root), n)


def branch_path_disagreement(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose branch differs from their customer's branch (both known)."""
    acc = dim_account(spark, root)
    cust = dim_customer(spark, root).select(F.col("customer_id").alias("__cid"),
                                            F.col("branch_id").alias("customer_branch_id"))
    hot = hot_keys(read_table(spark, root, "accounts").select("customer_id"), "customer_id", hot_share(spark))
    joined = salted_join(acc, cust, "customer_id", "__cid", "inner", hot)
    return joined.where(F.col("branch_id").isNotNull() & F.col("customer_branch_id").isNotNull()
                        & (F.col("branch_id") != F.col("customer_branch_id"))) \
        .select("account_id", "customer_id", F.col("branch_id").alias("account_branch_id"), "customer_branch_id")


def accounts_without_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Accounts no transaction row refers to (exact match; NULL refers to nothing).

    Transaction account ids are reduced to distinct values first (map-side),
    so a hot account is one row per task before the anti join.
    """
    used = read_table(spark, root, "transactions").select(F.col("account_id").alias("__aid")) \
        .where(F.col("__aid").isNotNull()).distinct()
    acc = dim_account(spark, root)
    return acc.join(used, acc["account_id"] == used["__aid"], "left_anti") \
        .select("account_id", "status", "opening_date")


def customer_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: accounts, loans, total opening balance and total principal (0 when none)."""
    cust = dim_customer(spark, root).select("customer_id")
    acc = dim_account(spark, root).groupBy(F.col("customer_id").alias("__a")).agg(
        F.count(F.lit(1)).alias("account_count"), F.sum("opening_balance").alias("total_opening_balance"))
    loans = current_loans(read_table(spark, root, "loans")).groupBy(F.col("customer_id").alias("__l")).agg(
        F.count(F.lit(1)).alias("loan_count"), F.sum("principal_amount").alias("total_principal"))
    out = cust.join(acc, cust["customer_id"] == acc["__a"], "left").join(
        loans, cust["customer_id"] == loans["__l"], "left")
    zero = F.lit(0)
    return out.select(
        "customer_id",
        F.coalesce("account_count", zero).cast("bigint").alias("account_count"),
        F.coalesce("loan_count", zero).cast("bigint").alias("loan_count"),
        F.coalesce("total_opening_balance", zero).cast(BALANCE).alias("total_opening_balance"),
        F.coalesce("total_principal", zero).cast(BALANCE).alias("total_principal"))


def branch_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """Per branch: customers, accounts, loans, transactions and amount (zeros when none).

    Transactions are summed per account first, so only account-sized data
    meets the account dimension.
    """
    branches = dim_branch(spark, root).select("branch_id")
    accounts = dim_account(spark, root)
    customers = dim_customer(spark, root).groupBy(F.col("branch_id").alias("__b")).agg(
        F.count(F.lit(1)).alias("customer_count"))
    account_counts = accounts.groupBy(F.col("branch_id").alias("__b")).agg(F.count(F.lit(1)).alias("account_count"))
    loans = fact_loans(spark, root).groupBy(F.col("customer_branch_id").alias("__b")).agg(
        F.count(F.lit(1)).alias("loan_count"))
    per_account = valid_transactions(spark, root).groupBy(F.col("account_id").alias("__aid")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt"))
    tx = per_account.join(accounts.select("account_id", "branch_id"),
                          per_account["__aid"] == F.col("account_id")) \
        .groupBy(F.col("branch_id").alias("__b")).agg(
            F.sum("n").alias("transaction_count"), F.sum("amt").alias("total_amount"))
    out = branches
    for part in (customers, account_counts, loans, tx):
        out = out.join(part, out["branch_id"] == part["__b"], "left").drop("__b")
    zero = F.lit(0)
    return out.select(
        "branch_id",
        *[F.coalesce(c, zero).cast("bigint").alias(c)
          for c in ("customer_count", "account_count", "loan_count", "transaction_count")],
        F.coalesce("total_amount", zero).cast(BALANCE).alias("total_amount"))


def loan_portfolio(fact: DataFrame) -> DataFrame:
    """Loan counts, principal and mean rate per (type, status), per type, and in total."""
    agg = fact.rollup("loan_type", "status").agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.sum("principal_amount").cast(BALANCE).alias("total_principal"),
        F.avg(F.col("interest_rate").cast("double")).alias("avg_interest_rate"),
        F.grouping_id().alias("__g"))
    level = F.when(F.col("__g") == 0, "detail").when(F.col("__g") == 1, "type").otherwise("total")
    return agg.select(level.alias("level"), "loan_type", "status", "loan_count", "total_principal",
                      "avg_interest_rate")


def loan_portfolio_summary(spark: SparkSession, root: str) -> DataFrame:
    """Loan counts, principal and mean rate per type and status, per type, and in total."""
    return loan_portfolio(fact_loans(spark, root))


def loan_principal_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """The SQL example: loan count and total principal per customer, run through Spark SQL."""
    return run_sql(spark, root, LOAN_PRINCIPAL_PER_CUSTOMER_SQL, tables=["loans"])


# Valid in both Spark SQL and DuckDB.
LOAN_PRINCIPAL_PER_CUSTOMER_SQL = """
SELECT customer_id, count(*) AS loan_count, CAST(sum(principal_amount) AS DECIMAL(25,2)) AS total_principal
FROM loans WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def suspected_duplicates_of(transactions: DataFrame) -> DataFrame:
    """Groups of distinct transaction ids sharing account, date, type, amount and channel.

    Rows are first reduced to distinct (group, id) pairs, map-side, so
    repeated rows of one id cost nothing; the id list holds only the
    group's distinct ids.
    """
    keys = ["account_id", "transaction_date", "transaction_type", "amount", "channel"]
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    pairs = transactions.where(cond).select(*keys, "transaction_id").distinct()
    groups = pairs.groupBy(*keys).agg(
        F.count("transaction_id").cast("int").alias("id_count"),
        F.sort_array(F.collect_list("transaction_id")).alias("transaction_ids"))
    return groups.where(F.col("id_count") >= 2).select(*keys, "transaction_ids", "id_count")


def suspected_duplicate_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Groups of distinct transaction ids sharing account, date, type, amount and channel."""
    return suspected_duplicates_of(read_table(spark, root, "transactions"))


# --------------------------------------------------------------------------- reference SQL (DuckDB)


def _with_base(body: str) -> str:
    """Prefix ``body`` with the shared CTEs; a body starting with ',' adds CTEs of its own."""
    return _base_ctes() + body


def _base_ctes() -> str:
    """The current dimensions, accepted silver rows, the loan fact and signed amounts as CTEs."""
    from .layers import CLASSIFIED_TRANSACTIONS_SQL
    return f"""
WITH dim_branch AS ({CURRENT_BRANCHES_SQL}),
dim_customer AS ({CURRENT_CUSTOMERS_SQL}),
dim_account AS ({CURRENT_ACCOUNTS_SQL}),
classified AS ({CLASSIFIED_TRANSACTIONS_SQL}),
silver AS (SELECT * EXCLUDE (outcome, reasons) FROM classified WHERE outcome = 'accepted'),
fact_loans AS (
  SELECT l.*, c.branch_id AS customer_branch_id
  FROM ({_first_row_sql("(SELECT * FROM loans WHERE loan_id IS NOT NULL)", "loan_id",
                        ["customer_id", "loan_type", "principal_amount", "interest_rate", "tenure_months",
                         "status"])}) l
  LEFT JOIN dim_customer c ON l.customer_id = c.customer_id),
enriched AS (
  SELECT s.*, a.customer_id, a.account_type, a.status AS account_status, a.branch_id AS account_branch_id,
         c.customer_name, c.city AS customer_city, b.city AS branch_city, b.state AS branch_state
  FROM silver s LEFT JOIN dim_account a ON s.account_id = a.account_id
  LEFT JOIN dim_customer c ON a.customer_id = c.customer_id
  LEFT JOIN dim_branch b ON a.branch_id = b.branch_id),
gold AS (
  SELECT account_branch_id AS branch_id, date_trunc('month', transaction_date)::DATE AS month,
         count(*) AS transaction_count, CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount,
         count(DISTINCT account_id) AS distinct_accounts
  FROM enriched GROUP BY 1, 2),
signed AS (
  SELECT s.account_id, s.transaction_id, s.transaction_date,
         CAST(CASE WHEN transaction_type = 'CREDIT' THEN coalesce(amount, 0)
                   WHEN transaction_type = 'DEBIT' THEN -coalesce(amount, 0) ELSE 0 END AS DECIMAL(15,2))
           AS signed_amount,
         coalesce(a.opening_balance, 0) AS opening
  FROM silver s LEFT JOIN dim_account a ON s.account_id = a.account_id)
"""


FACT_LOANS_SQL = _with_base("SELECT * FROM fact_loans")
FACT_TRANSACTIONS_SQL = _with_base("""
SELECT s.transaction_id,
       CAST(year(s.transaction_date) * 10000 + month(s.transaction_date) * 100 + day(s.transaction_date) AS INTEGER)
         AS date_key,
       s.account_id, a.customer_id, a.branch_id, s.transaction_type, s.channel, s.status, s.amount
FROM silver s LEFT JOIN dim_account a ON s.account_id = a.account_id""")
ENRICHED_TRANSACTIONS_SQL = _with_base("SELECT * FROM enriched")
BRANCH_MONTHLY_SQL = _with_base("SELECT * FROM gold")
BRANCH_MONTHLY_GROWTH_SQL = _with_base("""
SELECT g.branch_id, g.month, g.total_amount, p.total_amount AS prev_total,
       CASE WHEN p.total_amount <> 0 THEN CAST(g.total_amount - p.total_amount AS DOUBLE) / CAST(p.total_amount AS DOUBLE) END
         AS growth
FROM gold g LEFT JOIN gold p
  ON g.branch_id IS NOT DISTINCT FROM p.branch_id AND p.month = g.month - INTERVAL 1 MONTH""")
RUNNING_BALANCE_SQL = _with_base("""
SELECT account_id, transaction_id, transaction_date, signed_amount,
       CAST(opening + sum(signed_amount) OVER (PARTITION BY account_id ORDER BY transaction_date, transaction_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(25,2)) AS balance
FROM signed""")
ACCOUNT_DAILY_BALANCE_SQL = _with_base("""
SELECT account_id, transaction_date, count(*) AS day_transactions,
       CAST(max(opening) + sum(sum(signed_amount)) OVER (PARTITION BY account_id ORDER BY transaction_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(25,2)) AS closing_balance
FROM signed GROUP BY account_id, transaction_date""")
TOP_CUSTOMERS_SQL = _with_base("""
SELECT branch_id, customer_rank, customer_id, total_amount FROM (
  SELECT branch_id, customer_id, total_amount,
         CAST(row_number() OVER (PARTITION BY branch_id ORDER BY total_amount DESC, customer_id) AS INTEGER)
           AS customer_rank
  FROM (SELECT account_branch_id AS branch_id, customer_id, CAST(sum(coalesce(amount, 0)) AS DECIMAL(25,2))
          AS total_amount
        FROM enriched WHERE account_branch_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1, 2))
WHERE customer_rank <= 10""")
BRANCH_PATH_DISAGREEMENT_SQL = _with_base("""
SELECT a.account_id, a.customer_id, a.branch_id AS account_branch_id, c.branch_id AS customer_branch_id
FROM dim_account a JOIN dim_customer c ON a.customer_id = c.customer_id
WHERE a.branch_id IS NOT NULL AND c.branch_id IS NOT NULL AND a.branch_id <> c.branch_id""")
ACCOUNTS_WITHOUT_TRANSACTIONS_SQL = _with_base("""
SELECT account_id, status, opening_date FROM dim_account a
WHERE NOT EXISTS (SELECT 1 FROM bank_transactions t WHERE t.account_id = a.account_id)""")
CUSTOMER_HOLDINGS_SQL = _with_base("""
SELECT c.customer_id,
       (SELECT count(*) FROM dim_account a WHERE a.customer_id = c.customer_id) AS account_count,
       (SELECT count(*) FROM fact_loans l WHERE l.customer_id = c.customer_id) AS loan_count,
       CAST(coalesce((SELECT sum(opening_balance) FROM dim_account a WHERE a.customer_id = c.customer_id), 0)
            AS DECIMAL(25,2)) AS total_opening_balance,
       CAST(coalesce((SELECT sum(principal_amount) FROM fact_loans l WHERE l.customer_id = c.customer_id), 0)
            AS DECIMAL(25,2)) AS total_principal
FROM dim_customer c""")
BRANCH_PORTFOLIO_SQL = _with_base("""
SELECT b.branch_id,
       (SELECT count(*) FROM dim_customer c WHERE c.branch_id = b.branch_id) AS customer_count,
       (SELECT count(*) FROM dim_account a WHERE a.branch_id = b.branch_id) AS account_count,
       (SELECT count(*) FROM fact_loans l WHERE l.customer_branch_id = b.branch_id) AS loan_count,
       (SELECT count(*) FROM silver s JOIN dim_account a ON s.account_id = a.account_id
          WHERE a.branch_id = b.branch_id) AS transaction_count,
       CAST(coalesce((SELECT sum(s.amount) FROM silver s JOIN dim_account a ON s.account_id = a.account_id
          WHERE a.branch_id = b.branch_id), 0) AS DECIMAL(25,2)) AS total_amount
FROM dim_branch b""")
LOAN_PORTFOLIO_SQL = _with_base("""
SELECT CASE grouping(loan_type, status) WHEN 0 THEN 'detail' WHEN 1 THEN 'type' ELSE 'total' END AS level,
       loan_type, status, count(*) AS loan_count, CAST(sum(principal_amount) AS DECIMAL(25,2)) AS total_principal,
       avg(CAST(interest_rate AS DOUBLE)) AS avg_interest_rate
FROM fact_loans GROUP BY ROLLUP (loan_type, status)""")
SUSPECTED_DUPLICATES_SQL = """
SELECT account_id, transaction_date, transaction_type, amount, channel,
       list_sort(list(DISTINCT transaction_id)) AS transaction_ids, CAST(count(DISTINCT transaction_id) AS INTEGER)
         AS id_count
FROM bank_transactions
WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL AND transaction_type IS NOT NULL
  AND amount IS NOT NULL AND channel IS NOT NULL
GROUP BY 1, 2, 3, 4, 5 HAVING count(DISTINCT transaction_id) >= 2
"""


# --------------------------------------------------------------------------- month-end balances


def month_end_balance_of(daily: DataFrame) -> DataFrame:
    """Per account and calendar month with activity: transactions and the balance at month end.

    Reads the end-of-day table (one row per account-day), so no transaction
    row is touched again.
    """
    return daily.groupBy("account_id", first_day_of_month(F.col("transaction_date")).alias("month")).agg(
        F.sum("day_transactions").cast("bigint").alias("month_transactions"),
        F.max(F.struct("transaction_date", "closing_balance")).alias("__last")) \
        .select("account_id", "month", "month_transactions",
                F.col("__last.closing_balance").alias("closing_balance"))


def account_month_end_balance(spark: SparkSession, root: str) -> DataFrame:
    """Month-end balance of each account for every month it has accepted transactions."""
    return month_end_balance_of(account_daily_balance(spark, root))


ACCOUNT_MONTH_END_BALANCE_SQL = _with_base("""
, daily AS (
  SELECT account_id, transaction_date, count(*) AS day_transactions,
         CAST(max(opening) + sum(sum(signed_amount)) OVER (PARTITION BY account_id ORDER BY transaction_date
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(25,2)) AS closing_balance
  FROM signed GROUP BY account_id, transaction_date)
SELECT account_id, date_trunc('month', transaction_date)::DATE AS month,
       CAST(sum(day_transactions) AS BIGINT) AS month_transactions,
       arg_max(closing_balance, transaction_date) AS closing_balance
FROM daily GROUP BY 1, 2""")


# --------------------------------------------------------------------------- channel mix


def channel_mix_of(enriched: DataFrame) -> DataFrame:
    """Per branch, month and channel: transactions, amount and share of the branch-month amount.

    Amounts are summed per (branch, month, channel) first; the share window
    then runs over those few rows per branch-month.
    """
    per = enriched.groupBy(F.col("account_branch_id").alias("branch_id"),
                           first_day_of_month(F.col("transaction_date")).alias("month"), "channel").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").cast(BALANCE).alias("total_amount"))
    month_total = F.sum("total_amount").over(Window.partitionBy("branch_id", "month"))
    return per.withColumn(
        "amount_share",
        F.when(month_total != 0, F.col("total_amount").cast("double") / month_total.cast("double")))


def channel_mix_by_branch(spark: SparkSession, root: str) -> DataFrame:
    """Per branch, month and channel: transactions, amount and share of the branch-month amount."""
    return channel_mix_of(enriched_transactions(spark, root))


CHANNEL_MIX_BY_BRANCH_SQL = _with_base("""
, per AS (
  SELECT account_branch_id AS branch_id, date_trunc('month', transaction_date)::DATE AS month, channel,
         count(*) AS transaction_count, CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount
  FROM enriched GROUP BY 1, 2, 3)
SELECT *, CASE WHEN sum(total_amount) OVER (PARTITION BY branch_id, month) <> 0
               THEN CAST(total_amount AS DOUBLE) / CAST(sum(total_amount) OVER (PARTITION BY branch_id, month) AS DOUBLE)
          END AS amount_share
FROM per""")
