"""Reports on how accounts and customers transact: dormant ones, unusual payments, and customer segments.

All of them count accepted silver transactions.  Transactions are summed per
account, or per account and day, before anything else, so an account that
holds a large share of all rows costs no more than another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import signed_amount
from ..operators.running import BALANCE
from ..operators.summary import exact_percentiles
from ..sources.tables import read_declared, stored
from .layers import CLASSIFIED_TRANSACTIONS_SQL, accepted_transactions, hot_accounts, valid_transactions
from .warehouse import CURRENT_ACCOUNTS_SQL, CURRENT_CUSTOMERS_SQL, dim_account, dim_customer

AS_OF = "2024-12-31"
SCORES = 5

_ACCEPTED_SQL = f"(SELECT * FROM ({CLASSIFIED_TRANSACTIONS_SQL}) WHERE outcome = 'accepted')"


def account_retention(spark: SparkSession, root: str, exact: bool = False) -> DataFrame:
    """For each pair of months how many accounts were active in the first, and how many of them in the second too.

    By default each month keeps a theta sketch of its accounts, and sketches are intersected: the work no longer
    grows with the accounts, at an error of about 0.4 % of those active in either month.  ``exact`` counts each
    account in every pair of its months instead.  All statuses count.
    """
    rows = read_declared(spark, root, "transactions").where("transaction_date is not null and account_id is not null").select(
        "account_id", F.trunc("transaction_date", "month").alias("month"))
    later = lambda months: F.filter(months, lambda m: m > F.col("month"))
    if exact:
        active = rows.distinct()
        months = stored(active.groupBy("month").agg(F.count("*").alias("active_accounts")), "months")
        own = active.groupBy("account_id").agg(F.collect_list("month").alias("months"))  # no more than the calendar has
        kept = own.select("months", F.explode("months").alias("month")).select(
            "month", F.explode(later("months")).alias("later_month")).groupBy("month", "later_month").agg(
            F.count("*").alias("retained_accounts"))
    else:
        months = stored(rows.groupBy("month").agg(F.theta_sketch_agg("account_id", F.lit(16)).alias("accounts")).withColumn(
            "active_accounts", F.theta_sketch_estimate("accounts")), "months")
    every = months.agg(F.collect_list("month").alias("months"))
    pairs = months.join(F.broadcast(every), F.col("month").isNotNull()).withColumn("later_month", F.explode(later("months")))
    if exact:
        counted = pairs.join(kept, ["month", "later_month"], "left")
    else:
        counted = pairs.join(months.select(F.col("month").alias("later_month"), F.col("accounts").alias("later")), "later_month").withColumn(
            "retained_accounts", F.theta_sketch_estimate(F.theta_intersection("accounts", "later")))
    return counted.select("month", "later_month", "active_accounts", F.coalesce("retained_accounts", F.lit(0)).alias("retained_accounts"))


def dormant_accounts(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 365) -> DataFrame:
    """Accounts without an accepted transaction in the ``days`` up to ``as_of``, with last activity and balance.

    Later transactions are ignored throughout.  Accounts never used appear with a NULL date.
    """
    last_day = F.lit(as_of).cast("date")
    moves = valid_transactions(spark, root).where(F.col("transaction_date") <= last_day).groupBy(
        F.col("account_id").alias("__aid")).agg(
        F.max("transaction_date").alias("last_activity_date"),
        F.sum(signed_amount(F.col("transaction_type"), F.col("amount"))).alias("moved"))
    accounts = dim_account(spark, root).select("account_id", "opening_balance")
    last = F.col("last_activity_date")
    return accounts.join(moves, F.col("account_id") == F.col("__aid"), "left").where(
        last.isNull() | (last <= F.date_sub(last_day, days))).select(
        "account_id", "last_activity_date",
        (F.coalesce("opening_balance", F.lit(0)) + F.coalesce("moved", F.lit(0))).cast(BALANCE).alias("balance"))


DORMANT_ACCOUNTS_SQL = f"""
WITH moves AS (
  SELECT account_id, max(transaction_date) AS last_activity_date,
         sum(CASE transaction_type WHEN 'CREDIT' THEN amount WHEN 'DEBIT' THEN -amount END) AS moved
  FROM {_ACCEPTED_SQL} WHERE transaction_date <= DATE '{AS_OF}' GROUP BY account_id)
SELECT a.account_id, m.last_activity_date,
       CAST(coalesce(a.opening_balance, 0) + coalesce(m.moved, 0) AS DECIMAL(25, 2)) AS balance
FROM ({CURRENT_ACCOUNTS_SQL}) a LEFT JOIN moves m ON m.account_id = a.account_id
WHERE m.last_activity_date IS NULL OR m.last_activity_date <= DATE '{AS_OF}' - 365
"""


def far_above_usual(accepted: DataFrame, days: int = 90, least: int = 5, factor: int = 10) -> DataFrame:
    """Transactions of more than ``factor`` times the mean amount of their account in the ``days`` before their date.

    The days before must hold at least ``least`` transactions with an amount.
    The moving totals run over one row per account and day, not over transactions.
    """
    rows = stored(accepted.where("amount is not null").select(
        "transaction_id", "account_id", "transaction_date", "amount"), "amounts")
    per_day = rows.groupBy("account_id", "transaction_date").agg(F.count("*").alias("n"), F.sum("amount").alias("total"))
    before = Window.partitionBy("account_id").orderBy(F.unix_date("transaction_date")).rangeBetween(-days, -1)
    # Stored, so that the join below deals both sides out by account and day, and can split a hot day.
    usual = stored(per_day.select(
        "account_id", "transaction_date", F.sum("n").over(before).alias("baseline_count"),
        F.sum("total").over(before).cast(BALANCE).alias("baseline_total")).where(F.col("baseline_count") >= least), "usual")
    return rows.join(usual, ["account_id", "transaction_date"]).where(
        F.col("amount") * F.col("baseline_count") > factor * F.col("baseline_total")).select(
        "transaction_id", "account_id", "transaction_date", "amount", "baseline_count",
        (F.col("baseline_total").cast("double") / F.col("baseline_count")).alias("baseline_mean"))


def unusual_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Accepted transactions far above what their account usually moves, for fraud and error review."""
    return far_above_usual(accepted_transactions(spark, root, hot_accounts(spark, root)))


UNUSUAL_TRANSACTIONS_SQL = f"""
WITH t AS (SELECT * FROM {_ACCEPTED_SQL} WHERE amount IS NOT NULL),
usual AS (
  SELECT *, count(*) OVER w AS baseline_count, sum(amount) OVER w AS baseline_total
  FROM t WINDOW w AS (PARTITION BY account_id ORDER BY transaction_date
                      RANGE BETWEEN INTERVAL 90 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT transaction_id, account_id, transaction_date, amount, baseline_count,
       CAST(baseline_total AS DOUBLE) / baseline_count AS baseline_mean
FROM usual WHERE baseline_count >= 5 AND amount * baseline_count > 10 * baseline_total
"""


def with_scores(measured: DataFrame, measures: dict[str, int]) -> DataFrame:
    """Add ``<prefix>_score`` from 1 to 5 for each measure: the fifth of all rows whose values are strictly worse.

    ``measures`` gives 1 if more is better and -1 if less is.  A score of k + 1
    needs k fifths of the rows below it, so it is enough to know the values at
    four exact ranks; no task sorts all rows.
    """
    worth = {name: (F.col(name) * sign).cast("double") for name, sign in measures.items()}
    values = measured.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"), value.alias("v")) for name, value in worth.items()])).alias("x")).select("x.*")
    limits: dict[str, list[float]] = {name: [] for name in measures}
    for row in exact_percentiles(values, [k / SCORES for k in range(1, SCORES)]).collect():
        limits[row["column_name"]].append(row["value"])
    return measured.withColumns({
        f"{name.split('_')[0]}_score": sum(((worth[name] > limit).cast("int") for limit in limits[name]), F.lit(1))
        for name in measures})


def customer_segments(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Customers scored by how recently, how often and how much they transact, up to ``as_of``."""
    last_day = F.lit(as_of).cast("date")
    per_account = valid_transactions(spark, root).where(F.col("transaction_date") <= last_day).groupBy("account_id").agg(
        F.max("transaction_date").alias("last"), F.count("*").alias("n"), F.sum("amount").alias("total"))
    per_customer = per_account.join(dim_account(spark, root).select("account_id", "customer_id"), "account_id").groupBy(
        "customer_id").agg(
        F.date_diff(last_day, F.max("last")).alias("recency_days"), F.sum("n").alias("frequency"),
        F.coalesce(F.sum("total"), F.lit(0)).cast(BALANCE).alias("monetary"))
    known = stored(per_customer.join(dim_customer(spark, root).select("customer_id"), "customer_id", "left_semi"), "customers")
    return with_scores(known, {"recency_days": -1, "frequency": 1, "monetary": 1})


CUSTOMER_SEGMENTS_SQL = f"""
WITH c AS (
  SELECT a.customer_id, CAST(DATE '{AS_OF}' - max(t.transaction_date) AS INTEGER) AS recency_days,
         count(*) AS frequency, CAST(coalesce(sum(t.amount), 0) AS DECIMAL(25, 2)) AS monetary
  FROM {_ACCEPTED_SQL} t JOIN ({CURRENT_ACCOUNTS_SQL}) a ON a.account_id = t.account_id
  WHERE t.transaction_date <= DATE '{AS_OF}' AND a.customer_id IN (SELECT customer_id FROM ({CURRENT_CUSTOMERS_SQL}))
  GROUP BY a.customer_id)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM c
"""

ACCOUNT_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT account_id, date_trunc('month', transaction_date)::DATE AS month FROM bank_transactions
                WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL),
months AS (SELECT month, count(*) AS active_accounts FROM active GROUP BY month),
kept AS (SELECT a.month, b.month AS later_month, count(*) AS n FROM active a JOIN active b USING (account_id)
         WHERE a.month < b.month GROUP BY ALL)
SELECT a.month, b.month AS later_month, a.active_accounts, coalesce(n, 0) AS retained_accounts
FROM months a JOIN months b ON a.month < b.month LEFT JOIN kept k ON k.month = a.month AND k.later_month = b.month
"""
