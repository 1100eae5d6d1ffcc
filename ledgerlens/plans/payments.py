"""How payments follow each other: debits that were paid back, and failures after the last success."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.ordered import latest_before
from ..sources.tables import stored
from .layers import CLASSIFIED_TRANSACTIONS_SQL, accepted_transactions, hot_accounts

# Debits wait in day order, and the credits of each day pay back the oldest that have waited no longer than allowed.
# ``waiting`` has the debits still open of each day; ``pairs`` says which debits of a day go with which credits of
# another, both by their number within the day.
_PAIR_DAYS = """
aggregate(days,
  named_struct('waiting', cast(array() as array<struct<day: date, next: bigint, open: bigint>>),
               'pairs', cast(array() as array<struct<debit_date: date, debit_from: bigint, credit_date: date, credit_from: bigint, n: bigint>>)),
  (state, today) -> aggregate(
    concat(filter(state.waiting, w -> w.day >= date_sub(today.day, {days})),
           array(named_struct('day', today.day, 'next', 0L, 'open', today.debits))),
    named_struct('used', 0L, 'waiting', cast(array() as array<struct<day: date, next: bigint, open: bigint>>), 'pairs', state.pairs),
    (a, w) -> named_struct(
      'used', a.used + least(w.open, today.credits - a.used),
      'waiting', concat(a.waiting, filter(array(named_struct(
          'day', w.day, 'next', w.next + least(w.open, today.credits - a.used),
          'open', w.open - least(w.open, today.credits - a.used))), x -> x.open > 0)),
      'pairs', concat(a.pairs, filter(array(named_struct(
          'debit_date', w.day, 'debit_from', w.next, 'credit_date', today.day, 'credit_from', a.used,
          'n', least(w.open, today.credits - a.used))), x -> x.n > 0))),
    a -> named_struct('waiting', a.waiting, 'pairs', a.pairs)),
  state -> state.pairs)
"""


def reversed_transactions(transactions: DataFrame, days: int = 3) -> DataFrame:
    """Pairs of a debit and the credit that paid it back: same account and amount, up to ``days`` later.

    Debits are served by date and id; each gets the first credit that fits and is still free, so no transaction is
    in two pairs.  First only the numbers of debits and credits a day are matched, at most one row for each day of
    an account and amount; then transactions find their partner by their number within the day.  So no account,
    however active, has to be gone through one by one.  Rows need an account, a date and an amount.
    """
    group = ["account_id", "amount"]
    number = F.row_number().over(Window.partitionBy(*group, "transaction_type", "transaction_date").orderBy("transaction_id")) - 1
    rows = stored(transactions.where("transaction_type in ('DEBIT', 'CREDIT')").where(
        "account_id is not null and amount is not null and transaction_date is not null").select(
        "transaction_id", *group, "transaction_type", "transaction_date"), "moves")
    of = lambda kind: F.count_if(F.col("transaction_type") == kind)
    counts = rows.groupBy(*group, F.col("transaction_date").alias("day")).agg(
        of("DEBIT").alias("debits"), of("CREDIT").alias("credits")).groupBy(*group).agg(
        F.sort_array(F.collect_list(F.struct("day", "debits", "credits"))).alias("days"),
        F.sum("debits").alias("debits"), F.sum("credits").alias("credits")).where("debits > 0 and credits > 0")
    pairs = stored(counts.select(*group, F.inline(F.expr(_PAIR_DAYS.format(days=int(days))))), "pairs")
    numbered = rows.join(pairs.select(*group).distinct(), group, "left_semi").withColumn("number", number)
    debits, credits = (numbered.where(F.col("transaction_type") == kind.upper()).select(
        *group, F.col("transaction_id").alias(f"{kind}_id"), F.col("transaction_date").alias(f"{kind}_date"),
        F.col("number").alias(f"{kind}_number")) for kind in ("debit", "credit"))
    matched = debits.join(pairs, [*group, "debit_date"]).where(
        "debit_number >= debit_from and debit_number < debit_from + n").withColumn(
        "credit_number", F.expr("credit_from + debit_number - debit_from"))
    return matched.join(credits, [*group, "credit_date", "credit_number"]).select(
        "debit_id", "credit_id", *group, "debit_date", "credit_date")


def last_success_before_failure(spark: SparkSession, root: str) -> DataFrame:
    """Each failed accepted transaction with the account's latest successful one before it, NULL if there is none."""
    rows = accepted_transactions(spark, root, hot_accounts(spark, root)).where("status in ('FAILED', 'SUCCESS')").select(
        "transaction_id", "account_id", "transaction_date", "status")
    found = latest_before(rows, "account_id", ["transaction_date", "transaction_id"], F.col("status") == "SUCCESS",
                          ["transaction_id", "transaction_date"], "last")
    return found.where("status = 'FAILED'").select(
        "transaction_id", "account_id", "transaction_date", F.col("last.transaction_id").alias("last_success_id"),
        F.col("last.transaction_date").alias("last_success_date"))


LAST_SUCCESS_SQL = f"""
SELECT transaction_id, account_id, transaction_date, last_success_id, last_success_date FROM (
  SELECT *, last_value(CASE WHEN status = 'SUCCESS' THEN transaction_id END IGNORE NULLS) OVER earlier AS last_success_id,
         last_value(CASE WHEN status = 'SUCCESS' THEN transaction_date END IGNORE NULLS) OVER earlier AS last_success_date
  FROM ({CLASSIFIED_TRANSACTIONS_SQL}) WHERE outcome = 'accepted'
  WINDOW earlier AS (PARTITION BY account_id ORDER BY transaction_date, transaction_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
WHERE status = 'FAILED'
"""
