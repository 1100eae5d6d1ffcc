"""Silver layer of the transactions: validate, deduplicate, check links.

A raw transaction row is rejected with every reason that applies; of the
remaining rows one per transaction id is kept (the smallest by the other
columns, NULLs first) and the other copies are dropped; a kept row whose
account does not exist is rejected as an orphan.  So accepted + rejected +
dropped = input rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import flags, too_long
from ..model import TRANSACTION_COLUMNS, TRANSACTIONS
from ..operators.dedup import keep_first_dealt, repeated
from ..operators.quality import link_flag
from ..operators.skew import hot_keys, hot_share, salted_join
from ..session import task_count, work_dir
from ..sources.tables import read_table


def hot_accounts(spark: SparkSession, root: str, share: float | None = None) -> dict:
    """Accounts holding more than ``share`` of all transactions, for ``salted_join``.  Reads only the account column."""
    share = share if share is not None else hot_share(spark)
    return hot_keys(read_table(spark, root, "transactions").select("account_id"), "account_id", share)


def classify(checked: DataFrame, key: str, order: list[str], parents: DataFrame | None, columns: list[str],
             hot: dict | None = None, link: str = "account_id", orphan: str = "orphan_account") -> DataFrame:
    """Decide outcome and reasons of rows that already carry their own ``reasons``.

    One left join against the distinct ``link`` ids of ``parents`` flags orphans
    (none without ``parents``).  Then valid rows collapse to one per ``key`` (the
    smallest by ``order``), while rows with reasons group by their whole
    content with a count and come back as many times as they occurred.
    The join comes first, so on large tables the rows are sorted by key in
    partitions of its shuffle, which fit in memory, and not in whole file splits.
    Every expression is deterministic, so Spark can reuse the result's shuffle
    when a plan reads it twice.  ``columns`` are the output columns before
    outcome and reasons; ``hot`` lists parent ids to split in that join.
    """
    valid = F.size("reasons") == 0
    linked = (checked.withColumn("__known", F.lit(True)) if parents is None else
              link_flag(checked, link, parents, link, "__known", hot))
    rest = [c for c in linked.columns if c != key and c not in order]
    content = F.struct(*[F.col(c) for c in order + rest])
    grouped = linked.withColumn("__copy", F.when(~valid, content)).groupBy(key, "__copy").agg(
        F.min(content).alias("__best"), F.count(F.lit(1)).alias("__n"))
    kept = grouped.select(key, *[F.col(f"__best.{c}").alias(c) for c in order + rest],
                          F.when(F.col("__copy").isNull(), F.lit(1)).otherwise(F.col("__n")).alias("__times"))
    return repeated(kept.select(
        *columns,
        F.when(valid & F.col("__known"), F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
        F.when(valid & ~F.col("__known"), F.array(F.lit(orphan))).otherwise(F.col("reasons"))
        .alias("reasons"), "__times"), "__times")


def checked_transactions(transactions: DataFrame) -> DataFrame:
    """The transaction columns and the ``reasons`` that a row's own values give to reject it."""
    return transactions.select(*TRANSACTION_COLUMNS).withColumn("reasons", flags(
        ("null_id", F.col("transaction_id").isNull()),
        ("null_account", F.col("account_id").isNull()),
        ("too_long", too_long(TRANSACTIONS.lengths)),
        ("bad_amount", F.col("amount") <= 0),
        ("null_date", F.col("transaction_date").isNull()),
    ))


def classify_transactions(transactions: DataFrame, accounts: DataFrame, hot: dict | None = None) -> DataFrame:
    """The seven transaction columns plus ``outcome`` ('accepted'/'rejected') and sorted ``reasons``."""
    order = [c for c in TRANSACTION_COLUMNS if c != "transaction_id"]
    return classify(checked_transactions(transactions), "transaction_id", order, accounts, TRANSACTION_COLUMNS, hot)


def valid_transactions(spark: SparkSession, root: str) -> DataFrame:
    """One valid row per transaction id, whether its account exists or not.

    An inner join with a table of one row per account leaves the accepted
    transactions, so jobs that need account columns join accounts once.
    """
    transactions = read_table(spark, root, "transactions")
    valid = checked_transactions(transactions).where(F.size("reasons") == 0)
    return keep_first_dealt(valid.drop("reasons"), "transaction_id", transactions.select("transaction_id"))


def accepted_transactions(spark: SparkSession, root: str, hot: dict | None = None) -> DataFrame:
    """Accepted silver transactions, computed lazily from the raw tables."""
    accounts = read_table(spark, root, "accounts").select(F.col("account_id").alias("__aid")).distinct()
    tasks = task_count(spark, read_table(spark, root, "transactions").count())
    return salted_join(valid_transactions(spark, root), accounts, "account_id", "__aid", "inner", hot, tasks).drop("__aid")


def write_by_outcome(df: DataFrame, path: str) -> DataFrame:
    """Write classified rows once, partitioned by outcome, and read them back.

    ``outcome=accepted`` is the silver table and ``outcome=rejected`` the
    quarantine; readers of either prune to their partition.
    """
    # Rebalance: rows grouped by outcome into advisory-sized tasks, the large
    # accepted side split, so each outcome is written as a few full files.
    df.hint("rebalance", "outcome").write.mode("overwrite").partitionBy("outcome").parquet(path)
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def silver_clean(spark: SparkSession, root: str) -> DataFrame:
    """Validate and deduplicate transactions; write silver and quarantine; return both."""
    classified = classify_transactions(read_table(spark, root, "transactions"),
                                       read_table(spark, root, "accounts"), hot_accounts(spark, root))
    return write_by_outcome(classified, f"{work_dir(spark, 'silver_clean')}/transactions")


def _silver_sql() -> str:
    lengths = " OR ".join(f"length({c}) > {n}" for c, n in TRANSACTIONS.lengths.items())
    return f"""
WITH checked AS (
  SELECT *, list_sort(list_filter([
      CASE WHEN transaction_id IS NULL THEN 'null_id' END,
      CASE WHEN account_id IS NULL THEN 'null_account' END,
      CASE WHEN coalesce({lengths}, false) THEN 'too_long' END,
      CASE WHEN amount <= 0 THEN 'bad_amount' END,
      CASE WHEN transaction_date IS NULL THEN 'null_date' END], lambda x: x IS NOT NULL)) AS reasons
  FROM bank_transactions),
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY account_id NULLS FIRST,
        transaction_date NULLS FIRST, transaction_type NULLS FIRST, amount NULLS FIRST,
        channel NULLS FIRST, status NULLS FIRST) AS rn
    FROM checked WHERE len(reasons) = 0) WHERE rn = 1)
SELECT transaction_id, account_id, transaction_date, transaction_type, amount, channel, status,
       CASE WHEN EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = k.account_id)
            THEN 'accepted' ELSE 'rejected' END AS outcome,
       CASE WHEN EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = k.account_id)
            THEN []::VARCHAR[] ELSE ['orphan_account'] END AS reasons
FROM kept k
UNION ALL
SELECT transaction_id, account_id, transaction_date, transaction_type, amount, channel, status,
       'rejected', reasons FROM checked WHERE len(reasons) > 0
"""


CLASSIFIED_TRANSACTIONS_SQL = _silver_sql()
