"""Invariants of the silver layer and the restartable batch flow."""

from __future__ import annotations

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlens.model import TABLE_SPECS
from ledgerlens.plans import batch_run, feed, layers
from ledgerlens.sources.tables import read_table


def test_silver_accounts_for_every_input_row(spark, odd):
    tx = read_table(spark, odd, "transactions")
    classified = layers.classify_transactions(tx, read_table(spark, odd, "accounts"))
    n_input = tx.count()
    rejected_first = tx.where(
        F.col("transaction_id").isNull() | F.col("account_id").isNull() | (F.col("amount") <= 0)
        | F.col("transaction_date").isNull()
        | (F.char_length("transaction_id") > 30) | (F.char_length("account_id") > 20)
        | (F.char_length("transaction_type") > 20) | (F.char_length("channel") > 30)
        | (F.char_length("status") > 20)).count()
    valid_ids = tx.count() - rejected_first
    kept = classified.where(~F.array_contains("reasons", "orphan_account") & (F.col("outcome") == "accepted")).count() \
        + classified.where(F.array_contains("reasons", "orphan_account")).count()
    dropped = valid_ids - kept
    accepted = classified.where("outcome = 'accepted'").count()
    rejected = classified.where("outcome = 'rejected'").count()
    assert accepted + rejected + dropped == n_input
    assert classified.where("outcome = 'accepted'").select("transaction_id").distinct().count() == accepted


def test_batch_flow_resumes_a_failed_run(spark, sf001, tmp_path):
    lake = str(tmp_path / "lake")
    with pytest.raises(batch_run.StepFailed):
        batch_run.run_batch_layers(spark, sf001, lake, run_id="first", stop_after="silver.transactions")
    report = {(r["layer"], r["table_name"]): r["status"]
              for r in batch_run.run_batch_layers(spark, sf001, lake, run_id="first").collect()}
    assert report[("silver", "transactions")] == "skipped"
    assert report[("gold", "branch_monthly")] == "written"
    again = batch_run.run_batch_layers(spark, sf001, lake, run_id="first").collect()
    assert all(r["status"] == "skipped" for r in again)
    raw = pq.ParquetFile(f"{sf001}/bank_transactions.parquet").metadata.num_rows
    assert spark.read.parquet(f"{lake}/bronze/transactions").count() == raw


def test_batch_flow_takes_in_the_next_day(spark, sf001, tmp_path):
    root, lake = tmp_path / "root", str(tmp_path / "lake")
    root.mkdir()
    for table in (*(spec.file for spec in TABLE_SPECS.values()), "txn_feed_lines"):  # contents only: the data may be read-only
        shutil.copyfile(f"{sf001}/{table}.parquet", root / f"{table}.parquet")

    def counted() -> int:
        batch_run.run_batch_layers(spark, str(root), lake)
        return spark.read.parquet(f"{lake}/gold/branch_monthly").agg(F.sum("transaction_count")).first()[0]

    first = counted()
    old = read_table(spark, sf001, "transactions")
    good = layers.accepted_transactions(spark, sf001).limit(5)
    new = good.withColumn("transaction_id", F.concat(F.lit("new-"), F.substring("transaction_id", 1, 20)))  # made-up
    (root / "bank_transactions.parquet").unlink()
    old.unionByName(new).write.parquet(str(root / "bank_transactions.parquet"))
    assert counted() == first + 5


def test_rows_are_dealt_out_before_they_are_sorted_by_id(spark, sf001):
    transactions = read_table(spark, sf001, "transactions")
    classified = layers.classify_transactions(transactions, read_table(spark, sf001, "accounts"))
    merged = feed.merge_batches(transactions, transactions.withColumn("batch_id", F.lit("20250105")))
    for rows, step in ((classified, "Join"), (merged, "Exchange")):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "SortAggregate" in plan and "SortAggregate" not in plan.split(step)[-1]
