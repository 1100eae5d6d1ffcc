"""The batch flow: raw tables and feed files to bronze, silver and gold Parquet layers.

Each step reads the tables written by the previous layer (not the raw
plan), so lineage is cut at every layer and a lost executor costs only the
step it was running.  A step is recorded in the lake's run log, under the id
of its run, after its table is fully written.  Resuming a failed run by its id
skips recorded steps and redoes the rest, overwriting any partial output of the
failed step.  A run with a new id, such as the next day's, takes in all data anew.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model import TABLE_NAMES, TRANSACTION_COLUMNS
from ..session import work_dir
from ..sources.feed import BRONZE_SCHEMA, parse_feed_lines
from ..sources.tables import read_table
from ..operators.skew import hot_keys, hot_share
from . import warehouse as wh
from .feed import classify_feed, conform, merge_batches
from .layers import classify_transactions


@dataclass(frozen=True)
class Step:
    layer: str
    table: str
    build: Callable[[SparkSession, str, str], DataFrame]   # (spark, root, lake) -> rows to write
    partition_by: tuple[str, ...] = ()
    dynamic: bool = False
    compact: bool = False       # small table: one writer per partition value


class StepFailed(RuntimeError):
    """Raised to stop a run after a given step (used to exercise restarts)."""


def table_path(lake: str, layer: str, table: str) -> str:
    return f"{lake}/{layer}/{table}"


def _read(spark: SparkSession, lake: str, layer: str, table: str) -> DataFrame:
    if (layer, table) == ("bronze", "feed_transactions"):
        return spark.read.schema(BRONZE_SCHEMA).parquet(table_path(lake, layer, table))
    return spark.read.parquet(table_path(lake, layer, table))


def _accepted(spark: SparkSession, lake: str, table: str) -> DataFrame:
    return _read(spark, lake, "silver", table).where(F.col("outcome") == "accepted")


def _hot(spark: SparkSession, lake: str) -> dict:
    """Hot account ids of the bronze transactions, split across tasks in account joins."""
    return hot_keys(_read(spark, lake, "bronze", "transactions").select("account_id"), "account_id",
                    hot_share(spark))


def _hot_customers(spark: SparkSession, lake: str, table: str) -> dict:
    """Hot customer ids of a bronze table (loans or accounts), split in customer joins."""
    return hot_keys(_read(spark, lake, "bronze", table).select("customer_id"), "customer_id", hot_share(spark))


def _raw_copy(name: str):
    return lambda spark, root, lake: read_table(spark, root, name)


STEPS: list[Step] = [
    *[Step("bronze", name, _raw_copy(name)) for name in TABLE_NAMES],
    Step("bronze", "feed_transactions",
         lambda spark, root, lake: parse_feed_lines(read_table(spark, root, "txn_feed_lines")),
         ("batch_id",), dynamic=True),
    Step("silver", "transactions",
         lambda spark, root, lake: classify_transactions(_read(spark, lake, "bronze", "transactions"),
                                                         _read(spark, lake, "bronze", "accounts"),
                                                         _hot(spark, lake)),
         ("outcome",)),
    Step("silver", "feed_transactions",
         lambda spark, root, lake: classify_feed(conform(_read(spark, lake, "bronze", "feed_transactions")),
                                                 _read(spark, lake, "bronze", "accounts"), _hot(spark, lake)),
         ("outcome",)),
    Step("silver", "dim_branch", lambda spark, root, lake: wh.build_dim_branch(_read(spark, lake, "bronze", "branches"))),
    Step("silver", "dim_customer",
         lambda spark, root, lake: wh.build_dim_customer(_read(spark, lake, "bronze", "customers"))),
    Step("silver", "dim_account",
         lambda spark, root, lake: wh.build_dim_account(_read(spark, lake, "bronze", "accounts"))),
    Step("silver", "fact_loans",
         lambda spark, root, lake: wh.build_fact_loans(_read(spark, lake, "bronze", "loans"),
                                                       _read(spark, lake, "silver", "dim_customer"),
                                                       _hot_customers(spark, lake, "loans"))),
    Step("gold", "transactions_merged",
         lambda spark, root, lake: merge_batches(
             _accepted(spark, lake, "transactions").select(*TRANSACTION_COLUMNS),
             _accepted(spark, lake, "feed_transactions"))),
    Step("gold", "branch_monthly",
         lambda spark, root, lake: wh.branch_monthly(wh.enrich(
             _accepted(spark, lake, "transactions").select(*TRANSACTION_COLUMNS),
             wh.account_profile(_read(spark, lake, "silver", "dim_account"),
                                _read(spark, lake, "silver", "dim_customer"),
                                _read(spark, lake, "silver", "dim_branch"),
                                _hot_customers(spark, lake, "accounts")),
             _hot(spark, lake))),
         ("month",), compact=True),
    Step("gold", "loan_portfolio",
         lambda spark, root, lake: wh.loan_portfolio(_read(spark, lake, "silver", "fact_loans"))),
]

RUN_LOG_SCHEMA = "run_id string, layer string, table_name string, row_count bigint, finished_at timestamp"


def completed(spark: SparkSession, lake: str, run_id: str) -> set[tuple[str, str]]:
    """(layer, table) of the steps that the lake's run log records as finished in this run."""
    try:
        log = spark.read.schema(RUN_LOG_SCHEMA).parquet(f"{lake}/_run_log")
        return {(r["layer"], r["table_name"]) for r in log.where(F.col("run_id") == run_id).collect()}
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return set()
        raise


def run_batch_layers(spark: SparkSession, root: str, lake: str, run_id: str | None = None,
                     stop_after: str | None = None) -> DataFrame:
    """Run every step that run ``run_id`` (by default a new one) has not finished; report (layer, table, row_count, status)."""
    run_id = run_id or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    done = completed(spark, lake, run_id)
    report = []
    for step in STEPS:
        name = f"{step.layer}.{step.table}"
        path = table_path(lake, step.layer, step.table)
        if (step.layer, step.table) in done:
            report.append((step.layer, step.table, None, "skipped"))
            continue
        rows_out = step.build(spark, root, lake)
        if step.compact and step.partition_by:
            rows_out = rows_out.repartition(*step.partition_by)
        elif step.dynamic:      # many batches: few writers for each; two outcomes need no shuffle
            rows_out = rows_out.hint("rebalance", *step.partition_by)
        writer = rows_out.write.mode("overwrite").option("compression", "zstd")
        if step.partition_by:
            writer = writer.partitionBy(*step.partition_by)
        if step.dynamic:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(path)
        rows = spark.read.parquet(path).count()
        (spark.createDataFrame([(run_id, step.layer, step.table, rows, dt.datetime.now(dt.timezone.utc))],
                               RUN_LOG_SCHEMA)
         .write.mode("append").parquet(f"{lake}/_run_log"))
        report.append((step.layer, step.table, rows, "written"))
        if stop_after == name:
            raise StepFailed(f"stopped after {name}")
    return spark.createDataFrame(report, "layer string, table_name string, row_count bigint, status string")


def layered_batch_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole batch flow into a new lake folder and report every table written."""
    return run_batch_layers(spark, root, work_dir(spark, "layered_batch_run"))
