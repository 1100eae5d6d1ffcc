"""What accounts do over short times: bursts within one hour, and sessions between quiet spells.

The stream sums up each account's transactions in slots of ten minutes, one small row for each active slot.  An
alert adds up the six slots of its hour; a session joins slots until the account is quiet for long enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..session import work_dir
from . import messages as m
from .jobs import run_message_flow

SLOT_SECONDS = 600
SLOTS = 6  # of one hour
SLOT_SCHEMA = ("account_id string, slot timestamp, first_time timestamp, last_time timestamp, transaction_count bigint, "
               "total_amount decimal(25,2)")


def activity_slots(silver: DataFrame) -> DataFrame:
    """Count, total, first and last time per account and ten-minute slot of event time."""
    slot = F.timestamp_seconds(F.floor(F.unix_seconds("event_time") / SLOT_SECONDS) * SLOT_SECONDS)
    return silver.groupBy("account_id", slot.alias("slot")).agg(
        F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"),
        F.count("*").alias("transaction_count"), F.sum("amount").cast("decimal(25,2)").alias("total_amount")).withColumn(
        "event_date", F.to_date("slot"))


def stream_activity(spark: SparkSession, silver_path: str, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Follow the silver table and keep the slots of its days up to date in ``path``."""
    return m.stream_days(spark, silver_path, path, checkpoint, activity_slots, available_now)


def burst_alerts(slots: DataFrame, least: int = 5) -> DataFrame:
    """Hours, starting every ten minutes, in which an account has at least ``least`` transactions."""
    starts = F.sequence(F.col("slot") - F.expr(f"INTERVAL {SLOT_SECONDS * (SLOTS - 1)} SECONDS"), F.col("slot"),
                        F.expr(f"INTERVAL {SLOT_SECONDS} SECONDS"))
    return slots.withColumn("window_start", F.explode(starts)).groupBy("account_id", "window_start").agg(
        F.sum("transaction_count").alias("transaction_count"),
        F.sum("total_amount").cast("decimal(25,2)").alias("total_amount")).where(F.col("transaction_count") >= least)


def sessions(slots: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Runs of an account's transactions that each follow the one before within less than ``gap_minutes``.

    The gap must be ten minutes or more, so that all transactions of a slot belong together.  An account has at
    most 144 slots a day, however active it is.
    """
    if gap_minutes * 60 < SLOT_SECONDS:
        raise ValueError(f"sessions need a gap of at least {SLOT_SECONDS // 60} minutes")
    order = Window.partitionBy("account_id").orderBy("slot")
    quiet = F.col("first_time") - F.lag("last_time").over(order) >= F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    return slots.withColumn("opens", F.coalesce(quiet, F.lit(True)).cast("int")).withColumn(
        "session", F.sum("opens").over(order)).groupBy("account_id", "session").agg(
        F.min("first_time").alias("session_start"), F.max("last_time").alias("session_end"),
        F.sum("transaction_count").alias("transaction_count"),
        F.sum("total_amount").cast("decimal(25,2)").alias("total_amount")).drop("session")


def _activity(spark: SparkSession, root: str, job: str) -> DataFrame:
    base = work_dir(spark, job)
    silver = run_message_flow(spark, root, base, upto="silver")["silver"]
    stream_activity(spark, silver, f"{base}/activity", f"{base}/_checkpoints/activity").awaitTermination()
    return m.read_days(spark, f"{base}/activity", SLOT_SCHEMA)


def message_burst_alerts(spark: SparkSession, root: str, least: int = 5) -> DataFrame:
    """Accounts with at least ``least`` valid transactions within one hour, from the message stream."""
    return burst_alerts(_activity(spark, root, "burst_alerts"), least)


def message_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Each account's sessions of valid transactions, separated by quiet minutes, from the message stream."""
    return sessions(_activity(spark, root, "account_sessions"), gap_minutes)
