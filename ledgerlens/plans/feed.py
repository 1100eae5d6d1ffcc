"""The daily CSV feed: bronze landing, typing, audit, silver and the merge into silver transactions.

Bronze keeps every data line as text, tagged with its file and batch (the
business date in the file name), partitioned by batch so a rerun of one day
replaces only that day.  Typing is strict and tags every value that does not
fit.  Feed silver rejects with reasons, keeps one row per transaction id and
checks the account link.  The upsert merges the accepted feed rows into the
silver transactions by id, batch by batch in business-date order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import flags, strict_date, strict_decimal, too_long
from ..model import TRANSACTION_COLUMNS, TRANSACTIONS
from ..operators.quality import link_flag
from ..session import work_dir
from ..sources.feed import BRONZE_COLUMNS, BRONZE_SCHEMA, file_audit, infer_csv_types, parse_feed_lines
from ..sources.tables import read_table
from .layers import accepted_transactions, checked_transactions, classify, hot_accounts, write_by_outcome

FEED_LINES = "txn_feed_lines"

# --------------------------------------------------------------------------- bronze


def write_bronze(bronze: DataFrame, path: str) -> None:
    """Write bronze rows partitioned by batch_id, replacing only the batches present.

    The rebalance hint groups rows by batch into tasks of the advisory size
    (splitting a large day), so each day is written as a few full files
    rather than one small file per task.
    """
    (bronze.hint("rebalance", "batch_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Read a bronze table back with its fixed schema."""
    return spark.read.schema(BRONZE_SCHEMA).parquet(path).select(*BRONZE_COLUMNS)


def bronze_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Land every feed file as bronze text rows, partitioned by batch, and read the table back."""
    bronze = parse_feed_lines(read_table(spark, root, FEED_LINES))
    path = f"{work_dir(spark, 'bronze_ingest')}/bronze_transactions"
    write_bronze(bronze, path)
    return read_bronze(spark, path)


# --------------------------------------------------------------------------- typing

CONFORMED_COLUMNS = TRANSACTION_COLUMNS + ["source_file", "line_no", "batch_id", "failed_columns"]


def conform(bronze: DataFrame) -> DataFrame:
    """Cast bronze text to the declared types; ``failed_columns`` names text that did not fit."""
    typed = bronze.select(
        "transaction_id", "account_id",
        strict_date(F.col("transaction_date")).alias("transaction_date"),
        "transaction_type",
        strict_decimal(F.col("amount")).alias("amount"),
        "channel", "status", "source_file", "line_no", "batch_id",
        F.col("transaction_date").alias("__date_text"), F.col("amount").alias("__amount_text"))
    failed = flags(
        ("amount", F.col("__amount_text").isNotNull() & F.col("amount").isNull()),
        ("transaction_date", F.col("__date_text").isNotNull() & F.col("transaction_date").isNull()))
    return typed.withColumn("failed_columns", failed).select(*CONFORMED_COLUMNS)


def conformed_feed(spark: SparkSession, root: str) -> DataFrame:
    """Feed lines of ``root`` parsed to bronze rows and typed, computed lazily."""
    return conform(parse_feed_lines(read_table(spark, root, FEED_LINES)))


def conform_types(spark: SparkSession, root: str) -> DataFrame:
    """Bronze feed rows cast to the declared types, with the columns whose text did not fit."""
    return conformed_feed(spark, root)


# --------------------------------------------------------------------------- audit and lateness


def feed_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """One audit row per landed feed file: line counts, header layout, BOM, line endings, malformed lines."""
    return file_audit(read_table(spark, root, FEED_LINES))


def late_rows(conformed: DataFrame) -> DataFrame:
    """Rows dated before the business date of the file that brought them."""
    business = F.to_date(F.col("batch_id"), "yyyyMMdd")
    late = conformed.where(F.col("transaction_date").isNotNull() & (F.col("transaction_date") < business))
    return late.select("source_file", "line_no", "transaction_id", "transaction_date",
                       business.alias("business_date"),
                       F.datediff(business, F.col("transaction_date")).cast("int").alias("days_late"))


def late_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows dated before the business date of the file that brought them."""
    return late_rows(conformed_feed(spark, root))


# --------------------------------------------------------------------------- feed silver

FEED_SILVER_COLUMNS = ["source_file", "line_no"] + TRANSACTION_COLUMNS + ["outcome", "reasons"]


def _checked_feed(conformed: DataFrame) -> DataFrame:
    """Feed rows with the ``reasons`` that their own values give to reject them."""
    return conformed.withColumn("reasons", flags(
        ("type_failure", F.size("failed_columns") > 0),
        ("null_id", F.col("transaction_id").isNull()),
        ("null_account", F.col("account_id").isNull()),
        ("too_long", too_long(TRANSACTIONS.lengths)),
        ("bad_amount", F.col("amount") <= 0),
        ("null_date", F.col("transaction_date").isNull()),
    )).drop("failed_columns")


def classify_feed(conformed: DataFrame, accounts: DataFrame, hot: dict | None = None) -> DataFrame:
    """Accepted and rejected feed rows with reasons; later copies of an id are dropped."""
    return classify(_checked_feed(conformed), "transaction_id", ["batch_id", "source_file", "line_no"], accounts,
                    FEED_SILVER_COLUMNS[:-2] + ["batch_id"], hot) \
        .select(*FEED_SILVER_COLUMNS, "batch_id")


def classified_feed(spark: SparkSession, root: str, hot: dict | None = None) -> DataFrame:
    """Accepted and rejected feed rows of ``root`` (with batch_id), computed lazily."""
    return classify_feed(conformed_feed(spark, root), read_table(spark, root, "accounts"), hot)


def feed_silver(spark: SparkSession, root: str) -> DataFrame:
    """Validate and deduplicate feed rows; write silver and quarantine by outcome; return both."""
    written = write_by_outcome(classified_feed(spark, root, hot_accounts(spark, root)),
                               f"{work_dir(spark, 'feed_silver')}/feed_transactions")
    return written.select(*FEED_SILVER_COLUMNS)


# --------------------------------------------------------------------------- merge into silver


def apply_batch(target: DataFrame, batch: DataFrame, batch_id: str | None = None) -> DataFrame:
    """Merge one batch into the target by transaction_id: matching rows are replaced, new ones inserted.

    Applying the same batch twice gives the same table.  ``batch`` has the
    seven transaction columns; ``last_batch_id`` is set to ``batch_id``.
    """
    incoming = batch.select(*TRANSACTION_COLUMNS,
                            F.lit(batch_id).cast("string").alias("last_batch_id"))
    keys = incoming.select(F.col("transaction_id").alias("__id"))
    kept = target.join(keys, target["transaction_id"] == keys["__id"], "left_anti")
    return kept.unionByName(incoming)


def merge_batches(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply every batch of ``updates`` (column batch_id) to ``target`` in ascending batch order.

    Equivalent to calling ``apply_batch`` once per batch in order: for each
    id the row of its latest batch wins, else the target row stays.  Done as
    one aggregate instead of one join per batch.  Rows are dealt out by id before
    they are sorted for it, since hardly any id repeats within a file split.
    """
    base = target.select(*TRANSACTION_COLUMNS, F.lit(None).cast("string").alias("last_batch_id"))
    incoming = updates.select(*TRANSACTION_COLUMNS, F.col("batch_id").alias("last_batch_id"))
    both = base.unionByName(incoming)
    order = ["last_batch_id"] + [c for c in TRANSACTION_COLUMNS if c != "transaction_id"]
    latest = both.repartition("transaction_id").groupBy("transaction_id").agg(F.max(F.struct(*order)).alias("__w"))
    return latest.select("transaction_id", *[F.col(f"__w.{c}").alias(c) for c in order]) \
        .select(*TRANSACTION_COLUMNS, "last_batch_id")


def transactions_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Silver transactions after merging every day's accepted feed rows, in business-date order.

    Valid rows of both sides are looked up in accounts together.  One aggregate
    then finds, for each id, the row that silver keeps and the one that the
    feed keeps; the feed's wins if its account exists, else silver's stays.
    """
    silver = checked_transactions(read_table(spark, root, "transactions")).select(
        "*", F.lit(False).alias("__fed"), *[F.lit(None).cast(t).alias(c) for c, t in (
            ("batch_id", "string"), ("source_file", "string"), ("line_no", "bigint"))])
    fed = _checked_feed(conformed_feed(spark, root)).withColumn("__fed", F.lit(True))
    valid = silver.unionByName(fed).where(F.size("reasons") == 0).drop("reasons")
    linked = link_flag(valid, "account_id", read_table(spark, root, "accounts"), "account_id", "__known",
                       hot_accounts(spark, root))
    rest = [c for c in TRANSACTION_COLUMNS if c != "transaction_id"]
    row = F.struct("batch_id", "source_file", "line_no", *rest, "__known")
    kept = linked.groupBy("transaction_id").agg(
        F.min(F.when(~F.col("__fed"), row)).alias("__old"), F.min(F.when(F.col("__fed"), row)).alias("__new"))
    merged = kept.withColumn("__row", F.when(F.col("__new.__known"), F.col("__new")).when(F.col("__old.__known"), F.col("__old")))
    return merged.where(F.col("__row").isNotNull()).select(
        "transaction_id", *[F.col(f"__row.{c}").alias(c) for c in rest], F.col("__row.batch_id").alias("last_batch_id"))


# --------------------------------------------------------------------------- inference


def csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Per feed file and header column: the type CSV inference gives it and its empty count."""
    return infer_csv_types(read_table(spark, root, FEED_LINES))


# Field count of a line without its quoted sections: commas left + 1.
FEED_FILE_AUDIT_SQL = """
WITH l AS (SELECT file_name, line_no, line, regexp_replace(line, '\\r$', '') AS text FROM txn_feed_lines)
SELECT file_name, count(*) AS line_count,
       count(*) FILTER (WHERE line_no > 1 AND text <> '') AS data_lines,
       strptime(regexp_extract(file_name, '(\\d{8})', 1), '%Y%m%d')::DATE AS business_date,
       file_name LIKE '%\\_resend.csv' ESCAPE '\\' AS is_resend,
       coalesce(bool_or(line_no = 1 AND starts_with(line, chr(65279))), false) AS has_bom,
       bool_and(ends_with(line, chr(13))) AS crlf,
       coalesce(bool_or(line_no = 1 AND regexp_replace(text, '^' || chr(65279), '') =
         'transaction_id,account_id,transaction_date,transaction_type,amount,channel,status'), false)
         AS header_standard,
       count(*) FILTER (WHERE line_no > 1 AND text <> ''
         AND length(regexp_replace(regexp_replace(text, '"[^"]*"', '', 'g'), '[^,]', '', 'g')) + 1 <> 7)
         AS malformed_lines
FROM l GROUP BY file_name
"""


# --------------------------------------------------------------------------- reconciliation


def reconcile(bronze: DataFrame, classified: DataFrame, silver_ids: DataFrame) -> DataFrame:
    """Per business date: files, data lines, accepted, rejected and dropped rows, and overlap with silver.

    ``already_in_silver`` counts accepted feed rows whose id the silver
    transactions already hold, i.e. rows the merge will replace rather than add.
    """
    lines = bronze.groupBy("batch_id").agg(F.count_distinct("source_file").alias("files"),
                                           F.count(F.lit(1)).alias("data_lines"))
    known = silver_ids.select(F.col("transaction_id").alias("__sid")).distinct().withColumn("__in", F.lit(True))
    flagged = classified.join(known, classified["transaction_id"] == known["__sid"], "left")
    outcomes = flagged.groupBy("batch_id").agg(
        F.count_if(F.col("outcome") == "accepted").alias("accepted"),
        F.count_if(F.col("outcome") == "rejected").alias("rejected"),
        F.count_if((F.col("outcome") == "accepted") & F.coalesce(F.col("__in"), F.lit(False)))
        .alias("already_in_silver"))
    out = lines.join(outcomes, "batch_id", "left")
    zero = F.lit(0)
    return out.select(
        F.to_date("batch_id", "yyyyMMdd").alias("business_date"), "files", "data_lines",
        F.coalesce("accepted", zero).cast("bigint").alias("accepted"),
        F.coalesce("rejected", zero).cast("bigint").alias("rejected"),
        (F.col("data_lines") - F.coalesce("accepted", zero) - F.coalesce("rejected", zero))
        .cast("bigint").alias("dropped"),
        F.coalesce("already_in_silver", zero).cast("bigint").alias("already_in_silver"))


def feed_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Daily reconciliation of the landed feed against what silver accepted and already holds."""
    bronze = parse_feed_lines(read_table(spark, root, FEED_LINES))
    hot = hot_accounts(spark, root)
    classified = classify_feed(conform(bronze), read_table(spark, root, "accounts"), hot)
    return reconcile(bronze, classified, accepted_transactions(spark, root, hot))


# --------------------------------------------------------------------------- incremental merge on Parquet

MERGED_SCHEMA = ("transaction_id string, account_id string, transaction_date date, transaction_type string, "
                 "amount decimal(15,2), channel string, status string, last_batch_id string, key_bucket int")


def key_bucket(buckets: int):
    return F.pmod(F.xxhash64(F.col("transaction_id")), F.lit(buckets)).cast("int")


def create_merge_target(target: DataFrame, path: str, buckets: int = 64) -> None:
    """Write the silver transactions as a merge target partitioned by a hash bucket of the id."""
    (target.select(*TRANSACTION_COLUMNS, F.lit(None).cast("string").alias("last_batch_id"))
     .withColumn("key_bucket", key_bucket(buckets))
     .write.mode("overwrite").partitionBy("key_bucket").parquet(path))


def merge_into(spark: SparkSession, path: str, batch: DataFrame, batch_id: str, buckets: int = 64) -> None:
    """Upsert one batch into the target at ``path`` by transaction_id, rewriting only touched buckets.

    Rows of the batch replace rows with the same id or are inserted; running
    the same batch again leaves the table unchanged.  The touched buckets
    (at most ``buckets`` values) are read with partition pruning, merged,
    checkpointed (they are read from the partitions about to be replaced),
    then swapped in with a dynamic partition overwrite.
    """
    incoming = batch.select(*TRANSACTION_COLUMNS, F.lit(batch_id).cast("string").alias("last_batch_id")) \
        .withColumn("key_bucket", key_bucket(buckets))
    touched = [r[0] for r in incoming.select("key_bucket").distinct().collect()]
    if not touched:
        return
    current = spark.read.schema(MERGED_SCHEMA).parquet(path).where(F.col("key_bucket").isin(touched))
    ids = incoming.select(F.col("transaction_id").alias("__id"))
    merged = current.join(ids, current["transaction_id"] == ids["__id"], "left_anti").unionByName(incoming)
    merged = merged.checkpoint()
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("key_bucket").parquet(path))


def read_merge_target(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MERGED_SCHEMA).parquet(path).select(*TRANSACTION_COLUMNS, "last_batch_id")


def merge_daily_batches(spark: SparkSession, root: str, path: str, buckets: int = 64) -> DataFrame:
    """Create the target from accepted silver transactions, then merge each feed batch in business-date order."""
    hot = hot_accounts(spark, root)
    create_merge_target(accepted_transactions(spark, root, hot), path, buckets)
    updates = write_by_outcome(classified_feed(spark, root, hot), f"{path}_feed_silver") \
        .where(F.col("outcome") == "accepted")
    for batch_id in sorted(r[0] for r in updates.select("batch_id").distinct().collect()):
        merge_into(spark, path, updates.where(F.col("batch_id") == batch_id), batch_id, buckets)
    return read_merge_target(spark, path)
