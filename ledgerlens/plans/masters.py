"""Silver layer of the master data: branches, customers, accounts and loans.

A row is rejected with every reason that applies; of the others one per id is
kept, and an account or loan stays only if its customer is in silver too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import flags, too_long
from ..model import TABLE_SPECS, TableSpec
from ..operators.skew import hot_keys, hot_share
from ..session import work_dir
from ..sources.tables import read_table
from .layers import classify, write_by_outcome
from .rules import RULES

MASTERS = ("branches", "customers", "accounts", "loans")  # customers before what belongs to them
MASTER_COLUMNS = list(dict.fromkeys(c for name in MASTERS for c in TABLE_SPECS[name].columns))


def _checked(table: DataFrame, spec: TableSpec) -> DataFrame:
    """The table's columns and the ``reasons`` that a row's own values give to reject it."""
    rules = [(r.name, r.condition()) for r in RULES if r.table == spec.name and r.name != "city_state_mismatch"]
    links = [("null_customer", F.col(c).isNull()) for c in spec.required]
    return table.select(*spec.columns).withColumn("reasons", flags(
        ("null_id", F.col(spec.key).isNull()), ("too_long", too_long(spec.lengths)), *links, *rules))


def check_balance(checked: DataFrame, classified: DataFrame, key: str) -> None:
    """Raise an error unless accepted, rejected and dropped rows add up to the input."""
    valid = F.size("reasons") == 0
    rows, dropped = checked.groupBy(key).agg(F.count("*").alias("n"), F.count_if(valid).alias("valid")).agg(
        F.sum("n"), F.sum(F.greatest(F.col("valid") - 1, F.lit(0)))).first()
    written = classified.count()
    if written + (dropped or 0) != (rows or 0):
        raise RuntimeError(f"{rows} rows came in, but {written} were written and {dropped} dropped")


def silver_masters(spark: SparkSession, root: str) -> DataFrame:
    """Clean the four master tables; write each to silver and quarantine; return all rows with their outcome."""
    base, out = work_dir(spark, "silver_masters"), {}
    for name in MASTERS:
        spec = TABLE_SPECS[name]
        checked = _checked(read_table(spark, root, name), spec)
        parents, hot = None, None
        if spec.required:
            parents = out["customers"].where("outcome = 'accepted'")
            hot = hot_keys(checked.select("customer_id"), "customer_id", hot_share(spark))
        classified = classify(checked, spec.key, [c for c in spec.columns if c != spec.key], parents, spec.columns, hot,
                              link="customer_id", orphan="orphan_customer")
        out[name] = write_by_outcome(classified, f"{base}/{name}")
        check_balance(checked, out[name], spec.key)
    tagged = [df.withColumn("table_name", F.lit(name)) for name, df in out.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged).select(
        "table_name", *MASTER_COLUMNS, "outcome", "reasons")


def _masters_sql() -> str:
    steps, parts = [], []
    for name in MASTERS:
        spec = TABLE_SPECS[name]
        tests = {"null_id": f"{spec.key} IS NULL",
                 "too_long": " OR ".join(f"coalesce(length({c}) > {n}, false)" for c, n in spec.lengths.items()),
                 **{"null_customer": f"{c} IS NULL" for c in spec.required},
                 **{r.name: r.predicate for r in RULES if r.table == name and r.name != "city_state_mismatch"}}
        cases = ", ".join(f"CASE WHEN {test} THEN '{reason}' END" for reason, test in tests.items())
        order = ", ".join(f"{c} NULLS FIRST" for c in spec.columns if c != spec.key)
        orphan = "customer_id NOT IN (SELECT customer_id FROM customers_kept)" if spec.required else "false"
        steps.append(f"""{name}_checked AS (
  SELECT *, list_sort(list_filter([{cases}], lambda x: x IS NOT NULL)) AS reasons FROM {spec.file}),
{name}_kept AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY {spec.key} ORDER BY {order}) AS rn
  FROM {name}_checked WHERE len(reasons) = 0) WHERE rn = 1)""")
        columns = ", ".join(c if c in spec.columns else f"NULL AS {c}" for c in MASTER_COLUMNS)
        parts.append(f"""SELECT '{name}' AS table_name, {columns},
  CASE WHEN {orphan} THEN 'rejected' ELSE 'accepted' END AS outcome,
  CASE WHEN {orphan} THEN ['orphan_customer'] ELSE reasons END AS reasons FROM {name}_kept
UNION ALL SELECT '{name}', {columns}, 'rejected', reasons FROM {name}_checked WHERE len(reasons) > 0""")
    return f"WITH {', '.join(steps)} {' UNION ALL '.join(parts)}"


CLASSIFIED_MASTERS_SQL = _masters_sql()
