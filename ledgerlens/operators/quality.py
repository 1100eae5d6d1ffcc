"""Data-quality operators: rules, broken links, key and constraint checks.

Rules are plain column predicates.  A NULL makes a comparison unknown, so a
row with a NULL checked value passes a range rule; only an explicit NULL test
flags it.  Link checks are anti joins: a NULL child key matches nothing, so it
is reported as broken, and repeated parent keys match like single ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .profiling import union_all
from .skew import salted_join

MOST_SENT = 200_000  # parent keys that a task may hold at once


@dataclass(frozen=True)
class Rule:
    """A validity rule: rows where ``predicate`` is true are violations."""
    name: str
    table: str
    column: str           # the checked column, reported as text
    predicate: str        # SQL predicate over the table's columns

    def condition(self) -> Column:
        return F.expr(self.predicate)


def violations(df: DataFrame, rule: Rule) -> DataFrame:
    """Whole rows that break the rule; NULL checked values pass unless the rule tests for NULL."""
    return df.where(rule.condition())


def with_lookup(df: DataFrame, key: str, mapping: dict[str, str], out: str) -> DataFrame:
    """All rows plus ``out``, looked up in a constant map by exact key; NULL when absent.

    The map is a literal folded into the plan, so there is no join.
    """
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return df.withColumn(out, F.try_element_at(lookup, F.col(key)))


def mapping_violations(df: DataFrame, key: str, value: str, mapping: dict[str, str],
                       out: str) -> DataFrame:
    """Rows whose ``value`` differs from the looked-up value; an unlisted key or NULL value never counts."""
    return with_lookup(df, key, mapping, out).where(F.col(value) != F.col(out))


def orphans(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose key is NULL or equals no parent key, with the child's columns in order.

    The parent is reduced to its key column.  Spark would send millions of keys
    to every task, since it guesses their size from compressed files; above
    ``MOST_SENT`` rows both sides are therefore dealt out by key, where
    adaptive execution splits a hot child key.
    """
    pk = parent.select(F.col(parent_key or key).alias("__parent_key"))
    if pk.count() > MOST_SENT:
        pk = pk.hint("shuffle_hash")
    return child.join(pk, child[key] == pk["__parent_key"], "left_anti")


def link_flag(df: DataFrame, key: str, parent: DataFrame, parent_key: str, flag: str,
              hot: dict | None = None) -> DataFrame:
    """Add boolean ``flag``: the key equals some parent key exactly.

    One left join against the distinct parent keys.  That key set comes out
    of an aggregate already partitioned by the key, so a hot child key is
    split explicitly: pass it in ``hot`` (see ``skew.hot_keys``).
    """
    keys = parent.select(F.col(parent_key).alias("__pk")).where(F.col("__pk").isNotNull()).distinct() \
        .withColumn(flag, F.lit(True))
    return salted_join(df, keys, key, "__pk", "left", hot).drop("__pk") \
        .withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values that are NULL or held by more than one row, with their row counts."""
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    return counted.where(null_key | (F.col("row_count") > 1))


def required_violations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with a NULL in any required column (empty strings are not NULL)."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return df.where(cond)


def length_violations(df: DataFrame, table_name: str, record_id: str, lengths: dict[str, int]) -> DataFrame:
    """One row per (row, column) whose text is longer than its limit in characters."""
    checks = F.array(*[
        F.when(F.char_length(F.col(c)) > n,
               F.struct(F.lit(c).alias("column_name"),
                        F.char_length(F.col(c)).cast("int").alias("value_length"),
                        F.lit(n).cast("int").alias("max_length")))
        for c, n in lengths.items()
    ])
    any_long = F.lit(False)
    for c, n in lengths.items():
        any_long = any_long | F.coalesce(F.char_length(F.col(c)) > n, F.lit(False))
    # Only offending rows are expanded into one row per long column.
    hits = df.where(any_long).select(F.col(record_id).cast("string").alias("record_id"),
                                     F.explode(checks).alias("v")).where(F.col("v").isNotNull())
    return hits.select(F.lit(table_name).alias("table_name"), "record_id",
                       "v.column_name", "v.value_length", "v.max_length")


def violation_samples(df: DataFrame, rules: list[Rule], n: int = 20) -> DataFrame:
    """Counts and first ``n`` offending rows of several rules on one table.

    Two passes over the table whatever the number of rules: one aggregate
    counts every rule (map-side combined), and one pass tags each row with
    the rules it breaks and ranks within each rule by every column in stored
    order (NULLs first).  The rank filter lets Spark keep only ``n`` rows per
    rule in each task before the shuffle, so a rule broken by a billion rows
    still moves ``n`` rows per task.  A rule without violations gives one row
    with NULL rank, id and value.
    """
    first_col = df.columns[0]
    counts = df.agg(*[F.count_if(r.condition()).alias(f"c{i}") for i, r in enumerate(rules)])
    counts = counts.select(F.explode(F.array(*[
        F.struct(F.lit(r.name).alias("rule"), F.col(f"c{i}").cast("bigint").alias("violation_count"))
        for i, r in enumerate(rules)])).alias("r")).select("r.*")
    broken = F.lit(False)
    for r in rules:
        broken = broken | F.coalesce(r.condition(), F.lit(False))
    tagged = df.where(broken).select(
        F.explode(F.array(*[
            F.when(F.coalesce(r.condition(), F.lit(False)),
                   F.struct(F.lit(r.name).alias("rule"), F.col(r.column).cast("string").alias("checked_value")))
            for r in rules])).alias("__hit"),
        *df.columns).where(F.col("__hit").isNotNull())
    order = [F.col(c).asc_nulls_first() for c in df.columns]
    w = Window.partitionBy(F.col("__hit.rule")).orderBy(*order)
    ranked = (tagged.withColumn("row_rank", F.row_number().over(w).cast("int"))
              .where(F.col("row_rank") <= n)
              .select(F.col("__hit.rule").alias("__rule"), "row_rank",
                      F.col(first_col).cast("string").alias("record_id"), F.col("__hit.checked_value")
                      .alias("checked_value")))
    return counts.join(ranked, counts["rule"] == ranked["__rule"], "left").select(
        "rule", "violation_count", "row_rank", "record_id", "checked_value")


def violation_report(tables: dict[str, DataFrame], rules: list[Rule], n: int = 20) -> DataFrame:
    """Counts and samples of every rule, grouped so each table is read twice in total."""
    by_table: dict[str, list[Rule]] = {}
    for r in rules:
        by_table.setdefault(r.table, []).append(r)
    return union_all([violation_samples(tables[t], rs, n) for t, rs in by_table.items()])
