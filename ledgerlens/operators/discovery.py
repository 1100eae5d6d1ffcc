"""Rules that the data itself shows: which columns refer to which keys, and which columns determine which others."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import combinations, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import stored

LINK_COLUMNS = ["child_table", "child_column", "parent_table", "parent_column", "found_share"]
DEPENDENCY_SCHEMA = ("table_name string, determinant string, dependent string, removed_rows bigint, row_count bigint, "
                     "holds boolean")
TASK_ROWS = 500_000  # rows that a task counts at once


def column_links(tables: dict[str, DataFrame], min_unique: float = 0.9, min_found: float = 0.9) -> DataFrame:
    """Text columns (child) whose values mostly occur in another, nearly unique text column (parent).

    All columns are laid under each other and grouped by value once, so each distinct value travels once with its
    count in every column.  Values held by the same set of columns then become one row, which leaves a table as
    small as the number of such sets; every pair of columns is judged on that.
    """
    columns = [(name, f.name) for name, df in tables.items() for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    cells = None
    for name, df in tables.items():
        own = [F.struct(F.lit(i).alias("at"), F.col(c).alias("value")) for i, (t, c) in enumerate(columns) if t == name]
        if own:
            rows = df.select(F.inline(F.array(*own))).where("value is not null")
            cells = rows if cells is None else cells.union(rows)
    counts = [F.col(f"n{i}") for i in range(len(columns))]
    values = cells.groupBy("value").agg(*[F.count_if(F.col("at") == i).alias(f"n{i}") for i in range(len(columns))])
    holders = F.array_compact(F.array(*[F.when(n > 0, i) for i, n in enumerate(counts)]))
    sets = stored(values.groupBy(holders.alias("holders")).agg(
        F.count("*").alias("distinct"), *[F.sum(n).alias(f"n{i}") for i, n in enumerate(counts)]), "column_sets")

    held = sets.select("holders", "distinct", F.inline(F.array(
        *[F.struct(F.lit(i).alias("child"), n.alias("n")) for i, n in enumerate(counts)]))).where("n > 0")
    totals = held.groupBy("child").agg(F.sum("n").alias("rows"), F.sum("distinct").alias("distinct"))
    parents = totals.where(F.col("distinct") >= min_unique * F.col("rows")).select(F.col("child").alias("parent"))
    found = held.select("child", "n", F.explode("holders").alias("parent")).groupBy("child", "parent").agg(F.sum("n").alias("found"))
    pairs = totals.select("child", "rows", F.explode(F.sequence(F.lit(0), F.lit(len(columns) - 1))).alias("parent"))
    names = F.array(*[F.struct(F.lit(t).alias("table"), F.lit(c).alias("column")) for t, c in columns])
    child, parent = names[F.col("child")], names[F.col("parent")]
    return pairs.where("child <> parent").join(parents, "parent").join(found, ["child", "parent"], "left").select(
        child["table"].alias("child_table"), child["column"].alias("child_column"), parent["table"].alias("parent_table"),
        parent["column"].alias("parent_column"), (F.coalesce("found", F.lit(0)) / F.col("rows")).alias("found_share")
    ).where(F.col("found_share") >= min_found)


class DealtRows(NamedTuple):
    """The rows of a table as ``rows_kept`` counts them; columns go by their place."""

    tasks: DataFrame  # rows packed by task, once for each column whose value there is not frequent
    frequent: DataFrame | None  # row counts by the frequent values alone
    order: list[int]  # columns from many small groups to few large ones; none if all rows are in one task
    passed: set[int]  # columns with frequent values


def _text(field: T.StructField) -> Column:
    """A column as text that is equal for equal values only."""
    column, kind = F.col(f"`{field.name}`"), field.dataType
    if isinstance(kind, (T.ArrayType, T.StructType)):
        return F.to_json(F.struct(column))
    if isinstance(kind, (T.FloatType, T.DoubleType)):
        column = F.when(column == 0, F.lit(0).cast(kind)).otherwise(column)
    if isinstance(kind, T.TimestampType):
        column = F.unix_micros(column)
    return F.hex(column) if isinstance(kind, T.BinaryType) else column.cast("string")


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of one task as numbers, equal for equal values; the frequent values come first and are given as text."""
    full = [b for b in batches if b.num_rows]
    if not full:
        return
    rows = pa.Table.from_batches(full)
    dealt_by, frequent, codes, texts = rows["dealt_by"][0].as_py(), rows["frequent"].to_numpy(), [], []
    for i, column in enumerate(rows.drop_columns(["dealt_by", "frequent"]).columns):
        chunks = column.dictionary_encode(null_encoding="encode").chunks
        code, values = np.concatenate([c.indices.to_numpy() for c in chunks]), chunks[-1].dictionary
        named = np.zeros(len(values), bool)
        named[code[frequent >> i & 1 == 1]] = True
        first = np.argsort(~named, kind="stable")
        place = np.empty(len(values), np.min_scalar_type(len(values)))
        place[first] = np.arange(len(values))
        codes.append(place[code].tobytes())
        texts.append(values.take(pa.array(first[:named.sum()])).to_pylist())
    yield pa.RecordBatch.from_arrays([pa.array([dealt_by], pa.int32()), pa.array([frequent.tobytes()], pa.binary()), pa.array(
        [codes], pa.list_(pa.binary())), pa.array([texts], pa.list_(pa.list_(pa.string())))], ["dealt_by", "frequent", "codes", "texts"])


def deal_rows(df: DataFrame, count: int, task_rows: int = TASK_ROWS) -> DealtRows:
    """Deal the rows of ``df`` out by the values of each column, at most about ``task_rows`` to a task.

    Each column has a shuffle of its own.  One for all copies of the rows has so many parts on large tables that Spark
    gathers what a task sends in memory, and spills it.

    Values are counted by hash.  One whose hash has over a twentieth of ``task_rows`` is frequent, and its rows are not
    dealt out by it.  A table of at most ``task_rows`` rows goes to one task.
    """
    df = df.select(*[_text(field).alias(f"c{i}") for i, field in enumerate(df.schema.fields)])
    names, order, often, dealt = df.columns, [], {}, {}
    if count > task_rows:
        hashed = [F.pmod(F.xxhash64(c), F.lit(64 * math.ceil(20 * count / task_rows))) for c in names]
        many = F.col("n") > task_rows / 20
        columns = df.select(F.posexplode(F.array(*hashed)).alias("at", "hash")).groupBy("at", "hash").agg(F.count("*").alias("n")).groupBy(
            "at").agg(F.sum(F.col("n").cast("double") ** 2).alias("size"), F.collect_list(F.when(many, F.col("hash"))).alias("often"),
                      F.sum(F.when(many, 0).otherwise(F.col("n"))).alias("rows")).orderBy("size", "at").collect()
        order, dealt = [r["at"] for r in columns], {r["at"]: r["rows"] for r in columns if r["rows"]}
        often = {r["at"]: hashed[r["at"]].isin(r["often"]) for r in columns if r["often"]}
    marked = df.withColumn("frequent", reduce(Column.bitwiseOR, [F.when(x, F.lit(1 << i)).otherwise(0) for i, x in often.items()],
                                              F.lit(0)).cast("long"))
    marked = stored(marked, "marked_rows") if order else marked
    is_often = [F.col("frequent").bitwiseAND(F.lit(1 << i)) != 0 for i in range(len(names))]
    parts = {i: marked.where(~is_often[i]).repartition(math.ceil(2 * rows / task_rows), names[i]) for i, rows in dealt.items()}
    whole = {-1: (marked.limit(0) if order else marked).repartition(1)}
    tasks = reduce(DataFrame.union, [part.select(F.lit(i).alias("dealt_by"), "frequent", *names).mapInArrow(
        _packed, "dealt_by int, frequent binary, codes array<binary>, texts array<array<string>>")
        for i, part in (parts or whole).items()])
    counts = marked.where("frequent <> 0").groupBy("frequent", *[F.when(is_often[i], F.col(names[i])).alias(names[i]) for i in often]).agg(
        F.count("*").alias("n")) if often else None
    return DealtRows(stored(tasks, "dealt_rows"), stored(counts, "frequent_values") if often else None, order, set(often))


def _combined(key: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, int]:
    """One number per row for two, and the divisor that gives back a number for the first."""
    size = int(code.max()) + 1
    if int(key.max()) >= 2 ** 62 // size:
        key = np.unique(key, return_inverse=True)[1]
    return key * size + code, size


def _most_frequent(own: np.ndarray, dependent: np.ndarray, with_rows: bool) -> tuple[np.ndarray, np.ndarray | None]:
    """For each value of ``own`` the count of its most frequent ``dependent`` and, if asked for, one of its rows."""
    key, size = _combined(own, dependent)
    order = np.argsort(key) if with_rows else None
    key = key[order] if with_rows else np.sort(key)
    pairs = np.flatnonzero(np.diff(key, prepend=-1))
    groups = np.flatnonzero(np.diff(key[pairs] // size, prepend=-1))
    return np.maximum.reduceat(np.diff(pairs, append=len(key)), groups), order[pairs[groups]] if with_rows else None


def _kept_in_tasks(work: dict[int, list[tuple]]) -> Callable:
    """A function that counts the rows each rule keeps among packed rows; see ``rows_kept``."""
    def result(rules: list, task: int | None, counts: Sequence[int], values: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(rules, pa.int32()), pa.array([task] * len(rules), pa.int32()),
                                           pa.array(counts, pa.int64()), values], ["rule", "task", "kept", "own"])

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = Counter()
        for dealt_by, frequent, packed, texts in (row for b in batches for row in zip(*b.columns)):
            frequent = np.frombuffer(frequent.as_buffer(), np.int64)
            codes = [np.frombuffer(c.as_buffer(), f"u{c.as_buffer().size // len(frequent)}").astype(np.int64) for c in packed.values]
            for (passed, own), same in groupby(sorted(work.get(dealt_by.as_py(), [])), key=lambda rule: rule[:2]):
                chosen = frequent & passed == passed
                if not chosen.any():
                    continue
                part = [c[chosen] for c in codes] if passed else codes
                key = reduce(lambda key, i: _combined(key, part[i])[0], own[1:], part[own[0]])
                for _, _, dependent, rule in same:
                    counts, at = _most_frequent(key, part[dependent], dealt_by.as_py() == dependent)
                    if at is None:
                        sums[rule] += int(counts.sum())
                        continue
                    values = pa.concat_arrays([texts.values[i].values.take(pa.array(part[i][at])) for i in own])
                    by_row = np.arange(len(values)).reshape(len(own), -1).T.ravel()
                    yield result([rule] * len(at), None, counts, pa.ListArray.from_arrays(
                        pa.array(np.arange(0, len(values) + 1, len(own)), pa.int32()), values.take(pa.array(by_row))))
        yield result(list(sums), TaskContext.get().partitionId(), list(sums.values()), pa.nulls(len(sums), pa.list_(pa.string())))
    return kept


def rows_kept(dealt: DealtRows, rules: list[tuple[frozenset, int]]) -> list[int]:
    """For each rule (determinant columns, dependent column) the most rows that can stay if it is to hold.

    Of rows equal in the determinant, those with the most frequent dependent stay.  A task counts the rules with the
    column that its rows were dealt by in the determinant, as it has all rows of each group.  Rows with a frequent value
    there are counted where the rule's next column dealt them, at last the dependent: then each task gives its highest
    count per group.  Rows frequent in all columns of a rule are counted by their few values.
    """
    work, grouped = defaultdict(list), []
    for rule, (own, dependent) in enumerate(rules):
        passed, own = 0, tuple(sorted(own))
        for i in [*[i for i in dealt.order if i in own], dependent] if dealt.order else [-1]:
            work[i].append((passed, own, dependent, rule))
            if i not in dealt.passed:
                break
            passed |= 1 << i
        else:
            grouped.append(F.struct(F.lit(rule).alias("rule"), F.lit(passed).cast("long").alias("span"),
                                    F.array(*[f"c{i}" for i in own]).alias("own"), F.col(f"c{dependent}").alias("dependent")))
    kept = dealt.tasks.mapInArrow(_kept_in_tasks(dict(work)), "rule int, task int, kept long, own array<string>")
    if grouped:
        pairs = dealt.frequent.select("frequent", "n", F.inline(F.array(*grouped))).where(
            F.col("frequent").bitwiseAND(F.col("span")) == F.col("span")).groupBy("rule", "own", "dependent").agg(F.sum("n").alias("kept"))
        kept = kept.unionByName(pairs.select("rule", F.lit(None).cast("int").alias("task"), "kept", "own"))
    found = dict(kept.groupBy("rule", "task", "own").agg(F.max("kept").alias("kept")).groupBy("rule").agg(F.sum("kept")).collect())
    return [found[rule] for rule in range(len(rules))]


def dependencies(df: DataFrame, max_share: float = 0.05, task_rows: int = TASK_ROWS) -> list[tuple]:
    """(determinant, dependent, removed_rows, row_count, holds) for the columns of a table.

    All single-column determinants are given.  Larger ones are searched level by level, and only where no part of
    them determines the column already: those that hold are given.  A further column with d values keeps at most d
    times as many rows, so many larger ones are ruled out without a count.  Only one number for each rule comes back.
    """
    columns, count = df.columns, df.count()
    most, found, holding = max_share * count, [], {c: [] for c in range(len(columns))}
    dealt = deal_rows(df, count, task_rows) if count and len(columns) > 1 else None
    kept: dict[tuple[frozenset, int], int] = {}  # at most
    for size in range(1, len(columns)):
        rules = [(frozenset(own), c) for c in holding for own in combinations([x for x in holding if x != c], size)
                 if not any(smaller <= set(own) for smaller in holding[c])]
        if size > 1:
            kept.update({(own, c): min(kept[own - {x}, c] * values[x] for x in own) for own, c in rules})
            rules = [rule for rule in rules if count - kept[rule] <= most]
        if rules:
            kept.update(zip(rules, rows_kept(dealt, rules) if count else [0] * len(rules)))
        if size == 1:
            values = {x: min(kept[frozenset([x]), c] for c in holding if c != x) for x in holding}
        for own, c in rules:
            removed = count - kept[own, c]
            if removed <= most:
                holding[c].append(own)
            if removed <= most or size == 1:
                found.append((",".join(sorted(columns[x] for x in own)), columns[c], removed, count, removed <= most))
    return found
