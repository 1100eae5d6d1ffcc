"""Links and rules learnt from the five tables, to compare with the declared ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..model import CITY_STATE, TABLE_NAMES, TABLE_SPECS
from ..operators.discovery import DEPENDENCY_SCHEMA, column_links, dependencies
from ..sources.tables import read_declared


def discovered_links(spark: SparkSession, root: str, min_unique: float = 0.9, min_found: float = 0.9) -> DataFrame:
    """Text columns that refer to another text column by their values alone, declared or not.

    A parent has at least ``min_unique`` times as many distinct values as rows; a child finds at least
    ``min_found`` of its rows there.
    """
    return column_links({name: read_declared(spark, root, name) for name in TABLE_NAMES}, min_unique, min_found)


def column_dependencies(spark: SparkSession, root: str, max_share: float = 0.05) -> DataFrame:
    """Which columns determine which others, allowing for ``max_share`` of a table's rows to break the rule."""
    rows = [(name, *rule) for name in TABLE_NAMES for rule in dependencies(read_declared(spark, root, name), max_share)]
    return spark.createDataFrame(rows, DEPENDENCY_SCHEMA)


def learnt_city_states(spark: SparkSession, root: str) -> DataFrame:
    """For each city of the branches the state that most of them name, beside the one in the fixed lookup.

    ``share`` is how many of the city's branches with a state agree; of equally frequent states the first by name is taken.
    """
    counts = read_declared(spark, root, "branches").where("city is not null and state is not null").groupBy("city", "state").count()
    best = Window.partitionBy("city")
    lookup = F.create_map(*[F.lit(x) for pair in CITY_STATE.items() for x in pair])
    return counts.withColumn("branches", F.sum("count").over(best)).withColumn(
        "place", F.row_number().over(best.orderBy(F.desc("count"), "state"))).where("place = 1").select(
        "city", F.col("state").alias("learnt_state"), (F.col("count") / F.col("branches")).alias("share"), "branches",
        lookup[F.col("city")].alias("lookup_state"))


def _links_sql(min_unique: float = 0.9, min_found: float = 0.9) -> str:
    columns = [(name, spec.file, f.name) for name, spec in TABLE_SPECS.items() for f in spec.schema.fields
               if f.dataType.typeName() == "string"]
    cells = " UNION ALL ".join(f"SELECT '{t}' AS t, '{c}' AS c, {c} AS v FROM {file} WHERE {c} IS NOT NULL" for t, file, c in columns)
    return f"""
WITH cells AS ({cells}),
counts AS (SELECT t, c, v, count(*) AS n FROM cells GROUP BY ALL),
totals AS (SELECT t, c, sum(n) AS n, count(*) AS distinct_values FROM counts GROUP BY ALL),
found AS (
  SELECT a.t AS child_table, a.c AS child_column, b.t AS parent_table, b.c AS parent_column, sum(a.n) AS n
  FROM counts a JOIN counts b ON a.v = b.v AND (a.t, a.c) <> (b.t, b.c) GROUP BY ALL)
SELECT child_table, child_column, parent_table, parent_column, f.n::DOUBLE / child.n AS found_share
FROM found f JOIN totals child ON (child.t, child.c) = (child_table, child_column)
JOIN totals parent ON (parent.t, parent.c) = (parent_table, parent_column)
WHERE parent.distinct_values >= {min_unique} * parent.n AND f.n::DOUBLE / child.n >= {min_found}
"""


VALUE_LINKS_SQL = _links_sql()

CITY_STATES_SQL = f"""
WITH counts AS (SELECT city, state, count(*) AS n FROM branches WHERE city IS NOT NULL AND state IS NOT NULL GROUP BY ALL)
SELECT city, first(state ORDER BY n DESC, state) AS learnt_state, max(n)::DOUBLE / sum(n) AS share, sum(n)::BIGINT AS branches,
       map({list(CITY_STATE)}, {list(CITY_STATE.values())})[city] AS lookup_state
FROM counts GROUP BY city
"""
