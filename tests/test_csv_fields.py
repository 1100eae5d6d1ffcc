"""The quote-aware CSV split agrees with a plain-Python splitter on generated lines."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.functions.columns import csv_fields
import plain_rules as ref

# Lines over a small alphabet rich in separators and quotes; quotes are kept balanced.
PIECES = st.lists(st.sampled_from(["a", "b", "1", ",", " ", '"', "é", "-"]), max_size=25).map("".join)
LINES = st.lists(PIECES, min_size=1, max_size=60).map(lambda xs: [x for x in xs if x.count('"') % 2 == 0])


@settings(max_examples=15, deadline=None)
@given(LINES)
def test_split_matches_reference(spark, lines):
    if not lines:
        return
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r["i"]: list(r["f"]) for r in df.select("i", csv_fields(F.col("line")).alias("f")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == ref.split_csv(line), line
