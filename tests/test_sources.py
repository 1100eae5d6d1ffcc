"""Raw readers: CSV with inferred or declared types, declared-column Parquet reads."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from ledgerlens.model import BRANCHES, TABLE_SPECS
from ledgerlens.plans.extracts import load_extracts
from ledgerlens.sources.tables import read_csv, read_declared, read_table


def write_text(path, text):
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_csv_inference_and_empty_fields(spark, tmp_path):
    # Made-up branch extract with an empty field and a lower-case state.
    path = write_text(tmp_path / "branches.csv",
                      "branch_id,branch_name,city,state,opened\n"
                      "BR0001,Main,Pune,Maharashtra,2020-01-02\n"
                      "BR0002,,Pune,maharashtra,2021-03-04\n")
    df = read_csv(spark, path)
    assert df.schema["opened"].dataType == T.DateType()
    rows = df.collect()
    assert rows[1]["branch_name"] is None and rows[1]["state"] == "maharashtra"


def test_csv_with_declared_schema_rejects_reordered_header(spark, tmp_path):
    # Made-up extract whose header swaps two declared columns.
    path = write_text(tmp_path / "branches.csv",
                      "branch_id,city,branch_name,state\nBR0001,Pune,Main,Maharashtra\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|header"):
        read_csv(spark, path, BRANCHES.schema).collect()
    good = write_text(tmp_path / "ok.csv", "branch_id,branch_name,city,state\nBR0001,Main,Pune,Maharashtra\n")
    assert read_csv(spark, good, BRANCHES.schema).first()["city"] == "Pune"


def test_csv_parquet_round_trip_keeps_values(spark, sf001, tmp_path):
    branches = read_declared(spark, sf001, "branches")
    out = str(tmp_path / "csv")
    # Spark's CSV writer trims spaces unless told not to; padded values must survive.
    (branches.write.option("header", True).option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(out))
    back = read_csv(spark, out, BRANCHES.schema)
    # CSV cannot tell an empty string from NULL; compare with empty strings as NULL.
    want = sorted((tuple(v if v != "" else None for v in r) for r in branches.collect()), key=str)
    assert sorted(map(tuple, back.collect()), key=str) == want


def test_jobs_give_the_same_from_csv_extracts(spark, sf001, tmp_path):
    from ledgerlens.plans import profiling, quality
    for name, spec in TABLE_SPECS.items():
        table = spark.read.parquet(f"{sf001}/{spec.file}.parquet")
        table.select(*reversed(table.columns)).write.option("header", True).option("escape", '"').option(
            "ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(str(tmp_path / f"{spec.name}.csv"))
    for job in (profiling.column_frequencies, profiling.transaction_date_range, quality.violation_report,
                quality.transactions_without_account):
        parquet, csv = (sorted(map(str, job(spark, str(root)).collect())) for root in (sf001, tmp_path))
        assert csv == parquet, job.__name__


def test_extracts_load_with_every_value_unchanged(spark, tmp_path):
    # Made-up branches: columns in another order, an extra one, and values that need quotes.
    names = [' Main "A", east ', "two\nlines", "नागपुर", "back\\slash", "", None]
    source, target = tmp_path / "csv", str(tmp_path / "loaded")
    source.mkdir()
    for name, spec in TABLE_SPECS.items():
        (source / f"{name}.csv").write_text(",".join(spec.columns) + "\n")
    rows = [f'"{(n or "").replace(chr(34), chr(34) * 2)}",x,BR{i},,' for i, n in enumerate(names)]
    (source / "branches.csv").write_text("\n".join(["branch_name,extra,branch_id,state,city", *rows]) + "\n")
    found = {(r["table_name"], r["column_name"]): r for r in load_extracts(spark, str(source), target).collect()}
    loaded = {r["branch_id"]: r["branch_name"] for r in read_table(spark, target, "branches").collect()}
    assert loaded == {f"BR{i}": n or None for i, n in enumerate(names)}
    assert found["branches", "branch_name"]["null_count"] == 2 and found["branches", "city"]["null_count"] == len(names)
    assert found["transactions", "amount"]["row_count"] == 0 and found["transactions", "amount"]["min_value"] is None
