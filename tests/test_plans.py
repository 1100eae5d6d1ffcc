"""Physical plans: no Python in the data path, no cartesian products, pruned and pushed-down scans."""

from __future__ import annotations

import pytest

from ledgerlens.plans import feed, profiling as prof, quality as qual, warehouse as wh


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [prof.raw_data_profile, prof.column_frequencies, qual.violation_report, qual.transactions_without_account,
        wh.enriched_transactions, wh.running_balance, wh.top_customers, wh.branch_portfolio,
        feed.conform_types, feed.transactions_upsert, feed.csv_scan, prof.approx_monthly_active_accounts]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_cartesian_product(spark, sf001, job):
    text = plan_of(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct"):
        assert bad not in text, bad


def test_projection_reads_only_named_columns(spark, sf001):
    text = plan_of(prof.project_columns(spark, sf001))
    assert "ReadSchema: struct<loan_id:string,principal_amount:decimal(15,2),interest_rate:decimal(5,2)," \
           "tenure_months:int>" in text


def test_state_filter_is_pushed_to_the_scan(spark, sf001):
    text = plan_of(qual.branches_in_state(spark, sf001))
    assert "PushedFilters: [IsNotNull(state), EqualTo(state,Maharashtra)]" in text


def test_raw_profile_reads_each_table_in_full_once(spark, sf001):
    """Wide measures share one scan per table; key and link checks read a single column."""
    import re
    text = plan_of(prof.raw_data_profile(spark, sf001))
    wide = {}
    for cols, location in re.findall(r"FileScan parquet \[([^\]]*)\].*?Location: [^\[]*\[([^\]]*)\]", text):
        if "," in cols:
            table = location.rsplit("/", 1)[-1]
            wide[table] = wide.get(table, 0) + 1
    assert wide == {f"{t}.parquet": 1 for t in ("branches", "customers", "accounts", "loans", "bank_transactions")}


def test_hot_account_is_salted_in_the_enrichment_join(spark, sf001):
    """The settlement account holds about a tenth of all transactions, so the account joins salt it."""
    from ledgerlens.plans.layers import hot_accounts
    assert hot_accounts(spark, sf001), "the data has a hot account"
    text = plan_of(wh.enriched_transactions(spark, sf001))
    assert "xxhash64" in text and "Generate" in text


def test_enrichment_reads_accounts_once_for_the_transactions(spark, sf001):
    """Existence and attributes of an account come from one join; the accounts are scanned for nothing else."""
    import re
    text = plan_of(wh.enriched_transactions(spark, sf001))
    assert len(re.findall(r"FileScan parquet .*?/accounts\.parquet", text)) == 1
