"""Every job that has reference SQL matches DuckDB running that SQL over the same Parquet tables."""

from __future__ import annotations

from functools import partial

import pytest

from ledgerlens.plans import activity, discovery, feed, layers, masters, payments, profiling as prof, quality as qual, warehouse as wh
from oracle import duck, rows_of_spark, rows_of_sql, same_rows

# (job, reference SQL, whether row order is part of the result)
CASES = {
    "branches_by_state": (prof.branches_by_state, prof.BRANCHES_PER_STATE_SQL, True),
    "branches_by_city": (prof.branches_by_city, prof.BRANCHES_PER_CITY_SQL, True),
    "customers_by_gender": (prof.customers_by_gender, prof.CUSTOMERS_PER_GENDER_SQL, False),
    "customers_by_age": (prof.customers_by_age, prof.CUSTOMERS_PER_AGE_SQL, True),
    "accounts_by_type": (prof.accounts_by_type, prof.ACCOUNTS_PER_TYPE_SQL, False),
    "accounts_by_status": (prof.accounts_by_status, prof.ACCOUNTS_PER_STATUS_SQL, False),
    "loans_by_type": (prof.loans_by_type, prof.LOANS_PER_TYPE_SQL, False),
    "loans_by_status": (prof.loans_by_status, prof.LOANS_PER_STATUS_SQL, False),
    "transactions_by_type": (prof.transactions_by_type, prof.TRANSACTIONS_PER_TYPE_SQL, False),
    "transactions_by_channel": (prof.transactions_by_channel, prof.TRANSACTIONS_PER_CHANNEL_SQL, False),
    "transactions_by_status": (prof.transactions_by_status, prof.TRANSACTIONS_PER_STATUS_SQL, False),
    "column_frequencies": (prof.column_frequencies, prof.COLUMN_VALUE_FREQUENCIES_SQL, False),
    "sample_rows": (prof.sample_rows, prof.SAMPLE_TRANSACTIONS_SQL, True),
    "project_columns": (prof.project_columns, prof.LOAN_MEASURE_COLUMNS_SQL, False),
    "transaction_date_range": (prof.transaction_date_range, prof.TRANSACTION_DATE_RANGE_SQL, False),
    "balance_summary": (prof.balance_summary, prof.OPENING_BALANCE_SUMMARY_SQL, False),
    "loan_summary": (prof.loan_summary, prof.LOAN_MEASURES_SUMMARY_SQL, False),
    "amount_summary": (prof.amount_summary, prof.TRANSACTION_AMOUNT_SUMMARY_SQL, False),
    "monthly_active_accounts": (prof.monthly_active_accounts, prof.MONTHLY_ACTIVE_ACCOUNTS_SQL, False),
    "daily_channel_totals": (prof.daily_channel_totals, prof.DAILY_CHANNEL_TOTALS_SQL, False),
    "raw_data_profile": (prof.raw_data_profile, prof.RAW_PROFILE_METRICS_SQL, False),
    "top_accounts_by_volume": (prof.top_accounts_by_volume, prof.TOP_ACCOUNTS_BY_VOLUME_SQL, True),
    "invalid_customer_age": (qual.invalid_customer_age, qual.INVALID_CUSTOMER_AGE_SQL, False),
    "negative_opening_balance": (qual.negative_opening_balance, qual.NEGATIVE_OPENING_BALANCE_SQL, False),
    "invalid_loan_principal": (qual.invalid_loan_principal, qual.INVALID_LOAN_PRINCIPAL_SQL, False),
    "invalid_interest_rate": (qual.invalid_interest_rate, qual.INVALID_INTEREST_RATE_SQL, False),
    "invalid_loan_tenure": (qual.invalid_loan_tenure, qual.INVALID_LOAN_TENURE_SQL, False),
    "invalid_transaction_amount": (qual.invalid_transaction_amount, qual.INVALID_TRANSACTION_AMOUNT_SQL, False),
    "missing_transaction_date": (qual.missing_transaction_date, qual.MISSING_TRANSACTION_DATE_SQL, False),
    "expected_state_lookup": (qual.expected_state_lookup, qual.BRANCH_EXPECTED_STATE_SQL, False),
    "city_state_mismatch": (qual.city_state_mismatch, qual.BRANCH_STATE_MISMATCH_SQL, False),
    "branches_in_state": (qual.branches_in_state, qual.BRANCHES_IN_MAHARASHTRA_SQL, False),
    "transactions_without_account": (qual.transactions_without_account, qual.TRANSACTIONS_WITHOUT_ACCOUNT_SQL, False),
    "accounts_without_customer": (qual.accounts_without_customer, qual.ACCOUNTS_WITHOUT_CUSTOMER_SQL, False),
    "accounts_without_branch": (qual.accounts_without_branch, qual.ACCOUNTS_WITHOUT_BRANCH_SQL, False),
    "customers_without_branch": (qual.customers_without_branch, qual.CUSTOMERS_WITHOUT_BRANCH_SQL, False),
    "loans_without_customer": (qual.loans_without_customer, qual.LOANS_WITHOUT_CUSTOMER_SQL, False),
    "foreign_key_report": (qual.foreign_key_report, qual.DECLARED_FOREIGN_KEY_ORPHANS_SQL, True),
    "primary_key_violations": (qual.primary_key_violations, qual.PRIMARY_KEY_VIOLATIONS_SQL, False),
    "not_null_violations": (qual.not_null_violations, qual.NOT_NULL_VIOLATIONS_SQL, False),
    "length_violations": (qual.length_violations, qual.LENGTH_VIOLATIONS_SQL, False),
    "violation_report": (qual.violation_report, qual.VIOLATION_REPORT_SQL, False),
    "silver_clean": (layers.silver_clean, layers.CLASSIFIED_TRANSACTIONS_SQL, False),
    "dim_branch": (wh.dim_branch, wh.CURRENT_BRANCHES_SQL, False),
    "dim_customer": (wh.dim_customer, wh.CURRENT_CUSTOMERS_SQL, False),
    "dim_account": (wh.dim_account, wh.CURRENT_ACCOUNTS_SQL, False),
    "dim_date": (wh.dim_date, wh.CALENDAR_SQL, False),
    "fact_loans": (wh.fact_loans, wh.FACT_LOANS_SQL, False),
    "fact_transactions": (wh.fact_transactions, wh.FACT_TRANSACTIONS_SQL, False),
    "enriched_transactions": (wh.enriched_transactions, wh.ENRICHED_TRANSACTIONS_SQL, False),
    "gold_branch_monthly": (wh.gold_branch_monthly, wh.BRANCH_MONTHLY_SQL, False),
    "branch_monthly_growth": (wh.branch_monthly_growth, wh.BRANCH_MONTHLY_GROWTH_SQL, False),
    "running_balance": (wh.running_balance, wh.RUNNING_BALANCE_SQL, False),
    "account_daily_balance": (wh.account_daily_balance, wh.ACCOUNT_DAILY_BALANCE_SQL, False),
    "top_customers": (wh.top_customers, wh.TOP_CUSTOMERS_SQL, False),
    "branch_path_disagreement": (wh.branch_path_disagreement, wh.BRANCH_PATH_DISAGREEMENT_SQL, False),
    "accounts_without_transactions": (wh.accounts_without_transactions, wh.ACCOUNTS_WITHOUT_TRANSACTIONS_SQL, False),
    "customer_holdings": (wh.customer_holdings, wh.CUSTOMER_HOLDINGS_SQL, False),
    "branch_portfolio": (wh.branch_portfolio, wh.BRANCH_PORTFOLIO_SQL, False),
    "loan_portfolio_summary": (wh.loan_portfolio_summary, wh.LOAN_PORTFOLIO_SQL, False),
    "loan_principal_per_customer": (wh.loan_principal_per_customer, wh.LOAN_PRINCIPAL_PER_CUSTOMER_SQL, False),
    "suspected_duplicate_transactions": (wh.suspected_duplicate_transactions, wh.SUSPECTED_DUPLICATES_SQL, False),
    "feed_file_audit": (feed.feed_file_audit, feed.FEED_FILE_AUDIT_SQL, False),
    "account_month_end_balance": (wh.account_month_end_balance, wh.ACCOUNT_MONTH_END_BALANCE_SQL, False),
    "conflicting_key_versions": (qual.conflicting_key_versions, qual.CONFLICTING_KEY_VERSIONS_SQL, False),
    "duplicate_key_counts": (qual.duplicate_key_counts, qual.DUPLICATE_KEY_COUNTS_SQL, False),
    "channel_mix_by_branch": (wh.channel_mix_by_branch, wh.CHANNEL_MIX_BY_BRANCH_SQL, False),
    "silver_masters": (masters.silver_masters, masters.CLASSIFIED_MASTERS_SQL, False),
    "dormant_accounts": (activity.dormant_accounts, activity.DORMANT_ACCOUNTS_SQL, False),
    "unusual_transactions": (activity.unusual_transactions, activity.UNUSUAL_TRANSACTIONS_SQL, False),
    "customer_segments": (activity.customer_segments, activity.CUSTOMER_SEGMENTS_SQL, False),
    "discovered_links": (discovery.discovered_links, discovery.VALUE_LINKS_SQL, False),
    "learnt_city_states": (discovery.learnt_city_states, discovery.CITY_STATES_SQL, False),
    "last_success_before_failure": (payments.last_success_before_failure, payments.LAST_SUCCESS_SQL, False),
    "account_retention": (partial(activity.account_retention, exact=True), activity.ACCOUNT_RETENTION_SQL, False),
    "broken_link_repairs": (qual.broken_link_repairs, qual.BROKEN_LINK_REPAIRS_SQL, False),
}


@pytest.fixture(scope="module", params=["sf001", "odd"])
def dataset(request):
    root = request.getfixturevalue(request.param)
    return root, duck(root)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, dataset, name):
    root, con = dataset
    job, sql, ordered = CASES[name]
    ok, msg = same_rows(rows_of_spark(job(spark, root)), rows_of_sql(con, sql), ordered)
    assert ok, msg


def test_violation_queries_find_rows(spark, sf001):
    """The planted defects make every rule and link check non-empty."""
    for name in ("invalid_customer_age", "negative_opening_balance", "invalid_loan_principal",
                 "invalid_interest_rate", "invalid_loan_tenure", "invalid_transaction_amount",
                 "missing_transaction_date", "city_state_mismatch", "transactions_without_account",
                 "accounts_without_customer", "customers_without_branch", "loans_without_customer"):
        assert CASES[name][0](spark, sf001).count() > 0, name
