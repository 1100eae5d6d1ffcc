"""The banking validity rules.

A rule flags the rows for which its SQL predicate is true.  A NULL checked
value makes the predicate unknown, so it passes; only the date rule tests for
NULL.  The branch address rule compares a branch's state with the state of
its city in the fixed lookup; an unlisted city or a NULL state never counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..model import CITY_STATE
from ..operators.quality import Rule, with_lookup

RULES = [
    Rule("invalid_customer_age", "customers", "age", "age < 18 OR age > 100"),
    Rule("negative_opening_balance", "accounts", "opening_balance", "opening_balance < 0"),
    Rule("invalid_loan_principal", "loans", "principal_amount", "principal_amount <= 0"),
    Rule("invalid_interest_rate", "loans", "interest_rate", "interest_rate <= 0 OR interest_rate > 100"),
    Rule("invalid_loan_tenure", "loans", "tenure_months", "tenure_months <= 0"),
    Rule("invalid_transaction_amount", "transactions", "amount", "amount <= 0"),
    Rule("missing_transaction_date", "transactions", "transaction_date", "transaction_date IS NULL"),
    Rule("city_state_mismatch", "branches", "state", "state <> expected_state"),
]
RULES_BY_NAME = {r.name: r for r in RULES}


def rule_frame(df: DataFrame, table: str) -> DataFrame:
    """The table as rules see it: branches gain ``expected_state`` from the city lookup."""
    if table == "branches":
        return with_lookup(df, "city", CITY_STATE, "expected_state")
    return df
