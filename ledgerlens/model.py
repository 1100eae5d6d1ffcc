"""The banking data model: the five source tables and their declared constraints.

Banking knowledge is kept here as data so the operators stay generic.  Each
``TableSpec`` lists the declared columns and types, the primary key,
the NOT NULL parent ids, the VARCHAR limits and the declared foreign keys.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str                     # name in the source namespace and in reports
    file: str                     # name of the raw extract
    schema: T.StructType
    key: str
    required: tuple[str, ...] = ()
    lengths: dict[str, int] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


S, I, D = T.StringType(), T.IntegerType(), T.DateType()
MONEY, RATE = T.DecimalType(15, 2), T.DecimalType(5, 2)

BRANCHES = TableSpec(
    "branches", "branches",
    _schema(("branch_id", S), ("branch_name", S), ("city", S), ("state", S)),
    key="branch_id",
    lengths={"branch_id": 20, "branch_name": 100, "city": 50, "state": 50},
)

CUSTOMERS = TableSpec(
    "customers", "customers",
    _schema(("customer_id", S), ("customer_name", S), ("gender", S), ("age", I),
            ("city", S), ("branch_id", S), ("customer_since", D)),
    key="customer_id",
    lengths={"customer_id": 20, "customer_name": 100, "gender": 10, "city": 50, "branch_id": 20},
)

ACCOUNTS = TableSpec(
    "accounts", "accounts",
    _schema(("account_id", S), ("customer_id", S), ("account_type", S), ("branch_id", S),
            ("opening_date", D), ("status", S), ("opening_balance", MONEY)),
    key="account_id",
    required=("customer_id",),
    lengths={"account_id": 20, "customer_id": 20, "account_type": 30, "branch_id": 20, "status": 20},
    foreign_keys=(ForeignKey("customer_id", "customers", "customer_id"),),
)

LOANS = TableSpec(
    "loans", "loans",
    _schema(("loan_id", S), ("customer_id", S), ("loan_type", S), ("principal_amount", MONEY),
            ("interest_rate", RATE), ("tenure_months", I), ("status", S)),
    key="loan_id",
    required=("customer_id",),
    lengths={"loan_id": 30, "customer_id": 20, "loan_type": 30, "status": 20},
    foreign_keys=(ForeignKey("customer_id", "customers", "customer_id"),),
)

TRANSACTIONS = TableSpec(
    "transactions", "bank_transactions",
    _schema(("transaction_id", S), ("account_id", S), ("transaction_date", D),
            ("transaction_type", S), ("amount", MONEY), ("channel", S), ("status", S)),
    key="transaction_id",
    required=("account_id",),
    lengths={"transaction_id": 30, "account_id": 20, "transaction_type": 20, "channel": 30, "status": 20},
    foreign_keys=(ForeignKey("account_id", "accounts", "account_id"),),
)

# Parents before children: the order tables are created, loaded and published in.
TABLE_SPECS: dict[str, TableSpec] = {
    c.name: c for c in (BRANCHES, CUSTOMERS, ACCOUNTS, LOANS, TRANSACTIONS)
}
TABLE_NAMES = tuple(TABLE_SPECS)

# Many-to-one links between the raw tables that the profiler checks:
# (child table, child column, parent table, parent column).
LINKS = (
    ("customers", "branch_id", "branches", "branch_id"),
    ("accounts", "customer_id", "customers", "customer_id"),
    ("accounts", "branch_id", "branches", "branch_id"),
    ("loans", "customer_id", "customers", "customer_id"),
    ("transactions", "account_id", "accounts", "account_id"),
)

# Fixed city-to-state lookup used to check branch addresses (city -> state).
CITY_STATE = {
    "Nagpur": "Maharashtra",
    "Mumbai": "Maharashtra",
    "Pune": "Maharashtra",
    "Hyderabad": "Telangana",
    "Chennai": "Tamil Nadu",
    "Bengaluru": "Karnataka",
    "Kolkata": "West Bengal",
    "Delhi": "Delhi",
}

# The seven columns of a transaction, and the header a standard feed file carries.
TRANSACTION_COLUMNS = TRANSACTIONS.columns
STANDARD_FEED_HEADER = ",".join(TRANSACTION_COLUMNS)
