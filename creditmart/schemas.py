"""Table layouts, source settings and calendars of the credit mart.

Every raw extract arrives as text. Columns are bound by name, never by
position, and each typed table declares its columns here so that readers,
writers and tests share one definition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DateType,
    FloatType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# Raw column names of the four monthly extracts, in the order the typed
# tables present them.
LEDGER_COLUMNS = [
    "loan_id", "Customer_ID", "loan_start_date", "tenure", "installment_num",
    "loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance", "snapshot_date",
]
ATTRIBUTE_COLUMNS = ["Customer_ID", "Name", "Age", "SSN", "Occupation", "snapshot_date"]
FINANCIAL_COLUMNS = [
    "Customer_ID", "Annual_Income", "Monthly_Inhand_Salary", "Num_Bank_Accounts",
    "Num_Credit_Card", "Interest_Rate", "Num_of_Loan", "Type_of_Loan",
    "Delay_from_due_date", "Num_of_Delayed_Payment", "Changed_Credit_Limit",
    "Num_Credit_Inquiries", "Credit_Mix", "Outstanding_Debt",
    "Credit_Utilization_Ratio", "Credit_History_Age", "Payment_of_Min_Amount",
    "Total_EMI_per_month", "Amount_invested_monthly", "Payment_Behaviour",
    "Monthly_Balance", "snapshot_date",
]
CLICK_FEATURES = [f"fe_{i}" for i in range(1, 21)]
CLICKSTREAM_COLUMNS = ["Customer_ID", "snapshot_date", *CLICK_FEATURES]

# Financial columns that hold numbers, and the type each one is read as.
FINANCIAL_NUMERIC_TYPES = {
    "Annual_Income": "float",
    "Monthly_Inhand_Salary": "float",
    "Num_Bank_Accounts": "int",
    "Num_Credit_Card": "int",
    "Interest_Rate": "int",
    "Num_of_Loan": "int",
    "Delay_from_due_date": "int",
    "Num_of_Delayed_Payment": "int",
    "Changed_Credit_Limit": "float",
    "Num_Credit_Inquiries": "int",
    "Outstanding_Debt": "float",
    "Credit_Utilization_Ratio": "float",
    "Total_EMI_per_month": "float",
    "Amount_invested_monthly": "float",
    "Monthly_Balance": "float",
}
# Placeholder tokens that mean "unknown" in the financial category columns.
FINANCIAL_UNKNOWN_TOKENS = {
    "Credit_Mix": "_",
    "Payment_of_Min_Amount": "NM",
    "Payment_Behaviour": "!@9#%8",
}
# Financial columns whose negative values are legitimate.
FINANCIAL_SIGNED = ("Changed_Credit_Limit", "Monthly_Balance")
# Financial column whose negative values are floored at zero.
FINANCIAL_FLOORED = ("Delay_from_due_date",)


@dataclass(frozen=True)
class Source:
    """One raw monthly extract: its columns, date pattern, calendar and key."""

    name: str
    columns: tuple[str, ...]
    date_pattern: str
    first_month: str
    last_month: str
    key: tuple[str, ...]

    @property
    def text_columns(self) -> list[str]:
        return [c for c in self.columns if c != "snapshot_date"]


LEDGER = Source("loan_ledger", tuple(LEDGER_COLUMNS), "yyyy-MM-dd",
                "2023-01-01", "2025-11-01", ("loan_id", "snapshot_date"))
ATTRIBUTES = Source("customer_attributes", tuple(ATTRIBUTE_COLUMNS), "d/M/yyyy",
                    "2023-01-01", "2025-01-01", ("Customer_ID", "snapshot_date"))
FINANCIALS = Source("customer_financials", tuple(FINANCIAL_COLUMNS), "d/M/yyyy",
                    "2023-01-01", "2025-01-01", ("Customer_ID", "snapshot_date"))
CLICKSTREAM = Source("clickstream_features", tuple(CLICKSTREAM_COLUMNS), "d/M/yyyy",
                     "2023-01-01", "2024-12-01", ("Customer_ID", "snapshot_date"))
SOURCES = {s.name: s for s in (LEDGER, ATTRIBUTES, FINANCIALS, CLICKSTREAM)}

# Application (feature) months: the months whose loans get a feature row.
FEATURE_FIRST_MONTH = "2023-01-01"
FEATURE_LAST_MONTH = "2025-01-01"
APPLICATIONS = "applications"  # their name among the calendars

# Default label definition: at least 30 days past due at month on book 6.
DEFAULT_DPD = 30
DEFAULT_MOB = 6


def label_definition_name(dpd: int, mob: int) -> str:
    return f"{dpd}dpd_{mob}mob"


def _schema(fields: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


def landed_schema(source: Source) -> StructType:
    """Landed (bronze) rows: raw text plus the parsed snapshot date."""
    return _schema([(c, DateType() if c == "snapshot_date" else StringType())
                    for c in source.columns])


SILVER_LOANS = _schema([
    ("loan_id", StringType()), ("Customer_ID", StringType()),
    ("loan_start_date", DateType()), ("tenure", IntegerType()),
    ("installment_num", IntegerType()), ("loan_amt", FloatType()),
    ("due_amt", FloatType()), ("paid_amt", FloatType()),
    ("overdue_amt", FloatType()), ("balance", FloatType()),
    ("snapshot_date", DateType()), ("mob", IntegerType()),
    ("installments_missed", IntegerType()), ("first_missed_date", DateType()),
    ("dpd", IntegerType()),
])
SILVER_ATTRIBUTES = _schema([
    ("Customer_ID", StringType()), ("Name", StringType()), ("Age", IntegerType()),
    ("SSN", StringType()), ("Occupation", StringType()), ("snapshot_date", DateType()),
])
_TYPES = {"int": IntegerType(), "float": FloatType()}
SILVER_FINANCIALS = _schema(
    [(c, _TYPES[FINANCIAL_NUMERIC_TYPES[c]] if c in FINANCIAL_NUMERIC_TYPES
      else DateType() if c == "snapshot_date" else StringType())
     for c in FINANCIAL_COLUMNS]
    + [("Credit_History_Age_Months", IntegerType())]
)
SILVER_CLICKSTREAM = _schema(
    [("Customer_ID", StringType()), ("snapshot_date", DateType())]
    + [(c, FloatType()) for c in CLICK_FEATURES]
)
APPLICATION_CLICKSTREAM = _schema(
    [("loan_id", StringType()), ("Customer_ID", StringType()),
     ("snapshot_date", DateType()), ("clickstream_snapshot_date", DateType())]
    + [(c, FloatType()) for c in CLICK_FEATURES]
)
LABEL_STORE = _schema([
    ("loan_id", StringType()), ("Customer_ID", StringType()), ("label", IntegerType()),
    ("label_def", StringType()), ("snapshot_date", DateType()),
])

# Customer features of the feature store, taken from silver attributes and
# financials, in their published order.
CUSTOMER_FEATURES = [
    "Age", "Annual_Income", "Monthly_Inhand_Salary", "Num_Bank_Accounts",
    "Num_Credit_Card", "Interest_Rate", "Num_of_Loan", "Delay_from_due_date",
    "Num_of_Delayed_Payment", "Num_Credit_Inquiries", "Outstanding_Debt",
    "Credit_Utilization_Ratio", "Credit_History_Age_Months", "Total_EMI_per_month",
    "Amount_invested_monthly", "Monthly_Balance",
]
RATIO_FEATURES = ["debt_to_income_ratio", "emi_to_income_ratio", "monthly_balance_ratio"]
DERIVED_FEATURES = [*RATIO_FEATURES, "delayed_payment_flag"]
FEATURE_IDENTITY = ["loan_id", "Customer_ID", "feature_snapshot_date", "clickstream_snapshot_date"]
FEATURE_COLUMNS = [*CUSTOMER_FEATURES, *DERIVED_FEATURES, *CLICK_FEATURES]
FEATURE_STORE_COLUMNS = [*FEATURE_IDENTITY, *FEATURE_COLUMNS]
# Numeric features that are profiled for drift, quantiles and information value.
PROFILED_FEATURES = [*CUSTOMER_FEATURES, *RATIO_FEATURES, *CLICK_FEATURES]
PSI_FEATURES = [*CUSTOMER_FEATURES, *DERIVED_FEATURES, *CLICK_FEATURES]
# Identity fields that must never reach a gold table.
IDENTITY_FIELDS = ("Name", "SSN")

_FEATURE_TYPES = {
    **{c: IntegerType() for c in ("Age", "Num_Bank_Accounts", "Num_Credit_Card", "Interest_Rate",
                                  "Num_of_Loan", "Delay_from_due_date", "Num_of_Delayed_Payment",
                                  "Num_Credit_Inquiries", "Credit_History_Age_Months",
                                  "delayed_payment_flag")},
    "loan_id": StringType(), "Customer_ID": StringType(),
    "feature_snapshot_date": DateType(), "clickstream_snapshot_date": DateType(),
}
FEATURE_STORE = _schema([(c, _FEATURE_TYPES.get(c, FloatType())) for c in FEATURE_STORE_COLUMNS])
MODEL_DATASET = _schema([(f.name, f.dataType) for f in FEATURE_STORE.fields]
                        + [("label", IntegerType())])

_SIMPLE_TYPES = {"string": StringType(), "date": DateType(), "int": IntegerType(),
                 "float": FloatType()}


def simple_schema(spec: str) -> StructType:
    """A schema from ``"name type, ..."`` with simple types (string, date,
    int, bigint, float, double); usable before any session exists."""
    from pyspark.sql.types import DoubleType, LongType

    types = {**_SIMPLE_TYPES, "bigint": LongType(), "double": DoubleType()}
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(StructField(name, types[kind], True))
    return StructType(fields)
