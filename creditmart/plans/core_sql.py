"""Reference SQL (DuckDB dialect) for the layered tables.

Each ``*_SQL`` constant states, over the raw extracts registered as views
under their own names (``loan_ledger``, ``customer_attributes``,
``customer_financials``, ``clickstream_features``), what the matching Spark
job returns. The tests run both and compare. The SQL spells out what
DuckDB does differently from Spark: integers truncate through a double, a
zero divisor gives NULL, and dates must match the pattern's digit counts.
"""

from __future__ import annotations

from creditmart.schemas import CLICK_FEATURES, FINANCIAL_NUMERIC_TYPES

_FE = ", ".join(CLICK_FEATURES)
_FE_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in CLICK_FEATURES)


def _int(x: str) -> str:
    return f"TRY_CAST(trunc(TRY_CAST({x} AS DOUBLE)) AS INTEGER)"


def _float(x: str) -> str:
    return f"TRY_CAST({x} AS FLOAT)"


def _iso_date(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
            f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END")


def _dmy_date(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') "
            f"THEN CAST(try_strptime({x}, '%d/%m/%Y') AS DATE) END")


def _landed(view: str, cols: str, parsed: str, first: str, last: str) -> str:
    return f"""
    SELECT {cols}
    FROM (SELECT * REPLACE ({parsed} AS snapshot_date) FROM {view})
    WHERE snapshot_date IS NOT NULL AND day(snapshot_date) = 1
      AND snapshot_date BETWEEN DATE '{first}' AND DATE '{last}'"""


LEDGER_COLS = ("loan_id, Customer_ID, loan_start_date, tenure, installment_num, loan_amt, "
               "due_amt, paid_amt, overdue_amt, balance, snapshot_date")
ATTRIBUTE_COLS = "Customer_ID, Name, Age, SSN, Occupation, snapshot_date"
FINANCIAL_COLS = ("Customer_ID, Annual_Income, Monthly_Inhand_Salary, Num_Bank_Accounts, "
                  "Num_Credit_Card, Interest_Rate, Num_of_Loan, Type_of_Loan, "
                  "Delay_from_due_date, Num_of_Delayed_Payment, Changed_Credit_Limit, "
                  "Num_Credit_Inquiries, Credit_Mix, Outstanding_Debt, Credit_Utilization_Ratio, "
                  "Credit_History_Age, Payment_of_Min_Amount, Total_EMI_per_month, "
                  "Amount_invested_monthly, Payment_Behaviour, Monthly_Balance, snapshot_date")
CLICK_COLS = f"Customer_ID, snapshot_date, {_FE}"

# Landed (bronze) rows of each extract, as CTE bodies.
LANDED_LEDGER = _landed("loan_ledger", LEDGER_COLS, _iso_date("snapshot_date"),
                        "2023-01-01", "2025-11-01")
LANDED_ATTRIBUTES = _landed("customer_attributes", ATTRIBUTE_COLS, _dmy_date("snapshot_date"),
                            "2023-01-01", "2025-01-01")
LANDED_FINANCIALS = _landed("customer_financials", FINANCIAL_COLS, _dmy_date("snapshot_date"),
                            "2023-01-01", "2025-01-01")
LANDED_CLICKSTREAM = _landed("clickstream_features", CLICK_COLS, _dmy_date("snapshot_date"),
                             "2023-01-01", "2024-12-01")

_AMOUNTS = ("loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance")

# Typed ledger with delinquency measures.
SILVER_LOANS_CTES = f"""
landed_ledger AS ({LANDED_LEDGER}),
typed_ledger AS (
    SELECT loan_id, Customer_ID, {_iso_date('loan_start_date')} AS loan_start_date,
           {_int('tenure')} AS tenure, {_int('installment_num')} AS installment_num,
           {', '.join(f"{_float(c)} AS {c}" for c in _AMOUNTS)}, snapshot_date
    FROM landed_ledger),
missed_ledger AS (
    SELECT *, COALESCE(TRY_CAST(ceil(CASE WHEN CAST(due_amt AS DOUBLE) <> 0
                                          AND NOT isnan(overdue_amt) AND NOT isnan(due_amt)
                                     THEN CAST(overdue_amt AS DOUBLE) / CAST(due_amt AS DOUBLE)
                                     END) AS INTEGER), 0) AS installments_missed
    FROM typed_ledger),
filled_ledger AS (
    SELECT loan_id, Customer_ID, loan_start_date, COALESCE(tenure, 0) AS tenure,
           COALESCE(installment_num, 0) AS installment_num,
           {', '.join(f"CAST(CASE WHEN {c} IS NULL OR isnan({c}) THEN 0 ELSE {c} END AS FLOAT) AS {c}"
                      for c in _AMOUNTS)},
           snapshot_date, installments_missed
    FROM missed_ledger),
dated_ledger AS (
    SELECT *, installment_num AS mob,
           CASE WHEN installments_missed > 0
                THEN CAST(snapshot_date - to_months(installments_missed) AS DATE) END
               AS first_missed_date
    FROM filled_ledger),
silver_loans AS (
    SELECT loan_id, Customer_ID, loan_start_date, tenure, installment_num, loan_amt, due_amt,
           paid_amt, overdue_amt, balance, snapshot_date, mob, installments_missed,
           first_missed_date,
           CASE WHEN overdue_amt > 0
                THEN CAST(date_diff('day', first_missed_date, snapshot_date) AS INTEGER)
                ELSE 0 END AS dpd
    FROM dated_ledger)"""

SILVER_ATTRIBUTES_CTES = f"""
landed_attributes AS ({LANDED_ATTRIBUTES}),
silver_attributes AS (
    SELECT Customer_ID, Name,
           CASE WHEN {_int("replace(Age, '_', '')")} BETWEEN 1 AND 120
                THEN {_int("replace(Age, '_', '')")} END AS Age,
           SSN,
           CASE WHEN NOT regexp_full_match(trim(Occupation), '_+') THEN trim(Occupation) END
               AS Occupation,
           snapshot_date
    FROM landed_attributes)"""


def _financial(c: str) -> str:
    text = f"CASE WHEN NOT regexp_matches(trim({c}), '^__.*__$') THEN replace(trim({c}), '_', '') END"
    value = _int(text) if FINANCIAL_NUMERIC_TYPES[c] == "int" else _float(text)
    if c == "Delay_from_due_date":
        return f"CASE WHEN {value} < 0 THEN 0 ELSE {value} END"
    if c in ("Changed_Credit_Limit", "Monthly_Balance"):
        return value
    return f"CASE WHEN {value} >= 0 THEN {value} END"


_TOKENS = {"Credit_Mix": "_", "Payment_of_Min_Amount": "NM", "Payment_Behaviour": "!@9#%8"}


def _financial_select() -> str:
    out = []
    for c in FINANCIAL_COLS.split(", "):
        if c in FINANCIAL_NUMERIC_TYPES:
            out.append(f"{_financial(c)} AS {c}")
        elif c in _TOKENS:
            out.append(f"NULLIF(trim({c}), '{_TOKENS[c]}') AS {c}")
        else:
            out.append(c)
    years = "TRY_CAST(NULLIF(regexp_extract(Credit_History_Age, '(\\d+)\\s+Years', 1), '') AS BIGINT)"
    months = "TRY_CAST(NULLIF(regexp_extract(Credit_History_Age, '(\\d+)\\s+Months', 1), '') AS BIGINT)"
    out.append(f"TRY_CAST({years} * 12 + {months} AS INTEGER) AS Credit_History_Age_Months")
    return ",\n           ".join(out)


SILVER_FINANCIALS_CTES = f"""
landed_financials AS ({LANDED_FINANCIALS}),
silver_financials AS (
    SELECT {_financial_select()}
    FROM landed_financials)"""

SILVER_CLICKSTREAM_CTES = f"""
landed_clickstream AS ({LANDED_CLICKSTREAM}),
silver_clickstream AS (
    SELECT Customer_ID, snapshot_date, {', '.join(f"{_float(c)} AS {c}" for c in CLICK_FEATURES)}
    FROM landed_clickstream)"""

# Applications and their as-of clickstream match (join, then rank).
APPLICATION_CLICKSTREAM_CTES = f"""
{SILVER_LOANS_CTES},
{SILVER_CLICKSTREAM_CTES},
applications AS (
    SELECT loan_id, max(Customer_ID) AS Customer_ID, snapshot_date
    FROM silver_loans
    WHERE mob = 0 AND snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2025-01-01'
    GROUP BY loan_id, snapshot_date),
click_candidates AS (
    SELECT a.loan_id, a.snapshot_date, c.snapshot_date AS clickstream_snapshot_date,
           {', '.join(f"c.{f}" for f in CLICK_FEATURES)},
           row_number() OVER (PARTITION BY a.loan_id, a.snapshot_date
                              ORDER BY c.snapshot_date DESC, {_FE_DESC}) AS rn
    FROM applications a
    JOIN silver_clickstream c
      ON c.Customer_ID = a.Customer_ID AND c.snapshot_date <= a.snapshot_date),
application_clickstream AS (
    SELECT a.loan_id, a.Customer_ID, a.snapshot_date, m.clickstream_snapshot_date,
           {', '.join(f"m.{f}" for f in CLICK_FEATURES)}
    FROM applications a
    LEFT JOIN click_candidates m
      ON m.loan_id IS NOT DISTINCT FROM a.loan_id AND m.snapshot_date = a.snapshot_date
     AND m.rn = 1)"""


def _label_cte(name: str, dpd: int, mob: int) -> str:
    return f"""{name} AS (
    SELECT loan_id, Customer_ID, CASE WHEN dpd >= {dpd} THEN 1 ELSE 0 END AS label,
           '{dpd}dpd_{mob}mob' AS label_def, snapshot_date
    FROM silver_loans WHERE mob = {mob})"""


_CUSTOMER_FEATURES = ("Age, Annual_Income, Monthly_Inhand_Salary, Num_Bank_Accounts, "
                      "Num_Credit_Card, Interest_Rate, Num_of_Loan, Delay_from_due_date, "
                      "Num_of_Delayed_Payment, Num_Credit_Inquiries, Outstanding_Debt, "
                      "Credit_Utilization_Ratio, Credit_History_Age_Months, Total_EMI_per_month, "
                      "Amount_invested_monthly, Monthly_Balance")


def _ratio(num: str, den: str) -> str:
    return (f"CAST(CASE WHEN CAST({den} AS DOUBLE) > 0 "
            f"THEN CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) END AS FLOAT)")


FEATURE_STORE_CTES = f"""
{APPLICATION_CLICKSTREAM_CTES},
{SILVER_ATTRIBUTES_CTES},
{SILVER_FINANCIALS_CTES},
feature_store AS (
    SELECT a.loan_id, a.Customer_ID, a.snapshot_date AS feature_snapshot_date,
           a.clickstream_snapshot_date, t.Age,
           f.Annual_Income, f.Monthly_Inhand_Salary, f.Num_Bank_Accounts, f.Num_Credit_Card,
           f.Interest_Rate, f.Num_of_Loan, f.Delay_from_due_date, f.Num_of_Delayed_Payment,
           f.Num_Credit_Inquiries, f.Outstanding_Debt, f.Credit_Utilization_Ratio,
           f.Credit_History_Age_Months, f.Total_EMI_per_month, f.Amount_invested_monthly,
           f.Monthly_Balance,
           {_ratio('f.Outstanding_Debt', 'f.Annual_Income')} AS debt_to_income_ratio,
           {_ratio('f.Total_EMI_per_month', 'f.Monthly_Inhand_Salary')} AS emi_to_income_ratio,
           {_ratio('f.Monthly_Balance', 'f.Monthly_Inhand_Salary')} AS monthly_balance_ratio,
           CAST(f.Num_of_Delayed_Payment > 0 AS INTEGER) AS delayed_payment_flag,
           {', '.join(f"a.{c}" for c in CLICK_FEATURES)}
    FROM application_clickstream a
    LEFT JOIN silver_attributes t
      ON t.Customer_ID = a.Customer_ID AND t.snapshot_date = a.snapshot_date
    LEFT JOIN silver_financials f
      ON f.Customer_ID = a.Customer_ID AND f.snapshot_date = a.snapshot_date),
{_label_cte('label_store', 30, 6)}"""

MODEL_DATASET_CTES = f"""
{FEATURE_STORE_CTES},
model_dataset AS (
    SELECT f.*, l.label FROM feature_store f JOIN label_store l ON l.loan_id = f.loan_id)"""

BRONZE_LOANS_SQL = f"WITH landed_ledger AS ({LANDED_LEDGER}) SELECT * FROM landed_ledger"
BRONZE_ATTRIBUTES_SQL = f"WITH landed AS ({LANDED_ATTRIBUTES}) SELECT * FROM landed"
BRONZE_FINANCIALS_SQL = f"WITH landed AS ({LANDED_FINANCIALS}) SELECT * FROM landed"
BRONZE_CLICKSTREAM_SQL = f"WITH landed AS ({LANDED_CLICKSTREAM}) SELECT * FROM landed"
SILVER_LOANS_SQL = f"WITH {SILVER_LOANS_CTES} SELECT * FROM silver_loans"
SILVER_ATTRIBUTES_SQL = f"WITH {SILVER_ATTRIBUTES_CTES} SELECT * FROM silver_attributes"
SILVER_FINANCIALS_SQL = f"WITH {SILVER_FINANCIALS_CTES} SELECT * FROM silver_financials"
SILVER_CLICKSTREAM_SQL = f"WITH {SILVER_CLICKSTREAM_CTES} SELECT * FROM silver_clickstream"
APPLICATION_CLICKSTREAM_SQL = (f"WITH {APPLICATION_CLICKSTREAM_CTES} "
                               "SELECT * FROM application_clickstream")
LABEL_STORE_SQL = f"WITH {SILVER_LOANS_CTES}, {_label_cte('label_store', 30, 6)} SELECT * FROM label_store"
FEATURE_STORE_SQL = f"WITH {FEATURE_STORE_CTES} SELECT * FROM feature_store"
MODEL_DATASET_SQL = f"WITH {MODEL_DATASET_CTES} SELECT * FROM model_dataset"
