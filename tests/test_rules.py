"""Hand-written edge cases for the cleaning and delinquency rules, checked
with ANSI mode both on and off. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from creditmart.operators import cleaning, landing, loans
from creditmart.schemas import ATTRIBUTES, FINANCIAL_COLUMNS, LEDGER

D = dt.date


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def ansi(request, spark):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", old)


def _ledger(spark, rows):
    cols = LEDGER.columns
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in cols))


def _row(snapshot, due, overdue, inst="6"):
    return {"loan_id": "L1", "Customer_ID": "C1", "loan_start_date": "2023-01-01",
            "tenure": "10", "installment_num": inst, "loan_amt": "1000", "due_amt": due,
            "paid_amt": "0", "overdue_amt": overdue, "balance": "500", "snapshot_date": snapshot}


# (snapshot, due, overdue) -> (missed, first missed, dpd, label at 30)
DELINQUENCY = [
    (("2023-08-01", "100", "0"), (0, None, 0, 0)),
    (("2023-08-01", "100", "100"), (1, D(2023, 7, 1), 31, 1)),
    (("2023-07-01", "100", "100"), (1, D(2023, 6, 1), 30, 1)),
    (("2023-03-01", "100", "100"), (1, D(2023, 2, 1), 28, 0)),
    (("2024-03-01", "100", "100"), (1, D(2024, 2, 1), 29, 0)),
    (("2023-08-01", "100", "150"), (2, D(2023, 6, 1), 61, 1)),
    (("2023-08-01", "0", "0"), (0, None, 0, 0)),
    (("2023-08-01", "0", "100"), (0, None, None, 0)),
    (("2023-08-01", "100", None), (0, None, 0, 0)),
    (("2023-08-01", "100", "-150"), (-1, None, 0, 0)),
    (("2023-08-01", "0.1", "0.3"), (4, D(2023, 4, 1), 122, 1)),
    (("2023-08-01", "NaN", "100"), (0, None, None, 0)),
]


@pytest.mark.parametrize("inputs,expected", DELINQUENCY)
def test_delinquency_measures(spark, ansi, inputs, expected):
    df = _ledger(spark, [_row(*inputs)])
    silver = cleaning.type_loans(landing.land(df, LEDGER))
    r = silver.collect()[0]
    assert (r.installments_missed, r.first_missed_date, r.dpd) == expected[:3]
    label = loans.label_loans(silver).collect()[0].label
    assert label == expected[3]


def test_null_installment_is_application(spark, ansi):
    df = _ledger(spark, [_row("2023-08-01", "100", "0", inst=None)])
    r = cleaning.type_loans(landing.land(df, LEDGER)).collect()[0]
    assert (r.installment_num, r.mob) == (0, 0)


def test_integer_and_float_text(spark, ansi):
    rows = [_row("2023-08-01", "100", "0", inst=v) for v in ("3.0", "3.7", "1e2", "abc", "-3.7")]
    got = [r.mob for r in cleaning.type_loans(landing.land(_ledger(spark, rows), LEDGER)).collect()]
    assert sorted(got) == sorted([3, 3, 100, 0, -3])


def test_landing_dates_and_reasons(spark, ansi):
    cols = ATTRIBUTES.columns
    dates = ["1/2/2023", "01/02/2023", "15/2/2023", "31/2/2023", None, "1/2/2026", "2023-02-01"]
    df = spark.createDataFrame([("C", "n", "30", "s", "o", d) for d in dates],
                               ", ".join(f"{c} string" for c in cols))
    kept = [r.snapshot_date for r in landing.land(df, ATTRIBUTES).collect()]
    assert kept == [D(2023, 2, 1), D(2023, 2, 1)]
    reasons = sorted(r.reject_reason for r in landing.rejected_rows(df, ATTRIBUTES).collect())
    assert reasons == ["missing_date", "not_first_of_month", "outside_calendar",
                       "unparsable_date", "unparsable_date"]


def test_attribute_repairs(spark, ansi):
    cols = ATTRIBUTES.columns
    ages = ["40_", "__40__", "1", "14", "120", "0", "121", "-500", "abc"]
    occ = ["_______", " Writer ", "writer", None, "_", "a_b", "x", "y", "z"]
    df = spark.createDataFrame([("C", " Name ", a, "X9?", o, "1/3/2024") for a, o in zip(ages, occ)],
                               ", ".join(f"{c} string" for c in cols))
    out = cleaning.type_attributes(landing.land(df, ATTRIBUTES)).collect()
    assert [r.Age for r in out] == [40, 40, 1, 14, 120, None, None, None, None]
    assert [r.Occupation for r in out][:5] == [None, "Writer", "writer", None, None]
    assert out[0].Name == " Name "


def _financials(spark, values: dict):
    row = {c: None for c in FINANCIAL_COLUMNS}
    row.update({"Customer_ID": "C", "snapshot_date": "1/3/2024"}, **values)
    return spark.createDataFrame([tuple(row[c] for c in FINANCIAL_COLUMNS)],
                                 ", ".join(f"{c} string" for c in FINANCIAL_COLUMNS))


FINANCIAL_CASES = [
    ("Annual_Income", "52000.5_", 52000.5), ("Annual_Income", "-1", None),
    ("Annual_Income", "0", 0.0), ("Amount_invested_monthly", "__10000__", None),
    ("Amount_invested_monthly", "_", None), ("Num_of_Loan", "3_", 3), ("Num_of_Loan", "3.7", 3),
    ("Num_of_Loan", "-100", None), ("Num_of_Loan", "1400", 1400),
    ("Delay_from_due_date", "-3", 0), ("Delay_from_due_date", None, None),
    ("Monthly_Balance", "-12.5", -12.5), ("Changed_Credit_Limit", "-12.5", -12.5),
    ("Credit_Mix", "_", None), ("Credit_Mix", "__", "__"), ("Payment_of_Min_Amount", "NM", None),
    ("Payment_of_Min_Amount", "nm", "nm"), ("Payment_Behaviour", "!@9#%8", None),
    ("Monthly_Balance", "__-77777777777777777777__", None),
]


@pytest.mark.parametrize("column,raw,expected", FINANCIAL_CASES)
def test_financial_repairs(spark, ansi, column, raw, expected):
    out = cleaning.type_financials(landing.land(_financials(spark, {column: raw}),
                                                landing_source())).collect()[0]
    assert out[column] == expected


@pytest.mark.parametrize("raw,expected", [("22 Years and 3 Months", 267),
                                          ("1 Year and 2 Months", None), ("5 Years", None),
                                          ("NA", None), (None, None)])
def test_credit_history_months(spark, ansi, raw, expected):
    out = cleaning.type_financials(landing.land(
        _financials(spark, {"Credit_History_Age": raw}), landing_source())).collect()[0]
    assert out.Credit_History_Age_Months == expected


def landing_source():
    from creditmart.schemas import FINANCIALS
    return FINANCIALS


def test_ratio_and_flag_rules(spark, ansi):
    from creditmart.functions.measures import positive_flag, safe_ratio
    df = spark.createDataFrame([(500.0, 2000.0, 2), (1.0, 0.0, 0), (1.0, None, None)],
                               "n float, d float, k int")
    got = df.select(safe_ratio("n", "d").alias("r"), positive_flag("k").alias("f")).collect()
    assert [(r.r, r.f) for r in got] == [(0.25, 1), (None, 0), (None, None)]
    assert df.select(F.col("n")).count() == 3


@pytest.mark.parametrize("raw,kept", [("027/02/2024", False), ("001/03/2024", False),
                                      ("1/3/2024", True), ("01/3/2024", True),
                                      ("1/03/02024", False), ("1/3/24", False)])
def test_day_first_dates_need_one_or_two_digit_fields(spark, ansi, raw, kept):
    cols = ATTRIBUTES.columns
    df = spark.createDataFrame([("C", "n", "30", "s", "o", raw)],
                               ", ".join(f"{c} string" for c in cols))
    assert (landing.land(df, ATTRIBUTES).count() == 1) is kept


@pytest.mark.parametrize("raw,kept", [("2024-03-01", True), ("2024-3-01", False),
                                      ("2024/03/01", False), (" 2024-03-01", False)])
def test_ledger_dates_are_strict_iso(spark, ansi, raw, kept):
    df = _ledger(spark, [_row(raw, "100", "0")])
    assert (landing.land(df, LEDGER).count() == 1) is kept
