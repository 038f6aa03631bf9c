"""Reference SQL (DuckDB dialect) for :mod:`creditmart.plans.behaviour`, stated
with plain joins of rows and months."""

from __future__ import annotations

from creditmart.plans.core_sql import APPLICATION_CLICKSTREAM_CTES
from creditmart.plans.reports_sql import _BUCKET, LOAN_MONTHS_CTES
from creditmart.schemas import CLICK_FEATURES

BEHAVIOUR_TRAINING_TABLE_SQL = f"""WITH {LOAN_MONTHS_CTES}
SELECT t.loan_id, t.snapshot_date, any_value(t.Customer_ID) AS Customer_ID, any_value(t.mob) AS mob,
       any_value(t.dpd) AS dpd,
       any_value(CASE WHEN t.loan_amt <> 0
                      THEN CAST(t.balance AS DOUBLE) / CAST(t.loan_amt AS DOUBLE) END) AS balance_ratio,
       sum(CAST(h.paid_amt AS DOUBLE)) FILTER (h.snapshot_date > t.snapshot_date - INTERVAL 3 MONTH
                                               AND h.snapshot_date <= t.snapshot_date)
         / NULLIF(sum(CAST(h.due_amt AS DOUBLE)) FILTER (
             h.snapshot_date > t.snapshot_date - INTERVAL 3 MONTH
             AND h.snapshot_date <= t.snapshot_date), 0) AS paid_ratio_3m,
       CAST(count(*) FILTER (h.overdue_amt > 0 AND h.snapshot_date <= t.snapshot_date
            AND h.snapshot_date > t.snapshot_date - INTERVAL 6 MONTH) AS INTEGER) AS arrears_months_6m,
       max(h.dpd) FILTER (h.snapshot_date < t.snapshot_date) AS worst_dpd_before,
       CAST(count(*) FILTER (h.dpd >= 90 AND h.snapshot_date > t.snapshot_date
            AND h.snapshot_date <= t.snapshot_date + INTERVAL 6 MONTH) > 0 AS INTEGER) AS label
FROM loan_months t JOIN loan_months h ON h.loan_id = t.loan_id
WHERE t.mob > 0 AND (t.dpd IS NULL OR t.dpd < 90) AND t.snapshot_date <= DATE '2025-05-01'
GROUP BY t.loan_id, t.snapshot_date"""


def _clean(c: str) -> str:
    return f"CASE WHEN NOT isnan(h.{c}) THEN CAST(h.{c} AS DOUBLE) END"


CLICKSTREAM_WINDOW_FEATURES_SQL = f"""WITH {APPLICATION_CLICKSTREAM_CTES},
months AS (
    SELECT * FROM silver_clickstream
    QUALIFY row_number() OVER (PARTITION BY Customer_ID, snapshot_date ORDER BY
                               {', '.join(f'{c} DESC NULLS LAST' for c in CLICK_FEATURES)}) = 1)
SELECT a.loan_id, a.snapshot_date, any_value(a.Customer_ID) AS Customer_ID,
       CAST(count(h.snapshot_date) AS INTEGER) AS months_active,
       {', '.join(f'avg({_clean(c)}) AS {c}_mean' for c in CLICK_FEATURES)},
       {', '.join(f'arg_max({_clean(c)}, h.snapshot_date) - arg_min({_clean(c)}, h.snapshot_date) '
                  f'AS {c}_change' for c in CLICK_FEATURES)}
FROM applications a LEFT JOIN months h
  ON h.Customer_ID = a.Customer_ID AND h.snapshot_date <= a.snapshot_date
 AND h.snapshot_date > a.snapshot_date - INTERVAL 6 MONTH
GROUP BY a.loan_id, a.snapshot_date"""

REPAYMENT_HISTORY_FEATURES_SQL = f"""WITH {LOAN_MONTHS_CTES},
applied AS (
    SELECT loan_id, snapshot_date, max(Customer_ID) AS Customer_ID FROM silver_loans
    WHERE mob = 0 AND loan_id IS NOT NULL
      AND snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2025-01-01' GROUP BY 1, 2)
SELECT a.loan_id, a.snapshot_date, any_value(a.Customer_ID) AS Customer_ID,
       count(DISTINCT h.loan_id) AS other_loans,
       count(h.loan_id) FILTER (h.snapshot_date = a.snapshot_date) AS active_loans,
       coalesce(sum(CAST(h.balance AS DOUBLE)) FILTER (h.snapshot_date = a.snapshot_date), 0)
           AS active_balance,
       max(h.dpd) AS max_dpd, count(*) FILTER (h.dpd >= 30) AS months_30dpd,
       min(h.snapshot_date) AS first_loan_month
FROM applied a LEFT JOIN loan_months h
  ON h.Customer_ID = a.Customer_ID AND h.loan_id <> a.loan_id AND h.snapshot_date <= a.snapshot_date
GROUP BY a.loan_id, a.snapshot_date"""

LOAN_LOSS_PROVISIONS_SQL = f"""WITH {LOAN_MONTHS_CTES},
bucketed AS (SELECT *, {_BUCKET} AS bucket FROM loan_months),
rates AS (
    SELECT bucket, avg(CASE WHEN EXISTS (
        SELECT 1 FROM loan_months n WHERE n.loan_id = b.loan_id AND n.dpd >= 90
        AND n.snapshot_date BETWEEN b.snapshot_date AND b.snapshot_date + INTERVAL 6 MONTH)
        THEN 1.0 ELSE 0.0 END) AS default_rate
    FROM bucketed b WHERE snapshot_date <= DATE '2024-07-01' GROUP BY bucket)
SELECT loan_id, bucket, balance, default_rate, CAST(balance AS DOUBLE) * default_rate AS expected_loss
FROM bucketed LEFT JOIN rates USING (bucket) WHERE snapshot_date = DATE '2025-01-01'"""

LEDGER_RECONCILIATION_SQL = f"""WITH {LOAN_MONTHS_CTES},
cents AS (
    SELECT loan_id, snapshot_date, {', '.join(f'round(CAST({c} AS DOUBLE) * 100) AS {c}' for c in (
        'overdue_amt', 'due_amt', 'paid_amt', 'balance'))}
    FROM loan_months),
gaps AS (
    SELECT n.loan_id, n.snapshot_date,
           n.overdue_amt - (p.overdue_amt + n.due_amt - n.paid_amt) AS overdue_gap,
           n.balance - (p.balance - n.paid_amt) AS balance_gap
    FROM cents n JOIN cents p
      ON p.loan_id = n.loan_id AND p.snapshot_date + INTERVAL 1 MONTH = n.snapshot_date)
SELECT * FROM gaps WHERE abs(overdue_gap) > 2 OR abs(balance_gap) > 2"""
