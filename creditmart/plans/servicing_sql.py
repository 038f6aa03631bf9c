"""Reference SQL (DuckDB dialect) for :mod:`creditmart.plans.servicing` and
:mod:`creditmart.plans.customers`, stated with plain joins of rows."""

from __future__ import annotations

from creditmart.plans.core_sql import (
    LANDED_LEDGER,
    SILVER_ATTRIBUTES_CTES,
    SILVER_FINANCIALS_CTES,
)
from creditmart.plans.reports_sql import _BUCKET, LOAN_APPLICATIONS_CTES, LOAN_MONTHS_CTES

_LOAN_MONTHS_ONLY = LOAN_MONTHS_CTES.split("loan_months AS", 1)[1]

PAYMENT_ALLOCATION_SQL = f"""WITH {LOAN_MONTHS_CTES},
cents AS (
    SELECT loan_id, snapshot_date, CAST(greatest(round(CAST(due_amt AS DOUBLE) * 100), 0) AS BIGINT) AS due,
           CAST(greatest(round(CAST(paid_amt AS DOUBLE) * 100), 0) AS BIGINT) AS paid
    FROM loan_months),
ends AS (
    SELECT *, sum(due) OVER w AS due_end, sum(paid) OVER w AS paid_end FROM cents
    WINDOW w AS (PARTITION BY loan_id ORDER BY snapshot_date))
SELECT d.loan_id, d.snapshot_date AS instalment_month, p.snapshot_date AS payment_month,
       CAST(least(d.due_end, p.paid_end) - greatest(d.due_end - d.due, p.paid_end - p.paid) AS BIGINT)
           AS allocated_cents,
       CAST(d.due_end - least(d.due_end, p.paid_end) AS BIGINT) AS open_cents
FROM ends d JOIN ends p USING (loan_id)
WHERE least(d.due_end, p.paid_end) > greatest(d.due_end - d.due, p.paid_end - p.paid)"""

REPEAT_DELINQUENCIES_SQL = f"""WITH {LOAN_MONTHS_CTES},
starts AS (
    SELECT l.loan_id, l.snapshot_date, l.Customer_ID FROM loan_months l
    WHERE l.dpd >= 30 AND NOT EXISTS (
        SELECT 1 FROM loan_months b WHERE b.loan_id = l.loan_id AND b.snapshot_date < l.snapshot_date
        AND b.dpd >= 30 AND NOT EXISTS (
            SELECT 1 FROM loan_months c WHERE c.loan_id = l.loan_id AND c.dpd = 0
            AND c.snapshot_date > b.snapshot_date AND c.snapshot_date < l.snapshot_date))),
pairs AS (
    SELECT s.loan_id, s.snapshot_date AS late_again_month, max(p.snapshot_date) AS first_late_month,
           any_value(s.Customer_ID) AS Customer_ID
    FROM starts s JOIN starts p ON p.loan_id = s.loan_id AND p.snapshot_date < s.snapshot_date
    GROUP BY 1, 2)
SELECT p.loan_id, late_again_month, first_late_month, min(c.snapshot_date) AS cured_month,
       any_value(p.Customer_ID) AS Customer_ID
FROM pairs p JOIN loan_months c
  ON c.loan_id = p.loan_id AND c.dpd = 0 AND c.snapshot_date > first_late_month
WHERE late_again_month <= first_late_month + INTERVAL 12 MONTH
GROUP BY 1, 2, 3"""

TIME_TO_DEFAULT_CURVES_SQL = f"""WITH {LOAN_APPLICATIONS_CTES},
{SILVER_ATTRIBUTES_CTES},
loan_months AS {_LOAN_MONTHS_ONLY},
ages AS (
    SELECT a.loan_id, max(t.Age) AS age FROM loan_applications a JOIN silver_attributes t
      ON t.Customer_ID = a.Customer_ID AND t.snapshot_date = a.snapshot_date GROUP BY 1),
times AS (
    SELECT loan_id, coalesce(min(mob) FILTER (dpd >= 30), max(mob)) AS mob,
           count(*) FILTER (dpd >= 30) > 0 AS defaulted
    FROM loan_months WHERE mob > 0 GROUP BY 1),
loans AS (
    SELECT coalesce(CAST(CAST(floor(age / 10) * 10 AS INTEGER) AS VARCHAR), 'unknown') AS segment, mob,
           defaulted
    FROM times LEFT JOIN ages USING (loan_id)),
steps AS (SELECT DISTINCT segment, mob FROM loans),
counts AS (
    SELECT s.segment, s.mob, count(*) AS at_risk, count(*) FILTER (l.mob = s.mob AND defaulted) AS defaults,
           count(*) FILTER (l.mob = s.mob AND NOT defaulted) AS censored
    FROM steps s JOIN loans l ON l.segment = s.segment AND l.mob >= s.mob GROUP BY 1, 2)
SELECT c.segment, c.mob, any_value(c.at_risk) AS at_risk, any_value(c.defaults) AS defaults,
       any_value(c.censored) AS censored, product(1 - e.defaults / e.at_risk) AS survival
FROM counts c JOIN counts e ON e.segment = c.segment AND e.mob <= c.mob GROUP BY 1, 2"""

_FORECAST_STEPS = ",\n".join(f"""b{i + 1} AS (
    SELECT mob + 1 AS mob, next_bucket AS bucket, sum(b.balance * share) AS balance
    FROM b{i} b JOIN flows USING (mob, bucket) GROUP BY 1, 2)""" for i in range(12))

ARREARS_FORECAST_SQL = f"""WITH {LOAN_MONTHS_CTES},
moves AS (SELECT *, {_BUCKET} AS bucket FROM loan_months WHERE snapshot_date <= DATE '2025-01-01'),
totals AS (
    SELECT mob, bucket, sum(CAST(balance AS DOUBLE)) AS total FROM moves
    WHERE snapshot_date < DATE '2025-01-01' GROUP BY 1, 2),
flows AS (
    SELECT a.mob, a.bucket, n.bucket AS next_bucket,
           sum(CAST(n.balance AS DOUBLE)) / any_value(total) AS share
    FROM moves a JOIN moves n ON n.loan_id = a.loan_id AND n.snapshot_date = a.snapshot_date + INTERVAL 1 MONTH
    JOIN totals t ON t.mob = a.mob AND t.bucket = a.bucket
    WHERE total <> 0 GROUP BY 1, 2, 3),
b0 AS (SELECT mob, bucket, sum(CAST(balance AS DOUBLE)) AS balance FROM moves
       WHERE snapshot_date = DATE '2025-01-01' GROUP BY 1, 2),
{_FORECAST_STEPS},
balances AS ({' UNION ALL '.join(f'SELECT {i} AS months_ahead, bucket, balance FROM b{i}' for i in range(13))})
SELECT CAST(m AS INTEGER) AS months_ahead, k.bucket,
       CAST(DATE '2025-01-01' + to_months(CAST(m AS INTEGER)) AS DATE) AS forecast_month,
       coalesce(sum(balance), 0) AS balance
FROM range(13) r(m) CROSS JOIN unnest(['current', '1-29', '30-59', '60-89', '90+', 'unknown']) k(bucket)
LEFT JOIN balances b ON b.months_ahead = m AND b.bucket = k.bucket
GROUP BY 1, 2, 3"""

# Exact counts, of which the estimates stay within 5 %.
DISTINCT_CUSTOMERS_BY_RANGE_SQL = f"""WITH landed_ledger AS ({LANDED_LEDGER}),
months AS (SELECT CAST(m AS DATE) AS m FROM range(DATE '2023-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) r(m))
SELECT f.m AS from_month, t.m AS to_month, CAST(count(DISTINCT Customer_ID) AS DOUBLE) AS customers_estimate
FROM months f JOIN months t ON f.m <= t.m
LEFT JOIN landed_ledger l ON l.snapshot_date BETWEEN f.m AND t.m GROUP BY 1, 2"""

MISSED_MONTH_ALERTS_SQL = f"""WITH {LOAN_MONTHS_CTES}
SELECT loan_id, CAST(snapshot_date + INTERVAL 1 MONTH AS DATE) AS missed_month, Customer_ID, balance
FROM loan_months l
WHERE balance > 0 AND mob < tenure AND snapshot_date < (SELECT max(snapshot_date) FROM loan_months)
  AND NOT EXISTS (SELECT 1 FROM loan_months n WHERE n.loan_id = l.loan_id
                  AND n.snapshot_date = l.snapshot_date + INTERVAL 1 MONTH)"""

CUSTOMER_IDENTITY_GROUPS_SQL = f"""WITH RECURSIVE {SILVER_ATTRIBUTES_CTES},
people AS (
    SELECT DISTINCT Customer_ID, regexp_replace(lower(Name), '\\s', '', 'g') AS name, Occupation,
           CASE WHEN regexp_full_match(trim(SSN), '[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}') THEN trim(SSN) END AS ssn
    FROM silver_attributes WHERE Customer_ID IS NOT NULL),
links AS (
    SELECT DISTINCT a.Customer_ID AS a, b.Customer_ID AS b
    FROM people a JOIN people b ON a.ssn = b.ssn OR (
        (a.ssn IS NULL OR b.ssn IS NULL) AND a.Occupation = b.Occupation)
    WHERE a.name <> '' AND b.name <> '' AND levenshtein(a.name, b.name) <= 2),
reached AS (
    SELECT DISTINCT Customer_ID, Customer_ID AS other FROM people
    UNION SELECT r.Customer_ID, l.b FROM reached r JOIN links l ON l.a = r.other),
persons AS (SELECT Customer_ID, min(other) AS person_id FROM reached GROUP BY 1)
SELECT Customer_ID, person_id, count(*) OVER (PARTITION BY person_id) AS customer_ids FROM persons"""

_PROFILE = "Age, Occupation, Annual_Income, Outstanding_Debt, Credit_History_Age_Months"


def _latest(table: str, columns: str) -> str:
    order = ", ".join(f"t.{c} DESC NULLS LAST" for c in ("snapshot_date", *columns.split(", ")))
    return f"""SELECT m.month, t.Customer_ID, {columns} FROM months m JOIN {table} t ON t.snapshot_date <= m.month
    WHERE t.Customer_ID IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY m.month, t.Customer_ID ORDER BY {order}) = 1"""


CUSTOMER_HISTORY_INTERVALS_SQL = f"""WITH {SILVER_ATTRIBUTES_CTES},
{SILVER_FINANCIALS_CTES},
months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2023-01-01', DATE '2025-02-01', INTERVAL 1 MONTH) r(m)),
a AS ({_latest('silver_attributes', 'Age, Occupation')}),
f AS ({_latest('silver_financials', 'Annual_Income, Outstanding_Debt, Credit_History_Age_Months')}),
profiles AS (SELECT month, Customer_ID, {_PROFILE}, struct_pack({', '.join(
    f'{c} := {c}' for c in _PROFILE.split(', '))}) AS profile FROM a FULL JOIN f USING (month, Customer_ID)),
turns AS (
    SELECT *, row_number() OVER w = 1 OR profile IS DISTINCT FROM lag(profile) OVER w AS turn FROM profiles
    WINDOW w AS (PARTITION BY Customer_ID ORDER BY month)),
runs AS (SELECT *, count(*) FILTER (turn) OVER (PARTITION BY Customer_ID ORDER BY month) AS run FROM turns)
SELECT Customer_ID, min(month) AS valid_from,
       CASE WHEN max(month) < DATE '2025-01-01' THEN CAST(max(month) + INTERVAL 1 MONTH AS DATE) END AS valid_to,
       {', '.join(f'arg_min(profile, month).{c} AS {c}' for c in _PROFILE.split(', '))}
FROM runs GROUP BY Customer_ID, run"""
