"""Reference SQL (DuckDB dialect) for the reporting and audit jobs.

Like :mod:`creditmart.plans.core_sql`, each ``*_SQL`` constant runs over
the raw extracts registered as views under their own names and states what
the matching job in :mod:`creditmart.plans.reports` returns.
"""

from __future__ import annotations

from creditmart.plans.core_sql import (
    APPLICATION_CLICKSTREAM_CTES,
    FEATURE_STORE_CTES,
    LANDED_ATTRIBUTES,
    LANDED_CLICKSTREAM,
    LANDED_FINANCIALS,
    LANDED_LEDGER,
    MODEL_DATASET_CTES,
    SILVER_ATTRIBUTES_CTES,
    SILVER_CLICKSTREAM_CTES,
    SILVER_FINANCIALS_CTES,
    SILVER_LOANS_CTES,
    _int,
    _label_cte,
)
from creditmart.schemas import LEDGER
from creditmart.schemas import (
    CLICK_FEATURES,
    FEATURE_COLUMNS,
    FEATURE_STORE,
    FINANCIAL_NUMERIC_TYPES,
    PROFILED_FEATURES,
    PSI_FEATURES,
)

_FLOATS = {f.name for f in FEATURE_STORE.fields if f.dataType.typeName() == "float"}


def _missing(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in _FLOATS or c.startswith("fe_") else f"({c} IS NULL)"


_LM_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in (
    "dpd", "overdue_amt", "paid_amt", "balance", "Customer_ID", "due_amt", "loan_amt", "mob",
    "loan_start_date", "tenure", "installment_num", "installments_missed", "first_missed_date"))

LOAN_MONTHS_CTES = f"""{SILVER_LOANS_CTES},
loan_months AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id, snapshot_date ORDER BY {_LM_ORDER}) AS rn
        FROM silver_loans WHERE loan_id IS NOT NULL) WHERE rn = 1)"""

_BUCKET = """CASE WHEN dpd IS NULL THEN 'unknown' WHEN dpd <= 0 THEN 'current'
                  WHEN dpd < 30 THEN '1-29' WHEN dpd < 60 THEN '30-59'
                  WHEN dpd < 90 THEN '60-89' ELSE '90+' END"""

LOAN_MONTHS_SQL = f"WITH {LOAN_MONTHS_CTES} SELECT * FROM loan_months"

LOAN_APPLICATIONS_CTES = f"""{SILVER_LOANS_CTES},
loan_applications AS (
    SELECT loan_id, snapshot_date, max(Customer_ID) AS Customer_ID,
           max(loan_start_date) AS loan_start_date, max(tenure) AS tenure,
           max(loan_amt) AS loan_amt
    FROM silver_loans WHERE mob = 0 AND loan_id IS NOT NULL
    GROUP BY loan_id, snapshot_date)"""
LOAN_APPLICATIONS_SQL = f"WITH {LOAN_APPLICATIONS_CTES} SELECT * FROM loan_applications"

LABEL_PREVIEW_SQL = f"""WITH {SILVER_LOANS_CTES}, {_label_cte('label_store', 30, 6)}
SELECT * FROM label_store
ORDER BY snapshot_date NULLS FIRST, loan_id NULLS FIRST, Customer_ID NULLS FIRST,
         label NULLS FIRST
LIMIT 20"""

EVER_DELINQUENT_LABEL_SQL = f"""WITH {SILVER_LOANS_CTES}
SELECT loan_id,
       CAST(max(CASE WHEN mob BETWEEN 1 AND 6 AND dpd >= 30 THEN 1 ELSE 0 END) AS INTEGER) AS label,
       '30dpd_ever6mob' AS label_def,
       max(CASE WHEN mob = 6 THEN snapshot_date END) AS label_date
FROM silver_loans WHERE loan_id IS NOT NULL
GROUP BY loan_id HAVING count(*) FILTER (WHERE mob = 6) > 0"""

LABEL_DEFINITION_GRID_SQL = f"""WITH {SILVER_LOANS_CTES},
defs AS (SELECT CAST(d AS INTEGER) AS dpd_threshold, CAST(m AS INTEGER) AS mob
         FROM (VALUES (1), (30), (60), (90)) t(d), (VALUES (3), (6), (10)) u(m)),
counted AS (
    SELECT defs.dpd_threshold, defs.mob, count(s.mob) AS labelled_rows,
           count(*) FILTER (WHERE s.dpd >= defs.dpd_threshold) AS positives
    FROM defs LEFT JOIN silver_loans s ON s.mob = defs.mob
    GROUP BY defs.dpd_threshold, defs.mob)
SELECT dpd_threshold || 'dpd_' || mob || 'mob' AS label_def, dpd_threshold, mob,
       labelled_rows, positives,
       CASE WHEN labelled_rows > 0 THEN CAST(positives AS DOUBLE) / labelled_rows END
           AS positive_rate
FROM counted"""

VINTAGE_DEFAULT_CURVE_SQL = f"""WITH {LOAN_MONTHS_CTES}
SELECT CAST(date_trunc('month', loan_start_date) AS DATE) AS vintage, mob,
       count(*) AS loans, count(*) FILTER (WHERE dpd >= 30) AS delinquent_30,
       CAST(count(*) FILTER (WHERE dpd >= 30) AS DOUBLE) / count(*) AS rate
FROM loan_months WHERE loan_start_date IS NOT NULL AND mob BETWEEN 1 AND 12
GROUP BY 1, 2"""

DELINQUENCY_BUCKET_SUMMARY_SQL = f"""WITH {LOAN_MONTHS_CTES}
SELECT snapshot_date, {_BUCKET} AS bucket, count(*) AS loans,
       sum(CAST(balance AS DOUBLE)) AS total_balance,
       sum(CAST(overdue_amt AS DOUBLE)) AS total_overdue
FROM loan_months GROUP BY 1, 2"""

ROLL_RATE_MATRIX_SQL = f"""WITH {LOAN_MONTHS_CTES},
paired AS (
    SELECT {_BUCKET} AS from_bucket,
           lead(snapshot_date) OVER (PARTITION BY loan_id ORDER BY snapshot_date) AS next_date,
           lead({_BUCKET}) OVER (PARTITION BY loan_id ORDER BY snapshot_date) AS to_bucket,
           snapshot_date
    FROM loan_months),
moves AS (
    SELECT from_bucket, to_bucket, count(*) AS transitions FROM paired
    WHERE next_date = CAST(snapshot_date + INTERVAL 1 MONTH AS DATE)
    GROUP BY 1, 2)
SELECT from_bucket, to_bucket, transitions,
       CAST(transitions AS DOUBLE) / sum(transitions) OVER (PARTITION BY from_bucket) AS share
FROM moves"""

PORTFOLIO_MONTHLY_SUMMARY_SQL = f"""WITH {LOAN_MONTHS_CTES}
SELECT snapshot_date, count(*) AS active_loans, count(DISTINCT Customer_ID) AS customers,
       sum(CAST(balance AS DOUBLE)) AS total_balance,
       sum(CAST(overdue_amt AS DOUBLE)) AS total_overdue,
       count(*) FILTER (WHERE overdue_amt > 0) AS loans_in_arrears,
       count(*) FILTER (WHERE mob = 0) AS new_loans
FROM loan_months GROUP BY 1"""

LOAN_PERFORMANCE_SUMMARY_SQL = f"""WITH {LOAN_MONTHS_CTES}
SELECT loan_id, min(snapshot_date) AS first_month, max(snapshot_date) AS last_month,
       CAST(count(*) AS INTEGER) AS months_observed, max(dpd) AS max_dpd,
       CAST(count(*) FILTER (WHERE overdue_amt > 0) AS INTEGER) AS months_in_arrears,
       min(snapshot_date) FILTER (WHERE dpd >= 30) AS first_30dpd_month,
       arg_max(balance, snapshot_date) AS last_balance
FROM loan_months GROUP BY loan_id"""

MONTHLY_NEW_APPLICATIONS_SQL = f"""WITH {LOAN_APPLICATIONS_CTES}
SELECT snapshot_date, count(*) AS applications, count(DISTINCT Customer_ID) AS distinct_customers,
       sum(CAST(loan_amt AS DOUBLE)) AS total_loan_amt, avg(CAST(tenure AS DOUBLE)) AS avg_tenure
FROM loan_applications GROUP BY 1"""

CUSTOMER_EXPOSURE_CTES = f"""{LOAN_MONTHS_CTES},
customer_exposure AS (
    SELECT Customer_ID, snapshot_date, count(*) AS loans,
           sum(CAST(balance AS DOUBLE)) AS total_balance,
           sum(CAST(overdue_amt AS DOUBLE)) AS total_overdue, max(dpd) AS max_dpd
    FROM loan_months WHERE Customer_ID IS NOT NULL GROUP BY 1, 2)"""
CUSTOMER_EXPOSURE_BY_MONTH_SQL = f"WITH {CUSTOMER_EXPOSURE_CTES} SELECT * FROM customer_exposure"

TOP_CUSTOMERS_BY_EXPOSURE_SQL = f"""WITH {CUSTOMER_EXPOSURE_CTES}
SELECT snapshot_date, CAST(rank AS INTEGER) AS rank, Customer_ID, total_balance, loans FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_date
                                 ORDER BY total_balance DESC, Customer_ID ASC) AS rank
    FROM customer_exposure) WHERE rank <= 10"""

DEFAULT_RATE_BY_SEGMENT_SQL = f"""WITH {MODEL_DATASET_CTES},
segments AS (
    SELECT 'age_decade' AS segment_type,
           CASE WHEN Age IS NULL THEN 'unknown' ELSE CAST((Age // 10) * 10 AS VARCHAR) END
               AS segment, label FROM model_dataset
    UNION ALL
    SELECT 'delayed_payment_flag', COALESCE(CAST(delayed_payment_flag AS VARCHAR), 'unknown'),
           label FROM model_dataset
    UNION ALL
    SELECT 'has_clickstream',
           CASE WHEN clickstream_snapshot_date IS NOT NULL THEN 'yes' ELSE 'no' END,
           label FROM model_dataset)
SELECT segment_type, segment, count(*) AS rows, count(*) FILTER (WHERE label = 1) AS positives,
       CAST(count(*) FILTER (WHERE label = 1) AS DOUBLE) / count(*) AS positive_rate
FROM segments GROUP BY 1, 2"""

_LANDED = {
    "loan_ledger": (LANDED_LEDGER, "2023-01-01", "2025-11-01", "loan_id"),
    "customer_attributes": (LANDED_ATTRIBUTES, "2023-01-01", "2025-01-01", "Customer_ID"),
    "customer_financials": (LANDED_FINANCIALS, "2023-01-01", "2025-01-01", "Customer_ID"),
    "clickstream_features": (LANDED_CLICKSTREAM, "2023-01-01", "2024-12-01", "Customer_ID"),
}
_LANDED_CTES = ",\n".join(f"landed_{n} AS ({body})" for n, (body, *_rest) in _LANDED.items())

ROW_COUNT_AUDIT_SQL = f"WITH {_LANDED_CTES}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{n}' AS source, CAST(g.m AS DATE) AS snapshot_date,
       count(l.snapshot_date) AS row_count
FROM generate_series(DATE '{lo}', DATE '{hi}', INTERVAL 1 MONTH) g(m)
LEFT JOIN landed_{n} l ON l.snapshot_date = CAST(g.m AS DATE)
GROUP BY 1, 2""" for n, (_b, lo, hi, _k) in _LANDED.items())

DUPLICATE_KEY_REPORT_SQL = f"WITH {_LANDED_CTES}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{n}' AS source, snapshot_date, count(*) AS duplicated_keys,
       CAST(sum(n_rows) AS BIGINT) AS duplicate_rows,
       count(*) FILTER (WHERE n_variants > 1) AS conflicting_keys
FROM (SELECT {k}, snapshot_date, sum(n) AS n_rows, count(*) AS n_variants
      FROM (SELECT *, count(*) AS n FROM landed_{n} WHERE {k} IS NOT NULL GROUP BY ALL)
      GROUP BY {k}, snapshot_date HAVING sum(n) >= 2)
GROUP BY snapshot_date""" for n, (_b, _lo, _hi, k) in _LANDED.items())

LOAN_MONTH_GAPS_SQL = f"""WITH landed_ledger AS ({LANDED_LEDGER}),
spans AS (
    SELECT loan_id, min(snapshot_date) AS first_month, max(snapshot_date) AS last_month,
           CAST(count(DISTINCT snapshot_date) AS INTEGER) AS present_months
    FROM landed_ledger WHERE loan_id IS NOT NULL GROUP BY loan_id)
SELECT loan_id, first_month, last_month,
       CAST((year(last_month) - year(first_month)) * 12 + month(last_month)
            - month(first_month) + 1 AS INTEGER) AS expected_months,
       present_months,
       CAST((year(last_month) - year(first_month)) * 12 + month(last_month)
            - month(first_month) + 1 - present_months AS INTEGER) AS missing_months
FROM spans
WHERE (year(last_month) - year(first_month)) * 12 + month(last_month) - month(first_month) + 1
      - present_months > 0"""

CUSTOMER_KEY_VARIANTS_SQL = """WITH ids AS (
    SELECT DISTINCT Customer_ID, 'loan_ledger' AS t FROM loan_ledger WHERE Customer_ID IS NOT NULL
    UNION
    SELECT DISTINCT Customer_ID, 'customer_attributes' FROM customer_attributes
    WHERE Customer_ID IS NOT NULL
    UNION
    SELECT DISTINCT Customer_ID, 'customer_financials' FROM customer_financials
    WHERE Customer_ID IS NOT NULL
    UNION
    SELECT DISTINCT Customer_ID, 'clickstream_features' FROM clickstream_features
    WHERE Customer_ID IS NOT NULL),
per_id AS (
    SELECT Customer_ID, upper(trim(Customer_ID)) AS normal_form,
           string_agg(t, ',' ORDER BY t) AS source_tables
    FROM ids GROUP BY Customer_ID)
SELECT Customer_ID, normal_form, source_tables FROM per_id
WHERE normal_form IN (SELECT normal_form FROM per_id GROUP BY 1 HAVING count(*) > 1)"""


def _fin_clean(c: str) -> str:
    text = f"CASE WHEN NOT regexp_matches(trim({c}), '^__.*__$') THEN replace(trim({c}), '_', '') END"
    kind = FINANCIAL_NUMERIC_TYPES.get(c)
    if kind is None:
        token = {"Credit_Mix": "_", "Payment_of_Min_Amount": "NM", "Payment_Behaviour": "!@9#%8"}[c]
        return f"NULLIF(trim({c}), '{token}')"
    value = _int(text) if kind == "int" else f"TRY_CAST({text} AS FLOAT)"
    if c == "Delay_from_due_date":
        return f"CASE WHEN {value} < 0 THEN 0 ELSE {value} END"
    if c in ("Changed_Credit_Limit", "Monthly_Balance"):
        return value
    return f"CASE WHEN {value} >= 0 THEN {value} END"


_CLEANED_FIN = [*FINANCIAL_NUMERIC_TYPES, "Credit_Mix", "Payment_of_Min_Amount", "Payment_Behaviour"]
_NEG = ("CASE WHEN NOT regexp_matches(trim(Delay_from_due_date), '^__.*__$') "
        "THEN replace(trim(Delay_from_due_date), '_', '') END")
FINANCIALS_CLEANING_REPORT_SQL = (
    f"WITH landed_financials AS ({LANDED_FINANCIALS})\n" + "\nUNION ALL\n".join(
        f"""SELECT '{c}' AS column_name, snapshot_date, count(*) AS rows,
       count(*) FILTER (WHERE {c} IS NULL) AS raw_nulls,
       count(*) FILTER (WHERE {c} IS NOT NULL AND ({_fin_clean(c)}) IS NULL) AS nulled,
       {f"count(*) FILTER (WHERE {_int(_NEG)} < 0)" if c == "Delay_from_due_date" else "CAST(0 AS BIGINT)"}
           AS floored
FROM landed_financials GROUP BY snapshot_date""" for c in _CLEANED_FIN))

CLICKSTREAM_MONTHLY_STATS_SQL = f"WITH {SILVER_CLICKSTREAM_CTES}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, snapshot_date, count(*) AS rows,
       count(*) FILTER (WHERE {c} IS NULL OR isnan({c})) AS nulls,
       avg(CAST({c} AS DOUBLE)) FILTER (WHERE NOT isnan({c})) AS mean,
       stddev_samp(CAST({c} AS DOUBLE)) FILTER (WHERE NOT isnan({c})) AS stddev,
       min(CAST({c} AS DOUBLE)) FILTER (WHERE NOT isnan({c})) AS min_value,
       max(CAST({c} AS DOUBLE)) FILTER (WHERE NOT isnan({c})) AS max_value
FROM silver_clickstream GROUP BY snapshot_date""" for c in CLICK_FEATURES)

FEATURE_MISSINGNESS_REPORT_SQL = f"WITH {FEATURE_STORE_CTES}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, feature_snapshot_date, count(*) AS rows,
       count(*) FILTER (WHERE {_missing(c)}) AS missing,
       CAST(count(*) FILTER (WHERE {_missing(c)}) AS DOUBLE) / count(*) AS missing_share
FROM feature_store GROUP BY feature_snapshot_date""" for c in FEATURE_COLUMNS)

APPLICATIONS_WITHOUT_FEATURES_SQL = f"""WITH {APPLICATION_CLICKSTREAM_CTES},
{SILVER_ATTRIBUTES_CTES},
{SILVER_FINANCIALS_CTES},
flags AS (
    SELECT a.loan_id, a.snapshot_date, a.Customer_ID,
           EXISTS (SELECT 1 FROM silver_attributes t WHERE t.Customer_ID = a.Customer_ID
                   AND t.snapshot_date = a.snapshot_date) AS has_attributes,
           EXISTS (SELECT 1 FROM silver_financials f WHERE f.Customer_ID = a.Customer_ID
                   AND f.snapshot_date = a.snapshot_date) AS has_financials,
           a.clickstream_snapshot_date IS NOT NULL AS has_clickstream
    FROM application_clickstream a)
SELECT * FROM flags WHERE NOT (has_attributes AND has_financials AND has_clickstream)"""

FEATURES_WITHOUT_LABEL_SQL = f"""WITH {FEATURE_STORE_CTES}
SELECT f.loan_id, f.feature_snapshot_date,
       (SELECT max(s.snapshot_date) FROM silver_loans s WHERE s.loan_id = f.loan_id)
           AS last_ledger_month
FROM (SELECT DISTINCT loan_id, feature_snapshot_date FROM feature_store) f
WHERE NOT EXISTS (SELECT 1 FROM label_store l WHERE l.loan_id = f.loan_id)"""

POINT_IN_TIME_AUDIT_SQL = f"""WITH {MODEL_DATASET_CTES}
SELECT 'clickstream_after_application' AS check_name,
       (SELECT count(*) FROM feature_store WHERE clickstream_snapshot_date > feature_snapshot_date)
       + (SELECT count(*) FROM model_dataset
          WHERE clickstream_snapshot_date > feature_snapshot_date) AS violations
UNION ALL
SELECT 'label_not_after_features',
       (SELECT count(*) FROM feature_store f WHERE EXISTS (
            SELECT 1 FROM label_store l WHERE l.loan_id = f.loan_id
            AND l.snapshot_date <= f.feature_snapshot_date))
UNION ALL
SELECT 'identity_column_present', CAST(0 AS BIGINT)"""

CLICKSTREAM_MATCH_STALENESS_SQL = f"""WITH {APPLICATION_CLICKSTREAM_CTES}
SELECT CAST((year(snapshot_date) - year(clickstream_snapshot_date)) * 12
            + month(snapshot_date) - month(clickstream_snapshot_date) AS INTEGER) AS months_old,
       count(*) AS applications
FROM application_clickstream GROUP BY 1"""

CLICKSTREAM_HISTORY_JOIN_SQL = f"""WITH {APPLICATION_CLICKSTREAM_CTES}
SELECT a.loan_id, a.Customer_ID, a.snapshot_date, c.snapshot_date AS clickstream_snapshot_date,
       {', '.join(f"c.{f}" for f in CLICK_FEATURES)}
FROM applications a
LEFT JOIN silver_clickstream c
  ON c.Customer_ID = a.Customer_ID AND c.snapshot_date <= a.snapshot_date"""

_FE_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in CLICK_FEATURES)
LATEST_CLICKSTREAM_PER_CUSTOMER_SQL = f"""WITH {SILVER_CLICKSTREAM_CTES}
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Customer_ID
                                 ORDER BY snapshot_date DESC, {_FE_DESC}) AS rn
    FROM silver_clickstream WHERE Customer_ID IS NOT NULL) WHERE rn = 1"""


def profile_asof_sql(as_of: str) -> str:
    """Reference SQL for the point-in-time customer profile at ``as_of``."""
    return f"""WITH {SILVER_ATTRIBUTES_CTES},
{SILVER_FINANCIALS_CTES},
a AS (SELECT * FROM (
        SELECT Customer_ID, snapshot_date AS attributes_date, Age, Occupation,
               row_number() OVER (PARTITION BY Customer_ID ORDER BY snapshot_date DESC,
                                  Age DESC NULLS LAST, Occupation DESC NULLS LAST) AS rn
        FROM silver_attributes
        WHERE Customer_ID IS NOT NULL AND snapshot_date <= DATE '{as_of}') WHERE rn = 1),
f AS (SELECT * FROM (
        SELECT Customer_ID, snapshot_date AS financials_date, Annual_Income, Outstanding_Debt,
               Credit_History_Age_Months,
               row_number() OVER (PARTITION BY Customer_ID ORDER BY snapshot_date DESC,
                                  Annual_Income DESC NULLS LAST, Outstanding_Debt DESC NULLS LAST,
                                  Credit_History_Age_Months DESC NULLS LAST) AS rn
        FROM silver_financials
        WHERE Customer_ID IS NOT NULL AND snapshot_date <= DATE '{as_of}') WHERE rn = 1)
SELECT COALESCE(a.Customer_ID, f.Customer_ID) AS Customer_ID, a.attributes_date, a.Age,
       a.Occupation, f.financials_date, f.Annual_Income, f.Outstanding_Debt,
       f.Credit_History_Age_Months
FROM a FULL OUTER JOIN f ON a.Customer_ID = f.Customer_ID"""


CUSTOMER_PROFILE_ASOF_SQL = profile_asof_sql("2024-06-15")

APPROX_DPD_PERCENTILES_EXACT_SQL = f"""WITH {SILVER_LOANS_CTES}
SELECT snapshot_date, count(*) AS n FROM silver_loans WHERE dpd > 0 GROUP BY 1"""


def _unpivot(table: str, ids: str, columns: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT {ids}, '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM {table}"
        for c in columns)


_CUTS = """
counts AS (SELECT column_name, value, count(*) AS n FROM base GROUP BY 1, 2),
running AS (
    SELECT column_name, value, n,
           sum(n) OVER (PARTITION BY column_name ORDER BY value
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
           sum(n) OVER (PARTITION BY column_name) AS total
    FROM counts),
cuts AS (
    SELECT column_name, k, min(value) AS cut
    FROM running, range(1, 10) r(k)
    WHERE cum * 10 >= k * total
    GROUP BY column_name, k),
cut_lists AS (SELECT column_name, list(cut ORDER BY k) AS cuts FROM cuts GROUP BY 1)"""

POPULATION_STABILITY_INDEX_SQL = f"""WITH {FEATURE_STORE_CTES},
vals AS ({_unpivot('feature_store', 'feature_snapshot_date', PSI_FEATURES)}),
present AS (SELECT * FROM vals WHERE value IS NOT NULL AND NOT isnan(value)),
base AS (SELECT * FROM present WHERE feature_snapshot_date = DATE '2023-01-01'),
{_CUTS},
binned AS (
    SELECT p.column_name, p.feature_snapshot_date,
           len(list_filter(c.cuts, lambda x: p.value > x)) AS bin
    FROM present p JOIN cut_lists c USING (column_name)),
totals AS (SELECT column_name, feature_snapshot_date, count(*) AS total FROM binned GROUP BY 1, 2),
grid AS (SELECT t.*, b.bin FROM totals t, range(0, 10) b(bin)),
shares AS (
    SELECT g.column_name, g.feature_snapshot_date, g.bin,
           greatest(COALESCE(cnt.n, 0) / g.total, 0.0001) AS share
    FROM grid g LEFT JOIN (SELECT column_name, feature_snapshot_date, bin, count(*) AS n
                           FROM binned GROUP BY 1, 2, 3) cnt
      ON cnt.column_name = g.column_name AND cnt.feature_snapshot_date = g.feature_snapshot_date
     AND cnt.bin = g.bin)
SELECT m.column_name, m.feature_snapshot_date,
       sum((m.share - b.share) * ln(m.share / b.share)) AS psi
FROM shares m JOIN shares b
  ON b.column_name = m.column_name AND b.bin = m.bin AND b.feature_snapshot_date = DATE '2023-01-01'
WHERE m.feature_snapshot_date > DATE '2023-01-01'
GROUP BY 1, 2"""

FEATURE_INFORMATION_VALUE_SQL = f"""WITH {MODEL_DATASET_CTES},
vals AS ({_unpivot('model_dataset', 'label', PROFILED_FEATURES)}),
base AS (SELECT * FROM vals WHERE value IS NOT NULL AND NOT isnan(value)),
{_CUTS},
binned AS (
    SELECT v.column_name, v.label,
           CASE WHEN v.value IS NULL OR isnan(v.value) THEN -1
                ELSE len(list_filter(c.cuts, lambda x: v.value > x)) END AS bin
    FROM vals v LEFT JOIN cut_lists c USING (column_name)),
bin_counts AS (
    SELECT column_name, bin, count(*) FILTER (WHERE label = 0) AS good,
           count(*) FILTER (WHERE label = 1) AS bad
    FROM binned GROUP BY 1, 2),
totals AS (SELECT column_name, sum(good) AS tg, sum(bad) AS tb FROM bin_counts GROUP BY 1),
iv AS (
    SELECT c.column_name,
           sum((greatest(COALESCE(c.good / NULLIF(t.tg, 0), 0), 0.0001)
                - greatest(COALESCE(c.bad / NULLIF(t.tb, 0), 0), 0.0001))
               * ln(greatest(COALESCE(c.good / NULLIF(t.tg, 0), 0), 0.0001)
                    / greatest(COALESCE(c.bad / NULLIF(t.tb, 0), 0), 0.0001))) AS information_value
    FROM bin_counts c JOIN totals t USING (column_name) GROUP BY 1)
SELECT column_name, information_value,
       CAST(row_number() OVER (ORDER BY information_value DESC, column_name) AS INTEGER) AS rank
FROM iv"""


def _reject_select(name: str, parsed: str, lo: str, hi: str) -> str:
    return f"""SELECT '{name}' AS source, reason, count(*) AS rejected_rows FROM (
    SELECT CASE WHEN snapshot_date IS NULL THEN 'missing_date'
                WHEN d IS NULL THEN 'unparsable_date'
                WHEN day(d) <> 1 THEN 'not_first_of_month'
                WHEN d NOT BETWEEN DATE '{lo}' AND DATE '{hi}' THEN 'outside_calendar' END AS reason
    FROM (SELECT snapshot_date, {parsed} AS d FROM {name}))
WHERE reason IS NOT NULL GROUP BY reason"""


def _parsed(name: str) -> str:
    from creditmart.plans.core_sql import _dmy_date, _iso_date

    return _iso_date("snapshot_date") if name == "loan_ledger" else _dmy_date("snapshot_date")


LANDING_REJECTS_SQL = "\nUNION ALL\n".join(
    _reject_select(n, _parsed(n), lo, hi) for n, (_b, lo, hi, _k) in _LANDED.items())

BRONZE_CSV_ROUND_TRIP_SQL = f"WITH {_LANDED_CTES}\n" + "\nUNION ALL\n".join(
    f"SELECT '{n}' AS source, count(*) AS rows_written, count(*) AS rows_read, "
    f"CAST(0 AS BIGINT) AS rows_changed FROM landed_{n}" for n in _LANDED)

_STORE_DEFINITIONS = [(30, 6), (60, 6), (30, 3), (90, 12)]
LABEL_STORE_BY_DEFINITION_SQL = (
    f"WITH {SILVER_LOANS_CTES},\n"
    + ",\n".join(_label_cte(f"labels_{d}_{m}", d, m) for d, m in _STORE_DEFINITIONS)
    + "\n" + "\nUNION ALL\n".join(f"SELECT * FROM labels_{d}_{m}" for d, m in _STORE_DEFINITIONS))

MODEL_DATASET_FOR_DEFINITION_SQL = f"""WITH {FEATURE_STORE_CTES},
{_label_cte('labels_60_6', 60, 6)}
SELECT f.*, l.label FROM feature_store f JOIN labels_60_6 l ON l.loan_id = f.loan_id"""

# Where each layered table's rows come from in the reference SQL, and its calendar.
_TABLE_ROWS = [
    ("bronze_loans", "landed_ledger", "snapshot_date", "2023-01-01", "2025-11-01"),
    ("bronze_attributes", "landed_attributes", "snapshot_date", "2023-01-01", "2025-01-01"),
    ("bronze_financials", "landed_financials", "snapshot_date", "2023-01-01", "2025-01-01"),
    ("bronze_clickstream", "landed_clickstream", "snapshot_date", "2023-01-01", "2024-12-01"),
    ("silver_loans", "silver_loans", "snapshot_date", "2023-01-01", "2025-11-01"),
    ("silver_attributes", "silver_attributes", "snapshot_date", "2023-01-01", "2025-01-01"),
    ("silver_financials", "silver_financials", "snapshot_date", "2023-01-01", "2025-01-01"),
    ("silver_clickstream", "silver_clickstream", "snapshot_date", "2023-01-01", "2024-12-01"),
    ("application_clickstream", "application_clickstream", "snapshot_date",
     "2023-01-01", "2025-01-01"),
    ("label_store", "label_store", "snapshot_date", "2023-01-01", "2025-11-01"),
    ("feature_store", "feature_store", "feature_snapshot_date", "2023-01-01", "2025-01-01"),
]

BACKFILL_ALL_LAYERS_SQL = f"WITH {MODEL_DATASET_CTES}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST(g.m AS DATE) AS snapshot_date,
       count(x.{c}) AS row_count
FROM generate_series(DATE '{lo}', DATE '{hi}', INTERVAL 1 MONTH) g(m)
LEFT JOIN {src} x ON x.{c} = CAST(g.m AS DATE)
GROUP BY 1, 2""" for t, src, c, lo, hi in _TABLE_ROWS) + """
UNION ALL
SELECT 'model_dataset', CAST(NULL AS DATE), count(*) FROM model_dataset"""

MONTHLY_REFRESH_SQL = f"WITH {MODEL_DATASET_CTES}\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {src} "
    f"WHERE {c} = DATE '2024-06-01'" for t, src, c, _lo, _hi in _TABLE_ROWS) + """
UNION ALL
SELECT 'model_dataset', count(*) FROM model_dataset"""

REPLACED_MONTH_SQL = (f"WITH {SILVER_LOANS_CTES} "
                      "SELECT * FROM silver_loans WHERE snapshot_date = DATE '2024-06-01'")

CUSTOMER_DIMENSION_SQL = profile_asof_sql("2025-01-01")

LOAN_STATUS_SQL = f"""WITH {LOAN_MONTHS_CTES}
SELECT loan_id, snapshot_date, mob, balance, overdue_amt, dpd FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY snapshot_date DESC) AS rn
    FROM loan_months) WHERE rn = 1"""

COLLECTIONS_QUEUE_SQL = f"""WITH {LOAN_MONTHS_CTES},
flagged AS (
    SELECT snapshot_date, loan_id, Customer_ID, dpd, overdue_amt, balance,
           COALESCE(lag(snapshot_date) OVER w = CAST(snapshot_date - INTERVAL 1 MONTH AS DATE)
                    AND lag(dpd) OVER w >= 30, false) AS already
    FROM loan_months
    WINDOW w AS (PARTITION BY loan_id ORDER BY snapshot_date))
SELECT snapshot_date, loan_id, Customer_ID, dpd, overdue_amt, balance
FROM flagged WHERE dpd >= 30 AND NOT already"""

CURE_RATE_BY_VINTAGE_SQL = f"""WITH {LOAN_MONTHS_CTES},
marked AS (
    SELECT loan_id, loan_start_date, snapshot_date, dpd,
           min(CASE WHEN dpd >= 30 THEN snapshot_date END) OVER (PARTITION BY loan_id) AS first_bad
    FROM loan_months WHERE loan_start_date IS NOT NULL),
loans AS (
    SELECT loan_id, min(CAST(date_trunc('month', loan_start_date) AS DATE)) AS vintage,
           max(CASE WHEN dpd = 0 AND snapshot_date > first_bad
                     AND snapshot_date <= CAST(first_bad + INTERVAL 3 MONTH AS DATE)
                    THEN 1 ELSE 0 END) AS cured
    FROM marked WHERE first_bad IS NOT NULL GROUP BY loan_id)
SELECT vintage, count(*) AS delinquent_loans, CAST(sum(cured) AS BIGINT) AS cured_loans,
       CAST(sum(cured) AS DOUBLE) / count(*) AS cure_rate
FROM loans GROUP BY vintage"""

EARLY_CLOSURE_BY_VINTAGE_SQL = f"""WITH {LOAN_MONTHS_CTES},
last_rows AS (
    SELECT loan_id, min(CAST(date_trunc('month', loan_start_date) AS DATE)) AS vintage,
           arg_max(mob, snapshot_date) AS mob, arg_max(tenure, snapshot_date) AS tenure,
           max(snapshot_date) AS last_month
    FROM loan_months WHERE loan_start_date IS NOT NULL GROUP BY loan_id)
SELECT vintage, count(*) AS loans,
       count(*) FILTER (WHERE mob < tenure AND last_month < DATE '{LEDGER.last_month}') AS early_closed,
       CAST(count(*) FILTER (WHERE mob < tenure AND last_month < DATE '{LEDGER.last_month}') AS DOUBLE) / count(*)
           AS early_closed_share
FROM last_rows GROUP BY vintage"""
