"""Portfolio, delinquency and data-quality reports.

Reports that profile many columns aggregate them side by side in one
grouped pass (with map-side partial aggregation) and only then turn the
small aggregated result into one row per column; the data itself is never
exploded per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditmart.functions.measures import dpd_bucket
from creditmart.schemas import LEDGER
from creditmart.sources.calendar import months_between_whole, to_date


def columns_to_rows(agg: DataFrame, ids: Sequence[str], columns: Sequence[str],
                    metrics: Sequence[str], name: str = "column_name") -> DataFrame:
    """Turn ``<column>__<metric>`` aggregate columns into one row per id and
    column, with one field per metric. Runs on the already aggregated rows."""
    cells = [F.struct(F.lit(c).alias(name), *[F.col(f"{c}__{m}").alias(m) for m in metrics])
             for c in columns]
    return (agg.select(*ids, F.explode(F.array(*cells)).alias("_cell"))
            .select(*ids, *[F.col(f"_cell.{f}").alias(f) for f in [name, *metrics]]))


def _valid(c: str, floating: bool) -> Column:
    col = F.col(c)
    return col.isNotNull() & ~F.isnan(col) if floating else col.isNotNull()


# --- loan-month reports -----------------------------------------------------

def vintage_default_curve(loan_months: DataFrame, dpd: int = 30, max_mob: int = 12) -> DataFrame:
    """Share of loans at least ``dpd`` days past due per origination month
    and month on book (1 to ``max_mob``)."""
    rows = loan_months.where(F.col("loan_start_date").isNotNull()
                             & F.col("mob").between(1, max_mob))
    agg = (rows.groupBy(F.trunc("loan_start_date", "month").alias("vintage"), "mob")
           .agg(F.count(F.lit(1)).alias("loans"),
                F.count_if(F.col("dpd") >= dpd).alias("delinquent_30")))
    return agg.select("vintage", "mob", "loans", "delinquent_30",
                      (F.col("delinquent_30") / F.col("loans")).cast("double").alias("rate"))


def delinquency_bucket_summary(loan_months: DataFrame) -> DataFrame:
    """Loans, balances and arrears per month and days-past-due bucket."""
    return (loan_months.groupBy("snapshot_date", dpd_bucket("dpd").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("loans"),
                 F.sum(F.col("balance").cast("double")).alias("total_balance"),
                 F.sum(F.col("overdue_amt").cast("double")).alias("total_overdue")))


def roll_rate_matrix(loan_months: DataFrame) -> DataFrame:
    """Moves between days-past-due buckets from one month to the next.

    One window per loan (a loan has at most a few dozen months) finds the
    next month; only moves to exactly the following calendar month count.
    """
    w = Window.partitionBy("loan_id").orderBy("snapshot_date")
    paired = loan_months.select(
        "loan_id", "snapshot_date", dpd_bucket("dpd").alias("from_bucket"),
        F.lead("snapshot_date").over(w).alias("_next_date"),
        F.lead(dpd_bucket("dpd")).over(w).alias("to_bucket"))
    moves = (paired.where(F.col("_next_date") == F.add_months("snapshot_date", 1))
             .groupBy("from_bucket", "to_bucket").agg(F.count(F.lit(1)).alias("transitions")))
    total = F.sum("transitions").over(Window.partitionBy("from_bucket"))
    return moves.select("from_bucket", "to_bucket", "transitions",
                        (F.col("transitions") / total).cast("double").alias("share"))


def portfolio_monthly_summary(loan_months: DataFrame) -> DataFrame:
    """Active loans, customers, balances, arrears and new bookings per month."""
    return (loan_months.groupBy("snapshot_date")
            .agg(F.count(F.lit(1)).alias("active_loans"),
                 F.count_distinct("Customer_ID").alias("customers"),
                 F.sum(F.col("balance").cast("double")).alias("total_balance"),
                 F.sum(F.col("overdue_amt").cast("double")).alias("total_overdue"),
                 F.count_if(F.col("overdue_amt") > 0).alias("loans_in_arrears"),
                 F.count_if(F.col("mob") == 0).alias("new_loans")))


def loan_performance_summary(loan_months: DataFrame, dpd: int = 30) -> DataFrame:
    """One record per loan: span, worst dpd, months in arrears, first serious
    delinquency and the latest balance."""
    agg = (loan_months.groupBy("loan_id")
           .agg(F.min("snapshot_date").alias("first_month"),
                F.max("snapshot_date").alias("last_month"),
                F.count(F.lit(1)).cast("int").alias("months_observed"),
                F.max("dpd").alias("max_dpd"),
                F.count_if(F.col("overdue_amt") > 0).cast("int").alias("months_in_arrears"),
                F.min(F.when(F.col("dpd") >= dpd, F.col("snapshot_date"))).alias("first_30dpd_month"),
                F.max(F.struct("snapshot_date", "balance")).alias("_last")))
    return agg.select("loan_id", "first_month", "last_month", "months_observed", "max_dpd",
                      "months_in_arrears", "first_30dpd_month",
                      F.col("_last.balance").alias("last_balance"))


def customer_exposure_by_month(loan_months: DataFrame) -> DataFrame:
    """Per customer and month: loans, balance, arrears and worst dpd.

    Grouping with partial aggregation keeps a house account that owns a
    large share of all loans from landing in one task unreduced.
    """
    return (loan_months.where(F.col("Customer_ID").isNotNull())
            .groupBy("Customer_ID", "snapshot_date")
            .agg(F.count(F.lit(1)).alias("loans"),
                 F.sum(F.col("balance").cast("double")).alias("total_balance"),
                 F.sum(F.col("overdue_amt").cast("double")).alias("total_overdue"),
                 F.max("dpd").alias("max_dpd")))


def top_customers_by_exposure(exposure: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the largest total balance per month.

    The rank filter lets Spark cut each month to its top ``n`` inside every
    partition before the shuffle, so a month is never sorted whole.
    """
    w = Window.partitionBy("snapshot_date").orderBy(F.desc("total_balance"),
                                                    F.asc("Customer_ID"))
    ranked = exposure.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select(
        "snapshot_date", F.col("rank").cast("int").alias("rank"), "Customer_ID",
        "total_balance", "loans")


def monthly_new_applications(loan_applications: DataFrame) -> DataFrame:
    """New loans, distinct customers, principal and mean tenure per month."""
    return (loan_applications.groupBy("snapshot_date")
            .agg(F.count(F.lit(1)).alias("applications"),
                 F.count_distinct("Customer_ID").alias("distinct_customers"),
                 F.sum(F.col("loan_amt").cast("double")).alias("total_loan_amt"),
                 F.avg(F.col("tenure").cast("double")).alias("avg_tenure")))


def label_definition_grid(labels: DataFrame, definitions: DataFrame) -> DataFrame:
    """Labelled rows, positives and positive rate per definition; a
    definition with no rows still appears with a NULL rate."""
    counts = labels.groupBy("label_def").agg(
        F.count(F.lit(1)).alias("labelled_rows"), F.sum("label").cast("long").alias("positives"))
    out = definitions.join(counts, "label_def", "left").select(
        "label_def", F.col("def_dpd").alias("dpd_threshold"), F.col("def_mob").alias("mob"),
        F.coalesce("labelled_rows", F.lit(0)).cast("long").alias("labelled_rows"),
        F.coalesce("positives", F.lit(0)).cast("long").alias("positives"))
    return out.withColumn(
        "positive_rate",
        F.when(F.col("labelled_rows") > 0,
               F.col("positives") / F.col("labelled_rows")).cast("double"))


def default_rate_by_segment(model_rows: DataFrame) -> DataFrame:
    """Default rate by age decade, delayed-payment flag and clickstream presence."""
    age = F.when(F.col("Age").isNull(), F.lit("unknown")).otherwise(
        (F.floor(F.col("Age") / 10) * 10).cast("int").cast("string"))
    flag = F.coalesce(F.col("delayed_payment_flag").cast("string"), F.lit("unknown"))
    click = F.when(F.col("clickstream_snapshot_date").isNotNull(), "yes").otherwise("no")
    segments = F.array(
        F.struct(F.lit("age_decade").alias("segment_type"), age.alias("segment")),
        F.struct(F.lit("delayed_payment_flag").alias("segment_type"), flag.alias("segment")),
        F.struct(F.lit("has_clickstream").alias("segment_type"), click.alias("segment")))
    rows = model_rows.select(F.explode(segments).alias("_s"), "label")
    agg = (rows.groupBy(F.col("_s.segment_type").alias("segment_type"),
                        F.col("_s.segment").alias("segment"))
           .agg(F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("label") == 1).alias("positives")))
    return agg.withColumn("positive_rate", (F.col("positives") / F.col("rows")).cast("double"))


# --- landing and quality reports --------------------------------------------

def duplicate_keys(landed: DataFrame, source: str, key: Sequence[str],
                   columns: Sequence[str]) -> DataFrame:
    """Keys on two or more landed rows per month, split into exact repeats
    and conflicting restatements (rows not all identical, NULL equal NULL).

    Two grouped passes: identical rows collapse first (grouping treats NULL
    as equal to NULL), then each key counts its rows and distinct variants.
    """
    keyed = landed.where(F.col(key[0]).isNotNull())
    variants = keyed.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = (variants.groupBy(*key)
               .agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_variants"))
               .where(F.col("_rows") >= 2))
    return (per_key.groupBy("snapshot_date")
            .agg(F.count(F.lit(1)).alias("duplicated_keys"),
                 F.sum("_rows").cast("long").alias("duplicate_rows"),
                 F.count_if(F.col("_variants") > 1).alias("conflicting_keys"))
            .select(F.lit(source).alias("source"), "snapshot_date", "duplicated_keys",
                    "duplicate_rows", "conflicting_keys"))


def loan_month_gaps(landed_ledger: DataFrame) -> DataFrame:
    """Loans whose landed history skips months between first and last."""
    agg = (landed_ledger.where(F.col("loan_id").isNotNull()).groupBy("loan_id")
           .agg(F.min("snapshot_date").alias("first_month"),
                F.max("snapshot_date").alias("last_month"),
                F.count_distinct("snapshot_date").cast("int").alias("present_months")))
    expected = (months_between_whole(F.col("last_month"), F.col("first_month")) + 1).cast("int")
    return (agg.select("loan_id", "first_month", "last_month",
                       expected.alias("expected_months"), "present_months")
            .withColumn("missing_months",
                        (F.col("expected_months") - F.col("present_months")).cast("int"))
            .where(F.col("missing_months") > 0))


def missingness(df: DataFrame, month: str, columns: Sequence[str],
                floating: Sequence[str]) -> DataFrame:
    """Share of rows per month where each column is NULL (or NaN)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        aggs.append(F.count_if(~_valid(c, c in floating)).alias(f"{c}__missing"))
    agg = df.groupBy(month).agg(*aggs)
    for c in columns:
        agg = agg.withColumn(f"{c}__rows", F.col("_rows"))
    long = columns_to_rows(agg, [month], columns, ["rows", "missing"])
    return long.select("column_name", month, "rows", "missing",
                       (F.col("missing") / F.col("rows")).cast("double").alias("missing_share"))


def column_stats(df: DataFrame, month: str, columns: Sequence[str]) -> DataFrame:
    """Count, NULL/NaN count, mean, sample standard deviation, min and max of
    each floating column per month, over its non-missing values."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        v = F.when(_valid(c, True), F.col(c).cast("double"))
        aggs += [F.count_if(~_valid(c, True)).alias(f"{c}__nulls"),
                 F.avg(v).alias(f"{c}__mean"), F.stddev_samp(v).alias(f"{c}__stddev"),
                 F.min(v).alias(f"{c}__min_value"), F.max(v).alias(f"{c}__max_value")]
    agg = df.groupBy(month).agg(*aggs)
    for c in columns:
        agg = agg.withColumn(f"{c}__rows", F.col("_rows"))
    long = columns_to_rows(agg, [month], columns,
                           ["rows", "nulls", "mean", "stddev", "min_value", "max_value"])
    return long.select("column_name", month, "rows", "nulls", "mean", "stddev",
                       "min_value", "max_value")


def applications_without_features(app_clickstream: DataFrame, attributes: DataFrame,
                                  financials: DataFrame) -> DataFrame:
    """Applications lacking same-month attributes, same-month financials or
    any earlier clickstream. Existence is checked against the distinct keys
    of each source, so repeated source rows never multiply applications."""
    keys = ["Customer_ID", "snapshot_date"]
    has_a = attributes.select(*keys).distinct().withColumn("has_attributes", F.lit(True))
    has_f = financials.select(*keys).distinct().withColumn("has_financials", F.lit(True))
    out = (app_clickstream.select("loan_id", "snapshot_date", "Customer_ID",
                                  F.col("clickstream_snapshot_date").isNotNull()
                                  .alias("has_clickstream"))
           .join(has_a, keys, "left").join(has_f, keys, "left")
           .select("loan_id", "snapshot_date", "Customer_ID",
                   F.coalesce("has_attributes", F.lit(False)).alias("has_attributes"),
                   F.coalesce("has_financials", F.lit(False)).alias("has_financials"),
                   "has_clickstream"))
    return out.where(~(F.col("has_attributes") & F.col("has_financials")
                       & F.col("has_clickstream")))


def features_without_label(feature_store: DataFrame, label_store: DataFrame,
                           silver_loans: DataFrame) -> DataFrame:
    """Feature-store loans with no label row, with their last ledger month."""
    feats = feature_store.select("loan_id", "feature_snapshot_date").distinct()
    unlabelled = feats.join(label_store.select("loan_id"), "loan_id", "left_anti")
    last = silver_loans.groupBy("loan_id").agg(F.max("snapshot_date").alias("last_ledger_month"))
    return unlabelled.join(last, "loan_id", "left").select(
        "loan_id", "feature_snapshot_date", "last_ledger_month")


def clickstream_match_staleness(app_clickstream: DataFrame) -> DataFrame:
    """How many whole months old each application's clickstream match is."""
    months_old = months_between_whole(F.col("snapshot_date"), F.col("clickstream_snapshot_date"))
    return (app_clickstream.groupBy(months_old.alias("months_old"))
            .agg(F.count(F.lit(1)).alias("applications")))


def customer_key_variants(ids_by_table: dict[str, DataFrame]) -> DataFrame:
    """Customer identifiers that differ from another only by case or
    surrounding spaces, with the tables that hold each raw value."""
    parts = [df.select(F.col("Customer_ID"), F.lit(name).alias("_table"))
             .where(F.col("Customer_ID").isNotNull()).distinct()
             for name, df in ids_by_table.items()]
    ids = parts[0]
    for p in parts[1:]:
        ids = ids.unionByName(p)
    per_id = (ids.groupBy("Customer_ID")
              .agg(F.array_join(F.array_sort(F.collect_set("_table")), ",").alias("source_tables"))
              .withColumn("normal_form", F.upper(F.trim(F.col("Customer_ID")))))
    shared = (per_id.groupBy("normal_form").agg(F.count(F.lit(1)).alias("_ids"))
              .where(F.col("_ids") > 1).select("normal_form"))
    return per_id.join(shared, "normal_form").select("Customer_ID", "normal_form", "source_tables")


def collections_queue(loan_months: DataFrame, dpd: int = 30) -> DataFrame:
    """Loans that newly reach ``dpd`` days past due in a month: at least
    ``dpd`` now, and not already so in the loan's month just before (a loan
    first seen already delinquent enters the queue in that month). One window
    per loan, so the work splits by loan."""
    w = Window.partitionBy("loan_id").orderBy("snapshot_date")
    prev_date = F.lag("snapshot_date").over(w)
    prev_dpd = F.lag("dpd").over(w)
    already = F.coalesce((prev_date == F.add_months("snapshot_date", -1)) & (prev_dpd >= dpd),
                         F.lit(False))
    flagged = loan_months.select("snapshot_date", "loan_id", "Customer_ID", "dpd",
                                 "overdue_amt", "balance", already.alias("_already"))
    return flagged.where((F.col("dpd") >= dpd) & ~F.col("_already")).drop("_already")


def cure_rate_by_vintage(loan_months: DataFrame, dpd: int = 30, within: int = 3) -> DataFrame:
    """Per origination month: loans that ever reach ``dpd`` days past due,
    how many of them are current again (dpd 0) in a loan month at most
    ``within`` months after they first reached it, and that share. Windows
    and groups are per loan, so no step gathers a month or a customer."""
    rows = loan_months.where(F.col("loan_start_date").isNotNull())
    per_loan = Window.partitionBy("loan_id")
    first_bad = F.min(F.when(F.col("dpd") >= dpd, F.col("snapshot_date"))).over(per_loan)
    marked = rows.select("loan_id", "loan_start_date", "snapshot_date", "dpd",
                         first_bad.alias("_first_bad"))
    cured_row = ((F.col("dpd") == 0) & (F.col("snapshot_date") > F.col("_first_bad"))
                 & (F.col("snapshot_date") <= F.add_months("_first_bad", within)))
    loans = (marked.where(F.col("_first_bad").isNotNull())
             .groupBy("loan_id")
             .agg(F.min(F.trunc("loan_start_date", "month")).alias("vintage"),
                  F.max(cured_row.cast("int")).alias("_cured")))
    agg = loans.groupBy("vintage").agg(F.count(F.lit(1)).alias("delinquent_loans"),
                                       F.sum("_cured").cast("long").alias("cured_loans"))
    return agg.withColumn("cure_rate",
                          (F.col("cured_loans") / F.col("delinquent_loans")).cast("double"))


def early_closure_by_vintage(loan_months: DataFrame, last_month=LEDGER.last_month) -> DataFrame:
    """Per origination month: loans, and those closed early (prepaid): a prepaid
    loan stops appearing, so its latest month is before the end of its tenure and
    before the last month of the ledger. The latest month comes from a per-loan
    max of a struct, so each loan is reduced map-side."""
    rows = loan_months.where(F.col("loan_start_date").isNotNull())
    per_loan = rows.groupBy("loan_id").agg(
        F.min(F.trunc("loan_start_date", "month")).alias("vintage"),
        F.max(F.struct("snapshot_date", "mob", "tenure")).alias("_last"))
    closed = (F.col("_last.mob") < F.col("_last.tenure")) & (
        F.col("_last.snapshot_date") < F.lit(to_date(last_month)))
    agg = per_loan.groupBy("vintage").agg(F.count(F.lit(1)).alias("loans"),
                                          F.count_if(closed).alias("early_closed"))
    return agg.withColumn("early_closed_share",
                          (F.col("early_closed") / F.col("loans")).cast("double"))
