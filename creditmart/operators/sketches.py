"""Approximate monitoring statistics from mergeable sketches.

Distinct counts use HyperLogLog++ and quantiles use Spark's quantile
summaries; both are built per partition and merged, so no group is ever
sorted or collected whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.operators.reports import columns_to_rows
from creditmart.sources.calendar import month_spine, to_date

# Relative accuracy of the quantile sketches: rank error <= n / ACCURACY (0.1%,
# ten times inside the 1% monitoring tolerance).
QUANTILE_ACCURACY = 1_000
# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Stored distinct-count sketches have 2^14 registers, for a relative error of about 0.8 %.
SUMMARY_BITS = 14


def approx_distinct_by_month(landed: DataFrame, source: str, column: str = "Customer_ID",
                             rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-NULL ``column`` values and exact rows per month."""
    return (landed.groupBy("snapshot_date")
            .agg(F.approx_count_distinct(column, rsd).cast("double").alias("customers_estimate"),
                 F.count(F.lit(1)).alias("exact_rows"))
            .select(F.lit(source).alias("source"), "snapshot_date", "customers_estimate",
                    "exact_rows"))


def approx_quantiles(df: DataFrame, month: str, columns: Sequence[str],
                     probs: Sequence[float], names: Sequence[str],
                     floating: Sequence[str]) -> DataFrame:
    """Per month and column: exact count ``n`` of non-NULL, non-NaN values
    and approximate quantiles at ``probs``, each an actual value."""
    aggs = []
    for c in columns:
        col = F.col(c)
        valid = col.isNotNull() & ~F.isnan(col) if c in floating else col.isNotNull()
        v = F.when(valid, col.cast("double"))
        aggs.append(F.count(v).alias(f"{c}__n"))
        aggs.append(F.percentile_approx(v, list(probs), QUANTILE_ACCURACY).alias(f"{c}__q"))
    agg = df.groupBy(month).agg(*aggs)
    for c in columns:
        for i, name in enumerate(names):
            agg = agg.withColumn(f"{c}__{name}", F.col(f"{c}__q")[i])
    long = columns_to_rows(agg, [month], columns, ["n", *names])
    return long.where(F.col("n") > 0).select("column_name", month, "n", *names)


def approx_dpd_percentiles(silver_loans: DataFrame) -> DataFrame:
    """Median and tail days past due among delinquent rows per month."""
    rows = silver_loans.where(F.col("dpd") > 0)
    q = F.percentile_approx("dpd", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = rows.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("snapshot_date", "n", *[F.col("_q")[i].cast("int").alias(name)
                                             for i, name in enumerate(["p50", "p90", "p99"])])


def monthly_summaries(landed: DataFrame, column: str = "Customer_ID") -> DataFrame:
    """One mergeable sketch of the distinct non-NULL ``column`` values of each month."""
    return landed.groupBy("snapshot_date").agg(
        F.hll_sketch_agg(column, F.lit(SUMMARY_BITS)).alias("summary"))


def distinct_by_range(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """Estimated distinct values of every range of consecutive months from ``first`` to
    ``last``, merged from the months' ``summaries`` alone. Ranges without any count 0."""
    month = F.expr("interval 1 month")
    ranges = month_spine(summaries.sparkSession, first, last, "from_month").withColumn(
        "to_month", F.explode(F.sequence("from_month", F.lit(to_date(last)), month)))
    inside = ranges.withColumn("snapshot_date", F.explode(F.sequence("from_month", "to_month", month)))
    return inside.join(summaries, "snapshot_date", "left").groupBy("from_month", "to_month").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("summary")).cast("double"), F.lit(0.0))
        .alias("customers_estimate"))
