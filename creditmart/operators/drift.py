"""Feature drift (population stability index) and information value.

Both bin each feature at its exact deciles. A decile is the smallest value
with at least that share of values at or below it. Cuts are found without
sorting raw rows: values are first counted per (column, value), a running
count over those distinct values (spread over value ranges, so no task holds
a whole column) marks the first value reaching each decile, and the nine
cuts per column form a table whose size is bounded by the number of
columns, which is then broadcast to bin the data. A value
equal to a cut falls in the lower bin, and equal cuts leave empty bins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARE_FLOOR = 0.0001


def unpivot_values(df: DataFrame, ids: Sequence[str], columns: Sequence[str],
                   keep_missing: bool = False) -> DataFrame:
    """One row per input row and column: ``column_name`` and ``value``
    (double). NULL and NaN values are dropped unless ``keep_missing``."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(c).cast("double").alias("value")) for c in columns])
    long = df.select(*ids, F.explode(cells).alias("_c")).select(
        *ids, F.col("_c.column_name").alias("column_name"), F.col("_c.value").alias("value"))
    if keep_missing:
        return long
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


# Value ranges per column used to spread the running count across tasks;
# each value is placed by comparing it with the range edges, so the count
# trades placement work per value against the size of the largest range.
RANGES = 64


def decile_cuts(values: DataFrame, bins: int = 10, ranges: int = RANGES) -> DataFrame:
    """Exact cut points per column: ``column_name`` and ``cuts``, an array of
    ``bins - 1`` ascending values (the 1/bins ... (bins-1)/bins quantiles).

    The running count over each column's sorted values is computed without
    putting a whole column in one task: approximate quantiles split every
    column into ``ranges`` value ranges, counts are summed per range (a table
    bounded by columns x ranges, broadcast back), and the exact running count
    inside each range only ever sorts that range's distinct values.
    """
    counts = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    probs = [i / ranges for i in range(1, ranges)]
    edges = values.groupBy("column_name").agg(
        F.percentile_approx("value", probs, 10_000).alias("_edges"))
    ranged = counts.join(F.broadcast(edges), "column_name").select(
        "column_name", "value", "_n",
        F.size(F.filter("_edges", lambda e: F.col("value") > e)).alias("_range"))
    per_range = ranged.groupBy("column_name", "_range").agg(F.sum("_n").alias("_range_n"))
    before = (Window.partitionBy("column_name").orderBy("_range")
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = per_range.select(
        "column_name", "_range",
        F.coalesce(F.sum("_range_n").over(before), F.lit(0)).alias("_before"),
        F.sum("_range_n").over(Window.partitionBy("column_name")).alias("_total"))
    upto = (Window.partitionBy("column_name", "_range").orderBy("value")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = ranged.join(F.broadcast(starts), ["column_name", "_range"]).select(
        "column_name", "value", "_n", "_total",
        (F.col("_before") + F.sum("_n").over(upto)).alias("_cum"))
    # Quantile k is reached at the first value whose running count c has
    # c * bins >= k * total; each value marks the quantiles it reaches first.
    prev = F.col("_cum") - F.col("_n")
    k_lo = F.floor(prev * bins / F.col("_total")).cast("int") + 1
    k_hi = F.least(F.floor(F.col("_cum") * bins / F.col("_total")).cast("int"), F.lit(bins - 1))
    marks = (running.where(k_lo <= k_hi)
             .select("column_name", "value", F.explode(F.sequence(k_lo, k_hi)).alias("_k")))
    return (marks.groupBy("column_name")
            .agg(F.array_sort(F.collect_list(F.struct("_k", "value"))).alias("_cuts"))
            .select("column_name", F.transform("_cuts", lambda s: s["value"]).alias("cuts")))


def assign_bins(values: DataFrame, cuts: DataFrame) -> DataFrame:
    """Bin index per value: the number of cuts strictly below it."""
    joined = values.join(F.broadcast(cuts), "column_name")
    return joined.withColumn(
        "bin", F.size(F.filter("cuts", lambda c: F.col("value") > c)).cast("int")).drop("cuts")


def population_stability(values: DataFrame, month: str, base_month, bins: int = 10) -> DataFrame:
    """PSI of each column for every month after ``base_month``, against the
    base month's decile bins."""
    base = values.where(F.col(month) == F.lit(base_month))
    cuts = decile_cuts(base, bins)
    binned = assign_bins(values, cuts)
    counts = binned.groupBy("column_name", month, "bin").agg(F.count(F.lit(1)).alias("_n"))
    totals = counts.groupBy("column_name", month).agg(F.sum("_n").alias("_total"))
    grid = totals.select("column_name", month, "_total",
                         F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    shares = (grid.join(counts, ["column_name", month, "bin"], "left")
              .select("column_name", month, "bin",
                      F.greatest(F.coalesce(F.col("_n"), F.lit(0)) / F.col("_total"),
                                 F.lit(SHARE_FLOOR)).alias("_share")))
    b = shares.where(F.col(month) == F.lit(base_month)).select(
        "column_name", "bin", F.col("_share").alias("_b"))
    m = shares.where(F.col(month) > F.lit(base_month))
    psi = (m.join(b, ["column_name", "bin"])
           .groupBy("column_name", month)
           .agg(F.sum((F.col("_share") - F.col("_b")) * F.log(F.col("_share") / F.col("_b")))
                .alias("psi")))
    return psi.select("column_name", month, F.col("psi").cast("double").alias("psi"))


def information_value(values: DataFrame, bins: int = 10) -> DataFrame:
    """Information value of each column against a 0/1 ``label``.

    ``values`` holds ``column_name``, ``value`` (NULL or NaN when missing)
    and ``label``. Missing values form their own bin; the rest are cut at
    the column's exact deciles.
    """
    present = values.where(F.col("value").isNotNull() & ~F.isnan("value"))
    cuts = decile_cuts(present, bins)
    binned = assign_bins(present, cuts).select("column_name", "bin", "label")
    missing = values.where(F.col("value").isNull() | F.isnan("value")).select(
        "column_name", F.lit(-1).alias("bin"), "label")
    counts = (binned.unionByName(missing).groupBy("column_name", "bin")
              .agg(F.count_if(F.col("label") == 0).alias("_good"),
                   F.count_if(F.col("label") == 1).alias("_bad")))
    totals = counts.groupBy("column_name").agg(F.sum("_good").alias("_tg"),
                                               F.sum("_bad").alias("_tb"))
    g = F.greatest(F.coalesce(F.try_divide("_good", "_tg"), F.lit(0.0)), F.lit(SHARE_FLOOR))
    b = F.greatest(F.coalesce(F.try_divide("_bad", "_tb"), F.lit(0.0)), F.lit(SHARE_FLOOR))
    iv = (counts.join(totals, "column_name")
          .groupBy("column_name").agg(F.sum((g - b) * F.log(g / b)).alias("information_value")))
    w = Window.orderBy(F.desc("information_value"), F.asc("column_name"))
    return iv.select("column_name", F.col("information_value").cast("double"),
                     F.row_number().over(w).cast("int").alias("rank"))
