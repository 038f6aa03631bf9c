"""Point-in-time operators: latest row per key, backward as-of join and the
full history join.

The as-of join never expands applications by a customer's history. Both
sides are first reduced to one row per (key, month): the history keeps the
best row of each month and the requests keep each distinct month once. Only
those reduced rows meet in a window per key, so even a customer holding a
large share of all applications contributes just one row per month to it.
The resolved match is then attached to every request with an equi-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditmart.schemas import CLICK_FEATURES, FEATURE_FIRST_MONTH, FEATURE_LAST_MONTH
from creditmart.sources.calendar import to_date


def best_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 payload: Sequence[str] = ()) -> DataFrame:
    """One row per key: the greatest by ``order`` and then ``payload``
    columns (NULL lowest). Partial aggregation keeps hot keys cheap."""
    cols = [*order, *[c for c in payload if c not in order]]
    best = df.groupBy(*keys).agg(F.max(F.struct(*cols)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in cols])


def applications(silver_loans: DataFrame, first=FEATURE_FIRST_MONTH,
                 last=FEATURE_LAST_MONTH) -> DataFrame:
    """Loan applications (month on book 0) of the requested months, one per
    (loan_id, snapshot_date), with the greatest non-NULL Customer_ID."""
    rows = silver_loans.where(
        (F.col("mob") == 0)
        & F.col("snapshot_date").between(F.lit(to_date(first)), F.lit(to_date(last))))
    return (rows.groupBy("loan_id", "snapshot_date")
            .agg(F.max("Customer_ID").alias("Customer_ID"))
            .select("loan_id", "Customer_ID", "snapshot_date"))


def attach(rows: DataFrame, found: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` left-joined to ``found`` on ``keys``; NULL keys match nothing.

    Rows whose first key is NULL are dealt out by their content, so that they don't
    all meet in one task. The keys are joined as one value: ``found`` may already
    be partitioned by them, and only if both sides are shuffled for this join can
    adaptive execution split a key with very many rows.
    """
    key, *others = keys
    scattered = F.concat(F.lit("\u0000"), F.xxhash64(*rows.columns).cast("string"))
    left = rows.withColumn("_key", F.struct(
        F.coalesce(F.col(key).cast("string"), scattered).alias(key), *others))
    right = found.dropna(subset=list(keys)).withColumn("_key", F.struct(
        F.col(key).cast("string").alias(key), *others)).drop(*keys)
    return left.join(right, "_key", "left").select(
        *rows.columns, *[c for c in found.columns if c not in keys])


def asof_matches(requests: DataFrame, history: DataFrame, key: str, request_time: str,
                 history_time: str, payload: Sequence[str], matched_time: str) -> DataFrame:
    """The match of each distinct (key, time) of ``requests``, one row each.

    It is the latest history row of the same
    key dated on or before its own time; when several history rows share that
    date, the greatest by the payload columns in order (NULL lowest) wins,
    and the payload always comes whole from that one row. Without a match the
    payload is NULL. NULL keys and times have no row.
    """
    known = history.where(F.col(key).isNotNull() & F.col(history_time).isNotNull()).withColumns(
        {"_k": F.col(key), "_mt": F.col(history_time)})
    wanted = (requests.where(F.col(key).isNotNull() & F.col(request_time).isNotNull())
              .select(F.col(key).alias("_k"), F.col(request_time).alias("_t")).distinct())
    # Only keys and times meet in the window. The payload is shuffled once, to be joined.
    events = (known.select("_k", F.col("_mt").alias("_t"), F.lit(0).alias("_side")).distinct()
              .unionByName(wanted.withColumn("_side", F.lit(1))))
    w = (Window.partitionBy("_k").orderBy("_t", "_side")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = events.withColumn("_mt", F.last(F.when(F.col("_side") == 0, F.col("_t")),
                                              ignorenulls=True).over(w)).where(F.col("_side") == 1)
    hist = known.groupBy("_k", "_mt").agg(F.max(F.struct(*payload)).alias("_p"))
    return matched.join(hist, ["_k", "_mt"], "left").select(
        F.col("_k").alias(key), F.col("_t").alias(request_time), F.col("_mt").alias(matched_time),
        *[F.col(f"_p.{c}").alias(c) for c in payload])


def asof_join(requests: DataFrame, history: DataFrame, key: str, request_time: str,
              history_time: str, payload: Sequence[str], matched_time: str) -> DataFrame:
    """Backward, inclusive as-of join with no age limit: every request row with
    its match (see :func:`asof_matches`), or NULLs."""
    matches = asof_matches(requests, history, key, request_time, history_time, payload,
                           matched_time)
    return attach(requests, matches, [key, request_time])


def clickstream_matches(apps: DataFrame, silver_clickstream: DataFrame) -> DataFrame:
    """Per customer and application month, the latest clickstream row dated on or
    before that month."""
    return asof_matches(apps, silver_clickstream, "Customer_ID", "snapshot_date",
                        "snapshot_date", CLICK_FEATURES, "clickstream_snapshot_date")


def application_clickstream(apps: DataFrame, silver_clickstream: DataFrame) -> DataFrame:
    """Each application with its customer's latest clickstream row dated on or
    before the application month."""
    out = attach(apps, clickstream_matches(apps, silver_clickstream),
                 ["Customer_ID", "snapshot_date"])
    return out.select("loan_id", "Customer_ID", "snapshot_date",
                      "clickstream_snapshot_date", *CLICK_FEATURES)


def clickstream_history_join(apps: DataFrame, silver_clickstream: DataFrame) -> DataFrame:
    """Every application paired with every clickstream row of its customer
    dated on or before it; applications without one appear once with NULLs.

    The output itself is one row per pair, so it is produced by a plain
    equi-join on the customer plus a date condition; adaptive skew handling
    splits the application side of a very busy customer across tasks.
    """
    clicks = silver_clickstream.where(F.col("Customer_ID").isNotNull()).select(
        F.col("Customer_ID").alias("_c"), F.col("snapshot_date").alias("clickstream_snapshot_date"),
        *CLICK_FEATURES)
    joined = apps.join(
        clicks,
        (apps["Customer_ID"] == clicks["_c"])
        & (clicks["clickstream_snapshot_date"] <= apps["snapshot_date"]),
        "left")
    return joined.select("loan_id", "Customer_ID", "snapshot_date",
                         "clickstream_snapshot_date", *CLICK_FEATURES)
