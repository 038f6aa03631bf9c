"""The as-of join equals a brute-force join-then-rank, including for a
customer that holds most of the requests. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from creditmart.operators.temporal import asof_join, asof_matches

D = dt.date


def test_asof_matches_brute_force_with_hot_customer(spark):
    requests = spark.createDataFrame(
        [(f"L{i}", "HOT", D(2024, 1 + i % 3, 1)) for i in range(300)]
        + [("A", "C1", D(2024, 3, 1)), ("B", "C2", D(2024, 1, 1)), ("N", None, D(2024, 2, 1)),
           ("Z", "C9", D(2024, 2, 1))],
        "loan_id string, Customer_ID string, snapshot_date date")
    history = spark.createDataFrame(
        [("HOT", D(2023, 12, 1), 1.0, 5.0), ("HOT", D(2024, 2, 1), None, 7.0),
         ("HOT", D(2024, 2, 1), 2.0, None), ("HOT", D(2024, 4, 1), 9.0, 9.0),
         ("C1", D(2024, 3, 1), float("nan"), 1.0), ("C1", D(2024, 3, 1), 3.0, 2.0),
         ("C2", D(2024, 2, 1), 4.0, 4.0), (None, D(2024, 1, 1), 8.0, 8.0)],
        "Customer_ID string, snapshot_date date, f1 float, f2 float")
    got = asof_join(requests, history, "Customer_ID", "snapshot_date", "snapshot_date",
                    ["f1", "f2"], "matched")
    h = history.select(F.col("Customer_ID").alias("c"), F.col("snapshot_date").alias("matched"),
                       "f1", "f2")
    pairs = requests.join(h, (requests.Customer_ID == h.c)
                          & (h.matched <= requests.snapshot_date), "left")
    w = Window.partitionBy("loan_id", "snapshot_date").orderBy(
        F.desc_nulls_last("matched"), F.desc_nulls_last("f1"), F.desc_nulls_last("f2"))
    brute = (pairs.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
             .select("loan_id", "Customer_ID", "snapshot_date", "matched", "f1", "f2"))
    got = got.select("loan_id", "Customer_ID", "snapshot_date", "matched", "f1", "f2")
    assert got.count() == requests.count()
    assert got.exceptAll(brute).count() == 0 and brute.exceptAll(got).count() == 0
    nan_pick = got.where(F.col("loan_id") == "A").first()
    assert nan_pick.matched == D(2024, 3, 1) and nan_pick.f2 == 1.0


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_future_clickstream_rows_change_nothing(spark, sf_small):
    from creditmart.operators.temporal import application_clickstream
    from creditmart.plans.mart import Mart
    mart = Mart(spark, sf_small)
    clicks = mart.silver_clickstream
    # Made-up rows dated after every application, for customers that have applications.
    future = (mart.applications.select("Customer_ID").where(F.col("Customer_ID").isNotNull())
              .distinct().select("Customer_ID", F.lit(D(2030, 1, 1)).alias("snapshot_date"),
                                 *[F.lit(999.0).cast("float").alias(f"fe_{i}")
                                   for i in range(1, 21)]))
    _same(application_clickstream(mart.applications, clicks),
          application_clickstream(mart.applications, clicks.unionByName(future)))


def test_profile_ignores_rows_after_the_date(spark, sf_small):
    from creditmart.operators.profiles import customer_profile_asof
    from creditmart.plans.mart import Mart
    mart = Mart(spark, sf_small)
    attrs, fins = mart.silver_attributes, mart.silver_financials
    # Made-up later rows for existing customers.
    later_attrs = attrs.withColumn("snapshot_date", F.lit(D(2024, 7, 1))).withColumn(
        "Age", F.lit(99))
    later_fins = fins.withColumn("snapshot_date", F.lit(D(2024, 7, 1))).withColumn(
        "Annual_Income", F.lit(1.0).cast("float"))
    _same(customer_profile_asof(attrs, fins, "2024-06-15"),
          customer_profile_asof(attrs.unionByName(later_attrs), fins.unionByName(later_fins),
                                "2024-06-15"))


def test_payload_is_not_shuffled_for_the_window(spark):
    requests = spark.createDataFrame([("a", D(2024, 3, 1))], "who string, day date")
    history = spark.createDataFrame([("a", D(2024, 1, 1), 1.5)], "who string, day date, wide double")
    found = asof_matches(requests, history, "who", "day", "day", ["wide"], "matched")
    assert [tuple(r) for r in found.collect()] == [("a", D(2024, 3, 1), D(2024, 1, 1), 1.5)]

    def nodes(plan):
        yield plan
        for i in range(plan.children().size()):
            yield from nodes(plan.children().apply(i))

    windows = [n for n in nodes(found._jdf.queryExecution().optimizedPlan()) if n.nodeName() == "Window"]
    assert windows and all("wide" not in n.schema().simpleString() for n in windows)
