"""The feature join stays balanced and keeps every row."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from creditmart.operators import features, temporal
from creditmart.schemas import SILVER_ATTRIBUTES, SILVER_CLICKSTREAM, SILVER_FINANCIALS

SMALL_PARTITIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def small_partitions(spark):
    before = {k: spark.conf.get(k, None) for k in SMALL_PARTITIONS}
    for k, v in SMALL_PARTITIONS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_a_busy_customer_is_split_over_tasks(spark, small_partitions):
    # Made-up applications: one customer has most of them, all in one month.
    month = F.lit(dt.date(2024, 3, 1))
    apps = spark.range(0, 60_000, numPartitions=12).select(
        F.concat(F.lit("LN"), "id").alias("loan_id"),
        F.when(F.col("id") % 5 == 0, F.concat(F.lit("C"), "id")).when(
            F.col("id") % 5 < 4, F.lit("HOUSE")).alias("Customer_ID"), month.alias("snapshot_date"))
    empty = {s: spark.createDataFrame([], s) for s in (
        SILVER_CLICKSTREAM, SILVER_ATTRIBUTES, SILVER_FINANCIALS)}
    rows = features.application_features(apps, *empty.values())
    collected = rows.select("loan_id", "Age", "fe_1", "Annual_Income")
    assert len(collected.collect()) == 60_000
    assert "skew=true" in collected._jdf.queryExecution().executedPlan().toString()
    labels = apps.select("loan_id", F.lit(1).alias("label"))
    model = features.join_labels(rows, labels).select("loan_id", "fe_1", "label")
    assert len(model.collect()) == 60_000
    assert "skew=true" in model._jdf.queryExecution().executedPlan().toString()


def test_rows_without_a_key_match_nothing_and_stay(spark):
    rows = spark.createDataFrame([(None, 1), (None, 1), ("a", 1), ("b", 1)], "k string, t int")
    found = spark.createDataFrame([(None, 1, "x"), ("a", 1, "y"), ("a", 1, "z")],
                                  "k string, t int, v string")
    got = sorted(map(tuple, temporal.attach(rows, found, ["k", "t"]).collect()), key=str)
    assert got == sorted([(None, 1, None), (None, 1, None), ("a", 1, "y"), ("a", 1, "z"),
                          ("b", 1, None)], key=str)
