"""Structured Streaming versions of the landing, typing, labelling, as-of,
feature and summary jobs.

Every job reads the raw extracts as a stream of arriving files (any file in
the source folder whose name starts with the table name), keeps its progress
in a checkpoint under the lake so a restart neither loses nor repeats rows,
and accepts rows for any month in any order. Run with ``available_now``
(the default) a job processes everything that has arrived and stops; the
same query runs continuously with a processing-time trigger.

Row-local jobs (landing, typing, labels) append through Spark's file sink,
which commits each micro-batch exactly once. Tables of the newest row of a key
are stateful aggregations that append the keys each micro-batch changed. Jobs
that join sources keep the rows of each and recompute only the applications
that new rows can change. State has one row for each key of the result; for very
many keys, set ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditmart.operators import cleaning, features, landing, loans, reports, servicing, temporal
from creditmart.operators.profiles import latest_clickstream
from creditmart.plans.layers import TABLES, Lake
from creditmart.schemas import (
    APPLICATION_CLICKSTREAM,
    ATTRIBUTES,
    CLICKSTREAM,
    CUSTOMER_FEATURES,
    FEATURE_FIRST_MONTH,
    FEATURE_LAST_MONTH,
    FEATURE_STORE,
    FINANCIALS,
    LABEL_STORE,
    LEDGER,
    SILVER_CLICKSTREAM,
    SOURCES,
    simple_schema,
)
from creditmart.sources.calendar import to_date
from creditmart.sources.files import CSV_OPTIONS, materialize, read_csv_table, read_parquet_table
from creditmart.streaming.state import BatchTable


def raw_stream(spark: SparkSession, source_dir: str, name: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw extract ``name`` as a stream of arriving Parquet files, every
    column read as text by name."""
    source = SOURCES[name]
    schema = simple_schema(", ".join(f"{c} string" for c in source.columns))
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(f"{source_dir.rstrip('/')}/{name}*.parquet")


def _lake(spark: SparkSession, lake_dir: str | None, purpose: str) -> Lake:
    return Lake(spark, lake_dir) if lake_dir else Lake.fresh(spark, purpose)


def _start(df: DataFrame, checkpoint: str, available_now: bool, **sink) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    fmt = sink.pop("format", None)
    if fmt:
        writer = writer.format(fmt)
    for k, v in sink.pop("options", {}).items():
        writer = writer.option(k, v)
    if "partition_by" in sink:
        writer = writer.partitionBy(*sink.pop("partition_by"))
    if "foreach_batch" in sink:
        writer = writer.foreachBatch(sink.pop("foreach_batch"))
    if "output_mode" in sink:
        writer = writer.outputMode(sink.pop("output_mode"))
    path = sink.pop("path", None)
    return writer.start(path) if path else writer.start()


def _finish(*queries: StreamingQuery) -> None:
    for q in queries:
        q.awaitTermination()


# --- row-local streams ----------------------------------------------------------

MONTH_SHARES = 16


def _by_month(rows: DataFrame) -> DataFrame:
    """``rows`` dealt out by month, each month in shares. A writer sorts what its task
    holds by month; without this, that would be all rows the task reads, which in a
    well compressed extract are very many."""
    return rows.repartition("snapshot_date", F.pmod(F.xxhash64(*rows.columns), F.lit(MONTH_SHARES)))


def stream_bronze_landing(spark: SparkSession, source_dir: str, lake_dir: str | None = None,
                          available_now: bool = True) -> DataFrame:
    """Land arriving ledger rows as CSV per month; dropped rows go to the
    quarantine with their reason."""
    lake = _lake(spark, lake_dir, "stream-bronze")
    raw = raw_stream(spark, source_dir, LEDGER.name)
    landed = _start(_by_month(landing.land(raw, LEDGER)), f"{lake.root}/_checkpoints/bronze_loans",
                    available_now, format="csv", options=CSV_OPTIONS,
                    partition_by=["snapshot_date"], path=lake.path("bronze_loans"))
    rejected = _start(landing.rejected_rows(raw, LEDGER), f"{lake.root}/_checkpoints/quarantine",
                      available_now, format="parquet", partition_by=[landing.REASON],
                      path=f"{lake.root}/quarantine/{LEDGER.name}")
    _finish(landed, rejected)
    return read_csv_table(spark, lake.path("bronze_loans"), TABLES["bronze_loans"].schema)


def stream_silver_loans(spark: SparkSession, source_dir: str, lake_dir: str | None = None,
                        available_now: bool = True) -> DataFrame:
    """Type arriving ledger rows and derive their delinquency measures."""
    lake = _lake(spark, lake_dir, "stream-silver")
    silver = cleaning.type_loans(landing.land(raw_stream(spark, source_dir, LEDGER.name), LEDGER))
    _finish(_start(_by_month(silver), f"{lake.root}/_checkpoints/silver_loans", available_now,
                   format="parquet", partition_by=["snapshot_date"],
                   path=lake.path("silver_loans")))
    return read_parquet_table(spark, lake.path("silver_loans"), TABLES["silver_loans"].schema)


def stream_label_store(spark: SparkSession, source_dir: str, lake_dir: str | None = None,
                       available_now: bool = True) -> DataFrame:
    """Emit a label as soon as a loan's month-6 row arrives."""
    lake = _lake(spark, lake_dir, "stream-labels")
    silver = cleaning.type_loans(landing.land(raw_stream(spark, source_dir, LEDGER.name), LEDGER))
    _finish(_start(_by_month(loans.label_loans(silver)), f"{lake.root}/_checkpoints/label_store",
                   available_now, format="parquet",
                   partition_by=["label_def", "snapshot_date"], path=lake.path("label_store")))
    return read_parquet_table(spark, lake.path("label_store"), LABEL_STORE)


# --- keyed upserts ----------------------------------------------------------------

def stream_latest_clickstream(spark: SparkSession, source_dir: str, lake_dir: str | None = None,
                              available_now: bool = True) -> DataFrame:
    """Keep each customer's newest clickstream row; a late row for an older
    month never replaces a newer one."""
    lake = _lake(spark, lake_dir, "stream-latest")
    table = BatchTable(spark, f"{lake.root}/current/latest_clickstream", SILVER_CLICKSTREAM,
                       ["Customer_ID"])
    clicks = cleaning.type_clickstream(
        landing.land(raw_stream(spark, source_dir, CLICKSTREAM.name), CLICKSTREAM))
    _finish(_start(latest_clickstream(clicks), f"{lake.root}/_checkpoints/latest_clickstream",
                   available_now, output_mode="update", foreach_batch=table.append))
    return table.rows()


def stream_portfolio_summary(spark: SparkSession, source_dir: str, lake_dir: str | None = None,
                             available_now: bool = True) -> DataFrame:
    """Monthly portfolio totals, revised whenever late or restated rows for a
    month arrive. Each batch stores the loan months it changed and summarises
    only the months they belong to."""
    lake = _lake(spark, lake_dir, "stream-portfolio")
    loan_months = BatchTable(spark, f"{lake.root}/current/loan_months",
                             TABLES["silver_loans"].schema, ["loan_id", "snapshot_date"])
    summary = BatchTable(spark, f"{lake.root}/current/portfolio_summary", simple_schema(
        "snapshot_date date, active_loans bigint, customers bigint, total_balance double, "
        "total_overdue double, loans_in_arrears bigint, new_loans bigint"), ["snapshot_date"])
    silver = cleaning.type_loans(landing.land(raw_stream(spark, source_dir, LEDGER.name), LEDGER))

    def revise(changed: DataFrame, batch_id: int) -> None:
        loan_months.append(changed, batch_id)
        # At most the months of the calendar.
        months = [row[0] for row in
                  loan_months.added(batch_id).select("snapshot_date").distinct().collect()]
        summary.append(reports.portfolio_monthly_summary(
            loan_months.rows().where(F.col("snapshot_date").isin(months))), batch_id)

    _finish(_start(loans.resolve_loan_months(silver), f"{lake.root}/_checkpoints/portfolio_summary",
                   available_now, output_mode="update", foreach_batch=revise))
    return summary.rows()


# --- multi-source point-in-time streams -------------------------------------------

APP_ROWS = simple_schema("loan_id string, Customer_ID string, snapshot_date date, mob int")
ATTRIBUTE_ROWS = simple_schema("Customer_ID string, snapshot_date date, Age int")
_FIN_TYPES = {f.name: f.dataType.simpleString()
              for f in TABLES["silver_financials"].schema.fields}
FINANCIAL_ROWS = simple_schema(", ".join(
    ["Customer_ID string", "snapshot_date date"]
    + [f"{c} {_FIN_TYPES[c]}" for c in CUSTOMER_FEATURES if c != "Age"]))


def _events(spark: SparkSession, source_dir: str, names: list[str]) -> DataFrame:
    """One stream carrying typed rows of several sources, each in its own
    struct column, so that every micro-batch sees all sources in order."""
    typed = {
        LEDGER.name: lambda r: cleaning.type_loans(landing.land(r, LEDGER)).where(
            (F.col("mob") == 0) & F.col("snapshot_date").between(
                F.lit(to_date(FEATURE_FIRST_MONTH)), F.lit(to_date(FEATURE_LAST_MONTH))))
        .select(*APP_ROWS.fieldNames()),
        CLICKSTREAM.name: lambda r: cleaning.type_clickstream(landing.land(r, CLICKSTREAM))
        .where(F.col("Customer_ID").isNotNull()),
        ATTRIBUTES.name: lambda r: cleaning.type_attributes(landing.land(r, ATTRIBUTES))
        .select(*ATTRIBUTE_ROWS.fieldNames()),
        FINANCIALS.name: lambda r: cleaning.type_financials(landing.land(r, FINANCIALS))
        .select(*FINANCIAL_ROWS.fieldNames()),
    }
    out = None
    for name in names:
        part = typed[name](raw_stream(spark, source_dir, name)).select(
            F.struct("*").alias(name))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


ROW_SCHEMAS = {LEDGER.name: APP_ROWS, CLICKSTREAM.name: SILVER_CLICKSTREAM,
               ATTRIBUTES.name: ATTRIBUTE_ROWS, FINANCIALS.name: FINANCIAL_ROWS}


def _affected_applications(applied: BatchTable, others: list[BatchTable],
                           batch_id: int) -> DataFrame:
    """Applications that rows of this batch can change: those with new ledger
    rows, and those of customers with new rows in another source."""
    keys = ["loan_id", "snapshot_date"]
    changed = applied.added(batch_id).select(*keys)
    for other in others:
        customers = other.added(batch_id).select("Customer_ID").distinct()
        changed = changed.unionByName(
            applied.rows().join(customers, "Customer_ID", "left_semi").select(*keys))
    changed = changed.distinct().toDF("_loan", "_month")
    rows = applied.rows().join(changed, F.col("loan_id").eqNullSafe(F.col("_loan"))
                               & (F.col("snapshot_date") == F.col("_month")), "left_semi")
    return temporal.applications(rows, FEATURE_FIRST_MONTH, FEATURE_LAST_MONTH)


def _point_in_time_stream(spark: SparkSession, source_dir: str, lake: Lake, name: str,
                          sources: list[str], result: BatchTable,
                          compute: Callable[..., DataFrame], available_now: bool) -> DataFrame:
    """Keep ``result`` at what ``compute`` gives for the applications and the rows
    of the other ``sources``, in that order."""
    stores = [BatchTable(spark, f"{lake.root}/{name}/state/{source}", ROW_SCHEMAS[source])
              for source in sources]

    def revise(batch: DataFrame, batch_id: int) -> None:
        for source, store in zip(sources, stores, strict=True):
            store.append(batch.where(F.col(source).isNotNull()).select(f"{source}.*"), batch_id)
        applied, *others = stores
        apps = materialize(_affected_applications(applied, others, batch_id), "affected")
        customers = apps.select("Customer_ID").distinct()
        known = [other.rows().join(customers, "Customer_ID", "left_semi") for other in others]
        result.append(compute(apps, *known), batch_id)

    _finish(_start(_events(spark, source_dir, sources), f"{lake.root}/_checkpoints/{name}",
                   available_now, foreach_batch=revise))
    return result.rows()


def stream_application_clickstream(spark: SparkSession, source_dir: str,
                                   lake_dir: str | None = None,
                                   available_now: bool = True) -> DataFrame:
    """Attach clickstream to applications as both streams arrive; a match is
    revised when a better (later, still not after the application) row
    arrives late."""
    lake = _lake(spark, lake_dir, "stream-asof")
    result = BatchTable(spark, f"{lake.root}/current/application_clickstream",
                        APPLICATION_CLICKSTREAM, ["loan_id", "snapshot_date"])
    return _point_in_time_stream(spark, source_dir, lake, "application_clickstream",
                                 [LEDGER.name, CLICKSTREAM.name], result,
                                 temporal.application_clickstream, available_now)


def stream_feature_store(spark: SparkSession, source_dir: str, lake_dir: str | None = None,
                         available_now: bool = True) -> DataFrame:
    """Assemble feature rows as applications, attributes, financials and
    clickstream arrive, revising rows a late source row changes."""
    lake = _lake(spark, lake_dir, "stream-features")
    result = BatchTable(spark, f"{lake.root}/current/feature_store", FEATURE_STORE,
                        ["loan_id", "feature_snapshot_date"])
    return _point_in_time_stream(
        spark, source_dir, lake, "feature_store",
        [LEDGER.name, CLICKSTREAM.name, ATTRIBUTES.name, FINANCIALS.name], result,
        features.application_features, available_now)


def stream_loan_status(spark: SparkSession, source_dir: str, lake_dir: str | None = None,
                       available_now: bool = True) -> DataFrame:
    """Current-state loan table kept up to date from the ledger stream.

    The state keeps, per loan, the full typed row of its latest month after
    resolving repeats and restatements of that month, so a restated row for
    the latest month is weighed against the stored one, while rows for older
    months never replace a newer month. The published table holds each
    loan's latest snapshot_date, mob, balance, arrears and dpd.
    """
    lake = _lake(spark, lake_dir, "stream-loan-status")
    silver_schema = TABLES["silver_loans"].schema
    table = BatchTable(spark, f"{lake.root}/current/loan_status", silver_schema, ["loan_id"])
    order = ["snapshot_date", "dpd", "overdue_amt", "paid_amt", "balance", "Customer_ID"]
    rest = [c for c in silver_schema.fieldNames() if c not in order and c != "loan_id"]
    silver = cleaning.type_loans(landing.land(raw_stream(spark, source_dir, LEDGER.name), LEDGER))

    def latest(rows: DataFrame) -> DataFrame:
        best = rows.groupBy("loan_id").agg(F.max(F.struct(*order, *rest)).alias("_b"))
        return best.select("loan_id", *[F.col(f"_b.{c}").alias(c) for c in order + rest])

    _finish(_start(latest(silver.where(F.col("loan_id").isNotNull())),
                   f"{lake.root}/_checkpoints/loan_status", available_now,
                   output_mode="update", foreach_batch=table.append))
    return table.rows().select("loan_id", "snapshot_date", "mob", "balance", "overdue_amt", "dpd")


def stream_missed_month_alerts(spark: SparkSession, source_dir: str, lake_dir: str | None = None,
                               available_now: bool = True) -> DataFrame:
    """Alert on running loans whose next monthly row didn't arrive.

    The state holds the distinct ledger rows of each loan. Each batch judges the loans it
    has rows of anew, so a month that arrives late withdraws its alert; the row stored
    for a loan without one replaces those that it had. A loan's newest month is no alert
    until the ledger holds a later one.
    """
    lake = _lake(spark, lake_dir, "stream-alerts")
    table = BatchTable(spark, f"{lake.root}/current/missed_months", simple_schema(
        "loan_id string, last_month date, missed_month date, Customer_ID string, balance float"),
        ["loan_id"])
    silver = cleaning.type_loans(landing.land(raw_stream(spark, source_dir, LEDGER.name), LEDGER))
    ledgers = silver.where(F.col("loan_id").isNotNull()).groupBy("loan_id").agg(
        F.collect_set(F.struct(*[c for c in silver.columns if c != "loan_id"])).alias("months"))

    def judge(changed: DataFrame, batch_id: int) -> None:
        rows = changed.select("loan_id", F.inline("months"))
        table.append(servicing.missed_months(loans.resolve_loan_months(rows)), batch_id)

    _finish(_start(ledgers, f"{lake.root}/_checkpoints/missed_months", available_now,
                   output_mode="update", foreach_batch=judge))
    stored = table.rows()
    newest = stored.agg(F.max("last_month").alias("newest"))
    return (stored.join(F.broadcast(newest), F.col("missed_month") <= F.col("newest"))
            .select("loan_id", "missed_month", "Customer_ID", "balance"))
