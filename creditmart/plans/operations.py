"""Operational jobs: backfills, monthly refresh, restarts, partition repair,
quarantine, round-trip checks, multi-definition labels and current-state
upserts.

Jobs that write take ``lake_dir``; without it they work in a fresh folder
under the shared scratch root (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.operators import features, loans, profiles
from creditmart.operators.landing import REASON
from creditmart.operators.quality import changed_months
from creditmart.plans.layers import (
    TABLE_ORDER,
    TABLES,
    TABLES_OF_CALENDAR,
    Lake,
    build_tables,
    month_counts,
)
from creditmart.plans.mart import Mart
from creditmart.plans.reports import STORE_DEFINITIONS
from creditmart.schemas import (
    APPLICATIONS,
    ATTRIBUTES,
    CLICKSTREAM,
    LABEL_STORE,
    LEDGER,
    MODEL_DATASET,
    SOURCES,
    label_definition_name,
)
from creditmart.sources.calendar import month_list, month_spine, to_date
from creditmart.sources.files import (
    is_complete,
    materialize,
    month_specs,
    path_exists,
    read_csv_table,
    read_parquet_table,
    replace_partitions,
)

def _lake(spark: SparkSession, lake_dir: str | None, purpose: str) -> Lake:
    return Lake(spark, lake_dir) if lake_dir else Lake.fresh(spark, purpose)


# --- landing checks -----------------------------------------------------------

def landing_rejects(spark: SparkSession, source_dir: str,
                    lake_dir: str | None = None) -> DataFrame:
    """Quarantine every raw row that landing drops, unchanged and with its
    reason, one folder per source; report rejected rows per source and
    reason, counted from the quarantine as written."""
    lake = _lake(spark, lake_dir, "quarantine")
    mart = Mart(spark, source_dir)
    parts = []
    for name in SOURCES:
        path = f"{lake.root}/quarantine/{name}"
        rejected = mart.rejected(name)
        quarantine = rejected.schema  # a clean extract leaves no files to infer it from
        (rejected.hint("rebalance", REASON).write.mode("overwrite")
         .partitionBy(REASON).parquet(path))
        written = spark.read.schema(quarantine).parquet(path)
        parts.append(written.groupBy(F.col(REASON).alias("reason"))
                     .agg(F.count(F.lit(1)).alias("rejected_rows"))
                     .select(F.lit(name).alias("source"), "reason", "rejected_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bronze_csv_round_trip(spark: SparkSession, source_dir: str,
                          lake_dir: str | None = None) -> DataFrame:
    """Write each source's landed rows as CSV, read them back by header name
    and count rows whose text did not survive exactly (as a multiset, NULL
    equal to NULL)."""
    lake = _lake(spark, lake_dir, "roundtrip")
    mart = Mart(spark, source_dir)
    rows = []
    for table, name in (("bronze_loans", "loan_ledger"), ("bronze_attributes", "customer_attributes"),
                        ("bronze_financials", "customer_financials"),
                        ("bronze_clickstream", "clickstream_features")):
        landed = mart.landed(name)
        counts = lake.write(table, landed)
        back = read_csv_table(spark, lake.path(table), TABLES[table].schema)
        written = sum(counts.values())
        # Only months that differ are compared row by row.
        months = [month for month, _, _ in changed_months(landed, back, "snapshot_date")]
        differ = F.col("snapshot_date").isin(months)
        changed = landed.where(differ).exceptAll(back.where(differ)).count() if months else 0
        rows.append((name, written, back.count(), changed))
    return spark.createDataFrame(
        rows, "source string, rows_written bigint, rows_read bigint, rows_changed bigint")


# --- label definitions --------------------------------------------------------

LABEL_BY_DEFINITION_FOLDER = "gold/label_store_by_definition"
MODEL_BY_DEFINITION_FOLDER = "gold/model_dataset_by_definition"


def write_label_definitions(spark: SparkSession, silver_loans: DataFrame, lake: Lake,
                            definitions: Sequence[tuple[int, int]]) -> str:
    """Write labels for each definition into its own ``label_def``
    partitions, replacing only those definitions' months."""
    path = f"{lake.root}/{LABEL_BY_DEFINITION_FOLDER}"
    labels = loans.label_definitions(silver_loans, definitions)
    months = month_list(LEDGER.first_month, LEDGER.last_month)
    expected = [spec for d, m in definitions
                for spec in month_specs(months, label_def=label_definition_name(d, m))]
    replace_partitions(labels.select(*LABEL_STORE.fieldNames()), path,
                       ["label_def", "snapshot_date"], expected)
    return path


def label_store_by_definition(spark: SparkSession, source_dir: str,
                              lake_dir: str | None = None) -> DataFrame:
    """Labels for several default definitions side by side, one partition per
    definition and month."""
    lake = _lake(spark, lake_dir, "labels")
    path = write_label_definitions(spark, Mart(spark, source_dir).silver_loans, lake,
                                   STORE_DEFINITIONS)
    return read_parquet_table(spark, path, LABEL_STORE)


def parse_label_definition(label_def: str) -> tuple[int, int]:
    match = re.fullmatch(r"(\d+)dpd_(\d+)mob", label_def)
    if not match:
        raise ValueError(f"not a label definition: {label_def!r}")
    return int(match.group(1)), int(match.group(2))


def model_dataset_for_definition(spark: SparkSession, source_dir: str,
                                 label_def: str = "60dpd_6mob",
                                 lake_dir: str | None = None) -> DataFrame:
    """The training table for one label definition, written to that
    definition's own partition so other definitions' tables stay."""
    lake = _lake(spark, lake_dir, "model")
    mart = Mart(spark, source_dir)
    dpd, mob = parse_label_definition(label_def)
    label_path = write_label_definitions(spark, mart.silver_loans, lake, [(dpd, mob)])
    labels = read_parquet_table(spark, label_path, LABEL_STORE).where(
        F.col("label_def") == label_def)
    dataset = features.join_labels(mart.feature_store, labels).withColumn(
        "label_def", F.lit(label_def))
    path = f"{lake.root}/{MODEL_BY_DEFINITION_FOLDER}"
    # An empty result replaces the definition's partition as well.
    replace_partitions(dataset, path, ["label_def"], [{"label_def": label_def}])
    return spark.read.schema(MODEL_DATASET).parquet(f"{path}/label_def={label_def}")


# --- backfill, refresh and restart --------------------------------------------

def backfill(spark: SparkSession, source_dir: str, lake: Lake,
             tables: Sequence[str] = TABLE_ORDER) -> DataFrame:
    """Rebuild every table over its full calendar; rows written per table and
    month, measured on the writes themselves."""
    counts = build_tables(spark, source_dir, lake, tables, run_id=uuid.uuid4().hex)
    return month_counts(counts, spark)


def backfill_all_layers(spark: SparkSession, source_dir: str,
                        lake_dir: str | None = None) -> DataFrame:
    """All twelve tables in one run, with rows per table and month."""
    return backfill(spark, source_dir, _lake(spark, lake_dir, "backfill"))


def table_month_counts(lake: Lake, tables: Sequence[str] = TABLE_ORDER) -> DataFrame:
    """Rows per table and calendar month as stored in the lake (0 for empty
    months), plus the model dataset's total with a NULL month."""
    spark = lake.spark
    parts = []
    for table in tables:
        spec = lake.tables[table]
        df = lake.read(table)
        if spec.month_column is None:
            parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(table).alias("table_name"), F.lit(None).cast("date").alias("snapshot_date"),
                "row_count"))
            continue
        counts = df.groupBy(F.col(spec.month_column).alias("snapshot_date")).agg(
            F.count(F.lit(1)).alias("row_count"))
        spine = month_spine(spark, spec.first_month, spec.last_month)
        parts.append(spine.join(counts, "snapshot_date", "left").select(
            F.lit(table).alias("table_name"), "snapshot_date",
            F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_month(spark: SparkSession, source_dir: str, lake: Lake,
                  month: str | dt.date) -> DataFrame:
    """Process one month through every partitioned table, using the lake's
    clickstream history up to that month, then rebuild the training table
    from the complete stores. Returns rows per table for that month.

    After a stop in between, no table counts as complete and
    :func:`resume_backfill` brings them back in step."""
    m = to_date(month)
    partitioned = [t for t in TABLE_ORDER if TABLES[t].month_column]
    with lake.changing(TABLE_ORDER):
        counts = build_tables(spark, source_dir, lake, partitioned, first=m, last=m,
                              clickstream_from_lake=True)
        counts.update(build_tables(spark, source_dir, lake, ["model_dataset"],
                                   from_lake=["feature_store", "label_store"]))
    suffix = f"={m.isoformat()}"
    rows = []
    for table in TABLE_ORDER:
        per = counts.get(table, {})
        if TABLES[table].month_column is None:
            n = per.get("", 0)
        else:
            n = sum(v for k, v in per.items() if k.endswith(suffix))
        rows.append((table, int(n)))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def monthly_refresh(spark: SparkSession, source_dir: str, month: str = "2024-06-01",
                    lake_dir: str | None = None) -> DataFrame:
    """Monthly entry point. A new lake is first backfilled so the refresh has
    the history it needs; an existing lake is refreshed in place."""
    lake = _lake(spark, lake_dir, "monthly")
    if not all(is_complete(spark, lake.path(t)) for t in TABLE_ORDER):
        resume_backfill(spark, source_dir, lake)
    return refresh_month(spark, source_dir, lake, month)


def resume_backfill(spark: SparkSession, source_dir: str, lake: Lake) -> DataFrame:
    """Finish an interrupted backfill.

    A table counts as complete only when its commit marker exists; the marker
    is written after all of the table's partitions are in place. Every other
    table (missing, or left partial by a stop mid-write) is rebuilt from the
    layer below with partition overwrite, which replaces any partial
    partition, and then marked. Complete tables are not rebuilt, and a second
    restart finds everything complete and changes nothing.
    """
    run_id = uuid.uuid4().hex
    done = [t for t in TABLE_ORDER if is_complete(spark, lake.path(t))]
    todo = [t for t in TABLE_ORDER if t not in done]
    if todo:
        build_tables(spark, source_dir, lake, todo, from_lake=done, run_id=run_id)
    return table_month_counts(lake, TABLE_ORDER)


def replace_month(spark: SparkSession, source_dir: str, lake: Lake,
                  month: str | dt.date) -> DataFrame:
    """Reprocess one ledger month from the current extract, replacing that
    month's silver loans and label store partitions only."""
    m = to_date(month)
    tables = ["silver_loans", "label_store"]
    with lake.changing(tables):
        build_tables(spark, source_dir, lake, tables, first=m, last=m)
    return lake.read_months("silver_loans", m, m)


# --- longer calendars -------------------------------------------------------------

def _write_changed(lake: Lake, changes: list[tuple]) -> Callable[..., dict[str, int]]:
    """A way to store tables that replaces only months whose rows differ from the
    stored ones, and adds (table, month, rows before, rows after) to ``changes``."""
    def write(table: str, df: DataFrame, first=None, last=None,
              grouped: bool = False) -> dict[str, int]:
        spec = lake.tables[table]
        fresh = materialize(df.select(*spec.schema.fieldNames()), table)
        found = changed_months(lake.read_months(table, first, last), fresh, spec.month_column)
        changes.extend((table, *change) for change in found)
        if not found:
            return {}
        if not spec.month_column:
            return lake.write(table, fresh)
        months = [month for month, _, _ in found]
        return lake.write(table, fresh.where(F.col(spec.month_column).isin(months)), months=months,
                          grouped=grouped)
    return write


def extend(spark: SparkSession, source_dir: str, lake: Lake,
           last_months: Mapping[str, str]) -> DataFrame:
    """Bring the tables of ``lake`` to later last months, and report the months
    whose rows changed.

    Only new months are read from the extracts. Applications from the first new
    clickstream month on may find a later match, so they are matched again. The last
    months are stored with the lake first: a run that was stopped is completed by
    :func:`resume_backfill`, and later jobs keep the new months.
    """
    wider = Lake(spark, lake.root, lake.last_months | dict(last_months))
    changes: list[tuple] = []
    with lake.changing(TABLE_ORDER):
        wider.keep_calendars()
        _extend_tables(spark, source_dir, lake, wider, changes)
    return spark.createDataFrame(
        changes, "table_name string, snapshot_date date, rows_before bigint, rows_after bigint")


def _extend_tables(spark: SparkSession, source_dir: str, lake: Lake, wider: Lake,
                   changes: list[tuple]) -> None:
    """Write the months that ``wider`` covers beyond ``lake``, and what follows from them."""
    write = _write_changed(wider, changes)
    since = {}
    for calendar, tables in TABLES_OF_CALENDAR.items():
        old, new = (to_date(x.tables[tables[0]].last_month) for x in (lake, wider))
        if added := month_list(old, new)[1:]:
            since[calendar] = added[0]
            if calendar != APPLICATIONS:
                build_tables(spark, source_dir, wider, tables, first=added[0], last=added[-1],
                             write=write)
    again = [month for calendar, month in since.items() if calendar != LEDGER.name]
    if again and min(again) <= to_date(wider.tables["feature_store"].last_month):
        build_tables(spark, source_dir, wider, TABLES_OF_CALENDAR[APPLICATIONS], first=min(again),
                     last=wider.tables["feature_store"].last_month, clickstream_from_lake=True,
                     from_lake=["silver_loans", "silver_attributes", "silver_financials"],
                     write=write)
    if since:
        build_tables(spark, source_dir, wider, ["model_dataset"],
                     from_lake=["feature_store", "label_store"], write=write)


def extend_calendars(spark: SparkSession, source_dir: str, lake_dir: str | None = None,
                     last_months: Mapping[str, str] | None = None) -> DataFrame:
    """Take newly delivered months into an existing lake (a new one is first
    backfilled over the usual calendars) and report which stored months changed."""
    lake = _lake(spark, lake_dir, "extended")
    if not all(is_complete(spark, lake.path(t)) for t in TABLE_ORDER):
        resume_backfill(spark, source_dir, lake)
    return extend(spark, source_dir, lake, last_months or {
        LEDGER.name: "2026-01-01", CLICKSTREAM.name: "2025-03-01"})


# --- retention --------------------------------------------------------------------

def erase_customers(spark: SparkSession, source_dir: str, lake: Lake,
                    retention: str | dt.date) -> DataFrame:
    """Erase customers whose last ledger row is dated before ``retention``.

    Identifiers that differ in case or outer spaces are one customer. Ledger rows
    without a customer go with the loan of an erased one. The typed ledger tells who
    is erased and is written after the landed tables: a run that was stopped can be
    repeated, and no list of erased customers is stored. Months without them keep
    their files; the other tables follow from what is left.

    Not covered, and to be built anew or removed afterwards: current-state tables
    (``current/``), behaviour features and tables by label definition (``gold/``),
    streaming tables, and scratch copies under ``spark.checkpoint.dir``. Extracts that
    still hold erased customers bring them back when a month is loaded again.
    """
    who = F.upper(F.trim("Customer_ID"))
    ledger = lake.read("silver_loans").select("loan_id", "snapshot_date", who.alias("_who"))
    erased = ledger.dropna(subset=["_who"]).groupBy("_who").agg(
        F.max("snapshot_date").alias("last")).where(F.col("last") < F.lit(to_date(retention)))
    loans_of = ledger.join(erased, "_who", "left_semi").select(F.col("loan_id").alias("_loan")).distinct()

    def kept(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("_who", who)
        named, unnamed = rows.where("_who IS NOT NULL"), rows.where("_who IS NULL")
        if "loan_id" in rows.columns:
            unnamed = unnamed.join(loans_of, unnamed["loan_id"] == loans_of["_loan"], "left_anti")
        return named.join(erased, "_who", "left_anti").select(*unnamed.columns).union(unnamed).drop("_who")

    before = {table: lake.read(table).count() for table in TABLE_ORDER}
    for name in SOURCES:
        path = f"{lake.root}/quarantine/{name}"
        if path_exists(spark, path):
            rejected = Mart(spark, source_dir).rejected(name).schema
            rest = materialize(kept(spark.read.schema(rejected).parquet(path)), "quarantine")
            rest.write.mode("overwrite").partitionBy(REASON).parquet(path)
    write = _write_changed(lake, [])
    landed = ["bronze_attributes", "bronze_financials", "bronze_clickstream", "bronze_loans"]
    for table in landed:
        write(table, kept(lake.read(table)))
    build_tables(spark, source_dir, lake, [t for t in TABLE_ORDER if t not in landed],
                 from_lake=landed, write=write)
    return spark.createDataFrame(
        [(table, before[table], lake.read(table).count()) for table in TABLE_ORDER],
        "table_name string, rows_before bigint, rows_after bigint")


def erase_inactive_customers(spark: SparkSession, source_dir: str, lake_dir: str | None = None,
                             retention: str = "2024-06-01") -> DataFrame:
    """Erase customers whose lending ended before a date from every layer of a lake
    (a new one is first backfilled); rows per table before and after."""
    lake = _lake(spark, lake_dir, "retention")
    if not all(is_complete(spark, lake.path(t)) for t in TABLE_ORDER):
        resume_backfill(spark, source_dir, lake)
    return erase_customers(spark, source_dir, lake, retention)


# --- current-state upserts ----------------------------------------------------

def latest_version(spark: SparkSession, root: str) -> int:
    """Number of the newest complete version of a current-state table, or -1."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return -1
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    return max((int(name[1:]) for name in names if re.fullmatch(r"v\d+", name)
                and path_exists(spark, f"{root}/{name}/_SUCCESS")), default=-1)


def merge_months(spark: SparkSession, root: str, updates: Iterable[DataFrame],
                 merge: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Merge ``updates`` in order into the stored table at ``root``.

    Every merge writes a new version beside the one it reads, so a stop leaves
    the last one whole. Versions written by this call and no longer needed go.
    """
    version = latest_version(spark, root)
    current = spark.read.parquet(f"{root}/v{version:05d}") if version >= 0 else None
    own = None
    for update in updates:
        version += 1
        path = f"{root}/v{version:05d}"
        merged = update if current is None else merge(current, update)
        merged.write.mode("overwrite").parquet(path)
        current = spark.read.parquet(path)
        if own:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(own)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        own = path
    return current


def upsert_customer_dimension(spark: SparkSession, source_dir: str, lake: Lake,
                              months: Sequence[dt.date] | None = None) -> DataFrame:
    """Merge each month's cleaned attributes and financials, in calendar
    order, into a current-state customer table (one row per customer).

    The table as stored is the start, so months can be merged in separate calls.
    The months' silver tables are written to the lake first, from the current
    extracts, and then read month by month with partition pruning.
    """
    months = list(months or month_list(ATTRIBUTES.first_month, ATTRIBUTES.last_month))
    tables = ["silver_attributes", "silver_financials"]
    build_tables(spark, source_dir, lake, tables, first=min(months), last=max(months))
    updates = (profiles.customer_profile_asof(*(lake.read_months(t, m, m) for t in tables), m)
               for m in months)
    return merge_months(spark, f"{lake.root}/current/customer_dimension", updates,
                        profiles.merge_profiles).select(*profiles.PROFILE_COLUMNS)


def customer_dimension_upsert(spark: SparkSession, source_dir: str,
                              lake_dir: str | None = None) -> DataFrame:
    """Current-state customer table after merging all 25 feature months."""
    return upsert_customer_dimension(spark, source_dir, _lake(spark, lake_dir, "customers"))


def upsert_loan_status(spark: SparkSession, source_dir: str, lake: Lake,
                       months: Sequence[dt.date] | None = None) -> DataFrame:
    """Merge each ledger month's resolved loan months into a current-state
    loan table; a loan's row is replaced only by a later month."""
    months = list(months or month_list(LEDGER.first_month, LEDGER.last_month))
    build_tables(spark, source_dir, lake, ["silver_loans"], first=min(months), last=max(months))
    updates = (profiles.loan_status(loans.resolve_loan_months(
        lake.read_months("silver_loans", m, m))) for m in months)
    return merge_months(spark, f"{lake.root}/current/loan_status", updates,
                        profiles.merge_loan_status).select(*profiles.LOAN_STATUS_COLUMNS)


def loan_status_upsert(spark: SparkSession, source_dir: str,
                       lake_dir: str | None = None) -> DataFrame:
    """Current-state loan table after merging all 35 ledger months."""
    return upsert_loan_status(spark, source_dir, _lake(spark, lake_dir, "loans"))

