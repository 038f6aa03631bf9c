"""Layered build: write bronze, silver and gold tables to a lake folder.

Each table is one Spark job over any range of months. Bronze keeps raw text
as CSV; silver and gold are Parquet. Every partitioned table is written with
dynamic partition overwrite, so a run replaces exactly the months it
processes (including months that came out empty) and leaves the rest.
Later layers read the files written by earlier ones in the same run, with
partition filters on the processed months, and each raw extract is scanned
once.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditmart.operators import cleaning, features, loans, temporal
from creditmart.plans.mart import Mart
from creditmart.schemas import (
    APPLICATION_CLICKSTREAM,
    APPLICATIONS,
    ATTRIBUTES,
    CLICKSTREAM,
    DEFAULT_DPD,
    DEFAULT_MOB,
    FEATURE_FIRST_MONTH,
    FEATURE_LAST_MONTH,
    FEATURE_STORE,
    FINANCIALS,
    LABEL_STORE,
    LEDGER,
    MODEL_DATASET,
    SILVER_ATTRIBUTES,
    SILVER_CLICKSTREAM,
    SILVER_FINANCIALS,
    SILVER_LOANS,
    label_definition_name,
    landed_schema,
)
from creditmart.sources.calendar import month_list, to_date
from creditmart.sources.files import (
    CSV_OPTIONS,
    is_complete,
    mark_complete,
    mark_started,
    month_specs,
    new_lake_dir,
    read_csv_table,
    read_parquet_table,
    read_setting,
    replace_partitions,
    replace_table,
    write_setting,
)


@dataclass(frozen=True)
class TableSpec:
    """Where and how one table is stored, and which months it covers."""

    name: str
    folder: str
    fmt: str
    schema: StructType
    month_column: str | None
    first_month: str | None
    last_month: str | None
    fixed: tuple[tuple[str, str], ...] = ()

    @property
    def partition_by(self) -> list[str]:
        if self.month_column is None:
            return []
        return [k for k, _ in self.fixed] + [self.month_column]

    def months(self, first=None, last=None) -> list[dt.date]:
        lo = max(to_date(self.first_month), to_date(first)) if first else to_date(self.first_month)
        hi = min(to_date(self.last_month), to_date(last)) if last else to_date(self.last_month)
        return month_list(lo, hi)


def _label_fixed(dpd: int, mob: int) -> tuple[tuple[str, str], ...]:
    return (("label_def", label_definition_name(dpd, mob)),)


TABLES: dict[str, TableSpec] = {
    t.name: t for t in [
        TableSpec("bronze_loans", "bronze/loan_ledger", "csv", landed_schema(LEDGER),
                  "snapshot_date", LEDGER.first_month, LEDGER.last_month),
        TableSpec("bronze_attributes", "bronze/customer_attributes", "csv",
                  landed_schema(ATTRIBUTES), "snapshot_date",
                  ATTRIBUTES.first_month, ATTRIBUTES.last_month),
        TableSpec("bronze_financials", "bronze/customer_financials", "csv",
                  landed_schema(FINANCIALS), "snapshot_date",
                  FINANCIALS.first_month, FINANCIALS.last_month),
        TableSpec("bronze_clickstream", "bronze/clickstream_features", "csv",
                  landed_schema(CLICKSTREAM), "snapshot_date",
                  CLICKSTREAM.first_month, CLICKSTREAM.last_month),
        TableSpec("silver_loans", "silver/loans", "parquet", SILVER_LOANS, "snapshot_date",
                  LEDGER.first_month, LEDGER.last_month),
        TableSpec("silver_attributes", "silver/attributes", "parquet", SILVER_ATTRIBUTES,
                  "snapshot_date", ATTRIBUTES.first_month, ATTRIBUTES.last_month),
        TableSpec("silver_financials", "silver/financials", "parquet", SILVER_FINANCIALS,
                  "snapshot_date", FINANCIALS.first_month, FINANCIALS.last_month),
        TableSpec("silver_clickstream", "silver/clickstream", "parquet", SILVER_CLICKSTREAM,
                  "snapshot_date", CLICKSTREAM.first_month, CLICKSTREAM.last_month),
        TableSpec("application_clickstream", "silver/application_clickstream", "parquet",
                  APPLICATION_CLICKSTREAM, "snapshot_date",
                  FEATURE_FIRST_MONTH, FEATURE_LAST_MONTH),
        TableSpec("label_store", "gold/label_store", "parquet", LABEL_STORE, "snapshot_date",
                  LEDGER.first_month, LEDGER.last_month, _label_fixed(DEFAULT_DPD, DEFAULT_MOB)),
        TableSpec("feature_store", "gold/feature_store", "parquet", FEATURE_STORE,
                  "feature_snapshot_date", FEATURE_FIRST_MONTH, FEATURE_LAST_MONTH),
        TableSpec("model_dataset", "gold/model_dataset", "parquet", MODEL_DATASET,
                  None, None, None),
    ]
}
TABLE_ORDER = list(TABLES)
SOURCE_OF_BRONZE = {"bronze_loans": LEDGER, "bronze_attributes": ATTRIBUTES,
                    "bronze_financials": FINANCIALS, "bronze_clickstream": CLICKSTREAM}
BRONZE_OF_SILVER = {"silver_loans": "bronze_loans", "silver_attributes": "bronze_attributes",
                    "silver_financials": "bronze_financials",
                    "silver_clickstream": "bronze_clickstream"}
# Tables that cover the months of each source, and those that cover the applications'.
TABLES_OF_CALENDAR = {
    LEDGER.name: ["bronze_loans", "silver_loans", "label_store"],
    ATTRIBUTES.name: ["bronze_attributes", "silver_attributes"],
    FINANCIALS.name: ["bronze_financials", "silver_financials"],
    CLICKSTREAM.name: ["bronze_clickstream", "silver_clickstream"],
    APPLICATIONS: ["application_clickstream", "feature_store"],
}


CALENDARS = "_calendars"  # where a lake stores its last months


class Lake:
    """A folder holding the layered tables.

    ``last_months`` sets the last month of a source, by its name, or of
    ``applications``, where it is neither the usual one nor the one that
    :meth:`keep_calendars` stored in the folder.
    """

    def __init__(self, spark: SparkSession, root: str,
                 last_months: Mapping[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.last_months = read_setting(spark, f"{self.root}/{CALENDARS}") | dict(last_months or {})
        self.tables = TABLES | {
            table: replace(TABLES[table], last_month=self.last_months[calendar])
            for calendar, tables in TABLES_OF_CALENDAR.items() if calendar in self.last_months
            for table in tables}

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str = "lake") -> Lake:
        return cls(spark, new_lake_dir(spark, purpose))

    def keep_calendars(self) -> None:
        """Store the last months, so that whoever opens the lake next covers them."""
        write_setting(self.spark, f"{self.root}/{CALENDARS}", self.last_months)

    @contextmanager
    def changing(self, tables: Iterable[str]) -> Iterator[None]:
        """Complete ones among ``tables`` don't count as complete until the changes made
        inside are done, so that a stop between two of them is noticed."""
        complete = [t for t in tables if is_complete(self.spark, self.path(t))]
        run_id = uuid.uuid4().hex
        for table in complete:
            mark_started(self.spark, self.path(table), run_id)
        yield
        for table in complete:
            mark_complete(self.spark, self.path(table), run_id)

    def path(self, table: str) -> str:
        return f"{self.root}/{TABLES[table].folder}"

    def read(self, table: str) -> DataFrame:
        spec = TABLES[table]
        if spec.fmt == "csv":
            return read_csv_table(self.spark, self.path(table), spec.schema)
        return read_parquet_table(self.spark, self.path(table), spec.schema)

    def read_months(self, table: str, first=None, last=None) -> DataFrame:
        df = self.read(table)
        spec = TABLES[table]
        if spec.month_column and (first or last):
            c = F.col(spec.month_column)
            if first:
                df = df.where(c >= F.lit(to_date(first)))
            if last:
                df = df.where(c <= F.lit(to_date(last)))
        return df

    def write(self, table: str, df: DataFrame, first=None, last=None,
              months: Sequence[dt.date] | None = None, grouped: bool = False) -> dict[str, int]:
        """Replace the processed months of ``table`` (from ``first`` to ``last``, or
        exactly ``months``) with ``df``, which is ``grouped`` if it comes row by row
        from a table stored by the same months."""
        spec = self.tables[table]
        if spec.month_column is None:
            replace_table(df.select(*spec.schema.fieldNames()), self.path(table))
            return {}
        if months is None:
            months = spec.months(first, last)
        expected = month_specs(months, spec.month_column, **dict(spec.fixed))
        options = CSV_OPTIONS if spec.fmt == "csv" else None
        ordered = df.select(*spec.schema.fieldNames())
        return replace_partitions(ordered, self.path(table), spec.partition_by, expected,
                                  fmt=spec.fmt, options=options, grouped=grouped)


def build_tables(spark: SparkSession, source_dir: str, lake: Lake,
                 tables: Sequence[str] = TABLE_ORDER, first=None, last=None,
                 clickstream_from_lake: bool = False, from_lake: Iterable[str] = (),
                 run_id: str | None = None,
                 write: Callable[..., dict[str, int]] | None = None) -> dict[str, dict[str, int]]:
    """Build ``tables`` for the months ``[first, last]`` (default: every
    table's whole calendar), each from the files of the layer below when that
    layer is part of the same run, else straight from the raw extracts.

    The as-of step reads the clickstream history up to the last processed
    month, including months before ``first``: from the lake when
    ``clickstream_from_lake`` (the lake then holds the history), otherwise
    typed from the raw extract. The model dataset is always
    rebuilt from the complete feature and label stores. Tables named in
    ``from_lake`` are read from the lake even when not built in this run.
    When ``run_id`` is given, each finished table gets a commit marker.
    ``write`` stores a table in place of ``lake.write``, with the same arguments.
    """
    mart = Mart(spark, source_dir, lake.last_months)
    write = write or lake.write
    built: set[str] = set(from_lake)
    counts: dict[str, dict[str, int]] = {}
    if run_id is not None:
        # No table counts as complete from an earlier run while this one is under way.
        for table in tables:
            mark_started(spark, lake.path(table), run_id)

    def source(table: str, lo=first, hi=last) -> DataFrame:
        if table in built:
            return lake.read_months(table, lo, hi)
        return _in_memory(mart, table, lo, hi)

    for table in tables:
        spec = TABLES[table]
        lo, hi = first, last
        if table in SOURCE_OF_BRONZE:
            src = mart.sources[SOURCE_OF_BRONZE[table].name]
            df = mart.landed(src.name, _clip(first, src.first_month, max),
                             _clip(last, src.last_month, min))
        elif table == "silver_loans":
            df = cleaning.type_loans(source("bronze_loans"))
        elif table == "silver_attributes":
            df = cleaning.type_attributes(source("bronze_attributes"))
        elif table == "silver_financials":
            df = cleaning.type_financials(source("bronze_financials"))
        elif table == "silver_clickstream":
            df = cleaning.type_clickstream(source("bronze_clickstream"))
        elif table == "application_clickstream":
            apps = temporal.applications(source("silver_loans"),
                                         _clip(first, FEATURE_FIRST_MONTH, max),
                                         _clip(last, mart.last_application, min))
            if clickstream_from_lake:
                history = lake.read_months("silver_clickstream", None, last)
            else:
                history = source("silver_clickstream", first, last)
                if first:
                    before = to_date(first) - dt.timedelta(days=1)
                    history = history.unionByName(
                        _in_memory(mart, "silver_clickstream", None, before))
            df = temporal.application_clickstream(apps, history)
        elif table == "label_store":
            df = loans.label_loans(source("silver_loans"), DEFAULT_DPD, DEFAULT_MOB)
        elif table == "feature_store" and "application_clickstream" in built:
            df = features.assemble_features(source("application_clickstream"),
                                            source("silver_attributes"),
                                            source("silver_financials"))
        elif table == "feature_store":
            df = _in_memory(mart, table, first, last)
        elif table == "model_dataset":
            df = features.join_labels(source("feature_store", None, None),
                                      source("label_store", None, None))
            lo = hi = None
        else:
            raise KeyError(table)
        counts[table] = write(table, df, lo, hi, grouped=BRONZE_OF_SILVER.get(table) in built)
        if spec.month_column is None:
            counts[table] = {"": lake.read(table).count()}
        if run_id is not None:
            mark_complete(spark, lake.path(table), run_id)
        built.add(table)
    return counts


def _clip(value, bound, pick):
    return pick(to_date(value), to_date(bound)) if value else to_date(bound)


def _in_memory(mart: Mart, table: str, first=None, last=None) -> DataFrame:
    """A table computed from the raw extracts, limited to ``[first, last]``."""
    if table in SOURCE_OF_BRONZE:
        src = mart.sources[SOURCE_OF_BRONZE[table].name]
        return mart.landed(src.name, _clip(first, src.first_month, max),
                           _clip(last, src.last_month, min))
    df = {
        "silver_loans": lambda: mart.silver_loans,
        "silver_attributes": lambda: mart.silver_attributes,
        "silver_financials": lambda: mart.silver_financials,
        "silver_clickstream": lambda: mart.silver_clickstream,
        "application_clickstream": lambda: mart.application_clickstream,
        "label_store": lambda: mart.label_store(),
        "feature_store": lambda: mart.feature_store,
        "model_dataset": lambda: mart.model_dataset,
    }[table]()
    spec = TABLES[table]
    if spec.month_column and (first or last):
        c = F.col(spec.month_column)
        if first:
            df = df.where(c >= F.lit(to_date(first)))
        if last:
            df = df.where(c <= F.lit(to_date(last)))
    return df


def build_one(spark: SparkSession, source_dir: str, table: str,
              lake_dir: str | None = None) -> DataFrame:
    """Build one table over its whole calendar into a lake folder (a fresh
    one under the shared scratch root by default) and return what was
    written, read back from the files."""
    lake = Lake(spark, lake_dir) if lake_dir else Lake.fresh(spark, table)
    build_tables(spark, source_dir, lake, [table])
    return lake.read(table)


def month_counts(counts: dict[str, dict[str, int]], spark: SparkSession) -> DataFrame:
    """Rows written per table and month as a small DataFrame."""
    rows = []
    for table, per in counts.items():
        spec = TABLES[table]
        for key, n in per.items():
            month = None
            if spec.month_column:
                month = dt.date.fromisoformat(key.rsplit("=", 1)[1])
            rows.append((table, month, int(n)))
    return spark.createDataFrame(rows, "table_name string, snapshot_date date, row_count bigint")

