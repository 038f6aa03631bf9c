"""Partitioned file sinks and their readers.

Tables are folders of Parquet or CSV files partitioned by month (and, for
labels, by definition). A write replaces exactly the partitions it is asked
to process: months with rows through Spark's dynamic partition overwrite,
and requested months without rows by overwriting that month's folder with
an empty frame, so a stale month never survives a rerun. Spark's commit
protocol stages each partition and moves it into place at job commit, so a
partition appears whole or not at all.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# CSV options that make landed text read back exactly as written: quotes are
# escaped by doubling, surrounding spaces are kept, NULL is an empty field
# and the empty string is a quoted empty field.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    # Text with line breaks inside quotes can't be split anyway.
    "compression": "gzip",
}
# On read, Spark would turn a quoted empty field into NULL like an unquoted
# one; reading it as a control-character marker keeps the two apart.
EMPTY_MARKER = "\u0001"
CSV_READ_OPTIONS = {**CSV_OPTIONS, "inferSchema": "false", "multiLine": "true",
                    "mode": "PERMISSIVE", "emptyValue": EMPTY_MARKER}


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a fresh local
    folder is registered as the checkpoint directory; on a cluster the
    setting is required, because a machine-local folder is not shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="creditmart-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def new_lake_dir(spark: SparkSession, purpose: str = "lake") -> str:
    """A fresh, uniquely named folder under the shared scratch root."""
    return f"{scratch_root(spark)}/creditmart-{purpose}-{uuid.uuid4().hex[:12]}"


def _literal(value) -> str:
    return value.isoformat() if isinstance(value, dt.date) else str(value)


def partition_dir(spec: dict) -> str:
    return "/".join(f"{k}={_literal(v)}" for k, v in spec.items())


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    expected: Iterable[dict] | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
    commit_marker: bool = True,
    grouped: bool = False,
) -> dict[str, int]:
    """Write ``df`` to ``path``, replacing only the partitions it holds plus
    every partition listed in ``expected`` (each a ``{column: value}`` dict).

    ``grouped`` says that the rows come from a table with the same partitions, so
    that each task holds few of them and no shuffle has to bring them together.

    Returns the number of rows written per expected partition, measured by
    an observation on the write itself rather than by a second scan.
    """
    options = dict(options or {})
    expected = list(expected or [])
    spark = df.sparkSession
    # Rebalance by partition value: adaptive execution sizes the output files
    # per month and splits a heavy month across tasks. The row counts are
    # observed after any shuffle, in the write stage, whose metrics Spark
    # merges once per partition even if an executor is lost and map output
    # has to be recomputed.
    if not grouped:
        df = df.hint("rebalance", *partition_by)
    obs = None
    if expected:
        obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        checks = []
        for i, spec in enumerate(expected):
            cond = F.lit(True)
            for k, v in spec.items():
                cond = cond & (F.col(k) == F.lit(v))
            checks.append(F.count_if(cond).alias(f"p{i}"))
        df = df.observe(obs, *checks)
    writer = (df.write.mode("overwrite")
              .option("partitionOverwriteMode", "dynamic")
              .option("mapreduce.fileoutputcommitter.marksuccessfuljobs",
                      "true" if commit_marker else "false")
              .partitionBy(*partition_by).format(fmt))
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save(path)
    if obs is None:
        return {}
    metrics = obs.get
    counts = {partition_dir(spec): int(metrics[f"p{i}"]) for i, spec in enumerate(expected)}
    data_schema = StructType([f for f in df.schema.fields if f.name not in partition_by])
    empty = spark.createDataFrame([], data_schema)
    for spec in expected:
        key = partition_dir(spec)
        if counts[key] == 0:
            w = empty.write.mode("overwrite").format(fmt)
            for k, v in options.items():
                w = w.option(k, v)
            w.save(f"{path}/{key}")
    return counts


def replace_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace a whole unpartitioned table."""
    df.write.mode("overwrite").format(fmt).save(path)


def read_parquet_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned Parquet table with its declared schema and column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_csv_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned CSV table by header name: data columns as text,
    partition columns cast to their declared types."""
    try:
        df = spark.read.options(**CSV_READ_OPTIONS).csv(path)
    except AnalysisException as err:
        # Only empty files: there is no header to bind by, and no rows.
        if "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        return spark.createDataFrame([], schema)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() == "string":
            c = F.when(c == EMPTY_MARKER, F.lit("")).otherwise(c)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def month_specs(months: Iterable[dt.date], column: str = "snapshot_date",
                **fixed) -> list[dict]:
    """Partition specs for each month, with any fixed leading partition values."""
    return [{**fixed, column: m} for m in months]


COMMIT_MARKER = "_committed"


COMPLETE, STARTED = "complete", "started"


def _mark(spark: SparkSession, path: str, state: str, run_id: str) -> None:
    spark.createDataFrame([(f"{state} {run_id}",)], "state string").coalesce(1).write.mode(
        "overwrite").text(f"{path}/{COMMIT_MARKER}")


def mark_started(spark: SparkSession, path: str, run_id: str) -> None:
    """Record that run ``run_id`` is about to write the table at ``path``, which
    until it is done doesn't count as complete."""
    _mark(spark, path, STARTED, run_id)


def mark_complete(spark: SparkSession, path: str, run_id: str) -> None:
    """Record that every partition of the table at ``path`` was written by run
    ``run_id``. The marker is a tiny hidden dataset that readers ignore."""
    _mark(spark, path, COMPLETE, run_id)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its (possibly remote) file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when the last run that wrote the table at ``path`` finished it."""
    marker = f"{path}/{COMMIT_MARKER}"
    if not path_exists(spark, marker):
        return False
    state = spark.read.text(marker).first()
    return state is not None and state.value.startswith(COMPLETE)


def read_setting(spark: SparkSession, path: str) -> dict[str, str]:
    """The names and values stored by :func:`write_setting`; none if there are none."""
    if not path_exists(spark, f"{path}/_SUCCESS"):
        return {}
    return {row.name: row.value for row in spark.read.schema("name string, value string").json(path).collect()}


def write_setting(spark: SparkSession, path: str, values: dict[str, str]) -> None:
    """Store a few named values at ``path``, beside the tables they describe."""
    spark.createDataFrame(list(values.items()), "name string, value string").coalesce(1).write.mode(
        "overwrite").json(path)


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` once as a Parquet table in a fresh folder under the shared
    scratch root and continue from the written copy: later uses do not
    recompute its plan, and a lost executor does not force a rerun from the
    raw scan."""
    path = new_lake_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
