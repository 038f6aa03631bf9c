"""Readers for the raw monthly extracts.

Raw extracts are read with every column as text and bound by column name,
so a reordered or widened export still lands correctly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.schemas import SOURCES, Source
from creditmart.sources.files import CSV_READ_OPTIONS, EMPTY_MARKER, path_exists


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def as_text(df: DataFrame, source: Source) -> DataFrame:
    """Select the source's columns by name, each as text."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in source.columns])


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw extract as text columns, by name: ``<name>.parquet``, or
    ``<name>.csv`` with a header where there is no Parquet."""
    source = SOURCES[name]
    path = source_path(source_dir, name)
    if path_exists(spark, path):
        return as_text(spark.read.parquet(path), source)
    return read_raw_csv(spark, path.removesuffix(".parquet") + ".csv", name)


def read_raw_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one raw extract delivered as CSV with a header, every column as
    text, bound by header name. No type inference. An empty field is NULL, a
    quoted empty field an empty text."""
    df = as_text(spark.read.options(**CSV_READ_OPTIONS).csv(path), SOURCES[name])
    return df.select(*[F.when(F.col(c) == EMPTY_MARKER, F.lit("")).otherwise(F.col(c)).alias(c)
                       for c in df.columns])
