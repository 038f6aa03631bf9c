"""From raw documents to token ids: the stages of a training corpus.

Every stage takes a session, the documents that its predecessor kept and the
folder of source tables. ``run`` writes each stage's result as Parquet to shared
scratch space and reads it again, so a lost executor never repeats a stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.llm import (
    bpe,
    decontamination,
    language,
    near_duplicates,
    personal_data,
)
from creditmart.llm.queries import documents, tokenizer_file
from creditmart.sources.files import materialize


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach, and name the
    language of those without a label. Without any label, keep texts with letters."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    model = language.train(docs, pieces)
    if not model.languages:
        return docs.where(F.rlike("text", F.lit(r"\p{L}")))
    # How well texts fit is calibrated on a fifth, with a model of the others.
    held = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    least = language.least_fits(docs.where(held), language.train(docs.where(~held), pieces))
    limit = F.lit(min(least.values(), default=float("-inf")))
    for name, fit in least.items():
        limit = F.when(F.col("lang_pred") == name, fit).otherwise(limit)
    return (language.identify(docs, model)
            .where((F.col("lang_pred") != language.UNKNOWN) & (F.col("fit") >= limit))
            .withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the
    smallest id. Rows with the same id, or without one, are documents of their own."""
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    linked = near_duplicates.link(rows, key="_row")
    kept = linked.groupBy("component_id").agg(F.min(F.struct(
        F.col("doc_id").isNull(), "doc_id", "_row")).alias("first")).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    # Whole documents in one column, whose names so meet none of the operator's.
    found = decontamination.find(docs.select(F.struct("*").alias("document"), "text"), items)
    return found.where("NOT contaminated").select("document.*")


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("document")
    found = personal_data.redact(personal_data.find(docs.select(others, "text"), personal_data.train(docs)))
    return found.select("document.*", "text").withColumn(
        "n_chars", F.char_length("text").cast("bigint")).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts, and decode the ids to confirm that they give the text."""
    encoded = bpe.encode(docs, tokenizer_file())
    decoded = bpe.decode(encoded, tokenizer_file(), text="decoded")
    return decoded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"),
                          F.col("decoded").eqNullSafe(F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("decontamination", without_benchmarks),
    ("personal_data", without_personal_data),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
