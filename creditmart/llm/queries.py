"""Jobs over the tables of a folder: each takes a session and the folder, runs
one of the package's operators over a whole table and returns its result with
counts and digests in place of texts and ids, so that runs can be compared."""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.llm import (
    alignment,
    bpe,
    decontamination,
    dialogues,
    language,
    language_model,
    near_duplicates,
    neighbours,
    packing,
    personal_data,
    phrases,
    token_files,
)
from creditmart.llm.words import with_columns
from creditmart.sources.files import new_lake_dir


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer, by default the byte-level one, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def share(modulus: int) -> Column:
    """A repeatable number below ``modulus`` for each document."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, with a quarter of them held out from
    learning (also documents without an id)."""
    docs = documents(spark, folder).withColumn(
        "held_out", F.coalesce(share(4) == 2, F.lit(True)))
    model = language.train(docs.where("NOT held_out"), os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return language.identify(docs.select("doc_id", "held_out", "text"), model).drop("text", "fit")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose sets of word pairs are alike by 80 % or more."""
    return near_duplicates.link(documents(spark, folder).select("doc_id", "text"), width=2).select(
        "doc_id", "n_shingles", "component_id", "kept")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.search(spark.read.parquet(f"{folder}/embeddings.parquet"),
                             F.col("vec_id") % 20 == 0)


def rotated_dialogues(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from the point of view of each of its speakers."""
    return dialogues.rotate(spark.read.parquet(f"{folder}/conversations.parquet"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a model of the others, with a seventh held out
    (also documents without an id)."""
    docs = documents(spark, folder).select(
        "doc_id", F.coalesce(share(7) == 2, F.lit(True)).alias("held_out"), "text")
    model = language_model.train(docs.where("NOT held_out"))
    return language_model.score(docs, model).withColumn(
        "train_tokens", F.lit(model.total).cast("bigint"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Find passages of benchmark items in every document."""
    found = decontamination.find(documents(spark, folder).select("doc_id", "text"),
                                 spark.read.parquet(f"{folder}/benchmark.parquet"))
    names = F.array_sort(F.col("items").cast("array<string>"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), "contaminated")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal data in every document."""
    docs = documents(spark, folder).select("doc_id", "text")
    found = personal_data.find(docs, personal_data.train(docs))
    kinds = F.array(*map(F.lit, personal_data.KINDS))

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(kinds, s.rank), s.start.cast("string"), s.end.cast("string"))), ",")

    def count(rank: int) -> Column:
        return F.size(F.filter("rule_spans", lambda s: s.rank == rank)).cast("bigint")

    counts = [count(rank).alias(f"n_{kind}") for rank, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(joined("rule_spans"), 256).alias("base_sha256"),
                        joined("spans").alias("spans"))


def packed_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as a token file and describe each document as read back."""
    path = new_lake_dir(spark, "tokens")
    token_files.write(documents(spark, folder), path, tokenizer_file(), end_id=2)

    def start():
        def step(ids):
            flat = ids.flatten().to_numpy().astype("<u4")
            ends = ids.offsets.to_numpy() - ids.offsets[0].as_py()
            return [pa.array([zlib.crc32(flat[a:b]) for a, b in
                              zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)], pa.int64())]
        return step

    return with_columns(token_files.read(spark, path), "ids", "ids_crc32 bigint", start).select(
        "doc_id", "start", F.col("n_tokens").cast("bigint"), "ids_crc32")


def encoded_and_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids, and return digests of both."""
    encoded = bpe.encode(documents(spark, folder).select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")), tokenizer_file())
    return bpe.decode(encoded, tokenizer_file()).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    aligned = alignment.align(documents(spark, folder).select("doc_id", "text"), tokenizer_file(),
                              tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment.rate_links(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256",
        "n_overlaps")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in sequences of 4096 tokens, filled with alike documents."""
    return packing.pack(documents(spark, folder), tokenizer_file("word_bpe_49k.json"), end_id=2).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        "offset")


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(documents(spark, folder))
