"""Token files: the token ids of a corpus, packed, in the order of its documents.

A token file is a folder of Parquet files. Each row is one document with its
ids in Simple-8b words and the word at which every block of ids begins, so a
reader can decode any document, or any part of one, without what lies before.
``shard`` numbers the files in the order of their documents, and ``before``
counts the ids of a shard before each document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from creditmart.llm.library_words import LibraryEncoder
from creditmart.llm.simple8b import Packed, pack, unpack
from creditmart.llm.words import int_lists, with_columns

PACKED_FIELDS = ("shard int, before bigint, n_tokens int, words array<bigint>, "
                 "offsets array<int>, escapes array<bigint>")


def write(docs: DataFrame, path: str, tokenizer_file: str, end_id: int | None = None,
          order: str = "doc_id", text: str = "text") -> None:
    """Encode each whole text with the tokenizers library and write its ids, in
    ascending ``order``, to a new token file at ``path``.

    The tokenizer must be a byte-level BPE file. No special tokens are added but
    ``end_id``, after each document. NULL counts as an empty text; rows whose
    ``order`` is NULL come first, and repeated rows are written repeatedly.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        specification = docs.sparkSession.sparkContext.broadcast(file.read())
    ending = [] if end_id is None else [end_id]

    def start():
        encode = LibraryEncoder(specification.value).encode
        shard, written = TaskContext.get().partitionId(), 0

        def step(column):
            nonlocal written
            flat, lengths = encode(column.to_pylist())
            if ending:
                flat = np.insert(flat, np.cumsum(lengths), ending[0])
                lengths = lengths + 1
            ends = written + np.cumsum(lengths)
            before, written = ends - lengths, int(ends[-1])
            packed = pack(flat, lengths)
            return [pa.array(np.full(len(lengths), shard, np.int32)), pa.array(before),
                    pa.array(lengths.astype(np.int32)),
                    int_lists(packed.words.view(np.int64), packed.word_counts),
                    int_lists(packed.offsets.astype(np.int32), packed.block_counts),
                    int_lists(packed.escapes.view(np.int64), packed.escape_counts)]

        return step

    ordered = (docs.select(order, text).repartitionByRange(F.col(order).asc_nulls_first())
               .sortWithinPartitions(F.col(order).asc_nulls_first(), text))
    (with_columns(ordered, text, PACKED_FIELDS, start).drop(text)
     .write.option("compression", "zstd").parquet(path))


def read(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token file: its order column, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids``."""
    rows = spark.read.parquet(path)
    shards = rows.groupBy("shard").agg(F.sum("n_tokens").alias("_size"))
    # One row for each written file, summed up in the files' order.
    starts = shards.select("shard", (F.sum("_size").over(Window.orderBy("shard"))
                                     - F.col("_size")).alias("_shard_start"))
    rows = rows.join(F.broadcast(starts), "shard")
    rows = rows.withColumn("start", F.col("_shard_start") + F.col("before"))
    packed = ["words", "offsets", "escapes"]
    kept = [f for f in rows.schema if f.name not in
            {"shard", "before", "_shard_start", *packed}]
    schema = StructType([*kept, StructField("ids", ArrayType(IntegerType()))])

    def decode(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            lengths = batch.column("n_tokens").to_numpy().astype(np.int64)
            flat = [batch.column(c).flatten().to_numpy() for c in packed]
            counts = [pc.list_value_length(batch.column(c)).to_numpy().astype(np.int64)
                      for c in packed]
            ids = unpack(Packed(flat[0].view(np.uint64), counts[0], flat[1], counts[1],
                                flat[2].view(np.uint64), counts[2]), lengths)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), int_lists(ids.astype(np.int32), lengths)],
                names=schema.names)

    return rows.mapInArrow(decode, schema)
