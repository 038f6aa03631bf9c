"""Nearest neighbours along several Hilbert curves.

Vectors are projected to a few dimensions in several random ways and shifted,
and each projection is ordered along a Hilbert curve, which keeps most close
points close. Spark range-partitions and sorts each order; a query is compared
with the vectors in the windows around its place in every order, and the best of
all windows are merged. Places are ranks, so every window has the same size
however unevenly the vectors lie. Windows are a share of the table: where the
nearest vectors are hardly nearer than others, as in many dimensions, windows of
a fixed size would find ever fewer of them as the table grows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditmart.sources.files import materialize

LEAST_SHARE = 1 / 25  # of all vectors in a window


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of grid ``cells`` (``bits`` per dimension) on a Hilbert
    curve through all cells, by the transposed-index method."""
    x = [column.astype(np.int64) for column in cells.T]
    bit = 1 << (bits - 1)
    while bit > 1:
        low = bit - 1
        for i in range(len(x)):
            high = (x[i] & bit) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swap)
            x[i] = x[i] ^ swap
        bit >>= 1
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    flip = np.zeros_like(x[0])
    bit = 1 << (bits - 1)
    while bit > 1:
        flip ^= np.where(x[-1] & bit, bit - 1, 0)
        bit >>= 1
    key = np.zeros_like(x[0])
    for place in range(bits - 1, -1, -1):
        for column in x:
            key = key << 1 | (column ^ flip) >> place & 1
    return key


def orders(vectors: np.ndarray, curves: int, dimensions: int, bits: int,
           seed: int) -> np.ndarray:
    """Hilbert keys of the vectors' directions on each of ``curves`` projections."""
    random = np.random.default_rng(seed)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    keys = []
    for _ in range(curves):
        axes = np.linalg.qr(random.normal(size=(vectors.shape[1], dimensions)))[0]
        spread = 2.5 / np.sqrt(vectors.shape[1])  # of a random direction, times 2.5
        place = (unit @ axes / spread + 1) / 2 * 0.8 + random.uniform(0, 0.2, axes.shape[1])
        keys.append(hilbert_keys(np.clip(place * (1 << bits), 0, (1 << bits) - 1), bits))
    return np.stack(keys, axis=1)


def search(vectors: DataFrame, is_query, k: int = 20, key: str = "vec_id",
           vector: str = "embedding", curves: int = 12, window: int = 4096,
           dimensions: int = 6, bits: int = 10, seed: int = 7) -> DataFrame:
    """The ``k`` nearest found of each query: query_id, rank, the neighbour's
    ``key`` and score, its inner product with the query in double precision.

    ``is_query`` is a condition on ``vectors``; candidates are all rows but the
    query's own id. Equal scores rank by ascending key. Rows with a NULL key or
    vector, with NULL or non-finite components, of length zero, or not of the
    commonest number of components take no part. Each curve compares a query
    with ``window`` to twice as many vectors on either side, or with LEAST_SHARE of
    all vectors if that is more; so the work grows with the square of large tables.
    """
    numbers = F.col(vector).cast("array<double>")
    usable = (F.col(key).isNotNull() & F.col(vector).isNotNull()
              & F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x)
                         & (F.abs(x) < float("inf")))
              & F.exists(numbers, lambda x: x != 0))
    rows = vectors.where(F.coalesce(usable, F.lit(False))).select(
        F.col(key).alias("id"), numbers.alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    size = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    result = f"query_id bigint, rank int, {key} bigint, score double"
    if size is None:
        return vectors.sparkSession.createDataFrame([], result)
    rows = rows.where(F.size("v") == size.n)
    window = max(window, int(size["count"] * LEAST_SHARE))
    # Of equal vectors only the k + 1 smallest ids can be among anyone's nearest,
    # and their queries share one search.
    place = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    indexed = rows.select("id", "v").distinct().withColumn("place", place).where(
        F.col("place") <= k + 1)
    asked = rows.where("asks").select("v").distinct().withColumn("asks", F.lit(True))
    indexed = indexed.join(asked, "v", "left").select(
        "id", "v", (F.coalesce("asks", F.lit(False)) & (F.col("place") == 1)).alias("asks"))

    def to_curves(batches):
        for batch in batches:
            if batch.num_rows:
                found = batch.column("v").flatten().to_numpy().reshape(batch.num_rows, -1)
                keys = orders(found, curves, dimensions, bits, seed)
                for curve in range(curves):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(batch.num_rows, curve, np.int32)),
                         pa.array(keys[:, curve]), *batch.columns],
                        names=["curve", "key", "id", "v", "asks"])

    def number(batches):
        part, seen = TaskContext.get().partitionId(), 0
        for batch in batches:
            places = pa.array(np.arange(seen, seen + batch.num_rows))
            seen += batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(batch.num_rows, part, np.int32)), places,
                 *(batch.column(c) for c in ("curve", "id", "v", "asks"))],
                names=["part", "at", "curve", "id", "v", "asks"])

    fields = "curve int, id bigint, v array<double>, asks boolean"
    placed = materialize(indexed.mapInArrow(
        to_curves, "curve int, key bigint, id bigint, v array<double>, asks boolean")
        .repartitionByRange("curve", "key", "id").sortWithinPartitions("curve", "key", "id")
        .mapInArrow(number, f"part int, at bigint, {fields}"), "curves")
    # One row for each written partition and curve.
    parts = placed.groupBy("part", "curve").agg(F.count("*").alias("n"), F.min("at").alias("least"))
    before = parts.select("part", "curve", (
        F.sum("n").over(Window.partitionBy("curve").orderBy("part")) - F.col("n")
        - F.col("least")).alias("before"))
    placed = placed.join(F.broadcast(before), ["part", "curve"]).withColumn(
        "block", F.floor((F.col("at") + F.col("before")) / window))
    asking = placed.where("asks").withColumn(
        "block", F.explode(F.array(*[F.col("block") + i for i in (-1, 0, 1)])))
    columns = ["curve", "block", "id", "v"]
    compared = placed.select(*columns, F.lit(False).alias("asks")).union(
        asking.select(*columns, F.lit(True))).groupBy("curve", "block").applyInArrow(
            lambda table: nearest(table, k + 1), "query bigint, id bigint, score double")

    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    merged = (compared.distinct().withColumn("place", F.row_number().over(best))
              .where(F.col("place") <= k + 1))
    # Every query takes the results of its vector, without itself.
    heads = indexed.where("asks").select(F.col("id").alias("query"), "v")
    queries = rows.where("asks").select(F.col("id").alias("query_id"), "v").distinct().join(
        heads, "v").select("query_id", "query")
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (queries.join(merged, "query").where("id <> query_id")
            .withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))


def nearest(table: pa.Table, k: int) -> pa.Table:
    """Of the queries and vectors in one block, each query's ``k`` best vectors."""
    table = table.sort_by("id").combine_chunks()
    asks = table["asks"].to_numpy()
    ids = table["id"].to_numpy()
    vectors = table["v"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    queries, others = np.flatnonzero(asks), np.flatnonzero(~asks)
    out = []
    step = max(1, min(256, 4_000_000 // max(len(others), 1)))  # bounds the products' memory
    for at in range(0, len(queries), step):
        some = queries[at:at + step]
        rough = vectors[some] @ vectors[others].T
        # Rounded, so that equal vectors tie and stay in the order of their ids.
        top = np.argsort(-rough.round(12), axis=1, kind="stable")[:, :k]
        pairs = np.repeat(some, top.shape[1]), others[top.reshape(-1)]
        # Summed in the same order for every pair, whichever block it is in.
        out.append((ids[pairs[0]], ids[pairs[1]], (vectors[pairs[0]] * vectors[pairs[1]]).sum(axis=1)))
    columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [
        np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    return pa.table(columns, names=["query", "id", "score"])
