"""Near-duplicate documents by SuperMinHash signatures.

A document is the set of its word shingles. Every shingle ranks the places of
the signature in its own pseudo-random order and competes for the place of rank
j with a value between j and j + 1; once every place is below j, no later rank
can win and the work stops. Compared with independent hash functions this gives
estimates of lower variance in a few passes over the set.

Documents that agree in a band of places are candidates. Candidates are checked
on their full sets, and linked ones are joined into groups by a distributed
union-find. Large groups cost no more than their size: identical sets are one
candidate, members of a band are first compared with its most central document
only, and then only pairs that could still join two groups and share a shingle
rare enough are checked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from creditmart.llm.word_hashes import hashed_words, keys, mix
from creditmart.llm.words import int_lists, portions, spans, sums, with_columns
from creditmart.sources.files import materialize

PLACES = 127  # a prime, so that every step size visits all places
BAND_ROWS = 5
BANDS = PLACES // BAND_ROWS
FILTER_BITS = 1 << 25  # 4 MB in every task


def shingle_sets(texts: pa.StringArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each text, joined, and how many each has. A
    text of fewer words than ``width`` has one shingle of all its words."""
    words, counts = hashed_words(texts)
    first = np.cumsum(counts) - counts
    length = np.minimum(counts, width)
    places = np.repeat(length, np.where(counts > 0, counts - length + 1, 0))
    at = spans(first, np.where(counts > 0, counts - length + 1, 0))
    shingles = keys(places)
    for i in range(width):
        inside = i < places
        step = mix(shingles[inside] + words[at[inside] + i])
        shingles[inside] = step
    ends = np.cumsum(np.where(counts > 0, counts - length + 1, 0)).tolist()
    sets = [np.unique(shingles[a:b]) for a, b in zip([0, *ends], ends, strict=False)]
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.fromiter(map(len, sets), np.int64,
                                                                        len(sets))


def signatures(shingles: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """SuperMinHash signature of each set: PLACES values, rank before fraction."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    best = np.full((len(lengths), PLACES), np.iinfo(np.uint64).max, np.uint64)
    flat = best.reshape(-1)
    # Ranks of a shingle's places: first, first + step, ... modulo a prime.
    first = (shingles % np.uint64(PLACES)).astype(np.int64)
    step = (mix(shingles) % np.uint64(PLACES - 1)).astype(np.int64) + 1
    for rank in range(PLACES):
        value = (np.uint64(rank) << np.uint64(48)) | (keys(np.uint64(rank) + shingles)
                                                     >> np.uint64(16))
        np.minimum.at(flat, owner * PLACES + (first + rank * step) % PLACES, value)
        open_sets = best.max(axis=1) >= np.uint64(rank + 1) << np.uint64(48)
        going = open_sets[owner]
        owner, shingles, first, step = owner[going], shingles[going], first[going], step[going]
        if not len(owner):
            break
    return best


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One key for each band of places, different between bands."""
    bands = signature[:, :BANDS * BAND_ROWS].reshape(-1, BANDS, BAND_ROWS)
    key = np.broadcast_to(keys(np.arange(BANDS)), bands.shape[:2])
    for row in range(BAND_ROWS):
        key = mix(key + bands[:, :, row])
    return key


def sketch(docs: DataFrame, width: int, text: str) -> DataFrame:
    """``docs`` with the size of the shingle set, a 128-bit print of the set and
    its band keys."""
    def start():
        def step(texts):
            shingles, lengths = shingle_sets(texts, width)
            bands = band_keys(signatures(shingles, lengths)).reshape(-1).view(np.int64)
            prints = [pa.array(sums(mix(shingles + np.uint64(salt)), lengths).view(np.int64))
                      for salt in (1, 2)]
            return [pa.array(lengths), *prints, int_lists(bands, np.full(len(lengths), BANDS))]
        return step

    return with_columns(docs, text, "n_shingles bigint, print_a bigint, print_b bigint, "
                        "bands array<bigint>", start)


def shingles_of(rows: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """The shingle sets of the rows (id, text) that have one of ``ids``, and of a
    few others.

    A filter of fixed size picks them, so that texts are not shuffled: one bit for
    each hash of an id. With very many ids more other rows pass, never fewer.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    filled = ids.groupBy(F.floor(slot / 8).alias("byte")).agg(F.bit_or(
        F.expr(f"shiftleft(1, CAST(pmod(xxhash64(id), {FILTER_BITS}) % 8 AS INT))")).alias("bits"))
    found = filled.toPandas()
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    bits[found["byte"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    shipped = rows.sparkSession.sparkContext.broadcast(bits)

    def compute(batches):
        for batch in portions(batches, "text"):
            at = batch.column("slot").to_numpy()
            some = batch.filter(pa.array((shipped.value[at >> 3] >> (at & 7) & 1).astype(bool)))
            if some.num_rows:
                values, lengths = shingle_sets(some.column("text"), width)
                yield pa.RecordBatch.from_arrays(
                    [some.column("id"), int_lists(values.view(np.int64), lengths)],
                    names=["id", "shingles"])

    schema = StructType([rows.schema["id"], StructField("shingles", ArrayType(LongType()))])
    return rows.withColumn("slot", slot).mapInArrow(compute, schema)


def rare_in_common(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets with different ``root`` that may be similar enough.

    Shingles are put in order of rarity. The first one that two sets have in
    common bounds what they can share: nothing before it, in either. Only pairs
    that still may reach ``percent`` are given, so a large group of sets that
    differ in rare shingles gives few.
    """
    single = sets.select("id", F.explode("shingles").alias("shingle"))
    common = single.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    ordered = single.join(common, "shingle").groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("ordered"))
    size = F.size("shingles")
    alone = size - F.size("ordered")
    reach = size - F.ceil(size * percent / 100) + 1 - alone
    first = materialize(
        sets.join(ordered, "id").where(reach > 0).select(
            "id", "root", size.alias("size"), alone.alias("alone"),
            F.posexplode(F.slice("ordered", F.lit(1), reach.cast("int"))).alias("at", "item"))
        .select("id", "root", "size", (F.col("alone") + F.col("at")).alias("at"),
                F.col("item.shingle").alias("shingle")), "rare")
    main = first.groupBy("shingle", "root").count().groupBy("shingle").agg(
        F.max_by("root", F.struct("count", "root")).alias("main"), F.count("*").alias("roots"))
    x = first.join(main.where("roots > 1"), "shingle").where("root <> main").alias("x")
    y = first.alias("y")
    share = F.least(F.col("x.size") - F.col("x.at"), F.col("y.size") - F.col("y.at"))
    return (x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.root") != F.col("y.root"))
                   & ((F.col("y.root") == F.col("x.main")) | (F.col("x.id") < F.col("y.id")))
                   & ((100 + percent) * share >= percent * (F.col("x.size") + F.col("y.size"))))
            .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
            .distinct())


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full sets have that similarity at least."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("_b"))
    common = F.size(F.array_intersect("_a", "_b"))
    return (pairs.join(left, "a").join(right, "b")
            .where(100 * common >= percent * (F.size("_a") + F.size("_b") - common))
            .select("a", "b"))


def groups(links: DataFrame) -> DataFrame:
    """Union-find over ``links`` (a, b): each linked id with the smallest id that
    it can reach, as (id, root).

    In every round each root is hooked to the smallest root next to it and paths
    are halved, so that the number of rounds grows with the logarithm of the
    longest path. No group is ever gathered in one place.
    """
    both = materialize(links.union(links.select("b", "a")).toDF("id", "other").distinct(), "links")
    roots = materialize(both.groupBy("id").agg(F.least("id", F.min("other")).alias("root")),
                        "roots")
    while True:
        others = roots.select(F.col("id").alias("other"), F.col("root").alias("near"))
        nearest = both.join(others, "other").groupBy("id").agg(F.min("near").alias("near"))
        # The smallest root seen by any member moves the whole tree of that member.
        hooks = (nearest.join(roots, "id").where("near < root")
                 .groupBy(F.col("root").alias("old")).agg(F.min("near").alias("new")))
        moved = (roots.join(hooks, roots.root == hooks.old, "left")
                 .select("id", "root", F.least("root", "new").alias("next")))
        moved = materialize(moved, "roots")
        higher = moved.select(F.col("id").alias("next"), F.col("next").alias("top"))
        done = moved.where("next < root").isEmpty()
        roots = moved.join(higher, "next", "left").select(
            "id", F.least("next", "top").alias("root"))
        if done:
            return roots
        roots = materialize(roots, "roots")


def link(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id",
         text: str = "text") -> DataFrame:
    """``docs`` with ``n_shingles`` (size of the shingle set), ``component_id``
    (smallest ``key`` reachable over links, its own included) and ``kept``
    (whether that is its own).

    Two documents are linked if their sets of ``width``-word shingles have a
    Jaccard similarity of ``percent`` or more. Documents without words are linked
    with nothing. Rows that share a key count as one document with several texts;
    rows without a key are linked with nothing, are kept, and have no component.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    sketched = materialize(sketch(rows, width, "text").drop("text"), "sketches")
    linkable = sketched.where("n_shingles > 0 AND id IS NOT NULL")
    alike = ["print_a", "print_b", "n_shingles"]
    classes = linkable.groupBy(*alike).agg(F.min("id").alias("head"),
                                           F.first("bands").alias("bands"))
    classes = materialize(classes, "classes")
    banded = classes.select("head", "n_shingles", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    met = materialize(banded.join(shared, "band"), "bands")
    # The document that meets most others is the likeliest to be like all of them.
    weight = met.groupBy("head").agg(F.sum("members").alias("weight"))
    centres = met.join(weight, "head").groupBy("band").agg(
        F.max_by("head", F.struct("weight", -F.col("head"))).alias("centre"))
    pairs = (met.join(centres, "band").where("head <> centre")
             .select(F.least("head", "centre").alias("a"), F.greatest("head", "centre").alias("b"))
             .distinct())
    pairs = materialize(pairs, "pairs")

    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    links = materialize(similar(pairs, shingles_of(rows, ids, width), percent), "links")
    roots = groups(links)

    # What is left: pairs of different groups that share a band.
    placed = materialize(met.join(roots.withColumnRenamed("id", "head"), "head", "left").select(
        "band", "head", F.coalesce("root", "head").alias("root")), "placed")
    mixed = (placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"))
             .where("low < high").select("band"))
    left = placed.join(mixed, "band", "left_semi").select(
        F.col("head").alias("id"), "root").distinct()
    own = materialize(shingles_of(rows, left, width), "sets")
    rest = rare_in_common(own.join(left, "id"), percent).join(pairs, ["a", "b"], "left_anti")
    more = materialize(similar(rest, own, percent), "links")
    if not more.isEmpty():
        roots = groups(links.union(more))

    heads = classes.select(*alike, "head").join(roots.withColumnRenamed("id", "head"), "head", "left")
    component = heads.select(*alike, F.coalesce("root", "head").alias("component"))
    found = (sketched.join(component, alike, "left")
             .groupBy("id").agg(F.max("n_shingles").alias("n_shingles"),
                                F.min(F.coalesce("component", "id")).alias("component_id")))
    names = {"n_shingles", "component_id", "kept", key}
    others = [F.col(c) for c in docs.columns if c not in names]
    return (docs.select(key, *others).join(found.withColumnRenamed("id", "_id"),
                                           F.col(key).eqNullSafe(F.col("_id")), "left")
            .select(key, *others, "n_shingles", "component_id",
                    F.coalesce(F.col(key) == F.col("component_id"), F.lit(True)).alias("kept")))
