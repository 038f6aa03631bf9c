"""Passages of benchmark items in documents.

An item is found where a window of its words (ten, or all of a shorter item)
occurs in a document. As in a prefix-filtered set join, every window is looked
up by its rarest shingle only: a document without it can't hold the window.
Windows that share their rarest shingle are one entry, with the part of the item
that they cover. Where a document has the shingle, its words on both sides are
compared with that part, which finds all the windows that occur there.

All steps are built-in functions of Spark.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditmart.sources.files import materialize

# ASCII characters other than letters and digits separate words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
FILTER_WORDS = 1 << 14  # 64-bit words of the filter that every task gets


def words(text: Column) -> Column:
    """Words of a text, A to Z in lower case; none for NULL."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), SEPARATORS), "")


def shingles(found: Column) -> Column:
    """A hash of each word with the next one; of the last word, alone."""
    return F.zip_with(found, F.slice(found, F.lit(2), F.greatest(F.size(found) - 1, F.lit(0))),
                      lambda word, following: F.xxhash64(word, following))


def window_entries(items: DataFrame, window: int, key: str, text: str) -> DataFrame:
    """An entry for each place of an item at which some window has its rarest
    shingle: the shingle, the item's words from there on and those before it
    (nearest first) as far as such windows reach, and the bounds of their starts.
    """
    split = items.select(F.col(key).alias("item"), words(F.col(text)).alias("words")).where(
        F.size("words") > 0).distinct().withColumn("length", F.least(F.size("words"), F.lit(window)))
    split = materialize(split.withColumn("row", F.monotonically_increasing_id()), "items")
    # An item of one word has its only word for a shingle.
    usable = F.slice(shingles(F.col("words")), F.lit(1), F.greatest(F.size("words") - 1, F.lit(1)))
    placed = split.select("row", F.posexplode(usable).alias("at", "shingle"), F.char_length(
        F.concat(F.get("words", F.col("at")), F.coalesce(F.get("words", F.col("at") + 1), F.lit(""))))
        .alias("letters"))
    common = placed.groupBy("shingle").agg(F.count("*").alias("n"))
    ranks = placed.join(common, "shingle").groupBy("row").agg(F.transform(
        F.sort_array(F.collect_list(F.struct("at", "n", "letters", "shingle"))),
        # Rarest first; of equals the longest, then any fixed order.
        lambda x: F.struct(x.n, (-x.letters).alias("short"), x.shingle, x.at)).alias("ranks"))
    starts = split.join(ranks, "row").select("*", F.explode(
        F.sequence(F.lit(0), F.size("words") - F.col("length"))).alias("start"))
    rarest = F.array_min(F.slice("ranks", F.col("start") + 1, F.greatest(F.col("length") - 1, F.lit(1))))
    entries = starts.withColumn("rarest", rarest).groupBy(
        "row", "rarest").agg(F.min("start").alias("low"), F.max("start").alias("high"))
    at = F.col("rarest.at")
    return entries.join(split, "row").select(
        F.col("rarest.shingle").alias("shingle"), "item", "length",
        (at - F.col("low")).alias("most_before"), (at - F.col("high")).alias("least_before"),
        F.slice("words", at + 1, F.col("high") + F.col("length") - at).alias("item_after"),
        F.reverse(F.slice("words", F.col("low") + 1, at - F.col("low"))).alias("item_before"))


def shingle_filter(entries: DataFrame) -> Column:
    """A test whether a shingle may be one of the entries' (a one-hash Bloom
    filter of fixed size, so without false negatives)."""
    slot = F.shiftrightunsigned("shingle", 6).bitwiseAND(FILTER_WORDS - 1)
    bit = F.expr("shiftleft(1L, CAST(shingle & 63 AS INT))")
    filled = {r.slot: r.bits for r in entries.groupBy(slot.alias("slot")).agg(
        F.bit_or(bit).alias("bits")).collect()}
    listed = ",".join(str(filled.get(i, 0)) for i in range(FILTER_WORDS))
    table = F.split(F.lit(listed), ",").cast("array<bigint>")

    def may_be(shingle: Column) -> Column:
        held = F.get(table, F.shiftrightunsigned(shingle, 6).bitwiseAND(FILTER_WORDS - 1).cast("int"))
        return F.getbit(held, shingle.bitwiseAND(63).cast("int")) == 1

    return may_be


def run_length(a: str, b: str) -> Column:
    """How many words two arrays have in common from their beginning."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    first = F.array_position(same, False)
    return F.when(first > 0, first - 1).otherwise(F.size(same)).cast("int")


def find(docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text",
         item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` without ``text`` but with ``n_words``, ``n_hit`` (words inside any
    occurring window), ``items`` (sorted keys of items with occurring windows)
    and ``contaminated`` (any hit).

    NULL and empty texts have no words; items without words are found nowhere.
    Items that share a key are one item with several texts.
    """
    entries = materialize(window_entries(items, window, item_key, item_text), "entries")
    may_be = shingle_filter(entries)
    one_word = not entries.where("length = 1").isEmpty()
    kept = [c for c in docs.columns if c not in {text, "n_words", "n_hit", "items", "contaminated"}]
    split = docs.select(*kept, words(F.col(text)).alias("_words")).withColumn(
        "_shingles", shingles(F.col("_words")))
    places = F.filter(F.transform("_shingles", lambda s, i: F.when(may_be(s), i)),
                      lambda i: i.isNotNull())

    def around(i: Column, shingle: Column) -> Column:
        reach = F.least(i, F.lit(window - 1))
        return F.struct(i.alias("at"), shingle.alias("shingle"),
                        F.slice("_words", i + 1, F.lit(window)).alias("after"),
                        F.reverse(F.slice("_words", i - reach + 1, reach)).alias("before"))

    near = F.transform(places, lambda i: around(i, F.get("_shingles", i)))
    if one_word:
        alone = F.filter(F.transform("_words", lambda w, i: F.when(
            may_be(F.xxhash64(w)) & (i < F.size("_words") - 1), i)), lambda i: i.isNotNull())
        near = F.concat(near, F.transform(alone, lambda i: around(i, F.xxhash64(F.get("_words", i)))))
    scanned = materialize(split.select(
        *kept, F.size("_words").cast("bigint").alias("n_words"), near.alias("_near"))
        .withColumn("_row", F.monotonically_increasing_id()), "places")

    met = scanned.select("_row", F.explode("_near").alias("near")).select("_row", "near.*").join(
        entries, "shingle")
    met = met.select("_row", "item", "at", "length", "most_before", "least_before",
                     run_length("before", "item_before").alias("back"),
                     run_length("after", "item_after").alias("on"))
    # Windows begin this many words before the shingle, at most and at least.
    first = F.least("most_before", "back")
    last = F.greatest(F.col("least_before"), F.col("length") - F.col("on"))
    hits = (met.where(first >= last)
            .select("_row", "item", (F.col("at") - first).alias("start"),
                    (F.col("at") - last + F.col("length")).alias("end")))
    covered = F.aggregate(
        F.sort_array(F.collect_set(F.struct("start", "end"))),
        F.struct(F.lit(0).alias("hit"), F.lit(0).alias("to")),
        lambda so_far, x: F.struct(
            (so_far.hit + F.greatest(x.end - F.greatest(x.start, so_far.to), F.lit(0))).alias("hit"),
            F.greatest(so_far.to, x.end).alias("to"))).hit
    found = hits.groupBy("_row").agg(covered.alias("n_hit"),
                                     F.sort_array(F.collect_set("item")).alias("items"))
    none = F.array().cast(found.schema["items"].dataType)
    return scanned.drop("_near").join(found, "_row", "left").select(
        *kept, "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("items", none).alias("items"), F.col("n_hit").isNotNull().alias("contaminated"))
