"""People registered under several customer identifiers.

Two registrations match if their names are at most two edits apart and they share a
proper social security number, or, where one of them has none, an occupation. Names
are therefore compared within blocks: one for each number and one for each occupation.

Blocks can hold a large share of all customers, so they are never gathered. Equal
names of a block are one node. Different names meet only if they agree once up to two
characters are deleted from each, which holds for all names within two edits and for
few others. Names too long for that have a third in common that no edit touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditmart.operators.components import connected
from creditmart.sources.files import materialize

EDITS = 2
PROPER_SSN = "^[0-9]{3}-[0-9]{2}-[0-9]{4}$"
SHORT = 26  # characters up to which names meet by deletion


def registrations(attributes: DataFrame) -> DataFrame:
    """The blocks each customer's names belong to. ``open`` marks names that match all
    similar names of the block: all in a number's block, and in an occupation's those
    without a proper number."""
    name = F.regexp_replace(F.lower("Name"), r"(?U)\s", "")
    ssn = F.trim("SSN")
    proper = F.coalesce(ssn.rlike(PROPER_SSN), F.lit(False))
    blocks = F.array(
        F.struct(F.when(proper, F.concat(F.lit("ssn "), ssn)).alias("block"), F.lit(True).alias("open")),
        F.struct(F.concat(F.lit("job "), "Occupation").alias("block"), (~proper).alias("open")))
    return (attributes.select("Customer_ID", name.alias("name"), F.inline(blocks))
            .where("Customer_ID IS NOT NULL AND name <> '' AND block IS NOT NULL").distinct())


def _deletions(texts: Column) -> Column:
    """The texts, and each with any one character deleted."""
    return F.array_distinct(F.flatten(F.transform(texts, lambda text: F.concat(F.array(text), F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))),
        lambda at: F.concat(F.substring(text, 1, at - 1), F.substring(text, at + 1, F.length(text))))))))


def _thirds(length: Column, shifts: range) -> Column:
    """The thirds of names of ``length``, as cut from ``name`` up to ``shifts`` places
    before or after where they should be."""
    return F.flatten(F.transform(F.array(*map(F.lit, range(3))), lambda third: F.transform(
        F.array(*map(F.lit, shifts)), lambda shift: F.concat_ws(
            " ", length.cast("string"), third.cast("string"), F.substring(
                "name", F.greatest(F.floor(length * third / 3) + 1 + shift, F.lit(1)).cast("int"),
                (F.floor(length * (third + 1) / 3) - F.floor(length * third / 3)).cast("int"))))))


def _meeting_keys(nodes: DataFrame, seeking: bool) -> DataFrame:
    """Keys under which names within two edits meet; those who seek have more of them."""
    length = F.length("name")
    by_deletion = F.when(length <= SHORT, _deletions(_deletions(F.array("name"))))
    lengths = range(-EDITS, EDITS + 1) if seeking else (0,)
    by_third = F.when(length > SHORT - EDITS, F.flatten(F.array(*[
        _thirds(length + more, range(-EDITS, EDITS + 1) if seeking else range(1)) for more in lengths])))
    none = F.array().cast("array<string>")
    keys = F.concat(F.coalesce(by_deletion, none), F.coalesce(by_third, none))
    return nodes.select("node", F.explode(F.array_distinct(F.transform(
        keys, lambda key: F.xxhash64("block", key)))).alias("key"))


def similar_names(nodes: DataFrame) -> DataFrame:
    """Pairs (a, b) of different ``nodes`` (node, block, name, open) of one block whose
    names are at most two edits apart; ``a`` is open."""
    crowded = nodes.groupBy("block").count().where("count > 1")
    meeting = nodes.join(crowded, "block", "left_semi")
    # Names have a hundred keys each, which Spark's estimate leaves out: it would take them
    # for small enough to broadcast.
    seeking = _meeting_keys(meeting.where("open"), True).withColumnRenamed("node", "a").hint("merge")
    met = seeking.join(_meeting_keys(meeting, False).withColumnRenamed("node", "b"), "key").where(
        "a <> b").select("a", "b").distinct()

    def side(node: str) -> DataFrame:
        return nodes.select(F.col("node").alias(node), F.struct("block", "name").alias(f"{node}_is"))

    return (met.join(side("a"), "a").join(side("b"), "b")
            .where((F.col("a_is.block") == F.col("b_is.block"))
                   & (F.levenshtein("a_is.name", "b_is.name", EDITS) >= 0)).select("a", "b"))


def identity_groups(attributes: DataFrame) -> DataFrame:
    """Every Customer_ID with ``person_id``, the smallest identifier of the same person
    over any chain of matches, and how many ``customer_ids`` that person has."""
    known = materialize(registrations(attributes), "registrations")
    nodes = materialize(known.groupBy("block", "name").agg(
        F.min("Customer_ID").alias("first"), F.max("open").alias("open")).withColumn(
        "node", F.monotonically_increasing_id()), "names")
    pairs = materialize(similar_names(nodes), "names")
    # All who bear a name are one person if it matches itself or a similar one.
    matched = nodes.where("open").select("node").union(pairs.select("b")).distinct()
    bearers = known.join(nodes.join(matched, "node", "left_semi").select("block", "name", "first"),
                         ["block", "name"]).select(F.col("Customer_ID").alias("a"), F.col("first").alias("b"))
    firsts = nodes.select("node", "first")
    across = (pairs.join(firsts.toDF("a", "first_a"), "a").join(firsts.toDF("b", "first_b"), "b")
              .select("first_a", "first_b"))
    roots = connected(bearers.union(across))
    people = attributes.where("Customer_ID IS NOT NULL").select("Customer_ID").distinct().join(
        roots.withColumnRenamed("id", "Customer_ID"), "Customer_ID", "left").select(
        "Customer_ID", F.coalesce("root", "Customer_ID").alias("person_id"))
    people = materialize(people, "people")
    sizes = people.groupBy("person_id").agg(F.count("*").alias("customer_ids"))
    return people.join(sizes, "person_id").select("Customer_ID", "person_id", "customer_ids")
