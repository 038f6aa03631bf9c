"""Personal data in texts: rules, and boosted trees over loose candidates.

The rules find e-mail addresses, IP addresses, payment card numbers and phone
numbers in their plain forms. Looser patterns propose many more spans, which may
overlap. What the rules accept, rewritten into loose forms in its own context,
shows boosted trees what to select; proposals that fail a check, or read such a
span as another kind, show what not to. Those above a threshold calibrated for
precision are added to the rules' spans.

All steps on texts are built-in functions of Spark; the trained trees become one
expression.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditmart.sources.files import materialize

KINDS = ("email", "ip", "card", "phone")
MARK, OTHER = "\u0001", "\u0002"  # control characters: no pattern matches either

# What is found, leftmost first and without overlaps. Possessive repetition and
# the conditions in front only save work: they never change a match.
RULES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Loose forms: "name (at) host dot com", digits in any grouping. A full stop with a
# space on one side only ends a sentence. Bare runs of digits are no phone numbers.
PROPOSALS = {
    "email": r"(?i)(?<![\w.])[\w.%+-]{1,64}+(?: ?(?:@|[\[(]at[\])]) ?| at (?=[\w-]{1,64}+ dot ))[\w-]{1,64}+"
             r"(?:(?:\.| \. | ?[\[(]dot[\])] ?| dot )[\w-]{1,64}+){1,8}+",
    "ip": r"(?<![\d.,])\d{1,3}+(?:(?:[.,]|[\[(](?:\.|dot)[\])])\d{1,3}+){3}+(?![.,]?\d)",
    "card": r"(?<!\d)\d{3,6}+(?:[ ./-]?\d{2,6}+){2,6}+(?!\d)",
    "phone": r"(?<![\w.])[(+]?\d{1,4}+(?:\)?[ ./-]\(?|\))\d{2,5}+(?:\)?[ ./-]\(?\d{2,5}+){1,4}+(?![./-]?\d)",
}
# Dates, lists of years or amounts, and IP addresses, which are no phone numbers.
OTHER_NUMBERS = (r"^(?:(?:19|20)\d\d[./-]\d\d?[./-]\d\d?\b.*|\d\d?[./-]\d\d?[./-](?:19|20)\d\d\b.*"
                 r"|(?:(?:19|20)\d\d[ ./-]?)+|\d+\.\d\d(?: \d+\.\d\d)+|\d{1,3}(?:\.\d{1,3}){3})$")
# How a span that a rule accepts is also written: replacements made in turn.
LOOSE_FORMS = {
    "email": [[(r"\.(?=[^@]*$)", " dot "), ("@", " (at) ")], [("@", "(at)")], [("@", " @ ")],
              [(r"\.(?=[^@]*$)", "[dot]"), ("@", "[at]")], [(r"\.(?=[^@]*$)", " dot "), ("@", " at ")]],
    "ip": [[(r"\.", "[.]")], [(r"\.", ",")]],
    "card": [[("[^0-9]", ""), (r"(\d{4})(?=\d)", f"$1{mark}")] for mark in "./"],
    "phone": [[(r"^\+", "")], [(r"^\+\d{1,3}[ .-]+", "")], [(r"^\+", ""), ("[^0-9]+", "-")],
              [(r"^\+", ""), ("[^0-9]+", ".")], [(r"^\+", ""), ("[^0-9]+", " ")]],
}
STEPS = 1000  # thresholds tried in each unit of the score
CONTEXT = 24  # characters on either side of a rewritten span; more than features look at
FEATURES = ("letters", "digits", "groups", "spaces", "hyphens", "dots", "brackets", "plus",
            "at_signs", "first_zero", "length", "word_before", "word_after", "colon_before",
            "distinct", "valid", *(f"as_{k}" for k in KINDS))


def plain(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    return F.when(F.instr(text, MARK) > 0, F.translate(text, MARK, OTHER)).otherwise(text)


def matches(text: Column, pattern: str) -> Column:
    """All matches as structs of start, end (code points) and the characters."""
    cut = F.split(F.regexp_replace(text, f"({pattern})", f"{MARK}$1{MARK}"), MARK)
    nothing = F.array().cast("array<struct<start:int,end:int,found:string>>")
    begin = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), nothing.alias("spans"))

    def step(state, part):
        end = state.at + F.char_length(part)
        span = F.struct(state.at.alias("start"), end.alias("end"), part.alias("found"))
        return F.struct(end.alias("at"), (~state.inside).alias("inside"), F.when(
            state.inside, F.concat(state.spans, F.array(span))).otherwise(state.spans).alias("spans"))

    return F.when(F.rlike(text, F.lit(pattern)), F.aggregate(cut, begin, step).spans).otherwise(nothing)


def digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def accepted(kind: str, found: Column) -> Column:
    number = F.length(digits(found))
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda part: F.coalesce(
            part.try_cast("bigint"), F.lit(256)) <= 255)
    if kind == "card":
        return number.between(12, 19) & F.call_function("luhn_check", digits(found))
    return number.between(9, 15) if kind == "phone" else F.lit(True)


def valid(kind: str, found: Column) -> Column:
    """Whether a proposal passes the checks of its kind, however it is written."""
    if kind == "email":
        return F.rlike(found, F.lit(r"[^0-9A-Za-z][A-Za-z]{2,}$"))
    if kind == "ip":
        # 1,234,100,200 is one number.
        return accepted("ip", F.regexp_replace(found, "[^0-9]+", ".")) & ~F.rlike(
            found, F.lit(r"^\d+(?:,\d{3})+$"))
    return accepted(kind, found) & ~F.rlike(found, F.lit(OTHER_NUMBERS))


def rule_spans(text: Column) -> Column:
    """Spans that the rules accept, as structs of start, rank of the kind and end."""
    def of_kind(rank: int, kind: str) -> Column:
        good = F.filter(matches(text, RULES[kind]), lambda m: accepted(kind, m.found))
        return F.transform(good, lambda m: F.struct(
            m.start.alias("start"), F.lit(rank).alias("rank"), m.end.alias("end")))

    return F.concat(*[of_kind(rank, kind) for rank, kind in enumerate(KINDS)])


def proposals(text: Column, spans: Column) -> Column:
    """Loose candidates with their features, and whether one of ``spans`` of the
    same kind overlaps them (``same``), is just as long (``exact``), or one of any
    kind overlaps them (``taken``)."""
    def count(found: Column, characters: str) -> Column:
        return F.length(found) - F.length(F.translate(found, characters, ""))

    def of_kind(rank: int, kind: str) -> Column:
        def describe(m: Column) -> Column:
            before = F.substring(text, F.greatest(m.start - 11, F.lit(1)), F.least(m.start, F.lit(12)))
            after = F.substring(text, m.end + 1, F.lit(8))
            values = {
                "letters": F.length(F.regexp_replace(m.found, "[^A-Za-z]", "")),
                "digits": F.length(digits(m.found)), "groups": F.size(F.split(m.found, "[^0-9A-Za-z]+")),
                "spaces": count(m.found, " "), "hyphens": count(m.found, "-"),
                "dots": count(m.found, "."), "brackets": count(m.found, "()[]"),
                "plus": count(m.found, "+"), "at_signs": count(m.found, "@"),
                "first_zero": F.startswith(m.found, F.lit("0")), "length": F.length(m.found),
                "word_before": F.rlike(before, F.lit(r"\w\s$")), "word_after": F.rlike(after, F.lit(r"^\s\w")),
                "colon_before": F.rlike(before, F.lit(r"[:=]\s*$")),
                "valid": valid(kind, m.found),
                "distinct": F.size(F.array_distinct(F.split(digits(m.found), ""))),
                **{f"as_{k}": F.lit(i == rank) for i, k in enumerate(KINDS)}}
            return F.struct(
                m.start.alias("start"), F.lit(rank).alias("rank"), m.end.alias("end"),
                F.exists(spans, lambda s: (s.rank == rank) & (s.start < m.end) & (m.start < s.end))
                .alias("same"),
                F.exists(spans, lambda s: (s.rank == rank) & (s.start == m.start) & (s.end == m.end))
                .alias("exact"),
                F.exists(spans, lambda s: (s.start < m.end) & (m.start < s.end)).alias("taken"),
                *(values[name].cast("double").alias(name) for name in FEATURES))

        return F.transform(matches(text, PROPOSALS[kind]), describe)

    return F.concat(*[of_kind(rank, kind) for rank, kind in enumerate(KINDS)])


def _tree(node, candidate: Column) -> Column:
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(candidate[FEATURES[split.featureIndex()]] <= float(split.threshold()),
                  _tree(node.leftChild(), candidate)).otherwise(_tree(node.rightChild(), candidate))


def rewritten(base: DataFrame) -> DataFrame:
    """Each of the ``spans`` of ``text`` in every loose form: ``text`` with some
    context, the place of the new form in it as ``spans``, and ``of``, the same
    for all forms of a span."""
    forms = []
    for rank, kind in enumerate(KINDS):
        for form in LOOSE_FORMS[kind]:
            value = F.col("found")
            for pattern, new in form:
                value = F.regexp_replace(value, pattern, new)
            forms.append(F.when(F.col("s.rank") == rank, value))
    return (base.select("text", F.explode("spans").alias("s")).select(
        "s", F.substring("text", F.col("s.start") + 1, F.col("s.end") - F.col("s.start")).alias("found"),
        F.substring("text", F.greatest(F.col("s.start") - CONTEXT, F.lit(0)) + 1,
                    F.least("s.start", F.lit(CONTEXT))).alias("before"),
        F.substring("text", F.col("s.end") + 1, F.lit(CONTEXT)).alias("after"))
        .select("s", "found", "before", "after", F.explode(F.array_compact(F.array(*forms))).alias("form"))
        .where("form <> found").select(
            F.concat("before", "form", "after").alias("text"),
            F.array(F.struct(F.char_length("before").alias("start"), F.col("s.rank").alias("rank"),
                             (F.char_length("before") + F.char_length("form")).alias("end"))).alias("spans"),
            F.xxhash64("before", "found", "after").alias("of")))


def train(docs: DataFrame, text: str = "text", precision: float = 0.995,
          trees: int = 10, depth: int = 4):
    """Learn to select proposals, from all examples that the documents give.

    Returns a test for a proposal: whether its score reaches the lowest threshold,
    in steps of 1 / ``STEPS``, at which that share of the selected ones in a held-out
    quarter were rewritten spans. Without examples of what to select, or such a threshold, no proposal is
    selected; without counterexamples, those that pass the checks are.
    """
    base = docs.select(plain(F.col(text)).alias("text")).withColumn("spans", rule_spans(F.col("text")))

    def examples(texts: DataFrame, of: Column) -> DataFrame:
        return texts.select(F.explode(proposals(F.col("text"), F.col("spans"))).alias("c"),
                            of.alias("of")).select("c.*", "of")

    loose = examples(rewritten(base), F.col("of")).where("taken AND (exact OR NOT same)")
    wrong = examples(base, F.xxhash64("text")).where("NOT same AND (taken OR valid = 0)")
    rows = materialize(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        loose.union(wrong)).select("features", F.col("exact").cast("double").alias("label"), "of"), "examples")
    fitting = rows.where(F.pmod("of", F.lit(4)) != 0)
    labels = {row.label for row in fitting.select("label").distinct().collect()}
    if len(labels) < 2:
        return lambda candidate: F.lit(1 in labels)
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=7).fit(fitting)
    # Threshold by precision on the held-out quarter. Scores lie within a few units of 0,
    # so that there are some thousand steps however many examples there are.
    step = F.floor(vector_to_array("rawPrediction")[1] * STEPS)
    held = model.transform(rows.where(F.pmod("of", F.lit(4)) == 0)).groupBy(step.alias("step")).agg(
        F.count("*").alias("examples"), F.sum("label").alias("right")).orderBy(F.desc("step")).collect()
    threshold, seen, right = None, 0, 0.0
    for row in held:
        seen, right = seen + row.examples, right + row.right
        if right >= precision * seen:
            threshold = row.step / STEPS
    if threshold is None:
        return lambda candidate: F.lit(False)
    roots = [tree._java_obj.rootNode() for tree in model.trees]
    weights = model.treeWeights

    def selected(candidate: Column) -> Column:
        # The raw prediction of a class is its margin.
        margin = reduce(Column.__add__, [w * _tree(r, candidate)
                                         for w, r in zip(weights, roots, strict=True)])
        return margin >= threshold - 1e-9

    return selected


def find(docs: DataFrame, selected, text: str = "text") -> DataFrame:
    """``docs`` with ``rule_spans`` and ``spans``: arrays of (start, rank, end) in
    order, with the rank of the kind in KINDS and places in code points, end
    exclusive. ``spans`` has the rules' spans and the selected proposals that pass
    the checks of their kind and overlap none of them. NULL counts as empty."""
    value = plain(F.col(text))
    found = docs.withColumn("rule_spans", F.array_sort(rule_spans(value)))
    more = F.transform(F.filter(proposals(value, F.col("rule_spans")),
                                lambda c: ~c.taken & (c.valid == 1) & selected(c)),
                       lambda c: F.struct(c.start.alias("start"), c.rank.alias("rank"),
                                          c.end.alias("end")))
    return found.withColumn("spans", F.array_sort(F.array_distinct(F.concat("rule_spans", more))))


def redact(found: DataFrame, text: str = "text") -> DataFrame:
    """The result of ``find`` with every span's characters replaced by its kind in
    brackets; of overlapping spans the first gives the name. The columns of spans
    go. A NULL text stays NULL."""
    names = F.array(*[F.lit(f"[{kind}]") for kind in KINDS])
    begin = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(state, span):
        fresh = span.start >= state.at
        kept = F.substring(F.col(text), state.at + 1, F.greatest(span.start - state.at, F.lit(0)))
        return F.struct(F.when(fresh, F.concat(state.out, kept, F.get(names, span.rank)))
                        .otherwise(state.out).alias("out"),
                        F.greatest(state.at, span.end).alias("at"))

    done = F.aggregate("spans", begin, step, lambda s: F.concat(
        s.out, F.substring(F.col(text), s.at + 1, F.char_length(F.col(text)))))
    return found.withColumn(text, F.when(F.size("spans") > 0, done).otherwise(F.col(text))).drop(
        "spans", "rule_spans")
