"""A log-bilinear language model over words.

The model predicts the next word from the one before: the context's vector,
passed through a matrix, is multiplied with the vector of every word. It is
trained by noise-contrastive estimation, on the counts of all neighbouring words
in the corpus, which makes the expectation over noise exact. Its vocabulary is
the most frequent words and one class for all others; in that class a word has
its discounted share of the counts, and what the discount frees is the
probability of a word that was never seen. So the probabilities of all words
that were counted, and of an unseen one, sum to 1 in every context.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.llm.word_hashes import hashed_words
from creditmart.llm.words import int_lists, portions, with_columns
from creditmart.sources.files import materialize

END = np.uint64(0)  # the token that ends every text, and stands before its first word


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words of all texts, each text with its end, and their numbers."""
    words, counts = hashed_words(pa.compute.fill_null(texts, ""))
    return np.insert(words, np.cumsum(counts), END), counts + 1


def place(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Index of each value in the sorted array ``known``; its length if absent."""
    at = np.searchsorted(known, values)
    return np.where(known[np.minimum(at, len(known) - 1)] == values, at, len(known))


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each token occurs in the column ``text``, by its hash."""
    def count(batches):
        for batch in portions(batches, "text", 8_000_000):
            words, n = np.unique(tokens(batch.column("text"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)],
                                             names=["word", "n"])
    return docs.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(
        F.sum("n").alias("n"))


def neighbour_counts(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each word of the (sorted) vocabulary, or another (last), follows
    each in the column ``text``."""
    size = len(vocabulary) + 1

    def count(batches):
        total = np.zeros(size * size, np.int64)
        for batch in portions(batches, "text"):
            words = tokens(batch.column("text"))[0]
            at = place(words, vocabulary)
            before = np.concatenate([place(np.array([END]), vocabulary), at[:-1]])
            total += np.bincount(before * size + at, minlength=size * size)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])],
                                         names=["cell", "n"])

    # At most one row for each pair of vocabulary words.
    found = docs.select("text").mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(
        F.sum("n").alias("n")).toPandas()
    out = np.zeros(size * size)
    out[found["cell"].to_numpy()] = found["n"].to_numpy()
    return out.reshape(size, size)


def train_log_bilinear(counts: np.ndarray, width: int = 32, noise: int = 10, steps: int = 400,
                       seed: int = 7) -> np.ndarray:
    """Log probability (base 10) of each word (column) after each other (row).

    Noise-contrastive estimation tells the counted pairs from ``noise`` times as
    many with words drawn by frequency alone. Scores are then normalised.
    """
    random = np.random.default_rng(seed)
    size = len(counts)
    unigram = counts.sum(axis=0) + 0.5
    unigram /= unigram.sum()
    weights = counts / max(counts.sum(), 1)
    against = noise * weights.sum(axis=1, keepdims=True) * unigram
    parameters = [random.normal(0, 0.1, (size, width)), np.eye(width),
                  random.normal(0, 0.1, (size, width)), np.log(unigram)]
    first = [np.zeros_like(p) for p in parameters]
    second = [np.zeros_like(p) for p in parameters]
    for step in range(1, steps + 1):
        context, matrix, words, bias = parameters
        predicted = context @ matrix
        odds = predicted @ words.T + bias - np.log(noise * unigram)
        real = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        error = against * real - weights * (1 - real)
        gradients = [error @ words @ matrix.T, context.T @ (error @ words), error.T @ predicted,
                     error.sum(axis=0)]
        for i, gradient in enumerate(gradients):
            first[i] = 0.9 * first[i] + 0.1 * gradient
            second[i] = 0.99 * second[i] + 0.01 * gradient ** 2
            rate = 0.05 * (1 - step / (steps + 1))
            parameters[i] = parameters[i] - rate * (first[i] / (1 - 0.9 ** step)) / (
                np.sqrt(second[i] / (1 - 0.99 ** step)) + 1e-12)
    context, matrix, words, bias = parameters
    scores = context @ matrix @ words.T + bias
    scores -= scores.max(axis=1, keepdims=True)
    return (scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))) / np.log(10)


@dataclass
class Model:
    counts: DataFrame        # word, n: all counted words
    frequent: np.ndarray     # sorted hashes of the most frequent words ...
    frequent_n: np.ndarray   # ... and their counts
    vocabulary: np.ndarray   # sorted hashes of the words with vectors
    table: np.ndarray        # log10 probability of a word after another
    total: int               # tokens
    distinct: int            # distinct tokens
    other_total: int         # tokens outside the vocabulary
    other_distinct: int
    discount: float


def train(docs: DataFrame, vocabulary_size: int = 512, frequent_words: int = 200_000,
          text: str = "text") -> Model:
    """Learn from every whole text of ``docs`` (NULL: empty).

    ``vocabulary_size`` words have vectors. The counts of ``frequent_words`` are
    sent to all tasks, 16 bytes each; those of others stay a table.
    """
    docs = docs.select(F.col(text).alias("text"))
    counts = materialize(word_counts(docs), "words")
    top = counts.orderBy(F.desc("n"), "word").limit(frequent_words).toPandas()
    sums = counts.agg(F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1),
                      F.count_if(F.col("n") == 2)).first()
    total, distinct, once, twice = (int(x or 0) for x in sums)
    words, n = top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    if not total:
        words, n = np.array([END]), np.array([0])
    chosen = np.unique(np.append(words[:vocabulary_size], END))
    order = np.argsort(words)
    own = np.isin(words, chosen)
    table = train_log_bilinear(neighbour_counts(docs, chosen))
    return Model(counts, words[order], n[order], chosen, table, total, distinct,
                 total - int(n[own].sum()), distinct - int((n[own] > 0).sum()),
                 min(0.95, max(0.05, once / max(once + 2 * twice, 1))))


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` (words and one end), ``n_known`` (tokens that were
    counted in training), ``base_score`` (log10 probability of the text under
    counts plus one) and ``score`` (under the model). NULL counts as empty.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(
        (model.frequent, np.append(model.frequent_n, 0), model.vocabulary, model.table))

    def start():
        frequent, frequent_n, vocabulary, table = shipped.value
        outside = len(vocabulary)
        kind = place(frequent, vocabulary)
        kind = np.append(kind, outside)

        def step(texts):
            words, counts = tokens(texts)
            owner = np.repeat(np.arange(len(counts)), counts)
            at = place(words, frequent)
            now = kind[at]
            before = np.concatenate([now[-1:], now[:-1]])  # a text follows the end of another
            context = np.bincount(owner, table[before, now], len(counts))
            known = frequent_n[at]
            seen = known > 0
            base = np.bincount(owner, np.where(seen, np.log10(known + 1), 0), len(counts))
            other = seen & (now == outside)
            inside = np.bincount(owner[other], np.log10(known[other] - model_discount),
                                 len(counts))
            rest = at == len(frequent)
            return [pa.array(counts), pa.array(np.bincount(owner[seen], minlength=len(counts))),
                    *(pa.array(x.astype(float)) for x in (base, context, inside)),
                    pa.array(np.bincount(owner[now == outside], minlength=len(counts))),
                    int_lists(words[rest].view(np.int64),
                              np.bincount(owner[rest], minlength=len(counts)))]
        return step

    model_discount = model.discount
    parts = ("n_tokens bigint, n_known bigint, base_score double, score double, _inside double, "
             "_outside bigint, _rest array<bigint>")
    kept = [c for c in docs.columns if c != text]
    scored = materialize(with_columns(docs, text, parts, start).drop(text).withColumn(
        "_row", F.monotonically_increasing_id()), "scores")
    # Words outside the frequent ones meet their counts in a join.
    rare = (scored.select("_row", F.explode("_rest").alias("word")).join(model.counts, "word")
            .groupBy("_row").agg(F.count("*").alias("_n"), F.sum(F.log10(F.col("n") + 1)).alias("_b"),
                                 F.sum(F.log10(F.col("n") - model.discount)).alias("_i")))
    zero = F.lit(0.0)
    found = scored.join(rare, "_row", "left")
    unseen = F.size("_rest") - F.coalesce("_n", F.lit(0))
    free = np.log10(max(model.discount * model.other_distinct, 1e-9)) if model.other_total else 0.0
    return found.select(
        *kept, "n_tokens", (F.col("n_known") + F.coalesce("_n", F.lit(0))).alias("n_known"),
        (F.col("base_score") + F.coalesce("_b", zero)
         - F.col("n_tokens") * float(np.log10(model.total + model.distinct + 1))).alias("base_score"),
        (F.col("score") + F.col("_inside") + F.coalesce("_i", zero) + unseen * float(free)
         - F.col("_outside") * float(np.log10(max(model.other_total, 1)))).alias("score"))
