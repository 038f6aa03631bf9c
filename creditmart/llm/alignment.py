"""How two tokenizers cut the same texts, and which of their tokens correspond.

Both cuts of a text cover the same bytes. Each token's start falls into one token of
the other side, which an as-of merge finds for a whole batch; both directions together
give all overlaps. Where two tokens start at the same byte, a new group begins: the
smallest runs of tokens that spell the same text on both sides.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.llm.bpe import PRE_TOKENS, byte_alphabet
from creditmart.llm.words import spans, sums, with_columns
from creditmart.sources.files import materialize


class TwoTokenizers:
    """A byte-level vocabulary (A) and a piece vocabulary (B)."""

    def __init__(self, specification: str, pieces: bytes):
        import sentencepiece
        import tiktoken

        spec, alphabet = json.loads(specification), byte_alphabet()
        special = {t["content"] for t in spec.get("added_tokens", [])}
        ranks = {bytes(alphabet[c] for c in token): number
                 for token, number in spec["model"]["vocab"].items() if token not in special}
        # Ids in the order of their merges say which merge comes first.
        self.a = tiktoken.Encoding("a", pat_str=PRE_TOKENS.pattern, mergeable_ranks=ranks,
                                   special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a_size, self.b_size = max(ranks.values()) + 1, self.b.get_piece_size()
        self.a_lengths = np.zeros(self.a_size, np.int64)
        self.a_lengths[list(ranks.values())] = [len(token) for token in ranks]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b_size)))]
        self.b_lengths = np.fromiter(map(len, self.b_bytes), np.int64, self.b_size)
        numbers = [*range(self.a_size), *range(self.b_size)]
        self.written = [f"{mark}{n}" for mark in ",;|" for n in numbers]

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids on both sides of each text after a space; none of texts that are empty or
        that the pieces don't spell."""
        none = np.zeros(0, np.int64)
        a, b = [none] * len(texts), [none] * len(texts)
        for i, found in enumerate(self.b.encode([t or "" for t in texts], num_threads=1)):
            whole = " " + (texts[i] or "")
            if found and b"".join(map(self.b_bytes.__getitem__, found)) == whole.encode():
                a[i] = self.a.encode_to_numpy(whole, disallowed_special=()).astype(np.int64)
                b[i] = np.array(found, np.int64)
        return a, b


@lru_cache(maxsize=1)
def two_tokenizers(specification: str, pieces: bytes) -> TwoTokenizers:
    """One for all tasks of a Python worker."""
    return TwoTokenizers(specification, pieces)


def covering(starts: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For each of ``starts``, the token among ``others`` that it falls into. Documents
    lie one behind the other on the same scale, so none is matched with another."""
    found = pd.merge_asof(pd.DataFrame({"at": starts}),
                          pd.DataFrame({"at": others, "token": np.arange(len(others))}), on="at")
    return found["token"].to_numpy()


def align(docs: DataFrame, byte_file: str, piece_file: str, text: str = "text") -> DataFrame:
    """``docs`` with, in place of the text, how its tokens correspond.

    ``n_a``, ``n_b``: tokens on each side. ``groups`` lists the groups in order, such as
    ``a1,a2|b1;a3|b2,b3`` with the ids of both sides; ``n_groups`` counts them.
    ``n_links`` counts the pairs of tokens that share a group, and ``links`` has their
    ids (a, b) and how often they occur. ``n_overlaps`` counts those that share a byte.

    ``byte_file`` is a byte-level BPE file of the tokenizers library whose ids are in the
    order of its merges; ``piece_file`` is a sentencepiece model that puts a space
    before a text. Strings of special tokens are plain text. A text that is NULL, empty
    or changed by the pieces' normalisation has no tokens.
    """
    context = docs.sparkSession.sparkContext
    with open(byte_file, encoding="utf-8") as file, open(piece_file, "rb") as model:
        shipped = context.broadcast((file.read(), model.read()))

    def start():
        both = two_tokenizers(*shipped.value)

        def step(texts):
            a_of, b_of = both.encode(texts.to_pylist())
            n_a = np.fromiter(map(len, a_of), np.int64, len(a_of))
            n_b = np.fromiter(map(len, b_of), np.int64, len(b_of))
            a, b = np.concatenate(a_of), np.concatenate(b_of)
            a_start = np.cumsum(both.a_lengths[a]) - both.a_lengths[a]
            b_start = np.cumsum(both.b_lengths[b]) - both.b_lengths[b]
            in_b, in_a = covering(a_start, b_start), covering(b_start, a_start)
            heads = b_start[in_b] == a_start
            a_group = np.cumsum(heads) - 1
            b_group = a_group[in_a]
            count = int(heads.sum())
            in_group_a = np.bincount(a_group, minlength=count)
            in_group_b = np.bincount(b_group, minlength=count)
            n_groups = sums(heads.astype(np.int64), n_a)

            # Each A token meets all B tokens of its group.
            b_first = np.cumsum(in_group_b) - in_group_b
            meets = in_group_b[a_group]
            document = np.repeat(np.arange(len(n_a)), n_a)
            pair = np.repeat((document * both.a_size + a) * both.b_size, meets) + b[
                spans(b_first[a_group], meets)]
            pairs, times = np.unique(pair, return_counts=True)
            of, of_a, of_b = (pairs // both.b_size // both.a_size, pairs // both.b_size % both.a_size,
                              pairs % both.b_size)
            offsets = np.searchsorted(of, np.arange(len(n_a) + 1)).astype(np.int32)
            links = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(
                [pa.array(x.astype(np.int32)) for x in (of_a, of_b, times)], names=["a", "b", "n"]))

            # Both sides in the order of their groups, each id with the mark before it.
            width, order = both.a_size + both.b_size, np.empty(len(a) + len(b), np.int64)
            order[np.arange(len(a)) + b_first[a_group]] = a + np.where(heads, width, 0)
            first = np.diff(b_group, prepend=-1) > 0
            order[np.arange(len(b)) + np.cumsum(in_group_a)[b_group]] = (
                b + both.a_size + np.where(first, 2 * width, 0))
            written, ends = order.tolist(), np.cumsum(n_a + n_b).tolist()
            groups = ["".join(map(both.written.__getitem__, written[i:j]))[1:]
                      for i, j in zip([0, *ends], ends, strict=False)]
            return [pa.array(n_a), pa.array(n_b), pa.array(n_groups), pa.array(n_a + n_b - n_groups),
                    pa.array(sums(meets, n_a)), pa.array(groups, pa.string()), links]

        return step

    return with_columns(docs, text, "n_a bigint, n_b bigint, n_groups bigint, n_overlaps bigint, "
                        "n_links bigint, groups string, links array<struct<a:int,b:int,n:int>>", start,
                        drop_source=True)


def rate_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with, in place of ``links``, how common they are in all documents.

    A pair of ids counts the documents that link it. ``count_sum`` adds these counts over
    a document's links, and ``n_best`` is how many of the links have the highest count of
    all pairs with their A id, ties included.
    """
    rows = materialize(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    counts = rows.select(F.inline("links")).groupBy("a", "b").agg(F.count("*").alias("documents"))
    counts = materialize(counts, "links")
    best = counts.groupBy("a").agg(F.max("documents").alias("most"))
    rated = counts.join(best, "a").select("a", "b", "documents", (
        F.col("documents") == F.col("most")).alias("best"))
    found = rows.select("_row", F.inline("links")).join(rated, ["a", "b"]).groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("documents")).alias("count_sum"))
    kept = [c for c in rows.columns if c not in ("_row", "links", "n_best", "count_sum")]
    return rows.select("_row", *kept).join(found, "_row", "left").select(*kept, *[
        F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_best", "count_sum")])
