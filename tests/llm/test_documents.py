"""Filtering and search over small made-up tables, against brute force."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from creditmart.llm import (
    decontamination,
    dialogues,
    language,
    language_model,
    near_duplicates,
    neighbours,
    personal_data,
)

VOCABULARY = [a + b for a in ("the", "or", "an", "lo", "mi") for b in ("", "n", "st", "re", "ka")]


def sentence(rng: random.Random, size: int) -> list[str]:
    return rng.choices(VOCABULARY, k=size)


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(1)
    texts = [None, "", " \n", "one", "ONE", "É", "é"]
    for _ in range(12):
        base = [f"{w}{rng.randrange(40)}" for w in sentence(rng, 60)]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, 9)):
                copy[rng.randrange(60)] = rng.choice(VOCABULARY)
            texts.append(" ".join(copy))
        texts.append(texts[-1].upper())

    def shingles(text):
        words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words)} if len(words) == 1 else set(zip(words, words[1:], strict=False))

    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for _ in range(len(texts)):
        for i, a in enumerate(sets):
            for j in range(i):
                if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
        if all(root[r] == r for r in root):
            break
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, kept int").repartition(5)
    got = near_duplicates.link(docs, width=2).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(root))
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert all(r.n_shingles == len(sets[r.doc_id]) for r in got)


def test_copies_with_equal_or_missing_ids_are_kept_once(spark):
    text, other = "one two three four five six", "seven eight nine ten eleven twelve"
    docs = spark.createDataFrame([(2, text), (1, text), (1, text), (None, text), (None, other),
                                  (None, other), (1, "a b c d e f")], "doc_id long, text string")
    kept = corpus_pipeline.one_of_each(spark, docs, "").collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [("a b c d e f", 1), (text, 1), (other, None)]


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(2)
    both, left, right = (rng.integers(0, 2**63, n).astype(np.uint64) for n in (600, 100, 100))
    sets = [np.unique(np.concatenate([both, x])) for x in (left, right)]
    a, b = near_duplicates.signatures(np.concatenate(sets), np.array([700, 700]))
    assert abs((a == b).mean() - 600 / 800) < 0.12


def test_benchmark_passages_equal_every_window(spark):
    rng = random.Random(4)
    items = [(i, " ".join(sentence(rng, n))) for i, n in enumerate([1, 2, 3, 9, 10, 11, 25, 40])]
    items += [(8, None), (9, "..."), (3, "lore lore lore")]
    texts = [None, "", "É", "lost", *(t for _, t in items if t)]
    for _ in range(40):
        words = sentence(rng, rng.randint(1, 60))
        item = rng.choice(items[:8])[1].split()
        at = rng.randrange(len(item))
        texts.append(", ".join(words + item[at:at + rng.randint(1, 30)] + sentence(rng, 3)).title())

    def split(text):
        return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                          re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    table = spark.createDataFrame(items, "item_id int, text string")
    for row in decontamination.find(docs, table).collect():
        words, hit, found = split(texts[row.doc_id]), set(), set()
        for item, text in items:
            own = split(text)
            size = min(10, len(own))
            windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    found.add(item)
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(found))


def test_personal_data_is_found_and_redacted(spark):
    # Made-up personal data.
    texts = {1: "mail a.b@mail.example.com or 10.0.0.300 or 10.0.0.30.", 2: None, 3: "",
             4: "card 4111 1111 1111 1111, not 4111 1111 1111 1112", 5: "É +49 (30) 1234-5678 end",
             6: "\u0001a@b.c\u0001", 7: "a@b.c_d@e.f", 8: "x" * 50_000 + "@", 9: "1 2 " * 20_000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id int, text string")
    found = personal_data.find(docs, personal_data.train(docs))
    spans = {r.doc_id: [tuple(s) for s in r.rule_spans] for r in found.collect()}
    assert spans == {1: [(5, 0, 25), (43, 1, 52)], 2: [], 3: [], 4: [(5, 2, 24)], 5: [(2, 3, 20)],
                     6: [(1, 0, 6)], 7: [(0, 0, 5), (5, 0, 11)], 8: [], 9: []}
    clean = {r.doc_id: r.text for r in personal_data.redact(found).collect()}
    assert clean[4] == "card [card], not 4111 1111 1111 1112"
    assert clean[7] == "[email][email]" and clean[2] is None and clean[9] == texts[9]


def test_loose_forms_of_personal_data_are_found(spark):
    # Made-up personal data.
    rng = random.Random(8)
    def card():
        digits = "4" + "".join(rng.choices("0123456789", k=14))
        total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(digits))
        return digits + str(-total % 10)

    plain = [f"{' '.join(sentence(rng, 5))} {value} {' '.join(sentence(rng, 5))}" for _ in range(40) for value in (
        f"{rng.choice(VOCABULARY)}.{rng.randrange(99)}@mail{rng.randrange(9)}.example.com", card(),
        f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}",
        ".".join(str(rng.randrange(256)) for _ in range(4)), f"{rng.randrange(10**15, 10**16)}")]
    loose = ["ann.lee (at) host dot com", "830-555-0143", "(830) 555-0143", "4111.1111.1111.1111",
             "10[.]0[.]0[.]30"]
    wrong = ["4111.1111.1111.1112", "2024-01-15 12", "12.50 13.75 14.20", "1,234,100,200", "10[.]0[.]0[.]300"]
    docs = spark.createDataFrame([(f"the {x} lore",) for x in loose + wrong] + [(x,) for x in plain], "text string")
    found = personal_data.find(docs, personal_data.train(docs)).where("text LIKE 'the % lore'")
    clean = {r.whole: r.text for r in personal_data.redact(found.withColumn("whole", found.text)).collect()}
    assert [clean[f"the {x} lore"] for x in loose] == [
        f"the [{kind}] lore" for kind in ("email", "phone", "phone", "card", "ip")]
    assert [clean[f"the {x} lore"] for x in wrong] == [f"the {x} lore" for x in wrong]


def test_personal_data_is_learnt_from_all_examples(spark, monkeypatch):
    # Made-up addresses, each rewritten into five loose forms.
    docs = spark.range(8000).selectExpr("concat('mail u', id, '@host', id, '.org on 2021-03-04 now') AS text")
    learnt = []
    fit = personal_data.GBTClassifier.fit
    monkeypatch.setattr(personal_data.GBTClassifier, "fit", lambda self, rows: (
        learnt.append(rows.where("label = 1").count()), fit(self, rows))[1])
    personal_data.train(docs, trees=1, depth=1)
    assert 28_000 < learnt[0] < 32_000  # three quarters of 40,000


@pytest.mark.parametrize("window", [8, 4096])
def test_nearest_vectors(spark, window):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(400, 16)).astype("f4")
    vectors[300:] = vectors[300]  # one vector has many copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(400, None), (401, [0.0] * 16), (402, [float("nan")] * 16), (420, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got: dict = {}
    for r in neighbours.search(table, table.vec_id % 20 == 0, window=window).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    exact = vectors.astype("f8")
    hits = 0
    for query in range(0, 400, 20):
        scores = (exact * exact[query]).sum(axis=1)
        best = [i for i in np.argsort(-scores, kind="stable").tolist() if i != query][:20]
        hits += len(set(best) & set(got[query]))
        assert window == 8 or got[query] == best
    assert hits >= (400 if window == 4096 else 200) and set(got) == set(range(0, 400, 20))


def test_small_windows_grow_with_the_table(spark):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(4000, 32))
    vectors[2000:] = vectors[0] + 0.03 * vectors[2000:]  # a dense group
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in neighbours.search(
        table, table.vec_id % 40 == 1, window=8).collect()}
    for queries in (range(1, 2000, 40), range(2001, 4000, 40)):
        best = {(q, int(i)) for q in queries for i in np.argsort(-(vectors @ vectors[q]))[1:21]}
        assert len(best & found) >= 0.9 * len(best)


def test_languages_of_held_out_texts(spark, sf_medium):
    docs = spark.read.parquet(f"{sf_medium}/documents.parquet")
    model = language.train(docs.where("doc_id % 2 = 0"), os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), texts_per_language=40)
    held = language.identify(docs.where("doc_id % 2 = 1"), model)
    assert held.where("lang <> lang_pred").count() <= 0.01 * held.count()
    none = spark.createDataFrame([(None,), ("",), ("12 ½ _!",)], "text string")
    assert {(r.lang_pred, r.score) for r in language.identify(none, model).collect()} == {("und", 0.0)}


def test_every_held_out_text_counts_for_the_least_fit(spark):
    model = language.Model(["aa", "bb"], [b" ", b"a", b"b", b"c"], np.array(
        [[0.25, 0.25], [0.5, 0.05], [0.05, 0.5], [0.2, 0.2]]))
    usual = spark.range(2500).selectExpr("concat('aaa ', id) AS text", "'aa' AS lang")
    # The worst text comes last in the order of hashes.
    worst = spark.range(20_000).selectExpr("concat('aca ', id) AS text", "'aa' AS lang").orderBy(
        F.desc(F.xxhash64("text"))).limit(1)
    held = usual.union(worst)
    fit = language.identify(worst, model).first().fit
    assert language.least_fits(held, model)["aa"] == pytest.approx(1.1 * fit, rel=0.01)


def test_texts_in_untaught_languages_are_dropped(spark, sf_medium):
    docs = spark.read.parquet(f"{sf_medium}/documents.parquet").where("lang IS NOT NULL AND text <> ''")
    docs = docs.withColumn("real", docs.lang).withColumn("lang", F.expr(
        "CASE WHEN lang <> 'fr' AND doc_id % 10 <> 0 THEN lang END"))
    kept = corpus_pipeline.known_language(spark, docs, "").cache()
    assert kept.where("real = 'fr'").count() <= 0.01 * docs.where("real = 'fr'").count()
    assert kept.where("real <> 'fr'").count() >= 0.99 * docs.where("real <> 'fr'").count()
    assert kept.where("real <> 'fr' AND NOT lang <=> real").count() <= 2


def test_texts_without_any_label_are_kept_if_they_have_letters(spark):
    docs = spark.createDataFrame([("one", None), ("12 !", None), (None, "en")], "text string, lang string")
    assert [r.text for r in corpus_pipeline.known_language(spark, docs, "").collect()] == ["one"]
    model = language.train(docs.limit(0), os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    assert {r.lang_pred for r in language.identify(docs, model).collect()} == {"und"}


def test_all_segmentations_are_summed():
    pieces = {b"a": 0, b"b": 1, b"ab": 2}
    chance = np.array([[0.5], [0.3], [0.2]])
    got = language.Lattice([b"abab", b"a"], pieces).word_probabilities(chance)[:, 0]
    assert got == pytest.approx([(0.5 * 0.3 + 0.2) ** 2, 0.5])


def test_word_probabilities_sum_to_one(spark):
    docs = spark.createDataFrame([("a b a c",), ("b a d",), (None,)], "text string")
    model = language_model.train(docs, vocabulary_size=3, frequent_words=4)
    # After the end of a text, any counted word or an unseen one, then nothing else.
    words = spark.createDataFrame([(w,) for w in ("a", "b", "c", "d", "new")], "text string")
    scored = {r.word: r for r in language_model.score(words.withColumn("word", words.text), model)
              .collect()}
    assert {w: r.n_known for w, r in scored.items()} == {"a": 2, "b": 2, "c": 2, "d": 2, "new": 1}
    assert np.allclose((10 ** model.table).sum(axis=1), 1)
    base = np.log10([4 / (10 + 5 + 1), 4 / (10 + 5 + 1)]).sum()
    assert scored["a"].base_score == pytest.approx(base)


def test_every_speaker_becomes_the_assistant_once(spark):
    # Made-up chat turns.
    turns = spark.createDataFrame(
        [(1, 0, "system", "Be kind."), (1, 2, "Ann", "Hi"), (1, 1, "Bo", None), (1, 70, "Bo", "Bye"),
         (2, 0, "system", "x"), (None, 0, None, "lost")],
        "conv_id int, turn int, role string, text string")
    rows = dialogues.rotate(turns).collect()
    assert {(r.conv_id, r.perspective, r.part.part) for r in rows} == {
        (1, "Ann", 0), (1, "Ann", 1), (1, "Bo", 0), (1, "Bo", 1), (None, "unknown", 0)}
    ann = next(r for r in rows if r.perspective == "Ann" and r.part.part == 0)
    assert ann.rendered == ("<|system|>\nBe kind.<|end|>\n<|user:Bo|>\n<|end|>\n"
                            "<|assistant|>\nHi<|end|>\n")
    assert [ann.rendered[m.start:m.end] for m in ann.masks] == ["Hi<|end|>\n"]


def test_turns_without_numbers_are_dealt_over_parts(spark):
    # Made-up chat turns.
    turns = spark.createDataFrame([(None, at, "Ann", "Hi") for at in (None, 3) for _ in range(1000)],
                                  "conv_id int, turn int, role string, text string")
    sizes = [r.n_turns for r in dialogues.rotate(turns).collect()]
    assert sum(sizes) == 2000 and max(sizes) < 200
