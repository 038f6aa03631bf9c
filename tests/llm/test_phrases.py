"""Phrases against counting everything in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from creditmart.llm import phrases
from creditmart.llm.tries import DoubleArray


def by_hand(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for text, lang in rows:
        small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", small):
            words = re.findall("[^ \t]+", piece)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        scored = []
        for phrase, a in frequent.items():
            longer = [b for q, b in frequent.items() if len(q) > len(phrase) and any(
                q[i:i + len(phrase)] == phrase for i in range(len(q)))]
            if any(100 * b >= 80 * a for b in longer):
                continue
            score, _, left, right = min((2000000 * a // (count[phrase[:k]] + count[phrase[k:]]), k,
                                         count[phrase[:k]], count[phrase[k:]]) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        total = sum(a for p, a in count.items() if len(p) == 1)
        found += [(lang, rank, text.decode(), -a, left, right, total, -score)
                  for rank, (score, a, text, left, right) in enumerate(sorted(scored)[:top], 1)]
    return found


def test_phrases_equal_counting_everything(spark, monkeypatch):
    """Made-up texts of few words, counted with several small tries."""
    monkeypatch.setattr(phrases, "TRIE_NODES", 40)
    rng = random.Random(6)
    parts = ["the", "The", "of", "état", "É", "漢字", "tin", "cup", "a\x00b", "x" * 5000, "New York City hall"]
    marks = [" ", " ", " ", "  ", "\t", ", ", ". ", "\n", "\x0b", "\x1f", "\xa0"]
    rows = [("".join(rng.choices(parts, k=1)[0] + rng.choice(marks) for _ in range(rng.randint(0, 40))),
             rng.choice(["en", "fr", None])) for _ in range(150)]
    rows += [(None, "en"), ("", None), ("the the the the the the", "de")] * 3 + rows[:20]
    docs = spark.createDataFrame([(*r, "mine", 1) for r in rows], "text string, lang string, word string, id int")
    found = phrases.collocations(docs, least=5, top=60).collect()
    assert sorted(map(tuple, found)) == sorted(by_hand(rows, 5, 60))
    assert len(found) == 100
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_trie_finds_exactly_its_nodes():
    rng = np.random.default_rng(2)
    nodes, paths = {(): 0}, [()]
    for _ in range(4000):
        path = (*paths[int(rng.integers(len(paths)) * rng.random())], int(rng.integers(700)) - 350)
        if path not in nodes and len(path) < 5:
            nodes[path] = len(nodes)
            paths.append(path)
    rows = np.array([(nodes[p[:-1]], p[-1], n) for p, n in nodes.items() if p])
    trie = DoubleArray(*rows.T)
    for path in paths[1:] + [(*p, 9) for p in paths] + [(*p, 5000) for p in paths[:50]]:
        states = np.zeros(1, np.int64)
        for symbol in path:
            _, states = trie.step(states, trie.codes(np.array([symbol]))) if len(states) else (0, states)
        assert (int(trie.ids[states[0]]) if len(states) else None) == nodes.get(path)
