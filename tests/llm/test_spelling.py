"""Spelling variants against brute force over made-up words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from coedit.llm import spelling


def edits(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(texts: list[str | None]) -> set[tuple]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if edits(w, v)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    forms = {w: v for w, v in best.items() if words[v] >= 5 * words[w]}

    def root(w):
        return root(forms[w]) if w in forms else w

    return {(w, forms.get(w), root(w), n, len(near[w]), words.get(forms.get(w))) for w, n in words.items()}


def variants_of(rng: random.Random, word: str) -> str:
    at, letter = rng.randrange(len(word)), rng.choice("abcdeéà")
    return rng.choice([word[:at] + word[at + 1:], word[:at] + letter + word[at:],
                       word[:at] + letter + word[at + 1:]])


@pytest.mark.parametrize("cell", [20_000, 40])
def test_variants_equal_brute_force(spark, monkeypatch, cell):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell)
    monkeypatch.setattr(spelling, "LEAF_WORDS", 8)
    rng = random.Random(3)
    # Made-up words of few letters, many of them anagrams, with misspellings of misspellings.
    words = {"".join(rng.choice("abcdeé") for _ in range(rng.randint(5, 9))): 700 for _ in range(60)}
    for times in (130, 24, 5, 5):
        words |= {variants_of(rng, w): rng.choice((times, times - 1)) for w in list(words)}
    words |= {"".join(rng.sample("abcdef", 6)): 5 for _ in range(300)}
    tokens = [w.upper() if rng.random() < 0.1 and w.isascii() else w for w, n in words.items() for _ in range(n)]
    rng.shuffle(tokens)
    texts = [rng.choice((" ", "1", "ł", "_")).join(tokens[i:i + 500]) for i in range(0, len(tokens), 500)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = {tuple(r) for r in spelling.spelling_variants(docs).collect()}
    want = brute_force(texts)
    assert found == want
    assert sum(r[1] is not None and r[1] != r[2] for r in want) > 20


def test_odd_rows_and_empty_tables(spark, odd_docs, no_docs):
    again = odd_docs.unionByName(odd_docs).withColumnRenamed("kept", "word")
    assert spelling.spelling_variants(again).collect() == []
    found = spelling.spelling_variants(again, min_length=4, min_count=2).collect()
    assert {(r["word"], r["form"], r["n"], r["n_near"]) for r in found} == \
        {("word", None, 10000, 1), ("words", "word", 2, 1), ("lost", None, 2, 0),
         ("Ünïcödé", None, 2, 0)}
    assert spelling.spelling_variants(no_docs).count() == 0
