"""Spelling variants: groups words that differ by one letter under the most common form.

Words are points in the space of letter counts.  One inserted, deleted or
replaced letter moves a word by two at most there (sum of differences), and
changes its length by one at most, so only words of two neighbouring lengths
meet.  For every length a k-d tree, whose upper part is fitted on a sample,
cuts the space into cells of some ``CELL_WORDS`` words.  A word lies in one
cell and is looked up in each cell whose box it can reach; there the lower
part of the tree prunes by the boxes of the words it holds.  The order of the
letters decides about the pairs that remain.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coedit.llm.common import hash_sample, in_slices
from coedit.sources.tables import cut_lineage

CELL_WORDS = 20_000
# Words that the upper part of the trees is fitted on.
SAMPLE_WORDS = 100_000
LEAF_WORDS = 64
# Words that a task has counted before it sends them on.
HELD_WORDS = 200_000
# Letters of Latin-1 by byte; A to Z are read as a to z and all else separates words.
LETTERS = bytes(b if chr(b) in "abcdefghijklmnopqrstuvwxyz" or b >= 0xC0 else
                b + 32 if 65 <= b <= 90 else 32 for b in range(256))
# The coordinate of each letter: a to z have their own, the accented ones share six.
DIMENSIONS = 32
COORDINATE = np.array([b - 97 if 97 <= b <= 122 else 26 + b % 6 for b in range(256)])


def text_words(text: str) -> list[bytes]:
    """Maximal runs of the letters A-Z, a-z and U+00C0 to U+00FF, in Latin-1."""
    return text.encode("latin-1", "replace").translate(LETTERS).split()


def word_counts(docs: DataFrame, text: str = "text", min_length: int = 6,
                min_count: int = 5) -> DataFrame:
    """``(word, n)``: the words of at least ``min_length`` letters and ``min_count`` occurrences."""

    def rows(counts: Counter) -> pd.DataFrame:
        return pd.DataFrame({"word": [w.decode("latin-1") for w in counts], "n": list(counts.values())})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter = Counter()
        for batch in batches:
            for value in batch["text"]:
                if isinstance(value, str):
                    held.update(w for w in text_words(value) if len(w) >= min_length)
                if len(held) > HELD_WORDS:
                    yield rows(held)
                    held = Counter()
        if held:
            yield rows(held)

    return (docs.select(F.col(text).cast("string").alias("text")).mapInPandas(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def letters_of(words: list[str]) -> np.ndarray:
    """One row of Latin-1 bytes for each of some words of equal length."""
    data = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    return data.reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    counts = np.zeros((len(letters), DIMENSIONS), np.int16)
    rows = np.arange(len(letters))
    for column in letters.T:
        counts[rows, COORDINATE[column]] += 1
    return counts


def _halves(counts: np.ndarray) -> tuple[int, int] | None:
    """The coordinate and value that cut some points most evenly; None if they are all alike."""
    middle = np.median(counts, axis=0).astype(np.int16)
    best = None
    for shift in (0, 1):
        below = (counts <= middle - shift).sum(axis=0)
        smaller = np.minimum(below, len(counts) - below)
        at = int(smaller.argmax())
        if smaller[at] and (best is None or smaller[at] > best[0]):
            best = int(smaller[at]), at, int(middle[at] - shift)
    return best and best[1:]


class CellTree:
    """The upper part of a k-d tree; its leaves are numbered cells that cover the whole space."""

    def __init__(self, counts: np.ndarray, cell_points: float):
        self.cells = 0
        self.root = self._grow(counts, cell_points)

    def _grow(self, counts: np.ndarray, cell_points: float):
        cut = _halves(counts) if len(counts) > cell_points else None
        if cut is None:
            self.cells += 1
            return self.cells - 1
        low = counts[:, cut[0]] <= cut[1]
        return *cut, self._grow(counts[low], cell_points), self._grow(counts[~low], cell_points)

    def reached(self, counts: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """``(row, cell)`` of every cell whose box lies within ``radius`` of a point."""
        found = []
        stack = [(self.root, np.arange(len(counts)), np.zeros((len(counts), DIMENSIONS), np.int16))]
        while stack:
            node, rows, away = stack.pop()
            if not isinstance(node, tuple):
                found.append((rows, np.full(len(rows), node)))
                continue
            at, cut, low, high = node
            value = counts[rows, at]
            for child, gap in ((low, value - cut), (high, cut + 1 - value)):
                # How far the box is on each axis; a cut can only move it further off.
                gaps = away.copy()
                gaps[:, at] = np.maximum(gaps[:, at], gap)
                near = gaps.sum(axis=1) <= radius
                if near.any():
                    stack.append((child, rows[near], gaps[near]))
        return tuple(np.concatenate([f[i] for f in found]) for i in (0, 1))


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each word of ``a`` becomes that of ``b`` by one replaced or inserted letter."""
    size = a.shape[1]
    if b.shape[1] == size:
        return (a != b).sum(axis=1) == 1
    from_start = np.cumprod(a == b[:, :size], axis=1).sum(axis=1)
    from_end = np.cumprod((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return from_start + from_end >= size


def _unary(counts: np.ndarray) -> np.ndarray:
    """Two bits for each coordinate: at least one, at least two.  They differ no more than counts do."""
    bits = np.concatenate([counts >= 1, counts >= 2], axis=1)
    return np.packbits(bits, axis=1).view(np.uint64).ravel()


class WordTree:
    """A k-d tree over the letter counts of words of one length."""

    def __init__(self, letters: np.ndarray):
        self.letters, counts = letters, letter_counts(letters)
        self.bits = _unary(counts)
        self.nodes = self._grow(counts, np.arange(len(letters)))

    def _grow(self, counts: np.ndarray, rows: np.ndarray) -> tuple:
        own = counts[rows]
        box = own.min(axis=0), own.max(axis=0)
        cut = _halves(own) if len(rows) > LEAF_WORDS else None
        if cut is None:
            return *box, rows, None
        low = own[:, cut[0]] <= cut[1]
        return *box, self._grow(counts, rows[low]), self._grow(counts, rows[~low])

    def near(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(asked, word)``: which of some words are one edit from which of the tree's.

        They are as long as the tree's words or one letter shorter.
        """
        counts = letter_counts(letters)
        bits, radius = _unary(counts), 2 - (self.letters.shape[1] - letters.shape[1])
        asked, words = [np.array([], int)], [np.array([], int)]
        stack = [(self.nodes, np.arange(len(letters)))]
        while stack:
            (low, high, first, second), rows = stack.pop()
            own = counts[rows]
            outside = np.maximum(low - own, 0).sum(axis=1) + np.maximum(own - high, 0).sum(axis=1)
            rows = rows[outside <= radius]
            if not len(rows):
                continue
            if second is not None:
                stack += [(first, rows), (second, rows)]
                continue
            # Words that are all alike in their letters stay together, however many they are.
            for a, b in in_slices(len(first), 4096):
                for c, d in in_slices(len(rows), 1024):
                    alike = np.bitwise_count(bits[rows[c:d], None] ^ self.bits[first[a:b]]) <= radius
                    i, j = np.nonzero(alike)
                    i, j = rows[c:d][i], first[a:b][j]
                    good = one_edit_apart(letters[i], self.letters[j])
                    asked.append(i[good])
                    words.append(j[good])
        return np.concatenate(asked), np.concatenate(words)


def _cell_trees(words: DataFrame) -> dict[int, CellTree]:
    """A tree for every length of which there are more words than a cell takes."""
    # One row for each length of a word.
    sizes = dict(words.groupBy("length").count().where(F.col("count") > CELL_WORDS).collect())
    if not sizes:
        return {}
    crowded = words.where(F.col("length").isin(list(sizes)))
    sample = hash_sample(crowded, SAMPLE_WORDS, "word").toPandas()
    return {length: CellTree(letter_counts(letters_of(part["word"].tolist())),
                             len(part) * CELL_WORDS / sizes[length])
            for length, part in sample.groupby("length")}


def _placed(words: DataFrame) -> DataFrame:
    """``(length, cell, asks, word, n)``: each word in its own cell and where it is looked up."""
    trees = _cell_trees(words)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, part in batch.groupby("length"):
                names, n = part["word"].to_numpy(object), part["n"].to_numpy()
                counts = letter_counts(letters_of(names.tolist()))
                # Its own cell; words of the same length; words that are one letter longer.
                for asks, size, radius in ((False, length, 0), (True, length, 2), (True, length + 1, 1)):
                    rows, cells = (trees[size].reached(counts, radius) if size in trees
                                   else (np.arange(len(names)), 0))
                    yield pd.DataFrame({"length": size, "cell": cells, "asks": asks,
                                        "word": names[rows], "n": n[rows]})

    return words.mapInPandas(place, "length int, cell int, asks boolean, word string, n long")


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, n_near)``: all pairs of words that differ by one letter, both ways round.

    ``words`` has distinct words ``word`` with their numbers ``n``.
    """
    placed = cut_lineage(_placed(words.withColumn("length", F.length("word"))), "placed-words")
    # A cell whose words are all alike in their letters cannot be cut, so its words are dealt into
    # parts, each of which is searched for all that ask.
    parts = (placed.where("not asks").groupBy("length", "cell").agg(F.count(F.lit(1)).alias("held"))
             .select("length", "cell", F.ceil(F.col("held") / (2 * CELL_WORDS)).cast("int").alias("parts")))
    spread = placed.join(parts, ["length", "cell"]).withColumn("part", F.explode(F.when(
        F.col("asks"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(
            F.array(F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")))))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, held, tree = None, [], None
        for batch in batches:
            for (*cell, asks), part in batch.groupby(["length", "cell", "part", "asks"]):
                if cell != place:
                    place, held, tree = cell, [], None
                words, n = part["word"].to_numpy(object), part["n"].to_numpy()
                if not asks:
                    held.append((words, n))
                    continue
                if tree is None:
                    own, own_n = (np.concatenate([h[i] for h in held]) for i in (0, 1))
                    tree = WordTree(letters_of(own.tolist()))
                sizes = np.array([len(w) for w in words])
                for size in np.unique(sizes).tolist():
                    some = np.flatnonzero(sizes == size)
                    asked, found = tree.near(letters_of(words[some].tolist()))
                    a, b = (words[some[asked]], n[some[asked]]), (own[found], own_n[found])
                    for (word, _), (near, n_near) in ((a, b), (b, a)) if size < cell[0] else ((a, b),):
                        yield pd.DataFrame({"word": word, "near": near, "n_near": n_near})

    order = ["length", "cell", "part"]
    return (spread.repartition(*order).sortWithinPartitions(*order, "asks")
            .select("length", "cell", "part", "asks", "word", "n")
            .mapInPandas(search, "word string, near string, n_near long"))


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where each word ends up if its forms are followed to the last.

    Every turn doubles the steps taken, and a form is several times as common
    as its word, so a few turns do.
    """
    state = cut_lineage(forms.select("word", F.coalesce("form", "word").alias("root")), "roots")
    while True:
        onward = state.where("word <> root").select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = state.join(onward, "root", "left")
        if not moved.where("next is not null").limit(1).count():
            return state
        state = cut_lineage(moved.select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(docs: DataFrame, text: str = "text", min_length: int = 6, min_count: int = 5,
                      ratio: int = 5) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` of every common word of the texts.

    ``form`` is the most common of the ``n_near`` words that differ by one
    letter (the first in code-point order, if several are), if it occurs at
    least ``ratio`` times as often; otherwise it is null.  ``root`` is the last
    form of forms, the word itself if it has none.  Null and empty texts have no
    words, and repeated rows count each time.
    """
    words = cut_lineage(word_counts(docs, text, min_length, min_count), "words")
    best = F.min(F.struct(-F.col("n_near"), "near"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    enough = -F.col("best.col1") >= ratio * F.col("n")
    forms = cut_lineage(words.join(near, "word", "left").select(
        "word", F.when(enough, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(enough, -F.col("best.col1")).alias("form_n")), "forms")
    return forms.join(_roots(forms), "word").select("word", "form", "root", "n", "n_near", "form_n")
