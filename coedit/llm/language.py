"""Language spans in mixed-language texts.

Each word gets a score per language from its character n-grams.  The ranges
of its script come first: only languages written in that script are
candidates.  Viterbi decoding then labels the words of a text, charging a
penalty for every switch, so that a stray foreign-looking word stays in its
surroundings while a quoted passage gets a span of its own.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coedit.llm.common import uniform
from coedit.llm.subwords import SPACE, TABLE_BITS, ngrams, text_chars

NGRAMS = (3, 4, 5)
TRAIN_ROWS = 300
TRAIN_CHARS = 20_000
SWITCH_PENALTY = 8.0
UNKNOWN = "und"

# First UTF-8 byte of the letters of a script: Latin, Greek, Cyrillic, Armenian and Hebrew,
# Arabic and its neighbours, scripts of South Asia, kana and Han, Hangul.
_SCRIPT_STARTS = ((0x41, 0x7A), (0xCD, 0xCF), (0xD0, 0xD4), (0xD5, 0xD7), (0xD8, 0xDF),
                  (0xE0, 0xE1), (0xE2, 0xE9), (0xEA, 0xED))
_SCRIPTS = np.zeros(256, np.int8)
for _number, (_first, _last) in enumerate(_SCRIPT_STARTS):
    _SCRIPTS[_first:_last + 1] = _number
_SCRIPTS[0xC3:0xCD] = 0
# Latin and Greek letters with several accents share a first byte with scripts of South Asia.
_ACCENTED = np.full(256, _SCRIPTS[0xE1])
_ACCENTED[0xB8:0xBC], _ACCENTED[0xBC:0xC0] = 0, 1

# Quotes, dashes, signs and pictures beyond ASCII belong to no script.  Accents that stand alone and
# joiners are part of words.
_SIGNS = re.compile("[\x80-\xA9\xAB-\xB4\xB6-\xB9\xBB-\xBF\xD7\xF7\u2000-\u200B\u200E-\u2BFF\u2E00-\u2E7F"
                    "\u3000-\u3004\u3007-\u3020\u3030\u3036-\u303F\uFE10-\uFE1F\uFE30-\uFE6F\uFF00-\uFF20"
                    "\uFF3B-\uFF40\uFF5B-\uFF65\uFFE0-\uFFFF\U0001F000-\U0001FAFF]+")


def _words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """N-gram slots, the word of each, and the script and text of every word."""
    chars, of_text = text_chars([t if t.isascii() else _SIGNS.sub(" ", t) for t in texts], digits=False)
    starts = np.flatnonzero((chars[1:] != SPACE) & (chars[:-1] == SPACE)) + 1
    if not len(starts):
        empty = np.zeros(0, np.int64)
        return empty, empty, empty, empty
    slots, at = ngrams(chars, NGRAMS)
    # An n-gram has no space inside, so its second byte lies in its word.
    word = np.searchsorted(starts, at + 1, "right") - 1
    scripts = _SCRIPTS[chars]
    mixed = np.flatnonzero(chars == 0xE1)
    scripts[mixed] = _ACCENTED[chars[mixed + 1]]
    return slots, word, np.maximum.reduceat(scripts, starts), of_text[starts]


@dataclass
class LanguageModel:
    """Log-likelihoods of n-grams and scripts for each language."""

    languages: list[str]
    table: np.ndarray
    scripts: np.ndarray

    def word_scores(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Score of every word by language, and the text of every word.

        A word is scored only for languages written in its script, or for all
        if none is.
        """
        slots, word, script, of_text = _words(texts)
        allowed = self.scripts.T[script]
        allowed |= ~allowed.any(axis=1, keepdims=True)
        scores = np.zeros(allowed.shape)
        for i, row in enumerate(self.table):
            mine, of = slots, word
            if not allowed[:, i].all():
                candidate = allowed[word, i]
                mine, of = slots[candidate], word[candidate]
            scores[:, i] = np.bincount(of, row[mine], len(of_text))
        return np.where(allowed, scores, scores.min(initial=0) - 100.0), of_text


def viterbi(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Best language of each word, for texts of ``lengths`` words that lie one after another.

    All texts advance together, a word at a time; the longest come first, so
    those that still have words are always the first few.
    """
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    steps = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(steps), "left")
    came_from = np.zeros(scores.shape, np.int16)
    own = np.arange(scores.shape[1], dtype=np.int16)
    best = np.zeros((len(lengths), scores.shape[1]))
    for t in range(steps):
        n = active[t]
        now = best[:n]
        top = now.argmax(axis=1)
        switched = now[np.arange(n), top][:, None] - penalty
        came_from[starts[:n] + t] = np.where(now >= switched, own, top[:, None])
        best[:n] = np.maximum(now, switched) + scores[starts[:n] + t]
    labels = np.zeros(len(scores), np.int16)
    state = best.argmax(axis=1)
    for t in range(steps - 1, -1, -1):
        n = active[t]
        at = starts[:n] + t
        labels[at] = state[:n]
        state[:n] = came_from[at, state[:n]]
    return labels


def fit_languages(labelled: DataFrame, text: str = "text", language: str = "lang",
                  key: str = "doc_id", rows_per_language: int = TRAIN_ROWS) -> LanguageModel:
    """Learns from up to ``rows_per_language`` texts of each language, chosen by hash.

    Rows without a language or with more than ``TRAIN_CHARS`` characters are
    left out.
    """
    place = uniform(F.lit(rows_per_language), F.col("key"))
    order = F.row_number().over(Window.partitionBy("language").orderBy("draw", "key"))
    usable = (labelled.where(F.col(language).isNotNull() & (F.length(text) <= TRAIN_CHARS))
            .select(F.col(language).cast("string").alias("language"), F.col(key).alias("key"),
                    F.col(text).alias("text"), place.alias("draw")))
    # Texts are thinned where they lie, so that little more than the sample is shuffled.  The
    # counts have one row per language, as the model has.
    counts = usable.groupBy("language").agg(F.count(F.lit(1)).alias("n"))
    margin = rows_per_language + 6 * rows_per_language ** 0.5 + 6
    rows = (usable.join(F.broadcast(counts), "language").where(F.col("draw") * F.col("n") < margin)
            .withColumn("place", order).where(F.col("place") <= rows_per_language)
            .groupBy("language").agg(F.collect_list("text").alias("texts"))
            .orderBy("language").collect())
    table = np.full((len(rows), 1 << TABLE_BITS), 0.1, np.float32)
    scripts = np.zeros((len(rows), len(_SCRIPT_STARTS)), bool)
    for i, row in enumerate(rows):
        slots, _, script, _ = _words(row["texts"])
        table[i] += np.bincount(slots, minlength=1 << TABLE_BITS)
        seen = np.bincount(script, minlength=scripts.shape[1])
        scripts[i] = seen > 0.01 * max(len(script), 1)
    table = np.log(table / table.sum(axis=1, keepdims=True))
    return LanguageModel([r["language"] for r in rows], table - (table.mean(axis=0) if rows else 0), scripts)


def label_spans(model: LanguageModel, texts: list[str],
                penalty: float = SWITCH_PENALTY) -> list[list[tuple[str, int, int]]]:
    """Per text, its spans ``(language, first word, words)``; none if it has no letter."""
    texts = [t if any(map(str.isalpha, t)) else "" for t in texts]
    if not model.languages or not texts:
        return [[] for _ in texts]
    scores, of_text = model.word_scores(texts)
    lengths = np.bincount(of_text, minlength=len(texts))
    labels = viterbi(scores, lengths, penalty)
    starts = np.cumsum(lengths) - lengths
    out: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    new = np.ones(len(labels), bool)
    new[1:] = (labels[1:] != labels[:-1]) | (of_text[1:] != of_text[:-1])
    first = np.flatnonzero(new)
    for at, end in zip(first.tolist(), [*first[1:].tolist(), len(labels)]):
        doc = int(of_text[at])
        out[doc].append((model.languages[labels[at]], at - int(starts[doc]), end - at))
    return out


def language_spans(model: LanguageModel, text: Column, slice_chars: int = 2_000_000) -> Column:
    """Array of ``(language, first_word, words)``; empty for null and texts without a letter."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.pandas_udf("array<struct<language:string,first_word:int,words:int>>")
    def spans(texts: pd.Series) -> pd.Series:
        out, part, chars = [], [], 0
        for t in texts:
            part.append(t if isinstance(t, str) else "")
            chars += len(part[-1])
            if chars >= slice_chars:
                out.extend(label_spans(shared.value, part))
                part, chars = [], 0
        out.extend(label_spans(shared.value, part))
        return pd.Series([[{"language": a, "first_word": b, "words": c} for a, b, c in found]
                          for found in out], dtype=object)

    return spans(text.cast("string"))


def main_language(spans: Column) -> Column:
    """``(share, language)``: the language with most words, ``und`` with share 0 if none."""
    total = F.aggregate(spans, F.lit(0), lambda n, s: n + s["words"])
    shares = F.transform(F.array_distinct(spans["language"]), lambda name: F.struct(
        (F.aggregate(F.filter(spans, lambda s: s["language"] == name), F.lit(0),
                     lambda n, s: n + s["words"]) / total).alias("share"),
        name.alias("language")))
    none = F.struct(F.lit(0.0).alias("share"), F.lit(UNKNOWN).alias("language"))
    return F.coalesce(F.array_max(shares), none)
