"""Toxicity scores from a bag of subword embeddings.

Every word is the bag of its character n-grams, each with a vector of its
own, so a misspelt or inflected word shares most of its vectors with the word
it comes from.  The vectors of a whole text are averaged and go into a linear
softmax; vectors and softmax are trained together.

Once trained, the model is linear in the n-grams: each keeps one number, its
vector's part of the difference between the two classes.  Scoring is then a
table lookup and a mean per text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coedit.llm.common import hash_sample
from coedit.llm.subwords import TABLE_BITS, ngrams, text_chars

NGRAMS = (3, 4, 5, 6)
TRAIN_ROWS = 1500
TRAIN_CHARS = 20_000
# N-grams without a say that every mean takes in, so that a short text needs more than one hint.
NEUTRAL_NGRAMS = 500


def ngram_slots(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Table slots of all n-grams, and the number of the text that each is from."""
    chars, of_text = text_chars(texts)
    slots, starts = ngrams(chars, NGRAMS)
    return slots, of_text[starts]


@dataclass
class ToxicityModel:
    """One number per n-gram slot, and the score of a text without any."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str], slice_chars: int = 1_000_000) -> np.ndarray:
        """Probability of toxicity per text, 0 to 1."""
        out, at = [], 0
        while at < len(texts):
            end, chars = at, 0
            while end < len(texts) and (end == at or chars + len(texts[end]) <= slice_chars):
                chars += len(texts[end])
                end += 1
            slots, owner = ngram_slots(texts[at:end])
            total = np.bincount(owner, self.weights[slots], end - at)
            out.append(total / (np.bincount(owner, minlength=end - at) + NEUTRAL_NGRAMS))
            at = end
        logit = np.concatenate(out) + self.bias if out else np.empty(0)
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def train(texts: list[str], toxic: np.ndarray, share: float, size: int = 8, epochs: int = 12,
          batch: int = 64, rate: float = 0.2, min_texts: int = 5, seed: int = 3) -> ToxicityModel:
    """Fits n-gram vectors and softmax to labelled texts.

    ``share`` is the share of toxic texts among those to be scored; the bias
    is moved to it from the share in the training texts.
    """
    rng = np.random.default_rng(seed)
    slots = 1 << TABLE_BITS
    vectors = rng.normal(0, 0.1, (size, slots)).astype(np.float32)
    softmax = np.stack([-np.ones(size), np.ones(size)]).astype(np.float32)
    bias = np.zeros(2, np.float32)
    grams = []
    for text in texts:
        found, counts = np.unique(ngram_slots([text])[0], return_counts=True)
        grams.append((found, (counts / (counts.sum() + NEUTRAL_NGRAMS)).astype(np.float32)))
    # N-grams in hardly any text would be learnt by heart.
    texts_with = np.bincount(np.concatenate([g[0] for g in grams]), minlength=slots)
    common = texts_with >= min_texts
    grams = [(found[common[found]], shares[common[found]]) for found, shares in grams]
    moments = [np.zeros_like(p) for p in (vectors, softmax, bias)]
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            part = order[at:at + batch]
            found = np.concatenate([grams[i][0] for i in part])
            shares = np.concatenate([grams[i][1] for i in part])
            owner = np.repeat(np.arange(len(part)), [len(grams[i][0]) for i in part])
            mean = np.stack([np.bincount(owner, v[found] * shares, len(part)) for v in vectors], 1)
            logits = mean @ softmax.T + bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True)
            error[np.arange(len(part)), toxic[part]] -= 1
            back = (error @ softmax).astype(np.float32)
            steps = (np.stack([np.bincount(found, back[owner, d] * shares, slots)
                               for d in range(size)]), error.T @ mean, error.sum(axis=0))
            for value, moment, step in zip((vectors, softmax, bias), moments, steps):
                moment += np.square(step)
                value -= rate * step / (np.sqrt(moment) + 1e-8)
    own = toxic.mean()
    shift = np.log(share / (1 - share)) - np.log(own / (1 - own))
    return ToxicityModel((softmax[1] - softmax[0]) @ vectors * common, float(bias[1] - bias[0] + shift))


def fit_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic",
                 key: str = "doc_id", rows_per_class: int = TRAIN_ROWS) -> ToxicityModel:
    """Trains on up to ``rows_per_class`` texts of each class, chosen by hash.

    Only labels 0 and 1 and texts of at most ``TRAIN_CHARS`` characters count.
    Without both classes every text scores the share of toxic labels.
    """
    rows = labelled.where(F.col(label).isin(0, 1) & (F.length(text) <= TRAIN_CHARS)).select(
        F.col(key).alias("key"), F.col(text).alias("text"), F.col(label).cast("int").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return ToxicityModel(np.zeros(1 << TABLE_BITS, np.float32), 30.0 if 1 in counts else -30.0)
    sample = [r for c in (0, 1) for r in
              hash_sample(rows.where(F.col("toxic") == c), rows_per_class, "key").collect()]
    return train([r["text"] for r in sample], np.array([r["toxic"] for r in sample]),
                 counts[1] / (counts[0] + counts[1]))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Score of a text, 0 to 1; a null or empty text scores as one without any n-gram."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores([t if isinstance(t, str) else "" for t in texts]))

    return score(text.cast("string"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text",
               threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, in the columns of ``docs``."""
    return docs.where(toxicity_score(model, F.col(text)) < threshold)
