"""Toxicity by a classifier chain of linear models over the words of a text.

Categories are learned one after the other.  The model of a later category also sees how
likely the earlier ones are.  While training, these probabilities come from models that
haven't seen the row (out-of-fold), so later models learn to trust them no more than they
deserve on new texts.

A text is described by its distinct words and by how they begin, so inflected and compound
forms of a word count with it.  Both are hashed into a fixed number of features.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hashed features, and letters of a word's beginning.
_FEATURES, _BEGINNING = 1 << 18, 5
#: Steps of a fit after which all features are looked at again.
_LOOK = 10


def text_features(text: Column) -> Column:
    """The numbers of a text's features; none for null."""
    words = F.array_distinct(F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+"), lambda w: w != ""))
    begins = F.transform(F.filter(words, lambda w: F.length(w) >= _BEGINNING), lambda w: F.concat(F.substring(w, 1, _BEGINNING), F.lit("-")))
    return F.array_distinct(F.transform(F.concat(words, begins), lambda w: F.pmod(F.xxhash64(w), F.lit(_FEATURES)).cast("int")))


class LinearModel:
    """A sparse logistic regression on hashed features and the probabilities of earlier categories."""

    def __init__(self, found: list[np.ndarray], earlier: np.ndarray, labels: np.ndarray, steps: int = 200, penalty: float = 0.015):
        """Each weight has its own step size, from the slopes that it has met so far.

        The penalty on weights falls with the root of the number of rows, as chance does.
        It keeps most weights at 0, so most steps only move features whose slope exceeds it.
        """
        self._weights, self._dense = np.zeros(_FEATURES), np.zeros(earlier.shape[1] + 1)
        if not len(labels) or labels.min() == labels.max():
            self._dense[-1] = np.inf if len(labels) and labels[0] else -np.inf
            return
        owner, feature = _flat(found)
        used, count = np.unique(feature, return_counts=True)
        holders = owner[np.argsort(feature, kind="stable")]      # rows of each feature in turn
        weights, square, dense_square = np.zeros(len(used)), np.full(len(used), 1e-18), np.full(len(self._dense), 1e-18)
        self._dense[-1] = np.log(labels.mean() / (1 - labels.mean()))
        penalty, total = penalty / np.sqrt(len(labels)), np.zeros(len(labels))
        for step in range(steps):
            error = (_likely(total + self._dense[-1] + earlier @ self._dense[:-1]) - labels) / len(labels)
            dense_slope = np.append(error @ earlier, error.sum())
            if step % _LOOK == 0 and len(used):
                slope = np.add.reduceat(error[holders], np.cumsum(count) - count)
                if step == 0:
                    square += np.abs(slope).max() ** 2
                    dense_square += np.abs(slope).max() ** 2
                moving = (weights != 0) | (np.abs(slope) > penalty)
                rows, sizes = holders[np.repeat(moving, count)], count[moving]
            dense_square += dense_slope ** 2
            self._dense -= dense_slope / np.sqrt(dense_square)
            if len(used) and len(sizes):
                slope = np.add.reduceat(error[rows], np.cumsum(sizes) - sizes)
                square[moving] += slope ** 2
                rate = 1 / np.sqrt(square[moving])
                moved = weights[moving] - rate * slope
                weights[moving] = np.sign(moved) * np.maximum(np.abs(moved) - rate * penalty, 0)
                total = np.bincount(rows, np.repeat(weights[moving], sizes), minlength=len(labels))
        self._weights[used] = weights

    def predict(self, found: list[np.ndarray], earlier: np.ndarray) -> np.ndarray:
        owner, feature = _flat(found)
        words = np.bincount(owner, self._weights[feature], minlength=len(earlier))
        return _likely(self._dense[-1] + earlier @ self._dense[:-1] + words)


def _flat(found: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The row and the number of every feature."""
    return np.repeat(np.arange(len(found)), [len(f) for f in found]), np.concatenate([np.zeros(0, np.int32), *found])


def _likely(total: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-total))


class ToxicityChain:
    """A fitted chain; see :func:`fit_chain`."""

    def __init__(self, models: dict[str, LinearModel]):
        self._models = models

    def score(self, docs: DataFrame) -> DataFrame:
        """Add the probability of each category as ``p_<category>``.

        A null or empty text is scored by what the models say of no words.  Columns with
        these names are replaced.
        """
        names = [f"p_{c}" for c in self._models]
        models = docs.sparkSession.sparkContext.broadcast(list(self._models.values()))

        @F.pandas_udf(", ".join(f"`{n}` double" for n in names))
        def chain(found: pd.Series) -> pd.DataFrame:
            found, earlier = list(found), np.zeros((len(found), 0))
            for model in models.value:
                earlier = np.column_stack([earlier, model.predict(found, earlier)])
            return pd.DataFrame(earlier, columns=names)

        kept = docs.drop(*names)
        scored = kept.withColumn("_chain", chain(text_features(F.col("text"))))
        return scored.select(*[F.col(f"`{c}`") for c in kept.columns], "_chain.*")


def fit_chain(docs: DataFrame, labels: DataFrame, categories: list[str], train_rows: int = 10_000, folds: int = 3) -> ToxicityChain:
    """Train on at most ``train_rows`` labelled documents, chosen by a hash of the id.

    ``labels`` holds ``doc_id`` and a column of 0 and 1 per category; rows with a null label
    or id are left out.  Categories with one kind of label only have that as their constant
    probability, and those without any label 0.
    """
    known = labels.select("doc_id", *[F.col(c).cast("double").alias(c) for c in categories]).dropna()
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", *categories).limit(train_rows)
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", F.xxhash64("text").alias("_hash"), F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(folds)).alias("_fold"),
                    text_features(F.col("text")).alias("_found"), *categories)
            .orderBy("doc_id", "_hash", *categories).limit(train_rows).toArrow().to_pandas())
    found, fold = rows["_found"].tolist(), rows["_fold"].to_numpy()
    models, earlier = {}, np.zeros((len(rows), 0))
    for category in categories:
        wanted = rows[category].to_numpy(float)
        models[category] = LinearModel(found, earlier, wanted)
        if category == categories[-1]:
            break
        unseen = np.zeros(len(rows))
        for k in range(folds):
            inside, outside = np.flatnonzero(fold == k), np.flatnonzero(fold != k)
            model = LinearModel([found[i] for i in outside], earlier[outside], wanted[outside])
            unseen[inside] = model.predict([found[i] for i in inside], earlier[inside])
        earlier = np.column_stack([earlier, unseen])
    return ToxicityChain(models)
