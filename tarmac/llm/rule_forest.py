"""Quality rules: an isolation forest on the statistics that rules are made of.

Each document gets counts (words, symbols, repeated lines and phrases, capitals, ...).
Fixed rules reject the plainly bad.  The rest is judged by how easily random splits set a
document's statistics apart from those of others: short paths through the trees mean an
odd document.  One forest splits on all statistics and finds odd combinations; one more for
each statistic finds a document that is odd in that alone, which the others would hide.  How
odd is too odd is set for each forest by all rows labelled good or bad.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import saved

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks")
_SCHEMA = ", ".join(f"{c} long" for c in STATISTICS)
_CAPITALS = re.compile(r"[A-ZÀ-ÖØ-Þ]+")


def _repeated_words(words: list[bytes]) -> int:
    """Words inside a window of three that occurs twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    hit = np.zeros(len(words) + 2, bool)
    at = np.flatnonzero([counts[w] > 1 for w in windows])
    hit[at] = hit[at + 1] = hit[at + 2] = True
    return int(hit.sum())


def _statistics(text: str) -> tuple[int, ...]:
    words = text.encode("utf-8", "surrogatepass").split()    # bytes are split at ASCII white space only
    lines = [x for x in text.split("\n") if x.strip(" \t\r\v\f")]
    return (len(words), len(text) - sum(map(text.count, " \t\n\r\v\f")), sum(map(text.count, "#*$%&|<>")),
            len(lines) - len(set(lines)), _repeated_words(words), len(lines),
            sum(map(len, _CAPITALS.findall(text))), sum(map(text.count, "!?.,;:")))


def text_statistics(texts: pd.Series) -> pd.DataFrame:
    """The counts of each whole text; a null text has none of anything."""
    return pd.DataFrame([_statistics(t) for t in texts.fillna("")], columns=list(STATISTICS), dtype="int64")


def features(frame: pd.DataFrame) -> np.ndarray:
    """Shares and lengths that don't depend on how long a document is, but for the first."""
    n = np.maximum(frame["n_words"].to_numpy(float), 1)
    chars = np.maximum(frame["word_chars"].to_numpy(float), 1)
    lines = np.maximum(frame["n_lines"].to_numpy(float), 1)
    return np.column_stack([np.log(n), chars / n, frame["n_symbols"] / n, frame["n_dup_lines"] / lines,
                            frame["n_repeat_words"] / n, frame["n_capitals"] / chars, frame["n_marks"] / n])


#: A threshold that no score reaches.
NEVER = 1001


class IsolationForest:
    """Random trees over a bounded sample, kept as flat arrays.

    Each tree sees few rows.  In larger ones, faults that many documents share would lie
    close together and look usual.
    """

    def __init__(self, sample: np.ndarray, trees: int = 200, rows: int = 32, seed: int = 5):
        random = np.random.default_rng(seed)
        rows = min(rows, len(sample))
        self._depth = int(np.ceil(np.log2(max(rows, 2))))
        self._usual = _path_length(rows)
        self._trees = [self._grow(sample[random.choice(len(sample), rows, replace=False)], random) for _ in range(trees)] if rows else []

    def _grow(self, sample: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, ...]:
        nodes = 2 ** (self._depth + 1)                       # children of i are 2 i and 2 i + 1
        axis, cut, length = np.zeros(nodes, int), np.full(nodes, np.inf), np.zeros(nodes)

        def split(at: int, part: np.ndarray, depth: int) -> None:
            low, high = (part.min(0), part.max(0)) if len(part) else (0, 0)
            wide = np.flatnonzero(np.asarray(high - low) > 0) if len(part) > 1 else []
            if depth == self._depth or not len(wide):
                below = np.arange(at << self._depth - depth, at + 1 << self._depth - depth)
                length[below] = depth + _path_length(len(part))
                return
            axis[at] = random.choice(wide)
            cut[at] = random.uniform(low[axis[at]], high[axis[at]])
            right = part[:, axis[at]] > cut[at]
            split(2 * at, part[~right], depth + 1)
            split(2 * at + 1, part[right], depth + 1)

        split(1, sample, 0)
        return axis, cut, length

    def score(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1; the shorter a row's paths, the higher."""
        total, each = np.zeros(len(rows)), np.arange(len(rows))
        for axis, cut, length in self._trees:
            at = np.ones(len(rows), int)
            for _ in range(self._depth):
                at = 2 * at + (rows[each, axis[at]] > cut[at])
            total += length[at]
        return 2 ** (-total / max(1, len(self._trees)) / max(self._usual, 1e-9))


def _path_length(n: int) -> float:
    """Mean depth at which a random tree over n rows sets one apart."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n


def score_threshold(labelled: pd.DataFrame, most_lost: float) -> int:
    """The score, in thousandths, from which a document is rejected.

    ``labelled`` has counts ``n`` by ``quality`` and ``score``.
    Takes the threshold that best parts good rows from bad ones among those that lose at
    most the given share of good rows; rejects nothing if a label has no rows.
    """
    good, bad = (np.bincount(x["score"], x["n"], 1002)[::-1].cumsum()[::-1]
                 for x in (labelled[labelled["quality"] == 1], labelled[labelled["quality"] == 0]))
    if not good[0] or not bad[0]:
        return NEVER
    gain = np.where(good / good[0] <= most_lost, bad / bad[0] - good / good[0], -1)
    return int(np.argmax(gain)) if gain.max() > 0 else NEVER


def fit_forests(sample: np.ndarray, seed: int = 5) -> list[tuple[list[int], IsolationForest]]:
    """The forest on all columns and one on each, with the columns that they read."""
    every = list(range(sample.shape[1]))
    return [(every, IsolationForest(sample, seed=seed))] + [([c], IsolationForest(sample[:, [c]], trees=50, seed=seed)) for c in every]


def _sample(rows: DataFrame, size: int) -> pd.DataFrame:
    """The rows of the ``size`` least hashes; only about twice as many are sorted."""
    hashed = F.xxhash64("doc_id", *STATISTICS)
    share = min(1.0, 2 * size / max(1, rows.count()))
    bound = min(int((share - 0.5) * 2 ** 64), 2 ** 63 - 1)
    return rows.where(hashed <= bound).orderBy(hashed, *STATISTICS).limit(size).select(*STATISTICS).toPandas()


def judge_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, most_lost: float = 0.01, seed: int = 5) -> DataFrame:
    """``doc_id``, the statistics, ``base_failed``, ``scores`` and ``kept`` of each document.

    The fixed rules reject fewer than 50 words, or more than half of the words in repeated
    phrases.  The forests are fitted on at most ``sample_rows`` documents that pass them.
    ``scores`` has a document's oddness in thousandths for each forest; one that reaches its
    threshold rejects.  Thresholds are set on all labelled rows (``labels``: ``doc_id``,
    ``quality`` 0 or 1; null labels don't count), and together lose at most the share
    ``most_lost`` of the good ones.  Without labels of both kinds only the fixed rules reject.

    Repeated rows are judged alike; a null text has no words and is rejected; an empty table
    gives an empty one.
    """
    measure = F.pandas_udf(text_statistics, _SCHEMA)
    counted = saved(docs.select("doc_id", measure("text").alias("s")).select("doc_id", "s.*"), "rule-statistics")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = counted.withColumn("base_failed", failed)
    forests = fit_forests(features(_sample(counted.where("not base_failed"), sample_rows)), seed)

    @F.pandas_udf("array<int>")
    def score(rows: pd.DataFrame) -> pd.Series:
        values = features(rows)
        return pd.Series(list(np.column_stack([forest.score(values[:, columns]) * 1000 for columns, forest in forests]).round().astype("int32")))

    scored = saved(counted.withColumn("scores", score(F.struct(*STATISTICS))), "rule-scores")
    labelled = (scored.where("not base_failed").join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id")
                .select("quality", F.posexplode("scores").alias("forest", "score"))
                .groupBy("forest", "quality", "score").agg(F.count("*").alias("n")).toPandas())
    thresholds = [score_threshold(labelled[labelled["forest"] == i], most_lost / len(forests)) for i in range(len(forests))]
    odd = F.exists(F.arrays_zip("scores", F.array(*map(F.lit, thresholds)).alias("most")), lambda s: s["scores"] >= s["most"])
    return scored.withColumn("kept", ~F.col("base_failed") & ~odd)
