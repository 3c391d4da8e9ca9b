"""Token totals by source, language and tokenizer, kept up to date by signed changes.

The totals are never recounted.  Every batch of changes to the corpus is summed once to
signed rows (tokens and documents added or taken away per group), which become a
partition of the store; the totals are the sums over all partitions.  A batch is moved
into place in one step under its own id, so a batch that is sent again, or a job that is
started again after a stop, changes nothing.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.tokens import PieceEncoder
from tarmac.session import path_exists, publish

GROUPS = ["source", "lang", "tokenizer"]
_STORED = "source string, lang string, tokenizer string, documents long, tokens long"
_BATCH_ID = re.compile(r"[A-Za-z0-9_-]+")


def count_tokens(docs: DataFrame, vocabulary: str, tokenizer: str) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``tokenizer`` and ``n_tokens`` of each whole text."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = PieceEncoder(vocabulary)
        for frame in frames:
            ids = encoder.encode(frame["text"].fillna(""))
            yield frame[["doc_id", "source", "lang"]].assign(tokenizer=tokenizer, n_tokens=[len(x) for x in ids])

    return (docs.select("doc_id", "source", "lang", "text")
            .mapInPandas(count, "doc_id long, source string, lang string, tokenizer string, n_tokens long"))


def signed_changes(changes: DataFrame) -> DataFrame:
    """What each change adds to its group's documents and tokens.

    ``change`` is ``insert`` (adds ``n_tokens``), ``delete`` (takes ``n_tokens`` away) or
    ``revise`` (a document had ``old_n_tokens`` and now has ``n_tokens``).  A document that
    moves to another group is a delete and an insert.  Null counts are 0; any other kind
    of change fails the batch.
    """
    now = F.coalesce("n_tokens", F.lit(0))
    before = F.coalesce("old_n_tokens", F.lit(0)) if "old_n_tokens" in changes.columns else F.lit(0)
    kind = F.col("change")
    wrong = F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce(kind, F.lit("null"))))
    documents = F.when(kind == "insert", 1).when(kind == "delete", -1).when(kind == "revise", 0).otherwise(wrong.cast("int"))
    tokens = F.when(kind == "insert", now).when(kind == "delete", -now).otherwise(now - before)
    return changes.select(*GROUPS, documents.cast("long").alias("documents"), tokens.cast("long").alias("tokens"))


class TokenTotals:
    """A store of signed sums in a folder that all executors share."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def apply(self, batch_id: str, changes: DataFrame) -> bool:
        """Commit a batch once; False if a batch of this id was committed before.

        Null groups are groups.  An empty batch is committed too.
        """
        if not _BATCH_ID.fullmatch(batch_id):
            raise ValueError("a batch id is made of letters, digits, - and _")
        final = f"{self._folder}/batches/batch={batch_id}"
        if path_exists(self._spark, final):
            return False
        staged = f"{self._folder}/staged/{uuid.uuid4().hex}"
        sums = signed_changes(changes).groupBy(*GROUPS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        sums.coalesce(1).write.parquet(staged)
        return publish(self._spark, staged, final)

    def totals(self) -> DataFrame:
        """``documents`` and ``tokens`` of every group that still has documents."""
        path = f"{self._folder}/batches"
        if not path_exists(self._spark, path):
            return self._spark.createDataFrame([], _STORED)
        return (self._spark.read.schema(_STORED).parquet(path).groupBy(*GROUPS)
                .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                .where("documents != 0 or tokens != 0"))
