"""Feature vectors as blocks of compact arrays, for fits that pass over the rows many times.

A prepared vector has a few numbers in its first slots, then thousands of slots for categories
of which a row sets one per column.  A block holds the numbers of its rows as a matrix and only
the places of the slots that are set, so a pass costs no more however many categories there are.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.session import rows_to_fit
from tarmac.spec import FLIGHTS

#: Tasks that add up the parts of a sum over blocks.
PIECES = 4
#: Arrow batches that make a block.
BATCHES = 6


class Block(NamedTuple):
    """``numbers``: one row per number and column per flight; ``places``: slots set to 1, padded with the width.

    ``part`` is the partition that the flights were dealt to.
    """

    part: int
    label: np.ndarray
    numbers: np.ndarray
    places: np.ndarray


def vector_places(vector: Column) -> Column:
    """The slots of an unwrapped vector's stored values."""
    return F.when(vector["type"] == 0, vector["indices"]).otherwise(F.sequence(F.lit(0), F.size(vector["values"]) - 1))


def block_arrays(batch: pa.RecordBatch, n_numbers: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Label, numbers and places, as in :class:`Block`, of rows of ``label, slots, values``."""
    label, slots, values = batch.columns
    row = np.repeat(np.arange(len(label)), slots.value_lengths().to_numpy(zero_copy_only=False))
    slots, values = slots.flatten().to_numpy(), values.flatten().to_numpy()
    low, high = slots < n_numbers, (slots >= n_numbers) & (values != 0)
    if (values[high] != 1).any():
        raise ValueError(f"slots from {n_numbers} on must be 0 or 1")
    numbers = np.zeros((n_numbers, len(label)))
    numbers[slots[low], row[low]] = values[low]
    narrow = numbers.astype(np.float32)
    n_set = np.bincount(row[high], minlength=len(label))
    places = np.full((n_set.max(initial=0), len(label)), width, np.int32)
    places[np.arange(high.sum()) - (np.cumsum(n_set) - n_set)[row[high]], row[high]] = slots[high]
    return label.to_numpy(), narrow if (narrow == numbers).all() else numbers, places


def feature_blocks(rows: DataFrame, width: int, features: str = FLIGHTS.features_col, label: str = FLIGHTS.label,
                   n_numbers: int = len(FLIGHTS.numeric_features), key: str = "flight_id") -> RDD:
    """The rows of a fit as :class:`Block`; the same rows give the same blocks however they were stored."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (batch.select(["label", "slots", "values"]) for batch in batches if batch.num_rows)
        while group := list(islice(batches, BATCHES)):
            arrays = block_arrays(pa.concat_batches(group), n_numbers, width)
            yield pa.RecordBatch.from_pydict({"block": pa.array([pickle.dumps(arrays)], pa.binary())})

    vector = F.unwrap_udt(F.col(features))
    terms = rows.select(key, F.col(label).cast("double").alias("label"), vector_places(vector).alias("slots"), vector["values"].alias("values"))
    packed = rows_to_fit(terms, key).mapInArrow(pack, "block binary").rdd
    return packed.mapPartitionsWithIndex(lambda part, found: (Block(part, *pickle.loads(r[0])) for r in found))


def sum_over(blocks: RDD, measure: Callable[[Block], np.ndarray]) -> np.ndarray:
    """The sum of ``measure``, a vector, over all blocks.

    It is added up per part and then over the parts in order, so it is the same however many
    cores there are.  A few tasks add up one piece of the vector each; the driver gets it once.
    """

    def partial(found: Iterable[Block]):
        for part, group in groupby(found, lambda b: b.part):
            total = reduce(np.add, map(measure, group))
            for k, piece in enumerate(np.array_split(total, PIECES)):
                yield k, (part, piece)

    def add(parts) -> np.ndarray:
        return np.sum([piece for _, piece in sorted(parts, key=lambda p: p[0])], axis=0)

    # A task costs a Python worker more than a small part does, so each core gets one.
    tasks = blocks.coalesce(min(blocks.getNumPartitions(), blocks.ctx.defaultParallelism))
    pieces = dict(tasks.mapPartitions(partial).groupByKey(PIECES).mapValues(add).collect())
    return np.concatenate([pieces[k] for k in sorted(pieces)])
