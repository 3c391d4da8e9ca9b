"""Token ids in compressed, checksummed files.

A file is a Parquet table of segments.  A segment holds the ids of whole documents, one
after the other, cut into blocks of 2,048 ids.  Each block is coded by itself with an
arithmetic (range) coder and has a checksum, so damage stays in one block.

An id's probability mixes three predictions: order 2 (the id that last followed the same
two ids in this block), order 1 (the same for one id) and order 0 (how often ids occur in
the segment, stored with it).  How far orders 1 and 2 are trusted is learned while coding
and starts anew in each block.  The blocks of a segment are coded side by side, one id of
each at a time, as NumPy vectors.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.tokens import PieceEncoder

BLOCK = 2048
SEGMENT = BLOCK * 1024      # ids after which a segment is closed
SCHEMA = ("part int, segment int, n_ids long, doc_ids array<long>, lengths array<long>, ids binary, "
          "counts binary, blocks array<binary>, checksums array<long>")

_U = np.uint64
_SCALE, _RARE = 24, 22      # bits of all probabilities together, and of those of order 0
_TOP, _LOW = _U(56), _U(1 << 48)
_SLOTS, _TRUST = 2048, 8    # remembered contexts of a block, and levels of trust in one


class _Mixer:
    """The predictions for the next id of every block."""

    def __init__(self, blocks: int):
        self._row = np.arange(blocks)
        self._last = np.zeros((2, blocks), np.int64)
        self._guess = np.zeros((2, blocks * _SLOTS), np.int32)
        self._trust = np.zeros((2, blocks * _SLOTS), np.uint8)
        self._right = np.full((2, blocks * _TRUST), 1, np.int64)
        self._tries = np.full((2, blocks * _TRUST), 4, np.int64)

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids guessed by order 2 and by order 1, and their shares of 2 ** 24."""
        one, two = self._last
        mixed = np.stack([(one * 40503 + two * 30011 + 7) >> 3, one * 40503 >> 3]) % _SLOTS
        self._at = self._row * _SLOTS + mixed
        level = np.take_along_axis(self._trust, self._at, 1)
        self._level = self._row * _TRUST + level
        self._guessed = np.take_along_axis(self._guess, self._at, 1)
        right = np.take_along_axis(self._right, self._level, 1)
        tries = np.take_along_axis(self._tries, self._level, 1)
        share = (right << (_SCALE - 1)) // tries
        share[level == 0] = 0
        share[1] >>= 1
        return self._guessed[0], self._guessed[1], share[0], share[1]

    def learn(self, ids: np.ndarray) -> None:
        hit = self._guessed == ids
        for k in range(2):
            self._right[k][self._level[k]] += hit[k]
            self._tries[k][self._level[k]] += 1
            trust = self._trust[k][self._at[k]]
            self._guess[k][self._at[k]] = np.where(hit[k] | (trust > 1), self._guessed[k], ids)
            self._trust[k][self._at[k]] = np.where(hit[k], np.minimum(trust + 1, _TRUST - 1), np.maximum(trust >> 1, 1))
        self._last = np.stack([ids.astype(np.int64), self._last[0]])


def _shares(counts: np.ndarray) -> np.ndarray:
    """Limits of each id's share of 2 ** 22 at order 0; every id that occurs has one."""
    room = (1 << _RARE) - len(counts)
    edges = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
    return edges * room // max(1, edges[-1]) + np.arange(len(edges))


def _shift(low: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which coders have a settled leading byte, after narrowing those that ran out of width."""
    settled = (low ^ (low + width)) >> _TOP == 0
    tight = ~settled & (width < _LOW)
    if tight.any():
        width = np.where(tight, (~low + _U(1)) & (_LOW - _U(1)), width)
    return np.flatnonzero(settled | tight), width


def encode_blocks(ranks: np.ndarray, shares: np.ndarray) -> list[bytes]:
    """Code a (blocks, length) array of ranks in the segment's vocabulary."""
    blocks, length = ranks.shape
    mixer = _Mixer(blocks)
    low, width = np.zeros(blocks, _U), np.full(blocks, (1 << 64) - 1, _U)
    out, filled = np.zeros((blocks, 4 * length + 16), np.uint8), np.zeros(blocks, np.int64)
    for ids in np.ascontiguousarray(ranks.T):
        two, one, share2, share1 = mixer.predict()
        rest = (1 << _SCALE) - share2 - share1
        start = share2 + share1 + (shares[ids] * rest >> _RARE)
        end = share2 + share1 + (shares[ids + 1] * rest >> _RARE)
        by_one = (ids == one) & (share1 > 0)
        start, end = np.where(by_one, share2, start), np.where(by_one, share2 + share1, end)
        by_two = (ids == two) & (share2 > 0)
        start, end = np.where(by_two, 0, start), np.where(by_two, share2, end)
        unit = width >> _U(_SCALE)
        low, width = low + unit * start.astype(_U), unit * (end - start).astype(_U)
        while True:
            go, width = _shift(low, width)
            if not len(go):
                break
            out[go, filled[go]] = low[go] >> _TOP
            filled[go] += 1
            low[go] <<= _U(8)
            width[go] <<= _U(8)
        mixer.learn(ids)
    for _ in range(8):
        out[np.arange(blocks), filled] = low >> _TOP
        filled += 1
        low = low << _U(8)
    return [row[:n].tobytes() for row, n in zip(out, filled)]


def decode_blocks(coded: list[bytes], length: int, shares: np.ndarray) -> np.ndarray:
    """The inverse of :func:`encode_blocks`."""
    blocks = len(coded)
    mixer = _Mixer(blocks)
    data = np.zeros((blocks, max(map(len, coded)) + 8), np.uint8)
    for row, x in zip(data, coded):
        row[:len(x)] = np.frombuffer(x, np.uint8)
    low, width = np.zeros(blocks, _U), np.full(blocks, (1 << 64) - 1, _U)
    code = np.ascontiguousarray(data[:, :8]).view(">u8")[:, 0].astype(_U)
    read = np.full(blocks, 8)
    ranks = np.empty((length, blocks), np.int64)
    for t in range(length):
        two, one, share2, share1 = mixer.predict()
        unit = width >> _U(_SCALE)
        value = ((code - low) // unit).astype(np.int64)
        rest = (1 << _SCALE) - share2 - share1
        inner = np.maximum(value - share2 - share1, 0)
        ids = np.searchsorted(shares, (((inner + 1) << _RARE) - 1) // rest, "right") - 1
        start = share2 + share1 + (shares[ids] * rest >> _RARE)
        end = share2 + share1 + (shares[ids + 1] * rest >> _RARE)
        by_one, by_two = (value >= share2) & (value < share2 + share1), value < share2
        ids = np.where(by_two, two, np.where(by_one, one, ids))
        start = np.where(by_two, 0, np.where(by_one, share2, start))
        end = np.where(by_two, share2, np.where(by_one, share2 + share1, end))
        low, width = low + unit * start.astype(_U), unit * (end - start).astype(_U)
        while True:
            go, width = _shift(low, width)
            if not len(go):
                break
            code[go] = code[go] << _U(8) | data[go, read[go]]
            read[go] += 1
            low[go] <<= _U(8)
            width[go] <<= _U(8)
        mixer.learn(ids)
        ranks[t] = ids
    return ranks.T


def pack_segment(ids: np.ndarray) -> dict:
    """The coded columns of a segment's ids."""
    vocabulary, ranks, counts = np.unique(ids, return_inverse=True, return_counts=True)
    padded = np.zeros(-(-len(ids) // BLOCK) * BLOCK, np.int64)
    padded[:len(ids)] = ranks
    blocks = [ids[i:i + BLOCK].astype("<u4") for i in range(0, len(ids), BLOCK)]
    return {"ids": zlib.compress(vocabulary.astype("<u4").tobytes()), "counts": zlib.compress(counts.astype("<u4").tobytes()),
            "blocks": encode_blocks(padded.reshape(-1, BLOCK), _shares(counts)) if len(ids) else [],
            "checksums": [zlib.crc32(b.tobytes()) for b in blocks]}


def unpack_segment(row: dict) -> np.ndarray:
    """The ids of a segment; a block that doesn't match its checksum raises an error."""
    if not len(row["blocks"]):
        return np.zeros(0, "<u4")
    vocabulary, counts = (np.frombuffer(zlib.decompress(row[c]), "<u4") for c in ("ids", "counts"))
    ranks = decode_blocks(list(row["blocks"]), BLOCK, _shares(counts))
    ids = vocabulary[np.minimum(ranks, len(vocabulary) - 1)].reshape(-1)[:row["n_ids"]]
    for i, checksum in enumerate(row["checksums"]):
        if zlib.crc32(ids[i * BLOCK:(i + 1) * BLOCK].tobytes()) != checksum:
            raise ValueError(f"block {i} of segment {row['segment']} of part {row['part']} is damaged")
    return ids


def write_token_files(docs: DataFrame, vocabulary: str, path: str, end_id: int) -> None:
    """Encode whole texts, end each with ``end_id``, and write them in ascending doc_id order.

    A null text is empty; a null id comes first.  A segment is closed at about 2 million
    ids, so a task holds no more than that and its longest document.
    """

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = PieceEncoder(vocabulary), TaskContext.get().partitionId()
        doc_ids, texts, held, number = [], [], 0, 0

        def close() -> pd.DataFrame:
            ids = np.concatenate(texts)
            return pd.DataFrame([{"part": part, "segment": number, "n_ids": len(ids), "doc_ids": doc_ids,
                                  "lengths": [len(x) for x in texts], **pack_segment(ids)}])

        for frame in frames:
            for doc_id, ids in zip(frame["doc_id"], encoder.encode(frame["text"].fillna(""))):
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                texts.append(np.append(ids, np.uint32(end_id)))
                held += len(texts[-1])
                if held >= SEGMENT:
                    yield close()
                    doc_ids, texts, held, number = [], [], 0, number + 1
        if texts:
            yield close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(write, SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers.  Where documents start follows from
    the segments' lengths, a few numbers for millions of ids.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.to_dict("records"):
                ids = unpack_segment(row)
                ends = np.cumsum(row["lengths"], dtype=np.int64)
                starts = ends - row["lengths"]
                yield pd.DataFrame({"part": row["part"], "segment": row["segment"], "doc_id": pd.array(row["doc_ids"], "Int64"),
                                    "offset": starts, "n_tokens": row["lengths"],
                                    "ids": [ids[a:b].tobytes() for a, b in zip(starts, ends)]})

    stored = spark.read.schema(SCHEMA).parquet(path)
    before = Window.orderBy("part", "segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.select("part", "segment", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("_start"))
    docs = stored.mapInPandas(read, "part int, segment int, doc_id long, offset long, n_tokens long, ids binary")
    return docs.join(F.broadcast(starts), ["part", "segment"]).select(
        "doc_id", (F.col("_start") + F.col("offset")).alias("start"), "n_tokens", "ids")
