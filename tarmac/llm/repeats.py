"""Removing text that an earlier document already has, found by merging suffix orders.

A passage of ``length`` bytes is repeated if it starts in a document with a smaller id too.

Equal passages share their least hash of short byte strings, their seed.  Documents are cut
into segments of passages with one seed, and only seeds that several documents have are
followed up.  A seed with very many different segments, such as one in a common line, is
divided by the least hashes of longer byte strings, up to whole passages, until its groups
are small.  All segments of a group meet in one task, in which two shards of them are each
turned into a Burrows-Wheeler transform.  The transforms are merged by refining how their
rows interleave: every step sorts the rows by two more leading bytes, reading only the
transforms, never the suffixes again.  Rows that stay together for the whole length have a
common prefix that long; the least document id among them is where the passage starts first.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import attach, hash_filter, in_filter, keeps_columns, saved, text_hash

_GRAM = 24                  # bytes of a seed
_CHUNK = 2_000_000          # bytes of text or segments handled at once
_COMPARED = 100_000         # bytes of segments compared at once, unless one seed has more; they fit the processor's cache
_GROUP = 2_000_000          # bytes of different segments that may share a seed
_END = 0xFF                 # ends a segment; no UTF-8 text holds it
_NOBODY = np.iinfo(np.int64).max


def _seeds(data: np.ndarray, length: int, gram: int) -> np.ndarray:
    """The least hash of strings of ``gram`` bytes in each passage of ``length`` bytes."""
    hashed, width = data.astype(np.uint64), 1
    factor = np.uint64(0x9E3779B97F4A7C15)
    while 2 * width <= gram:
        hashed = hashed[:-width] * factor + hashed[width:]
        factor, width = np.multiply(factor, factor), 2 * width
    if width < gram:
        hashed = hashed[:width - gram] * factor + hashed[gram - width:]
    hashed ^= hashed >> np.uint64(31)
    hashed *= np.uint64(0xD6E8FEB86659FD93)
    hashed ^= hashed >> np.uint64(29)
    least, width, wanted = hashed, 1, length - gram + 1
    while 2 * width <= wanted:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    rest = wanted - width
    return np.minimum(least[:-rest], least[rest:]) if rest else least


def text_segments(texts: list[bytes], length: int, gram: int = _GRAM) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of passages with one seed: each run's text, start, passages and seed.

    If seeds are as long as passages, every passage is a run.
    """
    data = b"".join(texts)
    if len(data) < length:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes) - sizes
    with np.errstate(over="ignore"):
        seeds = _seeds(np.frombuffer(data, np.uint8), length, gram)
    owner = np.repeat(np.arange(len(texts)), sizes)[:len(seeds)]
    inside = np.arange(len(seeds)) + length <= (begins + sizes)[owner]
    fresh = np.ones(len(seeds), bool)
    if gram < length:
        fresh[1:] = (seeds[1:] != seeds[:-1]) | (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1])
    start = np.flatnonzero(fresh)
    count = np.diff(np.append(start, len(seeds)))
    kept = inside[start]
    start, count = start[kept], count[kept]
    return owner[start], start - begins[owner[start]], count, seeds[start].view(np.int64)


def _cut_out(texts: list[bytes], runs: Sequence[np.ndarray], length: int) -> list[bytes]:
    """The bytes that the passages of each run cover."""
    return [texts[o][s:s + n + length - 1] for o, s, n in zip(*(r.tolist() for r in runs[:3]))]


def _divided(texts: list[bytes], runs: Sequence[np.ndarray], length: int, large: list[tuple[int, np.ndarray]]) -> Sequence[np.ndarray]:
    """The runs, those with large seeds cut by longer ones.

    ``large`` holds, step by step, the length of the new seeds and the seeds they replace.
    """
    again = np.isin(runs[3], large[0][1]) if large else np.zeros(0, bool)
    if not again.any():
        return runs
    hot = [r[again] for r in runs]
    parts = _cut_out(texts, hot, length)
    of, at, count, seed = _divided(parts, text_segments(parts, length, large[0][0]), length, large[1:])
    return [np.concatenate([r[~again], new]) for r, new in zip(runs, (hot[0][of], hot[1][of] + at, count, seed))]


def _chunks(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Rows of about a chunk of text each."""
    size = frame["text"].str.len().fillna(0).cumsum()
    for _, part in frame.groupby((size // _CHUNK).astype(int), sort=False):
        yield part


def _encoded(texts: pd.Series) -> list[bytes]:
    return [t.encode("utf-8", "surrogatepass") for t in texts.fillna("")]


def shared_seeds(docs: DataFrame, length: int) -> np.ndarray:
    """A filter of the seeds that more than one document has."""

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in itertools.chain.from_iterable(map(_chunks, frames)):
            owner, _, _, seed = text_segments(_encoded(part["text"]), length)
            order = np.lexsort((seed, owner))
            owner, seed = owner[order], seed[order]
            first = np.ones(len(seed), bool)
            first[1:] = (seed[1:] != seed[:-1]) | (owner[1:] != owner[:-1])
            yield pd.DataFrame({"seed": seed[first]})

    shared = docs.select("text").mapInPandas(find, "seed long").groupBy("seed").count().where("count > 1")
    return hash_filter(shared, "seed")


def _followed(docs: DataFrame, length: int, bits, large=None) -> DataFrame:
    """Segments with shared seeds: their text, or where they lie once ``large`` seeds are divided."""

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in itertools.chain.from_iterable(map(_chunks, frames)):
            texts = _encoded(part["text"])
            runs = text_segments(texts, length)
            kept = in_filter(bits.value, runs[3])
            runs = _divided(texts, [r[kept] for r in runs], length, large.value if large else [])
            segments = _cut_out(texts, runs, length)
            ids = part["doc_id"].astype("Int64").to_numpy(np.int64, na_value=_NOBODY)
            found = {"doc_id": ids[runs[0]]}
            if large is None:
                yield pd.DataFrame({**found, "seed": runs[3], "segment": pd.Series(segments, dtype=object)})
            else:
                name = np.array([xxhash.xxh3_64_intdigest(t) for t in segments], np.uint64).view(np.int64)
                yield pd.DataFrame({**found, "hash": part["hash"].to_numpy()[runs[0]], "name": name, "start": runs[1]})

    columns = "seed long, segment binary" if large is None else "hash long, name long, start long"
    return docs.select("doc_id", "text", text_hash(F.col("text")).alias("hash")).mapInPandas(find, f"doc_id long, {columns}")


def _different(segments: DataFrame) -> DataFrame:
    """Each segment once, with the least document that has it."""
    return saved(segments.groupBy("seed", "segment").agg(F.min("doc_id").alias("doc_id")), "segments", "zstd")


def grouped_segments(docs: DataFrame, length: int, bits) -> tuple[DataFrame, list[tuple[int, np.ndarray]]]:
    """The different segments, few enough to a seed for one task, and the seeds divided for that.

    Equal passages share the least hash of their strings of any length, so they stay
    together.  Seeds as long as a passage have one segment each, so this always ends.
    """
    segments, gram = _different(_followed(docs, length, bits)), _GRAM
    small, large = [], []
    while gram < length:
        sizes = segments.groupBy("seed").agg(F.sum(F.octet_length("segment")).alias("size"), F.count("*").alias("n"))
        hot = saved(sizes.where(f"size > {_GROUP} and n > 1").select("seed"), "large-seeds")
        seeds = np.array([r.seed for r in hot.collect()], np.int64)
        if not len(seeds):
            break
        gram = length - (length - gram) // 4
        large.append((gram, seeds))

        def cut(frames: Iterator[pd.DataFrame], gram: int = gram) -> Iterator[pd.DataFrame]:
            for frame in frames:
                texts = frame["segment"].tolist()
                runs = text_segments(texts, length, gram)
                yield pd.DataFrame({"doc_id": frame["doc_id"].to_numpy()[runs[0]], "seed": runs[3],
                                    "segment": pd.Series(_cut_out(texts, runs, length), dtype=object)})

        small.append(segments.join(hot, "seed", "left_anti"))
        segments = _different(segments.join(hot, "seed", "left_semi").mapInPandas(cut, "doc_id long, seed long, segment binary"))
    return functools.reduce(DataFrame.unionByName, small, segments), large


def transform(segments: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """A shard's Burrows-Wheeler transform, two bytes a row, and the place of each row's suffix.

    Rows are sorted by their first ``length`` bytes.
    """
    data = np.frombuffer(bytes([_END]).join(segments) + bytes([_END]), np.uint8)
    sizes = np.array([len(s) + 1 for s in segments])
    before = np.arange(-1, len(data) - 1, dtype=np.int32)    # narrow numbers, as sorting mostly waits for memory
    before[np.cumsum(sizes) - sizes] = np.cumsum(sizes) - 1
    two_before = before.take(before)
    pair = data.take(two_before).astype(np.uint16) << 8 | data.take(before)
    rows = np.arange(len(data), dtype=np.int32)
    for _ in range(-(-length // 2)):
        rows = two_before.take(rows.take(np.argsort(pair.take(rows), kind="stable")))
    return pair.take(rows), rows


def merge(left: np.ndarray, right: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave two transforms: whether each merged row is from the right one, and a number
    that rows share if their first ``length`` bytes (an even number) are equal."""
    from_right = np.repeat([False, True], [len(left), len(right)])
    block = np.zeros(len(from_right), np.int32)
    symbols = np.empty(len(from_right), np.uint16)
    for _ in range(length // 2):
        symbols[~from_right], symbols[from_right] = left, right
        order = np.argsort(symbols, kind="stable")
        from_right, block, sorted_symbols = from_right.take(order), block.take(order), symbols.take(order)
        fresh = np.zeros(len(order), bool)
        fresh[1:] = (sorted_symbols[1:] != sorted_symbols[:-1]) | (block[1:] != block[:-1])
        block = np.cumsum(fresh, dtype=np.int32)
    return from_right, block


def first_documents(segments: list[bytes], docs: np.ndarray, length: int) -> list[np.ndarray]:
    """For each passage of each segment, the least document that holds it."""
    half = len(segments) // 2
    shards = [segments[:half], segments[half:]]
    (left, left_rows), (right, right_rows) = (transform(s, length) for s in shards)
    from_right, block = merge(left, right, length)
    place = np.empty(len(block), np.int64)
    place[~from_right], place[from_right] = left_rows, right_rows + len(left)
    sizes = np.array([len(s) + 1 for s in segments])
    owner = np.repeat(docs, sizes)[place]
    least = np.minimum.reduceat(owner, np.flatnonzero(np.diff(block, prepend=-1)))
    first = np.empty(len(block), np.int64)
    first[place] = least[block]
    ends = np.cumsum(sizes)
    return [first[e - n:e - length] for e, n in zip(ends, sizes)]


def _name(segment: bytes) -> np.int64:
    return np.uint64(xxhash.xxh3_64_intdigest(segment)).view(np.int64)


_FIRST = "name long, begin long, end long, first long"


def _first_passages(segments: DataFrame, length: int) -> DataFrame:
    """For the runs of passages of each segment, by its ``name``, the first document that has them.

    Only segments that share their seed with a different one are shuffled and compared.  The
    first document of any other is the one found with it.
    """
    spark = segments.sparkSession
    several = segments.groupBy("seed").count().where("count > 1")
    bits = spark.sparkContext.broadcast(hash_filter(several, "seed"))

    @F.pandas_udf("boolean")
    def is_compared(seed: pd.Series) -> pd.Series:
        return pd.Series(in_filter(bits.value, seed.to_numpy()))

    def alone(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rest = frame[~in_filter(bits.value, frame["seed"].to_numpy())]
            yield pd.DataFrame({"name": np.array([_name(t) for t in rest["segment"]], np.int64), "begin": 0,
                                "end": rest["segment"].str.len().to_numpy(), "first": rest["doc_id"].to_numpy()})

    compared = (segments.where(is_compared("seed")).repartition("seed").sortWithinPartitions("seed")
                .mapInPandas(_first_rows(length), _FIRST))
    return saved(segments.mapInPandas(alone, _FIRST).unionByName(compared), "first-passages")


def _first_rows(length: int):
    """A function over segments sorted by seed: runs of passages with the same first document."""

    def compare(held: pd.DataFrame) -> pd.DataFrame:
        alone = ~held["seed"].duplicated(keep=False).to_numpy()
        segments, docs = held["segment"].tolist(), held["doc_id"].to_numpy()
        firsts = {i: docs[i:i + 1] for i in np.flatnonzero(alone)}
        several = np.flatnonzero(~alone)
        if len(several):
            firsts |= zip(several, first_documents([segments[i] for i in several], docs[several], length))
        out = []
        for i, first in firsts.items():
            name = _name(segments[i])
            cut = np.flatnonzero(np.diff(first)) + 1 if len(first) > 1 else []
            begins, ends = [0, *cut], [*cut, len(segments[i]) - length + 1]
            out += [(name, a, b + length - 1, first[a]) for a, b in zip(begins, ends)]
        return pd.DataFrame(out, columns=["name", "begin", "end", "first"])

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in frames:
            rest = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            while len(rest):                                 # whole seeds only; the last may go on
                size = rest["segment"].str.len().cumsum().to_numpy()
                upto = np.searchsorted(size, _COMPARED)
                fresh = np.flatnonzero(np.diff(rest["seed"].to_numpy())) + 1
                later = fresh[fresh >= upto]
                if upto == len(rest) or not len(later):
                    break
                yield compare(rest.iloc[:later[0]].reset_index(drop=True))
                rest = rest.iloc[later[0]:].reset_index(drop=True)
        if rest is not None and len(rest):
            yield compare(rest)

    return find


@keeps_columns()
def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, ``n_spans``, ``removed`` and ``kept`` to each document.

    A byte goes if any passage of ``length`` bytes (even, at least 24) that covers it also
    starts in a document with a smaller id.  Passages are judged on the text as it came, and
    never cross documents.  ``removed`` are the longest runs of bytes that go (start, end),
    ``kept`` is the UTF-8 text without them.

    A null text is empty.  A null id counts as the largest.  Documents that share an id
    don't remove each other's text.  Columns with the names of results are replaced.
    """
    if length % 2 or length < _GRAM:
        raise ValueError(f"length must be even and at least {_GRAM}")
    docs = docs.drop("n_bytes", "n_removed", "n_spans", "removed", "kept")
    bits = docs.sparkSession.sparkContext.broadcast(shared_seeds(docs, length))
    segments, large = grouped_segments(docs, length, bits)
    first = _first_passages(segments, length)
    places = _followed(docs, length, bits, docs.sparkSession.sparkContext.broadcast(large))
    spans = places.join(first, "name").where("first < doc_id")
    spans = (spans.select("doc_id", "hash", F.struct((F.col("start") + F.col("begin")).alias("s"), (F.col("start") + F.col("end")).alias("e")).alias("span"))
             .groupBy("doc_id", "hash").agg(F.collect_set("span").alias("_spans")))
    decisions = saved(spans.select(F.when(F.col("doc_id") != int(_NOBODY), F.col("doc_id")).alias("_id"),
                                   F.col("hash").alias("_hash"), "_spans"), "repeated-spans")

    @F.pandas_udf("n_bytes long, n_removed long, removed array<struct<start:long,end:long>>, kept binary")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        out = []
        for text, spans_ in zip(_encoded(texts), found):
            runs = []
            for s, e in sorted((x["s"], x["e"]) for x in (spans_ if spans_ is not None else ())):
                if runs and s <= runs[-1][1]:
                    runs[-1] = (runs[-1][0], max(e, runs[-1][1]))
                else:
                    runs.append((s, e))
            edges = [0, *itertools.chain.from_iterable(runs), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            out.append((len(text), len(text) - len(kept), [{"start": s, "end": e} for s, e in runs], kept))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "removed", "kept"])

    joined = attach(docs, decisions, "left").withColumn("_cut", cut("text", "_spans"))
    return joined.select("*", "_cut.*", F.size("_cut.removed").cast("long").alias("n_spans")).drop("_spans", "_cut")
