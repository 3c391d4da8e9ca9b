"""Similarity join on word shingles: which documents are near copies of each other.

Documents with the same shingles form a class at once, so exact copies cost nothing more.
Classes are joined in the metric space of the Jaccard distance.  Unrelated texts all lie at
distance 1 from each other there, so regions start where texts can be close at all: two
classes within the distance limit share some of their first shingles in an order that puts
frequent ones last.  Classes that share enough of these, or one frequent shingle, go to the
same region.

A region is divided by pivots: every class goes to the cell of its nearest pivot, and also
to each cell so near that the triangle inequality allows a partner there.  Cells are
divided again until they are small or all of a cell is linked to its pivot; then classes
are compared exactly.  Only links that connect something new are kept.  A region with more
classes than a task should hold is cut into blocks, and each pair of blocks is a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import attach, hash_filter, in_filter, keeps_columns, saved, text_hash
from tarmac.llm.components import connected_components

#: Shared leading shingles that make a pair worth comparing.
_SHARED = 4
#: Shingles that lead more classes than this come last in the order; at most so many are listed.
_FREQUENT, _LISTED = 50, 100_000
#: Classes that share a shingle are paired up to this number, else they form a region.
_PAIRED = 64
#: Classes in one task.
_BLOCK = 2048
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                 0x85EBCA77C2B2AE63, 0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53, 0xD6E8FEB86659FD93], np.uint64)


def shingles(text: str, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles of ``size`` words (at most 8).

    Words are parted by ASCII white space, A-Z in lower case.  Fewer words are one shingle.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.int64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        mixed += hashed[i:i + len(mixed)] * _ODD[i]
    mixed ^= mixed >> np.uint64(32)
    mixed *= _ODD[-1]
    mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed.view(np.int64))


def _class_name(found: np.ndarray) -> np.int64:
    """A hash of a whole set of shingles."""
    return np.uint64(xxhash.xxh3_64_intdigest(found.tobytes())).view(np.int64)


def _least_overlap(count: Column | int, percent: int) -> Column:
    return F.ceil(F.lit(percent) * count / 100)


def _leading(found: np.ndarray, percent: int, frequent: np.ndarray) -> np.ndarray:
    """The first shingles, of which any close partner shares :data:`_SHARED` (or all it must)."""
    overlap = -(-percent * len(found) // 100)
    if len(frequent):
        last = frequent[np.minimum(np.searchsorted(frequent, found), len(frequent) - 1)] == found
        found = np.concatenate([found[~last], found[last]])
    return found[:len(found) - overlap + min(_SHARED, overlap)]


def document_classes(docs: DataFrame, size: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles``, ``class`` (a hash of the whole set) and ``leading`` shingles."""

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sets = [shingles(t, size) for t in frame["text"].fillna("")]
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "text_hash": frame["text_hash"], "n_shingles": [len(s) for s in sets],
                                "class": [_class_name(s) for s in sets],
                                "leading": pd.Series([_leading(s, percent, frequent) for s in sets], dtype=object)})

    return docs.select("doc_id", "text", text_hash(F.col("text")).alias("text_hash")).mapInPandas(
        measure, "doc_id long, text_hash long, n_shingles long, class long, leading array<long>")


def _leading_rows(documents: DataFrame) -> DataFrame:
    """(shingle, class, n) for each leading shingle of each class."""
    classes = documents.groupBy("class").agg(F.first("n_shingles").alias("n"), F.first("leading").alias("leading"))
    return classes.select("class", "n", F.explode("leading").alias("shingle"))


def _frequent(docs: DataFrame, size: int, percent: int) -> np.ndarray:
    counts = _leading_rows(document_classes(docs, size, percent, np.zeros(0, np.int64))).groupBy("shingle").count()
    top = counts.where(F.col("count") > _FREQUENT).orderBy(F.desc("count"), "shingle").limit(_LISTED)
    return np.sort(top.toPandas()["shingle"].to_numpy(np.int64))


def _regions(documents: DataFrame, percent: int) -> DataFrame:
    """``id`` (a class) and ``root`` (its region) of each class that may have a partner."""
    rows = _leading_rows(documents)
    groups = rows.groupBy("shingle").agg(F.count("*").alias("_size"), F.min("class").alias("_pivot")).where("_size > 1")
    groups = saved(groups, "shingle-groups")             # or the disks hold all shingles twice during the join
    shared = saved(rows.join(groups, "shingle"), "shared-shingles")
    around = shared.where(F.col("_size") > _PAIRED).select(F.col("class").alias("a"), F.col("_pivot").alias("b"))
    few = shared.where(F.col("_size") <= _PAIRED)
    left = few.select("shingle", F.col("class").alias("a"), F.col("n").alias("na"))
    right = few.select("shingle", F.col("class").alias("b"), F.col("n").alias("nb"))
    needed = F.least(F.lit(_SHARED), _least_overlap(F.least("na", "nb"), percent))
    pairs = (left.join(right, "shingle").where("a < b")
             .where(100 * F.least("na", "nb") >= percent * F.greatest("na", "nb"))
             .groupBy("a", "b", "na", "nb").count().where(F.col("count") >= needed).select("a", "b"))
    return connected_components(around.unionAll(pairs))


class _Region:
    """The classes of one task, compared by counting shared shingles."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self._sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), self._sizes)
        _, token = np.unique(np.concatenate(sets), return_inverse=True)
        self._tokens = np.split(token, np.cumsum(self._sizes)[:-1])
        by_token = np.argsort(token, kind="stable")
        self._holders = np.split(owner[by_token], np.cumsum(np.bincount(token))[:-1])
        self._percent, self._limit = percent, 1 - percent / 100
        self._root = np.arange(len(sets))
        self.links: list[tuple[int, int]] = []

    def _shared(self, one: int) -> np.ndarray:
        return np.bincount(np.concatenate([self._holders[t] for t in self._tokens[one]]), minlength=len(self._sizes))

    def _link(self, one: int, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keep the new connections of a class; its distances, and which members are linked."""
        shared = self._shared(one)[members]
        union = self._sizes[one] + self._sizes[members] - shared
        linked = 100 * shared >= self._percent * union
        for other in members[linked]:
            if self._root[other] != self._root[one]:
                self._root[self._root == self._root[other]] = self._root[one]
                self.links.append((one, int(other)))
        return 1 - shared / union, linked

    def join(self, members: np.ndarray, pivots: int = 8) -> None:
        """Find connections among some of the classes."""
        if len(members) > 64:
            chosen = members[np.linspace(0, len(members) - 1, pivots).astype(int)]
            found = [self._link(p, members) for p in chosen]
            if any(linked.all() for _, linked in found):
                return
            distance = np.stack([d for d, _ in found])
            cells = distance <= distance.min(0) + 2 * self._limit + 1e-9
            if cells.sum(1).max() <= 0.7 * len(members):
                for cell in cells:
                    if cell.sum() > 1:
                        self.join(members[cell], pivots)
                return
        for i, one in enumerate(members[:-1]):
            rest = members[i + 1:]
            if (self._root[rest] != self._root[one]).any():
                self._link(one, rest)


def _copy_key(name: Column, doc_id: Column) -> Column:
    """A number that tells a class's chosen document from its other copies."""
    return name.bitwiseXOR(F.coalesce(doc_id, F.lit(-1)))


def _class_sets(docs: DataFrame, size: int, chosen: np.ndarray) -> DataFrame:
    """``class`` and its ``shingles``, from documents that the filter of copy keys lets pass.

    Texts are scanned again for this, so that only these sets are shuffled.
    """
    bits = docs.sparkSession.sparkContext.broadcast(chosen)

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sets = [shingles(t, size) for t in frame["text"].fillna("")]
            name = np.array([_class_name(s) for s in sets], np.int64)
            ids = frame["doc_id"].astype("Int64").to_numpy(np.int64, na_value=-1)
            kept = np.flatnonzero(in_filter(bits.value, name ^ ids))
            yield pd.DataFrame({"class": name[kept], "shingles": pd.Series([sets[i] for i in kept], dtype=object)})

    return docs.select("doc_id", "text").mapInPandas(find, "class long, shingles array<long>")


def _exact_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all close classes; ``sets`` has class, region, blocks and shingles."""

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        ids = frame["class"].to_numpy()
        region = _Region(list(frame["shingles"]), percent)
        region.join(np.arange(len(ids)))
        return pd.DataFrame([(ids[a], ids[b]) for a, b in region.links], columns=["a", "b"], dtype="int64")

    block = F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.greatest(F.col("blocks") - 2, F.lit(0)).cast("int"))).alias("_other")
    spread = sets.withColumn("_block", block).select("*", other)
    second = F.col("_other") + F.when(F.col("_other") >= F.col("_block"), 1).otherwise(0)
    second = F.when(F.col("blocks") > 1, second).otherwise(F.lit(0))
    return (spread.select("class", "region", "shingles", F.least("_block", second).alias("_i"), F.greatest("_block", second).alias("_j"))
            .groupBy("region", "_i", "_j").applyInPandas(compare, "a long, b long"))


def join_similar(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``: the least id reachable by links.

    ``text_hash`` tells apart documents that share an id, ``group`` is one number for each
    component (null without shingles).

    Two documents are linked if the sets of their shingles of ``size`` words have a Jaccard
    similarity of at least ``percent``.  A null or empty text has no shingles and no links.
    A null id is no component's id while it has another.  Repeated rows link to each other;
    sets are told apart by 64-bit hashes.
    """
    frequent = _frequent(docs, size, percent)
    documents = saved(document_classes(docs, size, percent, frequent), "shingle-classes")
    full = documents.where("n_shingles > 0")
    regions = saved(_regions(full, percent), "regions")

    named = full.groupBy("class").agg(F.min("doc_id").alias("_doc")).join(regions, F.col("class") == F.col("id"))
    wanted = saved(named.select("class", F.col("root").alias("region"), _copy_key(F.col("class"), F.col("_doc")).alias("_key")),
                   "region-classes")
    sets = _class_sets(docs, size, hash_filter(wanted, "_key")).join(wanted.drop("_key"), "class").dropDuplicates(["class"])
    blocks = regions.groupBy(F.col("root").alias("region")).agg((F.floor(2 * (F.count("*") - 1) / _BLOCK) + 1).alias("_b"))
    blocks = blocks.select("region", F.when(F.col("_b") <= 2, 1).otherwise(F.col("_b")).alias("blocks"))
    links = _exact_links(sets.join(blocks, "region"), percent)
    roots = connected_components(links).withColumnRenamed("id", "class")

    placed = full.join(roots, "class", "left")
    placed = saved(placed.select("doc_id", "text_hash", "n_shingles", F.coalesce("root", "class").alias("group")), "linked-documents")
    least = placed.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    alone = documents.where("n_shingles = 0").select("doc_id", "text_hash", "n_shingles", F.lit(None).cast("long").alias("group"),
                                                     F.col("doc_id").alias("component_id"))
    return placed.join(least, "group").unionByName(alone)


@keeps_columns()
def one_per_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents without their near copies: of each component the least id stays.

    Documents without words all stay; rows that repeat id and text count as one document.
    """
    joined = join_similar(docs, size, percent).select("group", F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    first = F.min(F.struct(F.col("_id").isNull(), "_id", "_hash")).alias("d")
    chosen = joined.where("group is not null").groupBy("group").agg(first).select("d._id", "d._hash")
    chosen = saved(chosen.unionAll(joined.where("group is null").select("_id", "_hash")).distinct(), "chosen-documents")
    rows = joined.groupBy("_id", "_hash").count().where("count > 1")
    kept = attach(docs, chosen)
    return kept if rows.isEmpty() else kept.dropDuplicates(["doc_id", "text"])
