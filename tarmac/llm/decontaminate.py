"""Finding benchmark passages in documents by an exact prefix-filtered set join.

A benchmark item is cut into windows of a fixed number of words.  A document holds a
window only if it holds each of its words, so it is enough to look for the one that is
rarest in the corpus: that word is the window's prefix in an order by rarity.  Words of
documents are joined with these rare words; the place of the match must leave room for
the rest of the window on both sides; and only then the words there are compared.

Everything is DataFrame expressions.  Documents are read with a broadcast table of the rare
words' hashes alone, of bounded size, which leaves few words to join with the windows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import attach, keeps_columns, keys, saved

#: What parts words: everything in ASCII but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Hashes of words, 8 bytes each, that one broadcast table may hold.
KEYS = 1_500_000


def words(text: Column) -> Column:
    """The words of a text, A-Z in lower case; no words for null."""
    parts = F.split(F.translate(text, _UPPER, _LOWER), SEPARATORS)
    return F.coalesce(F.filter(parts, lambda w: w != ""), F.array().cast("array<string>"))


def _digest(window: Column) -> Column:
    return F.sha2(F.concat_ws(" ", window), 256)


def benchmark_windows(items: DataFrame, width: int) -> DataFrame:
    """``item_id``, ``length``, ``digest`` and ``words`` of each item's distinct windows.

    An item of fewer words than ``width`` is one window; one without words has none.
    """
    count = F.size("_words")
    starts = F.sequence(F.lit(1), F.greatest(count - width + 1, F.lit(1)))
    return (items.select("item_id", words(F.col("text")).alias("_words")).where(count > 0)
            .withColumn("_start", F.explode(starts))
            .select("item_id", F.slice("_words", F.col("_start"), F.lit(width)).alias("words"))
            .select("item_id", F.size("words").alias("length"), _digest(F.col("words")).alias("digest"), "words")
            .distinct())


def _with_keys(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows whose ``key`` is in ``wanted``; they are read once for every ``KEYS`` of these."""
    parts = max(1, -(-wanted.count() // KEYS))
    return reduce(DataFrame.unionAll, [
        rows.join(F.broadcast(wanted.where(F.pmod("key", F.lit(parts)) == n)), "key", "left_semi") for n in range(parts)])


def rare_prefixes(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """For each distinct window the word that is rarest in the corpus, and its place.

    Gives ``digest``, ``length``, ``key`` (a hash of the word) and ``place`` (from 0).
    Words are counted over all documents.
    """
    places = (windows.select("digest", "length", "words").distinct()
              .select("digest", "length", F.posexplode("words").alias("place", "word"))
              .select("digest", "length", "place", F.xxhash64("word").alias("key")))
    places = saved(places, "benchmark-words")
    wanted = saved(places.select("key").distinct(), "benchmark-vocabulary")
    found = docs.select(F.explode(words(F.col("text"))).alias("_word")).select(F.xxhash64("_word").alias("key"))
    counts = _with_keys(found, wanted).groupBy("key").agg(F.count("*").alias("_count"))
    rarest = F.min(F.struct(F.coalesce("_count", F.lit(0)).alias("count"), "key", "place")).alias("_rarest")
    return (places.join(counts, "key", "left").groupBy("digest", "length").agg(rarest)
            .select("digest", "length", "_rarest.key", "_rarest.place"))


def find_windows(docs: DataFrame, prefixes: DataFrame, width: int) -> DataFrame:
    """Each occurrence of a window: ``_id``, ``_hash``, ``start`` (from 1), ``length``, ``digest``.

    No window may be longer than ``width``.  Only rare words, each with the words around it,
    are joined with the windows, so many windows need no more passes over the texts than few.
    """
    prefixes = saved(prefixes, "benchmark-prefixes")
    places = (docs.select(*keys(), words(F.col("text")).alias("_words"))
              .select("*", F.posexplode("_words").alias("_at", "_word")).withColumn("key", F.xxhash64("_word")))
    skipped = F.greatest(F.col("_at") - width + 1, F.lit(0))
    rare = _with_keys(places, saved(prefixes.select("key").distinct(), "benchmark-keys")).select(
        "_id", "_hash", "key", "_at", skipped.alias("_skipped"), F.slice("_words", skipped + 1, F.lit(2 * width - 1)).alias("_near"))
    start = F.col("_at") - F.col("place") + 1
    first = start - F.col("_skipped")                        # where the window begins in the words kept
    fits = (first >= 1) & (first + F.col("length") - 1 <= F.size("_near"))
    there = F.slice("_near", F.greatest(first, F.lit(1)), F.col("length"))
    return (rare.join(prefixes, "key").where(fits).where(_digest(there) == F.col("digest"))
            .select("_id", "_hash", start.alias("start"), "length", "digest"))


def _covered(spans: Column) -> Column:
    """Words inside any of the (start, length) spans, each counted once."""
    begin = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("upto"))

    def add(seen: Column, span: Column) -> Column:
        end = span["start"] + span["length"] - 1
        fresh = F.greatest(end - F.greatest(seen["upto"], span["start"] - 1), F.lit(0))
        return F.struct((seen["words"] + fresh).alias("words"), F.greatest(seen["upto"], end).alias("upto"))

    return F.aggregate(F.array_sort(spans), begin, add, lambda seen: seen["words"])


@keeps_columns()
def find_contamination(docs: DataFrame, items: DataFrame, width: int = 13, percent: int = 5) -> DataFrame:
    """Add to each document what it shares with a benchmark.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.  Adds
    ``n_words``, ``n_hit`` (words inside an occurring window), ``n_items``, ``item_ids``
    (sorted as text) and ``contaminated``: at least ``percent`` of the words are hit.

    A null or empty text has no words and is clean; so is every document if no item has
    words.  An item without id is found but not listed.  Rows that repeat id and text get
    the same answer.  Columns with the names of results are replaced.
    """
    docs = docs.drop("n_words", "n_hit", "n_items", "item_ids", "contaminated")
    windows = saved(benchmark_windows(items, width), "benchmark-windows")
    hits = saved(find_windows(docs, rare_prefixes(docs, windows), width).distinct(), "benchmark-hits")
    owners = windows.select("digest", "item_id").distinct()
    listed = (hits.select("_id", "_hash", "digest").distinct().join(owners, "digest")
              .groupBy("_id", "_hash").agg(F.collect_set(F.col("item_id").cast("string")).alias("_items")))
    spans = hits.groupBy("_id", "_hash").agg(F.collect_set(F.struct("start", "length")).alias("_spans"))
    both = (spans.withColumnRenamed("_id", "_sid").withColumnRenamed("_hash", "_shash"))
    found = (listed.join(both, listed["_id"].eqNullSafe(both["_sid"]) & listed["_hash"].eqNullSafe(both["_shash"]))
             .select("_id", "_hash", _covered(F.col("_spans")).alias("_hit"), F.array_sort("_items").alias("_items")))
    n_hit = F.coalesce("_hit", F.lit(0)).cast("long")
    joined = attach(docs.withColumn("n_words", F.size(words(F.col("text"))).cast("long")), saved(found, "contaminated"), "left")
    return (joined.withColumn("n_hit", n_hit)
            .withColumn("item_ids", F.coalesce("_items", F.array().cast("array<string>")))
            .withColumn("n_items", F.size("item_ids").cast("long"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * 100 >= F.col("n_words") * percent))
            .drop("_hit", "_items"))
