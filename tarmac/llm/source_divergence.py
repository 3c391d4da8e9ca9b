"""How the word use of each source differs from other sources and from its whole language.

Each task folds whole documents into stripes held in a hash table: for a term, the number
of documents that have it and its count in every source.  A full table is sent on and
begun anew, so memory is bounded.  Stripes of the same term are then added up, at most one
per task and table however frequent the term is, and each merged stripe holds all that its
share of every divergence needs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.common import saved

#: Documents of a language in which a term must occur to be compared.
LEAST_DOCUMENTS = 10
#: Terms listed per source.
MOST_TERMS = 10
#: Shares of a source's words are whole numbers of this size.
UNIT = 1_000_000_000

#: Letters stay, in lower case if they are A to Z; other ASCII characters part terms.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_ENTRY = pa.struct([("source", pa.string()), ("n", pa.int64())])
_STRIPE = pa.schema([("lang", pa.string()), ("term", pa.string()), ("entries", pa.list_(_ENTRY))])


def partial_stripes(docs: DataFrame, most_bytes: int = 64 << 20) -> DataFrame:
    """``lang, term, entries``: what each task counted, an entry per source and one, without
    a source, for the number of documents.  The empty term counts the documents themselves."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stripes: dict[tuple, dict] = {}
        held = 0
        for batch in batches:
            for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
                counts = Counter(text.translate(_LETTERS).split())
                counts[b""] = 1
                for term, n in counts.items():
                    stripe = stripes.get((lang, term))
                    if stripe is None:
                        stripe = stripes[lang, term] = {None: 0}
                        held += len(term) + 500
                    stripe[None] += 1
                    if source not in stripe:
                        stripe[source] = 0
                        held += 100
                    stripe[source] += n
                if held > most_bytes:
                    yield from _sent(stripes)
                    stripes, held = {}, 0
        yield from _sent(stripes)

    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    return (docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")], text)
            .mapInArrow(fold, "lang string, term string, entries array<struct<source:string,n:long>>"))


def _sent(stripes: dict, rows: int = 20_000) -> Iterator[pa.RecordBatch]:
    keys = list(stripes)
    for i in range(0, len(keys), rows):
        part = keys[i:i + rows]
        entries = [[{"source": s, "n": n} for s, n in stripes[k].items()] for k in part]
        yield pa.RecordBatch.from_arrays([
            pa.array([lang for lang, _ in part], pa.string()),
            pa.array([term.decode() for _, term in part], pa.string()),
            pa.array(entries, _STRIPE.field("entries").type)], schema=_STRIPE)


def merged_stripes(docs: DataFrame) -> DataFrame:
    """``lang, term, documents, counts``: one row per term, ``counts`` a map by source."""
    entries = partial_stripes(docs).repartition("lang", "term").select("lang", "term", F.inline("entries"))
    summed = entries.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"))
    return summed.groupBy("lang", "term").agg(
        F.max(F.when(F.col("source").isNull(), F.col("n"))).alias("documents"),
        F.map_from_entries(F.collect_list(F.when(F.col("source").isNotNull(), F.struct("source", "n")))).alias("counts"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(UNIT * (count + 2) / (total + 2 * terms)), exact for any counts."""
    above = F.lit(UNIT).cast("decimal(10,0)") * (count + 2).cast("decimal(20,0)")
    return 1 + F.call_function("div", above, (total + 2 * terms).cast("decimal(20,0)"))


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _languages(stripes: DataFrame) -> DataFrame:
    """``lang, terms, groups``: how many terms a language compares, and each source's total of them."""
    is_term = F.col("term") != ""
    terms = stripes.groupBy("lang").agg(F.count_if(is_term).alias("terms"))
    totals = (stripes.select("lang", is_term.alias("is_term"), F.explode("counts").alias("source", "n"))
              .groupBy("lang", "source").agg(F.sum(F.when(F.col("is_term"), F.col("n")).otherwise(0)).alias("total")))
    return (totals.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "total"))).alias("groups"))
            .join(terms, "lang"))


def _pair_sums(shares: DataFrame) -> DataFrame:
    """``lang, a, b, value``: distances between sources a < b, summed over the rows' ``shares``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            lang = np.array(batch.column("lang").to_pylist(), object)
            lists = batch.column("shares")
            width, flat = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy()
            for name in set(lang):
                rows = lang == name
                p = flat[np.repeat(rows, width)].reshape(rows.sum(), -1).T
                total = sums.setdefault(name, np.zeros((len(p), len(p)), np.int64))
                for a in range(len(p) - 1):
                    total[a, a + 1:] += ((p[a] - p[a + 1:]) ** 2 // (p[a] + p[a + 1:])).sum(axis=1)
        for name, total in sums.items():
            a, b = np.triu_indices(len(total), 1)
            yield pa.RecordBatch.from_pydict({"lang": [name] * len(a), "a": a.astype(np.int32), "b": b.astype(np.int32), "value": total[a, b]})

    return (shares.select("lang", "shares").mapInArrow(add, "lang string, a int, b int, value long")
            .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))


def source_divergence(docs: DataFrame) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    Terms are runs of letters (ASCII letters and all other characters beyond ASCII), and a
    language compares those in at least ten of its documents.  A source's share p of a term
    is smoothed by 2 and rounded to a whole number, and the distance of two shares is
    (p - q)² / (p + q), rounded down.  Part ``pair`` sums the distances to each other source
    of the language; part ``term`` lists the ten terms that a source has most in excess of
    the whole language.  Ties go to the item that comes first in byte order.

    Null texts count as empty, null languages and sources as an empty name.  A source without
    terms still has its pairs (of value 0 if its language compares no terms).  Repeated rows
    count each time, and no documents give no rows.
    """
    kept = saved(merged_stripes(docs).where((F.col("documents") >= LEAST_DOCUMENTS) | (F.col("term") == "")), "term-stripes")
    languages = saved(_languages(kept), "term-languages")

    def counts_in(groups: str) -> Column:
        return F.transform(groups, lambda g: F.coalesce(F.element_at("counts", g["source"]), F.lit(0)))

    sums = [F.aggregate(a, F.lit(0).cast("long"), lambda x, n: x + n) for a in ("_counts", F.transform("groups", lambda g: g["total"]))]
    shares = (kept.where("term != ''").join(languages, "lang").withColumn("_counts", counts_in("groups"))
              .select("lang", "term", "groups", "_counts", _share(sums[0], sums[1], F.col("terms")).alias("q"),
                      F.zip_with("_counts", "groups", lambda n, g: _share(n, g["total"], F.col("terms"))).alias("shares")))

    terms = (shares.select("lang", "term", "q", F.inline(F.zip_with(
                "groups", F.arrays_zip("_counts", "shares"), lambda g, c: F.struct(g["source"], c["_counts"].alias("n"), c["shares"].alias("p")))))
             .where("n > 0 and p > q")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _distance(F.col("p"), F.col("q")).alias("value")))

    size = F.size("groups")
    pairs = (languages.select("lang", F.posexplode("groups").alias("i", "g"), "groups")
             .select("lang", "i", F.col("g.source").alias("source"), F.posexplode("groups").alias("j", "o")).where("i != j")
             .select("lang", "source", F.col("o.source").alias("item"), F.least("i", "j").alias("a"), F.greatest("i", "j").alias("b"))
             .join(_pair_sums(shares), ["lang", "a", "b"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    first = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= MOST_TERMS)
    return first.unionByName(pairs.withColumn("rank", F.row_number().over(order)))


#: The same result in DuckDB over a view ``documents``.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS words
  FROM documents),
words AS (SELECT id, lang, source, unnest(words) AS term FROM docs),
kept AS (SELECT lang, term FROM words GROUP BY 1, 2 HAVING count(DISTINCT id) >= 10),
sizes AS (SELECT lang, count(*) AS v FROM kept GROUP BY 1),
groups AS (SELECT DISTINCT lang, source FROM docs),
counts AS (SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY 1, 2, 3),
cells AS (SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n
          FROM groups g JOIN kept k USING (lang) LEFT JOIN counts c USING (lang, source, term)),
shares AS (SELECT lang, source, term, n, 1 + (1000000000::HUGEINT * (n + 2)) // (sum(n) OVER (PARTITION BY lang, source) + 2 * v) AS p
           FROM cells JOIN sizes USING (lang)),
whole AS (SELECT lang, term, 1 + (1000000000::HUGEINT * (n + 2)) // (sum(n) OVER (PARTITION BY lang) + 2 * v) AS q
          FROM (SELECT lang, term, sum(n) AS n FROM cells GROUP BY 1, 2) JOIN sizes USING (lang)),
found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(v, 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN (SELECT x.lang, x.source AS s, y.source AS o, sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)) AS v
             FROM shares x JOIN shares y ON x.lang = y.lang AND x.term = y.term GROUP BY 1, 2, 3) d
  ON d.lang = a.lang AND d.s = a.source AND d.o = b.source
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q)
  FROM shares JOIN whole USING (lang, term) WHERE n > 0 AND p > q),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item)) AS rank FROM found)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE part = 'pair' OR rank <= 10"""
