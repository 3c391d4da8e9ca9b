"""Near copies, repeated passages and benchmark passages against brute force."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pytest

from tarmac.llm import decontaminate, ngram_join, repeats
from tarmac.llm.components import connected_components
from tests.llm.conftest import prose


def _components(rows, size, percent):
    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()

    sets = [shingles(r[1]) for r in rows]
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                root = [root[b] if x == root[a] else x for x in root]
    ids = [[r[0] for r, x in zip(rows, root) if x == y and r[0] is not None] for y in root]
    return sorted(((r[0], len(s), min(i, default=None)) for r, s, i in zip(rows, sets, ids)), key=str)


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80)])
def test_near_copies(docs, rows, size, percent):
    got = ngram_join.join_similar(docs, size, percent).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got), key=str) == _components(rows, size, percent)


def test_a_large_group_of_near_copies(spark, monkeypatch):
    # Regions are cut into blocks and divided by pivots at these small limits.
    monkeypatch.setattr(ngram_join, "_PAIRED", 4)
    monkeypatch.setattr(ngram_join, "_BLOCK", 60)
    base, random = prose(9, 150).split(), np.random.default_rng(3)
    rows = []
    for i in range(150):
        words = list(base)
        for at in random.choice(len(words), random.integers(0, 9), replace=False):
            words[at] = f"w{i}x{at}"
        rows.append((i, " ".join(words)))
    got = ngram_join.join_similar(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85)
    assert sorted(map(tuple, got.select("doc_id", "n_shingles", "component_id").collect()), key=str) == _components(rows, 4, 85)


def test_one_of_each_group_stays(docs, no_docs):
    kept = sorted((r.doc_id for r in ngram_join.one_per_group(docs).collect() if r.doc_id is not None))
    assert kept == [0, 3, 4, 5, 6, 7, 8, 9, 10, 12, 13]
    assert ngram_join.one_per_group(no_docs).count() == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (91, 90), (5, 5)], "a long, b long")
    got = {r.id: r.root for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(41)} | {90: 90, 91: 90}


def _without_repeats(rows):
    first, want = {}, []
    for key in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        data = (key[1] or "").encode()
        covered = np.zeros(len(data), bool)
        for i in range(len(data) - 49):
            here = first.setdefault(data[i:i + 50], key[0])
            if here != key[0]:
                covered[i:i + 50] = True
        want.append((key[0], len(data), int(covered.sum()), bytes(np.frombuffer(data, np.uint8)[~covered])))
    return sorted(want, key=str)


def _kept(docs):
    return sorted(((r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()), key=str)


def test_repeated_passages(docs, rows):
    assert _kept(docs) == _without_repeats(rows)


def test_a_common_line_is_divided(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_GROUP", 1500)
    line = prose(21, 14)
    rows = [(i, f"{prose(100 + i, 12)} {line} {prose(900 + i % 150, 12)}" + "a" * (i % 90)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    bits = spark.sparkContext.broadcast(repeats.shared_seeds(docs, 50))
    segments, large = repeats.grouped_segments(docs, 50, bits)
    groups = segments.selectExpr("seed", "octet_length(segment) size").groupBy("seed").agg({"size": "sum", "*": "count"}).collect()
    assert len(large) > 1 and all(r["sum(size)"] <= 1500 or r["count(1)"] == 1 for r in groups)
    assert _kept(docs) == _without_repeats(rows)


def test_merged_transforms_find_first_documents():
    text = (prose(11, 40) + " ").encode()
    segments = [text[i:i + 90] for i in (0, 20, 35, 0, 60)]
    owners = np.array([7, 3, 9, 5, 1])
    want = [[min(o for o, t in zip(owners, segments) if s[i:i + 50] in t) for i in range(41)] for s in segments]
    assert [f.tolist() for f in repeats.first_documents(segments, owners, 50)] == want


def test_segments_are_compared_in_small_batches():
    """Whole seeds at a time, one of them with far longer segments than the others."""
    text = (prose(12, 4000) + " ").encode()
    pieces = [(k, text[k * 60:k * 60 + n]) for k in range(300) for n in ((9000, 9050) if k == 7 else (90, 400))]
    frame = pd.DataFrame({"seed": [k for k, _ in pieces], "segment": [t for _, t in pieces], "doc_id": range(len(pieces))})
    found = list(repeats._first_rows(50)(iter([frame])))
    assert len(found) > 1
    first = pd.concat(found).groupby("name")["end"].max()
    assert first.to_dict() == {repeats._name(t): len(t) for _, t in pieces}


@pytest.mark.parametrize("keys", [decontaminate.KEYS, 3])
def test_benchmark_passages(spark, docs, rows, no_docs, monkeypatch, keys):
    monkeypatch.setattr(decontaminate, "KEYS", keys)
    passage = prose(2, 60)
    items = [(1, passage), (2, "Two, words!"), (3, None), (4, "..."), (5, prose(77, 30)), (10, passage[:200])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def words(text):
        return re.findall(r"[a-z0-9\u0080-\U0010FFFF]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    want = []
    for row in rows:
        found, hit, held = words(row[1]), set(), set()
        for item, text in items:
            w = words(text)
            for s in range(max(1, len(w) - 12) if w else 0):
                window = w[s:s + 13]
                for i in range(len(found) - len(window) + 1):
                    if found[i:i + len(window)] == window:
                        hit |= set(range(i, i + len(window)))
                        held.add(str(item))
        want.append((row[0], len(found), len(hit), sorted(held), bool(hit) and 20 * len(hit) >= len(found)))
    got = decontaminate.find_contamination(docs, benchmark).select("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert decontaminate.find_contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0
    assert decontaminate.find_contamination(no_docs, benchmark).count() == 0
