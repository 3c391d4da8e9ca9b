"""Tokens, personal data, quality, toxicity, mixing and sharding on small odd tables."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm import kd_shards, personal_data, queries, rule_forest, source_mix, token_files, toxicity
from tarmac.llm.common import WORD, count_matches, text_bytes
from tarmac.llm.token_totals import TokenTotals, count_tokens
from tarmac.llm.tokens import PieceEncoder, tokenizer_path
from tests.llm.conftest import prose

VOCABULARY = tokenizer_path("byte_bpe_50k.json")


@pytest.mark.parametrize("text", ["", " ", "a   b", "a \n b ", "\n\n  x\t y", "<|endoftext|> a  <|endoftext|>b", "don't  've é 1a", "\x1c a　 b \x85 c"])
def test_pieces_have_the_ids_of_the_whole_text(text):
    whole = Tokenizer.from_file(VOCABULARY).encode(text, add_special_tokens=False).ids
    assert next(PieceEncoder(VOCABULARY).encode([text])).tolist() == whole


def test_token_files_round_trip(spark, docs, rows, no_docs, tmp_path):
    token_files.write_token_files(docs, VOCABULARY, str(tmp_path / "ids"), end_id=2)
    library = Tokenizer.from_file(VOCABULARY)
    start = 0
    got = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    texts = {r[0]: r[1] for r in rows}
    for r in got:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    token_files.write_token_files(no_docs, VOCABULARY, str(tmp_path / "none"), end_id=2)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_a_damaged_block_is_reported():
    ids = np.random.default_rng(1).integers(0, 50_000, 5000).astype(np.uint32)
    row = {**token_files.pack_segment(ids), "n_ids": len(ids), "segment": 0, "part": 0}
    assert (token_files.unpack_segment(row) == ids).all()
    row["blocks"][1] = row["blocks"][1][:100] + b"\0\1\2" + row["blocks"][1][103:]   # corrupted for the test
    with pytest.raises(ValueError, match="block 1"):
        token_files.unpack_segment(row)


def test_token_totals_follow_signed_changes(spark, docs, tmp_path):
    store = TokenTotals(spark, str(tmp_path / "totals"))
    assert store.totals().count() == 0
    counted = count_tokens(docs, VOCABULARY, "v1")
    inserts = counted.withColumn("change", F.lit("insert"))
    assert store.apply("load", inserts) and not store.apply("load", inserts)
    revised = counted.where("doc_id = 0").withColumn("old_n_tokens", F.col("n_tokens")).withColumn("n_tokens", F.lit(7))
    store.apply("edit", revised.withColumn("change", F.lit("revise")))
    store.apply("drop", counted.where("doc_id = 3 or doc_id is null").withColumn("change", F.lit("delete")))
    now = counted.where("doc_id is not null and doc_id != 3").withColumn("n_tokens", F.when(F.col("doc_id") == 0, 7).otherwise(F.col("n_tokens")))
    want = now.groupBy("source", "lang", "tokenizer").agg(F.count("*"), F.sum("n_tokens")).collect()
    assert sorted(map(tuple, store.totals().collect()), key=str) == sorted(map(tuple, want), key=str)
    with pytest.raises(Exception, match="unknown change"):
        store.apply("bad", counted.withColumn("change", F.lit("replace")))


def test_token_totals_cover_every_document(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(0, 1, 1), (1, 0, 0), (3, 0, 1), (7, 1, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    want = (count_tokens(docs, VOCABULARY, queries.VOCABULARY).groupBy("source", "lang", "tokenizer")
            .agg(F.count("*"), F.sum("n_tokens")).collect())
    got = queries.token_totals(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str)


def test_personal_data(spark):
    # Made up for the test: addresses, numbers and credentials.
    text = ("é mail a.b+c@ex-1.example.com, x@y x@@z.org from 10.0.0.255 not 10.0.0.256 or 1.2.3.4.5; card 4539 1488 0343 6467 "
            "or 4539 1488 0343 6468; call +1 (212) 555-0100 or +1 23; password=9f8e7d6c5b4a39281706 and " + "9" * 5000)
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, prose(8, 300))] + [(9, "token = \"0a1b2c3d4e5f60718293a4b5\"")] * 30,
                                 "doc_id long, text string")
    found = {r.doc_id: [(personal_data.KINDS[s.kind], text[s.start:s.end]) for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    assert found[1] == [
        ("email", "a.b+c@ex-1.example.com"), ("ip", "10.0.0.255"), ("ip", "1.2.3.4"), ("card", "4539 1488 0343 6467"), ("phone", "+1 (212) 555-0100"), ("secret", "9f8e7d6c5b4a39281706")]
    assert found[2] == found[3] == found[4] == []
    assert len(found[9]) == 1


def _plain_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans of fixed formats by searching the text with one pattern each."""
    def luhn(digits):
        return sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))) % 10 == 0

    def digits(found):
        return re.sub("[^0-9]", "", found)

    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
             (r"[0-9]([ -]?[0-9])+", lambda t: 16 <= len(digits(t)) <= 19 and luhn(digits(t))),
             (r"\+[0-9][ ().0-9-]+[0-9]", lambda t: 8 <= len(digits(t)) <= 15)]
    return [(kind, *m.span()) for kind, (pattern, valid) in enumerate(rules) for m in re.finditer(pattern, text) if valid(m[0])]


def test_fixed_formats_equal_a_plain_search():
    # Made up for the test: pieces of addresses and numbers in any order.
    pieces = ["a", "x.y", "@", "@b.org", ".", "-", " ", "+", "(", ")", "1", "25", "10.0.0.1", "256", "4539 1488 0343 6467", "00", "é", "_", "+1 212 555"]
    random_pieces = random.Random(4)
    for _ in range(20_000):
        text = "".join(random_pieces.choices(pieces, k=random_pieces.randint(1, 14)))
        assert sorted(personal_data.formatted_spans(text)) == sorted(_plain_spans(text)), text
        found = personal_data.find_spans(pd.Series([text]))[0]
        fixed = [s[:3] for s in found if s[0] < 4]
        secrets = [m.span() for m in personal_data._SECRET.finditer(text) if not any(s < m.end() and m.start() < e for _, s, e in fixed)]
        assert [s[1:3] for s in found if s[0] == 4] == secrets


def test_personal_data_in_long_and_missing_texts(no_docs):
    text = "a1b2c3d4e5f6a7b8 x@y.org 10.0.0.1 " * 30_000          # made up for the test
    begin = time.perf_counter()
    assert len(personal_data.find_spans(pd.Series([text]))[0]) == 90_000
    assert time.perf_counter() - begin < 10                       # comparing all pairs takes minutes
    assert personal_data.find_personal_data(no_docs).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_odd_documents_are_found_among_unseen_ones(seed):
    """Forests and thresholds from one half of made-up statistics judge the other half."""
    r = np.random.default_rng(seed)
    n, bad = 6000, r.random(6000) < 0.08
    words = r.integers(60, 2000, n)
    rows = pd.DataFrame({"n_words": words, "word_chars": words * r.normal(5, 0.2, n), "n_symbols": np.where(bad, words * r.uniform(0.3, 3, n), 0), "n_dup_lines": 0,
                         "n_repeat_words": r.integers(0, 9, n), "n_lines": words // 40 + 1, "n_capitals": words // 12, "n_marks": words * r.normal(0.14, 0.02, n)})
    values, seen = rule_forest.features(rows), r.random(n) < 0.5
    forests = rule_forest.fit_forests(values, seed)
    odd = np.zeros(n, bool)
    for columns, forest in forests:
        score = (forest.score(values[:, columns]) * 1000).round().astype(int)
        labelled = pd.DataFrame({"quality": 1 - bad, "score": score, "n": 1})[seen]
        odd |= score >= rule_forest.score_threshold(labelled, 0.01 / len(forests))
    assert odd[~seen & bad].mean() >= 0.9 and odd[~seen & ~bad].mean() <= 0.02


def test_rule_statistics_and_verdicts(spark, docs, no_docs):
    stats = rule_forest.text_statistics(pd.Series(["a b c a b c #\n\nx y\nx y", None]))
    assert stats.iloc[0][["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]].tolist() == [9, 13, 1, 1, 6]
    assert not stats.iloc[1].any()
    good = [(i, prose(i, 120), 1) for i in range(300)]
    bad = [(1000 + i, " ".join(f"#${w}%&*|" for w in prose(i, 120).split()), 0) for i in range(30)]
    table = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    judged = rule_forest.judge_quality(table, table).join(table.select("doc_id", "quality"), "doc_id")
    kept = {r.quality: r.n for r in judged.where("kept").groupBy("quality").agg(F.count("*").alias("n")).collect()}
    assert kept[1] >= 297 and kept.get(0, 0) <= 3
    assert rule_forest.judge_quality(docs, table.limit(0)).count() == docs.count()
    assert rule_forest.judge_quality(no_docs, table).count() == 0


def test_toxicity_on_held_out_documents(spark, docs, no_docs):
    # Two made-up words stand for insults.
    rows = [(i, prose(i, 60) + (" zorg" if i % 3 == 0 else " vlim!" if i % 3 == 1 and i % 2 else ""), int(i % 3 == 0), int(i % 3 == 0 or (i % 3 == 1 and i % 2))) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, insult int, toxic int")
    chain = toxicity.fit_chain(table, table.where("doc_id < 300"), ["insult", "toxic"])
    scored = chain.score(table.where("doc_id >= 300")).collect()
    assert sum((r.p_toxic >= 0.5) == bool(r.toxic) for r in scored) >= 98
    assert chain.score(docs).count() == docs.count() and chain.score(no_docs).count() == 0
    unfitted = toxicity.fit_chain(docs, table.select("doc_id", "insult", "toxic").limit(0), ["insult", "toxic"])
    assert unfitted.score(docs).where("p_toxic > 0").count() == 0


def test_mix_reaches_its_targets(spark, docs, no_docs):
    rows = [(i, prose(i, 20 + i % 90), ["a", "b", "c", None][i % 4] if i % 3 else "a") for i in range(2000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    size = count_matches(F.col("text"), WORD)
    got = source_mix.mix_sources(table, size).collect()
    assert len(got) == 2000 and all(0 <= r.taken <= 2 * r.size for r in got)
    for source in ("a", "b", "c", None):
        of = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in of) - of[0].target) <= 0.01 * of[0].target + 256
    total = sum(r.size for r in got)
    assert abs(sum({r.source: r.target for r in got}.values()) - 1.5 * total) < 1
    assert sorted(map(str, source_mix.mix_sources(table.repartition(5), size).collect())) == sorted(map(str, got))
    assert source_mix.mix_sources(docs.drop("size"), size).count() == docs.count()
    assert source_mix.mix_sources(no_docs.drop("size"), size).count() == 0


def test_shards_are_balanced_and_gapless(spark, docs, no_docs):
    rows = [(i, prose(i, 20 + i % 60), "hot" if i % 3 else f"s{i % 7}") for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    axes = {"source": F.crc32(F.col("source").cast("binary")), "doc_id": F.col("doc_id")}
    got = kd_shards.shard_documents(table, text_bytes(F.col("text")), axes, shards=6)
    loads = got.groupBy("shard").agg(F.sum(F.length("text")).alias("n"), F.count("*").alias("rows"), F.max("slot").alias("last"), F.countDistinct("slot").alias("slots")).collect()
    assert len(loads) == 6 and all(r.rows == r.slots == r.last + 1 for r in loads)
    assert max(r.n for r in loads) - min(r.n for r in loads) <= 1000
    odd = kd_shards.shard_documents(docs, text_bytes(F.col("text")), axes, target_bytes=20_000)
    assert odd.count() == docs.count() and odd.select("shard", "slot").distinct().count() == docs.count()
    assert kd_shards.shard_documents(no_docs, text_bytes(F.col("text")), axes, shards=4).count() == 0
