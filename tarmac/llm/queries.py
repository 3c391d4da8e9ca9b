"""The corpus operators applied to the tables of a data folder, as jobs of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import (
    decontaminate,
    kd_shards,
    ngram_join,
    page_text,
    personal_data,
    repeats,
    rule_forest,
    source_divergence,
    source_mix,
    token_files,
    toxicity,
)
from tarmac.llm.common import WORD, count_matches, saved, text_bytes
from tarmac.llm.token_totals import TokenTotals, count_tokens
from tarmac.llm.tokens import tokenizer_path
from tarmac.session import fresh_folder
from tarmac.sources.tables import read_table

SHARDS = 16
VOCABULARY = "byte_bpe_50k"
END_ID = 2


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def metadata_dimensions() -> dict:
    """What documents are placed by: source, language, length and age in the corpus."""
    return {"source": F.crc32(F.col("source").cast("binary")), "lang": F.crc32(F.col("lang").cast("binary")),
            "length": F.log2(F.col("n_chars") + 1), "doc_id": F.col("doc_id")}


def kd_tree_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of near-equal bytes, cut along the documents' metadata."""
    rows = documents(spark, data_dir).select(
        "doc_id", "source", "lang", "n_chars", (text_bytes(F.col("text")) + 1).alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).alias("text_crc32"))
    placed = kd_shards.shard_documents(rows, F.col("size"), metadata_dimensions(), shards=SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words and the items that it shares with the benchmark."""
    found = decontaminate.find_contamination(documents(spark, data_dir).select("doc_id", "text"),
                                             read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated")


def mix_to_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with sources weighted 5, 2, 1 takes."""
    rows = documents(spark, data_dir).select("doc_id", "source", count_matches(F.col("text"), WORD).alias("size"))
    return (source_mix.mix_sources(rows, F.col("size"))
            .select("doc_id", "size", "source_size", "target", "taken", "copies"))


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals by source, language and tokenizer of all documents.

    One batch of changes adds all documents.  While those with bad labels are reviewed, a
    second takes the toxic ones away and revises the others of low quality to no tokens.
    A third brings both back as they were.
    """
    counted = saved(count_tokens(documents(spark, data_dir), tokenizer_path(f"{VOCABULARY}.json"), VOCABULARY), "token-counts")
    bad = (read_table(spark, data_dir, "labels").where("toxic = 1 or quality = 0")
           .groupBy("doc_id").agg(F.coalesce(F.max("toxic") == 1, F.lit(False)).alias("toxic")))
    held = counted.join(bad, "doc_id")
    none = F.lit(0).cast("long")
    store = TokenTotals(spark, fresh_folder(spark, "llm", "token-totals"))
    store.apply("load", counted.withColumn("change", F.lit("insert")))
    store.apply("review", held.withColumn("change", F.when(F.col("toxic"), "delete").otherwise("revise"))
                .withColumn("old_n_tokens", F.col("n_tokens"))
                .withColumn("n_tokens", F.when(F.col("toxic"), F.col("n_tokens")).otherwise(none)))
    store.apply("release", held.withColumn("change", F.when(F.col("toxic"), "insert").otherwise("revise"))
                .withColumn("old_n_tokens", none))
    return store.totals()


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all texts as token files, read them back, and say where each document lies."""
    path = fresh_folder(spark, "llm", "token-files")
    token_files.write_token_files(documents(spark, data_dir), tokenizer_path(f"{VOCABULARY}.json"), path, END_ID)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the personal data and credentials in its text."""
    found = personal_data.find_personal_data(documents(spark, data_dir))

    def of(kind: int):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["kind"] < 4)
    counts = [of(i).alias(f"n_{k}") for i, k in enumerate(personal_data.KINDS[:4])]
    return found.select("doc_id", *counts, F.sha2(personal_data.span_list(base), 256).alias("base_sha256"),
                        personal_data.span_list(F.col("spans")).alias("spans"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its rule statistics and whether it is kept."""
    judged = rule_forest.judge_quality(documents(spark, data_dir), read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "scores")


def toxicity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id``, ``low_quality`` and ``toxic``: the categories in the order of the chain."""
    return read_table(spark, data_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how likely it is toxic."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    chain = toxicity.fit_chain(docs, toxicity_labels(spark, data_dir), ["low_quality", "toxic"])
    return chain.score(docs).select("doc_id", "p_low_quality", "p_toxic", (F.col("p_toxic") >= 0.5).alias("toxic"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 85 % alike."""
    joined = ngram_join.join_similar(documents(spark, data_dir), size=4, percent=85)
    return joined.select("doc_id", "n_shingles", "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, what is left without passages of 50 bytes that earlier documents have."""
    cut = repeats.remove_repeats(documents(spark, data_dir).select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def divergence_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the word use of each source lies from the other sources of its language."""
    return source_divergence.source_divergence(documents(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return page_text.extract_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
