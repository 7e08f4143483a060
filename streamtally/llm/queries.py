"""The corpus operators applied to whole tables: each function takes (spark, data folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm import (archives, decontaminate, language, lines, mixing, negatives, quality_model, quality_rules,
                             resampling, sharding, simhash, toxicity, url_rules)
from streamtally.llm.rows import held_out
from streamtally.session import join_path, new_run_dir
from streamtally.sources.tables import read_table


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by models learnt from three quarters of the labelled ones."""
    documents = read_table(spark, data_dir, "documents")
    held = held_out("doc_id", 4, 2)
    model = language.fit(documents.where(~held))
    found = language.identify(documents.select("doc_id", "text"), model, keep=["doc_id"])
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score", "rejected")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document, and whether the rules, weighed by their accuracy, keep it."""
    statistics = quality_rules.text_statistics(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    return quality_rules.judge(statistics).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "quality")


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Every document's shard and place in it, each shard with the same mixture of sources."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.interleave(rows, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the component of near-duplicates it belongs to."""
    rows = simhash.with_fingerprint(read_table(spark, data_dir, "documents"), keep=["doc_id"]).checkpoint()
    return simhash.components(rows, "doc_id").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of one and a half times all words takes."""
    rows = mixing.with_word_count(read_table(spark, data_dir, "documents"), keep=["doc_id", "source"])
    taken = mixing.copies(rows.checkpoint(), ["doc_id"])
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                        "copies", "source")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with the number of edited words."""
    return decontaminate.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"),
                                    "doc_id")


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, by a classifier learnt from four fifths of the labelled ones."""
    documents, labels = read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "labels")
    held = held_out("doc_id", 5, 0)
    model = quality_model.fit(documents.join(labels.select("doc_id", "quality"), "doc_id").where(~held), "quality", "doc_id")
    scored = quality_model.with_quality(documents, model, keep=["doc_id"])
    return scored.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from three quarters of the labelled ones."""
    documents, labels = read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "labels")
    held = held_out("doc_id", 4, 2)
    labelled = documents.join(labels.select("doc_id", "toxic"), "doc_id").where(~held)
    scored = toxicity.with_toxicity(documents, toxicity.fit(documents, labelled, "toxic", "doc_id"), keep=["doc_id"])
    return scored.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


SITE_RULES = (
    url_rules.HostRule("org", "/", "allow"),
    url_rules.HostRule("example.org", "/es/", "block"),
    url_rules.HostRule("example.org", "/en/1", "block"),
    url_rules.HostRule("com", "/fr/", "allow"),
    url_rules.HostRule("com", "/de/", "block"),
)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every page's URL is allowed: by the site rules, else by token combinations mined from what they judge."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_rules.judge(pages, SITE_RULES).select("page_id", "host", "path", "rule", "verdict")


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which lines of every document repeat a line, word for word or nearly, that is kept elsewhere."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return lines.repeated_lines(documents).select("doc_id", "n_lines", "dropped")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's weight by the words it shares with the benchmark, and its place among the tenth that is drawn."""
    documents, target = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    weighted = resampling.with_weights(documents.select("doc_id", "text"), target, keep=["doc_id"])
    return resampling.draw(weighted).select("doc_id", "n_features", "weight", "score", "rank")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as a record of the web archives that all pages are written to, repeated payloads kept once."""
    folder = join_path(new_run_dir(spark, "archives"), "pages")
    archives.write_archives(read_table(spark, data_dir, "pages"), folder, "page_id", "url", "html")
    records = archives.read_archives(spark, folder, payloads=False)
    return records.select(archives.record_key("record_id").try_cast("long").alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", archives.record_key("refers_to").try_cast("long").alias("refers_to"), "error")


def hard_negative_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector; every seventh label is moved on by one, so that labels are noisy."""
    vectors = read_table(spark, data_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.hard_negatives(vectors.select("vec_id", moved.alias("label"), "embedding"), F.col("vec_id") % 100 == 0)
