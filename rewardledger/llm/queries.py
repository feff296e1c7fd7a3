"""The corpus operators applied to whole tables, each as a function of a session and a tables folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardledger.llm import (
    decontamination, filter_audit, html_text, mixing, near_duplicates, packing, quality, repeated_passages, sharding, token_store, url_filters, warc,
)
from rewardledger.llm.common import n_words, table
from rewardledger.sources.store import new_work_folder, stored

#: A benchmark item's last sentence is its answer, and what comes before is the question.
LAST_SENTENCE = r"(?<=[.?!\n])[^.?!\n]+[.?!]?\s*$"

#: The id that ends each document in the token store.
END_OF_DOCUMENT = 2


def token_index(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Tokenize all documents into a store, and check every document as read back from it."""
    out = new_work_folder(spark, "tokens")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_store.write_token_store(table(spark, tables_dir, "documents"), out, tokenizer, END_OF_DOCUMENT)
    return token_store.read_token_store(spark, out).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_shards(spark: SparkSession, tables_dir: str, n_shards: int = 8) -> DataFrame:
    """Put all documents into shards of nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    docs = stored(table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text).alias("text_crc32")), "shard-sizes")
    return sharding.shard_documents(docs, n_shards, F.col("size"), ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge all documents by the fixed limits and by rules learned from the labelled ones."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    rules = quality.fit_rules(docs, table(spark, tables_dir, "labels"))
    return quality.judge(docs, rules).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                             "base_failed", "kept", "rule")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decide how often each document is taken so that sources reach their target shares."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "source", n_words(F.col("text")).alias("size"))
    docs = stored(docs, "document-sizes")
    return mixing.mix_sources(docs, F.col("size"), ["doc_id", "size"]).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group near copies of documents: at least 85 per cent of their three-word shingles in common."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents"), words=3, similarity=85).drop("text_hash")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List all documents that contain benchmark items, with the items."""
    return decontamination.find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"),
                                      question=F.regexp_replace("text", LAST_SENTENCE, ""),
                                      answer=F.regexp_extract("text", LAST_SENTENCE, 0))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives without repeating payloads, and list the records as read back."""
    warc.register(spark)
    out = new_work_folder(spark, "archives")
    warc.archive_records(table(spark, tables_dir, "pages")).write.format("warc").mode("append").save(out)
    number = lambda c: F.regexp_extract(c, r"(-?\d+)>", 1).try_cast("long")
    response = F.col("record_type") == "response"
    return spark.read.format("warc").load(out).select(
        number("record_id").alias("page_id"), F.when(response, F.length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(response, F.sha2("payload", 256)).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", number("refers_to").alias("refers_to"), F.col("target_uri").alias("url"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of all pages."""
    pages = table(spark, tables_dir, "pages")
    found = html_text.extract_text(pages.select("page_id", "url", "html"), html_text.train(pages))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the urls of all pages by rules, and by templates of paths whose pages have repetitive or hardly any text."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url", F.regexp_replace("html", r"<[^>]*>", " ").alias("text"))
    pages = stored(quality.judge(pages, []).select("page_id", "url", "kept"), "page-labels")
    return url_filters.judge_urls(pages, good=F.col("kept"), blocked=["net/", "example.com/de/"], allowed=["example.net/en/", "org/fr/"]).select(
        "page_id", "host", "path", "rule", "verdict", "template")


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove from all documents what an earlier one has: strings of 50 bytes and more."""
    return repeated_passages.remove_repeats(table(spark, tables_dir, "documents"))


def filter_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit five filters in every order, per language: short, repetitive, shouting and marked-up texts, and copies."""
    signals = filter_audit.text_signals(table(spark, tables_dir, "documents"), "#$%&*|", ["lang"])
    labels = table(spark, tables_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    docs = filter_audit.mark_copies(stored(signals, "text-signals")).join(labels, "doc_id", "left")
    filters = {"A": F.col("n_words") < 100, "B": 100 * F.col("n_distinct") < 80 * F.col("n_words"),
               "C": 100 * F.col("n_capitals") > 10 * F.col("n_chars"), "D": F.col("has_symbol"), "E": F.col("copy")}
    found = filter_audit.audit_filters(docs, filters, {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")}, F.coalesce("lang", F.lit("")))
    return found.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, similar ones together."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(table(spark, tables_dir, "documents"), tokenizer, end_id=1).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
