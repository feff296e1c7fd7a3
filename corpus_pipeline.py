"""Prepare a training corpus: from raw documents to token ids, in five stages.

Each stage takes a session, the documents that the stage before kept, and the tables folder. ``run`` writes what
a stage returns as Parquet to the shared checkpoint folder, so a lost executor costs part of one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardledger.llm import decontamination, mixing, near_duplicates, quality, token_store
from rewardledger.llm.common import free_name, n_words, table
from rewardledger.llm.queries import END_OF_DOCUMENT, LAST_SENTENCE
from rewardledger.sources.store import new_work_folder, stored


def set_aside(docs: DataFrame, needed: list[str]) -> tuple[DataFrame, list[str]]:
    """``docs`` with all other columns renamed, so that an operator can't replace them, and the names in the old order."""
    names = {c: free_name(docs.columns, f"given_{k}") for k, c in enumerate(docs.columns) if c not in needed}
    return docs.withColumnsRenamed(names), [names.get(c, c) for c in docs.columns]


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the fixed limits or a rule learned from the labelled ones."""
    rules = quality.fit_rules(docs, table(spark, tables_dir, "labels"))
    rest, names = set_aside(docs, ["doc_id", "text"])
    return quality.judge(rest, rules).where("kept").select(*names).toDF(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents that share 80 per cent of their five-word shingles, keep one."""
    return near_duplicates.deduplicate(docs)


def keep_untested(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return decontamination.without_leaks(docs, table(spark, tables_dir, "benchmark"), question=F.regexp_replace("text", LAST_SENTENCE, ""),
                                         answer=F.regexp_extract("text", LAST_SENTENCE, 0))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's documents as often as its target share asks for; a document taken twice is two rows."""
    rest, names = set_aside(docs, ["doc_id", "text", "source"])
    mixed = mixing.mix_sources(rest, n_words(F.col("text")), ["doc_id"]).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(*names).toDF(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to a store, and return its index: where each document starts."""
    out = new_work_folder(spark, "tokens")
    # The stages before leave executors little memory for words.
    token_store.write_token_store(docs, out, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), END_OF_DOCUMENT, words=100_000)
    return token_store.read_token_store(spark, out).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("decontamination", keep_untested),
    ("source mix", mix),
    ("token store", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
