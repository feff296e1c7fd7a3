"""The corpus pipeline as a whole. All texts, labels and benchmark items are made up for the tests."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, n_words string, target string, copy long"


def write(spark, rows, labels=(), items=()) -> str:
    folder = tempfile.mkdtemp(prefix="corpus-")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(list(items), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_pipeline_keeps_clean_documents_and_their_columns(spark):
    draw = random.Random(8)
    words = [a + b for a in ("ta", "re", "mi", "no", "su", "ka") for b in ("lo", "ven", "kor", "sal", "dor", "fin")]
    prose = lambda n: " ".join(draw.choices(words, k=n)) + "."
    item = f"Which {prose(20)} It is the {prose(6)}"
    texts = [prose(80) for _ in range(12)]
    rows = [(k, t, "ab"[k % 2], f"words {k}", f"target {k}", k) for k, t in enumerate(texts)]
    rows += [(50, texts[0], "a", None, None, None), (51, "too short", "a", None, None, None), (52, f"{prose(40)} {item} {prose(40)}", "b", None, None, None),
             (53, None, None, None, None, None), (54, "same words " * 60, "b", None, None, None)]
    folder = write(spark, rows, items=[(1, item)])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")], name
        left = {tuple(r) for r in docs.collect()}
        assert left <= set(rows)
        if name == "decontamination":
            assert {r[0] for r in left} - {0, 50} == set(range(1, 12)) and len({r[0] for r in left} & {0, 50}) == 1
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} <= {*range(12), 50}


def test_pipeline_without_documents(spark):
    assert corpus_pipeline.run(spark, write(spark, [])).count() == 0
