"""How document filters overlap: what each one removes depends on those applied before it.

For each part of the corpus and each filter, the ids of failing documents are kept as a sorted posting list, cut into ranges of
ids. Unions and differences of lists are merged range by range, and the sizes of the results are added up. From the
sizes for every set of earlier filters follow the figures for every order of the filters, without filtering once.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rewardledger.llm.shingles import WordHasher

#: Ids of one range, so that no list has more entries than this.
RANGE = 1 << 16
#: Stands for a null id, before all others.
NO_ID = -(1 << 63)
SIGNALS = "doc_id long, n_words long, n_distinct long, n_capitals long, n_chars long, has_symbol boolean, digest binary"


def text_signals(docs: DataFrame, symbols: str, carry: list[str] = ()) -> DataFrame:
    """Per document: words, distinct words, capitals A to Z, code points, whether one of ``symbols`` (ASCII) occurs, and a 128-bit digest.

    A null text is an empty one. ``carry`` names further string columns to keep.
    """
    marked = np.zeros(256, bool)
    marked[list(symbols.encode())] = True

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(lower=False)
        for batch in batches:
            texts = [(t.as_py() or "").encode() for t in batch["text"]]
            rows = []
            for text, words in zip(texts, hasher(texts), strict=True):
                raw = np.frombuffer(text, np.uint8)
                rows.append((len(words), len(np.unique(words)), np.count_nonzero(raw - np.uint8(65) < 26), np.count_nonzero(raw & 0xC0 != 0x80),
                             bool(marked[raw].any()), hashlib.blake2b(text, digest_size=16).digest()))
            columns = list(zip(*rows, strict=True)) or [()] * 6
            kinds = [pa.int64()] * 4 + [pa.bool_(), pa.binary()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns, kinds), *(batch[c] for c in carry)],
                                             [f.split()[0] for f in SIGNALS.split(", ")] + list(carry))

    return docs.select(F.col("doc_id").cast("long"), "text", *carry).mapInArrow(read, SIGNALS + "".join(f", `{c}` string" for c in carry))


def mark_copies(signals: DataFrame, name: str = "copy") -> DataFrame:
    """``signals`` with a column that tells whether a document with a smaller id has the same text; no id is the greatest.

    Only the first id of each text is joined back, on the id, so a text with many copies costs no task more than others.
    """
    first = signals.groupBy(F.col("digest").alias("_digest")).agg(F.min("doc_id").alias("_first"))
    same = (F.col("doc_id").eqNullSafe(F.col("_first"))) & (F.col("digest") == F.col("_digest"))
    return signals.join(first, same, "left").select(*signals.columns, F.col("_digest").isNull().alias(name))


def posting_lists(docs: DataFrame, filters: dict[str, Column], groups: dict[str, Column], part: Column, doc_id: str = "doc_id") -> DataFrame:
    """Per part and range of ids: the number of documents, and the sorted ids of those that fail each filter and of each group.

    ``filters`` and ``groups`` are conditions on ``docs``; a null one doesn't hold. Rows of a part with the same id, null
    included, are one document, for which a condition holds if it does for any row.
    """
    conditions = {**filters, **groups}
    rows = docs.select(part.alias("part"), F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("id"),
                       *[F.coalesce(c, F.lit(False)).alias(f"c{k}") for k, c in enumerate(conditions.values())])
    single = rows.groupBy("id", "part").agg(*[F.max(f"c{k}").alias(f"c{k}") for k in range(len(conditions))])
    return single.groupBy("part", F.floor(F.col("id") / RANGE).alias("id_range")).agg(
        F.count("*").alias("docs"),
        *[F.sort_array(F.collect_list(F.when(F.col(f"c{k}"), F.col("id")))).alias(name) for k, name in enumerate(conditions)])


def found_in(ids: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether each of the sorted ``ids`` is in the sorted ``other``. The shorter list gallops through the longer one."""
    if len(ids) <= len(other):
        at = np.searchsorted(other, ids)
        return other[np.minimum(at, len(other) - 1)] == ids if len(other) else np.zeros(len(ids), bool)
    at = np.searchsorted(ids, other)
    inside = at < len(ids)
    hit = np.zeros(len(ids), bool)
    hit[at[inside][ids[at[inside]] == other[inside]]] = True
    return hit


def merged(ids: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The union of two sorted lists, sorted."""
    new = other[~found_in(other, ids)]
    return np.insert(ids, np.searchsorted(ids, new), new)


def overlap_sizes(lists: DataFrame, filters: list[str], groups: list[str]) -> DataFrame:
    """For each part, filter and set of other filters: what is gone before it, and what it removes then.

    ``before`` is the set as a bit mask in the order of ``filters``. ``lists`` come from ``posting_lists``.
    """
    n = len(filters)
    sizes = ["docs", "fails", "gone", "removed", *[f"removed_{k}" for k in range(len(groups))]]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                failing = [np.asarray(batch[f][k].values, np.int64) for f in filters]
                inside = [np.asarray(batch[g][k].values, np.int64) for g in groups]
                union = {0: np.zeros(0, np.int64)}
                for mask in range(1, 1 << n):
                    top = mask.bit_length() - 1
                    union[mask] = merged(union[mask ^ 1 << top], failing[top])
                rows = []
                for f, mask in itertools.product(range(n), range(1 << n)):
                    if not mask >> f & 1:
                        removed = failing[f][~found_in(failing[f], union[mask])]
                        rows.append((filters[f], mask, batch["docs"][k].as_py(), len(failing[f]), len(union[mask]), len(removed),
                                     *(int(np.count_nonzero(found_in(removed, g))) for g in inside)))
                columns = [pa.array(c) for c in zip(*rows, strict=True)]
                part = pa.array([batch["part"][k].as_py()] * len(rows), pa.string())
                yield pa.RecordBatch.from_arrays([part, *columns], ["part", "filter", "before", *sizes])

    found = lists.select(F.col("part").cast("string"), "docs", *filters, *groups).mapInArrow(
        merge, "part string, filter string, before long, " + ", ".join(f"{c} long" for c in sizes))
    return found.groupBy("part", "filter", "before").agg(*[F.sum(c).alias(c) for c in sizes])


def audit_filters(docs: DataFrame, filters: dict[str, Column], groups: dict[str, Column], part: Column, doc_id: str = "doc_id") -> DataFrame:
    """What each filter does at each step of every order of all filters, per part of the corpus.

    ``filters`` maps names to conditions that hold for failing documents, and ``groups`` maps names of result columns to
    conditions on documents whose loss is counted (see ``posting_lists`` for nulls and repeated ids). The number of orders is the
    factorial of the number of filters, so audit a handful at a time.

    Returns part, filter_order (names joined), step (from 1), filter, kept (documents left after the step), removed, redundant (failing
    documents removed earlier), unique_fails (documents that fail this filter alone), a column for each group, and
    shapley (removed, summed over all orders). An empty table gives an empty result; parts without failing documents have zeros.
    """
    names, every = list(filters), (1 << len(filters)) - 1
    taken = [f"f{k}" for k in range(len(names))], [f"g{k}" for k in range(len(groups))]
    lists = posting_lists(docs, dict(zip(taken[0], filters.values())), dict(zip(taken[1], groups.values())), part, doc_id)
    sizes = overlap_sizes(lists, *taken)
    steps = []
    for order in itertools.permutations(range(len(names))):
        before = 0
        for step, f in enumerate(order, 1):
            steps.append(("".join(names[k] for k in order), step, names[f], taken[0][f], before, before == every ^ 1 << f))
            before |= 1 << f
    # A row for each step of each order, whatever the corpus has.
    steps = F.broadcast(docs.sparkSession.createDataFrame(steps, "filter_order string, step int, name string, filter string, before long, last boolean"))
    of_filter = Window.partitionBy("part", "filter")
    return sizes.join(steps, ["filter", "before"]).select(
        "part", "filter_order", "step", F.col("name").alias("filter"), (F.col("docs") - F.col("gone") - F.col("removed")).alias("kept"), "removed",
        (F.col("fails") - F.col("removed")).alias("redundant"), F.max(F.when(F.col("last"), F.col("removed"))).over(of_filter).alias("unique_fails"),
        *[F.col(f"removed_{k}").alias(name) for k, name in enumerate(groups)], F.sum("removed").over(of_filter).alias("shapley"))
