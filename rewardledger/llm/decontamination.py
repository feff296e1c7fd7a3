"""Find training documents that contain items of a benchmark.

The items are the indexed side: for each word, the items that have it with their BM25
impact, and for each block of items the largest impact. An impact is a share of the item's own
score, so a passage that holds a whole item scores 1 whatever the item's length. Every
passage of every document is a query. Block-max WAND skips items, and whole blocks,
whose bounds can't reach the threshold, and retrieves all that reach it. A retrieved item is then
verified: its question's word shingles and its answer's words must occur in the passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardledger.llm.shingles import WordHasher, word_shingles

K1, B = 1.2, 0.75
#: Items in a block, and items that are searched in one pass over the documents.
BLOCK, ITEMS = 4, 2048


class ImpactIndex:
    """An inverted index of items with BM25 impacts and the largest impact of each term in each block of items."""

    def __init__(self, items: list[np.ndarray], threshold: float):
        self.threshold = threshold - 1e-6
        lengths = np.array([max(1, len(i)) for i in items])
        found = [np.unique(i, return_counts=True) for i in items]
        owner = np.repeat(np.arange(len(items)), [len(w) for w, _ in found])
        words, times = (np.concatenate([np.empty(0, t), *(f[k] for f in found)]) for k, t in ((0, np.uint64), (1, np.int64)))
        self.words, term, spread = np.unique(words, return_inverse=True, return_counts=True)
        rarity = np.log1p((len(items) - spread + 0.5) / (spread + 0.5))[term]
        impact = rarity * times * (K1 + 1) / (times + K1 * (1 - B + B * lengths[owner] / lengths.mean())) if len(items) else rarity
        impact = impact / np.bincount(owner, impact, len(items))[owner]
        cuts = np.cumsum([len(w) for w, _ in found])[:-1]
        self.items = list(zip(np.split(term, cuts), np.split(impact, cuts), strict=True)) if len(items) else []
        self.tops = np.zeros((len(self.words), -(-len(items) // BLOCK)), np.float32)
        np.maximum.at(self.tops, (term, owner // BLOCK), impact)
        self.most = self.tops.max(1, initial=0)
        self.asked = np.zeros(len(self.words), bool)

    def terms(self, words: np.ndarray) -> np.ndarray:
        """The number of each word in the index, -1 for others."""
        if not len(self.words):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at, -1)

    def search(self, words: np.ndarray, step: int) -> list[tuple[int, int, float]]:
        """Passages of ``2 * step`` words, one at every ``step``, with the items that reach the threshold for them.

        The largest impacts of a passage's terms anywhere bound what any item can score for it, and
        those in a block what the block's items can. Only items of blocks that can reach the threshold are
        scored. Returns passage number, item and score.
        """
        terms, n = self.terms(words), len(self.words)
        at = np.flatnonzero(terms >= 0)
        first = at // step * n + terms[at]
        keys = np.unique(np.concatenate([first, first[at >= step] - n]))
        if not len(keys):
            return []
        passage, terms = np.divmod(keys, n)
        live = (np.bincount(passage, self.most[terms]) >= self.threshold)[passage]
        passage, terms = passage[live], terms[live]
        if not len(terms):
            return []
        cuts = np.append(np.flatnonzero(np.diff(passage, prepend=-1)), len(terms))
        found = []
        for k, block in np.argwhere(np.add.reduceat(self.tops[terms], cuts[:-1]) >= self.threshold):
            query = terms[cuts[k] : cuts[k + 1]]
            self.asked[query] = True
            for item in range(block * BLOCK, min(len(self.items), (block + 1) * BLOCK)):
                held, impacts = self.items[item]
                if (score := float(impacts[self.asked[held]].sum())) >= self.threshold:
                    found.append((int(passage[cuts[k]]), item, score))
            self.asked[query] = False
        return found


class LeakFinder:
    """Finds and verifies items in texts. ``items`` are (id, question, answer); nulls count as empty."""

    def __init__(self, items: list[tuple], threshold: float, overlap: float, shingle: int):
        self.overlap, self.hasher = overlap, WordHasher(lower=True, plain=True)
        hashes = lambda k: list(self.hasher((i[k] or "").encode() for i in items))
        self.ids, questions, self.answers = [i[0] for i in items], hashes(1), hashes(2)
        self.questions = [(np.unique(word_shingles(q, shingle)), min(shingle, len(q))) for q in questions]
        whole = [np.concatenate(x) for x in zip(questions, self.answers, strict=True)]
        self.index = ImpactIndex(whole, threshold)
        #: Passages overlap by the longest item, so that none is cut in all of them.
        self.step = max(map(len, whole), default=0) or 1

    def verified(self, item: int, passage: np.ndarray) -> tuple[float, float]:
        """Shares of the question's shingles and of the answer's words that the passage has; 1 for an empty part."""
        (question, size), answer = self.questions[item], self.answers[item]
        return (float(np.isin(question, word_shingles(passage, size)).mean()) if size else 1.0,
                float(np.isin(answer, passage).mean()) if len(answer) else 1.0)

    def leaks(self, texts: Iterator[bytes]) -> Iterator[list[tuple]]:
        """For each text, the items in it: id, score, question's and answer's overlap, the passage's first word."""
        for words in self.hasher(texts):
            best = {}
            for k, item, score in self.index.search(words, self.step):
                start = k * self.step
                question, answer = self.verified(item, words[start : start + 2 * self.step])
                if min(question, answer) >= self.overlap and (item not in best or best[item][1] < score):
                    best[item] = (self.ids[item], score, question, answer, start)
            yield list(best.values())


def finders(items: DataFrame, item_id: str, question: Column, answer: Column, threshold: float, overlap: float, shingle: int) -> Iterator[LeakFinder]:
    """Finders of at most ``ITEMS`` items each, so that what a task receives is bounded however large the benchmark is."""
    items = items.select(F.col(item_id), question, answer)
    parts = max(1, -(-items.count() // ITEMS))
    held = []
    for row in items.orderBy(item_id).toLocalIterator() if parts > 1 else items.collect():
        if len(held) == ITEMS:
            yield LeakFinder(held, threshold, overlap, shingle)
            held = []
        held.append(tuple(row))
    yield LeakFinder(held, threshold, overlap, shingle)


def find_leaks(docs: DataFrame, items: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", item_id: str = "item_id",
               question: Column, answer: Column, threshold: float = 0.5, overlap: float = 0.6, shingle: int = 5) -> DataFrame:
    """One row for each document and item in it: ids, score, question_overlap, answer_overlap, first_word.

    A passage must reach ``threshold`` of the item's own BM25 score, and hold ``overlap`` of the question's word
    shingles and of the answer's words. Case and ASCII marks don't count. Null and empty texts hold nothing; an item without
    words is never found. Repeated documents or items give repeated rows. Other columns are ignored.
    """
    docs = docs.select(id_col, text_col)
    kinds = [docs.schema[id_col].dataType.simpleString(), items.schema[item_id].dataType.simpleString()]
    out = f"`{id_col}` {kinds[0]}, `{item_id}` {kinds[1]}, score double, question_overlap double, answer_overlap double, first_word long"
    names, found = [id_col, item_id, "score", "question_overlap", "answer_overlap", "first_word"], None
    for finder in finders(items, item_id, question, answer, threshold, overlap, shingle):

        def find(batches: Iterator[pa.RecordBatch], finder: LeakFinder = finder) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaks = list(finder.leaks(texts_of(batch[text_col])))
                flat = [x for some in leaks for x in some]
                owner = pa.array([k for k, some in enumerate(leaks) for _ in some], pa.int64())
                if flat:
                    yield pa.RecordBatch.from_arrays([batch[id_col].take(owner), *map(pa.array, zip(*flat, strict=True))], names)

        part = docs.mapInArrow(find, out)
        found = part if found is None else found.union(part)
    return found


def without_leaks(docs: DataFrame, items: DataFrame, *, text_col: str = "text", item_id: str = "item_id",
                  question: Column, answer: Column, threshold: float = 0.5, overlap: float = 0.6, shingle: int = 5) -> DataFrame:
    """The rows of ``docs`` whose text holds no item, unchanged; see ``find_leaks``."""
    for finder in finders(items, item_id, question, answer, threshold, overlap, shingle):

        def clean(batches: Iterator[pa.RecordBatch], finder: LeakFinder = finder) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not x for x in finder.leaks(texts_of(batch[text_col]))], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def texts_of(column: pa.Array) -> Iterator[bytes]:
    for text in column.cast(pa.binary()):
        yield text.as_py() or b""
