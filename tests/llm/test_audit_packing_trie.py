"""Filter audit, packing and the conversation trie against plain versions. All texts and chat turns are made up for the tests."""

from __future__ import annotations

import itertools
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rewardledger.llm import conversation_trie, filter_audit, packing, token_ids

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, part string, digest string, key string"
TEXTS = ["", " ", "one", "One TWO three", "a b a b a b", "x # y", "LOUD", "a  b ", " lead", "tab \t é\n\nnext\n line", "<|endoftext|> as text", "wide　space  x"]


def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Nulls, empty and long texts, copies, and an id far from the others."""
    draw = random.Random(5)
    texts = [*TEXTS, *(" ".join(draw.choices(["red", "Blue", "GREEN", "sea,", "sky."], k=n)) for n in (3, 90, 7000))]
    out = [(k * 7, t, "ab"[k % 2], None, None, "k") for k, t in enumerate(texts * 2)]
    return [*out, (5_000_000_000, texts[3], None, "p", None, None), (1, None, None, None, "d", None), (2, None, "b", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def failures(rows: list[tuple]) -> dict:
    """The filters that each document fails."""
    found, seen = {}, set()
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        words = WORD.findall(text or "")
        checks = {"s": len(words) < 3, "r": 2 * len(set(words)) < len(words), "c": (text or "") in seen}
        seen.add(text or "")
        found[doc_id] = {name for name, fails in checks.items() if fails}
    return found


def test_filter_audit_matches_filtering_in_every_order(spark, docs, rows):
    signals = filter_audit.mark_copies(filter_audit.text_signals(docs, "#", ["lang"]))
    filters = {"s": F.col("n_words") < 3, "r": 2 * F.col("n_distinct") < F.col("n_words"), "c": F.col("copy")}
    audit = lambda df: filter_audit.audit_filters(df, filters, {"marked": F.col("has_symbol")}, F.coalesce("lang", F.lit("")))
    fails, want, shapley = failures(rows), {}, Counter()
    parts = defaultdict(list)
    for doc_id, text, lang, *_ in rows:
        parts[lang or ""].append((doc_id, "#" in (text or "")))
    for part, members in parts.items():
        for order in itertools.permutations("src"):
            left = members
            for step, name in enumerate(order, 1):
                gone = [m for m in left if name in fails[m[0]]]
                left = [m for m in left if name not in fails[m[0]]]
                shapley[part, name] += len(gone)
                all_failing = sum(name in fails[m[0]] for m in members)
                want[part, "".join(order), step] = (name, len(left), len(gone), all_failing - len(gone), sum(fails[m[0]] == {name} for m in members), sum(m[1] for m in gone))
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit(signals).collect()}
    assert got == {k: (*v, shapley[k[0], v[0]]) for k, v in want.items()}
    assert audit(signals.limit(0)).count() == 0


def test_posting_lists_hold_failing_ids(spark):
    rows = [(3, True), (3, False), (None, True), (None, True), (70_000, True), (1, None)]
    lists = filter_audit.posting_lists(spark.createDataFrame(rows, "doc_id long, bad boolean"), {"bad": F.col("bad")}, {}, F.lit("all"))
    assert sorted((r.docs, r.bad) for r in lists.collect()) == [(1, [filter_audit.NO_ID]), (1, [70_000]), (2, [3])]


def test_merges_match_sets():
    draw = np.random.default_rng(1)
    for a, b in itertools.product((0, 1, 5, 300), repeat=2):
        x, y = (np.unique(draw.integers(0, 400, n)) for n in (a, b))
        assert filter_audit.found_in(x, y).tolist() == [v in set(y.tolist()) for v in x.tolist()]
        assert filter_audit.merged(x, y).tolist() == sorted({*x.tolist(), *y.tolist()})


def test_batch_encoder_equals_the_library(monkeypatch, rows):
    monkeypatch.setattr(token_ids, "GROUP_BYTES", 100)
    small = token_ids.TextEncoder(tokenizer(), limit=3)
    texts = [r[1] for r in rows]
    for _ in range(2):
        assert [x.tolist() for x in small(pa.array(texts))] == [small.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert list(small(pa.array([], pa.string()))) == []


def test_packing_loses_and_repeats_nothing(docs, rows):
    length = 64
    pieces = packing.pack_documents(docs, tokenizer(), 1, length=length).cache()
    found, encode = pieces.collect(), token_ids.encoder(tokenizer()).tokenizer.encode
    want = {r[0]: [*encode(r[1] or "", add_special_tokens=False).ids, 1] for r in rows}
    ids = lambda r: np.frombuffer(r.ids, "<u4").tolist()
    for r in found:
        assert ids(r) == want[r.doc_id][r.start : r.start + r.length] and r.doc_tokens == len(want[r.doc_id])
    sequences = defaultdict(list)
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == len(sequences[r.sequence_id])
        sequences[r.sequence_id] += ids(r)
    total = sum(map(len, want.values()))
    assert Counter(r.doc_id for r in found if r.start == 0) == Counter(dict.fromkeys(want, 1))
    assert [len(sequences[k]) for k in range(len(sequences))] == [length] * (total // length) + [total % length] * (total % length > 0)
    assert {r.sequence_id: ids(r) for r in packing.read_sequences(pieces).collect()} == sequences
    assert packing.pack_documents(docs.limit(0), tokenizer(), 1).count() == 0


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_neighbours_on_the_curve_are_neighbours_in_space(dimensions, bits):
    grid = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions, indexing="ij"), -1).reshape(-1, dimensions)
    keys = packing.hilbert_keys(grid, bits)
    assert sorted(keys) == list(range(len(grid)))
    assert set(np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(1)) == {1}


def test_related_documents_share_sequences(spark):
    """Two topics with words of their own, mixed in the input. In random order, about one sequence in eight would have one topic alone."""
    draw = random.Random(2)
    topics = [[f"{t}{k}" for k in range(40)] for t in ("sun", "rock")]
    docs = spark.createDataFrame([(k, " ".join(draw.choices(topics[k % 2], k=50))) for k in range(200)], "doc_id long, text string")
    together = defaultdict(set)
    for r in packing.pack_documents(docs, tokenizer(), 1, length=512).collect():
        together[r.sequence_id].add(r.doc_id % 2)
    assert sum(len(t) == 1 for t in together.values()) > 0.35 * len(together)


CHATS = [(1, 0, "user", "hi there"), (1, 1, "bot", "a b c"), (2, 0, "user", "hi there"), (2, 1, "bot", "a b c"), (2, 2, "user", "more"), (3, 5, "user", "hi there"),
         (4, None, None, None), (4, 0, "user", "x"), (4, 0, "bot", "x"), (5, None, "", ""), (5, None, "", ""), (None, 0, "user", "nobody")]


def plain_trie(chats: list[tuple], without_turns: list[int]) -> set[tuple]:
    convs = {c: [] for c in without_turns}
    for c, turn, role, text in sorted(chats, key=lambda r: (r[0] or 0, r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        if c is not None:
            convs.setdefault(c, []).append((role or "", text or ""))
    members = defaultdict(list)
    for c, turns in sorted(convs.items()):
        for k in range(len(turns) + 1):
            members[tuple(turns[:k])].append(c)
    leaves, saved, children = Counter(), Counter(), Counter(n[:-1] for n in members if n)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(WORD.findall(node[-1][1])) if node else 0
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return {(m[0], len(n), members[n[:-1]][0] if n else None, len(m), children[n], leaves[n], saved[n]) for n, m in members.items()}


def trie_rows(spark, chats, without_turns=()):
    turns = spark.createDataFrame(chats, "conv_id long, turn long, role string, text string").withColumn("depth", F.lit("clash"))
    convs = spark.createDataFrame([(c,) for c in without_turns], "conv_id long")
    nodes, ends = conversation_trie.prefix_trie(turns, convs)
    return turns, nodes.cache(), ends


def test_trie_matches_plain_version(spark):
    turns, nodes, ends = trie_rows(spark, CHATS, [5, 9])
    assert {(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens) for r in nodes.collect()} == plain_trie(CHATS, [5, 9])
    assert {r.conv_id: r.node.depth for r in ends.collect()} == {1: 2, 2: 3, 3: 1, 4: 3, 5: 2, 9: 0}
    texts = {(r.conv_id, r.depth): r.text for r in conversation_trie.node_turns(nodes, turns).collect()}
    assert texts[1, 2] == "a b c" and texts[1, 0] is None
    assert trie_rows(spark, [])[1].count() == 0


def test_long_chains_are_contracted_in_slices(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "SLICE", 8)
    chats = [(c, k, "user", f"turn {k}" if k < 30 + c else f"{c} {k}") for c in (1, 2) for k in range(45)]
    _, nodes, _ = trie_rows(spark, chats)
    assert {(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens) for r in nodes.collect()} == plain_trie(chats, [])
