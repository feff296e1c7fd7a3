"""Equal strings found by sorting suffixes, against a plain search."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from rewardledger.llm import repeated_passages, suffix_order
from rewardledger.llm.suffix_order import equal_strings


def made_texts() -> dict[str, bytes]:
    """Texts made up for the test: few letters, one letter, a period, and long passages that differ late."""
    draw = random.Random(5)
    passage = bytes(draw.choices(b"abcd", k=700))
    late = [passage[:k] + b"#" + passage[k + 1 :] for k in (40, 290, 299, 300, 650)]
    return {"letters": bytes(draw.choices(b"ab", k=3000)), "one letter": b"a" * 900, "period": b"abcabcd" * 200,
            "late": b"".join([passage, *late, passage]), "high bytes": bytes(draw.choices(b"\x00\xff", k=2000)), "short": b"x" * 35}


@pytest.mark.parametrize("length", [35, 50, 300])
@pytest.mark.parametrize("name", made_texts())
def test_equal_strings_match_plain_search(name, length):
    text = made_texts()[name]
    starts = np.arange(max(0, len(text) - length + 1))
    want = defaultdict(set)
    for k in starts.tolist():
        want[text[k : k + length]].add(k)
    tied, group = equal_strings(text, starts, length)
    got = defaultdict(set)
    for k, g in zip(tied.tolist(), group.tolist(), strict=True):
        got[g].add(k)
    several = lambda groups: sorted(sorted(g) for g in groups if len(g) > 1)
    assert several(got.values()) == several(want.values())


def test_more_groups_than_fit_beside_the_key_are_sorted_too(monkeypatch):
    text = made_texts()["letters"]
    starts = np.arange(len(text) - 49)
    want = equal_strings(text, starts, 50)
    monkeypatch.setattr(suffix_order, "KEY_BITS", 63)
    monkeypatch.setattr(suffix_order, "STEP", 7)
    got = equal_strings(text, starts, 50)
    assert sorted(zip(want[0].tolist(), want[1].tolist(), strict=True)) == sorted(zip(got[0].tolist(), got[1].tolist(), strict=True))


def test_pieces_hold_every_string_once_and_equal_strings_meet():
    text = made_texts()["late"] + bytes(random.Random(6).choices(range(256), k=repeated_passages.SLICE)) + made_texts()["late"]
    seed_of, found = {}, []
    for begins, counts, seeds in repeated_passages.pieces(text, 50):
        for b, n, s in zip(begins.tolist(), counts.tolist(), seeds.tolist(), strict=True):
            found.extend(range(b, b + n))
            assert all(seed_of.setdefault(text[k : k + 50], s) == s for k in range(b, b + n))
    assert found == list(range(len(text) - 49))


def test_strings_shorter_than_what_is_sorted_directly_are_refused(spark):
    with pytest.raises(ValueError, match="length"):
        repeated_passages.remove_repeats(spark.createDataFrame([(1, "a")], "doc_id long, text string"), length=20)
