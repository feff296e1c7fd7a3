"""Find equal strings in a block of text by sorting its suffixes.

Suffixes are sorted by their first bytes. Those that still tie are settled by ranks computed beforehand for a difference cover:
positions chosen so that any two suffixes reach two of them after the same few bytes. However long a tie is, comparing two
suffixes then takes one look at two ranks, and ranks are kept for a fifth of the positions only.
"""

from __future__ import annotations

from itertools import product

import numpy as np

#: Positions whose remainder by PERIOD is in COVER have ranks. Every remainder is a difference of two numbers in COVER.
PERIOD, COVER = 31, [1, 5, 11, 24, 25, 27]
#: This many bytes are sorted directly; at least PERIOD.
DIRECT = 35
#: They are sorted so many at a time, which leaves 24 bits of a 64-bit number for groups of ties.
STEP, KEY_BITS = 5, 40

COVERED = np.isin(np.arange(PERIOD), COVER)
#: After how many bytes suffixes at two remainders both reach the cover.
SHIFT = np.zeros((PERIOD, PERIOD), np.int64)
for one, other in product(range(PERIOD), repeat=2):
    SHIFT[one, other] = next(d for d in range(PERIOD) if COVERED[(one + d) % PERIOD] and COVERED[(other + d) % PERIOD])


def refine(tied: np.ndarray, rank: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Sort members of equal rank by ``key`` (0 to 2 ** 40 - 1), update ``rank``, and return those that still tie, in order.

    A rank is the place of the first member that has it, so members without ties keep theirs for good.
    """
    if not len(tied):
        return tied
    old = rank[tied]
    # Members are in order of rank already, so their groups can be numbered and sorted with the key as one number.
    group = np.append(0, np.cumsum(old[1:] != old[:-1])).astype(np.uint64)
    fits = int(group[-1]) < 1 << (64 - KEY_BITS)
    order = np.argsort(group << np.uint64(KEY_BITS) | key.astype(np.uint64)) if fits else np.lexsort((key, group))
    tied, old, key = tied[order], old[order], key[order]
    head = np.append(True, old[1:] != old[:-1])
    new = head | np.append(True, key[1:] != key[:-1])
    place = np.arange(len(tied))
    rank[tied] = old + np.maximum.accumulate(place * new) - np.maximum.accumulate(place * head)
    return tied[~(new & np.append(new[1:], True))]


def equal_strings(text: bytes, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which strings of ``length`` bytes (35 or more) at ``starts`` may have equals, and the number of each one's group.

    Equal strings have the same number and stand side by side; numbers ascend from 0. Strings that differ from all
    others are left out, or have a number of their own.
    """
    padded = text + bytes(3 * length + 2 * PERIOD + DIRECT)
    words = np.ndarray((len(padded) - 7,), ">u8", padded, strides=(1,))
    read = lambda at: words[at].astype(np.uint64)

    rank, tied = np.zeros(len(starts), np.int64), np.arange(len(starts))
    for k in range(0, DIRECT, STEP):
        tied = refine(tied, rank, read(starts[tied] + k) >> np.uint64(64 - KEY_BITS))
    if not len(tied):
        return tied, tied

    ranks = cover_ranks(read, starts[tied], len(padded), length)
    rest, side = tied, np.zeros(len(starts), np.int8)
    while len(rest):
        # Compare all members of a group with one of them; those equal to it are done.
        heads = np.flatnonzero(np.append(True, np.diff(rank[rest]) != 0))
        sizes = np.diff(np.append(heads, len(rest)))
        a, b = starts[rest], np.repeat(starts[rest[heads + sizes // 2]], sizes)
        shift = SHIFT[a % PERIOD, b % PERIOD]
        side[rest] = np.sign(ranks[a + shift] - ranks[b + shift]) + 1
        rest = refine(rest, rank, side[rest])
        rest = rest[side[rest] != 1]

    tied = tied[np.argsort(rank[tied], kind="stable")]
    new = np.zeros(len(tied) - 1, bool)
    for k in [*range(0, length - 8, 8), length - 8]:
        word = read(starts[tied] + k)
        new |= word[1:] != word[:-1]
    return tied, np.append(0, np.cumsum(new))


def cover_ranks(read, starts: np.ndarray, size: int, length: int) -> np.ndarray:
    """Ranks, by ``length`` bytes or more, of the cover's positions that comparing suffixes at ``starts`` can need."""
    reach = np.zeros(size + 1, np.int32)
    np.add.at(reach, starts, 1)
    np.add.at(reach, np.minimum(starts + 2 * length + PERIOD, size - DIRECT), -1)
    places = np.flatnonzero(np.cumsum(reach) > 0)
    places = places[COVERED[places % PERIOD]]
    rank, tied = np.zeros(len(places), np.int64), np.arange(len(places))
    for k in range(0, DIRECT, STEP):
        tied = refine(tied, rank, read(places[tied] + k) >> np.uint64(64 - KEY_BITS))
    ranks, depth = np.full(size + 2 * length + PERIOD, -1), DIRECT
    ranks[places] = rank
    while depth < length:
        # A whole number of periods further on, the cover has a position again.
        step = depth // PERIOD * PERIOD
        tied = refine(tied, rank, ranks[places[tied] + step] + 1)
        ranks[places] = rank
        depth += step
    return ranks
