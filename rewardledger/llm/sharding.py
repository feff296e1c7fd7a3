"""Assign documents to shards on a consistent-hash ring with bounded loads.

The ring has a fixed number of places and, for each shard, many virtual nodes. A
document's key decides its place, and the next virtual node clockwise names the shard.
A place that would overfill its shard goes on clockwise to the next shard with
room. So no shard exceeds the mean load by more than ``slack``, and when a shard is
added, most documents stay where they are.

Only the load of each place reaches Spark's driver: a fixed number of rows,
however many documents there are.
"""

from __future__ import annotations

import bisect
import hashlib
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rewardledger.llm.common import free_name

PLACES = 1 << 16


def point(*of: int) -> int:
    """A fixed pseudo-random place on the ring, finer than the places of keys."""
    return int.from_bytes(hashlib.blake2b(repr(of).encode(), digest_size=8).digest()) % (PLACES << 16)


def fill_ring(loads: dict[int, int], n_shards: int, slack: float = 0.002, virtual: int = 64) -> dict[int, int]:
    """The shard of each place that has a load.

    Heavy places are placed first, in classes of a factor two, so that small changes
    of the loads rarely change the order. A place that fits nowhere (heavier than the room
    that is left) goes to the emptiest shard.
    """
    ring = sorted((point(s, v), s) for s in range(n_shards) for v in range(virtual))
    points = [p for p, _ in ring]
    room = [math.ceil((1 + slack) * sum(loads.values()) / n_shards)] * n_shards
    found = {}
    for place in sorted(loads, key=lambda p: (-loads[p].bit_length(), point(p))):
        at, load = bisect.bisect_left(points, place << 16), loads[place]
        clockwise = (ring[(at + k) % len(ring)][1] for k in range(len(ring)))
        shard = next((s for s in clockwise if room[s] >= load), None)
        if shard is None:
            shard = max(range(n_shards), key=lambda s: (room[s], -s))
        room[shard] -= load
        found[place] = shard
    return found


def shard_documents(docs: DataFrame, n_shards: int, size: Column, keys: list[str], slack: float = 0.002) -> DataFrame:
    """``docs`` with ``shard`` (0 to n_shards - 1) and ``slot`` (its number in the shard, gapless from 0).

    ``size`` is a document's load, a positive whole number. ``keys`` decide its place on
    the ring; they should tell documents apart, as rows with equal keys stay together.
    Nulls are keys like others. ``docs`` is read twice, so pass a stored table where it is
    costly to compute. Columns of ``docs`` named ``shard`` or ``slot`` are replaced. An
    empty table gives an empty result.
    """
    spark, place, before = docs.sparkSession, free_name(docs.columns, "place"), free_name(docs.columns, "before")
    docs = docs.drop("shard", "slot").withColumn(place, F.pmod(F.xxhash64(*keys), F.lit(PLACES)).cast("int"))
    loads = docs.groupBy(place).agg(F.sum(size).cast("long"), F.count("*")).collect()
    shards = fill_ring({p: load for p, load, _ in loads}, n_shards, slack)
    taken, plan = [0] * n_shards, []
    for p, _, count in sorted(loads):
        plan.append((p, shards[p], taken[shards[p]]))
        taken[shards[p]] += count
    in_place = Window.partitionBy(place).orderBy(*keys)
    # The plan has at most PLACES rows, so it is always small enough to broadcast.
    plan = F.broadcast(spark.createDataFrame(plan, f"`{place}` int, shard int, `{before}` long"))
    return (docs.withColumn("slot", F.row_number().over(in_place) - 1).join(plan, place)
            .withColumn("slot", F.col("slot") + F.col(before)).drop(place, before))
