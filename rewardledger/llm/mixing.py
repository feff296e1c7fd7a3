"""Mix sources to target weights by Pareto order sampling.

Each source gets a target number of words. A document is wanted ``target / size of the
source`` times on average: the whole part of that is certain, and the rest is a chance.
For the rest, documents are ranked by their random odds divided by the odds of that
chance, and the first are taken until the source's target is reached. This gives
samples of a fixed size with unequal chances.

The ranking stops where a document is longer than what is left of the target. Then the document that fits
best is taken, and the ranking goes on with those that still fit, until none brings the source nearer to its target.

A source may hold most of the corpus, so its ranking is cut into slices: sums of
slices find the one in which the target is reached, and only that slice is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rewardledger.llm.common import free_name, uniform
from rewardledger.sources.store import stored

SLICES = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total: float, most: float) -> DataFrame:
    """Source, source_size and target of each source, from rows with ``source`` and ``size``.

    Sources in ascending order, null last, have the ``weights`` in turn. They share
    ``total`` times all sizes in proportion; no target exceeds ``most`` times its source's size,
    and what is over goes to the others in proportion.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # From here on there is one row a source.
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    sources = sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn).cast("double"))
    # A source is full where an equal share for each unit of weight exceeds its limit. Taking them by
    # rising limit, all sources from the first that isn't full on share what the full ones leave.
    rising = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum(most * F.col("source_size")).over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    share = (total * F.sum("source_size").over(Window.partitionBy()) - full) / left
    sources = sources.withColumn("share", share)
    open_ = F.when(F.col("share") * F.col("weight") <= most * F.col("source_size"), F.col("share"))
    level = F.coalesce(F.max(open_).over(Window.partitionBy()), F.lit(float("inf")))
    return sources.select("source", "source_size", F.least(most * F.col("source_size"), level * F.col("weight")).alias("target"))


#: What a step takes: units ranked before ``before`` that are no longer than ``longest``, or the one ranked ``only``.
STEP = "struct<before: double, longest: double, only: double>"


def taken_by(step: Column) -> Column:
    return (F.col("rank") < step["before"]) & (F.col("size") <= step["longest"]) | F.coalesce(F.col("rank") == step["only"], F.lit(False))


def left_over(units: DataFrame, gaps: DataFrame) -> DataFrame:
    """The ``units`` that no step took, with their source's ``gap``, for sources that still have one."""
    gaps = gaps.where("gap > 0").withColumnRenamed("source", "of")
    return units.join(gaps, F.col("source").eqNullSafe(F.col("of"))).where(~F.exists("steps", taken_by)).drop("of", "steps")


def with_step(gaps: DataFrame, found: DataFrame) -> DataFrame:
    """``gaps`` after one more step of the sources in ``found`` (``source``, ``step`` and the size ``taken``)."""
    found = found.select(F.col("source").alias("of"), F.col("step").cast(STEP).alias("step"), "taken")
    steps = F.when(F.col("step").isNull(), F.col("steps")).otherwise(F.array_append("steps", F.col("step")))
    return stored(gaps.join(found, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", (F.col("gap") - F.coalesce("taken", F.lit(0))).alias("gap"), steps.alias("steps")), "mix-gaps")


def take_ranked(units: DataFrame, gaps: DataFrame, longest: Column) -> DataFrame:
    """Take the first units by rank that fit into the gap together, passing over those above ``longest``."""
    rows = left_over(units, gaps).where(F.col("size") <= longest).withColumn("slice", F.floor(F.col("rank") * SLICES))
    whole = Window.partitionBy("source")
    up_to = whole.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy("source", "slice").agg(F.sum("size").alias("size"), F.first("gap").alias("gap"))
    slices = slices.withColumn("start", F.coalesce(F.sum("size").over(up_to), F.lit(0))).where("start <= gap")
    last = slices.groupBy(F.col("source").alias("of")).agg(F.max_by(F.struct(F.col("slice").alias("edge"), "start"), "slice").alias("last")).select("of", "last.*")
    edge = rows.join(last, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("edge")))
    sums = edge.withColumn("sum", F.col("start") + F.sum("size").over(whole.orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)))
    fits = F.col("sum") <= F.col("gap")
    # If all of the last slice fits, no unit comes after it.
    before = F.coalesce(F.min(F.when(~fits, F.col("rank"))), F.lit(2.0))
    found = sums.withColumn("longest", longest).groupBy("source").agg(
        F.struct(before.alias("before"), F.first("longest").alias("longest"), F.lit(None).cast("double").alias("only")).alias("step"),
        F.coalesce(F.max(F.when(fits, F.col("sum"))), F.first("start")).alias("taken"))
    return with_step(gaps, found.where("taken > 0"))


def take_best(units: DataFrame, gaps: DataFrame) -> DataFrame:
    """Take the unit that brings a source nearest to its target, where one brings it nearer.

    One that exceeds the gap ends the search, so it must come nearer than half of the longest that fits: more of those could do as well.
    """
    size, unit = F.col("size"), F.struct("size", "rank")
    best = left_over(units, gaps).groupBy("source").agg(
        F.first("gap").alias("gap"), F.min_by(unit, F.when(size <= F.col("gap"), F.struct(-size, "rank"))).alias("within"),
        F.min_by(unit, F.when(size > F.col("gap"), unit)).alias("above"))
    over = F.col("above.size") - F.col("gap")
    ends = over < F.coalesce(F.least(F.col("gap") - F.col("within.size"), F.col("within.size") / 2), F.col("gap"))
    best = best.select("source", F.when(ends, F.col("above")).otherwise(F.col("within")).alias("best")).where("best IS NOT NULL")
    return with_step(gaps, best.select("source", F.struct(F.lit(0.0).alias("before"), F.lit(0.0).alias("longest"), F.col("best.rank").alias("only")).alias("step"),
                                       F.col("best.size").alias("taken")))


def mix_sources(docs: DataFrame, size: Column, keys: list[str], *, source: str = "source",
                weights: tuple[float, ...] = (5, 2, 1), total: float = 1.5, most: float = 2.0,
                liking: Column | None = None, seed: int = 0) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``: how often the mix takes the document.

    ``size`` is a document's number of words, 0 or more. ``keys`` tell documents apart; rows
    that agree in them are taken together. ``liking`` (default 1) makes some documents of a
    source likelier than others; no document is taken more than ``most`` times, rounded up.
    Nulls form a source of their own. The same rows give the same mix in every run.
    Columns of those three names are replaced. An empty table gives an empty result.
    """
    names = {n: free_name(docs.columns, f"mix_{n}") for n in ("source", "size", "liking", "chance", "cut", "closing", "rate", "rank", "place")}
    docs = docs.drop("source_size", "target", "copies")
    liking = F.lit(1.0) if liking is None else liking.cast("double")
    rank_key = uniform(F.lit(seed), *map(F.col, keys))
    slim = stored(docs.select(F.col(source).alias("source"), size.cast("long").alias("size"), liking.alias("liking"),
                              rank_key.alias("chance")), "mix-sizes")
    sources = source_targets(slim, weights, total, most)
    liked = slim.groupBy("source").agg(F.sum(F.col("size") * F.col("liking")).alias("liked"))
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    sources = stored(sources.join(liked, same(sources, liked)).select(
        sources["*"], F.when(F.col("liked") > 0, F.col("target") / F.col("liked")).otherwise(0.0).alias("rate")), "mix-targets")

    def ranked(rows: DataFrame, liking: str, chance: str, rate: str) -> tuple[Column, Column]:
        """Certain copies, and the place from 0 to 1 in the order of odds; null where nothing is left to chance."""
        wanted = F.least(F.col(rate) * F.col(liking), F.lit(float(most)))
        rest, u = wanted - F.floor(wanted), F.col(chance)
        return F.floor(wanted), F.when(rest > 0, u * (1 - rest) / (u * (1 - rest) + rest * (1 - u)))

    rows = slim.join(sources, same(slim, sources)).drop(sources["source"])
    certain, rank = ranked(rows, "liking", "chance", "rate")
    rows = stored(rows.select("source", "size", "target", certain.alias("certain"), rank.alias("rank")), "mix-ranks")
    # Rows that are taken together are one unit. Empty ones don't bring a source nearer to its target.
    units = stored(rows.where("rank IS NOT NULL AND size > 0").groupBy("source", "rank").agg(F.sum("size").alias("size")), "mix-units")
    gaps = stored(rows.groupBy("source").agg((F.first("target") - F.sum(F.col("size") * F.col("certain"))).alias("gap"))
                  .withColumn("steps", F.array().cast(f"array<{STEP}>")), "mix-gaps")
    n_steps = lambda: gaps.agg(F.sum(F.size("steps"))).first()[0] or 0
    gaps, before = take_ranked(units, gaps, F.lit(float("inf"))), -1
    while before < (before := n_steps()):
        gaps = take_best(units, gaps)
        if n_steps() > before:
            gaps = take_ranked(units, gaps, F.col("gap"))
    # The first step takes most documents by their rank alone. The others fill a gap smaller than one document, so they took few.
    cut = F.coalesce(F.get("steps", F.lit(0))["before"], F.lit(0.0))
    some = gaps.where(F.size("steps") > 1 - (cut == 0).cast("int")).withColumnRenamed("source", "of")
    extra = units.join(some, F.col("source").eqNullSafe(F.col("of"))).where((F.col("rank") >= cut) & F.exists("steps", taken_by))
    extra = stored(extra.select(F.col("source").alias(names["closing"]), F.col("rank").alias(names["place"])), "mix-closing")
    cuts = gaps.select(F.col("source").alias("of"), cut.alias("cut"))
    plan = sources.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").select(
        F.col("source").alias(names["source"]), "source_size", "target", F.col("rate").alias(names["rate"]), F.col("cut").alias(names["cut"]))
    docs = docs.withColumns({names["liking"]: liking, names["chance"]: rank_key})
    docs = docs.join(stored(plan, "mix-plan"), F.col(source).eqNullSafe(F.col(names["source"])))
    certain, rank = ranked(docs, names["liking"], names["chance"], names["rate"])
    docs = docs.withColumn(names["rank"], rank)
    docs = docs.join(extra, F.col(source).eqNullSafe(F.col(names["closing"])) & (F.col(names["rank"]) == F.col(names["place"])), "left")
    chosen = F.coalesce(F.col(names["rank"]) < F.col(names["cut"]), F.lit(False)) | F.col(names["place"]).isNotNull()
    return docs.withColumn("copies", certain + chosen.cast("long")).drop(*names.values())
