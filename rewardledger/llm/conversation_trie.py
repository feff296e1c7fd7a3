"""The prefix trie of all conversations: how many share their first turns, and what sharing saves.

A node stands for a sequence of first turns. Its key is a 128-bit hash of that sequence, so each turn of each conversation
names its node and the parent without being compared with others. Totals of subtrees come from tree contraction: rounds of joins
take off all leaves at once (rake) and cut single nodes out of unary chains (compress), so that a chain of any length takes
a number of rounds that grows with its logarithm. Afterwards the nodes that were cut out get their totals back in reverse order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rewardledger.llm.common import n_words
from rewardledger.sources.store import stored

#: Turns of a long conversation are numbered in slices about this long, so that no task holds it whole.
SLICE = 1024
BEFORE = (Window.unboundedPreceding, -1)


def carried(rows: DataFrame, total: Column, name: str) -> DataFrame:
    """``rows`` with the total over all earlier slices of the same conversation; null in a first slice."""
    slices = rows.groupBy("conv_id", "slice").agg(total.alias("_total"))
    running = {"count": F.sum, "xor": F.bit_xor}
    how = running["xor" if name.startswith("xor") else "count"]
    earlier = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(*BEFORE)
    # Ordinary conversations have one slice, so hardly any row is left to join.
    later = slices.withColumn(name, how("_total").over(earlier)).where(F.col(name).isNotNull()).drop("_total")
    return rows.join(later, ["conv_id", "slice"], "left")


def numbered_turns(turns: DataFrame) -> DataFrame:
    """conv_id, slice, place (from 1), role and text of every turn.

    Turns are ordered by ``turn``, null first, and equal ones by role and text. A null role or text is an empty one. Rows without a
    conv_id belong to no conversation and are left out. Repeated rows are turns of their own. Other columns are ignored.
    """
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.floor(F.col("turn") / SLICE), F.lit(-(1 << 62))).alias("slice"))
    here = Window.partitionBy("conv_id", "slice").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    rows = rows.withColumn("_here", F.row_number().over(here))
    return carried(rows, F.count("*"), "count").select(
        "conv_id", "slice", (F.col("_here") + F.coalesce("count", F.lit(0))).cast("long").alias("place"), "role", "text")


def prefixes(turns: DataFrame) -> DataFrame:
    """For every turn: its node, the node's parent and the words of its text."""
    turns = stored(numbered_turns(turns).select(
        "conv_id", "slice", "place", F.xxhash64("place", "role", "text").alias("a"), F.xxhash64("text", "role", "place").alias("b"),
        n_words(F.col("text")).alias("words")), "numbered-turns")
    here = Window.partitionBy("conv_id", "slice").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = turns.select("*", F.bit_xor("a").over(here).alias("_a"), F.bit_xor("b").over(here).alias("_b"))
    for c in "ab":
        rows = carried(rows, F.bit_xor(c), f"xor_{c}").withColumn(f"_{c}", F.col(f"_{c}").bitwiseXOR(F.coalesce(f"xor_{c}", F.lit(0))))
    node = F.struct(F.col("place").alias("depth"), F.col("_a").alias("a"), F.col("_b").alias("b"))
    parent = F.struct((F.col("place") - 1).alias("depth"), F.col("_a").bitwiseXOR(F.col("a")).alias("a"), F.col("_b").bitwiseXOR(F.col("b")).alias("b"))
    return rows.select("conv_id", node.alias("node"), parent.alias("parent"), "words")


def subtree_sums(tree: DataFrame, values: list[str]) -> DataFrame:
    """Add up ``values`` (whole numbers) over the subtree of every node of a forest, its top included.

    ``tree`` has a row for each ``node`` with its ``parent``, which is null for a root. It is read more than once, so pass a stored
    table. An empty forest gives an empty result.
    """
    up = [f"up_{v}" for v in values]
    n_children = tree.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("children"))
    live = tree.join(n_children, "node", "left").select(
        "node", "parent", F.coalesce("children", F.lit(0)).alias("children"), *values, *[F.lit(0).cast("long").alias(u) for u in up])
    finished, rounds = [], []
    while True:
        live = stored(live, "trie-live")
        leaf = F.col("children") == 0
        finished.append(live.where(leaf).select("node", *values))
        # Rake: leaves hand their totals up. ``only`` is a node's child if just one is left.
        raked = live.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
            F.count_if(leaf).alias("gone"), F.max(F.when(~leaf, F.col("node"))).alias("only"),
            *[F.coalesce(F.sum(F.when(leaf, F.col(v) + F.col(u))), F.lit(0)).alias(f"got_{v}") for v, u in zip(values, up)],
            *[F.max(F.when(~leaf, F.col(u))).alias(f"below_{v}") for v, u in zip(values, up)])
        # Compress: a node in a chain is cut out if its number is less than its parent's and its child's, so never two neighbours.
        number = lambda c: F.xxhash64(c, F.lit(len(rounds)))
        in_chain = F.col("parent").isNotNull() & (F.col("children") == F.col("gone") + 1)
        inner = stored(live.where(~leaf).join(raked, "node").select(
            "node", "parent", (F.col("children") - F.col("gone")).alias("children"), *[(F.col(v) + F.col(f"got_{v}")).alias(v) for v in values], *up,
            "only", *[f"below_{v}" for v in values],
            (in_chain & (number("node") < number("parent")) & (number("node") < number("only"))).alias("cut")), "trie-inner")
        if inner.isEmpty():
            break
        cut = inner.where("cut")
        rounds.append((len(finished), cut.select("node", "only", *[(F.col(v) + F.col(f"below_{v}")).alias(f"add_{v}") for v in values])))
        over = cut.select(F.col("only").alias("node"), F.col("parent").alias("above"), *[(F.col(v) + F.col(u)).alias(f"more_{v}") for v, u in zip(values, up)])
        live = inner.where("NOT cut").join(over, "node", "left").select(
            "node", F.coalesce("above", "parent").alias("parent"), "children", *values,
            *[(F.col(u) + F.coalesce(f"more_{v}", F.lit(0))).alias(u) for v, u in zip(values, up)])
    # Expand: a node's total is its own part and the total of the child it was joined to, which went in a later round.
    expanded = []
    for at, cut in reversed(rounds):
        later = union([*finished[at:], *expanded])
        expanded.append(stored(cut.join(later.withColumnRenamed("node", "only"), "only").select(
            "node", *[(F.col(v) + F.col(f"add_{v}")).alias(v) for v in values]), "trie-expanded"))
    return union([*finished, *expanded])


def union(frames: list[DataFrame]) -> DataFrame:
    out, *rest = frames
    for frame in rest:
        out = out.unionByName(frame)
    return out


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of all conversations: its nodes, and the node where each conversation ends.

    ``turns`` has conv_id (a whole number), turn, role and text; see ``numbered_turns`` for their order and for nulls. ``conversations``
    (conv_id) adds those without turns, which end at the root. Without any conversation there are no nodes.

    Nodes: node (its key), depth (0 for the root), conv_id (the smallest that starts with it; its turn number ``depth`` is the node's own),
    parent_conv_id, n_convs, n_children, n_leaves (childless nodes in the subtree) and saved_tokens: words that needn't be
    read again if every node of the subtree is processed once. Ends: conv_id and node.
    """
    rows = stored(prefixes(turns), "prefixes")
    root = F.struct(F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    ends = rows.groupBy("conv_id").agg(F.max("node").alias("node"))
    if conversations is not None:
        every = conversations.where(F.col("conv_id").isNotNull()).select("conv_id").distinct()
        ends = every.join(ends, "conv_id", "full").withColumn("node", F.coalesce("node", root))
    ends = stored(ends, "ends")
    top = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        root.alias("node"), F.lit(None).cast(rows.schema["parent"].dataType).alias("parent"), "conv_id", "n_convs", F.lit(0).cast("long").alias("words"))
    nodes = rows.groupBy("node").agg(F.min("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words"))
    nodes = stored(nodes.unionByName(top), "nodes")
    n_children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(n_children, "node", "left").select(
        "node", "parent", "conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), F.col("n_children").isNull().cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")), "tree")
    sums = subtree_sums(nodes.select("node", "parent", "n_leaves", "saved_tokens"), ["n_leaves", "saved_tokens"])
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.drop("n_leaves", "saved_tokens").join(sums, "node").join(parents, "parent", "left")
    return found.select("node", F.col("node.depth").alias("depth"), "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"), ends


def node_turns(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """``nodes`` with the role and text of each node's own turn; null for the root."""
    texts = numbered_turns(turns).select("conv_id", F.col("place").alias("depth"), "role", "text")
    return nodes.join(texts, ["conv_id", "depth"], "left")
