"""Near-duplicate documents by MinHash bands and odd sketches.

Each text becomes a set of word shingles. Texts with equal sets are one class from
then on. A class has a MinHash signature, whose bands bring similar classes
together, and an odd sketch: each MinHash value flips one bit of a small bitmap, so
that the number of bits in which two bitmaps differ estimates how similar the sets are,
most precisely where they are nearly equal.

Classes that share bands, directly or through others, are a family. Within a family
the sketches choose which pairs to compare, and the full sets confirm them. The search
goes breadth first and only looks at classes not reached yet, so a large
group of near copies doesn't cost all its pairs. A family of more than ``BLOCK`` classes is
cut into blocks, and each pair of blocks is searched on its own; links between blocks are
joined afterwards. So no task holds an unbounded group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardledger.llm.common import free_name
from rewardledger.llm.shingles import WordHasher, mix, word_shingles
from rewardledger.operators.components import connected_components
from rewardledger.sources.store import stored

#: At a similarity of 0.8 one in a million pairs shares no band, at 0.85 one in 30 million.
ROWS, BANDS = 5, 35
SKETCH_BITS = 512
#: Most classes in one block of a family.
BLOCK = 1024
_random = np.random.default_rng(11)
XORS = _random.integers(0, 1 << 63, (ROWS * BANDS, 1), np.uint64)
FACTORS = _random.integers(0, 1 << 63, (ROWS * BANDS, 1), np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: Iterable[bytes], words: int) -> Iterator[np.ndarray]:
    """The ascending distinct shingle hashes of each text; A to Z are folded."""
    for hashes in WordHasher(lower=True)(texts):
        yield np.unique(word_shingles(hashes, words))


def digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    out = np.full(ROWS * BANDS, ~np.uint64(0))
    for k in range(0, len(shingles), 1024):
        out = np.minimum(out, ((shingles[None, k : k + 1024] ^ XORS) * FACTORS).min(1))
    return out


def band_hashes(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band; the band's number is part of it."""
    out = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in signature.reshape(BANDS, ROWS).T:
        out = mix(out ^ column) * np.uint64(5)
    return out


def odd_sketch(signature: np.ndarray) -> bytes:
    """A bitmap of which bits the MinHash values hit an odd number of times."""
    hits = np.bincount(mix(signature + np.arange(len(signature), dtype=np.uint64)) % np.uint64(SKETCH_BITS), minlength=SKETCH_BITS)
    return np.packbits(hits & 1).tobytes()


def most_different(similarity: float) -> float:
    """How many bits may differ between sketches of sets with at least this similarity (five deviations allowed)."""
    k = ROWS * BANDS
    apart = k * (1 - similarity) + 5 * (k * similarity * (1 - similarity)) ** 0.5
    mean = SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** (2 * apart))
    return mean + 3 * mean**0.5


def linked_groups(sets: list[np.ndarray], sketches: np.ndarray, similarity: int) -> list[int]:
    """For each set, the number of a set that it is linked to through others (the first one found).

    Sets are linked if 100 * intersection >= similarity * union. ``sketches`` has a row of 64-bit words each.
    """
    sizes = np.array([len(s) for s in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    parts = np.split(flat, np.cumsum(sizes)[:-1])
    seen, limit = np.zeros(flat.max() + 1, bool), most_different(similarity / 100)
    group, left = [-1] * len(sets), np.arange(len(sets))
    while len(left):
        start, left = left[0], left[1:]
        group[start], queue = int(start), [int(start)]
        while queue and len(left):
            x = queue.pop()
            near = (100 * np.minimum(sizes[left], sizes[x]) >= similarity * np.maximum(sizes[left], sizes[x]))
            near &= np.bitwise_count(sketches[left] ^ sketches[x]).sum(1) <= limit
            if not (near := np.flatnonzero(near)).size:
                continue
            some = left[near]
            seen[parts[x]] = True
            shared = np.add.reduceat(seen[np.concatenate([parts[i] for i in some])], np.append(0, np.cumsum(sizes[some])[:-1]), dtype=np.int64)
            seen[parts[x]] = False
            linked = 100 * shared >= similarity * (sizes[some] + sizes[x] - shared)
            for i in some[linked]:
                group[i] = int(start)
                queue.append(int(i))
            left = np.delete(left, near[linked])
    return group


def deduplicate(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that stay, unchanged: the one with the smallest id of each group of near duplicates.

    Rows that repeat an id with the same text count as one, and null ids do too. ``options`` are those of ``near_duplicates``.
    """
    mark = free_name(docs.columns, "text_hash")
    losers = near_duplicates(docs, id_col=id_col, text_col=text_col, **options).where("NOT kept").select(
        F.col("doc_id").alias("lost_id"), F.col("text_hash").alias("lost_hash")).distinct()
    docs = docs.withColumn(mark, text_hash(text_col))
    lost = F.col(id_col).eqNullSafe(F.col("lost_id")) & (F.col(mark) == F.col("lost_hash"))
    return docs.join(losers, lost, "left_anti").dropDuplicates([id_col, mark]).drop(mark)


def text_hash(text: str) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def near_duplicates(docs: DataFrame, *, words: int = 5, similarity: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: doc_id, text_hash, n_shingles, component_id and kept.

    Two documents are linked if their sets of ``words``-word shingles have a Jaccard similarity of at least
    ``similarity`` per cent. ``component_id`` is the smallest id that links lead to, and ``kept`` is true where that is the
    document's own id. A text with fewer words is one shingle. A document without words, or a null text, is
    linked with nothing and kept. A null id is never the smallest if there is another; rows that have only null ids
    among them are kept. Other columns are ignored, and an empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), text_hash(text_col).alias("text_hash"), F.coalesce(text_col, F.lit("")).alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.slice(at, 1024)
                sets = list(shingle_sets((x.as_buffer().to_pybytes() for x in part["text"].cast(pa.binary())), words))
                signs = [min_hashes(s) for s in sets]
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], part["text_hash"], pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([digest(s) if len(s) else None for s in sets], pa.binary()),
                    pa.array([band_hashes(m).view(np.int64) for m in signs], pa.list_(pa.int64())),
                ], ["doc_id", "text_hash", "n_shingles", "node", "bands"])

    signed = stored(docs.mapInArrow(sign, f"doc_id {id_type}, text_hash long, n_shingles long, node binary, bands array<long>"), "signatures")
    classes = signed.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    in_bands = classes.select("node", F.explode("bands").alias("band"))
    hubs = in_bands.groupBy("band").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1")
    families = connected_components(in_bands.join(hubs, "band").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct())
    families = stored(families.withColumnRenamed("component", "family"), "families")

    # The number of blocks follows the family's size; a member meets its own block and each other one once.
    blocks = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = families.join(blocks, "family").join(classes.select("node", "doc_id"), "node")
    members = members.withColumn("mine", F.pmod(F.xxhash64("node"), F.col("blocks")))
    texts = docs.join(members, docs["doc_id"].eqNullSafe(members["doc_id"])).select("text", "node", "family", "blocks", "mine")

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.slice(at, 1024)
                sets = list(shingle_sets((x.as_buffer().to_pybytes() for x in part["text"].cast(pa.binary())), words))
                # Rows with a repeated id may bring another text, whose digest differs.
                right = [digest(s) == node.as_py() for s, node in zip(sets, part["node"], strict=True)]
                out = part.set_column(0, "shingles", pa.array([s.tobytes() for s in sets], pa.binary()))
                yield out.append_column("sketch", pa.array([odd_sketch(min_hashes(s)) if r else None for s, r in zip(sets, right, strict=True)], pa.binary())).filter(pa.array(right))

    sets = texts.mapInArrow(shingle, "shingles binary, node binary, family binary, blocks long, mine long, sketch binary")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    pairs = sets.withColumn("other", other).select("node", "family", "shingles", "sketch", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"))

    def search(table: pa.Table) -> pa.Table:
        nodes, rows = table["node"].to_pylist(), {}
        for k, node in enumerate(nodes):
            rows.setdefault(node, k)
        picked = table.take(list(rows.values()))
        sets = [np.frombuffer(s, np.uint64) for s in picked["shingles"].to_pylist()]
        sketches = np.frombuffer(b"".join(picked["sketch"].to_pylist()), np.uint64).reshape(len(sets), -1)
        group, names = linked_groups(sets, sketches, similarity), list(rows)
        links = [(names[i], names[g]) for i, g in enumerate(group) if i != g]
        return pa.table({"a": pa.array([a for a, _ in links], pa.binary()), "b": pa.array([b for _, b in links], pa.binary())})

    links = stored(pairs.groupBy("family", "i", "j").applyInArrow(search, "a binary, b binary"), "links")
    linked = connected_components(links)
    node = free_name(signed.columns, "member")
    labels = classes.select("node", F.col("doc_id").alias("least")).join(linked, "node")
    least = labels.groupBy("component").agg(F.min("least").alias("component_id"))
    labels = stored(labels.join(least, "component").select(F.col("node").alias(node), "component_id"), "labels").union(
        classes.join(linked, "node", "left_anti").where("node IS NOT NULL").select("node", "doc_id"))
    found = signed.join(labels, F.col("node") == F.col(node), "left")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", "text_hash", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))
