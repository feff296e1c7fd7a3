"""Remove passages that occur in an earlier document.

Every string of ``length`` bytes counts, wherever it starts, so the suffixes of all texts have to be sorted. That is done one
bucket of suffixes at a time:

1. A suffix belongs to the bucket of its seed: the 16-byte string with the least hash among those in its first ``length`` bytes.
   Equal strings have equal seeds, and neighbours mostly do too, so texts travel as short pieces and not suffix by suffix.
2. Seeds are compared first. Pieces whose seed no other text has can't hold a repeat, and stay where they are.
3. Each bucket's suffixes are sorted (``suffix_order``), and those that an earlier document has are marked.
4. The marks are gathered by document, and the marked bytes cut out.

Pieces that an earlier text of the same block has are settled before they travel, so a bucket gets a frequent passage once for
each block and not once for each document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardledger.llm.shingles import BASE, INVERSE, mix
from rewardledger.llm.suffix_order import DIRECT, equal_strings

#: The place of null ids in the order: after all others.
LAST = np.iinfo(np.int64).max
#: Suffixes are dealt out by the least of their strings of this many bytes.
SEED = 16
#: Texts are cut in blocks of about this many bytes, and long ones in slices.
BLOCK, SLICE = 8 << 20, 1 << 18
#: The size of a bucket of suffixes and of one of seeds: those of this many bytes of the texts on average.
BUCKET, SEED_BUCKET = 4 << 20, 32 << 20

PACKED = "bucket long, texts binary, places binary, ids binary, tags binary"
FOUND = "doc_id long, tag long, begins binary, counts binary"


def pieces(text: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of neighbouring strings of ``length`` bytes with the same least seed: first start, number of starts, the seed's hash."""
    for at in range(0, len(text) - length + 1, SLICE):
        part = text[at : at + SLICE + length - 1]
        words = np.ndarray((len(part) - 7,), "<u8", part, strides=(1,)).astype(np.uint64)
        least, width, window = mix(words[:-8] * np.uint64(BASE) + words[8:] * np.uint64(INVERSE)), 1, length - SEED + 1
        while width < window:
            step = min(width, window - width)
            least, width = np.minimum(least[: len(least) - step], least[step:]), width + step
        begins = np.append(0, np.flatnonzero(least[1:] != least[:-1]) + 1)
        yield at + begins, np.diff(np.append(begins, len(least))), least[begins]


def pack(bucket: np.ndarray, places: np.ndarray, ids: np.ndarray, tags: np.ndarray, texts: list[bytes] | None = None) -> pa.RecordBatch:
    """One row for each bucket. ``places`` has four rows: first starts and numbers of starts
    (for seeds: number and bucket), whether a seed is known to be shared, and the text."""
    order, squeeze, rows = np.argsort(bucket, kind="stable"), zstandard.ZstdCompressor(1).compress, []
    numbers, cuts = np.unique(bucket[order], return_index=True)
    for b, at in zip(numbers.tolist(), np.split(order, cuts[1:]), strict=True) if len(numbers) else ():
        own, which = np.unique(places[3, at], return_inverse=True)
        rows.append((b, squeeze(b"".join([texts[k] for k in at.tolist()])) if texts else b"",
                     squeeze(np.stack([*places[:3, at], which]).astype(np.uint32).tobytes()), squeeze(ids[own].tobytes()),
                     squeeze(tags[own].astype(np.uint32).tobytes())))
    columns = list(zip(*rows, strict=True)) or [()] * 5
    return pa.record_batch([pa.array(columns[0], pa.int64()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                           names=["bucket", "texts", "places", "ids", "tags"])


def unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places, ids and tags of all rows; texts count through."""
    expand = zstandard.ZstdDecompressor().decompress
    read = lambda c, kind: [np.frombuffer(expand(x), kind) for x in table[c].to_pylist()]
    ids, shift, places = read("ids", np.int64), 0, []
    for own, at in zip(ids, read("places", np.uint32), strict=True):
        places.append(at.reshape(4, -1).astype(np.int64) + [[0], [0], [0], [shift]])
        shift += len(own)
    return np.concatenate(places, axis=1), np.concatenate(ids), np.concatenate(read("tags", np.uint32)).astype(np.int64)


def split(seeds: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """A bucket for each seed, and a number of 32 bits that tells the bucket's seeds apart."""
    return (seeds % np.uint64(buckets)).astype(np.int64), (seeds // np.uint64(buckets) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def column(block: list[dict], name: str) -> np.ndarray:
    return np.array([row[name] for row in block], np.int64)


def deal_seeds(block: list[dict], length: int, buckets: int) -> pa.RecordBatch:
    """Deal out the seeds of texts. A seed that an earlier text of the block has is known to be shared, and gets a negative bucket."""
    block.sort(key=lambda row: row["doc_id"])
    found = [np.unique(np.concatenate([seeds for *_, seeds in pieces(row["text"], length)])) for row in block]
    seeds, owners, ids, tags = np.concatenate(found), np.repeat(np.arange(len(block)), [*map(len, found)]), column(block, "doc_id"), column(block, "tag")
    _, first, which, times = np.unique(seeds, return_index=True, return_inverse=True, return_counts=True)
    bucket, number = split(seeds, buckets)
    settled = ids[owners[first][which]] != ids[owners]
    return pack(np.where(settled, -1 - tags[owners] % buckets, bucket), np.stack([number, bucket, times[which] > 1, owners]), ids, tags)


def share_seeds(table: pa.Table, buckets: int) -> pa.Table:
    """Keep the seeds that several texts have, and deal them out by document."""
    places, ids, tags = unpack(table)
    _, which, times = np.unique(places[0], return_inverse=True, return_counts=True)
    places = places[:, (times[which] > 1) | (places[2] > 0)]
    return pa.Table.from_batches([pack(ids[places[3]] % buckets, places, ids, tags)])


def deal(block: list[dict], length: int, buckets: int, seed_buckets: int) -> pa.RecordBatch:
    """Cut texts into pieces and deal those with shared seeds out; what an earlier text of the block has gets a negative bucket."""
    block.sort(key=lambda row: row["doc_id"])
    known, texts, places, dealt = {}, [], [np.zeros((4, 0), np.int64)], [np.zeros(0, np.int64)]
    for owner, row in enumerate(block):
        doc_id, text = row["doc_id"], row["text"]
        shared = np.frombuffer(row["begins"], np.uint32).astype(np.int64) * seed_buckets + np.frombuffer(row["counts"], np.uint32)
        for begins, counts, seeds in pieces(text, length):
            bucket, number = split(seeds, seed_buckets)
            keep = np.isin(number * seed_buckets + bucket, shared)
            begins, counts, bucket = begins[keep], counts[keep], split(seeds[keep], buckets)[0]
            for k, (a, b) in enumerate(zip(begins.tolist(), (begins + counts + length - 1).tolist(), strict=True)):
                piece = text[a:b]
                if known.setdefault(piece, doc_id) != doc_id:
                    piece, bucket[k] = b"", -1 - row["tag"] % buckets
                texts.append(piece)
            places.append(np.stack([begins, counts, 0 * begins, np.full(len(begins), owner)]))
            dealt.append(bucket)
    return pack(np.concatenate(dealt), np.concatenate(places, axis=1), column(block, "doc_id"), column(block, "tag"), texts)


def later(pieces: Iterable[bytes], ids: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings in different ``pieces`` that a piece of a smaller id has too: piece, first start in it, number of starts."""
    sizes = np.array([len(p) for p in pieces], np.int64)
    counts = sizes - length + 1
    piece = np.repeat(np.arange(len(sizes)), counts)
    inside = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    tied, group = equal_strings(b"".join(pieces), inside + np.repeat(np.cumsum(sizes) - sizes, counts), length)
    marked = np.zeros(len(piece), bool)
    if len(tied):
        own = ids[piece[tied]]
        marked[tied] = own > np.minimum.reduceat(own, np.flatnonzero(np.append(True, np.diff(group))))[group]
    at = np.flatnonzero(marked)
    first = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (np.diff(piece[at]) != 0))) if len(at) else at
    return piece[at[first]], inside[at[first]], np.diff(np.append(first, len(at)))


def sort_bucket(table: pa.Table, length: int, buckets: int) -> pa.Table:
    """Mark the strings of one bucket that an earlier document has, and deal the marks out by document."""
    places, ids, tags = unpack(table)
    if table["bucket"][0].as_py() >= 0:
        text = b"".join(map(zstandard.ZstdDecompressor().decompress, table["texts"].to_pylist()))
        ends = np.cumsum(places[1] + length - 1)
        (begins, counts, _, owners), known = places, {}
        which = np.array([known.setdefault(text[a:b], len(known)) for a, b in zip((ends - counts - length + 1).tolist(), ends.tolist(), strict=True)])
        first = np.full(len(known), LAST)
        np.minimum.at(first, which, ids[owners])
        whole = ids[owners] > first[which]
        piece, start, n = later(known, first, length)
        # Each of these runs counts for every place where the piece's first document has it.
        here = np.flatnonzero(~whole)
        here = here[np.argsort(which[here], kind="stable")]
        times = np.bincount(which[here], minlength=len(known))
        run = np.repeat(np.arange(len(piece)), times[piece])
        nth = np.arange(len(run)) - np.repeat(np.cumsum(times[piece]) - times[piece], times[piece])
        at = here[(np.cumsum(times) - times)[piece[run]] + nth]
        places = np.concatenate([places[:, whole], np.stack([begins[at] + start[run], n[run], 0 * run, owners[at]])], axis=1)
    return pa.Table.from_batches([pack(ids[places[3]] % buckets, places, ids, tags)])


def gather(table: pa.Table) -> pa.Table:
    """One row for each document, with all its marks in order."""
    (begins, counts, _, owners), ids, tags = unpack(table)
    order = np.lexsort((begins, tags[owners], ids[owners]))
    begins, counts, ids, tags = begins[order], counts[order], ids[owners[order]], tags[owners[order]]
    cuts = np.flatnonzero((np.diff(ids) != 0) | (np.diff(tags) != 0)) + 1
    first = np.append(0, cuts)
    parts = lambda values: pa.array([p.tobytes() for p in np.split(values.astype(np.uint32), cuts)], pa.binary())
    return pa.table({"doc_id": ids[first], "tag": tags[first], "begins": parts(begins), "counts": parts(counts)})


def cut(row: dict, length: int) -> dict:
    """Cut the marked strings out of a text: what was removed, and the digest of what is left."""
    text, kept, last, removed, spans = row["text"], hashlib.sha256(), 0, 0, 0
    if row["begins"] is not None:
        begins = np.frombuffer(row["begins"], np.uint32).astype(np.int64)
        ends = np.maximum.accumulate(begins + np.frombuffer(row["counts"], np.uint32) + length - 1)
        gap = np.flatnonzero(begins[1:] > ends[:-1])
        for a, b in zip(begins[np.append(0, gap + 1)].tolist(), ends[np.append(gap, len(ends) - 1)].tolist(), strict=True):
            kept.update(text[last:a])
            last, removed, spans = b, removed + b - a, spans + 1
    kept.update(text[last:])
    return {"doc_id": None if row["doc_id"] == LAST else row["doc_id"], "n_bytes": len(text), "n_removed": removed, "n_spans": spans,
            "kept_sha256": kept.hexdigest()}


def remove_repeats(docs: DataFrame, *, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: doc_id, n_bytes, n_removed, n_spans, kept_sha256.

    Each byte covered by a ``length``-byte string (35 or more) that also starts in a document with a smaller id is removed. Texts
    count as UTF-8 bytes, null as empty. Null ids come after all others and don't precede each other, and neither do rows with the
    same id. Other columns are ignored; an empty table gives an empty result.
    """
    if length < DIRECT:
        raise ValueError(f"length must be {DIRECT} or more")
    text = F.coalesce(text_col, F.lit(""))
    # The tag tells rows with the same id apart.
    docs = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(int(LAST))).alias("doc_id"), F.crc32(text).alias("tag"),
                       F.encode(text, "UTF-8").alias("text"))
    size = docs.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets, seed_buckets = max(tasks, size // BUCKET), max(tasks, size // SEED_BUCKET)

    def in_blocks(deal_block: Callable[[list[dict]], pa.RecordBatch]) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block, held = [], 0
            for batch in batches:
                for at in range(0, len(batch), 64):
                    for row in batch.slice(at, 64).to_pylist():
                        if len(row["text"]) >= length:
                            block.append(row)
                            held += len(row["text"])
                        if held > BLOCK:
                            yield deal_block(block)
                            block, held = [], 0
            if block:
                yield deal_block(block)
        return run

    def cut_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 64):
                yield pa.RecordBatch.from_pylist([cut(row, length) for row in batch.slice(at, 64).to_pylist()], schema)

    schema = pa.schema([*((c, pa.int64()) for c in ("doc_id", "n_bytes", "n_removed", "n_spans")), ("kept_sha256", pa.string())])
    seeds = docs.mapInArrow(in_blocks(lambda block: deal_seeds(block, length, seed_buckets)), PACKED)
    seeds = seeds.groupBy("bucket").applyInArrow(lambda t: share_seeds(t, seed_buckets), PACKED)
    seeds = seeds.groupBy("bucket").applyInArrow(gather, FOUND)
    marks = docs.join(seeds, ["doc_id", "tag"]).mapInArrow(in_blocks(lambda block: deal(block, length, buckets, seed_buckets)), PACKED)
    marks = marks.groupBy("bucket").applyInArrow(lambda t: sort_bucket(t, length, buckets), PACKED)
    marks = marks.groupBy("bucket").applyInArrow(gather, FOUND)
    return docs.join(marks, ["doc_id", "tag"], "left").mapInArrow(
        cut_all, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
