"""Pack documents into training sequences of equal length, with similar documents side by side.

Each document's words are hashed into a vector, which a fixed projection reduces to a point in a few dimensions. A Hilbert
curve runs through all points so that neighbours on it are near each other. Documents are sorted along the curve, their
token ids form one stream, and the stream is cut every ``length`` tokens. So a sequence holds related text, and only the
very last one can need padding.

The sort moves a few numbers for each document. The ids are moved once, to meet their document's place in the stream.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rewardledger.llm.shingles import WordHasher
from rewardledger.llm.token_ids import encoder
from rewardledger.sources.store import stored

#: Places of a document's hashed vector, and the dimensions and bits of its point: 4 x 15 bits fit a long.
BUCKETS, DIMENSIONS, BITS = 1024, 4, 15
PROJECTION = np.random.default_rng(11).normal(size=(BUCKETS, DIMENSIONS))
#: Ids are handed on in batches of about this many bytes.
BATCH_BYTES = 8 << 20

PIECE = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The place of each point on the Hilbert curve; ``points`` has a row of ``bits``-bit numbers for each point.

    Going from the highest bit down, each half of the cube is mirrored and turned to where the curve enters it. The
    Gray code of what remains, with the bits of all dimensions interleaved, is the place.
    """
    x = points.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in x:
            upper = (axis >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(upper, below, swap)
            axis ^= swap
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turn
    key = np.zeros_like(turn)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> bit & 1)
    return key


def text_points(texts: list[bytes]) -> np.ndarray:
    """A point for each text: the same words give the same point, and similar ones a near one. Texts without words share one."""
    vectors = np.zeros((len(texts), BUCKETS))
    for row, words in zip(vectors, WordHasher(lower=True, plain=True)(texts), strict=True):
        sign = 1.0 - 2.0 * (words >> np.uint64(63))
        row += np.bincount((words % np.uint64(BUCKETS)).astype(np.int64), sign, BUCKETS)
    vectors = np.sign(vectors) * np.sqrt(np.abs(vectors))
    size = np.sqrt((vectors**2).sum(1, keepdims=True))
    place = vectors / np.where(size, size, 1) @ PROJECTION
    # About evenly spread over the cube's sides.
    return ((1 << BITS) / (1 + np.exp(-1.7 * place))).astype(np.int64).clip(0, (1 << BITS) - 1)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, *, length: int = 2048, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Cut all documents into pieces that fill sequences of ``length`` tokens.

    Returns a row for each piece: doc_id, start (ids of the document before the piece), length, doc_tokens (ids of the
    document, with ``end_id``, which ends each), sequence_id (gapless from 0 along the curve), offset (place in the
    sequence) and ids (little-endian unsigned 32-bit integers). ``read_sequences`` joins them.

    A null text is an empty document, which has ``end_id`` alone. A null id stays null, and repeated rows are packed as
    often as they occur. Other columns are ignored. An empty table gives no pieces. ``tokenizer`` is the path of a byte-level
    BPE file of the tokenizers library that every executor can open.
    """
    width = "<u2" if max(encoder(tokenizer).size, end_id + 1) <= 1 << 16 else "<u4"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            texts = batch["text"]
            keys = hilbert_keys(text_points([(t.as_py() or "").encode() for t in texts]))
            at, ids, size = 0, [], 0
            for k, found in enumerate(encoder(tokenizer)(texts)):
                ids.append(np.append(found, end_id).astype(width).tobytes())
                size += len(ids[-1])
                if size > BATCH_BYTES or k + 1 == len(texts):
                    n = len(ids)
                    yield pa.RecordBatch.from_pydict({
                        "row": np.arange(row, row + n), "key": keys[at : at + n], "doc_id": batch["doc_id"][at : at + n],
                        "n_tokens": [len(x) // int(width[-1]) for x in ids], "ids": pa.array(ids, pa.binary())})
                    at, row, ids, size = at + n, row + n, [], 0

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    encoded = stored(texts.mapInArrow(encode, "row long, key long, doc_id long, n_tokens long, ids binary"), "encoded")
    places = stream_places(encoded.select("row", "key", "doc_id", "n_tokens"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            for doc_id, place, ids in zip(batch["doc_id"].to_pylist(), batch["place"].to_pylist(), batch["ids"], strict=True):
                ids = np.frombuffer(ids.as_buffer(), width)
                start = 0
                while start < len(ids):
                    sequence, offset = divmod(place + start, length)
                    piece = ids[start : start + length - offset]
                    rows.append((doc_id, start, len(piece), len(ids), sequence, offset, piece.astype("<u4").tobytes()))
                    start, size = start + len(piece), size + 4 * len(piece)
                    if size > BATCH_BYTES:
                        yield pieces_batch(rows)
                        rows, size = [], 0
            if rows:
                yield pieces_batch(rows)

    return encoded.select("row", "doc_id", "ids").join(places, "row").select("doc_id", "place", "ids").mapInArrow(cut, PIECE)


def pieces_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in PIECE.split(", ")]
    kinds = [pa.int64()] * 6 + [pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def stream_places(docs: DataFrame) -> DataFrame:
    """row and place: how many ids come before each document when all are sorted by key.

    Ids break ties, so a large group of equal documents is spread over tasks as well.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            sizes = batch["n_tokens"].to_numpy()
            ends = before + np.cumsum(sizes)
            yield pa.RecordBatch.from_pydict({"row": batch["row"], "part": np.full(len(sizes), part), "before": ends - sizes, "n_tokens": sizes})
            before = int(ends[-1]) if len(ends) else before

    order = ["key", "doc_id", "row"]
    counted = stored(docs.repartitionByRange(*order).sortWithinPartitions(*order)
                     .mapInArrow(count, "row long, part long, before long, n_tokens long"), "curve-order")
    # One row for each task of the sort, so one task can add them up, and they can be sent to all.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = counted.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    return counted.join(F.broadcast(parts), "part").select("row", (F.col("base") + F.col("before")).alias("place"))


def read_sequences(pieces: DataFrame) -> DataFrame:
    """sequence_id and ids (binary) of each packed sequence, its pieces joined in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate(F.col("parts.ids"), F.lit(b""), lambda joined, ids: F.concat(joined, ids)).alias("ids"))
