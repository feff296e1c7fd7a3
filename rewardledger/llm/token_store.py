"""Token ids of a corpus in compact binary files with access to single documents.

Every document is compressed on its own with one shared zstandard dictionary,
which is trained on id arrays of a bounded sample. A short document then costs a
few bytes, and reading one needs one seek.

A store is a folder::

    dictionary.zdict        the shared dictionary
    data/part-....tok       frames of the documents in ascending id order, then an index
    files/                  Parquet list of the data files, written last

A data file is ``TOK1``, the dictionary's hash (8 bytes), the frames, the index
(per document: id, 1 if the id is null, offset, number of ids), and the index's
offset and length. All numbers are little-endian. Ids are stored in two bytes
where the vocabulary allows it, else in four.

A task that is run again writes another file. Only files in the list belong to the
store, so a lost executor or a failed attempt can't damage it.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rewardledger.llm.common import open_file
from rewardledger.llm.token_ids import encoder

MAGIC = b"TOK1"
INDEX = np.dtype([("doc_id", "<i8"), ("null", "u1"), ("offset", "<u8"), ("n_tokens", "<u4")])
#: Ids of a document are handed on in batches of about this many bytes.
BATCH_BYTES = 8 << 20


def train_dictionary(samples: list[bytes], size: int) -> bytes:
    """A zstandard dictionary; the samples themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def write_token_store(docs: DataFrame, out: str, tokenizer: str, end_id: int, *, id_col: str = "doc_id",
                      text_col: str = "text", dictionary_docs: int = 400, dictionary_bytes: int = 65536,
                      level: int = 3, words: int = 500_000) -> None:
    """Write the ids of every whole text, each followed by ``end_id``, to ``out``.

    A null text is an empty document, which has ``end_id`` alone. Documents stand in
    ascending id order, null ids first and equal ids in the order of a hash of their
    text. Other columns are ignored. An empty table makes a store without documents.
    ``tokenizer`` is the path of a byte-level BPE file of the tokenizers library that
    every executor can open. Each Python worker remembers the ids of up to ``words`` recent words and as many older ones: more of
    them take more memory and less time.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    width = "<u2" if max(encoder(tokenizer, words).size, end_id + 1) <= 1 << 16 else "<u4"
    # Only ids are ranked, and then the texts of the first ones are fetched.
    rank = F.xxhash64("doc_id")
    last = docs.select(rank.alias("rank")).orderBy("rank").limit(dictionary_docs).agg(F.max("rank")).first()[0]
    picked = docs.where(rank <= last).select("text").limit(dictionary_docs).toArrow()["text"].combine_chunks()
    shared = train_dictionary([np.append(ids, end_id).astype(width).tobytes() for ids in encoder(tokenizer, words)(picked)], dictionary_bytes)
    with open_file(f"{out}/dictionary.zdict", "wb") as f:
        f.write(shared)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level, dict_data=zstandard.ZstdCompressionDict(shared)).compress
        part = TaskContext.get().partitionId()
        name, f, at, index = f"data/part-{part:06d}-{uuid.uuid4().hex[:8]}.tok", None, 0, []
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder(tokenizer, words)(batch["text"]), strict=True):
                if f is None:
                    f = open_file(f"{out}/{name}", "wb")
                    at = f.write(MAGIC + dictionary_hash(shared))
                frame = compress(np.append(ids, end_id).astype(width).tobytes())
                index.append((doc_id or 0, doc_id is None, at, len(ids) + 1))
                at += f.write(frame)
        if f is not None:
            rows = np.array(index, INDEX)
            f.write(rows.tobytes() + struct.pack("<QQ", at, rows.nbytes))
            f.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "file": [name], "n_docs": [len(rows)], "width": [width],
                                              "n_tokens": [int(rows["n_tokens"].sum(dtype="u8"))]})

    (docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(write, "part long, file string, n_docs long, width string, n_tokens long")
     .write.parquet(f"{out}/files"))


def dictionary_hash(shared: bytes) -> bytes:
    return hashlib.sha256(shared).digest()[:8]


def read_index(f) -> np.ndarray:
    """The index of an open data file: one seek to its end and one to the index."""
    f.seek(f.size() - 16)
    at, length = struct.unpack("<QQ", f.read(16))
    f.seek(at)
    return np.frombuffer(f.read(length), INDEX)


def frames(f, shared: bytes, width: str, which: slice | list[int] = slice(None)) -> Iterator[tuple[np.void, bytes]]:
    """Index rows and ids (little-endian, 32 bits) of the documents at places ``which``."""
    f.seek(0)
    if f.read(12) != MAGIC + dictionary_hash(shared):
        raise ValueError("the file was written with another dictionary")
    index = read_index(f)
    ends = np.append(index["offset"][1:], f.size() - 16 - index.nbytes)
    decompress = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(shared)).decompress
    for row, end in zip(index[which], ends[which], strict=True):
        if f.tell() != row["offset"]:
            f.seek(int(row["offset"]))
        yield row, np.frombuffer(decompress(f.read(int(end - row["offset"]))), width).astype("<u4").tobytes()


def read_token_store(spark: SparkSession, out: str) -> DataFrame:
    """Every document of the store: doc_id, start (ids of all documents before it), n_tokens, ids (binary)."""
    files = spark.read.parquet(f"{out}/files")
    count = max(1, files.count())
    # One row a file, so that one task can number them.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open_file(f"{out}/dictionary.zdict", "rb") as f:
            shared = f.read()
        for row in (r for b in batches for r in b.to_pylist()):
            start, rows, size = row["start"], [], 0
            with open_file(f"{out}/{row['file']}", "rb") as f:
                for at, ids in frames(f, shared, row["width"]):
                    rows.append((None if at["null"] else int(at["doc_id"]), start, int(at["n_tokens"]), ids))
                    start, size = start + rows[-1][2], size + len(ids)
                    if size > BATCH_BYTES:
                        yield batch_of(rows)
                        rows, size = [], 0
            if rows:
                yield batch_of(rows)

    return files.repartitionByRange(count, "part").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def batch_of(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                      ["doc_id", "start", "n_tokens", "ids"])


def read_document(out: str, file: str, width: str, doc_id: int) -> np.ndarray | None:
    """The ids of one document of a data file without reading the others; None if it isn't there."""
    with open_file(f"{out}/dictionary.zdict", "rb") as f:
        shared = f.read()
    with open_file(f"{out}/{file}", "rb") as f:
        index = read_index(f)
        found = np.flatnonzero((index["doc_id"] == doc_id) & (index["null"] == 0))
        return next((np.frombuffer(ids, "<u4") for _, ids in frames(f, shared, width, found[:1])), None)
