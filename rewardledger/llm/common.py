"""Small helpers that the corpus operators share."""

from __future__ import annotations

import uuid
from urllib.parse import urlparse

import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words are maximal runs of characters other than space and U+0009 to U+000D.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def free_name(columns: list[str], wanted: str) -> str:
    """``wanted``, or a variation of it that no column has (names compare without case)."""
    taken = {c.lower() for c in columns}
    while wanted.lower() in taken:
        wanted = f"{wanted}_{uuid.uuid4().hex[:6]}"
    return wanted


def n_words(text: Column) -> Column:
    """The number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def uniform(*keys: Column) -> Column:
    """A number in (0, 1) that depends on the keys alone, so that reruns agree."""
    bits = F.shiftrightunsigned(F.xxhash64(*keys), 11)
    return (bits.cast("double") + 0.5) / float(1 << 53)


def file_system(uri: str) -> tuple[pafs.FileSystem, str]:
    """The store that ``uri`` is in, and the path there."""
    if urlparse(uri).scheme in ("", "file"):
        return pafs.LocalFileSystem(), urlparse(uri).path
    return pafs.FileSystem.from_uri(uri)


def file_names(folder: str) -> list[str]:
    """Names of the files directly in ``folder``; none if it isn't there."""
    fs, path = file_system(folder)
    return sorted(f.base_name for f in fs.get_file_info(pafs.FileSelector(path, allow_not_found=True)) if f.is_file)


def open_file(uri: str, mode: str):
    """Open a file in the shared store for streaming: ``rb`` (seekable) or ``wb``.

    ``uri`` is a plain path or any address that pyarrow knows, such as ``file:``,
    ``hdfs:``, ``s3:`` or ``gs:``.
    """
    fs, path = file_system(uri)
    if mode == "wb":
        fs.create_dir(path.rpartition("/")[0], recursive=True)
        return fs.open_output_stream(path, compression=None)
    return fs.open_input_file(path)
