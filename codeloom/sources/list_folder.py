"""Read a real folder tree of codelist files as numbered lines.

Files are cut into blocks of bytes, so a very large list is read by many tasks.
A block holds the lines that begin in it; for files of several blocks, line
feeds are counted first, which gives the number of each block's first line.
Paths may be local, if all executors see them, or of any file system that
``pyarrow.fs`` opens. Spark's own readers skip names that start with '.' or
'_', which later jobs have to see.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 64 << 20  # also about as much as one task reads
OPEN_BYTES = 64 << 10   # opening a file counts as reading so many bytes
BATCH_LINES = 10_000


def read_list_folder(spark: SparkSession, root: str, below: str = "", block: int = BLOCK_BYTES) -> DataFrame:
    """``list_path, line_no, line`` of every file below ``root``, or below its folder ``below``.

    ``list_path`` is relative to ``root``. Lines end with a line feed and are
    numbered from 0; all other characters stay. Text is UTF-8, with U+FFFD for
    bytes that aren't. Empty files have no lines.
    """
    source, base = _open(root)
    listed = source.get_file_info(fs.FileSelector(f"{base}/{below}".rstrip("/"), recursive=True))
    files = [(i.path.removeprefix(base).lstrip("/"), i.size) for i in listed if i.type == fs.FileType.File and i.size]
    start = F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(block)))
    blocks = spark.createDataFrame(files, "list_path string, size long").withColumn("start", start)
    counted = blocks.where(F.col("size") > block).repartition(_tasks(size for _, size in files if size > block)).mapInArrow(
        lambda it: _count(it, root, block), "list_path string, start long, lines long")
    before = Window.partitionBy("list_path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    first = counted.select("list_path", "start", F.sum("lines").over(before).alias("first"))
    blocks = blocks.join(first, ["list_path", "start"], "left").select("list_path", "start", F.coalesce("first", F.lit(0)).alias("first"))
    dealt = blocks.repartition(_tasks(size for _, size in files))
    return dealt.mapInArrow(lambda it: _lines(it, root, block), "list_path string, line_no long, line string")


def _tasks(sizes: Iterable[int]) -> int:
    """Number of tasks for files of these sizes. Spark sees only their names, and would read them all in one task."""
    return 1 + sum(size + OPEN_BYTES for size in sizes) // BLOCK_BYTES


def _open(root: str) -> tuple[fs.FileSystem, str]:
    source, base = fs.FileSystem.from_uri(root) if "://" in root else (fs.LocalFileSystem(), root)
    return source, base.rstrip("/")


def _begun(file: io.BufferedReader, start: int, block: int) -> Iterator[bytes]:
    """The lines that begin in the block at ``start``."""
    at = start
    if start:  # a line begins here only after a line feed
        file.seek(start - 1)
        at += len(file.readline()) - 1
    while at < start + block and (line := file.readline()):
        yield line
        at += len(line)


def _blocks(batches: Iterator[pa.RecordBatch], root: str, block: int) -> Iterator[tuple[dict, Iterator[bytes]]]:
    source, base = _open(root)
    for batch in batches:
        for row in batch.to_pylist():
            with source.open_input_file(f"{base}/{row['list_path']}") as file:
                yield row, _begun(io.BufferedReader(file, 1 << 20), row["start"], block)


def _count(batches: Iterator[pa.RecordBatch], root: str, block: int) -> Iterator[pa.RecordBatch]:
    for row, lines in _blocks(batches, root, block):
        yield pa.RecordBatch.from_pylist([{"list_path": row["list_path"], "start": row["start"], "lines": sum(1 for _ in lines)}])


def _lines(batches: Iterator[pa.RecordBatch], root: str, block: int) -> Iterator[pa.RecordBatch]:
    for row, lines in _blocks(batches, root, block):
        number, held = row["first"], []
        for line in lines:
            held.append(line.removesuffix(b"\n").decode("utf-8", "replace"))
            if len(held) == BATCH_LINES:
                yield _numbered(row["list_path"], number, held)
                number, held = number + len(held), []
        if held:
            yield _numbered(row["list_path"], number, held)


def _numbered(path: str, first: int, lines: list[str]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([path] * len(lines)), pa.array(range(first, first + len(lines)), pa.int64()), pa.array(lines)],
                           names=["list_path", "line_no", "line"])
