"""Translate Read lists continuously as list lines arrive, in any order.

Lines are read as a file stream. Each micro-batch (``foreachBatch``):

1. appends the batch's header positions to a header table;
2. joins its data lines, plus lines still waiting for a header, to every
   header known so far;
3. translates the bound lines and writes them to the output table;
4. keeps lines whose header has not arrived as the next pending set.

Every write goes to a folder named by the batch id and replaces it, and the
stream's checkpoint records which input was consumed, so a restart after a
stop re-runs an unfinished batch to the same result: nothing is lost and
nothing repeats. State is the header table (one row per file) and the
pending lines only. The result reads the output table, distinct over
(list, Aurum row).
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeloom.functions.text import empty_to_null, field_at, split_fields
from codeloom.layouts import AURUM_MEDCODE
from codeloom.operators.lookup import code_occurrences, lookup
from codeloom.plans.read_translation import read_list_files
from codeloom.session import checkpoint_root
from codeloom.sources.list_tree import data_lines, headers
from codeloom.sources.tables import read_if_present, read_table, table_path


# New input that a batch takes. Each batch reads the dictionary and the known headers again,
# so batches follow the size of the input, not its number of files.
BATCH_BYTES = 1 << 30

# Version of the state layout; a new version starts from fresh state.
STATE_VERSION = 2


def _batch_folder(root: str, name: str, batch_id: int) -> str:
    return f"{root}/{name}/batch={batch_id}"


def _waiting(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """Lines that still wait for their header after a batch; none before the first batch."""
    waiting = read_if_present(spark, _batch_folder(root, "pending", batch_id))
    return spark.createDataFrame([], "list_path string, line_no bigint, text string") if waiting is None else waiting


def _version(df: DataFrame) -> int:
    """Changes when a file of the table is added, removed or rewritten."""
    files = df.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return files.agg(F.coalesce(F.bit_xor(F.xxhash64("*")), F.lit(0))).first()[0]


def process_batch(batch: DataFrame, batch_id: int, aurum: DataFrame, root: str) -> None:
    spark = batch.sparkSession
    files = read_list_files(batch)
    hdr = headers(files, "tsv").select("list_path", F.array_position("header", "readcode").cast("int").alias("pos"))
    hdr.write.mode("overwrite").parquet(_batch_folder(root, "headers", batch_id))
    known = (spark.read.parquet(f"{root}/headers").where(F.col("batch") <= batch_id).drop("batch"))
    waiting = _waiting(spark, root, batch_id - 1)
    lines = data_lines(files).select("list_path", "line_no", "text").unionByName(waiting)
    bound = lines.join(known, "list_path", "left")
    rows = bound.where(F.col("pos").isNotNull()).select(
        "list_path", "line_no", empty_to_null(field_at(split_fields(F.col("text"), "tsv"), F.col("pos")))
        .alias("readcode"))
    translated = lookup(code_occurrences(rows, "readcode"), aurum, "readcode", "CleansedReadCode",
                        dict_columns=AURUM_MEDCODE)
    translated.write.mode("overwrite").parquet(_batch_folder(root, "output", batch_id))
    (bound.where(F.col("pos").isNull()).select("list_path", "line_no", "text")
     .write.mode("overwrite").parquet(_batch_folder(root, "pending", batch_id)))


def run(spark: SparkSession, lines_path: str, aurum: DataFrame, root: str,
        max_files_per_trigger: int | None = None) -> None:
    """Consume every available list-line file, then stop (restartable).

    A batch takes files of BATCH_BYTES together, or ``max_files_per_trigger`` files.
    """
    schema = "list_path string, line_no bigint, line string"
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.schema(schema).option(*limit)
    if os.path.isfile(lines_path):
        reader = reader.option("pathGlobFilter", os.path.basename(lines_path))
        lines_path = os.path.dirname(lines_path)
    stream = reader.parquet(lines_path)
    query = (stream.writeStream
             .foreachBatch(lambda df, batch_id: process_batch(df, batch_id, aurum, root))
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def results(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/output").select("list_path", *AURUM_MEDCODE).distinct()


def read_to_aurum_stream(spark: SparkSession, tables_dir: str, state_root: str | None = None) -> DataFrame:
    """Run the streaming translation over ``list_lines`` and return its current result."""
    lines_path = table_path(tables_dir, "list_lines")
    if state_root is None:
        versions = [_version(read_table(spark, tables_dir, name)) for name in ("list_lines", "aurum_medcode")]
        key = hashlib.sha1(f"{STATE_VERSION}:{lines_path}:{versions}".encode()).hexdigest()[:16]
        state_root = f"{checkpoint_root(spark)}/read_to_aurum_stream/{key}"
    run(spark, lines_path, read_table(spark, tables_dir, "aurum_medcode"), state_root)
    return results(spark, state_root)
