"""Find benchmark passages in training documents by winnowed word grams.

In every run of ``window`` words, documents and benchmark items both keep the
smallest hash of the ``GRAM``-word runs inside it. A shared run of ``window``
words therefore always leaves a shared fingerprint. Shared fingerprints are
joined and extended to the full windows around them, which are compared in turn.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeloom.llm.stored import stored
from codeloom.llm.words import ALPHANUMERIC, Slice, word_slices
from codeloom.session import materialize
from codeloom.sources.tables import read_table

GRAM = 6


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = 13, share: float = 0.05) -> DataFrame:
    """Measure how much of each document repeats benchmark items.

    ``docs(doc_id, text)`` and ``items(item_id, text)`` are compared as
    sequences of words, A-Z lower-cased. Each run of ``window`` words of an
    item, or the whole item if it is shorter, counts wherever a document has
    it. Returns per document: doc_id, n_words, n_hit (words inside such runs),
    n_items (items with such runs), item_ids (sorted as text) and
    contaminated: n_hit is not 0 and at least ``share`` of n_words. Null and
    wordless texts have no words, items without an id are left out, repeated
    items count once. Words are compared by 64-bit hashes.
    """
    docs = docs.select("doc_id", "text")
    items = items.where("item_id is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
    whole = materialize(items.mapInArrow(lambda it: _item_windows(it, window), "item_id string, size int, hash long"))
    runs = whole.groupBy("size", "hash").agg(F.collect_set("item_id").alias("items"))
    short = sorted(r[0] for r in whole.where(F.col("size") < window).select("size").distinct().collect())

    marks = docs.mapInArrow(lambda it: _fingerprints(it, "doc_id", window, short), "doc_id long, size int, hash long, at int")
    known = (items.mapInArrow(lambda it: _fingerprints(it, "item_id", window, short), "item_id string, size int, hash long, at int")
             .select("size", "hash").distinct())
    found = marks.join(known, ["size", "hash"], "left_semi").groupBy("doc_id").agg(F.collect_list(F.struct("size", "at")).alias("marks"))
    near = docs.join(found, "doc_id").select("doc_id", "text", "marks.size", "marks.at")
    hits = (near.mapInArrow(lambda it: _extend(it, window), "doc_id long, size int, hash long, at int")
            .join(runs, ["size", "hash"]).groupBy("doc_id")
            .agg(F.sort_array(F.collect_set(F.struct("at", "size"))).alias("spans"),
                 F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids")))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
        lambda done, run: F.struct(
            F.greatest(done["end"], run["at"] + run["size"]).alias("end"),
            (done["words"] + F.greatest(F.lit(0), run["at"] + run["size"] - F.greatest(done["end"], run["at"]))).alias("words")),
        lambda done: done["words"].cast("long"))
    hits = hits.select("doc_id", covered.alias("n_hit"), "item_ids")
    words = docs.mapInArrow(_count_words, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return words.join(hits, "doc_id", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (n_hit >= F.col("n_words") * F.lit(str(share)).cast("decimal(9,6)"))).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that do not repeat benchmark items, with all their columns."""
    bad = stored(benchmark_overlap(docs, items).where("contaminated").select("doc_id"))
    return docs.join(bad, "doc_id", "left_anti")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlap of every document with the benchmark; item ids as a digest."""
    overlap = benchmark_overlap(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return overlap.select("doc_id", "n_words", "n_hit", "n_items",
                          F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in word_slices(batch.column("text"), ALPHANUMERIC):
            yield pa.record_batch({"doc_id": batch.column("doc_id").slice(part.first, part.count), "n_words": np.diff(part.bounds).astype(np.int64)})


def winnow(part: Slice, words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the smallest grams of all runs of ``window`` words."""
    gram = min(GRAM, window)
    grams, _ = part.gram_hashes(words, gram)
    width = window - gram + 1
    last = np.repeat(part.bounds[1:], np.diff(part.bounds))
    full = np.flatnonzero(np.arange(len(words)) + window <= last)  # runs that lie in one text
    low = grams[full]
    for j in range(1, width):
        low = np.minimum(low, grams[full + j])
    chosen = np.zeros(len(words), bool)
    for j in range(width):
        chosen[full[grams[full + j] == low] + j] = True
    at = np.flatnonzero(chosen)
    return at, grams[at]


def _rows(ids: pa.Array, part: Slice, at: np.ndarray, size: int, hashes: np.ndarray, key: str) -> pa.RecordBatch:
    text = np.searchsorted(part.bounds, at, "right") - 1
    return pa.record_batch({key: ids.take(pa.array(part.first + text)), "size": np.full(len(at), size, np.int32),
                            "hash": hashes.view(np.int64), "at": (at - part.bounds[text]).astype(np.int32)})


def _fingerprints(batches: Iterator[pa.RecordBatch], key: str, window: int, short: list[int]) -> Iterator[pa.RecordBatch]:
    """Winnowed grams (size ``window``), and all runs as long as one of the shorter items."""
    for batch in batches:
        for part in word_slices(batch.column("text"), ALPHANUMERIC):
            words = part.word_hashes()
            at, hashes = winnow(part, words, window)
            yield _rows(batch.column(key), part, at, window, hashes, key)
            for size in short:
                hashes, inside = part.gram_hashes(words, size)
                yield _rows(batch.column(key), part, np.flatnonzero(inside), size, hashes[inside], key)


def _item_windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in word_slices(batch.column("text"), ALPHANUMERIC):
            words, counts = part.word_hashes(), np.diff(part.bounds)
            for size in np.unique(np.minimum(counts, window)).tolist():
                if size:
                    hashes, inside = part.gram_hashes(words, size)
                    inside &= np.repeat(np.minimum(counts, window) == size, counts)
                    rows = _rows(batch.column("item_id"), part, np.flatnonzero(inside), size, hashes[inside], "item_id")
                    yield rows.select(["item_id", "size", "hash"])


def _extend(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """All runs of words that contain a shared fingerprint."""
    gram = min(GRAM, window)
    for batch in batches:
        marks = [(np.array(s), np.array(a)) for s, a in zip(batch.column("size").to_pylist(), batch.column("at").to_pylist())]
        for part in word_slices(batch.column("text"), ALPHANUMERIC):
            words = part.word_hashes()
            mine = marks[part.first:part.first + part.count]
            sizes = np.concatenate([m[0] for m in mine])
            at = np.concatenate([m[1] + b for m, b in zip(mine, part.bounds.tolist())])
            for size in np.unique(sizes).tolist():
                hashes, inside = part.gram_hashes(words, size)
                hit = at[sizes == size]
                back = window - gram + 1 if size == window else 1
                around = (hit[:, None] - np.arange(back)).ravel()
                first = np.repeat(part.bounds[np.searchsorted(part.bounds, hit, "right") - 1], back)
                around = np.unique(around[around >= first])
                around = around[inside[around]]
                yield _rows(batch.column("doc_id"), part, around, size, hashes[around], "doc_id")
