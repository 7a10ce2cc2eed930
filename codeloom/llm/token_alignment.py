"""Align the tokens of two tokenizers over the same texts.

Tokens of a byte-level BPE (A) and of a piece model (B) end at byte offsets of
the same text. Merging both lists of offsets yields every overlapping pair of
tokens, and the offsets at which tokens of both end cut the text into groups.
The merge is divided by binary searches along diagonals into pieces of equal
work, whatever the lengths of texts and tokens; a piece emits its overlaps, and
groups that span pieces are put together from the ends that the pieces find.

How often two ids overlap is counted over all texts. Texts are taken in chunks
of bounded size, each with a table of its own pairs of ids, so that only these
tables are counted and joined, and not the overlaps themselves.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codeloom.llm.byte_pairs import PairCoder
from codeloom.llm.stored import stored
from codeloom.llm.words import byte_slices, take_runs
from codeloom.sources.tables import read_table

PIECE = 1 << 16          # token ends that one piece of a merge takes
CHUNK_LINKS = 4_000_000  # overlaps that share a table of pairs, or those of one longer text
COUNTS = "n_a long, n_b long, n_groups long, n_links long"

_aligners: dict[tuple, "Aligner"] = {}


def read_vocabularies(byte_level: str, pieces: str) -> tuple[list[bytes], bytes]:
    """Tokens of a byte-level BPE file (JSON) by id, without special tokens, and the bytes of a piece model file."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]  # these stand for themselves
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    with open(byte_level, encoding="utf-8") as f:
        file = json.load(f)
    special = {t["id"] for t in file["added_tokens"]}
    ids = {i: bytes(letters[c] for c in token) for token, i in file["model"]["vocab"].items() if i not in special}
    with open(pieces, "rb") as f:
        return [ids[i] for i in range(len(ids))], f.read()


def token_groups(docs: DataFrame, vocabularies: tuple[list[bytes], bytes]) -> DataFrame:
    """Groups of tokens that cover the same bytes, for ``docs(doc_id, text)``.

    A encodes a space and the text; B adds that space itself. Returns doc_id,
    n_a, n_b, n_groups, n_links (overlapping pairs of tokens) and ``groups``,
    written as ``a1,a2|b1;a3|b2,b3``. Texts that are null or empty, or whose B
    tokens don't spell them (as with U+2581), have no tokens. Special tokens in
    a text are ordinary text. Rows may repeat; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabularies)  # as large as the vocabulary files
    kind = docs.schema["doc_id"].dataType.simpleString()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, found in _aligned(batches, shared):
            yield pa.record_batch([ids, *map(pa.array, found.counts()), pa.array(found.groups(), pa.string())],
                                  names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups"])

    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {kind}, {COUNTS}, groups string")


def alignment_report(docs: DataFrame, vocabularies: tuple[list[bytes], bytes]) -> DataFrame:
    """How well the two tokenizers agree on each of ``docs(doc_id, text)``.

    Counts are those of :func:`token_groups`, ``groups_sha256`` the digest of
    its groups (empty without tokens). The count of a pair of ids is the number
    of overlaps between them in all texts: ``count_sum`` adds it up over the
    overlaps of a text, and ``n_best`` counts those whose pair is the most
    frequent one of its B id, ties included.
    """
    aligned = stored(_chunks(docs, vocabularies))
    pairs = aligned.where("pairs is not null").select("chunk", "pairs").mapInArrow(_pair_rows, "chunk long, place long, a int, b int, n long")
    strongest = Window.partitionBy("b")  # at most one row per id of A
    totals = pairs.groupBy("a", "b").agg(F.sum("n").alias("count"))
    totals = totals.withColumn("best", F.col("count") == F.max("count").over(strongest))
    known = pairs.join(totals, ["a", "b"]).select("chunk", "place", "count", "best")
    both = known.unionByName(aligned.where("pairs is null").drop("pairs"), allowMissingColumns=True)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (both.repartition("chunk").sortWithinPartitions("chunk", F.col("place").asc_nulls_last())
            .mapInArrow(_sums, f"doc_id {kind}, {COUNTS}, n_best long, count_sum long, groups_sha256 string"))


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Agreement of a byte-level BPE and a piece model on every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabularies = read_vocabularies(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    return alignment_report(read_table(spark, tables_dir, "documents"), vocabularies)


def merge_pieces(a: np.ndarray, b: np.ndarray, size: int = PIECE) -> Iterator[tuple[int, int, int, int]]:
    """Cut the merge of two sorted arrays into pieces of ``size`` elements: bounds in ``a`` and in ``b``.

    Equal elements of ``a`` come before those of ``b``. All cuts are searched at once.
    """
    total = len(a) + len(b)
    cut = np.append(np.arange(0, total, size), total)
    low, high = np.maximum(0, cut - len(b)), np.minimum(cut, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        after = np.zeros(len(cut), bool)  # whether more of a comes before the cut
        after[open_] = a[middle[open_]] <= b[(cut - 1 - middle)[open_]]
        low, high = np.where(open_ & after, middle + 1, low), np.where(open_ & ~after, middle, high)
    yield from zip(low[:-1].tolist(), low[1:].tolist(), (cut - low)[:-1].tolist(), (cut - low)[1:].tolist())


def overlaps(a: np.ndarray, b: np.ndarray, size: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping tokens of two tokenizations with the same last end, in order, and where groups end.

    ``a`` and ``b`` are the ends of their tokens. Returns the A and the B token
    of each overlap, and the number of A and of B tokens up to each group's end.
    """
    links, ends = [], []
    for a0, a1, b0, b1 in merge_pieces(a, b, size):
        own_a, own_b = a[a0:a1], b[b0:b1]
        # The token of one side that ends here overlaps the token of the other side that ends here or next.
        by_a = np.stack((np.arange(a0, a1), b0 + np.searchsorted(own_b, own_a)))
        passed = a0 + np.searchsorted(own_a, own_b, "right")
        common = (passed > 0) & (a[passed - 1] == own_b)
        by_b = np.stack((passed, np.arange(b0, b1)))
        found = np.concatenate((by_a, by_b[:, ~common]), axis=1)
        links.append(found[:, np.argsort(found.sum(axis=0), kind="stable")])
        ends.append(by_b[:, common] + [[0], [1]])
    return (*np.concatenate(links, axis=1), *np.concatenate(ends, axis=1)) if links else (np.zeros(0, np.int64),) * 4


class Alignment:
    """Tokens of some texts, their overlaps and groups; ``a_bounds`` and ``b_bounds`` are the tokens of each text."""

    def __init__(self, aligner: "Aligner", a: np.ndarray, b: np.ndarray, a_bounds: np.ndarray, b_bounds: np.ndarray):
        self.aligner, self.a, self.b, self.a_bounds, self.b_bounds = aligner, a, b, a_bounds, b_bounds
        self.link_a, self.link_b, self.a_ends, self.b_ends = overlaps(np.cumsum(aligner.a_sizes[a]), np.cumsum(aligner.b_sizes[b]))
        self.link_bounds = np.searchsorted(self.link_a, a_bounds)

    def counts(self) -> list[np.ndarray]:
        """Tokens of A and B, groups and overlaps of each text."""
        return [np.diff(self.a_bounds), np.diff(self.b_bounds), np.diff(np.searchsorted(self.a_ends, self.a_bounds, "right")), np.diff(self.link_bounds)]

    def groups(self) -> Iterator[str]:
        """The groups of each text: ids of A and B as decimal numbers."""
        a_begins, b_begins = np.append(0, self.a_ends), np.append(0, self.b_ends)
        a_group, b_group = (np.repeat(np.arange(len(x) - 1), np.diff(x)) for x in (a_begins, b_begins))
        a_written, b_written = 2 * self.a, 2 * self.b + self.aligner.b_words
        a_written[self.a_ends - 1] += 1  # the last one of a group has another sign after it
        b_written[self.b_ends - 1] += 1
        order = np.zeros(len(self.a) + len(self.b), np.int64)
        order[np.arange(len(self.a)) + b_begins[a_group]] = a_written
        order[np.arange(len(self.b)) + a_begins[b_group + 1]] = b_written
        bounds = (self.a_bounds + self.b_bounds).tolist()
        words = self.aligner.words
        return ("".join([words[i] for i in order[x:y].tolist()])[:-1] for x, y in zip(bounds, bounds[1:]))


class Aligner:
    """Encodes texts with both vocabularies."""

    def __init__(self, tokens: list[bytes], model: bytes):
        self.coder, self.pieces = PairCoder(tokens), sentencepiece.SentencePieceProcessor(model_proto=model)
        spelled = [self._spell(i) for i in range(self.pieces.get_piece_size())]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in x]) for x in (tokens, spelled))
        self.b_starts, self.b_bytes = np.cumsum(self.b_sizes) - self.b_sizes, np.frombuffer(b"".join(spelled), np.uint8)
        self.b_words = 2 * len(tokens)
        self.words = [f"{i}{sign}" for n, signs in ((len(tokens), ",|"), (len(spelled), ",;")) for i in range(n) for sign in signs]

    def _spell(self, piece: int) -> bytes:
        text = self.pieces.id_to_piece(piece)
        return bytes([int(text[1:-1], 16)]) if self.pieces.is_byte(piece) else text.replace("▁", " ").encode()

    def align(self, texts: list[str], data: np.ndarray, offsets: np.ndarray) -> Alignment:
        """Align ``texts``; ``data`` and ``offsets`` hold a space and the text for each."""
        a, a_counts = self.coder.encode(data, offsets)
        found = self.pieces.encode(texts, num_threads=1)
        b_counts = np.array([len(ids) for ids in found])
        b = np.fromiter(chain.from_iterable(found), np.int64, int(b_counts.sum()))
        spelled = take_runs(self.b_bytes, self.b_starts[b], self.b_sizes[b]).tobytes()
        ends = np.append(0, np.cumsum(self.b_sizes[b]))[np.append(0, np.cumsum(b_counts))].tolist()
        whole, at = data.tobytes(), offsets.tolist()
        good = np.array([y - x > 1 and whole[x:y] == spelled[s:t] for x, y, s, t in zip(at, at[1:], ends, ends[1:])])
        a, b = a.astype(np.int64)[np.repeat(good, a_counts)], b[np.repeat(good, b_counts)]
        return Alignment(self, a, b, *(np.append(0, np.cumsum(n * good)) for n in (a_counts, b_counts)))


def _aligned(batches: Iterator[pa.RecordBatch], shared) -> Iterator[tuple[pa.Array, Alignment]]:
    """Ids and alignment of about a megabyte of text at a time."""
    aligner = None
    for batch in batches:
        aligner = aligner or _aligner(shared)
        texts = pc.fill_null(batch.column("text"), "")
        for first, data, offsets in byte_slices(pc.binary_join_element_wise("", texts, " ")):
            n = len(offsets) - 1
            yield batch.column("doc_id").slice(first, n), aligner.align(texts.slice(first, n).to_pylist(), data, offsets)


def _aligner(shared) -> Aligner:
    """The worker's aligner for broadcast vocabularies, built once per process."""
    tokens, model = shared.value
    key = (hash(tuple(tokens)), hash(model))
    if key not in _aligners:
        _aligners.clear()
        _aligners[key] = Aligner(tokens, model)
    return _aligners[key]


def _chunks(docs: DataFrame, vocabularies: tuple[list[bytes], bytes]) -> DataFrame:
    """One row per text with its overlaps as places in its chunk's table of pairs, and one row per chunk with that table."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabularies)
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]

    def chunk_rows(chunk: int, held: list) -> Iterator[pa.RecordBatch]:
        pairs, places, n = np.unique(np.concatenate([keys for _, keys in held]), return_inverse=True, return_counts=True)
        places = places.astype(np.uint16 if len(pairs) <= 1 << 16 else np.uint32)
        at = 0
        for texts, keys in held:
            bounds = (at + np.append(0, np.cumsum(texts[4].to_numpy()))).tolist()
            links = pa.array([places[x:y].tobytes() for x, y in zip(bounds, bounds[1:])], pa.binary())
            yield pa.record_batch([pa.array([chunk] * len(links), pa.int64()), *texts, links, pa.nulls(len(links), pa.binary())],
                                  names=["chunk", *names, "links", "pairs"])
            at = bounds[-1]
        table = np.stack((pairs, n)).astype(np.int64).tobytes()
        yield pa.record_batch([pa.array([chunk]), *[pa.nulls(1, c.type) for c in texts], pa.nulls(1, pa.binary()), pa.array([table], pa.binary())],
                              names=["chunk", *names, "links", "pairs"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, links, chunk = [], 0, TaskContext.get().partitionId() << 32
        for ids, found in _aligned(batches, shared):
            digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in found.groups()]
            keys = found.a[found.link_a] << 32 | found.b[found.link_b]
            held.append(([ids, *map(pa.array, found.counts()), pa.array(digests, pa.string())], keys))
            links += len(keys)
            if links >= CHUNK_LINKS:
                yield from chunk_rows(chunk, held)
                held, links, chunk = [], 0, chunk + 1
        if held:
            yield from chunk_rows(chunk, held)

    return docs.select("doc_id", "text").mapInArrow(
        rows, f"chunk long, doc_id {kind}, {COUNTS}, groups_sha256 string, links binary, pairs binary")


def _pair_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tables of pairs as rows."""
    for batch in batches:
        for chunk, table in zip(batch.column("chunk").to_pylist(), batch.column("pairs")):
            pairs, n = np.frombuffer(table.as_buffer(), np.int64).reshape(2, -1)
            yield pa.record_batch({"chunk": np.full(len(n), chunk), "place": np.arange(len(n)), "a": (pairs >> 32).astype(np.int32),
                                   "b": (pairs & 0xFFFFFFFF).astype(np.int32), "n": n})


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of the overlaps of each text; the counts of a chunk's pairs come before its texts."""
    current, parts = None, []
    for batch in batches:
        chunks, texts = batch.column("chunk").to_numpy(), batch.column("place").is_null().to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((chunks[1:] != chunks[:-1]) | (texts[1:] != texts[:-1])) + 1
        for x, y in zip([0, *cuts.tolist()], [*cuts.tolist(), len(chunks)]):
            if y == x:
                continue
            part = batch.slice(x, y - x)
            if chunks[x] != current:
                current, parts = chunks[x], []
            if not texts[x]:
                parts.append(np.stack((part.column("best").to_numpy(zero_copy_only=False), part.column("count").to_numpy())).astype(np.int64))
                continue
            parts = [np.concatenate(parts, axis=1)] if parts else [np.zeros((2, 0), np.int64)]
            places = np.frombuffer(b"".join(part.column("links").to_pylist()), np.uint16 if parts[0].shape[1] <= 1 << 16 else np.uint32)
            sums = np.concatenate((np.zeros((2, 1), np.int64), np.cumsum(parts[0][:, places], axis=1)), axis=1)
            best, count = np.diff(sums[:, np.append(0, np.cumsum(part.column("n_links").to_numpy()))], axis=1)
            yield pa.record_batch([*(part.column(c) for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")), pa.array(best), pa.array(count), part.column("groups_sha256")],
                                  names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])
