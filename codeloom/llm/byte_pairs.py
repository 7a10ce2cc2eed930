"""Byte-level BPE encoding and decoding with an existing rank file.

A text is cut by the vocabulary's split pattern, and each distinct piece is
encoded once per batch. A piece keeps a segment tree over its byte positions
whose root is the leftmost pair of lowest rank. A merge changes the leaves of
the merged pair and its live neighbours, each in a logarithmic number of
steps. Trees of pieces of similar length are rows of one array, so that a
merge step runs over thousands of pieces at a time.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeloom.llm.words import EXACT, byte_slices, hash_runs, take_runs
from codeloom.sources.tables import read_table

# The split pattern that belongs to the rank files; piece_starts() cuts texts as it does.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
KEPT_PIECES = 500_000  # encoded pieces that a worker remembers before it starts afresh
TREE_CELLS = 1 << 22   # tree nodes held at a time, but for a single longer piece
NO_PAIR = np.iinfo(np.int64).max

_coders: dict[tuple, "PairCoder"] = {}


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a rank file, each at the index that is its rank and id."""
    with open(path, "rb") as f:
        ranks = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in f if line.strip())}
    return [ranks[i] for i in range(len(ranks))]


def encode(docs: DataFrame, tokens: list[bytes], id_column: str = "doc_id",
           text_column: str = "text") -> DataFrame:
    """Encode whole texts; null counts as empty.

    Returns the id column, ``n_tokens`` and ``token_ids``: the ids as
    little-endian unsigned 32-bit integers in one binary value. Special
    tokens in a text are ordinary text. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokens)  # as large as the vocabulary file
    docs = docs.select(id_column, F.col(text_column).cast("string").alias("text"))
    kind = docs.schema[id_column].dataType.simpleString()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared)
        for batch in batches:
            for first, data, offsets in byte_slices(batch.column(1)):
                ids, counts = coder.encode(data, offsets)
                yield pa.record_batch([batch.column(0).slice(first, len(counts)), pa.array(counts), _binary(ids.view(np.uint8), 4 * counts)],
                                      names=[id_column, "n_tokens", "token_ids"])

    return docs.mapInArrow(rows, f"`{id_column}` {kind}, n_tokens long, token_ids binary")


def decode(encoded: DataFrame, tokens: list[bytes], id_column: str = "doc_id") -> DataFrame:
    """Add ``decoded``, the bytes that ``token_ids`` stand for, to rows made by :func:`encode`."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)
    encoded = encoded.select(id_column, "n_tokens", "token_ids")
    kind = encoded.schema[id_column].dataType.simpleString()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared)
        for batch in batches:
            for first, data, offsets in byte_slices(batch.column(2)):
                text, lengths = coder.decode(np.frombuffer(data.tobytes(), np.uint32), offsets // 4)
                part = batch.slice(first, len(lengths))
                yield pa.record_batch([*part.columns, _binary(text, lengths)], names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(rows, f"`{id_column}` {kind}, n_tokens long, token_ids binary, decoded binary")


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and SHA-256 digests of ids and decoded bytes of every document."""
    tokens = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    decoded = decode(encode(read_table(spark, tables_dir, "documents"), tokens), tokens)
    return decoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def _binary(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def _coder(shared) -> "PairCoder":
    """The worker's coder for a broadcast vocabulary, built once per process."""
    key = hash(tuple(shared.value))
    if key not in _coders:
        _coders.clear()
        _coders[key] = PairCoder(shared.value)
    return _coders[key]


def _character_kinds() -> np.ndarray:
    """Kind of each code point: 0 white space, 1 letter, 2 number, 3 other."""
    kinds = np.full(0x110000, 3, np.uint8)
    kinds[0xD800:0xE000] = 3
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in enumerate((r"\s+", r"\p{L}+", r"\p{N}+")):
        for run in regex.finditer(pattern, everything):
            kinds[ord(run[0][0]):ord(run[0][-1]) + 1] = kind
    kinds[0xD800:0xE000] = 3
    return kinds


def piece_starts(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Byte positions at which the pieces of UTF-8 texts start, as the split pattern cuts them."""
    at = np.flatnonzero((data & 0xC0) != 0x80)  # first byte of each character
    if not len(at):
        return at
    chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    kind = kinds[chars]
    text_start = np.zeros(len(chars) + 1, bool)
    text_start[np.searchsorted(at, offsets)] = True
    begins, ends = text_start[:-1], text_start[1:]
    run = np.ones(len(chars), bool)
    run[1:] = kind[1:] != kind[:-1]
    run |= begins
    after_space = np.zeros(len(chars), bool)
    after_space[1:] = chars[:-1] == 32
    after_space &= ~begins
    last_space = np.zeros(len(chars), bool)  # white space right before other text
    last_space[:-1] = kind[1:] != 0
    last_space &= ~ends
    start = np.where(kind == 0, run | last_space, run & ~after_space)
    for quote in np.flatnonzero(start & (chars == 39)).tolist():
        stop = quote + 1
        while stop < len(chars) and stop < quote + 3 and not begins[stop]:
            stop += 1
        word = "".join(map(chr, chars[quote + 1:stop]))
        size = next((len(e) for e in CONTRACTIONS if word.startswith(e)), 0)
        if size:
            start[quote + 1:quote + 1 + size] = False
            start[quote + 1 + size:quote + 2 + size] = True
    return at[start]


class PairCoder:
    """Encodes and decodes texts by the ranks of ``tokens``."""

    def __init__(self, tokens: list[bytes]):
        self.kinds = _character_kinds()
        self.ranks = {t: i for i, t in enumerate(tokens)}
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = [(self.ranks[t[:k]] * len(tokens) + self.ranks[t[k:]], rank)
                 for rank, t in enumerate(tokens) for k in range(1, len(t)) if t[:k] in self.ranks and t[k:] in self.ranks]
        keys, ranks = np.array(sorted(pairs), np.int64).reshape(-1, 2).T
        self.pair_keys, self.pair_ranks = np.append(keys, NO_PAIR), np.append(ranks, 0)
        two = [self.ranks.get(bytes([a, b]), -1) for a in range(256) for b in range(256)]
        self.byte_pairs = np.array(two, np.int64)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.piece_ids = [np.zeros(0, np.uint32)]
        self.piece_counts = [np.zeros(0, np.int64)]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the number of ids of each text."""
        if len(self.known) > KEPT_PIECES:
            self._forget()
        starts, raw = piece_starts(data, offsets, self.kinds), data.tobytes()
        ends = np.append(starts[1:], len(data)) if len(starts) else starts
        _, one, piece = np.unique(hash_runs(data, starts, ends, EXACT), return_index=True, return_inverse=True)
        flat = [raw[a:b] for a, b in zip(starts[one].tolist(), ends[one].tolist())]
        new = [p for p in flat if p not in self.known]
        if new:
            ids, counts = self.encode_pieces(new)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.piece_ids = [np.concatenate((*self.piece_ids, ids))]
            self.piece_counts = [np.concatenate((*self.piece_counts, counts))]
        at = np.fromiter(map(self.known.__getitem__, flat), np.int64, len(flat))[piece]
        counts = self.piece_counts[0]
        sizes = counts[at]
        ends = np.concatenate(([0], np.cumsum(sizes)))[np.searchsorted(starts, offsets)]
        return take_runs(self.piece_ids[0], (np.cumsum(counts) - counts)[at], sizes), np.diff(ends)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces one after another, and the number of ids of each piece."""
        lengths = np.array([len(p) for p in pieces], np.int64)
        whole = np.array([self.ranks.get(p, -1) for p in pieces], np.int64)
        counts = np.ones(len(pieces), np.int64)
        found: list[tuple[np.ndarray, np.ndarray]] = []
        todo = np.flatnonzero(whole < 0)
        level = np.ceil(np.log2(np.maximum(lengths[todo], 2))).astype(int)
        for depth in np.unique(level).tolist():
            same = todo[level == depth]
            step = max(1, TREE_CELLS >> depth + 1)
            for i in range(0, len(same), step):
                rows = same[i:i + step]
                ids, live = self._merge([pieces[r] for r in rows.tolist()], 1 << depth)
                counts[rows] = live.sum(axis=1)
                found.append((rows, ids[live]))
        out = np.zeros(int(counts.sum()), np.uint32)
        starts = np.cumsum(counts) - counts
        out[starts[whole >= 0]] = whole[whole >= 0]
        for rows, ids in found:
            sizes = counts[rows]
            out[np.arange(len(ids)) + np.repeat(starts[rows] - np.cumsum(sizes) + sizes, sizes)] = ids
        return out, counts

    def _rank(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """Tree key of the pairs at positions ``at``: by rank, then position."""
        key = left * len(self.lengths) + right
        found = np.searchsorted(self.pair_keys, key)
        return np.where(self.pair_keys[found] == key, self.pair_ranks[found] * width + at, NO_PAIR)

    def _merge(self, pieces: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
        """Merge pieces of at most ``width`` bytes; ids by byte position and which positions are live."""
        n, sizes = len(pieces), np.array([len(p) for p in pieces])
        text = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(n, width)
        ids = self.of_byte[text]
        live = np.arange(width) < sizes[:, None]
        # Live neighbours; column ``width`` stands for the end and -1 for the start.
        after = np.tile(np.arange(1, width + 1), (n, 1))
        after[np.arange(n), sizes - 1] = width
        before = np.tile(np.arange(-1, width), (n, 1))
        tree = np.full((n, 2 * width), NO_PAIR)
        first = self.byte_pairs[text[:, :-1].astype(np.int64) * 256 + text[:, 1:]]
        tree[:, width:-1] = np.where(live[:, 1:] & (first >= 0), first * width + np.arange(width - 1), NO_PAIR)
        for node in range(width.bit_length() - 2, -1, -1):
            low, high = 1 << node, 2 << node
            tree[:, low:high] = np.minimum(tree[:, 2 * low:2 * high:2], tree[:, 2 * low + 1:2 * high:2])

        def put(rows: np.ndarray, at: np.ndarray, value: np.ndarray) -> None:
            cell = at + width
            tree[rows, cell] = value
            while cell[0] > 1:
                value = np.minimum(value, tree[rows, cell ^ 1])
                cell = cell >> 1
                tree[rows, cell] = value

        rows = np.flatnonzero(tree[:, 1] != NO_PAIR)
        while len(rows):
            best = tree[rows, 1]
            at = best % width
            gone = after[rows, at]
            ids[rows, at] = best // width
            live[rows, gone] = False
            following = after[rows, gone]
            after[rows, at] = following
            put(rows, gone, np.full(len(rows), NO_PAIR))
            inner = following < width
            before[rows[inner], following[inner]] = at[inner]
            right = np.where(inner, ids[rows, np.minimum(following, width - 1)], 0)
            put(rows, at, np.where(inner, self._rank(ids[rows, at], right, at, width), NO_PAIR))
            previous = before[rows, at]
            has = previous >= 0
            if has.any():
                r, p = rows[has], previous[has]
                put(r, p, self._rank(ids[r, p], ids[r, at[has]], p, width))
            rows = rows[tree[rows, 1] != NO_PAIR]
        return ids, live

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all texts one after another, and the byte length of each."""
        sizes = self.lengths[ids]
        ends = np.concatenate(([0], np.cumsum(sizes)))[bounds]
        return take_runs(self.bytes, self.starts[ids], sizes), np.diff(ends)
