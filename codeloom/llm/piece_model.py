"""Score texts by the probability of all ways to cut them into subword pieces.

The pieces and their order come from an existing subword vocabulary; their
probabilities are re-estimated once from the training documents. The
probability of a word is the sum over all its segmentations, found by a
forward recursion in log space, and is worked out once per distinct word.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codeloom.llm.words import EXACT, byte_slices, hash_runs, take_runs, text_buffers, word_slices
from codeloom.session import materialize
from codeloom.sources.tables import read_table

SHARED_WORDS = 1 << 18  # words whose scores every task gets; all others are joined
WORD_START = "▁".encode()
PRIOR = 1000.0          # weight, in pieces, of the vocabulary's own order against the training counts
NONE = -np.inf

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def read_pieces(path: str) -> list[tuple[bytes, float]]:
    """Pieces of a sentencepiece model with their log weights by Zipf's law on the model's order; all bytes are pieces."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    found: dict[bytes, float] = {}
    for i in range(model.get_piece_size()):
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)):
            found.setdefault(model.id_to_piece(i).encode(), -np.log(2.0 - model.get_score(i)))
    rare = -np.log(10.0 * (len(found) + 1))
    for b in range(256):
        found.setdefault(bytes([b]), rare)
    total = np.log(sum(np.exp(w) for w in found.values()))
    return [(piece, float(w - total)) for piece, w in found.items()]


def score_texts(docs: DataFrame, pieces: list[tuple[bytes, float]], held_out: Column) -> DataFrame:
    """Log10 probability of ``docs(doc_id, text)`` under a word model and the piece model.

    Tokens are runs of characters other than ASCII white space, A-Z
    lower-cased, and one end per text; null texts have the end only. Both
    models learn from all rows where ``held_out`` is false. Returns doc_id,
    held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (unigram words, one added to each count) and score (pieces).
    """
    docs = docs.select("doc_id", "text", held_out.alias("held_out"))
    words = materialize(docs.mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")))
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    # One row per piece comes back: as many as the vocabulary has.
    expected = np.zeros(len(pieces) + 1)
    for row in (words.where("n > 0").mapInArrow(lambda it: _expected_pieces(it, pieces), "piece int, weight double")
                .groupBy("piece").agg(F.sum("weight").alias("weight")).collect()):
        expected[row.piece] = row.weight
    prior = np.exp([w for _, w in pieces] + [np.log(1e-3)])
    learned = np.log((expected + PRIOR * prior) / (expected.sum() + PRIOR * prior.sum()))
    end = float(learned[-1] / np.log(10))
    learned = [(piece, float(w)) for (piece, _), w in zip(pieces, learned)]

    scored = materialize(words.mapInArrow(lambda it: _score_words(it, learned, end), "hash long, n long, score double"))
    steps = scored.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).limit(SHARED_WORDS).collect()
    least, taken = None, 0
    for n, count in steps:  # the most frequent words that fit
        taken += count
        if taken > SHARED_WORDS:
            break
        least = n
    shared = scored.where(F.col("n") >= least if least is not None else F.lit(False)).toArrow().combine_chunks()
    shared = shared.sort_by("hash") if shared.num_rows else shared
    known = docs.sparkSession.sparkContext.broadcast([shared[c].to_numpy() for c in ("hash", "n", "score")])

    sums = docs.mapInArrow(lambda it: _sum_texts(it, known), "doc_id long, held_out boolean, hash long, rare boolean, n_tokens long, "
                           "n_known long, base double, score double")
    rare = scored if least is None else scored.where(F.col("n") < least)
    rare = rare.select("hash", F.lit(True).alias("rare"), F.col("n").alias("seen"), F.col("score").alias("word_score"))
    times = F.when(F.col("rare"), F.col("n_tokens")).otherwise(0)
    joined = sums.join(rare, ["hash", "rare"], "left")
    return joined.groupBy("doc_id", "held_out").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(F.col("seen") > 0, times).otherwise(0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.sum(F.col("base") + F.coalesce(times * F.log10(F.col("seen") + 1), F.lit(0.0)))
         - F.sum("n_tokens") * F.lit(float(np.log10(total + distinct + 1)))).alias("base_score"),
        F.sum(F.col("score") + F.coalesce(times * F.col("word_score"), F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Scores of all documents; a seventh of them, by the checksum of their id, is held out from learning."""
    pieces = read_pieces(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(read_table(spark, tables_dir, "documents"), pieces, held_out)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each slice with their training count; the end of a text is the empty word."""
    for batch in batches:
        train = ~batch.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
        for part in word_slices(batch.column("text")):
            learns = train[part.first:part.first + part.count]
            _, one, which = np.unique(part.word_hashes(), return_index=True, return_inverse=True)
            counts = np.bincount(which, np.repeat(learns, np.diff(part.bounds)), len(one)).astype(np.int64)
            sizes = (part.ends - part.starts)[one]
            data = _LOWER[take_runs(part.data, part.starts[one], sizes)]
            offsets = np.concatenate(([0, 0], np.cumsum(sizes))).astype(np.int32)
            words = pa.Array.from_buffers(pa.binary(), len(one) + 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
            yield pa.record_batch({"word": words, "n": np.concatenate(([learns.sum()], counts))})


class Lattice:
    """All segmentations of words into pieces with log weights."""

    def __init__(self, pieces: list[tuple[bytes, float]]):
        sizes = np.array([len(p) for p, _ in pieces])
        ends = np.cumsum(sizes)
        hashes = hash_runs(np.frombuffer(b"".join(p for p, _ in pieces), np.uint8), ends - sizes, ends, EXACT)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.maybe = np.zeros(1 << 20, bool)  # rules out most strings that are no piece
        self.maybe[hashes & np.uint64(0xFFFFF)] = True
        self.weights = np.append([w for _, w in pieces], NONE)
        self.longest = int(sizes.max())

    def edges(self, words: np.ndarray) -> list[np.ndarray]:
        """For words as rows of equal length: the piece (or -1) of each length from each position."""
        n, length = words.shape
        data = words.ravel()
        out = []
        for size in range(1, min(self.longest, length) + 1):
            starts = (np.arange(n)[:, None] * length + np.arange(length - size + 1)).ravel()
            hashes = hash_runs(data, starts, starts + size, EXACT)
            pieces = np.full(len(starts), -1)
            maybe = np.flatnonzero(self.maybe[hashes & np.uint64(0xFFFFF)])
            at = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
            same = self.hashes[at] == hashes[maybe]
            pieces[maybe[same]] = self.order[at[same]]
            out.append(pieces.reshape(n, -1))
        return out

    def forward(self, edges: list[np.ndarray], length: int) -> np.ndarray:
        """Log probability of all segmentations of the first 0 to ``length`` bytes of each word."""
        total = np.full((len(edges[0]), length + 1), NONE)
        total[:, 0] = 0
        for end in range(1, length + 1):
            sizes = range(1, min(end, len(edges)) + 1)
            total[:, end] = _log_sum(np.stack([total[:, end - s] + self.weights[edges[s - 1][:, end - s]] for s in sizes]))
        return total

    def backward(self, edges: list[np.ndarray], length: int) -> np.ndarray:
        """Log probability of all segmentations of each word from byte 0 to ``length`` on."""
        total = np.full((len(edges[0]), length + 1), NONE)
        total[:, length] = 0
        for start in range(length - 1, -1, -1):
            sizes = range(1, min(length - start, len(edges)) + 1)
            total[:, start] = _log_sum(np.stack([total[:, start + s] + self.weights[edges[s - 1][:, start]] for s in sizes]))
        return total


def _log_sum(terms: np.ndarray) -> np.ndarray:
    high = terms.max(axis=0)
    safe = np.where(np.isfinite(high), high, 0)
    with np.errstate(divide="ignore"):
        return safe + np.log(np.exp(terms - safe).sum(axis=0))


def _by_length(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and byte matrices, word start included, of the non-empty words of equal length."""
    for first, data, offsets in byte_slices(column, 1 << 17):
        sizes = np.diff(offsets)
        for size in np.unique(sizes[sizes > 0]).tolist():
            rows = np.flatnonzero(sizes == size)
            words = data[offsets[rows][:, None] + np.arange(size)]
            start = np.tile(np.frombuffer(WORD_START, np.uint8), (len(rows), 1))
            yield first + rows, np.hstack((start, words))


def _expected_pieces(batches: Iterator[pa.RecordBatch], pieces: list[tuple[bytes, float]]) -> Iterator[pa.RecordBatch]:
    """How often each piece is expected in the training words; the last number is that of text ends."""
    lattice = Lattice(pieces)
    expected = np.zeros(len(pieces) + 1)
    for batch in batches:
        n = batch.column("n").to_numpy()
        for rows, words in _by_length(batch.column("word")):
            length = words.shape[1]
            edges = lattice.edges(words)
            before, after = lattice.forward(edges, length), lattice.backward(edges, length)
            for size, found in enumerate(edges, 1):
                row, start = np.nonzero(found >= 0)
                piece = found[row, start]
                share = np.exp(before[row, start] + lattice.weights[piece] + after[row, start + size] - before[row, length])
                expected += np.bincount(piece, share * n[rows][row], len(expected))
        expected[-1] += n[np.diff(text_buffers(batch.column("word"))[1]) == 0].sum()
    yield pa.record_batch({"piece": np.arange(len(expected), dtype=np.int32), "weight": expected})


def _score_words(batches: Iterator[pa.RecordBatch], pieces: list[tuple[bytes, float]], end: float) -> Iterator[pa.RecordBatch]:
    """Hash, count and log10 probability of each word."""
    lattice = Lattice(pieces)
    for batch in batches:
        scores = np.full(batch.num_rows, end)
        for rows, words in _by_length(batch.column("word")):
            scores[rows] = lattice.forward(lattice.edges(words), words.shape[1])[:, -1] / np.log(10)
        for first, data, offsets in byte_slices(batch.column("word")):
            part = slice(first, first + len(offsets) - 1)
            yield pa.record_batch({"hash": hash_runs(data, offsets[:-1], offsets[1:], EXACT).view(np.int64),
                                   "n": batch.column("n").to_numpy()[part], "score": scores[part]})


def _sum_texts(batches: Iterator[pa.RecordBatch], known) -> Iterator[pa.RecordBatch]:
    """Per text one row with the sums of its shared words, and one row per distinct other word."""
    hashes, counts, scores = known.value
    end = int(hash_runs(np.zeros(1, np.uint8), np.zeros(1, int), np.zeros(1, int), EXACT).view(np.int64)[0])
    logs = np.log10(counts + 1.0)
    for batch in batches:
        ids, held = batch.column("doc_id"), batch.column("held_out")
        for part in word_slices(batch.column("text")):
            texts = np.arange(part.count)
            words = np.concatenate((part.word_hashes().view(np.int64), np.full(part.count, end)))
            text = np.concatenate((np.repeat(texts, np.diff(part.bounds)), texts))
            at = np.minimum(np.searchsorted(hashes, words), len(hashes) - 1) if len(hashes) else np.zeros(len(words), int)
            found = hashes[at] == words if len(hashes) else np.zeros(len(words), bool)
            at, owner = at[found], text[found]
            sums = lambda values: np.bincount(owner, values, part.count)
            mine = pa.array(part.first + texts)
            spread = ids.take(mine).fill_null(0).to_numpy()  # these rows join nothing, so any even key will do
            yield _rows(ids.take(mine), held.take(mine), spread, False, np.bincount(owner, minlength=part.count),
                        sums(counts[at] > 0), sums(logs[at]), sums(scores[at]))
            order = np.lexsort((words[~found], text[~found]))
            word, owner = words[~found][order], text[~found][order]
            new = np.flatnonzero(np.concatenate(([True], (word[1:] != word[:-1]) | (owner[1:] != owner[:-1])))) if len(word) else np.zeros(0, int)
            mine, zero = pa.array(part.first + owner[new]), np.zeros(len(new))
            yield _rows(ids.take(mine), held.take(mine), word[new], True, np.diff(np.append(new, len(word))), zero, zero, zero)


def _rows(ids, held, hashes, rare, tokens, known, base, score) -> pa.RecordBatch:
    return pa.record_batch({"doc_id": ids, "held_out": held, "hash": hashes.astype(np.int64), "rare": np.full(len(hashes), rare),
                            "n_tokens": tokens.astype(np.int64), "n_known": known.astype(np.int64), "base": base, "score": score})
