"""Identify languages with a small convolutional network over bytes.

Texts are cut into windows of fixed length. Filters of several widths slide
over the bytes of a window, each filter keeps its largest response, and a
softmax over these responses gives the languages. The network is trained with
numpy on a bounded sample of labelled texts; all windows of a text are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codeloom.llm.stored import stored
from codeloom.llm.words import byte_slices, text_buffers
from codeloom.session import materialize
from codeloom.sources.tables import read_table

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
SYMBOLS = 64             # byte classes: padding, the most frequent bytes, and one for all others
SAMPLE_PER_LANGUAGE = 1500  # labelled texts that training takes; longer ones add more windows
SAMPLE_WINDOWS = 20_000     # windows of these texts that training takes, from any place in them
UNKNOWN = "und"


class ByteNetwork:
    """Parameters of the network; ``tables[w][j]`` is what the byte at offset j adds to the filters of width w."""

    def __init__(self, symbols: np.ndarray, languages: list[str], seed: int = 7):
        random = np.random.default_rng(seed)
        self.symbols, self.languages = symbols, languages
        self.tables = [random.normal(0, 0.3, (w, SYMBOLS, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.bias = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        self.out = random.normal(0, 0.2, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.shift = np.zeros(len(languages), np.float32)

    def responses(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Response of each filter, width by width, at each position of each window."""
        pairs = windows[:, :-1].astype(np.intp) * SYMBOLS + windows[:, 1:]
        for width, table in zip(WIDTHS, self.tables):
            last = WINDOW - width + 1
            first = (table[0][:, None] + table[1][None]).reshape(-1, FILTERS).T.copy()
            second = (table[2][:, None] + (table[3][None] if width == 4 else 0 * table[2][None])).reshape(-1, FILTERS).T.copy() if width > 2 else None
            begin, after = pairs[:, :last], pairs[:, 2:2 + last] if width == 4 else None
            if width == 3:  # the third byte leads the pair two positions on; the last window position pairs with padding
                after = np.hstack((pairs[:, 2:], windows[:, -1:].astype(np.intp) * SYMBOLS))
            for i in range(FILTERS):
                total = first[i].take(begin)
                if width > 2:
                    total += second[i].take(after)
                yield total

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        pooled = np.stack([r.max(axis=1) for r in self.responses(windows)], axis=1)
        return _log_softmax(np.maximum(pooled + self.bias, 0) @ self.out + self.shift)

    def train(self, windows: np.ndarray, labels: np.ndarray, steps: int = 600, batch: int = 128, rate: float = 0.01) -> None:
        """Minimise cross-entropy with Adam; every language is drawn equally often."""
        random = np.random.default_rng(11)
        members = [np.flatnonzero(labels == k) for k in range(len(self.languages))]
        parameters = [*self.tables, self.bias, self.out, self.shift]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
        for step in range(1, steps + 1):
            rows = np.array([random.choice(members[k]) for k in random.integers(0, len(members), batch)])
            x, y = windows[rows], labels[rows]
            responses = np.array([(r.max(axis=1), r.argmax(axis=1)) for r in self.responses(x)])
            pooled, peaks = responses[:, 0].T, responses[:, 1].T.astype(np.intp)
            hidden = np.maximum(pooled + self.bias, 0)
            error = np.exp(_log_softmax(hidden @ self.out + self.shift))
            error[np.arange(batch), y] -= 1
            error /= batch
            back = (error @ self.out.T) * (hidden > 0)
            slopes = []
            for i, width in enumerate(WIDTHS):
                slope, own = np.zeros_like(self.tables[i]), slice(i * FILTERS, (i + 1) * FILTERS)
                for j in range(width):
                    np.add.at(slope[j], (np.take_along_axis(x, peaks[:, own] + j, 1), np.arange(FILTERS)), back[:, own])
                slopes.append(slope)
            slopes += [back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            for p, g, (mean, square) in zip(parameters, slopes, moments):
                mean += 0.1 * (g - mean)
                square += 0.001 * (g * g - square)
                p -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def cut_windows(symbols: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of byte classes, the text that each belongs to, and how many bytes it holds."""
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    text = np.repeat(np.arange(len(sizes)), counts)
    start = (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW
    filled = np.minimum(WINDOW, sizes[text] - start)
    place = np.arange(WINDOW)
    inside = place < filled[:, None]
    at = np.where(inside, (offsets[text] + start)[:, None] + place, 0)
    return np.where(inside, symbols[data[at]] if len(data) else 0, 0).astype(np.uint8), text, filled


def train_network(docs: DataFrame) -> ByteNetwork | None:
    """Train on a sample of ``docs(doc_id, text, lang)``; None if no text has a language.

    About ``SAMPLE_PER_LANGUAGE`` texts of each language are taken by the hash
    of their id. They are cut into windows over their whole length, of which
    about ``SAMPLE_WINDOWS`` are taken by their hash.
    """
    docs = docs.where("text is not null and text <> '' and lang is not null")
    counts = {r[0]: r[1] for r in docs.groupBy("lang").count().collect()}  # one row per language
    if not counts:
        return None
    share = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, SAMPLE_PER_LANGUAGE / n))])
    draw = lambda *seed: F.pmod(F.xxhash64(*seed), F.lit(1 << 30)) / float(1 << 30)
    sample = docs.where(draw("doc_id", F.lit(1)) <= share[F.col("lang")]).select("lang", "text").mapInArrow(_raw_windows, "lang string, window binary")
    sample = materialize(sample)
    kept = min(1.0, SAMPLE_WINDOWS / max(1, sample.count()))
    sample = sample.where(draw("window", F.lit(2)) <= kept).toArrow().sort_by([("window", "ascending"), ("lang", "ascending")]).combine_chunks()
    languages = sorted(set(sample["lang"].to_pylist()))
    data, offsets = text_buffers(sample["window"])
    symbols = np.full(256, SYMBOLS - 1, np.uint8)
    symbols[np.argsort(-np.bincount(data, minlength=256), kind="stable")[:SYMBOLS - 2]] = np.arange(1, SYMBOLS - 1)
    windows, text, _ = cut_windows(symbols, data[offsets[0]:offsets[-1]], offsets - offsets[0])
    labels = np.array([languages.index(lang) for lang in sample["lang"].to_pylist()])
    network = ByteNetwork(symbols, languages)
    network.train(windows, labels[text])
    return network


def _raw_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each window of each text, with its language."""
    for batch in batches:
        for first, data, offsets in byte_slices(batch.column("text")):
            whole, at = data.tobytes(), offsets.tolist()
            starts = [(i, x, min(x + WINDOW, at[i + 1])) for i in range(len(at) - 1) for x in range(at[i], at[i + 1], WINDOW)]
            langs = batch.column("lang").take(pa.array([first + i for i, _, _ in starts], pa.int64()))
            yield pa.record_batch([langs, pa.array([whole[x:y] for _, x, y in starts], pa.binary())], names=["lang", "window"])


def identify(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """Predict the language of ``docs(doc_id, text)`` from all bytes of each text.

    Returns doc_id, lang_pred and score, the probability averaged over the
    windows on a log scale. Null texts, texts without a letter, and all texts
    if there is no network, are ``und`` with a score of 0.
    """
    docs = docs.select("doc_id", F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blank = batch.column("text").is_null().to_numpy(zero_copy_only=False)
            for first, data, offsets in byte_slices(batch.column("text")):
                n = len(offsets) - 1
                names, scores = np.full(n, UNKNOWN, object), np.zeros(n)
                if network:
                    windows, text, filled = cut_windows(network.symbols, data, offsets)
                    logs = [network.log_probabilities(windows[i:i + 512]) for i in range(0, len(windows), 512)]
                    logs = np.concatenate(logs) if logs else np.zeros((0, len(network.languages)))
                    mean = np.stack([np.bincount(text, filled * column, n) for column in logs.T], axis=1) / np.maximum(1, np.diff(offsets))[:, None]
                    known = ~blank[first:first + n]
                    names[known] = np.array(network.languages, object)[mean.argmax(axis=1)][known]
                    scores[known] = np.exp(_log_softmax(mean).max(axis=1))[known]
                yield pa.record_batch([batch.column("doc_id").slice(first, n), pa.array(names, pa.string()), pa.array(scores)],
                                      names=["doc_id", "lang_pred", "score"])

    return docs.mapInArrow(rows, f"doc_id {kind}, lang_pred string, score double")


def held_out() -> Column:
    """A quarter of the documents, by the checksum of their id, that training never sees."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def drop_unidentified(docs: DataFrame, least: float = 0.4) -> DataFrame:
    """Documents whose language is identified with a score of ``least`` or more, with all their columns."""
    found = identify(docs, train_network(docs)).where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < least))
    return docs.join(stored(found.select("doc_id")), "doc_id", "left_anti")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    found = identify(docs, train_network(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
