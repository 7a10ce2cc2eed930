"""Score the quality of texts with a ranking learned from preferences.

In a Bradley-Terry model the odds that one text is preferred to another depend
on the difference of their scores. Scores are linear in features of a text, so
the weights follow from logistic loss on feature differences between preferred
and rejected texts. All labelled texts are dealt out to groups, each group learns
weights of its own, and their mean is the model. A quantile of the scores of all
labelled texts then parts good texts from bad.

Features are the shares of runs of three byte kinds (small and capital letters,
digits, spaces, line ends, sentence marks, other signs, other bytes), the share
of distinct words, that of words that equal the one before, and the word count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codeloom.llm.stored import stored
from codeloom.llm.words import Slice, mix, word_slices
from codeloom.sources.tables import read_table

GROUP_TEXTS = 10_000  # about as many labelled texts learn together
LEAST_TEXTS = 100     # about as many texts of the rarer kind, if there are, each group gets
LEAST_SCORE = 0.3     # scores from here on are predicted to be good
RUNS = 8**3

_kinds = np.full(256, 6, np.uint8)
_kinds[0x61:0x7B], _kinds[0x41:0x5B], _kinds[0x30:0x3A], _kinds[0x80:] = 0, 1, 2, 7
_kinds[[0x20, 0x09]], _kinds[[0x0A, 0x0D]], _kinds[[0x2E, 0x2C, 0x3F, 0x21]] = 3, 4, 5


def learn_weights(good: np.ndarray, bad: np.ndarray, steps: int = 1500, batch: int = 256, rate: float = 0.02, decay: float = 1e-3) -> np.ndarray:
    """Learn from features of preferred and of rejected texts; pairs of them are drawn at random."""
    both = np.concatenate((good, bad))
    middle, spread = both.mean(axis=0), both.std(axis=0) + 1e-3
    good, bad = (good - middle) / spread, (bad - middle) / spread
    random, weights = np.random.default_rng(5), np.zeros(both.shape[1])
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        difference = good[random.integers(0, len(good), batch)] - bad[random.integers(0, len(bad), batch)]
        wrong = 1 / (1 + np.exp(np.clip(difference @ weights, -50, 50)))
        slope = decay * weights - wrong @ difference / batch
        mean += 0.1 * (slope - mean)
        square += 0.001 * (slope * slope - square)
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights / spread


@dataclass
class Ranking:
    """Weights of the features, and the strength at which good texts begin."""

    weights: np.ndarray
    threshold: float = 0.0

    def strengths(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; texts at the threshold get LEAST_SCORE."""
        above = np.clip(self.strengths(features) - self.threshold, -50, 50)
        return 1 / (1 + np.exp(-above) * (1 - LEAST_SCORE) / LEAST_SCORE)


def text_features(part: Slice) -> np.ndarray:
    """One row of features for each text of a slice."""
    sizes, counts = np.diff(part.offsets), np.diff(part.bounds)
    kinds = _kinds[part.data].astype(np.int64)
    text = np.repeat(np.arange(part.count), sizes)
    runs = (text[:-2] * 8 + kinds[:-2]) * 64 + kinds[1:-1] * 8 + kinds[2:]
    runs = np.bincount(runs[text[:-2] == text[2:]], minlength=part.count * RUNS).reshape(part.count, RUNS)
    words, text = part.word_hashes(), np.repeat(np.arange(part.count), counts)
    distinct = np.bincount(text[np.unique(mix(words ^ mix(text.astype(np.uint64))), return_index=True)[1]], minlength=part.count)
    again = np.bincount(text[1:][(words[1:] == words[:-1]) & (text[1:] == text[:-1])], minlength=part.count)
    size = np.maximum(1, counts)
    return np.column_stack((np.sqrt(runs / np.maximum(1, sizes)[:, None]), distinct / size, again / size, np.log1p(counts))).astype(np.float32)


def train_ranking(docs: DataFrame, labels: DataFrame) -> Ranking | None:
    """Learn from ``docs(doc_id, text)`` and ``labels(doc_id, good)``; None unless there are texts of both kinds.

    All labelled texts are used. The threshold is the quantile of their
    strengths at the share of bad ones, halfway to the next strength. Null labels and texts are left out.
    Texts stay where they are read: only their features, which pack well, are shuffled to the labels.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    described = docs.where("text is not null").select("doc_id", "text").mapInArrow(_features, f"doc_id {kind}, features binary")
    known = labels.where("good is not null").select("doc_id", "good").hint("merge")  # labels grow with the texts
    texts = stored(described.join(known, "doc_id").select(F.xxhash64("doc_id").alias("place"), "good", "features"))
    counts = {r.good: r["count"] for r in texts.groupBy("good").count().collect()}
    if len(counts) < 2:
        return None
    groups = -(-sum(counts.values()) // GROUP_TEXTS)
    # A text of a rare kind goes to several groups, so that each group can compare.
    copies = {kind: min(groups, -(-groups * LEAST_TEXTS // n)) for kind, n in counts.items()}
    copy = F.explode(F.sequence(F.lit(0), F.when(F.col("good"), copies[True]).otherwise(copies[False]) - 1))
    dealt = texts.withColumn("copy", copy).select(F.pmod(F.col("place") + F.col("copy"), F.lit(groups)).alias("group"), "good", "features")
    learned = dealt.groupBy("group").applyInArrow(_learn_group, "group long, weights binary").collect()
    ranking = Ranking(np.mean([np.frombuffer(r.weights) for r in sorted(learned)], axis=0))

    def strengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array(ranking.strengths(_matrix(batch.column("features"))), pa.float64())], names=["strength"])

    found = texts.select("features").mapInArrow(strengths, "strength double").withColumn("step", F.floor(F.col("strength") * 1000))
    steps = sorted(found.groupBy("step").count().collect())
    ends = np.cumsum([r["count"] for r in steps])
    # The last bad text and the one after it, first by thousandths and then exactly.
    ranks = np.array([counts[False], counts[False] + 1])
    first, last = np.searchsorted(ends, ranks)
    near = sorted(found.where(F.col("step").isin(steps[first].step, steps[last].step)).groupBy("strength").count().collect())
    places = np.searchsorted(np.cumsum([r["count"] for r in near]), ranks - (ends[first] - steps[first]["count"]))
    ranking.threshold = float(np.mean([near[i].strength for i in places]))
    return ranking


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in word_slices(batch.column("text")):
            features = pa.array([row.tobytes() for row in text_features(part)], pa.binary())
            yield pa.record_batch([batch.column("doc_id").slice(part.first, part.count), features], names=["doc_id", "features"])


def _matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(features.to_pylist()), np.float32).reshape(len(features), RUNS + 3)


def _learn_group(texts: pa.Table) -> pa.Table:
    """Weights from one group of texts, whatever their order; no row for texts of one kind."""
    texts = texts.sort_by("features")
    features, good = _matrix(texts["features"]), texts["good"].to_numpy()
    weights = [] if good.all() or not good.any() else [learn_weights(features[good], features[~good]).tobytes()]
    return pa.table({"group": texts["group"].slice(0, len(weights)), "weights": pa.array(weights, pa.binary())})


def score_quality(docs: DataFrame, ranking: Ranking | None) -> DataFrame:
    """``score`` (0 to 1) for each of ``docs(doc_id, text)`` from its whole text; null counts as empty.

    Without a ranking, every text gets LEAST_SCORE. Other columns are not read.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in word_slices(batch.column("text")):
                scores = ranking.scores(text_features(part)) if ranking else np.full(part.count, LEAST_SCORE)
                yield pa.record_batch([batch.column("doc_id").slice(part.first, part.count), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {kind}, score double")


def held_out() -> Column:
    """A fifth of the documents, by the checksum of their id, that training never sees."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of those that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))
    scores = score_quality(docs, train_ranking(docs.where(~held_out()), labels.where(~held_out())))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))
