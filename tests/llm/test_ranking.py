"""Quality ranking on made-up texts: accuracy on texts that training never saw, and odd rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from codeloom.llm import ranking

ODD = [None, "", " \n", "one", "é 日本 👍", "word " * 50_000, "#" * 100_000]


def made_up(n, seed):
    """Plain sentences, and texts that shout, repeat themselves or are full of signs."""
    draw = random.Random(seed)
    for i in range(n):
        words = ["".join(draw.choices("aeiounrtls", k=draw.randrange(2, 9))) for _ in range(draw.randrange(15, 200))]
        good, kind = draw.random() < 0.8, draw.randrange(3)
        text = ". ".join(" ".join(words[j:j + 9]).capitalize() for j in range(0, len(words), 9)) + "."
        yield i, text if good else [text.upper(), " ".join(f"{w}%%" for w in words), " ".join(words[:3] * 20)][kind], good


def test_held_out_texts(spark):
    rows = list(made_up(900, 1))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").withColumns({"score": F.lit("clash"), "good": F.lit(None).cast("int")})
    labels = spark.createDataFrame([(i, good) for i, _, good in rows[:500]] + [(3, None), (10**9, True)], "doc_id long, good boolean")
    learned = ranking.train_ranking(docs, labels)
    again = ranking.train_ranking(docs.repartition(5), labels)
    assert np.allclose(learned.weights, again.weights) and np.isclose(learned.threshold, again.threshold)
    scores = {r.doc_id: r.score for r in ranking.score_quality(docs, learned).collect()}
    right = [(scores[i] >= ranking.LEAST_SCORE) == good for i, _, good in rows[500:]]
    assert len(scores) == 900 and np.mean(right) > 0.97


def test_odd_texts(spark):
    rows = list(made_up(200, 2))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    learned = ranking.train_ranking(docs, spark.createDataFrame([(i, good) for i, _, good in rows], "doc_id long, good boolean"))
    odd = spark.createDataFrame([*enumerate(ODD), (None, "no id"), (1, "same id")], "doc_id long, text string")
    scores = ranking.score_quality(odd, learned).collect()
    assert len(scores) == len(ODD) + 2 and all(0 <= r.score <= 1 for r in scores)
    assert len({r.score for r in scores if r.doc_id in (0,)} | {r.score for r in scores if r.doc_id == 1}) == 2  # null counts as empty
    assert ranking.score_quality(odd.limit(0), learned).count() == 0


def test_one_kind_of_label_gives_no_ranking(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    for labels in ([], [(1, True)], [(1, True), (2, False)]):
        learned = ranking.train_ranking(docs, spark.createDataFrame(labels, "doc_id long, good boolean"))
        assert learned is None
    assert {r.score for r in ranking.score_quality(docs, None).collect()} == {ranking.LEAST_SCORE}


def test_all_labelled_texts_are_learned_from(spark, monkeypatch):
    """A few groups learn from all texts, although one kind is rare; the threshold counts every bad text."""
    monkeypatch.setattr(ranking, "GROUP_TEXTS", 150)
    seen = []
    mean = np.mean
    monkeypatch.setattr(ranking.np, "mean", lambda found, **by: seen.append(len(found)) or mean(found, **by))
    rows = list(made_up(900, 3))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    learned = ranking.train_ranking(docs, spark.createDataFrame([(i, good) for i, _, good in rows], "doc_id long, good boolean"))
    assert seen[0] == 6
    scores = {r.doc_id: r.score for r in ranking.score_quality(docs, learned).collect()}
    below = sum(s < ranking.LEAST_SCORE for s in scores.values())
    assert abs(below - sum(not good for *_, good in rows)) <= 1
    assert mean([(scores[i] >= ranking.LEAST_SCORE) == good for i, _, good in rows]) > 0.97


def test_only_features_are_shuffled_to_the_labels(spark, monkeypatch):
    """Texts are described where they are read, before they meet their labels."""
    plans = []
    stored = ranking.stored
    monkeypatch.setattr(ranking, "stored", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or stored(df))
    rows = list(made_up(50, 4))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    ranking.train_ranking(docs, spark.createDataFrame([(i, good) for i, _, good in rows], "doc_id long, good boolean"))
    joined, described = plans[0].split("MapInArrow")
    assert "Join" in joined and "Join" not in described and "text" not in joined
