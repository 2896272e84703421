"""The toxicity model on texts made up for the test, and its held-out accuracy."""

import os
import random

from pyspark.sql import functions as F

from gridlake.llm import queries, toxicity

DOCS, LABELS = "doc_id long, text string, score string", "doc_id long, toxic int, text string"


def test_two_words_are_toxic_only_together(spark):
    random.seed(5)
    rows = []
    for i in range(1_200):
        marks = random.choice([[], [], ["grumbles"], ["plumbers"], ["grumbles", "plumbers"]])
        words = [random.choice(["over", "under", "river", "stone", "cloud", "paper"]) for _ in range(12)] + marks
        random.shuffle(words)
        rows.append((i, " ".join(words), int(len(marks) == 2)))
    docs = spark.createDataFrame([(i, text, "clash") for i, text, _ in rows], DOCS)
    labels = spark.createDataFrame([(i, toxic, "clash") for i, _, toxic in rows if i % 3], LABELS)
    model = toxicity.learn(docs, labels)
    wrong = sum((model.score(text) >= 0.5) != toxic for i, text, toxic in rows if i % 3 == 0)
    assert wrong <= 4


def test_odd_rows_have_a_score(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", None), (2, "a b", None), (None, "x" * 200_000, None)], DOCS)
    odd = spark.createDataFrame([(1, 1, None), (1, None, None), (None, 1, None), (2, 0, None), (2, 0, None)], LABELS)
    for labels in (odd, odd.limit(0)):
        model = toxicity.learn(docs, labels)
        scores = [row[0] for row in docs.select(toxicity.toxicity(F.col("text"), model)).collect()]
        assert len(scores) == 4 and all(0 <= score <= 1 for score in scores)
    assert scores == [0.5] * 4
    assert docs.limit(0).select(toxicity.toxicity(F.col("text"), model)).count() == 0


def test_held_out_toxic_texts_are_found(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scored = queries.toxicity_scores(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    shares = dict(scored.filter("held_out").groupBy("toxic").agg(F.avg("predicted")).collect())
    assert shares[1] > 0.85 and shares[0] < 0.02
