"""Learned models: held-out accuracy, equal texts, and topic weights for every transcript."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from clipsense.operators import models
from clipsense.plans.inputs import Inputs
from tests.conftest import data_dir


def test_sentiment_model_is_right_on_held_out_ratings(spark):
    inputs = Inputs(spark, data_dir("sf0.01"))
    model, accuracy = models.train_sentiment_model(inputs.comments, inputs.table("comment_ratings"), inputs.lexicon)
    row = accuracy.first()
    assert row["held_out"] > 50 and row["accuracy"] >= 0.7
    predicted = models.predict_sentiment(model, inputs.comments, inputs.lexicon).join(
        inputs.comments.select("seq", "text"), "seq")
    assert predicted.groupBy("text").agg(F.count_distinct("predicted").alias("n")).where("n > 1").isEmpty()


def test_every_transcript_with_words_has_topics(spark):
    # Made-up tokens: "rare" holds only words that no other video has, "silent" holds none.
    rows = [(f"v{i}", ["city", "budget", "vote"] * 3) for i in range(6)] + [
        ("rare", ["zyx"]), ("rare", ["wvu"]), ("silent", [])]
    _, weights = models.topic_model(spark.createDataFrame(rows, "video_id string, tokens array<string>"), k=2, max_iter=5)
    found = {r.video_id: sum(r.w) for r in weights.select("video_id", vector_to_array("topic_weights").alias("w")).collect()}
    assert set(found) == {f"v{i}" for i in range(6)} | {"rare"}
    assert all(abs(total - 1) < 1e-6 for total in found.values())
