"""Model plans: train, evaluate, save and apply."""

from __future__ import annotations

import logging

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipsense.operators import models as md
from clipsense.operators.captures import extract_segments
from clipsense.operators.phrases import tokenize_segments
from clipsense.plans.inputs import Inputs
from clipsense.session import scratch_path

log = logging.getLogger(__name__)


def comment_sentiment_model(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Learn a sentiment classifier from human ratings and label every comment.

    The ratings of 20% of rated comments are held out; the held-out accuracy is
    logged and saved with the model under ``model_dir`` (a new folder under the
    shared folder by default).
    """
    inp = Inputs(spark, root)
    model, accuracy = md.train_sentiment_model(inp.comments, inp.table("comment_ratings"), inp.lexicon)
    target = model_dir or scratch_path(spark, "sentiment-model")
    model.write().save(f"{target}/model")
    accuracy.write.json(f"{target}/holdout_accuracy")
    row = spark.read.json(f"{target}/holdout_accuracy").first()
    log.warning("sentiment model held-out accuracy %.4f over %d ratings", row["accuracy"], row["held_out"])
    return md.predict_sentiment(model, inp.comments, inp.lexicon)


def transcript_topic_model(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Topics of current English transcripts (LDA) and each video's topic weights.

    Each video's document is all tokens of its current English track.
    """
    inp = Inputs(spark, root)
    tokens = tokenize_segments(extract_segments(inp.table("transcript_captures")), inp.stop_words())
    _, weights = md.topic_model(tokens, k=k)
    arr = weights.select("video_id", vector_to_array("topic_weights").alias("topic_weights"))
    top = F.array_position("topic_weights", F.array_max("topic_weights")) - 1
    return arr.withColumn("top_topic", top.cast("int"))
