"""Learned models: a comment sentiment classifier and transcript topics.

Both are Spark ML pipelines, trained and applied as distributed jobs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipsense.functions.sentiment import TOKEN, add_sentiment
from clipsense.session import shared_dir

# Labels -1, 0, 1 are stored as class indices 0, 1, 2.
LABEL_OFFSET = 1


def text_features(df: DataFrame, lexicon: DataFrame, text: str = "text") -> DataFrame:
    """Features computed from the text alone: lexicon score and flags, plus word counts."""
    scored = add_sentiment(df.withColumn("_text", F.coalesce(F.col(text), F.lit(""))), lexicon, text="_text")
    return scored.withColumn("lex_score", F.col("score")).withColumn(
        "lex_pos", F.col("is_positive").cast("double")).withColumn("lex_neg", F.col("is_negative").cast("double"))


def sentiment_pipeline(num_features: int = 1 << 14, reg: float = 0.02, max_iter: int = 30) -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="_text", outputCol="_words", pattern=TOKEN, gaps=False, toLowercase=True),
        HashingTF(inputCol="_words", outputCol="_tf", numFeatures=num_features),
        IDF(inputCol="_tf", outputCol="_tfidf", minDocFreq=2),
        VectorAssembler(inputCols=["_tfidf", "lex_score", "lex_pos", "lex_neg"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label_index", regParam=reg,
                           elasticNetParam=0.0, family="multinomial", maxIter=max_iter),
    ])


def holdout_mask(seq: F.Column, share: float = 0.2, seed: int = 7) -> F.Column:
    """A fixed pseudo-random share of rated comments, chosen by a hash of seq."""
    return (F.pmod(F.xxhash64(seq, F.lit(seed)), F.lit(1000)) < int(share * 1000))


def train_sentiment_model(comments: DataFrame, ratings: DataFrame, lexicon: DataFrame,
                          holdout: float = 0.2) -> tuple[PipelineModel, DataFrame]:
    """Train on ratings outside the hold-out; return the model and held-out accuracy.

    A comment rated twice contributes both ratings. The accuracy DataFrame has
    one row: held-out ratings and the share predicted correctly.
    """
    rated = ratings.select("seq", (F.col("label") + LABEL_OFFSET).cast("double").alias("label_index")) \
                   .join(comments.select("seq", "text"), "seq")
    feats = text_features(rated, lexicon).persist()
    held = holdout_mask(F.col("seq"), holdout)
    model = sentiment_pipeline().fit(feats.where(~held))
    scored = model.transform(feats.where(held))
    accuracy = scored.agg(F.count("*").alias("held_out"),
                          F.avg((F.col("prediction") == F.col("label_index")).cast("double")).alias("accuracy"))
    return model, accuracy


def predict_sentiment(model: PipelineModel, comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Predicted class (-1, 0, 1) for every comment row."""
    out = model.transform(text_features(comments.select("seq", "text"), lexicon))
    return out.select("seq", (F.col("prediction") - LABEL_OFFSET).cast("int").alias("predicted"))


def topic_model(tokens: DataFrame, k: int = 5, seed: int = 11, max_iter: int = 30,
                features: int = 1 << 16) -> tuple[LDAModel, DataFrame]:
    """Fit LDA topics on each video's transcript and give every video its topic weights.

    ``tokens`` has one row per segment (``video_id``, ``tokens``). Words are hashed
    to ``features`` numbers, so no vocabulary is gathered and rare words count
    too. A video's words are as many as its stored transcript row has. The EM
    optimizer keeps document and term statistics distributed and checkpoints its
    iterations into the shared checkpoint folder.
    """
    shared_dir(tokens.sparkSession)
    words = (tokens.groupBy("video_id").agg(F.flatten(F.collect_list("tokens")).alias("words"))
             .where(F.size("words") > 0))
    docs = HashingTF(inputCol="words", outputCol="counts", numFeatures=features).transform(words)
    model = LDA(featuresCol="counts", k=k, seed=seed, maxIter=max_iter, optimizer="em",
                checkpointInterval=10, topicDistributionCol="topic_weights").fit(docs)
    return model, model.transform(docs).select("video_id", "topic_weights")
