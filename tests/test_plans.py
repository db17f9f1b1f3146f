"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clipsense.operators import reports as rep
from clipsense.plans import comments, reports, transcripts, windows
from clipsense.plans import videos as videos_plans
from clipsense.plans.inputs import Inputs
from tests.conftest import data_dir


def phrase_ranking(spark, root):
    return transcripts.top_phrases(Inputs(spark, root))


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("plan", [comments.comment_sentiment, comments.watchlist_tags, windows.video_sentiment_windows,
                                  reports.headline_measures, reports.video_detail, phrase_ranking])
def test_no_row_python_or_cartesian(spark, plan):
    text = executed_plan(plan(spark, data_dir("sf0.001")))
    for op in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert op not in text


@pytest.mark.parametrize("plan", [phrase_ranking, reports.top_commenters,
                                  transcripts.comment_word_cloud, transcripts.transcript_tfidf_terms])
def test_top_k_limits_before_shuffle(spark, plan):
    text = executed_plan(plan(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_comment_reduction_is_hash_aggregated(spark):
    text = executed_plan(comments.current_comments(spark, data_dir("sf0.001")))
    assert "SortAggregate" not in text
    assert text.count("HashAggregate") >= 4


def test_time_range_reaches_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    df = reports.video_sentiment_summary(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    pushed = text[text.index("PushedFilters: ["):]
    pushed = pushed[:pushed.index("]")]
    assert "GreaterThanOrEqual(published_at" in pushed and "LessThan(published_at" in pushed


@pytest.fixture
def small_skew_limits(spark):
    """Settings under which a few thousand rows count as a skewed partition too large to broadcast."""
    limits = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
              "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
              "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
              "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB"}
    before = {k: spark.conf.get(k, None) for k in limits}
    for k, v in limits.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_hot_keys_are_split(spark, small_skew_limits):
    # Made-up comments, two thirds of them by one author on one video.
    hot = F.when(F.col("id") % 3 > 0, F.lit("hot")).otherwise((F.col("id") % 50).cast("string"))
    scored = spark.range(0, 30_000, 1, 4).select(
        F.col("id").alias("seq"), hot.alias("video_id"), hot.alias("author"), F.sha2(F.col("id").cast("string"), 256).alias("text"),
        F.timestamp_seconds("id").alias("published_at"), F.lit(1.0).alias("score"), F.lit("positive").alias("sentiment_class"))
    videos = scored.groupBy("video_id").agg(F.max("text").alias("title"), F.lit("c").alias("channel_title"),
                                            F.lit("c").alias("channel_id"), F.count("*").alias("view_count"))
    phrases = videos.select("video_id", F.lit(1).alias("rank"), F.col("title").alias("ngram"))
    windows_ = scored.select("author", "video_id", F.col("published_at").alias("window_start"),
                             F.lit(1).alias("num_comments"), F.rand(1).alias("avg_sentiment"))
    for df in (rep.video_detail(scored, videos, phrases), rep.commenter_detail(scored, videos), rep.author_activity(windows_)):
        assert len(df.collect()) == 30_000
        assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()


def test_view_growth_reads_no_descriptions(spark):
    text = videos_plans.video_view_growth(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "view_count" in text and "description" not in text
