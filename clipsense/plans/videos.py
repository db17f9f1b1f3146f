"""Video-record queries: conforming, daily captures, growth, ranking, served table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from clipsense.operators import captures as cap
from clipsense.operators.merge import merge_videos
from clipsense.operators.ranking import top_k
from clipsense.plans.inputs import Inputs

SERVED_VIDEO_COLUMNS = ["video_id", "published_at", "channel_id", "channel_title", "title", "description",
                        "category_id", "view_count", "like_count", "favorite_count", "comment_count",
                        "created_seq", "updated_seq"]


def conform_videos(spark: SparkSession, root: str) -> DataFrame:
    """Raw video captures as served columns (clean text, integer category, 64-bit counters)."""
    return cap.conform_videos(Inputs(spark, root).table("video_captures"))


def latest_daily_video_capture(spark: SparkSession, root: str) -> DataFrame:
    """The last capture of each video per UTC day."""
    return cap.latest_daily_video_capture(Inputs(spark, root).table("video_captures"))


def served_videos(inp: Inputs) -> DataFrame:
    """The served video table after applying every capture in arrival order."""
    return merge_videos(cap.conform_videos(inp.table("video_captures"))).select(*SERVED_VIDEO_COLUMNS)


def upsert_videos(spark: SparkSession, root: str) -> DataFrame:
    """Served videos: first-seen descriptive fields, latest counters."""
    return served_videos(Inputs(spark, root))


def video_view_growth(spark: SparkSession, root: str) -> DataFrame:
    """Daily views per video and the change since its previous captured day."""
    daily = cap.latest_daily_video_capture(Inputs(spark, root).table("video_captures").select(
        "seq", "captured_at", "video_id", "view_count"))
    w = Window.partitionBy("video_id").orderBy("capture_day")
    views = F.col("view_count").try_cast("long")
    return (daily.select("video_id", "capture_day", views.alias("view_count"))
            .withColumn("prev_day", F.lag("capture_day").over(w))
            .withColumn("view_delta", F.col("view_count") - F.lag("view_count").over(w))
            .select("video_id", "capture_day", "view_count", "prev_day", "view_delta"))


def trending_video_ranking(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Each day's top videos by views (ties: video id ascending)."""
    daily = cap.latest_daily_video_capture(Inputs(spark, root).table("video_captures").select(
        "seq", "captured_at", "video_id", "view_count", "title"))
    ranked = top_k(daily.withColumn("views", cap.to_long_or_zero(F.col("view_count"))),
                   ["capture_day"], [F.desc("views"), F.asc("video_id")], k)
    return ranked.select("capture_day", F.col("rank").cast("int"), "video_id",
                         F.col("views").alias("view_count"), "title")
