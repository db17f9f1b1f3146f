"""Tumbling-window sentiment aggregates by video, author and watch-list tag.

All work in batch and in Structured Streaming (``groupBy`` over ``window``).
Partial aggregation happens before the shuffle, so a hot video or author only
adds one partial row per task. Means are computed as an exact decimal sum
divided by the count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipsense.functions.sentiment import DEFAULT_THRESHOLD, SCORE
from clipsense.functions.tags import NO_TAGS

HOUR = "60 minutes"


def _window(size: str) -> Column:
    return F.window("event_time", size).alias("w")


def mean_score(col: str = "score") -> Column:
    return (F.sum(F.col(col).cast(SCORE)) / F.count("*")).cast("double")


def _strong_aggregates(threshold: float) -> list[Column]:
    """Count and mean score of the strong comments of a group.

    The test of the score is part of the aggregate. As a filter it would be
    moved below the de-duplication of comments, which would score every copy.
    """
    strong = F.when(F.abs("score") > F.lit(threshold), F.col("score").cast(SCORE))
    mean = F.sum(strong) / F.nullif(F.count(strong), F.lit(0))
    return [F.count(strong).alias("num_comments"), mean.cast("double").alias("avg_sentiment")]


def _with_bounds(df: DataFrame, *keys: str) -> list[Column]:
    return [*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")]


def video_windows(enriched: DataFrame, size: str = HOUR) -> DataFrame:
    """Positive, negative and total comments per video and window (no filter)."""
    return (enriched.where(F.col("event_time").isNotNull())
            .groupBy("video_id", _window(size))
            .agg(F.sum("is_positive").cast("long").alias("sum_positive"),
                 F.sum("is_negative").cast("long").alias("sum_negative"),
                 F.count("*").alias("total"))
            .select(*_with_bounds(enriched, "video_id"), "sum_positive", "sum_negative", "total"))


def author_windows(enriched: DataFrame, size: str = HOUR, threshold: float = DEFAULT_THRESHOLD,
                   more_than: int = 0) -> DataFrame:
    """Count and mean score of strong comments per author, video and window."""
    return (enriched.where(F.col("event_time").isNotNull()).groupBy("author", "video_id", _window(size))
            .agg(*_strong_aggregates(threshold)).where(F.col("num_comments") > more_than)
            .select(*_with_bounds(enriched, "author", "video_id"), "num_comments", "avg_sentiment"))


def watchlist_windows(enriched: DataFrame, size: str = HOUR, threshold: float = DEFAULT_THRESHOLD,
                      per_tag: bool = False) -> DataFrame:
    """Count and mean score of tagged strong comments per tag, video and window.

    By default the group is the whole tag string; with ``per_tag`` a comment
    counts once for each distinct tag it carries.
    """
    rows = enriched.where(F.col("event_time").isNotNull() & F.col("tag_key").isNotNull()
                          & (F.col("tag_key") != NO_TAGS))
    key = "tag_key"
    if per_tag:
        rows = rows.withColumn("tag", F.explode(F.array_distinct("tags")))
        key = "tag"
    return (rows.groupBy(key, "video_id", _window(size))
            .agg(*_strong_aggregates(threshold)).where("num_comments > 0")
            .select(*_with_bounds(rows, key, "video_id"), "num_comments", "avg_sentiment"))
