"""Comment enrichment (sentiment, flags, event time, watch-list tags) and filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipsense.functions.sentiment import DEFAULT_THRESHOLD, add_sentiment
from clipsense.functions.tags import NO_TAGS, add_tags


def stamp_event_time(df: DataFrame, source: str = "published") -> DataFrame:
    """Event time for windows: the publish time, or ingestion time on request."""
    if source == "published":
        return df.withColumn("event_time", F.col("published_at"))
    if source == "processing":
        return df.withColumn("event_time", F.current_timestamp())
    raise ValueError(f"unknown event-time source {source!r}")


def comment_sentiment(comments: DataFrame, lexicon: DataFrame,
                      threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Score, flags, class and event time for each comment row."""
    return stamp_event_time(add_sentiment(comments, lexicon, threshold=threshold))


def enrich_comments(comments: DataFrame, lexicon: DataFrame, watch_terms: DataFrame,
                    threshold: float = DEFAULT_THRESHOLD, event_time: str = "published",
                    tag_mode: str = "token") -> DataFrame:
    """Sentiment, flags, event time and tags; one row out per row in."""
    scored = add_sentiment(comments, lexicon, threshold=threshold)
    return add_tags(stamp_event_time(scored, event_time), watch_terms, mode=tag_mode)


def strong_comments(df: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Rows whose absolute score is above the threshold (exactly it is not strong)."""
    return df.where(F.abs("score") > F.lit(threshold))


def tagged_comments(df: DataFrame) -> DataFrame:
    """Rows carrying at least one watch-list tag."""
    return df.where(F.col("tag_key").isNotNull() & (F.col("tag_key") != NO_TAGS))


def comments_with_tags(df: DataFrame, chosen: list[str]) -> DataFrame:
    """Rows whose tags include any chosen tag; ``matched`` lists them sorted."""
    matched = F.array_sort(F.array_distinct(F.filter("tags", lambda t: t.isin(chosen))))
    return df.withColumn("matched", matched).where(F.size("matched") > 0)
