"""Dashboard query plans over the input tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from clipsense.functions.sentiment import add_sentiment
from clipsense.operators import approx
from clipsense.operators import reports as rep
from clipsense.operators import windows as win
from clipsense.operators.captures import current_comments
from clipsense.operators.enrich import comment_sentiment
from clipsense.plans.inputs import Inputs
from clipsense.plans.transcripts import top_phrases
from clipsense.plans.videos import served_videos

SUMMARY_START = datetime(2026, 3, 8, tzinfo=timezone.utc)
SUMMARY_END = datetime(2026, 3, 15, tzinfo=timezone.utc)


def headline_measures(spark: SparkSession, root: str) -> DataFrame:
    """Comments, likes and videos in total and by sentiment class."""
    return rep.headline_measures(Inputs(spark, root).current_scored())


def sentiment_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily comments per video and likes per comment, by class."""
    return rep.sentiment_trend(Inputs(spark, root).current_scored())


def video_sentiment_summary(spark: SparkSession, root: str, start: datetime = SUMMARY_START,
                            end: datetime = SUMMARY_END) -> DataFrame:
    """Class breakdown and gauge per video for windows starting in [start, end).

    The range is applied to the raw publish time first, so only the needed
    row groups are read.
    """
    inp = Inputs(spark, root)
    comments = inp.comments.where(rep.hour_range_filter(start, end))
    scored = comment_sentiment(current_comments(comments), inp.lexicon)
    return rep.video_sentiment_summary(win.video_windows(scored), start, end)


def video_hourly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Comments by class and hour of day per video."""
    return rep.video_hourly_trend(Inputs(spark, root).current_scored())


def video_detail(spark: SparkSession, root: str) -> DataFrame:
    """Each comment with its video's metadata and top transcript phrases."""
    inp = Inputs(spark, root)
    return rep.video_detail(inp.current_scored(), served_videos(inp), top_phrases(inp))


def top_commenters(spark: SparkSession, root: str) -> DataFrame:
    """Ten most active commenters per video."""
    return rep.top_commenters(Inputs(spark, root).current_scored())


def commenter_hourly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Each commenter's hourly comment count and mean score."""
    return rep.commenter_hourly_trend(Inputs(spark, root).current_scored())


def commenter_detail(spark: SparkSession, root: str) -> DataFrame:
    """Each commenter's comments with the videos they were made on."""
    inp = Inputs(spark, root)
    return rep.commenter_detail(inp.current_scored(), served_videos(inp))


def author_activity(spark: SparkSession, root: str) -> DataFrame:
    """Window rows of high-volume or strongly-opinionated authors."""
    return rep.author_activity(win.author_windows(Inputs(spark, root).current_scored()))


def tag_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Per watch-list tag and window: comments, mean score, videos."""
    return rep.tag_timeline(win.watchlist_windows(Inputs(spark, root).current_enriched()))


def tag_video_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Top transcript phrases of videos on which each tag appears."""
    inp = Inputs(spark, root)
    return rep.tag_video_phrases(win.watchlist_windows(inp.current_enriched()), top_phrases(inp))


def channel_sentiment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Comment sentiment per channel."""
    inp = Inputs(spark, root)
    return rep.channel_sentiment_summary(inp.current_scored(), served_videos(inp))


def comment_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Reported against captured comment counts per served video."""
    inp = Inputs(spark, root)
    return rep.comment_coverage(served_videos(inp), inp.current())


def approx_distinct_commenters(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct commenters per video and day."""
    return approx.distinct_commenters(Inputs(spark, root).comments)


def approx_like_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of likes per video."""
    return approx.like_percentiles(Inputs(spark, root).current())


def rating_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon class against human rating labels.

    Ratings (a small share of comments) are joined to their comment rows first,
    so only rated comments are scored.
    """
    inp = Inputs(spark, root)
    rated = inp.table("comment_ratings").select("seq", "label").join(
        inp.comments.select("seq", "text"), "seq")
    scored = add_sentiment(rated, inp.lexicon)
    return rep.rating_agreement(scored).select("label", "sentiment_class", "n", "share")


def channel_daily_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Daily comments by sentiment class per channel."""
    inp = Inputs(spark, root)
    return rep.channel_daily_sentiment(inp.current_scored(), served_videos(inp))


def commenter_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each commenter's bursts of activity (pauses over 30 minutes split them), with count and mean score."""
    return rep.commenter_sessions(Inputs(spark, root).current_scored())


def video_sentiment_shift(spark: SparkSession, root: str) -> DataFrame:
    """Daily positive share per video and its change since the previous day."""
    return rep.video_sentiment_shift(Inputs(spark, root).current_scored())
