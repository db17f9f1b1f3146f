"""Comment-level queries: current state, scoring, tagging, cleaning, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipsense.functions.tags import add_tags
from clipsense.functions.text import clean_text
from clipsense.operators import captures as cap
from clipsense.operators import enrich
from clipsense.plans.inputs import Inputs

COMMENT_COLUMNS = ["seq", "captured_at", "video_id", "author", "text", "published_at", "like_count"]


def current_comments(spark: SparkSession, root: str) -> DataFrame:
    """Each comment once (equal video, author, publish time, text), latest capture."""
    return Inputs(spark, root).current()


def latest_comment_capture(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each video's newest comment capture."""
    return cap.latest_comment_capture(Inputs(spark, root).comments)


def comment_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon score, flags, class and event time of every comment row."""
    inp = Inputs(spark, root)
    return enrich.comment_sentiment(inp.comments, inp.lexicon).select(
        "seq", "video_id", "author", "published_at", "like_count", "score",
        "is_positive", "is_negative", "sentiment_class", "event_time")


def watchlist_tags(spark: SparkSession, root: str) -> DataFrame:
    """Watch-list tags of every comment row, whitespace-token matching."""
    inp = Inputs(spark, root)
    return add_tags(inp.comments, inp.watch_terms, mode="token").select("seq", "tags", "tag_key")


def watchlist_phrase_tags(spark: SparkSession, root: str) -> DataFrame:
    """Watch-list tags of every comment row, word-boundary phrase matching."""
    inp = Inputs(spark, root)
    return add_tags(inp.comments, inp.watch_terms, mode="phrase").select("seq", "tags", "tag_key")


def clean_comment_text(spark: SparkSession, root: str) -> DataFrame:
    """Comment text without punctuation, cut to 1,000 tokens, for serving."""
    c = Inputs(spark, root).comments
    return c.select("seq", clean_text(F.col("text"), 1000).alias("clean_text"))


def validate_comment_captures(spark: SparkSession, root: str) -> DataFrame:
    """Route comment rows to a clean table and a quarantine; return the quarantine.

    Each rejected row carries the first reason it fails.
    """
    from clipsense.session import scratch_path

    clean, quarantine = scratch_path(spark, "comments-clean"), scratch_path(spark, "comments-quarantine")
    cap.route_comments(Inputs(spark, root).comments, clean, quarantine)
    return spark.read.parquet(quarantine).select("seq", "reason")


def strong_comments(spark: SparkSession, root: str) -> DataFrame:
    """Comment rows with strong sentiment either way."""
    inp = Inputs(spark, root)
    scored = enrich.comment_sentiment(inp.comments, inp.lexicon)
    return enrich.strong_comments(scored).select("seq", "video_id", "author", "published_at", "score")


def tagged_comments(spark: SparkSession, root: str) -> DataFrame:
    """Comment rows mentioning at least one watch-list word."""
    inp = Inputs(spark, root)
    tagged = add_tags(inp.comments, inp.watch_terms, mode="token")
    return enrich.tagged_comments(tagged).select("seq", "video_id", "tag_key")


def comments_with_tags(spark: SparkSession, root: str, chosen: tuple[str, ...] = ("#budget", "#transit")) -> DataFrame:
    """Current comments carrying any chosen tag, with the chosen tags found."""
    inp = Inputs(spark, root)
    tagged = add_tags(inp.current(), inp.watch_terms, mode="token")
    return enrich.comments_with_tags(tagged, list(chosen)).select("seq", "video_id", "matched")
