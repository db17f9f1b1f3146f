"""Hourly window queries over current comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clipsense.operators import windows as win
from clipsense.plans.inputs import Inputs


def video_sentiment_windows(spark: SparkSession, root: str) -> DataFrame:
    """Hourly positive, negative and total comments per video."""
    return win.video_windows(Inputs(spark, root).current_scored())


def author_sentiment_windows(spark: SparkSession, root: str) -> DataFrame:
    """Hourly count and mean score of strong comments per author and video."""
    return win.author_windows(Inputs(spark, root).current_scored())


def watchlist_windows(spark: SparkSession, root: str) -> DataFrame:
    """Hourly count and mean score of tagged strong comments per tag string and video."""
    return win.watchlist_windows(Inputs(spark, root).current_enriched())


def watchlist_windows_per_tag(spark: SparkSession, root: str) -> DataFrame:
    """As ``watchlist_windows`` but per single distinct tag."""
    return win.watchlist_windows(Inputs(spark, root).current_enriched(), per_tag=True)
