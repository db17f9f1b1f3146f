"""Shared building blocks of the query plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clipsense.functions.lookup import word_list
from clipsense.operators.captures import current_comments
from clipsense.operators.enrich import comment_sentiment, enrich_comments
from clipsense.sources.tables import read_table, spread

# Tables whose rows carry text processed row by row.
TEXT_TABLES = {"comment_captures", "transcript_captures", "feed_messages", "landing_files", "video_captures"}


def use_utc(spark: SparkSession) -> None:
    """Days and hours of day are UTC in every query; pin the session time zone."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


class Inputs:
    """Lazily read tables and derived inputs of one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        use_utc(spark)

    def table(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.root, name)
        return spread(df) if name in TEXT_TABLES else df

    @property
    def comments(self) -> DataFrame:
        return self.table("comment_captures")

    @property
    def lexicon(self) -> DataFrame:
        return self.table("lexicon_terms")

    @property
    def watch_terms(self) -> DataFrame:
        return self.table("watch_terms")

    def stop_words(self) -> list[str]:
        return word_list(self.table("stop_words"), "word")

    def current(self) -> DataFrame:
        """Each comment once, in its latest captured state."""
        return current_comments(self.comments)

    def current_scored(self) -> DataFrame:
        return comment_sentiment(self.current(), self.lexicon)

    def current_enriched(self) -> DataFrame:
        return enrich_comments(self.current(), self.lexicon, self.watch_terms)
