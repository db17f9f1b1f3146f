"""Ingest plans: landing files, stored API pages and the message feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipsense.session import scratch_path
from clipsense.sources import feed as fd
from clipsense.sources import landing as ld
from clipsense.sources.sinks import write_parquet
from clipsense.sources.tables import read_table_stream
from clipsense.streaming import jobs
from clipsense.operators.enrich import enrich_comments
from clipsense.plans.inputs import Inputs, use_utc


def _files(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).table("landing_files")


def _landed(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Run the landing job over the landed files; messages and rejects stay beside the records."""
    out, checkpoint = scratch_path(spark, f"landed-{kind}"), scratch_path(spark, f"landed-{kind}-ckpt")
    jobs.stream_landed_files(read_table_stream(spark, root, "landing_files"), kind, out, checkpoint).awaitTermination()
    return jobs.landed_records(spark, out)


def land_comment_files(spark: SparkSession, root: str) -> DataFrame:
    """Typed comment records of the comment landing folder, with their file."""
    return _landed(spark, root, "comments")


def land_transcript_files(spark: SparkSession, root: str) -> DataFrame:
    """Typed segment records of the transcript landing folder, with their file."""
    return _landed(spark, root, "transcripts")


def land_video_files(spark: SparkSession, root: str) -> DataFrame:
    """Flat typed video records of the daily trending-video files, with their file."""
    return _landed(spark, root, "videos")


def extract_page_comments(spark: SparkSession, root: str) -> DataFrame:
    """One row per top-level comment of the stored comment-thread pages."""
    return ld.extract_page_comments(_files(spark, root))


def unnest_video_pages(spark: SparkSession, root: str) -> DataFrame:
    """Items of the stored video pages, flattened one level."""
    return ld.unnest_video_pages(_files(spark, root))


def decode_feed_messages(spark: SparkSession, root: str) -> DataFrame:
    """Typed comment rows of the comment topic; undecodable messages are written to a folder of rejects."""
    rows, rejects = fd.decode_messages(Inputs(spark, root).table("feed_messages"), "comments")
    write_parquet(rejects, scratch_path(spark, "feed-rejects"))
    return rows


ENRICHED_COLUMNS = ["seq", "captured_at", "video_id", "author", "text", "published_at", "like_count",
                    "score", "is_positive", "is_negative", "event_time", "tag_key"]


def enriched_rows(inp: Inputs) -> DataFrame:
    """Every comment row with score, flags, event time and tag key."""
    return enrich_comments(inp.comments, inp.lexicon, inp.watch_terms).select(*ENRICHED_COLUMNS)


def encode_feed_messages(spark: SparkSession, root: str) -> DataFrame:
    """Enriched comment rows as JSON message values keyed by seq."""
    return fd.encode_records(enriched_rows(Inputs(spark, root)), key="seq")


def archive_feed_topics(spark: SparkSession, root: str) -> DataFrame:
    """Archive every feed topic to Parquet twice in a row; count archived and rejected rows.

    The second run starts from the checkpoint of the first and adds nothing.
    """
    use_utc(spark)
    archive = scratch_path(spark, "feed-archive")
    checkpoint = scratch_path(spark, "feed-archive-checkpoint")
    for _ in range(2):
        fd.start_archive(read_table_stream(spark, root, "feed_messages"), archive, checkpoint).awaitTermination()
    parts = []
    for topic in fd.TOPICS:
        parts.append(fd.read_archive(spark, archive, topic)
                     .select(F.lit(topic).alias("topic"), F.lit(1).alias("a"), F.lit(0).alias("r")))
        parts.append(fd.read_archive(spark, archive, f"_rejects/{topic}")
                     .select(F.lit(topic).alias("topic"), F.lit(0).alias("a"), F.lit(1).alias("r")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("topic").agg(F.sum("a").cast("long").alias("archived_rows"),
                                     F.sum("r").cast("long").alias("rejected_rows"))


def compact_feed_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive the feed by topic and day without re-sent copies; count records and copies of each day."""
    archive = scratch_path(spark, "compact-archive")
    fd.compact_archive(Inputs(spark, root).table("feed_messages"), archive)
    days = [spark.read.schema("copies long, day date").parquet(f"{archive}/{topic}").select(F.lit(topic).alias("topic"), "day", "copies")
            for topic in fd.TOPICS]
    return (reduce(DataFrame.unionByName, days).groupBy("topic", "day")
            .agg(F.count("*").alias("records"), F.sum(F.col("copies") - 1).alias("copies_removed")))
