"""Reducing raw captures to current state, and conforming raw records.

Comments are re-sent with every capture of their video; video records arrive
once or more per day; transcript tracks are re-captured. These operators pick
the current version with aggregations whose partial (map-side) phase runs
before the shuffle, and join a tiny per-key summary back instead of using a
window over a possibly huge key (one video may hold a third of all rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipsense.functions.text import ascii_or_placeholder, clean_text

COMMENT_KEY = ["video_id", "author", "published_at", "text"]
VIDEO_COUNTERS = ["view_count", "like_count", "favorite_count", "comment_count"]
ENGLISH_TRACKS = ["en", "en-US"]


def current_comments(captures: DataFrame) -> DataFrame:
    """One row per comment (equal video, author, publish time and text).

    Keeps the latest capture's seq, captured_at and like_count (greatest
    captured_at, then greatest seq), the first seq and the number of distinct
    capture times. Null key parts compare equal, as in any Spark grouping.

    Plan: two hash aggregations with fixed-width buffers, each combining rows
    map-side before its shuffle: per capture (re-sent copies collapse to their
    largest seq, so even a huge group of copies leaves each task as one row),
    then per comment, where capture times are unique so ``max_by`` on the
    capture time is exact.
    """
    per_capture = (captures
                   .groupBy(*COMMENT_KEY, "captured_at")
                   .agg(F.max("seq").alias("last_seq"), F.max_by("like_count", "seq").alias("likes"),
                        F.min("seq").alias("min_seq")))
    return (per_capture.groupBy(*COMMENT_KEY)
            .agg(F.max_by("last_seq", "captured_at").alias("seq"), F.max("captured_at").alias("captured_at"),
                 F.max_by("likes", "captured_at").alias("like_count"), F.min("min_seq").alias("first_seq"),
                 F.count("*").alias("n_captures"))
            .select(*COMMENT_KEY, "seq", "captured_at", "like_count", "first_seq", "n_captures"))


def latest_comment_capture(captures: DataFrame) -> DataFrame:
    """Rows of each video's newest capture only (re-sent copies included).

    The per-video maximum is a tiny aggregate, so the semi-join normally runs
    as a broadcast and the comment rows are never shuffled.
    """
    newest = captures.groupBy("video_id").agg(F.max("captured_at").alias("captured_at"))
    return captures.join(newest, ["video_id", "captured_at"], "left_semi") \
                   .select(*captures.columns)


def latest_transcript_capture(transcripts: DataFrame) -> DataFrame:
    """Newest capture per video and language, its segment count and capture count."""
    pick = F.max_by(F.struct("capture_id", "captured_at", F.size("segments").alias("n_segments")),
                    F.struct("captured_at", "capture_id"))
    return (transcripts.groupBy("video_id", "lang")
            .agg(pick.alias("_p"), F.count("*").alias("n_captures"))
            .select("video_id", "lang", "_p.capture_id", "_p.captured_at",
                    F.col("_p.n_segments").cast("int").alias("n_segments"), "n_captures"))


def latest_daily_video_capture(videos: DataFrame) -> DataFrame:
    """The last video record of each UTC day per video, columns unchanged."""
    cols = [c for c in videos.columns]
    return (videos.withColumn("capture_day", F.to_date("captured_at"))
            .groupBy("video_id", "capture_day")
            .agg(F.max_by(F.struct(*[c for c in cols if c != "video_id"]),
                          F.struct("captured_at", "seq")).alias("_r"))
            .select("video_id", "capture_day", *[f"_r.{c}" for c in cols if c != "video_id"]))


def to_long_or_zero(c) -> F.Column:
    """Integer text to a 64-bit integer; anything else (or null) to 0."""
    return F.coalesce(c.try_cast("long"), F.lit(0).cast("long"))


def conform_videos(videos: DataFrame, max_tokens: int = 100) -> DataFrame:
    """Raw video records to served columns.

    Title and description lose punctuation and are cut to ``max_tokens``
    tokens; an empty or non-ASCII result becomes ``N/A``. The category becomes an
    integer when it is integer text; counters are 64-bit and default to 0.
    """
    return videos.select(
        "seq", "video_id", "captured_at", "published_at", "channel_id", "channel_title",
        ascii_or_placeholder(clean_text(F.col("title"), max_tokens)).alias("title"),
        ascii_or_placeholder(clean_text(F.col("description"), max_tokens)).alias("description"),
        F.col("category_id").try_cast("int").alias("category_id"),
        *[to_long_or_zero(F.col(c)).alias(c) for c in VIDEO_COUNTERS],
    )


def comment_rejection_reason() -> F.Column:
    """Why a comment row cannot be served; null for a valid row."""
    return (F.when(F.col("author").isNull(), "null_author")
            .when(F.col("published_at").isNull(), "null_published_at")
            .when(F.col("published_at") > F.col("captured_at"), "published_after_capture")
            .when(F.col("text").isNull(), "null_text")
            .when(F.col("like_count") < 0, "negative_likes"))


def split_valid_comments(captures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with ``reason``)."""
    marked = captures.withColumn("reason", comment_rejection_reason())
    return (marked.where(F.col("reason").isNull()).drop("reason"),
            marked.where(F.col("reason").isNotNull()))


def route_comments(captures: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Append valid rows to the clean table and rejected rows, with reason, to quarantine."""
    from clipsense.sources.sinks import write_parquet

    valid, rejected = split_valid_comments(captures)
    write_parquet(valid, clean_path)
    write_parquet(rejected, quarantine_path)


def choose_english_track(transcripts: DataFrame, langs: list[str] | None = None) -> DataFrame:
    """Per video, the current English capture (newest; en before en-US; larger id)."""
    langs = langs or ENGLISH_TRACKS
    eng = transcripts.where(F.col("lang").isin(langs))
    pref = F.when(F.col("lang") == langs[0], 1).otherwise(0)
    choice = eng.groupBy("video_id").agg(
        F.max_by("capture_id", F.struct("captured_at", pref.alias("p"), "capture_id")).alias("capture_id"))
    return eng.join(choice, ["video_id", "capture_id"], "left_semi")


def extract_segments(transcripts: DataFrame, langs: list[str] | None = None) -> DataFrame:
    """One row per segment of each video's current English track."""
    chosen = choose_english_track(transcripts, langs)
    return (chosen.select("video_id", "capture_id", "lang",
                          F.posexplode("segments").alias("seg_index", "seg"))
            .select("video_id", "capture_id", "lang", F.col("seg_index").cast("int"),
                    "seg.text", "seg.start", "seg.duration"))
