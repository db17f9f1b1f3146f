"""Keyed merges (upserts) whose result does not depend on batch boundaries.

A served row keeps some columns from the first arrival of its key and takes
others from the last one. Each row stores both ends of its arrival order
(``created_seq``, ``updated_seq``), so merging is one ``groupBy`` over the
current rows and the changes:

    min_by(first columns, created_seq), max_by(last columns, updated_seq)

which is associative, commutative and idempotent: replaying a batch, or
splitting the input differently, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyed_merge(changes: DataFrame, key: list[str], first: list[str], last: list[str],
                seq: str | None = "seq", current: DataFrame | None = None) -> DataFrame:
    """Merge ``changes`` (one row per arrival, ordered by ``seq``) into ``current``.

    ``current`` has the output layout: key, first, last, created_seq, updated_seq.
    If ``changes`` tell when they are merged (``merged_at``), rows also record
    when they were created and last updated (``created_at``, ``updated_at``).
    Without ``seq``, ``changes`` are in the output layout too, one row per key.
    """
    timed = ("merged_at" if seq else "created_at") in changes.columns
    layout = [*key, *first, *last, "created_seq", "updated_seq", *(["created_at", "updated_at"] if timed else [])]
    if seq is None and current is None:
        return changes.select(*layout)

    def state(df: DataFrame, created: str, updated: str, made: str, changed: str) -> DataFrame:
        times = [F.col(made).alias("created_at"), F.col(changed).alias("updated_at")] if timed else []
        return df.select(*key, F.struct(*first).alias("_first"), F.struct(*last).alias("_last"),
                         F.col(created).alias("created_seq"), F.col(updated).alias("updated_seq"), *times)

    merged_before = ("created_seq", "updated_seq", "created_at", "updated_at")
    rows = state(changes, seq, seq, "merged_at", "merged_at") if seq else state(changes, *merged_before)
    if current is not None:
        rows = state(current, *merged_before).unionByName(rows)
    times = [F.min("created_at").alias("created_at"), F.max("updated_at").alias("updated_at")] if timed else []
    merged = rows.groupBy(*key).agg(
        F.min_by("_first", "created_seq").alias("_first"),
        F.max_by("_last", "updated_seq").alias("_last"),
        F.min("created_seq").alias("created_seq"),
        F.max("updated_seq").alias("updated_seq"), *times)
    return merged.select("*", "_first.*", "_last.*").select(*layout)


def replace_groups(current: DataFrame, changes: DataFrame, group: list[str]) -> DataFrame:
    """Replace every group present in ``changes`` wholesale; keep other groups.

    Rows of a refreshed group that the refresh no longer has are removed.
    """
    kept = current.join(changes.select(*group).distinct(), group, "left_anti")
    return kept.unionByName(changes.select(*current.columns))


VIDEO_FIRST = ["published_at", "channel_id", "channel_title", "title", "description", "category_id"]
VIDEO_LAST = ["view_count", "like_count", "favorite_count", "comment_count"]


def merge_videos(conformed: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Served videos: first-seen descriptive fields, latest counters."""
    return keyed_merge(conformed, ["video_id"], VIDEO_FIRST, VIDEO_LAST, "seq", current)


COMMENT_KEY = ["author", "video_id", "published_at"]


def merge_comments(enriched: DataFrame, current: DataFrame | None = None, seq: str | None = "seq") -> DataFrame:
    """Served comments keyed by (author, video, full publish time).

    ``enriched`` carries the cleaned text in ``text``; the first arrival's text
    is kept, likes, score, flags and tags follow the last arrival.
    """
    return keyed_merge(enriched, COMMENT_KEY, ["text"],
                       ["like_count", "score", "is_positive", "is_negative", "tag_key"], seq, current)


def first_and_last_arrivals(captures: DataFrame) -> DataFrame:
    """What served comments need of the captures of one micro-batch, in one row per key.

    ``first_text`` is the text of the first arrival; ``text`` and ``like_count`` are those of the last one.
    """
    return (captures.groupBy(*COMMENT_KEY)
            .agg(F.min_by(F.struct("text"), "seq").alias("_first"), F.max_by(F.struct("text", "like_count"), "seq").alias("_last"),
                 F.min("seq").alias("created_seq"), F.max("seq").alias("updated_seq"), F.min("merged_at").alias("created_at"))
            .select(*COMMENT_KEY, F.col("_first.text").alias("first_text"), "_last.text", "_last.like_count",
                    "created_seq", "updated_seq", "created_at", F.col("created_at").alias("updated_at")))


def merge_segments(arrivals: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Served transcript segments keyed by (video, start): first duration, last text.

    Arrival order is (captured_at, capture_id, seg_index) of each segment.
    """
    a = (arrivals.withColumn("arrival", F.struct("captured_at", "capture_id", "seg_index"))
         .withColumn("created_capture", F.col("capture_id")).withColumn("updated_capture", F.col("capture_id")))
    return keyed_merge(a, ["video_id", "start"], ["duration", "created_capture"],
                       ["text", "updated_capture"], "arrival", current)


def merge_windows(changes: DataFrame, key: list[str], values: list[str], order: str,
                  current: DataFrame | None = None) -> DataFrame:
    """Window tables: a later revision of a key replaces its values.

    ``changes`` are one revision, which has each key once. A new table takes them as they are.
    """
    rest = [c for c in changes.columns if c not in [*key, *values, order, "merged_at"]]
    revised = changes.withColumns({"created_seq": F.col(order), "updated_seq": F.col(order)})
    if "merged_at" in changes.columns:
        revised = revised.withColumns({"created_at": F.col("merged_at"), "updated_at": F.col("merged_at")})
    return keyed_merge(revised, key, rest, values, None, current)
