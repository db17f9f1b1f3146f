"""Streaming query plans: each runs its stream over a table to the end and reads the output.

The input table is read with Spark's file stream source; a run uses
``availableNow`` (process what is there, then stop) and fresh folders under the
shared checkpoint folder. Jobs that promise to resume are run twice with the
same checkpoint; the second run must add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipsense.operators import merge as mg
from clipsense.operators.captures import ENGLISH_TRACKS, conform_videos
from clipsense.operators.enrich import enrich_comments
from clipsense.operators.phrases import ngram_counts, segment_ngrams, tokenize_segments, top_ngrams
from clipsense.plans.inputs import Inputs, use_utc
from clipsense.session import scratch_path
from clipsense.sources.tables import read_feed_stream, read_table_stream
from clipsense.streaming import jobs
from clipsense.streaming.tables import KeyedTable

WINDOW_COLUMNS = {
    "video": ["video_id", "window_start", "window_end", "sum_positive", "sum_negative", "total"],
    "author": ["author", "video_id", "window_start", "window_end", "num_comments", "avg_sentiment"],
    "watchlist": ["tag_key", "video_id", "window_start", "window_end", "num_comments", "avg_sentiment"],
}
WINDOW_KEYS = {k: v[1] for k, v in jobs.WINDOW_JOBS.items()}


def _comments(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table_stream(spark, root, "comment_captures")


def _run(start, times: int = 1) -> None:
    _run_all([start], times)


def _run_all(starters, times: int = 1) -> None:
    """Start every query together, wait for all, and repeat ``times`` times (restarts)."""
    for _ in range(times):
        queries = [start() for start in starters]
        for q in queries:
            q.awaitTermination()


def enrich_comment_stream(spark: SparkSession, root: str) -> DataFrame:
    """Enrich the comment stream into a Parquet feed across a stop and restart."""
    inp = Inputs(spark, root)
    sink, ckpt = scratch_path(spark, "enriched"), scratch_path(spark, "enriched-ckpt")
    _run(lambda: jobs.stream_enrichment(_comments(spark, root), inp.lexicon, inp.watch_terms, sink, ckpt), 2)
    return spark.read.parquet(sink).select(
        "seq", "captured_at", "video_id", "author", "text", "published_at", "like_count",
        "score", "is_positive", "is_negative", "event_time", "tag_key")


def _windows_job(spark: SparkSession, root: str, kind: str, watermark: str | None = None):
    inp = Inputs(spark, root)
    feed, table = scratch_path(spark, f"{kind}-windows-feed"), scratch_path(spark, f"{kind}-windows")
    ckpt = scratch_path(spark, f"{kind}-windows-ckpt")
    return (lambda: jobs.stream_windows(_comments(spark, root), inp.lexicon, inp.watch_terms, kind,
                                        feed, table, ckpt, watermark=watermark)), feed, table


def _windows(spark: SparkSession, root: str, kind: str, watermark: str | None = None) -> tuple[str, str]:
    start, feed, table = _windows_job(spark, root, kind, watermark)
    _run(start, 2)
    return feed, table


def _feed_result(spark: SparkSession, root: str, kind: str) -> DataFrame:
    from clipsense.streaming.tables import BatchLog

    feed, _ = _windows(spark, root, kind)
    return jobs.latest_revisions(BatchLog(spark, feed).read(), WINDOW_KEYS[kind]).select(*WINDOW_COLUMNS[kind])


def _table_result(spark: SparkSession, root: str, kind: str, watermark: str | None = None) -> DataFrame:
    _, table = _windows(spark, root, kind, watermark)
    return KeyedTable(spark, table).read().select(*WINDOW_COLUMNS[kind])


def stream_video_windows(spark: SparkSession, root: str) -> DataFrame:
    """Hourly video counts from the comment stream, as the latest revision per window."""
    return _feed_result(spark, root, "video")


def stream_author_windows(spark: SparkSession, root: str) -> DataFrame:
    """Hourly author counts and means from the comment stream."""
    return _feed_result(spark, root, "author")


def stream_watchlist_windows(spark: SparkSession, root: str) -> DataFrame:
    """Hourly watch-list tag counts and means from the comment stream."""
    return _feed_result(spark, root, "watchlist")


def upsert_video_windows(spark: SparkSession, root: str) -> DataFrame:
    """The served hourly video table, merged from window revisions."""
    return _table_result(spark, root, "video")


def upsert_author_windows(spark: SparkSession, root: str) -> DataFrame:
    """The served author-window table, merged from window revisions."""
    return _table_result(spark, root, "author")


def upsert_watchlist_windows(spark: SparkSession, root: str) -> DataFrame:
    """The served watch-list window table, keyed with the tag string."""
    return _table_result(spark, root, "watchlist")


def stream_video_windows_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Hourly video counts in update mode with a one-hour event-time watermark."""
    return _table_result(spark, root, "video", watermark="1 hour")


def stream_comment_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Each comment once, as its first-arriving row, across a stop and restart."""
    from clipsense.streaming.tables import BatchLog

    sink, seen = scratch_path(spark, "dedup"), scratch_path(spark, "dedup-seen")
    ckpt = scratch_path(spark, "dedup-ckpt")
    _run(lambda: jobs.stream_dedup(_comments(spark, root), sink, seen, ckpt), 2)
    return BatchLog(spark, sink).read().select("seq", "captured_at", "video_id", "author", "text",
                                               "published_at", "like_count")


def negative_comment_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One alert per video once its negative comments exceed ten."""
    inp = Inputs(spark, root)
    alerts, table = scratch_path(spark, "alerts"), scratch_path(spark, "alerts-table")
    ckpt = scratch_path(spark, "alerts-ckpt")
    _run(lambda: jobs.stream_negative_alerts(_comments(spark, root), inp.lexicon, alerts, table, ckpt), 2)
    served = KeyedTable(spark, table).read().where(F.col("alert_time").isNotNull())
    return served.select("video_id", "alert_time", "negative_comments")


SERVED_COMMENT_COLUMNS = ["author", "video_id", "published_at", "text", "like_count", "score", "is_positive",
                          "is_negative", "tag_key", "created_seq", "updated_seq"]


def _comments_job(spark: SparkSession, root: str, enriched=None):
    """Serve comments from the enriched stream that ``enriched`` opens, by default from the captures."""
    inp = Inputs(spark, root)
    table, quarantine = scratch_path(spark, "served-comments"), scratch_path(spark, "served-comments-rejects")
    ckpt = scratch_path(spark, "served-comments-ckpt")

    def start():
        if enriched is None:
            return jobs.stream_served_comments(_comments(spark, root), inp.lexicon, inp.watch_terms, table, ckpt, quarantine)
        return jobs.stream_merge(jobs.served_comment_changes(enriched()), table, ckpt, mg.merge_comments, quarantine, key=mg.COMMENT_KEY)
    return start, table


def _serve_comments(spark: SparkSession, root: str) -> str:
    start, table = _comments_job(spark, root)
    _run(start, 2)
    return table


def upsert_enriched_comments(spark: SparkSession, root: str) -> DataFrame:
    """The served comment table: first text, latest likes, score and tags per key."""
    return KeyedTable(spark, _serve_comments(spark, root)).read().select(*SERVED_COMMENT_COLUMNS)


def _videos_job(spark: SparkSession, root: str):
    use_utc(spark)
    table, ckpt = scratch_path(spark, "served-videos"), scratch_path(spark, "served-videos-ckpt")
    return (lambda: jobs.stream_merge(conform_videos(read_table_stream(spark, root, "video_captures")),
                                      table, ckpt, mg.merge_videos, key=["video_id"])), table


def _serve_videos(spark: SparkSession, root: str) -> str:
    start, table = _videos_job(spark, root)
    _run(start, 2)
    return table


def upsert_videos(spark: SparkSession, root: str) -> DataFrame:
    """The served video table kept current from the video stream."""
    from clipsense.plans.videos import SERVED_VIDEO_COLUMNS

    return KeyedTable(spark, _serve_videos(spark, root)).read().select(*SERVED_VIDEO_COLUMNS)


def upsert_transcript_segments(spark: SparkSession, root: str) -> DataFrame:
    """Served transcript segments: latest text, first duration, per (video, start)."""
    use_utc(spark)
    table, quarantine = scratch_path(spark, "served-segments"), scratch_path(spark, "served-segments-rejects")
    ckpt = scratch_path(spark, "served-segments-ckpt")

    def start():
        caps = read_table_stream(spark, root, "transcript_captures").where(F.col("lang").isin(ENGLISH_TRACKS))
        segs = caps.select("video_id", "capture_id", "captured_at",
                           F.posexplode("segments").alias("seg_index", "seg")) \
                   .select("video_id", "capture_id", "captured_at", "seg_index", "seg.text", "seg.start",
                           "seg.duration")
        return jobs.stream_merge(segs, table, ckpt, mg.merge_segments, quarantine, key=["video_id", "start"])
    _run(start, 2)
    return KeyedTable(spark, table).read().select("video_id", "start", "duration", "text",
                                                  "created_capture", "updated_capture")


def upsert_top_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the served phrase table per video; replaying the refresh changes nothing."""
    from clipsense.operators.captures import extract_segments

    inp = Inputs(spark, root)
    phrases = top_ngrams(ngram_counts(segment_ngrams(tokenize_segments(
        extract_segments(inp.table("transcript_captures")), inp.stop_words()))))
    table = KeyedTable(spark, scratch_path(spark, "served-phrases"), ["video_id"])
    for _ in range(2):
        table.merge(0, phrases, lambda ch, cur: ch if cur is None else mg.replace_groups(cur, ch, ["video_id"]))
    return table.read().select("video_id", "rank", "ngram", "frequency")


def serve_tables(spark: SparkSession, root: str) -> dict[str, str]:
    """Keep the five serving tables current from their streams; the path of each.

    Comments are scored and tagged once, into a feed that the comment table follows. A second
    feed passes each comment on once, and the three window tables follow that. Queries that don't wait for a
    feed run together. All are restarted once from their checkpoints.
    """
    inp = Inputs(spark, root)
    arrivals, firsts = scratch_path(spark, "enriched"), scratch_path(spark, "first-arrivals")
    arrivals_ckpt, firsts_ckpt = scratch_path(spark, "enriched-ckpt"), scratch_path(spark, "first-arrivals-ckpt")
    layout = enrich_comments(_comments(spark, root), inp.lexicon, inp.watch_terms).drop("tags")

    def enriched() -> DataFrame:
        return read_feed_stream(spark, arrivals, layout.schema)

    comments, served_comments = _comments_job(spark, root, enriched)
    videos, served_videos = _videos_job(spark, root)
    tables, windows = {"comments": served_comments, "videos": served_videos}, []
    for kind in ("video", "author", "watchlist"):
        feed, table = scratch_path(spark, f"{kind}-windows-feed"), scratch_path(spark, f"{kind}-windows")
        ckpt = scratch_path(spark, f"{kind}-windows-ckpt")
        windows.append(lambda kind=kind, feed=feed, table=table, ckpt=ckpt: jobs.stream_enriched_windows(
            read_feed_stream(spark, firsts, layout.select(*jobs.WINDOW_INPUT).schema), kind, feed, table, ckpt))
        tables[f"{kind}_windows"] = table
    for _ in range(2):
        _run_all([lambda: jobs.stream_enrichment(_comments(spark, root), inp.lexicon, inp.watch_terms, arrivals, arrivals_ckpt),
                  videos])
        _run_all([lambda: jobs.stream_first_arrivals(enriched(), firsts, firsts_ckpt), comments])
        _run_all(windows)
    return tables


def stream_upsert_serving_tables(spark: SparkSession, root: str) -> DataFrame:
    """The number of rows in each serving table after its stream has run."""
    sizes = [KeyedTable(spark, table).read().agg(F.count("*").alias("rows")).select(F.lit(name).alias("table"), "rows")
             for name, table in serve_tables(spark, root).items()]
    out = sizes[0]
    for s in sizes[1:]:
        out = out.unionByName(s)
    return out
