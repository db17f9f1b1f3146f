"""Stream jobs reach the same final state as their batch definitions."""

from __future__ import annotations

import pytest

from clipsense.plans import streams
from clipsense.plans import reference_sql as sql
from tests.conftest import assert_same_rows, data_dir, duck

CASES = {
    "enrich_comment_stream": (streams.enrich_comment_stream, sql.ENRICH_COMMENT_STREAM_SQL),
    "stream_comment_dedup": (streams.stream_comment_dedup, sql.STREAM_COMMENT_DEDUP_SQL),
    "stream_video_windows": (streams.stream_video_windows, sql.VIDEO_SENTIMENT_WINDOWS_SQL),
    "stream_author_windows": (streams.stream_author_windows, sql.AUTHOR_SENTIMENT_WINDOWS_SQL),
    "stream_watchlist_windows": (streams.stream_watchlist_windows, sql.WATCHLIST_WINDOWS_SQL),
    "upsert_video_windows": (streams.upsert_video_windows, sql.VIDEO_SENTIMENT_WINDOWS_SQL),
    "upsert_author_windows": (streams.upsert_author_windows, sql.AUTHOR_SENTIMENT_WINDOWS_SQL),
    "upsert_watchlist_windows": (streams.upsert_watchlist_windows, sql.WATCHLIST_WINDOWS_SQL),
    "negative_comment_alerts": (streams.negative_comment_alerts, sql.NEGATIVE_COMMENT_ALERTS_SQL),
    "upsert_enriched_comments": (streams.upsert_enriched_comments, sql.UPSERT_ENRICHED_COMMENTS_SQL),
    "upsert_videos": (streams.upsert_videos, sql.UPSERT_VIDEOS_SQL),
    "upsert_transcript_segments": (streams.upsert_transcript_segments, sql.UPSERT_TRANSCRIPT_SEGMENTS_SQL),
    "upsert_top_phrases": (streams.upsert_top_phrases, sql.TOP_TRANSCRIPT_PHRASES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_final_state(spark, name):
    plan, query = CASES[name]
    root = data_dir("odd")
    assert_same_rows(plan(spark, root), duck(root), query)
