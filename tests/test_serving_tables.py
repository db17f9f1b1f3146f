"""The five tables that streams keep current hold what batch runs over the same input give."""

from __future__ import annotations

from clipsense.operators import merge as mg
from clipsense.operators.captures import conform_videos
from clipsense.operators.enrich import enrich_comments
from clipsense.plans import streams, windows
from clipsense.plans.inputs import Inputs
from clipsense.sources.tables import read_feed_stream
from clipsense.streaming.jobs import WINDOW_INPUT, served_comment_changes, stream_first_arrivals
from clipsense.streaming.tables import KeyedTable
from tests.conftest import assert_equal_rows, data_dir, rows_of


def test_serving_tables_equal_batch_results(spark):
    root = data_dir("sf0.001")
    inp = Inputs(spark, root)
    enriched = served_comment_changes(enrich_comments(inp.comments, inp.lexicon, inp.watch_terms))
    whole = " AND ".join(f"{k} IS NOT NULL" for k in mg.COMMENT_KEY)
    wanted = {"comments": mg.merge_comments(enriched.where(whole)), "videos": mg.merge_videos(conform_videos(inp.table("video_captures"))),
              "video_windows": windows.video_sentiment_windows(spark, root), "author_windows": windows.author_sentiment_windows(spark, root),
              "watchlist_windows": windows.watchlist_windows(spark, root)}
    tables = streams.serve_tables(spark, root)
    assert set(tables) == set(wanted)
    for name, path in tables.items():
        found = KeyedTable(spark, path).read().select(*wanted[name].columns)
        assert_equal_rows(rows_of(found.collect()), rows_of(wanted[name].collect()))


def test_window_feed_holds_each_comment_once(spark, tmp_path):
    """Comments are scored once for all tables; re-sent copies don't reach the windows, nor do restarts repeat any."""
    inp = Inputs(spark, data_dir("sf0.001"))
    scored = enrich_comments(inp.comments, inp.lexicon, inp.watch_terms).drop("tags")
    scored.unionByName(scored).write.parquet(f"{tmp_path}/scored")
    for _ in range(2):
        stream_first_arrivals(read_feed_stream(spark, f"{tmp_path}/scored", scored.schema), f"{tmp_path}/once", f"{tmp_path}/ckpt").awaitTermination()
    wanted = scored.dropDuplicates(["video_id", "author", "published_at", "text"]).select(*WINDOW_INPUT)
    assert_equal_rows(rows_of(spark.read.parquet(f"{tmp_path}/once").select(*WINDOW_INPUT).collect()), rows_of(wanted.collect()))
