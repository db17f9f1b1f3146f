"""Hand-worked cases for scoring, tagging, cleaning, windows, phrases and merges.

All comment texts, authors and videos below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clipsense.functions.sentiment import add_sentiment
from clipsense.functions.tags import add_tags
from clipsense.functions.text import ascii_or_placeholder, clean_text
from clipsense.operators import merge as mg
from clipsense.operators import windows as win
from clipsense.operators.captures import current_comments
from clipsense.operators.enrich import stamp_event_time
from clipsense.operators.phrases import ngram_counts, segment_ngrams, tokenize_segments, top_ngrams

LEXICON = [("great", "polarity", 0.8), ("good", "polarity", 0.6), ("love", "polarity", 0.5),
           ("okay", "polarity", 0.2), ("slow", "polarity", -0.2), ("bad", "polarity", -0.6),
           ("terrible", "polarity", -1.0), ("very", "intensifier", 1.5), ("not", "negator", -0.5)]
LEX_SCHEMA = "term string, kind string, weight double"


@pytest.fixture
def lexicon(spark):
    return spark.createDataFrame(LEXICON, LEX_SCHEMA)


SCORES = [("Great video", 0.8, "positive"), ("this is terrible", -1.0, "negative"), ("not good", -0.3, "negative"),
          ("very good work!", 0.9, "positive"), ("very great", 1.0, "positive"),
          ("not very good", -0.45, "negative"), ("good idea, bad sound", 0.0, "neutral"),
          ("okay I guess", 0.2, "neutral"), ("a bit slow", -0.2, "neutral"), ("first", 0.0, "neutral"),
          ("", 0.0, "neutral"), (None, 0.0, "neutral"), ("  GOOD!!  ", 0.6, "positive"),
          ("don't love it", 0.5, "positive")]


def test_sentiment_golden(spark, lexicon):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(SCORES)], "seq long, text string")
    got = {r.seq: (r.score, r.sentiment_class) for r in add_sentiment(df, lexicon).collect()}
    for i, (_, score, cls) in enumerate(SCORES):
        assert got[i] == (pytest.approx(score), cls), SCORES[i]


def test_sentiment_join_plan_matches_inline(spark, lexicon):
    # A lexicon of thousands of terms, and comments that occur twice.
    more = spark.range(5001).selectExpr("concat('term', id) AS term", "'polarity' AS kind", "0.5D AS weight")
    rows = [(i % len(SCORES), t) for i, (t, _, _) in enumerate(SCORES * 2)] + [(99, "term7 term5000"), (99, "term7 term5000")]
    df = spark.createDataFrame(rows, "seq long, text string")
    inline = sorted((r.seq, r.score) for r in add_sentiment(df, lexicon).where("seq < 99").collect())
    large = lexicon.unionByName(more)
    joined = sorted((r.seq, r.score) for r in add_sentiment(df, large, inline=False).collect())
    assert joined == inline + [(99, 0.5)] * 2


def test_mean_is_exact_decimal(spark):
    lex = spark.createDataFrame([("a", "polarity", 0.1), ("b", "polarity", 0.2), ("c", "polarity", 0.3)], LEX_SCHEMA)
    row = add_sentiment(spark.createDataFrame([(1, "a b c")], "seq long, text string"), lex).first()
    assert row.score == 0.2 and row.sentiment_class == "neutral"


TAGS = [("Budget transit", "#budget|#transit"), ("transit budget", "#transit|#budget"),
        ("budget budget", "#budget|#budget"), ("budget!", "N/A"), ("city council", "N/A"), (None, "N/A"),
        ("\tBUDGET x", "#budget")]


def test_token_tags_golden(spark):
    terms = spark.createDataFrame([("Budget",), ("transit",), ("city council",)], "term string")
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TAGS)], "seq long, text string")
    got = {r.seq: r.tag_key for r in add_tags(df, terms).collect()}
    assert got == {i: k for i, (_, k) in enumerate(TAGS)}


def test_phrase_tags(spark):
    terms = spark.createDataFrame([("Budget",), ("city council",), ("city",)], "term string")
    texts = [("The budget! City  council, city-budget", "#budget|#city council|#city|#budget"),
             ("budgets citycouncil", "N/A"), (None, "N/A")]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "seq long, text string")
    got = {r.seq: r.tag_key for r in add_tags(df, terms, mode="phrase").collect()}
    assert got == {i: k for i, (_, k) in enumerate(texts)}


def test_cleaning_golden(spark):
    cases = [("Hello, big wide world!", "Hello big wide", "Hello big wide"), ("Café talk", "Café talk", "N/A"),
             ("Live \U0001F389", "Live", "Live"), ("?!", "", "N/A"), (None, None, "N/A")]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string")
    out = df.select(clean_text(F.col("t"), 3).alias("c")).select("c", ascii_or_placeholder(F.col("c")).alias("a"))
    assert [(r.c, r.a) for r in out.collect()] == [(c[1], c[2]) for c in cases]


def _at(h, m=0, s=0):
    return dt.datetime(2024, 1, 1, h, m, s)


def test_windows_golden(spark):
    rows = [(1, "u1", "v1", _at(10), 0.8, 1, 0), (2, "u1", "v1", _at(10, 30), 0.0, 0, 0),
            (3, "u1", "v1", _at(10, 59, 59), -1.0, 0, 1), (4, "u1", "v1", _at(11), 0.5, 1, 0)]
    df = stamp_event_time(spark.createDataFrame(
        rows, "seq long, author string, video_id string, published_at timestamp, score double, "
              "is_positive int, is_negative int"))
    video = {r.window_start.hour: (r.sum_positive, r.sum_negative, r.total) for r in win.video_windows(df).collect()}
    assert video == {10: (1, 1, 3), 11: (1, 0, 1)}
    author = {r.window_start.hour: (r.num_comments, round(r.avg_sentiment, 6))
              for r in win.author_windows(df).collect()}
    assert author == {10: (2, -0.1), 11: (1, 0.5)}


def test_phrases_golden(spark):
    segs = spark.createDataFrame([("v1", i, t) for i, t in enumerate(["The city budget vote", "city of budget",
                                                                        "vote", "a"])],
                                 "video_id string, seg_index int, text string")
    tokens = tokenize_segments(segs, ["the", "of", "and"])
    top = [(r.rank, r.ngram, r.frequency) for r in top_ngrams(ngram_counts(segment_ngrams(tokens))).orderBy("rank")
           .collect()]
    assert top == [(1, "city budget", 2), (2, "city budget vote", 1), (3, "budget vote", 1)]


def test_current_comments_collapse_recaptures(spark):
    t0, t1 = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)
    rows = [(1, t0, "v", None, "hi", t0, 1), (5, t0, "v", None, "hi", t0, 1), (3, t1, "v", None, "hi", t0, 4),
            (4, t1, "v", None, "hi", t0, 4), (2, t1, "v", "a", "hi", None, None)]
    df = spark.createDataFrame(rows, "seq long, captured_at timestamp, video_id string, author string, text string, "
                                     "published_at timestamp, like_count int")
    got = sorted(((r.author or ""), r.seq, r.like_count, r.first_seq, r.n_captures)
                 for r in current_comments(df).collect())
    assert got == [("", 4, 4, 1, 2), ("a", 2, None, 2, 1)]


def test_merge_partial_update_and_replay(spark):
    schema = "seq long, video_id string, published_at timestamp, channel_id string, channel_title string, " \
             "title string, description string, category_id int, view_count long, like_count long, " \
             "favorite_count long, comment_count long"
    a = spark.createDataFrame([(1, "v1", None, "c", "C", "A", "d", 25, 10, 0, 0, 0)], schema)
    b = spark.createDataFrame([(2, "v1", None, "c", "C", "B", "d", 25, 25, 0, 0, 0)], schema)
    once = mg.merge_videos(b, mg.merge_videos(a))
    row = once.first()
    assert (row.title, row.view_count, row.created_seq, row.updated_seq) == ("A", 25, 1, 2)
    twice = mg.merge_videos(b, once)
    assert sorted(twice.collect()) == sorted(once.collect())
    reordered = mg.merge_videos(a, mg.merge_videos(b))
    assert sorted(reordered.collect()) == sorted(once.collect())


def test_window_merge_replaces_and_keeps_tags_apart(spark):
    schema = "tag_key string, video_id string, window_start timestamp, window_end timestamp, " \
             "num_comments long, avg_sentiment double, revision long"
    first = spark.createDataFrame([("#budget", "v", _at(10), _at(11), 2, 0.5, 0)], schema)
    second = spark.createDataFrame([("#transit", "v", _at(10), _at(11), 5, 0.3, 1),
                                    ("#budget", "v", _at(10), _at(11), 3, 0.4, 1)], schema)
    key, values = ["tag_key", "video_id", "window_start"], ["num_comments", "avg_sentiment"]
    table = mg.merge_windows(second, key, values, "revision", mg.merge_windows(first, key, values, "revision"))
    got = sorted((r.tag_key, r.num_comments) for r in table.collect())
    assert got == [("#budget", 3), ("#transit", 5)]


def test_replace_groups_drops_stale_ranks(spark):
    cur = spark.createDataFrame([("v1", 1, "a", 3), ("v1", 2, "b", 2), ("v2", 1, "c", 1)],
                                "video_id string, rank int, ngram string, frequency long")
    new = spark.createDataFrame([("v1", 1, "z", 9)], cur.schema)
    got = sorted(tuple(r) for r in mg.replace_groups(cur, new, ["video_id"]).collect())
    assert got == [("v1", 1, "z", 9), ("v2", 1, "c", 1)]


def test_drill_through_filters(spark):
    from clipsense.operators import reports as rep

    t = dt.datetime(2026, 3, 1, 10)
    scored = spark.createDataFrame(
        [(1, "v1", "a", t, "x", 0.5, "positive"), (2, "v2", "b", t, "y", -0.5, "negative")],
        "seq long, video_id string, author string, published_at timestamp, text string, score double, "
        "sentiment_class string")
    videos = spark.createDataFrame([("v1", "T", "c")], "video_id string, title string, channel_id string")
    assert [r.video_id for r in rep.video_hourly_trend(scored, ["v2"]).collect()] == ["v2"]
    assert [r.author for r in rep.commenter_hourly_trend(scored, authors=["a"]).collect()] == ["a"]
    assert [(r.author, r.title) for r in rep.commenter_detail(scored, videos, ["a"]).collect()] == [("a", "T")]


def test_lexicon_terms_differing_in_case(spark):
    lex = spark.createDataFrame([("Good", "polarity", 0.6), ("good", "polarity", 0.6)], LEX_SCHEMA)
    row = add_sentiment(spark.createDataFrame([(1, "GOOD stuff")], "seq long, text string"), lex).first()
    assert row.score == 0.6


def test_flatten_one_level_drops_deeper_objects(spark):
    from clipsense.sources.landing import flatten_one_level

    # A made-up API item for the test.
    df = spark.createDataFrame(
        [("p", ("v1", ("2024-01-01", ["a", "b"], (120,)), ("3000000000",)))],
        "path string, item struct<id:string, snippet:struct<publishedAt:string, tags:array<string>, "
        "thumbnails:struct<width:int>>, statistics:struct<viewCount:string>>")
    flat = flatten_one_level(df, "item")
    assert flat.columns == ["path", "id", "snippet_publishedAt", "snippet_tags", "statistics_viewCount"]
    assert tuple(flat.first()) == ("p", "v1", "2024-01-01", ["a", "b"], "3000000000")


def test_frequent_author_threshold(spark):
    rows = [(1, "u1", "v1", _at(10), 0.8, 1, 0), (2, "u1", "v1", _at(10, 5), 0.6, 1, 0),
            (3, "u2", "v1", _at(10, 7), 0.9, 1, 0)]
    df = stamp_event_time(spark.createDataFrame(
        rows, "seq long, author string, video_id string, published_at timestamp, score double, "
              "is_positive int, is_negative int"))
    assert [r.author for r in win.author_windows(df, more_than=1).collect()] == ["u1"]
    assert sorted(r.author for r in win.author_windows(df).collect()) == ["u1", "u2"]
