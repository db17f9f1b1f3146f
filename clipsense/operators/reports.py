"""Dashboard queries: headline measures, trends, drill-throughs and rankings.

Inputs are scored current comments (each comment once, with ``score``,
flags and ``sentiment_class``), window tables, the served video table and top
phrases. Dimension-sized sides (videos, phrases, author totals) are joined by
key; adaptive execution broadcasts them when they turn out small and splits
skewed partitions of the comment side otherwise (see ``apart``).
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipsense.functions.tags import split_tag_key
from clipsense.operators.ranking import top_k
from clipsense.operators.windows import HOUR, mean_score

CLASSES = ["positive", "negative", "neutral"]


def _likes() -> F.Column:
    return F.sum(F.coalesce(F.col("like_count").cast("long"), F.lit(0))).alias("likes")


def apart(side: DataFrame) -> DataFrame:
    """The small side of a join, dealt out anew so that a hot key of the other side can be split.

    Adaptive execution splits a skewed partition only if both sides are shuffled
    for the join. An aggregate on the join key is already in place and would
    keep all rows of a hot video in one task. Only the small side pays for this.
    """
    return side.repartition(int(side.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def headline_measures(scored: DataFrame) -> DataFrame:
    """Comments, likes and distinct videos per class plus an ``all`` row.

    A class without comments still gets a row of zeros.
    """
    rolled = (scored.rollup("sentiment_class")
              .agg(F.count("*").alias("comments"), _likes(), F.count_distinct("video_id").alias("videos"))
              .select(F.coalesce("sentiment_class", F.lit("all")).alias("class"), "comments", "likes", "videos"))
    names = scored.sparkSession.createDataFrame([(c,) for c in CLASSES + ["all"]], "class string")
    return names.join(rolled, "class", "left").select(
        "class", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ["comments", "likes", "videos"]])


def sentiment_trend(scored: DataFrame) -> DataFrame:
    """Per UTC day and class: comments per active video and likes per comment."""
    likes = F.coalesce(F.col("like_count").cast("long"), F.lit(0))
    of_class = {c: F.col("sentiment_class") == c for c in CLASSES}
    per_video = (scored.where(F.col("published_at").isNotNull())
                 .groupBy(F.to_date("published_at").alias("day"), "video_id")
                 .agg(*[F.count_if(is_c).alias(f"{c}_comments") for c, is_c in of_class.items()],
                      *[F.sum(F.when(is_c, likes).otherwise(0)).alias(f"{c}_likes") for c, is_c in of_class.items()]))
    per_day = per_video.groupBy("day").agg(
        F.count("video_id").alias("videos"),
        *[F.sum(f"{c}_{what}").alias(f"{c}_{what}") for c in CLASSES for what in ("comments", "likes")])
    classes = F.array(*[F.struct(F.lit(c).alias("class"), F.col(f"{c}_comments").alias("comments"),
                                 F.col(f"{c}_likes").alias("likes")) for c in CLASSES])
    day_comments = sum((F.col(f"{c}_comments") for c in CLASSES), F.lit(0))
    return (per_day.select("day", "videos", day_comments.alias("day_comments"), F.explode(classes).alias("c"))
            .select("day", "c.*", "videos", "day_comments").where("comments > 0")
            .select("day", "class", "comments", "likes", "videos",
                    (F.col("comments") / F.col("videos")).alias("comments_per_video"),
                    (F.col("likes") / F.col("day_comments")).alias("likes_per_comment")))


def hour_range_filter(start: datetime, end: datetime) -> F.Column:
    """Rows whose hourly window starts in [start, end), as a filter on publish time.

    Written on the raw column so it reaches the Parquet scan.
    """
    def ceil_hour(t: datetime) -> datetime:
        floor = t.replace(minute=0, second=0, microsecond=0)
        return floor if floor == t else floor + timedelta(hours=1)
    return (F.col("published_at") >= F.lit(ceil_hour(start))) & (F.col("published_at") < F.lit(ceil_hour(end)))


def video_sentiment_summary(video_windows: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Class breakdown and gauge per video over windows starting in [start, end)."""
    rows = video_windows.where((F.col("window_start") >= F.lit(start)) & (F.col("window_start") < F.lit(end)))
    sums = rows.groupBy("video_id").agg(F.sum("sum_positive").alias("positive"),
                                        F.sum("sum_negative").alias("negative"),
                                        F.sum("total").alias("total"))
    return sums.select("video_id", "positive", "negative",
                       (F.col("total") - F.col("positive") - F.col("negative")).alias("neutral"), "total",
                       ((F.col("positive") - F.col("negative")) / F.col("total")).alias("gauge"))


def _class_counts() -> list[F.Column]:
    return [F.count_if(F.col("sentiment_class") == c).alias(c) for c in CLASSES]


def video_hourly_trend(scored: DataFrame, video_ids: list[str] | None = None) -> DataFrame:
    """Comments by class and UTC hour of day per video (optionally only chosen videos)."""
    if video_ids is not None:
        scored = scored.where(F.col("video_id").isin(video_ids))
    return (scored.where(F.col("published_at").isNotNull())
            .groupBy("video_id", F.hour("published_at").alias("hour"))
            .agg(*_class_counts()))


def phrase_lists(top_phrases: DataFrame) -> DataFrame:
    """Per video, its top phrases in rank order (at most k per video)."""
    return (top_phrases.groupBy("video_id")
            .agg(F.sort_array(F.collect_list(F.struct("rank", "ngram"))).alias("_p"))
            .select("video_id", F.transform("_p", lambda p: p["ngram"]).alias("top_phrases")))


def video_detail(scored: DataFrame, videos: DataFrame, top_phrases: DataFrame) -> DataFrame:
    """Each comment with its video's served metadata and top phrases."""
    meta = videos.select("video_id", "title", "channel_title", "view_count")
    return (scored.select("seq", "video_id", "author", "published_at", "text", "score", "sentiment_class")
            .join(apart(meta.join(phrase_lists(top_phrases), "video_id", "full")), "video_id", "left")
            .select("seq", "video_id", "author", "published_at", "text", "score", "sentiment_class",
                    "title", "channel_title", "view_count", "top_phrases"))


def top_commenters(scored: DataFrame, k: int = 10) -> DataFrame:
    """Most active authors per video with count and mean score."""
    per = (scored.where(F.col("author").isNotNull())
           .groupBy("video_id", "author").agg(F.count("*").alias("comments"), mean_score().alias("avg_score")))
    ranked = top_k(per, ["video_id"], [F.desc("comments"), F.asc("author")], k)
    return ranked.select("video_id", F.col("rank").cast("int"), "author", "comments", "avg_score")


def commenter_hourly_trend(scored: DataFrame, size: str = HOUR, authors: list[str] | None = None) -> DataFrame:
    """Per author and hourly window: comments and mean score, all videos together.

    ``authors`` narrows the drill-through to chosen commenters.
    """
    if authors is not None:
        scored = scored.where(F.col("author").isin(authors))
    return (scored.where(F.col("author").isNotNull() & F.col("published_at").isNotNull())
            .groupBy("author", F.window("published_at", size).alias("w"))
            .agg(F.count("*").alias("comments"), mean_score().alias("avg_score"))
            .select("author", F.col("w.start").alias("window_start"), "comments", "avg_score"))


def commenter_detail(scored: DataFrame, videos: DataFrame, authors: list[str] | None = None) -> DataFrame:
    """Each author's comments with the title and channel of the video (optionally chosen authors)."""
    if authors is not None:
        scored = scored.where(F.col("author").isin(authors))
    return (scored.where(F.col("author").isNotNull())
            .select("seq", "author", "video_id", "published_at", "text", "sentiment_class")
            .join(apart(videos.select("video_id", "title", "channel_id")), "video_id", "left")
            .select("seq", "author", "video_id", "published_at", "text", "sentiment_class", "title", "channel_id"))


def author_activity(author_windows: DataFrame, min_count: int = 5, min_strength: float = 0.5) -> DataFrame:
    """Window rows of authors with many comments or a strong weighted mean.

    Author totals are a small aggregate joined back by author, instead of a
    window over each author's rows (a prolific author would be one task).
    """
    rows = author_windows.where(F.col("author").isNotNull())
    totals = (rows.groupBy("author")
              .agg(F.sum("num_comments").alias("author_comments"),
                   F.sum(F.col("avg_sentiment") * F.col("num_comments")).alias("_weighted"))
              .withColumn("author_mean", F.col("_weighted") / F.col("author_comments"))
              .where((F.col("author_comments") >= min_count) | (F.abs("author_mean") >= min_strength)))
    return rows.join(apart(totals), "author").select(
        "author", "video_id", "window_start", "num_comments", "avg_sentiment", "author_comments", "author_mean")


def tag_timeline(watch_windows: DataFrame) -> DataFrame:
    """Per single tag and window: comments, weighted mean score and videos."""
    rows = watch_windows.withColumn("tag", F.explode(split_tag_key(F.col("tag_key"))))
    return (rows.groupBy("tag", "window_start")
            .agg(F.sum("num_comments").alias("num_comments"),
                 F.sum(F.col("avg_sentiment") * F.col("num_comments")).alias("_weighted"),
                 F.count_distinct("video_id").alias("videos"))
            .select("tag", "window_start", "num_comments",
                    (F.col("_weighted") / F.col("num_comments")).alias("avg_sentiment"), "videos"))


def tag_video_phrases(watch_windows: DataFrame, top_phrases: DataFrame) -> DataFrame:
    """Top phrases of each video on which a tag appears."""
    pairs = watch_windows.select(F.explode(split_tag_key(F.col("tag_key"))).alias("tag"), "video_id").distinct()
    return pairs.join(top_phrases, "video_id").select("tag", "video_id", "rank", "ngram", "frequency")


def channel_sentiment_summary(scored: DataFrame, videos: DataFrame) -> DataFrame:
    """Comment sentiment per channel over videos with served metadata.

    Comments are counted per video first, so only one row of each video is joined.
    """
    counts = scored.groupBy("video_id").agg(F.count("*").alias("comments"), *_class_counts())
    return (counts.join(videos.select("video_id", "channel_id"), "video_id").groupBy("channel_id")
            .agg(F.count("*").alias("videos"), *[F.sum(c).alias(c) for c in ["comments", *CLASSES]])
            .withColumn("share_positive", F.col("positive") / F.col("comments"))
            .select("channel_id", "videos", "comments", "positive", "negative", "neutral", "share_positive"))


def comment_coverage(videos: DataFrame, current: DataFrame) -> DataFrame:
    """Reported comment count of each served video against comments captured."""
    captured = current.groupBy("video_id").agg(F.count("*").alias("captured"))
    return (videos.select("video_id", F.col("comment_count").alias("reported"))
            .join(captured, "video_id", "left")
            .select("video_id", "reported", F.coalesce("captured", F.lit(0).cast("long")).alias("captured"),
                    F.when(F.col("reported") != 0,
                           F.coalesce("captured", F.lit(0)) / F.col("reported")).alias("coverage")))


def rating_agreement(rated: DataFrame) -> DataFrame:
    """Confusion counts of human label against lexicon class, with row shares.

    ``rated`` has one row per rating with ``label`` and ``sentiment_class``.
    The grouped result has at most nine rows, so the per-label window is tiny.
    """
    counts = rated.groupBy("label", "sentiment_class").agg(F.count("*").alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("label")))


def channel_daily_sentiment(scored: DataFrame, videos: DataFrame) -> DataFrame:
    """Per channel and UTC day of publishing: comments by class and positive share.

    Comments are counted per video and day before the join.
    """
    counts = (scored.where(F.col("published_at").isNotNull())
              .groupBy("video_id", F.to_date("published_at").alias("day"))
              .agg(F.count("*").alias("comments"), *_class_counts()))
    return (counts.join(videos.select("video_id", "channel_id"), "video_id").groupBy("channel_id", "day")
            .agg(*[F.sum(c).alias(c) for c in ["comments", *CLASSES]])
            .withColumn("share_positive", F.col("positive") / F.col("comments")))


def commenter_sessions(scored: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Bursts of one author's commenting: a pause longer than ``gap`` starts a new session.

    A session runs from its first comment to the last one plus the gap (Spark's
    session windows), with its comment count and mean score.
    """
    return (scored.where(F.col("author").isNotNull() & F.col("published_at").isNotNull())
            .groupBy("author", F.session_window("published_at", gap).alias("s"))
            .agg(F.count("*").alias("comments"), mean_score().alias("avg_score"),
                 F.count_distinct("video_id").alias("videos"))
            .select("author", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"),
                    "comments", "videos", "avg_score"))


def video_sentiment_shift(scored: DataFrame) -> DataFrame:
    """Per video and UTC day: positive share and its change since the video's previous day.

    The window runs over one video's daily rows, a handful per video, so a hot
    video adds days, not comments, to its partition.
    """
    daily = (scored.where(F.col("published_at").isNotNull())
             .groupBy("video_id", F.to_date("published_at").alias("day"))
             .agg(F.count("*").alias("comments"), F.count_if(F.col("is_positive") == 1).alias("positive"))
             .withColumn("share_positive", F.col("positive") / F.col("comments")))
    w = Window.partitionBy("video_id").orderBy("day")
    return (daily.withColumn("prev_day", F.lag("day").over(w))
            .withColumn("share_change", F.col("share_positive") - F.lag("share_positive").over(w))
            .select("video_id", "day", "comments", "positive", "share_positive", "prev_day", "share_change"))
