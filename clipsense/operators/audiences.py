"""How audiences respond to videos, and which channels share them."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipsense.operators.ranking import top_k
from clipsense.operators.reports import apart
from clipsense.session import saved


def capture_engagement(captures: DataFrame, videos: DataFrame) -> DataFrame:
    """Comments and likes of each comment capture beside the views that its video had by then.

    Copies of a comment inside a capture count once, with the likes of the row
    that arrived last. Views come from the video's latest record at or before the
    capture, also when that record has none. Records and captures of a video are put in one
    order of time and the last record is carried forward, so no pairs of
    times are formed; both are aggregated first, a row for each time.
    """
    comments = (captures.groupBy("video_id", "captured_at", "author", "published_at", "text")
                .agg(F.max_by("like_count", "seq").alias("likes"))
                .groupBy("video_id", "captured_at")
                .agg(F.count("*").alias("comments"), F.sum(F.coalesce(F.col("likes").cast("long"), F.lit(0))).alias("likes")))
    views = (videos.groupBy("video_id", "captured_at").agg(F.max_by("view_count", "seq").alias("view_count"))
             .select("video_id", "captured_at", F.struct(F.col("view_count").try_cast("long").alias("views")).alias("record")))
    so_far = Window.partitionBy("video_id").orderBy("captured_at", F.col("comments").isNotNull())
    views_then = F.last("record", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0))["views"]
    return (comments.unionByName(views, allowMissingColumns=True).withColumn("view_count", views_then).where("comments IS NOT NULL")
            .select("video_id", "captured_at", "comments", "likes", "view_count",
                    (1000 * F.col("comments") / F.nullif("view_count", F.lit(0))).alias("comments_per_1000_views")))


def channel_audience_overlap(comments: DataFrame, videos: DataFrame, k: int = 10, block: int = 1024) -> DataFrame:
    """The ``k`` channels whose commenters overlap most with a channel's own.

    Overlap is the number of authors in both audiences over the number in either.
    Channels are dealt into blocks of at most about ``block``, and the audiences of each two blocks are compared in one
    place. Pairs of channels are therefore counted and ranked where they are formed. Only the channels of each author and
    the best pairs are shuffled, never all pairs, and an author who comments everywhere is spread over many tasks.
    """
    members = saved(comments.where("author IS NOT NULL").select("video_id", "author").distinct()
                    .join(apart(videos.select("video_id", "channel_id")), "video_id").select("channel_id", "author").distinct())
    # Numbered in the order of their names, so that equal overlaps can be ranked by number.
    channels = saved(members.groupBy("channel_id").agg(F.count("*").alias("size")).orderBy("channel_id")
                     .withColumn("channel", F.monotonically_increasing_id()))
    partitions = int(comments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(-(-channels.count() // block), math.ceil((8 * partitions) ** 0.5))
    own = (members.join(apart(channels), "channel_id").withColumn("block", F.pmod(F.xxhash64("channel"), F.lit(blocks)))
           .repartition("author").groupBy("author", "block").agg(F.collect_list(F.struct("channel", "size")).alias("channels"))
           .groupBy("author").agg(F.sort_array(F.collect_list(F.struct("block", "channels"))).alias("own")))
    compared = (own.select("own", F.posexplode("own").alias("at", "low"))
                .select("low", F.explode(F.slice("own", F.col("at") + 1, F.size("own"))).alias("high"))
                .select(F.col("low.block").alias("low"), F.col("high.block").alias("high"),
                        F.col("low.channels").alias("left"), F.col("high.channels").alias("right"))
                .where("low < high OR size(left) > 1").repartition(partitions, "low", "high"))
    shared = (compared.select("low", "high", F.explode("left").alias("a"), "right").select("low", "high", "a", F.explode("right").alias("b"))
              .where("low < high OR a.channel < b.channel")
              .groupBy("low", "high", F.col("a.channel").alias("a"), F.col("a.size").alias("size_a"),
                       F.col("b.channel").alias("b"), F.col("b.size").alias("size_b")).agg(F.count("*").alias("shared")))
    pairs = shared.withColumn("overlap", F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared")))
    both = F.explode(F.array(F.struct(F.col("a").alias("channel"), F.col("b").alias("other")),
                             F.struct(F.col("b").alias("channel"), F.col("a").alias("other"))))
    ranked = top_k(pairs.select(both.alias("of"), "shared", "overlap").select("of.*", "shared", "overlap"),
                   ["channel"], [F.desc("overlap"), F.asc("other")], k)
    names = channels.select("channel_id", "channel")
    return (ranked.join(names, "channel").join(names.select(F.col("channel_id").alias("other_channel_id"), F.col("channel").alias("other")), "other")
            .select("channel_id", F.col("rank").cast("int"), "other_channel_id", "shared", "overlap"))
