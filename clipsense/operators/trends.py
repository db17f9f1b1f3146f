"""What changes over time: video descriptions, topics discussed together, rising words."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipsense.functions.text import word_tokens
from clipsense.operators.ranking import top_k

DESCRIPTIVE = ["title", "description", "channel_title", "category_id", "tags"]


def video_versions(videos: DataFrame) -> DataFrame:
    """The descriptive data of each video over time, a row for each stretch of equal captures.

    Captures are compared in order of their time, wherever they arrived. The
    order needs a digest of each capture only; texts are read again for the first
    capture of each version.
    """
    digest = F.sha2(F.to_json(F.struct(*DESCRIPTIVE)), 256)
    in_time = Window.partitionBy("video_id").orderBy("captured_at", "seq")
    rows = videos.select("video_id", "captured_at", "seq", digest.alias("digest"))
    changed = F.col("digest") != F.lag("digest", 1, "").over(in_time)
    first = F.min(F.struct("captured_at", "seq"))
    versions = (rows.withColumn("changed", changed.cast("int")).withColumn("version", F.sum("changed").over(in_time).cast("int"))
                .groupBy("video_id", "version").agg(first.alias("first"), F.count("*").alias("captures"))
                .select("video_id", "version", F.col("first.captured_at").alias("valid_from"), "first.seq", "captures"))
    following = F.lead("valid_from").over(Window.partitionBy("video_id").orderBy("version"))
    return (versions.withColumn("valid_to", following).join(videos.select("seq", *DESCRIPTIVE), "seq")
            .select("video_id", "version", "valid_from", "valid_to", *DESCRIPTIVE, "captures"))


def tag_cooccurrence(tagged: DataFrame) -> DataFrame:
    """Comments of each UTC day that carry two tags together, for each pair of tags.

    Each tag meets the later ones of its comment, one at a time, so a comment
    with very many tags never makes one row of all its pairs.
    """
    return (tagged.where("published_at IS NOT NULL")
            .select(F.to_date("published_at").alias("day"), F.array_distinct("tags").alias("tags"))
            .select("day", "tags", F.explode("tags").alias("tag_a"))
            .select("day", "tag_a", F.explode("tags").alias("tag_b")).where("tag_a < tag_b")
            .groupBy("day", "tag_a", "tag_b").agg(F.count("*").alias("comments")))


def emerging_words(comments: DataFrame, known: list[str], k: int = 20) -> DataFrame:
    """Each week's words whose share of comments rose most over the week before.

    ``known`` words are left out. A week starts on Monday (UTC). Weeks that
    follow a week without comments have nothing to compare with and give no rows.
    Every week's counts are also added to the next week, as its past, so both
    meet in one aggregate.
    """
    weekly = comments.where("published_at IS NOT NULL").withColumn("week", F.to_date(F.date_trunc("week", "published_at")))

    def beside_past(counts: DataFrame, *keys: str) -> DataFrame:
        after = counts.select(F.date_add("week", 7).alias("week"), *keys, F.lit(0).cast("long").alias("now"), F.col("now").alias("past"))
        return (counts.withColumn("past", F.lit(0).cast("long")).unionByName(after)
                .groupBy("week", *keys).agg(F.sum("now").alias("now"), F.sum("past").alias("past")).where("now > 0"))

    every = beside_past(weekly.groupBy("week").agg(F.count("*").alias("now"))).where("past > 0")
    words = (weekly.select("week", F.explode(F.array_distinct(word_tokens(F.col("text"), known))).alias("word"))
             .groupBy("week", "word").agg(F.count("*").alias("now")))
    shares = (beside_past(words, "word").join(every.select("week", F.col("now").alias("all_now"), F.col("past").alias("all_past")), "week")
              .select("week", "word", F.col("now").alias("comments"), (F.col("now") / F.col("all_now")).alias("share"),
                      (F.col("past") / F.col("all_past")).alias("prev_share"))
              .withColumn("rise", F.round(F.col("share") - F.col("prev_share"), 9)).where("rise > 0"))
    ranked = top_k(shares, ["week"], [F.desc("rise"), F.asc("word")], k)
    return ranked.select("week", F.col("rank").cast("int"), "word", "comments", "share", "prev_share", "rise")
