"""Replies: whole discussions under their comment, and who draws replies from whom.

Replies form a forest over comments and other replies. One comment may hold a
third of all replies and one author may write a third of them, so the side of a join
that has one row for each parent or author is dealt out anew (``apart``), which
lets adaptive execution split the hot key of the other side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipsense.functions.sentiment import add_sentiment
from clipsense.operators.captures import COMMENT_KEY
from clipsense.operators.reports import apart
from clipsense.operators.windows import mean_score
from clipsense.session import saved


def reply_depths(replies: DataFrame) -> DataFrame:
    """The comment row that each reply leads to, and the number of links to it.

    Reads ``reply_id``, ``parent_reply_id`` and ``parent_seq``; the latter counts only where
    the former is null. Returns ``reply_id``, ``top_seq`` and ``depth``. Replies
    that lead to a missing row, to no parent or into a circle are left out.

    Every pass doubles the distance that a reply looks up: it takes over the
    position of the reply that it has reached so far. A discussion of any depth
    therefore needs passes by the logarithm of its depth. As long as a reply can
    still arrive, one of those that it looks past arrives first, so a pass in which
    none does leaves only circles.
    """
    direct = F.col("parent_reply_id").isNull()
    known = replies.where(direct & F.col("parent_seq").isNotNull()).select(
        "reply_id", F.col("parent_seq").alias("top_seq"), F.lit(1).alias("depth"))
    rising = saved(replies.where(~direct).select("reply_id", F.col("parent_reply_id").alias("at"), F.lit(1).alias("steps")))
    before, left = None, rising.count()
    while left and left != before:
        places = (known.select(F.col("reply_id").alias("at"), "top_seq", F.col("depth").alias("further"), F.lit(None).cast("long").alias("next"))
                  .unionByName(rising.select(F.col("reply_id").alias("at"), F.lit(None).cast("long").alias("top_seq"),
                                             F.col("steps").alias("further"), F.col("at").alias("next"))))
        moved = saved(rising.join(apart(places), "at").select("reply_id", "top_seq", "next", (F.col("steps") + F.col("further")).alias("steps")))
        known = known.unionByName(moved.where("next IS NULL").select("reply_id", "top_seq", F.col("steps").alias("depth")))
        rising = moved.where("next IS NOT NULL").select("reply_id", F.col("next").alias("at"), "steps")
        before, left = left, rising.count()
    return known


def comment_threads(captures: DataFrame, replies: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Size, depth, people and mood of the discussion under each comment that has replies.

    A reply may answer any captured row of a comment. Rows equal in
    ``COMMENT_KEY`` are one comment, named by its first arrival.
    """
    found = saved(reply_depths(replies))
    key = F.sha2(F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in COMMENT_KEY])), 256)
    keyed = captures.select("seq", "video_id", "text", key.alias("comment"))
    answered = saved(found.select(F.col("top_seq").alias("seq")).distinct().join(keyed, "seq"))
    firsts = (keyed.join(answered.select("comment").distinct(), "comment", "left_semi")
              .groupBy("comment").agg(F.min("seq").alias("first_seq")))
    tops = answered.join(firsts, "comment")
    comments = (add_sentiment(tops.dropDuplicates(["comment"]), lexicon)
                .select("first_seq", "video_id", F.col("score").alias("comment_score")))
    scored = add_sentiment(replies.select("reply_id", "author", "text"), lexicon).select("reply_id", "author", "score")
    threads = (found.join(scored, "reply_id")
               .join(apart(tops.select(F.col("seq").alias("top_seq"), "first_seq")), "top_seq")
               .groupBy("first_seq").agg(F.count("*").alias("replies"), F.max("depth").alias("depth"),
                                         F.count_distinct("author").alias("repliers"), mean_score().alias("avg_reply_score")))
    return threads.join(comments, "first_seq").select(
        "first_seq", "video_id", "replies", "depth", "repliers", "comment_score", "avg_reply_score")


def reply_links(captures: DataFrame, replies: DataFrame) -> DataFrame:
    """How often each author replied to each other one (``author``, ``to``, ``links``).

    Replies with a missing parent row, a null author at either end, or to oneself
    are no links.
    """
    def answers(rows: DataFrame, link: str, parents: DataFrame) -> DataFrame:
        return rows.select("author", link).join(apart(parents), link).select("author", "to")

    written = replies.where("author IS NOT NULL")
    direct = F.col("parent_reply_id").isNull()
    to_reply = answers(written.where(~direct), "parent_reply_id",
                       written.select(F.col("reply_id").alias("parent_reply_id"), F.col("author").alias("to")))
    to_comment = answers(written.where(direct & F.col("parent_seq").isNotNull()), "parent_seq",
                         captures.where("author IS NOT NULL").select(F.col("seq").alias("parent_seq"), F.col("author").alias("to")))
    return to_reply.unionByName(to_comment).where("author <> to").groupBy("author", "to").agg(F.count("*").alias("links"))


def commenter_influence(links: DataFrame, follow: float = 0.85, tolerance: float = 5e-4) -> DataFrame:
    """Each author's share of an endless walk along replies, from whoever replies to whoever is answered.

    With probability ``follow`` the walk takes one of the author's links, each
    equally likely; otherwise, and from authors without links, it jumps to any author.
    Reads the counted links of ``reply_links`` and returns ``author``,
    ``replies_received`` and ``influence``. Shares sum to 1, and each is
    within about ``tolerance`` of its exact value, relative to itself.

    A share is proportional to the expected visits of a walk that starts once at
    every author and ends instead of jumping. Each pass adds the visits that
    are one link further away, so only authors that such long walks still reach
    take part. Visits to come fade at least by ``follow`` with each link, so the passes
    end when those of the last two, for every author, are too few for the rest
    to matter.
    """
    out = links.groupBy("author").agg(F.sum("links").alias("all"))
    links = saved(links.join(apart(out), "author").select("author", "to", "links", (F.lit(follow) * F.col("links") / F.col("all")).alias("weight")))
    received = links.groupBy(F.col("to").alias("author")).agg(F.sum("links").alias("replies_received"))
    authors = (links.select("author").distinct().join(received, "author", "full")
               .select("author", F.coalesce("replies_received", F.lit(0)).alias("replies_received")))
    visits = saved(authors.select("*", F.lit(1.0).alias("total"), F.lit(1.0).alias("last")))
    recent = 1.0
    while recent * follow / (1 - follow) > tolerance:
        came = (links.join(apart(visits.where("last > 0").select("author", "last")), "author")
                .groupBy(F.col("to").alias("author")).agg(F.sum(F.col("last") * F.col("weight")).alias("now")))
        now = F.coalesce("now", F.lit(0.0))
        visits = saved(visits.join(came, "author", "left").select(
            "author", "replies_received", (F.col("total") + now).alias("total"), now.alias("last"),
            (F.greatest("last", now) / (F.col("total") + now)).alias("recent")))
        recent = visits.agg(F.max("recent")).first()[0] or 0.0
    every = visits.agg(F.sum("total")).first()[0]
    return visits.select("author", "replies_received", (F.col("total") / F.lit(every)).alias("influence"))
