"""Accounts that comment on the same videos at the same time, again and again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipsense.operators.reports import apart
from clipsense.session import saved


def linked_groups(links: DataFrame) -> DataFrame:
    """The smallest node that each node of a graph reaches (``node``, ``first``).

    ``links`` has columns ``a`` and ``b`` of any type that can be ordered. Each pass first ties the
    greater neighbours of a node to its smallest neighbour, then the smaller ones. Chains shorten by
    halves that way, so long ones need few passes. The passes end when every node is tied to the smallest of its group alone.
    """
    def tied(links: DataFrame, every: bool) -> DataFrame:
        seen = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if every else links
        least = seen.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        near = seen.join(apart(least), "a")
        moved = near.where("b > a" if every else "b < a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        own = least.select("a", F.col("least").alias("b"))
        return moved.unionByName(own).where("a > b").distinct()

    state = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    links = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    before, now = None, links.agg(state).first()
    while now != before:
        links = saved(tied(tied(links, True), False))
        before, now = now, links.agg(state).first()
    return (links.select(F.col("a").alias("node"), F.col("b").alias("first"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("first")).distinct()))


def meetings(left: DataFrame, right: DataFrame, within: int, *same: str, moves: tuple[int, ...] = (-1, 0, 1), width: int = 1) -> DataFrame:
    """Rows of two sides on the same video at most ``within`` microseconds apart.

    Both sides hold the first and last comment of an author in each stretch of ``within``. Comments of one stretch are near
    enough; of two neighbouring ones, the last of the earlier and the first of the later decide. Without -1 in ``moves``,
    rows whose right side lies one stretch later may be left out.

    Rows find each other in cells of ``width`` stretches. The right side is copied into each cell that holds a stretch beside its
    own: wide cells need few copies, but compare more rows, so they suit sides that share more than the video.
    """
    cells = F.array_distinct(F.array(*[F.floor((F.col("stretch") + n) / width) for n in moves]))
    spread = right.select("*", F.explode(cells).alias("cell")).drop("stretch").withColumnsRenamed({"first": "other_first", "last": "other_last"})
    near = (F.col("other_first") - F.col("last") <= within) & (F.col("first") - F.col("other_last") <= within)
    return left.withColumn("cell", F.floor(F.col("stretch") / width)).drop("stretch").join(spread, [*same, "video_id", "cell"]).where(near)


def coordinated_commenters(comments: DataFrame, minutes: int = 10, videos: int = 3, share: int = 5) -> DataFrame:
    """Authors who keep meeting the same others, with the ring that they form.

    Two authors meet on a video when they comment at most ``minutes`` apart. Partners meet on at least ``videos``
    videos, and on one in ``share`` of those that each of them commented on. A ring is all authors connected through partners.

    Partners who need n meetings have one outside the n - 1 most commented videos of each of them. Pairs are therefore
    looked for outside the busiest videos of each author, where few people comment within minutes of each other, and only
    the pairs found are followed over all videos, from the author with fewer of them. Prolific authors need more meetings, so
    half as many of their busiest videos are left out, and the other half of the meetings must still be found.
    """
    within = minutes * 60_000_000
    time = F.unix_micros("published_at")
    active = saved(comments.where("author IS NOT NULL AND published_at IS NOT NULL")
                   .groupBy("author", "video_id", F.floor(time / within).alias("stretch"))
                   .agg(F.min(time).alias("first"), F.max(time).alias("last")))
    on = active.select("author", "video_id").distinct()
    sizes = on.groupBy("author").agg(F.count("*").alias("size")).where(F.col("size") >= videos)
    crowd = on.groupBy("video_id").agg(F.count("*").alias("crowd"))
    ranked = on.join(apart(sizes), "author").join(apart(crowd), "video_id")

    def left_out(needed: Column) -> Column:
        return F.greatest(F.lit(videos - 1), F.floor(needed / 2))

    order = Window.partitionBy("author").orderBy(F.desc("crowd"), F.desc("video_id"))
    busiest = (ranked.withColumn("rank", F.row_number().over(order))
               .where(F.col("rank") <= left_out(F.greatest(F.lit(videos), F.ceil(F.col("size") / share)))).select("author", "video_id"))
    quiet = saved(active.join(apart(sizes), "author").join(apart(busiest), ["author", "video_id"], "left_anti"))
    a, b = quiet.withColumnsRenamed({"author": "a", "size": "size_a"}), quiet.withColumnsRenamed({"author": "b", "size": "size_b"})
    needed = F.greatest(F.lit(videos), F.ceil(F.col("size_a") / share), F.ceil(F.col("size_b") / share))
    # Each pair once: in one stretch by name, in neighbouring ones with the later comment on the left.
    once = (F.col("a") < F.col("b")) | ((F.col("other_first") < F.col("cell") * within) & (F.col("a") > F.col("b")))
    fewer, more = (f(F.struct(F.col("size_a").alias("size"), F.col("a").alias("author")),
                     F.struct(F.col("size_b").alias("size"), F.col("b").alias("author")))["author"] for f in (F.least, F.greatest))
    # Dealt by pair, so that both groupings below find their rows in place.
    pairs = (meetings(a, b, within, moves=(0, 1)).where(once & (F.least("size_a", "size_b") >= needed))
             .select(fewer.alias("a"), more.alias("b"), "video_id", needed.alias("needed")).repartition("a", "b").distinct()
             .groupBy("a", "b", "needed").agg(F.count("*").alias("met")).where(F.col("met") >= F.col("needed") - left_out(F.col("needed"))))
    followed = active.withColumnRenamed("author", "a").join(apart(pairs.select("a", "b", "needed")), "a")
    met = (meetings(followed, active.withColumnRenamed("author", "b"), within, "b", width=6)
           .select("a", "b", "needed", "video_id").distinct())
    # Most pairs found met by chance: only what partners share is kept.
    met = saved(met.withColumn("met", F.count("*").over(Window.partitionBy("a", "b"))).where("met >= needed").select("a", "b", "video_id"))
    partners = saved(met.select("a", "b").distinct())
    both = F.explode(F.array(F.struct(F.col("a").alias("author"), F.col("b").alias("partner")),
                             F.struct(F.col("b").alias("author"), F.col("a").alias("partner"))))
    own = partners.select(both.alias("of")).groupBy("of.author").agg(F.count("*").alias("partners"))
    shared = (met.select(both.alias("of"), "video_id").select("of.author", "video_id").distinct()
              .groupBy("author").agg(F.count("*").alias("videos")))
    rings = saved(linked_groups(partners).select(F.col("node").alias("author"), F.col("first").alias("ring")))
    members = rings.groupBy("ring").agg(F.count("*").alias("ring_size"))
    return (rings.join(apart(members), "ring").join(own, "author").join(shared, "author")
            .select("author", "ring", "ring_size", "partners", "videos"))
