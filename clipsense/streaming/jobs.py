"""Streaming jobs over a comment stream.

Every job takes a streaming DataFrame (a Kafka topic via ``from_kafka`` and
decoding, or a file source) and output locations, starts one query with its own
checkpoint and returns the ``StreamingQuery`` without blocking. A restart with
the same checkpoint resumes where the last committed micro-batch ended.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clipsense.functions.sentiment import add_sentiment
from clipsense.functions.text import clean_text
from clipsense.operators import merge as mg
from clipsense.operators import windows as win
from clipsense.operators.captures import COMMENT_KEY
from clipsense.operators.enrich import enrich_comments
from clipsense.operators.ranking import top_k
from clipsense.session import saved
from clipsense.sources import feed as fd
from clipsense.sources.landing import RECORDS, TYPED, files_in, parse_record_files, read_landing_stream
from clipsense.streaming.tables import BatchLog, KeyedTable


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def key_digest(key: list[str]) -> Column:
    """256 bits that stand for the key columns, nulls included."""
    return F.sha2(F.to_json(F.struct(*[F.col(k).cast("string").alias(k) for k in key])), 256)


def once_per_comment(comments: DataFrame) -> DataFrame:
    """Each comment of a stream once. State holds a digest and the publish time, not the text.

    The digest goes through the shuffle with every capture, so it is kept as bytes, half as long as in hexadecimal digits.
    """
    rest = [k for k in COMMENT_KEY if k != "published_at"]
    return (comments.withColumn("key_digest", F.unhex(key_digest(rest))).dropDuplicates(["published_at", "key_digest"])
            .drop("key_digest"))


def stamped(batch: DataFrame) -> DataFrame:
    """A micro-batch with the time of its merge."""
    return batch.withColumn("merged_at", F.lit(datetime.now(timezone.utc)))


def preview_stream(df: DataFrame, mode: str = "append", sink: str = "console", name: str | None = None) -> StreamingQuery:
    """Show each micro-batch (``console``) or keep it queryable in memory (``memory``)."""
    w = df.writeStream.format(sink).outputMode(mode)
    if name:
        w = w.queryName(name)
    return w.start()


def stream_enrichment(comments: DataFrame, lexicon: DataFrame, watch_terms: DataFrame, sink: str,
                      checkpoint: str, available_now: bool = True, event_time: str = "published") -> StreamingQuery:
    """Stateless enrichment appended to a Parquet feed (exactly once per input row)."""
    enriched = enrich_comments(comments, lexicon, watch_terms, event_time=event_time).drop("tags")
    w = (enriched.writeStream.format("parquet").option("path", sink)
         .option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(w, available_now).start()


# What window aggregates read of an enriched comment.
WINDOW_INPUT = ["video_id", "author", "event_time", "score", "is_positive", "is_negative", "tag_key"]


def stream_first_arrivals(enriched: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Each enriched comment once, at its first arrival, appended to a Parquet feed for window aggregates."""
    w = (once_per_comment(enriched).select(*WINDOW_INPUT).writeStream.format("parquet").option("path", sink)
         .option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(w, available_now).start()


# Window aggregates that can be maintained from the comment stream.
WINDOW_JOBS = {
    "video": (lambda e: win.video_windows(e), ["video_id", "window_start"],
              ["sum_positive", "sum_negative", "total"]),
    "author": (lambda e: win.author_windows(e), ["author", "video_id", "window_start"],
               ["num_comments", "avg_sentiment"]),
    "watchlist": (lambda e: win.watchlist_windows(e), ["tag_key", "video_id", "window_start"],
                  ["num_comments", "avg_sentiment"]),
}


def stream_windows(comments: DataFrame, lexicon: DataFrame, watch_terms: DataFrame, kind: str,
                   feed: str, table: str, checkpoint: str, watermark: str | None = None,
                   available_now: bool = True, output_mode: str = "update") -> StreamingQuery:
    """Maintain hourly window aggregates from a comment stream.

    Each comment (equal video, author, publish time and text) counts once, at
    its first arrival. The aggregate runs in update mode; every micro-batch
    appends the revised windows to ``feed`` (with the batch id as ``revision``)
    and merges them into the keyed table at ``table``, where a later revision
    replaces the earlier one. Without a watermark no row is ever late and state
    is kept for every window; with one, older windows are finalised and their
    state dropped, and comments arriving after it are ignored. ``output_mode``
    ``complete`` re-emits every window each micro-batch (and ignores the
    watermark); the served table ends the same.
    """
    rows = comments
    if watermark:
        rows = rows.withWatermark("published_at", watermark)
    enriched = enrich_comments(once_per_comment(rows), lexicon, watch_terms)
    return stream_enriched_windows(enriched, kind, feed, table, checkpoint, available_now, output_mode)


def stream_enriched_windows(enriched: DataFrame, kind: str, feed: str, table: str, checkpoint: str,
                            available_now: bool = True, output_mode: str = "update") -> StreamingQuery:
    """The same from a stream that holds each comment once, already enriched."""
    aggregate, key, values = WINDOW_JOBS[kind]
    windows = aggregate(enriched)
    log, served = BatchLog(enriched.sparkSession, feed), KeyedTable(enriched.sparkSession, table, key)

    def apply(batch: DataFrame, batch_id: int) -> None:
        revised = batch.withColumn("revision", F.lit(batch_id).cast("long")).persist()
        log.append(revised, batch_id)
        served.merge(batch_id, stamped(revised), lambda ch, cur: mg.merge_windows(ch, key, values, "revision", cur))
        revised.unpersist()

    w = windows.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(apply)
    return _trigger(w, available_now).start()


def latest_revisions(feed: DataFrame, key: list[str]) -> DataFrame:
    """The newest revision of every key in a revision feed."""
    cols = [c for c in feed.columns if c not in key and c != "revision"]
    return (feed.groupBy(*key).agg(F.max_by(F.struct(*cols), "revision").alias("_r"))
            .select(*key, *[f"_r.{c}" for c in cols]))


def stream_dedup(comments: DataFrame, sink: str, seen: str, checkpoint: str, key: list[str] | None = None,
                 order: str = "seq", available_now: bool = True) -> StreamingQuery:
    """Pass each comment on once, as its row with the smallest seq at first arrival.

    Per micro-batch: rows are reduced to the first row of each comment key (a
    grouped ``min_by``) and anti-joined with the digests of keys already seen.
    The new first arrivals are appended to ``sink``, and then their digests to
    ``seen``; neither is ever rewritten. Both skip a batch id already committed,
    so a restart never loses or re-emits a comment. There is no watermark:
    nothing is dropped as late.
    """
    key = key or COMMENT_KEY
    log, seen_keys = BatchLog(comments.sparkSession, sink), BatchLog(comments.sparkSession, seen)
    cols = comments.columns

    def apply(batch: DataFrame, batch_id: int) -> None:
        if seen_keys.has(batch_id):
            return
        firsts = (batch.groupBy(*key).agg(F.min_by(F.struct(*cols), order).alias("_r"))
                  .select(*[F.col(f"_r.{c}").alias(c) for c in cols]).withColumn("key_digest", key_digest(key)))
        fresh = firsts.join(seen_keys.read("key_digest string"), "key_digest", "left_anti").persist()
        log.append(fresh.select(*cols), batch_id)
        seen_keys.append(fresh.select("key_digest"), batch_id)
        fresh.unpersist()

    w = comments.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(apply)
    return _trigger(w, available_now).start()


ALERT_AFTER = 10


def merge_alerts(changes: DataFrame, current: DataFrame | None, batch_id: int, threshold: int) -> DataFrame:
    """Add up negative comments per video and keep the ``threshold + 1`` earliest ones.

    The last of those gives the alert time. ``alert_batch`` is the micro-batch in
    which the video first passed the threshold.
    """
    rows = changes if current is None else current.select(*changes.columns).unionByName(changes)
    earliest = F.slice(F.sort_array(F.flatten(F.collect_list("earliest"))), 1, threshold + 1)
    crossed = F.col("negative_comments") > threshold
    return (rows.groupBy("video_id")
            .agg(F.sum("negative_comments").alias("negative_comments"), earliest.alias("earliest"),
                 F.min("alert_batch").alias("alert_batch"))
            .withColumn("alert_batch", F.coalesce("alert_batch", F.when(crossed, F.lit(batch_id).cast("long"))))
            .withColumn("alert_time", F.get("earliest", F.lit(threshold))["published_at"]))


def stream_negative_alerts(comments: DataFrame, lexicon: DataFrame, alerts: str, table: str,
                           checkpoint: str, threshold: int = ALERT_AFTER,
                           available_now: bool = True) -> StreamingQuery:
    """Alert once per video when its negative comments exceed ``threshold``.

    Comments count once each. Every micro-batch is counted per video and reduced
    to its earliest negative comments before they meet the keyed table at
    ``table``, so a hot video costs a few rows. That table holds each video's
    negative count and, past the threshold, its current alert time (the
    (threshold+1)-th negative comment by publish time). The first crossing is
    appended to ``alerts`` once.
    """
    rows = once_per_comment(comments.where(F.col("published_at").isNotNull()))
    neg = add_sentiment(rows, lexicon).where(F.col("is_negative") == 1).select("video_id", "published_at", "seq")
    log = BatchLog(comments.sparkSession, alerts)
    served = KeyedTable(comments.sparkSession, table, ["video_id"])
    none_yet = F.array().cast("array<struct<published_at:timestamp,seq:bigint>>")

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        counts = batch.groupBy("video_id").agg(F.count("*").alias("negative_comments")).withColumn("earliest", none_yet)
        first = top_k(batch, ["video_id"], [F.asc("published_at"), F.asc("seq")], threshold + 1).select(
            "video_id", F.lit(0).cast("long").alias("negative_comments"),
            F.array(F.struct("published_at", "seq")).alias("earliest"))
        changes = counts.unionByName(first).withColumn("alert_batch", F.lit(None).cast("long"))
        served.merge(batch_id, changes, lambda ch, cur: merge_alerts(ch, cur, batch_id, threshold))
        crossed = served.rows_for(changes).where(F.col("alert_batch") == batch_id)
        log.append(crossed.select("video_id", "alert_time", "negative_comments"), batch_id)
        batch.unpersist()

    w = neg.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(apply)
    return _trigger(w, available_now).start()


def stream_merge(changes: DataFrame, table: str, checkpoint: str, merge, quarantine: str | None = None,
                 key: list[str] | None = None, available_now: bool = True,
                 rejected: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> StreamingQuery:
    """Keep a keyed table current from a change stream: one merge per micro-batch.

    ``merge(changes, current)`` returns the new rows of the touched
    partitions; the table is created by the first batch. Rows with a null key part
    go to ``quarantine``, in the layout that ``rejected`` gives them.
    """
    served = KeyedTable(changes.sparkSession, table, key)
    rejects = BatchLog(changes.sparkSession, quarantine) if quarantine else None

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        null_key = F.lit(False)
        for k in key:
            null_key = null_key | F.col(k).isNull()
        if rejects is not None:
            rejects.append(rejected(batch.where(null_key)), batch_id)
        served.merge(batch_id, stamped(batch.where(~null_key)), merge)
        batch.unpersist()

    w = changes.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(apply)
    return _trigger(w, available_now).start()


def served_comment_changes(enriched: DataFrame, max_tokens: int = 1000) -> DataFrame:
    """Enriched comment arrivals in the served comment layout (cleaned text)."""
    return enriched.withColumn("text", clean_text(F.col("text"), max_tokens))


def stream_served_comments(captures: DataFrame, lexicon: DataFrame, watch_terms: DataFrame, table: str, checkpoint: str,
                           quarantine: str, available_now: bool = True) -> StreamingQuery:
    """Keep the served comment table current from comment captures.

    A comment is captured again and again, but the table takes its score and tags from the last arrival alone. Each
    micro-batch is therefore reduced to one row per key before it is enriched. Word lists stay as they are at the start.
    """
    lexicon, watch_terms = saved(lexicon), saved(watch_terms)

    def merge(changes: DataFrame, current: DataFrame | None) -> DataFrame:
        enriched = enrich_comments(mg.first_and_last_arrivals(changes), lexicon, watch_terms)
        return mg.merge_comments(served_comment_changes(enriched.withColumn("text", F.col("first_text"))), current, seq=None)

    return stream_merge(captures, table, checkpoint, merge, quarantine, mg.COMMENT_KEY, available_now,
                        lambda rows: served_comment_changes(enrich_comments(rows, lexicon, watch_terms)))


def start_landing(spark, folder: str, kind: str, records: str, rejects: str, checkpoint: str,
                  available_now: bool = True) -> list[StreamingQuery]:
    """Pick up new JSON files directly in ``folder`` and publish their records.

    ``kind`` is ``comments``, ``transcripts`` or ``videos``. Records go to the
    Parquet feed at ``records`` with their file path; unreadable files go to
    ``rejects`` with their path and content. Both are exactly-once file sinks;
    the checkpoints remember every path read, so a restart (or a rewritten file)
    adds nothing.
    """
    files = read_landing_stream(spark, folder)
    rows, bad = parse_record_files(files, RECORDS[kind])
    queries = []
    for df, path, name in ((rows.select("path", *TYPED[kind]()), records, "records"), (bad, rejects, "rejects")):
        w = (df.writeStream.format("parquet").option("path", path)
             .option("checkpointLocation", f"{checkpoint}/{name}").outputMode("append"))
        queries.append(_trigger(w, available_now).start())
    return queries


def stream_landed_files(files: DataFrame, kind: str, out: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Publish the records of landed files that arrive as rows (path, modified_at, content).

    Every micro-batch writes, under ``out``: typed ``records`` with their path and
    its ``modified_at``, the same records as feed ``messages``, unreadable files with their
    content to ``rejects``, and the paths read to ``seen``. A path seen before is
    ignored, in later batches and after a restart too, unless an earlier
    version of it arrives late. ``landed_records`` then leaves out the later one.
    """
    records, messages, rejects, seen = (BatchLog(files.sparkSession, f"{out}/{name}")
                                        for name in ("records", "messages", "rejects", "seen"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        if seen.has(batch_id):
            return
        known = first_versions(seen.read(SEEN)).withColumnRenamed("modified_at", "known_at")
        fresh = (files_in(batch, f"landing/{kind}").join(known, "path", "left")
                 .where("known_at IS NULL OR modified_at < known_at").drop("known_at").persist())
        rows, bad = parse_record_files(fresh, RECORDS[kind])
        rows = rows.select("path", "modified_at", *TYPED[kind]())
        records.append(rows, batch_id)
        messages.append(fd.publish_to_feed(rows.drop("path", "modified_at"), kind), batch_id)
        rejects.append(bad, batch_id)
        seen.append(fresh.select("path", "modified_at"), batch_id)
        fresh.unpersist()

    w = files.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(apply)
    return _trigger(w, available_now).start()


SEEN = "path string, modified_at timestamp"


def first_versions(seen: DataFrame) -> DataFrame:
    """The earliest version of every path read."""
    return seen.groupBy("path").agg(F.min("modified_at").alias("modified_at"))


def landed_records(spark: SparkSession, out: str) -> DataFrame:
    """The records that ``stream_landed_files`` wrote under ``out``, from the earliest version of each file.

    Versions are compared over all micro-batches, in whatever order they arrived.
    """
    first = first_versions(BatchLog(spark, f"{out}/seen").read(SEEN))
    return BatchLog(spark, f"{out}/records").read().join(first, ["path", "modified_at"], "left_semi").drop("modified_at")
