"""The message feed: decoding and encoding JSON messages, and Parquet archives.

Feed rows are ``(topic, kafka_partition, msg_offset, msg_time, value)``.
``from_kafka`` maps a Kafka source to that layout, so the same decoders serve a
broker subscription and a stored message log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clipsense.sources.landing import RECORDS, TYPED, is_json
from clipsense.streaming.tables import BatchLog

# Timestamps in messages: ISO-8601 with microseconds and the zone offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
JSON_OPTIONS = {"timestampFormat": TIMESTAMP_FORMAT, "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def from_kafka(df: DataFrame) -> DataFrame:
    """Kafka source columns to the feed layout (value as UTF-8 text)."""
    return df.select("topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("msg_offset"),
                     F.col("timestamp").alias("msg_time"), F.col("value").cast("string").alias("value"))


def read_topic(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """Subscribe to a Kafka topic (requires the Kafka connector on the classpath)."""
    return from_kafka(spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
                      .option("subscribe", topic).option("startingOffsets", starting).load())


def write_topic(df: DataFrame, servers: str, topic: str, checkpoint: str,
                available_now: bool = False) -> StreamingQuery:
    """Publish each row of a stream as one JSON message to a Kafka topic.

    Requires the Kafka connector on the classpath. The checkpoint makes a
    restarted query continue after the last published micro-batch.
    """
    w = (encode_records(df).writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("topic", topic).option("checkpointLocation", checkpoint))
    return (w.trigger(availableNow=True) if available_now else w).start()


def publish_to_feed(df: DataFrame, topic: str) -> DataFrame:
    """Rows as feed messages ``(topic, value)`` ready for a message sink."""
    return encode_records(df).select(F.lit(topic).alias("topic"), "value")


def is_json_object(value: Column) -> Column:
    """True when the text is a JSON object (not null, an array, a scalar or broken)."""
    return F.json_object_keys(value).isNotNull() & is_json(value)


def decode_messages(feed: DataFrame, topic: str, *keep: str) -> tuple[DataFrame, DataFrame]:
    """(typed rows, rejects) of one topic; typed rows have the columns ``keep`` of their message as well.

    A value that is null, not JSON or not a JSON object is rejected and kept
    with its topic, partition, offset and raw value.
    """
    msgs = feed.where(F.col("topic") == topic).withColumn("_ok", F.coalesce(is_json_object(F.col("value")),
                                                                            F.lit(False)))
    good = msgs.where("_ok").select("kafka_partition", "msg_offset", *keep,
                                    F.from_json("value", RECORDS[topic]).alias("r"))
    rows = good.select("kafka_partition", "msg_offset", *keep, *TYPED[topic]())
    rejects = msgs.where(~F.col("_ok")).select("topic", "kafka_partition", "msg_offset", "value")
    return rows, rejects


def encode_records(df: DataFrame, key: str | None = None) -> DataFrame:
    """Each row as one JSON object ``value`` (null columns omitted).

    Timestamps keep microseconds and the UTC offset, so ``decode_records`` with
    the same schema returns the row unchanged.
    """
    value = F.to_json(F.struct(*df.columns), JSON_OPTIONS).alias("value")
    return df.select(key, value) if key else df.select(value)


def decode_records(values: DataFrame, schema, column: str = "value") -> DataFrame:
    """Inverse of ``encode_records``."""
    return values.select(F.from_json(column, schema, JSON_OPTIONS).alias("r")).select("r.*")


TOPICS = ("comments", "transcripts", "videos")


def start_archive(feed: DataFrame, root: str, checkpoint: str, topics: tuple[str, ...] = TOPICS,
                  available_now: bool = True) -> StreamingQuery:
    """Append each topic's decoded messages to ``root/<topic>`` and rejects to ``root/_rejects/<topic>``.

    Every micro-batch is read once for all topics. Each output skips a batch that
    it already holds, so a rerun or a restart after failure writes each message
    exactly once.
    """
    spark = feed.sparkSession

    def archive(batch: DataFrame, batch_id: int) -> None:
        batch = batch.where(F.col("topic").isin(*topics)).persist()
        for topic in topics:
            rows, rejects = decode_messages(batch, topic)
            BatchLog(spark, f"{root}/{topic}").append(rows, batch_id)
            BatchLog(spark, f"{root}/_rejects/{topic}").append(rejects, batch_id)
        batch.unpersist()

    w = feed.writeStream.option("checkpointLocation", checkpoint).outputMode("append").foreachBatch(archive)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")).start()


def read_archive(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """Batch scan of one archived topic."""
    return BatchLog(spark, f"{root}/{topic}").read()


def distinct_messages(feed: DataFrame) -> DataFrame:
    """Each different message of a topic once, where it first arrived, with its ``day`` and number of ``copies``.

    Copies have equal values, whatever their partition and offset. They are counted before the
    shuffle, so a message sent very often leaves each task as one row.
    """
    first = F.min(F.struct("msg_time", "kafka_partition", "msg_offset")).alias("first")
    return (feed.groupBy("topic", "value").agg(first, F.count("*").alias("copies"))
            .select("topic", "value", "first.*", F.to_date("first.msg_time").alias("day"), "copies"))


def compact_archive(feed: DataFrame, root: str, topics: tuple[str, ...] = TOPICS) -> None:
    """Write each different message once to ``root/<topic>/day=<UTC date of its first arrival>``.

    Holds the decoded columns of the archive and ``copies``, the number of messages that had this value.
    Messages that can't be decoded are left out. The same feed always gives the same archive. ``root`` must be a
    new folder: readers move on to it when it is complete.
    """
    messages = distinct_messages(feed.where(F.col("topic").isin(*topics) & F.col("value").isNotNull()))
    for topic in topics:
        own = messages.where(F.col("topic") == topic)
        rows, _ = decode_messages(own, topic, "day", "copies")
        # Rebalancing gives each day few files, and splits a day that is too large for one task.
        rows.hint("rebalance", F.col("day")).write.partitionBy("day").parquet(f"{root}/{topic}")
