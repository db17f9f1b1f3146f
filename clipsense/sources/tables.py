"""Input tables of the comment-analytics system and how to read them.

Each table is one Parquet dataset ``<root>/<name>.parquet``. Readers return
lazy DataFrames, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SEGMENT = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("start", T.DoubleType()),
    T.StructField("duration", T.DoubleType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "comment_captures": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("video_id", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("like_count", T.IntegerType()),
    ]),
    "comment_ratings": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("rater", T.StringType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("rated_at", T.TimestampType()),
    ]),
    "comment_replies": T.StructType([
        T.StructField("reply_id", T.LongType()),
        T.StructField("parent_seq", T.LongType()),
        T.StructField("parent_reply_id", T.LongType()),
        T.StructField("author", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("like_count", T.IntegerType()),
    ]),
    "video_captures": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("video_id", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("channel_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("channel_title", T.StringType()),
        T.StructField("category_id", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("view_count", T.StringType()),
        T.StructField("like_count", T.StringType()),
        T.StructField("favorite_count", T.StringType()),
        T.StructField("comment_count", T.StringType()),
    ]),
    "transcript_captures": T.StructType([
        T.StructField("capture_id", T.LongType()),
        T.StructField("video_id", T.StringType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("lang", T.StringType()),
        T.StructField("segments", T.ArrayType(SEGMENT)),
    ]),
    "feed_messages": T.StructType([
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_time", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]),
    "landing_files": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("content", T.StringType()),
    ]),
    "lexicon_terms": T.StructType([
        T.StructField("term", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("weight", T.DoubleType()),
    ]),
    "watch_terms": T.StructType([
        T.StructField("term", T.StringType()),
        T.StructField("added_on", T.DateType()),
    ]),
    "stop_words": T.StructType([T.StructField("word", T.StringType())]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch scan of one input table."""
    return spark.read.parquet(table_path(root, name))


def read_table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None,
                      max_bytes_per_trigger: int = 1 << 36) -> DataFrame:
    """The same table as a streaming file source.

    A micro-batch takes about ``max_bytes_per_trigger`` bytes of files, or
    ``max_files_per_trigger`` files if that is given, so a long backlog is worked
    off in steps that a restart needn't repeat.

    New Parquet files of the table are picked up once each; the query's
    checkpoint remembers which files were read, so a restart never re-reads them.
    """
    from clipsense.sources import fs

    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    path = table_path(root, name)
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    # A single-file table: watch its folder for that file name only.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def read_feed_stream(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet feed that another streaming query appends to, each of its files once."""
    return spark.readStream.schema(schema).option("maxFileAge", "36500d").parquet(path)


SPREAD_SCANS = "clipsense.spreadScans"


def spread(df: DataFrame) -> DataFrame:
    """Deal a scan's rows out over all task slots, if the session asks for it.

    A table stored as one row group scans as one task, and the per-row text work
    after it would run on one core. Sessions over such small files set
    ``clipsense.spreadScans`` to true. Tables of many files need no extra shuffle.
    """
    if df.sparkSession.conf.get(SPREAD_SCANS, "false") != "true":
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
