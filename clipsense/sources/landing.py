"""Landing-folder files: JSON comment, transcript and video records, API pages.

A file is a row ``(path, modified_at, content)``; that is what Spark's text
source gives with ``wholetext`` and file metadata, and what a table of landed
files holds. A path is read once, in its earliest version: a rewritten file is
ignored, as Spark's file stream source ignores paths it has already seen.
Content that is a JSON array gives one record per element, a single object
one record; empty or invalid content goes to a rejects output with its path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()

COMMENT_RECORD = T.StructType([
    T.StructField("textDisplay", S), T.StructField("authorDisplayName", S), T.StructField("video_id", S),
    T.StructField("publishedAt", S), T.StructField("likeCount", T.IntegerType()),
])
SEGMENT_RECORD = T.StructType([
    T.StructField("text", S), T.StructField("start", T.DoubleType()),
    T.StructField("duration", T.DoubleType()), T.StructField("video_id", S),
])
VIDEO_RECORD = T.StructType([
    T.StructField("id", S), T.StructField("snippet_publishedAt", S), T.StructField("snippet_channelId", S),
    T.StructField("snippet_title", S), T.StructField("snippet_description", S),
    T.StructField("snippet_channelTitle", S), T.StructField("snippet_categoryId", S),
    T.StructField("snippet_tags", T.ArrayType(S)),
    T.StructField("statistics_viewCount", S), T.StructField("statistics_likeCount", S),
    T.StructField("statistics_favoriteCount", S), T.StructField("statistics_commentCount", S),
])
RECORDS = {"comments": COMMENT_RECORD, "transcripts": SEGMENT_RECORD, "videos": VIDEO_RECORD}


def is_json(text: Column) -> Column:
    """Whether the whole text is one JSON value other than null.

    Spark's parser stops at the end of the first value. Inside a larger object
    a value followed by anything else breaks that object, so its last field is
    missing. Single quotes and raw control characters aren't JSON either.
    """
    whole = F.from_json(F.concat(F.lit('{"v":'), text, F.lit(',"end":1}')), "v string, end int",
                        {"allowSingleQuotes": "false"})
    return F.coalesce((whole["end"] == 1) & whole["v"].isNotNull(), F.lit(False))


def iso_time(c: Column) -> Column:
    """ISO-8601 text (e.g. ``2026-03-01T10:00:00Z``) to a timestamp; null if unparsable."""
    return c.try_cast("timestamp")


def typed_comment(r: str = "r") -> list[Column]:
    return [F.col(f"{r}.textDisplay").alias("text"), F.col(f"{r}.authorDisplayName").alias("author"),
            F.col(f"{r}.video_id").alias("video_id"), iso_time(F.col(f"{r}.publishedAt")).alias("published_at"),
            F.col(f"{r}.likeCount").alias("like_count")]


def typed_segment(r: str = "r") -> list[Column]:
    return [F.col(f"{r}.text").alias("text"), F.col(f"{r}.start").alias("start"),
            F.col(f"{r}.duration").alias("duration"), F.col(f"{r}.video_id").alias("video_id")]


def typed_video(r: str = "r") -> list[Column]:
    def c(name: str) -> Column:
        return F.col(f"{r}.{name}")
    return [c("id").alias("video_id"), iso_time(c("snippet_publishedAt")).alias("published_at"),
            c("snippet_channelId").alias("channel_id"), c("snippet_title").alias("title"),
            c("snippet_description").alias("description"), c("snippet_channelTitle").alias("channel_title"),
            c("snippet_categoryId").alias("category_id"), c("snippet_tags").alias("tags"),
            c("statistics_viewCount").alias("view_count"), c("statistics_likeCount").alias("like_count"),
            c("statistics_favoriteCount").alias("favorite_count"),
            c("statistics_commentCount").alias("comment_count")]


TYPED = {"comments": typed_comment, "transcripts": typed_segment, "videos": typed_video}


def files_in(files: DataFrame, folder: str, prefix: str = "", suffix: str = ".json",
             first_version: bool = True) -> DataFrame:
    """Files directly in ``folder`` (not sub-folders) named ``prefix*suffix``.

    With ``first_version`` only the earliest ``modified_at`` version of each
    path is kept.
    """
    folder = folder.rstrip("/")
    parent = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    chosen = files.where((parent == folder) & name.startswith(prefix) & name.endswith(suffix))
    if not first_version:
        return chosen
    return (chosen.groupBy("path")
            .agg(F.min_by(F.struct("modified_at", "content"), "modified_at").alias("_v"))
            .select("path", "_v.modified_at", "_v.content"))


def parse_record_files(files: DataFrame, record: T.StructType) -> tuple[DataFrame, DataFrame]:
    """(one row per record with ``path``, ``modified_at`` and struct ``r``, rejected files).

    An array gives a row per object in it, an object one row, ``[]`` no row.
    Fields that do not fit their type (a quoted number for an integer) are
    null; missing fields are null; undeclared fields are dropped.
    """
    one_by_one = F.transform(F.filter(F.from_json("content", T.ArrayType(S)),
                                      lambda e: F.json_object_keys(e).isNotNull()), lambda e: F.from_json(e, record))
    parsed = files.withColumn("_recs", F.when(is_json(F.col("content")), F.coalesce(
        F.from_json("content", T.ArrayType(record)), one_by_one)))
    rows = parsed.where(F.col("_recs").isNotNull()).select("path", "modified_at", F.explode("_recs").alias("r"))
    rejects = parsed.where(F.col("_recs").isNull()).select(
        "path", "modified_at", "content", F.lit("unreadable JSON").alias("reason"))
    return rows, rejects


def land_records(files: DataFrame, kind: str, folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Typed records of one landing folder (``comments``, ``transcripts``, ``videos``).

    Returns (records with their file path, rejected files).
    """
    chosen = files_in(files, folder or f"landing/{kind}")
    rows, rejects = parse_record_files(chosen, RECORDS[kind])
    return rows.select("path", *TYPED[kind]()), rejects


def flatten_one_level(df: DataFrame, column: str) -> DataFrame:
    """Flatten a struct column one level into ``parent_child`` columns.

    Scalars and arrays one level down are kept; structs one level further down
    (such as thumbnails) are dropped. The select is generated from the schema.
    """
    cols = []
    for field in df.schema[column].dataType.fields:
        if isinstance(field.dataType, T.StructType):
            for child in field.dataType.fields:
                if not isinstance(child.dataType, T.StructType):
                    cols.append(F.col(f"{column}.{field.name}.{child.name}").alias(f"{field.name}_{child.name}"))
        else:
            cols.append(F.col(f"{column}.{field.name}").alias(field.name))
    return df.select(*[c for c in df.columns if c != column], *cols)


def parsed_page(schema: T.StructType) -> Column:
    """A stored page's content, or null where it isn't valid JSON."""
    return F.when(is_json(F.col("content")), F.from_json("content", schema))


VIDEO_PAGE = T.StructType([
    T.StructField("nextPageToken", S),
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("id", S),
        T.StructField("snippet", T.StructType([
            T.StructField("publishedAt", S), T.StructField("channelId", S), T.StructField("title", S),
            T.StructField("description", S), T.StructField("channelTitle", S), T.StructField("categoryId", S),
            T.StructField("tags", T.ArrayType(S)),
            T.StructField("thumbnails", T.StructType([
                T.StructField("default", T.StructType([T.StructField("url", S)]))])),
        ])),
        T.StructField("statistics", T.StructType([
            T.StructField("viewCount", S), T.StructField("likeCount", S),
            T.StructField("favoriteCount", S), T.StructField("commentCount", S),
        ])),
    ]))),
])


def unnest_video_pages(files: DataFrame, folder: str = "landing/api", prefix: str = "videos_page_") -> DataFrame:
    """Items of every stored video page, flattened one level (all pages kept)."""
    pages = files_in(files, folder, prefix).select("path", parsed_page(VIDEO_PAGE).alias("page"))
    items = pages.where(F.col("page").isNotNull()).select("path", F.explode("page.items").alias("item"))
    flat = flatten_one_level(items, "item")
    return flat.select(
        "path", F.col("id").alias("video_id"), iso_time(F.col("snippet_publishedAt")).alias("published_at"),
        F.col("snippet_channelId").alias("channel_id"), F.col("snippet_title").alias("title"),
        F.col("snippet_description").alias("description"), F.col("snippet_channelTitle").alias("channel_title"),
        F.col("snippet_categoryId").alias("category_id"), F.col("snippet_tags").alias("tags"),
        F.col("statistics_viewCount").alias("view_count"), F.col("statistics_likeCount").alias("like_count"),
        F.col("statistics_favoriteCount").alias("favorite_count"),
        F.col("statistics_commentCount").alias("comment_count"))


COMMENT_PAGE = T.StructType([
    T.StructField("video_id", S), T.StructField("captured_at", S),
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("snippet", T.StructType([
            T.StructField("topLevelComment", T.StructType([
                T.StructField("snippet", T.StructType([
                    T.StructField("textDisplay", S), T.StructField("authorDisplayName", S),
                    T.StructField("likeCount", T.IntegerType()), T.StructField("publishedAt", S),
                ])),
            ])),
        ])),
    ]))),
])


def extract_page_comments(files: DataFrame, folder: str = "landing/api", prefix: str = "comments_") -> DataFrame:
    """One row per top-level comment of every stored comment-thread page."""
    pages = files_in(files, folder, prefix).select("path", parsed_page(COMMENT_PAGE).alias("page"))
    items = pages.where(F.col("page").isNotNull()).select(
        "path", "page.video_id", iso_time(F.col("page.captured_at")).alias("captured_at"),
        F.explode("page.items").alias("item"))
    s = "item.snippet.topLevelComment.snippet"
    return items.select("path", "video_id", "captured_at", F.col(f"{s}.textDisplay").alias("text"),
                        F.col(f"{s}.authorDisplayName").alias("author"),
                        iso_time(F.col(f"{s}.publishedAt")).alias("published_at"),
                        F.col(f"{s}.likeCount").alias("like_count"))


TRANSCRIPT_PAGE = T.StructType([
    T.StructField("video_id", S), T.StructField("captured_at", S), T.StructField("lang", S),
    T.StructField("segments", T.ArrayType(T.StructType([
        T.StructField("text", S), T.StructField("start", T.DoubleType()), T.StructField("duration", T.DoubleType()),
    ]))),
])


def transcript_page_captures(files: DataFrame, folder: str = "landing/api", prefix: str = "transcript_") -> DataFrame:
    """Stored caption-track captures as rows (video_id, captured_at, lang, segments).

    The result has the layout of the transcript capture table, so the English
    track choice and segment extraction apply to it unchanged.
    """
    pages = files_in(files, folder, prefix).select("path", parsed_page(TRANSCRIPT_PAGE).alias("p"))
    return pages.where(F.col("p").isNotNull() & F.col("p.segments").isNotNull()).select(
        F.xxhash64("path").alias("capture_id"), "p.video_id", iso_time(F.col("p.captured_at")).alias("captured_at"),
        "p.lang", "p.segments")


def read_landing_stream(spark: SparkSession, folder: str, pattern: str = "*.json") -> DataFrame:
    """New files directly in ``folder`` as a stream of (path, modified_at, content).

    Sub-folders are not searched. The query checkpoint records every path read,
    so a restarted query skips files it has seen, even if they were rewritten.
    """
    return (spark.readStream.format("text").option("wholetext", True)
            .option("maxFileAge", "36500d")
            .load(f"{folder.rstrip('/')}/{pattern}")
            .select(F.col("_metadata.file_path").alias("path"),
                    F.col("_metadata.file_modification_time").alias("modified_at"),
                    F.col("value").alias("content")))


#: Targets that this process has written, which it may therefore overwrite.
CONVERTED: set[str] = set()


def convert_to_parquet(spark: SparkSession, src: str, dst: str, fmt: str = "json",
                       pattern: str = "*.json") -> DataFrame:
    """Convert the files directly in ``src`` to Parquet at ``dst``, inferring the schema.

    Multi-line JSON documents (an array or an object per file) are read;
    unreadable files are skipped. A target that this process wrote before is
    overwritten, so running twice gives the same rows once. Any other existing folder
    is left alone, and the conversion fails. Returns the target read back.
    """
    reader = spark.read.format(fmt)
    if fmt == "json":
        reader = reader.option("multiLine", True).option("mode", "DROPMALFORMED")
    df = reader.load(f"{src.rstrip('/')}/{pattern}")
    if "_corrupt_record" in df.columns:
        df = df.where(F.col("_corrupt_record").isNull()).drop("_corrupt_record")
    df.write.mode("overwrite" if dst in CONVERTED else "errorifexists").parquet(dst)
    CONVERTED.add(dst)
    return spark.read.parquet(dst)
