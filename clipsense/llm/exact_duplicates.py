"""Exact de-duplication of a new batch against a stored snapshot of documents."""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipsense.llm.fuse_filter import FuseFilter, build_filter
from clipsense.llm.lineage import saved
from clipsense.operators.reports import apart

#: Distinct texts that share one filter; a filter then takes about 150 kB.
FILTER_KEYS = 1 << 17
GROUP = "text_sha256 string, keep_id long, group_size long"


def spaced(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty.

    Single spaces, which are most of the runs, already have their final form and
    aren't matched.
    """
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def text_digests(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.sha2(spaced(F.col("text")), 256).alias("text_sha256"))


def text_groups(digests: DataFrame) -> DataFrame:
    """The documents of each text: smallest id and number. Copies are counted before the shuffle."""
    return digests.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))


def in_buckets(groups: DataFrame, buckets: int) -> DataFrame:
    """Groups with the bucket of their text and its key in that bucket's filter."""
    return groups.select("*", F.pmod(F.xxhash64("text_sha256"), F.lit(buckets)).alias("bucket"),
                         F.xxhash64(F.lit(1), "text_sha256").alias("key"))


def snapshot_filters(groups: DataFrame, buckets: int) -> DataFrame:
    """One filter for each bucket of a snapshot's texts. A snapshot never changes, so neither do they."""
    def build(rows: pa.Table) -> pa.Table:
        made = build_filter(rows.column("key").to_numpy())
        return pa.table({"bucket": rows.column("bucket")[:1], "seed": [made.seed], "segment": [made.segment],
                         "slots": pa.array([made.slots.tobytes()], pa.binary())})

    return (in_buckets(groups, buckets).select("bucket", "key").groupBy("bucket")
            .applyInArrow(build, "bucket long, seed long, segment long, slots binary"))


def screened(groups: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The groups of a batch whose text the snapshot may hold: all that it does hold, and few others."""
    def screen(rows: pa.Table, found: pa.Table) -> pa.Table:
        rows = rows.drop_columns(["bucket"])
        if not rows.num_rows or not found.num_rows:
            return rows.slice(0, 0).drop_columns(["key"])
        one = found.to_pylist()[0]
        known = FuseFilter(one["seed"], one["segment"], np.frombuffer(one["slots"], np.uint8))
        return rows.filter(pa.array(known.may_hold(rows.column("key").to_numpy()))).drop_columns(["key"])

    return (in_buckets(groups, buckets).groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInArrow(screen, GROUP))


def with_text(groups: DataFrame, docs: DataFrame) -> DataFrame:
    """Each text's digest beside its bytes, read from the document that the group keeps."""
    texts = docs.select("doc_id", "text")
    return (groups.join(texts, F.col("keep_id").eqNullSafe(F.col("doc_id"))).select("text_sha256", spaced(F.col("text")).alias("text"))
            .where(F.sha2("text", 256) == F.col("text_sha256")).dropDuplicates(["text_sha256"]))


def deduplicate(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Find equal texts in a stored snapshot and a batch that arrives after it.

    Both read ``doc_id`` (long) and ``text``. Texts are equal when they are
    identical after each run of ASCII white space became one space; null counts as
    empty. Returns one row for each row of either: ``doc_id``, ``keep_id`` (smallest
    id with that text), ``group_size``, ``kept`` and ``text_sha256``. Rows repeated
    with their id are kept or dropped together; a null id is kept only where the
    text has no other. Two empty tables give an empty result.

    The snapshot's filters screen the batch's texts without reading the snapshot.
    Only texts that pass are looked up among the snapshot's digests, and those
    found are compared byte by byte. Copies inside the batch are grouped on their
    own. Digests and counts of copies travel between tasks; texts do so only for
    the comparison, one for each text and side.
    """
    old, new = saved(text_digests(stored)), saved(text_digests(batch))
    old_groups, new_groups = saved(text_groups(old)), saved(text_groups(new))
    buckets = ceil(max(1, old_groups.count(), new_groups.count()) / FILTER_KEYS)
    passed = screened(new_groups, snapshot_filters(old_groups, buckets), buckets)
    pairs = saved(passed.join(old_groups.select("text_sha256", F.col("keep_id").alias("old_id"), F.col("group_size").alias("old_size")),
                              "text_sha256"))
    equal = (with_text(pairs.select("text_sha256", F.col("old_id").alias("keep_id")), stored)
             .join(with_text(pairs.select("text_sha256", "keep_id"), batch), ["text_sha256", "text"]))
    merged = saved(pairs.join(equal, "text_sha256", "left_semi")
                   .select("text_sha256", F.least("keep_id", "old_id").alias("least_id"),
                           (F.col("group_size") + F.col("old_size")).alias("all_copies")))

    def named(digests: DataFrame, groups: DataFrame) -> DataFrame:
        whole = groups.join(merged, "text_sha256", "left").select(
            "text_sha256", F.coalesce("least_id", "keep_id").alias("keep_id"), F.coalesce("all_copies", "group_size").alias("group_size"))
        return digests.join(apart(whole), "text_sha256").select(
            "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")

    return named(old, old_groups).unionByName(named(new, new_groups))
