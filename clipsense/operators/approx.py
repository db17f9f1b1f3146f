"""Bounded-memory aggregates: distinct counts, percentiles, frequent items."""

from __future__ import annotations

import sys

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark import cloudpickle

# HyperLogLog register count exponent: 2^14 registers, about 0.8% relative
# standard error. Small sets stay in the sketch's exact coupon-list mode.
HLL_LG_K = 14
# Rank accuracy of percentile sketches: rank error at most n / 10000.
PERCENTILE_ACCURACY = 10000

# Task code of this module is shipped with each job, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def distinct_commenters(comments: DataFrame) -> DataFrame:
    """Estimated distinct authors per video and UTC day of publishing."""
    rows = comments.where(F.col("author").isNotNull() & F.col("published_at").isNotNull())
    return (rows.groupBy("video_id", F.to_date("published_at").alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("author", HLL_LG_K)).alias("distinct_authors")))


def like_percentiles(comments: DataFrame) -> DataFrame:
    """Exact count and approximate median and 90th percentile of likes per video."""
    rows = comments.where(F.col("like_count").isNotNull())
    pct = F.percentile_approx("like_count", [0.5, 0.9], PERCENTILE_ACCURACY)
    return (rows.groupBy("video_id").agg(F.count("*").alias("n"), pct.alias("_p"))
            .select("video_id", "n", F.col("_p")[0].cast("int").alias("p50"),
                    F.col("_p")[1].cast("int").alias("p90")))


def _misra_gries(column: str, capacity: int):
    """Per-partition frequent-item summary (mergeable Misra-Gries).

    Batches are counted, merged into at most ``capacity`` counters by
    subtracting the (capacity+1)-th largest count, and emitted with the number
    of items seen. Each count undercounts by at most n / (capacity + 1).
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            items = batch[column].dropna()
            seen += int(batch.shape[0])
            summary = summary.add(items.value_counts(), fill_value=0).astype("int64")
            if len(summary) > capacity:
                cut = summary.nlargest(capacity + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        out = pd.DataFrame({"item": summary.index.astype(str), "count": summary.values.astype("int64")})
        out["seen"] = 0
        yield out
        yield pd.DataFrame({"item": [None], "count": [0], "seen": [seen]})
    return run


def frequent_items(df: DataFrame, column: str, support: float, error: float) -> DataFrame:
    """Items whose count is at least ``support * M`` (M = rows), one pass.

    Every item with true count >= support*M is reported; none below
    (support-error)*M; ``est_count`` is within error*M below the true count.
    Memory per task is bounded by 1/error counters.
    """
    capacity = int(1 / error)
    summaries = df.select(column).mapInPandas(_misra_gries(column, capacity),
                                              "item string, count long, seen long")
    total = summaries.select(F.sum("seen")).scalar()
    merged = (summaries.where(F.col("item").isNotNull())
              .groupBy("item").agg(F.sum("count").alias("est_count")))
    return merged.where(F.col("est_count") >= (support - error) * total) \
                 .select(F.col("item").alias(column), "est_count")
