"""Approximate operators against exact counts on the test tables."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from clipsense.plans import reports, transcripts
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_commenters_within_bounds(spark, folder):
    root = data_dir(folder)
    c = pd.read_parquet(f"{root}/comment_captures.parquet")
    c = c[c["author"].notna() & c["published_at"].notna()]
    c["day"] = pd.to_datetime(c["published_at"], utc=True).dt.date
    exact = c.groupby(["video_id", "day"])["author"].nunique().to_dict()
    got = {(r.video_id, r.day): r.distinct_authors for r in reports.approx_distinct_commenters(spark, root).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n <= 20:
            assert got[k] == n
        else:
            assert math.floor(n * 0.95) <= got[k] <= math.ceil(n * 1.05)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_like_percentiles_rank_tolerance(spark, folder):
    root = data_dir(folder)
    cur = {r.video_id: r for r in reports.approx_like_percentiles(spark, root).collect()}
    from clipsense.plans.comments import current_comments

    likes = pd.DataFrame([(r.video_id, r.like_count) for r in current_comments(spark, root).collect()
                          if r.like_count is not None], columns=["video_id", "likes"])
    for vid, g in likes.groupby("video_id"):
        vals = sorted(g["likes"])
        n = len(vals)
        assert cur[vid].n == n
        tol = max(1, math.floor(0.01 * n))
        for p, got in ((0.5, cur[vid].p50), (0.9, cur[vid].p90)):
            target = math.ceil(p * n)
            lo, hi = vals.index(got) + 1, n - vals[::-1].index(got)
            assert lo - tol <= target <= hi + tol


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_frequent_phrases_guarantees(spark, folder):
    root = data_dir(folder)
    grams = transcripts.segment_ngrams(spark, root).select("ngram").toPandas()
    m = len(grams)
    exact = grams["ngram"].value_counts().to_dict()
    got = {r.ngram: r.est_count for r in transcripts.approx_frequent_phrases(spark, root).collect()}
    s, e = 0.001, 0.0001
    for g, n in exact.items():
        if n >= s * m:
            assert g in got
    for g, est in got.items():
        assert exact[g] >= (s - e) * m
        assert exact[g] - e * m <= est <= exact[g]
