"""Shared fixtures: one local Spark session, input folders, DuckDB comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import time

import duckdb
import pytest

from clipsense.session import build_session


def data_dir(name: str) -> str:
    """A folder of input tables under TEST_DATA_DIR (sf0.001, sf0.01, odd, ...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    # Collected timestamps are rendered in the process time zone; keep it UTC.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = build_session("local[4]", shuffle_partitions=4)
    yield session
    session.stop()


TABLES = ["comment_captures", "comment_ratings", "comment_replies", "video_captures", "transcript_captures",
          "feed_messages", "landing_files", "lexicon_terms", "watch_terms", "stop_words"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def norm(v):
    """A value in a form comparable across Spark and DuckDB results."""
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _coarse(v):
    """Sort key: floats rounded coarsely so near-equal values sort together."""
    if isinstance(v, float):
        return ("f", round(v, 3))
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def rows_of(records) -> list:
    return sorted((tuple(norm(x) for x in r) for r in records), key=lambda r: repr(_coarse(r)))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, int):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_equal_rows(got: list, want: list):
    """Compare the results of ``rows_of``, floats within rounding."""
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    if len(got) != len(want) or bad:
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; first differences {bad[:3]}")


def assert_same_rows(df, con, sql: str):
    assert_equal_rows(rows_of(df.collect()), rows_of(con.execute(f"SELECT {', '.join(df.columns)} FROM ({sql})").fetchall()))
