"""Cutting long plans at results that every executor can read again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clipsense.session import shared_dir


def saved(frame: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the cluster's shared checkpoint folder.

    Later steps read the files, so a lost executor costs a re-read and not the
    work that led to them.
    """
    shared_dir(frame.sparkSession)
    return frame.checkpoint()
