"""Word lists (lexicon, watch list, stop words) as values for expressions.

These lists are written by people and fit in memory, so they are inlined as
literals, which keeps scoring and tagging narrow projections without a shuffle.
Nothing depends on how many words a list has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def word_list(df: DataFrame, column: str, lower: bool = True) -> list[str]:
    """Distinct non-null values of one column, optionally lower-cased, sorted."""
    value = F.lower(column) if lower else F.col(column)
    return sorted(r[0] for r in df.select(value).where(value.isNotNull()).distinct().collect())
