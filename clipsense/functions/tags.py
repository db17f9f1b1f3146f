"""Watch-list tagging of comment text.

Two modes:

* token mode: the lower-cased text is split on white space and every token
  exactly equal to a lower-cased watch term is kept, in text order and with
  repeats. Punctuation glued to a word defeats the match and multi-word terms
  never match.
* phrase mode: terms match as whole words on word boundaries, consecutive words
  separated by any white space, so ``budget!`` and ``city  council`` match.

Tags are ``#`` plus the term; ``tag_key`` joins them with ``|`` or is ``N/A``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipsense.functions.lookup import word_list
from clipsense.functions.text import empty_strings, WHITESPACE, whitespace_tokens

NO_TAGS = "N/A"


def watch_terms_list(watch_terms: DataFrame) -> list[str]:
    return word_list(watch_terms, "term", lower=True)


def token_tags(text: Column, terms: list[str]) -> Column:
    """Tags in token mode (an empty list for null text)."""
    kept = F.filter(whitespace_tokens(F.lower(text)), lambda t: t.isin(terms))
    return F.coalesce(F.transform(kept, lambda t: F.concat(F.lit("#"), t)), empty_strings())


def phrase_pattern(terms: list[str]) -> str:
    """One regular expression matching any term on word boundaries.

    Longer terms come first, so at one position the longest term wins; matches
    are then taken left to right without overlap.
    """
    words = [t.split() for t in terms if t.strip()]
    words.sort(key=lambda w: (-len(" ".join(w)), " ".join(w)))
    alts = [WHITESPACE.join(r"\Q" + w.replace("\\E", "\\E\\\\E\\Q") + r"\E" for w in ws) for ws in words]
    return r"(?<![\p{L}\p{N}])(?:" + "|".join(alts) + r")(?![\p{L}\p{N}])"


def phrase_tags(text: Column, terms: list[str]) -> Column:
    """Tags in phrase mode (an empty list for null text or no terms)."""
    if not terms:
        return empty_strings()
    found = F.regexp_extract_all(F.lower(text), F.lit(phrase_pattern(terms)), 0)
    tags = F.transform(found, lambda m: F.concat(F.lit("#"), F.regexp_replace(m, WHITESPACE, " ")))
    return F.coalesce(tags, empty_strings())


def tag_key(tags: Column) -> Column:
    return F.when(F.size(tags) > 0, F.array_join(tags, "|")).otherwise(F.lit(NO_TAGS))


def add_tags(df: DataFrame, watch_terms: DataFrame, text: str = "text", mode: str = "token") -> DataFrame:
    """Append ``tags`` and ``tag_key`` columns."""
    terms = watch_terms_list(watch_terms)
    if mode == "token":
        tags = token_tags(F.col(text), terms)
    elif mode == "phrase":
        tags = phrase_tags(F.col(text), terms)
    else:
        raise ValueError(f"unknown tag mode {mode!r}")
    return df.withColumn("tags", tags).withColumn("tag_key", tag_key(F.col("tags")))


def split_tag_key(key: Column) -> Column:
    """Distinct tags of a ``|``-joined tag key (empty for ``N/A``)."""
    return F.when(key == NO_TAGS, empty_strings()).otherwise(F.array_distinct(F.split(key, re.escape("|"))))
