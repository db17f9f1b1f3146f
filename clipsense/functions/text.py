"""Text cleaning and tokenizing as built-in Spark expressions.

Everything here stays inside the JVM (regular expressions and higher-order
array functions); no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.split() sees it: Unicode separators plus the
# ASCII and C1 control characters it treats as blanks. Java's \s is ASCII-only.
WHITESPACE = r"[\p{Z}\x09-\x0D\x1C-\x1F\x85]+"
# Characters kept by cleaning: letters, digits, underscore and white space.
NOT_WORD_OR_SPACE = r"[^\p{L}\p{N}_\p{Z}\x09-\x0D\x1C-\x1F\x85]"
# Word tokens for phrases and word clouds: runs of two or more letters,
# digits or underscores.
WORD = r"[\p{L}\p{N}_]{2,}"
WORD_SEPARATOR = r"[^\p{L}\p{N}_]+"
# Anything outside 7-bit ASCII.
NON_ASCII = r"[^\x00-\x7F]"

def empty_strings() -> Column:
    return F.array().cast("array<string>")


def whitespace_tokens(text: Column) -> Column:
    """Split on runs of white space and drop empty tokens (null stays null)."""
    return F.filter(F.split(text, WHITESPACE), lambda t: t != "")


def clean_text(text: Column, max_tokens: int) -> Column:
    """Strip punctuation and symbols, keep the first ``max_tokens`` tokens.

    Case is kept and tokens are re-joined with single spaces. Null stays null;
    text with no tokens gives the empty string.
    """
    words = F.regexp_replace(F.regexp_replace(text, NOT_WORD_OR_SPACE, ""), WHITESPACE, " ")
    return F.substring_index(F.trim(words), " ", max_tokens)


def ascii_or_placeholder(text: Column, placeholder: str = "N/A") -> Column:
    """Replace empty, null or non-ASCII text by a placeholder."""
    bad = text.isNull() | (text == "") | text.rlike(NON_ASCII)
    return F.when(bad, F.lit(placeholder)).otherwise(text)


def word_tokens(text: Column, stop_words: list[str] | None = None) -> Column:
    """Lower-cased word tokens in text order, without stop words.

    Null or empty text gives an empty list.
    """
    # Maximal runs are the pieces between separator runs; runs shorter than
    # two characters (and empty pieces) are dropped. Lower-casing would turn a
    # dotted capital I into a letter and a mark, which cuts the word.
    pieces = F.split(F.lower(F.translate(text, "İ", "i")), WORD_SEPARATOR)
    if stop_words:
        tokens = F.filter(pieces, lambda t: (F.length(t) >= 2) & ~t.isin(stop_words))
    else:
        tokens = F.filter(pieces, lambda t: F.length(t) >= 2)
    return F.coalesce(tokens, empty_strings())


def ngrams(tokens: Column, n: int) -> Column:
    """All runs of ``n`` consecutive tokens, joined by one space, in order.

    A list shorter than ``n`` gives an empty list (``sequence`` would count
    down otherwise). ``tokens`` is bound to a variable first: named inside the
    inner function, it would be computed again for every run.
    """
    def runs(words: Column) -> Column:
        grams = F.transform(F.sequence(F.lit(0), F.size(words) - n), lambda i: F.array_join(F.slice(words, i + 1, n), " "))
        return F.when(F.size(words) >= n, grams).otherwise(empty_strings())

    return F.transform(F.array(tokens), runs)[0]
