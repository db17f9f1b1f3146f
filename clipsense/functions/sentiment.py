"""Lexicon-based comment sentiment.

Rule, per comment:

1. Lower-case the text; tokens are maximal runs of letters, digits and
   apostrophes.
2. Each token that is a polarity term contributes its weight.
3. If the token just before it is an intensifier, the weight is multiplied by
   the intensifier's factor and clamped to [-1, 1].
4. If the token just before it, or just before that intensifier, is a negator,
   the contribution is multiplied by the negator's weight.
5. The score is the mean contribution rounded to 6 places, 0 when there is none.

Arithmetic is decimal, so a mean of 0.1, 0.2 and 0.3 is exactly 0.2 and a score
of exactly the threshold is neutral.

By default the lexicon is inlined as a literal map and scoring is a single
narrow projection. Callers with a very large lexicon ask for a join instead:
the tokens of distinct texts are exploded with their positions, joined to the
lexicon and regrouped per text. Both give the same scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = r"[\p{L}\p{N}']+"
# Separators between tokens: maximal runs of the complement class. Splitting on
# them and dropping empty pieces gives exactly the maximal token runs, and is
# much cheaper than extracting every match.
TOKEN_SEPARATOR = r"[^\p{L}\p{N}']+"
WEIGHT = "decimal(12,6)"
CONTRIB = "decimal(20,10)"
TOTAL = "decimal(30,10)"
SCORE = "decimal(20,6)"
DEFAULT_THRESHOLD = 0.2


def sentiment_tokens(text: Column) -> Column:
    """Lower-cased maximal runs of letters, digits and apostrophes.

    Splitting can leave an empty piece at either end. It is kept: it matches no
    lexicon entry and, as a neighbour, acts like the start of the text, so
    scores are unchanged and one pass over the array is saved.
    """
    return F.coalesce(F.split(F.lower(text), TOKEN_SEPARATOR), F.array().cast("array<string>"))


def lexicon_map(rows) -> Column:
    """Literal map term -> struct(kind, weight) from lexicon rows.

    Terms are matched lower-cased; if two terms differ only in case, the one
    that sorts last wins, so the map is the same on every run.
    """
    entries = {}
    for r in sorted(rows, key=lambda r: (r["term"], r["kind"], r["weight"])):
        entries[r["term"].lower()] = (r["kind"], float(r["weight"]))
    pairs = []
    for term, (kind, weight) in sorted(entries.items()):
        pairs += [F.lit(term),
                  F.struct(F.lit(kind).alias("kind"), F.lit(repr(weight)).cast(WEIGHT).alias("weight"))]
    if not pairs:
        return F.create_map().cast("map<string,struct<kind:string,weight:decimal(12,6)>>")
    return F.create_map(*pairs)


def _clamp(v: Column) -> Column:
    return F.greatest(F.lit(-1).cast(CONTRIB), F.least(F.lit(1).cast(CONTRIB), v.cast(CONTRIB)))


def score_lexed(lexed: Column) -> Column:
    """Decimal score from per-token lexicon entries (null where no entry).

    One left-to-right fold whose state carries the running total, the number of
    contributions and the two previous entries, so each token is visited once.
    """
    def state(total, count, k1, w1, k2, w2) -> Column:
        return F.struct(total.cast(TOTAL).alias("total"), count.cast("int").alias("count"),
                        k1.cast("string").alias("k1"), w1.cast(WEIGHT).alias("w1"),
                        k2.cast("string").alias("k2"), w2.cast(WEIGHT).alias("w2"))

    def step(acc: Column, x: Column) -> Column:
        intensified = F.coalesce(acc["k1"] == "intensifier", F.lit(False))
        weight = F.when(intensified, _clamp(x["weight"] * acc["w1"])).otherwise(x["weight"].cast(CONTRIB))
        negator = (F.when(acc["k1"] == "negator", acc["w1"])
                   .when(intensified & (acc["k2"] == "negator"), acc["w2"]))
        signed = F.when(negator.isNotNull(), (weight * negator).cast(CONTRIB)).otherwise(weight)
        polar = F.coalesce(x["kind"] == "polarity", F.lit(False))
        return state(F.when(polar, acc["total"] + signed).otherwise(acc["total"]),
                     F.when(polar, acc["count"] + 1).otherwise(acc["count"]),
                     x["kind"], x["weight"], acc["k1"], acc["w1"])

    def finish(acc: Column) -> Column:
        mean = F.round(acc["total"] / acc["count"], 6).cast(SCORE)
        return F.when(acc["count"] > 0, mean).otherwise(F.lit(0).cast(SCORE))

    start = state(F.lit(0), F.lit(0), F.lit(None), F.lit(None), F.lit(None), F.lit(None))
    return F.aggregate(lexed, start, step, finish)


def score_text(text: Column, lexmap: Column, terms: list[str] | None = None) -> Column:
    """Decimal score of a text.

    A map is searched entry by entry. ``terms``, all its keys, spare tokens outside
    the lexicon that search, as Spark looks them up in a hash set.
    """
    def entry(token: Column) -> Column:
        found = F.try_element_at(lexmap, token)
        return found if terms is None else F.when(token.isin(terms), found)

    return score_lexed(F.transform(sentiment_tokens(text), entry))


def flag_columns(score_dec: Column, threshold: float = DEFAULT_THRESHOLD) -> dict[str, Column]:
    """is_positive, is_negative and sentiment_class from a decimal score."""
    t = F.lit(repr(float(threshold))).cast(SCORE)
    pos = score_dec > t
    neg = score_dec < -t
    return {
        "score": score_dec.cast("double"),
        "is_positive": F.when(pos, 1).otherwise(0),
        "is_negative": F.when(neg, 1).otherwise(0),
        "sentiment_class": F.when(pos, "positive").when(neg, "negative").otherwise("neutral"),
    }


def _score_by_join(df: DataFrame, lexicon: DataFrame, text: str) -> DataFrame:
    """Scores through a join with the lexicon, for each distinct text once."""
    texts = df.select(F.col(text).alias("_text")).where(F.col(text).isNotNull()).distinct()
    toks = texts.select("_text", F.posexplode(sentiment_tokens(F.col("_text"))).alias("_pos", "_tok"))
    entry = F.struct(F.col("kind"), F.col("weight").cast(WEIGHT).alias("weight"))
    lex = lexicon.groupBy(F.lower("term").alias("_tok")).agg(
        F.max_by(entry, F.struct("term", "kind", "weight")).alias("_entry"))
    hits = (toks.join(lex, "_tok").groupBy("_text")
            .agg(F.map_from_entries(F.collect_list(F.struct("_pos", "_entry"))).alias("_hits")))
    positions = F.sequence(F.lit(0), F.size(sentiment_tokens(F.col("_text"))) - 1)
    scores = hits.select("_text", score_lexed(F.transform(positions, lambda i: F.try_element_at("_hits", i))).alias("_score"))
    return (df.join(scores, F.col(text) == F.col("_text"), "left").drop("_text")
            .withColumn("_score", F.coalesce("_score", F.lit(0).cast(SCORE))))


def add_sentiment(df: DataFrame, lexicon: DataFrame, text: str = "text",
                  threshold: float = DEFAULT_THRESHOLD, inline: bool = True) -> DataFrame:
    """Append score, is_positive, is_negative and sentiment_class columns.

    ``inline`` chooses the plan, not the result: true for lexicons written by
    people, false for one too large to carry in every task.
    """
    if inline:
        entries = lexicon.select("term", "kind", "weight").collect()
        terms = sorted({r["term"].lower() for r in entries})
        scored = df.withColumn("_score", score_text(F.col(text), lexicon_map(entries), terms))
    else:
        scored = _score_by_join(df, lexicon, text)
    flags = flag_columns(F.col("_score"), threshold)
    return scored.select("*", *[c.alias(n) for n, c in flags.items()]).drop("_score")
