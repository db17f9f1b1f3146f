"""Transcript tokens, n-grams, phrase counts, tf-idf and comment word clouds.

Tokens and n-grams are array expressions evaluated per row; counting is a
``groupBy`` with map-side partial counts; ranking keeps the top k per video
with a partial limit before the shuffle. Nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipsense.functions.text import ngrams, word_tokens
from clipsense.operators.ranking import top_k


def tokenize_segments(segments: DataFrame, stop_words: list[str]) -> DataFrame:
    """One row per segment: lower-cased word tokens without stop words."""
    return segments.select("video_id", "seg_index", word_tokens(F.col("text"), stop_words).alias("tokens"))


def segment_ngrams(tokens: DataFrame, sizes: tuple[int, ...] = (2, 3)) -> DataFrame:
    """Every n-gram of every segment, formed after stop-word removal.

    ``pos`` is the 0-based start in the token list; n-grams never span two
    segments because each segment is its own row.
    """
    def tagged(n: int):
        return lambda g, i: F.struct(F.lit(n).alias("n"), i.alias("pos"), g.alias("ngram"))

    parts = [F.transform(ngrams(F.col("tokens"), n), tagged(n)) for n in sizes]
    return (tokens.select("video_id", "seg_index", F.explode(F.concat(*parts)).alias("g"))
            .select("video_id", "seg_index", "g.n", "g.pos", "g.ngram"))


def ngram_counts(grams: DataFrame) -> DataFrame:
    """Occurrences of each n-gram per video, repeats included."""
    return grams.groupBy("video_id", "ngram").agg(F.count("*").alias("frequency"))


def top_ngrams(counts: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent n-grams per video (ties: n-gram descending)."""
    ranked = top_k(counts, ["video_id"], [F.desc("frequency"), F.desc("ngram")], k)
    return ranked.select("video_id", F.col("rank").cast("int"), "ngram", "frequency")


def tfidf_terms(tokens: DataFrame, k: int = 10) -> DataFrame:
    """Each video's k most distinctive words by smoothed tf-idf.

    score = tf * (ln((1 + N) / (1 + df)) + 1), N = videos with any token.
    N is a scalar subquery, evaluated once and broadcast as a value.
    """
    tf = (tokens.select("video_id", F.explode("tokens").alias("term"))
          .groupBy("video_id", "term").agg(F.count("*").alias("tf")))
    df_ = tf.groupBy("term").agg(F.count("*").alias("df"))
    n_docs = tf.select(F.count_distinct("video_id")).scalar()
    scored = tf.join(df_, "term").withColumn(
        "score", F.col("tf") * (F.ln((n_docs + 1) / (F.col("df") + 1)) + 1))
    ranked = top_k(scored, ["video_id"], [F.desc("score"), F.asc("term")], k)
    return ranked.select("video_id", F.col("rank").cast("int"), "term", "tf", "df", "score")


def word_cloud(comments: DataFrame, stop_words: list[str], k: int = 20) -> DataFrame:
    """The k most frequent words of each video's comments."""
    counts = (comments.select("video_id", F.explode(word_tokens(F.col("text"), stop_words)).alias("words"))
              .groupBy("video_id", "words").agg(F.count("*").alias("frequency")))
    ranked = top_k(counts, ["video_id"], [F.desc("frequency"), F.asc("words")], k)
    return ranked.select("video_id", F.col("rank").cast("int"), "words", "frequency")
