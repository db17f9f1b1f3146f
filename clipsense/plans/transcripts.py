"""Transcript queries: current tracks, tokens, n-grams, top phrases, tf-idf."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clipsense.operators import captures as cap
from clipsense.operators import phrases as ph
from clipsense.operators.approx import frequent_items
from clipsense.plans.inputs import Inputs
from clipsense.session import scratch_path
from clipsense.sources.sinks import write_parquet


def latest_transcript_capture(spark: SparkSession, root: str) -> DataFrame:
    """Newest capture per video and language with its size."""
    return cap.latest_transcript_capture(Inputs(spark, root).table("transcript_captures"))


def extract_transcript_segments(spark: SparkSession, root: str) -> DataFrame:
    """Segments of each video's current English track."""
    return cap.extract_segments(Inputs(spark, root).table("transcript_captures"))


def _tokens(inp: Inputs) -> DataFrame:
    return ph.tokenize_segments(cap.extract_segments(inp.table("transcript_captures")), inp.stop_words())


def transcript_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased tokens without stop words per caption segment."""
    return _tokens(Inputs(spark, root))


def segment_ngrams(spark: SparkSession, root: str) -> DataFrame:
    """Bigrams and trigrams of each caption segment."""
    return ph.segment_ngrams(_tokens(Inputs(spark, root)))


def transcript_ngram_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each bigram and trigram per video."""
    return ph.ngram_counts(ph.segment_ngrams(_tokens(Inputs(spark, root))))


def top_phrases(inp: Inputs, k: int = 10) -> DataFrame:
    return ph.top_ngrams(ph.ngram_counts(ph.segment_ngrams(_tokens(inp))), k)


def top_transcript_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Each video's ten most frequent transcript phrases.

    Segments are archived first and read back from the archive; the phrases are
    appended to a phrase table, which is what the result reads.
    """
    inp = Inputs(spark, root)
    archive, phrases = scratch_path(spark, "segment-archive"), scratch_path(spark, "top-phrases")
    write_parquet(cap.extract_segments(inp.table("transcript_captures")), archive)
    tokens = ph.tokenize_segments(spark.read.parquet(archive), inp.stop_words())
    write_parquet(ph.top_ngrams(ph.ngram_counts(ph.segment_ngrams(tokens))), phrases)
    return spark.read.parquet(phrases)


def transcript_tfidf_terms(spark: SparkSession, root: str) -> DataFrame:
    """Each video's ten most distinctive transcript words by tf-idf."""
    return ph.tfidf_terms(_tokens(Inputs(spark, root)))


def approx_frequent_phrases(spark: SparkSession, root: str, support: float = 0.001,
                            error: float = 0.0001) -> DataFrame:
    """Phrases frequent across all transcripts, one bounded-memory pass."""
    grams = ph.segment_ngrams(_tokens(Inputs(spark, root)))
    return frequent_items(grams, "ngram", support, error)


def comment_word_cloud(spark: SparkSession, root: str) -> DataFrame:
    """Twenty most frequent words of each video's comments."""
    inp = Inputs(spark, root)
    return ph.word_cloud(inp.current(), inp.stop_words())
