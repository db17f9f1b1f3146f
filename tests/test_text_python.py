"""Text rules against plain-Python versions (str.split, str.lower, Unicode regexes)."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from clipsense.functions.text import ngrams, word_tokens
from clipsense.plans import comments, transcripts
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


def _comments(root):
    return pd.read_parquet(f"{root}/comment_captures.parquet")[["seq", "text"]]


def _terms(root):
    return sorted({t.lower() for t in pd.read_parquet(f"{root}/watch_terms.parquet")["term"]})


def py_token_tags(text, terms):
    if text is None:
        return []
    return ["#" + t for t in text.lower().split() if t in terms]


def py_phrase_tags(text, terms):
    if text is None:
        return []
    alts = sorted((t.split() for t in terms), key=lambda w: (-len(" ".join(w)), " ".join(w)))
    pattern = r"(?<![^\W_])(?:" + "|".join(r"\s+".join(re.escape(w) for w in ws) for ws in alts) + r")(?![^\W_])"
    return ["#" + " ".join(m.split()) for m in re.findall(pattern, text.lower())]


def py_clean(text, limit=1000):
    if text is None:
        return None
    return " ".join(re.sub(r"[^\w\s]", "", text).split()[:limit])


def py_score(text, lexicon):
    if not text:
        return Decimal(0)
    tokens = re.findall(r"(?:[^\W_]|')+", text.lower())
    out = []
    for i, tok in enumerate(tokens):
        kind, w = lexicon.get(tok, (None, None))
        if kind != "polarity":
            continue
        p1 = lexicon.get(tokens[i - 1]) if i >= 1 else None
        p2 = lexicon.get(tokens[i - 2]) if i >= 2 else None
        if p1 and p1[0] == "intensifier":
            w = max(Decimal(-1), min(Decimal(1), w * p1[1]))
        if p1 and p1[0] == "negator":
            w = w * p1[1]
        elif p1 and p1[0] == "intensifier" and p2 and p2[0] == "negator":
            w = w * p2[1]
        out.append(w)
    if not out:
        return Decimal(0)
    return (sum(out) / len(out)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)


@pytest.mark.parametrize("folder", FOLDERS)
def test_token_tags_match_python(spark, folder):
    root = data_dir(folder)
    terms = _terms(root)
    want = {r.seq: py_token_tags(r.text, terms) for r in _comments(root).itertuples()}
    got = {r.seq: list(r.tags) for r in comments.watchlist_tags(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_phrase_tags_match_python(spark, folder):
    root = data_dir(folder)
    terms = _terms(root)
    want = {r.seq: py_phrase_tags(r.text, terms) for r in _comments(root).itertuples()}
    got = {r.seq: list(r.tags) for r in comments.watchlist_phrase_tags(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_clean_text_matches_python(spark, folder):
    root = data_dir(folder)
    want = {r.seq: py_clean(r.text) for r in _comments(root).itertuples()}
    got = {r.seq: r.clean_text for r in comments.clean_comment_text(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_scores_match_python(spark, folder):
    root = data_dir(folder)
    lex = {r.term.lower(): (r.kind, Decimal(repr(r.weight)))
           for r in pd.read_parquet(f"{root}/lexicon_terms.parquet").itertuples()}
    want = {r.seq: float(py_score(r.text, lex)) for r in _comments(root).itertuples()}
    got = {r.seq: r.score for r in comments.comment_sentiment(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_transcript_tokens_match_python(spark, folder):
    root = data_dir(folder)
    stops = set(pd.read_parquet(f"{root}/stop_words.parquet")["word"].str.lower())
    segs = transcripts.extract_transcript_segments(spark, root).collect()
    want = {(s.video_id, s.seg_index): [t for t in re.findall(r"[^\W]{2,}", (s.text or "").lower()) if t not in stops]
            for s in segs}
    got = {(r.video_id, r.seg_index): list(r.tokens) for r in transcripts.transcript_tokens(spark, root).collect()}
    assert got == want


def test_words_with_a_dotted_capital_i_stay_whole(spark):
    row = spark.range(1).select(word_tokens(F.lit("İstanbul, DİL_1 x ŞI"), ["dil"]).alias("words")).first()
    assert row.words == ["istanbul", "dil_1", "şi"]


def test_tokens_are_computed_once_for_all_runs(spark):
    rows = spark.range(1).select(F.concat(F.lit("one two three "), F.col("id").cast("string"), F.lit("0")).alias("text"))
    found = rows.select(ngrams(word_tokens(F.col("text")), 2).alias("pairs"))
    assert found.first().pairs == ["one two", "two three", "three 00"]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
