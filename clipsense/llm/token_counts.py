"""Token counts under a unigram vocabulary, worked out along a trie of words."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from math import log
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipsense.llm.texts import WordTable, each_text

#: Marks the start of a word in SentencePiece vocabularies.
WORD_START = "▁"
#: Stands for letters that no piece ends with.
NO_PIECE = object()


def log_probabilities(scores: dict[str, float]) -> dict[str, float]:
    """Scores of a vocabulary's pieces as log probabilities.

    Whole numbers are ranks, as merge-based vocabularies have them: a piece's
    probability then falls with its rank, as word frequencies do. Other scores
    are log probabilities already.
    """
    if not all(float(score).is_integer() for score in scores.values()):
        return scores
    total = log(sum(1 / (10 - score) for score in scores.values()) or 1)
    return {piece: -log(10 - score) - total for piece, score in scores.items()}


def unigram_scores(vocabulary: str) -> dict[str, float]:
    """Log probabilities of the pieces of a SentencePiece model."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=vocabulary)
    return log_probabilities({model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
                              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))})


class Endings(NamedTuple):
    """Every ending of a piece with its score if it is a piece itself, and the score of a single byte."""

    scores: dict[str, float | None]
    byte: float


def piece_endings(scores: dict[str, float]) -> Endings:
    endings = dict.fromkeys(piece[at:] for piece in scores for at in range(len(piece)))
    return Endings(endings | scores, min(scores.values(), default=0.0) - 1)


def terminal_counts(words: list[str], pieces: Endings) -> list[int]:
    """Tokens of each word's most probable segmentation into pieces.

    ``words`` are distinct and sorted, which is the order in which a walk through
    their trie meets them. The walk keeps the best score and token count for
    each node on the current path, so a prefix shared by many words is worked
    out once. A character in no piece costs its UTF-8 bytes as tokens, each less
    probable than any piece. Of equally probable segmentations the one with
    fewer tokens counts.
    """
    scores, byte = pieces
    path, best, count, found = "", [0.0], [0], []
    for word in words:
        shared = len(commonprefix((path, word)))
        del best[shared + 1:], count[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            size = len(word[end - 1].encode("utf-8", "replace"))
            top, tokens = best[end - 1] + size * byte, count[end - 1] + size
            for start in range(end - 1, -1, -1):
                score = scores.get(word[start:end], NO_PIECE)
                if score is NO_PIECE:  # no piece ends like this, so no longer one does
                    break
                if score is not None and (better := best[start] + score) >= top and (better > top or count[start] + 1 < tokens):
                    top, tokens = better, count[start] + 1
            best.append(top)
            count.append(tokens)
        path = word
        found.append(count[-1])
    return found


def together(texts: Iterator[list[bytes]], words: int = 300_000) -> Iterator[list[list[bytes]]]:
    """Texts in groups of about so many words, so that their new words go into one trie."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= words:
            yield group
            group, size = [], 0
    yield group


def counted(texts: list[list[bytes]], table: WordTable) -> list[tuple[int, int]]:
    """Words and tokens of each text."""
    tokens = iter(table([word for text in texts for word in text]))
    return [(len(text), sum(islice(tokens, len(text)))) for text in texts]


def token_count(text: Column, vocabulary: str) -> Column:
    """Words and tokens of whole texts; null counts as empty."""
    @F.arrow_udf("n_words long, n_tokens long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = piece_endings(unigram_scores(vocabulary))

        def tokens(words: list[bytes]) -> list[int]:
            marked = [WORD_START + w.decode("utf-8", "replace") for w in words]
            distinct = sorted(set(marked))
            known = dict(zip(distinct, terminal_counts(distinct, pieces)))
            return [known[w] for w in marked]

        table = WordTable(tokens)
        for texts in batches:
            rows = [row for words in together(map(bytes.split, each_text(texts))) for row in counted(words, table)]
            yield pa.StructArray.from_arrays([pa.array(c) for c in np.array(rows, np.int64).reshape(-1, 2).T],
                                             ["n_words", "n_tokens"])

    return count(text)


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Count the tokens of every document.

    Reads ``doc_id`` and ``text``. Returns ``doc_id``, ``n_words`` (between ASCII
    white space) and ``n_tokens`` for each input row; a null or empty text has
    none. ``vocabulary`` is the path of a SentencePiece model.
    """
    return docs.select("doc_id", token_count(F.col("text"), vocabulary).alias("counts")).select("doc_id", "counts.*")
