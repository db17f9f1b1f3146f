"""Quality rules: counts of words and repeats, and how well a public vocabulary fits a text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipsense.llm.lineage import saved
from clipsense.llm.texts import WordTable, each_text
from clipsense.llm.token_counts import WORD_START

SYMBOLS = b"#*$%&|<>"
SPACE = b" \t\n\r\x0b\x0c"
#: Bytes that continue a character, so that the others count code points.
CONTINUED = bytes(range(0x80, 0xC0))
BLOCK = 256
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MEASURES = ["chars_per_token", "byte_share", "token_entropy"]


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found more than once in the text."""
    if len(words) < 4:
        return 0
    number = {w: i for i, w in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    _, pairs = np.unique(ids[:-2] * len(number) + ids[1:-1], return_inverse=True)
    _, window, times = np.unique(pairs * len(number) + ids[2:], return_inverse=True, return_counts=True)
    again, hit = times[window] > 1, np.zeros(len(words), bool)
    for shift in range(3):
        hit[shift:len(again) + shift] |= again
    return int(hit.sum())


def base_counts(text: bytes, words: list[bytes]) -> list[int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return [len(words), len(text.translate(None, CONTINUED + SPACE)), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words)]


def block_entropy(tokens: np.ndarray) -> float:
    """Mean entropy of stretches of 256 tokens, as a share of the largest possible.

    Stretches of one length make long and short texts comparable. One token
    alone counts as fully varied.
    """
    block = np.arange(len(tokens)) // BLOCK
    code, times = np.unique(block << 32 | tokens, return_counts=True)
    sizes = np.bincount(block)
    entropy = np.log2(sizes) - np.bincount(code >> 32, times * np.log2(times)) / sizes
    return float(np.average(np.where(sizes > 1, entropy / np.log2(np.maximum(sizes, 2)), 1.0), weights=sizes))


def encoded(words: list[bytes], pieces, starts: np.ndarray) -> list[bytes]:
    """The token numbers of each word, four bytes each.

    Printable ASCII words are encoded together, which costs far less than one
    call each, and parted where a piece starts a word. Other characters may
    become or lose spaces when a vocabulary normalises them, so words with any
    are encoded alone.
    """
    texts = [w.decode("utf-8", "replace") for w in words]
    plain = [i for i, t in enumerate(texts) if t.isascii() and t.isprintable()]
    found: dict[int, bytes] = {}
    for at in range(0, len(plain), 4096):
        block = plain[at:at + 4096]
        ids = np.array(pieces.encode(" ".join([texts[i] for i in block])), "<u4")
        raw, cuts = ids.tobytes(), [*(4 * np.flatnonzero(starts[ids])).tolist(), 4 * len(ids)]
        if len(cuts) == len(block) + 1:
            found.update((i, raw[a:b]) for i, a, b in zip(block, cuts, cuts[1:]))
    alone = [i for i in range(len(words)) if i not in found]
    found.update((i, np.array(ids, "<u4").tobytes()) for i, ids in zip(
        alone, pieces.encode([texts[i] for i in alone], num_threads=1) if alone else []))
    return [found[i] for i in range(len(words))]


def text_measures(text: Column, vocabulary: str) -> Column:
    """Base counts and tokenizer fertility of whole texts; null counts as empty.

    ``vocabulary`` is the path of a SentencePiece model with byte fallback.
    """
    names = COUNTS + MEASURES

    @F.arrow_udf(", ".join([f"{c} long" for c in COUNTS] + [f"{m} double" for m in MEASURES]))
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_file=vocabulary)
        is_byte = np.array([pieces.is_byte(i) for i in range(pieces.get_piece_size())])
        starts = np.array([pieces.id_to_piece(i).startswith(WORD_START) for i in range(pieces.get_piece_size())])
        table = WordTable(lambda words: encoded(words, pieces, starts))
        for texts in batches:
            rows = []
            for text in each_text(texts):
                words = text.split()
                counts = base_counts(text, words)
                tokens = np.frombuffer(b"".join(table(words)), "<u4").astype(np.int64)
                fit = [counts[1] / len(tokens), float(is_byte[tokens].mean()), block_entropy(tokens)] if len(tokens) else [None] * 3
                rows.append(counts + fit)
            columns = list(zip(*rows)) or [[]] * len(names)
            kinds = [pa.int64()] * len(COUNTS) + [pa.float64()] * len(MEASURES)
            yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return measure(text)


#: How far a document may lie below and above its group's median: in half distances of the quartiles, and
#: at least this much, so that small or uniform groups don't reject ordinary texts. Ordinary short texts are
#: more varied than long ones, while spoiled texts are less varied, so entropy has a narrower lower side.
#: Characters per token are compared by their logarithm: however varied a group is, its lower limit stays above zero.
BANDS = {"chars_per_token": (8.0, 8.0, 0.45), "byte_share": (8.0, 8.0, 0.15), "token_entropy": (6.0, 25.0, 0.04)}


def comparable(measure: str) -> Column:
    """A measure on the scale that its band is given in."""
    return F.ln(measure) if measure == "chars_per_token" else F.col(measure)


def outside_bands(measured: DataFrame, by: str, bands: dict[str, tuple[float, float, float]] = BANDS) -> DataFrame:
    """Add ``outside``: whether any fertility measure lies outside its group's band.

    Medians and quartiles are those of all documents of the group with at least
    50 words. Null measures are inside.
    """
    quartiles = measured.where("n_words >= 50").groupBy(F.col(by).alias("band_of")).agg(
        *[F.percentile_approx(comparable(m), [0.25, 0.5, 0.75], 1000).alias(f"{m}_quartiles") for m in bands])
    outside = F.lit(False)
    for m, (below, above, least) in bands.items():
        first, middle, third = (F.col(f"{m}_quartiles")[i] for i in range(3))
        spread = (third - first) / 2
        far = (comparable(m) < middle - F.greatest(below * spread, F.lit(least))) | (
            comparable(m) > middle + F.greatest(above * spread, F.lit(least)))
        outside = outside | F.coalesce(far, F.lit(False))
    return (measured.join(F.broadcast(quartiles), F.col(by).eqNullSafe(F.col("band_of")), "left")
            .withColumn("outside", outside).select(*measured.columns, "outside"))


def quality_rules(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Judge documents by base rules and by tokenizer fertility within their language.

    Reads ``doc_id``, ``text`` and ``lang``. Returns one row for each input row:
    ``doc_id``, the base counts, ``base_failed`` (under 50 words, or over half of
    them in repeated three-word windows), ``kept``, and the fertility measures:
    characters per token, share of byte-fallback tokens and token entropy. A
    document is kept if it passes the base rules and lies within its language's
    bands, which are taken from all documents. Documents without a language form
    a group of their own. Empty texts fail the base rules.
    """
    measured = saved(docs.select("doc_id", "lang", text_measures(F.col("text"), vocabulary).alias("m"))
                     .select("doc_id", "lang", "m.*"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return outside_bands(measured, "lang").select("doc_id", *COUNTS, failed.alias("base_failed"),
                                                  (~failed & ~F.col("outside")).alias("kept"), *MEASURES)
