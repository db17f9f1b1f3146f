"""Packing documents into token sequences of fixed length by repeated length patterns."""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipsense.llm.lineage import saved
from clipsense.llm.texts import WordTable, each_text

PIECES = "array<struct<length:int,ids_crc32:bigint>>"
#: Ends the last token of a word in vocabularies that mark it.
WORD_END = "</w>"
#: A word of letters with punctuation behind it, which the tokenizer treats apart.
LETTERS_THEN_MARKS = re.compile(r"([^\W\d_]+)([.,:;!?#$%&*|]+)")


def word_encoder(tokenizer_path: str):
    """A function from words to their token ids as little-endian 32-bit numbers.

    For tokenizers that never join characters across white space: the ids of a
    text are then those of its words, one after another.
    """
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    vocabulary = tokenizer.get_vocab()
    ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
    ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True

    def one_by_one(texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch(texts, add_special_tokens=False)]

    def ids(words: list[bytes]) -> list[bytes]:
        texts = [w.decode("utf-8", "replace") for w in words]
        # Words of letters alone are encoded many at a time and cut where a token ends a word.
        plain = [t for t in texts if t.isalpha()]
        known = {t: None for t in texts}
        for at in range(0, len(plain), 500):
            some = plain[at:at + 500]
            found = np.array(tokenizer.encode(" ".join(some), add_special_tokens=False).ids, "<u4")
            cuts = (4 * np.flatnonzero(ends_word[found]) + 4).tolist()
            if len(cuts) == len(some):
                raw = found.tobytes()
                known.update(zip(some, (raw[a:b] for a, b in zip([0, *cuts], cuts))))
        rest = [t for t, found in known.items() if found is None]
        known.update(zip(rest, one_by_one(rest)))
        return [known[t] for t in texts]

    parts = WordTable(ids)

    def split_ids(words: list[bytes]) -> list[bytes]:
        cut = []
        for w in words:
            found = LETTERS_THEN_MARKS.fullmatch(w.decode("utf-8", "replace"))
            letters, marks = found.groups() if found else ("", "")
            if not letters.lower().isalpha():  # a dotted capital I leaves a mark of its own, which joins the others
                found = None
            cut.append((letters.lower().encode() if letters.isascii() else letters.encode(), marks.encode())
                       if found else (w, b""))
        heads, tails = parts([a for a, _ in cut]), parts([b for _, b in cut])
        return [a + b for a, b in zip(heads, tails)]

    return split_ids


def token_pieces(text: Column, tokenizer_path: str, capacity: int, end_id: int) -> Column:
    """Lengths and checksums of the pieces of each text's token ids, ``end_id`` added at the end."""
    @F.arrow_udf(PIECES)
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = WordTable(word_encoder(tokenizer_path))
        kind = pa.struct([("length", pa.int32()), ("ids_crc32", pa.int64())])
        width, last = 4 * capacity, np.array([end_id], "<u4").tobytes()
        for texts in batches:
            ends, lengths, sums = [0], [], []
            for text in each_text(texts):
                ids = b"".join(table(text.split())) + last
                for at in range(0, len(ids), width):
                    piece = ids[at:at + width]
                    lengths.append(len(piece) // 4)
                    sums.append(zlib.crc32(piece))
                ends.append(len(lengths))
            values = pa.StructArray.from_arrays([pa.array(lengths, pa.int32()), pa.array(sums, pa.int64())], fields=list(kind))
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    return pieces(text)


@dataclass
class Places:
    """Where the pieces of each length go, as runs of consecutive sequences.

    A run says: pieces ``first``, ``first + 1``, ... of this length lie at
    ``offset`` of sequences ``sequence``, ``sequence + 1``, ...
    """

    capacity: int
    sequences: int = 0
    used: dict[int, int] = field(default_factory=dict)
    runs: list[tuple[int, int, int, int]] = field(default_factory=list)  # length, first, sequence, offset

    def put(self, length: int, count: int, sequence: int, offset: int) -> None:
        first = self.used.get(length, 0)
        self.runs.append((length, first, sequence, offset))
        self.used[length] = first + count

    def open(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count


def full_patterns(lengths: np.ndarray, capacity: int, limit: int) -> np.ndarray:
    """Patterns of one to three lengths that fill a sequence exactly, as rows padded with zeros.

    Beyond ``limit`` patterns, evenly spaced ones are tried; the documents they
    would have held are packed by best fit instead.
    """
    present = np.zeros(capacity + 1, bool)
    present[lengths] = True
    a = lengths[:, None]
    b = lengths[None, :]
    c = capacity - a - b
    fits = (a >= b) & (((c >= 0) & (c <= b) & present[np.clip(c, 0, capacity)]) | (c == 0))
    i, j = np.nonzero(fits)
    triples = np.column_stack([lengths[i], lengths[j], capacity - lengths[i] - lengths[j]])
    triples = triples[np.linspace(0, len(triples) - 1, min(limit, len(triples))).astype(int)]
    singles = np.array([[capacity, 0, 0]] * bool(present[capacity]), int).reshape(-1, 3)
    return np.concatenate([singles, triples])


def repeat_counts(patterns: np.ndarray, histogram: np.ndarray, steps: int = 150) -> np.ndarray:
    """Non-negative repeat counts whose patterns use up the histogram in the least-squares sense.

    Multiplicative updates keep the counts non-negative. Long pieces weigh more,
    as they are the hardest to place later.
    """
    weight = np.arange(len(histogram), dtype=float)
    wanted = (weight * histogram)[patterns].sum(axis=1)
    counts = np.full(len(patterns), histogram.sum() / (3 * max(1, len(patterns))))
    for _ in range(steps):
        used = np.bincount(patterns.ravel(), np.repeat(counts, 3), len(histogram))
        counts *= wanted / np.maximum((weight * used)[patterns].sum(axis=1), 1e-9)
    return counts


def pack_histogram(histogram: np.ndarray, limit: int = 60_000) -> Places:
    """Place ``histogram[n]`` pieces of each length ``n`` into as few sequences as possible.

    First exact patterns are repeated as often as the fit says and the pieces
    allow. The rest goes longest first to the open sequences with the least room
    that suffices. Equal lengths move together, so the work depends on the
    number of lengths and not on the number of pieces.
    """
    capacity = len(histogram) - 1
    places, left = Places(capacity), histogram.astype(np.int64).tolist()
    patterns = full_patterns(np.flatnonzero(histogram), capacity, limit)
    if len(patterns):
        counts = repeat_counts(patterns, histogram)
        for p in np.argsort(-counts, kind="stable").tolist():
            pattern = [n for n in patterns[p].tolist() if n]
            times = min(int(np.ceil(counts[p])), *(left[n] // pattern.count(n) for n in pattern))
            if times > 0:
                sequence, offset = places.open(times), 0
                for n in pattern:
                    places.put(n, times, sequence, offset)
                    left[n] -= times
                    offset += n
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens: (first sequence, number of sequences)
    sizes: list[int] = []  # the keys of room in order

    def free(tokens: int, sequence: int, count: int) -> None:
        if tokens and count:
            if tokens not in room:
                room[tokens] = []
                insort(sizes, tokens)
            room[tokens].append((sequence, count))

    for n in range(capacity, 0, -1):
        while left[n]:
            fit = bisect_left(sizes, n)
            if fit < len(sizes):
                tokens = sizes[fit]
                sequence, count = room[tokens].pop()
                if not room[tokens]:
                    del room[tokens], sizes[fit]
                times = min(count, left[n])
                free(tokens, sequence + times, count - times)
            else:
                tokens, times = capacity, max(1, left[n] // (capacity // n))
                sequence = places.open(times)
            places.put(n, times, sequence, capacity - tokens)
            free(tokens - n, sequence, times)
            left[n] -= times
    return places


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens.

    Reads ``doc_id`` and ``text``. Every document gets ``end_id`` behind its
    tokens, so a null or empty text is one token long. Only documents longer
    than ``capacity`` are cut; their last piece may be shorter. Returns one row for
    each piece: ``doc_id``, ``piece`` from 0, ``start`` in the document's ids,
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``. Sequences have no
    gaps. Repeated rows are packed as often as they occur.

    Only the histogram of lengths reaches the driver. Pieces of one length are
    numbered within slices of bounded size, and the numbers decide their places.
    """
    pieces = saved(docs.select("doc_id", F.posexplode(token_pieces(F.col("text"), tokenizer_path, capacity, end_id))
                               .alias("piece", "tokens"))
                   .select("doc_id", "piece", "tokens.length", "tokens.ids_crc32"))
    slices = max(16, pieces.count() // 100_000)
    sliced = pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(slices)))
    sizes = saved(sliced.groupBy("length", "slice").agg(F.count(F.lit(1)).alias("pieces")))
    histogram = np.zeros(capacity + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect():
        histogram[row.length] = row.pieces
    runs = np.array(pack_histogram(histogram).runs, np.int64).reshape(-1, 4)
    runs = runs[np.lexsort([runs[:, 1], runs[:, 0]])]
    starts = runs[:, 0] << 48 | runs[:, 1]

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        n, number = lengths.to_numpy(zero_copy_only=False).astype(np.int64), numbers.to_numpy(zero_copy_only=False)
        run = runs[np.searchsorted(starts, n << 48 | number, "right") - 1]
        return pa.StructArray.from_arrays([pa.array(run[:, 2] + number - run[:, 1]), pa.array(run[:, 3])],
                                          ["sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "slice", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "slice").orderBy("doc_id", "piece", "ids_crc32")
    numbered = (sliced.withColumn("number", F.row_number().over(within).cast("long")).join(firsts, ["length", "slice"])
                .withColumn("place", place("length", F.col("first") + F.col("number") - 1)))
    return numbered.select("doc_id", "piece", (F.col("piece").cast("long") * capacity).alias("start"),
                           F.col("length").cast("long").alias("length"), "ids_crc32", "place.sequence_id", "place.offset")
