"""Near-duplicate documents by SimHash fingerprints and vantage-point trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipsense.llm.components import connected_components
from clipsense.llm.lineage import saved
from clipsense.llm.texts import each_text
from clipsense.llm.tiles import Forest, pair_tiles, runs

SEED = 42
CHUNK = 1 << 15
#: Point pairs that are compared directly rather than split further.
LEAF_PAIRS = 1 << 16


def fingerprint(text: bytes, width: int) -> int:
    """The 64-bit SimHash of a text's shingles of ``width`` words.

    A-Z count as lower case; words are separated by ASCII white space; every
    occurrence of a shingle counts. A text with fewer words is one shingle, and
    one without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    last = min(width, len(words)) - 1
    ends, starts = ends[last:].tolist(), starts[:len(words) - last].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), CHUNK):
        hashes = [digest(joined[a:b], SEED) for a, b in zip(starts[at:at + CHUNK], ends[at:at + CHUNK])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, width: int = 4) -> Column:
    """``fingerprint`` of a text column, as a signed long; null counts as empty."""
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t, width) for t in each_text(texts)], np.uint64).view(np.int64))

    return simhash(text)


def band_masks(n: int, distance: int) -> list[int]:
    """Masks of which any two fingerprints within ``distance`` bits agree on at least one.

    The 64 bits are cut into blocks; ``distance`` differing bits leave all but
    that many blocks equal. More blocks give longer keys, so fewer chance
    meetings, but more keys for each fingerprint. The number of blocks is the
    one with the least expected work for ``n`` fingerprints. Every choice finds
    the same pairs.
    """
    def work(blocks: int) -> float:
        return comb(blocks, distance) * (n + n * n / 2 ** (64 * (blocks - distance) / blocks) / 50)

    blocks = min(range(distance + 1, distance + 5), key=work)
    edges = np.linspace(0, 64, blocks + 1).round().astype(int).tolist()
    parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - distance)]


def tree_pairs(points: np.ndarray, left: np.ndarray, right: np.ndarray | None,
               distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of row numbers whose points differ in at most ``distance`` bits.

    ``right`` is None to compare the rows of ``left`` with each other. Each step
    takes a vantage point and splits the rows by their distance to it. By the
    triangle inequality only rows within ``distance`` of the boundary can have
    a partner on the other side, so only those are compared across it.
    """
    work = [(left, right, 0)]
    while work:
        a, b, depth = work.pop()
        other = a if b is None else b
        if not len(a) or not len(other):
            continue
        if len(a) * len(other) <= LEAF_PAIRS or depth >= 24:
            step = max(1, LEAF_PAIRS // len(other))
            for at in range(0, len(a), step):
                near = np.bitwise_count(points[a[at:at + step], None] ^ points[other][None, :]) <= distance
                i, j = np.nonzero(near)
                i += at
                if b is None:
                    i, j = i[i < j], j[i < j]
                yield a[i], other[j]
            continue
        vantage = points[a[len(a) // 2]]
        from_a = np.bitwise_count(points[a] ^ vantage).astype(int)
        from_b = from_a if b is None else np.bitwise_count(points[b] ^ vantage).astype(int)
        radius = int(np.median(from_a))
        inner, outer = a[from_a <= radius], a[from_a > radius]
        inner_edge = a[(from_a <= radius) & (from_a > radius - distance)]
        far_edge = other[(from_b > radius) & (from_b <= radius + distance)]
        if b is None:
            work += [(inner, None, depth + 1), (outer, None, depth + 1), (inner_edge, far_edge, depth + 1)]
        else:
            outer_edge = a[(from_a > radius) & (from_a <= radius + distance)]
            near_edge = b[(from_b <= radius) & (from_b > radius - distance)]
            work += [(inner, b[from_b <= radius], depth + 1), (outer, b[from_b > radius], depth + 1),
                     (inner_edge, far_edge, depth + 1), (outer_edge, near_edge, depth + 1)]


def fingerprint_links(prints: DataFrame, distance: int = 4, tile_rows: int = 16_384) -> DataFrame:
    """Edges ``a``, ``b`` that connect all fingerprints within ``distance`` bits of each other.

    ``prints`` holds distinct fingerprints in column ``print``. Fingerprints that
    agree on a mask of ``band_masks`` form a shard; shards too large for a task
    are compared part by part. Each shard is searched with a vantage-point tree.
    Returned edges connect the same groups as all pairs would, without listing
    the pairs inside a group.
    """
    masks = band_masks(prints.count(), distance)
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(int(np.uint64(m).view(np.int64)))))
                     for i, m in enumerate(masks)])
    cells = prints.select("print", F.explode(keys).alias("cell"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in runs(batches):
            points = tile.column("print").to_numpy().view(np.uint64)
            part, rows = tile.column("part").to_numpy(), np.arange(len(points))
            low, high = tile.column("low")[0].as_py(), tile.column("high")[0].as_py()
            sides = (rows, None) if low == high else (rows[part == low], rows[part == high])
            forest = Forest(len(points))
            for i, j in tree_pairs(points, *sides, distance):
                forest.link(i, j)
            linked = np.flatnonzero(forest.root != rows)
            if len(linked):
                ends = points.view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(ends[linked]), pa.array(ends[forest.root[linked]])], ["a", "b"])

    return pair_tiles(cells, F.xxhash64("print", F.lit(1)), tile_rows).mapInArrow(search, "a long, b long")


def near_duplicate_documents(docs: DataFrame, width: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by chains of small differences.

    Reads ``doc_id`` (long) and ``text``; other columns don't matter. Returns one
    row for each input row: ``doc_id``, ``fingerprint`` (signed long) and
    ``component_id``, the smallest ``doc_id`` reachable over links of at most
    ``distance`` differing bits. Null and empty texts have fingerprint zero and
    are linked like any other. A null ``doc_id`` never names a group: it is
    passed over for the smallest, and a group without any id has a null
    ``component_id``. Repeated rows are kept. An empty table gives an empty
    result.
    """
    hashed = saved(docs.select("doc_id", fingerprints(F.col("text"), width).alias("print")))
    prints = saved(hashed.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(fingerprint_links(prints, distance)).withColumnRenamed("id", "print")
    rooted = saved(prints.join(groups, "print", "left")
                   .select("print", "first_id", F.coalesce("component", "print").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    names = rooted.join(smallest, "root").select("print", "component_id")
    return hashed.join(names, "print").select("doc_id", F.col("print").alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, width: int = 4, distance: int = 4) -> DataFrame:
    """Keep one document of each group of near duplicates, with all its columns.

    The document whose id names the group stays. Rows that share a ``doc_id``
    count as one document, of which the first row by column order stays. Rows
    without ``doc_id`` can't be told apart and all stay.
    """
    found = near_duplicate_documents(docs.where("doc_id IS NOT NULL"), width, distance)
    ids = saved(found.groupBy("doc_id").agg(F.max(F.col("doc_id") == F.col("component_id")).alias("named"),
                                            F.count(F.lit(1)).alias("copies")))
    kept = docs.join(ids.where("NOT named").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    if ids.where("named AND copies > 1").isEmpty():
        return kept
    first = (kept.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("key"))
             .agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*"))
    return first.unionByName(kept.where("doc_id IS NULL"))
