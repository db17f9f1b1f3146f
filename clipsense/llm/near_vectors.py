"""Near-duplicate embeddings by collision-counting projections."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, comb, erf, log, log2, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipsense.llm.components import connected_components
from clipsense.llm.lineage import saved
from clipsense.llm.tiles import Forest, pair_tiles, runs

#: One-dimensional projections whose windows are counted, and half a window in units of their spread.
COUNTED = 24
WINDOW = 0.6
KEY = ["hash", "back_hash"]


def least_collisions(cosine: float, missed: float) -> int:
    """The count that a pair at the threshold reaches in all but a share ``missed`` of cases.

    A random projection of two unit vectors differs by a normal amount with the
    vectors' distance as its spread, so one window holds both with a known
    chance, and the count over independent projections is binomial.
    """
    inside = erf(WINDOW / sqrt(2 - 2 * cosine) / sqrt(2))
    below, least = 0.0, 0
    while below + (p := comb(COUNTED, least) * inside ** least * (1 - inside) ** (COUNTED - least)) <= missed:
        below, least = below + p, least + 1
    return least


def table_shape(vectors: int, cosine: float, missed: float, cell_rows: int) -> tuple[int, int]:
    """Cuts in each table and number of tables.

    Cuts grow with the logarithm of the number of vectors, so cells stay small;
    tables are as many as the wanted recall needs at the threshold.
    """
    cuts = max(1, ceil(log2(max(2, vectors) / cell_rows)))
    same_side = 1 - np.arccos(cosine) / np.pi
    return cuts, ceil(log(missed) / log(1 - same_side ** cuts))


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """Rows of one length as unit vectors in double precision."""
    rows = np.array(vectors.to_pylist(), np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def cell_keys(vector: Column, cuts: int, tables: int, seed: int) -> Column:
    """The cell of a vector in each table: on which side of each cut it lies."""
    @F.arrow_udf("array<bigint>")
    def cells(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
        keys = np.zeros((len(vectors), tables), np.int64)
        for n in np.unique(lengths):
            rows = np.flatnonzero(lengths == n)
            planes = np.random.default_rng([seed, n]).normal(size=(n, tables * cuts))
            sides = (unit_rows(vectors.take(pa.array(rows))) @ planes > 0).reshape(len(rows), tables, cuts)
            keys[rows] = sides @ (1 << np.arange(cuts, dtype=np.int64))
        return pa.array(list(keys), pa.list_(pa.int64()))

    return cells(vector)


def close_pairs(rows: np.ndarray, projected: np.ndarray, left: np.ndarray, right: np.ndarray, least: int,
                cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of row numbers with enough window collisions whose cosine reaches the threshold.

    In each projection, a window is centred on the left row. Collisions are
    counted for every pair of a left and a right row, in blocks of left rows.
    """
    for at in range(0, len(left), 256):
        block = left[at:at + 256]
        count = np.zeros((len(block), len(right)), np.int8)
        for j in range(projected.shape[1]):
            centre = projected[block, j, None]
            count += np.abs(projected[right, j] - centre) <= WINDOW
        i, k = np.nonzero(count >= least)
        for part in range(0, len(i), 100_000):
            a, b = block[i[part:part + 100_000]], right[k[part:part + 100_000]]
            near = np.einsum("ij,ij->i", rows[a], rows[b]) >= cosine
            yield a[near], b[near]


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95, missed: float = 1e-4, cell_rows: int = 256,
                           tile_rows: int = 2048, seed: int = 5) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine`` and name their groups.

    Reads ``vec_id`` (long) and ``embedding`` (array of numbers). Returns one row
    for each input row: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest ``vec_id`` reachable by links, itself included) and
    ``kept``. Vectors that are null, zero or hold a null or non-finite component
    link with nothing; vectors of different lengths never link. No pair below
    the threshold is linked; a pair exactly at it is missed with a chance of
    about ``missed``, closer pairs far less often.

    Equal vectors are compared once for all their copies. Random cuts deal the
    rest into cells in several tables; inside a cell, pairs count how many
    one-dimensional projections hold both in one window, and those with enough
    collisions are verified in double precision. A pair that met in an earlier
    table isn't counted again.
    """
    hashes = [F.xxhash64(F.lit(seed), "embedding").alias("hash"), F.xxhash64(F.reverse("embedding")).alias("back_hash")]
    rows = vectors.select("vec_id", "embedding", *hashes, usable(F.col("embedding")).alias("usable"))
    classes = saved(rows.where("usable").groupBy(*KEY, "embedding")
                    .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
                    .withColumn("node", F.xxhash64(*KEY)))
    cuts, tables = table_shape(classes.count(), cosine, missed / 2, cell_rows)
    least = least_collisions(cosine, missed / 2)
    cells = (classes.select("node", "copies", "embedding", cell_keys(F.col("embedding"), cuts, tables, seed).alias("keys"))
             .select("*", F.posexplode("keys").alias("table", "key"))
             .withColumn("cell", F.xxhash64("table", "key", F.size("embedding"))).drop("key"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in runs(batches):
            units = unit_rows(tile.column("embedding"))
            projected = (units @ np.random.default_rng([seed, units.shape[1], 1]).normal(
                size=(units.shape[1], COUNTED))).astype(np.float32)
            order = np.argsort(projected[:, 0], kind="stable")
            part, table = tile.column("part").to_numpy()[order], tile.column("table")[0].as_py()
            low, high = tile.column("low")[0].as_py(), tile.column("high")[0].as_py()
            keys = np.array(tile.column("keys").to_pylist())[:, :table]
            copies, nodes = tile.column("copies").to_numpy(), tile.column("node").to_numpy()
            links, forest = np.zeros(len(nodes), np.int64), Forest(len(nodes))
            for a, b in close_pairs(units, projected, order[part == low], order[part == high], least, cosine):
                new = ~(keys[a] == keys[b]).any(axis=1) & ((a < b) if low == high else True)
                a, b = a[new], b[new]
                links += np.bincount(a, copies[b], len(nodes)).astype(np.int64)
                links += np.bincount(b, copies[a], len(nodes)).astype(np.int64)
                forest.link(a, b)
            found = np.flatnonzero(links)
            if len(found):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (nodes[found], links[found], nodes[forest.root[found]])],
                                                 ["a", "links", "b"])

    tiles = pair_tiles(cells, F.xxhash64("node", F.lit(1)), tile_rows)
    found = saved(tiles.mapInArrow(search, "a long, links long, b long"))
    groups = connected_components(found).select(F.col("id").alias("node"), F.col("component").alias("root"))
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    joined = saved(classes.drop("embedding").join(counts, "node", "left").join(groups, "node", "left")
                   .withColumn("root", F.coalesce("root", "node")))
    smallest = joined.groupBy("root").agg(F.min("id").alias("component"))
    named = joined.join(smallest, "root").select(*KEY, "component", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
                                                 .alias("links"))
    lone = F.when(F.col("usable"), F.col("hash"))  # a null meets no class
    result = rows.drop("embedding").withColumn("hash", lone).join(named, KEY, "left")
    component = F.coalesce("component", "vec_id")
    return result.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
