"""Comparing rows that share a key, in groups of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILE = ["cell", "low", "high"]


def pair_tiles(rows: DataFrame, spread: Column, tile_rows: int) -> DataFrame:
    """Repeat rows so that any two rows of one ``cell`` meet in a tile of bounded size.

    A cell with more than ``tile_rows`` rows is cut into parts by ``spread``,
    a hash of the row, and each pair of parts is one tile (``low``, ``high``);
    ``part`` tells which of the two a row belongs to. Two rows of one part meet
    in the tile where ``low = high``; two rows of different parts meet in
    exactly one tile. Cells with a single row are left out, as they hold no
    pair. The result is dealt out by tile and sorted by it, so that ``runs``
    can read the tiles one after another.
    """
    sizes = (rows.groupBy("cell").agg(F.count(F.lit(1)).alias("rows_here")).where("rows_here > 1")
             .select("cell", F.ceil(F.col("rows_here") / tile_rows).cast("int").alias("parts")))
    cut = rows.join(sizes, "cell").withColumn("part", F.pmod(spread, F.col("parts")).cast("int"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda other: F.struct(F.least(other, F.col("part")).alias("low"),
                                               F.greatest(other, F.col("part")).alias("high")))
    tiles = cut.withColumn("tile", F.explode(pairs)).select("*", "tile.low", "tile.high").drop("tile", "parts")
    return tiles.repartition(*TILE).sortWithinPartitions(*TILE)


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each tile of a partition sorted by tile, one tile at a time."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in TILE])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            key = tuple(keys[:, start])
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = key
    if held:
        yield pa.Table.from_batches(held)


class Forest:
    """Groups of row numbers, joined by arrays of linked pairs."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while True:
            a, b = self.root[left], self.root[right]
            apart = a != b
            if not apart.any():
                return
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]
