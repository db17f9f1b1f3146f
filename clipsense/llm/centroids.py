"""Exact clustering around centroids, with distance bounds that save most scans."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipsense.llm.lineage import saved

#: Components above this size after scaling would give squared distances that don't fit 64 bits.
LARGEST = 1 << 27
#: In these first rounds centroids still move far, so every vector is compared with all of them.
SCANNED_ROUNDS = 2
#: Bounds are worked out in double precision; this share of them covers its rounding.
SLACK = 1e-9


class Anchor(NamedTuple):
    """Centroids that every vector was compared with, and how far each one's vectors lie from it at most."""

    centroids: np.ndarray
    radii: np.ndarray


class Clusters(NamedTuple):
    """``vec_id``, ``cluster`` and squared ``distance`` of every usable vector, and the final centroids."""

    vectors: DataFrame
    centroids: np.ndarray


def whole_components(vector: Column, length: int, scale: int) -> Column:
    """The vector's components times ``scale``, rounded down, or null for a vector that can't be used."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST))
    return F.when((F.size(vector) == length) & usable,
                  F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int")))


def squared_distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of every row to every centroid.

    Double precision is exact, and much faster, as long as all sums stay below
    2^53; larger components are taken as 64-bit integers.
    """
    largest = max(abs(rows).max(initial=0), abs(centroids).max(initial=0))
    kind = np.float64 if 4 * rows.shape[1] * int(largest) ** 2 < 1 << 53 else np.int64
    rows, centroids = rows.astype(kind), centroids.astype(kind)
    return ((rows * rows).sum(1)[:, None] - 2 * (rows @ centroids.T) + (centroids * centroids).sum(1)).astype(np.int64)


def loosening(anchor: Anchor, centroids: np.ndarray) -> np.ndarray:
    """How much nearer any other centroid can have come to the vectors of each cluster.

    A moved centroid comes nearer to a vector by at most its drift times the
    cosine of the angle, seen from the middle of the move, between the drift and
    the vector: the difference of two sides of a triangle is bounded in their
    plane by the median. A cluster's vectors lie in a sphere, which covers a known
    range of angles. Centroids that pass a sphere by or leave it therefore loosen its bounds
    by much less than their drift.
    """
    most = np.zeros(len(centroids))
    for other, (old, new) in enumerate(zip(anchor.centroids.astype(float), centroids.astype(float))):
        drift = np.linalg.norm(new - old)
        if drift:
            sight = anchor.centroids - (old + new) / 2
            far = np.maximum(np.linalg.norm(sight, axis=1), 1e-300)
            angle = np.arccos(np.clip(sight @ (new - old) / (far * drift), -1, 1)) - np.arcsin(np.minimum(1, anchor.radii / far))
            nearer = np.where(anchor.radii < far, drift * np.cos(np.clip(angle, 0, np.pi / 2)), drift)
            nearer[other] = 0
            most = np.maximum(most, nearer)
    return most


def follow(rows: np.ndarray, cluster: np.ndarray, lower: np.ndarray, loose: np.ndarray,
           centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row and its squared distance.

    ``cluster`` was nearest at the anchor, when all others were at least ``lower``
    away. Where the bounds leave doubt, all centroids are compared.
    """
    cluster = cluster.copy()
    own = ((rows - centroids[cluster]) ** 2).sum(1)
    doubt = np.flatnonzero(np.sqrt(own) * (1 + SLACK) >= lower * (1 - SLACK) - loose[cluster] * (1 + SLACK))
    if len(doubt):
        all_of_them = squared_distances(rows[doubt], centroids)
        cluster[doubt] = all_of_them.argmin(1)
        own[doubt] = all_of_them.min(1)
    return cluster, own


def stacked(components: pa.ListArray) -> np.ndarray:
    return components.flatten().to_numpy().astype(np.int64).reshape(len(components), -1)


def anchored(vectors: DataFrame, centroids: np.ndarray) -> tuple[DataFrame, Anchor]:
    """Compare every vector with all centroids, and keep how far the second nearest one is."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                distances = squared_distances(stacked(batch.column("components")), centroids)
                cluster = distances.argmin(1)
                own = distances.min(1)
                distances[np.arange(len(cluster)), cluster] = np.iinfo(np.int64).max
                columns = [*batch.select(["vec_id", "components"]).columns, pa.array(cluster, pa.int32()), pa.array(np.sqrt(own)),
                           pa.array(np.sqrt(distances.min(1)))]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "components", "cluster", "away", "lower"])

    found = saved(vectors.select("vec_id", "components").mapInArrow(
        compare, "vec_id long, components array<int>, cluster int, away double, lower double"))
    radii = np.zeros(len(centroids))
    for row in found.groupBy("cluster").agg(F.max("away").alias("radius")).collect():
        radii[row.cluster] = row.radius
    return found, Anchor(centroids, radii * (1 + SLACK))


def moved(vectors: DataFrame, loose: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's next place: the mean of its vectors, rounded down. Centroids without vectors stay.

    Every task adds up its own vectors, so it sends one row for each cluster.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            if batch.num_rows:
                rows = stacked(batch.column("components"))
                cluster, _ = follow(rows, batch.column("cluster").to_numpy(), batch.column("lower").to_numpy(), loose, centroids)
                np.add.at(sums, cluster, rows)
                sizes += np.bincount(cluster, minlength=len(sizes))
        met = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(list(sums[met]), pa.list_(pa.int64())), pa.array(sizes[met])],
                                         ["cluster", "sums", "size"])

    parts = vectors.select("components", "cluster", "lower").mapInArrow(add_up, "cluster long, sums array<long>, size long")
    total = F.sum(F.col("part").cast("decimal(38,0)")).alias("total")
    after = centroids.copy()
    for row in (parts.select("cluster", "size", F.posexplode("sums").alias("place", "part"))
                .groupBy("cluster", "place").agg(total, F.sum("size").alias("size")).collect()):
        after[row.cluster, row.place] = int(row.total) // row.size
    return after


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, length: int = 64, scale: int = 256,
                    seed: int = 2) -> Clusters:
    """Group vectors around centroids that move to the mean of their vectors for some rounds.

    Reads ``vec_id`` (long) and ``embedding`` (array of numbers). All arithmetic is
    on whole numbers, components times ``scale`` rounded down, so every run gives
    the same clusters on any number of executors. Vectors of another length, with a null or
    non-finite component, or with one too large for exact 64-bit distances are
    left out. The first centroids are the vectors whose hashed ids come first;
    there are fewer when the table has fewer vectors, and none when it is empty.
    Repeated rows count each. Of equally near centroids the smaller number wins.

    In the first rounds all centroids are compared, which anchors two bounds for
    each vector. Later rounds read the anchored vectors and compare a vector with
    all centroids only where its bounds, loosened by how far centroids can have
    come nearer, no longer prove its cluster. Only the centroids pass through the driver.
    """
    usable = vectors.select("vec_id", whole_components(F.col("embedding"), length, scale).alias("components")).where("components IS NOT NULL")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = usable.orderBy(order, "components").select("components").limit(clusters).collect()
    centroids = np.array([row.components for row in first], np.int64).reshape(-1, length)
    if not len(centroids):
        return Clusters(usable.selectExpr("vec_id", "0 AS cluster", "0L AS distance"), centroids)
    state, anchor = anchored(usable, centroids)
    for done in range(1, rounds + 1):
        centroids = moved(state, loosening(anchor, centroids), centroids)
        if done < SCANNED_ROUNDS:
            state, anchor = anchored(state, centroids)
    loose = loosening(anchor, centroids)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, own = follow(stacked(batch.column("components")), batch.column("cluster").to_numpy(),
                                      batch.column("lower").to_numpy(), loose, centroids)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(own)],
                                                 ["vec_id", "cluster", "distance"])

    return Clusters(saved(state.drop("away").mapInArrow(place, "vec_id long, cluster int, distance long")), centroids)
