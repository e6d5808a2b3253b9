"""Clusters of embeddings by k-means in whole numbers, with few distances computed.

The nearest centroid is found by an equal-average equal-variance search.  The
centroids are sorted by the mean of their components.  The search starts at the
vector's own mean and moves outward.  For vectors of d components,

    d * distance >= (difference of sums) ** 2 + (difference of deviations) ** 2,

so it stops once the sums alone differ too much, and skips a centroid whose
deviation does.  The distances that are left are computed in whole numbers, so
results don't depend on the order of additions or on how the vectors are
distributed.

Defined results: vectors that are null, have another length, or hold null,
non-finite or huge components (``2 ** 30 / (dimensions * scale)`` or more, 262,144 by default)
are left out.  Repeated rows count as often as they occur.  With fewer vectors than clusters each
vector starts one.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.sources.storage import Workspace


class NearestCentroid:
    """Nearest of a set of whole-number centroids; of equally near ones the first."""

    def __init__(self, centroids: np.ndarray):
        self.number = np.argsort(centroids.sum(axis=1), kind="stable")
        self.centroids = centroids[self.number]
        self.sums, self.deviations = moments(self.centroids)

    def __call__(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid's number and squared distance for each row."""
        last, d = len(self.sums) - 1, points.shape[1]
        far = np.iinfo(np.int64).max // d
        nearest, distance = np.full(len(points), last + 1), np.full(len(points), far)
        sums, deviations = moments(points)
        above = np.searchsorted(self.sums, sums)
        below = above - 1
        active = np.arange(len(points))
        while len(active):
            s, lo, hi = sums[active], below[active], above[active]
            down = np.where(lo >= 0, s - self.sums[np.maximum(lo, 0)], far)
            up = np.where(hi <= last, self.sums[np.minimum(hi, last)] - s, far)
            gap = np.minimum(down, up)
            going_down = down <= up
            within = gap < far
            within[within] = gap[within] ** 2 <= d * distance[active[within]]
            active, gap, going_down, lo, hi = active[within], gap[within], going_down[within], lo[within], hi[within]
            at = np.where(going_down, lo, hi)
            below[active], above[active] = lo - going_down, hi + ~going_down
            apart = (deviations[active] - self.deviations[at]) ** 2
            # Deviations are rounded, so a little less of them counts.
            likely = gap ** 2 + apart * (1 - 1e-9) - 1 <= d * distance[active]
            rows, at = active[likely], at[likely]
            exact = ((points[rows] - self.centroids[at]) ** 2).sum(axis=1)
            number = self.number[at]
            better = (exact < distance[rows]) | (exact == distance[rows]) & (number < nearest[rows])
            nearest[rows[better]], distance[rows[better]] = number[better], exact[better]
        return nearest, distance


def moments(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum of each row's components, and their standard deviation times the number of components."""
    sums = points.sum(axis=1)
    return sums, np.sqrt((points.shape[1] * (points * points).sum(axis=1) - sums * sums).astype(np.float64))


def rows_of(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column(batch.schema.get_field_index("point"))
    return column.flatten().to_numpy().reshape(len(column), -1)


def whole_points(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """``vec_id`` and ``point``, the vector's components times ``scale``, rounded down."""
    e = F.col("embedding")
    largest = F.lit(float(2 ** 30 // (dimensions * scale)))
    usable = (F.size(e) == dimensions) & F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < largest))
    return vectors.where(F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.transform(e, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("point"))


def moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the mean of the points nearest to it, rounded down; one without points stays."""
    k, d = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest_to, total, n = NearestCentroid(centroids), np.zeros((k, d), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            rows = rows_of(batch)
            nearest, _ = nearest_to(rows)
            n += np.bincount(nearest, minlength=k)
            for c in np.unique(nearest):
                total[c] += rows[nearest == c].sum(axis=0)
        cluster, component = np.divmod(np.arange(k * d), d)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (cluster, component, total.ravel(), n[cluster])], names=["cluster", "component", "total", "n"])

    summed = (points.select("point").mapInArrow(add, "cluster long, component long, total long, n long").where("n > 0")
              .groupBy("cluster", "component").agg(F.sum("total").alias("total"), F.sum("n").alias("n")))
    result = centroids.copy()
    for row in summed.collect():  # one row per centroid and component at most
        result[row["cluster"], row["component"]] = row["total"] // row["n"]
    return result


def assigned(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest_to = NearestCentroid(centroids)
        for batch in batches:
            nearest, distance = nearest_to(rows_of(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(nearest.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    return points.select("vec_id", "point").mapInArrow(assign, "vec_id long, cluster int, distance long")


def clustered(vectors: DataFrame, space: Workspace, clusters: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of every usable vector.

    The centroids start at the vectors whose ids have the smallest hashes.  An
    inertia beyond the range of a long is null.
    """
    points = space.write(whole_points(vectors, dimensions, scale), "points")
    drawn = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    start = points.orderBy(drawn.asc_nulls_last(), "point").limit(clusters).collect()
    centroids = np.array([row["point"] for row in start], np.int64).reshape(-1, dimensions)
    for _ in range(rounds if len(start) else 0):
        centroids = moved(points, centroids)
    found = space.write(assigned(points, centroids), "assigned")
    sums = dict(found.groupBy("cluster").agg(F.try_sum("distance")).collect())  # one row per cluster
    inertia = None if None in sums.values() or sum(sums.values()) >= 2 ** 63 else sum(sums.values())
    facts = [(c, total, inertia, hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()) for c, total in sums.items()]
    named = vectors.sparkSession.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(named), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
