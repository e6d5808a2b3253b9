"""Near-duplicate embeddings: spherical k-means cells, blocked cosine products, one kept row per group.

Vectors are compared only within the same label and length.  Centroids are
fitted on a bounded sample; every vector is then assigned to its nearest cell,
and also visits each cell whose border is so close that a partner within the
threshold could lie beyond it.  Two unit vectors with cosine t are
``sqrt(2 - 2t)`` apart, so a partner can be past the border between two
centroids only if the vector is nearer to that border than this distance;
``reach`` is the share of it that is searched.  The default of 1 finds every
pair; less saves visits but can miss links across borders.

Defined results: a vector that is null, empty or zero, has a null or non-finite
component, or has a null label links with nothing and is returned with no
links, itself as component and kept.  Repeated rows count as links of each other.  A null
``vec_id`` gives a null component unless others share its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.blocks import block_of, gathered, linked_stars, sorted_runs
from claimlens.llm.components import smallest_reachable
from claimlens.sources.storage import Workspace

#: A cell's own vectors and its visitors meet in blocks of about so many; visitors are compared in smaller steps.
HOME_ROWS, VISITOR_ROWS, STEP_ROWS = 8192, 16_384, 1024


def unit_rows(vectors: list) -> np.ndarray:
    """Vectors scaled to length one, in double precision; the largest component is divided out first."""
    x = np.array([np.asarray(v, np.float64) for v in vectors], np.float64)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def spherical_kmeans(points: np.ndarray, cells: int, rounds: int = 10, seed: int = 7) -> np.ndarray:
    """Unit centroids of unit vectors; an empty cell keeps its last centroid."""
    rng = np.random.default_rng(seed)
    centres = points[rng.choice(len(points), min(cells, len(points)), replace=False)].copy()
    for _ in range(rounds):
        nearest = (points @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        length = np.linalg.norm(sums, axis=1)
        centres[length > 0] = sums[length > 0] / length[length > 0, None]
    return centres


def fit_cells(nodes: DataFrame, rows_per_cell: int, max_cells: int, sample_rows: int) -> dict[int, np.ndarray]:
    """Centroids by vector length, fitted on at most ``sample_rows`` vectors chosen by hash.

    Their number follows the most frequent label, as only vectors of one label are compared.
    """
    most = nodes.groupBy("label", F.size("embedding")).count().agg(F.max("count")).first()[0] or 0
    sample = nodes.orderBy(F.xxhash64("node")).limit(sample_rows).select("embedding").toPandas()["embedding"]
    by_length: dict[int, list] = {}
    for v in sample:
        by_length.setdefault(len(v), []).append(v)
    cells = max(1, min(max_cells, most // rows_per_cell))
    return {n: spherical_kmeans(unit_rows(vs), cells) for n, vs in by_length.items()}


def visits(nodes: DataFrame, centres: dict[int, np.ndarray], threshold: float, reach: float) -> DataFrame:
    """One row per cell that a vector is compared in; ``home`` marks its own cell."""
    gap = reach * np.sqrt(max(0.0, 2 - 2 * threshold))

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            lengths = frame["embedding"].map(len).to_numpy()
            for n in np.unique(lengths):
                part = frame[lengths == n]
                for at in range(0, len(part), 4096):
                    some = part.iloc[at:at + 4096]
                    units = unit_rows(some["embedding"].tolist())
                    if n in centres:
                        c = centres[n]
                        likeness = units @ c.T
                        home = likeness.argmax(axis=1)
                        between = np.sqrt(np.maximum(0, 2 - 2 * (c @ c.T)))[home]
                        close = likeness.max(axis=1)[:, None] - likeness <= gap * between
                        close[np.arange(len(home)), home] = True
                    else:
                        home, close = np.zeros(len(some), int), np.ones((len(some), 1), bool)
                    row, cell = np.nonzero(close)
                    yield pd.DataFrame({"label": some["label"].to_numpy()[row], "size": np.int32(n), "cell": cell.astype(np.int32),
                                        "home": cell == home[row], "node": some["node"].to_numpy()[row],
                                        "copies": some["copies"].to_numpy()[row], "embedding": some["embedding"].to_numpy()[row]})

    return nodes.select("node", "label", "copies", "embedding").mapInPandas(
        assign, f"label int, size int, cell int, home boolean, node long, copies long, embedding {dict(nodes.dtypes)['embedding']}")


def compare_cells(visiting: DataFrame, threshold: float) -> DataFrame:
    """``node, other, links``: edges that connect linked vectors, and rows with a null ``other`` that count a node's links."""
    cell = ["label", "size", "cell"]
    sizes = visiting.groupBy(*cell).agg(F.count_if("home").alias("homes"), F.count("*").alias("visitors"))
    sized = visiting.join(sizes, cell)
    own_home, home_blocks = block_of(F.col("node"), F.greatest("homes", F.lit(1)), HOME_ROWS)
    own_visit, visit_blocks = block_of(F.col("node"), F.col("visitors"), VISITOR_ROWS)
    every = lambda blocks: F.explode(F.sequence(F.lit(0), blocks - 1))
    held = ["node", "copies", "embedding"]
    left = sized.where("home").select(*cell, own_home.alias("p"), every(visit_blocks).alias("q"), F.lit(True).alias("asks"), *held)
    right = sized.select(*cell, every(home_blocks).alias("p"), own_visit.alias("q"), F.lit(False).alias("asks"), *held)

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for *_, asks, node, copies, embedding in sorted_runs(frames, 5):
            asks = asks.astype(bool)
            if not asks.any() or asks.all():
                continue
            own, a = node[asks], unit_rows(embedding[asks].tolist())
            links, visitors = np.zeros(len(own)), np.flatnonzero(~asks)
            for at in range(0, len(visitors), STEP_ROWS):
                some = visitors[at:at + STEP_ROWS]
                near = (a @ unit_rows(embedding[some].tolist()).T >= threshold) & (own[:, None] != node[some][None, :])
                if near.any():
                    links += near @ copies[some].astype(np.float64)
                    leaf, root = linked_stars(near, own, node[some])
                    yield pd.DataFrame({"node": leaf, "other": pd.array(root, "Int64"), "links": np.int64(0)})
            hit = links > 0
            if hit.any():
                yield pd.DataFrame({"node": own[hit], "other": pd.array([None] * int(hit.sum()), "Int64"),
                                    "links": links[hit].astype(np.int64)})

    return gathered(left.unionAll(right), [*cell, "p", "q"]).mapInPandas(compare, "node long, other long, links long")


def near_duplicates(vectors: DataFrame, space: Workspace, threshold: float = 0.98, reach: float = 1.0,
                    rows_per_cell: int = 8000, max_cells: int = 1024, sample_rows: int = 20_000) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding, label``).

    Vectors with equal labels are linked at a cosine of ``threshold`` or more.
    One row of each linked group, the smallest ``vec_id``, is kept.
    """
    e = F.col("embedding")
    finite = F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists(e, lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", F.when(usable, F.xxhash64("label", F.size(e), e)).alias("node"),
                          F.when(usable, F.col("label").cast("int")).alias("label"), F.when(usable, e).alias("embedding"))
    nodes = space.write(rows.where("node is not null").groupBy("node").agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.min("vec_id").alias("first_id"),
        F.count("*").alias("copies")), "vectors")
    centres = fit_cells(nodes, rows_per_cell, max_cells, sample_rows)
    found = space.write(compare_cells(visits(nodes, centres, threshold, reach), threshold), "links")
    groups = smallest_reachable(nodes.select("node", "first_id"), found.where("other is not null").select("node", "other"), space)
    links = found.where("other is null").groupBy("node").agg(F.sum("links").alias("links"))
    known = (nodes.select("node", "copies").join(links.hint("merge"), "node", "left").join(groups.hint("merge"), "node")
             .select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"))
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return (rows.select("vec_id", "node").join(known.hint("merge"), "node", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                    F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")))
