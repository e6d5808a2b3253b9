"""Comparing the members of one bucket in blocks, without holding or emitting all of its pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NO_NODE = np.iinfo(np.int64).max


def sorted_runs(frames: Iterator[pd.DataFrame], keys: int) -> Iterator[list[np.ndarray]]:
    """Runs of rows that agree on the first ``keys`` columns, as one array per column.

    The rows must arrive sorted by those columns; a run may span several frames.
    """
    held: list[np.ndarray] | None = None
    for frame in frames:
        columns = [frame[c].to_numpy() for c in frame.columns]
        if held is not None:
            columns = [np.concatenate(pair) for pair in zip(held, columns)]
        if not len(columns[0]):
            continue
        changes = np.any([c[1:] != c[:-1] for c in columns[:keys]], axis=0)
        bounds = [0, *(np.flatnonzero(changes) + 1).tolist()]
        for start, end in zip(bounds[:-1], bounds[1:]):
            yield [c[start:end] for c in columns]
        held = [c[bounds[-1]:] for c in columns]
    if held is not None:
        yield held


def linked_stars(near: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Connect what a comparison of ``left`` with ``right`` nodes links, by one edge per node.

    ``near[i, j]`` says whether left node i and right node j are linked.  Every
    linked node gets an edge to the smallest node of its group in this
    comparison, so the edges keep the links' connectivity in linear size.
    """
    rows, cols = near.any(axis=1), near.any(axis=0)
    near, left, right = near[np.ix_(rows, cols)], left[rows], right[cols]
    a, b = left, right
    while near.size:
        b2 = np.minimum(b, np.where(near, a[:, None], NO_NODE).min(axis=0))
        a2 = np.minimum(a, np.where(near, b2[None, :], NO_NODE).min(axis=1))
        if np.array_equal(a, a2) and np.array_equal(b, b2):
            break
        a, b = a2, b2
    nodes, roots = np.concatenate([left, right]), np.concatenate([a, b])
    kept = nodes != roots
    return nodes[kept], roots[kept]


def block_of(key: Column, members: Column, block_rows: int) -> tuple[Column, Column]:
    """The block of a bucket that a member falls in, and how many blocks the bucket has."""
    blocks = F.ceil(members / F.lit(block_rows)).cast("int")
    return F.pmod(F.xxhash64(key), blocks).cast("int"), blocks


def gathered(frame: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of each key together in one task, sorted, with the key columns first."""
    rest = [c for c in frame.columns if c not in keys]
    return frame.select(*keys, *rest).repartition(*keys).sortWithinPartitions(*keys)
