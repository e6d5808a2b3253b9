"""Isolation forest scores within groups: how easily random splits set a row apart from its group.

Each group has its own forest, grown from at most about ``sample_rows`` of its rows,
chosen by hash.  Large groups are scored in blocks, and every block grows the same
forest from the same sample, so no task holds more than a block and no forest
passes through the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.operators.joins import join_on_keys, sized

SCORE = "anomaly_score"
_HASH_RANGE = 1 << 40


def mean_search_paths(n: int) -> np.ndarray:
    """Mean path of an unsuccessful search in a binary search tree over 0, 1, ... n rows."""
    rows = np.arange(1, n + 1)
    harmonic = np.cumsum(1 / rows) - 1 / rows  # sum of 1/i for i below the number of rows
    return np.concatenate([[0.0], 2 * harmonic - 2 * (rows - 1) / rows])


def anomaly_scores(sample: np.ndarray, points: np.ndarray, trees: int, tree_rows: int, seed: int) -> np.ndarray:
    """Scores between 0 and 1 of ``points`` in a forest grown from ``sample``; higher is more unusual.

    The order of the sample's rows doesn't matter.  Without any difference in the sample all scores are 0.5.
    """
    rng = np.random.default_rng(seed)
    sample = sample[np.lexsort(sample.T)]
    tree_rows = min(tree_rows, len(sample))
    paths = mean_search_paths(tree_rows)
    if paths[-1] == 0:
        return np.full(len(points), 0.5)
    deepest = int(np.ceil(np.log2(tree_rows)))
    distinct, places = np.unique(points, axis=0, return_inverse=True)
    total = np.zeros(len(distinct))
    for _ in range(trees):
        # Splits are drawn even where no point arrives, so that every block of a group grows the same trees.
        open_nodes = [(sample[rng.choice(len(sample), tree_rows, replace=False)], np.arange(len(distinct)), 0)]
        while open_nodes:
            rows, arrived, depth = open_nodes.pop()
            low, high = (rows.min(axis=0), rows.max(axis=0)) if len(rows) else (0, 0)
            splittable = np.flatnonzero(high > low)
            if depth == deepest or not len(splittable):
                total[arrived] += depth + paths[len(rows)]
                continue
            column = splittable[rng.integers(len(splittable))]
            cut = rng.uniform(low[column], high[column])
            row_side, point_side = rows[:, column] <= cut, distinct[arrived, column] <= cut
            open_nodes += [(rows[row_side], arrived[point_side], depth + 1), (rows[~row_side], arrived[~point_side], depth + 1)]
    return np.exp2(-total / trees / paths[-1])[places.ravel()]


def isolation_scores(df: DataFrame, group: list[str], row_key: list[str], profile: list[str], trees: int = 100,
                     tree_rows: int = 256, sample_rows: int = 4096, block_rows: int = 50_000, seed: int = 17) -> DataFrame:
    """``row_key`` and the score of each row among the rows of its ``group``, by the numeric ``profile`` columns.

    ``row_key`` identifies a row.  Profiles must not be null; groups may be.
    """
    sizes = sized(df.groupBy(*group).agg(F.count(F.lit(1)).alias("_rows")))  # one row per group
    blocks = F.ceil(F.col("_rows") / block_rows)
    place = F.pmod(F.xxhash64(*row_key), F.lit(_HASH_RANGE))
    in_sample = place * (F.col("_rows") / _HASH_RANGE) < sample_rows
    visit = lambda block, sampled: F.struct(block.cast("long").alias("_block"), F.lit(sampled).alias("_sampled"))
    visits = F.concat(F.array(visit(F.pmod(F.xxhash64(F.lit(seed), *row_key), blocks), False)),
                      F.when(in_sample, F.transform(F.sequence(F.lit(0), blocks - 1), lambda b: visit(b, True)))
                      .otherwise(F.array().cast("array<struct<_block:bigint,_sampled:boolean>>")))
    sent = (join_on_keys(df.select(*group, *[c for c in row_key if c not in group], *[F.col(c).cast("double").alias(f"_p_{c}") for c in profile]),
                         sizes, group)
            .select("*", F.inline(visits)).drop("_rows"))
    columns = [f"_p_{c}" for c in profile]

    def score(rows: pd.DataFrame) -> pd.DataFrame:
        sampled = rows["_sampled"].to_numpy(bool)
        own = rows.loc[~sampled]
        values = rows[columns].to_numpy(float)
        return own[row_key].assign(**{SCORE: anomaly_scores(values[sampled], values[~sampled], trees, tree_rows, seed)})

    types = dict(df.dtypes)
    schema = ", ".join([f"`{c}` {types[c]}" for c in row_key] + [f"{SCORE} double"])
    return sent.groupBy(*group, "_block").applyInPandas(score, schema)
