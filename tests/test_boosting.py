"""Boosted trees on numbers made up for the test."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from claimlens.operators.boosting import (Block, BoostedTrees, Boosting, Level, advanced, divided, finished, fit_trees, grow_tree, histogram,
                                          sampled)

EXACT = Boosting(trees=20, depth=3, learning_rate=0.3, row_sample=1.0, feature_sample=1.0)


@pytest.fixture(scope="module")
def points(spark):
    rng = np.random.default_rng(1)
    frame = pd.DataFrame({"x": rng.integers(0, 40, 3000).astype(float), "kind": rng.choice(["a", "b", "c"], 3000)})
    frame["y"] = frame["x"] / 10 + frame["kind"].map({"a": 3, "b": 0, "c": 5})
    frame.loc[::10, "x"] = np.nan
    frame.loc[::10, "y"] = 20.0
    rows = [(None if np.isnan(x) else x, kind, y) for x, kind, y in frame.itertuples(index=False)]
    return spark.createDataFrame(rows, "x double, kind string, y double").cache()


def error(model, points):
    return points.select(F.avg((model.score() - F.col("y")) ** 2)).first()[0]


def test_tasks_side_by_side_learn_what_one_task_learns(points):
    one, many = (fit_trees(points, ["x"], ["kind"], F.col("y"), params=EXACT, tasks=n) for n in (1, 3))
    assert error(one, points) < 0.1
    assert error(many, points) == pytest.approx(error(one, points), rel=0.05)
    assert many.importance == pytest.approx(one.importance, rel=0.01)


def test_jobs_do_not_grow_with_the_trees(spark, points):
    def jobs(trees: int) -> int:
        group = f"boosting-{trees}"
        spark.sparkContext.setJobGroup(group, group)
        fit_trees(points, ["x"], ["kind"], F.col("y"), params=Boosting(trees=trees, depth=3))
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert jobs(2) == jobs(30)


def test_jobs_do_not_grow_with_the_trees_of_a_larger_table(spark):
    rows = spark.range(260_000).select((F.col("id") % 40).cast("double").alias("x"), (F.col("id") % 40 + F.col("id") % 3).alias("y"))

    def jobs(trees: int) -> int:
        group = f"larger-{trees}"
        spark.sparkContext.setJobGroup(group, group)
        fit_trees(rows, ["x"], [], F.col("y"), params=Boosting(trees=trees, depth=2))
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert jobs(1) == jobs(4)


def test_rows_go_on_from_the_nodes_they_reached():
    rng = np.random.default_rng(3)
    codes, starts, params = rng.integers(0, 20, (3, 5000)).astype(np.uint8), np.arange(4) * 20, Boosting(depth=4)
    block = Block(0, codes, codes[0] * codes[1] / 10.0, np.ones(5000), np.zeros(5000))
    kept, levels = sampled(block, params, False, 0), []

    def count(at):
        found = histogram(kept, at)
        assert (found == histogram(sampled(block, params, False, 0), at)).all()
        levels.append(at.level)
        return found

    grow_tree(0, params, starts, count)
    assert levels == [0, 1, 2, 3]


def test_inputs_counted_two_by_two_have_the_sums_of_each():
    rng = np.random.default_rng(4)
    codes, starts = rng.integers(0, 6, (3, 20_000)).astype(np.uint8), np.arange(4) * 6
    block = Block(0, codes, rng.random(20_000), rng.random(20_000), np.zeros(20_000))
    sample = sampled(block, Boosting(), False, 0)
    found = histogram(sample, Level(starts, np.arange(3), np.full(127, -1), 0, np.zeros(1, int)))
    assert len(sample.pairs) == 1
    for sums, slope in zip(found, sample.slopes):
        assert sums[0] == pytest.approx(np.concatenate([np.bincount(line, slope, 6) for line in codes]))


def test_a_tree_adds_the_values_of_the_leaves_that_its_sample_reached():
    rng = np.random.default_rng(5)
    codes, starts, params = rng.integers(0, 20, (3, 450_000)).astype(np.uint8), np.arange(4) * 20, Boosting(depth=3)
    parts = divided(Block(0, codes, codes[0] + codes[1] / 9.0, np.ones(450_000), np.zeros(450_000)))
    assert len(parts) == 3 and (np.concatenate([part.codes for part in parts], axis=1) == codes).all()
    samples = [sampled(part, params, False, 0) for part in parts]
    split, value, _ = grow_tree(0, params, starts, lambda at: sum(histogram(sample, at) for sample in samples))
    for part, sample in zip(parts, samples):
        once = finished(part, sample, split, value, starts, 3).margin
        assert len(set(once)) > 4 and (once == advanced(part, [(split, value)], starts, 3).margin).all()


def test_unseen_categories_and_saved_models(spark, points):
    model = fit_trees(points, ["x"], ["kind"], F.col("y"), params=EXACT)
    again = BoostedTrees.from_json(model.to_json())
    odd = spark.createDataFrame([(None, None), (3.0, "new"), (float("nan"), "a")], "x double, kind string")
    scores = [r[0] for r in odd.select(model.score()).collect()]
    assert np.isfinite(scores).all() and scores == [r[0] for r in odd.select(again.score()).collect()]
    assert scores[2] == pytest.approx(20, abs=0.5)


def test_log_odds_of_a_rare_class(spark):
    rows = spark.createDataFrame([(float(i % 50), int(i % 50 == 7)) for i in range(2000)], "x double, hit int")
    model = fit_trees(rows, ["x"], [], F.col("hit"), F.when(F.col("hit") == 1, 49).otherwise(1), EXACT, logistic=True)
    assert rows.where((model.score() > 0) != (F.col("hit") == 1)).count() == 0
