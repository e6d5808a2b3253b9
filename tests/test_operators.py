"""Generic operators against brute-force computations on small invented data."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimlens.operators.histogram import equal_width_histogram
from claimlens.operators.positions import exact_quantiles, ordered_positions, percent_rank, running_totals
from claimlens.operators.profile import correlation_matrix, describe


def _quantile(xs, p):
    xs = sorted(xs)
    if not xs:
        return None
    h = (len(xs) - 1) * p
    lo = math.floor(h)
    return xs[lo] if lo + 1 >= len(xs) else xs[lo] + (xs[lo + 1] - xs[lo]) * (h - lo)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]),
                          st.one_of(st.none(), st.integers(-5, 5).map(float))), min_size=1, max_size=60))
def test_positions_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, v double")
    got = ordered_positions(df, ["k"], "v").select("k", "v", percent_rank().alias("pr")).collect()
    pdf = pd.DataFrame(rows, columns=["k", "v"])
    for r in got:
        g = pdf[pdf["k"].isna()] if r["k"] is None else pdf[pdf["k"] == r["k"]]
        n = len(g)
        smaller = (g["v"] < r["v"]).sum() if r["v"] is not None else g["v"].notna().sum()
        assert r["pr"] == pytest.approx(smaller / (n - 1) if n > 1 else 0.0)
    q = {r["k"]: r for r in exact_quantiles(df, ["k"], "v", {"p50": 0.5, "p90": 0.9}).collect()}
    for k, g in pdf.groupby("k", dropna=False):
        key = None if (isinstance(k, float) and math.isnan(k)) else k
        vals = g["v"].dropna().tolist()
        for name, p in (("p50", 0.5), ("p90", 0.9)):
            exp = _quantile(vals, p)
            assert (q[key][name] is None) if exp is None else q[key][name] == pytest.approx(exp)


def test_positions_do_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(7)
    data = [("hot" if rng.random() < 0.7 else f"c{i % 5}", float(rng.integers(0, 50))) for i in range(3000)]
    df = spark.createDataFrame(data, "k string, v double")
    results = []
    for parts in ("2", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        results.append(sorted(tuple(r) for r in exact_quantiles(df, ["k"], "v", {"q": 0.37}).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_running_totals(spark):
    df = spark.createDataFrame([(float(i), i % 3) for i in range(200)], "s double, c long")
    got = {r["s"]: r["cum_c"] for r in running_totals(df, [F.col("s").desc()], ["c"]).collect()}
    running = 0
    for i in reversed(range(200)):
        running += i % 3
        assert got[float(i)] == running


def test_histogram_counts_and_edges(spark):
    vals = [0.0, 1.0, 2.5, 10.0, 10.0, None]
    h = equal_width_histogram(spark.createDataFrame([(v,) for v in vals], "v double"), "v", 4).orderBy("bin").collect()
    assert [r["row_count"] for r in h] == [2, 1, 0, 2]
    assert h[0]["bin_lower"] == 0.0 and h[-1]["bin_upper"] == 10.0


def test_histogram_single_value(spark):
    h = equal_width_histogram(spark.createDataFrame([(3.0,), (3.0,)], "v double"), "v", 3).orderBy("bin").collect()
    assert [r["row_count"] for r in h] == [2, 0, 0]


def test_describe_matches_pandas(spark):
    rows = [(1.0, "x", True), (2.0, "y", True), (None, "y", False), (4.0, None, None), (10.0, "x", True)]
    df = spark.createDataFrame(rows, "a double, t string, b boolean")
    d = {r["column_name"]: r for r in describe(df).collect()}
    a = pd.Series([1.0, 2.0, 4.0, 10.0])
    assert d["a"]["count"] == 4 and d["a"]["mean"] == pytest.approx(a.mean())
    assert d["a"]["stddev"] == pytest.approx(a.std()) and d["a"]["p25"] == pytest.approx(a.quantile(0.25))
    assert d["t"]["distinct_count"] == 2 and d["t"]["mode"] == "x" and d["t"]["freq"] == 2
    assert d["b"]["mode"] == "true" and d["b"]["count"] == 4


def test_correlation_handles_constants_and_pairs(spark):
    rows = [(1.0, 2.0, 5.0), (2.0, 4.1, 5.0), (3.0, 5.9, 5.0), (None, 1.0, 5.0)]
    c = {(r["feature_a"], r["feature_b"]): r["correlation"]
         for r in correlation_matrix(spark.createDataFrame(rows, "x double, y double, k double"),
                                     ["x", "y", "k"]).collect()}
    assert len(c) == 9
    assert c[("x", "y")] == pytest.approx(np.corrcoef([1, 2, 3], [2, 4.1, 5.9])[0, 1])
    assert c[("x", "x")] == 1.0 and c[("k", "k")] is None and c[("x", "k")] is None


def test_repeated_value_spread_over_partitions(spark):
    """One value repeated on most rows of a group is split across tasks and still ranked exactly."""
    rng = np.random.default_rng(5)
    n = 6000
    keys = np.where(rng.random(n) < 0.5, "hot", "cold")
    vals = np.where(rng.random(n) < 0.6, 31.5, np.round(rng.random(n) * 100, 0))
    df = spark.createDataFrame(pd.DataFrame({"k": keys, "v": vals}))
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = ordered_positions(df, ["k"], "v").select("k", "v", "_pos", percent_rank().alias("pr")).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for _, g in got.groupby("k"):
        expected = (g["v"].rank(method="min") - 1) / (len(g) - 1)
        assert np.allclose(expected.values, g["pr"].values)
        assert sorted(g["_pos"]) == list(range(len(g)))
