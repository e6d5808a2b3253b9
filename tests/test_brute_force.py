"""Queries without reference SQL, checked against brute-force pandas/numpy versions."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from claimlens.plans import modeling as M
from claimlens.plans import peers, quality
from claimlens.plans.layers import Layers
from claimlens.sources.storage import Workspace


@pytest.fixture(scope="module")
def lay(spark, data_dir):
    return Layers.from_folder(spark, os.path.join(data_dir, "sf0.01"), workspace=Workspace.fresh(spark, "brute"))


def _q(x, p):
    return float(np.quantile(np.asarray(x, dtype=float), p)) if len(x) else None


def test_state_peer_benchmark(lay):
    py = lay.provider_year.toPandas()
    got = peers.provider_benchmark(lay.provider_year, "provider_state").toPandas().set_index(
        ["rendering_npi", "source_year"])
    peers_df = py[py["provider_state"].notna() & (py["provider_state"] != "") & (py["payment_per_beneficiary"] > 0)]
    assert len(got) == len(peers_df)
    for (state, year), g in peers_df.groupby(["provider_state", "source_year"]):
        n = len(g)
        rows = got.loc[list(zip(g["rendering_npi"], g["source_year"]))]
        assert (rows["peer_group_size"] == n).all()
        if n < 30:
            assert rows["specialty_median_payment_per_beneficiary"].isna().all()
            continue
        x = g["payment_per_beneficiary"].to_numpy()
        med = _q(x, 0.5)
        mad = _q(np.abs(x - med), 0.5)
        assert rows["specialty_median_payment_per_beneficiary"].to_numpy() == pytest.approx(np.full(n, med))
        assert rows["specialty_p90_payment_per_beneficiary"].to_numpy() == pytest.approx(np.full(n, _q(x, 0.9)))
        rank = (g["payment_per_beneficiary"].rank(method="min") - 1) / (n - 1)
        assert rows["percentile_rank_payment_per_beneficiary"].to_numpy() == pytest.approx(rank.to_numpy())
        if mad > 0:
            z = 0.6745 * (x - med) / mad
            assert rows["robust_z_payment_per_beneficiary"].to_numpy() == pytest.approx(z)
        s = g["payment_per_service"]
        pr_s = (s.rank(method="min", na_option="bottom") - 1) / (n - 1)
        assert rows["percentile_rank_payment_per_service"].to_numpy() == pytest.approx(pr_s.to_numpy())


def test_specialty_box_stats(lay):
    py = lay.provider_year.toPandas()
    sy = lay.specialty_year.toPandas()
    year = sy["source_year"].max()
    top = sy[sy["source_year"] == year].sort_values(["provider_count", "provider_specialty"],
                                                    ascending=[False, True]).head(10)["provider_specialty"]
    got = quality.specialty_box_stats(lay.provider_year, lay.specialty_year).toPandas().set_index("provider_specialty")
    assert set(got.index) <= set(top)
    for spec in got.index:
        v = py[(py["source_year"] == year) & (py["provider_specialty"] == spec)]["payment_per_beneficiary"]
        v = v[(v >= 0) & (v <= 2000)].to_numpy()
        q1, med, q3 = _q(v, 0.25), _q(v, 0.5), _q(v, 0.75)
        r = got.loc[spec]
        assert (r["n"], r["q1"], r["median"], r["q3"]) == (len(v), pytest.approx(q1), pytest.approx(med),
                                                           pytest.approx(q3))
        assert r["lower_whisker"] == pytest.approx(v[v >= q1 - 1.5 * (q3 - q1)].min())
        assert r["upper_whisker"] == pytest.approx(v[v <= q3 + 1.5 * (q3 - q1)].max())
    assert list(got.sort_values("rank")["median"]) == sorted(got["median"])


def test_regression_metrics(spark):
    a = np.array([10.0, 20.0, 30.0, 45.0])
    p = np.array([12.0, 18.0, 33.0, 40.0])
    df = spark.createDataFrame(pd.DataFrame({"actual_value": a, "predicted_value": p}))
    r = M.regression_metrics(df).first()
    assert r["n"] == 4 and r["mae"] == pytest.approx(np.abs(a - p).mean())
    assert r["rmse"] == pytest.approx(np.sqrt(((a - p) ** 2).mean()))
    assert r["r2"] == pytest.approx(1 - ((a - p) ** 2).sum() / ((a - a.mean()) ** 2).sum())
