"""Similar practices, unusual practices, payment forecasts and cutoffs, on invented providers."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from claimlens.jobs.models import forecast_run
from claimlens.operators.isolation import isolation_scores, mean_search_paths
from claimlens.plans import cutoffs, forecast
from claimlens.plans.similarity import searcher, similar_practices
from claimlens.sources.storage import Workspace


def mixes(rng) -> dict[str, dict[str, float]]:
    """90 random mixes, 12 providers with the same mix at different volumes, and one with a code of its own."""
    made = {f"r{i:02d}": {f"c{c}": float(rng.integers(1, 100)) for c in rng.choice(25, rng.integers(1, 6), replace=False)} for i in range(90)}
    made |= {f"s{i:02d}": {"c1": 3.0 * (i + 1), "c2": 4.0 * (i + 1)} for i in range(12)}
    return made | {"lone": {"other": 5.0}}


@pytest.mark.parametrize("cell_rows", [1000, 12])
def test_similar_practices_against_all_pairs(spark, cell_rows):
    k, made = 5, mixes(np.random.default_rng(3))
    lines = [(n, c, p) for n, mix in made.items() for c, p in mix.items()] + [("r00", "c24", None), ("unpaid", "c1", 0.0), ("s00", None, 9.0)]
    cost = {n: None if i % 7 == 0 else float(i) for i, n in enumerate(made)}
    got = similar_practices(spark.createDataFrame(lines, "rendering_npi string, hcpcs_code string, est_total_medicare_payment double"),
                            spark.createDataFrame(list(cost.items()), "rendering_npi string, payment_per_beneficiary double"),
                            Workspace.fresh(spark, "test"), k=k, cell_rows=cell_rows).collect()

    def cosine(a: dict, b: dict) -> float:
        return sum(a[c] * b.get(c, 0) for c in a) / np.sqrt(sum(x * x for x in a.values()) * sum(x * x for x in b.values()))

    for name, mix in made.items():
        mine = [r for r in got if r["rendering_npi"] == name]
        best = sorted((s for n, other in made.items() if n != name and (s := cosine(mix, other)) > 0), reverse=True)[:k]
        assert sorted((r["similarity"] for r in mine), reverse=True) == pytest.approx(best)
        assert len({r["similar_npi"] for r in mine} - {name}) == len(mine)
        known = [cost[r["similar_npi"]] for r in mine if cost[r["similar_npi"]] is not None]
        for r in mine:
            assert r["similarity"] == pytest.approx(cosine(mix, made[r["similar_npi"]]))
            assert r["similar_payment_per_beneficiary"] == cost[r["similar_npi"]]
            expected = cost[name] / np.median(known) if known and np.median(known) and cost[name] is not None else None
            assert r["cost_ratio"] == pytest.approx(expected)
    assert {r["rendering_npi"] for r in got} == set(made) - {"lone"}


def test_a_visit_brings_back_only_what_can_enter_the_list():
    cost = "payment_per_beneficiary"
    mix = lambda key, angle, members, least: {"mix_key": key, "codes": ["a", "b"], "weights": [np.cos(angle), np.sin(angle)],
                                              "members": members, "least": least}
    cell = [mix(f"m{i}", i / 10, [{"npi": f"n{i}", cost: 1.0}], None) for i in range(8)]
    found = searcher(5)(pd.DataFrame([*cell, mix("first", 0, None, 0.0), mix("later", 0, None, np.cos(0.15))])).set_index("mix_key")["found"]
    assert [other["npi"] for other in found["first"]] == [f"n{i}" for i in range(6)]
    assert [other["npi"] for other in found["later"]] == ["n0", "n1"]


def test_isolation_scores_do_not_depend_on_blocks(spark):
    rng = np.random.default_rng(4)
    rows = [(f"{i}", group, float(a), float(b)) for group in ("x", None) for i, (a, b) in enumerate(rng.integers(0, 6, (200, 2)))]
    rows += [("far", "x", 40.0, -30.0), ("only", "y", 1.0, 1.0)] + [(f"same{i}", "z", 2.0, 2.0) for i in range(9)]
    df = spark.createDataFrame(rows, "id string, kind string, a double, b double")
    score = lambda size: {(r["id"], r["kind"]): r["anomaly_score"]
                          for r in isolation_scores(df, ["kind"], ["id", "kind"], ["a", "b"], trees=40, block_rows=size).collect()}
    whole = score(50_000)
    assert whole == score(30) and len(whole) == len(rows)
    assert max(whole, key=whole.get) == ("far", "x") and whole["far", "x"] > 0.7
    assert all(s == pytest.approx(0.5) for (_, kind), s in whole.items() if kind in ("y", "z"))
    by_profile = {}
    for name, kind, a, b in rows:
        assert by_profile.setdefault((kind, a, b), whole[name, kind]) == whole[name, kind]


def test_mean_search_paths_by_hand():
    # Two rows are told apart by one step; three need 2 * (1 + 1/2) - 4/3.
    assert mean_search_paths(3) == pytest.approx([0, 0, 1, 5 / 3])


def provider_years(spark, last_factor: float = 2.0):
    """30 providers whose payments double each year; only the last year's factor varies.  One skips 2021."""
    factors = {2019: 1, 2020: 2, 2021: 4, 2022: 4 * last_factor}
    rows = [(f"{i:02d}", y, "Cardiology" if i % 2 else None, "CA", "I", True, 1.0, 3, 5, 100.0 * (i + 1) * f)
            for i in range(30) for y, f in factors.items() if (i, y) != (7, 2021)]
    return spark.createDataFrame(rows, "rendering_npi string, source_year int, provider_specialty string, provider_state string, "
                                       "provider_entity_type string, is_medicare_participating boolean, provider_ruca_code double, "
                                       "distinct_hcpcs_codes bigint, service_line_count bigint, provider_total_medicare_payment double")


def test_forecast_continues_steady_growth_and_never_sees_its_year(spark):
    def run(factor):
        ws = forecast_run(forecast.yearly_steps(provider_years(spark, factor)), Workspace.fresh(spark, "test"))
        return ws, {(r["rendering_npi"], r["target_year"]): r for r in ws.read("payment_forecast").collect()}

    ws, steady = run(2.0)
    assert len(steady) == 29 + 30 and ("07", 2022) not in steady
    for (_, year), r in steady.items():
        assert r["predicted_payment"] == pytest.approx(2 * r["last_payment"], rel=0.02)
        assert r["actual_payment"] == (None if year == 2023 else pytest.approx(2 * r["last_payment"]))
    errors = {r["method"]: r for r in ws.read("forecast_errors").collect()}
    assert errors["growth model"]["mae"] < 0.05 * errors["last payment"]["mae"]
    assert errors["last payment"]["median_factor"] == pytest.approx(2, rel=0.01)
    _, changed = run(50.0)
    assert all(changed[key]["predicted_payment"] == r["predicted_payment"] for key, r in steady.items() if key[1] == 2022)


def test_forecast_needs_a_pair_of_years(spark):
    with pytest.raises(ValueError, match="adjacent years"):
        forecast_run(forecast.yearly_steps(provider_years(spark).where("source_year > 2020")), Workspace.fresh(spark, "test"))


def test_best_cutoff_by_hand(spark):
    rows = [(0.9, 1.0), (0.8, 0.0), (0.7, 1.0), (0.7, 1.0), (0.4, 0.0), (0.4, 0.0), (0.1, 1.0)]
    scored = spark.createDataFrame(rows, "predicted_probability double, actual_value double").withColumn("source_year", F.lit(2022))
    best = cutoffs.best_cutoff(cutoffs.cutoff_candidates(scored)).first()
    assert tuple(best) == pytest.approx((0.7, 0.75, 0.75, 0.75))
    result = {r["cutoff_kind"]: tuple(r)[2:] for r in cutoffs.cutoff_results(scored, 0.9).collect()}
    assert result["default"] == pytest.approx((0.5, 3, 1, 1, 2, 0.75, 0.75, 0.75))
    assert result["tuned"] == pytest.approx((0.9, 1, 0, 3, 3, 1, 0.25, 0.4))
    # One hit at the top and two hits among three reach the same F1; the greater cutoff wins.
    tie = spark.createDataFrame([(0.9, 1.0), (0.5, 0.0), (0.5, 0.0), (0.5, 1.0)], "predicted_probability double, actual_value double")
    assert cutoffs.best_cutoff(cutoffs.cutoff_candidates(tie)).first()["cutoff"] == 0.9
