"""A whole model run on invented providers with a planted signal, and the tables and reports built from it.

In every year 4 of 40 providers are organizations, and these are paid ten times
as much, so the entity type alone tells who belongs to the costliest tenth.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimlens.jobs import models, star
from claimlens.jobs.models import ModelRun, train_and_score, tune_cutoff
from claimlens.operators import curves
from claimlens.plans import cutoffs, measures, practice, quality, reports
from claimlens.plans import modeling as M
from claimlens.plans.layers import Layers
from claimlens.sources.storage import Workspace
from tests.builders import catalog, landing

YEARS = (2021, 2022, 2023)
SMALL = M.Boosting(trees=4, depth=2, learning_rate=0.5)


def costly(i: int) -> bool:
    return i % 10 == 0


@pytest.fixture(scope="module")
def run(spark) -> ModelRun:
    rows = [{"Rndrng_NPI": f"{i:010d}", "year": y, "Avg_Mdcr_Pymt_Amt": str((10 + i / 10) * (10 if costly(i) else 1)),
             "Rndrng_Prvdr_Ent_Cd": "O" if costly(i) else "I"} for i in range(40) for y in YEARS]
    space = Workspace.fresh(spark, "test")
    lay = Layers(spark, landing(spark, rows), catalog(spark, list(YEARS)), workspace=space)
    return train_and_score(spark, lay, space, SMALL, SMALL)


def test_classifier_finds_the_costliest_tenth(run):
    found = run.table("high_cost_predictions").collect()
    assert len(found) == 40 and {r["source_year"] for r in found} == {2023}
    for r in found:
        assert r["actual_value"] == r["predicted_label"] == costly(int(r["rendering_npi"]))
        assert (r["predicted_probability"] >= 0.5) == costly(int(r["rendering_npi"]))


def test_importance_names_the_planted_signal(run):
    found = run.table("feature_importance").collect()
    first = {r["model"]: r["feature"] for r in found if r["rank"] == 1}
    assert first[M.MODEL_HIGH_COST] == "provider_entity_type"
    for model in (M.MODEL_PAYMENT, M.MODEL_HIGH_COST):
        assert sum(r["importance"] for r in found if r["model"] == model) == pytest.approx(1)


def test_a_reloaded_model_scores_as_before(run):
    lay = run.workspace
    features = M.payment_features(lay.read("provider_year"), lay.read("provider_benchmark")).where("source_year = 2023")
    again = {r["rendering_npi"]: r["predicted_value"] for r in M.score_payment_model(run.model("payment"), features).collect()}
    stored = {r["rendering_npi"]: r["predicted_value"] for r in run.table("payment_predictions").collect()}
    assert len(again) == 40 and again == stored


@pytest.mark.parametrize("job", [star.prediction_detail, models.score_saved_model])
def test_tables_beside_a_new_model_are_built_once(spark, data_dir, run, monkeypatch, job):
    written, write = [], Workspace.write

    def noted(self, df, name, *args):
        written.append(name)
        return write(self, df, name, *args)

    def trained(spark, lay, *args):
        assert lay.provider_year.columns and lay.provider_benchmark.columns
        return run

    monkeypatch.setattr(Workspace, "write", noted)
    monkeypatch.setattr(models, "train_and_score", trained)
    assert job(spark, f"{data_dir}/sf0.001").columns
    assert written.count("provider_year") == written.count("provider_benchmark") == 1


def test_predictions_and_metrics_agree(run):
    rows = run.table("model_predictions").collect()
    paid = [r for r in rows if r["model"] == M.MODEL_PAYMENT]
    flagged = [r for r in rows if r["model"] == M.MODEL_HIGH_COST]
    assert len(paid) == len(flagged) == 40
    assert all(r["predicted_probability"] is None for r in paid) and sum(r["predicted_value"] for r in flagged) == 4
    actual, predicted = (np.array([r[c] for r in paid]) for c in ("actual_value", "predicted_value"))
    # 20 services at the line's average payment.
    assert sorted(actual) == pytest.approx(sorted(20 * (10 + i / 10) * (10 if costly(i) else 1) for i in range(40)))
    error = actual - predicted
    expected = {"MAE": np.abs(error).mean(), "RMSE": np.sqrt((error ** 2).mean()), "R2": 1 - (error ** 2).sum() / ((actual - actual.mean()) ** 2).sum(),
                "PRECISION": 1, "RECALL": 1, "F1": 1, "ROC AUC": 1, "PR AUC": 1}
    metrics = run.table("model_metrics")
    assert {r["metric"]: r["value"] for r in metrics.collect()} == pytest.approx(expected)
    card = measures.model_scorecard(metrics).first()
    assert sorted(card) == pytest.approx(sorted(expected.values())) and len(card) == 8


def test_cutoff_is_tuned_on_the_year_before(run):
    tuned = tune_cutoff(run, SMALL)
    assert {r[0] for r in run.table("validation_predictions").select("source_year").distinct().collect()} == {2022}
    both = run.table("validation_predictions").unionByName(run.table("high_cost_predictions"))
    rows = cutoffs.cutoff_results(both, tuned).collect()
    assert {(r["source_year"], r["cutoff_kind"]) for r in rows} == {(y, kind) for y in (2022, 2023) for kind in ("default", "tuned")}
    assert all(r["true_positives"] + r["false_negatives"] == 4 and r["false_positives"] + r["true_negatives"] == 36 for r in rows)
    assert all(r["f1"] == 1 for r in rows if r["source_year"] == 2022)


def test_organizations_stand_out_among_equal_practices(run):
    py, bench = run.workspace.read("provider_year"), run.workspace.read("provider_benchmark")
    found = practice.multivariate_outliers(M.high_cost_features(py, bench), py, bench)
    rows = found.collect()
    assert len(rows) == 120
    for r in rows:
        assert r["flag_multivariate_method"] == r["is_high_cost_outlier"] == costly(int(r["rendering_npi"]))
    for r in practice.multivariate_agreement(found, bench).collect():
        assert r["both"] + r["profile_only"] == 12 and r["payment_only"] + r["neither"] == 108


def test_reports_of_predictions(spark):
    rows = [("1", 2023, M.MODEL_PAYMENT, 100.0, 80.0, None), ("2", 2023, M.MODEL_PAYMENT, 50.0, 90.0, None),
            ("1", 2023, M.MODEL_HIGH_COST, 1.0, 0.0, 0.25), ("3", 2023, M.MODEL_HIGH_COST, 0.0, 1.0, 0.75)]
    predictions = spark.createDataFrame(rows, "rendering_npi string, source_year int, model string, actual_value double, "
                                              "predicted_value double, predicted_probability double")
    assert tuple(measures.prediction_measures(predictions).first()) == (2023, 85.0, 75.0, 0.5)
    names = spark.createDataFrame([("1", "One"), ("2", "Two"), ("9", "Nine")], "rendering_npi string, provider_name string")
    detail = reports.prediction_detail(predictions, names).collect()
    assert len(detail) == 4
    assert {(r["rendering_npi"], r["provider_name"]) for r in detail} == {("1", "One"), ("2", "Two"), ("3", None)}


def test_precision_and_recall_by_hand(spark):
    # 3 hits, 1 false alarm, 2 misses, 4 rightly left alone.
    pairs = [(1.0, 1)] * 3 + [(0.0, 1)] + [(1.0, 0)] * 2 + [(0.0, 0)] * 4
    got = curves.precision_recall_f1(spark.createDataFrame(pairs, "actual double, predicted int"), "actual", "predicted").first()
    assert tuple(got) == pytest.approx((0.75, 0.6, 2 / 3, 0.5))


def test_leaky_inputs_explain_what_clean_ones_cannot(spark):
    rng = np.random.default_rng(5)
    rows = [(f"{i:010d}", 2023, float(p), int(p), float(p), float(p), 3, int(rng.integers(1, 9)), 1.0) for i, p in enumerate(rng.integers(10, 5000, 600))]
    rows += [("old", 2022, 1.0, 1, 1.0, 1.0, 3, 3, 1.0), ("unpaid", 2023, 0.0, 1, 1.0, 1.0, 3, 3, 1.0)]
    py = spark.createDataFrame(rows, "rendering_npi string, source_year int, provider_total_medicare_payment double, provider_total_services bigint, "
                                     "payment_per_beneficiary double, payment_per_service double, distinct_hcpcs_codes bigint, "
                                     "service_line_count bigint, provider_ruca_code double")
    got = {r["feature_set"]: r for r in M.leakage_ablation(py, 2023, M.Boosting(trees=10, depth=3, learning_rate=0.3)).collect()}
    assert got["leaky"]["r2"] > 0.9 and got["clean"]["r2"] < 0.2
    assert all(r["train_rows"] + r["test_rows"] == 600 for r in got.values())


def test_histograms_count_reliable_rows_only(spark):
    rows = [(True, 0.0, -5.0), (True, 0.5, 20.0), (True, 1.0, 7.5), (True, 1.0, -5.1), (True, 0.5, 21.0), (True, 0.0, None), (False, 0.5, 1.0)]
    bench = spark.createDataFrame(rows, "benchmark_reliable boolean, percentile_rank_payment_per_beneficiary double, robust_z_payment_per_beneficiary double")
    total = lambda df: df.agg(F.sum("row_count")).first()[0]
    assert total(quality.rank_histogram(bench, 10)) == 6
    assert total(quality.robust_z_histogram(bench, 10)) == 3


def test_class_balance_by_hand(spark):
    got = quality.class_balance(spark.createDataFrame([(0,)] * 6 + [(1,)] * 2, "is_high_cost_p90 int")).collect()
    assert {tuple(r) for r in got} == {(0, 6, 0.75), (1, 2, 0.25)}
