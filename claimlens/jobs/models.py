"""Modeling jobs: feature frames, the temporal split, training, scoring and evaluation.

Training both boosted-tree models is the expensive step.  ``model_run``
trains them once per input snapshot (the landing and catalog files, by path,
size and modification time, plus the model settings and the library code), in
two parallel threads, and saves models, predictions, importances and metrics under the
checkpoint folder; every job that consumes models reuses that run.
"""

from __future__ import annotations

import hashlib
import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators import curves
from claimlens.operators.boosting import BoostedTrees
from claimlens.plans import cutoffs, practice
from claimlens.plans import forecast as FC
from claimlens.plans import modeling as M
from claimlens.plans.layers import CATALOG_TABLE, LANDING_TABLE, Layers
from claimlens.plans.reports import year_or_latest
from claimlens.sources.storage import Workspace, checkpoint_root, finished_at, slots_by_age


def _features(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, Layers]:
    lay = Layers.from_folder(spark, folder)
    return (M.payment_features(lay.provider_year, lay.provider_benchmark),
            M.high_cost_features(lay.provider_year, lay.provider_benchmark), lay)


def payment_features(spark: SparkSession, folder: str) -> DataFrame:
    return _features(spark, folder)[0]


def high_cost_features(spark: SparkSession, folder: str) -> DataFrame:
    return _features(spark, folder)[1]


def temporal_split(spark: SparkSession, folder: str) -> DataFrame:
    """Training years, test year and row counts of both feature frames; fails with one year."""
    pay, high, _ = _features(spark, folder)
    rows = []
    for name, frame in (("payment", pay), ("high_cost", high)):
        s = M.temporal_split(frame)
        counts = frame.agg(F.count_if(F.col("source_year") < s.test_year).alias("train_rows"),
                           F.count_if(F.col("source_year") == s.test_year).alias("test_rows"))
        rows.append(counts.select(F.lit(name).alias("frame"),
                                  F.array(*[F.lit(y) for y in s.train_years]).cast("array<int>")
                                  .alias("train_years"),
                                  F.lit(s.test_year).cast("int").alias("test_year"), "train_rows", "test_rows"))
    return rows[0].unionByName(rows[1])


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    high = _features(spark, folder)[1]
    return M.class_weights(M.temporal_split(high).train)


def describe_features(spark: SparkSession, folder: str) -> DataFrame:
    from claimlens.operators.profile import describe

    return describe(payment_features(spark, folder))


def feature_correlation(spark: SparkSession, folder: str) -> DataFrame:
    from claimlens.operators.profile import correlation_matrix

    return correlation_matrix(payment_features(spark, folder), list(M.PAYMENT_NUMERIC))


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    from claimlens.plans.quality import class_balance as balance

    return balance(high_cost_features(spark, folder))


def leakage_ablation(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    lay = Layers.from_folder(spark, folder)
    return M.leakage_ablation(lay.provider_year, year)


#: Packages whose code decides what a model run holds.
MODEL_CODE = ("functions", "jobs", "operators", "plans", "sources")


@dataclass
class ModelRun:
    """Saved artifacts of one training run."""

    workspace: Workspace

    def table(self, name: str) -> DataFrame:
        return self.workspace.read(name)

    def model(self, name: str) -> BoostedTrees:
        return BoostedTrees.from_json(self.table(f"models/{name}").first()["model"])


def _code_digest() -> str:
    """Digest of the source that models depend on, so a changed pipeline never reuses an older run."""
    import claimlens

    root = Path(claimlens.__file__).parent
    h = hashlib.sha256()
    for path in sorted(p for package in MODEL_CODE for p in (root / package).rglob("*.py")):
        h.update(path.relative_to(root).as_posix().encode())
        h.update(path.read_bytes())
    return h.hexdigest()


def _snapshot(spark: SparkSession, folder: str, settings: dict) -> str:
    """Digest of the input files (path, size, modification time), the model settings and the code.

    Spark folds the file list into one number, so it may have any length.
    """
    folder = folder.rstrip("/")
    listing = (spark.read.format("binaryFile")
               .load([f"{folder}/{LANDING_TABLE}.parquet", f"{folder}/{CATALOG_TABLE}.parquet"])
               .agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())
    payload = json.dumps({"files": tuple(listing), "settings": settings, "code": _code_digest()},
                         sort_keys=True)
    return hashlib.sha256(payload.encode()).hexdigest()[:20]


def train_and_score(spark: SparkSession, lay: Layers, ws: Workspace,
                    payment_params: M.Boosting = M.PAYMENT_BOOSTING,
                    high_cost_params: M.Boosting = M.HIGH_COST_BOOSTING) -> ModelRun:
    """Fit both models on the training years, score the test year and save everything."""
    pay = M.payment_features(lay.provider_year, lay.provider_benchmark)
    high = M.high_cost_features(lay.provider_year, lay.provider_benchmark)
    pay_split, high_split = M.temporal_split(pay), M.temporal_split(high)
    pay_train = ws.write(pay_split.train, "payment_train")
    high_train = ws.write(high_split.train, "high_cost_train")

    def saved(model: BoostedTrees, name: str) -> BoostedTrees:
        ws.write(spark.createDataFrame([(model.to_json(),)], "model string"), f"models/{name}")
        return model

    with ThreadPoolExecutor(max_workers=2) as pool:
        pay_model, high_model = (pool.submit(M.fit_payment_model, pay_train, payment_params),
                                 pool.submit(M.fit_high_cost_model, high_train, high_cost_params))
        pay_model, high_model = saved(pay_model.result(), "payment"), saved(high_model.result(), "high_cost")

    pay_pred = ws.write(M.score_payment_model(pay_model, pay_split.test), "payment_predictions")
    high_pred = ws.write(M.score_high_cost_model(high_model, high_split.test), "high_cost_predictions")
    ws.write(M.model_predictions(pay_pred, high_pred), "model_predictions")
    imp = M.feature_importance(spark, pay_model, M.MODEL_PAYMENT).unionByName(
        M.feature_importance(spark, high_model, M.MODEL_HIGH_COST))
    ws.write(imp, "feature_importance")
    metrics = M.model_metrics_table(
        M.regression_metrics(pay_pred),
        curves.precision_recall_f1(high_pred, "actual_value", "predicted_label"),
        curves.roc_auc(high_pred, "predicted_probability", "actual_value"),
        curves.average_precision(high_pred, "predicted_probability", "actual_value"))
    ws.write(metrics, "model_metrics")
    facts = spark.range(1).select(
        F.array(*[F.lit(y) for y in pay_split.train_years]).cast("array<int>").alias("train_years"),
        F.lit(pay_split.test_year).cast("int").alias("test_year"),
        F.lit(pay_train.count()).alias("payment_train_rows"), F.lit(pay_pred.count()).alias("payment_test_rows"),
        F.lit(high_train.count()).alias("high_cost_train_rows"),
        F.lit(high_pred.count()).alias("high_cost_test_rows"))
    ws.write(facts, "run_facts")
    ws.write(spark.range(1), "_complete")
    return ModelRun(ws)


def _run_folders(spark: SparkSession, folder: str, payment_params: M.Boosting,
                 high_cost_params: M.Boosting) -> tuple[str, str]:
    """The run folders of this input snapshot and these settings: the one to replace, the current one."""
    settings = {"payment": asdict(payment_params), "high_cost": asdict(high_cost_params)}
    root = f"{checkpoint_root(spark)}/claimlens/models/{_snapshot(spark, folder, settings)}"
    return slots_by_age(spark, root, "_complete")


def find_model_run(spark: SparkSession, folder: str, payment_params: M.Boosting = M.PAYMENT_BOOSTING,
                   high_cost_params: M.Boosting = M.HIGH_COST_BOOSTING) -> ModelRun | None:
    """The latest completed run for this input snapshot and these settings, if one exists."""
    _, current = _run_folders(spark, folder, payment_params, high_cost_params)
    return ModelRun(Workspace(spark, current)) if finished_at(spark, f"{current}/_complete") >= 0 else None


def new_model_run(spark: SparkSession, folder: str, lay: Layers, payment_params: M.Boosting = M.PAYMENT_BOOSTING,
                  high_cost_params: M.Boosting = M.HIGH_COST_BOOSTING) -> ModelRun:
    """Train both models anew; later jobs over the same input use this run."""
    older, _ = _run_folders(spark, folder, payment_params, high_cost_params)
    return train_and_score(spark, lay, Workspace(spark, older), payment_params, high_cost_params)


def model_run(spark: SparkSession, folder: str, payment_params: M.Boosting = M.PAYMENT_BOOSTING,
              high_cost_params: M.Boosting = M.HIGH_COST_BOOSTING, lay: Layers | None = None) -> ModelRun:
    """The saved run for this input snapshot and these settings, training it when absent.

    A caller that needs the folder's tables as well passes its layers, so that they are built once.
    """
    return (find_model_run(spark, folder, payment_params, high_cost_params)
            or new_model_run(spark, folder, lay or Layers.from_folder(spark, folder), payment_params, high_cost_params))


def train_and_score_models(spark: SparkSession, folder: str) -> DataFrame:
    """Whole modeling run; returns the model metrics table."""
    return model_run(spark, folder).table("model_metrics")


def payment_regressor(spark: SparkSession, folder: str) -> DataFrame:
    return model_run(spark, folder).table("payment_predictions")


def high_cost_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return model_run(spark, folder).table("high_cost_predictions")


def score_saved_model(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    """Reload the saved payment model and score one year's feature rows (default the latest)."""
    features, _, lay = _features(spark, folder)
    run = model_run(spark, folder, lay=lay)
    rows = year_or_latest(features, year)
    return M.score_payment_model(run.model("payment"), rows).select(
        "rendering_npi", "source_year", "predicted_value")


def model_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return model_run(spark, folder).table("model_predictions")


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return M.regression_metrics(payment_regressor(spark, folder))


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return curves.precision_recall_f1(high_cost_classifier(spark, folder), "actual_value", "predicted_label")


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return curves.confusion_counts(high_cost_classifier(spark, folder), "actual_value", "predicted_label")


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    return curves.roc_points(high_cost_classifier(spark, folder), "predicted_probability", "actual_value")


def average_precision(spark: SparkSession, folder: str) -> DataFrame:
    return curves.average_precision(high_cost_classifier(spark, folder), "predicted_probability", "actual_value")


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    return model_run(spark, folder).table("feature_importance")


def model_metrics_table(spark: SparkSession, folder: str) -> DataFrame:
    return model_run(spark, folder).table("model_metrics")


def tune_cutoff(run: ModelRun, params: M.Boosting = M.HIGH_COST_BOOSTING) -> float:
    """The cutoff with the best F1 in the last year before the test year, saved with the run.

    A model of the same kind learns from the years before that one and scores it.
    The candidates' precision and recall are saved too.
    """
    ws = run.workspace
    if finished_at(ws.spark, ws.path("tuned_cutoff")) < 0:
        split = M.temporal_split(run.table("high_cost_train"))
        model = M.fit_high_cost_model(ws.write(split.train, "cutoff_train"), params)
        scored = ws.write(M.score_high_cost_model(model, split.test), "validation_predictions")
        ws.write(cutoffs.best_cutoff(ws.write(cutoffs.cutoff_candidates(scored), "cutoff_candidates")), "tuned_cutoff")
    return run.table("tuned_cutoff").first()["cutoff"]


def high_cost_cutoff(spark: SparkSession, folder: str, payment_params: M.Boosting = M.PAYMENT_BOOSTING,
                     high_cost_params: M.Boosting = M.HIGH_COST_BOOSTING) -> DataFrame:
    """Precision and recall of the high-cost model at the default cutoff and at one tuned on the year before the test year."""
    run = model_run(spark, folder, payment_params, high_cost_params)
    tuned = tune_cutoff(run, high_cost_params)
    return cutoffs.cutoff_results(run.table("validation_predictions").unionByName(run.table("high_cost_predictions")), tuned)


def forecast_run(steps: DataFrame, ws: Workspace) -> Workspace:
    """Forecast the latest known year and the one after it; save both models, the forecasts and their errors."""
    latest = steps.agg(F.max("source_year")).first()[0]
    if latest is None:
        raise ValueError("no provider-year with a payment to forecast from")
    parts = []
    for year in (latest, latest + 1):
        model = FC.fit_growth(steps, year)
        model.write().save(ws.path(f"models/payment_{year}"))
        parts.append(FC.forecast(model, steps, year))
    ws.write(FC.forecast_errors(ws.write(parts[0].unionByName(parts[1]), "payment_forecast")), "forecast_errors")
    return ws


def _forecast_run(spark: SparkSession, folder: str) -> Workspace:
    ws = Workspace.fresh(spark, "forecast")
    py = Layers.from_folder(spark, folder, workspace=ws, materialize={"provider_year"}).provider_year
    return forecast_run(ws.write(FC.yearly_steps(py), "yearly_steps"), ws)


def payment_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each provider's payment forecast for the year after the latest release, and the same for the latest year as a backtest."""
    return _forecast_run(spark, folder).read("payment_forecast")


def payment_forecast_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest error of the payment forecast beside that of repeating the last payment."""
    return _forecast_run(spark, folder).read("forecast_errors")


def _unusual_practices(spark: SparkSession, folder: str) -> tuple[DataFrame, Layers]:
    _, features, lay = _features(spark, folder)
    found = practice.multivariate_outliers(features, lay.provider_year, lay.provider_benchmark)
    return lay.workspace.write(found, "multivariate_outliers"), lay


def multivariate_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Provider-years whose whole practice profile is unusual among specialty peers, written."""
    return _unusual_practices(spark, folder)[0]


def multivariate_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How far unusual practice profiles agree with each payment-based outlier method."""
    found, lay = _unusual_practices(spark, folder)
    return practice.multivariate_agreement(found, lay.provider_benchmark)
