"""Spending and high-cost models on a temporal holdout.

Feature frames come from provider-year and benchmark tables; the latest
year is the test year and all earlier years train.  Models are boosted trees
(``operators.boosting``), fitted and scored as distributed jobs and saved to storage.

Model 1 predicts log(1 + payment) from leakage-safe inputs (no same-year
service totals, charges, allowed amounts or per-unit payments).  Model 2
classifies reliable provider-years into the top decile of their peer cell,
with positive rows up-weighted to balance the classes.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlens.operators.boosting import BoostedTrees, Boosting, fit_trees
from claimlens.plans.measures import MODEL_HIGH_COST, MODEL_PAYMENT

CATEGORICAL = ("provider_specialty", "provider_state", "provider_entity_type")
PAYMENT_NUMERIC = ("distinct_hcpcs_codes", "service_line_count", "provider_ruca_code", "peer_group_size",
                   "prior_year_payment", "prior_year_service_line_count", "is_medicare_participating")
HIGH_COST_NUMERIC = ("distinct_hcpcs_codes", "service_line_count", "provider_ruca_code",
                     "services_per_beneficiary", "peer_group_size", "is_medicare_participating")
HIGH_COST_LABEL = "is_high_cost_p90"
PROBABILITY_CUT = 0.5


PAYMENT_BOOSTING = Boosting()
HIGH_COST_BOOSTING = replace(Boosting(), depth=5)
# The leakage demonstration uses a plain histogram-boosting setup: 100 rounds,
# rate 0.1, shallow trees and no subsampling.
ABLATION_BOOSTING = Boosting(trees=100, depth=5, learning_rate=0.1, row_sample=1.0, feature_sample=1.0)


def paid_years(py: DataFrame) -> DataFrame:
    """Provider-years with positive payment and what the provider's kept year before had."""
    kept = py.filter(F.col("provider_total_medicare_payment") > 0)
    w = Window.partitionBy("rendering_npi").orderBy("source_year")
    return kept.select(
        "rendering_npi", "source_year", "provider_specialty", "provider_state", "provider_entity_type",
        "is_medicare_participating", "provider_ruca_code", "distinct_hcpcs_codes", "service_line_count",
        "provider_total_medicare_payment",
        F.lag("provider_total_medicare_payment").over(w).alias("prior_year_payment"),
        F.lag("service_line_count").over(w).alias("prior_year_service_line_count"))


def payment_features(py: DataFrame, bench: DataFrame) -> DataFrame:
    """Provider-years with positive payment, prior kept-year lags and peer-group size."""
    size = bench.select("rendering_npi", "source_year", "peer_group_size")
    return paid_years(py).join(size, ["rendering_npi", "source_year"], "left")


def high_cost_features(py: DataFrame, bench: DataFrame) -> DataFrame:
    """Reliable benchmark rows with provider attributes and the top-decile label (rank, not value)."""
    b = bench.filter(F.col("benchmark_reliable")).select(
        "rendering_npi", "source_year", "provider_specialty", "provider_state", "peer_group_size",
        (F.col("percentile_rank_payment_per_beneficiary") >= 0.90).cast("int").alias(HIGH_COST_LABEL))
    p = py.select("rendering_npi", "source_year", "provider_entity_type", "is_medicare_participating",
                  "provider_ruca_code", "distinct_hcpcs_codes", "service_line_count", "services_per_beneficiary")
    j = b.join(p, ["rendering_npi", "source_year"], "inner")
    return j.select("rendering_npi", "source_year", "provider_specialty", "provider_state",
                    "provider_entity_type", "is_medicare_participating", "provider_ruca_code",
                    "distinct_hcpcs_codes", "service_line_count", "services_per_beneficiary",
                    "peer_group_size", HIGH_COST_LABEL)


@dataclass(frozen=True)
class Split:
    train: DataFrame
    test: DataFrame
    train_years: list[int]
    test_year: int


def temporal_split(df: DataFrame) -> Split:
    """Latest year as test, every earlier year as training; fails with fewer than two years."""
    years = df.agg(F.sort_array(F.collect_set("source_year")).alias("y")).first()["y"] or []
    if len(years) < 2:
        raise ValueError(f"temporal split needs at least two years, found {len(years)}")
    test_year = years[-1]
    return Split(df.filter(F.col("source_year") < test_year), df.filter(F.col("source_year") == test_year),
                 list(years[:-1]), test_year)


def class_weights(train: DataFrame, label: str = HIGH_COST_LABEL) -> DataFrame:
    """Weight of positive rows: negatives / max(positives, 1); negatives weigh 1."""
    t = train.agg(F.count_if(F.col(label) == 0).alias("negatives"), F.count_if(F.col(label) == 1).alias("positives"))
    return t.select("negatives", "positives",
                    (F.col("negatives") / F.greatest(F.col("positives"), F.lit(1))).cast("double")
                    .alias("positive_weight"))


def fit_payment_model(train: DataFrame, params: Boosting = PAYMENT_BOOSTING) -> BoostedTrees:
    return fit_trees(train, [*PAYMENT_NUMERIC], [*CATEGORICAL], F.log1p("provider_total_medicare_payment"), params=params)


def score_payment_model(model: BoostedTrees, rows: DataFrame) -> DataFrame:
    """(rendering_npi, source_year, actual_value, predicted_value), prediction = max(exp(p) - 1, 0)."""
    return rows.select("rendering_npi", "source_year",
                       F.col("provider_total_medicare_payment").cast("double").alias("actual_value"),
                       F.greatest(F.expm1(model.score()), F.lit(0.0)).alias("predicted_value"))


def fit_high_cost_model(train: DataFrame, params: Boosting = HIGH_COST_BOOSTING) -> BoostedTrees:
    weight = class_weights(train).first()["positive_weight"]
    label = F.col(HIGH_COST_LABEL)
    return fit_trees(train, [*HIGH_COST_NUMERIC], [*CATEGORICAL], label, F.when(label == 1, weight).otherwise(1.0), params, logistic=True)


def score_high_cost_model(model: BoostedTrees, rows: DataFrame) -> DataFrame:
    scored = rows.select("rendering_npi", "source_year", F.col(HIGH_COST_LABEL).cast("double").alias("actual_value"),
                         (1 / (1 + F.exp(-model.score()))).alias("predicted_probability"))
    return scored.withColumn("predicted_label", (F.col("predicted_probability") >= PROBABILITY_CUT).cast("int"))


def feature_importance(spark: SparkSession, model: BoostedTrees, model_name: str) -> DataFrame:
    """Importance of each input (a category counts as one feature), ranked.

    The importances are model metadata (one value per input), not data rows.
    """
    rows = [(model_name, n, v) for n, v in zip(model.bins.inputs, model.importance)]
    df = spark.createDataFrame(rows, "model string, feature string, importance double")
    w = Window.partitionBy("model").orderBy(F.col("importance").desc(), F.col("feature").asc())
    return df.select("model", "feature", "importance", F.row_number().over(w).cast("int").alias("rank"))


def regression_metrics(preds: DataFrame) -> DataFrame:
    """n, MAE, RMSE and R^2 in dollars."""
    err = F.col("actual_value") - F.col("predicted_value")
    t = preds.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"),
                  F.avg(err * err).alias("mse"), F.sum(err * err).alias("sse"),
                  F.var_pop("actual_value").alias("var"))
    sst = F.col("var") * F.col("n")
    return t.select("n", "mae", F.sqrt("mse").alias("rmse"),
                    F.when(sst > 0, F.lit(1.0) - F.col("sse") / sst).alias("r2"))


def model_predictions(payment_preds: DataFrame, high_cost_preds: DataFrame) -> DataFrame:
    a = payment_preds.select("rendering_npi", "source_year", F.lit(MODEL_PAYMENT).alias("model"),
                             "actual_value", "predicted_value",
                             F.lit(None).cast("double").alias("predicted_probability"))
    b = high_cost_preds.select("rendering_npi", "source_year", F.lit(MODEL_HIGH_COST).alias("model"),
                               "actual_value", F.col("predicted_label").cast("double").alias("predicted_value"),
                               "predicted_probability")
    return a.unionByName(b)


MODEL1_LABEL = "Model 1: Payment Prediction"
MODEL2_LABEL = "Model 2: High-Cost Classification"


def model_metrics_table(reg: DataFrame, clf: DataFrame, auc: DataFrame, ap: DataFrame) -> DataFrame:
    """Eight (model, metric, value) rows from one-row metric frames."""
    rows = [
        reg.select(F.lit(MODEL1_LABEL).alias("model"), F.lit("MAE").alias("metric"), F.col("mae").alias("value")),
        reg.select(F.lit(MODEL1_LABEL), F.lit("RMSE"), F.col("rmse")),
        reg.select(F.lit(MODEL1_LABEL), F.lit("R2"), F.col("r2")),
        clf.select(F.lit(MODEL2_LABEL), F.lit("PRECISION"), F.col("precision")),
        clf.select(F.lit(MODEL2_LABEL), F.lit("RECALL"), F.col("recall")),
        clf.select(F.lit(MODEL2_LABEL), F.lit("F1"), F.col("f1")),
        auc.select(F.lit(MODEL2_LABEL), F.lit("ROC AUC"), F.col("roc_auc")),
        ap.select(F.lit(MODEL2_LABEL), F.lit("PR AUC"), F.col("average_precision")),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.union(r)
    return out.select("model", "metric", F.col("value").cast("double").alias("value"))


LEAKY = ("provider_total_services", "payment_per_beneficiary", "payment_per_service")
CLEAN = ("distinct_hcpcs_codes", "service_line_count", "provider_ruca_code")


def leakage_ablation(py: DataFrame, year: int | None = None, params: Boosting = ABLATION_BOOSTING,
                     test_share: int = 20) -> DataFrame:
    """R^2 (log space, held-out share) of log payment from leaky versus clean inputs for one year."""
    from claimlens.plans.reports import year_or_latest

    rows = year_or_latest(py, year).filter(F.col("provider_total_medicare_payment") > 0)
    for c in LEAKY + CLEAN:
        rows = rows.filter(F.col(c).isNotNull())
    rows = rows.select("rendering_npi", *[F.col(c).cast("double").alias(c) for c in LEAKY + CLEAN],
                       F.log1p("provider_total_medicare_payment").alias("_target"),
                       (F.pmod(F.xxhash64("rendering_npi"), F.lit(100)) < test_share).alias("_held_out"))
    train, test = rows.filter(~F.col("_held_out")), rows.filter(F.col("_held_out"))
    out = None
    for name, cols in (("leaky", LEAKY), ("clean", CLEAN)):
        model = fit_trees(train, [*cols], [], F.col("_target"), params=params)
        err = F.col("_target") - F.col("prediction")
        scored = test.withColumn("prediction", model.score()).agg(F.sum(err * err).alias("sse"), F.var_pop("_target").alias("v"),
                                           F.count(F.lit(1)).alias("n"))
        r = scored.select(F.lit(name).alias("feature_set"),
                          train.select(F.count(F.lit(1))).scalar().alias("train_rows"),
                          F.col("n").alias("test_rows"),
                          F.when(F.col("v") > 0, F.lit(1.0) - F.col("sse") / (F.col("v") * F.col("n"))).alias("r2"))
        out = r if out is None else out.unionByName(r)
    return out
