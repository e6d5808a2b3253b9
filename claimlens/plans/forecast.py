"""Payment forecast for the coming year, with a backtest on the latest known one.

A linear model learns how payments grow from one calendar year to the next, on a
log scale.  Every input of a provider-year comes from that year and the ones
before, so a forecast never sees the year it is for.  The model is fitted from
sums over the whole history in one pass.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.plans.modeling import paid_years, regression_metrics

NUMERIC = ("log_payment", "past_growth", "is_new", "log_lines", "log_codes")
CATEGORICAL = ("provider_specialty", "provider_entity_type")


def yearly_steps(py: DataFrame) -> DataFrame:
    """Each provider-year with positive payment, and the payment of the next calendar year where there is one."""
    years = Window.partitionBy("rendering_npi").orderBy("source_year")
    payment = F.col("provider_total_medicare_payment")
    follows = F.lead("source_year").over(years) == F.col("source_year") + 1
    new = F.col("prior_year_payment").isNull()
    return paid_years(py).select(
        "rendering_npi", "source_year", *CATEGORICAL, payment.alias("last_payment"),
        F.when(follows, F.lead(payment).over(years)).alias("next_payment"),
        F.log1p(payment).alias("log_payment"),
        F.when(new, 0.0).otherwise(F.log1p(payment) - F.log1p("prior_year_payment")).alias("past_growth"),
        new.cast("double").alias("is_new"),
        F.log1p(F.coalesce("service_line_count", F.lit(0))).alias("log_lines"),
        F.log1p(F.coalesce("distinct_hcpcs_codes", F.lit(0))).alias("log_codes"))


def fit_growth(steps: DataFrame, target_year: int, penalty: float = 0.01) -> PipelineModel:
    """The growth model for ``target_year``, learned from pairs of adjacent years before it."""
    pairs = steps.where((F.col("source_year") + 1 < target_year) & F.col("next_payment").isNotNull())
    if pairs.isEmpty():
        raise ValueError(f"no provider has two adjacent years before {target_year}")
    pairs = pairs.withColumn("growth", F.log1p("next_payment") - F.col("log_payment"))
    indexes, flags = [f"{c}_index" for c in CATEGORICAL], [f"{c}_flags" for c in CATEGORICAL]
    return Pipeline(stages=[
        StringIndexer(inputCols=list(CATEGORICAL), outputCols=indexes, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexes, outputCols=flags, handleInvalid="keep"),
        VectorAssembler(inputCols=[*NUMERIC, *flags], outputCol="features"),
        LinearRegression(labelCol="growth", regParam=penalty, solver="normal"),
    ]).fit(pairs)


def forecast(model: PipelineModel, steps: DataFrame, target_year: int) -> DataFrame:
    """Forecasts for ``target_year`` of all providers paid in the calendar year before, in whole cents."""
    known = model.transform(steps.where(F.col("source_year") == target_year - 1))
    predicted = F.expm1(F.col("log_payment") + F.col("prediction"))
    return known.select("rendering_npi", F.lit(target_year).cast("int").alias("target_year"), "last_payment",
                        F.col("next_payment").alias("actual_payment"),
                        F.round(F.greatest(predicted, F.lit(0.0)), 2).alias("predicted_payment"))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Error of the forecasts whose year is known, beside that of repeating the last payment.

    A few huge payments decide the errors in dollars; ``median_factor`` says by what factor a typical forecast is off.
    """
    known = forecasts.where("actual_payment is not null")
    factor = lambda column: F.exp(F.percentile_approx(F.abs(F.log1p("actual_payment") - F.log1p(column)), 0.5))
    errors = [regression_metrics(known.select(F.col("actual_payment").alias("actual_value"), F.col(column).alias("predicted_value")))
              .select(F.lit(name).alias("method"), "*", known.select(factor(column)).scalar().alias("median_factor"))
              for name, column in (("growth model", "predicted_payment"), ("last payment", "last_payment"))]
    return errors[0].unionByName(errors[1])
