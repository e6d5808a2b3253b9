"""Publishing the star schema and reconciling it against its sources."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.plans import star as S
from claimlens.plans.layers import Layers
from claimlens.sources.storage import Workspace


class StarTables:
    """Dimensions and facts of the star schema over one layer set."""

    def __init__(self, layers: Layers, predictions: DataFrame | None = None, metrics: DataFrame | None = None):
        self.layers = layers
        self.predictions = predictions
        self.metrics = metrics

    @cached_property
    def dim_year(self) -> DataFrame:
        return S.dim_year(self.layers.provider_year)

    @cached_property
    def dim_specialty(self) -> DataFrame:
        return S.dim_specialty(self.layers.provider_year)

    @cached_property
    def dim_geography(self) -> DataFrame:
        return S.dim_geography(self.layers.provider_year, self.layers.regions)

    @cached_property
    def dim_provider(self) -> DataFrame:
        return S.dim_provider(self.layers.provider_year)

    @cached_property
    def dim_hcpcs(self) -> DataFrame:
        return S.dim_hcpcs(self.layers.procedure_totals)

    @cached_property
    def dim_place_of_service(self) -> DataFrame:
        return S.dim_place_of_service(self.layers.provider_service_year)

    @cached_property
    def fact_provider_year(self) -> DataFrame:
        lay = self.layers
        return S.fact_provider_year(lay.provider_year, lay.provider_benchmark)

    def __getitem__(self, name: str) -> DataFrame:
        """One table by name, built only when asked for."""
        lay = self.layers
        facts = {"fact_provider_service_year": "provider_service_year", "fact_specialty_year": "specialty_year",
                 "fact_state_year": "state_year", "fact_procedure_year": "procedure_year",
                 "fact_procedure_specialty_mix": "procedure_specialty_mix"}
        if name in facts:
            return getattr(lay, facts[name])
        if name == "fact_model_predictions" and self.predictions is not None:
            return self.predictions
        if name == "dim_model_metrics" and self.metrics is not None:
            return self.metrics
        if name.startswith(("dim_", "fact_")) and hasattr(type(self), name):
            return getattr(self, name)
        raise KeyError(name)

    def tables(self) -> dict[str, DataFrame]:
        lay = self.layers
        out = {
            "dim_year": self.dim_year,
            "dim_specialty": self.dim_specialty,
            "dim_geography": self.dim_geography,
            "dim_provider": self.dim_provider,
            "dim_hcpcs": self.dim_hcpcs,
            "dim_place_of_service": self.dim_place_of_service,
            "fact_provider_year": self.fact_provider_year,
            "fact_provider_service_year": lay.provider_service_year,
            "fact_specialty_year": lay.specialty_year,
            "fact_state_year": lay.state_year,
            "fact_procedure_year": lay.procedure_year,
            "fact_procedure_specialty_mix": lay.procedure_specialty_mix,
        }
        if self.predictions is not None:
            out["fact_model_predictions"] = self.predictions
        if self.metrics is not None:
            out["dim_model_metrics"] = self.metrics
        return out


def export_star(star: StarTables, ws: Workspace) -> DataFrame:
    """Write every table as Parquet under ``star/`` and count each one as written."""
    counts = None
    for name, df in star.tables().items():
        back = ws.write(df, f"star/{name}")
        c = back.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    return ws.write(counts, "star_export_report")


def read_star(ws: Workspace, names: list[str]) -> dict[str, DataFrame]:
    """Published tables by name, also registered as temporary views for SQL."""
    out = {}
    for name in names:
        df = ws.read(f"star/{name}")
        df.createOrReplaceTempView(name)
        out[name] = df
    return out


MONEY_TOLERANCE = 1.0
COUNT_TOLERANCE = 1e-6
RECONCILE_YEAR = 2023
RECONCILE_SPECIALTY = "Cardiology"
RECONCILE_STATE = "CA"
RECONCILE_CODE = "99213"


def _scalar(df: DataFrame, expr: Column) -> Column:
    return df.select(expr.cast("double")).scalar()


def reconcile(layers: Layers, published: dict[str, DataFrame]) -> DataFrame:
    """Eleven source-against-export checks as (check_name, source_value, export_value, passed)."""
    py, bench, outlier, silver = (layers.provider_year, layers.provider_benchmark, layers.provider_outlier,
                                  layers.silver)
    fact, dim_p = published["fact_provider_year"], published["dim_provider"]
    pay = "provider_total_medicare_payment"
    y = F.col("source_year") == RECONCILE_YEAR
    checks = [
        ("row_count", _scalar(py, F.count(F.lit(1))), _scalar(fact, F.count(F.lit(1))), COUNT_TOLERANCE),
        ("total_payment", _scalar(py, F.sum(pay)), _scalar(fact, F.sum(pay)), MONEY_TOLERANCE),
        ("distinct_providers", _scalar(py, F.count_distinct("rendering_npi")), _scalar(dim_p, F.count(F.lit(1))),
         COUNT_TOLERANCE),
        ("all_years_payment", _scalar(py, F.sum(pay)), _scalar(fact, F.sum(pay)), MONEY_TOLERANCE),
        ("provider_count", _scalar(py, F.count_distinct("rendering_npi")),
         _scalar(fact, F.count_distinct("rendering_npi")), COUNT_TOLERANCE),
        ("payment_2023", _scalar(py.filter(y), F.sum(pay)), _scalar(fact.filter(y), F.sum(pay)), MONEY_TOLERANCE),
        ("cardiology_2023",
         _scalar(py.filter(y & (F.col("provider_specialty") == RECONCILE_SPECIALTY)), F.sum(pay)),
         _scalar(published["fact_specialty_year"].filter(y & (F.col("provider_specialty") == RECONCILE_SPECIALTY)),
                 F.max("specialty_total_medicare_payment")), MONEY_TOLERANCE),
        ("ca_2023", _scalar(py.filter(y & (F.col("provider_state") == RECONCILE_STATE)), F.sum(pay)),
         _scalar(published["fact_state_year"].filter(y & (F.col("provider_state") == RECONCILE_STATE)),
                 F.max("state_total_medicare_payment")), MONEY_TOLERANCE),
        ("outlier_rows", _scalar(outlier, F.count(F.lit(1))),
         _scalar(fact.filter(F.col("is_high_cost_outlier")), F.count(F.lit(1))), COUNT_TOLERANCE),
        ("reliable_rows", _scalar(bench.filter(F.col("benchmark_reliable")), F.count(F.lit(1))),
         _scalar(fact.filter(F.col("benchmark_reliable")), F.count(F.lit(1))), COUNT_TOLERANCE),
        ("code_99213_2023",
         _scalar(silver.filter(y & (F.col("hcpcs_code") == RECONCILE_CODE)), F.sum("est_total_medicare_payment")),
         _scalar(published["fact_procedure_year"].filter(y & (F.col("hcpcs_code") == RECONCILE_CODE)),
                 F.max("total_medicare_payment")), MONEY_TOLERANCE),
    ]
    spark = layers.spark
    rows = []
    for name, a, b, tol in checks:
        ok = F.when(a.isNull() | b.isNull(), a.isNull() & b.isNull()).otherwise(
            F.abs(a - b) <= F.greatest(F.lit(tol), F.abs(a) * F.lit(1e-9)))
        rows.append(F.struct(F.lit(name).alias("check_name"), a.alias("source_value"), b.alias("export_value"),
                             ok.alias("passed")))
    return spark.range(1).select(F.explode(F.array(*rows)).alias("_c")).select("_c.*")


class ReconciliationError(RuntimeError):
    """Raised when a published table disagrees with its source."""


def require_passed(report: DataFrame) -> DataFrame:
    failed = report.filter(~F.col("passed")).select("check_name").collect()
    if failed:
        raise ReconciliationError("reconciliation failed: " + ", ".join(r["check_name"] for r in failed))
    return report
