"""Jobs that bring stored layers up to date when new or corrected release files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.jobs.tables import ALL_TABLES, build_all, table_summary
from claimlens.plans import increments, peers
from claimlens.plans.layers import CATALOG_TABLE, LANDING_TABLE, Layers
from claimlens.plans.silver import clean_lines
from claimlens.sources import bronze as raw_layer
from claimlens.sources.landing import read_catalog, read_landing_parquet
from claimlens.sources.storage import LastingTables, Workspace

RAW_LAYER = "raw_layer"


def _sources(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    folder = folder.rstrip("/")
    return read_landing_parquet(spark, f"{folder}/{LANDING_TABLE}.parquet"), read_catalog(spark, f"{folder}/{CATALOG_TABLE}.parquet")


def load_years(landing: DataFrame, catalog: DataFrame, store: Workspace, years: list[int]) -> DataFrame:
    """Load the files of ``years`` into the stored raw layer, which keeps all other files' rows as they are.

    Only those files' landing lines are read.  Returns each requested year with
    its number of catalogued files; a year without any is skipped.
    """
    wanted = catalog.where(F.col("source_year").isin(years))
    files = [row["file_name"] for row in wanted.select("file_name").collect()]  # a few release files a year
    if files:
        lines = landing.where(F.col("source_file").isin(files))
        raw_layer.write_raw_layer(raw_layer.catalogued_lines(lines, wanted), store.path(RAW_LAYER))
    requested = store.spark.createDataFrame([(y,) for y in sorted(set(years))], "source_year int")
    found = wanted.groupBy("source_year").agg(F.count(F.lit(1)).alias("n"))
    report = requested.join(found, "source_year", "left").select("source_year", F.coalesce("n", F.lit(0)).alias("files_loaded"))
    return store.write(report, "requested_years")


def rebuild_tables(spark: SparkSession, store: LastingTables) -> DataFrame:
    """Rebuild the cleaned layer and all aggregated tables from the stored raw layer; rows and years per table."""
    stored = raw_layer.read_raw_layer(spark, store.path(RAW_LAYER))
    return table_summary(build_all(Layers(spark, None, None, workspace=store, raw=stored, materialize=set(ALL_TABLES))))


def annual_release_update(spark: SparkSession, folder: str, years: list[int] | None = None) -> DataFrame:
    """The yearly refresh: add released years (default the latest) to stored layers and rebuild what depends on them.

    Starts from a store that holds all other catalogued years, and reports every
    table's rows and years before and after.
    """
    landing, catalog = _sources(spark, folder)
    years = years or [catalog.agg(F.max("source_year")).first()[0]]
    store = LastingTables(spark, Workspace.fresh(spark, "release-update").root)
    others = catalog.where(~F.col("source_year").isin(years))
    raw_layer.write_raw_layer(raw_layer.catalogued_lines(landing, others), store.path(RAW_LAYER))
    before = store.write(rebuild_tables(spark, store), "summary_before")
    load_years(landing, catalog, store, years)
    after = store.write(rebuild_tables(spark, store), "summary_after")
    state = lambda summary, when: summary.select("table_name", F.col("row_count").alias(f"rows_{when}"), F.col("years_loaded").alias(f"years_{when}"))
    return state(before, "before").join(state(after, "after"), "table_name").select(
        "table_name", "rows_before", "rows_after", "years_before", "years_after")


class ProviderTotals:
    """Stored partial totals by release file, and the provider-year table that they give."""

    TABLE = "partial_totals"

    def __init__(self, spark: SparkSession, store: Workspace):
        self.spark, self.store, self.path = spark, store, store.path(self.TABLE)

    def start(self, raw: DataFrame) -> None:
        """Store the totals of every file in ``raw``."""
        totals = increments.partial_totals(clean_lines(raw))
        totals.write.partitionBy("source_file").parquet(self.path)

    def replace(self, raw: DataFrame, file_name: str) -> None:
        """Store the totals of one file's raw lines in place of its earlier ones; without lines they vanish."""
        raw_layer.replace_partition(self.spark, increments.partial_totals(clean_lines(raw)), self.path, file_name)

    def provider_year(self, schema_of: DataFrame) -> DataFrame:
        schema = increments.partial_totals(clean_lines(schema_of)).schema
        return increments.merged_provider_year(self.spark.read.schema(schema).parquet(self.path))


def incremental_provider_year(spark: SparkSession, folder: str, arriving: str = "phys_svc_2021_rel2.csv",
                              replaced: str | None = "phys_svc_2021_rel1.csv") -> DataFrame:
    """Bring a stored provider-year table up to date with an arriving release file that replaces another.

    Starts from the totals of all other catalogued files and of the replaced one.
    The update itself reads only the arriving file's lines.  Returns the updated
    table with each row's change.
    """
    landing, catalog = _sources(spark, folder)
    listed = catalog.where(F.col("file_name") == arriving).first()
    if listed is None:
        raise ValueError(f"{arriving} is not in the release catalog")
    totals = ProviderTotals(spark, Workspace.fresh(spark, "provider-totals"))
    others = raw_layer.catalogued_lines(landing, catalog.where(~F.col("file_name").isin([f for f in (arriving, replaced) if f])))
    start = others.unionByName(raw_layer.relabel(landing, replaced, listed["source_year"])) if replaced else others
    totals.start(start)
    before = totals.store.write(totals.provider_year(start), "provider_year_before")

    new_lines = raw_layer.relabel(landing, arriving, listed["source_year"])
    totals.replace(new_lines, arriving)
    if replaced:
        totals.replace(new_lines.where("false"), replaced)
    updated = increments.with_change(totals.provider_year(new_lines), before)
    return totals.store.write(updated, "provider_year", ["source_year"])


def peer_quantile_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate peer quantiles per specialty and year and over all years, from stored summaries."""
    lay = Layers.from_folder(spark, folder)
    summaries = lay.workspace.write(peers.peer_summaries(lay.provider_benchmark), "peer_summaries")
    return peers.approximate_quantiles(summaries)
