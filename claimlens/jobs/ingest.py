"""Jobs over the landing area and the raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.plans import quality
from claimlens.plans.layers import CATALOG_TABLE, LANDING_TABLE, Layers
from claimlens.plans.revisions import revision_diff
from claimlens.sources import bronze as raw_layer
from claimlens.sources.landing import delivered_landing, read_catalog, read_landing_parquet
from claimlens.sources.manifest import file_checksums as checksums_of
from claimlens.sources.manifest import file_manifest as manifest_of
from claimlens.sources.storage import LastingTables, Workspace
from claimlens.streaming.incremental import incremental_load


DELIVERED_TABLE = "delivered_lines"


def _paths(folder: str) -> tuple[str, str]:
    folder = folder.rstrip("/")
    return f"{folder}/{LANDING_TABLE}.parquet", f"{folder}/{CATALOG_TABLE}.parquet"


def bronze_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load catalogued release lines into the raw layer, one partition per file.

    Also writes the per-file load report (file, year, rows) beside the layer.  A rerun replaces both.
    """
    landing, catalog = _paths(folder)
    return _store_raw(spark, folder, read_landing_parquet(spark, landing), read_catalog(spark, catalog), "bronze")


def csv_release_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load release files that arrived as comma-separated text lines, as ``bronze_load`` does for parsed ones."""
    catalog = read_catalog(spark, _paths(folder)[1])
    lines = spark.read.parquet(f"{folder.rstrip('/')}/{DELIVERED_TABLE}.parquet")
    return _store_raw(spark, folder, delivered_landing(lines.join(catalog, "file_name", "left_semi")), catalog,
                      "bronze_from_text")


def _store_raw(spark: SparkSession, folder: str, landing: DataFrame, catalog: DataFrame, name: str) -> DataFrame:
    ws = LastingTables.lasting(spark, "tables", folder)
    loaded = ws.write(raw_layer.catalogued_lines(landing, catalog), name, ["source_file"])
    ws.write(raw_layer.file_counts(loaded), f"{name}_load_report")
    return loaded


def _latest_catalog_file(catalog: DataFrame) -> tuple[str, int]:
    row = catalog.orderBy(F.col("source_year").desc(), F.col("file_name")).select(
        "file_name", "source_year").first()
    return row["file_name"], int(row["source_year"])


def bronze_reload_file(spark: SparkSession, folder: str, file_name: str | None = None,
                       year: int | None = None) -> DataFrame:
    """Reload one file (default: the latest catalogued one) twice and report per-file counts."""
    landing_path, catalog_path = _paths(folder)
    landing, catalog = read_landing_parquet(spark, landing_path), read_catalog(spark, catalog_path)
    if file_name is None or year is None:
        default_file, default_year = _latest_catalog_file(catalog)
        file_name = file_name or default_file
        year = default_year if year is None else year
    ws = Workspace.fresh(spark, "raw")
    raw_layer.write_raw_layer(raw_layer.catalogued_lines(landing, catalog), ws.path("bronze"))
    for _ in range(2):
        raw_layer.replace_file(spark, raw_layer.relabel(landing, file_name, year), ws.path("bronze"), file_name)
    return raw_layer.file_counts(raw_layer.read_raw_layer(spark, ws.path("bronze")))


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Landing-area audit per delivered or catalogued file, written beside the raw layer."""
    landing, catalog = _paths(folder)
    ws = LastingTables.lasting(spark, "tables", folder)
    return ws.write(manifest_of(read_landing_parquet(spark, landing), read_catalog(spark, catalog)),
                    "file_manifest")


def file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Byte size and SHA-256 of every file holding landing lines, to audit deliveries."""
    landing, _ = _paths(folder)
    return checksums_of(spark, landing)


def incremental_release_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stream landing lines into the raw layer until all arrived input is processed.

    Layer and progress stay with the landing folder, so the next run adds only files that arrived since.
    """
    landing, catalog = _paths(folder)
    ws = Workspace.lasting(spark, "stream", folder)
    return incremental_load(spark, landing, read_catalog(spark, catalog), ws.path("bronze"),
                            ws.path("_progress"), ws.path("skipped_lines"))


def release_revision_diff(spark: SparkSession, folder: str, old: str = "phys_svc_2021_rel1.csv",
                          new: str = "phys_svc_2021_rel2.csv") -> DataFrame:
    """Service lines that a corrected release file added, removed or changed."""
    return revision_diff(read_landing_parquet(spark, _paths(folder)[0]), old, new)


def _layers(spark: SparkSession, folder: str) -> Layers:
    return Layers.from_folder(spark, folder, materialize=set())


def grain_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.grain_duplicates(_layers(spark, folder).silver)


def rows_by_year(spark: SparkSession, folder: str) -> DataFrame:
    lay = _layers(spark, folder)
    return quality.rows_by_year(lay.bronze, lay.silver)


def missingness(spark: SparkSession, folder: str) -> DataFrame:
    return quality.missingness(_layers(spark, folder).silver)


def unparsed_values(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered numbers that the cleaned layer could not read."""
    return quality.unparsed_values(_layers(spark, folder).bronze)


def suppression_rate(spark: SparkSession, folder: str) -> DataFrame:
    return quality.suppression_rate(_layers(spark, folder).silver)
