"""The layer set of one run: raw, cleaned and aggregated tables, built lazily.

Each table is a lazy DataFrame built from the one before.  Tables that feed
several later tables (the cleaned layer, provider-year, the benchmark) can be
materialized to the run's workspace, which computes them once, cuts the
lineage and lets later plans prune by year partition.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.plans import gold, peers
from claimlens.plans.silver import clean_lines, latest_year_lines
from claimlens.sources.bronze import catalogued_lines
from claimlens.sources.landing import read_catalog, read_landing_parquet, read_state_regions
from claimlens.sources.storage import Workspace, passing_tables

LANDING_TABLE = "provider_service_raw"
CATALOG_TABLE = "release_catalog"
REGIONS_TABLE = "state_regions"

DEFAULT_MATERIALIZED = frozenset({"provider_year", "provider_benchmark"})


class Layers:
    """Lazily built tables of one run over a landing area and release catalog."""

    def __init__(self, spark: SparkSession, landing: DataFrame, catalog: DataFrame,
                 regions: DataFrame | None = None, workspace: Workspace | None = None,
                 materialize: frozenset[str] | set[str] = DEFAULT_MATERIALIZED,
                 peer_key: str = "provider_specialty", min_peers: int = peers.MIN_PEERS,
                 raw: DataFrame | None = None):
        self.spark = spark
        self._raw = raw
        self.landing = landing
        self.catalog = catalog
        self._regions = regions
        self.workspace = workspace
        self.materialize = frozenset(materialize) if workspace is not None else frozenset()
        self.peer_key = peer_key
        self.min_peers = min_peers

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **kwargs) -> "Layers":
        """Layers over a folder holding the landing table, the catalog and the state lookup."""
        folder = folder.rstrip("/")
        workspace = kwargs.pop("workspace", None)
        if workspace is None:
            workspace = Workspace.fresh(spark)
        return cls(
            spark,
            read_landing_parquet(spark, f"{folder}/{LANDING_TABLE}.parquet"),
            read_catalog(spark, f"{folder}/{CATALOG_TABLE}.parquet"),
            read_state_regions(spark, f"{folder}/{REGIONS_TABLE}.parquet"),
            workspace=workspace,
            **kwargs,
        )

    def _keep(self, name: str, build: Callable[[DataFrame], DataFrame], source: DataFrame,
              partition_by: list[str] | None = None) -> DataFrame:
        """The table that ``build`` makes of ``source``; once it is written, its intermediate tables go."""
        if name not in self.materialize:
            return build(source)
        with passing_tables(self.spark):
            return self.workspace.write(build(source), name, partition_by)

    @property
    def regions(self) -> DataFrame:
        if self._regions is None:
            raise ValueError("this layer set has no state lookup")
        return self._regions

    @cached_property
    def bronze(self) -> DataFrame:
        """The raw layer: a loaded one when given, else the catalogued landing lines."""
        if self._raw is not None:
            return self._raw
        return catalogued_lines(self.landing, self.catalog)

    @cached_property
    def silver(self) -> DataFrame:
        return self._keep("silver_service_lines", clean_lines, self.bronze, ["source_year"])

    @cached_property
    def latest_lines(self) -> DataFrame:
        """Cleaned lines of the latest data year.

        A stored cleaned layer is pruned by its year partitions.  Otherwise the
        latest year's files are looked up first, and the landing scan reads no
        other file's lines.
        """
        if self._raw is not None or "silver_service_lines" in self.materialize:
            return latest_year_lines(self.silver)
        delivered = self.landing.select(F.col("source_file").alias("file_name")).distinct()
        dated = self.catalog.join(delivered, "file_name", "left_semi").select("file_name", "source_year")
        files = dated.groupBy("source_year").agg(F.collect_set("file_name")).orderBy(F.desc("source_year")).first()
        lines = self.landing.where(F.col("source_file").isin(files[1] if files else []))
        return clean_lines(catalogued_lines(lines, self.catalog))

    @cached_property
    def provider_year(self) -> DataFrame:
        return self._keep("provider_year", gold.provider_year, self.silver, ["source_year"])

    @cached_property
    def provider_service_year(self) -> DataFrame:
        return self._keep("provider_service_year", gold.provider_service_year, self.latest_lines)

    @cached_property
    def specialty_year(self) -> DataFrame:
        return self._keep("specialty_year", gold.specialty_year, self.provider_year)

    @cached_property
    def state_year(self) -> DataFrame:
        return self._keep("state_year", gold.state_year, self.provider_year)

    @cached_property
    def procedure_year(self) -> DataFrame:
        return self._keep("procedure_year", gold.procedure_year, self.silver)

    @cached_property
    def specialty_totals(self) -> DataFrame:
        return self._keep("specialty_totals", gold.specialty_totals, self.provider_year)

    @cached_property
    def procedure_totals(self) -> DataFrame:
        return self._keep("procedure_totals", gold.procedure_totals, self.silver)

    @cached_property
    def procedure_specialty_mix(self) -> DataFrame:
        return self._keep("procedure_specialty_mix", gold.procedure_specialty_mix, self.latest_lines)

    @cached_property
    def provider_benchmark(self) -> DataFrame:
        return self._keep("provider_benchmark",
                          lambda rows: peers.provider_benchmark(rows, self.peer_key, self.min_peers),
                          self.provider_year)

    @cached_property
    def provider_outlier(self) -> DataFrame:
        return self._keep("provider_outlier", peers.provider_outlier, self.provider_benchmark)
