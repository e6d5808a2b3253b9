"""Raw layer: delivered lines of catalogued releases with provenance columns.

The raw layer keeps every line exactly as delivered (no trimming, parsing or
deduplication) and is stored partitioned by ``source_file`` so that one
release can be replaced without touching the others.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.sources.schema import RAW_COLUMNS, require_columns


RAW_LAYER_SCHEMA = ", ".join(f"`{c}` string" for c in (*RAW_COLUMNS, "source_file", "source_vintage")) + (
    ", source_year int, ingested_at timestamp")


def vintage_of(file_col: str = "source_file"):
    """Release label: the file name without its final ``.csv``."""
    return F.regexp_replace(F.col(file_col), r"\.csv$", "")


def catalogued_lines(landing: DataFrame, catalog: DataFrame) -> DataFrame:
    """Landing lines whose file is listed in the catalog, with provenance.

    Lines of uncatalogued files (for example a superseded
    release) drop out of the inner join.  ``ingested_at`` is the load time,
    one value for the whole load.
    """
    require_columns(landing.columns, RAW_COLUMNS + ("source_file",), "landing lines")
    files = catalog.select(F.col("file_name").alias("source_file"), F.col("source_year").cast("int"))
    return (
        landing.join(files, "source_file", "inner")
        .select(
            *RAW_COLUMNS,
            "source_year",
            "source_file",
            vintage_of().alias("source_vintage"),
            F.current_timestamp().alias("ingested_at"),
        )
    )


def relabel(lines: DataFrame, file_name: str, year: int) -> DataFrame:
    """One file's landing lines under a given year, in the raw-layer layout."""
    return lines.filter(F.col("source_file") == F.lit(file_name)).select(
        *RAW_COLUMNS,
        F.lit(year).cast("int").alias("source_year"),
        F.col("source_file"),
        vintage_of().alias("source_vintage"),
        F.current_timestamp().alias("ingested_at"),
    )


def write_raw_layer(lines: DataFrame, path: str) -> None:
    """Write lines into the raw layer, replacing only the files they contain.

    Dynamic partition overwrite keeps other files' partitions, so a rerun
    replaces each loaded file's rows instead of appending to them.
    """
    (lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source_file").parquet(path))


def read_raw_layer(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.schema(RAW_LAYER_SCHEMA).parquet(path)
    return df.select(*RAW_COLUMNS, "source_year", "source_file", "source_vintage", "ingested_at")


def replace_file(spark: SparkSession, lines: DataFrame, path: str, file_name: str) -> None:
    """Replace one file's partition of an existing raw layer with ``lines``.

    Replacement is keyed by file name alone, whatever year the old rows had.
    """
    replace_partition(spark, lines.filter(F.col("source_file") == F.lit(file_name)), path, file_name)


def replace_partition(spark: SparkSession, rows: DataFrame, path: str, file_name: str) -> None:
    """Replace one file's partition of a table stored by ``source_file``; every other partition is kept.

    A static partition overwrite clears that partition even when ``rows`` is
    empty, which a dynamic overwrite would not.
    """
    table = f"stored_{uuid.uuid4().hex}"
    view = f"reload_{uuid.uuid4().hex}"
    stored = [f for f in rows.schema.fields if f.name != "source_file"]
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored)
    spark.sql(f"CREATE TABLE {table} ({columns}, source_file STRING) USING parquet PARTITIONED BY (source_file) LOCATION '{path}'")
    try:
        rows.createOrReplaceTempView(view)
        spark.sql(
            f"INSERT OVERWRITE TABLE {table} PARTITION (source_file = :file) "
            f"SELECT {', '.join(f'`{f.name}`' for f in stored)} FROM {view}",
            args={"file": file_name},
        )
    finally:
        spark.catalog.dropTempView(view)
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def file_counts(raw: DataFrame) -> DataFrame:
    """Per file in the raw layer: its year and row count."""
    return (raw.groupBy("source_file")
            .agg(F.min("source_year").alias("source_year"), F.count(F.lit(1)).alias("row_count")))
