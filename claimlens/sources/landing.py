"""The landing area: delivered lines, the release catalog and the state lookup.

Lines arrive either as headered CSV files (one per release) or as a Parquet
table that already carries ``source_file``.  Columns are always bound by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators.joins import sized
from claimlens.sources.schema import RAW_COLUMNS, require_columns


def read_landing_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Landing lines stored as Parquet with a ``source_file`` column."""
    df = spark.read.parquet(path)
    require_columns(df.columns, RAW_COLUMNS + ("source_file",), "landing table")
    return df.select(*[F.col(c).cast("string") for c in RAW_COLUMNS], F.col("source_file").cast("string"))


def bind_by_header(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Comma-separated lines as landing lines, every value found by its file's header.

    ``lines`` has ``source_file`` and ``line``; ``headers`` has one ``source_file`` and
    ``header`` per file.  Files may order their columns differently and have more of
    them.  Quoted fields may hold commas and doubled quotes.  Empty fields are NULL; all
    other text stays as it is.  A header that lacks a raw column is an error.
    """
    headers = sized(headers)
    width = headers.agg(F.max(F.size(F.split("header", ",")))).first()[0] or 1
    fields = ", ".join(f"_{i} string" for i in range(width))

    def split(text: str) -> Column:
        row = F.from_csv(F.col(text), fields, {"quote": '"', "escape": '"'})
        return F.array(*[row[f"_{i}"] for i in range(width)])

    names = headers.select("source_file", split("header").alias("_names"))
    places = names.select("source_file", *[F.array_position("_names", c).alias(f"_at_{c}") for c in RAW_COLUMNS])
    missing = F.array_except(F.array(*[F.lit(c) for c in RAW_COLUMNS]), "_names")
    short = names.where(F.size(missing) > 0).first()
    if short is not None:
        require_columns(short["_names"], RAW_COLUMNS, f"release file {short['source_file']}")
    split_lines = lines.select("source_file", split("line").alias("_values"))
    return split_lines.join(places, "source_file").select(
        *[F.nullif(F.get("_values", F.col(f"_at_{c}").cast("int") - 1), F.lit("")).alias(c) for c in RAW_COLUMNS],
        "source_file")


def read_landing_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Headered CSV release files (files or folders of them), read as text and bound by header name.

    Each file's base name becomes ``source_file``.  A header is the line that names the
    provider number column, and it is never data.
    """
    text = (spark.read.text(paths).where(F.col("value") != "")
            .select(F.col("_metadata.file_name").alias("source_file"), F.col("value").alias("line")))
    is_header = F.col("line").contains(RAW_COLUMNS[0])
    headers = text.groupBy("source_file").agg(
        F.coalesce(F.min(F.when(is_header, F.col("line"))), F.lit("")).alias("header"))
    return bind_by_header(text.where(~is_header), headers)


def delivered_landing(lines: DataFrame) -> DataFrame:
    """Landing lines from delivered text lines (``file_name``, ``line_id``, ``line_text``).

    The line with a file's smallest ``line_id`` is its header.
    """
    lines = lines.withColumnRenamed("file_name", "source_file")
    headers = sized(lines.groupBy("source_file").agg(
        F.min_by("line_text", "line_id").alias("header"), F.min("line_id").alias("_header_id")))
    data = lines.join(headers.select("source_file", "_header_id"), "source_file").where("line_id > _header_id")
    return bind_by_header(data.select("source_file", F.col("line_text").alias("line")),
                          headers.select("source_file", "header"))


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Release catalog: one row per current release file."""
    df = spark.read.parquet(path)
    require_columns(df.columns, ("file_name", "source_year", "published_at"), "release catalog")
    return df.withColumn("source_year", F.col("source_year").cast("int"))


def read_state_regions(spark: SparkSession, path: str) -> DataFrame:
    """State lookup: code, name, census region and division."""
    df = spark.read.parquet(path)
    require_columns(df.columns, ("state_code", "state_name", "census_region", "census_division"),
                    "state lookup")
    return df.select("state_code", "state_name", "census_region", "census_division")
