"""Landing-area audit: what arrived, per file, against the release catalog."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 8 << 20


def file_manifest(landing: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per delivered file and per catalogued file without lines.

    data_rows counts lines (repeats included); distinct_providers counts
    provider numbers exactly as delivered; catalog columns are NULL for files
    the catalog does not list.  Distinct counts are planned by Spark as a
    two-level aggregate, so one very large file is still counted in parallel.
    """
    per_file = landing.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("data_rows"),
        F.count_distinct("Rndrng_NPI").alias("distinct_providers"))
    cat = catalog.select(F.col("file_name").alias("source_file"), F.lit(True).alias("in_catalog"),
                         F.col("source_year").cast("int").alias("source_year"), "published_at")
    j = per_file.join(cat, "source_file", "full_outer")
    return j.select(
        "source_file",
        F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows"),
        F.coalesce("distinct_providers", F.lit(0)).cast("bigint").alias("distinct_providers"),
        F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
        "source_year", "published_at")


def _open(path: str):
    """A delivered file as a byte stream, from a local disk or any store that Arrow reads."""
    if path.startswith("file:"):
        return fs.LocalFileSystem().open_input_stream("/" + path.removeprefix("file:").lstrip("/"))
    store, key = fs.FileSystem.from_uri(quote(path, safe=":/@"))
    return store.open_input_stream(key)


def _hash_files(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for files in frames:
        sums = []
        for path in files.pop("path"):
            total = hashlib.sha256()
            with _open(path) as stream:
                while chunk := stream.read(CHUNK_BYTES):
                    total.update(chunk)
            sums.append(total.hexdigest())
        yield files.assign(sha256=sums)


def file_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Byte size and SHA-256 of each delivered file under ``path``.

    Tasks read their files chunk by chunk, so a file may have any size.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .select("path", F.element_at(F.split("path", "/"), -1).alias("source_file"), F.col("length").alias("bytes")))
    return files.mapInPandas(_hash_files, "source_file string, bytes bigint, sha256 string")
