"""Incremental raw-layer load with Structured Streaming.

Landing files are read as a file stream; progress (which files each batch
covers) is recorded in the query's checkpoint folder, so a restarted query
resumes after the last committed batch.  Each micro-batch is written to its
own ``batch_id=N`` folder with overwrite, so a batch replayed after a failure
rewrites the same rows instead of appending them twice.

Batches keep the lines of every file.  The catalog decides on reading which
files belong to the raw layer, so a file that enters the catalog after it
arrived is neither lost nor read twice.  Until then its lines are skipped and
counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.sources.bronze import catalogued_lines
from claimlens.sources.schema import LANDING_SCHEMA, RAW_COLUMNS
from claimlens.sources.storage import is_file

STREAM_COLUMNS = RAW_COLUMNS + ("source_year", "source_file", "source_vintage")
FILES_PER_BATCH = 64  # bounds a batch, whatever has piled up


def _write_batch(out_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("source_file").parquet(f"{out_path}/batch_id={batch_id}")

    return write


def _stream_source(spark: SparkSession, landing_path: str) -> tuple[str, str | None]:
    """Folder to watch and optional file-name filter.

    A file stream watches a folder (release files may sit in subfolders).
    When the landing table is a single file, its folder is watched with a
    filter on the file's name.
    """
    target = landing_path.rstrip("/")
    if is_file(spark, target):
        folder, name = target.rsplit("/", 1)
        return folder, name
    return target, None


def start_incremental_load(spark: SparkSession, landing_path: str, out_path: str, progress_path: str,
                           max_files_per_trigger: int = FILES_PER_BATCH):
    """Start a query that processes every landing file present now, batch by batch, then stops."""
    folder, name = _stream_source(spark, landing_path)
    reader = (spark.readStream.schema(LANDING_SCHEMA).option("recursiveFileLookup", "true")
              .option("maxFilesPerTrigger", max_files_per_trigger))
    if name:
        reader = reader.option("pathGlobFilter", name)
    return (reader.parquet(folder).writeStream.foreachBatch(_write_batch(out_path))
            .option("checkpointLocation", progress_path).trigger(availableNow=True).start())


def arrived_lines(spark: SparkSession, out_path: str) -> DataFrame:
    """Every line that the stream has stored, of catalogued files and others."""
    return spark.read.schema(LANDING_SCHEMA).parquet(out_path)


def incremental_load(spark: SparkSession, landing_path: str, catalog: DataFrame, out_path: str,
                     progress_path: str, skipped_path: str, max_files_per_trigger: int = FILES_PER_BATCH
                     ) -> DataFrame:
    """Run the incremental load to completion and return the raw layer of catalogued files.

    Also writes how many lines of each other file wait for a catalog row.
    """
    start_incremental_load(spark, landing_path, out_path, progress_path, max_files_per_trigger).awaitTermination()
    arrived = arrived_lines(spark, out_path)
    listed = catalog.select(F.col("file_name").alias("source_file"))
    skipped = (arrived.join(listed, "source_file", "left_anti").groupBy("source_file")
               .agg(F.count(F.lit(1)).alias("skipped_lines")))
    skipped.write.mode("overwrite").parquet(skipped_path)
    return catalogued_lines(arrived, catalog).select(*STREAM_COLUMNS)
