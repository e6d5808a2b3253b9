"""Where jobs write their tables.

A run writes under the session's checkpoint folder (``spark.checkpoint.dir``),
which on a cluster is shared storage.  Local sessions without one get a fresh
temporary folder; cluster sessions without one are refused, because a
machine-local folder would not survive an executor loss.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The base of the session's checkpoint folder, setting a local one only where it is unset.

    Spark keeps RDD checkpoints in a per-application subfolder of this base;
    run tables and model artifacts live beside it.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for cluster runs")
    base = tempfile.mkdtemp(prefix="claimlens-")
    sc.setCheckpointDir(base)
    return base


class Workspace:
    """A folder of named tables written by one run."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "run") -> "Workspace":
        """A new, empty run folder under the checkpoint root."""
        return cls(spark, f"{checkpoint_root(spark)}/claimlens/{label}-{uuid.uuid4().hex[:12]}")

    @classmethod
    def lasting(cls, spark: SparkSession, label: str, source: str) -> "Workspace":
        """The folder that every run of one job over the same ``source`` shares."""
        key = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:12]
        return cls(spark, f"{checkpoint_root(spark)}/claimlens/{label}-{key}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as Parquet table ``name``, replacing any earlier version, and read it back."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        # The schema is known, so no job has to look it up in the files.
        return self.spark.read.schema(df.schema).parquet(self.path(name)).select(*df.columns)

    def write_bucketed(self, df: DataFrame, name: str, keys: list[str], buckets: int | None = None) -> DataFrame:
        """Write ``df`` divided by a hash of ``keys``, so that later joins and groupings on them need no shuffle.

        Tables that are to be joined need the same keys and number of buckets (by default
        the session's shuffle partitions).  Spark keeps the layout in its catalog, under a
        name of its own for each write.
        """
        buckets = buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        entry = f"{name}_{uuid.uuid4().hex[:12]}"
        (df.repartition(buckets, *keys).write.format("parquet").bucketBy(buckets, *keys).sortBy(*keys)
         .option("path", self.path(name)).saveAsTable(entry))
        return self.spark.table(entry)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


_passing: ContextVar[list[str] | None] = ContextVar("passing_tables", default=None)


def passing_table(df: DataFrame) -> DataFrame:
    """Write an intermediate table and read it back: computed once, of a known size, and safe from lost executors.

    Inside ``passing_tables`` it is removed when the block ends; elsewhere it stays,
    because a lazy result may still read it.
    """
    space = Workspace.fresh(df.sparkSession, "passing")
    made = _passing.get()
    if made is not None:
        made.append(space.root)
    return space.write(df, "table")


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """A block that writes its result; the intermediate tables made in it are removed at its end."""
    made: list[str] = []
    outer = _passing.set(made)
    try:
        yield
    finally:
        _passing.reset(outer)
        for root in made:
            store, target = _locate(spark, root)
            store.delete(target, True)


SLOTS = ("a", "b")


def _locate(spark: SparkSession, path: str):
    """The store that Spark reads ``path`` from, and the path as that store knows it."""
    sc = spark.sparkContext
    target = sc._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(sc._jsc.hadoopConfiguration()), target


def _file_status(spark: SparkSession, path: str):
    """The status of a file or folder in whatever store Spark reads it from; None if there is none."""
    store, target = _locate(spark, path)
    return store.getFileStatus(target) if store.exists(target) else None


def is_file(spark: SparkSession, path: str) -> bool:
    status = _file_status(spark, path)
    return status is not None and status.isFile()


def finished_at(spark: SparkSession, path: str) -> int:
    """When the last write of a table finished (milliseconds), by the marker Spark leaves; -1 if none did."""
    status = _file_status(spark, f"{path}/_SUCCESS")
    return -1 if status is None else status.getModificationTime()


def slots_by_age(spark: SparkSession, root: str, last_table: str = "") -> tuple[str, str]:
    """The two version folders under ``root``, the older (or unfinished) one first.

    ``last_table`` names the table that a version writes last, where it has several.
    """
    older, newer = sorted((f"{root}/{slot}" for slot in SLOTS),
                          key=lambda path: finished_at(spark, f"{path}/{last_table}".rstrip("/")))
    return older, newer


class LastingTables(Workspace):
    """Tables that outlast a run, each in its current version and the one before.

    A write replaces the older version and becomes current once it has finished.
    A stopped write changes nothing for readers, and results of the run before
    stay readable.  One run at a time may write to the same folder.
    """

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        older, _ = slots_by_age(self.spark, self.path(name))
        return super().write(df, older.removeprefix(f"{self.root}/"), partition_by)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(slots_by_age(self.spark, self.path(name))[1])
