"""From raw documents to packed training sequences, in five stages.

Each stage is a function of the session, the documents and the folder with the
other tables.  It returns the documents that go on, with all their columns;
the last returns the packed sequences' pieces.  Between stages the documents are
written as Parquet and read again, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm import packing, quality, secret_scan, simhash, toxicity
from claimlens.llm.queries import PACKING_END_ID, TOXIC_SCORE, held_out, table, tokenizer_file
from claimlens.sources.storage import Workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    labels = table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id")))
    model = toxicity.fit(docs, labels, Workspace.fresh(spark, "toxicity"))
    return docs.where(toxicity.toxicity(model)("text") < TOXIC_SCORE)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    model = quality.fit(docs, table(spark, sf_dir, "labels"))
    return docs.where(quality.verdicts(model)("text")["kept"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-duplicates.

    It is the one with the smallest id; rows without an id come last, and a hash
    of all columns decides between rows that share an id.  Of equal rows one stays.
    """
    key = "#row"
    keyed = docs.withColumn(key, F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", F.xxhash64(*docs.columns).alias("content")))
    groups = simhash.near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text"), Workspace.fresh(spark, "simhash"))
    rows = groups.groupBy(F.col("doc_id").alias(key)).agg(F.min("component_id").alias("first"), F.count("*").alias("copies"))
    chosen = F.col(key) == F.col("first")
    single = keyed.join(rows.where(~chosen | (F.col("copies") > 1)).select(key), key, "left_anti")
    repeated = keyed.join(rows.where(chosen & (F.col("copies") > 1)).select(key), key, "left_semi").dropDuplicates([key])
    return single.unionByName(repeated).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark and ``n_chars`` counted anew."""
    masked = secret_scan.masked(docs, secret_scan.scan(docs, Workspace.fresh(spark, "secrets")))
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and places in training sequences."""
    return packing.packed(docs, tokenizer_file("word_bpe_49k.json"), PACKING_END_ID, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("simhash near-dedup", drop_near_duplicates),
    ("secret scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is a written table."""
    space = Workspace.fresh(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = space.write(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
