"""The operators applied to the tables of a folder.

Each function takes a Spark session and a folder of Parquet tables and returns
its result over the whole table.  Tokenizer files are read from the folder
that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm import (byte_bpe, centroids, collocations, packing, preferences, secret_scan, simhash, token_counts, token_files,
                           toxicity, urls, vectors)
from claimlens.sources.storage import Workspace

TOXIC_SCORE = 0.7
GOOD_SCORE = 0.5
CONTEXT_TOKENS = 2048
#: Texts are long, so few of them travel to a Python worker at once.
ARROW_ROWS = 500
FILE_END_ID, PACKING_END_ID = 0, 1
#: Written address rules: host and start of the path, with the verdict.
ADDRESS_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder; also sets the session's Arrow batches to ``ARROW_ROWS`` rows."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ARROW_ROWS)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """The third of all documents, by checksum of the id, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"), Workspace.fresh(spark, "simhash"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate secret with the forest's score and verdict."""
    return secret_scan.scan(table(spark, folder, "documents"), Workspace.fresh(spark, "secrets")).drop("text_key")


def vector_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of near-duplicates of every embedding."""
    return vectors.near_duplicates(table(spark, folder, "embeddings"), Workspace.fresh(spark, "vectors"))


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and list what the files hold."""
    space = Workspace.fresh(spark, "token-files")
    written = token_files.write_token_files(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), FILE_END_ID, space)
    return token_files.read_token_files(spark, written).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context."""
    return token_counts.token_counts(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), CONTEXT_TOKENS)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return packing.packed(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), PACKING_END_ID)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which written rule."""
    return urls.judged(table(spark, folder, "pages"), table(spark, folder, "labels"), ADDRESS_RULES)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned without the held-out third of the labels."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    model = toxicity.fit(docs, labels, Workspace.fresh(spark, "toxicity"))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity(model)("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int")))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document to ids, decode them again, and give digests of both."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    rows = byte_bpe.decoded(byte_bpe.encoded(table(spark, folder, "documents"), ranks), ranks)
    digits = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(digits, 256).alias("ids_sha256"),
                       F.sha2("content", 256).alias("decoded_sha256"))


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language over all documents."""
    return collocations.collocations(table(spark, folder, "documents"), Workspace.fresh(spark, "phrases"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The k-means cluster of every embedding, with distances and inertia."""
    return centroids.clustered(table(spark, folder, "embeddings"), Workspace.fresh(spark, "clusters"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned without the held-out third of the labels."""
    docs = table(spark, folder, "documents")
    model = preferences.fit(docs, table(spark, folder, "labels").where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), preferences.quality_score(model)("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int")))
