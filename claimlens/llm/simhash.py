"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint is the bitwise majority of the 64-bit hashes of a text's word
shingles, so texts that share most shingles differ in few bits.  Fingerprints
at most ``r`` bits apart are found with 2^(r+1) - 1 bit masks built so that
every such pair agrees on all bits of at least one mask: give each bit
position a vector of r+1 binary digits and keep, for each non-zero vector v,
the positions whose vector has an odd product with v.  For any r differing
positions some v is orthogonal to all their vectors, and that mask hides them
all.  No link within the radius can be missed.

Identical fingerprints are compared once.  Buckets of one mask are compared in
blocks by several tasks, and each comparison returns one edge per linked
fingerprint instead of all pairs.

Defined results: a null or wordless text has fingerprint zero and is linked like any
other; a null ``doc_id`` never names a component (a component with no other
has a null ``component_id``); repeated rows are returned as often as they
occur; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.blocks import block_of, gathered, linked_stars, sorted_runs
from claimlens.llm.components import smallest_reachable
from claimlens.sources.storage import Workspace

HASH_SEED = 42
BLOCK_ROWS = 2048
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text, lower-cased in A-Z, as an unsigned number."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[:len(words) - n + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[n - 1:].tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[at:at + HASHES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every document."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        values = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
        return pd.Series(values.view(np.int64))

    return docs.select("doc_id", of("text").alias("fingerprint"))


def covering_masks(distance: int) -> list[int]:
    """Bit masks such that any two fingerprints within ``distance`` bits agree on all bits of one of them."""
    vectors = (1 << (distance + 1)) - 1
    position = [i % vectors + 1 for i in range(64)]
    return [sum(1 << i for i in range(64) if (position[i] & v).bit_count() % 2) for v in range(1, vectors + 1)]


def near_links(nodes: DataFrame, distance: int) -> DataFrame:
    """Edges that connect all distinct fingerprints (column ``node``) within ``distance`` bits of each other."""
    masks = [F.lit(m - (1 << 64) if m >> 63 else m).cast("long") for m in covering_masks(distance)]
    keys = nodes.select("node", F.posexplode(F.array(*[F.col("node").bitwiseAND(m) for m in masks])).alias("mask", "bits"))
    shared = keys.groupBy("mask", "bits").agg(F.count("*").alias("members")).where("members > 1")
    own, blocks = block_of(F.col("node"), F.col("members"), BLOCK_ROWS)
    members = (keys.join(shared.hint("merge"), ["mask", "bits"]).select("mask", "bits", "node", own.alias("own"), blocks.alias("blocks"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("mask", "bits", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"), "own", "node"))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for _, _, p, q, own, node in sorted_runs(frames, 4):
            if len(node) == 2:
                if np.bitwise_count(np.bitwise_xor(*node.view(np.uint64))) <= distance:
                    found.append((node[:1], node[1:]))
            else:
                left, right = node[own == p[0]], node[own == q[0]]
                apart = np.bitwise_count(left.view(np.uint64)[:, None] ^ right.view(np.uint64)[None, :])
                found.append(linked_stars((apart <= distance) & (apart > 0), left, right))
            if len(found) >= 10_000:
                yield _edges(found)
                found = []
        yield _edges(found)

    return gathered(members, ["mask", "bits", "p", "q"]).mapInPandas(compare, "node long, other long").distinct()


def _edges(found: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
    none = np.empty(0, np.int64)
    return pd.DataFrame({"node": np.concatenate([none, *(a for a, _ in found)]),
                         "other": np.concatenate([none, *(b for _, b in found)])})


def near_duplicates(docs: DataFrame, space: Workspace, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hex digits) and ``component_id`` of every document.

    Documents are linked when their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest ``doc_id`` reachable by links, the
    document itself included.
    """
    rows = space.write(fingerprints(docs, shingle_words), "fingerprints")
    nodes = rows.groupBy(F.col("fingerprint").alias("node")).agg(F.min("doc_id").alias("first_id"))
    groups = smallest_reachable(nodes, near_links(nodes.select("node"), distance), space)
    return (rows.join(groups.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))
