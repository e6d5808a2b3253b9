"""Token-id files: canonical length-limited Huffman codes in independent, seekable blocks.

A token file set has two tables under one folder:

* ``codebook``: ``id`` and ``bits``, the code length of each id in the corpus.
  Codes are canonical (ordered by length, then id), so the lengths define them.
* ``blocks``: one row per block of whole documents in ascending ``doc_id``
  order, with the documents' ids and token counts, the coded bits as
  big-endian 32-bit words, and the bit offset of every 256th token.

A reader needs the codebook and any one block.  The bit offsets let it decode
all of a block's 256-token stretches side by side with one table lookup per
token.

Defined results: null texts are empty and hold only the end id; a null
``doc_id`` sorts first; repeated rows are written as often as they occur; an
empty corpus gives empty tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimlens.llm.tokens import encoder
from claimlens.sources.storage import Workspace

MAX_BITS = 20
CHECKPOINT_TOKENS = 256
BLOCK_TOKENS = 1 << 19
BLOCK_SCHEMA = ("part int, start long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, words binary, "
                "checkpoints binary")


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``max_bits`` for positive ``counts``, by package-merge.

    Each round pairs up the cheapest items and merges the pairs with the single
    symbols.  A symbol's length is the number of rounds in which it is among
    the items finally taken, and those are always the cheapest of their round.
    """
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    if n > 1 << max_bits:
        raise ValueError(f"{n} symbols need codes longer than {max_bits} bits")
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.int64)
    rounds, items = [], leaves
    is_leaf = np.ones(n, bool)
    for _ in range(max_bits):
        rounds.append(is_leaf)
        pairs = items[:len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([leaves, pairs])
        rank = np.argsort(merged, kind="stable")
        items, is_leaf = merged[rank], rank < n
    lengths, taken = np.zeros(n, np.int64), 2 * n - 2
    for is_leaf in reversed(rounds):
        singles = int(is_leaf[:taken].sum())
        lengths[:singles] += 1
        taken = 2 * (taken - singles)
    result = np.empty(n, np.int64)
    result[order] = lengths
    return result


def canonical_codes(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``ids`` in code order, and the code of each position as its first ``MAX_BITS``-bit value."""
    order = np.lexsort((ids, lengths))
    step = np.int64(1) << (MAX_BITS - lengths[order])
    return order, np.cumsum(step) - step


class Codebook:
    """Encodes and decodes ids with canonical codes."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order, first = canonical_codes(ids, lengths)
        ordered_ids, ordered_lengths = ids[order], lengths[order]
        self.bits = np.zeros(int(ids.max(initial=0)) + 1, np.int64)
        self.code = np.zeros(len(self.bits), np.uint64)
        self.bits[ordered_ids] = ordered_lengths
        self.code[ordered_ids] = (first >> (MAX_BITS - ordered_lengths)).astype(np.uint64)
        spans = np.int64(1) << (MAX_BITS - ordered_lengths)
        unused = np.zeros((1 << MAX_BITS) - int(spans.sum()), np.int64)
        self.symbol_at = np.concatenate([np.repeat(ordered_ids, spans), unused]).astype(np.uint32)
        self.bits_at = np.concatenate([np.repeat(ordered_lengths, spans), unused + 1]).astype(np.uint8)

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """Coded bits and the bit offset of every 256th id."""
        bits = self.bits[ids]
        ends = np.cumsum(bits)
        starts = ends - bits
        word = starts >> 5
        shifted = self.code[ids] << (64 - (starts & 31) - bits).astype(np.uint64)
        size = (int(ends[-1]) >> 5) + 3 if len(ids) else 2
        high = np.bincount(word, (shifted >> np.uint64(32)).astype(np.float64), size)
        low = np.bincount(word + 1, (shifted & np.uint64(0xFFFFFFFF)).astype(np.float64), size)
        return (high + low).astype(">u4").tobytes(), starts[::CHECKPOINT_TOKENS].astype("<u4").tobytes()

    def decode(self, words: bytes, checkpoints: bytes, n: int) -> np.ndarray:
        """The ``n`` ids of a block; all stretches between checkpoints advance together."""
        at = np.frombuffer(checkpoints, "<u4").astype(np.int64)
        data = np.frombuffer(words, ">u4").astype(np.uint64)
        pairs = (data[:-1] << np.uint64(32)) | data[1:]
        last = (len(pairs) - 1) << 5
        out = np.empty((CHECKPOINT_TOKENS, len(at)), np.uint32)
        for row in out:
            shift = (64 - MAX_BITS - (at & 31)).astype(np.uint64)
            seen = ((pairs[at >> 5] >> shift) & np.uint64((1 << MAX_BITS) - 1)).astype(np.int64)
            row[:] = self.symbol_at[seen]
            at = np.minimum(at + self.bits_at[seen], last)
        return out.T.reshape(-1)[:n]


def tokenized(docs: DataFrame, tokenizer: str, end_id: int, id_type: str) -> DataFrame:
    """``doc_id`` and ``ids``, the ids of the whole text with the end id, as ``id_type`` numbers."""
    end = np.array([end_id], id_type).tobytes()

    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        encode = encoder(tokenizer)
        return pd.Series([np.frombuffer(encode(t), "<u4").astype(id_type).tobytes() + end for t in texts], dtype=object)

    return docs.select("doc_id", ids("text").alias("ids"))


def id_counts(rows: DataFrame, id_type: str, size: int) -> DataFrame:
    """``id`` and ``count`` over all documents, summed within each task before the shuffle."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, np.int64)
        for frame in frames:
            total += np.bincount(np.frombuffer(b"".join(frame["ids"]), id_type), minlength=size)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"id": seen.astype(np.int64), "count": total[seen]})

    return rows.select("ids").mapInPandas(count, "id long, count long").groupBy("id").agg(F.sum("count").alias("count"))


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, space: Workspace, name: str = "tokens") -> str:
    """Encode every document and write the file set; returns its folder."""
    size = max(Tokenizer.from_file(tokenizer).get_vocab_size(), end_id + 1)
    id_type = "<u2" if size <= 1 << 16 else "<u4"
    width = np.dtype(id_type).itemsize
    tokenized(docs, tokenizer, end_id, id_type).write.option("compression", "zstd").parquet(space.path(f"{name}-ids"))
    rows = space.read(f"{name}-ids")
    counts = id_counts(rows, id_type, size).toPandas()  # at most one row per vocabulary entry
    ids = counts["id"].to_numpy(np.int64)
    lengths = code_lengths(counts["count"].to_numpy(np.int64))
    folder = space.path(name)
    (docs.sparkSession.createDataFrame(pd.DataFrame({"id": ids, "bits": lengths}), "id long, bits long").coalesce(1)
     .write.parquet(f"{folder}/codebook"))

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        book = Codebook(ids, lengths)
        part = TaskContext.get().partitionId()
        start, size = 0, 0
        names: list[int | None] = []
        held: list[bytes] = []
        for frame in frames:
            for nameless, doc_id, coded in zip(frame["nameless"], frame["doc_id"], frame["ids"]):
                names.append(None if nameless else doc_id)
                held.append(coded)
                size += len(coded) // width
                if size >= BLOCK_TOKENS:
                    yield _block(book, part, start, names, [np.frombuffer(x, id_type) for x in held])
                    start, size, names, held = start + size, 0, [], []
        if names:
            yield _block(book, part, start, names, [np.frombuffer(x, id_type) for x in held])

    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (ordered.select(F.col("doc_id").isNull().alias("nameless"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"), "ids")
     .mapInPandas(write, BLOCK_SCHEMA).write.option("compression", "none").parquet(f"{folder}/blocks"))
    return folder


def _block(book: Codebook, part: int, start: int, names: list[int | None], held: list[np.ndarray]) -> pd.DataFrame:
    ids = np.concatenate(held)
    words, checkpoints = book.encode(ids)
    return pd.DataFrame({"part": [part], "start": [start], "n_tokens": [len(ids)], "doc_ids": [names],
                         "doc_tokens": [[len(x) for x in held]], "words": [words], "checkpoints": [checkpoints]})


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (little-endian 32-bit, with the end id)."""
    lengths = spark.read.parquet(f"{folder}/codebook").toPandas()
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{folder}/blocks")
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").toPandas()  # one row per written part
    before = dict(zip(parts["part"].tolist(), (parts["n"].cumsum() - parts["n"]).tolist()))

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        book = Codebook(lengths["id"].to_numpy(np.int64), lengths["bits"].to_numpy(np.int64))
        for frame in frames:
            for b in frame.itertuples(index=False):
                ids = book.decode(b.words, b.checkpoints, b.n_tokens)
                ends = np.cumsum(np.asarray(b.doc_tokens, np.int64))
                starts = ends - b.doc_tokens
                yield pd.DataFrame({"doc_id": pd.array([None if pd.isna(x) else int(x) for x in b.doc_ids], "Int64"),
                                    "start": starts + b.start + before[b.part],
                                    "ids": [ids[x:y].astype("<u4").tobytes() for x, y in zip(starts.tolist(), ends.tolist())]})

    return blocks.mapInPandas(read, "doc_id long, start long, ids binary")
