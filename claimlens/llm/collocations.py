"""Collocations: phrases whose words occur together far more often than their parts would by chance.

Each word opens one window that also holds the words after it, padded where the
piece of text ends.  Only these longest windows are counted.  A ROLLUP over the
window's columns sums them by ever shorter beginnings, which gives the count of
every phrase of every length from one reading of the corpus.

Most windows of a corpus occur once.  A phrase can only be frequent if each run
of words in it is, so pairs and runs of three are first counted by hash value.
Windows end before a run whose value is too rare.  A shared value can only
lengthen windows, so all counts of frequent phrases stay exact.
The filter has ``2 ** filter_bits`` bits whatever the corpus.  It
saves work while the words per bit stay below ``least_count``; beyond that,
raise either.

Defined results: null texts are empty; rows with a null language form the
language ``und``; repeated rows count as often as they occur; phrases whose
parts are all as frequent as themselves keep only the longest form; an empty
corpus has no phrases.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.sources.storage import Workspace

LONGEST = 5
WORDS = [f"word{k + 1}" for k in range(LONGEST)]
#: Characters that end a piece of text; no phrase reaches across them.
PIECE_ENDS = b".,;:!?\n\v\f\r"
PIECE_END = b"."
UPPER, LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
PLAIN = bytes.maketrans(UPPER + PIECE_ENDS + b"\t", LOWER + PIECE_END * len(PIECE_ENDS) + b" ")
#: Words counted together in one task before their windows go to Spark.
CHUNK_WORDS = 2_000_000
#: Very long words fill a chunk sooner.
HELD_BYTES = 128_000_000
CHUNK_BYTES = 4_000_000
#: Longest runs of words known to the filter after each reading of the texts.
FILTERED = (2, 3)
#: Bits in one stored stretch of the filter.
STRETCH_BITS = 15
RANKING_PARTS = 64


def stretches(text: bytes) -> Iterator[bytes]:
    """A lower-cased text in stretches of whole pieces, so that a very long one is never split into words at once."""
    text = text.translate(PLAIN)
    at = 0
    while len(text) - at > CHUNK_BYTES:
        end = text.rfind(PIECE_END, at, at + CHUNK_BYTES) + 1 or text.find(PIECE_END, at + CHUNK_BYTES) + 1 or len(text)
        yield text[at:end]
        at = end
    yield text[at:]


class Chunk:
    """Words of many texts in one row, as codes into their dictionary; piece ends stand between pieces."""

    def __init__(self, names: list[bytes], codes: np.ndarray, groups: np.ndarray, bits: int):
        self.names, self.codes, self.groups, self.bits = names, codes, groups, bits
        self.is_word = np.array([w != PIECE_END for w in names], bool)[codes]
        self.hashes = np.fromiter(map(xxhash.xxh64_intdigest, names), np.uint64, len(names))[codes]

    def runs(self, frequent: np.ndarray | None, filtered: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For one word, two words and so on: where runs of that length begin that may be frequent, and their hash values.

        The filter ``frequent`` knows runs of two to ``filtered`` words.
        """
        begins, value = self.is_word, self.hashes
        for size in range(1, LONGEST + 1):
            if size > 1:
                begins, value = begins[:-1] & begins[1:], (value[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ self.hashes[size - 1:]
            at = np.flatnonzero(begins)
            short = (value[at] * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - self.bits)
            if 1 < size <= filtered:
                passed = frequent[short >> np.uint64(3)] >> (short & np.uint64(7)).astype(np.uint8) & 1 == 1
                at, short = at[passed], short[passed]
                begins = np.zeros(len(begins), bool)
                begins[at] = True
            yield at, short

    def values(self, frequent: np.ndarray | None, filtered: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash values of the runs that have more than ``filtered`` words and up to ``size``, with their counts."""
        found = [short for _, short in itertools.islice(self.runs(frequent, filtered), size)][filtered:]
        return np.unique(np.concatenate(found).astype(np.int32), return_counts=True)

    def windows(self, frequent: np.ndarray) -> pa.RecordBatch:
        """Distinct windows with their counts."""
        leads = np.zeros((LONGEST, len(self.codes)), np.int32)
        for k, (at, _) in enumerate(self.runs(frequent, FILTERED[-1])):
            leads[k, at] = self.codes[at + k] + 1
        starts = np.flatnonzero(self.is_word)
        key = self.groups[starts].astype(np.int64)
        for lead in leads:
            key = pd.factorize(key * (len(self.names) + 1) + lead[starts])[0]
        _, first, counts = np.unique(key, return_index=True, return_counts=True)
        first = starts[first]
        names = pa.array([b"", *self.names], pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([pa.array(self.groups[first]), *(names.take(pa.array(lead[first])) for lead in leads), pa.array(counts)],
                                          names=["group", *WORDS, "n"])


class Collector:
    """Gathers the words of texts until there are enough for a chunk, and only then looks for the distinct ones."""

    def __init__(self):
        self.words: list[pa.Array] = []
        self.groups: list[int] = []
        self.size = self.bytes = 0

    def add(self, stretch: bytes, group: int) -> None:
        found = stretch.replace(PIECE_END, b" " + PIECE_END + b" ").split()
        found.append(PIECE_END)
        self.words.append(pa.array(found, pa.binary()))
        self.groups.append(group)
        self.size += len(found)
        self.bytes += len(stretch)

    def full(self) -> bool:
        return self.size >= CHUNK_WORDS or self.bytes >= HELD_BYTES

    def chunk(self, bits: int) -> Chunk:
        words = pa.concat_arrays(self.words).dictionary_encode()
        groups = np.repeat(np.array(self.groups, np.int32), [len(w) for w in self.words])
        return Chunk(words.dictionary.to_pylist(), words.indices.to_numpy(), groups, bits)


def chunks(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[tuple[Chunk, list[str]]]:
    """Chunks of words from batches of language and text, with the names of the languages seen so far."""
    languages: dict[str, int] = {}
    held = Collector()
    for batch in batches:
        texts = batch.column(1).cast(pa.large_binary())
        for language, text in zip(batch.column(0).to_pylist(), texts):
            group = languages.setdefault(language, len(languages))
            for stretch in stretches(text.as_py() or b""):
                held.add(stretch, group)
                if held.full():
                    yield held.chunk(bits), list(languages)
                    held = Collector()
    if held.size:
        yield held.chunk(bits), list(languages)


def frequency_filter(texts: DataFrame, least_count: int, bits: int) -> np.ndarray:
    """One bit per hash value, set where its runs of words occur ``least_count`` times or more.

    Pairs are counted first, then runs of three whose pairs are frequent.
    """
    result = np.zeros(1 << bits - 3, np.uint8)
    for filtered, size in itertools.pairwise((1, *FILTERED)):
        result |= frequent_values(texts, result, filtered, size, least_count, bits)
    return result


def frequent_values(texts: DataFrame, known: np.ndarray, filtered: int, size: int, least_count: int, bits: int) -> np.ndarray:
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, _ in chunks(batches, bits):
            yield pa.RecordBatch.from_arrays([*map(pa.array, chunk.values(shared.value, filtered, size))], names=["value", "n"])

    often = texts.mapInArrow(values, "value int, n long").groupBy("value").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)
    stored = (often.groupBy(F.shiftright("value", STRETCH_BITS).alias("stretch"))
              .agg(F.bitmap_construct_agg(F.col("value").bitwiseAND((1 << STRETCH_BITS) - 1)).alias("bits")).collect())
    result = np.zeros((1 << bits - STRETCH_BITS, 1 << STRETCH_BITS - 3), np.uint8)
    for row in stored:
        result[row["stretch"]] = np.frombuffer(row["bits"], np.uint8)
    return result.ravel()


def phrase_counts(docs: DataFrame, least_count: int, filter_bits: int) -> DataFrame:
    """``lang, phrase, size, n``: phrases that occur often enough, and per language all its words (size 0)."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    frequent = docs.sparkSession.sparkContext.broadcast(frequency_filter(texts, least_count, filter_bits))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, languages in chunks(batches, filter_bits):
            found = chunk.windows(frequent.value)
            yield found.set_column(0, "lang", pa.array(languages, pa.string()).take(found.column(0)))

    windows = texts.mapInArrow(count, ", ".join(f"{c} string" for c in ("lang", *WORDS)) + ", n long")
    longest = windows.groupBy("lang", *WORDS).agg(F.sum("n").alias("n"))
    kept = F.array_compact(F.array(*WORDS))
    return (longest.rollup("lang", *WORDS).agg(F.sum("n").alias("n")).where("lang is not null")
            .select("lang", F.concat_ws(" ", kept).alias("phrase"), F.size(kept).alias("size"), "n", F.try_element_at(kept, F.lit(-1)).alias("last"))
            .where((F.col("size") == 0) | (F.col("last") != "") & (F.col("n") >= least_count)).drop("last"))


def scored_cuts(counts: DataFrame) -> DataFrame:
    """Every phrase of two words or more, once for each place ``k`` at which it can be cut in two."""
    words = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    k, size = F.col("k"), F.col("size")
    cuts = (counts.where("size > 1").withColumnRenamed("n", "a").withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
            .select("lang", "phrase", "size", "a", "k", part(F.lit(1), k).alias("first"), part(k + 1, size - k).alias("rest")))
    parts = counts.where("size > 0")
    return (cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
            .join(parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
            .join(counts.where("size = 0").select("lang", "n"), "lang")
            .withColumn("score", F.expr("(1000 * cast(a as decimal(38, 0)) * n) div (cast(l as decimal(38, 0)) * r)")))


def absorbed(cuts: DataFrame, percent: int) -> DataFrame:
    """Phrases of which a longer one makes up ``percent`` of all occurrences.

    A phrase occurs at least as often as any that contains it, so the ones that
    are a single word longer decide.
    """
    longer = cuts.where("size > 2")
    mostly = lambda count: 100 * F.col("a") >= percent * F.col(count)
    return (longer.where((F.col("k") == F.col("size") - 1) & mostly("l")).select("lang", F.col("first").alias("phrase"))
            .unionAll(longer.where((F.col("k") == 1) & mostly("r")).select("lang", F.col("rest").alias("phrase"))))


def numbered(by: list[str]) -> Column:
    return F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), F.desc("a"), "phrase"))


def collocations(docs: DataFrame, space: Workspace, least_count: int = 100, most: int = 2000, absorbed_percent: int = 100,
                 filter_bits: int = 27) -> DataFrame:
    """The ``most`` best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts and ``n`` all words of
    the language; the score is ``1000 * a * n / (l * r)``, rounded down, at the cut
    that gives the least.
    """
    counts = space.write(phrase_counts(docs, least_count, filter_bits), "phrases")
    cuts = space.write(scored_cuts(counts), "cuts")
    worst = F.min(F.struct("score", "k", "l", "r", "n")).alias("cut")
    best = cuts.groupBy("lang", "phrase", "a").agg(worst).select("lang", "phrase", "a", "cut.*")
    left = best.join(absorbed(cuts, absorbed_percent), ["lang", "phrase"], "left_anti")
    # First the best of each part of a language, so that no task ranks a whole language.
    few = left.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))).withColumn("rank", numbered(["lang", "part"]))
    return (few.where(F.col("rank") <= most).withColumn("rank", numbered(["lang"]).cast("long")).where(F.col("rank") <= most)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
