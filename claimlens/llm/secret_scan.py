"""Secrets in documents: candidate strings, with false positives removed by a random forest.

Candidates are runs of 16 or more key characters with a digit, all quoted
values assigned to a credential's name, whatever their length and characters,
and short unquoted ones with a digit or sign: after a password's or token's name,
or between user name and host.
A value may contain a run, so candidates can overlap.  Most runs are
numbers, host names, paths or identifiers.  The forest sees a candidate's
length, character kinds and transitions, how much of it dictionary words cover,
whether it belongs to a path or address, and the words next to it.  The
dictionary and the usual letter pairs come from the words of all documents.

The forest learns from labelled findings.  ``label_findings`` makes them from
clear cases: values assigned to a credential's name are secrets;
plain numbers, host names, paths, placeholders and plain words under a mere
"key" are harmless; the rest stays unlabelled.
Reviewed findings can be given instead.

Defined results: null and empty texts have no findings and stay as they are.
Without labelled findings of both kinds, only findings labelled as secrets count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.operators.joins import sized
from claimlens.sources.storage import Workspace

CANDIDATE = re.compile(r"[A-Za-z0-9+/_.\-]{16,}={0,2}")
DIGIT = re.compile(r"\d")
CREDENTIAL = re.compile(r"(?i)token|secret|passw|pwd|api.?key|access.?key|private.?key|credential|auth")
#: A credential's name (not "author"), perhaps with a type, up to the quote that opens its value.
ASSIGNED = re.compile(r"""(?i)(?:(?:token|secret|pwd|key|credentials?)_?\d*|pass(?:w|phrase)\w*|auth(?!or(?!i[sz]))\w*)["'`]?\]?"""
                      r"""(?:\s*:\s*\w+)?\s*(?:=|:|:=|=>)\s*[bfru]{0,2}(?:"{3}|'{3}|["'`])$""")
#: An assigned value in quotes: of several lines in triple quotes or as a key block, else of one line.
QUOTED = re.compile(r"""(?s)[=:]>?\s*[bfruBFRU]{0,2}(?=("{3}|'{3})(?P<long>.+?)\1|(["'`])(?P<short>-----BEGIN [^"'`]+|(?:\\.|(?!\3)[^\\\n])+)\3)""")
#: An unquoted value: assigned to the name of a password, secret or token, after a user name in an address, or given to a command.
BARE_NAME = r"(?:pass(?:w|phrase)\w*|pwd|secret|token|(?:api|access|private|secret)[_-]?key)_?\d*\s*(?:=|:)\s*"
BARE = re.compile(rf"""(?i)(?:{BARE_NAME}|://[^\s:/@]+:|(?:-u|--user)[ =][^\s:"']+:)(?=[^\s"'`]*[^\sA-Za-z"'`])([^\s"'`,;<>{{}}@]{{4,}})""")
BARE_BEFORE = re.compile(rf"""(?i)(?:{BARE_NAME}|://[^\s:/@]+:|(?:-u|--user)[ =][^\s:"']+:)$""")
PLACEHOLDER = re.compile(r"[$%#]?\{.*\}|<.*>|\$\w+|%s|[*.]+")
PLAIN_WORDS = re.compile(r"[A-Z]?[a-z]{1,12}(?:[ _\-][A-Z]?[a-z]{1,12})*")
HARMLESS_NAME = re.compile(r"(?i)example|sample|test|dummy|uuid|digest|commit|sha\d*|md5|checksum")
ADDRESS_BEFORE = re.compile(r"[@/\\]$|://\S*$")
NUMBER_OR_NAME = re.compile(r"[\d.+\-]+|(?:[A-Za-z\-]+\d{0,4}[./])+[A-Za-z\-]+\d{0,4}")
CONTEXT = 60
MASK = "<secret>"
SHAPE = ["length", "digits", "capitals", "changes", "variety", "covered", "surprise", "separators", "in_address", "named", "assigned", "harmless_name"]
FINDING = "text_key long, doc_id long, start long, value string, before string, after string"


def text_key(doc_id: str = "doc_id", text: str = "text"):
    """Identifies a row by its document and text, where ``doc_id`` may be null or repeated."""
    return F.xxhash64(doc_id, text)


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """Start and end of every candidate in a text."""
    spans = {m.span() for m in CANDIDATE.finditer(text) if DIGIT.search(m[0])}
    for m in QUOTED.finditer(text):
        start, end = m.span("long" if m["long"] else "short")
        if ASSIGNED.search(text, max(0, start - CONTEXT), start):
            spans.add((start, end))
    spans.update(m.span(1) for m in BARE.finditer(text) if not m[1].isalpha())
    return sorted(spans)


def assigned(before: str) -> bool:
    """Whether the text before a value gives it to a credential."""
    return bool(ASSIGNED.search(before) or BARE_BEFORE.search(before))


def find_candidates(docs: DataFrame) -> DataFrame:
    """Every candidate with its place (in characters) and the text on both sides."""

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [(key, None if nameless else doc_id, start, text[start:end], text[max(0, start - CONTEXT):start], text[end:end + CONTEXT])
                     for key, nameless, doc_id, text in frame.itertuples(index=False) if text
                     for start, end in candidate_spans(text)]
            yield pd.DataFrame(found, columns=[f.split()[0] for f in FINDING.split(", ")]).astype({"doc_id": "Int64"})

    return (docs.select(text_key().alias("text_key"), F.col("doc_id").isNull().alias("nameless"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"), "text")
            .mapInPandas(scan, FINDING))


def label_findings(findings: DataFrame) -> DataFrame:
    """``label`` 1 for clear secrets, 0 for clearly harmless findings, null for the rest."""

    @F.pandas_udf("int")
    def label(value: pd.Series, before: pd.Series) -> pd.Series:
        def one(v: str, b: str) -> int | None:
            if assigned(b):
                named = CREDENTIAL.search(b[-30:])
                if PLACEHOLDER.fullmatch(v) or not named and PLAIN_WORDS.fullmatch(v):
                    return 0
                if not HARMLESS_NAME.search(b) and not NUMBER_OR_NAME.fullmatch(v):
                    return 1
                if named and v.isdigit():
                    return None
            return 0 if NUMBER_OR_NAME.fullmatch(v) or ADDRESS_BEFORE.search(b) else None
        return pd.Series([one(v, b) for v, b in zip(value, before)], dtype="Int32")

    return findings.withColumn("label", label("value", "before"))


def common_words(docs: DataFrame, space: Workspace, most: int = 50_000) -> list[str]:
    """The words of three to twelve letters that are most frequent in all documents, ``most`` at most.

    Words are taken by levels of frequency, each a fifth above the last, so that
    no more than these words ever reach the driver.
    """
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\b(\p{L}{3,12})\b"), F.lit(1)))
    counted = docs.select(words.alias("word")).groupBy("word").agg(F.count("*").alias("n")).where("n > 1")
    levels = space.write(counted.select("word", F.floor(4 * F.log2("n")).alias("level")), "words")
    taken, lowest = 0, None
    for row in levels.groupBy("level").count().orderBy(F.desc("level")).collect():  # a few hundred levels at most
        taken += row["count"]
        if taken > most:
            break
        lowest = row["level"]
    return [] if lowest is None else sorted(r["word"] for r in levels.where(F.col("level") >= lowest).select("word").collect())


class Shapes:
    """Measures candidates against a dictionary."""

    def __init__(self, words: list[str]):
        self.words = frozenset(words)
        pairs = np.ones((27, 27))
        for word in words:
            letters = self.letters(word)
            np.add.at(pairs, (letters[:-1], letters[1:]), 1)
        self.surprise = -np.log(pairs / pairs.sum(axis=1, keepdims=True))

    @staticmethod
    def letters(text: str) -> np.ndarray:
        return np.array([ord(c) - 97 if "a" <= c <= "z" else 26 for c in text.lower()])

    def covered(self, value: str) -> float:
        """Share of characters that lie in dictionary words, taking the longest word at each place."""
        text, at, inside = value.lower(), 0, 0
        while at < len(text):
            size = next((n for n in range(12, 2, -1) if text[at:at + n] in self.words), 0)
            inside += size
            at += size or 1
        return inside / len(text)

    def measure(self, value: str, before: str) -> tuple[float, ...]:
        n = len(value)
        kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "s" for c in value]
        letters = self.letters(value)
        near = before[-30:]
        return (float(min(n, 200)), kinds.count("d") / n, kinds.count("u") / n, sum(a != b for a, b in zip(kinds, kinds[1:])) / n,
                len(set(value)) / min(n, 64), self.covered(value), float(self.surprise[letters[:-1], letters[1:]].mean()) if len(letters) > 1 else 0.0, kinds.count("s") / n,
                float(bool(ADDRESS_BEFORE.search(before))), float(bool(CREDENTIAL.search(near))), float(assigned(near)),
                float(bool(HARMLESS_NAME.search(near))))


def with_shapes(findings: DataFrame, words: list[str]) -> DataFrame:
    shapes = Shapes(words)

    @F.pandas_udf(", ".join(f"{c} double" for c in SHAPE))
    def measure(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for value, before in parts:
            yield pd.DataFrame([shapes.measure(v, b) for v, b in zip(value, before)], columns=SHAPE)

    return findings.withColumn("shape", measure("value", "before")).select("*", "shape.*").drop("shape")


def train(labelled: DataFrame, sample_rows: int = 20_000, trees: int = 30) -> PipelineModel | None:
    """A forest fitted on at most ``sample_rows`` labelled findings of each kind, chosen by hash; None if a kind is missing."""
    order = F.xxhash64("value", "before")
    kinds = [labelled.where(F.col("label") == k).orderBy(order).limit(sample_rows) for k in (0, 1)]
    if any(k.isEmpty() for k in kinds):
        return None
    assembler = VectorAssembler(inputCols=SHAPE, outputCol="features")
    forest = RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=6, featureSubsetStrategy="sqrt", seed=5)
    return PipelineModel([assembler, forest.fit(assembler.transform(kinds[0].unionByName(kinds[1])))])


def scan(docs: DataFrame, space: Workspace, threshold: float = 0.5) -> DataFrame:
    """``text_key, doc_id, start, length, score, is_secret`` of every candidate in ``docs``."""
    findings = space.write(find_candidates(docs), "candidates")
    shaped = space.write(with_shapes(label_findings(findings), common_words(docs, space)), "measured")
    model = train(shaped)
    if model is None:
        scored = shaped.withColumn("score", F.coalesce("label", F.lit(0)).cast("double"))
    else:
        scored = model.transform(shaped).withColumn("score", vector_to_array("probability")[1])
    return scored.select("text_key", "doc_id", "start", F.length("value").cast("long").alias("length"), "score",
                         (F.col("score") >= threshold).alias("is_secret"))


def masked(docs: DataFrame, secrets: DataFrame) -> DataFrame:
    """``docs`` with each secret of ``secrets`` (rows of ``scan``) replaced by a mark in ``text``; other columns stay."""
    key, places = "#text_key", "#places"
    # Written first, so that Spark knows its size and doesn't shuffle the texts to join a small table.
    by_text = sized(secrets.where("is_secret").select(F.col("text_key").alias(key), F.struct("start", "length").alias("place")).distinct()
                    .groupBy(key).agg(F.sort_array(F.collect_list("place")).alias(places)))

    @F.pandas_udf("string")
    def mask(texts: pd.Series, spans: pd.Series) -> pd.Series:
        def one(text: str, found) -> str:
            parts, at = [], 0
            for place in found:
                if place["start"] >= at:
                    parts += [text[at:place["start"]], MASK]
                at = max(at, place["start"] + place["length"])
            return "".join(parts) + text[at:]
        return pd.Series([t if s is None else one(t, s) for t, s in zip(texts, spans)], dtype=object)

    joined = docs.withColumn(key, text_key()).join(by_text, key, "left")
    return joined.withColumn("text", F.when(F.col(f"`{places}`").isNull(), F.col("text")).otherwise(mask("text", f"`{places}`"))).select(*[F.col(f"`{c}`") for c in docs.columns])
