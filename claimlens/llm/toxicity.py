"""Toxic documents by a weighted finite-state grammar over clauses.

Words become symbols: insults (with a strength learned from labelled
documents), threats, targets such as "you", negation, reporting verbs and
other words.  Five transducers are composed into one: reported speech weakens
the insults after it, negation weakens those within three words, a target
strengthens them, a threat counts when it has a target, and insults add their
strength.  Every clause that holds an insult or a threat is scored; a logistic
curve turns a document's clause scores into a probability.

Insults are learned as word beginnings, so inflected and compound forms match.
A beginning's strength comes from the number of different words it follows in
toxic and in other documents, so copies of one document count once.

Defined results: null and empty texts are scored as having no matching clause.
Without labelled documents of both kinds every document scores 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.tokens import Kept
from claimlens.llm.transducers import Transducer
from claimlens.sources.storage import Workspace

TARGETS = frozenset("you your you're du dich dir ihr euch dein tu te toi vous votre usted ustedes eres".split())
NEGATIONS = frozenset("not never isn't aren't don't nicht kein keine niemals pas jamais nunca".split())
REPORTS = frozenset("said says wrote writes quoted called sagte schrieb dit écrit dijo escribió".split())
#: Beginnings of threatening verbs, so that their other forms match too.
THREATS = ("kill", "hurt", "shoot", "strangl", "töte", "tuer", "matar")

WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)*")
CLAUSE_END = re.compile(r"[.!?;:]\W*$")
STRENGTHS = "123456789"
SYMBOLS = STRENGTHS + "tnrkw."
MATCH = re.compile(r"[^.]*[1-9k][^.]*")
SHORTEST, LONGEST = 4, 12


def grammar() -> Transducer:
    """Reported speech, negation, targets, threats and insults, composed in this order."""
    def weaker(symbol: str) -> str:
        return STRENGTHS[(int(symbol) - 1) // 2]

    ends = lambda states: {(s, "."): (0, ".", 0.0) for s in states}
    reported = Transducer({(0, "r"): (1, "w", 0.0), **{(1, d): (1, weaker(d), 0.0) for d in STRENGTHS}, (1, "k"): (1, "w", 0.0), **ends([1])})
    negated = Transducer({**{(s, "n"): (3, "w", 0.0) for s in range(4)}, **{(s, x): (s - 1, x, 0.0) for s in (1, 2, 3) for x in "wt"},
                          **{(s, d): (s - 1, weaker(d), 0.0) for s in (1, 2, 3) for d in STRENGTHS},
                          **{(s, "k"): (s - 1, "w", 0.0) for s in (1, 2, 3)}, **ends([1, 2, 3])})
    targeted = Transducer({(0, "t"): (1, "t", 0.0), **{(1, d): (1, d, 2.0) for d in STRENGTHS}, **ends([1])})
    threatening = Transducer({(0, "k"): (1, "w", 0.0), (1, "t"): (0, "t", 4.0), (0, "t"): (2, "t", 0.0), (2, "k"): (0, "w", 4.0), **ends([1, 2])})
    insulting = Transducer({(0, d): (0, "w", float(d)) for d in STRENGTHS})
    whole = reported
    for part in (negated, targeted, threatening, insulting):
        whole = whole.then(part, SYMBOLS)
    return whole


class ClauseScorer(Kept):
    """Scores texts; keeps the symbols of each distinct word."""

    def __init__(self, insults: dict[str, int]):
        super().__init__()
        self.insults, self.grammar = insults, grammar()

    def make(self, word: str) -> str:
        return "".join(map(self.symbol, WORD.findall(word))) + ("." if CLAUSE_END.search(word) else "")

    def symbol(self, word: str) -> str:
        for name, words in (("t", TARGETS), ("n", NEGATIONS), ("r", REPORTS)):
            if word in words:
                return name
        if word.startswith(THREATS):
            return "k"
        found = [self.insults[word[:n]] for n in range(SHORTEST, min(len(word), LONGEST) + 1) if word[:n] in self.insults]
        return STRENGTHS[max(found) - 1] if found else "w"

    def features(self, text: str | None) -> tuple[float, float, float]:
        """Logarithms of a text's clause scores, matched clauses and words."""
        words = (text or "").lower().split()
        clauses = MATCH.findall("".join(map(self.__getitem__, words)))
        weights = [w for c in clauses if (w := self.grammar.weight(c)) > 0]
        return float(np.log1p(sum(weights))), float(np.log1p(len(weights))), float(np.log1p(len(words)))


@dataclass(frozen=True)
class ToxicityModel:
    """Insult beginnings with strengths 1 to 9, and logistic weights of the three features and the constant."""

    insults: dict[str, int]
    weights: tuple[float, ...]

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ np.array(self.weights[:3]) + self.weights[3], -30, 30)))


def learned_insults(sample: DataFrame, least_contexts: int = 5, most: int = 2000) -> dict[str, int]:
    """Word beginnings that mark toxic documents, from ``text`` and ``toxic`` of a labelled sample."""
    sizes = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return {}

    def beginnings(words: set[str]) -> set[str]:
        return {w[:n] for w in words for n in range(SHORTEST, min(len(w), LONGEST) + 1)}

    def documents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            counts = {0: Counter(), 1: Counter()}
            for text, toxic in zip(frame["text"], frame["toxic"]):
                counts[toxic].update(beginnings(set(WORD.findall((text or "").lower()))))
            seen = [*counts[1]]
            others = [*(counts[0].keys() - counts[1].keys())]
            yield pd.DataFrame({"stem": seen + others, "bad": [counts[1][s] for s in seen] + [0] * len(others),
                                "good": [counts[0][s] for s in seen + others]})

    def surplus(bad: str, good: str, ratio: float):
        return F.log((F.col(bad) + 0.5) / (F.col(good) + 0.5) * ratio)

    ratio = sizes[0] / sizes[1]
    likely = (sample.mapInPandas(documents, "stem string, bad long, good long").groupBy("stem")
              .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
              .where((F.col("bad") >= least_contexts) & (surplus("bad", "good", ratio) > 1.5))
              .orderBy(F.desc(F.col("bad") * surplus("bad", "good", ratio)), "stem").limit(most))
    chosen = frozenset(r["stem"] for r in likely.select("stem").collect())

    def contexts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = set()
            for text, toxic in zip(frame["text"], frame["toxic"]):
                words = WORD.findall((text or "").lower())
                found.update((stem, before, toxic) for before, word in zip(["", *words], words) if before != word
                             for stem in beginnings({word}) & chosen)
            yield pd.DataFrame(sorted(found), columns=["stem", "before", "toxic"])

    counted = (sample.mapInPandas(contexts, "stem string, before string, toxic int").distinct().groupBy("stem")
               .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).toPandas())
    counted["strength"] = np.log((counted["bad"] + 0.5) / (counted["good"] + 0.5) * ratio)
    counted = counted[(counted["bad"] >= least_contexts) & (counted["strength"] > 1.5)]
    counted["worth"] = counted["bad"] * counted["strength"]
    counted["length"] = counted["stem"].str.len()
    insults: dict[str, int] = {}
    for row in counted.sort_values(["worth", "length", "stem"], ascending=[False, False, True]).itertuples():
        if not any(row.stem.startswith(s) or s.startswith(row.stem) for s in insults):
            insults[row.stem] = int(np.clip(round(row.strength), 1, 9))
    return insults


def logistic_weights(x: np.ndarray, y: np.ndarray, penalty: float = 0.1, rounds: int = 30) -> np.ndarray:
    """Weights and constant of a penalized logistic regression, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    ridge = np.diag([penalty] * (x.shape[1] - 1) + [1e-6])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit(docs: DataFrame, labels: DataFrame, space: Workspace, sample_rows: int = 8000) -> ToxicityModel:
    """Learn insults and weights from at most ``sample_rows`` labelled documents, chosen by hash.

    ``labels`` has ``doc_id`` and ``toxic``; rows with nulls are left out.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    sample = space.write(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "toxicity-sample")
    insults = learned_insults(sample)
    if not insults:
        return ToxicityModel({}, (0.0, 0.0, 0.0, -30.0))

    def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = ClauseScorer(insults)
        for frame in frames:
            yield pd.DataFrame([(*scorer.features(t), y) for t, y in zip(frame["text"], frame["toxic"])], columns=["a", "b", "c", "toxic"])

    known = sample.mapInPandas(features, "a double, b double, c double, toxic int").toPandas()
    weights = logistic_weights(known[["a", "b", "c"]].to_numpy(), known["toxic"].to_numpy(float))
    return ToxicityModel(insults, tuple(map(float, weights)))


def toxicity(model: ToxicityModel):
    """A column function from text to the probability that it is toxic."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = ClauseScorer(model.insults)
        for batch in texts:
            yield pd.Series(model.score(np.array([scorer.features(t) for t in batch]).reshape(-1, 3)))

    return score
