"""Text quality by pairwise ranking: a score learned from which of two documents is better.

Every labelled good document is preferred to every labelled bad one.  A
Bradley-Terry model says how likely such a preference is: the logistic function
of the difference between the two documents' scores.  A score is a weighted sum
of text statistics, so the weights follow from a logistic loss on the
differences of statistics, over all pairs of a good and a bad labelled document.
Documents whose scores differ by less than ``SCORE_STEP`` have nearly the same part in
this loss, so their statistics are added up first and only sums are paired.  The
threshold is a quantile of all labelled documents' scores: as many lie below it as are
labelled bad.

Defined results: null and empty texts are scored as having no words.  Without
labelled documents of both kinds every document scores 0.5.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.quality import counts_of
from claimlens.operators.positions import exact_quantiles
from claimlens.sources.storage import passing_table, passing_tables

SCORE_STEP = 0.05
#: All pairs together weigh as much against the penalty on large weights as this many.
PAIR_WEIGHT = 100_000
UPPER, DIGITS, SHOUTS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?"
FEATURES = ["symbols", "capitals", "digits", "shouts", "repeated words", "repeated lines", "echoes", "short words", "long words", "few words"]


def features(text: str | None) -> tuple[float, ...]:
    """Text statistics between 0 and 1, in the order of ``FEATURES``; all grow with what makes texts poor."""
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words = counts_of(text)
    data = (text or "").encode()
    words, some, chars = data.split(), max(n_words, 1), max(word_chars, 1)
    share = lambda characters, of: min(1.0, (len(data) - len(data.translate(None, characters))) / of)
    echoes = sum(map(bytes.__eq__, words, words[1:]))
    length = word_chars / some
    return (min(1.0, n_symbols / some) ** 0.5, share(UPPER, chars), share(DIGITS, chars), share(SHOUTS, some) ** 0.5, n_repeat_words / some,
            n_dup_lines / max((text or "").count("\n") + 1, 1), (echoes / some) ** 0.5, max(0.0, 1 - length / 4), min(1.0, max(0.0, length / 8 - 1)),
            1 / (1 + n_words / 20))


@dataclass(frozen=True)
class RankingModel:
    """Weights of the features; documents that score above ``threshold`` count as good."""

    weights: tuple[float, ...]
    threshold: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """How likely each row is to be preferred to a document at the threshold."""
        return logistic(x @ np.array(self.weights) - self.threshold)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def preference_weights(differences: np.ndarray, penalty: float = 1.0, rounds: int = 50) -> np.ndarray:
    """Weights under which the preferred document of each pair scores higher, by Newton's method.

    ``differences`` holds the better document's features less the other's.
    """
    def slopes(w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        doubt = 1 - logistic(differences @ w)
        return differences.T @ doubt, (differences * (doubt * (1 - doubt))[:, None]).T @ differences

    return _newton(slopes, differences.shape[1], penalty, rounds, 1e-8)


def _newton(slopes: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], size: int, penalty: float, rounds: int, enough: float) -> np.ndarray:
    """The weights at which the slope of the loss meets the penalty's; steps below ``enough`` end the search."""
    w = np.zeros(size)
    for _ in range(rounds):
        slope, curve = slopes(w)
        step = np.linalg.solve(curve + penalty * np.eye(size), slope - penalty * w)
        w += step
        if np.abs(step).max() < enough:
            break
    return w


def _score(w: np.ndarray) -> Column:
    return sum((F.col(f"x{i}") * float(v) for i, v in enumerate(w)), F.lit(0.0))


def all_pairs_slopes(known: DataFrame, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean slope and curvature of the preference loss over all pairs of a good and a bad row (``good, x0, x1, ...``)."""
    size = len(w)
    upper = [(i, j) for i in range(size) for j in range(i, size)]
    sums = known.groupBy("good", F.round(_score(w) / SCORE_STEP).alias("step")).agg(
        F.count("*").alias("n"), *[F.sum(f"x{i}").alias(f"s{i}") for i in range(size)],
        *[F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"q{i}_{j}") for i, j in upper]).collect()
    sides = []
    for good in (True, False):
        rows = np.array([r[2:] for r in sums if r["good"] == good], float)
        squares = np.zeros((len(rows), size, size))
        for at, (i, j) in enumerate(upper):
            squares[:, i, j] = squares[:, j, i] = rows[:, 1 + size + at]
        sides.append((rows[:, 0], rows[:, 1:1 + size], squares))
    (n, x, xx), (m, y, yy) = sides
    doubt = 1 - logistic((x @ w / n)[:, None] - (y @ w / m)[None, :])
    bend = doubt * (1 - doubt)
    crossed = x.T @ bend @ y
    slope = x.T @ (doubt @ m) - y.T @ (n @ doubt)
    curve = np.tensordot(bend @ m, xx, 1) + np.tensordot(n @ bend, yy, 1) - crossed - crossed.T
    return slope / (n.sum() * m.sum()), curve / (n.sum() * m.sum())


def fit(docs: DataFrame, labels: DataFrame, penalty: float = 1.0, rounds: int = 25) -> RankingModel:
    """Learn from all labelled documents and all preferences among them.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); rows with nulls are left out.
    """

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([*map(features, texts)])

    marked = labels.where("doc_id is not null and quality is not null").select("doc_id", (F.col("quality").cast("int") == 1).alias("good"))
    # Measured before the join, so that no text is shuffled.
    rows = docs.select("doc_id", measured("text").alias("x")).join(marked, "doc_id")
    size = len(FEATURES)
    with passing_tables(docs.sparkSession):
        known = passing_table(rows.select("good", *[F.col("x")[i].alias(f"x{i}") for i in range(size)]))
        good, total = known.agg(F.count_if("good"), F.count("*")).first()
        if good in (0, total):
            return RankingModel((0.0,) * size, 0.0)
        weights = _newton(lambda w: tuple(PAIR_WEIGHT * part for part in all_pairs_slopes(known, w)), size, penalty, rounds, 1e-3)
        scores = known.select(F.lit(0).alias("all"), _score(weights).alias("score"))
        threshold = exact_quantiles(scores, ["all"], "score", {"threshold": 1 - good / total}).first()["threshold"]
    return RankingModel(tuple(map(float, weights)), float(threshold))


def quality_score(model: RankingModel):
    """A column function from text to its score between 0 and 1; good documents score 0.5 or more."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([*map(features, texts)]).reshape(-1, len(FEATURES))))

    return score
