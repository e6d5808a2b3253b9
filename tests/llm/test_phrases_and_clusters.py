"""Collocations, whole-number clusters and quality ranking against brute-force versions, on small invented rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from claimlens.llm import centroids, collocations, preferences
from claimlens.sources.storage import Workspace


def made_up_rows() -> list[tuple[int, str | None, str | None]]:
    """Made-up texts in two languages and none: frequent phrases inside random words, odd signs, repeats and nulls."""
    rng = random.Random(8)
    words = ["a", "b", "É", "New", "york", "c_d", "x\x1cy", "of"]
    phrases = ["New York city hall", "a b c d e f", "\tstock  exchange", "b b b b", "of the of the"]
    texts = [" ".join(rng.choice(phrases) if rng.random() < 0.3 else rng.choice(words) for _ in range(rng.randint(0, 40)))
             .replace("of ", rng.choice(["of ", "of, ", "of\n"])) for _ in range(120)]
    rows = [(i, t, (None, "en", "de")[i % 3]) for i, t in enumerate(texts)]
    return [*rows, (900, None, "en"), (901, "", None), (902, " ;\r\n", "fr"), rows[4], rows[4], (903, "long words " * 3000, "en")]


def expected_phrases(rows, least: int, most: int, percent: int) -> dict:
    lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    counts, total = defaultdict(Counter), Counter()
    for _, text, language in rows:
        language = language or "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower(text)):
            words = re.findall("[^\x20\x09]+", piece)
            total[language] += len(words)
            counts[language].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    result = {}
    for language, count in counts.items():
        candidates = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = lambda p, q: len(p) < len(q) and any(q[i:i + len(p)] == p for i in range(len(q)))
        ranked = []
        for p, a in candidates.items():
            if any(inside(p, q) and 100 * b >= percent * a for q, b in candidates.items()):
                continue
            score, k = min((1000 * a * total[language] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:most], 1):
            result[language, rank] = (phrase.decode(), -a, left, right, total[language], -score)
    return result


@pytest.mark.parametrize("least, most, percent, bits", [(3, 2000, 100, 27), (5, 7, 80, 15), (1, 50, 100, 16)])
def test_collocations_match_brute_force(spark, monkeypatch, least, most, percent, bits):
    monkeypatch.setattr(collocations, "CHUNK_WORDS", 400)
    monkeypatch.setattr(collocations, "CHUNK_BYTES", 900)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, lang string, phrase string").repartition(3)
    got = collocations.collocations(docs, Workspace.fresh(spark, "test"), least, most, percent, bits).collect()
    assert {(r["lang"], r["rank"]): tuple(r)[2:] for r in got} == expected_phrases(rows, least, most, percent)
    assert len(got) == len({(r["lang"], r["rank"]) for r in got})


def test_scores_beyond_64_bits_stay_exact(spark):
    a, left, right, n = 3_000_000_001, 3_000_000_007, 5_000_000_011, 9_000_000_000_000_001
    rows = [("en", "x y", 2, a), ("en", "x", 1, left), ("en", "y", 1, right), ("en", "", 0, n)]
    cut, = collocations.scored_cuts(spark.createDataFrame(rows, "lang string, phrase string, size int, n long")).collect()
    assert cut["score"] == 1000 * a * n // (left * right)


def test_no_texts_have_no_phrases(spark):
    assert not collocations.collocations(spark.createDataFrame([], "text string, lang string"), Workspace.fresh(spark, "test")).collect()


def test_long_words_fill_a_chunk(monkeypatch):
    monkeypatch.setattr(collocations, "HELD_BYTES", 1000)
    texts = ["one " + "x" * 600 + ". two one", "one", "y" * 600, "two"]
    batch = pa.RecordBatch.from_arrays([pa.array(["en", "de", "en", "en"]), pa.array(texts)], names=["lang", "text"])
    found = [([(languages[g], chunk.names[c]) for g, c in zip(chunk.groups, chunk.codes)]) for chunk, languages in collocations.chunks(iter([batch]), 27)]
    assert found == [[("en", b"one"), ("en", b"x" * 600), ("en", b"."), ("en", b"two"), ("en", b"one"), ("en", b"."), ("de", b"one"), ("de", b"."),
                      ("en", b"y" * 600), ("en", b".")], [("en", b"two"), ("en", b".")]]


def test_nearest_centroid_matches_brute_force():
    rng = np.random.default_rng(2)
    for k, spread in ((1, 3), (16, 3), (40, 1), (16, 1 << 23)):
        centres, points = rng.integers(-spread, spread, (k, 64)), rng.integers(-spread, spread, (500, 64))
        points[:k] = centres[rng.permutation(k)]
        centres[k // 2] = centres[0]
        distance = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
        nearest, least = centroids.NearestCentroid(centres)(points)
        assert (nearest == distance.argmin(axis=1)).all() and (least == distance.min(axis=1)).all()


def test_clusters_match_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(scale=0.1, size=(300, 64)) + rng.integers(0, 3, (300, 1)) * 0.2)]
    odd = [(900, None), (901, [0.5] * 63), (902, [0.5] * 63 + [None]), (903, [float("nan")] * 64), (904, [float("inf")] * 64), (905, [1e30] * 64)]
    frame = spark.createDataFrame([(*r, "clash") for r in rows + odd + rows[:3]], "vec_id long, embedding array<double>, cluster string").repartition(5)
    got = centroids.clustered(frame, Workspace.fresh(spark, "test")).collect()

    ids = [i for i, _ in rows + rows[:3]]
    points = np.floor(np.array([v for _, v in rows + rows[:3]]) * 64).astype(int)
    start = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest())[:16]
    centres = points[start].copy()
    for step in range(4):
        distance = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
        cluster = distance.argmin(axis=1)
        for c in set(cluster) if step < 3 else ():
            centres[c] = points[cluster == c].sum(axis=0) // (cluster == c).sum()
    least = distance.min(axis=1)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    assert sorted(map(tuple, got)) == sorted(
        (i, c, d, least[cluster == c].sum(), least.sum(), digest[c]) for i, c, d in zip(ids, cluster.tolist(), least.tolist()))


def test_few_vectors_and_none(spark):
    frame = spark.createDataFrame([(None, [0.25] * 64), (1, [0.5] * 64)], "vec_id long, embedding array<double>")
    assert {(r["vec_id"], r["cluster"], r["distance"]) for r in centroids.clustered(frame, Workspace.fresh(spark, "test")).collect()} == {(1, 0, 0), (None, 1, 0)}
    assert not centroids.clustered(frame.where("false"), Workspace.fresh(spark, "test")).collect()


def ranked_documents() -> list[tuple[int, str, int]]:
    """Made-up documents: plain sentences, and ones that shout, stutter or are full of signs."""
    rng = random.Random(12)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8)))
    spoil = [lambda w: w.upper() + "!!", lambda w: f"{w} {w} {w}", lambda w: w + "###"]
    rows = []
    for i in range(400):
        words = [word() for _ in range(rng.randint(30, 300))]
        bad = i % 4 == 0
        rows.append((i, " ".join(map(spoil[i // 4 % 3], words) if bad else words), int(not bad)))
    return rows


def test_ranking_separates_documents_it_never_saw(spark):
    rows = ranked_documents()
    docs = spark.createDataFrame([(i, t, -1.0) for i, t, _ in rows] + [(None, None, None), (900, "", 0.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows[:200]] + [(None, 1), (3, None)], "doc_id long, quality int")
    model = preferences.fit(docs, labels)
    got = {r["doc_id"]: r["s"] for r in docs.select("doc_id", preferences.quality_score(model)("text").alias("s")).collect()}
    right = [(got[i] >= 0.5) == (q == 1) for i, _, q in rows[200:]]
    assert sum(right) >= 0.97 * len(right)
    assert got[None] == got[900] and 0 <= got[900] <= 1


def test_ranking_without_both_kinds_of_labels(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    for labels in ([], [(1, 1)]):
        model = preferences.fit(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert [r[0] for r in docs.select(preferences.quality_score(model)("text")).collect()] == [0.5, 0.5]


def test_preference_weights_are_the_best_fit():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 3)) + [0.5, -0.2, 0]
    loss = lambda w: np.log1p(np.exp(-x @ w)).sum() + 0.5 * w @ w
    w = preferences.preference_weights(x)
    assert all(loss(w) <= loss(w + rng.normal(scale=0.01, size=3)) for _ in range(50))


def test_ranking_learns_from_every_labelled_document(spark):
    rows = [(i, f"{text} {'#' * (i % 7)} {'A' * (i % 11)}", q) for i, (_, text, q) in enumerate((ranked_documents()[:24] * 400)[:9001])]
    docs = spark.createDataFrame([(i, t[:40], q) for i, t, q in rows], "doc_id long, text string, quality int")
    model = preferences.fit(docs.select("doc_id", "text"), docs.select("doc_id", "quality"))
    x, good = np.array([preferences.features(t[:40]) for _, t, _ in rows]), np.array([q == 1 for *_, q in rows])
    assert model.threshold == pytest.approx(np.quantile(x @ model.weights, 1 - good.mean()), abs=1e-9)
    kinds, place = np.unique(np.column_stack([x, good]), axis=0, return_inverse=True)
    times = np.bincount(place.ravel())
    better, worse = kinds[:, -1] == 1, kinds[:, -1] == 0
    pairs = (kinds[better, None, :-1] - kinds[None, worse, :-1]).reshape(-1, x.shape[1])
    weight = np.outer(times[better], times[worse]).ravel()
    loss = lambda w: preferences.PAIR_WEIGHT * np.average(np.logaddexp(0, -pairs @ w), weights=weight) + 0.5 * w @ w
    best, rng = np.array(model.weights), np.random.default_rng(2)
    assert all(loss(best) <= loss(best + rng.normal(scale=0.2, size=len(best))) for _ in range(20))
