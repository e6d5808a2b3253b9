"""Embedding groups and address rules against brute-force versions, on small invented rows."""

from __future__ import annotations

import numpy as np

from claimlens.llm import urls, vectors
from claimlens.llm.blocks import gathered
from claimlens.sources.storage import Workspace

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(40, 16))
    near = np.concatenate([base, base + rng.normal(scale=0.05, size=base.shape), base[:5], base[:5] * 2])
    rows = [(i, v.tolist(), int(i % 40 % 3)) for i, v in enumerate(near)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [1.0] * 16, None), (904, [], 1), (905, [1.0, None], 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r for r in vectors.near_duplicates(frame, Workspace.fresh(spark, "test"), rows_per_cell=7).collect()}
    unit, label = near / np.linalg.norm(near, axis=1, keepdims=True), np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label[None, :])
    group = np.arange(len(near))
    for _ in group:
        group = np.array([group[row].min() for row in linked])
    for i in range(len(near)):
        assert (got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (linked[i].sum() - 1, group[i], group[i] == i)
    assert all((got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True) for i, *_ in odd)


def test_links_across_cell_borders_are_counted(spark):
    near = np.random.default_rng(9).normal(size=(400, 3))
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(near)], "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r["n_links"] for r in vectors.near_duplicates(frame, Workspace.fresh(spark, "test"), rows_per_cell=40).collect()}
    unit = near / np.linalg.norm(near, axis=1, keepdims=True)
    assert [got[i] for i in range(len(near))] == ((unit @ unit.T >= 0.98).sum(axis=1) - 1).tolist()


def test_crowded_cells_copy_few_vectors(spark, monkeypatch):
    """Each of 3000 vectors in one cell is sent once as a member and once as a visitor."""
    rows = [(i, v.tolist(), 0) for i, v in enumerate(np.random.default_rng(4).normal(size=(3000, 8)))]
    sent = []
    monkeypatch.setattr(vectors, "gathered", lambda frame, keys: sent.append(frame.count()) or gathered(frame, keys))
    vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), Workspace.fresh(spark, "test"))
    assert sent == [6000]


def test_address_rules_and_mined_words(spark):
    pages = [(1, "http://WWW.Example.NET/en/1"), (2, "http://a.net/x?y"), (3, "http://net/"), (4, "http://notnet.example.com/de/3#a"),
             (5, "http://x.org/fr/5.html"), (6, None), (7, "no address"), (8, "http://a.net"), (9, "http://xnet.com/de/")]
    pages += [(None, "http://bad-deals.example.com/en/x"), (7, "http://bad-deals.example.com/en/y"), (None, "http://news.example.com/en/x")]
    pages += [(100 + i, f"http://{'bad-deals' if i % 2 else 'news'}.example.com/en/{i}") for i in range(200)]
    labels = [(i, int(i % 2 == 0), 0) for i in range(100)]
    rows = urls.judged(spark.createDataFrame(pages, "page_id long, url string"),
                                                spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), RULES).collect()
    got = {r["page_id"]: r for r in rows if r["path"] not in ("/en/x", "/en/y")}
    assert len(rows) == len(pages)
    assert {(r["page_id"], r["host"], r["verdict"]) for r in rows if r["path"] in ("/en/x", "/en/y")} == {
        (None, "bad-deals.example.com", "block"), (7, "bad-deals.example.com", "block"), (None, "news.example.com", "allow")}
    assert [(got[i]["host"], got[i]["path"], got[i]["rule"], got[i]["verdict"]) for i in range(1, 10)] == [
        ("www.example.net", "/en/1", "example.net/en/", "allow"), ("a.net", "/x", "net/", "block"), ("net", "/", "net/", "block"),
        ("notnet.example.com", "/de/3", "example.com/de/", "block"), ("x.org", "/fr/5.html", "org/fr/", "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("a.net", "", None, "allow"), ("xnet.com", "/de/", None, "allow")]
    assert all(got[100 + i]["verdict"] == ("block" if i % 2 else "allow") for i in range(200))
