"""Document operators against brute-force versions, on small invented texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from claimlens.llm import byte_bpe, packing, secret_scan, simhash, token_counts, token_files, toxicity
from claimlens.llm.components import smallest_reachable
from claimlens.sources.storage import Workspace

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts() -> list[str | None]:
    """Made-up texts: ordinary, odd, repeated, near copies, empty, null and very long."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeéß'") for _ in range(rng.randint(1, 9))) for _ in range(300)]
    prose = [" ".join(rng.choice(words) for _ in range(n)) for n in (3, 5, 30, 60, 200, 900)]
    odd = ["", None, " ", "\n\n a b　c\u0085 ", "İstanbul ΣΑΣ ½ ² 한국 🙂 ʼn", "a" * 300, "x  y \n z ", "<|endoftext|> a  <|endoftext|>",
           "ONE two Three.\nfour,five\n", "don't IT'S we'll"]
    near = prose[4].rsplit(" ", 1)[0] + " changed"
    return [*prose, *odd, prose[4], near, prose[5] + "\n" + prose[5], " ".join(words) * 60]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, -1.0, "clash") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, score double, kept string").repartition(3)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_covering_masks_hide_every_small_difference():
    rng, masks = random.Random(1), simhash.covering_masks(4)
    assert len(masks) == 31
    for _ in range(3000):
        difference = sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
        assert any(difference & m == 0 for m in masks)


def test_simhash_groups(spark, docs):
    got = by_id(simhash.near_duplicates(docs, Workspace.fresh(spark, "test")))
    prints = {}
    for i, text in enumerate(texts()):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert got[i]["fingerprint"] == f"{prints[i]:016x}"
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    assert {i: r["component_id"] for i, r in got.items()} == group


def test_large_buckets_keep_their_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 16)
    chain = [0]
    for step in range(200):
        chain.append(chain[-1] ^ (1 << (step * 7 % 64)) ^ (1 << (step * 11 % 61)))
    nodes = spark.createDataFrame([(int(np.array(x, np.uint64).view(np.int64)),) for x in set(chain)], "node long")
    from claimlens.llm.components import connected_components
    found = connected_components(simhash.near_links(nodes, 4), Workspace.fresh(spark, "test"))
    assert found.select("component").distinct().count() == 1
    assert found.count() == len(set(chain)) - 1


def test_token_files_round_trip(spark, docs):
    path, space = tokenizer("byte_bpe_50k.json"), Workspace.fresh(spark, "test")
    got = by_id(token_files.read_token_files(spark, token_files.write_token_files(docs, path, 0, space)))
    library, before = Tokenizer.from_file(path), 0
    for i, text in enumerate(texts()):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(got[i]["ids"], "<u4").tolist() == ids
        assert got[i]["start"] == before
        before += len(ids)


def test_code_lengths_are_optimal_within_the_limit():
    import heapq
    rng = np.random.default_rng(2)
    for n in (2, 3, 17, 200):
        counts = rng.integers(1, 50, n)
        heap, total = counts.tolist(), 0
        heapq.heapify(heap)
        while len(heap) > 1:
            pair = heapq.heappop(heap) + heapq.heappop(heap)
            total += pair
            heapq.heappush(heap, pair)
        assert (token_files.code_lengths(counts) * counts).sum() == total
    steep = token_files.code_lengths(2 ** np.arange(30), 8)
    assert steep.max() == 8 and (0.5 ** steep).sum() <= 1


def test_token_counts(docs):
    path = tokenizer("word_bpe_49k.json")
    got, library = by_id(token_counts.token_counts(docs, path, 100)), Tokenizer.from_file(path)
    for i, text in enumerate(texts()):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[i]["n_tokens"], got[i]["n_bytes"], got[i]["over_limit"]) == (n, len((text or "").encode()), n > 100)


def test_packing_places_every_token_once(docs):
    path = tokenizer("word_bpe_49k.json")
    rows, library = packing.packed(docs.coalesce(1), path, 1, with_ids=True).collect(), Tokenizer.from_file(path)
    pieces, sequences = {}, {}
    for r in rows:
        assert zlib.crc32(r["ids"]) == r["ids_crc32"]
        pieces.setdefault(r["doc_id"], []).append((r["start"], r["ids"]))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"], r["window"]))
    for i, text in enumerate(texts()):
        ids = np.frombuffer(b"".join(x for _, x in sorted(pieces[i])), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 1]
    short = 0
    for parts in sequences.values():
        end = 0
        for offset, length, window in sorted(parts):
            assert offset == end
            end += length
        assert end <= window
        short += end < window
    assert short <= 1


def test_byte_bpe_matches_the_ranks(docs):
    path = tokenizer("byte_bpe_multi_50k.tiktoken")
    ranks = {t: i for i, t in enumerate(byte_bpe.read_ranks(path))}
    direct = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = by_id(byte_bpe.decoded(byte_bpe.encoded(docs, path), path))
    for i, text in enumerate(texts()):
        assert got[i]["ids"] == direct.encode_ordinary(text or "")
        assert bytes(got[i]["content"]) == (text or "").encode()
    starts, ends = byte_bpe.coder(path).offsets(np.array(direct.encode_ordinary("h한é🙂x")))
    assert starts[0] == 0 and ends[-1] == 5 and (ends > starts).all()


def test_grammar_weighs_clauses():
    scorer = toxicity.ClauseScorer({"foolish": 6})
    score = lambda text: scorer.features(text)[0]
    assert score("you foolishly act") > score("a foolish act") > score("this is not foolish") > score("a fine act") == 0
    assert score("he said foolish things") < score("foolish things")
    assert score("we will hurt you") > 0 == score("it may hurt")
    assert scorer.features(None) == scorer.features("") == (0.0, 0.0, 0.0)


def test_toxicity_is_learned(spark):
    rng = random.Random(8)  # "zonkish" is an insult made up for this test
    text = lambda bad: " ".join([rng.choice("abcdefgh") * 5 for _ in range(30)] + ["zonkish " + rng.choice("abc") * 6] * bad)
    words = lambda bad: " ".join(rng.sample((text(bad)).split(" "), 30))
    rows = [(i, words(4 * (i % 4 == 0)), int(i % 4 == 0)) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(frame.select("doc_id", "text"), frame.select("doc_id", "toxic").where("doc_id < 250"), Workspace.fresh(spark, "test"))
    scored = frame.where("doc_id >= 250").select("toxic", toxicity.toxicity(model)("text").alias("score")).collect()
    assert np.mean([(r["score"] >= 0.7) == bool(r["toxic"]) for r in scored]) > 0.9
    empty = toxicity.fit(frame.select("doc_id", "text").limit(0), frame.select("doc_id", "toxic"), Workspace.fresh(spark, "test"))
    assert empty.insults == {}


def test_secrets_are_masked_and_harmless_numbers_stay(spark):
    rng = random.Random(4)  # keys and numbers are made up for this test
    key = lambda: hashlib.sha1(str(rng.random()).encode()).hexdigest()
    rows = [(i, f'some words token = "{key()}" and card {rng.randrange(10**15, 10**16)} at host{i % 9}.mail.example.com') for i in range(60)]
    frame = spark.createDataFrame([*rows, (None, None), (None, "")], "doc_id long, text string")
    found = secret_scan.scan(frame, Workspace.fresh(spark, "test"))
    assert {(r["length"], r["is_secret"]) for r in found.select("length", "is_secret").distinct().collect()} >= {(40, True), (16, False)}
    clean = secret_scan.masked(frame, found)
    assert clean.count() == 62 and clean.columns == frame.columns
    assert clean.where(F.col("text").rlike("[0-9a-f]{40}")).isEmpty()
    assert clean.where(F.col("text").rlike("card [0-9]{16}")).count() == 60


def test_quoted_credentials_of_any_form_are_masked(spark):
    rng = random.Random(12)  # all credentials are made up for this test
    key = lambda: hashlib.sha1(str(rng.random()).encode()).hexdigest()
    common = [f'some words token = "{key()}" and card {rng.randrange(10**15, 10**16)} at host{i % 9}.mail.example.com' for i in range(300)]
    secret = ['password = "Tr0ub4dor&3"', "db_passwd: 'x!9$k (long) #2 & 7~w^q%zz1234567890abcdef12'", 'API_KEY="QwErTyUiOpAsDfGhJkLz"',
              '{"secret": "a\\"b;c"}', 'os.environ["DB_PASSWORD"] = "hunter2"', 'pwd = "12345678"', 'password: str = "z"']
    plain = ['"author": "Jane Doe"', '{"key": "color"}', 'title = "A token of thanks"']
    frame = spark.createDataFrame(list(enumerate([*common, *secret, *plain])), "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in secret_scan.masked(frame, secret_scan.scan(frame, Workspace.fresh(spark, "test"))).collect()}
    assert [clean[300 + i] for i in range(10)] == [
        'password = "<secret>"', "db_passwd: '<secret>'", 'API_KEY="<secret>"', '{"secret": "<secret>"}', 'os.environ["DB_PASSWORD"] = "<secret>"',
        'pwd = "<secret>"', 'password: str = "<secret>"', *plain]


def test_unquoted_credentials_are_masked(spark):
    rng = random.Random(13)  # all credentials are made up for this test
    key = lambda: hashlib.sha1(str(rng.random()).encode()).hexdigest()
    common = [f'some words token = "{key()}" and card {rng.randrange(10**15, 10**16)} at host{i % 9}.mail.example.com' for i in range(300)]
    secret = ["DB_PASSWORD=Tr0ub4dor&3", "password: hunter2", "curl -u admin:S3cr3tPass! https://a.example.com", "postgres://app:pa55word@db.example.com/x"]
    plain = ["The password: choose one you like", "http://www.example.com:8080/a", "note: 4711 tokens: many", "http://example.com/a:b1@c"]
    frame = spark.createDataFrame(list(enumerate([*common, *secret, *plain])), "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in secret_scan.masked(frame, secret_scan.scan(frame, Workspace.fresh(spark, "test"))).collect()}
    assert [clean[300 + i] for i in range(8)] == [
        "DB_PASSWORD=<secret>", "password: <secret>", "curl -u admin:<secret> https://a.example.com", "postgres://app:<secret>@db.example.com/x", *plain]


def test_other_forms_of_threats_count():
    scorer = toxicity.ClauseScorer({})
    threats = ["I am killing you.", "This hurts you!", "er tötet dich", "we shooted you"]
    assert all(scorer.features(t)[1] > 0 for t in threats)
    assert not any(scorer.features(t)[1] for t in ["killing time is fun", "he said killing you", "you are kind"])


def test_dictionary_has_words_far_from_candidates(spark, monkeypatch):
    used, measure = [], secret_scan.with_shapes
    monkeypatch.setattr(secret_scan, "with_shapes", lambda findings, words: used.extend(words) or measure(findings, words))
    rows = [(1, "id = build_4711_harbour_lantern;"), (2, "the harbour and the lantern"), (3, "a lantern at the harbour")]
    secret_scan.scan(spark.createDataFrame(rows, "doc_id long, text string"), Workspace.fresh(spark, "test")).collect()
    assert {"harbour", "lantern", "the"} <= set(used)


def test_one_row_of_each_near_duplicate_group_stays(spark):
    words = lambda seed: " ".join(str(random.Random(seed * 1000 + k).random()) for k in range(40))
    a, b, c, d = map(words, range(4))
    rows = [(1, a), (1, a), (2, a), (None, b), (None, b), (3, c), (4, c), (4, d), (None, a)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (None, b), (3, c), (4, d)], key=str)


def test_empty_tables(spark, docs):
    none, space = docs.limit(0), Workspace.fresh(spark, "test")
    assert simhash.near_duplicates(none, space).isEmpty()
    assert packing.packed(none, tokenizer("word_bpe_49k.json"), 1).isEmpty()
    assert secret_scan.scan(none, Workspace.fresh(spark, "test")).isEmpty()
    path = token_files.write_token_files(none, tokenizer("byte_bpe_50k.json"), 0, Workspace.fresh(spark, "test"))
    assert token_files.read_token_files(spark, path).isEmpty()


def test_groups_never_pass_through_a_broadcast(spark):
    """Both sides of these joins grow with the documents."""
    nodes = spark.range(100).select(F.col("id").alias("node"), F.col("id").alias("first_id"))
    edges = spark.range(1, 50).select(F.col("id").alias("node"), (F.col("id") - 1).alias("other"))
    groups = smallest_reachable(nodes, edges, Workspace.fresh(spark, "test"))
    assert groups.where("component_id = 0").count() == 50
    assert "Broadcast" not in groups._jdf.queryExecution().executedPlan().toString()
