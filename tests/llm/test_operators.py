"""Each operator against a plain version of itself, over small rows with odd ones among them."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from geostrata.llm import (byte_bpe, decontamination, hilbert, language, near_duplicates, neighbours, quality, secret_scan,
                           token_files, warc)

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")


def _texts():
    """Invented word salad: near copies, exact copies, short, empty and missing texts."""
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n", "one", "one two", "One two", "ein kurzer Satz über Öl"]
    for _ in range(12):
        base = draw.choices(words, k=draw.choice([8, 40, 90]))
        texts.append(" ".join(base))
        for _ in range(draw.randrange(6)):
            copy = list(base)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "kept") for i, t in enumerate(_texts())] + [(3, "one", "a repeated key")]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


def test_near_duplicates_match_all_pairs(spark, docs):
    rows = docs.select("doc_id", "text").collect()
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(r[0] for r, own in zip(rows, group) if own == g) for g in group}
    expected = sorted((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group))
    assert sorted(map(tuple, near_duplicates.near_duplicates(docs).collect())) == expected
    kept = near_duplicates.without_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(least.values())


def test_near_duplicates_of_nothing(spark, docs):
    assert near_duplicates.near_duplicates(docs.where("false")).count() == 0


def test_neighbours_reach_most_of_the_true_ones(spark):
    x = np.random.default_rng(3).normal(size=(600, 16)).astype(np.float32)
    rows = [(i, v.tolist(), "extra") for i, v in enumerate(x)]
    rows += [(600, None, ""), (601, [0.0] * 16, ""), (602, [float("nan")] * 16, ""), (603, [None] + [1.0] * 15, "")]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string"),
                               F.col("vec_id") % 20 == 0, k=10).collect()
    hits = 0
    for q in range(0, 600, 20):
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        exact = x.astype(float) @ x[q].astype(float)
        assert [r.score for r in own] == pytest.approx([exact[r.vec_id] for r in own])
        assert [(-r.score, r.vec_id) for r in own] == sorted((-r.score, r.vec_id) for r in own) and len(own) == 10
        hits += len({r.vec_id for r in own} & set([i for i in np.argsort(-exact) if i != q][:10]))
    assert len(found) == 300 and hits >= 0.9 * 300


def test_neighbours_beyond_a_tight_group_are_found(spark):
    draw = np.random.default_rng(4)
    x = (np.repeat(draw.normal(size=(120, 16)), 5, axis=0) + 0.01 * draw.normal(size=(600, 16))).astype(np.float32)
    found = neighbours.nearest(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>"),
                               F.col("vec_id") % 50 == 0).groupBy("query_id").count().collect()
    assert len(found) == 12 and {r["count"] for r in found} == {20}


def test_a_hard_search_goes_on_when_all_others_have_ended(spark, monkeypatch):
    # vector i is linked to i + 1 only; searches for the first 200 find an end at once, the one for 1000 has a long way to go
    angle = np.concatenate([np.arange(400) * 10.0, 5000 + np.arange(12) * 0.1])
    ids = [*range(400), *range(1000, 1012)]
    x = np.stack([np.cos(angle), np.sin(angle)], 1).astype(np.float32)
    edges = [(i, i + 1) for i in range(0, 400, 2)] + [(i, i + 1) for i in range(1000, 1011)]
    at = {v: x[i].astype(float) for i, v in enumerate(ids)}
    graph = spark.createDataFrame([(a, b, float(at[a] @ at[b]), 1) for a, b in edges], "id long, near long, score float, rank int")
    monkeypatch.setattr(neighbours, "build_graph", lambda packed: graph)
    rows = spark.createDataFrame([(v, x[i].tolist()) for i, v in enumerate(ids)], "vec_id long, embedding array<float>")
    found = neighbours.nearest(rows, (F.col("vec_id") % 2 == 0) & (F.col("vec_id") <= 1000)).where("query_id = 1000").collect()
    assert {r.vec_id for r in found} == set(range(1001, 1012))


def test_neighbour_lists_grow_until_they_settle(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SLICE", 32)  # a start as poor as that of a large table: three rounds reach 0.41
    x = np.random.default_rng(4).normal(size=(3000, 12)).astype(np.float32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    packed = spark.createDataFrame([(i, bytearray(v.astype(np.float16).tobytes())) for i, v in enumerate(x)], "id long, short binary")
    found = neighbours.build_graph(packed, degree=10, slices=2).where("id < 200").collect()
    exact = np.argsort(-(x[:200] @ x.T), axis=1)[:, 1:21]
    assert sum(r.near in exact[r.id] for r in found) >= 0.46 * 200 * 20


def test_benchmark_windows_are_found_exactly(spark):
    words = [f"b{i}" for i in range(30)]
    items = [("long", " ".join(words[:14])), ("short", "Zeta eta"), ("none", None), ("empty", "..."), ("twin", " ".join(words[:14]))]
    texts = ["x " + " ".join(words[2:12]) + " y", " ".join(words[:9]), "a ZETA-eta b", None, "", "zeta", " ".join(words[:14] * 2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.find_contamination(docs, spark.createDataFrame(items, "item_id string, text string"))
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()}
    both = ["long", "twin"]
    assert got == {0: (12, 10, both), 1: (9, 0, []), 2: (4, 2, ["short"]), 3: (0, 0, []), 4: (0, 0, []), 5: (1, 0, []), 6: (28, 28, both)}


def test_archives_return_every_page(spark, tmp_path):
    page = "<p>" + "long enough to be shared " * 8
    pages = [(1, "http://a/ü", page), (2, None, page), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", "é" * 500)]
    listed = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path))
    got = {r.page_id: r for r in warc.read_archives(listed).collect()}
    assert {k: r.refers_to for k, r in got.items()} == {1: None, 2: 1, 3: None, 4: None, 5: None, 6: None}
    for key, _, html in pages:
        payload = (html or "").encode()
        assert (got[key].payload_bytes, got[key].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert key == 2 or bytes(got[key].payload) == payload


def test_secrets_are_found_once_and_masked(spark, tmp_path):
    # invented credentials
    texts = ['x password = "hunter2hunter2" y', "AKIA" + "Z" * 16, "deadbeef" * 3, "token: abc", None, "AKIA" + "Z" * 16]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for _ in range(2):  # the second scan finds everything in the ledger
        found = secret_scan.scan_secrets(docs, f"{tmp_path}/ledger").orderBy("doc_id")
        assert [[s.kind for s in r.secrets] for r in found.collect()] == [["assign"], ["access"], ["hex"], [], [], ["access"]]
    assert spark.read.parquet(f"{tmp_path}/ledger/*").count() == 5
    masked = found.select(secret_scan.redacted(F.col("text"), F.col("secrets"))).first()[0]
    assert masked.startswith("x [secret]") and masked.endswith(" y") and "hunter2" not in masked


def test_shards_are_even_and_gapless(spark):
    rows = spark.range(1000).select("id", F.when(F.col("id") % 3 > 0, F.lit("hot")).alias("kind"), (F.col("id") % 7).alias("size"))
    placed = hilbert.hilbert_shards(rows, ["size", "kind"], 7, ["id"]).groupBy("shard").agg(
        F.count("*").alias("n"), F.countDistinct("slot").alias("slots"), F.max("slot").alias("last")).collect()
    assert len(placed) == 7 and {r.n for r in placed} == {142, 143}
    assert all(r.slots == r.n == r["last"] + 1 for r in placed)


def test_quality_and_language_are_learnt(spark):
    draw = random.Random(2)
    speech = {"xx": "ba be bi bo bu".split(), "yy": "kra kre kri kro kru".split()}
    rows = [(i, " ".join(draw.choices(speech[lang], k=30)), lang, int(lang == "xx")) for i, lang in enumerate(["xx", "yy"] * 60)]
    docs = spark.createDataFrame(rows + [(120, None, None, None), (121, "12 34", "xx", None)], "doc_id long, text string, lang string, good int")
    held = quality.held_out("doc_id", 3, 1)
    machine = quality.train(docs, docs.where(~held).select("doc_id", "good"), "doc_id", "good")
    scored = quality.score_quality(docs, machine).where(held & F.col("good").isNotNull()).collect()
    assert len(scored) > 20 and all((r.score >= 0.5) == bool(r.good) for r in scored)
    found = language.identify(docs, language.train(docs.where(~held))).collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 120 else "und") for r in found)


def test_a_rare_language_keeps_its_contexts(spark):
    # invented languages: one with many different words, one with a single document
    draw = random.Random(6)
    common = [" ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(20)) for _ in range(40)]
    rows = [(i, t, "common") for i, t in enumerate(common)] + [(40, "uvu vuv wuw vwv", "rare")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    whole, parts = ({r.doc_id: r for r in language.identify(docs, language.train(docs, leaves=n)).collect()} for n in (10**6, 300))
    assert all(r.lang_pred == r.lang for r in parts.values()) and len(parts) == 41
    assert [parts[i].score for i in range(41)] == pytest.approx([whole[i].score for i in range(41)])


@needs_tokenizers
def test_token_ids_equal_the_library_and_decode_to_the_text(spark):
    codec = byte_bpe.TreeCodec(byte_bpe.read_ranks(f"{TOKENIZERS}/byte_bpe_50k.tiktoken"), leaf=16)
    for text in [t or "" for t in _texts()] + ["a" * 200, "  \n\n  x  " * 30, "don't 12345 ...", "日本語" * 40, "é 😀 " * 30]:
        ids = codec.encode(text)
        assert ids.tolist() == codec.bpe.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


@needs_tokenizers
def test_token_files_return_what_was_written(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    path = f"{TOKENIZERS}/word_bpe_49k.json"
    plain, start = Tokenizer.from_file(path), 0
    plain.encode_special_tokens = True
    unique = docs.dropDuplicates(["doc_id"])
    got = token_files.read_tokens(token_files.write_tokens(unique, path, str(tmp_path))).orderBy("key").collect()
    texts = {r.doc_id: r.text for r in unique.collect()}
    assert [r.key for r in got] == sorted(texts)
    for r in got:
        ids = plain.encode(texts[r.key] or "", add_special_tokens=False).ids + [2]
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
