"""Archives, mixes, vector searches and the pipeline on small made-up tables."""

import gzip
import hashlib
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cinerank.llm import ann_forest, mixing, topk_search, warc
from cinerank.sources.store import materialize
from tests.conftest import data_root
from tests.llm.helpers import best, by_id, documents, random_vectors


def _folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_archive_round_trip(spark):
    long = "x\r\n\r\nWARC/1.1\r\n" * 200
    rows = [(1, "http://a.org/1", long), (2, None, long), (3, "http://www.A.org:80/1", "short"), (4, "http://b.org/é x?q#f", None),
            (5, "http://b.org/2", "short"), (6, "not a url", "y" * 20_000_000), (7, "http://a.org/1", long), (8, " http://c.org/ ", "z")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("bytes", F.lit("own column"))
    root = _folder()
    warc.write_archive(pages, f"{root}/records")
    warc.index_archive(spark, f"{root}/records", f"{root}/index")
    got = by_id(warc.read_captures(spark, f"{root}/records", warc.find_captures(spark, f"{root}/index", pages)), "page_id")
    assert len(got) == len(rows)
    for page, url, html in rows:
        payload, r = (html or "").encode(), got[page]
        assert (r["payload_bytes"], r["payload_digest"], r["url"]) == (len(payload), hashlib.sha1(payload).hexdigest(), url)
        revisits = page in (1, 2)
        assert (r["record_type"], r["refers_to"]) == (("revisit", 7) if revisits else ("response", None))
        assert r["payload"] == (None if revisits else payload)
    broken = spark.createDataFrame([(1, "http://a.org/x\r\n", "a"), (2, "\n\thttp://a.org/x", "b")], "page_id long, url string, html string")
    warc.write_archive(broken, f"{root}/more")
    warc.index_archive(spark, f"{root}/more", f"{root}/more_index")
    assert warc.find_captures(spark, f"{root}/more_index", broken).count() == 2
    one = warc.find_captures(spark, f"{root}/index", spark.createDataFrame([("https://a.org/1",), ("http://none.org",)], "url string"))
    assert one.count() == 3
    for name in os.listdir(f"{root}/records"):
        if name.startswith("part-"):
            assert gzip.open(f"{root}/records/{name}").read().startswith(b"WARC/1.1")


def test_only_the_named_ranges_are_read(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 10)
    pages = spark.createDataFrame([(i, f"http://a.org/{i:04}", f"page {i} " * 50) for i in range(500)], "page_id long, url string, html string")
    root = _folder()
    warc.write_archive(pages.repartition(4), f"{root}/records")
    warc.index_archive(spark, f"{root}/records", f"{root}/index")
    wanted = spark.createDataFrame([("http://a.org/0123",)], "url string")
    [capture] = warc.find_captures(spark, f"{root}/index", wanted).collect()
    [block] = [r for r in spark.read.parquet(f"{root}/index/directory").collect() if r["first_key"] <= capture["key"] <= r["last_key"]]
    # All other bytes of the archive and the index become zeros.
    for folder, kept in ((f"{root}/records", capture), (f"{root}/index/blocks", block)):
        for name in os.listdir(folder):
            with open(f"{folder}/{name}", "r+b") as f:
                data, own = f.read(), slice(kept["at"], kept["at"] + kept["bytes"]) if name == kept["file"] else slice(0, 0)
                f.seek(0)
                f.write(bytes(own.start) + data[own] + bytes(len(data) - own.stop))
                assert name != kept["file"] or kept["bytes"] < len(data) / 10
    found = warc.read_captures(spark, f"{root}/records", warc.find_captures(spark, f"{root}/index", wanted)).collect()
    assert [(r["page_id"], r["payload"]) for r in found] == [(123, b"page 123 " * 50)]


def test_empty_archive(spark):
    pages, root = spark.createDataFrame([], "page_id long, url string, html string"), _folder()
    warc.write_archive(pages, f"{root}/records")
    warc.index_archive(spark, f"{root}/records", f"{root}/index")
    assert warc.find_captures(spark, f"{root}/index", pages).count() == 0


def _targets(sizes, weights=(3, 1, 2), share=1.5):
    """Share the budget by weight again and again until no source is above twice its size."""
    weight = {s: weights[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    full, budget = {}, share * sum(sizes.values())
    while True:
        rest = {s: w for s, w in weight.items() if s not in full}
        got = {s: (budget - sum(full.values())) * w / sum(rest.values()) for s, w in rest.items()}
        above = {s: 2.0 * sizes[s] for s in got if got[s] > 2 * sizes[s]}
        if not above:
            return full | got
        full |= above


def test_mix_meets_the_targets(spark):
    sources = {i: [None, "b", "a", "c", "hot", "hot", "hot"][i % 7] for i in range(1, 1401)}
    texts = ["w " * (i % 50) if i % 90 else None for i in range(1, 1401)]
    df = documents(spark, texts, sources)
    rows = by_id(mixing.mix(df))
    sizes = {}
    for i, s in sources.items():
        sizes[s] = sizes.get(s, 0) + rows[i]["size"]
    targets = _targets(sizes)
    for s, size in sizes.items():
        own = [rows[i] for i in rows if sources[i] == s]
        assert all(r["source_size"] == size and r["target"] == pytest.approx(targets[s]) for r in own)
        assert abs(sum(r["taken"] for r in own) - targets[s]) <= 50
        assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in own)
    assert rows == by_id(mixing.mix(df.repartition(5)))
    ordered = mixing.in_training_order(df)
    assert ordered.columns == df.columns and ordered.count() == sum(len(r["positions"]) for r in rows.values())
    assert mixing.mix(df.limit(0)).count() == 0
    # Rows without an id and rows that share one count like any other.
    unnamed = df.withColumn("text", F.concat("text", F.lit("v"), "doc_id")).withColumn("doc_id", F.when(F.col("doc_id") % 3 > 0, F.col("doc_id") % 5))
    sizes = lambda rows: rows.groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("source_size"))
    goals = {r["source"]: r["target"] for r in mixing.source_targets(sizes(unnamed)).collect()}
    assert all(abs(taken - goals[s]) <= 50 for s, taken in sizes(mixing.in_training_order(unnamed)).collect())


def test_tokens_know_their_place_in_training_order(spark):
    # Later files are larger, and readers start with the largest. One text is long enough to be cut.
    texts = ["long " * 20_000 if i == 30 else f"text {i} " * i for i in range(1, 301)]
    ordered = documents(spark, texts).withColumn("place", F.lit("own column"))
    ordered = ordered.repartitionByRange(7, "doc_id").sortWithinPartitions("doc_id")
    tokens = corpus_pipeline.tokenize(spark, materialize(ordered), "")
    rows = sorted((r["place"], r["doc_id"], len(r["ids"]) > 0) for r in tokens.collect())
    assert rows == [(i, i + 1, True) for i in range(300)]


def test_a_source_can_come_late(spark):
    df = documents(spark, ["w"] * 2000, {i: "ab"[i % 2] for i in range(1, 2001)})
    rows = mixing.mix(df, schedules={"b": (0.0, 1.0)}).join(df.select("doc_id", "source"), "doc_id")
    mean = {r[0]: r[1] for r in rows.select("source", F.explode("positions").alias("at")).groupBy("source").avg("at").collect()}
    default = mixing.mix(df).join(df.select("doc_id", "source"), "doc_id").select("source", F.explode("positions").alias("at"))
    # The second source comes in with weights 0.5 to 1.5: the mean of t over its schedule is 7 / 12.
    assert {r[0]: r[1] for r in default.groupBy("source").avg("at").collect()} == pytest.approx({"a": 1 / 2, "b": 7 / 12}, abs=0.02)
    assert mean["a"] == pytest.approx(1 / 2, abs=0.02) and mean["b"] == pytest.approx(2 / 3, abs=0.02)


def _vectors(spark, vectors):
    odd = [(9001, None), (9002, []), (9003, [1.0, None]), (9004, [float("nan")] * 16), (9005, [float("inf")] * 16), (None, [1.0] * 16)]
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>")


def test_exact_search_equals_brute_force(spark):
    vectors = random_vectors(400)
    vectors[100:250] = vectors[99]
    df = _vectors(spark, vectors)
    rows = topk_search.top_k(df.union(df), F.col("vec_id") % 50 == 0).collect()
    whole = np.floor(256 * vectors.astype(np.float64)).astype(np.int64)
    for query in range(0, 400, 50):
        got = sorted((r["rank"], r["vec_id"], r["score"]) for r in rows if r["query_id"] == query)
        assert got == [(n, i, s) for n, (i, s) in enumerate(best(whole, range(400), query, 5), 1)]
    assert {r["query_id"] for r in rows} == set(range(0, 400, 50))


def test_exact_search_prunes_and_survives_huge_values(spark):
    clustered = np.repeat(np.eye(16, dtype=np.float32), 64, axis=0) * 50 + random_vectors(1024)
    ids = np.arange(1024)
    at, found, scores = topk_search.block_search(topk_search.features(clustered[:3]), ids, topk_search.features(clustered), ids[:3], 5)
    whole = np.floor(256 * clustered.astype(np.float64)).astype(np.int64)
    for q in range(3):
        assert list(zip(found[at == q], scores[at == q])) == best(whole, range(1024), q, 5)
    huge = spark.createDataFrame([(0, [3e38, 1.0]), (1, [1.0, 1.0]), (2, [3e38, 0.0])], "vec_id long, embedding array<float>")
    # Both scores are beyond a long, so they tie.
    got = topk_search.top_k(huge, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in got] == [(1, 2**63 - 1), (2, 2**63 - 1)]
    large = [[2.0**41, 1.0], [1.0, 1.0], [1.0, 2.0]]
    table = spark.createDataFrame(list(enumerate(large)), "vec_id long, embedding array<double>")
    got = topk_search.top_k(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in got] == [(2, 2**57 + 2**17), (1, 2**57 + 2**16)]


def test_forest_finds_most_neighbours(spark):
    df = spark.read.parquet(os.path.join(data_root(), "sf0.01", "embeddings.parquet"))
    table = df.toPandas()
    vectors, ids = np.stack(table["embedding"]).astype(np.float64), table["vec_id"].tolist()
    rows = ann_forest.neighbours(df, F.col("vec_id") % 20 == 0).collect()
    hits = total = 0
    for query in (i for i in ids if i % 20 == 0):
        want = dict(best(vectors, ids, query, 20))
        got = {r["vec_id"]: r["score"] for r in rows if r["query_id"] == query}
        assert len(got) == 20 and all(got[i] == pytest.approx(want[i]) for i in got if i in want)
        hits, total = hits + len(got.keys() & want), total + 20
    assert hits >= 0.9 * total
    few = _vectors(spark, np.vstack([random_vectors(4), np.zeros((1, 16))]))
    assert ann_forest.neighbours(few, F.col("vec_id") == 0).count() == 3


def test_pipeline_on_generated_documents(spark):
    base = os.path.join(data_root(), "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, base)
        assert kept.columns == docs.columns, name
        assert stage(spark, docs.limit(0), base).count() == 0
        docs = corpus_pipeline.materialize(kept, name)
        assert docs.count() > 100
    assert corpus_pipeline.tokenize(spark, docs, base).count() == docs.count()
