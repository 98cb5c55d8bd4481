"""Scans, fingerprints and tokens against plain versions. All texts are made up for the tests."""

import itertools
import os
import random

import pytest
import xxhash
from pyspark.sql import functions as F

from cinerank.llm import bpe, licenses, pii, secret_scan, simhash, toxicity
from tests.conftest import data_root
from tests.llm.helpers import by_id, documents, personal_data, secrets

ODD_TEXTS = [None, "", " \t\n", "word", "é" * 5000, "a b " * 20000, "same text here now", "same text here now"]


def spans(rows):
    return [tuple(s) for s in rows]


@pytest.fixture(scope="module")
def mixed_documents(spark):
    """The generated documents of a small scale, and odd ones."""
    real = spark.read.parquet(os.path.join(data_root(), "sf0.001", "documents.parquet")).select("doc_id", "text")
    return real.union(documents(spark, ODD_TEXTS).select(-F.col("doc_id"), "text"))


def test_fingerprint_counts_each_bit_of_every_shingle():
    words = "the QUICK brown fox jumps over the quick brown fox".split()
    lowered = [w.lower() for w in words]
    hashes = [xxhash.xxh64_intdigest(" ".join(lowered[i : i + 3]).encode(), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint("  ".join(words)) % (1 << 64) == want
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


@pytest.mark.parametrize("paired", [64, 1])
@pytest.mark.parametrize("distance", [1, 2])
def test_links_reach_the_same_groups_as_all_pairs(spark, paired, distance):
    draw = random.Random(5)
    centres = [draw.getrandbits(64) for _ in range(6)]
    values = {c ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for c in centres for _ in range(25)} | {0, 3, 1 << 63}
    table = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "fp long")
    found = simhash.components(simhash.links(table, distance, paired))
    roots = {r["node"] % (1 << 64): r["root"] % (1 << 64) for r in found.collect()}
    groups = {v: v for v in values}

    def top(v):
        while groups[v] != v:
            v = groups[v]
        return v

    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= distance:
                groups[top(a)] = top(b)
    partition = lambda of: {frozenset(v for v in values if of(v) == of(w)) for w in values}
    assert partition(lambda v: roots.get(v, v)) == partition(top)


def test_one_document_of_each_group_stays(spark):
    df = documents(spark, ODD_TEXTS).withColumn("fp", F.lit("own column"))
    got = by_id(simhash.near_duplicates(df))
    assert got[8]["component_id"] == 7 and got[3]["component_id"] == 1 and got[1]["fingerprint"] == "0" * 16
    kept = simhash.keep_one_per_group(df.union(df))
    assert kept.columns == df.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 4, 5, 6, 7]
    assert simhash.near_duplicates(df.limit(0)).count() == 0


def test_documents_without_an_own_id_lose_only_their_copies(spark):
    texts = ["one text of its own", "a wholly different line here", "one text of its own", "third thing to read now", "third thing to read now"]
    df = documents(spark, texts).withColumn("doc_id", F.when(F.col("doc_id") <= 2, 5))
    kept = sorted((r["doc_id"] or 0, r["text"]) for r in simhash.keep_one_per_group(df).collect())
    assert kept == [(0, texts[3]), (5, texts[1]), (5, texts[0])]


@pytest.mark.parametrize("chunk, overlap", [(1 << 16, 1 << 10), (200, 24)])
def test_tokens_equal_those_of_whole_texts(spark, mixed_documents, chunk, overlap):
    ranks = bpe.read_ranks()
    encoding = bpe.load_encoding(ranks)
    hard = ["'s't'll " * 90, "x  \n\n \t y" * 80, "a" * 900 + " b" * 300, "<|endoftext|> 12345 ß's" * 40]
    df = mixed_documents.union(documents(spark, hard).select(F.col("doc_id") + 1_000_000, "text"))
    texts = by_id(df)
    rows = bpe.decode(bpe.encode(df, ranks, chunk=chunk, overlap=overlap), ranks).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]]["text"] or ""
        assert r["ids"] == encoding.encode_ordinary(text) and bytes(r["bytes"]) == text.encode()


def test_personal_data_equals_plain_patterns_and_is_redacted(spark, mixed_documents):
    made_up = ["mail a.b@c.de_f@g.h or x@y", "1.2.3.4.5 and 300.1.1.1 and " + "9" * 5000 + ".1.1.1", "call +1 (555) 010-9999 or 4539 5787 6362 1486"]
    df = mixed_documents.union(documents(spark, made_up).select(F.col("doc_id") + 1_000_000, "text"))
    for r in pii.scan_personal_data(df, pii.Judge()).join(df, "doc_id").collect():
        if "9" * 5000 not in (r["text"] or ""):
            assert spans(r["strict"]) == personal_data(r["text"] or "") == spans(r["spans"])
    # Runs of a million characters must not take time in proportion to their square.
    assert pii.find_all("7" * 1_000_000 + " a@b.cd" * 20_000, pii.Judge())[0][0] == ("email", 1_000_001, 1_000_007)
    clean = pii.redacted(documents(spark, [*made_up, None]), pii.Judge())
    assert by_id(clean)[3]["text"] == "call [PHONE] or [CARD]" and by_id(clean)[3]["n_chars"] == 22
    assert by_id(clean)[4]["text"] is None


def test_trees_add_numbers_in_other_formats(spark):
    draw = random.Random(1)
    number = lambda: f"({draw.randrange(200, 999)}) 555-{draw.randrange(1000, 9999)}"
    texts = [f"phone +1 {number()} today" if i % 2 else f"item {draw.randrange(10**7, 10**8)} sold" for i in range(600)]
    judge = pii.train(documents(spark, texts))
    assert judge.trees and 0 < judge.threshold <= 1
    assert pii.find_all(texts[0], judge)[1] == [] and len(pii.find_all(texts[1], judge)[1]) == 1


@pytest.fixture(scope="module")
def judge(spark):
    """Trained on made-up phone numbers and addresses in strict formats, and on other numbers."""
    draw = random.Random(4)
    some = lambda digits: draw.randrange(10 ** (digits - 1), 10**digits)
    kinds = [
        lambda: f"phone +1 ({some(3)}) 555-{some(4)} today",
        lambda: f"write to user{some(2)}@mail{some(1)}.example.com for more",
        lambda: f"item {some(8)} sold on {some(4)}-{some(2)}-{some(2)} here",
    ]
    return pii.train(documents(spark, [kinds[i % 3]() for i in range(900)]))


def test_personal_data_in_other_formats_is_added(judge):
    for found in ("(202) 555-0134", "202-555-0134", "202.555.0134", "jane (at) example.org", "jane[at]example.org"):
        text = f"please ask {found} today"
        assert pii.strict_spans(text) == []
        assert pii.redact(text, judge) in ("please ask [NUMBER] today", "please ask [CONTACT] today")
    for other in ("item 20255501 sold", "sold on 2021-10-12 here", "dinner (at) noon"):
        assert pii.redact(other, judge) == other


@pytest.fixture(scope="module")
def judge_of_few(spark):
    """Trained on a table without any example of its own."""
    return pii.train(documents(spark, ["no numbers here", None]))


def test_trees_learn_from_every_text(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(pii, "materialize", lambda df, label: kept.append(df.localCheckpoint()) or kept[0])
    # Made up for this test: each text has one number that nobody can call.
    pii.train(documents(spark, [f"part {1_000_000 + i} is here" for i in range(6500)]))
    assert kept[0].where("NOT lesson").select("key").distinct().count() == 6500


def test_numbers_of_things_stay(judge, judge_of_few):
    for own in (judge, judge_of_few):
        for other in ("invoice 415 222 9981", "part no. 310.442.1187", "ISBN 978-3-16-148410-0", "your order: 202-555-0134", "serial number (020) 7946 0958"):
            assert pii.redact(f"see {other} today", own) == f"see {other} today"
        for phone in ("tel 020 7946 0958", "invoice 12, call 415 222 9981", "phone (202) 555-0134", "mobile 202.555.0134"):
            assert pii.redact(f"{phone} today", own).endswith("[NUMBER] today"), phone


def test_long_addresses_are_redacted_whole(judge):
    assert pii.redact(f"ask {'long.name' * 20} (at) {'sub.' * 50}example.org today", judge) == "ask [CONTACT] today"


def test_numbers_beside_other_numbers_are_added(judge):
    for text, clean in (
        ("202-555-0134 10.0.0.1", "[NUMBER] [IP]"),
        ("4539 5787 6362 1486 (202) 555-0134 10.0.0.1", "[CARD] [NUMBER] [IP]"),
        ("202-555-0134 303-555-0199", "[NUMBER] [NUMBER]"),
        ("room 12 202-555-0134", "room 12 [NUMBER]"),
    ):
        assert pii.redact(text, judge) == clean


def test_secrets_equal_plain_patterns(spark, mixed_documents):
    made_up = ["secret=token:abcdefg", "é Password: 'abc' API_KEY = \"abcdef12\"", "AKIA" + "A1" * 8 + " " + "0a" * 12, "apikey=x token=secret=abcdefgh"]
    df = mixed_documents.union(documents(spark, made_up).select(F.col("doc_id") + 1_000_000, "text"))
    df = df.union(spark.createDataFrame([(None, "token=abcdefgh")], "doc_id long, text string"))
    rows = secret_scan.scan_secrets(df, rules=secret_scan.BASE_RULES)
    texts = by_id(df)
    got = rows.collect()
    assert len(got) == len(texts)
    for r in got:
        assert spans(r["spans"]) == secrets(texts[r["doc_id"]]["text"] or "")


def test_trigrams_are_those_of_every_match():
    query = secret_scan.trigram_query("(?:ab|c)de?f[0-9]+ghi")
    assert query == {frozenset(q) for q in (("abd", "bde", "def", "ghi"), ("abd", "bdf", "ghi"), ("cde", "def", "ghi"), ("cdf", "ghi"))}
    assert secret_scan.trigram_query("[0-9a-f]{24,}") == {frozenset()}


def test_license_phrases_and_expressions(spark):
    texts = ["The MIT\nLicense, MIT license. Apache-license", "// SPDX-License-Identifier: (MIT OR GPL-2.0 WITH x-exception) and BSD-3-Clause. More", "permit license", None]
    got = by_id(licenses.scan_licenses(documents(spark, texts)))
    assert [(p["label"], p["word"]) for p in got[1]["places"]] == [("mit", 1), ("mit", 3), ("apache", 5)] and got[1]["n_words"] == 7
    assert got[2]["labels"] == ["bsd", "gpl", "mit"] and got[2]["score"] == 1.0
    assert (got[3]["places"], got[4]["n_words"], got[4]["score"]) == ([], 0, 0.0)
    assert [got[i]["permissive"] for i in (1, 2)] == [None, True]
    named = ["mit", "apache-2.0", "gpl-2.0 with classpath"]
    for size in range(4):
        for held in map(set, itertools.combinations(named, size)):
            met = named[0] in held or held >= set(named[1:])
            assert licenses.evaluate("mit or apache-2.0 and gpl-2.0 with classpath", held.__contains__) == (met, set(named))
    many = " and ".join(["(mit or gpl-2.0)"] * 60)
    assert licenses.evaluate(many, "mit".__eq__)[0] and not licenses.evaluate(many, "bsd".__eq__)[0]
    for bad in ("", "mit or", "(mit", "mit)", "mit mit", "and", "(mit or isc) with x"):
        with pytest.raises(ValueError):
            licenses.evaluate(bad, bool)


def test_long_license_expressions_are_read_whole():
    scan = licenses.scanner(licenses.PHRASES, licenses.NOTICES)
    long = " or ".join(["mit", "apache-2.0"] * 200)
    for expression, permissive in ((f"({long}) and gpl-3.0", False), (f"{long} or gpl-3.0", True)):
        _, _, labels, expressions, met, _ = scan(f"# SPDX-License-Identifier: {expression}\nisc")
        assert (labels, expressions, met) == (["apache", "gpl", "mit"], [expression], permissive)


def test_toxicity_is_learned_and_held_out_rows_are_told_apart(spark):
    draw = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    toxic = [i % 4 == 0 for i in range(1, 801)]
    texts = [" ".join([*draw.choices(words, k=40), *(draw.sample(["idiot", "moron", "scum"], 2) if bad else [])]) for bad in toxic]
    df = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(bad)) for i, bad in enumerate(toxic, 1)], "doc_id long, toxic int")
    held_out = toxicity.held_out(F.col("doc_id"))
    model = toxicity.train(df, labels.where(~held_out))
    tested = toxicity.score(df, model).join(labels, "doc_id").where(held_out).collect()
    right = sum((r["score"] >= 0.5) == bool(r["toxic"]) for r in tested)
    assert len(tested) > 100 and right >= 0.95 * len(tested)
    assert toxicity.without_toxic(df, model).columns == df.columns
    untrained = toxicity.train(df, labels.limit(0))
    assert all(0 <= r["score"] < 0.5 for r in toxicity.score(documents(spark, ODD_TEXTS), untrained).collect())



def test_toxicity_is_learned_from_every_labelled_document(spark):
    # Made-up texts, each with a word of its own. Without an L1 penalty no word that was learned from has weight zero.
    texts = [f"w{i} and {'idiot' if i % 4 == 0 else 'friend'}" for i in range(900)]
    df = documents(spark, texts)
    labels = spark.createDataFrame([(i + 1, int(i % 4 == 0)) for i in range(900)], "doc_id long, toxic int")
    train = lambda rows: toxicity.train(rows, labels, "doc_id", "text", "toxic", 300, toxicity.Ftrl(l1=0.0))
    model = train(df)
    assert {f for text in texts for f in toxicity.hashed_features(text).tolist()} == set(model.features.tolist())
    bad, good = [r["score"] for _, r in sorted(by_id(toxicity.score(documents(spark, ["an idiot", "a friend"]), model)).items())]
    assert good < 0.5 < bad
    again = train(df.repartition(7))
    assert list(again.features) == list(model.features) and again.weights == pytest.approx(model.weights)


def test_broken_license_expressions_keep_their_licenses():
    scan = licenses.scanner(licenses.PHRASES, licenses.NOTICES)
    for text, expression, labels, permissive in (
        ("SPDX-License-Identifier: MIT or */", "mit", ["mit"], True),
        ("SPDX-License-Identifier: (MIT OR Apache-2.0", "(mit or apache-2.0)", ["apache", "mit"], True),
        ("SPDX-License-Identifier: GPL-2.0 and (Zlib or (", "gpl-2.0 and (zlib)", ["gpl", "zlib"], False),
        ("SPDX-License-Identifier: CC0-1.0", "cc0-1.0", ["cc0"], True),
    ):
        _, _, found, expressions, met, _ = scan(text)
        assert (expressions, found, met) == ([expression], labels, permissive)
    assert scan("SPDX-License-Identifier: */")[3] == []


def test_decoding_replaces_a_column(spark):
    ranks = bpe.read_ranks()
    encoded = bpe.encode(documents(spark, ["a b", None]), ranks).withColumn("bytes", F.lit("own column"))
    assert {r["doc_id"]: bytes(r["bytes"]) for r in bpe.decode(encoded, ranks).collect()} == {1: b"a b", 2: b""}


def test_very_long_texts_are_scanned_in_linear_time(spark):
    # Repeated beginnings of each kind of secret, none of which is one, and very many secrets, all made up.
    starts = ["eyJ", "eyJ" + "a" * 10 + ". ", "secret ", "AKIA-", "0a" * 11 + " ", "-----BEGIN ", "xoxb-a ", "ghp_", "token" + " " * 9]
    texts = [start * (1_000_000 // len(start)) for start in [*starts, "token=abcdefgh "]]
    *none, many = [r["spans"] for _, r in sorted(by_id(secret_scan.scan_secrets(documents(spark, texts))).items())]
    assert none == [[]] * len(starts)
    assert spans(many) == [("assign", at, at + 14) for at in range(0, 999_990, 15)]
