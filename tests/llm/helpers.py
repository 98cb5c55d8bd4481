"""Plain regular expressions and searches that the operators must agree with."""

import re

import numpy as np

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, sources=None):
    """Documents numbered from 1 with made-up texts."""
    rows = [(i, t, "en", (sources or {}).get(i, "web"), None if t is None else len(t)) for i, t in enumerate(texts, 1)]
    return spark.createDataFrame(rows, SCHEMA)


def by_id(df, id_col="doc_id"):
    return {r[id_col]: r for r in df.collect()}


def luhn(digits):
    doubled = [int(c) * (2 if i % 2 else 1) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def personal_data(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    ]
    return _spans(text, rules)


def secrets(text):
    assign = r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assign, lambda m: len(m[1]) >= 6),
        ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 24),
    ]
    return _spans(text, rules)


def _spans(text, rules):
    found = [(m.start(), i, kind, m.end()) for i, (kind, p, good) in enumerate(rules) for m in re.finditer(p, text) if good(m)]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def best(vectors, ids, query, k):
    """The k largest inner products of ``query``'s vector with the others, ties to the smaller id."""
    scores = vectors @ vectors[list(ids).index(query)]
    return [(i, s) for s, i in sorted((-s, i) for s, i in zip(scores, ids) if i != query)[:k] for s in [-s]]


def random_vectors(count, width=16, seed=3):
    return np.random.default_rng(seed).standard_normal((count, width)).astype(np.float32)
