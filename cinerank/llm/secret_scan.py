"""Find credentials in texts with a trigram index in front of the rules' patterns.

Each rule's regular expression is turned into a Boolean query over trigrams
that every match must contain. An inverted index lists the documents that
hold a trigram (only trigrams that some rule asks for are indexed), the
posting lists are intersected, and the expression runs over the documents
that remain. Rules without a mandatory trigram run over all documents.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import re._constants as op
import re._parser as regex_syntax
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.spans import SPANS, sorted_spans
from cinerank.sources.store import materialize


@dataclass(frozen=True)
class Rule:
    """A kind of secret. A match counts if its first group has at least ``value_chars`` characters."""

    kind: str
    pattern: str
    value_chars: int = 0


#: Assignments of secret values, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Formats that well-known services give their credentials.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abps]-[A-Za-z0-9-]{10,}"),
    # Only tried where a token can begin, or a long run of such beginnings would be read again from each.
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + FORMAT_RULES

#: Alternatives, each a set of trigrams that must all occur. A lone empty set says nothing.
Query = frozenset[frozenset[str]]
_ANY: Query = frozenset([frozenset()])
_MOST_STRINGS = 16
_BLOCK_ITEMS = 256


def _grams(strings: set[str]) -> Query:
    return frozenset(frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings)


def _both(a: Query, b: Query) -> Query:
    return frozenset(x | y for x in a for y in b)


def _required(items) -> tuple[set[str] | None, Query]:
    """All strings that the parsed expression matches, if they are few, and its trigram query."""
    query, run, exact = _ANY, {""}, True
    for kind, value in items:
        strings, inner = None, _ANY
        if kind is op.LITERAL:
            strings = {chr(value).lower()}
        elif kind is op.IN and len(value) <= 4 and all(k is op.LITERAL for k, _ in value):
            strings = {chr(v).lower() for _, v in value}
        elif kind is op.SUBPATTERN:
            strings, inner = _required(value[3])
        elif kind is op.BRANCH:
            parts = [_required(p) for p in value[1]]
            strings = set().union(*(s for s, _ in parts)) if all(s is not None for s, _ in parts) else None
            inner = frozenset().union(*(q for _, q in parts))
        elif kind is op.MAX_REPEAT and value[0] == 0 and value[1] == 1:
            strings = _required(value[2])[0]
            strings = strings and strings | {""}
        elif kind is op.MAX_REPEAT and value[0] > 0:
            inner = _required(value[2])[1]
        if strings is not None and len(run) * len(strings) <= _MOST_STRINGS:
            run = {a + b for a in run for b in strings}
        else:
            query, run, exact = _both(_both(query, _grams(run)), inner), {""}, False
    query = _both(query, _grams(run))
    return (run if exact else None), frozenset(q for q in query if not any(other < q for other in query))


def trigram_query(pattern: str) -> Query:
    """The lower-case trigrams that texts matching ``pattern`` must contain."""
    return _required(regex_syntax.parse(pattern))[1]


def trigram_index(df: DataFrame, trigrams: Sequence[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Posting rows ``trigram, id``: which of ``trigrams`` each text contains in either case."""
    lowered = df.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.lower(text_col).alias("text"))
    held = F.array(*[F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams])
    return lowered.select(F.explode(F.array_compact(held)).alias("trigram"), "id")


def candidates(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """``id, rules``: the documents whose posting lists satisfy each rule's query."""
    held = index.groupBy("id").agg(F.collect_set("trigram").alias("held"))
    satisfied = []
    for name, query in queries.items():
        holds = F.lit(False)
        for grams in sorted(map(sorted, query)):
            holds |= F.size(F.array_intersect("held", F.array(*map(F.lit, grams)))) == len(grams)
        satisfied.append(F.when(holds, F.lit(name)))
    return held.select("id", F.array_compact(F.array(*satisfied)).alias("rules")).where(F.size("rules") > 0)


def _running_sums(values: Column) -> Column:
    """For each item of an array of numbers, the sum up to and including it.

    Extending an array copies it, so sums are built in blocks, and a text with very many matches stays cheap.
    """

    def sums(items: Column, start: Column) -> Column:
        begin = F.struct(start.alias("at"), F.array().cast("array<int>").alias("done"))
        add = lambda so_far, x: F.struct((so_far["at"] + x).alias("at"), F.concat(so_far["done"], F.array(so_far["at"] + x)).alias("done"))
        return F.aggregate(items, begin, add, lambda so_far: so_far["done"])

    def of_blocks(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda a, x: a + x))
        return F.flatten(F.zip_with(blocks, F.zip_with(sums(totals, F.lit(0)), totals, lambda end, n: end - n), sums))

    starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_BLOCK_ITEMS))
    return _with(F.transform(starts, lambda at: F.slice(values, at, _BLOCK_ITEMS)), of_blocks)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _matches(text: Column, rule: Rule) -> Column:
    """Spans of the rule's matches, from the lengths of the matches and of the texts between them."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("hit"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(1 if rule.value_chars else 0)), F.length).alias("value"),
    )

    def spans(parts: Column) -> Column:
        ends = _running_sums(F.transform(parts, lambda p: p["gap"] + F.coalesce(p["hit"], F.lit(0))))
        # The text after the last match has no match of its own.
        span = lambda p, end: F.when(
            p["hit"].isNotNull() & (p["value"] >= rule.value_chars),
            F.struct(F.lit(rule.kind).alias("kind"), (end - p["hit"]).alias("start"), end.alias("end")),
        )
        return F.array_compact(F.zip_with(parts, ends, span))

    return F.when(F.regexp_like(text, pattern), _with(found, spans)).otherwise(F.array().cast(SPANS))


def scan_secrets(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """``<id>, spans`` for every row of ``df``: all matches of the rules, in text order.

    Null and empty texts have none. Rows without an id are not in the index and
    are scanned by every rule; rows that repeat an id share its postings.
    """
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    narrowed = {kind: query for kind, query in queries.items() if frozenset() not in query}
    rows = df.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    asked = sorted({gram for query in narrowed.values() for grams in query for gram in grams})
    if asked:
        index = materialize(trigram_index(rows, asked, "id", "text"), "trigram_index")
        rows = rows.join(candidates(index, narrowed), "id", "left")
    else:
        rows = rows.withColumn("rules", F.array().cast("array<string>"))
    found = []
    for rule in rules:
        spans = _matches(F.col("text"), rule)
        if rule.kind in narrowed:
            asks = F.col("id").isNull() | F.coalesce(F.array_contains("rules", rule.kind), F.lit(False))
            spans = F.when(asks, spans).otherwise(F.array().cast(SPANS))
        found.append(spans)
    return rows.select(F.col("id").alias(id_col), sorted_spans(F.concat(*found), [r.kind for r in rules]).alias("spans"))
