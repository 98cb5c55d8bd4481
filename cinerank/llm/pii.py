"""Find and redact personal data: strict patterns, and boosted trees over loose candidates.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone
numbers; these are always redacted. Loose generators propose anything that
might be personal data written in another way (numbers without a country
code, ``name (at) host``), overlaps included. Boosted trees judge each
proposal by its format and its surroundings. They learn from the strict
findings in all texts, rewritten in such other formats where they
stand, and from made-up phrases in which only the words before a number tell
whether it is a phone number or that of an invoice, a part or a book. A
proposal is added where the trees' score reaches the threshold that keeps the
wanted precision on proposals they were not trained on, those phrases included.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, insort
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.spans import SPANS
from cinerank.llm.text import map_column
from cinerank.sources.store import materialize

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "contact", "number")
#: Texts whose proposals one task holds while the trees are fitted.
TEXTS_PER_TASK = 20_000
PRECISION = 0.95
#: Digits of the longest numbers that the strict patterns know, payment cards.
_MOST_DIGITS = 19

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match starts with a whole run of digits and never gives digits back, so long runs are read once.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER = re.compile(r"[0-9][\x20().0-9-]{5,}[0-9]")
_MARK = re.compile(r"@|\(at\)|\[at\]")
_PART = re.compile(r"[^\s@()\[\]]+")
_HOST = re.compile(rf"(?:{_MARK.pattern}) ?{_DOMAIN.pattern}")
_CUES = re.compile(r"(?i)mail|phone|tel|call|fax|mobil|card|contact|ssn|iban")
#: Words for things that have numbers but are no persons.
_THINGS = ("invoice", "part", "isbn", "order", "item", "serial", "ticket", "article", "batch", "version", "receipt", "reference", "ref", "sku", "lot", "model")
_THING = re.compile(rf"(?i)\b(?:{'|'.join(_THINGS)})\b[^\n!?]*$")

#: What stands before, after and between the further groups of digits of a number without its country code.
_NATIONAL = (("(", ") ", "-"), ("", "-", "-"), ("", ".", "."), ("", " ", " "))
#: What people write for the "@" of an address.
_MARKS = (" (at) ", "(at)", " [at] ", "[at]", " @ ")
#: Characters around a rewritten finding that are enough to judge it.
_CONTEXT = 40

Span = tuple[str, int, int]


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> list[Span]:
    # Search from each "@": a search for a local part would try every start of every word.
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL.match(text[start - 1]):
            start -= 1
        domain = start < at and _DOMAIN.match(text, at + 1)
        if domain:
            found.append(("email", start, domain.end()))
            free = domain.end()
        at = text.find("@", max(free, at + 1))
    return found


def strict_spans(text: str) -> list[Span]:
    """Every address, card and number in its exact format, by start and then by kind."""
    found = _emails(text)
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            found.append(("phone", *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def overlap_test(known: list[Span]) -> Callable[[Span], bool]:
    """A function that tells whether a span overlaps any of ``known``, which are in order of their starts."""
    starts = [s[1] for s in known]
    reach = list(accumulate((s[2] for s in known), max))

    def overlaps(span: Span) -> bool:
        before = bisect_left(starts, span[2])
        return before > 0 and reach[before - 1] > span[1]

    return overlaps


def _groupings(text: str, start: int, end: int) -> list[Span]:
    """A run of digits and separators, and each row of neighbouring groups in it that may be a number of its own."""
    groups = [m.span() for m in re.compile("[0-9]+").finditer(text, start, end)]
    found = [(start, end)] if sum(b - a for a, b in groups) >= 7 else []
    for i, (first, _) in enumerate(groups):
        digits = 0
        for a, b in groups[i : i + _MOST_DIGITS]:
            digits += b - a
            if digits > _MOST_DIGITS and a > first:
                break
            if digits >= 7:
                found.append((first, b))
    # A bracket before the first group belongs to the number if it is closed inside.
    return [("number", a - (text[a - 1 : a] == "(" and ")" in text[a:b]), b) for a, b in found]


def proposals(text: str, known: list[Span]) -> list[Span]:
    """Anything outside the ``known`` spans that might be a number or an address of a person, overlaps included."""
    # Line breaks in place of known spans end the runs on both sides.
    parts, free = [], 0
    for _, start, end in known:
        if end > free:
            parts += [text[free:start], "\n" * (end - max(start, free))]
            free = end
    text = "".join([*parts, text[free:]])
    found = [s for m in _NUMBER.finditer(text) for s in _groupings(text, *m.span())]
    for m in _MARK.finditer(text):
        # The parts reach to the next blank or bracket; one blank may stand on each side of the mark.
        start = name_end = m.start() - (text[m.start() - 1 : m.start()] == " ")
        while start and _PART.match(text[start - 1]):
            start -= 1
        host = _PART.match(text, m.end() + text.startswith(" ", m.end()))
        if start < name_end and host:
            found.append(("contact", start, host.end()))
    return sorted(set(found), key=lambda s: s[1:])


def is_of_thing(before: str) -> bool:
    """Whether the words before a number say that it belongs to a thing, with no word for a phone or card since."""
    thing = _THING.search(before)
    return bool(thing) and not _CUES.search(before, thing.start())


def format_features(text: str, span: Span) -> list[float]:
    """Numbers that describe a proposal's format and what stands around it."""
    kind, start, end = span
    own, before, after = text[start:end], text[max(0, start - 30) : start], text[end : end + 1]
    # Digits and signs tell numbers apart; in an address they are chance.
    number = own if kind == "number" else ""
    digits, groups = _digits(number), re.findall("[0-9]+", number)
    return [
        float(x)
        for x in (
            kind == "contact",
            len(digits),
            len(groups),
            max(map(len, groups), default=0),
            len(groups[0]) if groups else 0,
            len(groups[-1]) if groups else 0,
            number.count("."),
            number.count("-"),
            number.count(" "),
            number.count("(") + number.count(")"),
            _luhn(digits) if digits else False,
            before.endswith("+"),
            before[-1:].isalnum(),
            after.isalnum(),
            bool(_CUES.search(before)),
            kind == "contact" and bool(_HOST.search(own)),
            kind == "number" and is_of_thing(before),
        )
    ]


def other_formats(kind: str, own: str) -> list[str]:
    """A strict finding as people also write it: a phone number without country code, an address without a plain "@"."""
    if kind == "email":
        name, host = own.split("@")
        return [name + mark + host for mark in _MARKS]
    if kind != "phone":
        return []
    digits, groups = _digits(own), re.findall("[0-9]+", own)[1:]
    if digits[0] == "1" and len(digits) == 11:
        groups = [digits[1:4], digits[4:7], digits[7:]]
    # Without separators, nothing shows where other country codes end.
    return [before + groups[0] + after + between.join(groups[1:]) for before, after, between in _NATIONAL] if len(groups) > 1 else []


def _layout(text: str, span: Span) -> str:
    """The format of a proposal: whether an address names a host, or the lengths of a number's groups of digits."""
    own = text[span[1] : span[2]]
    if span[0] == "contact":
        return "address" if _HOST.search(own) else "words"
    return " ".join(str(len(g)) for g in re.findall("[0-9]+", own))


def examples(text: str) -> list[tuple[float, str, list[float]]]:
    """Label, format and features of the text's own proposals (0) and of its strict findings in other formats (1)."""
    found = []

    def add(text: str, start: int = 0, end: int | None = None, label: bool = False) -> None:
        """The proposals that overlap a place; those with just its digits are labelled 1 if ``label``."""
        own = text[start:end]
        for s in proposals(text, strict_spans(text)):
            if end is not None and (s[2] <= start or s[1] >= end):
                continue
            whole = label and s[1] <= start + own.startswith("(") and s[2] >= end and _digits(text[s[1] : s[2]]) == _digits(own)
            found.append((float(bool(whole)), _layout(text, s), format_features(text, s)))

    add(text)
    for kind, start, end in strict_spans(text):
        before, after = text[max(0, start - _CONTEXT) : start], text[end : end + _CONTEXT]
        for new in other_formats(kind, text[start:end]):
            add(before + new + after, len(before), len(before) + len(new), True)
            if kind == "phone":
                # Beside another number, neither both together nor a mixture of them is one.
                add(f"{before}{new} {new}{after}", len(before), len(before) + len(new), True)
        if kind == "email":
            # The mark alone, between the words around the address, makes no address.
            add(f"{before}(at){after}", len(before), len(before) + 4)
    return found


def lessons() -> list[tuple[float, str, list[float]]]:
    """Examples from made-up phrases: each number once after words for a phone, and once after those for a thing."""
    found = []
    ways = ("({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "{} {} {}", "0{} {} {}", "(0{}) {} {}", "0{}-{}-{}")
    for i in range(40 * len(ways)):
        # Digits that look drawn at random and are the same each time.
        digits = str(10**10 + i * 7_919_317_033 % 10**10)[1:]
        cut = (3, 6) if i % 3 else (2, 6)
        number = ways[i % len(ways)].format(digits[: cut[0]], digits[cut[0] : cut[1]], digits[cut[1] :])
        isbn = f"978-{digits[0]}-{digits[1:3]}-{digits[3:9]}-{digits[9]}"
        for before, own, label in (
            (("tel ", "call me on ", "phone: ", "mobile ", "ask ", "or ", "at ")[i % 7], number, True),
            (_THINGS[i % len(_THINGS)] + (" ", " no. ", ": ", " number ")[i % 4], number, False),
            ("ISBN ", isbn, False),
            # Digits inside a word or a longer code are no number.
            (("key ", "or ", "at ")[i % 3], ("ab{}", "{}e4f", "c{}d")[i // 3 % 3].format(digits[: 7 + i % 4]), False),
        ):
            text = f"{before}{own} today"
            for span in proposals(text, strict_spans(text)):
                whole = label and _digits(text[span[1] : span[2]]) == _digits(own)
                found.append((float(whole), _layout(text, span), format_features(text, span)))
    return found


#: Feature, threshold, branch up to it and branch above it; or a leaf's value.
Tree = tuple | float


@dataclass(frozen=True)
class Judge:
    """Boosted trees, their weights, and the least score at which a proposal is personal data."""

    trees: tuple[tuple[float, Tree], ...] = ()
    threshold: float = 1.0

    def score(self, features: list[float]) -> float:
        total = 0.0
        for weight, tree in self.trees:
            while isinstance(tree, tuple):
                feature, limit, low, high = tree
                tree = low if features[feature] <= limit else high
            total += weight * tree
        return 1 / (1 + math.exp(-2 * total))


def _branch(node) -> Tree:
    if node.subtreeDepth() == 0:
        return float(node.prediction())
    split = node.split()
    return split.featureIndex(), float(split.threshold()), _branch(node.leftChild()), _branch(node.rightChild())


def train(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", precision: float = PRECISION) -> Judge:
    """Fit the trees on the proposals of all texts.

    Strict findings in other formats are examples of personal data, the texts' own
    proposals are examples of other things. Of the latter, those in a format of the
    former count only if the words before them name a thing; others may be personal
    data. ``lessons`` are added, so tables with few or no examples get trees too;
    they weigh as much as the table's examples, both in the fit and in the precision.
    """

    def make() -> Callable[[str | None], tuple]:
        return lambda text: ([dict(zip(("label", "format", "features"), e)) for e in examples(text or "")],)

    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = map_column(rows, "text", ["id"], "found array<struct<label: double, format: string, features: array<double>>>", make)
    made_up = [(i, *example) for i, example in enumerate(lessons())]
    kind = "label double, format string, features array<double>"
    known = df.sparkSession.createDataFrame(made_up, f"key long, {kind}").withColumn("lesson", F.lit(True))
    # Texts have few proposals, which a few tasks fit faster than many.
    tasks = max(2, -(-df.count() // TEXTS_PER_TASK))
    own = found.select(F.xxhash64("id").alias("key"), F.inline("found")).withColumn("lesson", F.lit(False))
    judged = materialize(own.union(known).repartition(tasks), "proposals")
    formats = [r["format"] for r in judged.where("label = 1").select("format").distinct().collect()]
    of_thing = F.element_at("features", -1) == 1
    judged = judged.where((F.col("label") == 1) | ~F.col("format").isin(formats) | of_thing)
    n_own = judged.where("NOT lesson").count()
    weight = F.when(F.col("lesson"), max(1.0, n_own / len(made_up))).otherwise(1.0)
    fitted = F.pmod(F.xxhash64("key"), F.lit(3)) > 0
    labelled = judged.select("label", array_to_vector("features").alias("features"), weight.alias("weight"), fitted.alias("fitted"))
    model = GBTClassifier(maxIter=10, maxDepth=4, seed=5, weightCol="weight").fit(labelled.where("fitted"))
    score = F.floor(vector_to_array("probability")[1] * 100) / 100
    scored = model.transform(labelled.where("not fitted")).groupBy(score.alias("score"))
    bins = scored.agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("n"))
    threshold, right, total = 1.01, 0.0, 0.0
    for row in sorted(bins.collect(), key=lambda r: -r["score"]):
        right, total = right + row["right"], total + row["n"]
        if right >= precision * total:
            threshold = row["score"]
    trees = tuple((float(w), _branch(t._java_obj.rootNode())) for w, t in zip(model.treeWeights, model.trees))
    return Judge(trees, threshold)


def _best(text: str, found: list[Span], judge: Judge) -> list[Span]:
    """The accepted ones of the spans; of those that overlap, the one with the highest score, then the longest."""
    scored = [(judge.score(format_features(text, s)), s) for s in found]
    taken: list[tuple[int, int, str]] = []
    for _, (kind, start, end) in sorted((x for x in scored if x[0] >= judge.threshold), key=lambda x: (-x[0], x[1][1] - x[1][2], x[1])):
        at = bisect_left(taken, (end,))
        if not at or taken[at - 1][1] <= start:
            insort(taken, (start, end, kind))
    return [(kind, start, end) for start, end, kind in taken]


def find_all(text: str | None, judge: Judge) -> tuple[list[Span], list[Span]]:
    """The strict findings, and these with the best of the accepted proposals between them."""
    text = text or ""
    strict = strict_spans(text)
    added = _best(text, proposals(text, strict), judge) if judge.trees else []
    return strict, sorted(strict + added, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def scan_personal_data(df: DataFrame, judge: Judge, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id>, strict, spans`` for every row of ``df``. Null and empty texts have no spans."""

    def make() -> Callable[[str | None], tuple]:
        show = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in spans]
        return lambda text: tuple(map(show, find_all(text, judge)))

    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_column(rows, "text", ["id"], f"strict {SPANS}, spans {SPANS}", make).withColumnRenamed("id", id_col)


def redact(text: str | None, judge: Judge) -> str | None:
    """The text with ``[EMAIL]``, ``[PHONE]`` and the like for its personal data; overlapping spans become one."""
    if text is None:
        return None
    parts, at = [], 0
    for kind, start, end in find_all(text, judge)[1]:
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redacted(df: DataFrame, judge: Judge, text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """``df`` with redacted texts, and their new lengths in ``length_col`` if it has that column."""
    rows = df.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    clean = map_column(rows, "text", ["row"], "clean string", lambda: lambda text: (redact(text, judge),))
    new = {text_col: F.col("clean"), length_col: F.length("clean").cast("long")}
    return clean.select(*[new.get(c, F.col("row")[c]).alias(c) for c in df.columns])
