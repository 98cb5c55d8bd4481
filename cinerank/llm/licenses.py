"""Find licence notices and SPDX licence expressions in texts.

One Aho-Corasick automaton finds licence phrases among a text's words, another
finds ``SPDX-License-Identifier:`` tags in the text itself. The expression
after a tag is turned into postfix order with a shunting yard and evaluated:
``or`` leaves a choice, ``and`` asks for both sides, ``with`` adds an
exception to one licence. The result says whether permissive licences alone
satisfy it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.text import map_column, plain_words

#: Phrases of words that name a licence, and its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Further notice phrases, which mark a licence without the words above.
NOTICES = {
    "mozilla public license": "mpl",
    "creative commons": "cc",
    "licensed under cc by": "cc",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "all rights reserved": "proprietary",
}
TAG = "spdx-license-identifier:"

#: Binding strength of the operators of licence expressions.
STRENGTH = {"or": 1, "and": 2, "with": 3}
#: Licence identifiers start with these; their family is the label.
FAMILIES = ("mit", "apache", "agpl", "lgpl", "gpl", "mpl", "bsd", "0bsd", "cc0", "cc", "isc", "unlicense", "zlib", "epl")

#: Families whose licences ask for little more than a notice.
PERMISSIVE = ("mit", "apache", "bsd", "0bsd", "cc0", "isc", "unlicense", "zlib")

#: The next part of an expression on the same line.
_TOKEN = re.compile(r"[^\S\r\n]*([()]|[a-z0-9.+:-]*[a-z0-9+])")


def to_postfix(expression: str) -> list[str]:
    """The expression's licences and operators in postfix order. Raises ``ValueError`` if it is malformed."""
    output: list[str] = []
    waiting: list[str] = []
    operand_next = True
    for token in re.findall(r"[()]|[a-z0-9.+:-]+", expression.lower()):
        if token == "(":
            if not operand_next:
                raise ValueError("operator expected")
            waiting.append(token)
        elif token == ")":
            if operand_next:
                raise ValueError("licence expected")
            while waiting and waiting[-1] != "(":
                output.append(waiting.pop())
            if not waiting:
                raise ValueError("unmatched parenthesis")
            waiting.pop()
        elif token in STRENGTH:
            if operand_next:
                raise ValueError("licence expected")
            while waiting and STRENGTH.get(waiting[-1], 0) >= STRENGTH[token]:
                output.append(waiting.pop())
            waiting.append(token)
            operand_next = True
        else:
            if not operand_next:
                raise ValueError("operator expected")
            output.append(token)
            operand_next = False
    if operand_next or "(" in waiting:
        raise ValueError("unfinished expression")
    return output + waiting[::-1]


def evaluate(expression: str, accepts: Callable[[str], bool]) -> tuple[bool, set[str]]:
    """Whether accepted licences alone can satisfy the expression, and all licences that it names.

    A licence with an exception is one licence, ``gpl-2.0 with classpath``.
    Raises ``ValueError`` if the expression is malformed.
    """
    named: set[str] = set()

    def met(value: str | bool) -> bool:
        if isinstance(value, bool):
            return value
        named.add(value)
        return accepts(value)

    values: list[str | bool] = []
    for token in to_postfix(expression):
        if token not in STRENGTH:
            values.append(token)
            continue
        right, left = values.pop(), values.pop()
        if token == "with":
            if isinstance(left, bool) or isinstance(right, bool):
                raise ValueError("an exception belongs to one licence")
            values.append(f"{left} with {right}")
        else:
            first, second = met(left), met(right)
            values.append(first or second if token == "or" else first and second)
    return met(values.pop()), named


def _expression_at(text: str, start: int, end: int) -> str:
    """The licence expression that begins at ``start`` and ends with its line, at ``end`` or where it stops being one.

    A last operator without a licence is left out, and open brackets are closed.
    """
    at, depth, operand_next, whole = start, 0, True, None
    while m := _TOKEN.match(text, at, end):
        token = m[1]
        if token == ")" and not depth or (token in STRENGTH or token == ")") == operand_next:
            break
        depth += {"(": 1, ")": -1}.get(token, 0)
        operand_next = token == "(" or token in STRENGTH
        at = m.end()
        if not operand_next:
            whole = at, depth
    return text[start : whole[0]] + ")" * whole[1] if whole else ""


def _automaton(phrases: Mapping[str, object]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase, value in phrases.items():
        automaton.add_word(phrase, value)
    automaton.make_automaton()
    return automaton


def _family(licence: str) -> str:
    return next((f for f in FAMILIES if re.match(rf"{f}(\b|[0-9])", licence)), "other")


def scanner(phrases: Mapping[str, str], notices: Mapping[str, str]) -> Callable[[str | None], tuple]:
    """A function from a text to its licence findings; see ``scan_licenses`` for the fields."""
    # Bytes become characters one to one, so that words of any script can be searched.
    listed = {f" {p} ": (len(p.split()), label, True) for p, label in phrases.items()}
    listed |= {f" {p} ": (len(p.split()), label, False) for p, label in notices.items() if p not in phrases}
    words_in, tags_in = _automaton(listed), _automaton({TAG: TAG})

    def scan(text: str | None) -> tuple:
        words = plain_words(text)
        joined = f" {b' '.join(words).decode('latin-1')} "
        places, labels, expressions, permissive = [], set(), [], None
        seen_at, seen_words = 0, 0
        for end, (count, label, base) in words_in.iter(joined):
            # Blanks up to the one that ends the phrase: words read so far, and one more.
            seen_words += joined.count(" ", seen_at, end + 1)
            seen_at = end + 1
            if base:
                places.append({"label": label, "word": seen_words - 1 - count})
            labels.add(label)
        lowered = (text or "").lower()
        starts = [end + 1 for end, _ in tags_in.iter(lowered)]
        # No expression goes on after the next tag, so tags in a row are read once.
        for start, end in zip(starts, [*starts[1:], len(lowered)]):
            expression = _expression_at(lowered, start, end).strip()
            try:
                met, named = evaluate(expression, lambda licence: _family(licence) in PERMISSIVE)
            except ValueError:
                continue
            expressions.append(expression)
            labels |= set(map(_family, named))
            permissive = met and permissive is not False
        # A tag states the licence outright, a phrase usually does, other notices only suggest it.
        score = 1.0 if expressions else 0.9 if places else 0.5 if labels else 0.0
        return len(words), places, sorted(labels), expressions, permissive, score

    return scan


def scan_licenses(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: Mapping[str, str] = PHRASES,
    notices: Mapping[str, str] = NOTICES,
) -> DataFrame:
    """``<id>, n_words, places, labels, expressions, permissive, score`` for every row of ``df``.

    ``places`` has the label and first word (from 0) of each of ``phrases``,
    overlaps included; ``labels`` names all licences found; ``expressions``
    are the valid licence expressions after tags; ``permissive`` tells whether
    permissive licences satisfy all of these (null without any); ``score`` (0 to 1)
    says how plainly the text states a licence. Null and empty texts have no words.
    """
    fields = "n_words long, places array<struct<label: string, word: long>>, labels array<string>, expressions array<string>, permissive boolean, score double"
    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_column(rows, "text", ["id"], fields, lambda: scanner(phrases, notices)).withColumnRenamed("id", id_col)
