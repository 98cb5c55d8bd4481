"""Exact BPE encoding of words by dynamic programming over their prefixes.

A merge-based vocabulary gives every prefix of a word exactly one encoding,
and that of a longer prefix extends a shorter one. So it is enough to know the
last token of each prefix. An automaton over the vocabulary finds all tokens
that end at a position. The right one is the token that starts the word, or
that stays apart from the last token of the prefix before it when both are
merged on their own. Back-pointers from the end of the word give its ids, in
time linear to its length whatever the merges are.

The tokenizer files that this module reads lower-case a text, drop its white
space, and mark the last character of each word. Token ids are kept packed, as
little-endian unsigned 32-bit integers, which is how training files hold them:
``numpy.frombuffer(ids, "<u4")`` reads them.
"""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache
from math import inf

import ahocorasick
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinerank.llm.text import map_column

MODEL_FILE = "word_bpe_49k.json"
#: Stands for the end of a word; words and tokens are otherwise strings of bytes.
_END = "Ā"
#: Entries that a worker remembers of each kind: pieces of text, words, pairs of tokens.
_REMEMBERED = 400_000
#: Characters at which Python splits a text although they aren't white space.
_NO_SPACE = "\x1c\x1d\x1e\x1f"


def read_model(path: str | None = None) -> str:
    """The tokenizer file at ``path``, by default ``MODEL_FILE`` in the folder ``TOKENIZER_DIR``.

    It is a small vocabulary that the caller reads once and that travels with the job.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), encoding="utf-8") as f:
        return f.read()


def _byte_of_letter() -> dict[str, str]:
    """The byte that each letter of the vocabulary stands for: itself if printable, else the letters from 256 on."""
    printable = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): chr(b) for b in printable} | {chr(256 + i): chr(b) for i, b in enumerate(others)}


class _Remembered(dict):
    """What ``make`` gives for a key, remembered until there are too many."""

    def __init__(self, make: Callable):
        self.make = make

    def __missing__(self, key):
        if len(self) >= _REMEMBERED:
            self.clear()
        value = self[key] = self.make(key)
        return value


class WordEncoder:
    """Encodes words by the merges of a vocabulary."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], suffix: str):
        self.rank: dict[tuple[int, int], int] = {}
        #: The rank of the merge that makes a token, and the two tokens it merges.
        self.made: dict[int, int] = {}
        self.parts: dict[int, tuple[int | None, int | None]] = {}
        self.apart = _Remembered(lambda pair: self._apart(*pair, inf))
        spelling = {}
        for letter, byte in _byte_of_letter().items():
            for token, text in ((vocab[letter], byte), (vocab[letter + suffix], byte + _END)):
                self.made[token], self.parts[token], spelling[token] = -1, (None, None), text
        reachable = set(spelling)
        for rank, (a, b) in enumerate(merges):
            first, second, token = vocab[a], vocab[b], vocab[a + b]
            if token in self.made or max(self.made[first], self.made[second]) >= rank:
                raise ValueError(f"merge {rank} doesn't build a new token from earlier ones")
            if first in reachable and second in reachable and self._apart(first, second, rank):
                reachable.add(token)
            self.rank[first, second] = self.made[token] = rank
            self.parts[token], spelling[token] = (first, second), spelling[first] + spelling[second]
        self.matches = ahocorasick.Automaton()
        for token in reachable:
            self.matches.add_word(spelling[token], (token, len(spelling[token])))
        self.matches.make_automaton()

    def _apart(self, a: int, b: int, until: float) -> bool:
        """Whether no merge with a rank below ``until`` crosses the border of two tokens side by side.

        Follows how both sides of the border grow from single characters. Of
        equal merges the leftmost comes first: one inside ``a`` before one
        across the border, and that one before one inside ``b``.
        """
        made, parts, ranks = self.made, self.parts, self.rank
        x, x_used = a, until
        while x is not None:
            y, y_used = b, inf
            while y is not None:
                rank = ranks.get((x, y))
                if rank is not None and made[x] < rank < x_used and made[y] < rank <= y_used:
                    return False
                y, y_used = parts[y][0], made[y]
            x, x_used = parts[x][1], min(made[x], until)
        return True

    def ids(self, word: bytes) -> list[int]:
        """Token ids of one word."""
        text = word.decode("latin-1") + _END
        apart = self.apart
        last: list = [None] * len(text)
        start = [-1] * len(text)
        for end, (token, size) in self.matches.iter(text):
            # Longer tokens come first, and mostly fit.
            if last[end] is None:
                before = end - size
                if before < 0 or last[before] is not None and apart[last[before], token]:
                    last[end], start[end] = token, before
        found, end = [], len(text) - 1
        while end >= 0:
            found.append(last[end])
            end = start[end]
        return found[::-1]


def text_encoder(model: str) -> Callable[[str | None], bytes]:
    """A function from a text to its packed token ids; a null text has none."""
    config = json.loads(model)
    bpe = config["model"]
    words = WordEncoder(bpe["vocab"], bpe["merges"], bpe["end_of_word_suffix"])
    special = {t["content"]: t["id"].to_bytes(4, "little") for t in config["added_tokens"]}
    cut = re.compile("(" + "|".join(map(re.escape, special)) + ")")
    pattern = regex.compile(config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
    letters = str.maketrans(_byte_of_letter())
    whole = cache(lambda: Tokenizer.from_str(model))

    def split_piece(piece: str) -> Iterator[bytes]:
        if piece.isalpha():
            yield piece.encode()
        elif not piece.isascii() and any(unicodedata.category(c) == "Cn" for c in piece):
            # Characters newer than Python's tables: the tokenizer's own tables decide.
            for word, _ in whole().pre_tokenizer.pre_tokenize_str(whole().normalizer.normalize_str(piece)):
                yield word.translate(letters).encode("latin-1")
        else:
            for word in pattern.findall(piece):
                yield word.encode()

    packed = _Remembered(lambda word: struct.pack(f"<{len(ids := words.ids(word))}I", *ids))
    pieces = _Remembered(lambda piece: b"".join(map(packed.__getitem__, split_piece(piece))))

    def plain(text: str) -> bytes:
        # Each letter is lower-cased on its own, a final sigma too.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        between = regex.split(r"\s+", text) if any(c in text for c in _NO_SPACE) else text.split()
        return b"".join(map(pieces.__getitem__, between))

    def encode(text: str | None) -> bytes:
        return b"".join(special[part] if i % 2 else plain(part) for i, part in enumerate(cut.split(text or "")))

    return encode


def encode(df: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id>, ids`` for every row of ``df``: the packed token ids of the whole text.

    A null or empty text has no tokens. Special tokens that a text spells out
    are encoded as such. Rows with a null or repeated id are encoded like
    others, and an empty table gives an empty one.
    """

    def make() -> Callable[[str | None], tuple]:
        encoder = text_encoder(model)
        return lambda text: (encoder(text),)

    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_column(rows, "text", ["id"], "ids binary", make).withColumnRenamed("id", id_col)


def decode(df: DataFrame, model: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``<id>, ids, text`` for every row of ``df``: the tokens as the vocabulary spells them, with blanks between.

    The vocabulary is lower-case and without white space, so this is a
    readable form of a text, not its original. Null ids give an empty text.
    """

    def make() -> Callable[[bytes | None], tuple]:
        config = json.loads(model)
        spelling = {i: t for t, i in config["model"]["vocab"].items()}
        spelling |= {t["id"]: t["content"] for t in config["added_tokens"]}
        return lambda ids: (" ".join(map(spelling.__getitem__, memoryview(ids or b"").cast("I"))),)

    rows = df.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    return map_column(rows, "ids", ["id", "ids"], "text string", make).withColumnRenamed("id", id_col)
