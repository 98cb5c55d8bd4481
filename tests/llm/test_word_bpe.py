"""Word tokens against the tokenizers library."""

import array
import random

from tokenizers import Tokenizer

from cinerank.llm import word_bpe

TEXTS = [
    None, "", " \n", "a", "Hello <|endoftext|> It's WORLD\n<|startoftext|>", "ΑΣ ΑΣ.", "a\x1cb \x1d", "ǅ İ ß ½²x Å", "x'll'S don't 1234a",
    "Ᲊ Ɤ́ new letters", "👍🏽👨‍👩‍👧́ ́", "ha" * 5000, "word " * 40_000, "日本語の　文",
]


def _ids(packed):
    return list(array.array("I", packed))


def test_ids_equal_the_library(spark):
    model = word_bpe.read_model()
    library = Tokenizer.from_str(model)
    chance = random.Random(1)
    alphabet = "abnaheéßs's.,!?-0 1Σσ日\t\x85\xa0\x1f<|>"
    texts = TEXTS + ["".join(chance.choices(alphabet[: chance.choice([6, 40])], k=chance.randrange(60))) for _ in range(3000)]
    # Rows without an id, or with one that others have too, keep their own ids.
    rows = [(None if i % 7 == 0 else i % 5, i, t) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, ids long, text string")
    encoded = word_bpe.encode(table.selectExpr("struct(doc_id, ids) AS doc_id", "text"), model)
    got = {r["doc_id"]["ids"]: r for r in word_bpe.decode(encoded, model).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert _ids(got[i]["ids"]) == want, text
        assert got[i]["text"] == library.decode(want, skip_special_tokens=False)
    assert word_bpe.encode(table.limit(0), model).count() == 0
