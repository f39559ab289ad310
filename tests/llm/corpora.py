"""Small made-up corpora for the tests."""

from __future__ import annotations

import random

VOCABULARY = [a + b + c for a in ("mor", "tel", "sa", "vin", "ku") for b in ("a", "en", "is", "or") for c in ("", "ta", "rel", "du", "nim")]
DOC = "doc_id long, text string, lang string, source string"


def prose(seed: int, n: int) -> str:
    """n invented words in sentences of about eight words."""
    rng = random.Random(seed)
    words = [rng.choice(VOCABULARY) + ("." if rng.random() < 0.12 else "") for _ in range(n)]
    return " ".join(words)


def edited(text: str, places: list[int], word: str = "zzz") -> str:
    words = text.split(" ")
    for i in places:
        words[i] = f"{word}{i}"
    return " ".join(words)


def odd_documents(spark):
    """Null and empty texts, a null id, repeated rows, and columns whose names the operators use themselves."""
    text = prose(1, 120)
    rows = [(1, text, "en", "a"), (1, text, "en", "a"), (2, None, None, None), (3, "", "en", "a"), (4, " \n\t ", "en", "b"),
            (None, text, "en", None), (5, "word", "xx", "b"), (6, prose(2, 30_000), "en", "c")]
    return spark.createDataFrame(rows, DOC).selectExpr("*", "1 as label", "'x' as key", "2 as n_words", "3 as node", "4 as score")


def no_documents(spark):
    return spark.createDataFrame([], DOC)
