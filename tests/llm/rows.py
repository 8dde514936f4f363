"""Small made-up tables for the corpus operators."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"
#: Nulls in every column, empty, repeated, blank and long texts, and an extra column with a common name.
ODD = [
    (1, "One plain text about rivers, hills and towns.", "en", "a", 45, "x"),
    (2, None, None, None, None, None),
    (3, "", "en", "b", 0, None),
    (4, "One plain text about rivers, hills and towns.", "en", "a", 45, "x"),
    (4, "One plain text about rivers, hills and towns.", "en", "a", 45, "x"),
    (5, " \n\t ", None, "b", 4, ""),
    (6, "word " * 20_000, "en", None, 100_000, None),
    (7, "日本語 😀 é", "ja", "c", 7, None),
    (8, "x" * 50_000, "en", "c", 50_000, None),
]


def documents(spark, rows):
    return spark.createDataFrame([row + (None,) * (6 - len(row)) for row in rows], SCHEMA)


def prose(seed: int, words: int) -> str:
    """Invented words, so that two seeds share next to nothing."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghijklmnop") for _ in range(5)) for _ in range(words))
