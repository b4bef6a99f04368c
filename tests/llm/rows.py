"""Small tables of documents, invented for the tests: ordinary, repeated, empty, null and very long texts."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component string, key string, spans int"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdeéñ") for _ in range(draw.randint(1, 7))) for _ in range(words))


def changed(text: str, seed: int, words: int) -> str:
    draw, parts = random.Random(seed), text.split(" ")
    for _ in range(words):
        parts[draw.randrange(len(parts))] = "new" + str(draw.randrange(99))
    return " ".join(parts)


def texts() -> list[str | None]:
    base = prose(1, 120)
    near = [changed(base, k, k % 5) for k in range(12)]
    return [None, "", " \t\n", "one", "One", "two words", "TWO words", *near, *near[:3], base.upper(), *(prose(k, 40) for k in range(2, 12)),
            "same " * 300, "same " * 200, prose(99, 30_000), "x" * 50_000, "ÉÀ É\x0bb\x0cc\u2003d"]


def documents(spark, values: list[str | None] | None = None):
    """Columns beyond those of the operators have names that the operators use themselves."""
    values = texts() if values is None else values
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", len(t or ""), "c", "k", 1) for i, t in enumerate(values)]
    if len(rows) > 9:
        rows += [rows[9], rows[9], (None, *rows[8][1:]), (None, "no id", None, None, None, None, None, None), (4, "id again", *rows[4][2:])]
    return spark.createDataFrame(rows, SCHEMA)
