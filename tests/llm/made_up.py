"""Made-up words and documents for the tests."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, key string, value string, copies int, shard string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, words: int = 60) -> str:
    """Invented text with a line break after every tenth word or so."""
    draw = random.Random(seed)
    syllables = ("ba", "ke", "lo", "mi", "nu", "pra", "sto", "ti", "ver", "zu")
    out = []
    for _ in range(words):
        out.append("".join(draw.choices(syllables, k=draw.randint(1, 4))))
        out.append("\n" if draw.random() < 0.1 else " ")
    return "".join(out).strip()


def documents(spark, texts, source="a"):
    """Documents numbered from 0; the extra columns bear names that operators use themselves."""
    rows = [(i, text, "en", source(i) if callable(source) else source, "k", "v", 7, "s") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def components(n: int, linked) -> list[int]:
    """The smallest index that links reach from each of ``n`` items; ``linked(i, j)`` tells whether a pair is linked."""
    group = list(range(n))
    changed = True
    pairs = [(i, j) for i in range(n) for j in range(i) if linked(i, j)]
    while changed:
        changed = False
        for i, j in pairs:
            least = min(group[i], group[j])
            changed |= group[i] != least or group[j] != least
            group[i] = group[j] = least
    return group
