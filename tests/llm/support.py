"""Small document tables for the tests; all texts are made up for them."""

from __future__ import annotations

import random
import re

SPACES = re.compile("[ \t\n\x0b\x0c\r]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    syllables = ["ra", "ten", "mo", "li", "ver", "an", "so", "ki", "dor", "el"]
    out = ["".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(words)]
    return " ".join(w + ("\n" if i % 17 == 16 else "") for i, w in enumerate(out))


def edited(text: str, seed: int, share: float) -> str:
    draw = random.Random(seed)
    return " ".join(w if draw.random() > share else "changed" + str(draw.randint(0, 99)) for w in text.split(" "))


def odd_documents() -> list[tuple]:
    """Copies, near copies, long, blank and null texts, nulls in every column, and repeated rows."""
    base = [prose(i, 60 + i) for i in range(12)]
    texts = [*base, base[0], base[0].upper(), edited(base[1], 1, 0.02), edited(base[1], 2, 0.02), edited(base[2], 3, 0.3), None, "", " \n\t ", "one two", "one two",
             "İß 你好 🙂 é", prose(99, 20_000), "word " * 300, base[3] + "\n" + base[4]]
    rows = [(i, t, ("en", "de", None)[i % 3], ("a", "b", None)[i % 3], None) for i, t in enumerate(texts)]
    return [*rows, rows[5], (None, base[6], None, None, None)]


def shingle_set(text: str | None, size: int = 5, lower: bool = True) -> frozenset:
    text = text or ""
    if lower:
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), text)
    w = [x for x in SPACES.split(text) if x]
    return frozenset(tuple(w[i: i + size]) for i in range(max(1, len(w) - size + 1))) if w else frozenset()


def groups(sets: dict[int, frozenset], percent: int = 75) -> dict[int, int]:
    """Smallest id reachable by links between sets, by comparing all pairs."""
    low = {i: i for i in sets}
    links = [(i, j) for i in sets for j in sets if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            if low[i] != low[j]:
                low[i] = low[j] = min(low[i], low[j])
                changed = True
    return low
