"""Small documents made up for the tests, odd ones included, and plain-Python helpers."""

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def documents(seed=1, n=120, vocabulary=60):
    """Invented documents: random words, copies, near copies, nulls, empty, long and one-word texts."""
    rng = random.Random(seed)
    pool = [f"{a}{b}" for a in ("ka", "Lo", "mi", "ñu", "tö", "xe") for b in range(vocabulary // 6)]
    texts = [None, "", " \n\t ", "one", "One two", "a\x0bb\x0cc d", "\nlead  and trail \r\n"]
    while len(texts) < n:
        kind = rng.random()
        if kind < 0.25 and len(texts) > 10:
            text = rng.choice(texts) or ""
            if rng.random() < 0.5:
                text = text.replace(" ", "\n", 1) + " " * rng.randrange(3)
        elif kind < 0.5 and len(texts) > 10:
            text = (rng.choice(texts) or "").split(" ")
            text[rng.randrange(len(text))] = rng.choice(pool)
            text = " ".join(text)
        else:
            size = rng.choice([3, 8, 20, 60, 60, 60, 200, 900])
            text = " ".join(rng.choice(pool) for _ in range(size))
            if rng.random() < 0.2:
                text = "\n".join([text[:80]] * 4)
        texts.append(text)
    sources = ["b", "a", None, "Z", "ä", "hot", "hot", "hot"]
    return [(i * 3 + 1, text, rng.choice(["xx", "yy", None]), rng.choice(sources), len(text or ""))
            for i, text in enumerate(texts)]
