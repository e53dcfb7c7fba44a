"""Small documents that the tests build, with odd rows among them. All texts are made up."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rank int, kept string"
WORD = re.compile("[^\x20\x09-\x0D]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def documents(spark, n: int = 60, seed: int = 5):
    """Rows with copies, near copies, shared passages, nulls, an empty and a long text.

    ``rank`` and ``kept`` are further columns whose names operators use themselves.
    """
    rng = random.Random(seed)
    vocabulary = ["the", "of", "Ähre", "été", "and,", "end."] + ["".join(rng.choices("abcdeghilmnorstu", k=rng.randint(3, 9)))
                                                               for _ in range(400)]
    make = lambda k: "".join(w + rng.choice(["  ", " ", " ", " ", "\n", "\t"]) for w in rng.choices(vocabulary, k=k))
    passage, texts = make(80), []
    for i in range(n):
        kind = i % 6
        text = make(rng.randint(60, 160))
        if kind == 1 and texts:
            text = texts[-1]
        elif kind == 2 and texts:
            text = texts[-1].replace("the", "THE", 1) + " more"
        elif kind == 3:
            text = make(20) + passage + make(15)
        texts.append(text)
    texts += [None, "", " \n ", "Word", "x " * 30_000, make(9_000)]
    rows = [(i * 3, t, ["en", "fr", None][i % 3], ["big", "big", "small", None][i % 4], 1, 7, "no")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
