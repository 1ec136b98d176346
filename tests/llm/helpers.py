"""Plain-Python counterparts and made-up texts for the corpus tests."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def prose(rng: random.Random, n: int, vocabulary: int = 4000) -> str:
    """Made-up text of ``n`` words."""
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def documents(spark, texts, **more):
    """A documents table with ids 0, 1, ... and a column that clashes with names
    that the operators use inside."""
    rows = [(i, t, *[v[i] for v in more.values()], i) for i, t in enumerate(texts)]
    kinds = "".join(f", {name} string" for name in more)
    return spark.createDataFrame(rows, f"doc_id long, text string{kinds}, size long")


# Ids missing and repeated, texts null, empty, blank and repeated.
ODD_ROWS = [(None, "a b c"), (None, None), (1, ""), (1, ""), (2, " \n\t "), (3, None), (3, "x"), (3, "x"), (4, "é ü " * 30)]


def odd(spark):
    return spark.createDataFrame([(i, t, "en", None, 1) for i, t in ODD_ROWS],
                                 "doc_id long, text string, lang string, source string, n_chars long")


def empty(spark):
    return odd(spark).limit(0)
