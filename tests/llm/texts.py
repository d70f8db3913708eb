"""Small made-up corpora for the tests."""

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, count: int) -> list[str]:
    """Random words that no other seed repeats."""
    rng = random.Random(seed)
    return [f"{rng.choice('bcdfglmnprst')}{rng.choice('aeiou')}{rng.choice('lmnrst')}{rng.randrange(10_000)}" for _ in range(count)]


def sentence(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


def corpus(spark, texts: dict):
    rows = [(i, t, "en", f"source{abs(i or 0) % 3}", len(t or "")) for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCUMENTS)


def odd_rows(spark):
    """Nulls in every column, empty and blank texts, a very long one and repeated rows."""
    long = sentence(99, 40_000)
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        (3, " \n\t \n", "en", "a", 5),
        (4, "word", "en", "a", 4),
        (5, long, "en", "b", len(long)),
        (6, sentence(6, 80), "en", "b", 1),
        (6, sentence(6, 80), "en", "b", 1),
        (None, sentence(7, 80), "en", "b", 1),
        (2**62 + 1, sentence(8, 80), "en", "b", 1),
    ]
    return spark.createDataFrame(rows, DOCUMENTS)
