"""Small made-up corpora with odd rows for the tests of corpus operators."""

import random

SCHEMA = "doc_id long, text string, lang string, spans string, version int, label int"


def corpus(spark, texts):
    """Documents with further columns whose names operators also use."""
    return spark.createDataFrame([(i, t, "en", "x", 1, 7) for i, t in enumerate(texts)], SCHEMA)


def prose(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgé") for _ in range(rng.randint(2, 8))) for _ in range(n_words))


def mixed(seed: int, parts: list[str], n_texts: int, most: int) -> list[str | None]:
    """Random strings of parts, a null and an empty one first and one repeated."""
    rng = random.Random(seed)
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, most))) for _ in range(n_texts)]
    return [None, "", *texts, texts[0]]
