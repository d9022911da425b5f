"""Benchmark items found although words of them were replaced, and found as a plain comparison finds them."""

import random

from holdwise.llm.decontamination import RetrievalSettings, benchmark_matches, ending_of
from tests.llm.texts import corpus, prose


def test_items_with_a_third_of_their_words_replaced(spark):
    rng = random.Random(5)
    items = [f"{prose(k, 12 + k % 30)}. {prose(500 + k, 3 + k % 6)}." for k in range(100)]
    texts = []
    for k, item in enumerate(items):
        words = item.split()
        for place in rng.sample(range(len(words)), round(0.3 * len(words))):
            words[place] = prose(10_000 + 100 * k + place, 1)
        texts.append(" ".join([prose(2000 + k, k), *words, prose(3000 + k, 90 - k)]))
    texts += [prose(4000 + k, 120) for k in range(100)]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = benchmark_matches(corpus(spark, texts), benchmark).collect()
    assert all(r.doc_id == r.item_id for r in found)
    assert len(found) >= 90


def common(a: list[str], b: list[str]) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        before = row[:]
        for j, y in enumerate(b, 1):
            row[j] = before[j - 1] + 1 if x == y else max(before[j], row[j - 1])
    return row[-1]


def test_search_leaves_out_no_item_that_passes(spark):
    rng = random.Random(9)
    vocabulary = [prose(k, 1) + str(k) for k in range(60)]
    some = lambda most: " ".join(rng.choices(vocabulary, weights=range(1, 61), k=rng.randint(1, most)))
    items, texts = [some(30) for _ in range(40)], [some(120) for _ in range(80)]
    texts += [f"{some(40)} {item} {some(9)}" for item in items[:10]]
    settings = RetrievalSettings(least_cosine=-1.0, least_answer=0.0)

    expected = set()
    for doc, text in enumerate(texts):
        words = text.split()
        for number, item in enumerate(map(str.split, items)):
            least = max(settings.least_common * len(item), min(len(item), settings.least_words))
            starts = range(0, max(1, len(words) - settings.window + settings.stride), settings.stride)
            near = (words[max(0, s - len(item)) : min(s + settings.window, len(words)) + len(item)] for s in starts)
            if any(common(item, region) >= least - 1e-9 for region in near):
                expected.add((doc, number))
    assert len(expected) > 30

    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_matches(corpus(spark, texts), benchmark, settings).collect()} == expected


def test_short_items_must_be_there_in_full(spark):
    benchmark = spark.createDataFrame([(1, "which river runs through the town")], "item_id long, text string")
    texts = ["which river runs through the town", "which river runs through the valley", "", None]
    assert [r.doc_id for r in benchmark_matches(corpus(spark, texts), benchmark).collect()] == [0]


def test_ending_of():
    assert ending_of("One two. Three four! Five six seven?", 4) == "Three four! Five six seven?"
    assert ending_of("One two.", 8) == "One two."
