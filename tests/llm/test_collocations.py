"""Phrase counts and scores against a plain count of all windows."""

import random
import re
from collections import Counter

from holdwise.llm import collocations


def plain(rows, least, most):
    words, counts = Counter(), {}
    for _, text, lang in rows:
        lang = lang or "und"
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for k in (1, 2, 3):
                counts.setdefault(lang, Counter()).update(tuple(found[i : i + k]) for i in range(len(found) - k + 1))
    result = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in candidates.items()):
                continue
            score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(result)


def corpus_rows():
    rng = random.Random(9)
    parts = ["New York", "new york city", "é\x85", "a", "b", "c", "the", ".", ", ", "\n", "\t", " ", "漢 字", "x\x1cy", "-"]
    rows = [(k, " ".join(rng.choice(parts) for _ in range(rng.randint(0, 60))), rng.choice(["en", "de", None])) for k in range(200)]
    return rows + [(900, None, "en"), (901, "", "fr"), (902, " . ! ", "it"), *rows[:5]]


def test_collocations_equal_plain_count(spark):
    rows = corpus_rows()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, lang string, n int, phrase string").repartition(5)
    for per_group in (10**6, 50):  # small groups part words by the one after them
        found = sorted(tuple(r) for r in collocations.collocations(docs, 4, 25, per_group).collect())
        assert found == plain(rows, 4, 25)


def test_suffixes_continue_over_chunks(spark):
    docs = spark.createDataFrame(corpus_rows(), "doc_id long, text string, lang string").coalesce(2)
    whole, parts = (
        {tuple(r)[:-1]: r.n for r in collocations.count_suffixes(docs, 3, chunk).groupBy("lang", "w1", "w2", "w3").agg({"n": "sum"}).toDF("lang", "w1", "w2", "w3", "n").collect()}
        for chunk in (1 << 20, 7)
    )
    assert whole == parts and len(whole) > 1000


def test_nodes_continue_over_batches():
    import pyarrow as pa

    leaves = [("en", "a", "b", "c", 2), ("en", "a", "b", "d", 2), ("en", "a", "b", "d", 2), ("en", "a", "e", "", 4), ("fr", "a", "e", "", 9)]
    for cut in range(len(leaves) + 1):
        level, found = collocations.Level(2, 4), []
        for part in (leaves[:cut], leaves[cut:]):
            columns = list(zip(*part)) or [()] * 5
            types = [pa.string()] * 4 + [pa.int64()]
            found.append(level.add(pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["lang", "w1", "w2", "w3", "n"])))
        found.append(level.close())
        assert [tuple(r.values()) for b in found for r in b.to_pylist()] == [("en", "a", "b", "", 6), ("en", "a", "e", "", 4), ("fr", "a", "e", "", 9)]


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).collect() == []
