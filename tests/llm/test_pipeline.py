"""The corpus pipeline from documents to packed pieces, on documents made up for the test."""

import corpus_pipeline
from tests.llm.texts import corpus, prose


def test_each_stage_works_on_what_the_one_before_kept(spark, scratch_dir):
    item = prose(900, 40) + "."
    contact = "Write to ann.example@mail.invalid or call +1 202 555 0143."  # made-up contact data
    good = [prose(k, 120 + k) for k in range(12)]
    texts = [
        *good,
        good[0],  # a copy
        f"{prose(50, 60)} {item} {prose(51, 60)}",  # holds a benchmark item
        " ".join([prose(60, 20)] * 9),  # says the same nine times
        f"{prose(70, 80)} {contact} {prose(71, 40)}",
        "",
        None,
    ]
    corpus(spark, texts).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{scratch_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, scratch_dir)
        assert left.columns == docs.columns
        kept[name] = {r.doc_id: r.text for r in left.collect()}
        docs = spark.createDataFrame(left.collect(), docs.schema)
    known = set(range(12))
    assert {name: set(found) - known for name, found in kept.items()} == {
        "quality rules": {12, 13, 15},
        "near duplicates": {13, 15},
        "benchmark decontamination": {15},
        "personal data": {15},
    }
    redacted = kept["personal data"]
    assert known <= redacted.keys() and all(redacted[k] == texts[k] for k in known)
    assert "ann.example" not in redacted[15] and "555" not in redacted[15] and redacted[15].startswith(prose(70, 80))

    pieces = corpus_pipeline.run(spark, scratch_dir).collect()
    lengths = {r.doc_id: r.doc_tokens for r in pieces}
    assert lengths.keys() == redacted.keys()
    assert all(sum(p.length for p in pieces if p.doc_id == k) == n for k, n in lengths.items())
