"""Secrets, personal data and repeated strings against plain readings of their rules."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdwise.llm import personal_data, repeated_strings, secret_ledger
from tests.llm.texts import corpus, mixed, prose

SECRETS = [
    ("assign", r"(?i)(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", lambda m: len(m[2]) >= 6),
    ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
]


def plain_spans(text, rules):
    found = [(m.start(), k, m.end(), kind) for k, (kind, p, fits) in enumerate(rules) for m in re.finditer(p, text or "") if fits(m)]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]


def test_secret_spans(spark):
    # made-up fragments of credentials
    parts = ["password", "Token", "API_KEY", " ", "=", ":", '"', "é", "𝒳", "secret", "x1y2z3", "AKIA", "ABCDEFGH12345678", "0a1b2c3d4e5f", "\n"]
    texts = mixed(1, parts, 400, 40)
    rows = secret_ledger.secret_digest(corpus(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = plain_spans(texts[row.doc_id], SECRETS)
        assert row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(s.startswith(k) for s in expected) for k, *_ in SECRETS)
    assert secret_ledger.secret_digest(corpus(spark, [])).count() == 0


def test_ledger_scans_only_unseen_contents(spark, scratch_dir):
    ledger = f"{scratch_dir}/ledger"
    first = spark.createDataFrame([("a", 1, "token=abcdefg"), ("b", 1, "nothing")], "path string, commit int, text string")
    second = spark.createDataFrame([("a", 2, "nothing"), ("c", 2, "token=abcdefg"), ("c", 3, "secret: 1234567")], first.schema)
    secret_ledger.scan_versions(first, ledger).collect()
    found = {(r.path, r.commit): len(r.spans) for r in secret_ledger.scan_versions(second, ledger).collect()}
    assert found == {("a", 2): 0, ("c", 2): 1, ("c", 3): 1}
    assert spark.read.parquet(ledger).count() == 3  # three contents in all, each once
    other = secret_ledger.scan_versions(second, ledger, secret_ledger.RULES[1:]).collect()
    assert [len(r.spans) for r in other] == [0, 0, 0]  # not what the other rules found
    assert spark.read.parquet(ledger).count() == 6  # all contents of this run under the new rules
    spark.read.parquet(ledger).write.mode("append").parquet(f"{ledger}-twice")  # two runs at once may append the same
    spark.read.parquet(ledger).write.mode("append").parquet(f"{ledger}-twice")
    assert secret_ledger.scan_versions(second, f"{ledger}-twice").count() == 3


def digits(text):
    return re.sub("[^0-9]", "", text)


def plain_luhn(text):
    doubled = "0246813579"
    return sum(int(doubled[int(d)]) if k % 2 else int(d) for k, d in enumerate(reversed(text))) % 10 == 0


PERSONAL = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m[0].split("."))) <= 255),
    ("card", r"[0-9]([ -]?[0-9])+", lambda m: 12 <= len(digits(m[0])) <= 19 and plain_luhn(digits(m[0]))),
    ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m[0])) <= 15),
]


def test_strict_personal_data():
    parts = ["a", "b.", "@", "@x.y", ".", "1", "23", "255", "256", "+", "+1 ", " ", "-", "(", "4111 1111 1111 1111", "é", "%", "12345", "\n", ".com"]
    for text in mixed(2, parts, 8000, 25):
        found = [f"{kind}:{start}:{end}" for start, end, kind in personal_data.strict_spans(text or "")]
        assert found == plain_spans(text, PERSONAL), text


def test_redaction_keeps_columns_and_clean_texts(spark):
    texts = [None, "", "write to ann@mail.example.com or +1 (212) 555-0100", "nothing here 12"]
    docs = corpus(spark, texts)
    clean = personal_data.redact_documents(docs)
    assert clean.columns == docs.columns
    assert [r.text for r in clean.orderBy("doc_id").collect()] == [None, "", "write to [email] or [phone]", "nothing here 12"]
    assert personal_data.personal_data_digest(corpus(spark, [])).count() == 0


def test_each_generator_adds_spans(spark):
    # made-up contact details; the account numbers are published examples
    texts = {
        "ask ann (at) example (dot) com. Thanks": "ask [masked_mail]. Thanks",
        "or joe (dot) lee [AT] mail.example.org": "or [masked_mail]",
        "pay DE89 3704 0044 0532 0130 00 BIC": "pay [account] BIC",
        "pay GB29NWBK60161331926819, NO93 8601 1117 947": "pay [account], [account]",
        "phone: 020 7946 0958 or later": "phone: [number] or later",
        "pay DE88 3704 0044 0532 0130 00": None,
        "call on 2024-01-15 or (at) noon": None,
        "part 020 7946 0958": None,
    }
    clean = personal_data.redact_documents(corpus(spark, list(texts))).orderBy("doc_id").collect()
    assert [r.text for r in clean] == [after or before for before, after in texts.items()]


def test_trees_learn_from_every_generator():
    rows, labels = [], []
    for k in range(600):  # made-up addresses, every other one without a valid ending
        text = f"write to user{k} (at) example (dot) " + ("com" if k % 2 else "1-2-3-4")
        for c in personal_data.candidates(text):
            rows.append(personal_data.describe(text, c))
            labels.append(float(personal_data.confirmed(text, c)))
    assert "masked_mail" in personal_data.fit_detector(np.array(rows), np.array(labels)).thresholds


def test_trees_learn_from_all_documents(spark):
    # made-up numbers of different forms
    texts = [f"part {k} {10**7 + k * 7919} or 020-{k % 10}946-0958" + " 1" * (k % 40) for k in range(30_000)] + [None, ""]
    proposed = sum(len(personal_data.candidates(t or "")) for t in texts)
    assert proposed > 50_000
    counted = personal_data.counted_candidates(corpus(spark, texts))
    rows = counted.agg(F.sum("n"), F.count("*")).first()
    assert rows[0] == proposed
    coarse = personal_data.counted_candidates(corpus(spark, texts), max_rows=rows[1] // 4)
    fewer = coarse.agg(F.sum("n"), F.count("*")).first()
    assert fewer[0] == proposed and fewer[1] <= rows[1] // 4


def plain_removal(texts, size):
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + size] for d in data for i in range(len(d) - size + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - size + 1):
            if counts[d[i : i + size]] > 1:
                gone[i : i + size] = [True] * size
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone, strict=True) if not g)))
    return out


@pytest.mark.parametrize("group_hulls", [1, 20_000])
def test_repeated_strings(spark, monkeypatch, group_hulls):
    """Both ways of comparing the hulls of an anchor give what a count of all strings gives."""
    monkeypatch.setattr(repeated_strings, "GROUP_HULLS", group_hulls)
    parts = [prose(k, 12) for k in range(6)] + ["ab" * 20, "x" * 45, "é", prose(9, 3), "abc", "q"]
    texts = mixed(4, parts, 120, 9)
    found = repeated_strings.without_repeats(corpus(spark, texts), min_bytes=40, anchor_bytes=8).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found] == plain_removal(texts, 40)


def test_repeated_strings_of_an_empty_table(spark):
    assert repeated_strings.without_repeats(corpus(spark, [])).count() == 0
