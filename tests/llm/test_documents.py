"""Document-level operators: exact measures against brute force, models on held-out rows."""

import os
import re
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from holdwise.llm import decontamination, near_duplicates, packing, quality_model, quotations, repetition_rules, toxicity, words
from tests.llm.texts import corpus, mixed, prose


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    n, longest = len(words), []
    for i in range(n):
        sizes = [0]
        for j in range(n):
            k = 0
            while i != j and max(i, j) + k < n and words[i + k] == words[j + k]:
                k += 1
            sizes.append(k)
        longest.append(max(sizes))
    windows = {i + k for i in range(n) for k in range(3) if longest[i] >= 3}
    lines, seen = 0, set()
    for line in (text or "").split("\n"):
        lines += line in seen and bool(re.search(r"[^\x20\x09-\x0D]", line))
        seen.add(line)
    return [n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), lines, len(windows), max([x for x in longest if x >= 8] or [0])]


def test_repetition_measures():
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat_words")
    parts = ["a", "b", "é", "ab", "# ", " ", "\n", " \t", "\x85", "ß$", " a b c a b d ", " x y z u v w r s "]
    texts = mixed(5, parts, 200, 40)
    found = repetition_rules.measure(pa.array(texts, pa.string()), repetition_rules.RepetitionLimits())
    assert [[int(found[n][k]) for n in names] for k in range(len(texts))] == [plain_measures(t) for t in texts]


def test_quality_rules_keep_clean_texts(spark):
    texts = [None, "", prose(1, 80), "again and " * 60, prose(2, 110) + " " + prose(3, 300) + " " + prose(2, 110)]
    docs = corpus(spark, texts)
    kept = repetition_rules.without_repetitive(docs)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [2]


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [xxh64_intdigest(b" ".join(words[k : k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(spark):
    base = [prose(k, 120) for k in range(15)]
    texts = [None, "", "One two", *base, *(t.replace("a", "b", 1) for t in base), *(t.upper() for t in base[:5]), *base[:3]]
    found = near_duplicates.near_duplicate_groups(corpus(spark, texts)).orderBy("doc_id").collect()
    prints = [plain_fingerprint(t) for t in texts]
    assert [r.fingerprint for r in found] == [f"{p:016x}" for p in prints]
    least = list(range(len(texts)))
    for _ in texts:
        least = [min(least[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    assert [r.component_id for r in found] == least
    assert len(set(least)) <= len(texts) - 10


def test_one_row_stays_of_groups_without_ids(spark):
    a, b, c = prose(1, 60), prose(2, 60), prose(3, 60)
    rows = [(None, a), (None, a), (None, a.replace("a", "A")), (None, b), (5, b), (7, b), (None, c), (None, None), (None, ""), (9, prose(4, 60))]
    kept = near_duplicates.first_of_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = sorted((r.doc_id or 0, (r.text or "").lower()) for r in kept)
    assert found == sorted([(0, a.lower()), (5, b), (0, c), (0, ""), (9, prose(4, 60))])


def test_golay_keys_meet_within_three_bits():
    rng, code = np.random.default_rng(1), near_duplicates.GolayCode()
    prints = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    flips = [sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 4), replace=False)) for _ in prints]
    others = prints ^ np.array(flips, np.uint64)
    own, near = near_duplicates.golay_keys(prints, code)[:, :, :1], near_duplicates.golay_keys(others, code)
    assert (own == near).any(axis=(1, 2)).all()


def test_near_duplicate_joins_are_never_broadcast(spark, capsys):
    """Small fingerprint files stand for many keys, which must not be gathered in one process."""
    prints = spark.createDataFrame([(n, n) for n in range(20)], "fingerprint long, node long")
    near_duplicates.fingerprint_links(prints).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_packing_is_an_exact_cover(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = mixed(6, ["It's ", "word, ", "3.14 ", "é́", "H̱", "\x1c", "漢字", "\n", "<|endoftext|>", "plain. "], 150, 60) + [prose(1, 4000)]
    rows = packing.pack_documents(corpus(spark, texts).coalesce(1), path, window=256).collect()
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    for doc_id, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        assert [r.start for r in pieces] == [0, *np.cumsum([r.length for r in pieces])[:-1]]
        assert sum(r.length for r in pieces) == len(ids) == pieces[0].doc_tokens
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in pieces)
    sizes = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sizes.get(r.sequence_id, 0)
        sizes[r.sequence_id] = r.offset + r.length
    assert all(n <= 256 and n & (n - 1) == 0 for n in sizes.values())


def test_models_on_held_out_rows(spark):
    """Made-up labels: junk has symbols after each word, and toxic texts hold one of two words, at times misspelled."""
    texts = [None, ""]
    for k in range(500):
        text = prose(k, 60)
        text = text.replace(" ", "*** ") if k % 3 == 0 else text
        texts.append(text + ("" if k % 2 else (" grumblefish", " snarkwort", " snarkwart")[k % 3]))
    labels = spark.createDataFrame([(k + 2, int(k % 3 > 0), int(k % 2 == 0)) for k in range(500)], "doc_id long, quality int, toxic int")
    docs = corpus(spark, texts)
    for scores, label in ((quality_model.quality_scores(docs, labels), "quality"), (toxicity.toxicity_scores(docs, labels), "toxic")):
        assert scores.count() == len(texts)
        unseen = scores.filter("held_out").join(labels, "doc_id")
        assert unseen.filter(f"predicted = {label}").count() >= 0.97 * unseen.count() > 0
        assert scores.filter("score < 0 OR score > 1 OR score IS NULL").isEmpty()
    nothing = quality_model.quality_scores(docs, labels.limit(0))
    assert nothing.select("score").distinct().count() == 1
    assert toxicity.toxicity_scores(docs, labels.limit(0)).select("score").distinct().count() == 1


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_lexicon_automaton():
    lexicon = ["abcab", "abc", "aabbcc", "cab", "bbbbb"]
    automaton = toxicity.LexiconAutomaton(lexicon)
    for word in mixed(7, list("abcd"), 2000, 8)[2:]:
        letters = np.array([ord(c) for c in word], np.uint32)
        expected = 1 if word in lexicon else 2 * any(distance(word, x) == 1 and len(x) >= 5 for x in lexicon)
        assert automaton.match(letters, np.array([0]), np.array([len(word)]))[0] == expected


def test_benchmark_matches(spark):
    items = [prose(100 + k, 30) + ". " + prose(200 + k, 8) + "." for k in range(20)]
    reworded = items[3].split()
    reworded[5], reworded[14], reworded[20] = "other", "words", "here"
    texts = [None, "", *(prose(k, 200) for k in range(60)), prose(1, 50) + " " + items[0].replace("a", "A") + " " + prose(2, 70), " ".join(reworded)]
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, " ")], "item_id long, text string")
    docs = corpus(spark, texts)
    found = decontamination.benchmark_matches(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(len(texts) - 2, 0), (len(texts) - 1, 3)}
    kept = decontamination.without_benchmark(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == len(texts) - 2
    assert decontamination.without_benchmark(docs, benchmark.limit(0)).count() == len(texts)


def test_benchmark_items_that_many_documents_hold(spark):
    items = [prose(300 + k, 15) for k in range(12)]
    texts = [" ".join([prose(k, 43), items[0], prose(1000 + k, 20), *([items[1]] if k % 3 == 0 else []), prose(2000 + k, 30)]) for k in range(90)]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = decontamination.benchmark_matches(corpus(spark, texts), benchmark).collect()
    assert sorted((r.item_id, r.doc_id) for r in found) == [*((0, k) for k in range(90)), *((1, k) for k in range(0, 90, 3))]


def test_quoted_conversations(spark):
    # made-up mails
    rows = [
        (1, 10, 1, "ann", "Shall we meet?\nOn Monday."),
        (1, 11, 2, "bob", "> shall  we meet?\n> On Monday.\nYes."),
        (1, 12, 3, "ann", ">> Shall we meet?\n> Yes.\nFine."),
        (1, 13, 4, "eve", "> never said\nWhat?"),
        (2, 14, 5, "bob", "> Yes.\nAnother mailbox."),
        (2, 15, 6, None, None),
    ]
    mails = spark.createDataFrame(rows + rows[:1], "mailbox long, message_id long, sent long, role string, text string")
    found = {r.message_id: (r.conversation_id, r.parent_id, r.depth, r.text) for r in quotations.quoted_conversations(mails).collect()}
    assert found == {
        10: (10, None, 0, "Shall we meet?\nOn Monday."),
        11: (10, 10, 1, "Yes."),
        12: (10, 11, 2, "Fine."),
        13: (13, None, 0, "What?"),
        14: (14, None, 0, "Another mailbox."),
        15: (15, None, 0, ""),
    }


def test_replies_to_missing_messages_stay_in_their_conversation(spark):
    # made-up mails; the one that wrote "Lost." is missing, 12 wrote nothing of its own
    rows = [
        (1, 10, 1, "ann", "Shall we meet?"),
        (1, 11, 2, "bob", "> Shall we meet?\nOn Monday."),
        (1, 12, 3, "ann", "> On Monday."),
        (1, 13, 4, "bob", ">>> Shall we meet?\n>>> At noon?\n>> On Monday.\nFine."),
        (1, 14, 5, "eve", ">>> Shall we meet?\n>> Lost.\n> Lost too.\nWhere?"),
    ]
    mails = spark.createDataFrame(rows, "mailbox long, message_id long, sent long, role string, text string")
    found = {r.message_id: (r.conversation_id, r.parent_id) for r in quotations.quoted_conversations(mails).collect()}
    assert found == {10: (10, None), 11: (10, 10), 12: (10, 11), 13: (10, 11), 14: (10, 10)}


def test_replies_go_to_the_latest_message_that_wrote_the_passage(spark):
    # made-up mails
    rows = [
        (1, 10, 1, "ann", "Shall we meet?\nOn Monday?"),
        (1, 11, 2, "bob", "> Shall we meet?\n> On Monday?\nYes."),
        (1, 12, 3, "ann", "> Yes.\nAt noon?"),
        (1, 13, 4, "bob", "> At noon?\nYes."),
        (1, 14, 5, "ann", "> Yes.\nFine."),
        (1, 15, 6, "eve", "On Monday?"),
        (1, 16, 7, "eve", "> Shall we meet?\n> On Monday?\nI can't."),
    ]
    rows += [(2, 100 + k, k, "bot", f"> {'ping' if k else 'none'}\nping") for k in range(300)]  # a passage that all share
    mails = spark.createDataFrame(rows, "mailbox long, message_id long, sent long, role string, text string").repartition(3)
    found = {r.message_id: r.parent_id for r in quotations.quoted_conversations(mails).collect()}
    assert {k: v for k, v in found.items() if k < 100} == {10: None, 11: 10, 12: 11, 13: 12, 14: 13, 15: None, 16: 10}
    assert all(found[100 + k] == (99 + k if k else None) for k in range(300))


def test_toxic_words_beside_typographic_marks():
    automaton = toxicity.LexiconAutomaton(["grumblefish"])
    texts = pa.array(["a grumblefish b", "you—grumblefish—you", "grumblefish” b", "so “grumblefish” he said", "漢grumblefish"])
    exact, misspelled, quoted, _ = (toxicity.context_features(texts, automaton) > 0).T.tolist()
    assert exact == [True, True, True, False, False]
    assert quoted == [False, False, False, True, False] and misspelled == [False, False, False, False, True]


def test_hashes_tell_all_words_apart():
    turns = "".join("ab"[k.bit_count() % 2] for k in range(2048))  # its halves collide modulo powers of two
    texts = pa.array([f"{turns[:1024]} {turns[1024:]} {turns[:1024]} x", "a b c d"])
    data, offsets = words.text_bytes(texts)
    found = words.words_of(data, offsets)
    codes = words.RollingHash(data).of(found.starts, found.ends)
    assert codes[0] == codes[2] and len(set(codes.tolist())) == 7
