"""Document operators on small, odd rows, against plain Python versions."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aerolag.llm import line_quality, mixing, near_duplicates, packing, pseudonyms, text_rules, transcripts

WORD = r"[^\x20\x09-\x0D]+"
PROSE = " ".join(f"word{k % 37} of thing{k}" for k in range(120))
#: Made-up texts: null, empty, blank, repeated, with odd white space, and long.
TEXTS = [None, "", " \t\n", "one two", PROSE, PROSE, PROSE.replace("thing60", "other"), "a\u00a0b\x0bc\n\na\u00a0b\x0bc",
         "the same eight words come back once more and " * 9, "x" * 3000, "\u00e9t\u00e9 " * 4000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "en", None if k % 4 == 0 else f"s{k % 3}", "clash") for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, data string")


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("false")


def counted(text):
    words = re.findall(WORD, text or "")
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_rule_counts_equal_a_plain_version(docs, no_docs):
    for r in text_rules.judge_documents(docs).collect():
        expected = counted(TEXTS[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
        assert not (r.base_failed and r.kept)
    assert text_rules.judge_documents(no_docs).count() == 0
    assert text_rules.kept_documents(docs).columns == docs.columns


def test_no_text_is_rejected_for_a_language_without_reference(spark):
    # made-up texts: English prose, two other alphabets, one frequent and one rare, and digits marked as either
    rng = np.random.default_rng(4)

    def text(words, count=400):
        return " ".join(rng.choice(words.split(), count))

    english = text_rules.COMMON_WORDS["en"] + " house river walking under seven people came home early with bread"
    greek = "\u03ba\u03b1\u03b9 \u03c4\u03bf \u03b4\u03b5\u03bd \u03c3\u03c0\u03af\u03c4\u03b9 \u03bd\u03b5\u03c1\u03cc \u03b4\u03c1\u03cc\u03bc\u03bf\u03c2 \u03ae\u03bb\u03b9\u03bf\u03c2 \u03b8\u03ac\u03bb\u03b1\u03c3\u03c3\u03b1"
    digits = "1 22 333 4444 5 66 777 8888 99 1010"
    rows = ([(k, text(english), "en") for k in range(1500)] + [(2000 + k, text(greek), "el") for k in range(300)]
            + [(3000, text("\u0434\u043e\u043c \u0432\u043e\u0434\u0430 \u0438 \u043d\u0435 \u0441\u043e\u043b\u043d\u0446\u0435 \u0434\u043e\u0440\u043e\u0433\u0430 \u043c\u043e\u0440\u0435 \u0445\u043b\u0435\u0431"), "ru"),
               (4000, text(digits), "en"), (4001, text(digits), "el"), (4002, text(digits), None)])
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    rejected = {r.doc_id for r in text_rules.judge_documents(docs).where("not kept").collect()}
    assert rejected == {4000, 4001, 4002}
    assert {r[0] for r in docs.select("doc_id").exceptAll(text_rules.kept_documents(docs).select("doc_id")).collect()} == rejected


def test_copies_are_grouped_and_one_stays(spark, docs, no_docs):
    groups = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert groups == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 4, 6: 4, 7: 7, 8: 8, 9: 9, 10: 10}
    kept = near_duplicates.without_near_duplicates(docs.union(docs.where("doc_id = 4")))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 7, 8, 9, 10]
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0


def longest_common(a, b):
    """Words of two texts that are equal and in the same order, by trying all alignments."""
    best = [0] * (len(b) + 1)
    for word in a:
        row = [0]
        for k, other in enumerate(b):
            row.append(best[k] + 1 if word == other else max(row[-1], best[k + 1]))
        best = row
    return best[-1]


def test_alignment_finds_the_equal_words_of_edited_texts():
    rng = np.random.default_rng(8)
    for changes in (0, 3, 12):
        a = rng.integers(0, 60, 200)
        b = a.tolist()
        for _ in range(changes):
            at = int(rng.integers(0, len(b)))
            b[at:at + rng.integers(0, 3)] = rng.integers(100, 200, rng.integers(0, 3)).tolist()
        true = longest_common(a.tolist(), b)
        words = [np.array(x, dtype=np.uint64) for x in (a, b)]
        assert 0.95 * true - 1 <= near_duplicates.aligned_words(*words, 0.8) <= true
        assert near_duplicates.aligned_words(*words[::-1], 0.8) <= true


def test_texts_with_nine_words_in_ten_equal_are_copies(spark):
    rng = np.random.default_rng(9)
    rows = []
    for k in range(40):  # made-up texts: an original, one with a tenth of its words changed, one with a fifth
        words = np.array([f"w{k}x{j}" for j in rng.integers(0, 200, 300)], dtype=object)
        for j, share in enumerate((0, 10, 5)):
            edited = words.copy()
            if share:
                edited[rng.choice(300, 300 // share, replace=False)] = "changed"
            rows.append((3 * k + j, " ".join(edited), 1, 2, 3))
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, _row int, _kept int, times int")
    groups = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(frame).collect()}
    assert sum(groups[3 * k + 1] == 3 * k for k in range(40)) >= 36
    assert all(groups[3 * k + 2] == 3 * k + 2 for k in range(40))
    kept = near_duplicates.without_near_duplicates(frame)
    assert kept.columns == frame.columns and {r._row for r in kept.collect()} == {1}


def test_near_copies_are_found_within_a_family_that_shares_a_passage(spark):
    # made-up texts: all share 100 words, which is not enough; two by two they also share half of the rest
    passage = " ".join(f"common{k}" for k in range(100))
    rows = []
    for k in range(600):
        own = [f"pair{k // 2}x{j}" for j in range(10)] if k < 200 else [f"single{k}x{j}" for j in range(10)]
        rows.append((k, " ".join([passage, *own, *[f"own{k}x{j}" for j in range(10)]])))
    groups = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r.doc_id: r.group_id for r in groups.collect()} == {k: k - k % 2 if k < 200 else k for k in range(600)}


def test_texts_without_or_with_a_reused_id_stay(spark):
    rows = [(None, "first text without an id"), (None, "second text without an id"), (None, "second text without an id"),
            (7, "one text under the id seven"), (7, "quite another under the same id"), (8, "first text without an id")]
    kept = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([*rows[1:2], *rows[3:]], key=str)


def test_pseudonyms_keep_format_and_links(spark, no_docs):
    # all values are made up
    rows = [("card 4111 1111 1111 1111, then 4111111111111111",), ("no card 4111111111111112, no date 2001-02-30",),
            ("born 1984-02-29, at 10.1.2.3, call +1 (437) 555-0689, mail jo.30@mail1.example.com",), (None,), ("",)]
    out = pseudonyms.pseudonymise(spark.createDataFrame(rows, "text string"), "key", count="n").collect()
    first, second = re.findall(r"[0-9][0-9 ]{14,}[0-9]", out[0].text)
    assert first.replace(" ", "") == second != "4111111111111111"
    digits = [int(d) for d in second]
    assert sum(d if k % 2 else (2 * d - 9 if d > 4 else 2 * d) for k, d in enumerate(digits)) % 10 == 0
    assert (out[1].text, out[1].n) == (rows[1][0], 0)
    assert out[2].n == 4 and re.fullmatch(
        r"born \d{4}-\d\d-\d\d, at [\d.]+, call \+1 \(\d{3}\) \d{3}-\d{4}, mail [a-z]{2}\.\d\d@[a-z]{4}\d\.[a-z]{7}\.com", out[2].text)
    assert (out[3].text, out[4].text) == (None, "")


def test_cards_next_to_other_numbers_are_hidden(spark):
    # all values are made up
    card = "4111 1111 1111 1111"
    rows = [(f"{card} 12/27",), ("4111111111111111 123",), (f"2024 {card} 12 {card}",), (f"{card} 123-45-6789",)]
    out = [r.text for r in pseudonyms.pseudonymise(spark.createDataFrame(rows, "text string"), "key").collect()]
    hidden = out[0][:19]
    assert hidden != card and out[0] == f"{hidden} 12/27" and out[1] == hidden.replace(" ", "") + " 123"
    assert out[2] == f"2024 {hidden} 12 {hidden}"
    assert out[3].startswith(hidden) and re.fullmatch(r" \d{3}-\d\d-\d{4}", out[3][19:]) and "123-45-6789" not in out[3]


def test_ordinary_numbers_stay_and_links_are_kept(spark, no_docs):
    # all values are made up
    plain = ["2017 2018 2019 2020 2021 2022 2023", " ".join(map(str, range(1, 31))), "1700000000000 1699999999999",
             "12 400 5500 61 2400 100 35 7000 18", "| 4.5 | 4000 | 12,000 |"]
    linked = ["Jo.Smith@Mail.com", "jo.smith@mail.com", "+14375550689", "+1 437 555 0689", "5100 4111 1111 1111 1111",
              "4111-1111-1111-1111", "3782 822463 10005", "378282246310005"]
    numbers = [f"{k:03}-{k % 97 + 1:02}-{k + 1000}" for k in range(1, 600) if k != 666]
    rows = spark.createDataFrame([(t, 1, 2) for t in plain + linked + numbers], "text string, _changed int, changed int")
    out = [r.text for r in pseudonyms.pseudonymise(rows, "key").collect()]
    assert out[:len(plain)] == plain
    mail, mail2, phone, phone2, card, card2, short, short2 = out[len(plain):len(plain) + len(linked)]
    assert mail == mail2 != "jo.smith@mail.com" and phone == phone2.replace(" ", "") != "+14375550689"
    assert card[:5] == "5100 " and card[5:] == card2.replace("-", " ") != "4111 1111 1111 1111"
    assert short.replace(" ", "") == short2 != "378282246310005"
    hidden = out[len(plain) + len(linked):]
    assert len(set(hidden)) == len(numbers)
    assert all(re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", h) for h in hidden)
    assert pseudonyms.pseudonymise(no_docs, "key").count() == 0


def test_texts_of_a_shape_are_permuted_one_to_one(spark):
    every = spark.range(10_000).select(F.lpad(F.col("id").cast("string"), 4, "0").alias("t"))
    assert every.select(pseudonyms.permute_text(F.col("t"), F.lit(False), "key")).distinct().count() == 10_000


def test_turns_keep_their_lines():
    # a made-up chat
    states = [("user", True), ("user", False), ("assistant", True), ("assistant", False)]
    seen = {("marked", 0, "true"): 0.0, ("marked", 2, "true"): 0.0, ("marked", 1, "false"): 0.0, ("marked", 3, "false"): 0.0,
            ("marker", 0, "user1"): 0.0, ("marker", 2, "bot_2"): 0.0, ("marker", 1, ""): 0.0, ("marker", 3, ""): 0.0}
    unseen = {(kind, s): -9.0 if kind[:4] == "mark" else 0.0 for kind in transcripts.FEATURES for s in range(4)}
    follow = [[-1.0, -1.0, -1.0, -9.0], [-1.0, -1.0, -1.0, -9.0], [-1.0, -9.0, -1.0, -1.0], [-1.0, -9.0, -1.0, -1.0]]
    model = transcripts.SpeakerModel(states, dict.fromkeys(range(4), 0.0), follow, seen, unseen)
    chat = "User1: How?\n\nBot_2: Like this:\n\n    x = [\n        1]\n\nUser1: Thanks"
    assert model.turns(chat) == [("user", "How?"), ("assistant", "Like this:\n\n    x = [\n        1]"), ("user", "Thanks")]


def test_mix_meets_targets_and_never_takes_more_than_twice(spark, no_docs):
    rows = [(k, "w " * (k % 50), None if k % 10 == 0 else f"s{k % 5}") for k in range(5000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    out = mixing.mixture_report(docs, [3, 1, 2], 1.5).join(docs, "doc_id").collect()
    targets = {r.source: r.target for r in out}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r.size for r in out))
    for source, target in targets.items():
        assert abs(sum(r.taken for r in out if r.source == source) - target) <= 50
    assert all(r.taken in (0, r.size, 2 * r.size) for r in out)
    assert mixing.mix(docs, [3, 1, 2], 1.5).columns == docs.columns
    assert mixing.mixture_report(no_docs, [3, 1, 2], 1.5).count() == 0


def test_packing_is_exact_gapless_and_tight(docs, no_docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack(docs).collect()
    for doc_id, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert sum(r.length for r in pieces) == len(ids) and all(r.length == 1024 for r in pieces[1:])
        for r in pieces:
            assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())
    for sequence in {r.sequence_id for r in rows}:
        inside = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert [o for o, _ in inside] == [sum(n for _, n in inside[:k]) for k in range(len(inside))]
        assert sum(n for _, n in inside) <= 1024
    assert packing.pack(no_docs).count() == 0


def test_a_million_spaces_are_packed(spark):
    text = "a" + " " * 1_000_000 + "b"
    ids = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode(
        text, add_special_tokens=False).ids
    rows = packing.pack(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).collect()
    whole = np.array([*ids, 2], dtype="<u4")
    assert sum(r.length for r in rows) == len(whole)
    assert all(r.ids_crc32 == zlib.crc32(whole[r.start:r.start + r.length].tobytes()) for r in rows)


def test_packing_plan_is_near_the_lower_bound():
    lengths = np.random.default_rng(1).integers(1, 1025, 20_000)
    runs, sequences = packing.plan_packing(dict(Counter(lengths.tolist())), 1024)
    assert sequences <= 1.02 * lengths.sum() / 1024
    assert sum(run[2] for run in runs) == len(lengths)


def test_line_field_tells_clean_from_noisy_lines(spark, docs):
    rng = np.random.default_rng(0)
    clean = [" ".join(rng.choice(["river", "stone", "of", "the", "cold"], 40)) + "." for _ in range(60)]
    noisy = [text.replace(" ", "&&& ") for text in clean]
    field = line_quality.fit([t.encode() for t in clean[:40] + noisy[:40]], np.array([1.0] * 40 + [0.0] * 40))
    scores = field.scores([t.encode() for t in clean[40:] + noisy[40:]])
    assert (scores[:20] > 0.7).all() and (scores[20:] < 0.7).all()
    out = line_quality.score_documents(docs, field).collect()
    assert len(out) == len(TEXTS) and all(0 <= r.score <= 1 for r in out)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in out)


def test_bad_lines_far_down_a_text_shape_the_field():
    # made-up texts: the first 80 lines of all are alike, only later lines tell good from bad
    rng = np.random.default_rng(4)
    same = "\n".join(" ".join(rng.choice(["river", "stone", "cold"], 9)) for _ in range(80))
    good, bad = ["plain words as before"] * 60, ["&&& ### 12 $$$ 999"] * 60
    texts = [("\n".join([same, *tail])).encode() for tail in [good, bad] * 20]
    field = line_quality.fit(texts, np.array([1.0, 0.0] * 20))
    scores = field.scores([texts[0], texts[1]])
    assert scores[0] > 0.7 > 0.3 > scores[1]


def test_line_counts_do_not_depend_on_slices(monkeypatch):
    rng = np.random.default_rng(2)
    text = "".join(rng.choice(["a", "a ", "bb bb ", "\n", " ", "x\n\n", "\u00e9 "], 3000)).encode()
    whole = line_quality.line_counts(text)
    monkeypatch.setattr("aerolag.llm.words.SLICE_BYTES", 37)
    assert np.array_equal(line_quality.line_counts(text), whole)
    assert len(whole) == text.count(b"\n") + 1 and whole[:, -1].sum() + len(whole) - 1 == len(text)


def test_fitting_on_labels_takes_whole_texts_within_its_bound(spark, docs, no_docs, monkeypatch):
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"), F.lit(1).alias("label"))
    taken = []
    monkeypatch.setattr(line_quality, "fit", lambda texts, labels: taken.append(texts))
    line_quality.fit_on_labels(docs.union(docs.limit(3)), labels)
    monkeypatch.setattr(line_quality, "TRAINING_BYTES", 5000)
    line_quality.fit_on_labels(docs, labels)
    used = sorted((t or "").encode() for k, t in enumerate(TEXTS) if zlib.crc32(str(k).encode()) % 4 != 2)
    assert sorted(taken[0]) == used
    assert set(taken[1]) < set(used) and sum(map(len, taken[1])) <= 5000
    monkeypatch.undo()
    assert 0 < line_quality.fit_on_labels(no_docs, labels).scores([b"x"])[0] < 1
    assert line_quality.score_documents(no_docs, line_quality.fit([], np.array([]))).count() == 0
