"""Archives, page text, vector search and transcripts on small, odd rows."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
from pyspark.sql import functions as F

from aerolag.llm import page_text, transcripts, vector_search, warc


def test_archives_give_back_every_payload(spark):
    # made-up pages: repeated, empty, null, and one that holds the archives' own record boundary
    rows = [(1, "u", "\u00e9" * 50), (2, None, "\u00e9" * 50), (3, "x\r\ny", None), (5, "u", ""),
            (4, "u", "a\r\n\r\nWARC/1.1\r\nWARC-Type: x\r\n\r\nend\r\n"), (6, "u", "z" * 100 + "\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    for size in (32, 1 << 20):
        found = {r.page_id: r for r in warc.archive_round_trip(pages, size).collect()}
        for page_id, _, html in rows:
            data = (html or "").encode()
            assert (found[page_id].payload_bytes, found[page_id].payload_digest) == (
                len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert {k: r.refers_to for k, r in found.items()} == {1: 2, 2: None, 3: 5, 4: None, 5: None, 6: None}
    assert warc.archive_round_trip(pages.where("false")).count() == 0


def test_main_text_leaves_clutter_out_and_nothing_else(spark):
    page = """<html><head><title>x</title></head><body><header><p>Site</p></header><nav><a>Home</a></nav>
    <div class="post"><h1>A&amp;B</h1><p>One&nbsp; two<br>three <a href=x>link</a>.</p><div class="ad">buy now</div>
    <script>if (a < b) "</p>"</script><p>End.</p></div><div class="comments"><p>a reader says a lot here</p></div>"""
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p>")],
                                 "page_id bigint, url string, html string")
    texts = {r.page_id: r.text for r in page_text.extract_main_text(rows).collect()}
    assert texts == {1: "A&B\nOne two three link.\nEnd.", 2: "", 3: "", 4: ""}


def test_the_stretch_alone_leaves_out_clutter_with_unknown_names(spark):
    # a made-up page whose class names are in no labelled page
    page = """<body><div class="zk1"><ul><li><a>Home</a></li><li><a>Maps</a></li></ul></div><div class="zk2">Big sale on all garden tools today.</div>
    <article class="zk3"><h1>A well is found</h1><p>Workers found an old well under the market square.</p><p>It is dry.</p>
    <ul><li>Depth: nine metres</li><li>Age: unknown</li></ul><p>Digging goes on.</p></article>
    <div class="zk4"><p>Seven more stories you may like.</p><p>Save on heating.</p></div></body>"""
    text = ("A well is found\nWorkers found an old well under the market square.\nIt is dry.\n"
            "Depth: nine metres\nAge: unknown\nDigging goes on.")
    weights = page_text.Weights(page_text.learned_weights().tags, {})
    assert page_text.main_text(page, weights) == page_text.main_text(page) == text
    pages = spark.createDataFrame([(1, "u", page, "t", 9)], "page_id bigint, url string, html string, text string, n_chars int")
    assert [tuple(r) for r in page_text.extract_main_text(pages).collect()] == [(1, "u", text, len(text))]
    assert page_text.extract_main_text(pages.where("false")).collect() == []


def test_marked_text_of_labelled_pages_is_found():
    plain = page_text.Weights({}, {})
    for page in page_text.LABELLED_PAGES:
        marked = page[page.index(page_text.MARKS[0]):page.index(page_text.MARKS[1])]
        assert page_text.main_text(page) == page_text.stretch_text(marked, plain)


def test_best_stretch_equals_all_stretches():
    rng = np.random.default_rng(5)
    for _ in range(300):
        scores = rng.integers(-4, 4, rng.integers(0, 12)).astype(float).tolist()
        start, end = page_text.best_stretch(scores)
        assert sum(scores[start:end]) == max(sum(scores[a:b]) for a in range(len(scores) + 1) for b in range(a, len(scores) + 1))


def test_a_form_around_the_page_and_formulas_keep_their_text():
    # made-up pages
    page = "<body><form action='>'><div><p>One two three.</p><p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn></math> be.</p></div></form></body>"
    assert page_text.main_text(page) == "One two three.\nLet x=2 be."
    assert page_text.main_text("<body><p>One two three.</p><form><p>Your name</p></form></body>") == "One two three."


def test_vectors_of_three_components_are_searched(spark):
    data = np.random.default_rng(1).normal(size=(60, 3))
    vectors = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(data)], "vec_id bigint, embedding array<double>")
    found = vector_search.nearest(vectors, F.col("vec_id") == 0, 5).orderBy("rank").collect()
    scores = data @ data[0]
    assert len(found) == 5 and found[0].vec_id == int(np.argsort(-scores[1:])[0]) + 1


def test_vector_search_recalls_brute_force(spark):
    data = np.random.default_rng(3).normal(size=(1500, 24))
    data[7] = data[8]  # a tie
    rows = [(k, v.tolist()) for k, v in enumerate(data)] + [(9001, None), (9020, [0.0] * 24), (9040, [float("nan")] * 24)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = vector_search.nearest(vectors, F.col("vec_id") % 20 == 0).toPandas()
    hits = 0
    for query, part in found.groupby("query_id"):
        scores = data @ data[query]
        scores[query] = -np.inf
        hits += len(set(part["vec_id"]) & set(np.argsort(-scores)[:20]))
        assert sorted(part["rank"]) == list(range(1, 21))
    assert len(found) == 75 * 20 and hits / len(found) >= 0.9
    assert vector_search.nearest(vectors.where("false"), F.lit(True)).count() == 0
    assert vector_search.nearest(vectors.where("vec_id < 3"), F.col("vec_id") == 0).count() == 2


def test_roles_are_recovered_where_markers_are_missing(spark):
    # made-up chats
    lines = [(c, n, line, role, True, gap) for c in range(40) for n, (line, role, gap) in enumerate([
        ("User: how are you?", "user", False), ("Bot: fine, thanks.", "assistant", False),
        ("and the weather?", "user", True), ("Bot: it rains.", "assistant", False)], start=1)]
    model = transcripts.fit_speaker_model(spark.createDataFrame(
        lines, "conv_id int, line_no int, line string, role string, starts boolean, gap boolean"))
    chats = spark.createDataFrame([(1, "User: hello?\nBot: hi.\n\nwhat now?\nBot: <|tea|>"), (2, None), (3, " \n")],
                                  "conv_id int, transcript string")
    found = {r.conv_id: r for r in transcripts.parse_transcripts(chats, model).collect()}
    assert found[1].roles == ["user", "assistant"] * 2
    assert found[1].chat.endswith("<|im_start|>assistant\n< |tea|><|im_end|>")
    assert (found[2].n_turns, found[3].chat) == (0, "")


LINES = "conv_id int, line_no int, line string, role string, starts boolean, gap boolean"


def test_many_markers_a_rare_role_and_no_role_at_all(spark):
    # made-up chats with 700 different markers; one role occurs once
    lines = [(c, n, f"{name}{c}: text", role, True, False) for c in range(350)
             for n, (name, role) in enumerate([("User", "user"), ("Bot", "assistant")] * 2, start=1)]
    lines.append((0, 5, "Root: obey", "system", True, False))
    frame = spark.createDataFrame(lines, LINES)
    model = transcripts.fit_speaker_model(frame)
    assert ("system", True) in model.states
    assert [role for role, _ in model.turns("User7: a\nBot7: b\nUser349: c\nBot349: d")] == ["user", "assistant"] * 2
    nothing = transcripts.fit_speaker_model(frame.where("false"))
    assert nothing.turns("User: a\nBot: b") == [("unknown", "User: a\nBot: b")]
    none = spark.createDataFrame([], "conv_id int, transcript string")
    assert transcripts.parse_transcripts(none, nothing).count() == 0


def test_roles_are_recovered_in_a_marker_style_that_was_never_seen(spark):
    # made-up chats
    lines = [(c, n, f"{marker}: {text}" if marker else text, role, bool(marker), False) for c in range(40)
             for n, (marker, role, text) in enumerate([
                 (("User", "Q")[c % 2], "user", "how are you?"), (("Bot", "A")[c % 2], "assistant", "fine, thanks."),
                 ("", "assistant", "it is a sunny day."), (("User", "Q")[c % 2], "user", "is it warm?")], start=1)]
    model = transcripts.fit_speaker_model(spark.createDataFrame(lines, LINES))
    assert model.turns("Guest: who are you?\nHelper: a program.\nit runs here.\nGuest: is it fast?") == [
        ("user", "who are you?"), ("assistant", "a program.\nit runs here."), ("user", "is it fast?")]
