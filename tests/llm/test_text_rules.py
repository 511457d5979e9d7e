"""Page text, quality rules and personal data on small rows made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from museflow.llm import html_text, personal_data, quality_rules

PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav>
<div class="cookie-notice">We use cookies, many of them.</div>
<article><h1>A&amp;B  title</h1><p>First <b>bold</b>&nbsp;words,
and more.<p>Second one, with a comma.<ul><li>item</ul><aside>Also read</aside></article>
<div id=comments><p>Nice article, thanks. Really, thanks.</p></div><footer>&copy; someone</footer></body></html>"""


@pytest.mark.parametrize("html, text", [
    (PAGE, "A&B title\nFirst bold words, and more.\nSecond one, with a comma.\nitem"),
    ("<div><p>No article here, only text.</p><p>Two of them, yes.</p></div>", "No article here, only text.\nTwo of them, yes."),
    (None, ""), ("", ""), ("<script>if (a < b) {}</script>", ""), ("plain &lt;text&gt;", "plain <text>"),
])
def test_main_text(html, text):
    assert html_text.main_text(html) == text


SENTENCE = "The first thing to know, as always, is that it works, rain or shine."


@pytest.mark.parametrize("html", [
    "<article class='post tag-cookies'><p>{}</p></article>",
    "<article class='post has-comments'><p>{}</p></article>",
    "<main id=search><p>{}</p></main>",
    "<div class='content no-sidebar'><p>{}</p></div>",
    "<div class='widget text'><article><p>{}</p></article></div><div id=comments><p>Nice, thanks.</p></div>",
    "<div class='widget a'><p>{}</p></div><div class=share><p>Share it, now.</p></div>",
])
def test_names_do_not_remove_the_article(html):
    assert html_text.main_text(html.format(SENTENCE)) == SENTENCE


def test_comments_in_article_elements_are_left_out():
    comments = "<div id=comments><article class=comment><p>Nice, thanks.</p></article></div>"
    assert html_text.main_text(f"<main><article><p>{SENTENCE}</p></article>{comments}</main>") == SENTENCE


@pytest.mark.parametrize("page", [
    "<article><p>{0}</p></article><section id=comments>{1}</section>",
    "<article><p>{0}</p><section id=comments>{1}</section></article>",
    "<main><article><p>{0}</p></article><div class=cookie-notice>{1}</div></main>",
    "<div class=post><p>{0}</p></div><div class=comments>{1}</div>",
    "<form id=page><article><p>{0}</p></article><div class=comments>{1}</div></form>",
])
def test_comments_and_notices_longer_than_the_article_are_left_out(page):
    comments = "".join(f"<p>Comment {k}: I read this twice, and I still agree. Thanks, all.</p>" for k in range(6))
    assert html_text.main_text(page.format(SENTENCE, comments)) == SENTENCE


def test_forms_are_left_out_unless_they_are_the_page():
    form = "<form><p>Leave your name, please.</p></form>"
    assert html_text.main_text(f"<div class=post><p>{SENTENCE}</p><p>{SENTENCE}</p>{form}</div>") == f"{SENTENCE}\n{SENTENCE}"
    assert html_text.main_text(f"<form id=page><div><h1>Title</h1><p>{SENTENCE}</p></div></form>") == f"Title\n{SENTENCE}"


@pytest.mark.parametrize("html, lines", [
    ("<div class=post><h1>Title</h1><div class=entry><p>{0}</p><p>{0}</p></div></div>", ["Title", SENTENCE, SENTENCE]),
    ("<div class=post><header><h2>Title</h2></header><div class=entry><p>{0}</p></div></div>", ["Title", SENTENCE]),
    ("<div class=all><div class=s1><p>{0} {0}</p><p>{0} {0}</p></div><div class=s2><h2>More</h2><p>Short, but here.</p></div></div>",
     [f"{SENTENCE} {SENTENCE}"] * 2 + ["More", "Short, but here."]),
])
def test_headlines_and_sections_stay_without_an_article_element(html, lines):
    page = "<div class=top><a>Home</a></div>" + html.format(SENTENCE) + "<div class=comments><p>Nice, thanks.</p></div><div>Imprint</div>"
    assert html_text.main_text(page).split("\n") == lines


def test_pages_keep_their_rows(spark):
    rows = spark.createDataFrame([(1, "u", PAGE), (1, "u", PAGE), (None, None, None)], "page_id long, url string, html string")
    assert [r["n_chars"] for r in html_text.extract_pages(rows).collect()] == [len(html_text.main_text(PAGE))] * 2 + [0]


def test_repeated_words_include_the_first():
    assert quality_rules.repeated_words("a b c x a b c".split()) == 6
    assert quality_rules.repeated_words("a a a a".split()) == 4
    assert quality_rules.repeated_words("a b c d".split()) == 0
    assert quality_rules.statistics_of("a#b  cd\n\ncd\ncd")[:4] == (4, 9, 1, 1)


def test_learned_rules_hold_on_other_documents(spark, no_docs):
    rng = random.Random(4)

    def text(good):
        words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(60, 90))]
        return " ".join(w if good else w + rng.choice("#$&") for w in words)

    rows = [(i, text(i % 4 > 0), "extra") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)] + [(None, 1), (5, None)], "doc_id long, quality int")
    rules = quality_rules.fit_rules(docs, labels)
    judged = quality_rules.judge_documents(docs, rules).select("doc.*", "quality.kept").where("doc_id >= 200").collect()
    assert np.mean([r["kept"] == (r["doc_id"] % 4 > 0) for r in judged]) >= 0.98
    assert quality_rules.fit_rules(docs, labels.limit(0)) == []
    assert quality_rules.judge_documents(no_docs, rules).count() == 0


def luhn(digits):
    total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(digits))))
    return total % 10 == 0


def matches(text):
    """The patterns as they are defined, without shortcuts."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    yield from ((1, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text))
    yield from ((2, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                if all(int(p) <= 255 for p in m[0].split(".")))
    yield from ((3, *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 16 <= len(digits(m)) <= 19 and luhn(digits(m)))
    yield from ((4, *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15)


def test_patterns_equal_their_definition():
    rng = random.Random(6)
    for _ in range(5000):
        text = "".join(rng.choice("0123411@.+- ()ab\n") for _ in range(60))
        assert personal_data.pattern_spans(text) == list(matches(text))


def test_distant_repeats_are_found_and_masked(spark):
    # Made-up numbers and addresses.
    phone = lambda i: f"+1 ({100 + i % 800}) 555-{1000 + i}"
    rows = [(i, f"Call {phone(i)} or write to u{i}@mail.example.com, room {i} of 12") for i in range(200)]
    text = f"one two 10.0.0.1 three {phone(3)} four " + "word " * 50 + "again (103) 555-1003 and nothing else in room 7"
    docs = spark.createDataFrame([*rows, (500, text), (501, None), (None, "")], "doc_id long, text string")
    field = personal_data.learn_field(docs)
    found = docs.select("doc_id", personal_data.personal_spans(F.col("text"), field).alias("s"),
                        personal_data.masked_text(F.col("text"), field).alias("m")).collect()
    by_id = {r["doc_id"]: r for r in found}
    patterns = [(s["kind"], s["start"], s["end"]) for s in by_id[500]["s"] if s["by_pattern"]]
    assert patterns == [(personal_data.KINDS[k - 1], a, b) for k, a, b in matches(text)]
    assert "555-1003" not in by_id[500]["m"] and by_id[500]["m"].endswith("and nothing else in room 7")
    assert by_id[501]["m"] is None and by_id[501]["s"] == [] and by_id[None]["m"] == ""


def test_repeats_of_a_match_are_found_through_skip_potentials_only():
    # Made-up numbers.
    counts = Counter()
    for i in range(300):
        counts.update(personal_data.training_counts(f"Call +1555{1230000 + i} in {1900 + i % 90}, item {7000000 + i} of {i}"))
    field = personal_data.fit_field(counts)
    near = "+15551230000. Later 15551230000 and (15551230000), 15551230000. Not 7000001 or 2024."
    far = "+15551230000 " + ("word " * 1000 + "15551230000 ") * 50
    added = lambda text: [text[a:b] for _, a, b, by_pattern in personal_data.spans_of(text, field) if not by_pattern]
    assert added(near) == ["15551230000"] * 3
    assert added(far) == ["15551230000"] * 50
    assert added("Tel 555-123-0000, from abroad +1 5551230000") == ["555-123-0000"]
    field.skip[:] = 0
    assert added(near) == added(far) == []
