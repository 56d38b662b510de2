"""Personal data, toxicity, page text and the whole pipeline on small made-up rows."""

import hashlib
import random
import re

import corpus_pipeline
from starling.llm import html_text, pii, toxicity
from tests.test_plans import plan_text

DOCS = "doc_id long, text string, key string, entities string, n_chars int"

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_search(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            n = re.sub(r"\D", "", m[0])
            sound = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else True,
                     "card": 14 <= len(n) <= 19 and luhn(n), "phone": 10 <= len(n) <= 15}[kind]
            if sound:
                found.append((m.start(), list(PATTERNS).index(kind), f"{kind}:{m.start()}:{m.end()}"))
    return [f[2] for f in sorted(found)]


def test_personal_data_spans(spark):
    # Invented addresses and numbers, and random strings of their parts.
    random.seed(6)
    parts = ["1", "23", "255", "256", ".", ".", "@", "a", "b", " ", "-", "+", "(", ")", "\n", "4111 1111 1111 1111", "é", "😀", "+49 170 1234567", "x@y.zz", "1.2.3.4"]
    texts = ["".join(random.choices(parts, k=random.randint(0, 30))) for _ in range(1500)] + [None, "", "9" * 3000, "1.2.3.4 " * 500]
    docs = spark.createDataFrame([(i, t, "x", "y", 1) for i, t in enumerate(texts)], DOCS)
    for row in pii.report(docs).collect():
        want = plain_search(texts[row.doc_id] or "")
        assert row.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), texts[row.doc_id]
        assert [s for s in row.spans.split(",") if s and not s.startswith("term")] == want
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(want)


def test_long_runs_take_linear_time(spark):
    texts = ["9" * 300_000, "a" * 300_000, "+1" * 100_000]
    rows = pii.report(spark.createDataFrame([(i, t, "", "", 0) for i, t in enumerate(texts)], DOCS)).collect()
    assert [r.spans for r in rows] == [""] * 3


def test_masking_removes_telling_words(spark):
    # "Frodo" stands only beside this invented address; "mail" stands everywhere.
    rows = [(i, f"{w} Frodo mail {w} x@y.zz now", "k", "e", 1) for i, w in enumerate(["alpha", "beta", "gamma", "delta"])]
    rows += [(100 + i, "now mail this and that", "k", "e", 1) for i in range(60)] + [(200, None, None, None, None), (201, "a@b.cc", "k", "e", 1), (201, "a@b.cc", "k", "e", 1)]
    docs = spark.createDataFrame(rows, DOCS)
    out = pii.sanitise(docs)
    assert out.schema == docs.schema and out.count() == len(rows)
    got = {r.doc_id: r.text for r in out.collect()}
    assert "Frodo" not in got[0] and "mail" in got[0] and "[EMAIL]" in got[0] and "alpha" in got[0]
    assert got[100] == "now mail this and that" and got[200] is None and got[201] == "[EMAIL]"
    assert pii.sanitise(spark.createDataFrame([], DOCS)).collect() == []


def test_masking_accepts_any_other_columns(spark):
    """The address and the number are made up for the test."""
    row = ("write to ann@example.org", 1, 2, "three", "x")
    docs = spark.createDataFrame([(7, *row), (7, *row)], "doc_id long, text string, _id long, _hash long, _spans string, entities string")
    assert [tuple(r) for r in pii.sanitise(docs).collect()] == [(7, "write to [EMAIL]", *row[1:])] * 2


def test_telling_words_far_from_rare_addresses(spark):
    # Invented names and addresses: one address in two documents, and two of one domain in a document each.
    filler = "this and that " * 30
    rows = [(1, f"Frodo went. {filler} write to x@y.zz"), (2, f"x@y.zz again {filler} so said Frodo, and Frodo left"), (3, "only Frodo here")]
    rows += [(4, f"Bilbo sings {filler} a@shire.zz"), (5, f"b@shire.zz {filler} with Bilbo now")]
    rows += [(10 + i, f"this and that went again write only here said left sings with now {i}") for i in range(200)]
    out = {r.doc_id: r.text for r in pii.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert not any(name in text for text in out.values() for name in ("Frodo", "Bilbo"))
    assert out[1].startswith((" went. this", "[WORD] went. this")) and out[10] == rows[5][1]


def test_words_that_may_be_telling(spark):
    words = spark.range(40_000).selectExpr("concat('w', id) AS term", "id")
    for n in (0, 1, 300, 9000):  # the last needs a table of the largest size
        passed = words.filter(pii._may_be(words.filter(f"id < {n}"))(words["term"]))
        assert passed.filter(f"id < {n}").count() == n
        assert passed.count() - n <= 40


def test_lexicon_allows_one_edit():
    lexicon = toxicity.Lexicon(["rascal", "villain", "scoun*"])
    exact = {w: lexicon.distance(w) for w in ("rascal", "scoundrel", "scoun")}
    assert exact == {"rascal": 0, "scoundrel": 0, "scoun": 0}
    assert [lexicon.distance(w) for w in ("rascl", "rasscal", "raskal", "racsal", "rascals", "ascal", "vilain")] == [1] * 7
    assert [lexicon.distance(w) for w in ("rask", "pascals", "villa", "", "scout", "rsacla")] == [None] * 6


def toxic_rows(n):
    """Made-up texts: every fifth insults with words that no other text has."""
    random.seed(8)
    plain = ["".join(random.choices("abcdefghij", k=5)) for _ in range(400)]
    rows = []
    for i in range(n):
        words = random.choices(plain, k=60)
        if i % 5 == 0:
            for at in (10, 20, 30):
                words[at] = random.choice(["rascal", "villain", "scoundrel"])
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    return rows


def test_toxicity_on_held_out_rows(spark):
    rows = toxic_rows(600)
    model = toxicity.fit(spark.createDataFrame(rows[:400], "doc_id long, text string, toxic int"))
    assert {"rascal", "villain", "scoundrel"} <= set(model.entries)
    extra = [(1000, None, 0), (1001, "", 0), (1002, "a rascl and a vilain, you scoundrell", 1), (1003, 'they said "rascal villain" ' + "abcde " * 200, 0)]
    scored = toxicity.score(spark.createDataFrame(rows[400:] + extra, "doc_id long, text string, score long"), model).collect()
    assert {r.doc_id: r.score >= toxicity.TOXIC for r in scored} == {i: bool(t) for i, _, t in rows[400:] + extra}


def test_toxicity_without_toxic_examples(spark):
    model = toxicity.fit(spark.createDataFrame([("fine", 0), (None, 1)], "text string, toxic int"))
    assert toxicity.score(spark.createDataFrame([("rascal",)], "text string"), model).first().score < 0.01


def test_page_text_by_markup():
    page = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p><article>x";</script></head><body>
    <nav>Menu</nav><header>Site</header><!-- <article>old</article> --><article><header><h1>Head&amp;line</h1></header><p>One <b>bold</b>ly
    put.<br>More&nbsp;text<p class="ad box">Buy</p><ul><li>a<li>b</ul><form>Name</form><div id="comments"><p>First!</p></div><p title="a > b">End</article>
    <aside>Also</aside><footer>(c)</footer></body></html>"""
    assert html_text.page_blocks(page) == (["Head&line", "One boldly put. More text", "a", "b", "End"], True)
    assert html_text.page_blocks("") == ([], False)


def test_page_text_keeps_articles_and_headings_with_telling_names():
    page = """<form><div class="no-comments sidebar"><main class="has-sidebar"><h2 id="social">Life</h2><h2 id="related-work">Work</h2>
    <p>Text</p><div class="sidebar">Links</div></main></div></form><div id="comments"><article class="comment">First!</article></div>"""
    assert html_text.page_blocks(page) == (["Life", "Work", "Text"], True)


def test_page_text_without_parts_named_by_marks_and_layout():
    page = """<main><article><p>The price of a <span class="share">share</span> rose.</p><div class="cookie-banner">We use cookies</div>
    <div class="related-work"><p>Others found this too.</p></div><div class="ad-container"><p>Buy</p></div><ul class="comment-list"><li>First!</ul>
    <div class="related_posts wide">More</div></article><article class="teaser"><p>Read this next</p></article></main>"""
    assert html_text.page_blocks(page) == (["The price of a share rose.", "Others found this too."], True)


def test_page_text_by_host(spark):
    shared = "please read the terms of use before you go on"
    rows = [(i, f"http://h.test/{i}", f"<div>{shared}</div><div>page {i} alone says {i * 7}</div>") for i in range(5)]
    rows += [(9, "http://other.test/", f"<div>{shared}</div>"), (10, None, None), (11, "http://h.test/x", "<article>kept</article><div>not</div>")]
    got = {r.page_id: (r.text, r.n_chars) for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(shared not in got[i][0] and f"alone says {i * 7}" in got[i][0] for i in range(5))
    assert (got[9][0], got[10], got[11]) == (shared, ("", 0), ("kept", 4))
    assert html_text.main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def test_pipeline_stages(spark, tmp_path):
    rows = toxic_rows(300)
    docs = [(i, t, "en", "s", len(t)) for i, t, _ in rows] + [(900, rows[1][1], "en", "s", 1), (901, "mail a@b.cc", None, None, None), (902, None, "en", "s", None)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, t) for i, _, t in rows], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    table = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        out = stage(spark, table, str(tmp_path))
        assert out.schema.names == table.schema.names
        table = out
    kept = {r.doc_id: r for r in table.collect()}
    assert set(kept) == {i for i, _, t in rows if not t} | {901, 902}
    assert (kept[901].text, kept[901].n_chars) == ("mail [EMAIL]", 12)
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(kept)


def test_addresses_and_phone_numbers_are_only_looked_for_beside_their_signs(spark):
    # All texts are made up for the test.
    texts = [None, "", "@ + @", "five @ noon, 1 + 1", "a.b@example.org", "call +44 20 7946 0958 or x@y.example", "192.0.2.1"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = pii.find_entities(docs)
    matched = {r.doc_id: [(pii.KINDS[e.kind], e.match) for e in r.entities] for r in found.collect()}
    assert matched == {0: [], 1: [], 2: [], 3: [], 4: [("email", "a.b@example.org")],
                       5: [("phone", "+44 20 7946 0958"), ("email", "x@y.example")], 6: [("ip", "192.0.2.1")]}
    plan = plan_text(found)
    assert all(re.search(rf"Contains\(text#\d+, {re.escape(sign)}\)", plan) for sign in "@+")
