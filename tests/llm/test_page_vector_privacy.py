"""Main text, archives, vector search and personal data."""

from __future__ import annotations

import base64
import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from castlake.llm import archives, privacy, vectors
from castlake.llm.main_text import main_text


def test_article_without_page_furniture():
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><header>Site</header>
    <nav><a href=/>Home</a></nav><div class="cookie notice">We use cookies</div>
    <article><h1>News &amp; more</h1><p><b>First   part<br>goes on.<p>Second &lt;part&gt;.</p></article>
    <div id="comments"><p>I like this very long comment a lot, really a lot.</p></div><footer>&copy; 2020</footer>"""
    assert main_text(page) == "News & more\n\nFirst part goes on.\n\nSecond <part>."


def test_densest_part_without_an_article_element():
    page = "<body><ul><li><a href=a>One</a><li><a href=b>Two</a></ul><div><h2>Head</h2><p>Long text of many words here.<p>More text of many words.</div>"
    assert main_text(page) == "Head\n\nLong text of many words here.\n\nMore text of many words."
    assert [main_text(x) for x in (None, "", "plain", "<p></p>")] == ["", "", "plain", ""]


def test_wrappers_named_like_furniture_keep_the_article():
    text = "<p>Long text of many words here.<p>More text of many words."
    other = "<div class=sidebar><p>Other things</div><div id=comments><p>" + "A long comment. " * 9 + "</div>"
    for start, end in (("<div class='content-sidebar-wrap'>", "</div>"), ("<div class=no-sidebar>", "</div>"), ("<form>", "</form>")):
        assert main_text(f"<body>{start}<div>{text}</div>{end}") == "Long text of many words here.\n\nMore text of many words."
        assert main_text(f"<body>{start}<article>{text}</article>{other}{end}") == "Long text of many words here.\n\nMore text of many words."
    assert main_text(f"<body><div>{text}</div><form><p>Your name</form>") == "Long text of many words here.\n\nMore text of many words."


def test_menus_comments_and_sections_named_like_furniture():
    text = "<p>Long text of many words here.<p>More text of many words."
    plain = "Long text of many words here.\n\nMore text of many words."
    links = "<ul>" + "".join(f"<li><a href=/{i}>Page {i} of the site</a>" for i in range(8)) + "</ul>"
    assert main_text(f"<body>{links}<h1>Head</h1><div>{text}</div>{links}") == f"Head\n\n{plain}"
    assert main_text(f"<body><h1>Head</h1>{links}{text}") == f"Head\n\n{plain}"
    comments = "".join(f"<{tag} class=comment><p>A comment that is much longer than the post itself, number {i}.</p></{tag}>"
                       for i, tag in enumerate(("div", "article") * 8))
    for post in (f"<div>{text}</div>", f"<article>{text}</article>"):
        assert main_text(f"<body>{post}<div id=comments>{comments}</div>") == plain
    named = f"<article>{text}<section class=related-work><p>Others wrote on this.</section><div id=search-results><p>Nine were found.</div>"
    rest = f"<div class=related>{links}</div><div class=ad>Buy this.</div><div class=comments>{comments}</div></article>"
    assert main_text(f"<body>{named}{rest}") == f"{plain}\n\nOthers wrote on this.\n\nNine were found."


def test_archive_round_trip(spark):
    rows = [(3, "http://a/ b", "same"), (1, "http://b", "same"), (2, None, None), (4, "http://c", ""), (5, "http://d", "é\r\n\r\nWARC/1.1")]
    got = {r.key: r for r in archives.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for key, _, html in rows:
        raw = (html or "").encode()
        assert (got[key].payload_bytes, got[key].digest) == (len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode())
    assert {k: (r.record_type, r.response_key) for k, r in got.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("revisit", 2), 5: ("response", None)}


def test_archive_of_large_pages_has_many_files(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(archives, "FILE_BYTES", 50_000)
    pages = spark.range(0, 40, 1, 1).selectExpr("id", "'http://a' as url", "repeat(string(id), 10000) as html")
    archives.convert_arcs(archives.arc_volumes(pages, "id", "url", "html"), f"{tmp_path}/warc")
    assert len(list(tmp_path.glob("warc/*.gz"))) >= 10
    assert archives.warc_records(spark, f"{tmp_path}/warc").count() == 40


def test_both_arc_versions():
    for version in (1, 2):
        volume = archives.arc_volume("v", [(7, "http://a b/c", b"hi\n"), (None, None, b"")], "20010203040506", version)
        entries = [(f[0], archives.http_parts(body)[1]) for _, f, body in archives.arc_entries(volume)][1:]
        assert entries == [("http://a b/c", b"hi\n"), ("about:blank", b"")]


def test_neighbours_match_exact_search(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((3000, 16)).astype(np.float32)
    x[:1500] /= np.linalg.norm(x[:1500], axis=1, keepdims=True)  # long vectors must not hide equal ones
    x[100:140] = x[99]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = vectors.nearest_vectors(table, table.where("vec_id % 50 = 0"), k=10).collect()
    found = {}
    for r in got:
        found.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    hits = 0
    for q in range(0, 3000, 50):
        scores = (x.astype(float) * x[q].astype(float)).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(3000), -scores)) if i != q][:10]
        hits += len(set(best) & set(found[q].values()))
    assert hits >= 0.9 * 600 and set(found) == set(range(0, 3000, 50))
    alike = table.where("vec_id < 1500")
    copies = vectors.nearest_vectors(alike, alike.where("vec_id = 100"), k=10).orderBy("rank").collect()
    assert [r.vec_id for r in copies] == [99, *range(101, 110)]


def test_recall_at_every_size_of_a_cell():
    for rows in (500, 2000, 4000, 8192):
        x = np.random.default_rng(rows).standard_normal((rows, 64))
        asked = np.arange(0, rows, rows // 50)
        hits = 0
        for (query, found, _), scores in zip(_by_query(x, asked), x[asked] @ x.T):
            scores[query] = -np.inf
            hits += len(set(found) & set(np.argsort(-scores)[:20]))
        assert hits >= 0.9 * 20 * len(asked), rows


def _by_query(x, asked):
    for query, found, scores in vectors.CollisionIndex(x).nearest(np.arange(len(x)), asked, x[asked], 20):
        yield query[0], found, scores


def test_patterns_match_plain_expressions(texts):
    # The addresses and numbers are made up for this test.
    values = ["a@b.com_x@y.z 1.2.3.4.5.6.7.8 +1 (706) 555-3138. 4111 1111 1111 1111", "é 😀 me@x.org, 256.1.1.1 001.2.3.004",
              "@@a@b..c x@y.c", "a" * 50_000 + "@b.c", "1 " * 20_000 + "x", None, "", "+12345678- 9.", "0000000000000"]
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, match):
        digits = re.sub("[^0-9]", "", match)
        total = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits)))
        return {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in match.split(".")),
                "card": 13 <= len(digits) <= 19 and total % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]

    got = {r.doc_id: [tuple(s) for s in r.base] for r in privacy.personal_spans(texts(values)).collect()}
    for i, v in enumerate(values):
        assert got[i] == [(k, m.start(), m.end()) for k, p in plain.items() for m in re.finditer(p, v or "") if valid(k, m[0])]


def test_words_that_give_an_entity_away(texts):
    # Invented people: "zanzibar" only ever stands next to one address, "hello" stands everywhere.
    secret = [f"hello word{i} zanzibar me@x.org then{i}" for i in range(5)]
    docs = texts(secret + [f"hello there number {i}" for i in range(60)])
    clean = {r.doc_id: r.text for r in privacy.sanitise(docs).collect()}
    assert "zanzibar" not in clean[0] and "me@x.org" not in clean[0] and "hello" in clean[0]
    assert clean[10] == "hello there number 5"


def test_telling_words_far_from_the_entity_go_everywhere(texts):
    # Invented people: "zanzibar" shares documents with one address, far from it, and stands in one more without it.
    filler = lambda i: " ".join(f"hello number {j}" for j in range(i, i + 40))
    docs = texts([f"zanzibar then{i} {filler(i)} so{i} me@x.org" for i in range(2)] + ["only zanzibar here"]
                 + [f"{filler(i)} there" for i in range(200)])
    clean = {r.doc_id: r.text for r in privacy.sanitise(docs).collect()}
    assert not any("zanzibar" in clean[i] for i in range(3))
    assert clean[0].endswith("so0 [EMAIL]") and "hello" in clean[0] and clean[10] == f"{filler(7)} there"


def test_copies_of_a_passage_are_no_evidence(texts):
    # The address is made up for this test.
    passage = " ".join(f"word{j}" for j in range(60)) + " me@x.org " + " ".join(f"more{j}" for j in range(60))
    spans = privacy.personal_spans(texts([f"{passage} end{i}" for i in range(4)] + ["hello there"] * 50)).collect()
    assert not any(r.terms for r in spans)
