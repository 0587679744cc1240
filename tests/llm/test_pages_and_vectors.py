"""Web pages, page archives and embeddings on small made-up rows."""

import base64
import hashlib

import numpy as np

from telemetra.llm import embedding_links, page_text, warc


def test_main_text_of_pages(spark):
    menu = "<div>Home</div><div>About us</div>"
    rows = [
        (1, "http://a.org/x/1", f"<html><body>{menu}<p>First &amp; only\n text</p></body></html>"),
        (2, "http://a.org/x/2", f"<html><body>{menu}<p>Second text</p></body></html>"),
        (3, "http://b.org/", "<nav>menu</nav><article><h1>Title</h1><p>Bo<b>dy</b></p><script>x</script></article><footer>f</footer>"),
        (4, None, None),
    ]
    got = {r["page_id"]: r["text"] for r in page_text.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string").coalesce(1)).collect()}
    assert got[3] == "Title\nBody" and got[4] == ""
    assert got[1].endswith("First & only text") and got[2].endswith("Second text")


def texts_of(spark, pages):
    rows = [(i, url, html) for i, (url, html) in enumerate(pages)]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string").coalesce(1)).collect()
    return [r["text"] for r in sorted(found, key=lambda r: r["page_id"])]


def test_body_beside_an_article_is_kept(spark):
    page = "<div>Home</div><div><p>The long story number {0} of the day</p><p>and how it ended, part {0}</p></div><article>Read on</article>"
    story = "The long story number {0} of the day\nand how it ended, part {0}"
    assert texts_of(spark, [(f"http://a.org/{i}", page.format(i)) for i in (1, 2)]) == [story.format(1), story.format(2)]
    quoting = "<div>Home</div><article><p>A passage that both of them quote</p><p>Comment {}</p></article>"
    assert texts_of(spark, [(f"http://a.org/{i}", quoting.format(i)) for i in (1, 2)]) == [f"A passage that both of them quote\nComment {i}" for i in (1, 2)]


def test_copies_are_compared_with_other_pages(spark):
    page = "<div>Home</div><p>All of the text that {} has</p><p>and its second line, {}</p>"
    copies = [(f"http://a.org/b{i:03}", page.format("one", "one")) for i in range(100)]
    got = texts_of(spark, [("http://a.org/a", page.format("another", "another")), *copies, copies[0]])
    assert got == [f"All of the text that {x} has\nand its second line, {x}" for x in ["another"] + ["one"] * 101]
    assert texts_of(spark, copies[:3]) == ["Home\nAll of the text that one has\nand its second line, one"] * 3


def test_elements_around_the_article_are_kept(spark):
    article = "<article><p>The text</p><div class='sidebar'>More</div></article>"
    for start, end in [("<div class='content has-sidebar'>", "</div>"), ("<div class='no-sidebar'>", "</div>"), ("<form id='search'>", "</form>"), ("<main><div class='widget'>", "</div></main>"), ("<span class='share'>", "</span>")]:
        assert texts_of(spark, [("http://a.org/", f"<nav>Home</nav>{start}{article}{end}<div class='wide sidebar'>Links</div>")]) == ["The text"]
    comments = "<div><p>A story longer than what is said of it</p></div><div class='comments'><article>Well said</article></div>"
    assert texts_of(spark, [("http://a.org/", comments)]) == ["A story longer than what is said of it"]


def test_archives_return_every_page(spark, tmp_path):
    pages = ["<p>same</p>", None, "<p>same</p>", "", "<p>é\r\n\r\nx</p>", "long " * 3000]
    frame = spark.createDataFrame([(i, f"http://a.org/{i} b", p) for i, p in enumerate(pages)], "page_id bigint, url string, html string")
    manifest = warc.write_archives(frame, str(tmp_path / "warc"), frame_bytes=500)
    got = {r["page_id"]: r for r in warc.read_archives(manifest, str(tmp_path / "warc")).collect()}
    for i, page in enumerate(pages):
        payload, first = (page or "").encode(), [p or "" for p in pages].index(page or "")
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert got[i]["refers_to"] == (None if first == i else first)
        assert got[i]["payload"] == (payload if first == i else None)
    one = warc.read_archives(manifest.where("page_id = 4"), str(tmp_path / "warc")).collect()
    assert [r["page_id"] for r in one] == [4]
    for archive in (tmp_path / "warc").glob("*.zst"):
        with archive.open("rb") as source:
            assert len(warc.read_seek_table(source, archive.stat().st_size)) >= 1


def test_linked_embeddings_against_all_pairs(spark):
    chance = np.random.default_rng(0)
    centres = chance.normal(size=(60, 16))
    vectors = [centres[i % 60] + chance.normal(scale=0.12, size=16) for i in range(600)]
    rows = [(i, v.astype(np.float32).tolist(), i % 2) for i, v in enumerate(vectors)]
    rows += [(1000, rows[5][1], 1), (1001, rows[5][1], 0), (1002, rows[5][1], None)]
    rows += [(1003, None, 1), (1004, [0.0] * 16, 1), (1005, [float("nan")] * 16, 1), (1006, [None] * 16, 1), (1007, [1.0], 1), (1008, [], 1)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    got = {r["vec_id"]: r for r in embedding_links.link_embeddings(frame).collect()}
    assert len(got) == len(rows)
    unit = np.array([v for _, v, _ in rows[:602]], float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    label = np.array([x for _, _, x in rows[:602]])
    links = ((unit @ unit.T >= 0.93) & (label[:, None] == label[None])).sum(axis=1) - 1
    found = np.array([got[r[0]]["n_links"] for r in rows[:602]])
    assert (found <= links).all() and found.sum() >= 0.95 * links.sum() > 0
    assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i and got[i]["kept"] for i in range(1002, 1009))
    assert got[1000]["component_id"] == got[5]["component_id"]
    assert embedding_links.link_embeddings(frame.where("false")).isEmpty()
