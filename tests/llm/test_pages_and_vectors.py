"""Page texts and vector search over small made-up tables."""

import numpy as np

from llm import nearest_vectors, page_text


def test_main_text():
    page = """<html><head><title>T</title></head><body><header>Site</header><nav><ul><li>Menu</ul></nav>
      <div class="ad">Buy</div><article><h1>Head &amp; line</h1><p><b>One<br>two<p>Three <a href="x">four</a>
      <script>var a = "</p>";</script><div id="comments">Nice!</div><ul><li>a<li>b</ul></article><footer>End</footer>"""
    assert page_text.main_text(page) == "Head & line\nOne two\nThree four\na\nb"
    assert page_text.main_text("") == "" and page_text.main_text("a < b & c") == "a < b & c"
    assert page_text.main_text("<p>unclosed <b") == "unclosed <b"


def test_wrappers_of_the_main_text_stay():
    article = "<article><div class='entry-header'><h1>Head</h1></div><div class='elementor-widget'>Text</div></article>"
    teasers = "<aside><article>Another page, with a long introduction</article></aside>"
    comments = "<div id='comments' class='comments-area'><article>I like it</article></div>"
    for around in ("div class='content no-sidebar'", "div class='site-content has-sidebar'", "form", "div class='widget'", "div class='sidebar'"):
        page = f"<body><nav>Menu</nav><{around}>{article}{comments}</{around.split()[0]}>{teasers}</body>"
        assert page_text.main_text(page) == "Head\nText", around
    text = "<div><p>A page without an article.</p><p>It has two paragraphs.</p></div>"
    assert page_text.main_text(f"<form><div id='menu'>Menu</div>{text}<select><option>a</select></form>") == "A page without an article.\nIt has two paragraphs."
    assert page_text.main_text(f"{text}{teasers}<form>Your name</form>") == "A page without an article.\nIt has two paragraphs."


def test_broken_pages_are_read_whole():
    assert page_text.main_text("One <a title=Don't>two</a> three</p><p>it's four") == "One two three\nit's four"
    assert page_text.main_text("One <a title='a > b' href=\"x>y\">two</a> <b title='my class=ad'>three</b>") == "One two three"
    assert page_text.main_text("<div>" * 20000 + "deep" + "</div>" * 20000) == "deep"
    assert page_text.main_text("<p>a" + "<font>b" * 5000 + "<p>c" * 5000) == "a" + "b" * 5000 + "\nc" * 5000
    assert page_text.main_text("x" + " <a" * 100_000) == "x" + " <a" * 100_000
    assert page_text.main_text('<i>y</i> ' + '<a x=">" ' * 20_000).startswith('y <a x=">" <a')


def test_every_copy_of_a_template_goes(spark):
    share = "<div><p>Tell your friends</p></div>"
    rows = [(i, "http://a.example/", f"{share}<p>Own text {i}</p>{share}", "s", "t") for i in range(10)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, _site string, templates string")
    found = page_text.extract_text(pages)
    assert found.columns == ["page_id", "url", "_site", "templates", "text", "n_chars"]
    assert {(r["page_id"], r["text"], r["_site"], r["templates"]) for r in found.collect()} == {(i, f"Own text {i}", "s", "t") for i in range(10)}


def test_templates_of_a_host_go(spark):
    rows = [(i, "http://A.example/x", f"<div><div>Same on all pages</div><p>Own text {i}</p></div>", "x") for i in range(12)]
    rows += [(20, "http://b.example/", "<div>Same on all pages</div>", "x"), (21, None, None, "x"), (22, "", "", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    found = page_text.extract_text(pages)
    texts = {r["page_id"]: (r["text"], r["n_chars"], r["host"]) for r in found.collect()}
    assert texts == {i: (f"Own text {i}", len(f"Own text {i}"), "x") for i in range(12)} | {
        20: ("Same on all pages", 17, "x"), 21: ("", 0, "x"), 22: ("", 0, None)
    }
    assert page_text.extract_text(pages.limit(0)).count() == 0


def test_nearest_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "GROUP", 10)
    monkeypatch.setattr(nearest_vectors, "BLOCK", 20)
    monkeypatch.setattr(nearest_vectors, "CELL", 10)
    rnd = np.random.default_rng(0)
    centres = rnd.normal(size=(4, 6))
    x = np.round(centres[rnd.integers(4, size=300)] + rnd.normal(0, 0.1, (300, 6)), 2)
    x[50:90] = x[50]  # a large group of equal vectors, hence ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(1000, None), (1001, [None] * 6), (1002, [float("nan")] * 6), (1003, [float("inf")] * 6), (1004, [1.0]), (1005, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    vectors = nearest_vectors.whole_vectors(table)
    found = nearest_vectors.nearest(vectors, vectors.where("id % 5 = 0")).collect()
    whole, expected = np.floor(256 * x), set()
    for i in range(0, 300, 5):
        score = whole @ whole[i]
        best = [j for j in np.lexsort((np.arange(300), -score)) if j != i][:5]
        expected |= {(i, k + 1, int(j), int(score[j])) for k, j in enumerate(best)}
    assert {(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in found} == expected
    # Queries meet less than half of all vectors, as these lie in four directions.
    keys = ["cell", "part", "block"]
    asked, sent = (rows.groupBy(*keys).count() for rows in nearest_vectors.meeting_rows(vectors, vectors.where("id % 5 = 0")))
    met = asked.join(sent.withColumnRenamed("count", "n"), keys).selectExpr("sum(count * n)").first()[0]
    assert met < 0.5 * 60 * 300
    # Repeats of a query's own row don't count as its neighbours.
    again = vectors.unionByName(vectors.where("id = 5")).unionByName(vectors.where("id = 5"))
    one = nearest_vectors.nearest(again, vectors.where("id = 5"), k=2).collect()
    assert {tuple(r) for r in one} == {e for e in expected if e[0] == 5 and e[1] <= 2}
    few = vectors.where("id < 3")
    assert nearest_vectors.nearest(few, few).count() == 6
    assert nearest_vectors.nearest(few.limit(0), few.limit(0)).count() == 0
