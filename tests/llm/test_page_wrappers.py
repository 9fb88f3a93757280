"""Main texts of made-up pages: what a host's pages share inside an article, and odd markup."""

from __future__ import annotations

import time

from tidemark.llm.page_wrappers import main_text, with_main_text

SCHEMA = "page_id long, url string, html string"
RECIPE = ("<html><body><div><ul><li>Home</li><li>All dishes</li></ul></div><div class=\"x\"><h1>{0} soup</h1><h2>Ingredients</h2><p>One {0}, cut.</p>"
          "<h2>Method</h2><p>See our <a>News</a> page about {0}, then cook the {0} for an hour.</p></div><div><p>All rights kept.</p></div></body></html>")


def texts(spark, rows):
    return {r.page_id: r.main_text for r in with_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_constant_text_inside_an_article_stays(spark):
    names = ["leek", "pea", "beet", "corn", "bean"]
    found = texts(spark, [(k, f"http://r.b/{k}", RECIPE.format(n)) for k, n in enumerate(names)])
    for k, n in enumerate(names):
        assert found[k] == f"{n} soup Ingredients One {n}, cut. Method See our News page about {n}, then cook the {n} for an hour."


def test_one_page_and_many_give_the_same_article(spark):
    page = "<body><nav>Menu</nav><article><h2>Summary</h2><p>{0} won.</p><h2>Sources</h2><p>The {0} office</p></article><footer>End</footer></body>"
    rows = [(k, "http://one.b/" if k == 0 else f"http://many.b/{k}", page.format(f"Team {max(k, 1)}")) for k in range(6)]
    found = texts(spark, rows)
    assert found[0] == found[1] == "Summary Team 1 won. Sources The Team 1 office"


def test_odd_markup_takes_linear_time(spark):
    """Unclosed quotes, elements that are never closed and tags that close nothing, about 1 MB of each."""
    begin = time.monotonic()
    for piece in ('<a href="x ', "<p class='a ", "<div>", "</b>", "<i></b>"):
        assert main_text("<p>start</p>" + piece * (1_000_000 // len(piece)), None) == "start"
    assert time.monotonic() - begin < 60
    assert texts(spark, []) == {}
    extra = spark.createDataFrame([(1, None, "<p>a</p>"), (1, None, "<p>a</p>")], SCHEMA).selectExpr("*", "1 AS element", "2 AS constant", "3 AS host")
    assert [(r.main_text, r.host) for r in with_main_text(extra).collect()] == [("a", 3)] * 2
