"""Nearest vectors against all pairs, and main text of small pages written for these tests."""

import math
import time

import numpy as np

from propensa.llm.curve_search import hilbert_keys, nearest_neighbours
from propensa.llm.html_wrapper import Page, align, extract_main_text, main_text


def test_hilbert_curve_visits_neighbours():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    path = cells[np.argsort(hilbert_keys(cells, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_nearest_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    vectors = [[float(x) for x in row] for row in rng.normal(size=(300, 8))]
    vectors[7:20] = [vectors[0]] * 13  # ties
    odd = [None, [], [0.0] * 8, [None] + [1.0] * 7, [math.nan] * 8, [math.inf] + [1.0] * 7, [1.0]]
    rows = list(enumerate(vectors + odd))
    table = spark.createDataFrame([(k, v, k) for k, v in rows], "vec_id long, embedding array<double>, rep long")
    got = {}
    for r in nearest_neighbours(table, every=10).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    assert sorted(got) == list(range(0, 300, 10))
    for query, found in got.items():
        cosine = (units @ units[query]).round(9)
        best = sorted((-cosine[k], k) for k in range(300) if k != query)[:5]
        assert [found[k + 1][0] for k in range(5)] == [k for _, k in best]
    assert nearest_neighbours(table.limit(0)).count() == 0
    assert nearest_neighbours(table.where("vec_id in (0, 50)")).count() == 2


def page(title, *paragraphs, extra=""):
    body = "".join(f"<p>{p}" for p in paragraphs)
    return (f"<html><head><title>{title}</title><script>a='</p>'</script></head><body><nav><a>Home</a></nav>"
            f"<div class='wrap'><aside>side</aside><div id=story><h1>{title}</h1>{body}{extra}"
            f"<div class=note>Our offices are closed</div></div></div><footer>&copy; us</footer></body></html>")


def test_articles_are_cut_out_of_their_template(spark):
    comments = "<section class='comments'><p>a reader says</p></section>"
    pages = [page("One", "first &amp; <b>bold</b>\n text", "second"), page("Two", "third", extra=comments),
             page("Three", "fourth " * 3000), page("Four", "fifth"), None, "", "plain < text", "<p>cut off <a hre"]
    rows = [(k, f"http://site.example/{k}" if k < 4 else None, p, "x") for k, p in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = [r["text"] for r in sorted(extract_main_text(table).collect())]
    assert got == ["One\nfirst & bold text\nsecond", "Two\nthird", "Three\n" + ("fourth " * 3000).strip(), "Four\nfifth",
                   "", "", "plain < text", "cut off"]
    assert extract_main_text(table.limit(0)).count() == 0


def alone(source):
    return main_text(Page(source), None, ())


def test_all_parts_of_an_article_are_kept():
    assert alone("<article><h1>Title</h1><p>lead</p><div class=body><p>long long text</p></div></article>") == (
        "Title\nlead\nlong long text")
    assert alone("<nav>Home</nav><div><section><p>sixty sixty</p></section><section><p>forty</p></section></div>") == (
        "sixty sixty\nforty")


def test_wrappers_of_an_article_are_not_set_aside():
    assert alone("<form id=aspnetForm><nav>Home</nav><div><p>the text</p></div></form>") == "the text"
    assert alone("<div class='content has-sidebar'><article><p>short</p></article><div class=sidebar>by the side</div></div>"
                 "<div class=comments><p>a far longer comment on it</p></div>") == "short"


def test_closed_drawings_hide_no_text():
    assert alone("<p>one <svg class='i' /> two</p><math/><p>three <svg><text>no</text></svg></p>") == "one two\nthree"


def test_names_inside_an_article_cut_no_text():
    assert alone("<nav>Home</nav><article><h1>Trees</h1><section id='search-trees'><p>they branch</p></section>"
                 "<h2 id='comments'>Comments in code</h2><p>are useful</p><div class='comment-list'><p>a reader</p></div>"
                 "</article>") == "Trees\nthey branch\nComments in code\nare useful"


def test_apostrophes_in_attributes_open_no_quotation():
    assert alone("<p title=it's>hello world</p><p>I don't know</p><p title='a > b' class=\"x\">end</p>") == (
        "hello world\nI don't know\nend")


def test_time_grows_with_the_page_only():
    start = time.process_time()
    assert alone("<div>" * 100_000 + "deep") == "deep"
    assert len(align(Page("<div>" * 20_000).layout, Page("<div>" * 19_000).layout)) == 19_001
    assert time.process_time() - start < 30


def test_copies_of_an_article_are_no_template(spark):
    copied = page("One", "first", extra="<h2>Part</h2><ul><li>a point</ul>")
    pages = [copied] * 5 + [page("Two", "second"), page("Three", "third")]
    table = spark.createDataFrame([(k, f"http://site.example/?from={k}", p) for k, p in enumerate(pages)],
                                  "page_id long, url string, html string")
    got = [r["text"] for r in sorted(extract_main_text(table).collect())]
    assert got == ["One\nfirst\nPart\na point"] * 5 + ["Two\nsecond", "Three\nthird"]
