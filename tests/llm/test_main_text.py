from lakecheck.llm.main_text import candidates, main_texts

from .texts import sentence

SCHEMA = "page_id long, url string, html string"


def _text(html):
    return "\n\n".join(text for _, text in candidates(html)[1])


def test_blocks_references_and_white_space():
    html = """<!DOCTYPE html><title>No</title><script>var x = "</p><article>";</script><article><h1>A &amp; B&nbsp;&copy</h1>
    <p>one<br>two  <b>thr</b>ee<p>four<ul><li>five<li>six</ul><!-- seven --><table><tr><td>8<td>9</table>ten</article>"""
    assert _text(html) == "A & B ©\n\none two three\n\nfour\n\nfive\n\nsix\n\n8\n\n9\n\nten"


def test_only_the_article_stays():
    html = """<body class="with-sidebar"><header>Site</header><nav><a href=/>Home</a></nav><div id="cookie-notice">Accept</div>
    <form><main><header><h1>Title</h1></header><div class="share">Share</div><p>Text</p><style>p{}</style>
    <section class="comments"><article>Nice!</article></section><footer>Tags</footer></main></form>
    <aside>More</aside><footer>&copy; us</footer>"""
    assert _text(html) == "Title\n\nText"


def test_names_of_elements_do_not_hide_the_only_article():
    text = "<h1>Title</h1><p>Text</p>"
    assert _text(f"<article class='post comments-open'>{text}</article>") == "Title\n\nText"
    assert _text(f"<main><h1>Title</h1><article class='post comments-open'><p>Text</p></article></main>") == "Title\n\nText"
    page = f"<div id='promo-page'><article>{text}<div class='share'>Share</div></article><div class='comments'><article>Nice!</article></div></div>"
    assert _text(page) == "Title\n\nText"
    assert _text(f"<main><div class='content with-sidebar'>{text}</div></main>") == "Title\n\nText"


def test_sidebars_and_adverts_inside_an_article_go():
    html = """<article><div class="article-header"><h1>Title</h1></div><div class="sidebar"><p>More</p></div>
    <p>One <span class='ad'>Buy <b>now</b></span>two</p><p class="ad">Buy</p></article>"""
    assert _text(html) == "Title\n\nOne two"


def test_a_box_that_repeats_in_every_article_of_a_site_goes(spark):
    box = "<div class='by'><p>Written by the desk.</p><p>Write to us.</p></div>"
    rows = [(i, f"https://b.example.org/{i}", f"<article><p>{sentence(i, 30)}</p>{box}<p>{sentence(i + 100, 9)}</p></article>") for i in range(30)]
    rows += [(99, "https://c.example.org/", rows[0][2])]
    found = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert "Written by the desk.\n\nWrite to us." in found.pop(99)
    assert found == {i: f"{sentence(i, 30)}\n\n{sentence(i + 100, 9)}" for i in range(30)}


def test_broken_and_empty_pages():
    assert _text(None) == _text("") == _text("<article>") == ""
    assert _text("plain") == "plain"
    assert _text("<article><p>cut &am") == "cut &am"
    assert _text("</div></p><article></section><p>kept") == "kept"
    assert len(_text("<article>" + "<p>x" * 20_000)) == 3 * 20_000 - 2
    assert _text("<div>" * 300 + "deep") == "deep"


def test_the_frame_of_a_site_is_learned_from_its_pages(spark):
    def page(i):
        return (
            f"<div class='top'><p>Welcome to us</p><p>Call now</p></div><div class='text'><h1>{sentence(i, 5)}</h1>"
            f"<p>{sentence(i + 100, 30)}</p></div><div class='bottom'>All rights reserved</div>"
        )

    rows = [(i, f"https://Site.example.org/{i}", page(i)) for i in range(30)] + [(99, "https://one.example.org", page(99))]
    found = {r.page_id: r for r in main_texts(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i in range(30):
        assert found[i].text == f"{sentence(i, 5)}\n\n{sentence(i + 100, 30)}" and found[i].n_chars == len(found[i].text)
    assert found[99].text.startswith("Welcome")


def test_an_article_on_many_pages_of_a_site_stays(spark):
    rows = [(i, "https://a.example.org/x", "<nav>Menu</nav><article><p>The same text.</p></article>") for i in range(50)]
    assert {r.text for r in main_texts(spark.createDataFrame(rows, SCHEMA)).collect()} == {"The same text."}


def test_odd_rows(spark):
    rows = [(1, None, "<p>a"), (2, "not a url", "<p>b"), (3, "http://x.example", None), (4, "http://[bad", ""), (5, "", "<p>é"), (5, "", "<p>é"), (None, None, None)]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as host", "2 as frame")
    found = main_texts(table).collect()
    assert sorted((str(r.page_id), r.text, r.n_chars) for r in found) == [
        ("1", "a", 1), ("2", "b", 1), ("3", "", 0), ("4", "", 0), ("5", "é", 1), ("5", "é", 1), ("None", "", 0)
    ]
    assert main_texts(table.limit(0)).count() == 0
