"""Tests for main text extraction from HTML. All pages, including malformed ones and comments, are synthetic."""

import pytest

from harvane.llm.main_text import extract_main_text, with_main_text
from tests.builders import make_df
from tests.llm.texts import random_text

LINKS = "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(8))
BLOCKS = [
    "Tea & cake — a story",
    f"{random_text(1)} linked words {random_text(2)}",
    random_text(3),
]
ARTICLE_HTML = (
    "<h1>Tea &amp;\n cake &#8212; a story</h1>"
    f'<p>{random_text(1)} <a href="/x">linked</a>\t<b>words</b> {random_text(2)}<p> {random_text(3)} </p>'
)

PAGES = {
    "declared parts": f"""<title>Site</title><header>Site</header><nav><ul>{LINKS}</ul></nav>
        <article>{ARTICLE_HTML}<div class="advert">Buy now</div><script>let p = "<p>";</script></article>
        <section id="comments"><p>{random_text(4, 400)}</p></section><footer>Legal</footer>""",
    "density alone": f"<div><ul>{LINKS}</ul></div><div>{ARTICLE_HTML}</div><div><ul>{LINKS}</ul></div>",
    "hidden parts": f'<div>{ARTICLE_HTML}<p hidden>No</p><!-- no --><form>Name <input name="n"></form>',
    "deep and never closed": "<div>" * 5000 + ARTICLE_HTML + "<a href=",
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_only_article_text(name):
    assert extract_main_text(PAGES[name]) == "\n\n".join(BLOCKS)


def test_with_main_text_handles_edge_cases(spark):
    paragraphs = [random_text(i, 20) for i in range(5000)]
    cases = [
        (None, ""),
        ("", ""),
        (f"<ul>{LINKS}</ul>", ""),
        ("bare  text", "bare text"),
        ("bare  text", "bare text"),
        ("<p>" + "<p>".join(paragraphs), "\n\n".join(paragraphs)),
    ]
    pages_df = make_df(
        spark, "html STRING, text STRING", [(html, "mine") for html, _ in cases]
    )
    assert [tuple(row) for row in with_main_text(pages_df).collect()] == cases
    assert with_main_text(pages_df.limit(0)).collect() == []
