"""Main text of made-up pages whose article is known."""

import pytest

from tickerlake.llm.page_text import extract_pages, main_text

PARAGRAPHS = [f"A long paragraph of the article with a good many words in it, number {i}." for i in range(4)]
BODY = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
MENU = "<nav><a href='/'>Home</a> <a href='/more'>More</a></nav>"
FOOTER = "<footer>All rights reserved</footer>"


@pytest.mark.parametrize("name", ["right-sidebar", "has-sidebar", "no-sidebar", "share-enabled", "content with-sidebar"])
@pytest.mark.parametrize("page", [
    "<div class='{name}'><h1>Title</h1>{body}</div>",
    "<h1>Title</h1><div class='{name}'>{body}</div>",
    "<div class='{name}'><main><h1>Title</h1>{body}</main><div class='sidebar'><p>Other things to read here.</p></div></div>",
])
def test_container_named_after_its_layout_is_kept(name, page):
    html = f"<body>{MENU}{page.format(name=name, body=BODY)}{FOOTER}</body>"
    assert main_text(html).split("\n") == ["Title", *PARAGRAPHS]


def test_short_blocks_of_their_own_are_kept_but_link_lists_are_not():
    inside = f"<body>{MENU}<div>{BODY}<div>The end.</div></div>{FOOTER}"
    beside = f"<body>{MENU}<div><div>{BODY}</div><div>The end.</div><div><a>Older</a> <a>Newer</a></div></div>{FOOTER}"
    between = f"<body>{MENU}<div>{BODY}</div><div>Break.</div><div>{BODY}</div>{FOOTER}"
    assert main_text(inside).split("\n") == main_text(beside).split("\n") == [*PARAGRAPHS, "The end."]
    assert main_text(between).split("\n") == [*PARAGRAPHS, "Break.", *PARAGRAPHS]


def test_long_comments_and_related_texts_stay_out():
    long = "I think so too and would like to add a few more words. " * 30
    for name in ("comments", "comment-list", "related-posts", "sidebar"):
        html = f"<body>{MENU}<article><h1>Title</h1>{BODY}</article><div class='{name}'><p>{long}</p></div>{FOOTER}"
        assert main_text(html).split("\n") == ["Title", *PARAGRAPHS], name


def test_table_of_pages(spark):
    rows = [(1, "old", None), (2, "old", ""), (3, None, f"<body>{MENU}<article>{BODY}</article>"), (3, None, "<p>Broken <b>markup"), (None, "x", "plain")]
    pages = spark.createDataFrame(rows, "page_id int, text string, html string")
    got = sorted((r.page_id or 0, r.text) for r in extract_pages(pages).collect())
    assert got == [(0, "plain"), (1, ""), (2, ""), (3, "\n".join(PARAGRAPHS)), (3, "Broken markup")]
    assert extract_pages(pages.limit(0)).count() == 0
