"""Main texts of made-up pages."""

import pytest

from tillroll.llm.main_text import main_texts

LONG, SHORT = "many words of an article " * 30, "fewer words of it " * 25


def texts(spark, *pages):
    rows = spark.createDataFrame([(i, f"http://h{i}/", p) for i, p in enumerate(pages)], "page_id int, url string, html string")
    return [r.text.split("\n") for r in main_texts(rows).orderBy("page_id").collect()]


def test_all_parts_of_an_article_are_kept(spark):
    menu = "<nav><a href=x>menu</a></nav>"
    lead = f"<body>{menu}<article><h1>Title</h1><p>Lead</p><div class=body><p>{LONG}</p></div></article>"
    parts = f"<body>{menu}<article><section class=a><p>{LONG}</p></section><section class=b><p>{SHORT}</p></section></article>"
    table = f"<body>{menu}<main><p>{SHORT}</p><table><tr><td>{LONG}</td></tr></table></main>"
    plain = lead.replace("article>", "div>")
    assert texts(spark, lead, plain, parts, table) == [
        *[["Title", "Lead", LONG.strip()]] * 2, [LONG.strip(), SHORT.strip()], [SHORT.strip(), LONG.strip()]
    ]


@pytest.mark.parametrize(
    "start",
    [
        "<head><title>t</title></head><body><div class='content with-sidebar'>",
        "<head><title>t</title></head><body><div class='post category-social'>",
        "<head><title>t</title></head><body><form action=x><div>",
        "<head><title>t</title><body><div>",
        "<head><title>t</title><div>",
    ],
)
def test_what_holds_most_of_a_page_is_kept(spark, start):
    page = f"<html>{start}<p>{LONG}</p><div class=sidebar>Other things</div></div><footer>Imprint</footer>"
    assert texts(spark, page) == [[LONG.strip()]]


def test_long_comments_are_left_out(spark):
    page = f"<body><article><p>{SHORT}</p></article><div class=comments><p>{LONG}</p></div>"
    assert texts(spark, page) == [[SHORT.strip()]]
