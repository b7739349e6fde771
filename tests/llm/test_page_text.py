"""Articles of hosts whose pages don't mark them, or mark them misleadingly. All pages are made up for these tests."""

from __future__ import annotations

import random

from borrowlens.llm import page_text

NOTICE = "We keep small files on your device to remember what you read here."


def story(seed: int, words: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=6)) for _ in range(words))


def texts(spark, pages: list[str]) -> list[str]:
    rows = [(i, f"https://news.example.org/{i}", page) for i, page in enumerate(pages)]
    found = page_text.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r.text for r in found.orderBy("page_id").collect()]


def test_what_recurs_on_a_host_is_left_out(spark):
    pages = [f"<body><div>Home News Sport</div><div>{NOTICE}</div><div class='x7'><p>{story(i)}</p></div><div>Read this next</div></body>" for i in range(100)]
    assert texts(spark, pages) == [story(i) for i in range(100)]


def test_what_few_pages_of_a_large_host_share_is_left_out(spark):
    offer = "<div class='offer'>Three months for the price of one</div>"
    pages = [f"<body>{offer if i % 120 == 7 else ''}<div class='x7'><p>{story(i, 20)}</p></div></body>" for i in range(600)]
    assert texts(spark, pages) == [story(i, 20) for i in range(600)]


def test_copies_of_one_article_count_once(spark):
    pages = [f"<body><div>{story(1000 + i, 5)}</div><div class='x7'><p>{story(0 if i < 30 else i)}</p></div></body>" for i in range(40)]
    assert texts(spark, pages) == [f"{story(1000 + i, 5)} {story(0 if i < 30 else i)}" for i in range(40)]


def test_names_never_set_an_article_apart(spark):
    shells = [
        "<div class='content with-sidebar'><article>{}</article></div>",
        "<div class='sidebar'><article>{}</article></div>",
        "<article class='post comments-open'>{}</article>",
        "<article class='comments'>{}</article>",
        "<form><p>{}</p></form>",
        "<div class='widget'><p>{}</p></div>",
    ]
    pages = [f"<body><div class='ad'>Buy now</div>{shell.format(story(i))}</body>" for i, shell in enumerate(shells)]
    assert texts(spark, pages) == [story(i) for i in range(len(shells))]


def test_a_damaged_page_changes_only_its_own_text(spark):
    pages = [f"<body><div>{story(1000 + i, 5)}</div><article><p>{story(i)}</p></article><div>{story(2000 + i, 5)}</div></body>" for i in range(20)]
    pages[7] = pages[7][: pages[7].index("</p>")]
    assert texts(spark, pages) == [story(i) for i in range(20)]


def test_recurring_parts_of_articles_stay(spark):
    recipes = [(f"{story(3 * i, 4)}", story(3 * i + 1, 30), story(3 * i + 2, 30)) for i in range(20)]
    body = "<h1>{}</h1><h2>Ingredients</h2><ul><li>Salt</li><li>{}</li></ul><h2>Method</h2><p>The court said on Monday that {}</p>"
    want = ["{} Ingredients Salt {} Method The court said on Monday that {}".format(*r) for r in recipes]
    for shell in ("<article>{}</article>", "<div class='x7'>{}</div>"):
        pages = [f"<body><ul><li>Home</li><li>News</li></ul><div><p>{NOTICE}</p></div>{shell.format(body.format(*r))}<div>{NOTICE}</div></body>" for r in recipes]
        assert texts(spark, pages) == want


def test_damaged_pages_split_classes_but_not_the_template(spark):
    pages = [f"<body><div>Home News Sport</div><div>{NOTICE}</div><div class='x7'><p>{story(i)}</p></div><div>Read this next</div></body>" for i in range(20)]
    pages[7] = pages[7][: pages[7].index("</p>")]
    pages[8] = pages[8].replace(f"<div>{NOTICE}</div>", "")
    assert texts(spark, pages) == [story(i) for i in range(20)]


def test_deep_elements_are_told_apart():
    deep = "<div>" * 100
    pages = [f"<body>{deep}<section><p>{story(i)}</p></section>{'</div>' * 100}{deep}<b>{NOTICE}</b></body>" for i in range(5)]
    template = page_text.deduce_template(pages)
    assert [page_text.article_text(page, template) for page in pages] == [story(i) for i in range(5)]


def test_odd_rows_and_columns(spark):
    rows = [(1, None, None), (2, "", ""), (2, "", ""), (None, "no address", "<p>a<p>b"), (3, "http://h/", "<p>" + "x " * 200_000), (4, "http://h/", "<<<>&#0;&unknown;")]
    pages = spark.createDataFrame([(*r, "own", 1) for r in rows], "page_id long, url string, html string, text string, host int")
    got = page_text.extract_articles(pages)
    assert got.columns == ["page_id", "url", "text"]
    found = [(r.page_id, r.url, len(r.text)) for r in got.collect()]
    assert len(found) == len(rows)
    assert (None, "no address", 3) in found and (3, "http://h/", 399_999) in found and (1, None, 0) in found
    assert page_text.extract_articles(pages.limit(0)).count() == 0
