"""Articles inside wrappers, and markup that is not well formed.  All pages are made up for the test."""

from __future__ import annotations

import time

from quire.llm.pages import page_lines, with_main_text


def protected(html: str) -> list[str]:
    return [line.text for line in page_lines(html) if line.protected]


def test_articles_in_forms_and_layout_wrappers():
    article = "<article><p>One</p><form>Search</form><p>Two</p></article>"
    assert protected(f"<form id='aspnet'><nav>Menu</nav>{article}<p>Send</p></form>") == ["One", "Two"]
    assert protected(f'<div class="has-sidebar content">{article}</div>') == ["One", "Two"]
    replies = f'<form><div class="comments">{article}</div></form>'
    assert protected(f"<main>Story</main>{replies}") == ["Story"]
    assert protected(replies) == ["One", "Two"]


def test_stray_quotes():
    assert protected('<article><p title=5">Hello world</p></article>') == ["Hello world"]
    assert protected('<article><p title="a > b">Hello</p><p class="x>world</p></article>') == ["Hello", "world"]
    start = time.perf_counter()
    page_lines('<a "' * 250_000)
    page_lines('<a b="' * 170_000)
    assert time.perf_counter() - start < 10


def texts(spark, pages: list[tuple[str, str]]) -> list[str]:
    """Main texts of pages of one site, compared within one task."""
    df = spark.createDataFrame([(i, f"https://www.site.test/{path}", html) for i, (path, html) in enumerate(pages)], "page_id bigint, url string, html string")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        return [r.text for r in sorted(with_main_text(df).collect(), key=lambda r: r.page_id)]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_names_that_leave_it_open_are_settled_by_the_nearest_page(spark):
    def page(story: str) -> str:
        return (f'<article><h1>{story}</h1><p id="search-results-study">Study of {story}</p><div class="notice-period">Notice of {story}</div>'
                f'<div class="comment-list">Reply to {story}</div><div class="share-count">Seen by many</div><p>End</p></article>')

    assert texts(spark, [("a/1", page("rain")), ("a/2", page("snow"))]) == [
        "\n\n".join([story, f"Study of {story}", f"Notice of {story}", "End"]) for story in ("rain", "snow")]
    assert texts(spark, [("a/1", page("rain"))]) == ["rain\n\nStudy of rain\n\nNotice of rain\n\nSeen by many\n\nEnd"]


def test_pages_without_an_article_lose_what_the_nearest_other_page_shares(spark):
    def page(story: str) -> str:
        return f"<div>Our site</div><div>All rights kept</div><p>{story * 9}</p><div>Call us</div>"

    rain, snow = page("A day of rain. "), page("A night of snow. ")
    found = texts(spark, [("a/0", snow), ("a/1", rain), ("a/2", rain), ("a/3", rain), ("b", ""), ("c", None)])
    assert found == [("A night of snow. " * 9).strip(), *[("A day of rain. " * 9).strip()] * 3, "", ""]
