"""Markup that is easy to misread, on made-up pages."""

from __future__ import annotations

import time

import pytest

from policyflow.llm import page_text


@pytest.mark.parametrize(("page", "expected"), [
    ("<article><p data-x=it's>First one.</p><p data-y=it's>Second one.</p></article>", "First one.\nSecond one."),
    ("<article><p title='a > b' class=\"x > y\">First one.</p><p it's>Second one.</p></article>", "First one.\nSecond one."),
    ("<article><p title=\"open>First one.</p><p>Second one.</p></article>", "First one.\nSecond one.")])
def test_quotes_in_tags(page, expected):
    assert page_text.main_text(page, page_text.page_model(), {}) == expected


def test_a_long_open_tag_takes_linear_time():
    began = time.perf_counter()
    assert [text for _, text, _ in page_text.leaf_blocks("<p>One.</p><" + "a" * 500_000)] == ["One."]
    assert [text for _, text, _ in page_text.leaf_blocks("<p>One.</p><b " + "a='" * 100_000)] == ["One."]
    assert time.perf_counter() - began < 5


@pytest.mark.parametrize("place", ["div id='disqus_thread'", "div id='respond'", "section class='discussion'", "ul class='commentlist'"])
def test_reader_comments_are_left_out(place):
    """The article and its comments are made up for the test."""
    article = ["A bridge for the town"] + [f"On day {i} the council met to discuss the new bridge and its long history." for i in range(4)]
    comments = f"<{place}><p>Anna: I was there too, and it was a very long evening.</p><p>Ben: Great read, thank you so much.</p></{place.split()[0]}>"
    body = f"<h1>{article[0]}</h1>" + "".join(f"<p>{x}</p>" for x in article[1:])
    for page in (f"<article>{body}</article>{comments}", f"<article>{body}{comments}</article>"):
        assert page_text.main_text(page, page_text.page_model(), {}) == "\n".join(article)
