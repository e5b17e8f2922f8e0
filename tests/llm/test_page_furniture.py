"""Which parts of a page are left out of its text. All pages are made up."""

from __future__ import annotations

import time

import pytest

from quarry.llm.html_text import main_text

ARTICLE = "The article itself, which is longer than what stands around it on the page."


@pytest.mark.parametrize("name", ["header", "site-footer", "sidebar-widget", "ad-container", "comment-list", "cookie_notice"])
@pytest.mark.parametrize("tag", ["div", "section", "ul"])
def test_elements_named_as_furniture(name, tag):
    part = f'<{tag} class="box {name}"><p>Something else.</p></{tag}>'
    assert main_text(f"<body>{part}<div><p>{ARTICLE}</p></div>{part}</body>") == ARTICLE
    assert main_text(f'<body><div id="{name}"><p>Else.</p></div><article><p>{ARTICLE}</p></article></body>') == ARTICLE


def test_comments_are_left_out_even_inside_a_short_article():
    comments = '<div class="comment-body"><p>' + "I do not agree at all. " * 40 + "</p></div>"
    assert main_text(f"<article><p>{ARTICLE}</p>{comments}</article>") == ARTICLE
    assert main_text(f'<div class="no-sidebar"><p>{ARTICLE}</p></div>{comments}') == ARTICLE


def test_a_page_in_one_form_is_kept_and_a_search_form_is_not():
    search = "<form><p>Search the site</p><input></form>"
    assert main_text(f"<form><div><p>{ARTICLE}</p></div></form>") == ARTICLE
    assert main_text(f"{search}<div><p>{ARTICLE}</p></div>") == ARTICLE


def test_nested_lists_stay_in_their_menu():
    menu = ('<ul><li class="menu"><b>Topics</b><ul><li>News</li><li>Sport</li></ul><p>More topics</p></li></ul>'
            '<table><tr><td class="sidebar"><table><tr><td>Inner</td></tr></table>After</td></tr></table>')
    assert main_text(f"<body>{menu}<div><p>{ARTICLE}</p></div></body>") == ARTICLE


def test_stray_end_tags_take_linear_time():
    start = time.process_time()
    assert main_text("<div>" * 20_000 + "</ul>" * 20_000 + f"<p>{ARTICLE}</p>") == ARTICLE
    assert time.process_time() - start < 5


def test_an_advert_longer_than_the_article_is_left_out():
    advert = '<div class="ad"><p>' + "Buy this now. " * 40 + "</p></div>"
    assert main_text(f'{advert}<article><div class="no-sidebar"><p>{ARTICLE}</p></div></article>') == ARTICLE
