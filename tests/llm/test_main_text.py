"""Main text of pages with awkward wrappers and broken markup, all made up here."""

from __future__ import annotations

import time

import pytest

from starmart.llm.main_text import main_text

LINE = "A long paragraph, with commas, and more text than the rest of the page. " * 3
TEXT = LINE.strip()
P = f"<p>{LINE}</p>"
MENU = "<nav><a href=x>Home</a></nav><footer>Imprint</footer>"


@pytest.mark.parametrize(
    "page",
    [
        '<div class="content no-sidebar">{}</div>',
        '<div class="entry-content has-share-buttons">{}</div>',
        '<div class="hidden-nav site">{}<div class="sidebar">Side</div></div>',
        '<div id="page-with-menu"><h1></h1>{}</div><div id="cookie-notice">We use cookies.</div>',
        '<form action="x"><input><select><option>1</select><div>{}</div><button>Send</button></form>',
        '<div class="site-menu-left"><h1></h1>{}</div><div class="comments">' + "<p>I say, well, no, never.</p>" * 90 + "</div>",
        "<![x>{}",
        "<![ foo b>{}",
        "<![foo bar]>{}",
        "<![CDATA[x]]>{}",
        "{}<![x",
    ],
)
def test_wrappers_and_declarations_keep_the_article(page):
    assert main_text(MENU + page.format(P)) == TEXT


def test_short_siblings_stay_and_link_lists_go():
    page = f"<div><p>Short lead</p><div>{P * 3}</div><p>End.</p><ul><li><a href=x>Elsewhere</a></ul></div>"
    assert main_text(page) == "\n".join(["Short lead", TEXT, TEXT, TEXT, "End."])


def test_small_forms_and_notices_go():
    page = f'<article>{P}<form><label>Your mail</label></form><div class="ad-box">Buy!</div><span class="ad">Buy!</span></article>'
    assert main_text(page) == TEXT


@pytest.mark.parametrize("broken", ["<b>" * 100_000, "<i><p>" + "<b>" * 50_000 + "</i>" * 50_000, "<b>" * 50_000 + "<nav></nav>" * 50_000, "<div>" * 50_000])
def test_unclosed_tags_take_linear_time(broken):
    begin = time.process_time()
    assert main_text(broken + P * 10_000).count(TEXT) == 10_000
    assert time.process_time() - begin < 20
