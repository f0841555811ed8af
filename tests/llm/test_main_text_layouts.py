"""Page layouts that hide an article behind telling names, and broken markup. All pages are made up for the tests."""

from __future__ import annotations

import time

import pytest

from citelink.llm import main_text as module
from citelink.llm.main_text import main_text

PROSE = "<p>First paragraph with quite some words in it.</p><p>Second paragraph, which also has quite some words.</p>"
TEXT = "Title First paragraph with quite some words in it. Second paragraph, which also has quite some words."
SIDE = "<div class=sidebar><ul><li><a href=/a>Latest</a></li></ul></div>"


@pytest.mark.parametrize("page", [
    f"<body><div class='content-sidebar-wrap'><div class=text><h1>Title</h1>{PROSE}</div>{SIDE}</div></body>",
    f"<body><div class='site has-sidebar'><div><h1>Title</h1>{PROSE}</div>{SIDE}</div></body>",
    f"<body><form action=/><nav><a href=/>Home</a></nav><div><h2>Title</h2>{PROSE}</div><input name=q></form></body>",
    f"<body><div class=post><div class='post-header'><h1>Title</h1></div>{PROSE}</div>{SIDE}</body>",
    f"<body><main class=comments-open><h1>Title</h1>{PROSE}</main><footer>Imprint</footer></body>",
    f"<body><div><h1>Title</h1>{PROSE}</div><div class=comments><p>{'A reader says more than the article. ' * 20}</div></body>",
    f"<body><![foo[x]]><div><h1>Title</h1><![ x]>{PROSE}</div><![CDATA[y]]><!weird></body>",
])
def test_article_is_found(page):
    assert main_text(page) == TEXT


@pytest.mark.parametrize("page", ["<![", "<![if", "<!", "<", "<a", "</", "<p", "&", "<!--", "<script>x", "<body><form><input></form>",
                                  "<div class=ad><p>Buy this.</p></div>", "<nav>Menu</nav>"])
def test_pages_without_article(page):
    assert main_text(page) in ("", page)


def test_density_finds_the_article_without_any_hints(monkeypatch):
    monkeypatch.setattr(module._Page, "_hint", lambda self, tag, named: module.OUT if tag in module.NEVER else module.FREE)
    menu = "".join(f"<li><a href=/{i}>Entry {i}</a></li>" for i in range(9))
    assert main_text(f"<body><div><ul>{menu}</ul></div><div><h1>Title</h1>{PROSE}</div><div><a href=/>Imprint</a></div></body>") == TEXT


def test_deep_nesting_takes_linear_time():
    began = time.process_time()
    for page in ("<div><b>" * 20_000 + "x", "<b>" * 20_000 + "x<p>" * 5_000, "<span>" * 20_000 + "</i>" * 20_000, "<ul><li>" * 20_000):
        main_text(page)
    assert time.process_time() - began < 10
