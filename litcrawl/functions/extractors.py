"""What to take from one page, as plain tuples.

:mod:`litcrawl.operators.extract` runs these functions over Arrow batches and
turns the tuples into rows.  Selectors are pairs of a tag and a class, with the
markup of the scraped sites as defaults.
"""

from __future__ import annotations

from bisect import bisect_right
from urllib.parse import urljoin

from litcrawl.functions.html import Page

GLOSSARY_CONTAINER = ("div", "max-w-md-lg mx-auto")
CODE_LINK = ("a", "identifier")
SEARCH_HIT_CLASS = "docsum-pmid"
ARTICLE_TITLE = ("h1", "heading-title")
ARTICLE_AUTHOR = ("a", "full-name")
ARTICLE_IDENTIFIER = ("a", "id-link")
ARTICLE_ABSTRACT = ("div", "abstract-content selected")

_LINE_BREAKS = str.maketrans("", "", "\t\n\r")


def resolve(base: str | None, href: str | None) -> str | None:
    """``href`` made absolute against ``base`` as browsers do it.

    ASCII blanks around the reference, and tabs and line breaks inside, don't count.
    """
    if base is None or href is None:
        return None
    return urljoin(base, href.strip("\t\n\f\r ").translate(_LINE_BREAKS))


def select(html: str, tag: str | None = None, css_class: str | None = None,
           within: tuple | None = None, first: bool = False) -> list[tuple]:
    """``(text, href)`` of the fitting elements, all or the first, of the page or of
    the first ``within`` container."""
    page = Page(html)
    containers = page.select(*within)[:1] if within else [None]
    found = [element for container in containers for element in page.select(tag, css_class, container)]
    return [(page.text_of(e), e.attributes.get("href")) for e in found[:1 if first else None]]


def container_paragraphs(html: str, container: tuple = GLOSSARY_CONTAINER, strip: bool = False) -> list[tuple]:
    """Text of every ``p`` inside the first such container, nested ones included."""
    texts = (text for text, _ in select(html, "p", within=container))
    return [(text.strip() if strip else text,) for text in texts]


def code_entries(html: str, page_url: str, link: tuple = CODE_LINK) -> list[tuple]:
    """``(code, href, url, description)`` of each list item that holds a code link.

    The code is the item's first such link; the description is all of the item.
    """
    page = Page(html)
    links = page.select(*link)
    places = [element.place for element in links]
    entries = []
    for item in page.select("li"):
        following = bisect_right(places, item.place)
        if following < len(links) and places[following] < item.last:
            href = links[following].attributes.get("href")
            entries.append((page.text_of(links[following]).strip(), href, resolve(page_url, href), page.text_of(item).strip()))
    return entries


def page_links(html: str, page_url: str) -> list[tuple]:
    """``(href, url)`` of each link that has an ``href``."""
    return [(href, resolve(page_url, href)) for _, href in select(html, "a") if href is not None]


def search_hits(html: str, css_class: str = SEARCH_HIT_CLASS) -> list[tuple]:
    """Unstripped text of each element of any tag with the hit class."""
    return [(text,) for text, _ in select(html, css_class=css_class)]


def article_fields(html: str | None) -> tuple:
    """``(title, authors, joi, text)`` of an article page; what is missing is empty.

    Title and identifier are those that come first.  The text is the abstract's
    paragraphs, joined by single spaces.
    """
    page = Page(html)

    def texts(selector: tuple, within=None) -> list[str]:
        return [page.text_of(element) for element in page.select(*selector, within)]

    paragraphs = [text.strip() for abstract in page.select(*ARTICLE_ABSTRACT)[:1] for text in texts(("p", None), abstract)]
    title, identifier = (next(iter(texts(s)), "").strip() for s in (ARTICLE_TITLE, ARTICLE_IDENTIFIER))
    return title, texts(ARTICLE_AUTHOR), identifier, " ".join(paragraphs)
