"""One pass over a page: its text, and where in it every element begins and ends.

No tree is built.  A page becomes one string and a flat list of elements in
document order.  Each knows its stretch of the string and where in the list its
descendants end, so the text of an element is a slice, and so are its descendants.

The rules for untidy pages:

* an element without an end tag lasts until one that encloses it ends;
* an end tag without an open element, and one of an element that can hold
  nothing, such as ``br``, has no effect;
* comments and what stands in scripts, styles, templates and ruby annotations
  are not text, and tags in there are not elements;
* blanks alone between two tags count as one line feed if they hold one, else as
  one space, but stay as they are in ``pre`` and ``textarea``.
"""

from __future__ import annotations

from collections import defaultdict
from html.parser import HTMLParser

EMPTY_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
TEXTLESS_TAGS = ("script", "style", "template", "rt", "rp")
VERBATIM_TAGS = ("pre", "textarea")


class Element:
    """A tag with its attributes, the stretch ``start:end`` of the page's text that it
    encloses, and ``place:last``, itself and its descendants in the list of elements."""

    __slots__ = ("tag", "attributes", "start", "end", "place", "last")

    def __init__(self, tag: str, attributes: dict[str, str], start: int, place: int):
        self.tag, self.attributes = tag, attributes
        self.start = self.end = start
        self.place, self.last = place, place + 1

    def fits(self, tag: str | None, css_class: str | None) -> bool:
        """Whether the tag is ``tag`` and one of the classes, or all of them in order, is ``css_class``."""
        if tag not in (None, self.tag):
            return False
        if css_class is None:
            return True
        classes = self.attributes.get("class", "").split()
        return css_class in classes or (" " in css_class and css_class == " ".join(classes))


class Page(HTMLParser):
    """The ``text`` and ``elements`` of an HTML page."""

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.elements: list[Element] = []
        self._written: list[str] = []
        self._length = 0
        self._run: list[str] = []  # text since the last tag or comment
        self._open: list[Element] = []
        self._depths: dict[str, list[int]] = defaultdict(list)  # where in _open each tag stands
        self.feed(html or "")
        self.close()
        self._end_from(0)
        self.text = "".join(self._written)

    def select(self, tag: str | None = None, css_class: str | None = None, within: Element | None = None) -> list[Element]:
        """Fitting elements in document order, nested ones included."""
        among = self.elements if within is None else self.elements[within.place + 1:within.last]
        return [element for element in among if element.fits(tag, css_class)]

    def text_of(self, element: Element) -> str:
        return self.text[element.start:element.end]

    def _finish_run(self) -> None:
        run = "".join(self._run)
        self._run.clear()
        if not run or any(self._depths[tag] for tag in TEXTLESS_TAGS):
            return
        if not run.strip(" \n\t\f\r") and not any(self._depths[tag] for tag in VERBATIM_TAGS):
            run = "\n" if "\n" in run else " "
        self._written.append(run)
        self._length += len(run)

    def _end_from(self, depth: int) -> None:
        self._finish_run()
        for element in self._open[depth:]:
            element.end, element.last = self._length, len(self.elements)
            self._depths[element.tag].pop()
        del self._open[depth:]

    def handle_startendtag(self, tag, attrs):
        self._finish_run()
        self.elements.append(Element(tag, {name: value or "" for name, value in attrs}, self._length, len(self.elements)))

    def handle_starttag(self, tag, attrs):
        self.handle_startendtag(tag, attrs)
        if tag not in EMPTY_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(self.elements[-1])

    def handle_endtag(self, tag):
        if self._depths[tag]:
            self._end_from(self._depths[tag][-1])
        else:
            self._finish_run()

    def handle_data(self, data):
        self._run.append(data)

    def handle_comment(self, data):
        self._finish_run()

    handle_decl = handle_pi = unknown_decl = handle_comment
