"""The block elements of an HTML page as a tree, with the texts between them.

Only elements that break lines become nodes; text belongs to the innermost
one that is open.  Missing end tags are filled in where HTML does so: a new
paragraph, list item or table cell ends the one before it.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

HIDDEN = frozenset("head script style template noscript title svg iframe object canvas audio video button select "
                   "textarea datalist".split())
BLOCKS = HIDDEN | frozenset(
    "html body main article section aside nav header footer div p h1 h2 h3 h4 h5 h6 ul ol menu li dl dt dd table "
    "caption thead tbody tfoot tr td th blockquote pre figure figcaption address form fieldset legend details "
    "summary dialog center".split())
#: A start tag ends an open element of the first kind, unless one of the second kind was opened since.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}),
    "tbody": ({"thead", "tbody"}, {"table"}), "tfoot": ({"thead", "tbody"}, {"table"}),
    "body": ({"head"}, set()),
}
#: This attribute marks regions of labelled pages as ``main`` or ``other``.
MARK = "data-region"

_NAME = re.compile(r"[A-Z]?[a-z]{2,}|[A-Z]{2,}")


class PageTree(HTMLParser):
    """Nodes in page order: ``parents, tags, names`` (words of ids, classes and roles), ``marks``.

    Node 0 is the page itself.  ``runs`` are pairs of node and text without a
    block element in between, with single spaces.  ``letters`` and ``linked``
    count the characters of every node's own text, and those in links.  Nodes
    that browsers do not show as text are ``hidden``.
    """

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.names, self.marks = [-1], ["page"], [[]], [""]
        self.letters, self.linked, self.hidden = [0], [0], [False]
        self.runs: list[tuple[int, str]] = []
        self._open, self._text, self._in_link = [0], [], False
        self.feed(html or "")
        self.close()
        self._end_run()

    def _end_run(self) -> None:
        if self._text and (text := " ".join("".join(self._text).split())):
            self.runs.append((self._open[-1], text))
        self._text = []

    def _end_element(self, tags: set[str], within: set[str] = frozenset()) -> None:
        for place in range(len(self._open) - 1, 0, -1):
            tag = self.tags[self._open[place]]
            if tag in tags:
                self._end_run()
                del self._open[place:]
                return
            if tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self._in_link = True
        elif tag in ("br", "hr"):
            self._text.append(" ")
        if tag not in BLOCKS:
            return
        if self.tags[self._open[-1]] == "p" and tag not in HIDDEN:
            self._end_element({"p"})
        if tag in ENDED_BY:
            self._end_element(*ENDED_BY[tag])
        self._end_run()
        attributes = dict(attrs)
        named = " ".join(attributes.get(key) or "" for key in ("id", "class", "role", "itemprop", "aria-label"))
        parent = self._open[-1]
        self.parents.append(parent)
        self.tags.append(tag)
        self.names.append([word.lower() for word in _NAME.findall(named)])
        self.marks.append(attributes.get(MARK) or self.marks[parent])
        self.hidden.append(tag in HIDDEN or self.hidden[parent])
        self.letters.append(0)
        self.linked.append(0)
        self._open.append(len(self.parents) - 1)
        self._in_link = False

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag in BLOCKS:
            self._end_element({tag})

    def handle_data(self, data: str) -> None:
        self._text.append(data)
        size = len(data) - data.count(" ")
        self.letters[self._open[-1]] += size
        self.linked[self._open[-1]] += size * self._in_link
