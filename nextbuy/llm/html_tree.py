"""HTML pages as small trees of elements with their text, and what describes each element."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var".split())
SILENT = frozenset("head title script style noscript template iframe object svg select option textarea button form".split())
#: Elements that an opening tag of the same group closes, as their end tags may be left out.
CLOSED_BY = {"li": {"li"}, "p": {"p"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}, "optgroup": {"option", "optgroup"}}
#: What can stand in a head; anything else ends it, as its end tag may be left out.
IN_HEAD = frozenset("title script style noscript template".split())
#: The whole page; text directly in it gets an element LOOSE of its own.
WHOLE, LOOSE = frozenset(["page", "html", "body"]), "#text"
#: Words in tag names, classes, ids and roles, by what they say about an element.
TOKENS = {
    "content": "article main content post entry story text body",
    "menu": "nav menu navigation breadcrumb breadcrumbs links tabs pagination",
    "header": "header masthead banner top logo",
    "footer": "footer bottom copyright legal",
    "side": "aside sidebar side widget related recommended share social tags",
    "notice": "cookie cookies notice consent alert popup modal newsletter subscribe signup",
    "advert": "ad ads advert advertisement sponsor sponsored promo promotion",
    "comment": "comment comments reply replies discussion respond disqus",
}
GROUPS = {word: k for k, words in enumerate(TOKENS.values()) for word in words.split()}
FEATURES = (
    [f"own_{name}" for name in TOKENS] + [f"above_{name}" for name in TOKENS]
    + ["depth", "log_text", "text_share", "link_share", "text_per_element", "is_text_block", "siblings", "position", "siblings_alike"]
    + ["parent_text_share", "parent_link_share", "parent_text_per_element"]
)


class Element:
    __slots__ = ("tag", "parent", "children", "groups", "own", "links", "text", "count", "silent")

    def __init__(self, tag: str, parent: Element | None, groups: frozenset[int] = frozenset()):
        self.tag, self.parent, self.groups, self.children = tag, parent, groups, []
        self.own = self.links = self.text = 0
        self.count = 1
        self.silent = tag in SILENT or (parent is not None and parent.silent)


class PageTree(HTMLParser):
    """``elements`` in page order, parents first; ``pieces`` are (element, block number, text)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.at = Element("page", None)
        self.elements, self.pieces = [self.at], []
        self.block = self.in_link = 0
        self.feed(html)
        self.close()
        for element in reversed(self.elements):
            element.text += element.own
            if element.parent:
                element.parent.text += element.text
                element.parent.links += element.links
                element.parent.count += element.count

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag in ("br", "hr"):
                self.block += 1
            return
        if self.at.tag == "head" and tag not in IN_HEAD:
            self.at = self.at.parent
        if tag == "a":
            self.in_link += 1
        if tag not in INLINE:
            self.block += 1
            while self.at.tag in CLOSED_BY.get(tag, ()):
                self.at = self.at.parent
            names = " ".join([tag, *(v for k, v in attrs if v and k in ("class", "id", "role"))]).lower()
            groups = frozenset(GROUPS[word] for word in re.split("[^a-z]+", names) if word in GROUPS and tag != "body")
            self.at = Element(tag, self.at, groups)
            self.at.parent.children.append(self.at)
            self.elements.append(self.at)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = max(0, self.in_link - 1)
        if tag not in INLINE and tag not in VOID:
            self.block += 1
            found = self.at
            while found.parent and found.tag != tag:
                found = found.parent
            if found.parent:
                self.at = found.parent

    def handle_data(self, data: str) -> None:
        if self.at.tag == "head" and data.strip():
            self.at = self.at.parent
        if not self.at.silent:
            size, at = len(data.strip()), self.at
            if at.tag in WHOLE:
                if size and not (at.children and at.children[-1].tag == LOOSE):
                    at.children.append(Element(LOOSE, at))
                    self.elements.append(at.children[-1])
                if at.children and at.children[-1].tag == LOOSE:
                    at = at.children[-1]
            self.pieces.append((at, self.block, data))
            at.own += size
            at.links += size * (self.in_link > 0)

    def features(self) -> np.ndarray:
        """One row of FEATURES per element."""
        total, above = max(self.elements[0].text, 1), {None: frozenset()}
        depth, place, rows = {None: -1}, {}, []
        about = {None: (0.0, 0.0, 0.0)}
        for e in self.elements:
            about[e] = e.text / total, e.links / max(e.text, 1), e.text / e.count
            above[e], depth[e] = above[e.parent] | e.groups, depth[e.parent] + 1
            for k, child in enumerate(e.children):
                place[child] = k
            siblings = e.parent.children if e.parent else [e]
            own = [k in e.groups for k in range(len(TOKENS))]
            rows.append(
                own + [k in above[e.parent] for k in range(len(TOKENS))]
                + [
                    depth[e], np.log1p(e.text), *about[e], e.own > 0,
                    len(siblings), place.get(e, 0) / len(siblings), e.parent.count / len(siblings) if e.parent else 0, *about[e.parent],
                ]
            )
        return np.array(rows, float)

    def text(self, chosen: np.ndarray) -> str:
        """The text of the chosen elements: blocks in page order, white space as single spaces."""
        keep = {e for e, yes in zip(self.elements, chosen) if yes}
        blocks: dict[int, list[str]] = {}
        for element, block, data in self.pieces:
            if element in keep:
                blocks.setdefault(block, []).append(data)
        return " ".join(filter(None, (" ".join("".join(parts).split()) for parts in blocks.values())))
