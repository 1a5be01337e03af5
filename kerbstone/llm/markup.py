"""Lenient HTML parser that extracts a page's text fragments and the block elements containing them."""

import re
from collections import Counter
from collections.abc import Container
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Void elements have no end tag, block elements start a new text block, and boilerplate never holds main content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot "
    "th thead tr ul".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header iframe menu nav noscript object select svg template "
    "video".split()
)

# Keywords in a class, id or role attribute that identify menus, notices, ads and user comments.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies share sidebar social sponsor sponsored subscribe toolbar".split()
)

# Maps a start tag to (open elements it implicitly closes, containers that limit the search for them).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:-->|\Z))"
    rf"|(script|style|title|textarea)(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1(?=[\s/>])[^>]*>|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_BREAK = "\0"


class Subtree(NamedTuple):
    """A non-empty block element, with a hash of its tags and text and its range in the page's fragment list."""

    digest: int
    first: int
    end: int
    in_article: bool


class _Element(NamedTuple):
    tag: str
    first: int
    dropped: bool
    in_article: bool
    in_link: bool
    content: list[str]


class Page:
    """A parsed page's text and block subtrees, with obvious boilerplate removed."""

    def __init__(self, html: str | None):
        self.subtrees: list[Subtree] = []
        self._pieces: list[tuple[str, _Element]] = []
        self._open = [_Element("body", 0, False, False, False, [])]
        self._open_tags: Counter[str] = Counter()
        parts = _MARKUP.split((html or "").replace(_BREAK, "").removeprefix("\ufeff"))
        self._add_text(parts[0])
        for closing, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5], strict=True
        ):
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        while self._open:
            self._close()

    def text(self, without: Container[int] = ()) -> str:
        """Return the main text, one block per line, excluding subtrees whose digest is in ``without``.

        If the page has article markup, only article text is returned. Otherwise, link-only blocks are dropped
        as navigation.
        """
        pieces = self._pieces.copy()
        for subtree in self.subtrees:
            if subtree.digest in without:
                pieces[subtree.first : subtree.end] = [(_BREAK, pieces[0][1])] * (
                    subtree.end - subtree.first
                )
        if any(subtree.in_article for subtree in self.subtrees):
            blocks = "".join(
                text if parent.in_article else _BREAK for text, parent in pieces
            ).split(_BREAK)
        else:
            all_blocks = "".join(text for text, _ in pieces).split(_BREAK)
            unlinked = "".join(
                text for text, parent in pieces if text == _BREAK or not parent.in_link
            ).split(_BREAK)
            block_pairs = zip(all_blocks, unlinked, strict=True)
            blocks = [
                block
                for block, non_link in block_pairs
                if block == non_link or re.search(r"\w", non_link)
            ]
        return "\n".join(filter(None, (" ".join(block.split()) for block in blocks)))

    def _add_text(self, text: str) -> None:
        parent = self._open[-1]
        if not parent.dropped:
            text = unescape(text)
            self._pieces.append((text, parent))
            if text and not text.isspace():
                parent.content.append(text.strip())

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            if tag != "br" and self._open_tags["p"]:
                self._end("p")
            if tag in IMPLIED_END_TAGS:
                self._end_sibling(*IMPLIED_END_TAGS[tag])
            if not self._open[-1].dropped:
                self._pieces.append((_BREAK, self._open[-1]))
        if (
            tag in VOID_TAGS
            or attributes == "/"
            or attributes.endswith((" /", '"/', "'/"))
        ):
            return
        parent = self._open[-1]
        is_article = tag in ("article", "main")
        is_article_header = tag == "header" and parent.in_article
        # Keep <main> even under a dropped parent: some sites wrap the whole page in a form or a sidebar-named element.
        dropped = (parent.dropped and tag != "main") or (
            tag in BOILERPLATE_TAGS and not is_article_header
        )
        if attributes and not dropped and tag not in ("html", "body", "main"):
            dropped, is_article = _classify_attributes(
                attributes, is_article or is_article_header
            )
        content = [] if tag in BLOCK_TAGS else parent.content
        in_article = parent.in_article or is_article
        in_link = parent.in_link or tag == "a"
        self._open.append(
            _Element(tag, len(self._pieces), dropped, in_article, in_link, content)
        )
        self._open_tags[tag] += 1

    def _end_sibling(self, siblings: set[str], containers: set[str]) -> None:
        if any(self._open_tags[tag] for tag in siblings):
            nearest = next(
                elem.tag
                for elem in reversed(self._open)
                if elem.tag in siblings or elem.tag in containers
            )
            if nearest in siblings:
                self._end(nearest)

    def _end(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close() != tag:
                pass

    def _close(self) -> str:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element.tag in BLOCK_TAGS and element.content:
            digest = (
                xxh3_64_intdigest(
                    _BREAK.join([element.tag, *element.content]), element.in_article
                )
                >> 1
            )
            self.subtrees.append(
                Subtree(digest, element.first, len(self._pieces), element.in_article)
            )
            self._pieces.append((_BREAK, element))
            if self._open:
                self._open[-1].content.append(str(digest))
        return element.tag


def _classify_attributes(attributes: str, is_article: bool) -> tuple[bool, bool]:
    """Classify an element by its attributes, returning ``(is_boilerplate, is_article)``."""
    values = {
        name: "".join(quoted)
        for name, *quoted in _ATTRIBUTE.findall(attributes.lower())
    }
    display_none = re.search("display: *none", values.get("style", ""))
    if display_none or "hidden" in values or values.get("aria-hidden") == "true":
        return True, False
    is_article = (
        is_article
        or values.get("role") in ("main", "article")
        or values.get("itemprop") == "articlebody"
    )
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    # Ignore names such as has-sidebar or tag-social, which describe the page rather than the element.
    words = set(
        re.findall(
            "[a-z]+", re.sub(r"\b(has|no|with|without|tag|category)[-_]\S*", "", names)
        )
    )
    return (
        not BOILERPLATE_KEYWORDS.isdisjoint(
            words - {"header"} if is_article else words
        ),
        is_article,
    )
