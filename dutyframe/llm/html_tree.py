"""Pages as trees of blocks: tags become labels, and text between two block tags one leaf.

Broken markup is read as browsers do: paragraphs, list items and table cells end where the
next begins, stray end tags are ignored, and what is open at the end is closed.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape

#: Elements whose content is never shown as text of the page.
_HIDDEN = "script|style|title|noscript|template|svg|iframe|object|textarea|select|canvas|audio|video"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_HIDDEN})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[a-z/!?][^>]*+(?:>|\Z)""", re.S | re.I)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|itemprop|style|hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: An element of the first kind ends an open one of the same kind, unless a list or table began in between.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}),
         "tr": ({"tr"}, {"table"}), "tbody": ({"thead", "tbody"}, {"table"}), "tfoot": ({"thead", "tbody"}, {"table"})}

#: Elements and words in class, id or role that mark parts around an article.
SIDE_TAGS = set("nav footer aside form menu dialog button".split())
SIDE_WORDS = set("""ad ads adsense advert advertisement advertising alert aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie
cookies dialog disclaimer disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice notices overlay pager pagination popup promo promotion
recommended related replies respond search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget""".split())
DEEPEST = 60


@lru_cache(maxsize=20_000)
def label(tag: str, attributes: str) -> str:
    """The tag with its first class or id; ``!`` after it marks a side part, ``*`` a main part."""
    found = {}
    for name, value in _ATTRIBUTE.findall(attributes):
        found.setdefault(name.lower(), value.strip("\"'").lower())
    words = re.findall(r"[a-z]+", " ".join(found.get(n, "") for n in ("class", "id", "role")))
    if tag in SIDE_TAGS or "hidden" in found or re.search(r"display\s*:\s*none", found.get("style", "")) or SIDE_WORDS.intersection(words):
        mark = "!"
    else:
        mark = "*" if tag in ("article", "main") or found.get("role") in ("main", "article") or found.get("itemprop") == "articlebody" else ""
    name = "" if mark == "*" else next(iter(re.findall(r"[a-z]+", found.get("class") or found.get("id") or "")), "")
    return f"{tag}.{name}{mark}" if name else tag + mark


class Node:
    """An element (``kids``) or, under the label ``#``, a text slot (``data``)."""

    __slots__ = ("label", "many", "seen", "kids", "data")

    def __init__(self, name: str, kids: list | None = None, data=None, many: bool = False, seen: int = 1):
        self.label, self.kids, self.data, self.many, self.seen = name, kids, data, many, seen


def parse(html: str) -> tuple[Node, list[tuple[str, int]]]:
    """The tree of a page, and its text blocks with the number of characters in links.

    A leaf's data is the list of numbers of its blocks.
    """
    root = Node("", [])
    stack, blocks, pieces = [("", root)], [], []
    at = links = in_link = 0
    skipped, depth = None, 0

    def flush() -> None:
        nonlocal links
        if pieces:
            text = " ".join("".join(pieces).split())
            if text:
                stack[-1][1].kids.append(Node("#", data=[len(blocks)]))
                blocks.append((text, min(links, len(text))))
            pieces.clear()
        links = 0

    def add(text: str) -> None:
        nonlocal links
        text = unescape(text) if "&" in text else text
        pieces.append(text)
        links += len(text) if in_link else 0

    for token in _TOKEN.finditer(html):
        if token.start() > at and not skipped:
            add(html[at : token.start()])
        at = token.end()
        tag = token.group(3)
        if not tag:
            continue
        tag, ends = tag.lower(), bool(token.group(2))
        if skipped:  # an inline side part, up to its end tag or the end of its block
            if tag == skipped:
                depth += -1 if ends else 1
            if depth and (tag in INLINE or tag in VOID):
                continue
            skipped = None
            if tag in INLINE:
                continue
        if tag in INLINE:
            if tag == "a":
                in_link = not ends
            if not ends and tag not in VOID and token.group(4) and label(tag, token.group(4)).endswith("!"):
                skipped, depth = tag, 1
            continue
        if tag == "br":
            pieces.append(" ")
            continue
        flush()
        in_link = 0
        if tag in ("html", "head", "body") or tag in VOID:
            continue
        if ends:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == tag:
                    del stack[k:]
                    break
            continue
        if stack[-1][0] == "p":
            stack.pop()
        same, walls = _ENDS.get(tag, ((), ()))
        for k in range(len(stack) - 1, 0, -1) if same else ():
            if stack[k][0] in walls:
                break
            if stack[k][0] in same:
                del stack[k:]
                break
        if len(stack) < DEEPEST:
            node = Node(label(tag, token.group(4)), [])
            stack[-1][1].kids.append(node)
        else:
            node = stack[-1][1]  # deeper elements only separate blocks
        stack.append((tag, node))
    if not skipped:
        add(html[at:])
    flush()
    return root, blocks
