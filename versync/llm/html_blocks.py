"""Cuts a web page into leaf blocks of text, each with the features that tell article from surroundings."""

from __future__ import annotations

import html
import re
from collections.abc import Container
from dataclasses import dataclass

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*'|["'])*+)>?""", re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"display\s*:\s*none|\bhidden\b(?!\s*=\s*.?false)", re.IGNORECASE)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements that stand in the line of text; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q ruby s samp small "
                   "span strike strong sub sup time tt u var wbr img br "
                   "math semantics maction merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace "
                   "msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never text of the page.  Browsers read no tags in the raw ones, so without
# an end tag those reach to the end of the page; the others hide only what their own end tag encloses.
RAW = frozenset("script style title textarea noframes iframe".split())
UNSEEN = frozenset("template select object canvas".split())
# Drawings and the source of formulas: the tags of ordinary text end them too.
DRAWN = frozenset("svg annotation annotation-xml".split())
_AFTER_DRAWN = re.compile(
    r"</(?:svg|annotation|annotation-xml)(?![^\s/>])[^>]*>?|(?=</?(?:svg|math|semantics|address|article|aside|b|big|blockquote|body|br|center|code|"
    r"dd|details|div|dl|dt|em|figcaption|figure|footer|form|h[1-6]|header|hr|html|i|img|li|main|nav|ol|p|pre|section|small|span|strike|"
    r"strong|sub|sup|table|tbody|td|th|tr|tt|u|ul|var)(?![^\s/>]))", re.IGNORECASE)
# Elements that end an open one of the same kind.
CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}}
_PHRASES = re.compile("cookie|subscribe|newsletter|copyright|all rights|sign in|log in|share|advert|sponsor|privacy|reply", re.IGNORECASE)


@dataclass(slots=True)
class Block:
    text: str
    above: frozenset[str]
    own: tuple[str, ...]


def _element_features(tag: str, attributes: str) -> list[str]:
    """The tag, and the single words of its class, id and role."""
    found = [] if tag in ("div", "html", "body") or tag in INLINE else [f"<{tag}>"]
    if attributes:
        for groups in _NAMES.findall(attributes):
            found += [part.lower() for part in _PART.findall("".join(groups))]
        if _HIDDEN.search(attributes):
            found.append("<hidden>")
    return found


def _text_features(text: str, linked: int) -> tuple[str, ...]:
    """Length, links, sentence marks and stock phrases."""
    words = text.count(" ") + 1
    found = ["words:" + ("1" if words < 3 else "3" if words < 10 else "10" if words < 30 else "30"),
             "links:" + ("none" if not linked else "some" if 2 * linked < len(text) else "most"),
             "sentence" if text[-1] in ".!?…\"”:" else "no sentence"]
    if "©" in text:
        found.append("©")
    if words < 30:
        found += {f"says {phrase.lower()}" for phrase in _PHRASES.findall(text)}
    return tuple(found)


def _ends(page: str, tag: str) -> dict[int, int]:
    """Where each element of that kind starts and ends; those without an end tag of their own are left out."""
    found, opened = {}, []
    for token in re.finditer(rf"<(/?){tag}(?![^\s/>])[^>]*>?", page, re.IGNORECASE):
        if not token[1]:
            if not token[0].endswith("/>"):
                opened.append(token.start())
        elif opened:
            found[opened.pop()] = token.end()
    return found


def blocks(page: str, features: Container[str] | None = None) -> list[Block]:
    """The page's blocks with text, in order: references decoded, white space reduced to single spaces.

    Elements keep only the given ``features`` (default: all), so that pages with many open elements stay small.

    Unclosed, crossed and cut-off tags are taken as browsers take them, roughly: a paragraph or list
    item ends the last one, an end tag closes everything inside its element.
    """
    out: list[Block] = []
    root: frozenset[str] = frozenset()
    stack: list[tuple[str, frozenset[str]]] = [("", root)]
    open_tags: dict[str, int] = {}
    pieces: list[str] = []
    unseen: dict[str, dict[int, int]] = {}
    linked = at = 0

    def flush() -> None:
        nonlocal linked
        if pieces:
            if text := " ".join(html.unescape("".join(pieces)).split()):
                out.append(Block(text, stack[-1][1], _text_features(text, linked)))
            pieces.clear()
        linked = 0

    def close(until: int) -> None:
        while len(stack) > until:
            open_tags[stack.pop()[0]] -= 1

    while at < len(page):
        token = _TOKEN.search(page, at)
        if (end := token.start() if token else len(page)) > at:
            pieces.append(page[at:end])
            if open_tags.get("a"):
                linked += end - at
        if not token:
            break
        at = token.end()
        if not (tag := (token[2] or "").lower()):
            continue
        if not token[1] and not token[3].endswith("/"):
            if tag in RAW:
                ends = re.compile(f"</{tag}[^>]*>?", re.IGNORECASE).search(page, at)
                at = ends.end() if ends else len(page)
                continue
            if tag in DRAWN:
                ends = _AFTER_DRAWN.search(page, at)
                at = ends.end() if ends else at
                continue
            if tag in UNSEEN:
                if tag not in unseen:
                    unseen[tag] = _ends(page, tag)
                if token.start() in unseen[tag]:
                    at = unseen[tag][token.start()]
                    continue
        if tag not in INLINE:
            flush()
        elif tag in ("br", "mtd"):
            pieces.append(" ")
        if token[1]:
            if open_tags.get(tag):
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag))
        elif tag not in EMPTY:
            if (ended := CLOSING.get(tag)) and any(open_tags.get(t) for t in ended):
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i][0] in ended:
                        close(i)
                        break
                    if stack[i][0] not in INLINE and stack[i][0] not in CLOSING:
                        break
            above = stack[-1][1]
            own = [name for name in _element_features(tag, token[3]) if features is None or name in features]
            stack.append((tag, above if above.issuperset(own) else above.union(own)))
            open_tags[tag] = open_tags.get(tag, 0) + 1
    flush()
    return out
