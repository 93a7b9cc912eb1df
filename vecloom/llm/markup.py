"""Web pages as trees of blocks: nested lists that a wrapper can be aligned with.

An item is ``[label, optional, kind, body]``. An element's body lists its items. A text
slot's body is ``[texts, characters, characters in links, hash, number]``: the slot stands
for one run of text without a block's edge in it, ``number`` its place in the page.
"""

from __future__ import annotations

import html
import re
import zlib

ELEMENT, SLOT, GROUP = range(3)
DEEPEST = 60  # tags nested deeper only end a run of text

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|xmp|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*>"""
    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^"'>]|"[^"]*"|'[^']*')*+)>""", re.S | re.I)
ATTRIBUTE = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

BLOCKS = set("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hgroup html legend li main menu nav ol p pre section summary table tbody td
    template tfoot th thead tr ul""".split())
#: Elements without text of the page, which may stand inside a sentence.
MUTED = set("audio button canvas datalist iframe math noscript object select svg template textarea video".split())
JUNK_TAGS = set("aside dialog footer form head menu nav".split())
#: An element ends with the start of one of the first kind, unless one of the second lies between.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr", "td", "th"}, {"table"}),
        "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tbody": ({"thead", "tbody", "tr"}, {"table"}), "tfoot": ({"tbody", "tr"}, {"table"})}
#: Words in class, id and role that tell what a block is for.
JUNK_WORDS = set("""ad ads adv advert adverts advertisement advertising alert banner breadcrumb breadcrumbs captcha comment comments commentlist
    complementary consent contentinfo cookie cookies copyright disclaimer discussion disqus dropdown footer login masthead menu menubar modal nav navbar
    navigation newsletter notice notices pager pagination popup promo promoted promotion recommended related replies reply responses search share sharing
    sidebar signup social sponsor sponsored subscribe subscription tagcloud toolbar tooltip widget widgets""".split())
MAIN_WORDS = set("article articlebody content entry main post story".split())

_labels: dict[tuple[str, str], str] = {}


def label(tag: str, rest: str) -> str:
    """The tag, with ``!`` for blocks that are no part of an article and ``*`` for those that say they are its text."""
    key = (tag, rest)
    if key not in _labels:
        if len(_labels) > 50_000:
            _labels.clear()
        words = {w for found in ATTRIBUTE.findall(rest) for w in re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", found).lower())}
        junk = tag in JUNK_TAGS or words & JUNK_WORDS or ("header" in words and not words & MAIN_WORDS)
        _labels[key] = tag + "!" if junk and tag not in ("html", "body", "main") else tag + "*" if words & MAIN_WORDS else tag
    return _labels[key]


class Page:
    """The tree of one page and the texts of its slots."""

    def __init__(self, source: str):
        self.items: list[list] = []
        self.texts: list[str] = []
        self._open: list[tuple[str, list]] = []  # names and items of open elements; muted ones list nothing
        self._run: list[str] = []
        self._linked = self._mute = 0
        self._link: int | None = None
        self._deep: dict[str, int] = {}
        at = 0
        for token in TOKEN.finditer(source):
            if token.start() > at:
                self._text(source[at: token.start()])
            at = token.end()
            if token["tag"]:
                (self._end if token["end"] else self._start)(token["tag"].lower(), token["rest"])
        self._text(source[at:])
        self._cut()

    def _text(self, part: str) -> None:
        if not self._mute and part:
            part = html.unescape(part)
            self._run.append(part)
            if self._link is not None:
                self._linked += len(part.strip())

    def _cut(self) -> None:
        """End the current run of text."""
        if self._run:
            text = " ".join("".join(self._run).split())
            if text:
                where = next((items for _, items in reversed(self._open) if items is not None), self.items)
                where.append(["#", 0, SLOT, [1, len(text), min(self._linked, len(text)), zlib.crc32(text.encode("utf-8", "surrogatepass")) or 1, len(self.texts)]])
                self.texts.append(text)
            self._run, self._linked = [], 0

    def _close(self, to: int) -> None:
        self._cut()
        for name, items in self._open[to:]:
            self._mute -= items is None
        del self._open[to:]
        if self._link is not None and self._link > to:
            self._link = None

    def _start(self, tag: str, rest: str) -> None:
        if tag == "br":
            self._run.append(" ")
        elif tag == "hr":
            self._cut()
        elif tag == "a":
            self._link = len(self._open)
        elif tag in MUTED:
            if not rest.endswith("/") and len(self._open) < 2 * DEEPEST:
                self._open.append((tag, None))
                self._mute += 1
        elif tag in BLOCKS:
            self._cut()
            stops, walls = ENDS.get(tag, ({"p"}, ()))
            for i in range(len(self._open) - 1, -1, -1):
                name = self._open[i][0]
                if name in stops or name == "p":
                    self._close(i)
                    if name != "p" and tag not in ("tr", "tbody", "tfoot"):
                        break
                elif name in walls or not walls:
                    break
            if len(self._open) >= DEEPEST:
                self._deep[tag] = self._deep.get(tag, 0) + 1
                return
            where = next((items for _, items in reversed(self._open) if items is not None), self.items)
            item = [label(tag, rest), 0, ELEMENT, []]
            where.append(item)
            self._open.append((tag, item[3]))

    def _end(self, tag: str, _: str) -> None:
        if tag == "a":
            self._link = None
        elif tag in BLOCKS or tag in MUTED:
            if self._deep.get(tag):
                self._deep[tag] -= 1
                self._cut()
                return
            for i in range(len(self._open) - 1, -1, -1):
                if self._open[i][0] == tag:
                    if tag in MUTED and i == len(self._open) - 1:  # the sentence around it goes on
                        self._open.pop()
                        self._mute -= 1
                    else:
                        self._close(i)
                    break
