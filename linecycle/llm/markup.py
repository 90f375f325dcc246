"""Strip HTML markup from a web page, converting text blocks to lines and layout tags to blank lines.

Newlines in the source are ignored because many pages are served as a single line. Instead, each text block produces
a line, each layout tag produces a blank line, and elements that the markup identifies as boilerplate produce no text.
"""

import html
import re
from collections import Counter
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^<>]*/>|.*?(?:</(?P=raw)\b[^>]*>?|\Z))
      | <(?P<closes>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
      | <[!?/][^>]*>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_LONG_CHARREF_PATTERN = re.compile(r"(?<=&#)[0-9]{9,}")

_PROSE_TAGS = frozenset("p h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    "br hr li ul ol dl dt dd tr td th pre blockquote caption figcaption summary".split()
)
_LAYOUT_TAGS = frozenset(
    "body div section table figure details center address header footer nav aside form".split()
)
_ARTICLE_TAGS = frozenset({"article", "main"})
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a li dt dd tr td th option".split())
_BOILERPLATE_TAGS = frozenset(
    "nav aside footer form menu dialog button select svg template".split()
)
# Keywords in a class, id or role that indicate boilerplate. Wrapper modifiers (has-, with-, no-) do not count.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"""(?<![a-z])(?<!has-)(?<!with-)(?<!no-)
    (?:nav|navbar|navigation|menu|breadcrumbs?|pagination|masthead|banner|footer|contentinfo|sidebar|complementary
      |related|share|social|cookies?|consent|notice|popup|modal|dialog|newsletter|subscribe|signup|login
      |ads?|adverts?|advertisement|sponsor|sponsored|promo|comments?|replies|reply)
    (?![a-z])""",
    re.VERBOSE,
)
_HEADER_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?<!entry-)(?<!post-)(?<!article-)header(?![a-z])"
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Line(NamedTuple):
    """A block's text and its priority (``standing``): 2 inside ``article``, else 1 inside ``main``, else 0."""

    text: str
    standing: int = 0


def parse_page_lines(page: str, article_gap: int) -> list[Line]:
    """Parse possibly malformed HTML into lines in linear time. Article boundaries emit ``article_gap`` blank lines."""
    reader, position = _LineReader(article_gap), 0
    for match in _MARKUP_PATTERN.finditer(page):
        reader.read(page[position : match.start()])
        position = match.end()
        if match["closes"]:
            reader.close(match["tag"].lower())
        elif match["tag"]:
            reader.open(match["tag"].lower(), match["attributes"].lower())
    reader.read(page[position:])
    reader.end_line()
    return reader.lines


class _LineReader:
    def __init__(self, article_gap: int) -> None:
        self.lines: list[Line] = []
        self._article_gap = article_gap
        self._stack: list[str] = []
        self._open: Counter[str] = Counter()
        self._furniture_depth: int | None = None
        self._pieces: list[str] = []
        self._linked_chars = 0

    def read(self, raw_text: str) -> None:
        if raw_text and self._furniture_depth is None:
            self._pieces.append(_unescape_html(raw_text))
            if self._open["a"]:
                self._linked_chars += len(self._pieces[-1].strip())

    def open(self, tag: str, attributes: str) -> None:
        if self._break_at(tag) and tag != "br":
            self._unwind("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._stack[-1:] == [tag]:
            self._unwind(tag)
        if tag in _VOID_TAGS or (tag == "svg" and attributes.endswith("/")):
            return
        if self._furniture_depth is None:
            if self._is_furniture(tag, attributes):
                self._furniture_depth = len(self._stack)
        elif tag == "main" or (
            tag in ("article", "h1") and self._stack[self._furniture_depth] == "form"
        ):
            # The element classified as boilerplate actually wraps the whole page.
            self._furniture_depth = None
        self._stack.append(tag)
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        self._break_at(tag)
        was_in_boilerplate = self._furniture_depth is not None
        self._unwind(tag)
        if was_in_boilerplate:
            self._break_at(tag)

    def end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            is_menu = 2 * self._linked_chars > len(text) and not any(
                self._open[tag] for tag in _PROSE_TAGS
            )
            if not is_menu:
                self.lines.append(Line(text, self._standing()))
            elif not self._open["article"]:
                self.lines.append(Line(""))
        self._pieces, self._linked_chars = [], 0

    def _break_at(self, tag: str) -> bool:
        """End the line at a block-level tag and emit the tag's blank lines. Return whether the tag is block-level."""
        is_block = tag in _BLOCK_TAGS or tag in _LAYOUT_TAGS or tag in _ARTICLE_TAGS
        if is_block and self._furniture_depth is None:
            self.end_line()
            if tag in _ARTICLE_TAGS and not self._open["article"]:
                self.lines += [Line("")] * self._article_gap
            elif tag in _LAYOUT_TAGS and not self._open["article"]:
                self.lines.append(Line(""))
        return is_block

    def _unwind(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its unclosed descendants."""
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            closed_tag = self._stack.pop()
            self._open[closed_tag] -= 1
            if len(self._stack) == self._furniture_depth:
                self._furniture_depth = None
            elif closed_tag == "article" and not self._open["article"]:
                self.lines += [Line("")] * self._article_gap

    def _is_furniture(self, tag: str, attributes: str) -> bool:
        if tag in _BOILERPLATE_TAGS or (tag == "header" and not self._standing()):
            return True
        if not attributes or tag in ("html", "body", "main"):
            return False
        values = {
            name: value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        if "hidden" in values or _HIDDEN_STYLE_PATTERN.search(values.get("style", "")):
            return True
        # Ignore heading ids, which repeat the heading text, and syntax-highlighting classes inside code.
        names = " ".join(
            values.get(name, "")
            for name in (
                "class",
                "role",
                *([] if tag in _PROSE_TAGS - {"p"} else ["id"]),
            )
        )
        if self._open["pre"] or self._open["code"]:
            return False
        return bool(
            _BOILERPLATE_NAME_PATTERN.search(names)
            or (not self._standing() and _HEADER_NAME_PATTERN.search(names))
        )

    def _standing(self) -> int:
        return 2 if self._open["article"] else min(self._open["main"], 1)


def _unescape_html(raw_text: str) -> str:
    if "&" not in raw_text:
        return raw_text
    # Python rejects integer strings with thousands of digits. Eight digits already exceed the maximum code point.
    return html.unescape(
        _LONG_CHARREF_PATTERN.sub(
            lambda match: match[0].lstrip("0")[:8] or "0", raw_text
        )
    )
