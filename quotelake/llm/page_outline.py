"""Parse a page of possibly malformed HTML into text blocks and nested containers, and score the containers."""

import functools
import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# HTML tags grouped by their role in a page.
_RAW_TEXT_TAGS = "script style title textarea noscript template iframe".split()
_BREAK_TAGS = frozenset("br hr".split())
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr head".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = frozenset(
    "nav header footer aside form menu dialog button select svg canvas object audio video".split()
)
_CONTAINER_TAGS = frozenset("html body main article section div td center".split())
_TEXT_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "p pre blockquote address figure figcaption details summary fieldset ul ol li dl dt dd table caption tr th".split()
)
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _TEXT_BLOCK_TAGS
    | frozenset("nav header footer aside form menu dialog".split())
)
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")

# Keywords in a class, id or role that indicate boilerplate, and keywords that indicate main content.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot footer gdpr header login
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related
    replies reply respond share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
# Classes with these prefixes, such as "has-sidebar", describe a state or topic rather than the element itself.
_QUALIFIERS = frozenset("has with no is tag category".split())

_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>{"|".join(_RAW_TEXT_TAGS)})(?![\w-])[^>]*+(?:(?<=/)>|.*?(?:</(?P=raw)\s*>|\Z))
      | (/?)([a-z][\w:-]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | [!?][^>]*+(?:>|\Z)
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")

# Fraction of a container's score propagated to its parent, so the innermost container around the text ranks highest.
_PARENT_SCORE_WEIGHT = 0.7
_BOILERPLATE_WEIGHT = 0.05
_CONTENT_BONUS = 1.3
_MAX_LINK_DENSITY = 0.5
_MAX_PARAGRAPH_LINK_DENSITY = 0.7
_MAX_PATH_DEPTH = 12


class _Tag(NamedTuple):
    step: str
    is_furniture: bool = False
    is_content: bool = False
    is_hidden: bool = False


@functools.lru_cache(maxsize=4096)
def _parse_start_tag(name: str, attribute_text: str) -> _Tag:
    """Parse and classify a start tag. Its path step is the name and first label, with page-specific numbers masked."""
    attributes = {
        key.lower(): "".join(values)
        for key, *values in _ATTRIBUTE.findall(attribute_text)
    }
    labels = " ".join(
        attributes.get(key, "") for key in ("class", "id", "role", "itemprop")
    ).split()
    # Labels on top-level elements, and all but the first label on an article, tend to describe the whole page.
    labels = (
        []
        if name in ("html", "body", "main")
        else labels[:1] if name == "article" else labels
    )
    tokenized_labels = (
        [word.lower() for word in _NAME_WORD.findall(label)] for label in labels
    )
    words = {
        word
        for label in tokenized_labels
        if label and label[0] not in _QUALIFIERS
        for word in label
    }
    is_content = name in ("article", "main") or bool(words & _CONTENT_WORDS)
    number_pattern = (
        r"[0-9]+" if is_content or "class" not in attributes else r"[0-9]{3,}"
    )
    return _Tag(
        step=(
            f"{name}.{re.sub(number_pattern, '#', labels[0].lower())}"
            if labels
            else name
        ),
        is_furniture=name in _BOILERPLATE_TAGS or bool(words & _BOILERPLATE_WORDS),
        is_content=is_content,
        is_hidden="hidden" in attributes
        or bool(_HIDDEN_STYLE.search(attributes.get("style", ""))),
    )


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the page's text blocks from index ``first`` to ``end`` (exclusive)."""

    name: str
    tag: _Tag
    parent: "Element | None" = field(default=None, repr=False)
    depth: int = 0
    first: int = 0
    end: int = 0
    chars: int = 0
    linked_chars: int = 0
    links: int = 0
    earned: float = 0.0
    # Depth of the nearest boilerplate ancestor (including this element), or 0 if there is none.
    furniture_depth: int = 0

    @property
    def path(self) -> str:
        """The normalized path from the body to this element, shared by pages with the same layout."""
        steps, element = [], self
        while (
            element.parent
            and element.name not in ("html", "body")
            and len(steps) < _MAX_PATH_DEPTH
        ):
            steps.append(element.tag.step)
            element = element.parent
        return "/" + "/".join(reversed(steps))

    @property
    def is_furniture(self) -> bool:
        """Whether this is boilerplate, based on its tag or link density. Paragraphs and lists are allowed two links."""
        if self.tag.is_furniture or not self.linked_chars:
            return self.tag.is_furniture
        max_density = (
            _MAX_PARAGRAPH_LINK_DENSITY if self.name == "p" else _MAX_LINK_DENSITY
        )
        return self.linked_chars > max_density * self.chars and (
            self.links > 2 or self.name in _CONTAINER_TAGS
        )

    @property
    def score(self) -> float:
        """The non-link character count, discounted by nesting depth and heavily penalized inside boilerplate."""
        return self.earned * (
            _BOILERPLATE_WEIGHT
            if self.furniture_depth
            else _CONTENT_BONUS**self.tag.is_content
        )


class PageOutline:
    """The text blocks and containers of a page. Tolerates unclosed tags and unmatched end tags."""

    def __init__(self, html: str):
        self._open = [Element("", _Tag(""))]
        self._open_names = Counter()
        self._elements = list(self._open)
        self._blocks: list[tuple[str, Element]] = []
        self._pending: list[str] = []
        self._in_link = False
        self._muted_by: list[str] = []

        text, *tokens = _MARKUP.split(html)
        self._add_text(text)
        for slash, name, attributes, text in zip(
            tokens[1::5], tokens[2::5], tokens[3::5], tokens[4::5]
        ):
            if slash:
                self._end_tag(name.lower())
            elif name:
                self._start_tag(name.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()
        while self._open:
            self._close()
        for element in self._elements[1:]:
            element.furniture_depth = (
                element.depth
                if element.is_furniture
                else element.parent.furniture_depth
            )
        self.containers = [
            element
            for element in self._elements
            if element.name not in _TEXT_BLOCK_TAGS
        ]

    def _add_text(self, text: str) -> None:
        if not self._muted_by and not self._open[-1].tag.is_hidden:
            text = (
                unescape(_OVERLONG_REFERENCE.sub("\ufffd", text))
                if "&" in text
                else text
            )
            self._pending.append(text)
            if self._in_link:
                self._open[-1].linked_chars += len(" ".join(text.split()))

    def _end_block(self) -> None:
        self._muted_by.clear()
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                self._blocks.append((text, self._open[-1]))
                self._open[-1].chars += len(text)
            self._pending.clear()

    def _start_tag(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            self._end_block()
            while self._open[-1].name == "p" or self._open[
                -1
            ].name in _IMPLIED_END_TAGS.get(name, ()):
                self._close()
            parent = self._open[-1]
            tag = _parse_start_tag(name, attributes)
            tag = tag._replace(is_hidden=True) if parent.tag.is_hidden else tag
            self._open.append(
                Element(name, tag, parent, len(self._open), len(self._blocks))
            )
            self._open_names[name] += 1
            self._elements.append(self._open[-1])
        elif name in _BREAK_TAGS:
            self._end_block()
        elif name == "a":
            self._in_link = "href" in attributes.lower()
            self._open[-1].links += self._in_link
        elif name not in _VOID_TAGS and not attributes.endswith("/"):
            tag = _parse_start_tag(name, attributes)
            is_boilerplate = tag.is_furniture and not self._open_names["pre"]
            if is_boilerplate or tag.is_hidden or name in self._muted_by[-1:]:
                self._muted_by.append(name)

    def _end_tag(self, name: str) -> None:
        if name in _BLOCK_TAGS:
            self._end_block()
            if name in _HEADING_TAGS and self._open[-1].name in _HEADING_TAGS:
                name = self._open[-1].name
            if self._open_names[name]:
                while self._close().name != name:
                    pass
        elif name == "a":
            self._in_link = False
        elif name in self._muted_by[-1:]:
            self._muted_by.pop()

    def _close(self) -> Element:
        """Close the innermost open element and propagate its counts and score to its parent."""
        element = self._open.pop()
        self._open_names[element.name] -= 1
        self._in_link = False
        element.end = len(self._blocks)
        non_link_chars = element.chars - element.linked_chars
        element.earned += non_link_chars
        parent = element.parent
        if parent and not element.is_furniture:
            parent.chars += element.chars
            parent.linked_chars += element.linked_chars
            parent.links += element.links
            parent.earned += (
                element.earned
                * (_PARENT_SCORE_WEIGHT if element.name in _CONTAINER_TAGS else 1)
                - non_link_chars
            )
        return element

    def best_container(self) -> Element | None:
        """Return the highest-scoring container. Those inside boilerplate are eligible only if tagged as content."""
        eligible = (
            container
            for container in self.containers
            if container.score > 0
            and (
                not container.furniture_depth
                or (container.tag.is_content and not container.is_furniture)
            )
        )
        return max(eligible, key=lambda container: container.score, default=None)

    def containers_at(self, path: str) -> list[Element]:
        """Return every container at ``path`` if all are tagged as content, otherwise only the highest-scoring one."""
        last_step = path.rpartition("/")[2]
        matches = [
            element
            for element in self.containers
            if element.tag.step.endswith(last_step) and element.path == path
        ]
        if all(element.tag.is_content for element in matches):
            return matches
        return [max(matches, key=lambda container: container.score)]

    def text_of(self, containers: list[Element]) -> str:
        """The blocks of these containers, given in page order, without the furniture inside them."""
        lines, next_block = [], 0
        for container in containers:
            blocks = self._blocks[max(container.first, next_block) : container.end]
            lines += [
                text
                for text, element in blocks
                if element.furniture_depth <= container.depth
            ]
            next_block = max(next_block, container.end)
        return "\n".join(lines)
