"""Split an HTML page into text blocks in a single linear pass that tolerates malformed markup."""

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

# Page zones inferred from the markup, ordered from least to most likely to be main content.
FURNITURE, TITLE_AREA, PAGE, MAIN, ARTICLE = range(-2, 3)

BLOCK_FIELDS = "text: string, link_share: double, stop_share: double, zone: int, heading: int, parent: long"

# Inline elements, and void elements (which have no end tag).
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q "
    "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# End-tag patterns for raw text elements, whose content is neither markup nor page text.
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?![^\s/>])[^>]*+>?", re.IGNORECASE)
    for name in "iframe noembed noframes noscript script style textarea title".split()
}
# Elements that are implicitly closed by the next start tag of the same name.
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())
# Non-semantic containers, which can only be grouped by their attributes.
_GENERIC_CONTAINER_TAGS = frozenset("div section td".split())
# Tags, and keywords in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer menu nav select svg template".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog discussion foot "
    "footer gdpr menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "related replies reply share sharing side sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split()
)
_TITLE_WORDS = frozenset("header masthead".split())
_MAIN_CONTENT_WORDS = frozenset(
    "article articlebody content entry main post story".split()
)
_HEADINGS = {f"h{level}": level for level in range(1, 7)}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z)) | <[!?][^>]*+>?
      | <(/?)([A-Za-z][^\s/>]*+) ((?: =\s*+"[^"]*+" | =\s*+'[^']*+' | [^>] )*+) >?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Modifier classes such as `has-sidebar` or `tag-social` describe content, not the element's role.
_MODIFIER_CLASS = re.compile(r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(
    r"display\s*+:\s*+none|visibility\s*+:\s*+hidden", re.IGNORECASE
)
# Truncate to avoid Python's int parsing limit. Eight digits already exceed the maximum code point.
_NUMERIC_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*+")


@dataclass
class _Element:
    """An HTML element and the zone its own tag implies. `may_wrap` marks a possible layout wrapper."""

    name: str
    number: int
    parent: int
    zone: int = PAGE
    may_wrap: bool = False
    heading: int = 0
    container: int = 0
    has_headline: bool = False


def split_blocks(page: str, stop_words: frozenset[str]) -> list[tuple]:
    """Return the page's non-empty text blocks in document order, with the `BLOCK_FIELDS` schema.

    `heading` is the heading level, or 0 for non-headings. Similar siblings share a `parent`.
    """
    elements, text_runs = _parse_page(page)
    zones = [PAGE]
    for element in elements[1:]:
        zones.append(_nested_zone(zones[element.parent], element.zone))
    blocks = []
    for element, fragments in text_runs:
        words = "".join(text for text, _ in fragments).split()
        if words:
            n_link_chars = sum(
                len("".join(text.split())) for text, is_link in fragments if is_link
            )
            n_stop_words = sum(
                word.lower().strip(".,;:!?") in stop_words for word in words
            )
            densities = n_link_chars / sum(map(len, words)), n_stop_words / len(words)
            context = zones[element.number], element.heading, element.container
            blocks.append((" ".join(words), *densities, *context))
    return blocks


def _nested_zone(parent_zone: int, child_zone: int) -> int:
    if child_zone == TITLE_AREA and parent_zone == PAGE:
        return FURNITURE
    return (
        min(parent_zone, child_zone)
        if min(parent_zone, child_zone) < PAGE
        else max(parent_zone, child_zone)
    )


def _tokenize(page: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield (decoded preceding text, tag name, is end tag, attributes) for each tag."""
    position = 0
    while position < len(page):
        tag = _MARKUP.search(page, position)
        text = page[position : tag.start() if tag else None]
        end_slash, name, attributes = tag.groups("") if tag else ("", "", "")
        position = tag.end() if tag else len(page)
        name = name.lower()
        if name in _RAW_TEXT_END_PATTERNS:
            if not end_slash and not attributes.endswith("/"):
                end_tag = _RAW_TEXT_END_PATTERNS[name].search(page, position)
                position = end_tag.end() if end_tag else len(page)
            name = ""
        yield html.unescape(_NUMERIC_CHAR_REFERENCE.sub(r"&#\1", text)), name, bool(
            end_slash
        ), attributes


def _parse_page(
    page: str,
) -> tuple[list[_Element], list[tuple[_Element, list[tuple[str, bool]]]]]:
    """Return all elements and text runs. A run is an element and its (text, is_link) fragments."""
    elements = [_Element("", 0, 0)]
    stack = [elements[0]]
    open_counts = Counter()
    wrappers = []
    text_runs = []
    fragments = None

    def close_element(name: str) -> bool:
        """Pop the stack through the innermost `name` element and return whether a block ended."""
        ends_block = False
        n_remaining = max(open_counts[name] - 1, 0)
        while open_counts[name] > n_remaining:
            closed = stack.pop()
            open_counts[closed.name] -= 1
            ends_block |= closed.name not in _INLINE_TAGS or closed.zone != PAGE
            if wrappers and wrappers[-1] is closed:
                wrappers.pop()
        return ends_block

    for text, name, is_end_tag, attributes in _tokenize(page):
        if text:
            if fragments is None:
                text_runs.append((stack[-1], fragments := []))
            fragments.append((text, open_counts["a"] > 0))
        if name == "br" and fragments:
            fragments.append((" ", False))
        if name in ("", "br"):
            continue
        if name not in _INLINE_TAGS:
            fragments = None
            close_element("p")
        if (
            is_end_tag or (name in _IMPLICITLY_CLOSED_TAGS and stack[-1].name == name)
        ) and close_element(name):
            fragments = None
        if (
            is_end_tag
            or name in _VOID_TAGS
            or (name != "a" and attributes.endswith("/"))
        ):
            continue
        element = _create_element(name, attributes, len(elements), stack[-1])
        _record_child(stack[-1], name)
        elements.append(element)
        stack.append(element)
        open_counts[name] += 1
        fragments = fragments if element.zone == PAGE else None
        if element.may_wrap:
            wrappers.append(element)
        if name == "main" or (
            name == "h1" and (open_counts["article"] or open_counts["form"])
        ):
            # Ancestors of the main content are layout wrappers, even with a boilerplate class.
            while wrappers:
                wrapper = wrappers.pop()
                wrapper.zone = {"article": ARTICLE, "main": MAIN}.get(
                    wrapper.name, PAGE
                )
    return elements, text_runs


def _record_child(parent: _Element, name: str) -> None:
    """Mark a generic container as main content once it has an `h1` followed by a paragraph."""
    parent.has_headline |= name == "h1"
    if (
        name == "p"
        and parent.has_headline
        and parent.name in _GENERIC_CONTAINER_TAGS
        and parent.zone == PAGE
    ):
        parent.zone = MAIN


def _create_element(
    name: str, attributes: str, index: int, parent: _Element
) -> _Element:
    zone, may_wrap = _classify_zone(name, attributes)
    container_id = (
        parent.container if name in _INLINE_TAGS or name == "li" else parent.number
    )
    if name in _GENERIC_CONTAINER_TAGS:
        is_top_level = parent.name in ("", "html", "body")
        container_id = (
            index
            if is_top_level
            else zlib.crc32(f"{container_id} {attributes}".encode())
        )
    heading_level = _HEADINGS.get(name, parent.heading if name in _INLINE_TAGS else 0)
    return _Element(
        name, index, parent.number, zone, may_wrap, heading_level, container_id
    )


def _classify_zone(name: str, attributes: str) -> tuple[int, bool]:
    if name in ("html", "body"):
        return PAGE, False
    values = {key.lower(): value for key, value in _ATTRIBUTE.findall(attributes)}
    is_hidden = "hidden" in values or _HIDDEN_STYLE.search(values.get("style", ""))
    if is_hidden or name in _BOILERPLATE_TAGS:
        return FURNITURE, False
    # Ignore heading ids, which repeat the heading text and do not indicate its zone.
    keys = (
        ("class", "role") if name in _HEADINGS else ("class", "id", "role", "itemprop")
    )
    identifiers = _MODIFIER_CLASS.sub("", " ".join(values.get(key, "") for key in keys))
    words = {word.lower() for word in _NAME_WORD.findall(identifiers)}
    if name == "form" or words & _BOILERPLATE_WORDS:
        return FURNITURE, True
    if name == "header" or words & _TITLE_WORDS:
        return TITLE_AREA, False
    if name == "article":
        return ARTICLE, False
    is_container = name not in _INLINE_TAGS and name not in _HEADINGS and name != "p"
    return (
        MAIN
        if name == "main" or (is_container and words & _MAIN_CONTENT_WORDS)
        else PAGE
    ), False
