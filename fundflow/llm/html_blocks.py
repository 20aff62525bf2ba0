"""Parse HTML into text blocks, each with its position in the element tree and features derived from the markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Tags grouped by how HTML treats them.
_RAW_TEXT = "script style title textarea noscript iframe noembed noframes".split()
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark nobr picture q rp rt ruby s "
    "samp small source span strike strong sub sup time tt u var wbr".split()
)
_NON_PROSE_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_PROSE_CONTAINER_TAGS = frozenset(
    "blockquote dl figure li ol table tbody tr ul".split()
)
# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
}

# Tags and class, id or role keywords that indicate boilerplate or article content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright dialog disclaimer discussion footer gdpr header login masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies "
    "reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_ARTICLE_WORDS = frozenset("article articlebody content entry main post story".split())
_TITLE_WORDS = frozenset(["header"])
_MAX_ANCESTOR_LEVELS = 4

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    rf"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
        |(?P<raw>{"|".join(_RAW_TEXT)})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z))
        |(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
        |[!?/][^>]*+>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Modifier classes such as "has-sidebar" or "tag-social" do not indicate the element's own role.
_MODIFIER_CLASS = re.compile(r"\b(?:has|no|with|without|tag|category)[-_]\S+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with its own and inherited flags."""

    name: str = ""
    parent: "Element | None" = None
    #: The nearest block-level ancestor of an inline element.
    box: "Element | None" = None
    depth: int = 0
    in_article: bool = False
    in_surroundings: bool = False
    in_link: bool = False
    hidden: bool = False
    #: Keywords extracted from the element's tag, class, id and role.
    kind: frozenset[str] = frozenset()


@dataclass(slots=True)
class Block:
    """Text between block-level tags, with the fractions of its characters in links, articles and boilerplate."""

    text: str
    box: Element
    link_share: float
    article_share: float
    surroundings_share: float


def parse_blocks(html: str) -> list[Block]:
    """Return the visible blocks in document order, with character references decoded and whitespace collapsed."""
    parser, position = _PageParser(), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            parser.add_text(html[position : markup.start()])
        position = markup.end()
        _, closing, name, attributes = markup.groups()
        if closing:
            parser.close(name.lower())
        elif name:
            parser.open(name.lower(), attributes)
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks


def in_core(blocks: list[Block]) -> list[bool]:
    """Return whether each block is inside the page's main content element.

    The container with the most direct text is selected, then expanded to an enclosing ``article``, to its parent if
    the text continues in siblings of the same kind, and to a nearby ancestor that also contains the title.
    """
    block_counts = Counter(block.box for block in blocks)
    scores = Counter()
    for block in blocks:
        container = (
            block.box.parent
            if block_counts[block.box] == 1 or block.box.name == "p"
            else block.box
        )
        while (
            container
            and container.name in _PROSE_CONTAINER_TAGS
            and container.depth > block.box.depth - _MAX_ANCESTOR_LEVELS
        ):
            container = container.parent
        scores[container or block.box] += (
            len(block.text) * (1 - block.link_share) * (1 - block.surroundings_share)
        )
    top_candidate = max(scores, key=scores.get)

    ancestors = _ancestors(top_candidate)
    siblings = [
        other
        for other in +scores
        if other.parent is top_candidate.parent and other.kind == top_candidate.kind
    ]
    titles = [
        block.box
        for block in blocks
        if block.box.name == "h1" and not block.surroundings_share
    ]
    title_ancestors = {element for title in titles for element in _ancestors(title)}
    if top_candidate.in_article:
        # A heading that shares only the page root with a marked article is the site title, not the article title.
        title_ancestors = {
            element
            for element in title_ancestors
            if element.name not in ("", "html", "body")
        }
    root_candidates = [
        (
            top_candidate.parent
            if top_candidate.kind and len(siblings) > 1
            else top_candidate
        ),
        next(
            (element for element in ancestors if element.name == "article"),
            top_candidate,
        ),
        next(
            (element for element in ancestors if element in title_ancestors),
            top_candidate,
        ),
    ]
    in_content = {
        None: False,
        min(root_candidates, key=lambda element: element.depth): True,
    }
    for element in block_counts:
        path = []
        while element not in in_content:
            path.append(element)
            element = element.parent
        in_content.update(dict.fromkeys(path, in_content[element]))
    return [in_content[block.box] for block in blocks]


def _ancestors(element: Element) -> list[Element]:
    """Return the element and up to ``_MAX_ANCESTOR_LEVELS`` of its ancestors, nearest first."""
    ancestors = [element]
    while ancestors[-1].parent and len(ancestors) <= _MAX_ANCESTOR_LEVELS:
        ancestors.append(ancestors[-1].parent)
    return ancestors


def tree_distance(first: Element, second: Element, max_distance: int) -> int:
    """Return the number of tree edges between two elements, capped at ``max_distance``."""
    for distance in range(max_distance):
        if first is second:
            return distance
        first, second = (
            (first.parent, second)
            if first.depth > second.depth
            else (first, second.parent)
        )
    return max_distance


class _PageParser:
    """Parser that tracks open elements and buffered text. Tolerates missing and unmatched end tags."""

    def __init__(self):
        self.current, self.opened = Element(), Counter()
        self.pieces: list[tuple[str, Element]] = []
        self.blocks: list[Block] = []

    def add_text(self, text: str) -> None:
        if not self.current.hidden:
            # Truncate numeric references to stay under Python's int parsing limit; eight digits are still out of range.
            self.pieces.append(
                (
                    (
                        unescape(_LONG_CHAR_REF.sub(r"&#\1", text))
                        if "&" in text
                        else text
                    ),
                    self.current,
                )
            )

    def open(self, name: str, attributes: str) -> None:
        is_inline = name in _INLINE or name in _NON_PROSE_TAGS
        if not is_inline and not self.current.hidden:
            self.end_block()
        if (
            name in _VOID
            or attributes.endswith("/")
            and (self.current.hidden or name in _NON_PROSE_TAGS)
        ):
            return
        if (
            not is_inline
            and (self.current.box or self.current).name == "p"
            and not self.current.hidden
        ):
            self.close("p")
        elif name == "p" and self.current.name == "p":
            self.close("p")
        if name in _IMPLIED_END_TAGS:
            self._end_implied(*_IMPLIED_END_TAGS[name])
        self.current = _create_child(self.current, name, attributes, is_inline)
        self.opened[name] += 1

    def close(self, name: str) -> None:
        if name not in _INLINE and not self.current.hidden:
            self.end_block()
        remaining = self.opened[name] - 1
        while self.opened[name] > remaining >= 0:
            self.opened[self.current.name] -= 1
            self.current = self.current.parent

    def end_block(self) -> None:
        fragments, self.pieces = self.pieces, []
        if not fragments or not (
            text := " ".join("".join(fragment for fragment, _ in fragments).split())
        ):
            return
        total = links = article = boilerplate = 0
        for fragment, element in fragments:
            length = len(fragment.strip())
            total += length
            links += length * element.in_link
            article += length * element.in_article
            boilerplate += length * element.in_surroundings
        self.blocks.append(
            Block(
                text,
                element.box or element,
                links / total,
                article / total,
                boilerplate / total,
            )
        )

    def _end_implied(self, tags_to_close: set[str], boundary_tags: set[str]) -> None:
        element = (
            self.current if any(self.opened[name] for name in tags_to_close) else None
        )
        while element and element.name not in boundary_tags:
            if element.name in tags_to_close:
                return self.close(element.name)
            element = element.parent


def _create_child(
    parent: Element, name: str, attributes: str, is_inline: bool
) -> Element:
    article = parent.in_article
    boilerplate = parent.in_surroundings
    hidden = parent.hidden or name in _NON_PROSE_TAGS
    keywords = (
        {name}
        if name in _BOILERPLATE_TAGS or name in _ARTICLE_WORDS or name == "section"
        else set()
    )
    if attributes and name not in ("html", "body"):
        attrs = {
            key.lower(): "".join(value)
            for key, *value in _ATTRIBUTE.findall(attributes)
        }
        hidden = (
            hidden
            or "hidden" in attrs
            or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
        )
        attr_text = " ".join(
            attrs.get(key, "") for key in ("class", "id", "role", "itemprop")
        )
        keywords.update(
            word.lower()
            for word in _NAME_WORD.findall(_MODIFIER_CLASS.sub("", attr_text))
        )

    if keywords:
        hints = {
            word
            for word in keywords
            if word in _BOILERPLATE_WORDS or word == name and word in _BOILERPLATE_TAGS
        }
        if article and hints == _TITLE_WORDS:
            # An article's header contains both its title and boilerplate, so rely on block features to separate them.
            article = False
        elif hints and name != "main":
            article, boilerplate = False, True
        elif (
            name == "main"
            or keywords & _ARTICLE_WORDS
            and (not boilerplate or _only_in_form(parent))
        ):
            article, boilerplate = True, False
    block_parent = (parent.box or parent) if is_inline else None
    in_link = parent.in_link or name == "a"
    return Element(
        name,
        parent,
        block_parent,
        parent.depth + 1,
        article,
        boilerplate,
        in_link,
        hidden,
        frozenset(keywords),
    )


def _only_in_form(element: Element) -> bool:
    """Return whether the element is a form directly under ``body``. Some sites wrap the whole page in one."""
    return element.name == "form" and element.parent.name == "body"
