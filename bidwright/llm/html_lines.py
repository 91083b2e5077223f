"""Split an HTML page into lines of visible text, one per block, and classify each by its markup."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Line roles inferred from markup: unknown, boilerplate, or article body text.
UNDECLARED, FURNITURE, PROSE = range(3)

# Standard HTML elements, grouped by their role in a page.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre
    section summary table td th tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PROSE_TAGS = frozenset("blockquote dd dt h1 h2 h3 h4 h5 h6 li p pre td th".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe"
# The open blocks that each start tag implicitly closes, because their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in class, id and role attributes that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer masthead menu nav navbar navigation
    newsletter notice pagination popup promo related share sidebar social sponsor sponsored
    subscribe widget""".split()
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I
)
# Modifier classes such as "has-sidebar" or "tag-social" do not identify the element's role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)-\S*")
_QUOTED = re.compile(r""""[^"]*"|'[^']*'""")
_HIDDEN = re.compile(r"\shidden\b", re.I)
_NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.I)
_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    |<({_RAW_TEXT_TAGS})(?=[\s>]).*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    |<[!?][^>]*+>?""",
    re.I | re.S | re.X,
)


class Line(NamedTuple):
    """A block's text, with HTML entities decoded and whitespace collapsed, and its role."""

    text: str
    role: int


class _Element(NamedTuple):
    name: str = ""
    block: str = ""
    unseen: bool = False
    furniture: bool = False
    in_article: bool = False
    prose: bool = False


def extract_lines(html: str) -> list[Line]:
    """Return the non-empty lines of a page in order. Unclosed and unmatched tags are tolerated.

    If the page has text in an ``article`` or ``main`` element, everything outside is boilerplate.
    """
    blocks = _parse_blocks(html)
    has_article = any(block.in_article and not block.furniture for _, block in blocks)

    def classify(block: _Element) -> int:
        if block.furniture or (has_article and not block.in_article):
            return FURNITURE
        return PROSE if block.prose else UNDECLARED

    return [Line(text, classify(block)) for text, block in blocks]


def _parse_blocks(html: str) -> list[tuple[str, _Element]]:
    stack = [_Element()]
    open_counts = Counter()
    blocks = []
    fragments = []

    def flush_block() -> None:
        if text := " ".join("".join(fragments).split()):
            blocks.append((text, stack[-1]))
        fragments.clear()

    def close_tag(tag: str) -> None:
        target_count = open_counts[tag] - 1
        while open_counts[tag] > target_count >= 0:
            if stack[-1].name in _BLOCK_TAGS:
                flush_block()
            open_counts[stack.pop().name] -= 1

    position = 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position and not stack[-1].unseen:
            fragments.append(unescape(html[position : markup.start()]))
        position = markup.end()
        _, is_end_tag, tag, attributes = markup.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag in _BLOCK_TAGS:
            flush_block()
            close_tag("p")
            while not is_end_tag and stack[-1].block in _IMPLIED_END_TAGS.get(tag, ()):
                close_tag(stack[-1].block)
        if tag in _VOID_TAGS:
            fragments.append(" " if tag == "br" else "")
        elif is_end_tag:
            close_tag(tag)
        elif tag in _BLOCK_TAGS or not attributes.endswith("/"):
            stack.append(_create_element(tag, attributes, stack[-1]))
            open_counts[tag] += 1
    if not stack[-1].unseen:
        fragments.append(unescape(html[position:]))
    flush_block()
    return blocks


def _create_element(tag: str, attributes: str, parent: _Element) -> _Element:
    tokens, hidden = set(), False
    if attributes and tag not in ("html", "body"):
        attr_text = " ".join(
            "".join(value) for value in _NAME_ATTRIBUTE_PATTERN.findall(attributes)
        ).lower()
        tokens = (
            set(re.findall("[a-z]+", _MODIFIER_CLASS_PATTERN.sub("", attr_text)))
            if attr_text
            else tokens
        )
        hidden = _NOT_DISPLAYED.search(attributes) or _HIDDEN.search(
            _QUOTED.sub("", attributes)
        )
    is_header = (tag == "header" or "header" in tokens) and not parent.in_article
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or is_header
        or not tokens.isdisjoint(_BOILERPLATE_NAMES)
    )
    in_article = parent.in_article or tag in ("article", "main")
    # Exempt ``main``: some sites wrap the whole page in a form or a block named after its sidebar.
    is_boilerplate = tag != "main" and (
        parent.furniture or (is_boilerplate and tag in _BLOCK_TAGS)
    )
    return _Element(
        tag,
        block=tag if tag in _BLOCK_TAGS else parent.block,
        unseen=parent.unseen or tag in _HIDDEN_TAGS or bool(hidden),
        furniture=is_boilerplate,
        in_article=in_article,
        prose=in_article and (parent.prose or tag in _PROSE_TAGS),
    )
