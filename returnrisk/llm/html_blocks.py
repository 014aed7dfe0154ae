"""Split a web page into leaf blocks: runs of text, each with its tag path.

The parser tolerates arbitrarily malformed HTML and runs in time linear in the page length.
"""

import html
import re
from collections import Counter
from typing import NamedTuple

# Inline tags do not split blocks; void tags have no content.
INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = set("area base br col embed hr input link meta param source track".split())
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
    "body": {"head"},
}
# Page regions, each with the tags and the class, id or role keywords that identify it.
# If an element matches several regions, the first one listed takes precedence.
REGIONS = {
    "hidden": ("head svg template", ""),
    "comments": (
        "",
        "comment comments commentlist discussion disqus replies reply responses",
    ),
    "advert": (
        "",
        "ad ads adsense advert advertisement advertising promo sponsor sponsored",
    ),
    "notice": (
        "dialog",
        "alert consent cookie cookies disclaimer gdpr modal notice popup",
    ),
    "form": (
        "button form label select",
        "form login newsletter search signup subscribe",
    ),
    "menu": (
        "menu nav",
        "breadcrumb breadcrumbs menu nav navbar navigation pager pagination",
    ),
    "sidebar": (
        "aside",
        "aside complementary rail related share side sidebar social tags widget",
    ),
    "footer": ("footer", "colophon contentinfo copyright foot footer legal"),
    "header": ("header", "banner head header masthead topbar"),
    "article": ("article", "article entry post story"),
    "main": ("main", "content main"),
}
# Block-level element types and their tags.
BLOCK_TYPES = {
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "item": "dd dt li",
    "cell": "caption td th",
    "quote": "blockquote pre",
    "figure": "figcaption figure",
    "box": "center div section",
}
# A path is a bitmask with one bit for each enclosing region and block type, one for the innermost
# region, and one for the block type of the block's own element.
PATH_LABELS = [*REGIONS, *BLOCK_TYPES]
PATH_BITS = 2 * len(PATH_LABELS)
ANCESTOR_BITS = {label: 1 << i for i, label in enumerate(PATH_LABELS)}
INNERMOST_BITS = {
    label: bit << len(PATH_LABELS) for label, bit in ANCESTOR_BITS.items()
}

_MARKUP_PATTERN = re.compile(
    r"<(?:!--(?:-?>|.*?(?:-->|\Z))"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|[!?][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_NAME_ATTR_PATTERN = re.compile(
    r"""\b(?:class|id|role)\s*=\s*("[^"]*|'[^']*|[^\s>]*)""", re.IGNORECASE
)
_HIDDEN_ATTR_PATTERN = re.compile(
    r"""\shidden(?:\s*=|\s*$)|display\s*:\s*none|aria-hidden=.true""", re.IGNORECASE
)
_LONG_CHARREF_PATTERN = re.compile(r"&#0*+([0-9]{0,8})[0-9]*(?<=[0-9]{9})")
_REGION_BY_TAG = {
    tag: ANCESTOR_BITS[name]
    for name, (tags, _) in REGIONS.items()
    for tag in tags.split()
}
_REGION_BY_KEYWORD = {
    w: ANCESTOR_BITS[name]
    for name, (_, keywords) in REGIONS.items()
    for w in keywords.split()
}
_BLOCK_TYPE_BY_TAG = {
    tag: ANCESTOR_BITS[name]
    for name, tags in BLOCK_TYPES.items()
    for tag in tags.split()
}


class Block(NamedTuple):
    """A run of text. ``climbed`` is the number of DOM levels exited since the previous block."""

    text: str
    path: int
    link_characters: int
    depth: int
    climbed: int
    parent: int


class _Element(NamedTuple):
    tag: str
    number: int
    around: int
    region: int
    shape: int


def _region(tag: str, attributes: str) -> int:
    region_mask = _REGION_BY_TAG.get(tag, 0)
    if attributes and tag not in ("html", "body"):
        for word in re.findall(
            "[A-Z]?[a-z]+|[A-Z]+", " ".join(_NAME_ATTR_PATTERN.findall(attributes))
        ):
            region_mask |= _REGION_BY_KEYWORD.get(word.lower(), 0)
        if _HIDDEN_ATTR_PATTERN.search(attributes):
            region_mask |= ANCESTOR_BITS["hidden"]
    return region_mask & -region_mask


def _unescape(text: str) -> str:
    # Truncate long numeric references: Python rejects integers with thousands of digits, and
    # eight digits already exceed the largest code point.
    return (
        html.unescape(_LONG_CHARREF_PATTERN.sub(r"&#0\1", text))
        if "&" in text
        else text
    )


def leaf_blocks(page: str) -> list[Block]:
    """Return the page's blocks in order, with entities decoded and whitespace collapsed."""
    blocks = []
    fragments = []
    link_chars = 0
    in_link = False
    stack = [_Element("", 0, 0, 0, 0)] * 2
    open_tags = Counter()
    min_depth = 2
    tokens = iter([*_MARKUP_PATTERN.split(page), None, "/", "end of page", ""])
    for element_id, (text, _, closing, tag, attributes) in enumerate(
        zip(*[tokens] * 5), start=1
    ):
        if text:
            fragments.append(_unescape(text))
            link_chars += in_link * len(fragments[-1])
        if not tag:
            continue
        if (tag := tag.lower()) in INLINE_TAGS:
            in_link = not closing if tag == "a" else in_link
            continue

        if fragments:
            if text := " ".join("".join(fragments).split()):
                element = stack[-1]
                levels_up = (blocks[-1].depth if blocks else min_depth) - min_depth
                path = element.around | (element.region | element.shape) << len(
                    PATH_LABELS
                )
                blocks.append(
                    Block(
                        text, path, link_chars, len(stack), levels_up, stack[-2].number
                    )
                )
                min_depth, in_link = len(stack), False
            fragments, link_chars = [], 0
        if closing:
            target_count = open_tags[tag] - 1
            while open_tags[tag] > target_count >= 0:
                open_tags[stack.pop().tag] -= 1
            min_depth = min(min_depth, len(stack))
        elif tag not in VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            while stack[-1].tag == "p" or stack[-1].tag in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                open_tags[stack.pop().tag] -= 1
            min_depth = min(min_depth, len(stack))
            parent = stack[-1]
            region = _region(tag, attributes)
            block_type = _BLOCK_TYPE_BY_TAG.get(tag, 0)
            ancestor_mask = parent.around | region | block_type
            stack.append(
                _Element(
                    tag, element_id, ancestor_mask, region or parent.region, block_type
                )
            )
            open_tags[tag] += 1
    return blocks
