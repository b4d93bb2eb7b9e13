"""Main text of web pages, from the area that tag paths point to.

A page is read as text blocks, each with the path of block elements from the root to it. The blocks of
one path belong to one kind of content, however many there are. Per path, two ratios are
aggregated: text length and punctuation marks, both per block. Each is smoothed over neighbouring
blocks, the two are fused by multiplication, and paths above a share of the page's spread are
content. The innermost element around all of their blocks is the content area, unless the page marks its
article itself. All text of the area is kept, short lists, tables and headings too, and so is a main
heading above it. Of several articles the longest counts; others are teasers or reader comments. Text of
the page's frame (menus, headers, footers, sidebars, adverts, notices, forms, reader comments) is told by
element names, roles and class names, and takes no part. A name doesn't make a frame of an element that
holds the page's article or most of its text, nor of an article's own header, headings, paragraphs and tables.
Names that sections of an article can have too ("discussion", "related-work") count only where the text is made of
links or scraps.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.common import map_texts
from fleetpulse.sources.tables import read_table

#: A comment, declaration, tag or run of text; an unclosed comment or tag runs to the end.
MARKUP = re.compile(r"""<!--.*?(?:-->|$)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*)>?|<|[^<]+""",
                    re.DOTALL)
ATTRIBUTE = re.compile(r"""([^\s"'=/>]+)\s*(?:=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
#: Elements whose content is no text of the page; everything up to the end tag is skipped.
RAW = "script style template noscript textarea svg math iframe object canvas title select".split()
#: Elements that never have content.
VOID = "area base br col embed hr img input link meta source track wbr".split()
#: Elements inside a line of text; they neither end a block nor belong to a path.
INLINE = """a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small
    span strike strong sub sup time tt u var wbr img""".split()
#: Elements, roles, and words in class names and ids of a page's frame.
FRAME_TAGS = "nav header footer aside menu dialog button head".split()
FRAME_ROLES = "navigation banner contentinfo complementary search form menu menubar dialog alert".split()
FRAME_WORDS = """ad ads advert advertisement sponsored sponsor promo banner nav navbar navigation menu breadcrumb
    breadcrumbs header masthead footer sidebar aside widget cookie cookies consent notice notification alert modal popup
    overlay newsletter subscribe subscription signup login share sharing social related recommended comments comment
    discussion disqus replies respond pagination pager toolbar skip""".split()
#: Frame words that parts of an article can be named by.
UNSURE_WORDS = "alert banner discussion header login menu navigation notice notification related share sharing social subscription widget".split()
#: Elements that are text of an article, whatever their name.
TEXT_TAGS = "h1 h2 h3 h4 h5 h6 p table thead tbody tfoot tr td th caption pre blockquote figure figcaption".split()
#: Characters of an average block, outside links, from which text is no scrap.
SCRAP = 40
#: Frame words of elements that can hold more text than the page's content.
LONG_FRAME_WORDS = "cookie cookies consent modal popup overlay comments comment disqus replies respond".split()
#: Starts of class names that tell how a page is laid out or built, not what the element holds.
LAYOUT_NAMES = re.compile(r"(?:^|(?<=\s))(?:(?:has|no|with|without)[_-]\S+|elementor-widget(?=[\s-]|$))")
#: Start tags that end an open paragraph, item or cell of the same kind.
CLOSES = {"li": ["li"], "dt": ["dt", "dd"], "dd": ["dt", "dd"], "tr": ["tr", "td", "th"], "td": ["td", "th"],
          "th": ["td", "th"], "option": ["option"]}
SCOPES = "ul ol dl table article section div main body".split()
PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")
#: Share of the standard deviation of path scores that a content path reaches.
LEAST_SPREAD = 0.3
#: Share of the page's text from which an element is no frame, whatever its name.
MOST_TEXT = 0.75
#: What tells that an element is part of the frame, from none to certain.
CONTENT, UNSURE, NAMED, NAMED_LONG, FRAME = range(5)


def frame_sign(tag: str, attributes: str) -> int:
    """How an element's name, role, class and id tell that it is part of the frame."""
    if tag in FRAME_TAGS:
        return FRAME
    sign = NAMED if tag == "form" else CONTENT
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name in ("class", "id"):
            value = LAYOUT_NAMES.sub("", value)
        words = re.split(r"[\s_-]+", re.sub(r"([a-z])([A-Z])", r"\1-\2", value).lower())
        if name == "role" and words[0] in FRAME_ROLES:
            return FRAME
        if name == "hidden" or name == "aria-hidden" and words[0] == "true":
            return FRAME
        if name in ("class", "id") and tag not in ("html", "body", "main", "article"):
            # side-bar and sideBar are written for sidebar
            if found := NAMES.intersection([*words, *map("".join, pairwise(words))]):
                sign = max(sign, NAMED_LONG if found.intersection(LONG_FRAME_WORDS) else NAMED if found.difference(UNSURE_WORDS) else UNSURE)
    return sign


NAMES = set(FRAME_WORDS)


@dataclass(slots=True)
class Element:
    """A block element; its parent is a place in the page's list of elements, where parents come first."""

    tag: str
    parent: int
    sign: int


def text_blocks(page: str) -> tuple[list[Element], list[tuple[int, str, int]]]:
    """The page's block elements, and (element, text, characters outside links) of every text block.

    Character references are decoded, white space becomes one space, and empty blocks are left out.
    The first element is the page itself.
    """
    elements, blocks, text, stack, at = [Element("", 0, CONTENT)], [], [], [0], 0
    in_link, linked = False, 0

    def close_block() -> None:
        nonlocal in_link, linked
        if words := " ".join("".join(text).split()):
            blocks.append((stack[-1], words, max(0, len(words) - linked)))
        text.clear()
        in_link, linked = False, 0

    while found := MARKUP.match(page, at):
        end, tag, at = found[1], (found[2] or "").lower(), found.end()
        if not tag:
            if not found[0].startswith(("<!", "<?")):
                text.append(html.unescape(found[0]))
                linked += in_link * len(text[-1])
            continue
        if tag in INLINE:
            in_link = not end if tag == "a" else in_link
            continue
        close_block()
        if tag in VOID:
            continue
        if tag in RAW:
            if not end:
                closing = re.compile(rf"</{tag}\b", re.IGNORECASE).search(page, at)
                at = closing.start() if closing else len(page)
            continue
        if end:
            # an end tag closes what is open inside its element; a stray one closes nothing
            open_tags = [elements[i].tag for i in stack]
            if tag in open_tags:
                del stack[len(stack) - 1 - open_tags[::-1].index(tag):]
            continue
        for name in [*CLOSES.get(tag, []), "p"]:
            for i in range(len(stack) - 1, 0, -1):
                if elements[stack[i]].tag == name:
                    del stack[i:]
                    break
                if elements[stack[i]].tag in SCOPES:
                    break
        elements.append(Element(tag, stack[-1], frame_sign(tag, found[3] or "")))
        stack.append(len(elements) - 1)
    close_block()
    return elements, blocks


def inherited(elements: list[Element], own: list[bool]) -> list[bool]:
    """Whether each element or one around it has a property."""
    out = []
    for element, value in zip(elements, own, strict=True):
        out.append(value or bool(out) and out[element.parent])
    return out


def totals_within(elements: list[Element], own: list[int]) -> list[int]:
    """The sum of a number over each element and all elements inside it."""
    out = list(own)
    for i in range(len(elements) - 1, 0, -1):
        out[elements[i].parent] += out[i]
    return out


def smoothed(values: list[float]) -> list[float]:
    """Gaussian weights over two neighbours on each side."""
    weights = [math.exp(-i * i / 2) for i in range(-2, 3)]
    padded = [values[0]] * 2 + values + [values[-1]] * 2
    return [sum(w * padded[i + k] for k, w in enumerate(weights)) / sum(weights) for i in range(len(values))]


def settle_names(elements: list[Element], blocks: list[tuple[int, str, int]]) -> None:
    """Decide the signs that depend on where an element stands and what it holds."""
    article = inherited(elements, [x.tag in ("article", "main") for x in elements])
    if any(x.sign == UNSURE for x in elements):
        own = [[0] * len(elements) for _ in range(3)]
        for i, text, outside in blocks:
            for count, n in zip(own, (1, len(text), outside), strict=True):
                count[i] += n
        many, length, outside = (totals_within(elements, count) for count in own)
    for i, element in enumerate(elements):
        if element.sign == UNSURE:
            element.sign = CONTENT if outside[i] > max(length[i] / 2, SCRAP * many[i]) else NAMED
        if article[element.parent] and (element.tag == "header" or element.tag in TEXT_TAGS and element.sign < FRAME):
            element.sign = CONTENT


def frames(elements: list[Element], blocks: list[tuple[int, str, int]]) -> list[bool]:
    """Whether each element lies in the page's frame.

    A form, or an element named like a frame, can also be wrapped around the content. It is no frame if
    it holds the main element, an article longer than all text outside frames, or most of the text.
    """
    settle_names(elements, blocks)
    if all(x.sign in (CONTENT, FRAME) for x in elements):
        return inherited(elements, [x.sign == FRAME for x in elements])
    certain = inherited(elements, [x.sign == FRAME for x in elements])
    long = inherited(elements, [x.sign >= NAMED_LONG for x in elements])
    named = inherited(elements, [x.sign >= NAMED for x in elements])
    # reader comments and the like count only on a page that has no other text
    left_out = long if any(n and not long[i] for i, _, n in blocks) else certain
    own, outside = [0] * len(elements), 0
    for i, _, n in blocks:
        own[i] += 0 if left_out[i] else n
        outside += 0 if named[i] else n
    held = totals_within(elements, own)
    kept = [i for i, x in enumerate(elements) if x.tag == "main" and not certain[i]]
    longest = max((i for i, x in enumerate(elements) if x.tag == "article"), key=held.__getitem__, default=0)
    if not kept and held[longest] > outside:
        kept = [longest]
    around = [0] * len(elements)
    for i in kept:
        around[i] = 1
    around = totals_within(elements, around)
    opened = [bool(n) or not kept and held[i] > MOST_TEXT * held[0] for i, n in enumerate(around)]
    return inherited(elements, [x.sign == FRAME or x.sign > CONTENT and not opened[i] for i, x in enumerate(elements)])


def content_paths(blocks: list[tuple[int, str]]) -> set[int]:
    """The paths whose score reaches a share of the spread of all; blocks are (path, text)."""
    totals = defaultdict(lambda: [0, 0, 0])
    for path, text in blocks:
        own = totals[path]
        own[0] += 1
        own[1] += len(text)
        own[2] += len(PUNCTUATION.findall(text))
    length = smoothed([totals[path][1] / totals[path][0] for path, _ in blocks])
    marks = smoothed([totals[path][2] / totals[path][0] for path, _ in blocks])
    fused = defaultdict(list)
    for (path, _), x, y in zip(blocks, length, marks, strict=True):
        fused[path].append(x * (1 + y))
    scores = {path: sum(x) / len(x) for path, x in fused.items()}
    mean = sum(scores.values()) / len(scores)
    spread = math.sqrt(sum((x - mean) ** 2 for x in scores.values()) / len(scores))
    return {path for path, score in scores.items() if score >= LEAST_SPREAD * spread}


def marked_text(elements: list[Element], blocks: list[tuple[int, str]]) -> list[str]:
    """The blocks of the article that the page marks, with the title and lead before it; none if it marks none."""
    own = [0] * len(elements)
    for i, text in blocks:
        own[i] += len(text)
    held = totals_within(elements, own)
    articles = [i for i, x in enumerate(elements) if x.tag == "article" and held[i]]
    main = inherited(elements, [x.tag == "main" for x in elements])
    if not articles:
        return [text for i, text in blocks if main[i]]
    # the longest article; one inside it that has most of its text is the article proper, others are comments
    outer = chosen = max(articles, key=held.__getitem__)
    around = {chosen}
    for i in articles:
        if i > chosen and held[i] > held[chosen] / 2 and inherited(elements, [j == chosen for j in range(len(elements))])[i]:
            chosen = i
            around.add(i)
    inside = inherited(elements, [i == outer for i in range(len(elements))])
    others = set(articles) - around
    other = inherited(elements, [i in others for i in range(len(elements))])
    last = max(place for place, (i, _) in enumerate(blocks) if inside[i])
    heading = inherited(elements, [x.tag == "h1" for x in elements])
    titled = any(heading[i] and inside[i] for i, _ in blocks)
    return [text for place, (i, text) in enumerate(blocks)
            if not other[i] and (inside[i] or place < last and (main[i] if main[outer] else heading[i] and not titled))]


def main_text(page: str) -> str:
    """The page's content blocks in page order, joined by one space; empty if there is none."""
    elements, blocks = text_blocks(page)
    framed = frames(elements, blocks)
    blocks = [(i, text) for i, text, _ in blocks if not framed[i]]
    if marked := marked_text(elements, blocks):
        return " ".join(marked)
    if not blocks:
        return ""
    # elements with the same tags from the page down to them share a path
    known, paths = {}, []
    for element in elements:
        paths.append(known.setdefault((paths[element.parent] if paths else -1, element.tag), len(known)))
    chosen = content_paths([(paths[i], text) for i, text in blocks])
    own = [0] * len(elements)
    for i, _ in blocks:
        own[i] += paths[i] in chosen
    held = totals_within(elements, own)
    # elements that hold all content blocks lie inside each other, the innermost comes last
    area = max(i for i, n in enumerate(held) if n == held[0])
    inside = inherited(elements, [i == area or x.tag == "h1" for i, x in enumerate(elements)])
    return " ".join(text for i, text in blocks if inside[i])


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """(doc_id, text): the main text of every whole page; null and empty pages have empty text, repeated rows each their own."""
    return map_texts(pages, id_col, html_col, lambda texts: [pa.array([main_text(x) for x in texts], pa.string())],
                     "text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's address, main text and its length in characters."""
    pages = read_table(spark, data_dir, "pages")
    named = pages.select(F.struct("page_id", "url").alias("page"), "html")
    return extract_text(named, "page").select("doc_id.*", "text", F.length("text").cast("long").alias("n_chars"))
