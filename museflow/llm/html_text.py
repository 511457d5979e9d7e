"""Main text of web pages, selected by article elements and tag-path ratios.

Every block of text has a path of tags from the root. Text length and
punctuation are aggregated per path, because the paragraphs of an article
share a path and are long and punctuated while menus and labels are not. The
ratios are smoothed over the page order and fused into one score per path.

If the best path lies in an article or main element, the element decides: its
text is the content. On other pages the content is what the smallest element
around all paths with a fair score, their headline and their sections holds.
Names such as "comments" lower a path's score, unless they would take away most
of the page's text.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from os.path import commonprefix
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE_TAGS = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
    "wbr",
}
# Elements whose text is never part of an article.
OTHER_TAGS = {
    "head", "title", "nav", "footer", "aside", "script", "style", "noscript", "template", "button", "select",
    "textarea", "iframe", "svg", "canvas", "dialog", "menu", "object", "search",
}
# Words in class, id and role that mark menus, notices, adverts, comments and the like.
OTHER_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "promotion", "menu", "nav",
    "navbar", "navigation", "breadcrumb", "breadcrumbs", "sidebar", "complementary", "footer", "contentinfo", "comment",
    "comments", "reply", "replies", "cookie", "cookies", "consent", "notice", "notices", "popup", "modal", "newsletter",
    "subscribe", "share", "sharing", "social", "related", "widget", "copyright", "pagination", "toolbar", "search",
}
# Of these, the ones that hold good however much text they mark, as long as other sentences remain.
SURE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "comment", "comments", "reply", "replies",
    "cookie", "cookies", "consent", "notice", "notices", "popup", "modal", "newsletter",
}
# These mark the page's header, but one inside an article or with a heading may hold the title.
HEADER_WORDS = {"header", "banner", "masthead"}
ARTICLE_TAGS = {"article", "main"}
# A start tag of the key ends an open element of the values, as HTML allows leaving their end tags out.
IMPLIED_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
                "th": {"td", "th"}, "option": {"option"}}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Weights of a path in an article element and of one marked as other content.
ARTICLE_WEIGHT, OTHER_WEIGHT = 4, 0.01
# Share of the best path's mean score from which a path belongs to the article.
THRESHOLD = 0.1

_MARK = re.compile(r"[.,;:!?…。，、]")
_NAME_WORDS = re.compile(r"[a-z]+")
# Names like "no-sidebar", "has-comments" and "tag-cookies" tell of the layout or topic, not of the element's own text.
_ABOUT = re.compile(r"(?<!\S)(?:no|has|with|without|tag|category)[-_]\S+")
_NONE: frozenset[str] = frozenset()


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str
    around: frozenset[str]  # signs of other content on elements around the block's article element
    inside: frozenset[str]  # signs on the elements between that, or the root, and the text


class Open(NamedTuple):
    tag: str
    step: str
    out: bool  # whether its text is left out
    around: frozenset[str]
    inside: frozenset[str]


ROOT = Open("", "", False, _NONE, _NONE)


class Blocks(HTMLParser):
    """Splits a page into blocks of text, each with its path of block elements and signs of other content."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[Open] = []
        self.text: list[str] = []
        self.signs: tuple[frozenset[str], frozenset[str]] | None = None
        self.blocks: list[Block] = []
        self.headers = 0
        self.headed: set[str] = set()  # signs of headers that hold a heading

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            path = tuple(e.step for e in self.open if e.tag not in INLINE_TAGS)
            self.blocks.append(Block(path, text, *(self.signs or (_NONE, _NONE))))
        self.text, self.signs = [], None

    def signs_of(self, tag: str, attributes: dict[str, str | None]) -> frozenset[str]:
        """Words that mark an element as other content; a header has a sign of its own."""
        if tag in ("html", "body") or tag in ARTICLE_TAGS:
            return _NONE
        names = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
        if not names and tag not in HEADER_WORDS:
            return _NONE
        words = {*_NAME_WORDS.findall(_ABOUT.sub(" ", names.lower())), tag}
        signs = words & OTHER_WORDS
        if words & HEADER_WORDS and not any(e.tag in ARTICLE_TAGS for e in self.open):
            self.headers += 1
            signs.add(f"header {self.headers}")
        return frozenset(signs)

    def close_open(self, at: int) -> None:
        self.flush()
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID_TAGS:
            return
        attributes = dict(attrs)
        out = tag in OTHER_TAGS or "hidden" in attributes or attributes.get("aria-hidden") == "true"
        signs = self.signs_of(tag, attributes) if attrs or tag in HEADER_WORDS else _NONE
        if tag == "form":  # some pages are one form, article included
            signs |= {"form"}
        if tag not in INLINE_TAGS:
            ends = IMPLIED_ENDS.get(tag, set())
            for at in range(len(self.open) - 1, -1, -1):
                name = self.open[at].tag
                if name == "p" or name in ends:
                    self.close_open(at)
                    if name == "p":
                        break
                elif name not in INLINE_TAGS:
                    break
            self.flush()
        elif not (out or signs):
            return  # inline elements neither end a block nor shape its path
        parent = self.open[-1] if self.open else ROOT
        around, inside = parent.around, parent.inside
        if tag in ARTICLE_TAGS:
            around, inside = (around | inside) - {"form"}, _NONE
        elif signs:
            inside |= signs
        if tag in HEADINGS:
            self.headed |= inside
        step = f"{tag}.{attributes['class']}" if attributes.get("class") else tag
        self.open.append(Open(tag, step, parent.out or out, around, inside))

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at].tag == tag:
                if tag in INLINE_TAGS:
                    del self.open[at:]
                else:
                    self.close_open(at)
                return
        if tag not in INLINE_TAGS and tag not in VOID_TAGS:
            self.flush()

    def handle_data(self, data: str) -> None:
        at = self.open[-1] if self.open else ROOT
        if at.out:
            return
        self.text.append(data)
        if not data.isspace():
            # A marked link or label within a sentence is part of it: only signs of the whole block count.
            around, inside = self.signs or (at.around, at.inside)
            self.signs = around & at.around, inside & at.inside


def tags_of(path: tuple[str, ...]) -> tuple[str, ...]:
    return tuple(step.split(".")[0] for step in path)


def article_of(path: tuple[str, ...]) -> tuple[str, ...]:
    """The outermost article element of a path; empty if there is none."""
    for depth, step in enumerate(path, 1):
        if step.split(".")[0] in ARTICLE_TAGS:
            return path[:depth]
    return ()


def most_of(signs: list[frozenset[str]], weights: list[float]) -> set[str]:
    """Signs that stand on at least half of the weight."""
    held = defaultdict(float)
    for found, weight in zip(signs, weights):
        for sign in found:
            held[sign] += weight
    return {sign for sign, weight in held.items() if 2 * weight >= sum(weights)}


def other_content(blocks: list[Block], headed: set[str]) -> list[bool]:
    """Whether each block is marked as other content.

    Signs on most of the page's punctuated text, or around most of the text of
    its article elements, don't tell other content from the article. Comments,
    notices and adverts may be longer than the article, though: their signs
    count while any sentence stands outside them. A form is only taken for the
    page itself if it holds a heading.
    """
    if not any(b.around or b.inside for b in blocks):
        return [False] * len(blocks)
    weights = [len(b.text) * (len(_MARK.findall(b.text)) + 0.01) for b in blocks]
    void = most_of([b.around | b.inside for b in blocks], weights) | {s for s in headed if s.startswith("header ")}
    articles = [(b.around, w) for b, w in zip(blocks, weights) if not b.inside - void and article_of(b.path)]
    if articles:
        void |= most_of(*map(list, zip(*articles)))
    if "form" not in headed:
        void -= {"form"}
    if any(_MARK.search(b.text) and not (b.around | b.inside) - (void - SURE_WORDS) for b in blocks):
        void -= SURE_WORDS
    return [bool((b.around | b.inside) - void) for b in blocks]


def path_scores(blocks: list[Block], other: list[bool]) -> dict[tuple[tuple[str, ...], bool], tuple[float, int]]:
    """Mean fused ratio and number of blocks of each path, apart for blocks marked as other content.

    The ratios are text length and punctuation per block, smoothed over the page
    for paths that have punctuation, so a menu gains nothing from the text beside it.
    """
    keys = [(b.path, o) for b, o in zip(blocks, other)]
    sums = defaultdict(lambda: [0, 0, 0])
    for key, block in zip(keys, blocks):
        total = sums[key]
        total[0] += len(block.text)
        total[1] += len(_MARK.findall(block.text))
        total[2] += 1
    ratios = [(sums[k][0] / sums[k][2], sums[k][1] / sums[k][2]) for k in keys]
    fused = defaultdict(float)
    for key, before, own, after in zip(keys, ratios[:1] + ratios, ratios, ratios[1:] + ratios[-1:]):
        length, marks = ((a + 2 * b + c) / 4 for a, b, c in zip(before, own, after)) if own[1] else own
        fused[key] += length * (1 + marks)
    weight = {k: (ARTICLE_WEIGHT if article_of(k[0]) else 1) * (OTHER_WEIGHT if k[1] else 1) for k in fused}
    return {k: (weight[k] * total / sums[k][2], sums[k][2]) for k, total in fused.items()}


def headline(blocks: list[Block], other: list[bool], best: tuple[str, ...]) -> set[tuple[str, ...]]:
    """Path of the last top heading before the best path's text, or else of the last heading before it."""
    top = last = None
    for block, marked in zip(blocks, other):
        if block.path == best:
            break
        tags = HEADINGS.intersection(tags_of(block.path))
        if tags and not marked:
            last = block.path
            top = last if "h1" in tags else top
    return {top or last} - {None}


def sections(blocks: list[Block], other: list[bool], paths: set[tuple[str, ...]]) -> set[tuple[str, ...]]:
    """Paths of punctuated text that differ from one of ``paths`` in classes only, as short sections do."""
    tags = {tags_of(path) for path in paths}
    return {b.path for b, marked in zip(blocks, other) if not marked and tags_of(b.path) in tags and _MARK.search(b.text)}


def common_element(paths: Iterable[tuple[str, ...]]) -> tuple[str, ...]:
    """The smallest element that holds the blocks of all paths."""
    return tuple(commonprefix([path[:-1] for path in paths]))


def main_text(html: str | None) -> str:
    """The article of a page: one line per block, in page order; empty if there is none."""
    page = Blocks()
    page.feed(html or "")
    page.close()
    page.flush()
    if not page.blocks:
        return ""
    other = other_content(page.blocks, page.headed)
    scores = path_scores(page.blocks, other)
    best = max(scores, key=lambda k: scores[k][0] * scores[k][1] ** 0.5)
    fair = {k for k, (score, _) in scores.items() if score >= THRESHOLD * scores[best][0]}
    if article_of(best[0]):
        elements = {article_of(path) for path, _ in fair} - {()}
    else:
        paths = {path for path, _ in fair}
        paths |= headline(page.blocks, other, best[0]) | sections(page.blocks, other, paths)
        elements = {common_element(paths)}
    content = {k for k in scores if (k in fair or not k[1]) and any(k[0][:len(e)] == e for e in elements)}
    return "\n".join(b.text for b, o in zip(page.blocks, other) if (b.path, o) in content)


def extract_text(html: Column) -> Column:
    """Main text of each whole page; null, empty and textless pages give an empty text."""

    @F.pandas_udf("string")
    def extract(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in pages:
            yield pd.Series([main_text(p) for p in batch], dtype=object)

    return extract(html)


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every row of ``pages`` (page_id, url, html)."""
    texts = pages.select("page_id", "url", extract_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
