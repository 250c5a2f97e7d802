"""Extract the main text of web pages by rules on their blocks of text.

The first pass labels each block by itself: blocks in navigation, advertising and similar elements
are boilerplate, and so is text that consists mostly of links; long text with the usual share of
stop words is content. What stays undecided, short blocks above all, takes the label of its nearest
decided neighbours in the second pass, within the article if the page marks one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Frequent function words in English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a about all an and are as at be been but by can for from had has have he her his i if in is it its not of on one or our she so "
    "that the their them there they this to was we were what when which who will with would you your "
    "aber als am auch auf aus bei bin bis da das dass dem den der des die doch du durch ein eine einem einen einer er es für hat ich "
    "ihr im in ist ja kann mit nach nicht noch nur oder sich sie sind so über um und uns vom von vor war was wenn wie wir wird zu zum zur "
    "au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne nous on ou où par pas plus pour qu que qui sa "
    "se ses son sont sur un une vous "
    "al como con de del el ella en entre es esta este ha hay la las lo los más me no o para pero por que se sin su sus también un una y ya".split()
)
#: Characters that stand for function words in Chinese, Japanese and Thai.
STOP_CHARACTERS = frozenset("的一是不了在有和就也这這他她我为為与與之のはをにがともでเแไใ")
MIN_STOP_CHARACTERS = 0.04
#: Text with longer words than this on average is written without spaces, and says more per character.
MAX_WORD_CHARS = 15
MIN_UNSPACED_CHARS = 40
MIN_CONTENT_CHARS = 140
MIN_STOP_WORDS = 0.2
MAX_LINK_SHARE = 0.5

_HIDDEN = {"head", "title", "template", "noscript", "iframe", "object", "svg", "select", "button", "canvas", "dialog"}
_BOILERPLATE = {"nav", "aside", "footer", "form", "menu"} | _HIDDEN
_ARTICLE = {"article", "main"}
_CONTAINERS = {"address", "blockquote", "body", "center", "details", "dd", "div", "dl", "dt", "figure", "header", "hgroup", "html", "li", "ol", "section", "table", "tbody", "td", "th", "thead", "tfoot", "tr", "ul"} | _BOILERPLATE | _ARTICLE
_BLOCKS = {"caption", "fieldset", "figcaption", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "legend", "option", "p", "pre", "summary"} | _CONTAINERS
#: Words that mark what isn't part of the article wherever they stand in an element's class, id or role.
_MARKS = frozenset(
    "ad ads advert adverts advertisement breadcrumb breadcrumbs commentlist comments complementary consent contentinfo cookie cookies disqus gdpr masthead "
    "navbar navigation newsletter pagination popup sidebar sponsor sponsored subscribe".split()
)
#: Words that do so only in names made of nothing but these and the words for parts of a layout, as articles have headers and write of shares.
_WEAK_MARKS = frozenset("banner comment footer header menu modal nav notice promo related replies respond search share sharing social widget".split())
_LAYOUT = frozenset("area bar block bottom box button buttons container content form global icons inner left links list main outer page panel post posts right section site top wrap wrapper".split())
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|xmp)\b(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>.*?(?:</\1\s*+>|\Z)|"
    r"<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-z][^\s/>]*+)([^>]*+)>|<[!?/][^>]*+(?:>|\Z)",
    re.I | re.S,
)
_ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?(?=\s|/|$)""", re.I)


def _is_mark(name: str) -> bool:
    words = set(re.findall("[a-z]+", name.lower()))
    return bool(words & _MARKS or words & _WEAK_MARKS and words <= _WEAK_MARKS | _LAYOUT)


def _is_boilerplate(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _BOILERPLATE or tag == "header" and not in_article:
        return True
    for name, *values in _ATTRIBUTE.findall(attributes) if attributes else ():
        value = "".join(values)
        if name.lower() == "hidden" or name.lower() == "aria-hidden" and value.lower() == "true" or tag not in ("html", "body") and any(map(_is_mark, value.split())):
            return True
    return False


def text_blocks(html: str) -> list[tuple[str, int, bool, int]]:
    """A page's blocks in order: text, characters in links, whether in boilerplate, and which article it is in (0: none)."""
    blocks: list[tuple[str, int, bool, int]] = []
    opened: list[tuple[str, bool, int]] = []  # containers: tag, boilerplate, article
    parts: list[str] = []
    linked = articles = at = 0
    in_link = marked = False  # marked: the block is boilerplate by its own attributes
    open_tags: Counter[str] = Counter()

    def close() -> None:
        nonlocal linked
        if text := " ".join(unescape("".join(parts)).split()):
            _, boilerplate, article = opened[-1] if opened else ("", False, 0)
            blocks.append((text, linked, boilerplate or marked, article))
        parts.clear()
        linked = 0

    for m in _MARKUP.finditer(html):
        if m.start() > at:
            piece = html[at : m.start()]
            parts.append(piece)
            linked += len(piece) * in_link
        at = m.end()
        tag = (m[3] or m[6] or "").lower()
        ending = bool(m[2] or m[5])
        if tag == "a":
            in_link = not ending
        elif tag == "br":
            parts.append(" ")
        elif tag in _BLOCKS:
            close()
            _, boilerplate, article = opened[-1] if opened else ("", False, 0)
            marked = tag not in _CONTAINERS and not ending and _is_boilerplate(tag, m[4] or m[7] or "", article > 0)
            if tag in _CONTAINERS:
                if not ending:
                    boilerplate = boilerplate or _is_boilerplate(tag, m[4] or m[7] or "", article > 0)
                    if tag in _ARTICLE and not boilerplate:
                        articles += 1
                        article = articles
                    opened.append((tag, boilerplate, article))
                    open_tags[tag] += 1
                elif open_tags[tag]:
                    closed = ""
                    while closed != tag:
                        closed = opened.pop()[0]
                        open_tags[closed] -= 1
    parts.append(html[at:])
    close()
    return blocks


def _label(text: str, linked: int, boilerplate: bool) -> bool | None:
    """The first pass: content, boilerplate, or None if the block alone doesn't tell."""
    if boilerplate or linked > MAX_LINK_SHARE * len(text):
        return False
    words = text.lower().split()
    if len(text) > MAX_WORD_CHARS * len(words):  # a script without spaces
        return True if len(text) >= MIN_UNSPACED_CHARS and sum(c in STOP_CHARACTERS for c in text) >= MIN_STOP_CHARACTERS * len(text) else None
    if len(text) < MIN_CONTENT_CHARS:
        return None
    return True if sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) >= MIN_STOP_WORDS * len(words) else None


def main_text(html: str | None) -> str:
    """The page's content blocks, joined by line feeds; empty for a null or empty page."""
    blocks = text_blocks(html or "")
    labels = [_label(text, linked, boilerplate) for text, linked, boilerplate, _ in blocks]
    marked = any(article and not boilerplate for _, _, boilerplate, article in blocks)
    # The distance to the nearest decided block before and after each block, and its label. An
    # article's edge counts as content next to the blocks inside, as boilerplate next to those outside.
    # The page's edges count as boilerplate, unless no block at all was found to be content.
    near: list[list[tuple[int, bool]]] = [[], []]
    short = not marked and True not in labels
    for side, order in enumerate((range(len(blocks)), range(len(blocks) - 1, -1, -1))):
        distance, label, article = 1, short or marked and bool(blocks) and blocks[order[0]][3] > 0, None
        for k in order:
            if marked and blocks[k][3] != article:
                article = blocks[k][3]
                distance, label = 1, article > 0
            near[side].append((distance, label))
            if labels[k] is None or labels[k] is False and (article or short):  # an advert within an article says nothing about its neighbours
                distance += 1
            else:
                distance, label = 1, bool(labels[k])
    near[1].reverse()
    kept = []
    for (text, *_), label, before, after in zip(blocks, labels, *near):
        if label is None:
            label = before[1] or after[1] if before[0] == after[0] else min(before, after)[1]
        if label:
            kept.append(text)
    return "\n".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Each page's ``page_id``, ``url``, main ``text`` (empty if none) and its length ``n_chars`` in code points.

    Null and empty pages have an empty text. Repeated rows are each extracted, pages of any length whole.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    kind = {c: pages.schema[c].dataType.simpleString() for c in ("page_id", "url")}
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kind['page_id']}, url {kind['url']}, text string, n_chars bigint")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
