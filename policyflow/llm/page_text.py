"""Main text of web pages: a conditional random field over DOM leaf blocks.

A page is cut into leaf blocks: the text between two block-level tags, with
inline markup removed. Each block is described by the tags and the class and id
words of its ancestors and by the shape of its text. A linear-chain CRF trained
on labelled pages marks each block as article text or page furniture (menus,
headers, footers, sidebars, notices, adverts, forms, reader comments), and the
marked blocks are joined in page order.
"""

from __future__ import annotations

import functools
import html as html_entities
import os
import random
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from policyflow.llm.linear_crf import LinearChainCRF

#: Inline tags: they neither start nor end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
#: Tags without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never page text; it ends at their own end tag only.
RAW = frozenset("script style title textarea noscript template iframe svg select".split())
#: An open element of the first kind ends where one of the second kind starts.
CLOSED_BY = {"li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
             "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"])}
#: Where the search for such an open element stops.
SCOPES = frozenset("ul ol dl table article section div main body td th".split())

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    # Quotes hold a value only right after its equals sign; elsewhere they are part of a name or value.
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|=)*+)>"
    r"|<(?P<end2>/?)(?P<tag2>[a-zA-Z][^\s/>]*+)(?P<rest2>[^>]*+)(?:>|\Z)", re.S)
_NAMES = re.compile(r"""(?:^|[\s"'])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[a-z]+")

ARTICLE = 1


def leaf_blocks(page: str) -> Iterator[tuple[frozenset[str], str, float]]:
    """Ancestor features, text and share of linked characters of each non-empty leaf block.

    The whole page is read. Character references are decoded after the markup
    is gone, and any run of white space in a block becomes one space.
    """
    none: frozenset[str] = frozenset()
    stack: list[tuple[str, frozenset[str]]] = []
    parts: list[str] = []
    linked, links, at = 0, 0, 0

    def block() -> tuple[frozenset[str], str, float] | None:
        nonlocal linked
        text = " ".join(html_entities.unescape("".join(parts)).split())
        share = min(1.0, linked / len(text)) if text else 0.0
        parts.clear()
        linked = 0
        return (stack[-1][1] if stack else none, text, share) if text else None

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        if links:
            linked += len(text.strip())

    end = len(page)
    while at < end:
        found = _MARKUP.search(page, at)
        if found is None:
            add(page[at:])
            break
        if found.start() > at:
            add(page[at:found.start()])
        at = found.end()
        tag = (found["tag"] or found["tag2"] or "").lower()
        if not tag:
            continue
        closing = bool(found["end"] or found["end2"])
        if tag in RAW:
            # Only in SVG does a slash before the end of a tag close the element.
            empty = tag == "svg" and (found["rest"] or found["rest2"] or "").endswith("/")
            if not closing and not empty:
                stop = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
                at = stop.end() if stop else end
            continue
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                links = 0 if closing else 1
            continue
        if (made := block()) is not None:
            yield made
        links = 0
        if closing:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
                if stack[i][0] in SCOPES and tag not in SCOPES:
                    break
            continue
        if stack and stack[-1][0] == "p":
            stack.pop()
        for i in range(len(stack) - 1, -1, -1):
            if tag in CLOSED_BY.get(stack[i][0], none):
                del stack[i:]
                break
            if stack[i][0] in SCOPES:
                break
        if tag not in VOID:
            above = stack[-1][1] if stack else none
            own = {f"tag {tag}"}
            for names in _NAMES.findall(found["rest"] or found["rest2"] or ""):
                own.update(f"name {word}" for word in _WORDS.findall("".join(names).lower()))
            stack.append((tag, above if own <= above else above | own))
    if (made := block()) is not None:
        yield made


def text_features(text: str, share: float) -> tuple[str, ...]:
    """Features of a block's own text: length, links, closing punctuation, copyright sign."""
    return (f"length {min(len(text).bit_length(), 10)}", f"links {round(share * 4)}",
            "sentence" if text[-1] in ".!?…。»”\"" else "no sentence", "sign" if "©" in text else "no sign")


#: Elements around article text in the training pages, as tag and class.
ARTICLE_PLACES = ("article", "main", "article post", "div content", "div article body", "div post content", "div entry",
                  "section story", "div main text", "article entry", "div page content")
#: Elements that comment systems and blog themes put around reader comments, as tag and class or id.
COMMENT_PLACES = ("div disqus thread", "div respond", "section discussion", "div responses", "div feedback", "div reviews", "ol commentlist",
                  "ul commentlist")
#: Elements around page furniture in the training pages, as tag and class.
FURNITURE_PLACES = (
    "nav", "div menu", "ul nav", "div navigation", "div breadcrumb", "div breadcrumbs", "header", "header site header",
    "div header", "div top bar", "footer", "div footer", "footer site footer", "aside", "div sidebar", "aside sidebar",
    "div widget", "div ad", "div ads", "div advert", "div advertisement", "div banner", "div sponsored", "div promo",
    "div notice", "div cookie notice", "div cookie consent", "div alert", "div popup", "div modal", "form",
    "form search", "div newsletter", "div subscribe", "div login form", "section comments", "div comments",
    "div comment", "ol comment list", "div reader comments", "div replies", "div related", "div share", "div social",
    "div pagination", "div tags", *COMMENT_PLACES)
#: Furniture that also stands inside the article's own element.
INSIDE = ("aside", "div ad", "div advert", "div notice", "form", "section comments", "div comments", "div related",
          "div share", "nav", "footer", "div newsletter", *COMMENT_PLACES)


def training_pages(count: int = 300, seed: int = 7) -> list[tuple[list[list[str]], list[int]]]:
    """Labelled pages, invented for training: features and label of each leaf block.

    Pages are put together at random from the places above, written as HTML
    and read with :func:`leaf_blocks`; a mark at the start of each block says
    which label it has.
    """
    chance = random.Random(seed)

    def words(least: int, most: int) -> str:
        return " ".join("".join(chance.choices("abcdefghilmnoprstu", k=chance.randint(1, 9)))
                        for _ in range(chance.randint(least, most)))

    def inside(place: str, content: str) -> str:
        tag, *names = place.split()
        named = f' {chance.choice(["class", "class", "id"])}="{chance.choice("- ").join(names)}"' if names else ""
        return f"<{tag}{named}>{content}</{tag}>"

    def furniture(place: str) -> str:
        kind = chance.random()
        if kind < 0.4:
            return inside(place, "<ul>" + "".join(f'<li><a href="/x">0{words(1, 3)}</a></li>'
                                                  for _ in range(chance.randint(1, 6))) + "</ul>")
        if kind < 0.7:
            return inside(place, f"0{words(1, 14)}" + chance.choice([".", "", " &copy;"]))
        return inside(place, "".join(f"<{tag}>0{words(2, 40)}.</{tag}>"
                                     for tag in chance.choices(["p", "div", "h3", "label"], k=chance.randint(1, 4))))

    def article() -> str:
        title = f"<h1>1{words(1, 10)}</h1>"
        parts = [inside("header", title) if chance.random() < 0.15 else title]
        for _ in range(chance.randint(1, 9)):
            tag = chance.choice(["p"] * 8 + ["h2", "li", "blockquote", "pre", "td"])
            link = f' <a href="/y">{words(1, 4)}</a>' if chance.random() < 0.2 else ""
            text = f"1{words(1, 5) if chance.random() < 0.25 else words(5, 90)}{link}{chance.choice(['.', '.', ''])}"
            parts.append({"li": f"<ul><li>{text}</li></ul>", "td": f"<table><tr><td>{text}</td></tr></table>"}
                         .get(tag, f"<{tag}>{text}</{tag}>"))
            if chance.random() < 0.12:
                parts.append(furniture(chance.choice(INSIDE)))
        return inside(chance.choice(ARTICLE_PLACES), "".join(parts))

    pages = []
    for _ in range(count):
        around = [furniture(chance.choice(FURNITURE_PLACES)) for _ in range(chance.randint(1, 7))]
        cut = chance.randint(0, len(around))
        page = "".join([*around[:cut], article(), *around[cut:]])
        if chance.random() < 0.3:
            page = inside(chance.choice(["div", "div wrapper", "div page", "div container"]), page)
        rows, labels = [], []
        for above, text, share in leaf_blocks(f"<html><body>{page}</body></html>"):
            labels.append(int(text[0]))
            rows.append([*sorted(above), *text_features(text[1:] or " ", share)])
        pages.append((rows, labels))
    return pages


@functools.cache
def page_model() -> LinearChainCRF:
    """The CRF fitted to the training pages."""
    return LinearChainCRF(2).fit(training_pages(), epochs=8)


def main_text(page: str | None, model: LinearChainCRF, known: dict[object, list[float]]) -> str:
    """Article text of one page; ``known`` keeps the scores of feature sets seen before."""
    if not page:
        return ""
    texts, unary = [], []
    for above, text, share in leaf_blocks(page):
        own = text_features(text, share)
        for features in (above, own):
            if features not in known:
                known[features] = model.score(features).tolist()
        texts.append(text)
        unary.append([a + b for a, b in zip(known[above], known[own], strict=True)])
    return "\n".join(text for text, label in zip(texts, model.decode(unary), strict=True) if label == ARTICLE)


def extract_main_text(page: Column) -> Column:
    """Column of article text for a column of HTML; NULL and empty pages give empty text."""
    model = page_model()

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        known: dict[object, list[float]] = {}
        return pages.map(lambda x: main_text(x, model, known)).astype(object)

    return extracted(page)


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article text of every row of ``pages``: page_id, url, text and n_chars (code points).

    Rows are independent, so there is no shuffle. NULL ids and urls pass
    through, repeated pages give repeated rows, and other columns are ignored.
    """
    pages = spark.read.parquet(os.path.join(tables_dir, "pages.parquet"))
    text = pages.select("page_id", "url", extract_main_text(F.col("html")).alias("text"))
    return text.withColumn("n_chars", F.length("text").cast("long"))
