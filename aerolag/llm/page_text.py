"""Extract the main text of web pages as the best-scoring stretch of words and tags.

Every word scores one and every tag less than nothing.  One pass finds the contiguous
stretch with the highest sum.  How much a tag costs is learned from labelled pages, such that the marked text
wins over every other stretch by a margin: paragraphs and headings cost little, while the borders of
sections cost more than a notice or an advert has words.

Known clutter inside the stretch is left out as well: elements whose tag, class, id and role belong to
menus, adverts, comments and the like in the labelled pages.  They score nothing, so an advert
inside an article neither shows nor breaks it in two.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolag.llm.labelled_pages import LABELLED_PAGES

#: Elements whose content is never text to read.
SILENT = ("script", "style", "noscript", "template", "textarea", "select", "svg", "iframe", "object", "title")
CLUTTER_TAGS = {"head", "nav", "form", "button", "dialog", "aside", "footer"}
CONTENT_TAGS = {"body", "main", "article"}
#: Words by which the marked text of labelled pages should win, for each word that another stretch has wrong.
MARGIN = 0.5
LEAST_COST, UNKNOWN_TAG = -0.05, -0.5
VOID = {"br", "hr", "img", "input", "meta", "link", "area", "base", "col", "embed", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "td",
          "th", "time", "tt", "u", "var", "wbr",
          "math", "mfrac", "mi", "mn", "mo", "mrow", "msqrt", "msub", "msubsup", "msup", "mtext", "semantics"}
SPACED = {"br", "td", "th", "img"}

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<silent>" + "|".join(SILENT) + r")\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</(?P=silent)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>"
    r"|(?P<text>[^<]+|<)", re.IGNORECASE | re.DOTALL)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
FORM_TAG = re.compile(r"</?form\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>", re.IGNORECASE)
MARKS = ("<!--[-->", "<!--]-->")
NAME_PART = re.compile(r"[a-z]+|[A-Z][a-z]*")


@dataclass(frozen=True)
class Weights:
    """Scores learned from labelled pages: of opening and closing tags, and of words in class, id and role."""

    tags: dict[str, float]
    names: dict[str, float]

    def tag(self, name: str) -> float:
        return self.tags.get(name, unlearned_cost(name))

    def is_clutter(self, tag: str, attributes: str) -> bool:
        if tag in CLUTTER_TAGS:
            return True
        if tag in CONTENT_TAGS or tag in VOID or not attributes:
            return False
        return sum(self.names.get(part, 0.0) for part in name_parts(attributes)) < -0.5


def unlearned_cost(tag: str) -> float:
    return LEAST_COST if tag.lstrip("/") in INLINE else UNKNOWN_TAG


def name_parts(attributes: str) -> set[str]:
    return {part.lower() for found in NAMES.findall(attributes) for part in NAME_PART.findall(" ".join(found))}


@lru_cache(maxsize=1)
def learned_weights(pages: tuple[str, ...] = tuple(LABELLED_PAGES)) -> Weights:
    return Weights(learned_tags(pages), learned_names(pages))


def learned_names(pages: tuple[str, ...]) -> dict[str, float]:
    """Log odds of each word in class, id and role to stand at the marked text of labelled pages or around it."""
    names = {True: Counter(), False: Counter()}
    for page in pages:
        inside, open_names = False, []
        for token in TOKEN.finditer(page):
            if token[0] in MARKS:
                inside = token[0] == MARKS[0]
                if inside:  # everything that encloses the article belongs to it
                    for parts in open_names:
                        names[True].update(parts)
                        names[False].subtract(parts)
            elif token["tag"] and token["close"]:
                if open_names and token["tag"] not in VOID:
                    open_names.pop()
            elif token["tag"]:
                parts = name_parts(token["attributes"])
                names[inside].update(parts)
                if token["tag"] not in VOID:
                    open_names.append(parts)
    return {part: log((names[True][part] + 0.2) / (max(0, names[False][part]) + 0.2))
            for part in names[True] | names[False]}


def learned_tags(pages: tuple[str, ...], rounds: int = 600, step: float = 0.1) -> dict[str, float]:
    """What each tag costs, so that the marked text is the best stretch of every labelled page by a margin.

    In each round the strongest rival of the marked text is found, with every word it has wrong
    counted in its favour; tags that it has more of become dearer, and others cheaper.
    """
    examples = []
    for page in pages:
        tokens, inside = [], False
        for token in TOKEN.finditer(page):
            if token[0] in MARKS:
                inside = token[0] == MARKS[0]
            elif token["tag"]:
                tokens.append((token["close"] + token["tag"].lower(), 0, inside))
            elif token["text"] and token["text"].strip():
                tokens.append(("", len(token["text"].split()), inside))
        examples.append((tokens, Counter(tag for tag, _, marked in tokens if marked and tag)))
    costs = {tag: unlearned_cost(tag) for tokens, _ in examples for tag, _, _ in tokens if tag}
    total = Counter()
    for turn in range(rounds):
        for tokens, marked_tags in examples:
            start, end = best_stretch([words * (1 - MARGIN if marked else 1 + MARGIN) if words else costs[tag]
                                       for tag, words, marked in tokens])
            rival = Counter(tag for tag, _, _ in tokens[start:end] if tag)
            for tag in marked_tags | rival:
                costs[tag] = min(LEAST_COST, costs[tag] + step * (marked_tags[tag] - rival[tag]))
        if turn >= rounds // 2:  # the costs end up going round the best ones, so the later ones are averaged
            total.update(costs)
    return {tag: total[tag] / (rounds - rounds // 2) for tag in costs}


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous run with the highest sum; an empty run if no score is positive."""
    best, best_start, best_end, total, start = 0.0, 0, 0, 0.0, 0
    for place, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, place
        total += score
        if total > best:
            best, best_start, best_end = total, start, place + 1
    return best_start, best_end


def main_text(page: str, weights: Weights | None = None) -> str:
    """The article's text, one line per block, with character references decoded.

    Forms are left out, unless nothing else is left: then one encloses the whole page and is read like any element.
    """
    return stretch_text(page, weights) or (stretch_text(FORM_TAG.sub("", page), weights) if FORM_TAG.search(page) else "")


def stretch_text(page: str, weights: Weights | None = None) -> str:
    """The text of the best-scoring stretch of a page."""
    weights = weights or learned_weights()
    scores: list[float] = []
    parts: list[str] = []  # what each scored token adds to the text: words, a space, or a block break
    skipped, depth, articles = "", 0, 0
    for token in TOKEN.finditer(page):
        text, tag = token["text"], (token["tag"] or "").lower()
        if skipped:
            if tag == skipped:
                depth += -1 if token["close"] else 1
                skipped = skipped if depth else ""
                continue
            # Neither an unclosed element nor a form around the whole page swallows the article.
            if token["close"] or tag not in CONTENT_TAGS and (skipped, tag) != ("form", "h1"):
                continue
            skipped = ""
        if text:
            text = html.unescape(text)
            scores.append(float(len(text.split())))
            parts.append(text)
        elif tag:
            if tag in ("article", "main"):
                articles += -1 if token["close"] else 1
            if not token["close"] and (tag == "header" and articles <= 0 or weights.is_clutter(tag, token["attributes"])):
                if not token["attributes"].endswith("/"):
                    skipped, depth = tag, 1
                parts.append("\n\n")
                scores.append(0.0)
            else:
                parts.append("\n\n" if tag not in INLINE else " " if tag in SPACED else "")
                scores.append(weights.tag(token["close"] + tag))
    start, end = best_stretch(scores)
    blocks, block = [], []
    for part in [*parts[start:end], "\n\n"]:
        if part == "\n\n":
            blocks.append(" ".join("".join(block).split()))
            block = []
        else:
            block.append(part)
    return "\n".join(b for b in blocks if b)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): page_id, url, text and n_chars, its number of characters.

    Null and empty pages, and pages without words, give an empty text; very long pages are read whole.
    Repeated rows give equal results, an empty table gives an empty result, and other columns are left out.
    """
    weights = learned_weights()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["page_id", "url"]].assign(text=[main_text(page or "", weights) for page in batch["html"]])

    rows = pages.select("page_id", "url", "html")
    kind = rows.schema["page_id"].dataType.simpleString()
    return rows.mapInPandas(run, f"page_id {kind}, url string, text string").withColumn(
        "n_chars", F.length("text").cast("bigint"))
