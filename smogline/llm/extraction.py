"""Main text of web pages by the maximum-scoring subsequence.

A page is read as one sequence of tags and stretches of text. Words score
positive where articles have theirs, tags negative, and the contiguous
part with the highest sum, widened to the element that holds it, is the
article. The weights are learned from pages that mark their article
themselves (`article`, `main` or the like); pages without such marks
profit from them.
"""

from __future__ import annotations

import html as entities
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|template|noscript|textarea|svg)\b.*?(?:</\1\s*>|$)"
                    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|$)|<[!?/][^>]*(?:>|$)""",
                    re.DOTALL | re.IGNORECASE)
_ATTRIBUTES = re.compile(r"""(?<![\w-])(?:class|id|role|itemprop|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""",
                         re.IGNORECASE)

#: Elements that do not break a line of text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("address article aside blockquote body button caption dd details div dl dt fieldset figcaption "
                   "figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option p pre section "
                   "select table tbody td tfoot th thead title tr ul".split())
#: Elements that never hold article text.
ASIDE = frozenset("head title nav footer aside form button select iframe menu dialog".split())
#: Elements that hold one paragraph or line.
PARAGRAPHS = frozenset("blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split())
#: Words in a class, id or role that mark a part beside the article.
ASIDE_NAMES = frozenset("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent "
                        "cookie cookies disclaimer disqus footer header masthead menu nav navbar navigation newsletter "
                        "notice popup promo promoted promotion related respond search share sharing sidebar social "
                        "sponsor sponsored subscribe toolbar widget contentinfo complementary".split())
#: Words with which such a name tells something about the part around it, as in `has-sidebar` or `search-results`.
ABOUT_NAMES = frozenset("has no with without results".split())
ARTICLE_NAMES = frozenset("articlebody main".split())


@dataclass
class Piece:
    """A tag, or text between tags (`text` is None for a tag)."""

    feature: str
    text: str | None
    words: int
    breaks: bool
    aside: bool
    labelled: bool
    depth: int  # open blocks around it


def _is_beside(name: str) -> bool:
    """Whether a class, id or role names a part beside the article, judged as a whole."""
    words = re.split(r"[^a-z]+", name)
    return not ASIDE_NAMES.isdisjoint(words) and ABOUT_NAMES.isdisjoint(words)


def pieces(page: str) -> Iterator[Piece]:
    """Read a page as tags and text; unclosed or misnested elements are tolerated."""
    block, at = "body", 0
    links = 0
    aside, article = _Region(), _Region()
    opened: list[str] = []

    def text(start: int, end: int) -> Iterator[Piece]:
        if start < end and (run := entities.unescape(page[start:end])):
            place = "aside" if aside.name else "link" if links > 0 else block
            yield Piece(f"text {place}", run, len(run.split()), False, bool(aside.name), bool(article.name), len(opened))

    for tag in _TOKEN.finditer(page):
        yield from text(at, tag.start())
        at = tag.end()
        if not tag[3]:
            continue
        closing, name = bool(tag[2]), tag[3].lower()
        names = () if closing or "=" not in tag[4] else " ".join(
            "".join(x) for x in _ATTRIBUTES.findall(tag[4])).lower().split()
        if name not in VOID and not tag[4].endswith("/"):
            beside = name in ASIDE or (name == "header" and not article.name) or any(map(_is_beside, names))
            aside.step(name, closing, beside and name not in ("html", "body", "article", "main"))
            article.step(name, closing, name in ("article", "main") or not ARTICLE_NAMES.isdisjoint(names))
        if name == "a":
            links = max(0, links - 1) if closing else 1
        if name in BLOCKS:
            block, links = ("body" if closing else name), 0
        depth = len(opened)
        if name in BLOCKS and name not in ("html", "body"):
            if not closing:
                if name in PARAGRAPHS and opened and opened[-1] in (name, "p"):  # its end tag was left out
                    opened.pop()
                    depth -= 1
                opened.append(name)
            elif name in opened:
                while opened.pop() != name:
                    pass
                depth = len(opened)
        known = name if name in BLOCKS or name in INLINE or name in VOID else "other"
        yield Piece(f"tag {'/' * closing}{known}", " " if name == "br" else None, 0, name not in INLINE and name != "br",
                    bool(aside.name), bool(article.name), depth)
    yield from text(at, len(page))


class _Region:
    """Whether the reader is inside an element of interest, counting elements of the same name in it."""

    def __init__(self):
        self.name, self.depth = "", 0

    def step(self, name: str, closing: bool, enters: bool) -> None:
        if self.name:
            if name == self.name:
                self.depth += -1 if closing else 1
                if not self.depth:
                    self.name = ""
        elif enters and not closing:
            self.name, self.depth = name, 1


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    inside, outside = Counter(), Counter()
    for batch in batches:
        for page in batch.column(0):
            found = list(pieces(page.as_py() or ""))
            if not any(x.labelled for x in found):
                continue
            for x in found:
                (inside if x.labelled and not x.aside else outside)[x.feature] += x.words if x.feature[:4] == "text" else 1
    features = sorted({*inside, *outside})
    yield pa.RecordBatch.from_arrays([pa.array(features, pa.string()), pa.array([inside[x] for x in features], pa.int64()),
                                      pa.array([outside[x] for x in features], pa.int64())], ["feature", "inside", "outside"])


def learn_weights(pages: DataFrame, strength: float = 20.0) -> dict[str, float]:
    """Weight of each kind of tag and of a word by its place, from all pages that mark their article.

    The kinds are those of this module's element lists, so the table stays
    small whatever the pages hold. `strength` counts the default opinion
    like so many observations.
    """
    counts = (pages.select("html").mapInArrow(_count, "feature string, inside bigint, outside bigint")
              .groupBy("feature").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).collect())
    learned = {}
    for feature, inside, outside in counts:
        prior = _default(feature)
        odds = math.log((inside + strength / (1 + math.exp(-prior))) / (outside + strength / (1 + math.exp(prior))))
        learned[feature] = odds if feature[:4] == "text" else min(odds, -0.1)
    return learned


def _default(feature: str) -> float:
    return {"text aside": -3.0, "text link": -1.0}.get(feature, 1.0 if feature[:4] == "text" else -1.0)


def best_span(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous part with the highest sum; (0, 0) if no sum is above zero."""
    best = total = 0.0
    start, span = 0, (0, 0)
    for i, score in enumerate(scores):
        total += score
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, span = total, (start, i + 1)
    return span


def _widen(found: list[Piece], start: int, end: int) -> tuple[int, int]:
    """The span with everything in the innermost element around it, or at least with whole blocks.

    Where that element is the page itself, what lies around the span need
    not belong to the article.
    """
    texts = [i for i in range(start, end) if found[i].text and not found[i].aside]
    if not texts:
        return start, end
    start, end = texts[0], texts[-1] + 1
    while start and not found[start - 1].breaks:
        start -= 1
    while end < len(found) and not found[end].breaks:
        end += 1
    level = min(x.depth for x in found[start:end] if not x.aside)
    if start and found[start - 1].feature[4:] in PARAGRAPHS and level == found[start - 1].depth + 1:
        level -= 1  # a single paragraph: its neighbours belong to it
    while level and start and found[start - 1].depth >= level:
        start -= 1
    while level and end < len(found) and found[end].depth >= level:
        end += 1
    return start, end


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """Text of the best-scoring part of a page, one line per block; '' if nothing scores above zero."""
    found = list(pieces(page or ""))
    # What lies beside the article is left out of the text in any case, so it need not end the article.
    span = best_span([0.0 if x.aside else weights.get(x.feature, _default(x.feature)) * (x.words if x.feature[:4] == "text" else 1)
                      for x in found])
    lines, line = [], []
    for x in found[slice(*_widen(found, *span))]:
        if x.breaks:
            lines.append("".join(line))
            line = []
        elif x.text and not x.aside:
            line.append(x.text)
    lines.append("".join(line))
    return "\n".join(filter(None, (" ".join(x.split()) for x in lines)))


def extract_text(pages: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Add `text` (main text) and `n_chars` (its code points) to `pages`, which needs html.

    Null and empty pages and pages without text give an empty text. Weights
    are learned from `pages` unless given. Columns named like a new one are
    replaced.
    """
    weights = learn_weights(pages) if weights is None else weights

    @F.arrow_udf("string")
    def text_of(column: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py(), weights) for page in column], pa.string())

    return pages.withColumn("text", text_of("html")).withColumn("n_chars", F.length("text").cast("bigint"))
