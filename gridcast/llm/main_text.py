"""Main text of web pages: the stretch of a page with the highest total score.

A page is read as a sequence of words and tags. Words of kinds that labelled pages
have mostly in their main text score above zero, other words and all tags
below. One linear scan finds the contiguous region with the largest sum. Pages
that mark their main text teach the scores, but a mark decides nothing on the
page itself, as teasers and notices may carry one too.
"""

from __future__ import annotations

import html as markup
import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Elements whose content is never text of the page.
_RAW = "script|style|noscript|template|title|svg|math|iframe|object|textarea|select"
_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z) | <(?P<raw>{_RAW})\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)
    | <(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<more>(?>[^>"']++|"[^"]*+"|'[^']*+')*+)> | <[a-z/!?][^>]*+(?:>|\Z)
    | (?P<text>[^<]++|<)""", re.IGNORECASE | re.DOTALL | re.VERBOSE)
_LABEL = re.compile(r"""\b(?:class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>"']++))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""\shidden(?=[\s=/]|\Z)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")
#: Elements that begin and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody tfoot thead tr ul""".split())
_SPACES = frozenset(("br", "td", "th"))
_SINGLE = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements around the main text, and words in a class, id or role that tell the same of any element.
CONTROLS = frozenset("aside button dialog fieldset footer form head header menu nav".split())
CONTROL_WORDS = frozenset("""ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr header login masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo promotion recommended related replies
    search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget""".split())
#: Words that say where an element stands or how it is built, and nothing about what it holds.
LAYOUT_WORDS = frozenset("""area article bar block blog body bottom box button buttons center col column container content
    count footer form global group hidden icons id inner item items js left links list mobile module outer page panel post posts
    primary right row secondary section site slot sticky text title top ui unit wp wrap wrapper""".split())
_WRAPPERS = frozenset("html body main".split())
#: Words of each kind that are assumed in the main text and elsewhere before any page is seen.
PRIOR = {"text": (3, 1), "link": (1, 3)}
MOST, TAG_COST = 3.0, 0.1


class Piece(NamedTuple):
    tag: str  # a tag's name, or empty for text
    text: str
    control: bool  # in an element around the main text
    article: bool
    main: bool
    link: bool


def _is_control(name: str, more: str) -> bool:
    """Whether an element stands around the main text.

    One of its labels must name such a part and nothing else: "main-menu" does, "menu-planning" doesn't.
    """
    if name in CONTROLS:
        return True
    if not more or name in _WRAPPERS:
        return False
    for found in _LABEL.finditer(more):
        for label in (found[1] or found[2] or found[3] or "").split():
            parts = {x.lower() for x in _PART.findall(label) if len(x) > 1 and not x.isdecimal()}
            if parts & CONTROL_WORDS and parts <= CONTROL_WORDS | LAYOUT_WORDS | _WRAPPERS:
                return True
    return bool(_HIDDEN.search(more))


def pieces(html: str) -> list[Piece]:
    """Tags and texts of a page in order, without scripts, styles and comments in the markup."""
    out: list[Piece] = []
    inside, link = {"article": 0, "main": 0}, False
    hold, depth = "", 0  # the outermost element around the main text that is open
    for token in _TOKEN.finditer(html):
        name, text = (token["name"] or "").lower(), token["text"] or ""
        if not name and not text:
            continue
        if name:
            closes = bool(token["end"])
            if hold == name and not (name in ("p", "li") and not closes):
                depth += -1 if closes else 1
                hold = hold if depth else ""
            elif hold and not closes and (name in ("article", "main", "body") and not _is_control(name, token["more"])
                                          or hold == name or hold == "p" and name in BLOCKS):
                hold = ""  # it was never closed
            if not hold and not closes and name not in _SINGLE and _is_control(name, token["more"]):
                hold, depth = name, 1
            if name in inside and not hold:
                inside[name] = max(0, inside[name] + (-1 if closes else 1))
            if name == "a":
                link = not closes
        out.append(Piece(name, text, bool(hold), inside["article"] > 0, inside["main"] > 0, link))
    return out


def _declared(page: list[Piece]) -> list[bool] | None:
    """Which pieces lie in the element that the page itself names as its main text."""
    for kind in ("article", "main"):
        if any(marks := [getattr(p, kind) for p in page]):
            return marks
    return None


def label_counts(html: str) -> Counter[tuple[str, bool]]:
    """How many words and tags of each kind a labelled page has in and outside its main text.

    A page is labelled if it marks its main text as an article or main element.
    """
    page, counts = pieces(html), Counter()
    for piece, inside in zip(page, _declared(page) or [], strict=False):
        if piece.control or piece.tag in ("article", "main"):
            continue  # the first are never scored, and the others are the mark itself
        if piece.tag:
            counts[piece.tag, inside] += 1
        elif words := len(piece.text.split()):
            counts["link" if piece.link else "text", inside] += words
    return counts


def weigh(counts: dict[tuple[str, bool], int]) -> dict[str, float]:
    """Score of each kind: the logarithm of its odds to be in the main text, never above zero for tags."""
    scores = {}
    for kind in {k for k, _ in counts} | {*PRIOR}:
        here, there = PRIOR.get(kind, (1, 1))
        odds = math.log((counts.get((kind, True), 0) + here) / (counts.get((kind, False), 0) + there))
        odds = max(-MOST, min(MOST, odds))
        scores[kind] = odds if kind in PRIOR else min(odds, 0) - TAG_COST
    return scores


def best_region(scores: list[float]) -> tuple[int, int]:
    """First and end index of the run with the largest positive sum, the first of equals; (0, 0) if there is none."""
    best, found, total, first = 0.0, (0, 0), 0.0, 0
    for k, score in enumerate(scores):
        if total <= 0:
            total, first = 0.0, k
        total += score
        if total > best:
            best, found = total, (first, k + 1)
    return found


def main_text(html: str, scores: dict[str, float]) -> str:
    """Blocks of the best region, one white space between words and an empty line between blocks."""
    page = [p for p in pieces(html) if not p.control]
    kind = lambda p: p.tag or ("link" if p.link else "text")
    first, end = best_region([scores.get(kind(p), -TAG_COST) * (1 if p.tag else len(p.text.split())) for p in page])
    while 0 < first < end and page[first].tag not in BLOCKS:
        first -= 1
    while first < end < len(page) and page[end].tag not in BLOCKS:
        end += 1
    blocks, now = [], []
    for piece in [*page[first:end], Piece("p", "", False, False, False, False)]:
        if piece.tag in BLOCKS:
            blocks.append(" ".join(markup.unescape("".join(now)).split()))
            now = []
        else:
            now.append(" " if piece.tag in _SPACES else piece.text)
    return "\n\n".join(filter(None, blocks))


def fit_scores(pages: DataFrame, sample: int = 500) -> dict[str, float]:
    """Scores from at most ``sample`` pages, drawn by a hash of their html, that mark their main text.

    Pages without such a mark and null pages teach nothing; without any
    labelled page the assumed counts alone give the scores.
    """
    some = pages.select(F.col("html").cast("string")).filter(F.lower("html").rlike("<(article|main)[ >]"))
    # Only hashes are sorted; the limit matters where repeated pages share the last one.
    last = some.select(F.xxhash64("html").alias("draw")).orderBy("draw").limit(sample).agg(F.max("draw")).first()[0]
    some = some.filter(F.xxhash64("html") <= F.lit(last)).limit(sample)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[tuple[str, bool]] = Counter()
        for batch in batches:
            for html in batch.column("html").to_pylist():
                total.update(label_counts(html))
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in total], pa.string()), pa.array([i for _, i in total], pa.bool_()),
                                          pa.array([*total.values()], pa.int64())], ["kind", "inside", "n"])

    # One row for each name of a tag in the bounded sample.
    rows = some.mapInArrow(count, "kind string, inside boolean, n long").groupBy("kind", "inside").agg(F.sum("n").alias("n"))
    return weigh({(r.kind, r.inside): r.n for r in rows.collect()})


def extract_main_text(scores: dict[str, float]) -> Callable[[Column], Column]:
    """A column function from html to its main text; null or empty pages give an empty text.

    Pages are read whole, however long they are, and repeated pages each get their text.
    """

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p, scores) if p else "" for p in pages.to_pylist()], pa.string())

    return lambda html: extract(html.cast("string"))
