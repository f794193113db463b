"""Main text of web pages, as the best-scoring run of words and tags."""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from importlib import resources
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from larder.llm.tables import table

# Elements whose content is never text of the page: those in which browsers see
# no tags, and others, which may hold elements.
_RAW = "script|style|iframe|textarea|title"
_SILENT = frozenset("noscript template svg math object canvas audio video select button".split())
_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <({_RAW})\b(?:"[^"]*"|'[^']*'|[^>"'])*+>.*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)(?:>|\Z)
    | <[!?/a-z][^>]*(?:>|\Z)""",
    re.S | re.I | re.X,
)
_NEXT = {tag: re.compile(rf"<(/?){tag}\b", re.I) for tag in _SILENT}
# Names of what is no main text, wherever it stands; a wrapper may name what it
# holds beside the main text.
_UNWANTED = frozenset(
    "ad ads adsense advert adverts advertisement advertising advertorial banner breadcrumb breadcrumbs comment comments commentlist "
    "cookie cookies disclaimer disqus footer masthead modal nav navbar navigation newsletter pager pagination popup promo promoted "
    "related replies respond share sharing sidebar signup social sponsor sponsored subscribe subscription".split()
)
# A name that begins or ends so tells what an article is about, or in what state
# a page is: "category-social", "tag-ads", "has-sidebar", "comments-open".
_ABOUT = frozenset("category format has no tag topic with".split())
_STATE = frozenset("allowed closed disabled enabled off on open".split())
# An article may be paid for and still be the main text.
_PAID = frozenset("advertorial promoted sponsor sponsored".split())
_ARTICLE = frozenset("article entry hentry post story".split())
_WRAPPER = frozenset(["container", "layout", "wrap", "wrapper"])
_CONTENT = frozenset("article main section .article .content .entry .post .story".split())
# Mark of all that an unwanted element holds.
UNWANTED = "!unwanted"
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SPACE = re.compile(r"\s+")
# Tags that stand for the marks around the main text of labelled pages.
_MARKS = {"<!--main-->": "<main-starts>", "<!--/main-->": "<main-ends>"}
_VOID = frozenset("main-starts main-ends area base br col embed hr img input link meta param source track wbr".split())
_BLOCK = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
# Elements that end where the next of their kind begins.
_SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}


# Less than a short headline is worth.
MOST_COST = 4.0


class Piece(NamedTuple):
    """A tag, or the words up to the next tag."""

    tag: str  # "" for words, "/p" for a closing tag
    text: str
    inside: frozenset[str]  # names of all elements around it, and parts of their classes and ids


def _name_parts(attributes: str) -> set[str]:
    """Parts of all names in an element's class, id and role, in lower case.
    Names that tell a subject or a state count for nothing unwanted."""
    found = set()
    for name in " ".join("".join(n) for n in _NAMES.findall(attributes)).split():
        parts = [x.lower() for x in _PART.findall(name)]
        if len(parts) > 1 and (parts[0] in _ABOUT or parts[-1] in _STATE):
            parts = [x for x in parts if x not in _UNWANTED]
        found.update(parts)
    return found


def _unwanted(tag: str, names: set[str], around: frozenset[str]) -> bool:
    if tag in ("html", "body", "main"):
        return False
    if tag in ("nav", "aside", "footer"):
        return True
    if tag == "header" and not names & {"article", "entry", "post", "story"} and around.isdisjoint(_CONTENT):
        return True  # the site's header, not an article's
    # "ad-wrapper" is unwanted, "content-sidebar-wrap" isn't.
    wraps = names & _WRAPPER and names & {"content", "main", "page"}
    unwanted = names & _UNWANTED
    if names & _ARTICLE:
        unwanted -= _PAID
    return bool(unwanted) and not wraps


def pieces(page: str) -> Iterator[Piece]:
    """Cut a page into its tags and the words between them.  Comments, scripts,
    styles and their like are passed over; unclosed and unopened tags are taken
    as browsers do, roughly.  A button or its like that is never closed ends at
    the next block."""
    open_: list[tuple[str, frozenset[str]]] = []
    count: Counter[str] = Counter()  # open elements of each name

    def end(level: int) -> None:
        count.subtract(t for t, _ in open_[level:])
        del open_[level:]

    inside: frozenset[str] = frozenset()
    at = 0
    # How many elements are around the outermost silent one, and if it is closed.
    silent, closed = None, False
    for m in _TOKEN.finditer(page):
        if m.start() > at and silent is None:
            yield Piece("", page[at : m.start()], inside)
        at = m.end()
        close, tag = m[2], (m[3] or "").lower()
        if not tag:
            continue
        if close:
            if count[tag]:
                level = next(i for i in range(len(open_) - 1, -1, -1) if open_[i][0] == tag)
                end(level)
                if silent is not None and level <= silent:
                    silent = None
        else:
            if silent is not None and not closed and tag in _BLOCK:
                end(silent)
                silent = None
            if silent is None:
                if tag in _BLOCK and open_ and open_[-1][0] != "p" and any(t == "p" for t, _ in open_[-4:]):
                    # A block ends an open paragraph, with what is still open in it.
                    end(next(i for i in range(len(open_) - 1, -1, -1) if open_[i][0] == "p"))
                while open_ and (open_[-1][0] in _SIBLINGS.get(tag, ()) or open_[-1][0] == "p" and tag in _BLOCK):
                    end(len(open_) - 1)
            ended = tag in _VOID or m[4].endswith("/") and (tag in ("svg", "math") or silent is not None)
            if not ended:
                if tag in _SILENT and silent is None:
                    following = _NEXT[tag].search(page, at)
                    silent, closed = len(open_), bool(following and following[1])
                around = open_[-1][1] if open_ else frozenset()
                names = _name_parts(m[4])
                if _unwanted(tag, names, around):
                    around |= {UNWANTED}
                else:
                    names -= _UNWANTED
                count[tag] += 1
                open_.append((tag, around | {tag} | {f".{x}" for x in names}))
        inside = open_[-1][1] if open_ else frozenset()
        if silent is None and tag not in _SILENT:
            yield Piece(close + tag, "", inside)
    if at < len(page) and silent is None:
        yield Piece("", page[at:], inside)


class Weights(NamedTuple):
    """Scores of a word by what is around it, and of a tag."""

    word: float
    around: dict[str, float]
    tags: dict[str, float]
    unknown_tag: float

    def score(self, piece: Piece) -> float:
        if piece.tag:
            return self.tags.get(piece.tag, self.unknown_tag)
        if UNWANTED in piece.inside:
            return -1.0 * len(piece.text.split())
        known = [self.around[name] for name in piece.inside if name in self.around]
        # Being in an article doesn't make up for being in its comments.
        each = self.word + min(2.0, max([0.0, *known])) + sum(w for w in known if w < 0)
        # A short advert must not outweigh the paragraphs after it.
        return max(-1.0, min(2.0, each)) * len(piece.text.split())


def learn_weights(labelled: list[str]) -> Weights:
    """Weights from pages in which ``<!--main-->`` and ``<!--/main-->`` enclose
    the main text: log odds of being in it, for words and tags."""
    words, tags, total = (Counter(), Counter()), (Counter(), Counter()), [0, 0]
    for page in labelled:
        main = False
        for mark, tag in _MARKS.items():
            page = page.replace(mark, tag)
        for piece in pieces(page):
            if f"<{piece.tag}>" in _MARKS.values():
                main = piece.tag == "main-starts"
            elif piece.tag:
                tags[main][piece.tag] += 1
            else:
                n = len(piece.text.split())
                total[main] += n
                words[main].update({name: n for name in piece.inside if name != UNWANTED})

    def odds(counts: tuple[Counter, Counter], name: str, prior: float) -> float:
        return math.log((counts[1][name] + 1) / (counts[0][name] + 1)) - prior

    even = math.log((total[1] + 1) / (total[0] + 1))
    around = {name: odds(words, name, even) for name in {*words[0], *words[1]}}
    # Elements such as div, common in and out of main text, say too little.
    around = {name: weight for name, weight in around.items() if abs(weight) > 0.6}
    # Tags always cost, and those that are rare in main text cost more, but a
    # short paragraph at the end of an article must still be worth its tags.
    cost = {name: min(-0.1, odds(tags, name, 0.0) / 4) for name in {*tags[0], *tags[1]}}
    return Weights(1.0, around, cost, -0.2)


@lru_cache(1)
def default_weights() -> Weights:
    folder = resources.files(__package__) / "labelled_pages"
    return learn_weights([f.read_text("utf-8") for f in sorted(folder.iterdir(), key=str) if f.name.endswith(".html")])


def best_run(scores: list[float]) -> tuple[int, int]:
    """Bounds of the contiguous run with the greatest sum, in one pass; of equal
    ones the first, and (0, 0) if no sum is above zero."""
    best, bounds, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, bounds = total, (start, i + 1)
    return bounds


def bounded(found: list[Piece], scores: list[float]) -> list[float]:
    """Scores in which no unwanted element costs more than ``MOST_COST``, so that
    the main text can go on behind it."""
    out, spent = [], 0.0
    for piece, score in zip(found, scores):
        if UNWANTED in piece.inside:
            score = max(score, -MOST_COST - spent)
            spent += score
        else:
            spent = 0.0
        out.append(score)
    return out


def main_text(page: str, weights: Weights | None = None) -> str:
    """The main text of a page, "" if it has none.

    Words score by the elements around them and tags score negative; the run of
    pieces with the greatest sum is the content.  Blocks in it whose words score
    negative, such as an advert between two paragraphs, are left out.  Blocks are
    joined by an empty line, and white space inside a block is one space."""
    weights = weights or default_weights()
    found = list(pieces(page))
    scores = [weights.score(p) for p in found]
    start, end = best_run(bounded(found, scores))
    # A block is in or out as a whole.
    while 0 < start < end and found[start - 1].tag.lstrip("/") not in _BLOCK:
        start -= 1
    while start < end < len(found) and found[end].tag.lstrip("/") not in _BLOCK:
        end += 1
    blocks, now, worth = [], [], 0.0
    for piece, score in [*zip(found[start:end], scores[start:end]), (Piece("hr", "", frozenset()), 0.0)]:
        if piece.tag.lstrip("/") in _BLOCK:
            if worth > 0:
                blocks.append("".join(now))
            now, worth = [], 0.0
        elif piece.tag in ("br", "td", "th", "/td", "/th"):
            now.append(" ")
        elif not piece.tag:
            now.append(piece.text)
            worth += score
    texts = (_SPACE.sub(" ", html.unescape(b)).strip() for b in blocks)
    return "\n\n".join(t for t in texts if t)


def extract_main_text(pages: DataFrame, weights: Weights | None = None) -> DataFrame:
    """Extract the main text of pages (page_id, url, html).

    Returns one row per page: page_id, url, text and n_chars, its length.  A
    null or empty html, and a page without any content, give the empty text;
    repeated rows stay."""
    weights = weights or default_weights()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py() or "", weights) for x in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    kinds = ", ".join(f"{n} {pages.schema[n].dataType.simpleString()}" for n in ("page_id", "url"))
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"{kinds}, text string, n_chars long")


def extract_main_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_main_text(table(spark, data_dir, "pages"))
