"""Extracts the main text of web pages as their best-scoring stretch of markup."""

from __future__ import annotations

import html
import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.words import slices
from cohortlab.session import ship_kernels

# Elements whose content is no markup, or no text.
RAW = "script style noscript template textarea title svg math iframe object canvas audio video select".split()
# Elements that hold what stands around an article, and words in a class, id or role that say the same.
AROUND = set("nav aside footer form button dialog menu head".split())
AROUND_WORDS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer form header"
    " login menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted recommended related replies reply"
    " respond search share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget".split()
)
# How surely an element stands around an article. A word within a longer name may also describe a wrapper ("has-sidebar").
PERHAPS, PLAINLY = 1, 2
# Elements that mark an article as such, and names of those that hold a reader's comment instead.
ARTICLE = {"article", "main"}
COMMENT_NAMES = {"comment", "comment-body"}
# Elements that stand inside a line of text; all others end it.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that learned weights tell apart; others share one weight.
KNOWN = INLINE | AROUND | ARTICLE | set("body html div section header p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tr td th blockquote pre figure figcaption hr".split())

# A quotation mark opens a value only after an equals sign; a stray one elsewhere does not hide the end of its tag.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>" + "|".join(RAW) + r")\b" + _ATTRIBUTES + r">.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attributes>" + _ATTRIBUTES + r")(?:>|\Z)|<[!?][^>]*+(?:>|\Z)",
    re.I | re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.I)

TAG_COST = 40.0


@dataclass(slots=True)
class Part:
    """A tag (``name`` set) or a stretch of text between tags."""

    text: str
    name: str = ""
    close: bool = False
    around: int = 0
    header: bool = False
    comment: bool = False
    match: int = -1
    skipped: bool = False


def _describe(part: Part, attributes: str) -> None:
    """Note what an opening tag says of its element: hidden, around an article, a header, a reader's comment."""
    found = {}
    for key, *values in _ATTRIBUTE.findall(attributes):
        found.setdefault(key.lower(), "".join(values).lower())
    names = {n for key in ("class", "id", "role") for n in found.get(key, "").split()}
    if part.name in ARTICLE:
        part.comment = bool(names & COMMENT_NAMES)
    elif "hidden" in found or found.get("aria-hidden") == "true" or _NOT_DISPLAYED.search(found.get("style", "")):
        part.around = PLAINLY
    else:
        words = {w for n in names for w in re.split(r"[^a-z]+", n)} & AROUND_WORDS
        part.header = part.name == "header" or (words == {"header"} and part.name not in AROUND)
        # Some sites put the whole page into one form.
        plain = part.name == "header" or (part.name in AROUND and part.name != "form") or names & AROUND_WORDS
        part.around = PLAINLY if plain else PERHAPS if words or part.name == "form" else 0


def parts_of(page: str) -> list[Part]:
    """Tags and texts in page order. What belongs to closed elements around an article is marked as skipped."""
    parts, at, opened = [], 0, {}
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            parts.append(Part(page[at : token.start()]))
        at = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        part = Part("", name, bool(token["close"]))
        if part.close:
            if opened.get(name):
                part.match = opened[name].pop()
                parts[part.match].match = len(parts)
        elif name not in VOID:
            opened.setdefault(name, []).append(len(parts))
            if name not in ("html", "body") and (token["attributes"] or name in AROUND or name == "header"):
                _describe(part, token["attributes"])
        parts.append(part)
    if at < len(page):
        parts.append(Part(page[at:]))
    _skip_around(parts)
    return parts


def _own_articles(parts: list[Part]) -> list[int]:
    """Where the page's own articles start: ``main`` elements, and articles inside the fewest elements that stand around one.

    Articles further inside such elements are teasers or comments.
    """
    depth, articles, mains = 0, {}, {}
    for i, part in enumerate(parts):
        if part.close:
            depth -= part.match >= 0 and parts[part.match].around > 0
        elif part.match > i:
            if part.name in ARTICLE and not part.comment:
                (mains if part.name == "main" else articles)[i] = depth
            depth += part.around > 0
    starts = list(articles)
    alone = [d for i, d in mains.items() if bisect(starts, i) == bisect(starts, parts[i].match)]
    least = min([*articles.values(), *alone], default=0)
    return sorted([*mains, *(i for i, d in articles.items() if d == least)])


def _skip_around(parts: list[Part]) -> None:
    """Mark closed elements around an article as skipped.

    An element that holds an article of the page stays, whatever its names say. So does one that only perhaps stands
    around an article and holds most words of the article it is in, or of the page.
    """
    own, words, until, scopes = _own_articles(parts), None, -1, [(0, len(parts))]
    for i, part in enumerate(parts):
        while len(scopes) > 1 and scopes[-1][1] < i:
            scopes.pop()
        if i > until and not part.close and part.match > i:
            if part.name in ARTICLE:
                scopes.append((i, part.match))
            # A header inside an article carries its title; elsewhere it belongs to the site.
            elif part.around and not (part.header and len(scopes) > 1) and bisect(own, i) == bisect(own, part.match):
                most = False
                if part.around == PERHAPS:
                    words, (start, end) = words or _words_before(parts, own), scopes[-1]
                    most = 2 * (words[part.match] - words[i]) > words[end] - words[start]
                until = until if most else part.match
        part.skipped = i <= until


def _words_before(parts: list[Part], own: list[int]) -> list[int]:
    """Number of words before each part, without those in links and in elements that plainly stand around an article."""
    counts, until = [0], -1
    for i, part in enumerate(parts):
        if not part.close and (part.name == "a" or (part.around == PLAINLY and bisect(own, i) == bisect(own, part.match))):
            until = max(until, part.match)
        counts.append(0 if part.name or i < until else len(part.text.split()))
    return list(accumulate(counts))


def _kind(part: Part) -> str:
    return ("/" if part.close else "") + (part.name if part.name in KNOWN else "other")


def tag_places(page: str) -> Counter:
    """How often each kind of tag stands inside or outside the articles that a page marks; empty without any."""
    parts, counts = parts_of(page), Counter()
    inside = [False] * len(parts)
    for i, part in enumerate(parts):
        if part.name in ARTICLE and part.match > i and not part.close and not part.skipped:
            inside[i + 1 : part.match] = [True] * (part.match - i - 1)
    if any(inside):
        counts.update((_kind(p), within) for p, within in zip(parts, inside, strict=True) if p.name and not p.skipped)
    return counts


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """Bounds of the contiguous run with the highest sum, found in one scan; (0, 0) if nothing is positive."""
    best, bounds, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, bounds = total, (start, i + 1)
    return bounds


def main_text(page: str, costs: dict[str, float]) -> str:
    """Text of the page's best stretch: each word scores 1, each tag costs what ``costs`` says of its kind.

    Tags inside an article that the page marks cost nothing, however it is laid out.
    """
    parts = parts_of(page)
    scores = [0.0 if p.skipped else -costs.get(_kind(p), 1.0) if p.name else float(len(p.text.split())) for p in parts]
    own = [i for i in _own_articles(parts) if not parts[i].skipped]
    for i in [i for i in own if parts[i].name == "article"] or own:
        scores[i : parts[i].match + 1] = [max(x, 0.0) for x in scores[i : parts[i].match + 1]]
    start, end = best_stretch(scores)
    blocks, line = [], []
    for part in parts[start:end]:
        if part.name and part.name not in INLINE:
            blocks.append("".join(line))
            line = []
        elif part.name == "br":
            line.append(" ")
        elif not part.name and not part.skipped:
            line.append(html.unescape(part.text))
    blocks.append("".join(line))
    return "\n".join(b for b in (" ".join(block.split()) for block in blocks) if b)


def learn_tag_costs(pages: DataFrame) -> dict[str, float]:
    """Cost of each kind of tag, from all pages that mark their article with an element of its own.

    A tag that only ever stands outside articles costs ``TAG_COST`` words, one that only stands inside
    costs nothing. The counts have a fixed number of kinds.
    """
    ship_kernels()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()
        for batch in batches:
            for page in batch.column("html"):
                total.update(tag_places(page.as_py()))
        yield pa.RecordBatch.from_pylist(
            [{"kind": k, "inside": i, "n": n} for (k, i), n in total.items()],
            schema=pa.schema([("kind", pa.string()), ("inside", pa.bool_()), ("n", pa.int64())]),
        )

    counted = pages.select("html").where("html is not null").mapInArrow(count, "kind string, inside boolean, n long")
    rows = counted.groupBy("kind").agg(F.sum("n").alias("n"), F.sum(F.when(~F.col("inside"), F.col("n")).otherwise(0)).alias("outside")).collect()
    return {r["kind"]: TAG_COST * r["outside"] / (r["n"] + 1) for r in rows}


def extract_main_text(pages: DataFrame, costs: dict[str, float]) -> DataFrame:
    """All columns of ``pages`` but ``html``, and ``text``, which replaces a column of that name.

    Leaves out menus, page headers and footers, sidebars, notices, adverts, forms, scripts, styles and reader
    comments. Character references are decoded, white space inside a block becomes one space, and
    blocks are joined by a line break. A null or empty page gives an empty text.
    """
    ship_kernels()
    kept = [c for c in pages.columns if c not in ("html", "text")]
    rows = pages.select(F.struct(*kept).alias("row") if kept else F.struct(F.lit(0).alias("none")).alias("row"), F.col("html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, column="html"):
            texts = [main_text(page.as_py() or "", costs) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    found = rows.mapInArrow(extract, rows.select("row", F.lit("").alias("text")).schema)
    return found.select(*[F.col("row").getField(c).alias(c) for c in kept], "text")
