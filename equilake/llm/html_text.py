"""Main text of web pages by tag-path ratios.

A page is read into blocks of text, each with its path of block-level tags from
the root.  Per path, text length and punctuation are summed and divided by the
number of blocks: articles repeat one path with long, punctuated blocks, menus
and lists repeat theirs with short, bare ones.  Ratios are smoothed over blocks
that follow one another, both kinds are fused, and the paths above a threshold
select the elements that hold the content.  Everything below these belongs to
it, lists, tables and short paragraphs too.

Elements that never hold main text by their meaning (scripts, menus, footers,
adverts and the like) are left out beforehand.  Words in a class, id or role only
lower the ratios of an element's text, since site templates also put them on
elements around the whole story; an article or main element raises them.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements whose content is no text of the page.
RAW = {
    "script", "style", "noscript", "template", "textarea", "title", "iframe", "object", "svg", "annotation", "canvas", "select", "xmp", "noembed", "noframes",
}
#: Those that go on to the end of the page where their end tag is missing; of the others only the tag is left out.
ENDLESS = {"script", "style", "textarea", "title", "xmp"}
#: Elements that hold no main text.
ASIDE = {"nav", "footer", "aside", "button", "menu", "dialog", "head"}
#: Names of what readers wrote: it can be more than the story, so only an h1 tells an element around both.
REPLIES = {"comment", "comments", "disqus", "replies", "respond"}
#: Parts of a name in which "ad" means an advert, unlike in "ad-lib".
BESIDE_AD = {
    "ad", "ads", "area", "banner", "block", "bottom", "box", "break", "card", "container", "content", "footer", "google", "header", "holder", "inline", "inner",
    "label", "left", "main", "native", "outer", "page", "panel", "place", "right", "section", "side", "sidebar", "site", "sky", "slot", "space", "text", "top",
    "unit", "widget", "wrap", "wrapper", "zone", "",
}
#: Words in class, id or role, and how far they lower the ratios of the text in their element: names of parts without main text, and of page layout.
LOWERED = dict.fromkeys(
    (
        "ad", "ads", "advert", "advertisement", "advertising", "breadcrumb", "breadcrumbs", "complementary", "consent", "contentinfo",
        "cookie", "cookies", "form", "gdpr", "menu", "nav", "navbar", "navigation", "newsletter", "pagination", "search", "sponsor", "sponsored",
        "subscribe",
    ),
    0.02,
) | dict.fromkeys(
    (
        "alert", "banner", "footer", "header", "masthead", "modal", "notice", "popup", "promo", "promoted", "related", "share", "sharing",
        "sidebar", "social", "toolbar", "widget",
    ),
    0.2,
) | dict.fromkeys(REPLIES, 0.001)
#: How far an element named footer and nothing else lowers them.
PAGE_FOOT = 0.02
#: Elements that run within a block of text.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "input", "ins", "kbd",
    "label", "mark", "nobr", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
    "math", "mfrac", "mi", "mn", "mo", "mover", "mroot", "mrow", "ms", "mspace", "msqrt", "mstyle", "msub", "msubsup", "msup", "mtext", "munder", "semantics",
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Ends of paths whose text is no menu even if all of it is a link.
LINKED_TEXT = {(t,) for t in ("p", *HEADINGS)}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: An opening tag closes these open ones, where the page leaves out their end tags.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: An end tag left out inside one of these is not looked for beyond it.
BARRIER = {"table", "ul", "ol", "dl", "article", "section", "main", "body", "html"}
#: Elements nested deeper than this count as part of the one around them, as in browsers.
DEEPEST = 512
#: A path is content if its fused ratio reaches this share of the best one.
THRESHOLD = 0.1
#: The share for text in another article than the best, or outside the best one's.
APART = 0.5
#: How far an article or main element raises the ratios of its text.
BONUS = 2.0

# every pattern takes what it can and never goes back, so that broken pages take no longer than others
_token = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attrs>(?:[^>=]++|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)",
    re.S | re.I,
)
_ends = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+(?:>|\Z)", re.I) for tag in RAW}
_marks = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_hidden = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_parts = re.compile(r"[^a-z]+")
_punctuation = re.compile(r"[.,;:!?。，、]")


#: Path of an element, the words that lower its ratios, and whether one is a whole name, as in "sidebar" but not in "has-sidebar".
Mark = tuple[tuple[str, ...], frozenset[str], bool]


@dataclass
class Block:
    path: tuple[str, ...]
    elements: tuple[int, ...]
    container: int
    text: str
    marks: frozenset[Mark]
    only_links: bool

    def work(self) -> int:
        """The outermost article around the block, else the main element, else 0."""
        return next((n for name in ("article", "main") for t, n in zip(self.path, self.elements[1:]) if t == name), 0)


def tags(page: str) -> Iterator[tuple[int, int, str, bool, str]]:
    """Start, end, name, whether it is an end tag, and attributes of every tag in order.

    Comments, and elements whose content is no text, come as one tag without a name.
    """
    at, unended = 0, set()
    while (start := page.find("<", at)) >= 0:
        if not (m := _token.match(page, start)):
            at = start + 1
            continue
        at, tag = m.end(), (m["tag"] or "").lower()
        if tag in RAW:
            if not m["end"] and tag not in unended and not (tag == "svg" and m["attrs"].endswith("/")):
                if end := _ends[tag].search(page, at):
                    at = end.end()
                else:
                    unended.add(tag)
                    at = len(page) if tag in ENDLESS else at
            tag = ""
        yield start, at, tag, bool(m["end"]), m["attrs"] or ""


def _is_aside(tag: str, attrs: str, within: set[str]) -> bool:
    return tag in ASIDE or tag == "header" and not within & {"article", "main"} or bool(attrs and _hidden.search(attrs))


def _words(tag: str, attrs: str) -> tuple[frozenset[str], bool]:
    if tag in {"html", "body", "main", *HEADINGS}:
        return frozenset(), False
    names = {name for m in _marks.finditer(attrs) for name in next(filter(None, m.groups()), "").lower().split()}
    parts = [set(_parts.split(name)) for name in names]
    words = {w for p in parts for w in p if w not in {"ad", "ads"} or p <= BESIDE_AD}
    return frozenset(LOWERED.keys() & {"form" if tag == "form" else "", *words}), not names.isdisjoint(LOWERED)


def blocks(page: str) -> list[Block]:
    """The page's blocks of text in order, without those of elements that hold no main text."""
    found: list[Block] = []
    open_tags: list[tuple[str, int, bool, frozenset[Mark]]] = [("", 0, False, frozenset())]  # name, number, without main text, marks
    pieces: list[str] = []
    made = at = 0
    in_link = plain = False

    def end_block() -> None:
        nonlocal plain
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text and not open_tags[-1][2]:
            inner = len(open_tags) > 1 and open_tags[-1][0] in {"p", "li", "td", "th", "dt", "dd", "pre", *HEADINGS}
            path, elements = tuple(t[0] for t in open_tags[1:]), tuple(t[1] for t in open_tags)
            found.append(Block(path, elements, elements[-2 if inner else -1], text, open_tags[-1][3], not plain))
        plain = False

    def close(names: set[str], beyond: bool = False) -> None:
        for i in range(len(open_tags) - 1, 0, -1):
            if open_tags[i][0] in names:
                del open_tags[i:]
                return
            if not beyond and open_tags[i][0] in BARRIER:
                return

    inline_aside = 0
    for start, end, tag, closing, attrs in tags(page):
        if not inline_aside:
            pieces.append(page[at:start])
            plain = plain or not in_link and not pieces[-1].isspace() and pieces[-1] != ""
        at = end
        if not tag:
            continue
        if tag == "a":
            in_link = not closing
        if tag in INLINE:
            if tag == "br":
                pieces.append(" ")
            elif inline_aside:
                inline_aside += 0 if tag in VOID else -1 if closing else 1
            elif not closing and tag not in VOID and attrs and _is_aside(tag, attrs, set()):
                inline_aside = 1
            continue
        inline_aside = 0
        end_block()
        if closing:
            close({tag}, beyond=tag in BARRIER or tag not in CLOSES)
        elif tag not in VOID and len(open_tags) <= DEEPEST:
            close({"p"})
            close(CLOSES.get(tag, set()))
            made += 1
            dropped = open_tags[-1][2] or _is_aside(tag, attrs, {t[0] for t in open_tags})
            marks, (words, whole) = open_tags[-1][3], _words(tag, attrs)
            if words:
                marks |= {((*(t[0] for t in open_tags[1:]), tag), words, whole)}
            open_tags.append((tag, made, dropped, marks))
    pieces.append(page[at:])
    plain = plain or bool(page[at:].strip())
    end_block()
    return found


def _around_story(found: list[Block]) -> set[Mark]:
    """Marks of elements around the main element or the only article, else around most of the punctuated text."""
    articles = {b.work() for b in found if "article" in b.path}
    name = "main" if any("main" in b.path for b in found) else "article" if len(articles) == 1 else None
    if name:
        outside = [(b.marks, b.path[: b.path.index(name)]) for b in found if name in b.path]
        return {mark for marks, path in outside for mark in marks if mark[0] == path[: len(mark[0])]}
    titled = {mark for b in found if b.path[-1:] == ("h1",) for mark in b.marks}
    amounts: dict[Mark, int] = defaultdict(int)
    total = 0
    for b in found:
        if _punctuation.search(b.text):
            total += len(b.text)
            for mark in b.marks:
                amounts[mark] += len(b.text)
    return {mark for mark, n in amounts.items() if 2 * n > total and (mark in titled or not mark[1] & REPLIES and not (mark[2] and "footer" in mark[1]))}


def _scores(found: list[Block], ignored: set[Mark]) -> list[float]:
    """For every block the best fused ratio of its path."""
    factor = lambda word, whole: PAGE_FOOT if whole and word == "footer" else LOWERED[word]
    lowered = [min((factor(w, mark[2]) for mark in b.marks - ignored for w in mark[1]), default=1.0) for b in found]
    keys = [(b.path, x) for b, x in zip(found, lowered)]
    sums: dict[tuple, list[float]] = defaultdict(lambda: [0, 0, 0])
    for b, key in zip(found, keys):
        for i, x in enumerate((len(b.text), len(_punctuation.findall(b.text)), 1)):
            sums[key][i] += x
    ratios = [(sums[k][0] / sums[k][2], 1 + sums[k][1] / sums[k][2]) for k in keys]
    best: dict[tuple, float] = defaultdict(float)
    for i, (b, key) in enumerate(zip(found, keys)):
        near = ratios[max(0, i - 1) : i + 2]
        length, marks = (sum(r[k] for r in near) / len(near) for k in (0, 1))
        fused = (length * marks * ratios[i][0] * ratios[i][1]) ** 0.5
        best[key] = max(best[key], fused * key[1] * (1 if {"article", "main"}.isdisjoint(b.path) else BONUS))
    return [best[k] for k in keys]


def main_text(page: str) -> str:
    """The page's main text, one line per block; empty if it has none."""
    found = blocks(page)
    if not found:
        return ""
    ignored = _around_story(found)
    while True:
        scores = _scores(found, ignored)
        top = found[max(range(len(found)), key=scores.__getitem__)]
        if top.marks <= ignored:
            break
        if not _punctuation.search(top.text):
            return ""
        ignored |= top.marks  # the best text of the page in spite of the words
    works = [b.work() for b in found]
    home = {n for t, n in zip(top.path, top.elements[1:]) if t in {"article", "main"}} or {0}
    limit = max(scores)
    chosen = [x >= limit * (THRESHOLD if w in home else APART) for x, w in zip(scores, works)]
    held = {w if "article" in b.path else b.container for b, w, c in zip(found, works, chosen) if c}
    alike = [b.elements for b in found if b.path == top.path and b.marks <= ignored]
    shared = [level[0] for level in zip(*alike) if len(set(level)) == 1]
    if len(alike) > 1 and len(shared) > 1 and top.path[len(shared) - 2] not in {"html", "body"}:
        held.add(shared[-1])
    whole_page = {n for b in found for t, n in zip(("", *b.path), b.elements) if t in {"", "html", "body"}}
    kept: list[str] = []
    for b, work, c in zip(found, works, chosen):
        below = held.intersection(b.elements)
        inside = below and ("article" not in b.path or work in held) or b.path and b.path[-1] in HEADINGS and work and work in home
        menu = b.only_links and b.path[-1:] not in LINKED_TEXT and (not kept or below <= whole_page)
        if c or inside and b.marks <= ignored and not menu:
            kept.append(b.text)
    return "\n".join(kept)


def extract_text(df: DataFrame, page: str = "html", keep: tuple[str, ...] = ("page_id", "url"), name: str = "text") -> DataFrame:
    """The columns ``keep`` and the main text of each whole page; NULL counts as an empty page, repeated rows repeat."""
    schema = ", ".join(f"`{c}` {dict(df.dtypes)[c]}" for c in keep) + f", `{name}` string"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(p.as_py() or "") for p in batch.column(len(keep))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], texts], names=[*keep, name])

    return df.select(*(df[c] for c in keep), df[page]).mapInArrow(run, schema)
