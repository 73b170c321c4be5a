"""Main text of web pages, found through the template that pages of one host share.

Tokens are a page's elements, told apart by their path, and its blocks of text, told apart by path and
wording.  Tokens found on the same pages of a host have the same occurrence vector and belong to one
class.  The class of the page root is on every page; others are nested in it, such as the menu of a
section.  A block of text that is on every page that has one of the elements around it belongs to the
template and is left out, unless it is in the slot that holds the articles: headings recur there too.
That slot is an element that calls itself an article, whose text is all that is kept, or else the
smallest element that holds most of what varies, which is kept with all that varies around it.  Elements whose tag or name marks them as
menus, adverts, forms or comments are left out as well, as their text may vary.

Occurrence vectors are never written out: their hashes are combined page by page, so a host with a
third of all pages costs one row per token and task.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Container, Iterable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.llm.tables import read_table, sized, stored

BROADCAST_HOSTS = 100_000  # templates sent to every executor at most; beyond, a shuffle join
PROSE_SHARE = 0.5  # of a host's plain text that a slot must hold to count as the article
# Text shared by fewer pages, or by a smaller share of a host's pages, may be that of near copies of one article.
TEMPLATE_PAGES = 3
TEMPLATE_SHARE = 0.1

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<(?=/?[a-zA-Z])[^<]*\Z|[^<]+|<""", re.S)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
_SPACE = re.compile(r"\s+")
_WORD = re.compile(r"[a-z]+")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title xmp iframe noembed noframes".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr img br".split())
# An opening tag ends open elements of these names, up to the nearest border.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "thead": {"tr", "td", "th"}, "tbody": {"thead", "tbody", "tr", "td", "th"}, "tfoot": {"tbody", "tr", "td", "th"},
    "option": {"option"}, "body": {"head"},
}
BORDERS = set("ul ol dl table article section main body html".split())
# Elements whose text is never an article's own.
HIDDEN = set("head script style noscript template button select textarea dialog iframe svg canvas object audio video title xmp noembed noframes".split())
# Elements beside an article, unless they turn out to be around it.
CHROME = set("nav footer aside menu".split())
# Words in class, id or role that mark the same; a word like "has-sidebar" may also sit on a wrapper of the whole page.
CHROME_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus "
    "footer gdpr masthead menu modal nav navbar navigation newsletter notice notices overlay popup promo promotion related search share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget".split()
)
ARTICLE_NAMES = {"article", "main"}


def _names(attributes: str) -> tuple[set[str], bool]:
    """Words of class, id and role, and whether the element is hidden."""
    words, hidden = set(), False
    for key, *values in _NAMES.findall(attributes):
        value = "".join(values).lower()
        if key.lower() in ("hidden", "aria-hidden"):
            hidden = hidden or (value != "false" if key.lower() == "aria-hidden" else True)
        else:
            words.update(_WORD.findall(value))
    return words, hidden


@dataclass
class _Box:
    """An element that may be chrome, or an article or main element."""

    path: tuple[str, ...]
    suspect: bool  # may be chrome
    wrapper: bool  # and if so, may be a wrapper of the whole page: only its name or a form speaks against it
    around: tuple[_Box, ...]  # the boxes that it is in, from the outside
    shaded: bool  # it or a box around it may be chrome
    prose: int = 0  # characters below it outside links


def page_pieces(source: str, article: tuple[str, ...] = ()) -> list[tuple[tuple[str, ...], int, bool, str]]:
    """``(path, block, chrome, text)`` of every piece of text, and with no text of every element opened.

    ``path`` names the open elements, with their class words; pieces with one ``block`` number belong
    to one block.  Unclosed, crossed and cut-off tags are tolerated.

    What is around the article isn't chrome, whatever its name: the element at the path ``article`` and
    the page's largest article or main element free all elements around them.  On a page without such
    an element outside all chrome, one that holds most of the prose isn't chrome by its name either.
    """
    pieces, boxes, total = [], [], 0
    for path, block, hidden, inside, text in _pieces(source, boxes):
        pieces.append((path, block, hidden, inside, text))
        if text and not hidden and not any(map(_linked, path)):
            size = len(text.strip())
            total += size
            for box in inside:
                box.prose += size
    chrome = {id(b) for b in boxes if b.suspect}
    if chrome:
        articles = [b for b in boxes if not b.suspect and b.prose]
        largest = max(articles, key=lambda b: b.prose, default=None)
        free = list(largest.around) if largest else []
        if all(b.shaded for b in articles):
            free += [b for b in boxes if b.wrapper and 2 * b.prose > total]
        free += [b for b in boxes if article[: len(b.path)] == b.path]
        chrome -= set(map(id, free))
    return [(path, block, hidden or any(id(b) in chrome for b in inside), text) for path, block, hidden, inside, text in pieces]


def _pieces(source: str, boxes: list[_Box]) -> Iterator[tuple[tuple[str, ...], int, bool, tuple[_Box, ...], str]]:
    """``(path, block, hidden, inside, text)``, with the boxes around each piece. New ones are added to ``boxes``."""
    open_, path, dark, inside, block, raw = [], (), [False], [()], 0, None
    for m in _TAG.finditer(source):
        closing, name, attributes = m.groups()
        if name is None:
            text = m.group()
            if not raw and (text[0] != "<" or text == "<"):
                yield path, block, dark[-1], inside[-1], text
            continue
        name = name.lower()
        if raw and not (closing and name == raw):
            continue  # markup inside a script or style is its text
        raw = None
        if name not in INLINE:
            block += 1
        keep = len(open_)
        if closing:
            if name not in open_:
                continue
            keep = len(open_) - 1 - open_[::-1].index(name)
        else:
            ends = ENDS.get(name, set()) if name in INLINE or name in ENDS else {"p"}
            for i in range(len(open_) - 1, -1, -1):
                if open_[i] in ends:
                    keep = i
                elif open_[i] in BORDERS:
                    break
        if keep < len(open_):
            del open_[keep:], dark[keep + 1 :], inside[keep + 1 :]
            path = path[:keep]
        if closing:
            continue
        if name == "br":
            yield path, block, dark[-1], inside[-1], " "
        if name in VOID:
            continue
        words, hidden = _names(attributes) if attributes else (set(), False)
        site_header = name == "header" and not ARTICLE_NAMES & set(open_)
        open_.append(name)
        path += (".".join([name, *sorted(words)[:6]]),)
        dark.append(dark[-1] or hidden or name in HIDDEN)
        around = inside[-1]
        named = name not in ("html", "body", "article", "main") and bool(words & CHROME_NAMES)
        suspect = named or site_header or name in CHROME or name == "form"
        if suspect or (name in ARTICLE_NAMES and not words & {"comment", "comments"}):
            wrapper = suspect and not site_header and name not in CHROME
            boxes.append(_Box(path, suspect, wrapper, around, suspect or bool(around and around[-1].shaded)))
            around = (*around, boxes[-1])
        inside.append(around)
        yield path, block, dark[-1], around, ""
        raw = name if name in RAW and not attributes.endswith("/") else None


def _linked(name: str) -> bool:
    return name == "a" or name.startswith("a.")


def _host(url: str | None) -> str | None:
    found = re.match(r"\s*(?:[a-zA-Z][\w+.-]*:)?//([^/?#\s]*)", url or "")
    return found[1].lower() if found else None


def _blocks(pieces: Iterable[tuple[tuple[str, ...], int, str]]) -> Iterator[tuple[tuple[str, ...], str, int]]:
    """``(path, text, linked)`` of every block with text: its element, its clean text, and how much of that is in links."""
    blocks: dict[int, list[tuple[tuple[str, ...], str]]] = {}
    for path, block, text in pieces:
        blocks.setdefault(block, []).append((path, text))
    for found in blocks.values():
        text = _SPACE.sub(" ", html.unescape("".join(t for _, t in found))).strip()
        if text:
            path = found[0][0]
            while path and path[-1].split(".")[0] in INLINE:
                path = path[:-1]
            yield path, text, min(len(text), sum(len(t.strip()) for p, t in found if any(map(_linked, p))))


def _key(path: tuple[str, ...], text: str) -> int:
    """Stands for a block of text at its place; never 0, which stands for the element itself."""
    return int.from_bytes(blake2b(f"{'/'.join(path)}\n{text}".encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True) or 1


def _page_tokens(source: str) -> tuple[int, dict[tuple[tuple[str, ...], int], list[int]]]:
    """A hash of the page's whole text, and per token how often it occurs, and its plain and linked characters."""
    found: dict[tuple[tuple[str, ...], int], list[int]] = defaultdict(lambda: [0, 0, 0])
    pieces, story = page_pieces(source), blake2b(digest_size=8)
    for path, _, _, text in pieces:
        if not text:
            found[path, 0][0] += 1
    for path, text, linked in _blocks((path, block, text) for path, block, chrome, text in pieces if text and not chrome):
        story.update(text.encode("utf-8", "replace"))
        own = found[path, _key(path, text)]
        own[0] += 1
        for counts in (own, *(found[path[:depth], 0] for depth in range(1, len(path) + 1))):
            counts[1] += len(text) - linked
            counts[2] += linked
    return int.from_bytes(story.digest(), "little", signed=True), found


_TOKENS = "host string, path string, text long, page_id long, story long, times long, plain long, linked long"


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in _TOKENS.split(", ")]
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part, rows = batch.slice(at, 500), []
            for page, url, source in zip(*(part.column(c).to_pylist() for c in ("page_id", "url", "html"))):
                host = _host(url)
                if host is not None:
                    story, found = _page_tokens(source or "")
                    rows += [(host, "/".join(path), text, page, story, *counts) for (path, text), counts in found.items() if counts[0]]
            columns = list(zip(*rows)) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string() if i < 2 else pa.int64()) for i, c in enumerate(columns)], names)


def host_templates(pages: DataFrame, prose_share: float = PROSE_SHARE) -> DataFrame:
    """``host, article, slot, texts``: the path of the element that calls itself a host's article, if there is one, of
    the smallest element that holds most of what varies, and the keys of the blocks of text that belong to the template."""
    tokens = pages.select("page_id", "url", "html").mapInArrow(_tokens, _TOKENS)
    classes = tokens.groupBy("host", "path", "text").agg(
        F.bit_xor(F.xxhash64("page_id")).alias("vector"), F.count("*").alias("pages"), F.max("times").alias("times"),
        F.min("story").alias("story"), F.max("story").alias("other"), F.sum("plain").alias("plain"), F.sum("linked").alias("linked"),
    )
    # Text that only copies of one page share is their own.
    classes = stored(classes.where((F.col("text") == 0) | ((F.col("pages") >= TEMPLATE_PAGES) & (F.col("story") != F.col("other")))), "classes")
    elements = classes.where("text = 0")
    root = F.max_by(F.struct("pages", "plain"), F.struct("pages", "plain")).alias("root")
    root = sized(elements.where("path not like '%/%'").groupBy("host").agg(root), "roots", BROADCAST_HOSTS)
    wide = F.col("pages") >= F.col("root.pages") * TEMPLATE_SHARE

    # Every shared text with each element around it.
    parts = F.split("path", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, 1, i), "/"))
    shared = classes.where("text <> 0").join(root, "host").where(wide)
    shared = shared.select("host", "text", "vector", "pages", "plain", F.explode(above).alias("path"))
    nested = shared.join(elements.select("host", "path", "vector", "pages"), ["host", "path", "vector", "pages"])
    fixed = stored(nested.select("host", "text").distinct(), "template-texts")
    texts = fixed.groupBy("host").agg(F.collect_list("text").alias("texts"))

    # Slots are judged by what varies in them.
    constant = shared.join(fixed, ["host", "text"], "left_semi").groupBy("host", "path").agg(F.sum("plain").alias("constant"))
    varying = elements.join(constant, ["host", "path"], "left").withColumn("plain", F.col("plain") - F.coalesce("constant", F.lit(0)))
    total = varying.where("path not like '%/%'").groupBy("host").agg(F.max("plain").alias("total"))
    slots = varying.join(root, "host").join(sized(total, "totals", BROADCAST_HOSTS), "host").where(wide & (F.col("times") == 1))
    name = F.element_at(F.split("path", "/"), -1)
    holds = (F.col("plain") >= F.col("total") * prose_share) & (F.col("plain") > F.col("linked"))
    named = F.when(F.split(name, "[.]")[0].isin(*ARTICLE_NAMES), F.col("path"))
    size = F.struct(F.size(F.split("path", "/")), "plain")
    article = slots.where(holds).groupBy("host").agg(F.max_by(named, F.when(named.isNotNull(), size)).alias("article"), F.max_by("path", size).alias("slot"))
    return article.join(texts, "host", "full")


def article_text(source: str, article: str | None, slot: str | None = None, template: Container[int] = ()) -> str:
    """All blocks of text below the host's article element, joined by an empty line.

    Without an article element (or on a page that lacks it): below the page's own article or main
    elements if they hold most of the text, else all but those of the ``template`` outside the ``slot``.
    """
    chosen = tuple(article.split("/")) if article else ()
    pieces = ((path, block, text) for path, block, chrome, text in page_pieces(source, chosen) if text and not chrome)
    blocks = list(_blocks(pieces))
    inside = [b for b in blocks if chosen and b[0][: len(chosen)] == chosen]
    if not inside:
        inside = [b for b in blocks if any(x.split(".")[0] in ARTICLE_NAMES for x in b[0])]
        main = tuple(slot.split("/")) if slot else ("",)
        blocks = [b for b in blocks if b[0][: len(main)] == main or _key(b[0], b[1]) not in template]
        # Teasers of other articles may be the only article elements.
        if sum(len(b[1]) for b in inside) <= PROSE_SHARE * sum(len(b[1]) for b in blocks):
            inside = blocks
    return "\n\n".join(text for _, text, _ in inside)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            rows = zip(*(part.column(c).to_pylist() for c in ("html", "article", "slot", "texts")))
            texts = [article_text(h or "", a, s, frozenset(t or ())) for h, a, s, t in rows]
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_articles(pages: DataFrame) -> DataFrame:
    """``page_id, url, text``: the article of every page, whole.

    Character references are decoded; white space inside a block becomes one space; blocks come in
    page order, an empty line between them.  Null, empty and text-free pages give an empty text; a
    null or odd URL has no host and its page is read on its own.  One row per input row; extra
    columns are ignored.
    """
    templates = sized(host_templates(pages), "templates", BROADCAST_HOSTS)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^\s*(?:[a-zA-Z][\w+.-]*:)?//([^/?#\s]*)", 1)).alias("host")
    joined = pages.select("page_id", "url", "html", host).join(templates, "host", "left")
    return joined.select("page_id", "url", "html", "article", "slot", "texts").mapInArrow(_extract, "page_id long, url string, text string")


def page_articles(spark, folder: str) -> DataFrame:
    """Main text of all ``pages`` and its length in characters."""
    return extract_articles(read_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
