"""Main text of web pages, from the containers that the pages of a host agree on."""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.llm.text import map_rows
from carestar.llm.url_filters import host_of
from carestar.session import materialize, new_run_dir

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b[^<>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^<>\"'])*+)>"
    r"|<[!?/][^<>]*>",
    re.I | re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
_ASIDE = frozenset("nav footer aside button dialog menu head".split())
_ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie"
    " cookies disqus footer header menu nav navbar navigation newsletter notice notices popup promo related reply"
    " respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that say where an aside is or how it is built. Any other word makes the name one of content, as in share-price.
_PLACE_WORDS = frozenset(
    "area author bar block body bottom box button buttons children container content count desktop global icon icons"
    " inner item items left link links list main message meta mobile outer page panel policy primary right secondary"
    " section site slot sticky text thread title top unit widgets wrap wrapper".split()
)
_CONTENT_WORDS = frozenset("article blog entry post posts story".split())
DEEPEST = 256  # containers in a path

Block = tuple[tuple[str, ...], str, int]


@lru_cache(maxsize=10_000)
def _named_aside(names: str) -> bool:
    """Whether a class or id names an aside, as ``site-footer`` and ``post-comments`` do, but not ``post-header`` or ``has-sidebar``."""
    for name in names.split():
        words = set(re.split(r"[^a-z]+", name)) - {""}
        about = words - _ASIDE_WORDS - _PLACE_WORDS
        if words & _ASIDE_WORDS and (not about or about <= _CONTENT_WORDS and "header" not in words):
            return True
    return False


def _in_article(path: tuple[str, ...]) -> int:
    """The length of the path to the outermost article or main element; 0 if there is none."""
    return next((i for i, name in enumerate(path, 1) if name.partition(".")[0] in ("article", "main")), 0)


def _without_asides(found: list[tuple[Block, tuple[int, ...]]]) -> list[Block]:
    """The blocks outside asides; each comes with the numbers of the possible asides around it.

    Possible asides that hold the page's articles, or its first heading and
    most of its text, are wrappers and stay; without articles and headings,
    those with nine tenths of the text. If nothing else is left, all stay.
    """
    if not any(around for _, around in found):
        return [block for block, _ in found]
    sizes = [len(text) - linked for (_, text, linked), _ in found]
    wrappers: set[int] = set()
    settled = False
    articles = [
        i
        for i, ((path, *_), _) in enumerate(found)
        if sizes[i] and (end := _in_article(path)) and not _named_aside(path[end - 1])  # comments can be articles
    ]
    if articles:
        least = min(len(found[i][1]) for i in articles)
        own = [i for i in articles if len(found[i][1]) == least]
        if sum(sizes[i] for i in own) > sum(n for n, (_, around) in zip(sizes, found) if len(around) < least):
            settled = True
            wrappers.update(*(found[i][1] for i in own))
    held: dict[int, int] = defaultdict(int)
    for n, (_, around) in zip(sizes, found):
        for aside in around:
            held[aside] += n
    headed = next((around for (path, *_), around in found if path and re.match(r"h\d", path[-1])), None)
    if headed is not None:
        wrappers.update(aside for aside in headed if 2 * held[aside] > sum(sizes))
    elif not settled:
        wrappers.update(aside for aside, n in held.items() if 10 * n > 9 * sum(sizes))
    return [block for block, around in found if wrappers.issuperset(around)] or [block for block, _ in found]


def page_blocks(page: str) -> list[Block]:
    """The text blocks of ``page`` in order: the path of containers around each, its text, and its link characters.

    A path names each open element by tag and first class, digits left out, so
    that pages from one template agree; it ends after ``DEEPEST`` elements. Menus, headers outside an article,
    footers, sidebars, notices, adverts, forms and comments are left out.
    """
    found: list[tuple[Block, tuple[int, ...]]] = []
    stack: list[tuple[str, str]] = []  # open block elements: tag and generalised name
    opened: Counter[str] = Counter()  # their tags
    asides: list[tuple[int, int]] = []  # open elements that may be asides: size of the stack outside, and a number
    hidden: int | None = None  # size of the stack outside the outermost element that is left out
    words: list[str] = []
    linked, in_link, at = 0, False, 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(words)).split())
        if text and hidden is None:
            path = tuple(name for tag, name in stack[:DEEPEST] if tag != "p")
            found.append(((path, text, min(linked, len(text))), tuple(number for _, number in asides[:DEEPEST])))
        words.clear()
        linked = 0

    def pop(to: int) -> None:
        nonlocal hidden
        opened.subtract(t for t, _ in stack[to:])
        del stack[to:]
        if hidden is not None and to <= hidden:
            hidden = None
        while asides and to <= asides[-1][0]:
            asides.pop()

    for m in _TOKEN.finditer(page):
        words.append(page[at : m.start()])
        linked += in_link * (m.start() - at)
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag == "a":
            in_link = not m[2]
        if tag in _INLINE:
            if tag == "br":
                words.append(" ")
            continue
        close()
        if m[2]:
            if opened[tag]:
                pop(next(i for i in reversed(range(len(stack))) if stack[i][0] == tag))
            continue
        if tag in _VOID:
            continue
        if stack and stack[-1][0] == "p" or tag == "li" and stack and stack[-1][0] == "li":
            pop(len(stack) - 1)  # a new block ends an open paragraph; a new item ends the last
        names = " ".join(filter(None, (x for n in _NAMES.findall(m[4]) for x in n))).lower()
        first = re.sub(r"\d+", "", names.split()[0]) if names.split() else ""
        inside = opened["article"] or opened["main"]
        if hidden is None and tag not in ("html", "body", "article", "main"):
            if tag in _ASIDE or tag == "header" and not inside:
                hidden = len(stack)
            elif tag == "form" or tag != "header" and _named_aside(names):
                asides.append((len(stack), m.start()))
        stack.append((tag, f"{tag}.{first}" if first else tag))
        opened[tag] += 1
    words.append(page[at:])
    close()
    return _without_asides(found)


def _whole_article(blocks: list[Block], part: tuple[str, ...]) -> tuple[str, ...]:
    """The container of the article that ``part`` belongs to.

    That is the article or main element around it, or else the closest
    container with nine tenths of the text outside links. A title (h1) further
    out is taken in if little else comes with it.
    """
    held = [0] * (len(part) + 1)  # text by how much of the path to ``part`` it shares
    title = 0
    for path, text, linked in blocks:
        shared = next((i for i, (a, b) in enumerate(zip(path, part)) if a != b), min(len(path), len(part)))
        held[shared] += len(text) - linked
        if path and re.match(r"h1\b", path[-1]):
            title = max(title, shared + 1)
    for i in reversed(range(len(part))):
        held[i] += held[i + 1]
    top = _in_article(part) or max(i for i, n in enumerate(held) if 10 * n >= 9 * held[0])
    if title and title - 1 < top and 10 * held[top] >= 9 * held[title - 1]:
        top = title - 1
    return part[:top]


def best_container(blocks: list[Block]) -> str | None:
    """The container of the article around the path whose own blocks hold most text outside links.

    Half of a path's text counts for the container around.
    """
    scores: dict[tuple[str, ...], float] = defaultdict(float)
    for path, text, linked in blocks:
        worth = len(text) - 2 * linked
        own = path[:-1] if path and re.match(r"h\d|li|td|th|blockquote|pre|dd|dt", path[-1]) else path
        scores[own] += worth
        scores[own[:-1]] += worth / 2
    best = max(scores, key=lambda p: (scores[p], len(p), p), default=None)
    return None if best is None or scores[best] <= 0 else "/".join(_whole_article(blocks, best))


def container_text(blocks: list[Block], container: str | None) -> str:
    if container is None:
        return ""
    top = tuple(container.split("/")) if container else ()
    return "\n\n".join(text for path, text, _ in blocks if path[: len(top)] == top)


def extract_main_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Per page: page_id, url, text, n_chars and container.

    Every page votes for the container that holds most of its text; the pages
    of a host that name the most frequent container are then read again from
    it. Pages that lack it, pages without a host, and pages whose article
    reaches further than a container that is no article element keep their own.

    Character references are decoded, white space in a block becomes one
    space, and blocks are joined by an empty line. Null, empty and textless
    pages give an empty text. Null and repeated ids are kept; other columns
    don't matter.
    """
    source = pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string").alias("html")
    ).withColumn("host", host_of(F.col("url")))

    def vote(hosts: list, held: list) -> Iterator[tuple]:
        for host, page in zip(hosts, held):
            if (found := best_container(page_blocks(page))) is not None:
                yield host, found

    votes = map_rows(source.where("host != '' and html is not null").select("host", "html"), vote, "host string, container string")
    winners = (
        votes.groupBy("host", "container")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("host")
        .agg(F.max(F.struct("n", "container")).container.alias("agreed"))
    )
    # Written, so that Spark knows the size and needn't move the pages to a few hosts' containers.
    winners = materialize(winners, f"{new_run_dir(pages.sparkSession, 'containers')}/hosts")

    def read(held: list, agreed: list) -> Iterator[tuple]:
        for page, container in zip(held, agreed):
            blocks = page_blocks(page or "")
            text = container_text(blocks, container)
            if not text or not _in_article(tuple(container.split("/"))):
                own = best_container(blocks)
                if not text or own is not None and f"{container}/".startswith(f"{own}/" if own else ""):
                    container = own
                    text = container_text(blocks, container)
            yield text, len(text), container

    @F.pandas_udf("text string, n_chars bigint, container string")
    def extract(held, agreed):
        import pandas as pd

        agreed = [None if pd.isna(a) else a for a in agreed]
        return pd.DataFrame(list(read(held.tolist(), agreed)), columns=["text", "n_chars", "container"])

    return (
        source.join(winners, "host", "left")
        .withColumn("main", extract("html", "agreed"))
        .select("page_id", "url", "main.text", "main.n_chars", "main.container")
    )
