"""Main text of web pages, by deducing the template that a host's pages share.

Pages of a host are compared in groups. An element's tags have an occurrence vector:
how often they stand on each page. Tags with the same vector, in the same order
everywhere, form an equivalence class; between its tags lie slots. Tags that stand in
different slots play different roles, so they are told apart and counted again, which
finds the classes nested in the slots, down to optional and repeated parts.

The slots decide what is article text. Text that is equal wherever its slot occurs
belongs to the template. The article is the part of the template that holds most
of the changing text; menus and lists of records, such as comments, inside it are left out.
Hosts with few pages have no template to speak of: there, the names of elements and classes decide.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.storage import materialize
from revlens.sources.tables import table_path

#: Pages of a host that are compared with one another, about.
GROUP = 64
#: With fewer different pages than this, names decide instead of slots.
FEW = 6
#: Least pages for an equivalence class, and for text to count as equal everywhere.
SUPPORT = 3
#: Class and id words on a smaller share of the pages, such as article numbers, do not tell elements apart.
COMMON = 0.2
#: Times that roles are told apart by their slots.
ROUNDS = 4
#: Elements nested deeper are not told from the one around them, as in browsers.
DEPTH = 512

#: Elements that never hold article text.
ASIDE_TAGS = {"nav", "header", "footer", "aside", "form", "script", "style", "noscript", "template", "svg", "iframe",
              "button", "select", "textarea", "head", "title", "dialog", "menu"}
#: Words in class, id or role that mark such parts.
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?|header|footer|sidebar|cookies?|consent|notice|"
    r"comments?|respon[sd]\w*|share|social|related|newsletter|subscribe|signup|login|popup|modal|widget)(?:$|[\s_-])", re.I)
#: Elements whose borders do not end a block of text.
INLINE_TAGS = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q", "s",
               "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that belong to the text around them, and those that can be one record of a list.
TEXT_TAGS = HEADINGS | {"p", "pre", "dt", "dd", "tr", "td", "th", "tbody", "thead", "caption", "figcaption"}
RECORD_TAGS = {"div", "section", "article", "li"}
#: Elements that end where the next one of their kind begins.
OPEN_ENDED = {"li", "dt", "dd", "tr", "td", "th", "option"}
VOID_TAGS = {"area", "base", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|(</?)([A-Za-z][\w:-]*)([^>]*)(?:>|\Z)|([^<]+|<)", re.S | re.I)
_NAME = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

Token = tuple[str, str]


def tokens(page: str) -> list[Token]:
    """(tag, names) for tags, such as ``("div", "ad")`` or ``("/div", "")``, and ("", text) for text. A line break is white space."""
    found = []
    for raw, slash, tag, rest, text in _TOKEN.findall(page):
        if text:
            found.append(("", text))
        elif tag.lower() == "br":
            found.append(("", " "))
        elif tag:
            found.append((slash[1:] + tag.lower(), "" if slash == "</" else " ".join(map("".join, _NAME.findall(rest)))))
    return found


class Piece(NamedTuple):
    """Text between two tags. ``at`` is the number of tags before it, ``opened`` where the elements around it begin."""

    at: int
    line: int
    opened: tuple[int, ...]
    linked: bool
    #: Under an element that never holds article text; under one that is named so.
    aside: bool
    named: bool
    #: In an article element.
    inside: bool
    text: str


class Page:
    """Tags of a page, with every element closed, and its text pieces. Inline tags count as text.

    ``tags`` holds names, ``roles`` numbers of roles, at first the path down to the
    element, and ``opener`` where the element of an end tag begins, or -1.
    """

    def __init__(self, page: list[Token], names: set[str], roles: dict[tuple, int]):
        self.tags: list[str] = []
        self.roles: list[int] = []
        self.opener: list[int] = []
        self.pieces: list[Piece] = []
        stack: list[tuple[str, int, int, bool, bool, bool]] = []
        inline: list[tuple[str, bool]] = []
        line = 0

        def add(tag: str, role: tuple, opener: int) -> None:
            self.tags.append(tag)
            self.roles.append(roles.setdefault(role, len(roles)))
            self.opener.append(opener)

        def close() -> None:
            name, begin, marks, *_ = stack.pop()
            del inline[marks:]
            add("/" + name, (self.roles[begin], "/"), begin)

        for tag, value in page:
            name = tag.lstrip("/")
            aside, named, inside = stack[-1][3:] if stack else (False, False, False)
            if not tag:
                self.pieces.append(Piece(
                    len(self.tags), line, tuple(x[1] for x in stack), any(x == "a" for x, _ in inline), aside, named or any(x for _, x in inline), inside, value))
            elif name in INLINE_TAGS:
                if tag[0] != "/":
                    if name not in VOID_TAGS:
                        inline.append((name, bool(ASIDE_NAMES.search(value))))
                else:
                    last = next((k for k in range(len(inline) - 1, -1, -1) if inline[k][0] == name), None)
                    if last is not None:
                        del inline[last:]
            else:
                line += 1
                if tag[0] == "/":
                    if any(x[0] == name for x in stack):
                        while stack[-1][0] != name:
                            close()
                        close()
                elif name not in VOID_TAGS and len(stack) < DEPTH:
                    if stack and (stack[-1][0] == "p" or stack[-1][0] == name and name in OPEN_ENDED):
                        close()
                        aside, named, inside = stack[-1][3:] if stack else (False, False, False)
                    aside |= name in ASIDE_TAGS and not (name == "header" and any(x[0] == "article" for x in stack))
                    named |= aside or name not in ("html", "body", "article", "main") and bool(ASIDE_NAMES.search(value))
                    path = self.roles[stack[-1][1]] if stack else -1
                    stack.append((name, len(self.tags), len(inline), aside, named, inside or name in ("article", "main")))
                    add(name, (path, name, *(x for x in value.split() if x in names)), -1)
        while stack:
            close()


def equivalence_classes(pages: list[Page], roles: dict[tuple, int]) -> list[list[int]]:
    """Roles with the same occurrence vector, in the order in which they stand on every page.

    Classes do not overlap, except that one may lie in a slot of another. Where the order
    differs between pages, a class is cut into its elements.
    """
    vectors: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for k, page in enumerate(pages):
        for role, n in Counter(page.roles).items():
            vectors[role].append((k, n))
    groups: dict[tuple, list[int]] = defaultdict(list)
    for role, vector in vectors.items():
        if len(vector) >= SUPPORT:
            groups[tuple(vector)].append(role)
    classes = [x for x in groups.values() if len(x) > 1]
    while True:
        broken = set().union(*(slots(page, classes)[1] for page in pages))
        if not broken:
            return classes
        cut = []
        for k, own in enumerate(classes):
            if k not in broken:
                cut.append(own)
            elif len(own) > 2:
                cut += [[x, end] for x in own if (end := roles.get((x, "/"))) in own]
        classes = cut


def slots(page: Page, classes: list[list[int]]) -> tuple[list[tuple[int, int]], set[int]]:
    """(class, place in it) of the slot after each number of tags, and the classes that are out of order or overlap."""
    member = {role: (k, place) for k, own in enumerate(classes) for place, role in enumerate(own)}
    around: list[tuple[int, int]] = [(-1, 0)]
    found, broken = [around[-1]], set()
    for role in page.roles:
        if role in member:
            k, place = member[role]
            if place and (k, place - 1) not in around:
                broken.add(k)
            else:
                while place and around[-1] != (k, place - 1):
                    broken.add(around.pop()[0])
                if place:
                    around.pop()
                if place < len(classes[k]) - 1:
                    around.append((k, place))
        found.append(around[-1])
    return found, broken | {k for k, _ in around[1:]}


def template(pages: list[Page], roles: dict[tuple, int]) -> list[list[int]]:
    """Equivalence classes after telling roles apart by the slots they stand in, until that finds no more."""
    classes = equivalence_classes(pages, roles)
    for _ in range(ROUNDS):
        known, before = {x for own in classes for x in own}, len({x for page in pages for x in page.roles})
        for page in pages:
            around = slots(page, classes)[0]
            for k, opener in enumerate(page.opener):
                if opener >= 0:
                    page.roles[k] = roles.setdefault((page.roles[opener], "/"), len(roles))
                elif page.roles[k] not in known and around[k][0] >= 0:
                    own, place = around[k]
                    page.roles[k] = roles.setdefault((page.roles[k], "in", classes[own][place]), len(roles))
        classes = equivalence_classes(pages, roles)
        if len({x for page in pages for x in page.roles}) == before:
            break
    return classes


class Part:
    """What the pages hold directly in one element of the template."""

    def __init__(self) -> None:
        self.pages: set[int] = set()
        self.fields: set[tuple[int, int]] = set()
        self.times = self.text = self.links = 0

    def repeated(self) -> bool:
        return self.times > len(self.pages)


def article_texts(pages: list[str]) -> list[str]:
    """Main text of each page of one host."""
    cut = [tokens(x) for x in pages]
    often = Counter(x for page in cut for x in {y for tag, value in page if tag for y in value.split()})
    roles: dict[tuple, int] = {}
    read = [Page(x, {y for y, n in often.items() if n >= COMMON * len(pages)}, roles) for x in cut]
    classes = template(read, roles)
    known = {x for own in classes for x in own}
    around = [slots(x, classes)[0] for x in read]

    # Copies of one page say nothing about a template, so pages count by their longest text.
    longest = [max((x.text for x in page.pieces), key=len, default="") for page in read]
    users, holders = defaultdict(set), defaultdict(set)
    for k, page in enumerate(read):
        for x in page.pieces:
            users[around[k][x.at]].add(k)
            holders[around[k][x.at], x.text].add(k)
    fixed = {x for x, own in holders.items() if len(own) == len(users[x[0]]) and len({longest[k] for k in own}) >= SUPPORT}

    parts: dict[int, Part] = defaultdict(Part)
    chains = []
    for k, page in enumerate(read):
        mine = [[page.roles[p] for p in x.opened if page.roles[p] in known and page.tags[p] not in TEXT_TAGS] for x in page.pieces]
        chains.append(mine)
        for role, n in Counter(page.roles).items():
            if role in known:
                parts[role].times += n
                parts[role].pages.add(k)
        for x, chain in zip(page.pieces, mine):
            if chain and x.text.strip() and not x.aside and (around[k][x.at], x.text) not in fixed:
                part = parts[chain[-1]]
                part.text += len(x.text) * (not x.linked)
                part.links += len(x.text) * x.linked
                if page.tags[x.opened[-1]] not in HEADINGS:
                    part.fields.add(around[k][x.at])

    enough = len(set(longest)) >= FEW
    return [_article(*x, parts, fixed, enough) for x in zip(read, around, chains)]


def _article(page: Page, around: list[tuple[int, int]], chains: list[list[int]], parts: dict[int, Part], fixed: set, enough: bool) -> str:
    """Text of the article on one page."""
    own = [(x, chain) for x, chain in zip(page.pieces, chains) if not x.aside]
    main = max((x for _, x in own if x), key=lambda x: parts[x[-1]].text / len(parts[x[-1]].pages), default=[])
    holder = next((x for x in reversed(main) if not parts[x].repeated()), None)
    names = {page.roles[k]: page.tags[k] for k in range(len(page.tags))}
    if enough and holder is not None and names[holder] not in ("html", "body"):

        def left_out(role: int) -> bool:
            part = parts[role]
            return part.links > part.text or names[role] in RECORD_TAGS and part.repeated() and len(part.fields) > 1

        out = {x for _, chain in own for x in chain if x not in main and left_out(x)}
        kept = [x for x, chain in own if (around[x.at], x.text) not in fixed and (
            holder in chain and out.isdisjoint(chain) or any(page.tags[p] == "h1" for p in x.opened))]
    else:
        kept = [x for x, _ in own if not x.named]
        if any(x.inside for x in kept):
            kept = [x for x in kept if x.inside]
        else:
            kept = [x for x in kept if (around[x.at], x.text) not in fixed]
    lines = (" ".join(html.unescape("".join(x.text for x in line)).split()) for _, line in groupby(kept, lambda x: x.line))
    return "\n".join(x for x in lines if x)


def extract_articles(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row of ``pages`` (``page_id``, ``url``, ``html``; others are ignored).

    A null or empty page, and one without an article, has an empty text. Rows with a null
    url are compared with one another. An empty table gives an empty result.
    """
    host = F.coalesce(F.regexp_extract("url", r"^[A-Za-z]+://([^/?#]+)", 1), F.lit(""))
    own = pages.select("page_id", "url", "html", host.alias("host"))
    large = own.groupBy("host").count().where(F.col("count") > GROUP).select("host", F.ceil(F.col("count") / GROUP).alias("groups"))
    # Written first, so that Spark knows its size and broadcasts it only if it is small.
    large = materialize(large, "large-hosts")
    dealt = own.join(large, "host", "left").withColumn("part", F.pmod(F.xxhash64("page_id"), F.coalesce("groups", F.lit(1))))

    def extract(table: pa.Table) -> pa.Table:
        texts = article_texts([x or "" for x in table["html"].to_pylist()])
        return pa.table({"page_id": table["page_id"], "url": table["url"], "text": pa.array(texts, pa.string())})

    # Dealt out by part too: grouping alone would leave all parts of a host where the join put them.
    return dealt.select("host", "part", "page_id", "url", "html").repartition("host", "part").groupBy("host", "part").applyInArrow(extract, "page_id long, url string, text string")


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    return extract_articles(spark.read.parquet(table_path(tables_dir, "pages"))).withColumn("n_chars", F.length("text").cast("long"))
