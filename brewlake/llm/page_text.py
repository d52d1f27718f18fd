"""Extract the main text of web pages.

A page becomes a tree of its block elements.  Boosted trees score each node
from its own and its ancestors' tags and attribute tokens, its depth, the text
and link density of its subtree, and how it compares with its siblings.  The
decision is made for the whole tree at once: on the way down a page, text can
turn from surroundings to article and from article to an inserted part, but
never back, so no node contradicts its ancestors.

The scorer is trained on pages that ``layout`` puts together from labelled
parts: articles, menus, adverts, notices, comments and so on.
"""

from __future__ import annotations

import html
import random
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from brewlake.llm.boosting import Forest, fit

# What can follow "<": a comment, an element whose content is never text of the page and that may lack its end,
# one that must have its end, a tag, or a declaration.
OPENING = re.compile(r"<(?:(!--)|(script|style|title|textarea)\b|(template|svg|iframe|select|button)\b|(/?)([a-z][^\s/><]*)|[!?/])", re.I)
TAG_MARK = re.compile("[>\"']")
# The rest of a tag up to its closing bracket, quoted ones aside.
TAG_REST = re.compile(r"""[^>"']*+(?:(?:"[^"]*"|'[^']*')[^>"']*+)*+>""")
ATTRIBUTE = re.compile(r"\b(class|id|role|data-part)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Formulas and the text that media elements hold belong to the block around them.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter
    nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr
    audio canvas embed object param source track video
    annotation annotation-xml maction math menclose merror mfenced mfrac mglyph mi mlabeledtr mmultiscripts mn mo mover
    mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder
    munderover none semantics""".split())
# Inline elements that are set apart from the text before them.
APART = frozenset("annotation annotation-xml mtd".split())
VOID = frozenset("area base col hr input link meta".split())
# Elements that an opening tag ends, up to the nearest list or table around it.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table".split())
# Elements around every page, which a fragment may lack; they are no nodes.
OUTER = frozenset("html head body".split())
BESIDE_TAGS = frozenset("nav header footer aside form menu dialog fieldset".split())
MAIN_TAGS = frozenset("article main".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BESIDE_TOKENS = frozenset("""ad ads advert advertisement advertising alert author banner bio breadcrumb breadcrumbs
    comment comments consent cookie cookies copyright disclaimer discussion footer form gdpr header legal login
    masthead menu modal nav navbar navigation newsletter notice notification pagination pager popup promo promoted
    recommended related replies reply respond search share sharing sidebar side signup social sponsor sponsored
    subscribe subscription tags toolbar topbar warning widget""".split())
# Siblings from which on a node's place among them tells nothing more.
MANY = 10
MAIN_TOKENS = frozenset("article body content entry main post story text".split())


class Markup:
    """Finds tags and elements without text; the time grows with the page, however broken it is."""

    def __init__(self, source: str):
        self.source = source
        self.last = {sign: source.rfind(sign) for sign in "\"'>"}
        self.tag_ends: dict[int, int] = {}  # by place of a mark inside a tag
        self.mark = (0, -1)  # where the search for the latest mark began, and the mark
        self.unclosed: set[str] = set()
        self.sound = True  # until a tag has no end

    def _mark(self, at: int) -> int:
        """The first bracket or quote from ``at`` on, or the end of the page."""
        start, mark = self.mark
        if not start <= at <= mark:
            found = TAG_MARK.search(self.source, at)
            self.mark = at, mark = at, found.start() if found else len(self.source)
        return mark

    def tag_end(self, at: int) -> int:
        """The place after the bracket that closes a tag, quoted ones aside; -1 if there is none."""
        if self.sound:
            if rest := TAG_REST.match(self.source, at):
                return rest.end()
            # That took a look at all that follows; from now on no stretch is looked at twice.
            self.sound = False
        mark, passed = self._mark(at), []
        while mark not in self.tag_ends:
            passed.append(mark)
            sign = self.source[mark:mark + 1]
            if sign == ">":
                self.tag_ends[mark] = mark + 1
            elif not sign or self.last[sign] == mark:
                self.tag_ends[mark] = -1
            else:
                found = TAG_MARK.search(self.source, self.source.index(sign, mark + 1) + 1)
                mark = found.start() if found else len(self.source)
        end = self.tag_ends[mark]
        self.tag_ends.update(dict.fromkeys(passed, end))
        return end

    def element_end(self, name: str, at: int) -> int:
        """The place after the closing tag of ``name``; -1 if there is none."""
        if name not in self.unclosed:
            found = re.compile(rf"</{name}\s*>", re.I).search(self.source, at)
            if found:
                return found.end()
            self.unclosed.add(name)
        return -1

    def __iter__(self) -> Iterator[tuple[int, int, str, str, str]]:
        """(start, end, "/" of a closing tag, name, attributes); the name is empty for what is only skipped."""
        at = 0
        while m := OPENING.search(self.source, at):
            comment, raw, whole, slash, name = m.groups()
            start, at = m.start(), m.end()
            if comment:
                end = self.source.find("-->", at)
                yield start, (at := end + 3 if end >= 0 else len(self.source)), "", "", ""
                continue
            if raw or whole or name:
                tag_end = self.tag_end(at)
            else:
                tag_end = self.source.index(">", at) + 1 if at <= self.last[">"] else -1
            if tag_end < 0:
                continue
            end = self.element_end((raw or whole).lower(), tag_end) if raw or whole else -1
            if end >= 0 or raw:
                yield start, (at := end if end >= 0 else len(self.source)), "", "", ""
            else:
                yield start, (at := tag_end), slash or "", name or whole or "", self.source[m.end():tag_end - 1]


class OpenElements:
    """The open nodes from the page down, and where those of each tag are."""

    def __init__(self):
        self.nodes, self.tags, self.places = [0], ["#page"], defaultdict(list)

    def push(self, node: int, tag: str) -> None:
        self.places[tag].append(len(self.nodes))
        self.nodes.append(node)
        self.tags.append(tag)

    def lowest(self, tags: Iterable[str]) -> int:
        """The place of the innermost open element with one of these tags; 0 if none is open."""
        return max((self.places[t][-1] for t in tags if self.places[t]), default=0)

    def end(self, place: int) -> None:
        """Close the element at a place and all inside it."""
        while len(self.nodes) > place:
            self.nodes.pop()
            self.places[self.tags.pop()].pop()


class Page:
    """The block elements of a page in page order, and its blocks of text."""

    def __init__(self, source: str):
        self.tags, self.parents, self.tokens, self.parts = ["#page"], [-1], [frozenset()], [""]
        self.blocks: list[tuple[int, str]] = []  # node and text, white space joined
        self.links = [0]  # characters inside links, by node
        stack, text, link, at = OpenElements(), [], False, 0

        def flush() -> None:
            if text:
                joined = " ".join("".join(text).split())
                if joined:
                    self.blocks.append((stack.nodes[-1], joined))
                text.clear()

        for start, end, closing, name, attributes in Markup(source):
            if start > at:
                piece = html.unescape(source[at:start])
                text.append(piece)
                if link:
                    self.links[stack.nodes[-1]] += len(piece)
            at = end
            if not name:
                continue
            tag = name.lower()
            if tag in INLINE:
                if tag == "a":
                    link = not closing
                elif tag == "br" or tag in APART and not closing:
                    text.append(" ")
                continue
            flush()
            link = False
            if tag in OUTER:
                continue
            if closing:
                if place := stack.lowest([tag]):
                    stack.end(place)
                continue
            self._end_implied(stack, tag)
            names = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(attributes)} if attributes else {}
            self.tags.append(tag)
            self.parents.append(stack.nodes[-1])
            self.parts.append(names.pop("data-part", ""))
            self.tokens.append(frozenset(t.lower() for v in names.values() for t in TOKEN.findall(v)))
            self.links.append(0)
            if tag not in VOID:
                stack.push(len(self.tags) - 1, tag)
        text.append(html.unescape(source[at:]))
        flush()

    @staticmethod
    def _end_implied(stack: OpenElements, tag: str) -> None:
        """End the open elements that an opening ``tag`` ends without a closing tag."""
        if stack.tags[-1] == "p":
            stack.end(len(stack.nodes) - 1)
        place = stack.lowest(ENDS.get(tag, ()))
        if place > stack.lowest(SCOPES):
            stack.end(place)

    def features(self) -> np.ndarray:
        """One row per node."""
        n = len(self.tags)
        parents = self.parents
        own, total, inside, linked = [0] * n, [0] * n, [1] * n, list(self.links)
        for node, text in self.blocks:
            own[node] += len(text)
            total[node] += len(text)
        for i in range(n - 1, 0, -1):
            up = parents[i]
            total[up] += total[i]
            inside[up] += inside[i]
            linked[up] += linked[i]
        kind, depth = [2] * n, [0] * n
        beside, main, above_beside, above_main = [0] * n, [0] * n, [0] * n, [0] * n
        children, largest, place = [0] * n, [0] * n, [0] * n
        for i in range(1, n):
            up, tag = parents[i], self.tags[i]
            kind[i] = 0 if tag in BESIDE_TAGS else 5 if tag in MAIN_TAGS else 4 if tag == "p" else \
                3 if tag in HEADINGS else 1 if tag == "li" else 2
            depth[i] = depth[up] + 1
            if self.tokens[i]:
                beside[i] = len(self.tokens[i] & BESIDE_TOKENS)
                main[i] = len(self.tokens[i] & MAIN_TOKENS)
            above_beside[i] = above_beside[up] + (beside[up] > 0 or kind[up] == 0)
            above_main[i] = above_main[up] + (main[up] > 0 or kind[up] == 5)
            children[up] += 1
            place[i] = children[up]
            largest[up] = max(largest[up], total[i])
        size = np.array(total, np.float32)
        up = np.maximum(np.array(parents), 0)
        return np.column_stack([
            kind, depth, beside, main, above_beside, above_main, np.log1p(own), np.log1p(size),
            np.array(linked) / np.maximum(size, 1), size / np.array(inside), np.maximum(size / max(total[0], 1), 0.01),
            size / np.maximum(np.array(largest, np.float32)[up], 1), np.minimum(np.array(children)[up], MANY),
            np.minimum(place, MANY),
            np.array(kind)[up],
        ]).astype(np.float32)

    def main_text(self, odds: list[float]) -> str:
        """The text of the nodes chosen by their log odds of being article text."""
        n = len(odds)
        # Best sums below a node that is surroundings, and below one that is article.
        around, article = [0.0] * n, list(odds)
        for i in range(n - 1, 0, -1):
            around[self.parents[i]] += max(around[i], article[i])
            article[self.parents[i]] += max(article[i], 0.0)
        state = [0] * n  # 0 surroundings, 1 article, 2 inserted part
        state[0] = int(article[0] > around[0])
        for i in range(1, n):
            up = state[self.parents[i]]
            state[i] = int(article[i] > around[i]) if up == 0 else 1 if up == 1 and article[i] > 0 else 2
        return "\n".join(text for node, text in self.blocks if state[node] == 1)


def layout(rng: random.Random) -> str:
    """One training page; ``data-part`` marks where its article and inserted parts start."""

    def words(least: int, most: int) -> str:
        n = int(least * (most / least) ** rng.random())
        return " ".join("x" * rng.randint(2, 9) for _ in range(n)) + rng.choice([".", ".", "", "!"])

    def named(tag: str, names: list[str], inner: str, part: str = "") -> str:
        name = rng.choice(names)
        attribute = f' {rng.choice(["class", "class", "id"])}="{name}"' if name else ""
        return f"<{tag}{attribute}{part}>{inner}</{tag}>"

    def links(n: int) -> str:
        return "".join(f'<li><a href="#">{words(1, 4)}</a></li>' for _ in range(n))

    def beside(part: str = "") -> str:
        prose = "".join(f"<p>{words(3, 120)}</p>" for _ in range(rng.randint(1, 4)))
        if rng.random() < 0.3:
            prose = words(2, 80)
        return rng.choice([
            lambda: named("nav", ["", "menu", "main-nav"], f"<ul>{links(rng.randint(2, 12))}</ul>", part),
            lambda: named("ul", ["menu", "nav", "breadcrumbs", "pagination"], links(rng.randint(2, 9)), part),
            lambda: named("div", ["ad", "ads", "advert", "promo", "sponsored", "banner-ad"], prose, part),
            lambda: named("div", ["notice", "cookie-notice", "alert", "consent", "newsletter", "popup"], prose, part),
            lambda: named(rng.choice(["aside", "div"]), ["sidebar", "side", "widget", "related"], prose, part),
            lambda: named("aside", [""], prose, part),
            lambda: named(rng.choice(["section", "div"]), ["comments", "comment", "discussion", "replies"], "".join(
                named("div", ["comment", "reply", ""], f"<p>{words(3, 90)}</p>")
                for _ in range(rng.randint(1, 6))), part),
            lambda: named("form", ["", "search", "login", "subscribe"], f"<label>{words(1, 6)}</label><input>", part),
            lambda: named("div", ["share", "social", "tags"], words(1, 8), part),
        ])()

    inserted = ' data-part="beside"'
    body = [f"<h1>{words(2, 14)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(int(60 ** rng.random())):
        body.append(rng.choices([
            f"<p>{words(1, 250)}</p>", f"<h2>{words(1, 8)}</h2>",
            f"<ul>{''.join(f'<li>{words(2, 40)}</li>' for _ in range(rng.randint(2, 6)))}</ul>",
            f"<blockquote><p>{words(5, 60)}</p></blockquote>", f"<div>{words(3, 120)}</div>",
            f"<p>{words(3, 60)} <a href='#'>{words(1, 5)}</a> {words(1, 60)}</p>",
            f"<table><tr><td>{words(1, 6)}</td><td>{words(1, 6)}</td></tr></table>", beside(inserted),
        ], [60, 6, 5, 4, 5, 8, 3, 9])[0])
    tag, names = rng.choice([("article", ["", "", "post"]), ("main", [""]), ("div", ["content", "post", "entry-content"]),
                             ("div", ["article-body", "story", "main"]), ("section", ["article", "content", ""]),
                             ("div", [""])])
    main = named(tag, names, "".join(body), ' data-part="main"')
    if rng.random() < 0.3:
        main = named(rng.choice(["div", "main", "section"]), ["", "wrapper", "container", "page", "content"],
                     "".join(beside() for _ in range(rng.randint(0, 1))) + main
                     + "".join(beside() for _ in range(rng.randint(0, 2))))
    top = named(rng.choice(["header", "div"]), ["header", "masthead", "topbar"], words(1, 12)) \
        if rng.random() < 0.6 else ""
    foot = named("footer", ["", "footer"], words(2, 30)) if rng.random() < 0.7 else \
        named("div", ["footer", "copyright", "legal"], f"<p>{words(2, 40)}</p>")
    return f"<html><body>{top}{''.join(beside() for _ in range(rng.randint(0, 4)))}{main}" \
           f"{''.join(beside() for _ in range(rng.randint(0, 3)))}{foot}</body></html>"


def train(pages: int = 800, seed: int = 7) -> Forest:
    """Fit the node scorer to ``pages`` laid out training pages."""
    rng = random.Random(seed)
    rows, labels = [], []
    for _ in range(pages):
        page = Page(layout(rng))
        part = [""] * len(page.tags)
        for i in range(1, len(part)):
            part[i] = page.parts[i] or part[page.parents[i]]
        rows.append(page.features())
        labels.append(np.array([x == "main" for x in part], float))
    return fit(np.concatenate(rows), np.concatenate(labels))


def extract(source: str | None, scorer: Forest) -> str:
    """The main text of one page, one line per block; empty when there is none."""
    if not source:
        return ""
    page = Page(source)
    return page.main_text(scorer.score(page.features()).tolist())


def main_text(pages: DataFrame, scorer: Forest, source: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each whole page, in place of the markup.

    Null and empty pages, and pages without an article, get an empty text.
    """

    @arrow_udf("string")
    def texts(sources: pa.Array) -> pa.Array:
        parsed = [Page(s.as_py() or "") for s in sources]
        odds = scorer.score(np.concatenate([p.features() for p in parsed])) if parsed else np.empty(0)
        ends = np.cumsum([len(p.tags) for p in parsed])
        return pa.array([p.main_text(odds[e - len(p.tags):e].tolist()) for p, e in zip(parsed, ends)], pa.string())

    return pages.withColumn("text", texts(F.col(source)))
