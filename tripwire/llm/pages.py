"""Main text of web pages by a tree-structured graphical model.

Every element is boilerplate, content, or a frame that holds both.  Names in class,
id and role speak for one of the three; how likely a state is also depends on the
parent's state and on the element's tag, amount of text and share of links.  Messages
passed up and down the tree give each element's exact probabilities.  All potentials
are counted on labelled pages: the caller's own, or invented ones of many layouts.
"""

from __future__ import annotations

import html
import math
import random
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tripwire.llm.batches import Shared, add_columns

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|template|noscript|title|textarea|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)
                       |<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+)(?:>|\Z)""", re.S | re.I | re.X)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
# Boilerplate by their meaning, with all they hold; a form around a whole page is only a frame.
NEVER = frozenset("aside button dialog footer form menu nav select".split())
HOLDS_A_PAGE = frozenset("article h1 main".split())

BOILERPLATE, FRAME, CONTENT = range(3)
STATES = (BOILERPLATE, FRAME, CONTENT)
AMOUNTS = ("none", "links", "little", "part", "most")
Moves = tuple[tuple[float, ...], ...]

# Names that pages give to their parts.
CONTENT_NAMES = "article body content entry main post story text".split()
FRAME_NAMES = "block box col column container grid inner item layout outer page row section site wrap wrapper".split()
BOILERPLATE_NAMES = {
    "links": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination related share sharing social sidebar tags toolbar widget".split(),
    "header": "branding header logo masthead top".split(),
    "footer": "bottom copyright footer imprint legal".split(),
    "line": "ad ads advert advertisement alert banner consent cookie cookies modal notice popup promo sponsor sponsored".split(),
    "form": "form login newsletter search signup subscribe".split(),
    "comments": "comment comments discussion disqus replies reply respond".split(),
}
SEMANTIC = {"links": "nav", "header": "header", "footer": "footer", "line": "aside", "form": "form", "comments": "section"}


def invented_pages(count: int = 600, seed: int = 1) -> list[str]:
    """Labelled pages of many layouts: with and without telling names and tags, rich in links, with boxes inside the article."""
    rng = random.Random(seed)

    def words(least: int, most: int) -> str:
        return " ".join("x" * rng.randint(2, 9) for _ in range(rng.randint(least, most)))

    def element(tag: str, inside: str, names: list[str] = (), mark: str = "") -> str:
        return f'<{tag} {mark} class="{" ".join(names)}">{inside}</{tag}>'

    def links(least: int, most: int) -> str:
        one = [f"<a>{words(1, 3)}</a>" for _ in range(rng.randint(least, most))]
        return "<ul>" + "".join(f"<li>{a}</li>" for a in one) + "</ul>" if rng.random() < 0.7 else " ".join(one)

    def paragraph() -> str:
        return " ".join(f"<a>{words(2, 6)}</a>" if rng.random() < 0.2 else words(3, 20) + "." for _ in range(rng.randint(1, 6)))

    def boilerplate(mark: str = "") -> str:
        kind = rng.choice(list(BOILERPLATE_NAMES))
        inside = {"links": lambda: links(2, 9), "header": lambda: f"<h1>{words(1, 3)}</h1>" + links(0, 4), "form": lambda: f"<p>{words(2, 9)}</p><label>{words(1, 2)}</label>",
                  "footer": lambda: f"<p>{words(2, 9)}</p>" + links(0, 5), "line": lambda: words(1, 14),
                  "comments": lambda: "".join(element("div", f"<p>{paragraph()}</p>") for _ in range(rng.randint(1, 6)))}[kind]()
        # comments and single lines can't be told from an article by their form alone
        named = rng.random() < 0.6 or mark or kind in ("comments", "line")
        names = rng.sample(BOILERPLATE_NAMES[kind], rng.randint(1, 2)) + rng.sample(FRAME_NAMES + CONTENT_NAMES, rng.random() < 0.2) if named else []
        return element(SEMANTIC[kind] if rng.random() < 0.4 else rng.choice(("div", "div", "section", "p" if kind == "line" else "div")), inside, names, mark)

    def block() -> str:
        return rng.choice([lambda: f"<p>{paragraph()}</p>"] * 8 + [
            lambda: f"<h2>{words(1, 7)}</h2>", lambda: "<ul>" + "".join(f"<li>{paragraph()}</li>" for _ in range(4)) + "</ul>", lambda: links(2, 5),
            lambda: f"<blockquote><p>{paragraph()}</p></blockquote>", lambda: f"<pre>{words(3, 30)}</pre>", lambda: f"<div>{paragraph()}</div>",
            lambda: f"<figure><figcaption>{words(2, 9)}</figcaption></figure>", lambda: f"<section><h3>{words(1, 5)}</h3><p>{paragraph()}</p></section>",
            lambda: f"<table><tr><th>{words(1, 2)}</th><td>{words(1, 4)}</td></tr></table>"])()

    def article() -> str:
        title = f"<h1>{words(2, 9)}</h1>"
        if rng.random() < 0.3:
            title = element(rng.choice(("header", "div")), title, rng.choice(([], ["entry", "header"], ["article", "header"])))
        blocks = [title] * (rng.random() < 0.8) + [block() for _ in range(rng.choice((1, 2, 3, 4, 8, 16)))]
        if rng.random() < 0.15:  # straight in the frame
            return "".join(re.sub(r"^<(\w+)", r"<\1 data-main", b) for b in blocks if b.startswith("<") and not b.startswith("<a"))
        for _ in range(rng.choice((0, 0, 1, 2))):
            blocks.insert(rng.randint(1, len(blocks)), boilerplate("data-off"))
        inside = "".join(blocks)
        if rng.random() < 0.3:
            inside = element("div", inside, rng.sample(CONTENT_NAMES + FRAME_NAMES, rng.randint(0, 1)))
        names = rng.sample(CONTENT_NAMES, rng.randint(1, 2)) if rng.random() < 0.5 else rng.sample(FRAME_NAMES, rng.randint(0, 1))
        return element(rng.choice(("article", "main", "div", "div", "section", "td")), inside, names, "data-main")

    pages = []
    for _ in range(count):
        page = "".join(boilerplate() for _ in range(rng.randint(0, 4))) + article() + "".join(boilerplate() for _ in range(rng.randint(0, 4)))
        for _ in range(rng.randint(0, 2)):
            if rng.random() < 0.15:
                cells = [boilerplate()] * (rng.random() < 0.7) + [page] + [boilerplate()] * (rng.random() < 0.3)
                page = "<table><tr>" + "".join(f"<td>{c}</td>" for c in cells) + "</tr></table>"
            page = element(rng.choice(("div", "div", "div", "main", "form")), page, rng.sample(FRAME_NAMES, rng.randint(0, 2)))
            page = boilerplate() * (rng.random() < 0.4) + page + boilerplate() * (rng.random() < 0.4)
        pages.append(f"<html><body>{page}</body></html>")
    return pages


@dataclass(slots=True)
class Node:
    parent: int
    tag: str
    names: str
    text: int = 0
    linked: int = 0
    holds_page: bool = False
    never: bool = False


def parse(page: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """Elements, parents first, and pieces of text with their elements; an empty piece parts two blocks."""
    nodes, pieces, stack, at = [Node(-1, "page", "")], [], [0], 0

    def say(text: str) -> None:
        if text:
            pieces.append((stack[-1], text))
            nodes[stack[-1]].text += len(text.strip())

    for m in TOKEN.finditer(page):
        say(page[at:m.start()])
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag not in INLINE:
            pieces.append((-1, ""))
        if m[2]:
            depth = len(stack) - 1
            while depth and nodes[stack[depth]].tag != tag:
                depth -= 1
            if depth:
                del stack[depth:]
        elif tag not in VOID:
            if tag not in INLINE:
                inner = len(stack) - 1
                while inner and nodes[stack[inner]].tag in INLINE:
                    inner -= 1
                if nodes[stack[inner]].tag == "p" or tag == "li" == nodes[stack[inner]].tag:
                    del stack[inner:]
            nodes.append(Node(stack[-1], tag, m[4], holds_page=tag in HOLDS_A_PAGE))
            stack.append(len(nodes) - 1)
    say(page[at:])
    for node in reversed(nodes[1:]):
        above = nodes[node.parent]
        above.text += node.text
        above.linked += node.text if node.tag == "a" else node.linked
        above.holds_page |= node.holds_page
    for node in nodes[1:]:
        node.never = nodes[node.parent].never or node.tag in NEVER and not (node.tag == "form" and node.holds_page)
    return nodes, pieces


def name_words(node: Node) -> frozenset[str]:
    """Words of an element's class, id and role."""
    return frozenset(w.lower() for found in NAMES.findall(node.names) for w in WORD.findall("".join(found))) if node.names else frozenset()


def amount(node: Node, page: Node) -> str:
    """An element's share of the page's text outside links, or that it is mostly links."""
    if not node.text:
        return "none"
    plain = (node.text - node.linked) / max(page.text - page.linked, 1)
    return "most" if plain > 0.5 else "links" if 3 * node.linked > 2 * node.text else "part" if plain > 0.15 else "little"


def kind_of(node: Node, named: frozenset[str]) -> str:
    """The tag, and whether the element has telling names: those without any are judged by others without."""
    return f"{node.tag} named" if named else node.tag


@dataclass
class Model:
    """Likelihood of each name in the three states, and chances of a child's state given the parent's, by tag and amount of text.

    An empty tag stands for all that no labelled page has.
    """

    names: dict[str, tuple[float, ...]]
    moves: dict[tuple[str, str], Moves]


def fit(pages: list[str]) -> Model:
    """Count potentials on pages whose content is marked with data-main, and exceptions in it with data-off."""
    said, elements, moved = Counter(), Counter(), Counter()
    tags, words = set(), set()
    for page in pages:
        nodes, _ = parse(page)
        state = [BOILERPLATE] * len(nodes)
        for i, node in enumerate(nodes[1:], 1):
            state[i] = CONTENT if "data-main" in node.names else BOILERPLATE if "data-off" in node.names else state[node.parent]
        for i in range(len(nodes) - 1, 0, -1):
            if state[i] != BOILERPLATE and state[nodes[i].parent] == BOILERPLATE:
                state[nodes[i].parent] = FRAME
        for i, node in enumerate(nodes[1:], 1):
            if node.tag in INLINE or node.never:
                continue
            named = name_words(node)
            tag, much = kind_of(node, named), amount(node, nodes[0])
            tags.add(tag)
            for kind in ((tag, much), (tag, ""), ("", much), ("", "")):
                moved[kind, state[node.parent], state[i]] += 1
            elements[state[i]] += bool(named)
            for word in named:
                words.add(word)
                said[word, state[i]] += 1

    def chances(kind: tuple[str, str], before: Moves) -> Moves:
        rows = [[moved[kind, r, s] + 3 * before[r][s] for s in STATES] for r in STATES]
        return tuple(tuple(x / sum(row) for x in row) for row in rows)

    def both(a: Moves, b: Moves) -> Moves:
        """What tag and amount say together, if each speaks for itself."""
        rows = [[a[r][s] * b[r][s] / overall[r][s] for s in STATES] for r in STATES]
        return tuple(tuple(x / sum(row) for x in row) for row in rows)

    # without other evidence an element is what its parent is
    overall = chances(("", ""), ((0.998, 0.001, 0.001), (1 / 3, 1 / 3, 1 / 3), (0.02, 0.001, 0.979)))
    by_amount = {a: chances(("", a), overall) for a in AMOUNTS}
    moves = {("", a): m for a, m in by_amount.items()}
    for tag in tags:
        by_tag = chances((tag, ""), overall)
        moves |= {(tag, a): chances((tag, a), both(by_tag, m)) for a, m in by_amount.items()}
    return Model({w: tuple((said[w, s] + 0.5) / (elements[s] + 1) for s in STATES) for w in words}, moves)


def boilerplate_chances(nodes: list[Node], model: Model) -> list[float]:
    """Probability of boilerplate for each element, by messages to the root and back.

    Siblings with the same names count as one observation, so that a hundred equal boxes don't outvote their parent.
    Inline elements send nothing up: a link says nothing about the paragraph around it.
    """
    n = len(nodes)
    known = [name_words(node).intersection(model.names) for node in nodes]
    alike = Counter((node.parent, names) for node, names in zip(nodes, known) if names)
    belief, up, moves = [[0.0, 1.0, 0.0]] + [[1.0, 1.0, 1.0] for _ in range(n - 1)], [(1.0, 1.0, 1.0)] * n, [None] * n
    same = ((1.0, 0.0, 0.0), (0.0, 1.0, 0.0), (0.0, 0.0, 1.0))
    loose = ((0.999, 0.0, 0.001), (0.02, 0.96, 0.02), (0.01, 0.0, 0.99))
    for i in range(n - 1, 0, -1):
        node, mine = nodes[i], belief[i]
        if node.never:
            mine[:] = 1.0, 1e-9, 1e-9
        elif known[i]:
            share = 1 / alike[node.parent, known[i]]
            for s in STATES:
                mine[s] *= math.exp(share * sum(math.log(model.names[w][s]) for w in known[i]))
        total = sum(mine)
        a, b, c = mine[:] = [x / total for x in mine]
        if node.tag in INLINE:
            moves[i] = loose if known[i] else same
            continue
        much = amount(node, nodes[0])
        moves[i] = model.moves.get((kind_of(node, known[i]), much)) or model.moves["", much]
        up[i] = tuple(p * a + q * b + r * c for p, q, r in moves[i])
        above = belief[node.parent]
        for s in STATES:
            above[s] *= up[i][s]
        total = sum(above)
        above[:] = [max(x / total, 1e-200) for x in above]
    out = [(0.0, 1.0, 0.0)] * n
    for i in range(1, n):
        (x, y, z), (u, v, w), m, mine = out[nodes[i].parent], up[i], moves[i], belief[i]
        x, y, z = x / u, y / v, z / w  # the parent without this child's message
        now = [(x * m[0][s] + y * m[1][s] + z * m[2][s]) * mine[s] for s in STATES]
        total = sum(now) or 1.0
        out[i] = (now[0] / total, now[1] / total, now[2] / total)
    return [x[BOILERPLATE] for x in out]


def main_text(page: str, model: Model) -> str:
    """Text of all elements that aren't boilerplate: one space for white space within and between blocks."""
    nodes, pieces = parse(page)
    chance = boilerplate_chances(nodes, model)
    kept = "".join(" " if i < 0 else html.unescape(text) for i, text in pieces if i < 0 or chance[i] < 0.5)
    return " ".join(kept.split())


def extract(df: DataFrame, page: str = "html", labelled: list[str] | None = None) -> DataFrame:
    """Add ``main_text``; a null or empty page has an empty one.  A column of that name is replaced.

    ``labelled`` pages mark their content with an attribute data-main, and exceptions in it with data-off.
    """
    shared = Shared(df.sparkSession, fit(labelled or invented_pages()))

    def start():
        return lambda pages: [pa.array([main_text(p or "", shared.value) for p in pages.to_pylist()], pa.string())]

    return add_columns(df, page, T.StructType([T.StructField("main_text", T.StringType())]), start)
