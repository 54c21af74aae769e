"""The main text of a web page, by boosted trees over the nodes of its element tree.

Every element and every run of text gets features of its subtree, its place and its attribute
names. Trees score how likely it holds main text, and one decision is taken for the whole page
in which nothing below a dropped element is kept.
"""

from __future__ import annotations

import html as entities
import random
import re

import numpy as np
from pyspark.sql import DataFrame

from stocktrail.llm.common import map_texts

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<code>script|style)(?=[\s/>])[^>]*+>.*?(?:</(?P=code)\s*>|\Z)"
    r"|<(?P<raw>noscript|template|textarea|iframe|title)(?=[\s/>])[^>]*+>.*?</(?P=raw)\s*>"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attrs>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-zA-Z!?][^>]*+>", re.S | re.I)
NAMED = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
TOKEN = re.compile(r"[a-z]+")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big button cite code data del dfn em font i ins kbd label mark q "
             "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
# A start tag of the first kind ends an open element of the second.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

# Elements whose text is not part of the page. One that is never closed ends at the next block.
SILENT = {"svg", "select"}
BLOCKS = set("address article aside blockquote body center dd div dl dt fieldset figure footer form h1 h2 h3 h4 h5 "
             "h6 header hr main nav ol p pre section table ul".split())
# A class name with one of these words describes a state of its element, not what the element is.
STATES = set("has no not with without is open opened closed fixed sticky enabled disabled active visible".split())

# Tag and attribute names, by what they usually mark.
GROUPS = {
    "main": "article main content post story entry body text page blog paragraph",
    "menu": "nav menu navigation navbar breadcrumb breadcrumbs pagination pager toc tabs",
    "header": "header masthead topbar branding logo",
    "footer": "footer copyright legal colophon bottom",
    "side": "aside sidebar side widget related recommended trending complementary promo teaser",
    "notice": "notice cookie cookies consent banner alert popup modal overlay gdpr warning",
    "advert": "ad ads advert advertisement sponsor sponsored adsense",
    "comments": "comment comments reply replies disqus discussion respond",
    "form": "form input search login signup subscribe newsletter share social",
    "block": "p h1 h2 h3 h4 h5 h6 blockquote pre figure figcaption",
    "list": "ul ol li dl table tr td",
}
GROUP_OF = {word: n for n, words in enumerate(GROUPS.values()) for word in words.split()}
N_GROUPS = len(GROUPS)


class Node:
    __slots__ = ("name", "parent", "groups", "hints", "depth", "place", "children", "text", "chars", "plain", "tags",
                 "title", "wanted")

    def __init__(self, name: str, parent: Node | None, groups: int):
        self.name, self.parent, self.groups = name, parent, groups
        self.hints: list[float] = []
        self.depth = parent.depth + 1 if parent else 0
        self.place = len(parent.children) if parent else 0
        self.children, self.text = [], []
        self.chars = self.plain = self.tags = self.wanted = 0
        self.title = name == "h1"
        if parent:
            parent.children.append(self)


def groups_of(name: str, attrs: str) -> int:
    """Bits of the groups that an element's name, class, id and role belong to."""
    bits = 1 << GROUP_OF[name] if name in GROUP_OF else 0
    if "=" in attrs:
        for found in NAMED.finditer(attrs):
            for label in (found[1] or found[2] or found[3] or "").lower().split():
                tokens = TOKEN.findall(label)
                if STATES.isdisjoint(tokens):
                    for token in tokens:
                        if token in GROUP_OF:
                            bits |= 1 << GROUP_OF[token]
    return bits


def parse(page: str) -> list[Node]:
    """The nodes of a page in page order; text hangs in leaves named ``#text``."""
    root = Node("#page", None, 0)
    nodes, node, leaf, links, at = [root], root, None, 0, 0
    silent, nested = "", 0

    def add_text(piece: str) -> None:
        nonlocal leaf
        if silent:
            return
        if leaf is None:
            if not piece.strip():
                return
            leaf = Node("#text", node, 0)
            nodes.append(leaf)
        leaf.text.append(piece)
        if not links:
            leaf.plain += len(piece.strip())

    for m in TAG.finditer(page):
        if m.start() > at:
            add_text(page[at:m.start()])
        at = m.end()
        name = m["name"]
        if not name:
            continue
        name, end = name.lower(), bool(m["end"])
        if name in SILENT and (not silent or name == silent):
            nested += -1 if end else not m["attrs"].endswith("/")
            silent, nested = (name, nested) if nested > 0 else ("", 0)
            continue
        if silent and (end or name not in BLOCKS):
            continue
        silent, nested = "", 0
        node.tags += 1
        if name in INLINE:
            if name == "a":
                links = 0 if end else 1
            continue
        if name == "br" or name == "img":
            if leaf is not None:
                leaf.text.append(" ")
            continue
        leaf, links = None, 0
        if name in VOID:
            continue
        if end:
            above = node
            while above is not root and above.name != name:
                above = above.parent
            if above is not root:
                node = above.parent
            continue
        if node.name == "p":
            node = node.parent
        elif name in ENDS and node.name in ENDS[name]:
            node = node.parent
            if name == "tr" and node.name == "tr":
                node = node.parent
        # What the whole page is called says nothing about its parts.
        node = Node(name, node, groups_of(name, "" if name in ("html", "body") else m["attrs"]))
        nodes.append(node)
    if at < len(page):
        add_text(page[at:])
    return nodes


def node_features(nodes: list[Node]) -> list[tuple]:
    """Sizes and densities of every subtree, its place among its siblings, its groups and those above it.

    What an element is called counts less for its inside the more of the page it holds: a wrapper that
    is called after a menu or a footer is neither. Nor is one that holds the title.
    """
    for n in nodes:
        if n.name == "#text":
            n.text = " ".join(entities.unescape("".join(n.text)).split())
            n.chars = len(n.text)
    for n in reversed(nodes):
        if n.parent:
            n.parent.chars += n.chars
            n.parent.plain += n.plain
            n.parent.tags += n.tags
            n.parent.title |= n.title
            n.parent.wanted = n.parent.wanted or n.wanted
    whole = nodes[0].chars or 1
    rows = []
    for n in nodes:
        up = n.parent or n
        n.hints = up.hints or [0.0] * N_GROUPS
        if n.groups and not n.title:
            outside = 1 - n.chars / whole
            n.hints = [max(hint, outside * (n.groups >> g & 1)) for g, hint in enumerate(n.hints)]
        rows.append((
            n.chars, n.chars / whole, n.plain / (n.chars or 1), n.tags / (n.chars or 1), n.depth,
            n.place, len(up.children), up.chars / whole, up.plain / (up.chars or 1), n.name == "#text", n.title,
            *[n.groups >> g & 1 for g in range(N_GROUPS)], *n.hints))
    return rows


class BoostedTrees:
    """Gradient-boosted regression trees for a yes-or-no label, split on value histograms."""

    def __init__(self, rounds: int = 40, depth: int = 4, rate: float = 0.3, bins: int = 32):
        self.rounds, self.depth, self.rate, self.bins = rounds, depth, rate, bins
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        cuts = np.quantile(x, np.linspace(0, 1, self.bins + 1)[1:-1], axis=0, method="lower")
        binned = np.stack([np.searchsorted(cuts[:, f], x[:, f]) for f in range(x.shape[1])], 1)
        score, inner = np.zeros(len(y)), 2 ** self.depth - 1
        for _ in range(self.rounds):
            chance = 1 / (1 + np.exp(-score))
            slope, bend = y - chance, chance * (1 - chance)
            feature, bound, value = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(2 * inner + 1)
            node = np.zeros(len(y), int)
            for at in range(inner):
                rows = np.flatnonzero(node == at)
                best = (1e-6, 0, None)
                for f in range(x.shape[1]) if len(rows) > 1 else ():
                    g = np.cumsum(np.bincount(binned[rows, f], slope[rows], self.bins))
                    h = np.cumsum(np.bincount(binned[rows, f], bend[rows], self.bins))
                    gain = g ** 2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1) - g[-1] ** 2 / (h[-1] + 1)
                    cut = int(gain[:-1].argmax())
                    if gain[cut] > best[0]:
                        best = (gain[cut], f, cut)
                if best[2] is not None:
                    feature[at], bound[at] = best[1], cuts[best[2], best[1]]
                node[rows] = 2 * at + 1 + (x[rows, feature[at]] > bound[at])
            value = np.bincount(node, slope, 2 * inner + 1) / (np.bincount(node, bend, 2 * inner + 1) + 1) * self.rate
            self.trees.append((feature, bound, value))
            score += value[node]
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of the label."""
        score, rows = np.zeros(len(x)), np.arange(len(x))
        for feature, bound, value in self.trees:
            node = np.zeros(len(x), int)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > bound[node])
            score += value[node]
        return score


def decode(nodes: list[Node], score: np.ndarray) -> list[str]:
    """The texts of the most likely choice in which a dropped node drops all below it."""
    keep = np.minimum(score, 0) - np.log1p(np.exp(-np.abs(score)))
    drop = keep - score
    place = {id(n): i for i, n in enumerate(nodes)}
    up = [place[id(n.parent)] if n.parent else -1 for n in nodes]
    chosen = np.ones(len(nodes), bool)
    for i in range(len(nodes) - 1, 0, -1):
        chosen[i] = keep[i] >= drop[i]
        keep[up[i]] += max(keep[i], drop[i])
        drop[up[i]] += drop[i]
    for i in range(1, len(nodes)):
        chosen[i] &= chosen[up[i]]
    return [n.text for i, n in enumerate(nodes) if chosen[i] and n.name == "#text"]


# Marks main text in the layouts below; counts as white space, so it leaves no trace in the features.
MARK = "\x1d"


def layouts(count: int, seed: int = 5) -> list[str]:
    """Page layouts made up for training: an article among the parts that pages put around it."""
    rng = random.Random(seed)

    def words(low: int, high: int) -> str:
        return " ".join("".join(rng.choice("etaoinsrhl") for _ in range(rng.randint(2, 9)))
                        for _ in range(rng.randint(low, high)))

    def outer_class() -> str:
        """Classes as wrappers carry them: of any group, or of no known one."""
        named = [rng.choice(GROUPS[rng.choice(outside)].split()), words(1, 1), "page-" + words(1, 1)]
        return f' class="{" ".join(rng.sample(named, rng.randint(1, 2)))}"' if rng.random() < 0.6 else ""

    def box(kind: str, inner: str, tags: dict[str, str]) -> str:
        if kind in tags and rng.random() < 0.5:
            return f"<{tags[kind]}>{inner}</{tags[kind]}>"
        name = rng.choice(GROUPS[kind].split()) if kind != "menu" or rng.random() < 0.8 else words(1, 1)
        return f'<div {rng.choice(["class", "id"])}="{rng.choice(["", "site-", "x "])}{name}">{inner}</div>'

    semantic = {"menu": "nav", "header": "header", "footer": "footer", "side": "aside", "form": "form"}

    def around(kind: str) -> str:
        links = "".join(f'<li><a href="#">{words(1, 3)}</a></li>' for _ in range(rng.randint(2, 8)))
        inner = rng.choice([words(2, 25), f"<p>{words(3, 60)}</p>", f"<ul>{links}</ul>",
                            f"<h3>{words(1, 4)}</h3><p>{words(3, 30)}</p><p>{words(3, 30)}</p>"])
        if kind == "menu":
            inner = rng.choice([f"<ul>{links}</ul>", re.sub("</?li>", " ", links)])
        if kind == "header" and rng.random() < 0.2:
            inner = f"<h1>{words(1, 3)}</h1>"
        if kind == "comments" and rng.random() < 0.5:
            inner = "".join(f"<div><p>{words(3, 60)}</p></div>" for _ in range(rng.randint(2, 12)))
        return box(kind, inner, semantic)

    outside = ["menu", "header", "footer", "side", "notice", "advert", "comments", "form"]
    pages = []
    for _ in range(count):
        parts = []
        for _ in range(rng.choice([1, 2, 3, 5, 10, 20])):
            tag = rng.choice(["p", "p", "p", "p", "h2", "blockquote", "li", "pre", "div"])
            text = MARK + words(1, rng.choice([1, 3, 10, 60, 150]))
            if rng.random() < 0.2:
                text = f'<a href="#">{text}</a> {words(1, 5)}'
            parts.append(f"<{tag}>{text}</{tag}>" if tag != "li" else f"<ul><li>{text}</li></ul>")
        if rng.random() < 0.3:
            parts.insert(rng.randrange(len(parts) + 1), around(rng.choice(["advert", "side", "form", "notice"])))
        body = f"<h1>{MARK}{words(1, 12)}</h1>" * (rng.random() < 0.8) + "".join(parts)
        own = outer_class()
        body = rng.choice([f"<article{own}>{body}</article>", f"<article{own}>{body}</article>",
                           f"<main{own}>{body}</main>", box("main", body, {}),
                           f"<main><article{own}>{body}</article></main>", f"<div{own}>{body}</div>"])
        before = [around(rng.choice(outside[:-2])) for _ in range(rng.randint(0, 4))]
        after = [around(rng.choice(outside[2:])) for _ in range(rng.randint(0, 4))]
        whole = "".join([*before, body, *after])
        for _ in range(rng.choice([0, 0, 1, 2])):
            whole = f"<div{outer_class()}>{whole}</div>"
        pages.append(f"<html><body>{whole}</body></html>")
    return pages


def train(count: int = 600) -> BoostedTrees:
    """Trees fitted on made-up layouts; a node is wanted if any main text lies in it."""
    rows, wanted = [], []
    for page in layouts(count):
        nodes = parse(page)
        for n in nodes:
            if n.name == "#text":
                n.wanted = int(any(MARK in piece for piece in n.text))
        rows += node_features(nodes)
        wanted += [n.wanted for n in nodes]
    return BoostedTrees().fit(np.array(rows, float), np.array(wanted, float))


def extract_texts(pages: DataFrame, keep: list[str], column: str = "html") -> DataFrame:
    """``keep`` columns with ``text``, the main text, and ``n_chars``, its code points.

    Blocks follow in page order, white space within and between them is one space. A null or empty
    page, or one without main text, gives an empty text. Markup may be broken: unclosed elements
    end with their parent, and text outside any element counts as a block of the page.
    """
    model = train()

    def start():
        def answer(trees):
            rows = [r for nodes in trees for r in node_features(nodes)]
            score, at = model.predict(np.array(rows, float)), 0
            for nodes in trees:
                text = " ".join(decode(nodes, score[at:at + len(nodes)]))
                at += len(nodes)
                yield text, len(text)

        def work(values):
            trees, size = [], 0
            for value in values:
                trees.append(parse(value or ""))
                size += len(trees[-1])
                if size > 20_000:
                    yield from answer(trees)
                    trees, size = [], 0
            if trees:
                yield from answer(trees)
        return work
    return map_texts(pages, column, keep, "text string, n_chars bigint", start)
