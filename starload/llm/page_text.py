"""The main text of web pages, by a tree-structured graphical model.

Every element of a page is a node that either belongs to the article or doesn't. Its
own features (tag, words of its class, id and role, links, text length) pull it one way,
and parent-child potentials make neighbours agree. Sum-product messages, once up and
once down the tree, give each node's exact probability. The weights are learnt by
maximum likelihood from labelled pages, laid out at random from the parts that pages are
made of, with each part's label known.
"""

from __future__ import annotations

import html
import math
import random
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_TOKEN = re.compile(r"<!--|<(/?)([a-zA-Z][^\s/>]*+)|<[!?]")
# The rest of a tag up to its end: values in quotes may hold a ">".
_REST = re.compile(r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+""")
_NAMES = re.compile(r"""(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")

RAW = {"script", "style", "noscript", "template", "textarea", "svg", "iframe"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Tags that run inside a block of text; all others open a block and a node of their own.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "br", "wbr"}
ENDS_WITH_SIBLING = {"li", "dt", "dd", "tr", "td", "th", "option"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# Tags with a feature of their own, and words in names that mark a part of a page.
TAGS = ["html", "head", "body", "title", "article", "main", "section", "div", "p", "heading", "nav", "ul", "ol", "li", "header", "footer",
        "aside", "form", "button", "label", "select", "table", "tr", "td", "blockquote", "pre", "figure", "figcaption", "other"]
MARKS = {
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs toolbar tabs pagination pager links",
    "frame": "header masthead topbar footer bottom copyright colophon",
    "side": "sidebar aside widget related recommended more trending tags share social",
    "advert": "ad ads advert advertisement sponsor sponsored promo promotion banner",
    "notice": "cookie cookies consent notice alert gdpr popup modal overlay newsletter subscribe signup login paywall disclaimer",
    "reader": "comment comments reply replies discussion respond disqus feedback",
    "text": "article content post story entry body text main page",
}
_MARK_OF = {word: mark for mark, words in MARKS.items() for word in words.split()}
FEATURES = {name: i for i, name in enumerate(["bias", *TAGS, *(f"mark {m}" for m in MARKS), "links", "sentence", "long"])}


class Node(NamedTuple):
    parent: int
    tag: str
    names: str
    blocks: list[tuple[int, str]]  # (place on the page, text)
    linked: list[int]  # characters inside links


def parse(page: str) -> list[Node]:
    """The page's block elements, parents first. Unclosed and stray tags do no harm; markup that
    never ends hides the rest of the page, as in a browser. Takes time in proportion to the page."""
    nodes, opened = [Node(-1, "html", "", [], [0])], Counter()
    open_, text, links, at, place, length = [0], [], 0, 0, 0, len(page)

    def close_block() -> None:
        nonlocal place
        words = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if words:
            nodes[open_[-1]].blocks.append((place, words))
            place += 1

    while at < length:
        token = _TOKEN.search(page, at)
        piece = page[at:token.start() if token else length]
        text.append(piece)
        if links:
            nodes[open_[-1]].linked[0] += len(piece)
        if not token:
            break
        at = token.end()
        if not token[2]:
            end = page.find("-->" if token[0] == "<!--" else ">", at)
            at = length if end < 0 else end + (3 if token[0] == "<!--" else 1)
        else:
            rest = _REST.match(page, at)
            at = rest.end() + 1
            if at > length:
                break
            tag, closing = token[2].lower(), bool(token[1])
            if tag in RAW and not closing:
                end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
                at = end.end() if end else length
                text.append(" ")
            elif tag in INLINE:
                links = max(0, links + (-1 if closing else 1)) if tag == "a" else links
                if tag in ("br", "wbr", "img"):
                    text.append(" " * (tag == "br"))
            elif tag not in VOID:
                close_block()
                links = 0
                if closing:
                    while opened[tag]:  # close what the element still holds, then itself
                        last = nodes[open_.pop()].tag
                        opened[last] -= 1
                        if last == tag:
                            break
                elif tag != "html":
                    last = nodes[open_[-1]].tag
                    if len(open_) > 1 and (last in {"p", *HEADINGS} or (last == tag and tag in ENDS_WITH_SIBLING)):
                        opened[last] -= 1
                        open_.pop()
                    nodes.append(Node(open_[-1], tag, " ".join("".join(m) for m in _NAMES.findall(rest[0])).lower(), [], [0]))
                    open_.append(len(nodes) - 1)
                    opened[tag] += 1
            else:
                close_block()
    close_block()
    return nodes


def features(node: Node) -> list[int]:
    """Numbers of the features that a node has."""
    tag = "heading" if node.tag in HEADINGS else node.tag if node.tag in TAGS else "other"
    found = [0, FEATURES[tag], *{FEATURES[f"mark {_MARK_OF[w]}"] for w in _WORD.findall(node.names) if w in _MARK_OF}]
    size = sum(len(t) for _, t in node.blocks)
    if size:
        found += [FEATURES["links"]] * (2 * node.linked[0] > size) + [FEATURES["long"]] * (size > 80)
        found += [FEATURES["sentence"]] * any(t[-1] in ".!?…。" for _, t in node.blocks)
    return found


def marginals(parents: list[int], own: list[float], pair: np.ndarray) -> tuple[list[float], np.ndarray]:
    """Each node's probability of belonging to the article, and the expected number of
    parent-child pairs by their labels. ``own`` are log-odds, ``pair`` log-potentials."""
    n, e = len(own), np.exp(pair).tolist()
    up = [[1.0, math.exp(min(30.0, max(-30.0, x)))] for x in own]
    sent: list = [None] * n
    for i in range(n - 1, 0, -1):  # children come after their parents
        a, b = up[i]
        total = a + b
        a, b = a / total, b / total
        up[i] = [a, b]
        sent[i] = [e[0][0] * a + e[0][1] * b, e[1][0] * a + e[1][1] * b]
        into = up[parents[i]]
        into[0] *= sent[i][0]
        into[1] *= sent[i][1]
        if into[0] + into[1] < 1e-200 or into[0] + into[1] > 1e200:
            total = into[0] + into[1]
            into[0], into[1] = into[0] / total, into[1] / total
    total = up[0][0] + up[0][1]
    belief = [[up[0][0] / total, up[0][1] / total]] + [None] * (n - 1)
    pairs = np.zeros((2, 2))
    for i in range(1, n):
        above = [belief[parents[i]][y] / sent[i][y] for y in (0, 1)]
        joint = [[above[y] * e[y][z] * up[i][z] for z in (0, 1)] for y in (0, 1)]
        total = sum(map(sum, joint))
        belief[i] = [(joint[0][z] + joint[1][z]) / total for z in (0, 1)]
        pairs += np.array(joint) / total
    return [b[1] for b in belief], pairs


def labelled_pages(n: int = 240) -> Iterator[tuple[str, str]]:
    """Made-up pages of random layout as (html, main text)."""
    r = random.Random(11)

    def words(k: int) -> str:
        return " ".join("".join(r.choices("aeioulnrst", k=r.randint(2, 8))) for _ in range(k))

    def named(mark: str, tags: str) -> tuple[str, str]:
        tag = r.choice(tags.split())
        name = f' {r.choice(["class", "id"])}="{r.choice(["", "site-", "x-"])}{r.choice(MARKS[mark].split())}"'
        return f"<{tag}{name if tag in ('div', 'section', 'ul', 'p') or r.random() < 0.3 else ''}>", f"</{tag}>"

    def other(mark: str) -> str:
        tags = {"menu": "nav nav div ul", "frame": "header footer footer div", "side": "aside aside div", "advert": "div aside p",
                "notice": "div section form", "reader": "section div"}[mark]
        begin, end = named(mark, tags)
        links = "".join(f'<li><a href="/">{words(r.randint(1, 3))}</a></li>' for _ in range(r.randint(2, 8)))
        inner = {"menu": f"<ul>{links}</ul>", "side": f"<h3>{words(2)}</h3><ul>{links}</ul>"}.get(mark, "")
        if mark == "reader" or not inner or r.random() < 0.2:
            tag = r.choice(["p", "div", "span"])
            inner += "".join(f"<{tag}>{words(r.randint(3, 40))}.</{tag}>" for _ in range(r.randint(1, 5)))
        return begin + inner + end

    for _ in range(n):
        text, body = [], []
        for _ in range(r.choice([1, 1, 2, 5, 12])):
            tag = r.choice(["p", "p", "p", "p", "h1", "h2", "li", "blockquote", "td"])
            text.append(words(r.randint(1, 5) if tag[0] == "h" else r.randint(1, 60)) + r.choice([".", ".", "", "!"]))
            wrap = {"li": ("<ul><li>", "</li></ul>"), "td": ("<table><tr><td>", "</td></tr></table>")}.get(tag, (f"<{tag}>", f"</{tag}>"))
            body.append(wrap[0] + text[-1] + wrap[1])
            if r.random() < 0.08:
                body.append(other(r.choice(["advert", "side", "notice"])))
        begin, end = r.choice([("<article>", "</article>"), ("<article>", "</article>"), ("<main>", "</main>"), named("text", "div section")])
        around = [[other(r.choice(["menu", "frame", "notice", "advert", "side"] + ["reader"] * after)) for _ in range(r.randint(0, 3))] for after in (0, 1)]
        yield (f"<html><head><title>{words(4)}</title></head><body>{''.join(around[0])}{begin}{''.join(body)}{end}"
               f"{''.join(around[1])}</body></html>", "\n".join(text))


@lru_cache(maxsize=1)
def train(rounds: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and parent-child potentials fitted to the labelled pages."""
    pages = []
    for page, text in labelled_pages():
        nodes, wanted = parse(page), set(text.split("\n"))
        label = [int(any(t in wanted for _, t in node.blocks)) for node in nodes]
        for i in range(len(nodes) - 1, 0, -1):  # what holds article text belongs to it, up to the body
            parent = nodes[i].parent
            if label[i] and nodes[parent].tag not in ("html", "body"):
                label[parent] = 1
        pages.append(([n.parent for n in nodes], [features(n) for n in nodes], label))
    weights, pair = np.zeros(len(FEATURES)), np.zeros((2, 2))
    scale = np.full(len(FEATURES), 1.0), np.full((2, 2), 1.0)
    for _ in range(rounds):
        slope, pair_slope = -0.01 * weights, -0.01 * pair
        for parents, found, label in pages:
            chance, pairs = marginals(parents, [float(weights[f].sum()) for f in found], pair)
            for f, y, p in zip(found, label, chance, strict=True):
                slope[f] += y - p
            pair_slope -= pairs
            for i in range(1, len(label)):
                pair_slope[label[parents[i]], label[i]] += 1
        for value, step, seen in ((weights, slope, scale[0]), (pair, pair_slope, scale[1])):
            seen += step**2  # steps shrink with the slopes seen so far
            value += 0.5 * step / np.sqrt(seen)
    return weights, pair


def main_text(page: str | None, weights: np.ndarray, pair: np.ndarray) -> str:
    """The article's blocks in page order, one on each line; empty if there is none."""
    nodes = parse(page or "")
    chance, _ = marginals([n.parent for n in nodes], [float(weights[features(n)].sum()) for n in nodes], pair)
    return "\n".join(t for _, t in sorted(b for node, p in zip(nodes, chance, strict=True) if p >= 0.5 for b in node.blocks))


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) for every row of ``pages`` (page_id,
    url, html). A null page is empty; a page without an article has an empty text; rows
    are never merged or dropped; an empty table stays empty; other columns are ignored."""
    model = pages.sparkSession.sparkContext.broadcast(train())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), *model.value) for page in batch["html"]]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                                             names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")
