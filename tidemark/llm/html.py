"""Main text of web pages by a minimum cut over their text blocks.

A classifier prices both labels of every block, content and boilerplate, from the block's shape
and from what the elements around it are called. Neighbouring blocks and blocks of one parent are
tied together. The cheapest labelling is the minimum cut between the two labels, so a short line
amid paragraphs stays with them, and no single name in the markup decides alone.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shingles import text_slices
from tidemark.llm.storage import small_hashes

SAMPLE_PAGES = 2_000
NEXT_TO, SAME_PARENT = 1.0, 1.5
UNLIKE = 0.25  # share of a tie that is left between blocks of differently named elements
WRAPPER = 0.75  # an element with more than this share of a page's text is the page, whatever its name
# what an element's name says about its text
NOTHING, CONTENT, BOILERPLATE, CLEARLY_BOILERPLATE = range(4)
# before training: constant, text in links, length, end of a sentence, length of words, and the three names
PRIOR = np.array([-1.0, -3.0, 3.0, 0.5, 0.0, 3.0, -5.0, -9.0])

# elements whose content is never text of the page
HIDDEN = "script|style|template|noscript|svg|iframe|object|select|textarea|button|title"
# comments, declarations, self-closed images, hidden elements up to their end (or the page's), and single tags
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*/>|<(?P<hidden>{HIDDEN})\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*>.*?(?:</(?P=hidden)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE)
HINTS = re.compile(r"(?:^|\s)(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
CLOSED_BY_NEXT = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}}

CONTENT_TAGS = {"article", "main"}
CLEAR_TAGS = {"nav", "footer", "aside", "menu", "dialog"}
# layout classes such as `no-sidebar` name what is elsewhere
ELSEWHERE = {"no", "not", "without", "has", "with", "hide", "hidden"}
CONTENT_WORDS = set("article articlebody content entry main post story".split())
BOILERPLATE_WORDS = set("""ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs consent cookie cookies footer
    gdpr header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promoted related
    search share sharing sidebar signup skip social sponsor sponsored subscribe subscription teaser toolbar widget""".split())
COMMENT_WORDS = set("comment comments commentlist disqus discussion replies respond".split())


class Element(NamedTuple):
    """An element of a page: its tag, the number of the one around it, and its own name (see NOTHING)."""

    tag: str
    parent: int
    name: int


class Block(NamedTuple):
    """A run of text between block-level tags, with the share of it that is in links."""

    text: str
    linked: float
    name: int
    parent: int


def _name(tag: str, rest: str) -> int:
    """What an element's tag and its classes, ids and roles say about its text."""
    said = {CLEARLY_BOILERPLATE} if tag in CLEAR_TAGS else {BOILERPLATE} if tag == "form" else {CONTENT} if tag in CONTENT_TAGS else set()
    values = " ".join("".join(groups) for groups in HINTS.findall(rest)) if rest else ""
    for value in values.split():
        words = re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", value).lower())
        if words[0] in ELSEWHERE:
            continue
        if COMMENT_WORDS.intersection(words):
            said.add(CLEARLY_BOILERPLATE)
        elif found := BOILERPLATE_WORDS.intersection(words):
            # an `entry-header` is the heading of the entry
            said.add(CONTENT if found == {"header"} and CONTENT_WORDS.intersection(words) - {"main"} else BOILERPLATE)
        elif CONTENT_WORDS.intersection(words):
            said.add(CONTENT)
    if tag == "header" and not said:
        return BOILERPLATE
    return max(said, default=NOTHING)


def _names_in_place(elements: list[Element], held: list[int]) -> list[int]:
    """What the elements around each element's text say together; `held` is the text in each alone."""
    total = list(held)
    for i in range(len(elements) - 1, 0, -1):
        total[elements[i].parent] += total[i]
    names = [NOTHING]
    for i, (tag, parent, name) in enumerate(elements[1:], 1):
        above = names[parent]
        if above == CLEARLY_BOILERPLATE or tag in {"html", "head", "body"} or tag == "header" and above == CONTENT and name == BOILERPLATE:
            name = above
        elif name == BOILERPLATE and total[i] > WRAPPER * total[0]:
            name = above
        elif name == NOTHING or name == CONTENT and above == BOILERPLATE and tag not in CONTENT_TAGS:
            name = above
        names.append(name)
    return names


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order; broken markup is read as browsers roughly do."""
    found: list[tuple[str, float, int]] = []
    elements = [Element("", 0, NOTHING)]
    held = [0]
    open_elements = [0]
    parts: list[str] = []
    linked, links, at = 0, 0, 0

    def flush() -> None:
        nonlocal linked
        if parts:
            raw = "".join(parts)
            text = " ".join((html.unescape(raw) if "&" in raw else raw).split())
            if text:
                found.append((text, min(1.0, linked / len(text)), open_elements[-1]))
                held[open_elements[-1]] += len(text)
            parts.clear()
        linked = 0

    for match in MARKUP.finditer(page):
        if match.start() > at:
            parts.append(page[at:match.start()])
            linked += (match.start() - at) * (links > 0)
        at = match.end()
        tag = match["tag"]
        if not tag:
            continue
        tag = tag.lower()
        if tag == "a":
            links = 0 if match["close"] else 1
        if tag == "br":
            parts.append(" ")
        if tag in EMPTY:
            if tag not in INLINE and tag != "br":
                flush()
            continue
        if match["close"]:
            if tag not in INLINE:
                flush()
            # the end of an inline element closes only inline ones
            for i in range(len(open_elements) - 1, 0, -1):
                inside = elements[open_elements[i]].tag
                if inside == tag:
                    flush()
                    del open_elements[i:]
                    break
                if tag in INLINE and inside not in INLINE:
                    break
            continue
        name = _name(tag, match["rest"])
        if tag in INLINE and name == NOTHING:
            continue
        flush()
        while elements[open_elements[-1]].tag in CLOSED_BY_NEXT.get(tag, ()):
            open_elements.pop()
        if not match["rest"].endswith("/"):
            elements.append(Element(tag, open_elements[-1], name))
            held.append(0)
            open_elements.append(len(elements) - 1)
    parts.append(page[at:])
    flush()
    names = _names_in_place(elements, held)
    return [Block(text, share, names[i], elements[i].parent) for text, share, i in found]


def _features(block: Block) -> list[float]:
    """Links, length and whether a block reads as a sentence, in few steps each, and its elements' name."""
    words = block.text.count(" ") + 1
    shape = [1.0, round(block.linked, 1), min(round(float(np.log1p(words)) / 4, 1), 1.5), float(block.text[-1] in ".!?…:\"”"),
             min(round(len(block.text) / words / 10, 1), 2.0)]
    return shape + [float(block.name == name) for name in (CONTENT, BOILERPLATE, CLEARLY_BOILERPLATE)]


def minimum_cut(costs: list[float], ties: dict[tuple[int, int], float]) -> list[bool]:
    """Labels that cost least: a node pays |cost| against its sign, and a tie if it is cut.

    Nodes that outweigh all their ties keep their sign in every cheapest labelling; they are
    settled first and their ties become costs of their neighbours. Augmenting paths do the rest.
    """
    costs, labels = list(costs), [None] * len(costs)
    near: list[dict[int, float]] = [{} for _ in costs]
    for (a, b), weight in ties.items():
        near[a][b] = near[a].get(b, 0.0) + weight
        near[b][a] = near[b].get(a, 0.0) + weight
    waiting = deque(range(len(costs)))
    while waiting:
        a = waiting.popleft()
        if labels[a] is None and abs(costs[a]) >= sum(near[a].values()):
            labels[a] = costs[a] > 0
            for b, weight in near[a].items():
                del near[b][a]
                costs[b] += weight if labels[a] else -weight
                waiting.append(b)
            near[a] = {}
    rest = [a for a, label in enumerate(labels) if label is None]
    if rest:
        for a, content in zip(rest, _flow([costs[a] for a in rest], rest, near), strict=True):
            labels[a] = content
    return labels


def _flow(costs: list[float], nodes: list[int], near: list[dict[int, float]]) -> list[bool]:
    """Which nodes stay on the source's side of a maximum flow, found by blocking flows.

    Nodes with a positive cost are fed by the source, those with a negative one drain into the sink.
    """
    place = {a: i for i, a in enumerate(nodes)}
    room = [{place[b]: weight for b, weight in near[a].items()} for a in nodes]
    edges = [list(ties) for ties in room]
    feed, drain = [max(c, 0.0) for c in costs], [max(-c, 0.0) for c in costs]
    least = 1e-9
    while True:
        level = [0 if left > least else -1 for left in feed]
        wave = [i for i, at in enumerate(level) if at == 0]
        reached = False
        while wave and not reached:
            reached = any(drain[i] > least for i in wave)
            following = []
            for i in wave if not reached else ():
                for j, left in room[i].items():
                    if left > least and level[j] < 0:
                        level[j] = level[i] + 1
                        following.append(j)
            wave = following
        if not reached:
            return [at >= 0 for at in level]
        tried = [0] * len(nodes)
        for start in range(len(nodes)):
            path = [start]
            while path and feed[start] > least:
                i = path[-1]
                if drain[i] > least:
                    flow = min([feed[start], drain[i]] + [room[a][b] for a, b in pairwise(path)])
                    feed[start] -= flow
                    drain[i] -= flow
                    full = len(path)
                    for n, (a, b) in enumerate(pairwise(path), 1):
                        room[a][b] -= flow
                        room[b][a] += flow
                        if room[a][b] <= least:
                            full = min(full, n)
                    del path[full:]
                    continue
                if tried[i] == len(edges[i]):
                    path.pop()
                    if path:
                        tried[path[-1]] += 1
                elif level[j := edges[i][tried[i]]] == level[i] + 1 and room[i][j] > least:
                    path.append(j)
                else:
                    tried[i] += 1


def label_blocks(found: list[Block], weights: np.ndarray) -> list[bool]:
    """Whether each block of a page is content."""
    if not found:
        return []
    ties: dict[tuple[int, int], float] = {}
    last: dict[int, int] = {}
    for i, block in enumerate(found):
        near = [(i - 1, NEXT_TO)] if i else []
        if block.parent in last:
            near.append((last[block.parent], SAME_PARENT))
        for other, weight in near:
            ties[other, i] = ties.get((other, i), 0.0) + weight * (1.0 if found[other].name == block.name else UNLIKE)
        last[block.parent] = i
    return minimum_cut((np.array([_features(b) for b in found]) @ weights).tolist(), ties)


def main_text(page: str | None, weights: np.ndarray) -> str:
    """Content blocks of a page, one per line."""
    found = blocks(page or "")
    return "\n".join(b.text for b, content in zip(found, label_blocks(found, weights), strict=True) if content)


def train_weights(pages: DataFrame) -> np.ndarray:
    """Weights of the classifier's features, learned from pages that the cut has labelled.

    Uses at most SAMPLE_PAGES page ids, those with the smallest hashes. The cut labels their blocks
    with the weights of PRIOR, which also hold the learned ones where the sample says little. Each
    block counts a second time without its elements' name, so that shapes can judge plain pages.
    """
    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            features, labels = [], []
            for page in batch.column("html").to_pylist():
                found = blocks(page or "")
                features += map(_features, found)
                labels += label_blocks(found, PRIOR)
            yield pa.RecordBatch.from_arrays([pa.array(features, pa.list_(pa.float64())), pa.array(labels, pa.bool_())], ["features", "content"])

    ids = small_hashes(pages.select("page_id"), F.xxhash64("page_id"), SAMPLE_PAGES).orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE_PAGES).distinct()
    # at most SAMPLE_PAGES ids, so that pages are filtered where they are read
    rows = pages.join(F.broadcast(ids), "page_id").select("html").mapInArrow(examples, "features array<double>, content boolean")
    # features have few steps, so few different rows are left
    rows = rows.groupBy("features", "content").count().toArrow()
    if not rows.num_rows:
        return PRIOR
    x = np.array(rows.column("features").to_pylist())
    y, n = rows.column("content").to_numpy().astype(float), rows.column("count").to_numpy().astype(float)
    strength = min(n.sum() / 10, 100)  # a few blocks barely move the prior
    n *= np.where(y > 0, 0.5 / max(n[y > 0].sum(), 1), 0.5 / max(n[y == 0].sum(), 1)) * strength
    unnamed = x.copy()
    unnamed[:, -3:] = 0
    x, y, n = np.vstack([x, unnamed]), np.tile(y, 2), np.tile(n / 2, 2)
    weights = PRIOR.copy()
    for _ in range(20):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (n * p * (1 - p))[:, None]).T @ x + np.eye(len(PRIOR))
        weights -= np.linalg.solve(curve, x.T @ (n * (p - y)) + weights - PRIOR)
    return weights


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    `pages` needs page_id, url and html. Returns one row per input row: page_id, url, text (blocks
    joined by a newline, white space inside a block as one space, character references decoded)
    and n_chars. A null or empty page, or one without content, gives an empty text and 0. An empty
    table gives no rows.
    """
    weights = train_weights(pages)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            texts = [main_text(page, weights) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                              pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")
