"""The main text of web pages, separated from boilerplate by a minimum cut.

A page becomes a list of text blocks.  For each block a classifier gives the
log-odds of being content.  They are the capacities to the two terminals of
a flow network: a block pays them when it is labelled against the
classifier.  Neighbouring blocks, and blocks that follow each other within
one element, are tied by edges that are paid when the two are labelled
differently.  The minimum cut is the cheapest labelling of the whole page
(Boykov and Jolly, "Interactive Graph Cuts", 2001), so a short paragraph
amid an article stays with it.

The classifier adds two parts: what the enclosing elements say (their tag,
class and id names), and a logistic regression on the text's form, learned
from blocks whose elements say clearly what they are.
"""

from __future__ import annotations

import html
import re
from collections import deque
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Elements that end a block where they begin and end.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section select "
    "summary table tbody td tfoot th thead tr ul".split())
# Elements that others can lie in, which decide what their blocks belong to.
CONTAINER_TAGS = BLOCK_TAGS - frozenset("dd dt h1 h2 h3 h4 h5 h6 hr legend li option p td th tr".split())
# Elements whose inside is not markup or not shown.
RAW_TAGS = frozenset("head iframe noframes noscript script style svg template textarea title".split())
# Names of tags, classes and ids.
CONTENT_NAMES = frozenset("article content entry main post story".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement aside banner breadcrumb breadcrumbs button comment comments consent cookie cookies "
    "dialog disqus footer form header menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related replies reply select share sharing sidebar signup social sponsor sponsored subscribe toolbar".split())

# Log-odds that a telling name adds.  Content names also stand on frames around whole pages; a boilerplate name
# outweighs the best form (3) and ties to content on both sides (3), so an advert amid an article goes.
NAMED = {1: 4.0, 0: 0.0, -1: -7.0}
ADJACENT, SAME_ELEMENT = 0.5, 1.0  # what it costs to part two blocks
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S)
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)


@dataclass(slots=True)
class Block:
    text: str
    linked: int  # characters inside links
    element: int  # number of the enclosing container
    named: int  # 1: a name says content, -1: boilerplate, 0: neither


def _named(tag: str, attributes: str, outer: int) -> int:
    """What an element's names say; boilerplate within an article is boilerplate, and stays so further in."""
    if tag == "body":  # its classes describe the page, not a part of it
        return outer
    names = {tag}
    for value in ATTRIBUTE.findall(attributes):
        names.update(re.split(r"[^a-z]+", value.lower()))
    if outer < 0 or names & BOILERPLATE_NAMES:
        return -1
    return 1 if names & CONTENT_NAMES else outer


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in their order, white space made single."""
    found: list[Block] = []
    parts: list[str] = []
    stack, count, links, linked = [("", 0, 0)], 0, 0, 0
    at, end = 0, len(page)

    def add_text(raw: str) -> None:
        nonlocal linked
        if raw:
            text = html.unescape(raw)
            parts.append(text)
            linked += len(text) if links else 0

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            found.append(Block(text, min(linked, len(text)), stack[-1][1], stack[-1][2]))
        parts.clear()
        linked = 0

    while at < end and (m := TOKEN.search(page, at)):
        add_text(page[at:m.start()])
        at = m.end()
        tag = (m[2] or "").lower()
        if tag in RAW_TAGS and not m[1]:
            stop = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            if tag == "head" and not stop:
                continue
            at = stop.end() if stop else end
        elif tag == "a":
            links = 0 if m[1] else 1
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCK_TAGS:
            close()
            links = 0
            if tag not in CONTAINER_TAGS:
                # Such an element's names hold for its own text only, which ends with the next block.
                while stack[-1][0] == "*":
                    stack.pop()
                if not m[1] and (named := _named(tag, m[3], stack[-1][2])) != stack[-1][2]:
                    stack.append(("*", stack[-1][1], named))
            elif not m[1]:
                count += 1
                stack.append((tag, count, _named(tag, m[3], stack[-1][2])))
            elif any(open_tag == tag for open_tag, _, _ in stack):
                while stack.pop()[0] != tag:
                    pass
    add_text(page[at:])
    close()
    return found


def features(block: Block) -> list[float]:
    """The form of a block's text: constant, length, words, share in links, sentence ends."""
    size = len(block.text)
    return [1.0, np.log1p(size) / 5, np.log1p(block.text.count(" ")) / 4, block.linked / size,
            float(block.text[-1] in ".!?\"'"), min(1.0, 40 * sum(map(block.text.count, ",.;:")) / size)]


def fit_form(pages: DataFrame, max_pages: int = 2_000, steps: int = 300) -> list[float]:
    """Weights of the logistic regression on a block's form.

    It learns from the blocks of at most ``max_pages`` pages, those with the
    least hash of ``page_id``, whose elements' names say what they are.
    Without such blocks of both kinds all weights are zero.
    """
    known = pages.where("html IS NOT NULL")
    picked = known.select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(max_pages)
    # Ids are picked first, so whole pages only move when they are in the sample; a repeated id gives one page.
    sample = known.join(F.broadcast(picked), "page_id").groupBy("page_id").agg(F.min("html").alias("html"))
    examples = F.arrow_udf(_examples, "array<array<double>>")
    told = sample.select(F.explode(examples("html")).alias("x")).groupBy("x").agg(
        F.count(F.lit(1)).alias("n")).toPandas()
    if not len(told):
        return [0.0] * 6
    x, n = np.stack(told["x"].to_numpy()), told["n"].to_numpy(np.float64)
    y, x = x[:, 0], x[:, 1:]
    if not 0 < y.mean() < 1:
        return [0.0] * 6
    n = n * np.where(y == 1, 0.5 / n[y == 1].sum(), 0.5 / n[y == 0].sum())
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-x @ weights))
        bend = (x * (n * chance * (1 - chance))[:, None]).T @ x + 1e-2 * np.eye(len(weights))
        change = np.linalg.solve(bend, x.T @ (n * (y - chance)) - 1e-2 * weights)
        weights += change
        if np.abs(change).max() < 1e-8:
            break
    return weights.tolist()


def _examples(pages: pa.Array) -> pa.Array:
    """For each block with a telling name: whether it is content, then its features, rounded."""
    return pa.array([[[float(b.named > 0), *(round(v, 2) for v in features(b))] for b in blocks(p.as_py() or "") if b.named]
                     for p in pages], pa.list_(pa.list_(pa.float64())))


def cut(gains: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes fall to the source's side of a minimum cut.

    ``gains[i]`` ties node ``i`` to the source when positive, else to the
    sink; ``edges`` tie pairs of nodes.  Flow is pushed along shortest
    augmenting paths, which all start from the source at once.
    """
    left = list(gains)
    near: list[dict[int, float]] = [{} for _ in gains]
    for a, b, cost in edges:
        near[a][b] = near[a].get(b, 0.0) + cost
        near[b][a] = near[b].get(a, 0.0) + cost
        if left[a] * left[b] < 0:  # the shortest paths of all: from source over one edge to sink
            up, down = (a, b) if left[a] > 0 else (b, a)
            flow = min(left[up], -left[down], near[up][down])
            left[up] -= flow
            left[down] += flow
            near[up][down] -= flow
            near[down][up] += flow
    while True:
        came = {i: i for i, gain in enumerate(left) if gain > 1e-9}
        queue, target = deque(came), None
        while queue and target is None:
            a = queue.popleft()
            for b, room in near[a].items():
                if room > 1e-9 and b not in came:
                    came[b] = a
                    if left[b] < -1e-9:
                        target = b
                        break
                    queue.append(b)
        if target is None:
            return [i in came for i in range(len(left))]
        path = [target]
        while came[path[-1]] != path[-1]:
            path.append(came[path[-1]])
        steps = list(zip(path[1:], path))
        flow = min(left[path[-1]], -left[target], *(near[a][b] for a, b in steps))
        left[path[-1]] -= flow
        left[target] += flow
        for a, b in steps:
            near[a][b] -= flow
            near[b][a] += flow


def main_text(page: str, weights: list[float]) -> str:
    """The content blocks of one page, a line each."""
    found = blocks(page)
    gains = [NAMED[b.named] + float(np.clip(np.dot(weights, features(b)), -3, 3)) for b in found]
    edges, latest = [], {}
    for i, block in enumerate(found):
        if i:
            edges.append((i - 1, i, ADJACENT))
        if block.element in latest:
            edges.append((latest[block.element], i, SAME_ELEMENT))
        latest[block.element] = i
    return "\n".join(b.text for b, content in zip(found, cut(gains, edges)) if content)


def extract(page: Column | str, weights: list[float]) -> Column:
    """The main text of a column of pages; empty for NULL, empty and contentless pages."""

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py() or "", weights) for p in pages], pa.string())

    return texts(page)


def extract_pages(pages: DataFrame, max_pages: int = 2_000) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``, with a classifier learned from them."""
    weights = fit_form(pages, max_pages)
    return pages.select("page_id", "url", extract("html", weights).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("bigint"))
