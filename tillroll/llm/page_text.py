"""Main text of web pages by a graphical model over the page's tree.

Each block element is a node that either belongs to the article or does not.
Its tag, class names, length and share of links speak for one or the other, and
potentials between parent and child let neighbours agree.  Messages passed up
and down the tree (sum-product) give the exact probability of each node.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.hashing import small_batches

BLOCKS = set(
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
SILENT = set("head iframe noscript object script select style svg template textarea title".split())
CLOSED_BY_BLOCK = set("p h1 h2 h3 h4 h5 h6".split())
CLOSED_BY_SAME = set("dd dt li td th tr".split())


@dataclass
class Block:
    """A block element: its place in the tree and the text directly inside it."""

    tag: str
    parent: int
    names: list[str] = field(default_factory=list)
    parts: list[tuple[int, str]] = field(default_factory=list)
    link_chars: int = 0
    wanted: bool | None = None


class PageTree(HTMLParser):
    """Reads a page into blocks, parents first; text parts remember their place in the page."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks, self.open = [Block("page", -1)], [0]
        self.silent, self.links, self.order = [], 0, 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in SILENT:
            self.silent.append(tag)
        elif tag == "body" or (tag in BLOCKS and self.silent == ["head"]):
            # Pages may leave out </head> and <body>: the first block ends the head.
            self.silent.clear()
        if tag == "a":
            self.links += 1
        elif tag == "br":
            self.handle_data(" ")
        elif tag in BLOCKS and not self.silent:
            current = self.blocks[self.open[-1]].tag
            if current in CLOSED_BY_BLOCK or (current == tag and tag in CLOSED_BY_SAME):
                self.open.pop()
            given = dict(attributes)
            names = re.findall("[a-z]+", f"{given.get('class') or ''} {given.get('id') or ''} {given.get('role') or ''}".lower())
            wanted = {"1": True, "0": False}.get(given.get("data-wanted") or "")
            self.order += 1
            self.blocks.append(Block(tag, self.open[-1], names, wanted=wanted))
            self.open.append(len(self.blocks) - 1)

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)
        if tag in SILENT:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in self.silent:
            del self.silent[self.silent.index(tag) :]
        elif tag == "a":
            self.links = max(0, self.links - 1)
        elif tag in BLOCKS:
            for depth in range(len(self.open) - 1, 0, -1):
                if self.blocks[self.open[depth]].tag == tag:
                    self.order += 1
                    del self.open[depth:]
                    break

    def handle_data(self, data: str) -> None:
        if not self.silent:
            block = self.blocks[self.open[-1]]
            block.parts.append((self.order, data))
            if self.links:
                block.link_chars += len(data.strip())


def features(block: Block) -> list[str]:
    """What the model sees of a block."""
    size = sum(len(text.strip()) for _, text in block.parts)
    links = 0 if not size else 1 + min(2, 3 * block.link_chars // (size + 1))
    return ["any", f"tag {block.tag}", f"size {min(4, size.bit_length() // 2)}", f"links {links}", *(f"name {n}" for n in set(block.names))]


def marginals(parents: list[int], evidence: list[float], agree: list[list[float]]) -> tuple[list[float], list[list[float]]]:
    """Probability that each node is wanted, and the expected parent-child pairs.

    ``parents`` come before their children; ``evidence`` is the log-odds of each
    node by itself; ``agree[p][c]`` is the potential of a parent and child state.
    """
    (e00, e01), (e10, e11) = agree
    belief = [[1 / (1 + math.exp(x)), 1 / (1 + math.exp(-x))] for x in evidence]
    sent = [(1.0, 1.0)] * len(parents)
    for i in range(len(parents) - 1, 0, -1):
        off, on = belief[i]
        up0, up1 = off * e00 + on * e01, off * e10 + on * e11
        sent[i] = up0, up1 = up0 / (up0 + up1), up1 / (up0 + up1)
        above = belief[parents[i]]
        above[0], above[1] = above[0] * up0, above[1] * up1
        total = above[0] + above[1]
        above[0], above[1] = above[0] / total, above[1] / total
    pairs = [[0.0, 0.0], [0.0, 0.0]]
    for i in range(1, len(parents)):
        above, own = belief[parents[i]], belief[i]
        rest0, rest1 = above[0] / sent[i][0], above[1] / sent[i][1]
        joint = (rest0 * e00 * own[0], rest0 * e01 * own[1], rest1 * e10 * own[0], rest1 * e11 * own[1])
        total = sum(joint)
        for k, value in enumerate(joint):
            pairs[k // 2][k % 2] += value / total
        belief[i] = [(joint[0] + joint[2]) / total, (joint[1] + joint[3]) / total]
    return [on for _, on in belief], pairs


def labelled_pages(count: int = 240, seed: int = 5) -> Iterator[str]:
    """Invented training pages; ``data-wanted`` marks where the article starts and stops.

    They combine the usual ways to mark up an article with the usual parts
    around and inside it, in random order and with random filler words.
    """
    rng = random.Random(seed)
    article = ["article", "main", 'div id="story"']
    article += [f'div class="{name}"' for name in ("content", "post", "entry text", "article body")]
    around = ["nav", "header", "footer", "aside", "form", 'section id="comments"', 'ul class="menu"', 'div id="footer"']
    names = "menu,nav,header,sidebar,ad,ads banner,advert,promo sponsored,cookie notice,notice,consent popup,related"
    names += ",share social,newsletter subscribe,breadcrumb,comments,login,copyright"
    around += [f'div class="{name}"' for name in names.split(",")]

    def words(low: int, high: int) -> str:
        return " ".join("".join(rng.choices("aeinorst", k=rng.randint(2, 8))) for _ in range(rng.randint(low, high))) + "."

    def part(opening: str) -> str:
        link = f"<ul>{''.join(f'<li><a href=x>{words(1, 3)}</a></li>' for _ in range(rng.randint(1, 7)))}</ul>"
        inner = rng.choice([words(2, 30), link, f"<p>{words(3, 60)}</p>", f'<div class="comment"><p>{words(5, 60)}</p></div>', f"<h3>{words(1, 4)}</h3>{link}"])
        return f"<{opening} data-wanted=0>{inner}</{opening.split()[0]}>"

    for _ in range(count):
        blocks = [f"<h1>{words(2, 12)}</h1>"] if rng.random() < 0.8 else []
        for _ in range(rng.randint(1, 9)):
            kind = rng.choice(["p", "p", "p", "p", "h2", "ul", "blockquote", "pre"])
            items = "".join(f"<li>{words(1, 15)}</li>" for _ in range(3))
            blocks.append(f"<ul>{items}</ul>" if kind == "ul" else f"<{kind}>{words(1, 90 if kind == 'p' else 15)}</{kind}>")
        if rng.random() < 0.4:
            blocks.insert(rng.randint(0, len(blocks)), part(rng.choice(around[3:])))
        opening = rng.choice(article)
        text = "".join(blocks)
        if rng.random() < 0.85:
            text = f"<{opening} data-wanted=1>{text}</{opening.split()[0]}>"
        before, after = ("".join(part(rng.choice(around)) for _ in range(rng.randint(0, 4))) for _ in range(2))
        yield f"<html><body data-wanted=1>{before}{text}{after}</body></html>"


@lru_cache(maxsize=1)
def train_model(passes: int = 12, rate: float = 0.3) -> tuple[dict[str, float], list[list[float]]]:
    """Weights of the features and the parent-child potentials, by gradient ascent on the labelled pages."""
    pages = []
    for html in labelled_pages():
        blocks = PageTree(html).blocks
        labels: list[int] = []
        for block in blocks:
            inherited = labels[block.parent] if block.parent >= 0 else 1
            labels.append(inherited if block.wanted is None else int(block.wanted))
        pages.append(([b.parent for b in blocks], [features(b) for b in blocks], labels))
    weights: Counter = Counter()
    pair = [[0.0, 0.0], [0.0, 0.0]]
    for turn in range(passes):
        step = rate / (1 + turn / 4)
        for parents, seen, labels in pages:
            evidence = [sum(weights[name] for name in names) for names in seen]
            chances, expected = marginals(parents, evidence, [[math.exp(x) for x in row] for row in pair])
            for names, label, chance in zip(seen, labels, chances):
                for name in names:
                    weights[name] += step * (label - chance)
            for i in range(1, len(parents)):
                expected[labels[parents[i]]][labels[i]] -= 1
            for p, c in ((0, 0), (0, 1), (1, 0), (1, 1)):
                pair[p][c] = max(-4.0, min(4.0, pair[p][c] - step * expected[p][c] / len(parents)))
    return dict(weights), [[math.exp(x) for x in row] for row in pair]


def main_text(html: str, model: tuple[dict[str, float], list[list[float]]]) -> str:
    """The article's blocks in page order, one a line, white space inside them made single spaces."""
    weights, agree = model
    blocks = PageTree(html).blocks
    evidence = [max(-30.0, min(30.0, sum(weights.get(name, 0.0) for name in features(b)))) for b in blocks]
    chances, _ = marginals([b.parent for b in blocks], evidence, agree)
    # Text before and after a child element makes two lines of its parent.
    lines: dict[tuple[int, int], list[str]] = {}
    for i, block in enumerate(blocks):
        if chances[i] >= 0.5:
            for order, text in block.parts:
                lines.setdefault((order, i), []).append(text)
    joined = (" ".join("".join(lines[key]).split()) for key in sorted(lines))
    return "\n".join(filter(None, joined))


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``text``, the main text of each page; other columns stay.

    Null and empty pages, and pages without an article, give an empty text.  A
    page that breaks off keeps what it has.  An input column named ``text`` is
    replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(train_model())
    kept = [name for name in pages.columns if name not in ("html", "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = pa.array((main_text(html.as_py() or "", shared.value) for html in batch.column("html")), pa.string())
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), texts], names=[*kept, "text"])

    return pages.select(*kept, "html").mapInArrow(run, pages.select(*kept, F.lit("").alias("text")).schema)
