"""The main text of web pages, by a tree-structured graphical model.

Each block of a page is a hidden variable, main text or not. Its tag, class
words and amount of text speak for one or the other, and potentials between
parent and child make a block follow what it lies in. Messages passed up the
tree and down again (sum-product) give each block's exact marginal given the
whole page. All tables of the model are smoothed counts over labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climstar.llm.dom import Node, read_blocks
from climstar.llm.labelled_pages import LABELLED_PAGES
from climstar.llm.storage import table


#: Elements that tend to hold one kind of thing; others go with their parent.
SECTIONS = frozenset("""article aside body div footer form header main nav ol page
section table ul""".split())
#: Those that say little about what they hold unless they have a class or id.
GENERAL = frozenset("div header ol section table ul".split())
KINDS = ("section", "bare", "plain", "text")


def kind_of(node: Node) -> str:
    if node.parts is not None:
        return "text"
    if node.tag in GENERAL and not node.words:
        return "bare"
    return "section" if node.tag in SECTIONS else "plain"


def signs(node: Node) -> list[str]:
    """What can be seen of a block, apart from where it lies.

    The items of a list are alike, so the first speaks for all; of the others
    only classes and ids count.
    """
    if node.later_item:
        return [f".{w}" for w in node.words]
    if node.parts is None:
        return [f"<{node.tag}>", *(f".{w}" for w in node.words)]
    text = node.text
    share = node.linked / max(1, len(text))
    return [f"words {min(5, len(text.split()).bit_length())}",
            f"links {round(2 * min(1, share))}"]


@dataclass
class TreeModel:
    """How likely signs are, and potentials between parent and child.

    ``follow`` has potentials for each kind of child.
    """

    evidence: dict[tuple[str, str], tuple[float, float]]
    follow: dict[str, tuple[tuple[float, float], tuple[float, float]]]

    def marginals(self, nodes: list[Node]) -> list[float]:
        """The probability of being main text for each node."""
        own = []
        for node in nodes:
            no = yes = 1.0
            for sign in signs(node):
                if (kind_of(node), sign) in self.evidence:
                    a, b = self.evidence[kind_of(node), sign]
                    no, yes = no * a, yes * b
            own.append((no / (no + yes), yes / (no + yes)))
        own[0] = (1.0, 0.0)  # the page itself is not main text
        links = [self.follow[kind_of(node)] for node in nodes]
        up, sent = list(own), [(1.0, 1.0)] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            (nn, ny), (yn, yy) = links[i]
            no, yes = up[i]
            sent[i] = no * nn + yes * ny, no * yn + yes * yy
            a, b = up[nodes[i].parent]
            a, b = a * sent[i][0], b * sent[i][1]
            up[nodes[i].parent] = a / (a + b), b / (a + b)
        belief = [up[0]]
        for i in range(1, len(nodes)):
            (nn, ny), (yn, yy) = links[i]
            # The parent's belief without what this child told it.
            a, b = belief[nodes[i].parent]
            a, b = a / sent[i][0], b / sent[i][1]
            no, yes = up[i][0] * (a * nn + b * yn), up[i][1] * (a * ny + b * yy)
            belief.append((no / (no + yes), yes / (no + yes)))
        return [yes for _, yes in belief]


def node_labels(nodes: list[Node]) -> list[int]:
    """The ``data-main`` label of each node or of the nearest one above."""
    labels = []
    for node in nodes:
        above = labels[node.parent] if labels else 0
        labels.append(above if node.main is None else int(node.main))
    return labels


def fit(pages: Iterable[str], smoothing: float = 0.2) -> TreeModel:
    """Learn from pages whose elements carry ``data-main`` labels."""
    seen, blocks, steps = Counter(), Counter(), Counter()
    for page in pages:
        nodes = read_blocks(page)
        labels = node_labels(nodes)
        for node, label in zip(nodes, labels):
            kind = kind_of(node)
            blocks[kind, label] += 1
            seen.update((sign, kind, label) for sign in signs(node))
            if node.parent >= 0:
                steps[kind, labels[node.parent], label] += 1
    evidence = {(kind, sign): tuple((seen[sign, kind, y] + smoothing)
                                    / (blocks[kind, y] + 2 * smoothing) for y in (0, 1))
                for sign, kind, _ in seen}
    follow = {kind: tuple(
        tuple((steps[kind, x, y] + smoothing)
              / (steps[kind, x, 0] + steps[kind, x, 1] + 2 * smoothing) for y in (0, 1))
        for x in (0, 1)) for kind in KINDS}
    return TreeModel(evidence, follow)


def fill_words(page: str) -> str:
    """Running text for the ``{n}`` of a labelled layout."""
    return re.sub(r"\{(\d+)\}", lambda m: " ".join(["word"] * int(m[1])) + ".", page)


def main_text(page: str, model: TreeModel) -> str:
    """The page's blocks of main text, parted by empty lines."""
    nodes = read_blocks(page)
    return "\n\n".join(node.text for node, p in zip(nodes, model.marginals(nodes))
                       if node.parts is not None and p > 0.5)


def add_main_text(pages: DataFrame, html_col: str = "html",
                  labelled: Iterable[str] | None = None) -> DataFrame:
    """``pages`` with ``text``, the main text of each page.

    Without ``labelled`` pages the model learns from the layouts that come
    with the library. A null or empty page, or one without main text, has an
    empty text. An input column named ``text`` is replaced.
    """
    model = fit(labelled if labelled is not None else map(fill_words, LABELLED_PAGES))

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py(), model) for p in column], pa.string())

    return pages.withColumn("text", extract(F.coalesce(pages[html_col], F.lit(""))))


def main_text_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = add_main_text(table(spark, source_dir, "pages"))
    return pages.select("page_id", "url", "text",
                        F.char_length("text").cast("long").alias("n_chars"))
