"""Extract the main text of web pages with a tree-structured graphical model.

Every block element of a page is a variable: part of the main text or not.  Its
own evidence (tag, names, length, links, set phrases) and the potentials between
parent and child are learned from labelled pages.  Sum-product messages run from
the leaves up and from the root down, and give the exact probability of each
element; the texts of elements above one half are the main text.

Character references are decoded, white space within a block becomes one space,
and blocks are joined in page order by one space.  A null or empty page, and one
without main text, gives an empty text.  Pages are read whole, however long or
broken, and each by itself; repeated rows give repeated results.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from laneflow.llm.labelled_pages import labelled_pages
from laneflow.llm.page_tree import PageTree
from laneflow.llm.words import text_chunks

ROUNDS = 300
#: Features seen on fewer labelled pages are not used.
LEAST_PAGES = 5
PENALTY = 2e-4
SHORT = 160
LANDMARKS = frozenset("main article aside nav header footer form dialog".split())
PROSE = frozenset("p pre li h1 h2 h3 h4 h5 h6".split())
#: Kinds of links between parent and child: plain child, child with a name, landmark.
LINKS = 3

_WORD = re.compile(r"[^\W\d_]{3,}|©")


def _evidence(tree: PageTree) -> Iterator[tuple[int, str]]:
    """Pairs of node and feature.

    An element with much prose, its own and that of its paragraphs, tends to be
    the main text.  Short texts count by their words.
    """
    everything = max(sum(size for size, hidden in zip(tree.letters, tree.hidden) if not hidden), 1)
    prose = list(tree.letters)
    for node, parent in enumerate(tree.parents[1:], 1):
        if tree.tags[node] in PROSE:
            prose[parent] += tree.letters[node] - tree.linked[node]
    for node, (tag, names) in enumerate(zip(tree.tags, tree.names)):
        yield node, f"<{tag}>"
        for name in set(names):
            yield node, f".{name}"
            yield node, f".{name[:4]}-"
        size = tree.letters[node]
        yield node, f"size {min(size, 2000).bit_length()}"
        yield node, f"prose {min(prose[node], 8000).bit_length()}"
        yield node, f"prose share {4 * prose[node] // everything}"
        if size:
            yield node, f"<{tag}> {min(size, 2000).bit_length()}"
            yield node, f"linked {4 * tree.linked[node] // size}"
    for node, text in tree.runs:
        if len(text) <= SHORT:
            for word in set(_WORD.findall(text.lower())):
                yield node, f"'{word}"


class Forest:
    """The trees of many pages in one set of arrays, with nodes grouped by depth."""

    def __init__(self, trees: list[PageTree], features: dict[str, int]):
        self.first = np.concatenate(([0], np.cumsum([len(tree.parents) for tree in trees]))).astype(np.int64)
        parents, depth, kinds, nodes, found = [], [], [], [], []
        for first, tree in zip(self.first.tolist(), trees):
            for node, parent in enumerate(tree.parents):
                parents.append(first + parent if parent >= 0 else -1)
                depth.append(depth[parents[-1]] + 1 if parent >= 0 else 0)
                kinds.append(2 if tree.tags[node] in LANDMARKS else 1 if tree.names[node] else 0)
            for node, name in _evidence(tree):
                if name in features:
                    nodes.append(first + node)
                    found.append(features[name])
        self.parent, self.kind = np.array(parents, np.int64), np.array(kinds, np.int64)
        self.node, self.feature = np.array(nodes, np.int64), np.array(found, np.int64)
        depth = np.array(depth)
        order = np.lexsort((self.parent, depth))
        self.levels = []
        for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)[1:]:
            families = np.flatnonzero(np.diff(self.parent[level], prepend=-1))
            self.levels.append((level, families, self.parent[level[families]]))

    def marginals(self, weights: np.ndarray, potentials: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of every node to be main text, and of every pair of states with its parent.

        ``potentials[kind, parent state, child state]`` are logarithms.
        """
        n = len(self.parent)
        up = np.zeros((n, 2))
        up[:, 1] = np.bincount(self.node, weights[self.feature], n)
        link = potentials[self.kind]
        message = np.zeros((n, 2))
        for level, families, parents in reversed(self.levels):
            message[level] = np.logaddexp(*np.moveaxis(link[level] + up[level, None, :], 2, 0))
            up[parents] += np.add.reduceat(message[level], families)
        belief, pairs = up.copy(), np.zeros((n, 2, 2))
        for level, *_ in self.levels:
            outside = belief[self.parent[level]] - message[level]
            joint = outside[:, :, None] + link[level]
            belief[level] += np.logaddexp(joint[:, 0], joint[:, 1])
            pairs[level] = joint + up[level, None, :]
        inner = self.parent >= 0
        pairs[inner] = np.exp(pairs[inner] - np.logaddexp.reduce(pairs[inner].reshape(-1, 4), axis=1)[:, None, None])
        return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -500, 500))), pairs


class Model:
    """Weights of features and potentials of links, fitted to labelled pages by maximum likelihood."""

    def __init__(self, pages: Iterable[str]):
        trees = [PageTree(page) for page in pages]
        pages_with = Counter(name for tree in trees for name in {name for _, name in _evidence(tree)})
        used = sorted(name for name, n in pages_with.items() if n >= LEAST_PAGES)
        self.features = {name: number for number, name in enumerate(used)}
        forest = Forest(trees, self.features)
        main = np.array([mark == "main" for tree in trees for mark in tree.marks], float)
        inner = np.flatnonzero(forest.parent >= 0)
        states = np.zeros((len(main), 2, 2))
        states[inner, main[forest.parent[inner]].astype(int), main[inner].astype(int)] = 1
        self.weights, self.potentials = np.zeros(len(self.features)), np.zeros((LINKS, 2, 2))
        spread = [np.full_like(self.weights, 1e-8), np.full_like(self.potentials, 1e-8)]
        for _ in range(ROUNDS):
            found, pairs = forest.marginals(self.weights, self.potentials)
            missing = np.bincount(forest.feature, (main - found)[forest.node], len(self.weights)) / len(trees)
            links = np.array([(states - pairs)[forest.kind == kind].sum(0) for kind in range(LINKS)]) / len(trees)
            for i, (values, slope) in enumerate(((self.weights, missing), (self.potentials, links))):
                slope = slope - PENALTY * values
                spread[i] += slope ** 2
                values += 0.2 * slope / np.sqrt(spread[i])

    def main_texts(self, pages: Iterable[str | None]) -> list[str]:
        """The main text of every page."""
        trees = [PageTree(page) for page in pages]
        forest = Forest(trees, self.features)
        found, _ = forest.marginals(self.weights, self.potentials)
        texts = []
        for first, tree in zip(forest.first.tolist(), trees):
            kept = (found[first:first + len(tree.tags)] > 0.5).tolist()
            texts.append(" ".join(text for node, text in tree.runs if kept[node] and not tree.hidden[node]))
        return texts


def main_texts(pages: DataFrame, labelled: Iterable[str] | None = None) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page of ``page_id, url, html``.

    ``labelled`` are pages whose regions are marked (see ``page_tree.MARK``), some
    hundreds at most: the model is fitted to all of them in this process.
    """
    model = Model(labelled_pages() if labelled is None else labelled)
    chosen = pages.select("page_id", "url", "html")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch, "html"):
                texts = model.main_texts(chunk.column("html").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [chunk.column("page_id"), chunk.column("url"), pa.array(texts, pa.string()),
                     pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    id_type = chosen.schema["page_id"].dataType.simpleString()
    return chosen.mapInArrow(extract, f"page_id {id_type}, url string, text string, n_chars long")
