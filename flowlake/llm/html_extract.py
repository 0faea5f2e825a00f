"""Extracting the article of a web page with boosted trees over its elements."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from flowlake.llm.frames import add_column
from flowlake.llm.html_tree import PageTree

#: Made-up pages that the trees are trained on.
TRAINING_PAGES = 2000
TREES, DEPTH = 20, 5
#: A word that only the articles of training pages have.
MARK = "\ue000"

#: How sites write the parts of a page: tags with their attributes.
ARTICLES = ["article", "main", 'div class="post-content"', 'div id="content"', 'section class="entry"', 'div class="story-body"',
            'div role="main"', 'div id="main-text"', "div", 'article class="post hentry"', "section"]
#: Names that articles carry too, though they sound like other parts.
MISLEADING = ["related-story", "with-sidebar", "has-comments", "top-story", "post-header-large", "single-author", "sponsored-report",
              "tag-news", "no-ads", "share-enabled"]
PARTS = {
    "menu": ["nav", 'div class="menu"', 'ul id="navigation"', 'div role="navigation"', 'ul class="breadcrumbs"', "div"],
    "header": ["header", 'div id="header"', 'div class="masthead"', 'div class="top-bar"'],
    "footer": ["footer", 'div id="footer"', 'div class="site-footer"', 'div class="copyright"'],
    "aside": ["aside", 'div class="sidebar"', 'div class="related-posts"', 'div id="secondary" class="widget"'],
    "notice": ['div class="cookie-notice"', 'div id="consent-banner"', 'div class="alert"', 'p class="notice"',
               'div role="dialog" class="gdpr-popup"'],
    "ad": ['div class="ad"', 'div class="advert"', 'aside class="sponsored"', 'div id="ad-slot"', 'p class="promo"'],
    "form": ["form", 'div class="newsletter-signup"', 'form class="search"'],
    "comments": ['section class="comments"', 'div id="comments"', 'ol class="comment-list"', 'div class="responses"',
                 'div id="disqus_thread"'],
}
BEFORE, AFTER = ["notice", "header", "menu", "ad", "form", "aside"], ["aside", "ad", "comments", "form", "footer", "notice"]


def made_up_page(rng: random.Random) -> str:
    """A page of random letters in one of many layouts; :data:`MARK` is in each block of its article."""

    def text(least: int, most: int) -> str:
        words = ["".join(rng.choices("aeinorst", k=rng.randint(2, 9))) for _ in range(rng.randint(least, most))]
        return " ".join(w + "," * (rng.random() < 0.08) for w in words).capitalize() + "." * (most > 6)

    def element(opening: str, inside: str) -> str:
        return f"<{opening}>{inside}</{opening.split()[0]}>"

    def part(kind: str) -> str:
        opening = rng.choice(PARTS[kind])
        if kind == "menu":
            items = "".join(f'<li><a href="/">{text(1, 3)}</a></li>' for _ in range(rng.randint(3, 9)))
            return element(opening, items if opening.startswith("ul") else f"<ul>{items}</ul>")
        if kind == "comments":
            tag = "li" if opening.startswith("ol") else rng.choice(["div", "article", 'div class="comment"'])
            return element(opening, "".join(element(tag, f"<p>{text(4, 60)}</p>") for _ in range(rng.randint(1, 6))))
        if kind == "form":
            return element(opening, f"<p>{text(2, 12)}</p><input><label>{text(1, 3)}</label>")
        inside = text(3, 40)
        if rng.random() < 0.5 and not opening.startswith("p"):
            inside = "".join(element(rng.choice(["p", "div", "h3"]), text(2, 25)) for _ in range(rng.randint(1, 4)))
        return element(opening, inside)

    def article() -> str:
        # Some articles are full of links.
        link_share = rng.choice([0, 0, 0, 0.05, 0.2, 0.7])

        def own(tag: str, least: int, most: int) -> str:
            """A block of the article: its words, some of them in links, or all in one."""
            words = text(least, most)
            if link_share and rng.random() < 0.2:
                words = f'<a href="/">{words}</a>'
            elif link_share:
                words = " ".join(f'<a href="/">{w}</a>' if rng.random() < link_share else w for w in words.split(" "))
            return element(tag, MARK + words)

        blocks = [own("h1", 2, 12)] if rng.random() < 0.8 else []
        if blocks and rng.random() < 0.4:
            blocks = [element(rng.choice(["header", 'header class="entry-header"', 'div class="headline"']),
                              blocks[0] + (own("p", 3, 25) if rng.random() < 0.5 else ""))]
        for _ in range(rng.choice([1, 1, 2, 4, 8, 15])):
            blocks.append(own(rng.choice(["p"] * 8 + ["h2", "blockquote", "pre", "div"]), 1, rng.choice([2, 15, 90])))
            if rng.random() < 0.08:
                blocks.append("<ul>" + "".join(own("li", 1, 15) for _ in range(4)) + "</ul>")
            if rng.random() < 0.06:
                blocks.append(element("figure", "<img>" + own("figcaption", 2, 20)))
            if rng.random() < 0.06:
                blocks.append(part(rng.choice(["ad", "form", "notice", "aside"])))
        if rng.random() < 0.1:
            blocks.append(part("comments"))
        opening = rng.choice(ARTICLES)
        if rng.random() < 0.35:
            tag = opening.split()[0]
            # A nameless div would not tell an article from anything else.
            name = rng.choice(["article", "post", "story"] + [""] * (tag in ("article", "main")))
            opening = f'{tag} class="{name} {rng.choice(MISLEADING)}"'
        return element(opening, "".join(blocks))

    parts = [part(k) for k in BEFORE if rng.random() < 0.45]
    parts += [article()] + [part(k) for k in AFTER if rng.random() < 0.45]
    page = "".join(parts)
    for _ in range(rng.choice([0, 0, 1, 2])):
        page = element(rng.choice(["div", 'div class="wrapper"', 'div id="page"', 'div class="container"']), page)
    return f"<html><body>{page}</body></html>"


class Trees:
    """Boosted regression trees as arrays, so that a task scores all elements of a page at once."""

    def __init__(self, roots: list, weights: list[float]):
        rows: list[list[float]] = []

        def add(node, weight: float) -> int:
            """One row a node: feature, threshold, left, right, value; a leaf leads to itself."""
            at = len(rows)
            rows.append([0, 0.0, at, at, weight * node.prediction()])
            if node.getClass().getSimpleName() == "InternalNode":
                rows[at][0], rows[at][1] = node.split().featureIndex(), node.split().threshold()
                rows[at][2], rows[at][3] = add(node.leftChild(), weight), add(node.rightChild(), weight)
            return at

        self.roots = np.array([add(root, weight) for root, weight in zip(roots, weights)])
        table = np.array(rows)
        self.feature, self.threshold, self.value = table[:, 0].astype(int), table[:, 1], table[:, 4]
        self.children = table[:, 2:4].astype(int)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Above zero for elements without article text."""
        at, rows = np.tile(self.roots, (len(features), 1)), np.arange(len(features))[:, None]
        for _ in range(DEPTH):
            at = self.children[at, (features[rows, self.feature[at]] > self.threshold[at]).astype(int)]
        return self.value[at].sum(axis=1)


def train_trees(spark: SparkSession, pages: int = TRAINING_PAGES, seed: int = 1) -> Trees:
    """Trees that tell elements without article text from those with some.

    The given pages have no labels, so ``pages`` made-up ones in many layouts
    serve as examples; the number bounds the training whatever the input.
    """
    rng, rows = random.Random(seed), []
    for _ in range(pages):
        tree = PageTree(made_up_page(rng))
        holds = [False] * len(tree.tags)
        for node, text in tree.blocks:
            while MARK in text and node >= 0:
                holds[node] = True
                node = tree.parents[node]
        rows += [(float(not held), Vectors.dense(values)) for held, values in zip(holds, tree.features().tolist())]
    data = spark.createDataFrame(rows, ["label", "features"]).repartition(1)  # a few thousand rows
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=seed).fit(data)
    return Trees([t._java_obj.rootNode() for t in model.trees], model.treeWeights)


def keep_elements(parents: list[int], scores: np.ndarray) -> list[bool]:
    """The likeliest choice in which nothing is kept below an element that is dropped.

    ``scores`` are log-odds halves for dropping. From the leaves up, an element
    weighs dropping all of its subtree against keeping itself and the best of
    each child; from the root down the better choice holds.
    """
    n = len(parents)
    drop = [float(np.log1p(np.exp(-2 * s))) for s in scores]
    keep = [float(np.log1p(np.exp(2 * s))) for s in scores]
    for i in range(n - 1, 0, -1):
        keep[parents[i]] += min(keep[i], drop[i])
        drop[parents[i]] += drop[i]
    kept = [True] * n  # the page itself
    for i in range(1, n):
        kept[i] = kept[parents[i]] and keep[i] < drop[i]
    return kept


def main_text(page: str | None, trees: Trees) -> str:
    """The article's blocks in page order, one a line; empty if there is none."""
    tree = PageTree(page or "")
    if not tree.blocks:
        return ""
    kept = keep_elements(tree.parents, trees.scores(tree.features()))
    return "\n".join(text for node, text in tree.blocks if kept[node])


def extract_articles(pages: DataFrame, trees: Trees, html: str = "html", output: str = "text") -> DataFrame:
    """``pages`` plus ``output``, the main text of each whole page.

    Character references are decoded and white space within a block becomes
    one space. A null or empty page gives an empty text, and so does one
    without an article. Any text counts as a page, see :class:`PageTree`.
    Pages are independent of each other, so repeated ones give equal texts; an
    empty table gives no rows, and other columns stay.
    """
    def run(batch: pa.RecordBatch) -> pa.Array:
        return pa.array((main_text(page.as_py(), trees) for page in batch.column(html)), pa.string())

    return add_column(pages, output, T.StringType(), run)
