"""Extract article text from web pages by classifying text blocks with a decision tree. Requires no shuffle."""

from collections.abc import Iterable
from functools import cache, partial
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tallyhouse.llm.decision_tree import DecisionTree
from tallyhouse.llm.example_pages import generate_example_pages
from tallyhouse.llm.html_blocks import FEATURES, page_blocks
from tallyhouse.llm.tasks import map_texts, spread, to_valid_text

MAX_DEPTH = 11
MIN_LEAF_BLOCKS = 10

# The tree splits on these markup features before it considers text statistics.
_MARKUP_FLAGS = [
    *map(
        FEATURES.index,
        ("in_furniture", "in_article", "page_has_article", "page_has_container"),
    )
]


def extract_text(pages: DataFrame, classifier: DecisionTree | None = None) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and main ``text``, without menus, ads, comments or other boilerplate.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined by newlines
    in page order. A single ``<br>`` counts as whitespace and two end a block. Malformed HTML is parsed on a
    best-effort basis. A page that is null, empty or has no article yields an empty string. Rows are processed
    independently, so null and duplicate ids and URLs pass through.

    Args:
        classifier: a model from ``train_classifier``. Defaults to one trained on ``generate_example_pages``.
    """
    extract_batch = partial(main_texts, classifier=classifier or default_classifier())
    text = map_texts(pages.sparkSession, to_valid_text("html"), extract_batch, "string")
    return spread(pages.select("page_id", "url", "html")).select(
        "page_id", "url", text.alias("text")
    )


def train_classifier(labelled_pages: DataFrame, max_pages: int = 2000) -> DecisionTree:
    """Train a block classifier on pages with ``html`` and ground-truth ``text``.

    A block is labelled positive if it matches a line of that text. At most ``max_pages`` pages, sampled by hash,
    are collected to the driver to fit the tree.
    """
    pages = labelled_pages.select(
        to_valid_text("html").alias("html"), to_valid_text("text").alias("text")
    )
    return _fit_classifier(
        pages.orderBy(xxhash64("html", "text")).limit(max_pages).collect()
    )


@cache
def default_classifier() -> DecisionTree:
    """Return the default classifier, trained on common news and blog layouts."""
    return _fit_classifier(generate_example_pages())


def main_texts(pages: list[str], classifier: DecisionTree) -> list[str]:
    """Extract the main text of each page, classifying all blocks in a single batch."""
    texts, features = zip(*map(page_blocks, pages), strict=True)
    keep_masks = np.split(
        classifier.predict(np.vstack(features)),
        np.cumsum([len(blocks) for blocks in texts])[:-1],
    )
    return ["\n".join(compress(*page)) for page in zip(texts, keep_masks, strict=True)]


def _fit_classifier(pages: Iterable[tuple[str, str]]) -> DecisionTree:
    features = [np.empty((0, len(FEATURES)))]
    labels = []
    for html, article in pages:
        (texts, block_features), article_lines = page_blocks(html), set(
            article.split("\n")
        )
        features.append(block_features)
        labels += [text in article_lines for text in texts]
    return DecisionTree.fit(
        np.vstack(features),
        np.array(labels, bool),
        MAX_DEPTH,
        MIN_LEAF_BLOCKS,
        _MARKUP_FLAGS,
    )
