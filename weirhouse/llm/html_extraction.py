"""Extract the main text of web pages with a graphical model over their DOM trees.

A text block is labelled as content if it belongs to the article, and an element if any descendant block does.
Parent-child potentials propagate evidence: a long comment is dropped with its enclosing section, and a one-word
paragraph is kept with its article. Labelled pages have the columns ``html`` and ``content`` (the article's text blocks).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    make_valid_utf8,
    octet_length,
    size,
    split,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from weirhouse.llm.html_features import PageForest
from weirhouse.llm.html_layouts import PageGenerator
from weirhouse.llm.tables import take_bounded_sample
from weirhouse.llm.text import text_or_empty
from weirhouse.llm.tree_model import TreeModel
from weirhouse.sources.workspace import store

_BLOCKS_TYPE = pa.list_(pa.string())
_LABELLED_PAGE_TYPE = pa.struct({"html": pa.string(), "content": _BLOCKS_TYPE})
_CHARS_PER_BATCH = 2_000_000


def generate_training_pages(spark: SparkSession, n_pages: int = 600) -> DataFrame:
    """Generate labelled synthetic pages in common layouts, with and without semantic markup."""

    @arrow_udf(from_arrow_type(_LABELLED_PAGE_TYPE))
    def generate_pages(seeds: pa.Array) -> pa.Array:
        return pa.array(
            [PageGenerator(seed).make() for seed in seeds.to_pylist()],
            _LABELLED_PAGE_TYPE,
        )

    return (
        spark.range(n_pages).select(generate_pages("id").alias("page")).select("page.*")
    )


def label_by_markup(
    pages: DataFrame, max_pages: int = 100, html_col: str = "html"
) -> DataFrame:
    """Label up to ``max_pages`` pages that have exactly one ``article`` element, using the markup as ground truth."""

    @arrow_udf(from_arrow_type(_BLOCKS_TYPE))
    def extract_content(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                blocks
                for trees in _parse(html_batch)
                for blocks in trees.blocks(trees.marked_as_content())
            ],
            _BLOCKS_TYPE,
        )

    candidates = pages.select(make_valid_utf8(html_col).alias("html"))
    candidates = candidates.where(size(split("html", "<article[ >]", 3)) == 2)
    return take_bounded_sample(candidates, max_pages, xxhash64("html")).withColumn(
        "content", extract_content("html")
    )


def fit_content_model(
    labelled_pages: DataFrame,
    *,
    max_pages: int = 1000,
    max_page_bytes: int = 100_000,
    steps: int = 120,
) -> TreeModel:
    """Train on up to ``max_pages`` labelled pages of at most ``max_page_bytes``. Raise ValueError if there are none."""
    valid_pages, _ = store(
        labelled_pages.select("html", "content")
        .dropna()
        .where(octet_length("html") <= max_page_bytes)
    )
    sample = take_bounded_sample(valid_pages, max_pages, xxhash64("html")).collect()
    if not sample:
        raise ValueError("There is no labelled page to learn from")
    trees = PageForest(row.html for row in sample)
    content_by_page = [set(row.content) for row in sample]
    is_content = np.array(
        [
            node.text in content_by_page[page]
            for node, page in zip(trees.nodes, trees.page)
        ]
    )
    labels = trees.forest.sum_below(is_content & trees.is_text) > 0
    return TreeModel.fit(
        trees.forest,
        trees.features(),
        trees.is_text.astype(int),
        labels,
        n_kinds=2,
        steps=steps,
    )


def extract_main_text(
    pages: DataFrame, model: TreeModel, threshold: float = 0.5, html_col: str = "html"
) -> DataFrame:
    """Add ``text``: the blocks whose content probability exceeds ``threshold``, joined by single spaces.

    Character references are decoded and whitespace is collapsed. A page that is null, empty or has no article yields
    an empty string; long, deeply nested or malformed pages are parsed in full. No other column is read, so null ids and
    duplicate rows need no special handling. Empty input returns no rows; an existing ``text`` column is overwritten.
    """

    @arrow_udf("string")
    def extract_text(html_batch: pa.Array) -> pa.Array:
        texts = []
        for trees in _parse(html_batch):
            marginals, _ = model.marginals(
                trees.forest, trees.features(), trees.is_text.astype(int)
            )
            texts += map(" ".join, trees.blocks(marginals > threshold))
        return pa.array(texts, pa.string())

    return pages.withColumn(
        "text", extract_text(make_valid_utf8(text_or_empty(html_col)))
    )


def _parse(html_pages: pa.Array) -> Iterator[PageForest]:
    """Parse pages in batches large enough to benefit from vectorisation and small enough to fit in memory."""
    batch, n_chars = [], 0
    for html in html_pages:
        batch.append(html.as_py())
        n_chars += len(batch[-1])
        if n_chars >= _CHARS_PER_BATCH:
            yield PageForest(batch)
            batch, n_chars = [], 0
    if batch:
        yield PageForest(batch)
