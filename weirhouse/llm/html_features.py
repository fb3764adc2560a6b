"""Per-node feature extraction for the HTML content model."""

import re
from collections.abc import Iterable
from functools import cached_property

import numpy as np

from weirhouse.llm.html_tree import BOILERPLATE_HINT, TAG_GROUPS, parse_pages
from weirhouse.llm.tree_model import Forest

_HEADER_HINT = re.compile(r"head(?!l|i)")
_CONTENT_HINT = re.compile(r"article|body|content(?!info)|entry|main|post|story|text")


class PageForest:
    """The DOM nodes of one or more pages as a single forest. ``page`` holds each node's page index."""

    def __init__(self, pages: Iterable[str]) -> None:
        self.nodes = parse_pages(pages)
        depths = self._of_nodes("depth")
        self.forest = Forest(self._of_nodes("parent"), depths)
        self.page = np.cumsum(depths == 0) - 1
        groups = np.array([node.group for node in self.nodes])
        self._is = {group: groups == group for group in TAG_GROUPS}
        self.is_text = self._is["text"]

    def blocks(self, mask: np.ndarray) -> list[list[str]]:
        """Return the text blocks selected by ``mask``, grouped by page."""
        texts = [[] for _ in self.forest.roots]
        for index in np.flatnonzero(mask & self.is_text):
            texts[self.page[index]].append(self.nodes[index].text)
        return texts

    def marked_as_content(self) -> np.ndarray:
        """Return a mask of the nodes marked up as content: those in an ``article``, excluding boilerplate within it."""
        in_article = self.forest.sum_above(self._of_nodes("tag") == "article") > 0
        return in_article & (
            self.forest.sum_above(in_article & self._is_furniture) == 0
        )

    def features(self) -> np.ndarray:
        """Return markup, text and position features for each node. Text blocks and elements use separate columns."""
        sum_below = self.forest.sum_below
        sum_above = self.forest.sum_above
        node_chars = np.array([len(node.text) for node in self.nodes])
        link_chars = self._of_nodes("link_chars")
        subtree_chars = sum_below(node_chars)
        n_blocks = np.maximum(sum_below(self.is_text), 1)
        link_density = sum_below(link_chars) / np.maximum(subtree_chars, 1)
        in_article = sum_above(self._is["article"]) > 0
        is_header = self._is["header"] | self._hints(_HEADER_HINT)
        # Avoid mistaking the site name for a headline: it is a link, is in the page header, or precedes the menu.
        is_near_links = (
            np.maximum(link_density, self._of_next_block(link_density)) > 0.8
        )
        is_headline = self._is["headline"] & (
            in_article | ~is_near_links & (sum_above(is_header) == 0)
        )
        is_core, is_core_like = self._core(node_chars - link_chars, is_headline)
        has_headline = sum_below(is_headline) > 0
        has_core = sum_below(is_core) > 0
        in_core = sum_above(is_core_like) > 0
        is_outside_core = ~has_core & ~in_core
        is_after_core = np.cumsum(is_core) > self.page

        def get_scope_features(is_scope: np.ndarray) -> list[np.ndarray]:
            """Return masks of the nodes inside and outside the innermost ``is_scope`` element containing the core."""
            scope = is_scope & has_core & (sum_below(is_scope & has_core) == 1)
            in_scope = sum_above(scope) > 0
            page_has_scope = sum_below(scope)[self.forest.roots][self.page] > 0
            return [in_scope, page_has_scope & ~in_scope & ~has_core]

        shared_features = [
            np.ones(len(subtree_chars)),
            np.log1p(np.minimum(subtree_chars / n_blocks, 400)) / 3,
            link_density,
            link_density > 0.6,
            sum_below(
                np.array([node.text.endswith((".", "!", "?")) for node in self.nodes])
            )
            / n_blocks,
            sum_below(np.array(["©" in node.text for node in self.nodes])) / n_blocks,
            in_article,
            in_core,
            *get_scope_features(self._is["article"]),
            *get_scope_features(has_headline),
            sum_above(self._is_furniture & ~has_core) > 0,
            is_outside_core & is_after_core,
            is_outside_core & ~is_after_core,
        ]
        element_features = [
            *(self._is[group] for group in TAG_GROUPS),
            self._is_furniture & ~has_core,
            self._is_furniture & has_core,
            self._hints(_CONTENT_HINT),
            is_header & ~in_article,
            has_headline,
            has_core,
            subtree_chars == 0,
            (sum_below(self._of_nodes("controls")) > 0) & ~has_core,
        ]
        columns = [column * self.is_text for column in shared_features]
        columns += [
            column * ~self.is_text for column in shared_features + element_features
        ]
        return np.array(columns, np.float32).T

    def _core(
        self, non_link_chars: np.ndarray, is_headline: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find each page's core (main content container) and its siblings with the same tag and hint.

        The core is the container with the most non-link text of its own, weighted up in an article or near a headline.
        """
        parents = self.forest.parents
        node_ids = np.arange(len(self.nodes))
        rolls_up = (
            self.is_text
            | self._is["paragraph"]
            | self._is["list"]
            | self._is["heading"]
            | self._is["headline"]
        )
        article_depth = self.forest.sum_above(self._is["article"])
        rolls_up |= self._is["header"] & (article_depth > 0)
        container_ids = node_ids.copy()
        for level in self.forest.levels:
            container_ids[level] = np.where(
                rolls_up[level], container_ids[parents[level]], level
            )
        container_chars = np.bincount(container_ids, non_link_chars, len(node_ids))
        has_headline = np.bincount(container_ids, is_headline, len(node_ids)) > 0
        boost = np.minimum(article_depth, 2) + (has_headline | has_headline[parents])
        scores = (
            container_chars
            * 6**boost
            * 0.01 ** np.minimum(self.forest.sum_above(self._is_furniture), 3)
        )
        core_ids = np.lexsort((-scores, self.page))[self.forest.roots][self.page]
        signatures = np.array([hash((node.tag, node.hint)) for node in self.nodes])
        is_continuation = (
            (parents == parents[core_ids])
            & (signatures == signatures[core_ids])
            & ~has_headline[core_ids]
        )
        return core_ids == node_ids, ((core_ids == node_ids) | is_continuation) & (
            container_chars > 0
        )

    def _of_next_block(self, values: np.ndarray) -> np.ndarray:
        """For each element, return the value of the next text block on the same page, or 0 if there is none."""
        block_ids = np.append(np.flatnonzero(self.is_text), 0)
        next_ids = block_ids[
            (
                np.cumsum(self.is_text)
                - self.is_text
                + self.forest.sum_below(self.is_text)
            ).astype(int)
        ]
        return values[next_ids] * (
            self.is_text[next_ids] & (self.page[next_ids] == self.page)
        )

    @cached_property
    def _is_furniture(self) -> np.ndarray:
        return self._is["furniture"] | self._is["form"] | self._hints(BOILERPLATE_HINT)

    def _hints(self, pattern: re.Pattern) -> np.ndarray:
        return np.array(
            [bool(node.hint and pattern.search(node.hint)) for node in self.nodes]
        )

    def _of_nodes(self, name: str) -> np.ndarray:
        return np.array([getattr(node, name) for node in self.nodes])
