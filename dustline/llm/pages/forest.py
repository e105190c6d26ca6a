"""Feature extraction and score-based selection of DOM nodes."""

from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

import numpy as np

from dustline.llm.pages.dom import CUES, BOILERPLATE_CUES, LANDMARK_CUES, parse_pages
from dustline.llm.ragged import run_start_mask


@dataclass(frozen=True)
class Forest:
    """DOM nodes for a batch of pages, stored as arrays. See ``dom.Nodes``."""

    parent: np.ndarray
    depth: np.ndarray
    cues: np.ndarray
    context: np.ndarray
    block: np.ndarray
    link_chars: np.ndarray
    text: list[str]

    @classmethod
    def parse(cls, pages: list[str]) -> "Forest":
        nodes = parse_pages(pages)
        int_columns = (
            nodes.parent,
            nodes.depth,
            nodes.cues,
            nodes.context,
            nodes.block,
            nodes.link_chars,
        )
        return cls(
            *(np.array(column, np.int64) for column in int_columns),
            list(map("".join, nodes.text))
        )

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, starting with the roots."""
        order = np.argsort(self.depth, kind="stable")
        return np.split(order, np.flatnonzero(run_start_mask(self.depth[order]))[1:])

    @cached_property
    def page(self) -> np.ndarray:
        return np.cumsum(self.depth == 0) - 1

    @cached_property
    def root(self) -> np.ndarray:
        return self.levels[0][self.page]

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of nodes in each subtree."""
        sizes = np.ones(len(self.parent), np.int64)
        for level in self.levels[:0:-1]:
            np.add.at(sizes, self.parent[level], sizes[level])
        return sizes

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[np.arange(len(values)) + self.sizes] - prefix_sums[:-1]

    def features(self) -> np.ndarray:
        """Return one row per node with subtree, ancestor, position, sibling and cue features."""
        own_chars = np.array(
            [len(text.strip()) - 2 * text.count("  ") for text in self.text]
        ).clip(min=self.block >= 0)
        chars = self.subtree_sums(own_chars)
        link_chars = self.subtree_sums(np.minimum(self.link_chars, own_chars))
        punctuation = self.subtree_sums(
            np.array([text.count(".") + text.count(",") for text in self.text])
        )
        paragraphs = self._count(CUES["paragraph"])
        titles = self._count(CUES["title"])
        text_ratio = (chars - link_chars) / (chars - link_chars + 1)[self.root]

        content_features = [text_ratio, link_chars / (chars + 1), paragraphs, titles]
        subtree_features = [
            self.block >= 0,
            chars,
            chars / self.sizes,
            punctuation / (chars + 1),
            *content_features,
        ]
        ancestors = (
            self.parent,
            self.parent[self.parent],
            self.parent[self.parent[self.parent]],
        )
        ancestor_features = [
            feature[ancestor] for ancestor in ancestors for feature in content_features
        ]
        other_features = (
            *self._place(own_chars, chars),
            *self._among_siblings(chars, link_chars, text_ratio),
            *self._cue_flags(titles),
        )
        return np.array(
            [*subtree_features, *ancestor_features, *other_features], np.float32
        ).T

    def inherited(self, cues: np.ndarray) -> np.ndarray:
        """Return the bitwise OR of each node's cues and those of its ancestors."""
        cues = cues.copy()
        for level in self.levels[1:]:
            cues[level] |= cues[self.parent[level]]
        return cues

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """Return the node mask that maximizes the total score, given that dropping a node drops its subtree."""
        best_scores = scores.copy()
        for level in self.levels[:0:-1]:
            np.add.at(
                best_scores, self.parent[level], np.maximum(best_scores[level], 0)
            )
        return ~self.inherited(best_scores <= 0)

    def texts(self, mask: np.ndarray) -> list[str]:
        """Return each page's selected text in document order, one block per line, with whitespace collapsed."""
        pages: list[list[str]] = [[] for _ in self.levels[0]]
        for block, nodes in groupby(
            np.flatnonzero(mask & (self.block >= 0)).tolist(),
            self.block.tolist().__getitem__,
        ):
            pages[self.page[block]].append(
                " ".join("".join(self.text[node] for node in nodes).split())
            )
        return ["\n".join(blocks) for blocks in pages]

    def _count(self, cues: int) -> np.ndarray:
        return self.subtree_sums(self.cues & cues > 0)

    def _place(self, own_chars: np.ndarray, chars: np.ndarray) -> list[np.ndarray]:
        def sum_preceding_in_page(values: np.ndarray) -> np.ndarray:
            prefix_sums = np.cumsum(values) - values
            return prefix_sums - prefix_sums[self.root]

        landmarks = self._count(LANDMARK_CUES)
        page_titles = self._count(CUES["title"])[self.root]
        relative_position = sum_preceding_in_page(own_chars) / (chars[self.root] + 1)
        after_title = sum_preceding_in_page(self.cues & CUES["title"] > 0) > 0
        return [
            self.depth,
            landmarks,
            landmarks[self.root],
            page_titles,
            relative_position,
            after_title,
        ]

    def _among_siblings(
        self, chars: np.ndarray, link_chars: np.ndarray, text_ratio: np.ndarray
    ) -> list[np.ndarray]:
        prev_sibling, next_sibling, position, n_siblings = self._siblings()
        max_child_ratio = np.zeros(len(text_ratio))
        np.maximum.at(
            max_child_ratio, self.parent[self.depth > 0], text_ratio[self.depth > 0]
        )
        sibling_link_density = (link_chars[self.parent] - link_chars) / (
            chars[self.parent] - chars + 1
        )
        adjacent_features = [
            np.append(feature, -1)[sibling]
            for sibling in (prev_sibling, next_sibling)
            for feature in (chars, link_chars / (chars + 1))
        ]
        return [
            position,
            n_siblings,
            text_ratio / (max_child_ratio[self.parent] + 1e-9),
            sibling_link_density,
            *adjacent_features,
        ]

    def _cue_flags(self, titles: np.ndarray) -> list[np.ndarray]:
        # Cues on an element that wraps the title, such as <div class="sidebar-left">, do not describe its content.
        non_title_cues = self.inherited(np.where(titles > 0, 0, self.cues))
        masks = (
            *CUES.values(),
            BOILERPLATE_CUES,
            LANDMARK_CUES,
            LANDMARK_CUES | CUES["named_content"],
        )
        return [
            cues & mask > 0
            for cues in (self.cues, self.context, non_title_cues)
            for mask in masks
        ]

    def _siblings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's previous and next sibling (-1 if none), its child index, and its parent's child count."""
        group_keys = np.where(self.depth > 0, self.parent, -1 - self.page)
        order = np.argsort(group_keys, kind="stable")
        is_first_child = run_start_mask(group_keys[order])
        group_ids = np.cumsum(is_first_child) - 1
        sorted_columns = (
            np.where(is_first_child, -1, np.roll(order, 1)),
            np.where(np.roll(is_first_child, -1), -1, np.roll(order, -1)),
            np.arange(len(order)) - np.flatnonzero(is_first_child)[group_ids],
            np.bincount(group_ids)[group_ids],
        )
        inverse_order = np.argsort(order)
        return tuple(column[inverse_order] for column in sorted_columns)
