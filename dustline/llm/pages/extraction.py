"""Main-text extraction: boosted trees score each DOM node, and a decoder selects the best-scoring consistent set."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from dustline.llm.frames import hash_sample, with_text_metrics, text_or_empty
from dustline.llm.pages.boosting import fit_boosted_trees
from dustline.llm.pages.dom import CUES, BOILERPLATE_CUES, LABELLED, LANDMARK_CUES
from dustline.llm.pages.forest import Forest
from dustline.llm.pages.layouts import generate_labelled_layouts
from dustline.llm.trees import Tree, predict_ensemble


@dataclass(frozen=True)
class Extractor:
    """Main-text extractor whose tree ensemble predicts the log odds that a node's subtree contains main text."""

    trees: list[Tree]

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        sample_size: int = 128,
        max_page_bytes: int = 2**17,
        n_layouts: int = 1500,
        n_trees: int = 100,
        depth: int = 6,
    ) -> "Extractor":
        """Train on synthetic layouts and up to ``sample_size`` pages of at most ``max_page_bytes`` each.

        Manually labelled pages mark their main text with the ``data-main-text`` attribute. Other pages are weakly
        labelled: non-boilerplate text inside an ``article`` or ``main`` element counts as main text. Each labelled
        page is also added with these cues masked, so that the model learns to use density features too.
        """
        sample_df = hash_sample(pages.select("page_id", "html"), "page_id", sample_size)
        sampled_html = sample_df.filter(
            octet_length("html") <= max_page_bytes
        ).toArrow()["html"]
        layouts = Forest.parse(generate_labelled_layouts(n_layouts))
        examples = [(layouts.features(), _contains_main_text(layouts))]
        if len(sampled_html):
            forest = Forest.parse(_decode_pages(sampled_html))
            labels = _contains_main_text(forest)
            cue_mask = ~(LANDMARK_CUES | BOILERPLATE_CUES | CUES["named_content"])
            for variant in (
                forest,
                replace(
                    forest,
                    cues=forest.cues & cue_mask,
                    context=forest.context & cue_mask,
                ),
            ):
                examples.append(
                    (
                        variant.features()[labels[forest.root]],
                        labels[labels[forest.root]],
                    )
                )
        return cls(
            fit_boosted_trees(*map(np.concatenate, zip(*examples)), n_trees, depth)
        )

    def main_texts(self, pages: list[str]) -> list[str]:
        forest = Forest.parse(pages)
        return forest.texts(
            forest.decode(predict_ensemble(self.trees, forest.features()))
        )

    def extract(self, pages: DataFrame) -> DataFrame:
        """Extract the article in ``html`` to ``text``, removing boilerplate, comments and markup. Does not shuffle.

        Character references are decoded. Within a block, whitespace and ``<br>`` collapse to one space; blocks are
        trimmed and joined with newlines in document order. Dropping an element also drops all its descendants.

        Null or empty HTML and pages without an article yield empty text. Pages are parsed in full regardless of
        length or depth, and unclosed elements end with their parent. Duplicate rows get the same text, and nulls in
        other columns have no effect. Empty input produces empty output. An existing ``text`` column is replaced.
        """
        html = text_or_empty("html")
        return with_text_metrics(
            pages,
            lambda batch: [self.main_texts(_decode_pages(batch))],
            "text string",
            html,
        )


def _contains_main_text(forest: Forest) -> np.ndarray:
    manual_labels = forest.context & LABELLED > 0
    has_title = (
        forest.subtree_sums(
            (forest.cues & CUES["title"] > 0) & (forest.context & LANDMARK_CUES > 0)
        )
        > 0
    )
    in_boilerplate = (
        forest.inherited(np.where(has_title, 0, forest.cues)) & BOILERPLATE_CUES > 0
    )
    weak_labels = (forest.context & LANDMARK_CUES > 0) & ~in_boilerplate
    is_main = np.where(
        forest.subtree_sums(manual_labels)[forest.root] > 0, manual_labels, weak_labels
    )
    return forest.subtree_sums(is_main & (forest.block >= 0)) > 0


def _decode_pages(pages: pa.Array | pa.ChunkedArray) -> list[str]:
    return [
        html.decode("utf-8-sig", errors="replace")
        for html in pages.cast(pa.binary()).to_pylist()
    ]
