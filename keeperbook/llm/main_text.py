"""Extract the main text of a web page, removing boilerplate with a minimum graph cut.

A linear classifier scores each text block with its log-odds of being content, which become the
capacities of its terminal edges. Consecutive blocks and blocks with the same parent are connected
by smoothness edges whose weights decay with DOM tree distance. Unlike a per-block threshold, the
cut keeps a short line inside an article and drops a long one inside a menu.
"""

import math
from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keeperbook.llm.html_blocks import Block, Element, parse_page
from keeperbook.llm.min_cut import find_optimal_labels
from keeperbook.llm.page_cues import PROSE_TAGS, has_boilerplate_phrase
from keeperbook.llm.page_layout import Layout
from keeperbook.llm.texts import pack_text_input, map_text_batches, sanitize_text
from keeperbook.session import materialize

# Each feature's contribution to the content log-odds at its maximum value of 1. These are
# hand-tuned; use ``fit_weights`` to learn weights from labeled pages.
WEIGHTS = {
    "bias": -2.0,
    "length": 2.0,
    "links": -5.0,
    "sentence": 0.5,
    "prose_tag": 0.5,
    "headline": 3.0,
    "in_article": 3.0,
    "beside_article": -3.0,
    "inset": -7.0,
    "furniture": -14.0,
    "stock_phrase": -4.0,
}

_UNITS_PER_LOG_ODDS = 1_000


def extract_block_features(block: Block, layout: Layout) -> dict[str, float]:
    """Compute every feature in ``WEIGHTS`` for a block, each in the range [0, 1]."""
    text, element = block.text, block.element
    in_article = element in layout.inside
    is_prose = element.tag in PROSE_TAGS
    # Trust explicit markup: relax the penalties for paragraphs and headings inside an <article>.
    is_article_prose = (
        in_article
        and layout.article.tag == "article"
        and is_prose
        and element.tag != "li"
    )
    return {
        "bias": 1.0,
        "length": min(math.log1p(len(text)) / math.log(400), 1.0),
        "links": block.link_share * (0.5 if is_article_prose else 1.0),
        "sentence": text[-1] in '.!?。！？”"',
        "prose_tag": is_prose,
        "headline": block is layout.headline,
        "in_article": in_article,
        "beside_article": not (in_article or block is layout.headline),
        "inset": element in layout.boxes and block is not layout.headline,
        "furniture": element in layout.furniture,
        "stock_phrase": not is_article_prose and has_boilerplate_phrase(text),
    }


def _tree_distance(left: Element, right: Element, max_distance: int = 12) -> int:
    distance = 0
    while left is not right and distance < max_distance:
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
        distance += 1
    return distance


def _build_smoothness_edges(
    blocks: list[Block], layout: Layout, base_weight: float
) -> list[tuple[int, int, int]]:
    """Build weighted edges between consecutive blocks and between sibling blocks.

    Adjacent siblings get ``base_weight``, and each extra step of tree distance halves it. Edges that
    cross an article or boilerplate boundary are halved three more times, making them cheap to cut.
    """
    elements = [block.element for block in blocks]
    regions = [
        (element in layout.inside, element in layout.furniture) for element in elements
    ]

    def make_edge(src: int, dst: int, decay_steps: int) -> tuple[int, int, int]:
        decay_steps += 3 * (regions[src] != regions[dst])
        return src, dst, round(base_weight / 2**decay_steps)

    edges, last_child_by_parent = [], {}
    for index, element in enumerate(elements):
        if index:
            distance = _tree_distance(elements[index - 1], element)
            edges.append(make_edge(index - 1, index, max(distance - 2, 0)))
        sibling_index = last_child_by_parent.get(element.parent, index)
        if sibling_index < index - 1:
            edges.append(make_edge(sibling_index, index, 1))
        last_child_by_parent[element.parent] = index
    return edges


def content_blocks(
    page: str, weights: Mapping[str, float] = WEIGHTS, smoothness: float = 1.5
) -> list[tuple[str, bool]]:
    """Return (text, is_content) for each visible block in a page, labeled by the minimum cut."""
    parsed = parse_page(page)
    blocks, layout = parsed.blocks, Layout(parsed)
    scores = [
        round(
            _UNITS_PER_LOG_ODDS
            * sum(weights[name] * value for name, value in features.items())
        )
        for features in (extract_block_features(block, layout) for block in blocks)
    ]
    labels = find_optimal_labels(
        scores,
        _build_smoothness_edges(blocks, layout, smoothness * _UNITS_PER_LOG_ODDS),
    )
    return [(block.text, label) for block, label in zip(blocks, labels)]


def _extract(
    pages: pa.Array, weights: Mapping[str, float], smoothness: float
) -> dict[str, list]:
    labeled_pages = [
        content_blocks(page, weights, smoothness) for page in pages.to_pylist()
    ]
    content_texts = [
        [text for text, is_content in blocks if is_content] for blocks in labeled_pages
    ]
    return {
        "text": [" ".join(texts) for texts in content_texts],
        "n_blocks": [len(blocks) for blocks in labeled_pages],
        "n_content_blocks": [len(texts) for texts in content_texts],
    }


def extract_main_text(
    pages: DataFrame, weights: Mapping[str, float] = WEIGHTS, smoothness: float = 1.5
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text``, ``n_chars`` and block counts per input row.

    The text is the content blocks in document order, joined by single spaces. Pages are parsed in
    full regardless of length, nesting depth or malformed markup. Null pages, empty pages and pages
    without an article yield an empty string, and a block whose labels tie is dropped. Duplicate
    rows and rows with null ids each produce an output row. Other columns are ignored, and empty
    input returns an empty DataFrame.
    """
    extracted = map_text_batches(
        pack_text_input(pages, "page_id", "url", column="html"),
        partial(_extract, weights=weights, smoothness=smoothness),
        "text string, n_blocks long, n_content_blocks long",
        column="html",
    )
    n_chars = F.length("found.text").cast("long").alias("n_chars")
    return extracted.select(
        "row.*", "found.text", n_chars, "found.n_blocks", "found.n_content_blocks"
    )


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            page, ground_truth = (
                parse_page(row["html"]),
                f" {' '.join(row['text'].split())} ",
            )
            layout = Layout(page)
            block_features = [
                extract_block_features(block, layout) for block in page.blocks
            ]
            vectors = [
                [float(features[name]) for name in WEIGHTS]
                for features in block_features
            ]
            labels = [float(f" {block.text} " in ground_truth) for block in page.blocks]
            if labels:
                yield pa.record_batch({"features": vectors, "label": labels})


def fit_weights(labeled_pages: DataFrame, max_pages: int = 10_000) -> dict[str, float]:
    """Fit feature weights by logistic regression on pages with ``html`` and ground-truth ``text``.

    Trains on a deterministic sample of at most ``max_pages`` pages. Falls back to ``WEIGHTS`` unless
    the sample contains both content and boilerplate blocks.
    """
    pages = labeled_pages.select(
        *(sanitize_text(column).alias(column) for column in ("html", "text"))
    )
    sample = (
        pages.orderBy(F.xxhash64("html", "text")).limit(max_pages).hint("rebalance")
    )
    examples = materialize(
        sample.mapInArrow(
            _build_training_examples, "features array<double>, label double"
        )
    )
    if examples.select("label").distinct().count() < 2:
        return dict(WEIGHTS)
    estimator = LogisticRegression(
        fitIntercept=False, standardization=False, regParam=1e-4
    )
    model = estimator.fit(
        examples.withColumn("features", array_to_vector(F.col("features")))
    )
    return dict(zip(WEIGHTS, map(float, model.coefficients)))
