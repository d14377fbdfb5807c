"""Main text extraction: flatten each web page into blocks and remove boilerplate with a decision tree.

The features include the word count and link density of a block and its two neighbours (Kohlschütter, Fankhauser and
Nejdl, "Boilerplate Detection Using Shallow Text Features", 2010). These alone can't distinguish user comments from
article paragraphs, so the tree also uses the other block features from ``html_blocks``.
"""

from functools import partial
from importlib.resources import files
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.csv
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.llm.batches import map_text_chunks
from payloom.llm.corpus import read_table
from payloom.llm.decision_tree import Tree, fit_tree
from payloom.llm.html_blocks import Block, flatten

FEATURE_COLUMNS = Block._fields[1:]


def extract_text_blocks(html: Column | str) -> Column:
    """Return an array of a page's text blocks and their features, ready to be labelled for ``fit_block_tree``."""
    block_schema = "text: string, zone: int, words: long, link_density: double, parent_share: double, is_heading: boolean"

    def parse_chunk(pages: pa.Array) -> dict:
        return {"blocks": [flatten(page) for page in pages.to_pylist()]}

    return map_text_chunks(html, parse_chunk, f"blocks array<struct<{block_schema}>>")[
        "blocks"
    ]


def load_default_labels(spark: SparkSession) -> DataFrame:
    """Load a small set of hand-labelled blocks covering typical layouts with and without semantic markup."""
    with files("payloom.llm").joinpath("labelled_blocks.csv").open("rb") as csv_file:
        return spark.createDataFrame(pyarrow.csv.read_csv(csv_file))


def fit_block_tree(
    labelled_df: DataFrame, *, max_depth: int = 8, max_rows: int = 100_000
) -> Tree:
    """Fit a decision tree on blocks with ``page``, ``position``, ``FEATURE_COLUMNS`` and the label ``is_main``.

    Inputs with more than ``max_rows`` blocks are sampled page by page in hash order. Rows containing nulls and
    duplicate rows are dropped. With no training data, the tree keeps every block.
    """
    training_df = (
        labelled_df.select("page", "position", *FEATURE_COLUMNS, "is_main")
        .dropna()
        .distinct()
    )
    table = (
        training_df.orderBy(F.xxhash64("page"), "page", "position")
        .limit(max_rows)
        .toArrow()
    )
    block_features = np.column_stack(
        [table[name].to_numpy() for name in FEATURE_COLUMNS]
    ).astype(float)
    features = _add_neighbour_features(block_features, table["page"].to_numpy())
    return fit_tree(features, table["is_main"].to_numpy().astype(bool), max_depth)


def extract_main_text(html: Column | str, tree: Tree) -> Column:
    """Concatenate the blocks that ``tree`` classifies as main text, in page order and separated by blank lines.

    Returns an empty string, never null, if the page is null, is empty or has no main text.
    """
    return map_text_chunks(html, partial(_extract_chunk, tree=tree), "text string")[
        "text"
    ]


def _extract_chunk(pages: pa.Array, tree: Tree) -> dict:
    page_blocks = [flatten(page) for page in pages.to_pylist()]
    block_counts = [len(blocks) for blocks in page_blocks]
    features = np.array(
        [block[1:] for blocks in page_blocks for block in blocks], float
    ).reshape(-1, len(FEATURE_COLUMNS))
    is_main = tree.predict(
        _add_neighbour_features(
            features, np.repeat(np.arange(len(pages)), block_counts)
        )
    )
    main_blocks = map(compress, page_blocks, np.split(is_main, np.cumsum(block_counts)))
    return {
        "text": ["\n\n".join(block.text for block in blocks) for blocks in main_blocks]
    }


def _add_neighbour_features(features: np.ndarray, pages: np.ndarray) -> np.ndarray:
    """Append the word count and link density of the previous and next blocks, zero-padded at page boundaries."""
    shallow_features = features[
        :, [FEATURE_COLUMNS.index("words"), FEATURE_COLUMNS.index("link_density")]
    ]
    same_page = (pages[1:] == pages[:-1])[:, None]
    prev_features = np.zeros_like(shallow_features)
    next_features = np.zeros_like(shallow_features)
    prev_features[1:], next_features[:-1] = (
        shallow_features[:-1] * same_page,
        shallow_features[1:] * same_page,
    )
    return np.hstack([features, prev_features, next_features])


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, removing menus, adverts, comments and other boilerplate."""
    text = extract_main_text("html", fit_block_tree(load_default_labels(spark)))
    extracted_df = read_table(spark, data_dir, "pages").select(
        "page_id", "url", text.alias("text")
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))
