"""Tests for main-text extraction on sample pages and on synthetic layouts not seen in training."""

import html
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from payloom.llm.decision_tree import fit_tree
from payloom.llm.html_blocks import Zone, flatten
from payloom.llm.main_text import (
    FEATURE_COLUMNS,
    load_default_labels,
    fit_block_tree,
    extract_main_text,
    page_texts,
    extract_text_blocks,
)
from tests.llm.support import (
    apply_to_texts,
    collect_by_id,
    create_docs_df,
    generate_words,
    read_rows,
)

_RNG = random.Random(0)
FIRST, SECOND, COMMENT, NOTICE = (
    " ".join(generate_words(_RNG, count)) for count in (70, 50, 30, 12)
)
ARTICLE = (
    f"<h1>A headline</h1><p>{FIRST}<p>Short.<h2 id=comments>More</h2><p>{SECOND}</p>"
)
EXPECTED = f"A headline\n\n{FIRST}\n\nShort.\n\nMore\n\n{SECOND}"
MENU = "<ul><li><a href=/>Home</a><li><a href=/about>About us</a></ul>"

LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1></header><nav>{MENU}</nav><article>{ARTICLE}</article>"
    f"<aside><article><p>{COMMENT}</article></aside><footer>{NOTICE}</footer>",
    "class names": f"<body class=sidebar-left><div id=cookieBanner>{NOTICE}</div><div class='post has-comments'>"
    f"{ARTICLE}<div class=ad-slot>{NOTICE}</div><div class=comments><div class=content>{COMMENT}</div></div></div>",
    "a form around everything": f"<form><div>{MENU}</div><main>{ARTICLE}<form><label>{NOTICE}</form></main></form>",
    "no telling markup": f"<div><div>{NOTICE}</div></div><div>{MENU}</div><div>{ARTICLE}</div>"
    f"<div><div><a href=/u>reader</a></div><div>{COMMENT}</div></div><div>All rights reserved</div>",
    "a table": f"<table><tr><td>{MENU}<td>{ARTICLE}<tr><td>All rights reserved</table>",
    "hidden parts": f"<article>{ARTICLE}<p hidden>{NOTICE}<p style='display: none'>{NOTICE}</p>"
    f"<script>'</p>'</script><style>p {{}}</style><button>Share</button><!-- <p>old --></article>",
}


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(load_default_labels(spark))


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    def expected_row(page):
        parts = re.split(
            "</h1>|<p>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", part)).split())
            for part in parts
        )
        text = "\n\n".join(filter(None, blocks))
        return page["page_id"], page["url"], text, len(text)

    assert collect_by_id(page_texts(spark, sample_dir)) == {
        p["page_id"]: expected_row(p) for p in read_rows(sample_dir, "pages")
    }


def test_extracts_article_from_unseen_layouts(spark, tree):
    actual = dict(
        zip(
            LAYOUTS,
            apply_to_texts(spark, extract_main_text("text", tree), LAYOUTS.values()),
        )
    )
    assert actual == dict.fromkeys(LAYOUTS, EXPECTED)


def test_unambiguous_markup_overrides_other_features(tree):
    features = np.random.default_rng(0).random((3000, len(FEATURE_COLUMNS) + 4))
    features[:, [FEATURE_COLUMNS.index("words"), -4, -2]] *= 100
    features[:, FEATURE_COLUMNS.index("link_density")] *= 0.3
    for zone, expected in (
        (Zone.FURNITURE, False),
        (Zone.BESIDE_CONTENT, False),
        (Zone.ARTICLE, True),
    ):
        features[:, FEATURE_COLUMNS.index("zone")] = zone
        assert set(tree.predict(features)) == {expected}


def test_handles_empty_malformed_and_very_long_pages(spark, tree):
    expected_by_html = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav>": "",
        "no markup &amp; no end": "no markup & no end",
        "<p>un<b>broken</b>&nbsp;\n words<br>go on<br> <br>&lt;p&gt; &#x1F600;": "unbroken words go on\n\n<p> 😀",
        f"<![if odd]></div></p><p>&#{'0' * 5000}65; &#{'9' * 5000};": "A �",
        "<div>" * 20_000 + "deep": "deep",
        "<article>" + "<p>line" * 100_000: "\n\n".join(["line"] * 100_000),
    }
    assert apply_to_texts(
        spark, extract_main_text("text", tree), expected_by_html
    ) == list(expected_by_html.values())


def test_parser_handles_fuzzed_html():
    fragments = "< > </ <! <![ <!-- --> <? ]]> &# &amp ; = ' \" / p a br li td svg script title hidden class href".split()
    for _ in range(3000):
        assert all(
            block.words
            for block in flatten("".join(_RNG.choices([*fragments, " "], k=30)))
        )


def test_computes_block_features():
    first, second = flatten("<div><p>one <a href=x>two</a></p></div><h2>three</h2>")
    assert (first.words, first.link_density, first.parent_share, first.is_heading) == (
        2,
        0.5,
        0.5,
        False,
    )
    assert (second.words, second.link_density, second.is_heading) == (1, 0, True)


def test_tree_learns_adjacent_block_rule_from_custom_labels(spark):
    page = "<p>aa bb<p><a href=x>a link</a><p>cc dd<p>ee ff"
    blocks_df = create_docs_df(spark, [page] * 2).select(
        F.col("doc_id").alias("page"), F.posexplode(extract_text_blocks("text"))
    )
    labelled_df = blocks_df.selectExpr(
        "page",
        "pos AS position",
        "col.*",
        "IF(page = 0, col.text = 'cc dd', NULL) is_main",
    )
    assert apply_to_texts(
        spark, extract_main_text("text", fit_block_tree(labelled_df)), [page + page]
    ) == ["cc dd\n\ncc dd"]
    assert fit_block_tree(labelled_df.limit(0)).verdict


def test_tree_learns_xor():
    features = np.array([[0, 0], [0, 1], [1, 0], [1, 1]], float)
    labels = features[:, 0] != features[:, 1]
    assert (
        fit_tree(features, labels, max_depth=2).predict(features).tolist()
        == labels.tolist()
    )
