"""Tests for min-cut labelling against brute force, and for main text extraction on synthetic pages."""

import html
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    get_physical_plan,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset
from trafficlens.functions.columns import create_local_df
from trafficlens.llm import block_classifier, main_text
from trafficlens.llm.block_classifier import BlockClassifier
from trafficlens.llm.html_blocks import split_blocks
from trafficlens.llm.min_cut import find_source_side
from trafficlens.llm.queries import page_main_texts

FIRST_PARAGRAPH = "The river rose by a metre overnight, and the lower meadows were under water by the morning."
SECOND_PARAGRAPH = "Farmers had moved their herds on the evening before, so that no animal came to any harm at all."
UNRELATED_PARAGRAPH = "This sentence is as long and as well formed as any in the article, but it is not part of it."
ARTICLE_HTML = (
    f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>Yes</p><p>{SECOND_PARAGRAPH}</p>"
)
ARTICLE_TEXT = f"Flood\n{FIRST_PARAGRAPH}\nYes\n{SECOND_PARAGRAPH}"
MENU_HTML = "<ul><li><a href=/a>Home</a><li><a href=/b>World news</a><li><a href=/c>About us</a></ul>"

LAYOUTS = {
    "semantic": f"""<title>Site</title><header><h1>Site</h1><nav>{MENU_HTML}</nav></header><div>{UNRELATED_PARAGRAPH}</div>
        <main><article>{ARTICLE_HTML}</article></main><aside><p>{UNRELATED_PARAGRAPH}</aside><footer>{UNRELATED_PARAGRAPH}</footer>""",
    "furniture inside the article": f"""<article><header><h1>Flood</h1><p>By a reporter</header><p>{FIRST_PARAGRAPH}
        <div class="ad-slot">{UNRELATED_PARAGRAPH}</div><p>Yes<script>var p = "</p>";</script><p hidden>{UNRELATED_PARAGRAPH}<p>{SECOND_PARAGRAPH}
        <form><p>{UNRELATED_PARAGRAPH}<input><button>Send</button></form><!-- {UNRELATED_PARAGRAPH} --><noscript>{UNRELATED_PARAGRAPH}</noscript>
        <section id="comments"><article><p>{UNRELATED_PARAGRAPH}</p></article></section></article>""",
    "named divisions": f"""<body class="sidebar"><div id="topNav">{MENU_HTML}</div><div class="cookie">{UNRELATED_PARAGRAPH}</div>
        <div class="post has-sidebar tag-social">{ARTICLE_HTML}</div><div class="comment"><p>{UNRELATED_PARAGRAPH}</div>""",
    "bare divisions": f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}<div>Imprint</div></div>",
    "a table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td><a href=/x>Contact</a> | <a href=/y>Jobs</a></table>",
    "a form around all": f"<form><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div></form>",
    "a misleading wrapper": f"<div class='page-with-sidebar'><article>{ARTICLE_HTML}</article><div>{MENU_HTML}</div></div>",
    "a wrapper named like furniture": f"""<div class="sidebar-right"><article>{ARTICLE_HTML}</article>
        <div class="comments"><article><p>{UNRELATED_PARAGRAPH}</article></div></div><div>Imprint</div>""",
    "comments marked as articles": f"<div>{ARTICLE_HTML}</div><div id='comments'><article>{UNRELATED_PARAGRAPH * 30}</article></div>",
    "strays beside the article": f"<main><article>{ARTICLE_HTML}</article><div><p>{UNRELATED_PARAGRAPH}</p></div></main>",
}


def extract_texts(spark, pages, **options):
    pages_df = create_local_df(spark, enumerate(pages), "page_id long, html string")
    return [
        row.text
        for row in main_text.extract_main_text(pages_df, ["page_id"], **options)
        .orderBy("page_id")
        .collect()
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(-9, 9), min_size=1, max_size=8), st.data())
def test_min_cut_returns_smallest_optimal_source_side(gains, data):
    nodes = st.integers(0, len(gains) - 1)
    edges = data.draw(st.lists(st.tuples(nodes, nodes, st.integers(0, 6)), max_size=14))

    def score_labels(labels):
        cut_weight = sum(weight for a, b, weight in edges if labels[a] != labels[b])
        return sum(
            gain for gain, label in zip(gains, labels) if label
        ) - cut_weight, -sum(labels)

    assert tuple(find_source_side(gains, edges)) == max(
        product([False, True], repeat=len(gains)), key=score_labels
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_text(spark, layout):
    assert extract_texts(spark, [LAYOUTS[layout]]) == [ARTICLE_TEXT]


def test_smoothing_keeps_block_rejected_by_classifier(spark):
    blocks = split_blocks(LAYOUTS["bare divisions"])
    log_odds = dict(
        zip((block.text for block in blocks), BlockClassifier().log_odds(blocks))
    )
    assert (
        log_odds["Yes"] < 0
        and "Yes" in extract_texts(spark, [LAYOUTS["bare divisions"]])[0]
    )


def test_classifier_trained_on_semantic_markup_generalizes_to_unlabelled_pages(spark):
    """Use a site where the main content is short lines of verse and the long sentences are ads."""
    verses = [f"<p>line {n} of a poem<p>and one more" for n in range(300)]
    training_rows = [
        (f"<article>{verse}</article><aside><p>{UNRELATED_PARAGRAPH}</aside>",)
        for verse in verses
    ]
    classifier = block_classifier.train(
        create_local_df(spark, [*training_rows, (None,)], "html string")
    )
    unlabelled_pages = [f"<div>{verses[0]}</div><div><p>{UNRELATED_PARAGRAPH}</div>"]
    assert extract_texts(spark, unlabelled_pages) == [UNRELATED_PARAGRAPH]
    assert extract_texts(spark, unlabelled_pages, classifier=classifier) == [
        "line 0 of a poem\nand one more"
    ]
    assert (
        block_classifier.train(create_local_df(spark, [], "html string"))
        == BlockClassifier()
    )


def test_decodes_entities_and_normalizes_whitespace(spark):
    cases = {
        None: "",
        "": "",
        "plain words": "plain words",
        f"<nav>{MENU_HTML}</nav>": "",
        "<article><p> A&amp;B&nbsp;&#233;\n\t<b>bo</b>ld &amp;lt; 1 < 2 </p></article>": "A&B é bold &lt; 1 < 2",
        "<article>one<br>line<br> <br>two<ul><li>three<li>four</ul></article>": "one line\ntwo\nthree\nfour",
        "<ARTICLE><P>cut off &amp": "cut off &",
        "<article><p>cut off<a href='x": "cut off",
        "<article><p>cut off<script>var a": "cut off",
        "</div><![odd]><article></span><p>stray</i> tags": "stray tags",
    }
    assert extract_texts(spark, cases) == list(cases.values())


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ -- & # x ; p li a br script title ' = /".split() + [" "]
        )
    )
)
def test_arbitrary_input_yields_only_trimmed_nonempty_blocks(fragments):
    assert all(
        block.text == block.text.strip() != ""
        for block in split_blocks("".join(fragments))
    )


def test_long_and_deeply_nested_pages_are_not_truncated(spark):
    pages = [
        "<article>" + f"<p><b>{FIRST_PARAGRAPH}" * 30_000,
        "<div><span>" * 30_000 + FIRST_PARAGRAPH,
    ]
    assert extract_texts(spark, pages) == [
        "\n".join([FIRST_PARAGRAPH] * 30_000),
        FIRST_PARAGRAPH,
    ]


@pytest.mark.parametrize("count", [0, 2])
def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark, count):
    pages_df = create_local_df(
        spark, [(None, ARTICLE_HTML)] * count, "page_id long, html string"
    )
    pages_df = with_conflicting_columns(pages_df, ["text", "blocks"])
    result_df = main_text.extract_main_text(
        pages_df, keep=["page_id", "text", "blocks", "a.b"]
    )
    assert to_multiset(result_df) == to_multiset(
        [(None, "extra", "extra", ARTICLE_TEXT)] * count
    )


def test_page_main_texts_job_matches_reference_without_shuffle(spark, site_dir):
    expected = []
    for page_id, url, page in read_table_rows(
        site_dir, "pages", "page_id", "url", "html"
    ):
        article = re.sub(
            "</?b>|<br>", "", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    result_df = page_main_texts(spark, site_dir)
    assert to_multiset(result_df) == to_multiset(
        expected
    ) and "Exchange" not in get_physical_plan(result_df)
