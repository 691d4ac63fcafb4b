"""Test script removal on handwritten pages and against a reference tokenizer. Malformed markup is synthetic."""

from collections import defaultdict
from random import Random

import pytest

from tests.html_by_hand import find_scripts, remove_marked_scripts
from tests.support import to_multiset, rows_of, query_duckdb
from trafficlens.functions.columns import create_local_df
from trafficlens.operators.screening import strip_scripts
from trafficlens.plans import screening
from trafficlens.plans.screening_sql import REQUEST_VERDICTS

REMOVED_SNIPPETS = [
    '<script src="https://cdn.abtest.example/js/1.js"></script>',
    "<SCRIPT async SRC='/lib/abtest.js'></SCRIPT>",
    "<script>window.ABTest=[];</script>",
    '<script src="">abtest()</script>',
    "<script src>abtest()</script>",
    "<script src=/abtest.js></script>",
    '<script\n defer\n src = "/abtest/1.js"\n></script >',
    '<script data-when="w>1" src="/abtest.js"></script data-x=">">',
    '<script/src="/abtest.js"/></script>',
    '<script>show("</p></scripts>", abtest)</script>',
    '<script><!-- document.write("<script>abtest()</script>") --></script>',
]

PRESERVED_SNIPPETS = [
    '<script src="/ABTest.js"></script>',
    '<script src="/app.js">abtest()</script>',
    '<script data-src="/abtest.js"></script>',
    '<script src="/app.js" src="/abtest.js"></script>',
    '<script title=" src=/abtest.js" src="/menu.js"></script>',
    '<!-- <script src="/abtest.js"></script> -->',
    '<meta content="<script>abtest()</script>">',
    "<textarea><script>abtest()</script></textarea>",
    "<title><script>abtest()</script></title>",
    "<script-note>abtest</script-note>",
]

FRAGMENTS = [
    *(
        "<script",
        "<SCRIPT>",
        "<script>",
        "</script",
        "</script>",
        "</script>",
        "<script src=",
    ),
    *(
        "abtest",
        "abtest",
        "ABtest",
        " src",
        " SRC=",
        "=",
        '"',
        "'",
        " ",
        "\n",
        "/",
        ">",
        ">",
        "<",
        "</",
    ),
    *("<!--", "-->", "--!>", "-", "<!", "<?", "<p", "<a b=", "x", "é"),
    *("<textarea>", "</textarea", "<title", "</title>", "<style>", "</STYLE>"),
]


def run_strip_scripts(spark, pages, marker="abtest"):
    rows = [(True, "text/html", page) for page in pages]
    pages_df = create_local_df(
        spark, rows, "is_bot boolean, content_type string, html string"
    )
    return rows_of(strip_scripts(pages_df, marker).select("scripts_removed", "html"))


def test_removes_only_marked_scripts(spark):
    assert run_strip_scripts(
        spark, [f"<p>a{script}b</p>" for script in REMOVED_SNIPPETS]
    ) == [(1, "<p>ab</p>")] * len(REMOVED_SNIPPETS)
    assert run_strip_scripts(spark, PRESERVED_SNIPPETS) == [
        (0, page) for page in PRESERVED_SNIPPETS
    ]


def test_handles_truncated_and_empty_pages(spark):
    pages = [
        "a<script>abtest(",
        "a<script>abtest</script",
        'a<script src="/abtest.js',
        "",
        None,
    ]
    assert run_strip_scripts(spark, pages) == [
        (1, "a"),
        (1, "a"),
        (0, pages[2]),
        (0, ""),
        (0, None),
    ]


def test_marker_is_configurable_and_matched_literally(spark):
    page = '<script src="/a.b.js"></script><script src="/axb.js"></script>'
    assert run_strip_scripts(spark, [page], "a.b") == [
        (1, '<script src="/axb.js"></script>')
    ]
    with pytest.raises(ValueError, match="marker"):
        run_strip_scripts(spark, [page], "")


def test_matches_reference_tokenizer_on_random_markup(spark):
    rng = Random(3)
    pages = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(20_000)
    ]
    expected = [remove_marked_scripts(page, "abtest") for page in pages]
    assert sum(removed > 0 for removed, _ in expected) > 2_000
    for page, actual_row, expected_row in zip(
        pages, run_strip_scripts(spark, pages), expected
    ):
        assert actual_row == expected_row, page


@pytest.mark.parametrize(
    "bulk",
    [
        "<b c='d'>e</b>",
        "<",
        "<!-- - -->",
        "<script>" + "a<b;<!--" * 50 + "--></script>",
    ],
    ids=["tags", "brackets", "comments", "code"],
)
def test_removes_script_at_end_of_large_page(spark, bulk):
    body = bulk * (2_000_000 // len(bulk))
    assert run_strip_scripts(spark, [f"{body} {REMOVED_SNIPPETS[0]}"]) == [
        (1, f"{body} ")
    ]


def build_expected_pages(data_dir, verdict_column, join="LEFT JOIN"):
    query = f"""
        SELECT response_id, {verdict_column} IS TRUE, content_type LIKE '%text/html%', html
        FROM edge_responses {join} ({REQUEST_VERDICTS}) USING (request_id)"""
    for response_id, is_bot, is_html, page in query_duckdb(data_dir, query):
        screened = (
            remove_marked_scripts(page, "abtest")
            if is_bot and is_html and page
            else (0, page)
        )
        yield response_id, is_bot, *screened


def test_header_only_screening_matches_reference(spark, data_dir):
    expected = build_expected_pages(data_dir, "header_bot")
    assert to_multiset(
        screening.screen_pages_headers_only(spark, data_dir)
    ) == to_multiset(expected)


def test_scored_screening_returns_and_writes_expected_pages(spark, data_dir, tmp_path):
    output = str(tmp_path / "pages")
    expected = list(build_expected_pages(data_dir, "is_bot"))
    result_df = screening.screen_pages_scored(spark, data_dir, output=output)
    assert to_multiset(result_df) == to_multiset(
        (response_id, is_bot, page) for response_id, is_bot, _, page in expected
    )
    assert to_multiset(spark.read.parquet(output)) == to_multiset(expected)


def test_script_source_inventory_matches_reference(spark, data_dir):
    query = "SELECT response_id, html FROM edge_responses WHERE content_type LIKE '%text/html%'"
    uses_by_src = defaultdict(list)
    for response_id, page in query_duckdb(data_dir, query):
        for script in find_scripts(page or ""):
            uses_by_src[script.src].append((response_id, script.is_marked("abtest")))
    expected = (
        (src, len(uses), len(dict(uses)), sum(marked for _, marked in uses))
        for src, uses in uses_by_src.items()
    )
    assert to_multiset(
        screening.script_source_inventory(spark, data_dir)
    ) == to_multiset(expected)
