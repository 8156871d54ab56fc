import tracemalloc

from footfall.runtime import create_local_dataframe
from footfall.sources.html import (
    _iter_page_cells,
    extract_latest_table_cells,
    extract_table_cells,
)
from tests.support.compare import rows

# Synthetic pages, some intentionally malformed, paired with their expected tables as rows of cells.
PAGE_CASES = [
    (None, []),
    ("<p>no table <td>here</td></p>", []),
    (
        "<TABLE><TR><TH>a<TD title='x>y'> b&nbsp;&amp;<br>c\n<b>d</b>e <tr><td></table>",
        [[["a", "b & c de"], [""]]],
    ),
    (
        "<script>'<table>'</script><!-- <table> --><table><tr><td>a<script>b</script><!-- c --><![d]>",
        [[["a"]]],
    ),
    (
        "<table><caption>x</caption><tr></tr><tr><td>a</td>stray</tr></table>",
        [[[], ["a"]]],
    ),
    (
        "<table><tr><td>a <table><tr><td>inner</table> b<td>c</table><table></table><table><tr><td>d</table>",
        [[["a b", "c"]], [["inner"]], [], [["d"]]],
    ),
    (
        "<table><thead><tr><td rowspan=9 colspan=2>a<td>b</thead><tbody><tr><td>c<td>d</table>",
        [[["a", "a", "b"], ["a", "a", "c", "d"]]],
    ),
    (
        "<table><tr><td>a<td rowspan=3>b<tr><td colspan=3>c<td>d<tr></table>",
        [[["a", "b"], ["c", "b", "c", "d"], [None, "b"]]],
    ),
    (
        "<table><tr><td colspan=0>a<td colspan=x>b<td colspan=-2>c<td colspan>d<td colspan=1.5>e",
        [[list("abcde")]],
    ),
    ("<table><tr><td/>a<td>b</br>c<br/>d", [[["a", "b c d"]]]),
]


def test_parses_spans_nested_tables_and_malformed_markup(spark):
    pages = create_local_dataframe(
        spark,
        [(page_id, html) for page_id, (html, _) in enumerate(PAGE_CASES)],
        "page_id bigint, html string",
    )
    assert rows(extract_table_cells(pages)) == [
        (page_id, table_no, row_no, col_no, text)
        for page_id, (_, tables) in enumerate(PAGE_CASES)
        for table_no, table in enumerate(tables, start=1)
        for row_no, row in enumerate(table, start=1)
        for col_no, text in enumerate(row, start=1)
        if text is not None
    ]


def test_uses_latest_capture_even_if_empty(spark):
    captures = [
        (1, "a", "<table><tr><td>old"),
        (3, "a", "<table><tr><td>new"),
        (2, "b", "<table><tr><td>b"),
        (4, "b", None),
    ]
    pages = create_local_dataframe(
        spark, captures, "page_id bigint, url string, html string"
    )
    assert rows(extract_latest_table_cells(pages, "a")) == [(3, 1, 1, 1, "new")]
    assert rows(extract_latest_table_cells(pages, "b")) == []


def test_large_page_is_not_truncated(spark):
    pages = create_local_dataframe(
        spark,
        [(1, "<table>" + "<tr><td colspan=3>x" * 15_000)],
        "page_id bigint, html string",
    )
    assert tuple(
        extract_table_cells(pages).selectExpr("count(*)", "max(row_no)").first()
    ) == (45_000, 15_000)


def test_large_span_yields_all_cells_in_bounded_memory():
    tracemalloc.start()
    cell_count = sum(
        1
        for _ in _iter_page_cells("<table><tr><td colspan=200000 rowspan=2>x<tr><td>y")
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert cell_count == 400_001 and peak_bytes < 1_000_000
