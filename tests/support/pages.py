"""Regex-based reference parser for HTML tables, which processes nested tables innermost first."""

import html
import itertools
import re

_TAG_REST = r"""(?:"[^"]*"|'[^']*'|[^>])*>"""


def parse_table_cells(page):
    """Yield (table, row, column, text) for each cell. Every table on the page must have a closing tag."""
    page = re.sub(r"(?is)<!--.*?-->|<script\b.*?</script>", "", page)
    table_starts = [match.start() for match in re.finditer(r"(?i)<table\b", page)]
    for table_no, start in reversed(list(enumerate(table_starts, start=1))):
        end = re.compile(r"(?i)</table>").search(page, start).end()
        yield from (
            (table_no, *position, text)
            for position, text in _grid(page[start:end]).items()
        )
        page = page[:start] + page[end:]


def _grid(table_html):
    grid = {}
    html_rows = re.split(rf"(?i)<tr\b{_TAG_REST}", table_html)[1:]
    for row, row_html in enumerate(html_rows, start=1):
        tokens = re.split(rf"(?i)(<t[dh]\b{_TAG_REST})", row_html)
        for tag, content in zip(tokens[1::2], tokens[2::2]):
            content = re.sub(
                r"(?i)<br\s*/?>", " ", re.split(r"(?i)</t(?:[dhr]|able)>", content)[0]
            )
            text = re.sub(
                r"\s+", " ", html.unescape(re.sub(f"<{_TAG_REST}", "", content))
            ).strip()
            column = next(
                candidate
                for candidate in itertools.count(1)
                if (row, candidate) not in grid
            )
            for row_offset, col_offset in itertools.product(
                range(_parse_span(tag, "rowspan")), range(_parse_span(tag, "colspan"))
            ):
                if row + row_offset <= len(html_rows):
                    grid.setdefault((row + row_offset, column + col_offset), text)
    return grid


def _parse_span(tag, name):
    match = re.search(rf"""(?i){name}=["']?(\d+)["'\s>]""", tag)
    return max(int(match[1]), 1) if match else 1
