"""Extract HTML tables from stored web pages, with one output row per cell."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.runtime import has_few_files, register_pickle_by_value, spread

CELL_SCHEMA = "page_id bigint, table_no int, row_no int, col_no int, cell_text string"

_ARROW_CELL_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "table_no": pa.int32(),
        "row_no": pa.int32(),
        "col_no": pa.int32(),
        "cell_text": pa.utf8(),
    }
)
_CELLS_PER_BATCH = 20_000


def extract_table_cells(pages_df: DataFrame) -> DataFrame:
    """Return one row per occupied grid position of every table in ``pages_df`` (``page_id``, ``html``).

    Tables, including nested ones, are numbered in the order of their opening tags. A cell that spans rows or
    columns is repeated in each position that it covers.
    """
    pages_df = pages_df.select("page_id", "html")
    return _parse_pages(
        spread(pages_df, "page_id") if has_few_files(pages_df) else pages_df
    )


def extract_latest_table_cells(pages_df: DataFrame, url: str) -> DataFrame:
    """Return the table cells from the latest snapshot of ``url``. No other page is parsed."""
    snapshots_df = pages_df.where(F.col("url") == url).select("page_id", "html")
    return _parse_pages(snapshots_df.orderBy(F.desc("page_id")).limit(1))


def _parse_pages(pages_df: DataFrame) -> DataFrame:
    return pages_df.where(F.col("html").isNotNull()).mapInArrow(
        _parse_batches, CELL_SCHEMA
    )


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cells = (
        (page_id, *cell)
        for batch in batches
        for page_id, html in zip(batch["page_id"].to_pylist(), batch["html"])
        for cell in _iter_page_cells(html.as_py())
    )
    while chunk := list(islice(cells, _CELLS_PER_BATCH)):
        yield pa.record_batch(
            [list(column) for column in zip(*chunk)], schema=_ARROW_CELL_SCHEMA
        )


def _iter_page_cells(html: str) -> Iterator[tuple[int, int, int, str]]:
    collector = _TableCollector()
    collector.feed(html)
    collector.close()
    for table_no, table in enumerate(collector.tables, start=1):
        for position in table.positions():
            yield table_no, *position


class _Table:
    """A parsed table before span expansion. Each row is a list of (rowspan, colspan, text fragments) tuples."""

    def __init__(self):
        self.rows = []
        self.row = None
        self.text = None

    def open_row(self) -> None:
        self.row, self.text = [], None
        self.rows.append(self.row)

    def open_cell(self, attributes: dict[str, str | None]) -> None:
        if self.row is None:
            self.open_row()
        self.text = []
        self.row.append(
            (
                _parse_span(attributes.get("rowspan")),
                _parse_span(attributes.get("colspan")),
                self.text,
            )
        )

    def positions(self) -> Iterator[tuple[int, int, str]]:
        """Expand cell spans and yield ``(row_no, col_no, text)`` for each occupied grid position.

        Each cell starts in its row's next free column, and earlier cells take precedence where spans overlap.
        Cells are stored as column ranges, so memory usage does not grow with span size.
        """
        active_spans = []
        for row_no, row in enumerate(self.rows, start=1):
            active_spans, occupied, column = (
                [span for span in active_spans if span[0] >= row_no],
                [],
                1,
            )
            for _, start, stop, text in active_spans:
                yield from (
                    (row_no, col_no, text)
                    for col_no in _claim_free_columns(occupied, start, stop)
                )
            for rowspan, colspan, fragments in row:
                index = bisect_right(occupied, column)
                column, text = occupied[index] if index % 2 else column, " ".join(
                    "".join(fragments).split()
                )
                active_spans.append(
                    (row_no + rowspan - 1, column, column + colspan, text)
                )
                yield from (
                    (row_no, col_no, text)
                    for col_no in _claim_free_columns(
                        occupied, column, column + colspan
                    )
                )


def _claim_free_columns(occupied: list[int], start: int, stop: int) -> Iterator[int]:
    """Return the free columns in ``[start, stop)`` and merge that range into ``occupied`` in place.

    ``occupied`` is a sorted list of alternating range starts and stops.
    """
    lo = bisect_left(occupied, start)
    hi = bisect_right(occupied, stop)
    start_boundary = [start][lo % 2 :]
    stop_boundary = [stop][hi % 2 :]
    free_boundaries = start_boundary + occupied[lo:hi] + stop_boundary
    occupied[lo:hi] = start_boundary + stop_boundary
    return chain.from_iterable(map(range, free_boundaries[::2], free_boundaries[1::2]))


class _TableCollector(HTMLParser):
    _ROW_BOUNDARIES = frozenset(
        {"tr", "thead", "tbody", "tfoot", "caption", "colgroup"}
    )

    def __init__(self):
        super().__init__()
        self.tables = []
        self._open = []
        self._hidden = False

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self._hidden = True
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "table":
            self.tables.append(_Table())
            self._open.append(self.tables[-1])
        elif self._open and tag == "tr":
            self._open[-1].open_row()
        elif self._open and tag in ("td", "th"):
            self._open[-1].open_cell(dict(reversed(attrs)))
        elif tag in self._ROW_BOUNDARIES:
            self.handle_endtag(tag)

    def handle_startendtag(self, tag, attrs):
        # Browsers ignore the slash in ``<td/>``, so the text that follows belongs to the cell.
        self.handle_starttag(tag, attrs)
        if tag not in ("td", "th"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self._hidden = False
        elif tag == "br":
            self.handle_data(" ")
        elif self._open and tag == "table":
            self._open.pop()
        elif self._open and tag in ("td", "th"):
            self._open[-1].text = None
        elif self._open and tag in self._ROW_BOUNDARIES:
            self._open[-1].row = self._open[-1].text = None

    def handle_data(self, data):
        if self._open and not self._hidden and self._open[-1].text is not None:
            self._open[-1].text.append(data)

    def parse_marked_section(self, i, report=1):
        # The base class raises on an unknown ``<![...]>`` section; browsers treat it as a comment.
        return self.parse_bogus_comment(i, report)


def _parse_span(value: str | None) -> int:
    digits = (value or "").strip()
    return max(int(digits), 1) if digits.isascii() and digits.isdigit() else 1


register_pickle_by_value(__name__)
