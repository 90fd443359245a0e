"""pages_to_bronze against a plain-Python parse of the same landed pages."""

from html.parser import HTMLParser

import pyarrow.parquet as pq

from tests.helpers import bag
from tickerlake import batch
from tickerlake.schema import HEADER_TO_COLUMN, PAGE_HEADERS


class _ResultTable(HTMLParser):
    """Collects the first table with id 'resultado': header texts and row cell texts."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.depth = 0
        self.found = False
        self.done = False
        self.section = None
        self.headers, self.rows = [], []
        self.cell = None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            if not self.found and dict(attrs).get("id") == "resultado":
                self.found = True
                self.depth = 1
            elif self.found:
                self.depth += 1
            return
        if not self.found:
            return
        if tag in ("thead", "tbody"):
            self.section = tag
        elif tag == "tr" and self.section == "tbody":
            self.rows.append([])
        elif tag in ("th", "td"):
            self.cell = []

    def handle_endtag(self, tag):
        if not self.found or self.done:
            return
        if tag == "table":
            self.depth -= 1
            if self.depth == 0:
                self.done = True
        elif tag in ("thead", "tbody"):
            self.section = None
        elif tag == "th" and self.cell is not None and self.section == "thead":
            self.headers.append("".join(self.cell).strip())
            self.cell = None
        elif tag == "td" and self.cell is not None and self.section == "tbody" and self.rows:
            self.rows[-1].append("".join(self.cell))
            self.cell = None

    def handle_data(self, data):
        if self.cell is not None:
            self.cell.append(data)


def expected_rows(tables):
    out = []
    for rec in pq.read_table(f"{tables}/landed_pages.parquet").to_pylist():
        try:
            text = rec["content"].decode((rec["charset"] or "utf-8").lower())
        except UnicodeDecodeError:
            continue
        parser = _ResultTable()
        parser.feed(text)
        if not parser.found or any(h not in parser.headers for h in PAGE_HEADERS):
            continue
        pos = {h: parser.headers.index(h) for h in PAGE_HEADERS}
        for i, cells in enumerate(parser.rows):
            values = [cells[pos[h]] if pos[h] < len(cells) else None for h in PAGE_HEADERS]
            out.append((rec["page_key"], i, *values, rec["fetched_at"]))
    return out


def check(spark, tables):
    got = batch.pages_to_bronze(spark, tables)
    assert got.columns == ["page_key", "row_index", *HEADER_TO_COLUMN.values(), "LOADED_DATE"]
    expected = expected_rows(tables)
    assert expected
    assert bag(got.collect()) == bag(expected)


def test_pages_to_bronze_matches_plain_python_parse(spark, small_tables):
    check(spark, small_tables)


def test_pages_to_bronze_matches_plain_python_parse_on_odd_tables(spark, odd_tables):
    check(spark, odd_tables)


def test_stream_pages_to_bronze_equals_batch(spark, small_tables):
    assert bag(batch.stream_pages_to_bronze(spark, small_tables).collect()) == bag(expected_rows(small_tables))


def expected_audit(tables):
    out = []
    for rec in pq.read_table(f"{tables}/landed_pages.parquet").to_pylist():
        try:
            text = rec["content"].decode((rec["charset"] or "utf-8").lower())
        except UnicodeDecodeError:
            out.append((rec["page_key"], "undecodable", None, None, None, None))
            continue
        parser = _ResultTable()
        parser.feed(text)
        if not parser.found:
            out.append((rec["page_key"], "no_table", None, None, None, None))
            continue
        missing = tuple(h for h in PAGE_HEADERS if h not in parser.headers)
        n = len(parser.headers)
        rows = parser.rows
        status = "missing_header" if missing else ("empty" if not rows else "ok")
        out.append((rec["page_key"], status, missing, len(rows),
                    sum(1 for r in rows if len(r) < n), sum(1 for r in rows if len(r) > n)))
    return out


def test_page_audit_matches_plain_python_parse(spark, small_tables, odd_tables):
    for tables in (small_tables, odd_tables):
        got = batch.page_extraction_audit(spark, tables).collect()
        assert bag(got) == bag(expected_audit(tables))
