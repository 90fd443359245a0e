"""Page decoding and table extraction on small hand-written pages.

All page content below is made up for the tests.
"""

import datetime as dt
from tickerlake.plans.layers import landed_to_bronze
from tickerlake.schema import PAGE_HEADERS

FETCHED = dt.datetime(2024, 3, 4, 14, 5, 0, 123456)
HEADERS = list(PAGE_HEADERS)


def header_row(headers, wrap=False):
    cells = "".join(f"<th><a href='?o={i}'>{h}</a></th>" if wrap else f"<th>{h}</th>"
                    for i, h in enumerate(headers))
    return f"<thead><tr>{cells}</tr></thead>"


def body(rows):
    trs = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in rows)
    return f"<tbody>{trs}</tbody>"


def page(rows, headers=HEADERS, table_id="resultado", wrap=False, before="", after=""):
    return (f"<html><head><script>/* <table id=\"resultado\"> */</script></head><body>{before}"
            f"<table id=\"{table_id}\" class=\"x\">{header_row(headers, wrap)}{body(rows)}</table>"
            f"{after}</body></html>")


def row(ticker, first="1,00"):
    return [ticker, first] + [f"{i},00" for i in range(2, 21)]


def landed(spark, pages):
    data = [(k, FETCHED, cs, bytearray(html.encode(cs or "utf-8") if isinstance(html, str) else html))
            for k, cs, html in pages]
    return spark.createDataFrame(data, "page_key string, fetched_at timestamp_ntz, charset string, content binary")


def bronze_rows(spark, pages):
    bronze, _, rejected = landed_to_bronze(landed(spark, pages))
    return bronze.orderBy("page_key", "row_index").collect(), {r.page_key: r.reason for r in rejected.collect()}


def test_decoy_table_first_and_first_of_two_matching(spark):
    decoy = "<table id='outra'><thead><tr><th>Papel</th></tr></thead><tbody><tr><td>NO</td></tr></tbody></table>"
    second = page([row("SECOND3")])
    html = page([row("FIRST3")], before=decoy, after=second)
    rows, rejected = bronze_rows(spark, [("p1", "utf-8", html)])
    assert [r.Papel for r in rows] == ["FIRST3"]
    assert rejected == {}


def test_cells_with_line_breaks_and_odd_tags_in_pages_with_other_headers(spark):
    mixed = page([]).replace("</tbody>", "<TR><TD>a\nb</TD>\nleft out\n<td>c<td></td></TR>\nleft out\n<tr></tr></tbody>")
    moved = page([["1", "2", "3"]], headers=["Other", *reversed(HEADERS)])
    rows, rejected = bronze_rows(spark, [("a", "utf-8", mixed), ("b", None, moved), ("c", "utf-8", page([], headers=HEADERS[1:])), ("d", "utf-8", page([]))])
    assert [(r.page_key, r.row_index, r.Papel, r.Cotacao, r.PL, r.PVP, r.ROE) for r in rows] == [
        ("a", 0, "a\nb", "c", "", None, None), ("a", 1, None, None, None, None, None), ("b", 0, None, None, None, None, None)]
    assert (rows[2].CrescReceita5anos, rows[2].DivBrutaPatrimonio) == ("2", "3") and rejected == {"c": "missing_header"}


def test_page_without_table_yields_no_rows_and_is_reported(spark):
    rows, rejected = bronze_rows(spark, [("err", "utf-8", "<html><body>erro 500</body></html>")])
    assert rows == [] and rejected == {"err": "no_table"}


def test_nested_markup_entities_and_spacing(spark):
    r = row("<span class='tips'><a href='d?p=BB4'>B&amp;B4</a></span>", " 21,68  ")
    rows, _ = bronze_rows(spark, [("p", "utf-8", page([r], wrap=True))])
    assert rows[0].Papel == "B&B4"
    assert rows[0].Cotacao == " 21,68  "


def test_minified_and_indented_markup_give_the_same_cells(spark):
    minified = page([row("AAAA3"), row("BBBB4")])
    indented = minified.replace("<tr>", "\n    <tr>\n      ").replace("</td>", "</td>\n      ")
    rows, _ = bronze_rows(spark, [("a", "utf-8", minified), ("b", "utf-8", indented)])

    def cells(key):
        return [tuple(r)[2:-1] for r in rows if r.page_key == key]

    assert cells("a") == cells("b")
    assert [r.row_index for r in rows if r.page_key == "a"] == [0, 1]


def test_empty_body_has_no_rows(spark):
    rows, rejected = bronze_rows(spark, [("e", "utf-8", page([]))])
    assert rows == [] and rejected == {}


def test_short_row_surplus_cell_and_reordered_headers(spark):
    short = row("SHRT3")[:-1]
    surplus = row("SURP3") + ["extra"]
    reordered = HEADERS[1:] + HEADERS[:1]
    moved = row("MOVE3")[1:] + ["MOVE3"]
    rows, _ = bronze_rows(spark, [("a", "utf-8", page([short, surplus])),
                                  ("b", "utf-8", page([moved], headers=reordered))])
    by_ticker = {r.Papel: r for r in rows}
    assert by_ticker["SHRT3"].CrescReceita5anos is None
    assert by_ticker["SURP3"].CrescReceita5anos == "20,00"
    assert by_ticker["MOVE3"].Cotacao == "1,00" and by_ticker["MOVE3"].CrescReceita5anos == "20,00"


def test_missing_header_rejects_the_page(spark):
    headers = [h for h in HEADERS if h != "ROE"]
    rows, rejected = bronze_rows(spark, [("m", "utf-8", page([row("MISS3")[:-1]], headers=headers))])
    assert rows == [] and rejected == {"m": "missing_header"}


def test_entity_written_headers_match(spark):
    headers = [h.replace("ç", "&ccedil;").replace("ã", "&atilde;").replace("í", "&iacute;") for h in HEADERS]
    rows, rejected = bronze_rows(spark, [("h", "utf-8", page([row("ENTI3")], headers=headers))])
    assert rejected == {} and rows[0].Cotacao == "1,00"


def test_tables_as_browsers_read_them(spark):
    """Made-up pages with nested tables, omitted end tags and ">" in attributes."""
    inner = "<table><tr><td>inside</td></tr></table>"
    nested = page([row("NEST3", f"1{inner},50"), row("AFTR3")], before="<table id=a><tr><td>", after="</table>")
    loose = page([row("LOOS3"), row("LOOS4")])
    for tag in ("</td>", "</th>", "</tr>", "</thead>", "</tbody>"):
        loose = loose.replace(tag, "")
    quoted = page([row("<b title='a>b'>QUOT3</b>")]).replace("<td>", "<td title='x>y' class=\"a>\">").replace("<tbody>", "")
    rows, rejected = bronze_rows(spark, [("a", "utf-8", nested), ("b", "utf-8", loose), ("c", "utf-8", quoted)])
    assert rejected == {}
    assert [(r.Papel, r.Cotacao, r.CrescReceita5anos) for r in rows] == [
        ("NEST3", "1,50", "20,00"), ("AFTR3", "1,00", "20,00"), ("LOOS3", "1,00", "20,00"), ("LOOS4", "1,00", "20,00"),
        ("QUOT3", "1,00", "20,00")]
