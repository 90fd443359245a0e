"""Export parsing and writing: brute-force comparison and round trips."""

import csv
import datetime as dt
import re

import pyarrow.parquet as pq

from tests.helpers import bag
from tickerlake import batch
from tickerlake.schema import EXPORT_PREFIX, METRICS, SILVER_COLUMNS, SILVER_SCHEMA
from tickerlake.sinks.files import write_dated_export
from tickerlake.sources.files import scan_csv_by_name
from tickerlake.sources.exports import parse_exports, scan_export_files, typed_export_rows

_NUM = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|nan|-?Infinity|-?inf")
_PTBR = re.compile(r"-?[0-9][0-9.]*(,[0-9]+)?%?")


def _typed(name, raw):
    if raw is None or raw == "":
        return None
    if name in ("cod_listagem", "Papel"):
        return raw
    if name == "fk_empresas":
        return int(raw)
    if name == "date":
        return dt.date.fromisoformat(raw)
    if name in ("LOADED_DATE", "silver_timestamp"):
        return dt.datetime.fromisoformat(raw)
    if name == "Mrg_Ebit" and ("," in raw or "%" in raw):
        t = raw.strip()
        if not _PTBR.fullmatch(t):
            raise ValueError(raw)
        return float(t.replace("%", "").replace(".", "").replace(",", ".")) / 100
    if not _NUM.fullmatch(raw):
        raise ValueError(raw)
    return float(raw)


def expected_lake(tables):
    out = []
    for rec in pq.read_table(f"{tables}/export_objects.parquet").to_pylist():
        if not rec["object_key"].startswith(EXPORT_PREFIX):
            continue
        lines = rec["body"].split("\n")
        header = [h.strip() for h in lines[0].split(";")]
        for fields in csv.reader([ln for ln in lines[1:] if ln], delimiter=";"):
            by_name = dict(zip(header, fields))
            try:
                out.append(tuple(_typed(c, by_name.get(c)) for c in SILVER_COLUMNS))
            except ValueError:
                continue
    return out


def test_compact_exports_matches_plain_python_parse(spark, small_tables):
    assert bag(batch.compact_exports(spark, small_tables).collect()) == bag(expected_lake(small_tables))


def test_compact_exports_matches_plain_python_parse_on_odd_tables(spark, odd_tables):
    assert bag(batch.compact_exports(spark, odd_tables).collect()) == bag(expected_lake(odd_tables))


def _row(papel, micro, mrg=0.125):
    base = [7, "NM", dt.date(2024, 3, 4), dt.datetime(2024, 3, 4, 14, 5, 0, micro),
            dt.datetime(2024, 3, 4, 15, 0, 0, 1), papel]
    metrics = [float(i) + 0.25 for i in range(len(METRICS))]
    metrics[METRICS.index("Mrg_Ebit")] = mrg
    return tuple(base + metrics)


def test_export_round_trip_keeps_microseconds_and_awkward_text(spark, scratch):
    # Made-up tickers with separators and quotes, to exercise CSV quoting.
    awkward = ['QUO"TE4; note; more', " VALE3 ", 'two\nlines', 'PETR\r\n4;"x"\n', '"', '""', "\t", "", "a\rb", '"open']
    rows = [_row("AAAA3", 123456), _row(None, 999999), _row("EMPT3", 0, None), *[_row(text, i) for i, text in enumerate(awkward)]]
    df = spark.createDataFrame(rows, SILVER_SCHEMA)
    write_dated_export(df, scratch, EXPORT_PREFIX, "2024-03-04")
    back = typed_export_rows(scan_export_files(spark, scratch, EXPORT_PREFIX))
    assert back.where("not _ok").count() == 0
    assert bag(back.select(*SILVER_COLUMNS).collect()) == bag(rows)
    by_name = scan_csv_by_name(spark, f"{scratch}/{EXPORT_PREFIX}2024-03-04", SILVER_SCHEMA)
    assert bag(by_name.collect()) == bag(tuple(None if v == "" else v for v in r) for r in rows)


def test_a_quote_that_never_closes_is_quarantined(spark):
    header, line = ";".join(SILVER_COLUMNS), ";".join(["1", "NM", "2024-01-02", "2024-01-02 10:00:00", "2024-01-02 11:00:00", "GOOD3"] + ["1"] * 20)
    body = "\r\n".join([header, line, line.replace("GOOD3", '"OPEN3'), line, ""])
    rows, quarantine = parse_exports(spark.createDataFrame([(f"{EXPORT_PREFIX}x", body)], "object_key string, body string"))
    assert [r.Papel for r in rows.collect()] == ["GOOD3"] * 2
    assert [r.line_no for r in quarantine.collect()] == [3]


def test_rewriting_a_day_replaces_only_that_export(spark, scratch):
    one = spark.createDataFrame([_row("AAAA3", 1)], SILVER_SCHEMA)
    two = spark.createDataFrame([_row("BBBB3", 2)], SILVER_SCHEMA)
    write_dated_export(one, scratch, EXPORT_PREFIX, "2024-03-04")
    write_dated_export(two, scratch, EXPORT_PREFIX, "2024-03-05")
    write_dated_export(two, scratch, EXPORT_PREFIX, "2024-03-04")
    lines = scan_export_files(spark, scratch, EXPORT_PREFIX)
    papers = sorted(r.Papel for r in typed_export_rows(lines).collect())
    assert papers == ["BBBB3", "BBBB3"]


def test_legacy_reordered_missing_and_extra_columns_align_by_name(spark):
    legacy_header = ";".join(SILVER_COLUMNS[:17] + ("Mrg_Ebit", "Mrg_Ebit.1") + SILVER_COLUMNS[18:])
    legacy_line = ";".join(["1", "NM", "2024-01-02", "2024-01-02 10:00:00", "2024-01-02 11:00:00.5", "LEGA3"]
                           + ["1.5"] * 11 + ["39,17%", "39,17%"] + ["2"] * 8)
    reordered = list(reversed(SILVER_COLUMNS[:-1])) + ["ingest_note"]
    values = {c: "3" for c in SILVER_COLUMNS}
    values.update(Papel="REOR3", cod_listagem="N1", date="2024-01-03",
                  LOADED_DATE="2024-01-03 10:00:00.000001", silver_timestamp="2024-01-03 11:00:00")
    reordered_line = ";".join([values.get(c, "note") for c in reordered])
    bad_line = legacy_line.replace("LEGA3", "BADX3").replace("2024-01-02;", "2024-13-45;", 1)
    objects = spark.createDataFrame([
        (f"{EXPORT_PREFIX}2024-01-02.csv", "\n".join([legacy_header, legacy_line, legacy_line, bad_line, ""])),
        (f"{EXPORT_PREFIX}2024-01-03/part-0.csv", "\n".join([";".join(reordered), reordered_line])),
        ("raw-data/outros_2024-01-03/x.csv", "\n".join([legacy_header, legacy_line])),
    ], "object_key string, body string")
    rows, quarantine = parse_exports(objects)
    got = {r.Papel: r for r in rows.collect()}
    assert rows.count() == 3
    assert abs(got["LEGA3"].Mrg_Ebit - 0.3917) < 1e-12
    assert got["REOR3"].CrescReceita5anos is None and got["REOR3"].PL == 3.0
    assert got["REOR3"].LOADED_DATE == dt.datetime(2024, 1, 3, 10, 0, 0, 1)
    assert [r.line_no for r in quarantine.collect()] == [4]
