"""Daily CSV exports: parse semicolon CSV by header name into the warehouse shape.

Exports come either as a table of objects (``object_key, last_modified, body``) or
as files under a prefix. Both are turned into lines tagged with their object and
position, and every data line is aligned to its own object's header by *name*, so
files with reordered, missing or extra columns line up. Legacy files carry
``Mrg_Ebit`` as pt-BR percent text followed by a copy ``Mrg_Ebit.1``; the text is
parsed and the copy dropped. Lines that fail typing go to a quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.numbers import PERCENT_PATTERN, parse_number
from tickerlake.functions.text import strip_whitespace
from tickerlake.operators.partitioning import spread_over_slots
from tickerlake.schema import EXPORT_PREFIX, SILVER_COLUMNS

# One field after its ";" separator: a quoted run (with "" escapes) or plain text.
_FIELD_PATTERN = r';("[^"]*+(?:""[^"]*+)*+"|[^;]*)'

# A record: fields up to a line break that is not inside quotes. A field that opens with a quote and never
# closes it ends with its line, and is then rejected.
_PLAIN_OR_QUOTED = r'(?:"[^"]*+(?:""[^"]*+)*+"(?=[;\r\n]|\z)|[^;\r\n]*+)'
_OPEN_QUOTE = rf'^(?:{_PLAIN_OR_QUOTED};)*?"(?![^"]*+(?:""[^"]*+)*+"(?:;|\z))'
_RECORD_PATTERN = rf"({_PLAIN_OR_QUOTED}(?:;{_PLAIN_OR_QUOTED})*+)(?:\r?\n|\r|\z)"

# Dot-decimal numbers as exports write them, including the non-finite spellings.
_DOT_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z|^(NaN|nan|-?Infinity|-?inf)\z"

_LONGS = ("fk_empresas",)
_STRINGS = ("cod_listagem", "Papel")
_DATES = ("date",)
_TIMESTAMPS = ("LOADED_DATE", "silver_timestamp")


def object_lines(objects: DataFrame, prefix: str = EXPORT_PREFIX) -> DataFrame:
    """Header and numbered records of each object whose key starts with ``prefix``.

    Returns ``object_key, header, header_names, header_pos, line_no, line``; empty
    lines are skipped. A record with line breaks inside quotes is one line here. Each object
    is one row, so its header is known without a join and parsed once per object.
    """
    return _numbered_lines(objects.where(F.col("object_key").startswith(prefix)))


def _numbered_lines(objects: DataFrame) -> DataFrame:
    # Without quotes every line is a record, and splitting is faster.
    records = F.when(F.col("body").contains('"'), F.regexp_extract_all("body", F.lit(_RECORD_PATTERN), 1)).otherwise(
        F.split("body", "\r\n|\r|\n"))
    with_lines = objects.select("object_key", records.alias("_lines")).select(
        "object_key",
        F.get(F.col("_lines"), 0).alias("header"),
        F.slice("_lines", 2, F.greatest(F.size("_lines") - 1, F.lit(0))).alias("_data"),
    ).withColumn("header_names", header_names("header")).withColumn(
        "header_pos", header_positions("header_names")
    )
    return (
        with_lines.select(
            "object_key",
            "header",
            "header_names",
            "header_pos",
            F.posexplode("_data").alias("line_no", "line"),
        )
        .where(F.length("line") > 0)
        .withColumn("line_no", (F.col("line_no") + 2).cast("int"))
    )


def header_names(header) -> Column:
    h = F.col(header) if isinstance(header, str) else header
    return F.transform(F.split(h, ";"), lambda x: strip_whitespace(x, ' \t\r"'))


def csv_fields(line) -> Column:
    """Fields of one semicolon CSV line: an unquoted empty field is null, a quoted
    one is its text with ``""`` unescaped (so ``""`` is the empty string)."""
    col = F.col(line) if isinstance(line, str) else line
    raw = F.regexp_extract_all(F.concat(F.lit(";"), col), F.lit(_FIELD_PATTERN), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.replace(F.substring(f, 2, F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).when(f != "", f),
    )


def _typed(raw: Column, name: str) -> tuple[Column, Column]:
    """(value, ok) for one exported field; ok is false when non-empty text fails."""
    present = raw.isNotNull() & (raw != "")
    if name in _STRINGS:
        return raw, F.lit(True)
    if name in _LONGS:
        value = F.when(raw.rlike(r"^[+-]?[0-9]+$"), raw.try_cast("long"))
    elif name in _DATES:
        value = F.when(raw.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), raw.try_cast("date"))
    elif name in _TIMESTAMPS:
        value = F.when(
            raw.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$"),
            raw.try_cast("timestamp_ntz"),
        )
    elif name == "Mrg_Ebit":
        ptbr = raw.contains(",") | raw.contains("%")
        value = F.when(ptbr & F.trim(raw).rlike(PERCENT_PATTERN), parse_number(raw, True)).when(
            ~ptbr & raw.rlike(_DOT_DECIMAL), raw.try_cast("double")
        )
    else:
        value = F.when(raw.rlike(_DOT_DECIMAL), raw.try_cast("double"))
    return F.when(present, value), ~present | value.isNotNull()


def header_positions(names) -> Column:
    """1-based position of each warehouse column in a header (0 when absent)."""
    col = F.col(names) if isinstance(names, str) else names
    return F.array(*[F.array_position(col, F.lit(c)).cast("int") for c in SILVER_COLUMNS])


def typed_export_rows(lines: DataFrame) -> DataFrame:
    """Type data lines by their header into the 26 warehouse columns plus ``_ok``.

    Columns absent from an object's header are null; extra columns are dropped.
    ``_ok`` is false when a present field fails typing. Header positions are
    looked up once per object when the lines carry them; each line is split once
    and typed once, and the typed row is emitted by a generator, so a later filter
    on ``_ok`` cannot copy the typing into its condition.
    """
    if "header_names" not in lines.columns:
        lines = lines.withColumn("header_names", header_names("header"))
    if "header_pos" not in lines.columns:
        lines = lines.withColumn("header_pos", header_positions("header_names"))
    lines = spread_over_slots(lines)
    split = lines.select(
        "object_key", "line_no", "line", "header_pos",
        F.inline(F.array(F.struct(csv_fields("line").alias("_fields")))),
    )
    # A quote that opens a field and is never closed: the record's end is not known.
    values, oks = [], [~(F.col("line").contains('"') & F.col("line").rlike(_OPEN_QUOTE))]
    for i, name in enumerate(SILVER_COLUMNS):
        pos = F.get(F.col("header_pos"), i)
        raw = F.when(pos > 0, F.get(F.col("_fields"), pos - 1))
        value, ok = _typed(raw, name)
        values.append(value.alias(name))
        oks.append(ok)
    all_ok = oks[0]
    for ok in oks[1:]:
        all_ok = all_ok & ok
    return split.select(
        "object_key", "line_no", "line",
        F.inline(F.array(F.struct(*values, all_ok.alias("_ok")))),
    )


def untyped_lines(typed: DataFrame) -> DataFrame:
    """The quarantine of :func:`typed_export_rows`: lines that fail typing, with the reason."""
    return typed.where(~F.col("_ok")).select("object_key", "line_no", "line", F.lit("typing_failed").alias("reason"))


def parse_exports(objects: DataFrame, prefix: str = EXPORT_PREFIX) -> tuple[DataFrame, DataFrame]:
    """``(rows, quarantine)`` of every export object under ``prefix``.

    Rows have the warehouse shape, one per data line, repeats kept. The quarantine
    holds ``object_key, line_no, line, reason`` for lines that fail typing.
    """
    return _accepted(typed_export_rows(object_lines(objects, prefix)))


def _accepted(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    return typed.where(F.col("_ok")).select(*SILVER_COLUMNS), untyped_lines(typed)


def scan_export_files(spark: SparkSession, root: str, prefix: str = EXPORT_PREFIX) -> DataFrame:
    """Export CSV files under ``root`` whose key starts with ``prefix``, as lines.

    Reads ``root/prefix*`` (single files and directories of part files); see
    :func:`scan_export_paths` for the columns.
    """
    return scan_export_paths(spark, [f"{root.rstrip('/')}/{prefix}*"])


def scan_export_paths(spark: SparkSession, paths) -> DataFrame:
    """Records of the export CSV files at ``paths`` (files, folders or globs), as :func:`object_lines` gives them.

    A file is read whole, since a quoted field may hold line breaks.
    """
    files = spark.read.text(list(paths), wholetext=True)
    return _numbered_lines(files.select(F.col("_metadata.file_path").alias("object_key"), F.col("value").alias("body")))


def export_manifest(objects: DataFrame, prefix: str = EXPORT_PREFIX) -> DataFrame:
    """Inventory of export objects under ``prefix``: day, layout and line counts."""
    selected = objects.where(F.col("object_key").startswith(prefix))
    lines = F.split(F.regexp_replace("body", "\r\n", "\n"), "\n")
    header = F.get(lines, 0)
    rest = F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0)))
    day_text = F.substring(F.col("object_key"), len(prefix) + 1, 10)
    return selected.select(
        "object_key",
        F.when(day_text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), day_text.try_cast("date")).alias("export_day"),
        F.array_contains(header_names(header), "Mrg_Ebit.1").alias("legacy"),
        F.size(F.split(header, ";")).cast("int").alias("header_fields"),
        F.size(F.filter(rest, lambda x: F.length(x) > 0)).cast("long").alias("data_lines"),
        F.col("last_modified").cast("timestamp_ntz").alias("last_modified"),
    )


def scan_csv_prefix(spark: SparkSession, root: str, prefix: str = EXPORT_PREFIX) -> tuple[DataFrame, DataFrame]:
    """``(rows, quarantine)`` of every export CSV under ``root`` whose key starts with ``prefix``, as
    :func:`parse_exports` gives them for a table of objects."""
    return _accepted(typed_export_rows(scan_export_files(spark, root, prefix)))
