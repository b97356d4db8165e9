"""Parsing of raw CSV intake lines into typed application rows.

Intake arrives as text lines ``(file_name, line_no, line)``.  Each file starts with a header
naming its columns; data lines are split on commas outside double quotes and mapped to the
application schema by that file's own header.  Everything is expressed with built-in
string, regex and array functions, so parsing runs inside generated code on every executor.

Line kinds:

- ``blank``: nothing but white space once a trailing carriage return is removed;
- ``header``: first field ``ID`` (a leading byte-order mark ignored);
- ``data``: any other line.  A data line is ``malformed`` when its field count differs from
  its file's header, its ID is not a whole number, or its file has no header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.schema import APPLICATION_FIELDS, DOUBLE_COLUMNS, INT_COLUMNS, MONEY, MONEY_COLUMNS

BOM = "﻿"
# Marks the end of a field; a line holds no line feed of its own.
_FIELD_END = "\n"
_WHOLE = r"^[+-]?[0-9]+(\.0*)?$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
_FLOAT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Names a header may give the outcome column.
OUTCOME_ALIASES = ("IsDefault", "Default")

KIND_BLANK, KIND_HEADER, KIND_DATA = "blank", "header", "data"
REASON_FIELD_COUNT, REASON_BAD_ID, REASON_NO_HEADER = "field_count", "id_not_whole_number", "no_header"


def without_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def split_fields(text: Column) -> Column:
    """Raw fields of a CSV line, split on commas outside double quotes (quotes kept).

    Cut at every quote, a line lies outside and inside quotes by turns.  Only the commas outside
    end a field; after a quote that is never closed there are none.
    """
    by_turns = F.transform(F.split(text, '"', -1), lambda part, i: F.when(i % 2 == 0, F.replace(part, F.lit(","), F.lit(_FIELD_END))).otherwise(part))
    return F.when(F.instr(text, '"') == 0, F.split(text, ",", -1)).otherwise(F.split(F.array_join(by_turns, '"'), _FIELD_END, -1))


def unquote(field: Column) -> Column:
    """A field without its enclosing double quotes, a doubled quote inside made one."""
    return F.when(
        field.startswith('"') & field.endswith('"') & (F.length(field) >= 2),
        F.replace(F.substring(field, F.lit(2), F.length(field) - F.lit(2)), F.lit('""'), F.lit('"')),
    ).otherwise(field)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Keeps the position and adds ``text`` (line without trailing CR), ``has_cr`` and ``kind``."""
    text = without_cr(F.col("line"))
    first_field = unquote(F.regexp_replace(F.split(text, ",", 2).getItem(0), f"^{BOM}", ""))
    kind = (
        F.when(F.trim(text) == "", F.lit(KIND_BLANK))
        .when(first_field == "ID", F.lit(KIND_HEADER))
        .otherwise(F.lit(KIND_DATA))
    )
    return lines.select(
        "file_name",
        "line_no",
        text.alias("text"),
        F.col("line").endswith("\r").alias("has_cr"),
        kind.alias("kind"),
    )


def file_headers(classified: DataFrame) -> DataFrame:
    """Per file: the field count of its first header line and, per application column, the
    1-based position of that column in the header (0 when absent).

    Positions are resolved once per file here, so data lines only index into their fields.
    """
    headers = classified.where(F.col("kind") == KIND_HEADER)
    first = headers.groupBy("file_name").agg(F.min_by("text", "line_no").alias("__header_text"))
    names = F.transform(
        split_fields(F.regexp_replace(F.col("__header_text"), f"^{BOM}", "")), lambda n: F.trim(unquote(n))
    )
    with_names = first.select("file_name", names.alias("__names"))
    positions = []
    for i, (name, _) in enumerate(APPLICATION_FIELDS):
        aliases = OUTCOME_ALIASES if name == "IsDefault" else (name,)
        pos = F.greatest(*[F.array_position(F.col("__names"), F.lit(a)) for a in aliases]) if len(aliases) > 1 else (
            F.array_position(F.col("__names"), F.lit(name))
        )
        positions.append(pos.cast("int").alias(f"__pos_{i}"))
    return with_names.select("file_name", F.size("__names").alias("__n_header"), F.col("__names"), *positions)


def outcome_header_name(headers: DataFrame) -> Column:
    """The name a header gives the outcome column, from the output of :func:`file_headers`."""
    return F.element_at(F.filter(F.col("__names"), lambda n: n.isin(*OUTCOME_ALIASES)), 1)


def _raw_cell(fields: Column, pos: Column) -> Column:
    return F.when(pos > 0, F.try_element_at(fields, pos))


def _cell(raw: Column) -> Column:
    value = unquote(raw)
    return F.when(~value.isin("NULL", ""), value)


def _whole(cell: Column, target: str) -> Column:
    return F.when(cell.rlike(_WHOLE), cell.try_cast("decimal(38,10)").try_cast(target))


def _money(cell: Column) -> Column:
    plain = F.regexp_replace(F.regexp_replace(cell, r"^\$", ""), ",", "")
    return F.when(plain.rlike(_DECIMAL), plain.try_cast(MONEY))


def _double(cell: Column) -> Column:
    return F.when(cell.rlike(_FLOAT), cell.try_cast("double"))


def typed_value(cell: Column, name: str) -> Column:
    """A cell of a named application column converted to its type; junk becomes null."""
    if name == "ID":
        return _whole(cell, "bigint")
    if name in MONEY_COLUMNS:
        return _money(cell)
    if name in INT_COLUMNS:
        return _whole(cell, "int")
    if name in DOUBLE_COLUMNS:
        return _double(cell)
    return cell


def line_id(line: str) -> Column:
    """The ID in the first field of a CSV line, well-formed otherwise or not; null without a whole number there."""
    return typed_value(_cell(F.get(split_fields(without_cr(F.col(line))), F.lit(0))), "ID")


def parse_intake(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Every line with its kind, and for data lines the typed row or the quarantine reason.

    Returns ``file_name, line_no, text, has_cr, kind, reason`` followed by the 40 typed
    application columns (null unless the line parsed).  ``reason`` is null for lines that
    parsed and for headers and blanks.  ``headers`` defaults to the headers of ``lines``.
    """
    classified = classify_lines(lines)
    if headers is None:
        headers = file_headers(classified)
    base = ["file_name", "line_no", "text", "has_cr", "kind"]
    names = [name for name, _ in APPLICATION_FIELDS]
    positions = [f"__pos_{i}" for i in range(len(names))]
    split = classified.join(headers.drop("__names"), "file_name", "left").select(
        *base, "__n_header", *positions, split_fields(F.col("text")).alias("__fields")
    )
    # The raw cells leave a one-row generator: a filter on parsed values (such as "parsed
    # lines only") stops at the generator and reads the cells, instead of being pushed
    # below it with the quote-aware split inlined into every reference.
    cell_struct = F.struct(
        F.size("__fields").alias("__n_fields"),
        *[_raw_cell(F.col("__fields"), F.col(p)).alias(f"__raw_{i}") for i, p in enumerate(positions)],
    )
    raw_cells = split.select(*base, "__n_header", F.inline(F.array(cell_struct)))
    cells = raw_cells.select(
        *base,
        "__n_fields",
        "__n_header",
        *[_cell(F.col(f"__raw_{i}")).alias(f"__cell_{i}") for i in range(len(names))],
    )
    typed = cells.select(
        *base,
        "__n_fields",
        "__n_header",
        *[typed_value(F.col(f"__cell_{i}"), n).alias(n) for i, n in enumerate(names)],
    )
    reason = (
        F.when(F.col("kind") != KIND_DATA, F.lit(None).cast("string"))
        .when(F.col("__n_header").isNull() | (F.col("__n_header") < 0), F.lit(REASON_NO_HEADER))
        .when(F.col("__n_fields") != F.col("__n_header"), F.lit(REASON_FIELD_COUNT))
        .when(F.col("ID").isNull(), F.lit(REASON_BAD_ID))
    )
    judged = typed.select(*base, reason.alias("reason"), *names)
    ok = (F.col("kind") == KIND_DATA) & F.col("reason").isNull()
    return judged.select(*base, "reason", *[F.when(ok, F.col(n)).alias(n) for n in names])


def parsed_rows(parsed: DataFrame) -> DataFrame:
    """Typed application rows of the data lines that parsed, keyed by file and line."""
    return parsed.where((F.col("kind") == KIND_DATA) & F.col("reason").isNull()).select(
        "file_name", "line_no", *[name for name, _ in APPLICATION_FIELDS]
    )


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Malformed data lines with their source position, text and reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "text", "reason")
