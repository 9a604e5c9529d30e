"""CSV cells of export lines.

Exports are comma-separated with double-quote quoting, where a quote inside a quoted
cell is doubled. A line is split on every comma that is followed by an even number of
quotes up to the end of the line, i.e. every comma outside quotes; each cell is then
unquoted. The line is cut at its quotes first, so the time grows with its length only,
however many quoted cells it has.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalake.schemas import NA_TOKENS

# Stands for a comma outside quotes; a code point that Unicode bars from text.
_CELL_END = "\uffff"

# Characters a decimal number may contain (digits, point, exponent, sign and the white
# space around it). A cell made only of these is a decimal number exactly when it
# casts to DOUBLE: the cast rejects misplaced signs, points and exponents, and the
# character check rejects what the cast would otherwise accept (NaN, Infinity, 1.0d,
# hexadecimal).
_DECIMAL_CHARS = "0123456789.eE+- \t\n\r\f\u000b"


def unquote(cell: Column) -> Column:
    """Strip the surrounding quotes of a quoted cell and undouble its inner quotes."""
    quoted = (F.length(cell) >= 2) & cell.startswith('"') & cell.endswith('"')
    inner = F.regexp_replace(F.substr(cell, F.lit(2), F.length(cell) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(cell)


def _split_quoted(line: Column) -> Column:
    parts = F.reverse(F.split(line, '"', -1))  # counted from the end, every other part is outside quotes
    ended = F.transform(parts, lambda part, i: F.when(i % 2 == 0, F.translate(part, ",", _CELL_END)).otherwise(part))
    return F.split(F.array_join(F.reverse(ended), '"'), _CELL_END, -1)


def csv_cells(line: Column) -> Column:
    """The unquoted cells of one CSV line, as ``ARRAY<STRING>``.

    Lines without a quote character (nearly all of them) are split on every comma
    by a plain ``split``; only lines with quotes take the quote-aware split and the
    per-cell unquoting.
    """
    quoted = F.transform(_split_quoted(line), unquote)
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ",", -1))


def bind_cell(cells: Column, position: Column) -> Column:
    """The cell at 1-based ``position``; NULL when the line is shorter or position is 0."""
    return F.when(position > 0, F.get(cells, position - 1))


def is_token(cell: Column) -> Column:
    """True when the cell is exactly one of the missing-value tokens."""
    return cell.isin(*NA_TOKENS)


def is_blank_or_token(cell: Column) -> Column:
    return cell.isNull() | (cell == "") | is_token(cell)


def text_or_null(cell: Column) -> Column:
    """The cell text verbatim, NULL when blank or a missing-value token."""
    return F.when(~is_blank_or_token(cell), cell)


def _decimal_value(cell: Column) -> Column:
    only_number_chars = F.translate(cell, _DECIMAL_CHARS, "") == ""
    return F.when(only_number_chars, cell.try_cast("double"))


def is_decimal_text(cell: Column) -> Column:
    """True when the cell, trimmed, is a decimal number (sign, fraction, exponent)."""
    return F.coalesce(_decimal_value(cell).isNotNull(), F.lit(False))


def decimal_or_null(cell: Column) -> Column:
    """The cell as DOUBLE when, trimmed, it is a decimal number; otherwise NULL."""
    return _decimal_value(cell)
