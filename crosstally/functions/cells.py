"""Conversions between workbook cells and Spark values.

A decoded cell is a struct of ``cell_type`` (text, number, boolean or date) and ``cell_text``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from crosstally.functions.columns import column
from crosstally.functions.text import is_floating
from crosstally.sources import xlsx_writer as xlsx

_DATETIME_TYPES = (DateType, TimestampType, TimestampNTZType)


def cell(header: str) -> Column:
    """Look up a decoded row's cell by header, returning null if it is missing."""
    return F.try_element_at("cells", F.lit(header))


def cell_value(decoded_cell: Column, data_type: DataType) -> Column:
    """Cast a cell to a Spark type, returning null on a type mismatch. Text cells are never parsed as numbers."""
    text = decoded_cell["cell_text"]
    if isinstance(data_type, StringType):
        return text
    return F.when(
        decoded_cell["cell_type"] == _cell_type(data_type), text.try_cast(data_type)
    )


def enforce_cell_limit(field: StructField, allow_truncation: bool) -> Column:
    """Truncate text that exceeds the cell length limit if allowed; otherwise raise an error naming the column."""
    if _cell_type(field.dataType) != "text":
        return column(field.name)
    text = column(field.name).cast("string")
    max_length = xlsx.MAX_CELL_CHARACTERS
    error_message = f"Column {field.name!r} has text of over {max_length} characters; let it be cut, or choose another format"
    if allow_truncation:
        return F.substring(text, 1, max_length)
    return F.when(F.length(text) > max_length, F.raise_error(error_message)).otherwise(
        text
    )


def row_xml(values: Sequence[tuple[Column, DataType]]) -> Column:
    """Serialize a worksheet row to XML, with `ROW_NUMBER` as the row number placeholder. Null cells are omitted."""
    prefixes = (
        F.lit(f'<c r="{xlsx.column_letters(index)}{xlsx.ROW_NUMBER}"')
        for index in range(len(values))
    )
    cells = [
        F.concat(prefix, _cell_xml(*value), F.lit("</c>"))
        for prefix, value in zip(prefixes, values)
    ]
    return F.concat_ws(
        "", F.lit(f'<row r="{xlsx.ROW_NUMBER}">'), *cells, F.lit("</row>")
    )


def _cell_type(data_type: DataType) -> str:
    type_mapping = {
        "number": NumericType,
        "boolean": BooleanType,
        "date": _DATETIME_TYPES,
    }
    return next(
        (
            cell_type
            for cell_type, types in type_mapping.items()
            if isinstance(data_type, types)
        ),
        "text",
    )


def _cell_xml(value: Column, data_type: DataType) -> Column:
    def numeric_xml(attributes: str, number: Column) -> Column:
        return F.concat(
            F.lit(f"{attributes}><v>"), number.cast("string"), F.lit("</v>")
        )

    cell_type = _cell_type(data_type)
    if cell_type == "boolean":
        return numeric_xml(' t="b"', value.cast("int"))
    if cell_type == "date":
        style = (
            xlsx.DATE_STYLE if isinstance(data_type, DateType) else xlsx.TIMESTAMP_STYLE
        )
        return numeric_xml(
            f' s="{style}"', _to_excel_serial_date(value.cast("timestamp_ntz"))
        )
    if is_floating(data_type):
        return F.when(F.abs(value) < float("inf"), numeric_xml("", value)).otherwise(
            _text_xml(value)
        )
    return numeric_xml("", value) if cell_type == "number" else _text_xml(value)


def _to_excel_serial_date(timestamp: Column) -> Column:
    seconds = F.hour(timestamp) * 3600 + F.minute(timestamp) * 60 + F.second(timestamp)
    return F.datediff(timestamp, F.lit("1899-12-30").cast("date")) + seconds / 86400


def _text_xml(value: Column) -> Column:
    text = escaped = value.cast("string")
    for pattern, replacement in xlsx.TEXT_ESCAPES.items():
        escaped = F.regexp_replace(escaped, pattern, replacement)
    body = F.when(text.rlike("|".join(xlsx.TEXT_ESCAPES)), escaped).otherwise(text)
    return F.concat(F.lit(xlsx.TEXT_START), body, F.lit(xlsx.TEXT_END))
